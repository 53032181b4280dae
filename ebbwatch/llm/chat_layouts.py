"""Normalize JSON records in various prompt, instruction and message layouts to canonical turns.

A record's *fingerprint* is a hash of its nested field paths, such as ``messages[].role``. The
layout is detected from those paths once per fingerprint and cached for later records.
Layouts are declarative, so adding one requires no new parsing logic.
"""

import json
from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from typing import Any

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from xxhash import xxh64_hexdigest

from ebbwatch.llm.frames import batched_udf, with_struct_fields
from ebbwatch.llm.words import utf8

Turn = tuple[str, str]
TURNS_SCHEMA = "array<struct<role: string, text: string>>"

_FINGERPRINT_CACHE_SIZE = 10_000


@dataclass(frozen=True)
class FixedRoleTurn:
    """Extracts a fixed-role turn by joining the non-empty texts at ``paths`` with a blank line.

    The first path is required unless the turn is ``optional``. Empty optional turns are omitted.
    """

    role: str
    paths: tuple[str, ...]
    optional: bool = False

    def required(self) -> tuple[str, ...]:
        return () if self.optional else self.paths[:1]

    def turns(self, record: Any) -> Iterator[Turn]:
        text = "\n\n".join(
            filter(None, (_text_at(record, path) for path in self.paths))
        )
        if text or not self.optional:
            yield self.role, text


@dataclass(frozen=True)
class MessageTurn:
    """Extracts a turn with its own role field. ``aliases`` maps source roles to canonical ones."""

    role_path: str
    text_path: str
    aliases: tuple[tuple[str, str], ...] = ()

    def required(self) -> tuple[str, ...]:
        return self.role_path, self.text_path

    def turns(self, record: Any) -> Iterator[Turn]:
        role = _text_at(record, self.role_path)
        yield dict(self.aliases).get(role, role), _text_at(record, self.text_path)


@dataclass(frozen=True)
class ArrayTurns:
    """Extracts turns by applying ``parts`` to each element of the array at ``path``."""

    path: str
    parts: tuple[FixedRoleTurn | MessageTurn, ...]

    def required(self) -> tuple[str, ...]:
        return tuple(
            f"{self.path}[].{path}" for part in self.parts for path in part.required()
        )

    def turns(self, record: Any) -> Iterator[Turn]:
        elements = _value_at(record, self.path)
        for element in elements if isinstance(elements, list) else ():
            for part in self.parts:
                yield from part.turns(element)


@dataclass(frozen=True)
class Layout:
    name: str
    parts: tuple[FixedRoleTurn | MessageTurn | ArrayTurns, ...]

    def required(self) -> set[str]:
        return {path for part in self.parts for path in part.required()}


_SYSTEM_TURN = FixedRoleTurn("system", ("system", "system_prompt"), optional=True)
_ROLE_ALIASES = (
    ("human", "user"),
    ("gpt", "assistant"),
    ("bot", "assistant"),
    ("model", "assistant"),
)


def _turn_pair(
    user_path: str, assistant_path: str
) -> tuple[FixedRoleTurn, FixedRoleTurn]:
    return FixedRoleTurn("user", (user_path,)), FixedRoleTurn(
        "assistant", (assistant_path,)
    )


# Common layouts in public datasets. A record uses the first one whose required paths it contains.
LAYOUTS = (
    Layout(
        "messages",
        (_SYSTEM_TURN, ArrayTurns("messages", (MessageTurn("role", "content"),))),
    ),
    Layout(
        "speakers",
        (
            _SYSTEM_TURN,
            ArrayTurns("conversations", (MessageTurn("from", "value", _ROLE_ALIASES),)),
        ),
    ),
    Layout(
        "contents",
        (
            _SYSTEM_TURN,
            ArrayTurns("contents", (MessageTurn("role", "parts", _ROLE_ALIASES),)),
        ),
    ),
    Layout(
        "thread",
        (ArrayTurns("thread.posts", (MessageTurn("author.role", "body.text"),)),),
    ),
    Layout(
        "exchanges",
        (_SYSTEM_TURN, ArrayTurns("history", _turn_pair("user", "assistant"))),
    ),
    Layout(
        "instruction",
        (
            _SYSTEM_TURN,
            FixedRoleTurn("user", ("instruction", "input")),
            FixedRoleTurn("assistant", ("output",)),
        ),
    ),
    Layout(
        "instruction_with_context",
        (
            _SYSTEM_TURN,
            FixedRoleTurn("user", ("instruction", "context")),
            FixedRoleTurn("assistant", ("response",)),
        ),
    ),
    Layout("completion", (_SYSTEM_TURN, *_turn_pair("prompt", "completion"))),
    Layout("response", (_SYSTEM_TURN, *_turn_pair("prompt", "response"))),
    Layout("question", (_SYSTEM_TURN, *_turn_pair("question", "answer"))),
)


def with_turns(
    records: DataFrame,
    layouts: Sequence[Layout] = LAYOUTS,
    record_column: str = "record",
) -> DataFrame:
    """Add each JSON record's field ``paths``, ``fingerprint``, ``layout`` and canonical ``turns``.

    Records that are null, are invalid JSON or match no layout are kept, with a null layout and
    null turns. A null or missing role or text becomes empty. Other fields are ignored, and text
    given as a list of parts is concatenated. Rows are converted independently, with no shuffle.
    """
    layout_cache: dict[str, Layout | None] = {}

    def convert_record(
        raw_json: bytes,
    ) -> tuple[list[str], str, str | None, list[Turn] | None]:
        record = _parse_json(raw_json)
        paths = sorted(field_paths(record))
        fingerprint = xxh64_hexdigest(json.dumps(paths))
        if fingerprint not in layout_cache:
            if len(layout_cache) == _FINGERPRINT_CACHE_SIZE:
                layout_cache.clear()
            matches = (
                layout for layout in layouts if layout.required().issubset(paths)
            )
            layout_cache[fingerprint] = next(matches, None)
        if not (layout := layout_cache[fingerprint]):
            return paths, fingerprint, None, None
        turns = [turn for part in layout.parts for turn in part.turns(record)]
        return paths, fingerprint, layout.name, turns

    schema = (
        f"paths array<string>, fingerprint string, layout string, turns {TURNS_SCHEMA}"
    )
    return with_struct_fields(
        records, batched_udf(convert_record, schema)(utf8(record_column))
    )


def count_by_fingerprint(converted: DataFrame) -> DataFrame:
    """Count ``records`` per fingerprint. A null layout indicates a format not yet supported."""
    return converted.groupBy("fingerprint", "layout", "paths").agg(
        F.count("*").alias("records")
    )


def field_paths(record: Any) -> set[str]:
    """Return the path of every field at any depth. Array elements share the segment ``[]``."""
    paths, stack = set(), [("", record)]
    while stack:
        path, value = stack.pop()
        if isinstance(value, list):
            stack += [(f"{path}[]", element) for element in value]
        elif isinstance(value, dict):
            fields = [
                (f"{path}.{name}" if path else name, field)
                for name, field in value.items()
            ]
            paths.update(_replace_lone_surrogates(name) for name, _ in fields)
            stack += fields
    return paths


def _parse_json(raw_json: bytes) -> Any:
    """Parse JSON, preserving numbers as their original strings. Return None if parsing fails."""
    try:
        decoded = raw_json.decode(errors="replace")
        return json.loads(decoded, parse_int=str, parse_float=str, parse_constant=str)
    except (ValueError, RecursionError):
        return None


def _value_at(record: Any, path: str) -> Any:
    for name in path.split("."):
        record = record.get(name) if isinstance(record, dict) else None
    return record


def _text_at(record: Any, path: str) -> str:
    value = _value_at(record, path)
    parts = value if isinstance(value, list) else [value]
    texts = (part.get("text") if isinstance(part, dict) else part for part in parts)
    serialized = (
        json.dumps(text) if isinstance(text, bool) else text for text in texts
    )
    return _replace_lone_surrogates(
        "".join(text for text in serialized if isinstance(text, str))
    )


def _replace_lone_surrogates(text: str) -> str:
    """Replace lone surrogates, which UTF-8 cannot encode, with question marks."""
    return text.encode(errors="replace").decode()
