"""Render canonical turns as training text with a loss mask, and parse that text back into turns."""

import re
from collections.abc import Iterable
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ebbwatch.llm.frames import batched_udf, with_struct_fields
from ebbwatch.llm.words import text_or_empty
from ebbwatch.operators.joins import prepare_join_side

MAX_TURNS = 1000
_LAST_BLOCK = 2**63 - 1
_MARKER = re.compile(r"<[^<>\\]+>")


@dataclass(frozen=True)
class ChatTemplate:
    """Renders each turn as ``turn_start``, role, ``text_start``, text, ``turn_end``.

    Roles and texts are escaped by doubling backslashes and inserting a backslash after the ``<``
    of any marker, so a tokenizer or parser cannot mistake content for a marker. Removing the
    escape backslashes restores the text. The loss mask covers the texts of the ``trained_roles``.
    """

    turn_start: str = "<turn>"
    text_start: str = "<text>"
    turn_end: str = "</turn>"
    trained_roles: tuple[str, ...] = ("assistant",)

    def __post_init__(self) -> None:
        if len(set(self.markers)) < 3 or not all(map(_MARKER.fullmatch, self.markers)):
            raise ValueError(
                "a template needs three different markers of the form <name>"
            )

    @property
    def markers(self) -> tuple[str, str, str]:
        return self.turn_start, self.text_start, self.turn_end

    def escape(self, text: str) -> str:
        text = text.replace("\\", "\\\\")
        for marker in self.markers:
            text = text.replace(marker, f"<\\{marker[1:]}")
        return text

    def render(
        self, turns: Iterable[dict[str, str]]
    ) -> tuple[str, list[tuple[int, int]]]:
        """Return the formatted text and its loss mask spans."""
        segments, spans, offset = [], [], 0
        for turn in filter(None, turns):
            header = self.turn_start + self.escape(turn["role"] or "") + self.text_start
            text = self.escape(turn["text"] or "")
            if turn["role"] in self.trained_roles:
                spans.append((offset + len(header), offset + len(header) + len(text)))
            segments.append(header + text + self.turn_end)
            offset += len(segments[-1])
        return "".join(segments), spans


def collect_turns(df: DataFrame, max_turns: int = MAX_TURNS) -> DataFrame:
    """Group rows of ``conv_id``, ``turn``, ``role`` and ``text`` into ``turns`` by ``conv_id``.

    A null role or text becomes empty, and rows with a null ID form one conversation. Null turn
    numbers sort last, ties are broken by role and text, and duplicate rows are kept.

    A conversation of up to ``max_turns`` produces one row, flagged ``whole``. Longer ones are
    distributed across tasks by turn number range and split into rows of at most that many turns.
    Concatenating their formatted texts in ``part`` order gives the full formatted conversation.
    """
    if max_turns < 1:
        raise ValueError("a part needs a turn")
    turn_counts = df.groupBy(F.col("conv_id").alias("long_id")).count()
    oversized = prepare_join_side(turn_counts.filter(F.col("count") > max_turns))
    message = F.struct(
        text_or_empty("role").alias("role"), text_or_empty("text").alias("text")
    )
    is_single_part = F.col("count").isNull()
    block = F.coalesce(F.floor(F.col("turn") / max_turns), F.lit(_LAST_BLOCK))
    bucketed_turns = (
        df.select("conv_id", "turn", message.alias("said"))
        .join(oversized, F.col("conv_id").eqNullSafe(F.col("long_id")), "left")
        .select(
            "conv_id",
            is_single_part.alias("whole"),
            F.when(~is_single_part, block).alias("block"),
            F.struct(F.col("turn").isNull(), "turn", "said").alias("placed"),
        )
    )
    block_window = Window.partitionBy("conv_id", "whole", "block").orderBy("placed")
    return (
        bucketed_turns.withColumn(
            "piece", F.ceil(F.row_number().over(block_window) / max_turns)
        )
        .groupBy("conv_id", "whole", "block", "piece")
        .agg(F.sort_array(F.collect_list("placed"))["said"].alias("turns"))
        .select("conv_id", "whole", F.struct("block", "piece").alias("part"), "turns")
    )


def with_formatted(
    conversations: DataFrame, template: ChatTemplate = ChatTemplate()
) -> DataFrame:
    """Add the ``formatted`` text and ``loss_spans`` for each row's ``turns``.

    Spans are zero-based, end-exclusive code point offsets. A null array produces nulls, and an
    empty array produces empty text. A null role or text becomes empty; null elements are skipped.
    """
    render_udf = batched_udf(
        lambda turns: None if turns is None else template.render(turns),
        "formatted string, loss_spans array<struct<start: int, end: int>>",
    )
    return with_struct_fields(conversations, render_udf("turns"))


def parse_turns(formatted: Column, template: ChatTemplate = ChatTemplate()) -> Column:
    """Parse formatted text back into its original turns."""

    def parse_turn(segment: Column) -> Column:
        body = F.substr(segment, F.lit(len(template.turn_start) + 1))
        role, text = (
            F.substring_index(body, template.text_start, side) for side in (1, -1)
        )
        return F.struct(_unescape(role).alias("role"), _unescape(text).alias("text"))

    segments = F.split(formatted, f"\\Q{template.turn_end}\\E")
    return F.transform(F.filter(segments, lambda segment: segment != ""), parse_turn)


def extract_loss_text(formatted: Column, loss_spans: Column) -> Column:
    """Return the text under the loss mask, unescaped and joined in order with no separator."""

    def concat_spans(text: str | None, spans: list[dict[str, int]]) -> str | None:
        return text and "".join(text[span["start"] : span["end"]] for span in spans)

    return _unescape(batched_udf(concat_spans, "string")(formatted, loss_spans))


def _unescape(text: Column) -> Column:
    return F.regexp_replace(text, r"(?s)\\(.)", "$1")
