"""Candidate PII span extraction using regex patterns that all run in linear time."""

import ipaddress
import re
import string
from bisect import bisect_left
from collections.abc import Callable, Iterator
from itertools import accumulate
from typing import NamedTuple

CANDIDATES_SCHEMA = (
    "array<struct<kind: string, start: int, end: int, certain: boolean, checks_out: boolean, "
    "value: string, before: string, after: string>>"
)
_CONTEXT_CHARS = 40

_CAPITALS = f"{string.ascii_uppercase}ÀÁÂÃÄÅÆÇÈÉÊËÌÍÎÏÐÑÒÓÔÕÖØÙÚÛÜÝÞ".encode("latin-1")
_SHAPE_TABLE = bytes.maketrans(
    b"[]0123456789" + _CAPITALS, b"()0000000000" + b"A" * len(_CAPITALS)
)

# A prefilter that maps a text's shape (see _text_shape) to the (start, end) ranges to search.
Trigger = Callable[[bytes], list[tuple[int, int]]]


class Candidate(NamedTuple):
    """A span in code points, end exclusive. ``checks_out`` is None if there is no validator."""

    kind: str
    start: int
    end: int
    certain: bool
    checks_out: bool | None
    value: str
    before: str
    after: str


class Pattern(NamedTuple):
    """A rule that extracts the first group of ``regex`` within the ranges selected by ``trigger``.

    Matches of a ``decisive`` pattern are marked ``certain`` if they pass the ``check`` validator.
    """

    kind: str
    trigger: Trigger
    regex: str
    check: Callable[[str], bool] | None = None
    decisive: bool = False


def _digits(value: str) -> str:
    return re.sub("[^0-9]", "", value)


def _is_card(value: str, shortest: int = 16) -> bool:
    """Return whether the digits have a valid payment card length and pass the Luhn check."""
    digits = _digits(value)
    if not shortest <= len(digits) <= 19:
        return False
    doubled = (sum(divmod(2 * int(digit), 10)) for digit in digits[-2::-2])
    return (sum(map(int, digits[::-2])) + sum(doubled)) % 10 == 0


def _is_ipv4(value: str) -> bool:
    octets = (octet.lstrip("0") for octet in value.split("."))
    return all(len(octet) <= 3 and int(octet or 0) <= 255 for octet in octets)


def _is_ipv6(value: str) -> bool:
    try:
        return int(ipaddress.IPv6Address(value)) >> 124 > 0
    except ValueError:
        return False


def _is_iban(value: str) -> bool:
    compact = value.replace(" ", "")
    return (
        int("".join(str(int(char, 36)) for char in compact[4:] + compact[:4])) % 97 == 1
    )


def _regex_validator(regex: str) -> Callable[[str], bool]:
    return lambda value: re.fullmatch(regex, value) is not None


def _text_shape(text: str) -> bytes:
    """Encode one byte per code point, mapping uppercase to A, digits to 0 and ``[]`` to ``()``.

    This lets triggers start with a literal, which ``re`` finds much faster than a character class.
    """
    return text.encode("latin-1", errors="replace").translate(_SHAPE_TABLE)


def _line_trigger(literal: bytes, suffix_regex: bytes = b"") -> Trigger:
    """Build a trigger that selects lines containing ``literal`` followed by ``suffix_regex``.

    Adjacent lines are merged into one range. Use this for patterns whose matches always contain
    that sequence and never span a line break.
    """
    search = re.compile(re.escape(literal) + suffix_regex).search
    first_byte = literal[0]

    def find_ranges(shape: bytes) -> list[tuple[int, int]]:
        if first_byte not in shape:
            return []
        ranges, end = [], 0
        while match := search(shape, end):
            start = shape.rfind(b"\n", 0, match.start()) + 1
            if ranges and start == end:
                start, _ = ranges.pop()
            end = shape.find(b"\n", match.end()) + 1 or len(shape)
            ranges.append((start, end))
        return ranges

    return find_ranges


def _text_trigger(*literals: bytes) -> Trigger:
    """Build a trigger that selects the whole text if it contains any of the literals."""
    return lambda shape: (
        [(0, len(shape))] if any(literal in shape for literal in literals) else []
    )


_NAME = r"[A-ZÀ-ÖØ-Þ][a-zß-öø-ÿ]{1,24}+(?:['-]?[A-ZÀ-ÖØ-Þ][a-zß-öø-ÿ]{1,24}+)?\b"
_TITLES = "Mr Mrs Ms Dr Prof Mme Sr Sra Herr Frau".split()
_TITLE = rf"(?:{'|'.join(_TITLES)})\.? "
_DOT = r"(?: ?[\[(]dot[\])] ?| dot )"

_FOUR_DIGITS = _line_trigger(b"0000")
_THIRTEEN_DIGITS = _line_trigger(b"0", rb"(?:[ -]?0){12}")
_TITLE_ENDINGS = "|".join(title[1:] for title in _TITLES).encode()
_TWO_CAPITALIZED_WORDS = _line_trigger(
    b"A", rb"(?:[a-z\xdf-\xff]++|(?:%b)\.) A[a-z\xdf-\xff]" % _TITLE_ENDINGS
)

PATTERNS = (
    # The second alternative consumes non-address tokens whole, avoiding a retry at each character.
    Pattern(
        "email",
        _line_trigger(b"@"),
        r"([A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++)|[A-Za-z0-9._%+-]++",
        bool,
        decisive=True,
    ),
    Pattern(
        "ip",
        _line_trigger(b"0.0"),
        r"(?<![0-9])([0-9]++(?:\.[0-9]++){3})",
        _is_ipv4,
        decisive=True,
    ),
    Pattern(
        "card", _THIRTEEN_DIGITS, r"([0-9](?:[ -]?[0-9])++)", _is_card, decisive=True
    ),
    Pattern(
        "phone",
        _line_trigger(b"+0"),
        r"(\+[0-9][ ().0-9-]+[0-9])",
        lambda value: 8 <= len(_digits(value)) <= 15,
        decisive=True,
    ),
    Pattern(
        "email",
        _text_trigger(b"(at)", b" dot "),
        rf"(?<![\w.+-])([\w.+-]{{1,64}}+(?: ?[\[(]at[\])] ?[\w-]{{1,63}}+(?:(?:{_DOT}|\.)"
        rf"[\w-]{{1,63}}+){{1,4}}| at [\w-]{{1,63}}+(?:{_DOT}[\w-]{{1,63}}+){{1,4}}))",
    ),
    Pattern(
        "ip",
        _line_trigger(b":", rb"[0Aa-f]{0,4}+:"),
        r"(?<![\w:])((?:[0-9A-Fa-f]{0,4}+:){2,7}[0-9A-Fa-f]{1,4})(?![\w:])",
        _is_ipv6,
    ),
    Pattern(
        "card",
        _THIRTEEN_DIGITS,
        r"(?<![\w+.-])([0-9](?:[ -]?[0-9]){12,18}+)(?![\w-])",
        lambda value: _is_card(value, shortest=13),
    ),
    Pattern(
        "phone",
        _FOUR_DIGITS,
        r"(?<![\w+.-])((?:\([0-9]{2,4}\) ?|[0-9]{2,4}[ .-]?)[0-9]{3,4}[ .-]?[0-9]{4})(?![\w-])",
        _regex_validator(
            r"(?:\([2-9][0-9]{2}\) ?|[2-9][0-9]{2}[.-])[0-9]{3}[.-][0-9]{4}|0[0-9]+ [0-9 ]+"
        ),
    ),
    Pattern(
        "national_id",
        _FOUR_DIGITS,
        r"(?<![\w-])([0-9]{3}-[0-9]{2}-[0-9]{4})(?![\w-])",
        _regex_validator(r"(?!000|666|9)...-(?!00)..-(?!0000)...."),
    ),
    Pattern(
        "iban",
        _line_trigger(b"0", rb"0(?<=AA00)"),
        r"\b([A-Z]{2}[0-9]{2}(?: ?[A-Z0-9]{4}){2,7}(?: ?[0-9]{1,3})?)\b",
        _is_iban,
    ),
    Pattern(
        "birth_date",
        _FOUR_DIGITS,
        r"\b([0-9]{4}-[0-9]{2}-[0-9]{2}|[0-9]{1,2}[./][0-9]{1,2}[./][0-9]{4})\b",
    ),
    Pattern(
        "address",
        _line_trigger(b"0 A"),
        rf"(?<![\w.-])([0-9]{{1,5}}(?: {_NAME}){{2,4}})",
    ),
    Pattern(
        "secret",
        # Any digit in a 20-character token has at least ten token characters on one side.
        _line_trigger(b"0", rb"(?:[\w-]{10}|(?<=[\w-]{11}))"),
        r"(?a)(?<![\w-])(?=[A-Za-z_-]*+[0-9])(?![0-9-]++\b)([\w-]{20,}+)",
    ),
    Pattern("secret", _line_trigger(b"A" * 20), r"\b(AKIA[A-Z]{16})\b"),
    Pattern("name", _TWO_CAPITALIZED_WORDS, rf"\b(?=(({_NAME}) (?!\2\b){_NAME}))"),
    Pattern("name", _TWO_CAPITALIZED_WORDS, rf"\b{_TITLE}({_NAME})(?! {_NAME})"),
)
KINDS = tuple(dict.fromkeys(pattern.kind for pattern in PATTERNS))
_TRIGGERS = {pattern.trigger for pattern in PATTERNS}


def propose(encoded: bytes) -> list[Candidate]:
    """Return a text's ``certain`` spans and all other matches that do not overlap them.

    Each pattern yields its leftmost matches. A decisive match that fails validation is dropped, and
    that pattern does not rescan any part of it.
    """
    text = encoded.decode(errors="replace")
    shape = _text_shape(text)
    ranges_by_trigger = {trigger: trigger(shape) for trigger in _TRIGGERS}
    spans = []
    for kind, trigger, regex, validator, decisive in PATTERNS:
        for match in _matches_within(regex, text, ranges_by_trigger[trigger]):
            if not (value := match[1]):
                continue
            is_valid, (start, end) = validator and validator(value), match.span(1)
            if is_valid or not decisive:
                before = text[max(0, start - _CONTEXT_CHARS) : start]
                text_fields = value, before, text[end : end + _CONTEXT_CHARS]
                spans.append(
                    Candidate(kind, start, end, decisive, is_valid, *text_fields)
                )
    certain = sorted((span.start, span.end) for span in spans if span.certain)
    max_ends = [0, *accumulate((end for _, end in certain), max)]
    filtered = (
        s
        for s in spans
        if s.certain or max_ends[bisect_left(certain, (s.end,))] <= s.start
    )
    return sorted(
        filtered, key=lambda span: (KINDS.index(span.kind), span.start, span.end)
    )


def _matches_within(
    regex: str, text: str, ranges: list[tuple[int, int]]
) -> Iterator[re.Match]:
    for start, end in ranges:
        yield from re.compile(regex).finditer(text, start, end)
