"""Detect licence notices and mentions using a positional inverted index of their rarest words.

A-Z are lower-cased, and a word is a run of digits, ASCII letters and non-ASCII characters. Each
template is indexed by its *anchors*, the words with the highest IDF in the corpus. Each anchor hit
implies a candidate start offset. Key phrases are verified where enough anchors agree on the offset.
"""

import math
from collections import Counter, defaultdict
from collections.abc import Iterator, Mapping, Sequence
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ebbwatch.llm.frames import batched_udf, with_struct_fields
from ebbwatch.llm.license_templates import TEMPLATES, Template
from ebbwatch.llm.words import normalized_words, utf8

_MAX_ANCHORS = 8
# Allow one word of offset drift for every this many template words.
_WORDS_PER_DRIFT = 5
_RESULT_SCHEMA = (
    "n_words bigint, licenses array<struct<template: int, label: string, start: bigint, "
    "end: bigint, score: double, superseded: boolean>>"
)


class Match(NamedTuple):
    template: int
    label: str
    start: int
    end: int
    score: float
    superseded: bool = False


class _IndexEntry(NamedTuple):
    label: str
    words: list[bytes]
    phrases: list[bytes]
    drift: int
    quorum: int


class LicenseIndex:
    """Inverted index from anchor words to template offsets. Its size is independent of the corpus."""

    def __init__(self, templates: Sequence[Template], idf: Mapping[bytes, float]):
        self.idf = dict(idf)
        self.postings: dict[bytes, list[tuple[int, int]]] = {}
        self._entries: list[_IndexEntry] = []
        for template_id, (label, text, key_phrases) in enumerate(templates):
            words = normalized_words(text.encode())
            if not words:
                raise ValueError(f"a template for {label} has no words")
            words_by_idf = sorted(set(words), key=lambda word: (-idf[word], word))
            anchors = words_by_idf[
                : min(_MAX_ANCHORS, math.ceil(len(words_by_idf) / 2))
            ]
            for offset, word in enumerate(words):
                if word in anchors:
                    self.postings.setdefault(word, []).append((template_id, offset))
            phrases = [
                _join_padded(normalized_words(phrase.encode()))
                for phrase in key_phrases or [text]
            ]
            drift = len(words) // _WORDS_PER_DRIFT if key_phrases else 0
            min_anchors = math.ceil(len(anchors) / 2) if key_phrases else len(anchors)
            self._entries.append(_IndexEntry(label, words, phrases, drift, min_anchors))

    def matches(self, words: list[bytes], min_score: float) -> list[Match]:
        """Return all template matches, sorted by start offset."""
        if self.postings.keys().isdisjoint(words):
            return []
        hits_by_template: dict[int, list[tuple[int, bytes]]] = defaultdict(list)
        for position, word in enumerate(words):
            for template_id, offset in self.postings.get(word, ()):
                hits_by_template[template_id].append((position - offset, word))
        verified_matches = [
            match
            for template_id, hits in hits_by_template.items()
            for match in self._verified(template_id, sorted(hits), words, min_score)
        ]
        return list(_mark_superseded(verified_matches))

    def _verified(
        self,
        template_id: int,
        hits: list[tuple[int, bytes]],
        words: list[bytes],
        min_score: float,
    ) -> Iterator[Match]:
        """Verify each candidate where enough anchors agree on the start, within the allowed drift."""
        label, template_words, phrases, drift, min_anchors = self._entries[template_id]
        left = right = 0
        while left < len(hits):
            while right < len(hits) and hits[right][0] <= hits[left][0] + drift:
                right += 1
            start = hits[left][0]
            end = hits[right - 1][0] + len(template_words)
            if len({anchor for _, anchor in hits[left:right]}) >= min_anchors:
                region = words[max(0, start - drift) : end + drift]
                if all(phrase in _join_padded(region) for phrase in phrases):
                    if (
                        score := self._share_found(template_words, region)
                    ) >= min_score:
                        yield Match(
                            template_id,
                            label,
                            max(0, start),
                            min(end, len(words)),
                            score,
                        )
                        left = right - 1
            left += 1

    def _share_found(self, expected: list[bytes], region: list[bytes]) -> float:
        missing = (Counter(expected) - Counter(region)).elements()
        return 1 - math.fsum(map(self.idf.get, missing)) / math.fsum(
            map(self.idf.get, expected)
        )


def build_index(
    docs: DataFrame,
    templates: Sequence[Template] = TEMPLATES,
    text_column: str = "text",
) -> LicenseIndex:
    """Build the template index using inverse document frequencies computed over all documents.

    Collects one count per distinct template word to the driver. With an empty corpus, all words
    get the same IDF.
    """
    vocabulary = {
        word
        for template in templates
        for word in normalized_words(template.text.encode())
    }
    # Emit an empty sentinel word per document to get the document count in the same pass.
    terms_udf = batched_udf(
        lambda text: [b"", *vocabulary.intersection(normalized_words(text))],
        "array<binary>",
    )
    terms = docs.select(F.explode(terms_udf(utf8(text_column))).alias("word"))
    doc_freq = Counter(
        {bytes(word): n for word, n in terms.groupBy("word").count().collect()}
    )
    idf = {
        word: 1 + math.log((1 + doc_freq[b""]) / (1 + doc_freq[word]))
        for word in vocabulary
    }
    return LicenseIndex(templates, idf)


def with_licenses(
    docs: DataFrame,
    index: LicenseIndex,
    min_score: float = 0.7,
    text_column: str = "text",
) -> DataFrame:
    """Add ``n_words`` and ``licenses``, an array with one entry per template match.

    Each entry has the ``template`` index and ``label``, zero-based ``start`` and ``end`` word
    offsets, and a ``score``: the IDF-weighted fraction of template words found. A match is
    ``superseded`` if a longer match contains it, as with "CC BY-NC" in "CC BY-NC-SA". Exact
    occurrences of a mention are always detected. Null or empty text has no words and no entries.
    Rows are scanned independently, so duplicate rows get identical entries and there is no shuffle.
    """

    def detect_licenses(text: bytes) -> tuple[int, list[Match]]:
        words = normalized_words(text)
        return len(words), index.matches(words, min_score)

    return with_struct_fields(
        docs, batched_udf(detect_licenses, _RESULT_SCHEMA)(utf8(text_column))
    )


def _join_padded(words: list[bytes]) -> bytes:
    return b" " + b" ".join(words) + b" "


def _mark_superseded(matches: list[Match]) -> Iterator[Match]:
    enclosing_span = (0, 0)
    for match in sorted(
        matches, key=lambda match: (match.start, -match.end, match.template)
    ):
        if match.end > enclosing_span[1]:
            enclosing_span = (match.start, match.end)
        yield match._replace(superseded=(match.start, match.end) != enclosing_span)
