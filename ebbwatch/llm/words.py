"""Word tokenization and n-gram hashing.

Unless an operator specifies otherwise, words are delimited by ASCII whitespace. This matches
``bytes.split``, so tasks can work directly on UTF-8 bytes.
"""

from collections.abc import Sequence

import numpy as np
from pyspark.sql import Column
from pyspark.sql import functions as F
from xxhash import xxh3_64_intdigest

WORD_PATTERN = r"[^\x20\x09-\x0D]+"

_WORD_BYTES = bytes(
    code if code > 127 or chr(code).isalnum() else 32 for code in range(256)
)
_BASE = 0x9E3779B97F4A7C15
_INVERSE_BASE = pow(_BASE, -1, 2**64)


def text_or_empty(text: Column | str) -> Column:
    return F.coalesce(text, F.lit(""))


def utf8(text: Column | str) -> Column:
    """Encode text as UTF-8 bytes, treating null as empty."""
    return text_or_empty(text).cast("binary")


def split_words(text: Column | str) -> Column:
    return F.regexp_extract_all(text_or_empty(text), F.lit(WORD_PATTERN), 0)


def word_count(text: Column | str) -> Column:
    return F.size(split_words(text)).cast("bigint")


def normalized_words(text: bytes) -> list[bytes]:
    """Lowercase A-Z and split on non-alphanumeric ASCII, preserving non-ASCII characters."""
    return text.lower().translate(_WORD_BYTES).split()


def hash_words(words: Sequence[bytes | str]) -> np.ndarray:
    """Return a signed 64-bit hash of each word."""
    return np.fromiter(map(xxh3_64_intdigest, words), np.uint64, len(words)).view(
        np.int64
    )


class RollingHash:
    """Karp-Rabin rolling hash, modulo 2**64, over a sequence of word hashes."""

    def __init__(self, tokens: np.ndarray):
        self._sums = np.zeros(len(tokens) + 1, np.uint64)
        np.cumsum(
            tokens.view(np.uint64) * _powers(_BASE, len(tokens)), out=self._sums[1:]
        )
        self._shifts = _powers(_INVERSE_BASE, len(tokens))

    def windows(self, length: int) -> np.ndarray:
        """Return the hash of every full sliding window of ``length`` tokens."""
        window_sums = self._sums[length:] - self._sums[:-length]
        return (window_sums * self._shifts[: len(window_sums)]).view(np.int64)


def _powers(base: int, count: int) -> np.ndarray:
    return np.full(count, base, np.uint64).cumprod()
