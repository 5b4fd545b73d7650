"""Word tokenization on ASCII whitespace: space, tab, line breaks and form feed."""

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql.functions import (
    array_remove,
    coalesce,
    lit,
    regexp_replace,
    split,
    trim,
)

from taplake.llm.arrays import flatten_to_bytes, lengths_to_offsets, mix64, hash_spans

WHITESPACE_CHARS = r"\x20\x09-\x0D"

_HASH_BASE = 0x9E3779B97F4A7C15


def split_words(text: Column) -> Column:
    """Split text into an array of words. Null input returns an empty array."""
    return array_remove(split(coalesce(text, lit("")), f"[{WHITESPACE_CHARS}]+"), "")


def single_spaced(text: Column) -> Column:
    """Collapse whitespace to single spaces and trim. Null input returns an empty string."""
    return trim(
        regexp_replace(
            coalesce(text, lit("")),
            rf"[{WHITESPACE_CHARS}](?:[{WHITESPACE_CHARS}]+|(?<! ))",
            " ",
        )
    )


def _is_word_byte(data: np.ndarray) -> np.ndarray:
    return (data != 0x20) & ((data < 0x09) | (data > 0x0D))


@dataclass(frozen=True)
class Words:
    """Word spans for a batch of texts, indexed across the batch. Word ``i`` is ``data[starts[i]:ends[i]]``.

    ``firsts`` holds the index of each text's first word, followed by the total word count.
    """

    data: np.ndarray
    starts: np.ndarray
    ends: np.ndarray
    firsts: np.ndarray

    @classmethod
    def of(cls, texts: pa.Array) -> "Words":
        data, offsets = flatten_to_bytes(texts)
        in_word = _is_word_byte(data)
        is_boundary = np.ones(len(data) + 1, bool)
        is_boundary[1:-1] = in_word[1:] != in_word[:-1]
        is_boundary[offsets] = True
        starts = np.flatnonzero(in_word & is_boundary[:-1])
        ends = np.flatnonzero(in_word & is_boundary[1:]) + 1
        return cls(data, starts, ends, np.searchsorted(starts, offsets))

    def __len__(self) -> int:
        return len(self.starts)

    @property
    def counts(self) -> np.ndarray:
        """The word count of each text."""
        return np.diff(self.firsts)

    @property
    def texts(self) -> np.ndarray:
        """The index of the text that contains each word."""
        return np.repeat(np.arange(len(self.firsts) - 1), self.counts)

    def between(self, start: int, end: int) -> "Words":
        """Return the words in ``[start, end)``, preserving text indices. The range must not be empty."""
        starts = self.starts[start:end]
        ends = self.ends[start:end]
        text_offsets = np.clip(self.firsts - start, 0, len(starts))
        return Words(
            self.data[starts[0] : ends[-1]],
            starts - starts[0],
            ends - starts[0],
            text_offsets,
        )

    def single_spaced(self) -> "Words":
        """Return a copy with one space after each word, so equal word sequences have identical bytes."""
        offsets = lengths_to_offsets(self.ends - self.starts + 1)
        data = np.full(offsets[-1], 0x20, np.uint8)
        in_word = np.ones(offsets[-1], bool)
        in_word[offsets[1:] - 1] = False
        data[in_word] = self.data[_is_word_byte(self.data)]
        return Words(data, offsets[:-1], offsets[1:] - 1, self.firsts)


class RollingHasher:
    """Hashes any word n-gram in constant time. Hashes are deterministic across tasks."""

    def __init__(self, words: Words):
        powers, self._inverse_powers = (
            np.cumprod(np.full(len(words), base, np.uint64))
            for base in (_HASH_BASE, pow(_HASH_BASE, -1, 1 << 64))
        )
        self._sums = np.zeros(len(words) + 1, np.uint64)
        np.cumsum(
            hash_spans(words.data, words.starts, words.ends) * powers,
            out=self._sums[1:],
        )

    def at(self, starts: np.ndarray, length: int) -> np.ndarray:
        """Hash the n-grams of ``length`` words that begin at the word indices in ``starts``."""
        return mix64(
            (self._sums[starts + length] - self._sums[starts])
            * self._inverse_powers[starts]
        )

    def all(self, length: int) -> np.ndarray:
        """Hash all n-grams of ``length`` words, including those that cross text boundaries."""
        sums = self._sums[length:] - self._sums[:-length]
        return mix64(sums * self._inverse_powers[: len(sums)])
