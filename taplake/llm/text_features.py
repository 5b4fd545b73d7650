"""Document-level style features that are independent of language, topic and length."""

import string
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql.functions import arrow_udf

from taplake.llm.arrays import (
    slice_by_bytes,
    flatten_to_bytes,
    to_list_array,
    ragged_indices,
)
from taplake.llm.words import RollingHasher, Words

# Character classes whose relative frequencies are used as features.
_CHARACTER_CLASSES = {
    "capitals": string.ascii_uppercase,
    "digits": string.digits,
    "stops": ".,;:",
    "exclamations": "!?",
    "symbols": "#*$%&|<>",
    "markup": "{}[]\\^~=_+`",
    "line_breaks": "\n",
}
# Maps n-gram length to the window size, in words, within which repeats are counted. Any long text
# repeats words, so short n-grams are only compared within short windows.
_NGRAM_WINDOWS = {1: 128, 2: 128, 5: 1 << 40}
_SLICE_BYTES = 1 << 19

FEATURES = (
    *_CHARACTER_CLASSES,
    "log_word_bytes",
    "short_words",
    "long_words",
    *(f"repeated_runs_of_{length}" for length in _NGRAM_WINDOWS),
)


def text_features(text: Column) -> Column:
    """Compute :data:`FEATURES`, taking square roots to spread out small ratios. Null or empty text yields zeros."""

    @arrow_udf("array<double>")
    def extract_features(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for texts in batches:
            chunks = [
                _compute_features(texts[rows]).ravel()
                for rows in slice_by_bytes(texts, _SLICE_BYTES)
            ]
            yield to_list_array(
                np.concatenate([np.empty(0), *chunks]),
                np.arange(len(texts) + 1) * len(FEATURES),
            )

    return extract_features(text)


def _compute_features(texts: pa.Array) -> np.ndarray:
    words = Words.of(texts)
    (word_to_text, positions), lengths, hasher = (
        ragged_indices(words.counts),
        words.ends - words.starts,
        RollingHasher(words),
    )

    def average_per_text(values: np.ndarray) -> np.ndarray:
        return np.bincount(word_to_text, values, len(texts)) / np.maximum(
            words.counts, 1
        )

    def repeated_ngram_ratio(length: int) -> np.ndarray:
        hashes = hasher.all(length)
        text_bits = len(texts).bit_length()
        text_idx = word_to_text[: len(hashes)]
        window_idx = positions[: len(hashes)] // _NGRAM_WINDOWS[length]
        keys = text_idx.view(np.uint64) << (
            64 - text_bits
        ) | hashes >> text_bits ^ window_idx.view(np.uint64)
        keys = np.sort(keys[text_idx == word_to_text[length - 1 :]])
        repeat_text_idx = (keys[1:][keys[1:] == keys[:-1]] >> (64 - text_bits)).astype(
            np.int64
        )
        return np.bincount(repeat_text_idx, minlength=len(texts)) / np.maximum(
            words.counts - length + 1, 1
        )

    length_features = (
        np.log1p(average_per_text(lengths)),
        average_per_text(lengths <= 3),
        average_per_text(lengths > 20),
    )
    return np.sqrt(
        np.column_stack(
            [
                _character_class_ratios(texts),
                *length_features,
                *map(repeated_ngram_ratio, _NGRAM_WINDOWS),
            ]
        )
    )


def _character_class_ratios(texts: pa.Array) -> np.ndarray:
    data, offsets = flatten_to_bytes(texts)
    byte_to_class = np.zeros(256, np.uint8)
    for class_id, characters in enumerate(_CHARACTER_CLASSES.values(), 1):
        byte_to_class[list(characters.encode())] = class_id
    class_ids = byte_to_class[data]
    positions = np.flatnonzero(class_ids != 0)
    text_idx = np.repeat(
        np.arange(len(texts)), np.diff(np.searchsorted(positions, offsets))
    )
    counts = np.bincount(
        text_idx * len(_CHARACTER_CLASSES) + class_ids[positions] - 1,
        minlength=len(texts) * len(_CHARACTER_CLASSES),
    )
    return counts.reshape(len(texts), -1) / np.maximum(np.diff(offsets), 1)[:, None]
