"""Tokenize Arrow batches of text using a Hugging Face ``tokenizers`` file."""

import itertools
import json
import os
import string
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, SparkSession
from pyspark.sql.functions import coalesce, lit, make_valid_utf8
from tokenizers import Tokenizer, normalizers, pre_tokenizers

from taplake.llm.arrays import to_list_array, lengths_to_offsets
from taplake.llm.segments import BATCH_BYTES, SegmentBoundaries, SegmentCache

# Tokenizer pipeline steps that guarantee no token extends into a whitespace run, or from a letter into "," or ".".
_LOCAL_NORMALIZERS = (
    {"type": "NFC"},
    {"type": "Lowercase"},
    {"type": "Replace", "pattern": {"Regex": r"\s+"}, "content": " "},
)
_WORD_SPLIT = {
    "type": "Split",
    "pattern": {"Regex": r"'s|'t|'re|'ve|'m|'ll|'d|[\p{L}]+|[\p{N}]|[^\s\p{L}\p{N}]+"},
    "behavior": "Removed",
    "invert": True,
}
_BYTE_LEVEL = {"type": "ByteLevel", "add_prefix_space": False, "trim_offsets": True}
_LOCAL_PRE_TOKENIZERS = (
    [_BYTE_LEVEL | {"use_regex": True}],
    [_WORD_SPLIT, _BYTE_LEVEL | {"use_regex": False}],
)

# The library's per-text overhead exceeds the cost of encoding a word, so words are joined into lines with this separator.
_SEGMENT_SEPARATOR = " \x01"
_JOINABLE_SEGMENT_PATTERN = r"^[ \n][^\x01]*[^\x00-\x20\x{85}\x{180E}\pZ]$"
_SEGMENTS_PER_LINE = 64
_LINES_PER_CALL = 64

# Latin, Greek and Cyrillic letters that remain letters after the steps above. Lowercasing "İ" adds a combining mark.
_ALPHABETS = range(0x41, 0x250), range(0x386, 0x3CF), range(0x400, 0x500)
_PLAIN_LETTERS = frozenset(
    filter(str.isalpha, map(chr, itertools.chain(*_ALPHABETS)))
) - {"İ"}
_PLAIN_WORD_PATTERN = rf"^[ \n][{''.join(sorted(_PLAIN_LETTERS))}]+$"
_END_OF_WORD_SUFFIX = "</w>"


def vocabulary_path(name: str) -> str:
    """Return the path of the named vocabulary file under ``TOKENIZER_DIR``."""
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def sanitize_text(text: Column) -> Column:
    """Prepare text for tokenization by replacing nulls with empty strings and invalid UTF-8 with U+FFFD."""
    return make_valid_utf8(coalesce(text, lit("")))


class TextEncoder:
    """A serializable wrapper around a broadcast tokenizer. Only the driver needs access to the tokenizer file.

    Produces the same ids as encoding whole texts with the library, without added special tokens, truncation or
    padding. Texts are first split into words if that is known to be safe for the tokenizer's pipeline; otherwise
    they are encoded whole.
    """

    def __init__(self, spark: SparkSession, path: str, batch_bytes: int = BATCH_BYTES):
        if batch_bytes < 1:
            raise ValueError("batch_bytes must be positive")
        content = Path(path).read_text(encoding="utf-8")
        tokenizer = Tokenizer.from_str(content)
        description = json.loads(content)
        tokenizer.no_truncation()
        tokenizer.no_padding()
        self.batch_bytes = batch_bytes
        self._tokenizer = spark.sparkContext.broadcast(tokenizer)
        splits_words = _splits_words(description)
        self._has_divider = splits_words and bool(
            tokenizer.encode(_SEGMENT_SEPARATOR[-1], add_special_tokens=False).ids
        )
        self._plain_words = (
            _PlainWordEncoder(description)
            if _uses_end_of_word_suffix(description)
            else None
        )
        rules = dict.fromkeys(" \n", _is_not_space) | dict.fromkeys(
            ",.", _PLAIN_LETTERS.__contains__
        )
        self._boundaries = SegmentBoundaries(rules if splits_words else {})
        self._known_ids = SegmentCache(spark)
        self._known_counts = SegmentCache(spark)

    def counts(self, texts: pa.Array) -> np.ndarray:
        """Return the token count of each text."""
        totals = np.zeros(len(texts), np.int64)
        for segments, text_offsets in self._boundaries.batches(texts, self.batch_bytes):
            lengths = self._known_counts.look_up(
                segments,
                lambda uncached: self._encode_segments(uncached).value_lengths(),
            )
            totals += np.diff(lengths_to_offsets(lengths.to_numpy())[text_offsets])
        return totals

    def documents(self, texts: pa.Array, eos_id: int) -> tuple[np.ndarray, np.ndarray]:
        """Return the concatenated uint32 token ids, with ``eos_id`` after each text, and the per-text offsets."""
        ids, offsets = self._known_ids.ids(
            texts, self._boundaries, self._encode_segments, self.batch_bytes
        )
        return np.insert(ids.astype("<u4"), offsets[1:], eos_id), offsets + np.arange(
            len(offsets)
        )

    def _encode_segments(self, segments: pa.Array) -> pa.ListArray:
        texts = segments.to_numpy(zero_copy_only=False)
        is_joinable = (
            np.array(
                pc.match_substring_regex(segments, _JOINABLE_SEGMENT_PATTERN), bool
            )
            & self._has_divider
        )
        is_plain = np.zeros(len(segments), bool)
        if self._plain_words:
            is_plain = np.array(
                pc.match_substring_regex(segments, _PLAIN_WORD_PATTERN), bool
            )
        tokenizer = self._tokenizer.value
        needs_separator = is_joinable & ~is_plain
        encoded = [to_list_array(*_encode(tokenizer, texts[~is_joinable].tolist()))]
        if needs_separator.any():
            encoded.append(_encode_in_lines(tokenizer, texts[needs_separator].tolist()))
        if is_plain.any():
            encoded.append(self._plain_words(tokenizer, texts[is_plain].tolist()))
        row_idx = np.concatenate(
            [np.flatnonzero(mask) for mask in (~is_joinable, needs_separator, is_plain)]
        )
        return pa.concat_arrays(encoded).take(np.argsort(row_idx, kind="stable"))


class _PlainWordEncoder:
    """A fast path for words made of plain letters, used when the vocabulary has an end-of-word suffix.

    The suffix marks word boundaries within a line, so no separator is needed. Pipeline steps that cannot affect
    these words are skipped.
    """

    def __init__(self, description: dict):
        vocabulary = description["model"]["vocab"]
        self._lowers_case = {"type": "Lowercase"} in _get_stage_steps(
            description, "normalizer", "normalizers"
        )
        self._ends_word = np.zeros(max(vocabulary.values()) + 1, bool)
        self._ends_word[
            [
                token_id
                for token, token_id in vocabulary.items()
                if token.endswith(_END_OF_WORD_SUFFIX)
            ]
        ] = True

    def __call__(self, tokenizer: Tokenizer, words: list[str]) -> pa.ListArray:
        minimal_tokenizer = Tokenizer(tokenizer.model)
        byte_level = pre_tokenizers.ByteLevel(add_prefix_space=False, use_regex=False)
        minimal_tokenizer.pre_tokenizer = pre_tokenizers.Sequence(
            [pre_tokenizers.WhitespaceSplit(), byte_level]
        )
        if self._lowers_case:
            minimal_tokenizer.normalizer = normalizers.Lowercase()
        ids, _ = _encode(
            minimal_tokenizer,
            ["".join(line) for line in itertools.batched(words, _SEGMENTS_PER_LINE)],
        )
        return to_list_array(
            ids, np.append(0, np.flatnonzero(self._ends_word[ids]) + 1)
        )


def _encode_in_lines(tokenizer: Tokenizer, segments: list[str]) -> pa.ListArray:
    separator_ids, _ = _encode(tokenizer, [_SEGMENT_SEPARATOR])
    lines = [
        _SEGMENT_SEPARATOR.join(line) + _SEGMENT_SEPARATOR
        for line in itertools.batched(segments, _SEGMENTS_PER_LINE)
    ]
    ids, _ = _encode(tokenizer, lines)
    ends = np.flatnonzero(ids == separator_ids[-1])
    lengths = np.diff(ends, prepend=-1) - len(separator_ids)
    return to_list_array(
        np.delete(ids, (ends[:, None] - np.arange(len(separator_ids))).ravel()),
        lengths_to_offsets(lengths),
    )


def _encode(tokenizer: Tokenizer, texts: list[str]) -> tuple[np.ndarray, np.ndarray]:
    # Disable tokenizer parallelism because each Spark task has a single core.
    os.environ["TOKENIZERS_PARALLELISM"] = "false"
    chunks, lengths = [np.empty(0, np.int32)], []
    for batch in itertools.batched(texts, _LINES_PER_CALL):
        ids = [
            encoding.ids
            for encoding in tokenizer.encode_batch_fast(batch, add_special_tokens=False)
        ]
        chunks.append(np.fromiter(itertools.chain.from_iterable(ids), np.int32))
        lengths += map(len, ids)
    return np.concatenate(chunks), lengths_to_offsets(np.array(lengths, np.int64))


def _is_not_space(character: str) -> bool:
    # U+180E was whitespace in older versions of Unicode.
    return not character.isspace() and character != "\u180e"


def _get_stage_steps(description: dict, stage: str, steps_key: str) -> list[dict]:
    step = description.get(stage)
    return step.get(steps_key, [step]) if step else []


def _splits_words(description: dict) -> bool:
    def is_split_safe(token: dict) -> bool:
        is_context_sensitive = (
            token["lstrip"] or token["rstrip"] or token["single_word"]
        )
        return not is_context_sensitive and set(token["content"]).isdisjoint(
            " \n,." + _SEGMENT_SEPARATOR
        )

    model = description["model"]
    return (
        all(
            step in _LOCAL_NORMALIZERS
            for step in _get_stage_steps(description, "normalizer", "normalizers")
        )
        and _get_stage_steps(description, "pre_tokenizer", "pretokenizers")
        in _LOCAL_PRE_TOKENIZERS
        and all(map(is_split_safe, description["added_tokens"]))
        and model["type"] == "BPE"
        and not (model["dropout"] or model["unk_token"])
    )


def _uses_end_of_word_suffix(description: dict) -> bool:
    """Return whether plain words always reach the model unsplit, with the end-of-word suffix on the last token only."""
    model = description["model"]
    return (
        _splits_words(description)
        and _WORD_SPLIT
        in _get_stage_steps(description, "pre_tokenizer", "pretokenizers")
        and not any(
            set(token["content"]).isdisjoint(string.punctuation)
            for token in description["added_tokens"]
        )
        and model.get("end_of_word_suffix") == _END_OF_WORD_SUFFIX
        and not (model.get("continuing_subword_prefix") or model.get("ignore_merges"))
        and all(
            symbol + _END_OF_WORD_SUFFIX in model["vocab"]
            for symbol in pre_tokenizers.ByteLevel.alphabet()
        )
    )
