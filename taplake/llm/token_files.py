"""Store a corpus as binary token files that support random access without decoding adjacent tokens.

Documents never span files. Each file contains a header, document ids, token offsets, null flags padded to a
multiple of eight bytes, tokens encoded with :mod:`~taplake.llm.addressable_codes`, and a trailing newline. Spark's
text writer writes each file as a single value, so output uses the standard commit protocol on any file system
and is safe under task retries.

Each task writes one partition of the sorted corpus, with token offsets relative to that partition. The
``_STARTS`` marker file is written last and records each partition's global start offset.
"""

import bisect
import functools
import itertools
import json
import struct
from collections.abc import Iterator
from pathlib import Path

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, conv, substring, xxhash64

from taplake.errors import MissingInputError
from taplake.llm import addressable_codes
from taplake.llm.arrays import (
    to_binary_array,
    slice_by_bytes,
    lengths_to_offsets,
    slice_by_size,
)
from taplake.llm.tokenizing import TextEncoder, sanitize_text
from taplake.sources.storage import read_marker, write_marker

TOKENS_PER_FILE = 1 << 21

# Header fields: magic bytes, partition id, token offset within the partition, token count, document count.
_HEADER_FORMAT = ">8s4q"
_HEADER_BYTES = struct.calcsize(_HEADER_FORMAT)
_MAGIC = b"TOKDAC01"
_STARTS = "_STARTS"
_READ_BATCH_TOKENS = 1 << 17
_MAX_MAPPED_FILES = 256


def write_token_files(
    docs: DataFrame,
    token_dir: str,
    tokenizer_path: str,
    eos_id: int,
    file_tokens: int = TOKENS_PER_FILE,
) -> int:
    """Write tokenized documents to a new directory in ascending ``doc_id`` order and return the total token count.

    Each document ends with ``eos_id``, which is the only token for a null or empty text. A file is flushed after
    the batch that brings it to at least ``file_tokens`` tokens. Null ids sort first, and rows with duplicate ids
    are all kept, ordered by text hash. Other columns are ignored. Empty input produces a directory with no
    documents.
    """
    spark = docs.sparkSession
    encoder = TextEncoder(spark, tokenizer_path)
    batch_bytes = min(encoder.batch_bytes, 4 * file_tokens)

    def encode_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        partition_id = TaskContext.get().partitionId()
        token_offset = 0
        buffer = []
        n_tokens = 0
        for batch in batches:
            for rows in slice_by_bytes(batch["text"], batch_bytes):
                ids, offsets = encoder.documents(batch["text"][rows], eos_id)
                buffer.append(
                    (pa.concat_arrays([batch["doc_id"][rows]]), np.diff(offsets), ids)
                )
                n_tokens += len(ids)
                if n_tokens >= file_tokens:
                    yield _file(partition_id, token_offset, buffer)
                    token_offset = token_offset + n_tokens
                    buffer = []
                    n_tokens = 0
        if buffer:
            yield _file(partition_id, token_offset, buffer)

    sort_keys = col("doc_id"), xxhash64("text")
    sorted_df = (
        docs.select(col("doc_id").cast("long"), "text")
        .repartitionByRange(*sort_keys)
        .sortWithinPartitions(*sort_keys)
    )
    files_df = sorted_df.withColumn("text", sanitize_text(col("text"))).mapInArrow(
        encode_partition, "content binary"
    )
    writer = files_df.select(col("content").cast("string")).write
    writer.option("maxRecordsPerFile", 1).text(token_dir, compression="none")

    sizes = sorted(
        _read_file_contents(spark, token_dir)
        .groupBy(_header_field(1))
        .agg(F.sum(_header_field(3)))
        .collect()
    )
    *starts, total_tokens = itertools.accumulate((size for _, size in sizes), initial=0)
    write_marker(
        spark,
        f"{token_dir}/{_STARTS}",
        json.dumps(
            dict(zip((partition_id for partition_id, _ in sizes), starts, strict=True))
        ),
    )
    return total_tokens


def read_token_files(spark: SparkSession, token_dir: str) -> DataFrame:
    """Read each document's ``doc_id``, corpus offset ``start``, ``n_tokens`` and ``ids`` (little-endian 32-bit)."""
    starts_json = read_marker(spark, f"{token_dir}/{_STARTS}")
    if not starts_json:
        raise MissingInputError(
            f"The token folder is missing or only partly written: {token_dir}"
        )
    partition_starts = json.loads(starts_json)

    def decode_files(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for content in itertools.chain.from_iterable(
            batch["content"] for batch in batches
        ):
            file = TokenFile(content.as_buffer(), partition_starts)
            for rows in slice_by_size(np.diff(file.offsets), _READ_BATCH_TOKENS):
                offsets = file.offsets[rows.start : rows.stop + 1]
                ids = to_binary_array(
                    file.tokens.between(offsets[0], offsets[-1]), offsets - offsets[0]
                )
                span_columns = {
                    "start": file.start + offsets[:-1],
                    "n_tokens": np.diff(offsets),
                }
                yield pa.record_batch(
                    {"doc_id": file.doc_ids[rows], **span_columns, "ids": ids}
                )

    return _read_file_contents(spark, token_dir).mapInArrow(
        decode_files, "doc_id long, start long, n_tokens long, ids binary"
    )


class TokenFile:
    """An in-place view of a token file. Document ``i`` spans ``[offsets[i], offsets[i + 1])`` in ``tokens``."""

    def __init__(self, buffer, partition_starts: dict[str, int]):
        magic, partition_id, token_offset, _, n_docs = struct.unpack_from(
            _HEADER_FORMAT, buffer
        )
        if magic != _MAGIC:
            raise ValueError("This is not a token file")
        ids_and_offsets = np.frombuffer(buffer, "<i8", 2 * n_docs + 1, _HEADER_BYTES)
        null_flags_offset = _HEADER_BYTES + ids_and_offsets.nbytes
        self.start = partition_starts[str(partition_id)] + token_offset
        self.doc_ids = pa.array(
            ids_and_offsets[:n_docs],
            mask=np.frombuffer(buffer, bool, n_docs, null_flags_offset),
        )
        self.offsets = ids_and_offsets[n_docs:]
        self.tokens = addressable_codes.AddressableCodes(
            buffer, null_flags_offset + n_docs + -n_docs % 8
        )


class TokenStream:
    """A flat array view of the corpus for training, backed by memory-mapped files in a locally mounted directory."""

    def __init__(self, token_dir: str):
        partition_starts = json.loads(Path(token_dir, _STARTS).read_text())
        self._open = functools.lru_cache(_MAX_MAPPED_FILES)(
            lambda path: TokenFile(np.memmap(path, mode="r"), partition_starts)
        )
        paths = (path for path in Path(token_dir).glob("part-*") if path.stat().st_size)
        files = sorted(
            (self._open(path).start + len(self._open(path).tokens), path)
            for path in paths
        )
        self._ends = [end for end, _ in files]
        self._paths = [path for _, path in files]

    def __len__(self) -> int:
        return self._ends[-1] if self._ends else 0

    def __getitem__(self, position: int) -> int:
        return int(self.read(position, position + 1)[0])

    def read(self, start: int, end: int) -> np.ndarray:
        """Return the tokens in ``[start, end)``. The range may cross document and file boundaries."""
        if not 0 <= start <= end <= len(self):
            raise IndexError(f"The corpus has {len(self)} tokens")
        chunks = [np.empty(0, np.uint32)]
        while start < end:
            file = self._open(self._paths[bisect.bisect_right(self._ends, start)])
            chunks.append(
                file.tokens.between(
                    start - file.start, min(end - file.start, len(file.tokens))
                )
            )
            start += len(chunks[-1])
        return np.concatenate(chunks)


def _file(
    partition_id: int,
    token_offset: int,
    batches: list[tuple[pa.Array, np.ndarray, np.ndarray]],
) -> pa.RecordBatch:
    doc_ids, lengths, ids = zip(*batches, strict=True)
    doc_ids = pa.concat_arrays(doc_ids)
    offsets = lengths_to_offsets(np.concatenate(lengths))
    sections = (
        struct.pack(
            _HEADER_FORMAT,
            _MAGIC,
            partition_id,
            token_offset,
            offsets[-1],
            len(doc_ids),
        ),
        np.concatenate([doc_ids.fill_null(0), offsets]).astype("<i8"),
        np.pad(np.array(doc_ids.is_null()), (0, -len(doc_ids) % 8)),
        addressable_codes.encode(np.concatenate(ids)),
    )
    return pa.record_batch({"content": pa.array([b"".join(sections)], pa.binary())})


def _read_file_contents(spark: SparkSession, token_dir: str) -> DataFrame:
    return (
        spark.read.format("binaryFile")
        .load(token_dir)
        .filter("length > 0")
        .select("content")
    )


def _header_field(field_idx: int) -> Column:
    return conv(F.hex(substring("content", 8 * field_idx + 1, 8)), 16, 10).cast("long")
