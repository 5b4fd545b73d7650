"""Count tokens per document without transferring token ids between processes."""

from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import arrow_udf, coalesce, col, lit, octet_length

from taplake.llm.segments import BATCH_BYTES
from taplake.llm.tokenizing import TextEncoder, sanitize_text


def count_tokens(
    docs: DataFrame, tokenizer_path: str, batch_bytes: int = BATCH_BYTES
) -> DataFrame:
    """Add ``n_bytes`` (UTF-8 size) and ``n_tokens`` (excluding added special tokens) columns without a shuffle.

    Each task encodes ``batch_bytes`` of text at a time, regardless of row count. Longer texts are split only at
    guaranteed token boundaries, so counts are exact. Each distinct word in a batch is encoded once.

    Null and empty texts have zero bytes and zero tokens. Rows are counted independently, regardless of id.
    Empty input produces empty output.
    """
    encoder = TextEncoder(docs.sparkSession, tokenizer_path, batch_bytes)

    @arrow_udf("long")
    def token_count(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for texts in batches:
            yield pa.array(encoder.counts(texts))

    n_bytes = coalesce(octet_length("text"), lit(0)).cast("long")
    return docs.withColumns(
        {"n_bytes": n_bytes, "n_tokens": token_count(sanitize_text(col("text")))}
    )
