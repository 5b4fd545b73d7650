"""Small test corpora. All text defined here is synthetic."""

import functools
import random
import re
import struct
from collections.abc import Iterable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit
from tokenizers import Tokenizer

from taplake.llm.tokenizing import vocabulary_path
from tests.support import DATA_ROOT, table

SAMPLE_DIR = str(DATA_ROOT / "sf0.001")

EDGE_CASE_TEXTS = [
    None,
    "",
    " ",
    " \t\r\n\x0b\x0c ",
    "one",
    "two words",
    "  Leading, TRAILING.  ",
    "line\n\n\nline\r\nline\n \nline\n",
    "no\u00a0break \u00a0 em\u2003 space\u3000 \u2028 end\u0085 \x1c \u180e  x",
    "It's  they'll 'd ,.,. 3.14, 1,000 a.b,c ...",
    "İSTANBUL. ΟΔΟΣ, Straße e\u0301 \u0301 é, ﬁ Ａ 東京。 😀 👩\u200d🔬 ",
    "a<|endoftext|>b <|endoftext|> <|startoftext|>, <|ENDOFTEXT|> <s></s> <unk> <0x41>",
    "nul\x00 \x01 x\x01y \x01\x01 ^ ^^",
    "▁ own▁ mark▁▁  x" + " " * 37 + "y",
    "x" * 3000,
]

# Fragments that tokenizers handle specially just before or after a split boundary.
TRICKY_FRAGMENTS = [
    *" \n\r\t,.'^▁7aZéßİΣ東😀ﬁ\x01\x1c\u0085\u00a0\u0301\u180e\u2028\u200b\u3000\ufeff",
    *("  ", " the", "word", "'s", "'ll", "<|endoftext|>", "<s>"),
]

# Column names that operators add or use internally.
CLASHING_COLUMNS = (
    "n_words n_removed n_tokens n_bytes failures score fingerprint count rank row words start end first root ids "
    "shard slot node target _key _spans _result _entry _features _digest _copy _bucket _rank _lookup_key"
).split()


def generate_prose(seed: int, num_words: int, vocabulary: int = 3000) -> str:
    """Generate sentences of synthetic words with a skewed frequency distribution."""
    rng = random.Random(seed)
    syllables = "ta re on in the ing er lo mu sa ver chi".split()

    def sample_word() -> str:
        word_id = int(vocabulary ** rng.random())
        return "".join(
            syllables[word_id // 12**position % 12]
            for position in range(len(str(word_id)))
        )

    return "".join(
        sample_word() + rng.choices([" ", ", ", ". ", ".\n"], [40, 3, 2, 1])[0]
        for _ in range(num_words)
    ).strip()


def documents(
    spark: SparkSession, rows: Iterable[tuple[int | None, str | None]]
) -> DataFrame:
    return table(spark, "doc_id long, text string", rows).repartition(3)


def make_edge_case_rows() -> list[tuple[int | None, str | None]]:
    """Return rows covering the edge-case texts, a very long text, a duplicate row, an id with two texts and null ids."""
    duplicate_id_rows = [(50, generate_prose(2, 60))] * 2 + [
        (51, generate_prose(3, 40)),
        (51, generate_prose(4, 45)),
    ]
    null_id_rows = [(None, generate_prose(5, 70)), (None, None)]
    return [
        *enumerate(EDGE_CASE_TEXTS),
        (-7, generate_prose(1, 20_000)),
        *duplicate_id_rows,
        *null_id_rows,
    ]


def with_clashing_columns(df: DataFrame) -> DataFrame:
    return df.withColumns(
        {name: lit("own") for name in (*CLASHING_COLUMNS, "odd.`name")}
    )


@functools.cache
def _tokenizer(vocabulary: str) -> Tokenizer:
    return Tokenizer.from_file(vocabulary_path(vocabulary))


def reference_token_ids(vocabulary: str, text: str | None) -> list[int]:
    """Return the token ids of the full text, encoded directly with the ``tokenizers`` library."""
    return _tokenizer(vocabulary).encode(text or "", add_special_tokens=False).ids


def pack_token_ids(ids: Sequence[int]) -> bytes:
    return struct.pack(f"<{len(ids)}I", *ids)


def get_python_plan_nodes(df: DataFrame) -> list[str]:
    """Return the names of the physical plan nodes that execute Python code."""
    return re.findall(
        r"\w*(?:Python|Pandas|InArrow)\w*",
        df._jdf.queryExecution().executedPlan().toString(),
    )
