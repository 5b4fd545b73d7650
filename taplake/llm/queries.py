"""Queries that run the corpus operators with production settings on a directory of tables."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    crc32,
    lit,
    lower,
    lpad,
    octet_length,
    sha2,
    unhex,
)

from taplake.llm.packing import chunk_documents, pack_pieces
from taplake.llm.prefix_forest import find_nearest_neighbours
from taplake.llm.quality_classifier import (
    THRESHOLD,
    QualityModel,
    fit_quality_model,
    score_documents,
)
from taplake.llm.quality_rules import BASE_POLICY, apply_policy, build_quality_report
from taplake.llm.sentence_pieces import encode_pieces
from taplake.llm.sharding import assign_shards, build_group_edges
from taplake.llm.simhash import find_near_duplicate_groups
from taplake.llm.substring_dedup import remove_repeated_spans
from taplake.llm.token_counts import count_tokens
from taplake.llm.token_files import read_token_files, write_token_files
from taplake.llm.tokenizing import vocabulary_path
from taplake.llm.words import single_spaced
from taplake.sources.storage import count_input_files, materialize, new_scratch_path
from taplake.sources.tables import read_table

DEDUP_WINDOW_WORDS = 35
SEQUENCE_TOKENS = 1024
CONTEXT_TOKENS = 2048
NUM_SHARDS = 24
RECORD_OVERHEAD_BYTES = 8
NUM_NEIGHBOURS = 5
QUERY_STRIDE = 50

# Vocabulary files and their end-of-document token ids.
BYTE_VOCABULARY = "byte_bpe_50k.json"
BYTE_END_ID = 2
WORD_VOCABULARY = "word_bpe_49k.json"
WORD_END_ID = 1
PIECE_MODEL = "piece_bpe_32k.model"


def read_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read ``documents``, repartitioning a single file across all cores because it often has only one row group."""
    docs = read_table(spark, data_dir, "documents")
    return (
        docs.repartition(spark.sparkContext.defaultParallelism)
        if count_input_files(docs) == 1
        else docs
    )


def substring_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove duplicate spans and return each document's word counts and a digest of the remaining words."""
    deduplicated = remove_repeated_spans(
        read_documents(spark, data_dir), DEDUP_WINDOW_WORDS
    )
    digest = sha2(single_spaced(col("text")), 256)
    return deduplicated.select(
        "doc_id", "n_words", "n_removed", digest.alias("kept_sha256")
    )


def is_held_out() -> Column:
    """Return a predicate for the 25% of documents held out from training."""
    return (crc32(col("doc_id").cast("string")) % 4).eqNullSafe(2)


def train_quality_model(
    spark: SparkSession, docs: DataFrame, data_dir: str
) -> QualityModel:
    """Fit a quality model on the training split, using documents marked good in ``labels`` as positives."""
    positives = read_table(spark, data_dir, "labels").filter(
        (col("quality") == 1) & ~is_held_out()
    )
    return fit_quality_model(docs.filter(~is_held_out()), positives)


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document with a quality model trained only on positive and unlabelled examples."""
    docs = read_documents(spark, data_dir)
    scored = score_documents(docs, train_quality_model(spark, docs, data_dir))
    predicted = (col("score") >= THRESHOLD).cast("int")
    return scored.select(
        "doc_id", is_held_out().alias("held_out"), "score", predicted.alias("predicted")
    )


def simhash_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's fingerprint and the lowest id in its connected component of near duplicates."""
    groups = find_near_duplicate_groups(read_documents(spark, data_dir))
    return groups.withColumn("fingerprint", lower(lpad(F.hex("fingerprint"), 16, "0")))


def build_training_chunks(docs: DataFrame) -> DataFrame:
    """Split documents into chunks that fit in a training sequence, and add a checksum of each chunk's token ids."""
    chunks = chunk_documents(
        docs, vocabulary_path(BYTE_VOCABULARY), SEQUENCE_TOKENS, BYTE_END_ID
    )
    return chunks.withColumn("ids_crc32", crc32("ids"))


def best_fit_packing(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each document chunk a training sequence and a position within it."""
    return pack_pieces(
        build_training_chunks(read_documents(spark, data_dir)).drop("ids"),
        SEQUENCE_TOKENS,
    )


def token_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the corpus as token files, then read back each document's offset, length and checksum."""
    output_dir = new_scratch_path(spark, "tokens")
    write_token_files(
        read_documents(spark, data_dir),
        output_dir,
        vocabulary_path(WORD_VOCABULARY),
        WORD_END_ID,
    )
    return read_token_files(spark, output_dir).select(
        "doc_id", "start", "n_tokens", crc32("ids").alias("ids_crc32")
    )


def token_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's byte and token counts, and whether it exceeds the context length."""
    counts = count_tokens(
        read_documents(spark, data_dir), vocabulary_path(WORD_VOCABULARY)
    )
    return counts.select(
        "doc_id",
        "n_bytes",
        "n_tokens",
        (col("n_tokens") > CONTEXT_TOKENS).alias("over_limit"),
    )


def quality_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Materialize each document's quality metrics and failed rules, then apply the standard policy to the result."""
    report = materialize(
        build_quality_report(read_documents(spark, data_dir)), "ledger"
    )
    base_failed = ~BASE_POLICY.keeps(col("failures"))
    metric_cols = "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"
    return apply_policy(report).select(
        "doc_id",
        *metric_cols,
        base_failed.alias("base_failed"),
        "kept",
        "n_lines",
        "failures",
        "policy_version",
    )


def balanced_shards(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each document a shard and slot, balancing row counts and co-locating identical texts."""
    text = coalesce("text", lit(""))
    size = octet_length(text).cast("long") + RECORD_OVERHEAD_BYTES
    summaries = read_documents(spark, data_dir).select(
        "doc_id",
        size.alias("size"),
        crc32(text).alias("text_crc32"),
        unhex(sha2(text, 256)).alias("digest"),
    )
    summaries = materialize(summaries, "summaries")
    sharded = assign_shards(
        summaries.drop("digest"),
        build_group_edges(summaries, col("digest")),
        NUM_SHARDS,
    )
    balance_by = lit("rows").alias("law")
    grown_shard = lit(None).cast("int").alias("grown_shard")
    return sharded.select(
        "doc_id", "size", "text_crc32", balance_by, "shard", "slot", grown_shard
    )


def forest_neighbours(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the five nearest neighbours of every fiftieth embedding."""
    vectors = read_table(spark, data_dir, "embeddings")
    return find_nearest_neighbours(
        vectors, vectors.filter(col("vec_id") % QUERY_STRIDE == 0), NUM_NEIGHBOURS
    )


def sentence_piece_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's SentencePiece ids and whether they decode back to the original text."""
    encoded = encode_pieces(
        read_documents(spark, data_dir), vocabulary_path(PIECE_MODEL)
    )
    return encoded.select(
        "doc_id", F.size("ids").cast("long").alias("n_tokens"), "ids", "round_trips"
    )


# DuckDB reference queries over the same tables, used by the tests to verify the Spark results.

_WORDS_SQL = r"""
    SELECT doc_id, coalesce(text, '') AS text, regexp_extract_all(coalesce(text, ''), '[^\x20\x09-\x0D]+') AS words
    FROM documents
"""

SUBSTRING_DEDUP_SQL = f"""
    WITH split AS ({_WORDS_SQL}),
    placed AS (SELECT doc_id, unnest(words) AS word, unnest(range(len(words))) AS place, len(words) AS n FROM split),
    windows AS (
        SELECT doc_id, place,
            string_agg(word, ' ') OVER (
                PARTITION BY doc_id ORDER BY place ROWS BETWEEN CURRENT ROW AND {DEDUP_WINDOW_WORDS - 1} FOLLOWING) AS passage
        FROM placed QUALIFY place + {DEDUP_WINDOW_WORDS} <= n),
    repeated AS (SELECT doc_id, place FROM windows QUALIFY count(*) OVER (PARTITION BY passage) > 1),
    covered AS (SELECT doc_id, unnest(range(place, place + {DEDUP_WINDOW_WORDS})) AS place FROM repeated),
    kept AS (
        SELECT doc_id, count(*) AS n_kept, string_agg(word, ' ' ORDER BY place) AS kept_text
        FROM placed ANTI JOIN covered USING (doc_id, place) GROUP BY doc_id)
    SELECT doc_id, len(words) AS n_words, len(words) - coalesce(n_kept, 0) AS n_removed,
        sha256(coalesce(kept_text, '')) AS kept_sha256
    FROM split LEFT JOIN kept USING (doc_id)
"""

TEXT_MEASUREMENTS_SQL = rf"""
    WITH split AS ({_WORDS_SQL}),
    placed AS (SELECT doc_id, unnest(words) AS word, unnest(range(len(words))) AS place, len(words) AS n FROM split),
    windows AS (
        SELECT doc_id, place,
            string_agg(word, ' ') OVER (
                PARTITION BY doc_id ORDER BY place ROWS BETWEEN CURRENT ROW AND 4 FOLLOWING) AS passage
        FROM placed QUALIFY place + 5 <= n),
    repeated AS (SELECT doc_id, place FROM windows QUALIFY count(*) OVER (PARTITION BY doc_id, passage) > 1),
    covered AS (SELECT doc_id, unnest(range(place, place + 5)) AS place FROM repeated),
    repeats AS (SELECT doc_id, count(DISTINCT place) AS n_covered FROM covered GROUP BY doc_id),
    lined AS (
        SELECT *, [line FOR line IN string_split(text, chr(10)) IF regexp_matches(line, '[^\x20\x09-\x0D]')] AS lines
        FROM split)
    SELECT doc_id, len(words) AS n_words, length(regexp_replace(text, '[\x20\x09-\x0D]', '', 'g')) AS word_chars,
        len(regexp_extract_all(text, '[#*$%&|<>]')) AS n_symbols, len(lines) - len(list_distinct(lines)) AS n_dup_lines,
        coalesce(n_covered, 0) AS n_repeat_words, n_words < 10 OR 100 * n_repeat_words > 20 * n_words AS base_failed
    FROM lined LEFT JOIN repeats USING (doc_id)
"""
