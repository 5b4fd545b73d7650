"""Pipeline that turns raw documents into packed training sequences.

Every stage takes ``(spark, docs, sf_dir)`` and returns a DataFrame, which is materialized before the next stage runs.
All stages except the last preserve their input columns. See the operators in ``taplake.llm`` for how nulls, empty
texts and duplicate rows are handled. Every stage accepts an empty DataFrame.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import length

from taplake.llm.packing import pack_pieces
from taplake.llm.quality_classifier import filter_by_quality_score
from taplake.llm.quality_rules import filter_by_policy
from taplake.llm.queries import (
    DEDUP_WINDOW_WORDS,
    SEQUENCE_TOKENS,
    train_quality_model,
    read_documents,
    build_training_chunks,
)
from taplake.llm.simhash import drop_near_duplicates
from taplake.llm.substring_dedup import remove_repeated_spans
from taplake.sources.storage import replace_table, new_scratch_path, scratch_scope


def quality_rules(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that fail the default quality policy, including all with null or empty text."""
    return filter_by_policy(docs)


def quality_classifier(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Filter documents with a classifier trained on ``labels``. Keep all of them if there are no positive labels."""
    return filter_by_quality_score(docs, train_quality_model(spark, docs, sf_dir))


def near_dedup(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Remove exact and near duplicates, keeping the document with the lowest id in each cluster."""
    return drop_near_duplicates(docs)


def substring_dedup(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Remove the remaining duplicate spans. Documents are kept even if their text becomes empty."""
    deduped_df = remove_repeated_spans(docs, DEDUP_WINDOW_WORDS, with_counts=False)
    if "n_chars" not in docs.columns:
        return deduped_df
    return deduped_df.withColumn(
        "n_chars", length("text").cast(docs.schema["n_chars"].dataType)
    )


def best_fit_packing(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Tokenize the documents and assign each chunk of token ids to a position in a training sequence."""
    return pack_pieces(build_training_chunks(docs), SEQUENCE_TOKENS)


STAGES = [
    ("quality_rules", quality_rules),
    ("quality_classifier", quality_classifier),
    ("simhash_near_dedup", near_dedup),
    ("substring_dedup", substring_dedup),
    ("best_fit_packing", best_fit_packing),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the ``documents`` of a folder, keeping each one's result under ``spark.checkpoint.dir``."""
    docs = read_documents(spark, sf_dir)
    scratch_dir = new_scratch_path(spark, "corpus")
    for name, stage in STAGES:
        with scratch_scope(spark):
            docs = replace_table(stage(spark, docs, sf_dir), f"{scratch_dir}/{name}")
    return docs
