"""Predict missing brewery types from name tokens and which optional fields are populated.

The naive Bayes model is stored as a table and applied with a join, so it scales to any number of words and types.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    coalesce,
    col,
    concat,
    explode,
    lit,
    log,
    log1p,
    regexp_extract_all,
    struct,
    when,
)

from taplake.catalog import TYPE
from taplake.functions.places import is_missing, trim_and_lower
from taplake.models.splits import TRAIN, data_split
from taplake.operators.counts import count_by
from taplake.operators.joins import null_safe_lookup
from taplake.sources.storage import materialize

_OPTIONAL_FIELDS = ("street", "phone", "website_url", "longitude")

# Every record has this feature, so its counts give the class priors and every type is scored for every record.
_BIAS_FEATURE = "*"


def _explode_features() -> Column:
    name = trim_and_lower(coalesce("name", lit("")))
    words = array_distinct(regexp_extract_all(name, lit(r"[\p{L}\p{M}\p{Nd}]+"), 0))
    presence_flags = [
        when(col(field).isNull(), f"-{field}").otherwise(f"+{field}")
        for field in _OPTIONAL_FIELDS
    ]
    return explode(concat(words, array(lit(_BIAS_FEATURE), *presence_flags))).alias(
        "clue"
    )


def train_type_model(labeled: DataFrame, smoothing: float = 20.0) -> DataFrame:
    """Train on labeled records and return one row per observed pair of feature (``clue``) and ``known_type``.

    A type's score is the sum of ``weight`` over a record's features. Each feature gets ``smoothing`` pseudo-counts,
    distributed by class prior, to downweight rare words, which are usually proper names.
    """
    counts = materialize(
        count_by(
            labeled.select("known_type", _explode_features()),
            ["clue", "known_type"],
            "uses",
        ),
        "clues",
    )
    type_counts = counts.filter(col("clue") == _BIAS_FEATURE)
    priors = type_counts.select(
        "known_type",
        (col("uses") / type_counts.agg(F.sum("uses")).scalar()).alias("share"),
    )
    feature_weight = log1p(col("uses") / (smoothing * col("share")))
    weight = when(col("clue") == _BIAS_FEATURE, log("share")).otherwise(feature_weight)
    # Decimal sums are order-independent, which keeps tie-breaking deterministic across runs.
    decimal_weight = weight.cast("decimal(8,6)").alias("weight")
    return null_safe_lookup(counts, priors, ["known_type"]).select(
        "clue", "known_type", decimal_weight
    )


def apply_type_model(model: DataFrame, records: DataFrame) -> DataFrame:
    """Add ``predicted_type``, which is null only if the model is empty. ``record_id`` must be unique."""
    scores = (
        records.select("record_id", _explode_features())
        .join(model, "clue")
        .groupBy("record_id", "known_type")
        .agg(F.sum("weight").alias("score"))
    )
    prediction = F.max(struct("score", "known_type"))["known_type"].alias(
        "predicted_type"
    )
    return records.join(
        scores.groupBy("record_id").agg(prediction), "record_id", "left"
    )


def train_and_predict_types(records: DataFrame) -> DataFrame:
    """Fit on the training split and add ``known_type``, ``data_split`` and ``predicted_type`` to all records."""
    known_type = when(~is_missing(col(TYPE)), trim_and_lower(col(TYPE)))
    dataset = records.withColumns(
        {"known_type": known_type, "data_split": data_split(known_type.isNotNull())}
    )
    return apply_type_model(
        train_type_model(dataset.filter(col("data_split") == TRAIN)), dataset
    )
