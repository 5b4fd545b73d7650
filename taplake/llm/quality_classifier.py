"""A positive-unlabelled (PU) quality classifier trained on trusted documents and unlabelled text, without negatives.

Unlabelled text is a mixture of positives (high quality) and negatives (low quality). Given the positive class prior,
the loss on negatives can be estimated as the unlabelled loss minus the prior-weighted loss on trusted text. Training
minimizes the resulting risk with that estimate clamped at zero (Kiryo et al., "Positive-Unlabeled Learning with
Non-Negative Risk Estimator", 2017). The prior comes from best bin estimation (Garg et al., "Mixture Proportion
Estimation and PU Learning", 2021).
"""

from dataclasses import dataclass

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    aggregate,
    col,
    count,
    exp,
    floor,
    lit,
    pmod,
    when,
    xxhash64,
    zip_with,
)

from taplake.llm.frames import unique_column_name
from taplake.llm.text_features import FEATURES, text_features
from taplake.operators.joins import null_safe_lookup
from taplake.sources.storage import replace_table, temporary_folder

MAX_FIT_ROWS = 50_000
THRESHOLD = 0.7

_TRAINING_STEPS = 400
_LEARNING_RATE = 0.05
# L2 penalties, divided by the trusted row count. Ranking needs only the weight direction, so its penalty is stronger.
_PENALTY, _RANKER_PENALTY = 1.0, 5.0
_SCORE_BINS = 1000
_SAMPLE_HASH_RANGE = 1 << 52


@dataclass(frozen=True)
class QualityModel:
    """A logistic model over text features. ``prior`` is the estimated fraction of high-quality unlabelled text."""

    weights: tuple[float, ...]
    bias: float
    prior: float

    def score(self, features: Column) -> Column:
        products = zip_with(
            features, lit(list(self.weights)), lambda feature, weight: feature * weight
        )
        return 1 / (
            1
            + exp(
                -aggregate(products, lit(self.bias), lambda acc, product: acc + product)
            )
        )


def fit_quality_model(
    docs_df: DataFrame, trusted_df: DataFrame, max_fit_rows: int = MAX_FIT_ROWS
) -> QualityModel:
    """Fit a model with all of ``docs_df`` as unlabelled data and rows whose ``doc_id`` is in ``trusted_df`` as positives.

    Weights are fitted on a hash-based sample of at most ``max_fit_rows`` rows from each set. The prior is estimated
    over all rows. Null ids are never trusted and trusted ids are deduplicated, but duplicate documents are counted
    separately. If there are no trusted documents, or no evidence of low-quality text, the model accepts every
    document.
    """
    features_df = docs_df.select("doc_id", text_features(col("text")).alias("features"))
    labels_df = (
        trusted_df.select("doc_id")
        .dropna()
        .distinct()
        .withColumn("is_trusted", lit(True))
    )
    with temporary_folder(docs_df.sparkSession, "features") as temp_dir:
        fold = xxhash64("features") % 2 == 0
        train_df = replace_table(
            null_safe_lookup(features_df, labels_df, ["doc_id"]).withColumn(
                "fold", fold
            ),
            temp_dir,
        )
        (positives, positive_fold), (unlabelled, unlabelled_fold) = (
            _sample_by_hash(subset_df, max_fit_rows)
            for subset_df in (train_df.filter("is_trusted"), train_df)
        )
        # With a prior of 0.5, the risk reduces to classifying trusted vs. unlabelled rows, which ranks text by quality.
        # In-sample scores for trusted rows would be inflated, so each fold is scored by the other fold's ranker.
        ranker_0, ranker_1 = (
            _fit_logistic_model(
                positives[positive_fold == fold_id],
                unlabelled[unlabelled_fold == fold_id],
                0.5,
                _RANKER_PENALTY,
            )
            for fold_id in (False, True)
        )
        out_of_fold_score = when(
            col("fold"), ranker_0.score(col("features"))
        ).otherwise(ranker_1.score(col("features")))
        prior = _estimate_prior(train_df, out_of_fold_score) if len(positives) else 1.0
    return _fit_logistic_model(positives, unlabelled, prior)


def score_documents(docs_df: DataFrame, model: QualityModel) -> DataFrame:
    """Add a quality ``score`` from 0 (low) to 1 (high), based only on the full text. Null text is scored as empty."""
    return docs_df.withColumn("score", model.score(text_features(col("text"))))


def filter_by_quality_score(
    docs_df: DataFrame, model: QualityModel, threshold: float = THRESHOLD
) -> DataFrame:
    """Return the rows that score at least ``threshold``, with their columns unchanged."""
    features_col = unique_column_name(docs_df, "features")
    features_df = docs_df.withColumn(features_col, text_features(col("text")))
    return features_df.filter(model.score(col(features_col)) >= threshold).drop(
        features_col
    )


def minimize_risk(
    positives: np.ndarray,
    unlabelled: np.ndarray,
    prior: float,
    penalty: float = _PENALTY,
) -> np.ndarray:
    """Minimize the non-negative PU risk under sigmoid loss using Adam, and return the weights.

    The last column of both inputs must be all ones, for the bias term.
    """
    weights, first_moment, second_moment = np.zeros((3, positives.shape[1]))

    def compute_mean_score_and_grad(features: np.ndarray) -> tuple[float, np.ndarray]:
        scores = 0.5 + 0.5 * np.tanh(features @ weights / 2)
        return scores.mean(), (scores * (1 - scores)) @ features / len(features)

    for step in range(1, _TRAINING_STEPS + 1):
        (positive_mean, positive_grad), (unlabelled_mean, unlabelled_grad) = map(
            compute_mean_score_and_grad, (positives, unlabelled)
        )
        gradient = (
            penalty / len(positives) * np.append(weights[:-1], 0)
            - prior * positive_grad
        )
        if unlabelled_mean - prior * positive_mean > 0:
            gradient += unlabelled_grad - prior * positive_grad
        first_moment = 0.9 * first_moment + 0.1 * gradient
        second_moment = 0.99 * second_moment + 0.01 * gradient**2
        weights -= (
            _LEARNING_RATE
            * first_moment
            / (1 - 0.9**step)
            / (np.sqrt(second_moment / (1 - 0.99**step)) + 1e-9)
        )
    return weights


def _fit_logistic_model(
    positives: np.ndarray,
    unlabelled: np.ndarray,
    prior: float,
    penalty: float = _PENALTY,
) -> QualityModel:
    if prior == 1 or not len(positives) or not len(unlabelled):
        return QualityModel((0.0,) * len(FEATURES), float("inf"), 1.0)
    mean = unlabelled.mean(axis=0)
    std = np.maximum(unlabelled.std(axis=0), 0.01)
    standardized = (
        np.c_[(features - mean) / std, np.ones(len(features))]
        for features in (positives, unlabelled)
    )
    *weights, bias = minimize_risk(*standardized, prior, penalty)
    return QualityModel(
        tuple((weights / std).tolist()), float(bias - (weights / std) @ mean), prior
    )


def _sample_by_hash(df: DataFrame, limit: int) -> tuple[np.ndarray, np.ndarray]:
    """Return the features and folds of up to ``limit`` rows with the lowest hashes.

    A prefilter ensures that only about ``2 * limit`` rows reach the task that makes the final selection.
    """
    row_hash = pmod(xxhash64("doc_id", "features"), _SAMPLE_HASH_RANGE)
    candidates_df = df.filter(
        row_hash < _SAMPLE_HASH_RANGE * (2 * limit + 100) / max(df.count(), 1)
    )
    sample = (
        candidates_df.orderBy(row_hash)
        .limit(limit)
        .select("features", "fold")
        .toArrow()
    )
    features = sample["features"].combine_chunks().flatten().to_numpy()
    return features.reshape(-1, len(FEATURES)), sample["fold"].to_numpy()


def _estimate_prior(df: DataFrame, score: Column) -> float:
    """Estimate the positive class prior using best bin estimation.

    Above a score threshold that only positives reach, the prior is the fraction of unlabelled rows divided by the
    fraction of trusted rows. The threshold minimizes an upper confidence bound on that ratio. By chance, up to 3/n of
    positives may resemble none of the n trusted documents, so 3/n is added to avoid dropping rows from a clean corpus.
    """
    histogram = (
        df.groupBy(floor(score * _SCORE_BINS))
        .agg(count("*"), count("is_trusted"))
        .collect()
    )
    tail_counts = np.cumsum(np.array(sorted(histogram, reverse=True))[:, 1:], axis=0)
    unlabelled_frac, trusted_frac = (
        tail_counts[tail_counts[:, 1] > 0] / tail_counts[-1]
    ).T
    margin = np.sqrt(np.log(40) / (2 * tail_counts[-1])).sum()
    best_bin = np.argmin((unlabelled_frac + margin) / trusted_frac)
    return min(
        1.0,
        float(
            unlabelled_frac[best_bin] / trusted_frac[best_bin] + 3 / tail_counts[-1, 1]
        ),
    )
