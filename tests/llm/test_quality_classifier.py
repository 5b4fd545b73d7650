import numpy as np
import pytest
from pyspark.sql.functions import col, when

from taplake.llm import queries
from taplake.llm.quality_classifier import (
    fit_quality_model,
    filter_by_quality_score,
    minimize_risk,
    score_documents,
)
from taplake.llm.text_features import FEATURES, text_features
from taplake.sources.tables import read_table
from tests.llm.corpora import (
    documents,
    make_edge_case_rows,
    generate_prose,
    with_clashing_columns,
)
from tests.support import DATA_ROOT, assert_same_rows


def make_web_text(doc_id):
    """Generate clean prose for 70% of IDs and deliberately corrupted text for the rest."""
    text = generate_prose(doc_id, 60 + doc_id % 200)
    corrupted = {
        0: text.upper().replace(" ", "!! "),
        1: text.replace(" ", " | "),
        2: (text[:50] + "\n") * 20,
    }
    return corrupted.get(doc_id % 10, text)


@pytest.fixture(scope="module")
def model(spark):
    docs = documents(spark, [(i, make_web_text(i)) for i in range(1500)])
    trusted = documents(
        spark, [(i, None) for i in [*range(500), 7, 7] if i % 10 > 2] + [(None, None)]
    )
    return fit_quality_model(with_clashing_columns(docs), trusted, max_fit_rows=1000)


def test_prior_matches_fraction_of_clean_documents(model):
    assert model.prior == pytest.approx(0.7, abs=0.04)


def test_filter_keeps_only_clean_documents_in_unseen_data(spark, model):
    docs = with_clashing_columns(
        documents(spark, [(i, make_web_text(i)) for i in range(2000, 2200)])
    )
    assert_same_rows(
        filter_by_quality_score(docs, model), docs.filter("doc_id % 10 > 2")
    )


def test_scores_every_edge_case_row_using_only_text(spark, model):
    rows = make_edge_case_rows() + [(999, generate_prose(2, 60))]
    scored = score_documents(
        with_clashing_columns(documents(spark, rows)), model
    ).collect()
    assert len(scored) == len(rows) and all(0 <= row.score <= 1 for row in scored)
    assert len({(row.text or "", row.score) for row in scored}) == len(
        {text or "" for _, text in rows}
    )


def test_features_cover_the_end_of_a_long_text(spark):
    docs = documents(
        spark, [(1, "a b c d e " * 2), (2, "ab " * 200_000 + "!" * 200_000), (3, None)]
    )
    rows = docs.select("doc_id", text_features(col("text"))).collect()
    features = {
        doc_id: dict(zip(FEATURES, np.square(sqrt_values), strict=True))
        for doc_id, sqrt_values in rows
    }
    assert [
        features[1][f"repeated_runs_of_{length}"] for length in (1, 2, 5)
    ] == pytest.approx([5 / 10, 4 / 9, 1 / 6])
    assert features[2]["exclamations"] == 0.25
    assert set(features[3].values()) == {0}


@pytest.mark.parametrize("rows", [[], [(1, "a"), (None, None)]])
def test_keeps_all_rows_without_trusted_documents(spark, rows):
    docs = documents(spark, rows)
    assert_same_rows(
        filter_by_quality_score(docs, fit_quality_model(docs, docs.limit(0))), rows
    )


def test_keeps_all_rows_in_clean_corpus(spark):
    docs = documents(spark, [(i, generate_prose(i, 20 + i)) for i in range(300)])
    assert (
        filter_by_quality_score(
            docs, fit_quality_model(docs, docs.filter("doc_id % 4 = 0"))
        ).count()
        == 300
    )


def test_overparameterized_model_does_not_reject_all_unlabelled_rows():
    rng = np.random.default_rng(0)
    positives, unlabelled = (
        np.c_[rng.normal(size=(n_rows, 200)), np.ones(n_rows)] for n_rows in (20, 100)
    )
    probabilities = 1 / (
        1 + np.exp(-unlabelled @ minimize_risk(positives, unlabelled, 0.6))
    )
    assert probabilities.mean() == pytest.approx(0.6, abs=0.1)


def test_query_is_accurate_on_held_out_rows_without_label_leakage(spark, tmp_path):
    data_dir = str(DATA_ROOT / "sf0.01")
    labels = read_table(spark, data_dir, "labels")
    scores = queries.quality_scores(spark, data_dir)
    pass_rates = dict(
        scores.filter("held_out")
        .join(labels, "doc_id")
        .groupBy("quality")
        .avg("predicted")
        .collect()
    )
    assert pass_rates[1] > 0.97 and pass_rates[0] < 0.1

    flipped = when(queries.is_held_out(), 1 - col("quality")).otherwise(col("quality"))
    labels.withColumn("quality", flipped).write.parquet(f"{tmp_path}/labels.parquet")
    (tmp_path / "documents.parquet").symlink_to(f"{data_dir}/documents.parquet")
    assert_same_rows(queries.quality_scores(spark, str(tmp_path)), scores)
