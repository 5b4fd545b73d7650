import numpy as np
import pytest

from taplake.llm import queries
from taplake.llm.prefix_forest import (
    PrefixForest,
    measure_recall,
    find_nearest_neighbours,
)
from taplake.sources.tables import read_table
from tests.llm.corpora import with_clashing_columns
from tests.support import DATA_ROOT, assert_same_rows, table

VECTORS_SCHEMA = "vec_id long, embedding array<double>"


def test_query_reaches_90_percent_recall_with_exact_scores(spark):
    data_dir = str(DATA_ROOT / "sf0.1")
    vectors_df = read_table(spark, data_dir, "embeddings")
    matrix = np.array([row.embedding for row in vectors_df.orderBy("vec_id").collect()])
    matrix /= np.linalg.norm(matrix, axis=1, keepdims=True)
    cosines = matrix @ matrix.T - 3 * np.eye(len(matrix))
    ground_truth = {
        (query_id, vec_id)
        for query_id in range(0, len(matrix), 50)
        for vec_id in np.argsort(-cosines[query_id])[:5]
    }

    result_df = queries.forest_neighbours(spark, data_dir)
    rows = result_df.orderBy("query_id", "rank").collect()
    recall = len(ground_truth & {(row.query_id, row.vec_id) for row in rows}) / len(
        ground_truth
    )
    assert (
        recall >= 0.9
        and measure_recall(
            vectors_df, vectors_df.filter("vec_id % 50 = 0"), result_df, 5
        )
        == recall
    )
    assert [row.rank for row in rows] == [1, 2, 3, 4, 5] * 40
    assert rows == sorted(rows, key=lambda row: (row.query_id, -row.score))
    assert [row.score for row in rows] == pytest.approx(
        [cosines[row.query_id, row.vec_id] for row in rows], abs=1e-12
    )


def test_full_unclustered_segment_keeps_high_recall_and_prunes_most_vectors():
    vectors, query_vectors = np.split(
        np.random.default_rng(0).normal(size=(16_584, 64)), [16_384]
    )
    vectors /= np.linalg.norm(vectors, axis=1, keepdims=True)
    candidates = list(PrefixForest().candidates(vectors, query_vectors, 5))
    hits = [
        np.isin(np.argsort(-vectors @ query)[:5], indices)
        for query, indices in zip(query_vectors, candidates, strict=True)
    ]
    assert np.mean(hits) > 0.93 and np.mean(
        [len(indices) for indices in candidates]
    ) < 0.45 * len(vectors)


def test_query_in_dense_cluster_returns_only_in_cluster_candidates():
    rng = np.random.default_rng(0)
    vectors = np.vstack(
        [1 + 0.01 * rng.normal(size=(100, 32)), rng.normal(size=(3000, 32))]
    )
    (indices,) = PrefixForest(trees=16).candidates(vectors, vectors[:1], 5)
    assert len(indices) > 5 and indices.max() < 100


def test_ties_are_broken_by_lowest_id_across_segments_and_blocks(spark):
    rng = np.random.default_rng(0)
    duplicate_vector = rng.normal(size=7).tolist()
    vectors_df = table(
        spark,
        VECTORS_SCHEMA,
        [
            (n, duplicate_vector if n % 3 == 0 else rng.normal(size=7).tolist())
            for n in range(600)
        ],
    )
    result_df = find_nearest_neighbours(
        vectors_df,
        vectors_df.filter("vec_id IN (0, 6, 300)"),
        3,
        PrefixForest(8),
        100,
        1,
    )
    nearest_ids = {0: (3, 6, 9), 6: (0, 3, 9), 300: (0, 3, 6)}
    expected = [
        (query_id, *row)
        for query_id, ids in nearest_ids.items()
        for row in enumerate(ids, 1)
    ]
    assert_same_rows(result_df.drop("score"), expected)


def test_invalid_rows_are_ignored(spark):
    invalid_embeddings = [
        None,
        [],
        [0.0, 0.0],
        [1.0, None],
        [1.0, float("nan")],
        [float("-inf"), 1.0],
    ]
    rows = [
        (1, [1.0, 0.0]),
        (1, [1.0, 0.0]),
        (2, [3e300, 4e300]),
        (3, [-1e-300, 0.0]),
        (4, [1.0]),
        (None, [1.0, 0.0]),
    ]
    vectors_df = with_clashing_columns(
        table(spark, VECTORS_SCHEMA, rows + list(enumerate(invalid_embeddings, 10)))
    )
    expected = [
        (1, 1, 2, 0.6),
        (1, 2, 3, -1.0),
        (2, 1, 1, 0.6),
        (2, 2, 3, -0.6),
        (3, 1, 2, -0.6),
        (3, 2, 1, -1.0),
    ]
    assert_same_rows(find_nearest_neighbours(vectors_df, vectors_df, 5), expected)
    assert find_nearest_neighbours(vectors_df.limit(0), vectors_df, 5).collect() == []
    assert find_nearest_neighbours(vectors_df, vectors_df.limit(0), 5).collect() == []
