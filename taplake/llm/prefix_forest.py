"""Approximate nearest neighbour search by cosine similarity using an LSH forest (Bawa et al., "LSH Forest", 2005).

Each tree hashes vectors to random-hyperplane bit signatures and is stored as a sorted signature array, so a node is
a range of that array. A query descends every tree to its longest matching prefix, then ascends all trees synchronously
until it has enough candidates, which are scored exactly. Search depth therefore adapts to the local density.

Rows are hash-partitioned by id into bounded-size segments, each with its own forest, and every query block searches
every segment. Duplicate vectors therefore cause no task skew, and recall does not degrade as the table grows.
"""

import itertools
from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    coalesce,
    col,
    desc,
    exists,
    explode,
    forall,
    lit,
    pmod,
    row_number,
    sequence,
    size,
    xxhash64,
)

from taplake.llm.arrays import ragged_indices

SEGMENT_ROWS = 1 << 14
BLOCK_QUERIES = 1 << 12

_LABEL_BITS = 32

# Takes a segment's vectors and a block of queries, and yields the candidate row indices to score for each query.
CandidateGenerator = Callable[[np.ndarray, np.ndarray], Iterator[np.ndarray]]


@dataclass(frozen=True)
class PrefixForest:
    """An LSH forest in which each query collects an average of at least ``candidates_per_tree`` entries per tree.

    Increasing ``trees`` or ``candidates_per_tree`` improves recall.
    """

    trees: int = 256
    candidates_per_tree: int = 20
    seed: int = 0

    def candidates(
        self, vectors: np.ndarray, queries: np.ndarray, k: int
    ) -> Iterator[np.ndarray]:
        """Yield distinct candidate row indices for each query: more than ``k``, or all rows if there are too few."""
        signatures, row_indices, probes = self._grow(vectors, queries)
        min_candidates = self.trees * min(
            max(self.candidates_per_tree, k + 1), len(vectors)
        )
        depths = _longest_prefix_lengths(signatures, probes)
        starts, ends = np.zeros((2, *probes.shape), np.int64)
        needs_candidates = np.ones(len(queries), bool)
        for depth in range(depths.max(), -1, -1):
            active_idx = np.flatnonzero(needs_candidates & (depths >= depth))
            suffix_mask = np.uint32((1 << _LABEL_BITS - depth) - 1)
            for tree, probe in enumerate(probes[:, active_idx]):
                starts[tree, active_idx] = signatures[tree].searchsorted(
                    probe & ~suffix_mask
                )
                ends[tree, active_idx] = signatures[tree].searchsorted(
                    probe | suffix_mask, "right"
                )
            needs_candidates[active_idx] = (
                ends[:, active_idx] - starts[:, active_idx]
            ).sum(axis=0) < min_candidates

        for start, end in zip(starts.T, ends.T, strict=True):
            tree, offset = ragged_indices(end - start)
            is_candidate = np.zeros(len(vectors), bool)
            is_candidate[row_indices[tree, start[tree] + offset]] = True
            yield np.flatnonzero(is_candidate)

    def _grow(
        self, vectors: np.ndarray, queries: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Build the forest and return each tree's sorted signatures, their row indices, and the query signatures."""
        rng = np.random.default_rng(self.seed)
        dimensions = vectors.shape[1]
        points = np.vstack([vectors, queries]).astype(np.float32)
        signatures, row_indices = np.empty((2, self.trees, len(vectors)), np.uint32)
        probes = np.empty((self.trees, len(queries)), np.uint32)
        for tree in range(self.trees):
            # Orthogonal hyperplanes partition the space more evenly than independently sampled ones.
            planes = np.linalg.qr(
                rng.standard_normal((max(dimensions, _LABEL_BITS), _LABEL_BITS))
            ).Q[:dimensions]
            hashes = (
                np.packbits(points @ planes.astype(np.float32) > 0)
                .view(">u4")
                .astype(np.uint64)
            )
            entries = np.sort(
                hashes[: len(vectors)] << 32 | np.arange(len(vectors), dtype=np.uint64)
            )
            signatures[tree], row_indices[tree], probes[tree] = (
                entries >> 32,
                entries & 0xFFFFFFFF,
                hashes[len(vectors) :],
            )
        return signatures, row_indices, probes


def _longest_prefix_lengths(signatures: np.ndarray, probes: np.ndarray) -> np.ndarray:
    """Return each query's longest matching prefix length across all trees.

    Within a tree, the longest match is adjacent to the insertion point of the query's signature.
    """
    min_xor = np.full(probes.shape[1], np.iinfo(np.uint32).max, np.uint32)
    for tree, probe in zip(signatures, probes, strict=True):
        adjacent_signatures = tree.take(
            tree.searchsorted(probe) - [[1], [0]], mode="clip"
        )
        min_xor = np.minimum(min_xor, (adjacent_signatures ^ probe).min(axis=0))
    return _LABEL_BITS - np.frexp(min_xor)[1]


def find_nearest_neighbours(
    vectors_df: DataFrame,
    queries_df: DataFrame,
    k: int,
    forest: PrefixForest = PrefixForest(),
    segment_rows: int = SEGMENT_ROWS,
    block_queries: int = BLOCK_QUERIES,
) -> DataFrame:
    """Return the approximate ``k`` nearest neighbours of each query.

    Both inputs need ``vec_id`` and ``embedding``; other columns are ignored. The output has ``query_id``, ``rank``
    (one-based), ``vec_id`` and the cosine ``score``. Self-matches by id are excluded and ties are broken by lowest id.
    If there are fewer than ``k`` other rows, all are returned. Only vectors of the same dimension are compared.

    Rows are skipped if the id is null, or the vector is null, zero or has a null or non-finite component. Rows are
    deduplicated by id and dimension, using a hash as the tiebreaker. If either input is empty, so is the result.
    """
    if forest.trees < 1:
        raise ValueError("A forest needs a tree")
    return _search_top_k(
        vectors_df,
        queries_df,
        k,
        lambda *args: forest.candidates(*args, k),
        segment_rows,
        block_queries,
    )


def measure_recall(
    vectors_df: DataFrame, queries_df: DataFrame, results_df: DataFrame, k: int
) -> float:
    """Return the recall@k of ``results_df`` against a brute-force search, or 1 if there are no true neighbours."""

    def get_all_candidates(
        segment: np.ndarray, block: np.ndarray
    ) -> Iterator[np.ndarray]:
        return itertools.repeat(np.arange(len(segment)), len(block))

    exact_df = _search_top_k(
        vectors_df, queries_df, k, get_all_candidates, SEGMENT_ROWS, BLOCK_QUERIES
    )
    hits_df = exact_df.join(
        results_df.select("query_id", "vec_id", lit(1).alias("hit")),
        ["query_id", "vec_id"],
        "left",
    )
    return hits_df.agg(coalesce(avg(coalesce("hit", lit(0))), lit(1.0))).first()[0]


def _search_top_k(
    vectors_df: DataFrame,
    queries_df: DataFrame,
    k: int,
    candidate_fn: CandidateGenerator,
    segment_rows: int,
    block_queries: int,
) -> DataFrame:
    if min(k, segment_rows, block_queries) < 1:
        raise ValueError("k, segment_rows and block_queries must be positive")
    bucket_counts = {
        "segment": vectors_df.count() // segment_rows + 1,
        "block": queries_df.count() // block_queries + 1,
    }

    def bucket_and_replicate(df: DataFrame, bucket_col: str, replica_col: str):
        bucket_id = pmod(xxhash64("vec_id"), bucket_counts[bucket_col]).cast("int")
        replica_id = explode(sequence(lit(0), lit(bucket_counts[replica_col] - 1)))
        return (
            _filter_valid_vectors(df)
            .withColumn(bucket_col, bucket_id)
            .withColumn(replica_col, replica_id)
            .groupBy("length", "segment", "block")
        )

    def search_segment(segment: pa.Table, block: pa.Table) -> pa.Table:
        return _top_k_in_segment(segment, block, k, candidate_fn)

    cogrouped = bucket_and_replicate(vectors_df, "segment", "block").cogroup(
        bucket_and_replicate(queries_df, "block", "segment")
    )
    local_top_k_df = cogrouped.applyInArrow(
        search_segment, "query_id long, vec_id long, score double"
    )
    rank = row_number().over(
        Window.partitionBy("query_id").orderBy(desc("score"), "vec_id")
    )
    return local_top_k_df.select(
        "query_id", rank.alias("rank"), "vec_id", "score"
    ).filter(col("rank") <= k)


def _filter_valid_vectors(df: DataFrame) -> DataFrame:
    def is_finite(component: Column) -> Column:
        return coalesce(F.abs(component) < float("inf"), lit(False))

    is_valid = forall("embedding", is_finite) & exists(
        "embedding", lambda component: component != 0
    )
    return df.filter(col("vec_id").isNotNull() & is_valid).select(
        col("vec_id").cast("long"),
        "embedding",
        size("embedding").alias("length"),
        F.hash("embedding").alias("tie"),
    )


def _extract_ids_and_vectors(table: pa.Table) -> tuple[np.ndarray, np.ndarray]:
    """Return sorted distinct ids and their vectors, each scaled by a power of two to avoid overflow when squared."""
    table = table.sort_by([("vec_id", "ascending"), ("tie", "ascending")])
    ids, first_indices = np.unique(table["vec_id"].to_numpy(), return_index=True)
    components = (
        table["embedding"].take(first_indices).combine_chunks().flatten().to_numpy()
    )
    vectors = components.reshape(len(ids), -1).astype(np.float64)
    return ids, np.ldexp(
        vectors, -np.frexp(np.abs(vectors).max(axis=1, keepdims=True))[1]
    )


def _top_k_in_segment(
    segment: pa.Table, block: pa.Table, k: int, candidate_fn: CandidateGenerator
) -> pa.Table:
    results = [(np.empty(0, np.int64), np.empty(0, np.int64), np.empty(0))]
    if segment.num_rows and block.num_rows:
        (ids, vectors), (query_ids, queries) = _extract_ids_and_vectors(
            segment
        ), _extract_ids_and_vectors(block)
        # Unlike a matrix product, einsum sums every row in the same order, so identical vectors tie exactly.
        norms = np.sqrt(np.einsum("ij,ij->i", vectors, vectors))
        for query_id, query, candidates in zip(
            query_ids, queries, candidate_fn(vectors, queries), strict=True
        ):
            candidates = candidates[ids[candidates] != query_id]
            scores = np.einsum("ij,j->i", vectors[candidates], query) / (
                norms[candidates] * np.linalg.norm(query)
            )
            shortlist = np.flatnonzero(
                scores >= (np.partition(scores, -k)[-k] if len(scores) > k else -np.inf)
            )
            top_k = shortlist[np.argsort(-scores[shortlist], kind="stable")[:k]]
            results.append(
                (np.full(len(top_k), query_id), ids[candidates[top_k]], scores[top_k])
            )
    return pa.table(
        [np.concatenate(column) for column in zip(*results, strict=True)],
        ["query_id", "vec_id", "score"],
    )
