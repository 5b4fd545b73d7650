"""Record linkage: group listings of the same business by shared id, phone or website.

Groups are connected components, computed with the alternating large-star/small-star algorithm of Kiveris et al.,
"Connected Components in MapReduce and Beyond" (2014). Edges always point from a ``child`` to a lower ``parent``.
"""

import itertools
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_min,
    coalesce,
    col,
    count,
    explode,
    posexplode,
    regexp_replace,
    when,
)

from taplake.functions.places import trim_and_lower
from taplake.operators.counts import count_by
from taplake.operators.joins import null_safe_lookup
from taplake.sources.storage import materialize, replace_table, new_scratch_path

# Maximum number of Arrow batches (10,000 edges each by default) that a task holds in memory at once.
_BATCHES_PER_CHUNK = 200


def group_related_listings(records: DataFrame) -> DataFrame:
    """Return each record's ``group_id`` (the minimum ``record_id`` in its component) and ``group_size``.

    Each shared value is represented by the minimum id of the records that have it, and only records that
    connect different representatives produce an edge. A chain with a million listings under one website
    therefore collapses to a single graph node.
    """
    linked = materialize(_min_ids_per_shared_value(records), "links")
    min_id = array_min("holders")
    edges = linked.select(
        explode("holders").alias("child"), min_id.alias("parent")
    ).filter("child != parent")
    roots = connected_components(edges.distinct())
    members = null_safe_lookup(
        linked.select("record_id", min_id.alias("child")), roots, ["child"]
    ).select("record_id", coalesce("parent", "child").alias("group_id"))
    grouped = null_safe_lookup(
        members, count_by(members, ["group_id"], "group_size"), ["group_id"]
    )
    return (
        records.select("record_id")
        .join(grouped, "record_id", "left")
        .withColumn("group_id", coalesce("group_id", "record_id"))
        .fillna({"group_size": 1})
    )


def _min_ids_per_shared_value(records: DataFrame) -> DataFrame:
    """Return one row per record that shares a value, with each shared value's minimum ``record_id`` in ``holders``."""
    match_keys = [
        col("id"),
        regexp_replace("phone", "[^0-9]+", ""),
        trim_and_lower(col("website_url")),
    ]
    values = records.select(
        "record_id", posexplode(array(*match_keys)).alias("kind", "value")
    ).filter("value != ''")
    shared_values = (
        values.groupBy("kind", "value")
        .agg(F.min("record_id").alias("holder"), count("*").alias("uses"))
        .filter(col("uses") > 1)
    )
    min_ids = [
        F.min(when(col("kind") == key_index, col("holder")))
        for key_index in range(len(match_keys))
    ]
    matches = null_safe_lookup(values, shared_values, ["kind", "value"], "inner")
    return matches.groupBy("record_id").agg(array(*min_ids).alias("holders"))


def connected_components(edges: DataFrame) -> DataFrame:
    """Return one edge from each non-root node to its root, the minimum node of its component.

    The number of iterations is logarithmic in component size. Each iteration is checkpointed to scratch
    storage, which truncates the lineage and limits recomputation after an executor loss to one iteration.
    """
    checkpoint_dir = new_scratch_path(edges.sparkSession, "components")
    for iteration in itertools.count():
        compressed = edges.hint("rebalance", "parent").mapInArrow(
            _compress_paths, "child long, parent long"
        )
        edges = replace_table(compressed, f"{checkpoint_dir}/pass-{iteration % 2}")
        if _is_star_forest(edges):
            return edges
        edges = _small_star(_large_star(edges))


def _large_star(edges: DataFrame) -> DataFrame:
    """Reconnect each node's children to its minimum parent."""
    min_parents = edges.groupBy(col("child").alias("parent")).agg(
        F.min("parent").alias("lowest")
    )
    return (
        null_safe_lookup(edges, min_parents, ["parent"])
        .select("child", coalesce("lowest", "parent").alias("parent"))
        .distinct()
    )


def _small_star(edges: DataFrame) -> DataFrame:
    """Connect each node and its other parents to its minimum parent."""
    min_parents = edges.groupBy("child").agg(F.min("parent").alias("lowest"))
    child = when(col("parent") == col("lowest"), col("child")).otherwise(col("parent"))
    return (
        null_safe_lookup(edges, min_parents, ["child"])
        .select(child.alias("child"), col("lowest").alias("parent"))
        .distinct()
    )


def _is_star_forest(edges: DataFrame) -> bool:
    """Return whether every child has degree 1, meaning it has one parent and no children."""
    endpoints = edges.select(
        posexplode(array("parent", "child")).alias("is_child", "node")
    )
    degrees = endpoints.groupBy("node").agg(
        F.max("is_child").alias("is_child"), count("*").alias("edges")
    )
    return degrees.filter("is_child = 1 AND edges > 1").isEmpty()


def _compress_paths(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Replace each bounded chunk of edges with an equivalent star forest to reduce the number of iterations."""
    for chunk in itertools.batched(batches, _BATCHES_PER_CHUNK):
        table = pa.Table.from_batches(chunk)
        yield pa.record_batch(
            list(spanning_stars(np.stack([table["child"], table["parent"]]))),
            ["child", "parent"],
        )


def spanning_stars(edges: np.ndarray) -> np.ndarray:
    """Convert a (2, n) edge array to a star forest: children in row 0, their component's minimum node in row 1."""
    nodes, endpoints = np.unique(edges, return_inverse=True)
    endpoints = endpoints.reshape(edges.shape)
    parents = np.arange(len(nodes))
    while not np.array_equal(*(roots := parents[endpoints])):
        np.minimum.at(parents, roots.max(axis=0), roots.min(axis=0))
        while not np.array_equal(parents, grandparents := parents[parents]):
            parents = grandparents
    is_child = parents != np.arange(len(nodes))
    return np.stack([nodes[is_child], nodes[parents[is_child]]])
