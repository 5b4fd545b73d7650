"""Co-locate linked documents in equal-sized shards using balanced label propagation (Ugander and Backstrom, 2013).

Linked documents are first assigned round-robin. In each pass they propose a move to the shard with the most of their
neighbours, and quotas accept as many moves as shard capacities allow. Unlinked documents do not affect the edge cut,
so they skip the passes and fill the remaining capacity. Only built-in Spark functions are used.
"""

import itertools
import math
from collections.abc import Iterable, Sequence

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    desc,
    greatest,
    least,
    lit,
    pmod,
    size,
    sort_array,
    split,
    struct,
    when,
    xxhash64,
)

from taplake.llm.frames import unique_column_name, with_rank
from taplake.operators.joins import null_safe_lookup
from taplake.sources.storage import replace_table, new_scratch_path, temporary_folder

MAX_PASSES = 20
TOLERANCE = 0.01


def build_group_edges(docs: DataFrame, group_key: Column) -> DataFrame:
    """Build an edge from each ``doc_id`` to ``other_id``, the lowest id in its group. Null group keys are ignored."""
    members = docs.select("doc_id", group_key.alias("group")).dropna()
    groups = members.groupBy("group").agg(
        F.min("doc_id").alias("other_id"), F.count("*").alias("members")
    )
    linked = null_safe_lookup(members, groups.filter("members > 1"), ["group"], "inner")
    return linked.filter("doc_id != other_id").select("doc_id", "other_id")


def assign_shards(
    docs: DataFrame,
    links: DataFrame,
    num_shards: int,
    max_passes: int = MAX_PASSES,
    tolerance: float = TOLERANCE,
) -> DataFrame:
    """Add each row's ``shard`` and its contiguous, zero-based ``slot`` in it. Shard sizes differ by at most one row.

    ``links`` holds undirected edges as ``doc_id`` and ``other_id``. Iteration stops once a pass after the first moves
    at most a ``tolerance`` fraction of the linked documents, or after ``max_passes``. Shards are balanced after any
    number of passes. A group too large for one shard fills one, and its remaining rows stay spread over the others.

    Every row is assigned. Rows with a null or duplicate id are treated as unlinked. Duplicate links, self-loops and
    links to unknown documents are ignored. Empty input gives empty output. ``docs`` is scanned several times and
    all its columns are shuffled, so pass a materialized table without the text column where possible.
    """
    if num_shards < 1:
        raise ValueError("shards must be positive")
    num_rows = docs.count()
    capacities = [
        (num_rows + num_shards - 1 - shard) // num_shards for shard in range(num_shards)
    ]
    assignments_dir = new_scratch_path(docs.sparkSession, "placements")
    with temporary_folder(docs.sparkSession, "passes") as temp_dir:
        edges = replace_table(_symmetrize_edges(links), f"{temp_dir}/edges")
        assignments = replace_table(
            _assign_initial_shards(docs, edges, num_shards), f"{assignments_dir}/0"
        )
        free_slots = _remaining_capacities(assignments, capacities)
        for pass_number in range(1, max_passes + 1):
            proposals = replace_table(
                _propose_moves(edges, assignments, free_slots, pass_number),
                f"{temp_dir}/wishes",
            )
            if proposals.isEmpty():
                break
            eligible_moves = replace_table(
                _drop_conflicting_moves(proposals, edges), f"{temp_dir}/unopposed"
            )
            quotas = replace_table(
                _compute_move_quotas(eligible_moves, free_slots), f"{temp_dir}/quotas"
            )
            if not (num_moves := quotas.agg(F.sum("quota")).first()[0]):
                break
            updated = assignments.join(
                _apply_move_quotas(eligible_moves, quotas), "node", "left"
            )
            updated = updated.select("node", coalesce("target", "shard").alias("shard"))
            assignments = replace_table(updated, f"{assignments_dir}/{pass_number % 2}")
            free_slots = _remaining_capacities(assignments, capacities)
            # Don't treat the first pass as converged: it may move only hub nodes, whose neighbours move next.
            if (
                num_moves <= tolerance * (num_rows - sum(free_slots))
                and pass_number > 1
            ):
                break
    return _fill_shards(docs, assignments, free_slots, capacities)


def _symmetrize_edges(links: DataFrame) -> DataFrame:
    both_directions = (
        "stack(2, doc_id, other_id, other_id, doc_id) AS (node, neighbour)"
    )
    return links.filter("doc_id != other_id").selectExpr(both_directions).distinct()


def _assign_initial_shards(
    docs: DataFrame, edges: DataFrame, num_shards: int
) -> DataFrame:
    """Assign linked documents with a unique id round-robin. Other nodes get no shard, so joins drop their edges."""
    unique_ids = docs.groupBy(col("doc_id").alias("node")).count().filter("count = 1")
    nodes = with_rank(
        edges.select("node").distinct().join(unique_ids, "node"),
        "rank",
        [],
        [col("node")],
    )
    return nodes.select("node", (col("rank") % num_shards).cast("int").alias("shard"))


def _remaining_capacities(
    assignments: DataFrame, capacities: Sequence[int]
) -> list[int]:
    shard_sizes = dict(assignments.groupBy("shard").count().collect())
    return [
        capacity - shard_sizes.get(shard, 0)
        for shard, capacity in enumerate(capacities)
    ]


def _long_array_literal(values: Iterable[int]) -> Column:
    return split(lit(",".join(map(str, values))), ",").cast("array<long>")


def _propose_moves(
    edges: DataFrame,
    assignments: DataFrame,
    free_slots: Sequence[int],
    pass_number: int,
) -> DataFrame:
    """Return nodes with more neighbours in a ``target`` than in their own ``shard``. ``gain`` is the difference."""
    neighbour_counts = (
        edges.join(assignments.toDF("neighbour", "target"), "neighbour")
        .groupBy("node", "target")
        .count()
    )
    is_current = col("target") == col("shard")
    has_capacity = _long_array_literal(free_slots)[col("target")] > 0
    candidate = struct(
        "count",
        has_capacity.alias("has_room"),
        xxhash64("node", "target", lit(pass_number)),
        "target",
    )
    best_targets = (
        neighbour_counts.join(assignments, "node")
        .groupBy("node", "shard")
        .agg(
            F.max(when(~is_current, candidate)).alias("best"),
            F.sum(when(is_current, col("count")).otherwise(0)).alias("home"),
            F.sum("count").alias("degree"),
        )
        .withColumn("gain", col("best.count") - col("home"))
    )
    priority = struct(
        "best.has_room",
        "gain",
        "degree",
        xxhash64("node", lit(pass_number)).alias("lot"),
        "node",
    )
    return best_targets.filter("gain > 0").select(
        "node", "shard", "best.target", "gain", priority.alias("priority")
    )


def _drop_conflicting_moves(proposals: DataFrame, edges: DataFrame) -> DataFrame:
    """Drop the lower-priority move when a node targets a shard its neighbour is leaving, so the edge cut shrinks."""
    neighbour_moves = proposals.select(
        col("node").alias("neighbour"),
        struct("shard", "target", "priority").alias("their"),
    )
    deferred = (
        edges.join(neighbour_moves, "neighbour")
        .join(proposals, "node")
        .filter(
            "their.priority > priority AND (their.shard = target OR their.target = shard)"
        )
    )
    return null_safe_lookup(
        proposals, deferred.select("node"), ["node"], "left_anti"
    ).drop("priority")


def _compute_move_quotas(proposals: DataFrame, free_slots: Sequence[int]) -> DataFrame:
    """Compute how many nodes may move per source shard, target shard and gain, prioritizing the highest gains.

    Each shard pair swaps as many nodes as possible, which needs no capacity. Free slots go to the best remaining moves.
    """
    pair_window = Window.partitionBy("pair")
    gain_order = (desc("gain"), "shard")
    is_upward = col("shard") < col("target")
    count = col("count")

    def sum_by_direction(window: WindowSpec) -> list[Column]:
        return [
            F.sum(when(direction, count).otherwise(0)).over(window)
            for direction in (is_upward, ~is_upward)
        ]

    def allocate(requested: Column, running_total: Column, available: Column) -> Column:
        return greatest(least(requested, available - running_total + requested), lit(0))

    running_up, running_down = sum_by_direction(pair_window.orderBy(*gain_order))
    swapped = allocate(
        count,
        when(is_upward, running_up).otherwise(running_down),
        least(*sum_by_direction(pair_window)),
    )
    remaining = count - col("swapped")
    running_remaining = F.sum(remaining).over(
        Window.partitionBy("target").orderBy(*gain_order)
    )
    return (
        proposals.groupBy("shard", "target", "gain")
        .count()
        .withColumn("pair", sort_array(array("shard", "target")))
        .withColumn("swapped", swapped)
        .withColumn(
            "quota",
            col("swapped")
            + allocate(
                remaining,
                running_remaining,
                _long_array_literal(free_slots)[col("target")],
            ),
        )
        .filter("quota > 0")
        .select("shard", "target", "gain", "count", "quota")
    )


def _apply_move_quotas(proposals: DataFrame, quotas: DataFrame) -> DataFrame:
    """Return each moving node's ``target``. Nodes are ranked by id only where proposals exceed the quota."""
    join_keys = ["shard", "target", "gain"]
    candidates = proposals.join(quotas, join_keys)
    within_quota = with_rank(
        candidates.filter("quota < count"), "rank", join_keys, [col("node")]
    ).filter("rank < quota")
    return (
        candidates.filter("quota = count")
        .unionByName(within_quota.drop("rank"))
        .select("node", "target")
    )


def _fill_shards(
    docs: DataFrame,
    assignments: DataFrame,
    free_slots: Sequence[int],
    capacities: Sequence[int],
) -> DataFrame:
    """Add a shard and slot to every row. Unlinked rows are ranked and fill each shard's remaining capacity."""
    node_col, assigned_col, rank_col, shard_col = (
        unique_column_name(docs, name)
        for name in ("node", "own_shard", "rank", "shard")
    )
    joined = docs.join(
        assignments.toDF(node_col, assigned_col), col("doc_id") == col(node_col), "left"
    )
    rank_bounds = _long_array_literal(itertools.accumulate(free_slots))
    fallback_shard = size(F.filter(rank_bounds, lambda bound: bound <= col(rank_col)))
    # Linked positions start at 0 and unlinked ones end at -1. A stride coprime to every capacity interleaves them.
    position = col(rank_col) - when(
        col(assigned_col).isNull(), rank_bounds[col(shard_col)]
    ).otherwise(0)
    capacity_product = math.prod(set(capacities) - {0})
    stride = next(
        step
        for step in itertools.count(capacities[0] * 5 // 13)
        if math.gcd(step, capacity_product) == 1
    )
    slot = pmod(
        position.cast("decimal(19)") * stride,
        _long_array_literal(capacities)[col(shard_col)],
    ).cast("long")
    return (
        with_rank(joined, rank_col, [assigned_col], [col("doc_id"), col(assigned_col)])
        .withColumn(shard_col, coalesce(assigned_col, fallback_shard))
        .withColumns({"shard": col(shard_col), "slot": slot})
        .drop(node_col, assigned_col, rank_col, shard_col)
    )
