"""Maintain the latest record per brewery, and live brewery counts, from a stream of fetched records.

Even a small batch has ids spread across every file of a large table, so rewriting the affected files would
rewrite the whole table. Instead, each batch writes only its own upserts, which are periodically compacted
into a new snapshot. A batch never overwrites the earlier batch output that it reads, so it can be replayed
after a failure at any point. Snapshots and upserts are sorted by id, so a small batch reads only the Parquet
pages that contain its ids.
"""

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, lit, max_by, posexplode, struct, when
from pyspark.sql.streaming import StreamingQuery

from taplake.catalog import COUNT, FINEST_GRAIN, TYPE_AND_LOCATION
from taplake.errors import MissingInputError
from taplake.operators.counts import count_by, sum_by
from taplake.operators.locations import with_place_keys
from taplake.operators.versions import FETCH_ORDER, drop_null_ids, get_latest_by_key
from taplake.plans.gold import publish_counts
from taplake.sources.storage import (
    get_or_init_setting,
    read_marker,
    replace_table,
    write_marker,
)
from taplake.streaming.runner import start

SNAPSHOT_INTERVAL = 20

# Maximum number of ids to push down to the Parquet reader as a filter. Does not affect results.
_MAX_PUSHDOWN_IDS = 1_000

# The last committed batch id is written to two markers, so a crash corrupts at most one of them.
_BATCH_MARKERS = ("_BATCH", "_BATCH_COPY")


@dataclass(frozen=True)
class _Folders:
    """Folder layout of a catalog. Folders rotate, and are reused only after a full snapshot interval."""

    path: str
    snapshot_every: int

    @classmethod
    def open(
        cls, spark: SparkSession, path: str, snapshot_every: int = SNAPSHOT_INTERVAL
    ) -> "_Folders":
        return cls(
            path, get_or_init_setting(spark, f"{path}/_SNAPSHOT_EVERY", snapshot_every)
        )

    def upserts(self, batch_id: int) -> str:
        return f"{self.path}/upserts-{batch_id % (2 * self.snapshot_every)}"

    def snapshot(self, batch_id: int) -> str:
        """Return the latest snapshot path as of a batch. The upserts of batch 0 serve as the initial snapshot."""
        snapshot_number = batch_id // self.snapshot_every
        return (
            f"{self.path}/snapshot-{snapshot_number % 2}"
            if snapshot_number
            else self.upserts(0)
        )

    def counts(self, batch_id: int) -> str:
        return f"{self.path}/counts-{batch_id % 2}"

    def as_of(self, batch_id: int) -> list[str]:
        """Return the paths of the latest snapshot and subsequent upserts as of a batch."""
        upsert_batch_ids = range(
            batch_id - batch_id % self.snapshot_every + 1, batch_id + 1
        )
        return [self.snapshot(batch_id), *map(self.upserts, upsert_batch_ids)]


def maintain_catalog(
    pulls: DataFrame,
    catalog_path: str,
    checkpoint: str,
    gold_path: str | None = None,
    snapshot_every: int = SNAPSHOT_INTERVAL,
    every: str | None = None,
    files: int | None = 1,
) -> list[StreamingQuery]:
    """Upsert a stream of fetched records into a table of the latest record per id, regardless of arrival order.

    If ``gold_path`` is set, also maintain brewery counts by type and location there, moving each changed
    brewery from its old group to its new one. To use it, set ``gold_path`` from the first run onward.
    """
    folders = _Folders.open(pulls.sparkSession, catalog_path, snapshot_every)

    def upsert_batch(batch_df: DataFrame, batch_id: int) -> None:
        spark = batch_df.sparkSession
        latest_df = _get_latest_records(
            batch_df.withColumn("first_fetched_at", col("fetched_at"))
        )
        upserts_df = replace_table(
            with_place_keys(latest_df).orderBy("id"), folders.upserts(batch_id)
        )
        if gold_path is not None:
            counts_df = replace_table(
                _apply_count_deltas(upserts_df, folders, batch_id),
                folders.counts(batch_id),
            )
            publish_counts(counts_df, gold_path, FINEST_GRAIN, files=files)
        if batch_id > 0 and batch_id % folders.snapshot_every == 0:
            merged_df = _merge(
                spark, *folders.as_of(batch_id - 1), folders.upserts(batch_id)
            )
            replace_table(merged_df.orderBy("id"), folders.snapshot(batch_id))
        for marker in _BATCH_MARKERS:
            write_marker(spark, f"{catalog_path}/{marker}", str(batch_id))

    records_df = drop_null_ids(pulls)
    return [
        start(
            records_df,
            records_df.writeStream.foreachBatch(upsert_batch),
            checkpoint,
            every,
        )
    ]


def read_catalog(spark: SparkSession, catalog_path: str) -> DataFrame:
    """Read the table written by :func:`maintain_catalog`: each id's latest record and its ``first_fetched_at``."""
    marker_values = (
        read_marker(spark, f"{catalog_path}/{marker}") for marker in _BATCH_MARKERS
    )
    if not (last_batch_id := next(filter(None, marker_values), None)):
        raise MissingInputError(
            f"The catalog folder holds no finished batch: {catalog_path}"
        )
    return _merge(spark, *_Folders.open(spark, catalog_path).as_of(int(last_batch_id)))


def _get_latest_records(df: DataFrame) -> DataFrame:
    return get_latest_by_key(
        df, ["id"], FETCH_ORDER, first_fetched_at=F.min("first_fetched_at")
    )


def filter_by_ids(df: DataFrame, ids: DataFrame) -> DataFrame:
    """Filter a Parquet table sorted by ``id`` to the given ``ids``."""
    id_values = [row.id for row in ids.take(_MAX_PUSHDOWN_IDS + 1)]
    if len(id_values) <= _MAX_PUSHDOWN_IDS:
        return df.filter(col("id").isin(id_values))
    return df.join(ids, "id", "left_semi")


def _merge(spark: SparkSession, snapshot_path: str, *upsert_paths: str) -> DataFrame:
    """Merge upserts into a snapshot, one row per id. Unmatched rows avoid a shuffle if the upserts are small."""
    snapshot_df = spark.read.parquet(snapshot_path)
    if not upsert_paths:
        return snapshot_df
    upserts_df = spark.read.schema(snapshot_df.schema).parquet(*upsert_paths)
    ids = upserts_df.select("id")
    versions_df = snapshot_df.join(ids, "id", "left_semi").unionByName(upserts_df)
    return snapshot_df.join(ids, "id", "left_anti").unionByName(
        _get_latest_records(versions_df)
    )


def _apply_count_deltas(
    upserts_df: DataFrame, folders: _Folders, batch_id: int
) -> DataFrame:
    """Return the previous batch's counts with -1 for each brewery that left a group and +1 for each that joined."""
    if batch_id == 0:
        return count_by(upserts_df, TYPE_AND_LOCATION)

    spark = upserts_df.sparkSession
    stored_df = spark.read.schema(upserts_df.schema).parquet(
        *folders.as_of(batch_id - 1)
    )
    existing_df = filter_by_ids(stored_df, upserts_df.select("id")).withColumn(
        "_is_known", lit(True)
    )
    group = struct(*TYPE_AND_LOCATION)
    version = struct(*FETCH_ORDER)
    changed_df = (
        existing_df.unionByName(upserts_df, allowMissingColumns=True)
        .groupBy("id")
        .agg(
            max_by(group, when(col("_is_known"), version)).alias("old"),
            max_by(group, version).alias("new"),
        )
        .filter(~col("new").eqNullSafe(col("old")))
    )
    deltas_df = (
        changed_df.select(posexplode(array("old", "new")).alias("is_new", "group"))
        .filter(col("group").isNotNull())
        .select("group.*", when(col("is_new") == 1, 1).otherwise(-1).alias(COUNT))
    )
    previous_counts_df = spark.read.parquet(folders.counts(batch_id - 1))
    return sum_by(previous_counts_df.unionByName(deltas_df), TYPE_AND_LOCATION).filter(
        col(COUNT) > 0
    )
