"""Streaming jobs that update the silver and gold layers as raw JSON arrives."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import current_timestamp
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import StructType

from taplake.catalog import (
    COARSER_GRAINS,
    FINEST_GRAIN,
    RECORD_SCHEMA,
    TYPE_AND_LOCATION,
)
from taplake.functions.times import resolve_run_time
from taplake.operators.counts import count_by
from taplake.operators.records import RawJson, extract_corrupt_records, parse_records
from taplake.plans.gold import derive_grain, publish_counts
from taplake.plans.silver import SilverTable
from taplake.sources.long_names import truncate_long_names
from taplake.sources.partitioned import NO_CHECKSUM_OPTIONS, rebalance_by_partition
from taplake.streaming.runner import start


def ingest_silver(
    bronze: RawJson,
    table: SilverTable,
    quarantine_path: str,
    checkpoint: str,
    schema: StructType = RECORD_SCHEMA,
    every: str | None = None,
) -> list[StreamingQuery]:
    """Append parsed records to silver and malformed records to a quarantine table.

    Both are Parquet sinks, whose commit log hides uncommitted files from Spark's readers.
    The queries are stateless, so late data is never dropped.
    """
    records_df = table.clean(parse_records(bronze, schema, keep_malformed=False))
    timestamped_df = records_df.withColumn("processed_at", current_timestamp())
    silver_df = rebalance_by_partition(
        truncate_long_names(timestamped_df, table.partition_by), table.partition_by
    )
    writers = {
        "silver": silver_df.writeStream.partitionBy(*table.partition_by).options(
            path=table.path, **NO_CHECKSUM_OPTIONS
        ),
        "quarantine": extract_corrupt_records(bronze).writeStream.options(
            path=quarantine_path
        ),
    }
    return [
        start(records_df, writer.format("parquet"), f"{checkpoint}/{name}", every)
        for name, writer in writers.items()
    ]


def maintain_gold(
    records_df: DataFrame,
    gold_path: str,
    checkpoint: str,
    files: int | None = 1,
    every: str | None = None,
) -> list[StreamingQuery]:
    """Incrementally update the three gold tables from a stream of cleaned records, matching a full rebuild.

    The state holds one count per type and location, so old input is never reread. Each batch overwrites
    the totals instead of incrementing them, so replaying a batch is idempotent.
    """
    counts_df = count_by(records_df, TYPE_AND_LOCATION)

    def publish_batch(totals_df: DataFrame, _batch_id: int) -> None:
        as_of = resolve_run_time()
        publish_counts(totals_df, gold_path, FINEST_GRAIN, as_of, files)
        for grain in COARSER_GRAINS:
            derive_grain(totals_df.sparkSession, gold_path, grain, as_of, files)

    return [
        start(
            counts_df,
            counts_df.writeStream.outputMode("complete").foreachBatch(publish_batch),
            checkpoint,
            every,
        )
    ]
