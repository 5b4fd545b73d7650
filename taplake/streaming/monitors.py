"""Streaming monitors for the daily pull: late-arriving records and service health."""

from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, count_if, unix_micros
from pyspark.sql.streaming import StreamingQuery

from taplake.catalog import TYPE
from taplake.functions.times import utc_date
from taplake.operators.paging import hourly_health
from taplake.sources.storage import publish_table, resolve_published_path
from taplake.streaming.runner import start


def monitor_arrivals(
    pulls: DataFrame,
    counts_path: str,
    late_path: str,
    checkpoint: str,
    late_after: timedelta = timedelta(hours=24),
    every: str | None = None,
) -> list[StreamingQuery]:
    """Count on-time and late records per UTC fetch date and type, and append late records to a separate table.

    Redeliveries are deduplicated without a watermark, so every ``fetch_id`` stays in the state store.
    Lateness is computed from each row's own timestamps, so the result does not depend on arrival order.
    """
    delay_micros = unix_micros("landed_at") - unix_micros("fetched_at")
    is_late = delay_micros > late_after // timedelta(microseconds=1)
    counts_df = (
        pulls.select(
            "fetch_id",
            utc_date(col("fetched_at")).alias("fetch_date"),
            TYPE,
            is_late.alias("is_late"),
        )
        .dropDuplicates(["fetch_id"])
        .groupBy("fetch_date", TYPE)
        .agg(
            count_if(~col("is_late")).alias("on_time_count"),
            count_if("is_late").alias("late_count"),
        )
    )
    late_df = pulls.filter(is_late).dropDuplicates(["fetch_id"])
    return [
        _start_report_stream(counts_df, counts_path, f"{checkpoint}/counts", every),
        start(
            late_df,
            late_df.writeStream.format("parquet").option("path", late_path),
            f"{checkpoint}/late",
            every,
        ),
    ]


def monitor_service(
    responses_df: DataFrame, report_path: str, checkpoint: str, every: str | None = None
) -> list[StreamingQuery]:
    """Maintain an hourly report of the errors and invalid response bodies that truncate or fail pulls."""
    return [
        _start_report_stream(
            hourly_health(responses_df), report_path, checkpoint, every
        )
    ]


def read_report(spark: SparkSession, path: str) -> DataFrame:
    """Read the arrival counts or the health report, even while a batch is overwriting it."""
    return spark.read.parquet(resolve_published_path(spark, path))


def _start_report_stream(
    report_df: DataFrame, path: str, checkpoint: str, every: str | None
) -> StreamingQuery:
    """Start a query that idempotently overwrites a report with a streaming aggregate after each batch."""

    def publish_batch(totals_df: DataFrame, _batch_id: int) -> None:
        publish_table(totals_df, path)

    return start(
        report_df,
        report_df.writeStream.outputMode("complete").foreachBatch(publish_batch),
        checkpoint,
        every,
    )
