"""Start streaming queries and await their termination."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from taplake.session import SMALL_FILE_SETTINGS, session_defaults
from taplake.sources.partitioned import PARTITIONED_WRITE_SETTINGS

_ROCKSDB_PROVIDER = (
    "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
)

# These jobs have no watermark, so their state never expires and must be able to grow beyond the heap.
_ROCKSDB_STATE_SETTINGS = {
    "spark.sql.streaming.stateStore.providerClass": _ROCKSDB_PROVIDER,
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    # Tracking the key count for progress metrics would add a read before every write.
    "spark.sql.streaming.stateStore.rocksdb.trackTotalNumberOfRows": "false",
}


def start(
    stream_df: DataFrame, writer: DataStreamWriter, checkpoint: str, every: str | None
) -> StreamingQuery:
    """Start a streaming query that writes ``stream_df`` using ``writer``.

    ``every`` is the trigger interval, such as '5 minutes'. If None, the query processes all available data and stops.
    """
    trigger = {"availableNow": True} if every is None else {"processingTime": every}
    with session_defaults(
        stream_df.sparkSession,
        {
            **SMALL_FILE_SETTINGS,
            **PARTITIONED_WRITE_SETTINGS,
            **_ROCKSDB_STATE_SETTINGS,
        },
    ):
        return (
            writer.option("checkpointLocation", checkpoint).trigger(**trigger).start()
        )


def await_all(queries: Sequence[StreamingQuery]) -> None:
    """Wait for all queries to terminate. If one fails, stop the others and raise its error."""
    try:
        while not all([query.awaitTermination(1) for query in queries]):
            pass
    finally:
        for query in queries:
            query.stop()
