"""SparkSession helpers. Jobs run in the caller's session and restore any settings they change."""

from collections.abc import Iterator, Mapping
from contextlib import AbstractContextManager, contextmanager

from pyspark.sql import SparkSession

# Raw files and city partitions are often tiny, while a few megabytes of compressed JSON take seconds of CPU
# time. A low file open cost packs more small files into each task and spreads CPU-heavy input over more tasks.
SMALL_FILE_SETTINGS = {"spark.sql.files.openCostInBytes": "512k"}

DEFAULT_SETTINGS = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    # Lets AQE detect skewed keys in shuffles with more than 2,000 partitions.
    "spark.shuffle.accurateBlockSkewedFactor": "5",
    "spark.ui.enabled": "false",
    **SMALL_FILE_SETTINGS,
}


def build_session(
    app_name: str = "taplake", settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a session. Master and memory settings are left to ``spark-submit``."""
    config = {**DEFAULT_SETTINGS, **(settings or {})}
    return SparkSession.builder.appName(app_name).config(map=config).getOrCreate()


@contextmanager
def session_settings(
    spark: SparkSession, settings: Mapping[str, str]
) -> Iterator[None]:
    """Temporarily override SQL settings. Intended for settings with no equivalent reader or writer option."""
    previous = {key: spark.conf.get(key, None) for key in settings}
    try:
        for key, value in settings.items():
            spark.conf.set(key, value)
        yield
    finally:
        for key, value in previous.items():
            if value is None:
                spark.conf.unset(key)
            else:
                spark.conf.set(key, value)


def session_defaults(
    spark: SparkSession, settings: Mapping[str, str]
) -> AbstractContextManager[None]:
    """Apply tuning defaults with :func:`session_settings`, without overriding values set by the caller."""
    return session_settings(
        spark,
        {
            key: value
            for key, value in settings.items()
            if spark.conf.get(key, None) is None
        },
    )


def parallel_listing(spark: SparkSession) -> AbstractContextManager[None]:
    """Make partition discovery list all top-level directories in one job, rather than one per large subdirectory."""
    prefix = "spark.sql.sources.parallelPartitionDiscovery"
    num_cores = spark.sparkContext.defaultParallelism
    return session_defaults(
        spark, {f"{prefix}.threshold": "8", f"{prefix}.parallelism": str(num_cores)}
    )
