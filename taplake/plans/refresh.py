"""Daily pipeline that builds bronze, silver and gold in order, with retries and resumable runs."""

import json
import logging
import time
import uuid
from collections.abc import Callable, Sequence
from dataclasses import dataclass
from datetime import datetime
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from taplake.catalog import COARSER_GRAINS, FINEST_GRAIN
from taplake.errors import LakeError
from taplake.functions.times import resolve_run_time
from taplake.operators.records import RawJson
from taplake.plans.bronze import ingest_pull
from taplake.plans.gold import count_silver, derive_grain
from taplake.plans.silver import SilverTable, build_silver
from taplake.sources.gold import gold_table_path
from taplake.sources.pulls import read_pulls
from taplake.sources.storage import read_marker, write_marker

log = logging.getLogger(__name__)

LAYER_RETRIES = 2


@dataclass(frozen=True)
class Lake:
    """Configuration for a lake's three layers. Without an explicit ``schema``, silver infers one on every run."""

    bronze: str
    silver: SilverTable
    gold: str
    schema: StructType | None = None
    gold_files: int | None = 1

    @classmethod
    def under(cls, root: str) -> "Lake":
        return cls(f"{root}/bronze", SilverTable(f"{root}/silver"), f"{root}/gold")


@dataclass(frozen=True)
class Step:
    """A pipeline step: a table's output directory and the function that rebuilds it for a given run timestamp."""

    name: str
    folder: str
    build: Callable[[datetime], object]


def build_silver_and_gold_steps(
    spark: SparkSession, read_bronze: Callable[[], RawJson], lake: Lake
) -> list[Step]:
    """Return the steps from any bronze input to the three gold tables. A malformed document counts as one record."""

    def run_silver(as_of: datetime) -> None:
        build_silver(
            read_bronze(), lake.silver, lake.schema, as_of, count_malformed=True
        )

    def make_gold_step(grain: str, build_fn: Callable[..., object]) -> Step:
        return Step(
            f"gold_{grain}",
            gold_table_path(lake.gold, grain),
            partial(build_fn, files=lake.gold_files),
        )

    return [
        Step("silver", lake.silver.path, run_silver),
        make_gold_step(
            FINEST_GRAIN, partial(count_silver, spark, lake.silver.path, lake.gold)
        ),
        *[
            make_gold_step(grain, partial(derive_grain, spark, lake.gold, grain))
            for grain in COARSER_GRAINS
        ],
    ]


def build_daily_steps(
    spark: SparkSession,
    get_responses: Callable[[], DataFrame],
    lake: Lake,
    complete_only: bool = False,
    max_stale_share: float = 1.0,
) -> list[Step]:
    """Return the steps from the catalog service to gold. ``get_responses`` calls a live service or reads a log."""

    def run_bronze(_as_of: datetime) -> None:
        ingest_pull(get_responses(), lake.bronze, complete_only).check(max_stale_share)

    downstream_steps = build_silver_and_gold_steps(
        spark, lambda: RawJson.lines(read_pulls(spark, lake.bronze)), lake
    )
    return [Step("bronze", lake.bronze, run_bronze), *downstream_steps]


def run_steps(
    spark: SparkSession,
    steps: Sequence[Step],
    run_id: str | None = None,
    retries: int = LAYER_RETRIES,
    retry_delay_seconds: float = 0,
) -> list[str]:
    """Run the steps in order, each only after the previous one succeeds. Returns the names of the steps built.

    Each finished step writes a completion marker to its directory with the upstream build id. Restarting
    with the same ``run_id`` skips the steps whose markers still form a chain from that id, and reuses
    their timestamp. Partially written output has no valid marker, and rebuilding a step invalidates all
    downstream steps.
    """
    upstream_id = run_id or uuid.uuid4().hex
    as_of = resolve_run_time()
    built_steps = []
    for step in steps:
        marker_path = f"{step.folder}/_RECEIPT"
        marker = _read_completion_marker(spark, marker_path)
        if marker.get("upstream") == upstream_id:
            log.info("Skipping %s, which this run has already built", step.name)
        else:
            if marker:
                write_marker(spark, marker_path, "{}")
            _build_with_retries(step, as_of, retries, retry_delay_seconds)
            marker = {
                "upstream": upstream_id,
                "build": uuid.uuid4().hex,
                "as_of": as_of.isoformat(),
            }
            write_marker(spark, marker_path, json.dumps(marker))
            built_steps.append(step.name)
        upstream_id = marker["build"]
        as_of = datetime.fromisoformat(marker["as_of"])
    return built_steps


def _read_completion_marker(spark: SparkSession, path: str) -> dict[str, str]:
    try:
        return json.loads(read_marker(spark, path) or "{}")
    except json.JSONDecodeError:
        return {}


def _build_with_retries(
    step: Step, as_of: datetime, retries: int, delay_seconds: float
) -> None:
    for retries_left in range(retries, -1, -1):
        try:
            step.build(as_of)
            return
        except Exception as error:
            # Input validation errors are not retried because they would fail the same way again.
            if retries_left == 0 or isinstance(error, LakeError):
                raise
            log.warning(
                "Building %s failed; retries left: %d",
                step.name,
                retries_left,
                exc_info=True,
            )
            time.sleep(delay_seconds)
