"""Jobs that build the silver table: normalize locations, add a processing timestamp and partition by location."""

import logging
from collections.abc import Sequence
from dataclasses import dataclass
from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql.functions import coalesce, col, lit
from pyspark.sql.types import StructType

from taplake.catalog import LOCATION, RECORD_SCHEMA
from taplake.errors import LakeError
from taplake.functions.places import PlaceKey, folded_any_script_place_key, place_key
from taplake.functions.times import resolve_run_time
from taplake.operators.aliases import apply_aliases
from taplake.operators.crosswalk import apply_crosswalk
from taplake.operators.locations import with_place_keys
from taplake.operators.quality import with_validation_errors
from taplake.operators.raw_schema import infer_record_schema
from taplake.operators.records import RawJson, extract_corrupt_records, parse_records
from taplake.plans.guards import require_rows
from taplake.session import SMALL_FILE_SETTINGS, session_defaults
from taplake.sources.silver import write_silver
from taplake.sources.storage import replace_table

log = logging.getLogger(__name__)


@dataclass(frozen=True)
class SilverTable:
    """Path, location normalization and partitioning settings for a silver table.

    Accent folding (through ``key``), ``aliases`` and a ``crosswalk`` are off by default. With very many
    small cities, partition by country and state only.
    """

    path: str
    key: PlaceKey = place_key
    aliases: DataFrame | None = None
    partition_by: Sequence[str] = LOCATION
    crosswalk: DataFrame | None = None

    def __post_init__(self) -> None:
        if self.crosswalk is not None and (
            self.key is not folded_any_script_place_key or self.aliases is not None
        ):
            raise LakeError(
                "A crosswalk needs folded-any-script place keys, and takes the place of the alias table"
            )

    def clean(self, records: DataFrame) -> DataFrame:
        """Normalize the location columns, then apply the crosswalk or aliases if configured."""
        normalized_df = with_place_keys(records, self.key)
        if self.crosswalk is not None:
            return apply_crosswalk(normalized_df, self.crosswalk)
        if self.aliases is not None:
            return apply_aliases(normalized_df, self.aliases, self.key).drop(
                "changed_count"
            )
        return normalized_df


@dataclass(frozen=True)
class SplitReport:
    """Counts of the rows a job accepted and quarantined."""

    accepted: int
    quarantined: int


def store_silver(
    records: DataFrame,
    table: SilverTable,
    as_of: datetime | None = None,
    dynamic_overwrite: bool = False,
) -> int:
    """Clean and timestamp parsed records, write them to silver and return the row count.

    By default, overwrite the whole table, dropping locations absent from the input. With ``dynamic_overwrite``,
    overwrite only the partitions present in the input. Empty input raises an error and leaves the table unchanged.
    """
    require_rows(records, "catalog")
    return _clean_and_write(records, table, as_of, dynamic_overwrite)


def build_silver(
    bronze: RawJson,
    table: SilverTable,
    schema: StructType | None = None,
    as_of: datetime | None = None,
    count_malformed: bool = False,
) -> int:
    """Run a full refresh of silver from bronze and return the row count.

    Each malformed payload is kept as one row with null fields and the raw text in ``_corrupt_record``. If
    ``schema`` is omitted, an extra pass over bronze infers one that covers every field. Raises an error if
    bronze has no records; malformed payloads count as records for this check only with ``count_malformed``.
    """
    _require_records(bronze, count_malformed)
    with session_defaults(bronze.rows.sparkSession, SMALL_FILE_SETTINGS):
        return _clean_and_write(
            parse_records(bronze, schema or infer_record_schema(bronze)), table, as_of
        )


def build_silver_with_quarantine(
    bronze: RawJson,
    table: SilverTable,
    quarantine_path: str,
    schema: StructType = RECORD_SCHEMA,
    as_of: datetime | None = None,
) -> SplitReport:
    """Run a full refresh of silver from bronze, quarantining malformed payloads to exclude them from gold counts."""
    _require_records(bronze)
    with session_defaults(bronze.rows.sparkSession, SMALL_FILE_SETTINGS):
        report = SplitReport(
            accepted=_clean_and_write(
                parse_records(bronze, schema, keep_malformed=False), table, as_of
            ),
            quarantined=replace_table(
                extract_corrupt_records(bronze), quarantine_path
            ).count(),
        )
    log.info(
        "Quarantined %d malformed texts in %s", report.quarantined, quarantine_path
    )
    return report


def validate_and_split_records(
    records: DataFrame, accepted_path: str, quarantine_path: str
) -> SplitReport:
    """Write valid records to the accepted table, and invalid records with their errors to the quarantine table."""
    validated_df = with_validation_errors(records)
    is_valid = col("problems") == ""
    report = SplitReport(
        accepted=replace_table(
            validated_df.filter(is_valid).drop("problems"), accepted_path
        ).count(),
        quarantined=replace_table(
            validated_df.filter(~is_valid), quarantine_path
        ).count(),
    )
    log.info("Screened records: %s", report)
    return report


def _require_records(bronze: RawJson, count_malformed: bool = False) -> None:
    require_rows(
        bronze.rows.filter(coalesce(bronze.record_count() > 0, lit(count_malformed))),
        "bronze",
    )


def _clean_and_write(
    records: DataFrame,
    table: SilverTable,
    as_of: datetime | None,
    dynamic_overwrite: bool = False,
) -> int:
    silver_df = table.clean(records).withColumn(
        "processed_at", lit(resolve_run_time(as_of))
    )
    row_count = write_silver(
        silver_df, table.path, table.partition_by, dynamic_overwrite
    )
    log.info("Wrote %d rows to %s", row_count, table.path)
    return row_count
