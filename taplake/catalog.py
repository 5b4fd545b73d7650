"""Column names and record schema of the brewery catalog."""

from pyspark.sql.types import DoubleType, StringType, StructField, StructType

LOCATION = ("country", "state", "city")
TYPE = "brewery_type"
TYPE_AND_LOCATION = (TYPE, *LOCATION)
COUNT = "brewery_count"
CORRUPT = "_corrupt_record"

# Stored in silver to preserve a row's full location when a place name is truncated to fit a partition directory name.
FULL_LOCATION = "_full_location"

# Grouping keys of the gold counts, by grain.
GRAINS = {"type_location": TYPE_AND_LOCATION, "location": LOCATION, "type": (TYPE,)}
FINEST_GRAIN = "type_location"
COARSER_GRAINS = ("location", "type")

RECORD_SCHEMA = StructType(
    [
        StructField("id", StringType()),
        StructField("name", StringType()),
        StructField("brewery_type", StringType()),
        StructField("street", StringType()),
        StructField("city", StringType()),
        StructField("state", StringType()),
        StructField("postal_code", StringType()),
        StructField("country", StringType()),
        StructField("longitude", DoubleType()),
        StructField("latitude", DoubleType()),
        StructField("phone", StringType()),
        StructField("website_url", StringType()),
    ]
)


def select_record_schema(*names: str) -> StructType:
    """Return the record schema pruned to ``names``, so the JSON parser can skip all other fields."""
    return StructType([RECORD_SCHEMA[name] for name in names])
