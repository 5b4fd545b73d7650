"""Approximate statistics for sizing the lake, and models trained on the catalog."""

from pyspark.sql import DataFrame, SparkSession

from taplake.models.brewery_types import train_and_predict_types
from taplake.models.learned_aliases import learn_aliases
from taplake.models.state_map import train_and_predict_states
from taplake.models.territories import assign_territories
from taplake.operators import sketches
from taplake.sources.storage import replace_table, new_scratch_path
from taplake.sources.tables import read_table


def approx_distinct_breweries(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write one ID sketch per country and pull, and estimate distinct brewery counts from the stored sketches."""
    id_sketches = sketches.build_id_sketches(
        read_table(spark, data_dir, "brewery_pulls")
    )
    return sketches.estimate_distinct(
        replace_table(id_sketches, new_scratch_path(spark, "sketches"))
    )


def approx_hot_locations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find locations with at least 1% of the records, which will cause partition skew in silver."""
    return sketches.find_hot_locations(read_table(spark, data_dir, "breweries"))


def approx_location_sizes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate each country's silver partition sizes when partitioned by state and by city."""
    return sketches.estimate_partition_size_quantiles(
        read_table(spark, data_dir, "breweries")
    )


def predict_brewery_type(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit a model on the training split and predict the brewery type of every record."""
    predictions = train_and_predict_types(read_table(spark, data_dir, "breweries"))
    return predictions.select("record_id", "data_split", "known_type", "predicted_type")


def predict_state_from_coordinates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit a model on the training split and predict the country and state of every record with coordinates."""
    predictions = train_and_predict_states(read_table(spark, data_dir, "breweries"))
    return predictions.select(
        "record_id",
        "data_split",
        "country",
        "state",
        "predicted_country",
        "predicted_state",
    )


def brewery_territories(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each record with coordinates to the nearest of 20 territory clusters."""
    assignments = assign_territories(read_table(spark, data_dir, "breweries"))
    return assignments.select(
        "record_id", "territory", "center_longitude", "center_latitude"
    )


def learn_location_aliases(spark: SparkSession, data_dir: str) -> DataFrame:
    """Learn an alias table from place names that share postal codes and coordinates."""
    return learn_aliases(read_table(spark, data_dir, "breweries"))
