"""Reverse geocode records to states using a map learned from the catalog.

The map is a multi-resolution grid in which each cell is labeled with the most frequent state of its records.
A point is assigned the state of the finest non-empty cell that contains it. The map is stored as a table
rather than an in-memory model, and global coverage bounds its size at about a million cells.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array, col, explode, lit, min_by, shiftright, struct

from taplake.functions.geo import grid_cell, has_valid_coordinates
from taplake.functions.places import is_missing
from taplake.models.splits import TRAIN, data_split
from taplake.operators.counts import count_raw_by, sum_by
from taplake.operators.joins import null_safe_lookup
from taplake.operators.locations import with_place_keys
from taplake.operators.versions import get_latest_by_key
from taplake.sources.storage import materialize

FINEST_CELL_DEGREES = 0.25

# A level-n cell is 2^n times as wide as the finest cell. At level 11, one cell covers the globe.
GRID_LEVELS = (0, 2, 4, 6, 11)

_STATE_KEYS = ("country", "state")


def _with_finest_cell(points: DataFrame) -> DataFrame:
    x, y = grid_cell(col("longitude"), col("latitude"), FINEST_CELL_DEGREES)
    return points.withColumns({"_x": x, "_y": y})


def _explode_enclosing_cells() -> Column:
    def cell_at_level(level: int) -> Column:
        x = shiftright("_x", level)
        y = shiftright("_y", level)
        return struct(lit(level).alias("level"), x.alias("x"), y.alias("y"))

    return explode(array(*map(cell_at_level, GRID_LEVELS)))


def train_state_map(points: DataFrame) -> DataFrame:
    """Return the most frequent normalized ``country`` and ``state`` pair for each non-empty ``cell``."""
    finest_votes = count_raw_by(
        _with_finest_cell(points), ["_x", "_y", *_STATE_KEYS], "votes"
    )
    votes = sum_by(
        finest_votes.withColumn("cell", _explode_enclosing_cells()),
        ["cell", *_STATE_KEYS],
        "votes",
    )
    return get_latest_by_key(votes, ["cell"], ["votes", *_STATE_KEYS])


def predict_states(points: DataFrame, state_map: DataFrame) -> DataFrame:
    """Add ``predicted_country`` and ``predicted_state`` to records with coordinates.

    Each distinct cell is looked up once. The predictions are materialized so Spark knows their size and can
    broadcast them if they are small enough, avoiding a shuffle of the records.
    """
    points = _with_finest_cell(points)
    cell_predictions = (
        points.select("_x", "_y")
        .distinct()
        .withColumn("cell", _explode_enclosing_cells())
        .join(state_map, "cell")
        .groupBy("_x", "_y")
        .agg(
            *[
                min_by(name, "cell.level").alias(f"predicted_{name}")
                for name in _STATE_KEYS
            ]
        )
    )
    return null_safe_lookup(
        points, materialize(cell_predictions, "state-map"), ["_x", "_y"]
    ).drop("_x", "_y")


def train_and_predict_states(records: DataFrame) -> DataFrame:
    """Fit on the training split and return records with valid coordinates, adding ``data_split`` and predictions."""
    points = records.filter(has_valid_coordinates(col("longitude"), col("latitude")))
    dataset = points.withColumn(
        "data_split",
        data_split(~is_missing(col("country")) & ~is_missing(col("state"))),
    )
    return predict_states(
        with_place_keys(dataset),
        train_state_map(dataset.filter(col("data_split") == TRAIN)),
    )
