"""Coordinate validation and square grid indexing."""

from pyspark.sql import Column
from pyspark.sql.functions import coalesce, floor, lit


def is_in_coordinate_range(longitude: Column, latitude: Column) -> Column:
    """Return true if longitude and latitude are both in range; false for null and NaN."""
    return coalesce(
        longitude.between(-180, 180) & latitude.between(-90, 90), lit(False)
    )


def has_valid_coordinates(longitude: Column, latitude: Column) -> Column:
    """Return true for in-range coordinates other than (0, 0), which indicates failed geocoding."""
    return is_in_coordinate_range(longitude, latitude) & ~(
        (longitude == 0) & (latitude == 0)
    )


def grid_cell(
    longitude: Column, latitude: Column, cell_degrees: float
) -> tuple[Column, Column]:
    """Return the zero-based (column, row) index of a point in a grid with cells ``cell_degrees`` wide."""
    return floor((longitude + 180) / cell_degrees), floor(
        (latitude + 90) / cell_degrees
    )
