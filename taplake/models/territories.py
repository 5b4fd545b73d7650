"""Cluster breweries into territories with k-means on coordinates, so misspelled place names have no effect."""

from collections.abc import Sequence

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame, Row
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_min,
    array_position,
    avg,
    ceil,
    col,
    count,
    explode,
    lit,
    max_by,
    sequence,
    when,
)

from taplake.functions.geo import grid_cell, has_valid_coordinates
from taplake.sources.storage import replace_table, temporary_folder

Center = tuple[float, float]

_CELL_DEGREES = 0.05
_SUMMARY_POINTS = 50_000


def assign_territories(
    records: DataFrame, num_clusters: int = 20, seed: int = 0
) -> DataFrame:
    """Return records with valid coordinates, adding the index and center of the nearest territory."""
    points = records.filter(has_valid_coordinates(col("longitude"), col("latitude")))
    return with_nearest_center(points, fit_centers(points, num_clusters, seed))


def fit_centers(
    points: DataFrame, num_clusters: int = 20, seed: int = 0, tolerance: float = 0.005
) -> list[Center]:
    """Return ``num_clusters`` centers sorted west to east, or fewer if there are not enough distinct points.

    Most iterations run on a grid summary whose size does not grow with the data. Full passes then refine the
    centers until the relative cost reduction is at most ``tolerance``, reseeding missing centers at the farthest
    points of the highest-cost clusters. Each additional pass lowers the cost, so the loop terminates.
    """
    if tolerance <= 0:
        raise ValueError("tolerance must be positive")
    if points.isEmpty():
        return []
    centers = _fit_initial_centers(points, num_clusters, seed)
    while True:
        territories = _compute_cluster_stats(points, centers)
        splittable = sorted(
            (t for t in territories if t.is_spread and t.cost > 0),
            key=lambda t: -t.cost,
        )
        new_centers = [
            tuple(t.farthest) for t in splittable[: num_clusters - len(territories)]
        ]
        if not new_centers and sum(t.gain for t in territories) <= tolerance * sum(
            t.cost for t in territories
        ):
            return sorted(centers[t.territory] for t in territories)
        centers = [tuple(t.mean) for t in territories] + new_centers


def with_nearest_center(points: DataFrame, centers: Sequence[Center]) -> DataFrame:
    """Add ``territory``, ``center_longitude`` and ``center_latitude``. Distance is Euclidean in degrees."""
    centers_array = lit([list(center) for center in centers]).cast(
        "array<array<double>>"
    )
    distances = array(*[_squared_distance(*center) for center in centers]).cast(
        "array<double>"
    )
    nearest_index = array_position("_distances", array_min("_distances")) - 1
    center = centers_array[col("territory")]
    return (
        points.withColumn("_distances", distances)
        .withColumn("territory", nearest_index.cast("int"))
        .withColumns({"center_longitude": center[0], "center_latitude": center[1]})
        .drop("_distances")
    )


def _squared_distance(longitude: Column | float, latitude: Column | float) -> Column:
    dx = col("longitude") - longitude
    dy = col("latitude") - latitude
    return dx * dx + dy * dy


def _fit_initial_centers(
    points: DataFrame, num_clusters: int, seed: int
) -> list[Center]:
    grid = points.groupBy(
        *grid_cell(col("longitude"), col("latitude"), _CELL_DEGREES)
    ).agg(
        array(avg("longitude"), avg("latitude")).alias("mean"), count("*").alias("rows")
    )
    with temporary_folder(points.sparkSession, "grid") as temp_dir:
        cells = replace_table(grid.select("mean", "rows"), f"{temp_dir}/cells")
        # KMeans ignores weights during initialization, so replicate dense cells as several lower-weight points.
        num_copies = ceil(
            col("rows") * _SUMMARY_POINTS / cells.agg(F.sum("rows")).first()[0]
        )
        summary = cells.select(
            array_to_vector(col("mean")).alias("features"),
            (col("rows") / num_copies).alias("weight"),
            explode(sequence(lit(1), num_copies)),
        )
        model = KMeans(
            k=num_clusters, seed=seed, weightCol="weight", maxIter=10, tol=_CELL_DEGREES
        ).fit(summary)
    return [
        (float(longitude), float(latitude))
        for longitude, latitude in model.clusterCenters()
    ]


def _compute_cluster_stats(points: DataFrame, centers: Sequence[Center]) -> list[Row]:
    """Return each non-empty cluster's cost, mean, farthest point and cost reduction from recentering on the mean."""
    longitude = col("longitude")
    latitude = col("latitude")
    center_longitude = col("center_longitude")
    center_latitude = col("center_latitude")
    distance = _squared_distance(center_longitude, center_latitude)
    is_spread = (F.min(longitude) < F.max(longitude)) | (
        F.min(latitude) < F.max(latitude)
    )
    farthest = array(max_by(longitude, distance), max_by(latitude, distance))
    # Averaging identical points introduces floating-point error, so use the point itself in that case.
    mean = when(is_spread, array(avg(longitude), avg(latitude))).otherwise(farthest)
    gain = count("*") * (
        (mean[0] - center_longitude) ** 2 + (mean[1] - center_latitude) ** 2
    )
    metrics = {
        "cost": F.sum(distance),
        "gain": gain,
        "mean": mean,
        "farthest": farthest,
        "is_spread": is_spread,
    }
    territories = with_nearest_center(points, centers).groupBy(
        "territory", center_longitude, center_latitude
    )
    return sorted(
        territories.agg(*[expr.alias(name) for name, expr in metrics.items()]).collect()
    )
