"""Test that estimates stay within their documented error bounds of the exact results."""

import math
from collections import defaultdict

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col, date_from_unix_date, length, lit, when

from taplake.operators import sketches
from taplake.queries import estimates
from taplake.queries.sql_parts import BREWERIES, LOCATION_COLUMNS, PULLS
from tests.support import DATA_ROOT, run_sql


@pytest.fixture(params=["typical", "odd"])
def data_dir(request, odd_dir) -> str:
    return odd_dir if request.param == "odd" else str(DATA_ROOT / "sf0.1")


def index_by_key(rows) -> dict:
    return {tuple(row[:-1]): row[-1] for row in rows}


def assert_hot_locations(estimated: dict, exact: dict) -> None:
    total = sum(exact.values())
    assert {
        location for location, count in exact.items() if count >= 0.01 * total
    } <= estimated.keys()
    assert all(exact[location] >= 0.005 * total for location in estimated)
    assert all(
        abs(estimate - exact[location]) <= 0.005 * total
        for location, estimate in estimated.items()
    )


def test_approx_distinct_breweries_within_error_bounds(spark, data_dir):
    sql = f"SELECT country, pull_date, count(DISTINCT id) FROM {PULLS} GROUP BY country, ROLLUP (pull_date)"
    exact = index_by_key(run_sql(sql, data_dir)[1])
    estimated = index_by_key(
        estimates.approx_distinct_breweries(spark, data_dir).collect()
    )

    assert estimated.keys() == exact.keys()
    assert all(
        abs(estimated[group] - count) <= max(0.05 * count, 2)
        for group, count in exact.items()
    )


def test_sketch_size_is_bounded_and_group_without_ids_estimates_zero(spark):
    row_id = col("id")
    pulls = spark.range(600_000).select(
        when(row_id > 0, "big").alias("country"),
        date_from_unix_date((row_id % 2).cast("int")).alias("pull_date"),
        when(row_id > 0, (row_id % 200_001).cast("string")).alias("id"),
    )
    id_sketches = sketches.build_id_sketches(pulls)
    assert id_sketches.agg(F.max(length("sketch"))).first()[0] < 20_000

    totals = dict(
        sketches.estimate_distinct(id_sketches)
        .filter("pull_date IS NULL")
        .drop("pull_date")
        .collect()
    )
    assert totals == {"big": pytest.approx(200_001, rel=0.05), None: 0}


def test_approx_hot_locations_within_error_bounds(spark, data_dir):
    exact = index_by_key(
        run_sql(
            f"SELECT {LOCATION_COLUMNS}, count(*) FROM {BREWERIES} GROUP BY ALL",
            data_dir,
        )[1]
    )
    assert_hot_locations(
        index_by_key(estimates.approx_hot_locations(spark, data_dir).collect()), exact
    )


def test_finds_hot_locations_when_cardinality_exceeds_sketch_capacity(spark):
    row_id = col("id")
    city = when(row_id % 100 == 0, "just_enough").when(
        row_id % 201 == 1, "just_too_few"
    )
    city = city.when(row_id % 3 == 0, None).otherwise(row_id.cast("string"))
    location = {"country": lit("c"), "state": lit("s"), "city": city}
    records = spark.range(200_000, numPartitions=7).withColumns(location)

    exact = index_by_key(records.groupBy(*location).count().collect())
    assert_hot_locations(
        index_by_key(sketches.find_hot_locations(records).collect()), exact
    )


def test_approx_partition_sizes_within_error_bounds(spark, data_dir):
    sql = f"""
    SELECT country, CASE WHEN grouping(city) = 1 THEN 'state' ELSE 'city' END, count(*)
    FROM {BREWERIES} GROUP BY country, state, ROLLUP (city) ORDER BY 3
    """
    exact = defaultdict(list)
    for country, grain, n_rows in run_sql(sql, data_dir)[1]:
        exact[country, grain].append(n_rows)

    estimated = estimates.approx_location_sizes(spark, data_dir).collect()

    assert {(row.country, row.grain) for row in estimated} == exact.keys()
    for country, grain, n_partitions, *quantiles, max_size in estimated:
        sizes = exact[country, grain]
        assert (n_partitions, max_size) == (
            len(sizes),
            sizes[-1],
        ) and quantiles == sorted(quantiles)
        for q, size in zip((0.5, 0.9, 0.99), quantiles, strict=True):
            min_rank = math.floor((q - 0.01) * n_partitions)
            max_rank = math.ceil((q + 0.01) * n_partitions)
            assert size in sizes[max(min_rank - 1, 0) : max_rank]
