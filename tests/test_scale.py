"""Tests for query plan properties that affect performance on a large cluster."""

import re
from collections import Counter

import pyarrow.parquet as pq
import pytest
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, lit, md5, spark_partition_id, when

from taplake.catalog import LOCATION, TYPE_AND_LOCATION
from taplake.operators.counts import count_by
from taplake.operators.joins import null_safe_lookup
from taplake.operators.paging import find_duplicate_ids
from taplake.operators.versions import diff_pulls, history
from taplake.plans.silver import SilverTable, store_silver
from taplake.queries import all_queries
from taplake.session import session_settings
from taplake.sources.silver import read_silver
from tests.fake_service import page, make_response_log
from tests.support import PULLS_SCHEMA, list_data_files, fetch, table

ROW_COUNT = 60_000

# Lower Spark's size thresholds so it treats the small test dataset as a large table.
LARGE_SCALE_SETTINGS = {
    "spark.sql.autoBroadcastJoinThreshold": "-1",
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "32k",
    "spark.sql.adaptive.coalescePartitions.minPartitionSize": "1k",
    "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "32k",
    "spark.sql.shuffle.partitions": "32",
}


@pytest.fixture
def skewed(spark) -> DataFrame:
    """Return a skewed DataFrame with a third of its records in one city."""
    row_id = col("id")
    city = when(row_id % 3 == 0, "hot").otherwise((row_id % 97).cast("string"))
    columns = {
        "brewery_type": lit("micro"),
        "country": lit("c"),
        "state": lit("s"),
        "city": city,
    }
    return spark.range(ROW_COUNT, numPartitions=16).withColumns(
        {**columns, "name": md5(row_id.cast("string"))}
    )


@pytest.fixture
def hot_pulls(spark, tmp_path) -> DataFrame:
    """Return three daily pulls, each a single file with 100 unique ids plus 1,000 fetches of one hot id."""
    ids = [*map(str, range(100)), *["hot"] * 1_000]
    for day_number in (1, 2, 3):
        fetches = [
            fetch(fetch_id, day_number, id=id_)
            for fetch_id, id_ in enumerate(ids, day_number * len(ids))
        ]
        table(spark, PULLS_SCHEMA, fetches).coalesce(1).write.mode("append").parquet(
            str(tmp_path)
        )
    return spark.read.parquet(str(tmp_path))


@pytest.fixture
def plan_of(capsys):
    def explain(df: DataFrame) -> str:
        df.explain("formatted")
        return capsys.readouterr().out

    return explain


def get_shuffle_row_counts(df: DataFrame) -> list[int]:
    """Execute the query and return the number of rows written by each shuffle."""

    def collect_shuffle_counts(node) -> list[int]:
        node_counts = (
            [node.metrics().apply("shuffleRecordsWritten").value()]
            if node.nodeName() == "Exchange"
            else []
        )
        children = node.children()
        return node_counts + [
            count
            for index in range(children.size())
            for count in collect_shuffle_counts(children.apply(index))
        ]

    with session_settings(df.sparkSession, {"spark.sql.adaptive.enabled": "false"}):
        df.collect()
        return collect_shuffle_counts(df._jdf.queryExecution().executedPlan())


def test_gold_grains_share_one_scan_pruned_to_four_columns(spark, odd_dir, plan_of):
    [read_schema] = re.findall(
        "ReadSchema: struct<(.*)>",
        plan_of(all_queries()["gold_single_pass"](spark, odd_dir)),
    )
    assert {column.split(":")[0] for column in read_schema.split(",")} == set(
        TYPE_AND_LOCATION
    )


def test_top_cities_applies_partial_limit_before_shuffle(spark, odd_dir, plan_of):
    assert re.search(
        r"row_number\(\), 10, Partial",
        plan_of(all_queries()["top_cities_by_type"](spark, odd_dir)),
    )


def test_write_splits_skewed_partition_and_keeps_small_partition_in_one_file(
    spark, skewed, tmp_path, plan_of
):
    silver = SilverTable(str(tmp_path))
    with session_settings(spark, LARGE_SCALE_SETTINGS):
        assert (
            store_silver(skewed.where("city IN ('hot', '1') OR id < 300"), silver)
            > ROW_COUNT / 3
        )

    hot_files = list_data_files(tmp_path / "country=c/state=s/city=hot")
    assert (
        max(pq.read_metadata(file).num_rows for file in hot_files) < ROW_COUNT / 3 / 4
    )
    assert len(list_data_files(tmp_path / "country=c/state=s/city=2")) == 1
    counts_df = count_by(read_silver(spark, silver.path), TYPE_AND_LOCATION)
    assert "ReadSchema: struct<brewery_type:string>" in plan_of(counts_df)


def test_splitting_skewed_partition_does_not_fragment_small_partitions(
    spark, skewed, tmp_path
):
    with session_settings(
        spark, {**LARGE_SCALE_SETTINGS, "spark.sql.shuffle.partitions": "4"}
    ):
        store_silver(skewed, SilverTable(str(tmp_path)))
    file_counts = Counter(file.parent.name for file in list_data_files(tmp_path))
    assert file_counts["city=hot"] >= 8 and sum(
        count == 1 for count in file_counts.values()
    ) >= 0.9 * len(file_counts)


def test_lookup_distributes_skewed_join_key_across_tasks(spark, skewed):
    with session_settings(spark, LARGE_SCALE_SETTINGS):
        joined_df = null_safe_lookup(skewed, count_by(skewed, LOCATION), LOCATION)
        result_pdf = joined_df.select(
            "name", "brewery_count", spark_partition_id().alias("task")
        ).toPandas()
    assert (
        len(result_pdf) == ROW_COUNT and result_pdf.brewery_count.max() == ROW_COUNT / 3
    )
    assert result_pdf.task.value_counts().max() < ROW_COUNT / 10


def test_find_duplicate_ids_shuffles_once_with_one_row_per_id_and_page(spark):
    log_df = make_response_log(
        spark, {(1, 1, 1): [page(str(i), *["hot"] * 49) for i in range(20)]}
    )
    assert get_shuffle_row_counts(find_duplicate_ids(log_df)) == [2 * 20]


def test_find_duplicate_ids_distributes_large_attempt_across_tasks(spark):
    pages = [page(*map(str, range(start, start + 50))) for start in range(0, 2_000, 50)]
    with session_settings(
        spark,
        {
            **LARGE_SCALE_SETTINGS,
            "spark.sql.adaptive.coalescePartitions.enabled": "false",
        },
    ):
        duplicates_df = find_duplicate_ids(
            make_response_log(spark, {(1, 1, 1): pages * 2})
        )
        result_pdf = duplicates_df.select(spark_partition_id().alias("task")).toPandas()
    assert len(result_pdf) == 2_000 and result_pdf.task.value_counts().max() < 200


def test_diff_shuffles_and_sorts_records_once_after_map_side_deduplication(
    hot_pulls, plan_of
):
    *calendar_counts, record_count = sorted(
        get_shuffle_row_counts(diff_pulls(hot_pulls))
    )
    assert record_count == 3 * 101 and max(calendar_counts) < 100
    # Expect one sort before the shuffle and one after.
    assert len(re.findall(r"\(\d+\) Sort\b", plan_of(diff_pulls(hot_pulls)))) == 2


def test_history_shuffles_and_sorts_once_after_map_side_deduplication(
    hot_pulls, plan_of
):
    assert get_shuffle_row_counts(history(hot_pulls)) == [3 * 101]
    operators = re.findall(
        r"\(\d+\) (Sort|Exchange|HashAggregate)\b", plan_of(history(hot_pulls))
    )
    assert operators == ["Sort", "Exchange", "Sort"]


def test_diff_broadcasts_calendar_with_numeric_join_key(hot_pulls, plan_of):
    [join_key] = re.findall(
        r"HashedRelationBroadcastMode\((.*)\)", plan_of(diff_pulls(hot_pulls))
    )
    assert "bigint" in join_key
