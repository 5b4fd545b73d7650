"""Tests for step ordering, retries and restarts in the daily pipeline."""

from dataclasses import replace
from pathlib import Path

import pytest

from taplake.catalog import COUNT, RECORD_SCHEMA
from taplake.errors import EmptyInputError, PullFailedError
from taplake.operators.counts import union_with_label
from taplake.operators.quality import reconcile
from taplake.operators.records import RawJson
from taplake.plans.refresh import (
    Lake,
    Step,
    build_daily_steps,
    run_steps,
    build_silver_and_gold_steps,
)
from taplake.sources.gold import read_all_gold, read_gold
from taplake.sources.silver import read_silver
from tests.fake_service import EMPTY_PAGE, BAD_GATEWAY, page, make_response_log
from tests.support import assert_same_rows, list_data_files, table

GOLD_STEPS = ["gold_type_location", "gold_location", "gold_type"]


@pytest.fixture
def lake(tmp_path) -> Lake:
    return replace(Lake.under(str(tmp_path)), schema=RECORD_SCHEMA)


def lines(spark, *payloads: str) -> RawJson:
    return RawJson.lines(
        table(spark, "payload string", [(payload,) for payload in payloads])
    )


def make_recording_steps(
    tmp_path, build_calls: list[str], failures: dict[str, list[Exception]]
) -> list[Step]:
    def make_step(name: str) -> Step:
        def build(_as_of) -> None:
            build_calls.append(name)
            if failures.get(name):
                raise failures[name].pop()

        return Step(name, str(tmp_path / name), build)

    return [make_step(name) for name in "abc"]


def test_daily_run_overwrites_all_layers_unless_pull_fails(spark, tmp_path, lake):
    def run_daily(day_number: int, responses: list) -> list[str]:
        return run_steps(
            spark,
            build_daily_steps(
                spark,
                lambda: make_response_log(spark, {(1, day_number, 1): responses}),
                lake,
            ),
        )

    assert run_daily(1, [page("a", brewery_type="old"), EMPTY_PAGE]) == [
        "bronze",
        "silver",
        *GOLD_STEPS,
    ]
    run_daily(2, [page("a", "a", brewery_type="new"), EMPTY_PAGE])
    assert_same_rows(
        read_gold(spark, lake.gold, "type").drop("created_at"), [("new", 2)]
    )

    files_before = list_data_files(tmp_path)
    with pytest.raises(PullFailedError):
        run_daily(3, [BAD_GATEWAY])
    assert list_data_files(tmp_path) == files_before

    with pytest.raises(EmptyInputError):
        run_daily(4, [EMPTY_PAGE])
    assert (
        list_data_files(lake.silver.path) | list_data_files(lake.gold) <= files_before
    )


def test_restart_runs_only_incomplete_steps_and_matches_uninterrupted_run(spark, lake):
    # The truncated line is synthetic test data.
    bronze = lines(spark, '{"city": "A"}', '{"city": "a"}', '{"city": ')
    steps = build_silver_and_gold_steps(spark, lambda: bronze, lake)
    run_steps(spark, steps[:2], run_id="monday")
    partial_output_dir = Path(steps[2].folder)
    partial_output_dir.mkdir()
    (partial_output_dir / "part-0.parquet").write_bytes(b"PAR1")

    assert run_steps(spark, steps, run_id="monday") == GOLD_STEPS[1:]
    assert run_steps(spark, steps, run_id="monday") == []

    gold_tables = read_all_gold(spark, lake.gold)
    assert_same_rows(
        gold_tables["location"].select("city", COUNT), [("a", 2), (None, 1)]
    )
    assert (
        union_with_label(gold_tables, "grain").select("created_at").distinct().count()
        == 1
    )
    reconciliation_df = reconcile(
        bronze, read_silver(spark, lake.silver.path), gold_tables
    )
    assert_same_rows(
        reconciliation_df.select("record_total", "is_balanced"), [(3, True)] * 5
    )


def test_all_malformed_input_aggregates_under_null_keys(spark, lake):
    # The malformed lines are synthetic test data.
    run_steps(
        spark,
        build_silver_and_gold_steps(
            spark, lambda: lines(spark, "{", "[1]", " "), replace(lake, schema=None)
        ),
    )
    assert_same_rows(
        read_gold(spark, lake.gold, "location").drop("created_at"),
        [(None, None, None, 2)],
    )


def test_reconciliation_identifies_layer_with_missing_rows(spark, lake):
    bronze = lines(spark, '{"city": "a"}', '{"city": "b"}')
    run_steps(spark, build_silver_and_gold_steps(spark, lambda: bronze, lake))
    min(list_data_files(lake.silver.path)).unlink()

    reconciliation_df = reconcile(
        bronze, read_silver(spark, lake.silver.path), read_all_gold(spark, lake.gold)
    )
    assert_same_rows(
        reconciliation_df.filter("NOT is_balanced"), [("silver", 1, 1, False)]
    )


def test_failed_step_is_retried_twice_and_blocks_downstream_steps(spark, tmp_path):
    build_calls = []
    steps = make_recording_steps(
        tmp_path, build_calls, {"a": [OSError()] * 2, "b": [OSError()] * 3}
    )
    with pytest.raises(OSError):
        run_steps(spark, steps, run_id="monday")
    assert "".join(build_calls) == "aaabbb"
    assert run_steps(spark, steps, run_id="monday") == ["b", "c"]


def test_empty_input_error_is_not_retried(spark, tmp_path):
    build_calls = []
    with pytest.raises(EmptyInputError):
        run_steps(
            spark,
            make_recording_steps(tmp_path, build_calls, {"a": [EmptyInputError()]}),
        )
    assert build_calls == ["a"]


def test_outputs_from_different_run_id_are_not_reused(spark, tmp_path):
    steps = make_recording_steps(tmp_path, [], {})
    run_steps(spark, steps, run_id="monday")
    run_steps(spark, steps[:1], run_id="tuesday")
    assert run_steps(spark, steps, run_id="tuesday") == ["b", "c"]
    assert run_steps(spark, steps) == ["a", "b", "c"]


def test_rebuilding_step_invalidates_downstream_steps(spark, tmp_path):
    steps = make_recording_steps(tmp_path, [], {})
    run_steps(spark, steps, run_id="monday")
    # Simulate a crash that leaves the completion marker truncated.
    (tmp_path / "b" / "_RECEIPT").write_text('{"upstream": ')
    assert run_steps(spark, steps, run_id="monday") == ["b", "c"]
