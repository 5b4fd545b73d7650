"""Test API pagination and ingestion of responses into the bronze layer."""

import io
import json
import urllib.error
import urllib.request
from decimal import Decimal

import pytest

from taplake.catalog import select_record_schema
from taplake.errors import PullFailedError
from taplake.operators import paging
from taplake.operators.records import RawJson, parse_records
from taplake.plans.bronze import (
    PullReport,
    describe_pulls,
    get_feed_status,
    ingest_pull,
    request_with_retries,
)
from taplake.sources.pulls import PAGES_PER_FILE, read_pulls
from taplake.sources.service import ServiceClient, http_get, build_page_url
from tests.fake_service import (
    EMPTY_PAGE,
    SERVER_ERROR,
    BAD_GATEWAY,
    NO_RESPONSE,
    page,
    publish_feed,
    make_response_log,
)
from tests.support import (
    PAGES_SCHEMA,
    assert_same_rows,
    at,
    list_data_files,
    day,
    table,
)


def read_landed_ids(spark, path) -> dict[int, list[str]]:
    records = parse_records(
        RawJson.lines(read_pulls(spark, str(path))), select_record_schema("id")
    )
    ids_by_feed = {}
    for row in records.orderBy("page", "record_no").collect():
        ids_by_feed.setdefault(row.feed_id, []).append(row.id)
    return ids_by_feed


def feeds(spark, *urls: str):
    return table(spark, "feed_id long, url string", enumerate(urls, 1))


def test_pagination_stops_at_first_page_without_records(spark):
    attempts = {
        (1, 1, 1): [page("a", "b"), page("c"), EMPTY_PAGE, page("late")],
        (2, 1, 1): [page("a"), None, page("after a gap")],
        (3, 1, 1): [page("a"), SERVER_ERROR, page("after an error")],
        (4, 1, 1): [page("a"), (404, page("b")[1])],
        (5, 1, 1): [page("a"), BAD_GATEWAY],
        (6, 1, 1): [None, page("a")],
        (7, 1, 1): [NO_RESPONSE],
        (7, 1, 2): [page("a"), (200, '[{"id": ')],
        (7, 1, 3): [SERVER_ERROR],
        (7, 1, 4): [page("a"), EMPTY_PAGE],
        (8, 1, 4): [BAD_GATEWAY],
        (8, 1, 5): [page("a"), EMPTY_PAGE],
    }
    log = make_response_log(spark, attempts)
    assert_same_rows(
        paging.summarize_pulls(log.union(log)).drop("pull_date"),
        [
            (1, 1, "complete", 3, 200, 3),
            (2, 1, "complete", 2, None, 1),
            (3, 1, "truncated", 2, 500, 1),
            (4, 1, "truncated", 2, 404, 1),
            (5, 1, "failed", 2, 502, 0),
            (6, 1, "complete", 1, None, 0),
            (7, 3, "truncated", 1, 500, 0),
            (8, 4, "failed", 1, 502, 0),
        ],
    )


def test_saved_pull_overwrites_feed_and_failed_pull_preserves_it(spark, tmp_path):
    first_pull = {
        (feed_id, 1, 1): [page("old"), EMPTY_PAGE] for feed_id in range(1, 101)
    }
    ingest_pull(make_response_log(spark, first_pull), str(tmp_path))
    files_before = list_data_files(tmp_path)

    second_pull = {
        (1, 2, 1): [page("new", "new"), SERVER_ERROR],
        (2, 2, 1): [BAD_GATEWAY],
        (3, 2, 1): [EMPTY_PAGE],
        (200, 2, 1): [page("new")],
    }
    report = ingest_pull(make_response_log(spark, second_pull), str(tmp_path))

    assert report == PullReport(feeds=4, saved=3, stale=1, truncated=1)
    unchanged_feeds = {feed_id: ["old"] for feed_id in (2, *range(4, 101))}
    assert read_landed_ids(spark, tmp_path) == {
        1: ["new", "new"],
        200: ["new"],
        **unchanged_feeds,
    }
    overwritten_dirs = {
        file.relative_to(tmp_path).parts[0]
        for file in files_before - list_data_files(tmp_path)
    }
    assert overwritten_dirs == {"feed_id=1", "feed_id=3", "_manifest"}
    assert_same_rows(
        spark.read.json(str(tmp_path)).select("id"),
        [("new",)] * 3 + [("old",)] * len(unchanged_feeds),
    )
    assert_same_rows(
        describe_pulls(spark, str(tmp_path)).filter("feed_id <= 3"),
        [
            (1, day(2), 1, 2, 500, True, 2, 1),
            (2, day(1), 1, 2, 200, False, 1, 1),
            (3, day(2), 1, 1, 200, False, 0, 0),
        ],
    )


def test_shorter_pull_leaves_no_stale_records_in_multi_file_feed(spark, tmp_path):
    for day_no, page_count in enumerate([2 * PAGES_PER_FILE + 1, PAGES_PER_FILE], 1):
        log = make_response_log(
            spark,
            {
                (-1, day_no, 1): [
                    page(f"{page_no}a", f"{page_no}b") for page_no in range(page_count)
                ]
            },
        )
        ingest_pull(log.union(log), str(tmp_path))
        positions = [
            (page_no, index, letter)
            for page_no in range(page_count)
            for index, letter in enumerate("ab", 1)
        ]
        expected = [
            (-1, page_no + 1, index, f'{{"id":"{page_no}{letter}"}}')
            for page_no, index, letter in positions
        ]
        assert_same_rows(read_pulls(spark, str(tmp_path)), expected)
        assert spark.read.json(str(tmp_path)).count() == len(expected)
    assert len(list_data_files(tmp_path / "feed_id=-1")) == 3


def test_older_pull_overwrites_newer_only_with_replace_newer(spark, tmp_path):
    ingest_pull(make_response_log(spark, {(1, 2, 1): [page("new")]}), str(tmp_path))
    older_pull = make_response_log(spark, {(1, 1, 1): [page("old")]})

    assert ingest_pull(older_pull, str(tmp_path)).check() == PullReport(
        feeds=1, saved=0, stale=0, outdated=1
    )
    assert read_landed_ids(spark, tmp_path) == {1: ["new"]}
    ingest_pull(older_pull, str(tmp_path), replace_newer=True)
    assert read_landed_ids(spark, tmp_path) == {1: ["old"]}


def test_complete_only_skips_incomplete_and_empty_pulls(spark, tmp_path):
    ingest_pull(
        make_response_log(
            spark, {(feed_id, 1, 1): [page("old")] for feed_id in range(4)}
        ),
        str(tmp_path),
    )
    second_pull = {
        (0, 2, 1): [page("new"), SERVER_ERROR],
        (1, 2, 1): [EMPTY_PAGE],
        (2, 2, 1): [page("new"), EMPTY_PAGE, page("more")],
        (3, 2, 7): [page("new"), page("er"), EMPTY_PAGE],
        (4, 2, 1): [NO_RESPONSE],
    }
    responses = make_response_log(spark, second_pull)
    ingest_pull(responses, str(tmp_path), complete_only=True)

    assert read_landed_ids(spark, tmp_path) == {
        0: ["old"],
        1: ["old"],
        2: ["old"],
        3: ["new", "er"],
    }
    stale_feeds = [(feed_id, day(1), 1, 1, True) for feed_id in range(3)]
    expected = [*stale_feeds, (3, day(2), 7, 2, False), (4, None, None, 0, True)]
    assert_same_rows(get_feed_status(spark, str(tmp_path), responses), expected)


def test_bronze_preserves_exact_fields_and_numeric_precision(spark, tmp_path):
    fields = {
        "feed_id": "own",
        "origin": {"record": [1, None]},
        "name": 'A \n"B" ,"record": 🍺 ',
        "none": None,
    }
    body = f'[{json.dumps(fields, indent=2)}, {{"a": 0.12345678901234567890123, "b": 1e400}}, 7.0, " "]'
    ingest_pull(make_response_log(spark, {(1, 1, 1): [(200, body)]}), str(tmp_path))

    [file] = list_data_files(tmp_path / "feed_id=1")
    payloads = [
        row.payload
        for row in read_pulls(spark, str(tmp_path)).orderBy("record_no").collect()
    ]
    for lines in (file.read_bytes().splitlines(), payloads):
        assert [json.loads(line, parse_float=Decimal) for line in lines] == json.loads(
            body, parse_float=Decimal
        )


def test_report_check_fails_if_nothing_saved_or_stale_threshold_exceeded(
    spark, tmp_path
):
    with pytest.raises(PullFailedError):
        ingest_pull(
            make_response_log(spark, {(1, 1, 1): [BAD_GATEWAY]}), str(tmp_path)
        ).check()
    with pytest.raises(PullFailedError):
        ingest_pull(make_response_log(spark, {}), str(tmp_path)).check()
    with pytest.raises(PullFailedError, match="2 of 10"):
        PullReport(feeds=10, saved=8, stale=2).check(max_stale_share=0.1)
    PullReport(feeds=10, saved=9, stale=1).check(max_stale_share=0.1)


@pytest.mark.parametrize("lanes", [1, 2, 5])
def test_parallel_pagination_matches_sequential_pagination(spark, tmp_path, lanes):
    valid_pages = [page(f"{page_no}a", f"{page_no}b") for page_no in range(8)]
    pages_by_feed = {
        "whole": valid_pages,
        "none": [],
        "first": [SERVER_ERROR, *valid_pages],
        "fourth": [*valid_pages[:3], SERVER_ERROR, *valid_pages],
    }
    pages_by_feed["gap"] = [*valid_pages[:5], EMPTY_PAGE, SERVER_ERROR, *valid_pages]

    def fake_fetch(url: str):
        name, page_no, per_page = url.split("/")
        assert per_page == "50"
        return dict(enumerate(pages_by_feed[name], 1)).get(int(page_no), EMPTY_PAGE)

    urls = feeds(spark, *[name + "/{page}/{per_page}" for name in pages_by_feed])
    responses = request_with_retries(
        ServiceClient(fake_fetch, lanes), urls, day(1), str(tmp_path / "log")
    )
    ingest_pull(responses, str(tmp_path / "bronze"))

    ids = [f"{page_no}{letter}" for page_no in range(8) for letter in "ab"]
    assert read_landed_ids(spark, tmp_path / "bronze") == {
        1: ids,
        4: ids[:6],
        5: ids[:10],
    }


def test_retries_only_failed_feeds_up_to_three_times(spark, tmp_path):
    request_log = tmp_path / "requests"
    failure_counts = {"fine": 0, "flaky": 2, "down": 9}
    valid_page = page("a")

    def fake_fetch(url: str):
        name, page_no = url.split("/")
        if page_no != "1":
            return EMPTY_PAGE
        with request_log.open("a") as log_file:
            print(name, file=log_file)
        return (
            NO_RESPONSE
            if request_log.read_text().split().count(name) <= failure_counts[name]
            else valid_page
        )

    urls = feeds(spark, *[name + "/{page}" for name in failure_counts])
    responses = request_with_retries(
        ServiceClient(fake_fetch, lanes=1), urls, day(1), str(tmp_path / "log")
    )
    report = ingest_pull(responses, str(tmp_path / "bronze"))

    assert (
        sorted(request_log.read_text().split())
        == ["down"] * 4 + ["fine"] + ["flaky"] * 3
    )
    assert report == PullReport(feeds=3, saved=2, stale=1)
    assert read_landed_ids(spark, tmp_path / "bronze") == {1: ["a"], 2: ["a"]}


def test_default_client_fetches_pages_from_url(spark, tmp_path):
    url = publish_feed(tmp_path / "feed", [page("a"), page("b")])
    responses = ServiceClient(lanes=1).request_pages(feeds(spark, url))
    assert_same_rows(
        responses.select("page", "status", "body"),
        [(1, *page("a")), (2, *page("b")), (3, *EMPTY_PAGE)],
    )


def test_http_get_returns_response_on_http_error_and_no_response_on_timeout(
    monkeypatch,
):
    def fake_urlopen(request, timeout):
        if "busy" in request.full_url:
            raise urllib.error.HTTPError(
                request.full_url, 429, "busy", {}, io.BytesIO(b'{"wait": 1}')
            )
        raise TimeoutError

    monkeypatch.setattr(urllib.request, "urlopen", fake_urlopen)
    assert http_get("https://busy.example") == (429, '{"wait": 1}')
    assert http_get("https://slow.example") == NO_RESPONSE


def test_build_page_url_appends_pagination_params():
    assert (
        build_page_url("https://beer.example/v1", 3)
        == "https://beer.example/v1?page=3&per_page=50"
    )
    assert (
        build_page_url("https://beer.example/v1?by=id", 3, 10)
        == "https://beer.example/v1?by=id&page=3&per_page=10"
    )


def test_duplicate_detection_counts_only_objects_with_string_ids(spark):
    mixed_page = (
        200,
        '[{"id": "a"}, 7, "a", {"id": 7}, {"id": 7}, {"id": "7"}, {"id": null}, {}, {"id": "A"}]',
    )
    log = make_response_log(
        spark,
        {
            (1, 1, 1): [
                page("a", "b", "b"),
                SERVER_ERROR,
                mixed_page,
                (500, mixed_page[1]),
            ],
            (1, 1, 2): [page("a")],
        },
    )
    duplicates = paging.find_duplicate_ids(log.union(log)).select(
        "attempt", "id", "times_served", "first_page", "last_page"
    )
    assert_same_rows(duplicates, [(1, "a", 2, 1, 3), (1, "b", 2, 1, 1)])


def test_duplicate_detection_counts_within_and_across_pages_per_attempt(spark):
    pages = [
        page("b", "a", "b", "", "b"),
        page("c"),
        EMPTY_PAGE,
        (200, None),
        page("", "b", "a", "a"),
    ]
    log = make_response_log(
        spark,
        {
            (1, 1, 1): pages,
            (1, 1, 2): pages[:2],
            (1, 2, 1): pages[1:2],
            (2, 1, 1): pages[1:2],
        },
    )
    assert_same_rows(
        paging.find_duplicate_ids(log.union(log).union(log.filter("page = 1"))),
        [
            (1, day(1), 1, "", 2, 1, 5),
            (1, day(1), 1, "a", 3, 1, 5),
            (1, day(1), 1, "b", 4, 1, 5),
            (1, day(1), 2, "b", 3, 1, 1),
        ],
    )
    assert paging.find_duplicate_ids(log.limit(0)).isEmpty()


def test_duplicate_detection_counts_each_distinct_response_to_a_request_once(spark):
    # Synthetic responses to the same request.
    responses = [
        page("a", "b"),
        page("b", "a"),
        page("a"),
        (200, '[{"id": "a"}, {}]'),
        page("a", name="Same ids"),
    ]
    log = table(
        spark,
        PAGES_SCHEMA,
        [(1, day(1), 1, 1, at(1), *response) for response in responses] * 2,
    )
    assert_same_rows(
        paging.find_duplicate_ids(log).select("id", "times_served"),
        [("a", 4), ("b", 2)],
    )


def test_duplicate_detection_includes_pages_with_null_keys(spark):
    log = table(
        spark,
        PAGES_SCHEMA,
        [
            (None, None, None, page_no, None, *page("a", None, None))
            for page_no in (None, 2)
        ]
        * 2,
    )
    assert_same_rows(paging.find_duplicate_ids(log), [(None, None, None, "a", 2, 2, 2)])
