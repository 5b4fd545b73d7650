"""A fake catalog service for tests. All feeds, records and error pages are synthetic."""

import json
from collections.abc import Mapping, Sequence
from pathlib import Path

from pyspark.sql import DataFrame, SparkSession

from tests.support import PAGES_SCHEMA, at, day, table

EMPTY_PAGE = (200, "[]")
SERVER_ERROR = (500, '{"message": "try again"}')
BAD_GATEWAY = (502, "<html>Bad Gateway</html>")
NO_RESPONSE = (None, None)


def page(*ids: str, **fields) -> tuple[int, str]:
    """Build a successful response with one record per id."""
    return 200, json.dumps([{"id": id_, **fields} for id_ in ids], indent=1)


def make_response_log(
    spark: SparkSession, attempts: Mapping[tuple[int, int, int], Sequence]
) -> DataFrame:
    """Build a log from the responses of each (feed, day, attempt), in page order. None marks a missing page."""
    rows = [
        (feed_id, day(day_number), attempt, page_no, at(day_number), *response)
        for (feed_id, day_number, attempt), responses in attempts.items()
        for page_no, response in enumerate(responses, 1)
        if response is not None
    ]
    return table(spark, PAGES_SCHEMA, rows)


def publish_feed(
    folder: Path, responses: Sequence[tuple[int, str]], parallelism: int = 4
) -> str:
    """Write the response bodies to files, followed by one empty page per parallel reader, and return the feed URL."""
    folder.mkdir(parents=True, exist_ok=True)
    for page_no, (_, body) in enumerate([*responses, *[EMPTY_PAGE] * parallelism], 1):
        (folder / f"{page_no}.json").write_text(body)
    return folder.as_uri() + "/{page}.json"
