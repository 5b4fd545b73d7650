"""Fetch pages from a live catalog API on the executors.

This module only logs the raw responses. They are interpreted downstream by the same operators that
replay a recorded response log.
"""

import http.client
import itertools
import json
import urllib.error
import urllib.parse
import urllib.request
from collections.abc import Callable, Iterator
from dataclasses import dataclass
from datetime import UTC, datetime

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import explode, lit, sequence
from pyspark.sql.pandas.types import from_arrow_schema

PAGE_SIZE = 50

# HTTP status and body; both are None on a connection failure.
Response = tuple[int | None, str | None]

_RESPONSE_ARROW_SCHEMA = pa.schema(
    {
        "feed_id": pa.int64(),
        "page": pa.int32(),
        "fetched_at": pa.timestamp("us", "UTC"),
        "status": pa.int32(),
        "body": pa.string(),
    }
)
_RESPONSES_PER_BATCH = 256


def http_get(url: str, timeout_seconds: float = 30) -> Response:
    """GET a URL and return its status and body, even for HTTP errors. Connection failures return ``(None, None)``."""
    request = urllib.request.Request(
        url, headers={"Accept": "application/json", "User-Agent": "taplake"}
    )
    try:
        try:
            response = urllib.request.urlopen(request, timeout=timeout_seconds)
        except urllib.error.HTTPError as error:
            response = error
        with response:
            # file:// URLs have no status code.
            return response.status or 200, response.read().decode("utf-8", "replace")
    except (OSError, http.client.HTTPException):
        return None, None


def build_page_url(feed_url: str, page: int, page_size: int = PAGE_SIZE) -> str:
    """Build a page URL by substituting ``{page}`` and ``{per_page}``, or else appending them as query parameters."""
    if "{page}" in feed_url:
        return feed_url.replace("{page}", str(page)).replace(
            "{per_page}", str(page_size)
        )
    query = urllib.parse.urlencode({"page": page, "per_page": page_size})
    return f"{feed_url}{'&' if '?' in feed_url else '?'}{query}"


def _has_records(status: int | None, body: str | None) -> bool:
    try:
        elements = json.loads(body or "")
    except ValueError:
        return False
    return status == 200 and isinstance(elements, list) and len(elements) > 0


@dataclass(frozen=True)
class ServiceClient:
    """Client for paginated feeds. Override ``fetch`` to add authentication, a proxy or rate limiting.

    A feed's page count is unknown, so pages are interleaved across ``lanes``: lane 2 of 4 fetches pages 2, 6, 10
    and so on, until a page returns no records. Concurrent requests are limited to ``lanes`` per feed and
    ``tasks`` overall, which defaults to the number of cores.
    """

    fetch: Callable[[str], Response] = http_get
    lanes: int = 4
    page_size: int = PAGE_SIZE
    tasks: int | None = None

    def request_pages(self, feeds: DataFrame) -> DataFrame:
        """Fetch the pages of ``feeds`` (``feed_id``, ``url``). Persist the result, as every action refetches them."""

        def fetch_batches(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            lanes = (lane for batch in batches for lane in batch.to_pylist())
            responses = (response for lane in lanes for response in self._walk(**lane))
            for chunk in itertools.batched(responses, _RESPONSES_PER_BATCH):
                yield pa.RecordBatch.from_pylist(list(chunk), _RESPONSE_ARROW_SCHEMA)

        first_pages = explode(sequence(lit(1), lit(self.lanes))).alias("first_page")
        num_tasks = self.tasks or feeds.sparkSession.sparkContext.defaultParallelism
        return (
            feeds.select("feed_id", "url", first_pages)
            .repartition(num_tasks, "feed_id", "first_page")
            .mapInArrow(fetch_batches, from_arrow_schema(_RESPONSE_ARROW_SCHEMA))
        )

    def _walk(self, feed_id: int, url: str, first_page: int) -> Iterator[dict]:
        for page in itertools.count(first_page, self.lanes):
            status, body = self.fetch(build_page_url(url, page, self.page_size))
            yield {
                "feed_id": feed_id,
                "page": page,
                "fetched_at": datetime.now(UTC),
                "status": status,
                "body": body,
            }
            if not _has_records(status, body):
                return
