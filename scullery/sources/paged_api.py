"""Fetch a paginated JSON API of unknown size in parallel on the executors."""

import json
import time
import urllib.error
import urllib.parse
import urllib.request
from collections.abc import Callable, Iterator
from dataclasses import dataclass, field
from datetime import UTC, datetime
from http.client import HTTPException
from itertools import count

import pandas as pd
from pyspark.sql import DataFrame, SparkSession

from scullery.schema import RESPONSE_SCHEMA
from scullery.session import register_pickle_by_value
from scullery.sources.responses import IncompletePullError
from scullery.sources.storage import scratch_folder

register_pickle_by_value(__name__)

# Takes (offset, limit, access token, timeout in seconds) and returns (HTTP status, body).
PageSource = Callable[[int, int, str | None, float], tuple[int, str]]

_PAGE_SCHEMA = f"{RESPONSE_SCHEMA}, record_count bigint"
_NO_RESPONSE_STATUS = 0

# Cap file size: Parquet readers load thousands of rows per batch, so large bodies could exhaust memory.
_RECORDS_PER_FILE = 50_000


def http_source(url: str) -> PageSource:
    """Return a page source for the publisher's endpoint, ordered by row ID so pages do not overlap."""

    def request_page(
        offset: int, limit: int, token: str | None, timeout: float
    ) -> tuple[int, str]:
        # Parameter and header names are defined by the publisher's API.
        query = urllib.parse.urlencode(
            {"$offset": offset, "$limit": limit, "$order": ":id"}
        )
        headers = {"X-App-Token": token} if token else {}
        request = urllib.request.Request(
            f"{url}{'&' if '?' in url else '?'}{query}", headers=headers
        )
        try:
            with urllib.request.urlopen(request, timeout=timeout) as response:
                return response.status, response.read().decode()
        except urllib.error.HTTPError as error:
            return error.code, str(error.reason)

    return request_page


@dataclass(frozen=True)
class PagedFeed:
    """A page source and its fetch settings: ``concurrency`` tasks, with up to ``attempts`` requests per page."""

    source: PageSource
    token: str | None = field(default=None, repr=False)
    timeout: float = 40
    page_size: int = 1000
    concurrency: int = 8
    pages_per_task: int = 64
    attempts: int = 3
    retry_seconds: float = 1

    def read_share(self, batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        """Yield one task's pages for a round, starting at ``page_offset`` and stopping at a partial or failed page."""
        stride = self.page_size * self.concurrency
        for start_offset in (
            offset for batch in batches for offset in batch["page_offset"]
        ):
            for offset in range(
                start_offset, start_offset + stride * self.pages_per_task, stride
            ):
                status, body, record_count = self._read_page(offset)
                fetch_id = offset // self.page_size
                fetched_at = datetime.now(UTC)
                yield pd.DataFrame(
                    [
                        (
                            fetch_id,
                            offset,
                            self.page_size,
                            fetched_at,
                            status,
                            body,
                            record_count,
                        )
                    ]
                )
                if record_count is None or record_count < self.page_size:
                    break

    def _read_page(self, offset: int) -> tuple[int, str, int | None]:
        """Fetch a page, retrying with exponential backoff. Return the final attempt's status, body and record count."""
        for attempt in range(self.attempts):
            time.sleep(self.retry_seconds * (2**attempt - 1))
            try:
                status, body = self.source(
                    offset, self.page_size, self.token, self.timeout
                )
            except (OSError, HTTPException) as error:
                status, body = _NO_RESPONSE_STATUS, repr(error)
            record_count = _count_records(body) if status == 200 else None
            if record_count is not None:
                break
        return status, body, record_count


def fetch_pages(spark: SparkSession, feed: PagedFeed) -> DataFrame:
    """Return one response per page, with its ``record_count``, up to and including the first partial page.

    The total is unknown, so pages are fetched in rounds. Offsets are assigned round-robin and each
    task stops at its first partial (or empty) page, which wastes at most one request per task.
    Each round is written to storage before it is read, so downstream steps never refetch a page.
    Raises ``IncompletePullError`` if a page before the end of the feed exhausts its retries.
    """
    staging_dir = scratch_folder(spark, "responses")
    reader = spark.read.schema(_PAGE_SCHEMA)
    tasks_df = spark.range(feed.concurrency, numPartitions=feed.concurrency)
    paths = []
    for start_offset in count(
        step=feed.page_size * feed.concurrency * feed.pages_per_task
    ):
        paths.append((staging_dir / f"from-{start_offset}").uri)
        offsets_df = tasks_df.selectExpr(
            f"{start_offset} + id * {feed.page_size} AS page_offset"
        )
        pages_df = offsets_df.mapInPandas(feed.read_share, _PAGE_SCHEMA)
        pages_df.write.option(
            "maxRecordsPerFile", max(1, _RECORDS_PER_FILE // feed.page_size)
        ).parquet(paths[-1])
        last_offset = _find_last_page_offset(reader.parquet(paths[-1]))
        if last_offset is not None:
            return reader.parquet(*paths).where(f"page_offset <= {last_offset}")


def _count_records(body: str) -> int | None:
    """Return the record count, or ``None`` if the body is not a JSON array of objects."""
    try:
        page = json.loads(body)
    except ValueError:
        return None
    return (
        len(page)
        if isinstance(page, list) and all(isinstance(r, dict) for r in page)
        else None
    )


def _find_last_page_offset(pages_df: DataFrame) -> int | None:
    """Return the offset of the first partial page, if any. Raise on a failed page unless it is past that offset."""
    last_offset, failure = pages_df.selectExpr(
        "min(page_offset) FILTER (WHERE record_count < page_limit)",
        "min(struct(page_offset, http_status)) FILTER (WHERE record_count IS NULL)",
    ).first()
    if failure is not None and (
        last_offset is None or failure.page_offset < last_offset
    ):
        raise IncompletePullError(
            failure.page_offset, f"no records, status {failure.http_status}"
        )
    return last_offset
