"""A live source accessed through a paginated, rate-limited API."""

from __future__ import annotations

import json
from collections.abc import Callable, Iterable, Iterator
from dataclasses import dataclass, replace
from datetime import datetime, timezone
from functools import partial
from typing import Protocol

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import explode, expr, lit, xxhash64

from docferry.operators.rows import prefilter_by_keys
from docferry.runtime import (
    Record,
    map_records,
    materialize,
    observe_metrics,
    new_scratch_path,
)
from docferry.schemas import LISTING_PAGES, Table
from docferry.sources.base import DownloadSpec, Listing, Source, partition_files
from docferry.sources.calls import (
    OK,
    SOURCE_CALL_INTERVAL_SECONDS,
    SOURCE_RETRY_POLICY,
    Clock,
    RateLimiter,
    RetryPolicy,
    ServiceError,
)
from docferry.sources.pages import read_pages
from docferry.sources.tables import VersionedTable

# The request log schema plus crawl metadata: the subfolders discovered and whether more pages may follow.
_REQUESTS = Table(
    "requests",
    {**LISTING_PAGES.types, "subfolders": "array<string>", "full_page": "boolean"},
)


class SourceClient(Protocol):
    """One connection to the source. Both methods raise ``ServiceError`` for any non-success status."""

    def list_page(self, folder_id: str, offset: int, limit: int) -> str:
        """Return a JSON object with the folder's ``entries`` from ``offset``, and the ``limit`` the server applied."""

    def download(self, document_id: str) -> Iterable[bytes]:
        """Return a file's bytes in chunks of any size."""


@dataclass(frozen=True)
class Connection:
    """Source connection settings, which are pickled and sent to the tasks.

    Attributes:
        client: A client factory. It is called once per task, so credentials are read on the executor.
        tasks: The maximum number of tasks that call the source concurrently.
        spacing: The minimum interval between calls across all tasks, in seconds.
        page_size: The number of entries to request per page. The source may apply a lower limit.
        pages_per_visit: The number of pages a task reads from one folder before the folder is split across tasks.
    """

    client: Callable[[], SourceClient]
    tasks: int = 20
    spacing: float = SOURCE_CALL_INTERVAL_SECONDS
    policy: RetryPolicy = SOURCE_RETRY_POLICY
    clock: Clock = Clock()
    page_size: int = 1000
    pages_per_visit: int = 16

    def open(self) -> tuple[SourceClient, RateLimiter]:
        """Create a client for one task and a limiter for that task's share of the rate limit."""
        return self.client(), RateLimiter(self.spacing, self.tasks, self.clock)


class RemoteSource(Source):
    """Lists and downloads through a ``SourceClient``. File contents stay within a task and are never shuffled."""

    def __init__(self, spark: SparkSession, connection: Connection):
        self._spark = spark
        self._connection = connection

    def listing(self, root_id: str) -> Listing:
        return read_pages(self.crawl(root_id)).listing()

    def distribute(self, files: DataFrame) -> Iterator[DataFrame]:
        return partition_files(files, self._connection.tasks)

    def downloads(self) -> DownloadSpec:
        connection = self._connection
        return DownloadSpec(
            partial(_make_downloader, connection), connection.policy, connection.clock
        )

    def crawl(self, root_id: str) -> DataFrame:
        """Crawl a folder tree breadth-first, and return every request made as a ``listing_pages`` row.

        Each pass visits the folders discovered by the previous one, and persists the responses before
        they are read, so no page is fetched twice. A folder too large for one visit is read by
        twice as many tasks in each later pass. Each folder is listed once, so the crawl terminates on cycles.
        """
        request_log = VersionedTable(
            self._spark, new_scratch_path(self._spark, "crawl"), _REQUESTS
        )
        visits = self._first_visits(
            self._spark.range(1, numPartitions=1).select(
                lit(root_id).alias("folder_id")
            )
        )
        request_id = xxhash64("folder_id", "page_offset", "attempt")
        num_pending = 1
        while num_pending:
            capped_connection = replace(
                self._connection, tasks=min(num_pending, self._connection.tasks)
            )
            batches = self._make_visits(visits, capped_connection, _crawl_folders)
            requests_df = request_log.append_each(
                batch_df.withColumn("request_id", request_id) for batch_df in batches
            )
            subfolders_df = requests_df.select(explode("subfolders").alias("folder_id"))
            visited_df = prefilter_by_keys(
                request_log.read().filter("page_offset = 0"), subfolders_df, "folder_id"
            )
            unvisited_df = subfolders_df.join(
                visited_df, "folder_id", "left_anti"
            ).distinct()
            visits, metrics = observe_metrics(
                self._first_visits(unvisited_df).union(self._next_visits(requests_df)),
                visits="count(*)",
            )
            visits = materialize(visits, "visits")
            num_pending = metrics.get["visits"]
        return LISTING_PAGES.conform(request_log.read())

    def _make_visits(
        self, visits: DataFrame, connection: Connection, visit_fn: Callable
    ) -> Iterator[DataFrame]:
        """Repartition the visits across the connection's tasks, and yield the requests ``visit_fn`` makes in batches."""
        partitioned_df = visits.repartition(
            connection.tasks, "folder_id", "page_offset"
        )
        yield map_records(partitioned_df, partial(visit_fn, connection), _REQUESTS.ddl)

    def _first_visits(self, folders_df: DataFrame) -> DataFrame:
        return folders_df.selectExpr(
            "folder_id",
            "0L AS page_offset",
            f"{self._connection.page_size} AS page_size",
        )

    def _next_visits(self, requests_df: DataFrame) -> DataFrame:
        """For each folder whose pages were all full, plan visits that double the offset range read so far."""
        progress_df = (
            requests_df.filter("full_page IS NOT NULL")
            .groupBy("folder_id")
            .agg(
                expr("bool_and(full_page) AS unfinished"),
                expr("max(page_offset + page_size) AS read"),
                expr("min(page_size) AS page_size"),
            )
        )
        offsets = f"sequence(read, 2 * read - 1, bigint(page_size) * {self._connection.pages_per_visit})"
        return progress_df.filter("unfinished").selectExpr(
            "folder_id", f"explode({offsets}) AS page_offset", "page_size"
        )


def _make_downloader(connection: Connection) -> Callable[[Record], Iterable[bytes]]:
    client, rate_limiter = connection.open()

    def download(file: Record) -> Iterable[bytes]:
        rate_limiter.wait_turn()
        return client.download(file["document_id"])

    return download


def _crawl_folders(
    connection: Connection, visits: Iterator[Record]
) -> Iterator[Record]:
    client, rate_limiter = connection.open()
    for page in visits:
        for _ in range(connection.pages_per_visit):
            attempts = _request_page(connection, client, rate_limiter, page)
            yield from attempts
            response = attempts[-1]
            if not response["full_page"]:
                break
            page = {
                **page,
                "page_offset": response["page_offset"] + response["page_size"],
                "page_size": response["page_size"],
            }


def _request_page(
    connection: Connection,
    client: SourceClient,
    rate_limiter: RateLimiter,
    page: Record,
) -> list[Record]:
    """Request a page with retries and return one row per attempt. Failures are recorded rather than raised."""
    attempts: list[Record] = []

    def send_request() -> Record:
        rate_limiter.wait_turn()
        now = datetime.fromtimestamp(connection.clock.now(), timezone.utc)
        attempts.append({**page, "attempt": len(attempts), "requested_at": now})
        try:
            body = client.list_page(
                page["folder_id"], page["page_offset"], page["page_size"]
            )
        except ServiceError as error:
            attempts[-1]["status"] = error.status
            raise
        return {
            "status": OK,
            "body": body,
            **_parse_crawl_metadata(body, page["page_size"]),
        }

    try:
        result = connection.policy.run(send_request, connection.clock)
    except (ServiceError, OSError):
        result = {"full_page": False}
    attempts[-1].update(result)
    return attempts


def _parse_crawl_metadata(body: str, requested_size: int) -> Record:
    """Extract the effective page size, the subfolder ids and whether the page is full from a response body."""
    try:
        response = json.loads(body)
    except (TypeError, ValueError):
        response = None
    if not isinstance(response, dict) or not isinstance(response.get("entries"), list):
        return {"full_page": False}
    server_limit = response.get("limit")
    page_size = (
        server_limit
        if isinstance(server_limit, int) and 0 < server_limit < requested_size
        else requested_size
    )
    folders = (
        entry
        for entry in response["entries"]
        if isinstance(entry, dict) and entry.get("type") == "folder"
    )
    subfolders = [
        str(entry["id"])
        for entry in folders
        if None not in (entry.get("id"), entry.get("name"))
    ]
    return {
        "page_size": page_size,
        "subfolders": subfolders,
        "full_page": len(response["entries"]) >= page_size,
    }
