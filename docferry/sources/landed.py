"""Sources whose listings and file contents have already been landed as tables.

Contents are copied by the tasks that scan them, and are never shuffled, sorted or broadcast.
Instead, copy requests are joined on id alone to find the landed file that holds their content, and
are then broadcast to the scans of those files in bounded batches.
"""

from __future__ import annotations

import math
from collections.abc import Iterable, Iterator
from dataclasses import dataclass, replace
from functools import reduce

from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, col, count, pmod, xxhash64

from docferry.operators.listings import get_latest_listing
from docferry.runtime import Record, materialize
from docferry.sources.base import FILES_PER_TASK, DownloadSpec, Listing, Source
from docferry.sources.calls import OK, ServiceError
from docferry.sources.pages import read_pages

ORDERS_PER_SCAN = 200_000
# Each reader scans its entire split, so extra readers are added only until a job has this many tasks per core.
_TASKS_PER_CORE = 3


@dataclass
class ScanPlan:
    """The subset of the landed contents that one job scans.

    Attributes:
        paths: The landed files to read.
        splits: The number of splits in those files that have copy requests.
        readers: The number of tasks per split. Greater than one for splits with very many small blobs.
        turn, turns: The batch index and batch count, if one landed file's requests exceed a job's broadcast limit.
    """

    paths: list[str]
    orders: int
    splits: int
    readers: int
    turn: int = 0
    turns: int = 1


class LandedSource(Source):
    """Reads the latest listing from a ``source_items`` table and file contents from ``source_blobs``."""

    def __init__(self, listings: DataFrame, blobs_df: DataFrame):
        self._listings = listings
        self._blobs = blobs_df

    def listing(self, root_id: str) -> Listing:
        return Listing(get_latest_listing(self._listings))

    def known_readable(self, files: DataFrame) -> DataFrame:
        return files.join(
            self._blobs.filter(f"status = {OK}"), "document_id", "left_semi"
        )

    def distribute(self, files: DataFrame) -> Iterator[DataFrame]:
        blobs_df = _with_file_and_split(self._blobs)
        located_df = files.join(blobs_df.drop("content"), "document_id", "left")
        # Cluster by landed file so that each scan can skip the requests for other files.
        requests_df = materialize(located_df.hint("rebalance", "landed_path"), "copies")
        readable_df = requests_df.filter(f"status = {OK}")
        unreadable_df = requests_df.filter(f"NOT status <=> {OK}")
        # Only one row per landed file is collected, as Spark itself does to plan a scan.
        split_counts_df = readable_df.groupBy("landed_path", "split").count()
        file_stats_df = split_counts_df.groupBy("landed_path").agg(
            F.sum("count"), count("*"), F.max("count")
        )
        tasks = _TASKS_PER_CORE * files.sparkSession.sparkContext.defaultParallelism
        batches = (
            _join_file_contents(readable_df, blobs_df, scan)
            for scan in plan_scans(file_stats_df.collect(), tasks)
        )
        yield next(batches, unreadable_df.limit(0)).unionByName(
            unreadable_df, allowMissingColumns=True
        )
        yield from batches

    def downloads(self) -> DownloadSpec:
        return DownloadSpec(lambda: _read_landed_content)


class LandedPagesSource(LandedSource):
    """A ``LandedSource`` that builds its listing from one crawl's raw responses in a ``listing_pages`` table."""

    def listing(self, root_id: str) -> Listing:
        return read_pages(self._listings).listing()


def plan_scans(
    file_stats: Iterable[tuple[str, int, int, int]], tasks: int
) -> list[ScanPlan]:
    """Bin-pack landed files into scan jobs, adding readers per split only while a job stays within ``tasks`` tasks.

    Each ``file_stats`` tuple holds a file's path, request count, split count and maximum requests per split.
    """
    scans, open_scans = [], {}
    for path, num_requests, num_splits, max_split_requests in sorted(file_stats):
        num_batches = math.ceil(num_requests / ORDERS_PER_SCAN)
        readers = (
            1
            << (
                math.ceil(max_split_requests / num_batches / FILES_PER_TASK) - 1
            ).bit_length()
        )
        if num_batches > 1:
            scans += [
                ScanPlan(
                    [path],
                    num_requests // num_batches,
                    num_splits,
                    readers,
                    i,
                    num_batches,
                )
                for i in range(num_batches)
            ]
        elif (
            readers in open_scans
            and open_scans[readers].orders + num_requests <= ORDERS_PER_SCAN
        ):
            open_scans[readers].paths.append(path)
            open_scans[readers].orders += num_requests
            open_scans[readers].splits += num_splits
        else:
            open_scans[readers] = ScanPlan([path], num_requests, num_splits, readers)
            scans.append(open_scans[readers])
    return [
        replace(scan, readers=min(scan.readers, max(tasks // scan.splits, 1)))
        for scan in scans
    ]


def _with_file_and_split(blobs_df: DataFrame) -> DataFrame:
    """Add each blob's file path (for pruning) and split. A table without file metadata is treated as one file."""
    try:
        metadata = blobs_df.metadataColumn("_metadata")
    except AnalysisException:
        return blobs_df.selectExpr("*", "'' AS landed_path", "0L AS split")
    return blobs_df.select(
        "*",
        metadata.file_path.alias("landed_path"),
        metadata.file_block_start.alias("split"),
    )


def _join_file_contents(
    requests_df: DataFrame, blobs_df: DataFrame, scan: ScanPlan
) -> DataFrame:
    def hash_bucket(num_buckets: int) -> Column:
        return pmod(xxhash64("document_id"), num_buckets)

    in_paths = col("landed_path").isin(scan.paths)
    buckets = range(scan.turn, scan.turns * scan.readers, scan.turns)
    contents_df = reduce(
        DataFrame.union,
        (blobs_df.filter(in_paths & (hash_bucket(buckets.stop) == i)) for i in buckets),
    )
    batch_requests_df = requests_df.filter(
        in_paths & (hash_bucket(scan.turns) == scan.turn)
    )
    return contents_df.select("document_id", "content").join(
        broadcast(batch_requests_df), "document_id"
    )


def _read_landed_content(file: Record) -> Iterator[bytes]:
    if file["status"] != OK:
        raise ServiceError(file["status"])
    yield file["content"] or b""
