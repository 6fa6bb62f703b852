"""The interface that file sources implement for the sync."""

from __future__ import annotations

import math
from abc import ABC, abstractmethod
from collections.abc import Callable, Iterable, Iterator
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql.functions import pmod

from docferry.runtime import Record, materialize, observe_metrics
from docferry.sources.calls import Clock, RetryPolicy

# Approximate per-task limits, because a failed copy task has to repeat all of its calls.
FILES_PER_TASK = 1000
BYTES_PER_TASK = 16 << 30


@dataclass(frozen=True)
class Listing:
    """The items listed by a source, in the ``source_items`` schema without ``listed_at``.

    For sources where listing can fail, ``issues`` holds the ``item_id`` and ``cause`` of each failure.
    """

    items: DataFrame
    issues: DataFrame | None = None


@dataclass(frozen=True)
class DownloadSpec:
    """Configuration for downloading files. It is pickled and sent to the executors.

    Attributes:
        connect: Called once per task. Returns a function that takes a file record, streams the file's
            bytes from the beginning, and raises ``ServiceError`` if the source rejects the request.
    """

    connect: Callable[[], Callable[[Record], Iterable[bytes]]]
    policy: RetryPolicy = RetryPolicy(frozenset(), retries=0)
    clock: Clock = Clock()


class Source(ABC):
    """A tree of folders and files that can be listed and read."""

    @abstractmethod
    def listing(self, root_id: str) -> Listing:
        """List all descendants of the given folder. The result may include other items too."""

    @abstractmethod
    def distribute(self, files: DataFrame) -> Iterable[DataFrame]:
        """Partition rows with a ``document_id`` across copy tasks, adding any columns that ``downloads`` needs.

        Returns one or more batches of tasks, which are run sequentially.
        """

    @abstractmethod
    def downloads(self) -> DownloadSpec:
        """Return the spec that tasks use to download the files from ``distribute``."""

    def known_readable(self, files: DataFrame) -> DataFrame | None:
        """Return the readable files, or None if that can't be determined without downloading them."""
        return None


def partition_files(files: DataFrame, connections: int | None) -> Iterator[DataFrame]:
    """Partition files into tasks by count and total ``size_bytes``, in batches of at most ``connections`` tasks.

    ``lane`` is the partition key, and each partition is sorted by id.
    """
    files, metrics = observe_metrics(
        files, files="count(*)", bytes="coalesce(sum(double(size_bytes)), 0)"
    )
    files = materialize(files, "copies")
    tasks_by_size = min(metrics.get["bytes"] / BYTES_PER_TASK, metrics.get["files"])
    num_tasks = math.ceil(max(metrics.get["files"] / FILES_PER_TASK, tasks_by_size, 1))
    parallelism = connections or max(
        num_tasks, files.sparkSession.sparkContext.defaultParallelism
    )
    num_batches = math.ceil(num_tasks / parallelism)
    for i in range(num_batches):
        yield files.filter(pmod("lane", num_batches) == i).repartition(
            parallelism, "lane"
        ).sortWithinPartitions("id")
