"""Parquet tables: plain tables in a data folder, and versioned tables that the jobs update."""

from __future__ import annotations

import re
from collections.abc import Iterable, Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from docferry.locations import Location
from docferry.runtime import write_parquet
from docferry.schemas import Table

SUCCESS_MARKER = "_SUCCESS"
GATHER_AFTER = 256


def is_complete(spark: SparkSession, path: str) -> bool:
    """Return whether Spark has finished writing the table at ``path``."""
    return Location(spark, f"{path}/{SUCCESS_MARKER}").exists()


@dataclass(frozen=True)
class DataFolder:
    """A folder that holds each table as ``<name>.parquet``, either a file or a directory."""

    spark: SparkSession
    location: str

    def path(self, table: Table) -> str:
        return f"{self.location}/{table.name}.parquet"

    def __getitem__(self, table: Table) -> DataFrame:
        return self.spark.read.schema(table.ddl).parquet(self.path(table))

    def get(self, table: Table) -> DataFrame | None:
        return self[table] if Location(self.spark, self.path(table)).exists() else None

    def available(self, tables: Iterable[Table]) -> dict[Table, DataFrame]:
        """Read each of the given tables that exists in the folder."""
        return {table: df for table in tables if (df := self.get(table)) is not None}

    def stream(self, table: Table, files_per_batch: int | None = None) -> DataFrame:
        """Read the table as a streaming file source."""
        reader = self.spark.readStream.schema(table.ddl)
        if files_per_batch:
            reader = reader.option("maxFilesPerTrigger", files_per_batch)
        # The streaming reader rejects a single-file path, but accepts a glob that matches only that path.
        return reader.parquet(f"{self.location}/{{{table.name}.parquet}}")


@dataclass(frozen=True)
class _Commit:
    path: str
    number: int
    kind: str
    tag: str


class VersionedTable:
    """A table that commits each write as a new numbered Parquet directory, so that a crash can't corrupt it.

    A commit holds the ``whole`` table, rows ``added`` to it, or replacements for its ``unfinished``
    rows, and is visible only once Spark has written its success marker. Nothing is overwritten or deleted.
    Concurrent writers are not supported. The table inherits the commits in the ``earlier`` locations (oldest
    first), which it treats as read-only.
    """

    _NAME = re.compile(r"/v(\d+)-(whole|added|unfinished)-?([^/]*)$")

    def __init__(
        self,
        spark: SparkSession,
        location: str,
        table: Table,
        earlier: Sequence[str] = (),
    ):
        self.spark = spark
        self.location = location
        self.table = table
        self._earlier = earlier

    def exists(self) -> bool:
        return bool(self._current())

    def read(self) -> DataFrame:
        """Return a snapshot of the table that later writes don't affect. It is empty if there are no commits."""
        commits = self._current()
        if not commits:
            return self.table.empty(self.spark)
        split_index = _last_index_of_kind(commits, "unfinished")
        if not split_index:
            return self._scan(commits)
        return self.table.finished(self._scan(commits[:split_index])).union(
            self._scan(commits[split_index:])
        )

    def replace(
        self, df: DataFrame, tag: str = "", keep: Sequence[str] = ()
    ) -> DataFrame:
        """Replace the whole table with ``df``, and return the written rows, including the extra columns in ``keep``."""
        return self._write(df, "whole", tag, keep)

    def append(self, df: DataFrame, tag: str = "") -> DataFrame:
        """Append ``df`` and return the written rows. A table with too many commits is compacted first."""
        if len(tags := self.tags()) >= GATHER_AFTER:
            self.replace(self.read(), tags[-1])
        return self._write(df, "added", tag)

    def append_each(self, batches: Iterable[DataFrame]) -> DataFrame:
        """Append the batches in order, and return all the appended rows as a single scan."""
        paths = []
        for batch_df in batches:
            self.append(batch_df)
            paths.append(self.version())
        return (
            self.spark.read.schema(self.table.ddl).parquet(*paths)
            if paths
            else self.table.empty(self.spark)
        )

    def replace_unfinished(self, df: DataFrame, keep: Sequence[str] = ()) -> DataFrame:
        """Replace all unfinished rows with ``df``, without rewriting the finished rows."""
        return self._write(df, "unfinished", "", keep)

    def version(self) -> str | None:
        """Return the path of the latest commit, if any."""
        return next((commit.path for commit in reversed(self._current())), None)

    def tags(self) -> list[str]:
        """Return the tag of each commit in the current snapshot, oldest first."""
        return [commit.tag for commit in self._current()]

    def _scan(self, commits: list[_Commit]) -> DataFrame:
        return self.spark.read.schema(self.table.ddl).parquet(
            *(commit.path for commit in commits)
        )

    def _write(
        self, df: DataFrame, kind: str, tag: str, keep: Sequence[str] = ()
    ) -> DataFrame:
        version = (
            max((commit.number for commit in self._writes(self.location)), default=0)
            + 1
        )
        dir_name = f"v{version:08d}-{kind}-{tag}".rstrip("-")
        return write_parquet(
            self.table.conform(df, tuple(keep)), f"{self.location}/{dir_name}"
        )

    def _writes(self, location: str, marker: str = "") -> list[_Commit]:
        paths = (
            path.removesuffix(marker)
            for path in Location(self.spark, f"{location}/v*{marker}").matches()
        )
        matches = ((path, self._NAME.search(path)) for path in paths)
        return [
            _Commit(path, int(match[1]), match[2], match[3])
            for path, match in matches
            if match
        ]

    def _current(self) -> list[_Commit]:
        commits = []
        for location in reversed([*self._earlier, self.location]):
            commits = self._writes(location, f"/{SUCCESS_MARKER}") + commits
            if any(commit.kind == "whole" for commit in commits):
                break
        return commits[_last_index_of_kind(commits, "whole") :]


def _last_index_of_kind(commits: list[_Commit], kind: str) -> int:
    """Return the index of the latest commit of the given kind, or 0 if there is none."""
    return max(
        (index for index, commit in enumerate(commits) if commit.kind == kind),
        default=0,
    )
