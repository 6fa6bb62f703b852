"""A source backed by a directory tree on a shared file system.

Spark's ``binaryFile`` reader is unsuitable: it skips empty files and names that start with a
dot or an underscore, doesn't list directories, and loads each file into memory.
"""

from __future__ import annotations

import os
from collections.abc import Iterator
from datetime import datetime, timezone
from functools import partial

from pyarrow import fs
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import coalesce, lit, nullif

from docferry.functions.paths import leaf_name, parent_path
from docferry.locations import Location
from docferry.runtime import Record, map_records, observe_metrics, new_scratch_path
from docferry.schemas import Table
from docferry.sources.base import DownloadSpec, Listing, Source, partition_files
from docferry.sources.calls import NOT_FOUND, ServiceError, format_error
from docferry.sources.stores import resolve_file_system
from docferry.sources.tables import VersionedTable

# Besides 'file' and 'folder', a row's type can be 'unlisted' (deferred to the next pass) or 'unreadable'.
_ENTRIES = Table(
    "entries",
    {
        "path": "string",
        "type": "string",
        "size": "bigint",
        "modified_at": "string",
        "cause": "string",
    },
)
_CHUNK_BYTES = 1 << 20


class DirectorySource(Source):
    """Reads regular files and directories under a root accessible to all executors. Symlinks aren't followed.

    An item's id is its path relative to the root, with a leading slash.

    Args:
        tasks: The maximum number of concurrent listing or copy tasks. By default, limited only by the cluster.
        entries_per_task: The number of entries a task lists before deferring subdirectories to be redistributed.
    """

    def __init__(
        self,
        spark: SparkSession,
        root: str,
        tasks: int | None = None,
        entries_per_task: int = 2000,
    ):
        self._spark = spark
        self._files, self._root = resolve_file_system(Location(spark, root).qualified())
        self._tasks = tasks
        self._entries_per_task = entries_per_task

    def listing(self, root_id: str) -> Listing:
        """List the whole tree, using ``root_id`` as the root directory's id."""
        entries_table = VersionedTable(
            self._spark, new_scratch_path(self._spark, "entries"), _ENTRIES
        )
        walk_partition = partial(
            _walk_directories, self._files, self._root, self._entries_per_task
        )
        folders = self._spark.range(1, numPartitions=1).selectExpr("'' AS path")
        num_pending = 1
        while num_pending:
            num_tasks = min(
                num_pending, self._tasks or self._spark.sparkContext.defaultParallelism
            )
            new_entries = map_records(
                folders.repartition(num_tasks, "path"), walk_partition, _ENTRIES.ddl
            )
            new_entries, metrics = observe_metrics(
                new_entries, unlisted="count_if(type = 'unlisted')"
            )
            folders = (
                entries_table.append(new_entries)
                .filter("type = 'unlisted'")
                .select("path")
            )
            num_pending = metrics.get["unlisted"]
        entries = entries_table.read().withColumnRenamed("path", "item_id")
        items = entries.filter("type IN ('file', 'folder')").select(
            "item_id",
            coalesce(nullif(parent_path("item_id"), lit("")), lit(root_id)).alias(
                "parent_id"
            ),
            "type",
            leaf_name("item_id").alias("name"),
            "size",
            lit(None).cast("string").alias("content_type"),
            "modified_at",
        )
        return Listing(
            items, entries.filter("type = 'unreadable'").select("item_id", "cause")
        )

    def distribute(self, files: DataFrame) -> Iterator[DataFrame]:
        return partition_files(files, self._tasks)

    def downloads(self) -> DownloadSpec:
        read_file = partial(_read_file, self._files, self._root)
        return DownloadSpec(lambda: read_file)

    def known_readable(self, files: DataFrame) -> DataFrame:
        """Return all files: paths are unique, so object keys can't collide."""
        return files


def _walk_directories(
    files: fs.FileSystem, root: str, budget: int, folders: Iterator[Record]
) -> Iterator[Record]:
    """List the given directories, descending into subdirectories until ``budget`` entries have been listed."""
    for folder in folders:
        pending_paths = [folder["path"]]
        while pending_paths:
            path = pending_paths.pop()
            try:
                for entry in _list_children(files, root, path):
                    yield entry
                    budget -= 1
                    if entry["type"] == "folder" and budget > 0:
                        pending_paths.append(entry["path"])
                    elif entry["type"] == "folder":
                        yield {"path": entry["path"], "type": "unlisted"}
            except OSError as error:
                yield {"path": path, "type": "unreadable", "cause": format_error(error)}
            while pending_paths and budget <= 0:
                yield {"path": pending_paths.pop(), "type": "unlisted"}


def _list_children(files: fs.FileSystem, root: str, path: str) -> Iterator[Record]:
    def build_entry(name: str, size: int | None, mtime: float | None) -> Record:
        entry_type = "folder" if size is None else "file"
        modified_at = (
            None
            if mtime is None
            else datetime.fromtimestamp(mtime, timezone.utc).isoformat()
        )
        return {
            "path": f"{path}/{name}",
            "type": entry_type,
            "size": size,
            "modified_at": modified_at,
        }

    if files.type_name != "local":
        for info in files.get_file_info(fs.FileSelector(root + path)):
            yield build_entry(
                info.base_name,
                info.size if info.is_file else None,
                info.mtime and info.mtime.timestamp(),
            )
        return
    # Use os.scandir locally: Arrow would follow symlinks and load all of a large directory's entries into memory.
    with os.scandir(root + path) as children:
        for child in children:
            if (
                sanitized_name := child.name.encode(errors="replace").decode()
            ) != child.name:
                yield {
                    "path": f"{path}/{sanitized_name}",
                    "type": "unreadable",
                    "cause": "the name is not valid UTF-8",
                }
            elif child.is_dir(follow_symlinks=False):
                yield build_entry(child.name, None, None)
            elif child.is_file(follow_symlinks=False):
                file_stat = child.stat()
                yield build_entry(child.name, file_stat.st_size, file_stat.st_mtime)


def _read_file(files: fs.FileSystem, root: str, file: Record) -> Iterator[bytes]:
    path = file["document_id"]
    if not path.startswith("/") or ".." in path.split("/"):
        raise ValueError("the id is not a path below the source's root")
    try:
        stream = files.open_input_stream(root + path, compression=None)
    except FileNotFoundError:
        raise ServiceError(NOT_FOUND) from None
    with stream:
        while chunk := stream.read(_CHUNK_BYTES):
            yield chunk
