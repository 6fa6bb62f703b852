"""Basic file operations for the jobs, on any file system that Spark can write to."""

from __future__ import annotations

import uuid
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import SparkSession


class Location:
    """A path, resolved with the session's Hadoop configuration."""

    def __init__(self, spark: SparkSession, path: str):
        self._path = spark._jvm.org.apache.hadoop.fs.Path(path)
        self._files = self._path.getFileSystem(spark._jsc.hadoopConfiguration())

    def qualified(self) -> str:
        """Return the fully qualified path, including its scheme, so that it resolves identically on every node."""
        return self._files.makeQualified(self._path).toString()

    def exists(self) -> bool:
        return self._files.exists(self._path)

    def matches(self) -> list[str]:
        """Expand this path as a glob and return the matching paths in sorted order."""
        return sorted(
            status.getPath().toString()
            for status in self._files.globStatus(self._path) or ()
        )

    def create(self, content: bytes = b"") -> None:
        """Write a small new file; fail if the path already exists."""
        stream = self._files.create(self._path, False)
        try:
            stream.write(content)
        finally:
            stream.close()

    @contextmanager
    def temporary_subfolder(self) -> Iterator[str]:
        """Create a randomly named subdirectory, yield its path and delete it on exit."""
        temp_dir = self._path.suffix(f"/temporary-{uuid.uuid4().hex}")
        self._files.mkdirs(temp_dir)
        try:
            yield temp_dir.toString()
        finally:
            self._files.delete(temp_dir, True)
