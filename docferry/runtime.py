"""Runtime helpers for multi-step cluster jobs: shared scratch space, metrics, concurrency and code distribution."""

from __future__ import annotations

import io
import logging
import sys
import threading
import uuid
import zipfile
from collections.abc import Callable, Iterable, Iterator
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from contextvars import ContextVar, copy_context
from itertools import islice
from pathlib import Path
from typing import Any

import pyarrow as pa
from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from docferry.functions.expressions import aliased_columns
from docferry.locations import Location

log = logging.getLogger(__name__)

Record = dict[str, Any]

_MAX_CONCURRENT_ACTIONS = 8
_RECORDS_PER_BATCH = 512
_shipped_packages: set[tuple[str, str]] = set()
_ship_package_lock = threading.Lock()
_temporary_folder: ContextVar[str | None] = ContextVar("temporary_folder", default=None)


def new_scratch_path(spark: SparkSession, label: str) -> str:
    """Return a unique path under the shared directory set by ``spark.checkpoint.dir``."""
    return f"{_temporary_folder.get() or _application_folder(spark)}/{label}-{uuid.uuid4().hex}"


def resolve_output_path(spark: SparkSession, location: str | None, label: str) -> str:
    """Return a job's output path: ``location`` if given, otherwise a new scratch path, which is logged."""
    if not location:
        location = new_scratch_path(spark, label)
        log.info("writing %s to %s", label, location)
    return location


@contextmanager
def temporary_scratch(spark: SparkSession) -> Iterator[None]:
    """On exit, delete the scratch tables created in this context. They must not be read afterwards."""
    with Location(spark, _application_folder(spark)).temporary_subfolder() as temp_dir:
        token = _temporary_folder.set(temp_dir)
        try:
            yield
        finally:
            _temporary_folder.reset(token)


def _application_folder(spark: SparkSession) -> str:
    """Return this application's subdirectory of the shared checkpoint directory.

    A checkpoint directory is required except in local mode, which falls back to the warehouse directory.
    """
    sc = spark.sparkContext
    root = spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    if not root:
        if not sc.master.startswith("local"):
            raise RuntimeError(
                "set spark.checkpoint.dir to a folder that all executors share"
            )
        root = spark.conf.get("spark.sql.warehouse.dir")
    return f"{root.rstrip('/')}/docferry-{sc.applicationId}"


def write_parquet(rows: DataFrame, path: str) -> DataFrame:
    """Write rows as Parquet and return a DataFrame that reads them back. The path must not exist yet."""
    rows.write.option(
        "mapreduce.fileoutputcommitter.marksuccessfuljobs", "true"
    ).parquet(path)
    return rows.sparkSession.read.schema(rows.schema).parquet(path)


def materialize(rows: DataFrame, label: str) -> DataFrame:
    """Materialize a DataFrame in shared scratch space so it is computed only once.

    This truncates the lineage, and the result survives executor loss. Its size is known, so Spark
    broadcasts it in a join only if it is actually below the broadcast threshold.
    """
    return write_parquet(rows, new_scratch_path(rows.sparkSession, label))


def observe_metrics(
    rows: DataFrame, **aggregates: str
) -> tuple[DataFrame, Observation]:
    """Attach SQL aggregates that are computed as the rows are written, without a second pass."""
    observation = Observation()
    return rows.observe(observation, *aliased_columns(aggregates)), observation


def run_concurrently(spark: SparkSession, *actions: Callable[[], Any]) -> list[Any]:
    """Run independent Spark actions concurrently, wait for all of them and return their results in order."""
    with ThreadPoolExecutor(_MAX_CONCURRENT_ACTIONS) as pool:
        futures = [
            pool.submit(copy_context().run, inheritable_thread_target(spark)(action))
            for action in actions
        ]
        return [future.result() for future in futures]


def ship_package(spark: SparkSession, package: str) -> None:
    """Make an imported package importable on the executors, once per application."""
    sc = spark.sparkContext
    with _ship_package_lock:
        if (sc.applicationId, package) in _shipped_packages:
            return
        package_dir = Path(sys.modules[package].__file__).parent
        # A package imported from an archive has already been distributed with --py-files.
        if package_dir.is_dir():
            buffer = io.BytesIO()
            with zipfile.ZipFile(buffer, "w") as archive:
                for module in sorted(package_dir.rglob("*.py")):
                    archive.writestr(
                        module.relative_to(package_dir.parent).as_posix(),
                        module.read_bytes(),
                    )
            target = Location(
                spark, f"{_application_folder(spark)}/code-{uuid.uuid4().hex}.zip"
            )
            target.create(buffer.getvalue())
            sc.addPyFile(target.qualified())
        _shipped_packages.add((sc.applicationId, package))


def map_records(
    rows: DataFrame, func: Callable[[Iterator[Record]], Iterable[Record]], schema: str
) -> DataFrame:
    """Apply a generator function to each partition, for per-row calls to a service or file system.

    Input and output are streamed in Arrow batches, so a whole partition is never held in memory.
    """
    ship_package(rows.sparkSession, __package__)
    spark_schema = StructType.fromDDL(schema)
    arrow_schema = to_arrow_schema(spark_schema)

    def process_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        results = iter(
            func(record for batch in batches for record in batch.to_pylist())
        )
        while chunk := list(islice(results, _RECORDS_PER_BATCH)):
            yield pa.RecordBatch.from_pylist(chunk, schema=arrow_schema)

    return rows.mapInArrow(process_partition, spark_schema)
