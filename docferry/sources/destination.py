"""The destination object store and the audit log of writes to it."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import expr, lit, xxhash64

from docferry.locations import Location
from docferry.operators.rows import build_lookup_table, upsert
from docferry.runtime import Record
from docferry.schemas import STORE_ERRORS, STORE_OBJECTS, Table
from docferry.sources.calls import (
    CALLS_TYPE,
    FOLDER_RETRY_POLICY,
    UPLOAD_RETRY_POLICY,
    Clock,
    RetryPolicy,
)
from docferry.sources.stores import ObjectStore, open_store
from docferry.sources.tables import VersionedTable

# ``stored_path`` is relative to the store's root. It equals the object key unless the key isn't a valid path there.
_RECEIPT_COLUMN_TYPES = {
    "object_key": "string",
    "stored_path": "string",
    "cause": "string",
    "calls": CALLS_TYPE,
    "run_at": "timestamp",
    "written_at": "timestamp",
}

FILE_RECEIPTS = Table(
    "file_receipts",
    {
        "id": "bigint",
        "document_id": "string",
        "result": "string",
        "content_type": "string",
        "has_type": "boolean",
        "size_bytes": "bigint",
        "md5": "string",
        **_RECEIPT_COLUMN_TYPES,
    },
)

FOLDER_RECEIPTS = Table(
    "folder_receipts", {"id": "bigint", "folder_id": "string", **_RECEIPT_COLUMN_TYPES}
)


class Destination:
    """An object store with a receipt (audit record) for every attempted write.

    Args:
        location: The base path for the receipt tables and, by default, the objects (under ``objects``).
        store: The object store client, if objects should be written elsewhere.
        inventory: Objects that existed before this location was first used, as ``store_objects`` rows.
        refused: Keys the store is known to reject, as ``store_errors`` rows. They fail without a remote call.
        connections: The maximum number of concurrent folder creation tasks. Defaults to the cluster's core count.
        once_per_key: Whether to deduplicate writes for manifest rows with the same object key. If false, each
            folder and each file from a live source makes its own calls, which may suit a versioned store.
            All files with the same key are then written sequentially by one task.
    """

    def __init__(
        self,
        spark: SparkSession,
        location: str,
        *,
        store: ObjectStore | None = None,
        inventory: DataFrame | None = None,
        refused: DataFrame | None = None,
        connections: int | None = None,
        upload_policy: RetryPolicy = UPLOAD_RETRY_POLICY,
        folder_policy: RetryPolicy = FOLDER_RETRY_POLICY,
        clock: Clock | None = None,
        once_per_key: bool = True,
    ):
        self.store = store or open_store(
            Location(spark, f"{location}/objects").qualified()
        )
        self.connections = connections or spark.sparkContext.defaultParallelism
        self.upload_policy = upload_policy
        self.folder_policy = folder_policy
        self.clock = clock or Clock()
        self.once_per_key = once_per_key
        self.file_receipts = VersionedTable(
            spark, f"{location}/{FILE_RECEIPTS.name}", FILE_RECEIPTS
        )
        self.folder_receipts = VersionedTable(
            spark, f"{location}/{FOLDER_RECEIPTS.name}", FOLDER_RECEIPTS
        )
        self._inventory = STORE_OBJECTS.empty(spark) if inventory is None else inventory
        self._refused = STORE_ERRORS.empty(spark) if refused is None else refused

    def store_for(self) -> Callable[[Record], ObjectStore]:
        """Return a function that resolves the store for a row. It is pickled and sent to the executors."""
        store = self.store
        return lambda row: store

    def calls(self) -> DataFrame:
        """Return all attempts in the receipts as ``transfer_calls`` rows, plus manifest ``id`` and ``wait_seconds``."""
        common_exprs = ("id", "run_at", "written_at", "inline(calls)")
        file_attempts = self.file_receipts.read().selectExpr(
            "document_id AS item_id", *common_exprs
        )
        attempts = file_attempts.union(
            self.folder_receipts.read().selectExpr("folder_id", *common_exprs)
        )
        call_id = xxhash64("written_at", "operation", "id", "attempt", "started_at")
        return attempts.withColumn("call_id", call_id).drop("written_at")

    def with_refusals(self, df: DataFrame) -> DataFrame:
        """Add a ``refusal`` column: the error status if the store is known to reject the ``object_key``, else null."""
        return df.join(
            build_lookup_table(self._refused, ["object_key"], refusal="min(status)"),
            "object_key",
            "left",
        )

    def folder_keys(self) -> DataFrame:
        """Return the distinct ``object_key`` of every folder in the store."""
        created_keys = (
            self.folder_receipts.read().filter("cause IS NULL").select("object_key")
        )
        return (
            self._inventory.select("object_key")
            .filter("endswith(object_key, '/')")
            .union(created_keys)
            .distinct()
        )

    def objects(self) -> DataFrame:
        """Return the store's current contents as ``store_objects`` rows, without listing the store."""
        files = self.file_receipts.read().filter("result = 'written'")
        folders = (
            self.folder_receipts.read()
            .filter("cause IS NULL")
            .withColumn("size_bytes", lit(0))
        )
        writes = STORE_OBJECTS.conform(files).union(STORE_OBJECTS.conform(folders))
        latest_writes = writes.groupBy("object_key").agg(
            expr("max(struct(written_at, size_bytes, content_type, md5)) AS last")
        )
        return upsert(
            self._inventory, latest_writes.select("object_key", "last.*"), "object_key"
        )
