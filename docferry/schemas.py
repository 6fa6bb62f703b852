"""Explicit schemas for every table the jobs read or persist. Schemas are never inferred."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession


@dataclass(frozen=True, eq=False)
class Table:
    """A table's name, column types and constraints.

    Attributes:
        key: The primary key.
        source_key: The column holding a staged item's id in the source system.
        unfinished: A SQL predicate matching the rows a run may still update. Reading stored versions
            depends on it, so write a full snapshot of the table before changing the predicate.
    """

    name: str
    types: dict[str, str]
    required: tuple[str, ...] = ()
    key: str | None = None
    source_key: str | None = None
    unfinished: str = "true"

    @property
    def columns(self) -> list[str]:
        return list(self.types)

    @property
    def ddl(self) -> str:
        return ", ".join(f"`{column}` {dtype}" for column, dtype in self.types.items())

    def conform(self, df: DataFrame, keep: tuple[str, ...] = ()) -> DataFrame:
        """Select and cast the declared columns, filling missing ones with null. Columns in ``keep`` pass through."""
        quoted = {column: f"`{column}`" for column in df.columns}
        casts = (
            f"CAST({quoted.get(column, 'NULL')} AS {dtype}) AS `{column}`"
            for column, dtype in self.types.items()
        )
        return df.selectExpr(*casts, *keep)

    def finished(self, df: DataFrame) -> DataFrame:
        return df.filter(f"({self.unfinished}) IS NOT TRUE")

    def empty(self, spark: SparkSession) -> DataFrame:
        return self.conform(spark.range(0).select().limit(0))


SOURCE_ITEMS = Table(
    "source_items",
    {
        "item_id": "string",
        "parent_id": "string",
        "type": "string",
        "name": "string",
        "size": "bigint",
        "content_type": "string",
        "modified_at": "string",
        "listed_at": "timestamp",
    },
    required=("item_id", "parent_id", "type", "name", "listed_at"),
)

LISTING_PAGES = Table(
    "listing_pages",
    {
        "request_id": "bigint",
        "folder_id": "string",
        "page_offset": "bigint",
        "page_size": "int",
        "attempt": "int",
        "requested_at": "timestamp",
        "status": "int",
        "body": "string",
    },
    required=(
        "request_id",
        "folder_id",
        "page_offset",
        "page_size",
        "attempt",
        "requested_at",
    ),
)

SOURCE_BLOBS = Table(
    "source_blobs",
    {"document_id": "string", "content": "binary", "status": "int"},
    required=("document_id", "status"),
    key="document_id",
)

FILE_MANIFEST = Table(
    "file_manifest",
    {
        "id": "bigint",
        "document_id": "string",
        "filename": "string",
        "folder_path": "string",
        "size_bytes": "bigint",
        "content_type": "string",
        "modified_at": "timestamp",
        "exported_at": "timestamp",
        "processed": "boolean",
    },
    required=(
        "id",
        "document_id",
        "filename",
        "folder_path",
        "exported_at",
        "processed",
    ),
    key="id",
    source_key="document_id",
    unfinished="NOT processed",
)

FOLDER_MANIFEST = Table(
    "folder_manifest",
    {
        "id": "bigint",
        "folder_id": "string",
        "folder_path": "string",
        "exported_at": "timestamp",
        "processed": "boolean",
    },
    required=("id", "folder_id", "folder_path", "exported_at", "processed"),
    key="id",
    source_key="folder_id",
    unfinished="NOT processed",
)

SYNC_STATE = Table(
    "sync_state",
    {"key": "string", "value": "string", "updated_at": "timestamp"},
    required=("key", "value", "updated_at"),
    key="key",
)

ACCOUNTS = Table(
    "accounts",
    {"id": "string", "root_path": "string", "match_group_id": "string"},
    required=("id",),
    key="id",
)

DOC_REGISTRY = Table(
    "doc_registry",
    {
        "id": "string",
        "document_id": "string",
        "file_name": "string",
        "source_url": "string",
        "uploaded_date": "timestamp",
        "file_size_bytes": "bigint",
        "source": "string",
        "account_id": "string",
        "file_type": "string",
        "status": "string",
        "folder_id": "string",
        "match_group_id": "string",
        "enqueued_at": "timestamp",
        "priority": "int",
        "deleted_at": "timestamp",
    },
    required=("id",),
    key="id",
    unfinished="""
        account_id IS NOT NULL AND (
            match_group_id IS NULL
            OR deleted_at IS NULL AND folder_id IS NULL
            OR deleted_at IS NULL AND enqueued_at IS NULL AND status = 'New'
               AND (file_type = 'application/pdf' OR startswith(file_type, 'image/')))
    """,
)

DOC_FOLDERS = Table(
    "doc_folders",
    {
        "id": "string",
        "account_id": "string",
        "name": "string",
        "path": "string",
        "parent_id": "string",
        "deleted_at": "timestamp",
    },
    required=("id", "account_id", "name", "path"),
    key="id",
    unfinished="deleted_at IS NULL AND parent_id IS NULL AND contains(path, '/')",
)

STORE_OBJECTS = Table(
    "store_objects",
    {
        "object_key": "string",
        "size_bytes": "bigint",
        "content_type": "string",
        "md5": "string",
        "written_at": "timestamp",
    },
    required=("object_key", "size_bytes", "written_at"),
    key="object_key",
)

STORE_ERRORS = Table(
    "store_errors",
    {"object_key": "string", "status": "int"},
    required=("object_key", "status"),
)

TRANSFER_CALLS = Table(
    "transfer_calls",
    {
        "call_id": "bigint",
        "run_at": "timestamp",
        "operation": "string",
        "item_id": "string",
        "attempt": "int",
        "started_at": "timestamp",
        "status": "int",
        "retry_after": "int",
        "duration_ms": "bigint",
        "size_bytes": "bigint",
    },
    required=("call_id", "run_at", "operation", "item_id", "attempt", "started_at"),
)

RUN_ISSUES = Table(
    "run_issues",
    {
        "run_at": "timestamp",
        "step": "string",
        "item_id": "string",
        "path": "string",
        "cause": "string",
    },
)

# Previously copied files that a repair reset to pending.
REOPENED_FILES = Table("reopened_files", {"id": "bigint"})

RUN_METRICS = Table(
    "run_metrics", {"run_at": "timestamp", "metric": "string", "value": "bigint"}
)

# The sync owns the staging tables and creates them on its first run. The others belong to the application.
STAGING_TABLES = (FILE_MANIFEST, FOLDER_MANIFEST, SYNC_STATE)
APPLICATION_TABLES = (ACCOUNTS, DOC_REGISTRY, DOC_FOLDERS)
STATE_TABLES = STAGING_TABLES + APPLICATION_TABLES
