"""Streaming versions of the sync steps, for manifest rows that should not wait for the nightly run."""

from __future__ import annotations

from dataclasses import replace
from datetime import datetime, timezone

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import expr

from docferry.functions.content_types import COMMON_FORMATS, Formats
from docferry.functions.paths import leaf_name, parent_path
from docferry.operators import registry
from docferry.operators.hierarchy import get_account_paths
from docferry.operators.transfer import transfer_files
from docferry.runtime import materialize
from docferry.schemas import DOC_REGISTRY, Table
from docferry.settings import RunSettings
from docferry.sources.base import Source
from docferry.sources.destination import Destination
from docferry.streaming.job import StreamJob

FILE_OUTCOMES = Table(
    "file_outcomes",
    {
        "id": "bigint",
        "document_id": "string",
        "object_key": "string",
        "outcome": "string",
        "detected_type": "string",
        "cause": "string",
    },
)

FOLDER_HIERARCHY = Table(
    "folder_hierarchy",
    {
        "account_id": "string",
        "path": "string",
        "name": "string",
        "parent_path": "string",
        "first_staged_at": "timestamp",
    },
)


class FileTransferJob(StreamJob):
    """Copies pending files as they are staged. If files share an object key, the one with the highest id is kept."""

    def __init__(
        self,
        spark: SparkSession,
        location: str,
        source: Source,
        destination: Destination,
        formats: Formats = COMMON_FORMATS,
    ):
        super().__init__(spark, location)
        self._source = source
        self._destination = destination
        self._formats = formats
        self._outcomes = self.table(FILE_OUTCOMES)

    def prepare(self, stream: DataFrame) -> DataFrame:
        return stream.filter("NOT processed").select(
            "id", "document_id", "folder_path", "filename", "size_bytes"
        )

    def process(self, batch_df: DataFrame, batch_id: int) -> None:
        if not self._outcomes.has(batch_id):
            outcomes = transfer_files(
                batch_df,
                self._source,
                self._destination,
                self._formats,
                keep_higher_ids=True,
            )
            self._outcomes.add(outcomes, batch_id)

    def outcomes(self) -> DataFrame:
        """Return the transfer outcome (copied, gone or failed) of each pending file received so far."""
        return self._outcomes.read()

    def result(self) -> DataFrame:
        """Return the metadata of the object stored under each destination key."""
        write_receipts = self._destination.file_receipts.read().filter(
            "result = 'written'"
        )
        stored_object_expr = "max_by(struct(document_id, content_type, size_bytes AS stored_bytes, md5 AS stored_md5), id) AS held"
        return (
            write_receipts.groupBy("object_key")
            .agg(expr(stored_object_expr))
            .select("object_key", "held.*")
        )


class RegistrationJob(StreamJob):
    """Registers, groups and enqueues copied files as they arrive. Its table contains only the new registry rows.

    Each micro-batch is a separate run, so its processing time overrides ``settings.run_at``.
    """

    def __init__(
        self,
        spark: SparkSession,
        location: str,
        accounts: DataFrame,
        doc_registry: DataFrame,
        settings: RunSettings,
    ):
        super().__init__(spark, location)
        self._accounts = accounts
        self._doc_registry = doc_registry
        self._settings = settings
        self._added = self.table(DOC_REGISTRY)

    def prepare(self, stream: DataFrame) -> DataFrame:
        return stream.filter("processed")

    def process(self, batch_df: DataFrame, batch_id: int) -> None:
        settings = replace(self._settings, run_at=datetime.now(timezone.utc))
        registered_ids = (
            self._doc_registry.unionByName(self._added.read())
            .select("document_id")
            .distinct()
        )
        # When the batch is small, Spark applies this join during the scan, which avoids shuffling the registry.
        registered_in_batch = registered_ids.join(batch_df, "document_id", "left_semi")
        unregistered_files = materialize(
            registry.find_unregistered_files(batch_df, registered_in_batch),
            "unregistered",
        )
        documents = registry.new_documents(unregistered_files, self._accounts, settings)
        self._added.add(
            registry.enqueue(
                registry.propagate_match_groups(documents, self._accounts), settings
            ),
            batch_id,
        )

    def result(self) -> DataFrame:
        return self._added.read()


class FolderHierarchyJob(StreamJob):
    """Builds each account's hierarchy incrementally from staged folders. Orphans are linked when their parent arrives."""

    def __init__(self, spark: SparkSession, location: str, accounts: DataFrame):
        super().__init__(spark, location)
        self._accounts = accounts
        self._folders = self.table(FOLDER_HIERARCHY, self._combined)

    def process(self, batch_df: DataFrame, batch_id: int) -> None:
        staged = batch_df.groupBy("folder_path").agg(
            F.min("exported_at").alias("first_staged_at")
        )
        incoming = materialize(
            FOLDER_HIERARCHY.conform(get_account_paths(staged, self._accounts)),
            "arrived",
        )
        existing = self._folders.unmerged()
        orphans = existing.filter("parent_path IS NULL")
        updates = incoming.union(
            self._linked(incoming, existing.union(incoming))
        ).union(self._linked(orphans, incoming))
        self._folders.add(self._combined(updates), batch_id)

    def result(self) -> DataFrame:
        return self._folders.read()

    @staticmethod
    def _linked(children: DataFrame, parents: DataFrame) -> DataFrame:
        """Return the children whose parent is in ``parents``, with ``parent_path`` set. May contain duplicates."""
        parent_keys = parents.selectExpr("account_id", "path AS parent_path")
        keyed_children = children.withColumn("parent_path", parent_path("path"))
        return keyed_children.join(parent_keys, ["account_id", "parent_path"]).select(
            *children.columns
        )

    @staticmethod
    def _combined(folders: DataFrame) -> DataFrame:
        """Merge to one row per folder, keeping the earliest staging time and any non-null parent path."""
        merged = folders.groupBy("account_id", "path").agg(
            F.max("parent_path").alias("parent_path"),
            F.min("first_staged_at").alias("first_staged_at"),
        )
        return merged.withColumn("name", leaf_name("path"))
