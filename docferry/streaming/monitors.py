"""Streaming jobs that monitor a running sync: intake per account, API call health and copy confirmation."""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, current_timestamp, unix_micros, window

from docferry.functions.expressions import aliased_columns
from docferry.functions.paths import object_key
from docferry.functions.times import (
    MICROSECOND,
    elapsed_units,
    from_micros,
    to_utc_date,
)
from docferry.operators.prefixes import join_files_to_accounts
from docferry.operators.rows import first_row_per_key
from docferry.reports.calls import CALL_AGGREGATES
from docferry.schemas import Table
from docferry.streaming.job import StreamJob

_INTAKE_AGGREGATES = {
    "files": "count(*)",
    "total_bytes": "sum(coalesce(size_bytes, 0))",
    "pending_files": "count_if(NOT processed)",
}

ACCOUNT_INTAKE = Table(
    "account_intake",
    {
        "account_id": "string",
        "day": "date",
        **dict.fromkeys(_INTAKE_AGGREGATES, "bigint"),
    },
)

CALL_HEALTH = Table(
    "call_health",
    {
        "window_start": "timestamp",
        "operation": "string",
        **dict.fromkeys(CALL_AGGREGATES, "bigint"),
    },
)

WRITE_NOTICES = Table(
    "write_notices", {"object_key": "string", "written_at": "timestamp"}
)

COPY_VERDICTS = Table(
    "copy_verdicts",
    {
        "id": "bigint",
        "document_id": "string",
        "exported_at": "timestamp",
        **WRITE_NOTICES.types,
    },
)


class AccountIntakeJob(StreamJob):
    """Counts staged files and bytes per account and UTC day. Unmatched files are grouped under a null account."""

    def __init__(self, spark: SparkSession, location: str, accounts: DataFrame):
        super().__init__(spark, location)
        self._accounts = accounts
        self._totals = self.table(ACCOUNT_INTAKE, self._summed)

    def prepare(self, stream: DataFrame) -> DataFrame:
        return stream.select(
            "folder_path",
            to_utc_date("exported_at").alias("day"),
            "size_bytes",
            "processed",
        )

    def process(self, batch_df: DataFrame, batch_id: int) -> None:
        folder_totals = batch_df.groupBy("folder_path", "day").agg(
            *aliased_columns(_INTAKE_AGGREGATES)
        )
        self._totals.add(
            self._summed(join_files_to_accounts(folder_totals, self._accounts, "left")),
            batch_id,
        )

    def result(self) -> DataFrame:
        return self._totals.read()

    @staticmethod
    def _summed(totals: DataFrame) -> DataFrame:
        return totals.groupBy("account_id", "day").agg(
            *(F.sum(name).alias(name) for name in _INTAKE_AGGREGATES)
        )


class CallHealthJob(StreamJob):
    """Aggregates calls, retries, throttling, errors and bytes per operation and time window.

    There is no watermark, so late calls are never dropped and all call ids remain in the state store.
    """

    output_mode = "update"

    def __init__(
        self, spark: SparkSession, location: str, window_duration: str = "10 minutes"
    ):
        super().__init__(spark, location)
        self._window = window_duration
        self._windows = self.table(CALL_HEALTH, self._combined)

    def prepare(self, stream: DataFrame) -> DataFrame:
        """Deduplicate calls, recording the timestamps of the first and latest batch that contained each one.

        Unlike ``dropDuplicates``, an aggregation combines duplicates before the shuffle.
        """
        grouped_calls = stream.withColumn("batch_time", current_timestamp()).groupBy(
            *stream.columns
        )
        return grouped_calls.agg(
            F.min("batch_time").alias("first_batch"),
            F.max("batch_time").alias("latest_batch"),
        )

    def process(self, batch_df: DataFrame, batch_id: int) -> None:
        new_calls = batch_df.filter("first_batch = latest_batch")
        totals = new_calls.groupBy(window("started_at", self._window), "operation").agg(
            *aliased_columns(CALL_AGGREGATES)
        )
        self._windows.add(
            totals.withColumn("window_start", col("window.start")), batch_id
        )

    def result(self) -> DataFrame:
        return self._windows.read()

    @staticmethod
    def _combined(totals: DataFrame) -> DataFrame:
        agg_exprs = {name: f"sum({name})" for name in CALL_AGGREGATES} | {
            "slowest_ms": "max(slowest_ms)"
        }
        return totals.groupBy("window_start", "operation").agg(
            *aliased_columns(agg_exprs)
        )


class CopyConfirmationJob(StreamJob):
    """Matches staged files to object store write notifications. Build its input stream with ``events``.

    A stream-stream outer join emits an unmatched file only after the watermark passes, and then drops late
    notifications. This job reports a file as unconfirmed immediately and updates it when its notification arrives.
    """

    def __init__(
        self, spark: SparkSession, location: str, limit: timedelta = timedelta(hours=12)
    ):
        super().__init__(spark, location)
        self._limit = limit
        self._notices = self.table(WRITE_NOTICES)
        self._verdicts = self.table(COPY_VERDICTS, self._earliest_write)

    @staticmethod
    def events(file_manifest: DataFrame, store_objects: DataFrame) -> DataFrame:
        """Union the two streams. Rows with an ``id`` are staged files; the rest are write notifications."""
        files = file_manifest.select(
            "id", "document_id", object_key().alias("object_key"), "exported_at"
        )
        return files.unionByName(
            store_objects.select(*WRITE_NOTICES.columns), allowMissingColumns=True
        )

    def process(self, batch_df: DataFrame, batch_id: int) -> None:
        files = batch_df.filter("id IS NOT NULL")
        notifications = WRITE_NOTICES.conform(batch_df.filter("id IS NULL"))
        self._notices.add(notifications, batch_id)
        # Only stored rows within ``limit`` of this batch's event-time range can match, however late the batch is.
        bound_exprs = (
            agg_func(unix_micros(column))
            for column in ("exported_at", "written_at")
            for agg_func in (F.min, F.max)
        )
        min_exported_at, max_exported_at, min_written_at, max_written_at = map(
            from_micros, batch_df.agg(*bound_exprs).fillna(0).first()
        )
        candidate_files = self._verdicts.unmerged().filter(
            col("exported_at").between(min_written_at - self._limit, max_written_at)
        )
        candidate_notifications = self._notices.read().filter(
            col("written_at").between(min_exported_at, max_exported_at + self._limit)
        )
        updates = files.unionByName(
            self._confirmed(files, candidate_notifications)
        ).unionByName(self._confirmed(candidate_files, notifications))
        self._verdicts.add(self._earliest_write(updates), batch_id)

    def result(self) -> DataFrame:
        return self._verdicts.read().selectExpr(
            "document_id",
            "object_key",
            "exported_at",
            "written_at IS NOT NULL AS confirmed",
            "written_at",
        )

    def _confirmed(self, files: DataFrame, notifications: DataFrame) -> DataFrame:
        within_limit = elapsed_units("exported_at", "written_at", MICROSECOND).between(
            0, self._limit // MICROSECOND
        )
        return (
            files.drop("written_at")
            .join(notifications, "object_key")
            .filter(within_limit)
        )

    @staticmethod
    def _earliest_write(copy_statuses: DataFrame) -> DataFrame:
        return first_row_per_key(copy_statuses, ["id"], ["written_at"])
