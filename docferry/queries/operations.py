"""State management queries: checkpoints, snapshots, sync status and backlog planning."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from docferry.plans import batches, steps
from docferry.queries import sql_parts as sql
from docferry.queries.workspace import DRY_RUN_SETTINGS, Workspace
from docferry.reports import backlog, volume
from docferry.schemas import (
    ACCOUNTS,
    DOC_REGISTRY,
    FILE_MANIFEST,
    FOLDER_MANIFEST,
    STATE_TABLES,
    STORE_ERRORS,
    SYNC_STATE,
)
from docferry.settings import RunSettings
from docferry.sources.state import load_latest_snapshot, save_snapshot
from docferry.sources.tables import DataFolder

_CREATABLE_FOLDERS = f"folder_manifest WHERE NOT processed AND {sql.FOLDER_KEY} NOT IN (SELECT object_key FROM store_errors)"


def record_checkpoint(
    spark: SparkSession, data_dir: str, settings: RunSettings = DRY_RUN_SETTINGS
) -> DataFrame:
    """Record a completed run's start time as the checkpoint, and return the full ``sync_state`` table."""
    return steps.record_checkpoint(Workspace(spark, data_dir).state, settings).rows


RECORD_CHECKPOINT_SQL = f"""
    SELECT * FROM sync_state WHERE key <> 'last_sync_completed_at'
    UNION ALL SELECT 'last_sync_completed_at', '2026-03-03T02:00:00+00:00', {sql.RUN_AT}
"""


def snapshot_state_tables(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validate the six state tables, save them as one versioned snapshot, and profile each of its columns."""
    workspace = Workspace(spark, data_dir)
    location = f"{workspace.location}/snapshots"
    save_snapshot(workspace.state, location)
    return volume.profile_columns(
        load_latest_snapshot(spark, location).available(STATE_TABLES)
    )


SNAPSHOT_STATE_TABLES_SQL = " UNION ALL ".join(f"""
    SELECT '{table.name}' AS table_name, '{column}' AS column_name, count(*) AS row_count,
           count(*) - count("{column}") AS null_count, count(DISTINCT "{column}") AS distinct_count
    FROM {table.name}
    """ for table in STATE_TABLES for column in table.columns)


def sync_status(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the last sync time, the pending file and folder counts, and the next folder depth to create."""
    workspace = Workspace(spark, data_dir)
    state = workspace.state
    return backlog.status(
        state[SYNC_STATE],
        state[FILE_MANIFEST],
        state[FOLDER_MANIFEST],
        workspace.data[STORE_ERRORS],
    )


SYNC_STATUS_SQL = f"""
    SELECT coalesce((SELECT {sql.instant("value")} FROM sync_state WHERE key = 'last_sync_completed_at'), fallback_at)
               AS last_sync_at,
           fallback_at, files_pending,
           (SELECT count(*) FROM folder_manifest WHERE NOT processed) AS folders_pending,
           (SELECT min({sql.DEPTH}) FROM {_CREATABLE_FOLDERS}) AS next_depth
    FROM (SELECT coalesce(max(exported_at), to_timestamp(0)) AS fallback_at,
                 count(*) FILTER (NOT processed) AS files_pending
          FROM file_manifest)
"""


def carry_over_work(
    spark: SparkSession, data_dir: str, settings: RunSettings = DRY_RUN_SETTINGS
) -> DataFrame:
    """List all pending work from previous runs, with its stage and age."""
    data = DataFolder(spark, data_dir)
    return backlog.get_pending_work(
        data[FILE_MANIFEST],
        data[FOLDER_MANIFEST],
        data[ACCOUNTS],
        data[DOC_REGISTRY],
        settings.run_at,
    )


CARRY_OVER_WORK_SQL = sql.build_cte_query(
    waiting=f"""
        SELECT 'create' AS stage, folder_id AS item_id, exported_at AS staged_at
        FROM folder_manifest WHERE NOT processed
        UNION ALL
        SELECT 'copy', document_id, exported_at FROM file_manifest WHERE NOT processed
        UNION ALL
        SELECT if(EXISTS (FROM accounts WHERE {sql.OWNS_FILE}), 'register', 'await_account'), document_id, exported_at
        FROM file_manifest ANTI JOIN doc_registry USING (document_id) WHERE processed
        UNION ALL
        SELECT 'enqueue', d.id, exported_at
        FROM ({sql.queued()}) d JOIN file_manifest USING (document_id) WHERE newly_queued
    """,
    select=f"""
        SELECT *, floor((epoch_us({sql.RUN_AT}) - epoch_us(staged_at)) / 86400e6)::INTEGER AS age_days FROM waiting
    """,
)


def plan_file_batches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Split the pending files into ordered batches with resumable cursors."""
    return batches.build_file_batches(DataFolder(spark, data_dir)[FILE_MANIFEST])


PLAN_FILE_BATCHES_SQL = """
    SELECT batch_no, lag(max(id), 1, 0) OVER (ORDER BY batch_no) AS after_id, max(id) AS last_id,
           list(id ORDER BY id) AS ids, sum(coalesce(size_bytes, 0))::BIGINT AS total_bytes
    FROM (SELECT *, (row_number() OVER (ORDER BY id) + 19) // 20 AS batch_no
          FROM file_manifest WHERE NOT processed AND id > 0)
    GROUP BY batch_no
"""


def plan_folder_batches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Split the pending folders into ordered batches, one depth at a time, excluding those known to fail."""
    data = DataFolder(spark, data_dir)
    return batches.build_folder_batches(data[FOLDER_MANIFEST], data[STORE_ERRORS])


PLAN_FOLDER_BATCHES_SQL = f"""
    SELECT id, folder_path, depth, dense_rank() OVER (ORDER BY depth, place // 100) AS batch_no,
           (place % 100 + 1)::INTEGER AS position
    FROM (SELECT *, {sql.DEPTH} AS depth, row_number() OVER (PARTITION BY depth ORDER BY id) - 1 AS place
          FROM {_CREATABLE_FOLDERS})
"""


def plan_backfill_batches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Split the folder and document backfills into ordered batches that can be applied one at a time."""
    data = DataFolder(spark, data_dir)
    return batches.backfill_batches(
        data[FOLDER_MANIFEST], data[DOC_REGISTRY], data[FILE_MANIFEST]
    )


PLAN_BACKFILL_BATCHES_SQL = sql.build_cte_query(
    work=f"""
        SELECT 'folders' AS job, id::VARCHAR AS item, row_number() OVER (ORDER BY id) AS place
        FROM folder_manifest WHERE id > 0
        UNION ALL
        SELECT 'documents', id, row_number() OVER (ORDER BY id) FROM ({sql.filed()}) WHERE outcome <> 'untouched'
    """,
    select="""
        SELECT job, (place + 499) // 500 AS batch_no, list(item ORDER BY place) AS ids,
               arg_max(item, place) AS last_id, count(*)::INTEGER AS row_count
        FROM work GROUP BY ALL
    """,
)
