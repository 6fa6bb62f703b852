"""Queries that run each streaming job until all available input is processed."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from docferry.queries import sql_parts as sql
from docferry.queries.workspace import DRY_RUN_SETTINGS, Workspace, get_updated_registry
from docferry.schemas import (
    ACCOUNTS,
    DOC_REGISTRY,
    FILE_MANIFEST,
    FOLDER_MANIFEST,
    SOURCE_ITEMS,
    STORE_OBJECTS,
    TRANSFER_CALLS,
)
from docferry.settings import RunSettings
from docferry.streaming.ingest import (
    FileTransferJob,
    FolderHierarchyJob,
    RegistrationJob,
)
from docferry.streaming.listings import FirstSeenItemsJob, LatestItemsJob
from docferry.streaming.monitors import (
    AccountIntakeJob,
    CallHealthJob,
    CopyConfirmationJob,
)
from docferry.streaming.sync import ContinuousSyncJob

_DOCUMENT_COLUMNS = (
    "prior_id",
    "document_id",
    "account_id",
    "file_name",
    "file_size_bytes",
    "file_type",
    "folder_path",
    "match_group_id",
    "enqueued_at",
    "priority",
)


def stream_sync(
    spark: SparkSession, data_dir: str, settings: RunSettings = DRY_RUN_SETTINGS
) -> DataFrame:
    """Run the sync once per listing in the stream, and return the documents added or changed."""
    workspace = Workspace(spark, data_dir)
    destination = workspace.destination(inventory=True)
    job = ContinuousSyncJob(
        spark,
        f"{workspace.location}/stream",
        workspace.state,
        workspace.source(),
        destination,
        settings,
    )
    job.drain(workspace.data.stream(SOURCE_ITEMS))
    return (
        get_updated_registry(job.state()).filter("changed").select(*_DOCUMENT_COLUMNS)
    )


def _build_nightly_run_ctes(num_runs: int) -> dict[str, str]:
    ctes, input_tables = {}, None
    for index in range(num_runs):
        listed_at = f"(SELECT DISTINCT listed_at FROM source_items ORDER BY listed_at LIMIT 1 OFFSET {index})"
        ctes |= sql.night(
            f"run{index}",
            f"FROM source_items WHERE listed_at = {listed_at}",
            input_tables,
            listed_at,
        )
        input_tables = {table: f"run{index}_{table}" for table in sql.MUTABLE_TABLES}
    return ctes


# SQL can't loop over whole tables, so the runs are unrolled for a stream of exactly three listings.
THREE_NIGHTS_SYNC_SQL = sql.build_cte_query(
    **_build_nightly_run_ctes(3),
    touched="FROM run2_doc_registry EXCEPT FROM doc_registry",
    shown=sql.registry_view("touched", "run2_doc_folders"),
    select=f"SELECT {', '.join(_DOCUMENT_COLUMNS)} FROM shown",
)


def stream_first_sightings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate a stream of full listings, emitting each new file and folder exactly once."""
    workspace = Workspace(spark, data_dir)
    job = FirstSeenItemsJob(
        spark,
        workspace.location,
        workspace.data[FILE_MANIFEST],
        workspace.data[FOLDER_MANIFEST],
    )
    return job.drain(workspace.data.stream(SOURCE_ITEMS))


STREAM_FIRST_SIGHTINGS_SQL = """
    SELECT type, item_id, listed_at, parent_id, name, size FROM source_items
    WHERE (type = 'file' AND item_id NOT IN (SELECT document_id FROM file_manifest))
       OR (type = 'folder' AND item_id NOT IN (SELECT folder_id FROM folder_manifest))
    QUALIFY row_number() OVER (PARTITION BY type, item_id ORDER BY listed_at, parent_id, name, size) = 1
"""


def stream_latest_items(spark: SparkSession, data_dir: str) -> DataFrame:
    """Maintain the latest state of each source item by upserting a stream of listings."""
    workspace = Workspace(spark, data_dir)
    return LatestItemsJob(spark, workspace.location).drain(
        workspace.data.stream(SOURCE_ITEMS)
    )


STREAM_LATEST_ITEMS_SQL = """
    SELECT type, item_id, parent_id, name, size, min(listed_at) OVER item AS first_listed_at,
           listed_at AS last_listed_at, listed_at = (SELECT max(listed_at) FROM source_items) AS present
    FROM source_items WHERE type IN ('file', 'folder') WINDOW item AS (PARTITION BY type, item_id)
    QUALIFY row_number() OVER (item ORDER BY listed_at DESC, parent_id, name, size) = 1
"""


def stream_transfer_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Copy files to an empty destination as they are staged, and return the stored objects."""
    workspace = Workspace(spark, data_dir)
    return FileTransferJob(
        spark, workspace.location, workspace.source(), workspace.destination()
    ).drain(workspace.data.stream(FILE_MANIFEST))


STREAM_TRANSFER_FILES_SQL = f"""
    SELECT object_key, document_id, detected_type AS content_type, octet_length(bytes) AS stored_bytes,
           md5(bytes) AS stored_md5
    FROM ({sql.transfer_outcomes()}) WHERE outcome = 'copied' QUALIFY id = max(id) OVER (PARTITION BY object_key)
"""


def stream_register_and_enqueue(
    spark: SparkSession, data_dir: str, settings: RunSettings = DRY_RUN_SETTINGS
) -> DataFrame:
    """Register copied files as they arrive, assign match groups, enqueue them, and return the new documents."""
    workspace = Workspace(spark, data_dir)
    job = RegistrationJob(
        spark,
        workspace.location,
        workspace.data[ACCOUNTS],
        workspace.data[DOC_REGISTRY],
        settings,
    )
    return job.drain(workspace.data.stream(FILE_MANIFEST)).selectExpr(
        "document_id",
        "account_id",
        "file_name",
        "file_type",
        "match_group_id",
        "enqueued_at IS NOT NULL AS enqueued",
        "priority",
    )


STREAM_REGISTER_AND_ENQUEUE_SQL = f"""
    SELECT document_id, account_id, file_name, file_type, match_group_id, {sql.queueable("file_type")} AS enqueued,
           if(enqueued, 2, NULL) AS priority
    FROM ({sql.new_documents()}) JOIN accounts ON accounts.id = account_id
"""


def stream_folder_hierarchy(spark: SparkSession, data_dir: str) -> DataFrame:
    """Incrementally build each account's folder hierarchy from a stream of staged folders."""
    workspace = Workspace(spark, data_dir)
    return FolderHierarchyJob(
        spark, workspace.location, workspace.data[ACCOUNTS]
    ).drain(workspace.data.stream(FOLDER_MANIFEST))


STREAM_FOLDER_HIERARCHY_SQL = sql.build_cte_query(
    folders=f"""
        SELECT a.id AS account_id, {sql.RELATIVE_PATH} AS path, min(exported_at) AS first_staged_at
        FROM folder_manifest JOIN accounts a ON starts_with(folder_path, root_path) WHERE path <> '' GROUP BY ALL
    """,
    select="""
        SELECT f.account_id, f.path, string_split(f.path, '/')[-1] AS name, p.path AS parent_path, f.first_staged_at
        FROM folders f
        LEFT JOIN folders p ON p.account_id = f.account_id AND p.path || '/' = regexp_replace(f.path, '[^/]*$', '')
    """,
)


def stream_account_intake(spark: SparkSession, data_dir: str) -> DataFrame:
    """Maintain daily totals of staged files and bytes per account as manifest rows arrive."""
    workspace = Workspace(spark, data_dir)
    return AccountIntakeJob(spark, workspace.location, workspace.data[ACCOUNTS]).drain(
        workspace.data.stream(FILE_MANIFEST)
    )


STREAM_ACCOUNT_INTAKE_SQL = f"""
    SELECT a.id AS account_id, {sql.utc_day("exported_at")} AS day, count(*) AS files,
           sum(coalesce(size_bytes, 0))::BIGINT AS total_bytes, count(*) FILTER (NOT processed) AS pending_files
    FROM file_manifest LEFT JOIN accounts a ON {sql.OWNS_FILE} GROUP BY ALL
"""


def stream_call_health(spark: SparkSession, data_dir: str) -> DataFrame:
    """Monitor throughput, retries, throttling and errors for remote calls in ten-minute tumbling windows."""
    workspace = Workspace(spark, data_dir)
    return CallHealthJob(spark, workspace.location).drain(
        workspace.data.stream(TRANSFER_CALLS)
    )


STREAM_CALL_HEALTH_SQL = """
    SELECT to_timestamp(floor(epoch(started_at) / 600) * 600) AS window_start, operation, count(*) AS calls,
           count(*) FILTER (attempt > 0) AS retries, count(*) FILTER (status = 429) AS throttled,
           count(*) - count(*) FILTER (status = 200 OR (status = 409 AND operation = 'create_folder')) AS errors,
           coalesce(sum(size_bytes) FILTER (status = 200), 0)::BIGINT AS moved_bytes, max(duration_ms) AS slowest_ms
    FROM (SELECT DISTINCT * FROM transfer_calls) GROUP BY ALL
"""


def stream_copy_confirmations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Match staged files to the store's write events, and flag those not written within twelve hours."""
    workspace = Workspace(spark, data_dir)
    events = CopyConfirmationJob.events(
        workspace.data.stream(FILE_MANIFEST), workspace.data.stream(STORE_OBJECTS)
    )
    return CopyConfirmationJob(spark, workspace.location).drain(events)


STREAM_COPY_CONFIRMATIONS_SQL = f"""
    SELECT document_id, {sql.OBJECT_KEY} AS object_key, exported_at, written_at IS NOT NULL AS confirmed, written_at
    FROM file_manifest LEFT JOIN store_objects o
        ON o.object_key = {sql.OBJECT_KEY} AND written_at BETWEEN exported_at AND exported_at + INTERVAL 12 HOUR
"""
