"""Exact reports on progress and volume."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from docferry.operators.listings import get_latest_listing
from docferry.operators.walk import walk
from docferry.queries import sql_parts as sql
from docferry.queries.workspace import DRY_RUN_SETTINGS
from docferry.reports import backlog, calls, volume
from docferry.schemas import (
    ACCOUNTS,
    DOC_FOLDERS,
    DOC_REGISTRY,
    FILE_MANIFEST,
    SOURCE_ITEMS,
    TRANSFER_CALLS,
)
from docferry.settings import RunSettings
from docferry.sources.tables import DataFolder


def account_progress(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each account's files by stage: staged, copied, registered, assigned to a folder and queued."""
    data = DataFolder(spark, data_dir)
    return backlog.summarize_account_progress(
        data[ACCOUNTS], data[FILE_MANIFEST], data[DOC_REGISTRY], data[DOC_FOLDERS]
    )


_FROM_ACCOUNT_FILES = f"FROM file_manifest WHERE {sql.OWNS_FILE}"
_ACCOUNT_LIVE_ROWS_FILTER = "WHERE account_id = a.id AND deleted_at IS NULL"

ACCOUNT_PROGRESS_SQL = f"""
    SELECT a.id AS account_id,
           (SELECT count(*) {_FROM_ACCOUNT_FILES}) AS staged_files,
           (SELECT count(*) {_FROM_ACCOUNT_FILES} AND processed) AS copied_files,
           (SELECT coalesce(sum(size_bytes), 0)::BIGINT {_FROM_ACCOUNT_FILES} AND NOT processed) AS pending_bytes,
           (SELECT count(*) FROM doc_registry {_ACCOUNT_LIVE_ROWS_FILTER}) AS documents,
           (SELECT count(folder_id) FROM doc_registry {_ACCOUNT_LIVE_ROWS_FILTER}) AS filed,
           (SELECT count(enqueued_at) FROM doc_registry {_ACCOUNT_LIVE_ROWS_FILTER}) AS queued,
           (SELECT count(*) FROM doc_folders {_ACCOUNT_LIVE_ROWS_FILTER}) AS folders
    FROM accounts a
"""


def storage_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate the count and size of non-deleted documents by account and file type, with subtotals."""
    return volume.compute_storage_totals(DataFolder(spark, data_dir)[DOC_REGISTRY])


_ROLLUP_LEVELS = {
    "account_type": "account_id, file_type",
    "account": "account_id, NULL",
    "type": "NULL, file_type",
    "total": "NULL, NULL",
}

STORAGE_ROLLUP_SQL = " UNION ALL ".join(f"""
    SELECT '{level}' AS level, {keys}, count(*) AS documents, sum(coalesce(file_size_bytes, 0))::BIGINT AS total_bytes,
           count(*) - count(file_size_bytes) AS unknown_sizes
    FROM doc_registry WHERE deleted_at IS NULL GROUP BY ALL HAVING count(*) > 0
    """ for level, keys in _ROLLUP_LEVELS.items())


def queue_by_match_group(
    spark: SparkSession, data_dir: str, settings: RunSettings = DRY_RUN_SETTINGS
) -> DataFrame:
    """Summarize the projected downstream processing backlog by match group and priority."""
    data = DataFolder(spark, data_dir)
    return backlog.summarize_queue_load(
        data[DOC_REGISTRY], data[ACCOUNTS], data[FILE_MANIFEST], settings
    )


QUEUE_BY_MATCH_GROUP_SQL = sql.build_cte_query(
    with_groups=sql.grouped(),
    with_queue=sql.queued("with_groups"),
    select="""
        SELECT match_group_id, priority, count(*) AS documents, count(*) FILTER (newly_queued) AS newly_queued,
               count(DISTINCT account_id) AS accounts, sum(coalesce(file_size_bytes, 0))::BIGINT AS total_bytes,
               min(enqueued_at) AS oldest_enqueued_at
        FROM with_queue WHERE deleted_at IS NULL AND enqueued_at IS NOT NULL AND status = 'New' GROUP BY ALL
    """,
)


def daily_intake(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the files and bytes staged per day, with a count of late arrivals (staged long after modification)."""
    return volume.compute_intake_trend(DataFolder(spark, data_dir)[FILE_MANIFEST])


DAILY_INTAKE_SQL = sql.build_cte_query(
    dated=f"SELECT *, {sql.utc_day('exported_at')} AS day FROM file_manifest",
    calendar="SELECT unnest(generate_series(min(day), max(day), INTERVAL 1 DAY))::DATE AS day FROM dated",
    select="""
        SELECT day, count(id) AS files, sum(coalesce(size_bytes, 0))::BIGINT AS total_bytes,
               count(*) FILTER (NOT processed) AS still_pending,
               count(*) FILTER (modified_at + INTERVAL 24 HOUR < exported_at) AS late_files,
               (sum(count(id)) OVER (ORDER BY day ROWS 6 PRECEDING))::BIGINT AS files_7d,
               (sum(count(id)) OVER (ORDER BY day))::BIGINT AS files_to_date
        FROM calendar LEFT JOIN dated USING (day) GROUP BY day
    """,
)


def subtree_totals(
    spark: SparkSession, data_dir: str, settings: RunSettings = DRY_RUN_SETTINGS
) -> DataFrame:
    """Compute recursive totals for each source folder, to help plan a migration and find empty subtrees."""
    listing = get_latest_listing(DataFolder(spark, data_dir)[SOURCE_ITEMS])
    return volume.compute_folder_totals(
        walk(listing, settings.root_id, settings.prefix, lineage=True)
    )


SUBTREE_TOTALS_SQL = sql.build_cte_query(
    items=sql.tree(),
    descendants="SELECT type, parent_id, size, depth, unnest(above) AS ancestor FROM items",
    select="""
        SELECT f.item_id AS folder_id, f.path,
               count(*) FILTER (d.type = 'file' AND d.parent_id = f.item_id) AS direct_files,
               count(*) FILTER (d.type = 'file') AS files, count(*) FILTER (d.type = 'folder') AS subfolders,
               coalesce(sum(d.size) FILTER (d.type = 'file'), 0)::BIGINT AS total_bytes,
               coalesce(max(d.depth - f.depth) FILTER (d.type = 'folder'), 0) AS height
        FROM items f LEFT JOIN descendants d ON d.ancestor = f.item_id WHERE f.type = 'folder' GROUP BY ALL
    """,
)


def run_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize each run in the call log: items attempted, successes after retry, failures and elapsed time."""
    return calls.summarize_runs(DataFolder(spark, data_dir)[TRANSFER_CALLS])


RUN_HISTORY_SQL = """
    SELECT run_at, operation, count(DISTINCT item_id) AS items,
           count(DISTINCT item_id) FILTER (good) - count(DISTINCT item_id) FILTER (good AND attempt <= 0)
               AS saved_by_retry,
           items - count(DISTINCT item_id) FILTER (good) AS given_up,
           max(epoch_ms(started_at) + coalesce(duration_ms, 0)) - min(epoch_ms(started_at)) AS elapsed_ms
    FROM (SELECT *, status = 200 OR (status = 409 AND operation = 'create_folder') AS good FROM transfer_calls)
    GROUP BY run_at, operation
"""
