"""Audit queries for source drift, unreachable items and retry policy compliance."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from docferry.audits import drift, reachability, retries
from docferry.operators.listings import get_latest_listing
from docferry.operators.walk import walk
from docferry.queries import sql_parts as sql
from docferry.queries.workspace import DRY_RUN_SETTINGS
from docferry.schemas import (
    FILE_MANIFEST,
    FOLDER_MANIFEST,
    SOURCE_ITEMS,
    TRANSFER_CALLS,
)
from docferry.settings import RunSettings
from docferry.sources.tables import DataFolder


def file_drift(
    spark: SparkSession, data_dir: str, settings: RunSettings = DRY_RUN_SETTINGS
) -> DataFrame:
    """Find files that were renamed, moved, edited or removed at the source after staging."""
    data = DataFolder(spark, data_dir)
    tree = walk(
        get_latest_listing(data[SOURCE_ITEMS]), settings.root_id, settings.prefix
    )
    return drift.find_drifted_files(tree, data[FILE_MANIFEST]).select(
        "document_id",
        "missing",
        "renamed",
        "moved",
        "edited",
        "current_name",
        "current_path",
    )


FILE_DRIFT_SQL = f"""
    SELECT document_id, t.item_id IS NULL AS missing, coalesce(name <> filename, false) AS renamed,
           coalesce(path <> folder_path, false) AS moved,
           coalesce(size <> size_bytes OR {sql.instant("t.modified_at")} > m.modified_at, false) AS edited,
           name AS current_name, path AS current_path
    FROM file_manifest m LEFT JOIN ({sql.tree()}) t ON t.type = 'file' AND t.item_id = document_id
    WHERE missing OR renamed OR moved OR edited
"""


def folder_drift(
    spark: SparkSession, data_dir: str, settings: RunSettings = DRY_RUN_SETTINGS
) -> DataFrame:
    """Find staged folders whose stored path is stale, and count the files they currently contain."""
    data = DataFolder(spark, data_dir)
    tree = walk(
        get_latest_listing(data[SOURCE_ITEMS]), settings.root_id, settings.prefix
    )
    return drift.find_drifted_folders(tree, data[FOLDER_MANIFEST], data[FILE_MANIFEST])


FOLDER_DRIFT_SQL = sql.build_cte_query(
    items=sql.tree(),
    select="""
        SELECT folder_id, folder_path AS stored_path, here.path AS current_path, count(f.item_id) AS files_inside,
               count(f.item_id) FILTER (f.item_id NOT IN (SELECT document_id FROM file_manifest)) AS new_files
        FROM folder_manifest
        LEFT JOIN items here ON here.type = 'folder' AND here.item_id = folder_id
        LEFT JOIN items f ON f.type = 'file' AND f.parent_id = folder_id
        WHERE here.path IS DISTINCT FROM folder_path GROUP BY ALL
    """,
)


def listing_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Derive a change feed from successive full listings."""
    return drift.build_change_feed(DataFolder(spark, data_dir)[SOURCE_ITEMS])


LISTING_CHANGES_SQL = sql.build_cte_query(
    nights="SELECT listed_at, row_number() OVER (ORDER BY listed_at) AS night FROM source_items GROUP BY listed_at",
    seen="""
        SELECT * FROM source_items JOIN nights USING (listed_at) WHERE type IN ('file', 'folder')
        QUALIFY row_number() OVER (PARTITION BY night, type, item_id ORDER BY parent_id, name, size, modified_at) = 1
    """,
    compared="""
        SELECT night, type, item_id,
               CASE WHEN o.name IS NULL THEN 'added'
                    WHEN n.name IS NULL THEN 'removed'
                    WHEN o.parent_id <> n.parent_id THEN 'moved'
                    WHEN o.name <> n.name THEN 'renamed'
                    WHEN o.size IS DISTINCT FROM n.size OR o.modified_at IS DISTINCT FROM n.modified_at THEN 'edited'
               END AS change,
               o.parent_id AS old_parent_id, n.parent_id AS new_parent_id, o.name AS old_name, n.name AS new_name
        FROM seen n FULL JOIN (SELECT * REPLACE (night + 1 AS night) FROM seen) o USING (night, type, item_id)
    """,
    select="""
        SELECT listed_at, compared.* EXCLUDE (night)
        FROM compared JOIN nights USING (night) WHERE night > 1 AND change IS NOT NULL
    """,
)


def unreachable_items(
    spark: SparkSession, data_dir: str, settings: RunSettings = DRY_RUN_SETTINGS
) -> DataFrame:
    """Find items in the latest listing that are unreachable from the root, with the cause for each."""
    return reachability.find_unreachable_items(
        get_latest_listing(DataFolder(spark, data_dir)[SOURCE_ITEMS]), settings.root_id
    )


UNREACHABLE_ITEMS_SQL = f"""
    WITH RECURSIVE
    seen AS (FROM ({sql.LATEST_LISTING}) WHERE type = 'file' OR (type = 'folder' AND item_id <> '0')),
    upward AS (
        SELECT type, item_id, parent_id AS above FROM seen
        UNION
        SELECT u.type, u.item_id, s.parent_id FROM upward u JOIN seen s ON s.type = 'folder' AND s.item_id = u.above
    ),
    lost AS (
        SELECT type, item_id,
               bool_or(above IN (SELECT item_id FROM upward WHERE type = 'folder' AND item_id = above)) AS loops
        FROM upward GROUP BY type, item_id HAVING NOT bool_or(above = '0')
    )
    SELECT type, item_id, min(parent_id) AS parent_id, if(loops, 'cycle', 'missing_ancestor') AS cause
    FROM lost JOIN seen USING (type, item_id) GROUP BY type, item_id, loops
"""


def audit_retries(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validate each logged retry against the retry policy: retryable errors, attempt limits and backoff."""
    return retries.retry_verdicts(DataFolder(spark, data_dir)[TRANSFER_CALLS])


AUDIT_RETRIES_SQL = """
    SELECT c.call_id, c.operation, c.item_id, c.attempt, p.call_id AS previous_id,
           CASE WHEN c.attempt > if(c.operation = 'create_folder', 3, 4) THEN 'over_limit'
                WHEN p.call_id IS NULL THEN 'no_previous'
                WHEN (p.status IN (429, 500, 503, 504) OR (p.status = 502 AND c.operation = 'download')) IS NOT TRUE
                    THEN 'not_retryable'
                WHEN epoch_us(c.started_at) < epoch_us(p.started_at) + 1000 * coalesce(p.duration_ms, 0) + 1000000
                    * if(p.status = 429 AND c.operation = 'download' AND p.retry_after IS NOT NULL,
                         p.retry_after, pow(2, c.attempt - 1))::BIGINT THEN 'too_early'
                ELSE 'ok' END AS verdict
    FROM transfer_calls c
    LEFT JOIN transfer_calls p
        ON p.run_at = c.run_at AND p.operation = c.operation AND p.item_id = c.item_id AND p.attempt = c.attempt - 1
    WHERE c.attempt >= 1
    QUALIFY row_number() OVER (PARTITION BY c.call_id ORDER BY p.call_id DESC) = 1
"""
