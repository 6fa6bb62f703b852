"""Queries that parse raw responses and listings, traverse the source tree and stage items in the manifests."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from docferry.functions.times import parse_timestamp
from docferry.operators.listings import get_latest_listing, parse_items
from docferry.operators.walk import walk
from docferry.plans import steps
from docferry.queries import sql_parts as sql
from docferry.queries.workspace import DRY_RUN_SETTINGS, Workspace
from docferry.runtime import run_concurrently, resolve_output_path, write_parquet
from docferry.schemas import (
    FILE_MANIFEST,
    FOLDER_MANIFEST,
    LISTING_PAGES,
    SOURCE_ITEMS,
    Table,
)
from docferry.settings import RunSettings
from docferry.sources.pages import read_pages
from docferry.sources.tables import DataFolder

_PAGES_SQL = """
    SELECT *, entries IS NOT NULL AND count(*) FILTER (entries IS NULL OR len(entries) < page_size) OVER (
        PARTITION BY folder_id ORDER BY page_offset ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) = 0 AS counted
    FROM (SELECT *, if(json_type(usable, '$.entries') = 'ARRAY', json_extract(usable, '$.entries[*]'), NULL) AS entries
          FROM (SELECT *, if(status = 200 AND json_valid(body), body, '{}') AS usable FROM listing_pages
                QUALIFY row_number() OVER (
                    PARTITION BY folder_id, page_offset ORDER BY attempt DESC, request_id DESC) = 1))
"""


def scan_listing_pages(
    spark: SparkSession, data_dir: str, location: str | None = None
) -> DataFrame:
    """Parse paginated JSON responses into typed entries, and quarantine bad pages in ``location``/bad_pages."""
    pages = read_pages(DataFolder(spark, data_dir)[LISTING_PAGES])
    quarantine_path = f"{resolve_output_path(spark, location, 'pages')}/bad_pages"
    return run_concurrently(
        spark, pages.entries, lambda: write_parquet(pages.bad_pages(), quarantine_path)
    )[0]


SCAN_LISTING_PAGES_SQL = f"""
    SELECT folder_id, page_offset, (place - 1)::INTEGER AS position, entry->>'id' AS item_id, entry->>'type' AS type,
           entry->>'name' AS name,
           if(json_type(entry, 'size') IN ('BIGINT', 'UBIGINT'), try_cast(entry->>'size' AS BIGINT), NULL) AS size,
           entry->>'content_type' AS content_type, entry->>'modified_at' AS modified_at
    FROM (SELECT *, unnest(entries) AS entry, generate_subscripts(entries, 1) AS place FROM ({_PAGES_SQL}) WHERE counted)
"""


def listing_outcomes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report whether each folder's listing is complete, to detect silently skipped files."""
    return read_pages(
        DataFolder(spark, data_dir)[LISTING_PAGES], keep_entries=False
    ).folder_outcomes()


LISTING_OUTCOMES_SQL = sql.build_cte_query(
    replies=_PAGES_SQL,
    totals="""
        SELECT folder_id, count(*) FILTER (counted) AS pages, sum(if(counted, len(entries), 0))::BIGINT AS entry_total,
               bool_or(counted AND len(entries) < page_size) AS complete,
               min({'page_offset': page_offset, 'status': status}) FILTER (entries IS NULL) AS bad
        FROM replies GROUP BY folder_id
    """,
    select="""
        SELECT folder_id, if(complete, 'complete', if(bad IS NULL, 'unfinished', 'abandoned')) AS outcome,
               pages, entry_total AS entries, if(complete, NULL, bad.page_offset) AS failed_offset,
               if(complete, NULL, bad.status) AS failed_status,
               (SELECT count(DISTINCT request_id) FROM listing_pages p WHERE p.folder_id = t.folder_id) AS requests
        FROM totals t
    """,
)


def discover_from_pages(
    spark: SparkSession, data_dir: str, settings: RunSettings = DRY_RUN_SETTINGS
) -> DataFrame:
    """Parse the raw responses, traverse the tree, then stage and return the items missing from the manifests."""
    workspace = Workspace(spark, data_dir)
    tree = steps.walk_listing(
        workspace.state, read_pages(workspace.data[LISTING_PAGES]).listing(), settings
    )
    files, folders = steps.stage_tree(workspace.state, tree, settings)
    staged = files.rows.selectExpr("'file' AS type", "*").unionByName(
        folders.rows.selectExpr("'folder' AS type", "*")
    )
    modified_at = parse_timestamp("modified_at").alias("modified_at")
    return staged.select(
        "type", "item_id", "name", "path", "size", "content_type", modified_at
    )


DISCOVER_FROM_PAGES_SQL = sql.build_cte_query(
    entries=SCAN_LISTING_PAGES_SQL,
    items=sql.tree(
        "SELECT *, folder_id AS parent_id FROM entries WHERE item_id IS NOT NULL AND name IS NOT NULL"
    ),
    select=f"""
        SELECT type, item_id, name, path, size, content_type, {sql.instant("modified_at")} AS modified_at FROM items
        WHERE if(type = 'file', item_id NOT IN (SELECT document_id FROM file_manifest),
                                item_id NOT IN (SELECT folder_id FROM folder_manifest))
    """,
)


def normalize_listing(
    spark: SparkSession, data_dir: str, location: str | None = None
) -> DataFrame:
    """Parse the timestamps in all listings, and return the file and folder records.

    The records are also written to ``file_records`` and ``folder_records`` under ``location``.
    """
    location = resolve_output_path(spark, location, "records")
    items = parse_items(DataFolder(spark, data_dir)[SOURCE_ITEMS]).select(
        "listed_at",
        "type",
        "item_id",
        "parent_id",
        "name",
        "size",
        "content_type",
        "modified_at",
        "bad_time",
    )
    files, folders = run_concurrently(
        spark,
        lambda: write_parquet(
            items.filter("type = 'file'"), f"{location}/file_records"
        ),
        lambda: write_parquet(
            items.filter("type = 'folder'"), f"{location}/folder_records"
        ),
    )
    return files.union(folders)


NORMALIZE_LISTING_SQL = f"""
    SELECT listed_at, type, item_id, parent_id, name, size, content_type, parsed AS modified_at,
           coalesce(written <> '' AND parsed IS NULL, false) AS bad_time
    FROM (SELECT *, modified_at AS written, {sql.instant("modified_at")} AS parsed FROM source_items)
    WHERE type IN ('file', 'folder')
"""


def walk_source_tree(
    spark: SparkSession, data_dir: str, settings: RunSettings = DRY_RUN_SETTINGS
) -> DataFrame:
    """Resolve the path of every file and folder reachable from the root in the latest listing."""
    tree = walk(
        get_latest_listing(DataFolder(spark, data_dir)[SOURCE_ITEMS]),
        settings.root_id,
        settings.prefix,
    )
    return tree.items().select(
        "type", "item_id", "parent_id", "name", "size", "path", "depth"
    )


WALK_SOURCE_TREE_SQL = (
    f"SELECT type, item_id, parent_id, name, size, path, depth FROM ({sql.tree()})"
)


def stage_files(
    spark: SparkSession, data_dir: str, settings: RunSettings = DRY_RUN_SETTINGS
) -> DataFrame:
    """Add new files from the latest listing to the file manifest, and return the manifest."""
    workspace = Workspace(spark, data_dir)
    tree = walk(
        get_latest_listing(workspace.data[SOURCE_ITEMS]),
        settings.root_id,
        settings.prefix,
    )
    steps.stage_files(workspace.state, tree, settings)
    return _move_source_key_first(workspace.state[FILE_MANIFEST], FILE_MANIFEST)


STAGE_FILES_SQL = sql.build_cte_query(
    items=sql.tree(),
    staged=sql.staged_files("items", "file_manifest"),
    select="SELECT document_id, * EXCLUDE (document_id) FROM staged",
)


def stage_folders(
    spark: SparkSession, data_dir: str, settings: RunSettings = DRY_RUN_SETTINGS
) -> DataFrame:
    """Add new folders from the latest listing to the folder manifest, and return the manifest."""
    workspace = Workspace(spark, data_dir)
    tree = walk(
        get_latest_listing(workspace.data[SOURCE_ITEMS]),
        settings.root_id,
        settings.prefix,
    )
    steps.stage_folders(workspace.state, tree, settings)
    return _move_source_key_first(workspace.state[FOLDER_MANIFEST], FOLDER_MANIFEST)


STAGE_FOLDERS_SQL = sql.build_cte_query(
    items=sql.tree(),
    staged=sql.staged_folders("items", "folder_manifest"),
    select="SELECT folder_id, * EXCLUDE (folder_id) FROM staged",
)


def _move_source_key_first(manifest: DataFrame, table: Table) -> DataFrame:
    return manifest.select(
        table.source_key,
        *(column for column in table.columns if column != table.source_key),
    )
