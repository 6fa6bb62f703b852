"""Queries that create folders and copy files in the object store."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from docferry.audits.store import detected_types
from docferry.functions.content_types import ALL_FORMATS, detect_type, is_queueable
from docferry.plans import steps
from docferry.queries import sql_parts as sql
from docferry.queries.workspace import DRY_RUN_SETTINGS, Workspace
from docferry.schemas import FILE_MANIFEST, SOURCE_BLOBS
from docferry.settings import RunSettings
from docferry.sources.calls import OK
from docferry.sources.tables import DataFolder


def create_folders(
    spark: SparkSession, data_dir: str, settings: RunSettings = DRY_RUN_SETTINGS
) -> DataFrame:
    """Create pending folders by increasing depth, mark those that now exist as processed, and return the outcomes."""
    workspace = Workspace(spark, data_dir)
    outcomes = steps.create_folders(
        workspace.state, workspace.destination(inventory=True), settings
    )
    return steps.mark_folders(workspace.state, outcomes, settings).rows.selectExpr(
        "id",
        "folder_id",
        "folder_key",
        "depth",
        "outcome",
        "outcome != 'failed' AS processed",
    )


CREATE_FOLDERS_SQL = f"""
    SELECT *, outcome <> 'failed' AS processed
    FROM (SELECT id, folder_id, {sql.FOLDER_KEY} AS folder_key, {sql.DEPTH} AS depth,
                 CASE WHEN folder_key IN (SELECT object_key FROM store_errors) THEN 'failed'
                      WHEN folder_key IN (SELECT object_key FROM store_objects) THEN 'existed'
                      ELSE 'created' END AS outcome
          FROM folder_manifest WHERE NOT processed)
"""


def transfer_files(
    spark: SparkSession, data_dir: str, settings: RunSettings = DRY_RUN_SETTINGS
) -> DataFrame:
    """Copy all pending files and return each file's outcome.

    Copied files are marked as processed. Files no longer in the source are removed from the manifest.
    """
    workspace = Workspace(spark, data_dir)
    declared_types = (
        workspace.state[FILE_MANIFEST]
        .filter("NOT processed")
        .select("id", "content_type")
    )
    outcomes = steps.copy_files(
        workspace.state, workspace.source(), workspace.destination(), settings
    )
    return (
        steps.mark_files(workspace.state, outcomes, settings)
        .rows.join(declared_types, "id")
        .selectExpr(
            "id",
            "document_id",
            "object_key",
            "outcome",
            "coalesce(detected_type, content_type) AS content_type",
            "stored_md5",
            "stored_bytes",
        )
    )


TRANSFER_FILES_SQL = sql.build_cte_query(
    tried=sql.transfer_outcomes(),
    kept="SELECT object_key, outcome, arg_max(bytes, id) AS held FROM tried WHERE outcome = 'copied' GROUP BY ALL",
    select="""
        SELECT id, document_id, object_key, outcome,
               if(outcome = 'copied', detected_type, content_type) AS content_type,
               md5(held) AS stored_md5, octet_length(held) AS stored_bytes
        FROM tried LEFT JOIN kept USING (object_key, outcome)
    """,
)


def store_inventory(
    spark: SparkSession, data_dir: str, settings: RunSettings = DRY_RUN_SETTINGS
) -> DataFrame:
    """Process pending folders and files, and derive the inventory from write receipts without listing the store."""
    workspace = Workspace(spark, data_dir)
    destination = workspace.destination(inventory=True)
    steps.create_folders(workspace.state, destination, settings)
    steps.copy_files(workspace.state, workspace.source(), destination, settings)
    return destination.objects().drop("written_at")


STORE_INVENTORY_SQL = f"""
    SELECT object_key, size_bytes, content_type, md5
    FROM (SELECT *, 0 AS turn FROM store_objects
          UNION ALL BY NAME
          SELECT folder_key AS object_key, 0 AS size_bytes, 1 AS turn FROM ({CREATE_FOLDERS_SQL}) WHERE processed
          UNION ALL BY NAME
          SELECT object_key, stored_bytes AS size_bytes, content_type, stored_md5 AS md5, 2 AS turn, id
          FROM ({TRANSFER_FILES_SQL}) WHERE outcome = 'copied')
    QUALIFY row_number() OVER (PARTITION BY object_key ORDER BY turn DESC, id DESC) = 1
"""


def detect_content_types(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect each readable file's MIME type from its magic bytes, and flag whether that type can be enqueued."""
    return detected_types(DataFolder(spark, data_dir)[SOURCE_BLOBS])


DETECT_CONTENT_TYPES_SQL = f"""
    SELECT document_id, {sql.DETECTED_TYPE} AS content_type, {sql.queueable("content_type")} AS queueable
    FROM source_blobs WHERE status = 200
"""


def detect_further_formats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect MIME types including office documents, camera images, audio, video and additional archive formats.

    ``common_type`` is detected using only the nine common formats, as a baseline for comparison with ``ALL_FORMATS``.
    """
    readable_blobs = DataFolder(spark, data_dir)[SOURCE_BLOBS].filter(f"status = {OK}")
    content_types = readable_blobs.select(
        "document_id",
        detect_type("content", ALL_FORMATS).alias("content_type"),
        detect_type("content").alias("common_type"),
    )
    return content_types.withColumn("queueable", is_queueable("content_type"))
