"""Audit queries that reconcile the object store with the manifests and the source."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from docferry.audits import store
from docferry.queries import sql_parts as sql
from docferry.schemas import FILE_MANIFEST, FOLDER_MANIFEST, SOURCE_BLOBS, STORE_OBJECTS
from docferry.sources.tables import DataFolder

_FILES_WITH_OBJECT_KEY = (
    f"(SELECT *, {sql.OBJECT_KEY} AS object_key FROM file_manifest)"
)


def object_key_collisions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find distinct files that map to the same object key and therefore overwrite each other."""
    return store.find_key_collisions(DataFolder(spark, data_dir)[FILE_MANIFEST])


OBJECT_KEY_COLLISIONS_SQL = f"""
    SELECT object_key, count(*) AS files, count(*) FILTER (processed) AS copied_files,
           list(document_id ORDER BY id) AS document_ids, document_ids[-1] AS winner_document_id,
           list_sum(list(coalesce(size_bytes, 0) ORDER BY id)[:-2])::BIGINT AS shadowed_bytes
    FROM {_FILES_WITH_OBJECT_KEY} GROUP BY object_key HAVING files > 1
"""


def reconcile_objects(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find store objects that are missing, orphaned, not marked processed or inconsistent with the file manifest."""
    data = DataFolder(spark, data_dir)
    return store.audit_store_objects(data[FILE_MANIFEST], data[STORE_OBJECTS]).drop(
        "id"
    )


RECONCILE_OBJECTS_SQL = f"""
    SELECT object_key,
           CASE WHEN f.id IS NULL THEN 'stray'
                WHEN o.written_at IS NOT NULL AND NOT processed THEN 'unmarked'
                WHEN o.written_at IS NULL AND processed THEN 'missing'
                WHEN f.size_bytes <> o.size_bytes THEN 'size_differs'
                WHEN processed AND f.content_type IS DISTINCT FROM o.content_type THEN 'type_differs' END AS finding,
           document_id, f.size_bytes AS expected_bytes, o.size_bytes AS stored_bytes
    FROM (FROM {_FILES_WITH_OBJECT_KEY}
          QUALIFY row_number() OVER (PARTITION BY object_key ORDER BY processed DESC, id DESC) = 1) f
    FULL JOIN (FROM store_objects WHERE NOT ends_with(object_key, '/')) o USING (object_key)
    WHERE finding IS NOT NULL
"""


def reconcile_folder_objects(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare the folder manifest with the store's folders, and count the objects under each mismatched folder."""
    data = DataFolder(spark, data_dir)
    return store.folder_findings(data[FOLDER_MANIFEST], data[STORE_OBJECTS])


RECONCILE_FOLDER_OBJECTS_SQL = sql.build_cte_query(
    staged=f"SELECT {sql.FOLDER_KEY} AS folder_key, processed FROM folder_manifest",
    marked="SELECT folder_key FROM staged WHERE processed",
    held="SELECT object_key AS folder_key FROM store_objects WHERE ends_with(object_key, '/')",
    findings="""
        SELECT folder_key, 'missing' AS finding FROM (FROM marked EXCEPT FROM held)
        UNION ALL
        SELECT folder_key, if(folder_key IN (SELECT s.folder_key FROM staged s), 'unmarked', 'stray')
        FROM (FROM held EXCEPT FROM marked)
    """,
    select="""
        SELECT *, (SELECT count(*) FROM store_objects
                   WHERE starts_with(object_key, folder_key) AND NOT ends_with(object_key, '/')) AS objects_below
        FROM findings
    """,
)


def verify_copied_bytes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Verify that each copied file's stored checksum matches the current source content."""
    data = DataFolder(spark, data_dir)
    return store.verify_checksums(
        data[FILE_MANIFEST], data[SOURCE_BLOBS], data[STORE_OBJECTS]
    )


VERIFY_COPIED_BYTES_SQL = f"""
    SELECT document_id, object_key, if(status = 200, md5(coalesce(content, ''::BLOB)), NULL) AS source_md5,
           CASE WHEN written_at IS NULL THEN 'no_object'
                WHEN source_md5 IS NULL THEN 'no_source'
                WHEN o.md5 IS NULL THEN 'no_checksum'
                ELSE if(o.md5 = source_md5, 'match', 'differs') END AS verdict
    FROM {_FILES_WITH_OBJECT_KEY} LEFT JOIN source_blobs USING (document_id) LEFT JOIN store_objects o USING (object_key)
    WHERE processed
"""


def content_type_mismatches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count files whose recorded content type differs from the type detected from their magic bytes."""
    data = DataFolder(spark, data_dir)
    return store.count_type_mismatches(data[FILE_MANIFEST], data[SOURCE_BLOBS])


CONTENT_TYPE_MISMATCHES_SQL = sql.build_cte_query(
    typed=f"""
        SELECT processed, {sql.lower_ascii("regexp_extract(filename, '[.]([^.]*)$', 1)")} AS extension,
               content_type AS recorded_type, {sql.DETECTED_TYPE} AS detected_type
        FROM file_manifest JOIN source_blobs USING (document_id) WHERE status = 200
    """,
    select=f"""
        SELECT *, count(*) AS files,
               {sql.queueable("recorded_type")} <> {sql.queueable("detected_type")} AS changes_queueing
        FROM typed WHERE recorded_type IS DISTINCT FROM detected_type GROUP BY ALL
    """,
)
