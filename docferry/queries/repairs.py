"""Queries that repair the problems found by the audits."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from docferry.operators.rows import live, build_lookup_table
from docferry.plans import repair
from docferry.queries import sql_parts as sql
from docferry.queries.cataloguing import EXPLAIN_UNRESOLVED_DOCUMENTS_SQL
from docferry.queries.source_audits import FILE_DRIFT_SQL
from docferry.queries.store_audits import RECONCILE_OBJECTS_SQL
from docferry.queries.workspace import DRY_RUN_SETTINGS, Workspace, with_folder_path
from docferry.schemas import DOC_FOLDERS, DOC_REGISTRY, FILE_MANIFEST, STORE_OBJECTS
from docferry.settings import RunSettings


def reopen_damaged_copies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reset files with a missing or corrupt object to pending, and return all pending files with a reason for each."""
    workspace = Workspace(spark, data_dir)
    findings = repair.reopen_damaged_copies(
        workspace.state, workspace.data[STORE_OBJECTS]
    ).select("id", "finding")
    backlog = (
        workspace.state[FILE_MANIFEST]
        .filter("NOT processed")
        .join(findings, "id", "left")
    )
    return backlog.selectExpr(
        "id", "document_id", "coalesce(finding, 'never_copied') AS reason"
    )


REOPEN_DAMAGED_COPIES_SQL = f"""
    SELECT id, document_id, if(processed, finding, 'never_copied') AS reason
    FROM file_manifest LEFT JOIN ({RECONCILE_OBJECTS_SQL}) USING (document_id) WHERE reason IS NOT NULL
"""


def adopt_replaced_folders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Move the remaining contents of soft-deleted folders to their replacement folders, and return the moves."""
    return repair.adopt_replaced_folders(Workspace(spark, data_dir).state)


ADOPT_REPLACED_FOLDERS_SQL = """
    SELECT table_name, r.id, gone.id AS moved_from, min(heir.id) AS moved_to
    FROM (SELECT 'doc_folders' AS table_name, id, parent_id AS pointer FROM doc_folders WHERE deleted_at IS NULL
          UNION ALL
          SELECT 'doc_registry', id, folder_id FROM doc_registry WHERE deleted_at IS NULL) r
    JOIN doc_folders gone ON gone.id = pointer AND gone.deleted_at IS NOT NULL
    JOIN doc_folders heir ON heir.account_id = gone.account_id AND heir.path = gone.path AND heir.deleted_at IS NULL
    GROUP BY ALL HAVING moved_to <> r.id
"""


def repair_unresolved_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Create the folders that documents still need after both backfills, and return each with its document count."""
    state = Workspace(spark, data_dir).state
    new_folders = repair.create_wanted_folders(state)
    doc_counts = build_lookup_table(
        state[DOC_REGISTRY].selectExpr("folder_id AS id"), ["id"], documents="count(*)"
    )
    report = with_folder_path(
        new_folders, state[DOC_FOLDERS], "parent_id", "parent_path"
    ).join(doc_counts, "id", "left")
    return report.selectExpr(
        "account_id",
        "path",
        "name",
        "parent_path",
        "coalesce(documents, 0) AS documents",
    )


REPAIR_UNRESOLVED_DOCUMENTS_SQL = sql.build_cte_query(
    repairable=f"""
        SELECT account_id, wanted_path, string_split(wanted_path, '/') AS names
        FROM ({EXPLAIN_UNRESOLVED_DOCUMENTS_SQL}) WHERE cause IN ('folder_not_staged', 'at_deep_root')
    """,
    lacking=f"""
        SELECT account_id, unnest([array_to_string(names[:n], '/') FOR n IN range(1, len(names) + 1)]) AS path
        FROM repairable EXCEPT SELECT account_id, path FROM ({sql.built_folders()}) WHERE deleted_at IS NULL
    """,
    select="""
        SELECT account_id, path, string_split(path, '/')[-1] AS name,
               if(contains(path, '/'), regexp_replace(path, '/[^/]*$', ''), NULL) AS parent_path,
               (SELECT count(*) FROM repairable r WHERE r.account_id = l.account_id AND wanted_path = path) AS documents
        FROM lacking l
    """,
)

_FILE_COLUMNS = ("filename", "folder_path", "size_bytes", "modified_at", "content_type")


def sync_changed_files(
    spark: SparkSession, data_dir: str, settings: RunSettings = DRY_RUN_SETTINGS
) -> DataFrame:
    """Recopy files renamed, moved or edited at the source, and return each with its current manifest values."""
    workspace = Workspace(spark, data_dir)
    outcomes = repair.recopy_changed_files(
        workspace.state, workspace.source(), workspace.destination(), settings
    )
    doc_counts = build_lookup_table(
        live(workspace.state[DOC_REGISTRY]), ["document_id"], documents="count(*)"
    )
    files = outcomes.join(
        workspace.state[FILE_MANIFEST].select("id", *_FILE_COLUMNS), "id"
    )
    return files.join(doc_counts, "document_id", "left").selectExpr(
        "id",
        "document_id",
        "object_key",
        "outcome",
        "stored_md5",
        *_FILE_COLUMNS,
        "if(outcome = 'copied', coalesce(documents, 0), 0) AS documents",
    )


SYNC_CHANGED_FILES_SQL = sql.build_cte_query(
    changed=f"""
        SELECT id, document_id, name AS filename, path AS folder_path, size AS size_bytes,
               {sql.instant("t.modified_at")} AS modified_at, false AS processed
        FROM (FROM file_manifest WHERE processed) SEMI JOIN ({FILE_DRIFT_SQL}) USING (document_id)
        JOIN ({sql.tree()}) t ON t.type = 'file' AND t.item_id = document_id
    """,
    tried=f"SELECT *, detected_type AS content_type FROM ({sql.transfer_outcomes('changed')})",
    select=f"""
        SELECT id, t.document_id, object_key, outcome,
               if(outcome = 'copied', md5(arg_max(bytes, id) OVER (PARTITION BY object_key, outcome)), NULL)
                   AS stored_md5,
               {", ".join(f"if(outcome = 'copied', t.{column}, m.{column}) AS {column}" for column in _FILE_COLUMNS)},
               (SELECT count(*) FROM doc_registry r
                WHERE outcome = 'copied' AND r.document_id = t.document_id AND deleted_at IS NULL) AS documents
        FROM tried t JOIN file_manifest m USING (id)
    """,
)
