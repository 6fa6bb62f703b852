"""Consistency checks for the application's document and folder tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from docferry.audits import catalogue
from docferry.operators.hierarchy import build_ancestor_table
from docferry.schemas import ACCOUNTS, DOC_FOLDERS, DOC_REGISTRY
from docferry.sources.tables import DataFolder

# Pair each folder with itself and each of its ancestors.
_ANCESTOR_CHAINS_CTE = """
    WITH RECURSIVE chains AS (
        SELECT id AS start, id AS reached, parent_id AS next, 0 AS distance, [id] AS visited, name AS names
        FROM doc_folders
        UNION ALL
        SELECT start, f.id, f.parent_id, distance + 1, list_append(visited, f.id), f.name || '/' || names
        FROM chains JOIN doc_folders f ON f.id = next WHERE NOT list_contains(visited, f.id)
    )
"""


def check_state_references(spark: SparkSession, data_dir: str) -> DataFrame:
    """List referential integrity violations among active documents, folders and accounts."""
    data = DataFolder(spark, data_dir)
    return catalogue.find_broken_references(
        data[DOC_REGISTRY], data[DOC_FOLDERS], data[ACCOUNTS]
    )


_UNKNOWN_ACCOUNT = (
    "account_id IS NOT NULL AND NOT EXISTS (FROM accounts a WHERE a.id = r.account_id)"
)
_VIOLATION_CONDITIONS = {
    ("doc_registry", "unknown_account"): _UNKNOWN_ACCOUNT,
    (
        "doc_registry",
        "unknown_folder",
    ): "folder_id IS NOT NULL AND folder_id NOT IN (SELECT id FROM doc_folders)",
    (
        "doc_registry",
        "foreign_folder",
    ): "account_id <> (SELECT f.account_id FROM doc_folders f WHERE f.id = folder_id)",
    (
        "doc_registry",
        "repeated",
    ): """EXISTS (
        FROM doc_registry o WHERE o.deleted_at IS NULL AND o.id < r.id
                              AND o.document_id = r.document_id AND o.account_id = r.account_id)""",
    ("doc_folders", "unknown_account"): _UNKNOWN_ACCOUNT,
    ("doc_folders", "unknown_parent"): "parent_id NOT IN (SELECT id FROM doc_folders)",
    (
        "doc_folders",
        "foreign_parent",
    ): "account_id <> (SELECT account_id FROM doc_folders WHERE id = r.parent_id)",
    (
        "doc_folders",
        "deleted_parent",
    ): "parent_id IN (SELECT p.id FROM doc_folders p WHERE p.deleted_at IS NOT NULL)",
}

CHECK_STATE_REFERENCES_SQL = " UNION ALL ".join(
    f"SELECT '{table}' AS table_name, id, '{rule}' AS rule FROM {table} r WHERE deleted_at IS NULL AND {condition}"
    for (table, rule), condition in _VIOLATION_CONDITIONS.items()
)


def folder_ancestors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the ancestor table of the application's folders."""
    return build_ancestor_table(DataFolder(spark, data_dir)[DOC_FOLDERS])


FOLDER_ANCESTORS_SQL = f"""
    {_ANCESTOR_CHAINS_CTE}
    SELECT start AS folder_id, reached AS ancestor_id, distance, path AS ancestor_path
    FROM chains JOIN doc_folders ON id = reached WHERE distance > 0
"""


def audit_folder_paths(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check that each active folder's stored path matches the path rebuilt from its parent references."""
    return catalogue.validate_folder_paths(DataFolder(spark, data_dir)[DOC_FOLDERS])


AUDIT_FOLDER_PATHS_SQL = f"""
    {_ANCESTOR_CHAINS_CTE}
    SELECT id, account_id, path, if(next IS NULL, names, NULL) AS rebuilt_path,
           CASE WHEN next IS NULL THEN if(names = path, 'ok', 'differs')
                ELSE if(list_contains(visited, next), 'loop', 'dangling') END AS verdict
    FROM doc_folders JOIN chains ON start = id WHERE deleted_at IS NULL
    QUALIFY distance = max(distance) OVER (PARTITION BY id)
"""


def documents_under_deleted_folders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find active documents under a soft-deleted folder, along with that folder's active replacement, if any."""
    data = DataFolder(spark, data_dir)
    return catalogue.find_documents_in_deleted_folders(
        data[DOC_REGISTRY], data[DOC_FOLDERS]
    )


DOCUMENTS_UNDER_DELETED_FOLDERS_SQL = f"""
    {_ANCESTOR_CHAINS_CTE}
    SELECT d.id, gone.id AS deleted_folder_id, distance,
           (SELECT min(f.id) FROM doc_folders f
            WHERE f.deleted_at IS NULL AND f.account_id = gone.account_id AND f.path = gone.path) AS replacement_id
    FROM doc_registry d JOIN chains ON start = folder_id JOIN doc_folders gone ON gone.id = reached
    WHERE d.deleted_at IS NULL AND gone.deleted_at IS NOT NULL
    QUALIFY distance = min(distance) OVER (PARTITION BY d.id)
"""
