"""Referential integrity and consistency checks for the application's documents, folders and accounts."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from docferry.operators.chains import follow_parent_chains
from docferry.operators.hierarchy import find_folder_replacements
from docferry.operators.rows import live, build_lookup_table

_UNKNOWN_ACCOUNT = "account_id IS NOT NULL AND known_account IS NULL"

_DOCUMENT_RULES = {
    "unknown_account": _UNKNOWN_ACCOUNT,
    "unknown_folder": "folder_id IS NOT NULL AND target_id IS NULL",
    "foreign_folder": "target_account != account_id",
    "repeated": "id > first_id",
}

_FOLDER_RULES = {
    "unknown_account": _UNKNOWN_ACCOUNT,
    "unknown_parent": "parent_id IS NOT NULL AND target_id IS NULL",
    "foreign_parent": "target_account != account_id",
    "deleted_parent": "target_deleted",
}


def find_broken_references(
    doc_registry: DataFrame, doc_folders: DataFrame, accounts: DataFrame
) -> DataFrame:
    """Return one row per ``rule`` violation for each live document or folder."""
    known_accounts = accounts.selectExpr("id AS account_id", "true AS known_account")
    targets = doc_folders.selectExpr(
        "id AS target_id",
        "account_id AS target_account",
        "deleted_at IS NOT NULL AS target_deleted",
    )

    def find_violations(
        table: str, df: DataFrame, foreign_key: str, rules: dict[str, str]
    ) -> DataFrame:
        joined = df.join(known_accounts, "account_id", "left").join(
            targets, expr(f"{foreign_key} = target_id"), "left"
        )
        checks = ", ".join(
            f"if({condition}, '{rule}', NULL)" for rule, condition in rules.items()
        )
        return joined.selectExpr(
            f"'{table}' AS table_name",
            "id",
            f"explode(array_compact(array({checks}))) AS rule",
        )

    key_cols = ["document_id", "account_id"]
    duplicates = build_lookup_table(
        live(doc_registry), key_cols, first_id="min(id)", copies="count(*)"
    ).filter("copies > 1")
    doc_violations = find_violations(
        "doc_registry",
        live(doc_registry).join(duplicates, key_cols, "left"),
        "folder_id",
        _DOCUMENT_RULES,
    )
    return doc_violations.union(
        find_violations("doc_folders", live(doc_folders), "parent_id", _FOLDER_RULES)
    )


def validate_folder_paths(doc_folders: DataFrame) -> DataFrame:
    """Compare each live folder's stored path with the path rebuilt from its parent chain."""
    chains = follow_parent_chains(
        doc_folders.withColumn("trail", expr("'/' || name")).drop("name"), ["trail"]
    )
    verdict_expr = """
        CASE WHEN endless THEN 'loop'
             WHEN top IS NOT NULL THEN 'dangling'
             WHEN rebuilt_path = path THEN 'ok'
             ELSE 'differs' END
    """
    return (
        live(chains)
        .withColumn(
            "rebuilt_path",
            expr("if(NOT endless AND top IS NULL, substring(trail, 2), NULL)"),
        )
        .selectExpr(
            "id", "account_id", "path", "rebuilt_path", f"{verdict_expr} AS verdict"
        )
    )


def find_documents_in_deleted_folders(
    doc_registry: DataFrame, doc_folders: DataFrame
) -> DataFrame:
    """Return live documents in or below a deleted folder, with the nearest deleted folder and its live replacement.

    Parent chains are traversed once per folder, not per document, and stop at the first deleted folder.
    """
    chains = (
        follow_parent_chains(live(doc_folders).select("id", "parent_id"))
        .filter("NOT endless")
        .select("id", "top", "hops")
    )
    affected_folders = (
        chains.union(
            doc_folders.filter("deleted_at IS NOT NULL").selectExpr(
                "id", "id AS top", "0 AS hops"
            )
        )
        .join(find_folder_replacements(doc_folders), expr("top = deleted_id"))
        .selectExpr(
            "id AS folder_id",
            "top AS deleted_folder_id",
            "hops AS distance",
            "replacement_id",
        )
    )
    return (
        live(doc_registry)
        .join(affected_folders, "folder_id")
        .select("id", "deleted_folder_id", "distance", "replacement_id")
    )


def diagnose_unresolved_documents(
    filing_results: DataFrame, accounts: DataFrame, folder_manifest: DataFrame
) -> DataFrame:
    """Return the cause for each document that ``file_documents`` left unresolved despite a fresh hierarchy build."""
    roots = accounts.selectExpr(
        "id AS account_id", "root_path", "true AS known_account"
    )
    staged_paths = build_lookup_table(
        folder_manifest, ["folder_path"], staged_folders="count(*)"
    )
    cause_expr = """
        CASE WHEN known_account IS NULL THEN 'unknown_account'
             WHEN startswith(folder_path || '/', root_path) IS NOT TRUE THEN 'outside_root'
             WHEN staged_folders IS NULL THEN 'folder_not_staged'
             ELSE 'at_deep_root' END
    """
    return (
        filing_results.filter("outcome = 'unresolved'")
        .withColumnRenamed("staged_path", "folder_path")
        .join(roots, "account_id", "left")
        .join(staged_paths, "folder_path", "left")
        .selectExpr(
            "id",
            "document_id",
            "account_id",
            "folder_path",
            "wanted_path",
            f"{cause_expr} AS cause",
        )
    )
