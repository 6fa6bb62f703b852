"""Operators for the document registry: registration, folder assignment, match grouping and queueing.

Every step only fills in missing values, so it is idempotent and preserves manual edits.
Each step adds columns that record its outcome for each row.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import coalesce, col, expr, lit, nullif, when

from docferry.functions.content_types import is_queueable
from docferry.functions.paths import relative_path
from docferry.operators.hierarchy import find_live_folders
from docferry.operators.prefixes import join_files_to_accounts
from docferry.operators.rows import first_row_per_key, in_account, build_lookup_table
from docferry.schemas import DOC_REGISTRY
from docferry.settings import RunSettings

NEW_STATUS = "New"


def find_unregistered_files(
    file_manifest: DataFrame, doc_registry: DataFrame
) -> DataFrame:
    """Return copied files that are missing from the registry, deduplicated by ``document_id``.

    Soft-deleted documents count as registered, so they aren't recreated.
    """
    registered = doc_registry.select("document_id").distinct()
    unregistered = file_manifest.filter("processed").join(
        registered, "document_id", "left_anti"
    )
    return first_row_per_key(unregistered, ["document_id"], ["id"])


def with_staging_metadata(documents: DataFrame, file_manifest: DataFrame) -> DataFrame:
    """Add ``staged_path`` and ``staged_at`` from each document's first manifest row; both are null if it has none."""
    staging_metadata = build_lookup_table(
        file_manifest,
        ["document_id"],
        staged_path="min_by(folder_path, id)",
        staged_at="min_by(exported_at, id)",
    )
    return documents.join(staging_metadata, "document_id", "left")


def lacks_folder(account_id: str | None = None) -> Column:
    """Return a predicate for live documents with an account but no folder, optionally limited to one account."""
    return expr(
        "deleted_at IS NULL AND folder_id IS NULL AND account_id IS NOT NULL"
    ) & in_account(account_id)


def lacks_match_group() -> Column:
    """Return a predicate for documents with an account but no match group, including soft-deleted ones."""
    return expr("match_group_id IS NULL AND account_id IS NOT NULL")


def is_ready_to_enqueue() -> Column:
    """Return a predicate for live, new, unqueued PDFs and images that have an account. Never null."""
    pending_sql = f"enqueued_at IS NULL AND deleted_at IS NULL AND account_id IS NOT NULL AND status <=> '{NEW_STATUS}'"
    return expr(pending_sql) & is_queueable("file_type")


def wanted_path(account_id: str | None = None) -> Column:
    """Return the target folder path for a document with no folder; null for files directly in a customer's folder."""
    return when(lacks_folder(account_id), nullif(relative_path("staged_path"), lit("")))


def file_documents(
    documents: DataFrame, doc_folders: DataFrame, account_id: str | None = None
) -> DataFrame:
    """Assign documents with no folder to their account's live folder at the staged path.

    Expects the output of ``with_staging_metadata``. Adds ``wanted_path`` and ``outcome``. A document whose
    folder doesn't exist is ``unresolved``; it stays unassigned and doesn't block processing.
    """
    keyed = documents.withColumn("wanted_path", wanted_path(account_id))
    outcome = "CASE WHEN wanted_path IS NULL THEN 'untouched' WHEN found_id IS NULL THEN 'unresolved' ELSE 'filed' END"
    return (
        find_live_folders(keyed, doc_folders.filter(in_account(account_id)))
        .withColumns(
            {"folder_id": coalesce("folder_id", "found_id"), "outcome": expr(outcome)}
        )
        .drop("found_id")
    )


def propagate_match_groups(documents: DataFrame, accounts: DataFrame) -> DataFrame:
    """Backfill missing match groups from each document's account.

    Adds ``matched`` (the group was missing and the account exists) and ``changed`` (the account also has a group).
    """
    groups = accounts.selectExpr(
        "id AS account_id", "match_group_id AS account_group", "true AS known"
    )
    updates = {
        "matched": expr("match_group_id IS NULL AND known IS NOT NULL"),
        "changed": expr("match_group_id IS NULL AND account_group IS NOT NULL"),
        "match_group_id": coalesce("match_group_id", "account_group"),
    }
    return (
        documents.join(groups, "account_id", "left")
        .withColumns(updates)
        .drop("account_group", "known")
    )


def enqueue(documents: DataFrame, settings: RunSettings) -> DataFrame:
    """Enqueue the eligible documents that were ingested by the sync.

    Expects the output of ``with_staging_metadata``. Adds ``newly_queued``.
    """
    queued = col("newly_queued")
    return documents.withColumn(
        "newly_queued", is_ready_to_enqueue() & col("staged_path").isNotNull()
    ).withColumns(
        {
            "enqueued_at": when(queued, settings.run_at).otherwise(col("enqueued_at")),
            "priority": when(queued, settings.priority).otherwise(col("priority")),
        }
    )


def clear_folder_assignments(doc_registry: DataFrame, account_id: str) -> DataFrame:
    """Set ``folder_id`` to null for all of one account's documents, including soft-deleted ones."""
    is_other_account = ~col("account_id").eqNullSafe(account_id)
    return doc_registry.withColumn(
        "folder_id", when(is_other_account, col("folder_id"))
    )
