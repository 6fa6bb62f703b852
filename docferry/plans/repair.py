"""Jobs that repair the issues found by the audits."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import coalesce, col, expr, lit

from docferry.audits.catalogue import diagnose_unresolved_documents
from docferry.audits.drift import find_drifted_files
from docferry.audits.store import audit_store_objects
from docferry.operators.hierarchy import (
    remove_account_folders,
    find_folder_replacements,
)
from docferry.operators.registry import clear_folder_assignments
from docferry.operators.rows import build_lookup_table, upsert
from docferry.plans import steps
from docferry.runtime import materialize
from docferry.schemas import (
    ACCOUNTS,
    DOC_FOLDERS,
    DOC_REGISTRY,
    FILE_MANIFEST,
    FOLDER_MANIFEST,
    REOPENED_FILES,
    Table,
)
from docferry.settings import RunSettings
from docferry.sources.base import Source
from docferry.sources.destination import Destination
from docferry.sources.state import StateStore

# Column mappings (target: source) for updating the manifest from the listing, and the registry from the manifest.
_MANIFEST_FROM_LISTING_COLUMNS = {
    "filename": "current_name",
    "folder_path": "current_path",
    "size_bytes": "current_size",
    "modified_at": "current_modified_at",
}
_REGISTRY_FROM_MANIFEST_COLUMNS = {
    "file_name": "filename",
    "file_size_bytes": "size_bytes",
    "uploaded_date": "modified_at",
    "file_type": "content_type",
}


def rollback_account(state: StateStore, account_id: str) -> None:
    """Clear the folder assignments of an account's documents, then remove its folders.

    This order ensures that a crash in between leaves none of its documents referencing a removed folder.
    """
    state.replace(
        DOC_REGISTRY, clear_folder_assignments(state[DOC_REGISTRY], account_id)
    )
    state.replace(DOC_FOLDERS, remove_account_folders(state[DOC_FOLDERS], account_id))


def rebuild_account(state: StateStore, account_id: str) -> steps.StepResult:
    """Remove an account's folders, rebuild them from the manifest and reassign its documents."""
    rollback_account(state, account_id)
    return backfill(state, account_id)


def backfill(state: StateStore, account_id: str | None = None) -> steps.StepResult:
    """Build the folders of one or all accounts, assign documents to them and return the assignment result."""
    steps.build_hierarchy(state, account_id)
    return steps.file_documents(state, account_id)


def reopen_damaged_copies(
    state: StateStore, store_objects: DataFrame, receipts: DataFrame | None = None
) -> DataFrame:
    """Reset files with a missing or corrupt object to pending, so that the next run copies them again.

    Only the file that owns an object key is reset, not those it overwrote. Returns the reset files' audit findings.

    Args:
        receipts: The destination's file receipts. An object that matches its file's receipt is valid,
            even if the file had a different size when it was staged. This prevents endless repairs.
    """
    manifest = state[FILE_MANIFEST]
    findings = audit_store_objects(manifest, store_objects).filter(
        "finding IN ('missing', 'size_differs', 'type_differs')"
    )
    if receipts is not None:
        object_metadata = store_objects.selectExpr(
            "object_key", "size_bytes", "md5 AS held_md5", "content_type AS held_type"
        )
        matches_receipt = "coalesce(held_md5, md5) = md5 AND (held_type <=> content_type OR NOT has_type)"
        valid_objects = (
            receipts.filter("result = 'written'")
            .join(object_metadata, ["object_key", "size_bytes"])
            .filter(matches_receipt)
        )
        findings = findings.join(
            valid_objects, ["object_key", "document_id"], "left_anti"
        )
    findings = materialize(findings, "damaged")
    state.append(REOPENED_FILES, findings)
    audited_manifest = manifest.join(findings.select("id", "finding"), "id", "left")
    state.replace(
        FILE_MANIFEST,
        audited_manifest.withColumn("processed", expr("processed AND finding IS NULL")),
    )
    return findings


def create_wanted_folders(state: StateStore) -> DataFrame:
    """Run both backfills, then create any missing target folders and their ancestors, and assign their documents.

    A target folder is missing if it was renamed at the source or is the account's root. Documents
    in the wrong account stay unfiled and are reported in ``run_issues`` with that cause.

    Returns:
        The folders added by the repair.
    """
    diagnoses = diagnose_unresolved_documents(
        backfill(state).rows, state[ACCOUNTS], state[FOLDER_MANIFEST]
    )
    is_repairable = col("cause").isin("folder_not_staged", "at_deep_root")
    diagnoses = materialize(diagnoses.withColumn("repairable", is_repairable), "causes")
    target_paths = (
        diagnoses.filter("repairable").select("account_id", "wanted_path").distinct()
    )
    prefixes_expr = "transform(split(wanted_path, '/'), (name, depth) -> substring_index(wanted_path, '/', depth + 1))"
    folder_result = steps.add_folders(
        state,
        target_paths.selectExpr(
            "account_id", f"explode({prefixes_expr}) AS path"
        ).distinct(),
    )
    steps.file_documents(state, among=diagnoses.filter("repairable").select("id"))
    unrepairable = diagnoses.filter("NOT repairable").selectExpr(
        "id AS item_id", "wanted_path AS path", "cause"
    )
    steps.report_issues(state, "create_wanted_folders", unrepairable)
    return folder_result.rows.filter("is_new").select(*DOC_FOLDERS.columns)


def recopy_changed_files(
    state: StateStore, source: Source, destination: Destination, settings: RunSettings
) -> DataFrame:
    """Copy files renamed, moved or edited since their last copy to their current keys, and update their rows.

    Objects are written first, then live documents, and the manifest last, so a rerun after an interruption
    still detects unfinished work. Documents keep their account, folder and queue position.
    Files that no longer exist or fail to copy are reported and left unchanged. No objects are deleted.

    Returns:
        The outcome of each changed file, as returned by ``transfer_files``.
    """
    tree = steps.walk_listing(state, source.listing(settings.root_id), settings)
    drifted = find_drifted_files(tree, state[FILE_MANIFEST].filter("processed")).filter(
        "NOT missing"
    )
    changed = FILE_MANIFEST.conform(
        drifted.withColumns(
            {
                column: col(listing_column)
                for column, listing_column in _MANIFEST_FROM_LISTING_COLUMNS.items()
            }
        )
    )
    changed = materialize(changed, "changed-files")
    outcomes = materialize(
        steps.copy_files(state, source, destination, settings, changed), "file-outcomes"
    )
    content_types = outcomes.filter("outcome = 'copied'").selectExpr(
        "id", "detected_type AS content_type"
    )
    copied = changed.drop("content_type").join(content_types, "id")

    updated_metadata = build_lookup_table(
        copied,
        ["document_id"],
        staged=f"max(struct({', '.join(_REGISTRY_FROM_MANIFEST_COLUMNS.values())}))",
    )
    updates = {
        column: expr(
            f"if(staged IS NOT NULL AND deleted_at IS NULL, staged.{manifest_column}, {column})"
        )
        for column, manifest_column in _REGISTRY_FROM_MANIFEST_COLUMNS.items()
    }
    state.replace(
        DOC_REGISTRY,
        state[DOC_REGISTRY]
        .join(updated_metadata, "document_id", "left")
        .withColumns(updates),
    )
    state.replace(FILE_MANIFEST, upsert(state[FILE_MANIFEST], copied, "id"))
    steps.report_uncopied_files(state, outcomes, settings)
    return outcomes


def adopt_replaced_folders(state: StateStore) -> DataFrame:
    """Move the live subfolders and documents of each deleted folder to the live folder with the same path.

    The sync recreates deleted folders but never updates a foreign key that is already set. Returns each
    moved row's ``table_name`` and ``id``, with the ``moved_from`` and ``moved_to`` folder ids.
    """
    replacements = (
        find_folder_replacements(state[DOC_FOLDERS])
        .dropna()
        .toDF("moved_from", "moved_to")
    )
    replacements = materialize(replacements, "successors")

    def remap_foreign_key(table: Table, foreign_key: str) -> DataFrame:
        join_condition = expr(
            f"{foreign_key} = moved_from AND deleted_at IS NULL AND id != moved_to"
        )
        joined = state[table].join(replacements, join_condition, "left")
        state.replace(
            table, joined.withColumn(foreign_key, coalesce("moved_to", foreign_key))
        )
        return joined.select(
            lit(table.name).alias("table_name"), "id", "moved_from", "moved_to"
        ).dropna()

    return remap_foreign_key(DOC_FOLDERS, "parent_id").union(
        remap_foreign_key(DOC_REGISTRY, "folder_id")
    )
