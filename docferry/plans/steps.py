"""Sync pipeline steps. Each step reads the stored state, writes its changes and reports the result.

Steps are idempotent and can be run independently.
"""

from __future__ import annotations

import logging
from collections.abc import Callable
from dataclasses import dataclass, field
from datetime import datetime, timezone
from functools import partial

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, expr, lit

from docferry.operators import hierarchy, manifests, registry, store_folders, transfer
from docferry.operators.rows import prefilter_by_keys
from docferry.operators.walk import Tree, walk
from docferry.runtime import run_concurrently, materialize, observe_metrics
from docferry.schemas import (
    ACCOUNTS,
    DOC_FOLDERS,
    DOC_REGISTRY,
    FILE_MANIFEST,
    FOLDER_MANIFEST,
    REOPENED_FILES,
    RUN_ISSUES,
    SYNC_STATE,
    TRANSFER_CALLS,
    Table,
)
from docferry.settings import RunSettings
from docferry.sources.base import Listing, Source
from docferry.sources.destination import Destination
from docferry.sources.state import StateStore

log = logging.getLogger(__name__)

_REGISTRATION_METRICS = {"documents_registered": "count_if(is_new)"}
_FILING_METRICS = {
    "documents_filed": "count_if(outcome = 'filed')",
    "documents_unresolved": "count_if(outcome = 'unresolved')",
}
_MATCH_GROUP_METRICS = {
    "groups_matched": "count_if(matched)",
    "groups_changed": "count_if(changed)",
}
_ENQUEUE_METRICS = {"documents_enqueued": "count_if(newly_queued)"}


@dataclass(frozen=True)
class StepResult:
    """The output rows and metrics of a step.

    Attributes:
        rows: The processed rows in their updated state, including the status columns added by the operators.
        counts: The step's metrics, which are also logged.
        untouched: The remaining rows of the table, for steps that update one.
    """

    rows: DataFrame
    counts: dict[str, int] = field(default_factory=dict)
    untouched: DataFrame | None = None

    def __post_init__(self) -> None:
        for metric, value in self.counts.items():
            log.info("%s: %d", metric, value)

    def whole_table(self) -> DataFrame:
        """Return all rows of the updated table. Operator columns are null for untouched rows."""
        return self.rows.unionByName(self.untouched, allowMissingColumns=True)


def report_issues(
    state: StateStore, step_name: str, issues: DataFrame, run_at: datetime | None = None
) -> None:
    """Append rows with an ``item_id``, a ``cause`` and an optional ``path`` to the ``run_issues`` table."""
    audit_columns = {
        "run_at": lit(run_at or datetime.now(timezone.utc)),
        "step": lit(step_name),
    }
    issue_rows, counts = observe_metrics(
        issues.withColumns(audit_columns), issues="count(*)"
    )
    state.append(RUN_ISSUES, issue_rows)
    if counts.get["issues"]:
        log.warning(
            "%s: %d issues, listed in %s",
            step_name,
            counts.get["issues"],
            state.path(RUN_ISSUES),
        )


def report_uncopied_files(
    state: StateStore, outcomes: DataFrame, settings: RunSettings
) -> None:
    """Report each file that a transfer didn't copy, with its outcome and cause."""
    failures = outcomes.filter("cause IS NOT NULL").selectExpr(
        "document_id AS item_id",
        "object_key AS path",
        "concat(outcome, ', ', cause) AS cause",
    )
    report_issues(state, "transfer_files", failures, settings.run_at)


def walk_listing(state: StateStore, listing: Listing, settings: RunSettings) -> Tree:
    """Resolve the paths of a listing's items and report any listing errors."""
    if listing.issues is not None:
        report_issues(state, "list", listing.issues, settings.run_at)
    return walk(listing.items, settings.root_id, settings.prefix)


def stage_files(state: StateStore, tree: Tree, settings: RunSettings) -> StepResult:
    """Append the tree's new files to the file manifest as pending, and return them as the result rows.

    In a typical nightly run nearly all files are already staged, so only their ids are compared with the manifest.
    """
    new_ids, counts = _find_new_items(state, FILE_MANIFEST, tree.file_ids())
    new_files = tree.files(among=new_ids)
    if counts["new"]:
        _append_pending_rows(
            state, FILE_MANIFEST, manifests.file_records(new_files), settings
        )
    return StepResult(new_files, {"files_seen": counts["seen"]})


def stage_folders(state: StateStore, tree: Tree, settings: RunSettings) -> StepResult:
    """Append the tree's new folders to the folder manifest as pending, and return them as the result rows."""
    new_folders, counts = _find_new_items(state, FOLDER_MANIFEST, tree.folders)
    if counts["new"]:
        _append_pending_rows(
            state, FOLDER_MANIFEST, manifests.folder_records(new_folders), settings
        )
    return StepResult(new_folders, {"folders_seen": counts["seen"]})


def stage_tree(
    state: StateStore, tree: Tree, settings: RunSettings
) -> list[StepResult]:
    """Stage files and folders concurrently, and return the results in that order."""
    return run_concurrently(
        state.spark,
        *(
            partial(stage, state, tree, settings)
            for stage in (stage_files, stage_folders)
        ),
    )


def create_folders(
    state: StateStore, destination: Destination, settings: RunSettings
) -> DataFrame:
    """Create the pending folders in the store. They stay pending until ``mark_folders`` records the outcomes."""
    return store_folders.create_folders(
        manifests.filter_pending(state[FOLDER_MANIFEST]),
        destination,
        run_at=settings.run_at,
    )


def mark_folders(
    state: StateStore, outcomes: DataFrame, settings: RunSettings
) -> StepResult:
    """Record in the manifest which folders now exist, and report the failures."""
    updated_folders, counts = observe_metrics(
        manifests.apply_folder_outcomes(
            manifests.filter_pending(state[FOLDER_MANIFEST]), outcomes
        ),
        folders_pending="count(outcome)",
        folders_created="count_if(processed)",
        folder_errors="count(cause)",
    )
    outcomes = (
        state.replace_unfinished(FOLDER_MANIFEST, updated_folders)
        .filter("outcome IS NOT NULL")
        .select(*outcomes.columns)
    )
    if counts.get["folder_errors"]:
        failures = outcomes.filter("cause IS NOT NULL").selectExpr(
            "folder_id AS item_id", "folder_key AS path", "cause"
        )
        report_issues(state, "create_folders", failures, settings.run_at)
    return StepResult(outcomes, counts.get)


def copy_files(
    state: StateStore,
    source: Source,
    destination: Destination,
    settings: RunSettings,
    files: DataFrame | None = None,
) -> DataFrame:
    """Copy ``files`` (by default, all pending files) to the store and return the outcomes for ``mark_files``."""
    files = manifests.filter_pending(state[FILE_MANIFEST]) if files is None else files
    return transfer.transfer_files(
        files, source, destination, settings.formats, run_at=settings.run_at
    )


def mark_files(
    state: StateStore, outcomes: DataFrame, settings: RunSettings
) -> StepResult:
    """Record in the manifest which files were copied or no longer exist at the source, and report those not copied.

    A file reopened by a repair already has documents. If it is ``gone``, it stays pending and is reported as ``lost``.
    """
    if state.has_written(REOPENED_FILES):
        reopened = state[REOPENED_FILES].distinct().withColumn("reopened", lit(True))
        outcome = expr("if(reopened AND outcome = 'gone', 'lost', outcome)")
        outcomes = (
            outcomes.join(reopened, "id", "left")
            .withColumn("outcome", outcome)
            .drop("reopened")
        )
    outcomes, counts = observe_metrics(
        outcomes,
        files_pending="count(*)",
        files_copied="count_if(cause IS NULL)",
        file_errors="count(cause)",
    )
    outcomes = materialize(outcomes, "file-outcomes")
    pending_files = manifests.filter_pending(state[FILE_MANIFEST])
    state.replace_unfinished(
        FILE_MANIFEST, manifests.apply_file_outcomes(pending_files, outcomes)
    )
    if counts.get["file_errors"]:
        report_uncopied_files(state, outcomes, settings)
    return StepResult(outcomes, counts.get)


def build_hierarchy(
    state: StateStore, account_id: str | None = None, among: DataFrame | None = None
) -> StepResult:
    """Insert the missing folders of one or all accounts, and link every unlinked folder to its parent.

    If ``among`` is given, folders are only inserted for manifest rows with a matching ``id``.
    """
    staged = (
        state[FOLDER_MANIFEST]
        if among is None
        else state[FOLDER_MANIFEST].join(among, "id", "left_semi")
    )
    return add_folders(
        state,
        hierarchy.get_staged_paths(staged, state[ACCOUNTS], account_id),
        account_id,
    )


def add_folders(
    state: StateStore, paths: DataFrame, account_id: str | None = None
) -> StepResult:
    """Insert a folder for each distinct ``account_id`` and ``path`` without a live one, and set missing parent links."""
    existing_folders = state[DOC_FOLDERS]
    new_folders = hierarchy.build_missing_folders(paths, existing_folders)

    def link_folders(unlinked: DataFrame) -> DataFrame:
        return hierarchy.link_parents(
            _union_with_new_rows(unlinked, new_folders),
            existing_folders.unionByName(new_folders),
            account_id,
        )

    return _update_unfinished_rows(
        state,
        DOC_FOLDERS,
        hierarchy.lacks_parent(account_id),
        link_folders,
        parents_linked="count_if(linked)",
    )


def register_documents(state: StateStore, settings: RunSettings) -> StepResult:
    """Insert a document for each copied, unregistered file and each account that owns it."""
    new_documents, counts = observe_metrics(
        _build_new_documents(state, settings), documents_registered="count(*)"
    )
    return StepResult(state.append(DOC_REGISTRY, new_documents), counts.get)


def file_documents(
    state: StateStore, account_id: str | None = None, among: DataFrame | None = None
) -> StepResult:
    """Assign folders to the unfiled documents of one or all accounts, and report those whose folder is missing.

    If ``among`` is given, only documents with a matching ``id`` are processed.
    """

    def assign_folders(unfiled: DataFrame) -> DataFrame:
        candidates = (
            unfiled if among is None else unfiled.join(among, "id", "left_semi")
        )
        assignments = registry.file_documents(
            with_manifest_columns(state, candidates), state[DOC_FOLDERS], account_id
        )
        if among is None:
            return assignments
        return assignments.unionByName(
            unfiled.join(among, "id", "left_anti"), allowMissingColumns=True
        )

    result = _update_unfinished_rows(
        state,
        DOC_REGISTRY,
        registry.lacks_folder(account_id),
        assign_folders,
        **_FILING_METRICS,
    )
    _report_unresolved(state, result)
    return result


def propagate_groups(state: StateStore) -> StepResult:
    """Propagate each account's match group to its documents that have none."""

    def propagate(ungrouped: DataFrame) -> DataFrame:
        return registry.propagate_match_groups(ungrouped, state[ACCOUNTS])

    return _update_unfinished_rows(
        state,
        DOC_REGISTRY,
        registry.lacks_match_group(),
        propagate,
        **_MATCH_GROUP_METRICS,
    )


def enqueue_documents(state: StateStore, settings: RunSettings) -> StepResult:
    """Enqueue the new PDFs and images ingested by the sync."""

    def enqueue(ready_documents: DataFrame) -> DataFrame:
        return registry.enqueue(with_manifest_columns(state, ready_documents), settings)

    return _update_unfinished_rows(
        state, DOC_REGISTRY, registry.is_ready_to_enqueue(), enqueue, **_ENQUEUE_METRICS
    )


def catalogue_documents(state: StateStore, settings: RunSettings) -> StepResult:
    """Run registration, folder assignment, group propagation and enqueueing in order, with one registry write."""
    needs_manifest_columns = registry.lacks_folder() | registry.is_ready_to_enqueue()

    def apply_catalogue_steps(unfinished: DataFrame) -> DataFrame:
        documents = _union_with_new_rows(
            with_manifest_columns(state, unfinished.filter(needs_manifest_columns)),
            _build_new_documents(state, settings),
        )
        documents = registry.file_documents(documents, state[DOC_FOLDERS])
        # The remaining documents only need a match group, which their account may never be assigned.
        ungrouped = unfinished.filter(~needs_manifest_columns).selectExpr(
            "*", "false AS is_new", "'untouched' AS outcome"
        )
        documents = documents.unionByName(ungrouped, allowMissingColumns=True)
        return registry.enqueue(
            registry.propagate_match_groups(documents, state[ACCOUNTS]), settings
        )

    result = _update_unfinished_rows(
        state,
        DOC_REGISTRY,
        None,
        apply_catalogue_steps,
        **_REGISTRATION_METRICS,
        **_FILING_METRICS,
        **_MATCH_GROUP_METRICS,
        **_ENQUEUE_METRICS,
    )
    _report_unresolved(state, result, settings.run_at)
    return result


def record_calls(
    state: StateStore, destination: Destination, settings: RunSettings
) -> DataFrame:
    """Append this run's file copy and folder creation attempts to ``transfer_calls``, and return them."""
    calls = destination.calls().filter(col("run_at") == settings.run_at)
    state.append(TRANSFER_CALLS, calls)
    return calls


def record_checkpoint(state: StateStore, settings: RunSettings) -> StepResult:
    """Complete a run by saving its start time as the sync checkpoint."""
    return StepResult(
        state.replace(
            SYNC_STATE, manifests.set_checkpoint(state[SYNC_STATE], settings.run_at)
        )
    )


def with_manifest_columns(state: StateStore, documents: DataFrame) -> DataFrame:
    """Add manifest metadata to documents. Few are unfinished, so the manifest is prefiltered before aggregation."""
    return registry.with_staging_metadata(
        documents, prefilter_by_keys(state[FILE_MANIFEST], documents, "document_id")
    )


def _update_unfinished_rows(
    state: StateStore,
    table: Table,
    scope: Column | None,
    transform: Callable[[DataFrame], DataFrame],
    **metrics: str,
) -> StepResult:
    """Apply ``transform`` to the rows matching ``scope``, which must all be unfinished, and write them back.

    If ``scope`` is None, all unfinished rows are updated, which avoids a second scan for out-of-scope rows.
    """
    existing_rows = state[table]
    in_scope = expr(f"({table.unfinished}) IS TRUE") if scope is None else scope
    updated = transform(existing_rows.filter(in_scope))
    untouched = existing_rows.filter(~in_scope)
    unfinished = updated.withColumn("revised", lit(True))
    if scope is not None:
        unfinished = unfinished.unionByName(untouched.filter(table.unfinished), True)
    unfinished, counts = observe_metrics(unfinished, **metrics)
    written = state.replace_unfinished(table, unfinished)
    return StepResult(
        written.filter("revised").select(*updated.columns), counts.get, untouched
    )


def _find_new_items(
    state: StateStore, table: Table, items: DataFrame
) -> tuple[DataFrame, dict[str, int]]:
    """Return the items not yet in the manifest, with the ``seen`` and ``new`` item counts."""
    flagged = manifests.flag_new(items, state[table], table.source_key)
    flagged, counts = observe_metrics(flagged, seen="count(*)", new="count_if(is_new)")
    return materialize(flagged.filter("is_new").drop("is_new"), "new-items"), counts.get


def _append_pending_rows(
    state: StateStore, table: Table, records: DataFrame, settings: RunSettings
) -> None:
    state.append(
        table,
        manifests.build_pending_rows(
            records, state[table], table.source_key, settings.run_at
        ),
    )


def _union_with_new_rows(existing_rows: DataFrame, new_rows: DataFrame) -> DataFrame:
    return existing_rows.withColumn("is_new", lit(False)).unionByName(
        new_rows.withColumn("is_new", lit(True))
    )


def _build_new_documents(state: StateStore, settings: RunSettings) -> DataFrame:
    files = materialize(
        registry.find_unregistered_files(state[FILE_MANIFEST], state[DOC_REGISTRY]),
        "unregistered",
    )
    return registry.new_documents(files, state[ACCOUNTS], settings)


def _report_unresolved(
    state: StateStore, result: StepResult, run_at: datetime | None = None
) -> None:
    if result.counts["documents_unresolved"]:
        unresolved = result.rows.filter("outcome = 'unresolved'").selectExpr(
            "id AS item_id",
            "wanted_path AS path",
            "'the account has no live folder with this path' AS cause",
        )
        report_issues(state, "file_documents", unresolved, run_at)
