"""Operators for each account's folder tree in the application, stored as both paths and parent pointers."""

from __future__ import annotations

import itertools

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import coalesce, col, expr, when

from docferry.functions.ids import derived_uuid
from docferry.functions.paths import leaf_name, parent_path, relative_path
from docferry.operators.chains import ancestors
from docferry.operators.prefixes import join_folders_to_accounts
from docferry.operators.rows import (
    in_account,
    left_join_salting_nulls,
    live,
    build_lookup_table,
    prefilter_by_keys,
)
from docferry.runtime import materialize, observe_metrics
from docferry.schemas import DOC_FOLDERS


def find_live_folders(df: DataFrame, doc_folders: DataFrame) -> DataFrame:
    """Add ``found_id``: the id of the live folder matching the row's ``account_id`` and ``wanted_path``, or null.

    If several folders match, the smallest id is used.
    """
    folders = build_lookup_table(
        live(doc_folders), ["account_id", "path"], found_id="min(id)"
    )
    return left_join_salting_nulls(
        df,
        folders.withColumnRenamed("path", "wanted_path"),
        "wanted_path",
        "account_id",
    )


def find_folder_replacements(doc_folders: DataFrame) -> DataFrame:
    """Map each deleted folder's ``deleted_id`` to the ``replacement_id`` of the live folder at its path, or null."""
    deleted = doc_folders.filter("deleted_at IS NOT NULL").selectExpr(
        "id", "account_id", "path AS wanted_path"
    )
    return find_live_folders(deleted, doc_folders).selectExpr(
        "id AS deleted_id", "found_id AS replacement_id"
    )


def get_account_paths(folder_manifest: DataFrame, accounts: DataFrame) -> DataFrame:
    """Return staged folders, pending or not, with each owning ``account_id`` and their ``path`` in that account."""
    customer_subfolders = folder_manifest.withColumn(
        "path", relative_path("folder_path")
    ).filter("path != ''")
    return join_folders_to_accounts(customer_subfolders, accounts)


def get_staged_paths(
    folder_manifest: DataFrame, accounts: DataFrame, account_id: str | None = None
) -> DataFrame:
    """Return the distinct (``account_id``, ``path``) pairs the manifest requires, optionally for one account."""
    if account_id is not None:
        accounts = accounts.filter(col("id") == account_id)
    staged = folder_manifest.select("folder_path").distinct()
    return get_account_paths(staged, accounts).select("account_id", "path").distinct()


def filter_without_live_folder(paths: DataFrame, doc_folders: DataFrame) -> DataFrame:
    """Return rows whose ``account_id`` has no live folder at their ``path``. Soft-deleted folders are ignored."""
    return paths.join(
        live(doc_folders).select("account_id", "path").distinct(),
        ["account_id", "path"],
        "left_anti",
    )


def build_missing_folders(paths: DataFrame, doc_folders: DataFrame) -> DataFrame:
    """Build and materialize unlinked folder rows for paths with no live folder. ``paths`` must be distinct.

    Ids are derived deterministically from the account and path. If one collides with a folder that was
    since deleted or renamed, the path's next id is tried.
    """
    existing_ids = doc_folders.selectExpr("id", "true AS taken")
    pending = filter_without_live_folder(paths, doc_folders)
    new_folders = DOC_FOLDERS.empty(paths.sparkSession)
    for attempt in itertools.count():
        new_id = derived_uuid(f"folder {attempt}", "account_id", "path")
        candidates = pending.select("account_id", "path", new_id.alias("id"))
        candidates, metrics = observe_metrics(
            candidates.join(existing_ids, "id", "left"), taken="count(taken)"
        )
        candidates = materialize(candidates, "new-folders")
        new_folders = new_folders.union(
            DOC_FOLDERS.conform(
                candidates.filter("taken IS NULL").withColumn("name", leaf_name("path"))
            )
        )
        if not metrics.get["taken"]:
            return new_folders
        pending = candidates.filter("taken")


def lacks_parent(account_id: str | None = None) -> Column:
    """Return a predicate for live, nested folders with no ``parent_id``, optionally limited to one account."""
    return expr(
        "deleted_at IS NULL AND parent_id IS NULL AND contains(path, '/')"
    ) & in_account(account_id)


def link_parents(
    folders: DataFrame, parents: DataFrame, account_id: str | None = None
) -> DataFrame:
    """Fill missing ``parent_id`` values from the live row of ``parents`` one level up, and add a ``linked`` flag.

    Missing ancestors are not created; their children stay unlinked until a later run.
    """
    keyed = folders.withColumn(
        "wanted_path", when(lacks_parent(account_id), parent_path("path"))
    )
    parents = prefilter_by_keys(
        parents,
        keyed.selectExpr("account_id", "wanted_path AS path"),
        "account_id",
        "path",
    )
    return (
        find_live_folders(keyed, parents.filter(in_account(account_id)))
        .withColumns(
            {
                "parent_id": coalesce("parent_id", "found_id"),
                "linked": col("found_id").isNotNull(),
            }
        )
        .select(*folders.columns, "linked")
    )


def build_ancestor_table(doc_folders: DataFrame) -> DataFrame:
    """Build the closure table of (folder, ancestor) pairs, used for breadcrumbs and subtree searches."""
    paths = doc_folders.selectExpr("id AS ancestor_id", "path AS ancestor_path")
    pairs = ancestors(doc_folders).join(paths, "ancestor_id")
    return pairs.selectExpr(
        "id AS folder_id", "ancestor_id", "distance", "ancestor_path"
    )


def remove_account_folders(doc_folders: DataFrame, account_id: str) -> DataFrame:
    """Drop all of one account's folders, including soft-deleted ones."""
    return doc_folders.filter(col("account_id") != account_id)
