"""Resolve a source listing into a tree with full paths.

The source can change while it is being listed, so a listing may not be a valid tree: an item can
appear under several parents, a parent can be missing, and folders can form a cycle. Entries are
deduplicated per item by minimum depth, with ties broken by the smallest path.

Nearly all folders have one parent, and chains of these are collapsed by pointer jumping. Only
multi-parent folders (forks) need iterative parent resolution. Files, which make up most of the
listing, are joined once at the end.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql.functions import array, coalesce, col, concat, expr, lit

from docferry.operators.chains import follow_parent_chains
from docferry.operators.rows import (
    first_row_per_key,
    build_lookup_table,
    prefilter_by_keys,
    screen,
)
from docferry.runtime import materialize, observe_metrics
from docferry.settings import PATH_PREFIX, ROOT_ID

_METADATA_COLUMNS = ("size", "content_type", "modified_at")
_LISTING_ENTRY_COLUMNS = ("item_id", "parent_id", "name", *_METADATA_COLUMNS)


@dataclass(frozen=True)
class Tree:
    """Deduplicated listing entries that are reachable from the root, with ``path`` and ``depth``.

    Folders are materialized. Files are resolved on demand, because most callers need only a few.
    """

    folders: DataFrame
    file_sightings: DataFrame
    root_id: str
    prefix: str

    def files(self, among: DataFrame | None = None) -> DataFrame:
        """Return all files, or those whose ``item_id`` is in ``among``. ``path`` is the parent folder's path."""
        if among is not None:
            return self._chosen(
                prefilter_by_keys(self.file_sightings, among, "item_id").join(
                    among, "item_id", "left_semi"
                )
            )
        # Files listed only once skip deduplication, which avoids shuffling them again with their paths.
        duplicate_ids = (
            self.file_sightings.groupBy("item_id").count().filter("count > 1")
        )
        duplicate_entries, unique_entries = screen(
            self.file_sightings, duplicate_ids, "item_id"
        )
        return self._chosen(duplicate_entries).union(self._reached(unique_entries))

    def file_ids(self) -> DataFrame:
        """Return the ``item_id`` of each file without shuffling names or paths."""
        return self._reached(self.file_sightings).select("item_id").distinct()

    def items(self) -> DataFrame:
        """Return the union of folders and files, distinguished by a ``type`` column."""
        files = self.files()
        folders = self.folders.selectExpr("'folder' AS type", *files.columns)
        return folders.union(files.selectExpr("'file' AS type", "*"))

    def _chosen(self, entries: DataFrame) -> DataFrame:
        return first_row_per_key(
            self._reached(entries),
            ["item_id"],
            ["depth", "path", "name", "parent_id", *_METADATA_COLUMNS],
        )

    def _reached(self, entries: DataFrame) -> DataFrame:
        parents = self.folders.selectExpr("item_id AS parent_id", "path", "depth")
        location_columns = [
            coalesce("path", lit(self.prefix)).alias("path"),
            expr("coalesce(depth, 0) + 1 AS depth"),
        ]
        return (
            entries.join(parents, "parent_id", "left")
            .filter(col("depth").isNotNull() | (col("parent_id") == self.root_id))
            .select(*_LISTING_ENTRY_COLUMNS, *location_columns)
        )


@dataclass(frozen=True)
class FolderGraph:
    """The folder graph of a listing, including unreachable folders.

    Attributes:
        chains: One row per folder and parent, traversed up to the root, a multi-parent folder or a missing folder.
        reached: One row per folder reachable from the root, with hop counts and paths relative to the root.
    """

    chains: DataFrame
    reached: DataFrame


def walk(
    listing: DataFrame,
    root_id: str = ROOT_ID,
    prefix: str = PATH_PREFIX,
    lineage: bool = False,
) -> Tree:
    """Resolve the path of every file and folder under ``root_id``. Paths start with ``prefix``.

    If ``lineage`` is set, each folder also gets the folder ids from its top-level ancestor down to itself.
    """
    path = concat(lit(prefix), "trail") if prefix else expr("substring(trail, 2)")
    reachable = build_folder_graph(
        listing, root_id, lineage
    ).reached.withColumnsRenamed({"id": "item_id", "hops": "depth"})
    folders = reachable.select(
        *_LISTING_ENTRY_COLUMNS,
        path.alias("path"),
        "depth",
        *(["lineage"] if lineage else []),
    )
    return Tree(
        materialize(folders, "folders"),
        listing.filter("type = 'file'"),
        root_id,
        prefix,
    )


def build_folder_graph(
    listing: DataFrame, root_id: str = ROOT_ID, lineage: bool = False
) -> FolderGraph:
    """Find the folders reachable from ``root_id``, and where the parent chains of the others end."""
    folder_entries = (
        listing.filter("type = 'folder'")
        .filter(col("item_id") != root_id)
        .select(*_LISTING_ENTRY_COLUMNS)
    )
    multi_parent_ids = build_lookup_table(
        folder_entries, ["item_id"], forked="min(parent_id) != max(parent_id)"
    ).filter("forked")
    edges = first_row_per_key(
        folder_entries, ["item_id", "parent_id"], ["name", *_METADATA_COLUMNS]
    )
    edges = edges.join(multi_parent_ids, "item_id", "left").fillna(False, "forked")
    edges, metrics = observe_metrics(
        edges.withColumnRenamed("item_id", "id"), forks="count_if(forked)"
    )

    path_segments = {
        "trail": expr("concat('/', name)"),
        **({"lineage": array("id")} if lineage else {}),
    }
    path_columns = list(path_segments)
    chains = follow_parent_chains(
        materialize(edges, "edges").withColumns(path_segments),
        path_columns,
        passable="NOT forked",
    )
    acyclic_chains = chains.filter("NOT endless")
    if not metrics.get["forks"]:
        return FolderGraph(chains, acyclic_chains.filter(col("top") == root_id))
    resolved_forks = _resolve_multi_parent_folders(
        acyclic_chains.filter("forked"), root_id, path_columns
    )
    return FolderGraph(
        chains,
        _resolve_root_paths(
            acyclic_chains.filter("NOT forked"), resolved_forks, root_id, path_columns
        ).unionByName(resolved_forks),
    )


def _resolve_multi_parent_folders(
    candidates: DataFrame, root_id: str, path_columns: Sequence[str]
) -> DataFrame:
    """Select one parent per fork. Each selection can improve descendant paths, so iterate until convergence."""
    order_by = ["hops", "trail", "name", "parent_id"]
    location_expr = f"struct(hops, parent_id, {', '.join(path_columns)})"
    resolved_forks = first_row_per_key(
        candidates.filter(col("top") == root_id), ["id"], order_by
    )
    while True:
        best_paths = first_row_per_key(
            _resolve_root_paths(candidates, resolved_forks, root_id, path_columns),
            ["id"],
            order_by,
        )
        with_previous = best_paths.join(
            resolved_forks.selectExpr("id", f"{location_expr} AS earlier"), "id", "left"
        )
        with_previous, metrics = observe_metrics(
            with_previous, moved=f"count_if(NOT earlier <=> {location_expr})"
        )
        resolved_forks = materialize(with_previous.drop("earlier"), "forks")
        if not metrics.get["moved"]:
            return resolved_forks


def _resolve_root_paths(
    chains: DataFrame,
    resolved_forks: DataFrame,
    root_id: str,
    path_columns: Sequence[str],
) -> DataFrame:
    """Return the chains that end at the root or at a resolved fork, extending the latter to the root."""
    fork_paths = resolved_forks.selectExpr(
        "id AS top",
        *(f"{column} AS fork_{column}" for column in ("hops", *path_columns)),
    )
    extended_columns = {
        "hops": expr("fork_hops + hops"),
        **{column: concat(f"fork_{column}", column) for column in path_columns},
    }
    fork_descendants = (
        chains.filter(col("top") != root_id)
        .join(fork_paths, "top")
        .withColumns(extended_columns)
    )
    return chains.filter(col("top") == root_id).unionByName(
        fork_descendants.select(*chains.columns)
    )
