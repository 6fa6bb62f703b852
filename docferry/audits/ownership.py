"""Checks that root paths route each file to the correct account."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import bool_or, count, expr, levenshtein, lit

from docferry.functions.paths import (
    lower_ascii,
    slash_count,
    top_folder,
    strip_trailing_slashes,
)
from docferry.operators.chains import connected_components
from docferry.operators.prefixes import (
    get_account_roots,
    get_distinct_roots,
    join_files_to_accounts,
    match_roots,
    prefix_join,
    sum_by_root,
)
from docferry.operators.rows import live, build_lookup_table
from docferry.runtime import materialize


def find_file_owners(file_manifest: DataFrame, accounts: DataFrame) -> DataFrame:
    """Return one row per file and owning account, with the owner count and a flag for the longest root match."""
    roots = build_lookup_table(
        accounts, ["root_path"], accounts="count(*)", first_account="min(id)"
    )
    matched = materialize(
        match_roots(file_manifest.select("folder_path").distinct(), roots), "path-roots"
    )
    summary = matched.groupBy("folder_path").agg(
        expr("int(sum(accounts)) AS matches"),
        expr("min_by(first_account, -length(root_path)) AS closest_account"),
    )
    owners = matched.join(summary, "folder_path").join(
        get_account_roots(accounts), "root_path"
    )
    return file_manifest.join(owners, "folder_path").selectExpr(
        "document_id",
        "account_id",
        "matches",
        "account_id = closest_account AS most_specific",
    )


def summarize_unowned_files(file_manifest: DataFrame, accounts: DataFrame) -> DataFrame:
    """Aggregate files with no owning account by customer folder. These files are copied but never registered."""
    folder_stats = file_manifest.groupBy("folder_path").agg(
        expr("count(*) AS files"),
        expr("count_if(processed) AS copied_files"),
        expr("sum(coalesce(size_bytes, 0)) AS total_bytes"),
        expr("min(exported_at) AS first_staged_at"),
    )
    owned_paths = match_roots(
        folder_stats.select("folder_path"), get_distinct_roots(accounts)
    )
    sums = (
        F.sum(column).alias(column)
        for column in ("files", "copied_files", "total_bytes")
    )
    return (
        folder_stats.join(owned_paths, "folder_path", "left_anti")
        .groupBy(top_folder("folder_path").alias("top_folder"))
        .agg(*sums, F.min("first_staged_at").alias("first_staged_at"))
    )


def find_overlapping_roots(accounts: DataFrame, file_manifest: DataFrame) -> DataFrame:
    """Return account pairs where the outer account's root matches all of the inner account's files.

    Matching and counting run on distinct roots; accounts are only joined afterwards to attach their ids.
    """
    roots = get_distinct_roots(accounts)
    files_per_folder = file_manifest.groupBy("folder_path").agg(
        count("*").alias("shared_files")
    )
    files_per_root = sum_by_root(files_per_folder, accounts, ["shared_files"])
    inner_roots = (
        roots.join(files_per_root, "root_path", "left")
        .fillna(0)
        .withColumnRenamed("root_path", "inner_root")
    )
    pairs = prefix_join(
        inner_roots,
        "inner_root",
        roots.selectExpr("root_path AS outer_root"),
        "outer_root",
    )
    relation_expr = """
        CASE WHEN outer_root = inner_root THEN 'equal'
             WHEN right(outer_root, 1) IN ('', '/') OR startswith(inner_root, outer_root || '/') THEN 'nested'
             ELSE 'partial_name' END
    """
    return (
        pairs.join(
            accounts.selectExpr("id AS outer_account_id", "root_path AS outer_root"),
            "outer_root",
        )
        .join(
            accounts.selectExpr("id AS inner_account_id", "root_path AS inner_root"),
            "inner_root",
        )
        .filter("outer_root != inner_root OR outer_account_id < inner_account_id")
        .selectExpr(
            "outer_account_id",
            "inner_account_id",
            f"{relation_expr} AS relation",
            "shared_files",
        )
    )


def find_near_miss_roots(accounts: DataFrame, folder_manifest: DataFrame) -> DataFrame:
    """For each unmatched root, find the customer folders within edit distance 1, ignoring case.

    Two strings are within one edit if and only if they are equal after a wildcard replaces at most one
    character of each at the same position. Using these wildcard patterns as the join key finds every such
    pair with no false positives other than hash collisions, regardless of how many names are similar.
    """
    path_counts = folder_manifest.groupBy("folder_path").count()
    unmatched_roots = get_distinct_roots(accounts).join(
        sum_by_root(path_counts, accounts, ["count"]), "root_path", "left_anti"
    )
    normalized_roots = unmatched_roots.withColumn(
        "wanted", lower_ascii(strip_trailing_slashes("root_path"))
    )
    candidates = path_counts.filter(slash_count("folder_path") == 1).withColumn(
        "offered", lower_ascii("folder_path")
    )
    near_matches = (
        _explode_wildcard_hashes(normalized_roots, "wanted")
        .join(_explode_wildcard_hashes(candidates, "offered"), "blanked")
        .select(
            "root_path",
            "folder_path",
            levenshtein("wanted", "offered").alias("distance"),
        )
        .filter("distance <= 1")
        .distinct()
    )
    return near_matches.join(get_account_roots(accounts), "root_path").select(
        "account_id", "folder_path", "root_path", "distance"
    )


def find_misrouted_files(
    file_manifest: DataFrame, accounts: DataFrame, doc_registry: DataFrame
) -> DataFrame:
    """Find files that are registered to a non-owner (``unexpected``) or will never reach an owner (``blocked``).

    Registration skips files already registered to any account, so an owner added later is blocked.
    """
    owners = (
        join_files_to_accounts(
            file_manifest.select("document_id", "folder_path"), accounts
        )
        .join(doc_registry.select("document_id").distinct(), "document_id", "left_semi")
        .withColumn("owns", lit(True))
    )
    registrations = doc_registry.filter(
        "account_id IS NOT NULL AND document_id IS NOT NULL"
    )
    registered_files = registrations.join(file_manifest, "document_id").selectExpr(
        "document_id", "account_id", "folder_path", "deleted_at IS NULL AS holds_live"
    )
    return (
        owners.unionByName(registered_files, allowMissingColumns=True)
        .groupBy("document_id", "account_id", "folder_path")
        .agg(bool_or("owns").alias("owns"), bool_or("holds_live").alias("holds_live"))
        .filter("if(owns, holds_live IS NULL, holds_live)")
        .selectExpr(
            "document_id",
            "account_id",
            "if(owns, 'blocked', 'unexpected') AS finding",
            "folder_path",
        )
    )


def group_accounts_by_shared_documents(doc_registry: DataFrame) -> DataFrame:
    """Group accounts that share documents, directly or transitively.

    Each document adds an edge from each of its accounts to the one with the smallest id, which yields
    the same connected components as adding all pairwise edges.
    """
    registrations = (
        live(doc_registry).select("document_id", "account_id").dropna().distinct()
    )
    hubs = build_lookup_table(
        registrations, ["document_id"], hub="min(account_id)", holders="count(*)"
    ).filter("holders > 1")
    edges = materialize(
        registrations.join(hubs, "document_id").groupBy("account_id", "hub").count(),
        "links",
    )
    components = connected_components(edges.selectExpr("account_id AS a", "hub AS b"))
    components = components.selectExpr("id AS account_id", "component AS group_id")
    return (
        edges.groupBy("account_id")
        .agg(F.sum("count").alias("shared_documents"))
        .join(components, "account_id")
        .join(
            build_lookup_table(components, ["group_id"], group_size="count(*)"),
            "group_id",
        )
        .select("account_id", "group_id", "group_size", "shared_documents")
    )


def _explode_wildcard_hashes(df: DataFrame, text_col: str) -> DataFrame:
    """Explode to one row per character and insertion point, hashing the surrounding prefix and suffix as ``blanked``."""
    positions = df.withColumn(
        "place", expr(f"explode(sequence(0, 2 * length({text_col})))")
    )
    hash_expr = f"xxhash64(left({text_col}, int(place / 2)), substring({text_col}, int((place + 1) / 2) + 1))"
    return positions.withColumn("blanked", expr(hash_expr)).drop("place")
