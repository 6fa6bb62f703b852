"""Path prefix joins, implemented as equi-joins to avoid nested loop joins."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, collect_set, expr, inline, length, split, struct

from docferry.functions.paths import leaf_name, slash_count, add_trailing_slash
from docferry.operators.rows import build_lookup_table, prefilter_by_keys


def explode_candidate_prefixes(
    df: DataFrame, path: Column | str, prefixes: DataFrame, prefix_column: str
) -> DataFrame:
    """Emit one row per prefix of ``path`` that could be in ``prefixes``, with the candidate in ``prefix_column``.

    A prefix's shape is its slash count and the length of its last segment. Regardless of the number of
    prefixes, there are few distinct shapes: at most the maximum depth times the maximum name length.
    Each path is truncated to the shapes that occur in ``prefixes``.

    Short candidates are hot keys shared by most rows. To compute totals by prefix, aggregate the
    candidates before joining.
    """
    shape = struct(
        slash_count(prefix_column).alias("slashes"),
        length(leaf_name(prefix_column)).alias("tail"),
    )
    shapes = (
        prefixes.filter(col(prefix_column).isNotNull()).agg(collect_set(shape)).scalar()
    )
    candidate = expr(
        "concat_ws('/', slice(segments, 1, slashes), left(get(segments, slashes), tail))"
    )
    return (
        df.withColumns({"shapes": shapes, "segments": split(path, "/")})
        .select(*df.columns, "segments", inline("shapes"))
        .filter("length(get(segments, slashes)) >= tail")
        .select(*df.columns, candidate.alias(prefix_column))
    )


def prefix_join(
    df: DataFrame, path: Column | str, prefixes: DataFrame, prefix_column: str
) -> DataFrame:
    """Join each row to every row of ``prefixes`` whose ``prefix_column`` is a literal prefix of ``path``.

    A prefix may end mid-segment. An empty prefix matches every path, and a null prefix matches none.
    """
    return prefilter_by_keys(
        explode_candidate_prefixes(df, path, prefixes, prefix_column),
        prefixes,
        prefix_column,
    ).join(prefixes, prefix_column)


def get_account_roots(accounts: DataFrame) -> DataFrame:
    return accounts.selectExpr("id AS account_id", "root_path")


def get_distinct_roots(accounts: DataFrame) -> DataFrame:
    """Return the distinct ``root_path`` values, to avoid repeating work for accounts that share a root."""
    return build_lookup_table(accounts.filter("root_path IS NOT NULL"), ["root_path"])


def match_roots(folders: DataFrame, roots: DataFrame) -> DataFrame:
    """Join rows representing the files in a ``folder_path`` to each ``root_path`` that owns those files.

    A trailing slash is added to the path first, so that a root also owns the files directly in it.
    """
    return prefix_join(folders, add_trailing_slash("folder_path"), roots, "root_path")


def sum_by_root(
    folders: DataFrame,
    accounts: DataFrame,
    sum_columns: Sequence[str],
    by: Sequence[str] = (),
) -> DataFrame:
    """Sum per-folder counts, grouped by each ``root_path`` that owns the ``folder_path`` and any ``by`` columns."""
    candidates = explode_candidate_prefixes(
        folders, add_trailing_slash("folder_path"), accounts, "root_path"
    )
    totals = candidates.groupBy("root_path", *by).agg(
        *(F.sum(column).alias(column) for column in sum_columns)
    )
    return totals.join(
        accounts.select("root_path").distinct(), "root_path", "left_semi"
    )


def join_files_to_accounts(
    files: DataFrame, accounts: DataFrame, how: str = "inner"
) -> DataFrame:
    """Join files to every owning ``account_id``. Prefixes are matched once per folder rather than per file."""
    owners = match_roots(
        files.select("folder_path").distinct(), get_account_roots(accounts)
    )
    return files.join(owners.drop("root_path"), "folder_path", how)


def join_folders_to_accounts(folders: DataFrame, accounts: DataFrame) -> DataFrame:
    """Join folders to every owning account. A root with a trailing slash doesn't match the root folder itself."""
    return prefix_join(folders, "folder_path", get_account_roots(accounts), "root_path")
