"""Aggregation and join helpers that are robust to data skew."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bit_or,
    broadcast,
    coalesce,
    col,
    expr,
    lit,
    struct,
    xxhash64,
)

from docferry.functions.expressions import aliased_columns

# Maximum number of 64-bit words in a Bloom filter. Caps the broadcast size regardless of the number of keys.
_FILTER_WORDS = 1 << 19


def live(df: DataFrame) -> DataFrame:
    """Filter out soft-deleted rows."""
    return df.filter("deleted_at IS NULL")


def in_account(account_id: str | None) -> Column:
    """Return a predicate for rows of the given account, or for all rows if none is given. Never null."""
    return lit(True) if account_id is None else col("account_id").eqNullSafe(account_id)


def build_sort_key(order_by: Sequence[str], tiebreakers: Sequence[str] = ()) -> Column:
    """Build a struct of the given columns that sorts by ``order_by`` with nulls last, then by ``tiebreakers``."""
    fields = [f"`{column}` IS NULL AS `no_{column}`, `{column}`" for column in order_by]
    return expr(
        f"struct({', '.join(fields + [f'`{column}`' for column in tiebreakers])})"
    )


def first_row_per_key(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[str]
) -> DataFrame:
    """Deduplicate by ``keys``, keeping the first row by ``order_by`` with nulls last.

    Partial aggregation reduces each key to one row per task before the shuffle.
    """
    other_columns = [
        column for column in df.columns if column not in {*keys, *order_by}
    ]
    first_rows = df.groupBy(*keys).agg(
        F.min(build_sort_key(order_by, other_columns)).alias("kept")
    )
    return first_rows.selectExpr(
        *(
            f"`{column}`" if column in keys else f"kept.`{column}`"
            for column in df.columns
        )
    )


def build_lookup_table(
    df: DataFrame, keys: Sequence[str], **aggregates: str
) -> DataFrame:
    """Return one row per key, with optional SQL aggregates, for joining to a table that may have skewed keys.

    Adaptive query execution splits a skewed key only if both sides read directly from the join's own
    shuffles. Grouping by a struct stops Spark from reusing the aggregation's partitioning instead.
    """
    key = struct(*keys).alias("lookup_key")
    grouped = (
        df.groupBy(key).agg(*aliased_columns(aggregates))
        if aggregates
        else df.select(key).distinct()
    )
    return grouped.select("lookup_key.*", *aggregates)


def left_join_salting_nulls(
    df: DataFrame, lookup: DataFrame, key: str, *extra_keys: str
) -> DataFrame:
    """Left join on a string ``key`` that is often null, salting the nulls to avoid skew.

    Rows with a null key are shuffled by a hash of the row and still never match.
    """
    salted_key = coalesce(key, xxhash64(*df.columns).cast("string"))
    left = df.withColumns({"join_key": salted_key, "key_is_set": col(key).isNotNull()})
    right = lookup.withColumnsRenamed(
        {column: f"offered_{column}" for column in (key, *extra_keys)}
    )
    conditions = [
        f"join_key = offered_{key}",
        "key_is_set",
        *(f"{column} = offered_{column}" for column in extra_keys),
    ]
    value_columns = [
        column for column in lookup.columns if column not in (key, *extra_keys)
    ]
    return left.join(right, expr(" AND ".join(conditions)), "left").select(
        *df.columns, *value_columns
    )


def screen(df: DataFrame, lookup: DataFrame, *keys: str) -> tuple[DataFrame, DataFrame]:
    """Split ``df``, without shuffling it, into rows whose keys may be in ``lookup`` and rows whose keys are not.

    Uses a Bloom filter, so the first result may contain false positives and needs an exact match downstream.
    The key columns must have the same types in both tables.
    """
    key_hash = f"xxhash64({', '.join(f'`{key}`' for key in keys)})"
    word_index = expr(f"pmod(shiftright({key_hash}, 18), {_FILTER_WORDS})")
    bitmask = expr(
        " | ".join(
            f"shiftleft(1L, int(shiftright({key_hash}, {shift}) & 63))"
            for shift in (0, 6, 12)
        )
    )
    bloom_filter = lookup.groupBy(word_index.alias("filter_word")).agg(
        bit_or(bitmask).alias("filter_bits")
    )
    probed = df.join(broadcast(bloom_filter), word_index == col("filter_word"), "left")
    might_match = col("filter_bits").bitwiseAND(bitmask).eqNullSafe(bitmask)
    return probed.filter(might_match).select(*df.columns), probed.filter(
        ~might_match
    ).select(*df.columns)


def prefilter_by_keys(df: DataFrame, lookup: DataFrame, *keys: str) -> DataFrame:
    """Return the possible matches from ``screen``, to shuffle less of a large table joined to a small ``lookup``."""
    return screen(df, lookup, *keys)[0]


def upsert(target: DataFrame, updates: DataFrame, key: str) -> DataFrame:
    """Merge ``updates`` into ``target``, replacing rows with a matching key and inserting the rest."""
    return (
        target.join(updates.select(key), key, "left_anti")
        .unionByName(updates)
        .select(*target.columns)
    )


def compare_rows(after: DataFrame, before: DataFrame, key: str = "id") -> DataFrame:
    """Compare two versions of a table, adding ``prior_id`` (null if new) and ``changed`` to each row of ``after``."""
    prior = before.select(
        col(key).alias("prior_id"), struct(*before.columns).alias("prior")
    )
    joined = after.join(prior, col(key) == col("prior_id"), "left")
    return joined.withColumn(
        "changed", ~struct(*before.columns).eqNullSafe(col("prior"))
    ).drop("prior")


def diff_rows(before: DataFrame, after: DataFrame, key: str) -> DataFrame:
    """Return the rows that differ between two versions of a table.

    Each row has its ``change`` type (``insert``, ``update`` or ``delete``), its new values, and its previous
    values in columns prefixed with ``old_``.
    """
    value_columns = [column for column in after.columns if column != key]
    old, new = (
        df.select(key, struct(*value_columns).alias(name))
        for name, df in (("old", before), ("new", after))
    )
    return (
        old.join(new, key, "full")
        .filter("NOT old <=> new")
        .selectExpr(
            f"`{key}`",
            "CASE WHEN old IS NULL THEN 'insert' WHEN new IS NULL THEN 'delete' ELSE 'update' END AS change",
            "new.*",
            *(f"old.`{column}` AS `old_{column}`" for column in value_columns),
        )
    )
