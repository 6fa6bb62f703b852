"""Data volume reports: file and byte totals by account and type, day and source folder, plus table profiles."""

from __future__ import annotations

from collections.abc import Mapping
from functools import reduce

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    date_sub,
    explode,
    expr,
    lead,
    lit,
    sequence,
)

from docferry.functions.times import to_utc_date
from docferry.operators.rows import live
from docferry.operators.walk import Tree
from docferry.schemas import Table


def compute_storage_totals(doc_registry: DataFrame) -> DataFrame:
    """Total non-deleted documents and bytes by account and type. Subtotals come from cubing pre-aggregated rows."""
    base_totals = (
        live(doc_registry)
        .groupBy("account_id", "file_type")
        .agg(
            expr("count(*) AS documents"),
            expr("sum(coalesce(file_size_bytes, 0)) AS total_bytes"),
            expr("count_if(file_size_bytes IS NULL) AS unknown_sizes"),
        )
    )
    measures = ["documents", "total_bytes", "unknown_sizes"]
    level = expr(
        "array('account_type', 'account', 'type', 'total')[int(grouping_id())] AS level"
    )
    totals = base_totals.cube("account_id", "file_type").agg(
        level, *(F.sum(name).alias(name) for name in measures)
    )
    return totals.select("level", "account_id", "file_type", *measures)


def compute_daily_totals(file_manifest: DataFrame) -> DataFrame:
    """Total the files staged on each UTC day from the first to the last, filling missing days with zeros.

    ``late_files`` were last modified over a day before they were staged: a sync that filtered by
    modification time would have missed them.
    """
    totals = file_manifest.groupBy(to_utc_date("exported_at").alias("staged_on")).agg(
        expr("count(*) AS files"),
        expr("sum(coalesce(size_bytes, 0)) AS total_bytes"),
        expr("count_if(NOT processed) AS still_pending"),
        expr(
            "count_if(unix_micros(exported_at) - unix_micros(modified_at) > 24L * 3600 * 1000000) AS late_files"
        ),
    )
    # The unpartitioned window has only one row per day. Each row is exploded to fill the date gap after it.
    gap_end = coalesce(
        date_sub(lead("staged_on").over(Window.orderBy("staged_on")), 1), "staged_on"
    )
    days = totals.withColumn("until", gap_end).withColumn(
        "day", explode(sequence("staged_on", "until"))
    )
    return days.selectExpr(
        "day",
        *(f"if(day = staged_on, {name}, 0) AS {name}" for name in totals.columns[1:]),
    )


def compute_intake_trend(file_manifest: DataFrame) -> DataFrame:
    """Return ``compute_daily_totals`` with rolling seven-day and cumulative file counts."""
    window = Window.orderBy("day")
    return compute_daily_totals(file_manifest).withColumns(
        {
            "files_7d": F.sum("files").over(window.rowsBetween(-6, 0)),
            "files_to_date": F.sum("files").over(window),
        }
    )


def compute_folder_totals(tree: Tree) -> DataFrame:
    """Compute recursive totals for each source folder. The tree must have been walked with ``lineage``.

    Files are pre-aggregated per folder, so only those totals are rolled up to each ancestor.
    """
    direct_totals = (
        tree.files()
        .groupBy(col("parent_id").alias("item_id"))
        .agg(count("*").alias("own_files"), F.sum("size").alias("own_bytes"))
    )
    contributions = (
        tree.folders.join(direct_totals, "item_id", "left")
        .selectExpr(
            "own_files",
            "own_bytes",
            "posexplode(reverse(lineage)) AS (levels_up, folder_id)",
        )
        .fillna(0)
    )
    totals = contributions.groupBy("folder_id").agg(
        expr("sum(if(levels_up = 0, own_files, 0)) AS direct_files"),
        expr("sum(own_files) AS files"),
        expr("count(*) - 1 AS subfolders"),
        expr("sum(own_bytes) AS total_bytes"),
        expr("max(levels_up) AS height"),
    )
    return tree.folders.selectExpr("item_id AS folder_id", "path").join(
        totals, "folder_id"
    )


def profile_columns(tables: Mapping[Table, DataFrame]) -> DataFrame:
    """Compute row, null and exact distinct counts for every column, scanning each table once."""

    def unpivot_table(table: Table, df: DataFrame) -> DataFrame:
        stack_args = (
            f"'{column}', string({'unix_micros' if dtype == 'timestamp' else ''}(`{column}`))"
            for column, dtype in table.types.items()
        )
        # An all-null row with zero weight keeps an empty table's columns in the result.
        null_row = table.conform(
            df.sparkSession.range(1, numPartitions=1).select()
        ).withColumn("weight", lit(0))
        weighted = df.withColumn("weight", lit(1)).unionByName(null_row)
        stack_expr = (
            f"stack({len(table.types)}, {', '.join(stack_args)}) AS (column_name, cell)"
        )
        return weighted.selectExpr(
            f"'{table.name}' AS table_name", "weight", stack_expr
        )

    return (
        reduce(
            DataFrame.union, (unpivot_table(table, df) for table, df in tables.items())
        )
        .groupBy("table_name", "column_name", "cell")
        .agg(F.sum("weight").alias("occurrences"))
        .groupBy("table_name", "column_name")
        .agg(
            expr("sum(occurrences) AS row_count"),
            expr("sum(if(cell IS NULL, occurrences, 0)) AS null_count"),
            expr("count(cell) AS distinct_count"),
        )
    )
