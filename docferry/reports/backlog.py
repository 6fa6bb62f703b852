"""Backlog reports for each pipeline stage, from the manifests to the downstream queue."""

from __future__ import annotations

from datetime import datetime, timedelta
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, expr, lit

from docferry.functions.expressions import aliased_columns
from docferry.functions.times import EPOCH, elapsed_units, parse_timestamp
from docferry.operators import registry
from docferry.operators.manifests import (
    CHECKPOINT_KEY,
    get_creatable_folders,
    filter_pending,
)
from docferry.operators.prefixes import (
    get_account_roots,
    get_distinct_roots,
    match_roots,
    sum_by_root,
)
from docferry.operators.rows import live, build_lookup_table
from docferry.settings import RunSettings


def status(
    sync_state: DataFrame,
    file_manifest: DataFrame,
    folder_manifest: DataFrame,
    store_errors: DataFrame,
) -> DataFrame:
    """Return one row with the last sync time, pending file and folder counts, and the next folder depth to create.

    If the checkpoint is missing or unparseable, the last sync time falls back to the latest file staging time.
    """
    checkpoint = sync_state.filter(col("key") == CHECKPOINT_KEY).agg(
        F.max(parse_timestamp("value"))
    )
    file_stats = file_manifest.agg(
        coalesce(F.max("exported_at"), lit(EPOCH)).alias("fallback_at"),
        expr("count_if(NOT processed) AS files_pending"),
    )
    return file_stats.select(
        coalesce(checkpoint.scalar(), "fallback_at").alias("last_sync_at"),
        "fallback_at",
        "files_pending",
        filter_pending(folder_manifest)
        .agg(count("*"))
        .scalar()
        .alias("folders_pending"),
        get_creatable_folders(folder_manifest, store_errors)
        .agg(F.min("depth"))
        .scalar()
        .alias("next_depth"),
    )


def get_pending_work(
    file_manifest: DataFrame,
    folder_manifest: DataFrame,
    accounts: DataFrame,
    doc_registry: DataFrame,
    now: datetime,
) -> DataFrame:
    """Return each item the next run will retry, with its ``stage`` and age. Pending items never expire."""
    unregistered = registry.find_unregistered_files(file_manifest, doc_registry)
    matched = match_roots(
        unregistered.select("folder_path").distinct(), get_distinct_roots(accounts)
    )
    unqueued = registry.with_staging_metadata(
        doc_registry.filter(registry.is_ready_to_enqueue()), file_manifest
    )
    stage_dfs = [
        filter_pending(folder_manifest).selectExpr(
            "'create' AS stage", "folder_id AS item_id", "exported_at AS staged_at"
        ),
        filter_pending(file_manifest).selectExpr(
            "'copy'", "document_id", "exported_at"
        ),
        unregistered.join(
            build_lookup_table(matched, ["folder_path"], roots="count(*)"),
            "folder_path",
            "left",
        ).selectExpr(
            "if(roots IS NULL, 'await_account', 'register')",
            "document_id",
            "exported_at",
        ),
        unqueued.filter("staged_at IS NOT NULL").selectExpr(
            "'enqueue'", "id", "staged_at"
        ),
    ]
    age_days = elapsed_units("staged_at", lit(now), timedelta(days=1))
    return reduce(DataFrame.union, stage_dfs).withColumn(
        "age_days", age_days.cast("int")
    )


def summarize_account_progress(
    accounts: DataFrame,
    file_manifest: DataFrame,
    doc_registry: DataFrame,
    doc_folders: DataFrame,
) -> DataFrame:
    """Count each account's staged, copied, registered, filed and queued files.

    Each table is pre-aggregated to one row per account or root before the join.
    """
    file_aggregates = {
        "staged_files": "count(*)",
        "copied_files": "count_if(processed)",
        "pending_bytes": "sum(if(processed, 0, size_bytes))",
    }
    totals_by_folder = file_manifest.groupBy("folder_path").agg(
        *aliased_columns(file_aggregates)
    )
    totals_by_root = sum_by_root(totals_by_folder, accounts, list(file_aggregates))
    document_counts = (
        live(doc_registry)
        .groupBy("account_id")
        .agg(
            count("*").alias("documents"),
            count("folder_id").alias("filed"),
            count("enqueued_at").alias("queued"),
        )
    )
    folder_counts = (
        live(doc_folders).groupBy("account_id").agg(count("*").alias("folders"))
    )
    return (
        get_account_roots(accounts)
        .join(totals_by_root, "root_path", "left")
        .join(document_counts, "account_id", "left")
        .join(folder_counts, "account_id", "left")
        .drop("root_path")
        .fillna(0)
    )


def summarize_queue_load(
    doc_registry: DataFrame,
    accounts: DataFrame,
    file_manifest: DataFrame,
    settings: RunSettings,
) -> DataFrame:
    """Summarize the downstream queue by match group and priority, as it would be after a run groups and enqueues."""
    unprocessed = live(doc_registry).filter(col("status") == registry.NEW_STATUS)
    grouped = registry.propagate_match_groups(unprocessed, accounts)
    return (
        registry.enqueue(
            registry.with_staging_metadata(grouped, file_manifest), settings
        )
        .filter("enqueued_at IS NOT NULL")
        .groupBy("match_group_id", "priority")
        .agg(
            expr("count(*) AS documents"),
            expr("count_if(newly_queued) AS newly_queued"),
            expr("count(DISTINCT account_id) AS accounts"),
            expr("sum(coalesce(file_size_bytes, 0)) AS total_bytes"),
            expr("min(enqueued_at) AS oldest_enqueued_at"),
        )
    )
