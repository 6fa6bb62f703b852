"""Approximate aggregates from fixed-size mergeable sketches, with one scan and no shuffle that grows with row count."""

from __future__ import annotations

import math
from datetime import timedelta

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    expr,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    lit,
    percentile_approx,
    spark_partition_id,
    trunc,
    xxhash64,
)

from docferry.functions.times import elapsed_units, to_utc_date
from docferry.operators.registry import with_staging_metadata

# A quantile's relative rank error is at most 1 / _QUANTILE_ACCURACY.
_QUANTILE_ACCURACY = 2000
_QUANTILES = {"p50": 0.5, "p90": 0.9, "p99": 0.99}

# 2^14 HyperLogLog registers give distinct counts a standard error of 0.8%.
_REGISTER_BITS = 14

# Each scan task builds a sketch. These are first merged within salt buckets, so that no single task merges them all.
_SALT_BUCKETS = 64


def size_quantiles(file_manifest: DataFrame) -> DataFrame:
    """Return the file count, maximum size and approximate size quantiles per content type."""
    files_by_type = file_manifest.filter("size_bytes IS NOT NULL").groupBy(
        "content_type"
    )
    return files_by_type.agg(
        count("*").alias("files"),
        F.max("size_bytes").alias("max_bytes"),
        *_approx_quantiles("size_bytes"),
    )


def estimate_enqueue_delays(
    doc_registry: DataFrame, file_manifest: DataFrame
) -> DataFrame:
    """Estimate quantiles of the staging-to-enqueue delay in seconds, per UTC month of staging."""
    return (
        with_staging_metadata(
            doc_registry.filter("enqueued_at IS NOT NULL"), file_manifest
        )
        .withColumn(
            "delay", elapsed_units("staged_at", "enqueued_at", timedelta(seconds=1))
        )
        .filter("delay >= 0")
        .groupBy(trunc(to_utc_date("staged_at"), "month").alias("month"))
        .agg(count("*").alias("documents"), *_approx_quantiles("delay"))
    )


def listing_census(source_items: DataFrame) -> DataFrame:
    """Estimate distinct files and folders with files per listing. A sudden drop indicates an incomplete listing."""
    partial_sketches = (
        _with_salt(source_items.filter("type = 'file'"))
        .groupBy("listed_at", "lot")
        .agg(
            count("*").alias("sightings"),
            hll_sketch_agg(xxhash64("item_id"), _REGISTER_BITS).alias("file_ids"),
            hll_sketch_agg(xxhash64("parent_id"), _REGISTER_BITS).alias("parent_ids"),
        )
    )
    sketches = partial_sketches.groupBy("listed_at").agg(
        F.sum("sightings").alias("sightings"),
        *(hll_union_agg(column).alias(column) for column in ("file_ids", "parent_ids")),
    )
    # This unpartitioned window spans only one sketch per listing.
    cumulative_sketch = hll_union_agg("file_ids").over(Window.orderBy("listed_at"))
    return sketches.select(
        "listed_at",
        "sightings",
        hll_sketch_estimate("file_ids").alias("files"),
        hll_sketch_estimate("parent_ids").alias("occupied_folders"),
        hll_sketch_estimate(cumulative_sketch).alias("files_to_date"),
    )


def hot_folders(source_items: DataFrame, min_share: float = 0.002) -> DataFrame:
    """Return every folder with at least ``min_share`` of all listing rows, and none with less than half of that.

    A frequent-items sketch with m counters has an error below 3.5 / m of the row count, here a fifth
    of ``min_share``. A cutoff at three quarters of ``min_share`` leaves a larger margin on either side.
    """
    n_counters = math.ceil(17.5 / min_share)
    top_k_sql = f"approx_top_k_estimate(approx_top_k_combine(sketch, {n_counters}), {math.ceil(2 / min_share)})"
    return (
        _with_salt(source_items)
        .groupBy("lot")
        .agg(
            expr(f"approx_top_k_accumulate(parent_id, {n_counters}) AS sketch"),
            count("*").alias("sightings"),
        )
        .groupBy(lit("all").alias("lots"))
        .agg(expr(top_k_sql).alias("top"), F.sum("sightings").alias("total"))
        .selectExpr("total", "inline(top)")
        .filter(col("count") >= col("total") * (0.75 * min_share))
        .selectExpr("item AS parent_id", "count AS sightings")
    )


def _with_salt(df: DataFrame) -> DataFrame:
    return df.withColumn("lot", spark_partition_id() % _SALT_BUCKETS)


def _approx_quantiles(column: str) -> list[Column]:
    estimates = percentile_approx(column, list(_QUANTILES.values()), _QUANTILE_ACCURACY)
    return [estimates[index].alias(name) for index, name in enumerate(_QUANTILES)]
