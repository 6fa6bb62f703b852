"""Estimates, samples and forecasts."""

from __future__ import annotations

import logging
from datetime import datetime, timezone

from pyspark.sql import DataFrame, SparkSession

from docferry.estimates import anomalies, file_types, regressions, sampling, sketches
from docferry.estimates.file_types import FileTypeModel
from docferry.estimates.membership import BloomFilter
from docferry.queries import sql_parts as sql
from docferry.queries.reports import DAILY_INTAKE_SQL
from docferry.runtime import materialize, resolve_output_path, write_parquet
from docferry.schemas import (
    ACCOUNTS,
    DOC_REGISTRY,
    FILE_MANIFEST,
    SOURCE_ITEMS,
    TRANSFER_CALLS,
)
from docferry.sources.tables import DataFolder, is_complete

log = logging.getLogger(__name__)

TRAINING_CUTOFF = datetime(2025, 12, 1, tzinfo=timezone.utc)


def approx_size_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate file size quantiles per content type, for transfer capacity planning."""
    return sketches.size_quantiles(DataFolder(spark, data_dir)[FILE_MANIFEST])


def approx_enqueue_delay(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the delay between staging and enqueueing documents, per month."""
    data = DataFolder(spark, data_dir)
    return sketches.estimate_enqueue_delays(data[DOC_REGISTRY], data[FILE_MANIFEST])


def approx_listing_census(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate distinct file and non-empty folder counts per listing, as a cheap completeness check."""
    return sketches.listing_census(DataFolder(spark, data_dir)[SOURCE_ITEMS])


def approx_hot_folders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the few folders that hold a large share of all listed items and dominate listing time."""
    return sketches.hot_folders(DataFolder(spark, data_dir)[SOURCE_ITEMS])


def approx_new_file_screen(
    spark: SparkSession, data_dir: str, location: str | None = None
) -> DataFrame:
    """Check all listed files against a Bloom filter to detect new files without a manifest lookup.

    The filter is saved at ``location``. An existing filter is reused and reflects the manifest as of its build time.
    """
    data = DataFolder(spark, data_dir)
    location = resolve_output_path(spark, location, "manifest-summary")
    if is_complete(spark, location):
        bloom_filter = BloomFilter.load(spark, location)
    else:
        bloom_filter = BloomFilter.build(data[FILE_MANIFEST], "document_id", location)
    return bloom_filter.screen(
        data[SOURCE_ITEMS].filter("type = 'file'").select("item_id").distinct(),
        "item_id",
    )


def audit_sample(spark: SparkSession, data_dir: str) -> DataFrame:
    """Draw a deterministic sample of up to five documents per account, for manual review after a migration."""
    return sampling.sample_by_account(DataFolder(spark, data_dir)[DOC_REGISTRY])


AUDIT_SAMPLE_SQL = """
    SELECT id, account_id, document_id, (row_number() OVER (account ORDER BY md5(id), id))::INTEGER AS pick_no,
           greatest(count(*) OVER account / 5, 1) AS weight
    FROM doc_registry WHERE deleted_at IS NULL AND account_id IS NOT NULL
    WINDOW account AS (PARTITION BY account_id) QUALIFY pick_no <= 5
"""


def predict_file_types(
    spark: SparkSession,
    data_dir: str,
    cutoff: datetime = TRAINING_CUTOFF,
    location: str | None = None,
) -> DataFrame:
    """Train on the detected types of files copied before ``cutoff``, and predict the types of all other files.

    The model is saved under ``location``, together with its accuracy on the held-out copied files.
    An existing model is reused instead of retraining.
    """
    location = resolve_output_path(spark, location, "type-model")
    model_dir = f"{location}/rules"
    report_dir = f"{location}/accuracy"
    train_df, scoring_df = file_types.split_by_time(
        DataFolder(spark, data_dir)[FILE_MANIFEST], cutoff
    )
    model = (
        FileTypeModel.load(spark, model_dir)
        if is_complete(spark, model_dir)
        else FileTypeModel.train(train_df, model_dir)
    )
    predictions = model.predict(scoring_df).select(
        "document_id", "actual_type", "predicted_type", "confidence"
    )
    predictions = materialize(predictions, "predictions")
    metrics = file_types.accuracy(predictions)
    holdout_size, accuracy = (
        metrics
        if is_complete(spark, report_dir)
        else write_parquet(metrics, report_dir)
    ).first()
    log.info("accuracy on %d held-out files: %s", holdout_size, accuracy)
    return predictions


def fit_transfer_time(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit the fixed and per-megabyte cost of downloads and uploads, and estimate the hours to clear the backlog."""
    data = DataFolder(spark, data_dir)
    return regressions.estimate_transfer_costs(
        data[TRANSFER_CALLS], data[FILE_MANIFEST]
    )


FIT_TRANSFER_TIME_SQL = sql.build_cte_query(
    points="""
        SELECT DISTINCT call_id, operation, duration_ms AS y, size_bytes / 1e6 AS x FROM transfer_calls
        WHERE operation IN ('download', 'upload') AND status = 200 AND y IS NOT NULL AND x IS NOT NULL
    """,
    fits="""
        SELECT operation, count(*) AS calls, if(count(DISTINCT x) > 1, covar_pop(y, x) / var_pop(x), NULL) AS ms_per_mb,
               avg(y) - ms_per_mb * avg(x) AS base_ms
        FROM points GROUP BY operation
    """,
    select="""
        SELECT operation, calls, base_ms, ms_per_mb,
               (SELECT sqrt(avg((y - base_ms - ms_per_mb * x) ** 2)) FROM points p WHERE p.operation = f.operation)
                   AS rmse_ms,
               (SELECT coalesce(sum(base_ms + ms_per_mb * coalesce(size_bytes, 0) / 1e6), 0 * base_ms) / 3.6e6
                FROM file_manifest WHERE NOT processed) AS backlog_hours
        FROM fits f
    """,
)


def forecast_intake(spark: SparkSession, data_dir: str) -> DataFrame:
    """Forecast how many new files each of the next 14 nightly runs will stage."""
    return regressions.forecast_ingestion(DataFolder(spark, data_dir)[FILE_MANIFEST])


FORECAST_INTAKE_SQL = sql.build_cte_query(
    intake=DAILY_INTAKE_SQL,
    history="""
        SELECT day, dayofweek(day) AS weekday, day - DATE '1970-01-01' AS x, files AS y
        FROM intake WHERE day > (SELECT min(day) FROM intake)
    """,
    means="SELECT weekday, avg(x) AS mean_x, avg(y) AS mean_y FROM history GROUP BY weekday",
    trend="SELECT sum((x - mean_x) * (y - mean_y)) / sum((x - mean_x) ** 2) FROM history JOIN means USING (weekday)",
    ahead="SELECT max(day) + unnest(range(1, 15))::INTEGER AS day FROM history HAVING count(*) >= 14",
    select="""
        SELECT day, greatest(mean_y + (FROM trend) * (day - DATE '1970-01-01' - mean_x), 0) AS expected_files
        FROM ahead JOIN means ON weekday = dayofweek(day)
    """,
)


def detect_intake_anomalies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag nights on which an account had a volume spike, unexpected inactivity or an unusual mix of file types."""
    data = DataFolder(spark, data_dir)
    return anomalies.detect_ingestion_anomalies(data[FILE_MANIFEST], data[ACCOUNTS])
