"""Least-squares models of transfer duration and ingestion volume."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, col, expr, try_divide, unix_date

from docferry.reports.volume import compute_daily_totals
from docferry.sources.calls import OK

_MIN_HISTORY_DAYS = 14


def estimate_transfer_costs(
    transfer_calls: DataFrame, file_manifest: DataFrame
) -> DataFrame:
    """Estimate the fixed latency, time per megabyte and hours to clear the backlog, for downloads and for uploads."""
    successful_calls = (
        transfer_calls.filter(f"operation IN ('download', 'upload') AND status = {OK}")
        .select("call_id", "operation", "duration_ms", "size_bytes")
        .dropna()
        .distinct()
        .withColumn("megabytes", col("size_bytes") / 1e6)
    )
    has_size_variance = "min(size_bytes) < max(size_bytes)"
    coefficients = successful_calls.groupBy("operation").agg(
        expr(
            f"if({has_size_variance}, regr_intercept(duration_ms, megabytes), NULL) AS base_ms"
        ),
        expr(
            f"if({has_size_variance}, regr_slope(duration_ms, megabytes), NULL) AS ms_per_mb"
        ),
    )
    backlog = file_manifest.filter("NOT processed").agg(
        expr(
            "struct(count(*) AS files, coalesce(sum(size_bytes / 1e6), 0) AS megabytes)"
        )
    )
    # Compute residuals in a second pass: deriving them from sums of squares loses small ones to cancellation.
    # The coefficients have at most two rows, one per operation, so they are safe to broadcast.
    return (
        successful_calls.join(broadcast(coefficients), "operation")
        .groupBy("operation", "base_ms", "ms_per_mb")
        .agg(
            expr("count(*) AS calls"),
            expr(
                "sqrt(avg(pow(duration_ms - base_ms - ms_per_mb * megabytes, 2))) AS rmse_ms"
            ),
        )
        .withColumn("backlog", backlog.scalar())
        .withColumn(
            "backlog_hours",
            expr("(base_ms * backlog.files + ms_per_mb * backlog.megabytes) / 3600000"),
        )
        .select(
            "operation", "calls", "base_ms", "ms_per_mb", "rmse_ms", "backlog_hours"
        )
    )


def forecast_ingestion(file_manifest: DataFrame, days_ahead: int = 14) -> DataFrame:
    """Forecast daily file counts using one intercept per weekday and a shared linear trend.

    The first day is the initial load and is excluded; less than two weeks of history gives no forecast.
    The joint least-squares slope is the pooled slope within weekdays, and each weekday's fitted line
    passes through its means, so the model needs only seven rows of moments. The unpartitioned windows
    span those rows or one row per day.
    """
    global_window = Window.partitionBy()
    daily_counts = compute_daily_totals(file_manifest).select(
        unix_date("day").alias("day_no"), "files"
    )
    history = daily_counts.withColumn(
        "first_day", F.min("day_no").over(global_window)
    ).filter("day_no > first_day")
    weekday_stats = history.groupBy(expr("pmod(day_no, 7)")).agg(
        expr("count(*) AS days"),
        expr("max(day_no) AS last_seen"),
        expr("avg(day_no) AS mean_day"),
        expr("avg(files) AS mean_files"),
        expr("regr_sxy(files, day_no) AS sxy"),
        expr("regr_sxx(files, day_no) AS sxx"),
    )
    pooled_stats = {
        "slope": try_divide(
            F.sum("sxy").over(global_window), F.sum("sxx").over(global_window)
        ),
        "history_days": F.sum("days").over(global_window),
        "horizon": F.max("last_seen").over(global_window) + days_ahead,
    }
    return (
        weekday_stats.withColumns(pooled_stats)
        .filter(f"history_days >= {_MIN_HISTORY_DAYS}")
        .withColumn("day_no", expr("explode(sequence(last_seen, horizon, 7))"))
        .filter("day_no > last_seen")
        .selectExpr(
            "date_from_unix_date(day_no) AS day",
            "greatest(mean_files + slope * (day_no - mean_day), 0D) AS expected_files",
        )
    )
