"""Detect days on which an account's ingestion deviates from its historical baseline.

Each day is scored against earlier days only, so a flag doesn't change when later data arrives.
The initial load is excluded from the baseline. Windows span one row per account and active day
(a day with files), regardless of how many files the account has.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    ceil,
    coalesce,
    col,
    expr,
    inline,
    lead,
    lit,
    struct,
    unix_date,
    when,
)

from docferry.functions.times import to_utc_date
from docferry.operators.prefixes import get_account_roots, sum_by_root

_CONTENT_TYPE_CATEGORIES = {
    "pdfs": "content_type = 'application/pdf'",
    "images": "startswith(content_type, 'image/')",
    "others": "content_type != 'application/pdf' AND NOT startswith(content_type, 'image/')",
}


@dataclass(frozen=True)
class AnomalyThresholds:
    """Thresholds for flagging a day as anomalous.

    Attributes:
        history_days: Length of the lookback window for an account's baseline.
        min_history_days: Minimum number of days since the initial load before anything is flagged.
        min_bulk_files: Minimum file count for a bulk drop.
        min_regularity: Minimum fraction of active days for an account to be checked for silence.
        min_surprise: Minimum anomaly score, as the negative natural log of the day's probability.
            The default corresponds to about one day in 20,000.
    """

    history_days: int = 56
    min_history_days: int = 14
    min_bulk_files: int = 20
    min_regularity: float = 0.4
    min_surprise: float = 10.0


def detect_ingestion_anomalies(
    file_manifest: DataFrame,
    accounts: DataFrame,
    thresholds: AnomalyThresholds = AnomalyThresholds(),
) -> DataFrame:
    """Return one row per account, ``day`` and ``kind`` of anomaly.

    ``bulk_drop``: far more files than on the account's typical active day. ``silence``: the first day
    on which a regularly active account has been inactive for too long. ``unusual_mix``: proportions of
    PDFs, images and other types that deviate from the account's baseline. ``files`` is that day's count,
    ``expected_files`` the account's daily mean, and ``score`` the negative log probability.
    """
    daily_stats = _with_rolling_stats(
        _count_daily_files(file_manifest, accounts), thresholds
    )
    inactive_day_score = expr("-ln(1 - (past_nights + 1) / (past_days + 2))")
    silence_threshold_days = ceil(thresholds.min_surprise / inactive_day_score).cast(
        "int"
    )

    def build_anomaly(
        kind: str, condition: Column, day_no: Column, file_count: Column, score: Column
    ) -> Column:
        fields = (
            day_no.alias("day_no"),
            lit(kind).alias("kind"),
            file_count.alias("files"),
            score.alias("score"),
        )
        return when(condition & (score >= thresholds.min_surprise), struct(*fields))

    day_no = col("day_no")
    file_count = col("files")
    silence_day_no = day_no + silence_threshold_days
    is_regular = col("past_nights") >= col("past_days") * thresholds.min_regularity
    is_silent = is_regular & (silence_day_no < col("next_busy"))
    anomalies = array(
        build_anomaly(
            "bulk_drop",
            file_count >= thresholds.min_bulk_files,
            day_no,
            file_count,
            _volume_anomaly_score(),
        ),
        build_anomaly(
            "unusual_mix",
            col("past_nights") > 0,
            day_no,
            file_count,
            _type_mix_anomaly_score(),
        ),
        build_anomaly(
            "silence",
            is_silent,
            silence_day_no,
            expr("0L"),
            silence_threshold_days * inactive_day_score,
        ),
    )
    return (
        daily_stats.filter(col("past_days") >= thresholds.min_history_days)
        .select(
            "root_path",
            expr("past_files / past_days AS expected_files"),
            inline(array_compact(anomalies)),
        )
        .join(get_account_roots(accounts), "root_path")
        .selectExpr(
            "account_id",
            "date_from_unix_date(day_no) AS day",
            "kind",
            "files",
            "expected_files",
            "score",
        )
    )


def _count_daily_files(file_manifest: DataFrame, accounts: DataFrame) -> DataFrame:
    """Count files per root and day after the initial load, in total and by content type category."""
    files = file_manifest.withColumn("day_no", unix_date(to_utc_date("exported_at")))
    day_range = files.agg(
        expr("struct(min(day_no) AS first_load, max(day_no) AS last_run)")
    )
    folder_counts = files.groupBy("folder_path", "day_no").agg(
        F.count("*").alias("files"),
        *(
            expr(f"count_if({predicate}) AS {category}")
            for category, predicate in _CONTENT_TYPE_CATEGORIES.items()
        ),
    )
    daily_counts = sum_by_root(
        folder_counts, accounts, ["files", *_CONTENT_TYPE_CATEGORIES], by=["day_no"]
    )
    return daily_counts.withColumn("span", day_range.scalar()).filter(
        "day_no > span.first_load"
    )


def _with_rolling_stats(
    daily_counts: DataFrame, thresholds: AnomalyThresholds
) -> DataFrame:
    root_window = Window.partitionBy("root_path").orderBy("day_no")
    lookback_window = root_window.rangeBetween(-thresholds.history_days, -1)
    aggregates = {
        f"past_{column}": F.sum(column)
        for column in ("files", *_CONTENT_TYPE_CATEGORIES)
    } | {"past_nights": F.count("*")}
    rolling_stats = {
        name: coalesce(aggregate.over(lookback_window), lit(0))
        for name, aggregate in aggregates.items()
    }
    return daily_counts.withColumns(
        {
            **rolling_stats,
            "past_days": expr(
                f"least(day_no - span.first_load - 1, {thresholds.history_days})"
            ),
            "next_busy": coalesce(
                lead("day_no").over(root_window), expr("span.last_run + 1")
            ),
        }
    )


def _volume_anomaly_score() -> Column:
    """Return the day's file count divided by the active-day mean, which is -ln p under an exponential model.

    A prior of one day with four files smooths the mean when the history is short.
    """
    return expr("files * (past_nights + 1) / (past_files + 4)")


def _type_mix_anomaly_score() -> Column:
    """Return half the G statistic comparing the day's type mix to its baseline, which for three categories is -ln p."""

    def entropy_sql(*counts: str) -> str:
        total = " + ".join(counts)
        return " + ".join(
            f"if({count} > 0, ({count}) * ln(({total}) / ({count})), 0)"
            for count in counts
        )

    pooled_entropy = entropy_sql(
        *(f"{category} + past_{category}" for category in _CONTENT_TYPE_CATEGORIES)
    )
    within_group_entropy = f"{entropy_sql(*_CONTENT_TYPE_CATEGORIES)} + {entropy_sql(*(f'past_{category}' for category in _CONTENT_TYPE_CATEGORIES))}"
    return expr(f"{pooled_entropy} - ({within_group_entropy})")
