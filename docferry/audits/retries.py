"""Checks that logged calls complied with the retry policies."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, expr, when

from docferry.operators.rows import build_lookup_table
from docferry.sources.calls import (
    FOLDER_RETRY_POLICY,
    SOURCE_RETRY_POLICY,
    THROTTLED,
    UPLOAD_RETRY_POLICY,
    RetryPolicy,
)

_ATTEMPT_KEY = ["run_at", "operation", "item_id", "attempt"]


def retry_verdicts(transfer_calls: DataFrame) -> DataFrame:
    """Validate each retry against the previous attempt, using the same retry policy as the copy tasks."""
    attempts = build_lookup_table(
        transfer_calls,
        _ATTEMPT_KEY,
        previous="max(struct(call_id, status, retry_after, started_at, duration_ms))",
    )
    verdict_expr = (
        when(col("operation") == "download", _classify_retry(SOURCE_RETRY_POLICY))
        .when(col("operation") == "create_folder", _classify_retry(FOLDER_RETRY_POLICY))
        .otherwise(_classify_retry(UPLOAD_RETRY_POLICY))
    )
    return (
        transfer_calls.filter("attempt >= 1")
        .select("call_id", "started_at", *_ATTEMPT_KEY)
        .distinct()
        .join(
            attempts.withColumn("attempt", expr("attempt + 1L")), _ATTEMPT_KEY, "left"
        )
        .withColumns({"previous_id": col("previous.call_id"), "verdict": verdict_expr})
        .select("call_id", "operation", "item_id", "attempt", "previous_id", "verdict")
    )


def _classify_retry(policy: RetryPolicy) -> Column:
    retry_after = (
        f"if(previous.status = {THROTTLED}, previous.retry_after, NULL)"
        if policy.obeys_hints
        else "NULL"
    )
    backoff_seconds = f"coalesce({retry_after}, shiftleft(1L, attempt - 1))"
    previous_end_micros = (
        "unix_micros(previous.started_at) + coalesce(previous.duration_ms, 0) * 1000"
    )
    elapsed_micros = f"unix_micros(started_at) - ({previous_end_micros})"
    return expr(f"""
        CASE WHEN attempt > {policy.retries} THEN 'over_limit'
             WHEN previous IS NULL THEN 'no_previous'
             WHEN (previous.status IN ({", ".join(map(str, policy.statuses))})) IS NOT TRUE THEN 'not_retryable'
             WHEN {elapsed_micros} < {backoff_seconds} * 1000000 THEN 'too_early'
             ELSE 'ok' END
    """)
