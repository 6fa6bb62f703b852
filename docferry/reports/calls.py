"""Reports on past runs, built from the remote call log."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from docferry.sources.calls import ALREADY_EXISTS, OK, THROTTLED

_SUCCESS_CONDITION = (
    f"status = {OK} OR (operation = 'create_folder' AND status = {ALREADY_EXISTS})"
)

CALL_AGGREGATES = {
    "calls": "count(*)",
    "retries": "count_if(attempt > 0)",
    "throttled": f"count_if(status = {THROTTLED})",
    "errors": f"count_if(({_SUCCESS_CONDITION}) IS NOT TRUE)",
    "moved_bytes": f"sum(if(status = {OK}, coalesce(size_bytes, 0), 0))",
    "slowest_ms": "max(duration_ms)",
}


def summarize_runs(transfer_calls: DataFrame) -> DataFrame:
    """Summarize each run and operation: items attempted, succeeded on retry and failed, plus elapsed time."""
    item_stats = transfer_calls.groupBy("run_at", "operation", "item_id").agg(
        expr(f"min(if({_SUCCESS_CONDITION}, attempt, NULL)) AS good_attempt"),
        expr("min(unix_millis(started_at)) AS first_ms"),
        expr("max(unix_millis(started_at) + coalesce(duration_ms, 0)) AS last_ms"),
    )
    return item_stats.groupBy("run_at", "operation").agg(
        expr("count(*) AS items"),
        expr("count_if(good_attempt > 0) AS saved_by_retry"),
        expr("count_if(good_attempt IS NULL) AS given_up"),
        expr("max(last_ms) - min(first_ms) AS elapsed_ms"),
    )
