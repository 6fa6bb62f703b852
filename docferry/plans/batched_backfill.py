"""Run the folder and document backfills in planned batches, for jobs that must be resumable or monitored."""

from __future__ import annotations

from functools import cached_property

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count_if, lit

from docferry.functions.paths import parent_path
from docferry.operators import hierarchy, registry
from docferry.operators.rows import in_account, live, build_lookup_table
from docferry.plans import steps
from docferry.plans.batches import BACKFILL_BATCH_SIZE, backfill_batches
from docferry.runtime import materialize
from docferry.schemas import (
    ACCOUNTS,
    DOC_FOLDERS,
    DOC_REGISTRY,
    FILE_MANIFEST,
    FOLDER_MANIFEST,
    Table,
)
from docferry.sources.state import StateStore

JOBS = ("folders", "documents")

_BATCH_COLUMN_TYPES = {"job": "string", "batch_no": "bigint"}
_COUNT_COLUMNS = ("inserted", "linked", "filed", "unresolved")
_PROGRESS_COLUMN_TYPES = {
    **_BATCH_COLUMN_TYPES,
    "account_id": "string",
    **dict.fromkeys(_COUNT_COLUMNS, "bigint"),
    "finished": "boolean",
}


class BatchedBackfill:
    """A backfill that persists its plan and progress in the state store, so that another process can resume it.

    Args:
        name: Table name prefix that identifies this backfill. The plan is created the first time a name is used.
        account_id: Apply the batches to this account only. Progress is tracked per account.
    """

    def __init__(
        self,
        state: StateStore,
        name: str = "backfill",
        account_id: str | None = None,
        size: int = BACKFILL_BATCH_SIZE,
    ):
        self._state = state
        self._account_id = account_id
        self._plan = Table(
            f"{name}_plan", {**_BATCH_COLUMN_TYPES, "ids": "array<string>"}
        )
        self._progress = Table(f"{name}_progress", _PROGRESS_COLUMN_TYPES)
        if not state.has_written(self._plan):
            planned_batches = backfill_batches(
                state[FOLDER_MANIFEST], state[DOC_REGISTRY], state[FILE_MANIFEST], size
            )
            state.replace(self._plan, planned_batches)

    @cached_property
    def batch_counts(self) -> dict[str, int]:
        """The number of batches per job."""
        return dict.fromkeys(JOBS, 0) | dict(
            self._state[self._plan].groupBy("job").count().collect()
        )

    def apply(self, job: str, first_batch: int, last_batch: int) -> None:
        """Apply the pending batches from ``first_batch`` to ``last_batch`` in one pass, as if run sequentially.

        Batch counts are written before the change and marked finished after it, so they survive a crash in between.
        """
        finished_batches = self._noted().filter("finished").select(*_BATCH_COLUMN_TYPES)
        pending_batches = self._state[self._plan].filter(
            (col("job") == job) & col("batch_no").between(first_batch, last_batch)
        )
        pending_batches = pending_batches.join(
            finished_batches, list(_BATCH_COLUMN_TYPES), "left_anti"
        )
        if (first_pending := pending_batches.agg(F.min("batch_no")).first()[0]) is None:
            return
        batch_items = pending_batches.selectExpr("batch_no", "explode(ids) AS id")
        if job == "folders":
            batch_items = batch_items.withColumn("id", col("id").cast("bigint"))
            events = self._folder_events(batch_items, first_pending)
            step = steps.build_hierarchy
        else:
            events = self._document_events(batch_items)
            step = steps.file_documents
        events = events.unionByName(
            pending_batches.select("batch_no"), allowMissingColumns=True
        )
        counts = events.groupBy("batch_no").agg(
            *(count_if(col("event") == name).alias(name) for name in _COUNT_COLUMNS)
        )
        progress_columns = {
            "job": lit(job),
            "account_id": lit(self._account_id),
            "finished": lit(False),
        }
        counts = self._state.append(
            self._progress, counts.withColumns(progress_columns)
        )
        step(self._state, self._account_id, among=batch_items.select("id"))
        self._state.commit()
        self._state.append(self._progress, counts.withColumn("finished", lit(True)))

    def finish(self, batches_per_pass: int = 10_000) -> None:
        """Apply all remaining batches, folders before documents."""
        for job, batch_count in self.batch_counts.items():
            for first_batch in range(1, batch_count + 1, batches_per_pass):
                self.apply(job, first_batch, first_batch + batches_per_pass - 1)

    def report(self) -> DataFrame:
        """Return inserted, linked, filed and unresolved counts per finished batch, with a running total per job."""
        batches = (
            self._noted()
            .groupBy(*_BATCH_COLUMN_TYPES)
            .agg(*(F.max(name).alias(name) for name in (*_COUNT_COLUMNS, "finished")))
        )
        # The window input is small: one row per batch.
        running_total = F.sum(col("linked") + col("filed")).over(
            Window.partitionBy("job").orderBy("batch_no")
        )
        return batches.filter("finished").select(
            *_BATCH_COLUMN_TYPES, *_COUNT_COLUMNS, running_total.alias("running_total")
        )

    def _noted(self) -> DataFrame:
        return self._state[self._progress].filter(
            col("account_id").eqNullSafe(self._account_id)
        )

    def _folder_events(self, batch_items: DataFrame, first_batch: int) -> DataFrame:
        """Attribute each insert to the folder's first batch, and each link to the first where it and its parent exist."""
        state = self._state
        account_filter = in_account(self._account_id)
        existing_folders = (
            live(state[DOC_FOLDERS])
            .filter(account_filter)
            .withColumn("batch_no", lit(first_batch))
        )
        staged_paths = build_lookup_table(
            state[FOLDER_MANIFEST].join(batch_items, "id"),
            ["folder_path"],
            batch_no="min(batch_no)",
        )
        account_paths = hierarchy.get_account_paths(
            staged_paths, state[ACCOUNTS]
        ).filter(account_filter)
        required_paths = build_lookup_table(
            account_paths, ["account_id", "path"], batch_no="min(batch_no)"
        )
        inserted = materialize(
            hierarchy.filter_without_live_folder(required_paths, existing_folders),
            "inserted",
        )

        folders = existing_folders.unionByName(inserted, allowMissingColumns=True)
        parents = build_lookup_table(
            folders, ["account_id", "path"], parent_batch="min(batch_no)"
        )
        children = folders.filter(hierarchy.lacks_parent()).withColumn(
            "path", parent_path("path")
        )
        linked = children.join(parents, ["account_id", "path"])
        link_events = linked.selectExpr("greatest(batch_no, parent_batch)", "'linked'")
        return inserted.selectExpr("batch_no", "'inserted' AS event").union(link_events)

    def _document_events(self, batch_items: DataFrame) -> DataFrame:
        state = self._state
        documents = (
            state[DOC_REGISTRY]
            .filter(registry.lacks_folder(self._account_id))
            .join(batch_items, "id")
        )
        assignments = registry.file_documents(
            steps.with_manifest_columns(state, documents),
            state[DOC_FOLDERS],
            self._account_id,
        )
        return assignments.selectExpr("batch_no", "outcome AS event")
