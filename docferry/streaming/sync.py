"""Runs the full sync on a stream of listings, once per listing in event-time order."""

from __future__ import annotations

from dataclasses import replace
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, explode, expr, lit, unix_micros

from docferry.functions.paths import object_key
from docferry.functions.times import from_micros
from docferry.operators.rows import build_lookup_table
from docferry.operators.transfer import transfer_files
from docferry.operators.walk import Tree, walk
from docferry.plans import steps
from docferry.plans.sync import run_sync
from docferry.runtime import run_concurrently, materialize
from docferry.schemas import DOC_REGISTRY, FILE_MANIFEST, SOURCE_ITEMS, Table
from docferry.settings import RunSettings
from docferry.sources.base import Source
from docferry.sources.destination import Destination
from docferry.sources.state import StateStore
from docferry.streaming.job import StreamJob

RUNS = Table("runs", {"listed_micros": "bigint", "batch_id": "bigint"})
# Parquet's default timestamp encoding has no statistics. A bigint column does, which lets scans skip other listings.
LANDED_ITEMS = Table(
    SOURCE_ITEMS.name, {**SOURCE_ITEMS.types, "listed_micros": "bigint"}
)


class ContinuousSyncJob(StreamJob):
    """Runs the sync for each listing as it arrives, storing each listing's state changes separately.

    Listings have no completion marker, so rows can arrive after their listing was processed. The job then
    rolls back to the state before that listing and replays it and all later ones, giving the same result as
    if the rows had been on time. New rows get the same ids on replay. An object written only by a rolled-back
    run is restored from the file that owns its key, or reported as orphaned if no file does.

    Args:
        initial: The state before the first listing. It is never modified.
        source: The source of file contents; listings come from the stream.
        settings: Settings for every run, with ``run_at`` set to the listing's timestamp.
    """

    def __init__(
        self,
        spark: SparkSession,
        location: str,
        initial: StateStore,
        source: Source,
        destination: Destination,
        settings: RunSettings,
    ):
        super().__init__(spark, location)
        self._initial = initial
        self._source = source
        self._destination = destination
        self._settings = settings
        self._landed = self.table(LANDED_ITEMS)
        self._runs = self.table(RUNS)

    def process(self, batch_df: DataFrame, batch_id: int) -> None:
        if self._runs.has(batch_id):
            return
        batch_df = batch_df.withColumn("listed_micros", unix_micros("listed_at"))
        # Cluster folders separately from files within each listing. One numeric key sorts faster than two columns.
        self._landed.add(
            batch_df.sortWithinPartitions(
                expr("2 * listed_micros + int(type = 'file')")
            ),
            batch_id,
        )
        # Collect one timestamp per listing to the driver, since each listing needs its own run.
        batch_listings = {
            micros
            for (micros,) in batch_df.select("listed_micros").distinct().collect()
        }
        if not batch_listings:
            return
        finished_runs = self._finished_runs()
        pending_listings = sorted(
            batch_listings
            | {micros for micros in finished_runs if micros > min(batch_listings)}
        )
        retained_runs = {
            micros: run_batch_id
            for micros, run_batch_id in finished_runs.items()
            if micros < pending_listings[0]
        }
        receipts = self._destination.file_receipts.read()
        # Tree walks don't depend on the state and can run concurrently; only the sync runs must be sequential.
        trees = run_concurrently(
            self.spark, *(partial(self._walk, micros) for micros in pending_listings)
        )
        for run_number, (micros, tree) in enumerate(
            zip(pending_listings, trees), start=1
        ):
            state = self._state_after(
                retained_runs | dict.fromkeys(pending_listings[:run_number], batch_id)
            )
            settings = replace(self._settings, run_at=from_micros(micros))
            run_sync(state, self._source, self._destination, settings, tree=tree)
        if len(retained_runs) < len(finished_runs):
            self._undo_writes(
                receipts, pending_listings[0], retained_runs, state, settings
            )
        runs_df = self.spark.range(1, numPartitions=1).select(
            explode(lit(pending_listings)).alias("listed_micros")
        )
        self._runs.add(runs_df.withColumn("batch_id", lit(batch_id)), batch_id)

    def state(self) -> StateStore:
        """Return the state after the latest listing."""
        return self._state_after(self._finished_runs())

    def result(self) -> DataFrame:
        return self.state()[DOC_REGISTRY]

    def _undo_writes(
        self,
        receipts: DataFrame,
        since_micros: int,
        retained_runs: dict[int, int],
        state: StateStore,
        settings: RunSettings,
    ) -> None:
        """Reconcile objects written by rolled-back runs (from ``since_micros`` onward) but not rewritten on replay."""

        def get_copied_files(state_store: StateStore) -> DataFrame:
            return (
                state_store[FILE_MANIFEST]
                .filter("processed")
                .withColumn("object_key", object_key())
            )

        previously_copied = get_copied_files(self._state_after(retained_runs))
        write_receipts = receipts.filter("result = 'written'").withColumn(
            "discarded", col("run_at") >= from_micros(since_micros)
        )
        rewritten_files = get_copied_files(state).join(
            previously_copied, "id", "left_anti"
        )
        stale_keys = (
            write_receipts.filter("discarded")
            .select("object_key")
            .distinct()
            .join(rewritten_files, "object_key", "left_anti")
        )
        stale_keys = materialize(stale_keys, "stale-keys")

        # A key's owner is its last writer before the rolled-back runs, or the file with the highest id if there is no receipt.
        retained_receipts = write_receipts.filter("discarded IS NOT TRUE")
        last_write_times = build_lookup_table(
            retained_receipts, ["object_key", "document_id"], at="max(written_at)"
        )
        candidates = previously_copied.join(stale_keys, "object_key").join(
            last_write_times, ["object_key", "document_id"], "left"
        )
        owners = build_lookup_table(
            candidates, ["object_key"], id="max_by(id, struct(at, id))"
        )
        outcomes = transfer_files(
            previously_copied.join(owners, "id", "left_semi"),
            self._source,
            self._destination,
            settings.formats,
            run_at=from_micros(max(retained_runs)) if retained_runs else None,
        )
        steps.report_uncopied_files(state, outcomes, settings)
        orphaned_objects = stale_keys.join(
            owners, "object_key", "left_anti"
        ).selectExpr(
            "object_key AS path", "'only a discarded run wrote this object' AS cause"
        )
        steps.report_issues(state, "replay", orphaned_objects, settings.run_at)

    def _walk(self, micros: int) -> Tree:
        # Rows written by an earlier version of this job have a null ``listed_micros``.
        landed_items = self._landed.read().filter(
            f"listed_micros = {micros} OR listed_micros IS NULL"
        )
        listing = landed_items.filter(col("listed_at") == from_micros(micros))
        return walk(listing, self._settings.root_id, self._settings.prefix)

    def _finished_runs(self) -> dict[int, int]:
        """Map each listing's timestamp to the id of the batch that last processed it."""
        return dict(
            self._runs.read().groupBy("listed_micros").max("batch_id").collect()
        )

    def _state_after(self, runs: dict[int, int]) -> StateStore:
        if not runs:
            return self._initial
        *earlier_locations, latest_location = (
            self._run_location(*run) for run in sorted(runs.items())
        )
        return StateStore(
            self.spark, latest_location, self._initial.tables(), earlier_locations
        )

    def _run_location(self, micros: int, batch_id: int) -> str:
        return f"{self.location}/state/listing-{from_micros(micros):%Y%m%dT%H%M%S.%f}-batch-{batch_id}"
