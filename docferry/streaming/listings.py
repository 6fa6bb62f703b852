"""Streaming jobs over nightly listings, each of which is a full snapshot of the source."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, unix_micros

from docferry.operators.listings import filter_files_and_folders
from docferry.operators.rows import first_row_per_key, build_sort_key
from docferry.runtime import materialize
from docferry.schemas import Table
from docferry.streaming.job import StreamJob

_ITEM_KEY_TYPES = {"type": "string", "item_id": "string"}
_ITEM_ATTRIBUTE_TYPES = {"parent_id": "string", "name": "string", "size": "bigint"}

FIRST_SIGHTINGS = Table(
    "first_sightings",
    {**_ITEM_KEY_TYPES, "listed_at": "timestamp", **_ITEM_ATTRIBUTE_TYPES},
)
LATEST_ITEMS = Table(
    "latest_items",
    {
        **_ITEM_KEY_TYPES,
        **_ITEM_ATTRIBUTE_TYPES,
        "first_listed_at": "timestamp",
        "last_listed_at": "timestamp",
    },
)


class FirstSeenItemsJob(StreamJob):
    """Keeps the earliest record of each file and folder that is not in the manifests.

    Deduplicating the stream would keep the first row to arrive, which may not be the earliest by event time.
    """

    def __init__(
        self,
        spark: SparkSession,
        location: str,
        file_manifest: DataFrame,
        folder_manifest: DataFrame,
    ):
        super().__init__(spark, location)
        known_files = file_manifest.selectExpr(
            "'file' AS type", "document_id AS item_id"
        )
        self._known = known_files.union(
            folder_manifest.selectExpr("'folder'", "folder_id")
        )
        self._sightings = self.table(FIRST_SIGHTINGS, self._earliest)

    def process(self, batch_df: DataFrame, batch_id: int) -> None:
        # Nearly all items are already in the manifests, so anti-join on the keys alone and rank only the remaining records.
        records = FIRST_SIGHTINGS.conform(filter_files_and_folders(batch_df))
        new_keys = (
            records.select(*_ITEM_KEY_TYPES)
            .distinct()
            .join(self._known, list(_ITEM_KEY_TYPES), "left_anti")
        )
        new_records = records.join(
            materialize(new_keys, "unknown-items"), list(_ITEM_KEY_TYPES), "left_semi"
        )
        self._sightings.add(self._earliest(new_records), batch_id)

    def result(self) -> DataFrame:
        return self._sightings.read()

    @staticmethod
    def _earliest(records: DataFrame) -> DataFrame:
        return first_row_per_key(
            records, list(_ITEM_KEY_TYPES), ["listed_at", *_ITEM_ATTRIBUTE_TYPES]
        )


class LatestItemsJob(StreamJob):
    """Keeps the latest record of each source item and flags whether it is present in the latest listing."""

    def __init__(self, spark: SparkSession, location: str):
        super().__init__(spark, location)
        self._items = self.table(LATEST_ITEMS, self._newest)

    def process(self, batch_df: DataFrame, batch_id: int) -> None:
        records = batch_df.selectExpr(
            "*", "listed_at AS first_listed_at", "listed_at AS last_listed_at"
        )
        self._items.add(self._newest(records), batch_id)

    def result(self) -> DataFrame:
        # Other item types are stored too, because a listing with no files or folders can still be the latest.
        items = self._items.read()
        max_listed_at = items.agg(F.max("last_listed_at")).scalar()
        return filter_files_and_folders(items).withColumn(
            "present", col("last_listed_at") == max_listed_at
        )

    @staticmethod
    def _newest(records: DataFrame) -> DataFrame:
        return (
            records.withColumn("age", -unix_micros("last_listed_at"))
            .groupBy(*_ITEM_KEY_TYPES)
            .agg(
                F.min(build_sort_key(["age", *_ITEM_ATTRIBUTE_TYPES])).alias("kept"),
                F.min("first_listed_at").alias("first_listed_at"),
                F.max("last_listed_at").alias("last_listed_at"),
            )
            .select(
                *_ITEM_KEY_TYPES,
                *(f"kept.{column}" for column in _ITEM_ATTRIBUTE_TYPES),
                "first_listed_at",
                "last_listed_at",
            )
        )
