"""A temporary copy-on-write view of a data folder that lets jobs run without modifying the original data."""

from __future__ import annotations

from datetime import datetime, timezone
from functools import cached_property

from pyspark.sql import DataFrame, SparkSession

from docferry.operators.rows import compare_rows, left_join_salting_nulls
from docferry.runtime import new_scratch_path
from docferry.schemas import (
    DOC_FOLDERS,
    DOC_REGISTRY,
    SOURCE_BLOBS,
    SOURCE_ITEMS,
    STATE_TABLES,
    STORE_ERRORS,
    STORE_OBJECTS,
)
from docferry.settings import RunSettings
from docferry.sources.destination import Destination
from docferry.sources.landed import LandedSource
from docferry.sources.state import StateStore
from docferry.sources.tables import DataFolder

# Dry runs default to a fixed run timestamp so that their results are comparable.
DRY_RUN_SETTINGS = RunSettings(run_at=datetime(2026, 3, 3, 2, tzinfo=timezone.utc))


class Workspace:
    """A job sandbox with state seeded from a data folder, that folder's landed source, and an empty destination."""

    def __init__(self, spark: SparkSession, data_dir: str):
        self.spark = spark
        self.data = DataFolder(spark, data_dir)
        self.location = new_scratch_path(spark, "workspace")

    @cached_property
    def state(self) -> StateStore:
        return StateStore(
            self.spark, f"{self.location}/state", self.data.available(STATE_TABLES)
        )

    def source(self) -> LandedSource:
        """Return a source backed by the data folder's landed blobs and, if present, its listings."""
        listings = self.data.get(SOURCE_ITEMS)
        return LandedSource(
            SOURCE_ITEMS.empty(self.spark) if listings is None else listings,
            self.data[SOURCE_BLOBS],
        )

    def destination(self, inventory: bool = False) -> Destination:
        """Return a store that rejects keys in ``store_errors``, seeded from ``store_objects`` if ``inventory`` is set."""
        return Destination(
            self.spark,
            f"{self.location}/destination",
            inventory=self.data[STORE_OBJECTS] if inventory else None,
            refused=self.data[STORE_ERRORS],
        )


def with_folder_path(
    df: DataFrame, doc_folders: DataFrame, join_key: str, path_col: str
) -> DataFrame:
    """Add ``path_col``, the path of the folder referenced by the ``join_key`` column."""
    return left_join_salting_nulls(
        df, doc_folders.selectExpr(f"id AS {join_key}", f"path AS {path_col}"), join_key
    )


def get_updated_registry(state: StateStore) -> DataFrame:
    """Return the current registry with ``folder_path``, plus ``prior_id`` and ``changed`` relative to the seed."""
    registry_diff = compare_rows(state[DOC_REGISTRY], state.seed[DOC_REGISTRY])
    return with_folder_path(
        registry_diff, state[DOC_FOLDERS], "folder_id", "folder_path"
    )
