"""A synthetic office dataset with four accounts and fifteen items, small enough to verify by hand."""

from __future__ import annotations

from collections import Counter
from datetime import datetime
from pathlib import Path

from pyspark.sql import DataFrame, SparkSession
from docferry.queries.workspace import with_folder_path
from docferry.schemas import (
    ACCOUNTS,
    DOC_FOLDERS,
    DOC_REGISTRY,
    SOURCE_BLOBS,
    SOURCE_ITEMS,
)
from docferry.sources.landed import LandedSource
from docferry.sources.state import StateStore
from tests.support.services import JPEG, PDF, PNG
from tests.support.tables import RUN_TIME, bag, create_dataframe

ACCOUNT_ROWS = [
    ("A", "Clients/Acme/", "G1"),
    ("B", "Clients/Beta"),
    ("C", "Clients/BetaMax/", "G3"),
    ("D", None, "G4"),
]

ITEMS = [
    ("d1", "0", "folder", "Acme"),
    ("d2", "d1", "folder", "Tax"),
    ("d3", "d2", "folder", "2024"),
    ("d4", "d1", "folder", "Empty"),
    ("d5", "0", "folder", "BetaMax"),
    ("d6", "d5", "folder", "Scans"),
    ("d7", "0", "folder", "Nobody"),
    ("f1", "d3", "file", "return.pdf"),
    ("f2", "d1", "file", "logo.txt"),
    ("f3", "d2", "file", "notes.pdf"),
    ("f4", "d6", "file", "scan.jpg"),
    ("f5", "d7", "file", "stray.pdf"),
    ("f6", "d2", "file", "gone.pdf"),
    ("f7", "d2", "file", "flaky.pdf"),
    ("w1", "d1", "web_link", "site"),
]

BLOBS = {
    "f1": PDF,
    "f2": PNG,
    "f3": b"hello\n",
    "f4": JPEG,
    "f5": PDF,
    "f6": 404,
    "f7": 503,
}

# Expected registry after one run: document ID, account ID, file type, folder path, match group and enqueued flag.
EXPECTED_DOCUMENTS = Counter(
    [
        ("f1", "A", "application/pdf", "Tax/2024", "G1", True),
        ("f2", "A", "image/png", None, "G1", True),
        ("f3", "A", "application/octet-stream", "Tax", "G1", False),
        ("f4", "B", "image/jpeg", "Scans", None, True),
        ("f4", "C", "image/jpeg", "Scans", "G3", True),
    ]
)


def create_initial_state(spark: SparkSession, base_dir: Path) -> StateStore:
    """Create the state store for the first run, seeded with accounts only."""
    empty_tables = {table: table.empty(spark) for table in (DOC_REGISTRY, DOC_FOLDERS)}
    return StateStore(
        spark,
        str(base_dir / "state"),
        {ACCOUNTS: create_dataframe(spark, ACCOUNTS, ACCOUNT_ROWS), **empty_tables},
    )


def item_rows(items: list[tuple], listed_at: datetime = RUN_TIME) -> list[tuple]:
    return [(*item, None, None, None, listed_at) for item in items]


def blob_rows(blobs: dict[str, bytes | int]) -> list[tuple]:
    return [
        (id_, None, response) if isinstance(response, int) else (id_, response, 200)
        for id_, response in blobs.items()
    ]


def create_source_tables(
    spark: SparkSession, items=ITEMS, blobs=BLOBS
) -> tuple[DataFrame, DataFrame]:
    return create_dataframe(spark, SOURCE_ITEMS, item_rows(items)), create_dataframe(
        spark, SOURCE_BLOBS, blob_rows(blobs)
    )


def landed(spark: SparkSession, items=ITEMS, blobs=BLOBS) -> LandedSource:
    return LandedSource(*create_source_tables(spark, items, blobs))


def documents(state: StateStore) -> Counter:
    """Collect the registry rows in the same format as ``EXPECTED_DOCUMENTS``."""
    registry_df = with_folder_path(
        state[DOC_REGISTRY], state[DOC_FOLDERS], "folder_id", "path"
    )
    return bag(
        registry_df,
        "document_id",
        "account_id",
        "file_type",
        "path",
        "match_group_id",
        "enqueued_at IS NOT NULL",
    )
