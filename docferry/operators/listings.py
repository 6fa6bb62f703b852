"""Operators for source listings, which have one row per item found in a folder."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, unix_micros

from docferry.functions.times import from_micros, parse_timestamp


def filter_files_and_folders(items: DataFrame) -> DataFrame:
    """Filter out links and other item types that the sync doesn't copy."""
    return items.filter("type IN ('file', 'folder')")


def get_latest_listing(items: DataFrame) -> DataFrame:
    """Return the rows of the latest listing. Its timestamp is collected first to allow predicate pushdown."""
    latest_micros = items.agg(unix_micros(F.max("listed_at"))).first()[0]
    return (
        items
        if latest_micros is None
        else items.filter(col("listed_at") == from_micros(latest_micros))
    )


def parse_items(items: DataFrame) -> DataFrame:
    """Return files and folders with ``modified_at`` parsed as a timestamp; ``bad_time`` flags malformed values."""
    parsed = filter_files_and_folders(items).withColumn(
        "instant", parse_timestamp("modified_at")
    )
    is_malformed = expr("instant IS NULL AND coalesce(modified_at, '') != ''")
    return parsed.withColumns(
        {"modified_at": col("instant"), "bad_time": is_malformed}
    ).drop("instant")
