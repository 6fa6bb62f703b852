"""Helpers for building small test tables and comparing results."""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterable, Mapping
from datetime import datetime, timezone
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession

from docferry.schemas import Table

RUN_TIME = datetime(2026, 3, 3, 2, tzinfo=timezone.utc)

_ARROW_TYPES = {
    "string": pa.string(),
    "binary": pa.binary(),
    "boolean": pa.bool_(),
    "int": pa.int32(),
    "bigint": pa.int64(),
    "timestamp": pa.timestamp("us", "UTC"),
}

Rows = Iterable[tuple | Mapping]


def arrow_table(table: Table, rows: Rows) -> pa.Table:
    """Build an Arrow table from dicts or tuples of leading column values. Omitted columns are null."""
    schema = pa.schema(
        {column: _ARROW_TYPES[dtype] for column, dtype in table.types.items()}
    )
    records = [
        row if isinstance(row, Mapping) else dict(zip(table.columns, row))
        for row in rows
    ]
    return pa.Table.from_pylist(records, schema)


def create_dataframe(spark: SparkSession, table: Table, rows: Rows) -> DataFrame:
    return spark.createDataFrame(arrow_table(table, rows))


def write_table(path: Path, table: Table, rows: Rows) -> None:
    path.parent.mkdir(parents=True, exist_ok=True)
    pq.write_table(arrow_table(table, rows), path)


def write_folder(folder: Path, tables: Mapping[Table, Rows]) -> str:
    """Write each table to ``folder`` as a Parquet file and return the folder's path."""
    for table, rows in tables.items():
        write_table(folder / f"{table.name}.parquet", table, rows)
    return str(folder)


def read_rows(data_dir: str, table: Table) -> list[dict]:
    return pq.read_table(f"{data_dir}/{table.name}.parquet").to_pylist()


def bag(rows: DataFrame | pa.Table, *columns: str) -> Counter:
    """Collect rows as a multiset of tuples, with timestamps in UTC and floats rounded to seven significant digits.

    For a DataFrame, also check the physical plan with ``assert_scalable``.
    """
    if isinstance(rows, DataFrame):
        rows = rows.selectExpr(*columns) if columns else rows
        assert_scalable(rows)
        rows = rows.toArrow()
    return Counter(
        zip(
            *(
                [_comparable(value) for value in column.to_pylist()]
                for column in rows.columns
            )
        )
    )


def assert_rows(actual_df: DataFrame, *expected: tuple) -> None:
    assert bag(actual_df) == Counter(expected)


def collect_as_dict(rows: DataFrame, key_column: str, *value_columns: str) -> dict:
    """Collect a dict that maps a unique key column to one value column, or to a tuple if several are given."""
    records = list(bag(rows, key_column, *value_columns).elements())
    values_by_key = {
        key: values[0] if len(values) == 1 else tuple(values)
        for key, *values in records
    }
    assert len(values_by_key) == len(records), f"{key_column} repeats"
    return values_by_key


def physical_plan(rows: DataFrame) -> str:
    """Return the physical plan as text. Once the DataFrame has been collected, this is the final AQE plan."""
    return rows._jdf.queryExecution().executedPlan().toString()


def total_shuffle_write_bytes(spark: SparkSession) -> int:
    """Return the total shuffle bytes written by a local-mode session."""
    sc = spark.sparkContext._jsc.sc()
    sc.listenerBus().waitUntilEmpty()
    return sc.statusStore().executorSummary("driver").totalShuffleWrite()


def assert_scalable(rows: DataFrame) -> None:
    """Assert that the physical plan has no nested loop join, Cartesian product or scalar Python UDF."""
    assert not re.search(
        "NestedLoopJoin|CartesianProduct|EvalPython", physical_plan(rows)
    )


def run_sql(sql: str, data_dir: str) -> pa.Table:
    """Run a SQL query in DuckDB, with each Parquet table in ``data_dir`` registered as a view."""
    with duckdb.connect() as connection:
        for path in Path(data_dir).glob("*.parquet"):
            connection.read_parquet(
                str(path / "*.parquet" if path.is_dir() else path)
            ).create_view(path.stem)
        return connection.sql(sql).to_arrow_table()


def assert_matches_sql(actual_df: DataFrame, sql: str, data_dir: str) -> None:
    expected = run_sql(sql, data_dir)
    assert actual_df.columns == expected.column_names
    assert bag(actual_df) == bag(expected)


def _comparable(value):
    if isinstance(value, float):
        return float(f"{value:.7g}") if abs(value) > 1e-7 else 0.0
    if isinstance(value, datetime):
        return value.astimezone(timezone.utc)
    return tuple(value) if isinstance(value, list) else value
