"""Sync state persisted between runs: the manifests, the checkpoint and the application's tables."""

from __future__ import annotations

import logging
from collections.abc import Mapping, Sequence
from functools import partial, reduce
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit, xxhash64

from docferry.locations import Location
from docferry.runtime import run_concurrently, write_parquet
from docferry.schemas import (
    APPLICATION_TABLES,
    STAGING_TABLES,
    STATE_TABLES,
    TRANSFER_CALLS,
    Table,
)
from docferry.sources.tables import SUCCESS_MARKER, DataFolder, VersionedTable

log = logging.getLogger(__name__)

MAX_PIECES = 16


class InvalidStateError(ValueError):
    """The stored state violates a constraint that the jobs depend on."""


class StateStore:
    """The state tables under one location, each stored as a ``VersionedTable``.

    ``seed`` provides initial rows for tables that haven't been written here yet, such as an export of the
    application's database. A staging table that is neither stored nor seeded is empty. With ``earlier`` locations
    (oldest first), the store inherits their state and writes only the changes here.
    """

    def __init__(
        self,
        spark: SparkSession,
        location: str,
        seed: Mapping[Table, DataFrame] | None = None,
        earlier: Sequence[str] = (),
    ):
        self.spark = spark
        self.location = location
        self.seed = dict(seed or {})
        self._earlier = earlier

    def __getitem__(self, table: Table) -> DataFrame:
        versioned_table = self._stored(table)
        if versioned_table.exists():
            return versioned_table.read()
        if table in self.seed:
            return self.seed[table]
        if table in APPLICATION_TABLES:
            raise InvalidStateError(
                f"{table.name} is neither stored in {self.location} nor seeded"
            )
        return table.empty(self.spark)

    def tables(self) -> dict[Table, DataFrame]:
        return {table: self[table] for table in STATE_TABLES}

    def has_written(self, table: Table) -> bool:
        return self._stored(table).exists()

    def replace(self, table: Table, df: DataFrame) -> DataFrame:
        return self._stored(table).replace(df)

    def replace_unfinished(self, table: Table, df: DataFrame) -> DataFrame:
        """Replace the table's unfinished rows with ``df``, and return the written rows.

        Most rows are already finished, and are rewritten only on the first write to a seeded table
        or to compact a table with many commits. Extra columns in ``df`` are also written and
        returned, so that callers needn't persist the rows twice, but are not part of the table's schema.
        """
        target = self._stored(table)
        extra_columns = tuple(
            column for column in df.columns if column not in table.types
        )
        if 0 < len(target.tags()) < MAX_PIECES:
            return target.replace_unfinished(df, extra_columns)
        return _overwrite_with_union(
            target, table.finished(self[table]), df, extra_columns
        )

    def append(self, table: Table, df: DataFrame) -> DataFrame:
        """Append ``df`` and return the appended rows. The first write to a seeded table also persists its seed rows."""
        target = self._stored(table)
        if table in self.seed and not target.exists():
            return _overwrite_with_union(target, self.seed[table], df)
        return target.append(df)

    def commit(self) -> None:
        """Called when the tables are consistent. Writes here are already durable; a database-backed store commits now."""

    def path(self, table: Table) -> str:
        return f"{self.location}/{table.name}"

    def create_missing_tables(self) -> None:
        """Create each missing staging table as an empty table with its schema."""
        missing = [
            table
            for table in STAGING_TABLES
            if table not in self.seed and not self.has_written(table)
        ]
        run_concurrently(
            self.spark,
            *(
                partial(self.replace, table, table.empty(self.spark))
                for table in missing
            ),
        )

    def _stored(self, table: Table) -> VersionedTable:
        return VersionedTable(
            self.spark,
            self.path(table),
            table,
            [f"{location}/{table.name}" for location in self._earlier],
        )


def _overwrite_with_union(
    target: VersionedTable,
    base_df: DataFrame,
    new_df: DataFrame,
    keep: tuple[str, ...] = (),
) -> DataFrame:
    """Overwrite the table with the union of ``base_df`` and ``new_df``, and return only the new rows."""
    flagged_df = target.table.conform(new_df, keep).withColumn(
        "just_written", lit(True)
    )
    written_df = target.replace(
        base_df.unionByName(flagged_df, allowMissingColumns=True),
        keep=(*keep, "just_written"),
    )
    return written_df.filter("just_written").drop("just_written")


class _ColumnConstraint(NamedTuple):
    """A not-null or unique constraint on a column. ``fault`` is ``null`` or ``repeated``, respectively."""

    table: Table
    column: str
    fault: str

    def evidence(self) -> str:
        """Return the SQL expression to check for each row: its key, or a constant if a required value is null."""
        return (
            f"string(`{self.column}`)"
            if self.fault == "repeated"
            else f"if(`{self.column}` IS NULL, '', NULL)"
        )


def validate(tables: Mapping[Table, DataFrame], strict: bool = True) -> None:
    """Raise ``InvalidStateError`` for a null in a required column or a duplicate in a unique key.

    If ``strict`` is false, an item that was staged twice only logs a warning, and lookups use its first row.
    """
    errors = []
    for rule, count in _count_violations(tables).items():
        message = f"{rule.table.name}.{rule.column} is {rule.fault} in {count} rows"
        if rule == (rule.table, rule.table.source_key, "repeated") and not strict:
            log.warning(message)
        else:
            errors.append(message)
    if errors:
        raise InvalidStateError("; ".join(errors))


def _count_violations(
    tables: Mapping[Table, DataFrame],
) -> dict[_ColumnConstraint, int]:
    """Count the invalid rows for each violated constraint, checking all tables together."""
    rules = [
        _ColumnConstraint(table, key, "repeated")
        for table in tables
        for key in (table.key, table.source_key)
        if key
    ]
    num_key_rules = len(rules)
    rules += [
        _ColumnConstraint(table, column, "null")
        for table in tables
        for column in table.required
    ]

    def unpivot_rule_values(table: Table) -> DataFrame:
        pairs = [
            f"{index}, {rule.evidence()}"
            for index, rule in enumerate(rules)
            if rule.table is table
        ]
        return tables[table].selectExpr(
            f"stack({len(pairs)}, {', '.join(pairs)}) AS (rule_no, value)"
        )

    values_df = reduce(DataFrame.union, map(unpivot_rule_values, tables)).dropna()
    is_violation = f"count > 1 OR rule_no >= {num_key_rules}"
    # Check hashes first: they are cheaper to group, and unique hashes imply unique keys.
    if (
        not values_df.groupBy("rule_no", xxhash64("value"))
        .count()
        .filter(is_violation)
        .count()
    ):
        return {}
    violations_df = (
        values_df.groupBy("rule_no", "value")
        .count()
        .filter(is_violation)
        .groupBy("rule_no")
        .sum("count")
    )
    return {rules[index]: count for index, count in sorted(violations_df.collect())}


def save_snapshot(state: StateStore, location: str, strict: bool = True) -> DataFolder:
    """Validate the state and save it as a new snapshot version, which becomes visible only once complete.

    The call log is included if it exists, so that audits of past runs work on the snapshot.
    """
    tables = state.tables()
    validate(tables, strict)
    if state.has_written(TRANSFER_CALLS):
        tables[TRANSFER_CALLS] = state[TRANSFER_CALLS]
    existing_paths = Location(state.spark, f"{location}/v[0-9]*").matches()
    version = int(existing_paths[-1].rpartition("/v")[2]) + 1 if existing_paths else 1
    snapshot = DataFolder(state.spark, f"{location}/v{version:08d}")
    run_concurrently(
        state.spark,
        *(
            partial(write_parquet, df, snapshot.path(table))
            for table, df in tables.items()
        ),
    )
    Location(state.spark, f"{snapshot.location}/{SUCCESS_MARKER}").create()
    return snapshot


def load_latest_snapshot(spark: SparkSession, location: str) -> DataFolder:
    """Return the latest complete snapshot, for seeding a ``StateStore`` or running audits."""
    markers = Location(spark, f"{location}/v[0-9]*/{SUCCESS_MARKER}").matches()
    if not markers:
        raise FileNotFoundError(f"no complete snapshot in {location}")
    return DataFolder(spark, markers[-1].removesuffix(f"/{SUCCESS_MARKER}"))
