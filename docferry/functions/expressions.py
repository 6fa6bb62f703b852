"""Helpers for building columns from SQL expressions."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column
from pyspark.sql.functions import expr


def aliased_columns(expressions: Mapping[str, str]) -> list[Column]:
    """Convert a mapping of names to SQL expressions into aliased columns."""
    return [expr(sql).alias(name) for name, sql in expressions.items()]
