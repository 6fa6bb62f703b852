"""Timestamp and UTC date helpers that are independent of the session time zone."""

from __future__ import annotations

from datetime import datetime, timedelta, timezone

from pyspark.sql import Column
from pyspark.sql.functions import (
    call_function,
    col,
    date_from_unix_date,
    expr,
    lit,
    pmod,
    unix_micros,
    when,
)

EPOCH = datetime(1970, 1, 1, tzinfo=timezone.utc)
MICROSECOND = timedelta(microseconds=1)

_HOUR_MINUTE = r"([01]\d|2[0-3]):[0-5]\d"
_ISO_TIME = rf"\A(?!0000)\d{{4}}-\d\d-\d\d([T ]{_HOUR_MINUTE}(:[0-5]\d(\.\d+)?)?(Z|[+-]{_HOUR_MINUTE})?)?\z"


def parse_timestamp(column: str) -> Column:
    """Parse an ISO-8601 date or timestamp, defaulting to UTC and returning null for malformed input.

    A plain cast would also accept a bare year or time of day, and would interpret values without a
    zone in the session time zone. Instead, the local part is padded to whole seconds and parsed as
    UTC, and the offset is then subtracted.
    """
    quoted_column = f"`{column}`"
    has_offset = f"length({quoted_column}) > 10 AND substring({quoted_column}, -6, 1) IN ('+', '-')"
    local_part = f"if({has_offset}, left({quoted_column}, length({quoted_column}) - 6), replace({quoted_column}, 'Z'))"
    local_as_utc = f"try_cast({local_part} || substring('0000-00-00T00:00:00', length({local_part}) + 1) || 'Z' AS timestamp_ltz)"
    sign = f"if(substring({quoted_column}, -6, 1) = '-', -1, 1)"
    hours, minutes = (
        f"try_cast(substring({quoted_column}, {start}, 2) AS int)" for start in (-5, -2)
    )
    offset_minutes = f"if({has_offset}, {sign} * ({hours} * 60 + {minutes}), 0)"
    timestamp_sql = (
        f"timestamp_micros(unix_micros({local_as_utc}) - {offset_minutes} * 60000000L)"
    )
    return when(col(column).rlike(_ISO_TIME), expr(timestamp_sql))


def elapsed_units(start: Column | str, end: Column | str, unit: timedelta) -> Column:
    """Return the number of whole units from ``start`` to ``end``, rounded towards negative infinity."""
    elapsed_micros = unix_micros(end) - unix_micros(start)
    unit_micros = lit(unit // MICROSECOND)
    return call_function(
        "div", elapsed_micros - pmod(elapsed_micros, unit_micros), unit_micros
    )


def to_utc_date(timestamp: Column | str) -> Column:
    return date_from_unix_date(
        elapsed_units(lit(EPOCH), timestamp, timedelta(days=1)).cast("int")
    )


def from_micros(micros: int) -> datetime:
    """Convert a collected ``unix_micros`` value to a UTC datetime; collecting a timestamp would lose its time zone."""
    return EPOCH + micros * MICROSECOND
