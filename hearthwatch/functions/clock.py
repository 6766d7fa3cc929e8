"""Arithmetic on UTC timestamps stored as ``timestamp_ntz``.

``date_trunc``, ``date_format`` and ``unix_timestamp`` convert through the session time zone, which
shifts timestamps that fall in a daylight saving gap. These expressions avoid that conversion.
"""

from pyspark.sql import Column
from pyspark.sql.functions import col, expr, floor, lit, pmod, sequence, when

MICROS_PER_SECOND = 1_000_000

Value = Column | str | int


def _to_column(value: Value) -> Column:
    return col(value) if isinstance(value, str) else lit(value)


def _epoch() -> Column:
    return expr("TIMESTAMP_NTZ '1970-01-01 00:00:00'")


def _exact_seconds(start: Value, end: Value) -> Column:
    return (_to_column(end) - _to_column(start)).cast("decimal(18, 6)")


def seconds_between(start: Value, end: Value) -> Column:
    """Return the number of seconds from ``start`` to ``end``, rounded down."""
    return floor(_exact_seconds(start, end)).cast("bigint")


def epoch_seconds(timestamp: Value) -> Column:
    """Convert a timestamp to epoch seconds, rounded down."""
    return seconds_between(_epoch(), timestamp)


def epoch_micros(timestamp: Value) -> Column:
    """Convert a timestamp to epoch microseconds."""
    return (_exact_seconds(_epoch(), timestamp) * MICROS_PER_SECOND).cast("bigint")


def add_seconds(timestamp: Value, seconds: Value) -> Column:
    """Add a whole number of seconds to a timestamp."""
    return _to_column(timestamp) + _to_column(seconds).cast("bigint").cast(
        "interval second"
    )


def from_epoch_seconds(seconds: Value) -> Column:
    """Convert epoch seconds to a timestamp; the inverse of :func:`epoch_seconds`."""
    return add_seconds(_epoch(), seconds)


def from_epoch_micros(micros: Value) -> Column:
    """Convert epoch microseconds to a timestamp; the inverse of :func:`epoch_micros`."""
    return _epoch() + expr("INTERVAL '0.000001' SECOND") * _to_column(micros).cast(
        "bigint"
    )


def floor_to(number: Value, step: Value) -> Column:
    """Round ``number`` down to the nearest multiple of ``step``."""
    return _to_column(number) - pmod(_to_column(number), _to_column(step))


def period_start(timestamp: Value, length: Value) -> Column:
    """Return the start of a timestamp's ``length``-second tumbling window, in epoch seconds."""
    return floor_to(epoch_seconds(timestamp), length)


def inclusive_sequence(start: Value, end: Value, step: int = 1) -> Column:
    """Return the array ``start, start + step, ...`` through ``end``, or null if ``end < start``."""
    start = _to_column(start).cast("bigint")
    end = _to_column(end).cast("bigint")
    return when(start <= end, sequence(start, end, lit(step).cast("bigint")))


def format_timestamp(timestamp: Value) -> Column:
    """Format a whole-second timestamp as ``yyyy-MM-dd HH:mm:ss``."""
    return _to_column(timestamp).cast("string")
