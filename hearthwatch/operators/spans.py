"""The time range of recorded messages, used instead of wall-clock time during a replay."""

from dataclasses import dataclass
from datetime import date, timedelta
from typing import Self

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col

from hearthwatch.config import DAY
from hearthwatch.functions.clock import (
    MICROS_PER_SECOND,
    epoch_micros,
    from_epoch_micros,
)


@dataclass(frozen=True)
class TimeSpan:
    """A time range in epoch microseconds, inclusive at both ends."""

    first_micros: int
    last_micros: int

    @classmethod
    def of_day(cls, day: date) -> Self:
        """Create a span covering a full UTC day."""
        start = (day - date(1970, 1, 1)) // timedelta(microseconds=1)
        return cls(start, start + DAY * MICROS_PER_SECOND - 1)

    @property
    def is_empty(self) -> bool:
        return self.last_micros < self.first_micros

    @property
    def first_tick(self) -> int:
        return self.first_micros // MICROS_PER_SECOND

    @property
    def last_tick(self) -> int:
        return self.last_micros // MICROS_PER_SECOND

    def before_end(self, seconds: int) -> Column:
        """Return the timestamp ``seconds`` before the end of the span."""
        return from_epoch_micros(self.last_micros - seconds * MICROS_PER_SECOND)

    def covers(self, time_col: str) -> Column:
        """Build a range filter on a timestamp column that supports Parquet predicate pushdown."""
        first = from_epoch_micros(self.first_micros)
        last = from_epoch_micros(self.last_micros)
        return col(time_col).between(first, last)


def get_arrival_span(messages: DataFrame, time_col: str = "arrival_ts") -> TimeSpan:
    """Return the arrival time range, including malformed messages. Scans only ``time_col``."""
    first, last = messages.agg(
        epoch_micros(F.min(time_col)), epoch_micros(F.max(time_col))
    ).first()
    return TimeSpan(0, -1) if first is None else TimeSpan(first, last)
