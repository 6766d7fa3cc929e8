"""Apply rules to a stream's keyed state with ``transformWithStateInPandas``.

Rules never receive raw readings. A windowed aggregation in the JVM pre-aggregates and buffers them
until their tick or batch is complete. A hot key therefore produces only a few rows per second
here, and results do not depend on micro-batch boundaries.

Every state or timer access is a call from Python to the JVM. Keys are therefore hashed into
buckets that share one state value and one timer, and rules are vectorized over a whole bucket.
A rule's state is the set of rows it carries over to its next call.
"""

import inspect
import sys
from abc import ABC, abstractmethod
from collections.abc import Iterable, Iterator, Sequence
from dataclasses import dataclass
from typing import ClassVar, NamedTuple

import pandas as pd
import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql.functions import lit, pmod, xxhash64
from pyspark.sql.streaming import StatefulProcessor, StatefulProcessorHandle
from pyspark.sql.streaming.stateful_processor import ExpiredTimerInfo, TimerValues

from hearthwatch.functions.clock import MICROS_PER_SECOND

KEYS_PER_BUCKET = 1024
NEVER = sys.maxsize


class RuleResult(NamedTuple):
    """A rule's output and the rows ``kept`` as state. Keys with no state rows are evicted."""

    output: pd.DataFrame
    kept: pd.DataFrame


class StatefulRule(ABC):
    """A rule keyed by the string columns ``keys``. ``outputs`` maps its other columns to types."""

    keys: ClassVar[Sequence[str]]
    order: ClassVar[Sequence[str]]
    outputs: ClassVar[dict[str, str]]

    @abstractmethod
    def advance(self, rows: pd.DataFrame, now: int) -> RuleResult:
        """Process the state rows (flagged ``carried``) and all input through microsecond ``now``.

        Rows are sorted by ``key``, an integer group ID for the key columns, and then by ``order``.
        """

    def due(self, kept: pd.DataFrame) -> int:
        """Return the epoch microsecond at which the rule must run again even without input."""
        return NEVER

    def step(
        self, kept: pd.DataFrame | None, inputs: Iterable[pd.DataFrame], now: int
    ) -> RuleResult:
        """Combine and sort state and input rows, call :meth:`advance`, and project its result."""
        state_frames = [] if kept is None else [kept.assign(carried=True)]
        rows = pd.concat(
            [*state_frames, *(frame.assign(carried=False) for frame in inputs)]
        )
        state_columns = rows.columns[:-1]
        rows["key"] = rows.groupby(list(self.keys), sort=False).ngroup().to_numpy()
        output, kept = self.advance(
            rows.sort_values(["key", *self.order], ignore_index=True), now
        )
        return RuleResult(output[[*self.keys, *self.outputs]], kept[state_columns])


@dataclass(frozen=True)
class StateSettings:
    """The number of hash ``buckets`` and, for a bounded topic, its end in epoch microseconds."""

    buckets: int
    end_micros: int = NEVER


def is_last_in_key(rows: pd.DataFrame) -> pd.Series:
    """Return a mask of the last row for each key. The rows must be sorted."""
    return rows.key != rows.key.shift(-1, fill_value=-1)


def apply_stateful_rule(
    windows: DataFrame, window_seconds: int, rule: StatefulRule, settings: StateSettings
) -> DataFrame:
    """Apply a rule to the output of a windowed aggregation, which must not contain nulls."""
    # Pickle the classes by value so executors do not need this package installed.
    for pickled_class in (_BucketProcessor, type(rule)):
        cloudpickle.register_pickle_by_value(inspect.getmodule(pickled_class))

    output_types = dict.fromkeys(rule.keys, "string") | rule.outputs
    return (
        windows.withColumn("bucket", pmod(xxhash64(*rule.keys), lit(settings.buckets)))
        .groupBy("bucket")
        .transformWithStateInPandas(
            _BucketProcessor(rule, window_seconds, settings.end_micros),
            ", ".join(
                f"{name} {data_type}" for name, data_type in output_types.items()
            ),
            outputMode="append",
            timeMode="eventTime",
        )
    )


class _BucketProcessor(StatefulProcessor):
    """Stores a bucket's state rows in Arrow format, with one timer for the earliest deadline."""

    def __init__(
        self, rule: StatefulRule, window_seconds: int, end_micros: int
    ) -> None:
        self._rule, self._end_micros = rule, end_micros
        self._window_micros = window_seconds * MICROS_PER_SECOND

    def init(self, handle: StatefulProcessorHandle) -> None:
        self._handle = handle
        self._value = handle.getValueState("bucket", "timer bigint, kept binary")

    def handleInputRows(
        self, key: tuple, rows: Iterator[pd.DataFrame], timerValues: TimerValues
    ) -> Iterator[pd.DataFrame]:
        timer, state_bytes = self._value.get() or (None, None)
        return self._advance(timer, state_bytes, rows, timerValues)

    def handleExpiredTimer(
        self, key: tuple, timerValues: TimerValues, expiredTimerInfo: ExpiredTimerInfo
    ) -> Iterator[pd.DataFrame]:
        _, state_bytes = self._value.get()
        return self._advance(None, state_bytes, [], timerValues)

    def _advance(
        self,
        timer: int | None,
        state_bytes: bytes | None,
        inputs: Iterable[pd.DataFrame],
        timer_values: TimerValues,
    ) -> Iterator[pd.DataFrame]:
        watermark = timer_values.getCurrentWatermarkInMs() * 1000
        now = min(watermark - watermark % self._window_micros - 1, self._end_micros)
        kept = (
            None
            if state_bytes is None
            else pa.deserialize_pandas(state_bytes, use_threads=False)
        )
        output, kept = self._rule.step(kept, inputs, now)
        if kept.empty:
            self._set_timer(timer, NEVER)
            self._value.clear()
        else:
            state_bytes = pa.serialize_pandas(
                kept, nthreads=1, preserve_index=False
            ).to_pybytes()
            self._value.update(
                (self._set_timer(timer, int(self._rule.due(kept))), state_bytes)
            )
        return iter([] if output.empty else [output])

    def _set_timer(self, current_timer: int | None, deadline: int) -> int | None:
        timer = None
        if deadline != NEVER and deadline <= self._end_micros:
            timer = (
                deadline - deadline % self._window_micros + self._window_micros
            ) // 1000
        if timer != current_timer:
            if current_timer is not None:
                self._handle.deleteTimer(current_timer)
            if timer is not None:
                self._handle.registerTimer(timer)
        return timer
