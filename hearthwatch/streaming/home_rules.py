"""Stateful per-home rules for the streaming jobs."""

from dataclasses import dataclass

import numpy as np
import pandas as pd

from hearthwatch.functions.clock import MICROS_PER_SECOND
from hearthwatch.operators.presence import COUNT_COLUMNS
from hearthwatch.streaming.state import NEVER, StatefulRule, RuleResult, is_last_in_key


class _HomeRule(StatefulRule):
    keys = ("home",)
    order = ("tick",)


@dataclass(frozen=True)
class AbsenceRule(_HomeRule):
    """Derives absence intervals from activity ticks, emitting each absent tick once.

    ``heard`` is the home's last activity as of ``tick``. A positive ``listed`` starts monitoring
    the home at that tick, and a negative one stops it. Rows with the same home and tick are merged.

    With ``remind_every``, an ongoing absence is emitted periodically; otherwise only its start and
    end are guaranteed. An interval ended by a reading has ``next_heard`` set and may be empty.
    """

    timeout: int
    start_tick: int
    remind_every: int | None = None

    outputs = dict.fromkeys(
        ["last_heard", "next_heard", "first_tick", "last_tick"], "bigint"
    )

    def advance(self, rows: pd.DataFrame, now_micros: int) -> RuleResult:
        rows = _merge_rows_per_tick(rows)
        now_tick = now_micros // MICROS_PER_SECOND
        is_last = is_last_in_key(rows)
        is_monitored = rows.listed.where(rows.listed != 0).groupby(rows.key).ffill() > 0
        has_next_reading = ~is_last & is_monitored.shift(-1, fill_value=False)
        last_seen = rows.heard.groupby(rows.key).cummax()
        next_tick = rows.tick.shift(-1, fill_value=0).mask(is_last, now_tick + 1)
        first_tick = np.maximum(last_seen + self.timeout, rows.tick + 1)
        intervals = rows.assign(
            last_heard=last_seen,
            next_heard=next_tick.astype("Int64").where(has_next_reading),
            first_tick=first_tick,
            last_tick=next_tick - 1,
        )
        should_emit = (first_tick < next_tick) | (
            has_next_reading & (last_seen + self.timeout < next_tick)
        )
        state = rows.assign(tick=now_tick, heard=last_seen, listed=1)
        return RuleResult(
            intervals[is_monitored & should_emit], state[is_monitored & is_last]
        )

    def due(self, state: pd.DataFrame) -> int:
        expiry = state.heard + self.timeout
        due_ticks = expiry.where(state.tick < expiry)
        if self.remind_every:
            next_tick = state.tick + 1
            due_ticks = due_ticks.fillna(
                next_tick + (self.start_tick - next_tick) % self.remind_every
            )
        return int(due_ticks.min()) * MICROS_PER_SECOND if due_ticks.count() else NEVER


@dataclass(frozen=True)
class RunningCountRule(_HomeRule):
    """Accumulates per-tick reading counts by kind. An empty kind marks a home's state expiring."""

    timeout: int

    outputs = {"tick": "bigint", "kind": "string", "running_count": "bigint"}

    def advance(self, rows: pd.DataFrame, now_micros: int) -> RuleResult:
        is_last = is_last_in_key(rows)
        expiry = rows.tick + self.timeout
        next_tick = rows.tick.shift(-1, fill_value=0).mask(
            is_last, now_micros // MICROS_PER_SECOND + 1
        )
        is_expired = expiry < next_tick
        session_id = (is_last | is_expired).shift(fill_value=False).cumsum()
        totals = rows[list(COUNT_COLUMNS.values())].groupby(session_id).cumsum()
        updates = [
            rows.assign(kind=kind, running_count=totals[column])[
                ~rows.carried & (rows[column] > 0)
            ]
            for kind, column in COUNT_COLUMNS.items()
        ]
        updates.append(rows.assign(tick=expiry, kind="", running_count=0)[is_expired])
        return RuleResult(
            pd.concat(updates), rows.assign(**totals)[is_last & ~is_expired]
        )

    def due(self, state: pd.DataFrame) -> int:
        return (state.tick.min() + self.timeout) * MICROS_PER_SECOND


@dataclass(frozen=True)
class DoorWithoutMotionRule(_HomeRule):
    """Emits door readings with no strictly later motion within ``wait`` seconds.

    Each row is a door or motion reading at ``micros``. A home's latest motion stays in state so
    that it can be matched with a late-arriving door reading.
    """

    wait: int

    order = ("micros", "is_door")
    outputs = {"micros": "bigint"}

    def advance(self, rows: pd.DataFrame, now_micros: int) -> RuleResult:
        deadline = rows.micros + self.wait * MICROS_PER_SECOND
        next_motion = (
            rows.micros.astype("Int64").mask(rows.is_door).groupby(rows.key).bfill()
        )
        is_expired = deadline < next_motion.fillna(now_micros + 1).astype("int64")
        is_last_motion = ~rows.is_door & ~rows.duplicated(
            ["key", "is_door"], keep="last"
        )
        return RuleResult(
            rows[is_expired], rows[is_last_motion | (next_motion.isna() & ~is_expired)]
        )

    def due(self, state: pd.DataFrame) -> int:
        door_micros = state.micros[state.is_door]
        return (
            NEVER
            if door_micros.empty
            else door_micros.min() + self.wait * MICROS_PER_SECOND
        )


def _merge_rows_per_tick(rows: pd.DataFrame) -> pd.DataFrame:
    """Merge sorted rows by home and tick, taking the max of ``heard`` and the sum of ``listed``."""
    group_starts = np.flatnonzero((rows.key.diff() != 0) | (rows.tick.diff() != 0))
    return rows.iloc[group_starts].assign(
        heard=np.maximum.reduceat(rows.heard.to_numpy(), group_starts),
        listed=np.add.reduceat(rows.listed.to_numpy(), group_starts),
    )
