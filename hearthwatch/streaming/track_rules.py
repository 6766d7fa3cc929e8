"""Stateful streaming rules keyed by track (card and block). Each input row is a sighting."""

from dataclasses import dataclass

import pandas as pd

from hearthwatch.config import OUTSIDE
from hearthwatch.functions.clock import MICROS_PER_SECOND
from hearthwatch.streaming.state import NEVER, StatefulRule, RuleResult, is_last_in_key


class _TrackRule(StatefulRule):
    keys = ("card_id", "block")
    order = ("batch", "read_second", "burst", "place")
    outputs = {
        "batch": "bigint",
        "read_second": "bigint",
        "flag": "int",
        "sensor_id": "string",
    }


class NetCrossingRule(_TrackRule):
    """Emits the net crossings of each batch. Position state never expires."""

    def advance(self, rows: pd.DataFrame, now: int) -> RuleResult:
        accepted, is_crossing = _detect_crossings(rows, rows.key)
        return RuleResult(
            _select_net_crossings(accepted[is_crossing]),
            accepted[is_last_in_key(accepted)],
        )


class CrossingTrace(_TrackRule):
    """Like :class:`NetCrossingRule`, but emits every input row with flags for its outcome."""

    outputs = {
        **_TrackRule.outputs,
        "sightings": "bigint",
        **dict.fromkeys(["accepted", "crossed", "alarmed"], "boolean"),
    }

    def advance(self, rows: pd.DataFrame, now: int) -> RuleResult:
        accepted, is_crossing = _detect_crossings(rows, rows.key)
        traced = rows.assign(
            accepted=rows.index.isin(accepted.index),
            crossed=rows.index.isin(accepted.index[is_crossing]),
            alarmed=rows.index.isin(_select_net_crossings(accepted[is_crossing]).index),
        )
        return RuleResult(traced[~rows.carried], accepted[is_last_in_key(accepted)])


@dataclass(frozen=True)
class ExpiringCrossings(_TrackRule):
    """Emits every crossing. Position state expires after ``idle`` seconds of inactivity."""

    idle: int

    def advance(self, rows: pd.DataFrame, now: int) -> RuleResult:
        is_session_start = (rows.key.diff() != 0) | (rows.batch.diff() > self.idle)
        accepted, is_crossing = _detect_crossings(rows, is_session_start.cumsum())
        last_batches = rows.batch[is_last_in_key(rows)].to_numpy()
        positions = accepted[is_last_in_key(accepted)].assign(batch=last_batches)
        is_active = (positions.batch + self.idle) * MICROS_PER_SECOND > now
        return RuleResult(accepted[is_crossing], positions[is_active])

    def due(self, kept: pd.DataFrame) -> int:
        return (kept.batch.min() + self.idle) * MICROS_PER_SECOND


@dataclass(frozen=True)
class OverdueReturns(_TrackRule):
    """Emits each Leave that is not followed by an Enter within ``limit`` seconds.

    State holds the position and the pending Leaves (flagged ``waiting``). ``seq`` counts the
    track's crossings up to each state row. A timeout fires one microsecond before its deadline.
    """

    limit: int

    outputs = {**_TrackRule.outputs, "seq": "bigint"}

    def advance(self, rows: pd.DataFrame, now: int) -> RuleResult:
        accepted, is_crossing = _detect_crossings(rows, rows.key)
        track = accepted.key
        is_outside = accepted.flag == OUTSIDE
        has_left = accepted.waiting | (is_crossing & is_outside)
        return_batch = (
            accepted.batch.where(is_crossing & ~is_outside).groupby(track).bfill()
        )
        is_overdue = accepted.batch + self.limit <= return_batch.fillna(
            (now + 1) // MICROS_PER_SECOND
        )
        accepted = accepted.assign(
            seq=accepted.seq.groupby(track).cummax()
            + is_crossing.groupby(track).cumsum(),
            waiting=has_left & return_batch.isna() & ~is_overdue,
        )
        state_rows = accepted[accepted.waiting | is_last_in_key(accepted)]
        return RuleResult(accepted[has_left & is_overdue], state_rows)

    def due(self, kept: pd.DataFrame) -> int:
        leave_batches = kept.batch[kept.waiting]
        return (
            NEVER
            if leave_batches.empty
            else (leave_batches.min() + self.limit) * MICROS_PER_SECOND - 1
        )


def _detect_crossings(
    rows: pd.DataFrame, track: pd.Series
) -> tuple[pd.DataFrame, pd.Series]:
    """Drop out-of-order sightings and return the rest with a mask of the new crossings."""
    is_accepted = rows.read_second == rows.read_second.groupby(track).cummax()
    accepted = rows[is_accepted]
    changes_side = (accepted.flag ^ accepted.flag.shift(fill_value=0)) == 1
    return accepted, changes_side & (track[is_accepted].diff() == 0) & ~accepted.carried


def _select_net_crossings(crossings: pd.DataFrame) -> pd.DataFrame:
    """Return the last crossing per track and batch, plus the first if its direction differs.

    Crossings in the same second of the sensor's clock are deduplicated, keeping the earliest.
    """
    deduplicated = crossings.drop_duplicates(["key", "batch", "read_second"])
    first = deduplicated.drop_duplicates(["key", "batch"], keep="first")
    last = deduplicated.drop_duplicates(["key", "batch"], keep="last")
    is_reversed = (first.flag == OUTSIDE).to_numpy() != (
        last.flag == OUTSIDE
    ).to_numpy()
    return pd.concat([first[is_reversed], last])
