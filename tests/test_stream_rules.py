"""Compare streaming rules with sequential reference implementations over random micro-batches."""

import random
from itertools import pairwise

import pandas as pd
import pytest

from hearthwatch.streaming.home_rules import (
    AbsenceRule,
    DoorWithoutMotionRule,
    RunningCountRule,
)
from hearthwatch.streaming.track_rules import (
    ExpiringCrossings,
    NetCrossingRule,
    OverdueReturns,
)
from tests import step_by_step

SECOND = 1_000_000
LAST_TICK = 150
INTERVAL = 60

pytestmark = pytest.mark.parametrize("seed", range(25))


def run_stateful_rule(rule, rows, rng, end: int, window: int = 1):
    """Run a rule over random micro-batches and return its output and final state.

    As in a stream, the rule is called only when it has input or its timer is due. Each row
    arrives at its ``second`` and is duplicated under two keys to check state isolation.
    """
    input_pdf = pd.concat(
        pd.DataFrame(rows).assign(**dict.fromkeys(rule.keys, key)) for key in "ab"
    )
    input_pdf = input_pdf.sample(frac=1, random_state=0)
    boundaries = sorted(
        {*rng.choices(range(window, end, window), k=rng.randrange(40)), end}
    )
    outputs, state = {"a": [], "b": []}, None
    for batch_start, batch_end in pairwise([0, *boundaries]):
        batch_pdf = input_pdf[input_pdf.second.between(batch_start, batch_end - 1)]
        now = batch_end * SECOND - 1
        if len(batch_pdf) or (state is not None and rule.due(state) <= now):
            output_pdf, state = rule.step(
                state, [batch_pdf] if len(batch_pdf) else [], now
            )
            for row in output_pdf.itertuples(index=False, name=None):
                outputs[row[0]].append(row[len(rule.keys) :])
            state = None if state.empty else state
            assert state is None or rule.due(state) > now
    assert outputs["a"] == outputs["b"]
    return outputs["a"], state


def make_sighting_rows(track):
    return [
        {
            "second": sighting.arrival,
            "batch": sighting.arrival // INTERVAL * INTERVAL,
            "read_second": sighting.read,
            "burst": sighting.arrival,
            "place": index,
            "flag": sighting.flag,
            "sensor_id": sighting.sensor,
            "seq": 0,
            "waiting": False,
        }
        for index, sighting in enumerate(sorted(track))
    ]


def last_batch(rows) -> int:
    return max(row["batch"] for row in rows)


def as_crossings(steps):
    return [
        (step.batch, step.sighting.read, step.sighting.flag, step.sighting.sensor)
        for step in steps
        if step.mode
    ]


def test_absence_rule_emits_each_alarm_tick_once(seed):
    rng = random.Random(seed)
    readings = step_by_step.random_readings(rng, rng.choice([0, 60, LAST_TICK]))
    rows = [
        {"second": tick, "tick": tick, "heard": tick, "listed": int(tick == 0)}
        for tick in {0, *dict(readings)}
    ]
    rule = AbsenceRule(timeout=10, start_tick=0, remind_every=3)

    tick_ranges, _ = run_stateful_rule(rule, rows, rng, LAST_TICK + 1)

    states = step_by_step.simulate_home_counts(readings, LAST_TICK, timeout=10)
    emitted_ticks = [
        tick for *_, first, last in tick_ranges for tick in range(first, last + 1)
    ]
    assert emitted_ticks == [tick for tick, counts in states.items() if counts is None]


def test_running_counts_reset_after_state_expiry(seed):
    rng = random.Random(seed)
    readings = step_by_step.random_readings(rng, rng.choice([60, LAST_TICK]))
    rows = [
        {"second": tick, "tick": tick}
        | {f"{kind}_count": readings.count((tick, kind)) for kind in ("mc", "hw")}
        for tick in {0, *dict(readings)}
    ]

    count_updates, state = run_stateful_rule(
        RunningCountRule(10), rows, rng, LAST_TICK + 1
    )

    states = step_by_step.simulate_home_counts(readings, LAST_TICK, timeout=10)
    expiry_ticks = [
        tick for tick in states if states[tick] is None and states[tick - 1] is not None
    ]
    expected = {(tick, kind, states[tick][kind]) for tick, kind in readings}
    assert sorted(count_updates) == sorted(
        expected | {(tick, "", 0) for tick in expiry_ticks}
    )
    assert (state is None) == (states[LAST_TICK] is None)


def test_door_event_matches_only_strictly_later_motion(seed):
    rng = random.Random(seed)
    times = range(0, LAST_TICK * SECOND, SECOND // 2)
    door_times = sorted(rng.sample(times, 60))
    motion_times = rng.sample(times, 25)
    rows = [
        {"second": micros // SECOND, "micros": micros, "is_door": is_door}
        for is_door, readings in ((True, door_times), (False, motion_times))
        for micros in readings
    ]

    unmatched_doors, state = run_stateful_rule(
        DoorWithoutMotionRule(5), rows, rng, LAST_TICK + 5
    )

    assert [door for (door,) in unmatched_doors] == [
        door
        for door in door_times
        if not any(0 < motion - door <= 5 * SECOND for motion in motion_times)
    ]
    assert list(state.micros) == [max(motion_times)] * 2


def test_net_crossings_match_reference(seed):
    rng = random.Random(seed)
    track = step_by_step.random_track(rng, 80)
    rows = make_sighting_rows(track)

    alarms, _ = run_stateful_rule(
        NetCrossingRule(), rows, rng, last_batch(rows) + INTERVAL, INTERVAL
    )

    steps = step_by_step.simulate_track(track, INTERVAL)
    assert sorted(alarms) == as_crossings(step_by_step.select_net_crossings(steps))


def test_idle_track_state_expires(seed):
    rng = random.Random(seed)
    track = step_by_step.random_track(rng, 80)
    rows = make_sighting_rows(track)

    crossings, state = run_stateful_rule(
        ExpiringCrossings(120), rows, rng, last_batch(rows) + 180, INTERVAL
    )

    assert crossings == as_crossings(
        step_by_step.simulate_track(track, INTERVAL, idle=120)
    )
    assert state is None


def test_leave_is_overdue_without_enter_before_deadline(seed):
    rng = random.Random(seed)
    track = step_by_step.random_track(rng, 80)
    rows = make_sighting_rows(track)
    end = last_batch(rows) + INTERVAL

    overdue, _ = run_stateful_rule(OverdueReturns(180), rows, rng, end, INTERVAL)

    crossings = [
        step for step in step_by_step.simulate_track(track, INTERVAL) if step.mode
    ]
    assert overdue == [
        (
            leave.batch,
            leave.sighting.read,
            leave.sighting.flag,
            leave.sighting.sensor,
            seq,
        )
        for seq, leave in enumerate(crossings, 1)
        if leave.mode == "Leave" and leave.batch + 180 <= end
        if not any(
            later.mode == "Enter" and later.batch < leave.batch + 180
            for later in crossings[seq:]
        )
    ]
