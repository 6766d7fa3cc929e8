"""Test the batch presence rules against a tick-by-tick reference implementation."""

import random

import pytest

from hearthwatch.config import HOUR, INFRARED_APP
from hearthwatch.operators import presence as rules
from hearthwatch.operators.messages import presence_readings
from hearthwatch.operators.spans import TimeSpan
from tests import step_by_step
from tests.builders import (
    START_TICK,
    timestamp_at,
    make_df,
    messages,
    micros,
    presence_payload,
    collect_sorted_rows,
)

LAST_TICK = 200
TIMEOUT = 10
SPAN = TimeSpan(micros(0), micros(LAST_TICK))
DEVICE_SCHEMA = "deveui string, kind string, home string"


@pytest.fixture(scope="module")
def homes():
    rng = random.Random(5)
    end_ticks = {
        "silent": -1,
        "stops": 50,
        "a": LAST_TICK,
        "b": LAST_TICK,
        "": LAST_TICK,
    }
    return {
        home: step_by_step.random_readings(rng, end_tick)
        for home, end_tick in end_ticks.items()
    }


@pytest.fixture(scope="module")
def states(homes):
    return {
        (home, tick): counts
        for home, readings in homes.items()
        for tick, counts in step_by_step.simulate_home_counts(
            readings, LAST_TICK, TIMEOUT
        ).items()
    }


@pytest.fixture(scope="module")
def devices(spark, homes):
    rows = [(home + kind, kind, home) for home in homes for kind in ("mc", "hw")]
    return make_df(spark, rows, DEVICE_SCHEMA)


@pytest.fixture(scope="module")
def readings(spark, homes):
    rows = [
        (home + kind, timestamp_at(tick + 0.999))
        for home in homes
        for tick, kind in homes[home]
    ]
    return make_df(spark, rows, "deveui string, arrival_ts timestamp_ntz")


@pytest.mark.parametrize("every", [1, 3, 7])
def test_alarms_fire_at_configured_interval_during_absences(
    readings, devices, states, every
):
    alarms_df = rules.generate_alarm_ticks(
        rules.absences(readings, devices, SPAN, TIMEOUT), START_TICK, every
    )
    assert collect_sorted_rows(alarms_df) == sorted(
        (home, START_TICK + tick)
        for (home, tick), counts in states.items()
        if counts is None and tick % every == 0
    )


def test_counts_absent_homes_for_every_tick(readings, devices, homes, states):
    counts_df = rules.count_alarms_per_tick(
        rules.absences(readings, devices, SPAN, TIMEOUT), SPAN
    )
    absent_counts = [
        sum(states[home, tick] is None for home in homes)
        for tick in range(LAST_TICK + 1)
    ]
    assert collect_sorted_rows(counts_df) == [
        (timestamp_at(tick), count, 0 if tick % 3 else count)
        for tick, count in enumerate(absent_counts)
    ]


def test_snapshots_contain_exactly_the_present_homes(readings, devices, states):
    snapshots_df = rules.state_snapshots(
        rules.tick_counts(readings, devices), devices, SPAN, TIMEOUT
    )
    assert collect_sorted_rows(snapshots_df.fillna(0)) == sorted(
        (timestamp_at(tick), home, counts["mc"], counts["hw"])
        for (home, tick), counts in states.items()
        if counts is not None
    )


def test_reading_at_expiry_tick_extends_session(spark):
    devices_df = make_df(spark, [("d", "mc", "home")], DEVICE_SCHEMA)
    readings_df = presence_readings(
        messages(spark, [(time, presence_payload("d")) for time in (10.9, 21)])
    )
    sessions_df = rules.sessionize_activity(
        rules.tick_counts(readings_df, devices_df), devices_df, SPAN, TIMEOUT
    )
    assert collect_sorted_rows(sessions_df) == [
        ("home", timestamp_at(0), timestamp_at(10), timestamp_at(20), 1, 0),
        ("home", timestamp_at(21), timestamp_at(21), timestamp_at(31), 1, 0),
    ]


def test_registry_determines_device_kind_and_duplicate_entries_count_twice(spark):
    registry_rows = [("d", "mc", "home"), ("d", "mc", "home"), ("UP", "mc", "home")]
    arrivals = [
        (0, presence_payload(deveui, INFRARED_APP))
        for deveui in ("D", "UP", "unlisted")
    ]
    readings_df = presence_readings(messages(spark, arrivals))
    counts_df = rules.tick_counts(
        readings_df, make_df(spark, registry_rows, DEVICE_SCHEMA)
    )
    assert collect_sorted_rows(counts_df) == [(START_TICK, "home", "mc", 2, 1)]


@pytest.mark.parametrize("longer_than", [0, HOUR - 1, HOUR, 3 * HOUR])
def test_finds_gaps_across_and_within_time_buckets(spark, longer_than):
    rng, ticks = random.Random(2), [-7]
    for _ in range(200):
        ticks.append(
            ticks[-1] + rng.choice([1, 50, HOUR - 1, HOUR, HOUR + 1, 3 * HOUR + 1])
        )
    ticks_df = make_df(
        spark, [("home", tick) for tick in ticks * 2], "home string, tick bigint"
    )
    assert collect_sorted_rows(rules.find_gaps(ticks_df, longer_than)) == [
        ("home", tick, next_tick)
        for tick, next_tick in zip(ticks, [*ticks[1:], None])
        if next_tick is None or next_tick - tick > longer_than
    ]
