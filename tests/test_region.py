"""Test the batch region rules against a sighting-by-sighting reference implementation."""

import random

import pytest
from pyspark.sql.functions import lit

from hearthwatch.functions.clock import epoch_seconds
from hearthwatch.operators import movement, region
from tests.builders import START_TICK, timestamp_at, make_df, collect_sorted_rows
from tests.step_by_step import (
    Sighting,
    simulate_track,
    select_net_crossings,
    random_track,
)

SCHEMA = (
    "card_id string, read_ts timestamp_ntz, arrival_ts timestamp_ntz, msg_offset bigint, "
    "flag int, sensor_id string"
)


def make_sightings_df(spark, tracks):
    rows = [
        (
            card,
            timestamp_at(sighting.read),
            timestamp_at(sighting.arrival),
            *sighting[2:],
        )
        for card, track in tracks.items()
        for sighting in track
    ]
    one = lit(1).cast("bigint")
    constant_cols = {
        "block": lit("B"),
        "location": lit(""),
        "msg_partition": one,
        "copies": one,
    }
    return make_df(spark, rows[::-1], SCHEMA).withColumns(constant_cols)


@pytest.fixture(scope="module")
def tracks():
    rng = random.Random(3)
    lengths = {"busy": 900, "a": 60, "b": 60, "once": 1}
    return {card: random_track(rng, length) for card, length in lengths.items()}


@pytest.mark.parametrize("interval", [1, 60, 7200])
def test_alarms_match_reference(spark, tracks, interval):
    alarms_df = region.alarms(make_sightings_df(spark, tracks), interval)
    assert collect_sorted_rows(alarms_df.drop("block")) == sorted(
        (
            card,
            START_TICK + step.batch,
            timestamp_at(step.sighting.read),
            step.sighting.sensor,
            step.mode,
        )
        for card, track in tracks.items()
        for step in select_net_crossings(simulate_track(track, interval))
    )


def test_state_history_contains_last_two_accepted_sightings(spark, tracks):
    def format_last_two(step):
        formatted = [
            f"{sighting.sensor} {timestamp_at(sighting.read)}  {sighting.flag}"
            for sighting in step.last_two
        ]
        return [*reversed(formatted), None][:2]

    history_df = region.build_state_history(
        region.trace(make_sightings_df(spark, tracks))
    )
    assert collect_sorted_rows(history_df.drop("block")) == sorted(
        (card, seq, step.accepted, *format_last_two(step))
        for card, track in tracks.items()
        for seq, step in enumerate(simulate_track(track, 60), 1)
    )


def test_batch_interval_sweep_counts_match_reference(spark, tracks):
    expected = []
    for interval in (10, 3600):
        simulated_tracks = [
            simulate_track(track, interval) for track in tracks.values()
        ]
        steps = [step for track_steps in simulated_tracks for step in track_steps]
        skipped_count = sum(not step.accepted for step in steps)
        crossing_count = sum(step.mode is not None for step in steps)
        alarm_count = sum(
            len(select_net_crossings(track_steps)) for track_steps in simulated_tracks
        )
        expected.append(
            (interval, len(steps), skipped_count, crossing_count, alarm_count)
        )
    assert (
        collect_sorted_rows(
            region.sweep_batch_intervals(make_sightings_df(spark, tracks), [10, 3600])
        )
        == expected
    )


def test_crossings_within_one_second_emit_one_alarm(spark):
    track = [Sighting(5, 5, offset, offset % 2, f"s{offset}") for offset in range(3)]
    alarms_df = region.alarms(make_sightings_df(spark, {"card": track}))
    assert collect_sorted_rows(alarms_df, "sensor_id", "mode") == [("s1", "Leave")]


def test_multi_location_sensor_emits_one_crossing_at_first_location(spark):
    sensor_rows = [
        ("in", "B", "hall", 0),
        ("out", "B", "yard", 1),
        ("out", "B", "gate", 1),
        ("out", "C", "alley", 1),
    ]
    sensors_df = make_df(
        spark, sensor_rows, "sensor_id string, block string, location string, flag int"
    )
    readings_df = make_sightings_df(
        spark, {"card": [Sighting(5, 5, 0, 0, "in"), Sighting(9, 9, 1, 1, "out")]}
    )
    sightings_df = region.add_sensor_locations(
        readings_df.drop("block", "location", "flag"), sensors_df
    )
    crossings_df = region.crossings(
        region.trace(region.nullify_locations(sightings_df))
    )
    actual = collect_sorted_rows(
        region.transitions(crossings_df, sensors_df), "block", "seq", "location", "mode"
    )
    assert actual == [("B", 1, "gate", "Leave")]


def test_incremental_position_updates_resume_mid_batch(spark):
    rng = random.Random(8)
    tracks = {f"card {i}": random_track(rng, 12) for i in range(150)}
    sightings_df = make_sightings_df(spark, tracks)
    is_before_cutoff = epoch_seconds("arrival_ts") < START_TICK + 330
    positions_df = spark.createDataFrame([], movement.POSITIONS_SCHEMA)
    for increment_df in (
        sightings_df.filter(is_before_cutoff),
        sightings_df.filter(~is_before_cutoff),
    ):
        updates_df = movement.build_position_updates(positions_df, increment_df, 60)
        positions_df = movement.merge_positions(positions_df.unionByName(updates_df))

    expected = []
    for card, track in tracks.items():
        offsets = [
            sighting.offset for sighting in simulate_track(track, 60)[-1].last_two
        ]
        expected.append((card, *reversed(offsets), None)[:3])
    actual = collect_sorted_rows(
        positions_df, "card_id", "sighting.msg_offset", "before.msg_offset"
    )
    assert actual == sorted(expected)
