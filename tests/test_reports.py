"""Boundary conditions of the reports, with hand-computed results. Malformed records are synthetic."""

from datetime import date

import pytest

from hearthwatch.config import DAY, HOUR, POSITION_APP
from hearthwatch.plans import blocks, devices, feed, homes, lists, replays
from tests.builders import (
    START_TICK,
    timestamp_at,
    make_message_rows,
    position,
    presence_payload,
    collect_sorted_rows,
    write_tables,
)

BLOCK_LISTS = {
    "card_list": ["K,0", "K,1", "carer,1"],
    "sensor_list": ["in,B,hall,0", "lift,B,lift,0", "out,B,gate,1"],
}
MICROSECOND = 1e-6


@pytest.fixture
def run(spark, tmp_path):
    """Run a plan on archived ``(second, payload)`` pairs and any additional tables."""

    def run_plan(plan, arrivals=(), **tables):
        archive = {"archived_messages": make_message_rows(arrivals)}
        return plan(spark, write_tables(tmp_path, **BLOCK_LISTS | archive | tables))

    return run_plan


def make_position_messages(*sightings):
    """Build position messages for card K from ``(second, sensor)`` pairs."""
    return [(second, position(sensor, ["K"], second)) for second, sensor in sightings]


def make_alternating_crossings(*seconds):
    """Build messages in which card K starts inside and crosses the boundary at each later time."""
    return make_position_messages(
        *((second, ("in", "out")[index % 2]) for index, second in enumerate(seconds))
    )


def to_epoch_millis(second: int) -> int:
    return (START_TICK + second) * 1000


def make_health_records(*records):
    """Build device health records from ``(device, second, JSON payload)`` tuples."""
    return [
        (record_id, "door", device, timestamp_at(second), payload)
        for record_id, (device, second, payload) in enumerate(records)
    ]


def test_outing_ends_at_next_enter(run):
    outings_df = run(
        blocks.outings, make_alternating_crossings(0, 10, 3 * HOUR, 4 * HOUR)
    )
    assert collect_sorted_rows(outings_df, "seq", "returned_by", "away_seconds") == [
        (1, "in", 3 * HOUR - 10),
        (3, None, None),
    ]


def test_night_window_includes_start_and_excludes_end(run):
    night_start, night_end = 12 * HOUR, 20 * HOUR
    leave_times = [night_start - 1, night_end, DAY + night_start, DAY + night_end - 1]
    arrivals = make_alternating_crossings(
        *(second for left_at in leave_times for second in (left_at - 5, left_at))
    )
    assert collect_sorted_rows(run(blocks.night_leaves, arrivals)) == [
        (
            "K",
            date(2025, 3, 10),
            2,
            1,
            timestamp_at(leave_times[2]),
            timestamp_at(leave_times[3]),
        )
    ]


def test_escort_requires_another_card_within_one_minute(run):
    carer_messages = [
        (DAY, position("out", ["carer"], second)) for second in (1000 + 60, 2000 - 61)
    ]
    arrivals = make_alternating_crossings(0, 1000, 1500, 2000) + carer_messages
    assert collect_sorted_rows(run(blocks.unescorted_leaves, arrivals), "read_ts") == [
        (timestamp_at(2000),)
    ]


def test_bursts_split_on_gaps_over_thirty_seconds_and_debounce_to_net_change(run):
    arrivals = make_alternating_crossings(0, 570, 600, 630, 661, 662, 5000)
    flapping_rows = collect_sorted_rows(
        run(blocks.boundary_flapping, arrivals).drop("card_id", "block")
    )
    debounced_rows = collect_sorted_rows(
        run(blocks.settled_crossings, arrivals), "settled_at", "mode", "transitions"
    )
    assert flapping_rows == [(1, timestamp_at(570), timestamp_at(630), 3, 2, "Leave")]
    assert debounced_rows == [
        (timestamp_at(630), "Leave", 3),
        (timestamp_at(5000), "Enter", 1),
    ]


def test_stays_and_moves_allow_ten_minutes_between_sightings(run):
    arrivals = make_position_messages(
        (0, "in"), (600, "in"), (1201, "in"), (1801, "lift"), (2402, "in")
    )
    stays = collect_sorted_rows(
        run(blocks.sensor_stays, arrivals), "stay_no", "sensor_id", "sightings"
    )
    assert stays == [(1, "in", 2), (2, "in", 1), (3, "lift", 1), (4, "in", 1)]
    assert collect_sorted_rows(run(blocks.sensor_moves, arrivals)) == [
        ("B", "in", "lift", 1, 1, 1.0)
    ]


def test_forward_clock_skew_suppresses_leave(run):
    arrivals = [
        (0, position("in", ["K"], HOUR)),
        *make_position_messages((100, "lift"), (200, "out"), (HOUR, "in")),
    ]
    assert collect_sorted_rows(run(blocks.region_transitions, arrivals)) == []
    assert collect_sorted_rows(run(feed.clock_freezes, arrivals)) == [
        ("K", "B", "in", timestamp_at(0), timestamp_at(HOUR), 2, 1)
    ]


@pytest.mark.parametrize(
    ("steps", "missed"),
    [
        ([(second, "out", second) for second in range(100, 600, 100)], 1),
        ([(100, "out", 100), (2000, "in", 2000)], 2),
        ([(100, "out", 100), (2000, "in", 50)], 1),
    ],
    ids=["staying outside", "out and back in", "a lagging return"],
)
def test_missed_crossings_follow_the_crossing_rule(run, steps, missed):
    sightings = [(0, "in", HOUR), *steps]
    arrivals = [
        (second, position(sensor, ["K"], event_time))
        for second, sensor, event_time in sightings
    ]
    freezes_df = run(feed.clock_freezes, arrivals)
    assert collect_sorted_rows(freezes_df, "skipped", "missed_crossings") == [
        (len(steps), missed)
    ]


def test_sensor_with_heartbeat_is_not_silent(run):
    arrivals = [
        *make_position_messages((0, "out")),
        (DAY, presence_payload("IN", POSITION_APP)),
    ]
    assert collect_sorted_rows(run(feed.silent_sensors, arrivals)) == [
        ("B", "lift", False, None, 0),
        ("B", "out", True, timestamp_at(0), 0),
    ]


def test_welfare_check_window_includes_absence_start_and_excludes_end(run):
    arrivals = [(second, presence_payload("d")) for second in (0, 2 * DAY, 4 * DAY)]
    visits = [(1, DAY - 60), (2, 2 * DAY), (4, 3 * DAY), (3, 3 * DAY)]
    checks = [
        (check_id, "home", timestamp_at(second), None) for check_id, second in visits
    ]
    response_times_df = run(
        homes.absence_response_times,
        arrivals,
        door_list=["d,home"],
        welfare_checks=checks,
    )
    assert collect_sorted_rows(
        response_times_df, "absent_from", "check_id", "wait_seconds"
    ) == [
        (timestamp_at(DAY), None, None),
        (timestamp_at(3 * DAY), 3, 0),
    ]


def test_home_timeout_training_excludes_last_four_days(run):
    hours = [8, 40, 100, 110, 121, 150, 160]
    arrivals = [(0, None), *((hour * HOUR, presence_payload("d")) for hour in hours)]
    assert collect_sorted_rows(
        run(homes.personal_timeouts, arrivals, door_list=["d,home", "x,silent"])
    ) == [
        ("home", 10 * HOUR, 1, 1),
        ("silent", DAY, 0, 0),
    ]


def test_absence_is_classified_by_first_matching_cause(run):
    device_messages = [
        (5, presence_payload(device))
        for device in ("d1", "d2", "d3", "m3", "d4", "m4", "d5")
    ]
    causes_df = run(
        homes.absence_causes,
        [(0, presence_payload("m2")), *device_messages, (2 * DAY, None)],
        door_list=[
            "d0,never",
            "d1,flat",
            "d2,away",
            "d3,worry",
            "d4,unmetered",
            "d5,blind",
        ],
        infrared_list=["m1,flat", "m2,away", "m3,worry", "m4,unmetered"],
        metric_records=make_health_records(
            ("d1", 0, '{"battery":50}'),
            ("d1", DAY, '{"battery":10}'),
            ("d2", DAY + 600, '{"battery":1}'),
            ("d3", 0, '{"battery":1}'),
            ("m3", 0, '{"battery":"80"}'),
            ("d4", 0, '{"battery":9}'),
        ),
    )
    assert collect_sorted_rows(causes_df.drop("absent_from")) == [
        ("away", "went_out", None),
        ("blind", "unexplained", None),
        ("flat", "flat_battery", 10),
        ("never", "never_heard", None),
        ("unmetered", "unexplained", 9),
        ("worry", "unexplained", 80),
    ]


def test_coverage_gaps_ignore_unmatchable_device_ids(run):
    gaps_df = run(
        lists.home_coverage_gaps,
        door_list=[
            "d1,whole",
            "D2,typo",
            ",typo",
            '"d2",typo',
            " d2,typo",
            "d2\t,typo",
        ],
        infrared_list=["m1,whole", "m2,typo"],
        home_residents=[("whole", "K"), ("typo", "carer"), ("bare", "K"), (None, "K")],
    )
    assert collect_sorted_rows(gaps_df) == [
        ("bare", "no_door"),
        ("bare", "no_infrared"),
        ("typo", "no_door"),
        ("typo", "no_watched_card"),
    ]


def test_scientific_notation_is_numeric_only_when_unquoted(run):
    values = ["1e20", '"1e20"', '"-2.5"', '"+3"', '"4."', "true", "null", '{"x":oops}']
    records = make_health_records(*(("d", 0, f'{{"m":{value}}}') for value in values))
    stats_df = run(devices.metric_daily_stats, metric_records=records * 2)
    assert collect_sorted_rows(
        stats_df, "reports", "numeric_reports", "min_value", "max_value"
    ) == [(6, 2, -2.5, 1e20)]


def test_battery_drain_fit_requires_three_distinct_timestamps(run):
    levels = [
        ("a", 0, 90),
        ("a", 1, 88),
        ("a", 3, 84),
        ("a", 4, 101),
        ("b", 0, 9),
        ("b", 1, 8),
    ]
    records = make_health_records(
        *(
            (device, day * DAY, f'{{"battery":{level}}}')
            for device, day, level in levels
        )
    )
    assert collect_sorted_rows(
        run(devices.battery_drain_fit, metric_records=records * 2)
    ) == [("a", 3, timestamp_at(3 * DAY), pytest.approx(2), pytest.approx(84))]


def test_occupancy_is_sampled_just_before_hour_end_and_forward_filled(run):
    late_message = (HOUR + 1, position("in", ["K"], 0))
    arrivals = [
        *make_position_messages((HOUR - MICROSECOND, "in"), (HOUR, "out")),
        late_message,
        (2 * HOUR, None),
    ]
    assert collect_sorted_rows(run(blocks.block_occupancy_hourly, arrivals)) == [
        ("B", timestamp_at(0), 1, 0),
        ("B", timestamp_at(HOUR), 0, 1),
        ("B", timestamp_at(2 * HOUR), 0, 1),
    ]


def test_card_is_silent_after_exactly_one_day(run):
    arrivals = [(0, position(sensor, ["old"], DAY)) for sensor in ("z", "unlisted")]
    arrivals += [(MICROSECOND, position("in", ["recent"], 0)), (DAY, None)]
    cards = ["old,0", "old,0", "recent,0", "never,0", "carer,1"]
    silent_cards_df = run(blocks.unseen_cards, arrivals, card_list=cards)
    assert collect_sorted_rows(silent_cards_df) == [
        ("never", None, None),
        ("old", timestamp_at(0), "unlisted"),
    ]


def test_device_in_active_home_is_silent_after_exactly_one_day(run):
    arrivals = [
        (0, presence_payload("a")),
        (0, presence_payload("c")),
        (MICROSECOND, presence_payload("b")),
        (DAY, None),
    ]
    doors = ["a,home", "b,home", "B,home", "c,all silent"]
    assert collect_sorted_rows(
        run(homes.silent_devices, arrivals, door_list=doors)
    ) == [
        ("home", "B", None, timestamp_at(MICROSECOND)),
        ("home", "a", timestamp_at(0), timestamp_at(MICROSECOND)),
    ]


def test_activity_drop_is_strictly_below_half_of_seven_day_median(run):
    counts_by_device = {
        "half": [4, 0, 9, 4, 0, 9, 0, 2],
        "less": [4, 0, 9, 4, 0, 9, 0, 1],
    }
    arrivals = [
        (day * DAY, presence_payload(device))
        for device, daily_counts in counts_by_device.items()
        for day, count in enumerate(daily_counts)
        for _ in range(count)
    ]
    drops_df = run(
        homes.home_activity_drops, arrivals, door_list=["half,A", "less,B", "never,C"]
    )
    assert collect_sorted_rows(drops_df) == [("B", date(2025, 3, 16), 1, 4)]


def test_reading_at_expiry_tick_prevents_timeout(run):
    arrivals = [(0, None), (60, presence_payload("d")), (70, None)]
    # With a 10-second timeout, the home is absent at ticks 10-59 and 70, and alarms at 12, 15, ... 57.
    assert collect_sorted_rows(
        run(homes.timeout_sweep, arrivals, door_list=["d,home"])
    ) == [
        (10, 2, 1, 51, 16),
        *((timeout, 0, 0, 0, 0) for timeout in (60, HOUR, 6 * HOUR, 12 * HOUR, DAY)),
    ]


def test_absence_location_uses_position_known_as_of_absence_start(run):
    arrivals = [
        *make_position_messages((0, "lift"), (DAY, "out"), (DAY, "in")),
        (5, position("lift", ["K"], DAY + 1)),
        (DAY + MICROSECOND, position("lift", ["K"], DAY)),
    ]
    residents = [("A", "K"), ("A", "K"), ("A", "unseen"), ("B", None), ("B ", "K")]
    locations_df = run(
        homes.absence_whereabouts,
        arrivals,
        door_list=["a,A", "b,B"],
        home_residents=residents,
    )
    assert collect_sorted_rows(locations_df) == [
        ("A", timestamp_at(DAY), "K", timestamp_at(DAY), "B", "hall", 0),
        ("A", timestamp_at(DAY), "unseen", None, None, None, None),
        ("B", timestamp_at(DAY), None, None, None, None, None),
    ]


def test_offset_gaps_are_detected_per_partition_across_archived_and_live_tables(run):
    archived = [
        (3, 0, timestamp_at(1), None, None),
        (70_000, 0, timestamp_at(5), None, ""),
        (9, 1, timestamp_at(2), None, ""),
    ]
    live = [
        (70_000, 0, timestamp_at(4), None, ""),
        (70_001, 0, timestamp_at(6), None, ""),
        (11, 1, timestamp_at(7), None, ""),
    ]
    assert collect_sorted_rows(
        run(feed.offset_gap_audit, archived_messages=archived, live_messages=live)
    ) == [
        (0, 4, 69_999, 69_996, timestamp_at(1), timestamp_at(4)),
        (1, 10, 10, 1, timestamp_at(2), timestamp_at(7)),
    ]


def test_unregistered_devices_are_reported_per_job(run):
    payloads = [
        presence_payload("AB"),
        presence_payload("ab"),
        presence_payload("in"),
        position("d", ["K", "L"], 0),
    ]
    rows = make_message_rows(
        enumerate([*payloads, presence_payload("d"), position("no cards", [None], 0)])
    )
    unregistered_df = run(
        feed.unregistered_devices,
        archived_messages=rows * 2,
        door_list=[" Ab,A", "d,B"],
    )
    assert collect_sorted_rows(unregistered_df) == [
        ("presence", "ab", 2, timestamp_at(0), timestamp_at(1), True),
        ("presence", "in", 1, timestamp_at(2), timestamp_at(2), False),
        ("region", "d", 1, timestamp_at(3), timestamp_at(3), False),
    ]


def test_median_lag_uses_lower_middle_value(run):
    times = [(0.9, 2), (70.9, 69), (130, 125), (190, 100)]
    arrivals = [
        (second, position("in", ["K"], event_time)) for second, event_time in times
    ]
    assert collect_sorted_rows(run(feed.sensor_lag_report, arrivals)) == [
        ("B", "in", 4, 1, -2, 1, 90)
    ]


def test_batch_preview_returns_first_ten_readings_per_minute(run):
    card_readings = [
        (60 - MICROSECOND, list("kjihgfedc")),
        (0, ["z", "z"]),
        (60, ["a"]),
        (120, []),
    ]
    arrivals = [(second, position("in", cards, 0)) for second, cards in card_readings]
    preview_df = run(feed.batch_preview, arrivals)
    assert collect_sorted_rows(
        preview_df, "batch_start", "place", "card_id", "batch_readings"
    ) == [
        *(
            (timestamp_at(0), row_number, card, 11)
            for row_number, card in enumerate("zzkjihgfed", 1)
        ),
        (timestamp_at(60), 1, "a", 1),
    ]


def test_card_region_state_is_retained_while_unmonitored(run):
    changes = [
        (2, "K", "drop", None, timestamp_at(60)),
        (1, "K", "put", 0, timestamp_at(180)),
    ]
    arrivals = make_position_messages(
        (59, "in"), (60, "out"), (179, "out"), (180, "out")
    )
    alarms_df = run(blocks.region_alarm_changing_cards, arrivals, card_changes=changes)
    assert collect_sorted_rows(alarms_df, "time_ms", "mode", "ts") == [
        (to_epoch_millis(240), "Leave", str(timestamp_at(180)))
    ]


def test_home_initial_state_has_zero_count_per_installed_device_type(run):
    doors = ["a,A", "a,A", "A,A", "c,A "]
    detectors = ["a,A", "b,B"]
    state_df = run(lists.home_initial_state, door_list=doors, infrared_list=detectors)
    assert collect_sorted_rows(state_df) == [
        ("A", 0, 0, 2),
        ("A ", 0, None, 1),
        ("B", None, 0, 1),
    ]


def test_metric_listing_returns_values_as_text(run):
    payload = '{"a": 1, "a": null, "A": "", "b": null, "b": true, "n": {"x": [1.5, null]}, "e": 1e400}'
    records = make_health_records(
        ("d", 0, payload), ("d", 0, "[1]"), ("d", 0, "{}"), ("d", 0, '{"a": 1')
    )
    metrics_df = run(devices.metric_listing, metric_records=records * 2)
    assert collect_sorted_rows(metrics_df, "metric", "metric_text") == [
        ("A", ""),
        ("b", "true"),
        ("e", "1e400"),
        ("n", '{"x":[1.5,null]}'),
    ]


def test_last_seen_counts_duplicates_and_handles_out_of_order_messages(run):
    rows = make_message_rows(
        [
            (9.5, presence_payload("d")),
            (1, presence_payload("d")),
            (5, presence_payload("m")),
        ]
    )
    last_seen_df = run(
        replays.home_last_seen_upsert_stream,
        archived_messages=[*rows, rows[2]],
        door_list=["d,A", "d,A", "e,B"],
        infrared_list=["m,A"],
    )
    assert collect_sorted_rows(last_seen_df) == [
        ("A", timestamp_at(9.5), timestamp_at(5), 6),
        ("B", None, None, 0),
    ]


def test_warm_start_alarms_exactly_one_day_after_last_archived_reading(run):
    alarms_df = run(
        replays.presence_alarm_warm_start,
        [(0, None), (6, presence_payload("a")), (DAY + 5, presence_payload("c"))],
        live_messages=make_message_rows(
            [(DAY, None), (DAY + 9, presence_payload("b"))], first_offset=3
        ),
        door_list=["a,heard once", "b,back live", "c,back in the archive"],
    )
    expected_ticks = {
        "back in the archive": [3],
        "back live": [3, 6],
        "heard once": [6, 9],
    }
    assert collect_sorted_rows(alarms_df, "address", "time_ms") == [
        (home, to_epoch_millis(DAY + tick))
        for home in expected_ticks
        for tick in expected_ticks[home]
    ]


def test_warm_start_resumes_from_archived_position(run):
    archived = make_position_messages((0, "in"), (10, "in"), (10, "out"))
    new_arrivals = [
        (20, position("in", ["K"], 9)),
        *make_position_messages((30, "lift")),
    ]
    live = make_message_rows([*archived, *new_arrivals])[1:]
    alarms_df = run(replays.region_alarm_warm_start, archived, live_messages=live)
    assert collect_sorted_rows(alarms_df, "time_ms", "sensor_id", "mode") == [
        (to_epoch_millis(60), "lift", "Enter")
    ]
