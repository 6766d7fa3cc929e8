"""Check approximate plans against exact results. All messages, valid or malformed, are synthetic."""

import random
from bisect import bisect_left, bisect_right
from collections import Counter, defaultdict
from itertools import pairwise

import pytest

from hearthwatch.config import DAY, DOOR_APP, HOUR
from hearthwatch.jobs import intake
from hearthwatch.plans import blocks, feed, homes, replays
from hearthwatch.sources.tables import Tables
from hearthwatch.streaming.replay import Replay
from tests.builders import (
    timestamp_at,
    format_device_time,
    make_message_rows,
    position,
    presence_payload,
    collect_sorted_rows,
    write_tables,
)

UNPARSEABLE_MESSAGES = [
    (0, None),
    (0, ""),
    (0, "[]"),
    (0, '{"deveui":"cut'),
    (0, presence_payload(None)),
]


def write_archive(folder, arrivals, **lookup_lists) -> str:
    return write_tables(
        folder,
        archived_messages=make_message_rows(UNPARSEABLE_MESSAGES + arrivals),
        **lookup_lists,
    )


def is_near_quantile(value, sorted_values, quantile: float, share: float) -> bool:
    """Return whether ``value`` occurs within ``share * size + 1`` ranks of the quantile's rank."""
    ranks = range(
        bisect_left(sorted_values, value) + 1, bisect_right(sorted_values, value) + 1
    )
    size = len(sorted_values)
    return any(abs(rank - quantile * size) <= share * size + 1 for rank in ranks)


def test_estimates_distinct_visitors_per_day_and_overall(spark, tmp_path):
    rng = random.Random(1)
    arrivals = []
    exact_visitors = defaultdict(set)
    blocks_by_sensor = {"lobby": ["big"], "shared": ["big", "small"], "unlisted": []}
    for sensor, day in [("lobby", 0), ("lobby", 1)] * 150 + [
        ("shared", 2),
        ("unlisted", 3),
    ]:
        cards = [
            "",
            *(f"K{rng.randrange(40_000)}" for _ in range(200 if day < 2 else 3)),
        ]
        arrivals.append((day * DAY, position(sensor, [*cards, None], 0)))
        for block in blocks_by_sensor[sensor]:
            exact_visitors[block, str(timestamp_at(day * DAY).date())].update(cards)
            exact_visitors[block, "all"].update(cards)
    sensors = [
        "lobby,big,a,0",
        "lobby,big,b,1",
        "shared,big,,0",
        "shared,small,,1",
        "idle,none,,0",
    ]
    data_dir = write_archive(tmp_path, arrivals, sensor_list=sensors)

    assert collect_sorted_rows(blocks.approx_block_visitors(spark, data_dir)) == [
        (*key, pytest.approx(len(cards), rel=0.03))
        for key, cards in sorted(exact_visitors.items())
    ]


def test_finds_heavy_hitters_when_device_count_exceeds_sketch_capacity(spark, tmp_path):
    device_ids = ["STUCK", "stuck"] * 5000 + ["chatty"] * 160 + ["busy"] * 85
    device_ids += [f"d{i}" for i in range(20_000)]
    random.Random(2).shuffle(device_ids)
    data_dir = write_archive(
        tmp_path, [(0, presence_payload(device_id, None)) for device_id in device_ids]
    )

    exact_counts = Counter(device_id.lower() for device_id in device_ids)
    assert collect_sorted_rows(feed.approx_chatty_devices(spark, data_dir)) == [
        (device_id, pytest.approx(exact_counts[device_id], abs=0.001 * len(device_ids)))
        for device_id in ("chatty", "stuck")
    ]


def test_silence_quantiles_are_within_rank_tolerance(spark, tmp_path):
    rng = random.Random(3)
    ticks_by_home = {
        "busy": sorted(rng.sample(range(3 * DAY), 12_000)),
        "calm": [5, 6, HOUR, DAY],
        "once": [7],
    }
    arrivals = [
        (tick + 0.5, presence_payload(home))
        for home in ticks_by_home
        for tick in ticks_by_home[home] * 2
    ]
    data_dir = write_archive(
        tmp_path, arrivals, door_list=[f"{home},{home}" for home in ticks_by_home] * 2
    )

    actual = collect_sorted_rows(homes.approx_silence_quantiles(spark, data_dir))

    assert [row[0] for row in actual] == ["busy", "calm"]
    for home, gap_count, max_gap, *estimates in actual:
        gaps = sorted(
            later - earlier for earlier, later in pairwise(ticks_by_home[home])
        )
        assert (gap_count, max_gap) == (len(gaps), gaps[-1])
        for estimate, quantile in zip(estimates, (0.5, 0.9, 0.99)):
            assert is_near_quantile(estimate, gaps, quantile, share=0.01)


def lag_across_restarts(spark, folder):
    replay = Replay(Tables(spark, folder).archive.messages, restarts=2)
    return spark.read.parquet(replay.run(intake.start_delivery_lag).output)


@pytest.mark.parametrize(
    "run", [replays.approx_delivery_lag_stream, lag_across_restarts]
)
def test_delivery_lag_quantiles_are_within_rank_tolerance(spark, tmp_path, run):
    rng = random.Random(4)
    lags_by_group = defaultdict(list)
    arrivals = [
        (1, presence_payload("d", timestamp="yesterday")),
        (2, presence_payload("d", None)),
    ]
    for app_id in [DOOR_APP] * 8000 + ["other"] * 5:
        arrival_second = rng.randrange(2 * HOUR)
        lag_ms = rng.choice([rng.randrange(-5000, 900_000)] * 30 + [10**12])
        device_time = format_device_time(timestamp_at(arrival_second - lag_ms / 1000))
        arrivals.append(
            (
                arrival_second + 0.0009,
                presence_payload("d", app_id, timestamp=device_time),
            )
        )
        lags_by_group[timestamp_at(arrival_second // HOUR * HOUR), app_id].append(
            lag_ms
        )

    actual = collect_sorted_rows(run(spark, write_archive(tmp_path, arrivals)))

    assert [row[:3] for row in actual] == sorted(
        (*key, len(lags)) for key, lags in lags_by_group.items()
    )
    for hour, app_id, _, *estimates in actual:
        for estimate, quantile in zip(estimates, (0.5, 0.99)):
            assert is_near_quantile(
                estimate, sorted(lags_by_group[hour, app_id]), quantile, share=0.005
            )
