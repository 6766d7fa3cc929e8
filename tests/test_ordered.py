"""Test sliced running aggregates against plain Python loops, and test time arithmetic."""

import random
from datetime import datetime, timedelta

from pyspark.sql.functions import col, shiftright

from hearthwatch.functions import clock
from hearthwatch.operators import ordered
from tests.builders import START, timestamp_at, make_df, collect_sorted_rows


def test_running_aggregates_span_slices_in_both_directions(spark):
    rng = random.Random(1)
    rows = [
        (rng.choice("aab"), index, rng.choice([None, -3, 4, 9])) for index in range(300)
    ]
    sliced_df = make_df(spark, rows, "key string, place int, value int").withColumn(
        ordered.SLICE, shiftright("place", 3)
    )
    value_col = col("value")

    preceding_df = ordered.with_preceding_aggregates(
        sliced_df, ["key"], ["place"], before=ordered.total(value_col)
    )
    result_df = ordered.with_following_aggregates(
        preceding_df, ["key"], ["place"], after=ordered.running_min(value_col)
    )

    def get_non_null_values(key, window_rows):
        return [
            value
            for row_key, _, value in window_rows
            if row_key == key and value is not None
        ]

    assert collect_sorted_rows(result_df, "place", "before", "after") == [
        (
            index,
            sum(get_non_null_values(key, rows[:index])),
            min(get_non_null_values(key, rows[index + 1 :]), default=None),
        )
        for key, index, _ in rows
    ]


def test_as_of_joins_match_equal_timestamps_and_keep_all_probe_rows(spark):
    probe_rows = [
        (0, "a", timestamp_at(0)),
        (1, "a", timestamp_at(700)),
        (2, "a", timestamp_at(9000)),
        (3, "b", timestamp_at(0)),
    ]
    probes_df = make_df(
        spark,
        [*probe_rows, (4, None, timestamp_at(700)), (5, "a", None)],
        "probe int, key string, time timestamp_ntz",
    )
    facts_df = make_df(
        spark,
        [
            ("a", timestamp_at(5), 1),
            ("a", timestamp_at(700), 2),
            ("a", timestamp_at(700), 3),
            ("a", None, 9),
            (None, timestamp_at(700), 9),
        ],
        "key string, time timestamp_ntz, fact int",
    )

    def collect_matched_facts(join_fn):
        return [
            fact
            for _, fact in collect_sorted_rows(
                join_fn(probes_df, facts_df, "key", "time"), "probe", "fact"
            )
        ]

    assert collect_matched_facts(ordered.greatest_until) == [
        None,
        3,
        3,
        None,
        None,
        None,
    ]
    assert collect_matched_facts(ordered.least_from) == [1, 2, None, None, None, None]


def test_repeated_expands_counts_across_chunk_boundaries(spark):
    counts = [1, 4096, 4097, 10_000]
    expanded_df = ordered.repeated(
        make_df(spark, [(count,) for count in counts], "copies bigint"), "copies"
    )
    assert collect_sorted_rows(expanded_df) == [
        (count, i + 1) for count in counts for i in range(count)
    ]


def test_time_arithmetic_is_exact_and_ignores_session_time_zone(spark):
    timestamps = [
        datetime(1, 1, 1),
        datetime(1969, 12, 31, 23, 59, 59, 999_999),
        START + timedelta(minutes=30, microseconds=1),
        datetime(9999, 12, 31, 23, 59, 59, 999_999),
    ]
    converted_df = make_df(
        spark, [(ts,) for ts in timestamps], "time timestamp_ntz"
    ).select(
        clock.epoch_seconds("time"),
        clock.from_epoch_micros(clock.epoch_micros("time")) == col("time"),
    )
    expected_seconds = [
        (ts - datetime(1970, 1, 1)) // timedelta(seconds=1) for ts in timestamps
    ]
    assert collect_sorted_rows(converted_df) == [
        (second, True) for second in expected_seconds
    ]
