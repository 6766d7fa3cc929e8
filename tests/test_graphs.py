"""Check companion pairs and sensor graph algorithms against brute-force results."""

import random
from collections import defaultdict
from itertools import combinations, pairwise

import pytest

from hearthwatch.config import DAY
from hearthwatch.operators import companions, graphs
from hearthwatch.operators.messages import parse_position_reports
from tests.builders import (
    timestamp_at,
    make_df,
    messages,
    position,
    collect_sorted_rows,
)

MOVE_SCHEMA = "block string, from_sensor string, to_sensor string, moves bigint, move_share double"


@pytest.mark.parametrize("crowd_size", [2, 5, 1000])
def test_companion_pairs_match_brute_force_with_either_strategy(spark, crowd_size):
    rng = random.Random(4)
    card_ids = [f"K{i}" for i in range(150)]
    card_lists = [
        rng.choices(card_ids[:15], k=rng.choice([1, 2, 3, 9])) for _ in range(60)
    ]
    card_lists += [[*rng.sample(card_ids, 135), "unlisted", None] for _ in range(4)]
    arrival_times = [i % 5 * DAY + i for i in range(len(card_lists))]
    messages_df = messages(
        spark,
        [(time, position("s", ids, 0)) for time, ids in zip(arrival_times, card_lists)],
    )
    cards_df = make_df(
        spark, [(card_id, 1) for card_id in card_ids * 2], "card_id string, flag int"
    )

    reports_df = parse_position_reports(messages_df.union(messages_df))
    pairs_df = companions.find_companion_pairs(
        reports_df, cards_df, crowd_size=crowd_size
    )

    cooccurrences = defaultdict(list)
    for time, ids in zip(arrival_times, card_lists):
        for pair in combinations(sorted(set(ids) & set(card_ids)), 2):
            cooccurrences[pair].append(timestamp_at(time))
    assert collect_sorted_rows(pairs_df) == sorted(
        (*pair, day_count, len(timestamps), max(timestamps))
        for pair, timestamps in cooccurrences.items()
        if (day_count := len({ts.date() for ts in timestamps})) >= 3
    )


def test_connected_components_of_shuffled_chain_and_star(spark):
    chain = random.Random(6).sample(range(100, 164), 64)
    edges = [*pairwise(chain), *((9, leaf) for leaf in range(9)), (50, 50), (3, 9)]
    components_df = graphs.connected_components(
        make_df(spark, edges, "one int, other int")
    )
    assert collect_sorted_rows(components_df) == [
        *((node, 0) for node in range(1, 10)),
        *((node, 100) for node in range(101, 164)),
    ]


@pytest.fixture(scope="module")
def corridor(spark):
    """Build a graph where room and hall lead to two gates and the cellar's exit edge is rarely used."""
    sensor_flags = {
        "room": 0,
        "hall": 0,
        "cellar": 0,
        "attic": 0,
        "gate a": 1,
        "gate b": 1,
    }
    edges = [
        ("room", "hall", 4, 1.0),
        ("hall", "room", 6, 0.5),
        ("hall", "gate a", 3, 0.25),
        ("hall", "gate b", 3, 0.25),
        ("gate a", "attic", 5, 1.0),
        ("cellar", "gate b", 2, 1.0),
    ]
    sensors = [("B", *sensor_flag) for sensor_flag in sensor_flags.items()]
    return (
        make_df(spark, [("B", *edge) for edge in edges], MOVE_SCHEMA),
        make_df(spark, sensors, "block string, sensor_id string, flag int"),
    )


def test_hops_to_exit_ignores_low_frequency_edges(corridor):
    assert collect_sorted_rows(
        graphs.compute_hops_to_exit(*corridor).drop("block")
    ) == [
        ("attic", None, None),
        ("cellar", None, None),
        ("gate a", 0, "gate a"),
        ("gate b", 0, "gate b"),
        ("hall", 1, "gate a"),
        ("room", 2, "gate a"),
    ]


def test_exit_risk_sums_path_probabilities_within_horizon(corridor):
    risks = dict(
        collect_sorted_rows(
            graphs.compute_exit_risk(*corridor, horizon=3), "sensor_id", "risk"
        )
    )
    assert risks == {
        "attic": 0,
        "cellar": 1,
        "gate a": 1,
        "gate b": 1,
        "hall": 0.75,
        "room": 0.5,
    }
