"""Evaluate the models on held-out data: synthetic data with known labels, and the sample tables."""

import math
import random
from collections import Counter, defaultdict
from datetime import timedelta
from statistics import fmean, median

import numpy as np
import pytest

from hearthwatch.config import DAY, HOUR, MINUTE
from hearthwatch.jobs import learning, scoring
from hearthwatch.models import routines, walk_risk, wandering
from hearthwatch.plans import learned
from hearthwatch.plans.definitions import load_plan_sql
from hearthwatch.sources.tables import Tables
from tests.builders import (
    timestamp_at,
    connect_duckdb,
    make_message_rows,
    position,
    presence_payload,
    collect_sorted_rows,
    write_tables,
)

BLOCK_SENSORS = [
    "hall,B,hall,0",
    "gate,B,gate,1",
    "room,B,room,0",
    "lift,B,lift,0",
    "cellar,B,cellar,0",
]


def make_tables(spark, table_dir, arrivals, **tables) -> Tables:
    """Write test tables from the given messages, adding duplicate and malformed records."""
    rows = make_message_rows(
        [*arrivals, (arrivals[0][0], None), (arrivals[0][0], '{"deveui":')]
    )
    table_dir.mkdir(exist_ok=True)
    return Tables(
        spark, write_tables(table_dir, archived_messages=rows + rows[::7], **tables)
    )


def run(job, tables: Tables, **job_kwargs):
    model_path = f"{tables.folder}/model"
    return job(
        tables.spark, tables.archive.path, tables.lists, model=model_path, **job_kwargs
    )


def read_quality_metrics(tables: Tables):
    return tables.spark.read.json(f"{tables.folder}/model/quality").first()


def area_under_roc(risks: dict, labels: dict) -> float:
    negatives, positives = (
        [risks[key] for key in risks if labels[key] == label] for label in (0, 1)
    )
    return fmean(
        (pos > neg) + (pos == neg) / 2 for pos in positives for neg in negatives
    )


def rmse(pairs) -> float:
    return math.sqrt(fmean((predicted - actual) ** 2 for predicted, actual in pairs))


def mean_absolute_log_error(pairs) -> float:
    return fmean(abs(math.log(predicted / actual)) for predicted, actual in pairs)


@pytest.fixture(scope="module")
def sample(data_root) -> str:
    return str(data_root / "sf0.1")


def test_routine_model_recovers_and_saves_known_clusters(spark, tmp_path):
    rng = random.Random(1)
    peak_hours = {f"h{i}": [1, 4, 10, 20][i % 4] for i in range(40)}
    arrivals = [
        (
            rng.choice([hour] * 9 + [15]) * HOUR + rng.randrange(HOUR),
            presence_payload(home),
        )
        for home, hour in list(peak_hours.items()) * 30
    ]
    doors = [f"{home},{home}" for home in [*peak_hours, "silent"]]
    tables = make_tables(spark, tmp_path, arrivals, door_list=doors)

    clusters = dict(
        collect_sorted_rows(run(learning.learn_routines, tables), "home", "cluster_no")
    )

    assert clusters.keys() == peak_hours.keys()
    centroids = routines.load(spark, f"{tables.folder}/model")
    for home, hour in peak_hours.items():
        assert np.argmax(centroids[clusters[home]]) == timestamp_at(hour * HOUR).hour
    assert (
        dict(
            collect_sorted_rows(
                run(scoring.assign_routines, tables), "home", "cluster_no"
            )
        )
        == clusters
    )


def test_sample_routine_clusters_beat_busiest_quarter_baseline(spark, sample):
    archive = Tables(spark, sample).archive
    hourly_counts = defaultdict(lambda: np.zeros(24))
    for home, tick in set(archive.heard_ticks.collect()):
        hourly_counts[home][tick // HOUR % 24] += 1
    actual = collect_sorted_rows(learned.home_routine_clusters(spark, sample))
    assert [row[:2] for row in actual] == sorted(
        (home, histogram.sum()) for home, histogram in hourly_counts.items()
    )

    counts = np.array([hourly_counts[home] for home, *_ in actual])
    profiles = counts / counts.sum(axis=1, keepdims=True)

    def compute_centroid_distances(groups):
        centroids = {
            group: profiles[groups == group].mean(axis=0) for group in set(groups)
        }
        distances = {
            group: ((profiles - centroid) ** 2).sum(axis=1)
            for group, centroid in centroids.items()
        }
        assigned_dist = np.array(
            [distances[group][index] for index, group in enumerate(groups)]
        )
        return assigned_dist, np.min(list(distances.values()), axis=0)

    assigned_dist, nearest_dist = compute_centroid_distances(
        np.array([cluster for *_, cluster in actual])
    )
    baseline_dist, _ = compute_centroid_distances(
        counts.reshape(-1, 4, 6).sum(axis=2).argmax(axis=1)
    )
    assert assigned_dist.sum() <= baseline_dist.sum()
    assert np.mean(assigned_dist <= nearest_dist) >= 0.95


def test_triage_learns_from_inactivity_without_data_leakage(spark, tmp_path):
    active_until = {f"h{i}": [2, 5, 11][i % 3] * DAY for i in range(30)}
    arrivals = [
        (second, presence_payload(home))
        for home, end in active_until.items()
        for second in range(0, min(end, 10 * DAY) + 1, 6 * HOUR)
    ]
    visits = [(home, day * DAY + HOUR) for home in active_until for day in (1, 4, 7)]
    labels = {
        check_id: int(time > active_until[home] + DAY)
        for check_id, (home, time) in enumerate(visits)
    }
    edge_cases = [
        (-1, None, timestamp_at(7 * DAY), 1),
        (-2, "h0", None, 1),
        (-3, "unlisted", timestamp_at(7 * DAY), None),
    ]

    def train_and_score(name, extra_arrivals, holdout_label_fn):
        checks = [
            (
                check_id,
                home,
                timestamp_at(time),
                (
                    labels[check_id]
                    if time < 6 * DAY
                    else holdout_label_fn(labels[check_id])
                ),
            )
            for check_id, (home, time) in enumerate(visits)
        ]
        tables = make_tables(
            spark,
            tmp_path / name,
            arrivals + extra_arrivals,
            infrared_list=[f"{home},{home}" for home in active_until],
            welfare_checks=checks + edge_cases,
        )
        scored_df = run(
            learning.learn_triage, tables, checks=tables.read("welfare_checks")
        )
        return dict(collect_sorted_rows(scored_df, "check_id", "risk")), tables

    risks, tables = train_and_score("plain", [], lambda label: label)
    risks_with_altered_future, _ = train_and_score(
        "other", [(7 * DAY + HOUR, presence_payload("h1"))], lambda label: 0
    )

    assert len(risks) == 31 and 0 <= risks[-3] <= 1
    assert (
        area_under_roc(risks, labels | {-3: None})
        == read_quality_metrics(tables).area_under_roc
        == 1
    )
    assert risks_with_altered_future == pytest.approx(risks, abs=1e-6)
    ranking = [row.home for row in run(scoring.rank_homes, tables).collect()]
    assert {active_until[home] for home in ranking[20:]} == {11 * DAY}


def test_sample_triage_ranks_homes_needing_help_first(spark, sample):
    labels = dict(
        collect_sorted_rows(
            Tables(spark, sample).read("welfare_checks"), "check_id", "needed_help"
        )
    )
    risks = dict(
        collect_sorted_rows(
            learned.absence_triage_model(spark, sample), "check_id", "risk"
        )
    )
    assert area_under_roc(risks, labels) >= 0.75


def test_forecast_beats_baselines_without_data_leakage(spark, tmp_path):
    rng = random.Random(2)
    usual_hours = {f"h{i}": 3 + i % 12 for i in range(60)}
    arrivals = [
        (day * DAY + hour * HOUR, presence_payload(home))
        for day in range(9)
        for home, mean_hours in usual_hours.items()
        for hour in range(mean_hours + rng.randint(-3, 3))
    ]
    doors = [f"{home},{home}" for home in [*usual_hours, "silent"]]
    tables = make_tables(spark, tmp_path / "plain", arrivals, door_list=doors)
    truncated_arrivals = [arrival for arrival in arrivals if arrival[0] <= 8 * DAY]
    truncated_tables = make_tables(
        spark, tmp_path / "other", truncated_arrivals, door_list=doors
    )

    predictions, truncated_predictions = (
        dict(
            collect_sorted_rows(
                run(learning.learn_activity, dataset), "home", "predicted_hours"
            )
        )
        for dataset in (tables, truncated_tables)
    )

    metrics = read_quality_metrics(tables)
    assert metrics.rmse < min(
        metrics.rmse_of_previous_day, metrics.rmse_of_overall_mean
    )
    assert 0 <= predictions["silent"] < 3
    assert truncated_predictions == pytest.approx(predictions)
    next_day_forecast = collect_sorted_rows(run(scoring.forecast_activity, tables))
    assert {day for _, day, _ in next_day_forecast} == {timestamp_at(9 * DAY).date()}
    assert (
        rmse((hours, usual_hours.get(home, 0)) for home, _, hours in next_day_forecast)
        < 1.5
    )


def test_sample_forecast_beats_both_baselines(spark, sample):
    daily_activity = connect_duckdb(sample).sql(load_plan_sql("home_daily_activity"))
    active_hours = {(row[0], row[1]): row[4] for row in daily_activity.fetchall()}
    rows = collect_sorted_rows(learned.home_activity_forecast(spark, sample))
    last_day = rows[0][1]
    train_mean = fmean(
        value for (_, day), value in active_hours.items() if day < last_day
    )

    model_rmse = rmse(
        (predicted, active_hours[home, day]) for home, day, _, predicted in rows
    )
    assert model_rmse <= rmse(
        (active_hours[home, day - timedelta(1)], actual)
        for home, day, actual, _ in rows
    )
    assert model_rmse <= 0.9 * rmse((train_mean, actual) for _, _, actual, _ in rows)


def test_outing_durations_are_predicted_per_card(spark, tmp_path):
    usual_durations = {"brief": 10 * MINUTE, "middling": HOUR, "long": 5 * HOUR}
    outings = [
        (card, day * DAY, duration + day)
        for card, duration in usual_durations.items()
        for day in range(20)
    ]
    outings += [("new", 19 * DAY, HOUR), ("brief", 19 * DAY + HOUR, 299)]
    arrivals = [
        (time, position(sensor, [card], time))
        for card, left_at, duration in outings
        for sensor, time in [
            ("hall", left_at - MINUTE),
            ("gate", left_at),
            ("hall", left_at + duration),
        ]
    ]
    arrivals.append((20 * DAY - 1, position("gate", ["long"], 20 * DAY - 1)))
    cards = [f"{card},0" for card in [*usual_durations, "new"]]
    tables = make_tables(
        spark, tmp_path, arrivals, card_list=cards, sensor_list=BLOCK_SENSORS
    )

    rows = collect_sorted_rows(
        run(learning.learn_outing_durations, tables), "card_id", "predicted_seconds"
    )

    assert len(rows) == 4 * len(usual_durations) + 1
    assert dict(rows) == pytest.approx(usual_durations | {"new": HOUR}, rel=0.35)
    metrics = read_quality_metrics(tables)
    assert metrics.mean_log_error < metrics.mean_log_error_of_median / 3
    (open_outing,) = run(scoring.expect_returns, tables).collect()
    assert (
        timedelta(hours=3)
        < open_outing.expected_at - open_outing.left_at
        <= timedelta(hours=5)
    )


def test_sample_outing_durations_beat_median_baseline(spark, sample):
    conn = connect_duckdb(sample)
    ((max_arrival_ts,),) = conn.sql(
        "SELECT max(arrival_ts) FROM archived_messages"
    ).fetchall()
    outings = conn.sql(load_plan_sql("outings")).fetchall()
    valid_outings = [
        (left_at, returned_at, duration)
        for *_, left_at, _, returned_at, _, duration in outings
        if (duration or 0) >= 300
    ]
    cutoff = max_arrival_ts - timedelta(days=4)
    train_median = median(
        duration for _, returned_at, duration in valid_outings if returned_at < cutoff
    )

    predictions_df = learned.outing_duration_model(spark, sample)
    pairs = collect_sorted_rows(predictions_df, "predicted_seconds", "away_seconds")

    assert len(pairs) == sum(left_at >= cutoff for left_at, _, _ in valid_outings)
    assert mean_absolute_log_error(pairs) <= 0.95 * mean_absolute_log_error(
        (train_median, actual) for _, actual in pairs
    )


def test_wandering_flags_only_walks_anomalous_for_the_person(spark, tmp_path):
    direct_route = ["room", "hall", "lift"]
    looping_route = ["room", "cellar"] * 8
    walks = [("calm", day * DAY, direct_route) for day in range(10)]
    walks += [("athlete", day * DAY, looping_route) for day in range(10)]
    walks += [
        ("calm", 5 * DAY + 14 * HOUR, looping_route),
        ("calm", 6 * DAY + 9 * HOUR, direct_route),
    ]
    arrivals = [
        (start + step * MINUTE, position(sensor, [card], start + step * MINUTE))
        for card, start, route in walks
        for step, sensor in enumerate(route)
    ]
    tables = make_tables(
        spark,
        tmp_path,
        arrivals,
        card_list=["calm,0", "athlete,0"],
        sensor_list=BLOCK_SENSORS,
    )

    scored_df = run(learning.learn_walks, tables)

    assert scored_df.count() == len(walks)
    flagged = collect_sorted_rows(
        scored_df.filter("wandering"), "card_id", "started_at", "moves"
    )
    assert flagged == [
        ("calm", timestamp_at(5 * DAY + 14 * HOUR), len(looping_route) - 1)
    ]
    model = wandering.load(spark, f"{tables.folder}/model")
    assert collect_sorted_rows(model.people, "card_id", "usual_moves") == [
        ("athlete", 15),
        ("calm", 2),
    ]
    single_day_df = run(scoring.assess_walks, tables, day=timestamp_at(5 * DAY).date())
    expected = [("athlete", False), ("calm", False), ("calm", True)]
    assert collect_sorted_rows(single_day_df, "card_id", "wandering") == expected


def test_wandering_is_rare_in_the_sample(spark, sample):
    flag_counts = dict(
        learned.wandering_detection(spark, sample)
        .groupBy("wandering")
        .count()
        .collect()
    )
    assert flag_counts.get(True, 0) < 0.02 * flag_counts[False]


def test_wandering_flags_mostly_match_disoriented_labels(spark, data_root, tmp_path):
    tables = Tables(spark, str(data_root / "sf0.1"))
    walks_path = tables.path("walk_messages")
    scored_df = learning.learn_walks(spark, walks_path, tables.lists, str(tmp_path))
    labelled_df = walk_risk.label_walks(scored_df, tables.read("walk_reviews"))
    confusion_matrix = Counter(
        collect_sorted_rows(labelled_df, "wandering", "disoriented")
    )
    assert confusion_matrix[True, 1] > max(
        confusion_matrix[True, 0], confusion_matrix[False, 1]
    )


def test_walk_risk_predicts_held_out_reviews(spark, data_root, tmp_path):
    tables = Tables(spark, str(data_root / "sf0.1"))
    walks_path = tables.path("walk_messages")
    model_path = str(tmp_path)
    risks_df = learning.learn_walk_risk(
        spark, walks_path, tables.lists, tables.read("walk_reviews"), model_path
    )
    metrics = spark.read.json(f"{model_path}/quality").first()
    assert metrics.labelled > 500
    assert metrics.area_under_roc > 0.85
    assert metrics.brier_score < 0.7 * metrics.positive_share * (
        1 - metrics.positive_share
    )
    assert set(collect_sorted_rows(risks_df)) < set(
        collect_sorted_rows(
            scoring.rank_walks(spark, walks_path, tables.lists, model_path)
        )
    )
