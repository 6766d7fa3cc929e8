"""Tests for streaming jobs: micro-batches, crash recovery, reporting, clocks and state size."""

import json
import random
import time
from collections import Counter
from concurrent.futures import ThreadPoolExecutor
from dataclasses import replace
from pathlib import Path
from threading import Event

import pytest
from pyspark.sql.streaming.listener import QueryProgressEvent

from hearthwatch.config import DAY
from hearthwatch.jobs import alarms, intake, records, watches
from hearthwatch.operators import events
from hearthwatch.plans import replays
from hearthwatch.plans.catalog import PLANS
from hearthwatch.plans.definitions import list_sql_plans, load_plan_sql
from hearthwatch.session import session_settings
from hearthwatch.sinks.archive import MessageArchive
from hearthwatch.sinks.feeds import FolderFeed
from hearthwatch.sources.topics import FolderTopic, read_messages
from hearthwatch.streaming.replay import FROM_EARLIEST, Replay
from hearthwatch.streaming.running import (
    INTAKE_METRIC,
    QueryLogger,
    RunOptions,
    await_termination,
)
from tests import awkward
from tests.builders import (
    START_TICK,
    append_message_file,
    timestamp_at,
    write_list_files,
    position,
    presence_payload,
    collect_sorted_rows,
)

STREAMING_PLANS = [
    name for name in list_sql_plans() if PLANS[name].__module__ == replays.__name__
]
CATCH_UP = RunOptions(mode="catch_up", start_position="earliest", state_partitions=1)
DRAIN = replace(CATCH_UP, mode="drain")
NO_EMPTY_BATCHES = {"spark.sql.streaming.noDataMicroBatches.enabled": "false"}


def crash_before_last_commit(checkpoint: str) -> None:
    """Delete each job's latest commit to simulate a crash after writing its last batch."""
    for commits_dir in Path(checkpoint.removeprefix("file:")).glob("*/stream/commits"):
        max(commits_dir.glob("[0-9]*"), key=lambda commit: int(commit.name)).unlink()


class RoughReplay(Replay):
    """Replay input in chunks to a running job and simulate a crash between write and commit.

    No-data batches are disabled until the crash so the retried batch has both input and output.
    """

    def __init__(self, messages, restarts=1, cuts=()):
        super().__init__(messages, restarts=5, cuts=cuts)

    def run(self, start, options=FROM_EARLIEST, **kwargs):
        self.release()
        with session_settings(self._spark, NO_EMPTY_BATCHES):
            job = self.start(start, options, **kwargs)
        try:
            while self.waiting:
                for query in getattr(job, "queries", [job]):
                    query.processAllAvailable()
                if len(self.waiting) == 1:
                    job.stop()
                self.release()
        finally:
            job.stop()
        crash_before_last_commit(self.checkpoint)
        await_termination(self.start(start, replace(options, mode="drain"), **kwargs))
        return self


@pytest.fixture(scope="module")
def rough_runs(request, spark, tmp_path_factory):
    data_dir = awkward.write_edge_case_tables(tmp_path_factory.mktemp("rough"), seed=2)

    def run_plan(plan):
        result_df = PLANS[plan](spark, data_dir)
        return data_dir, result_df.columns, collect_sorted_rows(result_df)

    selected_tests = [
        item for item in request.session.items if "rough_runs" in item.fixturenames
    ]
    plans = [item.callspec.params["plan"] for item in selected_tests]
    with pytest.MonkeyPatch.context() as patch, ThreadPoolExecutor(
        max_workers=8
    ) as pool:
        patch.setattr(replays, "Replay", RoughReplay)
        return {plan: pool.submit(run_plan, plan) for plan in plans}


@pytest.fixture
def lists(tmp_path):
    return write_list_files(
        tmp_path,
        door_list=["d,home"],
        infrared_list=[],
        card_list=["K,0"],
        sensor_list=["in,B,hall,0", "out,B,gate,1"],
    )


@pytest.fixture
def places(tmp_path):
    (tmp_path / "topic").mkdir()
    return {
        "source": FolderTopic(str(tmp_path / "topic")),
        "output": str(tmp_path / "output"),
        "checkpoint": str(tmp_path / "checkpoint"),
    }


@pytest.fixture
def feed_places(places):
    return places | {"output": FolderFeed(places["output"])}


def read_sent_events(spark, places, field: str) -> list[tuple]:
    """Return (field value, seconds since START_TICK) for each event in the feed."""
    rows = collect_sorted_rows(
        events.deserialize_events(places["output"].read(spark), [field]),
        field,
        "time_ms",
    )
    return [(value, time_ms // 1000 - START_TICK) for value, time_ms in rows]


def count_state_rows(query) -> int:
    return sum(operator.numRowsTotal for operator in query.lastProgress.stateOperators)


def test_each_batch_reports_its_count_and_first_ten_alarms(
    spark, tmp_path, lists, feed_places
):
    append_message_file(
        tmp_path / "topic", [(0, presence_payload("d")), (60, "unreadable")]
    )
    reports = []
    options = replace(DRAIN, report=reports.append)
    await_termination(
        alarms.start_presence_alarms(spark, lists=lists, options=options, **feed_places)
    )

    assert [report.counts["alarms"] for report in reports] == [0, 17]
    assert [json.loads(row) for row in reports[1].first_rows] == [
        {
            "time": (START_TICK + tick) * 1000,
            "eventType": 2,
            "extend": {"address": "home", "older_id": "tbd"},
        }
        for tick in range(12, 42, 3)
    ]
    with pytest.raises(ValueError, match="drained"):
        alarms.start_presence_alarms(
            spark, lists=lists, options=CATCH_UP, **feed_places
        )


def test_restart_applies_list_changes(spark, tmp_path, feed_places):
    runs = [
        (CATCH_UP, [0, 15], ["a,stays", "b,leaves"]),
        (DRAIN, [25], ["a,stays", "c,joins"]),
    ]
    for options, seconds, doors in runs:
        append_message_file(
            tmp_path / "topic",
            [(second, presence_payload("b")) for second in seconds],
            seconds[0],
        )
        lists = write_list_files(tmp_path, door_list=doors, infrared_list=[])
        await_termination(
            alarms.start_presence_alarms(
                spark, lists=lists, options=options, **feed_places
            )
        )

    expected_ticks = {"joins": [24], "leaves": [12], "stays": [12, 15, 18, 21, 24]}
    assert read_sent_events(spark, feed_places, "address") == [
        (home, tick) for home in expected_ticks for tick in expected_ticks[home]
    ]


def test_wall_clock_raises_alarms_without_input(spark, lists, feed_places):
    alarm_raised = Event()

    def on_report(report):
        if report.counts["alarms"]:
            alarm_raised.set()

    options = RunOptions(wall_clock=True, state_partitions=1, report=on_report)
    job = alarms.start_alarm_feed(
        spark, lists=lists, timeout=1, options=options, **feed_places
    )
    try:
        assert alarm_raised.wait(timeout=120)
    finally:
        job.stop()
    assert not any(query.isActive for query in job.queries)


def test_alarm_query_failure_stops_both_queries(spark, tmp_path, lists, feed_places):
    def fail_region_job(report):
        if report.job == "region-alarms":
            raise OSError("the feed is full")

    append_message_file(tmp_path / "topic", [(0, presence_payload("d"))])
    options = replace(CATCH_UP, mode="follow", report=fail_region_job)
    job = alarms.start_alarm_feed(spark, lists=lists, options=options, **feed_places)
    with pytest.raises(Exception, match="the feed is full"):
        await_termination(job)
    assert not any(query.isActive for query in job.queries)


def test_latest_start_position_applies_only_to_first_run(spark, tmp_path, places):
    from_latest = replace(CATCH_UP, start_position="latest")
    for offset, payload in enumerate(
        ["before", "while stopped", "while stopped again"]
    ):
        append_message_file(tmp_path / "topic", [(offset, payload)], offset)
        await_termination(intake.start_topic_tail(spark, options=from_latest, **places))
    output_rows = collect_sorted_rows(spark.read.parquet(places["output"]), "payload")
    assert output_rows == [("while stopped",), ("while stopped again",)]


def test_rejects_are_reported_for_every_batch(spark, tmp_path, places):
    reports = []
    options = replace(CATCH_UP, report=reports.append)
    for offset, payloads in [(0, [presence_payload("d")]), (1, [None, "", "{}"])]:
        append_message_file(
            tmp_path / "topic", [(0, payload) for payload in payloads], offset
        )
        await_termination(intake.start_dead_letters(spark, options=options, **places))
    assert [list(report.counts.values()) for report in reports] == [
        [0] * 5,
        [2, 1, 0, 0, 0],
    ]


def test_drain_finalizes_all_windows_after_crash(spark, tmp_path, places):
    append_message_file(tmp_path / "topic", [(0, presence_payload("d"))])
    with session_settings(spark, NO_EMPTY_BATCHES):
        await_termination(intake.start_traffic_windows(spark, options=DRAIN, **places))
    crash_before_last_commit(places["checkpoint"])
    await_termination(intake.start_traffic_windows(spark, options=DRAIN, **places))
    assert spark.read.parquet(places["output"]).count() == 6


def test_late_input_is_logged_and_counted_in_first_open_window(
    spark, tmp_path, places, caplog
):
    for offset, (second, options) in enumerate([(DAY + 30, CATCH_UP), (0, DRAIN)]):
        append_message_file(
            tmp_path / "topic", [(second, presence_payload("d"))], offset
        )
        query = intake.start_traffic_windows(spark, slide=60, options=options, **places)
        await_termination(query)
        QueryLogger().onQueryProgress(QueryProgressEvent(query.recentProgress[0]))
    assert [message.rpartition(": ")[2] for message in caplog.messages][-1:] == [
        "1 messages taken, 1 of them late"
    ]
    windows_df = spark.read.parquet(places["output"])
    assert collect_sorted_rows(windows_df, "window_start", "messages") == [
        (timestamp_at(DAY), 2)
    ]


def test_late_sighting_for_closed_batch_raises_leave_alarm(
    spark, tmp_path, lists, feed_places
):
    append_message_file(
        tmp_path / "topic", [(0, position("in", ["K"], 0)), (62.5, None)]
    )
    await_termination(
        alarms.start_region_alarms(spark, lists=lists, options=CATCH_UP, **feed_places)
    )
    append_message_file(tmp_path / "topic", [(59.5, position("out", ["K"], 59.5))], 2)
    await_termination(
        alarms.start_region_alarms(spark, lists=lists, options=DRAIN, **feed_places)
    )
    assert read_sent_events(spark, feed_places, "mode") == [("Leave", 120)]


def test_six_second_delivery_delay_does_not_raise_absence_alarm(
    spark, tmp_path, feed_places
):
    lists = write_list_files(
        tmp_path, door_list=["d,late", "e,silent"], infrared_list=[]
    )
    reports = []
    options = replace(CATCH_UP, mode="follow", wall_clock=True, report=reports.append)
    job = alarms.start_presence_alarms(
        spark, lists=lists, options=options, **feed_places
    )
    try:
        for offset in range(120):
            append_message_file(
                tmp_path / "topic",
                [(time.time() - START_TICK - 6, presence_payload("d"))],
                offset,
            )
            if sum(report.counts["alarms"] for report in reports) >= 2:
                break
            time.sleep(1)
    finally:
        job.stop()
    assert {home for home, _ in read_sent_events(spark, feed_places, "address")} == {
        "silent"
    }


def test_wall_clock_waits_until_backlog_is_processed(
    spark, tmp_path, lists, feed_places
):
    backlog_start = int(time.time()) - START_TICK - 100
    for offset in range(0, 50, 10):
        arrivals = [
            (backlog_start + second, presence_payload("d"))
            for second in range(offset, offset + 10)
        ]
        append_message_file(tmp_path / "topic", arrivals, offset)
        time.sleep(0.02)
    alarm_raised = Event()
    options = replace(
        CATCH_UP,
        mode="follow",
        wall_clock=True,
        report=lambda r: r.first_rows and alarm_raised.set(),
    )
    places = feed_places | {"source": replace(feed_places["source"], max_files=1)}
    job = alarms.start_presence_alarms(spark, lists=lists, options=options, **places)
    try:
        assert alarm_raised.wait(timeout=120)
    finally:
        job.stop()
    intake_metrics = [
        progress.observedMetrics[INTAKE_METRIC] for progress in job.recentProgress
    ]
    assert [metric for metric in intake_metrics if metric.messages] == [(10, 0)] * 5
    assert read_sent_events(spark, feed_places, "address")[0] == (
        "home",
        backlog_start + 60,
    )


def test_messages_archived_during_downtime_are_processed(
    spark, tmp_path, lists, feed_places
):
    archive = MessageArchive(spark, str(tmp_path / "archive"))
    places = feed_places | {"lists": lists, "archive": str(tmp_path / "archive")}
    for offset, (sensor, options) in enumerate([("in", CATCH_UP), ("out", DRAIN)]):
        append_message_file(
            tmp_path / "topic", [(offset, position(sensor, ["K"], offset))], offset
        )
        archive.merge(places["source"].recorded(spark), "topic")
        await_termination(alarms.start_region_alarms(spark, options=options, **places))
    assert read_sent_events(spark, feed_places, "mode") == [("Leave", 60)]


def test_message_burst_on_one_track_keeps_state_small(
    spark, tmp_path, lists, feed_places
):
    payloads = [position(sensor, ["K"], 0) for sensor in ("in", "out")]
    append_message_file(
        tmp_path / "topic", [(n / 100_000, payloads[n % 2]) for n in range(100_000)]
    )
    await_termination(
        alarms.start_region_alarms(spark, lists=lists, options=CATCH_UP, **feed_places)
    )
    changelog_files = Path(feed_places["checkpoint"]).rglob("*.changelog")
    assert 0 < sum(file.stat().st_size for file in changelog_files) < 5_000
    await_termination(
        alarms.start_region_alarms(spark, lists=lists, options=DRAIN, **feed_places)
    )
    assert read_sent_events(spark, feed_places, "mode") == [("Leave", 60)]


def test_homes_reporting_in_same_tick_share_state_row(spark, tmp_path, feed_places):
    lists = write_list_files(
        tmp_path, door_list=[f"d{n},h{n}" for n in range(100)], infrared_list=[]
    )
    arrivals = [
        (second, presence_payload(f"d{n}"))
        for second in range(20)
        for n in range(1, 100)
    ]
    append_message_file(tmp_path / "topic", arrivals)
    query = alarms.start_presence_alarms(
        spark, lists=lists, options=DRAIN, **feed_places
    )
    await_termination(query)
    assert read_sent_events(spark, feed_places, "address") == [
        ("h0", 12),
        ("h0", 15),
        ("h0", 18),
    ]
    assert (
        sum(
            operator.numRowsTotal for operator in query.recentProgress[0].stateOperators
        )
        == 20
    )


def test_replay_restarts_from_state_snapshots(spark, tmp_path, lists):
    arrivals = [(0, position("in", ["K"], 0)), (200, position("out", ["K"], 200))]
    replay = Replay(
        read_messages(spark, append_message_file(tmp_path / "recorded", arrivals)),
        in_order=True,
    )
    places = {
        "output": FolderFeed(replay.output),
        "checkpoint": str(tmp_path / "checkpoint"),
    }
    replay.run_with_outage(alarms.start_region_alarms, lists=lists, **places)
    assert read_sent_events(spark, places, "mode") == [("Leave", 240)]
    suffixes = {file.suffix for file in Path(places["checkpoint"]).rglob("*")}
    assert suffixes & {".changelog", ".zip"} == {".zip"}


def test_running_job_applies_list_edit_at_effective_time(spark, tmp_path, feed_places):
    lists = write_list_files(
        tmp_path, door_list=["a,stays", "b,leaves"], infrared_list=[]
    )
    lists = replace(lists, edits=str(tmp_path / "edits"))
    append_message_file(tmp_path / "topic", [(0, None)])
    options = replace(CATCH_UP, mode="follow")
    job = alarms.start_presence_alarms(
        spark, lists=lists, options=options, **feed_places
    )
    try:
        (tmp_path / "new").mkdir()
        new_lists = write_list_files(tmp_path / "new", door_list=["a,stays", "b,joins"])
        assert records.edit_lists(
            spark, replace(new_lists, edits=lists.edits), timestamp_at(18)
        ).isEmpty()
        for offset, seconds in [(1, [4]), (2, [21, 36])]:
            append_message_file(
                tmp_path / "topic",
                [(second, presence_payload("b")) for second in seconds],
                offset,
            )
            job.processAllAvailable()
    finally:
        job.stop()
    assert read_sent_events(spark, feed_places, "address") == [
        ("joins", 33),
        ("leaves", 15),
        *(("stays", tick) for tick in range(12, 34, 3)),
    ]


def test_newly_listed_home_is_counted_without_readings(spark, tmp_path, places):
    last_seen_kwargs = places | {"output": str(tmp_path / "last_seen")}
    for options, second, doors in [
        (CATCH_UP, 0, ["a,old"]),
        (DRAIN, 30, ["a,old", "b,new"]),
    ]:
        append_message_file(
            tmp_path / "topic",
            [(second, presence_payload("a")), (second + 7, None)],
            second,
        )
        lists = write_list_files(tmp_path, door_list=doors, infrared_list=[])
        await_termination(
            watches.start_running_counts(spark, lists=lists, options=options, **places)
        )
        await_termination(
            watches.start_last_seen(
                spark, lists=lists, options=options, **last_seen_kwargs
            )
        )
    counts_df = spark.read.parquet(places["output"]).filter("home = 'new'")
    assert collect_sorted_rows(counts_df, "tick", "kind") == [(timestamp_at(15), "")]
    last_seen_df = watches.last_seen_table(spark, last_seen_kwargs["output"]).read()
    assert collect_sorted_rows(last_seen_df, "home", "readings") == [
        ("new", 0),
        ("old", 2),
    ]


def test_idle_card_state_is_evicted(spark, tmp_path, lists, places):
    state_row_counts = []
    for offset, arrivals in [
        (0, [(0, position("in", ["K"], 0))]),
        (1, [(2 * DAY, None)]),
    ]:
        append_message_file(
            tmp_path / "topic", [*arrivals, (arrivals[0][0] + 100, None)], offset * 2
        )
        query = watches.start_crossing_log(
            spark, lists=lists, options=CATCH_UP, **places
        )
        await_termination(query)
        state_row_counts.append(count_state_rows(query))
    assert state_row_counts == [1, 0]


def test_resends_extend_dedup_window_and_expired_payloads_are_evicted(
    spark, tmp_path, places
):
    arrivals = [(second, "same") for second in (0, 600, 1200, 1800.000001)]
    append_message_file(tmp_path / "topic", [*arrivals, (DAY, "other")])
    query = intake.start_resend_filter(spark, options=CATCH_UP, **places)
    await_termination(query)
    assert collect_sorted_rows(
        read_messages(spark, places["output"]), "msg_offset"
    ) == [(0,), (3,), (4,)]
    assert count_state_rows(query) == 2


def test_backlog_is_deduplicated_with_few_state_updates(spark, tmp_path, places):
    rng = random.Random(0)
    seconds = sorted(rng.randrange(0, 2 * DAY, 60) for _ in range(3_000))
    arrivals = [
        (second, rng.choice([*"abcdefgh", "A", "", None])) for second in seconds
    ]
    state_updates = 0
    for start_offset in (0, 1_000, 2_000):
        append_message_file(
            tmp_path / "topic",
            arrivals[start_offset : start_offset + 1_000],
            start_offset,
        )
        append_message_file(
            tmp_path / "topic" / "again",
            arrivals[start_offset : start_offset + 100],
            start_offset,
        )
        query = intake.start_resend_filter(spark, options=CATCH_UP, **places)
        await_termination(query)
        assert query.recentProgress[0].observedMetrics[INTAKE_METRIC] == (1_100, 0)
        state_updates += sum(
            progress.stateOperators[0].numRowsUpdated
            for progress in query.recentProgress
        )

    expected, last_seen = [], {}
    for offset, (second, payload) in enumerate(arrivals):
        if payload is None or second - last_seen.get(payload, -DAY) > 600:
            expected.append((offset, payload))
        last_seen[payload] = second
    actual = collect_sorted_rows(
        read_messages(spark, places["output"]), "msg_offset", "payload"
    )
    assert Counter(actual) == Counter(expected)
    assert state_updates < len(arrivals) / 10


@pytest.mark.parametrize(
    "lateness, crashes", [(2, False), (2, True), (DAY // 2, False)]
)
def test_resend_is_deduplicated_after_clean_stop_or_crash(
    spark, tmp_path, places, lateness, crashes
):
    append_message_file(tmp_path / "topic", [(0, "same"), (DAY, "same")])
    options = replace(CATCH_UP, lateness_seconds=lateness)
    with session_settings(spark, NO_EMPTY_BATCHES):
        await_termination(intake.start_resend_filter(spark, options=options, **places))
    if crashes:
        crash_before_last_commit(places["checkpoint"])
    append_message_file(tmp_path / "topic", [(DAY + 600, "same"), (2 * DAY, "same")], 2)
    await_termination(intake.start_resend_filter(spark, options=DRAIN, **places))
    assert collect_sorted_rows(
        read_messages(spark, places["output"]), "msg_offset"
    ) == [(0,), (1,), (3,)]


@pytest.mark.parametrize(
    "wrong",
    [
        {"mode": "once"},
        {"start_position": "now"},
        {"mode": "drain", "wall_clock": True},
    ],
)
def test_invalid_run_options_are_rejected(wrong):
    with pytest.raises(ValueError):
        RunOptions(**wrong)
