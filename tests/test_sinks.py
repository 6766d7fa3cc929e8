"""Sink idempotency and recovery from partial writes."""

from datetime import timedelta

import pytest
from pyspark.sql import functions as F

from hearthwatch.config import DAY
from hearthwatch.jobs import backfills, records, repairs
from hearthwatch.operators import events
from hearthwatch.session import session_settings
from hearthwatch.sinks.archive import MessageArchive
from hearthwatch.sinks.feeds import FolderFeed
from hearthwatch.sinks.upserts import UpsertTable
from hearthwatch.sources.tables import SCHEMAS
from hearthwatch.storage import COMPLETE_MARKER
from tests.builders import (
    START,
    append_message_file,
    timestamp_at,
    make_df,
    write_list_files,
    messages,
    position,
    presence_payload,
    collect_sorted_rows,
)

TOTALS_SCHEMA = "key string, total bigint"


def make_totals_table(spark, table_dir, buckets=1) -> UpsertTable:
    def sum_by_key(df):
        return df.groupBy("key").agg(F.sum("total").alias("total"))

    return UpsertTable(
        spark, str(table_dir), TOTALS_SCHEMA, ["key"], sum_by_key, 2, buckets
    )


def list_data_files(directory) -> set[str]:
    return {str(path.relative_to(directory)) for path in directory.rglob("*.parquet")}


def simulate_partial_write(directory) -> None:
    """Delete the completion marker so that a finished write appears interrupted."""
    (directory / COMPLETE_MARKER).unlink()


def test_upsert_is_idempotent_across_snapshots(spark, tmp_path):
    for label in "aabccd":
        make_totals_table(spark, tmp_path).upsert(
            make_df(spark, [("all", 1), (label, 1)], TOTALS_SCHEMA), label
        )
    table = make_totals_table(spark, tmp_path)
    assert collect_sorted_rows(table.read()) == [
        ("a", 1),
        ("all", 4),
        ("b", 1),
        ("c", 1),
        ("d", 1),
    ]
    assert [path[-1] for path in table.superseded()] == ["0", "1"]


def test_partial_upsert_is_not_visible_until_retried(spark, tmp_path):
    increment_df = make_df(spark, [("all", 1)], TOTALS_SCHEMA)
    for label in "ab":
        make_totals_table(spark, tmp_path).upsert(increment_df, label)
    simulate_partial_write(max(tmp_path.iterdir()))

    table = make_totals_table(spark, tmp_path)
    assert collect_sorted_rows(table.read()) == [("all", 1)]
    table.upsert(increment_df, "b")
    assert collect_sorted_rows(table.read()) == [("all", 2)]


def test_single_key_upsert_reads_and_rewrites_one_bucket(spark, tmp_path):
    initial_rows = [(f"k{index:02d}", 1) for index in range(50)]
    single_key_rows = [("k00", 1)]
    for label, rows in enumerate([initial_rows, single_key_rows, single_key_rows]):
        make_totals_table(spark, tmp_path, buckets=8).upsert(
            make_df(spark, rows, TOTALS_SCHEMA), str(label)
        )
    assert [
        len(list(load_dir.glob("bucket=*"))) for load_dir in sorted(tmp_path.iterdir())
    ] == [8, 1, 1]

    table = make_totals_table(spark, tmp_path)
    matched_df = table.read(keys=make_df(spark, single_key_rows, TOTALS_SCHEMA))
    assert (len(matched_df.inputFiles()), collect_sorted_rows(matched_df)) == (
        1,
        [("k00", 3)],
    )
    assert collect_sorted_rows(table.read()) == [("k00", 3), *initial_rows[1:]]


def test_sinks_do_not_require_success_markers(spark, tmp_path):
    list_files = write_list_files(tmp_path, card_list=["K,0"])
    with session_settings(
        spark, {"mapreduce.fileoutputcommitter.marksuccessfuljobs": "false"}
    ):
        for key in "ab":
            make_totals_table(spark, tmp_path / "totals").upsert(
                make_df(spark, [(key, 1)], TOTALS_SCHEMA), key
            )
            records.store_card_registry(spark, list_files, str(tmp_path / "cards"))
    assert not list(tmp_path.rglob("_SUCCESS"))
    assert collect_sorted_rows(
        make_totals_table(spark, tmp_path / "totals").read()
    ) == [("a", 1), ("b", 1)]


def test_upsert_table_rejects_directory_with_unrelated_files(spark, tmp_path):
    (tmp_path / "notes.txt").write_text("mine")
    with pytest.raises(FileExistsError):
        make_totals_table(spark, tmp_path)


def test_older_record_does_not_overwrite_newer_value(spark, tmp_path):
    newer = (1, "door", "d", timestamp_at(600), '{"battery": 50, "fw": null}')
    older = (2, "door", "d", timestamp_at(0), '{"battery": 60, "fw": "1.0"}')
    for record in (newer, older, older):
        batch_df = make_df(spark, [record], SCHEMAS["metric_records"])
        latest_df = records.upsert_latest_metrics(spark, batch_df, str(tmp_path))
    assert collect_sorted_rows(latest_df, "metric", "metric_text") == [
        ("battery", "50"),
        ("fw", "1.0"),
    ]


def test_archive_merge_inserts_only_new_messages(spark, tmp_path):
    archive = MessageArchive(spark, str(tmp_path))
    archive.merge(messages(spark, [(0, "stored"), (DAY, None)]), "first")
    files_before = list_data_files(tmp_path)
    live_df = messages(
        spark, [(0, "differs"), (DAY, None), (DAY, "new"), (2 * DAY, "newer")]
    )

    # The first batch simulates a merge interrupted after writing some of its files.
    for batch_df in (live_df.filter("msg_offset < 3"), live_df.union(live_df), live_df):
        archive.merge(batch_df, "live")

    assert collect_sorted_rows(archive.read(), "msg_offset", "payload", "origin") == [
        (0, "stored", "first"),
        (1, None, "first"),
        (2, "new", "live"),
        (3, "newer", "live"),
    ]
    assert files_before < list_data_files(tmp_path)
    assert not any(
        str(START.date()) in path for path in list_data_files(tmp_path) - files_before
    )


def test_feed_round_trips_arbitrary_text_and_publishes_batch_exactly_once(
    spark, tmp_path
):
    addresses = ["", " ", '"quoted" \\', "甲\n😀", "0012"]
    rows = [(1000, 2, address, "tbd") for address in sorted(addresses * 2)]
    alarms_df = make_df(
        spark, rows, "time_ms bigint, event_type int, address string, older_id string"
    )
    feed = FolderFeed(str(tmp_path / "feed"))
    serialized_df = alarms_df.select(events.serialize_events(alarms_df))
    assert feed.read(spark).isEmpty()

    feed.publish(serialized_df.limit(3), "job", 7)
    simulate_partial_write(next((tmp_path / "feed" / "job").iterdir()))
    feed.publish(serialized_df, "job", 7)
    feed.publish(serialized_df, "job", 7)

    assert (
        collect_sorted_rows(
            events.deserialize_events(feed.read(spark), events.PRESENCE_FIELDS)
        )
        == rows
    )


def test_wrong_output_path_does_not_overwrite_existing_files(spark, tmp_path):
    list_files = write_list_files(tmp_path, card_list=["K,0"])
    for path in (str(tmp_path), list_files.card_list):
        with pytest.raises(FileExistsError):
            records.store_card_registry(spark, list_files, path)
    assert (tmp_path / "card_list").read_text() == "K,0\n"


def test_reprocessing_one_day_preserves_other_partitions(spark, tmp_path):
    list_files = write_list_files(tmp_path, door_list=["d,home"], infrared_list=[])
    archive_path = append_message_file(
        tmp_path / "archive", [(0, presence_payload("d")), (DAY, presence_payload("d"))]
    )
    output_path = str(tmp_path / "daily")
    second_day = START.date() + timedelta(days=1)
    backfills.build_daily_activity(spark, archive_path, list_files, output_path)

    append_message_file(
        tmp_path / "archive",
        [(1, presence_payload("d")), (DAY + 1, presence_payload("d"))],
        first_offset=2,
    )
    daily_df = backfills.build_daily_activity(
        spark, archive_path, list_files, output_path, day=second_day
    )

    assert collect_sorted_rows(daily_df, "activity_day", "door_readings") == [
        (START.date(), 1),
        (second_day, 2),
    ]


@pytest.mark.parametrize(
    ("backfill", "setting"),
    [
        (backfills.backfill_absences, "timeout"),
        (backfills.backfill_region_alarms, "interval"),
    ],
)
def test_backfill_overwrites_previous_output(spark, tmp_path, backfill, setting):
    list_files = write_list_files(
        tmp_path,
        door_list=["d,home"],
        infrared_list=[],
        card_list=["K,0"],
        sensor_list=["0,B,hall,0", "1,B,gate,1"],
    )
    days = [0, 1, 2, 9]
    arrivals = [(day * DAY, position(str(day % 2), ["K"], day * DAY)) for day in days]
    arrivals += [(day * DAY, presence_payload("d")) for day in days]
    job_args = (
        append_message_file(tmp_path / "archive", arrivals),
        list_files,
        str(tmp_path / "output"),
    )
    coarse_value = {"timeout": 2 * DAY, "interval": 10_000 * DAY}[setting]

    assert backfill(spark, *job_args, **{setting: 60}).count() == 3
    assert backfill(spark, *job_args, **{setting: coarse_value}).count() == 1


def test_redrive_corrects_later_alarms_and_is_idempotent(spark, tmp_path):
    list_files = write_list_files(
        tmp_path, card_list=["K,0"], sensor_list=["in,B,hall,0", "out,B,gate,1"]
    )
    arrivals = [
        (0, position("in", ["K"], 0)),
        (70.9, position("out", ["K"], 0, timestamp="made up and unreadable")),
        (200, position("out", ["K"], 200)),
        (300, position("in", ["K"], 300)),
        (400, "{"),
    ]
    output_path = str(tmp_path / "alarms")
    quarantine_path = str(tmp_path / "rejects")
    job_args = (
        append_message_file(tmp_path / "archive", arrivals),
        list_files,
        output_path,
        quarantine_path,
    )

    corrections_df = repairs.redrive_dead_letters(spark, *job_args)

    assert collect_sorted_rows(corrections_df, "correction", "mode", "ts") == [
        ("added", "Leave", str(timestamp_at(70))),
        ("withdrawn", "Leave", str(timestamp_at(200))),
    ]
    active_alarms = collect_sorted_rows(
        repairs.read_active_alarms(spark, output_path), "ts", "mode"
    )
    assert active_alarms == [
        (str(timestamp_at(70)), "Leave"),
        (str(timestamp_at(300)), "Enter"),
    ]
    assert collect_sorted_rows(
        repairs.read_quarantined_records(spark, quarantine_path), "reason"
    ) == [("bad_json",)]
    files_before = list_data_files(tmp_path)
    assert repairs.redrive_dead_letters(spark, *job_args).isEmpty()
    assert list_data_files(tmp_path) == files_before
