"""Plans that replay recorded messages through a streaming job and return its output.

Each plan runs the job's production entry point. Jobs with a custom sink or custom state are stopped
midway and restarted from their checkpoint.
"""

from pyspark.sql import DataFrame, SparkSession

from hearthwatch.config import CARE_TIMEOUT, MINUTE
from hearthwatch.functions.clock import MICROS_PER_SECOND
from hearthwatch.jobs import alarms, intake, watches
from hearthwatch.operators import events, movement
from hearthwatch.operators.events import PRESENCE_FIELDS, REGION_FIELDS
from hearthwatch.operators.messages import MESSAGE_KEY
from hearthwatch.sinks.feeds import FolderFeed
from hearthwatch.sources.lists import DEVICE_LISTS, LIST_NAMES, REGION_LISTS
from hearthwatch.sources.tables import Tables
from hearthwatch.sources.topics import read_messages
from hearthwatch.storage import new_scratch_path
from hearthwatch.streaming.diagnostics import read_stage_log
from hearthwatch.streaming.replay import Replay, StartJob
from hearthwatch.streaming.running import RunOptions

_TAIL_START_DELAY = 5 * MINUTE


def presence_alarm_stream(spark: SparkSession, folder: str) -> DataFrame:
    """Replay the presence job on live messages and return repeated alarms for each silent home."""
    tables = Tables(spark, folder)
    lists = tables.text_lists(*DEVICE_LISTS)
    return _replay_alarms(
        tables, alarms.start_presence_alarms, PRESENCE_FIELDS, lists=lists
    )


def region_alarm_stream(spark: SparkSession, folder: str) -> DataFrame:
    """Replay the region job on live messages and return Enter/Leave alarms for older people."""
    tables = Tables(spark, folder)
    lists = tables.text_lists(*REGION_LISTS)
    return _replay_alarms(
        tables, alarms.start_region_alarms, REGION_FIELDS, lists=lists
    )


def alarm_feed_stream(spark: SparkSession, folder: str) -> DataFrame:
    """Replay both alarm jobs on live messages and return the events in their shared feed."""
    tables = Tables(spark, folder)
    lists = tables.text_lists(*LIST_NAMES)
    return _replay_alarms(
        tables, alarms.start_alarm_feed, PRESENCE_FIELDS + REGION_FIELDS, lists=lists
    )


def live_diagnostics_stream(spark: SparkSession, folder: str) -> DataFrame:
    """Replay both alarm jobs and return the diagnostics for each stage, per tick and batch."""
    tables = Tables(spark, folder)
    log_path = new_scratch_path(spark)
    _replay_alarms(
        tables, alarms.start_alarm_feed, [], lists=tables.lists, diagnostics=log_path
    )
    return read_stage_log(spark, log_path)


def presence_alarm_warm_start(spark: SparkSession, folder: str) -> DataFrame:
    """Replay the presence job with a 24-hour timeout and initial state from the archive."""
    tables = Tables(spark, folder)
    return _replay_alarms(
        tables,
        alarms.start_presence_alarms,
        PRESENCE_FIELDS,
        lists=tables.lists,
        timeout=CARE_TIMEOUT,
        archive=tables.archive.path,
    )


def region_alarm_warm_start(spark: SparkSession, folder: str) -> DataFrame:
    """Replay the region job with each card's last archived position as initial state."""
    tables = Tables(spark, folder)
    return _replay_alarms(
        tables,
        alarms.start_region_alarms,
        REGION_FIELDS,
        lists=tables.lists,
        archive=tables.archive.path,
    )


def home_running_counts_stream(spark: SparkSession, folder: str) -> DataFrame:
    """Return each home's running counts over the live messages, and the times they expire."""
    tables = Tables(spark, folder)
    replay = Replay(tables.live.messages).run(
        watches.start_running_counts, lists=tables.lists
    )
    return replay.read_output(
        "tick timestamp_ntz, home string, kind string, running_count bigint"
    )


def presence_raise_clear_stream(spark: SparkSession, folder: str) -> DataFrame:
    """Return one notice when a home has been silent for 24 hours, and one when activity resumes."""
    tables = Tables(spark, folder)
    replay = Replay(tables.archive.messages).run(
        watches.start_absence_notices, lists=tables.lists
    )
    return replay.read_output(
        "home string, tick timestamp_ntz, notice string, silent_seconds bigint"
    )


def door_without_motion_stream(spark: SparkSession, folder: str) -> DataFrame:
    """Return door readings that were not followed by motion within ten minutes."""
    tables = Tables(spark, folder)
    replay = Replay(tables.archive.messages).run(
        watches.start_door_watch, lists=tables.lists
    )
    return replay.read_output(
        "home string, door_ts timestamp_ntz, decided_at timestamp_ntz"
    )


def home_last_seen_upsert_stream(spark: SparkSession, folder: str) -> DataFrame:
    """Return the table of when and how often each home was seen, upserted from the stream."""
    tables = Tables(spark, folder)
    replay = Replay(tables.archive.messages).run(
        watches.start_last_seen, lists=tables.lists
    )
    return watches.last_seen_table(spark, replay.output).read()


def expiring_transitions_stream(spark: SparkSession, folder: str) -> DataFrame:
    """Return all crossings, expiring a card's position after a day without sightings."""
    tables = Tables(spark, folder)
    replay = Replay(tables.archive.messages).run(
        watches.start_crossing_log, lists=tables.lists
    )
    return replay.read_output(
        "card_id string, block string, batch_start timestamp_ntz, read_ts timestamp_ntz, "
        "sensor_id string, mode string"
    )


def overdue_return_stream(spark: SparkSession, folder: str) -> DataFrame:
    """Return Leave events after which an older person did not return within four hours."""
    tables = Tables(spark, folder)
    replay = Replay(tables.archive.messages).run(
        watches.start_overdue_watch, lists=tables.lists
    )
    return replay.read_output(
        "card_id string, block string, seq bigint, left_at timestamp_ntz, sensor_id string, "
        "due_at timestamp_ntz"
    )


def whereabouts_upsert_stream(spark: SparkSession, folder: str) -> DataFrame:
    """Return each older person's last two positions per block, upserted from the stream."""
    tables = Tables(spark, folder)
    replay = Replay(tables.live.messages).run(
        watches.start_whereabouts, lists=tables.lists
    )
    return movement.whereabouts(watches.positions_table(spark, replay.output).read())


def topic_tail_stream(spark: SparkSession, folder: str) -> DataFrame:
    """Return the live messages consumed when starting at the latest offsets after five minutes."""
    tables = Tables(spark, folder)
    start_micros = tables.live.span.first_micros + _TAIL_START_DELAY * MICROS_PER_SECOND
    replay = Replay(tables.live.messages, cuts=[start_micros])
    replay.run(intake.start_topic_tail, RunOptions(start_position="latest"))
    return replay.read_output("msg_partition bigint, msg_offset bigint, payload string")


def dead_letter_stream(spark: SparkSession, folder: str) -> DataFrame:
    """Return the live messages that the alarm jobs cannot process, with the rejection reason."""
    replay = Replay(Tables(spark, folder).live.messages).run(intake.start_dead_letters)
    return replay.read_output(
        "msg_partition bigint, msg_offset bigint, arrival_ts timestamp_ntz, payload string, "
        "reason string, batch string"
    ).drop("batch")


def resent_message_filter_stream(spark: SparkSession, folder: str) -> DataFrame:
    """Deduplicate archived messages, dropping payloads seen in the previous ten minutes."""
    replay = Replay(Tables(spark, folder).archive.messages).run(
        intake.start_resend_filter
    )
    return read_messages(spark, replay.output).select(
        *MESSAGE_KEY, "arrival_ts", "payload"
    )


def traffic_windows_stream(spark: SparkSession, folder: str) -> DataFrame:
    """Count live messages and devices per app in one-minute windows sliding every ten seconds."""
    replay = Replay(Tables(spark, folder).live.messages, restarts=0)
    replay.run(intake.start_traffic_windows)
    return replay.read_output(
        "window_start timestamp_ntz, app_id string, messages bigint, devices bigint"
    )


def approx_delivery_lag_stream(spark: SparkSession, folder: str) -> DataFrame:
    """Return hourly quantiles of the lag from device timestamp to arrival, per application."""
    replay = Replay(Tables(spark, folder).archive.messages, restarts=0)
    replay.run(intake.start_delivery_lag)
    return replay.read_output(
        "hour_start timestamp_ntz, app_id string, messages bigint, p50_ms bigint, p99_ms bigint"
    )


def _replay_alarms(
    tables: Tables, start: StartJob, fields: list[str], **job_kwargs
) -> DataFrame:
    replay = Replay(tables.live.messages)
    feed = FolderFeed(replay.output)
    replay.run(start, output=feed, **job_kwargs)
    return events.deserialize_events(feed.read(tables.spark), fields)
