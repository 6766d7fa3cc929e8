"""Streaming jobs that complement the alarms. Each appends to Parquet or upserts into a table."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from hearthwatch.config import (
    CARE_TIMEOUT,
    DAY,
    HOUR,
    LIVE_TIMEOUT,
    MINUTE,
    REGION_INTERVAL,
)
from hearthwatch.operators import activity, messages, movement
from hearthwatch.operators.region import TRACK_KEY
from hearthwatch.sinks.upserts import UpsertTable
from hearthwatch.sources.lists import ListFiles
from hearthwatch.sources.topics import Topic
from hearthwatch.storage import cached
from hearthwatch.streaming import presence as presence_stream
from hearthwatch.streaming import region as region_stream
from hearthwatch.streaming.consumer import Consumer
from hearthwatch.streaming.home_rules import AbsenceRule
from hearthwatch.streaming.lists import WatchedLists
from hearthwatch.streaming.running import FOLLOW, RunOptions


def start_running_counts(
    spark: SparkSession,
    source: Topic,
    lists: ListFiles,
    output: str,
    checkpoint: str,
    timeout: int = LIVE_TIMEOUT,
    options: RunOptions = FOLLOW,
) -> StreamingQuery:
    """Log running counts per home and sensor type, and when an idle home's state expires."""
    consumer = Consumer(spark, source, "running-counts", checkpoint, options)
    watched_lists = WatchedLists(consumer, lists)
    counts = presence_stream.compute_running_counts(
        watched_lists.home_readings(consumer.timed_messages()),
        watched_lists.home_seeds(),
        timeout,
        consumer.state_settings(watched_lists.devices()),
    )
    return consumer.append_to(counts, output)


def start_absence_notices(
    spark: SparkSession,
    source: Topic,
    lists: ListFiles,
    output: str,
    checkpoint: str,
    timeout: int = CARE_TIMEOUT,
    options: RunOptions = FOLLOW,
) -> StreamingQuery:
    """Emit one notice when a home is inactive for ``timeout`` and another when activity resumes."""
    consumer = Consumer(spark, source, "absence-notices", checkpoint, options)
    watched_lists = WatchedLists(consumer, lists)
    absences = presence_stream.detect_absence_intervals(
        watched_lists.home_readings(consumer.timed_messages()),
        watched_lists.home_seeds(),
        AbsenceRule(timeout, consumer.start_tick),
        consumer.state_settings(watched_lists.devices()),
    )
    return consumer.append_to(
        presence_stream.build_absence_notices(absences, timeout), output
    )


def start_door_watch(
    spark: SparkSession,
    source: Topic,
    lists: ListFiles,
    output: str,
    checkpoint: str,
    wait: int = 10 * MINUTE,
    options: RunOptions = FOLLOW,
) -> StreamingQuery:
    """Report door readings not followed by motion within ``wait``, which suggest an empty home."""
    consumer = Consumer(spark, source, "door-watch", checkpoint, options)
    watched_lists = WatchedLists(consumer, lists)
    readings = watched_lists.home_readings(
        consumer.timed_messages(), presence_stream.with_detector
    )
    settings = consumer.state_settings(watched_lists.devices())
    door_events = presence_stream.detect_doors_without_motion(readings, wait, settings)
    return consumer.append_to(door_events, output)


def start_crossing_log(
    spark: SparkSession,
    source: Topic,
    lists: ListFiles,
    output: str,
    checkpoint: str,
    interval: int = REGION_INTERVAL,
    idle: int = DAY,
    options: RunOptions = FOLLOW,
) -> StreamingQuery:
    """Log every crossing, expiring a card's state after ``idle`` seconds without a sighting."""
    consumer = Consumer(spark, source, "crossing-log", checkpoint, options)
    sightings = _build_sightings(consumer, consumer.timed_messages(), lists)
    settings = consumer.state_settings(lists.cards(spark))
    crossings = region_stream.detect_crossings_with_ttl(
        sightings, interval, idle, settings
    )
    return consumer.append_to(crossings, output)


def start_overdue_watch(
    spark: SparkSession,
    source: Topic,
    lists: ListFiles,
    output: str,
    checkpoint: str,
    interval: int = REGION_INTERVAL,
    limit: int = 4 * HOUR,
    options: RunOptions = FOLLOW,
) -> StreamingQuery:
    """Emit one alarm when an older person who left a block is not back within ``limit`` seconds."""
    consumer = Consumer(spark, source, "overdue-watch", checkpoint, options)
    sightings = _build_sightings(consumer, consumer.timed_messages(), lists)
    settings = consumer.state_settings(lists.cards(spark))
    alarms = region_stream.detect_overdue_returns(sightings, interval, limit, settings)
    return consumer.append_to(alarms, output)


def last_seen_table(spark: SparkSession, path: str) -> UpsertTable:
    """Return the table maintained by :func:`start_last_seen`."""
    return UpsertTable(
        spark, path, activity.LAST_SEEN_SCHEMA, ["home"], activity.merge_last_seen
    )


def start_last_seen(
    spark: SparkSession,
    source: Topic,
    lists: ListFiles,
    output: str,
    checkpoint: str,
    options: RunOptions = FOLLOW,
) -> StreamingQuery:
    """Maintain a table of each registered home's last-seen time and reading count.

    Messages may arrive out of order.
    """
    consumer = Consumer(spark, source, "last-seen", checkpoint, options)
    watched_lists = WatchedLists(consumer, lists)
    table = last_seen_table(spark, output)
    watched_lists.on_edit(
        lambda: table.upsert(activity.init_last_seen(watched_lists.devices()))
    )

    def upsert_batch(updates: DataFrame, batch_id: int) -> None:
        table.upsert(updates, f"{consumer.identity}-{batch_id}")

    update_stream = activity.build_last_seen_updates(
        watched_lists.home_readings(consumer.messages())
    )
    return consumer.start(update_stream, upsert_batch)


def positions_table(spark: SparkSession, path: str) -> UpsertTable:
    """Return the table maintained by :func:`start_whereabouts`.

    Use ``movement.whereabouts`` to flatten it.
    """
    return UpsertTable(
        spark, path, movement.POSITIONS_SCHEMA, TRACK_KEY, movement.merge_positions
    )


def start_whereabouts(
    spark: SparkSession,
    source: Topic,
    lists: ListFiles,
    output: str,
    checkpoint: str,
    interval: int = REGION_INTERVAL,
    options: RunOptions = FOLLOW,
) -> StreamingQuery:
    """Maintain a table of each older person's current and previous position per block."""
    consumer = Consumer(spark, source, "whereabouts", checkpoint, options)
    table = positions_table(spark, output)

    def upsert_batch(sightings: DataFrame, batch_id: int) -> None:
        with cached(sightings) as row_count:
            if row_count:
                stored_positions = table.read(keys=sightings)
                updates = movement.build_position_updates(
                    stored_positions, sightings, interval
                )
                table.upsert(updates, f"{consumer.identity}-{batch_id}")

    return consumer.start(
        _build_sightings(consumer, consumer.messages(), lists), upsert_batch
    )


def _build_sightings(
    consumer: Consumer, stream: DataFrame, lists: ListFiles
) -> DataFrame:
    return WatchedLists(consumer, lists).sightings(messages.position_readings(stream))
