"""Streaming alarm jobs for inactive homes and for older people entering or leaving a block."""

from dataclasses import replace

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql.functions import col, count
from pyspark.sql.streaming import StreamingQuery

from hearthwatch.config import ALARM_INTERVAL, LIVE_TIMEOUT, REGION_INTERVAL
from hearthwatch.operators import events, messages, presence
from hearthwatch.sinks.feeds import Feed, KafkaFeed
from hearthwatch.sources.history import MessageHistory
from hearthwatch.sources.lists import ListFiles
from hearthwatch.sources.topics import KafkaTopic, Topic
from hearthwatch.storage import Location, cached, persisted
from hearthwatch.streaming import presence as presence_stream
from hearthwatch.streaming import region as region_stream
from hearthwatch.streaming import traffic
from hearthwatch.streaming.consumer import Consumer
from hearthwatch.streaming.diagnostics import (
    PRESENCE_STAGES,
    REGION_STAGES,
    StageLog,
    build_presence_stages,
    build_region_stages,
)
from hearthwatch.streaming.home_rules import AbsenceRule
from hearthwatch.streaming.lists import WatchedLists
from hearthwatch.streaming.running import (
    FOLLOW,
    PREVIEW_ROWS,
    BatchReport,
    JobGroup,
    RunOptions,
)


def start_presence_alarms(
    spark: SparkSession,
    source: Topic,
    lists: ListFiles,
    output: Feed,
    checkpoint: str,
    timeout: int = LIVE_TIMEOUT,
    every: int = ALARM_INTERVAL,
    archive: str | None = None,
    diagnostics: str | None = None,
    options: RunOptions = FOLLOW,
) -> StreamingQuery:
    """Emit an alarm every ``every`` seconds for each listed home inactive for ``timeout`` seconds.

    On the first run, every home's inactivity timer starts at zero. If ``archive`` is set, timers
    are initialized from it instead, so a deployment does not reset a long timeout. If
    ``diagnostics`` is set, each tick's per-home running counts and alarms are logged there.
    """
    consumer = Consumer(spark, source, "presence-alarms", checkpoint, options)
    watched_lists = WatchedLists(consumer, lists)
    start_tick = consumer.start_tick

    def build_state_from_archive(devices: DataFrame) -> DataFrame:
        history = MessageHistory(spark, archive, lists)
        first_tick = start_tick if history.span.is_empty else history.span.first_tick
        active_ticks = presence.downsample_ticks(
            history.presence_readings, devices, stretch=timeout
        )
        return presence_stream.build_warm_state(
            active_ticks, devices, first_tick, start_tick, timeout
        )

    readings = watched_lists.home_readings(consumer.timed_messages())
    seeds = watched_lists.home_seeds(build_state_from_archive if archive else None)
    settings = consumer.state_settings(watched_lists.devices())
    rule = AbsenceRule(timeout, start_tick, remind_every=every)
    absences = presence_stream.detect_absence_intervals(readings, seeds, rule, settings)
    alarms = events.build_presence_events(
        presence.generate_alarm_ticks(absences, start_tick, every)
    )
    if diagnostics is None:
        return _publish(consumer, alarms, output)

    counts = presence_stream.compute_running_counts(readings, seeds, timeout, settings)
    stage_log = StageLog(consumer, diagnostics, PRESENCE_STAGES, interval=1)
    return _publish_and_log(
        consumer, build_presence_stages(counts, alarms), output, stage_log
    )


def start_region_alarms(
    spark: SparkSession,
    source: Topic,
    lists: ListFiles,
    output: Feed,
    checkpoint: str,
    interval: int = REGION_INTERVAL,
    archive: str | None = None,
    diagnostics: str | None = None,
    options: RunOptions = FOLLOW,
) -> StreamingQuery:
    """Emit Enter and Leave alarms, at most two per card, block and ``interval``-second window.

    If ``archive`` is set, each card is initialized to its last recorded position, so its first
    crossing after a deployment is not missed. Messages already archived at the start of the first
    run are not reprocessed. If ``diagnostics`` is set, each window's readings, sightings, crossings
    and alarms are logged there.
    """
    consumer = Consumer(spark, source, "region-alarms", checkpoint, options)
    stream = consumer.timed_messages()
    warm_start_dir = consumer.folder("warm_start")
    if not warm_start_dir.is_complete():
        if archive is not None:
            _snapshot_archive(
                consumer, MessageHistory(spark, archive, lists), warm_start_dir
            )
        warm_start_dir.mark_complete()
    if (warm_start_dir / "offsets").exists():
        stream = traffic.drop_archived_messages(
            stream, spark.read.parquet((warm_start_dir / "offsets").path)
        )
    positions = consumer.seeds(
        (warm_start_dir / "positions").make_folder(), region_stream.POSITION_SCHEMA
    )

    readings = messages.position_readings(stream)
    sightings = WatchedLists(consumer, lists).sightings(readings)
    settings = consumer.state_settings(lists.cards(spark))
    if diagnostics is None:
        alarms = region_stream.detect_alarms(sightings, positions, interval, settings)
        return _publish(consumer, events.build_region_events(alarms, interval), output)

    trace_df = region_stream.trace(sightings, positions, interval, settings)
    stage_log = StageLog(consumer, diagnostics, REGION_STAGES, interval)
    return _publish_and_log(
        consumer, build_region_stages(readings, trace_df, interval), output, stage_log
    )


def start_alarm_feed(
    spark: SparkSession,
    source: Topic,
    lists: ListFiles,
    output: Feed,
    checkpoint: str,
    timeout: int = LIVE_TIMEOUT,
    interval: int = REGION_INTERVAL,
    archive: str | None = None,
    diagnostics: str | None = None,
    options: RunOptions = FOLLOW,
) -> JobGroup:
    """Start both alarm jobs as independent consumers sharing a source topic and an output feed."""
    shared_args = (spark, source, lists, output, checkpoint)
    shared_kwargs = {"archive": archive, "diagnostics": diagnostics, "options": options}
    presence_query = start_presence_alarms(
        *shared_args, timeout=timeout, **shared_kwargs
    )
    try:
        region_query = start_region_alarms(
            *shared_args, interval=interval, **shared_kwargs
        )
    except BaseException:
        presence_query.stop()
        raise
    return JobGroup(presence_query, region_query)


def start_on_broker(
    spark: SparkSession,
    brokers: str,
    input_topic: str,
    output_topic: str,
    lists: ListFiles,
    checkpoint: str,
    **settings,
) -> JobGroup:
    """Run :func:`start_alarm_feed` in the standard deployment: Kafka to Kafka, wall-clock time."""
    options = replace(settings.pop("options", FOLLOW), wall_clock=True)
    source = KafkaTopic(brokers, input_topic)
    output = KafkaFeed(brokers, output_topic)
    return start_alarm_feed(
        spark, source, lists, output, checkpoint, options=options, **settings
    )


def _snapshot_archive(
    consumer: Consumer, history: MessageHistory, snapshot_dir: Location
) -> None:
    """Write positions and offsets from a single file listing, since the archive may be growing."""
    positions = region_stream.warm_state(history.sightings)
    positions.write.parquet((snapshot_dir / "positions").path, "overwrite")
    if consumer.options.start_position == "earliest":
        offsets = traffic.build_archived_offset_bitmap(
            consumer.recorded(), history.messages
        )
        offsets.write.parquet((snapshot_dir / "offsets").path, "overwrite")


def _publish(consumer: Consumer, alarms: DataFrame, feed: Feed) -> StreamingQuery:
    def publish_batch(batch_df: DataFrame, batch_id: int) -> None:
        with persisted(batch_df):
            observation = Observation()
            observed_df = batch_df.observe(observation, count("*").alias("alarms"))
            preview = [
                row.value for row in observed_df.orderBy("value").take(PREVIEW_ROWS)
            ]
            if preview:
                feed.publish(batch_df, consumer.identity, batch_id)
        counts = observation.get if preview else {"alarms": 0}
        consumer.options.report(BatchReport(consumer.name, batch_id, counts, preview))

    return consumer.start(alarms.select(events.serialize_events(alarms)), publish_batch)


def _publish_and_log(
    consumer: Consumer, stages_df: DataFrame, feed: Feed, stage_log: StageLog
) -> StreamingQuery:
    def publish_batch(batch_df: DataFrame, batch_id: int) -> None:
        with cached(batch_df):
            alarms = batch_df.filter(col("stage") == stage_log.stages[-1]).select(
                "value"
            )
            if not alarms.isEmpty():
                feed.publish(alarms, consumer.identity, batch_id)
            stage_log.record(batch_df, batch_id)

    return consumer.start(stages_df, publish_batch)
