"""Streaming topic consumer: manages a job's start position, event-time clock and termination.

Late messages are never dropped. A message behind the watermark uses the watermark as its event
time and keeps its original ``arrival_ts``.
"""

import json
import time
import uuid
from collections.abc import Callable
from functools import cached_property
from typing import TypeVar

from pyspark.sql import Column, DataFrame, Row, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count_if,
    greatest,
    inline,
    struct,
    timestamp_micros,
    unix_micros,
    unix_seconds,
    when,
    window,
)
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from hearthwatch.functions.clock import MICROS_PER_SECOND, epoch_micros
from hearthwatch.operators.spans import TimeSpan, get_arrival_span
from hearthwatch.session import session_settings
from hearthwatch.sinks.tables import write_once
from hearthwatch.sources.topics import BACKLOG_METRIC, Topic, get_delivery_column
from hearthwatch.storage import (
    Location,
    cached,
    refresh_file_index,
    create_scratch_folder,
)
from hearthwatch.streaming.running import INTAKE_METRIC, RunOptions, await_termination
from hearthwatch.streaming.state import KEYS_PER_BUCKET, NEVER, StateSettings

EVENT_TIME = "event_time"
MICRO_BATCH = "micro_batch"

_STREAM_SETTINGS = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    # Lets joins reuse the sort order of a large registry's bucketed table.
    "spark.sql.legacy.bucketedTableScan.outputOrdering": "true",
}
# On a mounted disk the default manager spawns a shell process for each step of a rename, and
# Hadoop already keeps a checksum of every file.
_LOCAL_CHECKPOINT_SETTINGS = {
    "spark.sql.streaming.checkpointFileManagerClass": (
        "org.apache.spark.sql.execution.streaming.checkpointing."
        "FileSystemBasedCheckpointFileManager"
    ),
    "spark.sql.streaming.checkpoint.fileChecksum.enabled": "false",
}
_CHANGELOG_CHECKPOINT_SETTING = (
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled"
)
_MAX_TIMESTAMP = "9999-01-01T00:00:00Z"
_MIN_BUCKETS_PER_CORE = 4

_T = TypeVar("_T")


class Consumer:
    """A job's subscription to a topic. Values chosen at first start persist in its checkpoint."""

    def __init__(
        self,
        spark: SparkSession,
        topic: Topic,
        name: str,
        checkpoint: str,
        options: RunOptions,
    ) -> None:
        self.spark = spark
        self.topic = topic
        self.name = name
        self.options = options
        self._folder = (Location(spark, checkpoint) / name).make_folder()
        if options.mode != "drain" and (self._folder / "end_micros").exists():
            raise ValueError(
                f"{self._folder.path} has been drained and cannot take more messages"
            )
        self.observed: dict[str, Row] = {}
        """Observed metrics of the last committed micro-batch."""
        self._query: StreamingQuery | None = None
        self._chores: list[Callable[[], None]] = []
        commits = filter(
            str.isdigit, (self._folder / "stream" / "commits").child_names()
        )
        self._resumes_after = max(map(int, commits), default=None)
        self._open_micros = self._watermark_of(self._resumes_after)

    @cached_property
    def identity(self) -> str:
        """An ID unique to the checkpoint, so a new checkpoint never overwrites earlier output."""
        return self._remembered("identity", lambda: f"{self.name}-{uuid.uuid4().hex}")

    @cached_property
    def start_tick(self) -> int:
        """The epoch second at which the job started monitoring."""
        return self._remembered("start_tick", self._find_start_tick)

    @cached_property
    def end_micros(self) -> int:
        """The topic's last arrival time in drain mode, or ``NEVER`` in other modes."""
        if self.options.mode != "drain":
            return NEVER
        return self._remembered("end_micros", lambda: self._recorded_span().last_micros)

    @property
    def open_tick(self) -> int:
        """The earliest epoch second for which the next micro-batch still accepts input."""
        return self._open_micros // MICROS_PER_SECOND

    def closed_windows(self, batch_id: int, seconds: int) -> range:
        """Return the start seconds of the windows that a running micro-batch closes."""
        first = max(self.open_tick, self.start_tick) // seconds
        stop = self._watermark_of(batch_id) // MICROS_PER_SECOND // seconds
        final_window = self.end_micros // MICROS_PER_SECOND // seconds
        return range(
            first * seconds, max(first, min(stop, final_window + 1)) * seconds, seconds
        )

    def whole_windows(self, seconds: int) -> range:
        """Return the start seconds of the windows fully contained in this run's first micro-batch.

        These windows follow all data consumed by earlier runs and precede those this run leaves
        open. The range is empty unless the run consumes the rest of the topic in a single batch.
        Call this before every job start.
        """
        lateness = self.options.lateness_seconds
        lateness_dir = self.folder("lateness")
        if not (lateness_dir / str(lateness)).exists():
            lateness_dir.write_text(str(lateness), "")
        first_batch = 0 if self._resumes_after is None else self._resumes_after + 1
        if (
            self.options.mode == "follow"
            or self.options.start_position == "latest"
            or (self._folder / "stream" / "offsets" / str(first_batch)).exists()
            or not self.topic.fits_one_batch(self.spark)
        ):
            return range(0)
        max_lateness = max(map(int, filter(str.isdigit, lateness_dir.child_names())))
        last_consumed_tick = (
            self._watermark_after(self._resumes_after) // MICROS_PER_SECOND
            + max_lateness
        )
        first = last_consumed_tick // seconds + 1
        stop = (self._recorded_span().last_tick - lateness) // seconds
        return range(first * seconds, max(first, stop) * seconds, seconds)

    def state_settings(self, registry: DataFrame) -> StateSettings:
        """Return state settings sized for about one key per registry row at first start."""
        min_buckets = _MIN_BUCKETS_PER_CORE * self.spark.sparkContext.defaultParallelism
        num_buckets = self._remembered(
            "buckets", lambda: min_buckets + registry.count() // KEYS_PER_BUCKET
        )
        return StateSettings(num_buckets, self.end_micros)

    def recorded(self) -> DataFrame:
        """Return the messages currently in the topic."""
        return self.topic.recorded(self.spark)

    def folder(self, name: str) -> Location:
        """Get or create a subdirectory that shares the checkpoint's lifetime."""
        return (self._folder / name).make_folder()

    def seeds(self, folder: Location, schema: str) -> DataFrame:
        """Stream the Parquet files under a folder, reading each row exactly once across restarts."""
        return self.spark.readStream.schema(schema).parquet(
            folder.path, recursiveFileLookup=True
        )

    def messages(self) -> DataFrame:
        """Stream messages from the configured start position."""
        stream = self.topic.stream(self.spark, self.name, self.options.start_position)
        if self.options.start_position == "earliest" or self.topic.seeks_to_latest:
            return stream
        offsets_dir = self._folder / "start_offsets"
        write_once(self._latest_offsets(), offsets_dir)
        start_offsets = self.spark.read.parquet(offsets_dir.path)
        is_new = col("last_skipped").isNull() | (
            col("msg_offset") > col("last_skipped")
        )
        return (
            stream.join(start_offsets, "msg_partition", "left")
            .filter(is_new)
            .select(*stream.columns)
        )

    def timed(self, df: DataFrame, timestamp: Column) -> DataFrame:
        """Add ``event_time`` as the later of ``timestamp`` and the current watermark."""
        watermark = timestamp_micros(self._status.select("open_micros").scalar())
        return df.withColumn(EVENT_TIME, greatest(timestamp, watermark))

    def timed_messages(self) -> DataFrame:
        """Return the watermarked message stream, with :meth:`timed` applied to the delivery time.

        Every message, even a malformed one, advances the watermark, as do the job's clock
        heartbeats. A final generator expression drops the heartbeat rows and stops the optimizer
        from pushing downstream filters below the watermark.
        """
        messages = self.messages()
        message = when(col("arrival_ts").isNotNull(), array(struct(*messages.columns)))
        is_late = unix_micros(EVENT_TIME) > epoch_micros("arrival_ts")
        return (
            self.timed(
                messages, timestamp_micros(epoch_micros(get_delivery_column(messages)))
            )
            .observe(
                INTAKE_METRIC,
                F.count("*").alias("messages"),
                count_if(is_late).alias("late"),
            )
            .unionByName(self._clock(), allowMissingColumns=True)
            .withWatermark(EVENT_TIME, f"{self.options.lateness_seconds} seconds")
            .select(inline(message), EVENT_TIME)
        )

    def between_batches(self, callback: Callable[[], None]) -> None:
        """Register a callback to run after each micro-batch, before the next one is planned."""
        self._chores.append(callback)

    def start(
        self,
        df: DataFrame,
        batch_handler: Callable[[DataFrame, int], None],
        mode: str = "append",
    ) -> StreamingQuery:
        """Start the query. ``batch_handler`` must fully evaluate each micro-batch, even on replay."""

        def run_batch(batch_df: DataFrame, batch_id: int) -> None:
            batch_handler(batch_df, batch_id)
            self._open_micros = self._watermark_of(batch_id)
            progress = self._query and self._query.lastProgress
            self.observed = progress.observedMetrics if progress else {}
            for callback in self._chores:
                callback()

        writer = df.writeStream.outputMode(mode).foreachBatch(run_batch)
        if self.end_micros != NEVER:
            if not self.topic.fits_one_batch(self.spark):
                await_termination(self._launch(writer))
            # Write a new end marker on each start: the batch that read the last may not be replayed.
            self.folder("clock").write_text(f"end-{uuid.uuid4().hex}", _MAX_TIMESTAMP)
        return self._launch(writer)

    def append_to(
        self,
        df: DataFrame,
        path: str,
        mode: str = "append",
        finish: Callable[[DataFrame], DataFrame] = lambda batch_df: batch_df,
    ) -> StreamingQuery:
        """Start the query with an exactly-once Parquet sink partitioned by micro-batch.

        ``finish`` transforms each micro-batch before it is written.
        """

        def write_batch(batch_df: DataFrame, batch_id: int) -> None:
            partition_dir = (
                Location(self.spark, path)
                / f"{MICRO_BATCH}={self.identity}-{batch_id:012d}"
            )
            output_df = finish(batch_df)
            with cached(output_df) as count:
                if count:
                    write_once(output_df, partition_dir)

        return self.start(df, write_batch, mode)

    def _launch(self, writer: DataStreamWriter) -> StreamingQuery:
        if self.options.mode == "follow":
            writer = writer.trigger(
                processingTime=f"{self.options.trigger_seconds} seconds"
            )
        else:
            writer = writer.trigger(availableNow=True)
        defaults = _STREAM_SETTINGS | (
            _LOCAL_CHECKPOINT_SETTINGS if self._folder.is_local() else {}
        )
        defaults[_CHANGELOG_CHECKPOINT_SETTING] = (
            "false" if self.options.state_snapshots else "true"
        )
        settings = {
            key: self.spark.conf.get(key, default) for key, default in defaults.items()
        }
        if self.options.state_partitions:
            settings["spark.sql.shuffle.partitions"] = str(
                self.options.state_partitions
            )
        with session_settings(self.spark, settings):
            self._query = writer.queryName(self.identity).start(
                checkpointLocation=(self._folder / "stream").path
            )
        return self._query

    @cached_property
    def _status(self) -> DataFrame:
        """A single row that exposes job progress to the query plan, updated between micro-batches."""
        status_file = create_scratch_folder(self.spark, "status") / "status.json"
        has_history = self._open_micros > 0 or self.options.start_position == "earliest"
        may_have_backlog = has_history and not self.topic.fits_one_batch(self.spark)

        def write_status() -> None:
            backlog = self.observed.get(BACKLOG_METRIC)
            is_behind = (
                bool(backlog and backlog.is_full) if self.observed else may_have_backlog
            )
            status_file.fill(
                json.dumps({"open_micros": self._open_micros, "is_behind": is_behind})
            )

        write_status()
        status = self.spark.read.json(
            status_file.path, "open_micros bigint, is_behind boolean"
        )
        self._chores += [write_status, lambda: refresh_file_index(status)]
        return status

    def _watermark_of(self, batch_id: int | None) -> int:
        """Read a micro-batch's watermark from the checkpoint's offset log, in microseconds."""
        if batch_id is None:
            return 0
        entry = (self._folder / "stream" / "offsets" / str(batch_id)).read_text()
        return json.loads(entry.splitlines()[1])["batchWatermarkMs"] * 1000

    def _watermark_after(self, batch_id: int | None) -> int:
        """Read the next batch's watermark from a micro-batch's commit log entry, in microseconds."""
        if batch_id is None:
            return 0
        entry = (self._folder / "stream" / "commits" / str(batch_id)).read_text()
        return json.loads(entry.splitlines()[1])["nextBatchWatermarkMs"] * 1000

    def _clock(self) -> DataFrame:
        if self.options.wall_clock:
            # Suppress heartbeats during a backlog, or homes with unread messages would look silent.
            heartbeats = self.spark.readStream.format("rate").load(
                rowsPerSecond=1, numPartitions=1
            )
            heartbeats = heartbeats.filter(~self._status.select("is_behind").scalar())
            return heartbeats.select(col("timestamp").alias(EVENT_TIME))
        heartbeats = self.spark.readStream.text(self.folder("clock").path)
        return heartbeats.select(col("value").cast("timestamp").alias(EVENT_TIME))

    def _recorded_span(self) -> TimeSpan:
        messages = self.recorded()
        return get_arrival_span(messages, get_delivery_column(messages))

    def _latest_offsets(self) -> DataFrame:
        by_partition = self.recorded().groupBy("msg_partition")
        return by_partition.agg(F.max("msg_offset").alias("last_skipped"))

    def _find_start_tick(self) -> int:
        from_earliest = self.options.start_position == "earliest"
        if from_earliest or not (self.options.wall_clock or self.topic.seeks_to_latest):
            span = self._recorded_span()
            if not span.is_empty:
                return span.first_tick if from_earliest else span.last_tick
        return int(time.time())

    def _remembered(self, name: str, default_factory: Callable[[], _T]) -> _T:
        if not (self._folder / name).exists():
            self._folder.write_text(name, json.dumps(default_factory()))
        return json.loads((self._folder / name).read_text())


def arrival_window(seconds: int, slide: int | None = None) -> Column:
    """Return an epoch-aligned event-time window for :meth:`Consumer.timed_messages`."""
    return window(EVENT_TIME, f"{seconds} seconds", f"{slide or seconds} seconds")


def window_start_second() -> Column:
    """Return the start of a row's :func:`arrival_window` in epoch seconds."""
    return unix_seconds("window.start")
