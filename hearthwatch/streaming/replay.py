"""Replay recorded messages through streaming jobs without a broker."""

import time
from collections.abc import Callable, Sequence
from dataclasses import replace
from typing import Self

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, size

from hearthwatch.functions.clock import from_epoch_micros
from hearthwatch.operators.spans import TimeSpan, get_arrival_span
from hearthwatch.sources.topics import (
    DELIVERY_TIME_COLUMN,
    FolderTopic,
    get_delivery_column,
)
from hearthwatch.storage import create_scratch_folder
from hearthwatch.streaming.consumer import MICRO_BATCH
from hearthwatch.streaming.running import RunningJob, RunOptions, await_termination

FROM_EARLIEST = RunOptions(start_position="earliest")

_MESSAGES_PER_TASK = 1_000_000
_MIN_MESSAGES_PER_FILE = 5_000
_EXTRA_BACKLOG_BATCHES = 3

StartJob = Callable[..., RunningJob]


class Replay:
    """Publishes recorded messages, unchanged, to a folder topic in chunks split by delivery time.

    The job is stopped after each chunk and restarted from its checkpoint for the next, so a replay
    also tests recovery. It restarts ``restarts`` times, or more if needed to limit a micro-batch to
    about a million messages per core. ``cuts`` adds restarts at the given epoch microseconds. All
    data is stored in shared scratch space. With ``in_order``, files are range-partitioned by
    delivery time, so a chunk can be read a few files at a time.
    """

    def __init__(
        self,
        messages: DataFrame,
        restarts: int = 1,
        cuts: Sequence[int] = (),
        in_order: bool = False,
    ) -> None:
        self._spark = messages.sparkSession
        self._cores = self._spark.sparkContext.defaultParallelism
        self._folder = create_scratch_folder(self._spark, "replay")
        topic_path = (self._folder / "topic").make_folder().path
        delivery_col = get_delivery_column(messages)
        self.topic = FolderTopic(
            topic_path,
            max_files=None,
            has_delivery_times=delivery_col == DELIVERY_TIME_COLUMN,
        )
        self.output = (self._folder / "output").make_folder().path
        self.checkpoint = (self._folder / "checkpoint").path

        message_count = messages.count()
        restarts = max(restarts, message_count // (self._cores * _MESSAGES_PER_TASK))
        if restarts:
            cuts = [
                *cuts,
                *_compute_even_split_points(
                    get_arrival_span(messages, delivery_col), cuts, restarts
                ),
            ]
        self.waiting = list(range(len(cuts) + 1))

        chunk_starts = array(*map(from_epoch_micros, cuts)).cast("array<timestamp_ntz>")
        chunk_index = size(
            F.filter(chunk_starts, lambda start: start <= col(delivery_col))
        )
        records_per_file = max(
            message_count // (len(self.waiting) * self._cores), _MIN_MESSAGES_PER_FILE
        )
        chunked = messages.withColumn("portion", chunk_index)
        if in_order:
            # Write enough files to use every core in each backlog batch.
            num_files = (len(self.waiting) + _EXTRA_BACKLOG_BATCHES) * self._cores
            range_partitioned = chunked.repartitionByRange(num_files, delivery_col)
            chunked = range_partitioned.sortWithinPartitions("portion", delivery_col)
        self._in_order = in_order
        self._last_modified = int(time.time() * 1000)
        chunked.write.option("maxRecordsPerFile", records_per_file).parquet(
            (self._folder / "waiting").path, partitionBy="portion"
        )

    def run(
        self, start: StartJob, options: RunOptions = FROM_EARLIEST, **job_kwargs
    ) -> Self:
        """Run a job over all chunks, passing ``job_kwargs`` to its entry point ``start``."""
        while self.waiting:
            self.release()
            mode = "catch_up" if self.waiting else "drain"
            await_termination(
                self.start(start, replace(options, mode=mode), **job_kwargs)
            )
        return self

    def run_with_outage(self, start: StartJob, **job_kwargs) -> Self:
        """Stop a job after the first chunk, then restart it with the rest as a backlog.

        The backlog is processed a few files at a time, so the files must be written ``in_order``.
        """
        self.release()
        await_termination(
            self.start(start, replace(FROM_EARLIEST, mode="catch_up"), **job_kwargs)
        )
        num_batches = len(self.waiting) + _EXTRA_BACKLOG_BATCHES
        while self.waiting:
            self.release()
        num_files = len(self.topic.recorded(self._spark).inputFiles())
        self.topic = replace(self.topic, max_files=max(num_files // num_batches, 1))
        await_termination(
            self.start(start, replace(FROM_EARLIEST, mode="drain"), **job_kwargs)
        )
        return self

    def release(self) -> None:
        """Publish the next chunk in ``waiting`` to the topic."""
        chunk_index = self.waiting.pop(0)
        chunk_dir = self._folder / "waiting" / f"portion={chunk_index}"
        for name in chunk_dir.child_names() if self._in_order else []:
            self._last_modified += 1
            (chunk_dir / name).set_modified(self._last_modified)
        if chunk_dir.exists():
            chunk_dir.rename_to(self._folder / "topic" / f"{chunk_index:06d}")

    def start(self, start: StartJob, options: RunOptions, **job_kwargs) -> RunningJob:
        """Start a job with this replay's topic, output and checkpoint."""
        options = replace(
            options,
            state_partitions=options.state_partitions or self._cores,
            state_snapshots=options.state_snapshots or options.mode != "follow",
        )
        locations = {
            "source": self.topic,
            "output": self.output,
            "checkpoint": self.checkpoint,
        }
        return start(self._spark, options=options, **locations | job_kwargs)

    def read_output(self, schema: str) -> DataFrame:
        """Read the job's Parquet output."""
        return self._spark.read.schema(schema).parquet(self.output).drop(MICRO_BATCH)


def _compute_even_split_points(
    span: TimeSpan, existing_splits: Sequence[int], count: int
) -> list[int]:
    """Return ``count`` points that evenly divide the span after the last existing split."""
    begin = max([span.first_micros, *existing_splits])
    duration = max(span.last_micros - begin, 0)
    return [
        begin + 1 + duration * index // (count + 1) for index in range(1, count + 1)
    ]
