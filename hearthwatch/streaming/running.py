"""Run options, batch reporting and lifecycle management for streaming jobs."""

import logging
import signal
from collections.abc import Callable, Iterator
from contextlib import ExitStack, contextmanager
from dataclasses import dataclass, field
from threading import Event, Thread
from typing import Literal
from uuid import UUID

from pyspark.sql import SparkSession
from pyspark.sql.streaming import StreamingQuery, StreamingQueryListener
from pyspark.sql.streaming.listener import (
    QueryProgressEvent,
    QueryStartedEvent,
    QueryTerminatedEvent,
)

from hearthwatch.sources.topics import StartPosition

# Observed metric that counts a micro-batch's input ``messages`` and how many were ``late``.
INTAKE_METRIC = "intake"
PREVIEW_ROWS = 10

_POLL_SECONDS = 1
_LAST_EVENT_SECONDS = 10

_log = logging.getLogger("hearthwatch")


@dataclass(frozen=True)
class BatchReport:
    """Summary of one micro-batch's output: named counts, including zeros, and the first rows."""

    job: str
    batch_id: int
    counts: dict[str, int]
    first_rows: list[str] = field(default_factory=list)


def log_report(report: BatchReport) -> None:
    """Write a report to the ``hearthwatch`` logger."""
    preview = "".join(f"\n  {row}" for row in report.first_rows)
    _log.info("%s, batch %d: %s%s", report.job, report.batch_id, report.counts, preview)


@dataclass(frozen=True)
class RunOptions:
    """Runtime options for a streaming job. They do not affect its business rules.

    ``mode``
        ``follow`` runs until stopped. ``catch_up`` stops after the available messages and keeps
        open ticks, batches and timeouts for the next run. ``drain`` treats those messages as the
        end of input and finalizes results up to the last arrival; its checkpoint is then final.
    ``start_position``
        Where a job without a checkpoint starts. A restart always resumes from the checkpoint.
    ``trigger_seconds``
        How often a job in ``follow`` mode polls for new messages.
    ``lateness_seconds``
        How long results wait for out-of-order messages. A message that arrives later is still
        counted, but in the earliest open tick or batch.
    ``wall_clock``
        Advance time even when no messages arrive, so alarms still fire when the whole feed is
        down. Paused while a backlog is processed. Only for following live topics, and fixed for
        the lifetime of a checkpoint.
    ``state_partitions``
        Number of state partitions, fixed at the first start. Defaults to the session's setting.
    ``state_snapshots``
        Snapshot the state after each micro-batch instead of writing a changelog that must be
        replayed on restart. Faster for a few large batches, and slower for many small ones.
    """

    mode: Literal["follow", "catch_up", "drain"] = "follow"
    start_position: StartPosition = "latest"
    trigger_seconds: int = 1
    lateness_seconds: int = 2
    wall_clock: bool = False
    state_partitions: int | None = None
    report: Callable[[BatchReport], None] = log_report
    state_snapshots: bool = False

    def __post_init__(self) -> None:
        if self.mode not in ("follow", "catch_up", "drain"):
            raise ValueError(f"unknown mode {self.mode!r}")
        if self.start_position not in ("latest", "earliest"):
            raise ValueError(f"unknown start position {self.start_position!r}")
        if self.wall_clock and self.mode != "follow":
            raise ValueError("the wall clock can only be used to follow a topic")


FOLLOW = RunOptions()


class JobGroup:
    """Streaming queries that are awaited and stopped together."""

    def __init__(self, *queries: StreamingQuery) -> None:
        self.queries = queries

    def awaitTermination(self) -> None:
        """Block until all queries terminate, or raise as soon as one fails."""
        running = list(self.queries)
        while running:
            running = [
                query for query in running if not query.awaitTermination(_POLL_SECONDS)
            ]

    def processAllAvailable(self) -> None:
        for query in self.queries:
            query.processAllAvailable()

    def stop(self) -> None:
        for query in self.queries:
            query.stop()


RunningJob = StreamingQuery | JobGroup


def await_termination(job: RunningJob) -> None:
    """Block until a job terminates, stopping all its queries on failure or interrupt."""
    try:
        job.awaitTermination()
    finally:
        job.stop()


def run_as_service(spark: SparkSession, start_job: Callable[[], RunningJob]) -> None:
    """Start a job, log its progress and await termination. SIGINT and SIGTERM stop it cleanly."""
    with logged(spark), ExitStack() as cleanup:
        job = start_job()
        for signum in (signal.SIGINT, signal.SIGTERM):
            # The handler interrupts this thread's JVM call, so stop the job from another thread.
            previous_handler = signal.signal(
                signum, lambda *_: Thread(target=job.stop).start()
            )
            cleanup.callback(signal.signal, signum, previous_handler)
        await_termination(job)


@contextmanager
def logged(spark: SparkSession) -> Iterator[None]:
    """Register a :class:`QueryLogger` for the duration of a ``with`` block."""
    listener = QueryLogger()
    spark.streams.addListener(listener)
    try:
        yield
    finally:
        listener.caught_up.wait(_LAST_EVENT_SECONDS)
        spark.streams.removeListener(listener)


class QueryLogger(StreamingQueryListener):
    """Logs query start and termination, and each batch's input and late message counts."""

    def __init__(self) -> None:
        self._running: dict[UUID, str] = {}
        self.caught_up = Event()
        self.caught_up.set()

    def onQueryStarted(self, event: QueryStartedEvent) -> None:
        self.caught_up.clear()
        self._running[event.runId] = event.name
        _log.info("%s has started", event.name)

    def onQueryProgress(self, event: QueryProgressEvent) -> None:
        progress = event.progress
        if metrics := progress.observedMetrics.get(INTAKE_METRIC):
            level = logging.WARNING if metrics.late else logging.INFO
            template = "%s, batch %d: %d messages taken, %d of them late"
            _log.log(level, template, progress.name, progress.batchId, *metrics)

    def onQueryTerminated(self, event: QueryTerminatedEvent) -> None:
        _log.info("%s has ended", self._running.pop(event.runId, event.id))
        if not self._running:
            self.caught_up.set()
