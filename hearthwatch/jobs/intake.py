"""Streaming jobs that ingest, quarantine, deduplicate and monitor messages on the raw topic."""

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit
from pyspark.sql.streaming import StreamingQuery

from hearthwatch.config import MINUTE
from hearthwatch.operators import messages
from hearthwatch.sinks.tables import write_partitions
from hearthwatch.sources.topics import Topic
from hearthwatch.storage import cached
from hearthwatch.streaming import traffic
from hearthwatch.streaming.consumer import Consumer
from hearthwatch.streaming.running import FOLLOW, BatchReport, RunOptions


def start_topic_tail(
    spark: SparkSession,
    source: Topic,
    output: str,
    checkpoint: str,
    consumer_name: str = "topic-tail",
    options: RunOptions = FOLLOW,
) -> StreamingQuery:
    """Append all raw messages after the start position to a directory, including malformed ones."""
    consumer = Consumer(spark, source, consumer_name, checkpoint, options)
    return consumer.append_to(consumer.messages(), output)


def start_dead_letters(
    spark: SparkSession,
    source: Topic,
    output: str,
    checkpoint: str,
    options: RunOptions = FOLLOW,
) -> StreamingQuery:
    """Quarantine messages that the alarm jobs cannot process, partitioned by reason and batch."""
    consumer = Consumer(spark, source, "dead-letters", checkpoint, options)

    def quarantine_batch(rejected_df: DataFrame, batch_id: int) -> None:
        counts = dict.fromkeys(messages.DEAD_LETTER_REASONS, 0)
        with cached(rejected_df) as row_count:
            if row_count:
                batch_df = rejected_df.withColumn(
                    "batch", lit(f"{consumer.identity}-{batch_id}")
                )
                write_partitions(batch_df, output, "reason", "batch")
                counts.update(rejected_df.groupBy("reason").count().take(len(counts)))
        options.report(BatchReport(consumer.name, batch_id, counts))

    return consumer.start(
        messages.find_dead_letters(consumer.messages()), quarantine_batch
    )


def start_resend_filter(
    spark: SparkSession,
    source: Topic,
    output: str,
    checkpoint: str,
    within: int = 10 * MINUTE,
    options: RunOptions = FOLLOW,
) -> StreamingQuery:
    """Deduplicate resent messages into a directory that other jobs can read as a topic.

    A backlog that arrives in a single micro-batch is deduplicated within that batch. Only messages
    near its start or end can match those in other batches, so only they go through the state store.
    """
    consumer = Consumer(spark, source, "resend-filter", checkpoint, options)
    # Skip the first window: each is compared with the previous one, which must also be complete.
    stream = consumer.timed_messages()
    backlog_windows = consumer.whole_windows(within)[1:]
    output_df = traffic.deduplicate_resends(stream, within, set_aside=backlog_windows)
    # Union even with no backlog, since a checkpoint requires the same sources on every restart.
    output_df = output_df.unionByName(
        traffic.select_backlog(stream, backlog_windows), allowMissingColumns=True
    )
    deduplicate_backlog = partial(
        traffic.without_backlog_resends, periods=backlog_windows
    )
    return consumer.append_to(
        output_df, output, mode="update", finish=deduplicate_backlog
    )


def start_traffic_windows(
    spark: SparkSession,
    source: Topic,
    output: str,
    checkpoint: str,
    length: int = MINUTE,
    slide: int = 10,
    options: RunOptions = FOLLOW,
) -> StreamingQuery:
    """Count messages and devices per application to tell feed outages from inactive homes."""
    consumer = Consumer(spark, source, "traffic-windows", checkpoint, options)
    windows = traffic.aggregate_traffic_windows(
        consumer.timed_messages(), length, slide
    )
    return consumer.append_to(windows, output)


def start_delivery_lag(
    spark: SparkSession,
    source: Topic,
    output: str,
    checkpoint: str,
    options: RunOptions = FOLLOW,
) -> StreamingQuery:
    """Track hourly quantiles of message delivery lag per application."""
    consumer = Consumer(spark, source, "delivery-lag", checkpoint, options)
    return consumer.append_to(
        traffic.compute_delivery_lag(consumer.timed_messages()), output
    )
