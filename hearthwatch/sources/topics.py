"""Sensor message topics, readable as a stream or as a batch of the messages received so far."""

from dataclasses import dataclass, field
from typing import Literal, Protocol

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, collect_set, count, size, unix_micros

from hearthwatch.functions.clock import from_epoch_micros
from hearthwatch.storage import Location

MESSAGE_SCHEMA = (
    "msg_offset bigint, msg_partition bigint, arrival_ts timestamp_ntz, "
    "msg_key string, payload string"
)

DELIVERY_TIME_COLUMN = "delivered_ts"
BACKLOG_METRIC = "backlog"

StartPosition = Literal["latest", "earliest"]


class Topic(Protocol):
    """Message source whose streaming and batch reads both have the ``MESSAGE_SCHEMA`` columns.

    A micro-batch size limit defers messages without dropping any. A rate-limited stream observes
    ``BACKLOG_METRIC``, whose ``is_full`` field indicates that more messages are probably pending.
    """

    seeks_to_latest: bool
    """Whether the source can start at the latest offsets. If not, the consumer skips old ones."""

    def stream(
        self, spark: SparkSession, group_id: str, start: StartPosition
    ) -> DataFrame: ...

    def recorded(self, spark: SparkSession) -> DataFrame: ...

    def fits_one_batch(self, spark: SparkSession) -> bool: ...


@dataclass(frozen=True)
class FolderTopic:
    """Topic backed by an append-only directory of Parquet files, read oldest file first.

    With ``has_delivery_times``, each message also has ``delivered_ts``, the time a recorder
    received it from the broker. Jobs then use that timestamp to reproduce consumer lag.
    """

    path: str
    max_files: int | None = 1000
    has_delivery_times: bool = False

    seeks_to_latest = False

    def stream(
        self, spark: SparkSession, group_id: str, start: StartPosition
    ) -> DataFrame:
        reader = spark.readStream.schema(self._schema).option(
            "recursiveFileLookup", "true"
        )
        if self.max_files is None:
            return reader.parquet(self.path)
        is_full = (size(collect_set("file")) >= self.max_files).alias("is_full")
        messages = reader.option("maxFilesPerTrigger", self.max_files).parquet(
            self.path
        )
        messages_with_path = messages.withColumn("file", col("_metadata.file_path"))
        return messages_with_path.observe(BACKLOG_METRIC, is_full).drop("file")

    def recorded(self, spark: SparkSession) -> DataFrame:
        return spark.read.schema(self._schema).parquet(
            self.path, recursiveFileLookup=True
        )

    def fits_one_batch(self, spark: SparkSession) -> bool:
        return (
            self.max_files is None
            or Location(spark, self.path).usage()[0] <= self.max_files
        )

    @property
    def _schema(self) -> str:
        return MESSAGE_SCHEMA + (
            f", {DELIVERY_TIME_COLUMN} timestamp_ntz" if self.has_delivery_times else ""
        )


@dataclass(frozen=True)
class KafkaTopic:
    """Kafka topic with UTF-8 keys and values and broker-assigned timestamps.

    Requires the ``spark-sql-kafka-0-10`` package. ``options`` are passed through to the connector.
    """

    brokers: str
    name: str
    options: dict[str, str] = field(default_factory=dict)
    connector: str = "kafka"
    max_messages: int | None = 5_000_000

    seeks_to_latest = True

    def stream_options(self, group_id: str, start: StartPosition) -> dict[str, str]:
        """Return the Kafka source options for a streaming read.

        Offsets are stored in the job's checkpoint and are never committed to the consumer group.
        """
        return {
            "kafka.group.id": group_id,
            "startingOffsets": start,
            **self._connection(),
        }

    def stream(
        self, spark: SparkSession, group_id: str, start: StartPosition
    ) -> DataFrame:
        # Request one task per core so the connector splits the offset range of a hot partition.
        min_partitions = spark.sparkContext.defaultParallelism
        reader = spark.readStream.format(self.connector).option(
            "minPartitions", min_partitions
        )
        reader = reader.options(**self.stream_options(group_id, start))
        if self.max_messages is None:
            return from_kafka_records(reader.load())
        # The connector splits the limit across partitions and rounds each share down, so a full
        # batch can have fewer than max_messages rows.
        is_full = (count("*") > self.max_messages // 2).alias("is_full")
        records = reader.load(maxOffsetsPerTrigger=self.max_messages)
        return from_kafka_records(records).observe(BACKLOG_METRIC, is_full)

    def recorded(self, spark: SparkSession) -> DataFrame:
        return from_kafka_records(
            spark.read.load(format=self.connector, **self._connection())
        )

    def fits_one_batch(self, spark: SparkSession) -> bool:
        return self.max_messages is None

    def _connection(self) -> dict[str, str]:
        return {
            "kafka.bootstrap.servers": self.brokers,
            "subscribe": self.name,
            **self.options,
        }


def get_delivery_column(messages: DataFrame) -> str:
    """Return the name of the delivery timestamp column, falling back to ``arrival_ts``."""
    return (
        DELIVERY_TIME_COLUMN
        if DELIVERY_TIME_COLUMN in messages.columns
        else "arrival_ts"
    )


def read_messages(spark: SparkSession, path: str) -> DataFrame:
    """Read recorded messages from a Parquet file, directory or date-partitioned archive."""
    return (
        spark.read.schema(MESSAGE_SCHEMA)
        .option("recursiveFileLookup", "true")
        .parquet(path)
    )


def from_kafka_records(records: DataFrame) -> DataFrame:
    """Convert records from Spark's Kafka source to ``MESSAGE_SCHEMA``."""
    return records.select(
        col("offset").alias("msg_offset"),
        col("partition").cast("bigint").alias("msg_partition"),
        from_epoch_micros(unix_micros("timestamp")).alias("arrival_ts"),
        col("key").cast("string").alias("msg_key"),
        col("value").cast("string").alias("payload"),
    )
