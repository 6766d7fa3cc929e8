"""Alarm event feeds. Multiple jobs can publish to the same feed."""

from dataclasses import dataclass, field
from typing import Protocol

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit

from hearthwatch.sinks.tables import write_once
from hearthwatch.storage import Location


class Feed(Protocol):
    """Interface for publishing and reading events as JSON strings in the ``value`` column."""

    def publish(self, events: DataFrame, producer: str, batch_id: int) -> None: ...

    def read(self, spark: SparkSession) -> DataFrame: ...


@dataclass(frozen=True)
class FolderFeed:
    """JSON Lines feed with one directory per producer and batch, and exactly-once delivery."""

    path: str

    def publish(self, events: DataFrame, producer: str, batch_id: int) -> None:
        batch_dir = (
            Location(events.sparkSession, self.path) / producer / f"{batch_id:012d}"
        )
        write_once(events, batch_dir, "text")

    def read(self, spark: SparkSession) -> DataFrame:
        if not Location(spark, self.path).exists():
            return spark.range(0).select(lit("").alias("value"))
        return spark.read.text(self.path, recursiveFileLookup=True)


@dataclass(frozen=True)
class KafkaFeed:
    """Kafka feed with at-least-once delivery: an interrupted batch is resent unchanged.

    Requires the ``spark-sql-kafka-0-10`` package. ``options`` are passed through to the connector.
    """

    brokers: str
    name: str
    options: dict[str, str] = field(default_factory=dict)
    connector: str = "kafka"

    def publish(self, events: DataFrame, producer: str, batch_id: int) -> None:
        writer = events.write.format(self.connector).mode("append")
        writer.save(topic=self.name, **self._connection())

    def read(self, spark: SparkSession) -> DataFrame:
        records = spark.read.load(
            format=self.connector, subscribe=self.name, **self._connection()
        )
        return records.select(col("value").cast("string"))

    def _connection(self) -> dict[str, str]:
        return {"kafka.bootstrap.servers": self.brokers, **self.options}
