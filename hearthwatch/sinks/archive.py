"""Deduplicated Parquet archive of the topic's messages, partitioned by arrival day."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, lit, octet_length, zeroifnull

from hearthwatch.operators.messages import MESSAGE_KEY
from hearthwatch.sinks.tables import cluster_by
from hearthwatch.sources.tables import MESSAGE_SCHEMA
from hearthwatch.storage import Location

_ARCHIVE_SCHEMA = f"{MESSAGE_SCHEMA}, origin string, arrival_day date"


class MessageArchive:
    """Append-only message archive. Merges add files and never modify existing data."""

    def __init__(self, spark: SparkSession, path: str) -> None:
        self._root = Location(spark, path).make_folder()

    def read(self) -> DataFrame:
        return self._root.spark.read.schema(_ARCHIVE_SCHEMA).parquet(self._root.path)

    def merge(self, messages: DataFrame, origin: str) -> None:
        """Append messages with a new (partition, offset) key, tagged with ``origin``.

        Each call anti-joins against the stored files, so an interrupted merge is safe to retry.
        Parquet statistics let the scan skip stored offsets below the minimum incoming offset.
        """
        min_offset = messages.agg(F.min("msg_offset")).first()[0]
        if min_offset is None:
            return
        existing_keys = (
            self.read().filter(col("msg_offset") >= min_offset).select(*MESSAGE_KEY)
        )
        new_messages = (
            messages.dropDuplicates(MESSAGE_KEY)
            .join(existing_keys, MESSAGE_KEY, "left_anti")
            .select(
                *messages.columns,
                lit(origin).alias("origin"),
                col("arrival_ts").cast("date").alias("arrival_day"),
            )
        )
        cluster_by(new_messages, "arrival_day").write.parquet(
            self._root.path, mode="append", partitionBy="arrival_day"
        )

    def summary(self, added_by: str) -> DataFrame:
        """Return message counts, offset ranges and payload bytes per day and topic partition.

        The ``added`` column counts the messages whose origin is ``added_by``.
        """
        return (
            self.read()
            .groupBy("arrival_day", "msg_partition")
            .agg(
                count("*").alias("messages"),
                count_if(col("origin") == added_by).alias("added"),
                F.min("msg_offset").alias("first_offset"),
                F.max("msg_offset").alias("last_offset"),
                zeroifnull(F.sum(octet_length("payload"))).alias("payload_bytes"),
            )
        )
