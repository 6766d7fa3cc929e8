"""Stream-static joins with a registry of any size, which can be replaced while the stream runs.

Stateful streams have no adaptive query execution, so the join strategy is chosen here. A small
registry is broadcast. A large one is bucketed and sorted, so that only the micro-batch is shuffled.
To handle skew in that case, the entries for hot keys are also broadcast, and the stream rows with
those keys are salted across all tasks.
"""

import json
import uuid
from collections.abc import Callable, Mapping

from pyspark.sql import Column, DataFrame, Row
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    call_function,
    coalesce,
    col,
    concat,
    concat_ws,
    count,
    explode,
    lit,
    octet_length,
    spark_partition_id,
    struct,
    to_json,
    when,
)

from hearthwatch.storage import Location, refresh_file_index, new_scratch_path

BROADCAST_LIMIT_SETTING = "spark.hearthwatch.stream.broadcastBytes"
DEFAULT_BROADCAST_BYTES = 32 * 1024 * 1024

_BYTES_PER_FIELD = 16
_GROWTH_FACTOR = 4
_MAX_HOT_KEYS = 64
_MIN_HOT_KEY_SHARE = 0.01
_MIN_HOT_KEY_ROWS = 100


class Lookup:
    """A lookup table with a string join ``key``. ``sample`` supplies stream rows to detect skew."""

    def __init__(
        self, df: DataFrame, key: str, sample: Callable[[], DataFrame] | None = None
    ) -> None:
        self._spark, self._key = df.sparkSession, key
        limit = self._spark.conf.get(
            BROADCAST_LIMIT_SETTING, str(DEFAULT_BROADCAST_BYTES)
        )
        self._limit = int(limit)
        self._metric = f"busy-keys-{uuid.uuid4().hex}"
        self._whole = _ScratchTable(df)
        self._buckets = None
        self._hot = None
        self._hot_keys = []
        if _estimate_size_bytes(self._whole.rows) > self._limit:
            self._buckets = _ScratchTable(self._slotted(), bucket_by="slot")
            if sample:
                self._note_hot(sample().agg(*self._busiest()).first())
            self._hot = _ScratchTable(self._hot_entries())

    def join(self, stream: DataFrame, how: str = "inner") -> DataFrame:
        """Join a stream with the registry. Supports inner and left joins."""
        if self._buckets is None:
            return stream.join(broadcast(self._whole.rows), self._key, how)
        # The input partition ID spreads out exact duplicates and is stable across task retries.
        salt = F.hash(*stream.columns, spark_partition_id()).cast("string")
        joined = (
            stream.observe(self._metric, *self._busiest())
            .join(broadcast(self._hot.rows), self._key, "left")
            .withColumn("slot", when(col("is_hot"), salt).otherwise(self._slot()))
            .join(self._buckets.rows.hint("merge"), "slot", "left")
            .withColumn("entry", coalesce("hot_entry", "entry"))
        )
        result = joined if how == "left" else joined.filter(col("entry").isNotNull())
        return result.select(*stream.columns, "entry.*")

    def replace(self, df: DataFrame) -> None:
        """Replace the registry starting with the next micro-batch. Call only between batches."""
        self._whole.replace(df)
        if self._buckets is not None:
            self._buckets.replace(self._slotted())
            self._hot.replace(self._hot_entries())
        elif _estimate_size_bytes(self._whole.rows) > _GROWTH_FACTOR * max(
            self._limit, DEFAULT_BROADCAST_BYTES
        ):
            raise RuntimeError(
                "a list has outgrown its broadcast; restart to join it by buckets"
            )

    def learn(self, metrics: Mapping[str, Row]) -> None:
        """Update the hot keys to salt from a batch's observed metrics. Call only between batches."""
        if self._metric in metrics and self._note_hot(metrics[self._metric]):
            self._hot.replace(self._hot_entries())

    def _busiest(self) -> list[Column]:
        top_keys = call_function("approx_top_k", self._key, lit(_MAX_HOT_KEYS))
        return [to_json(top_keys).alias("top"), count("*").alias("rows")]

    def _note_hot(self, key_stats: Row) -> bool:
        threshold = max(key_stats.rows * _MIN_HOT_KEY_SHARE, _MIN_HOT_KEY_ROWS)
        hot_keys = {
            entry.get("item")
            for entry in json.loads(key_stats.top)
            if entry["count"] >= threshold
        }
        new_keys = sorted(hot_keys.difference(self._hot_keys, [None]))
        self._hot_keys = [*new_keys, *self._hot_keys][: 2 * _MAX_HOT_KEYS]
        return bool(new_keys)

    def _slot(self) -> Column:
        return concat(lit("="), self._key).alias("slot")

    def _entry(self) -> Column:
        return struct(*self._whole.rows.drop(self._key).columns)

    def _slotted(self) -> DataFrame:
        return self._whole.rows.select(self._slot(), self._entry().alias("entry"))

    def _hot_entries(self) -> DataFrame:
        """Return hot keys with their entries, if any, except keys over the per-key broadcast limit."""
        entries = self._whole.rows.filter(col(self._key).isin(self._hot_keys))
        sizes = entries.groupBy(self._key).agg(_total_bytes(entries).alias("bytes"))
        oversized_keys = sizes.filter(
            col("bytes") > DEFAULT_BROADCAST_BYTES // (2 * _MAX_HOT_KEYS)
        )
        keys = explode(lit(self._hot_keys).cast("array<string>")).alias(self._key)
        return (
            self._spark.range(1)
            .select(keys, lit(True).alias("is_hot"))
            .join(oversized_keys, self._key, "left_anti")
            .join(
                entries.select(self._key, self._entry().alias("hot_entry")),
                self._key,
                "left",
            )
        )


class _ScratchTable:
    """A table in scratch storage whose contents can be replaced while a stream reads from it."""

    def __init__(self, df: DataFrame, bucket_by: str | None = None) -> None:
        self._path = new_scratch_path(df.sparkSession)
        self._bucket_by = bucket_by
        self._buckets = int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
        self.rows = self._written(df)

    def replace(self, df: DataFrame) -> None:
        self._written(df)
        refresh_file_index(self.rows)

    def _written(self, df: DataFrame) -> DataFrame:
        spark, key = df.sparkSession, self._bucket_by
        if key is None:
            df.write.parquet(self._path, "overwrite")
            return spark.read.schema(df.schema).parquet(self._path)
        # Bucketing needs a catalog table, but only to create the DataFrame. Dropping it keeps the files.
        table_name = f"hearthwatch_{uuid.uuid4().hex}"
        writer = (
            df.repartition(self._buckets, key)
            .write.bucketBy(self._buckets, key)
            .sortBy(key)
        )
        writer.saveAsTable(
            table_name, "parquet", "overwrite", path=Location(spark, self._path).uri
        )
        try:
            return spark.table(table_name)
        finally:
            spark.sql(f"DROP TABLE {table_name}")


def _total_bytes(df: DataFrame) -> Column:
    """Return an aggregate that estimates the in-memory bytes of rows with primitive columns."""
    row_bytes = octet_length(concat_ws("", *df.columns))
    return F.sum(row_bytes + _BYTES_PER_FIELD * len(df.columns))


def _estimate_size_bytes(df: DataFrame) -> int:
    return df.agg(_total_bytes(df)).first()[0] or 0
