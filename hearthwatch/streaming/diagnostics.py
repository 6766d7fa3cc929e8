"""Per-stage row counts and previews of a running job, for debugging missing alarms."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_join,
    array_repeat,
    col,
    collect_list,
    explode,
    flatten,
    format_string,
    inline,
    least,
    lit,
    max_by,
    row_number,
    sort_array,
    struct,
    to_json,
    unix_seconds,
    zeroifnull,
)

from hearthwatch.functions.clock import epoch_seconds, floor_to, from_epoch_seconds
from hearthwatch.operators import events
from hearthwatch.operators.region import TRACK_KEY
from hearthwatch.sinks.upserts import UpsertTable
from hearthwatch.storage import Location, cached
from hearthwatch.streaming.consumer import EVENT_TIME, Consumer
from hearthwatch.streaming.running import PREVIEW_ROWS, BatchReport

# The stages of each job. The last stage holds the alarms as published to the feed.
PRESENCE_STAGES = ("home_state", "presence_alarms")
REGION_STAGES = ("readings", "card_state", "crossings", "region_alarms")

_STAGE_LOG_KEY = ["stage", "batch"]
_STAGE_LOG_SCHEMA = (
    "stage string, batch bigint, stage_rows bigint, preview array<string>"
)


def build_presence_stages(counts: DataFrame, alarms: DataFrame) -> DataFrame:
    """Build :class:`StageLog` entries from the presence job's running counts and alarm events."""
    state_entry = _entry("home_state", epoch_seconds("tick"), _to_json(*counts.columns))
    alarm_entry = _entry(
        "presence_alarms", col("time_ms") / 1000, events.serialize_events(alarms)
    )
    return _entries(counts, state_entry).union(_entries(alarms, alarm_entry))


def build_region_stages(
    readings: DataFrame, trace_df: DataFrame, interval: int
) -> DataFrame:
    """Build :class:`StageLog` entries from the region job's position readings and trace."""
    delivery_batch = floor_to(unix_seconds(EVENT_TIME), interval)
    batch = col("batch")
    reading_entry = _entry(
        "readings", delivery_batch, _to_json(*readings.drop(EVENT_TIME).columns)
    )
    event_json = events.serialize_events(events.build_region_events(trace_df, interval))
    return _entries(readings, reading_entry).union(
        _entries(
            events.build_region_events(trace_df, interval, ["ts", *trace_df.columns]),
            _entry(
                "card_state",
                batch,
                _to_json(*TRACK_KEY, "ts", "accepted"),
                col("sightings"),
            ),
            _entry(
                "crossings",
                batch,
                _to_json(*TRACK_KEY, "ts", "sensor_id", "mode"),
                col("crossed"),
            ),
            _entry("region_alarms", batch, event_json, col("alarmed")),
        )
    )


class StageLog:
    """One job's table of row counts and previews per stage and batch of ``interval`` seconds."""

    def __init__(
        self, consumer: Consumer, path: str, stages: Sequence[str], interval: int
    ) -> None:
        self._consumer = consumer
        self.stages = list(stages)
        self._interval = interval
        self._table = _table(Location(consumer.spark, path) / consumer.name)

    def record(self, batch_df: DataFrame, batch_id: int) -> None:
        """Upsert and report one micro-batch of ``stage, batch, value, copies`` rows.

        Counts and previews are both reduced before the shuffle, regardless of batch size.
        """
        counts = batch_df.groupBy(*_STAGE_LOG_KEY).agg(
            F.sum("copies").alias("stage_rows")
        )
        row_num = row_number().over(
            Window.partitionBy(*_STAGE_LOG_KEY).orderBy("value")
        )
        preview_values = array_repeat(
            "value", least("copies", lit(PREVIEW_ROWS)).cast("int")
        )
        previews = batch_df.withColumn("place", row_num).filter(
            col("place") <= PREVIEW_ROWS
        )
        entries = _merge(
            self._closed_batches(batch_df.sparkSession, batch_id)
            .unionByName(counts, allowMissingColumns=True)
            .unionByName(
                previews.select(*_STAGE_LOG_KEY, preview_values.alias("preview")),
                allowMissingColumns=True,
            )
        )
        with cached(entries) as count:
            if count:
                self._table.upsert(entries, f"{self._consumer.identity}-{batch_id}")
            self._show(entries, batch_id)

    def _closed_batches(self, spark: SparkSession, batch_id: int) -> DataFrame:
        """Return a row per stage and batch closed by this micro-batch, so empty ones are logged."""
        starts = self._consumer.closed_windows(batch_id, self._interval)
        batches = spark.range(
            starts.start, starts.stop, starts.step, numPartitions=1
        ).toDF("batch")
        return batches.withColumn("stage", explode(lit(self.stages)))

    def _show(self, entries: DataFrame, batch_id: int) -> None:
        largest_batch_preview = max_by("preview", "stage_rows")
        totals = entries.groupBy("stage").agg(
            F.sum("stage_rows"), largest_batch_preview
        )
        stats_by_stage = {
            stage: stats for stage, *stats in totals.take(len(self.stages))
        }
        for stage in self.stages:
            count, preview = stats_by_stage.get(stage, (0, []))
            report = BatchReport(self._consumer.name, batch_id, {stage: count}, preview)
            self._consumer.options.report(report)


def read_stage_log(spark: SparkSession, path: str) -> DataFrame:
    """Read ``stage, batch_start, stage_rows, preview`` for all jobs that log to ``path``.

    The preview is a JSON array of up to ten of the stage's rows.
    """
    folder = Location(spark, path)
    entries = spark.createDataFrame([], _STAGE_LOG_SCHEMA).limit(0)
    for job in folder.child_names():
        entries = entries.unionByName(_table(folder / job).read())
    return entries.select(
        "stage",
        from_epoch_seconds("batch").alias("batch_start"),
        "stage_rows",
        format_string("[%s]", array_join("preview", ",")).alias("preview"),
    )


def _to_json(*columns: str) -> Column:
    return to_json(struct(*columns))


def _entry(
    stage: str, batch: Column, value: Column, copies: Column | int = 1
) -> Column:
    return struct(
        lit(stage).alias("stage"),
        batch.cast("bigint").alias("batch"),
        value.alias("value"),
        lit(copies).cast("bigint").alias("copies"),
    )


def _entries(df: DataFrame, *entries: Column) -> DataFrame:
    return df.select(inline(array(*entries))).filter(col("copies") > 0)


def _table(folder: Location) -> UpsertTable:
    return UpsertTable(folder.spark, folder.path, _STAGE_LOG_SCHEMA, ["batch"], _merge)


def _merge(entries: DataFrame) -> DataFrame:
    preview = F.slice(sort_array(flatten(collect_list("preview"))), 1, PREVIEW_ROWS)
    total = zeroifnull(F.sum("stage_rows"))
    return entries.groupBy(*_STAGE_LOG_KEY).agg(
        total.alias("stage_rows"), preview.alias("preview")
    )
