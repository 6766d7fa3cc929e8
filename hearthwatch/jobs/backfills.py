"""Batch jobs over the message archive. Each job writes a table and returns the stored data."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from hearthwatch.config import ALARM_INTERVAL, CARE_TIMEOUT, REGION_INTERVAL
from hearthwatch.functions.clock import from_epoch_micros
from hearthwatch.operators import events, messages, presence, region, visitors
from hearthwatch.sinks.tables import replace_partitions, replace_table, write_table
from hearthwatch.sources.history import MessageHistory
from hearthwatch.sources.lists import ListFiles


def backfill_absences(
    spark: SparkSession,
    archive: str,
    lists: ListFiles,
    output: str,
    timeout: int = CARE_TIMEOUT,
    every: int = ALARM_INTERVAL,
) -> DataFrame:
    """Write one row per absence with its alarm count, partitioned by ``absent_day``."""
    history = MessageHistory(spark, archive, lists)
    report_df = presence.build_absence_report(
        history.absences(timeout), history.span, every
    )
    output_df = report_df.withColumn("absent_day", col("absent_from").cast("date"))
    return replace_table(output_df, output, "absent_day").drop("absent_day")


def backfill_region_alarms(
    spark: SparkSession,
    archive: str,
    lists: ListFiles,
    output: str,
    interval: int = REGION_INTERVAL,
) -> DataFrame:
    """Store the region alarms as JSON events, with their block, in folders by ``alarm_day``."""
    sightings = MessageHistory(spark, archive, lists).sightings
    fields = events.REGION_FIELDS_WITH_BLOCK
    alarms = events.build_region_events(
        region.alarms(sightings, interval), interval, fields
    )
    day = from_epoch_micros(col("time_ms") * 1000).cast("date")
    serialized_df = alarms.select(
        events.serialize_events(alarms), day.alias("alarm_day")
    )
    write_table(serialized_df, output, "alarm_day", file_format="text")
    return events.deserialize_events(spark.read.text(output), fields)


def build_daily_activity(
    spark: SparkSession,
    archive: str,
    lists: ListFiles,
    output: str,
    day: date | None = None,
) -> DataFrame:
    """Write per-home activity partitioned by ``activity_day``, for all days or one ``day``."""
    activity_df = MessageHistory(spark, archive, lists, day).daily_activity
    return replace_partitions(activity_df, output, "activity_day")


def build_visitor_sketches(
    spark: SparkSession,
    archive: str,
    lists: ListFiles,
    output: str,
    day: date | None = None,
) -> DataFrame:
    """Write per-block card sketches partitioned by ``arrival_day``, for all days or one ``day``."""
    history = MessageHistory(spark, archive, lists, day)
    sketches = visitors.build_daily_sketches(history.position_readings, history.sensors)
    return replace_partitions(sketches, output, "arrival_day")


def build_value_maps(spark: SparkSession, archive: str, output: str) -> DataFrame:
    """Write each message's decoded values as a string map, regardless of its application."""
    return replace_table(
        messages.parse_value_maps(MessageHistory(spark, archive).to_parse), output
    )
