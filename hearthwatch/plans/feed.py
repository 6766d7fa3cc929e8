"""Plans for parsing, archiving and auditing raw messages."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import explode

from hearthwatch.jobs import backfills, records
from hearthwatch.operators import audits
from hearthwatch.operators.messages import MESSAGE_KEY
from hearthwatch.sources.tables import Tables
from hearthwatch.storage import new_scratch_path


def presence_readings(spark: SparkSession, folder: str) -> DataFrame:
    """Return the door and infrared readings from the live messages."""
    return Tables(spark, folder).live.presence_readings


def position_readings(spark: SparkSession, folder: str) -> DataFrame:
    """Return one reading per card in each archived positioning message."""
    return Tables(spark, folder).archive.position_readings


def message_string_maps(spark: SparkSession, folder: str) -> DataFrame:
    """Store each archived message's decoded values as a map and return one row per entry."""
    archive = Tables(spark, folder).archive
    value_maps = backfills.build_value_maps(
        spark, archive.path, new_scratch_path(spark)
    )
    return value_maps.select(
        *MESSAGE_KEY, explode("entries").alias("entry_name", "entry_text")
    )


def batch_preview(spark: SparkSession, folder: str) -> DataFrame:
    """Return the first ten position readings of each batch, with the batch size."""
    return audits.preview_batches(Tables(spark, folder).archive.position_readings)


def message_archive_merge(spark: SparkSession, folder: str) -> DataFrame:
    """Merge the live messages into a copy of the archive and return a daily summary."""
    tables = Tables(spark, folder)
    output_path = new_scratch_path(spark)
    records.merge_into_archive(
        spark, tables.archive.messages, output_path, origin="archive"
    )
    return records.merge_into_archive(
        spark, tables.live.messages, output_path, origin="live"
    )


def offset_gap_audit(spark: SparkSession, folder: str) -> DataFrame:
    """Find offset ranges missing from both the archive and the live messages."""
    tables = Tables(spark, folder)
    return audits.find_offset_gaps(
        tables.archive.messages.unionByName(tables.live.messages)
    )


def unregistered_devices(spark: SparkSession, folder: str) -> DataFrame:
    """Find devices whose readings are dropped because they have no registry entry."""
    archive = Tables(spark, folder).archive
    return audits.find_unregistered_devices(
        archive.to_parse, archive.devices, archive.sensors
    )


def silent_sensors(spark: SparkSession, folder: str) -> DataFrame:
    """Find positioning sensors silent for a day, with their block's count of working exits."""
    archive = Tables(spark, folder).archive
    return audits.find_silent_sensors(archive.to_parse, archive.sensors, archive.span)


def sensor_lag_report(spark: SparkSession, folder: str) -> DataFrame:
    """Report each sensor's lag and the number of sightings skipped as late."""
    return audits.compute_sensor_lag(Tables(spark, folder).archive.trace)


def clock_freezes(spark: SparkSession, folder: str) -> DataFrame:
    """Find periods when a sensor clock ran ahead, making the region job skip a card's sightings."""
    return audits.find_clock_freezes(Tables(spark, folder).archive.located_trace)


def payload_field_drift(spark: SparkSession, folder: str) -> DataFrame:
    """Report each application's payload fields and JSON types, with first and last seen times."""
    return audits.summarize_schema_drift(Tables(spark, folder).archive.to_parse)


def approx_chatty_devices(spark: SparkSession, folder: str) -> DataFrame:
    """Find high-volume devices on the topic, with estimated message counts."""
    return audits.find_high_volume_devices(Tables(spark, folder).archive.to_parse)
