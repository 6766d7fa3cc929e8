"""Plans for home activity, absences and care follow-up."""

from pyspark.sql import DataFrame, SparkSession

from hearthwatch.config import CARE_TIMEOUT, DAY, HOUR, LIVE_TIMEOUT, MINUTE
from hearthwatch.functions.clock import from_epoch_seconds
from hearthwatch.jobs import backfills
from hearthwatch.operators import activity, care, events, metrics, presence
from hearthwatch.sources.history import MessageHistory
from hearthwatch.sources.tables import Tables
from hearthwatch.storage import materialize, new_scratch_path

SWEEP_TIMEOUTS = (LIVE_TIMEOUT, MINUTE, HOUR, 6 * HOUR, 12 * HOUR, DAY)


def home_tick_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Count live readings and devices per second, home and sensor kind."""
    return Tables(spark, folder).live.tick_counts.withColumn(
        "tick", from_epoch_seconds("tick")
    )


def home_spells(spark: SparkSession, folder: str) -> DataFrame:
    """Sessionize each home's live activity, using the idle timeout as the session gap."""
    live = Tables(spark, folder).live
    return presence.sessionize_activity(
        live.tick_counts, live.devices, live.span, LIVE_TIMEOUT
    )


def home_state_snapshots(spark: SparkSession, folder: str) -> DataFrame:
    """Snapshot each home's counts at every live tick, excluding absent homes."""
    live = Tables(spark, folder).live
    return presence.state_snapshots(
        live.tick_counts, live.devices, live.span, LIVE_TIMEOUT
    )


def alarm_count_per_tick(spark: SparkSession, folder: str) -> DataFrame:
    """Count absent homes and alarms at every live tick."""
    live = Tables(spark, folder).live
    return presence.count_alarms_per_tick(live.absences(LIVE_TIMEOUT), live.span)


def presence_alarm_replay(spark: SparkSession, folder: str) -> DataFrame:
    """Recompute presence alarms for the live messages in batch, to validate or backfill a feed."""
    live = Tables(spark, folder).live
    alarms = presence.generate_alarm_ticks(
        live.absences(LIVE_TIMEOUT), live.span.first_tick
    )
    return events.build_presence_events(alarms)


def presence_alarm_backfill(spark: SparkSession, folder: str) -> DataFrame:
    """Backfill the archive's absences using a 24-hour timeout, with the alarm count for each."""
    archive = Tables(spark, folder).archive
    return backfills.backfill_absences(
        spark, archive.path, archive.lists, new_scratch_path(spark)
    )


def timeout_sweep(spark: SparkSession, folder: str) -> DataFrame:
    """Compare the absences and alarms that six different timeouts would have produced."""
    archive = Tables(spark, folder).archive
    return presence.sweep_timeouts(
        archive.presence_readings, archive.devices, archive.span, SWEEP_TIMEOUTS
    )


def personal_timeouts(spark: SparkSession, folder: str) -> DataFrame:
    """Derive per-home timeouts from activity gaps and backtest on the archive's last four days."""
    archive = Tables(spark, folder).archive
    return presence.compute_home_timeouts(
        archive.presence_readings, archive.devices, archive.span
    )


def approx_silence_quantiles(spark: SparkSession, folder: str) -> DataFrame:
    """Estimate each home's typical and longest activity gaps to inform a per-home timeout."""
    return presence.compute_gap_quantiles(Tables(spark, folder).archive.heard_ticks)


def home_daily_activity(spark: SparkSession, folder: str) -> DataFrame:
    """Count readings and active hours for every registered home on every day."""
    archive = Tables(spark, folder).archive
    return backfills.build_daily_activity(
        spark, archive.path, archive.lists, new_scratch_path(spark)
    )


def home_activity_drops(spark: SparkSession, folder: str) -> DataFrame:
    """Find days when a home's reading count fell below half of its baseline."""
    return activity.find_activity_drops(Tables(spark, folder).archive.daily_activity)


def silent_devices(spark: SparkSession, folder: str) -> DataFrame:
    """Find devices that have been silent for a day while others in their home still report."""
    archive = Tables(spark, folder).archive
    return activity.find_silent_devices(
        archive.presence_readings, archive.devices, archive.span
    )


def absence_whereabouts(spark: SparkSession, folder: str) -> DataFrame:
    """Return the home's residents and their cards' last known locations for each absence."""
    tables = Tables(spark, folder)
    return care.find_absence_locations(
        _find_long_absences(tables.archive),
        tables.read("home_residents"),
        tables.archive.sightings,
    )


def absence_response_times(spark: SparkSession, folder: str) -> DataFrame:
    """Compute the response time from each absence to a carer's visit, if there was one."""
    tables = Tables(spark, folder)
    return care.compute_response_times(
        _find_long_absences(tables.archive), tables.read("welfare_checks")
    )


def absence_causes(spark: SparkSession, folder: str) -> DataFrame:
    """Label each absence with a benign cause, such as depleted batteries, where one applies."""
    tables = Tables(spark, folder)
    devices = tables.archive.devices
    span = tables.archive.span
    readings = materialize(
        tables.archive.presence_readings.select("deveui", "arrival_ts")
    )
    return care.classify_absence_causes(
        presence.build_absence_report(
            presence.absences(readings, devices, span, CARE_TIMEOUT), span
        ),
        readings,
        devices,
        metrics.extract_battery_levels(tables.read("metric_records")),
    )


def _find_long_absences(archive: MessageHistory) -> DataFrame:
    return presence.build_absence_report(archive.absences(CARE_TIMEOUT), archive.span)
