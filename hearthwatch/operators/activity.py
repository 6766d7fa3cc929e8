"""Daily activity per home and detection of devices that have stopped reporting."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bit_count,
    bit_or,
    call_function,
    col,
    collect_list,
    count,
    date_from_unix_date,
    explode,
    get,
    hour,
    lit,
    size,
    sort_array,
    when,
    zeroifnull,
)

from hearthwatch.config import DAY, DOOR, INFRARED
from hearthwatch.functions.clock import inclusive_sequence
from hearthwatch.operators import registry
from hearthwatch.operators.joins import join_lookup
from hearthwatch.operators.presence import home_readings
from hearthwatch.operators.spans import TimeSpan

LAST_SEEN_SCHEMA = "home string, last_door_ts timestamp_ntz, last_infrared_ts timestamp_ntz, readings bigint"

_DAYS_PER_WEEK = 7


def daily_activity(
    readings: DataFrame, devices: DataFrame, span: TimeSpan
) -> DataFrame:
    """Aggregate readings per registered home and UTC day of the span, including inactive days.

    Columns: ``home, activity_day, door_readings, infrared_readings, active_hours, first_ts,
    last_ts``. Active hours are aggregated as a bitmask so they merge across devices and partitions.
    """
    activity_day = col("arrival_ts").cast("date").alias("activity_day")
    per_device = readings.groupBy("deveui", activity_day).agg(
        count("*").alias("count"),
        bit_or(call_function("shiftleft", lit(1), hour("arrival_ts"))).alias("hours"),
        F.min("arrival_ts").alias("first_ts"),
        F.max("arrival_ts").alias("last_ts"),
    )
    date_spine = (
        registry.homes(devices)
        .withColumn(
            "day",
            explode(inclusive_sequence(span.first_tick // DAY, span.last_tick // DAY)),
        )
        .select(
            "home", date_from_unix_date(col("day").cast("int")).alias("activity_day")
        )
    )
    weighted_count = col("count") * col("lines")
    return (
        home_readings(per_device, devices)
        .unionByName(date_spine, allowMissingColumns=True)
        .groupBy("home", "activity_day")
        .agg(
            zeroifnull(F.sum(_when_kind(DOOR, weighted_count))).alias("door_readings"),
            zeroifnull(F.sum(_when_kind(INFRARED, weighted_count))).alias(
                "infrared_readings"
            ),
            zeroifnull(bit_count(bit_or("hours"))).alias("active_hours"),
            F.min("first_ts").alias("first_ts"),
            F.max("last_ts").alias("last_ts"),
        )
    )


def find_activity_drops(daily: DataFrame, threshold_ratio: float = 0.5) -> DataFrame:
    """Return the days with ``readings`` below ``threshold_ratio * usual_readings``.

    ``usual_readings`` is the home's median over the previous seven days.
    """
    prior_week_window = (
        Window.partitionBy("home")
        .orderBy("activity_day")
        .rowsBetween(-_DAYS_PER_WEEK, -1)
    )
    return (
        daily.withColumn("readings", col("door_readings") + col("infrared_readings"))
        .withColumn(
            "week", sort_array(collect_list("readings").over(prior_week_window))
        )
        .filter(size("week") == _DAYS_PER_WEEK)
        .withColumn("usual_readings", get("week", _DAYS_PER_WEEK // 2))
        .filter(col("readings") < col("usual_readings") * threshold_ratio)
        .select("home", "activity_day", "readings", "usual_readings")
    )


def find_silent_devices(
    readings: DataFrame, devices: DataFrame, span: TimeSpan, silence_seconds: int = DAY
) -> DataFrame:
    """Return ``home, deveui, device_last_ts, home_last_ts`` for silent devices in active homes."""
    cutoff = span.before_end(silence_seconds)
    last_seen = readings.groupBy("deveui").agg(
        F.max("arrival_ts").alias("device_last_ts")
    )
    home_devices = devices.select("home", "deveui").distinct()
    device_status = join_lookup(home_devices, last_seen, "deveui", how="left")
    active_homes = (
        device_status.groupBy("home")
        .agg(F.max("device_last_ts").alias("home_last_ts"))
        .filter(col("home_last_ts") > cutoff)
    )
    silent_devices = device_status.filter(
        col("device_last_ts").isNull() | (col("device_last_ts") <= cutoff)
    )
    return join_lookup(silent_devices, active_homes, "home").select(
        "home", "deveui", "device_last_ts", "home_last_ts"
    )


def init_last_seen(devices: DataFrame) -> DataFrame:
    """Initialize the last-seen table with zero readings for every registered home."""
    null_ts = lit(None).cast("timestamp_ntz")
    return registry.homes(devices).withColumns(
        {
            "last_door_ts": null_ts,
            "last_infrared_ts": null_ts,
            "readings": lit(0).cast("bigint"),
        }
    )


def build_last_seen_updates(readings_with_home: DataFrame) -> DataFrame:
    """Map home readings to the last-seen schema, ready for :func:`merge_last_seen`."""
    return readings_with_home.select(
        "home",
        _when_kind(DOOR, col("arrival_ts")).alias("last_door_ts"),
        _when_kind(INFRARED, col("arrival_ts")).alias("last_infrared_ts"),
        col("lines").alias("readings"),
    )


def merge_last_seen(rows: DataFrame) -> DataFrame:
    """Aggregate last-seen rows into one row per home."""
    return rows.groupBy("home").agg(
        F.max("last_door_ts").alias("last_door_ts"),
        F.max("last_infrared_ts").alias("last_infrared_ts"),
        F.sum("readings").alias("readings"),
    )


def _when_kind(kind: str, value: Column) -> Column:
    return when(col("kind") == kind, value)
