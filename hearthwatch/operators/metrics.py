"""Device health metrics, parsed from a per-record JSON object with arbitrary keys."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_contains,
    avg,
    col,
    count,
    count_distinct,
    inline,
    lit,
    percentile_approx,
    regr_slope,
    struct,
    when,
)

from hearthwatch.config import DAY
from hearthwatch.functions import json
from hearthwatch.functions.clock import MICROS_PER_SECOND, epoch_micros

LATEST_SCHEMA = "device_id string, metric string, metric_text string, record_ts timestamp_ntz, record_id bigint"

_DECIMAL_PATTERN = r"-?[0-9]+(\.[0-9]+)?"


def flatten_metrics(records: DataFrame) -> DataFrame:
    """Deduplicate records and explode non-null JSON fields into ``metric`` and ``metric_text``."""
    return _explode_metrics(records.distinct()).drop("data_json")


def build_latest_updates(records: DataFrame) -> DataFrame:
    """Convert records to the latest-value table schema for :func:`merge_latest`."""
    return _explode_metrics(records.dropna(subset=["device_id", "record_ts"])).select(
        "device_id", "metric", "metric_text", "record_ts", "record_id"
    )


def merge_latest(rows: DataFrame) -> DataFrame:
    """Return the latest value for each device and metric, regardless of input order."""
    return (
        rows.groupBy("device_id", "metric")
        .agg(F.max(struct("record_ts", "record_id", "metric_text")).alias("newest"))
        .select(
            "device_id",
            "metric",
            "newest.metric_text",
            "newest.record_ts",
            "newest.record_id",
        )
    )


def compute_daily_stats(records: DataFrame) -> DataFrame:
    """Compute the counts, min, max and mean of each metric per UTC day and device type."""
    return (
        _explode_metrics(records.dropna(subset=["record_ts"]).distinct())
        .withColumn("value", _parse_numeric_value(col("metric"), col("metric_text")))
        .groupBy(
            col("record_ts").cast("date").alias("record_day"),
            "device_type_id",
            "metric",
        )
        .agg(
            count("*").alias("reports"),
            count("value").alias("numeric_reports"),
            F.min("value").alias("min_value"),
            F.max("value").alias("max_value"),
            avg("value").alias("mean_value"),
        )
    )


def extract_battery_levels(records: DataFrame) -> DataFrame:
    """Return deduplicated battery reports with a level between 0 and 100.

    Columns: ``record_id, device_id, record_ts, level``.
    """
    level = _parse_numeric_value(lit("battery"), col("parsed.battery"))
    return (
        records.dropna(subset=["device_id", "record_ts"])
        .withColumn(
            "parsed",
            json.evaluate_once(json.parse_object(col("data_json"), "battery string")),
        )
        .filter(json.is_valid_object(col("parsed")))
        .select(
            "record_id",
            "device_id",
            "record_ts",
            json.evaluate_once(level).alias("level"),
        )
        .filter(col("level").between(0, 100))
        .distinct()
    )


def estimate_battery_drain(records: DataFrame, min_timestamps: int = 3) -> DataFrame:
    """Estimate each device's battery drain with least-squares linear regression.

    Time is centered on the median record timestamp, because days since the epoch would leave a
    double too little precision for reports that are minutes apart.

    Columns: ``device_id, reports, last_ts, drain_per_day, fitted_level``.
    """
    median_micros = (
        records.agg(percentile_approx(epoch_micros("record_ts"), 0.5, 100)).first()[0]
        or 0
    )

    def days_since_median(ts_col: str) -> Column:
        return (epoch_micros(ts_col) - median_micros) / (DAY * MICROS_PER_SECOND)

    elapsed_days = days_since_median("last_ts") - col("mean_day")
    return (
        extract_battery_levels(records)
        .withColumn("day", days_since_median("record_ts"))
        .groupBy("device_id")
        .agg(
            count("*").alias("reports"),
            count_distinct("record_ts").alias("times"),
            F.max("record_ts").alias("last_ts"),
            regr_slope("level", "day").alias("slope"),
            avg("level").alias("mean_level"),
            avg("day").alias("mean_day"),
        )
        .filter(col("times") >= min_timestamps)
        .select(
            "device_id",
            "reports",
            "last_ts",
            (0 - col("slope")).alias("drain_per_day"),
            (col("mean_level") + col("slope") * elapsed_days).alias("fitted_level"),
        )
    )


def _explode_metrics(records: DataFrame) -> DataFrame:
    entries = inline(json.deduplicate_map_entries(col("parsed"))).alias(
        "metric", "metric_text"
    )
    metrics_map = json.parse_raw_map(json.quote_extreme_numbers(col("data_json")))
    return (
        records.withColumn("parsed", json.evaluate_once(metrics_map))
        .select(*records.columns, entries)
        .filter(col("metric_text").isNotNull())
    )


def _parse_numeric_value(metric: Column, text: Column) -> Column:
    """Parse a JSON number or a quoted plain decimal as a double.

    Only values in scientific notation need a JSON type check.
    """
    numeric_field = struct(
        metric.alias("member_name"), lit("number").alias("json_type")
    )
    is_number = array_contains(json.infer_member_types(col("data_json")), numeric_field)
    # Separate branches stop Spark from eagerly evaluating the expensive type check on every row.
    return (
        when(text.rlike(rf"^{_DECIMAL_PATTERN}\z"), text)
        .when(text.rlike(rf"^{_DECIMAL_PATTERN}[eE]") & is_number, text)
        .try_cast("double")
    )
