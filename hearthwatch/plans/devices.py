"""Plans for device health metrics."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col

from hearthwatch.jobs.records import upsert_latest_metrics
from hearthwatch.operators import metrics
from hearthwatch.sources.tables import Tables
from hearthwatch.storage import new_scratch_path


def metric_listing(spark: SparkSession, folder: str) -> DataFrame:
    """Flatten health records into one row per metric."""
    return metrics.flatten_metrics(_read_metric_records(spark, folder))


def metric_daily_stats(spark: SparkSession, folder: str) -> DataFrame:
    """Compute the range and mean of each numeric metric per day and device type."""
    return metrics.compute_daily_stats(_read_metric_records(spark, folder))


def battery_drain_fit(spark: SparkSession, folder: str) -> DataFrame:
    """Estimate each device's battery drain rate and current level."""
    return metrics.estimate_battery_drain(_read_metric_records(spark, folder))


def metric_latest_upsert(spark: SparkSession, folder: str, loads: int = 3) -> DataFrame:
    """Upsert the latest value per device and metric, using ``loads`` batches in arrival order."""
    records = _read_metric_records(spark, folder)
    output_path = new_scratch_path(spark)
    min_id, max_id = (
        records.agg(F.min("record_id"), F.max("record_id")).fillna(0).first()
    )
    for batch_id in range(loads):
        start_id, end_id = (
            min_id + (max_id - min_id + 1) * i // loads
            for i in (batch_id, batch_id + 1)
        )
        batch_df = records.filter(col("record_id").between(start_id, end_id - 1))
        latest_metrics = upsert_latest_metrics(spark, batch_df, output_path)
    return latest_metrics


def _read_metric_records(spark: SparkSession, folder: str) -> DataFrame:
    return Tables(spark, folder).read("metric_records")
