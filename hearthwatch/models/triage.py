"""Estimate the probability that a home needs help, using logistic regression on past carer visits.

The main predictors are the time since the last reading and whether that reading came from the door
sensor, since inactivity is harmless when the resident has gone out.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, log1p, struct, when, zeroifnull

from hearthwatch.config import CARE_TIMEOUT, DAY, DOOR, HOUR
from hearthwatch.functions.clock import period_start, seconds_between
from hearthwatch.models.common import (
    ModelResult,
    fit_risk_model,
    report_metrics,
    evaluate_risk_model,
    predict_risk,
)
from hearthwatch.operators import ordered
from hearthwatch.storage import materialize

FEATURES = [
    "never_heard",
    "silence",
    "overdue",
    "door_last",
    "overdue_after_door",
    "liveliness",
]


def add_check_features(checks: DataFrame, home_readings: DataFrame) -> DataFrame:
    """Add ``FEATURES`` to each check, using only the readings that arrived before it."""
    valid_checks = checks.dropna(subset=["home", "checked_at"])
    readings = home_readings.select(
        "home", col("arrival_ts").alias("checked_at"), "kind"
    ).distinct()
    events = materialize(valid_checks.unionByName(readings, allowMissingColumns=True))
    is_reading = col("kind").isNotNull()
    history = ordered.with_preceding_aggregates(
        events.withColumn(ordered.SLICE, period_start("checked_at", HOUR)),
        ["home"],
        ["checked_at", is_reading],
        last=ordered.running_max(when(is_reading, struct("checked_at", "kind"))),
        first_ts=ordered.running_min(when(is_reading, col("checked_at"))),
        readings=ordered.total(is_reading.cast("int")),
    )
    inactive_seconds = seconds_between("last.checked_at", "checked_at")
    is_overdue = inactive_seconds >= CARE_TIMEOUT
    last_is_door = col("last.kind") == DOOR
    history_days = seconds_between("first_ts", "last.checked_at") / DAY + 1
    feature_exprs = {
        "never_heard": col("last").isNull(),
        "silence": log1p(inactive_seconds / HOUR),
        "overdue": is_overdue,
        "door_last": last_is_door,
        "overdue_after_door": is_overdue & last_is_door,
        "liveliness": log1p(col("readings") / history_days),
    }
    feature_cols = [
        zeroifnull(feature_exprs[name].cast("double")).alias(name) for name in FEATURES
    ]
    return history.filter(~is_reading).select(*valid_checks.columns, *feature_cols)


def backtest(
    checks: DataFrame, home_readings: DataFrame, cutoff: Column, path: str
) -> ModelResult:
    """Train on checks before ``cutoff`` and score the rest: ``check_id, home, checked_at, risk``."""
    features_df = materialize(add_check_features(checks, home_readings))
    model = fit_risk_model(
        features_df.filter(col("checked_at") < cutoff), FEATURES, "needed_help", path
    )
    predictions = predict_risk(features_df.filter(col("checked_at") >= cutoff), model)
    metrics = evaluate_risk_model(predictions, "needed_help")
    return report_metrics(
        predictions.select("check_id", "home", "checked_at", "risk"), metrics, path
    )
