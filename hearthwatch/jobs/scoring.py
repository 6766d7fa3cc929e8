"""Batch inference jobs that score the current archive with models saved by ``jobs.learning``."""

from dataclasses import replace
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, desc

from hearthwatch.config import DAY
from hearthwatch.functions.clock import (
    MICROS_PER_SECOND,
    from_epoch_seconds,
    add_seconds,
)
from hearthwatch.models import (
    forecast,
    outing_duration,
    routines,
    triage,
    walk_risk,
    wandering,
)
from hearthwatch.models.common import load_pipeline, predict_risk
from hearthwatch.operators import activity, outings, registry
from hearthwatch.sources.history import MessageHistory
from hearthwatch.sources.lists import ListFiles


def assign_routines(
    spark: SparkSession, archive: str, lists: ListFiles, model: str
) -> DataFrame:
    """Assign each home to one of the saved routines, including homes not seen in training."""
    history = MessageHistory(spark, archive, lists)
    return routines.assign(
        routines.build_hourly_profiles(history.heard_ticks), routines.load(spark, model)
    )


def rank_homes(
    spark: SparkSession, archive: str, lists: ListFiles, model: str
) -> DataFrame:
    """Rank all homes by the probability that a visit now would find someone in need of help."""
    history = MessageHistory(spark, archive, lists)
    checked_at = from_epoch_seconds(history.span.last_tick + 1)
    visits = registry.homes(history.devices).withColumn("checked_at", checked_at)
    features = triage.add_check_features(visits, history.home_readings)
    risks = predict_risk(features, load_pipeline(model)).select(
        "home", "checked_at", "risk"
    )
    return risks.orderBy(desc("risk"), "home")


def forecast_activity(
    spark: SparkSession, archive: str, lists: ListFiles, model: str
) -> DataFrame:
    """Predict each home's active hours for the day after the archive ends."""
    history = MessageHistory(spark, archive, lists)
    span = replace(
        history.span, last_micros=history.span.last_micros + DAY * MICROS_PER_SECOND
    )
    daily_activity = activity.daily_activity(
        history.presence_readings, history.devices, span
    )
    is_next_day = col("activity_day") == span.before_end(0).cast("date")
    features = forecast.build_daily_features(daily_activity).filter(is_next_day)
    predictions = forecast.predict(features, load_pipeline(model))
    return predictions.select("home", "activity_day", "predicted_hours")


def expect_returns(
    spark: SparkSession, archive: str, lists: ListFiles, model: str
) -> DataFrame:
    """Predict the return time of each older person who is still out."""
    all_outings = outings.build_outings(MessageHistory(spark, archive, lists).crossings)
    predictions = outing_duration.predict(
        all_outings.filter(col("returned_at").isNull()), model
    )
    expected_at = add_seconds("left_at", "predicted_seconds").alias("expected_at")
    return predictions.select("card_id", "block", "seq", "left_at", expected_at)


def assess_walks(
    spark: SparkSession,
    archive: str,
    lists: ListFiles,
    model: str,
    day: date | None = None,
) -> DataFrame:
    """Score new walks against the saved walking patterns and flag likely wandering."""
    walk_links = wandering.aggregate_walk_links(
        MessageHistory(spark, archive, lists, day).trace
    )
    return wandering.assess(
        walk_links, wandering.load(spark, model), were_learned=False
    )


def rank_walks(
    spark: SparkSession,
    archive: str,
    lists: ListFiles,
    model: str,
    day: date | None = None,
) -> DataFrame:
    """Rank new walks by the probability that a carer would label them as disoriented."""
    features = walk_risk.add_walk_features(
        assess_walks(spark, archive, lists, model, day)
    )
    return walk_risk.score(features, load_pipeline(model)).orderBy(
        desc("risk"), "card_id"
    )
