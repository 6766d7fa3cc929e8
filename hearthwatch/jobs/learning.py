"""Batch jobs that train a model on the archive, save it under ``model`` and apply it.

Predictive jobs hold out the end of the archive and save evaluation metrics alongside the model.
"""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col

from hearthwatch.config import HOLDOUT_DURATION
from hearthwatch.models import (
    forecast,
    outing_duration,
    routines,
    triage,
    walk_risk,
    wandering,
)
from hearthwatch.operators import outings
from hearthwatch.sources.history import MessageHistory
from hearthwatch.sources.lists import ListFiles
from hearthwatch.storage import materialize


def learn_routines(
    spark: SparkSession, archive: str, lists: ListFiles, model: str
) -> DataFrame:
    """Cluster homes into four typical daily routines and return each home's assignment."""
    profiles = materialize(
        routines.build_hourly_profiles(
            MessageHistory(spark, archive, lists).heard_ticks
        )
    )
    routines.save(spark, routines.learn(profiles), model)
    return routines.assign(profiles, routines.load(spark, model))


def learn_triage(
    spark: SparkSession,
    archive: str,
    lists: ListFiles,
    checks: DataFrame,
    model: str,
    held_out: int = HOLDOUT_DURATION,
) -> DataFrame:
    """Train on carers' visits to predict when help is needed, and score the held-out visits."""
    history = MessageHistory(spark, archive, lists)
    cutoff = history.span.before_end(held_out)
    return triage.backtest(checks, history.home_readings, cutoff, model).rows


def learn_activity(
    spark: SparkSession, archive: str, lists: ListFiles, model: str
) -> DataFrame:
    """Train a model of each home's active hours and forecast the archive's last day."""
    history = MessageHistory(spark, archive, lists)
    last_day = history.span.before_end(0).cast("date")
    return forecast.backtest(history.daily_activity, last_day, model).rows


def learn_outing_durations(
    spark: SparkSession,
    archive: str,
    lists: ListFiles,
    model: str,
    held_out: int = HOLDOUT_DURATION,
) -> DataFrame:
    """Train a model of each older person's outing durations and predict the held-out outings."""
    history = MessageHistory(spark, archive, lists)
    outings_df = outings.build_outings(history.crossings)
    return outing_duration.backtest(
        outings_df, history.span.before_end(held_out), model
    ).rows


def learn_walks(
    spark: SparkSession, archive: str, lists: ListFiles, model: str
) -> DataFrame:
    """Train a model of each older person's usual routes and hours, and flag possible wandering."""
    walk_links = materialize(
        wandering.aggregate_walk_links(MessageHistory(spark, archive, lists).trace)
    )
    return wandering.assess(
        walk_links, wandering.learn(walk_links, model), were_learned=True
    )


def learn_walk_risk(
    spark: SparkSession,
    archive: str,
    lists: ListFiles,
    reviews: DataFrame,
    model: str,
    held_out: int = HOLDOUT_DURATION,
) -> DataFrame:
    """Train on carers' reviews to detect disoriented walks, and score the held-out walks."""
    history = MessageHistory(spark, archive, lists)
    walk_links = materialize(wandering.aggregate_walk_links(history.trace))
    cutoff = history.span.before_end(held_out)
    walk_start = F.min("started_at").over(Window.partitionBy(*wandering.WALK_KEY))
    walk_links = walk_links.withColumn("is_later", walk_start >= cutoff)
    train_df = walk_links.filter(~col("is_later"))
    holdout_df = walk_links.filter("is_later")
    baseline = wandering.learn(train_df, model)
    assessed_df = wandering.assess(train_df, baseline, were_learned=True).unionByName(
        wandering.assess(holdout_df, baseline, were_learned=False)
    )
    return walk_risk.backtest(assessed_df, reviews, cutoff, model).rows
