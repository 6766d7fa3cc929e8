"""Estimate the probability that a walk is disoriented, using logistic regression on carer reviews.

``wandering`` compares each walk with the person's habits and flags it using fixed thresholds. This
model learns weights for the same metrics from carers' labels.
"""

from pyspark.ml import PipelineModel
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, greatest, least, lit, log1p, sqrt, struct

from hearthwatch.config import MINUTE
from hearthwatch.functions.clock import add_seconds, seconds_between
from hearthwatch.models.common import (
    ModelResult,
    fit_risk_model,
    report_metrics,
    evaluate_risk_model,
    predict_risk,
)
from hearthwatch.models.wandering import WALK_KEY
from hearthwatch.operators import ordered
from hearthwatch.storage import materialize

FEATURES = [
    "length",
    "duration",
    "repeats",
    "novelty",
    "habitual_hour",
    "habit",
    "odd_length",
]

_REVIEW_TOLERANCE_SECONDS = MINUTE
_STRONG_HABIT_THRESHOLD = 0.5


def add_walk_features(assessed_walks: DataFrame) -> DataFrame:
    """Add ``FEATURES`` to the output of ``wandering.assess``."""
    log_moves = log1p("moves")
    habit_strength = least(col("habit_share") / _STRONG_HABIT_THRESHOLD, lit(1))
    feature_exprs = {
        "length": log_moves,
        "duration": log1p(seconds_between("started_at", "ended_at") / MINUTE),
        "repeats": col("repeat_share"),
        "novelty": col("unfamiliar_share"),
        "habitual_hour": sqrt(greatest("hour_share", lit(0))),
        "habit": habit_strength,
        "odd_length": log_moves * (1 - habit_strength),
    }
    return assessed_walks.withColumns({name: feature_exprs[name] for name in FEATURES})


def label_walks(features_df: DataFrame, reviews: DataFrame) -> DataFrame:
    """Join walks to carer reviews, returning one row per review with its ``disoriented`` label.

    An as-of join matches each review to the card's most recently started walk, unless that walk had
    already ended. Start and end times have a one-minute tolerance. Reviews are dropped if they have
    no matching walk or their label is not 0 or 1.
    """
    valid_reviews = reviews.filter(col("disoriented").isin(0, 1)).dropDuplicates(
        ["review_id"]
    )
    walk_starts = features_df.select(
        "card_id",
        add_seconds("started_at", -_REVIEW_TOLERANCE_SECONDS).alias("observed_at"),
        struct("started_at", *features_df.drop("started_at").columns).alias("fact"),
    )
    return (
        ordered.greatest_until(valid_reviews, walk_starts, "card_id", "observed_at")
        .filter(
            col("observed_at")
            <= add_seconds("fact.ended_at", _REVIEW_TOLERANCE_SECONDS)
        )
        .select("fact.*", "disoriented")
    )


def score(features_df: DataFrame, model: PipelineModel | None) -> DataFrame:
    """Score each walk, returning ``card_id, block, walk_no, started_at, ended_at, moves, risk``."""
    return predict_risk(features_df, model).select(
        *WALK_KEY, "started_at", "ended_at", "moves", "risk"
    )


def backtest(
    assessed_walks: DataFrame, reviews: DataFrame, cutoff: Column, path: str
) -> ModelResult:
    """Train on reviewed walks that started before ``cutoff`` and :func:`score` all later walks."""
    features_df = materialize(add_walk_features(assessed_walks))
    is_holdout = col("started_at") >= cutoff
    labelled_df = materialize(label_walks(features_df, reviews))
    model = fit_risk_model(
        labelled_df.filter(~is_holdout), FEATURES, "disoriented", path
    )
    metrics = evaluate_risk_model(
        predict_risk(labelled_df.filter(is_holdout), model), "disoriented"
    )
    return report_metrics(score(features_df.filter(is_holdout), model), metrics, path)
