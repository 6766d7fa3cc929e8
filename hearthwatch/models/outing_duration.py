"""Predict outing duration from the card, exit gate and departure hour.

Log duration is modelled as the overall median plus one effect per factor. Each effect is the median
residual after applying the preceding factors, shrunk towards zero for small samples. Every card
has its own effect, so the model is stored as lookup tables and applied with joins.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    coalesce,
    col,
    count,
    exp,
    hour,
    lit,
    log,
    percentile_approx,
    zeroifnull,
)

from hearthwatch.config import HOUR, MINUTE
from hearthwatch.models.common import ModelResult, report_metrics
from hearthwatch.operators.joins import join_lookup
from hearthwatch.sinks.tables import replace_table
from hearthwatch.storage import materialize

MIN_OUTING_SECONDS = 5 * MINUTE

# Smoothing constant per factor: the outing count at which its effect is shrunk by half.
_FACTOR_SMOOTHING = {"left_by": 10, "card_id": 3, "hour_left": 30}


def train(outings: DataFrame, path: str) -> None:
    """Fit on completed outings and save the model tables. With no data, it predicts one hour."""
    log_seconds = log("away_seconds")
    intercept = coalesce(percentile_approx(log_seconds, 0.5), log(lit(HOUR)))
    replace_table(outings.agg(intercept.alias("base")), f"{path}/base")

    fitted_factors = []
    for factor, smoothing in _FACTOR_SMOOTHING.items():
        residual = log_seconds - col("log_predicted")
        effect = (
            percentile_approx(residual, 0.5) * count("*") / (count("*") + smoothing)
        )
        effects = (
            _apply_factors(outings, path, fitted_factors)
            .groupBy(factor)
            .agg(effect.alias("effect"))
        )
        replace_table(effects, f"{path}/{factor}")
        fitted_factors.append(factor)


def predict(outings: DataFrame, path: str) -> DataFrame:
    """Add ``predicted_seconds`` and the overall ``median_seconds`` from the saved model."""
    return _apply_factors(outings, path, list(_FACTOR_SMOOTHING)).select(
        *outings.columns,
        exp("log_predicted").alias("predicted_seconds"),
        exp("base").alias("median_seconds"),
    )


def backtest(outings: DataFrame, cutoff: Column, path: str) -> ModelResult:
    """Train on outings that ended before ``cutoff`` and predict those starting at or after it."""
    valid_outings = materialize(
        outings.filter(col("away_seconds") >= MIN_OUTING_SECONDS)
    )
    train(valid_outings.filter(col("returned_at") < cutoff), path)
    predictions = predict(valid_outings.filter(col("left_at") >= cutoff), path)

    def mean_abs_log_error(prediction_col: str) -> Column:
        return avg(F.abs(log(prediction_col) - log("away_seconds")))

    metrics_df = predictions.agg(
        mean_abs_log_error("predicted_seconds").alias("mean_log_error"),
        mean_abs_log_error("median_seconds").alias("mean_log_error_of_median"),
    )
    result_df = predictions.select(
        "card_id", "block", "seq", "away_seconds", "predicted_seconds"
    )
    return report_metrics(result_df, metrics_df.first().asDict(), path)


def _apply_factors(outings: DataFrame, path: str, factors: Sequence[str]) -> DataFrame:
    spark = outings.sparkSession
    intercept = spark.read.schema("base double").parquet(f"{path}/base").scalar()
    df = outings.withColumns({"hour_left": hour("left_at"), "base": intercept})
    df = df.withColumn("log_predicted", col("base"))
    for factor in factors:
        schema = f"{factor} {dict(df.dtypes)[factor]}, effect double"
        effects = spark.read.schema(schema).parquet(f"{path}/{factor}")
        df = (
            join_lookup(df, effects, factor, how="left")
            .withColumn("log_predicted", col("log_predicted") + zeroifnull("effect"))
            .drop("effect")
        )
    return df
