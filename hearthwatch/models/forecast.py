"""Forecast each home's next-day active hours with one linear regression across all homes.

The model combines the previous day's activity with the home's historical mean, so it handles both
stable homes and homes that have been inactive for the last few days.
"""

from pyspark.ml import PipelineModel
from pyspark.ml.regression import LinearRegression
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    greatest,
    lag,
    least,
    lit,
    nullifzero,
    sqrt,
    when,
    zeroifnull,
)

from hearthwatch.models.common import ModelResult, fit_pipeline, report_metrics
from hearthwatch.storage import materialize

FEATURES = ["yesterday", "recent_mean", "own_mean", "mean_if_active"]

_RECENT_DAYS = 3


def build_daily_features(daily_activity: DataFrame) -> DataFrame:
    """Add ``FEATURES`` to each row of the daily activity table, from the home's earlier days."""
    home_window = Window.partitionBy("home").orderBy("activity_day")
    history_window = home_window.rowsBetween(Window.unboundedPreceding, -1)
    hours = col("active_hours")
    yesterday = lag(hours).over(home_window)
    feature_exprs = {
        "yesterday": yesterday,
        "recent_mean": avg(hours).over(home_window.rowsBetween(-_RECENT_DAYS, -1)),
        "own_mean": avg(hours).over(history_window),
        "mean_if_active": when(
            yesterday > 0, avg(nullifzero(hours)).over(history_window)
        ),
    }
    return daily_activity.select(
        "home",
        "activity_day",
        "active_hours",
        yesterday.isNotNull().alias("has_history"),
        *(
            zeroifnull(feature_exprs[name]).cast("double").alias(name)
            for name in FEATURES
        ),
    )


def train(features_df: DataFrame, path: str) -> PipelineModel | None:
    """Fit and save the model, using only rows with at least one day of history."""
    estimator = LinearRegression(
        labelCol="active_hours", regParam=0.01, solver="normal"
    )
    return fit_pipeline(features_df.filter("has_history"), FEATURES, estimator, path)


def predict(features_df: DataFrame, model: PipelineModel | None) -> DataFrame:
    """Add ``predicted_hours``, clipped to [0, 24]. Without a model, use the previous day's value."""
    if model is None:
        return features_df.withColumn("predicted_hours", col("yesterday"))
    clipped_hours = least(greatest("prediction", lit(0.0)), lit(24.0))
    return model.transform(features_df).select(
        *features_df.columns, clipped_hours.alias("predicted_hours")
    )


def backtest(daily_activity: DataFrame, day: Column, path: str) -> ModelResult:
    """Predict ``day`` from earlier days: ``home, activity_day, active_hours, predicted_hours``."""
    features_df = materialize(build_daily_features(daily_activity))
    train_df = features_df.filter(col("activity_day") < day)
    predictions = predict(
        features_df.filter(col("activity_day") == day), train(train_df, path)
    )

    overall_mean = train_df.agg(avg("active_hours")).first()[0]
    predictions_by_metric = {
        "rmse": col("predicted_hours"),
        "rmse_of_previous_day": col("yesterday"),
        "rmse_of_overall_mean": lit(overall_mean).cast("double"),
    }
    metrics_df = predictions.agg(
        *(
            sqrt(avg(F.pow(prediction - col("active_hours"), 2))).alias(name)
            for name, prediction in predictions_by_metric.items()
        )
    )
    result_df = predictions.select(
        "home", "activity_day", "active_hours", "predicted_hours"
    )
    return report_metrics(result_df, metrics_df.first().asDict(), path)
