"""Shared helpers for model training, pipeline persistence and metrics reporting."""

import logging
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.ml import Estimator, Pipeline, PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.evaluation import BinaryClassificationEvaluator
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, count, explode, lit, when

from hearthwatch.sinks.tables import write_table

# Assumed label error rate. Keeps predicted risk away from 0 and 1 even with single-class labels.
_LABEL_SMOOTHING = 0.005

_log = logging.getLogger("hearthwatch")


@dataclass(frozen=True)
class ModelResult:
    """A model's output rows and evaluation metrics. A metric is None if it has no applicable rows."""

    rows: DataFrame
    quality: dict[str, float | None]


def fit_pipeline(
    train_df: DataFrame, feature_cols: Sequence[str], estimator: Estimator, path: str
) -> PipelineModel | None:
    """Fit, save and reload a pipeline. Return None if the training set is empty."""
    if train_df.isEmpty():
        return None
    assembler = VectorAssembler(inputCols=list(feature_cols), outputCol="features")
    model = Pipeline(stages=[assembler, estimator]).fit(train_df)
    model.write().overwrite().save(f"{path}/pipeline")
    return load_pipeline(path)


def load_pipeline(path: str) -> PipelineModel:
    """Load the pipeline saved under a model's path."""
    return PipelineModel.load(f"{path}/pipeline")


def fit_risk_model(
    features_df: DataFrame, feature_cols: Sequence[str], label_col: str, path: str
) -> PipelineModel | None:
    """Fit and save a logistic regression on the rows where ``label_col`` is 0 or 1."""
    is_observed_label = col("label") == col(label_col)
    train_df = (
        features_df.filter(col(label_col).isin(0, 1))
        .withColumn("label", explode(lit([0, 1])))
        .withColumn(
            "weight",
            when(is_observed_label, 1 - _LABEL_SMOOTHING).otherwise(_LABEL_SMOOTHING),
        )
    )
    estimator = LogisticRegression(weightCol="weight", regParam=0.005, tol=1e-4)
    return fit_pipeline(train_df, feature_cols, estimator, path)


def predict_risk(features_df: DataFrame, model: PipelineModel | None) -> DataFrame:
    """Add ``risk`` using a model from :func:`fit_risk_model`. Default to 0.5 without a model."""
    if model is None:
        return features_df.withColumn("risk", lit(0.5))
    risk = vector_to_array(col("probability"))[1]
    return model.transform(features_df).select(*features_df.columns, risk.alias("risk"))


def evaluate_risk_model(
    predictions: DataFrame, label_col: str
) -> dict[str, float | None]:
    """Compute evaluation metrics for ``risk`` on the rows where ``label_col`` is 0 or 1."""
    labelled_df = predictions.filter(col(label_col).isin(0, 1))
    metrics_df = labelled_df.agg(
        count("*").alias("labelled"),
        avg(label_col).alias("positive_share"),
        avg(F.pow(col("risk") - col(label_col), 2)).alias("brier_score"),
    )
    metrics = metrics_df.first().asDict()
    evaluator = BinaryClassificationEvaluator(
        rawPredictionCol="risk", labelCol=label_col
    )
    has_both_labels = metrics["positive_share"] not in (None, 0, 1)
    return metrics | {
        "area_under_roc": evaluator.evaluate(labelled_df) if has_both_labels else None
    }


def report_metrics(
    result_df: DataFrame, metrics: dict[str, float | None], path: str
) -> ModelResult:
    """Log a model's metrics and save them as JSON alongside the model."""
    _log.info("quality of %s: %s", path, metrics)
    metric_cols = [
        lit(value).cast("double").alias(name) for name, value in metrics.items()
    ]
    metrics_df = result_df.sparkSession.range(1, numPartitions=1).select(*metric_cols)
    write_table(metrics_df, f"{path}/quality", file_format="json")
    return ModelResult(result_df, metrics)
