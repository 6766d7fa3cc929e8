"""Plans that train a model on the archive, save it to scratch space and run inference."""

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from hearthwatch.jobs import learning
from hearthwatch.sources.tables import Tables
from hearthwatch.storage import new_scratch_path


def home_routine_clusters(spark: SparkSession, folder: str) -> DataFrame:
    """Cluster homes into four typical daily routines."""
    return _run_model_job(learning.learn_routines, Tables(spark, folder))


def absence_triage_model(spark: SparkSession, folder: str) -> DataFrame:
    """Predict the probability that help was needed for each visit in the last four days."""
    tables = Tables(spark, folder)
    return _run_model_job(
        learning.learn_triage, tables, checks=tables.read("welfare_checks")
    )


def home_activity_forecast(spark: SparkSession, folder: str) -> DataFrame:
    """Return each home's predicted and actual active hours on the archive's last day."""
    return _run_model_job(learning.learn_activity, Tables(spark, folder))


def outing_duration_model(spark: SparkSession, folder: str) -> DataFrame:
    """Return the predicted and actual duration of each outing in the last four days."""
    return _run_model_job(learning.learn_outing_durations, Tables(spark, folder))


def wandering_detection(spark: SparkSession, folder: str) -> DataFrame:
    """Score each walk by an older person against their other walks and flag wandering."""
    return _run_model_job(learning.learn_walks, Tables(spark, folder))


def walk_risk_model(spark: SparkSession, folder: str) -> DataFrame:
    """Train on carers' reviews and predict wandering probability per walk in the last four days."""
    tables = Tables(spark, folder)
    walks_path = tables.path("walk_messages")
    reviews = tables.read("walk_reviews")
    return learning.learn_walk_risk(
        spark, walks_path, tables.lists, reviews, new_scratch_path(spark)
    )


def _run_model_job(
    job: Callable[..., DataFrame], tables: Tables, **inputs: DataFrame
) -> DataFrame:
    model_path = new_scratch_path(tables.spark)
    return job(
        tables.spark, tables.archive.path, tables.lists, model=model_path, **inputs
    )
