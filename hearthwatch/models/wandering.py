"""Detect possible disoriented wandering by comparing walks with each person's habits.

A *walk* is a run of accepted sightings with no long gap, and a *move* is a transition between two
sensors within it. Crossings do not count as moves, because a card at a gate is often detected on
both sides. A long walk that the person often takes at that hour is a *habit*, regardless of the
number of laps. Any other long walk is flagged if it meets at least one of these conditions:

* it repeatedly traverses the same links, as in pacing or walking laps,
* it mostly uses links that the person does not usually walk, or
* it starts at an hour when the person is rarely active.
"""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_sort,
    col,
    count,
    count_distinct,
    expr,
    get,
    lit,
    percentile_approx,
    pmod,
    try_divide,
    when,
    zeroifnull,
)

from hearthwatch.operators import movement
from hearthwatch.operators.joins import join_lookup
from hearthwatch.operators.region import TRACK_KEY
from hearthwatch.sinks.tables import replace_table

WALK_KEY = [*TRACK_KEY, "walk_no"]
LONG_WALK_MOVES = 6


@dataclass(frozen=True)
class Thresholds:
    """Thresholds for the wandering indicators."""

    habit_share: float = 0.2
    repeat_share: float = 0.3
    unfamiliar_share: float = 0.5
    hour_share: float = 0.05
    walks_to_know_a_link: int = 2


@dataclass(frozen=True)
class Habits:
    """Per-card baselines: walk counts per link (``links``), typical length and hours (``people``)."""

    links: DataFrame
    people: DataFrame


def aggregate_walk_links(trace_df: DataFrame) -> DataFrame:
    """Aggregate a trace to one row per walk and link. Sightings that are not moves get a null link."""
    is_move = movement.is_within_gap() & movement.is_sensor_change() & ~col("crossed")
    link = when(is_move, array_sort(array("before.sensor_id", "sighting.sensor_id")))
    return (
        movement.number_runs(
            trace_df, movement.is_within_gap(), "walk_no", link.alias("link")
        )
        .groupBy(*WALK_KEY, "link")
        .agg(
            count("link").alias("moves"),
            F.min("read_ts").alias("started_at"),
            F.max("read_ts").alias("ended_at"),
        )
    )


def learn(walk_links: DataFrame, path: str) -> Habits:
    """Compute and save habits from :func:`aggregate_walk_links`, using medians to resist outliers."""
    traversed_links = walk_links.filter(col("moves") > 0)
    links = traversed_links.groupBy(*TRACK_KEY, "link").agg(count("*").alias("walks"))

    def count_walks_by_hour(min_moves: int) -> Column:
        counts = (
            f"count_if(hour = {hour} AND moves >= {min_moves})" for hour in range(24)
        )
        return expr(f"array({', '.join(counts)})")

    people = (
        _aggregate_walks(walk_links)
        .withColumn("hour", F.hour("started_at"))
        .groupBy("card_id")
        .agg(
            count("*").alias("all_walks"),
            percentile_approx("moves", 0.5).alias("usual_moves"),
            count_distinct(col("started_at").cast("date")).alias("days"),
            count_walks_by_hour(1).alias("walks_by_hour"),
            count_walks_by_hour(LONG_WALK_MOVES).alias("long_walks_by_hour"),
        )
    )
    return Habits(
        replace_table(links, f"{path}/links"), replace_table(people, f"{path}/people")
    )


def load(spark: SparkSession, path: str) -> Habits:
    """Load saved habits."""
    return Habits(
        spark.read.parquet(f"{path}/links"), spark.read.parquet(f"{path}/people")
    )


def assess(
    walk_links: DataFrame,
    habits: Habits,
    were_learned: bool,
    thresholds: Thresholds = Thresholds(),
) -> DataFrame:
    """Return metrics and a ``wandering`` flag for each walk with at least one move.

    Set ``were_learned`` if the habits were fitted on these same walks. Each walk's own links and
    hour are then excluded from its baseline (leave-one-out). ``habit_share`` is the number of other
    long walks around the same hour, divided by the number of days on which the person walked.
    """
    self_count = int(were_learned)
    is_unfamiliar = zeroifnull("walks") - self_count < thresholds.walks_to_know_a_link
    walks = _aggregate_walks(
        join_lookup(walk_links, habits.links, *TRACK_KEY, "link", how="left"),
        count("link").alias("links"),
        F.sum(when(is_unfamiliar, col("moves")).otherwise(0)).alias("unfamiliar_moves"),
    )
    nearby_hours = [
        pmod(F.hour("started_at") + offset, lit(24)) for offset in (-1, 0, 1)
    ]
    nearby_walk_count = (
        sum(get("walks_by_hour", hour) for hour in nearby_hours) - self_count
    )
    is_long = col("moves") >= LONG_WALK_MOVES
    long_walk_count = sum(get("long_walks_by_hour", hour) for hour in nearby_hours)
    habit_share = zeroifnull(
        (long_walk_count - self_count * is_long.cast("int")) / col("days")
    )
    has_indicator = (
        (col("repeat_share") >= thresholds.repeat_share)
        | (col("unfamiliar_share") >= thresholds.unfamiliar_share)
        | (col("hour_share") < thresholds.hour_share)
    )
    return (
        join_lookup(walks, habits.people, "card_id", how="left")
        .select(
            *WALK_KEY,
            "started_at",
            "ended_at",
            "moves",
            "usual_moves",
            (1 - col("links") / col("moves")).alias("repeat_share"),
            (col("unfamiliar_moves") / col("moves")).alias("unfamiliar_share"),
            zeroifnull(
                try_divide(nearby_walk_count, col("all_walks") - self_count)
            ).alias("hour_share"),
            habit_share.alias("habit_share"),
        )
        .withColumn(
            "wandering",
            is_long & has_indicator & (col("habit_share") < thresholds.habit_share),
        )
    )


def _aggregate_walks(walk_links: DataFrame, *extra_aggs: Column) -> DataFrame:
    return (
        walk_links.groupBy(*WALK_KEY)
        .agg(
            F.min("started_at").alias("started_at"),
            F.max("ended_at").alias("ended_at"),
            F.sum("moves").alias("moves"),
            *extra_aggs,
        )
        .filter(col("moves") > 0)
    )
