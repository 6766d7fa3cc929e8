"""Cluster homes into four daily routines with k-means on their share of activity per UTC hour.

Clusters are initialized by grouping homes by their busiest quarter of the day, not at random. The
result is therefore deterministic and never worse than that baseline. Cluster numbers also tend to
be stable across retraining, which matters once quiet hours are attached to them. ``pyspark.ml``
does not accept initial centroids, so Lloyd's algorithm is implemented here with aggregations.
"""

import json

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_max,
    array_min,
    array_position,
    col,
    collect_list,
    count,
    count_if,
    expr,
    from_json,
    lit,
    map_from_entries,
    pmod,
    posexplode,
    sequence,
    struct,
    transform,
    try_element_at,
    zeroifnull,
    zip_with,
)

from hearthwatch.config import DAY, HOUR
from hearthwatch.sinks.tables import replace_table

NUM_CLUSTERS = 4

Centroids = list[list[float]]

_HOURS_PER_DAY = DAY // HOUR
_HOURS_PER_QUARTER = _HOURS_PER_DAY // NUM_CLUSTERS


def build_hourly_profiles(activity_ticks: DataFrame) -> DataFrame:
    """Return ``home, ticks, profile``: each home's distinct tick count and 24 hourly shares."""
    hour = (pmod("tick", lit(DAY)) / HOUR).cast("int").alias("hour")
    shares = transform(
        sequence(lit(0), lit(_HOURS_PER_DAY - 1)),
        lambda hour_of_day: zeroifnull(try_element_at("by_hour", hour_of_day))
        / col("ticks"),
    )
    return (
        activity_ticks.distinct()
        .groupBy("home", hour)
        .count()
        .groupBy("home")
        .agg(
            F.sum("count").alias("ticks"),
            map_from_entries(collect_list(struct("hour", "count"))).alias("by_hour"),
        )
        .select("home", "ticks", shares.alias("profile"))
    )


def learn(profiles: DataFrame, min_stable_share: float = 0.99) -> Centroids:
    """Update the centroids until at least ``min_stable_share`` of homes keep their cluster.

    ``profiles`` comes from :func:`build_hourly_profiles`. It is scanned once per iteration, so it
    should be materialized. Convergence is guaranteed because every iteration that reassigns a home
    lowers the sum of squared distances.
    """
    quarter_shares = array(
        *(
            _array_sum(
                F.slice("profile", 1 + quarter * _HOURS_PER_QUARTER, _HOURS_PER_QUARTER)
            )
            for quarter in range(NUM_CLUSTERS)
        )
    )
    quarter_ticks = transform(
        quarter_shares, lambda share: F.round(share * col("ticks"))
    )
    busiest_quarter = array_position(quarter_ticks, array_max(quarter_ticks))
    centroids = _fill_missing_centroids(
        profiles, _update_centroids(profiles, busiest_quarter, busiest_quarter)[0]
    )

    prev_centroids = None
    while True:
        prev_cluster = (
            lit(-1) if prev_centroids is None else _nearest_centroid(prev_centroids)
        )
        new_centroids, stable_share = _update_centroids(
            profiles, _nearest_centroid(centroids), prev_cluster
        )
        if prev_centroids is not None and stable_share >= min(min_stable_share, 1):
            return prev_centroids
        prev_centroids = centroids
        centroids = new_centroids


def save(spark: SparkSession, centroids: Centroids, path: str) -> None:
    """Save the centroids as a ``cluster_no, profile`` table."""
    centroid_cols = posexplode(_centroids_literal(centroids)).alias(
        "cluster_no", "profile"
    )
    replace_table(spark.range(1, numPartitions=1).select(centroid_cols), path)


def load(spark: SparkSession, path: str) -> Centroids:
    """Load saved centroids."""
    return [
        row.profile
        for row in spark.read.parquet(path).orderBy("cluster_no").take(NUM_CLUSTERS)
    ]


def assign(profiles: DataFrame, centroids: Centroids) -> DataFrame:
    """Assign homes, including unseen ones, to the nearest centroid: ``home, ticks, cluster_no``."""
    return profiles.select(
        "home", "ticks", _nearest_centroid(centroids).alias("cluster_no")
    )


def _centroids_literal(centroids: Centroids) -> Column:
    return from_json(lit(json.dumps(centroids)), "array<array<double>>")


def _array_sum(values: Column) -> Column:
    return aggregate(values, lit(0.0), lambda acc, value: acc + value)


def _squared_distances(centroids: Centroids) -> Column:
    def squared_distance(centroid: Column) -> Column:
        return _array_sum(
            zip_with("profile", centroid, lambda share, mean: F.pow(share - mean, 2))
        )

    return transform(_centroids_literal(centroids), squared_distance)


def _nearest_centroid(centroids: Centroids) -> Column:
    distances = _squared_distances(centroids)
    return (array_position(distances, array_min(distances)) - 1).cast("int")


def _update_centroids(
    profiles: DataFrame, cluster: Column, prev_cluster: Column
) -> tuple[Centroids, float]:
    """Return the mean profile of each non-empty cluster and the share of homes not reassigned."""
    means = expr(
        f"array({', '.join(f'avg(profile[{hour}])' for hour in range(_HOURS_PER_DAY))})"
    )
    clusters = (
        profiles.withColumns({"cluster": cluster, "old_cluster": prev_cluster})
        .groupBy("cluster")
        .agg(
            means.alias("centre"),
            count("*").alias("homes"),
            count_if(col("cluster") == col("old_cluster")).alias("stayed"),
        )
        .orderBy("cluster")
        .take(NUM_CLUSTERS)
    )
    stable_count = sum(row.stayed for row in clusters)
    total_count = sum(row.homes for row in clusters)
    return [row.centre for row in clusters], (
        stable_count / total_count if total_count else 1
    )


def _fill_missing_centroids(profiles: DataFrame, centroids: Centroids) -> Centroids:
    """Seed each empty cluster with the profile farthest from its nearest centroid."""
    while 0 < len(centroids) < NUM_CLUSTERS:
        min_squared_distance = array_min(_squared_distances(centroids))
        farthest = (
            profiles.filter(min_squared_distance > 1e-12)
            .orderBy(min_squared_distance.desc(), "home")
            .first()
        )
        if farthest is None:
            break
        centroids = [*centroids, farthest.profile]
    return centroids
