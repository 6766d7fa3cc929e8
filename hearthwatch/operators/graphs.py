"""Iterative algorithms on graphs of sensors and cards. Every step is a join and an aggregation."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    greatest,
    least,
    lit,
    posexplode,
    struct,
    when,
)

from hearthwatch.config import OUTSIDE
from hearthwatch.operators.joins import join_lookup
from hearthwatch.storage import Store, materialize, scratch_tables

_SENSOR_KEY = ["block", "sensor_id"]
_STEPS_PER_JOB = 4


def compute_hops_to_exit(
    moves: DataFrame, sensors: DataFrame, min_moves: int = 3
) -> DataFrame:
    """Compute ``block, sensor_id, hops, nearest_exit`` over edges with at least ``min_moves`` moves.

    Runs a multi-source breadth-first search backwards from the exits of all blocks, until no new
    sensors are reached. Sensors with no path to an exit have null ``hops`` and ``nearest_exit``.
    """
    edges = materialize(_links_by_target(moves.filter(col("moves") >= min_moves)))
    exits = _get_exit_sensors(sensors).withColumns(
        {"hops": lit(0), "nearest_exit": col("sensor_id")}
    )

    def expand_one_hop(visited: DataFrame) -> DataFrame:
        predecessors = join_lookup(edges, visited, *_SENSOR_KEY).withColumns(
            {"sensor_id": col("from_sensor"), "hops": col("hops") + 1}
        )
        paths = predecessors.select(*exits.columns).unionByName(exits)
        shortest = F.min(struct("hops", "nearest_exit")).alias("shortest")
        return (
            paths.groupBy(*_SENSOR_KEY).agg(shortest).select(*_SENSOR_KEY, "shortest.*")
        )

    visited, depth = exits, 0
    with scratch_tables(moves.sparkSession) as store:
        while not visited.filter(col("hops") == depth).isEmpty():
            for _ in range(_STEPS_PER_JOB):
                visited = expand_one_hop(visited)
            visited, depth = store(visited), depth + _STEPS_PER_JOB
        return materialize(
            sensors.select(*_SENSOR_KEY).distinct().join(visited, _SENSOR_KEY, "left")
        )


def compute_exit_risk(
    moves: DataFrame, sensors: DataFrame, horizon: int = 10
) -> DataFrame:
    """Compute the probability of reaching an exit from each sensor within ``horizon`` moves.

    Columns: ``block, sensor_id, risk``. Moves form a Markov chain with exits as absorbing states.
    """
    exits = _get_exit_sensors(sensors)
    absorbing_edges = exits.withColumns(
        {"from_sensor": col("sensor_id"), "move_share": lit(1.0)}
    )
    non_exit_edges = _links_by_target(moves).join(
        absorbing_edges, ["block", "from_sensor"], "left_anti"
    )
    transitions = materialize(non_exit_edges.unionByName(absorbing_edges))

    risks = exits.withColumn("risk", lit(1.0))
    for _ in range(horizon):
        risks = (
            join_lookup(transitions, risks, *_SENSOR_KEY)
            .groupBy("block", col("from_sensor").alias("sensor_id"))
            .agg(least(F.sum(col("move_share") * col("risk")), lit(1.0)).alias("risk"))
        )
    return (
        sensors.select(*_SENSOR_KEY)
        .distinct()
        .join(risks, _SENSOR_KEY, "left")
        .fillna({"risk": 0.0})
    )


def connected_components(pairs: DataFrame, store: Store = materialize) -> DataFrame:
    """Return ``node, root`` for each non-root node in the two-column edge list ``pairs``.

    A component's root is its minimum node. This is the alternating star algorithm of Kiveris et al.,
    "Connected Components in MapReduce and Beyond" (2014): long chains converge in few iterations,
    and no adjacency list is ever collected. ``store`` materializes each iteration, the last of
    which is the result.
    """
    endpoint_cols = pairs.columns
    edges = pairs.select(
        greatest(*endpoint_cols).alias("node"), least(*endpoint_cols).alias("root")
    )
    edges = store(edges.filter(col("node") != col("root")))
    while not _is_star_forest(edges):
        edges = store(_small_star(_large_star(edges)))
    return edges


def _get_exit_sensors(sensors: DataFrame) -> DataFrame:
    return sensors.filter(col("flag") == OUTSIDE).select(*_SENSOR_KEY).distinct()


def _links_by_target(moves: DataFrame) -> DataFrame:
    return moves.select(
        "block", col("to_sensor").alias("sensor_id"), "from_sensor", "move_share"
    )


def _find_min_neighbours(edges: DataFrame) -> DataFrame:
    return edges.groupBy("node").agg(F.min("root").alias("least"))


def _large_star(edges: DataFrame) -> DataFrame:
    """Connect each node's larger neighbours to the minimum of the node and its neighbours."""
    min_neighbours = _find_min_neighbours(edges).withColumnRenamed("node", "root")
    return join_lookup(edges, min_neighbours, "root", how="left").select(
        "node", coalesce("least", "root").alias("root")
    )


def _small_star(edges: DataFrame) -> DataFrame:
    """Connect each node and its smaller neighbours to its minimum neighbour."""
    child_node = when(col("root") == col("least"), col("node")).otherwise(col("root"))
    return (
        join_lookup(edges, _find_min_neighbours(edges), "node")
        .select(child_node.alias("node"), col("least").alias("root"))
        .distinct()
    )


def _is_star_forest(edges: DataFrame) -> bool:
    """Check whether the edges form a star forest, where each child node has exactly one edge."""
    endpoints = edges.select(posexplode(array("root", "node")).alias("hangs", "id"))
    degrees = endpoints.groupBy("id").agg(
        F.max("hangs").alias("hangs"), count("*").alias("edges")
    )
    return degrees.filter((col("hangs") == 1) & (col("edges") > 1)).isEmpty()
