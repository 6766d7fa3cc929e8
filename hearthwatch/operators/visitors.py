"""Approximate distinct card counts per block, using mergeable daily HyperLogLog sketches."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    array,
    col,
    concat,
    explode,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    lit,
)

from hearthwatch.operators.joins import join_lookup

# 2 ** 14 registers give a standard error below one percent, in at most 16 kB per sketch.
_LOG2_REGISTERS = 14


def build_daily_sketches(readings: DataFrame, sensors: DataFrame) -> DataFrame:
    """Build ``block, arrival_day, sketch`` over all detected cards, including unregistered ones."""
    # The sketch ignores empty strings, so add a prefix to make sure empty IDs are counted.
    prefixed_card_id = concat(lit("#"), "card_id")
    return (
        join_lookup(
            readings, sensors.select("sensor_id", "block").distinct(), "sensor_id"
        )
        .groupBy("block", col("arrival_ts").cast("date").alias("arrival_day"))
        .agg(hll_sketch_agg(prefixed_card_id, _LOG2_REGISTERS).alias("sketch"))
    )


def estimate_distinct_cards(sketches: DataFrame) -> DataFrame:
    """Return ``block, span, cards`` estimates per day and across all days (span ``all``)."""
    spans = explode(array(col("arrival_day").cast("string"), lit("all")))
    return (
        sketches.withColumn("span", spans)
        .groupBy("block", "span")
        .agg(hll_sketch_estimate(hll_union_agg("sketch")).alias("cards"))
    )
