"""Mix data sources with weights that change during training, using only DataFrame functions.

Training time runs from 0 to 1. A source's *schedule* gives its weight at evenly spaced times, with
linear interpolation in between. Its integral determines the source's share of all words, and the
integral up to a given time determines how many have been consumed by then. Each source's documents
are concatenated in a seeded random order that repeats every epoch. Inverting the cumulative weight
at a document's midpoint gives its scheduled time, and sorting by that time interleaves the sources
according to their schedules.

A source's last epoch skips the first document that would exceed its target (the ``blocker_*``
columns) and continues while the following documents fit. The remaining document that best fills
the gap (``closer_start``) ends the epoch.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_append,
    array_compact,
    array_repeat,
    coalesce,
    col,
    concat,
    element_at,
    get,
    greatest,
    least,
    lit,
    min_by,
    posexplode,
    regexp_count,
    row_number,
    sequence,
    shiftright,
    sqrt,
    struct,
    substr,
    transform,
    try_divide,
    try_mod,
    when,
    xxhash64,
    zeroifnull,
)

from hearthwatch.llm.batches import get_shuffle_partitions
from hearthwatch.operators.joins import join_lookup
from hearthwatch.storage import Store, materialize, scratch_tables

_SLICE_KEY = ("source_key", "slice")
_SLICES_PER_TASK = 4
_PRECEDING_ROWS = (Window.unboundedPreceding, -1)


def word_count(text: Column | str) -> Column:
    """Count the words separated by ASCII whitespace, returning 0 for null."""
    return zeroifnull(regexp_count(text, lit(r"[^\x20\x09-\x0D]+"))).cast("bigint")


def plan_mix(
    documents: DataFrame,
    size: Column,
    schedule: Column,
    budget: float = 1.0,
    max_epochs: float = 3.0,
    id_cols: Sequence[str] = ("doc_id",),
    seed: int = 0,
) -> DataFrame:
    """Plan the training mix for ``documents``, which must have a ``source`` column.

    Returns ``document, size, source_size, target, taken, positions`` for each input row.

    ``schedule`` is an array of weights, evaluated once per source on the columns ``source``,
    ``source_size`` and ``source_rank`` (zero-based, in code point order, nulls last). ``budget``
    times the total size is allocated to sources in proportion to their mean weight. Each ``target``
    is capped at ``max_epochs`` times the source's size, and the excess is redistributed.
    ``positions`` holds the document's scheduled times. Documents are never split, so a source can
    miss its target by up to half a document, and by far less when sizes vary.

    The order within a source depends only on ``seed``, ``id_cols`` and the size; ties are ordered
    nondeterministically. A null source is treated as a separate source, null or negative sizes and
    weights as 0, and documents of size 0 are never scheduled. Duplicate rows and rows with null ids
    are kept. ``document`` is a struct of the whole input row, which avoids column name collisions.
    Empty input returns no rows.
    """
    if budget < 0 or max_epochs <= 0:
        raise ValueError(
            "the budget cannot be negative, and max_epochs must be positive"
        )
    slice_bits = (_SLICES_PER_TASK * get_shuffle_partitions(documents)).bit_length()
    rows = documents.select(
        struct("*").alias("document"),
        coalesce(concat(lit("+"), col("source")), lit("-")).alias("source_key"),
        greatest(size.cast("bigint"), lit(0)).alias("size"),
        xxhash64(lit(seed), *id_cols).alias("draw"),
    )
    rows = rows.withColumn("draw", xxhash64("draw", "size"))
    rows = rows.withColumn("slice", shiftright("draw", 64 - slice_bits))

    with scratch_tables(documents.sparkSession) as store:
        doc_sizes = store(rows.drop("document"))
        slice_sizes = doc_sizes.groupBy(*_SLICE_KEY).agg(
            F.sum("size").alias("slice_size")
        )
        sources = _allocate_budget(
            _build_source_schedules(slice_sizes, schedule), budget, max_epochs
        )
        slices = store(_add_slice_offsets(slice_sizes).join(sources, "source_key"))
        cutoffs = _compute_last_epoch_cutoffs(
            _add_epoch_offsets(doc_sizes, slices), store
        )
        slices = materialize(slices.join(cutoffs, "source_key", "left"))
    return (
        _add_epoch_offsets(rows, slices)
        .withColumn("positions", _compute_scheduled_times())
        .withColumn("taken", col("size") * F.size("positions"))
        .select("document", "size", "source_size", "target", "taken", "positions")
    )


def build_training_order(plan: DataFrame) -> DataFrame:
    """Explode the plan into ``position, epoch, document`` rows, globally sorted by position."""
    exploded = plan.select(
        "document", posexplode("positions").alias("epoch", "position")
    )
    return exploded.orderBy("position", "document.source").select(
        "position", "epoch", "document"
    )


def _add_slice_offsets(slices: DataFrame) -> DataFrame:
    """Compute each slice's offset, ``carried``: the total size of its source's preceding slices."""
    window = (
        Window.partitionBy("source_key").orderBy("slice").rowsBetween(*_PRECEDING_ROWS)
    )
    return slices.select(
        *_SLICE_KEY, zeroifnull(F.sum("slice_size").over(window)).alias("carried")
    )


def _add_epoch_offsets(rows: DataFrame, slices: DataFrame) -> DataFrame:
    """Add each row's ``start`` offset within an epoch.

    The running sum is partitioned by slice so that no task has to process an entire source.
    """
    window = (
        Window.partitionBy(*_SLICE_KEY).orderBy("draw").rowsBetween(*_PRECEDING_ROWS)
    )
    start = col("carried") + zeroifnull(F.sum("size").over(window))
    return rows.join(slices, list(_SLICE_KEY), "left").withColumn("start", start)


def _compute_last_epoch_cutoffs(doc_offsets: DataFrame, store: Store) -> DataFrame:
    """Compute the last epoch's ``blocker_start, blocker_size, gap_start, closer_start`` by source."""
    start, size = col("start"), col("size")
    exceeds_target = (size > 0) & (start + size > col("rest"))
    overflow = store(
        doc_offsets.filter(exceeds_target).select("source_key", "start", "size", "rest")
    )
    first_overflow = overflow.groupBy("source_key").agg(
        F.min(start).alias("blocker_start"), min_by(size, start).alias("blocker_size")
    )
    overflow = join_lookup(overflow, first_overflow, "source_key")
    gap_start = F.min(start) + F.sum(when(_fits_after_skip(), size).otherwise(0))
    gaps = overflow.groupBy("source_key").agg(gap_start.alias("gap_start"))
    gap = col("rest") - col("gap_start")
    fit_error = when(
        ~_fits_after_skip() & (size < 2 * gap), struct(F.abs(size - gap), start)
    )
    return (
        join_lookup(overflow, gaps, "source_key")
        .groupBy(*first_overflow.columns, "gap_start")
        .agg(min_by(start, fit_error).alias("closer_start"))
    )


def _fits_after_skip() -> Column:
    """Check whether a later document fits in the last epoch once the first overflow is skipped."""
    end = col("start") + col("size") - col("blocker_size")
    return (col("start") > col("blocker_start")) & (end <= col("rest"))


def _build_source_schedules(slices: DataFrame, schedule: Column) -> DataFrame:
    """Build each source's ``weights`` (at least two) and the cumulative ``areas`` under them."""
    weights = col("weights")
    clamped_weights = transform(
        schedule.cast("array<double>"), lambda x: greatest(x, lit(0.0))
    )
    constant_weights = array_repeat(coalesce(get(weights, 0), lit(0.0)), 2)
    num_segments = F.size(weights) - 1
    areas = aggregate(
        sequence(lit(1), num_segments),
        array(lit(0.0)),
        lambda acc, knot: array_append(
            acc,
            acc[knot - 1] + (weights[knot - 1] + weights[knot]) / (2 * num_segments),
        ),
    )
    key = col("source_key")
    return (
        slices.groupBy("source_key")
        .agg(F.sum("slice_size").alias("source_size"))
        .withColumn("source", when(key != "-", substr(key, lit(2))))
        .withColumn("source_rank", row_number().over(Window.orderBy(key)) - 1)
        .withColumn("weights", clamped_weights)
        .withColumn(
            "weights", when(F.size(weights) > 1, weights).otherwise(constant_weights)
        )
        .withColumn("areas", areas)
        .withColumn("weight", element_at("areas", -1))
    )


def _allocate_budget(sources: DataFrame, budget: float, max_epochs: float) -> DataFrame:
    """Allocate the budget by weight, subject to per-source caps, using closed-form water-filling.

    Sources reach their caps in ascending order of cap / weight. Capping any prefix of that order
    and distributing the remainder gives a lower bound on the words per unit of weight, and the
    correct prefix gives the exact rate. Each ``target`` is split into ``full_epochs`` and a
    remainder of ``rest`` words.
    """
    cap = col("source_size") * max_epochs
    weight = col("weight")
    global_window = Window.partitionBy()
    cap_window = Window.orderBy(try_divide(cap, weight).asc_nulls_last(), "source_key")
    capped_size = zeroifnull(F.sum(cap).over(cap_window.rowsBetween(*_PRECEDING_ROWS)))
    uncapped_weight = F.sum(weight).over(global_window) - zeroifnull(
        F.sum(weight).over(cap_window.rowsBetween(*_PRECEDING_ROWS))
    )
    rate = try_divide(
        F.sum("source_size").over(global_window) * budget - capped_size, uncapped_weight
    )
    target = least(cap, zeroifnull(F.max("rate").over(global_window)) * weight)
    full_epochs = try_divide(col("target") - col("rest"), "source_size")
    return (
        sources.withColumn("rate", when(weight > 0, rate))
        .withColumn("target", target.cast("double"))
        .select("source_key", "source_size", "weights", "areas", "weight", "target")
        .withColumn("rest", try_mod("target", "source_size"))
        .withColumn("full_epochs", F.round(full_epochs).cast("int"))
    )


def _compute_scheduled_times() -> Column:
    """Compute a document's scheduled time in each full epoch, and in the last one if selected."""
    start, size = col("start"), col("size")
    last_start = (
        when(start + size <= col("rest"), start)
        .when(_fits_after_skip(), start - col("blocker_size"))
        .when(start == col("closer_start"), col("gap_start"))
    )
    starts = array_compact(array_append(array_repeat(start, "full_epochs"), last_start))

    def to_cumulative_weight(start: Column, epoch: Column) -> Column:
        midpoint = epoch * col("source_size") + start + size / 2
        return midpoint / col("target") * col("weight")

    times = transform(
        transform(starts, to_cumulative_weight), _invert_cumulative_weight
    )
    return when(size > 0, times).otherwise(array())


def _invert_cumulative_weight(area: Column) -> Column:
    """Return the time at which the schedule's integral reaches ``area``, which must be positive."""
    weights, areas = col("weights"), col("areas")
    num_segments = F.size(weights) - 1
    segment = least(F.size(F.filter(areas, lambda x: x < area)), num_segments) - 1
    residual = (area - areas[segment]) * num_segments
    intercept = weights[segment]
    slope = weights[segment + 1] - weights[segment]
    # Solve intercept * x + slope * x**2 / 2 = residual in a form that also holds for zero slope.
    root = (
        2
        * residual
        / (intercept + sqrt(greatest(intercept**2 + 2 * slope * residual, lit(0.0))))
    )
    return least((segment + root) / num_segments, lit(1.0))
