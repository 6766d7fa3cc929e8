"""Running aggregates in key order that stay parallel when one key holds much of the data.

A window partitioned by key alone sends all rows of a hot key to one task. Here each key's rows are
cut into consecutive *slices*, such as ten minutes of arrival time. One window runs inside each
slice. A second one runs over a single summary row per slice and carries the result across slices.

``lag``, ``lead``, ``row_number`` and as-of joins are all such aggregates: the greatest or least
struct whose leading fields are the order, or a sum of ones.

Copies of a row all fall into one slice, so callers reduce them to one row with a count first.
"""

from collections.abc import Callable, Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc,
    col,
    desc,
    explode,
    greatest,
    least,
    struct,
    zeroifnull,
)

from hearthwatch.config import MINUTE
from hearthwatch.functions.clock import period_start, inclusive_sequence
from hearthwatch.storage import materialize

SLICE = "slice"
SLICE_SECONDS = 10 * MINUTE

_COPIES_PER_CHUNK = 4096


class RunningAggregate(NamedTuple):
    """What to aggregate, how, and how to combine the results of two stretches of rows."""

    value: Column
    aggregate: Callable[[Column], Column]
    combine: Callable[[Column, Column], Column]


def running_max(value: Column) -> RunningAggregate:
    """The greatest non-null value; null if there is none."""
    return RunningAggregate(value, F.max, greatest)


def running_min(value: Column) -> RunningAggregate:
    """The least non-null value; null if there is none."""
    return RunningAggregate(value, F.min, least)


def total(value: Column) -> RunningAggregate:
    """The sum of the values; zero if there are none."""
    return RunningAggregate(
        value, F.sum, lambda left, right: zeroifnull(left) + zeroifnull(right)
    )


def with_preceding_aggregates(
    rows: DataFrame,
    keys: Sequence[str],
    order: Sequence[Column | str],
    **running: RunningAggregate
) -> DataFrame:
    """Add a column for each aggregate, taken over the key's rows before the current one.

    ``rows`` needs a column ``slice``. Rows are ordered by it, then by ``order``. Neither the keys
    nor the slice may be null.

    The input feeds both windows, so a costly one should be materialized or :func:`shuffled_once`.
    """
    return _add_running_aggregates(rows, keys, order, running, asc)


def with_following_aggregates(
    rows: DataFrame,
    keys: Sequence[str],
    order: Sequence[Column | str],
    **running: RunningAggregate
) -> DataFrame:
    """Like :func:`with_earlier`, over the key's rows after the current one."""
    return _add_running_aggregates(rows, keys, order, running, desc)


def repartition_by_slice(rows: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Partition rows by slice. Both windows then share the shuffle, if they use every column."""
    cell = [*keys, SLICE]
    # The join would infer these filters for one of its sides only, which then share nothing.
    for name in cell:
        rows = rows.filter(col(name).isNotNull())
    return rows.repartition(*cell)


def greatest_until(
    probes: DataFrame, facts: DataFrame, key: str, time: str
) -> DataFrame:
    """As-of join: add the greatest ``fact`` of the key at or before each probe's time.

    ``facts`` has the key, the time and ``fact``. No probe is paired with all facts of its key.
    """
    return _as_of_join(probes, facts, key, time, running_max(col("fact")), asc)


def least_from(probes: DataFrame, facts: DataFrame, key: str, time: str) -> DataFrame:
    """Like :func:`greatest_until`, with the least ``fact`` at or after each probe's time."""
    return _as_of_join(probes, facts, key, time, running_min(col("fact")), desc)


def repeated(rows: DataFrame, copies: str) -> DataFrame:
    """Undo a count: give each row ``copies`` times, with ``copy_no`` from 1.

    A large count is cut into pieces, which different tasks write out.
    """
    piece_end = least(col("piece") + _COPIES_PER_CHUNK - 1, col(copies))
    return (
        rows.withColumn(
            "piece", explode(inclusive_sequence(1, copies, _COPIES_PER_CHUNK))
        )
        .hint("rebalance")
        .withColumn("copy_no", explode(inclusive_sequence("piece", piece_end)))
        .drop("piece")
    )


def _as_of_join(
    probes: DataFrame,
    facts: DataFrame,
    key: str,
    time: str,
    choice: RunningAggregate,
    direction: Callable[[Column | str], Column],
) -> DataFrame:
    usable = facts.select(key, time, "fact").dropna()
    best = usable.groupBy(key, time).agg(choice.aggregate(choice.value).alias("fact"))
    rows = materialize(probes.unionByName(best, allowMissingColumns=True))
    is_probe = col("fact").isNull()
    facts_first = is_probe if direction is asc else ~is_probe
    is_answerable = col(key).isNotNull() & col(time).isNotNull()
    sliced = rows.filter(is_answerable).withColumn(
        SLICE, period_start(time, SLICE_SECONDS)
    )
    answered = _add_running_aggregates(
        sliced, [key], [time, facts_first], {"found": choice}, direction
    )
    return (
        answered.filter(is_probe)
        .select(*probes.columns, col("found").alias("fact"))
        .unionByName(rows.filter(~is_answerable))
    )


def _add_running_aggregates(
    rows: DataFrame,
    keys: Sequence[str],
    order: Sequence[Column | str],
    running: dict[str, RunningAggregate],
    direction: Callable[[Column | str], Column],
) -> DataFrame:
    cell = [*keys, SLICE]
    passed = (Window.unboundedPreceding, -1)
    across = Window.partitionBy(*keys).orderBy(direction(SLICE)).rowsBetween(*passed)
    within = (
        Window.partitionBy(*cell).orderBy(*map(direction, order)).rowsBetween(*passed)
    )

    summaries = rows.groupBy(*cell).agg(
        *(each.aggregate(each.value).alias(name) for name, each in running.items())
    )
    carried = struct(
        *(
            each.aggregate(col(name)).over(across).alias(name)
            for name, each in running.items()
        )
    )
    results = [
        each.combine(
            col("carried")[name], each.aggregate(each.value).over(within)
        ).alias(name)
        for name, each in running.items()
    ]
    with_carried = rows.join(
        summaries.select(*cell, carried.alias("carried")), cell, "left"
    )
    return with_carried.select(*rows.columns, *results)
