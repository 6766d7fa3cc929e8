"""Streaming region rules over sightings. Results match ``operators.region``.

A *burst* is a group of sightings of one track that arrive close together and share the same second
on the sensor's clock. They are accepted or dropped together, so Spark sorts bursts in parallel
and emits only the sightings where the flag changes.
"""

from dataclasses import replace

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    col,
    collect_set,
    concat,
    get,
    lit,
    posexplode,
    sort_array,
    when,
)

from hearthwatch.config import INSIDE, OUTSIDE
from hearthwatch.functions.clock import (
    MICROS_PER_SECOND,
    epoch_micros,
    epoch_seconds,
    floor_to,
    from_epoch_seconds,
)
from hearthwatch.operators import movement, region
from hearthwatch.operators.region import TRACK_KEY
from hearthwatch.streaming import track_rules
from hearthwatch.streaming.consumer import arrival_window, window_start_second
from hearthwatch.streaming.state import StateSettings, apply_stateful_rule

POSITION_SCHEMA = (
    "card_id string, block string, read_second bigint, flag int, sensor_id string"
)

_SHORT_BURST_MICROS = 10_000


def warm_state(sightings: DataFrame) -> DataFrame:
    """Return each track's latest position in the archived sightings, in ``POSITION_SCHEMA``."""
    read_second = epoch_seconds("sighting.read_ts").alias("read_second")
    positions = movement.get_latest_positions(sightings)
    return positions.select(
        *TRACK_KEY, read_second, "sighting.flag", "sighting.sensor_id"
    )


def detect_alarms(
    sightings: DataFrame, positions: DataFrame, interval: int, settings: StateSettings
) -> DataFrame:
    """Return net crossings per batch as ``card_id, block, batch, read_ts, sensor_id, mode``.

    ``positions`` is a stream with the initial position of each track.
    """
    # Only the first crossing within a given second can raise an alarm.
    rows = _union_initial_positions(
        positions,
        _extract_flag_changes(sightings, interval, col("two_sided")).drop("sightings"),
    )
    return _format_crossings(
        apply_stateful_rule(rows, interval, track_rules.NetCrossingRule(), settings)
    )


def trace(
    sightings: DataFrame, positions: DataFrame, interval: int, settings: StateSettings
) -> DataFrame:
    """Return the columns of :func:`detect_alarms` for every row the rule evaluates.

    The ``accepted``, ``crossed`` and ``alarmed`` flags show which stages a row passed.
    ``sightings`` is the number of sightings in that second that the row represents.
    """
    rows = _union_initial_positions(
        positions, _extract_flag_changes(sightings, interval, lit(False))
    )
    return _format_crossings(
        apply_stateful_rule(rows, interval, track_rules.CrossingTrace(), settings)
    )


def detect_crossings_with_ttl(
    sightings: DataFrame, interval: int, ttl: int, settings: StateSettings
) -> DataFrame:
    """Return all crossings with ``batch_start``. Tracks idle for over ``ttl`` seconds are reset."""
    rows = _extract_flag_changes(sightings, interval, lit(False)).drop("sightings")
    crossings = apply_stateful_rule(
        rows, interval, track_rules.ExpiringCrossings(ttl), settings
    )
    return _format_crossings(crossings).select(
        *TRACK_KEY,
        from_epoch_seconds("batch").alias("batch_start"),
        "read_ts",
        "sensor_id",
        "mode",
    )


def detect_overdue_returns(
    sightings: DataFrame, interval: int, timeout: int, settings: StateSettings
) -> DataFrame:
    """Return ``card_id, block, seq, left_at, sensor_id, due_at`` for Leaves with no timely Enter."""
    rows = _extract_flag_changes(sightings, interval, lit(False)).drop("sightings")
    rows = rows.withColumns({"seq": lit(0).cast("bigint"), "waiting": lit(False)})
    # A timeout fires just before its deadline, but a bounded topic must reach the deadline itself.
    settings = replace(settings, end_micros=settings.end_micros - 1)
    return apply_stateful_rule(
        rows, interval, track_rules.OverdueReturns(timeout), settings
    ).select(
        *TRACK_KEY,
        "seq",
        from_epoch_seconds("read_second").alias("left_at"),
        "sensor_id",
        from_epoch_seconds(col("batch") + timeout).alias("due_at"),
    )


def _extract_flag_changes(
    sightings: DataFrame, interval: int, can_summarize: Column
) -> DataFrame:
    """Return each burst's first sighting and the sightings where the flag changes.

    Where ``can_summarize`` is true, a burst of any size stores at most three sightings in state:
    the first on each side and the last overall. Other bursts are stored in full, so they are split
    every 10 ms.
    """
    rank = region.sighting_rank()
    flag = col("flag")
    buffered = col("held")
    summary = [
        *(F.min(when(flag == side, rank)) for side in (INSIDE, OUTSIDE)),
        F.max(rank),
    ]
    retained = concat(
        array_compact(array(*summary)), collect_set(when(~can_summarize, rank))
    )
    burst_micros = when(can_summarize, MICROS_PER_SECOND).otherwise(_SHORT_BURST_MICROS)

    def is_flag_change(sighting: Column, index: Column) -> Column:
        return ~sighting["flag"].eqNullSafe(get(buffered, index - 1)["flag"])

    burst_key = [*TRACK_KEY, "read_second", "burst"]
    return (
        sightings.withColumn("read_second", epoch_seconds("read_ts"))
        .withColumn("burst", floor_to(epoch_micros("arrival_ts"), burst_micros))
        .groupBy(arrival_window(interval), *burst_key)
        .agg(sort_array(retained).alias("held"), F.sum("copies").alias("sightings"))
        .select(
            "*", posexplode(F.filter(buffered, is_flag_change)).alias("place", "turn")
        )
        .select(
            *burst_key,
            window_start_second().alias("batch"),
            "place",
            "turn.flag",
            "turn.sensor_id",
            when(col("place") == 0, col("sightings")).otherwise(0).alias("sightings"),
        )
    )


def _union_initial_positions(
    positions: DataFrame, flag_changes: DataFrame
) -> DataFrame:
    return flag_changes.unionByName(positions, allowMissingColumns=True).fillna(0)


def _format_crossings(rows: DataFrame) -> DataFrame:
    return rows.withColumns(
        {
            "read_ts": from_epoch_seconds("read_second"),
            "mode": region.crossing_mode(col("flag")),
        }
    ).drop("read_second", "flag")
