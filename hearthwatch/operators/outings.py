"""Reports on crossings: outing durations, night-time and unescorted Leaves, and flapping."""

from pyspark.sql import DataFrame, GroupedData
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    count_distinct,
    explode,
    hour,
    max_by,
    min_by,
    struct,
    when,
)

from hearthwatch.config import (
    ENTER,
    HOUR,
    LEAVE,
    LOCAL_UTC_OFFSET,
    MINUTE,
    OTHER_PERSON,
)
from hearthwatch.functions.clock import period_start, add_seconds, seconds_between
from hearthwatch.operators import ordered, registry
from hearthwatch.operators.joins import join_lookup
from hearthwatch.operators.region import TRACK_KEY, TRACK_ORDER, add_sequence_numbers

BURST_GAP_SECONDS = 30


def build_outings(crossings: DataFrame) -> DataFrame:
    """Pair each Leave with the next Enter on the same track.

    Columns: ``card_id, block, seq, left_at, left_by, returned_at, returned_by, away_seconds``. The
    last three are null while the person is still out.
    """
    enter_event = when(col("mode") == ENTER, struct("place", "read_ts", "sensor_id"))
    return (
        ordered.with_following_aggregates(
            add_sequence_numbers(crossings),
            TRACK_KEY,
            TRACK_ORDER,
            back=ordered.running_min(enter_event),
        )
        .filter(col("mode") == LEAVE)
        .select(
            *TRACK_KEY,
            "seq",
            col("read_ts").alias("left_at"),
            col("sensor_id").alias("left_by"),
            col("back.read_ts").alias("returned_at"),
            col("back.sensor_id").alias("returned_by"),
            seconds_between("read_ts", "back.read_ts").alias("away_seconds"),
        )
    )


def summarize_night_leaves(
    crossings: DataFrame,
    night_start_hour: int = 22,
    night_hours: int = 8,
    utc_offset: int = LOCAL_UTC_OFFSET,
) -> DataFrame:
    """Aggregate night-time Leaves per card and night.

    Columns: ``card_id, night, leaves, blocks, first_left_at, last_left_at``. ``night`` is the local
    date on which the night starts. Both timestamps remain in UTC.
    """
    shifted_ts = add_seconds("read_ts", utc_offset - night_start_hour * HOUR)
    return (
        crossings.filter((col("mode") == LEAVE) & (hour(shifted_ts) < night_hours))
        .groupBy("card_id", shifted_ts.cast("date").alias("night"))
        .agg(
            count("*").alias("leaves"),
            count_distinct("block").alias("blocks"),
            F.min("read_ts").alias("first_left_at"),
            F.max("read_ts").alias("last_left_at"),
        )
    )


def find_unescorted_leaves(
    crossings: DataFrame, readings: DataFrame, cards: DataFrame, tolerance: int = MINUTE
) -> DataFrame:
    """Return Leaves with no other person's card read at that sensor within ``tolerance`` seconds.

    Escort readings are pre-aggregated to one row per sensor and second, which bounds the join
    fan-out at any sensor. The min and max card IDs are enough to tell whether anyone other than
    the person leaving was present.
    """
    time_bucket = period_start("read_ts", tolerance)
    escorts = (
        join_lookup(
            readings, registry.get_cards_with_flag(cards, OTHER_PERSON), "card_id"
        )
        .groupBy("sensor_id", "read_ts")
        .agg(
            F.min("card_id").alias("least_card"),
            F.max("card_id").alias("greatest_card"),
        )
        .withColumn(
            "period",
            explode(
                array(time_bucket - tolerance, time_bucket, time_bucket + tolerance)
            ),
        )
        .alias("escort")
    )
    leaves = (
        add_sequence_numbers(crossings)
        .filter(col("mode") == LEAVE)
        .withColumn("period", time_bucket)
    )
    join_conditions = [
        col("leave.sensor_id") == col("escort.sensor_id"),
        col("leave.period") == col("escort.period"),
        F.abs(seconds_between("leave.read_ts", "escort.read_ts")) <= tolerance,
        (col("card_id") != col("least_card"))
        | (col("card_id") != col("greatest_card")),
    ]
    return (
        leaves.alias("leave")
        .join(escorts, join_conditions, "left_anti")
        .select(*TRACK_KEY, "seq", "read_ts", "sensor_id")
    )


def detect_flapping(
    crossings: DataFrame, max_gap: int = BURST_GAP_SECONDS, min_crossings: int = 3
) -> DataFrame:
    """Find bursts of crossings, each at most ``max_gap`` seconds after the previous crossing.

    Columns: ``card_id, block, first_seq, first_ts, last_ts, transitions, sensors, final_mode``.
    """
    return (
        _group_by_burst(crossings, max_gap)
        .agg(
            F.min("read_ts").alias("first_ts"),
            F.max("read_ts").alias("last_ts"),
            count("*").alias("transitions"),
            count_distinct("sensor_id").alias("sensors"),
            max_by("mode", "seq").alias("final_mode"),
        )
        .filter(col("transitions") >= min_crossings)
    )


def debounce_crossings(
    crossings: DataFrame, max_gap: int = BURST_GAP_SECONDS
) -> DataFrame:
    """Return one crossing for each burst that starts and ends in the same direction.

    A burst with no net change of side is dropped as noise.

    Columns: ``card_id, block, first_seq, mode, began_at, settled_at, sensor_id, transitions``.
    """
    return (
        _group_by_burst(crossings, max_gap)
        .agg(
            min_by("mode", "seq").alias("first_mode"),
            max_by("mode", "seq").alias("mode"),
            F.min("read_ts").alias("began_at"),
            F.max("read_ts").alias("settled_at"),
            max_by("sensor_id", "seq").alias("sensor_id"),
            count("*").alias("transitions"),
        )
        .filter(col("mode") == col("first_mode"))
        .drop("first_mode")
    )


def _group_by_burst(crossings: DataFrame, max_gap: int) -> GroupedData:
    """Group crossings by track and ``first_seq``, the first sequence number in their burst."""
    sequenced = add_sequence_numbers(
        crossings, previous_ts=ordered.running_max(col("read_ts"))
    )
    continues_burst = seconds_between("previous_ts", "read_ts") <= max_gap
    burst_start_seq = when(continues_burst, None).otherwise(col("seq"))
    with_burst_start = ordered.with_preceding_aggregates(
        sequenced, TRACK_KEY, TRACK_ORDER, opened=ordered.running_max(burst_start_seq)
    )
    return with_burst_start.groupBy(
        *TRACK_KEY, coalesce(burst_start_seq, "opened").alias("first_seq")
    )
