"""Track older people's positions and their movement between sensors."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    count,
    count_distinct,
    explode,
    lag,
    lit,
    max_by,
    struct,
    when,
    zeroifnull,
)

from hearthwatch.config import DAY, HOUR, INSIDE, MINUTE, OLDER_PERSON, OUTSIDE
from hearthwatch.functions.clock import (
    floor_to,
    from_epoch_seconds,
    period_start,
    seconds_between,
    inclusive_sequence,
)
from hearthwatch.operators import ordered, region, registry
from hearthwatch.operators.joins import join_lookup
from hearthwatch.operators.messages import ARRIVAL_ORDER
from hearthwatch.operators.ordered import SLICE
from hearthwatch.operators.region import TRACK_KEY, TRACK_ORDER
from hearthwatch.operators.spans import TimeSpan
from hearthwatch.storage import materialize

MAX_STEP_SECONDS = 10 * MINUTE

_SIGHTING_TYPE = (
    "struct<read_ts: timestamp_ntz, arrival_ts: timestamp_ntz, msg_partition: bigint, "
    "msg_offset: bigint, flag: int, location: string, sensor_id: string>"
)
POSITIONS_SCHEMA = (
    f"card_id string, block string, sighting {_SIGHTING_TYPE}, before {_SIGHTING_TYPE}"
)


def is_within_gap(max_gap: int = MAX_STEP_SECONDS) -> Column:
    """Check if a traced sighting is at most ``max_gap`` seconds after the previous accepted one."""
    gap = seconds_between("before.read_ts", "sighting.read_ts")
    return F.col("before").isNotNull() & (gap <= max_gap)


def is_sensor_change() -> Column:
    """Check if a traced sighting is at a different sensor than the previous accepted one."""
    return F.col("sighting.sensor_id") != F.col("before.sensor_id")


def number_runs(
    traced_sightings: DataFrame, continues_run: Column, name: str, *kept: Column | str
) -> DataFrame:
    """Assign each accepted sighting a 1-based run number within its track, in column ``name``.

    ``read_ts`` and the columns in ``kept`` are passed through.
    """
    run_start_flag = (~continues_run).cast("int").alias("opens")
    accepted = traced_sightings.filter("accepted").select(
        *TRACK_KEY, SLICE, "place", "sighting.read_ts", *kept, run_start_flag
    )
    with_run_counts = ordered.with_preceding_aggregates(
        materialize(accepted),
        TRACK_KEY,
        TRACK_ORDER,
        opened=ordered.total(F.col("opens")),
    )
    return with_run_counts.withColumn(name, F.col("opened") + F.col("opens"))


def stays(traced_sightings: DataFrame, max_gap: int = MAX_STEP_SECONDS) -> DataFrame:
    """Sessionize consecutive sightings at the same sensor into stays.

    Columns: ``card_id, block, stay_no, sensor_id, first_ts, last_ts, sightings``.
    """
    continues_stay = is_within_gap(max_gap) & ~is_sensor_change()
    return (
        number_runs(
            traced_sightings,
            continues_stay,
            "stay_no",
            "sighting.sensor_id",
            "sighting.copies",
        )
        .groupBy(*TRACK_KEY, "stay_no", "sensor_id")
        .agg(
            F.min("read_ts").alias("first_ts"),
            F.max("read_ts").alias("last_ts"),
            F.sum("copies").alias("sightings"),
        )
    )


def moves(traced_sightings: DataFrame, max_gap: int = MAX_STEP_SECONDS) -> DataFrame:
    """Build the sensor-to-sensor movement graph for each block.

    Columns: ``block, from_sensor, to_sensor, moves, cards, move_share``.
    """
    origin_window = Window.partitionBy("block", "from_sensor")
    return (
        traced_sightings.filter(
            F.col("accepted") & is_within_gap(max_gap) & is_sensor_change()
        )
        .groupBy(
            "block",
            F.col("before.sensor_id").alias("from_sensor"),
            F.col("sighting.sensor_id").alias("to_sensor"),
        )
        .agg(count("*").alias("moves"), count_distinct("card_id").alias("cards"))
        .withColumn("move_share", F.col("moves") / F.sum("moves").over(origin_window))
    )


def compute_hourly_occupancy(
    sightings: DataFrame, sensors: DataFrame, span: TimeSpan
) -> DataFrame:
    """Count the cards inside and outside each block at the end of every hour in the span.

    Counts are running sums of +1/-1 deltas from the hours in which a card's flag changes, which
    avoids forward-filling cards through the hours in between.

    Columns: ``block, hour_start, inside_cards, outside_cards``.
    """
    flag_by_column = {"inside_cards": INSIDE, "outside_cards": OUTSIDE}
    track_window = Window.partitionBy(*TRACK_KEY).orderBy("hour")
    block_window = Window.partitionBy("block").orderBy("hour")

    def compute_delta(flag: int) -> Column:
        has_flag = F.col("flag").eqNullSafe(flag)
        had_flag = F.col("old_flag").eqNullSafe(flag)
        return has_flag.cast("int") - had_flag.cast("int")

    deltas = (
        sightings.groupBy(*TRACK_KEY, period_start("arrival_ts", HOUR).alias("hour"))
        .agg(F.max(region.sighting_rank()).alias("sighting"))
        .withColumn("flag", F.max("sighting").over(track_window)["flag"])
        .withColumn("old_flag", lag("flag").over(track_window))
        .select(
            "block",
            "hour",
            *(compute_delta(flag).alias(name) for name, flag in flag_by_column.items()),
        )
    )
    hours = inclusive_sequence(floor_to(span.first_tick, HOUR), span.last_tick, HOUR)
    all_hours = sensors.select("block").distinct().withColumn("hour", explode(hours))
    return (
        deltas.unionByName(all_hours, allowMissingColumns=True)
        .groupBy("block", "hour")
        .agg(*(F.sum(name).alias(name) for name in flag_by_column))
        .select(
            "block",
            from_epoch_seconds("hour").alias("hour_start"),
            *(
                zeroifnull(F.sum(name).over(block_window)).alias(name)
                for name in flag_by_column
            ),
        )
    )


def find_silent_cards(
    readings: DataFrame, cards: DataFrame, span: TimeSpan, silence: int = DAY
) -> DataFrame:
    """Return older people's cards with no reading in the last ``silence`` seconds of the span.

    Columns: ``card_id, last_ts, last_sensor_id``.
    """
    latest_readings = readings.groupBy("card_id").agg(
        F.max("arrival_ts").alias("last_ts"),
        max_by("sensor_id", struct(*ARRIVAL_ORDER)).alias("last_sensor_id"),
    )
    return (
        registry.get_cards_with_flag(cards, OLDER_PERSON)
        .join(latest_readings, "card_id", "left")
        .filter(
            F.col("last_ts").isNull() | (F.col("last_ts") <= span.before_end(silence))
        )
    )


def get_latest_positions(sightings: DataFrame) -> DataFrame:
    """Return the latest accepted sighting of each track as ``card_id, block, sighting``."""
    return sightings.groupBy(*TRACK_KEY).agg(
        F.max(region.sighting_rank()).alias("sighting")
    )


def build_position_updates(
    stored_positions: DataFrame, sightings: DataFrame, interval: int
) -> DataFrame:
    """Combine stored positions with new sightings into updates for :func:`merge_positions`.

    Uses aggregation to avoid a sort. The latest accepted sighting has the highest rank, and its
    predecessor has the next highest rank among sightings from the same or an earlier batch.
    """
    stored_sighting = explode(array_compact(array("sighting", "before")))
    candidates = (
        stored_positions.select(
            *TRACK_KEY, stored_sighting.alias("candidate"), lit(1).alias("copies")
        )
        .unionByName(
            sightings.select(
                *TRACK_KEY, region.sighting_rank().alias("candidate"), "copies"
            )
        )
        .groupBy(*TRACK_KEY, "candidate")
        .agg(F.sum("copies").alias("copies"))
    )
    candidate = F.col("candidate")
    sighting = F.col("sighting")
    latest_sightings = candidates.groupBy(*TRACK_KEY).agg(
        F.max(candidate).alias("sighting")
    )
    batch_starts = [
        period_start(col["arrival_ts"], interval) for col in (candidate, sighting)
    ]
    precedes_latest = ((candidate < sighting) | (F.col("copies") > 1)) & (
        batch_starts[0] <= batch_starts[1]
    )
    return (
        join_lookup(candidates, latest_sightings, *TRACK_KEY)
        .groupBy(*TRACK_KEY, "sighting")
        .agg(F.max(when(precedes_latest, candidate)).alias("before"))
    )


def merge_positions(rows: DataFrame) -> DataFrame:
    """Reduce rows of the positions table to each track's last two accepted sightings."""
    last_two = F.max(struct("sighting", "before")).alias("last_two")
    return rows.groupBy(*TRACK_KEY).agg(last_two).select(*TRACK_KEY, "last_two.*")


def whereabouts(positions: DataFrame) -> DataFrame:
    """Flatten the current and previous sighting structs of the positions table into columns."""
    return positions.select(
        *TRACK_KEY,
        "sighting.read_ts",
        "sighting.sensor_id",
        "sighting.location",
        "sighting.flag",
        F.col("before.read_ts").alias("previous_read_ts"),
        F.col("before.flag").alias("previous_flag"),
    )
