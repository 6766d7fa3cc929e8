"""Detect when an older person's card crosses between the inside and outside of a block.

A *sighting* is a reading of an older person's card by a registered sensor. Sightings are grouped
into one *track* per card and block, ordered by arrival batch and then by sensor timestamp. A
sighting older than the latest one already processed in its track is *late* and is skipped; the rest
are *accepted*. An accepted sighting on the opposite side from the previous one is a *crossing*.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    ceil,
    col,
    concat_ws,
    count,
    count_if,
    explode,
    greatest,
    inline,
    least,
    lit,
    max_by,
    min_by,
    struct,
    when,
)

from hearthwatch.config import ENTER, LEAVE, OLDER_PERSON, OUTSIDE, REGION_INTERVAL
from hearthwatch.functions.clock import (
    epoch_seconds,
    floor_to,
    from_epoch_seconds,
    period_start,
    format_timestamp,
)
from hearthwatch.operators import ordered
from hearthwatch.operators.joins import join_lookup
from hearthwatch.operators.messages import ARRIVAL_ORDER
from hearthwatch.operators.ordered import SLICE
from hearthwatch.storage import materialize

TRACK_KEY = ["card_id", "block"]
TRACK_ORDER = ["place"]

_SIGHTING_FIELDS = ["read_ts", *ARRIVAL_ORDER, "flag", "location", "sensor_id"]


def sighting_rank() -> Column:
    """Build a sortable sighting struct whose maximum per track is the last accepted sighting."""
    return struct(*_SIGHTING_FIELDS)


def is_crossing(previous_flag: Column, flag: Column) -> Column:
    """Check whether two flags differ only in the lowest bit, as the inside and outside flags do."""
    return previous_flag.bitwiseXOR(flag) == 1


def crossing_mode(flag: Column) -> Column:
    """Return the direction of a crossing, given the flag of its destination sensor."""
    return when(flag == OUTSIDE, LEAVE).otherwise(ENTER)


def format_sighting(sighting: Column) -> Column:
    """Format a sighting struct as ``sensor time location flag``, preserving nulls."""
    parts = [
        sighting["sensor_id"],
        format_timestamp(sighting["read_ts"]),
        sighting["location"],
        sighting["flag"].cast("string"),
    ]
    return when(sighting.isNotNull(), concat_ws(" ", *parts))


def build_older_sightings(
    readings: DataFrame, cards: DataFrame, sensors: DataFrame
) -> DataFrame:
    """Filter readings to older people's cards and add the sensor's ``block, location, flag``.

    Duplicate registry lines fan out the joins. :func:`build_weighted_sightings` is cheaper.
    """
    older_cards = cards.filter(col("flag") == OLDER_PERSON).select("card_id")
    return join_lookup(
        join_lookup(readings, older_cards, "card_id"), sensors, "sensor_id"
    ).select(*readings.drop("list_pos").columns, "block", "location", "flag")


def build_weighted_sightings(
    readings: DataFrame, cards: DataFrame, sensors: DataFrame
) -> DataFrame:
    """Like :func:`build_older_sightings`, but duplicate lines increase ``copies``, not rows."""
    return add_sensor_locations(
        join_lookup(readings, count_older_card_lines(cards), "card_id"), sensors
    )


def add_sensor_locations(readings: DataFrame, sensors: DataFrame) -> DataFrame:
    """Join ``block, location, flag`` from each distinct sensor line to readings with ``copies``."""
    return multiply_copies_by_lines(
        join_lookup(readings, count_sensor_lines(sensors), "sensor_id")
    )


def count_older_card_lines(cards: DataFrame) -> DataFrame:
    """Count the registry lines for each older person's ``card_id`` as ``copies``."""
    older_cards = cards.filter(col("flag") == OLDER_PERSON)
    return older_cards.groupBy("card_id").agg(count("*").alias("copies"))


def count_sensor_lines(sensors: DataFrame) -> DataFrame:
    """Count the occurrences of each distinct sensor entry as ``lines``."""
    return sensors.groupBy(*sensors.columns).agg(count("*").alias("lines"))


def multiply_copies_by_lines(readings: DataFrame) -> DataFrame:
    """Multiply each reading's ``copies`` by its sensor's ``lines`` count."""
    return readings.withColumn("copies", col("copies") * col("lines")).drop(
        "lines", "list_pos"
    )


def nullify_locations(sightings: DataFrame) -> DataFrame:
    """Set ``location`` to null to avoid shuffling and sorting it when it is not needed.

    Sightings that differ only in location are adjacent in sort order, so they act as duplicates.
    """
    return sightings.withColumn("location", lit(None).cast("string"))


def trace(sightings: DataFrame, interval: int = REGION_INTERVAL) -> DataFrame:
    """Return one row per distinct sighting, with the preceding state of its track.

    Expects the output of :func:`build_weighted_sightings`. Returns the track key, ``slice``,
    ``place`` (the number of earlier sightings), ``batch`` (batch start in epoch seconds),
    ``sighting``, ``before`` (the previous accepted sighting) and the flags ``accepted`` and
    ``crossed``. Both structs hold the :func:`sighting_rank` fields followed by ``copies``.
    Duplicates are accepted or skipped together, and only the first can be a crossing.
    """
    return _add_previous_sighting(
        _deduplicate_sightings(sightings), TRACK_KEY, interval
    )


def build_state_history(trace_df: DataFrame) -> DataFrame:
    """Return ``card_id, block, seq, accepted, current_text, previous_text`` for every sighting."""
    formatted_cols = [
        format_sighting(col(name)).alias(name) for name in ("sighting", "before")
    ]
    df = trace_df.select(
        *TRACK_KEY, SLICE, "place", "accepted", "sighting.copies", *formatted_cols
    )

    sighting = col("sighting")
    before = col("before")
    accepted = col("accepted")

    def get_previous_text(copy_col: str) -> Column:
        return when(col(copy_col) > 1, sighting).otherwise(before).alias("previous")

    last_state = ordered.running_max(
        when(accepted, struct("place", get_previous_text("copies")))
    )
    df = ordered.with_preceding_aggregates(
        materialize(df), TRACK_KEY, TRACK_ORDER, held=last_state
    )
    previous = when(accepted, get_previous_text("copy_no")).otherwise(
        col("held.previous")
    )
    return ordered.repeated(df, "copies").select(
        *TRACK_KEY,
        (col("place") + col("copy_no")).alias("seq"),
        "accepted",
        when(accepted, sighting).otherwise(before).alias("current_text"),
        previous.alias("previous_text"),
    )


def crossings(trace_df: DataFrame) -> DataFrame:
    """Filter a trace to crossings, with ``read_ts, sensor_id, side, mode, previous_sensor_id``."""
    return trace_df.filter("crossed").select(
        *TRACK_KEY,
        SLICE,
        "place",
        "batch",
        "sighting.read_ts",
        "sighting.sensor_id",
        col("sighting.flag").alias("side"),
        crossing_mode(col("sighting.flag")).alias("mode"),
        col("before.sensor_id").alias("previous_sensor_id"),
    )


def add_sequence_numbers(
    crossed: DataFrame, **aggregates: ordered.RunningAggregate
) -> DataFrame:
    """Add ``seq``, the 1-based crossing number per track, and any extra running aggregates."""
    df = ordered.with_preceding_aggregates(
        materialize(crossed),
        TRACK_KEY,
        TRACK_ORDER,
        seq=ordered.total(lit(1)),
        **aggregates,
    )
    return df.withColumn("seq", col("seq") + 1)


def transitions(crossed: DataFrame, sensors: DataFrame) -> DataFrame:
    """Build a report of crossings with sequence numbers and each sensor's ``location``.

    If a sensor has several locations, the minimum sorts first, so the crossing is attributed to it.
    """
    join_keys = ["sensor_id", "block", "side"]
    sensor_sides = sensors.withColumnRenamed("flag", "side")
    locations = sensor_sides.groupBy(*join_keys).agg(
        F.min("location").alias("location")
    )
    return join_lookup(
        add_sequence_numbers(crossed), locations, *join_keys, how="left"
    ).select(
        *TRACK_KEY,
        "seq",
        from_epoch_seconds("batch").alias("batch_start"),
        "read_ts",
        "sensor_id",
        "location",
        "mode",
        "previous_sensor_id",
    )


def compact_crossings(crossed: DataFrame) -> DataFrame:
    """Reduce each track's crossings in a batch to the net change: one or two alarms.

    Compares the first and last crossing by sensor timestamp; ties within a second resolve to the
    earliest crossing in both cases. If the directions match, only the last is kept. Returns
    ``card_id, block, batch, read_ts, sensor_id, mode``.
    """
    first, last = col("first"), col("last")
    compacted = when(first["mode"] == last["mode"], array(last)).otherwise(
        array(first, last)
    )
    return (
        crossed.groupBy(*TRACK_KEY, "batch")
        .agg(*_first_and_last(struct("read_ts", "sensor_id", "mode"), col("read_ts")))
        .select(*TRACK_KEY, "batch", inline(compacted))
    )


def alarms(sightings: DataFrame, interval: int = REGION_INTERVAL) -> DataFrame:
    """Compute the compacted crossings the streaming job would emit for recorded sightings."""
    return compact_crossings(crossings(trace(nullify_locations(sightings), interval)))


def sweep_batch_intervals(sightings: DataFrame, intervals: Sequence[int]) -> DataFrame:
    """Return ``interval_seconds, sightings, skipped, transitions, alarms`` per batch interval."""
    interval_col = explode(lit(sorted(set(intervals)))).alias("interval_seconds")
    keys = ["interval_seconds", *TRACK_KEY]
    metric_names = ["sightings", "skipped", "transitions", "alarms"]
    copies = col("sighting.copies")
    crossed_at = when(col("crossed"), col("sighting.read_ts"))
    deduplicated = _deduplicate_sightings(nullify_locations(sightings))
    totals = (
        _add_previous_sighting(
            deduplicated.select("*", interval_col), keys, col("interval_seconds")
        )
        .groupBy(*keys, "batch")
        .agg(
            F.sum(copies).alias("sightings"),
            F.sum(when(~col("accepted"), copies)).alias("skipped"),
            count_if("crossed").alias("transitions"),
            *_first_and_last(col("sighting.flag") == OUTSIDE, crossed_at),
        )
        .withColumn("alarms", 1 + (col("first") != col("last")).cast("int"))
        .groupBy("interval_seconds")
        .agg(*(F.sum(name).alias(name) for name in metric_names))
    )
    requested_intervals = sightings.sparkSession.range(1).select(interval_col)
    return requested_intervals.join(totals, "interval_seconds", "left").fillna(0)


def _deduplicate_sightings(sightings: DataFrame) -> DataFrame:
    counts = sightings.groupBy(*TRACK_KEY, *_SIGHTING_FIELDS).agg(
        F.sum("copies").alias("copies")
    )
    return counts.select(
        *TRACK_KEY, struct(*_SIGHTING_FIELDS, "copies").alias("sighting")
    )


def _add_previous_sighting(
    df: DataFrame, keys: Sequence[str], interval: int | Column
) -> DataFrame:
    sighting = col("sighting")
    before = col("before")
    sliced_df = df.withColumn(SLICE, _sighting_slice(sighting, interval))
    batch = period_start(sighting["arrival_ts"], interval)
    accepted = before.isNull() | (sighting["read_ts"] >= before["read_ts"])
    crossed = (
        before.isNotNull() & accepted & is_crossing(before["flag"], sighting["flag"])
    )
    return ordered.with_preceding_aggregates(
        ordered.repartition_by_slice(sliced_df, keys),
        keys,
        [batch, sighting],
        before=ordered.running_max(sighting),
        place=ordered.total(sighting["copies"]),
    ).withColumns({"batch": batch, "accepted": accepted, "crossed": crossed})


def _sighting_slice(sighting: Column, interval: int | Column) -> Column:
    """Assign a time slice: group short batches, split long ones by ``read_ts`` to keep order."""
    slice_seconds = lit(ordered.SLICE_SECONDS)
    start = period_start(
        sighting["arrival_ts"], ceil(slice_seconds / interval) * interval
    )
    offset_seconds = greatest(epoch_seconds(sighting["read_ts"]) - start, lit(0))
    return start + floor_to(least(offset_seconds, lit(interval) - 1), slice_seconds)


def _first_and_last(value: Column, second: Column) -> list[Column]:
    """Build aggregates for the earliest row's value in the first and last non-null ``second``."""
    has_timestamp = second.isNotNull()
    return [
        min_by(value, when(has_timestamp, col("place"))).alias("first"),
        max_by(value, when(has_timestamp, struct(second, -col("place")))).alias("last"),
    ]
