"""Feed quality checks: offset gaps, lag, unregistered devices, high volume and schema drift."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_max,
    bool_or,
    call_function,
    coalesce,
    col,
    count,
    count_distinct,
    count_if,
    inline,
    lit,
    lower,
    row_number,
    shiftright,
    spark_partition_id,
    struct,
    trim,
    when,
)

from hearthwatch.config import DAY, MINUTE, OUTSIDE, POSITION_APP, REGION_INTERVAL
from hearthwatch.functions import json
from hearthwatch.functions.clock import (
    from_epoch_seconds,
    period_start,
    seconds_between,
)
from hearthwatch.operators import messages as parsing
from hearthwatch.operators import ordered
from hearthwatch.operators.joins import join_lookup
from hearthwatch.operators.messages import ARRIVAL_ORDER, MESSAGE_KEY
from hearthwatch.operators.ordered import SLICE
from hearthwatch.operators.region import TRACK_KEY, TRACK_ORDER, is_crossing
from hearthwatch.operators.spans import TimeSpan
from hearthwatch.storage import materialize

_OFFSET_SLICE_BITS = 16
_LAG_SLICE_BITS = 12

# A sketch of this size keeps the count error below 0.05% of all messages.
_MAX_TRACKED_DEVICES = 6000
_SKETCH_GROUPS = 256


def preview_batches(
    readings: DataFrame, interval: int = REGION_INTERVAL, rows: int = 10
) -> DataFrame:
    """Return the first position readings of each batch, with ``place`` and ``batch_readings``.

    Both the count and the top rows are reduced before the shuffle, regardless of batch size.
    """
    batch_start = from_epoch_seconds(period_start("arrival_ts", interval))
    batched = materialize(readings).withColumn("batch_start", batch_start)
    batch_window = Window.partitionBy("batch_start").orderBy(*ARRIVAL_ORDER, "list_pos")
    batch_sizes = batched.groupBy("batch_start").agg(count("*").alias("batch_readings"))
    return (
        batched.withColumn("place", row_number().over(batch_window))
        .filter(col("place") <= rows)
        .join(batch_sizes, "batch_start")
        .select(
            "batch_start", "place", "card_id", "sensor_id", "read_ts", "batch_readings"
        )
    )


def find_unregistered_devices(
    messages: DataFrame, devices: DataFrame, sensors: DataFrame
) -> DataFrame:
    """Return ``job, deveui, messages, first_ts, last_ts, near_match`` for unregistered senders.

    ``near_match`` is true if the id matches a registered one after lowercasing and trimming.
    """
    reports = parsing.parse_position_reports(messages).filter(
        array_max("card_ids").isNotNull()
    )
    presence_summary = _summarize_unregistered(
        "presence", parsing.presence_readings(messages), devices, "deveui"
    )
    return presence_summary.unionByName(
        _summarize_unregistered("region", reports, sensors, "sensor_id")
    )


def find_offset_gaps(messages: DataFrame) -> DataFrame:
    """Find the ranges of missing offsets in each topic partition.

    Columns: ``msg_partition, first_missing, last_missing, missing, before_ts, after_ts``.
    """
    offsets = (
        messages.groupBy(*MESSAGE_KEY)
        .agg(F.min("arrival_ts").alias("arrival_ts"))
        .withColumn(SLICE, shiftright("msg_offset", _OFFSET_SLICE_BITS))
    )
    offsets = ordered.repartition_by_slice(offsets, ["msg_partition"])
    previous_message = ordered.running_max(struct("msg_offset", "arrival_ts"))
    gap_size = col("msg_offset") - col("lower.msg_offset") - 1
    return (
        ordered.with_preceding_aggregates(
            offsets, ["msg_partition"], ["msg_offset"], lower=previous_message
        )
        .filter(gap_size > 0)
        .select(
            "msg_partition",
            (col("lower.msg_offset") + 1).alias("first_missing"),
            (col("msg_offset") - 1).alias("last_missing"),
            gap_size.alias("missing"),
            col("lower.arrival_ts").alias("before_ts"),
            col("arrival_ts").alias("after_ts"),
        )
    )


def compute_sensor_lag(traced_sightings: DataFrame) -> DataFrame:
    """Compute lag statistics per sensor, in seconds.

    Columns: ``block, sensor_id, sightings, skipped, min_lag, median_lag, max_lag``.
    ``median_lag`` is the exact lower median, computed from a cumulative histogram.
    """
    sensor_key = ["block", "sensor_id"]
    copies = col("sighting.copies")
    lag = seconds_between("sighting.read_ts", "sighting.arrival_ts").alias("lag")
    histogram = materialize(
        traced_sightings.groupBy("block", "sighting.sensor_id", lag).agg(
            F.sum(copies).alias("count"),
            F.sum(when(col("accepted"), 0).otherwise(copies)).alias("lagging"),
        )
    )
    totals = histogram.groupBy(*sensor_key).agg(
        F.sum("count").alias("sightings"),
        F.sum("lagging").alias("skipped"),
        F.min("lag").alias("min_lag"),
        F.max("lag").alias("max_lag"),
    )
    sliced = histogram.withColumn(SLICE, shiftright("lag", _LAG_SLICE_BITS))
    median_rank = shiftright(col("sightings") + 1, 1)
    cumulative = ordered.with_preceding_aggregates(
        sliced, sensor_key, ["lag"], below=ordered.total(col("count"))
    )
    return (
        join_lookup(cumulative, totals, *sensor_key)
        .filter(median_rank.between(col("below") + 1, col("below") + col("count")))
        .withColumnRenamed("lag", "median_lag")
        .select(*sensor_key, "sightings", "skipped", "min_lag", "median_lag", "max_lag")
    )


def find_clock_freezes(
    traced_sightings: DataFrame, min_clock_skew: int = 5 * MINUTE
) -> DataFrame:
    """Find future-dated sightings that caused later sightings on their track to be skipped.

    A sighting is future-dated if its timestamp is at least ``min_clock_skew`` seconds after arrival.

    Columns: ``card_id, block, sensor_id, frozen_at, frozen_until, skipped, missed_crossings``. The
    last two count the distinct skipped sightings and the crossings they would have produced,
    starting from the frozen sighting's flag and applying the lag rule among the skipped sightings.
    """
    sighting = col("sighting")
    previous = col("previous")
    frozen = col("before")
    is_future_dated = (
        seconds_between(frozen["arrival_ts"], frozen["read_ts"]) >= min_clock_skew
    )
    freeze_key = [*TRACK_KEY, "before"]
    skipped = materialize(traced_sightings.filter(~col("accepted") & is_future_dated))
    is_in_order = previous.isNull() | (sighting["read_ts"] >= previous["read_ts"])
    is_missed_crossing = is_in_order & is_crossing(
        coalesce(previous, frozen)["flag"], sighting["flag"]
    )
    return (
        ordered.with_preceding_aggregates(
            skipped, freeze_key, TRACK_ORDER, previous=ordered.running_max(sighting)
        )
        .groupBy(
            *TRACK_KEY,
            "before.sensor_id",
            frozen["arrival_ts"].alias("frozen_at"),
            frozen["read_ts"].alias("frozen_until"),
        )
        .agg(
            count("*").alias("skipped"),
            count_if(is_missed_crossing).alias("missed_crossings"),
        )
    )


def find_silent_sensors(
    messages: DataFrame, sensors: DataFrame, span: TimeSpan, silence_seconds: int = DAY
) -> DataFrame:
    """Return ``block, sensor_id, is_exit, last_ts, working_exits`` for silent positioning sensors.

    Any message from the positioning application counts as activity, including heartbeats. A block
    with no ``working_exits`` cannot raise a Leave alarm.
    """
    last_seen = (
        parsing.parse_app_headers(messages, POSITION_APP)
        .groupBy(col("deveui").alias("sensor_id"))
        .agg(F.max("arrival_ts").alias("last_ts"))
    )
    is_exit = bool_or(col("flag") == OUTSIDE).alias("is_exit")
    block_sensors = sensors.groupBy("block", "sensor_id").agg(is_exit)
    sensor_status = join_lookup(block_sensors, last_seen, "sensor_id", how="left")
    is_active = col("last_ts").isNotNull() & (
        col("last_ts") > span.before_end(silence_seconds)
    )
    exit_counts = sensor_status.groupBy("block").agg(
        count_if(is_active & col("is_exit")).alias("working_exits")
    )
    return join_lookup(sensor_status.filter(~is_active), exit_counts, "block").select(
        "block", "sensor_id", "is_exit", "last_ts", "working_exits"
    )


def summarize_schema_drift(messages: DataFrame) -> DataFrame:
    """Summarize the top-level JSON members and their types for each application.

    Columns: ``app_id, member_name, json_type, messages, first_ts, last_ts``. Messages are first
    grouped by normalized payload, so type inference runs on only a few rows.
    """
    return (
        parsing.parse_headers(messages)
        .filter("is_object")
        .groupBy("app_id", json.normalize_json_values(col("payload")).alias("outline"))
        .agg(
            count("*").alias("messages"),
            F.min("arrival_ts").alias("first_ts"),
            F.max("arrival_ts").alias("last_ts"),
        )
        .select("*", inline(json.infer_member_types(col("outline"))))
        .groupBy("app_id", "member_name", "json_type")
        .agg(
            F.sum("messages").alias("messages"),
            F.min("first_ts").alias("first_ts"),
            F.max("last_ts").alias("last_ts"),
        )
    )


def find_high_volume_devices(
    messages: DataFrame, min_share: float = 0.004
) -> DataFrame:
    """Return ``deveui, messages`` for devices that send at least ``min_share`` of all messages.

    Counts are approximate: a single pass builds fixed-size frequent-items sketches, which are
    merged in two stages. This avoids a shuffle by device.
    """
    max_tracked = lit(_MAX_TRACKED_DEVICES)
    merged_sketch = call_function("approx_top_k_combine", "sketch", max_tracked)
    top_k = call_function(
        "approx_top_k_estimate", "sketch", lit(int(1 / min_share) + 1)
    )
    return (
        parsing.parse_headers(messages)
        .filter(col("deveui").isNotNull())
        .groupBy(spark_partition_id() % _SKETCH_GROUPS)
        .agg(
            call_function("approx_top_k_accumulate", "deveui", max_tracked).alias(
                "sketch"
            ),
            count("*").alias("total"),
        )
        # Without a grouping key, an empty partition would emit an empty sketch, which Spark cannot merge.
        .groupBy(lit("all"))
        .agg(merged_sketch.alias("sketch"), F.sum("total").alias("total"))
        .select("total", inline(top_k).alias("deveui", "messages"))
        .filter(col("messages") >= col("total") * min_share)
        .drop("total")
    )


def _summarize_unregistered(
    job: str, readings: DataFrame, registered: DataFrame, key: str
) -> DataFrame:
    normalized_key = trim(lower(key)).alias("relaxed")
    near_match_lookup = registered.select(
        normalized_key, lit(True).alias("near_match")
    ).distinct()
    return (
        join_lookup(readings, registered.select(key).distinct(), key, how="left_anti")
        .groupBy(key)
        .agg(
            count_distinct(*MESSAGE_KEY).alias("messages"),
            F.min("arrival_ts").alias("first_ts"),
            F.max("arrival_ts").alias("last_ts"),
        )
        .select("*", normalized_key)
        .join(near_match_lookup, "relaxed", "left")
        .select(
            lit(job).alias("job"),
            col(key).alias("deveui"),
            "messages",
            "first_ts",
            "last_ts",
            col("near_match").isNotNull().alias("near_match"),
        )
    )
