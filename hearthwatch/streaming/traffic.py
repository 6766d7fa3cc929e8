"""Monitor and deduplicate topic traffic with Spark's built-in streaming aggregations."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    bit_or,
    call_function,
    coalesce,
    col,
    concat_ws,
    count,
    current_timestamp,
    explode,
    getbit,
    greatest,
    lag,
    lit,
    percentile_approx,
    pmod,
    sha2,
    struct,
    unhex,
    unix_seconds,
    when,
    xxhash64,
    zeroifnull,
)

from hearthwatch.config import HOUR, MINUTE
from hearthwatch.functions.clock import (
    epoch_micros,
    floor_to,
    from_epoch_seconds,
    add_seconds,
)
from hearthwatch.operators.joins import join_lookup
from hearthwatch.operators.messages import ARRIVAL_ORDER, MESSAGE_KEY, parse_headers
from hearthwatch.streaming.consumer import (
    EVENT_TIME,
    arrival_window,
    window_start_second,
)
from hearthwatch.streaming.lookups import Lookup

_OFFSETS_PER_WORD = 64
_PERIODS_PER_SLICE = 12


def aggregate_traffic_windows(
    messages: DataFrame, length: int = MINUTE, slide: int = 10
) -> DataFrame:
    """Return ``window_start, app_id, messages, devices`` per sliding window, counting malformed messages too.

    Aggregating by device first gives an exact distinct count without collecting a set in one row.
    """
    return (
        parse_headers(messages)
        .groupBy(arrival_window(length, slide), "app_id", "deveui")
        .count()
        .groupBy("window", "app_id")
        .agg(F.sum("count").alias("messages"), count("deveui").alias("devices"))
        .withColumn("window_start", from_epoch_seconds(window_start_second()))
        .select("window_start", "app_id", "messages", "devices")
    )


def compute_delivery_lag(messages: DataFrame) -> DataFrame:
    """Return ``hour_start, app_id, messages, p50_ms, p99_ms`` for device-to-arrival latency.

    Each group's state is a quantile sketch with a relative rank error of at most 0.1%.
    """
    lag_micros = epoch_micros("arrival_ts") - epoch_micros("device_ts")
    lag_millis = call_function("div", floor_to(lag_micros, 1000), lit(1000))
    return (
        parse_headers(messages)
        .dropna(subset=["app_id", "device_ts"])
        .groupBy(arrival_window(HOUR), "app_id")
        .agg(
            count("*").alias("messages"),
            percentile_approx(lag_millis, [0.5, 0.99], accuracy=1000).alias(
                "quantiles"
            ),
        )
        .select(
            from_epoch_seconds(window_start_second()).alias("hour_start"),
            "app_id",
            "messages",
            col("quantiles")[0].alias("p50_ms"),
            col("quantiles")[1].alias("p99_ms"),
        )
    )


def deduplicate_resends(
    messages: DataFrame, ttl: int = 10 * MINUTE, set_aside: range = range(0)
) -> DataFrame:
    """Drop messages whose payload was seen at most ``ttl`` seconds earlier. Use in update mode.

    Every duplicate resets the TTL, which ``dropDuplicatesWithinWatermark`` does not do, and a
    session window would delay each message until its duplicates stop. Time is therefore split into
    periods of ``ttl`` seconds. Only a payload's first occurrence in a period can be new, and only
    its last occurrence in the previous period can make it a duplicate. Both are plain aggregates
    over a two-period window. The first occurrence is emitted only by the micro-batch that reads it.

    ``set_aside`` holds the start seconds of periods deferred to :func:`without_backlog_resends`.
    Those periods use no state.
    """
    payload_hash = coalesce(unhex(sha2("payload", 256)), lit(b""))
    is_current = unix_seconds(EVENT_TIME) >= window_start_second() + ttl
    occurrence = struct("batch_time", *ARRIVAL_ORDER, "payload")
    is_resend = col("first.arrival_ts") <= add_seconds("previous_ts", ttl)
    return (
        messages.withColumn("batch_time", current_timestamp())
        .withColumn("window", arrival_window(2 * ttl, ttl))
        .filter(
            ~(window_start_second() + ttl).between(set_aside.start, set_aside.stop - 1)
        )
        .groupBy("window", payload_hash, _null_payload_dedup_key())
        .agg(
            F.min(when(is_current, occurrence)).alias("first"),
            F.max(when(~is_current, col("arrival_ts"))).alias("previous_ts"),
        )
        .filter(col("first.batch_time") == current_timestamp())
        .filter(col("previous_ts").isNull() | ~is_resend)
        .select(
            "first.msg_partition",
            "first.msg_offset",
            "first.arrival_ts",
            "first.payload",
        )
    )


def select_backlog(messages: DataFrame, periods: range) -> DataFrame:
    """Select messages in ``periods`` and the preceding period, adding a ``period`` column."""
    event_second = unix_seconds(EVENT_TIME)
    return messages.filter(
        event_second.between(periods.start - periods.step, periods.stop - 1)
    ).select(
        *MESSAGE_KEY,
        "arrival_ts",
        "payload",
        floor_to(event_second, periods.step).alias("period")
    )


def without_backlog_resends(batch: DataFrame, periods: range) -> DataFrame:
    """Apply the :func:`deduplicate_resends` rule to a batch with all :func:`select_backlog` rows.

    Each message is compared with the previous occurrence of its payload. Partitioning by time slice
    spreads a frequent payload over many tasks, and each slice also includes the preceding period.
    Rows with a null ``period`` are already deduplicated and pass through.
    """
    period, ttl = col("period"), periods.step
    slices = [
        floor_to(start, _PERIODS_PER_SLICE * ttl) for start in (period, period + ttl)
    ]
    # Payloads share a common prefix, so sorting by their hash first is much faster.
    payload_window = Window.partitionBy(
        xxhash64("payload"), "slice", "payload", _null_payload_dedup_key()
    )
    ordered_window = payload_window.orderBy(period, *ARRIVAL_ORDER)
    gap = period - lag(period).over(ordered_window)
    is_within_ttl = col("arrival_ts") <= add_seconds(
        lag("arrival_ts").over(ordered_window), ttl
    )
    is_in_slice = period >= greatest("slice", lit(periods.start))
    return (
        batch.withColumn("slice", explode(array_distinct(array(*slices))))
        .withColumn(
            "is_resend", ((gap == 0) | ((gap == ttl) & is_within_ttl)).eqNullSafe(True)
        )
        .filter(period.isNull() | (is_in_slice & ~col("is_resend")))
        .select(*MESSAGE_KEY, "arrival_ts", "payload")
    )


def build_archived_offset_bitmap(
    topic_messages: DataFrame, archive: DataFrame
) -> DataFrame:
    """Return ``word, held``: bitmasks of the archived offsets the topic can still deliver.

    ``topic_messages`` is the topic's current content. Older offsets cannot be redelivered.
    """
    min_offsets = topic_messages.groupBy("msg_partition").agg(
        F.min("msg_offset").alias("oldest")
    )
    bit = call_function("shiftleft", lit(1).cast("bigint"), _bit_position())
    masks = archive.groupBy("msg_partition", _bitmap_word_key()).agg(
        bit_or(bit).alias("held"), F.max("msg_offset").alias("newest")
    )
    is_deliverable = col("oldest").isNull() | (col("newest") >= col("oldest"))
    return join_lookup(masks, min_offsets, "msg_partition", how="left").filter(
        is_deliverable
    )["word", "held"]


def drop_archived_messages(messages: DataFrame, offset_bitmap: DataFrame) -> DataFrame:
    """Drop messages whose offsets are marked by :func:`build_archived_offset_bitmap`."""
    return (
        Lookup(offset_bitmap, "word")
        .join(messages.select("*", _bitmap_word_key()), "left")
        .filter(getbit(zeroifnull("held"), _bit_position()) == 0)
        .select(*messages.columns)
    )


def _null_payload_dedup_key() -> Column:
    """Return the message key for null payloads, so they match only their own redeliveries."""
    return when(col("payload").isNull(), struct(*MESSAGE_KEY))


def _bitmap_word_key() -> Column:
    first_offset = floor_to("msg_offset", _OFFSETS_PER_WORD)
    return concat_ws(":", "msg_partition", first_offset).alias("word")


def _bit_position() -> Column:
    return pmod("msg_offset", lit(_OFFSETS_PER_WORD)).cast("int")
