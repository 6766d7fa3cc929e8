"""Presence rules: home activity, inactivity timeouts and absence alarms.

Time is measured in *ticks*: arrival time in whole epoch seconds. A home is *active* (``heard`` in
column names) at the ticks of its devices' readings and at the first tick of the monitored span. It
is *absent* at any tick at least one timeout after its last activity. The activity between two
absences forms a *session* (the ``spell`` column).
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    coalesce,
    col,
    collect_set,
    count,
    count_distinct,
    count_if,
    explode,
    floor,
    get,
    greatest,
    inline,
    lag,
    lead,
    least,
    lit,
    percentile_approx,
    pmod,
    posexplode,
    sort_array,
    struct,
    when,
    zeroifnull,
)

from hearthwatch.config import (
    ALARM_INTERVAL,
    CARE_TIMEOUT,
    DOOR,
    HOLDOUT_DURATION,
    HOUR,
    INFRARED,
)
from hearthwatch.functions.clock import (
    Value,
    epoch_seconds,
    floor_to,
    from_epoch_seconds,
    inclusive_sequence,
)
from hearthwatch.operators import registry
from hearthwatch.operators.joins import join_lookup
from hearthwatch.operators.spans import TimeSpan

COUNT_COLUMNS = {DOOR: "mc_count", INFRARED: "hw_count"}

_ALARMS_PER_CHUNK = 1024


def home_readings(readings: DataFrame, devices: DataFrame) -> DataFrame:
    """Join readings to each home that registers the device, adding ``kind, home, lines``.

    ``kind`` comes from the registry, regardless of which application sent the message. Each row
    represents ``lines`` readings, since a device registered twice counts twice.
    """
    return join_lookup(readings, registry.count_device_lines(devices), "deveui")


def heard_ticks(readings: DataFrame, devices: DataFrame) -> DataFrame:
    """Return ``home, tick`` for each home reading, without deduplicating ticks."""
    tick = epoch_seconds("arrival_ts").alias("tick")
    return home_readings(readings, devices).select("home", tick)


def downsample_ticks(
    readings: DataFrame, devices: DataFrame, stretch: int
) -> DataFrame:
    """Return the subset of :func:`heard_ticks` that can start or end a long gap.

    Before the registry join, each device is reduced to its first and last tick per bucket of
    ``stretch`` seconds. This preserves every gap longer than one bucket.
    """
    boundary_ticks = array_distinct(array(F.min("tick"), F.max("tick")))
    device_ticks = (
        readings.select("deveui", epoch_seconds("arrival_ts").alias("tick"))
        .groupBy("deveui", floor_to("tick", stretch))
        .agg(boundary_ticks.alias("ticks"))
    )
    return home_readings(device_ticks, devices).select(
        "home", explode("ticks").alias("tick")
    )


def tick_counts(readings: DataFrame, devices: DataFrame) -> DataFrame:
    """Count readings and devices per tick, home and kind.

    Readings are pre-aggregated per device before the registry join.

    Columns: ``tick, home, kind, readings, devices``.
    """
    device_counts = readings.groupBy(
        epoch_seconds("arrival_ts").alias("tick"), "deveui"
    ).count()
    return (
        home_readings(device_counts, devices)
        .groupBy("tick", "home", "kind")
        .agg(
            F.sum(col("count") * col("lines")).alias("readings"),
            count("*").alias("devices"),
        )
    )


def build_initial_state(devices: DataFrame) -> DataFrame:
    """Initialize each home's counts to zero for the device kinds it has and null otherwise.

    Columns: ``home, mc_count, hw_count, devices``.
    """
    return devices.groupBy("home").agg(
        *(
            F.max(when(col("kind") == kind, 0)).cast("bigint").alias(name)
            for kind, name in COUNT_COLUMNS.items()
        ),
        count_distinct("deveui").alias("devices"),
    )


def sum_by_kind(value_col: str) -> list[Column]:
    """Return the ``mc_count`` and ``hw_count`` sums, which are null for a kind with no rows."""
    return [
        F.sum(when(col("kind") == kind, col(value_col))).alias(name)
        for kind, name in COUNT_COLUMNS.items()
    ]


def find_gaps(activity: DataFrame, longer_than: int) -> DataFrame:
    """Find gaps of more than ``longer_than`` seconds between a home's consecutive ticks.

    Ticks are first aggregated per home into buckets of at least an hour, so the window processes
    one row per bucket however busy the home is. A bucket too short to contain such a gap needs only
    its first and last tick.

    Columns: ``home, last_heard, next_heard``. Each home's final tick also produces a row, with a
    null ``next_heard``.
    """
    if longer_than >= HOUR:
        ticks = array(F.min("tick"), F.max("tick"))
    else:
        ticks = sort_array(collect_set("tick"))
    time_bucket = floor_to("tick", max(longer_than, HOUR)).alias("stretch")
    next_bucket_first_tick = lead(col("ticks")[0]).over(
        Window.partitionBy("home").orderBy("stretch")
    )
    next_tick = coalesce(get("ticks", col("index") + 1), "following")
    return (
        activity.groupBy("home", time_bucket)
        .agg(ticks.alias("ticks"))
        .withColumn("following", next_bucket_first_tick)
        .select(
            "home",
            "ticks",
            "following",
            posexplode("ticks").alias("index", "last_heard"),
        )
        .select("home", "last_heard", next_tick.alias("next_heard"))
        .filter(
            coalesce(col("next_heard") - col("last_heard") > longer_than, lit(True))
        )
    )


def absences(
    readings: DataFrame, devices: DataFrame, span: TimeSpan, timeout: int
) -> DataFrame:
    """Return one row for each interval in which a home is absent.

    Columns: ``home, last_heard, next_heard, first_tick, last_tick``.
    """
    return _gaps_to_absences(
        _find_gaps_since_start(readings, devices, span, timeout), span, timeout
    )


def build_absence_report(
    absence_intervals: DataFrame, span: TimeSpan, alarm_interval: int = ALARM_INTERVAL
) -> DataFrame:
    """Report each absence with its alarm count, without generating a row per alarm.

    Columns: ``home, last_heard, absent_from, back_at, alarms``.
    """
    return absence_intervals.select(
        "home",
        from_epoch_seconds("last_heard").alias("last_heard"),
        from_epoch_seconds("first_tick").alias("absent_from"),
        from_epoch_seconds("next_heard").alias("back_at"),
        _alarm_count(span.first_tick, alarm_interval).alias("alarms"),
    )


def generate_alarm_ticks(
    absence_intervals: DataFrame, start_tick: int, alarm_interval: int = ALARM_INTERVAL
) -> DataFrame:
    """Return ``home, tick`` for absent ticks a multiple of ``alarm_interval`` after ``start_tick``.

    Long absences are first split into chunks. In batch mode, the chunks are repartitioned across
    all cores.
    """
    chunk_seconds = _ALARMS_PER_CHUNK * alarm_interval
    chunk_starts = inclusive_sequence(
        _first_alarm_tick(start_tick, alarm_interval), "last_tick", chunk_seconds
    )
    chunks = absence_intervals.select(
        "home", "last_tick", explode(chunk_starts).alias("start")
    )
    if not absence_intervals.isStreaming:
        num_partitions = absence_intervals.sparkSession.sparkContext.defaultParallelism
        chunks = chunks.repartition(num_partitions, "home", "start")
    ticks = inclusive_sequence(
        "start", least("last_tick", col("start") + chunk_seconds - 1), alarm_interval
    )
    return chunks.select("home", explode(ticks).alias("tick"))


def count_alarms_per_tick(
    absence_intervals: DataFrame, span: TimeSpan, alarm_interval: int = ALARM_INTERVAL
) -> DataFrame:
    """Return ``tick, absent_homes, alarms`` for every tick in the span.

    Counts are running sums of deltas: +1 when an absence starts and -1 when it ends. Absences are
    split at hour boundaries so that each hour can be summed independently.
    """
    hours = inclusive_sequence(floor_to("first_tick", HOUR), "last_tick", HOUR)
    start = greatest("first_tick", "hour")
    end = col("last_tick") + 1
    boundary_events = array(
        struct(start.alias("tick"), lit(1).alias("change")),
        struct(
            when(end < col("hour") + HOUR, end).alias("tick"), lit(-1).alias("change")
        ),
    )
    deltas = absence_intervals.withColumn("hour", explode(hours)).select(
        inline(boundary_events)
    )
    all_ticks = absence_intervals.sparkSession.range(
        span.first_tick, span.last_tick + 1
    ).select(col("id").alias("tick"), lit(0).alias("change"))
    hour_window = Window.partitionBy(floor_to("tick", HOUR)).orderBy("tick")
    is_alarm_tick = (col("tick") - span.first_tick) % alarm_interval == 0
    return (
        deltas.filter(col("tick") <= span.last_tick)
        .unionByName(all_ticks)
        .groupBy("tick")
        .agg(F.sum("change").alias("change"))
        .withColumn("absent_homes", F.sum("change").over(hour_window))
        .select(
            from_epoch_seconds("tick").alias("tick"),
            "absent_homes",
            when(is_alarm_tick, col("absent_homes")).otherwise(0).alias("alarms"),
        )
    )


def sweep_timeouts(
    readings: DataFrame,
    devices: DataFrame,
    span: TimeSpan,
    timeouts: Sequence[int],
    alarm_interval: int = ALARM_INTERVAL,
) -> DataFrame:
    """Compute absence and alarm totals for each timeout in a single pass over the readings.

    Columns: ``timeout_seconds, absences, homes, absent_seconds, alarms``.
    """
    timeout_col = explode(lit(sorted(set(timeouts)))).alias("timeout_seconds")
    candidate_gaps = _find_gaps_since_start(readings, devices, span, min(timeouts))
    totals = (
        _gaps_to_absences(
            candidate_gaps.select("*", timeout_col), span, col("timeout_seconds")
        )
        .groupBy("timeout_seconds")
        .agg(
            count("*").alias("absences"),
            count_distinct("home").alias("homes"),
            F.sum(col("last_tick") - col("first_tick") + 1).alias("absent_seconds"),
            F.sum(_alarm_count(span.first_tick, alarm_interval)).alias("alarms"),
        )
    )
    all_timeouts = readings.sparkSession.range(1).select(timeout_col)
    return all_timeouts.join(totals, "timeout_seconds", "left").fillna(0)


def compute_home_timeouts(
    readings: DataFrame,
    devices: DataFrame,
    span: TimeSpan,
    timeout: int = CARE_TIMEOUT,
    holdout_seconds: int = HOLDOUT_DURATION,
    margin: float = 0.25,
) -> DataFrame:
    """Fit a shorter timeout per home and evaluate it on a holdout period at the end of the span.

    The fitted timeout is ``1 + margin`` times the home's longest gap of over an hour that raised no
    alarm before the holdout period, capped at the global ``timeout``. A home with no such gap keeps
    the global timeout.

    Columns: ``home, timeout_seconds, absences, false_absences``. Of the gaps that start in the
    holdout period, ``absences`` counts those that would be detected sooner, and ``false_absences``
    counts those that would raise an alarm only under the fitted timeout.
    """
    holdout_start = span.last_tick - holdout_seconds
    gap = coalesce("next_heard", lit(span.last_tick + 1)) - col("last_heard")
    baseline_gap = when((col("next_heard") < holdout_start) & (gap <= timeout), gap)
    max_baseline_gap = F.max(baseline_gap).over(Window.partitionBy("home"))
    is_holdout_alarm = (col("last_heard") >= holdout_start) & (
        gap > col("timeout_seconds")
    )
    return (
        _find_gaps_since_start(readings, devices, span, HOUR)
        .withColumn(
            "timeout_seconds",
            least(floor(max_baseline_gap * (1 + margin)), lit(timeout)),
        )
        .groupBy("home", "timeout_seconds")
        .agg(
            count_if(is_holdout_alarm & (gap > timeout)).alias("absences"),
            count_if(is_holdout_alarm & (gap <= timeout)).alias("false_absences"),
        )
    )


def sessionize_activity(
    counts: DataFrame, devices: DataFrame, span: TimeSpan, timeout: int
) -> DataFrame:
    """Group the output of :func:`tick_counts` into activity sessions per home.

    Ticks in the same bucket of ``timeout`` seconds always share a session, so the windows only
    process one row per home and bucket.

    Columns: ``home, first_tick, last_tick, expired_at, mc_count, hw_count``.
    """
    home_window = Window.partitionBy("home").orderBy("first_tick")
    is_new_session = col("first_tick") - lag("last_tick").over(home_window) > timeout
    expiry_tick = col("last_tick") + timeout
    return (
        counts.unionByName(_start_ticks(devices, span), allowMissingColumns=True)
        .groupBy("home", floor_to("tick", timeout))
        .agg(
            F.min("tick").alias("first_tick"),
            F.max("tick").alias("last_tick"),
            *sum_by_kind("readings"),
        )
        .withColumn("after_expiry", is_new_session)
        .withColumn("spell", count_if("after_expiry").over(home_window))
        .groupBy("home", "spell")
        .agg(
            F.min("first_tick").alias("first_tick"),
            F.max("last_tick").alias("last_tick"),
            *(F.sum(name).alias(name) for name in COUNT_COLUMNS.values()),
        )
        .select(
            "home",
            from_epoch_seconds("first_tick").alias("first_tick"),
            from_epoch_seconds("last_tick").alias("last_tick"),
            from_epoch_seconds(when(expiry_tick <= span.last_tick, expiry_tick)).alias(
                "expired_at"
            ),
            *(zeroifnull(name).alias(name) for name in COUNT_COLUMNS.values()),
        )
    )


def state_snapshots(
    counts: DataFrame, devices: DataFrame, span: TimeSpan, timeout: int
) -> DataFrame:
    """Return ``tick, home, mc_count, hw_count`` for every tick at which a home is not absent.

    Counts are cumulative within each session. The windows process at most one row per home and
    tick, which never exceeds the number of output rows for that home.
    """
    count_cols = list(COUNT_COLUMNS.values())
    initial_counts = devices.select(
        lit(span.first_tick).cast("bigint").alias("tick"),
        "home",
        "kind",
        lit(0).alias("readings"),
    )
    home_window = Window.partitionBy("home").orderBy("tick")
    session_window = Window.partitionBy("home", "spell").orderBy("tick")
    valid_until = least(
        lead("tick").over(home_window), col("tick") + timeout, lit(span.last_tick + 1)
    )
    return (
        counts.select(*initial_counts.columns)
        .unionByName(initial_counts)
        .groupBy("home", "tick")
        .agg(*sum_by_kind("readings"))
        .withColumn("holds_until", valid_until)
        .withColumn(
            "after_expiry", col("tick") - lag("tick").over(home_window) > timeout
        )
        .withColumn("spell", count_if("after_expiry").over(home_window))
        .withColumns({name: F.sum(name).over(session_window) for name in count_cols})
        .select(
            explode(inclusive_sequence("tick", col("holds_until") - 1)).alias("tick"),
            "home",
            *count_cols,
        )
        .withColumn("tick", from_epoch_seconds("tick"))
    )


def compute_gap_quantiles(activity: DataFrame) -> DataFrame:
    """Summarize the distribution of gaps, in seconds, between each home's active ticks.

    Columns: ``home, gaps, max_gap, p50, p90, p99``.
    """
    gap = col("next_heard") - col("last_heard")
    quantiles = percentile_approx(gap, [0.5, 0.9, 0.99], accuracy=1000)
    return (
        find_gaps(activity, longer_than=0)
        .filter(col("next_heard").isNotNull())
        .groupBy("home")
        .agg(
            count("*").alias("gaps"),
            F.max(gap).alias("max_gap"),
            *(
                quantiles[index].alias(name)
                for index, name in enumerate(["p50", "p90", "p99"])
            ),
        )
    )


def _start_ticks(devices: DataFrame, span: TimeSpan) -> DataFrame:
    start_ticks = devices.select(
        "home", lit(span.first_tick).cast("bigint").alias("tick")
    )
    return start_ticks.filter(lit(not span.is_empty))


def _find_gaps_since_start(
    readings: DataFrame, devices: DataFrame, span: TimeSpan, longer_than: int
) -> DataFrame:
    activity = downsample_ticks(readings, devices, stretch=longer_than)
    return find_gaps(activity.unionByName(_start_ticks(devices, span)), longer_than)


def _gaps_to_absences(gaps: DataFrame, span: TimeSpan, timeout: Value) -> DataFrame:
    return gaps.withColumns(
        {
            "first_tick": col("last_heard") + timeout,
            "last_tick": coalesce(col("next_heard") - 1, lit(span.last_tick)),
        }
    ).filter(col("first_tick") <= col("last_tick"))


def _first_alarm_tick(start_tick: int, alarm_interval: int) -> Column:
    return col("first_tick") + pmod(start_tick - col("first_tick"), lit(alarm_interval))


def _alarm_count(start_tick: int, alarm_interval: int) -> Column:
    return (
        floor(
            (col("last_tick") - _first_alarm_tick(start_tick, alarm_interval))
            / alarm_interval
        )
        + 1
    )
