"""Presence rules for a stream of home readings. Results match ``operators.presence``."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    arrays_zip,
    coalesce,
    col,
    collect_list,
    collect_set,
    concat,
    explode,
    inline,
    lit,
    pmod,
    posexplode,
    struct,
    when,
    xxhash64,
    zeroifnull,
)

from hearthwatch.config import DOOR, INFRARED
from hearthwatch.functions.clock import (
    MICROS_PER_SECOND,
    epoch_micros,
    floor_to,
    from_epoch_micros,
    from_epoch_seconds,
    add_seconds,
)
from hearthwatch.operators import presence, registry
from hearthwatch.operators.joins import join_lookup
from hearthwatch.streaming import home_rules
from hearthwatch.streaming.consumer import arrival_window, window_start_second
from hearthwatch.streaming.state import StateSettings, apply_stateful_rule

# At ``tick`` a home is added to the lists (``listed`` is 1), is removed (-1), or shows activity (0).
# ``heard`` is null unless an added home carries over its last activity time.
SEED_SCHEMA = "home string, tick bigint, listed bigint, heard bigint"

_TICK_SECONDS = 1
_BUCKETS_PER_GROUP = 16


def build_cold_state(devices: DataFrame, start_tick: int) -> DataFrame:
    """Build seeds that mark every registered home as active at ``start_tick``."""
    return _seeds(registry.homes(devices), start_tick, 1)


def build_warm_state(
    activity: DataFrame,
    devices: DataFrame,
    history_start: int,
    start_tick: int,
    timeout: int,
) -> DataFrame:
    """Build seeds from archived activity as of ``start_tick``, so that inactivity carries over.

    Archived ticks after the start take effect when event time reaches them. Only the first and
    last tick of each ``timeout``-second window are needed for that.
    """
    baseline = devices.select("home", lit(history_start).cast("bigint").alias("tick"))
    window_start = when(col("tick") > start_tick, floor_to("tick", timeout))
    is_past = col("stretch").isNull()
    tick = col("tick")
    boundary_ticks = array_distinct(array(F.max("tick"), F.min("tick")))
    ticks = (
        activity.withColumn("stretch", window_start)
        .unionByName(baseline, allowMissingColumns=True)
        .groupBy("home", "stretch")
        .agg(F.slice(boundary_ticks, 1, when(is_past, 1).otherwise(2)).alias("ticks"))
        .withColumn("tick", explode("ticks"))
    )
    effective_tick = when(is_past, start_tick).otherwise(tick)
    return _seeds(ticks, effective_tick, is_past, when(is_past, tick))


def build_registry_updates(
    seeds: DataFrame, devices: DataFrame, tick: int
) -> DataFrame:
    """Build the additional seeds that reconcile the listed homes with ``devices`` at ``tick``."""
    negated_seeds = seeds.filter(col("tick") <= tick).withColumn(
        "listed", -col("listed")
    )
    deltas = (
        negated_seeds.unionByName(build_cold_state(devices, tick))
        .groupBy("home")
        .sum("listed")
    )
    return _seeds(deltas, tick, col("sum(listed)")).filter(col("listed") != 0)


def detect_absence_intervals(
    home_readings: DataFrame,
    seeds: DataFrame,
    rule: home_rules.AbsenceRule,
    settings: StateSettings,
) -> DataFrame:
    """Emit absence intervals incrementally, with the columns of ``presence.absences``.

    State store overhead is per row, so an open tick has one row per group of a few thousand homes
    rather than one per home. The number of groups scales with the registry, and each group
    deduplicates its readings by home.
    """
    group_id = pmod(xxhash64("home"), lit(settings.buckets // _BUCKETS_PER_GROUP + 1))
    is_seed = col("listed").isNotNull()
    per_tick = _aggregate_per_tick(
        home_readings.unionByName(seeds, allowMissingColumns=True).withColumn(
            "group", group_id
        ),
        settings,
        collect_list(when(is_seed, struct("home", "heard", "listed"))).alias("seeds"),
        collect_set(when(~is_seed, col("home"))).alias("homes"),
        key="group",
    )
    homes = concat("seeds.home", "homes").alias("home")
    entries = arrays_zip(homes, "seeds.heard", "seeds.listed")
    rule_input = per_tick.select(inline(entries), "tick").withColumns(
        {"heard": coalesce("heard", "tick"), "listed": zeroifnull("listed")}
    )
    return apply_stateful_rule(rule_input, _TICK_SECONDS, rule, settings)


def build_absence_notices(intervals: DataFrame, timeout: int) -> DataFrame:
    """Build a ``raised`` notice when an absence starts and a ``cleared`` notice when it ends.

    Output columns are ``home, tick, notice, silent_seconds``.
    """
    is_absence_start = col("first_tick") == col("last_heard") + timeout
    notices = array(
        struct(
            when(is_absence_start, col("first_tick")).alias("at"),
            lit("raised").alias("notice"),
        ),
        struct(col("next_heard").alias("at"), lit("cleared").alias("notice")),
    )
    return (
        intervals.select("home", "last_heard", inline(notices))
        .filter(col("at").isNotNull())
        .select(
            "home",
            from_epoch_seconds("at").alias("tick"),
            "notice",
            (col("at") - col("last_heard")).alias("silent_seconds"),
        )
    )


def compute_running_counts(
    home_readings: DataFrame, seeds: DataFrame, timeout: int, settings: StateSettings
) -> DataFrame:
    """Compute ``tick, home, kind, running_count`` per session. An empty kind marks its expiry."""
    seeded_readings = home_readings.unionByName(
        seeds.filter(col("listed") > 0), allowMissingColumns=True
    )
    per_tick = _aggregate_per_tick(
        seeded_readings, settings, *presence.sum_by_kind("lines")
    ).fillna(0)
    return apply_stateful_rule(
        per_tick, _TICK_SECONDS, home_rules.RunningCountRule(timeout), settings
    ).select(from_epoch_seconds("tick").alias("tick"), "home", "kind", "running_count")


def with_detector(devices: DataFrame) -> DataFrame:
    """Filter to devices in homes with an infrared detector. Other homes cannot report motion."""
    return join_lookup(
        devices, registry.homes(devices.filter(col("kind") == INFRARED)), "home"
    )


def detect_doors_without_motion(
    home_readings: DataFrame, wait: int, settings: StateSettings
) -> DataFrame:
    """Find door readings that are not followed by an infrared reading within ``wait`` seconds.

    Output columns are ``home, door_ts, decided_at``.
    """
    arrival = epoch_micros("arrival_ts")
    motion = when(col("kind") == INFRARED, arrival)
    per_tick = _aggregate_per_tick(
        home_readings,
        settings,
        array(F.min(motion), F.max(motion)).alias("motions"),
        collect_set(when(col("kind") == DOOR, arrival)).alias("doors"),
    )
    pending_doors = F.filter(
        "doors", lambda door: door >= coalesce(col("motions")[1], door)
    )
    rule_input = (
        per_tick.select(
            "home", posexplode(concat("motions", pending_doors)).alias("at", "micros")
        )
        .select("home", "micros", (col("at") > 1).alias("is_door"))
        .dropna()
    )
    return (
        apply_stateful_rule(
            rule_input, _TICK_SECONDS, home_rules.DoorWithoutMotionRule(wait), settings
        )
        .select("home", from_epoch_micros("micros").alias("door_ts"))
        .withColumn("decided_at", add_seconds("door_ts", wait))
    )


def _seeds(
    homes: DataFrame,
    tick: Column | int,
    listed: Column | int,
    heard: Column | None = None,
) -> DataFrame:
    values = {"tick": tick, "listed": listed, "heard": heard}
    columns = (lit(value).cast("bigint").alias(name) for name, value in values.items())
    return homes.select("home", *columns)


def _aggregate_per_tick(
    df: DataFrame, settings: StateSettings, *aggregates: Column, key: str = "home"
) -> DataFrame:
    """Aggregate by key and tick. Seeds after the end of the topic are dropped."""
    per_tick = df.groupBy(key, arrival_window(_TICK_SECONDS)).agg(*aggregates)
    per_tick = per_tick.withColumn("tick", window_start_second()).drop("window")
    return per_tick.filter(col("tick") <= settings.end_micros // MICROS_PER_SECOND)
