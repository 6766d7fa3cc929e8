"""Reports for carers: resident locations, absence causes, response times and coverage gaps."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    bool_and,
    bool_or,
    col,
    count,
    count_if,
    explode,
    greatest,
    lit,
    lower,
    struct,
    when,
)

from hearthwatch.config import DOOR, INFRARED, OLDER_PERSON
from hearthwatch.functions.clock import (
    epoch_seconds,
    from_epoch_seconds,
    seconds_between,
)
from hearthwatch.operators import ordered, presence, registry
from hearthwatch.operators.joins import join_lookup
from hearthwatch.operators.region import sighting_rank
from hearthwatch.storage import materialize


def find_absence_locations(
    absences: DataFrame, residents: DataFrame, sightings: DataFrame
) -> DataFrame:
    """Find each resident's last known location as of the start of each absence.

    Columns: ``home, absent_from, older_id, seen_at, block, location, flag``. A sighting is eligible
    only if both its arrival time and its sensor timestamp are at or before ``absent_from``.
    """
    cards = residents.select("home", "card_id").dropna().distinct()
    absence_starts = absences.select("home", "absent_from")
    absence_cards = materialize(join_lookup(absence_starts, cards, "home", how="left"))
    resident_sightings = join_lookup(
        sightings, absence_cards.select("card_id").distinct(), "card_id"
    ).select(
        "card_id",
        greatest("arrival_ts", "read_ts").alias("absent_from"),
        sighting_rank().dropFields("location", "sensor_id").alias("rank"),
        "block",
        "location",
    )
    locations = resident_sightings.withColumn(
        "fact", struct("rank", "block", "location")
    )
    return ordered.greatest_until(
        absence_cards, locations, "card_id", "absent_from"
    ).select(
        "home",
        "absent_from",
        col("card_id").alias("older_id"),
        col("fact.rank.read_ts").alias("seen_at"),
        "fact.block",
        "fact.location",
        "fact.rank.flag",
    )


def compute_response_times(absences: DataFrame, checks: DataFrame) -> DataFrame:
    """Join each absence to the first visit during it, adding ``check_id, wait_seconds, needed_help``."""
    visits = checks.select(
        "home",
        col("checked_at").alias("absent_from"),
        struct("checked_at", "check_id", "needed_help").alias("fact"),
    )
    absence_periods = absences.select("home", "absent_from", "back_at")
    is_during_absence = col("back_at").isNull() | (
        col("fact.checked_at") < col("back_at")
    )
    return (
        ordered.least_from(absence_periods, visits, "home", "absent_from")
        .withColumn("visit", when(is_during_absence, col("fact")))
        .select(
            *absence_periods.columns,
            "visit.check_id",
            seconds_between("absent_from", "visit.checked_at").alias("wait_seconds"),
            "visit.needed_help",
        )
    )


def classify_absence_causes(
    absences: DataFrame,
    readings: DataFrame,
    devices: DataFrame,
    battery_levels: DataFrame,
    battery_threshold: float = 10.0,
) -> DataFrame:
    """Classify each absence by the first benign cause that the data supports.

    Columns: ``home, absent_from, cause, best_battery``. Only devices that had reported before the
    absence are considered. Causes are checked in this order:

    - ``never_heard``: no device had reported.
    - ``flat_battery``: every device has a battery level, the latest at most ``battery_threshold``.
    - ``went_out``: a door reported last, though an infrared detector could have shown later motion.
    - ``unexplained``: none of the above. These homes should be visited first.

    ``battery_levels`` is the output of ``metrics.extract_battery_levels``.
    """
    absences = materialize(absences.select("home", "last_heard", "absent_from"))
    home_readings = presence.home_readings(readings, devices).withColumn(
        "last_heard", from_epoch_seconds(epoch_seconds("arrival_ts"))
    )
    first_seen = home_readings.groupBy("home", "deveui", "kind").agg(
        F.min("last_heard").alias("first_heard")
    )
    seen_devices = join_lookup(first_seen, absences, "home").filter(
        "first_heard <= last_heard"
    )
    battery_history = battery_levels.select(
        col("device_id").alias("deveui"),
        col("record_ts").alias("absent_from"),
        struct("record_ts", "record_id", "level").alias("fact"),
    )
    device_summary = (
        ordered.greatest_until(seen_devices, battery_history, "deveui", "absent_from")
        .groupBy("home", "last_heard")
        .agg(
            F.max("fact.level").alias("best_battery"),
            (count_if(col("fact.level") <= battery_threshold) == count("*")).alias(
                "all_flat"
            ),
            bool_or(col("kind") == INFRARED).alias("has_detector"),
        )
    )
    tick_summary = home_readings.groupBy("home", "last_heard").agg(
        bool_and(col("kind") == DOOR).alias("door_only")
    )
    cause = (
        when(col("door_only").isNull(), "never_heard")
        .when(col("all_flat"), "flat_battery")
        .when(col("door_only") & col("has_detector"), "went_out")
        .otherwise("unexplained")
    )
    return (
        absences.join(device_summary, ["home", "last_heard"], "left")
        .join(tick_summary, ["home", "last_heard"], "left")
        .select("home", "absent_from", cause.alias("cause"), "best_battery")
    )


def find_coverage_gaps(
    devices: DataFrame, residents: DataFrame, cards: DataFrame
) -> DataFrame:
    """Return ``home, gap`` for each monitoring requirement that a known home does not meet.

    ``no_door`` and ``no_infrared``: no device of that kind is registered under an id that a message
    can match, meaning one that is lowercase, non-empty, and free of quotes and spaces.
    ``no_watched_card``: no resident has a card that is registered as an older person's.
    """
    monitored_cards = registry.get_cards_with_flag(cards, OLDER_PERSON).withColumn(
        "has", lit("card")
    )
    resident_cards = join_lookup(
        residents.dropna(subset=["home"]), monitored_cards, "card_id", how="left"
    )
    has_valid_chars = col("deveui").rlike(r"""^[^\p{Z}\p{C}"']+\z""")
    usable_kind = when(
        has_valid_chars & (col("deveui") == lower("deveui")), col("kind")
    )
    requirements = {"no_door": DOOR, "no_infrared": INFRARED, "no_watched_card": "card"}
    gaps = [
        when(count_if(col("has") == kind) == 0, gap)
        for gap, kind in requirements.items()
    ]
    return (
        devices.select("home", usable_kind.alias("has"))
        .unionByName(resident_cards.select("home", "has"))
        .groupBy("home")
        .agg(array_compact(array(*gaps)).alias("gaps"))
        .select("home", explode("gaps").alias("gap"))
    )
