"""Apply card changes to derive the current registry and each card's monitoring history.

A card *entry* is ``card_id, changed_at, change_id, flag``. Entries from the initial card list have
a null timestamp, so they sort first. A dropped card keeps a tombstone entry with a null flag, which
prevents an older, late-arriving change from restoring it.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    expr,
    lit,
    max_by,
    struct,
    when,
    zeroifnull,
)

from hearthwatch.config import HOUR, OLDER_PERSON
from hearthwatch.functions.clock import period_start
from hearthwatch.operators import ordered
from hearthwatch.operators.joins import join_lookup
from hearthwatch.operators.ordered import SLICE

ENTRY_SCHEMA = "card_id string, changed_at timestamp_ntz, change_id bigint, flag int"

_PUT, _DROP = "put", "drop"


def find_invalid_changes(changes: DataFrame) -> DataFrame:
    """Return the distinct invalid changes, each with its rejection ``reason``."""
    return (
        changes.withColumn("reason", _rejection_reason())
        .filter(col("reason").isNotNull())
        .distinct()
    )


def build_initial_entries(cards: DataFrame) -> DataFrame:
    """Build one entry per registered card.

    Conflicting flags resolve to the minimum, which errs on the side of monitoring the card.
    """
    return cards.groupBy("card_id").agg(
        lit(None).cast("timestamp_ntz").alias("changed_at"),
        lit(None).cast("bigint").alias("change_id"),
        F.min("flag").alias("flag"),
    )


def build_change_entries(changes: DataFrame) -> DataFrame:
    """Build one entry per valid change."""
    flag = when(col("change_type") == _PUT, col("flag")).alias("flag")
    return changes.filter(_rejection_reason().isNull()).select(
        "card_id", "changed_at", "change_id", flag
    )


def merge_entries(entries: DataFrame) -> DataFrame:
    """Keep the latest entry for each card, breaking ties by the highest ``change_id``."""
    latest_entry = F.max(struct("changed_at", "change_id", "flag"))
    return (
        entries.groupBy("card_id")
        .agg(latest_entry.alias("entry"))
        .select("card_id", "entry.*")
    )


def get_current_cards(entries: DataFrame) -> DataFrame:
    """``card_id, flag, changed_at`` of the merged entries whose card is still listed."""
    return entries.filter(col("flag").isNotNull()).select(
        "card_id", "flag", "changed_at"
    )


def build_flag_timeline(cards: DataFrame, changes: DataFrame) -> DataFrame:
    """Return ``card_id, changed_at, flag`` with the flag in effect from each change time."""
    return (
        build_initial_entries(cards)
        .unionByName(build_change_entries(changes))
        .groupBy("card_id", "changed_at")
        .agg(max_by("flag", zeroifnull("change_id")).alias("flag"))
    )


def build_flag_history(timeline: DataFrame) -> DataFrame:
    """``card_id, flag, valid_from, valid_to`` for each longest period with one flag."""
    partition_by = ["card_id"]
    order_by = ["changed_at"]
    edits = ordered.with_preceding_aggregates(
        timeline.withColumn(SLICE, period_start(_effective_from(), HOUR)),
        partition_by,
        order_by,
        before=ordered.running_max(struct("changed_at", "flag")),
    )
    transitions = edits.filter(~col("flag").eqNullSafe(col("before.flag")))
    return (
        ordered.with_following_aggregates(
            transitions,
            partition_by,
            order_by,
            valid_to=ordered.running_min(col("changed_at")),
        )
        .filter(col("flag").isNotNull())
        .select("card_id", "flag", col("changed_at").alias("valid_from"), "valid_to")
    )


def filter_monitored_readings(readings: DataFrame, timeline: DataFrame) -> DataFrame:
    """Keep the position readings whose card was flagged as an older person's as of arrival time.

    Readings are deduplicated, with the number of occurrences in ``copies``.
    """
    ever_monitored = (
        timeline.filter(col("flag") == OLDER_PERSON).select("card_id").distinct()
    )
    deduplicated = (
        join_lookup(readings, ever_monitored, "card_id")
        .groupBy(*readings.drop("list_pos").columns)
        .agg(count("*").alias("copies"))
    )
    flag_versions = timeline.select(
        "card_id",
        _effective_from().alias("arrival_ts"),
        struct("changed_at", "flag").alias("fact"),
    )
    readings_with_flag = ordered.greatest_until(
        deduplicated, flag_versions, "card_id", "arrival_ts"
    )
    return readings_with_flag.filter(col("fact.flag") == OLDER_PERSON).drop("fact")


def _rejection_reason() -> Column:
    change_type = col("change_type")
    return (
        when(col("card_id").isNull(), "missing_card")
        .when(col("changed_at").isNull(), "missing_time")
        .when(change_type.isNull() | ~change_type.isin(_PUT, _DROP), "unknown_type")
        .when((change_type == _PUT) & col("flag").isNull(), "missing_flag")
    )


def _effective_from() -> Column:
    return coalesce("changed_at", expr("TIMESTAMP_NTZ '0001-01-01 00:00:00'"))
