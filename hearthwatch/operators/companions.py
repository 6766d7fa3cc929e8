"""Find cards that regularly co-occur in the same message, and the groups that they form.

A *card set* is a distinct set of registered cards reported together at least once on a given day.
Small sets are expanded directly into pairs, a bounded number per card. Large sets (*crowds*) are
only searched for pairs that can still qualify, so the cost of one huge set is linear in its size.
"""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    ceil,
    coalesce,
    col,
    collect_set,
    count,
    count_distinct,
    desc,
    explode,
    lit,
    pmod,
    posexplode,
    row_number,
    sequence,
    sha2,
    size,
    sort_array,
    struct,
    to_json,
    unhex,
    when,
    xxhash64,
)

from hearthwatch.config import OLDER_PERSON
from hearthwatch.operators.graphs import connected_components
from hearthwatch.operators.joins import join_lookup
from hearthwatch.operators.messages import ARRIVAL_ORDER, explode_card_readings
from hearthwatch.storage import materialize, scratch_tables

_PAIR_KEY = ["card_a", "card_b"]
_MEETING_COLUMNS = [*_PAIR_KEY, "day", "messages", "last_ts"]
_CARDS_PER_TILE = 128


def find_companion_pairs(
    reports: DataFrame, cards: DataFrame, min_days: int = 3, crowd_size: int = 16
) -> DataFrame:
    """Find the pairs of cards that co-occur on at least ``min_days`` days.

    Columns: ``card_a, card_b, meeting_days, messages, last_ts``. ``crowd_size`` only selects between
    the two pairing strategies. The result is exact for any value.
    """
    card_sets = materialize(_group_cards_by_message(reports, cards))
    meetings = _find_small_group_meetings(card_sets.filter(col("size") < crowd_size))
    crowds = card_sets.filter(col("size") >= crowd_size)
    if not crowds.isEmpty():
        members = materialize(_explode_crowd_members(crowds))
        candidates = meetings.select(*_PAIR_KEY).unionByName(
            _find_crowd_candidate_pairs(members, min_days)
        )
        meetings = meetings.unionByName(
            _find_crowd_meetings(members, candidates.distinct())
        )
    return (
        meetings.groupBy(*_PAIR_KEY)
        .agg(
            count_distinct("day").alias("meeting_days"),
            F.sum("messages").alias("messages"),
            F.max("last_ts").alias("last_ts"),
        )
        .filter(col("meeting_days") >= min_days)
    )


def find_companion_groups(pairs: DataFrame, cards: DataFrame) -> DataFrame:
    """Return ``card_id, is_older, group_id, group_size`` per registered card, including singletons."""
    with scratch_tables(pairs.sparkSession) as store:
        components = connected_components(pairs.select(*_PAIR_KEY), store)
        card_groups = materialize(components.toDF("card_id", "group_id"))
    group_sizes = card_groups.groupBy("group_id").agg(
        (count("*") + 1).alias("group_size")
    )
    members = (
        cards.groupBy("card_id")
        .agg(bool_or(col("flag") == OLDER_PERSON).alias("is_older"))
        .join(card_groups, "card_id", "left")
        .withColumn("group_id", coalesce("group_id", "card_id"))
    )
    return (
        join_lookup(members, group_sizes, "group_id", how="left")
        .select("card_id", "is_older", "group_id", "group_size")
        .fillna({"group_size": 1})
    )


def _group_cards_by_message(reports: DataFrame, cards: DataFrame) -> DataFrame:
    multi_card_readings = explode_card_readings(reports.filter(size("card_ids") > 1))
    return (
        join_lookup(multi_card_readings, cards.select("card_id").distinct(), "card_id")
        .groupBy(*ARRIVAL_ORDER)
        .agg(sort_array(collect_set("card_id")).alias("cards"))
        .filter(size("cards") > 1)
        .groupBy("cards", col("arrival_ts").cast("date").alias("day"))
        .agg(count("*").alias("messages"), F.max("arrival_ts").alias("last_ts"))
        .withColumn("size", size("cards"))
    )


def _find_small_group_meetings(card_sets: DataFrame) -> DataFrame:
    return (
        card_sets.select("*", posexplode("cards").alias("lesser_cards", "card_b"))
        .withColumn("card_a", explode(F.slice("cards", 1, col("lesser_cards"))))
        .select(*_MEETING_COLUMNS)
    )


def _explode_crowd_members(crowds: DataFrame) -> DataFrame:
    crowd_id = unhex(sha2(to_json(struct("day", "cards")), 256))
    return (
        crowds.withColumn("crowd", crowd_id)
        .withColumn("card", explode("cards"))
        .drop("cards")
    )


def _find_crowd_candidate_pairs(members: DataFrame, min_days: int) -> DataFrame:
    """Use prefix filtering to find a superset of the pairs that share crowds on ``min_days`` days.

    Given the smallest crowd that such a pair shares, both cards appear in crowds at least as large
    on ``min_days`` days, so only members that meet this condition need to be paired. Large crowds
    are split into tiles to salt the self-join and spread it across tasks.
    """
    size_desc_window = Window.partitionBy("card").orderBy(desc("reach"), "day")
    size_limits = (
        members.groupBy("card", "day")
        .agg(F.max("size").alias("reach"))
        .withColumn("place", row_number().over(size_desc_window))
        .filter(col("place") == min_days)
        .select("card", "reach")
    )
    eligible_members = join_lookup(members, size_limits, "card").filter(
        col("size") <= col("reach")
    )
    num_tiles = ceil(col("size") / _CARDS_PER_TILE)
    salt = pmod(xxhash64("card"), num_tiles).alias("tile")
    all_salts = explode(sequence(lit(0), num_tiles - 1)).alias("tile")
    partners = eligible_members.select("crowd", all_salts, col("card").alias("card_b"))
    return (
        eligible_members.select("crowd", salt, col("card").alias("card_a"))
        .hint("merge")
        .join(partners, ["crowd", "tile"])
        .filter(col("card_a") < col("card_b"))
        .select(*_PAIR_KEY)
    )


def _find_crowd_meetings(members: DataFrame, candidates: DataFrame) -> DataFrame:
    """Find the crowds that each candidate pair shares, joining first on the card in fewer crowds."""
    crowd_counts = members.groupBy("card").count()
    a_is_rarer = col("crowds_a") <= col("crowds_b")
    pairs_with_counts = join_lookup(
        candidates, crowd_counts.toDF("card_a", "crowds_a"), "card_a"
    )
    probe_pairs = join_lookup(
        pairs_with_counts, crowd_counts.toDF("card_b", "crowds_b"), "card_b"
    ).select(
        *_PAIR_KEY,
        when(a_is_rarer, col("card_a")).otherwise(col("card_b")).alias("card"),
        when(a_is_rarer, col("card_b")).otherwise(col("card_a")).alias("partner"),
    )
    partners = members.select("crowd", col("card").alias("partner"))
    shared_crowds = join_lookup(probe_pairs, members, "card").join(
        partners, ["crowd", "partner"]
    )
    return shared_crowds.select(*_MEETING_COLUMNS)
