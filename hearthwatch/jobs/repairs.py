"""Reprocess quarantined messages with the region rules and correct the stored alarms."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, struct, when

from hearthwatch.config import REGION_INTERVAL
from hearthwatch.functions.clock import epoch_seconds, from_epoch_seconds
from hearthwatch.operators import events, messages, region
from hearthwatch.operators.joins import join_lookup
from hearthwatch.operators.messages import MESSAGE_KEY
from hearthwatch.sinks.upserts import UpsertTable
from hearthwatch.sources.history import MessageHistory
from hearthwatch.sources.lists import ListFiles
from hearthwatch.storage import materialize

_ALARM_KEY = ["time_ms", *events.REGION_FIELDS_WITH_BLOCK]
_ALARM_SCHEMA = (
    "time_ms bigint, card_id string, block string, sensor_id string, mode string, ts string, "
    "standing bigint"
)
_REJECT_SCHEMA = (
    "msg_partition bigint, msg_offset bigint, released boolean, arrival_ts timestamp_ntz, "
    "payload string, reason string"
)


def redrive_dead_letters(
    spark: SparkSession,
    archive: str,
    lists: ListFiles,
    output: str,
    quarantine: str,
    interval: int = REGION_INTERVAL,
) -> DataFrame:
    """Repair messages with a bad timestamp and return the ``added`` and ``withdrawn`` alarms.

    A repaired message uses its arrival time as its event time. New tables at ``output`` and
    ``quarantine`` are initialized from the archive's alarms and rejects. A repair can change any
    later alarm for its cards, so the full history is recomputed for the affected cards only.

    Alarms are corrected before the messages are released from quarantine, so the job is
    idempotent: a retry or rerun applies only the remaining changes.
    """
    history = MessageHistory(spark, archive, lists)
    alarms = _alarm_table(spark, output)
    rejects = _reject_table(spark, quarantine)
    if not alarms.exists():
        alarms.upsert(_build_region_alarms(history.sightings, interval))
    if not rejects.exists():
        rejects.upsert(
            messages.find_dead_letters(history.to_parse).withColumn(
                "released", lit(False)
            )
        )

    repairable = materialize(rejects.read().filter(col("reason") == "bad_timestamp"))
    arrival_ts = from_epoch_seconds(epoch_seconds("arrival_ts"))
    repaired = messages.explode_card_readings(
        messages.parse_position_reports(repairable, read_ts=arrival_ts)
    )
    affected_cards = materialize(
        repaired.filter(~col("released")).select("card_id").distinct()
    )
    sightings = region.build_weighted_sightings(
        history.position_readings.unionByName(repaired.drop("released", "reason")),
        join_lookup(history.cards, affected_cards, "card_id"),
        history.sensors,
    )
    retractions = join_lookup(alarms.read(), affected_cards, "card_id").withColumn(
        "standing", lit(-1)
    )
    corrections = materialize(
        _merge_alarm_corrections(
            _build_region_alarms(sightings, interval).unionByName(retractions)
        )
    )
    if not corrections.isEmpty():
        alarms.upsert(corrections)

    unreleased = repairable.filter(~col("released"))
    if not unreleased.isEmpty():
        rejects.upsert(unreleased.withColumn("released", lit(True)))
    correction_type = when(col("standing") > 0, "added").otherwise("withdrawn")
    return corrections.select(correction_type.alias("correction"), *_ALARM_KEY)


def read_active_alarms(spark: SparkSession, output: str) -> DataFrame:
    """Read the stored alarms with all corrections applied."""
    return _alarm_table(spark, output).read().select(*_ALARM_KEY)


def read_quarantined_records(spark: SparkSession, quarantine: str) -> DataFrame:
    """Read the deduplicated rejected records that have not been released from quarantine."""
    return (
        _reject_table(spark, quarantine)
        .read()
        .filter(~col("released"))
        .drop("released")
    )


def _alarm_table(spark: SparkSession, path: str) -> UpsertTable:
    return UpsertTable(spark, path, _ALARM_SCHEMA, _ALARM_KEY, _merge_alarm_corrections)


def _reject_table(spark: SparkSession, path: str) -> UpsertTable:
    return UpsertTable(spark, path, _REJECT_SCHEMA, MESSAGE_KEY, _merge_rejects)


def _build_region_alarms(sightings: DataFrame, interval: int) -> DataFrame:
    alarms = events.build_region_events(
        region.alarms(sightings, interval), interval, _ALARM_KEY[1:]
    )
    return alarms.select(*_ALARM_KEY, lit(1).alias("standing"))


def _merge_alarm_corrections(rows: DataFrame) -> DataFrame:
    """Sum ``standing`` per alarm (+1 raised, -1 withdrawn) and drop alarms that net to zero."""
    return (
        rows.groupBy(*_ALARM_KEY)
        .agg(F.sum("standing").alias("standing"))
        .filter("standing != 0")
    )


def _merge_rejects(rows: DataFrame) -> DataFrame:
    reject = F.max(struct("released", "arrival_ts", "payload", "reason")).alias(
        "reject"
    )
    return rows.groupBy(*MESSAGE_KEY).agg(reject).select(*MESSAGE_KEY, "reject.*")
