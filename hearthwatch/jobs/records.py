"""Batch jobs that maintain the operational tables: the archive, registries and device metrics."""

import uuid
from datetime import UTC, datetime

from pyspark.sql import DataFrame, SparkSession

from hearthwatch.operators import card_edits, metrics, registry
from hearthwatch.operators.card_edits import ENTRY_SCHEMA
from hearthwatch.sinks.archive import MessageArchive
from hearthwatch.sinks.tables import replace_table
from hearthwatch.sinks.upserts import UpsertTable
from hearthwatch.sources.lists import LINE_SCHEMA, LIST_NAMES, ListFiles
from hearthwatch.storage import Location


def merge_into_archive(
    spark: SparkSession, messages: DataFrame, output: str, origin: str = "topic"
) -> DataFrame:
    """Insert messages missing from the archive at ``output`` and return its daily summary."""
    archive = MessageArchive(spark, output)
    archive.merge(messages, origin)
    return archive.summary(added_by=origin)


def store_device_registry(
    spark: SparkSession, lists: ListFiles, output: str
) -> DataFrame:
    """Load the door and infrared lists into a table, replacing the previous one."""
    return replace_table(lists.devices(spark), output)


def store_card_registry(
    spark: SparkSession, lists: ListFiles, output: str
) -> DataFrame:
    """Load the card list into a table, replacing the previous one."""
    return replace_table(lists.cards(spark), output)


def store_sensor_registry(
    spark: SparkSession, lists: ListFiles, output: str
) -> DataFrame:
    """Load the positioning sensor list into a table, replacing the previous one."""
    return replace_table(lists.sensors(spark), output)


def edit_lists(spark: SparkSession, lists: ListFiles, effective: datetime) -> DataFrame:
    """Publish the given lists to running jobs as an edit and return the lines that fail linting.

    The jobs must watch the same edits directory. A naive ``effective`` datetime is treated as UTC.
    """
    edited_lists = {
        name: lists.lines(spark, name) for name in LIST_NAMES if getattr(lists, name)
    }
    effective_tick = int(effective.replace(tzinfo=effective.tzinfo or UTC).timestamp())
    lists.store_edit(spark, effective_tick, **edited_lists)
    empty_lists = dict.fromkeys(LIST_NAMES, spark.createDataFrame([], LINE_SCHEMA))
    return registry.lint(**empty_lists | edited_lists)


def apply_card_changes(
    spark: SparkSession,
    changes: DataFrame,
    lists: ListFiles,
    output: str,
    quarantine: str,
) -> DataFrame:
    """Upsert card changes into the table at ``output`` and return the current cards.

    A new table is initialized from the card list. Changes may be out of order or duplicated.
    Invalid changes are appended to ``quarantine`` unless they are already there.
    """
    table = UpsertTable(
        spark, output, ENTRY_SCHEMA, ["card_id"], card_edits.merge_entries
    )
    if not table.exists():
        table.upsert(card_edits.build_initial_entries(lists.cards(spark)), "list")

    invalid = card_edits.find_invalid_changes(changes)
    quarantined = spark.read.schema(invalid.schema).parquet(
        Location(spark, quarantine).make_folder().path
    )
    invalid.join(quarantined, "change_id", "left_anti").write.parquet(
        quarantine, mode="append"
    )

    table.upsert(card_edits.build_change_entries(changes), uuid.uuid4().hex)
    return card_edits.get_current_cards(table.read())


def upsert_latest_metrics(
    spark: SparkSession, records: DataFrame, output: str
) -> DataFrame:
    """Upsert health records into the table of latest metrics per device and return the table.

    Records may be out of order or duplicated.
    """
    keys = ["device_id", "metric"]
    table = UpsertTable(
        spark, output, metrics.LATEST_SCHEMA, keys, metrics.merge_latest
    )
    table.upsert(metrics.build_latest_updates(records), uuid.uuid4().hex)
    return table.read()
