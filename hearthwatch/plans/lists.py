"""Plans for the manually maintained lists and their change history."""

from pyspark.sql import DataFrame, SparkSession

from hearthwatch.jobs import records
from hearthwatch.operators import card_edits, care, presence, registry
from hearthwatch.sources.lists import DEVICE_LISTS, LIST_NAMES
from hearthwatch.sources.tables import Tables
from hearthwatch.storage import new_scratch_path


def device_registry(spark: SparkSession, folder: str) -> DataFrame:
    """Load each home's door and infrared devices from their list files."""
    lists = Tables(spark, folder).text_lists(*DEVICE_LISTS)
    return records.store_device_registry(spark, lists, new_scratch_path(spark))


def card_registry(spark: SparkSession, folder: str) -> DataFrame:
    """Load cards from their list file, with the flag that identifies older people."""
    lists = Tables(spark, folder).text_lists("card_list")
    return records.store_card_registry(spark, lists, new_scratch_path(spark))


def sensor_registry(spark: SparkSession, folder: str) -> DataFrame:
    """Load positioning sensors from their list file, with block, location and side."""
    lists = Tables(spark, folder).text_lists("sensor_list")
    return records.store_sensor_registry(spark, lists, new_scratch_path(spark))


def registry_lint(spark: SparkSession, folder: str) -> DataFrame:
    """Report list lines that are dropped on load, never match a message, or cause join fan-out."""
    return registry.lint(*map(Tables(spark, folder).read, LIST_NAMES))


def home_initial_state(spark: SparkSession, folder: str) -> DataFrame:
    """Return the presence job's initial counts for each registered home."""
    return presence.build_initial_state(Tables(spark, folder).lists.devices(spark))


def home_coverage_gaps(spark: SparkSession, folder: str) -> DataFrame:
    """Find homes that lack a usable door sensor, an infrared detector or a monitored card."""
    tables = Tables(spark, folder)
    devices = tables.lists.devices(spark)
    cards = tables.lists.cards(spark)
    return care.find_coverage_gaps(devices, tables.read("home_residents"), cards)


def card_registry_merge(spark: SparkSession, folder: str) -> DataFrame:
    """Merge all card changes into the stored card registry and return the result."""
    tables = Tables(spark, folder)
    return records.apply_card_changes(
        spark,
        tables.read("card_changes"),
        tables.lists,
        new_scratch_path(spark),
        new_scratch_path(spark),
    )


def card_flag_history(spark: SparkSession, folder: str) -> DataFrame:
    """Return each card's flag history as validity intervals."""
    tables = Tables(spark, folder)
    timeline = card_edits.build_flag_timeline(
        tables.lists.cards(spark), tables.read("card_changes")
    )
    return card_edits.build_flag_history(timeline)
