"""Parse manually maintained list files into typed registries.

Lines are split at every comma and read verbatim, with no quoting, trimming, header handling or case
normalization. Lines are not deduplicated, so duplicates fan out the readings joined to them.
"""

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    col,
    count,
    explode,
    get,
    lit,
    lower,
    rtrim,
    split,
    when,
)

from hearthwatch.config import DOOR, INFRARED
from hearthwatch.operators.joins import join_lookup


def _parse_field(index: int) -> Column:
    """Extract a field from ``raw_line``, or null if it is missing. Trailing commas are ignored."""
    return get(split(rtrim("raw_line", lit(",")), ","), index)


def _parse_integer_field(index: int) -> Column:
    text = _parse_field(index)
    return when(text.rlike(r"^[+-]?[0-9]+\z"), text.try_cast("int"))


def _is_device_line() -> Column:
    return _parse_field(1).isNotNull()


def _is_card_line() -> Column:
    return _parse_integer_field(1).isNotNull()


def _is_sensor_line() -> Column:
    return (_parse_field(0) != "") & _parse_integer_field(3).isNotNull()


def parse_device_registry(
    door_lines: DataFrame, infrared_lines: DataFrame
) -> DataFrame:
    """Parse ``deveui,home`` lines into ``deveui, kind, home``; the source list sets ``kind``."""
    lines = door_lines.withColumn("kind", lit(DOOR)).unionByName(
        infrared_lines.withColumn("kind", lit(INFRARED))
    )
    return lines.filter(_is_device_line()).select(
        _parse_field(0).alias("deveui"), "kind", _parse_field(1).alias("home")
    )


def parse_card_registry(lines: DataFrame) -> DataFrame:
    """``card_id, flag`` for each line ``card_id,flag`` whose flag is a 32-bit integer."""
    return lines.filter(_is_card_line()).select(
        _parse_field(0).alias("card_id"), _parse_integer_field(1).alias("flag")
    )


def parse_sensor_registry(lines: DataFrame) -> DataFrame:
    """Parse ``sensor_id, block, location, flag`` from lines with an ID and an integer flag."""
    return lines.filter(_is_sensor_line()).select(
        _parse_field(0).alias("sensor_id"),
        _parse_field(1).alias("block"),
        _parse_field(2).alias("location"),
        _parse_integer_field(3).alias("flag"),
    )


def homes(devices: DataFrame) -> DataFrame:
    """Return the distinct ``home`` values in the device registry."""
    return devices.select("home").distinct()


def count_device_lines(devices: DataFrame) -> DataFrame:
    """Count the registry ``lines`` for each distinct ``deveui, kind, home``.

    Joining to this and weighting by ``lines`` gives the same counts as joining to the full
    registry, without the fan-out.
    """
    return devices.groupBy("deveui", "kind", "home").agg(count("*").alias("lines"))


def get_cards_with_flag(cards: DataFrame, flag: int) -> DataFrame:
    """Return the distinct ``card_id`` values with at least one entry for the given flag."""
    return cards.filter(col("flag") == flag).select("card_id").distinct()


def lint(
    door_list: DataFrame,
    infrared_list: DataFrame,
    card_list: DataFrame,
    sensor_list: DataFrame,
) -> DataFrame:
    """Return ``list_name, raw_line, problem, copies`` for each data quality issue in the lists.

    ``unreadable`` marks lines that are dropped on load. ``never_matches`` marks device and sensor
    IDs that are not lowercase and so cannot match the lowercase IDs in messages. ``repeated_id``
    marks IDs that appear on multiple lines of one registry.
    """
    list_specs = [
        ("door_list", "device", door_list, _is_device_line()),
        ("infrared_list", "device", infrared_list, _is_device_line()),
        ("card_list", "card", card_list, _is_card_line()),
        ("sensor_list", "sensor", sensor_list, _is_sensor_line()),
    ]
    labelled_dfs = [
        df.select(
            lit(name).alias("list_name"),
            lit(registry).alias("registry"),
            "raw_line",
            when(is_valid, _parse_field(0)).alias("id"),
        )
        for name, registry, df, is_valid in list_specs
    ]
    lines = (
        reduce(DataFrame.unionByName, labelled_dfs)
        .groupBy("list_name", "registry", "raw_line", "id")
        .agg(count("*").alias("copies"))
    )
    duplicate_ids = (
        lines.groupBy("registry", "id")
        .agg(F.sum("copies").alias("uses"))
        .filter(col("uses") > 1)
    )
    problems = array(
        when(col("id").isNull(), "unreadable"),
        when((col("registry") != "card") & (col("id") != lower("id")), "never_matches"),
        when(col("uses").isNotNull(), "repeated_id"),
    )
    return join_lookup(lines, duplicate_ids, "registry", "id", how="left").select(
        "list_name",
        "raw_line",
        explode(array_compact(problems)).alias("problem"),
        "copies",
    )
