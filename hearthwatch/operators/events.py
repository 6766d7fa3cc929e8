"""Alarm events and their wire format, one JSON object per event::

    {"time": 1742169592000, "eventType": 2, "extend": {"address": "...", "older_id": "tbd"}}

``time`` is the tick or the end of the batch in epoch milliseconds, never the wall clock, so an
event that is resent after a failure is identical.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, from_json, lit, struct, to_json

from hearthwatch.config import PRESENCE_EVENT, REGION_EVENT, UNKNOWN_RESIDENT
from hearthwatch.functions.clock import format_timestamp

EVENT_SCHEMA = "time bigint, eventType int, extend map<string, string>"
PRESENCE_FIELDS = ["address", "older_id"]
REGION_FIELDS = ["card_id", "sensor_id", "mode", "ts"]
REGION_FIELDS_WITH_BLOCK = ["card_id", "block", "sensor_id", "mode", "ts"]

_HEADER_COLUMNS = ["time_ms", "event_type"]


def build_presence_events(alarms: DataFrame) -> DataFrame:
    """Build a ``time_ms, event_type, address, older_id`` event for each ``home, tick`` alarm."""
    return alarms.select(
        *_build_header(col("tick"), PRESENCE_EVENT),
        col("home").alias("address"),
        lit(UNKNOWN_RESIDENT).alias("older_id"),
    )


def build_region_events(
    alarms: DataFrame, interval: int, fields: Sequence[str] = REGION_FIELDS
) -> DataFrame:
    """Build an event with ``time_ms, event_type`` and ``fields`` for each compacted crossing."""
    return alarms.withColumn("ts", format_timestamp("read_ts")).select(
        *_build_header(col("batch") + interval, REGION_EVENT), *fields
    )


def serialize_events(events: DataFrame) -> Column:
    """Return a column of JSON-encoded events, with all non-header columns nested in ``extend``."""
    fields = events.drop(*_HEADER_COLUMNS).columns
    event = struct(
        col("time_ms").alias("time"),
        col("event_type").alias("eventType"),
        struct(*fields).alias("extend"),
    )
    return to_json(event).alias("value")


def deserialize_events(raw_events: DataFrame, fields: Sequence[str]) -> DataFrame:
    """Parse the JSON events in ``value``. Missing fields are null."""
    event = col("event")
    return raw_events.select(from_json("value", EVENT_SCHEMA).alias("event")).select(
        event["time"].alias("time_ms"),
        event["eventType"].alias("event_type"),
        *(event["extend"][name].alias(name) for name in fields),
    )


def _build_header(epoch_seconds: Column, event_type: int) -> list[Column]:
    return [
        (epoch_seconds * 1000).alias("time_ms"),
        lit(event_type).alias("event_type"),
    ]
