"""Parse raw topic messages into readings. The parsers accept batch and streaming DataFrames."""

from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, explode_outer, inline, lower, posexplode, when

from hearthwatch.config import DOOR_APP, INFRARED_APP, POSITION_APP, POSITION_TYPE
from hearthwatch.functions import json

MESSAGE_KEY = ["msg_partition", "msg_offset"]
ARRIVAL_ORDER = ["arrival_ts", *MESSAGE_KEY]
DEAD_LETTER_REASONS = [
    "bad_json",
    "missing_field",
    "bad_ids",
    "missing_type",
    "bad_timestamp",
]

# Device timestamp format, e.g. 2025-03-05T02:17:05.854Z.
_DEVICE_TIME_PATTERN = (
    r"^(?!0000)[0-9]{4}-[0-9]{2}-[0-9]{2}T[0-9]{2}:[0-9]{2}:[0-9]{2}\.[0-9]{3}Z\z"
)

_HEADER_SCHEMA = "deveui string, appId string, timestamp string"
_POSITION_SCHEMA = f"{_HEADER_SCHEMA}, dataDecode struct<type: string, values: struct<ids: array<string>>>"
_CARD_IDS_PATH = ("dataDecode", "values", "ids")
_VALUES_SCHEMA = "dataDecode struct<values: map<string, string>>"


def parse_headers(messages: DataFrame) -> DataFrame:
    """Add ``is_object``, the lowercased ``deveui``, ``app_id`` and ``device_ts`` to each message.

    All but ``is_object`` are null if the payload is not a JSON object.
    """
    parsed = col("parsed")
    is_object = json.is_valid_object(parsed)
    header = json.evaluate_once(json.parse_object(col("payload"), _HEADER_SCHEMA))
    deveui, app_id = (
        json.preserve_number_text(parsed[name], col("payload"), _HEADER_SCHEMA, name)
        for name in ("deveui", "appId")
    )
    return messages.withColumn("parsed", header).select(
        *messages.columns,
        is_object.alias("is_object"),
        when(is_object, lower(deveui)).alias("deveui"),
        when(is_object, app_id).alias("app_id"),
        when(is_object, _parse_device_time(parsed["timestamp"], fraction=True)).alias(
            "device_ts"
        ),
    )


def parse_app_headers(messages: DataFrame, *app_ids: str) -> DataFrame:
    """Apply :func:`parse_headers`, keeping messages from ``app_ids`` that have a device id."""
    return parse_headers(messages.filter(_may_match_app_ids(*app_ids))).filter(
        col("app_id").isin(*app_ids) & col("deveui").isNotNull()
    )


def presence_readings(messages: DataFrame) -> DataFrame:
    """Return one ``deveui, app_id`` row for each door or infrared message with a device id."""
    readings = parse_app_headers(messages, DOOR_APP, INFRARED_APP)
    return readings.select(*_get_envelope_columns(messages), "deveui", "app_id")


def parse_position_reports(
    messages: DataFrame, read_ts: Column | None = None
) -> DataFrame:
    """Parse each valid positioning message into a ``card_ids, sensor_id, read_ts`` row.

    If given, ``read_ts`` overrides the sensor timestamp, which then does not need to be parseable.
    """
    read_ts = _parse_device_time(col("timestamp")) if read_ts is None else read_ts
    is_position = (col("appId") == POSITION_APP) & (
        col("dataDecode.type") == POSITION_TYPE
    )
    envelope_cols = _get_envelope_columns(messages)
    payload = col("payload")
    card_ids = json.preserve_array_number_text(
        col(".".join(_CARD_IDS_PATH)), payload, _POSITION_SCHEMA, *_CARD_IDS_PATH
    )
    return (
        messages.filter(_may_match_app_ids(POSITION_APP))
        .select(*envelope_cols, payload, inline(_parse_position_payload(payload)))
        .filter(is_position & col("deveui").isNotNull())
        .select(
            *envelope_cols,
            card_ids.alias("card_ids"),
            lower(
                json.preserve_number_text(
                    col("deveui"), payload, _HEADER_SCHEMA, "deveui"
                )
            ).alias("sensor_id"),
            read_ts.alias("read_ts"),
        )
        .filter(col("read_ts").isNotNull())
    )


def explode_card_readings(reports: DataFrame) -> DataFrame:
    """Explode each report into one ``list_pos, card_id, sensor_id, read_ts`` row per card."""
    envelope_cols = reports.drop("card_ids", "sensor_id", "read_ts").columns
    cards = posexplode("card_ids").alias("list_pos", "card_id")
    return reports.select(*envelope_cols, cards, "sensor_id", "read_ts").filter(
        col("card_id").isNotNull()
    )


def position_readings(messages: DataFrame) -> DataFrame:
    """Return one reading for each card in a valid positioning message."""
    return explode_card_readings(parse_position_reports(messages))


def find_dead_letters(messages: DataFrame) -> DataFrame:
    """Return the messages that the alarm jobs cannot use, each with the first matching ``reason``."""
    is_position = col("app_id") == POSITION_APP
    reading_type = col("report.dataDecode.type")
    reason = (
        when(~col("is_object"), "bad_json")
        .when(col("deveui").isNull() | col("app_id").isNull(), "missing_field")
        .when(~is_position, None)
        .when(col("report").isNull(), "bad_ids")
        .when(reading_type.isNull(), "missing_type")
        .when(
            (reading_type == POSITION_TYPE) & col("device_ts").isNull(), "bad_timestamp"
        )
    )
    report = explode_outer(_parse_position_payload(when(is_position, col("payload"))))
    return (
        parse_headers(messages)
        .withColumn("report", report)
        .select(*MESSAGE_KEY, "arrival_ts", "payload", reason.alias("reason"))
        .filter(col("reason").isNotNull())
    )


def parse_value_maps(messages: DataFrame) -> DataFrame:
    """Parse each message's decoded values into the string map ``entries``, for any application."""
    payload = json.quote_extreme_numbers(col("payload"))
    parsed = json.parse_if_container_at(
        payload, _VALUES_SCHEMA, json.OBJECT, "dataDecode", "values"
    )
    return (
        messages.select(*MESSAGE_KEY, inline(parsed))
        .select(
            *MESSAGE_KEY,
            json.clean_string_map(col("dataDecode.values")).alias("entries"),
        )
        .dropDuplicates(MESSAGE_KEY)
    )


def _get_envelope_columns(messages: DataFrame) -> list[str]:
    """Return the message columns passed through to readings, such as a stream's event time."""
    standard_cols = {*ARRIVAL_ORDER, "msg_key", "payload"}
    return [
        *MESSAGE_KEY,
        "arrival_ts",
        *(name for name in messages.columns if name not in standard_cols),
    ]


def _may_match_app_ids(*app_ids: str) -> Column:
    """A substring search that spares the parser the messages of other applications.

    An id can only be missing from the text of its own message if it is spelt with escapes.
    """
    return reduce(
        or_, [col("payload").contains(substring) for substring in (*app_ids, r"\u00")]
    )


def _parse_position_payload(payload: Column) -> Column:
    return json.parse_if_container_at(
        payload, _POSITION_SCHEMA, json.ARRAY, *_CARD_IDS_PATH
    )


def _parse_device_time(raw_ts: Column, fraction: bool = False) -> Column:
    length = len("yyyy-MM-ddTHH:mm:ss.SSS" if fraction else "yyyy-MM-ddTHH:mm:ss")
    return when(
        raw_ts.rlike(_DEVICE_TIME_PATTERN),
        F.substring(raw_ts, 1, length).try_cast("timestamp_ntz"),
    )
