"""Test message parsing. All payloads, including the malformed ones, are synthetic."""

from datetime import datetime

import pytest

from hearthwatch.config import DOOR_APP, INFRARED_APP, POSITION_APP
from hearthwatch.operators import audits
from hearthwatch.operators import messages as parsing
from tests.builders import (
    timestamp_at,
    messages,
    position,
    presence_payload,
    collect_sorted_rows,
)

HEADER = f'"deveui":"s","appId":"{POSITION_APP}","timestamp":"2025-03-09T02:00:00.000Z"'
BODY = '"dataDecode":{"type":"定位","values":{"ids":["K"]}}'

VALIDATION_CASES = {
    "null": (None, "bad_json"),
    "empty": ("", "bad_json"),
    "array": (f"[{{{HEADER},{BODY}}}]", "bad_json"),
    "cut off after the last member": (f"{{{HEADER},{BODY}", "bad_json"),
    "broken in a member that is not read": (
        f'{{{HEADER},{BODY},"x":{{"y":oops}}}}',
        "bad_json",
    ),
    "no device": (presence_payload(None), "missing_field"),
    "no application": (presence_payload("d", None), "missing_field"),
    "member in the wrong case": (
        f'{{"DevEUI":"d","appId":"{DOOR_APP}"}}',
        "missing_field",
    ),
    "card list in quotes": (position("s", '["K"]', 0), "bad_ids"),
    "later member spoils the list": (
        f'{{{HEADER},{BODY},"dataDecode":"text"}}',
        "bad_ids",
    ),
    "later member repairs the list": (f'{{{HEADER},"dataDecode":7,{BODY}}}', None),
    "no type": (
        position("s", [], 0, dataDecode={"values": {"ids": []}}),
        "missing_type",
    ),
    "no clock": (position("s", ["K"], 0, timestamp=None), "bad_timestamp"),
    "no such day": (
        position("s", ["K"], 0, timestamp="2025-02-30T00:00:00.000Z"),
        "bad_timestamp",
    ),
    "leap second": (
        position("s", ["K"], 0, timestamp="2025-03-01T23:59:60.000Z"),
        "bad_timestamp",
    ),
    "no fraction": (
        position("s", ["K"], 0, timestamp="2025-03-01T00:00:00Z"),
        "bad_timestamp",
    ),
    "empty card list": (position("s", [], 0), None),
    "other application": (presence_payload("d", "weather"), None),
    "door without a clock": (presence_payload("d"), None),
}


@pytest.fixture(scope="module")
def topic_of_cases(spark):
    return messages(spark, [(0, payload) for payload, _ in VALIDATION_CASES.values()])


def test_dead_letters_report_first_validation_failure(topic_of_cases):
    reasons_by_offset = dict(
        collect_sorted_rows(
            parsing.find_dead_letters(topic_of_cases), "msg_offset", "reason"
        )
    )
    actual = {
        case: reasons_by_offset.get(offset)
        for offset, case in enumerate(VALIDATION_CASES)
    }
    assert actual == {case: reason for case, (_, reason) in VALIDATION_CASES.items()}


def test_rejected_messages_produce_no_readings(topic_of_cases):
    cases = list(VALIDATION_CASES)
    cases_with_readings = [
        cases[offset]
        for parser in (parsing.position_readings, parsing.presence_readings)
        for (offset,) in collect_sorted_rows(parser(topic_of_cases), "msg_offset")
    ]
    assert cases_with_readings == [
        "later member repairs the list",
        "door without a clock",
    ]


def test_device_ids_are_lowercased_strings_and_not_trimmed(spark):
    payloads = [
        presence_payload(device_id, INFRARED_APP)
        for device_id in (" AB ", 12, True, "É")
    ]
    escaped_app_payload = presence_payload("x").replace(
        DOOR_APP, "\\u0041" + DOOR_APP[1:]
    )
    messages_df = messages(
        spark, [(0, payload) for payload in [*payloads, escaped_app_payload]]
    )
    readings = collect_sorted_rows(
        parsing.presence_readings(messages_df), "msg_offset", "deveui"
    )
    assert [device_id for _, device_id in readings] == [" ab ", "12", "true", "é", "x"]


def test_explodes_card_ids_into_readings_with_array_index(spark):
    messages_df = messages(spark, [(9, position("S", ["K", None, 42, "K"], 1.999))])
    readings_df = parsing.position_readings(messages_df).drop(*parsing.ARRIVAL_ORDER)
    assert collect_sorted_rows(readings_df) == [
        (0, "K", "s", timestamp_at(1)),
        (2, "42", "s", timestamp_at(1)),
        (3, "K", "s", timestamp_at(1)),
    ]


def test_truncates_pre_epoch_timestamp_to_seconds(spark):
    messages_df = messages(
        spark, [(0, position("s", ["K"], 0, timestamp="1969-12-31T23:59:59.500Z"))]
    )
    readings_df = parsing.position_readings(messages_df)
    assert collect_sorted_rows(readings_df, "read_ts") == [
        (datetime(1969, 12, 31, 23, 59, 59),)
    ]


def test_parses_values_into_string_map(spark):
    values_json = '{"a": 1, "a": "last", "A": [1, null], "gone": 2, "gone": null, "o": {"k": true}}'
    messages_df = messages(
        spark, [(0, f'{{"dataDecode": {{"values": {values_json}}}}}'), (0, "{}")]
    )
    (row,) = parsing.parse_value_maps(messages_df.union(messages_df)).collect()
    assert row.entries == {"a": "last", "A": "[1,null]", "o": '{"k":true}'}


def test_schema_drift_classifies_json_like_strings_as_strings(spark):
    payload = r'{"n" : -1.5e+3, "q": "12", "x\":1": "{\"a\":", "t": "true", "r": 1, "r": null}'
    drift_df = audits.summarize_schema_drift(messages(spark, [(0, payload)]))
    assert dict(collect_sorted_rows(drift_df, "member_name", "json_type")) == {
        "n": "number",
        "q": "string",
        'x":1': "string",
        "t": "string",
        "r": "null",
    }
