"""Fuzz the parsers with randomly mutated payloads, using Python's JSON parser as the reference."""

import json
import random
from collections import Counter
from decimal import Decimal

import pytest

from hearthwatch.config import DOOR_APP, POSITION_APP, POSITION_TYPE
from hearthwatch.operators import audits
from hearthwatch.operators import messages as parsing
from tests.builders import messages, collect_sorted_rows

DEVICE_TIMESTAMP = "2025-03-05T02:17:05.854Z"
FUZZ_VALUES = [
    None,
    "",
    "[",
    "{",
    '{"ids":["K"]}',
    'a"b\\',
    7,
    True,
    [],
    {},
    [[1]],
    [{"ids": []}],
]


class JsonNumberLiteral(str):
    """A JSON number that preserves its original text representation."""


NUMBER_LITERALS = list(
    map(
        JsonNumberLiteral,
        ["1.50", "12E3", "12345678e1234567", "-0", "0", "-0.0", "1e-400"],
    )
)
TYPE_NAMES = {
    dict: "object",
    list: "array",
    str: "string",
    int: "number",
    bool: "boolean",
}
TYPE_NAMES[JsonNumberLiteral] = "number"


def fuzz_json(rng: random.Random, value) -> str:
    """Serialize to JSON, shuffling members and randomly dropping, replacing or duplicating some."""
    if isinstance(value, JsonNumberLiteral):
        return value
    if isinstance(value, list):
        return "[" + ", ".join(fuzz_json(rng, item) for item in value) + "]"
    if not isinstance(value, dict):
        return json.dumps(value, ensure_ascii=rng.random() < 0.5)
    members = []
    for name, member_value in value.items():
        serialized = fuzz_json(rng, member_value)
        duplicate = fuzz_json(rng, member_value)
        replacement = json.dumps(rng.choice([*FUZZ_VALUES, {"x": {"values": 1}}]))
        replacement = rng.choice(
            [replacement, replacement, rng.choice(NUMBER_LITERALS)]
        )
        variants = rng.choice(
            [[serialized]] * 14
            + [[], [replacement], [serialized, replacement], [serialized, duplicate]]
        )
        members += [f'"{name}"' + rng.choice([":", " : "]) + text for text in variants]
    rng.shuffle(members)
    return "{" + rng.choice([",", ",\n"]).join(members) + "}"


def decoded(payload: str) -> dict | None:
    def parse_integer(text: str) -> int | JsonNumberLiteral:
        return JsonNumberLiteral(text) if text == "-0" else int(text)

    try:
        return json.loads(
            payload, parse_float=JsonNumberLiteral, parse_int=parse_integer
        )
    except ValueError:
        return None


def get_nested_field(value, *path: str):
    for name in path:
        value = value.get(name) if isinstance(value, dict) else None
    return value


def as_text(value) -> str | None:
    is_text = value is None or isinstance(value, str)
    return (
        value
        if is_text
        else json.dumps(value, separators=(",", ":"), ensure_ascii=False)
    )


def expected_reject_reason(message: dict | None) -> str | None:
    if message is None:
        return "bad_json"
    if None in (message.get("deveui"), message.get("appId")):
        return "missing_field"
    message_type = get_nested_field(message, "dataDecode", "type")
    violations = {
        "bad_ids": not isinstance(
            get_nested_field(message, "dataDecode", "values", "ids"), list
        ),
        "missing_type": message_type is None,
        "bad_timestamp": message_type == POSITION_TYPE
        and message.get("timestamp") != DEVICE_TIMESTAMP,
    }
    is_position = message["appId"] == POSITION_APP
    return next(
        (reason for reason, applies in violations.items() if applies and is_position),
        None,
    )


@pytest.fixture(scope="module")
def payloads() -> list[str]:
    rng, fuzzed_payloads = random.Random(7), []
    for _ in range(6000):
        card_ids = ["K", None, 5, *rng.sample(NUMBER_LITERALS, rng.choice([0, 0, 1]))]
        valid_message = {
            "deveui": rng.choice(["AB"] * 10 + NUMBER_LITERALS),
            "appId": rng.choice([POSITION_APP] * 4 + [DOOR_APP]),
            "timestamp": DEVICE_TIMESTAMP,
            "dataDecode": {
                "type": POSITION_TYPE,
                "values": {"ids": card_ids, "n": -12},
            },
        }
        payload = fuzz_json(rng, valid_message)
        fuzzed_payloads.append(
            payload[: rng.randrange(len(payload))] if rng.random() < 0.2 else payload
        )
    return fuzzed_payloads


@pytest.fixture(scope="module")
def topic(spark, payloads):
    return messages(spark, [(0, payload) for payload in payloads])


@pytest.fixture(scope="module")
def truth(payloads) -> list[tuple[int, dict | None]]:
    return list(enumerate(map(decoded, payloads)))


def test_dead_letter_reasons_match_reference(topic, truth):
    assert collect_sorted_rows(
        parsing.find_dead_letters(topic), "msg_offset", "reason"
    ) == [
        (offset, reason)
        for offset, message in truth
        if (reason := expected_reject_reason(message))
    ]


def test_readings_match_reference(topic, truth):
    valid_messages = [
        (offset, message)
        for offset, message in truth
        if expected_reject_reason(message) is None
    ]
    assert collect_sorted_rows(
        parsing.presence_readings(topic), "msg_offset", "deveui"
    ) == [
        (offset, as_text(message["deveui"]).lower())
        for offset, message in valid_messages
        if message["appId"] == DOOR_APP
    ]
    assert collect_sorted_rows(
        parsing.position_readings(topic), "msg_offset", "list_pos", "card_id"
    ) == [
        (offset, list_pos, as_text(card_id))
        for offset, message in valid_messages
        if message["appId"] == POSITION_APP
        and message["dataDecode"]["type"] == POSITION_TYPE
        for list_pos, card_id in enumerate(message["dataDecode"]["values"]["ids"])
        if card_id is not None
    ]


def test_value_maps_match_reference(topic, truth):
    """Measurements keep their numeric value. Unlike IDs, decimals may be reformatted."""
    actual = dict(
        parsing.parse_value_maps(topic).select("msg_offset", "entries").collect()
    )
    expected = {
        offset: {name: value for name, value in values.items() if value is not None}
        for offset, message in truth
        if isinstance(values := get_nested_field(message, "dataDecode", "values"), dict)
    }
    assert actual.keys() == expected.keys()
    for offset, values in expected.items():
        assert actual[offset].keys() == values.keys()
        for name, value in values.items():
            text = actual[offset][name]
            if isinstance(value, JsonNumberLiteral):
                assert Decimal(text) == Decimal(value)
            elif (
                isinstance(value, list)
                and value
                and isinstance(value[-1], JsonNumberLiteral)
            ):
                *leading, last = decoded(text)
                assert (leading, Decimal(last)) == (value[:-1], Decimal(value[-1]))
            else:
                assert text == as_text(value)


def test_schema_drift_member_types_match_reference(topic, truth):
    actual = collect_sorted_rows(
        audits.summarize_schema_drift(topic),
        "app_id",
        "member_name",
        "json_type",
        "messages",
    )
    assert {row[:3]: row[3] for row in actual} == Counter(
        (as_text(message.get("appId")), name, TYPE_NAMES.get(type(value), "null"))
        for _, message in truth
        for name, value in (message or {}).items()
    )
