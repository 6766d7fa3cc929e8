"""Generate small random tables with many ties, boundary values and malformed records.

All data here, including the corrupted payloads, is synthetic.
"""

import random
from datetime import timedelta
from pathlib import Path

from hearthwatch.config import DAY, DOOR_APP, HOUR, INFRARED_APP, POSITION_APP
from tests.builders import (
    timestamp_at,
    format_device_time,
    position,
    presence_payload,
    write_tables,
)

DEVICES = ["d0", "d1", "d2", "d3", "d4", "d5", "77", "é1"]
CARDS = ["K0", "K1", "K2", "K3", "k0", "123", "", "C0", "C1", "stranger"]
SENSORS = ["s0", "s1", "s2", "s3", "s4", "s5", "s6", "s7"]

LOOKUP_LISTS = {
    "door_list": [
        *[
            "deveui,home",
            "d0,甲 1",
            "d0,甲 1",
            "d1,B",
            'd1, "B"\\',
            "d2,,x",
            "77,digits,more",
        ],
        *[
            "D3,upper",
            " d9,padded",
            ",nameless",
            "short,",
            "",
            "d4，wide",
            "never,silent",
        ],
    ],
    "infrared_list": [
        "d0,甲 1",
        "d3,甲 1",
        "d4,B",
        "d5,😀",
        "é1,ｚ",
        "d2,,y",
        "",
        "gone",
    ],
    "card_list": [
        *[
            "card_id,flag",
            "K0,0",
            "K0,0",
            "K1,00",
            "K1,1",
            "K2,-0",
            "K3,0,x",
            "123,+0",
            ",0",
        ],
        *[
            "C0,1",
            "C1,+1",
            "lost,0",
            "odd,2",
            "x, 0",
            "y,0.0",
            "z,4294967296",
            "w,",
            "",
        ],
    ],
    "sensor_list": [
        *[
            "s0,A,hall,0",
            "s1,A,gate,1",
            "s1,A,gate,1",
            "s2,A,,0",
            "s3,A,lift,2",
            "s4,A,roof,3",
        ],
        *["s0,B,yard,1", "s5,B,door,0", "s5,B,porch,1", "s6,,shed,0", "S7,B,upper,0"],
        *["quiet,C,end,1", ",A,no id,0", 's8,A,"a, b",0', "s9,A,x"],
    ],
}

_HEADER = (
    f'"deveui":"s1","appId":"{POSITION_APP}","timestamp":"2025-03-05T01:00:00.000Z"'
)
_BODY = '"dataDecode":{"type":"定位","values":{"ids":["K0"]}}'
EDGE_CASE_PAYLOADS = [
    *[
        None,
        "",
        " ",
        "PING",
        "null",
        "12",
        '"text"',
        "[]",
        "{}",
        f"[{{{_HEADER},{_BODY}}}]",
    ],
    f"{{{_HEADER},{_BODY}",
    f'{{{_HEADER},{_BODY},"extra":{{"x":oops}}}}',
    f'{{{_HEADER},{_BODY},"dataDecode":"later wins"}}',
    f'{{{_HEADER},"dataDecode":7,{_BODY}}}',
    f'{{{_HEADER},{_BODY},"deveui":null}}',
    f'{{ {_BODY} , {_HEADER} , "rssi" : "12", "on" : true, "list" : [ 1 ] }}',
    f"{{{_HEADER},{_BODY}}}".replace(POSITION_APP, "\\u0041" + POSITION_APP[1:]),
    f'{{{_HEADER},"dataDecode":{{"type":"定位","values":{{"ids":["K0"],"ids":"K1"}}}}}}',
    f'{{{_HEADER},"dataDecode":{{"values":{{"a":1,"A":{{"b": [1, null]}},"a":null,"ids":[]}}}}}}',
    position("s0", ["K0"], 0, dataDecode='{"type":"定位","values":{"ids":["K0"]}}'),
    position("s0", '["K0"]', 0),
    position("s0", [], 0),
    position("unlisted", [None], 0),
    position("s0", ["K0"], 0, dataDecode={"type": None, "values": {"ids": ["K0"]}}),
    position(
        "s0",
        ["K0"],
        0,
        dataDecode={"type": "心跳", "values": {"ids": []}},
        timestamp="x",
    ),
    *(
        position("s0", ["K0"], 0, timestamp=text)
        for text in [
            None,
            1741500000000,
            "2025-02-30T00:00:00.000Z",
            "2025-03-05T24:00:00.000Z",
            "2025-03-05T01:00:00Z",
            "2025-03-05T01:00:00.123456Z",
            "2025-03-05T01:00:00.123Z\n",
            "1969-12-31T23:59:59.500Z",
        ]
    ),
    *[
        presence_payload(77),
        presence_payload(True),
        presence_payload(""),
        presence_payload(" D9 "),
        presence_payload("d0", None),
    ],
    *[
        presence_payload("d0", "other"),
        presence_payload("d0", DOOR_APP.lower()),
        presence_payload(None),
    ],
]

_METRICS = [
    *[
        None,
        "",
        "{}",
        "[]",
        '{"battery":',
        '{"battery":null,"Battery":"ok"}',
        '{"battery":"n/a"}',
    ],
    '{"battery":"41.5","rssi":-3,"rssi":-120}',
    '{"battery":101,"note":"","quoted":"1e3","text":"a \\"b\\" 温度"}',
    '{"fw":"2.1","fw":null,"radio":{"sf": 7, "bands": [1, null]},"tamper":false}',
]

# Inter-arrival gaps at and around the rules' thresholds.
_ARRIVAL_GAPS = [0, 0, 0.000001, 0.001, 0.4, 1, 1, 3, 9, 10, 11]
_LONG_ARRIVAL_GAPS = [30, 31, 60, 61, 600, 600.000001, 601, HOUR, 4 * HOUR]


def write_edge_case_tables(folder: Path, seed: int) -> str:
    rng = random.Random(seed)
    offsets = [65_500, 65_530, 5_000_000_000]
    archive = _generate_messages(
        rng, offsets, -5 * DAY, 900, _ARRIVAL_GAPS * 7 + _LONG_ARRIVAL_GAPS
    )
    end = (archive[-1][2] - timestamp_at(0)).total_seconds()
    overlap = _generate_messages(rng, offsets, end + DAY - 20, 15, _ARRIVAL_GAPS)
    end = (overlap[-1][2] - timestamp_at(0)).total_seconds()
    live = [
        row if rng.random() < 0.7 else (*row[:4], None)
        for row in dict.fromkeys(overlap)
    ]
    live += _generate_messages(rng, offsets, end, 450, _ARRIVAL_GAPS + [0, 0.2] * 8)
    archive += overlap

    def random_minute():
        return rng.choice(archive)[2].replace(second=0, microsecond=0)

    def maybe_null(value):
        return None if rng.random() < 0.1 else value

    homes = ["甲 1", "B", "", "digits", "silent", "😀", "nowhere"]
    change_times = [random_minute() for _ in range(12)]
    changes = [
        (
            change_id,
            maybe_null(rng.choice(CARDS)),
            maybe_null(rng.choice(["put", "put", "put", "drop", "PUT"])),
            maybe_null(rng.choice([0, 0, 1])),
            maybe_null(rng.choice(change_times)),
        )
        for change_id in range(-5, 70)
    ]
    records = [
        (
            record_id,
            maybe_null(rng.choice(["door", "smoke"])),
            maybe_null(rng.choice(DEVICES)),
            maybe_null(timestamp_at(600 * rng.choice([0, 1, 2, 3, 200, 400]))),
            rng.choice(_METRICS + [f'{{"battery":{rng.randrange(1001) / 10}}}'] * 8),
        )
        for record_id in range(120)
    ]
    return write_tables(
        folder,
        archived_messages=rng.sample(archive, len(archive)),
        live_messages=rng.sample(live, len(live)),
        card_changes=changes + changes[::9],
        metric_records=records + records[::9],
        home_residents=[
            (maybe_null(rng.choice(homes)), maybe_null(card)) for card in CARDS * 2
        ],
        welfare_checks=[
            (
                check_id,
                maybe_null(rng.choice(homes)),
                maybe_null(
                    rng.choice([random_minute() + timedelta(days=1), *change_times[:2]])
                ),
                maybe_null(rng.choice([0, 0, 1])),
            )
            for check_id in range(80)
        ],
        **LOOKUP_LISTS,
    )


def _generate_messages(rng, offsets, seconds, count, gaps) -> list[tuple]:
    rows, edge_cases = [], list(EDGE_CASE_PAYLOADS)
    for index in range(count):
        is_archive_gap = len(gaps) > 50 and index % 300 == 150
        seconds += rng.choice([DAY, DAY + 60]) if is_archive_gap else rng.choice(gaps)
        draw = rng.random()
        if index % 10 == 9 and edge_cases:
            payload = edge_cases.pop()
        elif draw < 0.12 and rows:
            payload = rng.choice(rows[-3:])[4]
        elif draw < 0.5:
            device = rng.choice(DEVICES + ["D0", "d0", "d3", "É1"])
            app_id = rng.choice([DOOR_APP, INFRARED_APP])
            payload = presence_payload(
                device, app_id, timestamp=format_device_time(timestamp_at(seconds))
            )
        else:
            cards = rng.choices(CARDS + ["K0"] * 5 + [None, 123], k=rng.randint(1, 3))
            lag = rng.choice([0] * 14 + [0.5, 1, 2, 70, 30 * HOUR, -5, -40])
            payload = position(
                rng.choice(SENSORS + ["s0", "S1"] * 4), cards, seconds - lag
            )
        partition = rng.randrange(len(offsets))
        offsets[partition] += rng.choice([1] * 20 + [2, 5, 70_000])
        row = (offsets[partition], partition, timestamp_at(seconds), None, payload)
        rows += [row] * rng.choice([1] * 15 + [2, 3])
    return rows
