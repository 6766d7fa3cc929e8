"""Helpers that build small test inputs. All IDs, names and messages in the tests are synthetic."""

import io
import json
from collections import Counter
from contextlib import redirect_stdout
from datetime import datetime, timedelta
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from hearthwatch.config import DOOR_APP, POSITION_APP, POSITION_TYPE
from hearthwatch.plans.definitions import load_plan_sql
from hearthwatch.sources.lists import ListFiles
from hearthwatch.sources.tables import SCHEMAS
from hearthwatch.sources.topics import MESSAGE_SCHEMA

# This local time does not exist in the test session's time zone (DST gap).
START = datetime(2025, 3, 9, 2, 0, 0)
START_TICK = (START - datetime(1970, 1, 1)) // timedelta(seconds=1)

_ARROW_TYPES = {
    "bigint": pa.int64(),
    "int": pa.int32(),
    "double": pa.float64(),
    "string": pa.string(),
    "timestamp_ntz": pa.timestamp("us"),
}


def timestamp_at(seconds: float) -> datetime:
    return START + timedelta(seconds=seconds)


def micros(seconds: float) -> int:
    return round((START_TICK + seconds) * 1000) * 1000


def format_device_time(time: datetime) -> str:
    return time.isoformat(timespec="milliseconds") + "Z"


def presence_payload(deveui, app_id=DOOR_APP, **fields) -> str:
    return json.dumps({"deveui": deveui, "appId": app_id, **fields})


def position(sensor, cards, seconds: float, **fields) -> str:
    decoded = {"type": POSITION_TYPE, "values": {"ids": cards}}
    fields = {
        "timestamp": format_device_time(timestamp_at(seconds)),
        "dataDecode": decoded,
        **fields,
    }
    return presence_payload(sensor, POSITION_APP, **fields)


def make_message_rows(arrivals, first_offset: int = 0) -> list[tuple]:
    """Build single-partition message rows from ``(seconds after START, payload)`` pairs."""
    return [
        (offset, 0, timestamp_at(seconds), None, payload)
        for offset, (seconds, payload) in enumerate(arrivals, first_offset)
    ]


def make_arrow_table(rows, schema: str) -> pa.Table:
    fields = [column.split() for column in schema.split(",")]
    return pa.table(
        {
            name: pa.array([row[index] for row in rows], _ARROW_TYPES[data_type])
            for index, (name, data_type) in enumerate(fields)
        }
    )


def make_df(spark, rows, schema: str):
    return spark.createDataFrame(make_arrow_table(rows, schema), schema)


def messages(spark, arrivals):
    return make_df(spark, make_message_rows(arrivals), MESSAGE_SCHEMA)


def lines(spark, raw_lines):
    return make_df(spark, [(line,) for line in raw_lines], "raw_line string")


def write_list_files(folder: Path, **lists) -> ListFiles:
    for name, raw_lines in lists.items():
        (folder / name).write_text(
            "".join(f"{line}\n" for line in raw_lines), encoding="utf-8"
        )
    return ListFiles(**{name: str(folder / name) for name in lists})


def write_tables(folder: Path, **tables) -> str:
    """Write all tables as Parquet. Omitted tables are empty; pass lookup lists as raw lines."""
    for name, schema in SCHEMAS.items():
        rows = [(row,) if isinstance(row, str) else row for row in tables.get(name, [])]
        pq.write_table(make_arrow_table(rows, schema), folder / f"{name}.parquet")
    return str(folder)


def append_message_file(topic: Path, arrivals, first_offset: int = 0) -> str:
    """Atomically add a Parquet file of messages to a topic folder and return the folder path."""
    topic.mkdir(exist_ok=True)
    table = make_arrow_table(make_message_rows(arrivals, first_offset), MESSAGE_SCHEMA)
    pq.write_table(table, topic / "_draft")
    (topic / "_draft").rename(topic / f"{first_offset:09d}.parquet")
    return str(topic)


def final_plan(result) -> str:
    """Execute a DataFrame and return its final physical plan."""
    result.collect()
    with redirect_stdout(io.StringIO()) as buffer:
        result.explain()
    return buffer.getvalue().partition("== Initial Plan ==")[0]


def collect_sorted_rows(result, *columns) -> list[tuple]:
    """Collect a DataFrame's rows as tuples in a deterministic order."""
    selected = result.select(*columns) if columns else result
    return sorted((tuple(row) for row in selected.collect()), key=_sort_key)


def connect_duckdb(folder) -> duckdb.DuckDBPyConnection:
    connection = duckdb.connect()
    for name in SCHEMAS:
        connection.execute(f"CREATE VIEW {name} AS FROM '{folder}/{name}.parquet'")
    return connection


def assert_matches_sql_definition(
    plan: str, folder, columns: list[str], rows: list[tuple]
) -> None:
    """Assert that a plan's columns and rows match its SQL definition run in DuckDB."""
    relation = connect_duckdb(folder).sql(load_plan_sql(plan))
    expected = sorted(relation.fetchall(), key=_sort_key)
    assert columns == relation.columns
    if not any(isinstance(value, float) for row in expected for value in row):
        assert Counter(rows) == Counter(expected)
        return
    assert rows == [tuple(map(_approx_if_float, row)) for row in expected]


def _approx_if_float(value):
    return (
        pytest.approx(value, rel=1e-9, abs=1e-9) if isinstance(value, float) else value
    )


def _sort_key(row: tuple) -> list[tuple]:
    return [(value is not None, value) for value in row]
