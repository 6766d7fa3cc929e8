"""CLI tests that run in-process in the test session. Broker addresses are placeholders."""

import functools
import json

import pytest

from hearthwatch import cli
from hearthwatch.plans.catalog import PLANS
from hearthwatch.sinks.feeds import KafkaFeed
from hearthwatch.sources.topics import KafkaTopic
from tests.builders import (
    START_TICK,
    append_message_file,
    write_list_files,
    position,
    collect_sorted_rows,
)

pytestmark = pytest.mark.usefixtures("spark")


def run(*args: str, **options) -> None:
    cli.main(
        [
            *args,
            *(f"--{name.replace('_', '-')}={value}" for name, value in options.items()),
        ]
    )


@pytest.mark.parametrize("command", [[], *([name] for name in cli.JOBS)], ids=str)
def test_help_prints_usage_for_every_command(command, capsys):
    with pytest.raises(SystemExit, match="0"):
        run(*command, "--help")
    assert "usage: hearthwatch" in capsys.readouterr().out


def test_lists_all_queries(capsys):
    run("queries")
    assert [line.split()[0] for line in capsys.readouterr().out.splitlines()] == sorted(
        PLANS
    )


def test_query_writes_result_to_parquet(spark, awkward_folder, tmp_path):
    run("query", "registry_lint", tables=awkward_folder, result=tmp_path / "lint")
    saved_df = spark.read.parquet(str(tmp_path / "lint"))
    assert collect_sorted_rows(saved_df) == collect_sorted_rows(
        PLANS["registry_lint"](spark, awkward_folder)
    )


def test_batch_job_reads_input_table(tmp_path, capsys):
    run(
        "merge-archive",
        messages=append_message_file(tmp_path / "new", [(0, "abc")]),
        output=tmp_path / "all",
    )
    assert "2025-03-09" in capsys.readouterr().out


def test_region_job_reads_list_files_and_writes_json_events(tmp_path):
    list_files = write_list_files(
        tmp_path, card_list=["K,0"], sensor_list=["in,B,hall,0", "out,B,gate,1"]
    )
    arrivals = [(0, position("IN", ["K"], 0)), (7, position("OUT", ["K"], 6))]
    run(
        "region-alarms",
        source=append_message_file(tmp_path / "topic", arrivals),
        card_list=list_files.card_list,
        sensor_list=list_files.sensor_list,
        output=tmp_path / "feed",
        checkpoint=tmp_path / "checkpoint",
        interval=5,
        mode="drain",
        start_position="earliest",
        state_partitions=1,
    )
    (output_file,) = (tmp_path / "feed").rglob("*.txt")
    assert json.loads(output_file.read_text()) == {
        "time": (START_TICK + 10) * 1000,
        "eventType": 1,
        "extend": {
            "card_id": "K",
            "sensor_id": "out",
            "mode": "Leave",
            "ts": "2025-03-09 02:00:06",
        },
    }


def test_passes_kafka_addresses_and_options_to_job(monkeypatch):
    captured_kwargs = {}

    @functools.wraps(cli.JOBS["alarm-feed"])
    def fake_job(spark, **kwargs):
        captured_kwargs.update(kwargs)

    monkeypatch.setitem(cli.JOBS, "alarm-feed", fake_job)
    monkeypatch.setattr(cli, "run_as_service", lambda spark, start: start())
    run(
        "alarm-feed",
        "--wall-clock",
        source="kafka://a.invalid:1,b.invalid:1/sensors",
        output="kafka://a.invalid:1/alarms",
        checkpoint="state",
        kafka_option="kafka.security.protocol=SSL",
    )
    ssl_options = {"kafka.security.protocol": "SSL"}
    assert captured_kwargs["source"] == KafkaTopic(
        "a.invalid:1,b.invalid:1", "sensors", ssl_options
    )
    assert captured_kwargs["output"] == KafkaFeed("a.invalid:1", "alarms", ssl_options)
    assert captured_kwargs["options"].wall_clock and captured_kwargs["timeout"] == 10


def test_rejects_non_positive_duration(capsys):
    with pytest.raises(SystemExit, match="2"):
        run("backfill-absences", archive="archive", output="output", timeout=0)
    assert "no positive whole number" in capsys.readouterr().err
