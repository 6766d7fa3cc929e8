"""Test the Kafka integration with a fake connector. The broker address is a placeholder."""

import json
import sys
import uuid
from datetime import UTC
from pathlib import Path
from unittest.mock import Mock

from pyspark import cloudpickle
from pyspark.sql.datasource import (
    DataSource,
    DataSourceReader,
    DataSourceStreamReader,
    DataSourceWriter,
    InputPartition,
    WriterCommitMessage,
)

from hearthwatch.jobs import alarms
from hearthwatch.sinks.feeds import KafkaFeed
from hearthwatch.sources.lists import ListFiles
from hearthwatch.sources.topics import KafkaTopic
from hearthwatch.streaming.running import RunOptions
from tests.builders import (
    START_TICK,
    timestamp_at,
    write_list_files,
    messages,
    position,
    collect_sorted_rows,
)

BROKERS = "broker.invalid:9092"
RECORDS = [
    (
        None,
        position(sensor, ["K"], second).encode(),
        3,
        offset,
        timestamp_at(second).replace(tzinfo=UTC),
    )
    for offset, (sensor, second) in enumerate([("in", 0.5), ("out", 13), ("out", 17.5)])
]

cloudpickle.register_pickle_by_value(sys.modules[__name__])


class FakeKafkaSource(DataSource):
    """Serve ``RECORDS`` and log subscriptions and published values to the ``notes`` option's path."""

    def schema(self):
        return "key binary, value binary, partition int, offset bigint, timestamp timestamp"

    def reader(self, schema):
        return FakeKafkaReader()

    def streamReader(self, schema):
        self.note("subscribed", dict(self.options))
        return FakeKafkaStreamReader()

    def writer(self, schema, overwrite):
        return FakeKafkaWriter(self)

    def note(self, prefix, content):
        Path(self.options["notes"], f"{prefix}-{uuid.uuid4()}").write_text(
            json.dumps(content)
        )


class FakeKafkaReader(DataSourceReader):
    def read(self, partition):
        yield from RECORDS


class FakeKafkaStreamReader(DataSourceStreamReader):
    def initialOffset(self):
        return {"next": 0}

    def latestOffset(self):
        return {"next": len(RECORDS)}

    def partitions(self, start, end):
        return [InputPartition(RECORDS[start["next"] : end["next"]])]

    def read(self, partition):
        yield from partition.value


class FakeKafkaWriter(DataSourceWriter):
    def __init__(self, connector):
        self.connector = connector

    def write(self, iterator):
        for row in iterator:
            self.connector.note(self.connector.options["topic"], json.loads(row.value))
        return WriterCommitMessage()


def read_recorded_calls(log_dir: Path, prefix: str) -> list[dict]:
    return [json.loads(path.read_text()) for path in log_dir.glob(f"{prefix}-*")]


def test_converts_records_to_messages_with_utc_arrival_time(spark):
    spark.dataSource.register(FakeKafkaSource)
    messages_df = KafkaTopic(
        BROKERS, "sensors", connector=FakeKafkaSource.name()
    ).recorded(spark)
    assert messages_df.dtypes == messages(spark, []).dtypes
    assert collect_sorted_rows(messages_df)[0] == (
        0,
        3,
        timestamp_at(0.5),
        None,
        position("in", ["K"], 0.5),
    )


def test_jobs_use_separate_consumer_groups_and_publish_to_same_topic(spark, tmp_path):
    spark.dataSource.register(FakeKafkaSource)
    list_files = write_list_files(
        tmp_path,
        door_list=["d,home"],
        infrared_list=[],
        card_list=["K,0"],
        sensor_list=["in,B,hall,0", "out,B,gate,1"],
    )
    source = KafkaTopic(
        BROKERS, "sensors", {"notes": str(tmp_path)}, FakeKafkaSource.name()
    )
    sink = KafkaFeed(BROKERS, "alarms", source.options, source.connector)
    options = RunOptions(start_position="earliest", state_partitions=1)

    checkpoint = str(tmp_path / "checkpoint")
    job = alarms.start_alarm_feed(
        spark, source, list_files, sink, checkpoint, interval=5, options=options
    )
    try:
        for query in job.queries:
            query.processAllAvailable()
    finally:
        job.stop()

    published = [
        (event["eventType"], event["time"] // 1000)
        for event in read_recorded_calls(tmp_path, "alarms")
    ]
    assert sorted(published) == [(1, START_TICK + 15), (2, START_TICK + 12)]
    option_keys = [
        "kafka.group.id",
        "kafka.bootstrap.servers",
        "subscribe",
        "startingoffsets",
    ]
    assert {
        tuple(call[key] for key in option_keys)
        for call in read_recorded_calls(tmp_path, "subscribed")
    } == {
        (group, BROKERS, "sensors", "earliest")
        for group in ("presence-alarms", "region-alarms")
    }


def test_start_on_broker_defaults_to_wall_clock(monkeypatch):
    monkeypatch.setattr(alarms, "start_alarm_feed", mock_start := Mock())
    alarms.start_on_broker(
        None, BROKERS, "sensors", "alarms", ListFiles(), "state", timeout=60
    )
    _, source, _, sink, _ = mock_start.call_args.args
    assert (source, sink) == (
        KafkaTopic(BROKERS, "sensors"),
        KafkaFeed(BROKERS, "alarms"),
    )
    assert mock_start.call_args.kwargs["options"].wall_clock
    assert mock_start.call_args.kwargs["timeout"] == 60
