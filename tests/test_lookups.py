"""Test a stream-static join with a registry that is too large to broadcast."""

from collections import Counter

from pyspark.sql.functions import spark_partition_id

from hearthwatch.session import session_settings
from hearthwatch.sources.topics import FolderTopic
from hearthwatch.streaming.consumer import Consumer
from hearthwatch.streaming.lookups import BROADCAST_LIMIT_SETTING, Lookup
from hearthwatch.streaming.running import RunOptions
from tests.builders import append_message_file

NO_BROADCAST_CONF = {
    BROADCAST_LIMIT_SETTING: "0",
    "spark.sql.autoBroadcastJoinThreshold": "-1",
    "spark.sql.adaptive.enabled": "false",
}


def count_shuffled_rows(query) -> int:
    """Return the total shuffle records written by all Exchange nodes in the last micro-batch."""
    nodes = [query._jsq.streamingQuery().lastExecution().executedPlan()]
    total = 0
    for node in nodes:
        nodes += map(node.children().apply, range(node.children().size()))
        if node.nodeName() == "Exchange":
            total += node.metrics().apply("shuffleRecordsWritten").value()
    return total


def test_join_shuffles_only_micro_batch_and_salts_hot_keys(spark, tmp_path):
    def build_registry(version: int):
        return spark.range(50_000).selectExpr(
            "string(id) AS payload", f"{version} AS version"
        )

    def collect_batch(batch_df, _):
        batches.append(
            batch_df.select("payload", "version", spark_partition_id()).collect()
        )

    join_keys = [*map(str, range(1, 600)), *["0"] * 300]
    batches = []
    arrivals = [(0, key) for key in [*join_keys, "unlisted"]]
    topic = FolderTopic(append_message_file(tmp_path / "topic", arrivals))
    consumer = Consumer(
        spark, topic, "job", str(tmp_path), RunOptions(start_position="earliest")
    )
    with session_settings(spark, NO_BROADCAST_CONF):
        lookup = Lookup(build_registry(0), "payload")
        consumer.between_batches(lambda: lookup.learn(consumer.observed))
        consumer.between_batches(lambda: lookup.replace(build_registry(len(batches))))
        query = consumer.start(lookup.join(consumer.messages()), collect_batch)
    try:
        for first_offset in (1000, 2000):
            query.processAllAvailable()
            append_message_file(tmp_path / "topic", arrivals, first_offset)
        query.processAllAvailable()
        assert count_shuffled_rows(query) == len(arrivals)
    finally:
        query.stop()

    for version, rows in enumerate(batches):
        assert Counter(row[:2] for row in rows) == Counter(
            (key, version) for key in join_keys
        )
    hot_key_partition_counts = [
        len({partition_id for key, _, partition_id in rows if key == "0"})
        for rows in batches
    ]
    assert hot_key_partition_counts == [1, 1, 8]
