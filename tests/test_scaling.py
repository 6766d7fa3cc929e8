"""Query plan and storage properties required to scale on a large cluster."""

from dataclasses import replace
from unittest.mock import Mock

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col, md5, spark_partition_id, when

from hearthwatch import storage
from hearthwatch.config import CARE_TIMEOUT, DAY, HOUR
from hearthwatch.operators import audits, joins, movement, outings, presence, region
from hearthwatch.plans import replays
from hearthwatch.session import session_settings
from hearthwatch.sinks.archive import MessageArchive
from hearthwatch.sources.history import MessageHistory
from hearthwatch.sources.tables import Tables
from hearthwatch.streaming import lookups
from tests.builders import (
    START,
    START_TICK,
    append_message_file,
    assert_matches_sql_definition,
    final_plan,
    write_list_files,
    messages,
    position,
    collect_sorted_rows,
)

NO_BROADCAST_CONF = {
    "spark.sql.autoBroadcastJoinThreshold": "-1",
    "spark.sql.maxMetadataStringLength": "1000",
    lookups.BROADCAST_LIMIT_SETTING: "0",
}

QUERY_BUILDERS = {
    "absences": lambda history: history.absences(CARE_TIMEOUT),
    "spells": lambda history: presence.sessionize_activity(
        history.tick_counts, history.devices, history.span, 10
    ),
    "daily activity": lambda history: history.daily_activity,
    "region alarms": lambda history: region.alarms(history.sightings),
    "state history": lambda history: region.build_state_history(history.located_trace),
    "transitions": lambda history: region.transitions(
        history.crossings, history.sensors
    ),
    "interval sweep": lambda history: region.sweep_batch_intervals(
        history.sightings, [1, 60]
    ),
    "stays": lambda history: movement.stays(history.trace),
    "outings": lambda history: outings.build_outings(history.crossings),
    "moves": lambda history: movement.moves(history.trace),
    "silent sensors": lambda history: audits.find_silent_sensors(
        history.messages, history.sensors, history.span
    ),
}


@pytest.fixture
def archive(spark, awkward_folder):
    with session_settings(spark, NO_BROADCAST_CONF):
        yield Tables(spark, awkward_folder).archive


@pytest.mark.parametrize("chain", QUERY_BUILDERS)
def test_plan_parses_payloads_once_and_avoids_unscalable_operators(
    archive, chain, monkeypatch
):
    stage_dfs = []

    def materialize_spy(df):
        stage_dfs.append(df)
        return storage.materialize(df)

    for module in (region, movement):
        monkeypatch.setattr(module, "materialize", materialize_spy)
    stage_dfs.append(QUERY_BUILDERS[chain](archive))

    plan = "".join(map(final_plan, stage_dfs))
    assert (
        sum("Generate" in line and "from_json" in line for line in plan.splitlines())
        == 1
    )
    for forbidden in ("Broadcast", "Cartesian", "SinglePartition", "Python", "msg_key"):
        assert forbidden not in plan


def test_day_filter_is_pushed_down_to_scan(archive):
    plan = final_plan(replace(archive, day=START.date()).position_readings)
    assert (
        "GreaterThanOrEqual(arrival_ts,2025-03-09" in plan.partition("PushedFilters")[2]
    )


def test_day_filter_prunes_archive_partitions(spark, tmp_path):
    MessageArchive(spark, str(tmp_path)).merge(
        messages(spark, [(0, "a"), (DAY, "b")]), "test"
    )
    (file,) = MessageHistory(
        spark, str(tmp_path), day=START.date()
    ).messages.inputFiles()
    assert f"arrival_day={START.date()}" in file


def test_skew_join_is_optimized_even_between_aggregations_on_join_key(spark):
    skewed_key = when(col("id") % 3 == 0, 0).otherwise(col("id")).alias("key")
    skewed_df = spark.range(0, 60_000, numPartitions=8).select(
        skewed_key, md5(F.bin("id")).alias("text")
    )
    lookup_df = spark.range(60_000).select((col("id") % 50_000).alias("key")).distinct()
    skew_conf = {
        "spark.sql.adaptive.forceOptimizeSkewedJoin": "false",
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "100k",
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": "100k",
        "spark.sql.shuffle.partitions": "32",
    }
    with session_settings(spark, NO_BROADCAST_CONF | skew_conf):
        aggregated_df = (
            joins.join_lookup(skewed_df, lookup_df, "key")
            .groupBy("key")
            .agg(F.max("text"))
        )
        assert "skew=true" in final_plan(aggregated_df)


def test_alarm_ticks_for_long_absence_are_distributed_across_all_cores(spark):
    absence_df = spark.range(1).selectExpr(
        "'home' AS home", "10L AS first_tick", "99999L AS last_tick"
    )
    alarms_df = presence.generate_alarm_ticks(absence_df, start_tick=0).withColumn(
        "task", spark_partition_id()
    )
    ticks, partition_ids = zip(
        *collect_sorted_rows(alarms_df, "tick", "task"), strict=True
    )
    assert list(ticks) == list(range(12, 100_000, 3))
    assert len(set(partition_ids)) == spark.sparkContext.defaultParallelism


def test_long_batch_is_sliced_by_event_time(spark, tmp_path):
    event_times = [3000, -9000, 700, 9000, 0]
    arrivals = [
        (3500, position(str(index % 2), ["K"], event_time))
        for index, event_time in enumerate(event_times)
    ]
    list_files = write_list_files(
        tmp_path, card_list=["K,0"], sensor_list=["0,B,hall,0", "1,B,gate,1"]
    )
    trace_df = region.trace(
        MessageHistory(
            spark, append_message_file(tmp_path / "a", arrivals), list_files
        ).sightings,
        HOUR,
    )
    assert collect_sorted_rows(
        trace_df, "place", col("slice") - START_TICK, "crossed"
    ) == [
        (0, 0, False),
        (1, 0, True),
        (2, 600, False),
        (3, 3000, False),
        (4, 3000, True),
    ]


def test_choosing_message_partitioning_triggers_no_spark_job(spark, archive):
    spark.sparkContext.setLocalProperty("spark.jobGroup.id", "planning")
    try:
        assert archive.to_parse.columns
    finally:
        spark.sparkContext.setLocalProperty("spark.jobGroup.id", None)
    assert not spark.sparkContext.statusTracker().getJobIdsForGroup("planning")


def test_stream_emits_same_alarms_with_bucketed_lookups(spark, awkward_folder):
    with session_settings(spark, NO_BROADCAST_CONF):
        alarms_df = replays.region_alarm_warm_start(spark, awkward_folder)
    assert_matches_sql_definition(
        "region_alarm_warm_start",
        awkward_folder,
        alarms_df.columns,
        collect_sorted_rows(alarms_df),
    )


def test_scratch_files_are_written_to_shared_checkpoint_dir(spark):
    file, *_ = storage.materialize(spark.range(1)).inputFiles()
    assert (
        spark.conf.get("spark.checkpoint.dir", spark.sparkContext.getCheckpointDir())
        in file
    )


def test_scratch_tables_are_deleted_on_context_exit(spark):
    with storage.scratch_tables(spark) as materialize:
        file, *_ = materialize(spark.range(1)).inputFiles()
        assert storage.Location(spark, file).exists()
    assert not storage.Location(spark, file).exists()


def test_scratch_path_requires_checkpoint_dir_on_cluster():
    mock_spark = Mock()
    mock_spark.conf.get.return_value = (
        mock_spark.sparkContext.getCheckpointDir.return_value
    ) = None
    mock_spark.sparkContext.master = "yarn"
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        storage.new_scratch_path(mock_spark)
