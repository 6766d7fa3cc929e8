import random
from collections import Counter

import numpy as np
import pytest
from pyspark.sql.functions import coalesce, col, lit, when

from hearthwatch.llm import queries
from hearthwatch.llm.curriculum import plan_mix, build_training_order, word_count
from hearthwatch.session import session_settings
from tests.llm.corpus import documents, collect_sorted_rows

SCHEMA = "doc_id long, source string, size long"


def reference_source_targets(sizes):
    sorted_sources = sorted(sizes, key=lambda source: (source is None, source))
    weights = {source: rank % 3 + 1 for rank, source in enumerate(sorted_sources)}
    targets = {}
    while True:
        rate = (sum(sizes.values()) - sum(targets.values())) / sum(weights.values())
        capped = [
            source
            for source, weight in weights.items()
            if weight * rate > 3 * sizes[source]
        ]
        if not capped:
            return targets | {
                source: weight * rate for source, weight in weights.items()
            }
        for source in capped:
            targets[source] = 3 * sizes[source]
            del weights[source]


@pytest.fixture(scope="module")
def uneven(spark):
    rng = random.Random(1)
    counts = {"hot": 3000, "B": 10, "a": 130, "é": 400, "": 300, "z": 330, None: 50}
    sources = [source for source, count in counts.items() for _ in range(count)]
    rows = [
        (doc_id, source, rng.randint(0, 60)) for doc_id, source in enumerate(sources)
    ]
    return spark.createDataFrame([*rows, (-1, "silent", 0)], SCHEMA)


def test_source_targets_are_capped_redistributed_and_met(uneven):
    plan_rows = plan_mix(uneven, col("size"), queries.ramp_schedule()).collect()
    sizes, sampled_sizes = Counter(), Counter()
    for row in plan_rows:
        sizes[row.document.source] += row.size
        sampled_sizes[row.document.source] += row.taken
    targets = reference_source_targets(sizes)
    assert len(plan_rows) == uneven.count()
    assert {row.document.source: row.source_size for row in plan_rows} == dict(sizes)
    assert {row.document.source: row.target for row in plan_rows} == pytest.approx(
        targets
    )
    assert dict(sampled_sizes) == pytest.approx(targets, abs=30)
    assert all(row.taken <= 3 * row.size for row in plan_rows)


def test_oversized_document_at_cutoff_is_replaced_by_smaller_document(spark):
    sizes = [*range(1, 41), 100_000]
    rows = [
        (100 * n + i, f"s{n}", size) for n in range(20) for i, size in enumerate(sizes)
    ]
    plan_df = plan_mix(
        spark.createDataFrame(rows, SCHEMA), col("size"), lit([1.0]), 1.0003
    )
    by_source = plan_df.groupBy("document.source", "target").sum("taken").collect()
    assert len(by_source) == 20
    assert all(abs(sampled_size - target) < 2 for _, target, sampled_size in by_source)
    assert all(0 < row.position <= 1 for row in build_training_order(plan_df).collect())


def test_short_documents_fill_budget_when_long_document_is_skipped(spark):
    sizes = [*[10] * 40, 600]
    rows = [
        (100 * n + i, f"s{n}", size) for n in range(20) for i, size in enumerate(sizes)
    ]
    plan_df = plan_mix(
        spark.createDataFrame(rows, SCHEMA), col("size"), lit([1.0]), 0.3
    )
    by_source = collect_sorted_rows(plan_df.groupBy("document.source").sum("taken"))
    assert [sampled_size for _, sampled_size in by_source] == [300] * 20


def test_training_order_follows_source_schedules(spark):
    schedules = {"a": [4.0, 0.0, 0.0, 2.0], "b": [0.0, 3.0], "c": [1.0]}
    df = spark.createDataFrame(
        [(doc_id, "abc"[doc_id % 3], 10) for doc_id in range(3000)], SCHEMA
    )
    schedule = coalesce(
        *(when(col("source") == k, lit(v)) for k, v in schedules.items())
    )
    order = build_training_order(
        plan_mix(df, col("size"), schedule, budget=2)
    ).collect()
    assert [row.position for row in order] == sorted(row.position for row in order)

    times = np.linspace(0, 1, 60_001)
    cumulative_weights = {
        source: np.interp(times, np.linspace(0, 1, len(weights)), weights).cumsum()
        for source, weights in schedules.items()
    }
    documents_per_area = 6000 / sum(areas[-1] for areas in cumulative_weights.values())
    for source, areas in cumulative_weights.items():
        positions = [row.position for row in order if row.document.source == source]
        assert (
            np.abs(np.searchsorted(positions, times) - areas * documents_per_area).max()
            < 1
        )


def test_mix_is_independent_of_partitioning_and_uses_no_python_udfs(spark, uneven):
    def build_mix_plan(df):
        return plan_mix(df, col("size"), queries.ramp_schedule())

    expected = collect_sorted_rows(build_mix_plan(uneven))
    with session_settings(spark, {"spark.sql.shuffle.partitions": "3"}):
        assert collect_sorted_rows(build_mix_plan(uneven.repartition(5))) == expected
    physical_plan = (
        build_training_order(build_mix_plan(uneven))
        ._jdf.queryExecution()
        .executedPlan()
        .toString()
    )
    assert "rangepartitioning" in physical_plan
    assert "EvalPython" not in physical_plan


def test_handles_edge_case_rows(spark):
    rows = [
        (None, "a b"),
        (1, None),
        (2, " \n"),
        *[(3, "a\xa0b\vc")] * 2,
        (4, "w " * 500_000),
    ]
    df = documents(spark, rows, source="s", size="x", slice="y", positions="z")
    plan_df = plan_mix(df, word_count("text"), lit([1.0]))
    assert collect_sorted_rows(
        plan_df.select("document.doc_id", "document.size", "size", "taken")
    ) == [
        (doc_id, "x", size, size)
        for doc_id, size in [(None, 2), (1, 0), (2, 0), (3, 2), (3, 2), (4, 500_000)]
    ]
    assert (
        collect_sorted_rows(
            build_training_order(plan_mix(df, word_count("text"), lit(None)))
        )
        == []
    )


def test_empty_input_returns_no_rows(spark):
    empty_df = spark.createDataFrame([], SCHEMA)
    assert (
        collect_sorted_rows(plan_mix(empty_df, col("size"), queries.ramp_schedule()))
        == []
    )


def test_sample_data_mix_is_within_half_a_document_of_targets(spark, data_root):
    data_dir = str(data_root / "sf0.01")
    documents_df = queries.read_table(spark, data_dir, "documents")
    rows = queries.source_mix(spark, data_dir).join(documents_df, "doc_id").collect()
    sizes, sampled_sizes = Counter(), Counter()
    for row in rows:
        assert row.size == len(row.text.encode().split())
        sizes[row.source] += row.size
        sampled_sizes[row.source] += row.taken
    for source, target in reference_source_targets(sizes).items():
        max_size = max(row.size for row in rows if row.source == source)
        assert abs(sampled_sizes[source] - target) <= max_size / 2
