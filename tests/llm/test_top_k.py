from operator import mul

import numpy as np
import pytest

from hearthwatch.llm.top_k import (
    quantize,
    compute_segment_statistics,
    find_top_inner_products,
)
from tests.llm.corpus import collect_sorted_rows

SCHEMA = "vec_id long, vector array<long>"
RNG = np.random.default_rng(1)
VECTOR_DATASETS = {
    "noise": RNG.integers(-99, 99, (600, 64)),
    "smooth": RNG.integers(-9, 10, (600, 70)).cumsum(axis=1),
    "tied": RNG.integers(-1, 2, (600, 3)),
    "beyond_floats": 2**29 + RNG.integers(0, 3, (600, 9)),
}


@pytest.mark.parametrize("shape", VECTOR_DATASETS)
def test_search_matches_brute_force(spark, shape):
    rows = list(enumerate(VECTOR_DATASETS[shape].tolist()))
    expected = []
    for query_id, query in rows[::4]:
        scored = sorted(
            (-sum(map(mul, query, v)), vec_id)
            for vec_id, v in rows
            if vec_id != query_id
        )
        expected += [
            (query_id, rank, vec_id, -neg_score)
            for rank, (neg_score, vec_id) in enumerate(scored[:5], 1)
        ]
    df = spark.createDataFrame(rows, SCHEMA)
    actual_df = find_top_inner_products(df.filter("vec_id % 4 = 0"), df, block_rows=100)
    assert collect_sorted_rows(actual_df) == expected


def test_finer_segments_give_tighter_distance_lower_bounds():
    vectors = VECTOR_DATASETS["smooth"]
    levels = [
        *(compute_segment_statistics(vectors, width) for width in (64, 16, 4)),
        vectors,
    ]
    distances = np.array(
        [np.linalg.norm(level[1:] - level[0], axis=1) for level in levels]
    )
    assert (np.diff(distances, axis=0) > -1e-3).all()
    assert np.median(distances[-2] / distances[-1]) > 0.95


def test_handles_edge_case_rows(spark):
    rows = [
        *[(0, [1.0, -0.001])] * 2,
        (1, [0.5, 0.5]),
        (2, [0.0, 0.0]),
        *(
            (3, vector)
            for vector in (
                None,
                [],
                [1.0],
                [1.0, None],
                [1.0, float("nan")],
                [1e30, 1.0],
            )
        ),
        (4, []),
        (None, [1.0, 1.0]),
    ]
    df = spark.createDataFrame(rows, "vec_id long, embedding array<float>")
    df = df.select("*", quantize("embedding").alias("vector"), df.vec_id.alias("rank"))
    assert collect_sorted_rows(
        find_top_inner_products(df.filter("vec_id % 4 = 0"), df)
    ) == [
        (0, 1, 1, 256 * 128 - 128),
        (0, 2, 2, 0),
        (4, 1, 3, 0),
    ]


def test_empty_input_returns_no_rows(spark):
    empty_df = spark.createDataFrame([], SCHEMA)
    assert collect_sorted_rows(find_top_inner_products(empty_df, empty_df)) == []
