from collections import Counter
from itertools import chain, combinations

import numpy as np
import pytest

from hearthwatch.llm.near_vectors import find_near_duplicate_vectors
from tests.llm.corpus import reference_connected_components, collect_sorted_rows

SCHEMA = "vec_id long, embedding array<double>, label int"


def brute_force_clusters(rows, min_cosine):
    edges = [
        (a, b)
        for (a, x, label), (b, y, other_label) in combinations(rows, 2)
        if (label, len(x)) == (other_label, len(y))
        and np.dot(x, y) / (np.linalg.norm(x) * np.linalg.norm(y)) >= min_cosine
    ]
    degrees = Counter(chain(*edges))
    components = reference_connected_components([row[0] for row in rows], edges)
    return sorted(
        (vec_id, degrees[vec_id], root, vec_id == root)
        for vec_id, root in components.items()
    )


@pytest.mark.parametrize(
    ("min_cosine", "block_width", "cell_rows"),
    [(0.93, 8, 8192), (0.93, 8, 8), (0.9, 3, 4)],
)
def test_clusters_near_threshold_match_brute_force(
    spark, min_cosine, block_width, cell_rows
):
    rng = np.random.default_rng(1)
    vectors = []
    for dimension in (64, 64, 64, 13, 13, 2):
        centroid = rng.normal(size=dimension)
        noise = rng.normal(size=(50, dimension)) * rng.uniform(0.1, 0.45, (50, 1))
        vectors += ((centroid + noise) * rng.uniform(0.1, 9, (50, 1))).tolist()
    vectors += [vectors[0]] * 100
    ids = rng.permutation(len(vectors)).tolist()
    rows = [
        (vec_id, vector, vec_id % 2)
        for vec_id, vector in zip(ids, vectors, strict=True)
    ]
    df = spark.createDataFrame(rows, SCHEMA)
    actual_df = find_near_duplicate_vectors(df, min_cosine, block_width, cell_rows)
    assert collect_sorted_rows(actual_df) == brute_force_clusters(rows, min_cosine)


def test_handles_edge_case_rows(spark):
    invalid_vectors = [
        None,
        [],
        [0.0, 0.0],
        [1.0, None, 1.0],
        [1.0, float("nan")],
        [1.0, float("inf")],
    ]
    rows = [
        *((100 + i, vector, 1) for i, vector in enumerate(invalid_vectors * 2)),
        *((112 + i, [1.0, 1.0], None) for i in range(2)),
        (None, [1.0, 1.0], 1),
        *[(1, [1.0, 1.0], 1)] * 2,
        (2, [1e300, 1e300], 1),
        (3, [1e-300, 1e-300], 1),
    ]
    df = spark.createDataFrame(rows, SCHEMA).selectExpr("*", "0 AS id", "0 AS n_links")
    assert collect_sorted_rows(find_near_duplicate_vectors(df)) == [
        *((vec_id, 2, 1, vec_id == 1) for vec_id in (1, 2, 3)),
        *((vec_id, 0, vec_id, True) for vec_id in range(100, 114)),
    ]


def test_empty_input_returns_no_rows(spark):
    assert (
        collect_sorted_rows(
            find_near_duplicate_vectors(spark.createDataFrame([], SCHEMA))
        )
        == []
    )
