"""Exact top-k search by integer inner product, pruned with multi-resolution segment statistics.

A vector is summarised by the mean and the standard deviation of each of its segments, both scaled
by the square root of the segment length. The distance between two summaries is a lower bound on the
distance between the vectors (Hwang, Han and Ahn, "A Fast Nearest Neighbor Search Algorithm by
Nonlinear Embedding", 2012). A summary has the same norm as its vector, so the inner product of two
summaries is an upper bound on the score. Candidates whose upper bound cannot reach the top k are
pruned at each resolution, from coarse to fine, and only the remaining ones are scored exactly.
"""

from math import ceil

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    col,
    desc,
    explode,
    floor,
    lit,
    pmod,
    row_number,
    sequence,
    size,
    transform,
    when,
    xxhash64,
)

from hearthwatch.llm.batches import get_shuffle_partitions, stack_lists
from hearthwatch.llm.near_vectors import is_finite
from hearthwatch.storage import materialize

_HITS_SCHEMA = pa.schema(
    {"query_id": pa.int64(), "vec_id": pa.int64(), "score": pa.int64()}
)
_TILE_KEY = ("length", "query_block", "candidate_block")
_SEGMENT_GROWTH = 4
_PROBES_PER_HIT = 8
_MIN_BLOCK_ROWS = 1024
_MAX_SQUARED_LENGTH = 9e18


def quantize(embedding: Column | str, scale: int = 256) -> Column:
    """Quantize each component to ``floor(scale * x)``; return null unless all are finite."""
    quantized = transform(embedding, lambda x: floor(x.cast("double") * scale))
    return when(is_finite(embedding), quantized)


def find_top_inner_products(
    queries: DataFrame, candidates: DataFrame, k: int = 5, block_rows: int = 32768
) -> DataFrame:
    """Return ``query_id, rank, vec_id, score`` for each query's top ``k``, excluding self-matches.

    Both inputs have ``vec_id`` and an integer ``vector``. Ties are broken by the smaller id, and a
    query with fewer than ``k`` candidates gets all of them. Both sides are split into blocks of at
    most about ``block_rows`` rows and cogrouped pairwise, so neither has to fit on one machine.

    Only vectors of the same dimension are compared. Rows are dropped if their id, their vector or
    any of its components is null, or if the vector's squared norm would overflow 64 bits. Duplicate
    rows count once, and different queries with the same id share one ranking. Other columns are
    ignored, and an empty input returns no rows.
    """
    if k < 1:
        raise ValueError("k must be positive")
    queries = materialize(_filter_valid_vectors(queries))
    candidates = materialize(_filter_valid_vectors(candidates))
    query_blocks = max(ceil(queries.count() / block_rows), 1)
    num_candidates = candidates.count()
    tasks_per_block = ceil(get_shuffle_partitions(queries) / query_blocks)
    blocks_for_parallelism = min(tasks_per_block, num_candidates // _MIN_BLOCK_ROWS)
    candidate_blocks = max(ceil(num_candidates / block_rows), blocks_for_parallelism, 1)

    def hash_to_block(num_blocks: int) -> Column:
        return pmod(xxhash64("vec_id", "vector"), lit(num_blocks)).cast("int")

    def explode_blocks(num_blocks: int) -> Column:
        return explode(sequence(lit(0), lit(num_blocks - 1)))

    def search(query_table: pa.Table, candidate_table: pa.Table) -> pa.Table:
        return _search_tile(query_table, candidate_table, k)

    blocked_queries = queries.withColumn("query_block", hash_to_block(query_blocks))
    blocked_candidates = candidates.withColumn(
        "candidate_block", hash_to_block(candidate_blocks)
    )
    hits = (
        blocked_queries.withColumn("candidate_block", explode_blocks(candidate_blocks))
        .groupBy(*_TILE_KEY)
        .cogroup(
            blocked_candidates.withColumn(
                "query_block", explode_blocks(query_blocks)
            ).groupBy(*_TILE_KEY)
        )
        .applyInArrow(search, "query_id bigint, vec_id bigint, score bigint")
    )
    rank = row_number().over(
        Window.partitionBy("query_id").orderBy(desc("score"), "vec_id")
    )
    return hits.select("query_id", rank.alias("rank"), "vec_id", "score").filter(
        col("rank") <= k
    )


def compute_segment_statistics(vectors: np.ndarray, width: int) -> np.ndarray:
    """Summarise each vector by segments of ``width`` components; the last may be shorter."""
    starts = np.arange(0, vectors.shape[1], width)
    lengths = np.diff(starts, append=vectors.shape[1])
    means = np.add.reduceat(vectors, starts, axis=1) / lengths
    sum_of_squares = np.add.reduceat(
        (vectors - np.repeat(means, lengths, axis=1)) ** 2, starts, axis=1
    )
    return np.hstack([means * np.sqrt(lengths), np.sqrt(sum_of_squares)]).astype(
        np.float32
    )


def _filter_valid_vectors(df: DataFrame) -> DataFrame:
    squared_norm = aggregate("vector", lit(0.0), lambda acc, x: acc + F.pow(x, 2))
    return (
        df.select(col("vec_id").cast("bigint"), col("vector").cast("array<bigint>"))
        .filter(col("vec_id").isNotNull() & (squared_norm <= _MAX_SQUARED_LENGTH))
        .distinct()
        .withColumn("length", size("vector"))
    )


def _search_tile(query_table: pa.Table, candidate_table: pa.Table, k: int) -> pa.Table:
    if not len(query_table) or not len(candidate_table):
        return _HITS_SCHEMA.empty_table()
    queries, vectors = stack_lists(query_table["vector"]), stack_lists(
        candidate_table["vector"]
    )
    ids = candidate_table["vec_id"].to_numpy()
    levels = [
        (
            compute_segment_statistics(queries, width),
            compute_segment_statistics(vectors, width),
        )
        for width in _segment_widths(vectors.shape[1])
    ]
    max_scores = np.linalg.norm(queries, axis=1) * np.linalg.norm(vectors, axis=1).max()
    tolerances = max_scores * (vectors.shape[1] + 4) * np.finfo(np.float32).eps
    exact_dtype = _choose_exact_dtype(max_scores.max())
    queries, vectors = queries.astype(exact_dtype), vectors.astype(exact_dtype)

    hits = []
    for i, query_id in enumerate(query_table["vec_id"].to_numpy()):
        remaining = np.flatnonzero(ids != query_id)
        threshold = -np.inf
        for query_summaries, candidate_summaries in levels:
            if len(remaining) > k:
                upper_bounds = (
                    candidate_summaries.take(remaining, axis=0) @ query_summaries[i]
                )
                probe_scores = (
                    vectors[
                        remaining[_top_k_indices(upper_bounds, _PROBES_PER_HIT * k)]
                    ]
                    @ queries[i]
                )
                threshold = max(threshold, float(np.sort(probe_scores)[-k]))
                remaining = remaining[upper_bounds >= threshold - tolerances[i]]
        scores = (vectors.take(remaining, axis=0) @ queries[i]).astype(np.int64)
        shortlist = np.flatnonzero(scores >= threshold - tolerances[i])
        top_k = shortlist[
            np.lexsort((ids[remaining[shortlist]], -scores[shortlist]))[:k]
        ]
        hits.append(
            [np.full(len(top_k), query_id), ids[remaining[top_k]], scores[top_k]]
        )
    return pa.table(list(np.hstack(hits)), schema=_HITS_SCHEMA)


def _segment_widths(length: int) -> list[int]:
    """Return segment widths from coarse to fine; the coarsest gives at most four segments."""
    widths = [_SEGMENT_GROWTH]
    while widths[0] * _SEGMENT_GROWTH < length:
        widths.insert(0, widths[0] * _SEGMENT_GROWTH)
    return widths


def _choose_exact_dtype(max_score: float) -> type:
    """Return the fastest dtype that represents every partial sum of a score exactly."""
    if max_score < 2**23:
        return np.float32
    return np.float64 if max_score < 2**52 else np.int64


def _top_k_indices(values: np.ndarray, k: int) -> np.ndarray:
    k = min(k, len(values))
    return np.argpartition(values, -k)[-k:]
