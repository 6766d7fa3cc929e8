"""Exact clustering of near-duplicate embeddings with a pigeonhole-based subspace join.

Unit vectors with a cosine similarity of at least ``t`` are within a squared distance of ``2 - 2t``.
A fixed random rotation distributes that distance evenly across the dimensions, which are then split
into small blocks. In at least one block, a matching pair is within the block's proportional share
of the distance threshold. Each block is therefore range-joined independently, and the union of the
candidate pairs is verified on the full vectors.

Each range join uses a grid whose cell count grows with the number of vectors. A vector is assigned
to one home cell and replicated to the higher-numbered cells within its search radius. Rotated
coordinates are rounded to integers, so all tasks agree on the first block that matches a pair, and
the pair is counted only in that block.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from itertools import pairwise
from math import ceil, sqrt
from statistics import NormalDist

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    any_value,
    arrow_udf,
    coalesce,
    col,
    count,
    count_if,
    exists,
    forall,
    least,
    lit,
    log2,
    size,
    struct,
    when,
    xxhash64,
    zeroifnull,
)

from hearthwatch.llm.arrays import union_components, offsets, concat_ranges
from hearthwatch.llm.batches import (
    Batches,
    pack_rows,
    stack_lists,
    unpack_rows,
    rebatch_by_group,
)
from hearthwatch.llm.tiles import (
    TILE_KEY,
    partition_by_tile,
    get_candidate_ranges,
    replicate_to_tiles,
)
from hearthwatch.operators.graphs import connected_components
from hearthwatch.operators.joins import join_lookup
from hearthwatch.storage import materialize, scratch_tables

# At this scale, integer dot products stay below 2**24, so they are exact in float32.
_UNIT_LENGTH = 2048
_ROWS_PER_BATCH = 128
_PAIRS_PER_BATCH = 16384
_MAX_SPLITS = 24

_Pairs = tuple[np.ndarray, np.ndarray]


def is_finite(vector: Column | str) -> Column:
    """Return true if every component of the vector is finite, otherwise false or null."""
    return forall(vector, lambda component: F.abs(component) < float("inf"))


def find_near_duplicate_vectors(
    embeddings: DataFrame,
    min_cosine: float = 0.93,
    block_width: int = 8,
    cell_rows: int = 8192,
) -> DataFrame:
    """Cluster near-duplicate vectors and return ``vec_id, n_links, component_id, kept``.

    The input needs ``vec_id, embedding, label``. Vectors with the same label and dimension are
    linked if their cosine similarity, in double precision, is at least ``min_cosine``.
    ``component_id`` is the minimum id in the connected component, and ``kept`` is true for that
    vector. The result does not depend on ``block_width`` or on ``cell_rows``, the target size of
    grid cells and tasks. Identical vectors are compared once, and pairs are never materialized.

    A row has no links if its label is null, or if its vector is null, empty, all zeros, or has a
    null or non-finite component. Rows with a null id are dropped; for duplicate ids, the row with
    the maximum (label, embedding) is used. Other columns are ignored. Empty input returns no rows.
    """
    if not -1 <= min_cosine <= 1 or block_width < 1:
        raise ValueError(
            "the cosine lies between -1 and 1, and a block needs a coordinate"
        )
    subspace_join = _SubspaceJoin(min_cosine, block_width)
    with scratch_tables(embeddings.sparkSession) as store:
        vectors = store(_deduplicate_by_id(embeddings))
        points = store(_rotate_vectors(_deduplicate_by_hash(vectors)))
        assignments = store(_assign_cells(points, subspace_join, cell_rows))
        bucket_counts = assignments.groupBy("bucket").agg(
            count_if("active").alias("actives"),
            count_if(~col("active")).alias("passives"),
        )
        tiles = replicate_to_tiles(
            join_lookup(assignments, bucket_counts, "bucket"), 2 * cell_rows
        )
        tile_vectors = tiles.join(
            points.select("id", "copies", "embedding", "rotated"), "id"
        )
        tile_links = store(
            partition_by_tile(tile_vectors).mapInArrow(
                subspace_join.link, "id long, links long, root long"
            )
        )

        roots = connected_components(tile_links.select("id", "root").distinct(), store)
        link_summary = (
            points.select("vector_hash", "id", "copies")
            .join(
                tile_links.groupBy("id").agg(F.sum("links").alias("links")),
                "id",
                "left",
            )
            .join(roots.withColumnRenamed("node", "id"), "id", "left")
        )
        component_id = coalesce("root", "id", "vec_id")
        return materialize(
            join_lookup(vectors, link_summary, "vector_hash", how="left").select(
                "vec_id",
                (zeroifnull(col("copies") - 1) + zeroifnull("links")).alias("n_links"),
                component_id.alias("component_id"),
                (col("vec_id") == component_id).alias("kept"),
            )
        )


def _deduplicate_by_id(embeddings: DataFrame) -> DataFrame:
    """Keep one row per id and add ``vector_hash``, which is null for rows that cannot be linked."""
    is_valid_vector = is_finite("embedding") & exists("embedding", lambda x: x != 0)
    hashes = struct(xxhash64("label", "embedding"), F.hash("label", "embedding"))
    return (
        embeddings.filter(col("vec_id").isNotNull())
        .groupBy(col("vec_id").cast("bigint").alias("vec_id"))
        .agg(F.max(struct("label", "embedding")).alias("row"))
        .select("vec_id", "row.*")
        .withColumn(
            "vector_hash", when(col("label").isNotNull() & is_valid_vector, hashes)
        )
    )


def _deduplicate_by_hash(vectors: DataFrame) -> DataFrame:
    return (
        vectors.filter(col("vector_hash").isNotNull())
        .groupBy("vector_hash")
        .agg(
            F.min("vec_id").alias("id"),
            count("*").alias("copies"),
            any_value(xxhash64("label", size("embedding"))).alias("space"),
            any_value("embedding").alias("embedding"),
        )
    )


def _rotate_vectors(vectors: DataFrame) -> DataFrame:
    @arrow_udf("binary")
    def rotate(embeddings: pa.Array) -> pa.Array:
        lengths = pc.list_value_length(embeddings).to_numpy()
        packed = []
        for length in np.unique(lengths):
            matrix = _rescale_rows(stack_lists(embeddings.filter(lengths == length)))
            matrix *= _UNIT_LENGTH / np.linalg.norm(matrix, axis=1, keepdims=True)
            rotation = np.linalg.qr(
                np.random.RandomState(0).normal(size=(length, length))
            ).Q
            packed.append(pack_rows(np.rint(matrix @ rotation).astype(np.int16)))
        return pa.concat_arrays(packed).take(
            np.argsort(np.argsort(lengths, kind="stable"))
        )

    return vectors.withColumn("rotated", rotate("embedding"))


def _rescale_rows(matrix: np.ndarray) -> np.ndarray:
    """Cast to float64 and scale each row by a power of two so that squaring cannot overflow."""
    matrix = matrix.astype(np.float64)
    return np.ldexp(matrix, -np.frexp(np.abs(matrix).max(axis=1, keepdims=True))[1])


def _assign_cells(
    points: DataFrame, subspace_join: "_SubspaceJoin", cell_rows: int
) -> DataFrame:
    """Assign each vector to its home cell (``active``) and its neighbor cells in every block."""
    num_splits = least(F.ceil(log2(F.ceil(count("*") / cell_rows))), lit(_MAX_SPLITS))
    grids = points.groupBy("space").agg(num_splits.alias("cuts"))
    return (
        join_lookup(points.select("space", "id", "rotated"), grids, "space")
        .withColumn("length", F.length("rotated"))
        .mapInArrow(
            subspace_join.place,
            "space long, id long, block long, cell long, active boolean",
        )
        .select(
            xxhash64("space", "block", "cell").alias("bucket"), "id", "block", "active"
        )
    )


@dataclass(frozen=True)
class _SubspaceJoin:
    """Executor-side join logic. Each block is identified by the index of its first dimension."""

    min_cosine: float
    block_width: int

    def place(self, batches: Batches) -> Batches:
        for batch in batches:
            grids = np.column_stack(
                [batch["length"].to_numpy(), batch["cuts"].to_numpy()]
            )
            for grid in np.unique(grids, axis=0):
                group = batch.filter((grids == grid).all(axis=1))
                for start in range(0, len(group), _ROWS_PER_BATCH):
                    yield pa.concat_batches(
                        self._entries(group[start:][:_ROWS_PER_BATCH], grid[1])
                    )

    def link(self, batches: Batches) -> Batches:
        for tiles, bounds in rebatch_by_group(batches, *TILE_KEY):
            for start, stop in pairwise(bounds):
                if stop - start > 1:
                    yield self._links(tiles[start:stop])

    def _budget(self, width: int, length: int) -> int:
        """Return a block's share of the squared distance threshold, padded for rounding error."""
        radius = _UNIT_LENGTH * sqrt((2 - 2 * self.min_cosine) * width / length)
        return ceil((radius + sqrt(width)) ** 2) + 1

    def _block(self, rotated: np.ndarray, block: int) -> tuple[np.ndarray, int]:
        coordinates = rotated[:, block : block + self.block_width].astype(np.float32)
        return coordinates, self._budget(coordinates.shape[1], rotated.shape[1])

    def _entries(self, points: pa.RecordBatch, num_splits: int) -> Batches:
        rotated = unpack_rows(points["rotated"], np.int16)
        distribution = NormalDist(0, _UNIT_LENGTH / sqrt(rotated.shape[1]))
        for block in range(0, rotated.shape[1], self.block_width):
            rows, cells, is_home = _find_neighbor_cells(
                *self._block(rotated, block), num_splits, distribution
            )
            yield pa.record_batch(
                {
                    "space": points["space"].take(rows),
                    "id": points["id"].take(rows),
                    "block": np.full(len(rows), block),
                    "cell": cells,
                    "active": is_home,
                }
            )

    def _links(self, tile: pa.RecordBatch) -> pa.RecordBatch:
        """Return the link count and local component root of each linked vector in a tile."""
        ids = tile["id"].to_numpy()
        copies = tile["copies"].to_numpy()
        vectors = _rescale_rows(stack_lists(tile["embedding"]))
        norms = np.linalg.norm(vectors, axis=1)
        id_order = np.argsort(ids)
        ranks = np.argsort(id_order)
        link_counts = np.zeros(len(tile), np.int64)
        roots = np.arange(len(tile))
        for left, right in self._new_candidates(tile):
            dot_products = np.einsum("ij,ij->i", vectors[left], vectors[right])
            is_match = dot_products / (norms[left] * norms[right]) >= self.min_cosine
            left, right = left[is_match], right[is_match]
            np.add.at(link_counts, left, copies[right])
            np.add.at(link_counts, right, copies[left])
            union_components(roots, ranks[left], ranks[right])
        result = pa.record_batch(
            {"id": ids, "links": link_counts, "root": ids[id_order][roots[ranks]]}
        )
        return result.filter(link_counts > 0)

    def _new_candidates(self, tile: pa.RecordBatch) -> Iterator[_Pairs]:
        """Yield pairs within the distance threshold in the tile's block but in no earlier block."""
        rotated = unpack_rows(tile["rotated"], np.int16)
        block_starts = range(0, tile["block"][0].as_py() + 1, self.block_width)
        *earlier_blocks, current_block = [
            self._block(rotated, block) for block in block_starts
        ]
        for left, right in _range_join(
            *current_block, *get_candidate_ranges(tile, offsets([len(tile)]))
        ):
            for coordinates, max_sq_dist in earlier_blocks:
                diffs = coordinates[left] - coordinates[right]
                is_new = np.einsum("ij,ij->i", diffs, diffs) > max_sq_dist
                left, right = left[is_new], right[is_new]
            yield left, right


def _find_neighbor_cells(
    points: np.ndarray, max_sq_dist: int, num_splits: int, distribution: NormalDist
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Find each point's home cell and the higher-numbered cells within ``max_sq_dist``.

    The grid has ``2**num_splits`` cells.
    """
    rows = np.arange(len(points))
    home_cells = np.zeros_like(rows)
    cells = np.zeros_like(rows)
    sq_dists = np.zeros(len(rows))
    for axis, values in enumerate(points.T[:num_splits].astype(np.float64)):
        num_bins = 2 ** len(range(axis, num_splits, points.shape[1]))
        quantiles = np.array(
            [distribution.inv_cdf(i / num_bins) for i in range(1, num_bins)]
        )
        home_cells = home_cells * num_bins + np.searchsorted(quantiles, values, "right")

        radius = np.sqrt(np.maximum(max_sq_dist - sq_dists, 0))
        first_bins = np.searchsorted(quantiles, values[rows] - radius, "right")
        counts = (
            np.searchsorted(quantiles, values[rows] + radius, "right") - first_bins + 1
        )
        bins = concat_ranges(first_bins, counts)
        rows = np.repeat(rows, counts)
        cells = np.repeat(cells, counts) * num_bins + bins
        bin_edges = np.concatenate([[-np.inf], quantiles, [np.inf]])
        diffs = values[rows] - np.clip(
            values[rows], bin_edges[bins], bin_edges[bins + 1]
        )
        sq_dists = np.repeat(sq_dists, counts) + diffs**2
    mask = cells >= home_cells[rows]
    return rows[mask], cells[mask], (cells == home_cells[rows])[mask]


def _range_join(
    points: np.ndarray,
    max_sq_dist: int,
    candidate_starts: np.ndarray,
    candidate_counts: np.ndarray,
) -> Iterator[_Pairs]:
    """Yield a tile's pairs within ``max_sq_dist``, using a plane sweep on the last dimension."""
    order = np.argsort(points[:, -1])
    sorted_points = points[order]
    sq_norms = np.einsum("ij,ij->i", points, points)[order]
    probe_rows = np.flatnonzero(candidate_counts[order])
    radius = ceil(sqrt(max_sq_dist))
    for start in range(0, len(probe_rows), _ROWS_PER_BATCH):
        batch = probe_rows[start : start + _ROWS_PER_BATCH]
        low = np.searchsorted(
            sorted_points[:, -1], sorted_points[batch[0], -1] - radius
        )
        high = np.searchsorted(
            sorted_points[:, -1], sorted_points[batch[-1], -1] + radius, "right"
        )
        scores = 2 * sorted_points[batch] @ sorted_points[low:high].T
        scores -= sq_norms[low:high]
        matches = np.flatnonzero(scores >= (sq_norms[batch] - max_sq_dist)[:, None])
        for offset in range(0, len(matches), _PAIRS_PER_BATCH):
            row, column = np.divmod(
                matches[offset : offset + _PAIRS_PER_BATCH], high - low
            )
            left = order[batch[row]]
            right = order[low + column]
            is_candidate = right >= candidate_starts[left]
            yield left[is_candidate], right[is_candidate]
