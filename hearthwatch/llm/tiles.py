"""Split the pairwise comparisons within buckets into tiles that each fit in one task.

A bucket has *active* and *passive* rows, and every pair must be compared unless both are passive.
Each kind is hash-partitioned into parts of bounded size, and a tile is a pair of parts. This
distributes a bucket of any size across the cluster and compares each required pair in exactly one
tile. The cost is linear for a bucket with many passive rows and only a few active ones.
"""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    ceil,
    col,
    desc,
    explode,
    greatest,
    least,
    lit,
    pmod,
    sequence,
    when,
    xxhash64,
)

from hearthwatch.llm.arrays import concat_ranges, slice_by_size

TILE_KEY = ("bucket", "first_part", "second_part")

_PAIRS_PER_BATCH = 8192


def replicate_to_tiles(df: DataFrame, rows_per_part: int) -> DataFrame:
    """Replicate each row to its tiles, adding ``part, first_part, second_part``.

    ``df`` must have ``bucket, id, active`` and the per-bucket counts ``actives`` and ``passives``.
    """
    fits_one_part = col("actives") + col("passives") <= rows_per_part
    active_parts = ceil(col("actives") / rows_per_part)
    passive_parts = when(fits_one_part, 0).otherwise(
        ceil(col("passives") / rows_per_part)
    )

    def hash_to_part(num_parts: Column) -> Column:
        return pmod(xxhash64("id"), num_parts)

    part = when(fits_one_part | col("active"), hash_to_part(active_parts))
    num_replicas = active_parts + when(col("active"), passive_parts).otherwise(0)
    return (
        df.filter(col("actives") > 0)
        .withColumn("part", part.otherwise(active_parts + hash_to_part(passive_parts)))
        .withColumn("partner", explode(sequence(lit(0), num_replicas - 1)))
        .withColumn("first_part", least("part", "partner"))
        .withColumn("second_part", greatest("part", "partner"))
        .drop("actives", "passives", "partner")
    )


def partition_by_tile(tiles: DataFrame) -> DataFrame:
    """Repartition and sort by tile, so each tile starts with the active rows of its first part."""
    return tiles.repartition(*TILE_KEY).sortWithinPartitions(
        *TILE_KEY, "part", desc("active"), "id"
    )


def get_candidate_ranges(
    tiles: pa.RecordBatch, bounds: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """For each row of complete tiles, return the start and count of the later rows to compare."""
    first_part = tiles["first_part"].to_numpy()
    is_active = tiles["active"].to_numpy(zero_copy_only=False)
    is_probe = is_active & (tiles["part"].to_numpy() == first_part)
    sizes = np.diff(bounds)
    probe_ends = np.repeat(bounds[:-1] + np.add.reduceat(is_probe, bounds[:-1]), sizes)
    is_diagonal = first_part == tiles["second_part"].to_numpy()
    starts = np.where(is_diagonal, np.arange(1, len(tiles) + 1), probe_ends)
    return starts, np.where(is_probe, np.repeat(bounds[1:], sizes) - starts, 0)


def iter_candidate_pairs(
    tiles: pa.RecordBatch, bounds: np.ndarray
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield the row indices of candidate pairs in complete tiles, a few thousand per batch."""
    starts, counts = get_candidate_ranges(tiles, bounds)
    row_indices = np.arange(len(tiles))
    for chunk in slice_by_size(counts, _PAIRS_PER_BATCH):
        yield np.repeat(row_indices[chunk], counts[chunk]), concat_ranges(
            starts[chunk], counts[chunk]
        )
