"""Exact Hamming-distance self-join using multi-index hashing.

See Norouzi, Punjani and Fleet, "Fast Search in Hamming Space with Multi-Index Hashing" (2012).
"""

from dataclasses import dataclass
from functools import partial
from itertools import combinations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    bit_xor,
    col,
    collect_set,
    count,
    explode,
    flatten,
    struct,
    xxhash64,
)

from hearthwatch.llm.arrays import odd_multipliers, offsets, splitmix64_finalize
from hearthwatch.llm.batches import (
    Batches,
    get_shuffle_partitions,
    unpack_rows,
    rebatch_by_group,
)
from hearthwatch.llm.tiles import (
    TILE_KEY,
    partition_by_tile,
    iter_candidate_pairs,
    replicate_to_tiles,
)
from hearthwatch.operators.joins import join_lookup


@dataclass(frozen=True)
class MultiIndex:
    """An index over signatures of ``chunks`` chunks, each with ``width`` symbols of ``bits`` bits.

    By the pigeonhole principle, two signatures that differ in at most :attr:`max_distance` symbols
    have a chunk with at most ``errors`` differences. Each chunk is hashed to one bucket for every
    way of masking that many symbols, so such signatures always share a bucket.
    """

    chunks: int = 24
    width: int = 5
    errors: int = 1
    bits: int = 16

    def __post_init__(self) -> None:
        if self.bits not in (8, 16):
            raise ValueError("a symbol has 8 or 16 bits")
        if self.chunks < 1 or not 0 <= self.errors < self.width:
            raise ValueError(
                "a signature needs chunks that are wider than their allowed errors"
            )

    @property
    def length(self) -> int:
        return self.chunks * self.width

    @property
    def max_distance(self) -> int:
        return self.chunks * (self.errors + 1) - 1

    @property
    def symbol_type(self) -> np.dtype:
        return np.dtype(f"<u{self.bits // 8}")

    def buckets(self, signatures: np.ndarray) -> np.ndarray:
        """Return one row of bucket ids per signature."""
        patterns = np.array(
            list(combinations(range(self.width), self.width - self.errors))
        )
        positions = np.vstack(
            [patterns + start for start in range(0, self.length, self.width)]
        )
        buckets = odd_multipliers(len(positions))
        for columns in positions.T:
            buckets = splitmix64_finalize(buckets + signatures[:, columns])
        return buckets.view(np.int64)

    def are_close(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """Return a boolean mask of the signature pairs within :attr:`max_distance`."""
        return (left != right).sum(axis=-1, dtype=np.uint16) <= self.max_distance


def find_shared_buckets(signatures: DataFrame, index: MultiIndex) -> DataFrame:
    """Hash ``id, signature`` rows and return ``bucket, id, leader, size`` for shared buckets.

    ``leader`` is the minimum id in the bucket. Similar rows share dozens of buckets, so buckets
    with identical members are deduplicated.
    """
    # Repartition, as one file split would yield more entries than a task can aggregate in memory.
    repartitioned = signatures.select("id", "signature").repartition(
        get_shuffle_partitions(signatures), "id"
    )
    bucketed = repartitioned.mapInArrow(
        partial(_assign_buckets, index=index), "id bigint, buckets array<bigint>"
    )
    entries = bucketed.select(explode("buckets").alias("bucket"), "id")
    shared_buckets = (
        entries.groupBy("bucket")
        .agg(
            F.min("id").alias("leader"),
            count("*").alias("size"),
            bit_xor(xxhash64("id")).alias("members"),
        )
        .filter(col("size") > 1)
        .groupBy("leader", "size", "members")
        .agg(F.min("bucket").alias("bucket"))
    )
    return join_lookup(entries, shared_buckets.drop("members"), "bucket")


def find_neighbor_labels(
    entries: DataFrame, rows: DataFrame, index: MultiIndex, part_rows: int
) -> DataFrame:
    """Return ``id, labels``: the distinct labels of each row's Hamming neighbors in other groups.

    ``rows`` has columns ``id, signature, label, group``, and ``entries`` is its
    :func:`find_shared_buckets` output. Using the id as both label and group returns every neighbor
    pair in both directions. Coarser labels reduce the output size, and rows in the same group are
    never paired.
    """
    grouped = entries.select("bucket", "id").join(rows.select("id", "group"), "id")
    bucket_stats = (
        grouped.groupBy("bucket", "group")
        .count()
        .groupBy("bucket")
        .agg(
            F.max(struct("count", "group"))["group"].alias("largest"),
            F.max("count").alias("passives"),
            (F.sum("count") - F.max("count")).alias("actives"),
        )
    )
    flagged_entries = join_lookup(grouped, bucket_stats, "bucket").withColumn(
        "active", col("group") != col("largest")
    )
    tiles = replicate_to_tiles(flagged_entries.drop("largest"), part_rows)
    return (
        partition_by_tile(tiles.join(rows.select("id", "signature", "label"), "id"))
        .mapInArrow(
            partial(_compare_signatures, index=index), "id bigint, labels array<bigint>"
        )
        .groupBy("id")
        .agg(array_distinct(flatten(collect_set("labels"))).alias("labels"))
    )


def _assign_buckets(batches: Batches, index: MultiIndex) -> Batches:
    for batch in batches:
        buckets = index.buckets(unpack_rows(batch["signature"], index.symbol_type))
        list_offsets = np.arange(len(batch) + 1) * buckets.shape[1]
        bucket_lists = pa.ListArray.from_arrays(list_offsets, buckets.ravel())
        yield pa.record_batch({"id": batch["id"], "buckets": bucket_lists})


def _compare_signatures(batches: Batches, index: MultiIndex) -> Batches:
    for tiles, bounds in rebatch_by_group(batches, *TILE_KEY):
        signatures = unpack_rows(tiles["signature"], index.symbol_type)
        groups = tiles["group"].to_numpy()
        labels, label_codes = np.unique(tiles["label"].to_numpy(), return_inverse=True)
        encoded_pairs = []
        for left, right in iter_candidate_pairs(tiles, bounds):
            is_neighbor = index.are_close(signatures[left], signatures[right])
            is_neighbor &= groups[left] != groups[right]
            pairs = np.stack([left[is_neighbor], right[is_neighbor]])
            encoded_pairs.append(
                np.unique(pairs * len(labels) + label_codes[pairs[::-1]])
            )
        row_indices, label_indices = np.divmod(
            np.unique(np.concatenate(encoded_pairs)), len(labels)
        )
        unique_rows, counts = np.unique(row_indices, return_counts=True)
        label_lists = pa.ListArray.from_arrays(offsets(counts), labels[label_indices])
        yield pa.record_batch(
            {"id": tiles["id"].take(unique_rows), "labels": label_lists}
        )
