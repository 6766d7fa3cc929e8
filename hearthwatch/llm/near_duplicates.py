"""Cluster near-duplicate documents with a Hamming join on their b-bit MinHash signatures.

1. Deduplicate documents with identical shingle sets.
2. Hash the signatures into :class:`~hearthwatch.llm.hamming.MultiIndex` buckets.
3. Compare the members of oversized buckets with the bucket's leader (minimum id). A dense cluster
   of near-duplicates becomes one group in linear time, and its internal pairs are skipped later.
4. Find all remaining candidate pairs with the Hamming join, and verify them.
5. Compute connected components over the verified edges.

Candidate pairs are never materialized, because a loose cluster has quadratically many. Instead,
documents with the same leader are partitioned into *blocks*, and the join only returns each
document's candidate blocks. Its text is shuffled once per candidate block and verified there
on full shingle sets.
"""

from functools import partial
from itertools import pairwise
from math import comb, isqrt

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    any_value,
    array,
    ceil,
    coalesce,
    col,
    count,
    explode,
    greatest,
    least,
    lit,
    pmod,
    struct,
    xxhash64,
)

from hearthwatch.llm.arrays import union_components, offsets
from hearthwatch.llm.batches import (
    Batches,
    pack_rows,
    get_shuffle_partitions,
    iter_text_batches,
    unpack_rows,
    to_utf8_bytes,
    rebatch_by_group,
)
from hearthwatch.llm.hamming import (
    MultiIndex,
    find_neighbor_labels,
    find_shared_buckets,
)
from hearthwatch.llm.shingles import ShingleSimilarity, minhash
from hearthwatch.operators.graphs import connected_components
from hearthwatch.operators.joins import join_lookup
from hearthwatch.storage import materialize, scratch_tables

DEFAULT_SIMILARITY = ShingleSimilarity()
DEFAULT_INDEX = MultiIndex()

_SIGNATURE_SCHEMA = (
    "id bigint, text_hash bigint, n_shingles bigint, set_hash binary, signature binary"
)
_BLOCK_PAIR_KEY = ("first_block", "second_block")
_BLOCK_SHINGLES = 500_000
_MIN_BLOCK_ROWS = 128
_MAX_MISS_PROBABILITY = 0.01


def find_near_duplicates(
    documents: DataFrame,
    resemblance: ShingleSimilarity = DEFAULT_SIMILARITY,
    index: MultiIndex = DEFAULT_INDEX,
    part_rows: int = 1024,
) -> DataFrame:
    """Cluster ``doc_id, text`` rows into ``doc_id, n_shingles, component_id, kept, text_hash``.

    ``component_id`` is the minimum id in a connected component of similar documents, and ``kept``
    is true for that document. Every edge is verified on full shingle sets. A true edge is missed
    only if its signatures exceed the maximum Hamming distance; see :func:`miss_probability`. A task
    compares at most about ``2 * part_rows`` documents at a time, and ``part_rows`` does not affect
    the result.

    Texts that are null or contain no words never match. Long texts are never truncated. Rows with a
    null id are dropped. Rows with the same id are deduplicated to the one with the lowest
    ``text_hash``. Other columns are ignored, and empty input returns no rows.
    """
    if miss_probability(index, float(resemblance.threshold)) > _MAX_MISS_PROBABILITY:
        raise ValueError(f"{index} allows too few errors for {resemblance}")
    texts = documents.filter(col("doc_id").isNotNull()).select(
        col("doc_id").cast("bigint").alias("id"),
        xxhash64(to_utf8_bytes("text")).alias("text_hash"),
        to_utf8_bytes("text").alias("text"),
    )
    with scratch_tables(documents.sparkSession) as store:
        signatures = store(_compute_signatures(texts, resemblance, index))
        representatives = store(
            signatures.filter(col("n_shingles") > 0)
            .groupBy("set_hash")
            .agg(F.min("id").alias("id"), any_value("signature").alias("signature"))
        )
        entries = store(find_shared_buckets(representatives, index))
        blocked_texts = join_lookup(
            texts, _assign_blocks(entries, signatures, part_rows), "id", "text_hash"
        )
        members = store(blocked_texts.dropDuplicates(["id"]))
        verify = partial(_verify_candidate_pairs, members, resemblance, index)

        oversized = entries.filter(col("size") > part_rows)
        dense_clusters = connected_components(
            verify(_find_candidate_blocks(oversized, members)), store
        )
        rows = _add_component_root(members, dense_clusters).withColumnsRenamed(
            {"block": "label", "root": "group"}
        )
        candidates = find_neighbor_labels(
            entries, rows, index, part_rows
        ).withColumnRenamed("labels", "visits")
        components = connected_components(
            verify(candidates).unionByName(dense_clusters), store
        )

        roots = _add_component_root(representatives, components).select(
            "set_hash", "root"
        )
        component_id = coalesce("root", "id")
        return materialize(
            join_lookup(signatures, roots, "set_hash", how="left").select(
                col("id").alias("doc_id"),
                "n_shingles",
                component_id.alias("component_id"),
                (col("id") == component_id).alias("kept"),
                "text_hash",
            )
        )


def without_near_duplicates(documents: DataFrame, **settings) -> DataFrame:
    """Return one row per :func:`find_near_duplicates` component, plus all rows with a null id."""
    join_keys = ["doc_id", "text_hash"]
    kept_keys = (
        find_near_duplicates(documents, **settings).filter("kept").select(*join_keys)
    )
    rows = documents.select(
        "doc_id",
        xxhash64(to_utf8_bytes("text")).alias("text_hash"),
        struct("*").alias("document"),
    )
    deduplicated = (
        rows.dropDuplicates(join_keys)
        .join(kept_keys, join_keys, "left_semi")
        .select("document.*")
    )
    return deduplicated.union(documents.filter(col("doc_id").isNull()))


def miss_probability(index: MultiIndex, similarity: float) -> float:
    """Return the false-negative probability for a pair with the given Jaccard similarity.

    A pair is missed when its signatures differ in more than ``index.max_distance`` symbols. With
    the default index this is 2 in 10,000 at 0.75, and below one in a million at 0.8 or higher.
    """
    p_mismatch = (1 - similarity) * (1 - 2**-index.bits)
    return sum(
        comb(index.length, errors)
        * p_mismatch**errors
        * (1 - p_mismatch) ** (index.length - errors)
        for errors in range(index.max_distance + 1, index.length + 1)
    )


def _compute_signatures(
    texts: DataFrame, resemblance: ShingleSimilarity, index: MultiIndex
) -> DataFrame:
    signatures = texts.mapInArrow(
        partial(_minhash_batches, resemblance=resemblance, index=index),
        _SIGNATURE_SCHEMA,
    )
    version = F.min(struct(*signatures.columns[1:])).alias("version")
    return signatures.groupBy("id").agg(version).select("id", "version.*")


def _assign_blocks(
    entries: DataFrame, signatures: DataFrame, part_rows: int
) -> DataFrame:
    """Hash documents with the same minimum leader into blocks sized by row and shingle count.

    A group that would fit in fewer blocks is split further so its block pairs can use all tasks.
    """
    members = (
        entries.groupBy("id")
        .agg(F.min("leader").alias("family"))
        .join(signatures, "id")
    )
    blocks_for_parallelism = lit(isqrt(2 * get_shuffle_partitions(entries)))
    num_blocks = greatest(
        count("*") / part_rows,
        F.sum("n_shingles") / _BLOCK_SHINGLES,
        least(count("*") / _MIN_BLOCK_ROWS, blocks_for_parallelism),
    )
    block_counts = members.groupBy("family").agg(ceil(num_blocks).alias("blocks"))
    block_id = xxhash64("family", pmod(xxhash64("id"), col("blocks")))
    return join_lookup(members, block_counts, "family").select(
        "id", "text_hash", "signature", block_id.alias("block")
    )


def _find_candidate_blocks(entries: DataFrame, members: DataFrame) -> DataFrame:
    """Return ``id, visits``, pairing bucket members with their leaders' blocks and vice versa."""
    pairs = entries.select("id", col("leader").alias("host"))
    symmetric_pairs = pairs.union(pairs.select("host", "id")).distinct()
    block_lookup = members.select(col("id").alias("host"), "block")
    candidates = (
        join_lookup(symmetric_pairs, block_lookup, "host")
        .select("id", "block")
        .distinct()
    )
    return candidates.select("id", array("block").alias("visits"))


def _verify_candidate_pairs(
    members: DataFrame,
    resemblance: ShingleSimilarity,
    index: MultiIndex,
    visits: DataFrame,
) -> DataFrame:
    """Return enough ``node, root`` edges to connect every verified candidate pair.

    Two documents are a candidate pair if each lists the other's block in ``visits``.
    """
    return (
        join_lookup(visits, members, "id")
        .select("id", "block", "signature", "text", explode("visits").alias("visited"))
        .withColumn("first_block", least("block", "visited"))
        .withColumn("second_block", greatest("block", "visited"))
        .repartition(*_BLOCK_PAIR_KEY)
        .sortWithinPartitions(*_BLOCK_PAIR_KEY, "id")
        .mapInArrow(
            partial(_compare_block_pairs, resemblance=resemblance, index=index),
            "node long, root long",
        )
        .distinct()
    )


def _add_component_root(df: DataFrame, components: DataFrame) -> DataFrame:
    joined = df.join(components.withColumnRenamed("node", "id"), "id", "left")
    return joined.withColumn("root", coalesce("root", "id"))


def _minhash_batches(
    batches: Batches, resemblance: ShingleSimilarity, index: MultiIndex
) -> Batches:
    for batch in iter_text_batches(batches):
        shingle_sets = resemblance.sets(batch["text"])
        yield pa.record_batch(
            {
                "id": batch["id"],
                "text_hash": batch["text_hash"],
                "n_shingles": [len(shingles) for shingles in shingle_sets],
                "set_hash": [
                    xxhash.xxh3_128_digest(shingles) for shingles in shingle_sets
                ],
                "signature": pack_rows(
                    minhash(shingle_sets, index.length, index.symbol_type)
                ),
            }
        )


def _compare_block_pairs(
    batches: Batches, resemblance: ShingleSimilarity, index: MultiIndex
) -> Batches:
    for batch, bounds in rebatch_by_group(iter_text_batches(batches), *_BLOCK_PAIR_KEY):
        shingle_sets = resemblance.sets(batch["text"])
        signatures = unpack_rows(batch["signature"], index.symbol_type)
        ids, blocks, target_blocks = (
            batch[name].to_numpy() for name in ("id", "block", "visited")
        )
        overlap_index = _SetOverlapIndex(shingle_sets)
        roots = np.arange(len(batch))
        for start, stop in pairwise(bounds):
            for row in range(start, stop - 1):
                others = np.arange(row + 1, stop)
                others = others[
                    (blocks[others] == target_blocks[row])
                    & (roots[others] != roots[row])
                ]
                others = others[index.are_close(signatures[row], signatures[others])]
                if len(others):
                    matches = others[
                        resemblance.holds(*overlap_index.between(row, others))
                    ]
                    union_components(roots, np.full_like(matches, row), matches)
        is_non_root = ids != ids[roots]
        yield pa.record_batch(
            {"node": ids[is_non_root], "root": ids[roots][is_non_root]}
        )


class _SetOverlapIndex:
    """Non-empty sets, dictionary-encoded so that a membership test is an array lookup."""

    def __init__(self, shingle_sets: list[np.ndarray]) -> None:
        self._sizes = np.array([len(shingles) for shingles in shingle_sets])
        elements, codes = np.unique(np.concatenate(shingle_sets), return_inverse=True)
        self._sets = np.split(codes, offsets(self._sizes)[1:-1])
        self._holder = np.full(len(elements), -1, np.int32)

    def between(self, row: int, others: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return intersection sizes and summed set sizes for ``row`` against each of ``others``."""
        self._holder[self._sets[row]] = row
        is_shared = (
            self._holder[np.concatenate([self._sets[other] for other in others])] == row
        )
        sizes = self._sizes[others]
        return np.add.reduceat(is_shared, offsets(sizes)[:-1]), sizes + self._sizes[row]
