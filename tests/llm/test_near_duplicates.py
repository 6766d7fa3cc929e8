import random
from collections import Counter
from itertools import combinations, permutations

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql.functions import explode

from hearthwatch.llm.batches import rebatch_by_group
from hearthwatch.llm.hamming import (
    MultiIndex,
    find_neighbor_labels,
    find_shared_buckets,
)
from hearthwatch.llm.near_duplicates import (
    miss_probability,
    find_near_duplicates,
    without_near_duplicates,
)
from hearthwatch.llm.shingles import ShingleSimilarity, minhash
from hearthwatch.llm.tiles import (
    TILE_KEY,
    partition_by_tile,
    iter_candidate_pairs,
    replicate_to_tiles,
)
from tests.llm.corpus import (
    documents,
    reference_connected_components,
    random_text,
    perturb_text,
    collect_sorted_rows,
)


def shingles(text):
    words = (text or "").encode().lower().split()
    return {
        tuple(words[start : start + 5])
        for start in range(max(len(words) - 4, 1))
        if words
    }


def brute_force_clusters(rows):
    sets = {doc_id: shingles(text) for doc_id, text in rows}
    edges = [
        (a, b)
        for a, b in combinations(sets, 2)
        if sets[a] and 100 * len(sets[a] & sets[b]) >= 75 * len(sets[a] | sets[b])
    ]
    components = reference_connected_components(sets, edges)
    return sorted(
        (doc_id, len(sets[doc_id]), components[doc_id], doc_id == components[doc_id])
        for doc_id in sets
    )


def result(df, **kwargs):
    return collect_sorted_rows(find_near_duplicates(df, **kwargs).drop("text_hash"))


@pytest.mark.parametrize("part_rows", [16, 1024])
def test_large_clusters_chains_and_shared_passages_match_brute_force(spark, part_rows):
    rng = random.Random(1)
    base = random_text(rng, 150)
    passage = random_text(rng, 60)
    chain = [random_text(rng, 120)]
    for _ in range(30):
        chain.append(perturb_text(rng, chain[-1], 2))
    texts = [
        *chain,
        *(perturb_text(rng, base, rng.randint(0, 9)) for _ in range(120)),
        *(f"{passage} {random_text(rng, rng.randint(5, 40))}" for _ in range(40)),
        *(random_text(rng, 50) for _ in range(40)),
        *[random_text(rng, 30)] * 100,
    ]
    rng.shuffle(texts)
    rows = list(enumerate(texts, -50))
    assert result(documents(spark, rows), part_rows=part_rows) == brute_force_clusters(
        rows
    )


def test_edge_case_texts_and_threshold_boundary_match_brute_force(spark):
    long_text = random_text(random.Random(2), 400_000)
    texts = [
        *(
            None,
            None,
            "",
            " \t\n",
            "One",
            "oNE\v",
            "one two",
            "two one",
            "É",
            "é",
            "one\xa0two",
        ),
        *(
            "a b c d e f g",
            "a b c d e f g h",
            "p q r s t u",
            "p q r s t u v",
            "x " * 99,
            "x " * 5,
        ),
        *(long_text, long_text + " more"),
    ]
    rows = list(enumerate(texts))
    actual = result(documents(spark, rows, id="x", kept="x", signature="x"))
    assert actual == brute_force_clusters(rows)
    assert [row[2] for row in actual[11:15]] == [11, 11, 13, 14]


def test_handles_null_and_duplicate_ids(spark):
    rows = [(None, "a b"), (1, "a b"), (1, "a b"), (2, "A  b"), (3, "c"), (3, "d")]
    df = documents(spark, rows, document="x", text_hash="y")
    assert result(df) == [(1, 1, 1, True), (2, 1, 1, False), (3, 1, 3, True)]
    deduplicated_df = without_near_duplicates(df)
    assert deduplicated_df.columns == df.columns
    assert [row[0] for row in collect_sorted_rows(deduplicated_df)] == [None, 1, 3]


def test_empty_input_returns_no_rows(spark):
    assert result(documents(spark, [])) == []


def test_rejects_index_with_high_miss_probability(spark):
    assert miss_probability(MultiIndex(), 0.75) < 3e-4
    assert miss_probability(MultiIndex(), 0.8) < 1e-6
    with pytest.raises(ValueError, match="too few errors"):
        find_near_duplicates(documents(spark, []), ShingleSimilarity(threshold=0.5))


def test_minhash_estimates_jaccard_similarity():
    rng = random.Random(3)
    z_scores = []
    for _ in range(300):
        text = random_text(rng, rng.randint(30, 200))
        pair = [text, perturb_text(rng, text, 3)]
        a, b = map(shingles, pair)
        similarity = len(a & b) / len(a | b)
        left, right = minhash(
            ShingleSimilarity().sets(pa.array(pair, pa.binary())), 120, np.uint16
        )
        standard_error = np.sqrt(similarity * (1 - similarity) / 120)
        z_scores.append(((left == right).mean() - similarity) / standard_error)
    assert abs(np.mean(z_scores)) < 0.2
    assert np.std(z_scores) < 1.15


@pytest.mark.parametrize("index", [MultiIndex(3, 4, 1, 8), MultiIndex(2, 6, 2, 16)])
def test_hamming_join_matches_brute_force(spark, index):
    signatures = (
        np.random.default_rng(4).integers(0, 3, (120, 12)).astype(index.symbol_type)
    )
    df = spark.createDataFrame(
        [(i, i, i, signature.tobytes()) for i, signature in enumerate(signatures)],
        "id long, label long, group long, signature binary",
    )
    actual_df = find_neighbor_labels(
        find_shared_buckets(df, index), df, index, part_rows=3
    )
    assert collect_sorted_rows(actual_df.select("id", explode("labels"))) == [
        (a, b)
        for a, b in permutations(range(len(signatures)), 2)
        if (signatures[a] != signatures[b]).sum() <= index.max_distance
    ]


def test_tiles_have_bounded_size_and_yield_each_candidate_pair_once(spark):
    df = spark.range(200).selectExpr(
        "id", "0L AS bucket", "id < 25 AS active", "25 AS actives", "175 AS passives"
    )
    pair_counts, tile_sizes = Counter(), []
    for tiles, bounds in rebatch_by_group(
        partition_by_tile(replicate_to_tiles(df, 10)).toArrow().to_batches(7), *TILE_KEY
    ):
        ids = tiles["id"].to_numpy()
        tile_sizes.extend(np.diff(bounds))
        for left, right in iter_candidate_pairs(tiles, bounds):
            pair_counts.update(map(frozenset, zip(ids[left], ids[right], strict=True)))
    assert pair_counts == Counter(
        frozenset(pair) for pair in combinations(range(200), 2) if pair[0] < 25
    )
    assert max(tile_sizes) < 40
