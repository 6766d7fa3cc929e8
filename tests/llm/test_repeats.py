import hashlib
import random
from collections import Counter

import numpy as np
import pytest

from hearthwatch.llm import queries, repeats
from hearthwatch.llm.repeats import remove_repeats
from hearthwatch.llm.suffix_sort import iter_anchors, multikey_quicksort
from tests.llm.corpus import (
    documents,
    sort_rows,
    random_text,
    perturb_text,
    collect_sorted_rows,
)


def brute_force_repeats(rows, length):
    texts = [(text or "").encode() for _, text in rows]
    window_counts = Counter(
        text[i : i + length] for text in texts for i in range(len(text) - length + 1)
    )
    results = []
    for (doc_id, _), text in zip(rows, texts, strict=True):
        duplicate_mask = np.zeros(len(text), bool)
        for i in range(len(text) - length + 1):
            if window_counts[text[i : i + length]] > 1:
                duplicate_mask[i : i + length] = True
        spans = np.flatnonzero(
            np.diff(duplicate_mask, prepend=False, append=False)
        ).reshape(-1, 2)
        deduplicated_text = np.frombuffer(text, np.uint8)[~duplicate_mask].tobytes()
        results.append((doc_id, len(text), spans.tolist(), deduplicated_text))
    return sort_rows(results)


def result(df, **kwargs):
    return sort_rows(
        (row.document.doc_id, row.n_bytes, list(map(list, row.spans)), row.kept)
        for row in remove_repeats(df, **kwargs).collect()
    )


@pytest.mark.parametrize("bucket_rows", [40, 50_000])
def test_repeats_near_length_threshold_match_brute_force(spark, bucket_rows):
    rng = random.Random(1)
    base = random_text(rng, 200)
    line = random_text(rng, 22)
    passage = random_text(rng, 45)
    excerpts = [base[start:][: 175 + start % 30] for start in range(0, 900, 41)]
    line_variants = [f"{line} {rng.choice(['', passage[:70]])}" for _ in range(80)]
    texts = [
        *(perturb_text(rng, base, 6) for _ in range(5)),
        *(
            f"{random_text(rng, 9)}<{excerpt}>{random_text(rng, 9)}"
            for excerpt in excerpts
        ),
        *(
            f"{random_text(rng, 20)} {variant} {random_text(rng, 20)}"
            for variant in line_variants
        ),
        *(
            f"{random_text(rng, rng.randint(0, 30))} {passage} {random_text(rng, 20)}"
            for _ in range(80)
        ),
    ]
    rows = list(enumerate(texts))
    assert result(
        documents(spark, rows), bucket_rows=bucket_rows
    ) == brute_force_repeats(rows, 200)


@pytest.mark.parametrize("length", [1, 13, 16])
def test_random_repeats_across_bucket_boundaries_match_brute_force(spark, length):
    rng = random.Random(length)
    rows = [
        (doc_id, "".join(rng.choices("a\0", k=rng.randint(0, 60))))
        for doc_id in range(40)
    ]
    actual = result(documents(spark, rows), length=length, bucket_rows=20)
    assert actual == brute_force_repeats(rows, length)


def test_ranges_with_many_buckets_match_brute_force(spark, monkeypatch):
    monkeypatch.setattr(repeats, "_MAX_RANGES", 3)
    rng = random.Random(5)
    rows = [
        (doc_id, "".join(rng.choices("ab", [9, 1], k=rng.randint(0, 120))))
        for doc_id in range(99)
    ]
    assert result(
        documents(spark, rows), length=40, bucket_rows=16
    ) == brute_force_repeats(rows, 40)


def test_edge_case_rows_match_brute_force(spark):
    rng = random.Random(2)
    long_text = random_text(rng, 30_000)
    duplicate_text = random_text(rng, 50)
    at_threshold = rng.randbytes(100).hex()
    below_threshold = rng.randbytes(100).hex()[:199]
    rows = [
        *((1, None), (2, ""), (3, "a" * 200), (4, "b" * 201), (5, "xyz" * 2000)),
        *(
            (6, at_threshold),
            (6, f"<{at_threshold}>"),
            (None, below_threshold),
            (None, f"<{below_threshold}>"),
        ),
        *[(7, duplicate_text)] * 2,
        (8, long_text + long_text[60_000:70_000]),
    ]
    df = documents(spark, rows, key="x", spans="y", document="z")
    assert result(df) == brute_force_repeats(rows, 200)


def test_whole_characters_option_preserves_valid_utf8(spark):
    df = documents(spark, [(1, "xÄ-common-éy"), (2, "zĄ-common-èw")])
    deduplicated_texts = [
        row[-1] for row in result(df, length=8, whole_characters=True)
    ]
    assert deduplicated_texts == [b"xy", b"zw"]


def test_empty_input_returns_no_rows(spark):
    assert result(documents(spark, [])) == []


def test_sample_data_matches_brute_force(spark, data_root):
    data_dir = str(data_root / "sf0.001")
    rows = (
        queries.read_table(spark, data_dir, "documents")
        .select("doc_id", "text")
        .collect()
    )
    assert collect_sorted_rows(queries.suffix_array_dedup(spark, data_dir)) == [
        (
            doc_id,
            size,
            size - len(deduplicated_text),
            len(spans),
            hashlib.sha256(deduplicated_text).hexdigest(),
        )
        for doc_id, size, spans, deduplicated_text in brute_force_repeats(rows, 200)
    ]


def test_multikey_quicksort_matches_builtin_sort():
    strings = (
        np.random.default_rng(3)
        .choice([0, 255], (3000, 24), p=[0.9, 0.1])
        .astype(np.uint8)
    )
    rows = list(map(bytes, strings))
    assert [rows[i] for i in multikey_quicksort(strings)] == sorted(rows)


def test_anchors_are_sparse_and_cover_all_windows():
    text = random_text(random.Random(4), 30_000).encode()
    _, starts, ends, _ = map(
        np.concatenate, zip(*iter_anchors(text, 200, 50), strict=True)
    )
    assert [*starts, len(text) - 199] == [0, *(ends - 199)]
    assert len(starts) < len(text) / 60
