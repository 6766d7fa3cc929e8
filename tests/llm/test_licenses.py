import random
import re

import pytest

from hearthwatch.llm import queries
from hearthwatch.llm.license_texts import PHRASES, TEMPLATES
from hearthwatch.llm.licenses import LicenseScanner, scan_licenses
from hearthwatch.llm.suffix_automaton import SuffixAutomaton
from tests.llm.corpus import documents, sort_rows, random_text, collect_sorted_rows


def brute_force_mentions(doc_id, text):
    words = re.findall(
        rb"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", (text or "").encode().lower()
    )
    mentions = [
        (start, label)
        for label, phrase in PHRASES
        for phrase_words in [phrase.lower().encode().split()]
        for start in range(len(words))
        if words[start : start + len(phrase_words)] == phrase_words
    ]
    starts = [start for start, _ in mentions]
    labels = ",".join(sorted({label for _, label in mentions}))
    start_bounds = min(starts, default=None), max(starts, default=None)
    return doc_id, len(words), len(mentions), *start_bounds, labels


@pytest.mark.parametrize("seed", range(30))
def test_matching_statistics_match_brute_force(seed):
    rng = random.Random(seed)
    sequences = [rng.choices(range(3), k=rng.randint(1, 12)) for _ in range(4)]
    stream = rng.choices(range(4), [5, 5, 5, 1], k=60)
    automaton = SuffixAutomaton(sequences)

    def find_end_positions(pattern):
        return [
            (sequence_id, end)
            for sequence_id, sequence in enumerate(sequences)
            for end in range(len(pattern), len(sequence) + 1)
            if sequence[end - len(pattern) : end] == pattern
        ]

    for end, (state, length) in enumerate(automaton.matching_statistics(stream), 1):
        assert length == max(
            n for n in range(end + 1) if find_end_positions(stream[end - n : end])
        )
        assert not length or automaton.ends[state] == find_end_positions(
            stream[end - length : end]
        )


def test_mentions_in_edge_case_rows_match_brute_force(spark, tmp_path):
    rng = random.Random(1)
    parts = [
        "MIT",
        "mit",
        "License",
        "apache",
        "general public",
        "the",
        "under",
        "gnu",
        "É",
        "2",
    ]
    separators = [" ", " ", "_", "\n* ", "", "\xa0"]
    texts = [
        "".join(rng.choice(parts) + rng.choice(separators) for _ in range(40))
        for _ in range(300)
    ]
    texts += [
        None,
        "",
        "mit",
        "license",
        random_text(rng, 400_000) + " mit license" * 5000,
    ]
    rows = [*enumerate(texts), (None, "MIT-License"), *[(-1, "apache license")] * 2]
    df = documents(spark, rows, mentions="x", score="y")
    df.write.parquet(str(tmp_path / "documents.parquet"))
    actual = collect_sorted_rows(queries.license_scan(spark, str(tmp_path)))
    assert [row[:6] for row in actual] == sort_rows(
        brute_force_mentions(*row) for row in rows
    )
    for *_, base_labels, labels, score in actual:
        assert set(base_labels.split(",")) <= {"", *labels.split(",")}
        assert 0 <= score <= 1


def test_distinguishes_similar_license_templates(spark):
    texts = [f"lo ka {text} mi" for _, text in TEMPLATES]
    actual = collect_sorted_rows(scan_licenses(documents(spark, enumerate(texts))))
    for doc_id, n_words, _, notices, best_coverage in actual:
        assert (notices, best_coverage) == (
            [(TEMPLATES[doc_id][0], 2, n_words - 1, 1.0)],
            1.0,
        )


def test_match_chaining_tolerates_edits_but_not_reordering_or_long_gaps(spark):
    # Synthetic test data: deliberately altered license texts.
    words = dict(TEMPLATES)["bsd"].split()
    edited = [
        *words[:10],
        "by",
        "Kalo",
        "Ltd",
        *words[10:30],
        *words[33:50],
        "ne",
        *words[51:],
    ]
    reordered = [*words[32:], *words[:32]]
    with_long_gap = [*words[:32], *["ka"] * 50, *words[32:]]
    texts = ["\n# ".join(variant) for variant in (edited, reordered, with_long_gap)]
    actual = collect_sorted_rows(scan_licenses(documents(spark, enumerate(texts))))
    [notice] = actual[0][3]
    assert (notice.label, notice.start, notice.end) == ("bsd", 0, actual[0][1])
    assert 0.9 < notice.coverage < 1
    assert all(
        not notices and 0.4 < best_coverage < 0.7
        for *_, notices, best_coverage in actual[1:]
    )


def test_supports_custom_phrases_and_templates(spark):
    scanner = LicenseScanner([("one", "copyleft")], [("own", "ka lo mi ne")])
    actual = collect_sorted_rows(
        scan_licenses(documents(spark, [(1, "x Copyleft x ka lo mi ne")]), scanner)
    )
    assert actual == [(1, 7, [("one", 1)], [("own", 3, 7, 1.0)], 1.0)]


def test_empty_input_returns_no_rows(spark):
    assert collect_sorted_rows(scan_licenses(documents(spark, []))) == []
