"""Helpers for building small test corpora. All texts are generated from random syllables."""

import random

SYLLABLES = ["ka", "lo", "mi", "ne", "ru", "sta", "ver", "é", "ön", "the", "qui", "za"]


def words(rng: random.Random, count: int) -> list[str]:
    return ["".join(rng.choices(SYLLABLES, k=rng.randint(1, 4))) for _ in range(count)]


def random_text(rng: random.Random, n_words: int) -> str:
    return " ".join(words(rng, n_words))


def perturb_text(rng: random.Random, text: str, n_replacements: int) -> str:
    tokens = text.split()
    for index in rng.sample(range(len(tokens)), n_replacements):
        [tokens[index]] = words(rng, 1)
    return " ".join(tokens)


def documents(spark, rows, **extra_columns: str):
    """Create a DataFrame from ``(doc_id, text)`` rows, with optional string literal columns."""
    df = spark.createDataFrame(list(rows), "doc_id bigint, text string")
    return df.selectExpr(
        "*", *(f"'{value}' AS `{name}`" for name, value in extra_columns.items())
    )


def reference_connected_components(ids, edges) -> dict:
    """Map each ID to the minimum ID in its component by propagating labels until convergence."""
    components = {node: node for node in ids}
    while unmerged_edges := [
        (a, b) for a, b in edges if components[a] != components[b]
    ]:
        for a, b in unmerged_edges:
            components[a] = components[b] = min(components[a], components[b])
    return components


def collect_sorted_rows(df) -> list[tuple]:
    return sort_rows(map(tuple, df.collect()))


def sort_rows(rows) -> list[tuple]:
    return sorted(rows, key=lambda row: [(value is not None, value) for value in row])
