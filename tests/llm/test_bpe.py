import base64
import hashlib
import os
import random
import unicodedata
from pathlib import Path

import pyarrow as pa
import pytest
import tiktoken

from hearthwatch.llm import bpe, queries
from hearthwatch.llm.perfect_hash import PerfectHash
from tests.llm.corpus import documents, sort_rows, random_text, collect_sorted_rows


@pytest.fixture(scope="module")
def ranks():
    lines = (
        Path(os.environ["TOKENIZER_DIR"], queries.RANK_FILE).read_bytes().splitlines()
    )
    return {
        base64.b64decode(token): int(rank) for token, rank in map(bytes.split, lines)
    }


@pytest.fixture(scope="module")
def tokenizer(ranks):
    return bpe.Tokenizer(ranks)


@pytest.fixture(scope="module")
def expected_ids(ranks):
    settings = {
        "pat_str": bpe.SPLIT_PATTERN,
        "mergeable_ranks": ranks,
        "special_tokens": {},
    }
    return tiktoken.Encoding("test", **settings).encode_ordinary


def test_random_strings_match_tiktoken(tokenizer, expected_ids):
    rng = random.Random(1)
    parts = [
        *" \n\t\r\x1c\x85\xa0\u2028\u200b\0'sdtaA1²é中🙂.-",
        "'ll",
        "  ",
        "e\u0301",
        "the",
    ]
    texts = ["".join(rng.choices(parts, k=rng.randint(0, 30))) for _ in range(5000)]
    actual = tokenizer.encoder()(pa.array(texts, pa.binary()))
    assert actual.to_pylist() == list(map(expected_ids, texts))


def test_assigned_unicode_characters_match_tiktoken(tokenizer, expected_ids):
    characters = map(chr, range(0x20000))
    assigned = (
        char for char in characters if unicodedata.category(char) not in ("Cn", "Cs")
    )
    texts = [f"{char}'s\n\n{char}" for char in assigned]
    actual = tokenizer.encoder()(pa.array(texts, pa.binary())).to_pylist()
    assert [
        text
        for text, ids in zip(texts, actual, strict=True)
        if ids != expected_ids(text)
    ] == []


def test_edge_case_rows_round_trip(spark, tokenizer, expected_ids):
    long_texts = [random_text(random.Random(2), 400_000), "ab" * 20_000]
    rows = [
        (None, "x"),
        *[(9, "twice")] * 2,
        *enumerate([None, "", "<|endoftext|>", *long_texts]),
    ]
    encoded_df = bpe.encode(documents(spark, rows, ids="x", decoded="y"), tokenizer)
    texts = [(doc_id, text or "") for doc_id, text in rows]
    assert collect_sorted_rows(encoded_df) == sort_rows(
        (doc_id, expected_ids(text)) for doc_id, text in texts
    )
    decoded_df = bpe.decode(encoded_df, tokenizer)
    assert collect_sorted_rows(decoded_df) == sort_rows(
        (doc_id, text.encode()) for doc_id, text in texts
    )


def test_encode_passes_through_selected_columns(spark, tokenizer, expected_ids):
    df = documents(spark, [(1, "one two"), (2, None)], source="s", lang="en")
    encoded_df = bpe.encode(df, tokenizer, carry=["source"])
    assert collect_sorted_rows(encoded_df) == [
        (1, "s", expected_ids("one two")),
        (2, "s", []),
    ]
    with pytest.raises(ValueError, match="carried"):
        bpe.encode(df, tokenizer, carry=["text"])


def test_unknown_ids_decode_to_null(spark, tokenizer):
    rows = list(
        enumerate([None, [64, None], [64, -1], [64, 10**6], [2**40], [], [64, 127]])
    )
    decoded_df = bpe.decode(
        spark.createDataFrame(rows, "doc_id long, ids array<long>"), tokenizer
    )
    assert [text for _, text in collect_sorted_rows(decoded_df)] == [
        *[None] * 5,
        b"",
        b"a\xc3",
    ]


def test_empty_input_returns_no_rows(spark, tokenizer):
    assert collect_sorted_rows(bpe.round_trip(documents(spark, []), tokenizer)) == []


def test_sample_data_digests_match_tiktoken(spark, data_root, expected_ids):
    def sha256_hex(text):
        return hashlib.sha256(text.encode()).hexdigest()

    data_dir = str(data_root / "sf0.01")
    expected = []
    for row in queries.read_table(spark, data_dir, "documents").collect():
        ids = expected_ids(row.text)
        expected.append(
            (
                row.doc_id,
                len(ids),
                sha256_hex(" ".join(map(str, ids))),
                sha256_hex(row.text),
            )
        )
    assert collect_sorted_rows(queries.bpe_round_trip(spark, data_dir)) == sorted(
        expected
    )


@pytest.mark.parametrize("size", [1, 2, 3, 1000])
def test_hash_is_minimal_and_perfect(size):
    keys = [str(number).encode() for number in range(size)]
    table = PerfectHash(keys)
    assert sorted(map(table.slot, keys)) == list(range(size))
    assert {table.slot(b"x" + key) for key in keys} == {None}
