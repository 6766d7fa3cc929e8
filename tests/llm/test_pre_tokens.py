import random
from itertools import product

import pytest
import regex

from hearthwatch.llm.pre_tokens import SPLIT_PATTERN, make_splitter


@pytest.fixture(scope="module")
def split():
    return make_splitter()


def regex_pre_tokenize(texts):
    find_all = regex.compile(SPLIT_PATTERN).findall
    return [[match.encode() for match in find_all(text)] for text in texts]


def test_splitter_matches_regex_on_all_short_strings(split):
    texts = [
        "".join(chars)
        for size in range(6)
        for chars in product(" \n'sl1.é", repeat=size)
    ]
    random.Random(1).shuffle(texts)
    assert split(texts).to_pylist() == regex_pre_tokenize(texts)


def test_splitter_matches_regex_on_random_strings(split):
    rng = random.Random(2)
    parts = [
        *" \t\r\x1c\x85\xa0　\0'stmdrevlS²中🙂\U0010ffff",
        "'re",
        "'ve",
        "'ll",
        "  ",
    ]
    texts = ["".join(rng.choices(parts, k=rng.randint(0, 40))) for _ in range(3000)]
    assert split(texts).to_pylist() == regex_pre_tokenize(texts)


@pytest.mark.parametrize(
    "texts", [[], [""], ["", ""], [" "], ["'"], ["a'l", "l ", "", "b"]]
)
def test_pre_tokens_do_not_cross_text_boundaries(split, texts):
    assert split(texts).to_pylist() == regex_pre_tokenize(texts)


def test_supports_custom_pattern_and_rejects_capture_groups():
    assert make_splitter(r"\d{1,2}|\D+")(["a123", ""]).to_pylist() == [
        [b"a", b"12", b"3"],
        [],
    ]
    with pytest.raises(ValueError, match="capture"):
        make_splitter("(a)")
