"""Pre-tokenization: split texts into the pre-tokens that byte-level BPE encodes independently."""

import sys
from collections.abc import Callable
from functools import partial

import numpy as np
import pyarrow as pa
import regex

from hearthwatch.llm.arrays import offsets

# The pre-tokenization pattern used by the public 50k byte-level vocabularies, and the contraction
# suffixes that it matches after an apostrophe.
SPLIT_PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)
_CONTRACTION_SUFFIXES = ("s", "t", "re", "ve", "m", "ll", "d")

_OTHER, _BLANK, _LETTER, _NUMBER = range(4)

Splitter = Callable[[list[str]], pa.ListArray]


def make_splitter(pattern: str = SPLIT_PATTERN) -> Splitter:
    """Return a function that maps each text to its list of pattern matches, as UTF-8 bytes.

    Matches of ``SPLIT_PATTERN`` are runs of a single character class, so they are found with
    vectorized array operations, which avoids creating a Python object per match.
    """
    if pattern == SPLIT_PATTERN:
        return partial(_split_into_runs, kind_of=_build_char_class_table())
    compiled = regex.compile(pattern)
    if compiled.groups:
        raise ValueError("the split pattern must not capture groups")
    return lambda texts: pa.array(map(compiled.findall, texts), pa.list_(pa.binary()))


def _build_char_class_table() -> np.ndarray:
    """Build a lookup table from Unicode code point to character class."""
    characters = "".join(map(chr, range(sys.maxunicode + 1)))
    class_table = np.full(len(characters), _OTHER, np.uint8)
    for char_class, pattern in (
        (_BLANK, r"\s+"),
        (_LETTER, r"\p{L}+"),
        (_NUMBER, r"\p{N}+"),
    ):
        for match in regex.finditer(pattern, characters):
            class_table[match.start() : match.end()] = char_class
    return class_table


def _split_into_runs(texts: list[str], kind_of: np.ndarray) -> pa.ListArray:
    joined = "".join(texts)
    text_offsets = offsets(list(map(len, texts)))
    code_points = np.frombuffer(joined.encode("utf-32-le"), "<u4")
    is_boundary = _find_run_boundaries(
        code_points, kind_of.take(code_points), text_offsets
    )
    _adjust_contraction_boundaries(is_boundary, code_points, text_offsets)
    char_offsets = np.flatnonzero(is_boundary)

    encoded = joined.encode()
    is_char_start = np.frombuffer(encoded, np.uint8) & 0xC0 != 0x80
    byte_offsets = np.flatnonzero(np.append(is_char_start, True))[char_offsets]
    buffers = [None, pa.py_buffer(byte_offsets), pa.py_buffer(encoded)]
    pre_tokens = pa.Array.from_buffers(
        pa.large_binary(), len(char_offsets) - 1, buffers
    )
    return pa.ListArray.from_arrays(
        np.searchsorted(char_offsets, text_offsets), pre_tokens
    )


def _find_run_boundaries(
    code_points: np.ndarray, classes: np.ndarray, text_offsets: np.ndarray
) -> np.ndarray:
    """Return a mask of the positions where a run or text starts, including the end position.

    The last whitespace character before non-whitespace is split from its run. If it is a space, it
    becomes part of the next run.
    """
    is_boundary = np.zeros(len(code_points) + 1, bool)
    is_boundary[text_offsets] = True
    is_last_whitespace = (
        (classes[:-1] == _BLANK) & (classes[1:] != _BLANK) & ~is_boundary[1:-1]
    )
    is_boundary[1:-1] |= (classes[:-1] != classes[1:]) & (code_points[:-1] != ord(" "))
    is_boundary[:-2] |= is_last_whitespace
    return is_boundary


def _adjust_contraction_boundaries(
    is_boundary: np.ndarray, code_points: np.ndarray, text_offsets: np.ndarray
) -> None:
    """Update the mask in place so an apostrophe and its contraction suffix form one pre-token.

    The apostrophe must start a run, and the suffix must be in the same text.
    """
    apostrophes = np.flatnonzero((code_points == ord("'")) & is_boundary[:-1])
    remaining = (
        text_offsets[np.searchsorted(text_offsets, apostrophes, "right")] - apostrophes
    )
    for suffix in _CONTRACTION_SUFFIXES:
        matches = apostrophes[remaining > len(suffix)]
        for offset, letter in enumerate(suffix, 1):
            matches = matches[code_points[matches + offset] == ord(letter)]
        is_boundary[matches + 1] = False
        is_boundary[matches + 1 + len(suffix)] = True
