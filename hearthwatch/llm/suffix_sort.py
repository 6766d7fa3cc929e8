"""Task-local sparse suffix array operations: suffix sampling, sorting and comparison.

A *window* is a substring of ``length`` bytes. Its *anchor* (minimizer) is the position of its
``lead``-byte n-gram with the smallest hash (Schleimer, Wilkerson and Aiken, "Winnowing", 2003).
Equal windows have their anchor at the same offset, and adjacent windows usually share one. So only
the suffixes at anchors are sorted, each with the preceding bytes that its windows cover.
"""

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from hearthwatch.llm.arrays import odd_multipliers, concat_ranges

_POSITION_BITS = 20
_POSITION_MASK = np.uint64(2**_POSITION_BITS - 1)
_WINDOWS_PER_BATCH = 2**16
_MULTIPLIERS = odd_multipliers(_POSITION_BITS + 1)
_SYMBOL_BYTES = 8

MAX_LENGTH = 2**16


class Anchors(NamedTuple):
    """Anchor positions in a text, with the byte ranges their windows span and their hashes."""

    places: np.ndarray
    starts: np.ndarray
    ends: np.ndarray
    hashes: np.ndarray


class SuffixMatches(NamedTuple):
    """The result of comparing the suffixes in one bucket.

    ``repeated`` indexes the suffixes with windows duplicated in the bucket. Those windows span
    ``starts`` to ``ends``, relative to the anchor. ``bordering`` indexes the suffixes that could
    have a match in an adjacent bucket, with equal suffixes deduplicated.
    """

    repeated: np.ndarray
    starts: np.ndarray
    ends: np.ndarray
    bordering: np.ndarray


def iter_anchors(text: bytes, length: int, lead: int) -> Iterator[Anchors]:
    """Yield the anchors of all windows in a text, in batches of bounded size."""
    for offset in range(0, len(text) - length + 1, _WINDOWS_PER_BATCH):
        chunk = text[offset : offset + _WINDOWS_PER_BATCH + length - 1]
        hashes = np.frombuffer(chunk, np.uint8).astype(np.uint64)
        for level, step in enumerate(_doubling_steps(lead)):
            hashes = hashes[:-step] * _MULTIPLIERS[level] + hashes[step:]
        minimizers = (hashes * _MULTIPLIERS[-1] & ~_POSITION_MASK) | np.arange(
            len(hashes), dtype=np.uint64
        )
        for step in _doubling_steps(length - lead + 1):
            minimizers = np.minimum(minimizers[:-step], minimizers[step:])
        bounds = np.flatnonzero(
            np.concatenate([[True], minimizers[1:] != minimizers[:-1], [True]])
        )
        positions = (minimizers[bounds[:-1]] & _POSITION_MASK).view(np.int64)
        bounds += offset
        yield Anchors(
            positions + offset,
            bounds[:-1],
            bounds[1:] + (length - 1),
            hashes[positions].view(np.int64),
        )


def multikey_quicksort(strings: np.ndarray) -> np.ndarray:
    """Return the indices that sort the rows of a byte matrix whose width is a multiple of eight.

    This is the three-way radix quicksort of Bentley and Sedgewick (1997) on eight-byte symbols.
    All unsorted ranges are partitioned together, one recursion level per pass.
    """
    symbols = strings.view(">u8").astype(np.uint64)
    order = np.arange(len(symbols))
    rng = np.random.default_rng(0)
    starts, sizes, depths = np.array([[0], [len(symbols)], [0]])
    while (unsorted := (sizes > 1) & (depths < symbols.shape[1])).any():
        starts = starts[unsorted]
        sizes = sizes[unsorted]
        depths = depths[unsorted]
        rows = order[concat_ranges(starts, sizes)]
        values = symbols[rows, np.repeat(depths, sizes)]
        pivots = np.repeat(symbols[order[starts + rng.integers(sizes)], depths], sizes)
        offsets, partitions = np.cumsum(sizes) - sizes, []
        for mask, depth_step in (
            (values < pivots, 0),
            (values == pivots, 1),
            (values > pivots, 0),
        ):
            counts = np.add.reduceat(mask, offsets)
            order[concat_ranges(starts, counts)] = rows[mask]
            partitions.append([starts, counts, depths + depth_step])
            starts = starts + counts
        starts, sizes, depths = np.hstack(partitions)
    return order


def compare_suffixes(
    suffixes: pa.Array, left_contexts: pa.Array, length: int, lead: int
) -> SuffixMatches:
    """Find the duplicate windows in a non-empty bucket of suffixes."""
    suffix_bytes = _to_padded_matrix(suffixes, length)
    reversed_contexts = _to_padded_matrix(
        pc.binary_reverse(left_contexts), length - lead
    )
    # The minimum and maximum number of bytes before its anchor at which a suffix's windows start.
    offset_ranges = np.column_stack(
        [
            length - pc.binary_length(suffixes).to_numpy(),
            pc.binary_length(left_contexts).to_numpy(),
        ]
    ).astype(np.int32)
    sort_keys = np.hstack(
        [suffix_bytes, reversed_contexts, offset_ranges.view(np.uint8)]
    )
    order = multikey_quicksort(sort_keys)
    lcp = _common_prefix_lengths(sort_keys[order])

    is_new = lcp < sort_keys.shape[1]
    distinct = order[is_new]
    lcp = lcp[is_new]
    group_ids = np.cumsum(is_new) - 1
    repeat_bounds = _find_repeated_window_bounds(
        lcp, reversed_contexts[distinct], offset_ranges[distinct], length
    )
    has_duplicate = np.bincount(group_ids) > 1
    repeat_bounds[has_duplicate] = offset_ranges[distinct[has_duplicate]]

    min_offsets, max_offsets = repeat_bounds[group_ids].T
    has_match = min_offsets <= max_offsets
    prefix_ids = np.cumsum(lcp < lead)
    boundary_indices = distinct[
        (prefix_ids == prefix_ids[0]) | (prefix_ids == prefix_ids[-1])
    ]
    return SuffixMatches(
        order[has_match],
        -max_offsets[has_match],
        length - min_offsets[has_match],
        boundary_indices,
    )


def _find_repeated_window_bounds(
    suffix_lcp: np.ndarray,
    reversed_contexts: np.ndarray,
    offset_ranges: np.ndarray,
    length: int,
) -> np.ndarray:
    """Return each sorted suffix's minimum and maximum offset of a window shared with another.

    Offsets count backwards from the anchor. Two windows at the same offset are equal if they share
    a longest-common-prefix (LCP) interval in both suffix order and reversed left-context order.
    """
    context_order = multikey_quicksort(reversed_contexts)
    context_lcp = _common_prefix_lengths(reversed_contexts[context_order])
    context_rank = np.argsort(context_order)
    repeat_bounds = np.tile([length, -1], (len(offset_ranges), 1))
    min_offsets, max_offsets = offset_ranges.T.copy()
    for offset in range(min_offsets.min(), max_offsets.max() + 1):
        candidates = np.flatnonzero((min_offsets <= offset) & (offset <= max_offsets))
        window_keys = np.cumsum(suffix_lcp < length - offset)[candidates] * (
            len(offset_ranges) + 1
        )
        window_keys += np.cumsum(context_lcp < offset)[context_rank[candidates]]
        window_order = np.argsort(window_keys)
        duplicates = np.flatnonzero(np.diff(window_keys[window_order]) == 0)
        matches = candidates[window_order[np.concatenate([duplicates, duplicates + 1])]]
        repeat_bounds[matches, 0], repeat_bounds[matches, 1] = (
            np.minimum(repeat_bounds[matches, 0], offset),
            offset,
        )
    return repeat_bounds


def _doubling_steps(width: int) -> Iterator[int]:
    """Yield the shifts that build a sliding aggregate over ``width`` positions by doubling."""
    covered = 1
    while covered < width:
        step = min(covered, width - covered)
        yield step
        covered += step


def _to_padded_matrix(values: pa.Array, max_length: int) -> np.ndarray:
    width = (max_length // _SYMBOL_BYTES + 1) * _SYMBOL_BYTES
    return np.array(values.to_pylist(), f"S{width}").view(np.uint8).reshape(-1, width)


def _common_prefix_lengths(strings: np.ndarray) -> np.ndarray:
    """Return the LCP array: the number of leading bytes each row shares with the previous row."""
    differs = np.ones((len(strings), strings.shape[1] + 1), bool)
    np.not_equal(strings[1:], strings[:-1], out=differs[1:, :-1])
    return differs.argmax(axis=1)
