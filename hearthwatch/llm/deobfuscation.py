"""Deobfuscate leetspeak, inserted separators and repeated characters with a noisy-channel model.

Each input character has one or more candidates: itself, a letter it is a homoglyph of, or a
deletion if it is a repeat or a separator. The candidates form a lattice. The decoded text is the
path that minimizes edit cost plus negative log-likelihood under a character language model.

The model conditions on three characters, so all paths converge after three unambiguous characters.
Viterbi decoding therefore only runs on the spans between such points, and is vectorized across
thousands of spans at a time.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from string import ascii_lowercase
from typing import NamedTuple, Self

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf

from hearthwatch.llm.arrays import offsets, concat_ranges, slice_by_size
from hearthwatch.llm.batches import (
    Batches,
    iter_text_arrays,
    iter_text_batches,
    to_utf8_bytes,
)

# Characters substituted for letters, and separators inserted between letters.
HOMOGLYPHS = {
    "0": "o",
    "1": "il",
    "3": "e",
    "4": "a",
    "5": "s",
    "6": "g",
    "7": "t",
    "8": "b",
    "9": "g",
    "@": "a",
    "$": "s",
    "!": "i",
    "|": "il",
    "+": "t",
    "(": "c",
    "*": "aeiou",
}
SEPARATORS = " .-_*"
_MASK_CHAR = "*"

# Code points, lattices and paths use dozens of bytes of memory per byte of input text.
RESTORE_BATCH_BYTES = 256 * 1024

# Edit costs in nats. Doubled letters and hyphens cost more as they are common in normal text.
_LOOK_ALIKE = 2
_DOUBLED = 7
_STRETCHED = 1
_SPLIT = 6
_SPACED_OUT = 1

_NGRAM_ORDER = 4
_SPACE, _MARK, _DIGIT, _FIRST_LETTER = range(4)
_NUM_OTHER_LETTERS = 11
_NUM_SYMBOLS = _FIRST_LETTER + len(ascii_lowercase) + _NUM_OTHER_LETTERS
_NUM_CONTEXTS = _NUM_SYMBOLS ** (_NGRAM_ORDER - 1)
_STEPS_PER_NAT = 8
_MAX_LATTICE_LENGTH = 256
_POSITIONS_PER_BATCH = 32768
# A mask character adds many active paths, so lattices with masks are decoded in smaller batches.
_POSITIONS_PER_MASK = 5
_COST_BITS = 17
_NO_CANDIDATE = -1
_PADDING = "\n" * _NGRAM_ORDER


def _char_to_symbol(character: str) -> int:
    if character in ascii_lowercase:
        return _FIRST_LETTER + ascii_lowercase.index(character)
    if character.isalpha():
        return _NUM_SYMBOLS - 1 - ord(character) % _NUM_OTHER_LETTERS
    if character.isdigit():
        return _DIGIT
    return _SPACE if character.isspace() else _MARK


def _build_homoglyph_table() -> np.ndarray:
    table = np.zeros((128, max(map(len, HOMOGLYPHS.values()))), np.uint32)
    for character, letters in HOMOGLYPHS.items():
        table[ord(character), : len(letters)] = list(map(ord, letters))
    return table


# Lookup tables indexed by code point. Out-of-range code points are clipped to the last entry.
_SYMBOL_TABLE = np.array(
    [_char_to_symbol(chr(code)) for code in range(2**16)], np.uint8
)
_HOMOGLYPH_TABLE = _build_homoglyph_table()
_IS_HOMOGLYPH = _HOMOGLYPH_TABLE.any(axis=1)
_IS_SEPARATOR = np.isin(np.arange(128), list(map(ord, SEPARATORS)))


class CodePoints(NamedTuple):
    """Lowercased texts in one code point array, padded so that no n-gram spans two texts."""

    codes: np.ndarray
    starts: np.ndarray
    ends: np.ndarray

    @classmethod
    def of(cls, texts: pa.Array) -> Self:
        lowered = [text.decode(errors="replace").lower() for text in texts.to_pylist()]
        joined = _PADDING.join(["", *lowered, ""]).encode("utf-32-le")
        bounds = offsets([len(text) + len(_PADDING) for text in lowered])
        return cls(
            np.frombuffer(joined, "<u4"), bounds[:-1] + len(_PADDING), bounds[1:]
        )

    @property
    def symbols(self) -> np.ndarray:
        return _SYMBOL_TABLE.take(self.codes, mode="clip")

    def only_letters(self) -> Self:
        """Return a copy with every non-letter character replaced by a space."""
        return self._replace(
            codes=np.where(self.symbols >= _FIRST_LETTER, self.codes, ord(" "))
        )

    def texts(self) -> list[str]:
        joined = self.codes.tobytes().decode("utf-32-le")
        return [
            joined[start:end] for start, end in zip(self.starts, self.ends, strict=True)
        ]


@dataclass(frozen=True, eq=False)
class Deobfuscator:
    """A noisy-channel decoder backed by a character 4-gram model.

    ``surprise`` holds quantized negative log-probabilities and is 2.6 MB for any corpus size.
    """

    surprise: np.ndarray

    @classmethod
    def fit(cls, documents: DataFrame) -> Self:
        """Count the 4-grams in the ``text`` column and apply Witten-Bell smoothing."""
        partition_counts = documents.select(
            to_utf8_bytes("text").alias("text")
        ).mapInArrow(_count_ngrams, "gram bigint, uses bigint")
        totals = (
            partition_counts.groupBy("gram").agg(F.sum("uses").alias("uses")).toArrow()
        )
        counts = np.zeros(_NUM_SYMBOLS**_NGRAM_ORDER)
        counts[totals["gram"].to_numpy()] = totals["uses"].to_numpy()
        counts = counts.reshape([_NUM_SYMBOLS] * _NGRAM_ORDER)

        probs = np.full(_NUM_SYMBOLS, 1 / _NUM_SYMBOLS)
        for backoff in reversed(range(_NGRAM_ORDER)):
            marginal = counts.sum(axis=tuple(range(backoff)))
            num_types = np.maximum(
                np.count_nonzero(marginal, axis=-1, keepdims=True), 1
            )
            probs = (marginal + num_types * probs) / (
                marginal.sum(axis=-1, keepdims=True) + num_types
            )
        quantized_costs = np.rint(-np.log(probs.ravel()) * _STEPS_PER_NAT)
        return cls(np.minimum(quantized_costs, 255).astype(np.uint8))

    def restored(self, text: str = "text") -> Column:
        """Return the most likely lowercase decoding of a text column, treating null as empty."""

        @arrow_udf("string")
        def restore(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
            for texts in iter_text_arrays(batches, RESTORE_BATCH_BYTES):
                yield pa.array(self.restore(texts).texts(), pa.string())

        return restore(to_utf8_bytes(text))

    def restore(self, texts: pa.Array) -> CodePoints:
        """Deobfuscate a batch of UTF-8 texts by decoding their lattices."""
        observed = CodePoints.of(texts)
        lattices = _Lattices.of(observed)
        choices = np.zeros(len(lattices.places), np.int64)
        weights = np.where(
            lattices.readings[:, 0] == ord(_MASK_CHAR), _POSITIONS_PER_MASK, 1
        )
        for batch_slice in slice_by_size(
            np.add.reduceat(weights, lattices.bounds[:-1]), _POSITIONS_PER_BATCH
        ):
            for rows, best_choices in _viterbi(lattices, batch_slice, self.surprise):
                choices[rows] = best_choices
        codes = observed.codes.copy()
        codes[lattices.places] = lattices.readings[np.arange(len(choices)), choices]
        deleted = lattices.places[choices == lattices.silent_reading]
        bounds = np.array([observed.starts, observed.ends])
        return CodePoints(
            np.delete(codes, deleted), *(bounds - np.searchsorted(deleted, bounds))
        )


class _Lattices(NamedTuple):
    """Concatenated lattices for the ambiguous spans in a batch of texts.

    Each position in ``places`` has a row of candidates in ``readings`` and of edit costs in
    ``costs``. The last column represents deletion. ``bounds`` holds the row offsets of each
    lattice, and ``contexts`` encodes the characters that precede it.
    """

    places: np.ndarray
    readings: np.ndarray
    costs: np.ndarray
    bounds: np.ndarray
    contexts: np.ndarray

    @property
    def silent_reading(self) -> int:
        return self.readings.shape[1] - 1

    @classmethod
    def of(cls, observed: CodePoints) -> Self:
        codes, symbols = observed.codes, observed.symbols
        is_homoglyph = _IS_HOMOGLYPH.take(codes, mode="clip")
        deletion_costs = _compute_deletion_costs(codes, symbols, is_homoglyph)
        is_ambiguous = is_homoglyph | (deletion_costs != _NO_CANDIDATE)
        for _ in range(_NGRAM_ORDER - 1):
            is_ambiguous[1:] |= is_ambiguous[:-1].copy()
        positions = np.flatnonzero(is_ambiguous)

        # Split overlong spans into chunks. Each chunk takes its context from the undecoded text.
        starts = np.flatnonzero(np.diff(positions, prepend=-2) > 1)
        span_offsets = concat_ranges(
            np.zeros_like(starts), np.diff(starts, append=len(positions))
        )
        starts = np.flatnonzero(span_offsets % _MAX_LATTICE_LENGTH == 0)
        contexts = np.zeros(len(starts), np.int64)
        for lag in range(_NGRAM_ORDER - 1, 0, -1):
            contexts = contexts * _NUM_SYMBOLS + symbols[positions[starts] - lag]

        letters = _HOMOGLYPH_TABLE.take(codes[positions], axis=0, mode="clip")
        letter_costs = np.where(
            letters > 0, np.int8(_LOOK_ALIKE), np.int8(_NO_CANDIDATE)
        )
        return cls(
            positions,
            np.column_stack([codes[positions], letters, codes[positions]]),
            np.column_stack(
                [
                    np.zeros(len(positions), np.int8),
                    letter_costs,
                    deletion_costs[positions],
                ]
            ),
            np.append(starts, len(positions)),
            contexts,
        )


def _compute_deletion_costs(
    codes: np.ndarray, symbols: np.ndarray, is_homoglyph: np.ndarray
) -> np.ndarray:
    """Return each character's deletion cost, or ``_NO_CANDIDATE`` if it cannot be deleted."""

    def both_neighbors_match(mask: np.ndarray) -> np.ndarray:
        return np.roll(mask, 1) & np.roll(mask, -1)

    may_be_letter = (symbols >= _FIRST_LETTER) | is_homoglyph
    is_isolated = may_be_letter & both_neighbors_match(symbols < _DIGIT)
    is_separator = _IS_SEPARATOR.take(codes, mode="clip")
    is_repeat = may_be_letter & (codes == np.roll(codes, 1))
    costs = np.full(len(codes), _NO_CANDIDATE, np.int8)
    costs[is_repeat] = _DOUBLED
    costs[is_separator & (symbols == _MARK) & both_neighbors_match(may_be_letter)] = (
        _SPLIT
    )
    costs[is_repeat & ~both_neighbors_match(~is_repeat)] = _STRETCHED
    costs[is_separator & both_neighbors_match(is_isolated)] = _SPACED_OUT
    return costs


def _viterbi(
    lattices: _Lattices, batch_slice: slice, ngram_costs: np.ndarray
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield row and candidate indices along the minimum-cost path of each lattice in the slice."""
    rows = lattices.bounds[:-1][batch_slice]
    stops = lattices.bounds[1:][batch_slice]
    contexts = lattices.contexts[batch_slice]
    path_costs = np.zeros_like(rows)
    survivors = np.arange(len(rows))
    backpointers = []
    while len(rows):
        paths, choices = np.nonzero(lattices.costs.take(rows, axis=0) != _NO_CANDIDATE)
        rows = rows[paths]
        stops = stops[paths]
        contexts = contexts[paths]
        ngrams = contexts * _NUM_SYMBOLS + _SYMBOL_TABLE.take(
            lattices.readings[rows, choices], mode="clip"
        )
        is_emitted = choices != lattices.silent_reading
        path_costs = path_costs[paths] + lattices.costs[rows, choices] * _STEPS_PER_NAT
        path_costs += ngram_costs[ngrams] * is_emitted
        contexts = np.where(is_emitted, ngrams % _NUM_CONTEXTS, contexts)

        # Keep only the minimum-cost path into each state. Each lattice has a single final state.
        is_last = rows + 1 == stops
        states = rows * _NUM_CONTEXTS + np.where(is_last, 0, contexts)
        ranked = np.argsort((states << _COST_BITS) + path_costs, kind="stable")
        best = ranked[np.diff(states[ranked], prepend=-1) != 0]
        step = survivors[paths[best]], rows[best], choices[best]
        backpointers.append((*map(_downcast_integers, step), is_last[best]))
        survivors = np.flatnonzero(~is_last[best])
        best = best[survivors]
        rows = rows[best] + 1
        stops = stops[best]
        contexts = contexts[best]
        path_costs = path_costs[best]

    path_indices = np.empty(0, np.int64)
    for parents, rows, choices, is_last in reversed(backpointers):
        path_indices = np.concatenate([path_indices, np.flatnonzero(is_last)])
        yield rows[path_indices], choices[path_indices]
        path_indices = parents[path_indices]


def _downcast_integers(numbers: np.ndarray) -> np.ndarray:
    """Downcast non-negative integers to the smallest dtype that holds them."""
    return numbers.astype(np.min_scalar_type(numbers.max()))


def _count_ngrams(batches: Batches) -> Batches:
    counts = np.zeros(_NUM_SYMBOLS**_NGRAM_ORDER, np.int64)
    for batch in iter_text_batches(batches, RESTORE_BATCH_BYTES):
        symbols = CodePoints.of(batch["text"]).symbols
        ngrams = symbols.astype(np.int32)
        for offset in range(1, _NGRAM_ORDER):
            ngrams = ngrams[:-1] * _NUM_SYMBOLS + symbols[offset:]
        np.add.at(counts, ngrams, 1)
    seen_ngrams = np.flatnonzero(counts)
    yield pa.record_batch({"gram": seen_ngrams, "uses": counts[seen_ngrams]})
