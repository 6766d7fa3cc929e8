"""Word shingling, b-bit MinHash signatures and exact Jaccard similarity checks."""

from dataclasses import dataclass
from fractions import Fraction

import numpy as np
import pyarrow as pa
import xxhash

from hearthwatch.llm.arrays import (
    odd_multipliers,
    offsets,
    concat_ranges,
    splitmix64_finalize,
)
from hearthwatch.llm.batches import split_words


@dataclass(frozen=True)
class ShingleSimilarity:
    """Jaccard similarity criterion for texts, based on shingles of ``words`` consecutive words.

    ``threshold`` is the minimum Jaccard similarity (intersection size divided by union size).
    Texts are split into words on ASCII whitespace, and only A-Z is lowercased.
    """

    words: int = 5
    threshold: Fraction = Fraction(3, 4)

    def __post_init__(self) -> None:
        if self.words < 1 or not 0 < self.threshold <= 1:
            raise ValueError(
                "shingles need a word, and a threshold above 0 and up to 1"
            )
        object.__setattr__(
            self, "threshold", Fraction(self.threshold).limit_denominator()
        )

    def sets(self, texts: pa.Array) -> list[np.ndarray]:
        """Return each text's distinct shingles as sorted 64-bit hashes.

        A text shorter than the shingle size forms a single shingle; a text with no words has none.
        """
        words, bounds = split_words(text.lower() for text in texts.to_pylist())
        encoded = words.dictionary_encode()
        hashes = np.fromiter(
            map(xxhash.xxh3_64_intdigest, encoded.dictionary.to_pylist()), np.uint64
        )

        # Zero-pad each text so that short texts still produce one full shingle.
        counts = np.diff(bounds)
        starts = offsets(counts + self.words - 1)
        padded = np.zeros(starts[-1] + self.words, np.uint64)
        padded[concat_ranges(starts[:-1], counts)] = hashes[encoded.indices.to_numpy()]
        shingles = sum(
            padded[offset : offset + starts[-1]] * multiplier
            for offset, multiplier in enumerate(odd_multipliers(self.words))
        )
        stops = starts[:-1] + np.maximum(counts - self.words + 1, np.minimum(counts, 1))
        return [
            _deduplicate(shingles[start:stop])
            for start, stop in zip(starts, stops, strict=False)
        ]

    def holds(self, overlaps: np.ndarray, total_sizes: np.ndarray) -> np.ndarray:
        """Check which set pairs meet the threshold, given their intersection and summed sizes."""
        return (
            overlaps * self.threshold.denominator
            >= (total_sizes - overlaps) * self.threshold.numerator
        )


def minhash(
    shingle_sets: list[np.ndarray], length: int, symbol_dtype: np.dtype
) -> np.ndarray:
    """Compute a b-bit MinHash signature for each set.

    The fraction of matching symbols in two signatures approximates the sets' Jaccard similarity.
    The signature of an empty set is meaningless. See Li and König, "b-Bit Minwise Hashing" (2010).
    """
    starts = offsets([len(shingles) for shingles in shingle_sets])
    non_empty = np.flatnonzero(np.diff(starts))
    elements = (np.concatenate(shingle_sets) >> 32).astype(np.uint32)
    permuted = np.empty_like(elements)
    min_hashes = np.zeros((length, len(shingle_sets)), np.uint64)
    for row, multiplier in zip(
        min_hashes, odd_multipliers(length).astype(np.uint32), strict=True
    ):
        np.multiply(elements, multiplier, out=permuted)
        row[non_empty] = np.minimum.reduceat(permuted, starts[non_empty])
    return splitmix64_finalize(min_hashes.T).astype(symbol_dtype)


def _deduplicate(values: np.ndarray) -> np.ndarray:
    values = np.sort(values)
    is_duplicate = values[1:] == values[:-1]
    return (
        np.delete(values, np.flatnonzero(is_duplicate))
        if is_duplicate.any()
        else values
    )
