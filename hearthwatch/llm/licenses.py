"""Detect license names and notices in documents with a word-level suffix automaton.

All patterns are compiled into one automaton. A single pass over a document gives the longest
pattern substring ending at each word. Long matches that occur in the same order in the document and
a template are chained, so notices are detected despite inserted names and other edits.
"""

from collections import defaultdict
from collections.abc import Iterator, Sequence
from itertools import pairwise
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.functions import col
from pyspark.sql.pandas.types import from_arrow_schema

from hearthwatch.llm.batches import (
    Batches,
    split_words,
    iter_text_batches,
    to_utf8_bytes,
)
from hearthwatch.llm.license_texts import PHRASES, TEMPLATES
from hearthwatch.llm.suffix_automaton import SuffixAutomaton

_MENTION_FIELDS = {"label": pa.string(), "start": pa.int64()}
_FINDINGS_SCHEMA = pa.schema(
    {
        "doc_id": pa.int64(),
        "n_words": pa.int64(),
        "mentions": pa.list_(pa.struct(_MENTION_FIELDS)),
        "notices": pa.list_(
            pa.struct({**_MENTION_FIELDS, "end": pa.int64(), "coverage": pa.float64()})
        ),
        "best_coverage": pa.float64(),
    }
)
# Lowercase ASCII letters, keep digits and non-ASCII bytes, and map everything else to a space.
_NORMALIZATION_TABLE = bytes(
    byte if byte >= 0x80 or bytes([byte]).isalnum() else ord(" ") for byte in range(256)
).lower()
_UNKNOWN = -1


class _Match(NamedTuple):
    """A ``length``-word match with exclusive ends ``end`` (in the text) and ``template_end``."""

    end: int
    template_end: int
    length: int


class _MatchChain(NamedTuple):
    """A chain of matches covering ``words`` template words, from text word offset ``start``."""

    words: int
    start: int
    last: _Match
    template: int


class LicenseScanner:
    """Match ``phrases`` word for word, and fuzzy-match ``templates`` by chaining partial matches.

    A partial match needs at least ``min_match`` words, and each gap in a chain is at most
    ``max_gap`` words. A chain covering at least ``min_coverage`` of its template is a notice.
    Overlapping notices are resolved by most matched words, then highest coverage, then earliest
    start.
    """

    def __init__(
        self,
        phrases: Sequence[tuple[str, str]] = PHRASES,
        templates: Sequence[tuple[str, str]] = TEMPLATES,
        min_match: int = 3,
        max_gap: int = 20,
        min_coverage: float = 0.8,
    ) -> None:
        self._labels = [label for label, _ in (*phrases, *templates)]
        patterns = [
            text.encode().translate(_NORMALIZATION_TABLE).split()
            for _, text in (*phrases, *templates)
        ]
        if min_match < 2 or not all(patterns):
            raise ValueError(
                "matches need two words or more, and every wording needs a word"
            )
        self._phrases = len(phrases)
        self._min_match = min_match
        self._max_gap = max_gap
        self._min_coverage = min_coverage

        vocabulary = sorted({word for pattern in patterns for word in pattern})
        word_to_token = {word: token for token, word in enumerate(vocabulary)}
        sequences = [[word_to_token[word] for word in pattern] for pattern in patterns]
        self._vocabulary = pa.array(vocabulary, pa.binary())
        self._lengths = [len(seq) for seq in sequences]
        self._automaton = SuffixAutomaton(sequences)
        self._pairs = [
            left << 32 | right for seq in sequences for left, right in pairwise(seq)
        ]
        self._single_words = [seq[0] for seq in sequences if len(seq) == 1]

    def scan(self, batches: Batches) -> Batches:
        """Yield :func:`scan_licenses` results for batches of ``doc_id`` and UTF-8 ``text``."""
        for batch in iter_text_batches(batches):
            texts = (
                text.translate(_NORMALIZATION_TABLE)
                for text in batch["text"].to_pylist()
            )
            words, bounds = split_words(texts)
            tokens = pc.index_in(words, self._vocabulary).fill_null(_UNKNOWN).to_numpy()
            positions = self._places_to_read(tokens.astype(np.int64))
            findings = [
                self._read(
                    (doc_positions - doc_start).tolist(), tokens[doc_positions].tolist()
                )
                for doc_start, doc_positions in zip(
                    bounds,
                    np.split(positions, np.searchsorted(positions, bounds[1:-1])),
                    strict=False,
                )
            ]
            columns = [
                batch["doc_id"],
                np.diff(bounds),
                *map(list, zip(*findings, strict=True)),
            ]
            yield pa.record_batch(columns, schema=_FINDINGS_SCHEMA)

    def _places_to_read(self, tokens: np.ndarray) -> np.ndarray:
        """Return the positions of tokens that could match. All others only reset the automaton."""
        in_vocab = np.flatnonzero((tokens[:-1] != _UNKNOWN) & (tokens[1:] != _UNKNOWN))
        bigram_starts = in_vocab[
            np.isin(tokens[in_vocab] << 32 | tokens[in_vocab + 1], self._pairs)
        ]
        is_candidate = np.isin(tokens, self._single_words)
        is_candidate[bigram_starts] = is_candidate[bigram_starts + 1] = True
        return np.flatnonzero(is_candidate)

    def _statistics(
        self, positions: list[int], tokens: list[int]
    ) -> Iterator[tuple[int, int, int]]:
        """Return the end, automaton state and length of the longest match at each position."""
        stream, ends = [], []
        for position, token in zip(positions, tokens, strict=True):
            if ends and ends[-1] != position:
                stream.append(_UNKNOWN)
                ends.append(position)
            stream.append(token)
            ends.append(position + 1)
        statistics = self._automaton.matching_statistics(stream)
        return ((end, *match) for end, match in zip(ends, statistics, strict=True))

    def _read(
        self, positions: list[int], tokens: list[int]
    ) -> tuple[list, list, float]:
        mentions, matches = [], defaultdict(set)
        statistics = [*self._statistics(positions, tokens), (0, 0, 0)]
        for (end, state, length), (_, _, next_length) in pairwise(statistics):
            for pattern_id in self._automaton.whole[state]:
                pattern_length = self._lengths[pattern_id]
                if pattern_length <= length and pattern_id < self._phrases:
                    mentions.append((self._labels[pattern_id], end - pattern_length))
                elif pattern_length <= length:
                    matches[pattern_id].add(_Match(end, pattern_length, pattern_length))
            if length >= self._min_match and next_length <= length:
                for pattern_id, template_end in self._automaton.ends[state]:
                    if pattern_id >= self._phrases:
                        matches[pattern_id].add(_Match(end, template_end, length))
        chains = [
            chain
            for pattern_id, hits in matches.items()
            for chain in self._chains(pattern_id, hits)
        ]
        return (
            mentions,
            self._notices(chains),
            max(map(self._coverage, chains), default=0.0),
        )

    def _chains(self, template_id: int, matches: set[_Match]) -> list[_MatchChain]:
        """Return the highest-coverage chain ending at each match."""
        chains = []
        for match in sorted(matches):
            best = _MatchChain(
                match.length, match.end - match.length, match, template_id
            )
            max_delta = match.length + self._max_gap
            for previous in reversed(chains):
                text_delta = match.end - previous.last.end
                template_delta = match.template_end - previous.last.template_end
                if text_delta > max_delta:
                    break
                gain = min(match.length, text_delta, template_delta)
                if (
                    gain > 0
                    and template_delta <= max_delta
                    and previous.words + gain > best.words
                ):
                    best = _MatchChain(
                        previous.words + gain, previous.start, match, template_id
                    )
            chains.append(best)
        return chains

    def _coverage(self, chain: _MatchChain) -> float:
        return chain.words / self._lengths[chain.template]

    def _notices(self, chains: list[_MatchChain]) -> list[tuple[str, int, int, float]]:
        notices, covered_positions = [], set()
        candidates = [
            chain for chain in chains if self._coverage(chain) >= self._min_coverage
        ]
        for chain in sorted(
            candidates, key=lambda c: (-c.words, -self._coverage(c), c)
        ):
            span = range(chain.start, chain.last.end)
            if covered_positions.isdisjoint(span):
                covered_positions.update(span)
                label = self._labels[chain.template]
                notices.append((label, span.start, span.stop, self._coverage(chain)))
        return sorted(notices, key=lambda notice: notice[1])


def scan_licenses(
    documents: DataFrame, scanner: LicenseScanner | None = None
) -> DataFrame:
    """Return ``doc_id, n_words, mentions, notices, best_coverage`` per row, without a shuffle.

    ``mentions`` holds the ``label`` and ``start`` (zero-based word offset) of each phrase match.
    ``notices`` holds ``label, start, end, coverage`` for each detected template. ``best_coverage``
    is the highest template coverage of any chain, even one not reported as a notice.

    Null text is treated as empty, and long texts are never truncated. Rows are processed
    independently, so ids may be null or duplicated. Other columns are ignored, and empty input
    returns no rows.
    """
    texts = documents.select(
        col("doc_id").cast("bigint"), to_utf8_bytes("text").alias("text")
    )
    return texts.mapInArrow(
        (scanner or LicenseScanner()).scan, from_arrow_schema(_FINDINGS_SCHEMA)
    )
