"""Byte-level BPE encoding and decoding with a two-tier lookup.

A regex splits each text into pre-tokens. A minimal perfect hash resolves those that exactly match
a vocabulary token. The others start as a linked list of bytes, and a heap selects the next adjacent
pair to merge, so even a very long pre-token takes only O(n log n) steps.
"""

import base64
from array import array
from collections.abc import Callable, Mapping, Sequence
from heapq import heapify, heappop, heappush

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit

from hearthwatch.llm.arrays import offsets
from hearthwatch.llm.batches import Batches, iter_text_batches, to_utf8_bytes
from hearthwatch.llm.perfect_hash import PerfectHash
from hearthwatch.llm.pre_tokens import SPLIT_PATTERN, make_splitter
from hearthwatch.storage import Location

_ROUND_TRIP_SCHEMA = "doc_id bigint, ids array<int>, decoded binary"
_REMEMBERED_PRE_TOKENS = 400_000
_MAX_CACHE_KEY_BYTES = 32
# Pre-tokenization uses dozens of bytes of memory per byte of text.
_ENCODE_BATCH_BYTES = 512 * 1024


class Tokenizer:
    """Byte-level BPE tokenizer. A token's id is also its merge rank: lower ids merge first."""

    def __init__(
        self, ranks: Mapping[bytes, int], pattern: str = SPLIT_PATTERN
    ) -> None:
        if any(bytes([byte]) not in ranks for byte in range(256)):
            raise ValueError(
                "a byte-level vocabulary needs a token for each of the 256 bytes"
            )
        self._split = make_splitter(pattern)
        self._ranks = dict(ranks)
        self._whole_tokens = PerfectHash(ranks)
        self._id_in_slot = array(
            "i", (ranks[token] for token in self._whole_tokens.keys)
        )
        tokens = {rank: token for token, rank in ranks.items()}
        self._tokens = pa.array(map(tokens.get, range(max(tokens) + 1)), pa.binary())

    def encoder(self) -> Callable[[pa.Array], pa.ListArray]:
        """Return a function that encodes UTF-8 texts as lists of token ids.

        It looks up each distinct pre-token once per call and keeps a bounded cache of short
        pre-tokens across calls.
        """
        cache: dict[bytes, bytes] = {}

        def encode_and_cache(piece: bytes) -> bytes:
            packed = self._packed_ids(piece)
            if len(cache) == _REMEMBERED_PRE_TOKENS:
                cache.clear()
            if len(piece) <= _MAX_CACHE_KEY_BYTES:
                cache[piece] = packed
            return packed

        def encode_distinct(pieces: pa.Array) -> pa.ListArray:
            packed = [
                cache.get(piece) or encode_and_cache(piece)
                for piece in pieces.to_numpy(zero_copy_only=False)
            ]
            ids = np.frombuffer(b"".join(packed), np.intc)
            return pa.ListArray.from_arrays(
                offsets(list(map(len, packed))) // ids.itemsize, ids
            )

        def encode_texts(texts: pa.Array) -> pa.ListArray:
            pre_tokens = self._split(
                [text.decode(errors="replace") for text in texts.to_pylist()]
            )
            dict_encoded = pre_tokens.values.dictionary_encode()
            ids = encode_distinct(dict_encoded.dictionary).take(dict_encoded.indices)
            return pa.ListArray.from_arrays(
                ids.offsets.take(pre_tokens.offsets), ids.values
            )

        return encode_texts

    def decode(self, id_lists: pa.ListArray) -> pa.BinaryArray:
        """Decode each id list to bytes, or to null if it is null or has a null or unknown id."""
        ids = id_lists.values
        is_known = pc.and_(pc.greater_equal(ids, 0), pc.less(ids, len(self._tokens)))
        tokens = self._tokens.take(pc.if_else(is_known, ids, None))
        decoded = pc.binary_join(
            pa.ListArray.from_arrays(id_lists.offsets, tokens), b""
        )
        return pc.if_else(id_lists.is_valid(), decoded, None)

    def _packed_ids(self, piece: bytes) -> bytes:
        slot = self._whole_tokens.slot(piece)
        ids = self._merge(piece) if slot is None else [self._id_in_slot[slot]]
        return array("i", ids).tobytes()

    def _merge(self, piece: bytes) -> list[int]:
        """Merge adjacent parts by lowest rank, leftmost first. Parts are keyed by start offset."""
        get_rank, size = self._ranks.get, len(piece)
        next_start = list(range(1, size + 2))
        prev_start = list(range(-1, size))
        heap = [
            (rank, start, start + 2)
            for start in range(size - 1)
            if (rank := get_rank(piece[start : start + 2])) is not None
        ]
        heapify(heap)
        while heap:
            _, start, end = heappop(heap)
            middle = next_start[start]
            if next_start[middle] != end:
                continue
            # Point the merged right part at the end of the piece to invalidate its heap entries.
            next_start[start], next_start[middle], prev_start[end] = end, size, start
            left_start = prev_start[start]
            right_end = next_start[end]
            if (
                left_start >= 0
                and (rank := get_rank(piece[left_start:end])) is not None
            ):
                heappush(heap, (rank, left_start, end))
            if end < size and (rank := get_rank(piece[start:right_end])) is not None:
                heappush(heap, (rank, start, right_end))
        ids, start = [], 0
        while start < size:
            ids.append(get_rank(piece[start : next_start[start]]))
            start = next_start[start]
        return ids


def load_tokenizer(
    spark: SparkSession, path: str, pattern: str = SPLIT_PATTERN
) -> Tokenizer:
    """Load a tokenizer from a rank file with one ``<base64 token> <rank>`` pair per line."""
    lines = map(str.split, Location(spark, path).read_text().strip().splitlines())
    return Tokenizer(
        {base64.b64decode(token): int(rank) for token, rank in lines}, pattern
    )


def encode(
    documents: DataFrame, tokenizer: Tokenizer, carry: Sequence[str] = ()
) -> DataFrame:
    """Tokenize ``text`` and return ``doc_id``, the ``carry`` columns and ``ids`` in input order.

    No special tokens are added and texts are never truncated. Null text is treated as empty, and
    invalid UTF-8 is replaced with U+FFFD. Rows are encoded independently, so ``doc_id`` may be null
    or duplicated. Other columns are ignored, and empty input returns no rows.
    """
    if not {"doc_id", "text", "ids"}.isdisjoint(carry):
        raise ValueError("a carried column cannot be named doc_id, text or ids")
    texts = _select_texts(documents, carry)
    schema = texts.drop("text").withColumn("ids", lit(None).cast("array<int>")).schema
    return texts.mapInArrow(lambda batches: _encode_batches(batches, tokenizer), schema)


def decode(encoded: DataFrame, tokenizer: Tokenizer) -> DataFrame:
    """Decode ``doc_id, ids`` rows to ``doc_id, decoded``. See :meth:`Tokenizer.decode` for nulls.

    The result is binary because a list of ids may end partway through a multibyte character.
    """

    def decode_partition(batches: Batches) -> Batches:
        return (
            batch.drop_columns("ids") for batch in _decode_batches(batches, tokenizer)
        )

    rows = encoded.select(
        col("doc_id").cast("bigint"), col("ids").try_cast("array<int>")
    )
    return rows.mapInArrow(decode_partition, "doc_id bigint, decoded binary")


def round_trip(documents: DataFrame, tokenizer: Tokenizer) -> DataFrame:
    """Apply :func:`encode` and :func:`decode` in one pass and return ``doc_id, ids, decoded``."""
    return _select_texts(documents).mapInArrow(
        lambda batches: _decode_batches(_encode_batches(batches, tokenizer), tokenizer),
        _ROUND_TRIP_SCHEMA,
    )


def _select_texts(documents: DataFrame, carry: Sequence[str] = ()) -> DataFrame:
    return documents.select(
        col("doc_id").cast("bigint"), *carry, to_utf8_bytes("text").alias("text")
    )


def _encode_batches(batches: Batches, tokenizer: Tokenizer) -> Batches:
    encode_texts = tokenizer.encoder()
    for batch in iter_text_batches(batches, _ENCODE_BATCH_BYTES):
        yield batch.drop_columns("text").append_column(
            "ids", encode_texts(batch["text"])
        )


def _decode_batches(batches: Batches, tokenizer: Tokenizer) -> Batches:
    return (
        batch.append_column("decoded", tokenizer.decode(batch["ids"]))
        for batch in batches
    )
