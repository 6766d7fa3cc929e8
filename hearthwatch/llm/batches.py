"""Helpers for passing texts and vectors to Spark tasks in size-bounded Arrow batches."""

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from numpy.typing import DTypeLike
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import coalesce, col, lit

from hearthwatch.llm.arrays import offsets, slice_by_size

Batches = Iterator[pa.RecordBatch]

_CHUNK_BYTES = 2 * 1024 * 1024


def to_utf8_bytes(text_col: str) -> Column:
    """Cast a text column to binary so tasks never receive an invalid string. Nulls become empty."""
    return coalesce(col(text_col).cast("binary"), lit(b""))


def get_shuffle_partitions(df: DataFrame) -> int:
    """Return the session's configured number of shuffle partitions."""
    return int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))


def iter_text_slices(
    texts: pa.Array, chunk_bytes: int = _CHUNK_BYTES
) -> Iterator[slice]:
    """Yield slices of whole texts, about ``chunk_bytes`` each, to bound derived array sizes."""
    return slice_by_size(pc.binary_length(texts).to_numpy(), chunk_bytes)


def iter_text_batches(batches: Batches, chunk_bytes: int = _CHUNK_BYTES) -> Batches:
    """Split a task's batches by applying :func:`iter_text_slices` to their ``text`` column."""
    _release_unused_memory()
    yield from (
        batch[chunk]
        for batch in batches
        for chunk in iter_text_slices(batch["text"], chunk_bytes)
    )
    _release_unused_memory()


def iter_text_arrays(
    batches: Iterator[pa.Array], chunk_bytes: int
) -> Iterator[pa.Array]:
    """Like :func:`iter_text_batches`, for a task that receives only text arrays."""
    _release_unused_memory()
    yield from (
        texts[chunk]
        for texts in batches
        for chunk in iter_text_slices(texts, chunk_bytes)
    )
    _release_unused_memory()


def split_words(texts: Iterable[bytes]) -> tuple[pa.BinaryArray, np.ndarray]:
    """Split texts on ASCII whitespace and return all words with per-text :func:`offsets`."""
    word_lists = pc.ascii_split_whitespace(
        pa.array(texts, pa.binary()).view(pa.string())
    )
    words = word_lists.flatten().view(pa.binary())
    is_nonempty = pc.binary_length(words).to_numpy() > 0
    return (
        words.filter(is_nonempty),
        offsets(is_nonempty)[word_lists.offsets.to_numpy()],
    )


def rebatch_by_group(
    batches: Batches, *keys: str
) -> Iterator[tuple[pa.RecordBatch, np.ndarray]]:
    """Rebatch rows so that no group spans batches, yielding each batch with its group offsets.

    The input must be sorted by ``keys``, which must be integer columns.
    """
    pending = []
    for input_batch in batches:
        batch = pa.concat_batches([*pending, input_batch])
        key_changed = np.logical_or.reduce(
            [np.diff(batch[key].to_numpy()) != 0 for key in keys]
        )
        group_starts = np.flatnonzero(np.concatenate([[True], key_changed]))
        if len(group_starts) > 1:
            yield batch[: group_starts[-1]], group_starts
        pending = [batch[group_starts[-1] :]]
    for batch in pending:
        yield batch, np.array([0, len(batch)])


def pack_rows(matrix: np.ndarray) -> pa.BinaryArray:
    """Serialize each matrix row to one binary value, which is cheaper to shuffle than an array."""
    return pa.array([row.tobytes() for row in matrix], pa.binary())


def unpack_rows(packed: pa.Array, dtype: DTypeLike) -> np.ndarray:
    """Deserialize the output of :func:`pack_rows` into a matrix. Requires at least one row."""
    return np.frombuffer(b"".join(packed.to_pylist()), dtype).reshape(len(packed), -1)


def stack_lists(lists: pa.Array | pa.ChunkedArray) -> np.ndarray:
    """Stack equal-length numeric lists as the rows of a matrix. Requires at least one list."""
    return pc.list_flatten(lists).to_numpy().reshape(len(lists), -1)


def _release_unused_memory() -> None:
    """Release unused memory to the OS from Arrow's allocator and the one NumPy uses.

    Python workers are reused across tasks. Each allocator would otherwise retain its peak
    allocation, which the other allocator cannot reuse.
    """
    for pool in (pa.system_memory_pool(), pa.default_memory_pool()):
        # PyArrow only releases the current default pool, so set the original default last.
        pa.set_memory_pool(pool)
        pool.release_unused()
