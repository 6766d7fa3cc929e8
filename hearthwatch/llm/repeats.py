"""Exact substring deduplication of a corpus with a distributed, sparse suffix array.

Suffixes are range-partitioned by prefix using sampled boundaries, and each resulting bucket is
sorted and compared in one task (see :mod:`~hearthwatch.llm.suffix_sort`). A frequent substring may
span many buckets. To find matches across bucket boundaries, each bucket emits the distinct suffixes
that share a prefix with its first or last suffix. These are re-anchored with a longer, more
selective prefix (``lead`` is the prefix length) and sorted again until they fit in a single bucket.

Hashes are used only to select anchors and to prune those with a unique prefix. Every match is
verified by comparing the actual bytes.
"""

from collections.abc import Iterator
from functools import partial, reduce
from math import ceil, inf

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    bit_or,
    call_function,
    col,
    collect_list,
    collect_set,
    count,
    floor,
    lit,
    map_from_entries,
    sort_array,
    struct,
    substring,
    when,
    xxhash64,
)

from hearthwatch.llm.arrays import concat_ranges
from hearthwatch.llm.batches import (
    Batches,
    iter_text_batches,
    iter_text_slices,
    to_utf8_bytes,
)
from hearthwatch.llm.suffix_sort import MAX_LENGTH, iter_anchors, compare_suffixes
from hearthwatch.operators.joins import join_lookup
from hearthwatch.session import session_settings
from hearthwatch.storage import materialize, scratch_tables

_KEY = ("key", "check")
_KEY_SCHEMA = "key bigint, check int"
_SPANS_TYPE = pa.list_(pa.struct({"start": pa.int64(), "end": pa.int64()}))
_MASK_BITS = 64
_SUFFIXES_PER_BATCH = 16384
_TEXT_LENGTH_BOUND = 2**32
_MAX_RANGES = 20_000
_RANGE_SAMPLING_CONF = {
    "spark.sql.execution.rangeExchange.sampleSizePerPartition": "16"
}


def remove_repeats(
    documents: DataFrame,
    length: int = 200,
    whole_characters: bool = False,
    bucket_rows: int = 50_000,
) -> DataFrame:
    """Remove repeated substrings and return ``document, n_bytes, spans, kept`` for each row.

    The input needs ``doc_id`` and ``text``. A UTF-8 byte is removed if it is part of a substring of
    ``length`` bytes that also occurs at another position, in the same or another document.
    ``spans`` holds the ``start`` and ``end`` of each maximal removed span, and ``kept`` holds the
    remaining bytes. With ``whole_characters``, spans are extended to character boundaries so that
    valid UTF-8 stays valid. The result does not depend on ``bucket_rows``, the number of suffixes
    sorted per task.

    ``document`` is the full input row as a struct, which avoids column name collisions. Null text
    is treated as empty, and long texts are never truncated. Ids may be null or duplicated; a
    duplicate row counts as another occurrence of its text. Empty input returns no rows.
    """
    if not 1 <= length <= MAX_LENGTH or bucket_rows < 4:
        raise ValueError(
            f"length lies between 1 and {MAX_LENGTH}, and bucket_rows is at least 4"
        )
    key_columns = ["doc_id", to_utf8_bytes("text")]
    keyed_docs = documents.select(
        xxhash64(*key_columns).alias("key"),
        F.hash(*key_columns).alias("check"),
        struct("*").alias("document"),
    )
    text = to_utf8_bytes("document.text")
    repeated_spans = _find_repeated_spans(
        keyed_docs.select(*_KEY, text.alias("text")), length, bucket_rows
    )
    has_repeats = col("covered").isNotNull()
    cleaned = _remove_spans(
        when(has_repeats, text).otherwise(b""), col("covered"), whole_characters
    )
    return join_lookup(keyed_docs, repeated_spans, *_KEY, how="left").select(
        "document",
        F.length(text).cast("bigint").alias("n_bytes"),
        cleaned["spans"].alias("spans"),
        when(has_repeats, cleaned["kept"]).otherwise(text).alias("kept"),
    )


def _find_repeated_spans(texts: DataFrame, length: int, bucket_rows: int) -> DataFrame:
    """Return the sorted, possibly overlapping repeated spans of each text that has any."""
    spark = texts.sparkSession
    lead = ceil(length / 4)
    min_buckets = spark.sparkContext.defaultParallelism
    with scratch_tables(spark) as store:
        unique_anchors = store(_find_unique_anchors(texts, length, lead))
        pending = join_lookup(texts, unique_anchors, *_KEY, how="left").withColumn(
            "start", lit(0)
        )
        pass_results = []
        while True:
            suffixes = store(_suffixes(pending, length, lead))
            buckets = max(ceil(suffixes.count() / bucket_rows), min_buckets)
            with session_settings(spark, _RANGE_SAMPLING_CONF):
                pass_results.append(
                    store(
                        _partition_and_compare_suffixes(
                            suffixes, buckets, bucket_rows, length, lead
                        )
                    )
                )
            if buckets == 1:
                break
            boundary_rows = pass_results[-1].filter(col("text").isNotNull())
            pending = boundary_rows.withColumn(
                "lone", lit(None).cast(unique_anchors.schema["lone"].dataType)
            )
            lead, min_buckets = length - (length - lead) // 5, 1

        spans = reduce(DataFrame.union, pass_results).filter(col("text").isNull())
        sorted_spans = sort_array(collect_set(struct("start", "end"))).alias("covered")
        return materialize(spans.groupBy(*_KEY).agg(sorted_spans))


def _find_unique_anchors(texts: DataFrame, length: int, lead: int) -> DataFrame:
    """Return a per-text bitmask (``lone``) of the anchors whose hash is unique in the corpus."""
    anchors = texts.mapInArrow(
        partial(_list_anchors, length=length, lead=lead),
        f"{_KEY_SCHEMA}, number int, hash bigint",
    )
    anchor_aggs = [F.min(name).alias(name) for name in (*_KEY, "number")]
    bit = call_function("shiftleft", lit(1).cast("bigint"), col("number") % _MASK_BITS)
    return (
        anchors.groupBy("hash")
        .agg(count("*").alias("uses"), *anchor_aggs)
        .filter(col("uses") == 1)
        .repartition(*_KEY)
        .groupBy(*_KEY, floor(col("number") / _MASK_BITS).alias("word"))
        .agg(bit_or(bit).alias("bits"))
        .groupBy(*_KEY)
        .agg(map_from_entries(collect_list(struct("word", "bits"))).alias("lone"))
    )


def _suffixes(fragments: DataFrame, length: int, lead: int) -> DataFrame:
    return fragments.select(*_KEY, "start", "text", "lone").mapInArrow(
        partial(_extract_suffixes, length=length, lead=lead),
        f"{_KEY_SCHEMA}, anchor bigint, before binary, suffix binary",
    )


def _partition_and_compare_suffixes(
    suffixes: DataFrame, buckets: int, bucket_rows: int, length: int, lead: int
) -> DataFrame:
    """Return repeated spans (null ``text``) and bucket boundary fragments (non-null ``text``).

    The range partitioning sample must stay small, which caps the number of partitions. If there
    are more buckets than that, each partition is sorted by prefix on disk and split further.
    """
    prefix = substring("suffix", 1, lead)
    # Keep identical suffixes adjacent, but let large groups span many buckets to avoid skew.
    range_keys = [prefix, F.hash("suffix"), "check", "anchor"]
    compare = partial(_compare_buckets, length=length, lead=lead)
    if buckets == 1:
        partitioned = suffixes.coalesce(1)
    elif buckets <= _MAX_RANGES:
        partitioned = suffixes.repartitionByRange(buckets, *range_keys)
    else:
        partitioned = suffixes.repartitionByRange(
            _MAX_RANGES, *range_keys
        ).sortWithinPartitions(*range_keys)
        compare = partial(compare, bucket_rows=bucket_rows)
    return partitioned.mapInArrow(
        compare, f"{_KEY_SCHEMA}, start bigint, end bigint, text binary"
    )


def _remove_spans(
    text: Column, repeated_spans: Column, whole_characters: bool
) -> Column:
    @arrow_udf("spans array<struct<start: bigint, end: bigint>>, kept binary")
    def remove_spans_udf(
        batches: Iterator[tuple[pa.Array, pa.Array]],
    ) -> Iterator[pa.Array]:
        for texts, spans in batches:
            for row_slice in iter_text_slices(texts):
                rows = zip(texts[row_slice].to_pylist(), spans[row_slice], strict=True)
                results = [
                    _remove_spans_from_text(*row, whole_characters) for row in rows
                ]
                yield pa.array(
                    results, pa.struct({"spans": _SPANS_TYPE, "kept": pa.binary()})
                )

    return remove_spans_udf(text, repeated_spans)


def _list_anchors(batches: Batches, length: int, lead: int) -> Batches:
    empty = np.empty(0, np.int64)
    for batch in iter_text_batches(batches):
        hashes = [
            np.concatenate(
                [
                    empty,
                    *(anchors.hashes for anchors in iter_anchors(text, length, lead)),
                ]
            )
            for text in batch["text"].to_pylist()
        ]
        counts = np.array([len(text_hashes) for text_hashes in hashes])
        doc_keys = batch.select(_KEY).take(np.repeat(np.arange(len(batch)), counts))
        anchor_indices = pa.array(
            concat_ranges(np.zeros_like(counts), counts), pa.int32()
        )
        columns = [*doc_keys.columns, anchor_indices, np.concatenate(hashes)]
        yield pa.record_batch(columns, names=[*_KEY, "number", "hash"])


def _extract_suffixes(batches: Batches, length: int, lead: int) -> Batches:
    for batch in iter_text_batches(batches):
        rows = zip(
            *(batch[name].to_pylist() for name in ("start", "text", "lone")),
            strict=True,
        )
        suffixes = []
        for row, (offset, text, unique_mask) in enumerate(rows):
            for start, anchor, end in _iter_shared_anchors(
                text, dict(unique_mask or ()), length, lead
            ):
                suffixes.append(
                    (row, offset + anchor, text[start:anchor], text[anchor:end])
                )
                if len(suffixes) == _SUFFIXES_PER_BATCH:
                    yield _build_suffix_batch(batch, suffixes)
                    suffixes = []
        if suffixes:
            yield _build_suffix_batch(batch, suffixes)


def _iter_shared_anchors(
    text: bytes, unique_mask: dict[int, int], length: int, lead: int
) -> Iterator[list[int]]:
    """Yield the start, position and end of each anchor in the text that is not marked unique."""
    dense_mask = np.zeros(len(text) // _MASK_BITS + 1, np.int64)
    dense_mask[list(unique_mask)] = list(unique_mask.values())
    is_unique = np.unpackbits(dense_mask.view(np.uint8), bitorder="little")
    for anchors in iter_anchors(text, length, lead):
        extents = np.column_stack([anchors.starts, anchors.places, anchors.ends])
        yield from extents[is_unique[: len(extents)] == 0].tolist()
        is_unique = is_unique[len(extents) :]


def _build_suffix_batch(
    source_batch: pa.RecordBatch, suffixes: list[tuple]
) -> pa.RecordBatch:
    rows, *columns = map(pa.array, zip(*suffixes, strict=True))
    keys = source_batch.select(_KEY).take(rows).columns
    return pa.record_batch(
        [*keys, *columns], names=[*_KEY, "anchor", "before", "suffix"]
    )


def _compare_buckets(
    batches: Batches, length: int, lead: int, bucket_rows: float = inf
) -> Batches:
    buffered = []
    for batch in batches:
        buffered.append(batch)
        while sum(map(len, buffered)) > bucket_rows:
            rows = pa.concat_batches(buffered)
            yield from _compare_bucket(rows[:bucket_rows], length, lead)
            buffered = [rows[bucket_rows:]]
    if buffered:
        yield from _compare_bucket(pa.concat_batches(buffered), length, lead)


def _compare_bucket(bucket: pa.RecordBatch, length: int, lead: int) -> Batches:
    matches = compare_suffixes(bucket["suffix"], bucket["before"], length, lead)
    names = [*_KEY, "start", "end", "text"]

    # Merge spans early so that a long periodic text does not emit one span per period.
    key, check, anchor = (
        bucket[name].to_numpy()[matches.repeated] for name in (*_KEY, "anchor")
    )
    order = np.lexsort((anchor + matches.starts, check, key))
    key, check = key[order], check[order]
    is_new_text = (key != np.roll(key, 1)) | (check != np.roll(check, 1))
    text_offsets = np.cumsum(is_new_text) * _TEXT_LENGTH_BOUND
    starts = (anchor + matches.starts)[order]
    ends = (anchor + matches.ends)[order]
    first_idx, ends = _merge_spans(text_offsets + starts, text_offsets + ends)
    spans = [
        key[first_idx],
        check[first_idx],
        starts[first_idx],
        ends - text_offsets[first_idx],
    ]
    yield pa.record_batch([*spans, pa.nulls(len(first_idx), pa.binary())], names=names)

    boundary_rows = bucket.take(matches.bordering)
    before = boundary_rows["before"].cast(pa.binary())
    suffix = boundary_rows["suffix"].cast(pa.binary())
    fragments = [
        pc.subtract(boundary_rows["anchor"], pc.binary_length(before)),
        pc.add(boundary_rows["anchor"], pc.binary_length(suffix)),
        pc.binary_join_element_wise(before, suffix, b""),
    ]
    yield pa.record_batch(
        [*boundary_rows.select(_KEY).columns, *fragments], names=names
    )


def _remove_spans_from_text(
    text: bytes, spans: pa.ListScalar, whole_characters: bool
) -> tuple[list, bytes]:
    """Merge the sorted spans and return them along with the remaining text."""
    if not spans.is_valid:
        return [], text
    starts, ends = (column.to_numpy() for column in spans.values.flatten())
    if whole_characters:
        is_continuation_byte = (np.frombuffer(text, np.uint8)[1:] & 0xC0) == 0x80
        char_boundaries = np.flatnonzero(
            np.concatenate([[True], ~is_continuation_byte, [True]])
        )
        starts = char_boundaries[np.searchsorted(char_boundaries, starts, "right") - 1]
        ends = char_boundaries[np.searchsorted(char_boundaries, ends)]
    first_idx, ends = _merge_spans(starts, ends)
    starts = starts[first_idx].tolist()
    ends = ends.tolist()
    retained_spans = zip([0, *ends], [*starts, len(text)], strict=True)
    return list(zip(starts, ends, strict=True)), b"".join(
        text[start:end] for start, end in retained_spans
    )


def _merge_spans(starts: np.ndarray, ends: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Merge overlapping or adjacent spans, which must be sorted by start.

    Return the index of the first span in each merged group, and the group's end.
    """
    first_idx = np.flatnonzero(starts > np.maximum.accumulate(np.append(-1, ends))[:-1])
    return first_idx, np.maximum.reduceat(ends, first_idx)
