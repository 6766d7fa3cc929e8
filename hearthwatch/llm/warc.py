"""Write web pages to a sharded WARC archive with deterministic, byte-identical output.

Records are range-partitioned and sorted by URL. Shard boundaries come from a hash-based sample,
so they are independent of the cluster and the input order. Each shard is written by one task,
which rolls over to a new file whenever the next record would exceed the compressed size limit.

Files are staged under temporary names, so failed or duplicate task attempts are harmless. Files
from successful tasks are then renamed, and the ``manifest`` folder is committed last. It lists each
file's record count, size, SHA-256 and URL range, and is the only source of truth for readers.
"""

import gzip
import hashlib
import uuid
from bisect import bisect_right
from collections.abc import Iterator
from dataclasses import dataclass
from datetime import UTC, datetime
from functools import partial
from itertools import chain, groupby
from math import isqrt
from operator import attrgetter
from typing import NamedTuple

import pyarrow as pa
from pyarrow.fs import FileSystem, FileType
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    coalesce,
    col,
    concat,
    count,
    length,
    lit,
    lpad,
    pmod,
    sha2,
    struct,
    substring,
    unhex,
    xxhash64,
)
from pyspark.sql.pandas.types import from_arrow_schema

from hearthwatch.llm.batches import (
    Batches,
    get_shuffle_partitions,
    iter_text_slices,
    to_utf8_bytes,
)
from hearthwatch.llm.warc_records import (
    Page,
    Record,
    build_info_record,
    build_page_record,
    read_records,
)
from hearthwatch.operators.joins import join_lookup
from hearthwatch.storage import Location, scratch_tables, temporary_folder

MANIFEST = "manifest"
UNKNOWN_TIME = datetime(1970, 1, 1, tzinfo=UTC)

_MANIFEST_SCHEMA = pa.schema(
    {
        "file": pa.string(),
        "records": pa.int64(),
        "bytes": pa.int64(),
        "sha256": pa.string(),
        "first_url": pa.string(),
        "last_url": pa.string(),
    }
)
_STAGED_FILES_SCHEMA = _MANIFEST_SCHEMA.append(pa.field("draft", pa.string()))
_RECORD_SCHEMA = pa.schema(
    {
        "page_id": pa.int64(),
        "url": pa.string(),
        "record_type": pa.string(),
        "record_id": pa.string(),
        "refers_to": pa.int64(),
        "payload_bytes": pa.int64(),
        "payload_digest": pa.string(),
        "payload": pa.binary(),
    }
)
_RECORD_KEY = ("sort_key", "url", "page_id")
_URL_PREFIX_BYTES = 256
_HEADER_BYTES = 500
_SINGLE_SHARD_BYTES = 256 * 1024
_SAMPLES_PER_SHARD = 32
_READ_BATCH_BYTES = 4 * 1024 * 1024


def write_warc(
    pages: DataFrame,
    folder: str,
    file_bytes: int = 1_000_000_000,
    shards: int | None = None,
    min_revisit_bytes: int = 0,
    captured_at: datetime = UNKNOWN_TIME,
) -> DataFrame:
    """Archive rows of ``page_id, url, html`` in a new or empty folder, and return the manifest.

    Identical payloads of at least ``min_revisit_bytes`` are deduplicated: the page with the largest
    id becomes a response record and the others become revisit records. A file exceeds
    ``file_bytes`` only if it holds a single page. By default, the number of ``shards`` and their
    size both scale with the square root of the input size: 60 shards for 1 GB, 20,000 for 100 TB.

    Null HTML is written as an empty payload, and HTML is never truncated. A missing URL is written
    as ``about:blank``, and null ids sort first. Rows that match on all three columns each produce a
    record of the same type with a unique record id. Other columns are ignored, and empty input
    produces an archive with no WARC files.
    """
    spark = pages.sparkSession
    archive = Location(spark, folder)
    if any(not name.startswith("_temporary") for name in archive.child_names()):
        raise FileExistsError(f"{folder} is not empty")
    records = _add_sort_key(pages)
    with scratch_tables(spark) as store, temporary_folder(
        archive, "_temporary"
    ) as staging_dir:
        index = store(records.withColumn("size", length("payload")).drop("payload"))
        boundaries = _compute_shard_boundaries(index, shards)
        # Each revisit marker sorts directly before its page, so payloads are shuffled only once.
        revisit_markers = _find_revisits(index.where(col("size") >= min_revisit_bytes))
        writer = _ShardWriter(
            staging_dir.uri, f"{captured_at.astimezone(UTC):%FT%TZ}", file_bytes
        )
        staged_files = store(
            records.drop("content_hash")
            .unionByName(revisit_markers, allowMissingColumns=True)
            .withColumn("shard", _assign_shard(col("sort_key"), boundaries))
            .repartitionById(len(boundaries) + 1, "shard")
            .sortWithinPartitions(*_RECORD_KEY, col("original").isNull())
            .mapInArrow(writer.write, from_arrow_schema(_STAGED_FILES_SCHEMA))
        )
        commit_files = partial(
            _give_final_names, drafts=staging_dir.uri, archive=archive.uri
        )
        staged_files.mapInArrow(
            commit_files, from_arrow_schema(_MANIFEST_SCHEMA)
        ).write.json((staging_dir / MANIFEST).path)
        (staging_dir / MANIFEST).rename_to(archive / MANIFEST)
    return read_manifest(spark, folder)


def read_manifest(spark: SparkSession, folder: str) -> DataFrame:
    """Read a committed archive's manifest: ``file, records, bytes, sha256, first_url, last_url``."""
    manifest = Location(spark, folder) / MANIFEST
    if not manifest.exists():
        raise FileNotFoundError(f"{folder} holds no committed archive")
    return spark.read.json(
        manifest.path, from_arrow_schema(_MANIFEST_SCHEMA), mode="FAILFAST"
    )


def read_warc(spark: SparkSession, folder: str) -> DataFrame:
    """Stream and validate every :class:`~hearthwatch.llm.warc_records.Record` in an archive."""
    manifest = read_manifest(spark, folder)
    read_partition = partial(_read_files, archive=Location(spark, folder).uri)
    files = manifest.repartitionByRange(get_shuffle_partitions(manifest), "file")
    return files.mapInArrow(read_partition, from_arrow_schema(_RECORD_SCHEMA))


def _add_sort_key(pages: DataFrame) -> DataFrame:
    """Add a bounded-length ``sort_key`` built from the URL prefix, page id and content hash."""
    unsigned_id = lpad(F.hex(col("page_id").bitwiseXOR(-(2**63))), 16, "0")
    sort_key = concat(
        substring("url", 1, _URL_PREFIX_BYTES),
        lit(b"\0"),
        coalesce(unsigned_id, lit(" ")).cast("binary"),
        "content_hash",
    )
    return pages.select(
        col("page_id").cast("bigint"),
        to_utf8_bytes("url").alias("url"),
        to_utf8_bytes("html").alias("payload"),
        unhex(sha2(to_utf8_bytes("html"), 256)).alias("content_hash"),
    ).withColumn("sort_key", sort_key)


def _compute_shard_boundaries(index: DataFrame, shards: int | None) -> list[bytes]:
    """Sample a few keys per shard and return boundaries for ranges of roughly equal byte size."""
    record_bytes = col("size").cast("bigint") + _HEADER_BYTES
    total_bytes = index.agg(F.sum(record_bytes)).first()[0] or 0
    shards = shards or isqrt(total_bytes // _SINGLE_SHARD_BYTES) + 1
    bytes_per_sample = max(total_bytes // (shards * _SAMPLES_PER_SHARD), 1)
    sample = index.where(
        pmod(xxhash64("sort_key"), lit(bytes_per_sample)) < record_bytes
    )
    keys = sorted(
        bytes(key) for [key] in sample.select("sort_key").distinct().collect()
    )
    return sorted(
        {keys[len(keys) * shard // shards] for shard in range(1, shards) if keys}
    )


def _assign_shard(sort_key: Column, boundaries: list[bytes]) -> Column:
    @arrow_udf("int")
    def find_shard(keys: pa.Array) -> pa.Array:
        return pa.array(
            [bisect_right(boundaries, key) for key in keys.to_pylist()], pa.int32()
        )

    return find_shard(sort_key)


def _find_revisits(index: DataFrame) -> DataFrame:
    page = struct("page_id", "url")
    originals = (
        index.groupBy("content_hash")
        .agg(F.max(page).alias("original"), count("*").alias("pages"))
        .where(col("pages") > 1)
    )
    duplicates = join_lookup(index, originals, "content_hash").where(
        page != col("original")
    )
    return duplicates.select(*_RECORD_KEY, "original")


def _resolve_filesystem(uri: str) -> tuple[FileSystem, str]:
    return FileSystem.from_uri(uri.replace("s3a://", "s3://", 1))


class _GzipMember(NamedTuple):
    file: str
    url: str
    content: bytes


@dataclass(frozen=True)
class _ShardWriter:
    """Streams one sorted shard into staging files."""

    drafts: str
    date: str
    file_bytes: int

    def write(self, batches: Batches) -> Batches:
        chunks = (
            batch[row_slice]
            for batch in batches
            for row_slice in _iter_payload_slices(batch)
        )
        rows = chain.from_iterable(chunk.to_pylist() for chunk in chunks)
        for name, members in groupby(self._members(rows), attrgetter("file")):
            yield pa.RecordBatch.from_pylist(
                [self._write_file(name, members)], _STAGED_FILES_SCHEMA
            )

    def _members(self, rows: Iterator[dict]) -> Iterator[_GzipMember]:
        name, file_count, remaining_bytes = "", 0, 0
        for row, original, occurrence in _iter_page_occurrences(rows):
            page = _row_to_page(row)
            content = build_page_record(
                page, row["payload"], self.date, original, occurrence
            )
            if len(content) > remaining_bytes:
                name = f"pages-{row['shard']:05d}-{file_count:05d}.warc.gz"
                file_count = file_count + 1
                remaining_bytes = self.file_bytes - len(
                    build_info_record(name, self.date)
                )
            remaining_bytes -= len(content)
            yield _GzipMember(name, page.target, content)

    def _write_file(self, name: str, members: Iterator[_GzipMember]) -> dict:
        file_system, folder = _resolve_filesystem(self.drafts)
        info_record = build_info_record(name, self.date)
        checksum = hashlib.sha256(info_record)
        entry = {
            "file": name,
            "draft": uuid.uuid4().hex,
            "records": 0,
            "bytes": len(info_record),
        }
        with file_system.open_output_stream(
            f"{folder}/{entry['draft']}", None, 2**20
        ) as stream:
            stream.write(info_record)
            for member in members:
                stream.write(member.content)
                checksum.update(member.content)
                entry.setdefault("first_url", member.url)
                entry["last_url"] = member.url
                entry["records"] += 1
                entry["bytes"] += len(member.content)
        return entry | {"sha256": checksum.hexdigest()}


def _iter_page_occurrences(
    rows: Iterator[dict],
) -> Iterator[tuple[dict, Page | None, int]]:
    """Yield each page row, the original it revisits (if any), and its index among duplicate rows."""
    for _, group in groupby(rows, lambda row: [row[column] for column in _RECORD_KEY]):
        original = None
        while (first := next(group))["original"]:
            original = _row_to_page(first["original"])
        for occurrence, row in enumerate(chain([first], group)):
            yield row, original, occurrence


def _iter_payload_slices(batch: pa.RecordBatch) -> Iterator[slice]:
    return iter_text_slices(batch["payload"].fill_null(b""))


def _row_to_page(row: dict) -> Page:
    return Page(row["page_id"], row["url"].decode(errors="replace"))


def _give_final_names(batches: Batches, drafts: str, archive: str) -> Batches:
    (file_system, source_dir), (_, target_dir) = _resolve_filesystem(
        drafts
    ), _resolve_filesystem(archive)
    for batch in batches:
        for entry in batch.to_pylist():
            final_path = f"{target_dir}/{entry['file']}"
            # A previous attempt of this task may have already moved the file.
            if file_system.get_file_info(final_path).type == FileType.NotFound:
                file_system.move(f"{source_dir}/{entry['draft']}", final_path)
        yield batch.drop_columns("draft")


def _read_files(batches: Batches, archive: str) -> Batches:
    rows, buffered_bytes = [], 0
    for entry in chain.from_iterable(batch.to_pylist() for batch in batches):
        for record in _read_file(archive, entry["file"], entry["records"]):
            rows.append(record._asdict())
            buffered_bytes += _HEADER_BYTES + len(record.payload or b"")
            if buffered_bytes >= _READ_BATCH_BYTES:
                yield pa.RecordBatch.from_pylist(rows, _RECORD_SCHEMA)
                rows, buffered_bytes = [], 0
    yield pa.RecordBatch.from_pylist(rows, _RECORD_SCHEMA)


def _read_file(archive: str, name: str, expected_count: int) -> Iterator[Record]:
    file_system, folder = _resolve_filesystem(archive)
    record_count = 0
    with file_system.open_input_stream(f"{folder}/{name}", None) as stream:
        for record in read_records(gzip.GzipFile(fileobj=stream, mode="rb")):
            record_count += 1
            yield record
    if record_count != expected_count:
        raise ValueError(
            f"{name} has {record_count} records, but the manifest says {expected_count}"
        )
