"""All pages here are made up for the tests."""

import gzip
import hashlib
import random

import pytest
from pyspark.errors import PySparkException

from hearthwatch.llm import warc
from hearthwatch.llm.warc import read_warc, write_warc
from tests.llm.corpus import random_text, collect_sorted_rows

SCHEMA = "page_id long, url string, html string"


@pytest.fixture(scope="module")
def pages(spark):
    rng = random.Random(1)
    bodies = [
        f"<p>{random_text(rng, 200)}\r\n\r\nWARC/1.1\r\n" if i % 3 else "hot"
        for i in range(150)
    ]
    rows = [
        (i, f"http://h{rng.randrange(9)}.org/{i % 7}", html)
        for i, html in enumerate(bodies)
    ]
    return spark.createDataFrame(rows, SCHEMA)


def read_warc_files(archive_dir):
    return {path.name: path.read_bytes() for path in archive_dir.glob("*.warc.gz")}


def test_round_trip_stores_duplicate_payloads_as_revisit_records(
    spark, pages, tmp_path
):
    write_warc(pages, str(tmp_path), shards=3)
    records_df = read_warc(spark, str(tmp_path))
    actual_df = records_df.select(
        "page_id", "url", "payload_bytes", "record_type", "refers_to", "payload"
    )
    assert collect_sorted_rows(actual_df) == [
        (page_id, url, len(html.encode()))
        + (
            ("revisit", 147, None)
            if page_id in range(0, 147, 3)
            else ("response", None, html.encode())
        )
        for page_id, url, html in pages.collect()
    ]
    warc_text = b"".join(
        map(gzip.decompress, read_warc_files(tmp_path).values())
    ).decode()
    assert (
        warc_text.count(
            f"WARC-Refers-To: {records_df.filter('page_id = 147').first().record_id}"
        )
        == 49
    )


def test_files_are_sorted_size_limited_deterministic_and_match_manifest(
    spark, pages, tmp_path
):
    first_dir = tmp_path / "first run"
    second_dir = tmp_path / "second"
    manifest = sorted(write_warc(pages, str(first_dir), 8000, shards=3).collect())
    write_warc(pages.repartition(7), str(second_dir), 8000, shards=3)
    assert read_warc_files(first_dir) == read_warc_files(second_dir)
    assert {path.name for path in first_dir.iterdir()} == {
        "manifest",
        *read_warc_files(first_dir),
    }
    assert {row.file: (row.bytes, row.sha256) for row in manifest} == {
        name: (len(data), hashlib.sha256(data).hexdigest())
        for name, data in read_warc_files(first_dir).items()
    }
    assert len({row.file.split("-")[1] for row in manifest}) == 3
    assert max(row.bytes for row in manifest) <= 8000
    assert sum(row.bytes < 6500 for row in manifest) <= 3
    urls = [url for row in manifest for url in (row.first_url, row.last_url)]
    assert urls == sorted(urls)


def test_round_trip_handles_edge_case_rows(spark, tmp_path):
    long_html = random_text(random.Random(2), 500_000)
    rows = [
        *(
            (None, None, "same"),
            (-1, "http://é/\r\nX: y", "same"),
            (2, "", None),
            (3, "u:3", ""),
        ),
        *[(4, "u:4", long_html)] * 2,
    ]
    pages_df = spark.createDataFrame(rows, SCHEMA).selectExpr(
        "*", "0 AS shard", "0 AS payload"
    )
    write_warc(pages_df, str(tmp_path), file_bytes=1000, min_revisit_bytes=1)
    actual_df = read_warc(spark, str(tmp_path)).select(
        "page_id", "url", "refers_to", "payload"
    )
    assert collect_sorted_rows(actual_df) == [
        (None, "about:blank", -1, None),
        (-1, "http://%C3%A9/%0D%0AX:%20y", None, b"same"),
        (2, "about:blank", None, b""),
        (3, "u:3", None, b""),
        *[(4, "u:4", None, long_html.encode())] * 2,
    ]


def test_duplicate_rows_get_unique_record_ids(spark, tmp_path):
    rows = [(1, "u:1", "same")] * 3 + [(2, "u:2", "same")] * 2
    manifest_df = write_warc(spark.createDataFrame(rows, SCHEMA), str(tmp_path))
    records = sorted(read_warc(spark, str(tmp_path)).collect())
    actual = [(row.page_id, row.record_type, row.refers_to) for row in records]
    assert actual == [(1, "revisit", 2)] * 3 + [(2, "response", None)] * 2
    assert len({row.record_id for row in records}) == 5
    assert sum(row.records for row in manifest_df.collect()) == 5
    warc_text = b"".join(
        map(gzip.decompress, read_warc_files(tmp_path).values())
    ).decode()
    assert sorted(
        warc_text.count(f"WARC-Refers-To: {row.record_id}") for row in records[3:]
    ) == [0, 3]


def test_empty_input_commits_archive_that_cannot_be_overwritten(spark, pages, tmp_path):
    (tmp_path / "_temporary-of-an-interrupted-run").mkdir()
    with pytest.raises(FileNotFoundError):
        read_warc(spark, str(tmp_path))
    write_warc(pages.limit(0), str(tmp_path))
    assert collect_sorted_rows(read_warc(spark, str(tmp_path))) == []
    with pytest.raises(FileExistsError):
        write_warc(pages, str(tmp_path))


def test_task_retries_are_idempotent(spark, pages, tmp_path, monkeypatch):
    def run_twice(func):
        def wrapper(*args, **kwargs):
            *leading_args, batches = args
            batches = list(batches)
            list(func(*leading_args, iter(batches), **kwargs))
            return func(*leading_args, iter(batches), **kwargs)

        return wrapper

    manifest = collect_sorted_rows(
        write_warc(pages, str(tmp_path / "once"), 8000, shards=3)
    )
    retrying_writer_cls = type(
        "Retried", (warc._ShardWriter,), {"write": run_twice(warc._ShardWriter.write)}
    )
    monkeypatch.setattr(warc, "_ShardWriter", retrying_writer_cls)
    monkeypatch.setattr(warc, "_give_final_names", run_twice(warc._give_final_names))
    assert (
        collect_sorted_rows(write_warc(pages, str(tmp_path / "twice"), 8000, shards=3))
        == manifest
    )
    assert read_warc_files(tmp_path / "twice") == read_warc_files(tmp_path / "once")


def test_corrupt_record_fails_digest_check(spark, pages, tmp_path):
    write_warc(pages, str(tmp_path), shards=1)
    [path] = tmp_path.glob("*.warc.gz")
    path.write_bytes(
        gzip.compress(gzip.decompress(path.read_bytes()).replace(b"<p>", b"<b>", 1))
    )
    with pytest.raises(PySparkException, match="does not match its warc-block-digest"):
        read_warc(spark, str(tmp_path)).collect()
