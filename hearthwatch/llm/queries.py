"""Queries that run each corpus operator on a full table and summarize it for reports and audits.

The queries take a folder that contains these Parquet tables:

``documents``
    ``doc_id, text, lang, source, n_chars``
``labels``
    ``doc_id, toxic`` (0 or 1) for a subset of the documents
``pages``
    ``page_id, url, html``
``embeddings``
    ``vec_id, embedding, label``
"""

import os
from pathlib import Path

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    aggregate,
    array,
    array_distinct,
    array_join,
    array_max,
    array_min,
    asc_nulls_last,
    coalesce,
    col,
    concat,
    crc32,
    get,
    lit,
    sha2,
    size,
    sort_array,
    substring_index,
)

from hearthwatch.llm import bpe, curriculum, top_k, toxicity, url_filter, warc
from hearthwatch.llm.licenses import scan_licenses
from hearthwatch.llm.near_duplicates import find_near_duplicates
from hearthwatch.llm.near_vectors import find_near_duplicate_vectors
from hearthwatch.llm.repeats import remove_repeats
from hearthwatch.llm.url_filter import UrlRule
from hearthwatch.storage import (
    Location,
    repartition_small_scan,
    materialize,
    new_scratch_path,
)

RANK_FILE = "byte_bpe_50k.tiktoken"
URL_RULES = (
    UrlRule("allow", "com", "/"),
    UrlRule("block", "example.com", "/en/"),
    UrlRule("allow", "www.example.com", "/en/"),
    UrlRule("block", "net", "/es/"),
    UrlRule("block", "net", "/fr/"),
)

_NUM_FOLDS = 5
_QUERY_STRIDE = 50


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read a Parquet table from the folder, with enough partitions to use all cores."""
    location = Location(spark, folder) / f"{name}.parquet"
    return repartition_small_scan(spark.read.parquet(location.path), location)


def minhash_near_dedup(spark: SparkSession, folder: str) -> DataFrame:
    """Cluster documents whose five-word shingles have a Jaccard similarity of 0.75 or more."""
    return find_near_duplicates(read_table(spark, folder, "documents")).drop(
        "text_hash"
    )


def embedding_near_dedup(spark: SparkSession, folder: str) -> DataFrame:
    """Cluster same-label vectors with cosine similarity >= 0.93 and count the links per vector."""
    return find_near_duplicate_vectors(read_table(spark, folder, "embeddings"))


def warc_round_trip(spark: SparkSession, folder: str) -> DataFrame:
    """Write all pages to a scratch WARC archive, read it back and return the record metadata."""
    archive_path = new_scratch_path(spark)
    warc.write_warc(read_table(spark, folder, "pages"), archive_path)
    return warc.read_warc(spark, archive_path).select(
        "page_id",
        "payload_bytes",
        substring_index("payload_digest", ":", -1).alias("payload_digest"),
        "record_type",
        "refers_to",
    )


def bpe_round_trip(spark: SparkSession, folder: str) -> DataFrame:
    """Encode and decode every document, and return its token count and digests of both forms."""
    return compute_token_digests(read_table(spark, folder, "documents"))


def toxicity_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Score every document with a model trained without the ``held_out`` fold's labels (20%)."""
    documents = read_table(spark, folder, "documents")
    return toxicity.score_toxicity(
        documents, train_toxicity_model(documents, folder)
    ).select(
        "doc_id",
        _is_held_out().alias("held_out"),
        "score",
        (col("score") >= toxicity.THRESHOLD).cast("int").alias("predicted"),
    )


def suffix_array_dedup(spark: SparkSession, folder: str) -> DataFrame:
    """Remove all repeated substrings of 200 bytes or more and return per-document statistics."""
    removed_bytes = aggregate(
        "spans",
        lit(0).cast("bigint"),
        lambda total, span: total + span["end"] - span["start"],
    )
    documents = read_table(spark, folder, "documents").select("doc_id", "text")
    return remove_repeats(documents).select(
        "document.doc_id",
        "n_bytes",
        removed_bytes.alias("n_removed"),
        size("spans").cast("bigint").alias("n_spans"),
        sha2("kept", 256).alias("kept_sha256"),
    )


def source_mix(spark: SparkSession, folder: str) -> DataFrame:
    """Plan a source mix with :func:`ramp_schedule` and return documents in order of first use."""
    sizes = read_table(spark, folder, "documents").select(
        "doc_id", "source", curriculum.word_count("text").alias("size")
    )
    plan = curriculum.plan_mix(materialize(sizes), col("size"), ramp_schedule())
    first_position = get("positions", 0).alias("first_position")
    return plan.select(
        "document.doc_id", "size", "source_size", "target", "taken", first_position
    ).orderBy(asc_nulls_last("first_position"), "doc_id")


def url_verdicts(spark: SparkSession, folder: str) -> DataFrame:
    """Classify every URL using ``URL_RULES``, falling back to its host's junk page rate."""
    pages = read_table(spark, folder, "pages")
    return url_filter.classify_urls(pages, url_filter.is_junk_page("html"), URL_RULES)


def license_scan(spark: SparkSession, folder: str) -> DataFrame:
    """Report the licenses each document names (``base_labels``); ``labels`` adds its notices."""

    def format_labels(labels: Column) -> Column:
        return array_join(sort_array(array_distinct(labels)), ",")

    return scan_licenses(read_table(spark, folder, "documents")).select(
        "doc_id",
        "n_words",
        size("mentions").cast("bigint").alias("n_base"),
        array_min("mentions.start").alias("first_word"),
        array_max("mentions.start").alias("last_word"),
        format_labels(col("mentions.label")).alias("base_labels"),
        format_labels(concat("mentions.label", "notices.label")).alias("labels"),
        col("best_coverage").alias("score"),
    )


def exact_top_k(spark: SparkSession, folder: str) -> DataFrame:
    """For every 50th vector, find the top five other vectors by quantized inner product."""
    vectors = read_table(spark, folder, "embeddings").select(
        "vec_id", top_k.quantize("embedding").alias("vector")
    )
    return top_k.find_top_inner_products(
        vectors.filter(col("vec_id") % _QUERY_STRIDE == 0), vectors
    )


def train_toxicity_model(documents: DataFrame, folder: str) -> toxicity.ToxicityModel:
    """Train a toxicity model on the folder's labels, excluding the held-out fold."""
    labels = read_table(documents.sparkSession, folder, "labels")
    return toxicity.fit_toxicity(documents, labels.filter(~_is_held_out()))


def ramp_schedule() -> Column:
    """Return weights that start uniform and ramp to average 1, 2 or 3, cycling by source rank."""
    mean_weight = col("source_rank") % 3 + 1
    return array(lit(2), 2 * mean_weight - 2)


def get_tokenizer(spark: SparkSession, rank_file: str | None = None) -> bpe.Tokenizer:
    """Load a tokenizer from a rank file (default: ``RANK_FILE`` in local ``$TOKENIZER_DIR``)."""
    rank_file = (
        rank_file or f"file://{Path(os.environ['TOKENIZER_DIR'], RANK_FILE).absolute()}"
    )
    return bpe.load_tokenizer(spark, rank_file)


def compute_token_digests(
    documents: DataFrame, rank_file: str | None = None
) -> DataFrame:
    """Return ``doc_id, n_tokens, ids_sha256, decoded_sha256`` for each document.

    Token ids are hashed as a space-separated string of decimal numbers.
    """
    return bpe.round_trip(
        documents, get_tokenizer(documents.sparkSession, rank_file)
    ).select(
        "doc_id",
        size("ids").cast("bigint").alias("n_tokens"),
        sha2(array_join(col("ids").cast("array<string>"), " "), 256).alias(
            "ids_sha256"
        ),
        sha2("decoded", 256).alias("decoded_sha256"),
    )


def _is_held_out() -> Column:
    return coalesce(crc32(col("doc_id").cast("string")) % _NUM_FOLDS == 0, lit(False))
