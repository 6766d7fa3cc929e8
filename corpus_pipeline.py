"""Corpus pipeline: filter toxic documents, deduplicate, mix sources and tokenize.

Each stage takes the Spark session, the previous stage's output and the table directory (see
``hearthwatch.llm.queries``). All stages except the last preserve their input columns, including
extra ones. See each stage's operator for how it handles nulls, duplicate rows and empty tables.

:func:`run` returns digests for auditing. :func:`build_corpus`, which the command line runs, writes
the tokens themselves and is resumable.
"""

import argparse
from collections.abc import Callable, Sequence
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import array, col, inline, length, size, when

from hearthwatch.llm import bpe, curriculum, queries
from hearthwatch.llm.near_duplicates import without_near_duplicates
from hearthwatch.llm.repeats import remove_repeats
from hearthwatch.llm.toxicity import drop_toxic_documents
from hearthwatch.session import build_session
from hearthwatch.storage import Location, materialize, scratch_tables, temporary_folder


def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Train a toxicity model on the labels in ``sf_dir`` and drop the documents it flags."""
    return drop_toxic_documents(docs, queries.train_toxicity_model(docs, sf_dir))


def drop_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the lowest id in each near-duplicate group, plus documents with no words or no id."""
    return without_near_duplicates(docs)


def cut_repeated_passages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Remove duplicate passages of at least 200 bytes and recompute ``n_chars``.

    Documents with no such passages are unchanged. If all of a document's text is removed, its row
    is kept with empty text.
    """
    remaining_text = col("kept").cast("string")
    updated_doc = col("document").withField("text", remaining_text)
    if "n_chars" in docs.columns:
        n_chars = length(remaining_text).cast(docs.schema["n_chars"].dataType)
        updated_doc = updated_doc.withField("n_chars", n_chars)
    document = when(size("spans") > 0, updated_doc).otherwise(col("document"))
    deduplicated_df = remove_repeats(docs, whole_characters=True)
    return deduplicated_df.select(inline(array(document)))


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return the source mix in training order, sampling each document up to three times.

    Documents with no words are never sampled.
    """
    return _training_order(docs).select("document.*")


def tokenize(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Encode and decode each row, returning its token count and digests of both forms."""
    return queries.compute_token_digests(docs)


STAGES = [
    ("toxicity", drop_toxic),
    ("minhash_near_dedup", drop_near_duplicates),
    ("suffix_array_dedup", cut_repeated_passages),
    ("source_mix", mix_sources),
    ("bpe_round_trip", tokenize),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on ``sf_dir``, writing intermediate results to shared scratch storage."""
    docs = queries.read_table(spark, sf_dir, "documents")
    *intermediate_stages, (_, final_stage) = STAGES
    with scratch_tables(spark) as write_scratch:
        for _, stage in intermediate_stages:
            docs = write_scratch(stage(spark, docs, sf_dir))
        return materialize(final_stage(spark, docs, sf_dir))


def build_corpus(
    spark: SparkSession, tables: str, output: str, rank_file: str | None = None
) -> DataFrame:
    """Write each cleaning stage's result to ``output``, followed by the tokenized mix.

    Returns the ``tokens`` table, with ``doc_id, position, epoch, ids`` for each occurrence of a
    document in the mix. Its files are numbered in training order. Tables completed by an earlier
    run are reused, so a failed run resumes where it stopped and new input needs a new directory.
    """
    tokenizer = queries.get_tokenizer(spark, rank_file)
    output_dir = Location(spark, output)
    docs = queries.read_table(spark, tables, "documents")
    *cleaning_stages, _mix_stage, _digest_stage = STAGES
    for name, stage in cleaning_stages:
        docs = _load_or_compute_table(
            output_dir, name, partial(stage, spark, docs, tables)
        )
    return _load_or_compute_table(
        output_dir, "tokens", partial(_tokenize_in_training_order, docs, tokenizer)
    )


def main(argv: Sequence[str] | None = None) -> None:
    """Run :func:`build_corpus` from the command line."""
    parser = argparse.ArgumentParser(description=__doc__.splitlines()[0])
    parser.add_argument(
        "--tables", required=True, help="the folder with documents and labels"
    )
    parser.add_argument(
        "--output", required=True, help="a new folder, or that of a run to resume"
    )
    parser.add_argument(
        "--rank-file", help=f"default: $TOKENIZER_DIR/{queries.RANK_FILE}"
    )
    args = parser.parse_args(argv)
    build_corpus(
        build_session("corpus pipeline"), args.tables, args.output, args.rank_file
    )


def _training_order(docs: DataFrame) -> DataFrame:
    plan = curriculum.plan_mix(
        docs, curriculum.word_count("text"), queries.ramp_schedule()
    )
    return curriculum.build_training_order(plan)


def _tokenize_in_training_order(docs: DataFrame, tokenizer: bpe.Tokenizer) -> DataFrame:
    ordered_df = _training_order(docs).select(
        "document.doc_id", "position", "epoch", "document.text"
    )
    return bpe.encode(ordered_df, tokenizer, carry=["position", "epoch"])


def _load_or_compute_table(
    output_dir: Location, name: str, compute: Callable[[], DataFrame]
) -> DataFrame:
    """Load a table, computing it first if missing. It is published only once fully written."""
    table = output_dir / name
    if not table.exists():
        with temporary_folder(output_dir, "_temporary") as staging_dir:
            compute().write.parquet((staging_dir / name).path)
            (staging_dir / name).rename_to(table)
        table.mark_complete()
    if not table.is_complete():
        raise FileExistsError(
            f"{table.path} is in the way: it is no finished table of this job"
        )
    return output_dir.spark.read.parquet(table.path)


if __name__ == "__main__":
    main()
