"""The stages on planted cases. The insults are made up for the tests."""

import hashlib
import random
from collections import Counter

import pyarrow.parquet as pq
import pytest

import corpus_pipeline
from hearthwatch.storage import materialize
from tests.llm.corpus import random_text, perturb_text, collect_sorted_rows

SCHEMA = "doc_id long, text string, source string, n_chars long, document string, `a.b` string"
LABEL_SCHEMA = "doc_id long, toxic int"


def write_tables(spark, folder, rows, labels):
    spark.createDataFrame(rows, SCHEMA).write.parquet(f"{folder}/documents.parquet")
    spark.createDataFrame(labels, LABEL_SCHEMA).write.parquet(
        f"{folder}/labels.parquet"
    )
    return str(folder)


@pytest.fixture(scope="module")
def folder(spark, tmp_path_factory):
    rng = random.Random(1)
    texts = {
        n: f"{random_text(rng, 90)} {'idiot' * (n % 10 == 0)} {random_text(rng, 9)}"
        for n in range(300)
    }
    passage = random_text(rng, 60)
    texts |= {
        301: texts[1],
        302: perturb_text(rng, texts[2], 1),
        303: None,
        304: "",
        None: "no id",
    }
    texts |= {
        doc_id: f"{random_text(rng, 50)}{doc_id}é{passage}é{doc_id % 10}"
        for doc_id in (305, 306)
    }
    texts[307] = random_text(rng, 20_000)
    rows = [
        (
            doc_id,
            text,
            rng.choice(["a", "a", "b", None]),
            text and len(text) or None,
            "x",
            "y",
        )
        for doc_id, text in texts.items()
    ]
    labels = [(doc_id, int(doc_id % 10 == 0)) for doc_id in range(250)]
    return write_tables(
        spark, tmp_path_factory.mktemp("corpus"), [*rows, rows[3]], labels
    )


@pytest.fixture(scope="module")
def outputs(spark, folder):
    """Return the input documents followed by each stage's output, as multisets of rows."""
    dfs = [spark.read.parquet(f"{folder}/documents.parquet")]
    for _, stage in corpus_pipeline.STAGES:
        dfs.append(materialize(stage(spark, dfs[-1], folder)))
    assert all(df.dtypes == dfs[0].dtypes for df in dfs[:-1])
    return [Counter(df.collect()) for df in dfs]


def test_toxicity_filter_removes_only_toxic_documents(outputs):
    assert {row.doc_id for row in outputs[0] - outputs[1]} == set(range(0, 300, 10))
    assert outputs[1] <= outputs[0]


def test_deduplication_keeps_one_document_per_cluster(outputs):
    assert sorted(row.doc_id for row in (outputs[1] - outputs[2]).elements()) == [
        3,
        301,
        302,
    ]
    assert outputs[2] <= outputs[1]


def test_substring_deduplication_removes_only_shared_passage(outputs):
    changed = sorted(outputs[3] - outputs[2])
    assert outputs[3].total() == outputs[2].total()
    assert [(row.doc_id, row.text[-4:]) for row in changed] == [
        (305, "3055"),
        (306, "3066"),
    ]
    assert all(row.n_chars == len(row.text) for row in changed)


def test_source_mixing_drops_and_repeats_whole_documents(outputs):
    assert set(outputs[4]) < set(outputs[3])
    assert 1 < max(outputs[4].values()) <= 3


def test_all_samples_are_tokenized_and_full_run_matches_stages(spark, folder, outputs):
    mixed, tokenized = (
        Counter(row.doc_id for row in rows.elements()) for rows in outputs[4:]
    )
    assert tokenized == mixed
    assert Counter(corpus_pipeline.run(spark, folder).collect()) == outputs[5]


def test_failed_build_resumes_and_writes_tokens_in_training_order(
    spark, folder, outputs, tmp_path, monkeypatch
):
    def fail(*args, **kwargs):
        raise RuntimeError("a failure made up for the test")

    with monkeypatch.context() as patch, pytest.raises(RuntimeError, match="made up"):
        patch.setattr(corpus_pipeline.bpe, "encode", fail)
        corpus_pipeline.build_corpus(spark, folder, str(tmp_path))
    stage_names = [name for name, _ in corpus_pipeline.STAGES]
    assert {table.name for table in tmp_path.iterdir()} == set(stage_names[:3])

    monkeypatch.setattr(
        corpus_pipeline, "STAGES", [(name, fail) for name in stage_names]
    )
    corpus_pipeline.main(["--tables", folder, "--output", str(tmp_path)])
    files = sorted((tmp_path / "tokens").glob("part-*"))
    rows = [row for file in files for row in pq.read_table(file).to_pylist()]
    assert rows == sorted(rows, key=lambda row: row["position"])
    digests = (
        hashlib.sha256(" ".join(map(str, row["ids"])).encode()).hexdigest()
        for row in rows
    )
    assert Counter(digests) == Counter(row.ids_sha256 for row in outputs[5].elements())


def test_build_does_not_overwrite_unrelated_directory(spark, folder, tmp_path):
    (tmp_path / "toxicity").mkdir()
    with pytest.raises(FileExistsError, match="in the way"):
        corpus_pipeline.build_corpus(spark, folder, str(tmp_path))
    assert [path.name for path in tmp_path.iterdir()] == ["toxicity"]


def test_empty_corpus_returns_no_rows(spark, tmp_path):
    assert (
        collect_sorted_rows(
            corpus_pipeline.run(spark, write_tables(spark, tmp_path, [], []))
        )
        == []
    )
