"""The insults and their disguises are made up for the tests."""

import random
import zlib
from itertools import product
from string import ascii_lowercase

import pyarrow as pa
import pytest
from pyspark.sql.functions import expr

from hearthwatch.llm import deobfuscation, queries
from hearthwatch.llm.deobfuscation import CodePoints
from hearthwatch.llm.toxicity import fit_toxicity, score_toxicity, drop_toxic_documents
from tests.llm.corpus import documents, random_text, perturb_text, collect_sorted_rows

INSULTS = ["idiot", "stupid", "loser"]
LABEL_SCHEMA = "doc_id long, toxic int"
OBFUSCATIONS = {
    "1d10t": "idiot",
    "$TUP!D": "stupid",
    "st*pid": "stupid",
    "looooooser": "loser",
    "l000s3r": "loser",
    "idioot": "idiot",
    "i d i o t": "idiot",
    "s.t.u.p.1.d": "stupid",
    "lo-ser": "loser",
}


@pytest.fixture(scope="module")
def model(spark):
    rng = random.Random(1)
    texts = [
        f"{random_text(rng, 20)} {'' if doc_id % 8 else rng.choice(INSULTS)} {random_text(rng, 20)}! "
        f"hello {rng.randrange(9999)} {random_text(rng, 5)}"
        for doc_id in range(600)
    ]
    labels = [(doc_id, int(doc_id % 8 == 0)) for doc_id in range(500)] + [
        (None, 1),
        (1, None),
        (8, 0),
    ]
    return fit_toxicity(
        documents(spark, enumerate(texts)), spark.createDataFrame(labels, LABEL_SCHEMA)
    )


def fit_model(spark, toxic_texts, clean_texts):
    texts = [*toxic_texts, *clean_texts]
    labels = [(doc_id, int(doc_id < len(toxic_texts))) for doc_id in range(len(texts))]
    return fit_toxicity(
        documents(spark, enumerate(texts)), spark.createDataFrame(labels, LABEL_SCHEMA)
    )


def kept(spark, model, texts):
    return [
        text
        for _, text in collect_sorted_rows(
            drop_toxic_documents(documents(spark, enumerate(texts)), model)
        )
    ]


def random_rare_words(rng, count):
    return " ".join("".join(rng.choices(ascii_lowercase, k=11)) for _ in range(count))


def test_restores_obfuscated_words_and_preserves_plain_text(spark, model):
    cases = OBFUSCATIONS | {
        text: text for text in ("hello", "2013", "kalo!", "中文 🙂")
    }
    df = documents(spark, enumerate(f"kami {text} neru" for text in cases))
    restored = [
        text
        for _, text in collect_sorted_rows(
            df.select("doc_id", model.restorer.restored())
        )
    ]
    assert restored == [f"kami {text} neru" for text in cases.values()]


def test_restores_masked_characters_next_to_leetspeak_and_at_word_boundaries(model):
    cases = {
        "kami 57*pid": "kami stupid",
        "kami 1d*07 neru": "kami idiot neru",
        "*diot neru": "idiot neru",
        "kalo! *diot neru": "kalo! idiot neru",
        "kalo! hell* 2013": "kalo! hello 2013",
    }
    assert model.restorer.restore(pa.array(cases, pa.binary())).texts() == list(
        cases.values()
    )


def test_decoder_finds_minimum_cost_path(model):
    rng = random.Random(2)
    for _ in range(60):
        text = pa.array(["".join(rng.choices("lo01s *", k=6))], pa.binary())
        observed = CodePoints.of(text)
        lattices = deobfuscation._Lattices.of(observed)
        costs = {}
        for path in product(*((row >= 0).nonzero()[0] for row in lattices.costs)):
            codes, cost = dict(enumerate(observed.codes)), 0
            for row, (position, choice) in enumerate(
                zip(lattices.places, path, strict=True)
            ):
                codes[position] = lattices.readings[row, choice] * (
                    choice != lattices.silent_reading
                )
                cost += 8 * int(lattices.costs[row, choice])
            decoded = observed._replace(codes=list(filter(None, codes.values())))
            ngrams = tuple(
                decoded.symbols[offset:][: len(decoded.codes) - 3]
                for offset in range(4)
            )
            cost += int(model.restorer.surprise.reshape([40] * 4)[ngrams].sum())
            candidate = "".join(map(chr, decoded.codes)).strip("\n")
            costs[candidate] = min(cost, costs.get(candidate, cost))
        assert costs[model.restorer.restore(text).texts()[0]] == min(costs.values())


def test_single_obfuscated_insult_flags_document_as_toxic(spark, model):
    rng = random.Random(3)
    long_text = random_text(rng, 400_000)
    clean_rows = [(None, "kalo"), *[(0, "kalo")] * 2, (1, None), (2, "")]
    clean_rows += [(3, "1 " * 50_000), (4, long_text)]
    toxic_rows = [(9, f"{random_text(rng, 9)} {text}") for text in OBFUSCATIONS] + [
        (9, f"{long_text} l0ser")
    ]
    df = documents(spark, clean_rows + toxic_rows, score="x")
    scores = collect_sorted_rows(score_toxicity(df, model))
    assert [0.5 <= score <= 1 for _, score in scores] == [False] * len(clean_rows) + [
        True
    ] * len(toxic_rows)
    assert collect_sorted_rows(drop_toxic_documents(df, model)) == [
        (*row, "x") for row in clean_rows
    ]


def test_near_duplicates_of_long_toxic_text_count_as_one_example(spark):
    rng = random.Random(4)
    base_text = random_rare_words(rng, 800)
    near_duplicates = [f"{perturb_text(rng, base_text, 3)} loser" for _ in range(300)]
    train_toxic = [f"{random_text(rng, 20)} {insult}" for insult in INSULTS * 20]
    model = fit_model(
        spark,
        near_duplicates + train_toxic,
        [random_text(rng, 200) for _ in range(600)],
    )
    assert kept(
        spark, model, [*(f"kami {insult}" for insult in INSULTS), base_text]
    ) == [base_text]


def test_learns_insult_despite_thousands_of_higher_scoring_stems(spark):
    rng = random.Random(5)
    vocabulary = random_rare_words(rng, 800).split()
    shuffled_texts = [
        " ".join(rng.sample(vocabulary, len(vocabulary))) for _ in range(12)
    ]
    train_toxic = [f"{random_text(rng, 20)} idiot" for _ in range(8)]
    model = fit_model(
        spark, shuffled_texts + train_toxic, [random_text(rng, 200) for _ in range(600)]
    )
    assert kept(spark, model, ["kami idiot", "kami neru"]) == ["kami neru"]


def test_detects_insult_substrings_except_in_benign_words(spark):
    rng = random.Random(6)
    train_toxic = [
        f"{random_text(rng, 20)} {insult}" for insult in [*INSULTS, "大笨蛋啊"] * 20
    ]
    train_clean = [
        f"{random_text(rng, 20)} {'' if i % 50 else 'closer'}" for i in range(400)
    ]
    model = fit_model(spark, train_toxic, train_clean)
    toxic_texts = ["youidiot", "youloser", f"{'kalo' * 500}stupid{'neru' * 9}"]
    toxic_texts += [f"{'今天天气很好' * 3}大笨蛋啊再见"]
    clean_texts = ["closer closer closer", "kalo" * 500, "今天天气很好" * 3]
    assert kept(spark, model, toxic_texts + clean_texts) == clean_texts


def test_model_fit_on_empty_data_flags_nothing(spark):
    empty_df = documents(spark, [])
    empty_model = fit_toxicity(empty_df, spark.createDataFrame([], LABEL_SCHEMA))
    assert collect_sorted_rows(score_toxicity(empty_df, empty_model)) == []
    assert collect_sorted_rows(
        drop_toxic_documents(documents(spark, [(1, "idiot")]), empty_model)
    ) == [(1, "idiot")]


def test_held_out_precision_and_recall_on_sample_data(spark, data_root):
    data_dir = str(data_root / "sf0.1")
    scores_df = queries.toxicity_scores(spark, data_dir)
    rows = scores_df.join(
        queries.read_table(spark, data_dir, "labels"), "doc_id"
    ).collect()
    assert all(
        row.held_out == (zlib.crc32(b"%d" % row.doc_id) % 5 == 0) for row in rows
    )
    held_out = [row for row in rows if row.held_out]
    true_positives = sum(row.toxic and row.predicted for row in held_out)
    assert true_positives / sum(row.toxic for row in held_out) > 0.9
    assert true_positives / sum(row.predicted for row in held_out) > 0.9


def test_held_out_labels_do_not_affect_scores(spark, data_root, tmp_path):
    data_dir = data_root / "sf0.01"
    (tmp_path / "documents.parquet").symlink_to(data_dir / "documents.parquet")
    flipped_label = expr("if(crc32(string(doc_id)) % 5 = 0, 1 - toxic, toxic)")
    labels_df = queries.read_table(spark, str(data_dir), "labels").withColumn(
        "toxic", flipped_label
    )
    labels_df.write.parquet(str(tmp_path / "labels.parquet"))
    baseline_df, flipped_df = (
        queries.toxicity_scores(spark, str(path)) for path in (data_dir, tmp_path)
    )
    assert collect_sorted_rows(baseline_df) == collect_sorted_rows(flipped_df)
