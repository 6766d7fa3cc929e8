"""Score texts for toxicity after deobfuscating them.

One insult makes a long text toxic, so the classifier is a noisy-OR model: each occurrence of a stem
has an independent probability of making the text toxic, and benign words do not dilute the score.
Stems are word prefixes, which lets the model generalise across word forms. Term frequency is capped
at three per text, so that one mislabelled, repetitive text cannot make an insult look benign.

Learnt stems are also matched mid-word, as in "youidiot" or in scripts without spaces. A stem and
its preceding character form a *context* (``joint`` in column and field names). A mid-word match
counts unless the training examples show its context to be benign, as for "loser" in "closer".
Since such a match may also be coincidental, it is weighted by a confidence learnt for each stem.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    any_value,
    arrow_udf,
    broadcast,
    ceil,
    col,
    count,
    log,
    xxhash64,
    zeroifnull,
)

from hearthwatch.llm.arrays import concat_ranges
from hearthwatch.llm.batches import (
    Batches,
    iter_text_arrays,
    split_words,
    iter_text_batches,
    to_utf8_bytes,
)
from hearthwatch.llm.deobfuscation import RESTORE_BATCH_BYTES, Deobfuscator
from hearthwatch.llm.near_duplicates import find_near_duplicates
from hearthwatch.storage import scratch_tables

THRESHOLD = 0.5

_STEM_LENGTHS = range(4, 13)
_MAX_TERM_FREQUENCY = 3
_MIN_EVIDENCE = 4.0
_LASSO, _RIDGE = 0.2, 1.0
_MIN_HAZARD = 0.02
_FIT_STEPS = 150
# The assumed fraction of insults that are concatenated with the preceding word.
_CONCATENATION_PRIOR = 0.1
# Multiples of this sum without rounding error, so the model does not depend on row order.
_WEIGHT_STEP = 2.0**-24

_StemCounts = tuple[np.ndarray, np.ndarray, np.ndarray]


@dataclass(frozen=True, eq=False)
class ToxicityModel:
    """A noisy-OR classifier with ``P(non-toxic) = exp(-base_hazard - sum of stem hazards)``.

    A trailing space in a stem matches the end of a word. Hazards are fitted on word prefixes, so
    the less certain mid-word matches are summed separately, and the larger sum is used.
    """

    restorer: Deobfuscator
    stems: pa.StringArray
    hazards: np.ndarray
    base_hazard: float
    innocent_joints: np.ndarray
    trust_inside: np.ndarray

    def score(self, text_col: str = "text") -> Column:
        """Return a text's toxicity probability from its deobfuscated words alone, with no shuffle.

        Texts are never truncated. A null or empty text gets the model's minimum score.
        """

        @arrow_udf("double")
        def toxicity(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
            for texts in iter_text_arrays(batches, RESTORE_BATCH_BYTES):
                yield pa.array(self._scores(texts))

        return toxicity(to_utf8_bytes(text_col))

    def _scores(self, texts: pa.Array) -> np.ndarray:
        rows, words = _tokenize_words(_normalize_texts(texts, self.restorer))
        word_ids, contexts = _find_stem_contexts(words.dictionary, self.stems)
        is_suspect = _is_mid_word(contexts) & ~np.isin(contexts, self.innocent_joints)
        text_hazards = np.zeros(len(texts))
        for weights in (
            ~_is_mid_word(contexts),
            is_suspect * self.trust_inside[contexts >> 32],
        ):
            text_ids, stem_ids, counts = _count_weighted_stems(
                rows, words, word_ids, contexts >> 32, weights
            )
            hazard_sums = np.bincount(
                text_ids, self.hazards[stem_ids] * counts, len(texts)
            )
            text_hazards = np.maximum(text_hazards, hazard_sums)
        return -np.expm1(-self.base_hazard - text_hazards)


def fit_toxicity(
    documents: DataFrame, labels: DataFrame, max_examples: int = 40_000
) -> ToxicityModel:
    """Fit a model on ``doc_id, text`` documents and ``doc_id, toxic`` labels for a subset of them.

    The language model is fitted on all documents. The classifier is trained on at most
    ``max_examples`` labelled documents, sampled by a hash of their id, and fits a weight for every
    stem that is significantly over-represented in the toxic ones.

    Labels with a null in either column are ignored. Identical texts are deduplicated, and label
    conflicts resolve to toxic. Near-duplicates with the same label share the weight of one example.
    Without examples, every text is non-toxic. Other columns of either input are ignored.
    """
    deobfuscator = Deobfuscator.fit(documents)
    with scratch_tables(documents.sparkSession) as store:
        texts = store(
            _sample_training_examples(documents, labels, deobfuscator, max_examples)
        )
        weights = store(_compute_example_weights(texts))
        examples = texts.join(broadcast(weights.drop("toxic")), "example")
        stem_counts = examples.mapInArrow(
            _count_stems_by_label,
            "stem string, toxic double, texts double, uses double",
        )
        sums = [F.sum(name).alias(name) for name in stem_counts.columns[1:]]
        significant_stems = _select_significant_stems(
            store(stem_counts.groupBy("stem").agg(*sums))
        )
        stems = significant_stems["stem"].combine_chunks().cast(pa.string())
        toxic_texts = texts.filter("toxic")
        toxic_counts = toxic_texts.mapInArrow(
            partial(_find_stems, stems=stems), "example long, stem long, uses long"
        ).toArrow()
        hazards, base_hazard = _fit_hazards(
            toxic_counts, significant_stems["uses"].to_numpy(), weights.toArrow()
        )
        stems, hazards = stems.filter(hazards > 0), hazards[hazards > 0]
        benign_contexts, mid_word_confidence = _classify_stem_contexts(examples, stems)
    return ToxicityModel(
        deobfuscator, stems, hazards, base_hazard, benign_contexts, mid_word_confidence
    )


def score_toxicity(documents: DataFrame, model: ToxicityModel) -> DataFrame:
    """Return ``doc_id, score`` for every row, including duplicates and null ids or texts."""
    return documents.select("doc_id", model.score().alias("score"))


def drop_toxic_documents(
    documents: DataFrame, model: ToxicityModel, threshold: float = THRESHOLD
) -> DataFrame:
    """Keep the rows whose text scores below the threshold, preserving all columns."""
    return documents.filter(model.score() < threshold)


def _sample_training_examples(
    documents: DataFrame,
    labels: DataFrame,
    deobfuscator: Deobfuscator,
    max_examples: int,
) -> DataFrame:
    """Return ``example, toxic, text`` for a normalised sample of distinct labelled texts."""
    sampled_labels = (
        labels.select("doc_id", col("toxic").cast("boolean"))
        .dropna()
        .join(documents.select("doc_id"), "doc_id", "left_semi")
        .groupBy("doc_id")
        .agg(F.max("toxic").alias("toxic"))
        .orderBy(xxhash64("doc_id"))
        .limit(max_examples)
    )

    def normalize_batches(batches: Batches) -> Batches:
        for batch in iter_text_batches(batches, RESTORE_BATCH_BYTES):
            yield batch.drop_columns("text").append_column(
                "text", _normalize_texts(batch["text"], deobfuscator)
            )

    return (
        documents.select("doc_id", to_utf8_bytes("text").alias("text"))
        .join(broadcast(sampled_labels), "doc_id")
        .groupBy(xxhash64("text").alias("example"))
        .agg(F.max("toxic").alias("toxic"), any_value("text").alias("text"))
        .mapInArrow(normalize_batches, "example long, toxic boolean, text binary")
    )


def _compute_example_weights(examples: DataFrame) -> DataFrame:
    """Return ``example, toxic, weight``; near-duplicates with the same label have total weight one.

    Labels are weighted separately, because a near-duplicate of a benign text may add just an insult.
    """
    components = find_near_duplicates(
        examples.select(col("example").alias("doc_id"), "text")
    )
    members = examples.select("example", "toxic").join(
        broadcast(components.select(col("doc_id").alias("example"), "component_id")),
        "example",
    )
    weight = ceil(1 / _WEIGHT_STEP / count("*")) * _WEIGHT_STEP
    group_weights = members.groupBy("component_id", "toxic").agg(weight.alias("weight"))
    return members.join(broadcast(group_weights), ["component_id", "toxic"]).drop(
        "component_id"
    )


def _select_significant_stems(stem_counts: DataFrame) -> pa.Table:
    """Select the stems over-represented in toxic texts, using a likelihood-ratio test."""
    toxic_count = col("toxic")
    text_count = col("texts")
    total_toxic, total_texts = stem_counts.agg(
        F.sum(toxic_count), F.sum(text_count)
    ).first()
    base_rate = ((total_toxic or 0) + 0.5) / ((total_texts or 0) + 1)

    def llr_term(observed: Column, expected_rate: float) -> Column:
        return zeroifnull(observed * log(observed / (text_count * expected_rate)))

    llr = llr_term(toxic_count, base_rate) + llr_term(
        text_count - toxic_count, 1 - base_rate
    )
    significant_stems = stem_counts.filter(
        (toxic_count > base_rate * text_count) & (llr >= _MIN_EVIDENCE)
    )
    return significant_stems.select("stem", "uses").toArrow().sort_by("stem")


def _fit_hazards(
    toxic_counts: pa.Table, total_counts: np.ndarray, examples: pa.Table
) -> tuple[np.ndarray, float]:
    """Maximise the penalised likelihood by expectation-maximisation.

    ``toxic_counts`` holds the stem counts of the toxic examples. Non-toxic ones contribute only
    through ``total_counts`` and their weights in ``examples``. A stem that merely co-occurs with
    real insults is explained away by them.

    A first pass with a lasso penalty selects the stems, and a second without it refits the hazards.
    Stems with small hazards are dropped, since they would accumulate in a very long text.
    """
    toxic_counts = toxic_counts.sort_by(
        [("example", "ascending"), ("stem", "ascending")]
    )
    toxic_examples = examples.filter(examples["toxic"]).sort_by("example")
    rows = np.searchsorted(
        toxic_examples["example"].to_numpy(), toxic_counts["example"].to_numpy()
    )
    stem_ids = toxic_counts["stem"].to_numpy()
    counts = toxic_counts["uses"].to_numpy()
    weights = toxic_examples["weight"].to_numpy()
    total_weight = examples["weight"].to_numpy().sum()
    hazards = np.full(len(total_counts), 0.1)
    base_hazard = 0.1
    for exposure in (total_counts + _LASSO, total_counts):
        for _ in range(_FIT_STEPS):
            scaled_weights = -weights / np.expm1(
                -base_hazard
                - np.bincount(rows, hazards[stem_ids] * counts, len(toxic_examples))
            )
            expected_counts = hazards * np.bincount(
                stem_ids, scaled_weights[rows] * counts, len(hazards)
            )
            hazards = (
                2
                * expected_counts
                / (exposure + np.sqrt(exposure**2 + 4 * _RIDGE * expected_counts))
            )
            base_hazard = (base_hazard * scaled_weights.sum() + 0.5) / (
                total_weight + 1
            )
        hazards[hazards < _MIN_HAZARD] = 0
    return hazards, float(base_hazard)


def _classify_stem_contexts(
    examples: DataFrame, stems: pa.StringArray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the benign contexts and, per stem, the probability that other matches are intentional.

    A mid-word context is benign if it occurs in non-toxic examples at least as often as in toxic
    ones. Intentional matches scale with a stem's toxic examples, accidental ones with its benign
    contexts.
    """
    partial_counts = examples.mapInArrow(
        partial(_count_contexts_by_label, stems=stems), "joint long, lean double"
    )
    totals = partial_counts.groupBy("joint").agg(F.sum("lean").alias("lean")).toArrow()
    contexts = totals["joint"].to_numpy()
    net_toxic_weight = totals["lean"].to_numpy()
    benign_contexts = contexts[_is_mid_word(contexts) & (net_toxic_weight <= 0)]
    intentional = _CONCATENATION_PRIOR * np.bincount(
        contexts >> 32, np.maximum(net_toxic_weight, 0), len(stems)
    )
    accidental = 1 + np.bincount(benign_contexts >> 32, minlength=len(stems))
    return benign_contexts, intentional / (intentional + accidental)


def _normalize_texts(texts: pa.Array, deobfuscator: Deobfuscator) -> pa.BinaryArray:
    return pa.array(deobfuscator.restore(texts).only_letters().texts(), pa.binary())


def _tokenize_words(
    normalized_texts: pa.Array,
) -> tuple[np.ndarray, pa.DictionaryArray]:
    """Tokenize texts, returning each word's source row index and the dictionary-encoded words."""
    words, bounds = split_words(normalized_texts.to_pylist())
    rows = np.repeat(np.arange(len(normalized_texts)), np.diff(bounds))
    return rows, words.view(pa.string()).dictionary_encode()


def _extract_stems(
    words: pa.StringArray,
) -> Iterator[tuple[np.ndarray, pa.StringArray]]:
    """For each stem length, yield the indices of the words with such a stem, and their stems."""
    terminated_words = pc.binary_join_element_wise(words, "", " ")
    lengths = np.maximum(pc.utf8_length(terminated_words).to_numpy(), _STEM_LENGTHS[0])
    for length in _STEM_LENGTHS:
        word_ids = np.flatnonzero(lengths >= length)
        yield word_ids, pc.utf8_slice_codeunits(
            terminated_words.take(word_ids), 0, length
        )


def _count_stems(
    rows: np.ndarray, words: pa.Array, word_ids: np.ndarray, stems: pa.Array
) -> _StemCounts:
    """Return the text index, stem id and capped term frequency of each distinct text-stem pair."""
    word_to_stem = np.full(len(words.dictionary), -1, np.int32)
    word_to_stem[word_ids] = stems.to_numpy()
    stem_ids = word_to_stem[words.indices.to_numpy()]
    pairs, counts = np.unique(
        rows[stem_ids >= 0] << 32 | stem_ids[stem_ids >= 0], return_counts=True
    )
    return *np.divmod(pairs, 2**32), np.minimum(counts, _MAX_TERM_FREQUENCY)


def _count_weighted_stems(
    rows: np.ndarray,
    words: pa.Array,
    word_ids: np.ndarray,
    stems: np.ndarray,
    weights: np.ndarray,
) -> _StemCounts:
    """Like :func:`_count_stems`, but with any number of stems per word, each weighted up to one."""
    word_stems, word_stem_ids = np.unique(word_ids << 32 | stems, return_inverse=True)
    weighted_counts = np.bincount(word_stem_ids, weights)
    bounds = np.searchsorted(word_stems >> 32, np.arange(len(words.dictionary) + 1))
    token_ids = words.indices.to_numpy()
    sizes = np.diff(bounds)[token_ids]
    matches = concat_ranges(bounds[token_ids], sizes)
    pairs, pair_ids = np.unique(
        rows.repeat(sizes) << 32 | word_stems[matches] % 2**32, return_inverse=True
    )
    return *np.divmod(pairs, 2**32), np.minimum(
        np.bincount(pair_ids, weighted_counts[matches]), _MAX_TERM_FREQUENCY
    )


def _find_stem_contexts(
    words: pa.StringArray, stems: pa.StringArray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the word index and context of every occurrence of a stem in a word.

    A context packs the stem id into its upper 32 bits and the preceding code point (a space at the
    start of a word) into its lower 32 bits. All positions are matched against a stem trie at once.
    """
    code_points = np.frombuffer(
        " ".join(["", *words.to_pylist(), ""]).encode("utf-32-le"), "<u4"
    )
    max_length = _STEM_LENGTHS[-1]
    stem_chars = (
        np.array(stems.to_pylist(), f"<U{max_length}")
        .view("<u4")
        .reshape(-1, max_length)
    )
    lengths = np.count_nonzero(stem_chars, axis=1)
    positions = np.flatnonzero(code_points != ord(" "))
    nodes = np.zeros_like(positions)
    stem_nodes = np.zeros_like(lengths)
    matches = []
    for depth in range(max_length):
        edges, stem_nodes = np.unique(
            stem_nodes << 32 | stem_chars[:, depth], return_inverse=True
        )
        transitions = nodes << 32 | code_points.take(positions + depth, mode="clip")
        next_nodes = pc.index_in(transitions, pa.array(edges))
        positions = positions[next_nodes.is_valid().to_numpy(zero_copy_only=False)]
        nodes = next_nodes.drop_null().to_numpy().astype(np.int64)
        node_to_stem = np.full(len(edges), -1)
        node_to_stem[stem_nodes[lengths == depth + 1]] = np.flatnonzero(
            lengths == depth + 1
        )
        is_stem = (node_to_stem >= 0)[nodes]
        matches.append([positions[is_stem], node_to_stem[nodes[is_stem]]])
    positions, stem_ids = np.hstack(matches)
    word_ids = np.searchsorted(np.flatnonzero(code_points == ord(" ")), positions) - 1
    return word_ids, stem_ids << 32 | code_points[positions - 1]


def _is_mid_word(contexts: np.ndarray) -> np.ndarray:
    return contexts % 2**32 != ord(" ")


def _count_known_stems(
    normalized_texts: pa.Array, vocabulary: pa.StringArray
) -> Iterator[_StemCounts]:
    rows, words = _tokenize_words(normalized_texts)
    for word_ids, stems in _extract_stems(words.dictionary):
        yield _count_stems(
            rows, words, word_ids, pc.index_in(stems, vocabulary).fill_null(-1)
        )


def _count_stems_by_label(batches: Batches) -> Batches:
    for batch in iter_text_batches(batches):
        is_toxic = batch["toxic"].to_numpy(zero_copy_only=False)
        rows, words = _tokenize_words(batch["text"])
        for word_ids, stems in _extract_stems(words.dictionary):
            encoded_stems = stems.dictionary_encode()
            text_ids, stem_ids, counts = _count_stems(
                rows, words, word_ids, encoded_stems.indices
            )
            weights = batch["weight"].to_numpy()[text_ids]
            yield pa.record_batch(
                {
                    "stem": encoded_stems.dictionary,
                    "toxic": np.bincount(stem_ids, weights * is_toxic[text_ids]).astype(
                        float
                    ),
                    "texts": np.bincount(stem_ids, weights).astype(float),
                    "uses": np.bincount(stem_ids, weights * counts).astype(float),
                }
            )


def _count_contexts_by_label(batches: Batches, stems: pa.StringArray) -> Batches:
    for batch in iter_text_batches(batches):
        signs = np.where(batch["toxic"].to_numpy(zero_copy_only=False), 1, -1)
        rows, words = _tokenize_words(batch["text"])
        word_ids, contexts = _find_stem_contexts(words.dictionary, stems)
        contexts, context_ids = np.unique(contexts, return_inverse=True)
        text_ids, context_ids, _ = _count_weighted_stems(
            rows, words, word_ids, context_ids, np.ones(len(word_ids))
        )
        net_toxic_weight = np.bincount(
            context_ids, (signs * batch["weight"].to_numpy())[text_ids]
        )
        yield pa.record_batch(
            {"joint": contexts, "lean": net_toxic_weight.astype(float)}
        )


def _find_stems(batches: Batches, stems: pa.StringArray) -> Batches:
    for batch in iter_text_batches(batches):
        for rows, stem_ids, counts in _count_known_stems(batch["text"], stems):
            example_ids = batch["example"].take(rows)
            yield pa.record_batch(
                {"example": example_ids, "stem": stem_ids, "uses": counts}
            )
