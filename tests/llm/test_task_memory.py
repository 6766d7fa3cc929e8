"""The memory that a task takes, and leaves behind. The masked words are made up for the tests."""

import mmap
import random
import tracemalloc
from pathlib import Path

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from hearthwatch.llm import bpe
from hearthwatch.llm.batches import iter_text_batches
from hearthwatch.llm.deobfuscation import Deobfuscator
from hearthwatch.llm.toxicity import ToxicityModel
from tests.llm.corpus import documents, random_text

MEGABYTE = 2**20


@pytest.fixture(scope="module")
def texts():
    rng = random.Random(1)
    return [
        f"{random_text(rng, 100)} *** {rng.choice(['idiot', '1d*ot', 'kalo'])}"
        for _ in range(3000)
    ]


@pytest.fixture(scope="module")
def tokenizer():
    return bpe.Tokenizer({bytes([byte]): byte for byte in range(256)} | {b"ka": 256})


def measure_peak_memory(results):
    """Consume a lazy iterator and return its items and the peak Python and NumPy memory in MiB."""
    tracemalloc.start()
    try:
        return list(results), tracemalloc.get_traced_memory()[1] / MEGABYTE
    finally:
        tracemalloc.stop()


def get_rss_megabytes():
    return (
        int(Path("/proc/self/statm").read_text().split()[1]) * mmap.PAGESIZE / MEGABYTE
    )


def test_scores_large_batch_with_bounded_memory(spark, monkeypatch, texts):
    deobfuscator = Deobfuscator.fit(documents(spark, enumerate(["kalo idiot "] * 50)))
    empty_array = np.empty(0, np.int64)
    model = ToxicityModel(
        deobfuscator, pa.array(["idiot"]), np.ones(1), 0.01, empty_array, np.ones(1)
    )
    monkeypatch.setattr(F, "arrow_udf", lambda _type: lambda func: lambda _column: func)
    scores, peak_mib = measure_peak_memory(
        model.score()(iter([pa.array(texts, pa.binary())]))
    )
    assert list(np.concatenate(scores) >= 0.5) == [
        not text.endswith("kalo") for text in texts
    ]
    assert peak_mib < 24


def test_encodes_large_batch_with_bounded_memory(tokenizer, texts):
    input_batch = pa.record_batch({"text": pa.array(texts, pa.binary())})
    encoded, peak_mib = measure_peak_memory(
        bpe._encode_batches(iter([input_batch]), tokenizer)
    )
    assert (
        pa.concat_arrays([tokenizer.decode(batch["ids"]) for batch in encoded])
        == input_batch["text"]
    )
    assert peak_mib < 24


def test_encoder_cache_eviction_does_not_change_ids(monkeypatch, tokenizer, texts):
    sample = pa.array(texts[:50], pa.binary())
    expected = tokenizer.encoder()(sample)
    monkeypatch.setattr(bpe, "_REMEMBERED_PRE_TOKENS", 7)
    small_cache_encoder = tokenizer.encoder()
    assert [small_cache_encoder(sample), small_cache_encoder(sample)] == [
        expected,
        expected,
    ]


def test_memory_freed_by_previous_task_is_released_to_os():
    arrays = [np.ones(4096) for _ in range(4096)]
    arrays = arrays[::64]
    rss_before = get_rss_megabytes()
    next(iter_text_batches(iter([pa.record_batch({"text": [b"kalo"]})])))
    assert rss_before - get_rss_megabytes() > 64
