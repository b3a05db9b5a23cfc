import math
import random
import time
import zlib
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

from shelfrank.core.folders import TemporaryFolder
from shelfrank.llm import context_mixing, context_shards, lm_scoring
from shelfrank.llm.batches import build_hash_lookup, splitmix64_mix
from shelfrank.llm.columns import is_held_out
from shelfrank.llm.lm_scoring import score_documents
from shelfrank.session import overridden
from tests.llm.corpus import (
    EDGE_CASE_DOCUMENTS,
    documents,
    generate_text,
    with_conflicting_columns,
    words,
)

CORPUS = [(100 + index, generate_text(100 + index, 50) + ".") for index in range(200)]


def held_out(doc_id):
    return doc_id is None or zlib.crc32(str(doc_id).encode()) % 10 == 0


def extract_context_windows(text):
    """Return each byte of the normalized text, in order, packed into a uint64 with its seven preceding bytes."""
    padded_bytes = b"\n ".rjust(7, b"\t") + b"".join(
        token + b" " for token in [*words(text), b"\n"]
    )
    return np.array(
        [
            int.from_bytes(padded_bytes[start : start + 8])
            for start in range(len(padded_bytes) - 7)
        ],
        np.uint64,
    )


def estimate_distinct_windows(texts):
    """Estimate the number of distinct windows by sampling the hash space."""
    hashes = splitmix64_mix(
        np.unique(np.concatenate([extract_context_windows(text) for text in texts]))
    )
    return (
        int((hashes % context_shards.SAMPLING_FACTOR == 0).sum())
        * context_shards.SAMPLING_FACTOR
    )


def fit_reference_model(texts, n_shards=1):
    """Return predictors fitted on all windows and the average of the mixers trained on each shard."""
    windows, counts = np.unique(
        np.concatenate([extract_context_windows(text) for text in texts]),
        return_counts=True,
    )
    bit_counts = np.zeros(context_mixing.N_COUNTERS, np.int64)
    context_mixing.update_bit_counts(bit_counts, windows, counts)
    predictors = context_mixing.Predictors.of(
        bit_counts.astype(np.float32), windows, counts
    )
    shard_masks = (
        context_mixing.assign_shards(windows, n_shards) == np.arange(n_shards)[:, None]
    )
    mixers = [
        context_mixing.train_mixer(predictors, windows[mask], counts[mask]).as_vector()
        for mask in shard_masks
    ]
    return predictors, context_mixing.Mixer.from_vector(
        np.mean(mixers, axis=0, dtype=float)
    )


@pytest.mark.parametrize(
    ("broadcast_bytes", "shard_bytes", "partitions"),
    [(0, 2**20, 1), (3000, 2**14, 5), (2**24, 2**20, 3)],
)
def test_scores_match_reference_model(
    spark, monkeypatch, broadcast_bytes, shard_bytes, partitions
):
    monkeypatch.setattr(context_shards, "_REQUEST_BYTES_PER_TASK", shard_bytes // 8)
    rows = EDGE_CASE_DOCUMENTS + CORPUS
    training_texts = [row[1] for row in rows if not held_out(row[0])]
    unigram_counts = Counter(
        token for text in training_texts for token in [*words(text), None]
    )
    smoothed_total = unigram_counts.total() + 0.1 * (len(unigram_counts) + 1)
    model = fit_reference_model(
        training_texts,
        estimate_distinct_windows(row[1] for row in rows) // shard_bytes + 1,
    )
    expected = {}
    for doc_id, text, *_ in rows:
        token_counts = [unigram_counts[token] for token in [*words(text), None]]
        bits = context_mixing.code_lengths(*model, extract_context_windows(text))
        unigram_score = sum(
            math.log10((count + 0.1) / smoothed_total) for count in token_counts
        )
        doc_stats = (
            held_out(doc_id),
            len(token_counts),
            np.count_nonzero(token_counts),
            unigram_counts.total(),
        )
        expected[doc_id, len(token_counts)] = (
            *doc_stats,
            unigram_score,
            -bits.sum() * math.log10(2),
            bits.mean(),
        )

    docs = with_conflicting_columns(documents(spark, rows, partitions)).withColumn(
        "held_out", is_held_out(10)
    )
    scored_rows = score_documents(docs, broadcast_bytes, shard_bytes).collect()
    assert len(scored_rows) == len(rows)
    for row in scored_rows:
        assert row[1:] == pytest.approx(expected[row.doc_id, row.n_tokens], rel=1e-6)


def test_scores_use_context_across_word_boundaries(spark):
    # Synthetic words that differ only at the third byte from the separating space.
    rows = [*enumerate(["axx yyc", "bxx yyd"] * 50), (-1, "axx yyc"), (-2, "axx yyd")]
    docs = documents(spark, rows).withColumn("held_out", F.col("doc_id") < 0)
    scores = dict(score_documents(docs).select("doc_id", "score").collect())
    assert scores[-1] > scores[-2] + 1


def test_probabilities_sum_to_one_and_trained_mixer_generalizes():
    predictors, mixer = fit_reference_model(text for _, text in CORPUS)
    for context in (b"\t\t\t\t ba", b"unseen!"):
        windows = np.array(
            [int.from_bytes(context + bytes([byte])) for byte in range(256)], np.uint64
        )
        assert (
            2 ** -context_mixing.code_lengths(predictors, mixer, windows)
        ).sum() == pytest.approx(1, abs=1e-4)

    def bits_per_byte(text, weights):
        return context_mixing.code_lengths(
            predictors, weights, extract_context_windows(text)
        ).mean()

    unseen_text = generate_text(1, 2000)
    # Shuffle the characters as a negative control.
    shuffled_text = "".join(random.Random(0).sample(unseen_text, len(unseen_text)))
    assert bits_per_byte(unseen_text, mixer) < bits_per_byte(
        unseen_text, context_mixing.Mixer.untrained()
    )
    assert (
        bits_per_byte(unseen_text, mixer) < 2 < 5 < bits_per_byte(shuffled_text, mixer)
    )


def test_long_context_counts_are_exact_at_high_cardinality():
    # Use random bytes so that most contexts are unique and a few are followed by many different bytes.
    windows = np.random.default_rng(0).integers(0, 2**64, 500_000, np.uint64)
    windows[::2] &= np.uint64(0x01010101010101FF)
    predictors = context_mixing.Predictors.of(
        np.zeros(context_mixing.N_COUNTERS), windows, np.ones(len(windows))
    )
    bit_counts = predictors.seen(windows[:10])
    for predictor_index, order in enumerate(
        context_mixing.LONG_CONTEXTS, len(context_mixing.SHORT_CONTEXTS)
    ):
        ngrams = windows & (256 ** (order + 1) - 1)
        for window_index, bit in np.ndindex(10, 8):
            next_bits = (
                ngrams[ngrams >> (8 - bit) == ngrams[window_index] >> (8 - bit)]
                >> (7 - bit)
            ) & 1
            assert bit_counts[:, predictor_index, window_index, bit].tolist() == [
                (next_bits == 0).sum(),
                (next_bits == 1).sum(),
            ]


def test_scores_are_independent_of_arrow_batch_size(spark):
    docs = documents(spark, [(1, "a b abc"), (2, "abd a"), (3, None)]).withColumn(
        "held_out", F.col("doc_id") == 2
    )
    with overridden(spark, {"spark.sql.execution.arrow.maxRecordsPerBatch": 1}):
        unbatched_scores = dict(
            score_documents(docs).select("doc_id", "score").collect()
        )
    assert unbatched_scores == pytest.approx(
        dict(score_documents(docs).select("doc_id", "score").collect())
    )


def test_scores_match_reference_with_multiple_passes_and_chunked_texts(
    spark, monkeypatch
):
    monkeypatch.setattr(lm_scoring, "_PASSAGE_BYTES", 100)
    monkeypatch.setattr(lm_scoring, "RUN_BYTES", 1000)
    monkeypatch.setattr(context_shards, "_WAVE_BYTES", 1)
    monkeypatch.setattr(context_shards, "_MAX_WAVES", 3)
    rows = [*CORPUS[:20], (1, generate_text(1, 900)), (2, None), *CORPUS[20:40]]
    n_shards = estimate_distinct_windows(text for _, text in rows) // 2**13 + 1
    model = fit_reference_model(
        [text for doc_id, text in rows if not held_out(doc_id)], n_shards
    )
    expected = {
        doc_id: context_mixing.code_lengths(
            *model, extract_context_windows(text)
        ).mean()
        for doc_id, text in rows
    }
    scored_df = score_documents(
        documents(spark, rows, 2).withColumn("held_out", is_held_out(10)),
        shard_bytes=2**13,
    )
    assert dict(scored_df.select("doc_id", "bits_per_byte").collect()) == pytest.approx(
        expected, rel=1e-6
    )


def test_scoring_uses_bounded_scratch_space_and_cleans_up_shuffle_files(
    spark, monkeypatch
):
    def list_shuffle_files():
        files = (
            spark.sparkContext._jsc.sc()
            .env()
            .blockManager()
            .diskBlockManager()
            .getAllFiles()
        )
        return {
            path for path in files.mkString("\n").splitlines() if "/shuffle_" in path
        }

    scratch_sizes = []
    original_remove = TemporaryFolder.remove
    existing_files = list_shuffle_files()
    monkeypatch.setattr(
        TemporaryFolder,
        "remove",
        lambda folder: (scratch_sizes.append(folder.size()), original_remove(folder)),
    )
    rows = [(doc_id, generate_text(doc_id, 1000)) for doc_id in range(100)]
    scored_df = score_documents(
        documents(spark, rows, 2).withColumn("held_out", is_held_out(10))
    )
    assert len(scored_df.collect()) == len(rows)
    assert 0 < sum(scratch_sizes) < 2.5 * sum(len(text) for _, text in rows)
    deadline = time.monotonic() + 10
    while list_shuffle_files() - existing_files and time.monotonic() < deadline:
        time.sleep(0.1)
    assert not list_shuffle_files() - existing_files


def test_hash_lookup_handles_collisions():
    keys = np.random.default_rng(0).integers(0, 2**64, 50_000, np.uint64)
    keys[0], values = 0, np.arange(len(keys), dtype=np.float32)
    assert (
        build_hash_lookup(np.tile(keys, 2), np.tile(values, 2))(keys[::-1])
        == values[::-1]
    ).all()


def test_empty_training_set_yields_eight_bits_per_byte(spark):
    (row,) = score_documents(
        documents(spark, [(1, "Ab  c")]).withColumn("held_out", F.lit(None))
    ).collect()
    assert tuple(row) == pytest.approx(
        (1, True, 3, 0, 0, 0.0, -7 * math.log10(256), 8.0)
    )
