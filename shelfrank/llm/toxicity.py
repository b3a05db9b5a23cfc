"""Score documents for toxicity with a factorization machine over hashed terms.

Terms are words and word prefixes, which generalize to unseen suffixes. Spark counts them by label and selects the
discriminative ones. The model learns a weight for each term and an interaction for each pair, such as an insult
combined with the mention of a group. Individually uninformative terms are added if, as a pair, they explain the
residuals. The model is fitted on a bounded sample and scores the full text of every document in one scan.
"""

from dataclasses import dataclass
from itertools import combinations_with_replacement

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelfrank.core.matrices import Batches
from shelfrank.core.scratch import materialize, scratch_scope
from shelfrank.llm.batches import (
    as_binary_array,
    hash_values,
    in_small_batches,
    segment_ids,
    slice_text_batches,
)
from shelfrank.llm.factorization import FactorizationMachine, TermSets
from shelfrank.llm.large_rows import iter_rows
from shelfrank.operators.tokens import tokenize_texts

_STEM_LENGTHS = (4, 5, 6)

# Critical value at p = 0.001 for the likelihood-ratio test (G-test) of independence between a term and the label.
_MIN_EVIDENCE = 10.83

# By Hoeffding's bound, a term pair reaches this value by chance with a probability of about 1e-9.
_MIN_PAIR_EVIDENCE = 2 * np.log(1000 * 2**20)

_BATCH_ROWS = 2048
_TILE_TERMS = 1024


@dataclass(frozen=True)
class ToxicityModel:
    """The sorted vocabulary hashes and a factorization machine whose feature indices follow that order."""

    hashes: np.ndarray
    machine: FactorizationMachine


@in_small_batches
def fit_toxicity(
    docs: DataFrame,
    labels: DataFrame,
    max_examples: int = 50_000,
    rank: int = 8,
    seed: int = 42,
) -> ToxicityModel:
    """Fit a model on the documents that ``labels`` marks as ``toxic`` (1) or not (0), using only text features.

    At most ``max_examples`` labelled ids are sampled by id hash, and the model keeps every term that is informative
    alone or in a pair. Rows with a null id or label are ignored, an id with conflicting labels counts as toxic, and a
    duplicated id uses its last text in byte order. With no training examples, every text scores 0.25.
    """
    with scratch_scope(docs.sparkSession):
        sample = materialize(
            labels.where("toxic IS NOT NULL")
            .groupBy("doc_id")
            .agg(F.expr("max(int(toxic) <> 0) AS toxic"))
            .join(docs.select("doc_id").distinct(), "doc_id")
            .orderBy(F.xxhash64(F.lit(seed), "doc_id"), "doc_id")
            .limit(max_examples)
        )
        labelled = docs.select("doc_id", "text").join(F.broadcast(sample), "doc_id")
        examples = materialize(
            labelled.groupBy("doc_id", "toxic").agg(F.max("text").alias("text"))
        )
        informative_terms, marginal_strengths = _select_informative_terms(examples)
        model = _fit(examples, informative_terms, marginal_strengths, rank, seed)
        interaction_terms, interaction_strengths = _select_interaction_terms(
            examples, model
        )
        hashes = np.union1d(informative_terms, interaction_terms)
        strengths = np.zeros(len(hashes))
        interaction_indices = np.searchsorted(hashes, interaction_terms)
        strengths[np.searchsorted(hashes, informative_terms)] = marginal_strengths
        if (interaction_strengths > strengths[interaction_indices]).any():
            strengths[interaction_indices] = np.maximum(
                strengths[interaction_indices], interaction_strengths
            )
            model = _fit(examples, hashes, strengths, rank, seed)
    return model


def score_toxicity(docs: DataFrame, model: ToxicityModel) -> DataFrame:
    """Add ``score`` (0 to 1) and ``predicted`` (1 if the score is at least 0.5) without a shuffle.

    The score depends only on the full text, so identical texts score the same. Null or empty text scores like text with
    no known terms. All rows are kept, including duplicates, and existing columns with these names are replaced.
    """

    @F.arrow_udf("double")
    def score(texts: pa.Array) -> pa.Array:
        slices = slice_text_batches([pa.record_batch({"text": texts})])
        scores = [
            model.machine.probabilities(
                _extract_term_sets(batch["text"], model.hashes)[1]
            )
            for batch in slices
        ]
        return pa.array(np.concatenate([np.empty(0), *scores]))

    return docs.withColumn("score", score("text")).withColumn(
        "predicted", (F.col("score") >= 0.5).cast("int")
    )


def drop_toxic(docs: DataFrame, model: ToxicityModel) -> DataFrame:
    """Filter out rows predicted to be toxic, leaving all columns unchanged."""
    return (
        score_toxicity(docs.select(F.struct("*").alias("row"), "text"), model)
        .where("predicted = 0")
        .select("row.*")
    )


def _select_informative_terms(examples: DataFrame) -> tuple[np.ndarray, np.ndarray]:
    """Return the sorted hashes of the terms significantly associated with the label, and their strengths."""

    def count_terms(batches: Batches) -> Batches:
        for batch in slice_text_batches(batches):
            hashes, sets = _extract_term_sets(batch["text"])
            is_toxic = np.repeat(
                batch["toxic"].to_numpy(zero_copy_only=False), sets.counts
            )
            toxic, clean = (
                np.bincount(sets.terms[mask], minlength=len(hashes))
                for mask in (is_toxic, ~is_toxic)
            )
            yield pa.record_batch({"term": hashes, "toxic": toxic, "clean": clean})

    agg_exprs = [F.sum(label).alias(label) for label in ("toxic", "clean")]
    raw_counts = (
        examples.mapInArrow(count_terms, "term bigint, toxic bigint, clean bigint")
        .groupBy("term")
        .agg(*agg_exprs)
    )
    counts = materialize(raw_counts.where("toxic + clean > 1"))
    totals = counts.agg(*agg_exprs).first()
    if not (totals.toxic and totals.clean):
        return np.empty(0, np.int64), np.empty(0)

    # Normalize by term totals, not document counts, or every common word would correlate with the longer-text label.
    n_docs = F.col("toxic") + F.col("clean")
    n_terms = totals.toxic + totals.clean
    g_statistic = 2 * sum(
        F.coalesce(
            F.col(label) * F.log(F.col(label) / n_docs * n_terms / totals[label]),
            F.lit(0.0),
        )
        for label in ("toxic", "clean")
    )
    scored_terms = counts.select(
        "term", g_statistic.alias("evidence"), n_docs.alias("n_docs")
    )
    significant_terms = scored_terms.where(F.col("evidence") >= _MIN_EVIDENCE)
    term_hashes, *term_stats = (
        column.to_numpy()
        for column in significant_terms.toArrow().sort_by("term").columns
    )
    return term_hashes, _term_strength(*term_stats)


def _term_strength(evidence: np.ndarray, n_docs: np.ndarray) -> np.ndarray:
    """Return a strength below 1 that increases with both the total and the per-document evidence."""
    return (
        np.tanh(np.sqrt(evidence / n_docs)) * evidence / (evidence + 4 * _MIN_EVIDENCE)
    )


def _fit(
    examples: DataFrame, hashes: np.ndarray, strengths: np.ndarray, rank: int, seed: int
) -> ToxicityModel:
    return ToxicityModel(
        hashes,
        FactorizationMachine.fit(*_encode(examples, hashes), strengths, rank, seed),
    )


def _encode(examples: DataFrame, hashes: np.ndarray) -> tuple[TermSets, np.ndarray]:
    """Collect term sets and labels in id order, using one bit per entry of ``hashes`` regardless of text length."""
    n_bytes = len(hashes) // 8 + 1

    def encode_batches(batches: Batches) -> Batches:
        for batch in _slice_examples(batches):
            bitmaps = as_binary_array(
                _build_term_bitmaps(batch["text"], hashes, n_bytes).ravel(),
                np.arange(len(batch) + 1) * n_bytes,
            )
            yield batch.select(["doc_id", "toxic"]).append_column("bitmap", bitmaps)

    df = examples.withColumn("doc_id", F.col("doc_id").cast("long"))
    table = (
        df.mapInArrow(encode_batches, "doc_id bigint, toxic boolean, bitmap binary")
        .toArrow()
        .sort_by("doc_id")
    )
    bitmaps = np.frombuffer(b"".join(table["bitmap"].to_pylist()), np.uint8).reshape(
        -1, n_bytes
    )
    blocks = np.array_split(bitmaps, len(bitmaps) // _BATCH_ROWS + 1)
    parts = [TermSets.of_matrix(np.unpackbits(block, axis=1)) for block in blocks]
    return TermSets(*map(np.concatenate, zip(*parts))), table["toxic"].to_numpy()


def _find_interaction_candidates(
    examples: DataFrame, model: ToxicityModel
) -> np.ndarray:
    """Return the sorted hashes of all terms that could be part of a significant interaction.

    By the Cauchy-Schwarz inequality, a pair's evidence is at most four times the sum of squared residuals of one sign
    over the examples containing either term. A pruned term therefore cannot belong to a significant pair.
    """

    def sum_squared_residuals(batches: Batches) -> Batches:
        for batch in slice_text_batches(batches):
            hashes, sets = _extract_term_sets(batch["text"])
            residuals = np.repeat(_compute_residuals(batch, model), sets.counts)
            under, over = (
                np.bincount(sets.terms, r.clip(0) ** 2, len(hashes))
                for r in (residuals, -residuals)
            )
            yield pa.record_batch(
                {
                    "term": hashes,
                    "under": under.astype(float),
                    "over": over.astype(float),
                }
            )

    by_term = examples.mapInArrow(
        sum_squared_residuals, "term bigint, under double, over double"
    ).groupBy("term")
    upper_bounds = by_term.agg(
        (4 * F.greatest(F.sum("under"), F.sum("over"))).alias("most")
    )
    return np.sort(
        upper_bounds.where(F.col("most") >= _MIN_PAIR_EVIDENCE)
        .toArrow()["term"]
        .to_numpy()
    )


def _select_interaction_terms(
    examples: DataFrame, model: ToxicityModel
) -> tuple[np.ndarray, np.ndarray]:
    """Return the terms in pairs with biased residuals, and each term's maximum strength. Tasks score pairs in tiles."""
    hashes = _find_interaction_candidates(examples, model)
    if not len(hashes):
        return hashes, np.empty(0)
    n_blocks = -(-len(hashes) // _TILE_TERMS)

    def emit_tiles(batches: Batches) -> Batches:
        for batch in _slice_examples(batches):
            blocks = np.hsplit(
                _build_term_bitmaps(batch["text"], hashes, n_blocks * _TILE_TERMS // 8),
                n_blocks,
            )
            residuals = _compute_residuals(batch, model).astype(np.float32).tobytes()
            for low, high in combinations_with_replacement(range(n_blocks), 2):
                bitmaps = blocks[low].tobytes() + blocks[high].tobytes()
                yield pa.record_batch(
                    {
                        "low": [low],
                        "high": [high],
                        "bitmaps": [bitmaps],
                        "missed": [residuals],
                    }
                )

    def score_tile(key: tuple[pa.Scalar, ...], batches: Batches) -> Batches:
        n_docs, residual_sums = np.zeros((2, _TILE_TERMS, _TILE_TERMS))
        for row in iter_rows(batches):
            has_term = np.unpackbits(
                np.frombuffer(row["bitmaps"].as_buffer(), np.uint8)
            )
            left, right = has_term.reshape(2, -1, _TILE_TERMS).astype(np.float32)
            n_docs += left.T @ right
            residual_sums += (
                left.T * np.frombuffer(row["missed"].as_buffer(), np.float32)
            ) @ right
        n_docs = np.maximum(n_docs, 1)
        evidence = 4 * residual_sums**2 / n_docs
        strengths = np.where(
            evidence >= _MIN_PAIR_EVIDENCE, _term_strength(evidence, n_docs), 0
        )
        for block, maxima in zip(key, (strengths.max(axis=1), strengths.max(axis=0))):
            indices = np.flatnonzero(maxima)
            yield pa.record_batch(
                {
                    "term": hashes[block.as_py() * _TILE_TERMS + indices],
                    "strength": maxima[indices],
                }
            )

    tiles = examples.mapInArrow(
        emit_tiles, "low bigint, high bigint, bitmaps binary, missed binary"
    ).groupBy("low", "high")
    max_strengths = (
        tiles.applyInArrow(score_tile, "term bigint, strength double")
        .groupBy("term")
        .max("strength")
        .toArrow()
    )
    return max_strengths[0].to_numpy(), max_strengths[1].to_numpy()


def _compute_residuals(examples: pa.RecordBatch, model: ToxicityModel) -> np.ndarray:
    scores = model.machine.probabilities(
        _extract_term_sets(examples["text"], model.hashes)[1]
    )
    return examples["toxic"].to_numpy(zero_copy_only=False) - scores


def _slice_examples(batches: Batches) -> Batches:
    for batch in slice_text_batches(batches):
        yield from (
            batch.slice(start, _BATCH_ROWS)
            for start in range(0, len(batch), _BATCH_ROWS)
        )


def _build_term_bitmaps(
    texts: pa.Array, hashes: np.ndarray, n_bytes: int
) -> np.ndarray:
    """Build a bitmap of ``n_bytes`` bytes per text, marking which of ``hashes`` it contains."""
    sets = _extract_term_sets(texts, hashes)[1]
    has_term = np.zeros((len(texts), 8 * n_bytes), bool)
    has_term[segment_ids(sets.counts), sets.terms] = True
    return np.packbits(has_term, axis=1)


def _extract_term_sets(
    texts: pa.Array, vocab_hashes: np.ndarray | None = None
) -> tuple[np.ndarray, TermSets]:
    """Extract each text's distinct terms as indices into the sorted ``vocab_hashes`` (default: all observed terms)."""
    words = tokenize_texts(texts)
    forms = [
        words.vocabulary,
        *(
            [f"{word[:length]}-" for word in words.vocabulary]
            for length in _STEM_LENGTHS
        ),
    ]
    hashes = [hash_values(map(str.encode, form)).view(np.int64) for form in forms]
    vocab_hashes = np.unique(hashes) if vocab_hashes is None else vocab_hashes
    packed_keys = []
    for form_hashes in hashes:
        terms = (
            pc.index_in(form_hashes, pa.array(vocab_hashes))
            .fill_null(-1)
            .to_numpy()[words.ids]
        )
        packed_keys.append((words.rows[terms >= 0] << 32) | terms[terms >= 0])
    packed_keys = np.sort(np.concatenate(packed_keys))
    packed_keys = packed_keys[np.diff(packed_keys, prepend=-1) > 0]
    return vocab_hashes, TermSets(
        packed_keys.astype(np.int32),
        np.bincount(packed_keys >> 32, minlength=len(texts)),
    )
