"""Score documents with a byte-level context-mixing model and a unigram baseline.

A text is normalized to its lowercased words and an end marker, each followed by a space. The baseline computes one score
per distinct token. The model predicts each byte from the previous seven, across word boundaries.
"""

import math

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelfrank.core.matrices import Batches
from shelfrank.core.scratch import frees_scratch, frees_shuffles, materialize
from shelfrank.llm.batches import (
    Tokens,
    bounds,
    in_small_batches,
    segment_ids,
    get_bytes_and_offsets,
    slice_text_batches,
    tokenize,
)
from shelfrank.llm.columns import materialize_with_row_ids
from shelfrank.llm.context_shards import RUN_BYTES, SHARD_BYTES, price_passages
from shelfrank.llm.large_rows import LARGE_ROW_OPTIONS

BASE_SMOOTHING = 0.1

# Scores of the most frequent tokens are broadcast up to this size. All other tokens are scored with a join.
BROADCAST_BYTES = 2**24

# Words never contain whitespace, so it is safe to use for the end marker and to pad the context before a text.
_END_MARKER = b"\n"
_START_PADDING = b"\t\t\t\t\t\n "
_CONTEXT_BYTES = len(_START_PADDING)

# Longer texts are scored in passages, each starting with the last bytes of the previous passage as context.
_PASSAGE_BYTES = 2**18

_SCORE_COLUMNS = ("n_known", "base_score")
_TEXT_WRITE_OPTIONS = LARGE_ROW_OPTIONS | {
    "compression": "zstd",
    "parquet.compression.codec.zstd.level": "1",
}


@in_small_batches
@frees_shuffles
@frees_scratch
def score_documents(
    docs: DataFrame,
    broadcast_bytes: int = BROADCAST_BYTES,
    shard_bytes: int = SHARD_BYTES,
) -> DataFrame:
    """Score each full ``text``, training on all rows where ``held_out`` is false.

    Returns one row per document: ``doc_id``, ``held_out``, ``n_tokens`` (words plus the end marker), ``n_known`` (tokens
    seen in training), ``train_tokens``, ``base_score`` and ``score`` (baseline and model log10 probabilities), and
    the model's ``bits_per_byte``. The model has about one shard per ``shard_bytes`` distinct (context, byte) pairs.

    A null or blank text is just the end marker. A null ``held_out`` is treated as true, and a null id stays null.
    Duplicate rows are each trained on and scored, and identical texts get equal scores. Without training rows, the
    baseline is 0 and every byte costs eight bits. Other columns are ignored, and empty input gives empty output.
    """
    texts = docs.selectExpr(
        "bigint(doc_id) AS doc_id", "coalesce(held_out, true) AS held_out", "text"
    )
    grouped_counts = texts.mapInArrow(
        _count_tokens, "token binary, n_all bigint, n_train bigint"
    ).groupBy("token")
    token_counts = materialize(
        grouped_counts.agg(
            F.sum("n_all").alias("n_all"), F.sum("n_train").alias("n_train")
        )
    )
    is_known = F.col("n_train") > 0
    n_tokens, vocab_size = (
        total or 0
        for total in token_counts.agg(F.sum("n_train"), F.count_if(is_known)).first()
    )

    base_score = F.log10(
        (F.col("n_train") + BASE_SMOOTHING)
        / (n_tokens + BASE_SMOOTHING * (vocab_size + 1))
    )
    token_scores = token_counts.select(
        "token",
        "n_all",
        is_known.cast("double").alias("n_known"),
        base_score.alias("base_score"),
    )
    partial_scores = _add_common_token_scores(texts, token_scores, broadcast_bytes)
    bits = (
        price_passages(_split_passages(partial_scores), _extract_windows, shard_bytes)
        .groupBy("serial")
        .agg(F.sum("bits").alias("bits"))
    )
    scored = _add_rare_token_scores(partial_scores, token_scores).join(bits, "serial")
    return scored.select(
        "doc_id",
        "held_out",
        "n_tokens",
        F.col("n_known").cast("long"),
        F.lit(n_tokens).cast("long").alias("train_tokens"),
        "base_score",
        (F.col("bits") * -math.log10(2)).alias("score"),
        (F.col("bits") / F.col("n_bytes")).alias("bits_per_byte"),
    )


def _split_tokens(texts: pa.Array) -> Tokens:
    """Tokenize each text into words and append the end marker."""
    vocab, ids, counts = tokenize(texts)
    extended_vocab = pa.concat_arrays([vocab, pa.array([_END_MARKER])])
    return Tokens(
        extended_vocab, np.insert(ids, np.cumsum(counts), len(vocab)), counts + 1
    )


def _split_passages(texts: DataFrame) -> DataFrame:
    """Split materialized texts into passages. A text longer than ``RUN_BYTES`` spans multiple parts of its run."""
    starts_expr = f"sequence(1L, n_bytes, {_PASSAGE_BYTES}L)"
    passages_expr = f"transform({starts_expr}, start -> substring(spelled, int(start), {_CONTEXT_BYTES + _PASSAGE_BYTES}))"
    passages = texts.selectExpr(
        "serial", "held_out", "run", f"posexplode({passages_expr}) AS (place, passage)"
    )
    part_expr = f"place * {_PASSAGE_BYTES}L div {RUN_BYTES} AS part"
    return passages.selectExpr(
        "serial", "bigint(NOT held_out) AS n_train", "run", part_expr, "passage"
    )


def _extract_windows(passages: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the sliding window and passage index for each byte after a passage's leading context."""
    data, offsets = get_bytes_and_offsets(passages)
    passage_indices = segment_ids(np.diff(offsets) - _CONTEXT_BYTES)
    all_windows = np.ndarray(len(data) - _CONTEXT_BYTES, ">u8", data, strides=1)
    cross_boundary_indices = offsets[1:-1, None] - np.arange(1, _CONTEXT_BYTES + 1)
    return (
        np.delete(all_windows.astype(np.uint64), cross_boundary_indices.ravel()),
        passage_indices,
    )


def _count_tokens(batches: Batches) -> Batches:
    for batch in slice_text_batches(batches):
        vocab, ids, n_tokens = _split_tokens(batch["text"])
        is_held_out = np.repeat(
            batch["held_out"].to_numpy(zero_copy_only=False), n_tokens
        )
        n_all, n_held_out = (
            np.bincount(token_ids, minlength=len(vocab))
            for token_ids in (ids, ids[is_held_out])
        )
        yield pa.record_batch(
            {"token": vocab, "n_all": n_all, "n_train": n_all - n_held_out}
        )


def _add_common_token_scores(
    texts: DataFrame, token_scores: DataFrame, broadcast_bytes: int
) -> DataFrame:
    """Materialize each normalized text with the summed scores of its common tokens and a list of its rare tokens."""
    broadcast_scores = texts.sparkSession.sparkContext.broadcast(
        _collect_common_token_scores(token_scores, broadcast_bytes)
    )

    def score_common_tokens(batches: Batches) -> Batches:
        byte_offset = 0
        for batch in slice_text_batches(batches):
            vocab, ids, n_tokens = _split_tokens(batch["text"])
            score_indices = _find_token_indices(vocab, broadcast_scores.value["token"])
            starts = bounds(n_tokens)
            columns = {
                "doc_id": batch["doc_id"],
                "held_out": batch["held_out"],
                "n_tokens": n_tokens,
            }
            joined = pc.binary_join(
                pa.ListArray.from_arrays(starts, vocab.take(ids)), b" "
            )
            normalized = pc.binary_join_element_wise(_START_PADDING, joined, b" ", b"")
            columns["n_bytes"] = (
                pc.binary_length(normalized).to_numpy().astype(np.int64)
                - _CONTEXT_BYTES
            )
            offsets = byte_offset + bounds(columns["n_bytes"])
            columns["n_before"], columns["spelled"], byte_offset = (
                offsets[:-1],
                normalized,
                offsets[-1],
            )
            for name in _SCORE_COLUMNS:
                vocab_scores = (
                    broadcast_scores.value[name]
                    .take(score_indices)
                    .fill_null(0)
                    .to_numpy()
                )
                columns[name] = np.add.reduceat(vocab_scores[ids], starts[:-1])
            rare_positions = np.flatnonzero(
                score_indices.is_null().to_numpy(zero_copy_only=False)[ids]
            )
            columns["rare"] = pa.ListArray.from_arrays(
                np.searchsorted(rare_positions, starts), vocab.take(ids[rare_positions])
            )
            yield pa.record_batch(columns)

    base_schema = "doc_id bigint, held_out boolean, n_tokens bigint, n_bytes bigint, n_before bigint, spelled binary"
    schema = ", ".join(
        [
            base_schema,
            *(f"{name} double" for name in _SCORE_COLUMNS),
            "rare array<binary>",
        ]
    )
    run_id = F.expr(
        f"shiftleft(bigint(spark_partition_id()), 24) + n_before div {RUN_BYTES}"
    )
    partial_scores = materialize_with_row_ids(
        texts.mapInArrow(score_common_tokens, schema).withColumn("run", run_id),
        **_TEXT_WRITE_OPTIONS,
    )
    broadcast_scores.destroy()
    return partial_scores


def _find_token_indices(tokens: pa.Array, vocab: pa.ChunkedArray) -> pa.Array:
    """Return each distinct token's index in ``vocab``, or null. Hashing the small side keeps the hash table in cache."""
    matches = pc.index_in(vocab, tokens).fill_null(-1).to_numpy()
    indices = np.full(len(tokens), -1)
    indices[matches[matches >= 0]] = np.flatnonzero(matches >= 0)
    return pa.array(indices, mask=indices < 0)


def _add_rare_token_scores(
    partial_scores: DataFrame, token_scores: DataFrame
) -> DataFrame:
    """Add the scores of each text's ``rare`` tokens. Common tokens never reach this join, so it has no hot keys."""
    rare_scores = (
        partial_scores.select("serial", F.explode("rare").alias("token"))
        .join(token_scores, "token")
        .groupBy("serial")
        .agg(*[F.sum(name).alias(f"more_{name}") for name in _SCORE_COLUMNS])
    )
    totals = {
        name: F.col(name) + F.coalesce(f"more_{name}", F.lit(0.0))
        for name in _SCORE_COLUMNS
    }
    return partial_scores.join(rare_scores, "serial", "left").withColumns(totals)


def _collect_common_token_scores(token_scores: DataFrame, max_bytes: int) -> pa.Table:
    """Collect the scores of the most frequent tokens that fit in ``max_bytes``."""
    frequency_bucket = F.floor(F.log2("n_all") * 4).alias("level")
    bucket_sizes = (
        token_scores.groupBy(frequency_bucket)
        .agg(F.sum(F.length("token") + 8 * len(_SCORE_COLUMNS)))
        .collect()
    )
    min_bucket = math.inf
    for bucket, n_bytes in sorted(bucket_sizes, reverse=True):
        max_bytes -= n_bytes
        if max_bytes < 0:
            break
        min_bucket = bucket
    return (
        token_scores.where(frequency_bucket >= min_bucket)
        .select("token", *_SCORE_COLUMNS)
        .toArrow()
        .combine_chunks()
    )
