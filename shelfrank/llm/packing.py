"""Pack documents into training sequences using best-fit bin packing on a histogram of lengths.

Pieces of equal length are interchangeable, so best-fit decreasing only needs the count for each length. The plan's size
then depends only on the sequence length, and each piece is assigned a slot by its rank among pieces of that length.
"""

import math
import os
from collections.abc import Mapping
from pathlib import Path
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelfrank.core.frames import create_small_df
from shelfrank.core.matrices import Batches
from shelfrank.core.ordering import add_running_sums
from shelfrank.llm.batches import (
    as_binary_array,
    bounds,
    in_small_batches,
    segment_ids,
    segment_positions,
    slice_text_batches,
)
from shelfrank.llm.columns import materialize_with_row_ids
from shelfrank.llm.token_ids import Encoder, splits_at_spaces

# Pieces of equal length are ranked in blocks of this many or more, to spread a common length across tasks.
_BLOCK_PIECES = 512


class SlotRange(NamedTuple):
    """Slots for the pieces of a given ``length`` with ranks from ``first_rank`` to ``end_rank`` (exclusive).

    The pieces fill consecutive sequences from ``first_sequence``, ``per_sequence`` in each, starting at ``first_offset``.
    """

    length: int
    first_rank: int
    end_rank: int
    first_sequence: int
    per_sequence: int
    first_offset: int


def resolve_tokenizer_path(name: str, folder: str | None = None) -> Path:
    """Return the path of a tokenizer in ``folder``, which defaults to the ``TOKENIZER_DIR`` environment variable."""
    return Path(folder or os.environ["TOKENIZER_DIR"]) / name


def chunk_documents(
    docs: DataFrame, tokenizer_path: str | Path, capacity: int, eos_id: int
) -> DataFrame:
    """Return one row per tokenized piece: ``doc_id``, ``piece``, its ``start`` in the document, ``length`` and ``ids``.

    A document is the token ids of its full text followed by ``eos_id``, so a null or empty text has length 1. Only
    documents longer than ``capacity`` are split: the first piece holds the remainder and the rest are full. ``ids``
    holds little-endian uint32 values. Duplicate rows are chunked separately, a null id stays null, other columns are
    ignored, and empty input gives empty output. ``tokenizer_path`` is read on the driver.
    """
    tokenizer_json = Path(tokenizer_path).read_text(encoding="utf-8")
    broadcast_tokenizer = docs.sparkSession.sparkContext.broadcast(tokenizer_json)
    by_word = splits_at_spaces(tokenizer_json)

    def tokenize_and_chunk(batches: Batches) -> Batches:
        encoder = Encoder(broadcast_tokenizer.value, by_word)
        for batch in slice_text_batches(batches):
            ids, counts = encoder.encode(batch["text"])
            ids = np.insert(ids, np.cumsum(counts), eos_id).astype("<u4", copy=False)
            n_pieces = counts // capacity + 1
            first_length = counts % capacity + 1
            doc_indices = segment_ids(n_pieces)
            piece_indices = segment_positions(n_pieces)
            length = np.where(
                piece_indices == 0, first_length[doc_indices], capacity
            ).astype(np.int64)
            yield pa.record_batch(
                {
                    "doc_id": batch["doc_id"].take(doc_indices),
                    "piece": piece_indices.astype(np.int32),
                    "start": first_length[doc_indices]
                    + piece_indices * capacity
                    - length,
                    "length": length,
                    "ids": as_binary_array(ids, bounds(length)),
                }
            )

    texts = docs.selectExpr("bigint(doc_id) AS doc_id", "text")
    return texts.mapInArrow(
        tokenize_and_chunk,
        "doc_id bigint, piece int, start bigint, length bigint, ids binary",
    )


@in_small_batches
def place_pieces(pieces: DataFrame, capacity: int) -> DataFrame:
    """Assign each row a ``sequence_id`` and an ``offset`` within it. Each ``length`` must be from 1 to ``capacity``.

    Sequences are numbered from 0 and filled without gaps. Slot assignment among equal-length pieces depends on the
    input order. Duplicate rows get separate slots, and existing ``sequence_id`` and ``offset`` columns are replaced.
    """
    rows = pieces.drop("sequence_id", "offset").select(
        F.struct("*").alias("row"), "length"
    )
    materialized = materialize_with_row_ids(rows, compression="zstd")
    histogram = dict(
        materialized.groupBy("length").count().limit(capacity + 1).collect()
    )
    schema = ", ".join(f"{name} bigint" for name in SlotRange._fields)
    plan = create_small_df(pieces.sparkSession, plan_slots(histogram, capacity), schema)

    block_counts_sql = ", ".join(
        str(_n_blocks(histogram.get(length, 0))) for length in range(capacity + 1)
    )
    block_id = F.expr(f"pmod(xxhash64(serial), array({block_counts_sql})[length])")
    ranked = add_running_sums(
        materialized, ["length"], ["serial"], block_id, {"rank": F.lit(1)}
    )
    return (
        ranked.join(F.broadcast(plan), "length")
        .where("rank >= first_rank AND rank < end_rank")
        .selectExpr(
            "row.*",
            "first_sequence + (rank - first_rank) div per_sequence AS sequence_id",
            "first_offset + (rank - first_rank) % per_sequence * length AS offset",
        )
    )


def plan_slots(histogram: Mapping[int, int], capacity: int) -> list[SlotRange]:
    """Plan a best-fit decreasing packing of ``histogram[length]`` pieces of each length. Ranks start at 1.

    Identically filled sequences are handled as one run. Each length splits off at most two runs and opens at most
    two, and a run holds fewer than ``sqrt(2 * capacity)`` distinct lengths, which bounds the plan's size.
    """
    if not all(length and 0 < length <= capacity for length in histogram):
        raise ValueError(f"every piece must have a length from 1 to {capacity}")
    runs_by_free_space: list[list[range]] = [[] for _ in range(capacity + 1)]
    runs_by_free_space[capacity].append(range(sum(histogram.values())))
    plan = []
    for length, n_pieces in sorted(histogram.items(), reverse=True):
        n_placed = 0
        while n_placed < n_pieces:
            free_space = next(
                free_space
                for free_space in range(length, capacity + 1)
                if runs_by_free_space[free_space]
            )
            run = runs_by_free_space[free_space].pop()
            per_sequence = min(free_space // length, n_pieces - n_placed)
            used = run[: (n_pieces - n_placed) // per_sequence]
            n_slots = len(used) * per_sequence
            plan.append(
                SlotRange(
                    length,
                    n_placed + 1,
                    n_placed + n_slots + 1,
                    used.start,
                    per_sequence,
                    capacity - free_space,
                )
            )
            n_placed += n_slots
            runs_by_free_space[free_space - per_sequence * length].append(used)
            if unused := run[len(used) :]:
                runs_by_free_space[free_space].append(unused)
    return plan


def assemble_sequences(placed_pieces: DataFrame) -> DataFrame:
    """Return one row per sequence, with its concatenated ``ids`` and the ``doc_ids`` and ``offsets`` of its pieces."""
    sorted_pieces = F.array_sort(F.collect_list(F.struct("offset", "doc_id", "ids")))
    return (
        placed_pieces.groupBy("sequence_id")
        .agg(sorted_pieces.alias("pieces"))
        .select(
            "sequence_id",
            F.aggregate(
                "pieces.ids", F.lit(b""), lambda acc, ids: F.concat(acc, ids)
            ).alias("ids"),
            F.col("pieces.doc_id").alias("doc_ids"),
            F.col("pieces.offset").alias("offsets"),
        )
    )


def _n_blocks(n_pieces: int) -> int:
    """Return the block count for a length. One task sums its blocks, so the count grows no faster than the block size."""
    return min(n_pieces // _BLOCK_PIECES, math.isqrt(n_pieces)) + 1
