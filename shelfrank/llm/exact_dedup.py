"""Exact deduplication with Bloom filter prefiltering, using only DataFrame operations.

The first pass inserts each text's hash into a counting Bloom filter and sets a bit for every counter greater than one.
The second pass probes those bits for each row. A row with an unset bit is guaranteed unique and skips the shuffle.
The remaining candidates are shuffled and compared by SHA-256, so false positives cost time but never change the result.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shelfrank.core.joins import join_lookup
from shelfrank.core.ordering import first_per_key
from shelfrank.core.scratch import materialize
from shelfrank.llm.columns import null_to_empty, materialize_with_row_ids

# The filter has one 64-bit word per row. A hash selects one word, and one bit in each 32-bit half.
_BLOCK_WORDS = 16

# Caps the broadcast filter at 128 MB. Block indices wrap around beyond this, which only adds false positives.
MAX_BLOCKS = 2**20


def mark_exact_duplicates(docs: DataFrame, max_blocks: int = MAX_BLOCKS) -> DataFrame:
    """Return one row per document with ``doc_id``, ``keep_id``, ``group_size``, ``kept`` and ``text_sha256``.

    Identical texts of any length are duplicates; null is treated as empty. Exactly one row per group is marked as kept,
    even if entire rows are repeated: the one with the largest ID, with null IDs ranked lowest. Other columns are
    ignored, and empty input produces empty output.
    """
    hashed = materialize_with_row_ids(
        docs.select("doc_id", F.sha2(null_to_empty("text"), 256).alias("text_sha256"))
    )
    unique, candidates = split_duplicate_candidates(
        hashed, F.col("text_sha256"), max_blocks
    )
    groups = candidates.groupBy("text_sha256").agg(
        F.max(F.struct("doc_id", "serial")).alias("keeper"),
        F.count("*").alias("group_size"),
    )
    marked = join_lookup(candidates, materialize(groups), ["text_sha256"]).selectExpr(
        "doc_id",
        "keeper.doc_id AS keep_id",
        "group_size",
        "serial = keeper.serial AS kept",
        "text_sha256",
    )
    return marked.unionByName(
        unique.selectExpr(
            "doc_id",
            "doc_id AS keep_id",
            "1L AS group_size",
            "true AS kept",
            "text_sha256",
        )
    )


def drop_exact_duplicates(docs: DataFrame, max_blocks: int = MAX_BLOCKS) -> DataFrame:
    """Return the rows that :func:`mark_exact_duplicates` marks as kept, preserving all columns regardless of name."""
    text = null_to_empty("row.text")
    unique, candidates = split_duplicate_candidates(
        docs.select(F.struct("*").alias("row")), text, max_blocks
    )
    deduplicated = first_per_key(
        candidates.withColumn("digest", F.sha2(text, 256)),
        ["digest"],
        [F.desc("row.doc_id")],
    )
    return unique.select("row.*").union(deduplicated.select("row.*"))


def split_duplicate_candidates(
    df: DataFrame, dedup_key: Column, max_blocks: int = MAX_BLOCKS
) -> tuple[DataFrame, DataFrame]:
    """Split ``df`` into rows with a guaranteed unique ``dedup_key`` and possible duplicates, without shuffling either."""
    word_index = f"pmod(_hash, {max(df.count(), 1)})"
    indexed = df.withColumn("_hash", F.xxhash64(dedup_key)).selectExpr(
        "*",
        f"{word_index} AS _word",
        f"{word_index} div {_BLOCK_WORDS} % {max_blocks} AS _block",
        "int(shiftright(_hash, 54) & 31) AS _low",
        "int(shiftright(_hash, 59) & 31) + 32 AS _high",
    )
    bit_positions = indexed.select(
        "_block", "_word", F.explode(F.array("_low", "_high")).alias("bit")
    )
    collisions = (
        bit_positions.groupBy("_block", "_word", "bit").count().where("count > 1")
    )
    word_exprs = [
        f"bit_or(if(_word % {_BLOCK_WORDS} = {offset}, shiftleft(1L, bit), 0))"
        for offset in range(_BLOCK_WORDS)
    ]
    bloom = materialize(
        collisions.groupBy("_block").agg(
            F.array(*map(F.expr, word_exprs)).alias("_words")
        )
    )

    probed = indexed.join(F.broadcast(bloom), "_block", "left")
    bits = f"coalesce(_words[_word % {_BLOCK_WORDS}], 0)"
    in_filter = F.expr(f"bit_get({bits}, _low) = 1 AND bit_get({bits}, _high) = 1")
    return probed.where(~in_filter).select(df.columns), probed.where(in_filter).select(
        df.columns
    )
