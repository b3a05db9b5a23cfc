"""Build shingle sets and count the shingles that are unique to each document."""

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from shelfrank.core.joins import join_lookup
from shelfrank.core.matrices import Batches
from shelfrank.core.scratch import materialize
from shelfrank.llm.batches import (
    as_binary_array,
    bounds,
    hash_values,
    segment_ids,
    get_bytes_and_offsets,
    splitmix64_mix,
    slice_text_batches,
    tokenize,
)

_IDENTITY_COLUMNS = ("doc_id", "owner", "text_hash", "n_shingles", "fingerprint")
_STATS_SCHEMA = (
    "doc_id bigint, owner bigint, text_hash bigint, n_shingles bigint, fingerprint binary, n_private bigint, "
    "anchor bigint"
)
_SHUFFLE_SCHEMA = f"{_STATS_SCHEMA}, bucket bigint, single binary, owner_steps binary, repeated binary"

_NO_ANCHOR = np.iinfo(np.int64).max
_MIN_BUCKETS = 256
_TEXT_BYTES_PER_BUCKET = 2**22


def shingle_sets(texts: pa.Array, width: int) -> list[np.ndarray]:
    """Return each text's sorted, distinct 64-bit hashes of ``width``-word shingles. A shorter text is one shingle."""
    vocabulary, ids, counts = tokenize(texts)
    word_hashes = hash_values(vocabulary.to_numpy(zero_copy_only=False))[ids]
    padded = np.insert(word_hashes, np.repeat(np.cumsum(counts), width), 0)
    hashes = padded.copy()
    for shift in range(1, width):
        hashes[:-shift] = splitmix64_mix(hashes[:-shift]) + padded[shift:]
    hashes = splitmix64_mix(hashes).view(np.int64)
    sets = []
    for start, n_words in zip(bounds(counts + width).tolist(), counts.tolist()):
        shingles = np.sort(
            hashes[start : start + max(n_words - width + 1, min(n_words, 1))]
        )
        sets.append(np.delete(shingles, np.flatnonzero(shingles[1:] == shingles[:-1])))
    return sets


def compute_shingle_stats(texts: DataFrame, width: int) -> DataFrame:
    """Compute shingle statistics for each distinct row of ``doc_id``, non-null ``owner``, ``text_hash`` and ``text``.

    Adds ``n_rows``, ``n_shingles``, the set's 128-bit ``fingerprint``, and two overlap statistics. ``n_private`` is a
    lower bound on the number of shingles unique to the row. ``anchor`` is a MinHash of the shared shingles, so it
    usually matches for similar texts. Both use only shingles with a non-negative hash: this samples the same half of
    the hash space in every text, so the bound still holds while the shuffle size is halved.
    """
    n_bytes = texts.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    n_buckets = max(_MIN_BUCKETS, n_bytes // _TEXT_BYTES_PER_BUCKET)
    shuffle_schema, stats_schema = (
        to_arrow_schema(StructType.fromDDL(schema))
        for schema in (_SHUFFLE_SCHEMA, _STATS_SCHEMA)
    )

    def emit_shuffle_rows(batches: Batches) -> Batches:
        for batch in slice_text_batches(batches):
            yield from (
                _pad_to_schema(cols, shuffle_schema)
                for cols in _build_shuffle_rows(batch, width, n_buckets)
            )

    def reduce_bucket(bucket: pa.Table) -> pa.Table:
        is_document = bucket["fingerprint"].is_valid()
        corrections = _pad_to_schema(
            _count_cross_slice_duplicates(bucket.filter(bucket["single"].is_valid())),
            stats_schema,
        )
        return pa.Table.from_batches(
            [
                *bucket.select(stats_schema.names).filter(is_document).to_batches(),
                corrections,
            ]
        )

    # Sort so that a retried task produces the same slices: some reducers may already have read its first attempt.
    sorted_texts = texts.sortWithinPartitions("owner", "text_hash")
    stats = (
        sorted_texts.mapInArrow(emit_shuffle_rows, _SHUFFLE_SCHEMA)
        .groupBy("bucket")
        .applyInArrow(reduce_bucket, _STATS_SCHEMA)
    )
    agg_exprs = [F.sum("n_private").alias("n_private"), F.min("anchor").alias("anchor")]
    stats = materialize(
        stats.groupBy(*_IDENTITY_COLUMNS).agg(
            F.count("fingerprint").alias("n_rows"), *agg_exprs
        )
    )
    # Corrections are keyed by owner, so the lower bound falls back to 0 when several rows share an owner.
    by_owner = stats.groupBy("owner").agg(
        F.expr("if(sum(n_rows) = 1, sum(n_private), 0) AS n_private"), agg_exprs[1]
    )
    return join_lookup(
        stats.where("n_rows > 0").select(*_IDENTITY_COLUMNS, "n_rows"),
        materialize(by_owner),
        ["owner"],
    )


def _build_shuffle_rows(
    batch: pa.RecordBatch, width: int, n_buckets: int
) -> tuple[dict, dict]:
    """Build one row per document and one row of shingles per bucket. Shingles are deduplicated within the batch."""
    sets = shingle_sets(batch["text"], width)
    owners = batch["owner"].to_numpy()
    sizes = np.array([len(shingle_set) for shingle_set in sets])
    shingles = np.concatenate(sets)
    row_ids = segment_ids(sizes)[shingles >= 0]
    shingles = shingles[shingles >= 0]
    is_shared = _is_duplicated(shingles)
    anchors = np.full(len(sets), _NO_ANCHOR)
    np.minimum.at(anchors, row_ids[is_shared], shingles[is_shared])
    documents = {name: batch[name] for name in ("doc_id", "owner", "text_hash")} | {
        "n_shingles": sizes,
        "fingerprint": [xxhash.xxh3_128_digest(shingle_set) for shingle_set in sets],
        "n_private": np.bincount(row_ids[~is_shared], minlength=len(sets)),
        "anchor": anchors,
        "bucket": batch["text_hash"].to_numpy() % n_buckets,
    }

    def sort_by_bucket(values: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        bucket_ids = (values % n_buckets).astype(np.min_scalar_type(n_buckets))
        order = np.argsort(bucket_ids, kind="stable")
        return order, bucket_ids[order]

    singletons = shingles[~is_shared]
    repeated = np.unique(shingles[is_shared])
    (singleton_order, singleton_buckets), (repeated_order, repeated_buckets) = (
        sort_by_bucket(singletons),
        sort_by_bucket(repeated),
    )
    buckets = np.union1d(singleton_buckets, repeated_buckets).astype(np.int64)
    singleton_offsets, repeated_offsets = (
        np.searchsorted(ids, np.append(buckets, n_buckets))
        for ids in (singleton_buckets, repeated_buckets)
    )
    # Delta-encode the owner ids so that they compress to almost nothing in the shuffle.
    ordered_owners = owners[row_ids[~is_shared][singleton_order]]
    deltas = np.diff(ordered_owners, prepend=0)
    starts = singleton_offsets[singleton_offsets < len(ordered_owners)]
    deltas[starts] = ordered_owners[starts]
    return documents, {
        "bucket": buckets,
        "single": as_binary_array(singletons[singleton_order], singleton_offsets),
        "owner_steps": as_binary_array(deltas, singleton_offsets),
        "repeated": as_binary_array(repeated[repeated_order], repeated_offsets),
    }


def _count_cross_slice_duplicates(shuffle_rows: pa.Table) -> dict:
    """Return, per owner, the negated count of shingles that are unique within their slice but occur in another."""
    (singletons, offsets), (deltas, _), (repeated, _) = (
        get_bytes_and_offsets(shuffle_rows[name].combine_chunks())
        for name in ("single", "owner_steps", "repeated")
    )
    singletons = singletons.view(np.int64)
    prefix_sums = bounds(deltas.view(np.int64))
    offsets = offsets // 8
    is_shared = _is_duplicated(np.concatenate([singletons, repeated.view(np.int64)]))[
        : len(singletons)
    ]
    owners = prefix_sums[1:] - np.repeat(prefix_sums[offsets[:-1]], np.diff(offsets))
    duplicates = pa.table(
        {"owner": owners[is_shared], "shingle": singletons[is_shared]}
    )
    duplicates = duplicates.group_by("owner", use_threads=False).aggregate(
        [("shingle", "count"), ("shingle", "min")]
    )
    owners, n_duplicates, anchors = (
        duplicates[name].to_numpy()
        for name in ("owner", "shingle_count", "shingle_min")
    )
    return {"owner": owners, "n_private": -n_duplicates, "anchor": anchors}


def _is_duplicated(values: np.ndarray) -> np.ndarray:
    order = np.argsort(values)
    tie_indices = np.flatnonzero(np.diff(values[order]) == 0)
    is_duplicate = np.zeros(len(values), bool)
    is_duplicate[order[tie_indices]] = is_duplicate[order[tie_indices + 1]] = True
    return is_duplicate


def _pad_to_schema(columns: dict, schema: pa.Schema) -> pa.RecordBatch:
    """Build a record batch with the given schema, filling missing columns with nulls."""
    n_rows = len(next(iter(columns.values())))
    return pa.record_batch(
        [columns.get(field.name, pa.nulls(n_rows, field.type)) for field in schema],
        schema,
    )
