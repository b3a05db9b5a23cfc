"""A context-mixing model sharded across the cluster, so it scales with the corpus and no task holds the whole model.

1. Passages are grouped into *runs*. Each run sends its window counts to *shards*, partitioned by context hash. A shard
   therefore has complete counts for its long contexts, and the number of shards grows with the corpus.
2. Short contexts share fixed-size hash tables, which Spark aggregates and broadcasts.
3. A mixer is trained online on each shard, and their parameters are averaged.
4. Each shard scores its own windows and returns the code lengths to the runs, which sum them per passage.

Windows and their scores are several times larger than the text. Windows are therefore shuffled as sorted, compressed
*keys*, and runs are processed in *waves*, each of which frees its shuffle files before the next begins.
"""

from collections.abc import Callable, Iterator
from functools import reduce
from itertools import groupby, pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shelfrank.core.matrices import Batches
from shelfrank.core.scratch import frees_scratch, materialize
from shelfrank.llm import context_mixing
from shelfrank.llm.batches import (
    bounds,
    build_hash_lookup,
    compress_numbers,
    release_memory,
    splitmix64_mix,
    split_by_size,
    decompress_numbers,
)
from shelfrank.llm.columns import materialize_with_row_ids
from shelfrank.llm.context_mixing import N_COUNTERS, Mixer, Predictors, KeyCounts
from shelfrank.llm.large_rows import (
    LARGE_ROW_OPTIONS,
    cogroup_with_head_rows,
    iter_rows,
)

# Target number of distinct windows per shard. Each window is one byte plus its context.
SHARD_BYTES = 2**20

# Target text size per run. Windows are deduplicated within a run, and a task sorts all of them in memory.
RUN_BYTES = 2**23

# The shard count is estimated from the distinct windows in 1 / SAMPLING_FACTOR of the hash space.
SAMPLING_FACTOR = 256

# Target request bytes per wave. Each wave reshuffles the model, so beyond _MAX_WAVES the waves get larger instead.
_WAVE_BYTES = 2**25
_MAX_WAVES = 8

_COUNTER_BLOCK = 2**15
_REQUEST_BYTES_PER_TASK = 2**25
_CHUNK_BYTES = 2**16
_PACKED_WRITE_OPTIONS = LARGE_ROW_OPTIONS | {"compression": "none"}
_RUN_KEY = ["run", "part"]

# Returns the window and passage index of each byte to score in the given passages.
WindowExtractor = Callable[[pa.Array], tuple[np.ndarray, np.ndarray]]


@frees_scratch
def price_passages(
    passages: DataFrame, windows_of: WindowExtractor, shard_bytes: int
) -> DataFrame:
    """Train a model on each ``passage`` with weight ``n_train``, and return its ``serial`` and code length in ``bits``.

    ``passages`` must be a materialized table in which rows with the same ``run`` and ``part`` are contiguous and total
    about ``RUN_BYTES`` of text.
    """
    n_shards = _estimate_distinct_windows(passages, windows_of) // shard_bytes + 1
    requests = materialize_with_row_ids(
        _build_shard_requests(passages, windows_of, n_shards), **_PACKED_WRITE_OPTIONS
    )
    shards = requests.groupBy("shard").applyInArrow(
        _merge_requests, "shard bigint, keys binary, times binary"
    )
    shards = materialize(shards, **_PACKED_WRITE_OPTIONS)
    # Shards are small on disk but expensive to process, so an input split would assign too many to one task.
    shards = shards.repartitionById(n_shards, F.col("shard").cast("int"))

    counters = passages.sparkSession.sparkContext.broadcast(
        _count_short_contexts(shards)
    )
    scored_shards = materialize(
        _score_shards(shards, counters, _train_mixer(shards, counters)),
        **_PACKED_WRITE_OPTIONS,
    )
    counters.destroy()

    totals = [
        materialize(
            _sum_code_lengths(
                passages.where(run_filter),
                _build_shard_responses(scored_shards, requests.where(run_filter)),
                windows_of,
            )
        )
        for run_filter in _build_run_filters(requests)
    ]
    return reduce(DataFrame.union, totals)


def _iter_chunks(passages: pa.Array) -> Iterator[pa.Array]:
    """Split passages into chunks small enough for their windows to stay in the CPU cache."""
    return (
        passages[start:end]
        for start, end in split_by_size(
            pc.binary_length(passages).to_numpy(), _CHUNK_BYTES
        )
    )


def _estimate_distinct_windows(passages: DataFrame, windows_of: WindowExtractor) -> int:
    def sample_hashes(batches: Batches) -> Batches:
        for batch in filter(len, batches):
            chunk_hashes = (
                splitmix64_mix(windows_of(chunk)[0])
                for chunk in _iter_chunks(batch["passage"])
            )
            sampled = np.concatenate(
                [hashes[hashes % SAMPLING_FACTOR == 0] for hashes in chunk_hashes]
            )
            yield pa.record_batch({"hash": np.unique(sampled).view(np.int64)})

    return (
        passages.select("passage")
        .mapInArrow(sample_hashes, "hash bigint")
        .distinct()
        .count()
        * SAMPLING_FACTOR
    )


def _build_shard_requests(
    passages: DataFrame, windows_of: WindowExtractor, n_shards: int
) -> DataFrame:
    """Build a request per run and ``shard``, with sorted distinct window ``keys`` and their training counts (``times``).

    A run that spans several input splits produces separate requests for each split.
    """

    def build_run_requests(run: pa.RecordBatch) -> pa.RecordBatch:
        keys, counts = _count_windows(run, windows_of)
        shard_ids = context_mixing.assign_shards(
            _keys_to_windows(keys), n_shards
        ).astype(np.min_scalar_type(n_shards))
        order = np.argsort(shard_ids, kind="stable")
        sizes = np.bincount(shard_ids)
        shards = np.flatnonzero(sizes)
        columns = {name: pa.repeat(run[name][0], len(shards)) for name in _RUN_KEY} | {
            "shard": shards
        }
        for name, values in (("keys", keys), ("times", counts)):
            columns[name] = [
                compress_numbers(values[order[start:end]])
                for start, end in pairwise(bounds(sizes[shards]))
            ]
        return pa.record_batch(columns)

    def build_partition_requests(batches: Batches) -> Batches:
        yield from map(build_run_requests, _batch_by_run(batches))
        release_memory()

    schema = "run bigint, part bigint, shard bigint, keys binary, times binary"
    return (
        passages.drop("serial")
        .mapInArrow(build_partition_requests, schema)
        .withColumn("n_bytes", F.length("keys"))
    )


def _batch_by_run(batches: Batches) -> Batches:
    """Regroup the passages into one batch per run."""

    def split_at_run_boundaries() -> Batches:
        for batch in batches:
            is_run_start = np.diff(
                [batch[name].to_numpy() for name in _RUN_KEY], prepend=-1
            ).any(axis=0)
            for start, end in pairwise(
                [*np.flatnonzero(is_run_start).tolist(), len(batch)]
            ):
                yield batch.slice(start, end - start)

    for _, run_slices in groupby(
        split_at_run_boundaries(),
        lambda batch: [batch[name][0].as_py() for name in _RUN_KEY],
    ):
        yield pa.concat_batches(list(run_slices))


def _count_windows(run: pa.RecordBatch, windows_of: WindowExtractor) -> KeyCounts:
    partials = []
    for n_train in run["n_train"].unique().to_pylist():
        window_chunks = map(
            windows_of,
            _iter_chunks(run["passage"].filter(pc.equal(run["n_train"], n_train))),
        )
        keys = np.concatenate(
            [_windows_to_keys(windows) for windows, _ in window_chunks]
        )
        keys.sort()
        last_indices = np.flatnonzero(np.append(keys[1:] != keys[:-1], True))
        partials.append(
            KeyCounts(keys[last_indices], np.diff(last_indices, prepend=-1) * n_train)
        )
    return KeyCounts.merged(partials)


def _merge_requests(key: tuple[pa.Scalar, ...], batches: Batches) -> Batches:
    """Merge requests incrementally, so memory scales with the shard's distinct windows, not the number of runs."""
    partials, n_pending = [], 0
    for request in iter_rows(batches):
        partials.append(_unpack_key_counts(request))
        n_pending += len(partials[-1].keys)
        if n_pending > 2 * len(partials[0].keys):
            partials = [KeyCounts.merged(partials)]
            n_pending = 0
    keys, counts = KeyCounts.merged(partials)
    yield pa.record_batch(
        {
            "shard": pa.array(key),
            "keys": [compress_numbers(keys)],
            "times": [compress_numbers(counts)],
        }
    )


def _count_short_contexts(shards: DataFrame) -> np.ndarray:
    """Compute the shared short-context counters by counting per partition, then summing by block."""
    schema = "block int, counters binary"

    def count_partition(batches: Batches) -> Batches:
        counters = np.zeros(N_COUNTERS, np.int64)
        for shard in iter_rows(batches):
            context_mixing.update_bit_counts(
                counters, *_training_windows(_unpack_key_counts(shard))
            )
        blocks = [
            pa.compress(block, "zstd", asbytes=True)
            for block in counters.reshape(-1, _COUNTER_BLOCK)
        ]
        yield pa.record_batch(
            {"block": np.arange(len(blocks), dtype=np.int32), "counters": blocks}
        )

    def sum_blocks(key: tuple[pa.Scalar, ...], batches: Batches) -> Batches:
        total = np.zeros(_COUNTER_BLOCK, np.int64)
        for batch in batches:
            for block in batch["counters"]:
                total += np.frombuffer(
                    pa.decompress(block.as_buffer(), total.nbytes, "zstd"), np.int64
                )
        yield pa.record_batch(
            {"block": pa.array(key), "counters": [total.astype(np.float32).tobytes()]}
        )

    counters = np.zeros((N_COUNTERS // _COUNTER_BLOCK, _COUNTER_BLOCK), np.float32)
    for block, values in (
        shards.mapInArrow(count_partition, schema)
        .groupBy("block")
        .applyInArrow(sum_blocks, schema)
        .collect()
    ):
        counters[block] = np.frombuffer(values, np.float32)
    return counters.ravel()


def _train_mixer(shards: DataFrame, counters: Broadcast) -> Mixer:
    def train_partition(batches: Batches) -> Batches:
        for window_counts in map(
            _training_windows, map(_unpack_key_counts, iter_rows(batches))
        ):
            if len(window_counts.keys):
                vector = context_mixing.train_mixer(
                    Predictors.of(counters.value, *window_counts), *window_counts
                ).as_vector()
                yield pa.record_batch({"cell": np.arange(len(vector)), "value": vector})

    shard_params = shards.mapInArrow(train_partition, "cell bigint, value float")
    mean_params = (
        shard_params.groupBy("cell")
        .agg(F.avg("value").alias("value"))
        .toArrow()
        .sort_by("cell")
    )
    return (
        Mixer.from_vector(mean_params["value"].to_numpy())
        if len(mean_params)
        else Mixer.untrained()
    )


def _score_shards(shards: DataFrame, counters: Broadcast, mixer: Mixer) -> DataFrame:
    def score_partition(batches: Batches) -> Batches:
        for shard in iter_rows(batches):
            key_counts = _unpack_key_counts(shard)
            predictors = Predictors.of(counters.value, *_training_windows(key_counts))
            bits = context_mixing.code_lengths(
                predictors, mixer, _keys_to_windows(key_counts.keys)
            ).astype(np.float32)
            yield pa.record_batch(
                {
                    "shard": [shard["shard"]],
                    "keys": [shard["keys"]],
                    "bits": [bits.tobytes()],
                }
            )

    return shards.mapInArrow(score_partition, "shard bigint, keys binary, bits binary")


def _build_run_filters(requests: DataFrame) -> list[Column]:
    """Build predicates that split the runs into balanced ranges, so each wave scans only its own part of a table."""
    n_waves = min(
        (requests.agg(F.sum("n_bytes")).first()[0] or 0) // _WAVE_BYTES + 1, _MAX_WAVES
    )
    if n_waves == 1:
        return [F.lit(True)]
    ends = requests.agg(
        F.percentile_approx("run", [(wave + 1) / n_waves for wave in range(n_waves)])
    ).first()[0]
    return [
        F.col("run").between(prev_end + 1, end)
        for prev_end, end in pairwise(sorted({-1, *ends}))
    ]


def _build_shard_responses(scored_shards: DataFrame, requests: DataFrame) -> DataFrame:
    """Return the ``keys`` of each request with their code lengths in ``bits``."""
    key_cache = {}

    def build_response(shard: pa.StructScalar, request: pa.StructScalar) -> Batches:
        if (shard_id := shard["shard"].as_py()) not in key_cache:
            key_cache.clear()
            key_cache[shard_id] = _unpack_keys(shard)
        bits = np.frombuffer(shard["bits"].as_buffer(), np.float32)[
            np.searchsorted(key_cache[shard_id], _unpack_keys(request))
        ]
        yield pa.record_batch(
            {name: [request[name]] for name in (*_RUN_KEY, "keys")}
            | {"bits": [bits.tobytes()]}
        )

    load = F.col("n_bytes") / _REQUEST_BYTES_PER_TASK
    schema = "run bigint, part bigint, keys binary, bits binary"
    return cogroup_with_head_rows(
        scored_shards, requests.drop("times"), "shard", load, build_response, schema
    )


def _sum_code_lengths(
    passages: DataFrame, responses: DataFrame, windows_of: WindowExtractor
) -> DataFrame:
    def sum_by_passage(run: pa.Table, run_responses: pa.Table) -> pa.Table:
        keys = np.concatenate(
            [
                decompress_numbers(compressed, np.uint64)
                for compressed in run_responses["keys"]
            ]
        )
        lookup_bits = build_hash_lookup(
            _keys_to_windows(keys),
            np.frombuffer(b"".join(run_responses["bits"].to_pylist()), np.float32),
        )
        window_chunks = map(windows_of, _iter_chunks(run["passage"].combine_chunks()))
        bits = np.concatenate(
            [
                np.bincount(passage_indices, lookup_bits(windows))
                for windows, passage_indices in window_chunks
            ]
        )
        return pa.table({"serial": run["serial"], "bits": bits})

    cogrouped = passages.groupBy(*_RUN_KEY).cogroup(responses.groupBy(*_RUN_KEY))
    return cogrouped.applyInArrow(sum_by_passage, "serial bigint, bits double")


def _windows_to_keys(windows: np.ndarray) -> np.ndarray:
    """Rotate the two oldest bytes into the low bits, so a shard's windows sort by their shared context."""
    return (windows << 16) | (windows >> 48)


def _keys_to_windows(keys: np.ndarray) -> np.ndarray:
    return (keys >> 16) | (keys << 48)


def _unpack_keys(row: pa.StructScalar) -> np.ndarray:
    return decompress_numbers(row["keys"], np.uint64)


def _unpack_key_counts(row: pa.StructScalar) -> KeyCounts:
    return KeyCounts(_unpack_keys(row), decompress_numbers(row["times"], np.int64))


def _training_windows(shard: KeyCounts) -> KeyCounts:
    return KeyCounts(
        _keys_to_windows(shard.keys[shard.times > 0]), shard.times[shard.times > 0]
    )
