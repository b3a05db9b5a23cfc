"""Task-side text utilities: size-bounded batch slicing and NumPy representations of bytes and tokens."""

import ctypes
import platform
from collections.abc import Callable, Iterable
from functools import wraps
from itertools import pairwise
from typing import Concatenate, NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import DataFrame

from shelfrank.core.matrices import Batches
from shelfrank.session import overridden

SLICE_BYTES = 2**22


class Tokens(NamedTuple):
    """Dictionary-encoded texts: the vocabulary, the vocabulary index of each token, and the token count per text."""

    vocabulary: pa.Array
    ids: np.ndarray
    counts: np.ndarray


def in_small_batches[**P, R](
    step: Callable[Concatenate[DataFrame, P], R],
) -> Callable[Concatenate[DataFrame, P], R]:
    """Cap Arrow batches at ``SLICE_BYTES`` while ``step`` runs. The JVM and Python each hold several copies of a batch."""

    @wraps(step)
    def wrapper(df: DataFrame, /, *args: P.args, **kwargs: P.kwargs) -> R:
        with overridden(
            df.sparkSession, {"spark.sql.execution.arrow.maxBytesPerBatch": SLICE_BYTES}
        ):
            return step(df, *args, **kwargs)

    return wrapper


def slice_text_batches(batches: Batches, max_bytes: int = SLICE_BYTES) -> Batches:
    """Slice batches at row boundaries, so memory use scales with ``max_bytes`` of ``text`` or the longest text."""
    for batch in batches:
        for start, end in split_by_size(
            pc.binary_length(batch["text"]).fill_null(0).to_numpy(), max_bytes
        ):
            yield batch.slice(start, end - start)
            release_memory()


def release_memory() -> None:
    """Return freed memory to the OS. Workers are reused across tasks, and each allocator would retain its peak usage."""
    pa.default_memory_pool().release_unused()
    if platform.libc_ver()[0] == "glibc":
        ctypes.CDLL(None).malloc_trim(0)


def split_by_size(sizes: np.ndarray, limit: int) -> list[tuple[int, int]]:
    """Split items into ``(start, end)`` ranges, each totaling less than ``limit`` plus the size of its last item."""
    chunk_ids = (np.cumsum(sizes) - sizes) // limit
    return list(
        pairwise([*np.flatnonzero(np.diff(chunk_ids, prepend=-1)).tolist(), len(sizes)])
    )


def tokenize(texts: pa.Array) -> Tokens:
    """Lowercase ASCII letters and split on ASCII whitespace. Null texts produce no tokens."""
    token_lists = pc.ascii_split_whitespace(pc.ascii_lower(texts.fill_null("")))
    encoded = token_lists.flatten().cast(pa.binary()).dictionary_encode()
    ids = encoded.indices.to_numpy()
    counts = pc.list_value_length(token_lists).to_numpy()
    is_word = pc.binary_length(encoded.dictionary).to_numpy() > 0
    token_mask = is_word[ids]
    empty_token_rows = np.searchsorted(
        np.cumsum(counts), np.flatnonzero(~token_mask), side="right"
    )
    id_map = np.cumsum(is_word, dtype=np.int32) - 1
    return Tokens(
        encoded.dictionary.filter(is_word),
        id_map[ids[token_mask]],
        counts - np.bincount(empty_token_rows, minlength=len(texts)),
    )


def hash_values(values: Iterable[bytes]) -> np.ndarray:
    """Return the 64-bit XXH3 hash of each value."""
    return np.fromiter(map(xxhash.xxh3_64_intdigest, values), np.uint64)


def splitmix64_mix(values: np.ndarray) -> np.ndarray:
    """Apply the SplitMix64 finalizer, a bijective bit mixer, to unsigned 64-bit integers."""
    values = (values ^ (values >> 30)) * np.uint64(0xBF58476D1CE4E5B9)
    values = (values ^ (values >> 27)) * np.uint64(0x94D049BB133111EB)
    return values ^ (values >> 31)


def bounds(counts: np.ndarray) -> np.ndarray:
    """Convert segment lengths to offsets: the start of each segment, followed by the end of the last."""
    return np.concatenate([[0], np.cumsum(counts)])


def segment_ids(counts: np.ndarray) -> np.ndarray:
    """Return the segment index of each element, given the segment lengths."""
    return np.repeat(np.arange(len(counts), dtype=np.int32), counts)


def segment_positions(counts: np.ndarray) -> np.ndarray:
    """Return the position of each element within its segment, given the segment lengths."""
    return np.arange(counts.sum()) - np.repeat(bounds(counts)[:-1], counts)


def get_bytes_and_offsets(values: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the bytes and value offsets (see :func:`bounds`) of a string or binary array without nulls."""
    values = values.cast(pa.large_binary())
    _, offsets, data = values.buffers()
    offsets = np.frombuffer(offsets, np.int64)[
        values.offset : values.offset + len(values) + 1
    ]
    return (
        np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def as_binary_array(items: np.ndarray, item_offsets: np.ndarray) -> pa.Array:
    """Build an Arrow binary array in which each value holds the bytes of one segment of ``items``."""
    offsets = (item_offsets * items.itemsize).astype(np.int32)
    return pa.Array.from_buffers(
        pa.binary(),
        len(offsets) - 1,
        [None, pa.py_buffer(offsets), pa.py_buffer(items)],
    )


def compress_numbers(numbers: np.ndarray) -> bytes:
    """Byte-shuffle numbers and compress them with zstd. This works well for sorted or small values."""
    byte_planes = numbers.view(np.uint8).reshape(-1, numbers.itemsize).T
    return numbers.nbytes.to_bytes(8) + pa.compress(
        byte_planes.ravel(), "zstd", asbytes=True
    )


def decompress_numbers(compressed: pa.Scalar, dtype: type) -> np.ndarray:
    """Decompress a binary scalar holding the output of :func:`compress_numbers`."""
    data = compressed.as_buffer()
    byte_planes = np.frombuffer(
        pa.decompress(data[8:], int.from_bytes(data[:8]), "zstd"), np.uint8
    )
    return (
        np.stack(byte_planes.reshape(np.dtype(dtype).itemsize, -1), axis=1)
        .view(dtype)
        .ravel()
    )


def build_hash_lookup(
    keys: np.ndarray, values: np.ndarray
) -> Callable[[np.ndarray], np.ndarray]:
    """Build a function that maps the given uint64 ``keys`` to finite ``values``. Duplicate keys must have equal values.

    Each key hashes to a slot that holds its value, which is many times faster than a search. Slots where different
    values collide are marked with NaN, and their keys are rehashed into a smaller overflow table.
    """
    n_bits = len(keys).bit_length() + 1

    def hash_to_slots(lookup_keys: np.ndarray) -> np.ndarray:
        return ((lookup_keys * np.uint64(0x9E3779B97F4A7C15)) >> (64 - n_bits)).view(
            np.int64
        )

    table = np.zeros(2**n_bits, values.dtype)
    slots = hash_to_slots(keys)
    table[slots] = values
    table[slots[table.take(slots) != values]] = np.nan
    collisions = np.flatnonzero(np.isnan(table.take(slots)))
    overflow_lookup = (
        build_hash_lookup(splitmix64_mix(keys[collisions]), values[collisions])
        if len(collisions)
        else None
    )

    def lookup(lookup_keys: np.ndarray) -> np.ndarray:
        result = table.take(hash_to_slots(lookup_keys))
        if len(misses := np.flatnonzero(np.isnan(result))):
            result[misses] = overflow_lookup(splitmix64_mix(lookup_keys[misses]))
        return result

    return lookup
