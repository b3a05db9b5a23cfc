"""Tokenize batches of texts into integer IDs for the built-in models that run inside Spark tasks.

Review vocabulary is highly repetitive, so texts are split on whitespace first, and lowercasing, word splitting and
hashing run once per distinct value. This is about ten times faster than using Spark's higher-order functions per token.
"""

import zlib
from collections.abc import Collection
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc


class TokenizedTexts(NamedTuple):
    """Dictionary-encoded tokens for a batch of texts, in their original order.

    Attributes:
        vocabulary: Distinct lowercase words.
        ids: Vocabulary index of each token.
        rows: Index of the text that each token belongs to.
    """

    vocabulary: list[str]
    ids: np.ndarray
    rows: np.ndarray

    def hashes(self) -> np.ndarray:
        """Return a 32-bit hash of each token that is stable across processes."""
        return np.array(
            [zlib.crc32(word.encode()) for word in self.vocabulary], np.int64
        )[self.ids]

    def has_content(self, stop_words: Collection[str]) -> np.ndarray:
        """Return a boolean mask of the tokens that have at least three characters and are not stop words."""
        stop_words = set(stop_words)
        return np.array(
            [len(word) >= 3 and word not in stop_words for word in self.vocabulary],
            bool,
        )[self.ids]

    def pair_starts(self) -> np.ndarray:
        """Return the start index of each bigram, excluding pairs that span two texts."""
        return np.flatnonzero(self.rows[:-1] == self.rows[1:])


def tokenize_texts(texts: pa.Array, separator: str = r"\P{L}+") -> TokenizedTexts:
    """Lowercase the texts and split them on ``separator``, which must match whitespace. Nulls produce no tokens."""
    chunks = pc.ascii_split_whitespace(texts.fill_null(""))
    encoded_chunks = chunks.flatten().dictionary_encode()
    chunk_words = pc.split_pattern_regex(
        pa.array(map(str.lower, encoded_chunks.dictionary.to_pylist()), pa.string()),
        separator,
    )
    encoded_words = chunk_words.flatten().dictionary_encode()
    ids_per_chunk = pa.ListArray.from_arrays(
        chunk_words.offsets, encoded_words.indices
    ).take(encoded_chunks.indices)
    token_ids = ids_per_chunk.flatten().to_numpy().astype(np.int64)
    row_indices = pc.list_parent_indices(chunks).to_numpy()[
        pc.list_parent_indices(ids_per_chunk).to_numpy()
    ]
    is_nonempty = token_ids != pc.index(encoded_words.dictionary, "").as_py()
    return TokenizedTexts(
        encoded_words.dictionary.to_pylist(),
        token_ids[is_nonempty],
        row_indices[is_nonempty],
    )


def count_by_key(keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the distinct keys in ascending order and their counts."""
    return np.unique(keys, return_counts=True)
