"""Encode full texts as token ids using the ``tokenizers`` library."""

import json
from itertools import batched, chain
from string import ascii_letters

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from tokenizers import Tokenizer

from shelfrank.llm.batches import as_binary_array, bounds, get_bytes_and_offsets

_TOKEN_IDS_TYPE = pa.list_(pa.uint32())
_MAX_CACHE_BYTES = 2**25
_WORDS_PER_CALL = 256

# Bytes that never start a whitespace character in UTF-8.
_IS_NON_SPACE_LEAD_BYTE = ~np.isin(
    np.arange(256), [*range(0x21), 0xC2, 0xE1, 0xE2, 0xE3]
)

# These always start a new token after a letter. Splitting them off greatly reduces the number of distinct words.
_PUNCTUATION = "\n!,.:;?"
_IS_MARK, _IS_LETTER = (
    np.isin(np.arange(256), list(chars.encode()))
    for chars in (_PUNCTUATION, ascii_letters)
)


def splits_at_spaces(tokenizer_json: str) -> bool:
    """Return whether this is a plain byte-level tokenizer, where a space before a word always starts a new token."""
    config = json.loads(tokenizer_json)
    pre_tokenizer = config.get("pre_tokenizer") or {}
    added_token_chars = "".join(token["content"] for token in config["added_tokens"])
    return (
        config.get("normalizer") is None
        and (pre_tokenizer.get("type"), pre_tokenizer.get("use_regex", True))
        == ("ByteLevel", True)
        and not pre_tokenizer["add_prefix_space"]
        and not any(
            token["lstrip"] or token["rstrip"] or token["single_word"]
            for token in config["added_tokens"]
        )
        and added_token_chars.isascii()
        and set(added_token_chars).isdisjoint(f" {_PUNCTUATION}")
    )


class Encoder:
    """Encodes texts without adding special tokens.

    With ``by_word``, which requires :func:`splits_at_spaces`, each distinct word is encoded once and stored in a
    bounded cache. This gives the same ids as encoding the full text, in about a quarter of the time.
    """

    def __init__(self, tokenizer_json: str, by_word: bool):
        self._tokenizer = Tokenizer.from_str(tokenizer_json)
        self._by_word = by_word
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()
        vocabulary = self._tokenizer.get_vocab()
        # A byte-level vocabulary represents each byte as one character.
        self._token_bytes = np.bincount(
            list(vocabulary.values()), list(map(len, vocabulary))
        ).astype(np.int64)
        self._words = pa.array([], pa.binary())
        self._word_ids = pa.array([], _TOKEN_IDS_TYPE)

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return the concatenated token ids and the token count of each text. Null texts have no tokens."""
        texts = texts.fill_null("")
        if not self._by_word:
            encodings = self._tokenizer.encode_batch_fast(
                texts.to_pylist(), add_special_tokens=False
            )
            ids = pa.array([encoding.ids for encoding in encodings], _TOKEN_IDS_TYPE)
            return ids.values.to_numpy(), np.diff(ids.offsets.to_numpy())

        data, text_offsets = get_bytes_and_offsets(texts)
        is_boundary = np.zeros(len(data) + 1, bool)
        is_boundary[:-2] = (data[:-1] == ord(" ")) & _IS_NON_SPACE_LEAD_BYTE[data[1:]]
        is_boundary[text_offsets - 1] = False
        is_boundary[text_offsets] = True
        punctuation_offsets = np.flatnonzero(_IS_MARK[data])
        is_boundary[punctuation_offsets[_IS_LETTER[data[punctuation_offsets - 1]]]] = (
            True
        )
        word_offsets = np.flatnonzero(is_boundary)
        words = as_binary_array(data, word_offsets).dictionary_encode()
        ids = self._recall(words.dictionary).take(words.indices)
        return ids.values.to_numpy(), np.diff(
            ids.offsets.to_numpy()[np.searchsorted(word_offsets, text_offsets)]
        )

    def _recall(self, words: pa.Array) -> pa.Array:
        cache_indices = pc.index_in(words, self._words).fill_null(-1).to_numpy().copy()
        uncached_words = words.filter(cache_indices < 0)
        cache_indices[cache_indices < 0] = len(self._words) + np.arange(
            len(uncached_words)
        )
        word_ids = pa.concat_arrays(
            [self._word_ids, self._encode_words(uncached_words)]
        )
        if (
            self._words.nbytes + uncached_words.nbytes + word_ids.nbytes
            <= _MAX_CACHE_BYTES
        ):
            self._words, self._word_ids = (
                pa.concat_arrays([self._words, uncached_words]),
                word_ids,
            )
        return word_ids.take(cache_indices)

    def _encode_words(self, words: pa.Array) -> pa.Array:
        id_batches = (
            self._tokenizer.encode_batch_fast(
                [batch], is_pretokenized=True, add_special_tokens=False
            )[0].ids
            for batch in batched(
                words.cast(pa.string()).to_numpy(zero_copy_only=False), _WORDS_PER_CALL
            )
        )
        ids = np.fromiter(chain.from_iterable(id_batches), np.uint32)
        offsets = np.searchsorted(
            bounds(self._token_bytes[ids]), get_bytes_and_offsets(words)[1]
        )
        return pa.ListArray.from_arrays(offsets.astype(np.int32), ids)
