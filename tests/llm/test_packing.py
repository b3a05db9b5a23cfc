import random
from collections import Counter, defaultdict

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from shelfrank.llm import packing
from shelfrank.llm.token_ids import Encoder, splits_at_spaces
from tests.llm.corpus import (
    EDGE_CASE_DOCUMENTS,
    to_multiset,
    documents,
    generate_text,
    with_conflicting_columns,
)

BYTE_BPE_FILE = "byte_bpe_50k.json"


@pytest.mark.parametrize(
    ("name", "by_word"), [(BYTE_BPE_FILE, True), ("word_bpe_49k.json", False)]
)
def test_token_ids_match_full_text_tokenization(name, by_word):
    tokenizer_json = packing.resolve_tokenizer_path(name).read_text(encoding="utf-8")
    assert splits_at_spaces(tokenizer_json) == by_word
    fragments = [
        *"    \n\t\r\x0b\x1c\x85\xa0\u1680\u2003\u2028\u3000\ufeff\x00'.,?1aZéя語😀",
        "'s",
        "the",
        "<|endoftext|>",
    ]
    rng = random.Random(0)
    encoder = Encoder(tokenizer_json, by_word)
    tokenizer = Tokenizer.from_str(tokenizer_json)
    for n_texts in (0, 1500, 1500):
        texts = [
            None,
            "",
            *(
                "".join(rng.choices(fragments, k=rng.randrange(12)))
                for _ in range(n_texts)
            ),
        ]
        ids, counts = encoder.encode(pa.array(["skipped", *texts])[1:])
        actual = [
            token_ids.tolist() for token_ids in np.split(ids, np.cumsum(counts)[:-1])
        ]
        assert actual == [
            tokenizer.encode(text or "", add_special_tokens=False).ids for text in texts
        ]


@settings(max_examples=200, deadline=None, database=None)
@given(st.lists(st.integers(1, 20), max_size=80))
def test_plan_slots_matches_best_fit_decreasing(lengths):
    expected = []
    for length in sorted(lengths, reverse=True):
        candidate_bins = [
            index for index, used in enumerate(expected) if used + length <= 20
        ]
        if candidate_bins:
            expected[max(candidate_bins, key=expected.__getitem__)] += length
        else:
            expected.append(length)
    actual = Counter()
    for slots in packing.plan_slots(Counter(lengths), 20):
        for index in range(slots.end_rank - slots.first_rank):
            actual[slots.first_sequence + index // slots.per_sequence] += slots.length
    assert sorted(actual.values()) == sorted(expected) and sorted(actual) == list(
        range(len(expected))
    )


def test_packing_includes_each_token_once_without_gaps(spark):
    capacity = 64
    path = packing.resolve_tokenizer_path(BYTE_BPE_FILE)
    rows = EDGE_CASE_DOCUMENTS + [
        (100 + n, generate_text(n, n % 40)) for n in range(200)
    ]
    rows += [(n, " a" * n) for n in (62, 63, 64, 127)]
    tokenizer = Tokenizer.from_file(str(path))
    expected = Counter()
    for doc_id, text, *_ in rows:
        ids = np.array(
            [*tokenizer.encode(text or "", add_special_tokens=False).ids, 2], "<u4"
        )
        ends = range(len(ids), 0, -capacity)[::-1]
        for piece, (start, end) in enumerate(zip([0, *ends], ends)):
            expected[doc_id, piece, start, end - start, ids[start:end].tobytes()] += 1

    pieces_df = packing.chunk_documents(
        with_conflicting_columns(documents(spark, rows)), path, capacity, 2
    )
    packed_df = packing.place_pieces(
        pieces_df.selectExpr("*", "'extra' AS rank", "'extra' AS offset"), capacity
    )
    assert (
        to_multiset(packed_df, "doc_id", "piece", "start", "length", "ids") == expected
    )
    sequences = defaultdict(bytes)
    for row in packed_df.orderBy("sequence_id", "offset").collect():
        assert (
            row.offset * 4 == len(sequences[row.sequence_id])
            and row.offset + row.length <= capacity
        )
        sequences[row.sequence_id] += row.ids
    assert len(sequences) <= 1.01 * sum(map(len, sequences.values())) / 4 / capacity
    assert (
        dict(
            packing.assemble_sequences(packed_df).select("sequence_id", "ids").collect()
        )
        == sequences
    )


@pytest.mark.parametrize("length", [None, 0, 21])
def test_plan_slots_rejects_invalid_piece_length(length):
    with pytest.raises(ValueError):
        packing.plan_slots({length: 1}, 20)
