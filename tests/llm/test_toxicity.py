import os
import random
import string
import zlib

import pytest

from shelfrank.core.frames import create_small_df
from shelfrank.llm import queries, toxicity
from tests.llm.corpus import (
    EDGE_CASE_DOCUMENTS,
    to_multiset,
    documents,
    generate_text,
    with_conflicting_columns,
    write_tables,
)

LABEL_SCHEMA = "doc_id bigint, toxic int"

# Synthetic XOR pattern: each epithet is toxic with only one group, so single terms cannot linearly separate the labels.
PHRASES = [
    ("zorkish wumps", 1),
    ("vrexy quibs", 1),
    ("zorkish quibs", 0),
    ("vrexy wumps", 0),
] + [("", 0)] * 6


def make_labelled_examples(first_id, n_rows):
    samples = enumerate(random.Random(first_id).choices(PHRASES, k=n_rows), first_id)
    return [
        (n, f"{generate_text(n, 30)} {phrase}, {generate_text(-n, 10)}", toxic)
        for n, (phrase, toxic) in samples
    ]


def generate_random_words(seed, n_words):
    rng = random.Random(seed)
    return " ".join(
        "".join(rng.choices(string.ascii_lowercase, k=8)) for _ in range(n_words)
    )


@pytest.fixture(scope="module")
def model(spark):
    rows = make_labelled_examples(100, 1500)
    labels = [(doc_id, toxic) for doc_id, _, toxic in rows] + [
        (None, 1),
        (1, 0),
        (2, None),
        (7, 0),
        (7, 0),
        (99, 1),
    ]
    docs_df = with_conflicting_columns(
        documents(spark, [row[:2] for row in rows] + EDGE_CASE_DOCUMENTS)
    )
    return toxicity.fit_toxicity(
        docs_df,
        with_conflicting_columns(create_small_df(spark, labels, LABEL_SCHEMA)),
        max_examples=1200,
    )


def test_term_interactions_generalize_to_unseen_texts(spark, model):
    rows = make_labelled_examples(5000, 300)
    scored_df = toxicity.score_toxicity(
        documents(spark, [row[:2] for row in rows]), model
    )
    assert dict(scored_df.select("doc_id", "predicted").collect()) == {
        doc_id: toxic for doc_id, _, toxic in rows
    }


@pytest.mark.parametrize(
    "phrases",
    [PHRASES[:4], [("zorkish", 1), ("wumps", 1), ("zorkish wumps", 0), ("", 0)]],
)
def test_learns_interactions_between_individually_uninformative_terms(spark, phrases):
    rows = [
        (n, f"{generate_text(n, 30)} {phrase}", toxic)
        for n, (phrase, toxic) in enumerate(phrases * 200)
    ]
    docs_df = documents(spark, [row[:2] for row in rows])
    labels = [(n, toxic) for n, _, toxic in rows]
    model = toxicity.fit_toxicity(
        docs_df, create_small_df(spark, labels[:600], LABEL_SCHEMA)
    )
    assert dict(
        toxicity.score_toxicity(docs_df, model).select("doc_id", "predicted").collect()
    ) == dict(labels)


def test_learns_interactions_despite_many_higher_frequency_terms(spark):
    filler = generate_random_words(0, 600)
    rows = [
        (n, f"{filler} {phrase}", toxic)
        for n, (phrase, toxic) in enumerate(PHRASES[:4] * 100)
    ]
    docs_df = documents(spark, [row[:2] for row in rows])
    labels = [(n, toxic) for n, _, toxic in rows]
    model = toxicity.fit_toxicity(
        docs_df, create_small_df(spark, labels[:320], LABEL_SCHEMA)
    )
    assert len(
        set(to_multiset(toxicity.score_toxicity(docs_df, model), "doc_id", "predicted"))
        & set(labels)
    ) == len(rows)


def test_feature_selection_keeps_individually_predictive_terms(spark):
    docs_df = documents(
        spark, [(n, generate_random_words(n % 2, 1000)) for n in range(40)]
    )
    model = toxicity.fit_toxicity(
        docs_df, create_small_df(spark, [(n, n % 2) for n in range(40)], LABEL_SCHEMA)
    )
    assert len(model.hashes) > 7900


def test_keeps_edge_case_rows_and_detects_toxicity_at_end_of_long_text(spark, model):
    docs_df = with_conflicting_columns(
        documents(
            spark,
            [*EDGE_CASE_DOCUMENTS, (9, generate_text(1, 50_000) + " ZORKISH wumps!")],
        )
    )
    assert to_multiset(toxicity.drop_toxic(docs_df, model)) == to_multiset(
        with_conflicting_columns(documents(spark, EDGE_CASE_DOCUMENTS))
    )
    scores = dict(
        toxicity.score_toxicity(docs_df, model).select("doc_id", "score").collect()
    )
    assert 0 < scores[1] == scores[2] == scores[3] < 0.5


@pytest.mark.parametrize(
    ("labels", "low", "high"),
    [([], 0.249, 0.251), ([(4, 0)], 0, 0.25), ([(4, 1), (4, 0)], 0.5, 1)],
)
def test_score_is_constant_with_at_most_one_labelled_document(spark, labels, low, high):
    docs_df = documents(spark, EDGE_CASE_DOCUMENTS[:8])
    model = toxicity.fit_toxicity(docs_df, create_small_df(spark, labels, LABEL_SCHEMA))
    ((score,),) = to_multiset(toxicity.score_toxicity(docs_df, model), "score")
    assert low < score < high


def test_held_out_accuracy(spark):
    data_dir = f"{os.environ['TEST_DATA_DIR']}/sf0.1"
    scored_df = queries.toxicity_scores(spark, data_dir).where("held_out")
    labelled_pdf = scored_df.join(
        queries.read_corpus_table(spark, data_dir, "labels"), "doc_id"
    ).toPandas()
    assert labelled_pdf.query("toxic == 0").predicted.mean() < 0.005
    assert labelled_pdf.query("toxic == 1 and quality == 1").predicted.mean() > 0.95
    # Some garbled documents keep their toxic label although no toxic term remains in their text.
    assert labelled_pdf.query("toxic == 1").predicted.mean() > 0.9


def test_held_out_labels_do_not_leak_into_training(spark, tmp_path_factory):
    rows = make_labelled_examples(100, 300)
    scores = []
    for flip in (False, True):
        labels = [
            (n, toxic ^ (flip and zlib.crc32(str(n).encode()) % 5 == 0))
            for n, _, toxic in rows
        ]
        data_dir = write_tables(
            tmp_path_factory.mktemp("labels"),
            documents=[row[:2] for row in rows],
            labels=labels,
        )
        scores.append(to_multiset(queries.toxicity_scores(spark, data_dir)))
    assert scores[0] == scores[1]
