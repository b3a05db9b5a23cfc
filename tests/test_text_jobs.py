"""Tests for the invariants of model- or seed-dependent jobs, using brute-force checks and held-out rows."""

import math
import re
from collections import Counter
from itertools import product

import numpy as np
import pandas as pd
import pytest

from shelfrank.functions.labels import SENTIMENTS
from shelfrank.operators.cleaning import REVIEW_KEY
from shelfrank.operators.topic_model import fit_topic_model
from shelfrank.operators.topics import TOPIC_STOP_WORDS
from tests.support import run_sql_definition, macro_f1, same_group_lift

all_datasets = pytest.mark.parametrize("dataset", ["tiny", "small", "awkward"])
both_datasets = pytest.mark.parametrize("dataset", ["small", "awkward"])

RATING_TO_SENTIMENT = {
    1: "negative",
    2: "negative",
    3: "neutral",
    4: "positive",
    5: "positive",
}


@pytest.fixture
def per_review(result, datasets, dataset):
    """Return a function that joins a query's output to the clean reviews, asserting one row per review."""

    def join_with_reviews(query: str) -> pd.DataFrame:
        clean_reviews = run_sql_definition("clean_reviews", datasets[dataset])
        actual = result(query, dataset)
        joined = clean_reviews.merge(actual, validate="1:1")
        assert len(joined) == len(clean_reviews) == len(actual)
        return joined

    return join_with_reviews


@both_datasets
def test_shuffle_is_a_gapless_permutation(per_review, dataset):
    reviews = per_review("shuffle_reviews")
    assert sorted(reviews.shuffled_pos) == list(range(1, len(reviews) + 1))
    assert abs(reviews.shuffled_pos.corr(reviews.src_pos.rank())) < 5 / math.sqrt(
        len(reviews)
    )


@both_datasets
def test_batches_contain_untruncated_reviews_in_shuffled_order(
    per_review, result, dataset
):
    reviews = per_review("shuffle_reviews").sort_values("shuffled_pos")
    batches = result("batch_documents", dataset)
    assert sorted(batches.batch_no) == list(
        range(1, math.ceil(len(reviews) / 1000) + 1)
    )
    for batch in batches.itertuples():
        members = reviews[(batch.batch_no - 1) * 1000 :][:1000]
        instruction, texts = batch.prompt.split("\n\n", 1)
        assert (list(batch.members), batch.n_reviews) == (
            list(members.src_pos),
            len(members),
        )
        assert texts == "\n".join(members.name_title_text) and "six" in instruction


@both_datasets
def test_batch_topics_are_product_types_with_exact_mention_counts(
    per_review, result, datasets, dataset
):
    def extract_terms(text: str) -> set[str]:
        words = "".join(
            char if char.isalpha() else " " for char in text.lower()
        ).split()
        ngrams = [
            words[start : start + size]
            for size in (1, 2)
            for start in range(len(words))
        ]
        return {
            " ".join(ngram)
            for ngram in ngrams
            if all(len(word) >= 3 and word not in TOPIC_STOP_WORDS for word in ngram)
        }

    reviews = per_review("shuffle_reviews")
    actual = result("batch_topics", dataset)
    # A listing's last search key starts with its product type. Topic extraction never sees the keys, so they serve as ground truth.
    product_keys = pd.read_parquet(
        f"{datasets[dataset]}/raw_reviews.parquet"
    ).product_keys
    product_types = set(
        product_keys.str.replace(" ", "").str.extract(r"([a-z]+)/[^/]*$")[0]
    )
    for batch_no, batch in reviews.groupby((reviews.shuffled_pos - 1) // 1000 + 1):
        mentions = Counter(
            term for text in batch.name_title_text for term in extract_terms(text)
        )
        topics = actual[actual.batch_no == batch_no]
        assert sorted(topics.topic_no) == [1, 2, 3, 4, 5, 6] and topics.topic.is_unique
        assert list(topics.n_mentions) == [mentions[topic] for topic in topics.topic]
        assert (
            set(topics.n_reviews) == {len(batch)}
            and topics.n_mentions.min() >= len(batch) / 100
        )
        assert set(topics.topic.str.replace(" ", "")) <= product_types


@all_datasets
def test_embeddings_are_normalized_and_cluster_by_product(per_review, dataset):
    reviews = per_review("embed_reviews")
    norms = np.linalg.norm(np.stack(reviews.embedding), axis=1)
    assert (np.isclose(norms, 1, atol=1e-5) | (norms == 0)).all()
    assert (
        reviews.embedding.map(bytes).groupby(reviews.name_title_text).nunique().max()
        == 1
    )
    reviews = reviews.dropna(subset="product_id")
    vectors = np.stack(reviews.embedding)
    product_codes = reviews.product_id.factorize()[0]
    similarities = vectors @ vectors.T
    same_product = product_codes[:, None] == product_codes
    assert (
        similarities[same_product & ~np.eye(len(reviews), dtype=bool)].mean()
        >= similarities[~same_product].mean() + 0.1
    )


@all_datasets
def test_discovered_categories_align_with_products(per_review, result, dataset):
    reviews = per_review("categorize_reviews")
    assert reviews.category.nunique() <= 6 and reviews.category.str.strip().all()
    assert same_group_lift(reviews, "category") >= 0.3
    categories = result("discovered_categories", dataset).sort_values("entry_id")
    category_vectors = np.stack(categories.embedding).astype(float)
    review_vectors = np.stack(
        per_review("embed_reviews").set_index("src_pos").embedding[reviews.src_pos]
    )
    similarities = (
        review_vectors
        @ (category_vectors / np.linalg.norm(category_vectors, axis=1, keepdims=True)).T
    )
    assert list(reviews.category) == list(
        categories.category.iloc[similarities.argmax(axis=1)]
    )
    assert reviews.cosine.to_numpy() == pytest.approx(
        similarities.max(axis=1), abs=1e-6
    )


@all_datasets
def test_topic_distributions(per_review, dataset):
    reviews = per_review("discover_review_topics")
    distributions = np.stack(reviews.topic_shares)
    assert (
        distributions.shape[1] == 6
        and distributions.min() >= 0
        and distributions.sum(axis=1) == pytest.approx(1)
    )
    assert list(reviews.main_topic) == list(distributions.argmax(axis=1))
    corpus = "\n".join(reviews.name_title_text).lower()
    for _, topic_reviews in reviews.groupby("main_topic"):
        (words,) = set(topic_reviews.topic_words.map(tuple))
        assert len(set(words)) == 5 and all(word in corpus for word in words)
    assert dataset == "awkward" or same_group_lift(reviews, "main_topic") >= 0.3


def test_topic_model_uses_every_word_of_large_vocabulary(spark):
    # Three themes with 4,000 distinct synthetic words each; only the first half of the texts get their theme's keywords appended.
    rng = np.random.default_rng(0)
    vocabulary = ["".join(letters) for letters in product("bcdfghjklmnp", repeat=4)]
    theme_words = np.reshape(vocabulary[:12_000], (3, -1))
    texts = [
        (
            i % 3,
            " ".join(
                [
                    *rng.choice(theme_words[i % 3], 8),
                    *theme_words[i % 3][: 4 * (i < 6000)],
                ]
            ),
        )
        for i in range(12_000)
    ]
    doc_topics = fit_topic_model(
        spark.createDataFrame(texts, ["theme", "text"]), "text"
    ).rows.toPandas()
    assert np.stack(doc_topics.topic_shares).max(axis=1).min() > 1 / 6 + 0.05
    assert pd.crosstab(doc_topics.main_topic, doc_topics.theme).max(
        axis=1
    ).sum() > 0.9 * len(texts)


@all_datasets
def test_sentiment_labels(per_review, dataset):
    reviews = per_review("label_review_sentiment")
    assert list(reviews.model_input) == [
        text.strip()[:1000] for text in reviews.review_title + " " + reviews.review_text
    ]
    assert set(reviews.sentiment) <= set(SENTIMENTS) and set(
        reviews.sentiment[reviews.model_input == ""]
    ) <= {"neutral"}
    assert reviews.groupby("model_input").sentiment.nunique().max() == 1
    eval_set = reviews[reviews.rating.between(1, 5)]
    assert (
        dataset == "awkward"
        or macro_f1(eval_set.rating.map(RATING_TO_SENTIMENT), eval_set.sentiment) >= 0.7
    )


@both_datasets
def test_each_distinct_text_is_scored_once(result, datasets, dataset):
    actual = result("classify_with_confidence", dataset)
    expected = run_sql_definition("export_sentiment_confidence", datasets[dataset])
    assert sorted(zip(actual.src_pos, actual.merged_text)) == sorted(
        zip(expected.src_pos, expected.merged_text)
    )
    assert actual.confidence.between(1 / 3, 1).all() and set(actual.sentiment) == set(
        SENTIMENTS
    )


def test_confidence_is_calibrated_on_held_out_labels(result, datasets):
    star_labels = run_sql_definition("export_sentiment_confidence", datasets["small"])[
        ["src_pos", "star_label"]
    ]
    eval_set = (
        result("classify_with_confidence", "small")
        .merge(star_labels.dropna())
        .eval("right = sentiment == star_label")
    )
    bins = eval_set.groupby(pd.qcut(eval_set.confidence, 5), observed=True)[
        ["confidence", "right"]
    ].mean()
    assert bins.right.to_numpy() == pytest.approx(bins.confidence.to_numpy(), abs=0.08)
    assert bins.right.iloc[0] + 0.2 < bins.right.iloc[-1]


@pytest.mark.parametrize(
    ("dataset", "lowest"), [("tiny", 0.55), ("small", 0.7), ("awkward", 0)]
)
def test_sentiment_classifier_on_held_out_reviews(per_review, dataset, lowest):
    reviews = per_review("train_sentiment_classifier")
    assert list(reviews.held_out) == list(reviews.src_pos % 5 == 0)
    assert list(reviews.star_label) == [
        RATING_TO_SENTIMENT.get(rating) for rating in reviews.rating
    ]
    probabilities = reviews[[f"p_{name}" for name in SENTIMENTS]].to_numpy()
    assert probabilities.min() >= 0 and probabilities.sum(axis=1) == pytest.approx(1)
    assert list(reviews.sentiment) == [
        SENTIMENTS[i] for i in probabilities.argmax(axis=1)
    ]
    eval_set = reviews[reviews.held_out].dropna(subset="star_label")
    assert macro_f1(eval_set.star_label, eval_set.sentiment) >= lowest


@pytest.mark.parametrize(
    ("dataset", "lowest"), [("tiny", 0.7), ("small", 0.8), ("awkward", 0.6)]
)
def test_category_classifier_on_held_out_reviews(per_review, dataset, lowest):
    reviews = per_review("train_category_classifier")
    assert set(reviews.predicted_category) <= set(
        reviews.vector_category[~reviews.held_out].dropna()
    )
    eval_set = reviews[reviews.held_out].dropna(subset="vector_category")
    assert (eval_set.vector_category == eval_set.predicted_category).mean() >= lowest


@both_datasets
def test_summary_prompts(result, datasets, dataset):
    actual = result("summary_prompts", dataset)
    truncated_evidence = run_sql_definition("evidence_cuts", datasets[dataset])
    joined = actual.merge(truncated_evidence).merge(
        run_sql_definition("pick_best_worst", datasets[dataset])
    )
    assert (
        len(joined) == len(actual) == len(truncated_evidence)
        and joined.n_negative_lost.any()
    )
    for row in joined.itertuples():
        user_message = re.fullmatch(
            r"<\|system\|>\n.*?\n<\|user\|>\n(.*)\n<\|assistant\|>\n",
            row.prompt,
            re.DOTALL,
        )[1]
        expected_parts = (
            f"Product: {row.product_name}",
            f"Category: {row.category}",
            row.evidence_cut,
            "50 words",
        )
        assert all(part in user_message for part in expected_parts)


@both_datasets
def test_extractive_summaries_quote_evidence(result, datasets, dataset):
    evidence = run_sql_definition("select_evidence", datasets[dataset]).merge(
        run_sql_definition("clean_reviews", datasets[dataset])
    )
    actual = result("extract_product_summaries", dataset)
    assert sorted(actual.product_id) == sorted(
        run_sql_definition("pick_best_worst", datasets[dataset]).product_id
    )

    def get_sentences(product_id: str, sentiment: str) -> set[str]:
        texts = evidence.review_text[
            (evidence.product_id == product_id) & (evidence.sentiment == sentiment)
        ]
        return {
            sentence.strip()
            for text in texts
            for sentence in re.split(r"(?<=[.!?])\s+", text)
        } - {""}

    for row in actual.itertuples():
        positive = get_sentences(row.product_id, "positive")
        negative = get_sentences(row.product_id, "negative")
        quotes = [*row.praise, *row.complaints]
        assert (
            row.summary == " ".join(quotes)
            and len(row.summary.split()) <= 50
            and len(set(quotes)) == len(quotes)
        )
        for selected, candidates, opposing in (
            (row.praise, positive, negative),
            (row.complaints, negative, positive),
        ):
            assert set(selected) <= candidates
            assert len(selected) or not any(
                len(sentence.split()) <= 25 for sentence in candidates - opposing
            )


@both_datasets
def test_report_from_files_alone(result, dataset):
    report = result("report_from_files_alone", dataset)
    reviews = result("prepare_review_files", dataset)
    assert (
        "best" in set(report.side)
        and report.category.nunique() <= 6
        and report.summary.str.len().min() > 0
    )
    assert set(report.product_name) <= set(reviews.product_name)
    for text in report.summary_reviews_string:
        assert text == "" or text.startswith(tuple(reviews.name_title_text))


@both_datasets
def test_sample_returns_five_distinct_reviews(result, datasets, dataset):
    actual = result("sample_reviews", dataset)
    clean_reviews, labels = (
        run_sql_definition(name, datasets[dataset])
        for name in ("clean_reviews", "resolve_sentiment")
    )
    labelled_reviews = clean_reviews.merge(labels, "left")
    assert (
        sorted(actual.merge(labelled_reviews).sample_no) == [1, 2, 3, 4, 5]
        and actual.src_pos.is_unique
    )


@both_datasets
def test_review_ids_are_unique_per_review_key(result, datasets, dataset):
    raw_reviews = pd.read_parquet(f"{datasets[dataset]}/raw_reviews.parquet")
    actual = result("stable_review_keys", dataset)
    reviews_by_key = raw_reviews.groupby(list(REVIEW_KEY), dropna=False)
    expected = reviews_by_key.agg(
        {"src_pos": ["min", "max", "size"], "src_file": "nunique"}
    )
    assert sorted(map(tuple, actual.drop(columns="review_id").to_numpy())) == sorted(
        map(tuple, expected.to_numpy())
    )
    assert actual.review_id.is_unique and set(actual.review_id.str.len()) == {64}


@both_datasets
def test_distinct_author_estimate_is_exact_at_low_cardinality(
    result, datasets, dataset
):
    usernames = (
        pd.read_parquet(f"{datasets[dataset]}/raw_reviews.parquet")
        .groupby("product_id")
        .username
    )
    actual = result("approx_product_reviewers", dataset).set_index("product_id")
    assert actual.n_rows.to_dict() == usernames.size().to_dict()
    assert actual.approx_reviewers.to_dict() == usernames.nunique().to_dict()


@both_datasets
def test_length_percentiles(result, datasets, dataset):
    clean_reviews = run_sql_definition("clean_reviews", datasets[dataset])
    actual = result("approx_text_lengths", dataset)
    assert len(actual) == 5 * clean_reviews.rating.nunique()
    for row in actual.itertuples():
        lengths = (
            (clean_reviews.review_title + " " + clean_reviews.review_text)[
                clean_reviews.rating == row.rating
            ]
            .str.strip()
            .str.len()
        )
        assert (row.n_reviews, row.n_over_limit) == (
            len(lengths),
            (lengths > 1000).sum(),
        )
        assert (lengths < row.approx_length).mean() <= row.pct / 100 + 0.002
        assert (lengths <= row.approx_length).mean() >= row.pct / 100 - 0.002
