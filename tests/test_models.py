"""Tests for jobs that call a user-supplied model, using stub models."""

import math
import re

import pytest

from shelfrank.jobs import training
from shelfrank.operators import topics
from shelfrank.operators.cleaning import clean_reviews
from shelfrank.plans import model_runs, named_queries
from shelfrank.sources.store import Table
from tests import awkward
from tests.support import run_sql_definition, make_input_df, review, collect_sorted_rows


@pytest.fixture
def saved(spark, tmp_path):
    return lambda name: Table(spark, f"{tmp_path}/{name}").read()


@pytest.fixture(scope="module")
def raw(spark):
    rows = [
        review(
            src_pos,
            product_id=product,
            product_name=product,
            review_text=f"A {adjective} {product}, {src_pos}.",
            rating=rating,
        )
        for src_pos, (product, adjective, rating) in enumerate(
            [("lamp", "good", "5"), ("kettle", "bad", "1")] * 15
        )
    ]
    return make_input_df(
        spark, "raw_reviews", [*rows, review(99, review_title=" ", review_text="")]
    )


@pytest.fixture(scope="module")
def reviews(raw):
    return clean_reviews(raw)


def test_consolidation_writes_merge_requests_and_reports_runs_without_topics(
    spark, datasets, tmp_path, saved
):
    model_runs.consolidate_categories(spark, datasets["awkward"], str(tmp_path))
    requests_df = saved("merge_requests")
    assert collect_sorted_rows(requests_df) == collect_sorted_rows(
        model_runs.category_merge_requests(spark, datasets["awkward"])
    )
    prompts = dict(collect_sorted_rows(requests_df, "run_id", "prompt"))
    parsed_topics = run_sql_definition(
        "parse_topic_replies", datasets["awkward"]
    ).query("call_stage == 'topics'")
    for (run_id, topic), n_batches in (
        parsed_topics.groupby(["run_id", parsed_topics.topic.str.lower()])
        .batch_no.nunique()
        .items()
    ):
        assert f"\n{topic} ({n_batches})" in prompts[run_id]
    assert collect_sorted_rows(saved("runs_without_topics"), "run_id") == [(4,)]


def test_discovered_categories_include_empty_categories(spark, tmp_path):
    input_dir = awkward.write_input_tables(
        tmp_path,
        {"raw_reviews": [review(1, review_text="Bright desk lamp, warm light")]},
    )
    assert collect_sorted_rows(
        named_queries()["discovered_categories"](spark, input_dir), "n_reviews"
    ) == [(0,)] * 5 + [(1,)]


def test_class_probabilities_are_uniform_without_ratings(reviews, tmp_path):
    unrated_df = reviews.selectExpr(
        "src_pos", "review_title", "review_text", "0 AS rating"
    )
    scored_df = training.train_sentiment(unrated_df, str(tmp_path))
    actual = set(
        collect_sorted_rows(
            scored_df, "p_negative", "p_neutral", "p_positive", "sentiment"
        )
    )
    assert actual == {(1 / 3, 1 / 3, 1 / 3, "negative")}
