"""Small cases with hand-computed results, covering ties, nulls and boundary values. All rows are synthetic."""

import pytest

from shelfrank.plans import named_queries
from tests import awkward
from tests.support import timestamp_at, make_reply, review, collect_sorted_rows

VECTOR = [1.0] * 32


@pytest.fixture
def run(spark, tmp_path):
    return lambda query, **tables: named_queries()[query](
        spark, awkward.write_input_tables(tmp_path, tables)
    )


def approx_rows(*rows: tuple) -> list:
    return [pytest.approx(row) for row in rows]


def make_call_record(
    call_id: int,
    stage: str,
    batch_no: int,
    tokens: int | None = None,
    error: str | None = None,
    hours=0,
) -> dict:
    usage = tokens and {
        "input_tokens": tokens,
        "output_tokens": None,
        "total_tokens": tokens,
    }
    request = {
        "call_id": call_id,
        "run_id": 1,
        "call_stage": stage,
        "batch_no": batch_no,
    }
    return request | {
        "called_at": timestamp_at(hours),
        "token_usage": usage,
        "error_text": error,
    }


def test_usage_ledger(run):
    failed_call = make_call_record(1, "topics", 1, 1_000_000, "busy")
    calls = [
        failed_call,
        failed_call,
        make_call_record(2, "topics", 1, 1_000_000),
        make_call_record(3, "topics", 3),
        make_call_record(4, "merge", 1, 9),
    ]
    ledger_df = run(
        "usage_ledger",
        model_calls=[
            *calls,
            make_call_record(5, "embedding", 1, 25),
            make_call_record(6, "embedding", 2, 24),
        ],
    )
    assert collect_sorted_rows(ledger_df.drop("run_id", "input_tokens")) == approx_rows(
        ("embedding", 1, 1, 0, 0, 25, 1e-6, 25, 0.5e-6),
        ("embedding", 2, 1, 0, 0, 24, 0.0, 49, 0.98e-6),
        ("topics", 1, 2, 1, 0, 2_000_000, 0.3, 2_000_000, 0.3),
        ("topics", 3, 1, 0, 0, 0, 0.0, 2_000_000, 0.3),
    )


def test_unfinished_batches(run):
    success_then_failure = [
        make_call_record(1, "topics", 1),
        make_call_record(2, "topics", 1, error="late failure", hours=1),
    ]
    tied_calls = [
        make_call_record(3, "merge", 1, error="a", hours=2),
        *[make_call_record(4, "merge", 1, error="", hours=2)] * 2,
    ]
    unfinished_df = run(
        "unfinished_batches",
        model_calls=[
            *success_then_failure,
            *tied_calls,
            make_call_record(5, "merge", 1, error="old"),
        ],
    )
    assert collect_sorted_rows(unfinished_df.drop("last_called_at")) == [
        (1, "merge", 1, 3, "")
    ]


def test_annotation_coverage(run):
    raw_reviews = [review(1), review(2), review(3), review(4, rating=None)]
    replies = [
        make_reply(1, 1, "pos"),
        make_reply(2, 1, "pos", score=None),
        make_reply(3, 2, "pos", score=None),
        make_reply(4, 9, "pos"),
    ]
    vectors = [
        {"src_pos": src_pos, "embedding": vector}
        for src_pos, vector in ((1, VECTOR), (2, VECTOR), (4, None))
    ]
    coverage_df = run(
        "annotation_coverage",
        raw_reviews=raw_reviews,
        sentiment_replies=replies,
        review_vectors=vectors,
    )
    assert collect_sorted_rows(coverage_df) == [
        ("sentiment", 3, 1, 1, 1, 0, 1),
        ("vector", 3, 2, 0, 1, 1, 0),
    ]


def test_model_backlog(run):
    raw_reviews = [
        *map(review, range(17)),
        review(17, review_title=" ", review_text="é" * 1200),
    ]
    vectors = [
        {"src_pos": src_pos, "embedding": VECTOR[: 32 - src_pos // 17]}
        for src_pos in range(18)
    ]
    backlog_df = run(
        "model_backlog",
        raw_reviews=raw_reviews,
        sentiment_replies=[make_reply(1, 0, "pos")],
        review_vectors=vectors,
    )
    assert collect_sorted_rows(backlog_df) == [
        *(
            ("sentiment", src_pos, 1, f"Title Text {src_pos}")
            for src_pos in range(1, 17)
        ),
        ("sentiment", 17, 2, "é" * 1000),
        ("vector", 17, 1, "Name: Lamp Title:   Review: " + "é" * 1200),
    ]


def test_cleaning_audit(run):
    first_file = [review(1, rating="five"), review(2, product_name="nan")]
    first_file.append(review(3, review_title=None, product_name=None))
    second_file = [
        review(4, review_text="Text 1", src_file="b.csv"),
        review(5, src_file="b.csv"),
    ]
    audit_df = run("cleaning_audit", raw_reviews=first_file + second_file)
    assert collect_sorted_rows(audit_df) == [
        ("a.csv", 3, 0, 2, 1, 0),
        ("b.csv", 2, 1, 0, 0, 1),
    ]


def test_lexicon_sentiment(run):
    texts = [
        "GOOD, good; not... bad",
        "never good",
        "good bad bad",
        None,
        "x" * 508 + " good",
        "goodness",
    ]
    raw_reviews = [
        review(src_pos, review_text=text) for src_pos, text in enumerate(texts)
    ]
    terms = [{"term": "good", "polarity": 2}, {"term": "bad", "polarity": -1}]
    assert collect_sorted_rows(
        run("lexicon_sentiment", raw_reviews=raw_reviews, sentiment_words=terms)
    ) == [
        (0, 3, 5, "positive"),
        (1, 1, -2, "negative"),
        (2, 3, 0, "neutral"),
        *((src_pos, 0, 0, "neutral") for src_pos in (3, 4, 5)),
    ]


def test_confusion_matrix(run):
    raw_reviews = [
        review(src_pos, rating=rating)
        for src_pos, rating in enumerate(["5", "4", "4", "5", "0"])
    ]
    replies = [
        make_reply(1, 0, "positive"),
        make_reply(2, 1, "positive"),
        make_reply(3, 2, "negative"),
        make_reply(4, 4, "positive"),
    ]
    nonzero_cells = {
        ("positive", "positive"): (2, 0.5),
        ("positive", "negative"): (1, 0.25),
        ("positive", "nan"): (1, 0.25),
        ("nan", "positive"): (1, 1.0),
    }
    labels = ("nan", "negative", "positive")
    expected = [
        (actual, predicted, *nonzero_cells.get((actual, predicted), (0, 0.0)))
        for actual in labels
        for predicted in labels
    ]
    assert (
        collect_sorted_rows(
            run("confusion_matrix", raw_reviews=raw_reviews, sentiment_replies=replies)
        )
        == expected
    )


def test_confidence_calibration(run):
    cases = [("5", 1.0), ("1", 0.9), ("4", 0.5), ("4", 0.59), ("0", 0.5), ("5", 1.5)]
    raw_reviews = [
        review(src_pos, rating=rating) for src_pos, (rating, _) in enumerate(cases)
    ]
    replies = [
        make_reply(src_pos, src_pos, "positive", score=score)
        for src_pos, (_, score) in enumerate(cases)
    ]
    assert collect_sorted_rows(
        run(
            "confidence_calibration", raw_reviews=raw_reviews, sentiment_replies=replies
        )
    ) == approx_rows(
        ("positive", 5, 2, 0.545, 1.0, 1.0, 0.75),
        ("positive", 9, 2, 0.95, 0.5, 0.5, 0.5),
    )


def test_monthly_product_trend(run):
    cases = [
        ("2022-12-31T23:00-05:00", "5"),
        ("2022-12", "2"),
        ("2023-03-01", "1"),
        ("2023-13-01", "5"),
        (None, "5"),
    ]
    raw_reviews = [
        review(src_pos, review_date=date, rating=rating)
        for src_pos, (date, rating) in enumerate(cases)
    ]
    replies = [
        make_reply(1, 0, "positive"),
        make_reply(2, 2, "negative"),
        make_reply(3, 3, "positive"),
    ]
    assert collect_sorted_rows(
        run("monthly_product_trend", raw_reviews=raw_reviews, sentiment_replies=replies)
    ) == [
        ("lamp", "2022-12", 2, 3.5, 0.5, None, 0.5),
        ("lamp", "2023-03", 1, 1.0, -1.0, 0.5, 0.0),
    ]


def test_compare_score_weights(run):
    # Product d has 70% of the reviews. The first weighting values this above an extra star; the second ignores it.
    product_ratings = list(zip("abcdefg", "5543321")) * 5 + [("d", "3")] * 65
    comparison_df = run(
        "compare_score_weights",
        raw_reviews=[
            review(src_pos, product_id=product_id, rating=rating)
            for src_pos, (product_id, rating) in enumerate(product_ratings)
        ],
        review_vectors=[
            {"src_pos": src_pos, "embedding": VECTOR}
            for src_pos in range(len(product_ratings))
        ],
        category_vectors=[
            {"entry_id": 1, "list_size": 6, "category": "Lamps", "embedding": VECTOR}
        ],
    )
    assert collect_sorted_rows(comparison_df.drop("category")) == [
        ("a", 1, 1, 0, "best", "best"),
        ("b", 1, 1, 0, "best", "best"),
        ("c", 3, 2, 1, "best", "best"),
        ("d", 2, 3, -1, "best", "best"),
        ("e", 4, 3, 1, "worst", "best"),
        ("f", 5, 4, 1, "worst", "worst"),
        ("g", 6, 5, 1, "worst", "worst"),
    ]


def test_summary_grounding_audit(run):
    raw_reviews = [
        review(1, review_text="GOOD light, bad bad"),
        review(2, product_name="Bad Lamp"),
        review(3, rating=None),
    ]
    texts = {
        "lamp": "Great, great lamp; good light.",
        "unknown": "Bad but good",
        "blank": "ok",
    }
    drafts = [
        {"draft_id": 1, "product_id": product_id, "draft_text": text}
        for product_id, text in texts.items()
    ]
    terms = [
        {"term": term, "polarity": polarity}
        for term, polarity in (("good", 1), ("great", 2), ("bad", -1))
    ]
    assert collect_sorted_rows(
        run(
            "summary_grounding_audit",
            raw_reviews=raw_reviews,
            summary_drafts=drafts,
            sentiment_words=terms,
        )
    ) == [
        ("blank", 0, None, [], 0, False),
        ("lamp", 2, 0.75, ["great"], 1, True),
        ("unknown", 0, 0.0, ["good"], 0, False),
    ]
