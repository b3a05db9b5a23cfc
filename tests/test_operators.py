"""Example-based tests and brute-force checks for individual operators."""

import random
from itertools import accumulate, groupby

import pytest
from pyspark.sql import functions as F

from shelfrank.core import ordering
from shelfrank.operators import cleaning, linking, profiling, ranking, words
from shelfrank.operators.annotations import LabelledReviews
from shelfrank.operators.evidence import leaderboard, select_evidence
from shelfrank.plans.inputs import Inputs
from shelfrank.session import overridden
from tests.support import make_input_df, review, collect_sorted_rows

NO_COALESCE_SETTINGS = {"spark.sql.adaptive.coalescePartitions.enabled": "false"}

# Fields: category, product ID, positive/negative/neutral review counts, rating sum, recommendation count.
PRODUCTS = [
    ("A", "p1", 8, 1, 1, 45, 8),
    ("A", "p2", 3, 1, 1, 20, 3),
    ("A", "p3", 3, 1, 1, 20, 3),
    ("A", "p4", 0, 0, 5, 15, 1),
    ("A", "p5", 1, 4, 0, 10, 1),
    ("A", "p6", 4, 0, 0, 20, 4),
    ("B", "p7", 4, 2, 0, 21, 0),
    ("C", "p8", 16, 4, 2, 88, 0),
]


@pytest.fixture(scope="module")
def shop(spark) -> LabelledReviews:
    rows = []
    for (
        category,
        product_id,
        n_positive,
        n_negative,
        n_neutral,
        sum_rating,
        n_recommended,
    ) in PRODUCTS:
        sentiments = (
            ["positive"] * n_positive
            + ["negative"] * n_negative
            + ["neutral"] * n_neutral
        )
        for i, sentiment in enumerate(sentiments):
            rating = sum_rating // len(sentiments) + (i < sum_rating % len(sentiments))
            rows.append(
                (
                    len(rows),
                    product_id,
                    rating,
                    int(i < n_recommended),
                    i % 2,
                    sentiment,
                    category,
                )
            )
    reviews_df = spark.createDataFrame(
        rows,
        [
            "src_pos",
            "product_id",
            "rating",
            "do_recommend",
            "num_helpful",
            "sentiment",
            "review_category",
        ],
    ).selectExpr(
        "*",
        "0 AS did_purchase",
        "upper(product_id) AS product_name",
        "string(NULL) AS image_urls",
        "'' AS review_text",
        "concat(left(sentiment, 3), src_pos) AS name_title_text",
    )
    return LabelledReviews.split(reviews_df, reviews_df)


def test_scores_and_ranks(shop):
    scorecard_df = ranking.rank_products(
        ranking.score_products(ranking.compute_product_totals(shop.facts))
    ).where("category <> 'C'")
    scores = [F.round(name, 6) for name in ("total_score_1", "total_score_2")]
    assert collect_sorted_rows(
        scorecard_df.select("product_id", *scores, "best_rank", "worst_rank")
    ) == [
        ("p1", 0.685, 0.74, 1, 4),
        ("p2", 0.473125, 0.5175, 2, 3),
        ("p3", 0.473125, 0.5175, 2, 3),
        ("p4", 0.244375, 0.2525, 3, 2),
        ("p5", -0.035625, -0.0675, 4, 1),
        ("p7", 0.511667, 0.413333, 1, 1),
    ]


def test_picks_keep_ties_and_quotas_are_rounded_down(shop):
    picks_df = ranking.build_best_and_worst(shop.facts)
    evidence_df = select_evidence(picks_df, shop)
    quotas = {
        (row.product_id, row.sentiment[:3]): row.quota for row in evidence_df.collect()
    }
    assert [
        (quotas[product_id, "pos"], quotas[product_id, "neg"])
        for product_id in ("p1", "p2", "p8")
    ] == [(17, 2), (14, 5), (15, 3)]
    entries = {
        row.product_id: row
        for row in leaderboard(picks_df, evidence_df, shop).collect()
    }
    assert sorted(
        product_id for product_id, row in entries.items() if row.side == "best"
    ) == ["p1", "p2", "p3", "p4", "p7", "p8"]
    assert [
        product_id for product_id, row in entries.items() if row.side == "worst"
    ] == ["p5"]
    assert entries["p2"].summary_reviews_string == "pos11 pos10 pos12 neg13"
    assert (
        entries["p4"].n_evidence,
        entries["p4"].summary_reviews_string,
        entries["p8"].n_evidence,
    ) == (0, "", 18)


def test_ranking_table_is_sorted_in_display_order(shop):
    ranking_df = ranking.build_ranking_table(ranking.compute_product_stats(shop))
    assert [row.category_id for row in ranking_df.collect()] == [
        "C_p8",
        "B_p7",
        "A_p1",
        "A_p2",
        "A_p3",
        "A_p4",
        "A_p5",
    ]


def test_custom_ranking_rules(shop):
    rules = ranking.RankingRules(
        min_reviews=1, list_length=1, weights=ranking.ScoreWeights(0, 1, 0, 0)
    )
    picks_df = ranking.build_best_and_worst(shop.facts, rules).where("category = 'A'")
    assert collect_sorted_rows(picks_df, "side", "product_id", "total_score_1") == [
        ("best", "p6", 1.0),
        ("worst", "p5", 0.4),
    ]


def test_cleaning_drops_all_duplicates_when_first_occurrence_is_incomplete(spark):
    rows = [
        review(2, review_text="Same"),
        review(1, review_text="Same", rating="five"),
        review(3, product_id=None),
    ]
    assert collect_sorted_rows(
        cleaning.clean_reviews(make_input_df(spark, "raw_reviews", rows)), "src_pos"
    ) == [(3,)]


def test_cleaning_error_lists_missing_columns(spark):
    with pytest.raises(ValueError, match="missing: rating, username"):
        cleaning.clean_reviews(
            make_input_df(spark, "raw_reviews", [review(1)]).drop("username", "rating")
        )


def test_row_numbers_and_running_sums_with_skewed_key(spark):
    rng = random.Random(0)
    rows = [
        (rng.choice("aaaaaabc"), position, rng.randrange(-5, 9))
        for position in rng.sample(range(-900, 900), 1000)
    ]
    expected = []
    for _, group_rows in groupby(sorted(rows), key=lambda row: row[0]):
        group_rows = list(group_rows)
        running_sums = accumulate(row[2] for row in group_rows)
        expected += [
            (*row, row_number, len(group_rows), total)
            for row_number, (row, total) in enumerate(
                zip(group_rows, running_sums), start=1
            )
        ]
    with overridden(spark, NO_COALESCE_SETTINGS):
        numbered_df = ordering.add_row_numbers(
            spark.createDataFrame(rows, ["k", "place", "v"]),
            ["k"],
            ["place"],
            "no",
            "n",
        )
        running_sums_df = ordering.add_running_sums(
            numbered_df,
            ["k"],
            ["place"],
            F.shiftright("place", 5),
            {"total": F.col("v")},
        )
        assert collect_sorted_rows(running_sums_df) == expected


def test_seed_determines_shuffle_and_sample(spark):
    ids_df = spark.range(200)
    assert collect_sorted_rows(
        ordering.shuffle_rows(ids_df, ["id"], "no", 1)
    ) != collect_sorted_rows(ordering.shuffle_rows(ids_df, ["id"], "no", 2))
    samples = [
        collect_sorted_rows(ordering.sample_rows(ids_df, ["id"], 5, "no", seed))
        for seed in (1, 1, 2)
    ]
    assert samples[0] == samples[1] != samples[2]


def test_label_encoding(spark):
    labels_df = spark.createDataFrame([("b",), (None,), ("B",), ("b",)], "label string")
    assert collect_sorted_rows(ordering.encode_labels(labels_df, "label", "code")) == [
        (None, -1),
        ("B", 0),
        ("b", 1),
        ("b", 1),
    ]


def test_product_linking_handles_long_chains_and_skewed_asins(spark):
    chain = [(f"chain{i:03}", f"c{i}, c{i + 1}") for i in range(300)]
    star = [(f"star{i:03}", "hot") for i in range(200)]
    rows = [*chain, *star, ("star007", "Hot"), ("alone", " , "), (None, "c5,hot")]
    linked_df = linking.link_products(
        spark.createDataFrame(rows, ["product_id", "asins"])
    )
    groups_df = linked_df.groupBy("group_id", "n_products", "n_group_rows").count()
    assert collect_sorted_rows(groups_df) == [
        ("alone", 1, 1, 1),
        ("chain000", 300, 300, 300),
        ("star000", 200, 201, 200),
    ]


def test_skew_handling_does_not_change_contrasting_words(spark, datasets):
    reviews = Inputs(spark, datasets["awkward"]).with_sentiment
    assert collect_sorted_rows(
        words.find_contrasting_words(reviews, hot_reviews=7)
    ) == collect_sorted_rows(words.find_contrasting_words(reviews))


def test_distinct_author_estimate_is_within_tolerance_and_ignores_duplicates(spark):
    unique_df = spark.range(200_000).selectExpr(
        "'hot' AS product_id", "concat('user', id) AS username"
    )
    duplicated_df = unique_df.union(
        unique_df.where("length(username) < 10")
    ).repartition(5)
    estimates = {
        profiling.estimate_distinct_authors(df).first().approx_reviewers
        for df in (unique_df.coalesce(1), duplicated_df)
    }
    assert list(estimates) == [pytest.approx(200_000, rel=0.03)]
