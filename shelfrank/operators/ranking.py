"""Aggregate, score and rank products from labelled reviews, and select the best and worst in each category."""

from dataclasses import dataclass
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shelfrank.core.joins import broadcast_or_materialize, collect_or_materialize
from shelfrank.core.ordering import add_row_numbers, top_n_per_key
from shelfrank.core.scratch import materialize
from shelfrank.operators.annotations import LabelledReviews
from shelfrank.operators.categories import majority_vote

# Per-review SQL expressions that are summed into product totals, keyed by output column.
MEASURES = {
    "n_reviews": "1",
    "n_positive": "int(sentiment <=> 'positive')",
    "n_negative": "int(sentiment <=> 'negative')",
    "n_neutral": "int(sentiment <=> 'neutral')",
    "n_purchased": "did_purchase",
    "n_recommended": "do_recommend",
    "sum_helpful": "num_helpful",
    "sum_rating": "rating",
}
SUBTOTAL_KEY = ("product_id", "review_category")

# Product key in published tables. Not used as a join key, as it is ambiguous when either part contains an underscore.
CATEGORY_ID = "concat(category, '_', product_id)"


class ScoreWeights(NamedTuple):
    """Weights of the components of a total score."""

    sentiment: float
    rating: float
    frequency: float
    recommendation: float

    def total(self) -> Column:
        """Return the weighted sum, always added left to right because floating-point rounding affects ranks."""
        return F.expr(
            " + ".join(
                f"{float(weight)!r}D * {name}_score"
                for name, weight in self._asdict().items()
            )
        )


@dataclass(frozen=True)
class RankingRules:
    """Leaderboard configuration.

    Attributes:
        min_reviews: Products with fewer reviews are excluded from ranking and from category totals.
        list_length: Number of distinct scores in each of a category's best and worst lists.
        evidence_size: Maximum number of reviews quoted per product.
        weights: Weights for ``total_score_1``, which determines the ranks.
        other_weights: Weights for ``total_score_2``, which is shown for comparison.
    """

    min_reviews: int = 5
    list_length: int = 3
    evidence_size: int = 20
    weights: ScoreWeights = ScoreWeights(
        sentiment=0.35, rating=0.35, frequency=0.15, recommendation=0.15
    )
    other_weights: ScoreWeights = ScoreWeights(
        sentiment=0.4, rating=0.4, frequency=0.0, recommendation=0.2
    )


DEFAULT_RULES = RankingRules()


def compute_product_totals(facts: DataFrame) -> DataFrame:
    """Compute ``MEASURES``, ``mean_rating`` and the majority ``category`` for each product with a category vote."""
    sums = [F.expr(f"sum({expr}) AS {name}") for name, expr in MEASURES.items()]
    return roll_up_subtotals(
        facts.where("product_id IS NOT NULL").groupBy(*SUBTOTAL_KEY).agg(*sums)
    )


def roll_up_subtotals(subtotals: DataFrame) -> DataFrame:
    """Roll up subtotals per product and review category into the output of :func:`compute_product_totals`.

    The subtotals contain both vote counts and measures, which avoids joining the majority category back to the reviews.
    """
    sums = [F.expr(f"sum({name}) AS {name}") for name in MEASURES]
    return (
        subtotals.groupBy("product_id")
        .agg(majority_vote("n_reviews").alias("category"), *sums)
        .where("category IS NOT NULL")
        .withColumn("mean_rating", F.expr("sum_rating / n_reviews"))
    )


def get_most_common_listing(reviews: DataFrame) -> DataFrame:
    """Return each product's most frequent non-null ``product_name`` and ``image_urls``, taking the smallest on ties."""
    fields = ("product_name", "image_urls")
    counts = (
        reviews.select(
            "product_id", F.posexplode(F.array(*fields)).alias("field", "value")
        )
        .where("value IS NOT NULL")
        .groupBy("product_id", "field", "value")
        .agg(F.expr("count(*) AS n"))
    )
    return counts.groupBy("product_id").agg(
        *[
            F.expr(
                f"min_by(value, struct(-n, value)) FILTER (WHERE field = {index}) AS {name}"
            )
            for index, name in enumerate(fields)
        ]
    )


def score_products(totals: DataFrame, rules: RankingRules = DEFAULT_RULES) -> DataFrame:
    """Compute sentiment ratios, the four component scores and both total scores for products with enough reviews."""
    eligible = materialize(totals.where(f"n_reviews >= {rules.min_reviews}"))
    category_totals = eligible.groupBy("category").agg(
        F.expr("sum(n_reviews) AS category_reviews"),
        F.expr("sum(n_recommended) AS category_recommended"),
    )
    return (
        eligible.join(broadcast_or_materialize(category_totals), "category")
        .selectExpr(
            "product_id",
            "category",
            "n_reviews",
            "n_positive / n_reviews AS positive_ratio",
            "n_negative / n_reviews AS negative_ratio",
            "n_neutral / n_reviews AS neutral_ratio",
            "n_positive / n_reviews - n_negative / n_reviews AS sentiment_score",
            "mean_rating / 5 AS rating_score",
            "n_reviews / category_reviews AS frequency_score",
            "n_recommended / if(category_recommended = 0, 1, category_recommended) AS recommendation_score",
        )
        .withColumns(
            {
                "total_score_1": rules.weights.total(),
                "total_score_2": rules.other_weights.total(),
            }
        )
    )


def rank_products(scores: DataFrame, score_col: str = "total_score_1") -> DataFrame:
    """Add ``best_rank`` and ``worst_rank``, the 1-based dense ranks within each category."""
    numbered = add_row_numbers(
        scores.select("category", score_col).distinct(),
        ["category"],
        [score_col],
        "place",
        "n_levels",
    )
    ranks = numbered.selectExpr(
        "category",
        score_col,
        "int(n_levels - place + 1) AS best_rank",
        "int(place) AS worst_rank",
    )
    return scores.join(ranks, ["category", score_col]).select(
        *scores.columns, "best_rank", "worst_rank"
    )


def select_best_and_worst(
    scores: DataFrame, rules: RankingRules = DEFAULT_RULES
) -> DataFrame:
    """Select the best and worst products in each category, adding ``side`` and ``side_rank``.

    Ties are kept. A product that qualifies for both lists appears only in the best list, and the worst list is
    not backfilled. Only the top and bottom N scores are selected, which avoids a full sort of each category.
    """
    distinct_scores = scores.select("category", "total_score_1").distinct()
    scores_by_side = distinct_scores.withColumn(
        "side", F.expr("explode(array('best', 'worst'))")
    )
    sort_key = F.expr("if(side = 'best', -total_score_1, total_score_1)")
    selected_scores = (
        top_n_per_key(
            scores_by_side,
            ["category", "side"],
            [sort_key],
            rules.list_length,
            "side_rank",
        )
        .groupBy("category", "total_score_1")
        .agg(
            F.expr("min(side) AS side"), F.expr("min_by(side_rank, side) AS side_rank")
        )
    )
    return scores.join(selected_scores, ["category", "total_score_1"]).select(
        *scores.columns, "side", "side_rank"
    )


def build_best_and_worst(
    facts: DataFrame, rules: RankingRules = DEFAULT_RULES
) -> DataFrame:
    """Compute :func:`select_best_and_worst` from review facts, materialized for reuse in downstream joins."""
    return collect_or_materialize(
        select_best_and_worst(
            score_products(compute_product_totals(facts), rules), rules
        )
    )


def with_listing(products: DataFrame, reviews: LabelledReviews) -> DataFrame:
    """Add the most common name and image to the selected products, aggregating only their reviews."""
    return products.join(
        get_most_common_listing(reviews.of_products(products).clean_texts()),
        "product_id",
        "left",
    )


def compute_product_stats(reviews: LabelledReviews) -> DataFrame:
    """Join the output of :func:`compute_product_totals` with each product's most common name and image."""
    return (
        compute_product_totals(reviews.facts)
        .drop("sum_rating")
        .join(get_most_common_listing(reviews.clean_texts()), "product_id")
    )


def build_ranking_table(
    stats: DataFrame, rules: RankingRules = DEFAULT_RULES
) -> DataFrame:
    """Return the stats, scores and ranks of each ranked product, sorted by category and score, both descending."""
    stats = materialize(stats)
    ranked = rank_products(
        score_products(stats.drop("product_name", "image_urls"), rules)
    )
    return (
        stats.join(ranked.drop("category", "n_reviews"), "product_id")
        .withColumn("category_id", F.expr(CATEGORY_ID))
        .orderBy(F.desc("category"), F.desc("total_score_1"), "product_id")
    )


def compare_weights(
    scores: DataFrame, rules: RankingRules = DEFAULT_RULES
) -> DataFrame:
    """Compare each product's rank and list membership under both total scores, with its rank gain under the second."""
    side_expr = f"""CASE WHEN best_rank <= {rules.list_length} THEN 'best'
                    WHEN worst_rank <= {rules.list_length} THEN 'worst' ELSE 'none' END"""
    comparison = scores.select(
        "product_id", "category", "total_score_1", "total_score_2"
    )
    for score_no in (1, 2):
        comparison = rank_products(comparison, f"total_score_{score_no}").selectExpr(
            *comparison.columns,
            f"best_rank AS rank_{score_no}",
            f"{side_expr} AS side_{score_no}",
        )
    return comparison.selectExpr(
        "product_id",
        "category",
        "rank_1",
        "rank_2",
        "rank_1 - rank_2 AS rank_gain",
        "side_1",
        "side_2",
    )


def build_category_overview(
    totals: DataFrame, rules: RankingRules = DEFAULT_RULES
) -> DataFrame:
    """Summarize each category's size, sentiment, mean rating, rankable product count and most-reviewed product."""
    measures = (
        "count(*) AS n_products",
        f"count_if(n_reviews >= {rules.min_reviews}) AS n_ranked",
        "sum(n_reviews) AS n_reviews",
        "sum(n_recommended) AS n_recommended",
        "sum(n_positive) / sum(n_reviews) AS positive_share",
        "sum(n_negative) / sum(n_reviews) AS negative_share",
        "sum(sum_rating) / sum(n_reviews) AS mean_rating",
        "min_by(product_id, struct(-n_reviews, product_id)) AS top_product_id",
        "max(n_reviews) / sum(n_reviews) AS top_product_share",
    )
    return totals.groupBy("category").agg(*map(F.expr, measures))
