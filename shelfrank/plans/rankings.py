"""Queries for scoring products and selecting the best and worst in each category."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfrank.functions.labels import rating_to_sentiment
from shelfrank.jobs.reports import build_leaderboard
from shelfrank.operators import ranking
from shelfrank.operators.annotations import LabelledReviews
from shelfrank.plans.inputs import Inputs, resolve_output_dir

PICK_COLUMNS = (
    "product_id",
    "side",
    "category",
    "side_rank",
    "total_score_1",
    "n_reviews",
)


def product_leaderboard(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Run the main job: save the best and worst products per category with their evidence text."""
    return build_leaderboard(
        Inputs(spark, data_dir).labelled, resolve_output_dir(spark, output_dir)
    )


def product_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate each product's reviews and find its most common name and image."""
    return ranking.compute_product_stats(Inputs(spark, data_dir).labelled)


def product_scorecard(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score products that meet the minimum review count, and rank them best-first and worst-first per category."""
    return ranking.rank_products(_compute_product_scores(spark, data_dir))


def product_ranking_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """List every ranked product with its totals, name, scores and ranks, sorted by category and score."""
    return ranking.build_ranking_table(product_stats(spark, data_dir))


def pick_best_worst(spark: SparkSession, data_dir: str) -> DataFrame:
    """Select the three best and three worst products per category, including ties."""
    inputs = Inputs(spark, data_dir)
    return ranking.with_listing(inputs.picks, inputs.labelled).select(
        *PICK_COLUMNS, "product_name", "image_urls"
    )


def select_evidence(spark: SparkSession, data_dir: str) -> DataFrame:
    """Select the most helpful positive and negative reviews for each leaderboard product."""
    return Inputs(spark, data_dir).evidence.drop("review_text")


def star_leaderboard(spark: SparkSession, data_dir: str) -> DataFrame:
    """Select the best and worst products without a model, using ratings as sentiment and departments as categories."""
    inputs = Inputs(spark, data_dir)
    proxy_labels = {
        "sentiment": rating_to_sentiment("rating"),
        "review_category": F.col("primary_categories"),
    }
    reviews = LabelledReviews.split(inputs.clean.withColumns(proxy_labels), inputs.raw)
    return ranking.with_listing(
        ranking.build_best_and_worst(reviews.facts), reviews
    ).select(*PICK_COLUMNS, "product_name")


def compare_score_weights(spark: SparkSession, data_dir: str) -> DataFrame:
    """Show how ranks and best/worst lists would change under the alternative score weights."""
    return ranking.compare_weights(_compute_product_scores(spark, data_dir))


def category_overview(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute summary statistics per category, including how concentrated it is in a single product."""
    return ranking.build_category_overview(
        ranking.compute_product_totals(Inputs(spark, data_dir).annotated)
    )


def _compute_product_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    return ranking.score_products(
        ranking.compute_product_totals(Inputs(spark, data_dir).annotated)
    )
