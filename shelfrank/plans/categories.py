"""Queries for discovering product categories and assigning them to reviews and products."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfrank.core.scratch import materialize
from shelfrank.jobs import categories as category_jobs
from shelfrank.jobs import training, vectors
from shelfrank.operators import categories, topics
from shelfrank.operators.inference import Model
from shelfrank.operators.words import get_top_words
from shelfrank.plans.inputs import Inputs, resolve_output_dir
from shelfrank.sources.store import Table


def batch_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Batch the reviews in random order and build a topic extraction request for each batch."""
    reviews = materialize(
        Inputs(spark, data_dir).clean.select("src_pos", "name_title_text")
    )
    return topics.build_topic_requests(topics.batch_reviews(reviews))


def batch_topics(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    topic_model: Model | None = None,
) -> DataFrame:
    """Extract six product topics from each batch of reviews."""
    reviews = materialize(
        Inputs(spark, data_dir).clean.select("src_pos", "name_title_text")
    )
    return category_jobs.name_batch_topics(
        reviews, resolve_output_dir(spark, output_dir), topic_model
    )


def embed_reviews(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    vector_model: Model | None = None,
) -> DataFrame:
    """Compute and save an embedding of each clean review's full product name, title and text."""
    reviews = Inputs(spark, data_dir).clean.select(
        "src_pos", "product_id", "name_title_text"
    )
    embedded = vectors.embed_and_save(
        reviews, "name_title_text", resolve_output_dir(spark, output_dir), vector_model
    )
    return embedded.drop("vector_failed")


def categorize_reviews(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    topic_model: Model | None = None,
    vector_model: Model | None = None,
) -> DataFrame:
    """Discover six categories using only review text and assign each review to the nearest one."""
    reviews = Inputs(spark, data_dir).clean
    categorized = category_jobs.categorize(
        reviews, resolve_output_dir(spark, output_dir), topic_model, vector_model
    )
    return categorized.drop("vector_failed")


def discovered_categories(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Return each discovered category with its embedding, review count and mean cosine similarity."""
    output_path = resolve_output_dir(spark, output_dir)
    reviews = categorize_reviews(spark, data_dir, output_path)
    stats = reviews.groupBy("category").agg(
        F.expr("count(*) AS n_reviews"), F.expr("avg(cosine) AS mean_cosine")
    )
    # With no reviews, the categories table contains only a placeholder, which the inner join drops.
    join_type = "inner" if reviews.isEmpty() else "left"
    return (
        Table(spark, f"{output_path}/categories")
        .read()
        .join(stats, "category", join_type)
        .fillna(0, "n_reviews")
    )


def discover_review_topics(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Fit a six-topic model on all reviews and return each review's topic distribution."""
    return category_jobs.discover_topics(
        Inputs(spark, data_dir).clean, resolve_output_dir(spark, output_dir)
    )


def assign_review_categories(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each review to the most similar category using the stored embeddings."""
    return Inputs(spark, data_dir).categories


def category_votes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count reviews per product and category. These votes determine each product's category."""
    return categories.count_category_votes(Inputs(spark, data_dir).with_category)


def majority_category(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each product the most common category among its reviews."""
    return categories.compute_majority_category(Inputs(spark, data_dir).with_category)


def annotate_reviews(spark: SparkSession, data_dir: str) -> DataFrame:
    """Annotate each clean review with its sentiment, review category and product category."""
    reviews = categories.with_final_category(Inputs(spark, data_dir).labelled.facts)
    return reviews.select(
        "src_pos",
        "product_id",
        "rating",
        "sentiment",
        "review_category",
        "final_category",
    )


def train_category_classifier(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Train a text classifier on the embedding-based categories to also label reviews that have no embedding."""
    return training.train_category(
        Inputs(spark, data_dir).with_category, resolve_output_dir(spark, output_dir)
    )


def category_department_crosstab(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cross-tabulate review categories against seller-provided departments."""
    inputs = Inputs(spark, data_dir)
    return categories.build_department_crosstab(
        inputs.clean.join(inputs.categories, "src_pos")
    )


def category_top_words(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the five most frequent words in each category's product listings."""
    inputs = Inputs(spark, data_dir)
    assignments = materialize(
        categories.compute_majority_category(inputs.with_category).select(
            "product_id", "category"
        )
    )
    listings = inputs.table("product_listings").join(assignments, "product_id")
    return get_top_words(
        listings, "category", F.concat_ws(" ", "product_name", "product_keys")
    )
