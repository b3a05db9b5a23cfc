"""Queries for classifying sentiment and evaluating it against star ratings."""

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession

from shelfrank.core.frames import repartition_if_small
from shelfrank.functions.labels import SENTIMENT_ALIASES
from shelfrank.functions.text import SENTIMENT_TEXT_LIMIT
from shelfrank.jobs import sentiment as sentiment_jobs
from shelfrank.jobs import training
from shelfrank.operators import metrics, sentiment
from shelfrank.operators.annotations import SENTIMENT_BATCH_SIZE
from shelfrank.operators.categories import with_final_category
from shelfrank.operators.inference import Model
from shelfrank.plans.inputs import Inputs, resolve_output_dir

# The lexicon substitutes for a small model, so it defaults to the same input character limit.
LEXICON_TEXT_LIMIT = 512


def resolve_sentiment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate raw classifier responses into one sentiment label and confidence score per review."""
    return Inputs(spark, data_dir).sentiments.drop("scored_at")


def label_review_sentiment(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    model: Model | None = None,
    batch_size: int = SENTIMENT_BATCH_SIZE,
    text_limit: int | None = SENTIMENT_TEXT_LIMIT,
    spellings: Mapping[str, str] = SENTIMENT_ALIASES,
) -> DataFrame:
    """Classify each clean review's text with ``model`` or the built-in default, and save the labels."""
    reviews = Inputs(spark, data_dir).clean
    output_path = resolve_output_dir(spark, output_dir)
    return sentiment_jobs.label_reviews(
        reviews, output_path, model, batch_size, text_limit, spellings
    )


def classify_with_confidence(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    model: Model | None = None,
) -> DataFrame:
    """Score each distinct review text once, and save its sentiment with the model's confidence."""
    return sentiment_jobs.score_wordings(
        Inputs(spark, data_dir).raw, resolve_output_dir(spark, output_dir), model
    )


def lexicon_sentiment(
    spark: SparkSession, data_dir: str, text_limit: int | None = LEXICON_TEXT_LIMIT
) -> DataFrame:
    """Label each raw review using a sentiment lexicon, as a baseline that needs no model or ratings."""
    inputs = Inputs(spark, data_dir)
    reviews = repartition_if_small(inputs.raw.select("src_pos", "review_text"))
    return sentiment.lexicon_sentiment(
        reviews, inputs.table("sentiment_words"), text_limit
    )


def train_sentiment_classifier(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Train and save a sentiment model on rating-derived labels, and return class probabilities for each review."""
    return training.train_sentiment(
        Inputs(spark, data_dir).clean, resolve_output_dir(spark, output_dir)
    )


def export_sentiment_confidence(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Export each distinct review text to CSV with its stored sentiment, confidence and rating-derived label."""
    inputs = Inputs(spark, data_dir)
    return sentiment_jobs.export_confidence(
        inputs.raw, inputs.sentiments, resolve_output_dir(spark, output_dir)
    )


def evaluate_sentiment_weighted(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Compute accuracy and support-weighted precision, recall and F1 for stored sentiment on all complete reviews."""
    inputs = Inputs(spark, data_dir)
    scores = sentiment_jobs.evaluate_against_stars(
        inputs.raw, inputs.sentiments, resolve_output_dir(spark, output_dir)
    )
    return scores.select(
        "n_reviews", "accuracy", *[f"weighted_{name}" for name in metrics.MEASURES]
    )


def sentiment_class_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report precision, recall, F1 and support per class, plus averages and overall accuracy."""
    return metrics.class_report(
        metrics.with_label_pair(Inputs(spark, data_dir).with_sentiment)
    )


def confusion_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count reviews by rating-derived label and predicted sentiment."""
    return metrics.confusion_matrix(
        metrics.with_label_pair(Inputs(spark, data_dir).with_sentiment)
    )


def sentiment_metrics_by_category(spark: SparkSession, data_dir: str) -> DataFrame:
    """Evaluate stored sentiment against ratings per product category, using accuracy and macro-averaged metrics."""
    facts = Inputs(spark, data_dir).labelled.facts
    reviews = with_final_category(facts).withColumnRenamed("final_category", "category")
    valid_reviews = reviews.where(
        "category IS NOT NULL AND sentiment IS NOT NULL AND rating BETWEEN 1 AND 5"
    )
    scores = metrics.overall_scores(
        metrics.with_label_pair(valid_reviews), ["category"]
    )
    return scores.select(
        "category",
        "n_reviews",
        "accuracy",
        *[f"macro_{name}" for name in metrics.MEASURES],
    )


def confidence_calibration(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure confidence calibration against ratings, and coverage at each confidence threshold."""
    inputs = Inputs(spark, data_dir)
    return metrics.calibration(inputs.clean.join(inputs.sentiments, "src_pos"))
