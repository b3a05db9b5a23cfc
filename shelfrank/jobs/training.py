"""Train, save and evaluate the built-in sentiment and category classifiers."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shelfrank.core.scratch import materialize
from shelfrank.functions.labels import SENTIMENTS, rating_to_sentiment
from shelfrank.functions.text import full_review
from shelfrank.operators.classifier import classify, train_classifier
from shelfrank.operators.metrics import overall_scores
from shelfrank.sources.store import Table

# Reviews whose src_pos is a multiple of this value are held out for evaluation. All reviews are still scored.
HOLD_OUT_EVERY = 5


def train_sentiment(reviews: DataFrame, output_dir: str) -> DataFrame:
    """Train on title and text with rating-derived labels; predict each review's class probabilities and sentiment."""
    text = full_review("review_title", "review_text")
    # Without training data, fall back to uniform probabilities and predict the first class.
    default_prob_sql = f"if(predicted_label IS NULL, 1 / {len(SENTIMENTS)}, 0)"
    return _train_and_score(
        reviews, text, rating_to_sentiment("rating"), output_dir, pairs=True
    ).selectExpr(
        "src_pos",
        "true_label AS star_label",
        "held_out",
        *[
            f"coalesce(probabilities['{label}'], {default_prob_sql}) AS p_{label}"
            for label in SENTIMENTS
        ],
        f"coalesce(predicted_label, '{SENTIMENTS[0]}') AS sentiment",
    )


def train_category(reviews: DataFrame, output_dir: str) -> DataFrame:
    """Train a ``review_category`` classifier on ``name_title_text`` and score both labelled and unlabelled reviews."""
    predictions = _train_and_score(
        reviews,
        F.col("name_title_text"),
        F.col("review_category"),
        output_dir,
        pairs=False,
    )
    return predictions.selectExpr(
        "src_pos",
        "true_label AS vector_category",
        "held_out",
        "predicted_label AS predicted_category",
    )


def _train_and_score(
    reviews: DataFrame, text: Column, label: Column, output_dir: str, pairs: bool
) -> DataFrame:
    """Train and save ``classifier``, then write the reloaded model's ``predictions`` and ``held_out_scores``."""
    spark = reviews.sparkSession
    held_out = F.expr(f"src_pos % {HOLD_OUT_EVERY} = 0 AS held_out")
    examples = materialize(
        reviews.select(
            "src_pos", text.alias("text"), label.alias("true_label"), held_out
        )
    )
    model = train_classifier(
        examples.where("NOT held_out"), "text", "true_label", pairs
    )
    reloaded_model = Table(spark, f"{output_dir}/classifier").replace(model)
    scored = classify(
        examples, "text", reloaded_model, ["src_pos", "true_label", "held_out"]
    )
    scored = scored.withColumnRenamed("predicted", "predicted_label")
    predictions = Table(spark, f"{output_dir}/predictions").replace(scored)
    held_out_predictions = predictions.where("held_out AND true_label IS NOT NULL")
    Table(spark, f"{output_dir}/held_out_scores").replace(
        overall_scores(held_out_predictions)
    )
    return predictions
