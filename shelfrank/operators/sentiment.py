"""Assign one sentiment per review, using logged classifier replies or a lexicon."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelfrank.core.joins import broadcast_or_materialize
from shelfrank.core.ordering import last_per_key
from shelfrank.functions import text
from shelfrank.functions.labels import SENTIMENTS, normalize_label, max_score

# Sort key for deduplicating replies; the last reply per review is kept.
REPLY_ORDER = ("scored_at", "reply_id")

# Words that reverse the polarity of the word after them.
NEGATIONS = ("not", "no", "never")


def with_top_label(df: DataFrame, classes: Sequence[str] = SENTIMENTS) -> DataFrame:
    """Replace ``scores``, an array of labels and scores, with the top entry's ``sentiment`` and ``confidence``.

    Ties go to the first entry. Both columns are null if no entry has a score.
    """
    with_confidence = df.withColumn("confidence", max_score("scores.score"))
    with_position = with_confidence.withColumn(
        "_place", F.expr("int(array_position(scores.score, confidence))")
    )
    sentiment = normalize_label(
        F.expr("get(scores.label, _place - 1)"), F.col("_place"), classes
    )
    other_cols = [name for name in df.columns if name != "scores"]
    return with_position.select(
        *other_cols,
        F.when(F.isnotnull("confidence"), sentiment).alias("sentiment"),
        "confidence"
    )


def get_valid_replies(replies: DataFrame) -> DataFrame:
    """Return the logged replies that contain a score, with their sentiment and confidence."""
    return with_top_label(replies).where("confidence IS NOT NULL")


def resolve_sentiment(replies: DataFrame) -> DataFrame:
    """Return the sentiment and confidence of the latest valid reply for each review."""
    latest = last_per_key(get_valid_replies(replies), ["src_pos"], REPLY_ORDER)
    return latest.select("src_pos", "reply_id", "scored_at", "sentiment", "confidence")


def lexicon_sentiment(
    reviews: DataFrame, lexicon: DataFrame, text_limit: int | None = None
) -> DataFrame:
    """Label each review by the summed polarity of its words; null or blank text is neutral.

    ``lexicon`` has one row per lowercase ``term``, with its ``polarity``. Lookups use a join, so it can be any size.
    """
    tokenized = reviews.select(
        "src_pos",
        text.extract_unicode_words(text.truncate("review_text", text_limit)).alias(
            "words"
        ),
    )
    is_negated = F.expr("get(words, place - 1)").isin(*NEGATIONS)
    return (
        tokenized.select("*", F.posexplode_outer("words").alias("place", "term"))
        .select("src_pos", "term", F.when(is_negated, -1).otherwise(1).alias("sign"))
        .join(broadcast_or_materialize(lexicon), "term", "left")
        .groupBy("src_pos")
        .agg(
            F.expr("int(count(polarity)) AS n_matches"),
            F.expr("coalesce(sum(sign * bigint(polarity)), 0) AS word_score"),
        )
        .withColumn(
            "sentiment",
            F.get(F.lit(list(SENTIMENTS)), F.expr("int(sign(word_score)) + 1")),
        )
    )
