"""Sentiment labels derived from star ratings and classifier scores."""

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

# Sentiment classes in classifier index order.
SENTIMENTS = ("negative", "neutral", "positive")

# Maps common lowercase classifier labels to their sentiment class.
SENTIMENT_ALIASES = {
    alias: sentiment
    for index, sentiment in enumerate(SENTIMENTS)
    for alias in (sentiment, sentiment[:3], f"label_{index}")
}

# Placeholder class for missing labels in evaluations.
MISSING_LABEL = "nan"


def rating_to_sentiment(rating_col: str) -> Column:
    """Map a star rating to a sentiment: 1-2 is negative, 3 is neutral, 4-5 is positive, and anything else is null."""
    return F.expr(f"""CASE WHEN `{rating_col}` IN (1, 2) THEN 'negative'
                 WHEN `{rating_col}` = 3 THEN 'neutral'
                 WHEN `{rating_col}` IN (4, 5) THEN 'positive' END""")


def max_score(scores: Column | str) -> Column:
    """Return the maximum of an array, ignoring null and NaN, or null if no values remain."""
    return F.array_max(F.array_remove(scores, float("nan")))


def normalize_label(
    label: Column | str,
    place: Column | None = None,
    classes: Sequence[str] = SENTIMENTS,
) -> Column:
    """Map a classifier's label to a sentiment.

    Matching is case-insensitive, and ``label_0``, ``label_1``, ... map to ``classes`` by index. An unrecognized label
    falls back to ``place``, its 1-based position in the classifier's list, and then to neutral.
    """
    aliases = F.lit([*classes, *(f"label_{index}" for index in range(len(classes)))])
    by_name = F.get(
        F.lit([*classes, *classes]),
        (F.array_position(aliases, F.lower(label)) - 1).cast("int"),
    )
    by_position = (
        [] if place is None else [F.get(F.lit(list(classes)), (place - 1).cast("int"))]
    )
    return F.coalesce(by_name, *by_position, F.lit("neutral"))
