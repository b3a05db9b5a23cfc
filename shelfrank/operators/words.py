"""Word statistics over review and listing text."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shelfrank.core.joins import broadcast_or_materialize
from shelfrank.core.ordering import top_n_per_key
from shelfrank.core.scratch import materialize
from shelfrank.functions.text import extract_ascii_words

HOT_PRODUCT_THRESHOLD = 20_000


def get_top_words(
    df: DataFrame, group_col: str, text_col: Column | str, top_n: int = 5
) -> DataFrame:
    """Return the top words per group by total occurrences. Ranks start at 1 and ties break alphabetically."""
    counts = (
        df.select(group_col, F.explode(extract_ascii_words(text_col)).alias("word"))
        .groupBy(group_col, "word")
        .agg(F.expr("count(*) AS n_occurrences"))
    )
    ranked = top_n_per_key(
        counts, [group_col], [F.desc("n_occurrences"), "word"], top_n, "word_rank"
    )
    return ranked.select(group_col, "word_rank", "word", "n_occurrences")


def find_frequent_words(
    df: DataFrame, text_col: Column | str, min_per_thousand: int = 2
) -> DataFrame:
    """Return words that occur at least ``min_per_thousand`` times per 1,000 words.

    The result includes ``n_occurrences`` and ``total_words``. Counts are exact because partial aggregation keeps the
    shuffle small relative to the text: each task emits one count per distinct word.
    """
    words = df.select(F.explode(extract_ascii_words(text_col)).alias("word"))
    counts = words.groupBy("word").agg(F.expr("count(*) AS n_occurrences"))
    total = counts.agg(F.sum("n_occurrences")).scalar()
    return counts.withColumn("total_words", total).where(
        f"1000 * n_occurrences >= {min_per_thousand} * total_words"
    )


def find_contrasting_words(
    reviews: DataFrame,
    min_reviews: int = 5,
    top_n: int = 5,
    hot_reviews: int = HOT_PRODUCT_THRESHOLD,
) -> DataFrame:
    """Return the words most overrepresented in each product's positive reviews and in its negative reviews.

    Words are ranked by the difference in relative document frequency between the two sentiments. A product must have
    at least one review of each sentiment and at least ``min_reviews`` across both.

    Reviews are repartitioned by product before tokenizing, which shuffles far less data than the exploded words.
    To avoid skew, products with more than ``hot_reviews`` skip the repartition and shuffle only their word counts.
    """
    non_neutral = reviews.where(
        "product_id IS NOT NULL AND sentiment IN ('positive', 'negative')"
    )
    non_neutral = materialize(
        non_neutral.selectExpr(
            "product_id", "sentiment = 'positive' AS positive", "review_text"
        )
    )
    totals = materialize(
        non_neutral.groupBy("product_id").agg(
            F.expr("count_if(positive) AS all_positive"),
            F.expr("count_if(NOT positive) AS all_negative"),
        )
    )
    hot_totals = broadcast_or_materialize(
        totals.where(f"all_positive + all_negative > {hot_reviews}")
    )
    is_eligible = f"all_positive > 0 AND all_negative > 0 AND all_positive + all_negative >= {min_reviews}"
    skewed = non_neutral.join(hot_totals.where(is_eligible), "product_id")
    non_skewed = non_neutral.join(hot_totals, "product_id", "left_anti").join(
        totals.where(is_eligible), "product_id"
    )
    non_skewed = non_skewed.repartition("product_id")
    return _rank_words_by_frequency_gap(non_skewed, top_n, "bigint").union(
        _rank_words_by_frequency_gap(skewed, top_n, "decimal(18, 0)")
    )


def _rank_words_by_frequency_gap(
    reviews: DataFrame, top_n: int, exact_type: str
) -> DataFrame:
    """Rank words per product and sentiment by frequency gap, cross-multiplying as ``exact_type`` to compare exactly."""
    gap_expr = f"n_positive * cast(all_negative AS {exact_type}) - n_negative * cast(all_positive AS {exact_type})"
    gaps = (
        reviews.withColumn(
            "word", F.explode(F.array_distinct(extract_ascii_words("review_text")))
        )
        .groupBy("product_id", "all_positive", "all_negative", "word")
        .agg(
            F.expr("count_if(positive) AS n_positive"),
            F.expr("count_if(NOT positive) AS n_negative"),
        )
        .withColumn("lead", F.expr(gap_expr))
        .where("lead <> 0")
        .selectExpr(
            "product_id",
            "if(lead > 0, 'positive', 'negative') AS sentiment",
            "word",
            "if(lead > 0, n_positive, n_negative) AS n_reviews",
            "abs(lead) AS gap",
            "double(abs(lead)) / (double(all_positive) * all_negative) AS share_gap",
        )
    )
    ranked = top_n_per_key(
        gaps, ["product_id", "sentiment"], [F.desc("gap"), "word"], top_n, "word_rank"
    )
    return ranked.select(
        "product_id", "sentiment", "word_rank", "word", "n_reviews", "share_gap"
    )
