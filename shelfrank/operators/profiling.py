"""Data profiling for review tables: missing values, frequencies, sizes and trends."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelfrank.core.ordering import add_row_numbers
from shelfrank.functions import text

LENGTH_PERCENTILES = (25, 50, 75, 90, 99)


def null_profile(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Count null and blank values per text column in a single pass."""
    profile_exprs = [
        F.struct(
            F.lit(column).alias("column_name"),
            F.expr("count(*) AS n_rows"),
            F.expr(f"count_if(`{column}` IS NULL) AS n_null"),
            F.count_if(text.is_blank(column)).alias("n_blank"),
        )
        for column in columns
    ]
    counts_df = df.agg(F.array(*profile_exprs).alias("profiles")).select(
        F.inline("profiles")
    )
    return counts_df.withColumn("null_share", F.try_divide("n_null", "n_rows"))


def value_counts(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Build a ranked frequency table for each column, including nulls, in a single pass."""
    counts_df = (
        df.select(*[F.col(column).cast("string") for column in columns])
        .unpivot([], list(columns), "column_name", "column_value")
        .groupBy("column_name", "column_value")
        .agg(F.expr("count(*) AS n_reviews"))
    )
    ranked_df = add_row_numbers(
        counts_df,
        ["column_name"],
        [F.desc("n_reviews"), F.asc_nulls_last("column_value")],
        "value_rank",
    )
    return ranked_df.select("column_name", "value_rank", "column_value", "n_reviews")


def build_count_maps(reviews_df: DataFrame) -> DataFrame:
    """Return each product's review counts by product name and by review category, as two map columns."""
    counts_df = (
        reviews_df.where("product_id IS NOT NULL")
        .unpivot("product_id", ["product_name", "review_category"], "field", "value")
        .groupBy("product_id", "field", "value")
        .agg(F.expr("count(*) AS n"))
    )

    def build_map_sql(field: str) -> str:
        entries = f"collect_list(struct(value, n)) FILTER (WHERE field = '{field}' AND value IS NOT NULL)"
        return f"map_from_entries(sort_array({entries}))"

    return counts_df.groupBy("product_id").agg(
        F.expr("sum(n) FILTER (WHERE field = 'product_name') AS n_reviews"),
        F.expr(f"{build_map_sql('product_name')} AS name_counts"),
        F.expr(f"{build_map_sql('review_category')} AS category_counts"),
    )


def estimate_distinct_authors(raw_df: DataFrame, sketch_bits: int = 14) -> DataFrame:
    """Return the row count and approximate distinct username count per product.

    The Theta sketch retains the ``2 ** sketch_bits`` smallest hashes. It is exact up to that cardinality, uses only
    the space those hashes need, and is unaffected by row order or duplicates.
    """
    # Hash first so that empty usernames are counted, since the sketch ignores empty strings.
    sketch = F.theta_sketch_agg(
        F.expr("if(username IS NULL, NULL, xxhash64(username))"), sketch_bits
    )
    return (
        raw_df.where("product_id IS NOT NULL")
        .groupBy("product_id")
        .agg(
            F.expr("count(*) AS n_rows"),
            F.theta_sketch_estimate(sketch).alias("approx_reviewers"),
        )
    )


def compute_length_percentiles(
    reviews_df: DataFrame,
    percentiles: Sequence[int] = LENGTH_PERCENTILES,
    max_chars: int = text.SENTIMENT_TEXT_LIMIT,
) -> DataFrame:
    """Compute ``n_chars`` percentiles (rank error 0.0001) and the number of reviews over ``max_chars``, per rating."""
    return (
        reviews_df.groupBy("rating")
        .agg(
            F.expr("count(*) AS n_reviews"),
            F.expr(f"count_if(n_chars > {max_chars}) AS n_over_limit"),
            F.lit(list(percentiles)).alias("pct"),
            F.percentile_approx(
                "n_chars", [pct / 100 for pct in percentiles], 10_000
            ).alias("approx_length"),
        )
        .select(
            "rating",
            "n_reviews",
            "n_over_limit",
            F.inline(F.arrays_zip("pct", "approx_length")),
        )
        .select("rating", "pct", "n_reviews", "n_over_limit", "approx_length")
    )


def compute_monthly_trend(reviews_df: DataFrame) -> DataFrame:
    """Compute each product's monthly mean rating and sentiment score, with its previous and cumulative scores."""
    monthly_df = (
        reviews_df.where(
            "product_id IS NOT NULL AND review_date RLIKE '^[0-9]{4}-(0[1-9]|1[0-2])'"
        )
        .groupBy("product_id", F.expr("left(review_date, 7) AS review_month"))
        .agg(
            F.expr("count(*) AS n_reviews"),
            F.expr("sum(rating) / count(*) AS mean_rating"),
            F.expr(
                "count_if(sentiment = 'positive') - count_if(sentiment = 'negative') AS balance"
            ),
        )
    )
    window_clause = "OVER (PARTITION BY product_id ORDER BY review_month)"
    return monthly_df.selectExpr(
        "product_id",
        "review_month",
        "n_reviews",
        "mean_rating",
        "balance / n_reviews AS sentiment_score",
        f"lag(balance / n_reviews) {window_clause} AS previous_score",
        f"sum(balance) {window_clause} / sum(n_reviews) {window_clause} AS running_score",
    )
