"""Deduplicate, validate and cast raw rows into one clean row per review."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelfrank.core.frames import require_columns
from shelfrank.core.ordering import first_per_key, first_per_key_with_sum, shuffle_rows
from shelfrank.functions import text
from shelfrank.functions.fields import (
    DEFAULT_SEED,
    content_id,
    fingerprint,
    whole_number,
)

# Deduplication key: rows that match on these columns are the same review. The fingerprint is a hash of this key.
REVIEW_KEY = (
    "product_id",
    "date_added",
    "date_updated",
    "review_text",
    "review_title",
    "username",
)
FINGERPRINT_COLUMNS = ("key_high", "key_low")
OPTIONAL_NUMERIC_COLUMNS = ("do_recommend", "did_purchase", "num_helpful")
NUMERIC_COLUMNS = ("rating", *OPTIONAL_NUMERIC_COLUMNS)
CLEAN_COLUMNS = (
    "product_id",
    "product_name",
    "image_urls",
    "primary_categories",
    "review_date",
    "username",
    "review_title",
    "review_text",
    *NUMERIC_COLUMNS,
    "name_title_text",
)
INPUT_ORDER = ("src_pos",)

# Columns stored for a review's first occurrence, enough to detect later duplicates and build the clean review.
STORED_COLUMNS = (
    *FINGERPRINT_COLUMNS,
    "is_complete",
    "is_named",
    *(c for c in CLEAN_COLUMNS if c != "name_title_text"),
)


def clean_reviews(
    raw_df: DataFrame, order_by: Sequence[str] = INPUT_ORDER
) -> DataFrame:
    """Deduplicate reviews, cast numeric columns to integers, and keep complete reviews that have a product name.

    Deduplication runs before validation, so a review is dropped entirely if its first occurrence is incomplete.
    ``order_by`` lists the columns that define the input order.
    """
    require_columns(
        raw_df, {*order_by, *REVIEW_KEY, *CLEAN_COLUMNS} - {"name_title_text"}
    )
    # Duplicates share their title and text, so this part of the completeness check can be pushed down to the scan.
    non_null_df = raw_df.where("review_text IS NOT NULL AND review_title IS NOT NULL")
    return with_name_title_text(
        filter_clean_reviews(first_copies(non_null_df, order_by))
    ).select(*order_by, *CLEAN_COLUMNS)


def parse_raw_reviews(raw_df: DataFrame) -> DataFrame:
    """Cast numeric columns to integers and add ``FINGERPRINT_COLUMNS``, ``is_complete`` and ``is_named``."""
    require_columns(raw_df, {*REVIEW_KEY, *NUMERIC_COLUMNS, "product_name"})
    numeric_exprs = {
        column: F.coalesce(whole_number(column), F.lit(0))
        for column in OPTIONAL_NUMERIC_COLUMNS
    }
    return raw_df.withColumns(
        {"rating": whole_number("rating"), **numeric_exprs}
    ).withColumns(
        {
            **dict(zip(FINGERPRINT_COLUMNS, fingerprint(*REVIEW_KEY))),
            "is_complete": F.expr(
                "review_text IS NOT NULL AND review_title IS NOT NULL AND rating IS NOT NULL"
            ),
            "is_named": F.expr("product_name IS NOT NULL AND product_name <> 'nan'"),
        }
    )


def first_copies(raw_df: DataFrame, order_by: Sequence[str] = INPUT_ORDER) -> DataFrame:
    """Apply :func:`parse_raw_reviews` and deduplicate, keeping the first occurrence of each review.

    Rows are grouped by fingerprint, so a query that does not use the text never shuffles it. ``product_id`` is also
    part of the grouping key, which allows filters on it to be pushed down to the scan.
    """
    return first_per_key(
        parse_raw_reviews(raw_df), [*FINGERPRINT_COLUMNS, "product_id"], order_by
    )


def filter_clean_reviews(deduplicated_df: DataFrame) -> DataFrame:
    """Filter the output of :func:`first_copies` to complete reviews that have a product name."""
    return deduplicated_df.where("is_complete AND is_named")


def with_name_title_text(reviews_df: DataFrame) -> DataFrame:
    """Add ``name_title_text`` to raw or clean reviews."""
    return reviews_df.withColumn(
        "name_title_text",
        text.name_title_text("product_name", "review_title", "review_text"),
    )


def prepare_reviews(
    raw_df: DataFrame, order_by: Sequence[str] = INPUT_ORDER, seed: int = DEFAULT_SEED
) -> DataFrame:
    """Return clean reviews with ``new_id``, their position in a reproducible random order.

    IDs are assigned before reviews without a product name are dropped. This leaves gaps, but backfilling a product
    name does not renumber the other reviews.
    """
    numbered_df = shuffle_rows(
        first_copies(raw_df, order_by).where("is_complete"), order_by, "new_id", seed
    )
    return with_name_title_text(filter_clean_reviews(numbered_df)).select(
        *order_by, "new_id", *CLEAN_COLUMNS
    )


def generate_review_ids(raw_df: DataFrame) -> DataFrame:
    """Return each distinct review's content-based ID, first and last source positions, and row and file counts."""
    return (
        raw_df.groupBy(content_id(*REVIEW_KEY).alias("review_id"))
        .agg(
            F.min("src_pos").alias("src_pos"),
            F.max("src_pos").alias("last_src_pos"),
            F.count("*").alias("n_copies"),
            F.count_distinct("src_file").alias("n_files"),
        )
        .select("src_pos", "review_id", "last_src_pos", "n_copies", "n_files")
    )


def cleaning_audit(raw_df: DataFrame) -> DataFrame:
    """Count the rows dropped by each cleaning step and the rows remaining, per source file."""
    raw_counts_df = raw_df.groupBy("src_file").agg(F.expr("count(*) AS n_raw"))
    validation_counts_df = (
        first_copies(raw_df)
        .groupBy("src_file")
        .agg(
            F.expr("count_if(NOT is_complete) AS n_incomplete"),
            F.expr("count_if(is_complete AND NOT is_named) AS n_unnamed"),
            F.expr("count_if(is_complete AND is_named) AS n_clean"),
        )
    )
    return (
        raw_counts_df.join(validation_counts_df, "src_file", "left")
        .fillna(0)
        .withColumn("n_duplicate", F.expr("n_raw - n_incomplete - n_unnamed - n_clean"))
        .select(
            "src_file", "n_raw", "n_duplicate", "n_incomplete", "n_unnamed", "n_clean"
        )
    )


def deduplicate_by_text(
    reviews_df: DataFrame, output_col: str, normalize: bool = False
) -> DataFrame:
    """Keep the first review for each distinct non-empty text across products, with its occurrence count in ``n_rows``.

    The title and text columns are merged into ``output_col`` and dropped. With ``normalize``, texts that differ
    only in case, whitespace and symbols are treated as duplicates.
    """
    merged_text = text.merge_title_text("review_title", "review_text")
    text_df = reviews_df.withColumn(
        output_col,
        text.explode_non_empty(
            text.normalize_text(merged_text) if normalize else merged_text
        ),
    )
    hashed_df = text_df.drop("review_title", "review_text").withColumns(
        {"n_rows": F.lit(1), "_hash": F.xxhash64(output_col)}
    )
    # Many texts share a prefix, so sorting is much faster with a hash as the leading key.
    return first_per_key_with_sum(
        hashed_df, ["_hash", output_col], "src_pos", "n_rows"
    ).drop("_hash")


def build_product_texts(
    raw_df: DataFrame, stop_terms: Sequence[str] = text.PRODUCT_STOP_TERMS
) -> DataFrame:
    """Return one row per distinct product description, with ``product_text`` (cleaned name and keys) for clustering."""
    # Most rows repeat a listing exactly, so deduplicate before processing the text.
    listings_df = raw_df.select("src_pos", "product_id", "product_name", "product_keys")
    distinct_df = listings_df.groupBy("product_id", "product_name", "product_keys").agg(
        F.expr("min(src_pos) AS src_pos")
    )
    description = text.explode_non_empty(
        text.product_description("product_name", "product_keys")
    )
    return (
        first_per_key(
            distinct_df.withColumn("description", description),
            ["description"],
            INPUT_ORDER,
        )
        .withColumn("clean_name", text.clean_product_name("product_name", stop_terms))
        .withColumn(
            "product_text", text.strip(F.concat_ws(" ", "clean_name", "product_keys"))
        )
        .select("src_pos", "product_id", "description", "clean_name", "product_text")
    )
