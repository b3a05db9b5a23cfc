"""Queries for ingesting and cleaning reviews."""

from pyspark.sql import DataFrame, SparkSession

from shelfrank.core import ordering
from shelfrank.core.frames import repartition_if_small
from shelfrank.core.scratch import materialize
from shelfrank.functions.fields import DEFAULT_SEED
from shelfrank.jobs import ingest
from shelfrank.operators import cleaning
from shelfrank.plans.inputs import Inputs, resolve_output_dir
from shelfrank.sources.json_files import JSON_TEXT_COLUMNS
from shelfrank.sources.store import Table
from shelfrank.sources.tables import REVIEW_HEADERS


def ingest_review_files(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Ingest each delivered CSV file using its own header, and quarantine invalid files and records."""
    records = ingest.ingest_csv(
        spark, Inputs(spark, data_dir).delivery, resolve_output_dir(spark, output_dir)
    )
    return records.select(*ingest.RECORD_ORDER, *REVIEW_HEADERS)


def quarantined_records(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """List the files and records quarantined during ingestion, with rejection reasons to report to the crawler."""
    inputs = Inputs(spark, data_dir)
    output_path = resolve_output_dir(spark, output_dir)
    ingest.ingest_csv(spark, inputs.delivery, output_path)
    return ingest.get_quarantine_table(spark, output_path).read().drop("file_name")


def read_json_records(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Ingest the delivered JSON arrays into a typed table, and quarantine malformed files."""
    records = ingest.ingest_json(
        spark, Inputs(spark, data_dir).delivery, resolve_output_dir(spark, output_dir)
    )
    return records.select(*ingest.RECORD_ORDER, *JSON_TEXT_COLUMNS, "rating")


def prepare_review_files(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Ingest the delivered CSV files, then clean the reviews and number them in random order."""
    prepared = ingest.prepare_delivery(
        spark, Inputs(spark, data_dir).delivery, resolve_output_dir(spark, output_dir)
    )
    return prepared.drop(
        "primary_categories", "review_date", "review_title", "review_text"
    )


def clean_reviews(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Save the deduplicated, complete and typed reviews used by all downstream stages."""
    return Table(
        spark, f"{resolve_output_dir(spark, output_dir)}/clean_reviews"
    ).replace(Inputs(spark, data_dir).clean)


def cleaning_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the rows dropped by each cleaning step, per source file."""
    return cleaning.cleaning_audit(Inputs(spark, data_dir).raw)


def stable_review_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Generate a content-based ID for each distinct review, independent of input order."""
    return cleaning.generate_review_ids(Inputs(spark, data_dir).raw)


def shuffle_reviews(
    spark: SparkSession, data_dir: str, seed: int = DEFAULT_SEED
) -> DataFrame:
    """Assign consecutive row numbers to the clean reviews in a reproducible random order."""
    reviews = materialize(Inputs(spark, data_dir).clean.select("src_pos", "product_id"))
    return ordering.shuffle_rows(reviews, ["src_pos"], "shuffled_pos", seed)


def dedup_normalized_text(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate reviews by normalized text, so that a model scores each distinct text once."""
    reviews = repartition_if_small(
        Inputs(spark, data_dir).raw.select(
            "src_pos", "product_id", "review_title", "review_text"
        )
    )
    deduplicated = cleaning.deduplicate_by_text(reviews, "clean_text", normalize=True)
    return deduplicated.select("src_pos", "product_id", "clean_text", "n_rows")


def product_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Derive the distinct product descriptions, with names cleaned for clustering."""
    return cleaning.build_product_texts(Inputs(spark, data_dir).raw)
