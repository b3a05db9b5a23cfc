"""Input tables in a data directory, and derived DataFrames shared across queries."""

from functools import cached_property

from pyspark.sql import DataFrame, SparkSession

from shelfrank.core.scratch import materialize, scratch_path
from shelfrank.functions.vectors import is_valid_vector
from shelfrank.jobs.stages import STAGE_INPUTS, StageRun
from shelfrank.operators import (
    annotations,
    categories,
    cleaning,
    evidence,
    ranking,
    sentiment,
)
from shelfrank.operators.topics import CATEGORY_COUNT
from shelfrank.sources.deliveries import Delivery, unpack_delivery
from shelfrank.sources.tables import read_table, get_table_version

REVIEW_VECTOR_SIZE = 32
LISTING_VECTOR_SIZE = 24


class Inputs:
    """Per-query access to a data directory. Each DataFrame is built lazily on first access."""

    def __init__(self, spark: SparkSession, data_dir: str):
        self.spark = spark
        self.data_dir = data_dir

    def table(self, name: str) -> DataFrame:
        """Read an input table by name."""
        return read_table(self.spark, self.data_dir, name)

    def stage_run(self, output_dir: str) -> StageRun:
        """Create a resumable run of all pipeline stages over these tables."""
        tables = {
            name
            for dependencies in STAGE_INPUTS.values()
            for name in dependencies
            if name not in STAGE_INPUTS
        }
        return StageRun(
            raw_reviews=self.raw,
            sentiment_replies=self.table("sentiment_replies"),
            review_vectors=self.table("review_vectors"),
            category_vectors=self.category_vectors,
            summary_drafts=self.table("summary_drafts"),
            vector_size=REVIEW_VECTOR_SIZE,
            output_dir=output_dir,
            input_versions={
                name: get_table_version(self.spark, self.data_dir, name)
                for name in tables
            },
        )

    @cached_property
    def raw(self) -> DataFrame:
        """The raw reviews."""
        return self.table("raw_reviews")

    @cached_property
    def clean(self) -> DataFrame:
        """The clean reviews."""
        return cleaning.clean_reviews(self.raw)

    @cached_property
    def sentiments(self) -> DataFrame:
        """The sentiment per review, resolved from stored classifier responses."""
        return sentiment.resolve_sentiment(self.table("sentiment_replies"))

    @cached_property
    def review_vectors(self) -> DataFrame:
        """The valid review embeddings."""
        return self.table("review_vectors").where(
            is_valid_vector("embedding", REVIEW_VECTOR_SIZE)
        )

    @cached_property
    def clean_vectors(self) -> DataFrame:
        """The valid embeddings of clean reviews."""
        return self.review_vectors.join(
            self.clean.select("src_pos"), "src_pos", "left_semi"
        )

    @cached_property
    def listings(self) -> DataFrame:
        """The product listings with a valid embedding."""
        return self.table("product_listings").where(
            is_valid_vector("embedding", LISTING_VECTOR_SIZE)
        )

    @cached_property
    def category_vectors(self) -> DataFrame:
        """The embeddings of the active category list."""
        return self.table("category_vectors").where(f"list_size = {CATEGORY_COUNT}")

    @cached_property
    def category_list(self) -> categories.CategoryList:
        """The valid entries of ``category_vectors``, collected to the driver."""
        return categories.CategoryList.collect(
            self.category_vectors, REVIEW_VECTOR_SIZE
        )

    @cached_property
    def categories(self) -> DataFrame:
        """The nearest category per review."""
        return categories.assign_categories(
            self.table("review_vectors"), self.category_vectors, REVIEW_VECTOR_SIZE
        )

    @cached_property
    def with_sentiment(self) -> DataFrame:
        """The clean reviews with their sentiment."""
        return annotations.with_sentiment(self.clean, self.sentiments)

    @cached_property
    def with_category(self) -> DataFrame:
        """The clean reviews with their review-level category."""
        return annotations.with_category(self.clean, self.categories)

    @cached_property
    def annotated(self) -> DataFrame:
        """The clean reviews with sentiment and category labels."""
        return annotations.join_annotations(
            self.clean, self.sentiments, self.categories
        )

    @cached_property
    def labelled(self) -> annotations.LabelledReviews:
        """The annotated reviews as a materialized fact table, paired with the raw table for text lookups."""
        return annotations.LabelledReviews.split(
            self.annotated, cleaning.with_name_title_text(self.raw)
        )

    @cached_property
    def picks(self) -> DataFrame:
        """The best and worst products."""
        return ranking.build_best_and_worst(self.labelled.facts)

    @cached_property
    def evidence(self) -> DataFrame:
        """The reviews quoted as evidence for the best and worst products."""
        return evidence.select_evidence(self.picks, self.labelled)

    @cached_property
    def saved_evidence(self) -> DataFrame:
        """The evidence, materialized so that queries that reuse it scan the review text only once."""
        return materialize(self.evidence)

    @cached_property
    def leaderboard(self) -> DataFrame:
        """The best and worst products with their names and evidence text."""
        return evidence.leaderboard(self.picks, self.saved_evidence, self.labelled)

    @cached_property
    def delivery(self) -> Delivery:
        """The delivered files, unpacked into a scratch directory."""
        return unpack_delivery(
            self.table("review_files"), scratch_path(self.spark, "delivery")
        )


def resolve_output_dir(spark: SparkSession, output_dir: str | None) -> str:
    """Return ``output_dir`` if provided, otherwise a scratch directory."""
    return output_dir or scratch_path(spark, "output")
