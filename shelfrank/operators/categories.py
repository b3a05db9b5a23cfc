"""Assign categories to reviews by embedding similarity, and to products by majority vote of their reviews."""

from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Row, SparkSession, Window
from pyspark.sql import functions as F

from shelfrank.core.frames import create_small_df
from shelfrank.core.joins import join_lookup
from shelfrank.core.matrices import dot_products, map_vectors, unit_rows
from shelfrank.core.ordering import last_per_key
from shelfrank.core.scratch import materialize
from shelfrank.functions.text import comma_items
from shelfrank.functions.vectors import is_valid_vector

# Maximum number of category vectors sent to tasks at once.
MAX_CATEGORIES = 4096


@dataclass(frozen=True)
class CategoryList:
    """A small in-memory list of category names and their embeddings. Ties resolve to the earlier entry."""

    names: list[str]
    vectors: np.ndarray

    @classmethod
    def from_rows(cls, rows: Sequence[Row], size: int) -> "CategoryList":
        """Build the list from collected rows with a ``category`` and an ``embedding`` of dimension ``size``."""
        return cls(
            [row.category for row in rows],
            np.array([row.embedding for row in rows]).reshape(-1, size),
        )

    @classmethod
    def collect(cls, categories: DataFrame, size: int) -> "CategoryList":
        """Collect the valid (``entry_id``, ``category``, ``embedding``) rows to the driver. The table must be small."""
        return cls.from_rows(
            collect_categories(categories.where(is_valid_vector("embedding", size))),
            size,
        )

    def to_table(self, spark: SparkSession) -> DataFrame:
        """Convert the list to a DataFrame with the schema that :meth:`collect` expects."""
        rows = zip(range(1, len(self.names) + 1), self.names, self.vectors.tolist())
        return create_small_df(
            spark, rows, "entry_id bigint, category string, embedding array<float>"
        )

    def most_similar(self, embeddings: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the index and cosine similarity of the nearest category for each embedding."""
        similarities = dot_products(unit_rows(embeddings), unit_rows(self.vectors))
        return (
            similarities.argmax(axis=1),
            similarities.max(axis=1).clip(-1.0, 1.0) + 0.0,
        )

    def named(self, indices: np.ndarray) -> pa.Array:
        """Return the category names at the given indices."""
        return pa.array(self.names, pa.string()).take(indices)

    def assign(
        self, vectors: DataFrame, keep: Sequence[str] = ("src_pos",)
    ) -> DataFrame:
        """Return ``keep``, ``category`` and ``cosine`` per valid vector, in batch or streaming, without a shuffle."""

        def match_batch(embeddings: np.ndarray, _: pa.RecordBatch) -> list:
            indices, similarities = self.most_similar(embeddings)
            return [self.named(indices), similarities]

        valid = vectors.where(
            is_valid_vector("embedding", self.vectors.shape[1])
            if self.names
            else "false"
        )
        projected = valid.select(*dict.fromkeys([*keep, "embedding"]))
        return map_vectors(
            projected, match_batch, "category string, cosine double", keep
        )


def collect_categories(categories: DataFrame) -> list[Row]:
    """Collect category rows in ``entry_id`` order. Raises ``ValueError`` if there are more than ``MAX_CATEGORIES``."""
    rows = categories.orderBy("entry_id").limit(MAX_CATEGORIES + 1).collect()
    if len(rows) > MAX_CATEGORIES:
        raise ValueError(f"this step handles at most {MAX_CATEGORIES} categories")
    return rows


def assign_categories(
    vectors: DataFrame,
    categories: DataFrame,
    size: int,
    page_size: int = MAX_CATEGORIES,
) -> DataFrame:
    """Assign the nearest ``category`` and its ``cosine`` to each review with a valid vector of dimension ``size``.

    A zero vector has similarity 0 to every vector, and ties resolve to the lowest ``entry_id``. Categories are sent in
    the task closure to avoid shuffling reviews. Lists longer than ``page_size`` are matched one page at a time.
    """
    matches = []
    for page in _paginate_categories(categories, size, page_size):
        if not matches and len(page.names) < page_size:
            return page.assign(vectors)
        matches.append(
            materialize(
                page.assign(vectors).withColumn("precedence", F.lit(-len(matches)))
            )
        )
    return last_per_key(
        reduce(DataFrame.union, matches), ["src_pos"], ["cosine", "precedence"]
    ).drop("precedence")


def majority_vote(votes_col: str) -> Column:
    """Aggregate to the non-null ``review_category`` with the most votes, breaking ties by the smallest name."""
    top_category_sql = f"min_by(review_category, struct(-{votes_col}, review_category))"
    return F.expr(f"{top_category_sql} FILTER (WHERE review_category IS NOT NULL)")


def count_category_votes(reviews: DataFrame) -> DataFrame:
    """Count reviews as ``n_votes`` per product and ``review_category``, excluding rows where either is null."""
    valid_reviews = reviews.where(
        "product_id IS NOT NULL AND review_category IS NOT NULL"
    )
    return valid_reviews.groupBy("product_id", "review_category").agg(
        F.expr("count(*) AS n_votes")
    )


def compute_majority_category(reviews: DataFrame) -> DataFrame:
    """Return each product's most frequent review category, with vote and category counts."""
    return (
        count_category_votes(reviews)
        .groupBy("product_id")
        .agg(
            majority_vote("n_votes").alias("category"),
            F.expr("max(n_votes) AS n_votes"),
            F.expr("sum(n_votes) AS total_votes"),
            F.expr("int(count(*)) AS n_categories"),
        )
    )


def with_final_category(reviews: DataFrame) -> DataFrame:
    """Add the product's majority category as ``final_category`` to every review, including uncategorized ones."""
    lookup = materialize(
        compute_majority_category(reviews).selectExpr(
            "product_id", "category AS final_category"
        )
    )
    return join_lookup(reviews, lookup, ["product_id"]).select(
        *reviews.columns, "final_category"
    )


def build_department_crosstab(reviews: DataFrame) -> DataFrame:
    """Compute review count, product count and mean ``cosine`` per seller department and predicted ``category``."""
    department = F.explode(F.array_distinct(comma_items("primary_categories")))
    return (
        reviews.withColumn("department", department)
        .groupBy("department", "category")
        .agg(
            F.expr("count(*) AS n_reviews"),
            F.expr("count(DISTINCT product_id) AS n_products"),
            F.expr("avg(cosine) AS mean_cosine"),
        )
        .withColumn(
            "department_share",
            F.col("n_reviews")
            / F.sum("n_reviews").over(Window.partitionBy("department")),
        )
    )


def _paginate_categories(
    categories: DataFrame, size: int, page_size: int
) -> Iterator[CategoryList]:
    """Yield valid categories by ``entry_id`` in pages of ``page_size``. The last page is shorter and may be empty."""
    valid = remaining = categories.where(is_valid_vector("embedding", size))
    while True:
        rows = remaining.orderBy("entry_id").limit(page_size).collect()
        yield CategoryList.from_rows(rows, size)
        if len(rows) < page_size:
            return
        remaining = valid.where(F.col("entry_id") > rows[-1].entry_id)
