"""Join saved model outputs to the clean reviews."""

from dataclasses import dataclass
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelfrank.core.joins import broadcast_or_materialize
from shelfrank.core.ordering import add_row_numbers
from shelfrank.core.scratch import materialize
from shelfrank.functions import text
from shelfrank.operators.cleaning import NUMERIC_COLUMNS

FACT_COLUMNS = (
    "src_pos",
    "product_id",
    *NUMERIC_COLUMNS,
    "sentiment",
    "review_category",
)

# Number of texts per call for each model type.
SENTIMENT_BATCH_SIZE = 16
VECTOR_BATCH_SIZE = 100


@dataclass(frozen=True)
class LabelledReviews:
    """Clean reviews split into fact columns and text columns, so that ranking never shuffles text.

    Attributes:
        facts: The ``FACT_COLUMNS`` of every clean review.
        texts: ``src_pos``, ``product_id``, ``product_name``, ``image_urls``, ``review_text`` and ``name_title_text``.
            Cleaning does not modify these columns and extra rows are harmless, so the raw reviews can be used.
    """

    facts: DataFrame
    texts: DataFrame

    @classmethod
    def split(cls, annotated: DataFrame, texts: DataFrame) -> "LabelledReviews":
        """Materialize the fact columns of annotated reviews, since they are read multiple times."""
        return cls(materialize(annotated.select(*FACT_COLUMNS)), texts)

    def of_products(self, products: DataFrame) -> "LabelledReviews":
        """Filter to the reviews of the given products."""
        product_ids = broadcast_or_materialize(products.select("product_id"))
        return LabelledReviews(
            *(
                df.join(product_ids, "product_id", "left_semi")
                for df in (self.facts, self.texts)
            )
        )

    def clean_texts(self) -> DataFrame:
        """Return the rows of ``texts`` that belong to clean reviews."""
        return self.texts.join(self.facts.select("src_pos"), "src_pos", "left_semi")


def with_sentiment(reviews: DataFrame, sentiments: DataFrame) -> DataFrame:
    """Add each review's ``sentiment``, or null if missing."""
    return reviews.join(sentiments.select("src_pos", "sentiment"), "src_pos", "left")


def with_category(reviews: DataFrame, categories: DataFrame) -> DataFrame:
    """Add the review-level category as ``review_category``, or null if missing."""
    return reviews.join(
        categories.selectExpr("src_pos", "category AS review_category"),
        "src_pos",
        "left",
    )


def join_annotations(
    reviews: DataFrame, sentiments: DataFrame, categories: DataFrame
) -> DataFrame:
    """Left join ``sentiment`` and ``review_category`` onto the reviews. Labels for unknown reviews are ignored."""
    return with_category(with_sentiment(reviews, sentiments), categories)


def compute_coverage(
    raw: DataFrame, clean: DataFrame, outputs: dict[str, DataFrame]
) -> DataFrame:
    """Count matched, unusable, missing, dropped and orphaned reviews for each kind of model output.

    ``outputs`` maps each kind to a DataFrame with ``src_pos``, which may have duplicates, and a ``usable`` flag.
    All inputs are unioned and aggregated by review in a single pass.
    """
    flag_dfs = [
        raw.selectExpr("src_pos", "false AS is_clean"),
        clean.selectExpr("src_pos", "true AS is_clean"),
        *(
            df.selectExpr("src_pos", f"usable AS `{kind}`")
            for kind, df in outputs.items()
        ),
    ]
    # After aggregation, a flag is null if the review is absent from that table, and true if any of its rows is true.
    review_flags = (
        reduce(
            lambda left, right: left.unionByName(right, allowMissingColumns=True),
            flag_dfs,
        )
        .groupBy("src_pos")
        .agg(*[F.max(flag).alias(flag) for flag in ("is_clean", *outputs)])
    )
    counts = [
        F.struct(
            F.lit(kind).alias("annotation"),
            F.expr("count_if(is_clean) AS n_clean"),
            F.expr(f"count_if(is_clean AND `{kind}`) AS n_matched"),
            F.expr(f"count_if(is_clean AND NOT `{kind}`) AS n_unusable"),
            F.expr(f"count_if(is_clean AND `{kind}` IS NULL) AS n_missing"),
            F.expr(f"count_if(NOT is_clean AND `{kind}` IS NOT NULL) AS n_dropped"),
            F.expr(
                f"count_if(is_clean IS NULL AND `{kind}` IS NOT NULL) AS n_orphaned"
            ),
        )
        for kind in outputs
    ]
    return review_flags.agg(F.array(*counts).alias("counts")).select(F.inline("counts"))


def build_pending_batches(
    reviews: DataFrame, labelled: DataFrame, embedded: DataFrame
) -> DataFrame:
    """Return the pending model inputs, batched in input order.

    ``labelled`` and ``embedded`` contain the distinct ``src_pos`` values of reviews that no longer need a sentiment
    label or an embedding, respectively.
    """
    pending = (
        reviews.select("src_pos", "product_name", "review_title", "review_text")
        .join(labelled.selectExpr("src_pos", "true AS labelled"), "src_pos", "left")
        .join(embedded.selectExpr("src_pos", "true AS embedded"), "src_pos", "left")
        .withColumn("annotation", F.expr("explode(array('sentiment', 'vector'))"))
        .where("if(annotation = 'sentiment', labelled, embedded) IS NULL")
    )
    model_input = F.when(
        F.expr("annotation = 'sentiment'"), text.build_sentiment_input()
    ).otherwise(text.name_title_text("product_name", "review_title", "review_text"))
    inputs = pending.select("annotation", "src_pos", model_input.alias("model_input"))
    batch_size = (
        f"if(annotation = 'sentiment', {SENTIMENT_BATCH_SIZE}, {VECTOR_BATCH_SIZE})"
    )
    return add_row_numbers(inputs, ["annotation"], ["src_pos"], "place").selectExpr(
        "annotation",
        "src_pos",
        f"(place - 1) div {batch_size} + 1 AS batch_no",
        "model_input",
    )
