"""Select the reviews to quote as evidence for each picked product and build the leaderboard."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelfrank.core.joins import fetch_columns, broadcast_or_materialize
from shelfrank.core.ordering import top_n_per_key
from shelfrank.operators.annotations import LabelledReviews
from shelfrank.operators.ranking import (
    CATEGORY_ID,
    DEFAULT_RULES,
    RankingRules,
    with_listing,
)

# Sort positive reviews before negative ones, then by helpfulness.
EVIDENCE_ORDER = "sentiment DESC, evidence_rank"


def select_evidence(
    picks_df: DataFrame, reviews: LabelledReviews, rules: RankingRules = DEFAULT_RULES
) -> DataFrame:
    """Select each pick's most helpful positive and negative reviews, in proportion to its sentiment ratios.

    Both quotas are rounded down and unused quota is not reallocated. Neutral and unlabelled reviews are excluded.
    Ranking does not read the review text, which is fetched only for the selected reviews.
    """
    evidence_size = rules.evidence_size
    quotas_df = picks_df.selectExpr(
        "product_id",
        "positive_ratio + negative_ratio AS decided",
        "stack(2, 'positive', positive_ratio, 'negative', negative_ratio) AS (sentiment, ratio)",
    ).selectExpr(
        "product_id",
        "sentiment",
        f"int(floor({evidence_size} * try_divide(ratio, decided))) AS quota",
    )
    key_cols = ["product_id", "sentiment"]
    candidates_df = reviews.facts.select("src_pos", *key_cols, "num_helpful").join(
        broadcast_or_materialize(quotas_df), key_cols
    )
    ranked_df = top_n_per_key(
        candidates_df,
        key_cols,
        [F.desc("num_helpful"), "src_pos"],
        evidence_size,
        "evidence_rank",
    )
    selected_df = broadcast_or_materialize(ranked_df.where("evidence_rank <= quota"))
    return fetch_columns(
        selected_df, reviews.texts, "src_pos", ["review_text", "name_title_text"]
    ).select(
        "src_pos",
        *key_cols,
        "quota",
        "evidence_rank",
        "num_helpful",
        "review_text",
        "name_title_text",
    )


def leaderboard(
    picks_df: DataFrame, evidence_df: DataFrame, reviews: LabelledReviews
) -> DataFrame:
    """Return one row per pick with its name, image and evidence text, which is empty if there is no evidence."""
    evidence_text_df = evidence_df.groupBy("product_id").agg(
        F.expr("count(*) AS n_evidence"),
        F.expr(
            f"listagg(name_title_text, ' ') WITHIN GROUP (ORDER BY {EVIDENCE_ORDER}) AS evidence_text"
        ),
    )
    return (
        with_listing(picks_df, reviews)
        .join(evidence_text_df, "product_id", "left")
        .selectExpr(
            "product_id",
            "side",
            "category",
            "side_rank",
            "total_score_1",
            f"{CATEGORY_ID} AS category_id",
            "n_reviews",
            "product_name",
            "image_urls",
            "int(coalesce(n_evidence, 0)) AS n_evidence",
            "coalesce(evidence_text, '') AS summary_reviews_string",
        )
    )
