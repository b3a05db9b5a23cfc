"""Product summarization: model requests, built-in extractive summaries, and draft cleaning and validation."""

import re

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from shelfrank.core.joins import broadcast_or_materialize
from shelfrank.core.ordering import last_per_key
from shelfrank.core.scratch import materialize
from shelfrank.functions import text
from shelfrank.functions.prompts import (
    BANNED_PHRASES,
    NEUTRAL_OPENINGS,
    SUMMARY_TEMPLATE,
    SUMMARY_WORD_LIMIT,
    summary_prompt,
)

# Maximum number of evidence characters in a summary request.
EVIDENCE_LIMIT = 3500

PRAISE_LEAD = "Reviewers mention these strengths:"
COMPLAINT_LEAD = "Users report these drawbacks:"
FALLBACK_SUMMARY = "Reviewers mention no clear strengths or drawbacks."


class TooLong(ValueError):
    """Raised when a draft exceeds the word limit. The message contains the full draft."""


def checked_draft(draft: str) -> str:
    """Return the draft unchanged, or raise if it is empty or exceeds the word limit.

    The word count ignores tags and a stray leading letter followed by a period.
    """
    n_words = len(re.sub(r"\A[a-zA-Z]\.", "", re.sub("<[^>]+>", "", draft)).split())
    if not n_words:
        raise ValueError("the draft is empty")
    if n_words > SUMMARY_WORD_LIMIT:
        raise TooLong(draft)
    return draft


def build_balanced_requests(
    leaderboard: DataFrame, evidence: DataFrame, max_chars: int | None = None
) -> DataFrame:
    """Add a ``prompt`` with each product's evidence, and ``n_chars_lost`` to truncation if ``max_chars`` is set.

    Positive and negative evidence each get half of the limit, and either can use the other's unused share.
    """
    if max_chars is None:
        return build_summary_requests(leaderboard, None).withColumn(
            "n_chars_lost", F.lit(0)
        )
    agg_template = "listagg(name_title_text, ' ') WITHIN GROUP (ORDER BY evidence_rank) FILTER (WHERE sentiment = '{0}') {0}"
    by_sentiment = evidence.groupBy("product_id").agg(
        *[F.expr(agg_template.format(label)) for label in ("positive", "negative")]
    )
    budget_expr = f"{max_chars} - int(positive <> '' AND negative <> '')"
    truncate_exprs = [
        f"nullif(left({label}, int(greatest(({budget_expr}) div 2, {budget_expr} - length({other_label})))), '')"
        for label, other_label in (("positive", "negative"), ("negative", "positive"))
    ]
    truncated_text = F.expr(f"concat_ws(' ', {', '.join(truncate_exprs)})")
    joined = leaderboard.join(by_sentiment, "product_id", "left").fillna(
        "", ["positive", "negative"]
    )
    n_chars_lost = F.length("summary_reviews_string") - F.length(truncated_text)
    return build_summary_requests(
        joined.withColumns(
            {"n_chars_lost": n_chars_lost, "summary_reviews_string": truncated_text}
        ),
        None,
    )


def build_summary_requests(
    leaderboard: DataFrame,
    max_chars: int | None = EVIDENCE_LIMIT,
    template: str = SUMMARY_TEMPLATE,
) -> DataFrame:
    """Add ``evidence_cut``, the evidence truncated to ``max_chars``, and the ``prompt`` built from it."""
    prompt = summary_prompt(
        F.col("product_name"), F.col("category"), F.col("evidence_cut"), template
    )
    return leaderboard.withColumn(
        "evidence_cut", text.truncate("summary_reviews_string", max_chars)
    ).withColumn("prompt", prompt)


def with_truncation_stats(
    leaderboard: DataFrame, evidence: DataFrame, max_chars: int = EVIDENCE_LIMIT
) -> DataFrame:
    """Add counts of the characters, positive reviews and negative reviews truncated from each product's evidence."""
    cumulative_window = Window.partitionBy("product_id").orderBy(
        F.desc("sentiment"), "evidence_rank"
    )
    truncated_counts = (
        evidence.withColumn(
            "text_end",
            F.expr("sum(length(name_title_text) + 1)").over(cumulative_window) - 1,
        )
        .where(f"text_end > {max_chars}")
        .groupBy("product_id")
        .pivot("sentiment", ["positive", "negative"])
        .count()
    )
    return leaderboard.join(truncated_counts, "product_id", "left").selectExpr(
        *leaderboard.columns,
        f"greatest(length(summary_reviews_string) - {max_chars}L, 0L) AS n_chars_lost",
        "int(coalesce(positive, 0)) AS n_positive_lost",
        "int(coalesce(negative, 0)) AS n_negative_lost",
    )


def extract_representative_sentences(
    products: DataFrame,
    evidence: DataFrame,
    word_limit: int = SUMMARY_WORD_LIMIT,
    banned_phrases: tuple[str, ...] = (),
) -> DataFrame:
    """Add ``praise`` and ``complaints``: full sentences from a product's evidence, up to half the word limit each.

    Sentences are selected greedily by length-normalized weight, skipping any that do not fit or are mostly redundant.
    Sentences that occur in both positive and negative reviews, or contain any of ``banned_phrases``, are excluded.
    """
    word_budget = word_limit // 2
    candidates = _score_sentences(evidence).where(f"n_words <= {word_budget}")
    for phrase in banned_phrases:
        candidates = candidates.where(~F.lower("sentence").contains(phrase))
    selected_sentences = candidates.groupBy("product_id").agg(
        _select_sentences_within_budget("positive", word_budget).alias("praise"),
        _select_sentences_within_budget("negative", word_budget).alias("complaints"),
    )
    return products.join(selected_sentences, "product_id", "left").selectExpr(
        *products.columns,
        "coalesce(praise, array()) AS praise",
        "coalesce(complaints, array()) AS complaints",
    )


def build_extractive_drafts(products: DataFrame, evidence: DataFrame) -> DataFrame:
    """Add ``output``, a summary that follows the style rules and quotes representative praise and complaints."""
    word_limit = SUMMARY_WORD_LIMIT - len(f"{PRAISE_LEAD} {COMPLAINT_LEAD}".split())
    sections = [
        F.when(
            F.size(name) > 0,
            F.concat(F.lit(f'{prefix} "'), F.array_join(name, '" "'), F.lit('"')),
        )
        for name, prefix in (("praise", PRAISE_LEAD), ("complaints", COMPLAINT_LEAD))
    ]
    paragraph = F.coalesce(
        F.nullif(F.concat_ws(" ", *sections), F.lit("")), F.lit(FALLBACK_SUMMARY)
    )
    with_sentences = extract_representative_sentences(
        products, evidence, word_limit, BANNED_PHRASES
    )
    return with_sentences.select(*products.columns, paragraph.alias("output"))


def get_latest_summaries(drafts: DataFrame) -> DataFrame:
    """Return the latest non-null draft for each product as a cleaned ``summary``."""
    latest = last_per_key(
        drafts.where("draft_text IS NOT NULL"),
        ["product_id"],
        ["drafted_at", "draft_id"],
    )
    return latest.select(
        "product_id", "draft_id", text.clean_summary("draft_text").alias("summary")
    )


def audit_style(
    summaries: DataFrame, word_limit: int = SUMMARY_WORD_LIMIT
) -> DataFrame:
    """Check each ``summary`` for length and banned phrases. ``neutral_opening`` does not affect ``passes``."""
    summary_lower = F.lower("summary")
    return summaries.select(
        "product_id",
        text.count_words("summary").alias("n_words"),
        F.array_contains(
            F.array(*map(summary_lower.startswith, NEUTRAL_OPENINGS)), True
        ).alias("neutral_opening"),
        F.size(
            F.array_remove(F.array(*map(summary_lower.contains, BANNED_PHRASES)), False)
        ).alias("n_banned"),
    ).withColumn(
        "passes", F.expr(f"n_words BETWEEN 1 AND {word_limit} AND n_banned = 0")
    )


def audit_grounding(
    summaries: DataFrame, reviews: DataFrame, lexicon: DataFrame
) -> DataFrame:
    """Check each ``summary`` against its product's reviews for unsupported praise and omitted drawbacks.

    ``lexicon`` maps terms to a ``polarity``. Reviews are reduced to counts and distinct words before the join, to
    avoid skew from heavily reviewed products. ``reviews`` is scanned several times, so pass a materialized DataFrame.
    """

    def explode_words(*columns: str) -> Column:
        return F.explode_outer(
            F.array_distinct(text.extract_ascii_words(F.concat_ws(" ", *columns)))
        ).alias("word")

    polarity_flags = [
        F.expr("bool_or(polarity > 0) AS is_praise"),
        F.expr("bool_or(polarity < 0) AS is_complaint"),
    ]
    word_polarities = broadcast_or_materialize(
        lexicon.groupBy(F.col("term").alias("word")).agg(*polarity_flags)
    )
    review_words = reviews.select(
        "product_id", "src_pos", explode_words("review_title", "review_text")
    )
    name_words = (
        reviews.select("product_id", "product_name")
        .distinct()
        .select("product_id", explode_words("product_name"))
    )
    supported_words = (
        review_words.drop("src_pos")
        .union(name_words)
        .distinct()
        .withColumn("is_supported", F.lit(True))
    )
    complaints_by_product = (
        review_words.join(word_polarities, "word")
        .where("is_complaint")
        .groupBy("product_id")
    )
    return (
        summaries.select("product_id", explode_words("summary"))
        .join(supported_words, ["product_id", "word"], "left")
        .join(word_polarities, "word", "left")
        .groupBy("product_id")
        .agg(
            F.expr("try_divide(count(is_supported), count(word)) AS supported_share"),
            F.expr(
                "sort_array(collect_list(word) FILTER (WHERE is_praise AND is_supported IS NULL)) AS unsupported"
            ),
            F.expr("count_if(is_complaint) AS n_complaints"),
        )
        .join(
            reviews.groupBy("product_id").agg(F.expr("count(*) AS n_reviews")),
            "product_id",
            "left",
        )
        .join(
            complaints_by_product.agg(
                F.expr("count(DISTINCT src_pos) AS n_complaining")
            ),
            "product_id",
            "left",
        )
        .fillna(0, ["n_reviews", "n_complaining"])
        .selectExpr(
            "product_id",
            "n_reviews",
            "supported_share",
            "unsupported AS unsupported_praise",
            "n_complaining",
            "n_complaining > 0 AND n_complaints = 0 AS omits_drawbacks",
        )
    )


def _score_sentences(evidence: DataFrame) -> DataFrame:
    """Return each product's single-sentiment sentences with their content ``words``, ``n_words`` and ``weight``.

    A word's weight is its document frequency in the product's reviews with that sentiment. It is scaled by the word's
    association with the same sentiment across all products' evidence, so opinion words outweigh neutral ones.
    """
    sentence_window = Window.partitionBy("product_id", "sentence")
    occurrences = materialize(
        evidence.withColumn(
            "sentence", F.explode(F.array_distinct(text.sentences("review_text")))
        )
        .withColumn(
            "one_sided",
            F.min("sentiment").over(sentence_window)
            == F.max("sentiment").over(sentence_window),
        )
        .withColumn(
            "word", F.explode_outer(F.array_distinct(text.content_words("sentence")))
        )
        .select("product_id", "sentiment", "src_pos", "sentence", "one_sided", "word")
    )
    totals = dict(occurrences.groupBy("sentiment").count().collect())
    pos_freq, neg_freq = (
        f"count_if(sentiment = '{label}') / {totals.get(label, 1)}"
        for label in ("positive", "negative")
    )
    word_polarities = occurrences.groupBy("word").agg(
        F.expr(f"({pos_freq} - {neg_freq}) / ({pos_freq} + {neg_freq}) AS leaning")
    )
    doc_freq = (
        "size(collect_set(src_pos) OVER (PARTITION BY product_id, sentiment, word))"
    )
    weight_expr = f"{doc_freq} * (0.1 + greatest(if(sentiment = 'positive', leaning, -leaning), 0))"
    # Cast weights to decimal so their sums do not depend on row order.
    return (
        occurrences.join(word_polarities, "word", "left")
        .repartition("product_id")
        .withColumn(
            "weight",
            F.expr(f"cast(if(word IS NULL, 0, {weight_expr}) AS decimal(18, 6))"),
        )
        .where("one_sided")
        .dropDuplicates(["product_id", "sentence", "word"])
        .groupBy("product_id", "sentiment", "sentence")
        .agg(F.expr("sum(weight) AS weight"), F.expr("collect_list(word) AS words"))
        .withColumn("n_words", text.count_words("sentence"))
    )


def _select_sentences_within_budget(sentiment: str, word_budget: int) -> Column:
    """Build an aggregate expression that greedily selects the top sentences for a sentiment within ``word_budget``.

    A sentence is skipped if at least half of its content words appear in the sentences already selected.
    """
    return F.expr(f"""aggregate(
            sort_array(collect_list(struct(-weight / (n_words + 4) AS rank, sentence, n_words, words))
                       FILTER (WHERE sentiment = '{sentiment}')),
            struct(cast(array() AS array<string>) AS taken, 0 AS n_words, cast(array() AS array<string>) AS said),
            (state, next) -> if(
                state.n_words + next.n_words <= {word_budget}
                    AND 2 * size(array_intersect(next.words, state.said)) < greatest(size(next.words), 1),
                struct(array_append(state.taken, next.sentence) AS taken,
                       state.n_words + next.n_words AS n_words,
                       concat(state.said, next.words) AS said),
                state),
            state -> state.taken)""")
