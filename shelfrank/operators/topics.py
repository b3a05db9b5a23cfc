"""Two-step category discovery: extract topics from batches of shuffled reviews, then merge them into categories."""

from collections.abc import Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from shelfrank.core.joins import broadcast_or_materialize
from shelfrank.core.ordering import (
    last_per_key,
    add_row_numbers,
    shuffle_rows,
    top_n_per_key,
)
from shelfrank.functions import text
from shelfrank.functions.fields import DEFAULT_SEED
from shelfrank.functions.prompts import merge_prompt, topic_prompt
from shelfrank.operators.tokens import tokenize_texts, count_by_key

TOPIC_BATCH_SIZE = 1000
CATEGORY_COUNT = 6

# A topic must occur in at least this percentage of its batch's reviews and contain no stop words.
MIN_TOPIC_PERCENT = 1
TOPIC_STOP_WORDS = (
    "name",
    "title",
    "review",
    "the",
    "and",
    "for",
    "this",
    "but",
    "not",
    "with",
)

# A merge request is stored in rows of at most this many topics.
TOPICS_PER_MERGE_PART = 5000


def batch_reviews(
    reviews: DataFrame, batch_size: int = TOPIC_BATCH_SIZE, seed: int = DEFAULT_SEED
) -> DataFrame:
    """Add ``shuffled_pos`` and ``batch_no``, both 1-based. Shuffling gives each batch a mix of products."""
    shuffled = shuffle_rows(reviews, ["src_pos"], "shuffled_pos", seed)
    return shuffled.withColumn(
        "batch_no", F.expr(f"(shuffled_pos - 1) div {batch_size} + 1")
    )


def build_topic_requests(
    batched_reviews: DataFrame, n_topics: int = CATEGORY_COUNT
) -> DataFrame:
    """Build one request per batch, with its ``members`` in shuffled order and a ``prompt`` containing their texts."""
    sorted_reviews = F.expr(
        "sort_array(collect_list(struct(shuffled_pos, src_pos, name_title_text))) AS reviews"
    )
    return (
        batched_reviews.groupBy("batch_no")
        .agg(sorted_reviews)
        .select(
            "batch_no",
            F.expr("size(reviews) AS n_reviews"),
            F.expr("reviews.src_pos AS members"),
            topic_prompt(F.array_join("reviews.name_title_text", "\n"), n_topics).alias(
                "prompt"
            ),
        )
    )


def extract_keyword_topics(
    batched_reviews: DataFrame, n_topics: int = CATEGORY_COUNT
) -> DataFrame:
    """Return ``n_reviews``, ``n_chars`` and the top ``topics`` with their ``n_mentions`` for each batch.

    Reviewers refer to a product by its type rather than its brand or colour, so unigrams and bigrams are ranked by
    how often reviews repeat them from the product name. Raw frequency is only a fallback.
    """
    schema = StructType.fromDDL(
        "batch_no bigint, n_reviews int, n_chars bigint, topics array<struct<topic: string, n_mentions: int>>"
    )
    arrow_schema = to_arrow_schema(schema)

    def summarize_batch(batch: pa.Table) -> pa.Table:
        texts = batch["name_title_text"].combine_chunks()
        row = [
            batch["batch_no"][0],
            len(texts),
            pc.sum(pc.utf8_length(texts)),
            _extract_batch_topics(texts, n_topics),
        ]
        return pa.table([[value] for value in row], schema=arrow_schema)

    return (
        batched_reviews.select("batch_no", "name_title_text")
        .groupBy("batch_no")
        .applyInArrow(summarize_batch, schema)
    )


def parse_valid_topics(
    batched_reviews: DataFrame, replies: DataFrame, n_topics: int = CATEGORY_COUNT
) -> DataFrame:
    """Parse the first ``n_topics`` valid topics from each batch's ``output``, numbered by ``topic_no``.

    Items are normalized to lowercase words. Like built-in topics, they must be unigrams or bigrams that occur in
    enough of the batch's reviews. This filters out list numbering, filler text, duplicates and hallucinated topics.
    """
    items = replies.select(
        "batch_no",
        "n_reviews",
        F.posexplode(F.split("output", "[,\n]")).alias("place", "item"),
    )
    words = text.extract_unicode_words("item")
    is_topic = F.size(words).between(1, 2) & F.forall(
        words, lambda w: (F.length(w) >= 3) & ~w.isin(*TOPIC_STOP_WORDS)
    )
    by_topic = items.where(is_topic).groupBy(
        "batch_no", "n_reviews", F.array_join(words, " ").alias("topic")
    )
    mention_counts = count_mentions(
        batched_reviews, by_topic.agg(F.min("place").alias("place"))
    )
    frequent_topics = mention_counts.where(
        f"100 * n_mentions >= {MIN_TOPIC_PERCENT} * n_reviews"
    )
    return top_n_per_key(frequent_topics, ["batch_no"], ["place"], n_topics, "topic_no")


def count_mentions(batched_reviews: DataFrame, topics: DataFrame) -> DataFrame:
    """Add ``n_mentions`` per ``batch_no`` and ``topic``: the number of reviews in the batch that contain the topic."""
    reviews = batched_reviews.select(
        "batch_no", _normalize_for_word_match("name_title_text").alias("review_words")
    )
    return (
        topics.withColumn("topic_words", _normalize_for_word_match("topic"))
        .join(reviews, "batch_no")
        .groupBy(*topics.columns)
        .agg(F.expr("int(count_if(contains(review_words, topic_words))) AS n_mentions"))
    )


def explode_reply_items(
    replies: DataFrame,
    reply_col: str,
    passthrough_cols: Sequence[str],
    max_items: int | None = None,
) -> DataFrame:
    """Explode each comma-separated reply into one row per ``topic``, with a 1-based ``item_no``.

    If ``max_items`` is set, each reply is deduplicated and limited to that many items.
    """
    item_array = text.comma_items(reply_col)
    if max_items is not None:
        item_array = F.slice(F.array_distinct(item_array), 1, max_items)
    items = replies.select(
        *passthrough_cols, F.posexplode(item_array).alias("place", "topic")
    )
    return items.select(*passthrough_cols, F.expr("place + 1 AS item_no"), "topic")


def parse_logged_topics(calls: DataFrame) -> DataFrame:
    """Parse the items from the latest successful reply to each logged topic and merge request."""
    request_key = ["run_id", "call_stage", "batch_no"]
    successful_calls = calls.where(
        "call_stage IN ('topics', 'merge') AND error_text IS NULL AND reply_text IS NOT NULL"
    )
    return explode_reply_items(
        last_per_key(successful_calls, request_key, ["called_at", "call_id"]),
        "reply_text",
        request_key,
    )


def count_topics(topics: DataFrame) -> DataFrame:
    """Count ``n_batches`` per run and lowercase topic, with their share of the run's batches that have any topic."""
    normalized = topics.select("run_id", "batch_no", F.lower("topic").alias("topic"))
    run_totals = normalized.groupBy("run_id").agg(
        F.expr("count(DISTINCT batch_no) AS run_batches")
    )
    return (
        normalized.groupBy("run_id", "topic")
        .agg(F.expr("count(DISTINCT batch_no) AS n_batches"))
        .join(broadcast_or_materialize(run_totals), "run_id")
        .selectExpr(
            "run_id", "topic", "n_batches", "n_batches / run_batches AS batch_share"
        )
    )


def select_top_topics(
    topic_counts: DataFrame, n_categories: int = CATEGORY_COUNT
) -> DataFrame:
    """Select each run's top topics by batch count as its categories, breaking ties alphabetically."""
    ranked = top_n_per_key(
        topic_counts,
        ["run_id"],
        [F.desc("n_batches"), "topic"],
        n_categories,
        "category_no",
    )
    return ranked.selectExpr(
        "run_id", "category_no", "topic AS category", "n_batches", "batch_share"
    )


def build_topic_lists(
    topic_counts: DataFrame, topics_per_part: int = TOPICS_PER_MERGE_PART
) -> DataFrame:
    """Format each run's topics and batch counts as ``lines``, most frequent first, in parts numbered by ``part_no``."""
    lines = F.expr(
        "listagg(concat(topic, ' (', n_batches, ')', char(10))) WITHIN GROUP (ORDER BY place) AS lines"
    )
    return (
        add_row_numbers(
            topic_counts, ["run_id"], [F.desc("n_batches"), "topic"], "place"
        )
        .groupBy("run_id", F.expr(f"(place - 1) div {topics_per_part} + 1 AS part_no"))
        .agg(F.expr("count(*) AS n_topics"), lines)
    )


def merge_requests(
    topic_counts: DataFrame,
    n_categories: int = CATEGORY_COUNT,
    topics_per_part: int = TOPICS_PER_MERGE_PART,
) -> DataFrame:
    """Build one request per run that lists all its topics for a model to merge.

    To get the full request, concatenate a run's ``prompt`` values in ``part_no`` order with no separator. The first
    part contains the instruction and is usually the only one.
    """
    prompt = F.when(
        F.expr("part_no = 1"), merge_prompt(F.col("lines"), n_categories)
    ).otherwise(F.col("lines"))
    return (
        build_topic_lists(topic_counts, topics_per_part)
        .withColumn("prompt", prompt)
        .drop("lines")
    )


def runs_without_topics(calls: DataFrame) -> DataFrame:
    """Return the runs whose topic requests all failed, with the number of batches attempted."""
    return (
        calls.where("call_stage = 'topics'")
        .groupBy("run_id")
        .agg(
            F.expr("count(DISTINCT batch_no) AS n_batches"),
            F.expr("max(called_at) AS last_called_at"),
            F.expr("every(error_text IS NOT NULL) AS all_failed"),
        )
        .where("all_failed")
        .drop("all_failed")
    )


def _normalize_for_word_match(text_col: str) -> Column:
    """Lowercase the text and surround each word with single spaces so that ``contains`` matches whole words."""
    return F.regexp_replace(
        F.concat(F.lit(" "), F.lower(text_col), F.lit(" ")), r"\P{L}+", " "
    )


def _extract_batch_topics(texts: pa.Array, n_topics: int) -> list[tuple[str, int]]:
    """Return the top topics in one batch, each with the number of reviews that mention it."""
    parts = pc.split_pattern(texts, " Title: ", max_splits=1)
    tokens = tokenize_texts(parts.flatten())
    is_content = tokens.has_content(TOPIC_STOP_WORDS)
    starts = tokens.pair_starts()
    pad_id = len(tokens.vocabulary)
    unigram_idx = np.flatnonzero(is_content)
    bigram_idx = starts[is_content[starts] & is_content[starts + 1]]

    # Encode each mention (first word, second word, review) as one integer. Unigrams use pad_id as the second word.
    shape = (pad_id + 1, pad_id + 1, len(texts))
    positions = np.concatenate([unigram_idx, bigram_idx])
    review_idx = pc.list_parent_indices(parts).to_numpy()[tokens.rows[positions]]
    second_ids = np.concatenate(
        [np.full(len(unigram_idx), pad_id), tokens.ids[bigram_idx + 1]]
    )
    mentions = np.ravel_multi_index(
        (tokens.ids[positions], second_ids, review_idx), shape
    )
    in_name = tokens.rows[positions] == parts.offsets.to_numpy()[review_idx]
    name_mentions = count_by_key(mentions[in_name])[0]
    body_mentions = count_by_key(mentions[~in_name])[0]
    distinct_mentions, n_parts = count_by_key(
        np.concatenate([name_mentions, body_mentions])
    )

    # A bigram repeated from the product name ("desk lamp") does not also count as repeated unigrams ("desk", "lamp").
    repeated = distinct_mentions[n_parts == 2]
    first_word, second_word, review = np.unravel_index(repeated, shape)
    covered_unigrams = [
        np.ravel_multi_index((word_ids, pad_id, review), shape)[second_word != pad_id]
        for word_ids in (first_word, second_word)
    ]
    repeated = np.setdiff1d(repeated, covered_unigrams)

    repeat_counts, name_counts = (
        dict(zip(*count_by_key(codes // len(texts))))
        for codes in (repeated, name_mentions)
    )
    terms, n_mentions = count_by_key(distinct_mentions // len(texts))
    is_frequent = 100 * n_mentions >= MIN_TOPIC_PERCENT * len(texts)
    candidates = []
    for term, n in zip(terms[is_frequent].tolist(), n_mentions[is_frequent].tolist()):
        topic = " ".join(
            tokens.vocabulary[word_id]
            for word_id in divmod(term, pad_id + 1)
            if word_id != pad_id
        )
        candidates.append(
            (-repeat_counts.get(term, 0), -name_counts.get(term, 0), -n, topic)
        )
    return [
        (topic, -negated_count)
        for *_, negated_count, topic in sorted(candidates)[:n_topics]
    ]
