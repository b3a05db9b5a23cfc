"""Streaming jobs for model outputs: review vectors, classifier replies and the call log."""

from collections.abc import Mapping
from decimal import Decimal

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from shelfrank.core.joins import filter_by_key_ranges
from shelfrank.core.scratch import cached
from shelfrank.functions.vectors import is_valid_vector
from shelfrank.operators.categories import CategoryList
from shelfrank.operators.sentiment import get_valid_replies
from shelfrank.operators.usage import PRICES, get_billed_calls, token_cost
from shelfrank.session import ROCKSDB_STATE_SETTINGS, overridden
from shelfrank.sources.store import KeyedTable, Table
from shelfrank.streaming.waves import for_each_micro_batch

REPLY_WINDOW_HOURS = 24

# Maps each running category metric to its per-review expression and the aggregate function that merges its values.
_CATEGORY_METRICS = {
    "n_reviews": ("1L", "sum"),
    "sum_cosine": ("cosine", "sum"),
    "min_cosine": ("cosine", "min"),
    "max_cosine": ("cosine", "max"),
    "last_src_pos": ("src_pos", "max"),
}


def start_categorizing(
    vectors: DataFrame,
    categories: CategoryList,
    output_dir: str,
    interval: str | None = None,
) -> StreamingQuery:
    """Append assignments to ``review_categories`` and invalid vectors to ``unusable_vectors``, and update totals."""
    assignments_table, invalid_table, totals_table = (
        Table(vectors.sparkSession, f"{output_dir}/{name}")
        for name in ("review_categories", "unusable_vectors", "category_totals")
    )

    def categorize_batch(batch_df: DataFrame, load_id: str) -> None:
        invalid_table.append(
            batch_df.where(~is_valid_vector("embedding", categories.vectors.shape[1])),
            load_id,
        )
        with cached(categories.assign(batch_df)) as assignments:
            assignments_table.append(assignments, load_id)
            row_exprs = [
                f"{row_expr} AS {name}"
                for name, (row_expr, _) in _CATEGORY_METRICS.items()
            ]
            metrics = assignments.selectExpr("category", *row_exprs)
            if totals_table.exists():
                metrics = totals_table.read().unionByName(metrics)
            agg_exprs = [
                F.expr(f"{agg_fn}({name}) AS {name}")
                for name, (_, agg_fn) in _CATEGORY_METRICS.items()
            ]
            totals_table.replace(metrics.groupBy("category").agg(*agg_exprs), load_id)
        for table in (assignments_table, invalid_table):
            table.compact()

    return for_each_micro_batch(vectors, categorize_batch, output_dir, interval)


def read_category_totals(spark: SparkSession, output_dir: str) -> DataFrame:
    """Read review counts and cosine similarity statistics per category as of the latest micro-batch."""
    return (
        Table(spark, f"{output_dir}/category_totals")
        .read()
        .selectExpr(
            "category",
            "n_reviews",
            "sum_cosine / n_reviews AS mean_cosine",
            "min_cosine",
            "max_cosine",
            "last_src_pos",
        )
    )


def start_reply_pairing(
    raw_reviews: DataFrame,
    replies: DataFrame,
    output_dir: str,
    interval: str | None = None,
) -> StreamingQuery:
    """Append to ``reply_pairs`` each valid reply scored within ``REPLY_WINDOW_HOURS`` after its review was loaded.

    Either side may arrive first and the other arbitrarily late, so both are buffered in the narrow ``arrivals`` table.
    It is sorted by ``src_pos``, so each micro-batch reads only the affected key ranges. A stream-stream join would
    keep both sides in executor state indefinitely and send all replies for a review through a single task.
    """
    arrivals, pairs = (
        Table(raw_reviews.sparkSession, f"{output_dir}/{name}")
        for name in ("arrivals", "reply_pairs")
    )

    def join_batch(batch_df: DataFrame, load_id: str) -> None:
        arrivals.append(
            batch_df.withColumn("load_id", F.lit(load_id)).sortWithinPartitions(
                "src_pos"
            ),
            load_id,
        )
        (candidates,) = filter_by_key_ranges(
            [arrivals.read()], arrivals.read_load(load_id), "src_pos"
        )
        candidates = candidates.withColumn("is_new", F.col("load_id") == load_id)
        reviews = candidates.where("reply_id IS NULL").select(
            "src_pos", "product_id", "loaded_at", "is_new"
        )
        deduplicated_replies = (
            candidates.where("reply_id IS NOT NULL")
            .groupBy("reply_id", "src_pos", "scored_at", "sentiment", "confidence")
            .agg(F.expr("every(is_new) AS first_seen"))
        )
        new_pairs = (
            deduplicated_replies.join(reviews, "src_pos")
            .withColumn(
                "delay", F.expr("unix_micros(scored_at) - unix_micros(loaded_at)")
            )
            .where(
                f"(is_new OR first_seen) AND delay BETWEEN 0 AND {REPLY_WINDOW_HOURS * 3600 * 1_000_000}"
            )
            .withColumn("delay_seconds", F.expr("delay div 1000000"))
            .select(
                "reply_id",
                "src_pos",
                "product_id",
                "sentiment",
                "confidence",
                "delay_seconds",
            )
        )
        pairs.append(new_pairs, load_id)
        pairs.compact()
        arrivals.compact(order=["src_pos"])

    review_events = raw_reviews.select("src_pos", "product_id", "loaded_at")
    events = review_events.unionByName(
        get_valid_replies(replies), allowMissingColumns=True
    )
    return for_each_micro_batch(events, join_batch, output_dir, interval)


def read_reply_pairs(spark: SparkSession, output_dir: str) -> DataFrame:
    """Read all review-reply pairs matched so far."""
    return Table(spark, f"{output_dir}/reply_pairs").read()


def start_usage_tracking(
    calls: DataFrame,
    output_dir: str,
    prices: Mapping[str, Decimal] = PRICES,
    max_lateness: str | None = None,
    interval: str | None = None,
    state_partitions: int | None = None,
) -> StreamingQuery:
    """Track calls, failures, tokens and cost per UTC hour and stage in ``hourly_usage``; late calls update their hour.

    Without ``max_lateness``, every call id stays in state; with it, a watermark evicts old state and late calls may be
    dropped. State is stored in RocksDB. Its partition count is fixed on the first run by ``state_partitions``, which
    defaults to the number of shuffle partitions.
    """
    table = _get_hourly_table(calls.sparkSession, output_dir)
    billed_calls = get_billed_calls(calls, prices)
    hourly_usage = (
        (
            billed_calls.withWatermark("called_at", max_lateness)
            if max_lateness
            else billed_calls
        )
        .dropDuplicates(["call_id", "called_at"])
        .groupBy(F.window("called_at", "1 hour"), "call_stage")
        .agg(
            F.expr("count(*) AS n_calls"),
            F.expr("count_if(failed) AS n_failed"),
            F.expr("sum(total_tokens) AS total_tokens"),
        )
        .selectExpr(
            "window.start AS hour_start",
            "call_stage",
            "n_calls",
            "n_failed",
            "total_tokens",
        )
        .withColumn("cost", token_cost("total_tokens", prices).cast("double"))
    )

    def upsert_batch(batch_df: DataFrame, load_id: str) -> None:
        if table.has_load(load_id):
            # A replayed micro-batch must still be evaluated for the state store to advance.
            batch_df.write.save(format="noop", mode="append")
        else:
            table.upsert(batch_df, load_id)

    partition_settings = (
        {"spark.sql.shuffle.partitions": state_partitions} if state_partitions else {}
    )
    with overridden(calls.sparkSession, ROCKSDB_STATE_SETTINGS | partition_settings):
        return for_each_micro_batch(hourly_usage, upsert_batch, output_dir, interval)


def read_hourly_usage(spark: SparkSession, output_dir: str) -> DataFrame:
    """Read usage per hour and stage as of the latest micro-batch."""
    return _get_hourly_table(spark, output_dir).read()


def _get_hourly_table(spark: SparkSession, output_dir: str) -> KeyedTable:
    return KeyedTable(spark, f"{output_dir}/hourly_usage", ["hour_start", "call_stage"])
