"""Incrementally maintain a clean review table and a leaderboard from a stream of raw reviews.

Duplicates can arrive arbitrarily far apart, so a watermark cannot bound the deduplication state. The state is
therefore stored in tables on shared storage rather than on the executors.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from shelfrank.core.joins import filter_by_key_ranges
from shelfrank.core.ordering import first_per_key, first_per_key_with_sum
from shelfrank.core.scratch import materialize
from shelfrank.jobs.incremental import RunningTotals
from shelfrank.operators import cleaning, ranking
from shelfrank.operators.annotations import join_annotations
from shelfrank.sources.store import KeyedTable, Table
from shelfrank.streaming.waves import for_each_micro_batch


def start_cleaning(
    raw_stream: DataFrame, output_dir: str, trigger_interval: str | None = None
) -> StreamingQuery:
    """Clean and deduplicate a review stream, keeping the record with the lowest ``src_pos`` even if it arrives late.

    Each micro-batch is looked up in the narrow ``first_copies`` index. Full reviews go to the append-only
    ``review_texts`` table, which is not read during deduplication.
    """
    index_table, text_table = _get_review_tables(raw_stream.sparkSession, output_dir)

    def merge_batch(batch_df: DataFrame, load_id: str) -> None:
        if index_table.has_load(load_id):
            return
        deduped_df = materialize(_merge_duplicates(batch_df))
        index_entries = deduped_df.select(
            *cleaning.FINGERPRINT_COLUMNS, "src_pos", "n_copies"
        )
        if index_table.exists():
            existing_entries = materialize(index_table.lookup(index_entries))
            index_entries = _merge_duplicates(
                index_entries.unionByName(existing_entries)
            )
            stored_positions = existing_entries.selectExpr(
                *cleaning.FINGERPRINT_COLUMNS, "src_pos AS stored_pos"
            )
            deduped_df = deduped_df.join(
                stored_positions, list(cleaning.FINGERPRINT_COLUMNS), "left"
            )
            deduped_df = deduped_df.where(
                "stored_pos IS NULL OR src_pos < stored_pos"
            ).drop("stored_pos")
        # Upsert the index last, so a batch retried after a partial failure selects the same records.
        text_table.append(
            cleaning.filter_clean_reviews(deduped_df).drop("n_copies"), load_id
        )
        text_table.compact()
        index_table.upsert(index_entries, load_id)

    parsed_stream = cleaning.parse_raw_reviews(raw_stream).selectExpr(
        "src_pos", *cleaning.STORED_COLUMNS, "1L AS n_copies"
    )
    return for_each_micro_batch(
        parsed_stream, merge_batch, output_dir, trigger_interval
    )


def read_clean_reviews(spark: SparkSession, output_dir: str) -> DataFrame:
    """Return the clean reviews as of the latest micro-batch, including ``n_copies``."""
    index_table, text_table = _get_review_tables(spark, output_dir)
    current_reviews = index_table.read().join(
        text_table.read(), [*cleaning.FINGERPRINT_COLUMNS, "src_pos"]
    )
    return cleaning.with_name_title_text(current_reviews).select(
        "src_pos", *cleaning.CLEAN_COLUMNS, "n_copies"
    )


def start_leaderboard(
    raw_stream: DataFrame,
    sentiments: DataFrame,
    categories: DataFrame,
    output_dir: str,
    rules: ranking.RankingRules = ranking.DEFAULT_RULES,
    trigger_interval: str | None = None,
) -> StreamingQuery:
    """Overwrite the published best and worst products after each micro-batch. Both label tables are static.

    Each batch updates only its own products' running totals. Votes, scores and rankings are derived from the totals,
    so earlier reviews are not recounted. For label tables sorted by ``src_pos``, only the batch's key ranges are read.
    """
    running_totals = RunningTotals(
        raw_stream.sparkSession, output_dir, ranking.SUBTOTAL_KEY, ranking.MEASURES
    )
    leaderboard_table = Table(raw_stream.sparkSession, f"{output_dir}/picks")

    def update_leaderboard(batch_df: DataFrame, load_id: str) -> None:
        deduped_df = materialize(
            first_per_key(batch_df, cleaning.FINGERPRINT_COLUMNS, cleaning.INPUT_ORDER)
        )
        labels = filter_by_key_ranges([sentiments, categories], deduped_df, "src_pos")
        running_totals.apply(join_annotations(deduped_df, *labels), load_id)
        scores = ranking.score_products(
            ranking.roll_up_subtotals(running_totals.read()), rules
        )
        leaderboard_table.replace(ranking.select_best_and_worst(scores, rules), load_id)

    required_columns = (
        *cleaning.FINGERPRINT_COLUMNS,
        "src_pos",
        "is_complete",
        "is_named",
        "product_id",
        *cleaning.NUMERIC_COLUMNS,
    )
    parsed_stream = cleaning.parse_raw_reviews(
        raw_stream.where("product_id IS NOT NULL")
    ).select(*required_columns)
    return for_each_micro_batch(
        parsed_stream, update_leaderboard, output_dir, trigger_interval
    )


def read_best_and_worst(spark: SparkSession, output_dir: str) -> DataFrame:
    """Return the best and worst products as of the latest micro-batch."""
    return Table(spark, f"{output_dir}/picks").read()


def _merge_duplicates(df: DataFrame) -> DataFrame:
    return first_per_key_with_sum(
        df, cleaning.FINGERPRINT_COLUMNS, "src_pos", "n_copies"
    )


def _get_review_tables(
    spark: SparkSession, output_dir: str
) -> tuple[KeyedTable, Table]:
    index_table = KeyedTable(
        spark, f"{output_dir}/first_copies", cleaning.FINGERPRINT_COLUMNS
    )
    return index_table, Table(spark, f"{output_dir}/review_texts")
