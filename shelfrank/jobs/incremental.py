"""Incrementally updated tables whose update cost scales with the size of each load.

Existing rows are scanned for the incoming keys but not shuffled or rewritten, provided the load is small enough for
Spark to broadcast its keys. Loads are idempotent and can be safely retried after a failure at any point.
"""

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfrank.core.joins import filter_by_keys
from shelfrank.core.scratch import materialize
from shelfrank.operators.cleaning import (
    CLEAN_COLUMNS,
    FINGERPRINT_COLUMNS,
    STORED_COLUMNS,
    first_copies,
    filter_clean_reviews,
    with_name_title_text,
)
from shelfrank.operators.ranking import MEASURES
from shelfrank.operators.sentiment import REPLY_ORDER, resolve_sentiment
from shelfrank.sources.store import KeyedTable, Table

LINEAGE_COLUMNS = ("origin", "origin_id", "record_no")
PRODUCT_TOTALS = {
    name: MEASURES[name]
    for name in ("n_reviews", "sum_rating", "n_recommended", "sum_helpful")
}


class ReviewStore:
    """Append-only store of deduplicated, clean reviews.

    Reviews whose first occurrence was filtered out are also tracked, so their later duplicates are excluded too.
    """

    def __init__(self, spark: SparkSession, path: str):
        self._table = Table(spark, path)

    def merge(self, raw_reviews: DataFrame) -> None:
        """Append the reviews that are not already stored. The input must include ``LINEAGE_COLUMNS``."""
        incoming = first_copies(raw_reviews, LINEAGE_COLUMNS[1:]).select(
            *LINEAGE_COLUMNS, *STORED_COLUMNS
        )
        if self._table.exists():
            incoming = materialize(incoming)
            existing = filter_by_keys(
                self._table.read().select(*FINGERPRINT_COLUMNS),
                incoming,
                FINGERPRINT_COLUMNS,
            )
            incoming = incoming.join(existing, list(FINGERPRINT_COLUMNS), "left_anti")
        self._table.append(incoming)

    def read(self) -> DataFrame:
        """Return the clean reviews with their lineage columns."""
        return with_name_title_text(filter_clean_reviews(self._table.read())).select(
            *LINEAGE_COLUMNS, *CLEAN_COLUMNS
        )


class LabelStore:
    """Stores the sentiment label from each review's latest valid model response."""

    def __init__(self, spark: SparkSession, path: str):
        self._table = KeyedTable(spark, path, ["src_pos"])

    def apply(self, responses: DataFrame, load_id: str) -> None:
        """Upsert labels for reviews that are new or have a more recent response in this load."""
        if self._table.has_load(load_id):
            return
        labels = resolve_sentiment(responses)
        if self._table.exists():
            labels = materialize(labels)
            sort_key = f"struct({', '.join(REPLY_ORDER)})"
            existing = self._table.lookup(labels).selectExpr(
                "src_pos", f"{sort_key} AS stored"
            )
            labels = (
                labels.join(existing, "src_pos", "left")
                .where(f"stored IS NULL OR {sort_key} > stored")
                .drop("stored")
            )
        self._table.upsert(labels, load_id)

    def read(self) -> DataFrame:
        """Return the current labels."""
        return self._table.read()


class RunningTotals:
    """Incrementally maintained per-group sums over clean reviews.

    A ledger records the contribution of each review's first occurrence. When a duplicate with a lower ``src_pos``
    arrives, the previous contribution is retracted and the new one is added.
    """

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        group_cols: Sequence[str],
        measures: Mapping[str, str],
    ):
        """``measures`` maps each total to its per-review SQL expression and must include ``n_reviews``."""
        self._groups = list(group_cols)
        self._measures = dict(measures)
        self._ledger = KeyedTable(spark, f"{folder}/ledger", FINGERPRINT_COLUMNS)
        self._totals = KeyedTable(spark, f"{folder}/totals", ["group_key"])

    def apply(self, deduped: DataFrame, load_id: str) -> None:
        """Update the totals with a load of raw reviews deduplicated by ``first_copies``."""
        if self._ledger.has_load(load_id):
            return
        exprs = [
            f"bigint(if(is_complete AND is_named, {sql}, 0)) AS {name}"
            for name, sql in self._measures.items()
        ]
        entries = deltas = materialize(
            deduped.selectExpr(*FINGERPRINT_COLUMNS, "src_pos", *self._groups, *exprs)
        )
        if self._ledger.exists():
            existing = self._ledger.lookup(entries).select(
                *FINGERPRINT_COLUMNS, F.struct("*").alias("old")
            )
            joined = entries.join(existing, list(FINGERPRINT_COLUMNS), "left")
            upserts = materialize(joined.where("old IS NULL OR src_pos < old.src_pos"))
            entries = upserts.drop("old")
            superseded = upserts.where("old IS NOT NULL").select("old.*")
            deltas = entries.unionByName(
                superseded.withColumns(
                    {name: F.negate(name) for name in self._measures}
                )
            )
        # Commit the totals before the ledger. If the job fails between the two writes, a retry computes the same
        # deltas from the ledger, and the totals table skips the load it has already applied.
        self._totals.upsert(self._new_totals(deltas), load_id)
        self._ledger.upsert(entries, load_id)

    def read(self) -> DataFrame:
        """Return the totals for groups with at least one clean review."""
        return (
            self._totals.read()
            .where("n_reviews > 0")
            .select("group_key.*", *self._measures)
        )

    def _new_totals(self, deltas: DataFrame) -> DataFrame:
        # Struct fields are compared null-safely, so null group values work as keys without special handling.
        partials = deltas.where("n_reviews <> 0").select(
            F.struct(*self._groups).alias("group_key"), *self._measures
        )
        if self._totals.exists():
            partials = partials.unionByName(self._totals.lookup(partials))
        return partials.groupBy("group_key").agg(
            *[F.expr(f"sum({name}) AS {name}") for name in self._measures]
        )


def diff_product_totals(before: DataFrame, after: DataFrame) -> DataFrame:
    """Return the new totals and ``change_type`` for each product in either snapshot. Deleted products get zeros."""
    measure_cols = [name for name in after.columns if name != "product_id"]
    old = before.select("product_id", F.struct(*measure_cols).alias("old"))
    new = after.select("product_id", F.struct(*measure_cols).alias("new"))
    return old.join(new, "product_id", "full").selectExpr(
        "product_id",
        *[f"coalesce(new.{name}, 0) AS {name}" for name in measure_cols],
        """CASE WHEN old IS NULL THEN 'inserted' WHEN new IS NULL THEN 'deleted'
                WHEN old = new THEN 'unchanged' ELSE 'updated' END AS change_type""",
    )
