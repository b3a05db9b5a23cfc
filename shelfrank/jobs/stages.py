"""Resumable six-stage pipeline that builds the reports from raw reviews and stored model responses."""

import hashlib
import uuid
from collections.abc import Mapping
from dataclasses import dataclass, field
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelfrank.core.joins import broadcast_or_materialize
from shelfrank.core.scratch import materialize
from shelfrank.jobs import reports
from shelfrank.operators import ranking
from shelfrank.operators.annotations import LabelledReviews, join_annotations
from shelfrank.operators.categories import assign_categories
from shelfrank.operators.cleaning import clean_reviews
from shelfrank.operators.evidence import leaderboard, select_evidence
from shelfrank.operators.sentiment import resolve_sentiment
from shelfrank.operators.summaries import get_latest_summaries
from shelfrank.sources.exports import ProductReport
from shelfrank.sources.store import Table, VersionedFolder

# Stages in execution order, mapped to their dependencies (input tables and upstream stages).
STAGE_INPUTS = {
    "clean_reviews": ("raw_reviews",),
    "resolve_sentiment": ("sentiment_replies",),
    "assign_review_categories": ("review_vectors", "category_vectors"),
    "product_scorecard": (
        "clean_reviews",
        "resolve_sentiment",
        "assign_review_categories",
    ),
    "product_leaderboard": (
        "clean_reviews",
        "resolve_sentiment",
        "assign_review_categories",
        "product_scorecard",
    ),
    "export_product_report": ("product_leaderboard", "summary_drafts"),
}


@dataclass(frozen=True)
class StageRun:
    """A resumable pipeline run, defined by its inputs and output directory.

    A stage is finished once all its outputs are committed and were built from the current versions of its inputs.
    Partially written stages are therefore rerun, as is every stage downstream of a rerun stage. ``input_versions``
    maps each input table name to an arbitrary version string that changes whenever the table does.
    """

    raw_reviews: DataFrame
    sentiment_replies: DataFrame
    review_vectors: DataFrame
    category_vectors: DataFrame
    summary_drafts: DataFrame
    vector_size: int
    output_dir: str
    rules: ranking.RankingRules = ranking.DEFAULT_RULES
    input_versions: Mapping[str, str] = field(default_factory=dict)

    def run(self, until: str | None = None) -> dict[str, bool]:
        """Run unfinished stages in order, up to and including ``until``, and return whether each stage was reused."""
        stages = list(STAGE_INPUTS)
        reused = {}
        for stage in stages if until is None else stages[: stages.index(until) + 1]:
            reused[stage] = self.is_finished(stage)
            if not reused[stage]:
                self.run_stage(stage)
        return reused

    def run_stage(self, stage: str) -> None:
        """Run a single stage from the saved upstream outputs, even if it is already finished."""
        load_id = f"{uuid.uuid4().hex[:8]}_{self._input_mark(stage)}"
        match stage:
            case "clean_reviews":
                self._table(stage).replace(clean_reviews(self.raw_reviews), load_id)
            case "resolve_sentiment":
                self._table(stage).replace(
                    resolve_sentiment(self.sentiment_replies).drop("scored_at"), load_id
                )
            case "assign_review_categories":
                assigned = assign_categories(
                    self.review_vectors, self.category_vectors, self.vector_size
                )
                self._table(stage).replace(assigned, load_id)
            case "product_scorecard":
                scores = ranking.score_products(
                    ranking.compute_product_totals(self._annotated()), self.rules
                )
                self._table(stage).replace(ranking.rank_products(scores), load_id)
            case "product_leaderboard":
                reports.save_leaderboard(self._leaderboard(), self.output_dir, load_id)
            case "export_product_report":
                reports.publish_report(
                    get_latest_summaries(self.summary_drafts), self.output_dir, load_id
                )

    def is_finished(self, stage: str) -> bool:
        """Return whether the stage's outputs are committed and up to date."""
        fingerprint = self._input_mark(stage)
        return all(
            output.version().endswith(fingerprint) for output in self._outputs(stage)
        )

    def read(self, stage: str) -> DataFrame:
        """Read the saved output of a stage."""
        return reduce(
            DataFrame.union, [output.read() for output in self._outputs(stage)]
        )

    def summary(self, reused: dict[str, bool]) -> DataFrame:
        """Summarize a :meth:`run` result with each stage's number, name, output row count and reuse flag."""
        counts = [
            self.read(stage).select(
                F.lit(stage_no).alias("stage_no"),
                F.lit(stage).alias("stage_name"),
                F.count("*").alias("n_rows"),
                F.lit(was_reused).alias("reused"),
            )
            for stage_no, (stage, was_reused) in enumerate(reused.items(), start=1)
        ]
        return reduce(DataFrame.union, counts)

    def _leaderboard(self) -> DataFrame:
        selected = materialize(
            ranking.select_best_and_worst(self.read("product_scorecard"), self.rules)
        )
        matched = self._annotated().join(
            broadcast_or_materialize(selected.select("product_id")),
            "product_id",
            "left_semi",
        )
        reviews = LabelledReviews.split(matched, self.read("clean_reviews"))
        return leaderboard(
            selected, select_evidence(selected, reviews, self.rules), reviews
        )

    def _annotated(self) -> DataFrame:
        return join_annotations(*map(self.read, STAGE_INPUTS["product_scorecard"]))

    def _table(self, stage: str) -> Table:
        return Table(self.raw_reviews.sparkSession, f"{self.output_dir}/{stage}")

    def _outputs(self, stage: str) -> list[VersionedFolder]:
        spark = self.raw_reviews.sparkSession
        if stage == "export_product_report":
            return [ProductReport(spark, f"{self.output_dir}/report")]
        if stage == "product_leaderboard":
            return list(reports.get_leaderboard_tables(spark, self.output_dir).values())
        return [self._table(stage)]

    def _input_mark(self, stage: str) -> str:
        """Return a fingerprint of the stage's input versions and, from the scorecard onward, the ranking rules."""
        table_versions = [
            self.input_versions.get(name, "")
            for name in STAGE_INPUTS[stage]
            if name not in STAGE_INPUTS
        ]
        stage_versions = [
            output.version()
            for name in STAGE_INPUTS[stage]
            if name in STAGE_INPUTS
            for output in self._outputs(name)
        ]
        return hashlib.sha256(
            repr(
                (table_versions, stage_versions, self.rules if stage_versions else None)
            ).encode()
        ).hexdigest()[:12]
