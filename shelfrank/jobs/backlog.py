"""Backfill review sentiments and embeddings, running inference only where they are missing."""

from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelfrank.core.ordering import first_per_key
from shelfrank.jobs.sentiment import label_log
from shelfrank.operators.annotations import (
    SENTIMENT_BATCH_SIZE,
    VECTOR_BATCH_SIZE,
    build_pending_batches,
)
from shelfrank.operators.embeddings import unit_vector
from shelfrank.operators.inference import Model
from shelfrank.sources.answers import AnswerLog
from shelfrank.sources.store import Table


class AnnotationStore:
    """Stores each clean review's sentiment and embedding, from an initial load or later backfill passes."""

    def __init__(self, reviews: DataFrame, folder: str, vector_size: int):
        spark = reviews.sparkSession
        validator = partial(unit_vector, size=vector_size)
        self._reviews = reviews
        self._folder = folder
        self._vector_size = vector_size
        self._initial = Table(spark, f"{folder}/initial_answers")
        self._labels = label_log(spark, f"{folder}/review_labels")
        self._vectors = AnswerLog(
            spark, f"{folder}/review_vectors", "array<float>", validator
        )

    def start_with(self, sentiments: DataFrame, vectors: DataFrame) -> None:
        """Seed the store with existing annotations, at most one of each type per review. Later calls are no-ops."""
        labels = sentiments.select("src_pos", "sentiment")
        embeddings = vectors.select("src_pos", "embedding")
        self._initial.replace(labels.join(embeddings, "src_pos", "full"), "initial")

    def missing(self) -> DataFrame:
        """Return the pending model requests, batched by ``annotation`` and ``batch_no``."""
        stored = self.read()
        return build_pending_batches(
            self._reviews,
            stored.dropna(subset="sentiment"),
            stored.dropna(subset="embedding"),
        )

    def complete(
        self,
        sentiment_model: Model,
        vector_model: Model,
        requests: DataFrame | None = None,
    ) -> None:
        """Run one backfill pass over ``requests``, which defaults to :meth:`missing`.

        Responses are persisted as each batch completes. Failed batches are logged and left for the next pass. Token
        usage and cost per batch are written to ``sentiment_calls`` and ``vector_calls``.
        """
        spark = self._reviews.sparkSession
        requests = self.missing() if requests is None else requests
        for annotation, log, model, batch_size in (
            ("sentiment", self._labels, sentiment_model, SENTIMENT_BATCH_SIZE),
            ("vector", self._vectors, vector_model, VECTOR_BATCH_SIZE),
        ):
            # Only the final batch can be partial, so chunking each sorted partition reproduces the planned batches.
            batches = (
                requests.where(F.col("annotation") == annotation)
                .repartition(
                    model.max_tasks or spark.sparkContext.defaultParallelism, "batch_no"
                )
                .sortWithinPartitions("src_pos")
            )
            log.send(
                batches.selectExpr("string(src_pos) AS key", "model_input AS text"),
                model,
                batch_size,
            )
            Table(spark, f"{self._folder}/{annotation}_calls").replace(
                log.ledger(annotation, model)
            )

    def read(self) -> DataFrame:
        """Return each review's ``sentiment`` and ``embedding`` with their pass numbers (0 for the initial load)."""
        labels = _get_first_responses(self._labels, "'neutral'").toDF(
            "src_pos", "new_label", "label_pass"
        )
        zero_vector_sql = f"array_repeat(0F, {self._vector_size})"
        vectors = _get_first_responses(self._vectors, zero_vector_sql).toDF(
            "src_pos", "new_vector", "new_vector_pass"
        )
        joined = self._reviews.select("src_pos")
        for annotations in (self._initial.read(), labels, vectors):
            joined = joined.join(annotations, "src_pos", "left")
        return joined.selectExpr(
            "src_pos",
            "coalesce(sentiment, new_label) AS sentiment",
            "if(sentiment IS NULL, label_pass, 0) AS sentiment_pass",
            "coalesce(embedding, new_vector) AS embedding",
            "if(embedding IS NULL, new_vector_pass, 0) AS vector_pass",
        )


def _get_first_responses(log: AnswerLog, default_sql: str) -> DataFrame:
    """Return each review's first successful response and its run number, using ``default_sql`` for blank inputs."""
    calls = log.read()
    run_ids = F.lit(
        sorted(run_id for (run_id,) in calls.select("run_id").distinct().collect())
    ).cast("array<string>")
    successful_calls = calls.where("error_text IS NULL").withColumn(
        "src_pos", F.col("key").cast("bigint")
    )
    return first_per_key(successful_calls, ["src_pos"], ["run_id"]).select(
        "src_pos",
        F.expr(f"coalesce(output, {default_sql})"),
        F.array_position(run_ids, F.col("run_id")).cast("int"),
    )
