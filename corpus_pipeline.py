"""Pipeline from raw documents to packed training sequences: filtering, exact and near deduplication, mixing, packing.

Each stage takes the session, the previous stage's output documents, and the input table directory. Every stage except
the last returns documents.
"""

from collections.abc import Callable
from functools import wraps

from pyspark.sql import DataFrame, SparkSession

from shelfrank.core.frames import repartition_if_small
from shelfrank.core.scratch import frees_scratch, materialize
from shelfrank.llm import exact_dedup, jaccard_join, mixing, packing, queries, toxicity
from shelfrank.llm.batches import SLICE_BYTES

Stage = Callable[[SparkSession, DataFrame, str], DataFrame]

# Limit executor off-heap memory: large Arrow batches are copied in both the JVM and the Python worker, and vectored
# reads retain a buffer the size of a column chunk in every reader thread.
SESSION_DEFAULTS = {
    "spark.sql.execution.arrow.maxBytesPerBatch": str(SLICE_BYTES),
    "parquet.hadoop.vectored.io.enabled": "false",
}


def _with_session_defaults(stage: Stage) -> Stage:
    """Apply any unset ``SESSION_DEFAULTS`` before a stage. They stay set because its result is evaluated lazily."""

    @wraps(stage)
    def wrapper(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
        for key, value in SESSION_DEFAULTS.items():
            spark.conf.set(key, spark.conf.get(key, None) or value)
        return stage(spark, docs, sf_dir)

    return wrapper


@_with_session_defaults
def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents flagged by a toxicity model trained on the labelled documents."""
    return toxicity.drop_toxic(
        repartition_if_small(docs), queries.train_toxicity_model(spark, sf_dir)
    )


@_with_session_defaults
def drop_exact_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Deduplicate documents with identical text, keeping the largest id."""
    return exact_dedup.drop_exact_duplicates(docs)


@_with_session_defaults
def drop_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop near-duplicate documents, keeping the smallest id in each cluster."""
    return jaccard_join.drop_near_duplicates(docs)


@_with_session_defaults
def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Upsample or downsample documents so each source reaches its target share of the word count."""
    return mixing.mix_sources(docs, queries.SOURCE_MIX)


@_with_session_defaults
def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return one row per document chunk, with its token ids and its position in a training sequence."""
    return packing.place_pieces(
        queries.chunk_for_training(docs), queries.SEQUENCE_TOKENS
    )


STAGES = [
    ("toxicity", drop_toxic),
    ("exact_dedup", drop_exact_copies),
    ("near_dedup", drop_near_copies),
    ("mixing", mix_sources),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the ``documents`` table, materializing each result as Parquet."""
    return _apply_stages(queries.read_corpus_table(spark, sf_dir, "documents"), sf_dir)


@frees_scratch
def _apply_stages(docs: DataFrame, sf_dir: str) -> DataFrame:
    *upstream_stages, final_stage = (stage for _, stage in STAGES)
    for stage in upstream_stages:
        docs = materialize(stage(docs.sparkSession, docs, sf_dir))
    return final_stage(docs.sparkSession, docs, sf_dir)
