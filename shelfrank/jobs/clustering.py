"""Cluster product texts and label the clusters."""

from pyspark.sql import DataFrame

from shelfrank.core.joins import broadcast_or_materialize
from shelfrank.functions.fields import DEFAULT_SEED
from shelfrank.functions.vectors import infer_dimension
from shelfrank.jobs.vectors import embed_all
from shelfrank.operators.clustering import (
    CLUSTER_COUNT,
    assign_clusters,
    describe_clusters,
)
from shelfrank.operators.embeddings import HASHED_SIZE
from shelfrank.operators.inference import Model
from shelfrank.sources.store import Table

PRODUCT_BATCH_SIZE = 32

_PRODUCT_COLUMNS = ("src_pos", "product_id", "product_text")


def embed_product_texts(
    products: DataFrame, output_dir: str, vector_model: Model | None = None
) -> DataFrame:
    """Write and return one ``embedding`` per row, computed from ``product_text`` only."""
    texts = products.selectExpr(*_PRODUCT_COLUMNS, "product_text AS text")
    # Weight all tokens equally: the entire text identifies the product, and word order varies between listings.
    return embed_all(
        texts,
        "text",
        output_dir,
        vector_model,
        batch_size=PRODUCT_BATCH_SIZE,
        lead_bonus=0.0,
    )


def cluster_product_texts(
    products: DataFrame,
    output_dir: str,
    vector_model: Model | None = None,
    k: int = CLUSTER_COUNT,
    seed: int = DEFAULT_SEED,
) -> DataFrame:
    """Assign each product text to a cluster and attach the cluster's size and label.

    Writes ``cluster_members`` and the per-cluster report ``clusters``. Blank text maps to the zero vector. Raises
    :class:`ModelFailure` if a custom model repeatedly fails on a text; successful responses are cached for a rerun.
    """
    spark = products.sparkSession
    vectors = embed_product_texts(products, output_dir, vector_model)
    dimension = (vector_model and infer_dimension(vectors, "embedding")) or HASHED_SIZE
    clustered = assign_clusters(vectors, dimension, _PRODUCT_COLUMNS, k, seed)
    members = Table(spark, f"{output_dir}/cluster_members").replace(clustered)
    clusters = Table(spark, f"{output_dir}/clusters").replace(
        describe_clusters(members, "product_text")
    )
    return members.join(broadcast_or_materialize(clusters), "product_cluster").select(
        *_PRODUCT_COLUMNS, *clusters.columns
    )
