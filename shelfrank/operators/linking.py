"""Entity resolution for relisted products: link product IDs that share an ASIN."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelfrank.core.graphs import connected_components
from shelfrank.core.joins import join_lookup
from shelfrank.core.scratch import materialize
from shelfrank.functions.text import comma_items


def link_products(raw_df: DataFrame) -> DataFrame:
    """Return each product's ``group_id`` with the group's product and raw row counts.

    The ``group_id`` is the smallest product ID in the product's connected component.
    """
    listings_df = materialize(
        raw_df.where("product_id IS NOT NULL")
        .groupBy("product_id", "asins")
        .agg(F.expr("count(*) AS n_rows"))
    )
    asins_df = listings_df.select(
        "product_id", F.explode(comma_items("asins")).alias("code")
    )
    # Linking all products that share an ASIN to one hub product connects them without generating every pair.
    hubs_df = materialize(
        asins_df.groupBy("code")
        .agg(F.expr("min(product_id) AS hub"), F.expr("max(product_id) AS last"))
        .where("hub <> last")
    )
    edges_df = join_lookup(asins_df, hubs_df, ["code"]).selectExpr(
        "hub AS low", "product_id AS high"
    )
    components_df = connected_components(edges_df).withColumnRenamed(
        "node", "product_id"
    )
    members_df = materialize(
        listings_df.groupBy("product_id")
        .agg(F.expr("sum(n_rows) AS n_rows"))
        .join(components_df, "product_id", "left")
        .withColumn("component", F.coalesce("component", "product_id"))
    )
    groups_df = members_df.groupBy("component").agg(
        F.expr("min(product_id) AS group_id"),
        F.expr("count(*) AS n_products"),
        F.expr("sum(n_rows) AS n_group_rows"),
    )
    linked_df = join_lookup(members_df, materialize(groups_df), ["component"])
    return linked_df.select("product_id", "group_id", "n_products", "n_group_rows")
