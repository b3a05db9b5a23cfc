"""Tests for the physical plan properties that the operators rely on at scale."""

import re

import pytest
from pyspark.sql import DataFrame

from shelfrank.core import frames, joins, ordering
from shelfrank.core.scratch import materialize
from shelfrank.operators import cleaning, ranking, sentiment, usage
from shelfrank.plans.inputs import Inputs
from shelfrank.session import overridden
from tests.support import collect_sorted_rows


@pytest.fixture
def inputs(spark, datasets):
    """Yield inputs with automatic broadcast joins disabled to simulate large tables."""
    settings = {
        "spark.sql.autoBroadcastJoinThreshold": -1,
        "spark.sql.maxMetadataStringLength": 1000,
    }
    with overridden(spark, settings):
        yield Inputs(spark, datasets["tiny"])


@pytest.fixture
def steps(capsys):
    """Return a function that finds a DataFrame's physical plan nodes, with their details, by name prefix."""

    def find_plan_nodes(df: DataFrame, prefix: str = "") -> list[str]:
        df.explain("formatted")
        return [
            node
            for node in re.split(r"\n\(\d+\) ", capsys.readouterr().out)[1:]
            if node.startswith(prefix)
        ]

    return find_plan_nodes


def test_ranking_does_not_shuffle_text_or_force_broadcast(inputs, steps):
    totals_df = ranking.compute_product_totals(inputs.annotated)
    assert steps(totals_df, "Exchange")
    assert not any(
        re.search("review_text|username|product_name|embedding", node)
        for node in steps(totals_df, "Exchange")
    )
    assert not any("_urls" in node for node in steps(totals_df, "Scan"))
    assert not steps(totals_df, "Broadcast") and not steps(
        totals_df, "CartesianProduct"
    )


def test_reviews_and_replies_are_partially_deduplicated_before_single_shuffle(
    inputs, steps
):
    for df in (inputs.clean, inputs.sentiments):
        assert len(steps(df, "Exchange")) == 1
        assert any("Partial" in node for node in steps(df, "WindowGroupLimit"))


def test_product_filter_is_pushed_down(inputs, steps):
    (scan,) = steps(inputs.clean.where("product_id = 'lamp'"), "Scan")
    assert "EqualTo(product_id,lamp)" in scan and "IsNotNull(review_text)" in scan


def test_vector_matching_avoids_shuffles_and_joins(inputs, steps):
    assert not any(
        re.match(r"\w*(Exchange|Join|Cartesian)", node)
        for node in steps(inputs.categories)
    )


def test_only_block_totals_are_shuffled_to_single_partition(inputs, steps):
    shuffled_df = ordering.shuffle_rows(inputs.clean, ["src_pos"], "place")
    (exchange,) = [
        node for node in steps(shuffled_df, "Exchange") if "SinglePartition" in node
    ]
    assert "_block" in exchange and "src_pos" not in exchange
    for window in steps(usage.usage_ledger(inputs.table("model_calls")), "Window"):
        assert re.search(r"windowspecdefinition\([^)]*_block", window)


def test_best_and_worst_selection_avoids_full_category_sort(inputs, steps):
    picks_df = ranking.select_best_and_worst(
        ranking.score_products(ranking.compute_product_totals(inputs.annotated))
    )
    assert any("Partial" in node for node in steps(picks_df, "WindowGroupLimit"))
    assert not any("SinglePartition" in node for node in steps(picks_df, "Exchange"))


def test_join_side_is_broadcast_only_within_row_limit(inputs, steps, monkeypatch):
    large_df = inputs.spark.range(100)
    small_df = inputs.spark.range(10)
    for limit, is_broadcast in ((10, True), (9, False)):
        monkeypatch.setattr(joins, "BROADCAST_KEYS", limit)
        for joined_df in (
            large_df.join(joins.broadcast_or_materialize(small_df, limit), "id"),
            joins.filter_by_keys(large_df, small_df, ["id"]),
        ):
            assert (bool(steps(joined_df, "Broadcast")), joined_df.count()) == (
                is_broadcast,
                10,
            )


def test_skewed_key_is_salted_when_lookup_is_too_large_to_broadcast(inputs):
    skewed_df = inputs.spark.range(3000).selectExpr(
        "id", "if(id % 3 = 0, 0, nullif(id % 50, 49)) AS key"
    )
    lookup_df = inputs.spark.range(40).selectExpr("id AS key", "id * 2 AS value")
    with overridden(inputs.spark, {"spark.sql.adaptive.enabled": "false"}):
        salted_df = joins.join_lookup(
            skewed_df, lookup_df, ["key"], limit=10, share=100
        )
        assert collect_sorted_rows(salted_df) == collect_sorted_rows(
            joins.join_lookup(skewed_df, lookup_df, ["key"])
        )
        key_partitions = salted_df.selectExpr(
            "key", "spark_partition_id() AS task"
        ).collect()
    assert all(
        len({row.task for row in key_partitions if row.key == key}) > 3
        for key in (0, None)
    )


def test_key_filter_is_pushed_down_as_ranges(inputs, steps):
    df = materialize(inputs.spark.range(300_000))
    (filtered_df,) = joins.filter_by_key_ranges(
        [df], inputs.spark.createDataFrame([(3,), (9,), (250_000,)], ["id"]), "id"
    )
    (scan,) = steps(filtered_df, "Scan parquet")
    assert "LessThanOrEqual(id,9)" in scan and "GreaterThanOrEqual(id,250000)" in scan
    assert collect_sorted_rows(filtered_df) == [(3,), (9,), (250_000,)]


def test_fetch_columns_prunes_files_without_matching_keys(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(joins, "MANY_SPLITS", 2)
    spark.range(0, 40, 1, 4).write.parquet(str(table_dir := tmp_path / "wide table"))
    source_df = spark.read.parquet(str(table_dir)).selectExpr(
        "*", "concat('text ', id) AS text"
    )
    fetched_df = joins.fetch_columns(spark.range(3, 5), source_df, "id", ["text"])
    # Corrupt the other files so that the test fails if any of them is read.
    for part_file in sorted(table_dir.glob("part-*"))[1:]:
        part_file.write_bytes(b"")
    assert sorted(row.text for row in fetched_df.collect()) == ["text 3", "text 4"]


def test_repartitions_only_when_cores_would_be_idle(spark, steps):
    cores = spark.sparkContext.defaultParallelism
    balanced_df = spark.range(0, 100 * cores, 1, cores)
    assert not steps(frames.repartition_if_small(balanced_df), "Exchange")
    assert bool(
        steps(frames.repartition_if_small(balanced_df.where("id < 100")), "Exchange")
    ) == (cores > 1)


def test_text_cleaning_and_lexicon_sentiment_avoid_python_udfs(inputs, steps):
    sentiment_df = sentiment.lexicon_sentiment(
        inputs.raw, inputs.table("sentiment_words")
    )
    for df in (inputs.clean, cleaning.build_product_texts(inputs.raw), sentiment_df):
        assert not any(
            re.match(r"\w*(Python|Arrow|Pandas)", node) for node in steps(df)
        )
