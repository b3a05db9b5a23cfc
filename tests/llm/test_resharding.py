from collections import Counter
from itertools import permutations

import numpy as np
import pytest
from pyspark.sql import functions as F

from shelfrank.llm.resharding import ShardLayout, document_size, reshard
from shelfrank.llm.transport import min_cost_flow, route_blocks
from tests.llm.corpus import (
    EDGE_CASE_DOCUMENTS,
    to_multiset,
    documents,
    generate_text,
    with_conflicting_columns,
)


@pytest.mark.parametrize("seed", range(30))
def test_min_cost_flow_matches_brute_force_assignment_cost(seed):
    rng = np.random.default_rng(seed)
    sources = rng.integers(3, size=6)
    destinations = rng.integers(4, size=7)
    cost = rng.integers(6, size=(3, 4))
    supply = np.bincount(sources, minlength=3)
    capacity = np.bincount(destinations, minlength=4)
    flow = min_cost_flow(supply, capacity, cost)
    assert (
        (flow >= 0).all()
        and (flow.sum(axis=1) == supply).all()
        and (flow.sum(axis=0) <= capacity).all()
    )
    assert (flow * cost).sum() == min(
        cost[sources, assignment].sum()
        for assignment in set(permutations(destinations, 6))
    )


@pytest.mark.parametrize("seed", range(10))
def test_rounding_limits_shard_skew_to_one_block(seed):
    rng = np.random.default_rng(seed)
    sizes = rng.lognormal(5, 1.2, 300).astype(np.int64) + 8
    file_ids = rng.integers(12, size=300)
    source_shards = np.arange(12) % 5
    supply = np.bincount(source_shards[file_ids], sizes).astype(np.int64)
    flow = min_cost_flow(
        supply, np.full(8, -(-sizes.sum() // 8)), 1 - np.eye(5, 8, dtype=np.int64)
    )
    assert (
        np.ptp(np.bincount(route_blocks(sizes, file_ids, source_shards, flow), sizes))
        <= sizes.max() + 8
    )


def test_route_blocks_moves_whole_files_and_splits_only_one():
    file_ids = np.repeat(np.arange(10), 10)
    destinations = route_blocks(
        np.ones(100, np.int64), file_ids, np.zeros(10, np.int64), np.array([[65, 35]])
    )
    assert (
        np.bincount(destinations).tolist() == [65, 35]
        and len(set(zip(file_ids, destinations))) == 11
    )


def shard_bytes(spark, layout):
    return dict(
        layout.read(spark).groupBy("shard").agg(F.sum(document_size())).collect()
    )


def test_reshard_moves_only_excess_data_and_preserves_other_files(spark, tmp_path):
    table_path, first_id = str(tmp_path / "old [a+b]%20"), 0
    for n_docs in (100, 300, 2000):
        rows = [
            (n, "hot" * 20 if n % 3 else generate_text(n, n % 50))
            for n in range(first_id, first_id + n_docs)
        ]
        documents(spark, rows, 1).write.parquet(table_path, mode="append")
        first_id += n_docs
    old_layout = ShardLayout.of_table(spark, table_path, 4)
    new_layout = reshard(spark, old_layout, [1] * 4, str(tmp_path / "new"))

    old_sizes = shard_bytes(spark, old_layout)
    new_sizes = shard_bytes(spark, new_layout)
    target_bytes = sum(old_sizes.values()) / 4
    assert new_sizes == pytest.approx(dict.fromkeys(range(4), target_bytes), rel=0.01)
    joined_df = old_layout.read(spark).join(
        new_layout.read(spark).selectExpr("doc_id", "shard AS new_shard"), "doc_id"
    )
    moved_bytes = (
        joined_df.where("shard <> new_shard").agg(F.sum(document_size())).first()[0]
    )
    assert moved_bytes == pytest.approx(
        sum(max(0, size - target_bytes) for size in old_sizes.values()), rel=0.01
    )
    assert {file for file in old_layout.files if file.n_rows < 2000} <= set(
        new_layout.files
    )

    assert ShardLayout.load(spark, str(tmp_path / "new")) == new_layout
    two_shard_layout = reshard(spark, new_layout, [3, 1], str(tmp_path / "shrunk"))
    assert shard_bytes(spark, two_shard_layout) == pytest.approx(
        {0: 3 * target_bytes, 1: target_bytes}, rel=0.01
    )
    assert to_multiset(two_shard_layout.read(spark), "doc_id", "text") == to_multiset(
        old_layout.read(spark), "doc_id", "text"
    )


def test_reshard_preserves_edge_case_rows_and_assigns_contiguous_slots(spark, tmp_path):
    docs_df = with_conflicting_columns(documents(spark, EDGE_CASE_DOCUMENTS))
    docs_df.write.parquet(str(tmp_path / "old"))
    new_layout = reshard(
        spark,
        ShardLayout.of_table(spark, str(tmp_path / "old"), 2),
        [1] * 5,
        str(tmp_path / "new"),
    )
    resharded_df = new_layout.read(spark)
    assert to_multiset(resharded_df.drop("shard", "slot")) == to_multiset(
        docs_df.drop("shard", "slot")
    )
    row_counts = to_multiset(resharded_df, "shard")
    assert to_multiset(resharded_df, "shard", "slot") == Counter(
        (shard, slot) for (shard,), n in row_counts.items() for slot in range(n)
    )


def test_rejects_hive_partitioned_table(spark, tmp_path):
    documents(spark, EDGE_CASE_DOCUMENTS[:4]).write.partitionBy("source").parquet(
        str(tmp_path / "old")
    )
    with pytest.raises(ValueError, match="folder names"):
        ShardLayout.of_table(spark, str(tmp_path / "old"), 2)
