"""Reshard a stored corpus with minimal data movement.

A shard is a list of Parquet files. File sizes are measured in blocks of consecutive rows, a minimum-cost flow from the
old shard sizes to the new capacities determines the bytes to transfer, and the flow is rounded to whole blocks. Only
files that are split across shards are rewritten. No rows are shuffled, and existing files are never changed or deleted.
"""

import re
import uuid
from collections import Counter
from collections.abc import Callable, Sequence
from dataclasses import dataclass
from typing import NamedTuple, Self

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from shelfrank.core.frames import create_small_df
from shelfrank.core.joins import broadcast_or_materialize
from shelfrank.llm.columns import null_to_empty
from shelfrank.llm.transport import min_cost_flow, route_blocks

ID_BYTES = 8

# Blocks in the transfer plan per new shard, regardless of corpus size. Each file can add one more block.
BLOCKS_PER_SHARD = 512


class ShardFile(NamedTuple):
    """A Parquet file with its shard id and row count."""

    path: str
    shard: int
    n_rows: int


@dataclass(frozen=True)
class ShardLayout:
    """The schema and file manifest of a sharded corpus. Rows within a shard follow the order of its files."""

    schema: StructType
    files: tuple[ShardFile, ...]

    @classmethod
    def of_table(cls, spark: SparkSession, path: str, max_shards: int) -> Self:
        """Build a layout from a Parquet table, assigning its files round-robin to at most ``max_shards`` shards."""
        schema = spark.read.parquet(_escape_glob(path)).schema
        indexed_files = enumerate(_list_files(spark, schema, path))
        files = tuple(
            ShardFile(file, index % max_shards, n_rows)
            for index, (file, n_rows) in indexed_files
        )
        if files and len(spark.read.parquet(_escape_glob(files[0].path)).schema) < len(
            schema
        ):
            raise ValueError(
                f"{path} keeps columns in its folder names, which its files would lose when they move"
            )
        return cls(schema, files)

    @classmethod
    def load(cls, spark: SparkSession, folder: str) -> Self:
        """Load the layout that :func:`reshard` saved to ``folder``."""
        entries = (
            spark.read.parquet(f"{folder}/manifest")
            .orderBy("place")
            .select(*ShardFile._fields)
            .collect()
        )
        return cls(
            spark.read.parquet(f"{folder}/schema").schema,
            tuple(ShardFile(*entry) for entry in entries),
        )

    def save(self, spark: SparkSession, folder: str) -> None:
        """Write the schema and the file manifest to ``folder``. The manifest is written last."""
        _scan(spark, self.schema, []).select("row.*").write.parquet(f"{folder}/schema")
        entries = [(index, *file) for index, file in enumerate(self.files)]
        manifest = create_small_df(
            spark, entries, "place bigint, path string, shard int, n_rows bigint"
        )
        manifest.write.parquet(f"{folder}/manifest")

    def read(self, spark: SparkSession) -> DataFrame:
        """Read all rows, adding or replacing ``shard`` and ``slot``, the zero-based row index within the shard."""
        row_counts, offsets = Counter(), []
        for file in self.files:
            offsets.append((file.path, file.shard, row_counts[file.shard]))
            row_counts[file.shard] += file.n_rows
        offsets_df = broadcast_or_materialize(
            create_small_df(spark, offsets, "path string, shard int, first_slot bigint")
        )
        df = _scan(spark, self.schema, [file.path for file in self.files]).join(
            offsets_df, "path"
        )
        df = df.withColumn("row", F.col("row").dropFields("shard", "slot"))
        return df.selectExpr("row.*", "shard", "first_slot + position AS slot")


def document_size(text_col: str = "text") -> Column:
    """Return the document size in bytes: the UTF-8 text length (0 for null) plus the id."""
    return F.octet_length(null_to_empty(text_col)).cast("long") + ID_BYTES


def reshard(
    spark: SparkSession,
    layout: ShardLayout,
    shares: Sequence[int],
    folder: str,
    cost: Callable[[int, int], int] = lambda old_shard, new_shard: int(
        old_shard != new_shard
    ),
) -> ShardLayout:
    """Create one shard per entry in ``shares``, with that share of the bytes. Rewritten files go to a new ``folder``.

    ``cost`` is the per-byte transfer cost between two shards; it defaults to 0 within a shard and 1 otherwise. Shards
    are within one block of their target size, and documents are never split. Rows are identified by file and row
    index, so nulls, identical texts and duplicate rows need no special handling, and large groups of them spread across
    shards. All columns are preserved regardless of name. Empty input produces a layout with no files.
    """
    if not shares or min(shares) < 0 or not sum(shares):
        raise ValueError("shares must not be negative, and one must be positive")
    rows_per_block = max(
        1, sum(file.n_rows for file in layout.files) // (BLOCKS_PER_SHARD * len(shares))
    )
    block = F.expr(f"position div {rows_per_block}").alias("block")
    files = []
    if layout.files:
        plan = _plan_transfers(spark, layout, block, shares, cost)
        is_split = plan.groupby("path").shard.transform("nunique") > 1
        shard_by_path = dict(zip(plan.path[~is_split], plan.shard[~is_split].tolist()))
        files = [
            file._replace(shard=shard_by_path[file.path])
            for file in layout.files
            if file.path in shard_by_path
        ]
        if is_split.any():
            files += _rewrite_shards(
                spark,
                layout.schema,
                plan[is_split],
                block,
                f"{folder}/rows-{uuid.uuid4().hex[:12]}",
            )
    new_layout = ShardLayout(layout.schema, tuple(files))
    new_layout.save(spark, folder)
    return new_layout


def _plan_transfers(
    spark: SparkSession,
    layout: ShardLayout,
    block: Column,
    shares: Sequence[int],
    cost: Callable[[int, int], int],
) -> pd.DataFrame:
    """Return the target ``shard`` for each (``path``, ``block``) pair."""
    index_by_path = {file.path: index for index, file in enumerate(layout.files)}
    by_block = _scan(spark, layout.schema, list(index_by_path)).groupBy("path", block)
    blocks = (
        by_block.agg(F.sum(document_size("row.text")).alias("n_bytes"))
        .toArrow()
        .to_pandas()
    )
    blocks = blocks.sort_values(["path", "block"])
    block_sizes = blocks.n_bytes.to_numpy()
    file_indices = blocks.path.map(index_by_path).to_numpy()

    file_sources = np.array([file.shard for file in layout.files])
    supply = np.zeros(file_sources.max() + 1, np.int64)
    np.add.at(supply, file_sources[file_indices], block_sizes)
    capacity = np.array(
        [-(-int(supply.sum()) * share // sum(shares)) for share in shares]
    )
    cost_matrix = np.array(
        [
            [cost(source, target) for target in range(len(shares))]
            for source in range(len(supply))
        ]
    )
    flow = min_cost_flow(supply, capacity, cost_matrix)
    return blocks[["path", "block"]].assign(
        shard=route_blocks(block_sizes, file_indices, file_sources, flow)
    )


def _rewrite_shards(
    spark: SparkSession,
    schema: StructType,
    plan: pd.DataFrame,
    block: Column,
    folder: str,
) -> list[ShardFile]:
    transfers = broadcast_or_materialize(
        create_small_df(
            spark, plan.itertuples(index=False), "path string, block bigint, shard int"
        )
    )
    routed = (
        _scan(spark, schema, plan.path.unique())
        .select("row", "path", block)
        .join(transfers, ["path", "block"])
    )
    partition_col = "shard"
    while partition_col in map(str.lower, schema.names):
        partition_col = f"new_{partition_col}"
    routed.select("row.*", F.col("shard").alias(partition_col)).write.partitionBy(
        partition_col
    ).parquet(folder)
    output_files = _list_files(spark, schema, folder)
    return [
        ShardFile(path, int(re.search(r"shard=(\d+)/[^/]+$", path)[1]), n_rows)
        for path, n_rows in output_files
    ]


def _list_files(
    spark: SparkSession, schema: StructType, folder: str
) -> list[tuple[str, int]]:
    """Return the path and row count of each non-empty file."""
    return sorted(
        map(tuple, _scan(spark, schema, [folder]).groupBy("path").count().collect())
    )


def _scan(spark: SparkSession, schema: StructType, paths: Sequence[str]) -> DataFrame:
    """Read each record as a ``row`` struct, with its file ``path`` and its row index as ``position``."""
    df = spark.read.schema(schema).parquet(*map(_escape_glob, paths))
    metadata = df.metadataColumn("_metadata")
    return df.select(
        F.struct("*").alias("row"),
        F.url_decode(F.replace(metadata["file_path"], F.lit("+"), F.lit("%2B"))).alias(
            "path"
        ),
        metadata["row_index"].alias("position"),
    )


def _escape_glob(path: str) -> str:
    """Escape glob metacharacters so that Spark reads the path literally."""
    return re.sub(r"[\\*?\[\]{}]", r"\\\g<0>", path)
