"""Deduplication, top-N, row numbering and running sums that stay parallel under key skew.

A plain window sends all rows for a key to one task. These helpers either reduce each key's rows before the shuffle,
or split them into blocks that are processed independently and combined using one summary row per block.
"""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from shelfrank.core.joins import broadcast_or_materialize
from shelfrank.core.scratch import materialize
from shelfrank.functions.fields import DEFAULT_SEED, random_key

# The high-order bits of a random key split any number of rows into 65,536 evenly sized blocks.
_SHUFFLE_BLOCK_BITS = 16


def first_per_key(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[Column | str]
) -> DataFrame:
    """Return each key's first row in sort order. Null keys compare equal. A task shuffles at most one row per key."""
    return top_n_per_key(df, keys, order_by, 1, "_place").drop("_place")


def last_per_key(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[str]
) -> DataFrame:
    """Like :func:`first_per_key`, but return the last row."""
    return first_per_key(df, keys, [F.desc(name) for name in order_by])


def first_per_key_with_sum(
    df: DataFrame, keys: Sequence[str], order_by: str, sum_col: str
) -> DataFrame:
    """Return each key's first row by the unique ``order_by`` column, with ``sum_col`` replaced by the key's total."""
    agg_exprs = {
        name: f"min_by(`{name}`, `{order_by}`)"
        for name in df.columns
        if name not in keys
    }
    agg_exprs[sum_col] = f"sum(`{sum_col}`)"
    return df.groupBy(*keys).agg(
        *[F.expr(f"{agg_expr} AS `{name}`") for name, agg_expr in agg_exprs.items()]
    )


def top_n_per_key(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[Column | str],
    limit: int,
    output_col: str,
) -> DataFrame:
    """Return the first ``limit`` rows per key, numbered from 1 in ``output_col``.

    For limits up to ``spark.sql.optimizer.windowGroupLimitThreshold`` (1,000), each task applies the per-key limit
    before the shuffle.
    """
    row_number = F.row_number().over(Window.partitionBy(*keys).orderBy(*order_by))
    return df.withColumn(output_col, row_number).where(f"`{output_col}` <= {limit}")


def top_n_rows(
    df: DataFrame, order_by: Sequence[Column | str], limit: int, output_col: str
) -> DataFrame:
    """Return the first ``limit`` rows overall, numbered from 1 in ``output_col``. Only these move to one partition."""
    return (
        df.orderBy(*order_by)
        .limit(limit)
        .withColumn(output_col, F.row_number().over(Window.orderBy(*order_by)))
    )


def sample_rows(
    df: DataFrame,
    id_cols: Sequence[str],
    size: int,
    output_col: str,
    seed: int = DEFAULT_SEED,
) -> DataFrame:
    """Return a uniform sample of exactly ``size`` rows, determined only by the unique ``id_cols`` and the seed."""
    return top_n_rows(df, [random_key(*id_cols, seed=seed), *id_cols], size, output_col)


def add_running_sums(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[Column | str],
    block: Column,
    sums: Mapping[str, Column],
) -> DataFrame:
    """Add inclusive running sums within each non-null key.

    ``block`` splits a key's rows into blocks of bounded size and must be non-decreasing in ``order_by``. The input is
    scanned twice, once just to compute the block totals.
    """
    blocked = df.withColumn("_block", block)
    preceding_blocks = (
        Window.partitionBy(*keys)
        .orderBy("_block")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    block_offsets = (
        blocked.groupBy(*keys, "_block")
        .agg(*[F.sum(value).alias(name) for name, value in sums.items()])
        .select(
            *keys,
            "_block",
            *[
                F.sum(name).over(preceding_blocks).alias(f"_before_{name}")
                for name in sums
            ],
        )
    )
    running_window = (
        Window.partitionBy(*keys, "_block")
        .orderBy(*order_by)
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    return (
        blocked.withColumns(
            {name: F.sum(value).over(running_window) for name, value in sums.items()}
        )
        .join(block_offsets, [*keys, "_block"])
        .select(
            *df.columns,
            *[
                F.expr(f"`{name}` + coalesce(`_before_{name}`, 0) AS `{name}`")
                for name in sums
            ],
        )
    )


def add_prefix_sums(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[str],
    value: Column,
    output_col: str,
) -> DataFrame:
    """Like :func:`add_running_sums` for one value, with range partitions as blocks. Requires a total ordering."""
    partitioned = materialize(
        df.repartitionByRange(*keys, *order_by).withColumn(
            "_range", F.spark_partition_id()
        )
    )
    return add_running_sums(
        partitioned, keys, order_by, F.col("_range"), {output_col: value}
    ).drop("_range")


def shuffle_rows(
    df: DataFrame, id_cols: Sequence[str], output_col: str, seed: int = DEFAULT_SEED
) -> DataFrame:
    """Number the rows consecutively from 1, in a random order determined by the unique ``id_cols`` and the seed."""
    key = random_key(*id_cols, seed=seed)
    return add_running_sums(
        df,
        [],
        [key, *id_cols],
        F.shiftright(key, 64 - _SHUFFLE_BLOCK_BITS),
        {output_col: F.lit(1)},
    )


def add_row_numbers(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[Column | str],
    output_col: str,
    count_col: str | None = None,
) -> DataFrame:
    """Number each non-null key's rows from 1, optionally adding the key's row count as ``count_col``.

    ``order_by`` must define a total ordering. Rows are range-partitioned evenly regardless of skew. Spark samples the
    data to choose the range boundaries, so the partitions are materialized before their sizes are summed.
    """
    partitioned = materialize(
        df.repartitionByRange(*keys, *order_by)
        .sortWithinPartitions(*keys, *order_by)
        .withColumns(
            {
                "_range": F.spark_partition_id(),
                "_serial": F.monotonically_increasing_id(),
            }
        )
    )
    key_window = Window.partitionBy(*keys)
    offsets = (
        partitioned.groupBy(*keys, "_range")
        .agg(F.expr("count(*) AS size"), F.expr("max(_serial) AS last_serial"))
        .select(
            *keys,
            "_range",
            (
                F.sum("size").over(key_window.orderBy("_range")) - F.col("last_serial")
            ).alias("_offset"),
            F.sum("size").over(key_window).alias("_count"),
        )
    )
    exprs = [
        f"_serial + _offset AS `{output_col}`",
        *([f"_count AS `{count_col}`"] if count_col else []),
    ]
    return partitioned.join(
        broadcast_or_materialize(offsets), [*keys, "_range"]
    ).select(*df.columns, *map(F.expr, exprs))


def encode_labels(df: DataFrame, label_col: str, output_col: str) -> DataFrame:
    """Encode a low-cardinality label column as zero-based indices in sorted order. Null labels get -1."""
    codes = (
        df.select(label_col)
        .dropna()
        .distinct()
        .withColumn(output_col, F.row_number().over(Window.orderBy(label_col)) - 1)
    )
    encoded = df.join(broadcast_or_materialize(codes), label_col, "left")
    return encoded.select(
        *df.columns, F.coalesce(output_col, F.lit(-1)).alias(output_col)
    )
