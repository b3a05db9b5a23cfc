"""Helpers for creating, validating and repartitioning DataFrames."""

from collections.abc import Iterable, Sequence

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType


def create_small_df(
    spark: SparkSession, rows: Iterable[Sequence], schema: str
) -> DataFrame:
    """Create a single-partition DataFrame from local rows, using Arrow so that reading it needs no Python worker."""
    spark_schema = StructType.fromDDL(schema)
    table = pa.Table.from_pylist(
        [dict(zip(spark_schema.names, row)) for row in rows],
        to_arrow_schema(spark_schema),
    )
    return spark.createDataFrame(table, spark_schema).coalesce(1)


def require_columns(df: DataFrame, columns: Iterable[str]) -> None:
    """Raise a ``ValueError`` listing all missing required columns, if there are any."""
    missing = sorted(set(columns) - set(df.columns))
    if missing:
        raise ValueError(f"required columns are missing: {', '.join(missing)}")


def repartition_if_small(df: DataFrame) -> DataFrame:
    """Repartition a small table by its first column so that expensive per-row work uses all cores.

    A table with enough input splits is returned unchanged.
    """
    parallelism = df.sparkSession.sparkContext.defaultParallelism
    n_splits = df.rdd.getNumPartitions()
    if parallelism // 2 < n_splits <= parallelism:
        # Count non-empty partitions: Parquet files are split by size, but a row group is never divided across splits.
        n_splits = df.select(F.spark_partition_id()).distinct().count()
    return (
        df.repartition(parallelism, df.columns[0])
        if n_splits <= parallelism // 2
        else df
    )
