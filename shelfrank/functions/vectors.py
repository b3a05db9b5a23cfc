"""Validation and dimension inference for embedding columns."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def is_finite(col_name: str) -> Column:
    """Check that the array is non-empty and contains only finite values. Never returns null."""
    # NaN sorts above infinity, and array_contains returns null instead of false if the array contains a null.
    return F.expr(
        f"coalesce(array_max(`{col_name}`) < float('inf') AND NOT array_contains(`{col_name}`, float('-inf')), false)"
    )


def is_valid_vector(col_name: str, size: int) -> Column:
    """Check that the array has exactly ``size`` elements, all finite. Never returns null."""
    return F.expr(f"coalesce(size(`{col_name}`) = {size}, false)") & is_finite(col_name)


def infer_dimension(df: DataFrame, col_name: str) -> int | None:
    """Return the most common length of the column's non-empty arrays, or ``None`` if there are none."""
    return most_common_size(df, F.array_size(col_name))


def most_common_size(df: DataFrame, size: Column) -> int | None:
    """Like :func:`infer_dimension`, but takes a column of precomputed array lengths."""
    return df.where(size > 0).agg(F.mode(size, deterministic=True)).first()[0]
