"""Column expressions shared by the corpus operators."""

from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shelfrank.core.scratch import materialize

# A word is a sequence of characters other than ASCII whitespace.
WORD_PATTERN = r"[^\x20\x09-\x0D]+"


def null_to_empty(name: str) -> Column:
    """Replace nulls in a text column with empty strings."""
    return F.coalesce(name, F.lit(""))


def lower_ascii(text: Column) -> Column:
    """Lowercase ASCII letters only."""
    return F.translate(text, ascii_uppercase, ascii_lowercase)


def is_held_out(n_folds: int) -> Column:
    """Check whether ``doc_id`` hashes to the holdout fold, one of ``n_folds``. Null IDs are always held out."""
    return F.coalesce(
        F.crc32(F.col("doc_id").cast("string").cast("binary")) % n_folds == 0,
        F.lit(True),
    )


def materialize_with_row_ids(
    rows: DataFrame, name: str = "serial", **options: str
) -> DataFrame:
    """Add a unique ID to every row, including duplicates, and materialize so the IDs are stable across retries."""
    return materialize(
        rows.withColumn(name, F.monotonically_increasing_id()), **options
    )
