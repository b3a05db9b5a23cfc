"""Join helpers that broadcast one side after checking its size, and otherwise fall back to a shuffle join."""

from collections.abc import Sequence
from itertools import pairwise

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelfrank.core.scratch import materialize

# Broadcast row limits for key-only tables and narrow lookup tables, respectively.
BROADCAST_KEYS = 2_000_000
MAX_BROADCAST_ROWS = 100_000

# Maximum rows, of any width, to embed in the plan as a local relation instead of materializing.
MAX_LOCAL_ROWS = 500

# Join keys with more rows than this are salted into buckets of this size. At most MAX_BROADCAST_ROWS keys are salted.
ROWS_PER_SALT = 100_000

# Minimum split count at which file pruning pays off, and maximum number of files to list in a filter.
MANY_SPLITS = 200
MAX_LISTED_FILES = 5000

# Low-order bits dropped when bucketing keys, and maximum range predicates per scan (split at the largest gaps).
_RANGE_BUCKET_BITS = 16
_MAX_SCAN_RANGES = 32


def broadcast_or_materialize(
    rows: DataFrame, limit: int = MAX_BROADCAST_ROWS
) -> DataFrame:
    """Evaluate the narrow, usually small side of a join: broadcast it up to ``limit`` rows, otherwise materialize it.

    Spark may overestimate the size of this side, shuffle the other side on a skewed key, and keep that partitioning
    downstream of the join. If this side grows with the data, materialize it and use :func:`join_lookup`.
    """
    local_df = _collect_if_small(rows, limit)
    return materialize(rows) if local_df is None else F.broadcast(local_df)


def collect_or_materialize(rows: DataFrame, limit: int = MAX_LOCAL_ROWS) -> DataFrame:
    """Collect a typically small result into a local DataFrame for reuse, or materialize it above ``limit`` rows."""
    local_df = _collect_if_small(rows, limit)
    return materialize(rows) if local_df is None else local_df


def join_lookup(
    rows: DataFrame,
    lookup: DataFrame,
    keys: Sequence[str],
    limit: int = MAX_BROADCAST_ROWS,
    share: int = ROWS_PER_SALT,
) -> DataFrame:
    """Left-join ``rows`` to a narrow, materialized lookup table with one row per key, handling skewed keys.

    A lookup table of up to ``limit`` rows is broadcast. Otherwise, key frequencies are counted and each hot key is
    salted into buckets of about ``share`` rows, with its lookup row replicated for every bucket.
    """
    if lookup.count() <= limit:
        return rows.join(F.broadcast(lookup), list(keys), "left")
    salt_counts = (
        rows.groupBy(*keys)
        .agg(F.ceil(F.count("*") / share).alias("_shares"))
        .where("_shares > 1")
    )
    hot_keys = F.broadcast(
        materialize(salt_counts.orderBy(F.desc("_shares")).limit(MAX_BROADCAST_ROWS))
    )
    n_salts = F.coalesce("_shares", F.lit(1))
    # Null keys never match, so their rows can go to any partition.
    row_hash = F.xxhash64(F.to_json(F.struct("*")))
    has_null = F.array_contains(F.array(*map(F.isnull, keys)), True)
    salt = (
        F.when(has_null, row_hash)
        .when(n_salts > 1, F.pmod(row_hash, n_salts))
        .otherwise(0)
    )
    salted = rows.join(hot_keys, list(keys), "left").withColumn("_salt", salt)
    replicated = lookup.join(hot_keys, list(keys), "left").withColumn(
        "_salt", F.explode(F.sequence(F.lit(0), n_salts - 1))
    )
    return (
        salted.drop("_shares")
        .join(replicated.drop("_shares"), [*keys, "_salt"], "left")
        .drop("_salt")
    )


def filter_by_keys(
    rows: DataFrame, keys_df: DataFrame, keys: Sequence[str], how: str = "left_semi"
) -> DataFrame:
    """Semi-join ``rows`` to the materialized ``keys_df`` on a narrow key, or anti-join them with ``left_anti``.

    Up to ``BROADCAST_KEYS`` keys are broadcast to avoid shuffling ``rows``. Larger key sets use a shuffle join.
    """
    projected = keys_df.select(*keys)
    return rows.join(
        F.broadcast(projected) if projected.count() <= BROADCAST_KEYS else projected,
        list(keys),
        how,
    )


def filter_by_key_ranges(
    tables: Sequence[DataFrame], keys_df: DataFrame, key: str
) -> list[DataFrame]:
    """Apply :func:`filter_by_keys` to tables that are clustered by an integer ``key``.

    Range predicates covering the requested keys are also pushed down, so the scans skip the row groups in between.
    """
    buckets = keys_df.groupBy(F.shiftright(key, _RANGE_BUCKET_BITS)).agg(
        F.min(key).alias("low"), F.max(key).alias("high")
    )
    ranges = sorted(
        buckets.select("low", "high").dropna().limit(MAX_BROADCAST_ROWS + 1).collect()
    )
    predicate = "true"
    if 0 < len(ranges) <= MAX_BROADCAST_ROWS:
        indices_by_gap = sorted(
            range(1, len(ranges)), key=lambda i: ranges[i - 1].high - ranges[i].low
        )
        bounds = [0, *sorted(indices_by_gap[: _MAX_SCAN_RANGES - 1]), len(ranges)]
        predicate = " OR ".join(
            f"`{key}` BETWEEN {ranges[a].low} AND {ranges[b - 1].high}"
            for a, b in pairwise(bounds)
        )
    return [filter_by_keys(table.where(predicate), keys_df, [key]) for table in tables]


def fetch_columns(
    small_df: DataFrame, table: DataFrame, key: str, columns: Sequence[str]
) -> DataFrame:
    """Join wide ``columns`` from a large table onto a small, already computed DataFrame.

    If the table scans many files, its key column is read first to prune the files that contain no match.
    """
    if _is_scan_of_many_files(table):
        paths_df = (
            filter_by_keys(table.select(key, "_metadata.file_path"), small_df, [key])
            .select("file_path")
            .distinct()
        )
        matching_paths = [
            row.file_path for row in paths_df.limit(MAX_LISTED_FILES + 1).collect()
        ]
        if len(matching_paths) <= MAX_LISTED_FILES:
            table = table.where(F.col("_metadata.file_path").isin(matching_paths))
    return small_df.join(table.select(key, *columns), key)


def _collect_if_small(rows: DataFrame, limit: int) -> DataFrame | None:
    head = rows.limit(limit + 1).toArrow()
    return (
        rows.sparkSession.createDataFrame(head, rows.schema)
        if head.num_rows <= limit
        else None
    )


def _is_scan_of_many_files(table: DataFrame) -> bool:
    try:
        table.metadataColumn("_metadata")
    except AnalysisException:
        return False
    return table.rdd.getNumPartitions() >= MANY_SPLITS
