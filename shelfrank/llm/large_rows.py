"""Helpers for tables with very large rows, each holding, for example, a group of token sets or a model shard."""

from collections.abc import Callable, Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shelfrank.core.joins import join_lookup
from shelfrank.core.matrices import Batches
from shelfrank.core.scratch import materialize
from shelfrank.llm.batches import release_memory

# Without these options, Parquet buffers 100 rows before checking their size.
LARGE_ROW_OPTIONS = {
    "parquet.block.size": str(2**24),
    "parquet.page.size.row.check.min": "1",
}

RowPairFunction = Callable[[pa.StructScalar, pa.StructScalar], Batches]


def iter_rows(batches: Batches) -> Iterator[pa.StructScalar]:
    """Yield rows one at a time, without copying them."""
    for batch in batches:
        yield from batch.to_struct_array()
    release_memory()


def cogroup_with_head_rows(
    heads: DataFrame,
    rows: DataFrame,
    key: str,
    row_cost: Column,
    pair_fn: RowPairFunction,
    schema: str,
) -> DataFrame:
    """Apply ``pair_fn`` to each ``key``'s single large head row and each of its rows, avoiding a join's per-row copy.

    ``rows`` must be materialized with a ``serial`` column, and ``row_cost`` is a row's fraction of one task's workload.
    A key with more than one task's workload is salted and its head replicated, spreading its rows across tasks.
    """

    def process_partition(batches: Batches) -> Batches:
        head = None
        for row in iter_rows(batches):
            if row["serial"].is_valid:
                yield from pair_fn(head, row)
            else:
                head = row

    salt_counts = materialize(
        rows.groupBy(key).agg(F.ceil(F.sum(row_cost)).alias("n_shares"))
    )
    replicated_heads = join_lookup(heads, salt_counts, [key]).withColumn(
        "share", F.expr("explode(sequence(0, n_shares - 1))")
    )
    salted_rows = join_lookup(rows, salt_counts, [key]).withColumn(
        "share", F.expr("pmod(xxhash64(serial), n_shares)")
    )
    combined = replicated_heads.unionByName(
        salted_rows, allowMissingColumns=True
    ).repartition(key, "share")
    return combined.sortWithinPartitions(
        key, "share", F.asc_nulls_first("serial")
    ).mapInArrow(process_partition, schema)
