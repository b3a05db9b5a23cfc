"""Small test corpora and shared helpers. All texts, addresses and labels are synthetic."""

import random
import re
from collections import Counter
from collections.abc import Hashable, Iterable, Sequence
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfrank.core.frames import create_small_df

SCHEMAS = {
    "documents": {"doc_id": pa.int64(), "text": pa.string(), "source": pa.string()},
    "labels": {"doc_id": pa.int64(), "toxic": pa.int32()},
    "pages": {"page_id": pa.int64(), "url": pa.string(), "html": pa.string()},
    "embeddings": {
        "vec_id": pa.int64(),
        "embedding": pa.list_(pa.float32()),
        "label": pa.int32(),
    },
}

# Names that could collide with the operators' internal or output columns.
CONFLICTING_COLUMN_NAMES = (
    "row serial count size score predicted kept shard slot node group owner text_hash row_key copies digest key lot "
    "range path position block length rank content payload fingerprint first _hash _block _place _salt _metadata"
).split() + ["with.dot", "with space"]


def generate_text(seed: int, n_words: int) -> str:
    rng = random.Random(seed)
    syllables = ["ba", "ce", "di", "fo", "gu", "ha", "ki", "lo", "mu", "ne", "pa", "ré"]
    return " ".join(
        "".join(rng.choices(syllables, k=rng.randint(1, 3))) for _ in range(n_words)
    )


EDGE_CASE_DOCUMENTS = [
    (1, None, "a"),
    (2, "", None),
    (3, " \t\n\x0b\x0c\r", "b"),
    (4, "One", "b"),
    (5, "one", "B"),
    (6, "Ünï\u00a0code İ \x00 \x1c 😀 <|endoftext|>", "é"),
    (7, generate_text(1, 30), "a"),
    (7, generate_text(1, 30), "a"),
    (8, generate_text(2, 40), None),
    (8, generate_text(3, 50), ""),
    (None, generate_text(2, 40), "a"),
    (None, generate_text(4, 20), None),
    (0, generate_text(5, 20), "a"),
    (-(2**63), "x" * 70_000, "b"),
    (2**63 - 1, generate_text(6, 60_000), "a"),
]


def words(text: str | None) -> list[bytes]:
    return re.findall(rb"[^\x20\x09-\x0D]+", (text or "").encode().lower())


def documents(
    spark: SparkSession, rows: Iterable[Sequence], n_partitions: int = 3
) -> DataFrame:
    """Create a documents DataFrame from ``(doc_id, text[, source])`` rows."""
    padded_rows = [(*row, None)[:3] for row in rows]
    return create_small_df(
        spark, padded_rows, "doc_id bigint, text string, source string"
    ).repartition(n_partitions)


def with_conflicting_columns(df: DataFrame) -> DataFrame:
    return df.select(
        "*", *[F.lit("extra").alias(name) for name in CONFLICTING_COLUMN_NAMES]
    )


def to_multiset(df: DataFrame, *columns: str) -> Counter:
    """Collect rows, optionally limited to ``columns``, into a multiset for order-independent comparison."""
    return Counter(map(tuple, (df.select(*columns) if columns else df).collect()))


def write_tables(
    folder: Path, extra_columns: Sequence[str] = (), **tables: Sequence[Sequence]
) -> str:
    for name, fields in SCHEMAS.items():
        rows = [dict(zip(fields, row)) for row in tables.get(name, [])]
        schema = pa.schema(fields | dict.fromkeys(extra_columns, pa.string()))
        pq.write_table(pa.Table.from_pylist(rows, schema), folder / f"{name}.parquet")
    return str(folder)


def compute_component_ids(
    ids: Sequence[int | None], neighbors: Sequence[Iterable[int]]
) -> list[Hashable]:
    """Return the smallest non-null ID in each row's connected component."""
    component_ids = {}
    for start in range(len(ids)):
        if start not in component_ids:
            visited, stack = {start}, [start]
            while stack:
                unvisited = set(neighbors[stack.pop()]) - visited
                visited |= unvisited
                stack += unvisited
            component_ids |= dict.fromkeys(
                visited,
                min(
                    (ids[node] for node in visited if ids[node] is not None),
                    default=None,
                ),
            )
    return [component_ids[node] for node in range(len(ids))]


def get_physical_plan(df: DataFrame) -> str:
    return df._jdf.queryExecution().executedPlan().toString()
