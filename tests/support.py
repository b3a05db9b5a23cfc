"""Helpers for building rows and comparing results."""

import math
from collections.abc import Iterable, Mapping
from datetime import UTC, datetime, timedelta

import duckdb
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from shelfrank.plans import sql
from shelfrank.sources.tables import REVIEW_HEADERS, SCHEMAS

BASE_TIME = datetime(2023, 1, 1, tzinfo=UTC)

_TIME = pa.timestamp("us", "UTC")
_TEXT = pa.string()
_LONG = pa.int64()
_VECTOR = pa.list_(pa.float32())
ARROW_SCHEMAS = {
    "raw_reviews": {
        "src_pos": _LONG,
        "src_file": _TEXT,
        "loaded_at": _TIME,
        **dict.fromkeys(REVIEW_HEADERS, _TEXT),
    },
    "review_files": {
        "file_id": _LONG,
        "file_path": _TEXT,
        "arrived_at": _TIME,
        "file_text": _TEXT,
    },
    "sentiment_replies": {
        "reply_id": _LONG,
        "src_pos": _LONG,
        "scored_at": _TIME,
        "scores": pa.list_(pa.struct({"label": _TEXT, "score": pa.float64()})),
    },
    "review_vectors": {"src_pos": _LONG, "embedding": _VECTOR},
    "category_vectors": {
        "entry_id": _LONG,
        "list_size": pa.int32(),
        "category": _TEXT,
        "embedding": _VECTOR,
    },
    "product_listings": {
        "listing_id": _LONG,
        "product_id": _TEXT,
        "product_name": _TEXT,
        "product_keys": _TEXT,
        "embedding": _VECTOR,
    },
    "model_calls": {
        "call_id": _LONG,
        "run_id": _LONG,
        "call_stage": _TEXT,
        "batch_no": pa.int32(),
        "called_at": _TIME,
        "reply_text": _TEXT,
        "token_usage": pa.struct(
            dict.fromkeys(("input_tokens", "output_tokens", "total_tokens"), _LONG)
        ),
        "error_text": _TEXT,
    },
    "summary_drafts": {
        "draft_id": _LONG,
        "product_id": _TEXT,
        "drafted_at": _TIME,
        "draft_text": _TEXT,
    },
    "sentiment_words": {"term": _TEXT, "polarity": pa.int32()},
}


def timestamp_at(hours: float) -> datetime:
    return BASE_TIME + timedelta(hours=hours)


def make_arrow_table(name: str, rows: Iterable[Mapping]) -> pa.Table:
    """Build an Arrow table with the named input schema, filling missing fields with nulls."""
    return pa.Table.from_pylist(list(rows), pa.schema(ARROW_SCHEMAS[name]))


def make_input_df(spark: SparkSession, name: str, rows: Iterable[Mapping]) -> DataFrame:
    return spark.createDataFrame(make_arrow_table(name, rows))


def review(src_pos: int, **fields: object) -> dict:
    """Build a complete raw review with text unique to `src_pos`; `fields` overrides the defaults."""
    defaults = {
        "product_id": "lamp",
        "product_name": "Lamp",
        "review_title": "Title",
        "rating": "5",
    }
    source_metadata = {"src_pos": src_pos, "src_file": "a.csv", "loaded_at": BASE_TIME}
    return source_metadata | defaults | {"review_text": f"Text {src_pos}"} | fields


def make_reply(
    reply_id: int, src_pos: int, label: str, hours: float = 0, score: float | None = 0.9
) -> dict:
    scores = [{"label": label, "score": score}]
    return {
        "reply_id": reply_id,
        "src_pos": src_pos,
        "scored_at": timestamp_at(hours),
        "scores": scores,
    }


def collect_sorted_rows(df: DataFrame, *columns: str) -> list[tuple]:
    """Collect the rows as tuples, sorted with nulls first."""
    rows = [tuple(row) for row in (df.select(*columns) if columns else df).collect()]
    return sorted(rows, key=lambda row: [(value is not None, value) for value in row])


def run_sql(statement: str, data_dir: str) -> pa.Table:
    with duckdb.connect() as connection:
        connection.execute("SET TimeZone = 'UTC'")
        for table in SCHEMAS:
            connection.read_parquet(f"{data_dir}/{table}.parquet").create_view(table)
        return pa.table(connection.sql(statement))


def run_sql_definition(name: str, data_dir: str) -> pd.DataFrame:
    """Run the named SQL definition in DuckDB and return the result as a pandas DataFrame."""
    return run_sql(sql.load_definition(name), data_dir).to_pandas()


def assert_same_rows(actual: pa.Table, expected: pa.Table) -> None:
    """Assert that column names, non-nested types and rows match, ignoring row order and float rounding errors."""
    assert actual.schema.names == expected.schema.names
    for actual_field, expected_field in zip(actual.schema, expected.schema):
        assert actual_field.type == expected_field.type or pa.types.is_nested(
            actual_field.type
        ), actual_field.name
    assert actual.num_rows == expected.num_rows
    for actual_row, expected_row in zip(_sort_rows(actual), _sort_rows(expected)):
        assert all(
            map(_values_match, actual_row, expected_row)
        ), f"{actual_row} != {expected_row}"


def same_group_lift(pdf: pd.DataFrame, group_col: str) -> float:
    """Return the same-group rate of row pairs within a product minus that of pairs across products."""
    pdf = pdf.dropna(subset="product_id")

    def count_pairs(*keys: str) -> int:
        return sum(math.comb(size, 2) for size in pdf.groupby(list(keys)).size())

    product_group_pairs = count_pairs("product_id", group_col)
    product_pairs = count_pairs("product_id")
    return product_group_pairs / product_pairs - (
        count_pairs(group_col) - product_group_pairs
    ) / (math.comb(len(pdf), 2) - product_pairs)


def macro_f1(y_true: pd.Series, y_pred: pd.Series) -> float:
    scores = [
        2
        * ((y_true == label) & (y_pred == label)).sum()
        / ((y_true == label).sum() + (y_pred == label).sum())
        for label in y_true.unique()
    ]
    return sum(scores) / len(scores)


def _sort_rows(table: pa.Table) -> list[tuple]:
    rows = zip(*(column.to_pylist() for column in table.columns))
    return sorted(
        rows,
        key=lambda row: [str(value) for value in row if not isinstance(value, float)],
    )


def _values_match(ours: object, theirs: object) -> bool:
    if isinstance(ours, float) and isinstance(theirs, float):
        return math.isclose(ours, theirs, rel_tol=1e-9, abs_tol=1e-12)
    return ours == theirs
