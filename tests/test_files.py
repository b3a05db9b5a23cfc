"""Test file ingestion against Python's CSV and JSON parsers, and check that exports round-trip losslessly."""

import csv
import io
import json
import random
from pathlib import Path

import pandas as pd
import pyarrow.parquet as pq
import pytest

from shelfrank.jobs import ingest
from shelfrank.session import overridden
from shelfrank.sources.csv_files import (
    MISSING_MARKERS,
    TOO_MANY_FIELDS,
    UNBALANCED_QUOTES,
    read_csv_folder,
)
from shelfrank.sources.deliveries import Delivery, unpack_delivery
from shelfrank.sources.exports import CsvExport, ProductReport
from shelfrank.sources.json_files import (
    JSON_TEXT_COLUMNS,
    NOT_AN_ARRAY,
    read_json_arrays,
    read_json_reviews,
)
from shelfrank.sources.tables import REVIEW_HEADERS, read_table
from tests import awkward
from tests.support import BASE_TIME, run_sql_definition, collect_sorted_rows

both_datasets = pytest.mark.parametrize("dataset", ["small", "awkward"])


def delivered(data_dir: str) -> list[dict]:
    return sorted(
        pq.read_table(f"{data_dir}/review_files.parquet").to_pylist(),
        key=lambda file: file["file_id"],
    )


def parse_csv_files(data_dir: str) -> tuple[list[dict], list[tuple], list[tuple]]:
    """Parse the delivered CSV files and return the accepted records, rejects and per-file statuses."""
    records, rejects, statuses = [], [], []
    for file in delivered(data_dir):
        file_id, path, text = (
            file["file_id"],
            file["file_path"],
            file["file_text"].removeprefix(awkward.BOM),
        )
        if "/" in path or not path.endswith(".csv"):
            statuses.append((file_id, path, "ignored", 0, 0))
        elif text.count('"') % 2:
            statuses.append((file_id, path, "rejected", 0, 0))
            rejects.append((file_id, None, UNBALANCED_QUOTES))
        else:
            header, *lines = [
                line for line in csv.reader(io.StringIO(text, newline="")) if line
            ] or [[]]
            n_rejected = sum(len(line) > len(header) for line in lines)
            statuses.append(
                (file_id, path, "loaded", len(lines) - n_rejected, n_rejected)
            )
            for record_no, line in enumerate(lines, start=1):
                if len(line) > len(header):
                    rejects.append((file_id, record_no, TOO_MANY_FIELDS))
                    continue
                values_by_header = {
                    name: value
                    for name, value in zip(header, line)
                    if value not in MISSING_MARKERS
                }
                fields = {
                    column: values_by_header.get(name)
                    for column, name in REVIEW_HEADERS.items()
                }
                records.append({"file_id": file_id, "record_no": record_no} | fields)
    return records, rejects, statuses


def run_sql_on_records(name: str, records: list[dict], folder: Path) -> list[dict]:
    """Run a SQL definition using the records, in input order, as the raw_reviews table."""
    raw_reviews = [
        record | {"src_pos": index, "src_file": "", "loaded_at": BASE_TIME}
        for index, record in enumerate(records)
    ]
    result_pdf = run_sql_definition(
        name, awkward.write_input_tables(folder, {"raw_reviews": raw_reviews})
    )
    return [records[row["src_pos"]] | row for row in result_pdf.to_dict("records")]


def to_row_set(rows: pd.DataFrame | list[dict], columns) -> set[tuple]:
    rows = (
        rows.astype(object).where(rows.notna(), None).to_dict("records")
        if isinstance(rows, pd.DataFrame)
        else rows
    )
    distinct_rows = {tuple(row[name] for name in columns) for row in rows}
    assert len(distinct_rows) == len(rows) > 0
    return distinct_rows


@both_datasets
def test_csv_records_and_rejects(result, datasets, dataset):
    records, rejects, _ = parse_csv_files(datasets[dataset])
    loaded_pdf = result("ingest_review_files", dataset)
    assert to_row_set(loaded_pdf, loaded_pdf.columns) == to_row_set(
        records, loaded_pdf.columns
    )
    assert to_row_set(
        result("quarantined_records", dataset),
        ["file_id", "record_no", "reject_reason"],
    ) == set(rejects)


@both_datasets
def test_streamed_files_are_loaded_once(result, datasets, dataset):
    statuses_pdf = result("stream_review_files", dataset)
    assert to_row_set(statuses_pdf, statuses_pdf.columns) == set(
        parse_csv_files(datasets[dataset])[2]
    )


@both_datasets
def test_prepared_files_follow_cleaning_rules(result, datasets, dataset, tmp_path):
    records = parse_csv_files(datasets[dataset])[0]
    prepared_pdf = result("prepare_review_files", dataset)
    columns = prepared_pdf.columns.drop("new_id")
    assert to_row_set(prepared_pdf, columns) == to_row_set(
        run_sql_on_records("clean_reviews", records, tmp_path), columns
    )
    n_complete = sum(
        row["is_complete"]
        for row in run_sql_on_records("first_copies", records, tmp_path)
    )
    assert (
        prepared_pdf.new_id.is_unique
        and prepared_pdf.new_id.between(1, n_complete).all()
    )
    assert prepared_pdf.new_id.max() > len(prepared_pdf)


@both_datasets
def test_incremental_merge_matches_full_refresh(result, datasets, dataset, tmp_path):
    stored_rows = (
        pq.read_table(f"{datasets[dataset]}/raw_reviews.parquet")
        .sort_by("src_pos")
        .to_pylist()
    )
    rows = [
        row | {"origin": "stored", "origin_id": row["src_pos"], "record_no": 0}
        for row in stored_rows
    ]
    records = parse_csv_files(datasets[dataset])[0]
    rows += [
        row | {"origin": "delivered", "origin_id": row["file_id"]} for row in records
    ]
    merged_pdf = result("merge_review_delivery", dataset)
    assert to_row_set(merged_pdf, merged_pdf.columns) == to_row_set(
        run_sql_on_records("clean_reviews", rows, tmp_path), merged_pdf.columns
    )


@both_datasets
def test_json_records(result, datasets, dataset):
    def as_text(value):
        return (
            value
            if value is None or isinstance(value, str)
            else json.dumps(value, separators=(",", ":"))
        )

    expected = set()
    for file in delivered(datasets[dataset]):
        try:
            array = (
                json.loads(file["file_text"])
                if file["file_path"].endswith(".json")
                else None
            )
        except ValueError:
            continue
        if isinstance(array, list) and all(isinstance(entry, dict) for entry in array):
            for record_no, entry in enumerate(array, start=1):
                texts = [
                    as_text(entry.get(REVIEW_HEADERS[name]))
                    for name in JSON_TEXT_COLUMNS
                ]
                rating = entry.get("reviews.rating")
                expected.add(
                    (
                        file["file_id"],
                        record_no,
                        *texts,
                        rating if type(rating) in (int, float) else None,
                    )
                )
    loaded_pdf = result("read_json_records", dataset)
    assert to_row_set(loaded_pdf, loaded_pdf.columns) == expected


@both_datasets
def test_split_csv_read_matches_whole_file_read(spark, datasets, dataset, tmp_path):
    unpack_delivery(read_table(spark, datasets[dataset], "review_files"), str(tmp_path))
    whole_file_rows = read_csv_folder(spark, str(tmp_path)).collect()
    with overridden(
        spark,
        {
            "spark.sql.files.maxPartitionBytes": 3000,
            "spark.sql.files.openCostInBytes": 1,
        },
    ):
        split_rows = read_csv_folder(spark, str(tmp_path), whole_file_bytes=0).collect()
    assert sorted(map(repr, split_rows)) == sorted(map(repr, whole_file_rows))


@pytest.mark.parametrize("whole_file_bytes", [10_000, 0], ids=["whole", "split"])
def test_randomly_corrupted_json_files(spark, tmp_path, whole_file_bytes):
    # Generate arrays whose strings look like JSON syntax, then corrupt most of them at one random position.
    rng, expected = random.Random(3), []
    values = ["}", "{", '"},{"', "\\", '\\"}', "]", "é}\n"]
    for file_no in range(150):
        objects = [
            {"id": rng.choice(values), "x": rng.choice([{}, [{"a": {}}], *values])}
            for _ in range(file_no % 5)
        ]
        text = json.dumps(objects, indent=rng.choice([None, 1]), ensure_ascii=False)
        offset = rng.randrange(1, len(text) + 1)
        text = text[:offset] + rng.choice(
            [
                text[offset:],
                "",
                text[offset + 1 :],
                rng.choice('{}[]",') + text[offset:],
            ]
        )
        (tmp_path / f"{file_no}.json").write_text(text, encoding="utf-8")
        try:
            expected += [
                (f"{file_no}.json", record_no, entry.get("id"))
                for record_no, entry in enumerate(json.loads(text), start=1)
            ]
        except ValueError:
            expected.append((f"{file_no}.json", None, None))
    with overridden(
        spark,
        {"spark.sql.files.maxPartitionBytes": 70, "spark.sql.files.openCostInBytes": 0},
    ):
        actual_df = read_json_arrays(
            spark, str(tmp_path), "id string", whole_file_bytes
        )
        assert set(
            collect_sorted_rows(actual_df, "file_name", "record_no", "record.id")
        ) == set(expected)


@pytest.mark.parametrize("whole_file_bytes", [10**6, 0], ids=["whole", "split"])
def test_json_reader_preserves_value_text_and_rejects_malformed_files(
    spark, tmp_path, whole_file_bytes
):
    # Intentionally malformed files.
    malformed = [
        '[{"id":"a"}]], "x": [',
        '[{"id":"b"}]], "ended": true} junk',
        '[{"id":"c"}], [{}]]} junk',
        '[{"id":"d"}], []',
        "[{1: 2}]",
        '[{"id": 01}]',
        '[{"id": 1.}]',
        '[{"id": -}]',
    ]
    valid = {
        '{"id": 20230405.0, "reviews.rating": {"a":1,"a":2}}': ("20230405.0", None),
        '{"id": 12345678901234567890.123, "reviews.rating": 45e-1}': (
            "12345678901234567890.123",
            4.5,
        ),
        '{"id": [1.50, "2", {"n": -0E+3}], "reviews.rating": "4"}': (
            '[1.50,"2",{"n":-0E+3}]',
            None,
        ),
        '{"id": "1 \\" 2 \\\\", "reviews.rating": [4]}': ('1 " 2 \\', None),
        '{"id": false, "reviews.rating": -3}': ("false", -3.0),
        json.dumps({"id": '\n"1' * 50_000}): ('\n"1' * 50_000, None),
    }
    for file_no, text in enumerate([*malformed, *(f"[{record}]" for record in valid)]):
        (tmp_path / f"{file_no:02}.json").write_text(text)
    records_df = read_json_reviews(spark, str(tmp_path), whole_file_bytes)
    actual = collect_sorted_rows(
        records_df, "file_name", "product_id", "rating", "reject_reason"
    )
    expected = [(None, None, NOT_AN_ARRAY)] * len(malformed) + [
        (*values, None) for values in valid.values()
    ]
    assert [row[1:] for row in actual] == expected


def test_unpack_delivery_prevents_path_traversal(spark, datasets, tmp_path):
    unpack_delivery(
        read_table(spark, datasets["awkward"], "review_files"), str(tmp_path / "in box")
    )
    assert [entry.name for entry in tmp_path.iterdir()] == ["in box"]
    file_contents = sorted(
        path.read_bytes() for path in tmp_path.rglob("*") if path.is_file()
    )
    assert file_contents == sorted(
        file["file_text"].encode() for file in delivered(datasets["awkward"])
    )


def test_directory_ingestion_orders_files_by_name_and_keeps_unknown_columns(
    spark, tmp_path
):
    (input_dir := tmp_path / "inbox [1]").mkdir()
    (input_dir / "b file.csv").write_text(
        "city,reviews.rating,reviews.text,reviews.title,name\nOslo,1,Text,Title,Lamp\n"
    )
    (input_dir / "a.csv").write_text(
        "name,reviews.title,reviews.text,reviews.rating\nLamp,Title,Text,4\nLamp,N/A,Other,5\n"
    )
    (input_dir / "_b.csv").write_text("name\nNot read\n")
    (input_dir / "c.json").write_text('[{"id": "lamp"}')
    (input_dir / "day=1").mkdir()
    (input_dir / "day=1" / "0.csv").write_text("name\nNot read\n")
    (input_dir / "day=1" / "c.json").write_text('[{"id": "lamp"}]')
    prepared_df = ingest.prepare_delivery(
        spark, Delivery(str(input_dir)), str(tmp_path / "csv")
    )
    assert collect_sorted_rows(
        prepared_df, "file_id", "record_no", "new_id", "rating"
    ) == [(1, 1, 1, 4)]
    raw_df = ingest.get_raw_table(spark, str(tmp_path / "csv")).read()
    assert raw_df.where("file_id = 2").first().extra_fields == {"city": "Oslo"}
    quarantine_df = ingest.get_quarantine_table(spark, str(tmp_path / "csv")).read()
    assert collect_sorted_rows(quarantine_df, "file_name", "reject_reason") == [
        ("_b.csv", ingest.HIDDEN_FILE_REASON)
    ]
    loaded_df = ingest.ingest_json(
        spark, Delivery(str(input_dir)), str(tmp_path / "json")
    )
    assert collect_sorted_rows(loaded_df, "file_id", "file_name", "product_id") == [
        (2, "day=1/c.json", "lamp")
    ]
    assert collect_sorted_rows(
        ingest.get_quarantine_table(spark, str(tmp_path / "json")).read(),
        "reject_reason",
    ) == [(NOT_AN_ARRAY,)]


# Synthetic values that writers and readers tend to corrupt.
EDGE_CASE_STRINGS = [
    None,
    "",
    " ",
    "a\r\nb",
    "a\rb",
    "\n",
    ' "q" \\',
    '\\"',
    '""',
    "#a",
    "a,b",
    "\\N",
    "null",
    chr(0xFFFF),
    "é\N{GRINNING FACE}",
]


def test_csv_export_round_trip(spark, tmp_path):
    rows = [(value, index, value) for index, value in enumerate(EDGE_CASE_STRINGS)]
    df = spark.createDataFrame(rows, "a string, n int, b string")
    export = CsvExport(spark, str(tmp_path))
    assert collect_sorted_rows(export.publish(df.coalesce(1))) == collect_sorted_rows(
        df
    )
    (part_file,) = Path(export.current_paths()[0]).glob("*.csv")
    with part_file.open(newline="") as stream:
        assert [record["b"] for record in csv.DictReader(stream)] == [
            value or "" for value in EDGE_CASE_STRINGS
        ]


def test_report_files_are_plain_json_arrays(spark, tmp_path):
    columns = "side category product_id product_name image_urls summary_reviews_string summary".split()
    rows = [
        ("best", "Lamps", "p", value, value, value, value, rank)
        for rank, value in enumerate(EDGE_CASE_STRINGS)
    ]
    schema = ", ".join(f"{name} string" for name in columns) + ", side_rank int"
    report = ProductReport(spark, str(tmp_path))
    published_df = report.publish(spark.createDataFrame(rows[::-1], schema))
    assert collect_sorted_rows(published_df, "record_no", "summary") == list(
        enumerate(EDGE_CASE_STRINGS, start=1)
    )
    report_dir = Path(report.current_paths()[0])
    text = (report_dir / "best_products.json").read_text(encoding="utf-8")
    assert EDGE_CASE_STRINGS[-1] in text
    fields = ("name", "imageURLs", "summary_reviews_string", "llm_summary")
    category = {"predicted_product_category": "Lamps"}
    assert json.loads(text) == [
        category | dict.fromkeys(fields, value) for value in EDGE_CASE_STRINGS
    ]
    assert json.loads((report_dir / "worst_products.json").read_text()) == []
