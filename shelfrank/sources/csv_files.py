"""Read a folder of review CSV files, resolving columns from each file's own header.

Spark's CSV source matches columns by position across files, cannot split files with multiline values, and does not
number records. The files are therefore read as text and parsed into records and fields with column expressions.
"""

from collections.abc import Collection

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from shelfrank.core.ordering import add_running_sums
from shelfrank.core.scratch import materialize
from shelfrank.functions.text import count_char
from shelfrank.sources.tables import REVIEW_HEADERS
from shelfrank.sources.text_files import WHOLE_FILE_BYTES, TextFiles

# Field values that are parsed as null.
MISSING_MARKERS = (
    "",
    "#N/A",
    "#N/A N/A",
    "#NA",
    "-1.#IND",
    "-1.#QNAN",
    "-NaN",
    "-nan",
    "1.#IND",
    "1.#QNAN",
    "<NA>",
    "N/A",
    "NA",
    "NULL",
    "NaN",
    "None",
    "n/a",
    "nan",
    "null",
)

UNBALANCED_QUOTES = "odd number of double quotes"
TOO_MANY_FIELDS = "more fields than the header"

# Possessive quantifiers avoid a regex stack overflow on long values.
_RECORD_PATTERN = r'(?:[^"\r\n]++|"[^"]*+"|\r(?!\n))++'
_FIELD_PATTERN = r',((?:[^",]++|"[^"]*+")*+)'
_BYTE_ORDER_MARK = "\N{BYTE ORDER MARK}"


def read_csv_folder(
    spark: SparkSession, folder: str, whole_file_bytes: int = WHOLE_FILE_BYTES
) -> DataFrame:
    """Read the ``*.csv`` files in a folder, excluding subfolders.

    Returns one row per record with ``file_name``, ``record_no`` (1-based, excluding the header), the review columns as
    strings, and any unrecognized columns in the ``extra_fields`` map. A rejected record has a ``reject_reason``
    and its ``rejected_text``. A rejected file produces a single row with a reason but no record number.
    """
    return parse_csv(*find_csv_files(spark, folder).by_size(whole_file_bytes))


def find_csv_files(spark: SparkSession, folder: str) -> TextFiles:
    """Return the CSV files in a folder, excluding subfolders. Large files are split on newlines."""
    return TextFiles(spark, folder, "*.csv", "\n")


def parse_csv(files: DataFrame, lines: DataFrame | None = None) -> DataFrame:
    """Parse records from whole ``files`` (``file_name``, ``content``) and, optionally, the ``lines`` of split files."""
    records = _split_whole_files(
        files.selectExpr("file_name", "string(content) AS text")
    )
    return _parse_fields(
        records if lines is None else records.unionByName(_reassemble_records(lines))
    )


def _split_whole_files(files: DataFrame) -> DataFrame:
    """Split whole files, one per input row, into records without a shuffle."""
    body = F.when(
        F.startswith("text", F.lit(_BYTE_ORDER_MARK)), F.expr("substr(text, 2)")
    ).otherwise(F.col("text"))
    records = F.when(
        count_char("text", '"') % 2 == 0,
        F.regexp_extract_all(body, F.lit(_RECORD_PATTERN), 0),
    )
    return (
        files.select("file_name", records.alias("records"))
        .select(
            "*",
            F.isnull("records").alias("unbalanced"),
            _fields(F.get("records", 0)).alias("header"),
        )
        .select("*", _get_column_indices("header").alias("positions"))
        .select(
            "file_name",
            "unbalanced",
            "header",
            "positions",
            F.posexplode_outer("records").alias("no", "record"),
        )
        .where("unbalanced OR no > 0")
        .selectExpr(
            "file_name", "bigint(no) AS record_no", "record", "header", "positions"
        )
    )


def _reassemble_records(raw_lines: DataFrame) -> DataFrame:
    """Reassemble records from files that Spark has split into blocks of lines.

    A line starts a record if an even number of quotes precedes it. Quotes and records are counted within each
    block and offset by the totals of earlier blocks, so no task processes more than one block of a file.
    """
    lines = raw_lines.withColumns(
        {"quotes": count_char("text", '"'), "empty": F.col("text").isin("", "\r")}
    )
    file_window = Window.partitionBy("file_name")
    blocks = materialize(
        lines.groupBy("file_name", "block")
        .agg(F.sum("quotes").alias("quotes"))
        .select(
            "file_name",
            "block",
            (
                F.sum("quotes").over(file_window.orderBy("block")) - F.col("quotes")
            ).alias("earlier_quotes"),
            (F.sum("quotes").over(file_window) % 2 == 1).alias("unbalanced"),
        )
    )
    n_quotes = F.sum("quotes").over(
        Window.partitionBy("file_name", "block").orderBy("piece_no")
    )
    balanced = lines.withColumn("block_quotes", n_quotes).join(
        blocks.where("NOT unbalanced"), ["file_name", "block"]
    )
    starts_record = F.expr(
        "int((earlier_quotes + block_quotes - quotes) % 2 = 0 AND NOT empty)"
    )
    record_text = F.expr(
        "listagg(text, char(10)) WITHIN GROUP (ORDER BY block, piece_no)"
    )
    records = materialize(
        add_running_sums(
            balanced,
            ["file_name"],
            ["piece_no"],
            F.col("block"),
            {"n_started": starts_record},
        )
        .where("NOT empty OR (earlier_quotes + block_quotes) % 2 = 1")
        .groupBy("file_name", F.expr("n_started - 1 AS record_no"))
        .agg(F.regexp_replace(record_text, r"\r\z", "").alias("record"))
    )
    headers = materialize(
        records.where("record_no = 0")
        .select("file_name", _fields(F.col("record")).alias("header"))
        .withColumn("positions", _get_column_indices("header"))
    )
    rejected_files = blocks.where("unbalanced").select("file_name").distinct()
    accepted_records = records.where("record_no > 0").join(headers, "file_name")
    return accepted_records.unionByName(rejected_files, allowMissingColumns=True)


def _parse_fields(records: DataFrame) -> DataFrame:
    """Split records into fields and map them to columns using each file's header."""
    values = _fields(F.col("record"), MISSING_MARKERS)
    too_many_fields = F.expr("size(values) > size(header)")
    extra_headers = F.array_except("header", F.lit(list(REVIEW_HEADERS.values())))
    extra_values = F.transform(
        extra_headers, lambda name: F.get("values", _get_header_index("header", name))
    )
    return records.withColumn("values", values).select(
        "file_name",
        "record_no",
        *[
            F.expr(f"get(values, positions[{index}]) AS {name}")
            for index, name in enumerate(REVIEW_HEADERS)
        ],
        F.map_from_arrays(extra_headers, extra_values).alias("extra_fields"),
        F.when(F.isnull("record"), UNBALANCED_QUOTES)
        .when(too_many_fields, TOO_MANY_FIELDS)
        .alias("reject_reason"),
        F.when(too_many_fields, F.col("record")).alias("rejected_text"),
    )


def _fields(record: Column, null_markers: Collection[str] = ()) -> Column:
    """Split a record into unquoted field values, replacing ``null_markers`` with null."""
    null_values = [*null_markers, *(f'"{marker}"' for marker in null_markers)]

    def unquote(field: Column) -> Column:
        unquoted = F.replace(
            F.substr(field, F.lit(2), F.length(field) - 2), F.lit('""'), F.lit('"')
        )
        is_quoted = field.startswith('"') & field.endswith('"')
        return (
            F.when(field.isin(null_values), None)
            .when(is_quoted, unquoted)
            .otherwise(field)
        )

    return F.transform(
        F.regexp_extract_all(F.concat(F.lit(","), record), F.lit(_FIELD_PATTERN)),
        unquote,
    )


def _get_column_indices(header_col: str) -> Column:
    """Return the 0-based index of each review column in the header, or -1 if it is absent."""
    return F.transform(
        F.lit(list(REVIEW_HEADERS.values())),
        lambda name: _get_header_index(header_col, name),
    )


def _get_header_index(header_col: str, name: Column) -> Column:
    return (F.array_position(header_col, name) - 1).cast("int")
