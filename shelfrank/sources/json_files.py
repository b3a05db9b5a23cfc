"""Read and write files that each contain a single JSON array of records."""

import uuid
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfrank.core.folders import Folder
from shelfrank.core.joins import broadcast_or_materialize
from shelfrank.core.ordering import add_running_sums
from shelfrank.core.scratch import materialize
from shelfrank.functions.text import count_char
from shelfrank.sources.tables import REVIEW_HEADERS
from shelfrank.sources.text_files import WHOLE_FILE_BYTES, TextFiles

NOT_AN_ARRAY = "not one complete JSON array of objects"
JSON_TEXT_COLUMNS = (
    "product_id",
    "product_name",
    "image_urls",
    "review_title",
    "review_text",
)

_STRICT_JSON_OPTIONS = {
    "allowSingleQuotes": "false",
    "allowNonNumericNumbers": "false",
    "columnNameOfCorruptRecord": "corrupt",
}

# From the end of the previous match, capture the text before the next unquoted number, then the number unless it is a key.
_NEXT_NUMBER_PATTERN = (
    r'(?s)\G((?:"(?:[^"\\]++|\\.)*+"|[^"0-9-]++)*+)'
    r"(-?(?:0|[1-9][0-9]*+)(?:\.[0-9]++)?+(?:[eE][+-]?[0-9]++)?+)(?!\s*:)"
)


def read_json_arrays(
    spark: SparkSession,
    folder: str,
    record_schema: str,
    whole_file_bytes: int = WHOLE_FILE_BYTES,
    number_marker: str | None = None,
) -> DataFrame:
    """Recursively read the ``*.json`` files in a folder with an explicit schema.

    Returns ``file_name``, ``record_no`` (1-based), ``record`` and ``reject_reason``. A file that is not exactly one
    valid array of objects produces a single row with a reason and no record. If an alphabetic ``number_marker`` is
    given, every number is read as a string: its original text with the marker on both sides.
    """
    files, chunks = find_json_files(spark, folder).by_size(whole_file_bytes)
    records = (
        _parse_arrays(
            files.selectExpr("file_name", "string(content) AS text"),
            record_schema,
            number_marker,
        )
        .select("*", F.when(F.isnull("records"), NOT_AN_ARRAY).alias("reject_reason"))
        .select(
            "file_name",
            "reject_reason",
            F.posexplode_outer("records").alias("place", "record"),
        )
        .where("record IS NOT NULL OR reject_reason IS NOT NULL")
        .selectExpr("file_name", "place + 1L AS record_no", "record", "reject_reason")
    )
    return (
        records
        if chunks is None
        else records.unionByName(
            _read_large_files(chunks, record_schema, number_marker)
        )
    )


def find_json_files(spark: SparkSession, folder: str) -> TextFiles:
    """Return the JSON files in a folder and its subfolders. Large files are split on closing braces."""
    return TextFiles(spark, folder, "*.json", "}", recursive=True)


def read_json_reviews(
    spark: SparkSession, folder: str, whole_file_bytes: int = WHOLE_FILE_BYTES
) -> DataFrame:
    """Read reviews from JSON arrays whose objects use the export headers as keys.

    A non-string value in a text field is returned as JSON text, preserving the original number formatting. A rating
    that is not a JSON number becomes null.
    """
    marker = _generate_random_name()
    rating = f"record.`{REVIEW_HEADERS['rating']}`"
    record_schema = ", ".join(
        f"`{REVIEW_HEADERS[name]}` string" for name in (*JSON_TEXT_COLUMNS, "rating")
    )
    text_columns = [
        F.regexp_replace(
            f"record.`{REVIEW_HEADERS[name]}`", f'"?{marker}(.*?){marker}"?', "$1"
        ).alias(name)
        for name in JSON_TEXT_COLUMNS
    ]
    return read_json_arrays(
        spark, folder, record_schema, whole_file_bytes, marker
    ).select(
        "file_name",
        "record_no",
        *text_columns,
        F.expr(
            f"if(startswith({rating}, '{marker}'), double(replace({rating}, '{marker}')), NULL) AS rating"
        ),
        "reject_reason",
    )


def write_json_array(
    df: DataFrame, record: Column, order: Sequence[str], folder: str, file_name: str
) -> None:
    """Write one struct per row, sorted by ``order``, as a single JSON array. Nulls and non-ASCII text are kept as is.

    Tasks write sorted range partitions, and the part files are then concatenated into one file.
    """
    staging = f"_staging/{file_name}"
    lines = df.orderBy(*order).select(
        F.concat(F.lit(","), F.to_json(record, {"ignoreNullFields": "false"}))
    )
    lines.write.option("maxRecordsPerFile", 0).text(
        f"{folder}/{staging}", compression="none"
    )
    parts = [
        name
        for name in Folder(df.sparkSession, f"{folder}/{staging}").names()
        if name.startswith("part-")
    ]
    sorted_paths = [
        f"{staging}/{name}"
        for name in sorted(parts, key=lambda name: int(name.split("-")[1]))
    ]
    Folder(df.sparkSession, folder).concatenate(
        file_name, sorted_paths, b"[\n", b"]\n", skip=len(",")
    )


def _generate_random_name() -> str:
    return f"x{uuid.uuid4().hex}x"


def _parse_arrays(
    df: DataFrame, record_schema: str, number_marker: str | None
) -> DataFrame:
    """Replace ``text`` with parsed ``records``, which is null unless the text is exactly one valid array of objects."""
    text = (
        F.regexp_replace(
            "text", _NEXT_NUMBER_PATTERN, f'$1"{number_marker}$2{number_marker}"'
        )
        if number_marker
        else "text"
    )
    # from_json accepts a single object as an array and ignores anything after the first value. To reject both, wrap
    # the text and require it to be the only element before a random sentinel that the input cannot forge or bypass.
    key = _generate_random_name()
    wrapped = F.concat(F.lit(f'{{"{key}": ['), text, F.lit(f', [{{"{key}": true}}]]}}'))
    wrapper_schema = (
        f"{key} array<array<struct<{record_schema}, {key} boolean>>>, corrupt string"
    )
    is_valid = f"corrupt IS NULL AND size({key}) = 2 AND get({key}[1], 0).{key} AND forall({key}[0], r -> r IS NOT NULL)"
    other_columns = df.drop("text").columns
    parsed = df.select(
        *other_columns,
        F.inline(F.array(F.from_json(wrapped, wrapper_schema, _STRICT_JSON_OPTIONS))),
    )
    records = F.transform(F.col(key)[0], lambda record: record.dropFields(key))
    return parsed.select(
        *other_columns, F.when(F.expr(is_valid), records).alias("records")
    )


def _read_large_files(
    chunks: DataFrame, record_schema: str, number_marker: str | None
) -> DataFrame:
    """Parse large files one record at a time; a file is valid only if all of its fragments are.

    Each fragment is padded into a standalone array: an empty object replaces the preceding content and a closing
    bracket replaces the rest.
    """
    padded = "concat(if(record_no = 1, '', '[{}'), text, if(is_last, '', ']'))"
    parsed = _parse_arrays(
        _reassemble_records(chunks).withColumn("text", F.expr(padded)),
        record_schema,
        number_marker,
    )
    rejected = materialize(
        parsed.groupBy("file_name")
        .agg(F.expr("every(records IS NOT NULL) AND any(is_last) AS is_valid"))
        .where("NOT is_valid")
        .select("file_name", F.lit(NOT_AN_ARRAY).alias("reject_reason"))
    )
    records = parsed.where("NOT is_last").selectExpr(
        "file_name", "record_no", "try_element_at(records, -1) AS record"
    )
    return records.join(rejected, "file_name", "left_anti").unionByName(
        rejected, allowMissingColumns=True
    )


def _reassemble_records(chunks: DataFrame) -> DataFrame:
    """Reassemble chunks split on closing braces into one fragment per record, plus one for the end of the file.

    Running sums across a file's blocks determine whether each chunk starts inside a string, the object nesting depth
    after it, and which record it belongs to.
    """

    def with_running_sums(df: DataFrame, **sum_exprs: str) -> DataFrame:
        sum_columns = {name: F.expr(expr) for name, expr in sum_exprs.items()}
        return add_running_sums(
            df, ["file_name"], ["piece_no"], F.col("block"), sum_columns
        )

    without_escapes = F.regexp_replace("text", r"(?s)\\.", "")
    with_quote_state = with_running_sums(
        chunks.withColumn("quotes", count_char(without_escapes, '"')),
        n_quotes="quotes",
        n_bytes="octet_length(text) + 1",
    ).selectExpr(
        "*",
        "(n_quotes - quotes) % 2 = 1 AS in_string",
        "n_bytes > file_size AS is_last",
    )
    outside_strings = F.regexp_replace(
        F.concat(F.expr("""if(in_string, '"', '')"""), without_escapes), '"[^"]*+"?', ""
    )
    depth_delta = count_char(outside_strings, "{") - F.expr(
        "int(NOT is_last AND n_quotes % 2 = 0)"
    )
    with_depth_delta = materialize(with_quote_state.withColumn("opened", depth_delta))
    malformed_files = _find_malformed_files(with_depth_delta)
    with_depth = with_running_sums(
        with_depth_delta.join(malformed_files, "file_name", "left_anti"), depth="opened"
    )
    record_text = "listagg(if(is_last, text, concat(text, '}'))) WITHIN GROUP (ORDER BY block, piece_no) AS text"
    return materialize(
        with_running_sums(with_depth, record_no="int(depth = opened AND NOT in_string)")
        .groupBy("file_name", "record_no")
        .agg(F.expr(record_text), F.expr("any(is_last) AS is_last"))
        .unionByName(
            malformed_files.selectExpr(
                "file_name", "1L AS record_no", "'' AS text", "true AS is_last"
            )
        )
    )


def _find_malformed_files(chunks: DataFrame) -> DataFrame:
    """Find files that do not start with an array, or that have unbalanced quotes or braces.

    Most of such a file would end up in one fragment, so the caller substitutes an empty one, which fails to parse.
    """
    is_first = F.expr("n_bytes = octet_length(text) + 1")
    starts_with_array = F.bool_or(is_first & F.col("text").rlike(r"\A\s*\["))
    is_balanced = F.expr("sum(quotes) % 2 = 0 AND sum(opened) = 0")
    file_checks = chunks.groupBy("file_name").agg(
        (starts_with_array & is_balanced).alias("in_shape")
    )
    return broadcast_or_materialize(
        file_checks.where("NOT in_shape").select("file_name")
    )
