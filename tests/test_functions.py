"""Unit tests for the column expressions."""

import sys

import pytest
from pyspark.sql import functions as F

from shelfrank.functions import fields, labels, text


def evaluate(spark, function, *values):
    """Apply a column function to a single row of string columns and return the result."""
    columns = [f"c{i}" for i in range(len(values))]
    df = spark.range(1).select(
        *[
            F.lit(value).cast("string").alias(name)
            for name, value in zip(columns, values)
        ]
    )
    return df.select(function(*columns)).first()[0]


@pytest.mark.parametrize(
    ("function", "values", "expected"),
    [
        (
            text.name_title_text,
            ["Lamp", "Nice", "Works. "],
            "Name: Lamp Title: Nice Review: Works. ",
        ),
        (text.full_review, ["\tNice", "Works.\n"], "Nice Works."),
        (text.merge_title_text, [" Nice ", "Works."], "Nice. Works."),
        (text.merge_title_text, [None, "Works."], "Works."),
        (text.merge_title_text, [None, " "], ""),
        (text.normalize_text, ["Café  #1: GREAT!"], "café 1 great!"),
        (text.normalize_text, ["ΚΑΛΟΣ İyi"], "καλος i yi"),
        (text.product_description, [None, " key "], ". key"),
        (text.product_description, [" Lamp ", "\t"], "Lamp"),
        (text.clean_product_name, ["All-New Small New Lamp"], "sm  lamp"),
        (
            lambda column: text.clean_product_name(column, whole_words=True),
            ["All-New Small Lamp"],
            "small lamp",
        ),
        (text.clean_summary, ["s.\n<b>Good</b>. , but\n\nloud "], "Good. but loud"),
        (text.comma_items, [" Lamps, ,Desk fans,"], ["Lamps", "Desk fans"]),
        (text.sentences, [" One. Two?!\n\n3.5 stars "], ["One.", "Two?!", "3.5 stars"]),
        (text.content_words, ["Name: THE Café 705 is ok"], ["café", "705"]),
        (
            lambda column: text.truncate(column, 2),
            ["\N{GRINNING FACE}ab"],
            "\N{GRINNING FACE}a",
        ),
        (lambda column: text.truncate(column, None), [None], ""),
        (fields.whole_number, [" TRUE "], 1),
        (fields.whole_number, ["-4.7"], -4),
        (fields.whole_number, ["4\n"], None),
        (fields.whole_number, ["99999999999"], None),
        (labels.normalize_label, ["LABEL_2"], "positive"),
        (labels.normalize_label, ["mixed"], "neutral"),
        (
            lambda column: labels.normalize_label(
                column, classes=("positive", "negative")
            ),
            ["label_1"],
            "negative",
        ),
    ],
)
def test_column_expression_returns_expected_value(spark, function, values, expected):
    assert evaluate(spark, function, *values) == expected


def test_whitespace_matches_python_isspace(spark):
    assert set(text.WHITESPACE) == {
        char for char in map(chr, range(sys.maxunicode)) if char.isspace()
    }
    chars_df = spark.createDataFrame(
        [(chr(code),) for code in range(0x3100)], "c string"
    )
    for is_space in (
        text.is_blank("c"),
        text.strip("c") == "",
        text.count_words("c") == 0,
    ):
        assert {row.c for row in chars_df.where(is_space).collect()} == set(
            text.WHITESPACE
        )


def test_hash_keys_distinguish_nulls_and_field_boundaries(spark):
    pairs = [
        (None, "a"),
        ("a", None),
        ("", "a"),
        ("a", ""),
        ("ab", "c"),
        ("a", "bc"),
        ("-", "a"),
        (None, None),
    ]
    df = spark.createDataFrame(pairs * 2, "x string, y string")
    for key in (fields.content_id("x", "y"), *fields.fingerprint("x", "y")):
        assert df.select(key).distinct().count() == len(pairs)
