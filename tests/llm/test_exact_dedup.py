import hashlib
from collections import Counter, defaultdict

import pytest
from pyspark.sql import functions as F

from shelfrank.llm import exact_dedup
from tests.llm.corpus import (
    EDGE_CASE_DOCUMENTS,
    to_multiset,
    documents,
    get_physical_plan,
    with_conflicting_columns,
)

SKEWED_DOCUMENTS = [
    (1000 + index, "hot" if index % 3 == 0 else f"text {index % 700}")
    for index in range(1200)
]


def group_duplicates(rows):
    groups = defaultdict(list)
    for row in sorted(rows, key=lambda row: (row[0] is not None, row[0]), reverse=True):
        groups[row[1] or ""].append(row)
    return groups


@pytest.mark.parametrize("max_blocks", [1, exact_dedup.MAX_BLOCKS])
def test_duplicate_flags_match_brute_force_regardless_of_filter_saturation(
    spark, max_blocks
):
    rows = EDGE_CASE_DOCUMENTS + SKEWED_DOCUMENTS
    expected = Counter(
        (
            row[0],
            group[0][0],
            len(group),
            index == 0,
            hashlib.sha256(text.encode()).hexdigest(),
        )
        for text, group in group_duplicates(rows).items()
        for index, row in enumerate(group)
    )
    assert (
        to_multiset(
            exact_dedup.mark_exact_duplicates(
                with_conflicting_columns(documents(spark, rows)), max_blocks
            )
        )
        == expected
    )


def test_drop_exact_duplicates_keeps_one_complete_row_per_text(spark):
    expected_rows = [
        group[0]
        for group in group_duplicates(EDGE_CASE_DOCUMENTS + SKEWED_DOCUMENTS).values()
    ]
    docs = with_conflicting_columns(
        documents(spark, EDGE_CASE_DOCUMENTS + SKEWED_DOCUMENTS)
    )
    deduped_df = exact_dedup.drop_exact_duplicates(docs)
    assert deduped_df.columns == docs.columns
    assert to_multiset(deduped_df) == to_multiset(
        with_conflicting_columns(documents(spark, expected_rows))
    )
    assert "Python" not in get_physical_plan(
        deduped_df
    ) and "Arrow" not in get_physical_plan(deduped_df)


def test_candidate_filter_finds_all_duplicates_with_few_false_positives(spark):
    df = spark.range(20_000).withColumn("value", F.expr("if(id < 2000, id div 2, id)"))
    unique_df, candidates_df = exact_dedup.split_duplicate_candidates(
        df, F.col("value")
    )
    assert candidates_df.where("id < 2000").count() == 2000
    assert unique_df.count() == 20_000 - candidates_df.count() > 17_900
