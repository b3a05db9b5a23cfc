import random
from collections import Counter, defaultdict

import pyarrow.parquet as pq
import pytest

from shelfrank.llm import jaccard_join, queries
from tests.llm.corpus import (
    EDGE_CASE_DOCUMENTS,
    to_multiset,
    documents,
    generate_text,
    compute_component_ids,
    with_conflicting_columns,
    words,
)

COLUMNS = ("doc_id", "n_shingles", "component_id", "n_links")


def brute_force_jaccard_join(rows, width=5, threshold_percent=75):
    shingle_sets = []
    inverted_index = defaultdict(list)
    for row_index, row in enumerate(rows):
        tokens = words(row[1])
        shingle_sets.append(
            {
                tuple(tokens[start : start + width])
                for start in range(max(len(tokens) - width + 1, bool(tokens)))
            }
        )
        for shingle in shingle_sets[-1]:
            inverted_index[shingle].append(row_index)
    neighbors = []
    for row_index, shingles in enumerate(shingle_sets):
        intersection_sizes = Counter(
            other
            for shingle in shingles
            for other in inverted_index[shingle]
            if other != row_index
        )
        union_sizes = {
            other: len(shingles) + len(shingle_sets[other]) - n_shared
            for other, n_shared in intersection_sizes.items()
        }
        neighbors.append(
            [
                other
                for other in intersection_sizes
                if 100 * intersection_sizes[other]
                >= threshold_percent * union_sizes[other]
            ]
        )
    ids = [row[0] for row in rows]
    return Counter(
        zip(
            ids,
            map(len, shingle_sets),
            compute_component_ids(ids, neighbors),
            map(len, neighbors),
        )
    )


def make_near_duplicates():
    """Generate near-threshold variants, a transitive chain, one large cluster and short texts with a shared prefix."""
    rng = random.Random(3)

    def apply_random_edits(text, n_edits):
        tokens = text.split()
        for _ in range(n_edits):
            tokens[rng.randrange(len(tokens))] = f"edit{rng.randrange(50)}"
        return " ".join(tokens[rng.randrange(3) :])

    texts = [
        apply_random_edits(generate_text(100 + n // 5, 60 + n // 5), rng.randrange(3))
        for n in range(150)
    ]
    texts += [
        " ".join(generate_text(7, 400).split()[start : start + 80])
        for start in range(0, 320, 8)
    ]
    texts += [
        apply_random_edits(generate_text(8, 100), rng.randrange(3)) for _ in range(150)
    ]
    texts += [
        f"{generate_text(9, 60)} {generate_text(1000 + n, n % 25)}" for n in range(80)
    ]
    texts.append(apply_random_edits(EDGE_CASE_DOCUMENTS[-1][1], 100))
    return list(zip(rng.sample(range(100, 10_000), len(texts)), texts))


@pytest.mark.parametrize(
    ("width", "percent", "group_shingles"),
    [(5, 75, 2**18), (5, 75, 300), (2, 50, 2000)],
)
def test_clusters_and_link_counts_match_brute_force(
    spark, width, percent, group_shingles
):
    rows = EDGE_CASE_DOCUMENTS + make_near_duplicates()
    clusters_df = jaccard_join.cluster_near_duplicates(
        with_conflicting_columns(documents(spark, rows)),
        width,
        percent / 100,
        group_shingles,
    )
    assert to_multiset(clusters_df, *COLUMNS) == brute_force_jaccard_join(
        rows, width, percent
    )


def test_pair_at_exact_threshold_matches_across_groups(spark):
    rows = [
        (1, "a b c d e f g"),
        (2, "A b c d e f g h"),
        (3, "q r s t u v"),
        (4, "q r s t u v w"),
    ]
    clusters_df = jaccard_join.cluster_near_duplicates(
        documents(spark, rows), group_shingles=1
    )
    assert to_multiset(clusters_df) == Counter(
        [
            (1, 3, 1, 1, True),
            (2, 4, 1, 1, False),
            (3, 2, 3, 0, True),
            (4, 3, 4, 0, True),
        ]
    )


def test_drop_near_duplicates_keeps_one_complete_row_per_cluster(spark):
    docs = with_conflicting_columns(documents(spark, EDGE_CASE_DOCUMENTS))
    expected_rows = [
        row for index, row in enumerate(EDGE_CASE_DOCUMENTS) if index not in (4, 7, 10)
    ]
    deduped_df = jaccard_join.drop_near_duplicates(docs)
    assert deduped_df.columns == docs.columns
    assert to_multiset(deduped_df) == to_multiset(
        with_conflicting_columns(documents(spark, expected_rows))
    )


def test_near_duplicate_query_matches_brute_force(spark, datasets):
    table = pq.read_table(f"{datasets['small']}/documents.parquet").to_pydict()
    expected = brute_force_jaccard_join(list(zip(table["doc_id"], table["text"])))
    assert (
        to_multiset(queries.near_copies(spark, datasets["small"]), *COLUMNS) == expected
    )
