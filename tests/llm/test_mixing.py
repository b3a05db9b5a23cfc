from collections import Counter

import pytest

from shelfrank.llm.mixing import MixConfig, mix_sources, plan_mix
from tests.llm.corpus import (
    EDGE_CASE_DOCUMENTS,
    to_multiset,
    documents,
    get_physical_plan,
    generate_text,
    with_conflicting_columns,
    words,
)

MIX = MixConfig((3, 1, 2), budget=1.5, max_repeats=2)
SOURCES = ["hot"] * 6 + ["a", "B", "é", "😀", "\uff5e", None, ""]
CORPUS = [
    (100 + index, generate_text(index, index % 37), SOURCES[index % len(SOURCES)])
    for index in range(900)
]


def compute_expected_targets(rows, config):
    source_sizes = Counter()
    for _, text, source in rows:
        source_sizes[source] += len(words(text))
    sorted_sources = sorted(
        source_sizes, key=lambda source: (source is None, source or "")
    )
    uncapped_weights = {
        source: config.weights[index % len(config.weights)]
        for index, source in enumerate(sorted_sources)
    }
    targets = {}
    while True:
        remaining_budget = config.budget * source_sizes.total() - sum(targets.values())
        allocations = {
            source: remaining_budget * weight / sum(uncapped_weights.values())
            for source, weight in uncapped_weights.items()
        }
        capped_sources = [
            source
            for source, allocation in allocations.items()
            if allocation > config.max_repeats * source_sizes[source]
        ]
        if not capped_sources:
            return source_sizes, targets | allocations
        for source in capped_sources:
            targets[source] = config.max_repeats * source_sizes[source]
            del uncapped_weights[source]


@pytest.mark.parametrize("rows", [CORPUS, EDGE_CASE_DOCUMENTS], ids=["plain", "odd"])
def test_each_source_is_within_one_document_of_its_target(spark, rows):
    source_sizes, targets = compute_expected_targets(rows, MIX)
    source_by_doc = {
        (doc_id, len(words(text))): source for doc_id, text, source in rows
    }
    plan = plan_mix(with_conflicting_columns(documents(spark, rows)), MIX)
    assert "Python" not in get_physical_plan(plan) and "Arrow" not in get_physical_plan(
        plan
    )
    assert to_multiset(plan, "doc_id", "size") == Counter(
        (doc_id, len(words(text))) for doc_id, text, _ in rows
    )
    sampled_sizes = Counter()
    max_doc_sizes = Counter()
    for row in plan.collect():
        source = source_by_doc[row.doc_id, row.size]
        assert (row.source_size, row.target) == (
            source_sizes[source],
            pytest.approx(targets[source]),
        )
        assert (
            row.taken == row.size * row.copies
            and abs(row.copies - row.target / row.source_size) < 1
        )
        sampled_sizes[source] += row.taken
        max_doc_sizes[source] = max(max_doc_sizes[source], row.size)
    assert all(
        abs(sampled_sizes[source] - target) <= max_doc_sizes[source]
        for source, target in targets.items()
    )


def test_sampling_depends_on_seed_but_not_partitioning(spark):
    first_plan, second_plan = (
        to_multiset(plan_mix(documents(spark, CORPUS[::step], n_partitions), MIX))
        for step, n_partitions in ((1, 1), (-1, 7))
    )
    assert (
        first_plan
        == second_plan
        != to_multiset(
            plan_mix(documents(spark, CORPUS), MixConfig((3, 1, 2), 1.5, 2, seed=1))
        )
    )


def test_mix_sources_preserves_rows_and_matches_planned_counts(spark):
    docs = with_conflicting_columns(
        documents(spark, CORPUS + [CORPUS[5], (None, None, "a")])
    )
    mixed_df = mix_sources(docs, MIX)
    planned_counts = Counter()
    for row in plan_mix(docs, MIX).collect():
        planned_counts[row.doc_id,] += row.copies
    assert mixed_df.columns == docs.columns and set(to_multiset(mixed_df)) <= set(
        to_multiset(docs)
    )
    assert to_multiset(mixed_df, "doc_id") == planned_counts


def test_named_weights_exclude_unlisted_and_empty_sources(spark):
    rows = [(1, "a b", "x"), (2, "a b c d", "y"), (3, "a b", None), (4, "", "blank")]
    plan = plan_mix(
        documents(spark, rows),
        MixConfig({"x": 3, None: 1, "blank": 5}, budget=1, max_repeats=4),
    )
    assert to_multiset(plan, "doc_id", "target", "copies") == Counter(
        [(1, 6.0, 3), (2, 0.0, 0), (3, 2.0, 1), (4, 0.0, 0)]
    )


@pytest.mark.parametrize("weights", [(), (1, -1)])
def test_rejects_invalid_weights(weights):
    with pytest.raises(ValueError):
        MixConfig(weights)


def test_heavily_duplicated_rows_are_replicated_across_tasks(spark):
    docs = documents(
        spark, [(1, "same row")] * 105 + [(2, "another row")] * 25 + [(3, "alone")]
    )
    mixed_df = mix_sources(docs, MixConfig([1], budget=2, max_repeats=2), share=50)
    task_assignments = mixed_df.selectExpr(
        "doc_id", "spark_partition_id() AS task"
    ).toPandas()
    assert task_assignments.doc_id.value_counts().to_dict() == {1: 210, 2: 50, 3: 2}
    assert task_assignments.query("doc_id == 1").task.nunique() >= 4
