"""Exact Jaccard self-join on word shingles, using a token-group matrix (Li, Yu and Koudas, 2021).

1. Deduplicate identical shingle sets, and prune sets with too many unshared shingles to match any group.
2. Sort the remaining sets so that similar ones are adjacent, and split them into groups of bounded size. Each group is
   stored with the union of its tokens, and the matrix records which groups contain each token.
3. Use the matrix to bound a set's overlap with a group's union, and therefore its overlap with any member.
4. Compare each group exactly against its own members and the candidate sets whose upper bound reaches the threshold.

Verification emits link counts and a spanning forest, so a large near-duplicate cluster is never expanded into pairs.
"""

from fractions import Fraction

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shelfrank.core.joins import BROADCAST_KEYS, join_lookup, filter_by_keys
from shelfrank.core.matrices import Batches
from shelfrank.core.ordering import first_per_key, add_prefix_sums
from shelfrank.core.scratch import frees_scratch, materialize
from shelfrank.llm.batches import in_small_batches
from shelfrank.llm.columns import materialize_with_row_ids
from shelfrank.llm.large_rows import (
    LARGE_ROW_OPTIONS,
    RowPairFunction,
    cogroup_with_head_rows,
    iter_rows,
)
from shelfrank.llm.linkage import label_components, find_component_roots
from shelfrank.llm.shingles import shingle_sets, compute_shingle_stats
from shelfrank.llm.token_groups import GROUP_SCHEMA, Group

SHINGLE_WIDTH = 5
JACCARD_THRESHOLD = 0.75

# A group holds about this many shingles, plus one document of any length, and at most this many sets.
SHINGLES_PER_GROUP = 2**18
_SETS_PER_GROUP = 1024

# A group compared with more groups than this is replicated to spread the work across tasks.
_COMPARISONS_PER_TASK = 16

_ROW_KEY = ["owner", "text_hash"]


def cluster_near_duplicates(
    docs: DataFrame,
    width: int = SHINGLE_WIDTH,
    threshold: float = JACCARD_THRESHOLD,
    group_shingles: int = SHINGLES_PER_GROUP,
) -> DataFrame:
    """Return one row per document: ``doc_id``, ``n_shingles``, ``component_id``, ``n_links`` and ``kept``.

    A document's set is the distinct ``width``-word shingles of its full text, with ASCII letters lowercased; a shorter
    text is a single shingle. Two documents are linked if their Jaccard similarity is at least ``threshold``. Each
    connected component is labelled with its smallest id, and exactly one row with that id is kept.

    A null or blank text has an empty set, has no links and is kept. Duplicate rows are separate documents linked to
    each other. A component's id is null only if all its ids are null. Other columns are ignored, and empty input
    gives empty output. ``group_shingles`` only affects performance.
    """
    return _assign_components(docs, width, threshold, group_shingles).drop(*_ROW_KEY)


def drop_near_duplicates(
    docs: DataFrame, width: int = SHINGLE_WIDTH, threshold: float = JACCARD_THRESHOLD
) -> DataFrame:
    """Return the rows that :func:`cluster_near_duplicates` keeps, preserving all columns regardless of their names."""
    linked = _assign_components(docs, width, threshold, SHINGLES_PER_GROUP).where(
        "n_links > 0"
    )
    rows = docs.select(F.struct("*").alias("row"), *_row_key())
    representatives = first_per_key(
        filter_by_keys(rows, linked.where("kept"), _ROW_KEY), _ROW_KEY, ["owner"]
    )
    return (
        filter_by_keys(rows, linked, _ROW_KEY, "left_anti")
        .unionByName(representatives)
        .select("row.*")
    )


def _row_key() -> list[Column]:
    doc_id = F.col("doc_id").cast("long")
    return [
        F.coalesce(doc_id, F.lit(0)).alias("owner"),
        F.xxhash64(doc_id, "text").alias("text_hash"),
    ]


@in_small_batches
@frees_scratch
def _assign_components(
    docs: DataFrame, width: int, threshold: float, group_shingles: int
) -> DataFrame:
    if width < 1 or not 0 < threshold <= 1:
        raise ValueError(
            "the width must be at least 1, and the threshold above 0 and at most 1"
        )
    exact_threshold = Fraction(threshold).limit_denominator(10**6)
    texts = docs.select(F.col("doc_id").cast("long"), *_row_key(), "text")
    shingle_stats = compute_shingle_stats(texts, width).withColumn(
        "self", F.struct(F.isnull("doc_id").alias("no_id"), *_ROW_KEY)
    )
    shingle_stats = materialize(shingle_stats)
    sets = materialize_with_row_ids(
        shingle_stats.where("n_shingles > 0")
        .groupBy("fingerprint", "n_shingles")
        .agg(
            *map(
                F.expr,
                (
                    "sum(n_rows) copies",
                    "min(self) first",
                    "max(n_private) n_private",
                    "min(anchor) anchor",
                ),
            )
        ),
        "node",
    )
    may_link = f"(n_shingles - n_private) * {exact_threshold.denominator} >= n_shingles * {exact_threshold.numerator}"
    groups = _build_groups(texts, sets.where(may_link), width, group_shingles)
    links = materialize(
        _verify_candidates(
            groups, _find_group_candidates(groups, exact_threshold), exact_threshold
        )
    )

    linked = label_components(sets, links).join(
        links.groupBy("node").agg(F.sum("n_links").alias("n_links")), "node"
    )
    set_labels = join_lookup(sets, materialize(linked), ["node"]).selectExpr(
        "fingerprint",
        "coalesce(class_first, first) AS first",
        "copies - 1 + coalesce(n_links, 0) AS n_links",
    )
    labelled_docs = join_lookup(
        shingle_stats, materialize(set_labels.where("n_links > 0")), ["fingerprint"]
    )
    return labelled_docs.withColumn(
        "copy", F.explode(F.sequence(F.lit(1), "n_rows"))
    ).selectExpr(
        "doc_id",
        "n_shingles",
        "if(NOT first.no_id, first.owner, doc_id) AS component_id",
        "coalesce(n_links, 0) AS n_links",
        "first IS NULL OR (self = first AND copy = 1) AS kept",
        *_ROW_KEY,
    )


def _build_groups(
    texts: DataFrame, sets: DataFrame, width: int, group_shingles: int
) -> DataFrame:
    """Build one row per group. Assign sets using only their metadata, then join in one document's text per set."""
    weight = F.greatest("n_shingles", F.lit(group_shingles // _SETS_PER_GROUP))
    assignments = add_prefix_sums(
        sets, [], ["anchor", "n_shingles", "node"], weight, "filled"
    ).selectExpr("first.owner", "first.text_hash", "node", "copies", "filled")
    members = join_lookup(
        texts, materialize(assignments), _ROW_KEY, BROADCAST_KEYS
    ).where("node IS NOT NULL")

    def build_group(key: tuple[pa.Scalar, ...], batches: Batches) -> Batches:
        rows_by_offset = {
            row["filled"]: row for batch in batches for row in batch.to_pylist()
        }
        table = pa.RecordBatch.from_pylist(
            [rows_by_offset[offset] for offset in sorted(rows_by_offset)]
        )
        group = Group.of_sets(
            table["node"].to_numpy(),
            table["copies"].to_numpy(),
            shingle_sets(table["text"], width),
        )
        yield group.as_row(key[0].as_py())

    grouped = members.selectExpr(
        f"filled div {group_shingles} AS group", "filled", "node", "copies", "text"
    )
    return materialize(
        grouped.groupBy("group").applyInArrow(
            build_group, f"group bigint, {GROUP_SCHEMA}"
        ),
        **LARGE_ROW_OPTIONS,
    )


def _token_group_matrix(groups: DataFrame) -> DataFrame:
    """Return (``group``, ``token``) entries for tokens in multiple groups. Even a frequent token has at most one per group."""
    entries = groups.select("group", F.explode("tokens").alias("token")).selectExpr(
        "*",
        "count(*) OVER (PARTITION BY token) AS n_groups",
        "max(group) OVER (PARTITION BY token) AS last_group",
    )
    return materialize(entries.where("n_groups > 1"))


def _find_group_candidates(groups: DataFrame, threshold: Fraction) -> DataFrame:
    """For each ``group``, return batches of earlier groups' members whose overlap bound with it reaches the threshold."""
    matrix = _token_group_matrix(groups)

    def select_probes(batches: Batches) -> Batches:
        for row in iter_rows(batches):
            group, (tokens, n_groups) = Group.of_row(row), row["cells"].values.flatten()
            group_counts = np.zeros(len(group.tokens), np.int64)
            group_counts[group.places_of(tokens)] = n_groups.to_numpy()
            if len((query_sets := group.qualifying(group_counts > 0, threshold)).nodes):
                probes = query_sets.probes(
                    group_counts[group.places_of(query_sets.tokens)], threshold
                )
                yield query_sets.as_row(row["group"].as_py(), probes=probes)

    def filter_by_overlap_bound(head: pa.StructScalar, row: pa.StructScalar) -> Batches:
        query_sets = Group.of_row(head)
        # A token that was not probed may still be in the other group.
        may_overlap = np.ones(len(query_sets.tokens), bool)
        may_overlap[query_sets.places_of(head["probes"].values)] = False
        may_overlap[query_sets.places_of(row["hits"].values)] = True
        if len((candidates := query_sets.qualifying(may_overlap, threshold)).nodes):
            yield candidates.as_row(row["host"].as_py())

    shared_tokens = (
        matrix.where("group < last_group")
        .groupBy("group")
        .agg(F.expr("collect_list((token, n_groups)) AS cells"))
    )
    schema = f"group bigint, {GROUP_SCHEMA}"
    query_groups = groups.join(shared_tokens, "group").mapInArrow(
        select_probes, f"{schema}, probes array<bigint>"
    )
    query_groups = materialize(query_groups, **LARGE_ROW_OPTIONS)
    hits = (
        query_groups.select("group", F.explode("probes").alias("token"))
        .join(matrix.selectExpr("token", "group AS host"), "token")
        .where("host > group")
        .groupBy("group", "host")
        .agg(F.collect_list("token").alias("hits"))
    )
    return _compare_with_groups(query_groups, hits, filter_by_overlap_bound, schema)


def _verify_candidates(
    groups: DataFrame, candidates: DataFrame, threshold: Fraction
) -> DataFrame:
    """Compare sets exactly, returning each linked ``node``, its local ``root`` and its linked document count ``n_links``."""
    schema = "node bigint, root bigint, n_links bigint"

    def build_link_batch(
        nodes: np.ndarray, src: np.ndarray, dst: np.ndarray, n_links: np.ndarray
    ) -> pa.RecordBatch:
        links = pa.record_batch(
            {
                "node": nodes,
                "root": find_component_roots(nodes, src, dst),
                "n_links": n_links,
            }
        )
        return links.filter(n_links > 0)

    def verify_within_groups(batches: Batches) -> Batches:
        for group in map(Group.of_row, iter_rows(batches)):
            is_similar = group.similar(group, threshold)
            yield build_link_batch(
                group.nodes, *is_similar.nonzero(), is_similar @ group.copies
            )

    def verify_across_groups(head: pa.StructScalar, row: pa.StructScalar) -> Batches:
        group = Group.of_row(head)
        candidate_sets = Group.of_row(row)
        is_similar = group.similar(candidate_sets, threshold)
        (src, dst), nodes = is_similar.nonzero(), np.concatenate(
            [group.nodes, candidate_sets.nodes]
        )
        n_links = np.concatenate(
            [is_similar @ candidate_sets.copies, group.copies @ is_similar]
        )
        yield build_link_batch(nodes, src, dst + len(group.nodes), n_links)

    return groups.mapInArrow(verify_within_groups, schema).union(
        _compare_with_groups(groups, candidates, verify_across_groups, schema)
    )


def _compare_with_groups(
    groups: DataFrame, rows: DataFrame, compare_fn: RowPairFunction, schema: str
) -> DataFrame:
    return cogroup_with_head_rows(
        groups,
        materialize_with_row_ids(rows, **LARGE_ROW_OPTIONS),
        "group",
        F.lit(1 / _COMPARISONS_PER_TASK),
        compare_fn,
        schema,
    )
