from collections import Counter

import duckdb
import pytest

import corpus_pipeline
from shelfrank.core.scratch import materialize
from shelfrank.llm import definitions, queries
from shelfrank.llm.__main__ import main
from tests.llm.corpus import (
    CONFLICTING_COLUMN_NAMES,
    EDGE_CASE_DOCUMENTS,
    to_multiset,
    generate_text,
    write_tables,
)


@pytest.mark.parametrize(
    ("query", "table", "statement"),
    [
        (queries.url_verdicts, "pages", definitions.URL_VERDICTS_SQL),
        (queries.exact_copies, "documents", definitions.EXACT_DUPLICATES_SQL),
    ],
    ids=["url_verdicts", "exact_copies"],
)
def test_query_matches_sql_definition(spark, datasets, query, table, statement):
    with duckdb.connect() as connection:
        connection.read_parquet(f"{datasets['small']}/{table}.parquet").create_view(
            table
        )
        assert to_multiset(query(spark, datasets["small"])) == Counter(
            connection.sql(statement).fetchall()
        )


@pytest.mark.parametrize("query", [*queries.QUERIES, corpus_pipeline.run])
def test_empty_tables_return_no_rows(spark, tmp_path, query):
    assert query(spark, write_tables(tmp_path)).collect() == []


@pytest.mark.parametrize("query", queries.QUERIES)
def test_row_count_is_preserved_with_null_rows_and_conflicting_columns(
    spark, tmp_path, query
):
    null_tables = dict.fromkeys(
        ("documents", "labels", "pages", "embeddings"), [(), ()]
    )
    assert (
        len(
            query(
                spark,
                write_tables(
                    tmp_path, [*CONFLICTING_COLUMN_NAMES, "held_out"], **null_tables
                ),
            ).collect()
        )
        == 2
    )


def test_cli_writes_query_result(spark, tmp_path):
    main(
        [
            "exact_copies",
            write_tables(tmp_path, documents=[(1, "a"), (2, "a")]),
            str(tmp_path / "out"),
        ]
    )
    assert to_multiset(
        spark.read.parquet(str(tmp_path / "out")), "doc_id", "keep_id"
    ) == Counter([(1, 2), (2, 2)])


def test_each_pipeline_stage_outputs_expected_documents(spark, tmp_path):
    # "zorkish" is a synthetic toxic term.
    texts = {
        n: generate_text(n, 80) + " zorkish" * (n % 10 == 0) for n in range(100, 400)
    }
    labels = [(n, int(n % 10 == 0)) for n in range(100, 300)]
    texts |= {401: texts[101], 402: texts[102].upper().replace("É", "é") + " more"}
    rows = [
        (n, text, "abcc"[n % 4]) for n, text in texts.items()
    ] + EDGE_CASE_DOCUMENTS[:3]
    data_dir = write_tables(
        tmp_path, CONFLICTING_COLUMN_NAMES, documents=rows, labels=labels
    )

    docs_df = queries.read_corpus_table(spark, data_dir, "documents")
    columns = docs_df.columns
    stage_ids = [to_multiset(docs_df, "doc_id")]
    for _, stage in corpus_pipeline.STAGES[:-1]:
        docs_df = materialize(stage(spark, docs_df, data_dir))
        assert docs_df.columns == columns
        stage_ids.append(to_multiset(docs_df, "doc_id"))
    dropped_ids = [
        {doc_id for (doc_id,) in before - after}
        for before, after in zip(stage_ids, stage_ids[1:4])
    ]
    assert dropped_ids == [set(range(100, 400, 10)), {1, 101}, {402}]
    assert set(stage_ids[4]) <= set(stage_ids[3]) and stage_ids[
        4
    ].total() == pytest.approx(1.5 * stage_ids[3].total(), rel=0.02)
    assert (
        to_multiset(corpus_pipeline.run(spark, data_dir).where("piece = 0"), "doc_id")
        == stage_ids[4]
    )
