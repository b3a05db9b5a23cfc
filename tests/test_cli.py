"""Test the CLI using the shared test SparkSession."""

import pytest

from shelfrank.cli import main
from shelfrank.plans import named_queries
from shelfrank.sources.store import Table
from tests.support import collect_sorted_rows


def test_list_prints_every_query_with_description(capsys):
    main(["list"])
    descriptions = dict(
        line.split(maxsplit=1) for line in capsys.readouterr().out.splitlines()
    )
    assert list(descriptions) == list(named_queries())


def test_rejects_unsupported_query_option(spark, datasets):
    with pytest.raises(SystemExit, match="does not take: seed"):
        main(["query", "null_profile", datasets["tiny"], "--seed", "1"])


def test_runs_only_selected_stages(spark, datasets, tmp_path):
    main(["stages", datasets["tiny"], str(tmp_path), "--until", "clean_reviews"])
    main(["stages", datasets["tiny"], str(tmp_path), "--only", "resolve_sentiment"])
    assert sorted(entry.name for entry in tmp_path.iterdir()) == [
        "clean_reviews",
        "resolve_sentiment",
    ]


@pytest.mark.parametrize(
    ("command", "table"), [("prepare", "prepared_reviews"), ("watch", "raw_records")]
)
def test_directory_ingestion_is_idempotent(spark, tmp_path, command, table):
    (tmp_path / "a.csv").write_text(
        "name,reviews.title,reviews.text,reviews.rating\nLamp,Title,Text,4\n"
    )
    for _ in range(2):
        main([command, str(tmp_path), f"{tmp_path}/out"])
    assert collect_sorted_rows(
        Table(spark, f"{tmp_path}/out/{table}").read(), "product_name"
    ) == [("Lamp",)]
