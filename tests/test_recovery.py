"""Tests for job recovery and idempotency across crashes, restarts and replayed loads."""

import os
from collections.abc import Iterator
from contextlib import contextmanager
from types import SimpleNamespace

import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException

from shelfrank.core.folders import Folder
from shelfrank.core.scratch import materialize, scratch_path, scratch_scope
from shelfrank.jobs import ingest
from shelfrank.jobs.incremental import (
    PRODUCT_TOTALS,
    LabelStore,
    ReviewStore,
    RunningTotals,
    diff_product_totals,
)
from shelfrank.jobs.stages import STAGE_INPUTS
from shelfrank.operators.categories import CategoryList
from shelfrank.operators.cleaning import first_copies
from shelfrank.operators.ranking import RankingRules
from shelfrank.plans import sql
from shelfrank.plans.inputs import Inputs
from shelfrank.sources.store import MAX_PARTS, KeyedTable, Table
from shelfrank.sources.tables import SCHEMAS
from shelfrank.streaming import annotations, files, reviews
from tests import awkward
from tests.support import (
    BASE_TIME,
    make_arrow_table,
    assert_same_rows,
    timestamp_at,
    make_input_df,
    make_reply,
    review,
    collect_sorted_rows,
    run_sql,
)


@contextmanager
def stopped_before_commit(table_name: str) -> Iterator[None]:
    """Inject a failure between the table's data write and its commit marker, and expect the block to raise."""
    original_touch = Folder.touch

    def fail_for_table(folder: Folder, name: str) -> None:
        if folder.uri.endswith(f"/{table_name}/_commits"):
            raise InterruptedError("stopped by the test")
        original_touch(folder, name)

    with pytest.MonkeyPatch.context() as patch:
        patch.setattr(Folder, "touch", fail_for_table)
        with pytest.raises(
            (InterruptedError, StreamingQueryException), match="stopped by the test"
        ):
            yield


@pytest.fixture
def arrive(spark, tmp_path):
    """Return a function that appends rows to an input table's source directory and reads it as a stream."""

    def append_and_read_stream(table_name: str, *rows: dict):
        if rows:
            make_input_df(spark, table_name, rows).coalesce(1).write.mode(
                "append"
            ).parquet(f"{tmp_path}/in/{table_name}")
        return spark.readStream.schema(SCHEMAS[table_name]).parquet(
            f"{tmp_path}/in/{table_name}"
        )

    return append_and_read_stream


def test_replace_is_atomic_and_preserves_existing_files(spark, tmp_path):
    (tmp_path / "ids" / "_commits").mkdir(parents=True)
    (unrelated_file := tmp_path / "ids" / "_commits" / "notes-for-the-team").touch()
    table = Table(spark, f"{tmp_path}/ids")
    with pytest.raises(FileNotFoundError):
        table.read()
    first_df = table.replace(spark.range(1))
    with stopped_before_commit("ids"):
        table.replace(spark.range(2))
    assert table.read().count() == 1
    second_df = table.replace(
        spark.range(3).selectExpr("id", "string(id % 2) AS part"), partition_by=["part"]
    )
    assert (
        first_df.count(),
        second_df.where("part = '0'").count(),
        len(table.superseded_paths()),
    ) == (1, 2, 1)
    assert unrelated_file.exists() and not table.has_load("")


def test_upserts_are_compacted_and_remain_idempotent(spark, tmp_path):
    table = KeyedTable(spark, str(tmp_path), ["id"], max_changes=2)
    for load_no in (0, 1, 2, 1, 3, 4, 0):
        table.upsert(
            spark.range(load_no, load_no + 2).selectExpr("id", f"{load_no} AS load"),
            f"load-{load_no}",
        )
    assert collect_sorted_rows(table.read()) == [
        (0, 0),
        (1, 1),
        (2, 2),
        (3, 3),
        (4, 4),
        (5, 4),
    ]
    assert len(table.current_paths()) == 2
    with pytest.raises(ValueError, match="load id"):
        table.upsert(table.read(), "../elsewhere")


def test_small_upserts_keep_part_count_bounded_without_rewriting_base(spark, tmp_path):
    table = KeyedTable(spark, str(tmp_path), ["id"])
    table.upsert(spark.range(100_000).selectExpr("id", "xxhash64(id) AS value"))
    (base_path,) = table.current_paths()
    for batch_no in range(40):
        table.upsert(
            spark.range(batch_no, batch_no + 2, numPartitions=1).selectExpr(
                "id", f"{batch_no}L AS value"
            ),
            f"wave-{batch_no}",
        )
        assert (
            len(table.current_paths()) <= MAX_PARTS + 1
            and table.current_paths()[0] == base_path
        )
    assert collect_sorted_rows(table.read().where("id <= 40")) == [
        (i, min(i, 39)) for i in range(41)
    ]
    assert table.read().count() == 100_000 and table.has_load("wave-0")


def test_compaction_preserves_appended_rows(spark, tmp_path):
    table = Table(spark, str(tmp_path))
    for batch_no in range(7):
        table.append(
            spark.range(batch_no, batch_no + 2, numPartitions=1), f"wave-{batch_no}"
        )
        table.compact(max_parts=2, order=["id"])
    assert len(table.current_paths()) <= 3 and table.read().count() == 14
    assert collect_sorted_rows(table.read_load("wave-1")) == [(1,), (2,)]


def test_scratch_path_requires_checkpoint_dir_on_cluster():
    context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        scratch_path(SimpleNamespace(sparkContext=context, conf={}), "table")


def test_scratch_scope_removes_only_its_own_tables(spark):
    unscoped_df = materialize(spark.range(2))
    with scratch_scope(spark):
        (scoped_file,) = materialize(spark.range(1, numPartitions=1)).inputFiles()
    assert Folder(spark, scoped_file).names() == [] and unscoped_df.count() == 2


def test_stages_resume_after_failure_and_rerun_when_inputs_change(spark, tmp_path):
    input_dir = awkward.write_input_tables(tmp_path, awkward.generate_tables())
    stage_run = Inputs(spark, input_dir).stage_run(f"{tmp_path}/out")
    with stopped_before_commit("worst_products"):
        stage_run.run()
    assert list(stage_run.run().values()) == [True, True, True, True, False, False]
    for stage in STAGE_INPUTS:
        assert_same_rows(
            stage_run.read(stage).toArrow(),
            run_sql(sql.load_definition(stage), input_dir),
        )
    pq.write_table(
        make_arrow_table("summary_drafts", []), tmp_path / "summary_drafts.parquet"
    )
    stage_run = Inputs(spark, input_dir).stage_run(f"{tmp_path}/out")
    assert [stage for stage in STAGE_INPUTS if not stage_run.is_finished(stage)] == [
        "export_product_report"
    ]
    stage_run.run_stage("resolve_sentiment")
    assert list(stage_run.run(until="product_scorecard").values()) == [
        True,
        True,
        True,
        False,
    ]
    assert not stage_run.is_finished("product_leaderboard")


def test_review_merge_is_idempotent(spark, tmp_path):
    def make_batch(origin: str, *rows: dict):
        df = make_input_df(spark, "raw_reviews", rows)
        return df.selectExpr(
            "*", f"'{origin}' AS origin", "src_pos AS origin_id", "0L AS record_no"
        )

    store = ReviewStore(spark, f"{tmp_path}/reviews")
    store.merge(
        make_batch(
            "stored",
            review(5, review_text="Kept"),
            review(6, review_text="Dropped", rating=None),
        )
    )
    incoming_df = make_batch(
        "delivered",
        review(1, review_text="Kept"),
        review(2, review_text="Dropped"),
        review(3),
    )
    with stopped_before_commit("reviews"):
        store.merge(incoming_df)
    assert collect_sorted_rows(store.read(), "origin", "origin_id") == [("stored", 5)]
    for _ in range(2):
        store.merge(incoming_df)
        assert collect_sorted_rows(store.read(), "origin", "origin_id") == [
            ("delivered", 3),
            ("stored", 5),
        ]


def test_only_newer_valid_replies_update_labels(spark, tmp_path):
    store = LabelStore(spark, str(tmp_path))
    first_batch = [
        make_reply(1, 1, "positive", hours=5),
        make_reply(2, 2, "positive"),
        make_reply(3, 3, "positive"),
    ]
    second_batch = [
        make_reply(4, 1, "negative", hours=4),
        make_reply(5, 2, "negative"),
        make_reply(6, 3, "negative", hours=9, score=None),
    ]
    for load_no, batch in enumerate([first_batch, second_batch, first_batch]):
        store.apply(make_input_df(spark, "sentiment_replies", batch), f"load-{load_no}")
    assert collect_sorted_rows(store.read(), "src_pos", "reply_id") == [
        (1, 1),
        (2, 5),
        (3, 3),
    ]


@pytest.mark.parametrize("table", ["totals", "ledger"])
def test_totals_retract_superseded_duplicates_exactly_once(spark, tmp_path, table):
    def make_batch(*rows: tuple):
        records = [
            review(src_pos, product_id=product_id, review_text="Same", rating=rating)
            for src_pos, product_id, rating in rows
        ]
        return first_copies(make_input_df(spark, "raw_reviews", records))

    totals = RunningTotals(spark, str(tmp_path), ["product_id"], PRODUCT_TOTALS)
    totals.apply(make_batch((10, "a", "5"), (11, "b", "5"), (12, "c", "5")), "old")
    previous_totals_df = totals.read()
    incoming_df = make_batch(
        (1, "a", None), (2, "b", "1"), (30, "c", "1"), (31, "d", "2")
    )
    with stopped_before_commit(table):
        totals.apply(incoming_df, "new")
    for load_id in ("new", "new", "same-rows"):
        totals.apply(incoming_df, load_id)
    assert collect_sorted_rows(
        diff_product_totals(previous_totals_df, totals.read()),
        "product_id",
        "n_reviews",
        "sum_rating",
        "change_type",
    ) == [
        ("a", 0, 0, "deleted"),
        ("b", 1, 1, "updated"),
        ("c", 1, 5, "unchanged"),
        ("d", 1, 2, "inserted"),
    ]


def test_file_loader_recovers_from_failure_between_table_commits(spark, tmp_path):
    def run_file_loader() -> None:
        files.start_file_loader(
            spark, str(input_dir), str(tmp_path), whole_file_bytes=20
        ).awaitTermination()

    (input_dir := tmp_path / "in").mkdir()
    (input_dir / "small.csv").write_text("id\na\ntoo,long\n")
    (input_dir / "large one.csv").write_text('name,id\n"two\nlines",b\nLamp,c\n')
    with stopped_before_commit("raw_records"):
        run_file_loader()
    (input_dir / "late.csv").write_text("id\nd\n")
    os.utime(input_dir / "late.csv", (BASE_TIME.timestamp(), BASE_TIME.timestamp()))
    run_file_loader()
    run_file_loader()
    assert collect_sorted_rows(
        ingest.get_raw_table(spark, str(tmp_path)).read(), "product_id"
    ) == [("a",), ("b",), ("c",), ("d",)]
    assert collect_sorted_rows(
        ingest.get_quarantine_table(spark, str(tmp_path)).read(), "rejected_text"
    ) == [("too,long",)]


def test_late_arriving_first_occurrence_replaces_or_removes_streamed_review(
    spark, tmp_path, arrive
):
    def run_cleaning(*rows: dict) -> list[tuple]:
        reviews.start_cleaning(
            arrive("raw_reviews", *rows), str(tmp_path)
        ).awaitTermination()
        return collect_sorted_rows(
            reviews.read_clean_reviews(spark, str(tmp_path)),
            "src_pos",
            "rating",
            "n_copies",
        )

    assert run_cleaning(review(8, review_text="A"), review(9, review_text="B")) == [
        (8, 5, 1),
        (9, 5, 1),
    ]
    with stopped_before_commit("first_copies"):
        run_cleaning(
            review(1, review_text="A", rating="2"),
            review(2, review_text="B", product_name=None),
        )
    assert run_cleaning(review(20, review_text="A"), review(21, review_text="B")) == [
        (1, 2, 3)
    ]


def test_micro_batch_does_not_read_stored_text(spark, tmp_path, arrive):
    reviews.start_cleaning(
        arrive("raw_reviews", review(8, review_text="A")), str(tmp_path)
    ).awaitTermination()
    # Temporarily corrupt the stored texts so that the next micro-batch fails if it reads them.
    original_contents = {
        path: path.read_bytes() for path in tmp_path.glob("review_texts/*/part-*")
    }
    for path in original_contents:
        path.write_bytes(b"damaged")
    reviews.start_cleaning(
        arrive("raw_reviews", review(9, review_text="A")), str(tmp_path)
    ).awaitTermination()
    for path, content in original_contents.items():
        path.write_bytes(content)
    assert original_contents and collect_sorted_rows(
        reviews.read_clean_reviews(spark, str(tmp_path)), "src_pos", "n_copies"
    ) == [(8, 2)]


def test_streaming_leaderboard_reassigns_product_to_majority_category(
    spark, tmp_path, arrive
):
    labels_df = spark.range(9).selectExpr(
        "id AS src_pos", "'positive' AS sentiment", "if(id < 2, 'A', 'B') AS category"
    )

    def run_leaderboard(*positions: int) -> list[tuple]:
        stream = arrive("raw_reviews", *map(review, positions))
        rules = RankingRules(min_reviews=2)
        reviews.start_leaderboard(
            stream, labels_df, labels_df, str(tmp_path), rules
        ).awaitTermination()
        return collect_sorted_rows(
            reviews.read_best_and_worst(spark, str(tmp_path)), "category", "n_reviews"
        )

    assert run_leaderboard(0, 1, 2) == [("A", 3)]
    with stopped_before_commit("picks"):
        run_leaderboard(3, 4, 100)
    assert run_leaderboard() == [("B", 6)]


def test_streamed_vectors_are_counted_exactly_once(spark, tmp_path, arrive):
    categories_df = spark.createDataFrame(
        [(1, "y", [0.0, 1.0]), (2, "x", [1.0, 0.0])],
        ["entry_id", "category", "embedding"],
    )

    def run_categorization(*vectors: tuple) -> None:
        stream = arrive(
            "review_vectors",
            *({"src_pos": src_pos, "embedding": vector} for src_pos, vector in vectors),
        )
        annotations.start_categorizing(
            stream, CategoryList.collect(categories_df, 2), str(tmp_path)
        ).awaitTermination()

    run_categorization((1, [3, 1]), (2, [1, 1]))
    with stopped_before_commit("category_totals"):
        run_categorization((3, [0, 0]), (4, [1]))
    run_categorization()
    totals_df = annotations.read_category_totals(spark, str(tmp_path))
    assert collect_sorted_rows(totals_df, "category", "n_reviews") == [
        ("x", 1),
        ("y", 2),
    ]
    assert collect_sorted_rows(
        Table(spark, f"{tmp_path}/review_categories").read(), "src_pos"
    ) == [(1,), (2,), (3,)]
    assert collect_sorted_rows(
        Table(spark, f"{tmp_path}/unusable_vectors").read(), "src_pos"
    ) == [(4,)]


def test_reviews_and_replies_are_joined_in_either_arrival_order(
    spark, tmp_path, arrive
):
    def run_reply_pairing(raw_reviews: list[dict], replies: list[dict]) -> list[tuple]:
        streams = arrive("raw_reviews", *raw_reviews), arrive(
            "sentiment_replies", *replies
        )
        annotations.start_reply_pairing(*streams, str(tmp_path)).awaitTermination()
        return collect_sorted_rows(
            annotations.read_reply_pairs(spark, str(tmp_path)),
            "reply_id",
            "delay_seconds",
        )

    early_reply = make_reply(1, 2, "positive", hours=24)
    late_reply = make_reply(2, 1, "negative")
    assert run_reply_pairing([review(1)], [early_reply]) == []
    with stopped_before_commit("reply_pairs"):
        run_reply_pairing(
            [review(2)],
            [late_reply, late_reply, make_reply(3, 1, "neutral", hours=24.001)],
        )
    assert run_reply_pairing([], [early_reply, late_reply]) == [(1, 86_400), (2, 0)]


def test_replayed_micro_batch_does_not_double_count_calls(spark, tmp_path, arrive):
    def run_usage_tracking(*calls: tuple) -> list[tuple]:
        rows = [
            {
                "call_id": call_id,
                "call_stage": "topics",
                "called_at": timestamp_at(hours),
            }
            for call_id, hours in calls
        ]
        annotations.start_usage_tracking(
            arrive("model_calls", *rows), str(tmp_path)
        ).awaitTermination()
        return collect_sorted_rows(
            annotations.read_hourly_usage(spark, str(tmp_path)).selectExpr(
                "hour(hour_start)", "n_calls"
            )
        )

    def fail_after_upsert(table: KeyedTable, *args) -> None:
        table.append(*args)
        raise InterruptedError

    assert run_usage_tracking((1, 0.5), (2, 9)) == [(0, 1), (9, 1)]
    with pytest.MonkeyPatch.context() as patch, pytest.raises(StreamingQueryException):
        patch.setattr(KeyedTable, "upsert", fail_after_upsert)
        run_usage_tracking((3, 0.7))
    assert run_usage_tracking((1, 0.5), (3, 0.7), (4, 0)) == [(0, 3), (9, 1)]
    assert any(
        tmp_path.glob("_checkpoint/state/**/*.changelog")
    ), "the state is not kept in RocksDB"
