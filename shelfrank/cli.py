"""Command-line interface. See ``python -m shelfrank --help``."""

import argparse
import importlib
import inspect
import logging
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from shelfrank.functions.fields import DEFAULT_SEED
from shelfrank.functions.text import SENTIMENT_TEXT_LIMIT
from shelfrank.jobs.ingest import prepare_delivery
from shelfrank.jobs.reports import Models, run_report_pipeline
from shelfrank.jobs.stages import STAGE_INPUTS
from shelfrank.operators.annotations import SENTIMENT_BATCH_SIZE
from shelfrank.operators.inference import Model
from shelfrank.plans import named_queries
from shelfrank.plans.inputs import Inputs
from shelfrank.session import build_session
from shelfrank.sources.deliveries import Delivery
from shelfrank.sources.text_files import small_file_settings
from shelfrank.streaming.files import start_file_loader

# Options of the query command that are forwarded to the queries that accept them.
_QUERY_OPTIONS = (
    "output_dir",
    "model",
    "topic_model",
    "vector_model",
    "batch_size",
    "text_limit",
    "seed",
)


def main(argv: Sequence[str] | None = None) -> None:
    """Run a command and show the first rows of its result."""
    options = _build_parser().parse_args(argv)
    if options.command == "list":
        for name, query in named_queries().items():
            print(f"{name:32}{inspect.getdoc(query).splitlines()[0]}")
        return
    logging.basicConfig(format="%(asctime)s %(message)s")
    logging.getLogger("shelfrank").setLevel(logging.INFO)
    result = options.run(build_session(options.master), options)
    if result is not None:
        result.show(options.rows, truncate=60)


def _run_query(spark: SparkSession, options: argparse.Namespace) -> DataFrame:
    query = named_queries()[options.name]
    query_kwargs = {
        name: value
        for name in _QUERY_OPTIONS
        if (value := getattr(options, name)) is not None
    }
    if unsupported := query_kwargs.keys() - inspect.signature(query).parameters.keys():
        raise SystemExit(
            f"{options.name} does not take: {', '.join(sorted(unsupported))}"
        )
    result = query(spark, options.data_dir, **query_kwargs)
    if options.save:
        result.write.parquet(options.save)
        return spark.read.parquet(options.save)
    return result


def _run_prepare(spark: SparkSession, options: argparse.Namespace) -> DataFrame:
    return prepare_delivery(
        spark, Delivery(options.folder), options.output_dir, options.seed
    )


def _run_report(spark: SparkSession, options: argparse.Namespace) -> DataFrame:
    models = Models(
        options.sentiment_model,
        options.topic_model,
        options.vector_model,
        options.summary_model,
    )
    return run_report_pipeline(
        spark, Delivery(options.folder), options.output_dir, models
    )


def _run_stages(spark: SparkSession, options: argparse.Namespace) -> DataFrame:
    runner = Inputs(spark, options.data_dir).stage_run(options.output_dir)
    if options.only:
        runner.run_stage(options.only)
        return runner.read(options.only)
    return runner.summary(runner.run(options.until))


def _run_watch(spark: SparkSession, options: argparse.Namespace) -> None:
    with small_file_settings(spark):
        start_file_loader(
            spark, options.folder, options.output_dir, options.interval
        ).awaitTermination()


def _load_model(location: str) -> Model:
    module_name, _, attr_name = location.partition(":")
    try:
        model = getattr(importlib.import_module(module_name), attr_name)
    except (ImportError, AttributeError) as exc:
        raise argparse.ArgumentTypeError(str(exc)) from exc
    if not isinstance(model, Model):
        raise argparse.ArgumentTypeError(
            f"{location} is not a shelfrank.operators.inference.Model"
        )
    return model


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        prog="shelfrank", description="Product review analytics on Apache Spark."
    )
    parser.add_argument(
        "--master",
        help="the Spark master; by default that of spark-submit, or all local cores",
    )
    parser.add_argument(
        "--rows", type=int, default=20, help="how many rows of the result to show"
    )
    subparsers = parser.add_subparsers(dest="command", required=True)
    subparsers.add_parser("list", help="list the named queries")

    def add_model_arguments(subparser: argparse.ArgumentParser, *flags: str) -> None:
        for flag in flags:
            subparser.add_argument(
                flag,
                type=_load_model,
                metavar="MODULE:NAME",
                help="a Model in place of the built-in one",
            )

    query = subparsers.add_parser(
        "query", help="run a named query over a folder of input tables"
    )
    query.add_argument("name", choices=named_queries(), metavar="name")
    query.add_argument("data_dir")
    query.add_argument("--save", help="write the result as Parquet to this new folder")
    query.add_argument(
        "--output-dir", help="where a job keeps the tables that it saves"
    )
    query.add_argument(
        "--batch-size",
        type=int,
        help=f"texts per sentiment call (default {SENTIMENT_BATCH_SIZE})",
    )
    query.add_argument(
        "--text-limit",
        type=int,
        help=f"characters per text (default {SENTIMENT_TEXT_LIMIT})",
    )
    query.add_argument(
        "--seed", type=int, help=f"for shuffling and sampling (default {DEFAULT_SEED})"
    )
    add_model_arguments(query, "--model", "--topic-model", "--vector-model")
    query.set_defaults(run=_run_query)

    stages = subparsers.add_parser(
        "stages", help="run or resume all stages from saved model replies"
    )
    stages.add_argument("data_dir")
    stages.add_argument("output_dir")
    stage_selection = stages.add_mutually_exclusive_group()
    stage_selection.add_argument(
        "--until", choices=STAGE_INPUTS, help="stop after this stage"
    )
    stage_selection.add_argument(
        "--only",
        choices=STAGE_INPUTS,
        help="redo this stage from the saved earlier ones",
    )
    stages.set_defaults(run=_run_stages)

    prepare = subparsers.add_parser(
        "prepare", help="load, clean, shuffle and number a folder of CSV files"
    )
    prepare.add_argument("--seed", type=int, default=DEFAULT_SEED)
    report = subparsers.add_parser(
        "report", help="go from a folder of CSV files to both JSON reports"
    )
    add_model_arguments(
        report,
        "--sentiment-model",
        "--topic-model",
        "--vector-model",
        "--summary-model",
    )
    watch = subparsers.add_parser(
        "watch", help="load each new CSV file of a folder exactly once"
    )
    watch.add_argument(
        "--interval", help='keep watching, for example every "5 minutes"'
    )
    for subparser, handler in (
        (prepare, _run_prepare),
        (report, _run_report),
        (watch, _run_watch),
    ):
        subparser.add_argument("folder")
        subparser.add_argument("output_dir")
        subparser.set_defaults(run=handler)
    return parser
