"""Ingest delivered files into the raw, quarantine and prepared review tables."""

import fnmatch
from itertools import repeat

from pyspark.sql import DataFrame, SparkSession

from shelfrank.core.folders import Folder
from shelfrank.core.frames import create_small_df
from shelfrank.core.joins import join_lookup
from shelfrank.core.scratch import cached
from shelfrank.functions.fields import DEFAULT_SEED
from shelfrank.operators.cleaning import prepare_reviews
from shelfrank.sources.csv_files import find_csv_files, read_csv_folder
from shelfrank.sources.deliveries import Delivery
from shelfrank.sources.json_files import find_json_files, read_json_reviews
from shelfrank.sources.store import Table
from shelfrank.sources.text_files import small_file_settings

RECORD_ORDER = ("file_id", "record_no")
HIDDEN_FILE_REASON = "a name that starts with _ or . marks an unfinished upload"

_REJECT_COLUMNS = ("reject_reason", "rejected_text")


def ingest_csv(spark: SparkSession, delivery: Delivery, output_dir: str) -> DataFrame:
    """Load the delivery's CSV files into ``raw_records`` and ``quarantine``; return ``raw_records``."""
    with small_file_settings(spark):
        manifest = (
            delivery.manifest or find_csv_files(spark, delivery.folder).manifest()
        )
        records = _with_file_id(read_csv_folder(spark, delivery.folder), manifest)
        if hidden := fnmatch.filter(
            Folder(spark, delivery.folder).names(), "[_.]*.csv"
        ):
            skipped = create_small_df(
                spark,
                zip(hidden, repeat(HIDDEN_FILE_REASON)),
                "file_name string, reject_reason string",
            )
            records = records.unionByName(skipped, allowMissingColumns=True)
        return save_records(records, output_dir)


def ingest_json(spark: SparkSession, delivery: Delivery, output_dir: str) -> DataFrame:
    """Recursively load the delivery's JSON arrays into ``raw_records`` and ``quarantine``; return ``raw_records``."""
    with small_file_settings(spark):
        manifest = (
            delivery.manifest or find_json_files(spark, delivery.folder).manifest()
        )
        return save_records(
            _with_file_id(read_json_reviews(spark, delivery.folder), manifest),
            output_dir,
        )


def prepare_delivery(
    spark: SparkSession, delivery: Delivery, output_dir: str, seed: int = DEFAULT_SEED
) -> DataFrame:
    """Ingest the CSV files and write the cleaned, randomly ordered and numbered rows to ``prepared_reviews``."""
    prepared = prepare_reviews(
        ingest_csv(spark, delivery, output_dir), RECORD_ORDER, seed
    )
    return Table(spark, f"{output_dir}/prepared_reviews").replace(prepared)


def save_records(
    records: DataFrame, output_dir: str, load_id: str | None = None
) -> DataFrame:
    """Write rejected records to ``quarantine`` and accepted records to ``raw_records``; return ``raw_records``.

    Appends idempotently if ``load_id`` is given; otherwise overwrites both tables.
    """
    raw = get_raw_table(records.sparkSession, output_dir)
    quarantine = get_quarantine_table(records.sparkSession, output_dir)
    quarantine_cols = [
        name
        for name in records.columns
        if name in ("file_name", *RECORD_ORDER, *_REJECT_COLUMNS)
    ]
    write = Table.replace if load_id is None else Table.append
    with cached(records):
        write(
            quarantine,
            records.where("reject_reason IS NOT NULL").select(*quarantine_cols),
            load_id,
        )
        write(
            raw, records.where("reject_reason IS NULL").drop(*_REJECT_COLUMNS), load_id
        )
    return raw.read()


def get_raw_table(spark: SparkSession, output_dir: str) -> Table:
    """Return the table of accepted records under ``output_dir``."""
    return Table(spark, f"{output_dir}/raw_records")


def get_quarantine_table(spark: SparkSession, output_dir: str) -> Table:
    """Return the table of rejected files and records, with rejection reasons, under ``output_dir``."""
    return Table(spark, f"{output_dir}/quarantine")


def _with_file_id(records: DataFrame, manifest: DataFrame) -> DataFrame:
    joined = join_lookup(
        records, manifest.select("file_name", "file_id"), ["file_name"]
    )
    return joined.where("file_id IS NOT NULL").select("file_id", *records.columns)
