"""Monitor a landing folder and ingest each new CSV file exactly once."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from shelfrank.core.frames import create_small_df
from shelfrank.jobs.ingest import get_quarantine_table, get_raw_table, save_records
from shelfrank.sources.csv_files import find_csv_files, parse_csv
from shelfrank.sources.text_files import WHOLE_FILE_BYTES
from shelfrank.streaming.waves import for_each_micro_batch

# Maximum files per micro-batch. Also bounds the number of file names collected to the driver.
MAX_FILES_PER_TRIGGER = 2000

# By default, Spark skips late-arriving files with a timestamp more than a week older than the newest file.
_MAX_FILE_AGE = "36500d"

_LISTING_SCHEMA = (
    "path string, modificationTime timestamp, length bigint, content binary"
)


def start_file_loader(
    spark: SparkSession,
    folder: str,
    output_dir: str,
    trigger_interval: str | None = None,
    whole_file_bytes: int = WHOLE_FILE_BYTES,
) -> StreamingQuery:
    """Start a stream that appends records from new ``*.csv`` files to ``raw_records`` and rejects to ``quarantine``.

    The stream includes the content of small files but only the names of large ones, which are then read in blocks.
    For best performance, run it inside ``sources.text_files.small_file_settings``.
    """
    reader = spark.readStream.format("binaryFile").schema(_LISTING_SCHEMA)
    file_stream = find_csv_files(spark, folder).scan(
        reader.options(
            maxFilesPerTrigger=MAX_FILES_PER_TRIGGER, maxFileAge=_MAX_FILE_AGE
        )
    )
    small_files = file_stream.where(f"length <= {whole_file_bytes}").select(
        "file_name", "content"
    )
    large_files = file_stream.where(f"length > {whole_file_bytes}").select("file_name")

    def load_batch(batch_df: DataFrame, load_id: str) -> None:
        large_file_names = [
            row.file_name for row in batch_df.where("content IS NULL").collect()
        ]
        lines = (
            find_csv_files(spark, folder).pieces(
                F.col("_metadata.file_name").isin(large_file_names)
            )
            if large_file_names
            else None
        )
        save_records(
            parse_csv(batch_df.where("content IS NOT NULL"), lines), output_dir, load_id
        )

    return for_each_micro_batch(
        small_files.unionByName(large_files, allowMissingColumns=True),
        load_batch,
        output_dir,
        trigger_interval,
    )


def get_delivery_status(manifest: DataFrame, output_dir: str) -> DataFrame:
    """Return each file's status (ignored, rejected or loaded) and its accepted and rejected record counts.

    ``manifest`` has each file's ``file_id``, its ``file_path`` in the delivery and its ``file_name`` in the folder.
    """
    spark = manifest.sparkSession
    raw_table = get_raw_table(spark, output_dir)
    quarantine_table = get_quarantine_table(spark, output_dir)
    if raw_table.exists():
        outcomes = raw_table.read().selectExpr("file_name", "'accepted' AS outcome")
        outcomes = outcomes.union(
            quarantine_table.read().selectExpr(
                "file_name", "if(record_no IS NULL, 'file', 'record')"
            )
        )
    else:
        outcomes = create_small_df(spark, [], "file_name string, outcome string")
    counts = (
        outcomes.groupBy("file_name")
        .pivot("outcome", ["accepted", "record", "file"])
        .agg(F.count(F.lit(1)))
    )
    return manifest.join(counts, "file_name", "left").selectExpr(
        "file_id",
        "file_path",
        """CASE WHEN contains(file_path, '/') OR NOT endswith(file_path, '.csv') THEN 'ignored'
                WHEN file > 0 THEN 'rejected' ELSE 'loaded' END AS file_status""",
        "coalesce(accepted, 0) AS n_accepted",
        "coalesce(record, 0) AS n_rejected",
    )
