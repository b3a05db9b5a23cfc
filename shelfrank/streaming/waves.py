"""Start streaming queries and backfill jobs by replaying stored tables as micro-batches."""

from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from shelfrank.core.folders import Folder
from shelfrank.core.scratch import scratch_path, scratch_scope
from shelfrank.session import overridden
from shelfrank.sources.tables import SCHEMAS, read_table

MICRO_BATCH_COUNT = 3

# The column that defines arrival order for each input table.
ARRIVAL_ORDER = {
    "raw_reviews": "loaded_at",
    "review_files": "arrived_at",
    "sentiment_replies": "reply_id",
    "review_vectors": "src_pos",
    "model_calls": "call_id",
}


def for_each_micro_batch(
    stream: DataFrame,
    process_batch: Callable[[DataFrame, str], None],
    output_dir: str,
    trigger_interval: str | None,
) -> StreamingQuery:
    """Call ``process_batch(rows, load_id)`` for each micro-batch. Load IDs are stable across restarts."""

    def run_batch(rows: DataFrame, batch_id: int) -> None:
        with scratch_scope(stream.sparkSession):
            process_batch(rows, f"wave-{batch_id}")

    trigger = (
        {"availableNow": True}
        if trigger_interval is None
        else {"processingTime": trigger_interval}
    )
    return (
        stream.writeStream.outputMode("update")
        .foreachBatch(run_batch)
        .option("checkpointLocation", f"{output_dir}/_checkpoint")
        .trigger(**trigger)
        .start()
    )


def with_micro_batch_index(
    rows: DataFrame, arrival_column: str, n_batches: int = MICRO_BATCH_COUNT
) -> DataFrame:
    """Add ``wave``, a zero-based batch index from approximate quantiles of a non-null numeric or timestamp column."""
    arrival_expr = f"bigint(`{arrival_column}`)"
    boundaries = rows.agg(
        F.percentile_approx(
            F.expr(arrival_expr),
            [batch_index / n_batches for batch_index in range(n_batches)],
            100,
        )
    ).first()[0]
    return rows.withColumn(
        "wave",
        F.expr(
            " + ".join(
                [
                    "0",
                    *(
                        f"int({arrival_expr} > {boundary})"
                        for boundary in (boundaries or [])[1:]
                    ),
                ]
            )
        ),
    )


def split_into_micro_batches(
    rows: DataFrame, arrival_column: str, n_batches: int = MICRO_BATCH_COUNT
) -> list[DataFrame]:
    """Split all rows into the batches assigned by :func:`with_micro_batch_index` and return them in order."""
    indexed_df = with_micro_batch_index(rows, arrival_column, n_batches)
    return [
        indexed_df.where(f"wave = {batch_index}").drop("wave")
        for batch_index in range(n_batches)
    ]


def replay_tables(
    spark: SparkSession,
    data_dir: str,
    table_names: Sequence[str],
    start_query: Callable[..., StreamingQuery],
    n_batches: int = MICRO_BATCH_COUNT,
) -> None:
    """Replay entire input tables through a streaming job in arrival order, restarting it for each micro-batch."""
    staging_folders = [
        _StagingFolder(read_table(spark, data_dir, name), name, n_batches)
        for name in table_names
    ]
    for batch_index in range(n_batches):
        start_query(
            *[folder.after_wave(batch_index) for folder in staging_folders]
        ).awaitTermination()


class _StagingFolder:
    """A scratch folder that exposes a table to a file stream one micro-batch at a time."""

    def __init__(self, rows: DataFrame, name: str, n_batches: int):
        self._rows, self._schema = rows, SCHEMAS[name]
        self._path = scratch_path(rows.sparkSession, name)
        # Allow one concurrent writer per output partition so Spark can skip sorting by the partition column.
        with overridden(
            rows.sparkSession,
            {"spark.sql.maxConcurrentOutputFileWriters": n_batches + 1},
        ):
            with_micro_batch_index(rows, ARRIVAL_ORDER[name], n_batches).write.parquet(
                f"{self._path}/waiting", partitionBy="wave"
            )
        Folder(rows.sparkSession, f"{self._path}/inbox").create()

    def after_wave(self, batch_index: int) -> DataFrame:
        """Publish a possibly empty micro-batch and return a stream over all batches published so far."""
        spark = self._rows.sparkSession
        if f"wave={batch_index}" in Folder(spark, f"{self._path}/waiting").names():
            Folder(spark, self._path).rename(
                f"waiting/wave={batch_index}", f"inbox/{batch_index}"
            )
        else:
            self._rows.limit(0).write.parquet(f"{self._path}/inbox/{batch_index}")
        return spark.readStream.schema(self._schema).parquet(
            f"{self._path}/inbox", recursiveFileLookup=True
        )
