"""Scan a folder of text files of widely varying sizes, reading small files whole and large files in chunks."""

import re
from contextlib import AbstractContextManager
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, DataFrameReader, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamReader

from shelfrank.core.folders import Folder
from shelfrank.core.ordering import add_row_numbers
from shelfrank.core.scratch import materialize
from shelfrank.session import overridden

# Files up to this size are read by one task; larger files are split across tasks.
WHOLE_FILE_BYTES = 16 * 1024 * 1024


def small_file_settings(spark: SparkSession) -> AbstractContextManager[None]:
    """Return a context manager that tunes the session for loading thousands of small files.

    By default Spark packs only a few dozen files into a task regardless of how small they are, so each task also
    writes a tiny file, and a stream launches one task per new file just to look up its size.
    """
    settings = {
        "spark.sql.files.openCostInBytes": 32 * 1024,
        "spark.sql.sources.parallelPartitionDiscovery.parallelism": spark.sparkContext.defaultParallelism,
    }
    return overridden(spark, settings)


@dataclass(frozen=True)
class TextFiles:
    """The files in a folder that match a glob pattern, and the ``separator`` used to split large ones.

    Following Spark's convention, files whose names start with ``_`` or ``.`` are treated as incomplete and ignored.
    """

    spark: SparkSession
    folder: str
    pattern: str
    separator: str
    recursive: bool = False

    def scan(self, reader: DataFrameReader | DataStreamReader) -> DataFrame:
        """Load the files with ``reader``, adding ``file_name`` as the path relative to the folder."""
        # A non-recursive lookup would treat a subfolder such as day=1 as a partition and read only that.
        escaped_path = re.sub(r"([\\*?\[\]{}])", r"\\\1", self.folder)
        files = reader.load(
            escaped_path, pathGlobFilter=self.pattern, recursiveFileLookup=True
        )
        depth = len(re.findall("[^/]+", Folder(self.spark, self.folder).uri))
        relative_path = F.regexp_replace(
            "_metadata.file_path", f"^([^/]+/+){{{depth}}}", ""
        )
        if self.recursive:
            return files.withColumn("file_name", relative_path)
        return files.where(~relative_path.contains("/")).withColumn(
            "file_name", F.col("_metadata.file_name")
        )

    def by_size(
        self, whole_file_bytes: int = WHOLE_FILE_BYTES
    ) -> tuple[DataFrame, DataFrame | None]:
        """Return the small files (``file_name``, ``content``) and the :meth:`pieces` of the large files, if any."""
        files = self.scan(self.spark.read.format("binaryFile"))
        is_large = F.col("_metadata.file_size") > whole_file_bytes
        has_large_files = not files.where(is_large).select("path").isEmpty()
        return files.where(~is_large).select("file_name", "content"), (
            self.pieces(is_large) if has_large_files else None
        )

    def pieces(self, file_filter: Column) -> DataFrame:
        """Read files whose ``_metadata`` matches ``file_filter`` as separator-delimited ``text`` chunks.

        Spark splits a file into blocks. Each chunk has ``file_name``, ``file_size``, its ``block``, and a ``piece_no``
        that orders it within the block.
        """
        chunks = self.scan(
            self.spark.read.format("text").option("lineSep", self.separator)
        )
        return chunks.where(file_filter).selectExpr(
            "file_name",
            "_metadata.file_size",
            "_metadata.file_block_start AS block",
            "monotonically_increasing_id() AS piece_no",
            "value AS text",
        )

    def manifest(self) -> DataFrame:
        """Return each ``file_name`` with a ``file_id`` assigned in name order."""
        file_names = self.scan(self.spark.read.format("binaryFile")).select("file_name")
        return materialize(add_row_numbers(file_names, [], ["file_name"], "file_id"))
