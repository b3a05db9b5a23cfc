"""Exports for consumers outside Spark: CSV tables and the two JSON product reports."""

import uuid

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from shelfrank.sources.json_files import read_json_arrays, write_json_array
from shelfrank.sources.store import VersionedFolder

SIDES = ("best", "worst")

# Maps each product report column to its published JSON field name.
REPORT_FIELDS = {
    "category": "predicted_product_category",
    "product_name": "name",
    "image_urls": "imageURLs",
    "summary_reviews_string": "summary_reviews_string",
    "summary": "llm_summary",
}

# RFC 4180 quoting, with whitespace preserved.
_CSV_FORMAT = {
    "header": True,
    "escape": '"',
    "lineSep": "\n",
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
}


class CsvExport(VersionedFolder):
    """A table exported as CSV files with a header. Nulls are written as empty fields and empty strings as ``""``."""

    def publish(self, df: DataFrame) -> DataFrame:
        """Replace the export with ``df`` and read it back."""
        self.commit(lambda path: df.write.options(**_CSV_FORMAT).csv(path))
        return self.read(df.schema)

    def read(self, schema: StructType | str) -> DataFrame:
        """Read the current export."""
        # Empty fields are always read as null. A nullValue that matches no data stops "" from becoming null too.
        reader = self.spark.read.schema(schema).options(
            **_CSV_FORMAT, multiLine=True, nullValue=uuid.uuid4().hex
        )
        return reader.csv(self.current_paths())


class ProductReport(VersionedFolder):
    """``best_products.json`` and ``worst_products.json``, which are always published together."""

    def publish(self, df: DataFrame, load_id: str | None = None) -> DataFrame:
        """Write leaderboard rows with a ``summary``, sorted by category, rank and product, and read them back."""
        record = F.struct(
            *[F.col(column).alias(field) for column, field in REPORT_FIELDS.items()]
        )

        def write_reports(path: str) -> None:
            for side in SIDES:
                side_df = df.where(F.col("side") == side)
                write_json_array(
                    side_df,
                    record,
                    ["category", "side_rank", "product_id"],
                    path,
                    f"{side}_products.json",
                )

        self.commit(write_reports, load_id=load_id)
        return self.read()

    def read(self) -> DataFrame:
        """Read both current reports, adding each record's ``side`` and its array position as ``record_no``."""
        schema = ", ".join(f"{field} string" for field in REPORT_FIELDS.values())
        record_no = "if(reject_reason IS NULL, int(record_no), raise_error(concat(file_name, ' is ', reject_reason)))"
        return read_json_arrays(self.spark, self.current_paths()[0], schema).selectExpr(
            "substring_index(file_name, '_', 1) AS side",
            f"{record_no} AS record_no",
            *[f"record.{field} AS {column}" for column, field in REPORT_FIELDS.items()],
        )
