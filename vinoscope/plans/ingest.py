"""Ingest jobs for listing CSV export files held as ``(file_name, line_no, line)`` rows."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from vinoscope.operators.commits import BatchOutputs
from vinoscope.session import new_output_dir, read_table
from vinoscope.sources import csv_lines

CSV_LINES = "listing_csv_lines"


def _lines(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, CSV_LINES)


def ingest_listing_csv(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Parse every export line with the declared 14-column schema.

    Valid lines become the typed listing table and the others go to a
    quarantine table with their reason. Both are written under ``out`` (a
    fresh shared folder by default) and become visible together, so a rerun
    into the same folder after a stop leaves no duplicate or missing rows. A
    finished folder is read as it is.
    """
    outputs = BatchOutputs(spark, out or new_output_dir(spark, "csv_ingest"))
    classified = csv_lines.classify(_lines(spark, root))
    outputs.write(0, {"rejected": csv_lines.rejected_rows(classified), "listings": csv_lines.typed_rows(classified)})
    return spark.read.parquet(*outputs.paths("listings"))


def rejected_csv_lines(spark: SparkSession, root: str) -> DataFrame:
    """Export lines that cannot be read as a listing, with the reason and field count."""
    return csv_lines.rejected_rows(csv_lines.classify(_lines(spark, root)))


def infer_csv_schema(spark: SparkSession, root: str) -> DataFrame:
    """The column types the export files imply, decided from every well-split line."""
    return csv_lines.infer_types(_lines(spark, root))
