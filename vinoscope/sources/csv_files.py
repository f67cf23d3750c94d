"""Read CSV files with Spark's own CSV reader."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from vinoscope.operators.cleaning import drop_incomplete


def load_csv(spark: SparkSession, path: str, schema: T.StructType | None = None) -> DataFrame:
    """Read CSV files with a header line.

    Without ``schema`` Spark infers column types, which costs a full extra
    pass over the files; pass a schema to skip it. Empty fields are null.
    """
    reader = spark.read.option("header", True)
    reader = reader.schema(schema) if schema is not None else reader.option("inferSchema", True)
    return reader.csv(path)


def load_csv_complete(spark: SparkSession, path: str, schema: T.StructType | None = None) -> DataFrame:
    """Read CSV files and keep only the rows complete in every column."""
    return drop_incomplete(load_csv(spark, path, schema))
