"""Where jobs read their tables and write what they keep.

Jobs never pick a machine-local folder: anything they write (cleaned tables,
feature tables, snapshots, stream checkpoints, saved models) goes under the
shared folder named by ``spark.checkpoint.dir``, which every executor can reach.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession


def table_path(root: str, name: str) -> str:
    """Path of table ``name`` stored as ``<root>/<name>.parquet``."""
    return f"{root.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    """Read table ``name`` from ``root``; Spark prunes columns and pushes filters."""
    return spark.read.parquet(table_path(root, name))


def shared_root(spark: SparkSession) -> str:
    """The shared folder of the session (``spark.checkpoint.dir``).

    Raises when it is unset: a job must not fall back to a folder that only
    one machine can see.
    """
    root = spark.conf.get("spark.checkpoint.dir", None) or spark.sparkContext.getCheckpointDir()
    if not root:
        raise RuntimeError(
            "spark.checkpoint.dir is not set; point it at a folder that every executor can reach")
    return root.rstrip("/")


def new_output_dir(spark: SparkSession, name: str) -> str:
    """A fresh folder under the shared root for one run of job ``name``."""
    return f"{shared_root(spark)}/vinoscope/{name}-{uuid.uuid4().hex[:12]}"


def write_table(df: DataFrame, path: str, mode: str = "errorifexists", **options: str) -> DataFrame:
    """Write ``df`` as parquet at a new ``path`` and return the written table.

    Reading the result back cuts the lineage, so later stages start from the
    stored rows and a lost executor costs a re-read, not a recomputation. An
    existing folder is never replaced. ``options`` go to the writer.
    """
    df.write.mode(mode).options(**options).parquet(path)
    return df.sparkSession.read.parquet(path)
