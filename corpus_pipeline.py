"""From raw documents to packed training sequences.

``STAGES`` are applied in order. Every stage takes ``(spark, docs, root)``,
where ``root`` holds the tables that it needs besides the documents, and works
on all documents that the stage before it kept. ``run`` writes each stage's
result as Parquet and reads it again, so that a lost executor costs no more
than the stage it was working on.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from vinoscope.llm.leaked_passages import without_leaks
from vinoscope.llm.packing import packed_sequences
from vinoscope.llm.perplexity_filter import judged_documents
from vinoscope.llm.shingle_links import one_of_each_group
from vinoscope.session import new_output_dir, read_table, write_table


def keep_fluent(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Drop documents that a model of trusted text finds too surprising for their language."""
    return judged_documents(docs, read_table(spark, root, "labels")).where("accepted").select(docs.columns)


def drop_near_copies(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Keep one document of every group of near copies."""
    return one_of_each_group(docs)


def drop_benchmark_leaks(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Drop documents that hold a benchmark passage, exact or with a few edits."""
    return without_leaks(docs, read_table(spark, root, "benchmark"))


def pack_sequences(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Tokenize what is left and fill sequences of 2,048 tokens with it."""
    return packed_sequences(docs)


STAGES = [
    ("quality classifier", keep_fluent),
    ("near copies", drop_near_copies),
    ("benchmark decontamination", drop_benchmark_leaks),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, root: str) -> DataFrame:
    """Apply all stages to the documents under ``root``."""
    docs = read_table(spark, root, "documents")
    for name, stage in STAGES:
        docs = write_table(stage(spark, docs, root), new_output_dir(spark, name.replace(" ", "-")))
    return docs
