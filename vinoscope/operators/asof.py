"""For each question, the newest fact that was known when it was asked.

Joining questions with all facts of their key would multiply the rows of a
frequent key. Here facts and questions are put in one order of key and time and
cut into ranges, which splits even the busiest key over several tasks. Each
range keeps its newest fact so far, and a small table with one row for each
range carries it into the ranges that follow.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from vinoscope.session import new_output_dir, write_table


def newest_known(questions: DataFrame, facts: DataFrame, keys: Sequence[str], question_id: str,
                 asked: Column, known: Column, fact: Column) -> DataFrame:
    """``(question_id, fact)`` for every question; ``fact`` is null where none was known.

    ``fact`` is a struct over ``facts``. The greatest one wins, so its first
    fields say which fact is the newest. A fact counts when ``known`` is not
    after ``asked``. Facts with a null in ``keys`` match nothing.
    """
    told = facts.dropna(subset=list(keys)).select(
        *keys, known.alias("_at"), F.lit(False).alias("_asks"), fact.alias("_fact"), F.lit(None).cast(questions.schema[question_id].dataType).alias("_id"))
    put = questions.select(
        *keys, asked.alias("_at"), F.lit(True).alias("_asks"), F.lit(None).cast(told.schema["_fact"].dataType).alias("_fact"), F.col(question_id).alias("_id"))
    # Stored, because the bounds of the ranges come from a sample and must not change between the uses below.
    ranged = write_table(
        told.union(put).repartitionByRange(*keys, "_at", "_asks", F.xxhash64("_fact", "_id")).withColumn("_part", F.spark_partition_id()),
        new_output_dir(questions.sparkSession, "known_facts"))

    key = F.struct(*keys)
    earlier = Window.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    # Keys never fall from range to range, so the greatest (key, fact) so far belongs to the last key so far.
    carried = (ranged.groupBy("_part").agg(F.max(F.struct(key.alias("key"), F.col("_fact").alias("fact"))).alias("_last"))
               .select("_part", F.max("_last").over(earlier).alias("_before")))
    so_far = Window.partitionBy("_part", *keys).orderBy("_at", "_asks").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    return (ranged.withColumn("_newest", F.max("_fact").over(so_far)).where("_asks")
            .join(F.broadcast(carried), "_part")  # one row for each range
            .select(F.col("_id").alias(question_id),
                    F.greatest("_newest", F.when(F.col("_before.key") == key, F.col("_before.fact"))).alias("fact")))
