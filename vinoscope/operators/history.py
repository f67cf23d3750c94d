"""Consecutive rows per key in time order, without gathering a key in one task.

A ``lag`` window partitioned by the key would send every row of a key to one
task, so a listing rescraped very often would become one huge task. Here the
rows are range-partitioned on (key, time), which splits even the busiest key
across tasks; the previous row is found inside each range, and the first row
of each range takes the last row of the range before it from a small table
with one row per partition.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def previous_rows(df: DataFrame, key: str, order: str, values: Sequence[str],
                  partitions: int | None = None) -> DataFrame:
    """Each row with the ``values`` of the previous row of the same ``key`` by ``order``.

    Adds ``prev_<order>`` and ``prev_<value>`` columns (null for a key's first
    row). ``(key, order)`` must identify rows; deduplicate first if needed.
    """
    spark = df.sparkSession
    n = partitions or max(spark.sparkContext.defaultParallelism, 1)
    cols = [key, order, *values]
    # Checkpointed (to the shared checkpoint folder) so every use below sees the
    # same range partitions: the range bounds come from a sample.
    ranged = (df.select(*cols).repartitionByRange(n, key, order).checkpoint()
              .withColumn("_part", F.spark_partition_id()))
    within = Window.partitionBy("_part").orderBy(key, order)
    prev = {c: F.lag(c).over(within) for c in [key, order, *values]}
    stepped = ranged.select("_part", *cols, *[prev[c].alias(f"_p_{c}") for c in prev],
                            F.row_number().over(within).alias("_rn"))
    # The last row of every range partition: one row per partition, a bounded table.
    last = (ranged.groupBy("_part")
            .agg(F.max_by(F.struct(*cols), F.struct(key, order)).alias("_last"))
            .select((F.col("_part") + 1).alias("_part"), "_last"))
    joined = stepped.join(F.broadcast(last), "_part", "left")
    carry = (F.col("_rn") == 1) & (F.col(f"_last.{key}") == F.col(key))
    out = [*cols, F.when(F.col(f"_p_{key}") == F.col(key), F.col(f"_p_{order}"))
           .when(carry, F.col(f"_last.{order}")).alias(f"prev_{order}")]
    for c in values:
        out.append(F.when(F.col(f"_p_{key}") == F.col(key), F.col(f"_p_{c}"))
                   .when(carry, F.col(f"_last.{c}")).alias(f"prev_{c}"))
    return joined.select(*out)
