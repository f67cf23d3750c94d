"""Reproducible global shuffle into shards by a Feistel permutation.

Rows get global numbers that depend only on their values, a keyed permutation
scatters the numbers, and shard and slot follow from the scattered number by
arithmetic. Nobody stores the order: the place of any row, and the row at any
place, can be computed again from the row count and the seed.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import IntegerType, LongType, StructField, StructType

from ..session import new_output_dir

ROUNDS = 6
BUCKET_BITS = 16  # row numbers are counted in 65,536 hash ranges, so offsets are a small table
ROWS_AT_ONCE = 10_000  # consecutive rows of a shard that are written together


class FeistelPermutation:
    """A keyed permutation of ``0 .. size-1``.

    A balanced Feistel network permutes the next larger power of four; numbers
    that fall outside ``size`` walk on through the network until they are back
    inside, which keeps the mapping one to one.
    """

    def __init__(self, size: int, seed: int):
        self.size = size
        self.half = max(1, ((max(size, 2) - 1).bit_length() + 1) // 2)
        self.mask = np.uint64((1 << self.half) - 1)
        rng = np.random.Generator(np.random.PCG64(seed))
        self.keys = rng.integers(0, 2**63, ROUNDS, dtype=np.uint64)

    def _mix(self, half: np.ndarray, key: np.uint64) -> np.ndarray:
        x = (half ^ key) * np.uint64(0xBF58476D1CE4E5B9)
        x = (x ^ (x >> np.uint64(31))) * np.uint64(0x94D049BB133111EB)
        return (x ^ (x >> np.uint64(29))) & self.mask

    def _network(self, numbers: np.ndarray, back: bool) -> np.ndarray:
        shift = np.uint64(self.half)
        left, right = numbers >> shift, numbers & self.mask
        if back:
            for key in self.keys[::-1]:
                left, right = right ^ self._mix(left, key), left
        else:
            for key in self.keys:
                left, right = right, left ^ self._mix(right, key)
        return (left << shift) | right

    def _walk(self, numbers, back: bool) -> np.ndarray:
        out = self._network(np.asarray(numbers, dtype=np.uint64), back)
        while (outside := out >= self.size).any():
            out[outside] = self._network(out[outside], back)
        return out.astype(np.int64)

    def place(self, numbers) -> np.ndarray:
        """Shuffled positions of row numbers."""
        return self._walk(numbers, back=False)

    def number(self, places) -> np.ndarray:
        """Row numbers at shuffled positions; the inverse of ``place``."""
        return self._walk(places, back=True)


def numbered_rows(rows: DataFrame) -> tuple[DataFrame, int]:
    """All rows as ``row``, with ``number`` from 0 without gaps, and how many there are.

    The order is that of a 64-bit hash of all columns, so it depends neither
    on files nor on partitions. Whole rows are shuffled once, by hash range.
    ``rows`` is read twice and must be the same each time. Map columns are not
    supported.
    """
    quoted = [F.col(f"`{c}`") for c in rows.columns]
    hashed = (rows.select(F.struct(*quoted).alias("row"), F.xxhash64(*quoted).alias("hash"))
              .withColumn("bucket", F.shiftright("hash", 64 - BUCKET_BITS)))
    counts = sorted(hashed.groupBy("bucket").agg(F.count(F.lit(1)).alias("n")).collect())
    starts, total = [], 0
    for bucket, n in counts:
        starts.append((bucket, total))
        total += n
    offsets = rows.sparkSession.createDataFrame(starts, "bucket long, start long")
    order = Window.partitionBy("bucket").orderBy("hash", "row")
    placed = (hashed.withColumn("rank", F.row_number().over(order) - 1)
              .join(F.broadcast(offsets), "bucket"))  # at most 2**BUCKET_BITS rows
    return placed.select("row", (F.col("start") + F.col("rank")).alias("number")), total


def shuffled_shards(rows: DataFrame, shards: int, seed: int = 0) -> DataFrame:
    """``rows`` with ``shard`` (0 to ``shards - 1``) and ``slot`` (from 0 in each shard).

    Shard sizes differ by one row at most and slots have no gaps. Nulls, ties
    and repeated rows are numbered like any other rows; an empty table stays
    empty. Existing columns named shard or slot are replaced.
    """
    numbered, total = numbered_rows(rows.drop("shard", "slot"))

    @F.pandas_udf("long")
    def place(numbers: pd.Series) -> pd.Series:
        return pd.Series(FeistelPermutation(total, seed).place(numbers.to_numpy()))

    return (numbered.select("row", place("number").alias("place"))
            .select("row.*", (F.col("place") % shards).cast("int").alias("shard"), F.expr(f"place div {shards}").alias("slot")))


def written_shards(rows: DataFrame, shards: int, seed: int = 0) -> DataFrame:
    """Write ``rows`` into one folder for each shard, and return them as read from there.

    Files hold runs of ``ROWS_AT_ONCE`` rows in the order of their slots.
    """
    path = new_output_dir(rows.sparkSession, "shards")
    (shuffled_shards(rows, shards, seed).repartition("shard", F.expr(f"slot div {ROWS_AT_ONCE}"))
     .sortWithinPartitions("shard", "slot")
     .write.partitionBy("shard").option("compression", "zstd").parquet(path))
    schema = StructType([*rows.drop("shard", "slot").schema, StructField("slot", LongType()), StructField("shard", IntegerType())])
    return rows.sparkSession.read.schema(schema).parquet(path)  # an empty table leaves no file to take it from
