"""Rows spread evenly over tasks: tables of few splits, and joins in which a few keys hold much of the table."""

from __future__ import annotations

from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

SHARE = 1_000  # a key with more than one in so many rows is spread over several tasks


def spread_lookup(rows: DataFrame, lookup: DataFrame, key: str, n_rows: int, spread_by: Sequence[str]) -> DataFrame:
    """Left join of ``rows`` with ``lookup`` on ``key``; no task gets all rows of a frequent key.

    ``lookup`` has one row for each key, with the number of rows that have it in
    ``n``; ``n_rows`` is the sum of these numbers. A frequent key's row is
    copied, one copy for each thousandth of all rows, and the columns
    ``spread_by`` decide which copy a row meets. Fewer than ``SHARE`` keys can be
    frequent, so the list of them is small enough for every task.
    """
    copies = F.greatest(F.ceil(F.col("n") * SHARE / F.lit(max(n_rows, 1))), F.lit(1)).cast("int")
    frequent = lookup.where(F.col("n") * SHARE > F.lit(n_rows)).select(F.col(key).alias("_frequent"), copies.alias("_copies"))
    copied = lookup.withColumn("_copy", F.explode(F.sequence(F.lit(0), copies - 1))).drop("n").withColumnRenamed(key, "_key")
    # Rows without a key match nothing, so they can go anywhere.
    places = F.when(F.col(key).isNull(), SHARE).otherwise(F.coalesce("_copies", F.lit(1)))
    spread = (rows.join(F.broadcast(frequent), F.col(key) == F.col("_frequent"), "left")
              .withColumn("_place", F.pmod(F.xxhash64(*spread_by), places).cast("int")))
    # A task's share of the keys is small, so neither side needs sorting.
    return (spread.join(copied.hint("shuffle_hash"), (F.col(key) == F.col("_key")) & (F.col("_place") == F.col("_copy")), "left")
            .drop("_frequent", "_copies", "_place", "_key", "_copy"))


def balanced(df: DataFrame) -> DataFrame:
    """Spread a frame over at least the session's default parallelism.

    A small input read as a few splits would otherwise leave most cores idle on
    every pass. Inputs already split wider are left as they are.
    """
    target = df.sparkSession.sparkContext.defaultParallelism
    return df.repartition(target) if df.rdd.getNumPartitions() < target else df


def clustered(df: DataFrame, column: str) -> DataFrame:
    """Put equal values of ``column`` together, so that each part of the frame holds few of them.

    Sums by that column are then short. Spark splits the part of a very frequent value.
    """
    return df.hint("rebalance", column).sortWithinPartitions(column)


def gathered(batches: Iterator[pa.RecordBatch], n_rows: int) -> Iterator[pa.RecordBatch]:
    """The same rows in batches of ``n_rows`` or a little more; the last one may be smaller."""
    waiting: list[pa.RecordBatch] = []
    for batch in batches:
        waiting.append(batch)
        if sum(map(len, waiting)) >= n_rows:
            yield pa.concat_batches(waiting)
            waiting = []
    if sum(map(len, waiting)):
        yield pa.concat_batches(waiting)


def distinct_places(values: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The sorted distinct ``values`` and each value's place among them; only the distinct ones are sorted."""
    coded = pa.array(values).dictionary_encode()
    distinct = coded.dictionary.to_numpy(zero_copy_only=False)
    order = np.argsort(distinct)
    place = np.empty(len(order), dtype=np.int64)
    place[order] = np.arange(len(order))
    return distinct[order], place[coded.indices.to_numpy(zero_copy_only=False)]
