"""Train/test splits, the price forest, metrics and importances.

Least squares has a module of its own (``least_squares``). The random forest (Breiman 2001) is grown on
sparse slot arrays with DataFrame aggregations (see ``forest``). Everything that reaches the driver is model-sized:
coefficients, importances, tree shapes and one row of metrics.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.ml.feature import VectorSlicer
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from vinoscope.operators.forest import SparseForestModel, SparseRandomForest
from vinoscope.schemas import FOREST_DEPTH, FOREST_SEED, FOREST_TREES, SPLIT_SEED, TRAIN_FRACTION

# Resolution of the hash split: rows fall in 10,000 buckets.
SPLIT_BUCKETS = 10000


def test_flag(key: Sequence[str], seed: int = SPLIT_SEED, train_fraction: float = TRAIN_FRACTION) -> Column:
    """True for test rows: a seeded hash of the row key, not of its values.

    The side depends only on the key and the seed, so it is the same however
    the rows are partitioned and whenever the job reruns; exact copies of a
    row share a side, so a repeated row never sits on both.
    """
    bucket = F.pmod(F.xxhash64(F.lit(seed), *[F.col(k) for k in key]), F.lit(SPLIT_BUCKETS))
    return bucket >= F.lit(int(round(train_fraction * SPLIT_BUCKETS)))


def with_split(df: DataFrame, key: Sequence[str], seed: int = SPLIT_SEED,
               train_fraction: float = TRAIN_FRACTION, name: str = "is_test") -> DataFrame:
    """Add the boolean split column ``name``."""
    return df.withColumn(name, test_flag(key, seed, train_fraction))


def random_forest(label: str, key: Sequence[str], trees: int = FOREST_TREES, depth: int = FOREST_DEPTH,
                  seed: int = FOREST_SEED) -> SparseRandomForest:
    """Regression forest on sparse slot arrays with squared-error (variance) splits."""
    return SparseRandomForest(label, key, num_trees=trees, max_depth=depth, seed=seed)


def regression_metrics(scored: DataFrame, label: str, prediction: str = "prediction") -> DataFrame:
    """One row: ``n, r2, mae, rmse`` of a scored table, in one aggregation.

    R² is ``1 - SSE / SST`` with SST about the scored rows' own mean; it is
    null when the label is constant.
    """
    e = F.col(prediction) - F.col(label)
    return (scored.agg(F.count(F.lit(1)).alias("n"),
                       F.sum(e * e).alias("sse"),
                       F.sum(F.abs(e)).alias("sae"),
                       F.var_pop(label).alias("var"))
            .select("n",
                    (F.lit(1.0) - F.try_divide(F.col("sse"), F.col("var") * F.col("n"))).alias("r2"),
                    F.try_divide(F.col("sae"), F.col("n")).alias("mae"),
                    F.sqrt(F.try_divide(F.col("sse"), F.col("n"))).alias("rmse")))


def collect_metrics(scored: DataFrame, label: str, prediction: str = "prediction") -> dict:
    """:func:`regression_metrics` as a Python dict (one small row)."""
    row = regression_metrics(scored, label, prediction).first()
    return row.asDict() if row is not None else {"n": 0, "r2": None, "mae": None, "rmse": None}


def importance_table(spark: SparkSession, importances: dict[int, float], catalog: DataFrame) -> DataFrame:
    """Every slot with its share of the forest's variance reduction and its rank.

    Each tree's importances are scaled to sum 1, averaged over trees and
    scaled again to sum 1. Ranks run by falling importance, ties by smaller
    index. Only slots that a tree splits on have an importance; the rank of any
    other slot follows from its index.
    """
    used = sorted(((i, float(v)) for i, v in importances.items() if v != 0), key=lambda e: (-e[1], e[0]))
    table = spark.createDataFrame([(i, v, k) for k, (i, v) in enumerate(used, 1)], "idx int, importance double, rank int")
    smaller = F.size(F.filter(F.lit([i for i, _ in used] or [-1]), lambda i: (i >= 0) & (i < F.col("idx"))))
    return (catalog.select("idx", "block", "category")
            .join(F.broadcast(table), "idx", "left")
            .select("idx", "block", "category", F.coalesce("importance", F.lit(0.0)).alias("importance"),
                    F.coalesce("rank", F.lit(len(used)) + F.col("idx") + 1 - smaller).cast("int").alias("rank")))


def tree_summary(spark: SparkSession, model: SparseForestModel) -> DataFrame:
    """One row per tree: depth, node count, leaf count and weight."""
    rows = [(i, tree.depth, tree.n_nodes, tree.n_leaves, float(weight))
            for i, (tree, weight) in enumerate(zip(model.trees, model.tree_weights))]
    return spark.createDataFrame(rows, "tree_id int, depth int, n_nodes int, n_leaves int, weight double")


def slicer(indices: Sequence[int], features: str = "features", output: str = "features_subset") -> VectorSlicer:
    """Keep the listed slots of a vector column, in the order given."""
    return VectorSlicer(inputCol=features, outputCol=output, indices=[int(i) for i in indices])
