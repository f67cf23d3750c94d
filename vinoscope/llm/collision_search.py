"""Nearest neighbours by inner product with collision counting.

Every vector is projected on many random lines, and each line keeps its vectors
in sorted order. A query looks at a window around its own projection on every
line and counts how often each vector falls into it. The windows widen step by
step, which is the same as hashing with ever wider buckets but needs one index.
Vectors that collide on enough lines are verified with their exact inner
product, until a set share of the vectors has been verified.

Inner products become distances by one more coordinate that gives all vectors
of a block the same length.
"""

from __future__ import annotations

import math

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

LINES = 96
COLLISION_SHARE = 0.58  # of the lines, from which a vector is verified
VERIFIED_SHARE = 0.12  # of the vectors, after which the windows stop widening
LEAST_VERIFIED = 20  # times the neighbours asked for, whatever the share
FIRST_WINDOW, WIDEN = 0.8, 1.2  # half widths, for queries of length 1
VECTORS_IN_BLOCK, QUERIES_IN_BLOCK = 16_384, 4_096
FOUND_SCHEMA = "query_id long, vec_id long, score double"


class CollisionIndex:
    """Sorted projections of a block of vectors (rows of a matrix)."""

    def __init__(self, vectors: np.ndarray, seed: int = 0):
        self.vectors = vectors.astype(np.float64)
        norms = np.sqrt((self.vectors**2).sum(axis=1))
        longest = norms.max(initial=0) or 1.0
        level = np.sqrt(np.maximum(0, 1 - (norms / longest) ** 2))
        lines = np.random.default_rng(seed).normal(size=(LINES, vectors.shape[1] + 1))
        self.lines = lines[:, :-1]
        places = np.einsum("ij,kj->ki", self.vectors / longest, self.lines) + lines[:, -1:] * level
        self.order = np.argsort(places, axis=1)
        self.places = np.take_along_axis(places, self.order, axis=1)

    def search(self, queries: np.ndarray, count: int) -> list[tuple[np.ndarray, np.ndarray]]:
        """Row numbers and inner products of verified vectors that may be among the ``count`` nearest."""
        total = len(self.vectors)
        enough = min(total, max(LEAST_VERIFIED * count, math.ceil(VERIFIED_SHARE * total)))
        units = queries / np.sqrt((queries**2).sum(axis=1, keepdims=True))
        centres = np.einsum("ij,kj->ki", units, self.lines)
        edges: list[tuple[np.ndarray, np.ndarray]] = []

        def window(step: int) -> tuple[np.ndarray, np.ndarray]:
            while len(edges) <= step:
                half = FIRST_WINDOW * WIDEN ** len(edges)
                edges.append((np.stack([np.searchsorted(p, c - half) for p, c in zip(self.places, centres)], axis=1),
                              np.stack([np.searchsorted(p, c + half, side="right") for p, c in zip(self.places, centres)], axis=1)))
            return edges[step]

        out = []
        for number, query in enumerate(queries):
            hits, step = np.zeros(total, dtype=np.int64), 0
            while True:
                left, right = (side[number].tolist() for side in window(step))
                if step:
                    rings = [part for row, a, b, c, d in zip(self.order, left, inner[0], inner[1], right) for part in (row[a:b], row[c:d])]
                else:
                    rings = [row[a:d] for row, a, d in zip(self.order, left, right)]
                hits += np.bincount(np.concatenate(rings), minlength=total)
                near = np.flatnonzero(hits >= COLLISION_SHARE * LINES)
                if len(near) >= enough:
                    break
                inner, step = (left, right), step + 1
            scores = (self.vectors[near] * query).sum(axis=1)  # row by row, so equal vectors score equal
            if len(near) > count:
                kept = scores >= np.partition(scores, -count)[-count]
                near, scores = near[kept], scores[kept]
            out.append((near, scores))
        return out


def usable(vector: Column) -> Column:
    """Whether a vector is neither null nor zero and has only finite components."""
    finite = F.forall(vector, lambda x: F.coalesce(F.abs(x.cast("double")) < float("inf"), F.lit(False)))
    return F.coalesce(finite & F.exists(vector, lambda x: x != 0), F.lit(False))


def nearest_vectors(vectors: DataFrame, is_query: Column, count: int = 20) -> DataFrame:
    """The ``count`` nearest other vectors of every query, by largest inner product.

    ``vectors`` has vec_id and embedding; ``is_query`` selects the rows to
    search for. Returns query_id, rank (from 1), vec_id and score; equal scores
    are ranked by smaller vec_id, and a query with fewer candidates gets them
    all. Unusable vectors take no part, vectors of different lengths are never
    compared, and an id that occurs more than once counts once, with its
    smallest vector.

    Blocks of queries meet blocks of vectors, each pair in a task of its own;
    block sizes are fixed, so tasks stay the same size as the table grows.
    """
    rows = (vectors.where(usable(F.col("embedding"))).groupBy("vec_id").agg(F.min("embedding").alias("embedding"))
            .withColumns({"_size": F.size("embedding"), "_query": F.coalesce(is_query, F.lit(False))}))
    totals = rows.agg(F.count(F.lit(1)), F.count_if("_query")).first()
    blocks, parts = (max(1, math.ceil(n / most)) for n, most in zip(totals, (VECTORS_IN_BLOCK, QUERIES_IN_BLOCK)))
    spread = lambda n: F.pmod(F.xxhash64("vec_id"), F.lit(n)).cast("int")
    every = lambda n: F.explode(F.sequence(F.lit(0), F.lit(n - 1)))
    candidates = rows.withColumn("_block", spread(blocks)).withColumn("_part", every(parts)).drop("_query")
    queries = rows.where("_query").withColumn("_part", spread(parts)).withColumn("_block", every(blocks)).drop("_query")

    def search(asked: pd.DataFrame, block: pd.DataFrame) -> pd.DataFrame:
        if not len(asked) or not len(block):
            return pd.DataFrame({"query_id": [], "vec_id": [], "score": []})
        index = CollisionIndex(np.stack(block["embedding"].to_list()))
        ids, found = block["vec_id"].to_numpy(), []
        # One more than asked for: a query finds itself.
        for query, (near, scores) in zip(asked["vec_id"], index.search(np.stack(asked["embedding"].to_list()).astype(float), count + 1)):
            best = np.lexsort((ids[near], -scores))[:count + 1]
            found.append(pd.DataFrame({"query_id": query, "vec_id": ids[near[best]], "score": scores[best]}))
        found = pd.concat(found)
        return found[found["query_id"] != found["vec_id"]]

    keys = ["_size", "_block", "_part"]
    found = queries.groupBy(*keys).cogroup(candidates.groupBy(*keys)).applyInPandas(search, FOUND_SCHEMA)
    order = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return (found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= count)
            .select("query_id", "rank", "vec_id", "score"))
