"""How quality filters interact: what each removes, in every order of applying them.

One pass over the texts marks which filters a document fails. Documents are then
counted by part and by that pattern of failures, which gives every part a tensor
with one axis of two (pass, fail) for each filter. What a step keeps, removes or
finds already removed is a contraction of that tensor: every axis is selected at
pass, at fail, or summed over both.
"""

from __future__ import annotations

import hashlib
import re
from collections.abc import Iterator
from itertools import permutations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

FILTERS = "ABCDE"  # short, repetitive, shouting, symbols, copy of an earlier document
LEAST_WORDS = 200
DISTINCT_PERCENT = 50  # least share of distinct words
CAPITAL_PERCENT = 3  # largest share of A to Z among all characters
SYMBOLS = re.compile(rb"[#$%&*|]")
PASS, FAIL, ALL = (1, 0), (0, 1), (1, 1)
NO_ID = 2**63 - 1  # documents without an id come after all others
MEASURES = ["kept", "removed", "redundant", "unique_fails", "good_lost", "toxic_lost", "shapley"]


def text_failures(data: bytes) -> int:
    """Filters A to D that a text in UTF-8 fails, as bits from the lowest."""
    words, chars = data.split(), np.frombuffer(data, np.uint8)
    capitals = np.count_nonzero((chars >= 65) & (chars <= 90))
    points = np.count_nonzero((chars & 0xC0) != 0x80)
    return ((len(words) < LEAST_WORDS) | (100 * len(set(words)) < DISTINCT_PERCENT * len(words)) << 1
            | (100 * capitals > CAPITAL_PERCENT * points) << 2 | (SYMBOLS.search(data) is not None) << 3)


def failure_counts(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """Documents by part and pattern of failures: part, pattern, n, good, toxic.

    Equal texts are counted together before they meet, so a text that a third of
    all documents share costs no task more than a few rows from each other task.
    """
    def judged(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = [(t.as_py() or "").encode() for t in batch.column(2)]
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), batch.column(1), pa.array([hashlib.blake2b(t, digest_size=16).digest() for t in texts], pa.binary()),
                 pa.array([text_failures(t) for t in texts], pa.int32())], names=["id", "part", "digest", "pattern"])

    known = labels.groupBy(F.col("doc_id").alias("id")).agg(
        F.max((F.col("quality") == 1).cast("long")).alias("good"), F.max((F.col("toxic") == 1).cast("long")).alias("toxic"))
    sums = [F.sum(c).alias(c) for c in ("n", "good", "toxic")]
    rows = (docs.select(F.col("doc_id").cast("long"), F.coalesce("lang", F.lit("")), "text")
            .mapInArrow(judged, "id long, part string, digest binary, pattern int").join(known, "id", "left")
            .select(F.coalesce("id", F.lit(NO_ID)).alias("id"), "part", "digest", "pattern", F.lit(1).alias("n"),
                    F.coalesce("good", F.lit(0)).alias("good"), F.coalesce("toxic", F.lit(0)).alias("toxic")))
    text = ["digest", "part", "pattern"]
    copies = (rows.groupBy(*text, "id").agg(*sums)
              .groupBy(*text).agg(*sums, F.min(F.struct("id", "n", "good", "toxic")).alias("first")))
    first_id = copies.groupBy("digest").agg(F.min("first.id").alias("first_id"))
    leads = F.col("first.id") == F.col("first_id")
    first = {c: F.when(leads, F.col(f"first.{c}")).otherwise(0) for c in ("n", "good", "toxic")}
    copied = 1 << FILTERS.index("E")
    both = F.explode(F.array(
        F.struct(F.col("pattern"), *[v.alias(c) for c, v in first.items()]),
        F.struct((F.col("pattern") + copied).alias("pattern"), *[(F.col(c) - v).alias(c) for c, v in first.items()])))
    return copies.join(first_id, "digest").select("part", both.alias("cell")).select("part", "cell.*").groupBy("part", "pattern").agg(*sums)


def order_selectors(count: int) -> tuple[list[tuple[int, ...]], dict[str, np.ndarray]]:
    """All orders of ``count`` filters and, for every order and step, what is selected along each axis."""
    orders, chosen = list(permutations(range(count))), {"kept": [], "removed": [], "failing": [], "unique_fails": []}
    for order in orders:
        for step, own in enumerate(order):
            before = order[:step]
            chosen["kept"].append([PASS if k in before or k == own else ALL for k in range(count)])
            chosen["removed"].append([FAIL if k == own else PASS if k in before else ALL for k in range(count)])
            chosen["failing"].append([FAIL if k == own else ALL for k in range(count)])
            chosen["unique_fails"].append([FAIL if k == own else PASS for k in range(count)])
    return orders, {name: np.array(axes, dtype=np.int64) for name, axes in chosen.items()}


def contracted(tensors: np.ndarray, selectors: np.ndarray) -> np.ndarray:
    """Sums of ``tensors`` (part, 2, 2, ...) under every selector (step, axis, 2): part x step."""
    axes = "abcdefgh"[:selectors.shape[1]]
    return np.einsum(f"p{axes},{','.join('s' + a for a in axes)}->ps", tensors, *selectors.transpose(1, 0, 2), optimize=True)


def audited_orders(counts: DataFrame, filters: str = FILTERS) -> DataFrame:
    """Effect of each filter at each step of every order: one row per part, order and step.

    ``counts`` has part, pattern (bit k set: filter k fails), n, good and toxic.
    ``shapley`` is what the step's filter removes, summed over all orders.
    """
    orders, selectors = order_selectors(len(filters))
    names = ["".join(filters[k] for k in order) for order in orders for _ in order]
    steps = [step for order in orders for step in range(1, len(order) + 1)]
    own = np.array([k for order in orders for k in order])

    def contract(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part, cells in zip(batch.column(0), batch.column(1)):
                tensors = np.zeros((3, 2 ** len(filters)), dtype=np.int64)
                for cell in cells.as_py():
                    tensors[:, cell["pattern"]] = cell["n"], cell["good"], cell["toxic"]
                # The highest bit is the first axis of a reshaped array, so the axes are turned round.
                tensors = tensors.reshape(3, *[2] * len(filters)).transpose(0, *range(len(filters), 0, -1))
                found = {name: contracted(tensors, chosen) for name, chosen in selectors.items()}
                removed = found["removed"]
                values = [found["kept"][0], removed[0], found["failing"][0] - removed[0], found["unique_fails"][0], removed[1], removed[2],
                          np.bincount(own, removed[0]).astype(np.int64)[own]]
                yield pa.RecordBatch.from_arrays(
                    [pa.array([part.as_py()] * len(names), pa.string()), pa.array(names), pa.array(steps, pa.int32()), *map(pa.array, values)],
                    names=["part", "filter_order", "step", *MEASURES])

    cells = counts.groupBy("part").agg(F.collect_list(F.struct("pattern", "n", "good", "toxic")).alias("cells"))
    return cells.mapInArrow(contract, "part string, filter_order string, step int, " + ", ".join(f"{m} long" for m in MEASURES))


def audited_filters(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """Audit of the five filters over ``docs`` (doc_id, text, lang) with ``labels`` (doc_id, quality, toxic).

    Filters: A fewer than 200 words, B under half of the words distinct, C over
    3 % capitals, D any of ``#$%&*|``, E the text of a smaller doc_id. A null
    text counts as empty and a null language as the part with an empty name.
    Documents without an id have no label and come after all others; rows that
    share an id and a text are no copies of each other. Labels that repeat an id
    count as one. No documents give no rows.
    """
    return audited_orders(failure_counts(docs, labels))
