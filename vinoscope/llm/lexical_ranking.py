"""Rank documents for search items by the terms they share, in integer arithmetic.

Terms are owned by stages, the rarest terms by the first. Items travel in
bundles: for every block of documents, a bundle carries the scores that its
items have gathered there (only documents that were hit) from one owner to the
next, where a cogroup adds what the owner's postings contribute. The first
stages decide most of the ranking, so that documents that can no longer reach
the best ones are left behind; this never changes the result.
"""

from __future__ import annotations

from collections import Counter, defaultdict
from collections.abc import Iterator
from functools import partial
from zlib import crc32

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ..session import new_output_dir, write_table

BEST = 10  # documents returned for an item
BUNDLE_ITEMS = 256
RARITY = [512, 64, 8]  # a term in fewer than one of so many documents belongs to the first, second, third stage; the rest to the last
SLOTS = 1 << 22  # bytes of the table that marks the items' terms by their checksum, whatever their number
FACTOR = 1_000_000  # no occurrence count lifts a term's contribution above this multiple of its weight
SEPARATED = bytes(c + 32 if 65 <= c <= 90 else c if c >= 128 or chr(c).isalnum() else 32 for c in range(256))
STATE = "bundle long, block long, item long, later array<long>, places binary, scores binary"


def terms(text: str | None) -> list[bytes]:
    """Runs of letters, digits and characters beyond ASCII, with A to Z in lower case, in UTF-8."""
    return (text or "").encode().translate(SEPARATED).split()


def search_items(items: DataFrame) -> DataFrame:
    """Distinct ``items`` (item_id, text) numbered in bundles, one row for each of their terms: bundle, item, item_id, term."""
    def split(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        number = TaskContext.get().partitionId() << 36
        for batch in batches:
            rows = [(item, item_id, term) for item, (item_id, text) in enumerate(zip(batch.column(0).to_pylist(), batch.column(1)), number)
                    for term in set(terms(text.as_py()))]
            number += len(batch)
            if rows:
                item, item_id, term = zip(*rows)
                yield pa.RecordBatch.from_arrays([pa.array([k // BUNDLE_ITEMS for k in item], pa.int64()), pa.array(item, pa.int64()),
                                                  pa.array(item_id, pa.int64()), pa.array(term, pa.binary())], names=["bundle", "item", "item_id", "term"])

    return items.select(F.col("item_id").cast("long"), "text").distinct().mapInArrow(split, "bundle long, item long, item_id long, term binary")


def marked_slots(wanted: DataFrame) -> bytes:
    """One byte for every checksum modulo ``SLOTS``, set where a term of ``wanted`` has it."""
    slots = np.zeros(SLOTS, dtype=np.uint8)
    found = wanted.select((F.crc32("term") % SLOTS).cast("int").alias("slot")).distinct().toPandas()  # SLOTS rows at most
    slots[found["slot"]] = 1
    return slots.tobytes()


def postings(docs: DataFrame, slots: bytes) -> DataFrame:
    """Where the marked terms occur: one row for each term and block of documents, and one without term for each block.

    A term's row holds places in the block, occurrences and document lengths.
    Places follow doc_id. The block's row holds its doc_ids in that order.
    ``docs`` counts documents (with the term, or with any), ``length`` all terms.
    """
    def index(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        block = TaskContext.get().partitionId() << 36
        for batch in batches:
            batch = batch.sort_by([("doc_id", "ascending")])  # without an id: last
            lengths, hits = np.zeros(len(batch), dtype=np.int32), defaultdict(list)
            for place, text in enumerate(batch.column(1)):
                found = terms(text.as_py())
                lengths[place] = len(found)
                for term, count in Counter(found).items():
                    if slots[crc32(term) % SLOTS]:
                        hits[term] += place, count
            pairs = [np.array(h, dtype=np.int32).reshape(-1, 2) for h in hits.values()]
            yield pa.RecordBatch.from_arrays(
                [pa.array([block] * (len(hits) + 1), pa.int64()), pa.array([None, *hits], pa.binary()),
                 pa.array([batch.column(0).to_pylist()] + [None] * len(hits), pa.list_(pa.int64())),
                 pa.array([None] + [p[:, 0].tobytes() for p in pairs], pa.binary()), pa.array([None] + [p[:, 1].tobytes() for p in pairs], pa.binary()),
                 pa.array([None] + [lengths[p[:, 0]].tobytes() for p in pairs], pa.binary()),
                 pa.array([np.count_nonzero(lengths)] + [len(p) for p in pairs], pa.int64()),
                 pa.array([lengths.sum(dtype=np.int64)] + [0] * len(pairs), pa.int64())],
                names=["block", "term", "doc_ids", "places", "counts", "lengths", "docs", "length"])
            block += 1

    return docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(
        index, "block long, term binary, doc_ids array<long>, places binary, counts binary, lengths binary, docs long, length long")


def best_places(scores: np.ndarray, later: int = 0) -> np.ndarray:
    """Places that can still be among the best once ``later`` more may be added to each score."""
    places = np.flatnonzero(scores)
    if len(places) > BEST:
        found = scores[places]
        places = places[found + later >= np.partition(found, -BEST)[-BEST]]
    return places


def ranked_documents(docs: DataFrame, items: DataFrame) -> DataFrame:
    """The ten best of ``docs`` (doc_id, text) for each of ``items`` (item_id, text): item_id, rank, doc_id, score.

    A term weighs ``floor(1000 ln((2N+2) / (2df+1)))``; a document adds that
    weight times ``10^9 tf div (1000 tf + 8m)`` for each term it shares, where
    ``m = 10 + 90 n N div L`` grows with its length n. Equal scores go by doc_id.

    Texts that are null or without terms match nothing. Items that repeat an id
    and a text count once; items that share an id only are ranked apart. Rows
    that repeat a doc_id are documents of their own, and those without an id
    come last among equals.
    """
    spark = docs.sparkSession
    keep = lambda table, name: write_table(table, new_output_dir(spark, name))
    wanted = keep(search_items(items), "search-items")
    found = keep(postings(docs, marked_slots(wanted)), "postings")
    totals = found.where("term IS NULL").agg(F.sum("docs"), F.sum("length")).first()
    n_docs, n_terms = totals[0] or 0, totals[1] or 1

    share = F.lit(n_docs) / F.col("df")
    frequencies = found.where("term IS NOT NULL").groupBy("term").agg(F.sum("docs").alias("df"))
    weighted = keep(wanted.join(frequencies, "term").select(
        "bundle", "item", "item_id", "term", F.floor(1000 * F.log((2 * F.lit(n_docs) + 2) / (2 * F.col("df") + 1))).alias("weight"),
        sum((share <= limit).cast("int") for limit in RARITY).alias("owner")), "weighted-terms")
    bundled = weighted.groupBy("bundle", "term", "owner", "weight").agg(F.collect_list("item").alias("items"))
    renamed = [F.col(c).alias(c) for c in ("bundle", "block")]  # columns of their own, so that both sides of a cogroup can be told apart
    postings_of = lambda owner: (found.join(bundled.where(F.col("owner") == owner), "term")
                                 .select(*renamed, "weight", "items", "places", "counts", "lengths"))

    def added(owner: int, state: pd.DataFrame, hits: pd.DataFrame) -> pd.DataFrame:
        gained = defaultdict(list)
        for hit in hits.itertuples():
            places, counts, lengths = (np.frombuffer(b, dtype=np.int32).astype(np.int64) for b in (hit.places, hit.counts, hit.lengths))
            m = 10 + 90 * lengths * n_docs // n_terms
            gain = hit.weight * (1_000_000_000 * counts // (1000 * counts + 8 * m))
            for item in hit.items:
                gained[item].append((places, gain))
        for row, (item, later, places, scores) in enumerate(zip(state["item"], state["later"], state["places"], state["scores"])):
            parts = [(np.frombuffer(places, dtype=np.int64), np.frombuffer(scores, dtype=np.int64)), *gained.get(item, [])]
            total = np.zeros(max((p.max(initial=-1) for p, _ in parts)) + 1, dtype=np.int64)
            for at, gain in parts:
                total[at] += gain  # a place occurs once in each part
            left = best_places(total, FACTOR * int(later[owner]))
            if owner == len(RARITY):
                left = left[np.argsort(-total[left], kind="stable")][:BEST]
            state.iat[row, 4], state.iat[row, 5] = left.astype(np.int64).tobytes(), total[left].tobytes()
        return state

    after = [F.sum(F.when(F.col("owner") > owner, F.col("weight")).otherwise(0)) for owner in range(len(RARITY) + 1)]
    members = weighted.groupBy("bundle", "item").agg(F.array(*after).alias("later"))
    blocks = found.join(bundled, "term").select("bundle", "block").distinct()
    state = blocks.join(members, "bundle").select("bundle", "block", "item", "later", F.lit(b"").alias("places"), F.lit(b"").alias("scores"))
    for owner in range(len(RARITY) + 1):
        hits = postings_of(owner).groupBy("bundle", "block")
        state = state.groupBy("bundle", "block").cogroup(hits).applyInPandas(partial(added, owner), STATE)

    def unpacked(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            places = [np.frombuffer(b.as_py(), dtype=np.int64) for b in batch.column(2)]
            repeat = np.repeat(np.arange(len(batch)), [len(p) for p in places])
            scores = b"".join(b.as_py() for b in batch.column(3))
            yield pa.RecordBatch.from_arrays([batch.column(0).take(pa.array(repeat)), batch.column(1).take(pa.array(repeat)),
                                              pa.array(np.concatenate([*places, np.zeros(0, np.int64)])), pa.array(np.frombuffer(scores, dtype=np.int64))],
                                             names=["block", "item", "place", "score"])

    best = (state.select("block", "item", "places", "scores").mapInArrow(unpacked, "block long, item long, place long, score long")
            .join(found.where("term IS NULL").select("block", "doc_ids"), "block")
            .select("item", "score", F.element_at("doc_ids", (F.col("place") + 1).cast("int")).alias("doc_id")))
    order = Window.partitionBy("item").orderBy(F.desc("score"), F.asc_nulls_last("doc_id"))
    ids = weighted.select("item", "item_id").distinct()
    return (best.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= BEST)
            .join(ids, "item").select("item_id", "rank", "doc_id", "score"))
