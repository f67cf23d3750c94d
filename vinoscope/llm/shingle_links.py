"""Group documents whose word shingles overlap, by T-occurrence search.

Documents with equal shingle sets are one set from the start. Sets that agree
on several min-hash keys meet in a group; within it an inverted index maps
shingles to sets. DivideSkip finds the partners of a set: its short inverted
lists are merged, sets that occur often enough there are looked up in the long
lists by binary search, and those that reach the required overlap are linked.

Two sets with a similarity of 0.8 miss each other in all groups with a
probability of about one in ten million; links that are found are exact.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..session import new_output_dir, write_table
from .group_links import group_components

WORDS = 5  # in a shingle
PERCENT = 80  # least intersection in percent of the union
KEYS, AGREED = 24, 8  # min-hash keys of a set, and how many of them some other set must share
BROADCAST_KEYS = 3_000_000  # ids or hashes, about 100 MB
PROBE_COST = 32  # looking a set up in a list costs as much as reading so many of its entries
SET_BYTES = 800  # what a set costs besides its shingles
PART_SIZE = 12_000_000  # bytes of shingle sets that one search compares
BASE = 0x9E3779B97F4A7C15  # odd, so it has an inverse modulo 2**64
FACTORS = np.random.default_rng(5).integers(0, 2**63, KEYS, dtype=np.uint64) * np.uint64(2) + np.uint64(1)


def _powers(base: int, count: int) -> np.ndarray:
    out = np.full(count, base, dtype=np.uint64)
    out[0] = 1
    return np.multiply.accumulate(out)


def mixed(x: np.ndarray) -> np.ndarray:
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def shingle_sets(texts: Iterator[str | None], words: int = WORDS) -> Iterator[np.ndarray]:
    """Sorted 64-bit hashes of each text's distinct shingles of so many ``words``.

    Letters A to Z count as lower case and ASCII white space separates words. A
    text with fewer words has them all as its only shingle; one without words
    has none.
    """
    up = down = np.zeros(0, dtype=np.uint64)
    for text in texts:
        data = b" ".join((text or "").encode().lower().split())
        if not data:
            yield np.zeros(0, dtype=np.uint64)
            continue
        if len(data) >= len(up):
            size = max(1 << 16, 2 * len(data))
            up, down = _powers(BASE, size), _powers(pow(BASE, -1, 2**64), size)
        chars = np.frombuffer(data, dtype=np.uint8)
        blanks = np.flatnonzero(chars == 32)
        sums = np.zeros(len(data) + 1, dtype=np.uint64)
        np.cumsum((chars + np.uint64(1)) * up[:len(data)], out=sums[1:])
        begins, ends = np.append(0, blanks + 1), np.append(blanks, len(data))
        if len(begins) > words:
            begins, ends = begins[:1 - words], ends[words - 1:]
        else:
            begins, ends = begins[:1], ends[-1:]
        yield np.unique(mixed((sums[ends] - sums[begins]) * down[begins]))


def set_name(shingles: np.ndarray) -> int:
    """One number for a whole set."""
    return int(mixed(shingles * FACTORS[0]).sum(dtype=np.uint64).view(np.int64))


def set_digests(docs: DataFrame) -> DataFrame:
    """For every document the size, identity and min-hash keys of its shingle set, and a hash of its text."""
    def digest(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sizes, names, keys = [], [], []
            for shingles in shingle_sets(t.as_py() for t in batch.column(2)):
                sizes.append(len(shingles))
                names.append(set_name(shingles))
                keys.append((shingles[:, None] * FACTORS).min(axis=0).view(np.int64) if len(shingles) else None)
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), batch.column(1), pa.array(sizes, pa.int64()), pa.array(names, pa.int64()), pa.array(keys, pa.list_(pa.int64()))],
                names=["doc_id", "text_hash", "n_shingles", "set_id", "keys"])

    return docs.select(F.col("doc_id").cast("long"), F.xxhash64("text"), "text").mapInArrow(
        digest, "doc_id long, text_hash long, n_shingles long, set_id long, keys array<long>")


def sent_if_small(keys: DataFrame) -> DataFrame:
    """``keys`` for every task if there are few enough, so that a join leaves the texts where they are; else a join shuffles."""
    return F.broadcast(keys) if keys.count() <= BROADCAST_KEYS else keys


def stored_sets(docs: DataFrame, wanted: DataFrame, words: int = WORDS) -> DataFrame:
    """Shingle sets of the documents that ``wanted`` (first_id) names: set_id, data."""
    def shingles(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = list(shingle_sets((t.as_py() for t in batch.column(0)), words))
            yield pa.RecordBatch.from_arrays([pa.array([set_name(s) for s in found], pa.int64()), pa.array([s.tobytes() for s in found], pa.binary())],
                                             names=["set_id", "data"])

    wanted = wanted.select(F.col("first_id").cast("long").alias("first_id")).distinct()
    texts = docs.join(sent_if_small(wanted), F.col("doc_id").eqNullSafe(F.col("first_id")), "left_semi").select("text")
    return write_table(texts.mapInArrow(shingles, "set_id long, data binary").dropDuplicates(["set_id"]), new_output_dir(docs.sparkSession, "shingles"))


class ShingleIndex:
    """Inverted lists of the sets in a group, one after another in flat arrays."""

    def __init__(self, items: list[bytes]):
        sets = [np.frombuffer(data, dtype=np.uint64) for data in items]
        self.sizes = np.array([len(s) for s in sets])
        self.begins = np.append(0, np.cumsum(self.sizes))
        self.lists, self.lengths = np.unique(np.concatenate(sets), return_inverse=True, return_counts=True)[1:]
        self.starts = np.append(0, np.cumsum(self.lengths))
        self.entries = np.sort(self.lists * len(sets) + np.repeat(np.arange(len(sets)), self.sizes))
        self.owners = self.entries % len(sets)

    def occurrences(self, lists: np.ndarray) -> np.ndarray:
        """How often every set occurs in ``lists``."""
        spans = zip(self.starts[lists].tolist(), self.lengths[lists].tolist())
        return np.bincount(np.concatenate([self.owners[k:k + n] for k, n in spans]), minlength=len(self.sizes))

    def linked_to(self, item: int) -> np.ndarray:
        """Other sets that are similar to that of ``item``, by DivideSkip."""
        size, lists = self.sizes[item], self.lists[self.begins[item]:self.begins[item + 1]]
        lists = lists[np.argsort(self.lengths[lists], kind="stable")]
        least = -(-PERCENT * size // 100)  # a partner shares so many shingles at least
        short, long = lists[:size - least + 1], lists[size - least + 1:]
        short = short[self.lengths[short] > 1]
        if not len(short):
            return short
        hits = self.occurrences(short)
        needed = -(-PERCENT * (size + self.sizes) // (100 + PERCENT))  # shared shingles that make two sets similar
        others = np.flatnonzero((hits > 0) & (hits + len(long) >= needed) & (needed <= np.minimum(size, self.sizes)))
        others = others[others != item]
        if PROBE_COST * len(others) * len(long) < self.lengths[long].sum():
            probes = others[:, None] + long * len(self.sizes)
            at = np.minimum(np.searchsorted(self.entries, probes), len(self.entries) - 1)
            more = np.count_nonzero(self.entries[at] == probes, axis=1)
        else:  # so many sets are left that reading the long lists is cheaper than looking each set up
            more = self.occurrences(long)[others] if len(long) else 0
        return others[hits[others] + more >= needed[others]]


def document_groups(docs: DataFrame) -> DataFrame:
    """Every row of ``docs`` (doc_id, text) with text_hash, n_shingles, component (null without words) and component_id."""
    keep = lambda table, name: write_table(table, new_output_dir(docs.sparkSession, name))
    digests = keep(set_digests(docs), "set-digests")
    sets = keep(digests.where("n_shingles > 0").groupBy("set_id").agg(
        F.min("doc_id").alias("first_id"), F.first("n_shingles").alias("n_shingles"), F.first("keys").alias("keys")), "sets")

    # Each key value is led by its smallest set; a set meets others where it shares enough keys.
    keyed = sets.select("set_id", F.posexplode("keys").alias("place", "key"))
    leaders = keyed.groupBy("place", "key").agg(F.min("set_id").alias("leader"), F.count(F.lit(1)).alias("n")).where("n > 1").drop("n")
    met = (keyed.join(leaders, ["place", "key"]).groupBy("set_id").agg(F.count(F.lit(1)).alias("n"), F.collect_set("leader").alias("leaders"))
           .where(F.col("n") >= AGREED).select("set_id", F.explode("leaders").alias("leader")))
    members = keep(met.union(met.select("leader", "leader")).distinct().join(sets.drop("keys"), "set_id")
                   .withColumn("size", 8 * F.col("n_shingles") + SET_BYTES), "groups")
    component = group_components(members.select("set_id", "leader", "size"), stored_sets(docs, members), ShingleIndex, PART_SIZE)
    return named_groups(digests, sets, component)


def named_groups(digests: DataFrame, sets: DataFrame, component: DataFrame) -> DataFrame:
    """``digests`` with the component of their set and the smallest doc_id in it."""
    named = sets.join(component, "set_id", "left").select("set_id", "first_id", F.coalesce("component", "set_id").alias("component"))
    lowest = named.groupBy("component").agg(F.min("first_id").alias("component_id"))
    named = named.join(lowest, "component").select("set_id", "component", "component_id")
    wordless = digests.where("n_shingles = 0").withColumns({"component": F.lit(None).cast("long"), "component_id": F.col("doc_id")})
    return digests.where("n_shingles > 0").join(named, "set_id").unionByName(wordless)


def similar_documents(docs: DataFrame) -> DataFrame:
    """Component of every document in ``docs`` (doc_id, text): doc_id, n_shingles, component_id.

    ``component_id`` is the smallest doc_id that links lead to, the document's
    own included. Documents without words are linked with nothing, not even
    with each other; repeated rows are returned as often as they occur.
    """
    return document_groups(docs).select("doc_id", "n_shingles", "component_id")


def one_of_each_group(docs: DataFrame) -> DataFrame:
    """``docs`` with a single row of every group of near copies, the one with the smallest doc_id.

    All columns are kept. Rows are judged by their text, so a doc_id that occurs
    with texts of two groups can stay for one and go for the other. A row
    without an id stays only where its group has none with an id; documents
    without words all stay.
    """
    keep = lambda table, name: write_table(table, new_output_dir(docs.sparkSession, name))
    row = [F.coalesce("doc_id", F.lit(2**63 - 1)).alias("row_id"), F.col("text_hash").alias("row_hash")]
    groups = keep(document_groups(docs).where("component IS NOT NULL").groupBy("component", *row).agg(F.count(F.lit(1)).alias("n")), "near-copies")
    first = groups.groupBy("component").agg(F.min(F.struct("row_id", "row_hash")).alias("first"), F.sum("n").alias("total")).where("total > 1")
    copies = groups.join(first, "component").withColumn("stays", (F.col("first.row_id") == F.col("row_id")) & (F.col("first.row_hash") == F.col("row_hash")))
    copies = keep(copies.where("NOT stays OR n > 1").select("row_id", "row_hash", "stays"), "copied-rows")
    own = [F.coalesce(F.col("doc_id").cast("long"), F.lit(2**63 - 1)), F.xxhash64("text")]
    same = (own[0] == F.col("row_id")) & (own[1] == F.col("row_hash"))
    repeated = docs.join(sent_if_small(copies.where("stays")), same, "left_semi").dropDuplicates(["doc_id", "text"])
    return docs.join(sent_if_small(copies), same, "left_anti").unionByName(repeated)
