"""Near copies by a Hamming join of min-hash signatures.

A signature keeps 16 bits of each of 80 min-hashes; two signatures are as far
apart as the number of hashes in which they differ. They are cut into 16 chunks
of five hashes. Signatures that differ in 31 hashes or fewer have at most one
difference in some chunk, so they share one of the keys made by leaving out each
hash of a chunk in turn: no such pair can be missed. Signatures that share keys
are grouped and compared, and full shingle sets decide within the groups of near
signatures.

Two sets with a similarity of exactly 0.8 differ in more than 31 hashes about
three times in 100,000; the higher the similarity, the rarer that is.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..session import new_output_dir, write_table
from .group_links import group_components
from .shingle_links import PART_SIZE, SET_BYTES, ShingleIndex, mixed, named_groups, set_name, shingle_sets, stored_sets

WORDS = 2  # in a shingle
CHUNKS, WIDTH = 16, 5
HASHES = CHUNKS * WIDTH
NEAR = 2 * CHUNKS - 1  # differences at which some chunk must have at most one
FACTORS = np.random.default_rng(12).integers(0, 2**63, HASHES, dtype=np.uint64) * np.uint64(2) + np.uint64(1)
SIGNATURE_PART = 8_000 * 2 * HASHES  # bytes of signatures that one search compares
BLOCK = 1 << 14  # shingles hashed at once


def signature(shingles: np.ndarray) -> np.ndarray:
    """16 bits of every min-hash of a set that is not empty."""
    least = np.full(HASHES, 2**64 - 1, dtype=np.uint64)
    for at in range(0, len(shingles), BLOCK):
        np.minimum(least, (shingles[at:at + BLOCK, None] * FACTORS).min(axis=0), out=least)
    return (least >> np.uint64(24)).astype(np.uint16)


def chunk_keys(signatures: np.ndarray) -> np.ndarray:
    """Keys of signatures (n, HASHES): for every chunk, its hashes with each one left out in turn."""
    chunks, keys = signatures.reshape(len(signatures), CHUNKS, WIDTH).astype(np.uint64), []
    for left_out in range(WIDTH):
        rest = np.delete(chunks, left_out, axis=2)
        packed = (rest << np.arange(0, 64, 16, dtype=np.uint64)).sum(axis=2, dtype=np.uint64)
        keys.append(mixed(packed) + mixed(np.arange(CHUNKS, dtype=np.uint64) * np.uint64(WIDTH) + np.uint64(left_out + 1)))
    return np.concatenate(keys, axis=1)


class SignatureIndex:
    """Signatures of a group, compared with each other."""

    def __init__(self, items: list[bytes]):
        self.rows = np.frombuffer(b"".join(items), dtype=np.uint16).reshape(-1, HASHES)

    def linked_to(self, item: int) -> np.ndarray:
        return np.flatnonzero(np.count_nonzero(self.rows != self.rows[item], axis=1) <= NEAR)


def near_signature_groups(sets: DataFrame) -> DataFrame:
    """Groups of ``sets`` (set_id, data) that near signatures connect: set_id, component."""
    def keys(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for at in range(0, len(batch), 1_000):
                names, data = batch.column(0)[at:at + 1_000], batch.column(1)[at:at + 1_000]
                found = chunk_keys(np.frombuffer(b"".join(data.to_pylist()), dtype=np.uint16).reshape(-1, HASHES))
                yield pa.RecordBatch.from_arrays([pa.array(np.repeat(names.to_numpy(), HASHES)), pa.array(found.ravel().view(np.int64))],
                                                 names=["set_id", "key"])

    keyed = sets.select("set_id", "data").mapInArrow(keys, "set_id long, key long")
    leaders = keyed.groupBy("key").agg(F.min("set_id").alias("leader"), F.count(F.lit(1)).alias("n")).where("n > 1").drop("n")
    members = keyed.join(leaders, "key").select("set_id", "leader", F.lit(2 * HASHES).alias("size")).distinct()
    return group_components(members, sets, SignatureIndex, SIGNATURE_PART)


def near_copy_groups(docs: DataFrame) -> DataFrame:
    """Group of every document in ``docs`` (doc_id, text): doc_id, n_shingles, component_id, kept.

    Documents are linked when their two-word shingles overlap by 80 % of their
    union. ``component_id`` is the smallest doc_id that links lead to, the
    document's own included, and ``kept`` marks the documents that have it.
    A text of one word is one shingle; those without words are linked with
    nothing. Repeated rows are returned as often as they occur. Documents
    without an id take part; they are not kept, and their group is null where
    none of its documents has an id.
    """
    keep = lambda table, name: write_table(table, new_output_dir(docs.sparkSession, name))

    def digest(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = list(shingle_sets((t.as_py() for t in batch.column(1)), WORDS))
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), pa.array([len(s) for s in found], pa.int64()), pa.array([set_name(s) for s in found], pa.int64()),
                 pa.array([signature(s).tobytes() if len(s) else None for s in found], pa.binary())],
                names=["doc_id", "n_shingles", "set_id", "data"])

    ids = docs.select(F.col("doc_id").cast("long"), "text")
    digests = keep(ids.mapInArrow(digest, "doc_id long, n_shingles long, set_id long, data binary"), "signatures")
    sets = keep(digests.where("n_shingles > 0").groupBy("set_id").agg(
        F.min("doc_id").alias("first_id"), F.first("n_shingles").alias("n_shingles"), F.first("data").alias("data")), "sets")
    near = near_signature_groups(sets)

    members = near.join(sets, "set_id").select("set_id", F.col("component").alias("leader"), (8 * F.col("n_shingles") + SET_BYTES).alias("size"), "first_id")
    component = group_components(members.drop("first_id"), stored_sets(ids, members, WORDS), ShingleIndex, PART_SIZE)
    return named_groups(digests, sets, component).select(
        "doc_id", "n_shingles", "component_id", F.coalesce(F.col("doc_id") == F.col("component_id"), F.lit(False)).alias("kept"))
