"""Latest row per listing, in one pass or merged batch by batch.

The newest scrape wins with ``max_by(row, scraped_at)``: an aggregate that is
combined map-side, so each task ships at most one row per listing and a hot
listing never gathers its history in one place.
"""

from __future__ import annotations

import json
import uuid
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from vinoscope.operators.commits import HadoopFiles

BATCH_NAME, BATCH_NUMBER = "_batch_name", "_batch_number"

def latest_rows(df: DataFrame, key: str = "listing_id", order: str = "scraped_at") -> DataFrame:
    """One row per ``key``: the row with the greatest ``order``.

    Rows sharing ``key`` and ``order`` are identical in the listing table, so
    the choice is unique. A listing whose rows all lack ``order`` keeps one.
    """
    columns = df.columns
    others = [c for c in columns if c != key]
    # A struct is never null, so a row without ``order`` counts as the oldest.
    latest = df.groupBy(key).agg(F.max_by(F.struct(*others), F.struct(order)).alias("row"))
    return latest.select(key, *[F.col("row")[c].alias(c) for c in others]).select(*columns)


class SnapshotStore:
    """A latest-row snapshot kept under a folder, merged on read.

    Each committed batch adds a part holding that batch's rows; the snapshot
    is :func:`latest_rows` over the live parts, which is the same as merging
    every batch in turn because newest-wins is associative. After
    ``compact_after`` parts the live parts are rewritten as one base part, so
    reads stay cheap while a batch only ever writes its own rows.

    ``_log/<seq>.json`` records, after each commit, the live parts and every
    committed batch. Every part goes to a new folder and a commit becomes
    visible by renaming its log entry into place, so a stop before that
    leaves the previous state current, the batch is redone into a fresh
    folder, and a committed batch is skipped when seen again.
    """

    def __init__(self, spark: SparkSession, root: str, schema: T.StructType,
                 key: str = "listing_id", order: str = "scraped_at", compact_after: int = 32):
        self.spark = spark
        self.root = root.rstrip("/")
        self.schema = schema
        self.key = key
        self.order = order
        self.compact_after = compact_after
        self.files = HadoopFiles(spark, self.root)
        self._made_here: set[str] = set()
        self._state = self._read_state()

    # -- log ---------------------------------------------------------------
    def _read_state(self) -> dict:
        entries = [n for n in self.files.names(f"{self.root}/_log") if n.endswith(".json")]
        if not entries:
            return {"seq": 0, "parts": [], "batches": []}
        return json.loads(self.files.read_text(f"{self.root}/_log/{entries[-1]}"))

    def _commit(self, state: dict) -> None:
        if not self.files.publish(f"{self.root}/_log/{state['seq']:010d}.json", json.dumps(state)):
            raise RuntimeError(f"snapshot log entry {state['seq']} was committed by another writer")
        self._state = state

    # -- reads ---------------------------------------------------------------
    @property
    def committed_batches(self) -> list[str]:
        return list(self._state["batches"])

    def _read_parts(self, parts: Sequence[str]) -> DataFrame:
        paths = [f"{self.root}/{p}" for p in parts]
        return self.spark.read.schema(self.schema).parquet(*paths)

    def current(self) -> DataFrame:
        """The snapshot after the last committed batch (empty before the first)."""
        parts = self._state["parts"]
        if not parts:
            return self.spark.createDataFrame([], self.schema)
        if len(parts) == 1 and parts[0].startswith("base-"):
            return self._read_parts(parts)  # one row for each key already
        return latest_rows(self._read_parts(parts), self.key, self.order)

    # -- writes --------------------------------------------------------------
    def merge(self, batch: DataFrame, batch_id: str) -> bool:
        """Merge one batch; returns False when ``batch_id`` was already committed."""
        if batch_id in self._state["batches"]:
            return False
        seq = self._state["seq"] + 1
        part = f"part-{seq:010d}-{uuid.uuid4().hex[:12]}"
        # The part keeps the batch as it came; newest-wins is applied on read
        # and at compaction, so committing a batch needs no shuffle.
        batch.select(*self.schema.fieldNames()).write.mode("errorifexists").parquet(f"{self.root}/{part}")
        self._made_here.add(part)
        parts = [*self._state["parts"], part]
        self._commit({"seq": seq, "parts": parts, "batches": [*self._state["batches"], batch_id]})
        if len(parts) > self.compact_after:
            self.compact()
        return True

    def merge_each(self, df: DataFrame, batch_column: str, names: Sequence[str]) -> None:
        """Merge the batches ``names`` of ``df`` in this order; those already committed are skipped.

        One pass over ``df`` writes every batch to a folder of its own. Each is
        then committed by itself, so a stop in between loses no committed batch.
        """
        done = set(self._state["batches"])
        pending = [name for name in names if name not in done]
        if not pending:
            return
        numbers = self.spark.createDataFrame(list(zip(pending, range(len(pending)))), [BATCH_NAME, BATCH_NUMBER])
        stage = f"batches-{self._state['seq'] + 1:010d}-{uuid.uuid4().hex[:12]}"
        rows = (df.join(F.broadcast(numbers), F.col(batch_column) == F.col(BATCH_NAME))  # a row for each batch
                .select(*self.schema.fieldNames(), BATCH_NUMBER).hint("rebalance", BATCH_NUMBER))
        rows.write.mode("errorifexists").partitionBy(BATCH_NUMBER).parquet(f"{self.root}/{stage}")
        for number, name in enumerate(pending):
            part = f"{stage}/{BATCH_NUMBER}={number}"
            self._made_here.add(part)
            self._commit({"seq": self._state["seq"] + 1, "parts": [*self._state["parts"], part],
                          "batches": [*self._state["batches"], name]})
        if len(self._state["parts"]) > self.compact_after:
            self.compact()

    def compact(self) -> None:
        """Rewrite the live parts as one base part."""
        old = list(self._state["parts"])
        if len(old) <= 1:
            return
        seq = self._state["seq"] + 1
        base = f"base-{seq:010d}-{uuid.uuid4().hex[:12]}"
        self.current().write.mode("errorifexists").parquet(f"{self.root}/{base}")
        self._made_here.add(base)
        self._commit({"seq": seq, "parts": [base], "batches": self._state["batches"]})
        # Only parts written by this store object in this run are removed.
        for p in old:
            if p in self._made_here:
                self.files.delete_own(f"{self.root}/{p}")
                self._made_here.discard(p)


def upsert_by_batches(spark: SparkSession, df: DataFrame, batch_column: str,
                      store_root: str, key: str = "listing_id",
                      order: str = "scraped_at") -> DataFrame:
    """Merge ``df`` into a snapshot one ``batch_column`` value at a time, ascending.

    Committed batches are skipped, so a rerun after a stop resumes at the
    first uncommitted batch and rerunning a committed batch changes nothing.
    Only the list of batch names (weekly files) is collected.
    """
    store = SnapshotStore(spark, store_root, df.schema, key, order)
    names = df.where(F.col(batch_column).isNotNull()).select(batch_column).distinct().orderBy(batch_column)
    store.merge_each(df, batch_column, [r[0] for r in names.collect()])
    return store.current()
