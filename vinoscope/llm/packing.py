"""Pack documents into fixed-length token sequences by cutting-stock column generation.

Documents are tokenized and cut at multiples of the sequence length. The
lengths of all pieces form a small histogram; a linear program over filling
patterns, whose columns a knapsack recursion prices, says how often to use each
pattern. Every piece is ranked within its length class, and its rank alone
decides which pattern and sequence takes it, so placing pieces is a join with a
small table. Tasks number their pieces as they cut them, so ranking moves no
token ids: these are shuffled once, into their sequences.
"""

from __future__ import annotations

import math
import os
from array import array
from collections import Counter
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from ..session import new_output_dir, write_table

SEQUENCE_TOKENS = 2048
CLASSES = 256  # length classes of the histogram: 8 tokens wide for sequences of 2,048
END_ID = 1
STORED_WORDS = 800_000
BROADCAST_COUNTS = 2_000_000  # piece counts are sent to all tasks up to here, beyond it the join shuffles
SEQUENCES_AT_ONCE = 1000
PIECE_SCHEMA = "doc_id long, start long, length long, doc_tokens long, size int, part int, number long, planes binary"
PLACES = ["doc_id", "start", "length", "doc_tokens", "offset"]
SEQUENCE_SCHEMA = f"sequence_id long, ids binary, pieces array<struct<{', '.join(f'{c}: long' for c in PLACES)}>>"


class WordIds(dict):
    """Token ids of words as bytes, two for each id, encoded when first asked for.

    The tokenizer lower-cases and never joins text across blanks or a closing
    full stop, so the ids of a text are those of its parts, one after another.
    The store is emptied when it holds ``STORED_WORDS`` words.
    """

    def __init__(self, path: str):
        super().__init__()
        self.tokenizer = Tokenizer.from_file(path)
        if self.tokenizer.get_vocab_size() > 1 << 16:
            raise ValueError(f"{path} has more than 65,536 tokens")
        self.model = self.tokenizer.model
        # Plain letters can go straight to the model if the steps before it leave them alone.
        self.direct = self._ids("reading") == self._model_ids("reading")

    def _ids(self, word: str) -> bytes:
        return array("H", self.tokenizer.encode(word, add_special_tokens=False).ids).tobytes()

    def _model_ids(self, word: str) -> bytes:
        return array("H", [token.id for token in self.model.tokenize(word)]).tobytes()

    def __missing__(self, word: str) -> bytes:
        lower = word.lower()
        if lower != word and "\u03a3" not in word:  # sigma has two lower-case forms
            ids = self[lower]
        elif word[-1:] in (".", ",") and word[:-1].isalpha():
            ids = self[word[:-1]] + self[word[-1]]
        elif self.direct and word.isascii() and word.isalpha():
            ids = self._model_ids(word)
        else:
            ids = self._ids(word)
        if len(self) >= STORED_WORDS:
            self.clear()
        self[word] = ids
        return ids

    def encode(self, text: str) -> bytes:
        return b"".join(map(self.__getitem__, text.replace("\n", " ").split(" ")))


_WORDS: dict[str, WordIds] = {}  # one per worker process


def byte_planes(ids: bytes) -> bytes:
    """16-bit numbers with all their first bytes first, then all second ones, which compress well."""
    return ids[::2] + ids[1::2]


def from_byte_planes(planes) -> np.ndarray:
    """The numbers in ``byte_planes``."""
    first, second = np.frombuffer(planes, dtype=np.uint8).reshape(2, -1).astype("<u4")
    return first + (second << 8)


def tokenized_pieces(docs: DataFrame, tokenizer_path: str, sequence_tokens: int = SEQUENCE_TOKENS) -> DataFrame:
    """Token pieces of at most ``sequence_tokens`` ids.

    A document is its ids followed by id 1. A null text counts as empty and
    gives that one id. ``size`` is the length class, ``number`` counts the
    pieces of one class in one task (``part``), and ``planes`` holds the ids in
    byte planes, which compress well.
    """
    width, unit = 2 * sequence_tokens, max(1, sequence_tokens // CLASSES)

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        if tokenizer_path not in _WORDS:
            _WORDS[tokenizer_path] = WordIds(tokenizer_path)
        words, end = _WORDS[tokenizer_path], array("H", [END_ID]).tobytes()
        part, seen = TaskContext.get().partitionId(), Counter()
        for batch in batches:
            rows = []
            for doc_id, text in zip(batch.column(0).to_pylist(), batch.column(1)):
                data = words.encode(text.as_py() or "") + end
                for at in range(0, len(data), width):
                    piece = data[at:at + width]
                    size = math.ceil(len(piece) / 2 / unit)
                    rows.append((doc_id, at // 2, len(piece) // 2, len(data) // 2, size, part, seen[size], byte_planes(piece)))
                    seen[size] += 1
            if rows:
                types = [pa.int64()] * 4 + [pa.int32()] * 2 + [pa.int64(), pa.binary()]
                yield pa.RecordBatch.from_arrays(
                    [pa.array(c, t) for c, t in zip(zip(*rows), types)],
                    names=["doc_id", "start", "length", "doc_tokens", "size", "part", "number", "planes"])

    return docs.select("doc_id", "text").mapInArrow(cut, PIECE_SCHEMA)


def _best_pattern(prices: np.ndarray, sizes: np.ndarray, capacity: int) -> tuple[float, np.ndarray]:
    """The pattern of highest total price whose sizes fit ``capacity`` (unbounded knapsack)."""
    value, choice = np.zeros(capacity + 1), np.full(capacity + 1, -1)
    for room in range(1, capacity + 1):
        value[room] = value[room - 1]
        fits = np.searchsorted(sizes, room, side="right")
        if fits:
            totals = prices[:fits] + value[room - sizes[:fits]]
            if totals[k := int(totals.argmax())] > value[room] + 1e-12:
                value[room], choice[room] = totals[k], k
    pattern, room = np.zeros(len(sizes)), capacity
    while room > 0:
        if choice[room] < 0:
            room -= 1
        else:
            pattern[choice[room]] += 1
            room -= sizes[choice[room]]
    return float(value[capacity]), pattern


def cutting_plan(demand: dict[int, int], capacity: int, gap: float = 1e-4) -> list[tuple[dict[int, int], int]]:
    """Filling patterns and how many sequences use each, covering ``demand`` exactly.

    ``demand`` maps piece sizes (1 to ``capacity``) to counts. Columns are
    added until the linear program is within ``gap``, or half a sequence, of its
    lower bound; whole
    parts of its solution are used as they are, and the few pieces left over by
    rounding are placed first-fit in order of size.
    """
    sizes = np.array(sorted(s for s, n in demand.items() if n > 0), dtype=np.int64)
    if not len(sizes):
        return []
    need = np.array([demand[s] for s in sizes.tolist()], dtype=float)
    need += np.random.default_rng(0).uniform(0, 1e-3, len(sizes))  # equal ratios could make the search circle
    basis = np.diag((capacity // sizes).astype(float))
    inverse, used = np.diag(1 / np.diag(basis)), need / np.diag(basis)
    for _ in range(200 * len(sizes)):
        prices = inverse.sum(axis=0)
        value, pattern = _best_pattern(prices, sizes, capacity)
        if value <= 1 + max(gap, 0.5 / used.sum()):
            break
        change = (inverse * pattern).sum(axis=1)
        ratios = np.where(change > 1e-9, used / np.where(change > 1e-9, change, 1), np.inf)
        out = int(ratios.argmin())
        basis[:, out] = pattern
        used = used - ratios[out] * change
        used[out] = ratios[out]
        used = np.maximum(used, 0)
        row = inverse[out] / change[out]
        inverse = inverse - change[:, None] * row
        inverse[out] = row
    plan, left = [], need.astype(np.int64)
    for k in range(len(sizes)):
        pattern = basis[:, k].astype(np.int64)
        items = pattern > 0
        times = int(min(math.floor(used[k] + 1e-6), (left[items] // pattern[items]).min()))
        if times > 0:
            plan.append((dict(zip(sizes[items].tolist(), pattern[items].tolist())), times))
            left = left - times * pattern
    bins: list[list] = []  # room left, pattern
    for size, n in sorted(zip(sizes.tolist(), left.tolist()), reverse=True):
        for _ in range(n):
            home = next((b for b in bins if b[0] >= size), None)
            if home is None:
                bins.append(home := [capacity, {}])
            home[0] -= size
            home[1][size] = home[1].get(size, 0) + 1
    return plan + [(pattern, 1) for _, pattern in bins]


def placed_pieces(pieces: DataFrame, sequence_tokens: int = SEQUENCE_TOKENS) -> DataFrame:
    """``pieces`` with ``sequence_id`` and their ``place`` in it, filling sequences with little padding.

    Needs the columns size, part and number of ``tokenized_pieces``; all others
    are carried along. Repeated and null document ids are placed like any other.
    The input is read several times and must be a written table.
    """
    spark = pieces.sparkSession
    capacity = sequence_tokens // max(1, sequence_tokens // CLASSES)
    counts = pieces.groupBy("size", "part").agg(F.count(F.lit(1)).alias("_n"))
    totals = counts.groupBy("size").agg(F.sum("_n").alias("n"), F.count(F.lit(1)).alias("parts")).collect()
    demand = {r["size"]: r["n"] for r in totals}
    spans, sequence, taken = [], 0, dict.fromkeys(demand, 0)
    for pattern, times in cutting_plan(demand, capacity):
        place = 0
        for size, each in pattern.items():
            spans.append((size, taken[size], taken[size] + times * each, each, sequence, place))
            taken[size] += times * each
            place += each
        sequence += times
    # At most one row for each length class in each of about 2 * CLASSES patterns.
    spans = spark.createDataFrame(spans, "size int, _from long, _to long, _each long, _sequence long, _place long")

    earlier = Window.partitionBy("size").orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    offsets = counts.select("size", "part", F.coalesce(F.sum("_n").over(earlier), F.lit(0)).alias("_before"))
    if sum(r["parts"] for r in totals) <= BROADCAST_COUNTS:
        offsets = F.broadcast(offsets)
    rank = F.col("number") + F.col("_before")
    return (pieces.join(offsets, ["size", "part"]).withColumn("_rank", rank)
            .join(F.broadcast(spans), "size")
            .where((F.col("_rank") >= F.col("_from")) & (F.col("_rank") < F.col("_to")))
            .withColumn("_rank", F.col("_rank") - F.col("_from"))
            .select(*pieces.columns, F.expr("_sequence + _rank div _each").alias("sequence_id"),
                    F.expr("_place + _rank % _each").alias("place")))


def _filled(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Sequences from their pieces, which come in order: sequence_id, doc_id, start, length, doc_tokens, planes."""
    keys, ids, places = [], [], []  # the last sequence may go on in the next batch

    def table() -> pa.RecordBatch:
        ends = np.cumsum([0] + [len(p) for p in places])
        columns = [pa.array(c, pa.int64()) for c in zip(*(row for rows in places for row in rows))]
        pieces = pa.ListArray.from_arrays(pa.array(ends, pa.int32()), pa.StructArray.from_arrays(columns, names=PLACES))
        return pa.RecordBatch.from_arrays([pa.array(keys, pa.int64()), pa.array([np.concatenate(i).tobytes() for i in ids], pa.binary()), pieces],
                                          names=["sequence_id", "ids", "pieces"])

    for batch in batches:
        for key, *piece, planes in zip(*(c.to_pylist() for c in batch.columns[:-1]), batch.column(batch.num_columns - 1)):
            if not keys or keys[-1] != key:
                if len(keys) == SEQUENCES_AT_ONCE:
                    yield table()
                    keys, ids, places = [], [], []
                keys.append(key)
                ids.append([])
                places.append([])
                offset = 0
            ids[-1].append(from_byte_planes(planes.as_buffer()))
            places[-1].append((*piece, offset))
            offset += piece[2]
    if keys:
        yield table()


def packed_sequences(docs: DataFrame, tokenizer_path: str | None = None) -> DataFrame:
    """Tokenize and pack all ``docs`` (doc_id, text); one row for each sequence.

    ``ids`` holds the sequence's token ids as little-endian 32-bit numbers,
    without padding. ``pieces`` says what they are, in order: doc_id, start (in
    the document), length, doc_tokens and offset (in the sequence). The
    tokenizer file defaults to ``word_bpe_49k.json`` in the folder that
    TOKENIZER_DIR names.
    """
    path = tokenizer_path or os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    pieces = write_table(tokenized_pieces(docs, path), new_output_dir(docs.sparkSession, "token-pieces"), compression="zstd")
    return (placed_pieces(pieces).repartition("sequence_id").sortWithinPartitions("sequence_id", "place")
            .select("sequence_id", "doc_id", "start", "length", "doc_tokens", "planes")
            .mapInArrow(_filled, SEQUENCE_SCHEMA))


def sequence_pieces(sequences: DataFrame) -> DataFrame:
    """Every piece in ``sequences`` with the CRC-32 of the ids that stand in its place."""
    own_ids = "substring(ids, cast(4 * p.offset + 1 as int), cast(4 * p.length as int))"
    return sequences.select("sequence_id", F.expr(
        f"inline(transform(pieces, p -> struct(p.doc_id, p.start, p.length, crc32({own_ids}) as ids_crc32, p.doc_tokens, p.offset)))")
    ).select("doc_id", "start", "length", "ids_crc32", "doc_tokens", "sequence_id", "offset")
