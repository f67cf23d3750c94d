"""Find benchmark passages in documents, exact or with a few edits.

A passage with at most ``k`` edits, cut into ``k + 1`` pieces, keeps at least
one piece unchanged. One automaton finds all pieces of all benchmark items in a
single pass over a text; around each hit, Myers' bit-parallel algorithm gives
the edit distance of the whole item. Short items are phrases that
clean text may nearly hold too, so they count only word for word.

Both sides are compared in lower case with single blanks.
"""

from __future__ import annotations

from collections.abc import Iterator

import ahocorasick
import pyarrow as pa
from pyspark.sql import DataFrame

EDITS_PER_HUNDRED = 5  # allowed edits for each hundred characters of an item
LEAST_CHARS = 40  # shorter items must occur unchanged, as whole words
BLOCK_CHARS = 4_000_000  # benchmark text that tasks search for at once
LEAK_SCHEMA = "doc_id long, item_id long, distance int, at long"


def normalized(text: str | None) -> str:
    return " ".join((text or "").lower().split())


def edit_match(pattern: str, text: str) -> tuple[int, int]:
    """Least edit distance of ``pattern`` to any part of ``text``, and where that part ends."""
    masks: dict[str, int] = {}
    for k, char in enumerate(pattern):
        masks[char] = masks.get(char, 0) | 1 << k
    full, top = (1 << len(pattern)) - 1, 1 << len(pattern) - 1
    plus, minus, score = full, 0, len(pattern)
    best, end = score, 0
    for at, char in enumerate(text, 1):
        equal = masks.get(char, 0)
        diagonal = (((equal & plus) + plus) ^ plus) | equal | minus
        up, down = minus | (full & ~(diagonal | plus)), plus & diagonal
        score += bool(up & top) - bool(down & top)
        if score < best:
            best, end = score, at
        up, down = up << 1 & full, down << 1 & full
        plus, minus = down | (full & ~(diagonal | up)), up & diagonal
    return best, end


def whole_words(text: str, begin: int, end: int) -> bool:
    """Whether a part of ``text`` neither begins nor ends inside a word."""
    return not (begin and text[begin - 1].isalnum()) and not text[end:end + 1].isalnum()


class PassageIndex:
    """Pieces of benchmark items in one Aho-Corasick automaton."""

    def __init__(self, items: list[tuple[int, str]], edits_per_hundred: int = EDITS_PER_HUNDRED):
        self.items, self.pieces = [], ahocorasick.Automaton()
        for item_id, text in items:
            edits = len(text) * edits_per_hundred // 100 if len(text) >= LEAST_CHARS else 0
            number, cuts = len(self.items), [len(text) * k // (edits + 1) for k in range(edits + 2)]
            self.items.append((item_id, text, edits))
            for begin, end in zip(cuts, cuts[1:]):
                owners = self.pieces.get(text[begin:end], [])
                self.pieces.add_word(text[begin:end], [*owners, (number, end)])
        if self.items:
            self.pieces.make_automaton()

    def leaks(self, text: str | None) -> Iterator[tuple[int, int, int]]:
        """Item, distance and start of the closest match of every item that ``text`` holds."""
        if not self.items or not text:
            return
        text, best, tried = normalized(text), {}, set()
        for at, owners in self.pieces.iter(text):
            for number, end in owners:
                _, item, edits = self.items[number]
                begin = at + 1 - end
                if (number, begin) in tried or best.get(number, (edits + 1,))[0] == 0:
                    continue
                tried.add((number, begin))
                if len(item) < LEAST_CHARS and not whole_words(text, begin, at + 1):
                    continue
                left = max(0, begin - edits)
                distance, stop = edit_match(item, text[left:begin + len(item) + edits])
                if distance < best.get(number, (edits + 1,))[0]:
                    best[number] = distance, max(0, left + stop - len(item))
        for number, (distance, start) in best.items():
            yield self.items[number][0], distance, start


def passage_blocks(benchmark: DataFrame) -> Iterator[list[tuple[int, str]]]:
    """Distinct items of ``benchmark`` (item_id, text) in blocks of bounded size."""
    block, size = [], 0
    for item_id, text in benchmark.select("item_id", "text").distinct().toLocalIterator():
        text = normalized(text)
        if text:
            if block and size + len(text) > BLOCK_CHARS:
                yield block
                block, size = [], 0
            block.append((item_id, text))
            size += len(text)
    yield block


def leaked_passages(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """Every benchmark item that a document holds: doc_id, item_id, distance, at.

    ``at`` is where the closest match begins in the normalized text. Null and
    empty texts hold nothing, repeated documents are each reported, and items
    without text are not searched for. Those under ``LEAST_CHARS`` characters
    are found only unchanged and between other words.
    """
    def search(items: list[tuple[int, str]]) -> DataFrame:
        def find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            index = PassageIndex(items)
            for batch in batches:
                rows = [(doc_id, *leak) for doc_id, text in zip(batch.column(0).to_pylist(), batch.column(1))
                        for leak in index.leaks(text.as_py())]
                if rows:
                    types = [pa.int64(), pa.int64(), pa.int32(), pa.int64()]
                    yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*rows), types)],
                                                     names=["doc_id", "item_id", "distance", "at"])
        return docs.select("doc_id", "text").mapInArrow(find, LEAK_SCHEMA)

    found = [search(items) for items in passage_blocks(benchmark)]
    result = found[0]
    for more in found[1:]:
        result = result.unionAll(more)
    return result


def without_leaks(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """``docs`` without those that hold a benchmark item; all columns, no shuffle."""
    place = docs.columns.index("text")
    for items in passage_blocks(benchmark):
        def keep(batches: Iterator[pa.RecordBatch], items=items) -> Iterator[pa.RecordBatch]:
            index = PassageIndex(items)
            for batch in batches:
                clean = [next(index.leaks(text.as_py()), None) is None for text in batch.column(place)]
                yield batch.filter(pa.array(clean, pa.bool_()))
        docs = docs.mapInArrow(keep, docs.schema)
    return docs
