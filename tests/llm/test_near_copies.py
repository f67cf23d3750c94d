"""Both near-copy searches against a comparison of all pairs."""

from __future__ import annotations

import itertools
import random
import re
from collections import Counter

import numpy as np
import pytest

from vinoscope.llm import shingle_links, signature_copies
from vinoscope.llm.group_links import spanning_links

from .conftest import words


@pytest.fixture(scope="module")
def edited_docs(spark, odd_docs):
    """Twelve copies each of eight texts, with up to nine words changed, among odd documents."""
    rng, rows = random.Random(1), []
    for base in range(8):
        text = words(100 + base, 150).split()
        for copy in range(12):
            changed = list(text)
            for _ in range(rng.randint(0, 9)):
                changed[rng.randrange(len(changed))] = f"changed{rng.randrange(3)}"
            rows.append((1000 * base + copy, " ".join(changed)))
    rows.append((None, " ".join(words(100, 150).split()[:149])))
    return odd_docs.select("doc_id", "text").union(spark.createDataFrame(rows, "doc_id long, text string"))


def linked_rows(docs, width):
    """Document, size of its shingle set and smallest linked doc_id, from all pairs."""
    sets = []
    for r in docs.collect():
        found = re.findall(r"[^\x20\x09-\x0D]+", (r.text or "").lower())
        sets.append((r.doc_id, {tuple(found[k:k + width]) for k in range(max(1, len(found) - width + 1))} if found else set()))
    group = list(range(len(sets)))
    for a, b in itertools.combinations(range(len(sets)), 2):
        x, y = sets[a][1], sets[b][1]
        if x and y and 100 * len(x & y) >= 80 * len(x | y) and group[a] != group[b]:
            group = [group[a] if g == group[b] else g for g in group]
    first = {g: min((i for (i, _), h in zip(sets, group) if h == g and i is not None), default=None) for g in group}
    return Counter((i, len(s), first[g]) for (i, s), g in zip(sets, group))


@pytest.mark.parametrize("part_size", [12_000_000, 6_000])  # whole groups, and groups that are searched in parts
def test_groups_by_inverted_lists_equal_all_pairs(edited_docs, no_docs, monkeypatch, part_size):
    monkeypatch.setattr(shingle_links, "PART_SIZE", part_size)
    assert Counter(tuple(r) for r in shingle_links.similar_documents(edited_docs).collect()) == linked_rows(edited_docs, 5)
    assert shingle_links.similar_documents(no_docs).count() == 0


@pytest.mark.parametrize("part_size", [12_000_000, 6_000])
def test_groups_by_signatures_equal_all_pairs(edited_docs, no_docs, monkeypatch, part_size):
    monkeypatch.setattr(signature_copies, "PART_SIZE", part_size)
    monkeypatch.setattr(signature_copies, "SIGNATURE_PART", part_size)
    rows = signature_copies.near_copy_groups(edited_docs).collect()
    assert Counter(tuple(r)[:3] for r in rows) == linked_rows(edited_docs, 2)
    assert all(r.kept == (r.doc_id is not None and r.doc_id == r.component_id) for r in rows)
    assert signature_copies.near_copy_groups(no_docs).count() == 0


def test_near_signatures_always_share_a_key():
    rng = np.random.default_rng(0)
    for _ in range(300):
        one = rng.integers(0, 2**16, signature_copies.HASHES, dtype=np.uint16)
        other = one.copy()
        other[rng.permutation(signature_copies.HASHES)[:signature_copies.NEAR]] += 1
        keys = signature_copies.chunk_keys(np.array([one, other, rng.permutation(one)]))
        assert set(keys[0]) & set(keys[1]) and not set(keys[0]) & set(keys[2])


def test_links_span_components_and_cross_each_once():
    class Chain:
        def linked_to(self, item):
            return np.array([k for k in (item - 2, item + 2) if 0 <= k < 20], dtype=int)

    assert len(spanning_links(Chain(), np.arange(20))) == 18
    assert spanning_links(Chain(), np.zeros(20)) == []


@pytest.mark.parametrize("sent", [3_000_000, 0])  # keys sent to all tasks, and joins that shuffle
def test_one_row_of_each_group_stays(spark, odd_docs, monkeypatch, sent):
    monkeypatch.setattr(shingle_links, "BROADCAST_KEYS", sent)
    kept = shingle_links.one_of_each_group(odd_docs)
    assert kept.columns == odd_docs.columns and sorted(r.doc_id or 0 for r in kept.collect()) == [0, 1, 4, 5, 6, 8, 9, 10]
    one, two = words(1, 60), words(2, 60)
    rows = [(3, one), (5, one), (5, two), (5, two), (9, two), (None, two), (None, "x y"), (None, "X y"), (2, None), (2, None)]
    kept = shingle_links.one_of_each_group(spark.createDataFrame(rows, "doc_id long, text string"))
    found = Counter((r.doc_id, (r.text or "").lower()) for r in kept.collect())
    assert found == Counter([(3, one), (5, two), (None, "x y"), (2, ""), (2, "")])
