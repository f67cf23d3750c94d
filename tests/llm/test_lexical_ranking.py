"""Ranked search against scores computed for every pair of item and document."""

from __future__ import annotations

import math
import random
import re
from collections import Counter

from vinoscope.llm import lexical_ranking
from vinoscope.llm.lexical_ranking import ranked_documents

from .conftest import words

TERM = re.compile(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+")


def every_score(docs, items):
    """Ranks of all items by brute force: (item_id, rank, doc_id, score)."""
    lower = lambda text: re.sub("[A-Z]", lambda m: m[0].lower(), text or "")
    bags = [(i, Counter(TERM.findall(lower(t)))) for i, t in docs]
    held, total = sum(1 for _, b in bags if b), sum(sum(b.values()) for _, b in bags)
    df, out = Counter(t for _, b in bags for t in b), []
    for item_id, text in set(items):
        scored = []
        for doc_id, bag in bags:
            m, score = 10 + 90 * sum(bag.values()) * held // max(total, 1), 0
            for term in set(TERM.findall(lower(text))) & bag.keys():
                score += math.floor(1000 * math.log((2 * held + 2) / (2 * df[term] + 1))) * (10**9 * bag[term] // (1000 * bag[term] + 8 * m))
            if score:
                scored.append((-score, doc_id is None, doc_id))
        out += [(item_id, rank, doc_id, -score) for rank, (score, _, doc_id) in enumerate(sorted(scored, key=lambda s: s[:2] + (s[2] or 0,))[:10], 1)]
    return Counter(out)


def test_ranks_equal_scores_of_every_pair(spark, odd_docs, no_docs, monkeypatch):
    monkeypatch.setattr(lexical_ranking, "BUNDLE_ITEMS", 4)
    rng, common = random.Random(3), words(7, 60).split()
    rows = [(100 + k, " ".join(rng.choice(common[:1 + rng.randrange(60)]) for _ in range(rng.randint(1, 80)))) for k in range(700)]
    rows += [(1000 + k, "Straße, ÉTÉ-été\x7f42 " + common[k % 3]) for k in range(40)]  # more equal scores than are returned
    docs = odd_docs.select("doc_id", "text").union(spark.createDataFrame(rows, "doc_id long, text string")).repartition(5)
    items = [(k, " ".join(rng.sample(common, 12)).title()) for k in range(9)]
    items += [(20, "straße ÉTÉ 42"), (20, "straße ÉTÉ 42"), (21, ""), (22, None), (23, "nowhere,found"), (None, common[5]), (20, common[0]), (24, words(1, 30_000))]
    found = ranked_documents(docs, spark.createDataFrame(items, "item_id long, text string"))
    assert found.columns == ["item_id", "rank", "doc_id", "score"]
    assert Counter(tuple(r) for r in found.collect()) == every_score([tuple(r) for r in docs.collect()], items)
    table = spark.createDataFrame(items, "item_id long, text string")
    assert ranked_documents(no_docs, table).count() == 0
    assert ranked_documents(docs, table.where("false")).count() == 0
