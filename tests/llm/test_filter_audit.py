"""The audit of filter orders against filters applied one after another."""

from __future__ import annotations

import re
from itertools import permutations

from vinoscope.llm.filter_audit import audited_filters, audited_orders

from .conftest import words


def fails(row, rows) -> dict[str, bool]:
    text = row.text or ""
    found = re.findall(r"[^\x20\x09-\x0D]+", text)
    return {"A": len(found) < 200, "B": 100 * len(set(found)) < 50 * len(found), "C": 100 * len(re.findall("[A-Z]", text)) > 3 * len(text),
            "D": bool(re.search(r"[#$%&*|]", text)),
            "E": any((o.text or "") == text and o.doc_id is not None and (row.doc_id is None or o.doc_id < row.doc_id) for o in rows)}


def test_every_order_equals_filters_applied_in_turn(spark, odd_docs, no_docs):
    base = [words(k, 150 + 20 * (k % 6)) for k in range(12)]
    extra = [(100 + k, base[k % 12] + (" # 5%" if k % 5 == 0 else "") + (" LOUD" * 40 if k % 7 == 0 else "") + (" again" * 300 if k % 4 == 0 else ""),
              ("en", "de", "", None)[k % 4]) for k in range(60)]
    docs = odd_docs.select("doc_id", "text", "lang").union(spark.createDataFrame(extra, "doc_id long, text string, lang string"))
    labels = spark.createDataFrame([(100 + k, k % 2, int(k % 3 == 0)) for k in range(40)] + [(100, 0, 0), (None, 1, 1), (9, 1, None)],
                                   "doc_id long, quality int, toxic int")
    rows = docs.collect()
    good = {r.doc_id for r in labels.collect() if r.quality == 1 and r.doc_id is not None}
    toxic = {r.doc_id for r in labels.collect() if r.toxic == 1 and r.doc_id is not None}
    failed = [fails(r, rows) for r in rows]
    expected, shapley = {}, {}
    for part in {r.lang or "" for r in rows}:
        own = [k for k, r in enumerate(rows) if (r.lang or "") == part]
        for order in map("".join, permutations("ABCDE")):
            left = set(own)
            for step, name in enumerate(order, 1):
                failing = {k for k in own if failed[k][name]}
                gone = failing & left
                left -= gone
                expected[part, order, step] = [
                    len(left), len(gone), len(failing - gone), sum(sum(failed[k].values()) == 1 for k in failing),
                    sum(rows[k].doc_id in good for k in gone), sum(rows[k].doc_id in toxic for k in gone)]
                shapley[part, name] = shapley.get((part, name), 0) + len(gone)
    found = {(r.part, r.filter_order, r.step): r for r in audited_filters(docs, labels).collect()}
    assert found.keys() == expected.keys()
    for key, row in found.items():
        assert list(row)[3:9] == expected[key] and row.shapley == shapley[key[0], key[1][key[2] - 1]]
    assert audited_filters(no_docs, labels).count() == 0
    assert audited_filters(docs, labels.where("false")).agg({"good_lost": "max", "toxic_lost": "max"}).first()[:] == (0, 0)


def test_two_filters_by_hand(spark):
    counts = spark.createDataFrame([("p", 0, 5, 1, 0), ("p", 1, 3, 1, 1), ("p", 2, 2, 0, 0), ("p", 3, 4, 2, 0)],
                                   "part string, pattern int, n long, good long, toxic long")
    rows = {(r.filter_order, r.step): tuple(r)[3:] for r in audited_orders(counts, "XY").collect()}
    assert rows == {("XY", 1): (7, 7, 0, 3, 3, 1, 10), ("XY", 2): (5, 2, 4, 2, 0, 0, 8),
                    ("YX", 1): (8, 6, 0, 2, 2, 0, 8), ("YX", 2): (5, 3, 4, 3, 1, 1, 10)}
