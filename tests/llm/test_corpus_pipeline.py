"""Documents with known faults, followed through the whole pipeline."""

from __future__ import annotations

import corpus_pipeline
from vinoscope.llm.packing import sequence_pieces

from .conftest import words


def test_pipeline_drops_junk_copies_and_leaks_and_packs_the_rest(spark, tmp_path):
    clean = {k: words(k, 80) for k in range(120)}
    item = words(5000, 25)
    junk = {1000 + k: words(k, 80).upper().replace(" ", "!! ") for k in range(5)}
    copies = {2000: clean[7], 2001: clean[8] + " end"}
    leaks = {3000: f"{words(3000, 40)} {item} {words(3001, 40)}"}
    tables = {
        "documents": ([(k, t, "en") for k, t in (clean | junk | copies | leaks).items()], "doc_id long, text string, lang string"),
        "labels": ([(k, 1, 0) for k in clean] + [(1000, 0, 0)], "doc_id long, quality int, toxic int"),
        "benchmark": ([(1, item)], "item_id long, text string"),
    }
    for name, (rows, schema) in tables.items():
        spark.createDataFrame(rows, schema).write.parquet(f"{tmp_path}/{name}.parquet")
    left = {row.doc_id for row in sequence_pieces(corpus_pipeline.run(spark, str(tmp_path))).select("doc_id").distinct().collect()}
    assert left <= set(clean)
    assert len(left) >= 118 and {7, 8} <= left
