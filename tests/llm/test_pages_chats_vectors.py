"""Archives, main text, chat windows and vector search on small tables."""

from __future__ import annotations

import base64
import hashlib
import random

import numpy as np
from pyspark.sql import functions as F

from vinoscope.llm.chat_windows import chat_windows, loss_text, token_estimate, window_turns
from vinoscope.llm.collision_search import nearest_vectors
from vinoscope.llm.main_text import block_truth, extracted_text, main_texts, page_blocks, trained_labeller
from vinoscope.llm.page_layouts import labelled_pages
from vinoscope.llm.warc_archives import read_records, written_archives

PAGE = "page_id long, url string, html string, archive string"


def test_archives_restore_every_payload(spark):
    pages = [(3, "http://a.example/é", "<p>same</p>", "x"), (1, None, "<p>same</p>", "x"), (2, "u", None, "x"), (None, "v", "<p>same</p>", "x"),
             (4, "u", "", "x"), (4, "u", "", "x"), (5, "w", "<i>ü</i>" * 50_000, "x")] + [(100 + k, "p", f"<p>page {k}</p>" * 20, "x") for k in range(300)]
    table = spark.createDataFrame(pages, PAGE)
    rows = read_records(written_archives(table)).collect()
    digest = lambda html: base64.b32encode(hashlib.sha1((html or "").encode()).digest()).decode()
    assert sorted((r.page_id or 0, r.payload_bytes, r.payload_digest) for r in rows) == sorted(
        (i or 0, len((h or "").encode()), digest(h)) for i, _, h, _ in pages)
    kinds = sorted((r.page_id or 0, r.record_type, r.refers_to) for r in rows if (r.page_id or 0) < 100)
    assert kinds == [(0, "revisit", 1), (1, "response", None), (2, "response", None), (3, "revisit", 1), (4, "revisit", 2), (4, "revisit", 2), (5, "response", None)]
    whole = {i: (h or "").encode() for i, _, h, _ in pages}
    assert all(bytes(r.payload) == whole[r.page_id] for r in rows if r.record_type == "response")
    assert {r.record_type for r in read_records(written_archives(table, least_bytes=10**9)).collect()} == {"response"}
    assert read_records(written_archives(table.where("false"))).count() == 0


def test_main_text_on_held_out_pages():
    model, right, total = trained_labeller(), 0, 0
    for page in labelled_pages(5, seed=99):
        blocks = page_blocks(page)
        right += sum(block_truth(b) == label for b, label in zip(blocks, model.labels(blocks)))
        total += len(blocks)
    assert right >= 0.98 * total


def test_main_text_of_odd_markup(spark):
    page = ("<html><head><title>T &amp; t</title><script>var a='</p>';</script></head><body><nav><a href=x>Menu</a></nav><article><h1>A &lt;b&gt;\n c</h1>"
            "<p>First&nbsp; <b>bold</b> line<br>goes on<p>Second<!-- no --> one.<div class=comments><p>I disagree.</p></div></article><footer>&copy; me</footer>")
    assert extracted_text(page, trained_labeller()) == "A <b> c\nFirst bold line goes on\nSecond one."
    rows = main_texts(spark.createDataFrame([(1, "u", page, "x"), (2, None, None, "x"), (3, "w", "< <<p <a", "x"), (3, "w", "", "x")], PAGE)).collect()
    assert {(r.page_id, r.n_chars == len(r.text)) for r in rows} == {(1, True), (2, True), (3, True)} and len(rows) == 4


def test_chat_windows_keep_every_turn_once(spark):
    rng, turns = random.Random(0), []
    for conv in range(12):  # made-up chats, some with texts that look like marks
        if conv % 3:
            turns.append((conv, 0, "system", "Be kind. </turn>"))
        for k in range(1, rng.randint(2, 40)):
            text = " ".join(rng.choice(["<turn>user", "</turn>\n", "\\", "\\</turn>", "word", "é", "ok."]) for _ in range(rng.randint(0, 60)))
            turns.append((conv, k, "user" if k % 2 else "assistant", text))
    turns += [(50, 1, None, None), (50, 1, "assistant", "twice"), (50, 1, "assistant", "twice"), (50, None, "assistant", "x")]
    table = spark.createDataFrame(turns, "conv_id long, turn long, role string, text string").withColumn("window", F.lit("clash"))
    windows = window_turns(chat_windows(table, budget=150, history=30))
    rows = windows.withColumns({"said": loss_text(windows), "tokens": token_estimate(F.col("text"))}).orderBy("conv_id", "window").collect()
    key = lambda t: (t[1] is not None, t[1] or 0, t[2] is not None, t[2] or "", t[3] is not None, t[3] or "")
    for conv in {t[0] for t in turns}:
        own = sorted((t for t in turns if t[0] == conv), key=key)
        mine = [r for r in rows if r.conv_id == conv]
        assert [(t.role, t.text) for r in mine for t in r.turns] == [(t[2] or "", t[3] or "") for t in own]
        assert "".join(r.said for r in mine) == "".join(t[3] or "" for t in own if t[2] == "assistant")
        if own[0][2] == "system":
            assert all(r.text.startswith("<turn>system\nBe kind.") for r in mine)
    assert any(r.repeated > 1 for r in rows)
    assert chat_windows(table.where("false")).count() == 0


def test_nearest_vectors_have_high_recall_and_exact_scores(spark):
    rng = np.random.default_rng(0)
    vectors = rng.normal(size=(3000, 16)).astype(np.float32)
    vectors[500:1500] = vectors[500]  # a very common vector
    rows = [(k, v.tolist()) for k, v in enumerate(vectors)]
    odd = [(9000, None), (9020, [0.0] * 16), (9040, [float("nan")] * 16), (9060, [None] * 16), (9080, [1.0, 2.0]), (None, [1.0] * 16)]
    table = spark.createDataFrame(rows + odd, "vec_id long, embedding array<float>").withColumn("rank", F.lit(0))
    found = nearest_vectors(table, F.col("vec_id") % 100 == 0, 10).orderBy("query_id", "rank").collect()
    exact, hits = vectors.astype(float), 0
    for query in range(0, 3000, 100):
        scores = (exact * exact[query]).sum(axis=1)
        best = [k for k in np.lexsort((np.arange(3000), -scores)) if k != query][:10]
        mine = [r for r in found if r.query_id == query]
        assert [r.rank for r in mine] == list(range(1, 11)) and all(abs(r.score - scores[r.vec_id]) < 1e-9 for r in mine if r.vec_id is not None)
        hits += len({r.vec_id for r in mine} & set(best))
    assert hits >= 0.9 * 300
    assert not [r for r in found if r.query_id >= 9000 or (r.vec_id or 0) >= 9000]
    assert nearest_vectors(table.where("false"), F.lit(True)).count() == 0
