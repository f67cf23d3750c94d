"""Sharding, packing, near copies, quality, leaks and token counts on small tables."""

from __future__ import annotations

import itertools
import math
import os
import random
import zlib
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from vinoscope.llm import perplexity_filter
from vinoscope.llm.feistel_shards import FeistelPermutation, shuffled_shards, written_shards
from vinoscope.llm.leaked_passages import edit_match, leaked_passages, without_leaks
from vinoscope.llm.packing import WordIds, cutting_plan, packed_sequences, sequence_pieces
from vinoscope.llm.perplexity_filter import ORDER, judged_documents, trained_shards, with_perplexity
from vinoscope.llm.unigram_counts import WORD_START, UnigramCounter, token_counts

from .conftest import words


def test_permutation_is_one_to_one_and_invertible():
    for size in (1, 2, 3, 16, 1000, 4097):
        places = FeistelPermutation(size, 7).place(np.arange(size))
        assert sorted(places) == list(range(size))
        assert (FeistelPermutation(size, 7).number(places) == np.arange(size)).all()


def test_shards_are_even_gapless_and_repeatable(odd_docs, no_docs):
    rows = shuffled_shards(odd_docs, 5, seed=3).collect()
    assert Counter((r.doc_id, r.text) for r in rows) == Counter((r.doc_id, r.text) for r in odd_docs.collect())
    slots = {k: sorted(r.slot for r in rows if r.shard == k) for k in range(5)}
    assert all(s == list(range(len(s))) and len(s) in (2, 3) for s in slots.values())
    place = lambda rs: Counter((r.doc_id, r.shard, r.slot) for r in rs)
    assert place(rows) == place(shuffled_shards(odd_docs.repartition(7), 5, seed=3).collect())
    assert shuffled_shards(no_docs, 5).count() == 0


def test_shards_keep_columns_of_any_name(spark):
    names = ["row", "_hash", "_bucket", "_start", "_rank", "number", "_place", "a.b"]
    rows = spark.createDataFrame([tuple(range(k, k + 8)) for k in range(20)], names)
    shards = shuffled_shards(rows, 3)
    assert shards.columns == [*names, "shard", "slot"]
    assert sorted(tuple(r)[:8] for r in shards.collect()) == sorted(tuple(r) for r in rows.collect())


def test_written_shards_hold_whole_documents_in_order(odd_docs, no_docs):
    docs = odd_docs.drop("shard")
    shards = written_shards(docs, 3, seed=3)
    assert Counter(tuple(r) for r in shards.select(docs.columns).collect()) == Counter(tuple(r) for r in docs.collect())
    for path in {r.path for r in shards.select(F.input_file_name().alias("path")).collect()}:
        slots = [r.slot for r in shards.where(F.input_file_name() == path).collect()]
        assert "/shard=" in path and slots == sorted(slots)
    assert written_shards(no_docs, 3).count() == 0


def test_cutting_plan_covers_demand_with_little_waste():
    rng = random.Random(0)
    demand = dict(Counter(rng.randint(1, 256) for _ in range(20_000)))
    plan, placed = cutting_plan(demand, 256), Counter()
    for pattern, times in plan:
        assert sum(size * n for size, n in pattern.items()) <= 256
        placed.update({size: n * times for size, n in pattern.items()})
    assert placed == demand
    assert sum(times for _, times in plan) <= 1.01 * sum(s * n for s, n in demand.items()) / 256 + 1
    assert cutting_plan({}, 256) == []


def test_word_ids_equal_the_tokenizer():
    path = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    own, whole = WordIds(path), Tokenizer.from_file(path)
    for text in ("It's Don'T we'LL", "ΟΔΥΣΣΕΥΣ ΣΑΣ. Σ.", "İstanbul é ẞ", "tab\tsep\r\nx", "", " a..b. ,. ., ", "12.5, 3. x́. café́,"):
        assert np.frombuffer(own.encode(text), np.uint16).tolist() == whole.encode(text, add_special_tokens=False).ids


def test_packed_sequences_restore_every_document(odd_docs, no_docs):
    sequences = packed_sequences(odd_docs).cache()
    ids = {r.sequence_id: np.frombuffer(bytes(r.ids), "<u4") for r in sequences.collect()}
    rows = sequence_pieces(sequences).collect()
    for key, pieces in itertools.groupby(sorted(rows, key=lambda r: (r.sequence_id, r.offset)), key=lambda r: r.sequence_id):
        end = 0
        for r in pieces:
            assert r.offset == end
            end += r.length
            assert r.ids_crc32 == zlib.crc32(ids[key][r.offset:end].tobytes())
        assert end == len(ids[key]) <= 2048
    whole = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"))
    restored, expected = Counter(), Counter()
    for r in rows:
        restored[r.doc_id, r.start, tuple(ids[r.sequence_id][r.offset:r.offset + r.length].tolist())] += 1
    for d in odd_docs.collect():
        tokens = whole.encode(d.text or "", add_special_tokens=False).ids + [1]
        expected.update((d.doc_id, at, tuple(tokens[at:at + 2048])) for at in range(0, len(tokens), 2048))
    assert restored == expected
    assert [r.doc_tokens for r in rows if r.doc_id in (4, 5, 10)] == [1, 1, 1]
    assert packed_sequences(no_docs).count() == 0


def kneser_ney(texts: list[str]):
    """Probability of a character after others, straight from the definition, with the counts in dictionaries."""
    padded = ["\n" * (ORDER - 1) + t + "\n" for t in texts]
    counts = {ORDER: Counter(t[k:k + ORDER] for t in padded for k in range(len(t) - ORDER + 1))}
    for length in range(ORDER - 1, 0, -1):
        counts[length] = Counter(gram[1:] for gram in counts[length + 1])
    cuts = {}
    for length, grams in counts.items():
        having = [max(1, sum(n == k for n in grams.values())) for k in range(1, 5)]
        y = having[0] / (having[0] + 2 * having[1])
        cuts[length] = [min(k, max(0.05, k - (k + 1) * y * having[k] / having[k - 1])) for k in (1, 2, 3)]

    def probability(gram: str) -> float:
        if not gram:
            return 1 / (len(counts[1]) + 1)
        after = [n for other, n in counts[len(gram)].items() if other[:-1] == gram[:-1]]
        if not after:
            return probability(gram[1:])
        cut = lambda n: cuts[len(gram)][min(n, 3) - 1]
        n = counts[len(gram)][gram]
        return ((n - cut(n) if n else 0) + sum(map(cut, after)) * probability(gram[1:])) / sum(after)

    return probability


@pytest.mark.parametrize("entries", [4_000_000, 60])
def test_perplexity_equals_its_definition(spark, monkeypatch, entries):
    monkeypatch.setattr(perplexity_filter, "SHARD_ENTRIES", entries)  # the small number makes more shards than a task holds at once
    trusted = [words(k, 12) for k in range(6)] + ["", "aé𝒳 aé𝒳b"]
    texts = [words(2, 12), words(40, 9), "", "Zz 𝒳b", "aé𝒳 adel"]
    shards = trained_shards(spark.createDataFrame([(t,) for t in trusted], "text string"))
    assert (len(shards) > perplexity_filter.SHARDS_AT_ONCE) == (entries == 60)
    probability = kneser_ney(trusted)
    found = {r.text: r.perplexity for r in with_perplexity(spark.createDataFrame([(t,) for t in texts], "text string"), shards).collect()}
    for text in texts:
        padded = "\n" * (ORDER - 1) + text + "\n"
        logs = [math.log(probability(padded[k:k + ORDER])) for k in range(len(text) + 1)]
        assert found[text] == pytest.approx(math.exp(-sum(logs) / len(logs)), rel=1e-4)


def test_quality_tells_held_out_text_from_junk(spark, odd_docs, no_docs):
    clean = [(k, words(k, 80), "en") for k in range(300)]
    junk = [(1000 + k, words(k, 80).upper().replace(" ", "!! "), "en") for k in range(50)]
    docs = spark.createDataFrame(clean + junk, "doc_id long, text string, lang string")
    labels = spark.createDataFrame([(k, 1, 0) for k in range(150)] + [(1000, 0, 0), (None, 1, None)], "doc_id long, quality int, toxic int")
    rows = judged_documents(docs, labels).collect()
    assert sum(r.accepted for r in rows if 150 <= r.doc_id < 1000) >= 147
    assert not any(r.accepted for r in rows if r.doc_id >= 1000)
    assert judged_documents(odd_docs, labels).count() == odd_docs.count()
    assert judged_documents(no_docs, labels).count() == 0
    assert all(r.accepted for r in judged_documents(docs, labels.where("false")).collect())


def test_edit_match_equals_dynamic_programming():
    rng = random.Random(0)
    for _ in range(300):
        pattern, text = ("".join(rng.choice("abc") for _ in range(rng.randint(low, 14))) for low in (1, 0))
        row = [0] * (len(text) + 1)
        for k, char in enumerate(pattern, 1):
            new = [k]
            for j, other in enumerate(text, 1):
                new.append(min(row[j - 1] + (char != other), row[j] + 1, new[-1] + 1))
            row = new
        assert edit_match(pattern, text)[0] == min(row)


def test_leaks_with_edits_are_found_and_clean_text_is_left_alone(spark, odd_docs, no_docs):
    item = words(50, 25)
    edited = item[:30] + "X" + item[31:60] + item[62:]
    docs = spark.createDataFrame([(1, words(1, 90) + " " + item.upper().replace(" ", "\n ") + " end"), (2, edited), (3, words(5, 400)), (4, item[:70])],
                                 "doc_id long, text string")
    benchmark = spark.createDataFrame([(7, item), (7, item), (8, "What is art?"), (9, None), (10, " ")], "item_id long, text string")
    assert sorted((r.doc_id, r.item_id, r.distance) for r in leaked_passages(docs, benchmark).collect()) == [(1, 7, 0), (2, 7, 3)]
    short = spark.createDataFrame([(1, "So what IS\nart? He"), (2, "what is art?"), (3, "somewhat is art?"), (4, "what is art?s"), (5, "what is arts?"),
                                   (6, "somewhat is art? what is art?")], "doc_id long, text string")
    assert sorted(r.doc_id for r in leaked_passages(short, benchmark).collect()) == [1, 2, 6]
    assert sorted(r.doc_id for r in without_leaks(docs, benchmark).collect()) == [3, 4]
    assert without_leaks(odd_docs, benchmark).count() == odd_docs.count()
    assert leaked_passages(no_docs, benchmark).count() == 0
    assert leaked_passages(docs, benchmark.where("false")).count() == 0


def test_token_counts_equal_the_best_of_all_splits(odd_docs, no_docs):
    scores = {p: -1.0 - 0.37 * k for k, p in enumerate([WORD_START + "a", "b", "ab", "ba", "bb", "a", WORD_START, WORD_START + "ab", "aab"])}
    counter = UnigramCounter(scores)
    for word in ("".join(w) for n in range(1, 7) for w in itertools.product("ab", repeat=n)):
        whole, best = WORD_START + word, []
        for cuts in itertools.product((0, 1), repeat=len(whole) - 1):
            ends = [k + 1 for k, c in enumerate(cuts) if c] + [len(whole)]
            pieces = [whole[a:b] for a, b in zip([0, *ends], ends)]
            if all(p in scores for p in pieces):
                best.append((round(sum(scores[p] for p in pieces), 9), len(pieces)))
        top = max(best)[0]
        assert counter.count([[word]])[0] in {n for score, n in best if score == top}
    rows = {r.doc_id: (r.n_words, r.n_tokens) for r in token_counts(odd_docs).collect()}
    assert rows[4] == rows[5] == rows[10] == (0, 0) and rows[8][0] == 30_000 and len(rows) == 11
    assert token_counts(no_docs).count() == 0
