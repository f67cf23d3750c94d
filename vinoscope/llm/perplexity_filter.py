"""Judge documents by how well a language model of trusted text predicts them.

The model is an interpolated modified Kneser-Ney model of runs of up to five
characters. One half of the trusted documents gives the counts; the
probabilities come from joins between the count tables. The other half, which
the model has not seen, shows how surprising good text of each language is: a
document is rejected if its perplexity is above what nearly all of that half
stay below. Short texts vary more, so their threshold is higher.

For scoring, the tables are cut into shards of bounded size by the three
characters that all look-ups in long runs have in common. Documents pass the
shards one after another and add up their log probability, without a shuffle.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..session import new_output_dir, write_table

ORDER = 5  # characters in the longest runs
SHARED = 3  # characters before the predicted one that decide its shard
SHARD_ENTRIES = 4_000_000  # long runs in one shard
SHARDS_AT_ONCE = 4  # shards that a task holds; documents are written before they pass the next ones
BROADCAST_IDS = 5_000_000  # trusted ids are sent to all tasks up to here, beyond it the join shuffles
QUANTILE = 0.995  # of unseen trusted documents that a language's threshold lets pass
STEADY = 100  # characters from which perplexities of good texts hardly come closer together
FEW = 200  # a language with fewer unseen trusted documents is at least as lenient as all languages together
CHARS_AT_ONCE = 500_000
FACTOR = -7_046_029_254_386_353_131  # odd; codes of runs are polynomials in it, modulo 2^64


def text_runs(texts: list[str]) -> Iterator[tuple[str, np.ndarray]]:
    """``texts`` joined to longer strings, and where each document begins in them.

    Every document follows ``ORDER - 1`` line breaks and ends with one.
    """
    run, size = [], 0
    for k, text in enumerate(texts):
        run.append("\n" * (ORDER - 1) + text + "\n")
        size += len(run[-1])
        if size > CHARS_AT_ONCE or k == len(texts) - 1:
            yield "".join(run), np.cumsum([0] + [len(t) for t in run[:-1]])
            run, size = [], 0


def run_codes(chars: np.ndarray) -> list[np.ndarray]:
    """For each length up to ``ORDER``, codes of the runs that end at each place along the last axis."""
    codes, power = [chars], 1
    for length in range(1, ORDER):
        power = (power * FACTOR + 2**63) % 2**64 - 2**63
        longer = codes[-1].copy()
        longer[..., length:] += chars[..., :-length] * np.int64(power)
        codes.append(longer)
    return codes


def _characters(text: str) -> np.ndarray:
    return np.frombuffer(text.encode("utf-32-le"), dtype="<u4").astype(np.int64)


def _predicted(size: int, starts: np.ndarray) -> np.ndarray:
    """Places of a joined string that the model predicts: all but the line breaks before documents."""
    own = np.ones(size, dtype=bool)
    own[(starts[:, None] + np.arange(ORDER - 1)).ravel()] = False
    return np.flatnonzero(own)


def gram_counts(docs: DataFrame) -> DataFrame:
    """Runs of ``ORDER`` characters in all ``docs`` with their counts: gram, n."""
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for text, starts in text_runs([t.as_py() or "" for t in batch.column(0)]):
                ends = _predicted(len(text), starts)
                _, first, counts = np.unique(run_codes(_characters(text))[-1][ends], return_index=True, return_counts=True)
                grams = [text[end - ORDER + 1:end + 1] for end in ends[first].tolist()]
                yield pa.RecordBatch.from_arrays([pa.array(grams, pa.string()), pa.array(counts, pa.int64())], names=["gram", "n"])

    return docs.select("text").mapInArrow(count, "gram string, n long").groupBy("gram").agg(F.sum("n").alias("n"))


def _discounted(counts: DataFrame, length: int) -> tuple[DataFrame, DataFrame]:
    """Discounted shares of ``counts`` (gram, n) after their contexts, and each context's left-over weight."""
    seen = counts.agg(*(F.count_if(F.col("n") == k) for k in (1, 2, 3, 4))).first()
    ones, twos, threes, fours = (max(1, k) for k in seen)
    y = ones / (ones + 2 * twos)
    cuts = [min(k, max(0.05, k - (k + 1) * y * more / less))
            for k, less, more in ((1, ones, twos), (2, twos, threes), (3, threes, fours))]
    cut = F.when(F.col("n") == 1, cuts[0]).when(F.col("n") == 2, cuts[1]).otherwise(cuts[2])
    keyed = counts.withColumns({"context": F.substring("gram", 1, length - 1), "cut": cut})
    contexts = keyed.groupBy("context").agg(F.sum("n").alias("total"), (F.sum("cut") / F.sum("n")).alias("left"))
    shares = keyed.join(contexts, "context").select("gram", ((F.col("n") - F.col("cut")) / F.col("total")).alias("share"), "left")
    return shares, contexts.select(F.col("context").alias("gram"), "left")


def model_tables(trusted: DataFrame) -> tuple[list[DataFrame], list[DataFrame], float]:
    """Probabilities and left-over weights by length of run, and the probability of an unknown character.

    The first list has, for lengths 1 to ``ORDER``, each known run with the
    probability of its last character after the others (gram, p). The second has,
    for lengths 0 to ``ORDER - 1``, each context with the weight that it leaves to
    the next shorter one (gram, left).
    """
    spark = trusted.sparkSession
    keep = lambda table, name: write_table(table, new_output_dir(spark, name))
    counts = [keep(gram_counts(trusted), "runs")]
    for _ in range(ORDER - 1):  # a shorter run counts the different characters that it follows
        counts.insert(0, keep(counts[0].groupBy(F.expr("substring(gram, 2)").alias("gram")).agg(F.count(F.lit(1)).alias("n")), "runs"))

    shares, left = _discounted(counts[0], 1)
    # Every character, known or not, has an equal part of what the first table leaves over.
    unseen = (left.first() or {"left": 1.0})["left"] / (counts[0].count() + 1)
    known, weights = [keep(shares.select("gram", (F.col("share") + unseen).alias("p")), "probabilities")], [left]
    for length in range(2, ORDER + 1):
        shares, left = _discounted(counts[length - 1], length)
        shorter = known[-1].select(F.col("gram").alias("shorter"), F.col("p").alias("lower"))
        known.append(keep(shares.join(shorter, F.expr("substring(gram, 2)") == F.col("shorter"))
                          .select("gram", (F.col("share") + F.col("left") * F.col("lower")).alias("p")), "probabilities"))
        weights.append(left)
    return known, weights, unseen


class ModelShard:
    """Look-up tables for all places whose last ``SHARED`` characters before them are in one shard."""

    def __init__(self, shard: int, shards: int, known: list[pa.Table], weights: list[pa.Table], unseen: float):
        self.shard, self.shards, self.unseen = shard, shards, unseen
        self.known = [self._sorted(table, length) for length, table in enumerate(known, 1)]
        self.weights = [self._sorted(table, length) for length, table in enumerate(weights)]

    @staticmethod
    def _sorted(table: pa.Table, length: int) -> tuple[np.ndarray, np.ndarray]:
        chars = _characters("".join(table.column(0).to_pylist())).reshape(len(table), length)
        keys = run_codes(np.pad(chars, ((0, 0), (ORDER - length, 0))))[length - 1][:, -1] if length else np.zeros(len(table), np.int64)
        order = np.argsort(keys)
        return keys[order], table.column(1).to_numpy()[order].astype(np.float32)

    @staticmethod
    def _find(table: tuple[np.ndarray, np.ndarray], keys: np.ndarray, default: float) -> np.ndarray:
        known, values = table
        if not len(known):
            return np.full(len(keys), default, dtype=np.float32)
        at = np.minimum(np.searchsorted(known, keys), len(known) - 1)
        return np.where(known[at] == keys, values[at], np.float32(default))

    def log_probabilities(self, text: str, starts: np.ndarray) -> np.ndarray:
        """Natural logs for the predicted places of this shard, 0 for all others."""
        chars = _characters(text)
        codes, places = run_codes(chars), _predicted(len(text), starts)
        if self.shards > 1:
            number = sum(chars[places - back] * 31 ** (back - 1) for back in range(1, SHARED + 1))
            places = places[number % self.shards == self.shard]
        out, p, open_ = np.zeros(len(text)), np.ones(len(places)), np.arange(len(places))
        for length in range(ORDER, 0, -1):
            found = self._find(self.known[length - 1], codes[length - 1][places[open_]], -1)
            p[open_[found >= 0]] *= found[found >= 0]
            open_ = open_[found < 0]
            if length > 1:
                p[open_] *= self._find(self.weights[length - 1], codes[length - 2][places[open_] - 1], 1)
        p[open_] *= self.unseen
        out[places] = np.log(p)
        return out


def trained_shards(trusted: DataFrame) -> list[Broadcast]:
    """The model of all texts in ``trusted``, in shards of bounded size that every task can read."""
    known, weights, unseen = model_tables(trusted)
    shards = max(1, math.ceil(known[-1].count() / SHARD_ENTRIES))

    def part(table: DataFrame, context: int, shard: int) -> pa.Table:
        """Rows of ``table`` whose runs begin with ``context`` characters that the shard has; short ones are in all shards."""
        if context >= SHARED and shards > 1:
            number = sum(F.ascii(F.substring("gram", context - back + 1, 1)).cast("long") * 31 ** (back - 1) for back in range(1, SHARED + 1))
            table = table.where(number % shards == shard)
        return table.toArrow()

    return [trusted.sparkSession.sparkContext.broadcast(ModelShard(
        k, shards, [part(table, length, k) for length, table in enumerate(known)],
        [part(table, length, k) for length, table in enumerate(weights)], unseen)) for k in range(shards)]


def with_perplexity(docs: DataFrame, shards: list[Broadcast], name: str = "perplexity") -> DataFrame:
    """``docs`` with the perplexity per character of their whole texts."""
    docs = docs.drop(name).withColumn(name, F.lit(0.0))
    place, schema = docs.columns.index("text"), docs.schema

    def passed(docs: DataFrame, sent: Broadcast) -> DataFrame:
        def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                sums = [np.add.reduceat(sent.value.log_probabilities(text, starts), starts)
                        for text, starts in text_runs([t.as_py() or "" for t in batch.column(place)])]
                total = np.concatenate([*sums, np.zeros(0)])
                yield pa.RecordBatch.from_arrays([*batch.columns[:-1], pa.array(batch.column(batch.num_columns - 1).to_numpy() + total)],
                                                 schema=batch.schema)

        return docs.mapInArrow(score, schema)

    for first in range(0, len(shards), SHARDS_AT_ONCE):
        if first:
            docs = write_table(docs, new_output_dir(docs.sparkSession, "partly-scored"))
        docs = reduce(passed, shards[first:first + SHARDS_AT_ONCE], docs)
    length = F.length(F.coalesce("text", F.lit(""))) + 1
    return docs.withColumn(name, F.exp(-F.col(name) / length))


def trusted_documents(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """``docs`` that ``labels`` (doc_id, quality, toxic) calls good and not toxic."""
    good = labels.where("quality = 1 and coalesce(toxic, 0) = 0").select("doc_id").distinct()
    if good.count() <= BROADCAST_IDS:
        good = F.broadcast(good)
    return docs.join(good, "doc_id", "left_semi")


def accepted_surprise(scored: DataFrame) -> tuple[dict[str | None, tuple[float, float]], tuple[float, float] | None]:
    """Median and margin by language, and those for all other languages; from ``scored`` (lang, surprise, spread).

    ``surprise`` is a log perplexity. The margin, times a text's ``spread``, is how
    far above the median of its language nearly all texts stay.
    """
    centers = scored.groupBy(F.col("lang").alias("known")).agg(F.percentile_approx("surprise", 0.5, 10_000).alias("center"))
    margin = F.percentile_approx((F.col("surprise") - F.col("center")) / F.col("spread"), QUANTILE, 10_000)
    rows = (scored.join(centers, F.col("lang").eqNullSafe(F.col("known"))).rollup("lang")
            .agg(F.max("center").alias("center"), margin.alias("margin"), F.count(F.lit(1)).alias("n"), F.grouping("lang").alias("overall"))
            .collect())  # one row for each language
    others = next(((r["center"], r["margin"]) for r in rows if r["overall"] and r["n"]), None)
    return {r["lang"]: (r["center"], r["margin"] if r["n"] >= FEW else max(r["margin"], others[1])) for r in rows if not r["overall"]}, others


def judged_documents(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """``docs`` with perplexity, threshold and accepted.

    Needs doc_id, text and lang; other columns are carried along, and columns
    that have one of the three names are replaced. Equal texts are in the same
    half of the trusted documents. The threshold depends on language and length;
    documents without a language count as one language. Languages without
    trusted documents are judged like the most surprising one that has some.
    Null texts count as empty. Where no trusted document is left for the
    thresholds, everything is accepted.
    """
    docs = docs.drop("perplexity", "threshold", "accepted")
    trusted = trusted_documents(docs.select("doc_id", "text", "lang"), labels)
    unseen = F.pmod(F.xxhash64("text"), F.lit(2)) == 1
    shards = trained_shards(trusted.where(~unseen))
    spread = F.sqrt(1 / (F.length(F.coalesce("text", F.lit(""))) + 1) + 1 / F.lit(STEADY))
    scored = with_perplexity(trusted.where(unseen), shards).select("lang", F.log("perplexity").alias("surprise"), spread.alias("spread"))
    limits, others = accepted_surprise(write_table(scored, new_output_dir(docs.sparkSession, "unseen-documents")))

    limit = lambda center, margin: F.exp(F.lit(center) + F.lit(margin) * spread)
    threshold = limit(*others) if others else F.lit(None).cast("double")
    for lang, values in limits.items():
        threshold = F.when(F.col("lang").eqNullSafe(F.lit(lang)), limit(*values)).otherwise(threshold)
    return (with_perplexity(docs, shards).withColumn("threshold", threshold)
            .withColumn("accepted", F.coalesce(F.col("perplexity") <= F.col("threshold"), F.lit(True))))
