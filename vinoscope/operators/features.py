"""Feature encoding: category vocabularies, sparse slot arrays, scaling and slicing.

A vocabulary numbers each category column's values by falling row count
(ties by ascending text in code-point order). It is a distributed table; only
the number of categories per column reaches the driver, so it may grow with
the data. A block of K categories gets K - 1 indicator slots (the least
frequent category has none); the numeric features follow the blocks.

:func:`encode_arrays` joins rows to the vocabulary and gives each one sparse
``(width, feature_indices, feature_values)`` columns.

Scaling works on the sparse arrays: per-slot statistics come from exploding
only the non-zero entries and adding the implicit zeros analytically, so no
row is ever widened to the full vector width.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from dataclasses import dataclass, field, replace
from functools import reduce
from operator import add

import numpy as np
import pyarrow as pa
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from vinoscope.operators.joins import spread_lookup
from vinoscope.schemas import CATEGORY_FEATURES, LABEL, NUMERIC_FEATURES, ROW_KEY
from vinoscope.session import new_output_dir, write_table

SMALL_CATEGORY = 200_000  # values of a column that every task may hold
FEW_ENTRIES = 8  # listed entries of a row up to which its dense array is put together at once


@dataclass(frozen=True)
class FeatureSpec:
    """Which columns feed the price models, in vector order."""

    categorical: tuple[str, ...] = CATEGORY_FEATURES
    numeric: tuple[str, ...] = NUMERIC_FEATURES
    label: str = LABEL
    key: tuple[str, ...] = ROW_KEY


DEFAULT_SPEC = FeatureSpec()


def category_index(df: DataFrame, columns: Sequence[str], part: str | None = None, n_parts: int = 0) -> DataFrame:
    """``(column_name, category, idx, n_rows, has_slot)`` for every category value.

    Null values are not categories. The values are sorted into ranges and
    numbered within each, starting where the range before it ended, so that a
    column with very many values is not one task. The ranges are written to the
    shared folder, because their bounds come from a sample. If the column
    ``part`` numbers parts of the rows from 0, ``by_part`` has the count in each.
    """
    parts = [part] if part else []
    long = df.select(*parts, *columns).unpivot(parts, list(columns), "column_name", "category")
    by_part = [F.array(*[F.count_if(F.col(part) == p) for p in range(n_parts)]).alias("by_part")] if part else []
    counts = (long.where(F.col("category").isNotNull())
              .groupBy("column_name", "category").agg(F.count(F.lit(1)).alias("n_rows"), *by_part))
    ranged = write_table(
        counts.repartitionByRange("column_name", F.desc("n_rows"), "category").withColumn("_part", F.spark_partition_id()),
        new_output_dir(df.sparkSession, "category_ranges"))
    earlier = Window.partitionBy("column_name").orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    ranges = (ranged.groupBy("column_name", "_part").agg(F.count(F.lit(1)).alias("_n"))
             .withColumn("_before", F.coalesce(F.sum("_n").over(earlier), F.lit(0)))
             .withColumn("_k", F.sum("_n").over(Window.partitionBy("column_name"))))
    ranked = Window.partitionBy("column_name", "_part").orderBy(F.desc("n_rows"), F.asc("category"))
    return (ranged.withColumn("_rank", F.row_number().over(ranked))
            .join(F.broadcast(ranges), ["column_name", "_part"])  # a row for each range and column
            .withColumn("idx", (F.col("_before") + F.col("_rank") - 1).cast("int"))
            .select("column_name", "category", "idx", "n_rows", (F.col("idx") < F.col("_k") - 1).alias("has_slot"), *(["by_part"] if part else [])))


@dataclass
class Vocabulary:
    """Fitted category numbering for a :class:`FeatureSpec`.

    ``index`` is the stored :func:`category_index` of the fitting rows,
    ``sizes[c]`` the number of column c's categories and ``n_rows`` the number
    of rows.
    """

    spec: FeatureSpec
    index: DataFrame
    sizes: dict[str, int]
    n_rows: int
    offsets: dict[str, int] = field(init=False)
    width: int = field(init=False)

    def __post_init__(self) -> None:
        offset = 0
        self.offsets = {}
        for c in self.spec.categorical:
            self.offsets[c] = offset
            offset += max(self.sizes[c] - 1, 0)
        for c in self.spec.numeric:
            self.offsets[c] = offset
            offset += 1
        self.width = offset

    def index_column(self, c: str) -> str:
        return f"{c}__index"

    def numbered(self, df: DataFrame, handle_invalid: str = "skip") -> DataFrame:
        """``df`` with each category's number in its :meth:`index_column`.

        ``skip`` drops rows with a null or unseen category; ``keep`` gives them
        the number K (one past the last category).
        """
        # Large columns come last: their rows are shuffled, by then without the other columns' texts.
        for c in sorted(self.spec.categorical, key=lambda c: self.sizes[c] > SMALL_CATEGORY):
            known = self.index.where(F.col("column_name") == c).select(
                F.col("category").alias("_category"), F.col("idx").alias(self.index_column(c)), F.col("n_rows").alias("n"))
            if self.sizes[c] <= SMALL_CATEGORY:
                df = df.join(F.broadcast(known.drop("n")), F.col(c) == F.col("_category"), "left").drop("_category")
            else:
                features = [*self.spec.categorical, *self.spec.numeric]
                df = spread_lookup(df.withColumn("_category", F.col(c)), known, "_category", self.n_rows, features).drop("_category")
            if handle_invalid == "skip":
                df = df.where(F.col(self.index_column(c)).isNotNull())
            else:
                df = df.withColumn(self.index_column(c), F.coalesce(self.index_column(c), F.lit(self.sizes[c])))
        return df

    def catalog(self, spark: SparkSession) -> DataFrame:
        """``(idx, block, category, n_rows)``: the meaning of every slot."""
        blocks = [self.index.where((F.col("column_name") == c) & F.col("has_slot"))
                  .select((F.col("idx") + F.lit(self.offsets[c])).alias("idx"), F.col("column_name").alias("block"), "category", "n_rows")
                  for c in self.spec.categorical]
        out = spark.createDataFrame([(self.offsets[c], c, None, self.n_rows) for c in self.spec.numeric],
                                    "idx int, block string, category string, n_rows bigint")
        for block in blocks:
            out = out.unionByName(block)
        return out

    def width_report(self, spark: SparkSession) -> DataFrame:
        """One row per block: categories, slots, first slot and total width."""
        rows = [(c, self.sizes[c], max(self.sizes[c] - 1, 0), self.offsets[c], self.width)
                for c in self.spec.categorical]
        rows += [(c, 1, 1, self.offsets[c], self.width) for c in self.spec.numeric]
        return spark.createDataFrame(
            rows, "block string, n_categories bigint, n_slots int, first_idx int, total_width int")


def fit_vocabulary(df: DataFrame, spec: FeatureSpec = DEFAULT_SPEC, part: str | None = None, n_parts: int = 0) -> Vocabulary:
    """Number the categories of ``df`` and store them in the shared folder."""
    index = write_table(category_index(df, spec.categorical, part, n_parts), new_output_dir(df.sparkSession, "vocabulary"))
    totals = {r["column_name"]: (int(r["k"]), int(r["n"])) for r in index.groupBy("column_name").agg(
        F.count(F.lit(1)).alias("k"), F.sum("n_rows").alias("n")).collect()}
    sizes = {c: totals.get(c, (0, 0))[0] for c in spec.categorical}
    n_rows = totals.get(spec.categorical[0], (0, 0))[1] if spec.categorical else df.count()
    return Vocabulary(spec, index, sizes, n_rows)


def shared_vocabulary(df: DataFrame, part: str, runs: Sequence[Sequence[int]],
                      spec: FeatureSpec = DEFAULT_SPEC) -> tuple[Vocabulary, list[frozenset[int]]]:
    """One vocabulary for several fits, each on the rows of some parts.

    Every category has a slot here. The sets list, for each of ``runs``, the
    slots that a vocabulary of its parts alone would not give: those of the
    least frequent categories.
    """
    vocab = fit_vocabulary(df, spec, part, 1 + max(p for run in runs for p in run))
    counts = [reduce(add, [F.col("by_part")[p] for p in run]) for run in runs]
    rarest = vocab.index.groupBy("column_name").agg(
        *[F.max_by("idx", F.when(n > 0, F.struct(-n, "category"))).alias(f"rarest{k}") for k, n in enumerate(counts)]).collect()
    vocab = replace(vocab, sizes={c: size + 1 for c, size in vocab.sizes.items()})
    return vocab, [frozenset(vocab.offsets[r["column_name"]] + r[f"rarest{k}"] for r in rarest if r[f"rarest{k}"] is not None)
                   for k in range(len(runs))]


def encode_arrays(df: DataFrame, vocab: Vocabulary, handle_invalid: str = "skip") -> DataFrame:
    """Add ``width``, ``feature_indices`` and ``feature_values`` from the vocabulary.

    With ``skip`` a row with an unseen or null category, or a null or NaN
    numeric feature, is dropped.
    """
    indexed = vocab.numbered(df, handle_invalid)
    if handle_invalid == "skip":
        for c in vocab.spec.numeric:
            indexed = indexed.where(F.col(c).isNotNull() & ~F.isnan(F.col(c).cast("double")))
    return add_slot_arrays(indexed, vocab).drop(*[vocab.index_column(c) for c in vocab.spec.categorical])


def add_slot_arrays(indexed: DataFrame, vocab: Vocabulary) -> DataFrame:
    """Sparse slot arrays from the category numbers, by offset arithmetic.

    An indicator slot is listed when its category has a slot; a numeric slot
    when its value is non-zero.
    """
    spec = vocab.spec
    slots: list[Column] = []
    values: list[Column] = []
    for c in spec.categorical:
        k = vocab.sizes[c]
        i = F.col(vocab.index_column(c)).cast("int")
        has = i < F.lit(k - 1)
        slots.append(F.when(has, i + F.lit(vocab.offsets[c])))
        values.append(F.when(has, F.lit(1.0)))
    for c in spec.numeric:
        v = F.col(c).cast("double")
        set_ = v != F.lit(0.0)
        slots.append(F.when(set_, F.lit(vocab.offsets[c])))
        values.append(F.when(set_, v))
    return (indexed
            .withColumn("width", F.lit(vocab.width))
            .withColumn("feature_indices", F.array_compact(F.array(*slots)))
            .withColumn("feature_values", F.array_compact(F.array(*values))))


def _slot_arrays(owner: np.ndarray, slots: np.ndarray, values: np.ndarray, listed: pa.Array) -> pa.StructArray:
    """The non-zero entries, ordered by row, as slot and value lists; null where ``listed`` is."""
    kept = values != 0
    ends = pa.array(np.append(0, np.cumsum(np.bincount(owner[kept], minlength=len(listed)))).astype(np.int32))
    arrays = [pa.ListArray.from_arrays(ends, pa.array(c[kept], kind), mask=listed.is_null()) for c, kind in (
        (slots, pa.int32()), (values, pa.float64()))]
    return pa.StructArray.from_arrays(arrays, names=["indices", "values"])


def _flat_entries(listed: pa.Array, found: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Row, slot and value of every listed entry."""
    owner = np.repeat(np.arange(len(listed)), listed.value_lengths().fill_null(0).to_numpy(zero_copy_only=False))
    return owner, *(c.flatten().to_numpy(zero_copy_only=False) for c in (listed, found))


def _with_arrays(table: DataFrame, changed: Callable[..., Column]) -> DataFrame:
    """Replace the slot arrays by those that ``changed`` makes of them."""
    return (table.withColumn("_changed", changed("feature_indices", "feature_values"))
            .withColumn("feature_indices", F.col("_changed.indices"))
            .withColumn("feature_values", F.col("_changed.values"))
            .drop("_changed"))


def sliced_arrays(table: DataFrame, slots: Sequence[int]) -> DataFrame:
    """Keep only ``slots`` (different ones, renumbered 0..k-1 in the order given) as sparse arrays."""
    number = np.argsort(np.array(slots, dtype=np.int64))
    known = np.append(np.array(slots, dtype=np.int64)[number], -1)

    @F.arrow_udf("struct<indices: array<int>, values: array<double>>")
    def sliced(listed: pa.Array, found: pa.Array) -> pa.Array:
        owner, entries, values = _flat_entries(listed, found)
        place = np.searchsorted(known[:-1], entries)
        kept = np.flatnonzero(known[place] == entries)
        owner, entries, values = owner[kept], number[place[kept]], values[kept]
        order = np.lexsort((entries, owner))
        return _slot_arrays(owner[order], entries[order], values[order], listed)

    return _with_arrays(table, sliced).withColumn("width", F.lit(len(slots)))


# -- slot statistics and scaling on sparse arrays ---------------------------

def _entries(table: DataFrame) -> DataFrame:
    """``(idx, value)`` for every listed (non-zero) slot of every row."""
    return table.select(F.inline(F.arrays_zip(F.col("feature_indices").alias("idx"),
                                              F.col("feature_values").alias("value"))))


def slot_value_counts(table: DataFrame, width: int) -> DataFrame:
    """``(idx, value, n)`` over all rows, implicit zeros included.

    Only listed entries are exploded; the zeros of a slot are its row count
    minus its listed count, added as one ``(idx, 0.0, n)`` row.
    """
    spark = table.sparkSession
    n_rows = table.count()
    listed = _entries(table).groupBy("idx", "value").agg(F.count(F.lit(1)).alias("n"))
    per_slot = listed.groupBy("idx").agg(F.sum("n").alias("listed"))
    slots = spark.range(width).select(F.col("id").cast("int").alias("idx"))
    zeros = (slots.join(per_slot, "idx", "left")
             .select("idx", F.lit(0.0).alias("value"),
                     (F.lit(n_rows) - F.coalesce("listed", F.lit(0))).alias("n"))
             .where(F.col("n") > 0))
    return (listed.unionByName(zeros)
            .groupBy("idx", "value").agg(F.sum("n").alias("n")))


def slot_statistics(table: DataFrame, width: int) -> DataFrame:
    """Per slot: min, max, mean, interpolated q1 and q3, and rows with a non-zero value."""
    counts = slot_value_counts(table, width)
    return (counts.groupBy("idx").agg(
                F.min("value").alias("min_value"),
                F.max("value").alias("max_value"),
                F.try_divide(F.sum(F.col("value") * F.col("n")), F.sum("n")).alias("mean"),
                F.percentile("value", [0.25, 0.75], F.col("n")).alias("q"),
                F.coalesce(F.sum(F.when(F.col("value") != 0, F.col("n"))), F.lit(0)).alias("nonzero_rows"))
            .select("idx", "min_value", "max_value", "mean", F.col("q")[0].alias("q1"),
                    F.col("q")[1].alias("q3"), "nonzero_rows")
            .orderBy("idx"))


def slot_rank_quartiles(table: DataFrame, width: int) -> DataFrame:
    """Per slot ``(idx, q1, q3)`` as actual values at ranks ceil(0.25 n) and ceil(0.75 n).

    A cumulative count over each slot's distinct values finds the value at a
    given rank; each window holds one slot's distinct values only.
    """
    counts = slot_value_counts(table, width)
    ordered = Window.partitionBy("idx").orderBy("value")
    total = Window.partitionBy("idx")
    ranked = (counts.withColumn("cum", F.sum("n").over(ordered.rowsBetween(Window.unboundedPreceding, 0)))
              .withColumn("total", F.sum("n").over(total)))
    def rank(p: float) -> Column:
        return F.greatest(F.ceil(F.lit(p) * F.col("total")), F.lit(1))

    return (ranked.groupBy("idx").agg(
        F.min_by("value", F.when(F.col("cum") >= rank(0.25), F.col("cum"))).alias("q1"),
        F.min_by("value", F.when(F.col("cum") >= rank(0.75), F.col("cum"))).alias("q3")))


def _rescale(table: DataFrame, slots: Sequence[int], scale: Callable[[np.ndarray, np.ndarray], np.ndarray], rest: float = 1.0,
             fills: Sequence[tuple[int, float]] = ()) -> DataFrame:
    """Apply ``scale(places, values)`` to the listed entries of ``slots``, multiply others by ``rest``, keep non-zero results.

    ``places`` are the entries' slots as places in ``slots``, which is sorted.
    ``fills`` lists ``(slot, value)`` for slots whose implicit zero scales to
    a non-zero value; they are added to rows that do not list the slot.
    """
    chosen = np.append(np.array(slots, dtype=np.int64), -1)

    @F.arrow_udf("struct<indices: array<int>, values: array<double>>")
    def scaled(listed: pa.Array, found: pa.Array) -> pa.Array:
        owner, entries, values = _flat_entries(listed, found)
        place = np.searchsorted(chosen[:-1], entries)
        own = chosen[place] == entries
        result = values * rest
        result[own] = scale(place[own], values[own])
        for slot, value in fills:
            without = np.ones(len(listed), dtype=bool)
            without[owner[entries == slot]] = False
            added = np.flatnonzero(without & listed.is_valid().to_numpy(zero_copy_only=False))
            owner, entries, result = (np.concatenate(pair) for pair in (
                (owner, added), (entries, np.full(len(added), slot)), (result, np.full(len(added), value))))
        if fills:
            order = np.lexsort((entries, owner))
            owner, entries, result = owner[order], entries[order], result[order]
        return _slot_arrays(owner, entries, result, listed)

    return _with_arrays(table, scaled)


def min_max_scale(table: DataFrame, width: int) -> DataFrame:
    """``(x - min) / (max - min)`` per slot over all rows (0.5 where max = min).

    Minimum and maximum include the implicit zeros: a slot listed in fewer
    rows than the table has also holds 0. Both come from one aggregation over
    the listed entries. A slot whose zeros would scale to a non-zero value (a
    negative minimum, or a constant slot) is listed in every row.
    """
    n_rows = table.count()
    stats = _entries(table).groupBy("idx").agg(
        F.min("value").alias("lo"), F.max("value").alias("hi"), F.count(F.lit(1)).alias("listed"))
    # Indicators range from 0 to 1 and keep their values; only the other slots reach the driver.
    indicator = (F.col("lo") == 1) & (F.col("hi") == 1) & (F.col("listed") < n_rows)
    found = stats.agg(F.count(F.lit(1)).alias("n"), F.collect_list(F.when(~indicator, F.struct("idx", "lo", "hi", "listed"))).alias("rest")).first()
    bounds: dict[int, tuple[float, float]] = {}
    for r in found["rest"]:
        zero = [0.0] if int(r["listed"]) < n_rows else []
        bounds[int(r["idx"])] = min(float(r["lo"]), *zero, float(r["hi"])), max(float(r["hi"]), *zero, float(r["lo"]))
    if n_rows and found["n"] < width:  # slots that are 0 in every row
        slots = table.sparkSession.range(width).select(F.col("id").cast("int").alias("idx"))
        bounds |= {r["idx"]: (0.0, 0.0) for r in slots.join(stats, "idx", "left_anti").collect()}

    slots = sorted(bounds)
    low, high = np.array([bounds[j] for j in slots]).reshape(-1, 2).T

    def scale(place: np.ndarray, values: np.ndarray) -> np.ndarray:
        span = (high - low)[place]
        return np.where(span == 0, 0.5, (values - low[place]) / np.where(span == 0, 1, span))

    zero_scaled = [(j, 0.5 if b == a else -a / (b - a)) for j, (a, b) in sorted(bounds.items())]
    return _rescale(table, slots, scale, fills=[(j, z) for j, z in zero_scaled if z != 0.0])


def robust_scale(table: DataFrame, width: int, slots: Sequence[int] | None = None) -> DataFrame:
    """``x / (q3 - q1)`` per slot, not centred; 0 where q3 = q1.

    Quartiles are actual values at ranks ceil(0.25 n) and ceil(0.75 n) over all
    rows with their zeros, so they differ only for numeric slots and for
    indicators of a quarter of the rows or more. With ``slots`` only those are
    scaled and the rest keep their values.
    """
    spread = slot_rank_quartiles(table, width).select("idx", (F.col("q3") - F.col("q1")).alias("iqr")).where("iqr <> 0")
    if slots is not None:
        spread = spread.where(F.col("idx").isin(list(slots)))
    factors = {j: 0.0 for j in slots or ()} | {int(r["idx"]): 1.0 / float(r["iqr"]) for r in spread.collect()}
    known = sorted(factors)
    by_place = np.array([factors[j] for j in known])
    return _rescale(table, known, lambda place, values: values * by_place[place], 0.0 if slots is None else 1.0)


def densify_vectors(col: Column | str) -> Column:
    """A vector column made dense (same values), with null vectors passed through.

    Built-in expressions only; ``vector_to_array`` alone would fail on null.
    """
    c = F.col(col) if isinstance(col, str) else col
    return F.when(c.isNotNull(), array_to_vector(vector_to_array(c)))


def dense_array() -> Column:
    """The listed entries, in slot order, as a dense array of length ``width``; null stays null.

    Rows with few entries are put together from runs of zeros, which Spark's
    compiled code copies as plain numbers; longer lists are filled entry by entry.
    """
    none = F.array().cast("array<int>")
    before = F.concat(F.array(F.lit(-1)), F.coalesce("feature_indices", none))
    entries = F.arrays_zip(F.col("feature_indices").alias("i"), F.col("feature_values").alias("v"),
                           F.slice(before, 1, F.size(before) - 1).alias("last"))
    filled = F.transform(entries, lambda e: F.concat(F.array_repeat(F.lit(0.0), e["i"] - e["last"] - 1), F.array(e["v"])))
    rest = F.array_repeat(F.lit(0.0), F.col("width") - F.element_at(before, -1) - 1)

    runs, last = [], F.lit(-1)
    for k in range(FEW_ENTRIES):
        slot = F.coalesce(F.get("feature_indices", F.lit(k)), F.col("width"))
        runs += [F.array_repeat(F.lit(0.0), slot - last - 1), F.slice("feature_values", k + 1, 1)]
        last = slot
    few = F.concat(*runs, F.array_repeat(F.lit(0.0), F.col("width") - last - 1))
    return F.when(F.size("feature_indices") <= FEW_ENTRIES, F.when(F.col("feature_indices").isNotNull(), few)).when(
        F.col("feature_indices").isNotNull(), F.flatten(F.concat(filled, F.array(rest))))


def slice_slots(slots: Sequence[int]) -> Column:
    """Values of the listed ``slots``, in the order given (0.0 when not set)."""
    chosen = F.array(*[F.lit(int(s)) for s in slots])
    return F.transform(chosen, lambda s: F.when(
        F.array_position(F.col("feature_indices"), s) > 0,
        F.element_at(F.col("feature_values"), F.array_position(F.col("feature_indices"), s).cast("int")),
    ).otherwise(F.lit(0.0)))
