"""Exact least squares on sparse slot arrays with one large block of indicators.

The winery indicators are most of a feature vector, and every row sets one of
them at most. They need no iterative solver: subtracting each winery's means
from label and features removes the block (the Frisch-Waugh-Lovell theorem),
the few other slots are solved from one small matrix, and each winery's effect
is what its rows have left on average. The effects stay a distributed table.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from vinoscope.operators import features as FE
from vinoscope.operators.joins import distinct_places, gathered, spread_lookup
from vinoscope.session import new_output_dir, write_table

NO_SLOT = -1  # group of the rows that set no indicator of the block
GROUPS_AT_ONCE = 1_000  # groups that are widened to all slots together
ROWS_AT_ONCE = 100_000  # rows whose entries are summed by group together


def solve_normal_equations(matrix: np.ndarray, right: np.ndarray, sizes: np.ndarray, tolerance: float = 1e-10) -> np.ndarray:
    """Solve a symmetric positive semidefinite system; slots that others determine get 0.

    ``sizes`` are the slots' sums of squares before anything was subtracted: what
    is left of a determined slot is a rounding error of these.
    """
    scale = np.sqrt(sizes)
    scale[scale == 0] = 1
    work, target = matrix / scale / scale[:, None], right / scale
    free, solved = np.ones(len(target), dtype=bool), np.zeros(len(target), dtype=bool)
    while free.any():
        pivot = int(np.argmax(np.where(free, np.diag(work), -1)))
        free[pivot] = False
        if work[pivot, pivot] <= tolerance:
            break
        solved[pivot] = True
        row, value = work[pivot] / work[pivot, pivot], target[pivot] / work[pivot, pivot]
        factors = work[:, pivot].copy()
        factors[pivot] = 0
        work, target = work - factors[:, None] * row, target - factors * value
        work[pivot], target[pivot] = row, value
    return np.where(solved, target, 0) / scale


@dataclass
class LeastSquaresModel:
    """A fitted model: coefficients of the slots outside the block, and the effect of each group."""

    block: tuple[int, int]      # first slot of the indicator block and the slot after its last
    coefficients: np.ndarray    # of the other slots, in slot order
    levels: DataFrame           # slot, n, effect0, effect1...: rows that set this indicator, and their level in all models fitted together
    number: int                 # this model's place among them
    intercept: float            # level of rows without an indicator, or with one never seen
    n_rows: int
    n_groups: int

    @property
    def effects(self) -> DataFrame:
        return self.levels.select("slot", "n", F.col(f"effect{self.number}").alias("effect"))

    def transform(self, frame: DataFrame, output: str = "prediction") -> DataFrame:
        """Add the column ``output``; every row is kept."""
        return predict_all([self], frame, [output])

    def coefficient_table(self, catalog: DataFrame) -> DataFrame:
        """``(idx, block, category, coefficient)`` for every slot; the intercept is idx -1."""
        first, end = self.block
        spark = catalog.sparkSession
        places = [k if k < first else k + end - first for k in range(len(self.coefficients))]
        others = spark.createDataFrame([(NO_SLOT, self.intercept), *zip(places, self.coefficients.tolist())],
                                       "idx int, coefficient double")
        known = self.effects.where(F.col("slot") != NO_SLOT).select(
            F.col("slot").alias("idx"), (F.col("effect") - F.lit(self.intercept)).alias("coefficient"))
        slots = catalog.select("idx", "block", "category").union(
            spark.createDataFrame([(NO_SLOT, "intercept", None)], "idx int, block string, category string"))
        return (slots.join(others.union(known), "idx", "left")
                .select("idx", "block", "category", F.coalesce("coefficient", F.lit(0.0)).alias("coefficient")))


def predict_all(models: Sequence[LeastSquaresModel], frame: DataFrame, names: Sequence[str]) -> DataFrame:
    """Add each model's prediction as the column of ``names``; the models were fitted together.

    A row looks its group up once for all of them.
    """
    first = models[0]
    effects = first.levels.select(F.col("slot").alias("_known"), "n", *[F.col(f"effect{m.number}").alias(f"_effect{k}") for k, m in enumerate(models)])
    explained = slot_sums(np.stack([m.coefficients for m in models], axis=1), first.block)
    # Summed up before the look-up, so that it need not move the slot arrays.
    frame = frame.withColumn("_slot", group_slot(first.block)).withColumn("_explained", explained("feature_indices", "feature_values"))
    if first.n_groups <= FE.SMALL_CATEGORY:
        frame = frame.join(F.broadcast(effects.drop("n")), F.col("_slot") == F.col("_known"), "left").drop("_known")
    else:
        frame = spread_lookup(frame, effects.withColumnRenamed("_known", "_slot"), "_slot", first.n_rows, ["feature_indices", "feature_values"])
    return (frame
            .withColumns({name: F.coalesce(f"_effect{k}", F.lit(m.intercept)) + F.col("_explained")[k]
                          for k, (name, m) in enumerate(zip(names, models))})
            .drop("_slot", "_explained", *[f"_effect{k}" for k in range(len(models))]))


def group_slot(block: tuple[int, int]) -> Column:
    """The slot of the block that a row sets, or ``NO_SLOT``."""
    inside = F.filter("feature_indices", lambda i: (i >= block[0]) & (i < block[1]))
    return F.coalesce(F.try_element_at(inside, F.lit(1)), F.lit(NO_SLOT))


def _flat(lists: pa.Array | pa.ChunkedArray) -> tuple[np.ndarray, np.ndarray]:
    """The row of every element of a list column, and the elements."""
    lists = lists.combine_chunks() if isinstance(lists, pa.ChunkedArray) else lists
    lengths = lists.value_lengths().fill_null(0).to_numpy(zero_copy_only=False)
    return np.repeat(np.arange(len(lists)), lengths), lists.flatten().to_numpy(zero_copy_only=False)


def _outside(block: tuple[int, int], owner: np.ndarray, slots: np.ndarray, values: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The entries outside the block, with slots numbered without it."""
    first, end = block
    kept = (slots < first) | (slots >= end)
    owner, slots, values = owner[kept], slots[kept].astype(np.int64), values[kept]
    return owner, np.where(slots < first, slots, slots - (end - first)), values


def slot_sums(weights: np.ndarray, block: tuple[int, int]) -> Callable[..., Column]:
    """A function of slot and value lists: the values' weighted sum for each column of ``weights``.

    ``weights`` has a row for each slot outside the block.
    """
    @F.arrow_udf("array<double>")
    def sums(slots: pa.Array, values: pa.Array) -> pa.Array:
        owner, listed = _flat(slots)
        owner, listed, found = _outside(block, owner, listed, _flat(values)[1])
        totals = np.stack([np.bincount(owner, found * w[listed], len(slots)) for w in weights.T], axis=1, dtype=float)
        ends = np.arange(len(slots) + 1, dtype=np.int32) * weights.shape[1]
        return pa.ListArray.from_arrays(pa.array(ends), pa.array(totals.ravel()))

    return sums


def add_products(total: np.ndarray, owner: np.ndarray, slots: np.ndarray, values: np.ndarray, weights: np.ndarray) -> None:
    """Add every row's products of two entries to the matrices ``total``, once for each column of ``weights``.

    Entries come row by row. Rows with many entries are widened to all slots
    and multiplied as matrices, the others pair by pair.
    """
    size = total.shape[1]
    lengths = np.bincount(owner, minlength=len(weights))
    wide = lengths ** 2 * 50 > size ** 2
    if wide.any():
        place = np.cumsum(wide) - 1
        chosen = wide[owner]
        at, slot, value = place[owner[chosen]], slots[chosen], values[chosen]
        for start in range(0, int(wide.sum()), GROUPS_AT_ONCE):
            part = slice(*np.searchsorted(at, [start, start + GROUPS_AT_ONCE]))
            own = weights[wide][start:start + GROUPS_AT_ONCE]
            rows = np.bincount((at[part] - start) * size + slot[part], value[part], len(own) * size).reshape(-1, size)
            for k in range(len(total)):
                total[k] += (rows * own[:, k, None]).T @ rows
        owner, slots, values = owner[~chosen], slots[~chosen], values[~chosen]
        lengths = np.where(wide, 0, lengths)
    starts = np.cumsum(lengths) - lengths
    for length in np.unique(lengths[lengths > 0]):
        rows = np.flatnonzero(lengths == length)
        for start in range(0, len(rows), GROUPS_AT_ONCE * 10):
            row = rows[start:start + GROUPS_AT_ONCE * 10]
            at = starts[row] + np.arange(length)[:, None]
            slot, value = slots[at], values[at]
            # Each pair once: the other half of the matrix is its mirror image.
            cell = np.concatenate([slot[i] * size + slot[i:] for i in range(length)])
            product = np.concatenate([value[i] * np.concatenate([value[i:i + 1] / 2, value[i + 1:]]) for i in range(length)])
            for k in range(len(total)):
                half = np.bincount(cell.ravel(), (product * weights[row, k]).ravel(), size * size).reshape(size, size)
                total[k] += half + half.T


def _matrix_rows(total: np.ndarray) -> pa.RecordBatch:
    """``(i, sums)``: row i of all matrices, as bytes."""
    rows = [total[:, i].tobytes() for i in range(total.shape[1])]
    return pa.RecordBatch.from_arrays([pa.array(range(len(rows)), pa.int32()), pa.array(rows, pa.binary())], names=["i", "sums"])


def _added(table: pa.Table) -> pa.Table:
    """One matrix row from those of all tasks."""
    total = sum(np.frombuffer(row.as_buffer()) for row in table.column("sums"))
    return pa.table({"i": table.column("i")[:1], "sums": pa.array([total.tobytes()], pa.binary())})


def _collect_matrices(parts: DataFrame, count: int, size: int) -> np.ndarray:
    """The sum of the matrices that tasks made by :func:`_matrix_rows`."""
    total = np.zeros((count, size, size))
    for i, sums in parts.groupBy("i").applyInArrow(_added, "i int, sums binary").collect():
        total[:, i] = np.frombuffer(sums).reshape(count, size)
    return total


def fit_least_squares(train: DataFrame, label: str, width: int, block: tuple[int, int]) -> LeastSquaresModel:
    """Least squares with an intercept of ``label`` on all slots of ``train``.

    ``block`` is the range of slots of which a row sets one at most. The number
    of other slots is what the driver's matrix is bounded by; it depends on the
    number of regions, varieties and years and not on rows or wineries.
    """
    return fit_shrunken(train, label, width, block, [0.0])[0]


def fit_shrunken(train: DataFrame, label: str, width: int, block: tuple[int, int],
                 penalties: Sequence[float]) -> list[LeastSquaresModel]:
    """A :func:`fit_least_squares` model for each of ``penalties``, from the same sums over ``train``.

    Each minimizes the squared errors plus its penalty times the sum of squared
    coefficients; the intercept is free. With a penalty, a group's effect is
    what its rows have left, divided by their number plus the penalty.
    """
    return fit_on_parts(train, label, width, block, [Fit((0,), penalty) for penalty in penalties])


@dataclass(frozen=True)
class Fit:
    """One of several models fitted together: the parts of the rows that it learns from, and its penalty."""

    parts: tuple[int, ...]
    penalty: float = 0.0
    left_out: frozenset[int] = frozenset()  # slots without a coefficient


def fit_on_parts(rows: DataFrame, label: str, width: int, block: tuple[int, int], fits: Sequence[Fit],
                 part: str | None = None, mark_unseen: bool = True) -> list[LeastSquaresModel]:
    """A model for each of ``fits``, all from one set of sums over ``rows``.

    The column ``part`` numbers each row's part from 0; sums over several parts
    are sums of theirs, so rows are read once however many models share them.
    A slot that a model's rows never set predicts NaN where ``part`` is given;
    without ``mark_unseen`` it adds nothing, as in a model fitted alone.
    """
    constant = width - (block[1] - block[0])  # the intercept and the label follow the other slots
    size, n_parts = constant + 2, 1 + max(p for fit in fits for p in fit.parts)
    chosen = np.array([[float(p in fit.parts) for p in range(n_parts)] for fit in fits])
    penalties = np.array([fit.penalty for fit in fits])
    spark = rows.sparkSession
    rows = rows.select(F.col(label).cast("double").alias("y"), "feature_indices", "feature_values",
                       (F.col(part) if part else F.lit(0)).cast("int").alias("part"))
    mean = rows.agg(F.avg("y")).first()[0] or 0.0  # centred labels lose no digits in the sums
    rows = rows.withColumn("y", F.col("y") - F.lit(mean))

    def entries(batch: pa.RecordBatch) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Row, slot and value of all entries outside the block, with a one and the label for every row."""
        owner, slots = _flat(batch.column(1))
        owner, slots, values = _outside(block, owner, slots, _flat(batch.column(2))[1])
        lengths = np.bincount(owner, minlength=len(batch)) + 2
        ends, place = np.cumsum(lengths), np.arange(len(owner)) + 2 * owner
        all_slots, all_values = np.full(lengths.sum(), constant), np.ones(lengths.sum())
        all_slots[place], all_values[place] = slots, values
        all_slots[ends - 1], all_values[ends - 1] = constant + 1, batch.column(0).to_numpy()
        return np.repeat(np.arange(len(batch)), lengths), all_slots, all_values

    def row_sums(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """What the fits need of the rows, in one pass.

        There is a row for each group of many rows, with count and label sum by
        part and the sums of its entries by slot and part. At the end come the
        rows of the matrices of products, as :func:`_matrix_rows` makes them.
        """
        total = np.zeros((n_parts, size, size))
        for batch in gathered(batches, ROWS_AT_ONCE):
            (owner, slots, values), parts = entries(batch), batch.column(3).to_numpy().astype(np.int64)
            for k in np.unique(parts[parts < n_parts]):
                own = parts[owner] == k
                place = np.cumsum(parts == k) - 1
                add_products(total[k:k + 1], place[owner[own]], slots[own], values[own], np.ones((place[-1] + 1, 1)))
            at, listed = _flat(batch.column(1))
            inside = (listed >= block[0]) & (listed < block[1])
            of_row = np.full(len(batch), NO_SLOT)
            of_row[at[inside]] = listed[inside]
            groups, group = distinct_places(of_row)
            keys, place = distinct_places(group[owner] * size + slots)
            values[parts[owner] >= n_parts] = 0  # rows that no model learns from
            cell = place * n_parts + np.minimum(parts, n_parts - 1)[owner]
            totals = np.bincount(cell, values, len(keys) * n_parts).reshape(-1, n_parts)
            group, other = np.divmod(keys, size)
            ends = np.append(0, np.cumsum(np.bincount(group, minlength=len(groups)))).astype(np.int32)
            # Every row has a one and a label, the last two entries of its group.
            yield pa.RecordBatch.from_arrays(
                [pa.array(groups, pa.int32()), *map(pa.array, totals[ends[1:] - 2].T.copy()), *map(pa.array, totals[ends[1:] - 1].T.copy()),
                 pa.ListArray.from_arrays(pa.array(ends), pa.array(other, pa.int32())),
                 pa.ListArray.from_arrays(pa.array(ends * n_parts), pa.array(totals.ravel()))],
                names=names).append_column("i", pa.nulls(len(groups), pa.int32())).append_column("products", pa.nulls(len(groups), pa.binary()))
        matrix = _matrix_rows(total)
        empty = [pa.nulls(len(matrix), kind) for kind in (pa.int32(), *[pa.float64()] * 2 * n_parts, pa.list_(pa.int32()), pa.list_(pa.float64()))]
        yield pa.RecordBatch.from_arrays([*empty, *matrix.columns], names=[*names, "i", "products"])

    counts_in, labels_in = [f"n{p}" for p in range(n_parts)], [f"y{p}" for p in range(n_parts)]
    names = ["slot", *counts_in, *labels_in, "others", "sums"]
    sums = write_table(rows.mapInArrow(row_sums, ", ".join([
        "slot int", *(f"{c} double" for c in counts_in + labels_in), "others array<int>", "sums array<double>", "i int", "products binary"])),
        new_output_dir(spark, "row-sums"))
    # A group from several tasks lists a slot more than once; sums of products come out the same.
    groups = write_table(
        sums.where(F.col("slot").isNotNull()).groupBy("slot").agg(F.array(*[F.sum(c) for c in counts_in]).alias("n"), F.array(*[F.sum(c) for c in labels_in]).alias("y"),
                                 F.collect_list(F.struct("others", "sums")).alias("x"))
        .select("slot", "n", "y", F.flatten("x.others").alias("others"), F.flatten("x.sums").alias("sums")),
        new_output_dir(spark, "group-sums"))
    no_effect = [{slot for slot in fit.left_out if block[0] <= slot < block[1]} | {NO_SLOT} for fit in fits]

    def of_fits(column: pa.Array) -> np.ndarray:
        """Sums by part, added up for each fit."""
        return chosen @ column.flatten().to_numpy(zero_copy_only=False).reshape(-1, n_parts).T

    def group_products(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        # A group's own effect takes up all of its sums but for the share that a penalty leaves to the other slots.
        total, shares = np.zeros((len(fits), size, size)), np.zeros((len(fits), size))
        alike = len(set(map(tuple, chosen))) == 1
        for batch in batches:
            n, (owner, others), values = of_fits(batch.column(1)), _flat(batch.column(2)), of_fits(batch.column(3))
            inside = np.stack([~np.isin(batch.column(0).to_numpy(), list(slots)) for slots in no_effect]) & (n > 0)
            divisor = np.where(inside, n + penalties[:, None], 1.0)
            weights, left = np.where(inside, -1 / divisor, 0.0), np.where(inside, penalties[:, None] / divisor, 1.0)
            for k in [slice(None)] if alike else [slice(k, k + 1) for k in range(len(fits))]:
                add_products(total[k], owner, others.astype(np.int64), values[k][0], weights[k].T)
            shares += [np.bincount(others, v * share[owner], size) for v, share in zip(values, left)]
        total[:, constant], total[:, :, constant] = shares, shares
        yield _matrix_rows(total)

    by_part = _collect_matrices(sums.where(F.col("i").isNotNull()).select("i", F.col("products").alias("sums")), n_parts, size)
    matrices = _collect_matrices(groups.select("slot", "n", "others", "sums").mapInArrow(group_products, "i int, sums binary"), len(fits), size)
    solutions, counts = [], []
    for fit, matrix, parts in zip(fits, matrices, chosen):
        products = np.tensordot(parts, by_part, 1)
        sizes = np.diag(products)[:-1].copy()
        counts.append(int(products[constant, constant]))
        products[constant], products[:, constant] = 0, 0  # the groups' shares hold all of the intercept's sums
        matrix += products
        unused = [slot if slot < block[0] else slot - (block[1] - block[0]) for slot in fit.left_out if not block[0] <= slot < block[1]]
        matrix[unused], matrix[:, unused] = 0, 0
        matrix[np.arange(constant), np.arange(constant)] += fit.penalty
        solution = solve_normal_equations(matrix[:-1, :-1], matrix[:-1, -1], sizes + fit.penalty)
        solutions.append((solution, np.where(sizes[:constant] > 0, solution[:constant], np.nan if part and mark_unseen else 0.0)))

    free = np.array([solution[constant] for solution, _ in solutions])
    weights = np.array([[*solution[:constant], 0.0, 0.0] for solution, _ in solutions])

    def levels(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            n, y, (owner, others), values = of_fits(batch.column(1)), of_fits(batch.column(2)), _flat(batch.column(3)), of_fits(batch.column(4))
            explained = np.stack([np.bincount(owner, v * w[others], len(batch)) for v, w in zip(values, weights)])
            inside = np.stack([~np.isin(batch.column(0).to_numpy(), list(slots)) for slots in no_effect])
            own = np.where(inside, (y - free[:, None] * n - explained) / np.maximum(n + penalties[:, None], 1e-300), 0.0)
            effects = np.where((n > 0) | (~inside & mark_unseen), mean + free[:, None] + own, np.nan)
            total = batch.column(1).flatten().to_numpy().reshape(-1, n_parts).sum(axis=1).astype(np.int64)
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(total), *map(pa.array, n), *(pa.array(e, from_pandas=not mark_unseen) for e in effects)],
                                             names=["slot", "n", *[f"n{k}" for k in range(len(fits))], *[f"effect{k}" for k in range(len(fits))]])

    columns = ", ".join(f"{name}{k} double" for name in ("n", "effect") for k in range(len(fits)))
    effects = write_table(groups.mapInArrow(levels, f"slot int, n long, {columns}"), new_output_dir(spark, "group-effects"))
    means = effects.agg(F.count(F.lit(1)).alias("groups"), F.sum("n").alias("rows"), *[c for k, slots in enumerate(no_effect) for c in (
        F.count_if(F.col("slot").isin(list(slots)) & (F.col(f"n{k}") > 0)).alias(f"free{k}"),
        F.try_divide(F.sum(F.when(F.col(f"n{k}") > 0, F.col(f"effect{k}") * F.col(f"n{k}"))), F.sum(f"n{k}")).alias(f"mean{k}"))]).first()
    models = []
    for k, fit in enumerate(fits):
        # If every row sets an indicator, nothing but a penalty tells the intercept from the effects.
        determined = means[f"free{k}"] or fit.penalty > 0
        intercept = mean + float(free[k]) if determined else means[f"mean{k}"] or 0.0
        models.append(LeastSquaresModel(block, solutions[k][1], effects, k, float(intercept), counts[k], means["groups"]))
    return models
