"""Random regression forest (Breiman 2001) grown on sparse slot arrays.

Spark ML's tree learner turns every row into a dense array with one bin per
feature, so its cost grows with rows x width; with one-hot winery slots the
width is tens of thousands. This forest reads only each row's non-zero
entries (``feature_indices`` / ``feature_values``), so the work per level
grows with rows x non-zeros x trees, whatever the width.

The rows are read once and kept as blocks of many rows, from which the split
thresholds and all levels are taken. All trees grow together, one pass over the
blocks for each level:

1. Batches of rows are routed through the partial trees to their frontier
   nodes, and the non-zero entries of the slots that a node considers are summed
   per (tree, node, slot, bin). Only these sums are shuffled.
2. A slot's zeros are the node total minus its non-zero entries, so zeros are
   never materialized. An indicator's gain follows from one sum, so each task
   passes on only its best indicator per node. Cumulative sums over bins give every threshold split's
   variance gain; the best split per node (at most trees x 2^depth rows)
   reaches the driver, and its two sides are the totals of the node's children.

Bagging draws a Poisson(1) count per (row, tree) from a seeded hash of the
row key; each node considers about a third of the slots, drawn by a seeded
hash of (tree, node, slot), and one at least. Continuous slots are split at up to ``max_bins``
quantile thresholds; a 0/1 indicator has the single threshold 0. Importances
follow Spark ML: each split adds gain x node weight to its slot, each tree's
totals are scaled to sum 1, then averaged and scaled to sum 1.
"""

from __future__ import annotations

import math
from collections.abc import Iterator, Sequence
from dataclasses import dataclass, field
from itertools import islice

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from vinoscope.operators.joins import distinct_places, gathered
from vinoscope.schemas import FOREST_DEPTH, FOREST_SEED, FOREST_TREES
from vinoscope.session import new_output_dir, write_table

BLOCK_ROWS = 200_000  # rows that are summed together
# A block's distinct (slot, value) pairs and how often each occurs; every row's entries as places among these.
BLOCK_COLUMNS = {"slots": np.int32, "amounts": np.float64, "counts": np.int64, "places": np.int32, "lengths": np.int32, "y": np.float64, "weights": np.uint8}


def _poisson_one(u: np.ndarray) -> np.ndarray:
    """Poisson(1) draws from uniform ``u`` by inverting the distribution function."""
    chances = np.array([math.exp(-1.0) / math.factorial(k) for k in range(12)])
    return np.searchsorted(np.cumsum(chances), u, side="right")


def _uniform(*parts: Column) -> Column:
    """A deterministic uniform draw in [0, 1) from a hash of ``parts``."""
    return F.pmod(F.xxhash64(*parts), F.lit(1 << 30)).cast("double") / F.lit(float(1 << 30))


def _draw(seed: int, tree, node, slot) -> np.ndarray:
    """Uniform draws in [0, 1) for combinations of tree, node and slot."""
    mixed = np.asarray(slot, dtype=np.uint64)
    for part in (node, tree, seed):
        mixed = (mixed + np.asarray(part, dtype=np.uint64)) * np.uint64(0x9E3779B97F4A7C15)
        mixed = (mixed ^ (mixed >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
        mixed ^= mixed >> np.uint64(27)
    return (mixed >> np.uint64(11)) / float(1 << 53)


def split_entries(chosen: np.ndarray, slots: np.ndarray) -> np.ndarray:
    """Which of ``slots`` are among the few sorted ``chosen`` ones; the effort does not depend on the vector width."""
    return np.flatnonzero(np.append(chosen, -1)[np.searchsorted(chosen, slots)] == slots)


def reached_nodes(splits: np.ndarray, cuts: np.ndarray, depth: int, owner: np.ndarray, slots: np.ndarray, values: np.ndarray,
                  n_rows: int) -> np.ndarray:
    """The node that each row reaches after at most ``depth`` steps, in one tree or in each of several.

    ``owner``, ``slots`` and ``values`` are the rows' listed entries. Only those of
    slots that a tree splits on matter. All rows are compared with a node's
    threshold at once, which takes less time than to look up each row's own node.
    """
    chosen = np.unique(splits[splits >= 0])
    kept = split_entries(chosen, slots)
    found = np.zeros((len(chosen), n_rows), dtype=values.dtype)
    found[np.searchsorted(chosen, slots[kept]), owner[kept]] = values[kept]
    n_nodes = splits.shape[-1]
    columns = np.where(splits < 0, -1, np.searchsorted(chosen, splits)).reshape(-1, n_nodes).tolist()
    number = np.min_scalar_type(n_nodes).type
    result = np.zeros((len(columns), n_rows), dtype=number)
    for reached, column, cut in zip(result, columns, cuts.reshape(-1, n_nodes).tolist()):
        ends = {0: np.ones(n_rows, dtype=bool)}
        for node in range(2 ** depth - 1):
            if node in ends and column[node] >= 0:
                here, above = ends.pop(node), found[column[node]] > cut[node]
                ends[2 * node + 1], ends[2 * node + 2] = here & ~above, here & above
        for node, here in ends.items():
            reached += here * number(node)
    return result.astype(np.int64).reshape(*splits.shape[:-1], n_rows)


def unpacked(batches: Iterator[pa.RecordBatch]) -> Iterator[list[np.ndarray]]:
    """The arrays of every block."""
    for batch in batches:
        kinds = [BLOCK_COLUMNS[name] for name in batch.schema.names]
        for block in zip(*(column.to_pylist() for column in batch.columns)):
            yield [np.frombuffer(part, kind) for part, kind in zip(block, kinds)]


def uneven_slots(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The slots that list a value other than 1."""
    for slots, amounts in unpacked(batches):
        yield pa.RecordBatch.from_arrays([pa.array(np.unique(slots[amounts != 1]), pa.int32())], names=["idx"])


def value_counts(batches: Iterator[pa.RecordBatch], chosen: np.ndarray) -> Iterator[pa.RecordBatch]:
    """``(idx, value, n)``: how many of these rows list each value of the ``chosen`` slots."""
    for slots, amounts, counts in unpacked(batches):
        kept = split_entries(chosen, slots)
        yield pa.RecordBatch.from_arrays([pa.array(slots[kept], pa.int32()), pa.array(amounts[kept]), pa.array(counts[kept])], names=["idx", "value", "n"])


def variance_gain(total: np.ndarray, left: np.ndarray) -> np.ndarray:
    """How much less the label varies once ``total`` is parted into ``left`` and the rest; the last axis has weight, sum y and sum y^2."""
    def impurity(w: np.ndarray, wy: np.ndarray, wyy: np.ndarray) -> np.ndarray:
        return wyy / w - (wy / w) ** 2

    right, whole = total - left, total[..., 0]
    with np.errstate(divide="ignore", invalid="ignore"):
        gain = (impurity(*np.moveaxis(total, -1, 0)) - left[..., 0] / whole * impurity(*np.moveaxis(left, -1, 0))
                - right[..., 0] / whole * impurity(*np.moveaxis(right, -1, 0)))
    return np.where((left[..., 0] > 1e-9) & (right[..., 0] > 1e-9), gain, 0)


def gain_share(total: np.ndarray, gain: np.ndarray) -> np.ndarray:
    """Gain as a share of the variance. Slots that part a node's rows alike tie, whatever order their sums were added in."""
    with np.errstate(divide="ignore", invalid="ignore"):
        return np.round(gain / (total[:, 2] / total[:, 0] - (total[:, 1] / total[:, 0]) ** 2), 9)


@dataclass
class Level:
    """What a pass over the rows needs to know about the trees grown so far."""

    depth: int
    slots: np.ndarray        # (tree, node): split slot, -1 for a leaf
    cuts: np.ndarray         # (tree, node): number of the threshold among those of its slot
    totals: np.ndarray       # (tree, node, 3): weight, sum y, sum y^2 of the frontier nodes
    width: int
    thresholds: dict[int, list[float]]
    fraction: float
    seed: int

    def __post_init__(self) -> None:
        # With few slots a node could draw none; it always considers the one of the first slots with the smallest draw.
        trees, nodes = np.indices(self.slots.shape)
        draws = _draw(self.seed, trees[..., None], nodes[..., None], np.arange(min(self.width, 64)))
        self.surest = draws.argmin(axis=2) if self.width else np.zeros(self.slots.shape, dtype=int)
        self.bins = max(map(len, self.thresholds.values()), default=1) + 1

    def bin_of(self, slots: np.ndarray, values: np.ndarray) -> np.ndarray:
        """How many thresholds of its slot each value exceeds."""
        found = (values > 0).astype(np.int64)
        for slot, cuts in self.thresholds.items():
            own = slots == slot
            found[own] = np.searchsorted(cuts, values[own])
        return found

    @staticmethod
    def blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Many rows (slots, values, label, draw for each tree) as one."""
        for batch in gathered(batches, BLOCK_ROWS):
            lengths = batch.column(0).value_lengths().to_numpy(zero_copy_only=False)
            slots, values = (batch.column(k).flatten().to_numpy(zero_copy_only=False) for k in (0, 1))
            amounts, amount = distinct_places(values)
            pairs, places = distinct_places(slots.astype(np.int64) * max(len(amounts), 1) + amount)
            slot, amount = np.divmod(pairs, max(len(amounts), 1))
            parts = (slot, amounts[amount], np.bincount(places, minlength=len(pairs)), places, lengths, batch.column(2).to_numpy(),
                     _poisson_one(batch.column(3).flatten().to_numpy()))
            yield pa.RecordBatch.from_arrays([pa.array([part.astype(kind).tobytes()], pa.binary()) for part, kind in zip(parts, BLOCK_COLUMNS.values())],
                                             names=list(BLOCK_COLUMNS))

    @staticmethod
    def root_sums(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Weight, sum y and sum y^2 of all rows for each tree."""
        for y, weights in unpacked(batches):
            w = weights.reshape(len(y), -1).T.astype(float)
            yield pa.RecordBatch.from_arrays([pa.array(range(len(w)), pa.int32()), *map(pa.array, (w.sum(axis=1), w @ y, w @ (y * y)))],
                                             names=["tree", "w", "wy", "wyy"])

    def sums(self, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Weight, sum y and sum y^2 of the listed entries, per tree, frontier node, considered slot and bin."""
        first, n_trees = 2 ** self.depth - 1, len(self.slots)
        frontier = np.arange(first, 2 * first + 1)
        zero = self.bin_of(self.slots.ravel(), np.zeros(self.slots.size)).reshape(self.slots.shape)
        for slots, amounts, _, places, lengths, y, weights in unpacked(batches):
            weights = weights.reshape(-1, n_trees)
            codes, code = np.unique(slots.astype(np.int64) * self.bins + self.bin_of(slots, amounts), return_inverse=True)
            owner, places, (slots, bins) = np.repeat(np.arange(len(y)), lengths), code[places], np.divmod(codes, self.bins)
            # Rows are told apart by their bins, counted from the bin of an absent entry.
            steps = (bins - self.bin_of(slots, np.zeros(len(slots)))).astype(np.int16)
            split = np.flatnonzero(np.isin(slots, self.slots)[places])
            nodes = reached_nodes(self.slots, self.cuts - zero, self.depth, owner[split], slots[places[split]], steps[places[split]], len(y)) - first
            for tree, node in enumerate(nodes):
                w = weights[:, tree].astype(float)
                considered = (_draw(self.seed, tree, frontier[:, None], slots) < self.fraction) | (slots == self.surest[tree, frontier, None])
                # Rows that the tree did not draw, or that ended in a leaf, meet a last row of slots that nothing considers.
                considered = np.append(considered.ravel(), np.zeros(len(codes), dtype=bool))
                cell = (np.where((node >= 0) & (w > 0), node, len(frontier)) * len(codes))[owner] + places
                used = np.flatnonzero(considered[cell])
                if not len(used):
                    continue  # numpy would give whole numbers as the sums of nothing
                cell, row = cell[used], owner[used]
                wy = w * y
                w_sum = np.bincount(cell, w[row], len(considered))
                filled = np.flatnonzero(w_sum)
                at, code_at = np.divmod(filled, len(codes))
                others = [np.bincount(cell, v[row], len(considered))[filled] for v in (wy, wy * y)]
                yield pa.RecordBatch.from_arrays(
                    [*(pa.array(c, pa.int32()) for c in (np.full(len(at), tree), at + first, slots[code_at], bins[code_at])),
                     *map(pa.array, (w_sum[filled], *others))],
                    names=["tree", "node", "slot", "bin", "w", "wy", "wyy"])

    def leaders(self, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Complete sums without those of indicators that gain less than another one at their node."""
        own = np.array(sorted(self.thresholds), dtype=np.int64)
        for batch in batches:
            tree, node, slot, side = (batch.column(k).to_numpy() for k in range(4))
            binned = np.zeros(len(batch), dtype=bool)
            binned[split_entries(own, slot)] = True
            # With the single threshold 0, the entries above it decide the gain alone.
            row = np.flatnonzero(~binned & (side == 1))
            total = self.totals[tree[row], node[row]]
            left = total - np.stack([batch.column(k).to_numpy()[row] for k in (4, 5, 6)], axis=1)
            left[left[:, 0] < 1e-9] = 0
            share = gain_share(total, variance_gain(total, left))
            place = tree[row].astype(np.int64) * self.slots.shape[1] + node[row]
            order = np.lexsort((slot[row], -share, place))
            best = row[order[np.unique(place[order], return_index=True)[1]]]
            yield batch.take(pa.array(np.concatenate([np.flatnonzero(binned), best])))

    def splits(self, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """The threshold of highest variance gain for every slot (tree, node, slot, entries by bin)."""
        for batch in batches:
            tree, node, slot = (batch.column(k).to_numpy() for k in range(3))
            listed = batch.column(3).flatten()
            owner = np.repeat(np.arange(len(batch)), batch.column(3).value_lengths().to_numpy(zero_copy_only=False))
            sides = np.zeros((len(batch), self.bins, 3))
            sides[owner, listed.field("bin").to_numpy()] = np.stack([listed.field(c).to_numpy() for c in ("w", "wy", "wyy")], axis=1)
            total = self.totals[tree, node]
            rest = total - sides.sum(axis=1)
            rest[rest[:, 0] < 1e-9] = 0  # every row lists the slot
            sides[np.arange(len(batch)), self.bin_of(slot, np.zeros(len(batch)))] += rest
            left = sides.cumsum(axis=1)[:, :-1]
            gain = variance_gain(total[:, None], left)
            best = gain.argmax(axis=1)
            row = np.flatnonzero(gain[np.arange(len(batch)), best] > 1e-12)
            best = best[row]
            share = gain_share(total[row], gain[row, best])
            yield pa.RecordBatch.from_arrays(
                [*(pa.array(c[row], pa.int32()) for c in (tree, node, slot)), pa.array(best, pa.int32()), pa.array(gain[row, best]),
                 *(pa.array(left[row, best, k]) for k in range(3)), pa.array(share)],
                names=["tree", "node", "slot", "bin", "gain", "lw", "lwy", "lwyy", "share"])


@dataclass
class Tree:
    """One tree as heap arrays: node n has children 2n+1 and 2n+2."""

    slot: list[int]          # split slot, -1 for a leaf or a missing node
    threshold: list[float]   # go left when value <= threshold
    value: list[float]       # weighted mean label of the node
    exists: list[bool]

    @property
    def n_nodes(self) -> int:
        return sum(self.exists)

    @property
    def n_leaves(self) -> int:
        return sum(1 for n, e in enumerate(self.exists) if e and self.slot[n] < 0)

    @property
    def depth(self) -> int:
        return max((int(math.log2(n + 1)) for n, e in enumerate(self.exists) if e), default=0)


@dataclass
class SparseForestModel:
    """Fitted trees, their depth limit, vector width and the importances of the slots they split on."""

    trees: list[Tree]
    max_depth: int
    width: int
    importances: dict[int, float] = field(default_factory=dict)
    tree_weights: list[float] = field(default_factory=list)

    def prediction(self) -> Column:
        """Mean of the trees' leaf values, as a column over the slot arrays."""
        splits, cuts, values = (np.array([getattr(t, c) for t in self.trees]) for c in ("slot", "threshold", "value"))
        depth = self.max_depth

        @F.arrow_udf("double")
        def mean(listed: pa.Array, found: pa.Array) -> pa.Array:
            owner = np.repeat(np.arange(len(listed)), listed.value_lengths().to_numpy(zero_copy_only=False))
            entries, amounts = (c.flatten().to_numpy(zero_copy_only=False) for c in (listed, found))
            nodes = reached_nodes(splits, cuts, depth, owner, entries, amounts, len(listed))
            return pa.array(sum(value[node] for value, node in zip(values, nodes)) / len(splits))

        return mean("feature_indices", "feature_values")

    def transform(self, df: DataFrame, output: str = "prediction") -> DataFrame:
        return df.withColumn(output, self.prediction())

    def top_slots(self, k: int) -> list[int]:
        """The ``k`` slots of highest importance, ties (unused slots among them) by smaller index."""
        used = sorted(self.importances, key=lambda i: (-self.importances[i], i))
        unused = (i for i in range(self.width) if i not in self.importances)
        return [*used, *islice(unused, max(0, k - len(used)))][:k]


class SparseRandomForest:
    """Regression forest on ``feature_indices`` / ``feature_values`` arrays."""

    def __init__(self, label: str, key: Sequence[str], num_trees: int = FOREST_TREES,
                 max_depth: int = FOREST_DEPTH, seed: int = FOREST_SEED, max_bins: int = 32,
                 subset_fraction: float = 1.0 / 3.0, bootstrap: bool = True):
        self.label = label
        self.key = list(key)
        self.num_trees = num_trees
        self.max_depth = max_depth
        self.seed = seed
        self.max_bins = max_bins
        self.subset_fraction = subset_fraction
        self.bootstrap = bootstrap

    # -- thresholds ------------------------------------------------------------
    def _thresholds(self, base: DataFrame) -> dict[int, list[float]]:
        """Split thresholds of the slots that have others than the single 0.0 of an indicator."""
        n_rows = base.agg(F.sum(F.octet_length("y"))).first()[0] or 0
        n_rows //= np.dtype(BLOCK_COLUMNS["y"]).itemsize
        # Slots that list nothing but ones are indicators.
        uneven = base.select("slots", "amounts").mapInArrow(uneven_slots, "idx int").distinct()
        slots = np.array(sorted(i for i, in uneven.collect()), dtype=np.int64)

        def counted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            return value_counts(batches, slots)

        listed = base.select("slots", "amounts", "counts").mapInArrow(counted, "idx int, value double, n long").groupBy("idx", "value").agg(F.sum("n").alias("n"))
        per_slot = listed.groupBy("idx").agg(F.sum("n").alias("listed"))
        zeros = (per_slot.where(F.col("listed") < F.lit(n_rows))
                 .select("idx", F.lit(0.0).alias("value"), (F.lit(n_rows) - F.col("listed")).alias("n")))
        counts = listed.unionByName(zeros).groupBy("idx", "value").agg(F.sum("n").alias("n"))
        by_slot = Window.partitionBy("idx")
        ordered = by_slot.orderBy("value").rowsBetween(Window.unboundedPreceding, 0)
        b = F.lit(float(self.max_bins))
        ranked = (counts.withColumn("cum", F.sum("n").over(ordered))
                  .withColumn("total", F.sum("n").over(by_slot))
                  .withColumn("distinct", F.count(F.lit(1)).over(by_slot))
                  .withColumn("top", F.max("value").over(by_slot)))
        crosses = (F.floor(F.try_divide((F.col("cum") - F.col("n")) * b, F.col("total")))
                   < F.floor(F.try_divide(F.col("cum") * b, F.col("total"))))
        chosen = ranked.where((F.col("value") < F.col("top"))
                              & ((F.col("distinct") <= F.lit(self.max_bins)) | crosses))
        # Only numeric slots are left: a few dozen thresholds each.
        rows = (chosen.groupBy("idx").agg(F.sort_array(F.collect_list("value")).alias("values"))
                .where(F.col("values") != F.array(F.lit(0.0))).collect())
        return {int(r["idx"]): [float(v) for v in r["values"]] for r in rows}

    # -- growth ------------------------------------------------------------------
    def fit(self, table: DataFrame, width: int) -> SparseForestModel:
        key_cols = [F.col(k) for k in self.key]
        draws = F.array(*[_uniform(F.lit(self.seed), F.lit(t), *key_cols) if self.bootstrap else F.lit(0.5) for t in range(self.num_trees)])
        rows = table.select("feature_indices", "feature_values", F.col(self.label).cast("double").alias("y"), draws.alias("draws"))
        heap = 2 ** (self.max_depth + 1) - 1
        trees = [Tree([-1] * heap, [0.0] * heap, [0.0] * heap, [n == 0 for n in range(heap)])
                 for _ in range(self.num_trees)]
        gain_weight: list[dict[int, float]] = [{} for _ in range(self.num_trees)]
        cuts = np.zeros((self.num_trees, heap), dtype=np.int64)
        base = write_table(rows.mapInArrow(Level.blocks, ", ".join(f"{c} binary" for c in BLOCK_COLUMNS)),
                           new_output_dir(table.sparkSession, "forest-rows"))
        thresholds = self._thresholds(base)
        roots = (base.select("y", "weights").mapInArrow(Level.root_sums, "tree int, w double, wy double, wyy double")
                 .groupBy("tree").agg(*[F.sum(c) for c in ("w", "wy", "wyy")]).collect())
        totals = {(t, 0): tuple(sums) for t, *sums in sorted(roots) if sums[0] > 0}
        for depth in range(self.max_depth + 1):
            for (t, n), (weight, wy, _) in totals.items():
                trees[t].value[n] = wy / weight
                trees[t].exists[n] = True
            if depth == self.max_depth or not totals:
                break
            children: dict[tuple[int, int], tuple[float, float, float]] = {}
            for r in self._best_splits(base, self._level(trees, cuts, totals, depth, width, thresholds)):
                t, n, s = int(r.tree), int(r.node), int(r.slot)
                trees[t].slot[n], cuts[t, n] = s, int(r.bin)
                trees[t].threshold[n] = thresholds.get(s, [0.0])[int(r.bin)]
                weight, wy, wyy = totals[(t, n)]
                gain_weight[t][s] = gain_weight[t].get(s, 0.0) + float(r.gain) * weight
                # A split's two sides are its children's totals at the next level.
                children[(t, 2 * n + 1)] = (r.lw, r.lwy, r.lwyy)
                children[(t, 2 * n + 2)] = (weight - r.lw, wy - r.lwy, wyy - r.lwyy)
            totals = children
        importances: dict[int, float] = {}
        for per in gain_weight:
            total = sum(per.values())
            for j, g in per.items():
                importances[j] = importances.get(j, 0.0) + g / total
        norm = sum(importances.values())
        importances = {j: v / norm for j, v in sorted(importances.items())}
        return SparseForestModel(trees, self.max_depth, width, importances, [1.0] * self.num_trees)

    def _level(self, trees: list[Tree], cuts: np.ndarray, totals: dict[tuple[int, int], tuple[float, float, float]],
               depth: int, width: int, thresholds: dict[int, list[float]]) -> Level:
        known = np.zeros((len(trees), len(trees[0].slot), 3))
        for place, values in totals.items():
            known[place] = values
        return Level(depth, np.array([t.slot for t in trees]), cuts.copy(), known, width, thresholds, self.subset_fraction, self.seed)

    def _best_splits(self, base: DataFrame, level: Level) -> list:
        """Best variance-gain split of every frontier node (only nodes with gain > 0)."""
        schema = "tree int, node int, slot int, bin int, w double, wy double, wyy double"
        sums = (base.mapInArrow(level.sums, schema)
                .groupBy("tree", "node", "slot", "bin").agg(*[F.sum(c).alias(c) for c in ("w", "wy", "wyy")]))
        slots = sums.mapInArrow(level.leaders, schema).groupBy("tree", "node", "slot").agg(F.collect_list(F.struct("bin", "w", "wy", "wyy")).alias("entries"))
        scored = slots.mapInArrow(level.splits, "tree int, node int, slot int, bin int, gain double, lw double, lwy double, lwyy double, share double")
        best = scored.groupBy("tree", "node").agg(
            F.max_by(F.struct("slot", "bin", "gain", "lw", "lwy", "lwyy"),
                     F.struct(F.col("share"), -F.col("slot"), -F.col("bin"))).alias("b"))
        return best.select("tree", "node", "b.slot", "b.bin", "b.gain", "b.lw", "b.lwy", "b.lwyy").collect()
