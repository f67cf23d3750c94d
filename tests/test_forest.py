"""The sparse forest against an exhaustive search on a small table built in the test."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import pytest

from vinoscope.operators.forest import Level, SparseRandomForest, reached_nodes


def _table(spark, n=300, width=6, seed=5):
    rng = np.random.default_rng(seed)
    cat = rng.integers(0, 4, n)                      # one-hot block over slots 0..3
    x4 = rng.integers(1, 9, n).astype(float)         # a numeric slot with few values
    x5 = np.round(rng.normal(10, 3, n), 1)           # a numeric slot with many values
    x5[rng.random(n) < 0.2] = 0.0                    # some implicit zeros
    y = 5 * (cat == 1) - 3 * (cat == 2) + 0.8 * x4 + 0.3 * x5 + rng.normal(0, 0.5, n)
    dense = np.zeros((n, width))
    dense[np.arange(n), cat] = 1.0
    dense[:, 4], dense[:, 5] = x4, x5
    rows = []
    for i in range(n):
        idx = [j for j in range(width) if dense[i, j] != 0]
        rows.append((i, idx, [float(dense[i, j]) for j in idx], float(y[i])))
    df = spark.createDataFrame(rows, "id long, feature_indices array<int>, feature_values array<double>, y double")
    return df, dense, y


def _thresholds(col, max_bins):
    values, counts = np.unique(col, return_counts=True)
    if len(values) <= max_bins:
        return list(values[:-1])
    cum = np.cumsum(counts)
    total = cum[-1]
    out = []
    for v, c, n in zip(values, cum, counts):
        if v < values[-1] and np.floor((c - n) * max_bins / total) < np.floor(c * max_bins / total):
            out.append(v)
    return out


def _grow(dense, y, depth, max_depth, thresholds, node, tree):
    mean = y.mean()
    tree[node] = ("leaf", mean)
    if depth == max_depth or len(y) < 2:
        return
    def var(v):
        return (v * v).mean() - v.mean() ** 2

    best = None
    for j, ts in enumerate(thresholds):
        for t in ts:
            left = dense[:, j] <= t
            nl = left.sum()
            if nl == 0 or nl == len(y):
                continue
            gain = var(y) - nl / len(y) * var(y[left]) - (len(y) - nl) / len(y) * var(y[~left])
            key = (gain, -j, -t)
            if gain > 1e-12 and (best is None or key > best[0]):
                best = (key, j, t, left)
    if best is None:
        return
    _, j, t, left = best
    tree[node] = ("split", j, t)
    _grow(dense[left], y[left], depth + 1, max_depth, thresholds, 2 * node + 1, tree)
    _grow(dense[~left], y[~left], depth + 1, max_depth, thresholds, 2 * node + 2, tree)


def test_single_tree_matches_exhaustive_search(spark):
    df, dense, y = _table(spark)
    forest = SparseRandomForest("y", ["id"], num_trees=1, max_depth=3, subset_fraction=1.0,
                                bootstrap=False, max_bins=8)
    model = forest.fit(df, dense.shape[1])
    thresholds = [_thresholds(dense[:, j], 8) for j in range(dense.shape[1])]
    expected: dict = {}
    _grow(dense, y, 0, 3, thresholds, 0, expected)
    tree = model.trees[0]
    for node, spec in expected.items():
        if spec[0] == "split":
            assert tree.slot[node] == spec[1], node
            assert tree.threshold[node] == pytest.approx(spec[2]), node
        else:
            assert tree.slot[node] == -1, node
            assert tree.value[node] == pytest.approx(spec[1]), node
    got = np.array([r.prediction for r in model.transform(df).orderBy("id").collect()])
    leaf_of = []
    for row in dense:
        node = 0
        while expected[node][0] == "split":
            _, j, t = expected[node]
            node = 2 * node + 1 if row[j] <= t else 2 * node + 2
        leaf_of.append(expected[node][1])
    assert np.allclose(got, leaf_of)


def test_forest_importances_and_bagging(spark):
    df, dense, _ = _table(spark, n=400)
    model = SparseRandomForest("y", ["id"], num_trees=5, max_depth=4, seed=11).fit(df, dense.shape[1])
    assert sum(model.importances.values()) == pytest.approx(1.0)
    assert all(v >= 0 for v in model.importances.values())
    assert {tree.depth for tree in model.trees} <= set(range(5))
    again = SparseRandomForest("y", ["id"], num_trees=5, max_depth=4, seed=11).fit(df.repartition(3), dense.shape[1])
    assert [t.slot for t in again.trees] == [t.slot for t in model.trees]


def test_every_node_considers_a_slot(spark):
    """With three slots and a draw of almost none, only the slot that is always considered can split a node."""
    rows = [(i, [j for j in range(3) if i >> j & 1], [1.0] * bin(i % 8).count("1"), float(i % 8)) for i in range(400)]
    df = spark.createDataFrame(rows, "id long, feature_indices array<int>, feature_values array<double>, y double")
    model = SparseRandomForest("y", ["id"], num_trees=12, max_depth=2, subset_fraction=1e-9).fit(df, 3)
    assert all(tree.slot[0] >= 0 for tree in model.trees)
    assert {tree.slot[0] for tree in model.trees} == {0, 1, 2}


def test_a_forest_without_rows_has_no_splits(spark):
    empty = spark.createDataFrame([], "id long, feature_indices array<int>, feature_values array<double>, y double")
    model = SparseRandomForest("y", ["id"], num_trees=2).fit(empty, 3)
    assert model.importances == {} and [tree.n_nodes for tree in model.trees] == [1, 1]


def test_rows_reach_their_nodes_by_listed_and_absent_slots():
    # Node 0 splits slot 4 at 0, its left child slot 9 at 2.5; the right child is a leaf.
    splits, cuts = np.array([4, 9, -1, -1, -1, -1, -1]), np.array([0.0, 2.5, 0, 0, 0, 0, 0])
    owner, slots, values = np.array([0, 1, 2, 2]), np.array([4, 9, 1, 9]), np.array([1.0, 3.0, 1.0, 2.0])
    assert reached_nodes(splits, cuts, 2, owner, slots, values, 4).tolist() == [2, 4, 3, 3]


def test_sums_of_many_batches_leave_a_task_once_per_slot():
    """A level's shuffle holds one sum for each node, slot and bin, not one for each small batch of rows."""
    none = np.full((1, 3), -1)
    level = Level(0, none, np.zeros((1, 3), dtype=int), np.zeros((1, 3, 3)), 4, {}, 1.0, 7)
    rows = {"slots": [[k % 4] for k in range(40)], "values": [[1.0]] * 40, "y": [float(k) for k in range(40)], "draws": [[0.5]] * 40}
    blocks = list(level.blocks(iter(pa.table(rows).to_batches(max_chunksize=5))))
    found = pa.Table.from_batches(level.sums(iter(blocks))).to_pydict()
    assert found["slot"] == [0, 1, 2, 3] and found["w"] == [10.0] * 4
    assert found["wy"] == [sum(range(k, 40, 4)) for k in range(4)]


def test_routing_does_not_depend_on_the_vector_width():
    """A split on one of very many slots takes no table of all of them."""
    splits, cuts = np.array([[2_000_000_000, -1, -1], [7, -1, -1]]), np.zeros((2, 3))
    nodes = reached_nodes(splits, cuts, 1, np.array([0, 1]), np.array([2_000_000_000, 7]), np.ones(2), 3)
    assert nodes.tolist() == [[2, 1, 1], [1, 2, 1]]


def test_only_the_best_indicator_of_a_node_goes_on():
    """Slots 1 to 3 are indicators; slot 0 has thresholds of its own, so all of its sums are still needed."""
    totals = np.zeros((1, 3, 3))
    totals[0, 0] = 4, 10, 50
    level = Level(0, np.full((1, 3), -1), np.zeros((1, 3), dtype=int), totals, 4, {0: [1.0, 2.0]}, 1.0, 7)
    sums = {"slot": [0, 3, 2, 0, 1], "bin": [1, 1, 1, 2, 1], "w": [1.0, 2.0, 2.0, 1.0, 1.0], "wy": [1.0, 10.0, 10.0, 5.0, 0.0], "wyy": [1.0, 50.0, 50.0, 25.0, 0.0]}
    none = pa.array([0] * 5, pa.int32())
    batch = pa.RecordBatch.from_pydict({"tree": none, "node": none, **sums})
    assert pa.Table.from_batches(level.leaders(iter([batch]))).column("slot").to_pylist() == [0, 0, 2]


def test_trees_that_consider_no_listed_slot_fit_beside_others(spark):
    """Rows list only slot 90 of 100, which some roots consider and others do not."""
    rows = [(i, [90] * (i % 2), [1.0] * (i % 2), float(i % 2)) for i in range(200)]
    df = spark.createDataFrame(rows, "id long, feature_indices array<int>, feature_values array<double>, y double")
    model = SparseRandomForest("y", ["id"], num_trees=10, max_depth=1).fit(df.coalesce(1), 100)
    assert {tree.slot[0] for tree in model.trees} == {-1, 90}
