"""Operator edge cases on small tables built in the test."""

from __future__ import annotations

import math

import numpy as np
import pytest
from pyspark.sql import functions as F

from vinoscope.functions.columns import round_cents
from vinoscope.functions.text import normal_form_text
from vinoscope.operators import cleaning as C
from vinoscope.operators import features as FE
from vinoscope.operators import models as M
from vinoscope.operators import profiling as P
from vinoscope.operators.least_squares import fit_least_squares, fit_shrunken, predict_all
from vinoscope.sources import csv_lines

NAN = float("nan")


def test_strict_caps_and_missing_values(spark):
    df = spark.createDataFrame([(1.0,), (5.0,), (NAN,), (None,)], "x double")
    assert sorted(r.x for r in C.filter_below(df, "x", 5).collect()) == [1.0]
    above = [r.x for r in C.filter_above(df, "x", 1).collect()]
    assert len(above) == 2 and 5.0 in above and any(math.isnan(v) for v in above)
    assert sorted(r.x for r in C.drop_incomplete(df).collect()) == [1.0, 5.0]


def test_drop_columns_takes_a_string_as_one_name(spark):
    df = spark.createDataFrame([(1, 2)], "ab int, b int")
    assert C.drop_columns(df, "ab").columns == ["b"]
    assert C.drop_columns(df, ["zz"]).columns == ["ab", "b"]


def test_quartiles_interpolate_and_whiskers(spark):
    df = spark.createDataFrame([(float(i),) for i in range(1, 9)] + [(100.0,), (None,), (NAN,)], "x double")
    prof = P.numeric_profile(df, ["x"]).first()
    assert (prof.n_values, prof.n_null, prof.n_nan) == (9, 1, 1)
    assert prof.q1 == 3.0 and prof.median == 5.0 and prof.q3 == 7.0
    box = P.box_stats(df, ["x"]).first()
    assert box.upper_fence == 13.0 and box.upper_whisker == 8.0 and box.n_outliers == 1
    rows = P.box_outlier_rows(df.withColumn("id", F.monotonically_increasing_id()), ["x"],
                              P.box_stats(df, ["x"]), ["id"]).collect()
    assert [(r.value, r.side) for r in rows] == [(100.0, "high")]


def test_histogram_closes_last_bin_and_lists_empty_bins(spark):
    df = spark.createDataFrame([(0.0,), (1.0,), (10.0,)], "x double")
    h = P.equal_width_histogram(df, "x", 5).collect()
    assert [r.n for r in h] == [2, 0, 0, 0, 1]
    const = P.equal_width_histogram(spark.createDataFrame([(3.0,), (3.0,)], "x double"), "x", 4).collect()
    assert [r.n for r in const] == [2, 0, 0, 0]


def test_category_profile_breaks_ties_by_text(spark):
    df = spark.createDataFrame([("b",), ("a",), ("b",), ("a",), (None,)], "c string")
    r = P.category_profile(df, ["c"]).first()
    assert (r.n_distinct, r.n_null, r.top_value, r.top_count) == (2, 1, "a", 2)
    assert r.top_share == pytest.approx(0.4)


def test_rounding_follows_shortest_decimal_text(spark):
    df = spark.createDataFrame([(1.005,), (0.285,), (1.255,), (-0.125,)], "x double")
    assert [r.y for r in df.select(round_cents(F.col("x")).alias("y")).collect()] == [1.01, 0.29, 1.26, -0.13]


def test_normal_form_folds_case_space_and_accents():
    # Made-up producer names for the test: decomposed versus composed accent.
    assert normal_form_text("  CHA\u0302TEAU  E\u0301toile ") == normal_form_text("ch\u00e2teau \u00e9toile")
    assert normal_form_text("Straße") == "strasse"


def test_spelling_variants_group_distinct_spellings(spark):
    df = spark.createDataFrame([("Cave Oro",), ("CAVE ORO",), ("Cave  Oro ",), ("Cave Oro",), ("Other",)], "winery string")
    rows = P.spelling_variants(df).collect()
    assert len(rows) == 1
    r = rows[0]
    assert r.n_spellings == 3 and r.n_rows == 4 and r.top_spelling == "Cave Oro"
    assert r.spellings == sorted(r.spellings)


def _category_rows(spark):
    return spark.createDataFrame(
        [("b", "9", 1.0), ("a", "10", 2.0), ("c", "9", NAN), ("c", "10", 4.0), (None, "7", 5.0)],
        "c string, y string, x double")


def test_vocabulary_orders_by_count_then_text(spark):
    spec = FE.FeatureSpec(categorical=("c", "y"), numeric=("x",), label="x", key=("c",))
    vocab = FE.fit_vocabulary(_category_rows(spark), spec)
    order = lambda c: [r.category for r in vocab.index.where(F.col("column_name") == c).orderBy("idx").collect()]
    assert order("c") == ["c", "a", "b"] and order("y") == ["10", "9", "7"]
    assert vocab.width == 2 + 2 + 1


def test_encoded_arrays_and_their_dense_form(spark):
    spec = FE.FeatureSpec(categorical=("c", "y"), numeric=("x",), label="x", key=("c",))
    rows = _category_rows(spark)
    vocab = FE.fit_vocabulary(rows, spec)
    arrays = {(r.c, r.y): (list(r.feature_indices), list(r.feature_values))
              for r in FE.encode_arrays(rows, vocab).collect()}
    assert arrays == {("b", "9"): ([3, 4], [1.0, 1.0]), ("a", "10"): ([1, 2, 4], [1.0, 1.0, 2.0]),
                      ("c", "10"): ([0, 2, 4], [1.0, 1.0, 4.0])}
    vectors = {(r.c, r.y): r.dense
               for r in FE.encode_arrays(rows, vocab).withColumn("dense", FE.dense_array()).collect()}
    for k, (idx, val) in arrays.items():
        dense = [0.0] * vocab.width
        for i, v in zip(idx, val):
            dense[i] = v
        assert vectors[k] == dense


def _vector_table(spark, rows):
    data = [(i, 3, [j for j, v in enumerate(r) if v != 0], [float(v) for v in r if v != 0])
            for i, r in enumerate(rows)]
    return spark.createDataFrame(data, "id int, width int, feature_indices array<int>, feature_values array<double>")


def test_min_max_and_robust_scaling_on_sparse_arrays(spark):
    rows = [[i, 7, 1 if i == 1 else 0] for i in range(1, 9)]
    table = _vector_table(spark, rows)
    scaled = {r.id: dict(zip(r.feature_indices, r.feature_values)) for r in FE.min_max_scale(table, 3).collect()}
    assert scaled[0] == {1: 0.5, 2: 1.0}
    assert scaled[1] == pytest.approx({0: 1 / 7, 1: 0.5})
    robust = {r.id: dict(zip(r.feature_indices, r.feature_values)) for r in FE.robust_scale(table, 3).collect()}
    assert robust[0] == {0: 0.25} and robust[1] == {0: 0.5}


def test_slot_statistics_include_implicit_zeros(spark):
    table = _vector_table(spark, [[1, 0, 0], [2, 0, 0], [0, 0, 0], [4, 0, 5]])
    stats = {r.idx: r for r in FE.slot_statistics(table, 3).collect()}
    assert stats[0].min_value == 0.0 and stats[0].max_value == 4.0 and stats[0].nonzero_rows == 3
    assert stats[0].q1 == pytest.approx(np.percentile([0, 1, 2, 4], 25))
    assert stats[1].max_value == 0.0 and stats[1].nonzero_rows == 0
    assert stats[2].mean == pytest.approx(1.25)


def test_dense_and_sliced_arrays(spark):
    table = _vector_table(spark, [[0, 2, 0], [4, 0, 1]]).union(
        spark.createDataFrame([(9, 3, None, None)], "id int, width int, feature_indices array<int>, feature_values array<double>"))
    got = {r.id: (r.d, r.s) for r in table.select("id", FE.dense_array().alias("d"),
                                                   FE.slice_slots([2, 0]).alias("s")).collect()}
    assert got[0] == ([0.0, 2.0, 0.0], [0.0, 0.0])
    assert got[1] == ([4.0, 0.0, 1.0], [1.0, 4.0])
    assert got[9][0] is None


def test_split_is_repeatable_and_independent_of_partitioning(spark):
    df = spark.range(20000).withColumn("t", F.lit(1))
    a = {r.id: r.is_test for r in M.with_split(df, ["id", "t"]).collect()}
    b = {r.id: r.is_test for r in M.with_split(df.repartition(7), ["id", "t"]).collect()}
    assert a == b
    share = sum(not v for v in a.values()) / len(a)
    assert abs(share - 0.8) < 0.01
    c = {r.id: r.is_test for r in M.with_split(df, ["id", "t"], seed=7).collect()}
    assert c != a


def test_r2_is_one_minus_sse_over_sst(spark):
    scored = spark.createDataFrame([(1.0, 11.0), (2.0, 12.0), (3.0, 13.0)], "y double, prediction double")
    m = M.collect_metrics(scored, "y")
    assert m["r2"] == pytest.approx(-149.0)
    assert m["mae"] == pytest.approx(10.0) and m["rmse"] == pytest.approx(10.0)
    const = spark.createDataFrame([(1.0, 1.5), (1.0, 0.5)], "y double, prediction double")
    assert M.collect_metrics(const, "y")["r2"] is None


def test_linear_fit_matches_numpy_least_squares(spark):
    rng = np.random.default_rng(3)
    n = 200
    cat = rng.integers(0, 4, n)
    x = rng.normal(size=n)
    y = 3 + 2 * x + np.array([0, 1.5, -2, 4])[cat] + rng.normal(scale=0.1, size=n)
    df = spark.createDataFrame([(int(i), f"k{c}", float(a), float(b)) for i, (c, a, b) in enumerate(zip(cat, x, y))],
                               "id long, k string, x double, y double")
    spec = FE.FeatureSpec(categorical=("k",), numeric=("x",), label="y", key=("id",))
    vocab = FE.fit_vocabulary(df, spec)
    rows = FE.encode_arrays(df, vocab)
    for block in ((0, 3), (0, 0)):  # the category's slots absorbed, or solved like any other
        model = fit_least_squares(rows, "y", vocab.width, block)
        scored = model.transform(rows).withColumn("dense", FE.dense_array()).orderBy("id").collect()
        design = np.column_stack([np.ones(n), [r.dense for r in scored]])
        target = np.array([r.y for r in scored])
        coef, *_ = np.linalg.lstsq(design, target, rcond=None)
        assert np.allclose([r.prediction for r in scored], design @ coef, atol=1e-8)
        named = [r.coefficient for r in model.coefficient_table(vocab.catalog(spark)).orderBy("idx").collect()]
        assert np.allclose(named, coef, atol=1e-8)


def test_shrunken_fits_match_the_penalized_normal_equations(spark):
    rng = np.random.default_rng(4)
    n, penalties = 150, [0.0, 0.5, 20.0]
    slot, x = rng.integers(0, 5, n), rng.normal(size=(n, 2)) + 3  # slots 1 to 4 are the block, 0 stands for none of them
    y = 5 + x @ [2, -1] + np.array([0, 1, 4, -3, 2])[slot] + rng.normal(size=n)
    design = np.column_stack([np.ones(n), x[:, 0], *[slot == k for k in (1, 2, 3, 4)], x[:, 1]])
    rows = [(float(t), [0, *([int(s)] if s else []), 5], [float(a), *([1.0] if s else []), float(b)]) for t, s, (a, b) in zip(y, slot, x)]
    table = spark.createDataFrame(rows, "y double, feature_indices array<int>, feature_values array<double>").coalesce(1)
    for penalty, model in zip(penalties, fit_shrunken(table, "y", 6, (1, 5), penalties)):
        exact = np.linalg.solve(design.T @ design + penalty * np.diag([0, *[1] * 6]), design.T @ y)
        found = {tuple(r.feature_values): r.prediction for r in model.transform(table).collect()}
        assert np.allclose([found[tuple(v)] for _, _, v in rows], design @ exact, atol=1e-8)


def test_models_fitted_together_look_a_row_up_once(spark):
    rows = [(float(k * k % 7), [k % 3, 3], [1.0, float(k)]) for k in range(30)]
    table = spark.createDataFrame(rows, "y double, feature_indices array<int>, feature_values array<double>")
    models = fit_shrunken(table, "y", 4, (0, 3), [0.0, 2.0, 9.0])
    together = predict_all(models, table, ["a", "b", "c"])
    for name, model in zip("abc", models):
        alone = model.transform(table).orderBy("feature_values").collect()
        assert [r[name] for r in together.orderBy("feature_values").collect()] == pytest.approx([r.prediction for r in alone])


def test_a_slot_that_the_groups_determine_gets_no_coefficient(spark):
    # Slots 0 and 1 are groups of 49 rows, slot 2 marks all rows of the first: 49 * 49 / 49 is not exactly 49.
    rows = [(float(k % 5 + 3 * (k < 49)), [0, 2] if k < 49 else [1], [1.0, 1.0] if k < 49 else [1.0]) for k in range(98)]
    table = spark.createDataFrame(rows, "y double, feature_indices array<int>, feature_values array<double>")
    assert fit_least_squares(table, "y", 3, (0, 2)).coefficients.tolist() == [0.0]


def test_linear_fit_of_collinear_and_empty_rows(spark):
    schema = "y double, feature_indices array<int>, feature_values array<double>"
    rows = [(float(k), [k % 2, 2, 3], [1.0, float(k + 1), 2.0 * (k + 1)]) for k in range(10)]  # slot 3 doubles slot 2
    model = fit_least_squares(spark.createDataFrame(rows, schema), "y", 4, (0, 2))
    assert all(abs(r.prediction - r.y) < 1e-9 for r in model.transform(spark.createDataFrame(rows, schema)).collect())
    empty = fit_least_squares(spark.createDataFrame([], schema), "y", 4, (0, 2))
    assert empty.n_rows == 0 and empty.transform(spark.createDataFrame(rows, schema)).count() == 10


def test_dense_arrays_of_few_many_and_no_entries(spark):
    lists = [[], [0], [3, 19], list(range(1, 9)), list(range(2, 14)), None]  # more than eight entries take the general way
    table = spark.createDataFrame([(i, 20, at, None if at is None else [k + 0.5 for k in at]) for i, at in enumerate(lists)],
                                  "id int, width int, feature_indices array<int>, feature_values array<double>")
    dense = [r.d for r in table.select("id", FE.dense_array().alias("d")).orderBy("id").collect()]
    assert dense == [None if at is None else [k + 0.5 if k in at else 0.0 for k in range(20)] for at in lists]


def test_a_single_category_has_no_slot(spark):
    df = spark.createDataFrame([("a", 1.0), ("a", 2.0)], "k string, x double")
    vocab = FE.fit_vocabulary(df, FE.FeatureSpec(categorical=("k",), numeric=("x",), label="x", key=("x",)))
    rows = FE.encode_arrays(df, vocab).select(FE.dense_array().alias("dense")).collect()
    assert sorted(r.dense for r in rows) == [[1.0], [2.0]]


def test_csv_tokenizer_rules(spark):
    header = csv_lines.HEADER_TEXT
    good = 'A B,A,2019,"B, ""x""",R,V,4.1,3,4.0,10,9.5,9.5,0.1,0.2'
    lines = [
        ("f", 1, "\ufeff" + header),
        ("f", 2, good + "\r"),
        ("f", 3, ""),
        ("f", 4, header),
        ("f", 5, 'A,B,"unclosed,R'),
        ("f", 6, "a,b,c"),
        ("f", 7, good.replace(",10,", ",n/a,")),
        ("f", 8, good.replace(",3,", ",,")),
    ]
    df = spark.createDataFrame(lines, "file_name string, line_no bigint, line string")
    classified = csv_lines.classify(df)
    reasons = {r.line_no: (r.reason, r.n_fields) for r in classified.collect()}
    assert reasons == {2: (None, 14), 5: ("unclosed_quote", None), 6: ("field_count", 3),
                       7: ("bad_number", 14), 8: (None, 14)}
    typed = {r.line_no: r for r in csv_lines.typed_rows(classified).collect()}
    assert typed[2].wine_name == 'B, "x"' and typed[2].wine_rating_count == 10 and typed[2].wine_price == 9.5
    assert typed[8].vintage_rating_count is None
    rejected = {r.line_no: r.line for r in csv_lines.rejected_rows(classified).collect()}
    assert rejected[5] == 'A,B,"unclosed,R'
    types = {r.position: (r.column_name, r.inferred_type) for r in csv_lines.infer_types(df).collect()}
    assert types[1] == ("FullName", "string")
    assert types[10] == ("WineRatingCount", "string")
    assert types[8] == ("VintageRatingCount", "int") and types[9] == ("WineRating", "double")


def test_empty_and_all_null_inputs_give_nulls_not_errors(spark):
    empty = spark.createDataFrame([], "y double, prediction double")
    assert M.collect_metrics(empty, "y") == {"n": 0, "r2": None, "mae": None, "rmse": None}
    prof = P.numeric_profile(spark.createDataFrame([(None,)], "x double"), ["x"]).first()
    assert prof.n_values == 0 and prof.mean is None and prof.q1 is None
    assert P.non_numeric_years(spark.createDataFrame([], "wine_year string")).count() == 0


def test_densify_vectors_passes_nulls(spark):
    from pyspark.ml.linalg import SparseVector, VectorUDT
    from pyspark.sql.types import StructField, StructType

    schema = StructType([StructField("v", VectorUDT())])
    df = spark.createDataFrame([(SparseVector(3, [1], [2.0]),), (None,)], schema)
    got = [r.d for r in df.select(FE.densify_vectors("v").alias("d")).collect()]
    assert got[0].toArray().tolist() == [0.0, 2.0, 0.0] and got[1] is None


def test_categories_are_numbered_across_ranges(spark):
    counts = {f"k{k:03}": 1 + k % 4 for k in range(400)}
    df = spark.createDataFrame([(c,) for c, n in counts.items() for _ in range(n)], "c string")
    rows = FE.category_index(df, ["c"]).collect()
    expected = sorted(counts, key=lambda c: (-counts[c], c))
    assert [r.category for r in sorted(rows, key=lambda r: r.idx)] == expected
    assert sorted(r.idx for r in rows) == list(range(400)) and [r.category for r in rows if not r.has_slot] == expected[-1:]


@pytest.mark.parametrize("accuracy, most_ranked", [(50, 100_000), (10000, 100_000), (10000, 1), (50, 20)])
def test_exact_quantiles_match_numpy_with_ties_and_tails(spark, monkeypatch, accuracy, most_ranked):
    monkeypatch.setattr(P, "MOST_RANKED", most_ranked)
    rng = np.random.default_rng(9)
    heavy = rng.integers(0, 5, 4000).astype(float)        # few values, many ties
    smooth = rng.normal(0, 1, 4000)                        # all distinct
    tiny = np.array([2.0, 7.0])                            # two values only
    rows = [("heavy", float(v)) for v in heavy] + [("smooth", float(v)) for v in smooth] \
        + [("tiny", float(v)) for v in tiny]
    long = spark.createDataFrame(rows, "column_name string, value double")
    probs = (0.0, 0.01, 0.25, 0.5, 0.75, 0.99, 1.0)
    got = {(r.column_name, r.p): r.value for r in P.exact_quantiles(long, probs, accuracy).collect()}
    for name, data in (("heavy", heavy), ("smooth", smooth), ("tiny", tiny)):
        for p in probs:
            assert got[(name, p)] == pytest.approx(float(np.percentile(data, 100 * p)), abs=1e-12), (name, p)


def test_previous_rows_with_a_hot_key_across_many_partitions(spark):
    from vinoscope.operators.history import previous_rows

    # Key 0 holds a third of the rows; the ranges split it across tasks.
    rows = [(0 if i % 3 == 0 else i % 97, i, float(i)) for i in range(3000)]
    df = spark.createDataFrame(rows, "k long, t long, v double")
    got = {(r.k, r.t): (r.prev_t, r.prev_v) for r in previous_rows(df, "k", "t", ["v"], partitions=23).collect()}
    last: dict = {}
    for k, t, v in sorted(rows):
        assert got[(k, t)] == (last.get(k, (None, None))), (k, t)
        last[k] = (t, v)


def test_csv_lines_with_many_commas_quoted_blanks_and_carriage_returns(spark):
    good = "A B,A,2019,B,R,V,4.1,3,4.0,10,9.5,9.5,0.1,0.2"
    lines = [("f", 1, "," * 20_000), ("f", 2, good.replace(",10,", ',"",').replace(",R,", ',"",')), ("f", 3, good + "\r\r"), ("f", 4, good + "\r")]
    df = spark.createDataFrame(lines, "file_name string, line_no bigint, line string")
    classified = csv_lines.classify(df)
    rejected = {r.line_no: r.reason for r in csv_lines.rejected_rows(classified).collect()}
    assert rejected == {1: "field_count", 3: "bad_number"}
    typed = {r.line_no: r for r in csv_lines.typed_rows(classified).collect()}
    assert set(typed) == {2, 4} and typed[2].region is None and typed[2].wine_rating_count is None


def test_box_stats_keep_columns_without_values(spark):
    df = spark.createDataFrame([(1.0, None), (2.0, None), (9.0, float("nan"))], "a double, b double")
    for stats in (P.box_stats(df, ["a", "b"]), P.approx_box_stats(df, ["a", "b"])):
        rows = {r.column_name: r for r in stats.collect()}
        assert rows["a"].n == 3 and rows["b"].n == 0 and rows["b"].q1 is None and rows["b"].n_outliers == 0


def test_years_must_be_exactly_four_digits(spark):
    df = spark.createDataFrame([("2019",), ("2019\n",), ("N.V.",)], "wine_year string")
    assert sorted(r.wine_year for r in P.non_numeric_years(df).collect()) == ["2019\n", "N.V."]


def test_predictions_look_groups_up_without_moving_the_slot_arrays(spark, monkeypatch):
    """With many groups the look-up is a shuffle; only what the result needs takes part in it."""
    rows = [(k, [k % 3, 3], [1.0, float(k % 5 + 1)], float(k % 3 + 2 * (k % 5))) for k in range(60)]
    table = spark.createDataFrame(rows, "id long, feature_indices array<int>, feature_values array<double>, y double")
    model = fit_least_squares(table, "y", 4, (0, 3))
    monkeypatch.setattr(FE, "SMALL_CATEGORY", 0)
    scored = model.transform(table).select("id", "y", "prediction")
    assert all(abs(r.prediction - r.y) < 1e-9 for r in scored.collect())
    join = scored._jdf.queryExecution().optimizedPlan().children().head()
    assert join.nodeName() == "Join"
    assert "feature" not in join.children().head().output().mkString(",")


def test_sliced_slots_are_numbered_in_the_order_given(spark):
    table = spark.createDataFrame([(1, [2, 5, 9], [1.0, 2.0, 3.0]), (2, [3], [1.0])], "id int, feature_indices array<int>, feature_values array<double>")
    found = {r.id: (r.feature_indices, r.feature_values, r.width) for r in FE.sliced_arrays(table, [9, 4, 2]).collect()}
    assert found == {1: ([0, 2], [3.0, 1.0], 3), 2: ([], [], 3)}
