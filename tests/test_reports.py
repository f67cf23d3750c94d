"""Load, profile and model reports against values computed outside Spark."""

from __future__ import annotations

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F

from vinoscope.operators import profiling as P
from vinoscope.plans import listings as LP
from vinoscope.plans import pricing as PP
from vinoscope.sources.csv_files import load_csv, load_csv_complete


@pytest.fixture(scope="module")
def small(data_root):
    return str(data_root / "sf0.001")


@pytest.fixture(scope="module")
def predictions(spark, small):
    return PP.forest_predictions(spark, small).toPandas()


def rmse(rows):
    return float(np.sqrt(((rows["prediction"] - rows["wine_price"]) ** 2).mean()))


def test_csv_files_are_read_with_types_and_kept_if_complete(spark, scratch):
    lines = ["name,price,count,note", "a,1.5,3,x", 'b,2,,"y, z"', "c,,4,w", "d,4,5,", 'e,5.25,6,"say ""hi"""']
    spark.createDataFrame([(line,) for line in lines], "line string").coalesce(1).write.text(scratch)
    table = load_csv(spark, scratch)
    assert [(f.name, f.dataType.simpleString()) for f in table.schema] == [("name", "string"), ("price", "double"), ("count", "int"), ("note", "string")]
    assert table.count() == 5 and table.where("name = 'b'").first()[:] == ("b", 2.0, None, "y, z")
    assert {r.name for r in load_csv_complete(spark, scratch).collect()} == {"a", "e"}


def test_table_shape_names_every_column(spark):
    table = spark.createDataFrame([(1, "x", 2.0), (2, None, None), (2, None, None)], "a long, b string, c double")
    assert [tuple(r) for r in P.table_shape(table).orderBy("position").collect()] == [
        (1, "a", "bigint", 3, 3), (2, "b", "string", 3, 3), (3, "c", "double", 3, 3)]


def test_sketches_stay_within_their_error(spark, data_root):
    root = str(data_root / "sf0.01")
    raw = spark.read.parquet(f"{root}/wine_listings.parquet").select("wine_price", *LP.PROFILED_TEXT).toPandas()
    prices = np.sort(raw["wine_price"].dropna().to_numpy())
    found = LP.approx_price_quantiles(spark, root).orderBy("p").collect()
    assert [r.p for r in found] == [0.01, 0.25, 0.5, 0.75, 0.9, 0.99]
    for r in found:
        first, last = np.searchsorted(prices, r.value, "left") + 1, np.searchsorted(prices, r.value, "right")
        assert prices[first - 1] == r.value
        assert first - 0.001 * len(prices) <= r.p * len(prices) <= last + 0.001 * len(prices)
    for r in LP.approx_category_cardinality(spark, root).collect():
        assert r.n_null == raw[r.column_name].isna().sum()
        assert r.n_distinct_estimate == pytest.approx(raw[r.column_name].nunique(), rel=0.05)


def test_rating_line_equals_numpy(spark, small):
    rows = LP.cleaned_listings_frame(spark, small).select("wine_rating", F.round("wine_price", 2).alias("price")).toPandas()
    line = PP.rating_price_line(spark, small).first()
    slope, intercept = np.polyfit(rows["wine_rating"], rows["price"], 1)
    left = rows["price"] - intercept - slope * rows["wine_rating"]
    assert line.n == len(rows) and line.slope == pytest.approx(slope) and line.intercept == pytest.approx(intercept)
    assert line.rmse == pytest.approx(np.sqrt((left ** 2).mean())) and line.mae == pytest.approx(left.abs().mean())
    assert line.r2 == pytest.approx(np.corrcoef(rows["wine_rating"], rows["price"])[0, 1] ** 2)


def test_error_bands_and_large_errors_follow_from_the_predictions(spark, small, predictions):
    error = predictions["prediction"] - predictions["wine_price"]
    grouped = predictions.assign(error=error, square=error ** 2).groupby(predictions["wine_price"] // 50)
    bands = PP.actual_vs_predicted_bands(spark, small).toPandas().set_index("band")
    assert (bands["lo"] == bands.index * 50).all() and bands["n"].to_dict() == grouped.size().to_dict()
    for column, want in (("mean_price", grouped["wine_price"].mean()), ("mean_prediction", grouped["prediction"].mean()),
                         ("bias", grouped["error"].mean()), ("rmse", np.sqrt(grouped["square"].mean()))):
        assert np.allclose(bands[column], want), column
    large = PP.large_error_listings(spark, small).toPandas()
    want = predictions[predictions["is_test"] & (error.abs() > 100)]
    key = lambda rows: sorted(zip(rows["listing_id"], rows["scraped_at"], rows["prediction"].round(6)))
    assert key(large) == key(want) and np.allclose(large["abs_error"], (large["prediction"] - large["wine_price"]).abs())


def test_top_slots_and_the_refit_on_them(spark, small, predictions):
    ranked = PP.forest_importances(spark, small).orderBy("rank").toPandas()
    top = PP.top_forest_importances(spark, small).toPandas()
    pd.testing.assert_frame_equal(top, ranked.head(10)[top.columns], check_dtype=False)
    assert top["importance"].is_monotonic_decreasing
    refit = PP.subset_selection_refit(spark, small).first()
    assert refit.n_slots == 20 and refit.kept_idx == ranked["idx"].head(20).tolist()
    held_out = predictions[predictions["is_test"]]
    assert refit.n_test == len(held_out) and refit.rmse_full == pytest.approx(rmse(held_out)) and 0 < refit.rmse_subset
