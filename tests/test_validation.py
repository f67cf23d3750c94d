"""Laws of the backtest and of the search for a penalty."""

from __future__ import annotations

import pandas as pd
import pytest
from pyspark.sql import functions as F

from vinoscope.operators import features as FE
from vinoscope.plans import listings as LP
from vinoscope.plans import validation as VP


@pytest.fixture(scope="module")
def small(data_root):
    return str(data_root / "sf0.001")


def test_penalty_search_laws(spark, small):
    rows = VP.linear_penalty_search(spark, small).orderBy("penalty").collect()
    assert [r.penalty for r in rows] == [0, 1, 3, 10, 30] and len({r.n_scored for r in rows}) == 1
    assert all(a.train_rmse <= b.train_rmse + 1e-9 for a, b in zip(rows, rows[1:]))
    assert [r.chosen for r in rows] == [r.rmse == min(x.rmse for x in rows) for r in rows]


def test_backtest_trains_on_the_past_and_tests_new_listings(spark, small):
    found = VP.price_model_backtest(spark, small).orderBy("period_start").toPandas()
    rows = LP.cleaned_listings_frame(spark, small).toPandas()
    expected = []
    for start in pd.date_range("2023-01-01", "2026-01-01", freq="6MS"):
        train = rows[rows.loaded_at < start]
        within = (rows.scraped_at >= start) & (rows.scraped_at < start + pd.DateOffset(months=6))
        test = rows[within & ~rows.listing_id.isin(train.listing_id)]
        if len(train) and len(test):
            skipped = ~pd.concat([test[c].isin(train[c]) for c in ("winery", "region", "regional_variety", "wine_year")], axis=1).all(axis=1)
            scored, mean = test[~skipped].wine_price.round(2), train.wine_price.round(2).mean()
            expected.append((start.date(), len(train), len(test), int(skipped.sum()), ((scored - mean) ** 2).mean() ** 0.5))
    columns = ["period_start", "n_train", "n_test", "n_skipped", "baseline_rmse"]
    assert [t[:4] for t in found[columns].itertuples(index=False, name=None)] == [t[:4] for t in expected]
    assert found.baseline_rmse.tolist() == pytest.approx([t[4] for t in expected], rel=1e-4)
    assert (found.mae <= found.rmse).all()


def test_models_of_shared_sums_equal_models_fitted_alone(spark):
    """Each model that is fitted on parts of the rows together with others is the one fitted on these parts alone."""
    spec = FE.FeatureSpec(categorical=("winery", "region"), numeric=("x",), label="y", key=("id",))
    rows = [(k, k % 3, f"w{k * k % 11}", f"r{k % 5 if k % 3 else k % 4}", float(k % 7), float(k * 13 % 29)) for k in range(120)]
    rows += [(120, 1, "only in part 1", "r1", 2.0, 5.0), (121, 3, "in no part used", "r1", 2.0, 5.0)]
    table = spark.createDataFrame(rows, "id long, part int, winery string, region string, x double, y double")
    trains = [[0], [0, 2], [0, 1, 2]]
    for penalty in (0.0, 3.0):
        vocab, models = VP.fit_part_models(table, "part", trains, penalty, spec)
        for k, train in enumerate(trains):
            known, (alone,) = VP.fit_linear_models(table.where(F.col("part").isin(train)), [penalty], spec)
            expected = {r.id: r.prediction for r in alone.transform(FE.encode_arrays(table, known)).collect()}
            found = {r.id: r.prediction for r in VP.predict_by_part(models, FE.encode_arrays(table, vocab), F.lit(k)).collect()}
            assert found == pytest.approx(expected, abs=1e-7) and 121 not in found
