"""The price index and the ablation, against dense least squares outside Spark."""

from __future__ import annotations

import numpy as np
import pandas as pd
import pytest

from vinoscope.plans import drivers as DP
from vinoscope.plans import listings as LP

CATEGORIES = ["winery", "region", "regional_variety", "wine_year"]
NUMBERS = ["wine_rating", "wine_rating_count"]


def design(rows: pd.DataFrame, categories: list[str], numbers: list[str]) -> np.ndarray:
    """Intercept, one indicator per category value, and the numeric columns scaled to 1."""
    blocks = [np.ones((len(rows), 1)), *[pd.get_dummies(rows[c]).to_numpy(float) for c in categories],
              *[(rows[[c]] / rows[c].max()).to_numpy(float) for c in numbers]]
    return np.hstack(blocks)


def test_price_index_equals_dense_least_squares(spark, data_root):
    root = str(data_root / "sf0.001")
    found = DP.monthly_price_index(spark, root).toPandas().sort_values("month").reset_index(drop=True)
    rows = LP.cleaned_listings_frame(spark, root).toPandas().drop_duplicates(["listing_id", "scraped_at"])
    rows = rows[rows.wine_price > 0]
    rows["month"] = rows.scraped_at.dt.strftime("%Y-%m-01")
    x = design(rows, ["month", *CATEGORIES], NUMBERS)
    months = rows.groupby("month").wine_price.agg(["size", "mean"])
    effects = np.linalg.lstsq(x, np.log(rows.wine_price.to_numpy()), rcond=None)[0][1:len(months) + 1]
    assert found.month.astype(str).tolist() == months.index.tolist() and found.n_rows.tolist() == months["size"].tolist()
    assert found.mean_price.tolist() == pytest.approx(months["mean"].tolist())
    assert found.price_index.tolist() == pytest.approx((100 * np.exp(effects - effects[0])).tolist(), rel=1e-6)


def test_ablation_fits_share_rows_and_follow_the_laws_of_nested_models(spark, data_root):
    root = str(data_root / "sf0.001")
    found = DP.price_factor_ablation(spark, root).toPandas().set_index("fit")
    assert len(found) == 8 and found.n_train.nunique() == 1 and found.n_scored.nunique() == 1
    full = found.train_rmse["all"]
    assert (found.train_rmse.filter(like="without_") >= full - 1e-7).all() and found.train_rmse["with_wine_name"] <= full + 1e-7

    from vinoscope.operators.models import with_split
    rows = with_split(LP.cleaned_listings_frame(spark, root), ["listing_id"]).toPandas()
    train, price = rows[~rows.is_test], rows[~rows.is_test].wine_price.round(2).to_numpy()
    for fit, categories, numbers in (("all", CATEGORIES, NUMBERS), ("without_winery", CATEGORIES[1:], NUMBERS),
                                     ("without_wine_rating", CATEGORIES, NUMBERS[1:]), ("with_wine_name", [*CATEGORIES, "wine_name"], NUMBERS)):
        x = design(train, categories, numbers)
        left = price - x @ np.linalg.lstsq(x, price, rcond=None)[0]
        assert found.train_rmse[fit] == pytest.approx(np.sqrt((left ** 2).mean()), rel=1e-6)
    known = np.logical_and.reduce([rows[c].isin(train[c]) for c in [*CATEGORIES, "wine_name"]])
    assert found.n_scored.iloc[0] == (known & rows.is_test).sum()
