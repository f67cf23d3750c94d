"""Last listed prices, price ranges and the review of sold wines, against computations outside Spark."""

from __future__ import annotations

from datetime import datetime, timedelta

import pandas as pd
import pytest
from pyspark.sql import functions as F

from vinoscope.functions.text import normal_form_text
from vinoscope.operators.asof import newest_known
from vinoscope.plans import listings as LP
from vinoscope.plans import valuation as VP
from vinoscope.plans.market import comparable_price_quotes
from vinoscope.session import read_table


def test_newest_fact_of_a_frequent_key_is_carried_across_ranges(spark):
    start = datetime(2024, 1, 1)
    facts = [("hot" if i % 3 else f"k{i % 50}", start + timedelta(minutes=i), (i * 7919) % 1000, i) for i in range(3000)]
    questions = [(i, key, start + timedelta(minutes=at)) for i, (key, at) in enumerate(
        [("hot", m) for m in range(-1, 3001, 60)] + [("k9", m) for m in range(0, 3000, 500)] + [("unknown", 5), (None, 5)])]
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    try:
        found = newest_known(spark.createDataFrame(questions, "id int, key string, asked timestamp"),
                             spark.createDataFrame([*facts, (None, start, 1, 1)], "key string, known timestamp, stamp int, price int"),
                             ["key"], "id", F.col("asked"), F.col("known"), F.struct("stamp", "price"))
        found = {r.id: r.fact and tuple(r.fact) for r in found.collect()}
    finally:
        spark.conf.unset("spark.sql.adaptive.coalescePartitions.enabled")
    assert found == {i: max((f[2:] for f in facts if f[0] == key and f[1] <= asked), default=None) for i, key, asked in questions}


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_last_listed_price_was_known_when_asked(spark, data_root, scale):
    root = str(data_root / scale)
    requests, rows = read_table(spark, root, "unpriced_wines").toPandas(), LP.listings(spark, root).toPandas()
    for table in (requests, rows):
        table["wine"] = [(normal_form_text(w), normal_form_text(n), y) for w, n, y in zip(table.winery, table.wine_name, table.wine_year)]
    rows = rows[(rows.wine_price > 0) & (rows.wine_price < 1000) & rows.wine_year.notna()]
    pairs = requests[requests.wine_year.notna()].merge(rows[["wine", "loaded_at", "scraped_at", "listing_id", "wine_price"]], on="wine")
    pairs = pairs[pairs.loaded_at <= pairs.requested_at].sort_values(["scraped_at", "listing_id"]).drop_duplicates("request_id", keep="last")
    found = VP.last_listed_prices(spark, root).toPandas()
    assert sorted(found.request_id) == sorted(requests.request_id)
    columns = ["request_id", "listing_id", "scraped_at", "wine_price"]
    matched = found.dropna(subset=["listing_id"]).astype({"listing_id": "int64"})[columns]
    assert sorted(matched.itertuples(index=False, name=None)) == sorted(pairs[columns].itertuples(index=False, name=None))


def test_price_ranges_hold_nine_prices_in_ten(spark, data_root):
    tested, asked = (t.toPandas() for t in VP.fit_price_ranges(spark, str(data_root / "sf0.01")))
    inside = (tested.low <= tested.wine_price) & (tested.wine_price <= tested.high)
    for part in (inside, *(g for _, g in inside.groupby(pd.qcut(tested.prediction, 3), observed=True))):
        assert abs(part.mean() - 0.9) <= max(0.02, 1.5 / len(part) ** 0.5)
    assert asked.request_id.is_unique
    for t in (tested, asked):
        assert ((t.low >= 0) & (t.low <= t.prediction) & (t.prediction <= t.high)).all()
    assert (asked.high - asked.low).median() < tested.wine_price.quantile(0.95) - tested.wine_price.quantile(0.05)


def test_latest_report_decides_the_sale_price(spark):
    at = datetime(2024, 1, 1)
    sales = [(1, 7, at, 20.0), (2, 7, at + timedelta(days=1), 25.0), (2, 7, at + timedelta(days=1), 25.0), (3, 8, at, 30.0), (4, 8, at, None),
             (5, 9, at, 1000.0), (6, 10, at, float("nan")), (7, 11, at, 12.5)]
    found = VP.latest_sale_prices(spark.createDataFrame(sales, "report_id long, request_id long, reported_at timestamp, sale_price double"))
    assert {tuple(r) for r in found.collect()} == {(7, 25.0), (11, 12.5)}


def test_review_measures_each_method_on_sold_requests(spark, data_root):
    root = str(data_root / "sf0.001")
    found = VP.sold_wine_price_review(spark, root).toPandas().set_index("method")
    assert set(found.index) == {"linear", "forest", "comparables", "last_listed"}
    assert found.n_sold.nunique() == 1 and found.n_priced["linear"] == found.n_priced["forest"]
    sales = read_table(spark, root, "request_sales").toPandas().sort_values(["reported_at", "report_id"]).drop_duplicates("request_id", keep="last")
    sales = sales[(sales.sale_price > 0) & (sales.sale_price < 1000)]
    sales = sales[sales.request_id.isin(read_table(spark, root, "unpriced_wines").toPandas().request_id)]
    assert found.n_sold.iloc[0] == len(sales)
    for method, estimates, column in (("comparables", comparable_price_quotes(spark, root), "median"),
                                      ("last_listed", VP.last_listed_prices(spark, root), "wine_price")):
        both = sales.merge(estimates.toPandas(), on="request_id").dropna(subset=[column])
        miss = both[column] - both.sale_price
        row = found.loc[method]
        assert row.n_priced == len(both)
        if len(both):
            assert [row.mae, row.rmse, row.bias] == pytest.approx([miss.abs().mean(), (miss ** 2).mean() ** 0.5, miss.mean()])
