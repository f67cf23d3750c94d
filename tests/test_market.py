"""Laws of the training table that holds each listing once."""

from __future__ import annotations

import pytest

from vinoscope.functions.text import normal_form_text
from vinoscope.plans import listings as LP
from vinoscope.plans import market as MP


@pytest.mark.parametrize("scale", ["sf0.001", "odd"])
def test_training_table_has_each_listing_and_producer_once(spark, data_root, scale):
    root = str(data_root / scale)
    rows = MP.consolidated_training_listings(spark, root).toPandas()
    raw = LP.listings(spark, root).toPandas()

    kept = ["listing_id", *[c for c in rows.columns if c != "listing_id"]]
    latest = raw.sort_values("scraped_at").drop_duplicates("listing_id", keep="last")
    latest = latest[(latest.wine_rating_count < 8000) & (latest.wine_price < 1000)][kept].dropna()
    forms = raw.winery.map(normal_form_text)
    counts = raw.groupby([forms.rename("form"), "winery"]).size().reset_index(name="n")
    chosen = counts.sort_values(["n", "winery"], ascending=[False, True]).drop_duplicates("form").set_index("form").winery
    latest["winery"] = latest.winery.map(normal_form_text).map(chosen)

    expected = latest.sort_values("listing_id").reset_index(drop=True)
    found = rows[kept].sort_values("listing_id").reset_index(drop=True)
    assert found.astype(str).equals(expected.astype({"wine_rating_count": int}).astype(str))
    assert found.listing_id.is_unique and found.winery.map(normal_form_text).nunique() == found.winery.nunique()


def test_the_latest_rows_carry_only_what_a_quote_needs(spark, data_root):
    plan = MP.comparable_price_quotes(spark, str(data_root / "sf0.001"))._jdf.queryExecution().optimizedPlan().toString()
    latest = next(line for line in plan.splitlines() if "max_by(" in line)
    assert "regional_variety" in latest and "wine_name" not in latest
