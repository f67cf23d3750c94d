"""Jobs that read the market from the listings: one row for each wine on offer,
price ranges of comparable wines, and prices by vintage.

Quartiles here are exact. Prices are counted by value first; the caps and the
few decimals of a price bound how many values a group can have, whatever the
number of rows.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from vinoscope.functions.columns import is_valid_number
from vinoscope.operators.cleaning import passes_cleaning
from vinoscope.operators.profiling import QUARTILES, preferred_spellings
from vinoscope.operators.snapshot import latest_rows
from vinoscope.plans.listings import CLEANED_LISTINGS_SQL, LATEST_LISTING_SNAPSHOT_SQL, cleaned_listings_frame, listings
from vinoscope.schemas import LISTING_COLUMNS, ROW_KEY
from vinoscope.session import new_output_dir, read_table, write_table


def price_quartiles(counts: DataFrame, keys: list[str]) -> DataFrame:
    """``(*keys, n_rows, mean_price, q1, median, q3)`` from ``(*keys, wine_price, n)``.

    Quartiles are interpolated linearly at position ``p * (n - 1)``.
    """
    price, n = F.col("wine_price"), F.col("n")
    return (counts.groupBy(*keys)
            .agg(F.sum("n").alias("n_rows"), (F.sum(price * n) / F.sum("n")).alias("mean_price"),
                 F.percentile(price, list(QUARTILES), n).alias("q"))
            .select(*keys, "n_rows", "mean_price", F.col("q")[0].alias("q1"), F.col("q")[1].alias("median"), F.col("q")[2].alias("q3")))


def vintage_price_profile(spark: SparkSession, root: str) -> DataFrame:
    """Row count, mean and exact quartiles of the price for each vintage of the cleaned listings.

    Shows how the year moves prices beyond the linear model's year slots.
    """
    counts = cleaned_listings_frame(spark, root).groupBy("wine_year", "wine_price").agg(F.count(F.lit(1)).alias("n"))
    return price_quartiles(counts, ["wine_year"])


def current_listings(spark: SparkSession, root: str, columns: Sequence[str]) -> DataFrame:
    """Latest row of every listing, if it passes the standard cleaning; older scrapes never stand in.

    Only ``columns`` are carried to the latest row, beside whether it passes.
    """
    rows = listings(spark, root).select(*LISTING_COLUMNS)
    needed = dict.fromkeys([*ROW_KEY, *columns])
    latest = latest_rows(rows.withColumn("_passes", passes_cleaning(rows)).select(*needed, "_passes"))
    return latest.where("_passes").select(*columns)


def consolidated_training_listings(spark: SparkSession, root: str) -> DataFrame:
    """One row per listing at its current price, and one spelling per producer.

    Copies and rescrapes would give some wines more weight than others, and a
    misspelt producer would get an effect of its own. Writes the training
    table, the replaced spellings with the one chosen for each, and how many
    rows went as copies, as older scrapes and by cleaning.
    """
    out = new_output_dir(spark, "training_listings")
    raw = listings(spark, root)
    spellings = preferred_spellings(raw, "winery").where("winery <> chosen").select("winery", "chosen")
    spellings = write_table(spellings, f"{out}/spellings")
    columns = cleaned_listings_frame(spark, root).columns
    table = (current_listings(spark, root, columns).join(spellings, "winery", "left")
             .withColumn("winery", F.coalesce("chosen", "winery")).select(columns))
    table = write_table(table, f"{out}/listings")

    scrapes = raw.groupBy("listing_id", "scraped_at").agg(F.count(F.lit(1)).alias("n"))
    totals = scrapes.groupBy("listing_id").agg(F.sum("n").alias("n"), F.count(F.lit(1)).alias("scrapes")) \
        .agg(F.sum("n").alias("rows"), F.sum("scrapes").alias("scrapes"), F.count(F.lit(1)).alias("listings"))
    report = totals.withColumn("kept", F.lit(table.count())).select(
        (F.col("rows") - F.col("scrapes")).alias("removed_copies"), (F.col("scrapes") - F.col("listings")).alias("removed_older_scrapes"),
        (F.col("listings") - F.col("kept")).alias("removed_by_cleaning"), "kept")
    write_table(report, f"{out}/report")
    return table


def rating_tenths(rating: Column) -> Column:
    """A rating in tenths, halves away from zero on its shortest decimal text; null if it is no number."""
    return F.round(F.round(F.when(is_valid_number(rating), rating), 1) * 10).try_cast("int")


def comparable_price_quotes(spark: SparkSession, root: str) -> DataFrame:
    """Price range of the current listings that are comparable to each submitted wine.

    Comparable wines have the same region and variety and a rating within a
    tenth. The quote is evidence beside a model's estimate, and a price for
    producers that no model has seen. Prices are counted once for each rating;
    a listing then counts for its own tenth and the two beside it.
    """
    place = ["region", "regional_variety", "tenths"]
    counts = (current_listings(spark, root, ["region", "regional_variety", "wine_rating", "wine_price"]).withColumn("tenths", rating_tenths(F.col("wine_rating")))
              .groupBy(*place, "wine_price").agg(F.count(F.lit(1)).alias("n")))
    around = F.explode(F.transform(F.array(F.lit(-1), F.lit(0), F.lit(1)), lambda step: F.col("tenths") + step))
    quotes = price_quartiles(counts.withColumn("tenths", around).groupBy(*place, "wine_price").agg(F.sum("n").alias("n")), place)
    requests = read_table(spark, root, "unpriced_wines").select(
        "request_id", "region", "regional_variety", rating_tenths(F.col("wine_rating")).alias("tenths"))
    return (requests.join(quotes, place, "left")
            .select("request_id", F.coalesce("n_rows", F.lit(0)).alias("n_comparables"), "q1", "median", "q3"))


# -- the same results stated in DuckDB SQL over one view per table, used by the tests --

_QUARTILES_SQL = ", ".join(f"quantile_cont(wine_price, {p}) AS {name}" for p, name in zip(QUARTILES, ("q1", "median", "q3")))

VINTAGE_PRICE_PROFILE_SQL = f"""
SELECT wine_year, count(*) AS n_rows, avg(wine_price) AS mean_price, {_QUARTILES_SQL}
FROM ({CLEANED_LISTINGS_SQL}) GROUP BY wine_year
"""

CURRENT_LISTINGS_SQL = CLEANED_LISTINGS_SQL.replace("FROM wine_listings", f"FROM ({LATEST_LISTING_SNAPSHOT_SQL})")

COMPARABLE_PRICE_QUOTES_SQL = f"""
WITH l AS ({CURRENT_LISTINGS_SQL}),
c AS (
  SELECT request_id, wine_price
  FROM unpriced_wines r JOIN l USING (region, regional_variety)
  WHERE NOT isnan(r.wine_rating)
    AND abs(round(CAST(CAST(r.wine_rating AS VARCHAR) AS DECIMAL(18, 6)), 1)
            - round(CAST(CAST(l.wine_rating AS VARCHAR) AS DECIMAL(18, 6)), 1)) <= 0.1)
SELECT request_id, count(wine_price) AS n_comparables, {_QUARTILES_SQL}
FROM (SELECT request_id FROM unpriced_wines) LEFT JOIN c USING (request_id) GROUP BY request_id
"""
