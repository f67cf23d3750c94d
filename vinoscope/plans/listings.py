"""Cleaning, profiling and snapshot jobs over the wine-listing table.

Every job takes ``(spark, root)``, where ``root`` holds ``wine_listings.parquet``,
and returns a DataFrame. Jobs that keep a table write it under the session's
shared folder and return the stored rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from vinoscope.operators import cleaning as C
from vinoscope.operators import history as H
from vinoscope.operators import profiling as P
from vinoscope.operators import snapshot as S
from vinoscope.schemas import (
    LISTING_COLUMNS,
    NUMERIC_COLUMNS,
    PRICE_CAP,
    RATING_COUNT_CAP,
)
from vinoscope.session import new_output_dir, read_table, write_table

LISTINGS = "wine_listings"
# Columns whose box plots set the outlier caps.
CAP_COLUMNS = ("wine_rating_count", "wine_price")
# Category-like text columns profiled for cardinality.
PROFILED_TEXT = ("winery", "wine_name", "region", "regional_variety", "wine_year")
# Bins of the price distribution plot.
PRICE_BINS = 20
# Floor of the rating filter.
RATING_FLOOR = 4.5


def listings(spark: SparkSession, root: str) -> DataFrame:
    """The raw listing table."""
    return read_table(spark, root, LISTINGS)


def cleaned_listings_frame(spark: SparkSession, root: str, price_cap: float = PRICE_CAP) -> DataFrame:
    """The standard cleaning as a lazy frame (no write)."""
    return C.clean_listings(listings(spark, root), price_cap=price_cap)


def cleaned_listings(spark: SparkSession, root: str) -> DataFrame:
    """Drop the six unused columns, apply the strict caps, drop incomplete rows.

    Writes the cleaned listing table under the shared folder and returns it.
    """
    return write_table(cleaned_listings_frame(spark, root), new_output_dir(spark, "cleaned_listings"))


def complete_first_cleaning(spark: SparkSession, root: str) -> DataFrame:
    """Drop rows incomplete in any of the 18 columns, then the unused columns, then cap."""
    return C.clean_listings_complete_first(listings(spark, root))


def complete_listings(spark: SparkSession, root: str) -> DataFrame:
    """Rows with no null and no NaN in any of the 18 columns, unchanged."""
    return C.drop_incomplete(listings(spark, root))


def cleaning_audit(spark: SparkSession, root: str) -> DataFrame:
    """Row counts after each cleaning step, read in one scan."""
    return C.cleaning_steps_audit(listings(spark, root))


def cleaning_order_difference(spark: SparkSession, root: str) -> DataFrame:
    """Rows the standard cleaning keeps but the complete-first cleaning loses."""
    return C.cleaning_order_difference(listings(spark, root))


def listing_table_shape(spark: SparkSession, root: str) -> DataFrame:
    """Row count and per-column name and type of the listing table."""
    return P.table_shape(listings(spark, root))


def cap_violation_counts(spark: SparkSession, root: str) -> DataFrame:
    """Rows beyond the outlier thresholds before and after the caps."""
    return P.cap_violations(listings(spark, root), RATING_COUNT_CAP, PRICE_CAP)


def column_range(spark: SparkSession, root: str) -> DataFrame:
    """Minimum and maximum of every numeric column."""
    return P.column_range(listings(spark, root), NUMERIC_COLUMNS)


def numeric_column_profile(spark: SparkSession, root: str) -> DataFrame:
    """Counts, missing values, extremes, mean and exact quartiles per numeric column."""
    return P.numeric_profile(listings(spark, root), NUMERIC_COLUMNS)


def category_profile(spark: SparkSession, root: str) -> DataFrame:
    """Cardinality and most frequent value of each category column."""
    return P.category_profile(listings(spark, root), PROFILED_TEXT)


def approx_category_cardinality(spark: SparkSession, root: str) -> DataFrame:
    """Sketch estimates of the distinct values of each category column."""
    return P.approx_cardinality(listings(spark, root), PROFILED_TEXT)


def approx_price_quantiles(spark: SparkSession, root: str) -> DataFrame:
    """Raw price quantiles from one bounded-memory sketch pass."""
    return P.approx_quantiles(listings(spark, root), "wine_price", (0.01, 0.25, 0.5, 0.75, 0.9, 0.99))


def approx_box_stats(spark: SparkSession, root: str) -> DataFrame:
    """Box-plot numbers of rating count and price from sketch quartiles."""
    return P.approx_box_stats(listings(spark, root), CAP_COLUMNS)


def cap_column_box_stats(spark: SparkSession, root: str) -> DataFrame:
    """Exact box-plot numbers of rating count and price on the raw table."""
    return P.box_stats(listings(spark, root), CAP_COLUMNS)


def box_outlier_rows(spark: SparkSession, root: str) -> DataFrame:
    """Every raw row whose rating count or price lies outside the box-plot fences."""
    raw = listings(spark, root)
    fences = P.box_stats(raw, CAP_COLUMNS)
    return P.box_outlier_rows(raw, CAP_COLUMNS, fences, ("listing_id", "scraped_at"))


def price_histogram(spark: SparkSession, root: str) -> DataFrame:
    """Equal-width price histogram of the cleaned listings."""
    return P.equal_width_histogram(cleaned_listings_frame(spark, root), "wine_price", PRICE_BINS)


def redundant_column_check(spark: SparkSession, root: str) -> DataFrame:
    """Match counts showing why vintage_price and full_name are dropped."""
    return P.redundancy_checks(listings(spark, root))


def listing_preview(spark: SparkSession, root: str) -> DataFrame:
    """The first 20 cleaned rows by listing, scrape time and load time."""
    return P.preview(cleaned_listings_frame(spark, root), ("listing_id", "scraped_at", "loaded_at"), 20)


def rating_above_filter(spark: SparkSession, root: str) -> DataFrame:
    """Listings rated strictly above 4.5 (NaN passes), all columns."""
    return C.filter_above(listings(spark, root), "wine_rating", RATING_FLOOR)


def non_numeric_years(spark: SparkSession, root: str) -> DataFrame:
    """Vintage values that are not four ASCII digits, with their share of rows."""
    return P.non_numeric_years(listings(spark, root), "wine_year")


def winery_spelling_variants(spark: SparkSession, root: str) -> DataFrame:
    """Producers written several ways that share one normal form."""
    return P.spelling_variants(listings(spark, root), "winery")


def duplicate_listing_rows(spark: SparkSession, root: str) -> DataFrame:
    """Rows delivered more than once, with their number of copies."""
    return P.repeated_rows(listings(spark, root), ("listing_id", "scraped_at"))


def rescrape_price_changes(spark: SparkSession, root: str) -> DataFrame:
    """Price and rating moves between consecutive scrapes of the same listing.

    Exact copies are collapsed first (rows equal in listing_id and scraped_at
    are identical); one row per rescrape: listing_id, prev_scraped_at,
    scraped_at, prev_price, price, price_change, pct_change (null when the
    earlier price is 0 or missing), prev_rating, rating.
    """
    scrapes = (listings(spark, root)
               .groupBy("listing_id", "scraped_at")
               .agg(F.first("wine_price").alias("price"), F.first("wine_rating").alias("rating")))
    pairs = H.previous_rows(scrapes, "listing_id", "scraped_at", ["price", "rating"])
    return (pairs.where(F.col("prev_scraped_at").isNotNull())
            .select("listing_id", "prev_scraped_at", "scraped_at", "prev_price", "price",
                    (F.col("price") - F.col("prev_price")).alias("price_change"),
                    F.try_divide(F.col("price") - F.col("prev_price"),
                                 F.when(F.col("prev_price") != 0, F.col("prev_price"))).alias("pct_change"),
                    "prev_rating", "rating"))


def latest_listing_snapshot(spark: SparkSession, root: str) -> DataFrame:
    """The most recently scraped row of every listing; writes the snapshot table."""
    latest = S.latest_rows(listings(spark, root).select(*LISTING_COLUMNS))
    return write_table(latest, new_output_dir(spark, "listing_snapshot"))


def listing_snapshot_upsert(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Merge the listings into a stored snapshot one weekly source file at a time.

    The snapshot is kept under ``out`` (a fresh shared folder by default); a
    rerun into the same folder resumes at the first file not yet merged.
    """
    store = out or new_output_dir(spark, "listing_snapshot_store")
    raw = listings(spark, root).select(*LISTING_COLUMNS)
    return S.upsert_by_batches(spark, raw, "source_file", store)



# -- the same results stated in DuckDB SQL over one view per table, used by the tests --

_KEPT = ("listing_id, source_file, scraped_at, loaded_at, winery, wine_name, region, "
         "regional_variety, wine_year, wine_rating, wine_rating_count, wine_price")
_KEPT_COMPLETE = (
    "listing_id IS NOT NULL AND source_file IS NOT NULL AND scraped_at IS NOT NULL "
    "AND loaded_at IS NOT NULL AND winery IS NOT NULL AND wine_name IS NOT NULL "
    "AND region IS NOT NULL AND regional_variety IS NOT NULL AND wine_year IS NOT NULL "
    "AND wine_rating IS NOT NULL AND NOT isnan(wine_rating) AND wine_rating_count IS NOT NULL "
    "AND wine_price IS NOT NULL AND NOT isnan(wine_price)")
_DROPPED_COMPLETE = (
    "full_name IS NOT NULL AND vintage_rating IS NOT NULL AND NOT isnan(vintage_rating) "
    "AND vintage_rating_count IS NOT NULL AND vintage_price IS NOT NULL AND NOT isnan(vintage_price) "
    "AND vintage_rating_price_ratio IS NOT NULL AND NOT isnan(vintage_rating_price_ratio) "
    "AND wine_rating_price_ratio IS NOT NULL AND NOT isnan(wine_rating_price_ratio)")
_CAPS = "wine_rating_count < 8000 AND wine_price < 1000"

CLEANED_LISTINGS_SQL = f"SELECT {_KEPT} FROM wine_listings WHERE {_CAPS} AND {_KEPT_COMPLETE}"

COMPLETE_FIRST_CLEANING_SQL = (
    f"SELECT {_KEPT} FROM wine_listings WHERE {_KEPT_COMPLETE} AND {_DROPPED_COMPLETE} AND {_CAPS}")

COMPLETE_LISTINGS_SQL = f"SELECT * FROM wine_listings WHERE {_KEPT_COMPLETE} AND {_DROPPED_COMPLETE}"

CLEANING_AUDIT_SQL = f"""
WITH c AS (
  SELECT count(*) AS loaded,
         count(*) FILTER (WHERE wine_rating_count < 8000) AS count_ok,
         count(*) FILTER (WHERE {_CAPS}) AS price_ok,
         count(*) FILTER (WHERE {_CAPS} AND {_KEPT_COMPLETE}) AS complete
  FROM wine_listings)
SELECT 1 AS step_no, 'loaded' AS step, loaded AS rows_after, 0 AS rows_removed FROM c
UNION ALL SELECT 2, 'columns_dropped', loaded, 0 FROM c
UNION ALL SELECT 3, 'rating_count_below_8000', count_ok, loaded - count_ok FROM c
UNION ALL SELECT 4, 'price_below_1000', price_ok, count_ok - price_ok FROM c
UNION ALL SELECT 5, 'complete_rows', complete, price_ok - complete FROM c
"""

CLEANING_ORDER_DIFFERENCE_SQL = f"""
SELECT {_KEPT},
       list_filter([
         CASE WHEN full_name IS NULL THEN 'full_name' END,
         CASE WHEN vintage_rating IS NULL OR isnan(vintage_rating) THEN 'vintage_rating' END,
         CASE WHEN vintage_rating_count IS NULL THEN 'vintage_rating_count' END,
         CASE WHEN vintage_price IS NULL OR isnan(vintage_price) THEN 'vintage_price' END,
         CASE WHEN vintage_rating_price_ratio IS NULL OR isnan(vintage_rating_price_ratio)
              THEN 'vintage_rating_price_ratio' END,
         CASE WHEN wine_rating_price_ratio IS NULL OR isnan(wine_rating_price_ratio)
              THEN 'wine_rating_price_ratio' END], lambda x: x IS NOT NULL) AS missing_columns
FROM wine_listings
WHERE {_CAPS} AND {_KEPT_COMPLETE} AND NOT ({_DROPPED_COMPLETE})
"""

RATING_ABOVE_FILTER_SQL = "SELECT * FROM wine_listings WHERE wine_rating > 4.5"

LISTING_PREVIEW_SQL = f"{CLEANED_LISTINGS_SQL} ORDER BY listing_id, scraped_at, loaded_at LIMIT 20"

CAP_VIOLATION_COUNTS_SQL = """
SELECT 'raw' AS stage, count(*) AS n_rows,
       count(*) FILTER (WHERE wine_rating_count >= 8000) AS n_count_at_least_8000,
       count(*) FILTER (WHERE wine_price >= 1000) AS n_price_at_least_1000,
       count(*) FILTER (WHERE wine_rating < 3.6) AS n_rating_below_3_6,
       count(*) FILTER (WHERE wine_rating > 4.7) AS n_rating_above_4_7
FROM wine_listings
UNION ALL
SELECT 'capped', count(*),
       count(*) FILTER (WHERE wine_rating_count >= 8000),
       count(*) FILTER (WHERE wine_price >= 1000),
       count(*) FILTER (WHERE wine_rating < 3.6),
       count(*) FILTER (WHERE wine_rating > 4.7)
FROM wine_listings WHERE wine_rating_count < 8000 AND wine_price < 1000
"""

_LONG_NUMERIC = " UNION ALL ".join(
    f"SELECT {i + 1} AS position, '{c}' AS column_name, CAST({c} AS DOUBLE) AS value FROM wine_listings"
    for i, c in enumerate(NUMERIC_COLUMNS))

NUMERIC_COLUMN_PROFILE_SQL = f"""
WITH long AS ({_LONG_NUMERIC})
SELECT column_name,
       count(*) FILTER (WHERE value IS NOT NULL AND NOT isnan(value)) AS n_values,
       count(*) FILTER (WHERE value IS NULL) AS n_null,
       count(*) FILTER (WHERE isnan(value)) AS n_nan,
       min(value) FILTER (WHERE NOT isnan(value)) AS min_value,
       max(value) FILTER (WHERE NOT isnan(value)) AS max_value,
       avg(value) FILTER (WHERE NOT isnan(value)) AS mean,
       quantile_cont(value, 0.25) FILTER (WHERE NOT isnan(value)) AS q1,
       quantile_cont(value, 0.5) FILTER (WHERE NOT isnan(value)) AS median,
       quantile_cont(value, 0.75) FILTER (WHERE NOT isnan(value)) AS q3
FROM long GROUP BY position, column_name ORDER BY position
"""

COLUMN_RANGE_SQL = f"""
WITH long AS ({_LONG_NUMERIC})
SELECT column_name,
       count(*) FILTER (WHERE value IS NOT NULL AND NOT isnan(value)) AS n_values,
       count(*) FILTER (WHERE value IS NULL) AS n_null,
       count(*) FILTER (WHERE isnan(value)) AS n_nan,
       min(value) FILTER (WHERE NOT isnan(value)) AS min_value,
       max(value) FILTER (WHERE NOT isnan(value)) AS max_value
FROM long GROUP BY position, column_name ORDER BY position
"""

_LONG_TEXT = " UNION ALL ".join(
    f"SELECT {i + 1} AS position, '{c}' AS column_name, {c} AS value FROM wine_listings"
    for i, c in enumerate(PROFILED_TEXT))

CATEGORY_PROFILE_SQL = f"""
WITH long AS ({_LONG_TEXT}),
counts AS (SELECT position, column_name, value, count(*) AS n FROM long GROUP BY ALL),
ranked AS (SELECT *, row_number() OVER (PARTITION BY column_name ORDER BY n DESC, value) AS r
           FROM counts WHERE value IS NOT NULL)
SELECT c.column_name,
       count(c.value) AS n_distinct,
       coalesce(sum(c.n) FILTER (WHERE c.value IS NULL), 0) AS n_null,
       any_value(t.value) AS top_value,
       any_value(t.n) AS top_count,
       any_value(t.n) / sum(c.n) AS top_share
FROM counts c LEFT JOIN ranked t ON t.column_name = c.column_name AND t.r = 1
GROUP BY c.position, c.column_name ORDER BY c.position
"""

_CAP_LONG = ("SELECT listing_id, scraped_at, 'wine_rating_count' AS column_name, "
             "CAST(wine_rating_count AS DOUBLE) AS value FROM wine_listings "
             "UNION ALL SELECT listing_id, scraped_at, 'wine_price', wine_price FROM wine_listings")

CAP_COLUMN_BOX_STATS_SQL = f"""
WITH long AS (SELECT * FROM ({_CAP_LONG}) WHERE value IS NOT NULL AND NOT isnan(value)),
q AS (SELECT column_name, count(*) AS n, quantile_cont(value, 0.25) AS q1,
             quantile_cont(value, 0.5) AS median, quantile_cont(value, 0.75) AS q3
      FROM long GROUP BY column_name),
f AS (SELECT *, q3 - q1 AS iqr, q1 - 1.5 * (q3 - q1) AS lower_fence, q3 + 1.5 * (q3 - q1) AS upper_fence FROM q)
SELECT f.column_name, n, q1, median, q3, iqr, lower_fence, upper_fence,
       min(value) FILTER (WHERE value >= lower_fence) AS lower_whisker,
       max(value) FILTER (WHERE value <= upper_fence) AS upper_whisker,
       count(*) FILTER (WHERE value < lower_fence OR value > upper_fence) AS n_outliers
FROM f JOIN long USING (column_name)
GROUP BY ALL
"""

BOX_OUTLIER_ROWS_SQL = f"""
WITH long AS (SELECT * FROM ({_CAP_LONG}) WHERE value IS NOT NULL AND NOT isnan(value)),
q AS (SELECT column_name, quantile_cont(value, 0.25) AS q1, quantile_cont(value, 0.75) AS q3
      FROM long GROUP BY column_name)
SELECT listing_id, scraped_at, column_name, value,
       CASE WHEN value < q1 - 1.5 * (q3 - q1) THEN 'low' ELSE 'high' END AS side
FROM long JOIN q USING (column_name)
WHERE value < q1 - 1.5 * (q3 - q1) OR value > q3 + 1.5 * (q3 - q1)
"""

PRICE_HISTOGRAM_SQL = f"""
WITH c AS ({CLEANED_LISTINGS_SQL}),
lo AS (SELECT min(wine_price) AS v FROM c),
hi AS (SELECT max(wine_price) AS v FROM c),
b AS (SELECT CASE WHEN (SELECT v FROM hi) = (SELECT v FROM lo) THEN 1
                  ELSE least(CAST(floor(20 * (wine_price - (SELECT v FROM lo))
                                        / ((SELECT v FROM hi) - (SELECT v FROM lo))) AS BIGINT) + 1, 20) END AS bin
      FROM c),
n AS (SELECT bin, count(*) AS n FROM b GROUP BY bin)
SELECT CAST(g.bin AS INTEGER) AS bin,
       (SELECT v FROM lo) + (g.bin - 1) * ((SELECT v FROM hi) - (SELECT v FROM lo)) / 20 AS lo_edge,
       (SELECT v FROM lo) + g.bin * ((SELECT v FROM hi) - (SELECT v FROM lo)) / 20 AS hi_edge,
       coalesce(n.n, 0) AS n
FROM range(1, 21) g(bin) LEFT JOIN n ON n.bin = g.bin ORDER BY g.bin
"""

REDUNDANT_COLUMN_CHECK_SQL = """
SELECT 'vintage_price_equals_wine_price' AS check_name,
       count(*) FILTER (WHERE vintage_price IS NOT NULL AND wine_price IS NOT NULL
                        AND (vintage_price = wine_price OR (isnan(vintage_price) AND isnan(wine_price)))) AS n_match,
       count(*) FILTER (WHERE vintage_price IS NOT NULL AND wine_price IS NOT NULL
                        AND NOT (vintage_price = wine_price OR (isnan(vintage_price) AND isnan(wine_price)))) AS n_mismatch,
       count(*) FILTER (WHERE vintage_price IS NULL OR wine_price IS NULL) AS n_null
FROM wine_listings
UNION ALL
SELECT 'full_name_equals_winery_name',
       count(*) FILTER (WHERE full_name IS NOT NULL AND winery IS NOT NULL AND wine_name IS NOT NULL
                        AND full_name = winery || ' ' || wine_name),
       count(*) FILTER (WHERE full_name IS NOT NULL AND winery IS NOT NULL AND wine_name IS NOT NULL
                        AND full_name <> winery || ' ' || wine_name),
       count(*) FILTER (WHERE full_name IS NULL OR winery IS NULL OR wine_name IS NULL)
FROM wine_listings
"""

NON_NUMERIC_YEARS_SQL = """
SELECT wine_year, count(*) AS n_rows, count(*) / (SELECT count(*) FROM wine_listings) AS share
FROM wine_listings
WHERE wine_year IS NULL OR NOT regexp_full_match(wine_year, '[0-9]{4}')
GROUP BY wine_year
"""

DUPLICATE_LISTING_ROWS_SQL = """
SELECT listing_id, scraped_at, count(*) AS copies
FROM wine_listings GROUP BY listing_id, scraped_at HAVING count(*) > 1
"""

LATEST_LISTING_SNAPSHOT_SQL = f"""
SELECT {", ".join(LISTING_COLUMNS)} FROM (
  SELECT *, row_number() OVER (PARTITION BY listing_id ORDER BY scraped_at DESC) AS r
  FROM wine_listings) WHERE r = 1
"""

RESCRAPE_PRICE_CHANGES_SQL = """
WITH s AS (
  SELECT listing_id, scraped_at, any_value(wine_price) AS price, any_value(wine_rating) AS rating
  FROM wine_listings GROUP BY listing_id, scraped_at),
l AS (
  SELECT listing_id, lag(scraped_at) OVER w AS prev_scraped_at, scraped_at,
         lag(price) OVER w AS prev_price, price, lag(rating) OVER w AS prev_rating, rating
  FROM s WINDOW w AS (PARTITION BY listing_id ORDER BY scraped_at))
SELECT listing_id, prev_scraped_at, scraped_at, prev_price, price, price - prev_price AS price_change,
       CASE WHEN prev_price <> 0 THEN (price - prev_price) / prev_price END AS pct_change,
       prev_rating, rating
FROM l WHERE prev_scraped_at IS NOT NULL
"""
