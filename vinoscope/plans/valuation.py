"""Prices for submitted wines beyond a single estimate: the last listed price, a
range that should hold the price, and how all estimates compare with later sales.
"""

from __future__ import annotations

from dataclasses import replace
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from vinoscope.functions.columns import is_valid_number, round_cents, rows_from_structs
from vinoscope.functions.text import normal_form
from vinoscope.operators import features as FE
from vinoscope.operators.asof import newest_known
from vinoscope.operators.models import test_flag
from vinoscope.plans.listings import cleaned_listings_frame, listings
from vinoscope.plans.market import comparable_price_quotes
from vinoscope.plans.pricing import SECOND_SPLIT_SEED, fit_both_price_models
from vinoscope.plans.validation import FOLDS, fit_part_models, predict_by_part
from vinoscope.schemas import LABEL, PRICE_CAP
from vinoscope.session import new_output_dir, read_table, write_table

COVERAGE = 0.9        # share of prices that a range should hold
RANGE_BANDS = 12      # price levels that have a range width of their own
RANGE_PENALTY = 3.0   # shrinks the effects of wineries with few listings


def usable_price(price: Column) -> Column:
    """True for a price above 0 and below the outlier cap."""
    return is_valid_number(price) & (price > 0) & (price < PRICE_CAP)


def last_listed_prices(spark: SparkSession, root: str) -> DataFrame:
    """What each submitted wine was last listed at when its request came in.

    Winery and wine name match in any spelling, the vintage as exact text. Only
    rows loaded by then count. Requests without a match have nulls.
    """
    def matchable(rows: DataFrame) -> DataFrame:
        return rows.withColumns({"winery": normal_form("winery"), "wine_name": normal_form("wine_name")})

    offers = listings(spark, root).where(usable_price(F.col(LABEL)) & F.col("wine_year").isNotNull()).select(
        "winery", "wine_name", "wine_year", "loaded_at", "scraped_at", "listing_id", LABEL)
    requests = read_table(spark, root, "unpriced_wines").select("request_id", "requested_at", "winery", "wine_name", "wine_year")
    # Stored, because sorting the offers into ranges reads them twice.
    offers = write_table(matchable(offers), new_output_dir(spark, "matchable_offers"))
    found = newest_known(matchable(requests), offers, ["winery", "wine_name", "wine_year"], "request_id",
                         F.col("requested_at"), F.col("loaded_at"), F.struct("scraped_at", "listing_id", LABEL))
    return found.select("request_id", "fact.listing_id", "fact.scraped_at", f"fact.{LABEL}")


def fit_price_ranges(spark: SparkSession, root: str) -> tuple[DataFrame, DataFrame]:
    """Ranges ``(low, prediction, high)`` for rows set aside as a test, and for the submitted wines.

    The model predicts the log price. How far it misses is measured on rows that
    it was not fitted on, fold by fold, and by price level, since dear wines are
    missed by more. A fifth of the listings takes no part; their rows show
    whether the ranges hold. Rows that the model cannot encode are left out.
    """
    out = new_output_dir(spark, "price_ranges")
    fold = F.pmod(F.xxhash64(F.lit(SECOND_SPLIT_SEED), "listing_id"), F.lit(FOLDS))
    rows = write_table(cleaned_listings_frame(spark, root).withColumns(
        {"is_test": test_flag(["listing_id"]), "fold": fold, "log_price": F.log1p(LABEL)}), f"{out}/rows")
    known, spec = rows.where(~F.col("is_test")), replace(FE.DEFAULT_SPEC, label="log_price")
    everything = range(FOLDS)
    vocab, (*fold_models, model) = fit_part_models(
        known, "fold", [*([p for p in everything if p != k] for k in everything), everything], RANGE_PENALTY, spec)
    scored = predict_by_part(fold_models, FE.encode_arrays(known, vocab), F.col("fold").cast("int"), "level")
    misses = write_table(scored.select("level", (F.col("log_price") - F.col("level")).alias("miss")), f"{out}/misses")
    edges = misses.agg(F.percentile_approx("level", [k / RANGE_BANDS for k in range(1, RANGE_BANDS)], 10_000)).first()[0] or []
    band = reduce(lambda total, edge: total + (F.col("level") > F.lit(edge)).cast("int"), edges, F.lit(0))
    tails = [(1 - COVERAGE) / 2, (1 + COVERAGE) / 2]
    widths = write_table(misses.groupBy(band.alias("band")).agg(F.percentile_approx("miss", tails, 10_000).alias("miss")), f"{out}/widths")

    def ranges(frame: DataFrame, *columns: str) -> DataFrame:
        def euros(level: Column) -> Column:
            return round_cents(F.expm1(F.greatest(level, F.lit(0.0))))

        level = F.col("level")
        around = model.transform(FE.encode_arrays(frame, vocab), "level").withColumn("band", band).join(F.broadcast(widths), "band")  # a row for each band
        return around.select(*columns, euros(level + F.least(F.col("miss")[0], F.lit(0.0))).alias("low"), euros(level).alias("prediction"),
                             euros(level + F.greatest(F.col("miss")[1], F.lit(0.0))).alias("high"))

    return (write_table(ranges(rows.where("is_test"), "listing_id", "scraped_at", LABEL), f"{out}/test_ranges"),
            write_table(ranges(read_table(spark, root, "unpriced_wines"), "request_id"), f"{out}/ranges"))


def request_price_ranges(spark: SparkSession, root: str) -> DataFrame:
    """A price range for each submitted wine that should hold its price nine times in ten.

    The test rows are written with their ranges, to check that promise.
    """
    return fit_price_ranges(spark, root)[1]


def latest_sale_prices(sales: DataFrame) -> DataFrame:
    """``(request_id, sale_price)`` from each request's latest report, if that price is usable."""
    return (sales.groupBy("request_id").agg(F.max_by("sale_price", F.struct("reported_at", "report_id")).alias("sale_price"))
            .where(usable_price(F.col("sale_price"))))


def sold_wine_price_review(spark: SparkSession, root: str) -> DataFrame:
    """How close four ways of pricing submitted wines come to what the wines later sold for.

    ``mae``, ``rmse`` and ``bias`` cover the sold requests that a method can
    price; ``shared_mae`` covers those that all four can, so it compares them
    fairly. The sold requests are written with their four estimates.
    """
    requests = read_table(spark, root, "unpriced_wines")
    estimates = {name: model.score(requests) for name, model in fit_both_price_models(spark, root).items()}
    estimates["comparables"] = comparable_price_quotes(spark, root).select("request_id", F.col("median").alias("prediction"))
    estimates["last_listed"] = last_listed_prices(spark, root).select("request_id", F.col(LABEL).alias("prediction"))
    sold = requests.select("request_id").join(latest_sale_prices(read_table(spark, root, "request_sales")), "request_id")
    for name, priced in estimates.items():
        sold = sold.join(priced.withColumnRenamed("prediction", name), "request_id", "left")
    sold = write_table(sold, new_output_dir(spark, "sold_wine_review"))

    shared = reduce(lambda a, b: a & b, [F.col(name).isNotNull() for name in estimates])
    sums, reports = [F.count(F.lit(1)).alias("n_sold")], []
    for name in estimates:
        miss = F.col(name) - F.col("sale_price")
        sums.append(F.struct(F.lit(name).alias("method"), F.count(name).alias("n_priced"), F.avg(F.abs(miss)).alias("mae"),
                             F.sqrt(F.avg(miss * miss)).alias("rmse"), F.avg(miss).alias("bias"),
                             F.avg(F.when(shared, F.abs(miss))).alias("shared_mae")).alias(name))
        reports.append(F.struct(F.col(f"{name}.method"), F.col("n_sold"), *[F.col(f"{name}.{c}") for c in ("n_priced", "mae", "rmse", "bias", "shared_mae")]))
    return rows_from_structs(sold.agg(*sums), reports)
