"""What moves wine prices: time at equal quality, and each characteristic's share in the forecast."""

from __future__ import annotations

from dataclasses import replace

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from vinoscope.operators import features as FE
from vinoscope.operators.least_squares import fit_least_squares
from vinoscope.operators.models import collect_metrics, test_flag
from vinoscope.plans.listings import cleaned_listings_frame
from vinoscope.plans.validation import fit_linear_models, labelled_rows, largest_block, utc_date
from vinoscope.schemas import CATEGORY_FEATURES, LABEL, NUMERIC_FEATURES, ROW_KEY
from vinoscope.session import new_output_dir, write_table


def monthly_price_index(spark: SparkSession, root: str) -> DataFrame:
    """Price level of each month at equal producer, area, variety, vintage and ratings; the first month is 100.

    The mean price also moves when dearer wines are listed. The index does not:
    it is the month's effect in a least-squares fit of the log price on all
    characteristics. Copies of a row count once, later scrapes of a listing
    count each. Free wines have no log price and are left out.
    """
    rows = (cleaned_listings_frame(spark, root).where(F.col(LABEL) > 0).dropDuplicates(list(ROW_KEY))
            .withColumn("month", F.trunc(utc_date(F.col("scraped_at")), "month").cast("string"))
            .withColumn("log_price", F.log(LABEL)))
    rows = write_table(rows, new_output_dir(spark, "price_index_rows"))
    spec = replace(FE.DEFAULT_SPEC, categorical=(*CATEGORY_FEATURES, "month"), label="log_price")
    vocab, (model,) = fit_linear_models(rows, spec=spec)
    effects = model.coefficient_table(vocab.catalog(spark)).where(F.col("block") == "month").select(
        F.col("category").alias("month"), "coefficient")
    months = rows.groupBy("month").agg(F.count(F.lit(1)).alias("n_rows"), F.avg(LABEL).alias("mean_price"))
    # The month without a slot is the one that the others are compared with: its effect is 0.
    months = write_table(months.join(effects, "month", "left").fillna(0.0, ["coefficient"]), new_output_dir(spark, "month_effects"))
    base = months.agg(F.min_by("coefficient", "month")).first()[0]
    return months.select(F.col("month").cast("date").alias("month"), "n_rows", "mean_price",
                         (100 * F.exp(F.col("coefficient") - F.lit(base))).alias("price_index"))


def price_factor_ablation(spark: SparkSession, root: str) -> DataFrame:
    """Error of the linear model without each characteristic in turn, and with the wine name added.

    All fits share one split by listing, which is written, and score the same
    test rows: those whose categories, wine name included, all occur in train.
    Categories are numbered once; each fit takes the slots it needs.
    """
    out = new_output_dir(spark, "factor_ablation")
    rows = write_table(labelled_rows(spark, root).withColumn("is_test", test_flag(["listing_id"])), f"{out}/split")
    named = replace(FE.DEFAULT_SPEC, categorical=(*CATEGORY_FEATURES, "wine_name"))
    known = FE.fit_vocabulary(rows.where(~F.col("is_test")), named)
    numbered = write_table(known.numbered(rows), f"{out}/numbered")
    fits = {"all": FE.DEFAULT_SPEC}
    for name in (*CATEGORY_FEATURES, *NUMERIC_FEATURES):
        fits[f"without_{name}"] = replace(FE.DEFAULT_SPEC, categorical=tuple(c for c in CATEGORY_FEATURES if c != name),
                                          numeric=tuple(c for c in NUMERIC_FEATURES if c != name))
    fits["with_wine_name"] = named
    results = []
    for fit, spec in fits.items():
        vocab = FE.Vocabulary(spec, known.index, known.sizes, known.n_rows)
        encoded = FE.add_slot_arrays(numbered, vocab).select("is_test", LABEL, "feature_indices", "feature_values")
        train = encoded.where(~F.col("is_test"))
        model = fit_least_squares(train, LABEL, vocab.width, largest_block(vocab))
        scored = model.transform(encoded).select("is_test", LABEL, "prediction").persist(StorageLevel.MEMORY_AND_DISK)
        seen, m = (collect_metrics(scored.where(side), LABEL) for side in ("NOT is_test", "is_test"))
        scored.unpersist()
        results.append((fit, seen["n"], m["n"], seen["rmse"], m["r2"], m["mae"], m["rmse"]))
    return spark.createDataFrame(results, "fit string, n_train bigint, n_scored bigint, train_rmse double, r2 double, mae double, rmse double")
