"""How far the linear price model can be trusted: tests on later listings, and
how strongly its coefficients should be shrunk.

Both jobs fit the category vocabulary on training rows alone. Test rows with a
category that training has not seen cannot be encoded and are counted instead.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce

import numpy as np
from pyspark import StorageLevel
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from vinoscope.functions.columns import round_cents
from vinoscope.operators import features as FE
from vinoscope.operators.joins import balanced, clustered
from vinoscope.operators.least_squares import Fit, LeastSquaresModel, fit_on_parts, fit_shrunken, group_slot, predict_all
from vinoscope.operators.models import regression_metrics
from vinoscope.plans.listings import cleaned_listings_frame
from vinoscope.plans.pricing import LARGE_CATEGORY
from vinoscope.schemas import LABEL, ROW_KEY, SPLIT_SEED
from vinoscope.session import new_output_dir, write_table

FOLDS = 5
PENALTIES = (0.0, 1.0, 3.0, 10.0, 30.0)


def labelled_rows(spark: SparkSession, root: str) -> DataFrame:
    """The cleaned listings with the price rounded to cents."""
    return balanced(cleaned_listings_frame(spark, root)).withColumn(LABEL, round_cents(F.col(LABEL)))


def largest_block(vocab: FE.Vocabulary) -> tuple[int, int]:
    """First slot of the category that least squares solves apart, and the slot after its last."""
    name = LARGE_CATEGORY if LARGE_CATEGORY in vocab.spec.categorical else vocab.spec.categorical[0]
    first = vocab.offsets[name]
    return first, first + max(vocab.sizes[name] - 1, 0)


def fit_linear_models(train: DataFrame, penalties: Sequence[float] = (0.0,),
                      spec: FE.FeatureSpec = FE.DEFAULT_SPEC) -> tuple[FE.Vocabulary, list[LeastSquaresModel]]:
    """Vocabulary of ``train`` and a linear model of ``spec.label`` for each penalty."""
    vocab = FE.fit_vocabulary(train, spec)
    encoded = FE.encode_arrays(train, vocab).select(spec.label, "feature_indices", "feature_values").persist(StorageLevel.MEMORY_AND_DISK)
    try:
        return vocab, fit_shrunken(encoded, spec.label, vocab.width, largest_block(vocab), penalties)
    finally:
        encoded.unpersist()


def fit_part_models(rows: DataFrame, part: str, trains: Sequence[Sequence[int]], penalty: float = 0.0,
                    spec: FE.FeatureSpec = FE.DEFAULT_SPEC) -> tuple[FE.Vocabulary, list[LeastSquaresModel]]:
    """A linear model for each of ``trains``, the numbers of the parts that it learns from.

    Each is the model that :func:`fit_linear_models` fits on these parts alone,
    but the rows are encoded and summed once for all. Every category has a slot
    in the vocabulary. A model predicts NaN for a category that its parts lack.
    """
    vocab, left_out = FE.shared_vocabulary(rows, part, trains, spec)
    fits = [Fit(tuple(train), penalty, slots) for train, slots in zip(trains, left_out)]
    block = largest_block(vocab)
    encoded = clustered(FE.encode_arrays(rows, vocab).withColumn("_group", group_slot(block)).select(
        spec.label, part, "feature_indices", "feature_values", "_group"), "_group").persist(StorageLevel.MEMORY_AND_DISK)
    try:
        models = fit_on_parts(encoded, spec.label, vocab.width, block, fits, part)
    finally:
        encoded.unpersist()
    for model in models:  # a number that was 0 in all rows is no unseen category
        model.coefficients[-len(spec.numeric):] = np.nan_to_num(model.coefficients[-len(spec.numeric):])
    return vocab, models


def predict_by_part(models: Sequence[LeastSquaresModel], encoded: DataFrame, number: Column, name: str = "prediction") -> DataFrame:
    """Each row's prediction by the model of its ``number``; rows with a category unknown to that model are dropped."""
    names = [f"_model{k}" for k in range(len(models))]
    scored = predict_all(models, encoded, names).withColumn(name, F.get(F.array(*names), number)).drop(*names)
    return scored.where(~F.isnan(name))


def utc_date(time: Column) -> Column:
    """The date of a timestamp in UTC, whatever the session's time zone."""
    return F.date_from_unix_date(F.floor(F.unix_seconds(time) / 86_400).cast("int"))


def half_year(date: Column) -> Column:
    """The 1 January or 1 July on or before ``date``."""
    return F.make_date(F.year(date), F.when(F.month(date) <= 6, 1).otherwise(7), F.lit(1))


def price_model_backtest(spark: SparkSession, root: str) -> DataFrame:
    """Error of the linear model on wines listed only after it was trained.

    For every half-year the model is fitted on what had been loaded before it
    began and tested on listings first loaded since. ``baseline_rmse`` is the
    error of always predicting the mean training price. The test predictions
    are written for each half-year.
    """
    out = new_output_dir(spark, "price_backtest")
    rows = labelled_rows(spark, root)
    first = rows.groupBy("listing_id").agg(F.min(utc_date(F.col("loaded_at"))).alias("first_loaded"))
    rows = rows.join(first, "listing_id").withColumns(
        {"loaded": utc_date(F.col("loaded_at")), "period_start": half_year(utc_date(F.col("scraped_at")))})
    rows = write_table(rows.withColumn("is_new", F.col("first_loaded") >= F.col("period_start")), f"{out}/rows")
    earliest = rows.agg(F.min("loaded")).first()[0]
    starts = [start for (start,) in rows.where("is_new").select("period_start").distinct().orderBy("period_start").collect() if earliest < start]
    results = []
    if starts:
        # A row is known to the models of all half-years that begin after it was loaded.
        known_from = reduce(lambda n, start: n + (F.col("loaded") >= F.lit(start)).cast("int"), starts, F.lit(0))
        rows = rows.withColumn("part", known_from)
        vocab, models = fit_part_models(rows, "part", [range(k + 1) for k in range(len(starts))])
        sums = {part: (n, total) for part, n, total in rows.groupBy("part").agg(F.count(F.lit(1)), F.sum(LABEL)).collect()}
        tests = rows.where("is_new").withColumn("number", F.array_position(F.lit(starts), F.col("period_start")).cast("int") - 1).where("number >= 0")
        n_tests = dict(tests.groupBy("number").agg(F.count(F.lit(1))).collect())
        scored = predict_by_part(models, FE.encode_arrays(tests, vocab), F.col("number"))
        scored = write_table(scored.select(*ROW_KEY, LABEL, "prediction", "number", "period_start"), f"{out}/predictions")
        n_train, total = 0, 0.0
        means = []
        for k in range(len(starts)):
            n, price = sums.get(k, (0, 0.0))
            n_train, total = n_train + n, total + price
            means.append((n_train, total / n_train))
        miss, from_mean = F.col("prediction") - F.col(LABEL), F.get(F.lit([mean for _, mean in means]), F.col("number")) - F.col(LABEL)
        errors = {r["number"]: r for r in scored.groupBy("number").agg(
            F.count(F.lit(1)).alias("n"), F.avg(F.abs(miss)).alias("mae"), F.sqrt(F.avg(miss * miss)).alias("rmse"),
            F.sqrt(F.avg(from_mean * from_mean)).alias("baseline")).collect()}
        for k, start in enumerate(starts):
            n, mae, rmse, baseline = errors[k][1:] if k in errors else (0, None, None, None)
            results.append((start, means[k][0], n_tests[k], n_tests[k] - n, mae, rmse, baseline))
    return spark.createDataFrame(results, "period_start date, n_train bigint, n_test bigint, n_skipped bigint, "
                                          "mae double, rmse double, baseline_rmse double")


def linear_penalty_search(spark: SparkSession, root: str) -> DataFrame:
    """Cross-validated error of the linear model by how strongly its coefficients are shrunk.

    Most wineries have few listings, so plain least squares follows their noise.
    All rows of a listing share a fold. The fold of each listing is written,
    and so are the coefficients of a final fit on all rows with the penalty
    that did best.
    """
    out = new_output_dir(spark, "penalty_search")
    fold = F.pmod(F.xxhash64(F.lit(SPLIT_SEED), "listing_id"), F.lit(FOLDS)).cast("int")
    rows = write_table(labelled_rows(spark, root).withColumn("fold", fold), f"{out}/rows")
    write_table(rows.select("listing_id", "fold").distinct(), f"{out}/folds")
    squares, counts = {True: [0.0] * len(PENALTIES), False: [0.0] * len(PENALTIES)}, {True: 0, False: 0}
    for k in range(FOLDS):
        vocab, models = fit_linear_models(rows.where(F.col("fold") != k), PENALTIES)
        scored = FE.encode_arrays(rows, vocab).select((F.col("fold") == k).alias("held_out"), LABEL, "feature_indices", "feature_values")
        scored = predict_all(models, scored, [f"p{number}" for number in range(len(models))])
        sums = [F.sum((F.col(f"p{number}") - F.col(LABEL)) ** 2) for number in range(len(models))]
        for held_out, n, *found in scored.groupBy("held_out").agg(F.count(F.lit(1)), *sums).collect():
            counts[held_out] += n
            squares[held_out] = [a + b for a, b in zip(squares[held_out], found)]
    rmse = {side: [(total / counts[side]) ** 0.5 if counts[side] else None for total in squares[side]] for side in counts}
    table = [(p, counts[True], rmse[True][k], rmse[False][k]) for k, p in enumerate(PENALTIES)]
    best = min(table, key=lambda r: (r[2] or 0.0, -r[0]))[0]
    vocab, (final,) = fit_linear_models(rows, [best])
    write_table(final.coefficient_table(vocab.catalog(spark)), f"{out}/coefficients")
    return spark.createDataFrame([(*r, r[0] == best) for r in table],
                                 "penalty double, n_scored bigint, rmse double, train_rmse double, chosen boolean")
