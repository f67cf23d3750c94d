"""Price-model jobs: fit, evaluate, explain and compare the two regressors.

Every job cleans the listings, fits the category vocabulary on the cleaned
rows, encodes them into sparse slot arrays and splits them by a seeded
hash of the row key. The encoded rows are persisted for the duration of a
job, so the several fits and scorings of a comparison read them once, and
released when the job ends. Jobs that keep results write them under the
session's shared folder.
"""

from __future__ import annotations

import json
from collections.abc import Iterator, Sequence
from contextlib import contextmanager
from dataclasses import dataclass
from functools import reduce
from operator import add

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from vinoscope.functions.columns import is_valid_number, round_cents
from vinoscope.operators import features as FE
from vinoscope.operators import models as M
from vinoscope.operators.cleaning import clean_listings_complete_first
from vinoscope.operators.forest import SparseForestModel
from vinoscope.operators.joins import clustered
from vinoscope.operators.least_squares import Fit, LeastSquaresModel, fit_least_squares, fit_on_parts, predict_all
from vinoscope.plans.listings import cleaned_listings_frame, listings
from vinoscope.schemas import LABEL, PRICE_CAP, ROW_KEY, SPLIT_SEED, SUBSET_SIZE
from vinoscope.session import new_output_dir, read_table, write_table

# Second, independent split seed for experiments that draw two splits.
SECOND_SPLIT_SEED = 43
# Width of the actual-versus-predicted price bands, in euros.
BAND_WIDTH = 50.0
# A forest estimate missing by more than this many euros is a large error.
LARGE_ERROR = 100.0
# The category with by far the most values; least squares solves its slots apart.
LARGE_CATEGORY = "winery"


@dataclass
class ModelData:
    """Encoded, split rows of one job and the vocabulary behind them."""

    vocab: FE.Vocabulary
    frame: DataFrame    # key, categories, numerics, slot arrays, wine_price (rounded), is_test
    spark: SparkSession

    @property
    def train(self) -> DataFrame:
        return self.frame.where(~F.col("is_test"))

    @property
    def test(self) -> DataFrame:
        return self.frame.where(F.col("is_test"))

    def catalog(self) -> DataFrame:
        return self.vocab.catalog(self.spark)

    def fit_linear(self, train: DataFrame) -> LeastSquaresModel:
        """Least squares of price on all slots of ``train``, a part of the frame or a rescaled one."""
        return fit_least_squares(train, LABEL, self.vocab.width, self.large_block)

    @property
    def large_block(self) -> tuple[int, int]:
        """First slot of the largest category, and the slot after its last."""
        first = self.vocab.offsets[LARGE_CATEGORY]
        return first, first + max(self.vocab.sizes[LARGE_CATEGORY] - 1, 0)

    def split_counts(self) -> tuple[int, int]:
        row = self.frame.agg(F.count_if(~F.col("is_test")).alias("train"),
                             F.count_if(F.col("is_test")).alias("test")).first()
        return int(row["train"]), int(row["test"])


def encode_for_models(spark: SparkSession, cleaned: DataFrame, seed: int = SPLIT_SEED,
                      spec: FE.FeatureSpec = FE.DEFAULT_SPEC,
                      vocab: FE.Vocabulary | None = None, also: Sequence[str] = ()) -> ModelData:
    """Fit the vocabulary (unless given), encode slot arrays, round the label, add the split.

    The columns ``also`` are kept beside those of ``spec``.
    """
    vocab = vocab or FE.fit_vocabulary(cleaned, spec)
    frame = (FE.encode_arrays(cleaned, vocab)
             .select(*spec.key, *spec.categorical, *spec.numeric, *also, "width",
                     "feature_indices", "feature_values", round_cents(F.col(spec.label)).alias(spec.label))
             .withColumn("is_test", M.test_flag(spec.key, seed)))
    return ModelData(vocab, frame, spark)


@contextmanager
def persisted(data: ModelData, *shown: str) -> Iterator[ModelData]:
    """Keep the encoded rows in memory (spilling to disk) for the job, then release them.

    A winery's rows lie together, which keeps the sums by winery short. The
    models read the slot arrays, so of the source columns only ``shown`` are kept.
    """
    spec = data.vocab.spec
    encoded = [*spec.key, "width", "feature_indices", "feature_values", spec.label, "is_test"]
    # With very many wineries the encoding has put the rows together already.
    together = data.vocab.sizes[LARGE_CATEGORY] > FE.SMALL_CATEGORY
    rows = data.frame.sortWithinPartitions(LARGE_CATEGORY) if together else clustered(data.frame, LARGE_CATEGORY)
    data.frame = rows.select(*encoded, *shown).persist(StorageLevel.MEMORY_AND_DISK)
    try:
        yield data
    finally:
        data.frame.unpersist()


def _prepared(spark: SparkSession, root: str, price_cap: float = PRICE_CAP,
              seed: int = SPLIT_SEED) -> ModelData:
    return encode_for_models(spark, cleaned_listings_frame(spark, root, price_cap), seed)


def _metrics_frame(spark: SparkSession, rows: list[tuple], schema: str) -> DataFrame:
    return spark.createDataFrame(rows, schema)


def _write_json(spark: SparkSession, path: str, record: dict) -> None:
    """Store a small run record (one JSON line) next to a job's outputs."""
    spark.createDataFrame([(json.dumps(record, sort_keys=True),)], "record string") \
        .coalesce(1).write.mode("errorifexists").text(path)


# -- linear model ------------------------------------------------------------

def _fit_and_score_linear(data: ModelData) -> tuple[LeastSquaresModel, dict]:
    model = data.fit_linear(data.train)
    metrics = M.collect_metrics(model.transform(data.test), LABEL)
    return model, metrics


def linear_price_quality(spark: SparkSession, root: str, price_cap: float = PRICE_CAP) -> DataFrame:
    """How well do winery, region, variety, year and ratings predict price?

    Cleans, encodes, splits 80/20, fits least squares on train and returns
    ``n_train, n_test, r2, mae, rmse`` on test. The split assignment and the
    metrics are written next to each other so they can be recomputed.
    """
    with persisted(_prepared(spark, root, price_cap)) as data:
        model, m = _fit_and_score_linear(data)
        # The fit counts the training rows and the metrics count the test rows.
        n_train, n_test = model.n_rows, int(m["n"])
        out = new_output_dir(spark, "price_training")
        data.frame.select(*ROW_KEY, F.when(F.col("is_test"), "test").otherwise("train").alias("side")) \
            .write.mode("errorifexists").parquet(f"{out}/split")
        result = _metrics_frame(spark, [(n_train, n_test, m["r2"], m["mae"], m["rmse"])],
                                "n_train bigint, n_test bigint, r2 double, mae double, rmse double")
        write_table(result, f"{out}/metrics")
    return result


def linear_test_predictions(spark: SparkSession, root: str) -> DataFrame:
    """Each test row's price beside the linear model's prediction rounded to cents.

    Held-out R², MAE and RMSE are written with the predictions.
    """
    with persisted(_prepared(spark, root)) as data:
        model, m = _fit_and_score_linear(data)
        out = new_output_dir(spark, "linear_regressor")
        write_table(_metrics_frame(spark, [(m["n"], m["r2"], m["mae"], m["rmse"])],
                                   "n_test bigint, r2 double, mae double, rmse double"), f"{out}/metrics")
        scored = model.transform(data.test).select(*ROW_KEY, LABEL, round_cents(F.col("prediction")).alias("prediction"))
        return write_table(scored, f"{out}/predictions")


def linear_coefficients(spark: SparkSession, root: str) -> DataFrame:
    """The fitted linear price model: intercept and one named coefficient per slot."""
    with persisted(_prepared(spark, root)) as data:
        return data.fit_linear(data.train).coefficient_table(data.catalog()).orderBy("idx")


def winery_price_effects(spark: SparkSession, root: str) -> DataFrame:
    """Each winery's price effect in the linear model, with the cleaned rows behind it.

    The effect is the winery's coefficient: its price difference from the
    least frequent winery (the one without a slot) at equal region, variety,
    year and ratings. Thin wineries get noisy effects, which ``n_rows`` shows.
    """
    with persisted(_prepared(spark, root)) as data:
        coefs = data.fit_linear(data.train).coefficient_table(data.catalog())
        rows = data.catalog().select("idx", "n_rows")
        return (coefs.where(F.col("block") == "winery").join(rows, "idx")
                .select("idx", F.col("category").alias("winery"), "n_rows",
                        F.col("coefficient").alias("price_effect"))
                .orderBy(F.desc("price_effect"), "idx"))


def rating_price_line(spark: SparkSession, root: str) -> DataFrame:
    """Least-squares line of rounded price on rating over all cleaned rows, in-sample."""
    rows = cleaned_listings_frame(spark, root).select(
        F.col("wine_rating").alias("x"), round_cents(F.col(LABEL)).alias("y"))
    fit = rows.agg(F.count(F.lit(1)).alias("n"), F.regr_slope("y", "x").alias("slope"),
                   F.regr_intercept("y", "x").alias("intercept")).first()
    slope, intercept = fit["slope"], fit["intercept"]
    if slope is None:
        return _metrics_frame(spark, [(int(fit["n"]), None, None, None, None, None)],
                              "n bigint, slope double, intercept double, r2 double, mae double, rmse double")
    scored = rows.withColumn("prediction", F.lit(float(intercept)) + F.lit(float(slope)) * F.col("x"))
    return (M.regression_metrics(scored, "y")
            .select("n", F.lit(float(slope)).alias("slope"), F.lit(float(intercept)).alias("intercept"),
                    "r2", "mae", "rmse"))


def price_cap_comparison(spark: SparkSession, root: str, caps: tuple[int, ...] = (1000, 200)) -> DataFrame:
    """The linear price model refitted with lower price caps: does it predict better?

    Each cap has the model that its rows alone would give, with the categories
    that these rows have. Listings below several caps are encoded and summed
    once for all of them.
    """
    rising = sorted(caps)
    # The number of caps that a price reaches; a cap's rows are those of all bands up to its own.
    band = reduce(add, [(F.col(LABEL) >= F.lit(cap)).cast("int") for cap in rising])
    cleaned = cleaned_listings_frame(spark, root, rising[-1]).withColumn("band", band)
    runs = [range(k + 1) for k in range(len(rising))]
    vocab, left_out = FE.shared_vocabulary(cleaned, "band", runs)
    names, rows = [f"cap{k}" for k in range(len(rising))], []
    with persisted(encode_for_models(spark, cleaned, vocab=vocab, also=["band"]), "band") as data:
        fits = [Fit(tuple(run), left_out=slots) for run, slots in zip(runs, left_out)]
        models = fit_on_parts(data.train, LABEL, vocab.width, data.large_block, fits, "band", mark_unseen=False)
        scored = write_table(predict_all(models, data.test, names).select(LABEL, "band", *names), new_output_dir(spark, "price_caps"))
    for cap in caps:
        k = rising.index(cap)
        m = M.collect_metrics(scored.where(F.col("band") <= k), LABEL, names[k])
        n_train, n_test = models[k].n_rows, int(m["n"])
        rows.append((int(cap), n_train + n_test, n_train, n_test, m["r2"], m["mae"], m["rmse"]))
    return _metrics_frame(spark, rows, "price_cap int, n_rows bigint, n_train bigint, n_test bigint, "
                                       "r2 double, mae double, rmse double")


def train_only_encoding(spark: SparkSession, root: str, seed: int = SPLIT_SEED) -> DataFrame:
    """Fit the vocabulary on train rows only and count the test rows it cannot encode."""
    cleaned = M.with_split(cleaned_listings_frame(spark, root), ROW_KEY, seed) \
        .persist(StorageLevel.MEMORY_AND_DISK)
    try:
        train_rows = cleaned.where(~F.col("is_test"))
        vocab = FE.fit_vocabulary(train_rows)
        data = encode_for_models(spark, cleaned.drop("is_test"), seed, vocab=vocab)
        counts = cleaned.agg(F.count_if(~F.col("is_test")).alias("train"),
                             F.count_if(F.col("is_test")).alias("test")).first()
        with persisted(data):
            model, m = _fit_and_score_linear(data)
        n_test = int(counts["test"])
        row = (int(counts["train"]), n_test, n_test - int(m["n"]), m["r2"], m["mae"], m["rmse"])
    finally:
        cleaned.unpersist()
    return _metrics_frame(spark, [row], "n_train bigint, n_test bigint, n_test_skipped bigint, "
                                        "r2 double, mae double, rmse double")


# -- random forest -----------------------------------------------------------

def _fit_forest(train: DataFrame, width: int) -> SparseForestModel:
    return M.random_forest(LABEL, ROW_KEY).fit(train, width)


def forest_predictions(spark: SparkSession, root: str) -> DataFrame:
    """Forest (10 trees, depth 5, seed 1000) trained on train; predictions for every row.

    Test RMSE and the ten largest importances are written beside the predictions.
    """
    with persisted(_prepared(spark, root)) as data:
        model = _fit_forest(data.train, data.vocab.width)
        out = new_output_dir(spark, "random_forest")
        scored = write_table(model.transform(data.frame).select(*ROW_KEY, LABEL, "prediction", "is_test"), f"{out}/predictions")
        m = M.collect_metrics(scored.where(F.col("is_test")), LABEL)
        top = M.importance_table(spark, model.importances, data.catalog()).where(F.col("rank") <= 10)
        write_table(top, f"{out}/top_importances")
        write_table(_metrics_frame(spark, [(m["n"], m["rmse"])], "n_test bigint, rmse double"), f"{out}/metrics")
        return scored


def forest_tree_summary(spark: SparkSession, root: str) -> DataFrame:
    """Depth, node and leaf counts of each tree of the price forest."""
    with persisted(_prepared(spark, root)) as data:
        return M.tree_summary(spark, _fit_forest(data.train, data.vocab.width))


def forest_importances(spark: SparkSession, root: str) -> DataFrame:
    """Every slot ranked by its share of the forest's variance reduction, with names."""
    with persisted(_prepared(spark, root)) as data:
        model = _fit_forest(data.train, data.vocab.width)
        return M.importance_table(spark, model.importances, data.catalog())


def top_forest_importances(spark: SparkSession, root: str, k: int = 10) -> DataFrame:
    """The ``k`` most important slots of the price forest with their names."""
    ranked = forest_importances(spark, root)
    return (ranked.where(F.col("rank") <= k)
            .select("rank", "idx", "block", "category", "importance").orderBy("rank"))


def _subset_refit(frame: DataFrame, full: SparseForestModel, k: int = SUBSET_SIZE,
                  is_test: str = "is_test") -> dict:
    """Refit the forest on the ``k`` most important slots and score the test rows."""
    kept = full.top_slots(k)
    sliced = FE.sliced_arrays(frame, kept)
    subset = _fit_forest(sliced.where(~F.col(is_test)), len(kept))
    rmse_subset = M.collect_metrics(subset.transform(sliced.where(F.col(is_test))), LABEL)["rmse"]
    return {"kept": kept, "rmse_subset": rmse_subset}


def subset_selection_refit(spark: SparkSession, root: str, k: int = SUBSET_SIZE) -> DataFrame:
    """Refit the forest on its ``k`` most important slots and compare test RMSE."""
    with persisted(_prepared(spark, root)) as data:
        full = _fit_forest(data.train, data.vocab.width)
        full_m = M.collect_metrics(full.transform(data.test), LABEL)
        sub = _subset_refit(data.frame, full, k)
    return _metrics_frame(
        spark, [(len(sub["kept"]), sub["kept"], full_m["n"], full_m["rmse"], sub["rmse_subset"])],
        "n_slots int, kept_idx array<int>, n_test bigint, rmse_full double, rmse_subset double")


def actual_vs_predicted_bands(spark: SparkSession, root: str) -> DataFrame:
    """Forest error and bias by 50-euro band of the actual price, over all rows."""
    scored = forest_predictions(spark, root)
    err = F.col("prediction") - F.col(LABEL)
    return (scored.withColumn("band", F.floor(F.col(LABEL) / F.lit(BAND_WIDTH)).cast("bigint"))
            .groupBy("band")
            .agg(F.count(F.lit(1)).alias("n"), F.avg(LABEL).alias("mean_price"),
                 F.avg("prediction").alias("mean_prediction"), F.avg(err).alias("bias"),
                 F.sqrt(F.avg(err * err)).alias("rmse"))
            .select("band", (F.col("band") * F.lit(BAND_WIDTH)).alias("lo"), "n", "mean_price",
                    "mean_prediction", "bias", "rmse")
            .orderBy("band"))


def large_error_listings(spark: SparkSession, root: str) -> DataFrame:
    """Test rows whose forest estimate misses the price by more than 100 euros."""
    with persisted(_prepared(spark, root), "winery", "region", "regional_variety", "wine_year") as data:
        model = _fit_forest(data.train, data.vocab.width)
        scored = (model.transform(data.test)
                  .withColumn("abs_error", F.abs(F.col("prediction") - F.col(LABEL)))
                  .where(F.col("abs_error") > F.lit(LARGE_ERROR))
                  .select(*ROW_KEY, "winery", "region", "regional_variety", "wine_year", LABEL,
                          "prediction", "abs_error"))
        return write_table(scored, new_output_dir(spark, "large_errors"))


# -- scaled features and model comparisons ------------------------------------

def with_robust_features(data: ModelData, numeric_only: bool) -> DataFrame:
    """Divide slots by their interquartile range, not centred (0 where it is 0).

    With ``numeric_only`` the indicator slots keep their values.
    """
    numeric = [data.vocab.offsets[c] for c in data.vocab.spec.numeric]
    return FE.robust_scale(data.frame, data.vocab.width, numeric if numeric_only else None)


def _linear_row(setup: str, data: ModelData, frame: DataFrame) -> tuple:
    model = data.fit_linear(frame.where(~F.col("is_test")))
    m = M.collect_metrics(model.transform(frame.where(F.col("is_test"))), LABEL)
    return setup, "linear", m["r2"], m["mae"], m["rmse"]


def _forest_row(setup: str, frame: DataFrame, width: int, is_test: str = "is_test") -> tuple:
    model = _fit_forest(frame.where(~F.col(is_test)), width)
    m = M.collect_metrics(model.transform(frame.where(F.col(is_test))), LABEL)
    return setup, "forest", None, None, m["rmse"]


COMPARISON_SCHEMA = ("setup string, model string, n_train bigint, n_test bigint, "
                     "r2 double, mae double, rmse double")


def _with_counts(rows: list[tuple], counts: dict[str, tuple[int, int]]) -> list[tuple]:
    return [(s, m, *counts[s], r2, mae, rmse) for s, m, r2, mae, rmse in rows]


def _setup_rows(data: ModelData, setups: list[tuple[str, DataFrame]]) -> list[tuple]:
    """A linear and a forest fit for every ``(setup, frame)``; rescaled frames are cached meanwhile."""
    rows = []
    for setup, frame in setups:
        own = frame is not data.frame
        if own:
            frame = frame.persist(StorageLevel.MEMORY_AND_DISK)
        try:
            rows.append(_linear_row(setup, data, frame))
            rows.append(_forest_row(setup, frame, data.vocab.width))
        finally:
            if own:
                frame.unpersist()
    return rows


def scaling_model_comparison(spark: SparkSession, root: str) -> DataFrame:
    """Linear and forest models on unscaled, min-max and robust-scaled features, plus a top-20 refit.

    Rows are cleaned complete-first (incomplete rows go before the column
    drop), encoded on all cleaned rows and split once; scalers are fitted on
    all cleaned rows.
    """
    cleaned = clean_listings_complete_first(listings(spark, root))
    with persisted(encode_for_models(spark, cleaned)) as data:
        n_train, n_test = data.split_counts()
        full = _fit_forest(data.train, data.vocab.width)
        rmse = M.collect_metrics(full.transform(data.test), LABEL)["rmse"]
        rows = [_linear_row("unscaled", data, data.frame), ("unscaled", "forest", None, None, rmse)]
        rows += _setup_rows(data, [
            ("min_max", FE.min_max_scale(data.frame, data.vocab.width)),
            ("robust", with_robust_features(data, False)),
        ])
        sub = _subset_refit(data.frame, full)
        rows.append(("subset_20", "forest", None, None, sub["rmse_subset"]))
    counts = {s: (n_train, n_test) for s in ("unscaled", "min_max", "robust", "subset_20")}
    return _metrics_frame(spark, _with_counts(rows, counts), COMPARISON_SCHEMA)


def shared_split_comparison(spark: SparkSession, root: str) -> DataFrame:
    """Linear and forest on unscaled, min-max and numeric-only robust features, one shared split."""
    with persisted(_prepared(spark, root)) as data:
        n_train, n_test = data.split_counts()
        rows = _setup_rows(data, [
            ("unscaled", data.frame),
            ("min_max", FE.min_max_scale(data.frame, data.vocab.width)),
            ("robust_numeric", with_robust_features(data, True)),
        ])
    counts = {s: (n_train, n_test) for s in ("unscaled", "min_max", "robust_numeric")}
    return _metrics_frame(spark, _with_counts(rows, counts), COMPARISON_SCHEMA)


def price_study(spark: SparkSession, root: str) -> DataFrame:
    """Linear and forest on unscaled (split A) and min-max scaled (split B) features.

    Each row carries the mean rounded price over all rows, the yardstick for
    the RMSE values. The forests' importance rankings are written alongside.
    """
    with persisted(_prepared(spark, root, seed=SPLIT_SEED)) as data:
        scaled = (FE.min_max_scale(data.frame, data.vocab.width)
                  .withColumn("is_test", M.test_flag(ROW_KEY, SECOND_SPLIT_SEED))
                  .persist(StorageLevel.MEMORY_AND_DISK))
        try:
            a = data.frame.agg(F.count_if(~F.col("is_test")).alias("train"),
                               F.count_if(F.col("is_test")).alias("test"), F.avg(LABEL).alias("mean")).first()
            b = scaled.agg(F.count_if(~F.col("is_test")).alias("train"),
                           F.count_if(F.col("is_test")).alias("test")).first()
            out = new_output_dir(spark, "price_study")
            rows = [_linear_row("unscaled", data, data.frame) + ("a",),
                    _linear_row("min_max", data, scaled) + ("b",)]
            for setup, frame, split in (("unscaled", data.frame, "a"), ("min_max", scaled, "b")):
                model = _fit_forest(frame.where(~F.col("is_test")), data.vocab.width)
                m = M.collect_metrics(model.transform(frame.where(F.col("is_test"))), LABEL)
                write_table(M.importance_table(spark, model.importances, data.catalog()),
                            f"{out}/importances_{setup}")
                rows.append((setup, "forest", None, None, m["rmse"], split))
        finally:
            scaled.unpersist()
    counts = {"a": (int(a["train"]), int(a["test"])), "b": (int(b["train"]), int(b["test"]))}
    result = [(s, mdl, *counts[sp], r2, mae, rmse, float(a["mean"])) for s, mdl, r2, mae, rmse, sp in rows]
    return _metrics_frame(spark, result, COMPARISON_SCHEMA + ", mean_price double")


# -- pricing submitted wines ----------------------------------------------------

@dataclass
class PriceModel:
    """A fitted price model with the vocabulary and encoder it needs to score."""

    vocab: FE.Vocabulary
    model: LeastSquaresModel | SparseForestModel

    def unscorable_reason(self) -> F.Column:
        """The first column that keeps a request from being priced, or null."""
        spec = self.vocab.spec
        reason = F.lit(None).cast("string")
        checks = [(F.col(self.vocab.index_column(c)) >= F.lit(self.vocab.sizes[c]), c)
                  for c in spec.categorical]
        checks += [(~is_valid_number(F.col(c).cast("double")), c) for c in spec.numeric]
        for failed, name in reversed(checks):
            reason = F.when(failed, F.lit(name)).otherwise(reason)
        return reason

    def classify(self, requests: DataFrame) -> DataFrame:
        """Add ``failing_column``: null for a request the model can price."""
        indexed = self.vocab.numbered(requests, "keep")
        return (indexed.withColumn("failing_column", self.unscorable_reason())
                .drop(*[self.vocab.index_column(c) for c in self.vocab.spec.categorical]))

    def score(self, requests: DataFrame, key: str = "request_id") -> DataFrame:
        """``(key, prediction)`` in euros rounded to cents for the priceable requests."""
        ok = self.classify(requests).where(F.col("failing_column").isNull()).drop("failing_column")
        return self.model.transform(FE.encode_arrays(ok, self.vocab)).select(key, round_cents(F.col("prediction")).alias("prediction"))


def fit_price_model(spark: SparkSession, root: str) -> PriceModel:
    """Least squares on every cleaned, encoded listing row."""
    with persisted(_prepared(spark, root)) as data:
        return PriceModel(data.vocab, data.fit_linear(data.frame))


def fit_both_price_models(spark: SparkSession, root: str) -> dict[str, PriceModel]:
    """The linear model and the forest, each fitted on every cleaned, encoded listing row."""
    with persisted(_prepared(spark, root)) as data:
        return {"linear": PriceModel(data.vocab, data.fit_linear(data.frame)),
                "forest": PriceModel(data.vocab, _fit_forest(data.frame, data.vocab.width))}


def price_requests(spark: SparkSession, root: str) -> DataFrame:
    """Price the submitted wines with a linear model fitted on all cleaned listings.

    Requests with a category the model never saw, or without a rating or
    rating count, are listed with the first failing column; the model and a
    record of its training rows are written with the prices.
    """
    priced = fit_price_model(spark, root)
    requests = read_table(spark, root, "unpriced_wines")
    out = new_output_dir(spark, "unpriced_pricing")
    write_table(priced.model.coefficient_table(priced.vocab.catalog(spark)), f"{out}/coefficients")
    _write_json(spark, f"{out}/run", {
        "model": "linear_regression", "training_rows": "all cleaned wine_listings rows",
        "n_training_rows": priced.model.n_rows, "source": root, "width": priced.vocab.width})
    classified = priced.classify(requests)
    write_table(classified.where(F.col("failing_column").isNotNull()).select("request_id", "failing_column"),
                f"{out}/unscorable")
    return write_table(priced.score(requests), f"{out}/prices")
