"""Job-level properties on the small tables: snapshots, streams, models, ingest."""

from __future__ import annotations

import numpy as np
import pytest
from pyspark.sql import functions as F

from tests.compare import assert_same_rows, duck
from vinoscope.operators import snapshot as S
from vinoscope.plans import ingest as IP
from vinoscope.plans import listings as LP
from vinoscope.plans import pricing as PP
from vinoscope.schemas import LABEL, LISTING_COLUMNS, LISTING_SCHEMA
from vinoscope.streaming import jobs as SJ


@pytest.fixture(scope="module")
def small(data_root):
    return str(data_root / "sf0.001")


def _snapshot_rows(df):
    return sorted((r.listing_id, r.scraped_at) for r in df.select("listing_id", "scraped_at").collect())


def test_snapshot_merge_ignores_batch_boundaries(spark, small, scratch):
    raw = LP.listings(spark, small).select(*LISTING_COLUMNS)
    expected = _snapshot_rows(S.latest_rows(raw))
    store = S.SnapshotStore(spark, f"{scratch}/a", raw.schema, compact_after=3)
    # Two arbitrary batch boundaries, applied newest-loaded first.
    store.merge(raw.where(F.col("loaded_at") >= "2024-06-01"), "late")
    store.merge(raw.where(F.col("loaded_at") < "2024-06-01"), "early")
    assert _snapshot_rows(store.current()) == expected


def test_upsert_resumes_and_skips_committed_batches(spark, small, scratch):
    raw = LP.listings(spark, small).select(*LISTING_COLUMNS)
    files = [r[0] for r in raw.select("source_file").distinct().orderBy("source_file").collect()]
    first = raw.where(F.col("source_file").isin(files[:5]))
    S.upsert_by_batches(spark, first, "source_file", f"{scratch}/u")
    # A stop after five files: a new run over everything resumes from the log.
    resumed = S.SnapshotStore(spark, f"{scratch}/u", raw.schema)
    assert resumed.committed_batches == files[:5]
    done = S.upsert_by_batches(spark, raw, "source_file", f"{scratch}/u")
    assert _snapshot_rows(done) == _snapshot_rows(S.latest_rows(raw))
    again = S.SnapshotStore(spark, f"{scratch}/u", raw.schema)
    assert not again.merge(raw.where(F.col("source_file") == files[0]), files[0])
    assert len(again.committed_batches) == len(files)


def test_upsert_reads_its_input_once_whatever_the_number_of_batches(spark, scratch):
    rows = spark.range(400).selectExpr("id % 50 AS listing_id", "id AS scraped_at", "concat('week ', id % 80) AS source_file")
    spark.sparkContext.setJobGroup("upsert", "count the jobs of an upsert")
    try:
        merged = S.upsert_by_batches(spark, rows, "source_file", f"{scratch}/many").collect()
    finally:
        spark.sparkContext.setLocalProperty("spark.jobGroup.id", None)
    assert sorted((r.listing_id, r.scraped_at) for r in merged) == [(k, 350 + k) for k in range(50)]
    assert len(S.SnapshotStore(spark, f"{scratch}/many", rows.schema).committed_batches) == 80
    assert len(spark.sparkContext.statusTracker().getJobIdsForGroup("upsert")) < 40


def test_latest_snapshot_matches_sql_on_odd_rows(spark, data_root):
    root = data_root / "odd"
    assert_same_rows(LP.listing_snapshot_upsert(spark, str(root)), duck(root, LP.LATEST_LISTING_SNAPSHOT_SQL))


def test_streaming_cleaning_resumes_without_repeats(spark, small, scratch):
    raw = LP.listings(spark, small)
    src = f"{scratch}/incoming"
    raw.where(F.col("loaded_at") < "2024-01-01").write.parquet(f"{src}/part1")
    out = f"{scratch}/out"

    def run():
        stream = SJ.table_stream(spark, f"{src}/*", LISTING_SCHEMA, max_files_per_trigger=1)
        writer = SJ.listing_cleaning_stream(stream).writeStream.format("parquet").option("path", f"{out}/cleaned")
        SJ.run_until_caught_up(writer, f"{out}/_checkpoint")
        return spark.read.parquet(f"{out}/cleaned")

    first = run().count()
    raw.where(F.col("loaded_at") >= "2024-01-01").write.parquet(f"{src}/part2")
    result = run()
    expected = LP.cleaned_listings_frame(spark, small)
    assert first < result.count() == expected.count()
    assert sorted(map(tuple, result.select("listing_id", "scraped_at").collect())) == \
        sorted(map(tuple, expected.select("listing_id", "scraped_at").collect()))


def test_streaming_reports_match_batch(spark, small):
    audit = SJ.stream_cleaning_audit(spark, small)
    assert audit.agg(F.sum("rows_kept")).first()[0] == LP.cleaned_listings_frame(spark, small).count()
    totals = audit.select((F.col("rows_fail_count_cap") + F.col("rows_fail_price_cap") + F.col("rows_incomplete")
                           + F.col("rows_kept") - F.col("rows_loaded")).alias("d")).collect()
    assert all(r.d == 0 for r in totals)
    hist = SJ.stream_price_histogram(spark, small)
    assert hist.count() == 100
    assert hist.agg(F.sum("n")).first()[0] == LP.cleaned_listings_frame(spark, small).count()
    snap = SJ.stream_latest_snapshot(spark, small)
    assert _snapshot_rows(snap) == _snapshot_rows(S.latest_rows(LP.listings(spark, small).select(*LISTING_COLUMNS)))


def test_stream_and_batch_ingest_agree(spark, small):
    batch = IP.ingest_listing_csv(spark, small)
    stream = SJ.stream_csv_ingest(spark, small)
    assert sorted(map(tuple, batch.collect())) == sorted(map(tuple, stream.collect()))
    lines = spark.read.parquet(f"{small}/listing_csv_lines.parquet")
    rejected = IP.rejected_csv_lines(spark, small).count()
    content = lines.where(F.regexp_replace(F.regexp_replace("line", "\\A\\ufeff", ""), "\\r\\z", "") != "").count()
    headers = lines.where(F.col("line").contains("FullName,Winery,Year")).count()
    assert batch.count() + rejected == content - headers


def test_ingest_can_be_rerun_into_the_same_folder(spark, small, scratch):
    out = f"{scratch}/ingest"
    spark.range(3).write.parquet(f"{out}/listings/000000000000-stopped")  # left behind by a run that stopped half way
    first = IP.ingest_listing_csv(spark, small, out).count()
    again = IP.ingest_listing_csv(spark, small, out)
    lines = again.select("file_name", "line_no").distinct().count()
    assert first == again.count() == lines == IP.ingest_listing_csv(spark, small).count()


def test_forest_laws(spark, small):
    summary = PP.forest_tree_summary(spark, small).collect()
    assert len(summary) == 10
    assert all(r.depth <= 5 and r.n_nodes == 2 * r.n_leaves - 1 for r in summary)
    imp = PP.forest_importances(spark, small)
    total, low = imp.agg(F.sum("importance"), F.min("importance")).first()
    assert total == pytest.approx(1.0) and low >= 0
    assert imp.where(F.col("rank") == 1).first().block == "wine_rating"
    scored = PP.forest_predictions(spark, small)
    lo, hi = scored.where(~F.col("is_test")).agg(F.min("wine_price"), F.max("wine_price")).first()
    plo, phi = scored.agg(F.min("prediction"), F.max("prediction")).first()
    assert lo <= plo and phi <= hi


def test_linear_coefficients_are_the_least_squares_solution(spark, data_root):
    root = str(data_root / "sf0.01")
    coefs = [r.coefficient for r in PP.linear_coefficients(spark, root).orderBy("idx").collect()]
    data = PP._prepared(spark, root)
    assert len(coefs) == data.vocab.width + 1
    rows = data.train.select("feature_indices", "feature_values", LABEL).collect()
    design = np.zeros((len(rows), len(coefs)))
    design[:, 0] = 1
    for k, r in enumerate(rows):
        design[k, [i + 1 for i in r.feature_indices]] = r.feature_values
    price = np.array([float(r[LABEL]) for r in rows])
    left = price - design @ np.array(coefs)
    assert np.abs(design.T @ left).max() < 1e-6 * np.abs(design).max() * len(rows)  # residuals sum to zero in every slot
    scale = np.abs(design).max(axis=0)
    scale[scale == 0] = 1
    exact = np.linalg.lstsq(design / scale, price, rcond=None)[0]
    assert np.abs(design / scale @ exact - design @ np.array(coefs)).max() < 1e-5


def test_price_caps_and_train_only_encoding(spark, small):
    high, low = PP.price_cap_comparison(spark, small).orderBy(F.desc("price_cap")).collect()
    assert high.n_rows >= low.n_rows and high.n_train + high.n_test == high.n_rows and high.rmse > low.rmse
    row = PP.train_only_encoding(spark, small).first()
    assert (row.n_train, row.n_test) == (high.n_train, high.n_test) and 0 < row.n_test_skipped < row.n_test


def test_price_caps_share_one_pass_and_equal_models_fitted_alone(spark, small, monkeypatch):
    expected = {cap: PP.linear_price_quality(spark, small, cap).first() for cap in (1000, 200)}
    passes, encode = [], PP.encode_for_models
    monkeypatch.setattr(PP, "encode_for_models", lambda *args, **named: passes.append(1) or encode(*args, **named))
    rows = PP.price_cap_comparison(spark, small).collect()
    assert len(passes) == 1 and [r.price_cap for r in rows] == [1000, 200]
    for row in rows:
        own = expected[row.price_cap]
        assert (row.n_train, row.n_test) == (own.n_train, own.n_test)
        assert (row.r2, row.mae, row.rmse) == pytest.approx((own.r2, own.mae, own.rmse), rel=1e-6)


def test_request_pricing_is_the_scorable_set(spark, small):
    model = PP.fit_price_model(spark, small)
    requests = spark.read.parquet(f"{small}/unpriced_wines.parquet")
    classified = model.classify(requests)
    scorable = {r.request_id for r in classified.where(F.col("failing_column").isNull()).collect()}
    priced = SJ.stream_request_pricing(spark, small, model=model)
    assert {r.request_id for r in priced.collect()} == scorable
    batch = {r.request_id: r.prediction for r in model.score(requests).collect()}
    assert {r.request_id: r.prediction for r in priced.collect()} == batch


def test_winery_effects_are_the_winery_coefficients(spark, small):
    effects = PP.winery_price_effects(spark, small)
    coefs = PP.linear_coefficients(spark, small).where(F.col("block") == "winery")
    assert effects.count() == coefs.count()
    got = {r.idx: r.price_effect for r in effects.collect()}
    want = {r.idx: r.coefficient for r in coefs.collect()}
    assert got.keys() == want.keys()
    assert all(abs(got[k] - want[k]) < 1e-6 * max(1.0, abs(want[k])) for k in got)


def test_batch_outputs_are_written_once_and_read_only_when_committed(spark, scratch):
    from vinoscope.operators.commits import BatchOutputs

    outputs = BatchOutputs(spark, f"{scratch}/o")
    rows = spark.range(3)
    assert outputs.write(0, {"a": rows})
    assert not outputs.write(0, {"a": rows.union(rows)})
    # An attempt that stopped before its marker was published is never read.
    rows.write.parquet(f"{scratch}/o/a/000000000001-unfinished")
    assert len(outputs.paths("a")) == 1
    assert spark.read.parquet(*outputs.paths("a")).count() == 3
    assert outputs.write(1, {"a": rows})
    assert spark.read.parquet(*outputs.paths("a")).count() == 6
    assert outputs.latest("a").endswith(outputs.paths("a")[-1].rsplit("/", 1)[1])


def test_rerunning_streams_on_the_same_folder_repeats_nothing(spark, small, scratch):
    first = SJ.stream_csv_ingest(spark, small, out=f"{scratch}/ingest")
    n = first.count()
    again = SJ.stream_csv_ingest(spark, small, out=f"{scratch}/ingest")
    assert again.count() == n and again.distinct().count() == n
    audit = SJ.stream_cleaning_audit(spark, small, out=f"{scratch}/audit")
    totals = audit.agg(F.sum("rows_loaded")).first()[0]
    rerun = SJ.stream_cleaning_audit(spark, small, out=f"{scratch}/audit")
    assert rerun.agg(F.sum("rows_loaded")).first()[0] == totals == LP.listings(spark, small).count()


def test_rescrape_changes_match_a_per_listing_shift(spark, data_root):
    import pandas as pd

    root = str(data_root / "odd")
    got = LP.rescrape_price_changes(spark, root).toPandas()
    raw = spark.read.parquet(f"{root}/wine_listings.parquet").select(
        "listing_id", "scraped_at", "wine_price").dropDuplicates(["listing_id", "scraped_at"]).toPandas()
    raw = raw.sort_values(["listing_id", "scraped_at"])
    raw["prev_price"] = raw.groupby("listing_id")["wine_price"].shift(1)
    raw["prev_scraped_at"] = raw.groupby("listing_id")["scraped_at"].shift(1)
    want = raw.dropna(subset=["prev_scraped_at"])
    assert len(got) == len(want)
    merged = got.merge(want, on=["listing_id", "scraped_at"], suffixes=("", "_want"))
    assert len(merged) == len(want)
    assert (merged["prev_scraped_at"] == merged["prev_scraped_at_want"]).all()
    both = merged.dropna(subset=["prev_price", "prev_price_want"])
    assert (both["prev_price"] == both["prev_price_want"]).all()
    assert merged["prev_price"].isna().sum() == merged["prev_price_want"].isna().sum()
    assert pd.Series(merged["price_change"].dropna()).notna().all()
