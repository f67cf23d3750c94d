"""A lookup join with one key that holds most rows."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from vinoscope.operators import features as FE
from vinoscope.operators.joins import spread_lookup
from vinoscope.operators.least_squares import fit_least_squares


@pytest.fixture()
def shuffled_joins(spark):
    """Joins shuffle by key, as they do for tables too large to send to every task."""
    settings = {"spark.sql.autoBroadcastJoinThreshold": "-1", "spark.sql.adaptive.enabled": "false"}
    before = {name: spark.conf.get(name) for name in settings}
    for name, value in settings.items():
        spark.conf.set(name, value)
    yield
    for name, value in before.items():
        spark.conf.set(name, value)


def largest_share(joined, is_hot):
    """Largest part of the rows of the frequent key that one task of the join has."""
    counts = [r["count"] for r in joined.where(is_hot).groupBy(F.spark_partition_id().alias("task")).count().collect()]
    return max(counts) / sum(counts)


def test_a_hot_key_is_spread_and_every_row_keeps_its_match(spark, shuffled_joins):
    rows = spark.range(20_000).select("id", F.when(F.col("id") % 3 > 0, "hot").when(F.col("id") % 30 == 0, None)
                                      .otherwise(F.concat(F.lit("k"), F.col("id") % 600)).alias("name"))
    counts = rows.where("name IS NOT NULL").groupBy("name").agg(F.count(F.lit(1)).alias("n"))
    known = counts.where("name <> 'k3'").withColumn("value", F.length("name"))
    joined = spread_lookup(rows, known, "name", rows.where("name IS NOT NULL").count(), ["id"])
    assert joined.columns == ["id", "name", "value"] and joined.count() == 20_000
    assert joined.where(F.coalesce(F.when(F.col("name") != "k3", F.length("name")), F.lit(-1)) != F.coalesce("value", F.lit(-1))).isEmpty()
    assert largest_share(joined, F.col("name") == "hot") < 0.2
    assert largest_share(joined, F.col("name").isNull()) < 0.3
    assert spread_lookup(rows.limit(0), known.limit(0), "name", 0, ["id"]).count() == 0


def test_encoding_and_scoring_spread_a_hot_winery(spark, shuffled_joins, monkeypatch):
    monkeypatch.setattr(FE, "SMALL_CATEGORY", 5)
    spec = FE.FeatureSpec(("winery",), ("rating",), "price", ("id",))
    listed = spark.range(6_000).select("id", F.when(F.col("id") % 2 == 0, "big").otherwise(F.concat(F.lit("w"), F.col("id") % 50)).alias("winery"),
                                       (F.col("id") % 997 / 100).alias("rating"), (F.col("id") % 7 + F.col("id") % 2).cast("double").alias("price"))
    vocab = FE.fit_vocabulary(listed, spec)
    encoded = FE.encode_arrays(listed, vocab)
    assert encoded.count() == 6_000 and largest_share(encoded, F.col("winery") == "big") < 0.2
    model = fit_least_squares(encoded, "price", vocab.width, (0, vocab.sizes["winery"] - 1))
    scored = model.transform(encoded)
    assert scored.count() == 6_000 and largest_share(scored, F.col("winery") == "big") < 0.2
