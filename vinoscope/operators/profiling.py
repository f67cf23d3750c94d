"""Profiling operators: shapes, ranges, quantiles, histograms, box plots and
data-quality reports, all as distributed aggregations.

Exact quantiles start from sketch quantiles that bracket the ranks each
quantile needs. Brackets are narrowed until few values lie inside, and only
these are ranked, so no task gathers more than a fixed number of values. The ``approx_*`` operators use the mergeable sketches alone.
"""

from __future__ import annotations

import math
from collections.abc import Sequence
from dataclasses import dataclass, replace
from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from vinoscope.functions.columns import is_valid_number, rows_from_structs
from vinoscope.functions.text import normal_form

QUARTILES = (0.25, 0.5, 0.75)
# Rank accuracy of the sketch-based quantiles: relative error 1 / 10000.
APPROX_ACCURACY = 10000
MOST_RANKED = 100_000  # values that one task puts in order to find a quantile


def _long_numeric(df: DataFrame, columns: Sequence[str], ids: Sequence[str] = ()) -> DataFrame:
    """Unpivot numeric ``columns`` to ``(*ids, column_name, value double)``."""
    cast = df.select(*ids, *[F.col(c).cast("double").alias(c) for c in columns])
    return cast.unpivot(list(ids), list(columns), "column_name", "value")


def _column_order(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """A small table ``(position, column_name)`` listing the report rows."""
    spark = df.sparkSession
    return spark.createDataFrame(
        [(i + 1, c) for i, c in enumerate(columns)], "position int, column_name string")


def _probes(probabilities: Sequence[float], accuracy: int) -> tuple[list[float], float]:
    margin = 3.0 / accuracy
    probes = sorted({min(max(q, 0.0), 1.0) for p in probabilities for q in (p - margin, p + margin)})
    return probes, margin


def sketch_aggregates(value: Column, probabilities: Sequence[float],
                      accuracy: int = APPROX_ACCURACY) -> list[Column]:
    """Aggregates that bracket each quantile's ranks: ``_n``, ``_lo``, ``_hi``, ``_q``.

    They can ride along with other per-column aggregates in the same pass.
    """
    probes, _ = _probes(probabilities, accuracy)
    return [F.count(value).alias("_n"), F.min(value).alias("_lo"), F.max(value).alias("_hi"),
            F.percentile_approx(value, probes, accuracy).alias("_q")]


@dataclass(frozen=True)
class RankBracket:
    """Ends between which the value at ``rank`` (from 0) of a column's sorted values is supposed, and where it is for certain."""

    column: str
    rank: int
    lo: float
    hi: float
    least: float
    most: float


def exact_quantiles(long: DataFrame, probabilities: Sequence[float],
                    accuracy: int = APPROX_ACCURACY, sketches: Sequence | None = None) -> DataFrame:
    """Exact quantiles of ``(column_name, value)`` rows, interpolated at ``p * (n - 1)``.

    One aggregation gives each column's count and sketch quantiles just below
    and above every ``p`` (:func:`sketch_aggregates`), which bracket the ranks
    that ``p`` needs; ``sketches`` passes in rows of a pass that already computed
    them. :func:`values_at_ranks` finds the values at these ranks. Null and NaN
    values must be filtered out beforehand.
    """
    spark = long.sparkSession
    probes, margin = _probes(probabilities, accuracy)
    if sketches is None:
        sketches = (long.groupBy("column_name")
                    .agg(*sketch_aggregates(F.col("value"), probabilities, accuracy)).collect())
    wanted, brackets = [], {}
    for r in sketches:
        name, n = r["column_name"], int(r["_n"])
        if n == 0:
            continue
        sketch = dict(zip(probes, r["_q"]))
        for p in probabilities:
            position = p * (n - 1)
            ranks = int(math.floor(position)), min(int(math.floor(position)) + 1, n - 1)
            wanted.append((name, float(p), *ranks, position - ranks[0]))
            lo = r["_lo"] if p - margin <= 0 else sketch[min(max(p - margin, 0.0), 1.0)]
            hi = r["_hi"] if p + margin >= 1 else sketch[min(max(p + margin, 0.0), 1.0)]
            for rank in ranks:
                brackets.setdefault((name, rank), RankBracket(name, rank, float(lo), float(hi), float(r["_lo"]), float(r["_hi"])))
    found = values_at_ranks(long, list(brackets.values()), accuracy)
    return spark.createDataFrame(
        [(name, p, found[name, r0] + part * (found[name, r1] - found[name, r0])) for name, p, r0, r1, part in wanted],
        "column_name string, p double, value double")


def values_at_ranks(long: DataFrame, brackets: list[RankBracket], accuracy: int) -> dict[tuple[str, int], float]:
    """The value at every bracket's rank: ``{(column, rank): value}``.

    Counting the values below, at and between a bracket's ends shows whether an
    end is the value sought. If not, and more than ``MOST_RANKED`` values lie
    between them, a sketch of these narrows the bracket and they are counted
    again; what is left is ranked. A bracket that misses its rank gives way to the
    values on the side where the rank is, so the result is always exact.
    """
    found: dict[tuple[str, int], float] = {}
    ranked: list[tuple[RankBracket, int]] = []  # with the number of values up to the lower end
    while brackets:
        missed, large = [], []
        for bracket, (below, at_lo, between, at_hi) in zip(brackets, _bracket_counts(long, brackets)):
            upto, key = below + at_lo, (bracket.column, bracket.rank)
            if bracket.rank < below:
                missed.append(replace(bracket, lo=bracket.least, hi=bracket.lo, most=bracket.lo))
            elif bracket.rank >= upto + between + at_hi:
                missed.append(replace(bracket, lo=bracket.hi, hi=bracket.most, least=bracket.hi))
            elif bracket.rank < upto:
                found[key] = bracket.lo
            elif bracket.rank >= upto + between:
                found[key] = bracket.hi
            elif between <= MOST_RANKED:
                ranked.append((bracket, upto))
            else:
                large.append((replace(bracket, least=bracket.lo, most=bracket.hi), (bracket.rank - upto) / between))
        brackets = missed + _narrowed(long, large, accuracy)
    return found | _ranked_values(long, ranked)


def _between(bracket: RankBracket) -> Column:
    return (F.col("column_name") == bracket.column) & (F.col("value") > bracket.lo) & (F.col("value") < bracket.hi)


def _bracket_counts(long: DataFrame, brackets: list[RankBracket]) -> list[tuple[int, int, int, int]]:
    """Values of each bracket's column below it, at its lower end, between its ends and at a distinct upper end."""
    columns: dict[str, list[int]] = {}
    for k, bracket in enumerate(brackets):
        columns.setdefault(bracket.column, []).append(k)
    most = max(map(len, columns.values()))
    ends = [(name, *[v for k in (own + own[:1] * most)[:most] for v in (brackets[k].lo, brackets[k].hi)]) for name, own in columns.items()]
    schema = "column_name string, " + ", ".join(f"lo{j} double, hi{j} double" for j in range(most))
    value, counts = F.col("value"), []
    for j in range(most):
        lo, hi = F.col(f"lo{j}"), F.col(f"hi{j}")
        counts.append(F.array(F.count_if(value < lo), F.count_if(value == lo), F.count_if((value > lo) & (value < hi)),
                              F.count_if((value == hi) & (hi > lo))).alias(f"c{j}"))
    rows = (long.join(F.broadcast(long.sparkSession.createDataFrame(ends, schema)), "column_name")  # one row for each column
            .groupBy("column_name").agg(*counts).collect())
    out = [(0, 0, 0, 0)] * len(brackets)
    for row in rows:
        for j, k in enumerate(columns[row["column_name"]]):
            out[k] = tuple(row[f"c{j}"])
    return out


def _narrowed(long: DataFrame, brackets: list[tuple[RankBracket, float]], accuracy: int) -> list[RankBracket]:
    """Brackets drawn closer, by a sketch of the values between their ends, around the given share of these."""
    if not brackets:
        return []
    margin = 3.0 / accuracy
    sketches = [F.percentile_approx(F.when(_between(b), F.col("value")), [max(part - margin, 0.0), min(part + margin, 1.0)], accuracy)
                for b, part in brackets]
    row = long.where(reduce(or_, (_between(b) for b, _ in brackets))).agg(*sketches).first()
    return [replace(b, lo=lo, hi=hi) for (b, _), (lo, hi) in zip(brackets, row)]


def _ranked_values(long: DataFrame, brackets: list[tuple[RankBracket, int]]) -> dict[tuple[str, int], float]:
    """Values at the ranks of brackets with few values between their ends."""
    if not brackets:
        return {}
    inside = F.array(*[F.when(_between(b), F.lit(k)) for k, (b, _) in enumerate(brackets)])
    counts = (long.where(reduce(or_, (_between(b) for b, _ in brackets)))
              .select("value", F.explode(inside).alias("k")).where(F.col("k").isNotNull())
              .groupBy("k", "value").agg(F.count(F.lit(1)).alias("n")))
    wanted = F.array(*[F.lit(b.rank - upto) for b, upto in brackets])[F.col("k")]
    upto = F.sum("n").over(Window.partitionBy("k").orderBy("value"))  # MOST_RANKED values at most
    rows = (counts.withColumn("upto", upto).where((F.col("upto") > wanted) & (F.col("upto") - F.col("n") <= wanted)).collect())
    return {(brackets[r["k"]][0].column, brackets[r["k"]][0].rank): r["value"] for r in rows}


def quartile_columns(long: DataFrame, sketches: Sequence | None = None) -> DataFrame:
    """``(column_name, q1, median, q3)`` from :func:`exact_quantiles`."""
    q = exact_quantiles(long, QUARTILES, sketches=sketches)
    return (q.groupBy("column_name")
            .agg(*[F.max(F.when(F.col("p") == F.lit(p), F.col("value"))).alias(name)
                   for p, name in zip(QUARTILES, ("q1", "median", "q3"))]))


def table_shape(df: DataFrame) -> DataFrame:
    """One row per column: position, name, simple type, row count and column count."""
    fields = df.schema.fields
    totals = df.agg(F.count(F.lit(1)).alias("n_rows"))
    structs = [
        F.struct(
            F.lit(i + 1).alias("position"),
            F.lit(f.name).alias("column_name"),
            F.lit(f.dataType.simpleString()).alias("data_type"),
            F.col("n_rows"),
            F.lit(len(fields)).alias("n_columns"),
        )
        for i, f in enumerate(fields)
    ]
    return rows_from_structs(totals, structs)


def numeric_profile(df: DataFrame, columns: Sequence[str], quartiles: bool = True) -> DataFrame:
    """Counts, missing values, extremes, mean and exact quartiles per numeric column.

    Statistics cover non-null, non-NaN values as doubles; quartiles are
    interpolated linearly at position ``p * (n - 1)`` of the sorted values.
    Counts, extremes, means and the quartile sketches share one partial
    aggregation; the quartiles then take one more pass.
    """
    spark = df.sparkSession
    long = _long_numeric(df, columns)
    value = F.col("value")
    valid = is_valid_number(value)
    aggs = [F.count_if(valid).alias("n_values"), F.count_if(value.isNull()).alias("n_null"),
            F.count_if(F.isnan(value)).alias("n_nan"), F.min(F.when(valid, value)).alias("min_value"),
            F.max(F.when(valid, value)).alias("max_value"), F.avg(F.when(valid, value)).alias("mean")]
    if quartiles:
        aggs += sketch_aggregates(F.when(valid, value), QUARTILES)
    # One row per profiled column.
    stats = long.groupBy("column_name").agg(*aggs).collect()
    quart: dict[str, dict[float, float]] = {}
    if quartiles:
        for r in exact_quantiles(long.where(valid), QUARTILES, sketches=stats).collect():
            quart.setdefault(r["column_name"], {})[r["p"]] = r["value"]
    by_name = {r["column_name"]: r for r in stats}
    out = []
    for c in columns:
        r = by_name.get(c)
        base = (c, int(r["n_values"]) if r else 0, int(r["n_null"]) if r else 0, int(r["n_nan"]) if r else 0,
                r["min_value"] if r else None, r["max_value"] if r else None)
        if quartiles:
            q = quart.get(c, {})
            base += (r["mean"] if r else None, q.get(0.25), q.get(0.5), q.get(0.75))
        out.append(base)
    schema = ("column_name string, n_values bigint, n_null bigint, n_nan bigint, "
              "min_value double, max_value double")
    if quartiles:
        schema += ", mean double, q1 double, median double, q3 double"
    return spark.createDataFrame(out, schema)


def column_range(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Minimum and maximum of each numeric column, with value, null and NaN counts."""
    return numeric_profile(df, columns, quartiles=False)


def _fences(stats: DataFrame) -> DataFrame:
    iqr = F.col("q3") - F.col("q1")
    return (stats.withColumn("iqr", iqr)
            .withColumn("lower_fence", F.col("q1") - F.lit(1.5) * iqr)
            .withColumn("upper_fence", F.col("q3") + F.lit(1.5) * iqr))


def box_stats(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Box-plot numbers with exact interpolated quartiles (Tukey fences at 1.5 IQR).

    Whiskers are the most extreme values inside the fences; outliers are the
    values outside them. A column without values has ``n`` 0 and null numbers.
    The fences (one row per column) are broadcast.
    """
    spark = df.sparkSession
    long = _long_numeric(df, columns).where(is_valid_number(F.col("value")))
    sketches = long.groupBy("column_name").agg(*sketch_aggregates(F.col("value"), QUARTILES)).collect()
    quart = quartile_columns(long, sketches=sketches).collect()
    rows = []
    for r in quart:
        n = next(int(x["_n"]) for x in sketches if x["column_name"] == r["column_name"])
        iqr = r["q3"] - r["q1"]
        rows.append((r["column_name"], n, r["q1"], r["median"], r["q3"], iqr,
                     r["q1"] - 1.5 * iqr, r["q3"] + 1.5 * iqr))
    stats = spark.createDataFrame(rows, "column_name string, n bigint, q1 double, median double, q3 double, "
                                        "iqr double, lower_fence double, upper_fence double")
    fences = F.broadcast(stats.select("column_name", "lower_fence", "upper_fence"))
    value = F.col("value")
    tails = (long.join(fences, "column_name")
             .groupBy("column_name")
             .agg(F.min(F.when(value >= F.col("lower_fence"), value)).alias("lower_whisker"),
                  F.max(F.when(value <= F.col("upper_fence"), value)).alias("upper_whisker"),
                  F.count_if((value < F.col("lower_fence")) | (value > F.col("upper_fence"))).alias("n_outliers")))
    return (_column_order(df, columns).join(stats, "column_name", "left").join(tails, "column_name", "left")
            .orderBy("position").na.fill(0, ["n", "n_outliers"])
            .select("column_name", "n", "q1", "median", "q3", "iqr", "lower_fence", "upper_fence",
                    "lower_whisker", "upper_whisker", "n_outliers"))


def approx_box_stats(df: DataFrame, columns: Sequence[str],
                     accuracy: int = APPROX_ACCURACY) -> DataFrame:
    """Box-plot numbers from sketch quartiles (rank error 1/accuracy); exact counts."""
    long = _long_numeric(df, columns).where(is_valid_number(F.col("value")))
    stats = _fences(
        long.groupBy("column_name").agg(
            F.count(F.lit(1)).alias("n"),
            F.percentile_approx("value", list(QUARTILES), accuracy).alias("q"))
        .select("column_name", "n", F.col("q")[0].alias("q1"), F.col("q")[1].alias("median"),
                F.col("q")[2].alias("q3")))
    fences = F.broadcast(stats.select("column_name", "lower_fence", "upper_fence"))
    outliers = (long.join(fences, "column_name")
                .groupBy("column_name")
                .agg(F.count_if((F.col("value") < F.col("lower_fence"))
                                | (F.col("value") > F.col("upper_fence"))).alias("n_outliers")))
    return (_column_order(df, columns).join(stats, "column_name", "left").join(outliers, "column_name", "left")
            .orderBy("position").na.fill(0, ["n", "n_outliers"])
            .select("column_name", "n", "q1", "median", "q3", "iqr", "lower_fence", "upper_fence",
                    "n_outliers"))


def box_outlier_rows(df: DataFrame, columns: Sequence[str], fences: DataFrame,
                     ids: Sequence[str]) -> DataFrame:
    """Rows whose value lies outside the fences, one row per (row, column).

    ``fences`` holds ``column_name, lower_fence, upper_fence``, one row per
    column, and is broadcast.
    """
    long = _long_numeric(df, columns, ids).where(is_valid_number(F.col("value")))
    small = F.broadcast(fences.select("column_name", "lower_fence", "upper_fence"))
    side = (F.when(F.col("value") < F.col("lower_fence"), F.lit("low"))
            .when(F.col("value") > F.col("upper_fence"), F.lit("high")))
    return (long.join(small, "column_name")
            .withColumn("side", side)
            .where(F.col("side").isNotNull())
            .select(*ids, "column_name", "value", "side"))


def approx_quantiles(df: DataFrame, column: str, probabilities: Sequence[float],
                     accuracy: int = APPROX_ACCURACY) -> DataFrame:
    """``(p, value)`` from one sketch pass; each value is an actual column value."""
    valid = df.where(is_valid_number(F.col(column)))
    q = valid.agg(F.percentile_approx(F.col(column).cast("double"), list(probabilities),
                                      accuracy).alias("q"))
    structs = [F.struct(F.lit(float(p)).alias("p"), F.col("q")[i].alias("value"))
               for i, p in enumerate(probabilities)]
    return rows_from_structs(q, structs)


def equal_width_histogram(df: DataFrame, column: str, bins: int) -> DataFrame:
    """``bins`` equal-width bins between the column's minimum and maximum.

    A value x falls in ``least(floor(k (x - lo) / (hi - lo)) + 1, k)``, so the
    last bin is closed; if hi = lo every value is in bin 1. Empty bins are
    listed. The two extremes come from a first aggregation and enter the
    counting pass as literals.
    """
    valid = df.where(is_valid_number(F.col(column)))
    lo, hi = valid.agg(F.min(column), F.max(column)).first()
    spark = df.sparkSession
    all_bins = spark.range(1, bins + 1).select(F.col("id").cast("int").alias("bin"))
    if lo is None:
        return all_bins.select("bin", F.lit(None).cast("double").alias("lo_edge"),
                               F.lit(None).cast("double").alias("hi_edge"),
                               F.lit(0).cast("bigint").alias("n"))
    lo, hi = float(lo), float(hi)
    x = F.col(column).cast("double")
    if hi > lo:
        bucket = F.least(F.floor(F.lit(float(bins)) * (x - F.lit(lo)) / F.lit(hi - lo)) + 1,
                         F.lit(bins))
    else:
        bucket = F.lit(1)
    counts = valid.groupBy(bucket.cast("int").alias("bin")).agg(F.count(F.lit(1)).alias("n"))
    width = F.lit(hi - lo) / F.lit(float(bins))
    return (all_bins.join(counts, "bin", "left")
            .select("bin",
                    (F.lit(lo) + (F.col("bin") - 1) * width).alias("lo_edge"),
                    (F.lit(lo) + F.col("bin") * width).alias("hi_edge"),
                    F.coalesce("n", F.lit(0).cast("bigint")).alias("n"))
            .orderBy("bin"))


def category_profile(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Distinct count, nulls and most frequent value of each category column.

    Counting by ``(column, value)`` is combined map-side, so a value holding a
    third of the rows costs no more than any other. Ties for the top value go
    to the smallest text in code-point order.
    """
    long = df.select(*columns).unpivot([], list(columns), "column_name", "value")
    counts = long.groupBy("column_name", "value").agg(F.count(F.lit(1)).alias("n"))
    present = F.col("value").isNotNull()
    stats = counts.groupBy("column_name").agg(
        F.count("value").alias("n_distinct"),
        F.coalesce(F.sum(F.when(~present, F.col("n"))), F.lit(0)).alias("n_null"),
        F.sum("n").alias("n_rows"),
        # Most rows first, then smallest text; null orderings are skipped.
        F.min_by("value", F.when(present, F.struct(-F.col("n"), F.col("value")))).alias("top_value"),
        F.max(F.when(present, F.col("n"))).alias("top_count"),
    )
    return (_column_order(df, columns).join(stats, "column_name")
            .orderBy("position")
            .select("column_name", "n_distinct", "n_null", "top_value", "top_count",
                    F.try_divide(F.col("top_count"), F.col("n_rows")).alias("top_share")))


def approx_cardinality(df: DataFrame, columns: Sequence[str], rsd: float = 0.01) -> DataFrame:
    """HyperLogLog++ distinct-count estimates (relative sd ``rsd``) and exact null counts."""
    aggs = []
    for c in columns:
        aggs += [F.approx_count_distinct(c, rsd).alias(f"d_{c}"),
                 F.count_if(F.col(c).isNull()).alias(f"z_{c}")]
    totals = df.agg(*aggs)
    structs = [F.struct(F.lit(c).alias("column_name"),
                        F.col(f"d_{c}").cast("double").alias("n_distinct_estimate"),
                        F.col(f"z_{c}").alias("n_null"))
               for c in columns]
    return rows_from_structs(totals, structs)


def cap_violations(df: DataFrame, count_cap: float, price_cap: float) -> DataFrame:
    """Listings beyond the thresholds, for all rows and for the capped rows.

    Spark orders NaN above every number, so a NaN rating counts as above 4.7
    and a NaN price as at least the cap; null counts nowhere.
    """
    capped = (F.col("wine_rating_count") < F.lit(count_cap)) & (F.col("wine_price") < F.lit(price_cap))
    rules = {
        "n_count_at_least_8000": F.col("wine_rating_count") >= F.lit(count_cap),
        "n_price_at_least_1000": F.col("wine_price") >= F.lit(price_cap),
        "n_rating_below_3_6": F.col("wine_rating") < F.lit(3.6),
        "n_rating_above_4_7": F.col("wine_rating") > F.lit(4.7),
    }
    aggs = [F.count(F.lit(1)).alias("raw_n_rows"), F.count_if(capped).alias("capped_n_rows")]
    for name, rule in rules.items():
        aggs += [F.count_if(rule).alias(f"raw_{name}"), F.count_if(capped & rule).alias(f"capped_{name}")]
    totals = df.agg(*aggs)
    structs = [F.struct(F.lit(stage).alias("stage"), F.col(f"{stage}_n_rows").alias("n_rows"),
                        *[F.col(f"{stage}_{name}").alias(name) for name in rules])
               for stage in ("raw", "capped")]
    return rows_from_structs(totals, structs)


def redundancy_checks(df: DataFrame) -> DataFrame:
    """Does vintage_price copy wine_price, and full_name join winery and wine_name?

    Numbers compare as Spark does, with NaN equal to NaN; text compares exactly.
    """
    checks = {
        "vintage_price_equals_wine_price": (F.col("vintage_price"), F.col("wine_price")),
        "full_name_equals_winery_name": (
            F.col("full_name"), F.concat(F.col("winery"), F.lit(" "), F.col("wine_name"))),
    }
    aggs = []
    for i, (a, b) in enumerate(checks.values()):
        both = a.isNotNull() & b.isNotNull()
        aggs += [F.count_if(both & (a == b)).alias(f"m{i}"),
                 F.count_if(both & (a != b)).alias(f"x{i}"),
                 F.count_if(~both).alias(f"z{i}")]
    totals = df.agg(*aggs)
    structs = [F.struct(F.lit(name).alias("check_name"), F.col(f"m{i}").alias("n_match"),
                        F.col(f"x{i}").alias("n_mismatch"), F.col(f"z{i}").alias("n_null"))
               for i, name in enumerate(checks)]
    return rows_from_structs(totals, structs)


def non_numeric_years(df: DataFrame, column: str = "wine_year") -> DataFrame:
    """Values (null included) that are not exactly four ASCII digits, with their share."""
    total = max(df.count(), 1)
    odd = F.col(column).isNull() | ~F.col(column).rlike("\\A[0-9]{4}\\z")
    return (df.where(odd).groupBy(column).agg(F.count(F.lit(1)).alias("n_rows"))
            .select(column, "n_rows", (F.col("n_rows") / F.lit(float(total))).alias("share")))


def counted_spellings(df: DataFrame, column: str) -> DataFrame:
    """``(column, n, normal_form)`` for every exact spelling of ``column``.

    Rows are first counted per exact spelling (map-side combined), so the
    Python normal form only sees distinct spellings.
    """
    counts = df.groupBy(column).agg(F.count(F.lit(1)).alias("n")).where(F.col(column).isNotNull())
    return counts.withColumn("normal_form", normal_form(column))


def most_frequent_spelling(column: str) -> Column:
    """Aggregate over :func:`counted_spellings`: most rows first, then smallest text."""
    return F.min_by(column, F.struct(-F.col("n"), F.col(column)))


def spelling_variants(df: DataFrame, column: str = "winery") -> DataFrame:
    """Normal forms shared by several exact spellings of ``column``."""
    return (counted_spellings(df, column).groupBy("normal_form").agg(
                F.count(F.lit(1)).cast("int").alias("n_spellings"),
                F.sort_array(F.collect_list(column)).alias("spellings"),
                F.sum("n").alias("n_rows"),
                most_frequent_spelling(column).alias("top_spelling"))
            .where(F.col("n_spellings") >= 2))


def preferred_spellings(df: DataFrame, column: str) -> DataFrame:
    """``(column, chosen)``: the most frequent spelling with the same normal form, for every spelling."""
    spellings = counted_spellings(df, column)
    chosen = spellings.groupBy("normal_form").agg(most_frequent_spelling(column).alias("chosen"))
    return spellings.join(chosen, "normal_form").select(column, "chosen")


def repeated_rows(df: DataFrame, key: Sequence[str]) -> DataFrame:
    """Rows delivered more than once, with their number of copies.

    The listing table promises that rows equal in ``key`` are identical, so
    grouping by the key alone finds whole-row copies while shuffling only the
    key columns.
    """
    return (df.groupBy(*key).agg(F.count(F.lit(1)).alias("copies"))
            .where(F.col("copies") > 1))


def preview(df: DataFrame, order: Sequence[str], n: int = 20) -> DataFrame:
    """The first ``n`` rows in a fixed order (a top-k, not a full sort)."""
    return df.orderBy(*order).limit(n)

