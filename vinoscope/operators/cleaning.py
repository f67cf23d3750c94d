"""Cleaning operators: column drops, strict caps and removal of incomplete rows.

Every operator is a pure DataFrame -> DataFrame function, so they chain with
``df.transform`` and Catalyst merges the filters and pushes them to the scan.
"""

from __future__ import annotations

from collections.abc import Iterable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from vinoscope.functions.columns import any_missing, is_missing, rows_from_structs
from vinoscope.schemas import PRICE_CAP, RATING_COUNT_CAP, UNUSED_COLUMNS


def drop_columns(df: DataFrame, columns: str | Iterable[str]) -> DataFrame:
    """Remove columns; unknown names are ignored and a string is one name."""
    names = [columns] if isinstance(columns, str) else list(columns)
    return df.drop(*names)


def drop_incomplete(df: DataFrame, columns: Sequence[str] | None = None) -> DataFrame:
    """Keep rows with no null (and no NaN in floating columns) in ``columns``.

    ``columns`` defaults to every column of ``df``.
    """
    names = list(columns) if columns is not None else df.columns
    return df.where(~any_missing(df, names))


def filter_below(df: DataFrame, column: str, limit: float) -> DataFrame:
    """Keep ``column < limit``. Equal values, null and NaN fail."""
    return df.where(F.col(column) < F.lit(limit))


def filter_above(df: DataFrame, column: str, limit: float) -> DataFrame:
    """Keep ``column > limit``. Equal values and null fail; NaN passes.

    Spark orders NaN above every number, so NaN counts as above any floor.
    """
    return df.where(F.col(column) > F.lit(limit))


def apply_caps(df: DataFrame, count_cap: float = RATING_COUNT_CAP,
               price_cap: float = PRICE_CAP) -> DataFrame:
    """The two outlier caps: rating count and price strictly below their limits."""
    return filter_below(filter_below(df, "wine_rating_count", count_cap), "wine_price", price_cap)


def clean_listings(df: DataFrame, price_cap: float = PRICE_CAP,
                   count_cap: float = RATING_COUNT_CAP) -> DataFrame:
    """Standard cleaning: drop unused columns, apply the caps, drop incomplete rows.

    Because the columns go first, a missing value in a dropped column costs
    no row. Repeats, rescrapes and spelling variants are kept as they are.
    """
    kept = drop_columns(df, UNUSED_COLUMNS)
    return drop_incomplete(apply_caps(kept, count_cap, price_cap))


def passes_cleaning(df: DataFrame, price_cap: float = PRICE_CAP, count_cap: float = RATING_COUNT_CAP) -> Column:
    """True for the rows that :func:`clean_listings` keeps."""
    kept = [c for c in df.columns if c not in UNUSED_COLUMNS]
    below = (F.col("wine_rating_count") < F.lit(count_cap)) & (F.col("wine_price") < F.lit(price_cap))
    return F.coalesce(below & ~any_missing(df, kept), F.lit(False))


def clean_listings_complete_first(df: DataFrame) -> DataFrame:
    """Cleaning that drops incomplete rows over all source columns first.

    Then the unused columns go and the caps apply. A row whose only missing
    value sits in a dropped column is lost here but kept by
    :func:`clean_listings`.
    """
    return apply_caps(drop_columns(drop_incomplete(df), UNUSED_COLUMNS))


def cleaning_steps_audit(df: DataFrame, count_cap: float = RATING_COUNT_CAP,
                         price_cap: float = PRICE_CAP) -> DataFrame:
    """Row counts after each step of :func:`clean_listings`, in one scan.

    Steps: loaded, columns_dropped, rating_count_below_8000, price_below_1000,
    complete_rows. Each count is a conditional count of the step's cumulative
    predicate, so the table is read once and aggregated map-side.
    """
    kept = [c for c in df.columns if c not in UNUSED_COLUMNS]
    count_ok = F.col("wine_rating_count") < F.lit(count_cap)
    price_ok = count_ok & (F.col("wine_price") < F.lit(price_cap))
    complete = price_ok & ~any_missing(df, kept)
    totals = df.agg(
        F.count(F.lit(1)).alias("loaded"),
        F.count_if(count_ok).alias("count_ok"),
        F.count_if(price_ok).alias("price_ok"),
        F.count_if(complete).alias("complete"),
    )
    steps = [
        (1, "loaded", "loaded", None),
        (2, "columns_dropped", "loaded", "loaded"),
        (3, "rating_count_below_8000", "count_ok", "loaded"),
        (4, "price_below_1000", "price_ok", "count_ok"),
        (5, "complete_rows", "complete", "price_ok"),
    ]
    structs = [
        F.struct(
            F.lit(no).alias("step_no"),
            F.lit(name).alias("step"),
            F.col(after).alias("rows_after"),
            (F.col(before) - F.col(after) if before else F.lit(0).cast("bigint")).alias("rows_removed"),
        )
        for no, name, after, before in steps
    ]
    return rows_from_structs(totals, structs)


def cleaning_order_difference(df: DataFrame) -> DataFrame:
    """Rows kept by :func:`clean_listings` but lost by the complete-first order.

    These are exactly the cleaned rows with a null or NaN in a dropped column;
    ``missing_columns`` names those columns in table order.
    """
    dropped = [c for c in df.columns if c in UNUSED_COLUMNS]
    missing = F.array_compact(F.array(*[F.when(is_missing(df, c), F.lit(c)) for c in dropped]))
    with_missing = df.withColumn("missing_columns", missing)
    kept = [c for c in df.columns if c not in UNUSED_COLUMNS]
    cleaned = drop_incomplete(apply_caps(with_missing), kept)
    return cleaned.where(F.size("missing_columns") > 0).select(*kept, "missing_columns")
