"""Column names and fixed parameters of the wine-listing tables."""

from __future__ import annotations

from pyspark.sql import types as T

# The 18 columns of wine_listings, in table order.
LISTING_COLUMNS: tuple[str, ...] = (
    "listing_id", "source_file", "scraped_at", "loaded_at", "winery", "wine_name",
    "full_name", "region", "regional_variety", "wine_year", "wine_rating",
    "wine_rating_count", "wine_price", "vintage_rating", "vintage_rating_count",
    "vintage_price", "vintage_rating_price_ratio", "wine_rating_price_ratio",
)

# Columns the price jobs drop before modelling: a redundant name, the vintage
# copies of the label and ratings, and two ratios derived from the label.
UNUSED_COLUMNS: tuple[str, ...] = (
    "full_name", "vintage_rating", "vintage_rating_count", "vintage_price",
    "vintage_rating_price_ratio", "wine_rating_price_ratio",
)

# The 12 columns left after the drop.
CLEANED_COLUMNS: tuple[str, ...] = tuple(c for c in LISTING_COLUMNS if c not in UNUSED_COLUMNS)

# Numeric columns of wine_listings, in table order.
NUMERIC_COLUMNS: tuple[str, ...] = (
    "wine_rating", "wine_rating_count", "wine_price", "vintage_rating",
    "vintage_rating_count", "vintage_price", "vintage_rating_price_ratio",
    "wine_rating_price_ratio",
)

# Category features, in the order their indicator blocks enter the vector.
CATEGORY_FEATURES: tuple[str, ...] = ("winery", "region", "regional_variety", "wine_year")
# Numeric features, appended after the indicator blocks.
NUMERIC_FEATURES: tuple[str, ...] = ("wine_rating", "wine_rating_count")
LABEL = "wine_price"
# A listing row is identified by the listing and the moment it was scraped.
ROW_KEY: tuple[str, ...] = ("listing_id", "scraped_at")

# Outlier caps of the cleaning: rating counts and prices must stay strictly below.
RATING_COUNT_CAP = 8000
PRICE_CAP = 1000

# Settings of the price forest: 10 trees of depth 5, seeded.
FOREST_TREES = 10
FOREST_DEPTH = 5
FOREST_SEED = 1000
# Slots kept by the importance-based feature selection.
SUBSET_SIZE = 20
# Seed of the default train/test split and its train share.
SPLIT_SEED = 42
TRAIN_FRACTION = 0.8

# Header of the CSV export files, and the output name of each header column.
CSV_HEADER: tuple[str, ...] = (
    "FullName", "Winery", "Year", "WineName", "Region", "RegionalVariety",
    "VintageRating", "VintageRatingCount", "WineRating", "WineRatingCount",
    "VintagePrice", "Price", "VintageRatingPriceRatio", "WineRatingPriceRatio",
)
CSV_COLUMNS: tuple[str, ...] = (
    "full_name", "winery", "wine_year", "wine_name", "region", "regional_variety",
    "vintage_rating", "vintage_rating_count", "wine_rating", "wine_rating_count",
    "vintage_price", "wine_price", "vintage_rating_price_ratio", "wine_rating_price_ratio",
)
# Declared type of each CSV column, by output name.
CSV_TYPES: dict[str, T.DataType] = {
    **{c: T.StringType() for c in CSV_COLUMNS[:6]},
    "vintage_rating": T.DoubleType(),
    "vintage_rating_count": T.IntegerType(),
    "wine_rating": T.DoubleType(),
    "wine_rating_count": T.IntegerType(),
    "vintage_price": T.DoubleType(),
    "wine_price": T.DoubleType(),
    "vintage_rating_price_ratio": T.DoubleType(),
    "wine_rating_price_ratio": T.DoubleType(),
}

LISTING_SCHEMA = T.StructType([
    T.StructField("listing_id", T.LongType()),
    T.StructField("source_file", T.StringType()),
    T.StructField("scraped_at", T.TimestampType()),
    T.StructField("loaded_at", T.TimestampType()),
    *[T.StructField(c, T.StringType()) for c in (
        "winery", "wine_name", "full_name", "region", "regional_variety", "wine_year")],
    T.StructField("wine_rating", T.DoubleType()),
    T.StructField("wine_rating_count", T.IntegerType()),
    T.StructField("wine_price", T.DoubleType()),
    T.StructField("vintage_rating", T.DoubleType()),
    T.StructField("vintage_rating_count", T.IntegerType()),
    T.StructField("vintage_price", T.DoubleType()),
    T.StructField("vintage_rating_price_ratio", T.DoubleType()),
    T.StructField("wine_rating_price_ratio", T.DoubleType()),
])

CSV_LINE_SCHEMA = T.StructType([
    T.StructField("file_name", T.StringType()),
    T.StructField("line_no", T.LongType()),
    T.StructField("line", T.StringType()),
])

UNPRICED_SCHEMA = T.StructType([
    T.StructField("request_id", T.LongType()),
    T.StructField("requested_at", T.TimestampType()),
    *[T.StructField(c, T.StringType()) for c in (
        "winery", "wine_name", "region", "regional_variety", "wine_year")],
    T.StructField("wine_rating", T.DoubleType()),
    T.StructField("wine_rating_count", T.IntegerType()),
])
