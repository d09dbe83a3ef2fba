"""Declared schemas of the raw exports and shared constants."""

from __future__ import annotations

from pyspark.sql import types as T

HOSTS_SCHEMA = T.StructType(
    [
        T.StructField("id", T.LongType()),
        T.StructField("name", T.StringType()),
        T.StructField("is_superhost", T.StringType()),
        T.StructField("created_at", T.TimestampType()),
        T.StructField("updated_at", T.TimestampType()),
    ]
)

LISTINGS_SCHEMA = T.StructType(
    [
        T.StructField("id", T.LongType()),
        T.StructField("listing_url", T.StringType()),
        T.StructField("name", T.StringType()),
        T.StructField("room_type", T.StringType()),
        T.StructField("minimum_nights", T.LongType()),
        T.StructField("host_id", T.LongType()),
        T.StructField("price", T.DecimalType(18, 3)),
        T.StructField("created_at", T.TimestampType()),
        T.StructField("updated_at", T.TimestampType()),
        T.StructField("last_scraped", T.TimestampType()),
        T.StructField("host_since", T.TimestampType()),
    ]
)

# Reviews arrive untyped: every column is text until cleaning.
REVIEW_COLUMNS = ["listing_id", "date", "reviewer_name", "comments", "sentiment"]
REVIEWS_SCHEMA = T.StructType([T.StructField(c, T.StringType()) for c in REVIEW_COLUMNS])

REVIEW_LINES_SCHEMA = T.StructType(
    [
        T.StructField("file_name", T.StringType()),
        T.StructField("line_no", T.LongType()),
        T.StructField("line", T.StringType()),
    ]
)

CALENDAR_SCHEMA = T.StructType([T.StructField("full_moon_date", T.DateType())])

RAW_SCHEMAS = {
    "hosts": HOSTS_SCHEMA,
    "listings": LISTINGS_SCHEMA,
    "reviews": REVIEWS_SCHEMA,
    "review_csv_lines": REVIEW_LINES_SCHEMA,
    "full_moon_dates": CALENDAR_SCHEMA,
}

# The three sentiment labels the marts and checks accept, compared exactly.
ACCEPTED_SENTIMENTS = ["positive", "negative", "neutral"]

# Declared types that win over CSV inference when loading a listings export.
LISTINGS_CSV_OVERRIDES = {
    "id": T.LongType(),
    "host_id": T.LongType(),
    "minimum_nights": T.LongType(),
    "price": T.DecimalType(18, 3),
    "last_scraped": T.TimestampType(),
    "host_since": T.TimestampType(),
}
