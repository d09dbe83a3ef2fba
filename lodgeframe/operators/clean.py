"""Cleaning of the raw exports into typed relations, and their quarantines.

Each cleaner is a row-wise filter and projection: no shuffle, so it fuses into
the scan's whole-stage code. None of them removes duplicates; repeated rows
and repeated ids flow on to the marts, which define what repeats mean.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lodgeframe.functions.parsing import has_content, parse_id, parse_review_time, strict_boolean


def clean_hosts(hosts: DataFrame) -> DataFrame:
    """Typed hosts: rename, read ``is_superhost`` strictly as a boolean, drop NULL ids."""
    return hosts.filter(F.col("id").isNotNull()).select(
        F.col("id").alias("host_id"),
        F.col("name").alias("host_name"),
        strict_boolean(F.col("is_superhost"), "is_superhost").alias("is_superhost"),
        "created_at",
        "updated_at",
    )


def _listing_kept() -> F.Column:
    return F.col("id").isNotNull() & F.col("price").isNotNull() & (F.col("minimum_nights") > 0)


def clean_listings(listings: DataFrame, keep: Sequence[str] = ()) -> DataFrame:
    """Typed listings with an id, a price and a positive minimum stay; price as a 32-bit float.

    Zero and negative prices pass; listings of unknown or NULL hosts stay. ``keep`` names
    further columns to pass through.
    """
    return listings.filter(_listing_kept()).select(
        F.col("id").alias("listing_id"),
        "listing_url",
        F.col("name").alias("listing_name"),
        "room_type",
        "minimum_nights",
        "host_id",
        F.col("price").cast("float").alias("price"),
        "created_at",
        "updated_at",
        *keep,
    )


def reject_listings(listings: DataFrame) -> DataFrame:
    """Raw listings that :func:`clean_listings` drops, with the first failing test."""
    reason = (
        F.when(F.col("id").isNull(), "null_id")
        .when(F.col("price").isNull(), "null_price")
        .otherwise("bad_minimum_nights")
    )
    return listings.filter(~F.coalesce(_listing_kept(), F.lit(False))).select(
        "id", "name", "host_id", "price", "minimum_nights", reason.alias("reason")
    )


def _parsed_reviews(reviews: DataFrame) -> DataFrame:
    return reviews.select(
        "*",
        parse_id(F.col("listing_id")).alias("_listing_id"),
        parse_review_time(F.col("date")).alias("_review_date"),
        has_content(F.col("comments")).alias("_has_text"),
    )


def clean_reviews(reviews: DataFrame, keep: Sequence[str] = ()) -> DataFrame:
    """Typed reviews: listing id and date parsed from text; rows failing either, or with no text, dropped.

    The comment is not trimmed and the sentiment label is passed through as
    is. ``keep`` names extra input columns to carry along (for example a
    row's location in its source file).
    """
    return (
        _parsed_reviews(reviews)
        .filter(F.col("_listing_id").isNotNull() & F.col("_review_date").isNotNull() & F.col("_has_text"))
        .select(
            F.col("_listing_id").alias("listing_id"),
            F.col("_review_date").alias("review_date"),
            "reviewer_name",
            F.col("comments").alias("review_text"),
            "sentiment",
            *keep,
        )
    )


def reject_reviews(reviews: DataFrame, keep: Sequence[str] = ()) -> DataFrame:
    """Raw reviews that :func:`clean_reviews` drops, with the first failing test as ``reason``; ``keep`` as there."""
    reason = (
        F.when(F.col("_listing_id").isNull(), "bad_listing_id")
        .when(F.col("_review_date").isNull(), "bad_date")
        .when(~F.col("_has_text"), "empty_comment")
    )
    return (
        _parsed_reviews(reviews)
        .withColumn("reason", reason)
        .filter(F.col("reason").isNotNull())
        .select("listing_id", "date", "reviewer_name", "comments", "sentiment", "reason", *keep)
    )


def clean_calendar(calendar: DataFrame) -> DataFrame:
    """The full-moon calendar, unchanged: repeated dates stay repeated."""
    return calendar.select("full_moon_date")


# Reference SQL (DuckDB, over the raw tables as views) stating what each
# cleaner returns; the tests compare the Spark operators with it.
CLEAN_HOSTS_SQL = """
SELECT id AS host_id, name AS host_name,
       CASE WHEN is_superhost IS NULL THEN NULL
            WHEN lower(trim(is_superhost)) IN ('t', 'true', 'y', 'yes', '1') THEN TRUE
            WHEN lower(trim(is_superhost)) IN ('f', 'false', 'n', 'no', '0') THEN FALSE
            ELSE error('invalid boolean is_superhost') END AS is_superhost,
       created_at, updated_at
FROM hosts WHERE id IS NOT NULL
"""

CLEAN_LISTINGS_SQL = """
SELECT id AS listing_id, listing_url, name AS listing_name, room_type, minimum_nights, host_id,
       CAST(price AS FLOAT) AS price, created_at, updated_at
FROM listings
WHERE id IS NOT NULL AND price IS NOT NULL AND minimum_nights > 0
"""

PARSED_REVIEWS_SQL = """
SELECT *,
       COALESCE(TRY_CAST(trim(listing_id, ' ') AS BIGINT),
                CASE WHEN regexp_full_match(trim(listing_id, ' '), '[+-]?[0-9]+\\.[0-9]*')
                      AND TRY_CAST(trim(listing_id, ' ') AS DECIMAL(38,10))
                          = floor(TRY_CAST(trim(listing_id, ' ') AS DECIMAL(38,10)))
                     THEN TRY_CAST(TRY_CAST(trim(listing_id, ' ') AS DECIMAL(38,10)) AS BIGINT) END) AS _listing_id,
       CASE WHEN regexp_matches(trim(date, ' '), '^[0-9]{4}-[0-9]{2}-[0-9]{2}')
            THEN TRY_CAST(trim(date, ' ') AS TIMESTAMP) END AS _review_date,
       COALESCE(regexp_matches(comments, '[^\\p{Zs}]'), FALSE) AS _has_text
FROM reviews
"""

CLEAN_REVIEWS_SQL = f"""
SELECT _listing_id AS listing_id, _review_date AS review_date, reviewer_name,
       comments AS review_text, sentiment
FROM ({PARSED_REVIEWS_SQL}) p
WHERE _listing_id IS NOT NULL AND _review_date IS NOT NULL AND _has_text
"""

REJECT_REVIEWS_SQL = f"""
SELECT listing_id, date, reviewer_name, comments, sentiment,
       CASE WHEN _listing_id IS NULL THEN 'bad_listing_id'
            WHEN _review_date IS NULL THEN 'bad_date'
            ELSE 'empty_comment' END AS reason
FROM ({PARSED_REVIEWS_SQL}) p
WHERE _listing_id IS NULL OR _review_date IS NULL OR NOT _has_text
"""

REJECT_LISTINGS_SQL = """
SELECT id, name, host_id, price, minimum_nights,
       CASE WHEN id IS NULL THEN 'null_id' WHEN price IS NULL THEN 'null_price'
            ELSE 'bad_minimum_nights' END AS reason
FROM listings
WHERE NOT COALESCE(id IS NOT NULL AND price IS NOT NULL AND minimum_nights > 0, FALSE)
"""

CLEAN_CALENDAR_SQL = "SELECT full_moon_date FROM full_moon_dates"

# The cleaned relations as common table expressions, for reference SQL of
# the marts built on them.
CLEAN_CTES = f"""
clean_hosts AS ({CLEAN_HOSTS_SQL}),
clean_listings AS ({CLEAN_LISTINGS_SQL}),
clean_reviews AS ({CLEAN_REVIEWS_SQL}),
clean_calendar AS ({CLEAN_CALENDAR_SQL})
"""
