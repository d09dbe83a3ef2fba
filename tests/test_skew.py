"""Hot keys: one listing with a third of all reviews, one host with a third of all listings."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from lodgeframe.operators import clean, marts, moon, quality
from lodgeframe.schemas import CALENDAR_SCHEMA
from tests.test_marts_repeats import fan_out_host_metrics, fan_out_listing_counts, as_set


@pytest.fixture(scope="module")
def skewed(spark):
    t0 = dt.datetime(2023, 1, 1)
    hosts = spark.range(0, 300).select(
        F.col("id"), F.concat(F.lit("host "), F.col("id")).alias("name"),
        F.when(F.col("id") % 3 == 0, "t").when(F.col("id") % 3 == 1, "f").alias("is_superhost"),
        F.lit(t0).alias("created_at"), F.lit(t0).alias("updated_at"))
    listings = spark.range(0, 3000).select(
        (F.col("id") + 10_000).alias("id"), F.lit("https://stays.example.org/rooms/x").alias("listing_url"),
        F.lit("Flat").alias("name"),
        F.when(F.col("id") % 4 == 0, "Entire home").when(F.col("id") % 4 == 1, "Private room")
         .when(F.col("id") % 4 == 2, None).otherwise("Shared room").alias("room_type"),
        (F.col("id") % 5).alias("minimum_nights"),
        F.when(F.col("id") < 1000, F.lit(7)).otherwise(F.col("id") % 300).alias("host_id"),
        (F.lit(20) + (F.col("id") % 40) / 4).cast("decimal(18,3)").alias("price"),
        F.lit(t0).alias("created_at"), F.lit(t0).alias("updated_at"), F.lit(t0).alias("last_scraped"),
        F.lit(None).cast("timestamp").alias("host_since"))
    reviews = spark.range(0, 30_000).select(
        F.when(F.col("id") < 10_000, F.lit("10001")).otherwise((F.col("id") % 3000 + 10_000).cast("string"))
         .alias("listing_id"),
        F.date_format(F.date_add(F.lit(dt.date(2024, 1, 1)), (F.col("id") % 90).cast("int")), "yyyy-MM-dd")
         .alias("date"),
        F.when(F.col("id") % 17 == 0, None).otherwise(F.concat(F.lit("guest "), F.col("id") % 500)).alias("reviewer_name"),
        F.lit("fine").alias("comments"),
        F.when(F.col("id") % 3 == 0, "positive").when(F.col("id") % 3 == 1, "negative").otherwise("neutral")
         .alias("sentiment"))
    calendar = spark.createDataFrame([(dt.date(2024, 1, 25),), (dt.date(2024, 2, 24),)], CALENDAR_SCHEMA)
    return (clean.clean_hosts(hosts), clean.clean_listings(listings), clean.clean_reviews(reviews),
            clean.clean_calendar(calendar))


def test_marts_equal_fan_out_under_skew(skewed):
    h, l_, r, _ = skewed
    cols = [*marts.LISTING_KEYS, "total_reviews", "positive_reviews", "negative_reviews"]
    assert as_set(marts.listing_metrics(l_, h, r), cols) == as_set(fan_out_listing_counts(l_, h, r), cols)
    hcols = [*marts.HOST_KEYS, "nb_listings", "avg_price", "total_reviews", "satisfaction_rate_pct"]
    assert as_set(marts.host_metrics(h, l_, r), hcols) == as_set(fan_out_host_metrics(h, l_, r), hcols)


def review_listing(i: int) -> int:
    return 10001 if i < 10_000 else i % 3000 + 10_000


def test_hot_listing_and_orphans(skewed):
    h, l_, r, c = skewed
    expected = {}
    for i in range(30_000):
        expected[review_listing(i)] = expected.get(review_listing(i), 0) + 1
    stats = {x.listing_id: x.review_rows for x in marts.listing_review_stats(r).collect()}
    assert stats == expected
    kept = {10_000 + i for i in range(3000) if i % 5 > 0}
    orphans = sum(n for listing, n in expected.items() if listing not in kept)
    report = {x.reference: (x.child_rows, x.orphan_rows) for x in quality.referential_integrity_report(l_, h, r).collect()}
    assert report["reviews.listing_id"] == (30_000, orphans)
    assert report["listings.host_id"] == (len(kept), 0)
    labelled = r.count()
    assert moon.sentiment_by_moon_proximity(r, c).agg(F.sum("nb_reviews")).first()[0] >= labelled


def test_reviews_combine_before_their_shuffle(skewed):
    h, l_, r, _ = skewed
    plan = marts.listing_metrics(l_, h, r)._jdf.queryExecution().executedPlan().toString()
    assert "partial_count" in plan
    segments = marts.host_metrics(h, l_, r)._jdf.queryExecution().optimizedPlan().toString()
    assert "count(distinct" not in segments.lower()
