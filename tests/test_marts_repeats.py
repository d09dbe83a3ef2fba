"""Repeated host and listing rows must multiply counts exactly as the plain fan-out join does."""

from __future__ import annotations

from pyspark.sql import functions as F

from lodgeframe.functions.numeric import percent, round_half_away
from lodgeframe.operators import clean, marts
from tests import fixtures as fx


def fan_out_listing_counts(listings, hosts, reviews):
    """The listing mart's counts written as the plain three-way join, without pre-aggregation."""
    j = listings.join(hosts, "host_id", "left").join(reviews.select("listing_id", "reviewer_name", "sentiment"),
                                                     "listing_id", "left")
    return j.groupBy(*marts.LISTING_KEYS).agg(
        F.count("reviewer_name").alias("total_reviews"),
        F.count_if(F.col("sentiment") == "positive").alias("positive_reviews"),
        F.count_if(F.col("sentiment") == "negative").alias("negative_reviews"),
    )


def fan_out_host_metrics(hosts, listings, reviews):
    j = hosts.join(listings.select("host_id", "listing_id", "price"), "host_id", "left").join(
        reviews.select("listing_id", "reviewer_name", "sentiment"), "listing_id", "left")
    return j.groupBy(*marts.HOST_KEYS).agg(
        F.count_distinct("listing_id").alias("nb_listings"),
        round_half_away(F.avg(F.col("price").cast("double")), 2).alias("avg_price"),
        F.count("reviewer_name").alias("total_reviews"),
        percent(F.count_if(F.col("sentiment") == "positive"), F.count("reviewer_name")).alias("satisfaction_rate_pct"),
    )


def as_set(df, cols):
    return sorted((tuple(r[c] for c in cols) for r in df.collect()), key=repr)


def repeated_inputs(spark):
    hosts = fx.hosts(spark, fx.HOSTS + [(1, "Ana", "t"), (2, "Benjamin", "f")])
    listings = fx.listings(spark, fx.LISTINGS + [(10, "Loft", "Entire home", 2, 1, "100"),
                                                (12, "Barn v2", "Entire home", 3, 2, "90")])
    return clean.clean_hosts(hosts), clean.clean_listings(listings), clean.clean_reviews(fx.reviews(spark))


def test_listing_mart_with_repeats(spark):
    h, l_, r = repeated_inputs(spark)
    cols = [*marts.LISTING_KEYS, "total_reviews", "positive_reviews", "negative_reviews"]
    assert as_set(marts.listing_metrics(l_, h, r), cols) == as_set(fan_out_listing_counts(l_, h, r), cols)


def test_host_mart_with_repeats(spark):
    h, l_, r = repeated_inputs(spark)
    cols = [*marts.HOST_KEYS, "nb_listings", "avg_price", "total_reviews", "satisfaction_rate_pct"]
    assert as_set(marts.host_metrics(h, l_, r), cols) == as_set(fan_out_host_metrics(h, l_, r), cols)


def test_room_type_counts_multiply_by_listing_rows(spark):
    _, l_, r = repeated_inputs(spark)
    got = {(x.room_type, x.sentiment): x.nb_reviews for x in marts.sentiment_by_room_type(r, l_).collect()}
    assert got[("Entire home", "positive")] == 6
    assert got[("Entire home", "negative")] == 2


def test_empty_inputs(spark):
    h, l_, r = repeated_inputs(spark)
    none = r.limit(0)
    assert marts.listing_metrics(l_, h, none).filter("total_reviews > 0").count() == 0
    assert marts.sentiment_by_room_type(none, l_).count() == 0
