"""Distinct guests in any range of months, from small saved summaries instead of the reviews.

A summary is a HyperLogLog sketch of the guests' names in one room type and month. Sketches of
any months combine, a guest of several months counting once, and new reviews only add
sketches: a range of months is answered from the saved ones alone.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

_PRECISION = 12  # 4,096 registers: a standard error of 1.6 percent


def summarise_guests(reviews: DataFrame, listings: DataFrame) -> DataFrame:
    """One sketch of reviewer names per room type and month: room_type, month, guests.

    Names are sketched per listing before listings are looked up, so no single review is moved.
    """
    rooms = listings.select("listing_id", "room_type").distinct()
    month = F.trunc("review_date", "month").alias("month")
    sketched = reviews.filter("reviewer_name IS NOT NULL").groupBy("listing_id", month).agg(
        F.hll_sketch_agg("reviewer_name", F.lit(_PRECISION)).alias("guests"))
    return combine(sketched.join(rooms, "listing_id"), "room_type", "month")


def combine(summaries: DataFrame, *keys: str) -> DataFrame:
    """Summaries with equal keys become one."""
    return summaries.groupBy(*keys).agg(F.hll_union_agg("guests").alias("guests"))


def add_reviews(path: str, reviews: DataFrame, listings: DataFrame) -> None:
    """Add the guests of new reviews to the summaries saved in ``path``; the same reviews again change no answer."""
    summarise_guests(reviews, listings).write.mode("append").parquet(path)


def guests_by_month(summaries: DataFrame, months: int = 12) -> DataFrame:
    """Per room type and month, the estimated guests of that month and of the ``months`` that end with it."""
    single = combine(summaries, "room_type", "month")
    counts_in = F.posexplode(F.transform(F.sequence(F.lit(0), F.lit(months - 1)), lambda n: F.add_months("month", n))).alias("later", "month")
    own = F.when(F.col("later") == 0, F.col("guests"))
    return single.select("room_type", "guests", counts_in).groupBy("room_type", "month").agg(
        F.count(own).alias("_own"), F.hll_sketch_estimate(F.hll_union_agg(own)).alias("reviewers"),
        F.hll_sketch_estimate(F.hll_union_agg("guests")).alias(f"reviewers_{months}m")).filter("_own > 0").drop("_own")
