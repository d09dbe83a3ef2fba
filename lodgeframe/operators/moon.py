"""Matching reviews against the full-moon calendar.

A review matches a calendar row when its instant lies in the closed band from
midnight UTC of (date - days) to midnight UTC of (date + days). Written as a
join condition this is a pure range predicate, which Spark can only run as a
nested-loop join. Because the band is made of whole days plus one midnight,
the match count of any review depends only on its UTC day and on whether it
falls exactly at midnight:

    matches = #{rows with date-days <= day <= date+days-1}
            + (at midnight ? #{rows with date+days == day} : 0)

So the calendar is turned into a day table (one row per day the bands touch,
with those two counts and the nearest calendar dates), and reviews join it on
their day with a plain equi-join. The day table is bounded by the calendar
span, not by the review volume, and is broadcast after a size check, so the
reviews are never shuffled for the match.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from lodgeframe.operators.clean import CLEAN_CTES
from lodgeframe.operators.marts import labelled, with_share
from lodgeframe.sources.tables import broadcast_if_small

# A day table larger than this is joined without a broadcast hint.
MAX_BROADCAST_DAYS = 2_000_000


def moon_day_table(calendar: DataFrame, days: int = 3) -> DataFrame:
    """Per day touched by a calendar band: ``cover`` and ``edge`` match counts.

    ``cover`` counts calendar rows (repeats included) whose band contains the
    whole day; ``edge`` counts rows whose band ends at this day's midnight.
    """
    spread = calendar.select(
        F.col("full_moon_date"),
        F.explode(
            F.sequence(F.date_sub("full_moon_date", days), F.date_add("full_moon_date", days))
        ).alias("day"),
    )
    edge = F.col("day") == F.date_add("full_moon_date", days)
    return spread.groupBy("day").agg(
        F.count_if(~edge).alias("cover"),
        F.count_if(edge).alias("edge"),
    )


def nearest_day_table(calendar: DataFrame) -> DataFrame:
    """Per day from the first to the last calendar date: the latest date on or
    before it (``prev_date``) and the earliest date after it (``next_date``).

    Built from the distinct calendar dates, whose number is bounded by the
    calendar itself; each gap between consecutive dates expands into its days.
    """
    dates = calendar.select("full_moon_date").distinct()
    ordered = Window.orderBy("full_moon_date")
    gaps = dates.select(
        F.col("full_moon_date").alias("prev_date"),
        F.lead("full_moon_date").over(ordered).alias("next_date"),
    )
    return gaps.select(
        F.explode(
            F.sequence(
                F.col("prev_date"),
                F.coalesce(F.date_sub("next_date", 1), F.col("prev_date")),
            )
        ).alias("day"),
        "prev_date",
        "next_date",
    )


def _calendar_bounds(calendar: DataFrame) -> Column:
    """First and last calendar date, as one scalar subquery of a struct (``first``, ``last``)."""
    return calendar.agg(
        F.struct(F.min("full_moon_date").alias("first"), F.max("full_moon_date").alias("last"))
    ).scalar()


def match_counts(reviews: DataFrame, calendar: DataFrame, days: int = 3) -> DataFrame:
    """Add ``matches``: the number of calendar rows whose band contains ``review_date``."""
    lookup = broadcast_if_small(moon_day_table(calendar, days), MAX_BROADCAST_DAYS)
    day = F.to_date("review_date")
    at_midnight = F.col("review_date") == F.to_timestamp(day)
    joined = reviews.withColumn("_day", day).join(lookup, F.col("_day") == lookup["day"], "left")
    edge = F.when(at_midnight, F.coalesce(F.col("edge"), F.lit(0))).otherwise(0)
    matches = F.coalesce(F.col("cover"), F.lit(0)) + edge
    return joined.withColumn("matches", matches.cast("bigint")).drop("_day", "day", "cover", "edge")


def moon_proximity_flags(reviews: DataFrame, calendar: DataFrame, days: int = 3) -> DataFrame:
    """Each review with its match count, nearest calendar date and a 0/1 proximity flag.

    The nearest date is the one whose midnight UTC is closest to the review
    instant, the earlier one on a tie.
    """
    bounds = _calendar_bounds(calendar)
    first, last = bounds.getField("first"), bounds.getField("last")
    counted = match_counts(reviews.select("listing_id", "review_date", "reviewer_name", "sentiment"), calendar, days)
    near = broadcast_if_small(nearest_day_table(calendar), MAX_BROADCAST_DAYS)
    day = F.to_date("review_date")
    with_near = (
        counted.withColumn("_day", day)
        .join(near, F.col("_day") == near["day"], "left")
        .withColumn("_prev", F.when(F.col("_day") > last, last).otherwise(F.col("prev_date")))
        .withColumn("_next", F.when(F.col("_day") < first, first).otherwise(F.col("next_date")))
    )
    prev_date, next_date = F.col("_prev"), F.col("_next")
    t = F.unix_micros("review_date")
    before = t - F.unix_micros(F.to_timestamp(prev_date))
    after = F.unix_micros(F.to_timestamp(next_date)) - t
    nearest = (
        F.when(prev_date.isNull(), next_date)
        .when(next_date.isNull(), prev_date)
        .when(before <= after, prev_date)
        .otherwise(next_date)
    )
    return with_near.select(
        "listing_id",
        "review_date",
        "reviewer_name",
        "sentiment",
        "matches",
        nearest.alias("nearest_full_moon"),
        F.when(F.col("matches") > 0, 1).otherwise(0).cast("int").alias("is_near_full_moon"),
    )


def sentiment_by_moon_proximity(reviews: DataFrame, calendar: DataFrame, days: int = 3) -> DataFrame:
    """Sentiment counts and shares for reviews near a full moon (flag 1) and all others (flag 0).

    Each calendar match counts the review once (overlapping or repeated dates
    count it several times); a review with no match counts once under flag 0.
    Reviews of unknown listings are included.
    """
    counted = match_counts(labelled(reviews).select("review_date", "sentiment"), calendar, days)
    flag = F.when(F.col("matches") > 0, 1).otherwise(0).cast("int")
    weight = F.when(F.col("matches") > 0, F.col("matches")).otherwise(1)
    counts = counted.groupBy(flag.alias("is_near_full_moon"), "sentiment").agg(
        F.sum(weight).cast("bigint").alias("nb_reviews")
    )
    return with_share(counts, ["is_near_full_moon"]).orderBy(
        "is_near_full_moon", F.desc("nb_reviews"), "sentiment"
    )


def sentiment_by_room_type_and_moon(reviews: DataFrame, listings: DataFrame, calendar: DataFrame,
                                    days: int = 3) -> DataFrame:
    """Sentiment counts and shares per room type, split by full-moon proximity.

    A review counts once per matching listing row, however many calendar
    bands contain it. Reviews are reduced per (listing, flag, label) before the
    listing join, so the join sees at most six rows per listing.
    """
    counted = match_counts(labelled(reviews).select("listing_id", "review_date", "sentiment"), calendar, days)
    per_listing = counted.groupBy(
        "listing_id",
        F.when(F.col("matches") > 0, 1).otherwise(0).cast("int").alias("is_near_full_moon"),
        "sentiment",
    ).agg(F.count(F.lit(1)).alias("_k"))
    listing_rooms = listings.groupBy("listing_id", "room_type").agg(F.count(F.lit(1)).alias("_c"))
    counts = (
        per_listing.join(listing_rooms, "listing_id")
        .groupBy("room_type", "is_near_full_moon", "sentiment")
        .agg(F.sum(F.col("_k") * F.col("_c")).alias("nb_reviews"))
    )
    return with_share(counts, ["room_type", "is_near_full_moon"]).orderBy(
        F.asc_nulls_last("room_type"), "is_near_full_moon", F.desc("nb_reviews"), "sentiment"
    )


# Reference SQL: the band written as a range join over the cleaned relations.
MOON_PROXIMITY_FLAGS_SQL = f"""
WITH {CLEAN_CTES},
numbered AS (SELECT *, row_number() OVER () AS _rid FROM clean_reviews),
m AS (
  SELECT n._rid, COUNT(c.full_moon_date) AS matches
  FROM numbered n LEFT JOIN clean_calendar c
    ON n.review_date BETWEEN CAST(c.full_moon_date AS TIMESTAMP) - INTERVAL 3 DAY
                         AND CAST(c.full_moon_date AS TIMESTAMP) + INTERVAL 3 DAY
  GROUP BY n._rid
),
near AS (
  SELECT n._rid,
         arg_min(c.full_moon_date,
                 abs(epoch_us(n.review_date) - epoch_us(CAST(c.full_moon_date AS TIMESTAMP))) * 2
                 + (epoch_us(CAST(c.full_moon_date AS TIMESTAMP)) > epoch_us(n.review_date))::BIGINT)
           AS nearest_full_moon
  FROM numbered n, (SELECT DISTINCT full_moon_date FROM clean_calendar) c
  GROUP BY n._rid
)
SELECT n.listing_id, n.review_date, n.reviewer_name, n.sentiment, m.matches,
       near.nearest_full_moon, CASE WHEN m.matches > 0 THEN 1 ELSE 0 END AS is_near_full_moon
FROM numbered n JOIN m USING (_rid) LEFT JOIN near USING (_rid)
"""

SENTIMENT_BY_ROOM_TYPE_AND_MOON_SQL = f"""
WITH {CLEAN_CTES},
flag AS (
  SELECT n.*, CASE WHEN EXISTS (
      SELECT 1 FROM clean_calendar c
      WHERE n.review_date BETWEEN CAST(c.full_moon_date AS TIMESTAMP) - INTERVAL 3 DAY
                              AND CAST(c.full_moon_date AS TIMESTAMP) + INTERVAL 3 DAY) THEN 1 ELSE 0 END
      AS is_near_full_moon
  FROM clean_reviews n WHERE n.sentiment IN ('positive', 'negative', 'neutral')
)
SELECT l.room_type, CAST(f.is_near_full_moon AS INTEGER) AS is_near_full_moon, f.sentiment, COUNT(*) AS nb_reviews,
       ROUND(COUNT(*) * 100.0 / SUM(COUNT(*)) OVER (PARTITION BY l.room_type, f.is_near_full_moon), 1)
           AS sentiment_share_pct
FROM flag f JOIN clean_listings l ON f.listing_id = l.listing_id
GROUP BY l.room_type, f.is_near_full_moon, f.sentiment
"""
