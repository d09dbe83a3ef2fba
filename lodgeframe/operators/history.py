"""Reviews against time: the price when a review was written, the market month by month, and how listings fare."""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from lodgeframe.operators.clean import CLEAN_CTES, clean_listings
from lodgeframe.operators.marts import labelled
from lodgeframe.operators.snapshots import CURRENT_LISTINGS_SQL, current_listings


def review_price_at_date(reviews: DataFrame, listings: DataFrame) -> DataFrame:
    """Each review with the price that its listing had when it was written, and since when.

    A snapshot of ``listings`` (raw rows) holds from its ``updated_at`` until the listing's next one.
    Both columns are NULL before a listing's first snapshot and for unknown listings.

    Reviews meet their prices by listing and month: for every month with reviews, a listing has
    the short list of prices that held at some time in it. So the reviews of a very popular listing
    spread over as many tasks as it has months, and no review is sorted.
    """
    at = F.col("updated_at")
    snapshots = listings.filter("id IS NOT NULL").groupBy(F.col("id").alias("listing_id"), "updated_at").agg(
        F.max(F.struct("last_scraped", "price")).alias("latest"))
    changes = snapshots.select("listing_id", F.trunc("updated_at", "month").alias("month"),
                               F.struct(at.alias("price_since"), F.col("latest.price").alias("price")).alias("change"))
    asked = reviews.select("listing_id", F.trunc("review_date", "month").alias("month")).distinct()
    monthly = changes.unionByName(asked, allowMissingColumns=True).groupBy("listing_id", "month").agg(
        F.sort_array(F.collect_list("change")).alias("own"))  # without the NULLs of the months asked for
    before = Window.partitionBy("listing_id").orderBy("month").rowsBetween(Window.unboundedPreceding, -1)
    earlier = F.last(F.try_element_at("own", F.lit(-1)), ignorenulls=True).over(before)
    held = monthly.select("listing_id", "month", F.array_compact(F.concat(F.array(earlier), "own")).alias("prices"))
    priced = reviews.withColumn("month", F.trunc("review_date", "month")).join(held, ["listing_id", "month"], "left")
    known = F.filter("prices", lambda change: change["price_since"] <= F.col("review_date"))
    return priced.withColumn("_held", F.try_element_at(known, F.lit(-1))).select(
        "listing_id", "review_date", "reviewer_name", "sentiment", "_held.price_since", "_held.price")


def market_history(reviews: DataFrame, listings: DataFrame) -> DataFrame:
    """Per month and room type: listings on the market, their mean price, and the reviews they drew.

    A listing's state in a month is its last snapshot (of the raw ``listings``) before the month ends, and it is on the market if
    that snapshot passes the cleaning of listings. Months run from the first review to the last.

    States are turned into the months in which they begin and end, and running sums give every month's totals, so
    listings are never repeated for each month that they last.
    """
    month = F.trunc("review_date", "month")
    per_listing = reviews.groupBy("listing_id", month.alias("month")).agg(
        F.count(F.lit(1)).alias("reviews"), F.count_if(F.col("sentiment") == "positive").alias("positive_reviews"))
    span = per_listing.agg(F.struct(F.min("month").alias("first"), F.max("month").alias("last"))).scalar()
    rest = [c for c in listings.columns if c not in ("id", "updated_at", "last_scraped")]
    states = listings.filter("id IS NOT NULL").groupBy("id", F.trunc("updated_at", "month").alias("since")).agg(
        F.max(F.struct("updated_at", "last_scraped", *rest)).alias("state"))
    until = F.lead("since").over(Window.partitionBy("id").orderBy("since"))
    held = clean_listings(states.select("id", "since", until.alias("until"), "state.*"), keep=["since", "until"])

    turns = held.select("room_type", F.inline(F.array(
        F.struct(F.greatest("since", span["first"]).alias("month"), F.lit(1).alias("listings"), F.col("price").cast("decimal(18,3)").alias("price")),
        F.struct(F.greatest("until", span["first"]).alias("month"), F.lit(-1).alias("listings"), (-F.col("price")).cast("decimal(18,3)").alias("price")))),
        "until").filter((F.col("listings") > 0) | F.col("until").isNotNull())
    changes = turns.groupBy("room_type", "month").agg(F.sum("listings").alias("listings"), F.sum("price").alias("price"))
    drawn = per_listing.join(held, "listing_id").filter(
        (F.col("month") >= F.col("since")) & (F.col("until").isNull() | (F.col("month") < F.col("until"))))
    drawn = drawn.groupBy("room_type", "month").agg(F.sum("reviews").alias("reviews"), F.sum("positive_reviews").alias("positive_reviews"))
    months = changes.select("room_type").distinct().select(
        "room_type", F.explode(F.sequence(span["first"], span["last"], F.expr("INTERVAL 1 MONTH"))).alias("month"))
    joined = changes.unionByName(drawn, allowMissingColumns=True).unionByName(months, allowMissingColumns=True).groupBy("room_type", "month").agg(
        *[F.coalesce(F.sum(c), F.lit(0)).alias(c) for c in ("listings", "price", "reviews", "positive_reviews")])
    so_far = Window.partitionBy("room_type").orderBy("month").rowsBetween(Window.unboundedPreceding, 0)
    running = joined.withColumns({"listings": F.sum("listings").over(so_far), "price": F.sum("price").over(so_far)})
    return running.filter((F.col("listings") > 0) & (F.col("month") <= span["last"])).select(
        "month", "room_type", "listings", (F.col("price").cast("double") / F.col("listings")).alias("avg_price"), "reviews", "positive_reviews")


def listing_survival(reviews: DataFrame, listings: DataFrame, quiet_days: int = 365) -> DataFrame:
    """Kaplan-Meier estimate, per room type, of how many days listings keep drawing reviews.

    A listing has gone quiet if its last review lies more than ``quiet_days`` before the latest review of all.
    Any other is still active and only known to last at least as long as it has. One row per room type
    and number of days at which a listing went quiet.
    """
    day = F.to_date("review_date")
    spans = reviews.groupBy("listing_id").agg(F.min(day).alias("first"), F.max(day).alias("last"))
    latest = spans.agg(F.max("last")).scalar()
    lives = spans.join(current_listings(listings).select(F.col("id").alias("listing_id"), "room_type"), "listing_id")
    quiet = F.datediff(latest, "last") > quiet_days
    ended = lives.groupBy("room_type", F.datediff("last", "first").alias("days")).agg(
        F.count(F.lit(1)).alias("listings"), F.count_if(quiet).alias("went_quiet"))
    by_days = Window.partitionBy("room_type").orderBy("days")
    at_risk = F.sum("listings").over(by_days.rowsBetween(0, Window.unboundedFollowing))
    kept = ended.withColumn("at_risk", at_risk).filter("went_quiet > 0")
    survival = F.product(1 - F.col("went_quiet") / F.col("at_risk")).over(by_days.rowsBetween(Window.unboundedPreceding, 0))
    return kept.select("room_type", "days", "at_risk", "went_quiet", survival.alias("survival"))


def best_periods(reviews: np.ndarray, positive: np.ndarray, least: int = 10) -> list[int]:
    """Where the periods of the cheapest division of a listing's months begin.

    ``reviews`` and ``positive`` count per month. A division costs the squared deviations from the periods' means, in
    units of the variance of all values, and ``2 ln(n)`` for every period but the first. Every period has at least
    ``least`` reviews. Of equally cheap divisions the one with fewest periods counts, then the one that changes first.
    """
    n, share = int(reviews.sum()), positive.sum() / reviews.sum()
    if n < 2 * least or share in (0, 1):
        return [0]
    counts, hits = np.append(0, np.cumsum(reviews)), np.append(0, np.cumsum(positive))
    months, variance, change = len(reviews), share * (1 - share), 2 * math.log(n)
    cost, periods, following = np.full(months + 1, np.inf), np.zeros(months + 1, dtype=int), np.zeros(months + 1, dtype=int)
    cost[months] = -change  # the first period is free
    for start in range(months - 1, -1, -1):
        stops = np.arange(start + 1, months + 1)
        size, good = counts[stops] - counts[start], hits[stops] - hits[start]
        total = np.where(size >= least, good * (1 - good / np.maximum(size, 1)) / variance + change + cost[stops], np.inf)
        if np.isfinite(total.min()):
            equal = stops[total <= total.min() + 1e-9]
            following[start] = equal[np.argmin(periods[equal])]
            cost[start], periods[start] = total[following[start] - start - 1], periods[following[start]] + 1
    begins = [0]
    while following[begins[-1]] < months:
        begins.append(int(following[begins[-1]]))
    return begins


def sentiment_change_points(reviews: DataFrame) -> DataFrame:
    """Periods of whole months in which a listing's share of positive reviews stayed the same.

    Reviews are first counted per listing and month, so even the most reviewed listing is a short
    list of months, which one task divides at the lowest cost (see :func:`best_periods`).
    """
    monthly = labelled(reviews).groupBy("listing_id", F.trunc("review_date", "month").alias("month")).agg(
        F.count(F.lit(1)).alias("reviews"), F.count_if(F.col("sentiment") == "positive").alias("positive"))
    series = monthly.groupBy("listing_id").agg(F.sort_array(F.collect_list(F.struct("month", "reviews", "positive"))).alias("months"))

    def divide(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = []
            for listing, months in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist()):
                counts, good = (np.array([month[name] for month in months]) for name in ("reviews", "positive"))
                begins = best_periods(counts, good)
                for start, stop in zip(begins, [*begins[1:], len(months)]):
                    n = int(counts[start:stop].sum())
                    rows.append((listing, months[start]["month"], months[stop - 1]["month"], n, float(good[start:stop].sum() / n)))
            kinds = (pa.int64(), pa.date32(), pa.date32(), pa.int64(), pa.float64())
            names = ["listing_id", "from_month", "to_month", "reviews", "positive_share"]
            yield pa.table([pa.array([row[n] for row in rows], kind) for n, kind in enumerate(kinds)], names=names).combine_chunks().to_batches()[0] \
                if rows else pa.RecordBatch.from_pylist([], schema=pa.schema(list(zip(names, kinds))))

    return series.mapInArrow(divide, "listing_id long, from_month date, to_month date, reviews long, positive_share double")


REVIEW_PRICE_AT_DATE_SQL = f"""
WITH {CLEAN_CTES},
s AS (
  SELECT id, updated_at, price, row_number() OVER (PARTITION BY id, updated_at ORDER BY last_scraped DESC, price DESC NULLS LAST) AS place
  FROM listings WHERE id IS NOT NULL)
SELECT r.listing_id, r.review_date, r.reviewer_name, r.sentiment, s.updated_at AS price_since, s.price
FROM clean_reviews r ASOF LEFT JOIN (SELECT * FROM s WHERE place = 1) s ON r.listing_id = s.id AND r.review_date >= s.updated_at
"""

MARKET_HISTORY_SQL = f"""
WITH {CLEAN_CTES},
months AS (
  SELECT CAST(unnest(generate_series(date_trunc('month', min(review_date)), date_trunc('month', max(review_date)), INTERVAL 1 MONTH)) AS DATE) AS month
  FROM clean_reviews),
states AS (
  SELECT m.month, l.*, row_number() OVER (PARTITION BY m.month, l.id ORDER BY l.updated_at DESC, l.last_scraped DESC) AS place
  FROM months m JOIN listings l ON l.id IS NOT NULL AND l.updated_at < m.month + INTERVAL 1 MONTH),
held AS (SELECT month, id, room_type, CAST(price AS FLOAT) AS price FROM states WHERE place = 1 AND price IS NOT NULL AND minimum_nights > 0),
drawn AS (
  SELECT CAST(date_trunc('month', review_date) AS DATE) AS month, listing_id, COUNT(*) AS n, COUNT(*) FILTER (WHERE sentiment = 'positive') AS good
  FROM clean_reviews GROUP BY ALL)
SELECT h.month, h.room_type, COUNT(*) AS listings, AVG(h.price) AS avg_price, CAST(COALESCE(SUM(d.n), 0) AS BIGINT) AS reviews,
       CAST(COALESCE(SUM(d.good), 0) AS BIGINT) AS positive_reviews
FROM held h LEFT JOIN drawn d ON d.month = h.month AND d.listing_id = h.id GROUP BY h.month, h.room_type
"""

LISTING_SURVIVAL_SQL = f"""
WITH {CLEAN_CTES},
current_rows AS ({CURRENT_LISTINGS_SQL}),
spans AS (SELECT listing_id, min(CAST(review_date AS DATE)) AS a, max(CAST(review_date AS DATE)) AS b FROM clean_reviews GROUP BY listing_id),
lives AS (
  SELECT c.room_type, s.b - s.a AS days, (SELECT max(b) FROM spans) - s.b > 365 AS quiet
  FROM spans s JOIN current_rows c ON c.id = s.listing_id),
ends AS (SELECT DISTINCT room_type, days FROM lives WHERE quiet),
risk AS (
  SELECT e.room_type, e.days, COUNT(*) AS at_risk, COUNT(*) FILTER (WHERE l.quiet AND l.days = e.days) AS went_quiet
  FROM ends e JOIN lives l ON l.room_type IS NOT DISTINCT FROM e.room_type AND l.days >= e.days GROUP BY e.room_type, e.days)
SELECT room_type, CAST(days AS INTEGER) AS days, at_risk, went_quiet,
       (SELECT product(1 - b.went_quiet / b.at_risk) FROM risk b WHERE b.room_type IS NOT DISTINCT FROM a.room_type AND b.days <= a.days) AS survival
FROM risk a
"""
