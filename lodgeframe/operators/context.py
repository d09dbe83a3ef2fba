"""Review facts with context, trends, rankings and per-listing scores."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from lodgeframe.functions.numeric import round_half_away
from lodgeframe.operators.clean import CLEAN_CTES
from lodgeframe.operators.marts import labelled, with_share
from lodgeframe.operators.stats import percentile_disc

# Score of each accepted label when averaging sentiment.
SENTIMENT_SCORES = {"positive": 1.0, "neutral": 0.0, "negative": -1.0}


def reviews_with_context(reviews: DataFrame, listings: DataFrame, hosts: DataFrame) -> DataFrame:
    """Every review with its listing's and host's descriptive columns.

    Listings are joined to hosts first (a listing-sized join), then reviews
    to that. A review of an unknown listing keeps one row with NULL context;
    a listing id present in k rows gives k rows. The review side is heavily
    skewed (one listing holds a tenth of the rows); adaptive skew-join
    handling splits that partition of the left side. Reviews stream past a
    hash table of the far smaller listings, so their texts are never sorted
    or held in memory.
    """
    listing_context = listings.select("listing_id", "listing_name", "room_type", "price", "host_id").join(
        hosts.select("host_id", "host_name", "is_superhost"), "host_id", "left"
    )
    return reviews.join(listing_context.hint("shuffle_hash"), "listing_id", "left").select(
        "listing_id", "review_date", "reviewer_name", "review_text", "sentiment",
        "listing_name", "room_type", "price", "host_id", "host_name", "is_superhost",
    )


def sentiment_trend_monthly(reviews: DataFrame) -> DataFrame:
    """Per UTC calendar month and accepted label: review count and the label's share of the month."""
    counts = (
        labelled(reviews)
        .groupBy(F.trunc(F.to_date("review_date"), "month").alias("month"), "sentiment")
        .agg(F.count(F.lit(1)).alias("nb_reviews"))
    )
    return with_share(counts, ["month"]).orderBy("month", F.desc("nb_reviews"), "sentiment")


def host_ranking(host_mart: DataFrame, top: int = 20) -> DataFrame:
    """The ``top`` host mart rows by performance index, with their 1-based rank.

    Ties are broken by host id, host name, then status (false, true, NULL).
    The sort keeps only the best rows per partition before merging, so the
    ranking window sees ``top`` rows at most.
    """
    order = [F.desc("performance_index"), F.asc_nulls_last("host_id"), F.asc_nulls_last("host_name"),
             F.asc_nulls_last("is_superhost")]
    best = host_mart.filter(F.col("performance_index").isNotNull()).orderBy(*order).limit(top)
    return best.select(
        F.row_number().over(Window.orderBy(*order)).cast("int").alias("rank"),
        "host_id", "host_name", "is_superhost", "performance_index", "total_reviews",
    )


def listing_mean_sentiment(listings: DataFrame, reviews: DataFrame) -> DataFrame:
    """Per listing id: labelled reviews and their mean sentiment (+1 positive, 0 neutral, -1 negative).

    Only the three accepted labels are scored; a listing without one has a
    NULL mean. Reviews are reduced per listing before joining the listings.
    """
    score = F.lit(None).cast("double")
    for label, value in SENTIMENT_SCORES.items():
        score = F.when(F.col("sentiment") == label, F.lit(value)).otherwise(score)
    per_listing = labelled(reviews).groupBy("listing_id").agg(
        F.count(F.lit(1)).alias("labelled_reviews"),
        F.sum(score).alias("_score"),
        F.count_if(F.col("sentiment") == "positive").alias("positive_reviews"),
        F.count_if(F.col("sentiment") == "negative").alias("negative_reviews"),
    )
    ids = listings.select("listing_id").distinct()
    return ids.join(per_listing, "listing_id", "left").select(
        "listing_id",
        F.coalesce(F.col("labelled_reviews"), F.lit(0)).alias("labelled_reviews"),
        F.coalesce(F.col("positive_reviews"), F.lit(0)).alias("positive_reviews"),
        F.coalesce(F.col("negative_reviews"), F.lit(0)).alias("negative_reviews"),
        round_half_away(F.col("_score") / F.col("labelled_reviews"), 3).alias("mean_sentiment"),
    )


def listing_popularity_score(listings: DataFrame, reviews: DataFrame, half_life_days: float = 365.0) -> DataFrame:
    """Per listing id: review volume, pace and recency combined into a popularity score.

    ``popularity_score = ln(1 + review_rows) × (0.5 + 0.5 × 2^(-days_since_last / half_life_days))``,
    where days are counted back from the latest review in the whole table, so
    a listing that stopped drawing reviews decays to half its volume score.
    ``reviews_per_month`` is the pace between a listing's first and last
    review (at least one month). Listings without reviews score 0.
    """
    per_listing = reviews.groupBy("listing_id").agg(
        F.count(F.lit(1)).alias("review_rows"),
        F.min("review_date").alias("first_review"),
        F.max("review_date").alias("last_review"),
    )
    # The table's latest review, as a scalar subquery over the per-listing rows.
    latest = per_listing.agg(F.max("last_review")).scalar()
    months = F.greatest(F.months_between("last_review", "first_review"), F.lit(0.0)) + F.lit(1.0)
    age_days = (F.unix_seconds(latest) - F.unix_seconds("last_review")).cast("double") / F.lit(86400.0)
    recency = F.pow(F.lit(0.5), age_days / F.lit(float(half_life_days)))
    scored = per_listing.select(
        "listing_id",
        "review_rows",
        round_half_away(F.col("review_rows") / months, 3).alias("reviews_per_month"),
        F.to_date("last_review").alias("last_review_date"),
        round_half_away(F.log1p("review_rows") * (F.lit(0.5) + F.lit(0.5) * recency), 4).alias("popularity_score"),
    )
    ids = listings.select("listing_id").distinct()
    return ids.join(scored, "listing_id", "left").select(
        "listing_id",
        F.coalesce(F.col("review_rows"), F.lit(0)).alias("review_rows"),
        F.coalesce(F.col("reviews_per_month"), F.lit(0.0)).alias("reviews_per_month"),
        "last_review_date",
        F.coalesce(F.col("popularity_score"), F.lit(0.0)).alias("popularity_score"),
    )


def host_portfolio_concentration(listings: DataFrame) -> DataFrame:
    """How concentrated listings are among hosts: a Lorenz-style table by portfolio size.

    Hosts (non-NULL ``host_id`` of clean listings) are sized by their
    distinct listing ids. One row per portfolio size, largest first: hosts of
    that size, their listings, and the running share of all hosts and of all
    listings held by hosts at least that large (percent, 2 decimals). The
    running sums work on the size table, whose length is bounded by the number
    of distinct portfolio sizes, not by the number of hosts.
    """
    host_listings = listings.filter(F.col("host_id").isNotNull()).select("host_id", "listing_id").distinct()
    per_host = host_listings.groupBy("host_id").agg(F.count("listing_id").alias("portfolio_size"))
    sizes = per_host.groupBy("portfolio_size").agg(F.count(F.lit(1)).alias("hosts")).withColumn(
        "listings", F.col("portfolio_size") * F.col("hosts")
    )
    running = Window.orderBy(F.desc("portfolio_size")).rowsBetween(Window.unboundedPreceding, Window.currentRow)
    everything = Window.partitionBy()
    return sizes.select(
        "portfolio_size",
        "hosts",
        "listings",
        round_half_away(F.sum("hosts").over(running) * F.lit(100.0) / F.sum("hosts").over(everything), 2)
        .alias("cumulative_host_pct"),
        round_half_away(F.sum("listings").over(running) * F.lit(100.0) / F.sum("listings").over(everything), 2)
        .alias("cumulative_listing_pct"),
    ).orderBy(F.desc("portfolio_size"))


def listing_activation_lag(listings: DataFrame, reviews: DataFrame) -> DataFrame:
    """Days from a listing's creation to its first review, per room type.

    A listing is a (listing id, room type) of the clean listings, created at
    its earliest ``created_at``; its first review is the earliest clean review
    of that id. Per room type: listings, listings with a review, the lower
    median and the mean of the days to the first review (calendar days in
    UTC). Reviews are reduced to one row per listing before the join.
    """
    first = reviews.groupBy("listing_id").agg(F.min("review_date").alias("_first_review"))
    per_listing = listings.groupBy("listing_id", "room_type").agg(F.min("created_at").alias("_created"))
    lagged = per_listing.join(first, "listing_id", "left").withColumn(
        "_lag", F.datediff(F.to_date("_first_review"), F.to_date("_created"))
    )
    return lagged.groupBy("room_type").agg(
        F.count(F.lit(1)).alias("listings"),
        F.count("_first_review").alias("reviewed_listings"),
        percentile_disc("_lag", 0.5).cast("int").alias("median_days_to_first_review"),
        F.avg("_lag").alias("mean_days_to_first_review"),
    )


def listing_review_velocity(reviews: DataFrame) -> DataFrame:
    """Per listing and month: reviews in it, in the three months ending with it, and in the three before those.

    Months without a review appear as long as either window holds one, so a
    listing that goes quiet shows its fall; none lies after the latest month with
    any review. Each (listing, month) count is dealt to the six months that
    it falls into, so no window over a listing's history is needed.
    """
    monthly = reviews.groupBy("listing_id", F.trunc("review_date", "month").alias("month")).agg(F.count(F.lit(1)).alias("n"))
    latest = monthly.agg(F.max("month")).scalar()
    dealt = monthly.select("listing_id", "n", "month", F.explode(F.sequence(F.lit(0), F.lit(5))).alias("later"))
    return (
        dealt.select("listing_id", F.add_months("month", F.col("later")).alias("month"), "later", "n")
        .filter(F.col("month") <= latest)
        .groupBy("listing_id", "month")
        .agg(
            F.sum(F.when(F.col("later") == 0, F.col("n")).otherwise(0)).alias("reviews"),
            F.sum(F.when(F.col("later") < 3, F.col("n")).otherwise(0)).alias("reviews_3m"),
            F.sum(F.when(F.col("later") >= 3, F.col("n")).otherwise(0)).alias("previous_3m"),
        )
    )


# Reference SQL.
REVIEWS_WITH_CONTEXT_SQL = f"""
WITH {CLEAN_CTES}
SELECT r.listing_id, r.review_date, r.reviewer_name, r.review_text, r.sentiment,
       l.listing_name, l.room_type, l.price, l.host_id, h.host_name, h.is_superhost
FROM clean_reviews r
LEFT JOIN clean_listings l ON r.listing_id = l.listing_id
LEFT JOIN clean_hosts h ON l.host_id = h.host_id
"""

SENTIMENT_TREND_MONTHLY_SQL = f"""
WITH {CLEAN_CTES}
SELECT month, sentiment, COUNT(*) AS nb_reviews,
       ROUND(COUNT(*) * 100.0 / SUM(COUNT(*)) OVER (PARTITION BY month), 1) AS sentiment_share_pct
FROM (SELECT CAST(date_trunc('month', review_date) AS DATE) AS month, sentiment FROM clean_reviews
      WHERE sentiment IN ('positive', 'negative', 'neutral')) r
GROUP BY month, sentiment
"""

LISTING_MEAN_SENTIMENT_SQL = f"""
WITH {CLEAN_CTES}
SELECT l.listing_id,
       COUNT(r.sentiment) AS labelled_reviews,
       COUNT(*) FILTER (WHERE r.sentiment = 'positive') AS positive_reviews,
       COUNT(*) FILTER (WHERE r.sentiment = 'negative') AS negative_reviews,
       ROUND(AVG(CASE r.sentiment WHEN 'positive' THEN 1.0 WHEN 'neutral' THEN 0.0 WHEN 'negative' THEN -1.0 END), 3)
           AS mean_sentiment
FROM (SELECT DISTINCT listing_id FROM clean_listings) l
LEFT JOIN (SELECT * FROM clean_reviews WHERE sentiment IN ('positive', 'negative', 'neutral')) r
       ON l.listing_id = r.listing_id
GROUP BY l.listing_id
"""

HOST_PORTFOLIO_CONCENTRATION_SQL = f"""
WITH {CLEAN_CTES},
per_host AS (SELECT host_id, COUNT(DISTINCT listing_id) AS portfolio_size FROM clean_listings
             WHERE host_id IS NOT NULL GROUP BY host_id),
sizes AS (SELECT portfolio_size, COUNT(*) AS hosts, portfolio_size * COUNT(*) AS listings FROM per_host
          GROUP BY portfolio_size)
SELECT portfolio_size, hosts, listings,
       ROUND(SUM(hosts) OVER (ORDER BY portfolio_size DESC) * 100.0 / SUM(hosts) OVER (), 2) AS cumulative_host_pct,
       ROUND(SUM(listings) OVER (ORDER BY portfolio_size DESC) * 100.0 / SUM(listings) OVER (), 2)
           AS cumulative_listing_pct
FROM sizes ORDER BY portfolio_size DESC
"""

LISTING_ACTIVATION_LAG_SQL = f"""
WITH {CLEAN_CTES},
first AS (SELECT listing_id, MIN(review_date) AS first_review FROM clean_reviews GROUP BY listing_id),
per_listing AS (SELECT listing_id, room_type, MIN(created_at) AS created FROM clean_listings GROUP BY ALL),
lagged AS (
  SELECT p.room_type, f.first_review,
         date_diff('day', CAST(p.created AS DATE), CAST(f.first_review AS DATE)) AS lag
  FROM per_listing p LEFT JOIN first f ON p.listing_id = f.listing_id),
ranked AS (
  SELECT *, row_number() OVER (PARTITION BY room_type ORDER BY lag) AS pos,
         COUNT(lag) OVER (PARTITION BY room_type) AS n
  FROM lagged)
SELECT room_type, COUNT(*) AS listings, COUNT(first_review) AS reviewed_listings,
       CAST(MIN(lag) FILTER (WHERE lag IS NOT NULL AND pos = CAST(ceil(n / 2.0) AS BIGINT)) AS INTEGER)
           AS median_days_to_first_review,
       AVG(lag) AS mean_days_to_first_review
FROM ranked GROUP BY room_type
"""
