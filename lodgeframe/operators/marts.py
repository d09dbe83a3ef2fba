"""The listing, host and room-type sentiment marts.

The marts are defined as fan-out joins (listing × host rows × review rows)
followed by a grouping. Joining raw review rows would copy every review once
per matching listing and host row and send the most reviewed listing (a tenth
of all reviews) through a single task. Instead reviews are first reduced to one
row per listing id (``listing_review_stats``), which partial aggregation
absorbs on the map side, and repeated host rows are reduced to one row per
distinct host with a multiplicity. Counts are then scaled by those
multiplicities, which gives exactly the fan-out totals while every join works
on listing- or host-sized inputs.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from lodgeframe.functions.numeric import ieee_divide, percent, round_float, round_half_away
from lodgeframe.operators.clean import CLEAN_CTES
from lodgeframe.schemas import ACCEPTED_SENTIMENTS

LISTING_KEYS = ["listing_id", "listing_name", "room_type", "price", "host_id", "host_name", "is_superhost"]
HOST_KEYS = ["host_id", "host_name", "is_superhost"]


def listing_review_stats(reviews: DataFrame) -> DataFrame:
    """Per listing id of clean reviews: all rows, named rows, positive and negative labels.

    Labels are compared exactly, so ``Positive`` counts as neither; positive
    counts can exceed named counts when names are missing.
    """
    return reviews.groupBy("listing_id").agg(
        F.count(F.lit(1)).alias("review_rows"),
        F.count("reviewer_name").alias("total_reviews"),
        F.count_if(F.col("sentiment") == "positive").alias("positive_reviews"),
        F.count_if(F.col("sentiment") == "negative").alias("negative_reviews"),
    )


def _host_groups(hosts: DataFrame) -> DataFrame:
    """Distinct host rows (id, name, status) with how many raw rows each stands for."""
    return hosts.groupBy(*HOST_KEYS).agg(F.count(F.lit(1)).alias("_host_rows"))


ZERO_DIVISION_MODES = ("null", "ieee")


def listing_metrics(listings: DataFrame, hosts: DataFrame, reviews: DataFrame,
                    zero_division: str = "null") -> DataFrame:
    """Listing mart: each listing with its host, review counts, satisfaction and price per review.

    Listings without a known host or without reviews stay. Repeated listing
    or host rows multiply review counts as the fan-out join would. Price per
    review is NULL for one named review; for none it is NULL, or with
    ``zero_division="ieee"`` the IEEE quotient (±inf, NaN for a zero price).
    """
    return listing_metrics_from_stats(listings, hosts, listing_review_stats(reviews), zero_division)


def listing_metrics_from_stats(listings: DataFrame, hosts: DataFrame, stats: DataFrame,
                               zero_division: str = "null") -> DataFrame:
    """:func:`listing_metrics` from per-listing review counts already reduced."""
    joined = (
        listings.select("listing_id", "listing_name", "room_type", "price", "host_id")
        .join(stats.select("listing_id", "total_reviews", "positive_reviews", "negative_reviews"), "listing_id", "left")
        .join(_host_groups(hosts), "host_id", "left")
    )
    weight = F.coalesce(F.col("_host_rows"), F.lit(1))
    grouped = joined.groupBy(*LISTING_KEYS).agg(
        F.sum(F.coalesce(F.col("total_reviews"), F.lit(0)) * weight).alias("total_reviews"),
        F.sum(F.coalesce(F.col("positive_reviews"), F.lit(0)) * weight).alias("positive_reviews"),
        F.sum(F.coalesce(F.col("negative_reviews"), F.lit(0)) * weight).alias("negative_reviews"),
    )
    return listing_measures(grouped, zero_division)


def _check_mode(zero_division: str) -> None:
    if zero_division not in ZERO_DIVISION_MODES:
        raise ValueError(f"zero_division must be one of {ZERO_DIVISION_MODES}, got {zero_division!r}")


def listing_measures(grouped: DataFrame, zero_division: str = "null") -> DataFrame:
    """Satisfaction and price per review from the summed counts of a listing group."""
    _check_mode(zero_division)
    n = F.col("total_reviews")
    if zero_division == "ieee":
        per_review = F.when(n != 1, ieee_divide(F.col("price"), n))
    else:
        per_review = F.when(n > 1, F.col("price").cast("double") / n.cast("double"))
    per_review = round_float(per_review.cast("float"), 2)  # the ratio is a 32-bit float already before it is rounded
    return grouped.select(
        *LISTING_KEYS,
        "total_reviews",
        "positive_reviews",
        "negative_reviews",
        percent(F.col("positive_reviews"), n, 1).alias("satisfaction_rate_pct"),
        per_review.alias("price_per_review"),
    )


def host_metrics(hosts: DataFrame, listings: DataFrame, reviews: DataFrame, zero_division: str = "null") -> DataFrame:
    """Host mart: listing count, review-weighted mean price, review counts, satisfaction, engagement, performance.

    The mean price is taken over the joined review rows, so a listing weighs
    as many times as it has reviews (once when it has none). The performance
    index is NULL for one named review; for none it is NULL, or with
    ``zero_division="ieee"`` the IEEE product (inf or NaN).
    """
    return host_metrics_from_stats(hosts, listings, listing_review_stats(reviews), zero_division)


def host_metrics_from_stats(hosts: DataFrame, listings: DataFrame, stats: DataFrame,
                            zero_division: str = "null") -> DataFrame:
    """:func:`host_metrics` from per-listing review counts already reduced (with ``review_rows``)."""
    _check_mode(zero_division)
    per_listing = (
        listings.filter(F.col("host_id").isNotNull())
        .select("host_id", "listing_id", "price")
        .join(stats, "listing_id", "left")
        .withColumn("_w", F.greatest(F.coalesce(F.col("review_rows"), F.lit(0)), F.lit(1)))
    )
    # Two explicit levels instead of a distinct count: the first shuffle is on
    # (host, listing), so the largest portfolio is spread over many tasks, and
    # the per-host step combines partially before its own shuffle.
    per_host_listing = per_listing.groupBy("host_id", "listing_id").agg(
        F.sum(F.col("price").cast("double") * F.col("_w")).alias("_price_weighted"),
        F.sum(F.when(F.col("price").isNotNull(), F.col("_w"))).alias("_price_weight"),
        F.sum(F.coalesce(F.col("total_reviews"), F.lit(0))).alias("_n"),
        F.sum(F.coalesce(F.col("positive_reviews"), F.lit(0))).alias("_pos"),
        F.sum(F.coalesce(F.col("negative_reviews"), F.lit(0))).alias("_neg"),
    )
    per_host = per_host_listing.groupBy("host_id").agg(
        F.count("listing_id").alias("_nb_listings"),
        *[F.sum(c).alias(c) for c in ["_price_weighted", "_price_weight", "_n", "_pos", "_neg"]],
    )
    joined = _host_groups(hosts).join(per_host, "host_id", "left")
    m = F.col("_host_rows")
    n = F.coalesce(F.col("_n"), F.lit(0)) * m
    pos = F.coalesce(F.col("_pos"), F.lit(0)) * m
    neg = F.coalesce(F.col("_neg"), F.lit(0)) * m
    nb = F.coalesce(F.col("_nb_listings"), F.lit(0))
    mean_price = F.when(F.col("_price_weight") > 0, F.col("_price_weighted") / F.col("_price_weight"))
    if zero_division == "ieee":
        share = ieee_divide(pos, n).cast("float").cast("double")
        performance = F.when(n != 1, round_half_away(mean_price * share, 2))
    else:
        share = (pos.cast("double") / n.cast("double")).cast("float").cast("double")
        performance = F.when(n > 1, round_half_away(mean_price * share, 2))
    return joined.select(
        *HOST_KEYS,
        nb.alias("nb_listings"),
        round_half_away(mean_price, 2).alias("avg_price"),
        n.alias("total_reviews"),
        pos.alias("positive_reviews"),
        neg.alias("negative_reviews"),
        percent(pos, n, 1).alias("satisfaction_rate_pct"),
        F.when(nb > 0, round_float(n.cast("double") / nb.cast("double"), 2)).alias("engagement_per_listing"),
        performance.alias("performance_index"),
    )


def labelled(reviews: DataFrame) -> DataFrame:
    """Reviews whose label is exactly one of the three accepted sentiments."""
    return reviews.filter(F.col("sentiment").isin(ACCEPTED_SENTIMENTS))


def with_share(counts: DataFrame, partition: list[str], count_col: str = "nb_reviews",
               share_col: str = "sentiment_share_pct") -> DataFrame:
    """Add each row's percentage of its partition's total (1 decimal).

    Applied to already grouped counts, whose row count is bounded by the
    number of groups, so the window shuffles only a handful of rows.
    """
    window = Window.partitionBy(*partition)
    return counts.withColumn(share_col, percent(F.col(count_col), F.sum(count_col).over(window), 1))


def sentiment_by_room_type(reviews: DataFrame, listings: DataFrame) -> DataFrame:
    """Review counts and within-room-type shares per room type and label.

    Reviews of unknown listings drop out; a listing id present in k listing
    rows counts each of its reviews k times.
    """
    per_listing = labelled(reviews).groupBy("listing_id", "sentiment").agg(F.count(F.lit(1)).alias("_k"))
    listing_rooms = listings.groupBy("listing_id", "room_type").agg(F.count(F.lit(1)).alias("_c"))
    counts = (
        per_listing.join(listing_rooms, "listing_id")
        .groupBy("room_type", "sentiment")
        .agg(F.sum(F.col("_k") * F.col("_c")).alias("nb_reviews"))
    )
    return with_share(counts, ["room_type"]).orderBy(
        F.asc_nulls_last("room_type"), F.desc("nb_reviews"), F.asc("sentiment")
    )


# Reference SQL: the marts as plain fan-out joins over the cleaned relations.
LISTING_REVIEW_STATS_SQL = f"""
WITH {CLEAN_CTES}
SELECT listing_id, COUNT(*) AS review_rows, COUNT(reviewer_name) AS total_reviews,
       COUNT(*) FILTER (WHERE sentiment = 'positive') AS positive_reviews,
       COUNT(*) FILTER (WHERE sentiment = 'negative') AS negative_reviews
FROM clean_reviews GROUP BY listing_id
"""
