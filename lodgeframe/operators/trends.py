"""Findings across all reviews: months that stand out, the effect of a full moon, and what guests complain about."""

from __future__ import annotations

import math
from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from lodgeframe.functions.numeric import percent, round_half_away
from lodgeframe.operators.marts import labelled, listing_metrics_from_stats
from lodgeframe.operators.moon import match_counts
from lodgeframe.operators.reports import filter_listings, market_by_room_type, market_kpis
from lodgeframe.schemas import ACCEPTED_SENTIMENTS

# A letter with the letters and combining marks that follow it.
TERM_PATTERN = r"\p{L}[\p{L}\p{M}]*"


def review_anomalies(reviews: DataFrame, months: int = 12, deviations: float = 3.0) -> DataFrame:
    """Monthly review counts and label shares, each judged by the ``months`` values before it.

    A value is an anomaly when it lies more than ``deviations`` sample standard
    deviations from their mean. Months without reviews count as 0 reviews and
    have no shares. The first ``months`` values of a measure are not judged.
    """
    n = F.count(F.lit(1))
    known = F.coalesce(F.col("sentiment").isin(ACCEPTED_SENTIMENTS), F.lit(False))
    monthly = reviews.groupBy(F.trunc("review_date", "month").alias("month")).agg(
        n.cast("double").alias("reviews"),
        *[(F.count_if(F.col("sentiment") == s) / n).alias(s) for s in ACCEPTED_SENTIMENTS],
        (F.count_if(~known) / n).alias("unlabelled"),
    )
    every = monthly.agg(F.min("month").alias("first"), F.max("month").alias("last")).filter("first IS NOT NULL").select(
        F.explode(F.sequence("first", "last", F.expr("INTERVAL 1 MONTH"))).alias("month"))
    measures = ["reviews", *ACCEPTED_SENTIMENTS, "unlabelled"]
    values = every.join(monthly, "month", "left").fillna(0.0, ["reviews"]).select(
        "month", F.inline(F.array(*[F.struct(F.lit(m).alias("measure"), F.col(m).alias("value")) for m in measures]))
    ).filter("value IS NOT NULL")
    before = Window.partitionBy("measure").orderBy("month").rowsBetween(-months, -1)
    away = F.abs(F.col("value") - F.col("expected"))
    return (
        values.withColumns({"expected": F.avg("value").over(before), "_spread": F.stddev_samp("value").over(before),
                            "_seen": F.count("value").over(before)})
        .filter(F.col("_seen") == months)
        .select("measure", "month", "value", "expected",
                ((away > deviations * F.col("_spread")) & (away > 1e-9)).alias("is_anomaly"))
    )


def full_moon_effect_test(reviews: DataFrame, calendar: DataFrame) -> DataFrame:
    """Chi-square test of independence between full-moon proximity and label, per year and overall (year NULL).

    Each labelled review counts once, however many calendar dates it is near.
    The statistic is NULL where fewer than two labels, or only one side, occur.
    """
    near = F.col("matches") > 0
    counted = match_counts(labelled(reviews).select("review_date", "sentiment"), calendar)
    cells = {(s, side): f"_{s}_{side}" for s in ACCEPTED_SENTIMENTS for side in ("near", "other")}
    per_year = counted.groupBy(F.year("review_date").alias("year")).agg(*[
        F.count_if((F.col("sentiment") == s) & (near if side == "near" else ~near)).alias(name)
        for (s, side), name in cells.items()])
    table = per_year.rollup("year").agg(*[F.sum(name).alias(name) for name in cells.values()])

    def total(columns: list[Column]) -> Column:
        return reduce(Column.__add__, columns)

    sides = {side: total([F.col(cells[s, side]) for s in ACCEPTED_SENTIMENTS]) for side in ("near", "other")}
    labels = {s: F.col(cells[s, "near"]) + F.col(cells[s, "other"]) for s in ACCEPTED_SENTIMENTS}
    terms = []
    for (s, side), name in cells.items():
        expected = sides[side].cast("double") * labels[s] / (sides["near"] + sides["other"])
        terms.append(F.when(expected > 0, (F.col(name) - expected) ** 2 / expected).otherwise(0.0))
    freedom = total([(count > 0).cast("int") for count in labels.values()]) - 1
    tested = (freedom > 0) & (sides["near"] > 0) & (sides["other"] > 0)
    # The tail of the distribution has a closed form for one and for two degrees of freedom.
    erfc = F.udf(math.erfc, "double")  # on one row a year
    x = F.coalesce("chi_square", F.lit(0.0))
    return table.select(
        "year", sides["near"].alias("near_reviews"), sides["other"].alias("other_reviews"),
        *[F.when(sides[side] > 0, 100.0 * F.col(cells["positive", side]) / sides[side]).alias(f"{side}_positive_pct")
          for side in sides],
        F.when(tested, total(terms)).alias("chi_square"), freedom.alias("_freedom"),
    ).withColumn("_one", erfc(F.sqrt(x / 2))).withColumn(
        "p_value", F.when(F.col("chi_square").isNotNull(), F.when(F.col("_freedom") == 1, F.col("_one")).otherwise(F.exp(-x / 2)))
    ).drop("_freedom", "_one")


def complaint_terms(reviews: DataFrame) -> DataFrame:
    """Every word of positive and negative reviews with how many of each hold it, and the difference in log odds.

    Above 0 a word marks complaints, below 0 praise. Case does not matter,
    accents do; anything but letters and their marks separates words.
    """
    judged = reviews.filter(F.col("sentiment").isin("negative", "positive")).select(
        "review_text", (F.col("sentiment") == "negative").alias("negative"))
    totals = judged.agg(F.struct(F.count_if("negative").alias("negative"), F.count_if(~F.col("negative")).alias("positive"))).scalar()
    words = F.array_distinct(F.regexp_extract_all(F.lower("review_text"), F.lit(TERM_PATTERN), F.lit(0)))
    counts = judged.select("negative", F.explode(words).alias("term")).groupBy("term").agg(
        F.count_if("negative").alias("negative_reviews"), F.count_if(~F.col("negative")).alias("positive_reviews"))

    def log_odds(kind: str) -> Column:
        held = F.col(f"{kind}_reviews")
        return F.log((held + 0.5) / (totals.getField(kind) - held + 0.5))

    return counts.withColumn("log_odds", log_odds("negative") - log_odds("positive"))


def market_by_moon_filter(listings: DataFrame, hosts: DataFrame, reviews: DataFrame, calendar: DataFrame) -> DataFrame:
    """Market figures per room type from all reviews, those near a full moon (``Yes``) and the others (``No``).

    Under ``Yes`` and ``No`` only listings with such reviews count. Reviews are
    reduced once to two rows per listing, which serve all three settings.
    """
    flagged = match_counts(reviews.select("listing_id", "review_date", "reviewer_name", "sentiment"), calendar)
    stats = flagged.groupBy("listing_id", F.when(F.col("matches") > 0, "Yes").otherwise("No").alias("near")).agg(
        F.count("reviewer_name").alias("total_reviews"),
        F.count_if(F.col("sentiment") == "positive").alias("positive_reviews"),
        F.count_if(F.col("sentiment") == "negative").alias("negative_reviews"))
    counts = ["total_reviews", "positive_reviews", "negative_reviews"]
    parts = []
    for setting in ("All", "Yes", "No"):
        own = stats if setting == "All" else stats.filter(F.col("near") == setting)
        mart = listing_metrics_from_stats(listings, hosts, own.groupBy("listing_id").agg(*[F.sum(c).alias(c) for c in counts]))
        if setting != "All":
            mart = mart.filter("total_reviews > 0")
        parts.append(mart.filter("room_type IS NOT NULL").groupBy(F.lit(setting).alias("moon_filter"), "room_type").agg(
            F.count(F.lit(1)).alias("listings"), round_half_away(F.avg("price"), 2).alias("avg_price"),
            F.sum("total_reviews").alias("reviews"), *[F.sum(c).alias(c) for c in counts[1:]]))
    return reduce(DataFrame.unionByName, parts).withColumn("satisfaction", percent(F.col("positive_reviews"), F.col("reviews"), 1))


def filtered_dashboard(listings: DataFrame, hosts: DataFrame, reviews: DataFrame, calendar: DataFrame, room_types: Sequence[str] | None = None,
                       price_range: tuple[float, float] | None = None, superhost: str = "All", moon_filter: str = "All") -> DataFrame:
    """Key figures, figures per room type and sentiment under all four filters, as (section, item, measure, value) rows.

    The first three filters are those of ``filter_listings``. ``moon_filter`` lets through all reviews, those near a full moon
    (``Yes``) or the others (``No``); under ``Yes`` and ``No`` only listings with such reviews count.
    """
    if moon_filter not in ("All", "Yes", "No"):
        raise ValueError(f"moon_filter must be All, Yes or No, got {moon_filter!r}")
    through = reviews.select("listing_id", "review_date", "reviewer_name", "sentiment")
    if moon_filter != "All":
        near = F.col("matches") > 0
        through = match_counts(through, calendar).filter(near if moon_filter == "Yes" else ~near)
    stats = through.groupBy("listing_id").agg(
        F.count("reviewer_name").alias("total_reviews"), *[F.count_if(F.col("sentiment") == s).alias(f"{s}_reviews") for s in ACCEPTED_SENTIMENTS])
    mart = listing_metrics_from_stats(listings, hosts, stats.drop("neutral_reviews"))
    if moon_filter != "All":
        mart = mart.filter("total_reviews > 0")
    shown = filter_listings(mart, room_types, price_range, superhost)

    drawn = stats.join(shown.select("listing_id").distinct(), "listing_id", "left_semi").agg(*[F.sum(f"{s}_reviews").alias(s) for s in ACCEPTED_SENTIMENTS])
    total = reduce(Column.__add__, [F.col(s) for s in ACCEPTED_SENTIMENTS])
    sentiment = drawn.select(F.inline(F.array(*[
        F.struct(F.lit(s).alias("sentiment"), F.col(s).alias("reviews"), percent(F.col(s), total, 1).alias("share")) for s in ACCEPTED_SENTIMENTS]))).filter("reviews > 0")

    def section(name: str, figures: DataFrame, item: Column) -> DataFrame:
        measures = [c for c in figures.columns if c not in ("room_type", "sentiment")]
        each = F.inline(F.array(*[F.struct(F.lit(m).alias("measure"), F.col(m).cast("double").alias("value")) for m in measures]))
        return figures.select(F.lit(name).alias("section"), item.alias("item"), each)

    return (section("kpis", market_kpis(shown), F.lit("all")).unionByName(section("room_type", market_by_room_type(shown), F.col("room_type")))
            .unionByName(section("sentiment", sentiment, F.col("sentiment"))))
