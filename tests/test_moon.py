"""The full-moon band: edges, overlapping dates, nearest date, and the shape of the join plan."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import functions as F

from lodgeframe.operators import moon
from tests import fixtures as fx


def reviews_at(spark, times):
    rows = [(1, t, "guest", "ok", "positive") for t in times]
    return spark.createDataFrame(rows, "listing_id long, review_date timestamp, reviewer_name string, "
                                       "review_text string, sentiment string")


def test_band_edges(spark):
    cal = fx.calendar(spark, [dt.date(2024, 1, 25)])
    times = [
        dt.datetime(2024, 1, 21, 23, 59, 59),  # just before the band
        dt.datetime(2024, 1, 22, 0, 0, 0),  # lower edge, inside
        dt.datetime(2024, 1, 28, 0, 0, 0),  # upper edge, inside
        dt.datetime(2024, 1, 28, 0, 0, 1),  # just after
        dt.datetime(2024, 1, 28, 12, 0, 0),  # noon on day +3, outside
    ]
    got = [r.matches for r in moon.match_counts(reviews_at(spark, times), cal).orderBy("review_date").collect()]
    assert got == [0, 1, 1, 0, 0]


def test_repeated_and_overlapping_dates_count_each_match(spark):
    cal = fx.calendar(spark, [dt.date(2024, 1, 25), dt.date(2024, 1, 25), dt.date(2024, 1, 26)])
    times = [dt.datetime(2024, 1, 28, 0, 0), dt.datetime(2024, 1, 29, 0, 0), dt.datetime(2024, 1, 28, 6, 0)]
    got = [r.matches for r in moon.match_counts(reviews_at(spark, times), cal).orderBy("review_date").collect()]
    assert got == [3, 1, 1]
    shares = moon.sentiment_by_moon_proximity(reviews_at(spark, times), cal).collect()
    assert [(r.is_near_full_moon, r.nb_reviews) for r in shares] == [(1, 5)]


def test_nearest_date_prefers_the_earlier_on_a_tie(spark):
    cal = fx.calendar(spark, [dt.date(2024, 1, 10), dt.date(2024, 1, 20)])
    expected = {
        dt.datetime(2023, 6, 1): dt.date(2024, 1, 10),  # before the first date
        dt.datetime(2024, 1, 15): dt.date(2024, 1, 10),  # exactly between: the earlier
        dt.datetime(2024, 1, 15, 0, 0, 1): dt.date(2024, 1, 20),  # one second past the middle
        dt.datetime(2024, 1, 20, 23): dt.date(2024, 1, 20),
        dt.datetime(2025, 6, 1): dt.date(2024, 1, 20),  # after the last date
    }
    got = moon.moon_proximity_flags(reviews_at(spark, list(expected)), cal).collect()
    assert {r.review_date: r.nearest_full_moon for r in got} == expected


def test_band_join_is_an_equi_join(spark, small_dir):
    from lodgeframe.plans import batch

    plan = batch.sentiment_by_moon_proximity(spark, small_dir)._jdf.queryExecution().executedPlan().toString()
    assert "NestedLoopJoin" not in plan and "CartesianProduct" not in plan
    assert "BroadcastHashJoin" in plan or "BroadcastExchange" in plan


def test_day_table_is_bounded_by_the_calendar(spark):
    cal = fx.calendar(spark, [dt.date(2024, 1, 25), dt.date(2024, 2, 24)])
    assert moon.moon_day_table(cal).count() == 14
    assert moon.moon_day_table(cal).agg(F.sum("cover"), F.sum("edge")).first() == (12, 2)
