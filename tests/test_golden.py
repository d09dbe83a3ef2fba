"""The hand-worked case: every mart, report and check against values worked out by hand."""

from __future__ import annotations

import datetime as dt

import pytest

from lodgeframe.operators import clean, marts, moon, quality
from tests import fixtures as fx


@pytest.fixture(scope="module")
def layers(spark):
    h = clean.clean_hosts(fx.hosts(spark))
    raw_l = fx.listings(spark)
    l_ = clean.clean_listings(raw_l)
    r = clean.clean_reviews(fx.reviews(spark))
    c = clean.clean_calendar(fx.calendar(spark))
    lm = marts.listing_metrics(l_, h, r)
    hm = marts.host_metrics(h, l_, r)
    sr = marts.sentiment_by_room_type(r, l_)
    sm = moon.sentiment_by_moon_proximity(r, c)
    return dict(hosts=h, raw_listings=raw_l, listings=l_, reviews=r, calendar=c, lm=lm, hm=hm, sr=sr, sm=sm)


def rows(df, *cols):
    return sorted((tuple(r[c] for c in cols) for r in df.collect()), key=repr)


def test_cleaning_counts(layers):
    assert layers["hosts"].count() == 5
    assert sorted(r.listing_id for r in layers["listings"].collect()) == [10, 11, 12, 13, 14]
    assert layers["reviews"].count() == 7


def test_listing_mart(layers):
    got = rows(layers["lm"], "listing_id", "total_reviews", "positive_reviews", "negative_reviews",
               "satisfaction_rate_pct", "price_per_review")
    assert got == sorted([
        (10, 2, 3, 0, 150.0, 50.0),
        (11, 0, 0, 0, None, None),
        (12, 1, 0, 1, 0.0, None),
        (13, 0, 0, 0, None, None),
        (14, 2, 0, 0, 0.0, 30.0),
    ], key=repr)


def test_host_mart(layers):
    got = rows(layers["hm"], "host_id", "nb_listings", "avg_price", "total_reviews", "positive_reviews",
               "negative_reviews", "satisfaction_rate_pct", "engagement_per_listing", "performance_index")
    assert got == sorted([
        (1, 2, 85.0, 2, 3, 0, 150.0, 1.0, 127.5),
        (2, 1, 80.0, 1, 0, 1, 0.0, 1.0, None),
        (3, 1, 20.0, 0, 0, 0, None, 0.0, None),
        (4, 0, None, 0, 0, 0, None, None, None),
        (5, 0, None, 0, 0, 0, None, None, None),
    ], key=repr)


def test_sentiment_marts(layers):
    assert [tuple(r) for r in layers["sr"].collect()] == [
        ("Entire home", "positive", 3, 75.0), ("Entire home", "negative", 1, 25.0), ("Private room", "neutral", 1, 100.0)
    ]
    assert [tuple(r) for r in layers["sm"].collect()] == [
        (0, "negative", 1, 50.0), (0, "neutral", 1, 50.0), (1, "positive", 3, 75.0), (1, "negative", 1, 25.0)
    ]


def test_quality_checks(layers):
    assert tuple(quality.host_key_uniqueness(layers["hosts"]).first()) == (5, 5)
    assert quality.hosts_without_listings(layers["hosts"], layers["raw_listings"]).first()[0] == 1
    assert tuple(quality.minimum_nights_profile(layers["listings"]).first()) == (1, 3, 1.6)
    assert [tuple(r) for r in quality.duplicate_reviews(layers["reviews"]).collect()] == [
        (10, dt.datetime(2024, 1, 22), "Kim", 2)
    ]
    checks = quality.check_marts(layers["lm"], layers["hm"], layers["sr"], layers["sm"]).collect()
    assert len(checks) == 14
    failing = [(r.relation, r.column, r.check, r.failures) for r in checks if not r.passed]
    assert failing == [("host_metrics", "is_superhost", "not_null", 1)]


def test_ieee_zero_division(layers):
    import math

    lm = marts.listing_metrics(layers["listings"], layers["hosts"], layers["reviews"], zero_division="ieee")
    got = {r.listing_id: r.price_per_review for r in lm.collect()}
    assert got[10] == 50.0 and got[12] is None and got[14] == 30.0
    assert math.isinf(got[11]) and math.isinf(got[13])
    hm = marts.host_metrics(layers["hosts"], layers["listings"], layers["reviews"], zero_division="ieee")
    perf = {r.host_id: r.performance_index for r in hm.collect()}
    assert perf[1] == 127.5 and perf[2] is None and math.isnan(perf[3]) and perf[4] is None
