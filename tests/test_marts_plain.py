"""The marts and the reports on them, worked out row by row in plain Python from the cleaned tables."""

from __future__ import annotations

import math
from collections import Counter, defaultdict
from datetime import datetime, timedelta
from statistics import fmean

import numpy as np
import pytest
from pyspark.sql import functions as F

from lodgeframe.functions.numeric import round_float
from lodgeframe.operators import marts
from lodgeframe.plans import batch

LABELS = ("positive", "negative", "neutral")


def half_away(x: float | None, digits: int) -> float | None:
    if x is None:
        return None
    scaled = x * 10 ** digits
    return math.copysign(math.floor(abs(scaled) + 0.5), scaled) / 10 ** digits


def share(part: int, whole: int) -> float | None:
    return half_away(part * 100 / whole, 1) if whole else None


class Plain:
    """The cleaned tables as lists, with each mart computed by loops."""

    def __init__(self, spark, folder: str) -> None:
        raw = batch.Raw(spark, folder)
        self.hosts, self.listings = raw.clean_hosts.collect(), raw.clean_listings.collect()
        self.reviews = raw.clean_reviews.select("listing_id", "review_date", "reviewer_name", "sentiment").collect()
        self.moons = [r.full_moon_date for r in raw.clean_calendar.collect() if r.full_moon_date]
        self.of_listing = defaultdict(list)
        for r in self.reviews:
            self.of_listing[r.listing_id].append(r)

    def listing_metrics(self) -> list[tuple]:
        groups = defaultdict(list)
        for one in self.listings:
            hosts = [h for h in self.hosts if one.host_id is not None and h.host_id == one.host_id] or [None]
            for h in hosts:
                key = (one.listing_id, one.listing_name, one.room_type, one.price, one.host_id,
                       h and h.host_name, h and h.is_superhost)
                groups[key] += self.of_listing[one.listing_id]
        out = []
        for key, rows in groups.items():
            n = sum(r.reviewer_name is not None for r in rows)
            labels = Counter(r.sentiment for r in rows)
            each = float(np.float32(half_away(float(np.float32(key[3] / n)), 2))) if n > 1 and key[3] is not None else None
            out.append((*key, n, labels["positive"], labels["negative"], share(labels["positive"], n), each))
        return out

    def host_metrics(self) -> list[tuple]:
        groups = defaultdict(lambda: ([], [], set()))
        own = defaultdict(list)
        for one in self.listings:
            own[one.host_id].append(one)
        for h in self.hosts:
            rows, prices, ids = groups[(h.host_id, h.host_name, h.is_superhost)]
            for one in own[h.host_id]:
                found = self.of_listing[one.listing_id]
                rows += found
                prices += [one.price] * max(1, len(found))
                ids.add(one.listing_id)
        out = []
        for key, (rows, prices, ids) in groups.items():
            n = sum(r.reviewer_name is not None for r in rows)
            labels = Counter(r.sentiment for r in rows)
            mean = fmean(prices) if prices else None
            index = half_away(mean * float(np.float32(labels["positive"] / n)), 2) if n > 1 else None
            engagement = float(np.float32(half_away(n / len(ids), 2))) if ids else None
            out.append((*key, len(ids), half_away(mean, 2), n, labels["positive"], labels["negative"],
                        share(labels["positive"], n), engagement, index))
        return out

    @staticmethod
    def shares(groups: list) -> list[tuple]:
        counts, totals = Counter(groups), Counter(g for g, _ in groups)
        return [(g, label, n, share(n, totals[g])) for (g, label), n in counts.items()]

    def sentiment_by_room_type(self) -> list[tuple]:
        rooms = defaultdict(list)
        for one in self.listings:
            rooms[one.listing_id].append(one.room_type)
        return self.shares([(room, r.sentiment) for r in self.reviews if r.sentiment in LABELS for room in rooms[r.listing_id]])

    def sentiment_by_moon_proximity(self) -> list[tuple]:
        middle = [datetime(d.year, d.month, d.day) for d in self.moons]
        near = [sum(abs(r.review_date - m) <= timedelta(days=3) for m in middle) for r in self.reviews]
        return self.shares([(int(k > 0), r.sentiment) for r, k in zip(self.reviews, near) if r.sentiment in LABELS
                            for _ in range(max(1, k))])


def same(got, expected) -> None:
    """Equal rows as multisets; numbers may differ where a sum ends within rounding error of a half."""
    def key(row):
        return repr([f"{x:.4g}" if isinstance(x, float) else x for x in row])

    got, expected = sorted(map(tuple, got), key=key), sorted(expected, key=key)
    assert len(got) == len(expected)
    for a, b in zip(got, expected):
        assert all(x == y or isinstance(x, float) and y is not None and abs(x - y) <= 1e-9 * max(1, abs(y)) for x, y in zip(a, b)), (a, b)


@pytest.fixture(scope="module", params=["small_dir", "odd_dir"])
def tables(request, spark):
    folder = request.getfixturevalue(request.param)
    return folder, Plain(spark, folder)


@pytest.mark.parametrize("mart", ["listing_metrics", "host_metrics", "sentiment_by_room_type", "sentiment_by_moon_proximity"])
def test_mart(spark, tables, mart):
    folder, plain = tables
    same(getattr(batch, mart)(spark, folder).collect(), getattr(plain, mart)())


def test_reports_on_the_listing_mart(spark, tables):
    folder, _ = tables
    mart = batch.listing_metrics(spark, folder).collect()
    shown = [r for r in mart if r.room_type is not None and r.price is not None]
    kpis = batch.market_kpis(spark, folder).first()
    assert kpis.listings == len({r.listing_id for r in shown}) and kpis.reviews == sum(r.total_reviews for r in shown)
    assert kpis.avg_price == pytest.approx(fmean(r.price for r in shown), abs=0.0051)
    assert kpis.revenue_potential == pytest.approx(fmean(r.price for r in shown) * fmean(r.total_reviews for r in shown), abs=0.0051)
    assert {r.room_type: r.listings for r in batch.market_by_room_type(spark, folder).collect()} == Counter(r.room_type for r in shown)
    assert {r.room_type for r in batch.room_type_options(spark, folder).collect()} == {r.room_type for r in mart}
    prices = [r.price for r in mart if r.price is not None]
    assert tuple(batch.price_bounds(spark, folder).first()) == (min(prices), max(prices))
    repeated = {i: n for i, n in Counter(r.listing_id for r in mart).items() if n > 1 and i is not None}
    assert {r[0]: r[1] for r in batch.check_unique(spark, folder).collect()} == repeated


def test_reports_on_the_host_mart(spark, tables):
    folder, _ = tables
    mart = batch.host_metrics(spark, folder).collect()
    for row in batch.host_segments(spark, folder).collect():
        own = [r for r in mart if r.is_superhost == row.is_superhost]
        assert row.hosts == len({r.host_id for r in own})
        assert row.satisfaction == share(sum(r.positive_reviews for r in own), sum(r.total_reviews for r in own))
    best = sorted((r.performance_index for r in mart if r.performance_index is not None), reverse=True)[:20]
    assert [r.performance_index for r in batch.host_ranking(spark, folder).collect()] == best
    assert batch.check_not_null(spark, folder).count() == sum(r.is_superhost is None for r in mart)


def test_review_velocity(spark, tables):
    folder, plain = tables
    months = Counter((r.listing_id, 12 * r.review_date.year + r.review_date.month - 1) for r in plain.reviews)
    latest = max(m for _, m in months)
    expected = {}
    for listing, month in {(i, m + k) for i, m in months for k in range(6) if m + k <= latest}:
        counts = [months[(listing, month - k)] for k in range(6)]
        expected[(listing, month)] = (counts[0], sum(counts[:3]), sum(counts[3:]))
    got = {(r.listing_id, 12 * r.month.year + r.month.month - 1): tuple(r)[2:]
           for r in batch.listing_review_velocity(spark, folder).collect()}
    assert got == expected


def test_rounds_before_narrowing(spark):
    row = spark.range(1).select(round_float(F.lit(401.0) / F.lit(40.0), 2), round_float(F.lit(26.75) / F.lit(10.0), 2)).first()
    assert [round(x, 4) for x in row] == [half_away(401 / 40, 2), half_away(2.675, 2)]


def test_price_per_review_is_narrowed_before_rounding(spark):
    counts = [(1, 26.75, 10), (2, 11.25, 50), (3, 30.0, 4), (4, 30.0, 1)]
    rows = [(i, None, None, price, None, None, None, n, 0, 0) for i, price, n in counts]
    grouped = spark.createDataFrame(rows, "listing_id long, listing_name string, room_type string, price float, host_id long, host_name string, "
                                          "is_superhost boolean, total_reviews long, positive_reviews long, negative_reviews long")
    got = [r.price_per_review and round(r.price_per_review, 4) for r in marts.listing_measures(grouped).orderBy("listing_id").collect()]
    assert got == [2.67, 0.22, 7.5, None]
