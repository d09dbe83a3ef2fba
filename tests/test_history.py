"""Listings and reviews over time, and the price model, against plain Python and numpy."""

from __future__ import annotations

import itertools
import math
import random
from collections import defaultdict
from datetime import datetime, timedelta
from decimal import Decimal

import numpy as np
import pytest

from lodgeframe.operators import guest_sketches, history, price_model
from lodgeframe.plans import batch
from lodgeframe.session import new_work_path
from tests import fixtures

REVIEW = "listing_id long, review_date timestamp, reviewer_name string, review_text string, sentiment string"


def cheapest_division(counts: list[int], good: list[int]) -> list[int]:
    """Try every division into periods."""
    n, share = sum(counts), sum(good) / sum(counts)
    if n < 20 or share in (0, 1):
        return [0]
    best = None
    for size in range(len(counts)):
        for changes in itertools.combinations(range(1, len(counts)), size):
            cuts = [0, *changes, len(counts)]
            parts = [(sum(counts[a:b]), sum(good[a:b])) for a, b in zip(cuts, cuts[1:])]
            if min(k for k, _ in parts) >= 10:
                cost = sum(g * (1 - g / k) for k, g in parts) / (share * (1 - share)) + 2 * math.log(n) * size
                if best is None or cost < best[0] - 1e-9:
                    best = (cost, [0, *changes])
    return best[1]


def test_periods_equal_exhaustive_search():
    pick = random.Random(4)
    several = 0
    for _ in range(150):
        counts = [pick.randint(1, 25) for _ in range(pick.randint(1, 10))]
        turn = pick.randrange(len(counts))
        good = [sum(pick.random() < (0.95 if month < turn else 0.2) for _ in range(n)) for month, n in enumerate(counts)]
        found = history.best_periods(np.array(counts), np.array(good))
        assert found == cheapest_division(counts, good)
        several += len(found) > 1
    assert several > 20
    same = np.full(8, 10)  # ties: the earliest of equally good changes
    assert history.best_periods(same, np.array([10, 10, 5, 0, 0, 5, 10, 10])) == cheapest_division([10] * 8, [10, 10, 5, 0, 0, 5, 10, 10])


def test_change_points_cover_every_labelled_review(spark, small_dir):
    reviews = batch.Raw(spark, small_dir).clean_reviews
    periods = batch.sentiment_change_points(spark, small_dir).collect()
    counted, monthly = defaultdict(int), defaultdict(lambda: defaultdict(lambda: [0, 0]))
    for r in reviews.filter("sentiment IN ('positive', 'neutral', 'negative')").collect():
        cell = monthly[r.listing_id][r.review_date.date().replace(day=1)]
        cell[0] += 1
        cell[1] += r.sentiment == "positive"
    for p in periods:
        own = [cell for month, cell in monthly[p.listing_id].items() if p.from_month <= month <= p.to_month]
        assert p.reviews == sum(n for n, _ in own) and p.positive_share == pytest.approx(sum(g for _, g in own) / p.reviews)
        counted[p.listing_id] += p.reviews
    assert counted == {listing: sum(n for n, _ in months.values()) for listing, months in monthly.items()}
    assert history.sentiment_change_points(spark.createDataFrame([], REVIEW)).count() == 0


def test_price_follows_the_snapshots(spark):
    # Made up: a change within a month, one at the very time of a review, two scrapes of one change, and a price removed.
    day = lambda month, n, hour=0: datetime(2020, month, n, hour)
    snapshots = [(1, day(1, 5), day(2, 1), 10), (1, day(1, 20), day(2, 1), 20), (1, day(1, 20), day(2, 2), 30), (1, day(6, 1), day(6, 2), None),
                 (2, day(3, 1), day(3, 1), 5), (None, day(1, 1), day(1, 1), 1)]
    snapshots = [(*row[:3], row[3] and Decimal(row[3])) for row in snapshots]
    listings = spark.createDataFrame(snapshots, "id long, updated_at timestamp, last_scraped timestamp, price decimal(18,3)")
    asked = [(1, day(1, 4), None, None), (1, day(1, 5), (1, 5), 10), (1, day(1, 19, 23), (1, 5), 10), (1, day(1, 20), (1, 20), 30),
             (1, day(5, 1), (1, 20), 30), (1, day(7, 1), (6, 1), None), (2, day(2, 1), None, None), (3, day(2, 1), None, None)]
    reviews = spark.createDataFrame([(i, at, str(n), "x", None) for n, (i, at, _, _) in enumerate(asked)], REVIEW)
    got = {int(r.reviewer_name): (r.price_since, r.price) for r in history.review_price_at_date(reviews, listings).collect()}
    assert got == {n: (since and day(*since), price) for n, (_, _, since, price) in enumerate(asked)}


def test_price_drivers_equal_numpy(spark, medium_dir, monkeypatch):
    tables = []
    monkeypatch.setattr(price_model, "price_drivers", lambda *given: tables.extend(given) or price_drivers(*given))
    got = {r.term: (r.coefficient, r.std_error) for r in batch.price_drivers(spark, medium_dir).collect()}
    listings, hosts, reviews = (table.collect() for table in tables)
    status, drawn = {h.host_id: h.is_superhost for h in hosts}, defaultdict(int)
    for r in reviews:
        drawn[r.listing_id] += 1
    rows = [r for r in listings if r.room_type is not None and r.price > 0]
    kinds = sorted({r.room_type for r in rows})
    x = np.array([[1, *(r.room_type == k for k in kinds[1:]), bool(status.get(r.host_id)), math.log(r.minimum_nights), math.log1p(drawn[r.listing_id])]
                  for r in rows], dtype=float)
    y = np.log([r.price for r in rows])
    fitted, left, *_ = np.linalg.lstsq(x, y)
    errors = np.sqrt(np.diag(np.linalg.inv(x.T @ x)) * left[0] / (len(rows) - x.shape[1]))
    terms = ["intercept", *(f"room_type={k}" for k in kinds[1:]), "superhost", "minimum_nights", "reviews"]
    assert list(got) == terms
    assert np.allclose([got[t] for t in terms], np.column_stack([fitted, errors]), rtol=1e-6, atol=1e-9)


price_drivers = price_model.price_drivers


def test_price_drivers_counts_distinct_reviews_without_moving_their_texts(spark, tmp_path, monkeypatch):
    # Made up: repeats, missing names and labels, and long texts that differ in one letter, in case or in a space at the end.
    text = "A quiet flat near the river, with a kind host. " * 9
    rows = [(listing, "2024-01-22", name, words, label) for listing in ("10", "12") for name in ("Kim", None) for label in ("positive", None)
            for words in (text, text, text + "!", text + "?", text.upper(), text + " ", "ok", "\t", " ", "", None)]
    for name, table in (("reviews", fixtures.reviews(spark, rows)), ("listings", fixtures.listings(spark)), ("hosts", fixtures.hosts(spark))):
        table.write.parquet(f"{tmp_path}/{name}.parquet")
    given = []
    monkeypatch.setattr(price_model, "price_drivers", lambda *tables: given.extend(tables))
    batch.price_drivers(spark, str(tmp_path))
    counted = [sorted(map(tuple, reviews.groupBy("listing_id").count().collect())) for reviews in (given[2], batch.dedupe_reviews(spark, str(tmp_path)))]
    assert counted[0] == counted[1] == [(10, 28), (12, 28)]
    assert max(len(row.review_text) for row in given[2].collect()) == 16


def test_price_drivers_without_enough_data(spark):
    listings = spark.createDataFrame([(n, "Shared room", 2, 1, 10.0 + n) for n in range(9)],
                                     "listing_id long, room_type string, minimum_nights int, host_id long, price float")
    hosts = spark.createDataFrame([(1, True)], "host_id long, is_superhost boolean")
    for given in (listings, listings.limit(0)):
        rows = price_drivers(given, hosts, spark.createDataFrame([], REVIEW)).collect()
        assert [r.term for r in rows] == ["intercept", "superhost", "minimum_nights", "reviews"]
        assert {(r.coefficient, r.std_error) for r in rows} == {(None, None)}


def test_guest_summaries(spark, medium_dir):
    raw = batch.Raw(spark, medium_dir)
    guests = defaultdict(set)
    rooms = defaultdict(set)
    for r in raw.clean_listings.select("listing_id", "room_type").collect():
        rooms[r.listing_id].add(r.room_type)
    for r in raw.clean_reviews.filter("reviewer_name IS NOT NULL").select("listing_id", "review_date", "reviewer_name").collect():
        for room in rooms.get(r.listing_id, ()):
            guests[room, r.review_date.year * 12 + r.review_date.month - 1].add(r.reviewer_name)
    rows = batch.reviewer_sketch_rollup(spark, medium_dir).collect()
    assert {(r.room_type, r.month.year * 12 + r.month.month - 1) for r in rows} == set(guests) and len(rows) == len(guests)
    off = []
    for r in rows:
        month = r.month.year * 12 + r.month.month - 1
        year = set().union(*(guests.get((r.room_type, month - n), ()) for n in range(12)))
        for estimate, exact in ((r.reviewers, len(guests[r.room_type, month])), (r.reviewers_12m, len(year))):
            assert abs(estimate - exact) <= max(2, 0.1 * exact)
            off.append(abs(estimate - exact) > max(1, 0.05 * exact))
    assert sum(off) <= 0.05 * len(off)


def test_adding_the_same_reviews_changes_no_summary(spark):
    reviews = spark.createDataFrame([(n % 3, datetime(2020, 1, 1) + timedelta(days=9 * n), f"guest {n % 40}", "x", None) for n in range(300)], REVIEW)
    listings = spark.createDataFrame([(0, "a"), (1, None), (1, None), (2, "a")], "listing_id long, room_type string")
    path = new_work_path(spark, "summaries")
    answers = []
    for _ in range(2):
        guest_sketches.add_reviews(path, reviews, listings)
        answers.append(sorted(map(str, guest_sketches.guests_by_month(spark.read.parquet(path)).collect())))
    assert answers[0] == answers[1]
