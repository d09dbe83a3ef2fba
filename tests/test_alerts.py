"""Burst alerts kept by a stream against the rule applied to all reviews at once."""

from __future__ import annotations

import random
import tempfile
import uuid
from collections import Counter
from datetime import date, timedelta

from lodgeframe.schemas import REVIEWS_SCHEMA
from lodgeframe.streaming import alerts


def alerts_of(reviews: list[tuple]) -> set[tuple]:
    daily = Counter((int(listing), date.fromisoformat(day)) for listing, day, *_ in reviews)
    found = set()
    for listing, day in daily:
        week = sum(daily[listing, day - timedelta(n)] for n in range(7))
        earlier = sum(daily[listing, day - timedelta(n)] for n in range(7, 91))
        if week >= 5 and week * 4 > earlier:
            found.add((listing, day, week, earlier))
    return found


def test_late_reviews_raise_change_and_withdraw_alerts_across_restarts(spark):
    # Made up: a quiet and a busy listing with bursts, arriving in random order; the last part quietens an earlier burst.
    pick = random.Random(8)
    start = date(2020, 1, 1)
    reviews = [(str(pick.choice([1, 2, 2, 2])), str(start + timedelta(int(pick.triangular(0, 300, pick.choice([50, 200])))))) for _ in range(400)]
    reviews += [("3", "2021-03-01")] * 6
    parts = [reviews[:200], reviews[200:], [("3", "2021-02-01")] * 30 + [("2", "2020-01-03")] * 5]
    root, table = tempfile.mkdtemp(prefix="run-"), f"bursts_{uuid.uuid4().hex[:8]}"
    so_far, seen = [], []
    for n, part in enumerate(parts):
        rows = [(listing, day, "guest", "text", "positive") for listing, day in part]
        spark.createDataFrame(rows, REVIEWS_SCHEMA).repartition(2).write.parquet(f"{root}/landing/{n}")
        so_far += rows
        alerts.review_burst_stream(spark, f"{root}/landing/*", table, f"{root}/checkpoint").awaitTermination()
        seen.append({tuple(row) for row in alerts.read_alerts(spark, table).collect()})
        assert seen[-1] == alerts_of(so_far)
    assert seen[0] - seen[1] and (3, date(2021, 3, 1), 6, 0) in seen[1] - seen[2]


def test_many_listings_share_few_groups_of_state(spark):
    # Made up: more listings than groups, each with one burst.
    root, table = tempfile.mkdtemp(prefix="run-"), f"bursts_{uuid.uuid4().hex[:8]}"
    rows = [(str(listing), "2021-03-01", "guest", "text", "positive") for listing in range(1500) for _ in range(5)]
    spark.createDataFrame(rows, REVIEWS_SCHEMA).write.parquet(f"{root}/landing/0")
    query = alerts.review_burst_stream(spark, f"{root}/landing/*", table, f"{root}/checkpoint")
    query.awaitTermination()
    assert query.lastProgress["stateOperators"][0]["numRowsTotal"] <= 1024
    assert {tuple(row) for row in alerts.read_alerts(spark, table).collect()} == alerts_of(rows)
