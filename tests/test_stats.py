"""Exact order statistics against brute force, and the error bounds of the sketches and samples."""

from __future__ import annotations

import math
import random

import pandas as pd
from lodgeframe.plans import batch


def listings_frame(spark, groups):
    rows = [(i, room, float(p)) for i, (room, p) in enumerate((r, p) for r, ps in groups.items() for p in ps)]
    return spark.createDataFrame(rows, "listing_id long, room_type string, price float")


def test_approx_quantiles_rank_error(spark, medium_dir):
    listings = batch.Raw(spark, medium_dir).clean_listings.toPandas()
    got = batch.approx_price_quantiles(spark, medium_dir).toPandas()
    for row in got.itertuples():
        group = listings[listings.room_type.isna()] if pd.isna(row.room_type) else listings[listings.room_type == row.room_type]
        prices = group.price.sort_values().to_numpy()
        n = len(prices)
        assert row.listings == n
        for q, value in zip([0.25, 0.5, 0.75, 0.95], [row.p25, row.p50, row.p75, row.p95]):
            assert value in set(prices)
            lo, hi = (prices < value).sum() + 1, (prices <= value).sum()
            target = q * n
            assert lo - 0.01 * n - 1 <= target <= hi + 0.01 * n + 1


def test_heavy_hitters_law(spark, medium_dir):
    reviews = batch.Raw(spark, medium_dir).clean_reviews
    n = reviews.count()
    exact = {r.listing_id: r["count"] for r in reviews.groupBy("listing_id").count().collect()}
    got = {r.listing_id: r for r in batch.heavy_hitter_listings(spark, medium_dir).collect()}
    assert {k for k, c in exact.items() if c >= 0.01 * n} <= set(got)
    assert all(exact[k] >= 0.005 * n for k in got)
    for k, r in got.items():
        assert abs(r.est_reviews - exact[k]) <= 0.001 * n
        assert abs(r.share_pct - r.est_reviews * 100 / n) < 1e-9


def test_stratified_sample_is_reproducible_and_sized(spark, medium_dir):
    first = batch.sample_reviews_stratified(spark, medium_dir)
    again = batch.sample_reviews_stratified(spark, medium_dir)
    assert sorted(map(tuple, first.collect()), key=repr) == sorted(map(tuple, again.collect()), key=repr)
    sizes = {r.sentiment: r["count"] for r in first.groupBy("sentiment").count().collect()}
    strata = {r.sentiment: r["count"] for r in batch.Raw(spark, medium_dir).clean_reviews.groupBy("sentiment").count().collect()}
    for label, n in strata.items():
        assert abs(sizes.get(label, 0) - 0.01 * n) <= 4 * math.sqrt(0.01 * n) + 2
    assert first.subtract(batch.Raw(spark, medium_dir).clean_reviews).count() == 0
