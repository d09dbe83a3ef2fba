"""Plan shape: no Python evaluation in any batch query, filters and columns pushed to the scan."""

from __future__ import annotations

import pytest

from lodgeframe.operators import context
from lodgeframe.plans import batch

PYTHON_NODES = ("BatchEvalPython", "ArrowEvalPython", "FlatMapGroupsInPandas", "MapInPandas", "PythonUDF")

JOBS = [batch.clean_reviews, batch.listing_metrics, batch.host_metrics, batch.sentiment_by_room_type,
        batch.sentiment_by_moon_proximity, batch.moon_proximity_flags, batch.check_marts, batch.repair_csv,
        batch.column_completeness_profile, batch.price_outliers, batch.heavy_hitter_listings,
        batch.sample_reviews_stratified, batch.market_kpis]


def physical_plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize("job", JOBS, ids=[j.__name__ for j in JOBS])
def test_no_python_in_plan(spark, small_dir, job):
    plan = physical_plan(job(spark, small_dir))
    assert not any(node in plan for node in PYTHON_NODES), plan


def test_listing_filter_reaches_the_scan(spark, small_dir):
    plan = physical_plan(batch.clean_listings(spark, small_dir))
    assert "PushedFilters: [IsNotNull(id), IsNotNull(price), IsNotNull(minimum_nights), GreaterThan(minimum_nights,0)]" \
        in plan or ("IsNotNull(id)" in plan and "GreaterThan(minimum_nights,0)" in plan)


def test_marts_read_only_needed_review_columns(spark, small_dir):
    plan = physical_plan(batch.sentiment_by_room_type(spark, small_dir))
    review_scan = [line for line in plan.splitlines() if "reviews.parquet" in line]
    assert review_scan
    assert all("reviewer_name" not in line for line in review_scan)


def test_reviews_are_reduced_before_the_listing_join(spark, small_dir):
    plan = batch.listing_metrics(spark, small_dir)._jdf.queryExecution().optimizedPlan().toString()
    join_at = plan.find("Join LeftOuter")
    assert join_at >= 0
    assert "Aggregate [listing_id" in plan[join_at:]


def test_repeated_reviews_are_counted_after_the_shuffle_only(spark, small_dir):
    plan = physical_plan(batch.dedupe_reviews(spark, small_dir))
    assert plan.count("Exchange") == 1
    assert "HashAggregate" in plan and plan.rfind("HashAggregate") < plan.find("Exchange")


def test_reviews_are_not_sorted_to_find_their_listing(spark, small_dir):
    raw = batch.Raw(spark, small_dir)
    threshold = "spark.sql.autoBroadcastJoinThreshold"
    before = spark.conf.get(threshold)
    spark.conf.set(threshold, "-1")  # as for tables too large to broadcast
    try:
        plan = physical_plan(context.reviews_with_context(raw.clean_reviews, raw.clean_listings, raw.clean_hosts))
    finally:
        spark.conf.set(threshold, before)
    assert "ShuffledHashJoin [listing_id" in plan and "BuildRight" in plan
    assert "Sort [listing_id" not in plan
