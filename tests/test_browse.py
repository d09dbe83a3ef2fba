"""Free filters on any table, and the dashboard under all filters, against plain Python."""

from __future__ import annotations

from collections import Counter, defaultdict
from datetime import UTC, datetime

import pytest

from lodgeframe.operators import browse, moon, trends
from lodgeframe.plans import batch

# Made up: quotes and wildcards that must stand for themselves, NULLs and repeats.
ROWS = [(1, "50% off", 1.5), (2, "it's \"here\"", 2.5), (3, "IT'S Here", None), (4, None, 0.0), (4, None, 0.0), (5, "50 off", -1.0), (None, "a_b", 9.0), (6, "aXb", 9.0)]


@pytest.mark.parametrize("conditions, kept", [
    ([], range(8)), ([("name", "contains", "0% O")], [0]), ([("name", "contains", "it's")], [1, 2]), ([("name", "=", "it's \"here\"")], [1]),
    ([("name", "contains", "a_B")], [6]), ([("name", "is null", None)], [3, 4]), ([("name", "≠", "50 off")], [0, 1, 2, 6, 7]),
    ([("id", "in", [1, 5, 99])], [0, 5]), ([("id", "in", [])], []), ([("price", "≥", 0), ("price", "<", 2)], [0, 3, 4]),
    ([("price", "≤", 0), ("id", ">", 4)], [5]),
])
def test_conditions(spark, conditions, kept):
    relations = {"rooms": spark.createDataFrame(ROWS, "id long, name string, price double")}
    for order in (conditions, conditions[::-1]):
        assert Counter(map(tuple, browse.browse(relations, "rooms", order).collect())) == Counter(ROWS[n] for n in kept)


@pytest.mark.parametrize("name, condition", [("other", ("id", "=", 1)), ("rooms", ("size", "=", 1)), ("rooms", ("id", "like", 1))])
def test_unknown_names_are_refused(spark, name, condition):
    with pytest.raises(ValueError):
        browse.browse({"rooms": spark.createDataFrame(ROWS, "id long, name string, price double")}, name, [condition])


def test_example_search(spark, medium_dir):
    since = datetime(2020, 1, 1, tzinfo=UTC).replace(tzinfo=None)
    every = batch.Raw(spark, medium_dir).clean_reviews.collect()
    expected = Counter(r for r in every if r.review_date >= since and r.sentiment in ("negative", "neutral") and 'the "sea view"' in r.review_text.lower())
    assert Counter(batch.browse_tables(spark, medium_dir).collect()) == expected


@pytest.mark.parametrize("moon_filter", ["All", "Yes", "No"])
def test_dashboard_under_all_filters(spark, small_dir, moon_filter):
    raw = batch.Raw(spark, small_dir)
    near = {True: "Yes", False: "No"}
    let_through = [r for r in moon.moon_proximity_flags(raw.clean_reviews, raw.clean_calendar).collect()
                   if moon_filter in ("All", near[bool(r.is_near_full_moon)])]
    per_listing = defaultdict(Counter)
    for r in let_through:
        per_listing[r.listing_id].update({"all": r.reviewer_name is not None, r.sentiment: 1})
    mart = [r for r in raw.listing_metrics.collect() if r.room_type in ("Entire home", "Private room") and 20 <= r.price <= 300
            and (moon_filter == "All" or per_listing[r.listing_id]["all"] > 0)]
    shown = {r.listing_id for r in mart}
    got = {(r.section, r.item, r.measure): r.value for r in trends.filtered_dashboard(
        raw.clean_listings, raw.clean_hosts, raw.clean_reviews, raw.clean_calendar, ["Entire home", "Private room"], (20, 300), "All", moon_filter).collect()}
    assert got["kpis", "all", "listings"] == len(shown)
    assert got["kpis", "all", "avg_price"] == pytest.approx(sum(r.price for r in mart) / len(mart), abs=0.006)
    assert {(item, value) for (section, item, measure), value in got.items() if (section, measure) == ("room_type", "listings")} == set(
        Counter(r.room_type for r in mart).items())
    labels = Counter(r.sentiment for r in let_through if r.listing_id in shown and r.sentiment in ("positive", "neutral", "negative"))
    assert {item: value for (section, item, measure), value in got.items() if (section, measure) == ("sentiment", "reviews")} == labels


def test_dashboard_without_matches(spark, small_dir):
    raw = batch.Raw(spark, small_dir)
    rows = trends.filtered_dashboard(raw.clean_listings, raw.clean_hosts, raw.clean_reviews, raw.clean_calendar, ["no such type"], (1, 2)).collect()
    assert {(r.section, r.measure, r.value) for r in rows} == {
        ("kpis", m, 0.0 if m == "listings" else None) for m in ("listings", "avg_price", "reviews", "satisfaction", "revenue_potential")}
