"""Findings across reviews, current marts, table checks and added exports, against plain Python on whole small tables."""

from __future__ import annotations

import math
import re
import unicodedata
from collections import Counter
from datetime import datetime

import pytest
from pyspark.sql import functions as F

from lodgeframe.operators import marts, moon, trends
from lodgeframe.plans import batch, workflows
from lodgeframe.sources import store

REVIEW = "listing_id long, review_date timestamp, reviewer_name string, review_text string, sentiment string"


def rows(df):
    return sorted(map(tuple, df.collect()), key=repr)


def test_anomalies(spark):
    # Made-up months: ten or eleven reviews each, none in the fifth, fifty in the fourteenth.
    sizes = [10, 11, 10, 11, 0, 10, 11, 10, 11, 10, 11, 10, 11, 50]
    made = [(1, datetime(2020 + m // 12, m % 12 + 1, 3), None, "x", "positive" if i else None)
            for m, n in enumerate(sizes) for i in range(n)]
    got = {(r.measure, r.month.month): r for r in trends.review_anomalies(spark.createDataFrame(made, REVIEW)).collect()}
    assert len(got) == 2 + 4 * 1
    assert not got["reviews", 1].is_anomaly and got["reviews", 2].is_anomaly
    assert got["reviews", 1].expected == pytest.approx(sum(sizes[:12]) / 12)
    assert got["positive", 2].value == pytest.approx(49 / 50) and got["unlabelled", 2].value == pytest.approx(1 / 50)
    assert not got["neutral", 2].is_anomaly
    assert trends.review_anomalies(spark.createDataFrame([], REVIEW)).count() == 0


def test_moon_effect(spark, small_dir):
    raw = batch.Raw(spark, small_dir)
    flags = moon.moon_proximity_flags(raw.clean_reviews, raw.clean_calendar).collect()
    cells = Counter((r.review_date.year, r.is_near_full_moon, r.sentiment) for r in flags
                    if r.sentiment in ("positive", "neutral", "negative"))
    got = {r.year: r for r in batch.full_moon_effect_test(spark, small_dir).collect()}
    assert set(got) == {None} | {year for year, _, _ in cells}
    for year, row in got.items():
        table = Counter()
        for (y, near, label), n in cells.items():
            if year in (None, y):
                table[near, label] += n
        sides = [sum(n for (near, _), n in table.items() if near == side) for side in (1, 0)]
        labels = Counter()
        for (_, label), n in table.items():
            labels[label] += n
        assert [row.near_reviews, row.other_reviews] == sides
        if len(labels) < 2 or 0 in sides:
            assert row.chi_square is None and row.p_value is None
            continue
        expected = {(near, s): sides[1 - near] * labels[s] / sum(sides) for near in (0, 1) for s in labels}
        x = sum((table[k] - e) ** 2 / e for k, e in expected.items())
        assert row.chi_square == pytest.approx(x)
        assert row.p_value == pytest.approx(math.exp(-x / 2) if len(labels) == 3 else math.erfc(math.sqrt(x / 2)))


def test_complaint_terms(spark, small_dir):
    reviews = batch.Raw(spark, small_dir).clean_reviews.select("review_text", "sentiment").collect()
    held, totals = Counter(), Counter()
    for text, label in reviews:
        if label in ("positive", "negative"):
            totals[label] += 1
            kinds = "".join("L" if (k := unicodedata.category(c)[0]) == "L" else "M" if k == "M" else " " for c in text.lower())
            held.update((text.lower()[m.start():m.end()], label) for m in
                        {text.lower()[m.start():m.end()]: m for m in re.finditer("L[LM]*", kinds)}.values())
    got = {r.term: r for r in batch.complaint_terms(spark, small_dir).collect()}
    assert set(got) == {term for term, _ in held}
    for term, row in got.items():
        a, b = held[term, "negative"], held[term, "positive"]
        odds = math.log((a + 0.5) / (totals["negative"] - a + 0.5)) - math.log((b + 0.5) / (totals["positive"] - b + 0.5))
        assert (row.negative_reviews, row.positive_reviews, row.log_odds) == (a, b, pytest.approx(odds))


def test_moon_filter(spark, small_dir):
    raw = batch.Raw(spark, small_dir)
    got = {(r.moon_filter, r.room_type): r for r in batch.market_by_moon_filter(spark, small_dir).collect()}
    counted = moon.match_counts(raw.clean_reviews, raw.clean_calendar)
    for setting, chosen in (("All", F.lit(True)), ("Yes", F.col("matches") > 0), ("No", F.col("matches") == 0)):
        mart = marts.listing_metrics(raw.clean_listings, raw.clean_hosts, counted.filter(chosen)).collect()
        for room in {r.room_type for r in mart} - {None}:
            own = [r for r in mart if r.room_type == room and (setting == "All" or r.total_reviews)]
            if own:
                row = got.pop((setting, room))
                assert (row.listings, row.reviews) == (len(own), sum(r.total_reviews for r in own))
                assert row.avg_price == pytest.approx(sum(r.price for r in own) / len(own), abs=0.0051)
    assert not got


def test_cleaned_table_checks(spark, small_dir):
    raw = batch.Raw(spark, small_dir)
    got = {(r.relation, r.column, r.check): r.failures for r in batch.check_cleaned_tables(spark, small_dir).collect()}
    reviews, listings = raw.clean_reviews.collect(), raw.clean_listings.collect()
    known = {r.listing_id for r in listings}
    assert len(got) == 17
    assert got["clean_reviews", "*", "unique"] == sum(n > 1 for n in Counter(map(tuple, reviews)).values())
    assert got["clean_reviews", "listing_id", "relationships"] == sum(r.listing_id not in known for r in reviews)
    assert got["clean_listings", "listing_id", "unique"] == sum(n > 1 for n in Counter(r.listing_id for r in listings).values())
    assert got["clean_reviews", "sentiment", "accepted_values"] == len(
        {r.sentiment for r in reviews} - {None, "positive", "neutral", "negative"})


def test_current_marts_have_one_row_per_host(spark, small_dir):
    got = workflows.build_current_marts(spark, small_dir)
    ids = [r.host_id for r in got.select("host_id").collect()]
    raw = batch.Raw(spark, small_dir)
    assert len(ids) == len(set(ids)) == raw.hosts.select("id").dropna().distinct().count()
    assert spark.table("current_clean_reviews").count() == raw.clean_reviews.distinct().count()


def test_export_is_added_once(spark, small_dir, tmp_path):
    raw = batch.Raw(spark, small_dir)
    first = rows(workflows.add_review_export(raw.review_lines, raw.clean_listings, raw.clean_hosts, str(tmp_path)))
    again = rows(workflows.add_review_export(raw.review_lines, raw.clean_listings, raw.clean_hosts, str(tmp_path)))
    assert first == again
    added = store.saved_rows(spark, f"{tmp_path}/reviews").count()
    held_back = store.saved_rows(spark, f"{tmp_path}/quarantine").count()
    header = "listing_id,date,reviewer_name,comments,sentiment"
    lines = [r.line.rstrip("\r\n") for r in raw.review_lines.collect()]
    assert added + held_back == sum(line not in ("", header) for line in lines) and added and held_back


def test_corrected_export_file_replaces_its_rows_in_both_tables(spark, tmp_path):
    # Made up: file a is damaged first and corrected later, file b the other way round; file c comes once.
    header, good, bad = "listing_id,date,reviewer_name,comments,sentiment", "1,2020-01-01,Ann,fine,positive", "1,never,Ann,fine,positive"
    listings = spark.createDataFrame([(1, "flat", "Shared room", 10.0, 1)], "listing_id long, listing_name string, room_type string, price float, host_id long")
    hosts = spark.createDataFrame([(1, "Bo", True)], "host_id long, host_name string, is_superhost boolean")

    def places(table: str) -> list[str]:
        return sorted(r.file_name for r in store.saved_rows(spark, f"{tmp_path}/{table}").collect())

    for a, b, c, reviewed, held_back in ((bad, good, good, ["b", "c"], ["a"]), (good, bad, None, ["a", "c"], ["b"]), (good, "x", None, ["a", "c"], ["b"])):
        files = {"a": a, "b": b, "c": c}
        lines = [(name, n, line) for name, own in files.items() if own for n, line in enumerate((header, own), 1)]
        mart = workflows.add_review_export(spark.createDataFrame(lines, "file_name string, line_no long, line string"), listings, hosts, str(tmp_path))
        assert (places("reviews"), places("quarantine")) == (reviewed, held_back)
        assert mart.first().total_reviews == 2
