"""Erasing guests from saved reviews: only their rows go, however their names are spelled."""

from __future__ import annotations

from collections import Counter
from pathlib import Path

import pytest

from lodgeframe.operators import clean, marts
from lodgeframe.plans import erasure
from lodgeframe.sources import store
from tests import fixtures
from tests.test_plans import physical_plan

# Made up: one guest in several spellings (separate accent, capitals, white space around), others that only look alike.
NAMES = ["Zoë Lind", "ZOË LIND", " zoë lind\t", "Zoe Lind", "Zoë  Lind", None, " ", "Kim", "ΝΙΚΟΣ", "Max"]
ROWS = [(listing, date, name, "ok", "positive") for name in NAMES for listing, date in (("10", "2024-01-22"), ("12", "2024-01-23"), ("n/a", "2024-01-22"))]


@pytest.mark.parametrize("rows_per_part", [4, 10_000_000])
def test_erase_guests(spark, tmp_path, rows_per_part):
    reviews = fixtures.reviews(spark, ROWS + ROWS[:4])
    listings, hosts = clean.clean_listings(fixtures.listings(spark)), clean.clean_hosts(fixtures.hosts(spark))
    erasure.save_reviews(reviews, listings, hosts, str(tmp_path), rows_per_part)
    assert Counter(erasure.saved_reviews(spark, str(tmp_path), "reviews").collect()) == Counter(reviews.collect())

    def state() -> dict[str, Counter]:
        return {table: Counter(erasure.saved_reviews(spark, str(tmp_path), table).collect()) for table in erasure.REVIEW_TABLES}

    names = spark.createDataFrame([("zoë lind ",), ("Νικος",), (None,), ("",), ("Nobody",)], "host_name string")
    erasure.erase_guests(names, listings, hosts, str(tmp_path))
    left = fixtures.reviews(spark, [row for row in ROWS + ROWS[:4] if row[2] not in {NAMES[0], NAMES[1], NAMES[2], "ΝΙΚΟΣ"}])
    expected = dict(zip(erasure.REVIEW_TABLES, (left, clean.clean_reviews(left), clean.reject_reviews(left))))
    after = state()
    assert after == {table: Counter(rows.collect()) for table, rows in expected.items()}
    mart = spark.read.parquet(f"{tmp_path}/listing_metrics")
    assert Counter(mart.collect()) == Counter(marts.listing_metrics(listings, hosts, expected["clean_reviews"]).collect())

    files = {path for table in erasure.REVIEW_TABLES for path in Path(tmp_path, table).rglob("*.parquet")}
    erasure.erase_guests(names, listings, hosts, str(tmp_path))
    assert state() == after
    assert files == {path for table in erasure.REVIEW_TABLES for path in Path(tmp_path, table).rglob("*.parquet")}


def test_only_parts_with_a_named_guest_are_written_again(spark, tmp_path):
    listings, hosts = clean.clean_listings(fixtures.listings(spark)), clean.clean_hosts(fixtures.hosts(spark))
    erasure.save_reviews(fixtures.reviews(spark, ROWS), listings, hosts, str(tmp_path), rows_per_part=2)
    before = set(Path(tmp_path, "reviews").rglob("*.parquet"))
    erasure.erase_guests(spark.createDataFrame([("Max",)], "name string"), listings, hosts, str(tmp_path))
    after = set(Path(tmp_path, "reviews").rglob("*.parquet"))
    assert len({path.parent for path in before - after}) == 1


def test_a_request_that_finds_no_review_looks_names_up_in_one_table(spark, tmp_path, monkeypatch):
    listings, hosts = clean.clean_listings(fixtures.listings(spark)), clean.clean_hosts(fixtures.hosts(spark))
    erasure.save_reviews(fixtures.reviews(spark, ROWS), listings, hosts, str(tmp_path))
    read, saved_rows = [], store.saved_rows
    monkeypatch.setattr(store, "saved_rows", lambda spark, path: read.append(Path(path).name) or saved_rows(spark, path))
    fewer = listings.filter("listing_id <> 10")
    left = erasure.erase_guests(spark.createDataFrame([("Nobody",), (None,)], "name string"), fewer, hosts, str(tmp_path))
    assert read == ["reviews", "clean_reviews", "clean_reviews"]  # for the names, the mart and the result
    expected = clean.clean_reviews(fixtures.reviews(spark, ROWS))
    assert Counter(left.collect()) == Counter(expected.collect())
    mart = spark.read.parquet(f"{tmp_path}/listing_metrics")
    assert Counter(mart.collect()) == Counter(marts.listing_metrics(fewer, hosts, expected).collect())


@pytest.mark.parametrize("writes", range(3))
def test_an_interrupted_request_is_finished_by_the_same_request(spark, tmp_path, monkeypatch, writes):
    listings, hosts = clean.clean_listings(fixtures.listings(spark)), clean.clean_hosts(fixtures.hosts(spark))
    erasure.save_reviews(fixtures.reviews(spark, ROWS), listings, hosts, str(tmp_path), rows_per_part=4)
    done, replace_partitions = [], store.replace_partitions

    def interrupted(*given):
        if len(done) == writes:
            raise InterruptedError
        done.append(replace_partitions(*given))

    names = spark.createDataFrame([("zoë lind",), ("Max",)], "name string")
    with monkeypatch.context() as patch, pytest.raises(InterruptedError):
        patch.setattr(store, "replace_partitions", interrupted)
        erasure.erase_guests(names, listings, hosts, str(tmp_path))
    erasure.erase_guests(names, listings, hosts, str(tmp_path))
    left = fixtures.reviews(spark, [row for row in ROWS if row[2] not in {*NAMES[:3], "Max"}])
    for table, expected in zip(erasure.REVIEW_TABLES, (left, clean.clean_reviews(left), clean.reject_reviews(left))):
        assert Counter(erasure.saved_reviews(spark, str(tmp_path), table).collect()) == Counter(expected.collect())
    mart = spark.read.parquet(f"{tmp_path}/listing_metrics")
    assert Counter(mart.collect()) == Counter(marts.listing_metrics(listings, hosts, clean.clean_reviews(left)).collect())


def test_reviews_are_not_shuffled_to_leave_guests_out(spark, monkeypatch):
    threshold = "spark.sql.autoBroadcastJoinThreshold"
    before = spark.conf.get(threshold)
    spark.conf.set(threshold, "-1")  # as for tables of unknown size
    try:
        named = spark.createDataFrame([("Max",), ("Kim",)], "reviewer_name string")
        left = erasure.without_guests(fixtures.reviews(spark, ROWS), named)
        assert "hashpartitioning" not in physical_plan(left)
        monkeypatch.setattr(erasure, "MAX_BROADCAST_NAMES", 1)
        shuffled = erasure.without_guests(fixtures.reviews(spark, ROWS), named)
        assert "hashpartitioning" in physical_plan(shuffled)
        assert Counter(left.collect()) == Counter(shuffled.collect()) == Counter(row for row in ROWS if row[2] not in {"Max", "Kim"})
    finally:
        spark.conf.set(threshold, before)
