"""Parsing of raw text: ids, review times, blank comments and strict booleans."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.errors import PySparkException
from pyspark.sql import functions as F

from lodgeframe.functions import parsing
from lodgeframe.functions.numeric import round_half_away
from lodgeframe.functions.parsing import has_content, parse_id, parse_review_time, strict_boolean
from lodgeframe.operators import clean
from tests import fixtures as fx


def values(spark, expr, inputs, type_="string"):
    df = spark.createDataFrame([(v,) for v in inputs], f"v {type_}")
    return [r[0] for r in df.select(expr(F.col("v"))).collect()]


def test_ids(spark):
    got = values(spark, parse_id, ["123", " 123 ", "123.0", "123.50", "1.5", "n/a", "", None, "1e3", "-7", "9.0000"])
    assert got == [123, 123, 123, None, None, None, None, None, None, -7, 9]


def test_review_times(spark):
    got = values(spark, parse_review_time,
                 ["2024-01-22", "2024-01-22 12:00:00", "2019-02-30", "not a date", "", None, "2020", "2020-03"])
    assert got == [dt.datetime(2024, 1, 22), dt.datetime(2024, 1, 22, 12), None, None, None, None, None, None]


def test_blank_comments(spark):
    got = values(spark, has_content, ["ok", "", "   ", " ", "   ", "\t", None, " x "])
    assert got == [True, False, False, False, False, True, False, True]


def test_strict_boolean_reads_usual_spellings(spark):
    got = values(spark, strict_boolean, ["t", "f", None, " TRUE ", "No", "1", "0", "yes"])
    assert got == [True, False, None, True, False, True, False, True]


def test_strict_boolean_fails_the_job(spark):
    df = spark.createDataFrame([("maybe",)], "v string")
    with pytest.raises(PySparkException):
        df.select(strict_boolean(F.col("v"))).collect()


def test_invalid_superhost_on_dropped_row_is_ignored(spark):
    hosts = fx.hosts(spark, [(1, "Ana", "t"), (None, "Bad", "maybe")])
    assert clean.clean_hosts(hosts).count() == 1


def test_rounding_scales_in_double(spark):
    # The value is scaled in double arithmetic, then rounded half away from zero:
    # 1.005 is stored below 1.005, while 2.675 * 100 lands exactly on 267.5.
    got = values(spark, lambda c: round_half_away(c, 2), [1.005, 2.675, 0.125, -0.125, 1.115], "double")
    assert got == [1.0, 2.68, 0.13, -0.13, 1.12]


def test_reject_reasons_partition_the_input(spark):
    raw = fx.reviews(spark, fx.REVIEWS + [("10", "2024-01-01", "Zed", " ", "positive"), (" 10 ", "2024-01-01", "Y", "\t", None)])
    kept = clean.clean_reviews(raw).count()
    rejected = clean.reject_reviews(raw)
    assert kept + rejected.count() == raw.count()
    assert sorted(r.reason for r in rejected.collect()) == ["bad_date", "bad_listing_id", "empty_comment", "empty_comment"]


def test_listing_rejects(spark):
    rows = fx.LISTINGS + [(None, "NoId", "Entire home", 2, 1, "10")]
    got = sorted(((r.id, r.reason) for r in clean.reject_listings(fx.listings(spark, rows)).collect()), key=repr)
    assert got == sorted([(15, "bad_minimum_nights"), (16, "null_price"), (None, "null_id")], key=repr)


def test_ids_need_a_whole_value(spark):
    texts = ["123", " 12 ", "+7", "-7", "123.0", "123.00000000001", "\t123", "123\n", "1.5", "1e3", "", "99999999999999999999"]
    df = spark.createDataFrame([(i, t) for i, t in enumerate(texts)], "i int, t string")
    got = [r[0] for r in df.orderBy("i").select(parsing.parse_id(F.col("t"))).collect()]
    assert got == [123, 12, 7, -7, 123, None, None, None, None, None, None, None]
