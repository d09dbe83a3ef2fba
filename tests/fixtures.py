"""The hand-worked rental case: a few hosts, listings and reviews chosen to hit each rule.

All names and reviews are made up for the tests.
"""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

from pyspark.sql import DataFrame, SparkSession

from lodgeframe.schemas import CALENDAR_SCHEMA, HOSTS_SCHEMA, LISTINGS_SCHEMA, REVIEWS_SCHEMA

T0 = dt.datetime(2023, 1, 1)

HOSTS = [
    (1, "Ana", "t"),
    (2, "Ben", "f"),
    (3, "Cam", None),
    (4, "Dee", "f"),
    (5, "Eli", "t"),
    (None, "Fay", "t"),
]

# id, name, room_type, minimum_nights, host_id, price
LISTINGS = [
    (10, "Loft", "Entire home", 2, 1, "100"),
    (11, "Nook", "Private room", 1, 1, "40"),
    (12, "Barn", "Entire home", 3, 2, "80"),
    (13, "Bunk", "Shared room", 1, 3, "20"),
    (14, "Lost", "Private room", 1, 99, "60"),
    (15, "Zero", "Entire home", 0, 4, "50"),
    (16, "Free", "Entire home", 1, 2, None),
]

REVIEWS = [
    ("10", "2024-01-22", "Kim", "ok", "positive"),
    ("10", "2024-01-22", "Kim", "ok", "positive"),
    ("10", "2024-01-28", None, "ok", "positive"),
    ("12", "2024-01-28 12:00:00", "Lee", "ok", "negative"),
    ("14", "2024-02-10", "Max", "ok", "neutral"),
    ("14", "2024-02-24", "Noa", "ok", "mixed"),
    ("77", "2024-02-24", "Oli", "ok", "negative"),
    ("n/a", "2024-02-01", "Pat", "ok", "positive"),
    ("10", "not a date", "Ray", "ok", "positive"),
    ("10", "2024-02-01", "Sam", None, "positive"),
]

CALENDAR = [dt.date(2024, 1, 25), dt.date(2024, 2, 24)]


def hosts(spark: SparkSession, rows=HOSTS) -> DataFrame:
    return spark.createDataFrame([(i, n, s, T0, T0) for i, n, s in rows], HOSTS_SCHEMA)


def listings(spark: SparkSession, rows=LISTINGS) -> DataFrame:
    data = [
        (i, f"https://stays.example.org/rooms/{i}", n, r, m, h, Decimal(p) if p is not None else None, T0, T0, T0, None)
        for i, n, r, m, h, p in rows
    ]
    return spark.createDataFrame(data, LISTINGS_SCHEMA)


def reviews(spark: SparkSession, rows=REVIEWS) -> DataFrame:
    return spark.createDataFrame(rows, REVIEWS_SCHEMA)


def calendar(spark: SparkSession, dates=CALENDAR) -> DataFrame:
    return spark.createDataFrame([(d,) for d in dates], CALENDAR_SCHEMA)
