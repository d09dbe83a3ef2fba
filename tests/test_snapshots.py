"""Current-state merges and snapshot history."""

from __future__ import annotations

import datetime as dt
import uuid
from decimal import Decimal

from pyspark.sql import functions as F

from lodgeframe.operators import snapshots
from lodgeframe.schemas import LISTINGS_SCHEMA
from lodgeframe.sources import store


def snap(i, price, scraped_day, updated_day=1, nights=2):
    t = dt.datetime(2024, 1, 1)
    return (i, f"https://stays.example.org/rooms/{i}", "Flat", "Entire home", nights, 7,
            Decimal(price) if price is not None else None, t, t + dt.timedelta(days=updated_day),
            t + dt.timedelta(days=scraped_day), None)


def frame(spark, rows):
    return spark.createDataFrame(rows, LISTINGS_SCHEMA)


def current(spark, table):
    return {r.id: (r.price, r.last_scraped) for r in store.read_merged(spark, table).collect()}


def test_late_older_snapshot_never_wins(spark):
    table = f"current_test_{uuid.uuid4().hex[:8]}"
    newer = [snap(1, "100", 10), snap(2, "50", 5), snap(3, "70", 3, updated_day=2)]
    older = [snap(1, "90", 4), snap(2, "55", 9), snap(3, "75", 3, updated_day=1), snap(None, "1", 99)]
    store.merge_latest(spark, frame(spark, newer), table, "id", ["last_scraped", "updated_at"], buckets=4)
    store.merge_latest(spark, frame(spark, older), table, "id", ["last_scraped", "updated_at"], buckets=4)
    got = current(spark, table)
    assert {k: v[0] for k, v in got.items()} == {1: Decimal("100.000"), 2: Decimal("55.000"), 3: Decimal("70.000")}
    before = sorted(map(tuple, store.read_merged(spark, table).collect()), key=repr)
    store.merge_latest(spark, frame(spark, newer + older), table, "id", ["last_scraped", "updated_at"], buckets=4)
    assert sorted(map(tuple, store.read_merged(spark, table).collect()), key=repr) == before


def test_merge_result_does_not_depend_on_row_order(spark):
    rows = [snap(1, "100", 10), snap(1, "90", 4), snap(2, "50", 5), snap(2, "55", 9)]
    a = store.latest_per_key(frame(spark, rows), "id", ["last_scraped", "updated_at"])
    b = store.latest_per_key(frame(spark, list(reversed(rows))).repartition(3), "id", ["last_scraped", "updated_at"])
    assert sorted(map(tuple, a.collect())) == sorted(map(tuple, b.collect()))


def test_history_intervals(spark):
    rows = [snap(1, "100", 10), snap(1, "90", 4), snap(1, "90", 4), snap(1, "95", 20), snap(2, "50", 5)]
    got = snapshots.listing_snapshot_history(frame(spark, rows)).orderBy("listing_id", "valid_from").collect()
    assert [(r.listing_id, r.valid_from.day, r.valid_to.day if r.valid_to else None, r.is_current, r.price)
            for r in got] == [
        (1, 5, 11, False, Decimal("90.000")),
        (1, 11, 21, False, Decimal("100.000")),
        (1, 21, None, True, Decimal("95.000")),
        (2, 6, None, True, Decimal("50.000")),
    ]


def test_price_range(spark):
    rows = [snap(1, "100", 10), snap(1, "90", 4), snap(1, None, 20), snap(2, None, 5)]
    got = {r.id: tuple(r)[1:] for r in snapshots.listing_price_range(frame(spark, rows)).collect()}
    assert got == {1: (3, Decimal("90.000"), Decimal("100.000"), None), 2: (1, None, None, None)}


def test_one_bucket_merge_rewrites_only_that_bucket(spark):
    table = f"bucket_test_{uuid.uuid4().hex[:8]}"
    rows = [snap(i, "10", 1) for i in range(40)]
    store.merge_latest(spark, frame(spark, rows), table, "id", ["last_scraped"], buckets=8)
    files_before = {r.f for r in spark.table(table).select(F.input_file_name().alias("f")).collect()}
    store.merge_latest(spark, frame(spark, [snap(3, "11", 2)]), table, "id", ["last_scraped"], buckets=8)
    files_after = {r.f for r in spark.table(table).select(F.input_file_name().alias("f")).collect()}
    assert len(files_before & files_after) >= len(files_before) - 1
    assert current(spark, table)[3][0] == Decimal("11.000")
