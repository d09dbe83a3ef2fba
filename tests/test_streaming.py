"""Streaming jobs: results after stops and restarts equal the batch results, nothing twice."""

from __future__ import annotations

import os
import tempfile
import uuid

from lodgeframe.operators import clean, marts
from lodgeframe.schemas import REVIEWS_SCHEMA
from lodgeframe.sources import repair
from lodgeframe.streaming import reviews as streams
from tests import fixtures as fx

# Made-up review submissions, with repeats and rows that fail cleaning.
ROWS = fx.REVIEWS + [
    ("12", "2024-01-29", "Lee", "ok", "negative"),
    ("10", "2022-05-01", "Ann", "late arrival", "neutral"),
    ("10", "2022-05-01", "Ann", "late arrival", "neutral"),
    ("13", "2024-02-24 00:00:00", "Bo", "fine", "positive"),
    ("11", "2015-06-01", "Cy", "years late", "positive"),
]


def land(spark, folder, i, rows):
    spark.createDataFrame(rows, REVIEWS_SCHEMA).coalesce(1).write.parquet(f"{folder}/arrival_{i:03d}")


def run_in_parts(spark, start):
    root = tempfile.mkdtemp(prefix="run-")
    landing = f"{root}/landing"
    parts = [ROWS[:5], ROWS[5:9], ROWS[9:]]
    for i, part in enumerate(parts):
        land(spark, landing, i, part)
        queries = start(f"{landing}/*", f"{root}/checkpoint")
        for q in queries if isinstance(queries, list) else [queries]:
            q.awaitTermination()
            assert q.exception() is None


def batch_reviews(spark):
    return fx.reviews(spark, ROWS)


def multiset(df):
    return sorted(map(tuple, df.collect()), key=repr)


def test_ingest_after_restarts_equals_batch_cleaning(spark):
    out = tempfile.mkdtemp(prefix="run-")
    run_in_parts(spark, lambda src, cp: streams.ingest_reviews(spark, src, f"{out}/clean", f"{out}/rejects", cp))
    assert multiset(spark.read.parquet(f"{out}/clean")) == multiset(clean.clean_reviews(batch_reviews(spark)))
    assert multiset(spark.read.parquet(f"{out}/rejects")) == multiset(clean.reject_reviews(batch_reviews(spark)))


def test_listing_counts_stream_equals_batch(spark):
    table = f"live_stats_{uuid.uuid4().hex[:8]}"
    run_in_parts(spark, lambda src, cp: streams.listing_review_stats_stream(spark, src, table, cp))
    expected = marts.listing_review_stats(clean.clean_reviews(batch_reviews(spark)))
    assert multiset(streams.read_upserted(spark, table, ["listing_id"]).select(*expected.columns)) == multiset(expected)


def test_daily_counts_include_late_rows(spark):
    table = f"live_daily_{uuid.uuid4().hex[:8]}"
    run_in_parts(spark, lambda src, cp: streams.daily_sentiment_stream(spark, src, table, cp))
    got = {(r.day.isoformat(), r.sentiment): r.nb_reviews for r in streams.read_upserted(spark, table, ["day", "sentiment"]).collect()}
    assert got[("2022-05-01", "neutral")] == 2
    assert got[("2015-06-01", "positive")] == 1
    assert got[("2024-01-22", "positive")] == 2


def test_export_files_are_repaired_once(spark):
    root = tempfile.mkdtemp(prefix="run-")
    watched = os.path.join(root, "watched")
    os.makedirs(os.path.join(watched, "exports"))
    files = {
        "exports/a.csv": ["listing_id,date,reviewer_name,comments,sentiment", "1,2024-01-01,Kim,ok,positive",
                          '"2,2024-01-02,Lee,""a, b"",neutral"'],
        "exports/b.csv": ["listing_id,date,reviewer_name,comments,sentiment", "3,2024-01-03,Max,bad, comma,negative",
                          "4,2024-01-04,Noa,fine,positive\r"],
    }
    for i, (name, lines) in enumerate(files.items()):
        with open(os.path.join(watched, name), "w", encoding="utf-8", newline="") as f:
            f.write("\n".join(lines))
        q = streams.repair_export_stream(spark, watched, f"{root}/out", f"{root}/checkpoint")
        q.awaitTermination()
    got = multiset(spark.read.parquet(f"{root}/out"))
    rows = [(n, i + 1, line) for n, lines in files.items() for i, line in enumerate(lines)]
    lines_df = spark.createDataFrame(rows, "file_name string, line_no long, line string")
    assert got == multiset(repair.repair_csv(lines_df))


def test_change_log_compaction_keeps_the_latest_rows(spark):
    from lodgeframe.sources import store

    table = f"versions_{uuid.uuid4().hex[:8]}"
    frames = [
        [(1, 10), (2, 20)],
        [(1, 11)],
        [(3, 30)],
        [(2, 22)],
    ]
    for version, rows in enumerate(frames):
        store.write_version(spark, spark.createDataFrame(rows, "k long, v long"), table, "_v", version)
        if version == 2:
            store.compact_versions(spark, table, ["k"], "_v", version)
    current = store.read_latest(spark, table, ["k"], "_v")
    assert sorted(map(tuple, current.collect())) == [(1, 11), (2, 22), (3, 30)]


def test_replayed_batch_after_compaction_loses_nothing(spark):
    from lodgeframe.sources import store

    table = f"versions_{uuid.uuid4().hex[:8]}"

    def write(version, rows):
        store.write_version(spark, spark.createDataFrame(rows, "k long, v long"), table, "_v", version)

    def current():
        return sorted(map(tuple, store.read_latest(spark, table, ["k"], "_v").collect()))

    write(0, [(1, 10), (2, 20)])
    write(1, [(3, 30)])
    write(2, [(1, 11)])
    for _ in range(2):  # the stream stops before the batch is committed, so it comes again
        store.compact_versions(spark, table, ["k"], "_v", 2)
        assert current() == [(1, 11), (2, 20), (3, 30)]
        write(2, [(1, 11)])
        assert current() == [(1, 11), (2, 20), (3, 30)]
    write(3, [(2, 21)])
    store.compact_versions(spark, table, ["k"], "_v", 3)
    assert current() == [(1, 11), (2, 21), (3, 30)]
