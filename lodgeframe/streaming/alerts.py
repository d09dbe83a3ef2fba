"""Alerts on listings that get far more reviews than usual, kept right while reviews arrive in any order."""

from __future__ import annotations

from collections.abc import Iterator, Mapping

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.streaming.state import GroupState, GroupStateTimeout

from lodgeframe.operators.clean import CLEAN_REVIEWS_SQL, clean_reviews
from lodgeframe.streaming.reviews import read_upserted, review_stream, start_query, upsert_changes

WEEK, EARLIER = 7, 84  # days; the twelve weeks before the week judged
LEAST, TIMES_USUAL = 5, 3

BUCKETS = 1024  # groups of listings whose daily counts are kept and judged together

_COUNTS = ["listing_id", "day", "n"]
_CHANGES = "listing_id long, day int, week_reviews long, earlier_reviews long, stands boolean"
_APART = 10_000_000  # days between listings on one line of days, more than the calendar has


def burst_days(daily: pd.DataFrame) -> pd.DataFrame:
    """The alerts of daily counts (listing_id, day as a number, n), which are in ascending order of listing and day."""
    listings, days = daily["listing_id"].to_numpy(), daily["day"].to_numpy()
    place = np.cumsum(np.diff(listings, prepend=listings[:1]) != 0) * _APART + days
    total = np.append(0, np.cumsum(daily["n"].to_numpy()))
    since_week, since_earlier = np.searchsorted(place, place - WEEK + 1), np.searchsorted(place, place - WEEK - EARLIER + 1)
    week = total[1:] - total[since_week]
    earlier = total[since_week] - total[since_earlier]
    alert = (week >= LEAST) & (week * (EARLIER // WEEK) > TIMES_USUAL * earlier)
    return pd.DataFrame({"listing_id": listings[alert], "day": days[alert], "week_reviews": week[alert], "earlier_reviews": earlier[alert]})


def _count_in_place(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """One row per listing and day of about a million reviews, so that a much reviewed listing moves few rows."""
    waiting, rows = [], 0

    def counted() -> list[pa.RecordBatch]:
        daily = pa.Table.from_batches(waiting).group_by(["bucket", "listing_id", "day"]).aggregate([([], "count_all")])
        return daily.rename_columns(["bucket", *_COUNTS]).to_batches()

    for batch in batches:
        waiting.append(batch)
        rows += batch.num_rows
        if rows >= 1_000_000:
            yield from counted()
            waiting, rows = [], 0
    if waiting:
        yield from counted()


def _update(key: tuple, parts: Iterator[pd.DataFrame], state: GroupState) -> Iterator[pd.DataFrame]:
    """Add new reviews to the daily counts of a bucket and report every alert that is new, has other figures or is withdrawn."""
    saved = state.get if state.exists else (b"",) * len(_COUNTS)
    known = pd.DataFrame({name: np.frombuffer(values, dtype="<i8") for name, values in zip(_COUNTS, saved)})
    daily = pd.concat([known, *(part[_COUNTS].astype("int64") for part in parts)]).groupby(["listing_id", "day"], as_index=False)["n"].sum()
    state.update(tuple(daily[name].to_numpy(dtype="<i8").tobytes() for name in _COUNTS))

    before, after = burst_days(known), burst_days(daily)
    changed = after.merge(before, how="left", indicator="seen").query("seen == 'left_only'").assign(stands=True)
    gone = before.merge(after[["listing_id", "day"]], how="left", indicator="seen").query("seen == 'left_only'").assign(stands=False)
    for alerts in (changed, gone):
        if len(alerts):
            yield alerts.drop(columns="seen")


def review_burst_stream(spark: SparkSession, source: str, table: str, checkpoint: str, trigger: Mapping | None = None,
                        max_files_per_trigger: int | None = None) -> StreamingQuery:
    """Keep ``table`` at the alerts that all reviews so far give; :func:`read_alerts` returns them.

    There is an alert for a listing's day with reviews if the seven days up to it hold at least five, and more than
    three times the weekly mean of the twelve weeks before. A late review, however late, can raise an alert for a past day, change
    its figures or withdraw it. The state holds one count per listing and day with reviews, in ``BUCKETS`` groups of
    listings: a group costs about as much to update as a single listing would.
    """
    reviews = clean_reviews(review_stream(spark, source, max_files_per_trigger))
    days = reviews.select(F.pmod(F.xxhash64("listing_id"), F.lit(BUCKETS)).alias("bucket"), "listing_id",
                          F.unix_date(F.to_date("review_date")).alias("day"))
    daily = days.mapInArrow(_count_in_place, "bucket long, listing_id long, day int, n long")
    changes = daily.groupBy("bucket").applyInPandasWithState(
        _update, _CHANGES, ", ".join(f"{name} binary" for name in _COUNTS), "update", GroupStateTimeout.NoTimeout)
    changes = changes.withColumn("day", F.date_from_unix_date("day"))
    writer = changes.writeStream.outputMode("update").foreachBatch(upsert_changes(table, ["listing_id", "day"]))
    return start_query(writer, checkpoint, trigger)


def read_alerts(spark: SparkSession, table: str) -> DataFrame:
    """The alerts that stand: listing_id, day, week_reviews, earlier_reviews."""
    return read_upserted(spark, table, ["listing_id", "day"]).filter("stands").drop("stands")


REVIEW_BURST_ALERTS_SQL = f"""
WITH daily AS (SELECT listing_id, CAST(review_date AS DATE) AS day, COUNT(*) AS n FROM ({CLEAN_REVIEWS_SQL}) c GROUP BY ALL),
judged AS (
  SELECT listing_id, day,
         CAST(SUM(n) OVER (PARTITION BY listing_id ORDER BY day RANGE BETWEEN INTERVAL 6 DAY PRECEDING AND CURRENT ROW) AS BIGINT) AS week_reviews,
         CAST(COALESCE(SUM(n) OVER (PARTITION BY listing_id ORDER BY day
              RANGE BETWEEN INTERVAL 90 DAY PRECEDING AND INTERVAL 7 DAY PRECEDING), 0) AS BIGINT) AS earlier_reviews
  FROM daily)
SELECT * FROM judged WHERE week_reviews >= 5 AND week_reviews * 4 > earlier_reviews
"""
