"""Structured Streaming versions of the review jobs.

Each function starts a streaming query over files arriving in a folder and
returns the ``StreamingQuery``. Progress and state live in the checkpoint
location, so a query stopped at any point and started again with the same
checkpoint resumes where it left off and processes every file exactly once:

* appended tables use Spark's file sink, whose commit log makes each
  micro-batch's files visible exactly once;
* running aggregates keep their state in the checkpoint and publish either
  the complete (small) result or the changed keys, written as one version
  of a change-log table per micro-batch (readers take the latest version of
  each key); replaying a micro-batch rewrites the same version.

``trigger`` defaults to ``availableNow``: process what has arrived, then
stop. Pass ``{"processingTime": "1 minute"}`` to keep a query running.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamReader, StreamingQuery

from lodgeframe.operators.clean import clean_reviews, reject_reviews
from lodgeframe.operators.marts import labelled, listing_review_stats
from lodgeframe.operators.moon import match_counts
from lodgeframe.schemas import REVIEWS_SCHEMA
from lodgeframe.sources.repair import repair_csv
from lodgeframe.sources.store import compact_versions, read_latest, replace_table, write_version

AVAILABLE_NOW = {"availableNow": True}
BATCH_COLUMN = "_batch_id"


def review_stream(spark: SparkSession, source: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """Raw reviews (five text columns) from Parquet files arriving under ``source`` (a folder or glob)."""
    return _limited(spark.readStream.schema(REVIEWS_SCHEMA), max_files_per_trigger).parquet(source)


def _limited(reader: DataStreamReader, max_files_per_trigger: int | None) -> DataStreamReader:
    """A micro-batch takes all files that have arrived, or at most the given number."""
    return reader.option("maxFilesPerTrigger", max_files_per_trigger) if max_files_per_trigger else reader


def start_query(writer, checkpoint: str, trigger: Mapping | None) -> StreamingQuery:
    return writer.option("checkpointLocation", checkpoint).trigger(**(trigger or AVAILABLE_NOW)).start()


def ingest_reviews(spark: SparkSession, source: str, clean_path: str, quarantine_path: str, checkpoint: str,
                   trigger: Mapping | None = None,
                   max_files_per_trigger: int | None = None) -> list[StreamingQuery]:
    """Clean arriving reviews into an appended Parquet table and quarantine the rejects beside it.

    Two queries share the source; each appends through the file sink, so a
    restart never duplicates or loses a row.
    """
    raw = review_stream(spark, source, max_files_per_trigger)
    clean = clean_reviews(raw).writeStream.format("parquet").option("path", clean_path)
    rejects = reject_reviews(raw).writeStream.format("parquet").option("path", quarantine_path)
    return [
        start_query(clean, f"{checkpoint}/clean", trigger),
        start_query(rejects, f"{checkpoint}/quarantine", trigger),
    ]


COMPACT_EVERY = 50


def upsert_changes(table: str, key: list[str], compact_every: int = COMPACT_EVERY):
    """Record each micro-batch's changed keys as one version of a change-log table.

    The stream's update output holds the current totals of every key the
    micro-batch changed, so the latest version of a key is its current row
    (:func:`read_upserted`). A micro-batch writes only its changed rows, and a
    replay after a restart rewrites the same version. Every ``compact_every``
    micro-batches the full state is saved beside the changes, and readers
    start from there.
    """
    def upsert(batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        write_version(spark, batch, table, BATCH_COLUMN, batch_id)
        if batch_id > 0 and batch_id % compact_every == 0:
            compact_versions(spark, table, key, BATCH_COLUMN, batch_id)

    return upsert


def _replace_with(table: str):
    def replace(batch: DataFrame, batch_id: int) -> None:
        replace_table(batch, table)

    return replace


def listing_review_stats_stream(spark: SparkSession, source: str, table: str, checkpoint: str,
                                trigger: Mapping | None = None,
                   max_files_per_trigger: int | None = None) -> StreamingQuery:
    """Running per-listing review counts, upserted into ``table`` by listing id.

    The aggregation state (one row per listing) is kept in the checkpoint;
    each micro-batch emits only the listings it changed, recorded as one
    version of the table; the current counts are the latest version per
    listing (``read_upserted(spark, table, ["listing_id"])``).
    """
    counts = listing_review_stats(clean_reviews(review_stream(spark, source, max_files_per_trigger)))
    writer = counts.writeStream.outputMode("update").foreachBatch(upsert_changes(table, ["listing_id"]))
    return start_query(writer, checkpoint, trigger)


def daily_sentiment_stream(spark: SparkSession, source: str, table: str, checkpoint: str,
                           allowed_lateness: str | None = None, trigger: Mapping | None = None,
                   max_files_per_trigger: int | None = None) -> StreamingQuery:
    """Per UTC day and accepted label, review counts upserted into ``table`` as late reviews arrive.

    By default no review is ever dropped for lateness: the state holds one
    row per (day, label), so it grows with the calendar, not with the review
    volume, and a review arriving years late still updates its day. Passing
    ``allowed_lateness`` (for example ``"1000 days"``) adds a watermark that
    drops reviews later than that and lets older days leave the state.
    """
    reviews = labelled(clean_reviews(review_stream(spark, source, max_files_per_trigger)))
    if allowed_lateness:
        reviews = reviews.withWatermark("review_date", allowed_lateness)
        keys = [F.window("review_date", "1 day").alias("_day"), "sentiment"]
        counts = reviews.groupBy(*keys).agg(F.count(F.lit(1)).alias("nb_reviews")).select(
            F.to_date(F.col("_day.start")).alias("day"), "sentiment", "nb_reviews")
    else:
        counts = reviews.groupBy(F.to_date("review_date").alias("day"), "sentiment").agg(
            F.count(F.lit(1)).alias("nb_reviews"))
    writer = counts.writeStream.outputMode("update").foreachBatch(upsert_changes(table, ["day", "sentiment"]))
    return start_query(writer, checkpoint, trigger)


def moon_sentiment_stream(spark: SparkSession, source: str, calendar: DataFrame, table: str, checkpoint: str,
                          days: int = 3, trigger: Mapping | None = None,
                   max_files_per_trigger: int | None = None) -> StreamingQuery:
    """Full-moon versus other sentiment counts, kept current in ``table`` (complete result, at most six rows).

    The calendar is a fixed lookup, joined to the stream as a broadcast day
    table; shares are derived from the counts when read
    (:func:`lodgeframe.operators.marts.with_share`).
    """
    reviews = labelled(clean_reviews(review_stream(spark, source, max_files_per_trigger))).select("review_date", "sentiment")
    counted = match_counts(reviews, calendar, days)
    counts = counted.groupBy(
        F.when(F.col("matches") > 0, 1).otherwise(0).cast("int").alias("is_near_full_moon"), "sentiment"
    ).agg(F.sum(F.when(F.col("matches") > 0, F.col("matches")).otherwise(1)).cast("bigint").alias("nb_reviews"))
    writer = counts.writeStream.outputMode("complete").foreachBatch(_replace_with(table))
    return start_query(writer, checkpoint, trigger)


def room_type_sentiment_stream(spark: SparkSession, source: str, listings: DataFrame, table: str, checkpoint: str,
                               trigger: Mapping | None = None,
                   max_files_per_trigger: int | None = None) -> StreamingQuery:
    """Sentiment counts per room type, kept current in ``table`` (complete result).

    ``listings`` (cleaned) is a lookup that does not change during the run;
    it is reduced to one row per (listing, room type) with a multiplicity, so
    a listing id present in k rows counts each review k times.
    """
    rooms = listings.groupBy("listing_id", "room_type").agg(F.count(F.lit(1)).alias("_c"))
    reviews = labelled(clean_reviews(review_stream(spark, source, max_files_per_trigger))).select("listing_id", "sentiment")
    counts = reviews.join(rooms, "listing_id").groupBy("room_type", "sentiment").agg(
        F.sum("_c").cast("bigint").alias("nb_reviews")
    )
    writer = counts.writeStream.outputMode("complete").foreachBatch(_replace_with(table))
    return start_query(writer, checkpoint, trigger)


def export_file_lines(spark: SparkSession, root: str, pattern: str = "*/*.csv",
                      max_files_per_trigger: int | None = None) -> DataFrame:
    """Physical lines of CSV export files arriving under ``root``, as (file_name, line_no, line).

    Each file is read whole (an export file is the unit of arrival) and split
    on line feeds; ``file_name`` is the file's path below ``root``.
    """
    files = (
        _limited(spark.readStream.format("text").option("wholetext", True), max_files_per_trigger)
        .load(f"{root.rstrip('/')}/{pattern}")
        .select(F.col("_metadata.file_path").alias("_path"), "value")
    )
    marker = root.rstrip("/").split(":", 1)[-1].lstrip("/") + "/"
    name = F.expr(f"substr(_path, locate('{marker}', _path) + {len(marker)})")
    body = F.regexp_replace("value", r"\n$", "")
    return files.select(name.alias("file_name"), F.posexplode(F.split(body, "\n")).alias("_pos", "line")).select(
        "file_name", (F.col("_pos") + 1).cast("bigint").alias("line_no"), "line"
    )


def repair_export_stream(spark: SparkSession, root: str, table_path: str, checkpoint: str,
                         pattern: str = "*/*.csv", trigger: Mapping | None = None,
                   max_files_per_trigger: int | None = None) -> StreamingQuery:
    """Repair each arriving export file once and append its kept records to a Parquet table."""
    repaired = repair_csv(export_file_lines(spark, root, pattern, max_files_per_trigger))
    writer = repaired.writeStream.format("parquet").option("path", table_path)
    return start_query(writer, checkpoint, trigger)


def read_upserted(spark: SparkSession, table: str, key: list[str]) -> DataFrame:
    """The current rows of a table kept by :func:`listing_review_stats_stream` or :func:`daily_sentiment_stream`."""
    return read_latest(spark, table, key, BATCH_COLUMN)
