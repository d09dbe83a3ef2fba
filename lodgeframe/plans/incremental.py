"""Keeping the saved listing mart current as review batches arrive.

The listing mart's review counts are sums over reviews, so a new batch only
adds to the rows of the listings it reviews. The batch is reduced to counts
per listing, turned into per-row increments with the same listing and host
multiplicities as a full build, and added to the saved rows. The mart is
saved partitioned by a hash bucket of the listing id, and only the buckets
holding a reviewed listing are rewritten.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lodgeframe.operators.marts import LISTING_KEYS, listing_measures, listing_metrics_from_stats, listing_review_stats
from lodgeframe.sources.store import BUCKET_COLUMN, key_bucket

COUNT_COLUMNS = ["total_reviews", "positive_reviews", "negative_reviews"]
BUCKETS = 64


def save_listing_mart(spark: SparkSession, listings: DataFrame, hosts: DataFrame, reviews: DataFrame,
                      table: str, buckets: int = BUCKETS) -> None:
    """Build the listing mart from ``reviews`` and save it as ``table``, bucketed by listing id."""
    mart = listing_metrics_from_stats(listings, hosts, listing_review_stats(reviews))
    (
        mart.withColumn(BUCKET_COLUMN, key_bucket("listing_id", buckets))
        .repartition(BUCKET_COLUMN)
        .write.format("parquet")
        .partitionBy(BUCKET_COLUMN)
        .saveAsTable(table)
    )


def merge_review_batch(spark: SparkSession, listings: DataFrame, hosts: DataFrame, batch: DataFrame,
                       table: str, buckets: int = BUCKETS) -> None:
    """Add a batch of clean reviews to the saved listing mart, rewriting only the buckets it touches.

    ``listings`` and ``hosts`` must be the relations the mart was built from.
    The updated rows are checkpointed before the overwrite, so the write does
    not read the files it replaces.
    """
    stats = listing_review_stats(batch)
    reviewed = listings.join(stats.select("listing_id"), "listing_id", "left_semi")
    increments = listing_metrics_from_stats(reviewed, hosts, stats).select(
        *LISTING_KEYS, *[F.col(c).alias(f"_add_{c}") for c in COUNT_COLUMNS]
    )
    saved = spark.table(table)
    touched = stats.select(key_bucket("listing_id", buckets).alias(BUCKET_COLUMN)).distinct()
    current = saved.join(touched, BUCKET_COLUMN, "left_semi")
    same_row = reduce(lambda a, b: a & b, [current[k].eqNullSafe(increments[k]) for k in LISTING_KEYS])
    joined = current.join(increments, same_row, "left")
    summed = joined.select(
        *[current[k] for k in LISTING_KEYS],
        *[(current[c] + F.coalesce(F.col(f"_add_{c}"), F.lit(0))).alias(c) for c in COUNT_COLUMNS],
    )
    updated = listing_measures(summed).withColumn(BUCKET_COLUMN, key_bucket("listing_id", buckets))
    updated = updated.select(*saved.columns).checkpoint(eager=True)
    previous = spark.conf.get("spark.sql.sources.partitionOverwriteMode")
    spark.conf.set("spark.sql.sources.partitionOverwriteMode", "dynamic")
    try:
        updated.repartition(BUCKET_COLUMN).write.insertInto(table, overwrite=True)
    finally:
        spark.conf.set("spark.sql.sources.partitionOverwriteMode", previous)


def read_listing_mart(spark: SparkSession, table: str) -> DataFrame:
    """The saved listing mart without its bucket column."""
    return spark.table(table).drop(BUCKET_COLUMN)
