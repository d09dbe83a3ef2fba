"""Readers for the raw exports stored as Parquet, one file or folder per table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lodgeframe.schemas import RAW_SCHEMAS


def table_path(data_dir: str, name: str) -> str:
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def read_raw(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read one raw table with its declared schema (no inference)."""
    return spark.read.schema(RAW_SCHEMAS[name]).parquet(table_path(data_dir, name))


# Columns that locate a raw row in its file: stable across reruns and cluster sizes.
ROW_LOCATION = ["_source_file", "_source_row"]


def with_row_location(df: DataFrame) -> DataFrame:
    """Add the source file and the row's index within it (Parquet row index) to a raw scan."""
    return df.select("*", F.col("_metadata.file_path").alias("_source_file"),
                     F.col("_metadata.row_index").alias("_source_row"))


def read_hosts(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_raw(spark, data_dir, "hosts")


def read_listings(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_raw(spark, data_dir, "listings")


def read_reviews(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_raw(spark, data_dir, "reviews")


def read_review_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_raw(spark, data_dir, "review_csv_lines")


def read_calendar(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_raw(spark, data_dir, "full_moon_dates")


def broadcast_if_small(df: DataFrame, max_rows: int) -> DataFrame:
    """Mark ``df`` for broadcast only after checking it holds at most ``max_rows`` rows.

    Used for lookups whose size is bounded by their meaning (a calendar, a
    day table). Above the bound the hint is left off and the planner picks a
    shuffled join, so a surprisingly large input degrades to a slower plan
    rather than an out-of-memory broadcast.
    """
    rows = df.limit(max_rows + 1).count()
    return F.broadcast(df) if rows <= max_rows else df
