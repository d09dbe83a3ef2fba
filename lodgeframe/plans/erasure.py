"""Erase on request all reviews of certain guests, from the saved tables and from the figures computed from them.

Reviews are saved in parts by the guest's name, so a request rewrites only the parts that hold a
name in it. Every step can be repeated: after an interruption, the same request finishes the work.
"""

from __future__ import annotations

import unicodedata

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType

from lodgeframe.operators import clean, marts
from lodgeframe.sources import store
from lodgeframe.sources.tables import broadcast_if_small

REVIEW_TABLES = ("reviews", "clean_reviews", "reject_reviews")
MAX_BROADCAST_NAMES = 1_000_000


def save_reviews(reviews: DataFrame, listings: DataFrame, hosts: DataFrame, folder: str, rows_per_part: int = 10_000_000) -> None:
    """Save raw, clean and rejected reviews and the listing mart in ``folder``, ready for :func:`erase_guests`."""
    spark = reviews.sparkSession
    parts = 1 + reviews.count() // rows_per_part
    all_parts = spark.range(parts).select(F.col("id").cast("int").alias("part"))
    placed = reviews.withColumn("part", F.pmod(F.xxhash64("reviewer_name"), F.lit(parts)).cast("int"))
    store.replace_partitions(placed.hint("rebalance", "part"), all_parts, f"{folder}/reviews")
    saved = store.saved_rows(spark, f"{folder}/reviews")  # lies in parts already, so the other tables need no shuffle
    store.replace_partitions(clean.clean_reviews(saved, keep=["part"]), all_parts, f"{folder}/clean_reviews")
    store.replace_partitions(clean.reject_reviews(saved, keep=["part"]), all_parts, f"{folder}/reject_reviews")
    _save_mart(spark, listings, hosts, folder)


def erase_guests(names: DataFrame, listings: DataFrame, hosts: DataFrame, folder: str) -> DataFrame:
    """Erase the reviews of all guests in the first column of ``names`` and return the clean reviews left.

    A guest is named in any mix of upper and lower case, with composed or separate accents and with white space
    around the name; accents and inner spaces matter. NULL and blank names match nothing. The saved listing mart is
    computed again from the reviews left. The same request again changes nothing.

    Names are looked up in the raw reviews only, as those hold every row that the other tables come from. They are
    therefore written after them: until then, an interrupted request finds its names again.
    """
    spark = names.sparkSession
    asked = names.select(_plain(F.col(names.columns[0])).alias("plain")).filter("plain != ''").distinct()
    saved = store.saved_rows(spark, f"{folder}/reviews").filter("reviewer_name IS NOT NULL")
    spellings = saved.select("part", "reviewer_name").distinct().withColumn("plain", _plain(F.col("reviewer_name")))
    named = spellings.join(asked, "plain", "left_semi").select("part", "reviewer_name").checkpoint(eager=True)
    parts = [row.part for row in named.select("part").distinct().collect()]
    if parts:
        for table in ("clean_reviews", "reject_reviews", "reviews"):
            left = without_guests(store.saved_rows(spark, f"{folder}/{table}").filter(F.col("part").isin(parts)), named)
            store.replace_partitions(left, named.select("part").distinct(), f"{folder}/{table}")
    _save_mart(spark, listings, hosts, folder)
    return saved_reviews(spark, folder)


def without_guests(reviews: DataFrame, named: DataFrame) -> DataFrame:
    """The reviews whose ``reviewer_name`` is not in ``named``; they stay where they are unless very many names are given."""
    names = broadcast_if_small(named.select("reviewer_name"), MAX_BROADCAST_NAMES)
    return reviews.join(names, "reviewer_name", "left_anti").select(reviews.columns)


def saved_reviews(spark: SparkSession, folder: str, table: str = "clean_reviews") -> DataFrame:
    """One of the saved ``REVIEW_TABLES``."""
    return store.saved_rows(spark, f"{folder}/{table}").drop("part")


def _save_mart(spark: SparkSession, listings: DataFrame, hosts: DataFrame, folder: str) -> None:
    marts.listing_metrics(listings, hosts, saved_reviews(spark, folder)).write.mode("overwrite").parquet(f"{folder}/listing_metrics")


@F.pandas_udf(StringType())
def _plain(names: pd.Series) -> pd.Series:
    """Names in composed form, in lower case, without white space around them; Spark has no function for the first."""
    return names.map(lambda name: unicodedata.normalize("NFC", unicodedata.normalize("NFC", name).lower()).strip(), na_action="ignore")
