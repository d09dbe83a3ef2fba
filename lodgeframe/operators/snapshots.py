"""Snapshot handling: current rows per id, validity history and price ranges.

Hosts and listings are exported as snapshots: an id appears again with a
later ``updated_at`` / ``last_scraped`` when something changed. These
operators turn the snapshots into the current state and into history.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from lodgeframe.functions.numeric import round_half_away
from lodgeframe.sources.store import latest_per_key


# How snapshots of one id are ordered, latest last.
LISTING_SNAPSHOT_ORDER = ["last_scraped", "updated_at"]
HOST_SNAPSHOT_ORDER = ["updated_at"]


def current_listings(listings: DataFrame) -> DataFrame:
    """The latest snapshot of every listing id: latest ``last_scraped``, then latest ``updated_at``."""
    return latest_per_key(listings, "id", LISTING_SNAPSHOT_ORDER)


def current_hosts(hosts: DataFrame) -> DataFrame:
    """The latest snapshot of every host id by ``updated_at``."""
    return latest_per_key(hosts, "id", HOST_SNAPSHOT_ORDER)


def listing_snapshot_history(listings: DataFrame) -> DataFrame:
    """Validity intervals of each listing's price, minimum stay, room type and host.

    One row per (listing, distinct ``last_scraped``); ``valid_to`` is the next
    snapshot's time, NULL for the current one. Rows are first reduced per
    (id, snapshot time) with map-side combining, so repeated exports of one
    snapshot collapse before any shuffle and the interval window only sees
    distinct snapshots.
    """
    values = ["price", "minimum_nights", "room_type", "host_id"]
    snapshots = listings.filter(F.col("id").isNotNull()).groupBy("id", "last_scraped").agg(
        F.max(F.struct("updated_at", *values)).alias("_s")
    )
    window = Window.partitionBy("id").orderBy("last_scraped")
    valid_to = F.lead("last_scraped").over(window)
    return snapshots.select(
        F.col("id").alias("listing_id"),
        F.col("last_scraped").alias("valid_from"),
        valid_to.alias("valid_to"),
        *[F.col("_s")[v].alias(v) for v in values],
    ).withColumn("is_current", F.col("valid_to").isNull())


def listing_price_range(listings: DataFrame) -> DataFrame:
    """Per listing id: snapshots, lowest and highest non-NULL price, and the latest snapshot's price."""
    return (
        listings.filter(F.col("id").isNotNull())
        .groupBy("id")
        .agg(
            F.count_distinct("last_scraped").alias("snapshots"),
            F.min("price").alias("min_price"),
            F.max("price").alias("max_price"),
            F.max(F.struct("last_scraped", "updated_at", "price")).alias("_latest"),
        )
        .select("id", "snapshots", "min_price", "max_price", F.col("_latest")["price"].alias("latest_price"))
    )


def listing_price_changes(listings: DataFrame) -> DataFrame:
    """Every change of a listing's nightly price between consecutive snapshots.

    Built on :func:`listing_snapshot_history`: one row per snapshot whose
    price differs from the previous snapshot's (NULL counts as a value), with
    the relative change in percent (2 decimals; NULL when either price is
    NULL or the old price is 0).
    """
    history = listing_snapshot_history(listings)
    window = Window.partitionBy("listing_id").orderBy("valid_from")
    with_previous = history.select(
        "listing_id",
        F.col("valid_from").alias("changed_at"),
        F.lag("price").over(window).alias("previous_price"),
        "price",
        F.lag("valid_from").over(window).alias("_previous_snapshot"),
    )
    change = F.when(
        F.col("previous_price") != 0,
        (F.col("price") - F.col("previous_price")).cast("double") * F.lit(100.0)
        / F.col("previous_price").cast("double"),
    )
    return with_previous.filter(
        F.col("_previous_snapshot").isNotNull() & ~F.col("price").eqNullSafe(F.col("previous_price"))
    ).select("listing_id", "changed_at", "previous_price", "price", round_half_away(change, 2).alias("change_pct"))


def superhost_status_changes(hosts: DataFrame) -> DataFrame:
    """Every change of a host's superhost status between consecutive snapshots.

    Snapshots of a host are its rows with distinct ``updated_at`` (repeated
    exports collapse map-side first). One row per snapshot whose status text
    differs from the previous snapshot's, NULL counting as a value.
    """
    snapshots = hosts.filter(F.col("id").isNotNull()).groupBy("id", "updated_at").agg(
        F.max(F.struct("is_superhost", "name")).alias("_s")
    )
    window = Window.partitionBy("id").orderBy("updated_at")
    status = F.col("_s.is_superhost")
    with_previous = snapshots.select(
        F.col("id").alias("host_id"),
        F.col("updated_at").alias("changed_at"),
        F.lag(status).over(window).alias("previous_status"),
        status.alias("status"),
        F.lag("updated_at").over(window).alias("_previous_snapshot"),
    )
    return with_previous.filter(
        F.col("_previous_snapshot").isNotNull() & ~F.col("status").eqNullSafe(F.col("previous_status"))
    ).drop("_previous_snapshot")


# Reference SQL.
LISTING_PRICE_RANGE_SQL = """
WITH ranked AS (
  SELECT *, row_number() OVER (PARTITION BY id ORDER BY last_scraped DESC, updated_at DESC, price DESC NULLS LAST)
         AS _rn
  FROM listings WHERE id IS NOT NULL)
SELECT id, COUNT(DISTINCT last_scraped) AS snapshots, MIN(price) AS min_price, MAX(price) AS max_price,
       MIN(price) FILTER (WHERE _rn = 1) AS latest_price
FROM ranked GROUP BY id
"""

CURRENT_LISTINGS_SQL = """
SELECT * EXCLUDE (_rn) FROM (
  SELECT *, row_number() OVER (PARTITION BY id ORDER BY last_scraped DESC, updated_at DESC) AS _rn
  FROM listings WHERE id IS NOT NULL) WHERE _rn = 1
"""

CURRENT_HOSTS_SQL = """
SELECT * EXCLUDE (_rn) FROM (
  SELECT *, row_number() OVER (PARTITION BY id ORDER BY updated_at DESC) AS _rn
  FROM hosts WHERE id IS NOT NULL) WHERE _rn = 1
"""

LISTING_SNAPSHOT_HISTORY_SQL = """
WITH s AS (SELECT DISTINCT id, last_scraped FROM listings WHERE id IS NOT NULL)
SELECT id AS listing_id, last_scraped AS valid_from,
       lead(last_scraped) OVER (PARTITION BY id ORDER BY last_scraped) AS valid_to,
       lead(last_scraped) OVER (PARTITION BY id ORDER BY last_scraped) IS NULL AS is_current
FROM s
"""

LISTING_PRICE_CHANGES_SQL = """
WITH s AS (
  SELECT id, last_scraped, arg_max(price, (updated_at, price, minimum_nights, room_type, host_id)) AS price
  FROM listings WHERE id IS NOT NULL GROUP BY id, last_scraped),
h AS (
  SELECT id, last_scraped, price,
         lag(price) OVER (PARTITION BY id ORDER BY last_scraped) AS previous_price,
         lag(last_scraped) OVER (PARTITION BY id ORDER BY last_scraped) AS previous_snapshot
  FROM s)
SELECT id AS listing_id, last_scraped AS changed_at, previous_price, price,
       ROUND(CASE WHEN previous_price <> 0
                  THEN CAST(price - previous_price AS DOUBLE) * 100.0 / CAST(previous_price AS DOUBLE) END, 2)
           AS change_pct
FROM h WHERE previous_snapshot IS NOT NULL AND price IS DISTINCT FROM previous_price
"""

SUPERHOST_STATUS_CHANGES_SQL = """
WITH ranked AS (
  SELECT id, updated_at, is_superhost,
         row_number() OVER (PARTITION BY id, updated_at ORDER BY is_superhost DESC NULLS LAST, name DESC NULLS LAST)
           AS _rn
  FROM hosts WHERE id IS NOT NULL),
h AS (
  SELECT id, updated_at, is_superhost AS status,
         lag(is_superhost) OVER (PARTITION BY id ORDER BY updated_at) AS previous_status,
         lag(updated_at) OVER (PARTITION BY id ORDER BY updated_at) AS previous_snapshot
  FROM ranked WHERE _rn = 1)
SELECT id AS host_id, updated_at AS changed_at, previous_status, status
FROM h WHERE previous_snapshot IS NOT NULL AND status IS DISTINCT FROM previous_status
"""
