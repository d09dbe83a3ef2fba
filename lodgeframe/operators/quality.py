"""Data-quality profiles and declared checks.

Profiles (key uniqueness, distributions, duplicates, completeness,
referential integrity) return small DataFrames to read or act on. Declared
checks return the offending rows, so an empty result means the check passes;
:func:`check_marts` runs the fourteen declared mart checks and reports their
failure counts as one table.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from lodgeframe.functions.parsing import is_blank
from lodgeframe.operators.clean import CLEAN_CTES
from lodgeframe.schemas import ACCEPTED_SENTIMENTS


def host_key_uniqueness(hosts: DataFrame) -> DataFrame:
    """Host ids beside distinct host ids of the clean hosts; they differ when ids repeat."""
    return hosts.agg(
        F.count("host_id").alias("total_hosts"),
        F.count_distinct("host_id").alias("unique_hosts"),
    )


def value_counts(df: DataFrame, column: str, count_name: str = "count") -> DataFrame:
    """Rows per exact value of ``column`` (NULL is its own row), most frequent first."""
    return (
        df.groupBy(column)
        .agg(F.count(F.lit(1)).alias(count_name))
        .orderBy(F.desc(count_name), F.asc_nulls_last(column))
    )


def superhost_distribution(hosts: DataFrame) -> DataFrame:
    return value_counts(hosts, "is_superhost")


def room_type_distribution(listings: DataFrame) -> DataFrame:
    return value_counts(listings, "room_type", "count_rooms")


def sentiment_distribution(reviews: DataFrame) -> DataFrame:
    return value_counts(reviews, "sentiment")


def hosts_without_listings(hosts: DataFrame, raw_listings: DataFrame) -> DataFrame:
    """Clean host rows whose id is the host of no raw listing row (cleaning does not matter here)."""
    listed = raw_listings.select("host_id").filter(F.col("host_id").isNotNull()).distinct()
    return hosts.join(listed, "host_id", "left_anti").agg(F.count(F.lit(1)).alias("hosts_without_listings"))


def minimum_nights_profile(listings: DataFrame) -> DataFrame:
    """Smallest, largest and unrounded mean minimum stay."""
    return listings.agg(
        F.min("minimum_nights").alias("min"),
        F.max("minimum_nights").alias("max"),
        F.avg("minimum_nights").alias("avg"),
    )


def duplicate_reviews(reviews: DataFrame) -> DataFrame:
    """Groups of reviews sharing listing, date and reviewer (NULL names group together) seen more than once."""
    keys = ["listing_id", "review_date", "reviewer_name"]
    return (
        reviews.groupBy(*keys)
        .agg(F.count(F.lit(1)).alias("occurrences"))
        .filter(F.col("occurrences") > 1)
        .orderBy(F.desc("occurrences"), *[F.asc_nulls_last(k) for k in keys])
    )


def dedupe_reviews(reviews: DataFrame) -> DataFrame:
    """Clean reviews with exact repeats collapsed, keeping how many times each was submitted.

    Few reviews are repeats, so counting before the shuffle would only hold the texts of a whole input split in memory.
    The shuffle has a set number of parts, as Spark would otherwise merge small ones, to be held in memory together.
    """
    keys = ["listing_id", "review_date", "reviewer_name", "review_text", "sentiment"]
    parts = int(reviews.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    return reviews.repartition(parts, *keys).groupBy(*keys).agg(F.count(F.lit(1)).alias("occurrences"))


# Declared checks.
def check_not_null(df: DataFrame, column: str) -> DataFrame:
    """Rows whose ``column`` is NULL."""
    return df.filter(F.col(column).isNull())


def check_unique(df: DataFrame, column: str) -> DataFrame:
    """Non-NULL values of ``column`` held by more than one row, with their row counts."""
    return (
        df.filter(F.col(column).isNotNull())
        .groupBy(column)
        .agg(F.count(F.lit(1)).alias("n_records"))
        .filter(F.col("n_records") > 1)
    )


def check_accepted_values(df: DataFrame, column: str, values: Sequence[str]) -> DataFrame:
    """Non-NULL values of ``column`` outside ``values`` (compared exactly), with their row counts."""
    return (
        df.filter(F.col(column).isNotNull() & ~F.col(column).isin(list(values)))
        .groupBy(F.col(column).alias("value"))
        .agg(F.count(F.lit(1)).alias("n_records"))
    )


def check_failures(relation: str, df: DataFrame, not_null: Sequence[str] = (), unique: str | None = None,
                   accepted: Mapping[str, Sequence[str]] | None = None) -> DataFrame:
    """Failure counts of one relation's declared checks, as (relation, column, check, failures) rows.

    All checks of a relation are answered by one aggregation: when a unique
    column is declared the relation is grouped by it once, and NULL counts
    and out-of-list values ride along as partial sums of that grouping.
    """
    accepted = dict(accepted or {})
    metrics: list[tuple[str, str, Column]] = []
    if unique is None:
        base = df
        for c in not_null:
            metrics.append((c, "not_null", F.count_if(F.col(c).isNull())))
        for c, values in accepted.items():
            bad = F.when(F.col(c).isNotNull() & ~F.col(c).isin(list(values)), F.col(c))
            metrics.append((c, "accepted_values", F.count_distinct(bad)))
    else:
        partial = [F.count(F.lit(1)).alias("_rows")]
        partial += [F.count_if(F.col(c).isNull()).alias(f"_null_{i}") for i, c in enumerate(not_null)]
        base = df.groupBy(unique).agg(*partial)
        for i, c in enumerate(not_null):
            metrics.append((c, "not_null", F.sum(f"_null_{i}")))
        metrics.append((unique, "unique", F.count_if(F.col(unique).isNotNull() & (F.col("_rows") > 1))))
        for c, values in accepted.items():
            raise ValueError(f"accepted_values on {c} cannot be combined with a unique check")
    summary = base.agg(*[F.coalesce(m, F.lit(0)).cast("bigint").alias(f"_m{i}") for i, (_, _, m) in enumerate(metrics)])
    rows = F.array(*[
        F.struct(F.lit(c).alias("column"), F.lit(check).alias("check"), F.col(f"_m{i}").alias("failures"))
        for i, (c, check, _) in enumerate(metrics)
    ])
    return summary.select(F.inline(rows)).select(F.lit(relation).alias("relation"), "column", "check", "failures")


def check_marts(listing_mart: DataFrame, host_mart: DataFrame, room_type_sentiment: DataFrame,
                moon_sentiment: DataFrame) -> DataFrame:
    """The fourteen declared mart checks with their failure counts and a pass flag."""
    labels = {"sentiment": ACCEPTED_SENTIMENTS}
    parts = [
        check_failures("listing_metrics", listing_mart, ["listing_id", "room_type", "price"], unique="listing_id"),
        check_failures("host_metrics", host_mart, ["host_id", "is_superhost", "nb_listings"], unique="host_id"),
        check_failures("sentiment_by_room_type", room_type_sentiment, ["room_type", "sentiment"], accepted=labels),
        check_failures("sentiment_by_moon_proximity", moon_sentiment, ["is_near_full_moon", "sentiment"],
                       accepted=labels),
    ]
    return reduce(DataFrame.unionByName, parts).withColumn("passed", F.col("failures") == 0)


def missing_references(relation: str, df: DataFrame, column: str, known: DataFrame, known_column: str) -> DataFrame:
    """How many rows hold a non-NULL ``column`` that is no value of ``known``; rows are reduced per value first."""
    used = df.filter(F.col(column).isNotNull()).groupBy(column).agg(F.count(F.lit(1)).alias("_rows"))
    missing = used.join(known.select(F.col(known_column).alias(column)).distinct(), column, "left_anti")
    return missing.agg(F.coalesce(F.sum("_rows"), F.lit(0)).alias("failures")).select(
        F.lit(relation).alias("relation"), F.lit(column).alias("column"), F.lit("relationships").alias("check"), "failures")


def check_cleaned_tables(hosts: DataFrame, listings: DataFrame, reviews: DataFrame, calendar: DataFrame) -> DataFrame:
    """The seventeen checks declared on the cleaned tables: one row each, with its number of failures.

    Repeated reviews are found by a digest of their text, so texts are not shuffled.
    """
    text = F.sha2("review_text", 256)
    repeats = (
        reviews.groupBy("listing_id", "review_date", "reviewer_name", "sentiment", text.alias("_text"))
        .agg(F.count(F.lit(1)).alias("_rows")).agg(F.count_if(F.col("_rows") > 1).alias("failures"))
        .select(F.lit("clean_reviews").alias("relation"), F.lit("*").alias("column"), F.lit("unique").alias("check"), "failures")
    )
    parts = [
        check_failures("clean_hosts", hosts, ["host_id", "is_superhost"], "host_id"),
        check_failures("clean_listings", listings, ["listing_id", "room_type", "price"], "listing_id"),
        missing_references("clean_listings", listings, "host_id", hosts, "host_id"),
        check_failures("clean_reviews", reviews, ["listing_id", "review_date", "review_text", "sentiment"],
                       accepted={"sentiment": ACCEPTED_SENTIMENTS}),
        missing_references("clean_reviews", reviews, "listing_id", listings, "listing_id"),
        repeats,
        check_failures("clean_calendar", calendar, ["full_moon_date"], "full_moon_date"),
    ]
    return reduce(DataFrame.unionByName, parts).withColumn("passed", F.col("failures") == 0)


def referential_integrity_report(listings: DataFrame, hosts: DataFrame, reviews: DataFrame) -> DataFrame:
    """Clean listings of unknown hosts and clean reviews of unknown listings.

    Listings are first counted per host id and reviews per listing id, so the
    largest portfolio and the most reviewed listing each reach their join as
    one row.
    """
    host_ids = hosts.select("host_id").distinct().withColumn("_known", F.lit(True))
    per_host = listings.groupBy("host_id").agg(F.count(F.lit(1)).alias("_n"))
    listing_side = per_host.join(host_ids, "host_id", "left").agg(
        F.coalesce(F.sum("_n"), F.lit(0)).alias("child_rows"),
        F.coalesce(F.sum(F.when(F.col("host_id").isNull(), F.col("_n"))), F.lit(0)).alias("null_refs"),
        F.coalesce(F.sum(F.when(F.col("host_id").isNotNull() & F.col("_known").isNull(), F.col("_n"))),
                   F.lit(0)).alias("orphan_rows"),
    )
    listing_ids = listings.select("listing_id").distinct().withColumn("_known", F.lit(True))
    per_listing = reviews.groupBy("listing_id").agg(F.count(F.lit(1)).alias("_n"))
    review_side = per_listing.join(listing_ids, "listing_id", "left").agg(
        F.coalesce(F.sum("_n"), F.lit(0)).alias("child_rows"),
        F.coalesce(F.sum(F.when(F.col("listing_id").isNull(), F.col("_n"))), F.lit(0)).alias("null_refs"),
        F.coalesce(F.sum(F.when(F.col("listing_id").isNotNull() & F.col("_known").isNull(), F.col("_n"))),
                   F.lit(0)).alias("orphan_rows"),
    )
    columns = ["child_rows", "null_refs", "orphan_rows"]
    return listing_side.select(F.lit("listings.host_id").alias("reference"),
                               *[F.col(c).cast("bigint") for c in columns]).unionByName(
        review_side.select(F.lit("reviews.listing_id").alias("reference"), *[F.col(c).cast("bigint") for c in columns])
    )


def column_completeness(table_name: str, df: DataFrame) -> DataFrame:
    """Per column of a raw table: rows, NULLs, blank texts and exact distinct non-NULL values.

    The table is unpivoted to (column, value) and counted per distinct value
    first, so one shuffle serves every column and no column is gathered in
    one task. Values travel through that shuffle as 128-bit fingerprints (two
    independently seeded 64-bit hashes) instead of their
    full text, which keeps long free-text columns from dominating the
    shuffle; a collision among 10^11 distinct values of one column has a
    probability near 10^-17. Values are hashed in their own type, which is
    exact for every type of these tables (text byte for byte).
    """
    fields = df.schema.fields
    text_columns = {f.name for f in fields if isinstance(f.dataType, T.StringType)}
    cells = []
    for i, f in enumerate(fields):
        value = F.col(f.name)
        blank = is_blank(value) if f.name in text_columns else F.lit(False)
        cells.append(F.struct(
            F.lit(i).alias("position"),
            F.lit(f.name).alias("column_name"),
            F.when(value.isNotNull(), F.xxhash64(F.lit(1), value)).alias("h1"),
            F.when(value.isNotNull(), F.xxhash64(F.lit(2), value)).alias("h2"),
            F.coalesce(blank, F.lit(False)).alias("blank"),
        ))
    long_form = df.select(F.inline(F.array(*cells)))
    per_value = long_form.groupBy("position", "column_name", "h1", "h2").agg(
        F.count(F.lit(1)).alias("_n"), F.max("blank").alias("blank")
    )
    return (
        per_value.groupBy("position", "column_name")
        .agg(
            F.sum("_n").alias("rows"),
            F.coalesce(F.sum(F.when(F.col("h1").isNull(), F.col("_n"))), F.lit(0)).alias("nulls"),
            F.coalesce(F.sum(F.when(F.col("blank"), F.col("_n"))), F.lit(0)).alias("blanks"),
            F.count("h1").alias("distinct_values"),
        )
        .select(F.lit(table_name).alias("table_name"), "position", "column_name", "rows", "nulls", "blanks",
                "distinct_values")
    )


def column_completeness_profile(tables: Mapping[str, DataFrame]) -> DataFrame:
    """:func:`column_completeness` of several raw tables, in table then column order."""
    parts = [
        column_completeness(name, df).withColumn("_table", F.lit(i))
        for i, (name, df) in enumerate(tables.items())
    ]
    return (
        reduce(DataFrame.unionByName, parts)
        .orderBy("_table", "position")
        .select("table_name", "column_name", F.col("rows").cast("bigint"), F.col("nulls").cast("bigint"),
                F.col("blanks").cast("bigint"), F.col("distinct_values").cast("bigint"))
    )


# Reference SQL for the profiles and checks.
HOST_KEY_UNIQUENESS_SQL = f"""
WITH {CLEAN_CTES}
SELECT COUNT(host_id) AS total_hosts, COUNT(DISTINCT host_id) AS unique_hosts FROM clean_hosts
"""

SUPERHOST_DISTRIBUTION_SQL = f"""
WITH {CLEAN_CTES}
SELECT is_superhost, COUNT(*) AS count FROM clean_hosts GROUP BY is_superhost ORDER BY count DESC, is_superhost
"""

HOSTS_WITHOUT_LISTINGS_SQL = f"""
WITH {CLEAN_CTES}
SELECT COUNT(*) AS hosts_without_listings FROM clean_hosts h
WHERE NOT EXISTS (SELECT 1 FROM listings l WHERE l.host_id = h.host_id)
"""

MINIMUM_NIGHTS_PROFILE_SQL = f"""
WITH {CLEAN_CTES}
SELECT MIN(minimum_nights) AS min, MAX(minimum_nights) AS max, AVG(minimum_nights) AS avg FROM clean_listings
"""

ROOM_TYPE_DISTRIBUTION_SQL = f"""
WITH {CLEAN_CTES}
SELECT room_type, COUNT(*) AS count_rooms FROM clean_listings GROUP BY room_type ORDER BY count_rooms DESC, room_type
"""

SENTIMENT_DISTRIBUTION_SQL = f"""
WITH {CLEAN_CTES}
SELECT sentiment, COUNT(*) AS count FROM clean_reviews GROUP BY sentiment ORDER BY count DESC, sentiment
"""

DUPLICATE_REVIEWS_SQL = f"""
WITH {CLEAN_CTES}
SELECT listing_id, review_date, reviewer_name, COUNT(*) AS occurrences
FROM clean_reviews GROUP BY listing_id, review_date, reviewer_name HAVING COUNT(*) > 1
ORDER BY occurrences DESC, listing_id, review_date, reviewer_name
"""

DEDUPE_REVIEWS_SQL = f"""
WITH {CLEAN_CTES}
SELECT listing_id, review_date, reviewer_name, review_text, sentiment, COUNT(*) AS occurrences
FROM clean_reviews GROUP BY ALL
"""

UNACCEPTED_SENTIMENTS_SQL = f"""
WITH {CLEAN_CTES}
SELECT sentiment AS value, COUNT(*) AS n_records FROM clean_reviews
WHERE sentiment IS NOT NULL AND sentiment NOT IN ('positive', 'negative', 'neutral')
GROUP BY sentiment
"""

REFERENTIAL_INTEGRITY_REPORT_SQL = f"""
WITH {CLEAN_CTES}
SELECT 'listings.host_id' AS reference, COUNT(*) AS child_rows, COUNT(*) FILTER (WHERE host_id IS NULL) AS null_refs,
       COUNT(*) FILTER (WHERE host_id IS NOT NULL AND host_id NOT IN (SELECT host_id FROM clean_hosts)) AS orphan_rows
FROM clean_listings
UNION ALL
SELECT 'reviews.listing_id', COUNT(*), COUNT(*) FILTER (WHERE listing_id IS NULL),
       COUNT(*) FILTER (WHERE listing_id IS NOT NULL
                        AND listing_id NOT IN (SELECT listing_id FROM clean_listings))
FROM clean_reviews
"""


def _completeness_sql(table: str, columns: Sequence[tuple[str, bool]]) -> str:
    parts = []
    for name, text in columns:
        blanks = (f"COUNT(*) FILTER (WHERE {name} IS NOT NULL AND NOT regexp_matches({name}, '[^\\p{{Zs}}]'))"
                  if text else "0")
        parts.append(
            f"SELECT '{table}' AS table_name, '{name}' AS column_name, COUNT(*) AS rows, "
            f"COUNT(*) FILTER (WHERE {name} IS NULL) AS nulls, CAST({blanks} AS BIGINT) AS blanks, "
            f"COUNT(DISTINCT {name}) AS distinct_values FROM {table}"
        )
    return "\nUNION ALL\n".join(parts)


COLUMN_COMPLETENESS_PROFILE_SQL = "\nUNION ALL\n".join([
    _completeness_sql("hosts", [("id", False), ("name", True), ("is_superhost", True), ("created_at", False),
                                ("updated_at", False)]),
    _completeness_sql("listings", [("id", False), ("listing_url", True), ("name", True), ("room_type", True),
                                   ("minimum_nights", False), ("host_id", False), ("price", False),
                                   ("created_at", False), ("updated_at", False), ("last_scraped", False),
                                   ("host_since", False)]),
    _completeness_sql("reviews", [("listing_id", True), ("date", True), ("reviewer_name", True),
                                  ("comments", True), ("sentiment", True)]),
])
