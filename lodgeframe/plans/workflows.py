"""End-to-end jobs: build and publish the layers, load a review export, refresh the dashboard,
run the quality report."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lodgeframe.operators import clean, marts, moon, quality, reports, snapshots
from lodgeframe.plans.batch import Raw, all_marts
from lodgeframe.session import new_work_path
from lodgeframe.sources import csv_io, repair, store

CLEAN_RELATIONS = ["clean_hosts", "clean_listings", "clean_reviews", "clean_calendar"]
MART_RELATIONS = ["listing_metrics", "host_metrics", "sentiment_by_room_type", "sentiment_by_moon_proximity"]


def _qualified(spark: SparkSession, name: str, database: str | None) -> str:
    """A database-qualified name, so a temporary view of the same name never stands in for the table."""
    return f"{database or spark.catalog.currentDatabase()}.{name}"


def row_counts(spark: SparkSession, names: Sequence[str], qualify=lambda n: n) -> DataFrame:
    """One row per relation name with its row count, read from the catalog."""
    parts = [
        spark.table(qualify(n)).agg(F.count(F.lit(1)).alias("rows")).select(F.lit(n).alias("relation"), "rows")
        for n in names
    ]
    return reduce(DataFrame.unionByName, parts)


def mart_relations(hosts: DataFrame, listings: DataFrame, reviews: DataFrame,
                   calendar: DataFrame) -> dict[str, DataFrame]:
    """The four marts, from cleaned relations."""
    return {
        "listing_metrics": marts.listing_metrics(listings, hosts, reviews),
        "host_metrics": marts.host_metrics(hosts, listings, reviews),
        "sentiment_by_room_type": marts.sentiment_by_room_type(reviews, listings),
        "sentiment_by_moon_proximity": moon.sentiment_by_moon_proximity(reviews, calendar),
    }


def layers(hosts: DataFrame, listings: DataFrame, reviews: DataFrame, calendar: DataFrame) -> dict[str, DataFrame]:
    """The four cleaned relations and four marts, by name, from raw DataFrames (lazy)."""
    cleaned = {
        "clean_hosts": clean.clean_hosts(hosts),
        "clean_listings": clean.clean_listings(listings),
        "clean_reviews": clean.clean_reviews(reviews),
        "clean_calendar": clean.clean_calendar(calendar),
    }
    return {**cleaned, **mart_relations(*cleaned.values())}


def build_rental_marts(spark: SparkSession, data_dir: str, database: str | None = None) -> DataFrame:
    """Batch build: raw exports to four saved cleaned tables and four saved marts.

    The cleaned tables are saved first and the marts are computed from the
    saved copies, so the parsing and filtering of raw reviews runs once and the
    marts scan only the columns they use. A rerun replaces every table.
    Returns one row per saved table with its row count after the write.
    """
    raw = Raw(spark, data_dir)
    cleaned = {
        "clean_hosts": raw.clean_hosts,
        "clean_listings": raw.clean_listings,
        "clean_reviews": raw.clean_reviews,
        "clean_calendar": raw.clean_calendar,
    }
    for name, df in cleaned.items():
        store.replace_table(df, _qualified(spark, name, database))
    saved = {name: spark.table(_qualified(spark, name, database)) for name in cleaned}
    built = mart_relations(saved["clean_hosts"], saved["clean_listings"], saved["clean_reviews"],
                           saved["clean_calendar"])
    for name, df in built.items():
        store.replace_table(df, _qualified(spark, name, database))
    return row_counts(spark, CLEAN_RELATIONS + MART_RELATIONS, lambda n: _qualified(spark, n, database))


def build_current_marts(spark: SparkSession, data_dir: str, database: str | None = None) -> DataFrame:
    """Batch build without repeats: the latest row per host and listing, each distinct review once.

    Saves the four cleaned tables and four marts under names that begin with
    ``current_``; a rerun replaces them. Fails if an id occurs twice in the
    listing or host mart. Returns the host mart.
    """
    raw = Raw(spark, data_dir)

    def save(name: str, df: DataFrame) -> DataFrame:
        table = _qualified(spark, f"current_{name}", database)
        store.replace_table(df, table)
        return spark.table(table)

    cleaned = [
        save("clean_hosts", clean.clean_hosts(snapshots.current_hosts(raw.hosts))),
        save("clean_listings", clean.clean_listings(snapshots.current_listings(raw.listings))),
        save("clean_reviews", quality.dedupe_reviews(raw.clean_reviews).drop("occurrences")),
        save("clean_calendar", raw.clean_calendar),
    ]
    built = {name: save(name, df) for name, df in mart_relations(*cleaned).items()}
    for name, key in (("listing_metrics", "listing_id"), ("host_metrics", "host_id")):
        if not quality.check_unique(built[name], key).isEmpty():
            raise ValueError(f"{key} is not unique in {name}")
    return built["host_metrics"]


def add_review_export(lines: DataFrame, listings: DataFrame, hosts: DataFrame, folder: str) -> DataFrame:
    """Add a review export to the saved reviews of ``folder`` and return the listing mart brought up to date.

    ``folder`` holds ``reviews``, ``quarantine`` and ``listing_metrics``. Reviews and
    rejected lines are kept per export file, and a file that comes again, corrected or not,
    replaces all its own rows and no others, so adding an export twice changes nothing. Every line
    but headers and empty ones is either a review or in quarantine with a reason;
    :func:`~lodgeframe.sources.store.saved_rows` reads both tables.
    """
    spark = lines.sparkSession
    records = repair.repair_csv(lines)
    fields = [c for c in records.columns if c not in ("file_name", "line_no")]
    records = records.withColumns({c: F.nullif(F.col(c), F.lit("")) for c in fields})
    place = ["file_name", "line_no"]
    rejected = clean.reject_reviews(records, keep=place).select(*place, "reason")
    unreadable = repair.unreadable_lines(lines).withColumn("reason", F.lit("unreadable"))
    files = lines.select("file_name").distinct()
    store.replace_partitions(clean.clean_reviews(records, keep=["file_name"]), files, f"{folder}/reviews")
    store.replace_partitions(rejected.unionByName(unreadable), files, f"{folder}/quarantine")
    mart = marts.listing_metrics(listings, hosts, store.saved_rows(spark, f"{folder}/reviews"))
    mart.write.mode("overwrite").parquet(f"{folder}/listing_metrics")
    return spark.read.parquet(f"{folder}/listing_metrics")


def add_review_export_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Save the loaded reviews in a new folder, then add the raw export lines to them."""
    raw = Raw(spark, data_dir)
    folder = new_work_path(spark, "reviews")
    loaded = spark.createDataFrame([("loaded",)], "file_name string")
    store.replace_partitions(raw.clean_reviews.withColumn("file_name", F.lit("loaded")), loaded, f"{folder}/reviews")
    return add_review_export(raw.review_lines, raw.clean_listings, raw.clean_hosts, folder)


def publish_layers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Register the four cleaned relations and four marts as temporary views for SQL users.

    The views are lazy definitions over the raw exports. Returns one row per
    view with its row count.
    """
    raw = Raw(spark, data_dir)
    layers = {
        "clean_hosts": raw.clean_hosts,
        "clean_listings": raw.clean_listings,
        "clean_reviews": raw.clean_reviews,
        "clean_calendar": raw.clean_calendar,
    }
    for name, df in layers.items():
        df.createOrReplaceTempView(name)
    built = mart_relations(*[spark.table(n) for n in CLEAN_RELATIONS])
    for name, df in built.items():
        df.createOrReplaceTempView(name)
    return row_counts(spark, CLEAN_RELATIONS + MART_RELATIONS)


@dataclass
class ExportLoad:
    """Outputs of loading a review export: the loaded table, the repair report and the loaded count."""

    table: DataFrame
    repair_report: DataFrame
    loaded_rows: DataFrame
    csv_folder: str


def load_review_export(spark: SparkSession, lines: DataFrame, table: str, csv_folder: str) -> ExportLoad:
    """From raw export lines to the loaded raw reviews table.

    Repairs the lines, writes the kept records as a new CSV folder, loads that
    folder tolerantly, replaces ``table`` with the result and counts it. The
    per-file repair report is saved beside it as ``<table>_repair_report``.
    """
    repaired = repair.repair_csv(lines).drop("file_name", "line_no")
    csv_io.write_csv(repaired, csv_folder)
    store.replace_table(repair.repair_report(lines), f"{table}_repair_report")
    store.replace_table(csv_io.load_csv_tolerant(spark, csv_folder), table)
    return ExportLoad(
        table=spark.table(table),
        repair_report=spark.table(f"{table}_repair_report"),
        loaded_rows=store.loaded_row_count(spark, table),
        csv_folder=csv_folder,
    )


def long_panel(panel: str, df: DataFrame, key: str | None, metrics: Mapping[str, str]) -> DataFrame:
    """A report panel in long form: (panel, key, metric, value) rows."""
    key_col = F.coalesce(F.col(key).cast("string"), F.lit("NULL")) if key else F.lit(None).cast("string")
    rows = F.array(*[
        F.struct(F.lit(label).alias("metric"), F.col(column).cast("double").alias("value"))
        for label, column in metrics.items()
    ])
    return df.select(key_col.alias("key"), F.inline(rows)).select(F.lit(panel).alias("panel"), "key", "metric", "value")


def dashboard_refresh(listing_mart: DataFrame, host_mart: DataFrame, room_type_sentiment: DataFrame,
                      moon_sentiment: DataFrame, room_types: Sequence[str] | None = None,
                      price_range: tuple[float, float] | None = None, superhost: str = "All") -> DataFrame:
    """Every panel of one dashboard refresh for one filter choice, as one long table.

    Panels: filter options, price bounds, KPIs, market by room type (these two
    filtered), host segments, overall sentiment and the moon comparison (these
    ignore the filters). Rows are (panel, key, metric, value).
    """
    filtered = reports.filter_listings(listing_mart, room_types, price_range, superhost)
    options = reports.room_type_options(listing_mart).withColumn("_offered", F.lit(1))
    moon_rows = reports.moon_period_comparison(moon_sentiment).withColumn(
        "_key", F.concat_ws(" / ", "period", "sentiment")
    )
    panels = [
        long_panel("room_type_options", options, "room_type", {"offered": "_offered"}),
        long_panel("price_bounds", reports.price_bounds(listing_mart), None,
                   {"price_min": "price_min", "price_max": "price_max"}),
        long_panel("market_kpis", reports.market_kpis_zero_filled(reports.market_kpis(filtered)), None,
                   {c: c for c in ["listings", "avg_price", "reviews", "satisfaction", "revenue_potential"]}),
        long_panel("market_by_room_type", reports.market_by_room_type(filtered), "room_type",
                   {c: c for c in ["listings", "avg_price", "avg_reviews"]}),
        long_panel("host_segments", reports.host_segments(host_mart), "is_superhost",
                   {c: c for c in ["hosts", "avg_portfolio_size", "satisfaction", "avg_price"]}),
        long_panel("sentiment_overall", reports.sentiment_overall(room_type_sentiment), "sentiment",
                   {"reviews": "reviews", "share": "share"}),
        long_panel("moon_period_comparison", moon_rows, "_key", {"sentiment_share_pct": "sentiment_share_pct"}),
    ]
    return reduce(DataFrame.unionByName, panels)


def quality_report(hosts: DataFrame, raw_listings: DataFrame, listings: DataFrame, reviews: DataFrame) -> DataFrame:
    """The data-quality run as one long table of (check, key, metric, value).

    Covers host key uniqueness, the superhost, room type and sentiment
    distributions, hosts without listings, the minimum-stay profile and
    duplicate reviews (number of duplicate groups and surplus rows).
    """
    duplicates = quality.duplicate_reviews(reviews).agg(
        F.count(F.lit(1)).alias("groups"),
        F.coalesce(F.sum(F.col("occurrences") - 1), F.lit(0)).alias("surplus_rows"),
    )
    parts = [
        long_panel("host_key_uniqueness", quality.host_key_uniqueness(hosts), None,
                   {"total_hosts": "total_hosts", "unique_hosts": "unique_hosts"}),
        long_panel("superhost_distribution", quality.superhost_distribution(hosts), "is_superhost",
                   {"count": "count"}),
        long_panel("hosts_without_listings", quality.hosts_without_listings(hosts, raw_listings), None,
                   {"hosts": "hosts_without_listings"}),
        long_panel("minimum_nights_profile", quality.minimum_nights_profile(listings), None,
                   {"min": "min", "max": "max", "avg": "avg"}),
        long_panel("room_type_distribution", quality.room_type_distribution(listings), "room_type",
                   {"count": "count_rooms"}),
        long_panel("sentiment_distribution", quality.sentiment_distribution(reviews), "sentiment",
                   {"count": "count"}),
        long_panel("duplicate_reviews", duplicates, None, {"groups": "groups", "surplus_rows": "surplus_rows"}),
    ]
    return reduce(DataFrame.unionByName, parts).withColumnRenamed("panel", "check")


# Jobs over an export folder.
def build_rental_marts_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return build_rental_marts(spark, data_dir)


def load_review_export_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the folder's review export lines into the ``raw_reviews`` table and return its rows."""
    lines = Raw(spark, data_dir).review_lines
    return load_review_export(spark, lines, "raw_reviews", new_work_path(spark, "review_export_csv")).table


def write_csv_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the repaired review export as CSV into a new folder and read it back."""
    repaired = repair.repair_csv(Raw(spark, data_dir).review_lines).drop("file_name", "line_no")
    folder = new_work_path(spark, "repaired_reviews_csv")
    csv_io.write_csv(repaired, folder)
    return csv_io.read_csv_text(spark, folder)


def replace_table_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Save the raw reviews as the ``reviews_copy`` table twice; the second run replaces the first."""
    reviews = Raw(spark, data_dir).reviews
    for _ in range(2):
        store.replace_table(reviews, "reviews_copy")
    return spark.table("reviews_copy")


def loaded_row_count_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the raw reviews into the ``reviews_loaded`` table and count its rows."""
    store.replace_table(Raw(spark, data_dir).reviews, "reviews_loaded")
    return store.loaded_row_count(spark, "reviews_loaded")


def dashboard_refresh_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """One refresh with the default filter. The two large marts are checkpointed to the shared
    folder once, so the seven panels read them instead of rebuilding them from the reviews."""
    listing_mart, host_mart, room_types, moons = all_marts(Raw(spark, data_dir))
    return dashboard_refresh(listing_mart.checkpoint(eager=True), host_mart.checkpoint(eager=True), room_types, moons)


def quality_report_job(spark: SparkSession, data_dir: str) -> DataFrame:
    raw = Raw(spark, data_dir)
    return quality_report(raw.clean_hosts, raw.listings, raw.clean_listings, raw.clean_reviews)

