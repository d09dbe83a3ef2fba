"""Batch jobs over a folder of raw exports.

Each function takes a session and the folder holding the raw tables
(``hosts``, ``listings``, ``reviews``, ``review_csv_lines``,
``full_moon_dates`` as Parquet), reads what it needs with the declared
schemas, and returns the job's result as a lazy DataFrame.
"""

from __future__ import annotations

from datetime import UTC, datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lodgeframe.operators import (browse, clean, context, guest_sketches, history, marts, moon, price_model, quality, reports, sentiment_model,
                                  snapshots, stats, term_sets, trends)
from lodgeframe.schemas import ACCEPTED_SENTIMENTS
from lodgeframe.session import checkpoint_root, configure, new_work_path, unique_table_name
from lodgeframe.sources import repair, store, tables


class Raw:
    """The raw tables of one export folder, read lazily with declared schemas.

    Times in the exports are UTC, so the session is switched to UTC (with the
    library's other runtime settings) before anything is read.
    """

    def __init__(self, spark: SparkSession, data_dir: str):
        configure(spark)
        self.spark = spark
        self.data_dir = data_dir

    @property
    def hosts(self) -> DataFrame:
        return tables.read_hosts(self.spark, self.data_dir)

    @property
    def listings(self) -> DataFrame:
        return tables.read_listings(self.spark, self.data_dir)

    @property
    def reviews(self) -> DataFrame:
        return tables.read_reviews(self.spark, self.data_dir)

    @property
    def review_lines(self) -> DataFrame:
        return tables.read_review_lines(self.spark, self.data_dir)

    @property
    def calendar(self) -> DataFrame:
        return tables.read_calendar(self.spark, self.data_dir)

    # Cleaned relations.
    @property
    def clean_hosts(self) -> DataFrame:
        return clean.clean_hosts(self.hosts)

    @property
    def clean_listings(self) -> DataFrame:
        return clean.clean_listings(self.listings)

    @property
    def clean_reviews(self) -> DataFrame:
        return clean.clean_reviews(self.reviews)

    @property
    def clean_calendar(self) -> DataFrame:
        return clean.clean_calendar(self.calendar)

    # Marts.
    @property
    def listing_metrics(self) -> DataFrame:
        return marts.listing_metrics(self.clean_listings, self.clean_hosts, self.clean_reviews)

    @property
    def host_metrics(self) -> DataFrame:
        return marts.host_metrics(self.clean_hosts, self.clean_listings, self.clean_reviews)

    @property
    def sentiment_by_room_type(self) -> DataFrame:
        return marts.sentiment_by_room_type(self.clean_reviews, self.clean_listings)

    @property
    def sentiment_by_moon_proximity(self) -> DataFrame:
        return moon.sentiment_by_moon_proximity(self.clean_reviews, self.clean_calendar)


# Cleaning.
def clean_hosts(spark: SparkSession, data_dir: str) -> DataFrame:
    return Raw(spark, data_dir).clean_hosts


def clean_listings(spark: SparkSession, data_dir: str) -> DataFrame:
    return Raw(spark, data_dir).clean_listings


def clean_reviews(spark: SparkSession, data_dir: str) -> DataFrame:
    return Raw(spark, data_dir).clean_reviews


def clean_calendar(spark: SparkSession, data_dir: str) -> DataFrame:
    return Raw(spark, data_dir).clean_calendar


# Marts.
def listing_review_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    return marts.listing_review_stats(Raw(spark, data_dir).clean_reviews)


def listing_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    return Raw(spark, data_dir).listing_metrics


def host_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    return Raw(spark, data_dir).host_metrics


def sentiment_by_room_type(spark: SparkSession, data_dir: str) -> DataFrame:
    return Raw(spark, data_dir).sentiment_by_room_type


def sentiment_by_moon_proximity(spark: SparkSession, data_dir: str) -> DataFrame:
    return Raw(spark, data_dir).sentiment_by_moon_proximity


def moon_proximity_flags(spark: SparkSession, data_dir: str) -> DataFrame:
    raw = Raw(spark, data_dir)
    return moon.moon_proximity_flags(raw.clean_reviews, raw.clean_calendar)


def sentiment_by_room_type_and_moon(spark: SparkSession, data_dir: str) -> DataFrame:
    raw = Raw(spark, data_dir)
    return moon.sentiment_by_room_type_and_moon(raw.clean_reviews, raw.clean_listings, raw.clean_calendar)


# Dashboard reports.
def room_type_options(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.room_type_options(Raw(spark, data_dir).listing_metrics)


def price_bounds(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.price_bounds(Raw(spark, data_dir).listing_metrics)


def filter_listings(spark: SparkSession, data_dir: str) -> DataFrame:
    """The filter with an example selection: two room types, 50 to 200 a night, superhosts only."""
    return reports.filter_listings(
        Raw(spark, data_dir).listing_metrics, ["Entire home", "Private room"], (50, 200), "Yes"
    )


def market_kpis(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.market_kpis(reports.filter_listings(Raw(spark, data_dir).listing_metrics))


def market_kpis_zero_filled(spark: SparkSession, data_dir: str) -> DataFrame:
    """KPIs of a selection that matches nothing (negative prices of non-superhost homes), zero-filled."""
    filtered = reports.filter_listings(Raw(spark, data_dir).listing_metrics, ["Entire home"], (-2, -1), "No")
    return reports.market_kpis_zero_filled(reports.market_kpis(filtered))


def market_by_room_type(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.market_by_room_type(reports.filter_listings(Raw(spark, data_dir).listing_metrics))


def host_segments(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.host_segments(Raw(spark, data_dir).host_metrics)


def sentiment_overall(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.sentiment_overall(Raw(spark, data_dir).sentiment_by_room_type)


def moon_period_comparison(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.moon_period_comparison(Raw(spark, data_dir).sentiment_by_moon_proximity)


# Findings across all reviews.
def review_anomalies(spark: SparkSession, data_dir: str) -> DataFrame:
    return trends.review_anomalies(Raw(spark, data_dir).clean_reviews)


def full_moon_effect_test(spark: SparkSession, data_dir: str) -> DataFrame:
    raw = Raw(spark, data_dir)
    return trends.full_moon_effect_test(raw.clean_reviews, raw.clean_calendar)


def complaint_terms(spark: SparkSession, data_dir: str) -> DataFrame:
    return trends.complaint_terms(Raw(spark, data_dir).clean_reviews)


def market_by_moon_filter(spark: SparkSession, data_dir: str) -> DataFrame:
    raw = Raw(spark, data_dir)
    return trends.market_by_moon_filter(raw.clean_listings, raw.clean_hosts, raw.clean_reviews, raw.clean_calendar)


# Quarantines.
def reject_reviews(spark: SparkSession, data_dir: str) -> DataFrame:
    """The reviews that cleaning drops, saved as the ``rejected_reviews`` table and read back."""
    return _saved(spark, clean.reject_reviews(Raw(spark, data_dir).reviews), "rejected_reviews")


def reject_listings(spark: SparkSession, data_dir: str) -> DataFrame:
    """The listings that cleaning drops, saved as the ``rejected_listings`` table and read back."""
    return _saved(spark, clean.reject_listings(Raw(spark, data_dir).listings), "rejected_listings")


# Data-quality profiles.
def check_cleaned_tables(spark: SparkSession, data_dir: str) -> DataFrame:
    raw = Raw(spark, data_dir)
    return quality.check_cleaned_tables(raw.clean_hosts, raw.clean_listings, raw.clean_reviews, raw.clean_calendar)


def host_key_uniqueness(spark: SparkSession, data_dir: str) -> DataFrame:
    return quality.host_key_uniqueness(Raw(spark, data_dir).clean_hosts)


def superhost_distribution(spark: SparkSession, data_dir: str) -> DataFrame:
    return quality.superhost_distribution(Raw(spark, data_dir).clean_hosts)


def hosts_without_listings(spark: SparkSession, data_dir: str) -> DataFrame:
    raw = Raw(spark, data_dir)
    return quality.hosts_without_listings(raw.clean_hosts, raw.listings)


def minimum_nights_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    return quality.minimum_nights_profile(Raw(spark, data_dir).clean_listings)


def room_type_distribution(spark: SparkSession, data_dir: str) -> DataFrame:
    return quality.room_type_distribution(Raw(spark, data_dir).clean_listings)


def sentiment_distribution(spark: SparkSession, data_dir: str) -> DataFrame:
    return quality.sentiment_distribution(Raw(spark, data_dir).clean_reviews)


def duplicate_reviews(spark: SparkSession, data_dir: str) -> DataFrame:
    return quality.duplicate_reviews(Raw(spark, data_dir).clean_reviews)


def dedupe_reviews(spark: SparkSession, data_dir: str) -> DataFrame:
    return quality.dedupe_reviews(Raw(spark, data_dir).clean_reviews)


def referential_integrity_report(spark: SparkSession, data_dir: str) -> DataFrame:
    raw = Raw(spark, data_dir)
    return quality.referential_integrity_report(raw.clean_listings, raw.clean_hosts, raw.clean_reviews)


def column_completeness_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    raw = Raw(spark, data_dir)
    return quality.column_completeness_profile({"hosts": raw.hosts, "listings": raw.listings, "reviews": raw.reviews})


# Declared checks.
def check_not_null(spark: SparkSession, data_dir: str) -> DataFrame:
    """Host mart rows without a superhost status."""
    return quality.check_not_null(Raw(spark, data_dir).host_metrics, "is_superhost")


def check_unique(spark: SparkSession, data_dir: str) -> DataFrame:
    """Listing ids held by more than one listing mart row."""
    return quality.check_unique(Raw(spark, data_dir).listing_metrics, "listing_id")


def check_accepted_values(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sentiment labels of clean reviews outside the accepted three."""
    return quality.check_accepted_values(Raw(spark, data_dir).clean_reviews, "sentiment", ACCEPTED_SENTIMENTS)


def all_marts(raw: Raw) -> tuple[DataFrame, DataFrame, DataFrame, DataFrame]:
    """The listing, host, room type and moon marts from a single scan of the raw reviews.

    The cleaned reviews are saved once without their texts, and the marts read that far smaller
    table. Its counts per listing serve both the listing and the host mart.
    """
    path = new_work_path(raw.spark, "short_reviews")
    raw.clean_reviews.select("listing_id", "review_date", "reviewer_name", "sentiment").write.parquet(path)
    reviews = raw.spark.read.parquet(path)
    per_listing = marts.listing_review_stats(reviews).checkpoint(eager=True)
    return (marts.listing_metrics_from_stats(raw.clean_listings, raw.clean_hosts, per_listing),
            marts.host_metrics_from_stats(raw.clean_hosts, raw.clean_listings, per_listing),
            marts.sentiment_by_room_type(reviews, raw.clean_listings), moon.sentiment_by_moon_proximity(reviews, raw.clean_calendar))


def check_marts(spark: SparkSession, data_dir: str) -> DataFrame:
    """The fourteen mart checks."""
    return quality.check_marts(*all_marts(Raw(spark, data_dir)))


# Statistics, sketches and samples.
def room_type_price_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    return stats.room_type_price_stats(Raw(spark, data_dir).clean_listings)


def price_outliers(spark: SparkSession, data_dir: str) -> DataFrame:
    return stats.price_outliers(Raw(spark, data_dir).clean_listings)


def approx_price_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    return stats.approx_price_quantiles(Raw(spark, data_dir).clean_listings)


def approx_distinct_reviewers_per_listing(spark: SparkSession, data_dir: str) -> DataFrame:
    return stats.approx_distinct_reviewers_per_listing(Raw(spark, data_dir).clean_reviews)


def heavy_hitter_listings(spark: SparkSession, data_dir: str) -> DataFrame:
    return stats.heavy_hitter_listings(Raw(spark, data_dir).clean_reviews)


def sample_reviews_stratified(spark: SparkSession, data_dir: str) -> DataFrame:
    """One percent of clean reviews per label; each raw row draws by its content and its place in the file."""
    located = tables.with_row_location(Raw(spark, data_dir).reviews)
    reviews = clean.clean_reviews(located, keep=tables.ROW_LOCATION)
    return stats.sample_reviews_stratified(reviews, row_key=tables.ROW_LOCATION)


# Context, trends and scores.
def _saved(spark: SparkSession, df: DataFrame, name: str) -> DataFrame:
    """Create or replace the named table (in the current database) from ``df`` and read it back."""
    qualified = f"{spark.catalog.currentDatabase()}.{name}"
    store.replace_table(df, qualified)
    return spark.table(qualified)


def reviews_with_context(spark: SparkSession, data_dir: str) -> DataFrame:
    """The wide review fact table, saved as the ``reviews_with_context`` table and read back."""
    raw = Raw(spark, data_dir)
    wide = context.reviews_with_context(raw.clean_reviews, raw.clean_listings, raw.clean_hosts)
    return _saved(spark, wide, "reviews_with_context")


def listing_review_velocity(spark: SparkSession, data_dir: str) -> DataFrame:
    return context.listing_review_velocity(Raw(spark, data_dir).clean_reviews)


def sentiment_trend_monthly(spark: SparkSession, data_dir: str) -> DataFrame:
    return context.sentiment_trend_monthly(Raw(spark, data_dir).clean_reviews)


def host_ranking(spark: SparkSession, data_dir: str) -> DataFrame:
    return context.host_ranking(Raw(spark, data_dir).host_metrics)


def listing_mean_sentiment(spark: SparkSession, data_dir: str) -> DataFrame:
    raw = Raw(spark, data_dir)
    return context.listing_mean_sentiment(raw.clean_listings, raw.clean_reviews)


def listing_popularity_score(spark: SparkSession, data_dir: str) -> DataFrame:
    raw = Raw(spark, data_dir)
    return context.listing_popularity_score(raw.clean_listings, raw.clean_reviews)


# Snapshots.
def upsert_current_listings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge the listing snapshots into a new current-listings table, twice: the second merge changes nothing."""
    listings = Raw(spark, data_dir).listings
    table = unique_table_name("current_listings")
    for _ in range(2):
        store.merge_latest(spark, listings, table, "id", snapshots.LISTING_SNAPSHOT_ORDER)
    return store.read_merged(spark, table)


def upsert_current_hosts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge the host snapshots into a new current-hosts table, twice: the second merge changes nothing."""
    hosts = Raw(spark, data_dir).hosts
    table = unique_table_name("current_hosts")
    for _ in range(2):
        store.merge_latest(spark, hosts, table, "id", snapshots.HOST_SNAPSHOT_ORDER)
    return store.read_merged(spark, table)


def listing_snapshot_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """The validity history of listings, saved as the ``listing_snapshot_history`` table and read back."""
    return _saved(spark, snapshots.listing_snapshot_history(Raw(spark, data_dir).listings), "listing_snapshot_history")


def listing_price_range(spark: SparkSession, data_dir: str) -> DataFrame:
    return snapshots.listing_price_range(Raw(spark, data_dir).listings)


def listing_price_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    return snapshots.listing_price_changes(Raw(spark, data_dir).listings)


def listing_activation_lag(spark: SparkSession, data_dir: str) -> DataFrame:
    raw = Raw(spark, data_dir)
    return context.listing_activation_lag(raw.clean_listings, raw.clean_reviews)


def superhost_status_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    return snapshots.superhost_status_changes(Raw(spark, data_dir).hosts)


def host_portfolio_concentration(spark: SparkSession, data_dir: str) -> DataFrame:
    return context.host_portfolio_concentration(Raw(spark, data_dir).clean_listings)


# Complaints.
def complaint_term_sets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Words that at least one in twenty negative reviews hold together."""
    raw = Raw(spark, data_dir)
    checkpoint_root(spark)
    return term_sets.complaint_term_sets(raw.clean_reviews)


# Free filters.
def browse_tables(spark: SparkSession, data_dir: str) -> DataFrame:
    """An example search: reviews since 2020, not positive, that mention a certain phrase."""
    raw = Raw(spark, data_dir)
    relations = {"clean_hosts": raw.clean_hosts, "clean_listings": raw.clean_listings, "clean_reviews": raw.clean_reviews,
                 "clean_calendar": raw.clean_calendar, "listing_metrics": raw.listing_metrics, "host_metrics": raw.host_metrics,
                 "sentiment_by_room_type": raw.sentiment_by_room_type, "sentiment_by_moon_proximity": raw.sentiment_by_moon_proximity}
    return browse.browse(relations, "clean_reviews", [
        ("review_date", "≥", datetime(2020, 1, 1, tzinfo=UTC)), ("sentiment", "in", ["negative", "neutral"]), ("review_text", "contains", 'the "SEA view"')])


def filtered_dashboard(spark: SparkSession, data_dir: str) -> DataFrame:
    """The dashboard for two room types, 50 to 200 a night, superhosts only, counting reviews near a full moon."""
    raw = Raw(spark, data_dir)
    return trends.filtered_dashboard(raw.clean_listings, raw.clean_hosts, raw.clean_reviews, raw.clean_calendar,
                                     ["Entire home", "Private room"], (50, 200), "Yes", "Yes")


# Prices, guests and listings over time.
def review_price_at_date(spark: SparkSession, data_dir: str) -> DataFrame:
    raw = Raw(spark, data_dir)
    return history.review_price_at_date(raw.clean_reviews, raw.listings)


def market_history(spark: SparkSession, data_dir: str) -> DataFrame:
    raw = Raw(spark, data_dir)
    return history.market_history(raw.clean_reviews, raw.listings)


def listing_survival(spark: SparkSession, data_dir: str) -> DataFrame:
    raw = Raw(spark, data_dir)
    return history.listing_survival(raw.clean_reviews, raw.listings)


def sentiment_change_points(spark: SparkSession, data_dir: str) -> DataFrame:
    return history.sentiment_change_points(Raw(spark, data_dir).clean_reviews)


def price_drivers(spark: SparkSession, data_dir: str) -> DataFrame:
    """The price model over the latest row per listing and host and each distinct review once.

    Reviews are only counted, so 128 bits of a text's SHA-256 digest tell it from others and are shuffled in its place.
    """
    raw = Raw(spark, data_dir)
    reviews = raw.clean_reviews.withColumn("review_text", F.substring(F.unhex(F.sha2("review_text", 256)), 1, 16))
    return price_model.price_drivers(clean.clean_listings(snapshots.current_listings(raw.listings)),
                                     clean.clean_hosts(snapshots.current_hosts(raw.hosts)), quality.dedupe_reviews(reviews))


def reviewer_sketch_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Save summaries of the reviews up to 2020, add those of later reviews, and answer from the saved summaries."""
    raw = Raw(spark, data_dir)
    path = new_work_path(spark, "guest_summaries")
    for part in ("review_date < '2021-01-01'", "review_date >= '2021-01-01'"):
        guest_sketches.add_reviews(path, raw.clean_reviews.filter(part), raw.clean_listings)
    return guest_sketches.guests_by_month(spark.read.parquet(path))


# CSV repair.
def repair_csv(spark: SparkSession, data_dir: str) -> DataFrame:
    return repair.repair_csv(Raw(spark, data_dir).review_lines)


def repair_report(spark: SparkSession, data_dir: str) -> DataFrame:
    return repair.repair_report(Raw(spark, data_dir).review_lines)


# Sentiment model.
def train_sentiment_classifier(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train on 80% of labelled clean reviews, save the model, report held-out quality per label."""
    _, report = sentiment_model.train_and_evaluate(
        Raw(spark, data_dir).clean_reviews, new_work_path(spark, "sentiment_model")
    )
    return report


def predict_missing_sentiment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Label clean reviews whose label is missing or not an accepted one, with a model trained as above."""
    reviews = Raw(spark, data_dir).clean_reviews
    model, _ = sentiment_model.train_and_evaluate(reviews)
    return sentiment_model.predict_missing(model, reviews)
