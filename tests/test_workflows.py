"""End-to-end jobs: saved layers, views, the export load, table replacement, dashboard and quality runs."""

from __future__ import annotations

from pyspark.sql import functions as F

from lodgeframe.plans import batch, workflows


def counts(df):
    return {r.relation: r.rows for r in df.collect()}


def test_build_saves_every_layer_with_query_row_counts(spark, small_dir):
    first = counts(workflows.build_rental_marts(spark, small_dir, None))
    again = counts(workflows.build_rental_marts(spark, small_dir, None))
    assert first == again
    raw = batch.Raw(spark, small_dir)
    assert first["clean_reviews"] == raw.clean_reviews.count()
    assert first["listing_metrics"] == raw.listing_metrics.count()
    assert first["sentiment_by_moon_proximity"] == raw.sentiment_by_moon_proximity.count()
    assert set(first) == set(workflows.CLEAN_RELATIONS + workflows.MART_RELATIONS)


def test_published_views_answer_sql(spark, small_dir):
    published = counts(workflows.publish_layers(spark, small_dir))
    assert spark.sql("SELECT COUNT(*) FROM host_metrics").first()[0] == published["host_metrics"]


def test_export_load_equals_repaired_lines(spark, small_dir):
    loaded = workflows.load_review_export_job(spark, small_dir)
    repaired = batch.repair_csv(spark, small_dir).drop("file_name", "line_no")
    as_null = repaired.select(*[F.when(F.col(c) == "", None).otherwise(F.col(c)).alias(c) for c in repaired.columns])
    assert loaded.exceptAll(as_null).count() == 0 and as_null.exceptAll(loaded).count() == 0
    report = spark.table("raw_reviews_repair_report").agg(F.sum("kept"), F.sum("skipped")).first()
    assert sum(report) == batch.Raw(spark, small_dir).review_lines.count()


def test_replace_never_appends(spark, small_dir):
    assert workflows.replace_table_job(spark, small_dir).count() == batch.Raw(spark, small_dir).reviews.count()
    assert workflows.loaded_row_count_job(spark, small_dir).first()["count"] == batch.Raw(spark, small_dir).reviews.count()


def test_dashboard_and_quality_runs(spark, small_dir):
    panels = {r.panel for r in workflows.dashboard_refresh_job(spark, small_dir).collect()}
    assert panels == {"room_type_options", "price_bounds", "market_kpis", "market_by_room_type", "host_segments",
                      "sentiment_overall", "moon_period_comparison"}
    checks = {r.check for r in workflows.quality_report_job(spark, small_dir).collect()}
    assert len(checks) == 7


def test_build_is_not_confused_by_published_views(spark, small_dir, medium_dir):
    workflows.publish_layers(spark, medium_dir)
    built = counts(workflows.build_rental_marts(spark, small_dir, None))
    assert built["clean_reviews"] == batch.Raw(spark, small_dir).clean_reviews.count()
    assert built["listing_metrics"] == batch.Raw(spark, small_dir).listing_metrics.count()


def test_layers_from_dataframes(spark, small_dir):
    raw = batch.Raw(spark, small_dir)
    built = workflows.layers(raw.hosts, raw.listings, raw.reviews, raw.calendar)
    assert set(built) == set(workflows.CLEAN_RELATIONS + workflows.MART_RELATIONS)
    assert built["host_metrics"].count() == raw.host_metrics.count()
