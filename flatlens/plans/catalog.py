"""Named queries over a folder of tables.

Every function here takes a SparkSession and ``root``, a folder holding the
tables as ``<name>.parquet`` (``apartment_prices`` for the listing history,
``tbilisi_feed``, ``yerevan_feed`` and ``baku_feed`` for the raw feeds,
``listing_snapshots`` for listings with a stable id), and returns a DataFrame. Queries that are jobs -- they write tables -- write
into a fresh folder under the session's checkpoint folder and return what
they wrote, read back from storage.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from flatlens.operators import (
    approx, cleaning, drift, insights, marts, models, names, outliers, price_index, price_levels, quality, reports, tracking,
)
from flatlens.operators.staging import invalid_listings as _invalid
from flatlens.operators.staging import slice_listings as _slice
from flatlens.operators.staging import stage_listings as _stage
from flatlens.plans import jobs
from flatlens.sources.tables import (
    load_listings, read_listings, read_processed, register_views, write_mart, write_processed,
)
from flatlens.storage import join_path, work_path
from flatlens.streaming import feeds as streams
from flatlens.streaming import listings as listing_streams

HISTORY = "apartment_prices"
SNAPSHOTS = "listing_snapshots"


def table_path(root: str, name: str) -> str:
    return join_path(root, f"{name}.parquet")


def history(spark: SparkSession, root: str) -> DataFrame:
    return read_listings(spark, table_path(root, HISTORY))


def staged(spark: SparkSession, root: str) -> DataFrame:
    return _stage(history(spark, root))


def feed(spark: SparkSession, root: str, name: str) -> DataFrame:
    return spark.read.parquet(table_path(root, f"{name}_feed"))


def feed_tables(spark: SparkSession, root: str) -> dict[str, DataFrame]:
    return {name: feed(spark, root, name) for name in jobs.CITIES}


def feed_streams(spark: SparkSession, root: str) -> dict[str, DataFrame]:
    return {
        name: streams.feed_stream(spark, table_path(root, f"{name}_feed"))
        for name in jobs.CITIES
    }


def imported_history(spark: SparkSession, root: str, name: str) -> str:
    """A writable, date-partitioned copy of the history for jobs that load into it. Nothing is shuffled."""
    path = join_path(work_path(spark, name), "history")
    load_listings(history(spark, root), path)
    return path


def sql(spark: SparkSession, root: str, statement: str) -> DataFrame:
    """The result of a SQL statement that reads the tables of ``root``, and ``staged_listings``, by name."""
    tables = {HISTORY: history(spark, root), "staged_listings": staged(spark, root), SNAPSHOTS: snapshots(spark, root)}
    register_views(spark, **tables, **{f"{name}_feed": df for name, df in feed_tables(spark, root).items()})
    return spark.sql(statement)


# --- cleaning -----------------------------------------------------------------


def clean_tbilisi(spark: SparkSession, root: str) -> DataFrame:
    return cleaning.clean_tbilisi(feed(spark, root, "tbilisi"))


def clean_yerevan(spark: SparkSession, root: str) -> DataFrame:
    return cleaning.clean_yerevan(feed(spark, root, "yerevan"))


def clean_baku(spark: SparkSession, root: str) -> DataFrame:
    return cleaning.clean_baku(feed(spark, root, "baku"))


def union_feeds(spark: SparkSession, root: str) -> DataFrame:
    return cleaning.clean_all(feed_tables(spark, root))


def clean_feeds_batch(spark: SparkSession, root: str) -> DataFrame:
    """The latest batch date that all three feeds delivered, cleaned and written."""
    tables = feed_tables(spark, root)
    day = jobs.latest_complete_date(tables)
    out = join_path(work_path(spark, "clean_feeds_batch"), "processed", str(day))
    write_processed(jobs.clean_batch(tables, day), out)
    return read_processed(spark, out)


# --- staging and history --------------------------------------------------------


def stage_listings(spark: SparkSession, root: str) -> DataFrame:
    return staged(spark, root)


def listings_in_range(spark: SparkSession, root: str, start=None, end=None) -> DataFrame:
    return read_listings(spark, table_path(root, HISTORY), start, end)


def invalid_listings(spark: SparkSession, root: str) -> DataFrame:
    return _invalid(history(spark, root))


def slice_listings(
    spark: SparkSession, root: str, cities=None, floors=None, rooms=None, building_types=None
) -> DataFrame:
    return _slice(staged(spark, root), cities, floors, rooms, building_types)


def load_batch_history(spark: SparkSession, root: str, mode: str = "append") -> DataFrame:
    """The latest complete batch date landed, cleaned and loaded into the history."""
    tables = feed_tables(spark, root)
    day = jobs.latest_complete_date(tables)
    path = imported_history(spark, root, "load_batch_history")
    raw = join_path(path.rsplit("/", 1)[0], "raw")
    jobs.run_load(spark, tables, path, raw, day, mode)
    return read_listings(spark, path)


def backfill_history(spark: SparkSession, root: str) -> DataFrame:
    path = imported_history(spark, root, "backfill_history")
    progress = join_path(path.rsplit("/", 1)[0], "loaded_dates")
    jobs.backfill_history(spark, feed_tables(spark, root), path, progress)
    return read_listings(spark, path)


def compact_history(spark: SparkSession, root: str) -> DataFrame:
    target = join_path(work_path(spark, "compact_history"), "history")
    jobs.compact_history(spark, table_path(root, HISTORY), target)
    return read_listings(spark, target)


def land_raw_feeds(spark: SparkSession, root: str) -> DataFrame:
    raw = join_path(work_path(spark, "land_raw_feeds"), "raw")
    return jobs.land_raw_feeds(spark, feed_tables(spark, root), raw)


# --- reports ------------------------------------------------------------------------


def city_stats(spark: SparkSession, root: str) -> DataFrame:
    return reports.city_stats(history(spark, root))


def room_stats(spark: SparkSession, root: str) -> DataFrame:
    return reports.order_report(reports.room_stats(history(spark, root)), "city", "rooms")


def neighborhood_stats(spark: SparkSession, root: str) -> DataFrame:
    return reports.neighborhood_stats(history(spark, root))


def top_neighborhoods(spark: SparkSession, root: str) -> DataFrame:
    return reports.top_neighborhoods(history(spark, root))


def analysis_reports(spark: SparkSession, root: str) -> DataFrame:
    out = join_path(work_path(spark, "analysis_reports"), "reports")
    return jobs.run_reports(spark, table_path(root, HISTORY), out)


# --- marts ----------------------------------------------------------------------------


def _written_mart(spark: SparkSession, name: str, df: DataFrame) -> DataFrame:
    path = join_path(work_path(spark, name), name)
    write_mart(df, path, jobs.MART_CLUSTER_KEYS[name])
    return spark.read.schema(df.schema).parquet(path).select(*df.columns)


def monthly_prices(spark: SparkSession, root: str) -> DataFrame:
    return marts.monthly_prices(staged(spark, root))


def price_analysis(spark: SparkSession, root: str) -> DataFrame:
    return _written_mart(spark, "price_analysis", marts.price_analysis(staged(spark, root)))


def time_series(spark: SparkSession, root: str) -> DataFrame:
    df = marts.time_series(staged(spark, root))
    return reports.order_report(_written_mart(spark, "time_series", df), "city", "building_type", "date")


def room_price_comparison(spark: SparkSession, root: str) -> DataFrame:
    df = marts.room_price_comparison(staged(spark, root))
    return reports.order_report(_written_mart(spark, "room_price_comparison", df), "city", "rooms", "date")


def building_type_analysis(spark: SparkSession, root: str) -> DataFrame:
    df = marts.building_type_analysis(staged(spark, root))
    return reports.order_report(
        _written_mart(spark, "building_type_analysis", df), "city", "building_type", "date"
    )


def build_marts(spark: SparkSession, root: str) -> DataFrame:
    out = join_path(work_path(spark, "build_marts"), "marts")
    return jobs.build_marts(spark, table_path(root, HISTORY), out)


def mart_month_changes(spark: SparkSession, root: str) -> DataFrame:
    """What a refresh changed in each month of the marts after all feed dates were loaded into the history."""
    path = imported_history(spark, root, "mart_month_changes")
    work = path.rsplit("/", 1)[0]
    marts_root, audit = join_path(work, "marts"), join_path(work, "month_changes")
    jobs.build_marts(spark, path, marts_root)
    dates = jobs.backfill_history(spark, feed_tables(spark, root), path, join_path(work, "loaded_dates"))
    jobs.refresh_marts(spark, path, marts_root, dates, audit)
    return spark.read.parquet(audit).drop("refreshed_at")


def monthly_premium(spark: SparkSession, root: str) -> DataFrame:
    return marts.monthly_premium(staged(spark, root))


def construction_premium_by_city(spark: SparkSession, root: str) -> DataFrame:
    return marts.construction_premium_by_city(staged(spark, root))


def city_price_change(spark: SparkSession, root: str) -> DataFrame:
    return marts.city_price_change(staged(spark, root))


def floor_position_prices(spark: SparkSession, root: str) -> DataFrame:
    return marts.floor_position_prices(staged(spark, root))


def price_change_extremes(spark: SparkSession, root: str) -> DataFrame:
    return marts.price_change_extremes(marts.price_analysis(staged(spark, root)))


# --- dashboard ----------------------------------------------------------------------------


def room_price_detail(spark: SparkSession, root: str) -> DataFrame:
    return insights.room_price_detail(staged(spark, root))


def price_per_room(spark: SparkSession, root: str) -> DataFrame:
    return insights.price_per_room(staged(spark, root))


def affordability_index(spark: SparkSession, root: str) -> DataFrame:
    return insights.affordability_index(staged(spark, root))


def price_by_city(spark: SparkSession, root: str) -> DataFrame:
    return insights.price_by_city(staged(spark, root))


def price_by_size_category(spark: SparkSession, root: str) -> DataFrame:
    return insights.price_by_size_category(staged(spark, root))


def price_by_building_type(spark: SparkSession, root: str) -> DataFrame:
    return insights.price_by_building_type(staged(spark, root))


def room_floor_distribution(spark: SparkSession, root: str) -> DataFrame:
    return insights.room_floor_distribution(staged(spark, root))


def neighborhood_grid(spark: SparkSession, root: str) -> DataFrame:
    return insights.neighborhood_grid(staged(spark, root))


def best_value_neighborhoods(spark: SparkSession, root: str) -> DataFrame:
    return insights.best_value_neighborhoods(staged(spark, root))


def neighborhood_name_variants(spark: SparkSession, root: str) -> DataFrame:
    return names.neighborhood_name_variants(history(spark, root))


def canonical_neighborhood_prices(spark: SparkSession, root: str) -> DataFrame:
    return names.canonical_neighborhood_prices(staged(spark, root))


def listing_price_outliers(spark: SparkSession, root: str) -> DataFrame:
    return outliers.listing_price_outliers(staged(spark, root))


# --- trends and single listings -----------------------------------------------------------


def mix_adjusted_price_index(spark: SparkSession, root: str) -> DataFrame:
    return price_index.mix_adjusted_price_index(staged(spark, root))


def steady_neighborhood_prices(spark: SparkSession, root: str) -> DataFrame:
    return price_levels.steady_neighborhood_prices(staged(spark, root))


def price_breaks(spark: SparkSession, root: str) -> DataFrame:
    return price_levels.price_breaks(staged(spark, root))


def snapshots(spark: SparkSession, root: str) -> DataFrame:
    return spark.read.parquet(table_path(root, SNAPSHOTS))


def listing_price_history(spark: SparkSession, root: str) -> DataFrame:
    return tracking.listing_price_history(snapshots(spark, root))


def time_on_market(spark: SparkSession, root: str) -> DataFrame:
    return tracking.time_on_market(snapshots(spark, root))


# --- audits -------------------------------------------------------------------------------


def batch_row_counts(spark: SparkSession, root: str) -> DataFrame:
    return quality.batch_row_counts(history(spark, root))


def duplicate_load_audit(spark: SparkSession, root: str) -> DataFrame:
    return quality.duplicate_load_audit(history(spark, root))


def listing_quality_profile(spark: SparkSession, root: str) -> DataFrame:
    return quality.listing_quality_profile(history(spark, root))


def building_type_vocabulary(spark: SparkSession, root: str) -> DataFrame:
    return quality.building_type_vocabulary(history(spark, root))


def repeated_ids(spark: SparkSession, root: str) -> DataFrame:
    return quality.repeated_ids(history(spark, root))


def feed_parse_failures(spark: SparkSession, root: str) -> DataFrame:
    return quality.feed_parse_failures(feed_tables(spark, root))


def batch_drift(spark: SparkSession, root: str) -> DataFrame:
    return drift.batch_drift(history(spark, root))


def late_rows_report(spark: SparkSession, root: str) -> DataFrame:
    return quality.late_rows_report(feed_tables(spark, root))


def feed_batch_coverage(spark: SparkSession, root: str) -> DataFrame:
    return quality.feed_batch_coverage(feed_tables(spark, root))


# --- approximate statistics and models ----------------------------------------------------------


def approx_median_price_by_city(spark: SparkSession, root: str) -> DataFrame:
    return approx.approx_median_price_by_city(staged(spark, root))


def approx_price_quartiles_by_neighborhood(spark: SparkSession, root: str) -> DataFrame:
    return approx.approx_price_quartiles_by_neighborhood(staged(spark, root))


def approx_distinct_ids_by_batch(spark: SparkSession, root: str) -> DataFrame:
    return approx.approx_distinct_ids_by_batch(history(spark, root))


def price_model_by_city(spark: SparkSession, root: str) -> DataFrame:
    return models.price_model_by_city(staged(spark, root))


def price_prediction(spark: SparkSession, root: str, holdout_dates: int = 4) -> DataFrame:
    """Prices of the latest ``holdout_dates`` batches predicted from all earlier batches.

    Returns the held-out listings with ``predicted_price``, the segment level
    that priced them, and the absolute percentage error against the actual price.
    """
    rows = staged(spark, root)
    dates = sorted(r["date"] for r in rows.select("date").distinct().collect())
    cutoff = dates[-holdout_dates] if len(dates) > holdout_dates else max(dates, default=None)
    train = rows.where(F.col("date") < F.lit(cutoff))
    test = rows.where(F.col("date") >= F.lit(cutoff))
    predicted = models.predict_prices(models.fit_price_per_sqm(train), test)
    return predicted.withColumn(
        "abs_pct_error", F.abs(F.col("predicted_price") - F.col("price")) / F.col("price") * 100
    )


def price_prediction_accuracy(spark: SparkSession, root: str) -> DataFrame:
    """How well :func:`price_prediction` does on its held-out batches, per city and level."""
    return models.prediction_accuracy(price_prediction(spark, root))


# --- streaming ----------------------------------------------------------------------------


def stream_city_stats(spark: SparkSession, root: str) -> DataFrame:
    work = work_path(spark, "stream_city_stats")
    return streams.stream_city_stats(
        spark, feed_streams(spark, root), join_path(work, "city_stats"), join_path(work, "checkpoint")
    )


def stream_batch_counts(spark: SparkSession, root: str) -> DataFrame:
    work = work_path(spark, "stream_batch_counts")
    return streams.stream_batch_counts(
        spark, feed_streams(spark, root), join_path(work, "batch_counts"), join_path(work, "checkpoint")
    )


def stream_quarantine_invalid(spark: SparkSession, root: str) -> DataFrame:
    work = work_path(spark, "stream_quarantine_invalid")
    return streams.stream_quarantine_invalid(
        spark, feed_streams(spark, root), join_path(work, "quarantine"), join_path(work, "checkpoint")
    )


def stream_feed_load(spark: SparkSession, root: str) -> DataFrame:
    path = imported_history(spark, root, "stream_feed_load")
    checkpoint = join_path(path.rsplit("/", 1)[0], "checkpoint")
    streams.stream_feed_load(spark, feed_streams(spark, root), path, checkpoint)
    return read_listings(spark, path)


def stream_current_listings(spark: SparkSession, root: str) -> DataFrame:
    work = work_path(spark, "stream_current_listings")
    readings = streams.feed_stream(spark, table_path(root, SNAPSHOTS))
    return listing_streams.stream_current_listings(
        spark, readings, join_path(work, "current_listings"), join_path(work, "checkpoint")
    )
