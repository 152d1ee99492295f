"""The physical plans Spark picks: no shuffle or Python in cleaning, pushed-down filters."""

import pytest

from flatlens.operators.cleaning import clean_all
from flatlens.operators.marts import price_analysis
from flatlens.plans import catalog
from flatlens.sources.tables import read_listings
from flatlens.plans import jobs
from tests.conftest import data_dir


def plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.fixture(scope="module")
def root():
    return data_dir("sf0.001")


def test_cleaning_is_narrow_and_jvm_only(spark, root):
    p = plan(clean_all(catalog.feed_tables(spark, root)))
    assert "Exchange" not in p
    assert "EvalPython" not in p and "ArrowEvalPython" not in p


def test_staging_filter_reaches_the_scan(spark, root):
    p = plan(catalog.staged(spark, root))
    assert "PushedFilters: [IsNotNull(price), IsNotNull(area), GreaterThan(price,0.0), GreaterThan(area,0.0)]" in p


def test_date_range_prunes_partitions(spark, root, scratch):
    path = f"{scratch}/history"
    jobs.compact_history(spark, catalog.table_path(root, "apartment_prices"), path)
    df = read_listings(spark, path, start="2025-01-01", end="2025-01-31")
    p = plan(df)
    assert "PartitionFilters: [isnotnull(date" in p
    assert {r.date.strftime("%Y-%m") for r in df.select("date").distinct().collect()} == {"2025-01"}


def test_scans_read_only_needed_columns(spark, root):
    p = plan(catalog.city_stats(spark, root))
    assert "ReadSchema: struct<price:double,area:double,rooms:bigint,city:string,price_per_sqm:double>" in p


def test_price_analysis_uses_one_window_after_aggregating(spark, root):
    p = plan(price_analysis(catalog.staged(spark, root)))
    assert p.count("Window [") == 1
    assert "HashAggregate" in p


READ_ONLY_QUERIES = [
    "city_stats", "room_stats", "neighborhood_stats", "top_neighborhoods", "stage_listings",
    "invalid_listings", "monthly_prices", "city_price_change", "floor_position_prices",
    "price_change_extremes", "room_price_detail", "price_per_room", "affordability_index",
    "price_by_city", "price_by_size_category", "price_by_building_type", "room_floor_distribution",
    "neighborhood_grid", "best_value_neighborhoods", "neighborhood_name_variants",
    "canonical_neighborhood_prices", "listing_price_outliers", "batch_row_counts",
    "duplicate_load_audit", "listing_quality_profile", "building_type_vocabulary", "repeated_ids",
    "feed_parse_failures", "late_rows_report", "feed_batch_coverage", "approx_median_price_by_city",
    "approx_price_quartiles_by_neighborhood", "approx_distinct_ids_by_batch", "price_model_by_city",
    "price_prediction", "price_prediction_accuracy", "union_feeds", "monthly_premium",
    "construction_premium_by_city",
]


@pytest.mark.parametrize("name", READ_ONLY_QUERIES)
def test_no_window_gathers_everything_into_one_task(spark, root, name):
    p = plan(getattr(catalog, name)(spark, root))
    for line in p.splitlines():
        if "Window [" in line and "WindowGroupLimit" not in line:
            assert "], [], [" not in line, line
    assert "SinglePartition" not in p or name == "feed_parse_failures"
