"""Dashboard filters and date bounds with their parameters given."""

import datetime as dt

from pyspark.sql import functions as F

from flatlens.plans import catalog
from tests.conftest import as_multiset, data_dir


def test_slice_filters_are_exact_and_never_match_null(spark):
    root = data_dir("odd")
    staged = catalog.staged(spark, root)
    got = catalog.slice_listings(
        spark, root, cities=["Tbilisi", "Baku"], floors=[1, 2, 3], rooms=[2], building_types=["Stone", "Old construction"]
    )
    want = staged.where(
        F.col("city").isin("Tbilisi", "Baku")
        & F.col("floor").isin(1, 2, 3)
        & (F.col("rooms") == 2)
        & F.col("building_type").isin("Stone", "Old construction")
    )
    assert as_multiset(got.collect()) == as_multiset(want.collect())
    assert catalog.slice_listings(spark, root, building_types=[" Stone"]).where(F.col("building_type") == "Stone").count() == 0
    assert catalog.slice_listings(spark, root, cities=[]).count() == 0
    assert catalog.slice_listings(spark, root).count() == staged.count()


def test_date_bounds_are_inclusive_and_optional(spark):
    root = data_dir("sf0.001")
    history = catalog.history(spark, root)
    dates = sorted(r.date for r in history.select("date").distinct().collect())
    lo, hi = dates[3], dates[10]
    got = catalog.listings_in_range(spark, root, start=lo, end=hi)
    assert got.count() == history.where(F.col("date").between(lo, hi)).count()
    assert {r.date for r in got.select("date").distinct().collect()} == set(dates[3:11])
    assert catalog.listings_in_range(spark, root, start=hi).count() == history.where(F.col("date") >= hi).count()
    assert catalog.listings_in_range(spark, root, end=str(lo)).count() == history.where(F.col("date") <= lo).count()
    assert catalog.listings_in_range(spark, root, start=dt.date(2100, 1, 1)).count() == 0
