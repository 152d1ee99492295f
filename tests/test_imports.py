"""Source files into the history, and what a mart refresh reports. Listings and files are made up for the tests."""

import os
from datetime import date

import pytest
from pyspark.sql import functions as F

from flatlens.operators.mart_changes import month_changes
from flatlens.plans import catalog, jobs
from flatlens.sources.tables import load_listings, read_listings
from tests.conftest import data_dir

FILES = {
    "tbilisi": 'PRICE (GEL),Area,Rooms,CityPart,Floor,Status,description\n'
    '1000,10,2, Vake ,N/A,Old,"sunny, ""new""\nkitchen"\n1000,10,2, Vake ,N/A,Old,"sunny, ""new""\nkitchen"\n"1,200",50,,,3,,\n',
    "yerevan": 'ID,Price (USD),Area (sq m),Rooms,District,Floor,Building Type\n007,500,10,3.0,N/A,4,""\n8,NaN,10,1, N/A ,-1, Stone\n',
    "baku": ",price,square,rooms,location,floor,new_building\n0,200,20,1,Nasimi,5/12,1\n",
}


@pytest.fixture()
def paths(scratch):
    found = {}
    for name, text in FILES.items():
        found[name] = f"{scratch}/{name} download.csv"
        with open(found[name], "w", newline="") as file:
            file.write(text)
    return found


def imported(spark, paths, scratch, **options):
    history = f"{scratch}/history"
    jobs.import_files(spark, paths, "2026-05-01", f"{scratch}/raw", f"{scratch}/processed", history, **options)
    return [tuple(r)[r.city == "Tbilisi" :] for r in read_listings(spark, history).orderBy("city", "original_price").collect()]


def test_files_reach_the_history(spark, paths, scratch):
    day = date(2026, 5, 1)
    flat = (1000.0, "GEL", 370.0, 10.0, 2, "Tbilisi", " Vake ", 37.0, None, "Old construction", day)
    assert imported(spark, paths, scratch) == [
        ("0", 200.0, "AZM", 118.0, 20.0, 1, "Baku", "Nasimi", 5.9, 5, "New construction", day),
        (None, "GEL", None, 50.0, None, "Tbilisi", None, None, 3, "Unknown", day), flat, flat,
        ("8", None, "USD", None, 10.0, 1, "Yerevan", " N/A ", None, -1, " Stone", day),
        ("007", 500.0, "USD", 500.0, 10.0, 3, "Yerevan", None, 50.0, 4, None, day),
    ]
    assert os.path.isdir(f"{scratch}/raw/2026-05-01/baku_apartments_2026-05-01.csv")
    assert spark.read.parquet(f"{scratch}/processed/2026-05-01").count() == 6


def test_other_rates_change_prices_only(spark, paths, scratch):
    usual = imported(spark, paths, scratch)
    other = imported(spark, paths, f"{scratch}/other", rates={"GEL": 0.5, "AZM": 1.0})
    assert [r[-8:-4] + r[-3:] for r in usual] == [r[-8:-4] + r[-3:] for r in other]
    assert [r[-9] for r in other] == [200.0, None, 500.0, 500.0, None, 500.0]


@pytest.mark.parametrize("lost", ["tbilisi", "yerevan", "baku"])
def test_a_missing_file_changes_nothing(spark, paths, scratch, lost):
    before = imported(spark, paths, scratch)
    for files in ({**paths, lost: f"{scratch}/nowhere.csv"}, {n: p for n, p in paths.items() if n != lost}):
        with pytest.raises(jobs.MissingFeedError, match=lost):
            jobs.import_files(spark, files, "2026-05-08", f"{scratch}/raw", f"{scratch}/processed", f"{scratch}/history")
    assert read_listings(spark, f"{scratch}/history").count() == len(before)
    assert not os.path.exists(f"{scratch}/raw/2026-05-08")


def test_month_changes(spark):
    kind = "city string, date date, avg double, n bigint, price_change_pct double"
    months = [date(2026, m, 1) for m in range(1, 6)]
    before = [("a", months[0], 1.0, 1, 5.0), (None, months[0], None, 1, None), ("a", months[1], 1.0, 1, None), ("b", months[2], 1.0, 1, None), ("a", months[3], 2.0, 1, None)]
    after = [("a", months[0], 1.0 + 1e-12, 1, 6.0), (None, months[0], None, 1, None), ("a", months[1], 1.001, 1, None), ("c", months[2], 1.0, 1, None), ("a", months[4], None, 1, None)]
    got = month_changes(spark.createDataFrame(before, kind), spark.createDataFrame(after, kind), ("city",)).orderBy("date").collect()
    assert [tuple(r)[1:] for r in got] == [(2, 2, 0, 0, 0, False), (1, 1, 0, 0, 1, True), (1, 1, 1, 1, 0, True), (1, 0, 0, 1, 0, True), (0, 1, 1, 0, 0, True)]


def test_a_refresh_reports_the_months_it_rewrites(spark, scratch):
    """Every other month keeps its files; the audit agrees with the marts before and after."""
    root = data_dir("sf0.001")
    history, marts, audit = f"{scratch}/history", f"{scratch}/marts", f"{scratch}/audit"
    load_listings(catalog.history(spark, root), history)
    jobs.build_marts(spark, history, marts)
    files = lambda: {(m, d): sorted(os.listdir(f"{marts}/{m}/{d}")) for m in jobs.MART_BUILDERS for d in os.listdir(f"{marts}/{m}") if "=" in d}
    rows = lambda: {name: spark.read.parquet(f"{marts}/{name}").groupBy("date").count().collect() for name in jobs.MART_BUILDERS}
    stored, before = files(), rows()
    changed = catalog.history(spark, root).where("date = '2025-03-07'").withColumn("price", F.col("price") * 2)
    load_listings(changed, history, "replace")
    jobs.refresh_marts(spark, history, marts, ["2025-03-07", "2025-06-06"], audit)
    report = {(r["mart"], f"date={r['date']}"): r for r in spark.read.parquet(audit).collect()}
    assert {k for k, r in report.items() if r["rewritten"]} == {k for k, names in files().items() if names != stored.get(k)}
    assert report["time_series", "date=2025-03-01"]["rewritten"] and not report["time_series", "date=2025-06-01"]["rewritten"]
    for counts, column in ((before, "rows_before"), (rows(), "rows_after")):
        assert {(m, f"date={r['date']}"): r["count"] for m, found in counts.items() for r in found} == {k: r[column] for k, r in report.items()}
    jobs.refresh_marts(spark, history, marts, ["2025-03-07"], f"{scratch}/again")
    assert spark.read.parquet(f"{scratch}/again").where("rewritten").count() == 0


def test_sql_over_the_tables(spark):
    root = data_dir("sf0.001")
    got = catalog.sql(spark, root, "SELECT city, count(*) AS n FROM staged_listings GROUP BY city")
    assert {tuple(r) for r in got.collect()} == {tuple(r) for r in catalog.stage_listings(spark, root).groupBy("city").count().collect()}


def test_a_history_without_rows_gives_no_predictions(spark, scratch):
    catalog.history(spark, data_dir("sf0.001")).limit(0).write.parquet(f"{scratch}/apartment_prices.parquet")
    assert catalog.price_prediction_accuracy(spark, scratch).count() == 0
