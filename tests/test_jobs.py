"""Jobs end to end: loads, reloads, backfills, compaction, mart refresh, reports."""

import glob
import os

import pytest
from pyspark.sql import functions as F

from flatlens.operators.cleaning import clean_all
from flatlens.plans import catalog, jobs
from flatlens.schema import LISTING_COLUMNS
from flatlens.sources.feeds import discover_feed, feed_file_name, normalize_feed
from flatlens.sources.tables import load_listings, read_listings
from tests.conftest import as_multiset, data_dir

ID = LISTING_COLUMNS.index("id")


@pytest.fixture(scope="module")
def root():
    return data_dir("sf0.001")


@pytest.fixture(scope="module")
def feeds(spark, root):
    return catalog.feed_tables(spark, root)


@pytest.fixture(scope="module")
def day(feeds):
    return jobs.latest_complete_date(feeds)


def batch_size(feeds, day):
    return sum(df.where(F.col("data_date") == F.lit(day)).count() for df in feeds.values())


def test_append_twice_doubles_and_replace_twice_does_not(spark, feeds, scratch):
    # A date whose Yerevan rows include empty building-type labels, which load as NULL.
    day = feeds["yerevan"].where(F.col("building_type") == "").agg(F.max("data_date")).first()[0]
    n = batch_size(feeds, day)
    appended, replaced = f"{scratch}/appended", f"{scratch}/replaced"
    for _ in range(2):
        jobs.run_load(spark, feeds, appended, f"{scratch}/raw", day, "append")
        jobs.run_load(spark, feeds, replaced, f"{scratch}/raw", day, "replace")
    assert read_listings(spark, appended).count() == 2 * n
    assert read_listings(spark, replaced).count() == n
    want = jobs.clean_batch({n: normalize_feed(df) for n, df in feeds.items()}, day).collect()
    assert as_multiset(read_listings(spark, replaced).collect(), [ID]) == as_multiset(want, [ID])
    assert os.path.isdir(f"{scratch}/raw/{day}/{feed_file_name('Baku', day)}")
    assert os.listdir(f"{scratch}/replaced") and all(
        d.startswith("date=") for d in os.listdir(f"{scratch}/replaced") if not d.startswith(("_", "."))
    )


def test_null_city_rejects_the_whole_load(spark, root, scratch):
    rows = catalog.history(spark, root).limit(20)
    path = f"{scratch}/history"
    load_listings(rows, path)
    bad = rows.withColumn("city", F.when(F.col("rooms") == 2, F.lit(None)).otherwise(F.col("city")))
    assert bad.where(F.col("city").isNull()).count() > 0
    with pytest.raises(Exception, match="no city"):
        load_listings(bad, path, mode="append")
    assert read_listings(spark, path).count() == 20


def test_missing_feed_fails_cleaning_before_writing(spark, feeds, day, scratch):
    partial = dict(feeds)
    partial["baku"] = feeds["baku"].where(F.col("data_date") != F.lit(day))
    with pytest.raises(jobs.MissingFeedError):
        jobs.clean_batch(partial, day)
    jobs.land_raw_feeds(spark, {"tbilisi": feeds["tbilisi"], "yerevan": feeds["yerevan"]}, f"{scratch}/raw")
    with pytest.raises(Exception):
        jobs.run_cleaning(spark, day, f"{scratch}/raw", f"{scratch}/processed")
    assert not os.path.exists(f"{scratch}/processed")


def test_cleaning_from_landed_csv_equals_cleaning_the_tables(spark, feeds, scratch):
    padded = F.col("city_part") != F.trim("city_part")
    day = feeds["tbilisi"].where(padded).agg(F.max("data_date")).first()[0]
    assert day is not None
    counts = jobs.land_raw_feeds(spark, feeds, f"{scratch}/raw")
    want_counts = {
        (jobs.FEEDS[n].city, r["data_date"]): r["count"]
        for n, df in feeds.items()
        for r in df.groupBy("data_date").count().collect()
    }
    assert {(r.city, r.data_date): r.rows for r in counts.collect()} == want_counts
    jobs.run_cleaning(spark, day, f"{scratch}/raw", f"{scratch}/processed")
    got = spark.read.parquet(f"{scratch}/processed").collect()
    want = jobs.clean_batch({n: normalize_feed(df) for n, df in feeds.items()}, day).collect()
    assert as_multiset(got, [ID]) == as_multiset(want, [ID])


def test_backfill_resumes_and_never_doubles(spark, root, feeds, scratch):
    history = f"{scratch}/history"
    jobs.compact_history(spark, catalog.table_path(root, "apartment_prices"), history)
    dates = sorted(r["data_date"] for r in feeds["tbilisi"].select("data_date").distinct().collect())
    early = {n: df.where(F.col("data_date") <= F.lit(dates[5])) for n, df in feeds.items()}
    # A first run that only saw the early dates, as if it had stopped there.
    jobs.backfill_history(spark, early, history, f"{scratch}/progress", dates_per_job=3)
    loaded = jobs.backfill_history(spark, feeds, history, f"{scratch}/progress", dates_per_job=3)
    assert min(loaded) > dates[5]
    once = read_listings(spark, history).collect()
    # Losing the progress record reloads every date, but replaces rather than appends.
    jobs.backfill_history(spark, feeds, history, f"{scratch}/progress-lost", dates_per_job=30)
    again = read_listings(spark, history).collect()
    assert as_multiset(once, [ID]) == as_multiset(again, [ID])
    feed_dates = set().union(*[{r["data_date"] for r in df.select("data_date").distinct().collect()} for df in feeds.values()])
    kept = catalog.history(spark, root).where(~F.col("date").isin(list(feed_dates))).collect()
    want = kept + clean_all(feeds).collect()
    assert as_multiset(once, [ID]) == as_multiset(want, [ID])


def test_backfill_loads_late_rows_once(spark, feeds, day, scratch):
    on_day = {n: df.where(F.col("data_date") == F.lit(day)) for n, df in feeds.items()}
    first = {n: df.limit(3) for n, df in on_day.items()}
    late = {**first, "baku": first["baku"].union(first["baku"].limit(1).withColumn("location", F.lit("Late")))}
    run = lambda given: jobs.backfill_history(spark, given, f"{scratch}/history", f"{scratch}/progress")
    assert run(first) == [day] and run(first) == []
    assert run(late) == [day] and run(late) == []
    rows = read_listings(spark, f"{scratch}/history")
    assert rows.where("neighborhood = 'Late'").count() == 1
    assert rows.count() == sum(df.count() for df in late.values())


def test_compaction_keeps_rows_and_orders_files(spark, root, scratch):
    target = f"{scratch}/history"
    jobs.compact_history(spark, catalog.table_path(root, "apartment_prices"), target)
    before = catalog.history(spark, root).collect()
    after = read_listings(spark, target).collect()
    assert as_multiset(before) == as_multiset(after)
    for part in glob.glob(f"{target}/date=*"):
        files = sorted(glob.glob(f"{part}/*.parquet"))
        keys = []
        for f in files:
            rows = spark.read.parquet(f).select("city", "neighborhood").collect()
            keys += [(r.city or "", r.neighborhood or "") for r in rows]
        assert keys == sorted(keys), part


def test_refresh_equals_full_build(spark, root, scratch):
    source = catalog.history(spark, root)
    dates = sorted(r["date"] for r in source.select("date").distinct().collect())
    changed = [dates[len(dates) // 2], dates[-1]]
    history, marts = f"{scratch}/history", f"{scratch}/marts"
    is_changed = F.col("date").isin(changed)
    load_listings(source.where(~is_changed), history)
    jobs.build_marts(spark, history, marts)
    load_listings(source.where(is_changed), history, mode="replace")
    counts = {r.mart: r.rows for r in jobs.refresh_marts(spark, history, marts, changed).collect()}
    full = {r.mart: r.rows for r in jobs.build_marts(spark, history, f"{scratch}/full").collect()}
    assert counts == full
    for name in jobs.MART_BUILDERS:
        a = spark.read.parquet(f"{marts}/{name}")
        b = spark.read.parquet(f"{scratch}/full/{name}").select(*a.columns)
        assert as_multiset(a.collect()) == as_multiset(b.collect()), name
    # A rerun with the same dates leaves every file as it is.
    files = sorted(glob.glob(f"{marts}/*/date=*/*.parquet"))
    jobs.refresh_marts(spark, history, marts, changed)
    assert sorted(glob.glob(f"{marts}/*/date=*/*.parquet")) == files


def test_refresh_drops_months_whose_rows_all_became_invalid(spark, root, scratch):
    source = catalog.history(spark, root)
    last = source.agg(F.max("date")).first()[0]
    in_last_month = F.trunc("date", "month") == F.trunc(F.lit(last), "month")
    history, marts = f"{scratch}/history", f"{scratch}/marts"
    load_listings(source, history)
    jobs.build_marts(spark, history, marts)
    load_listings(source.where(in_last_month).withColumn("price", F.lit(-1.0)), history, mode="replace")
    counts = {r.mart: r.rows for r in jobs.refresh_marts(spark, history, marts, [last]).collect()}
    assert counts == {r.mart: r.rows for r in jobs.build_marts(spark, history, f"{scratch}/full").collect()}
    assert spark.read.parquet(f"{marts}/price_analysis").where(in_last_month).isEmpty()


def test_reports_are_written_in_order(spark, root, scratch):
    summary = {r.report: r.rows for r in jobs.run_reports(spark, catalog.table_path(root, "apartment_prices"), scratch).collect()}
    assert set(summary) == {"city_stats", "room_stats", "top_neighborhoods"}
    room = spark.read.parquet(f"{scratch}/room_stats").collect()
    assert len(room) == summary["room_stats"]
    assert [(r.city, r.rooms) for r in room] == sorted((r.city, r.rooms) for r in room)
    top = spark.read.parquet(f"{scratch}/top_neighborhoods").collect()
    assert [r.city for r in top] == sorted(r.city for r in top)


def test_discover_prefers_a_name_else_takes_the_first(spark, feeds, day, scratch):
    jobs.land_raw_feeds(spark, feeds, f"{scratch}/raw")
    chosen = discover_feed(spark, f"{scratch}/raw", preferred=feed_file_name("Yerevan", day))
    assert "district" in chosen.columns
    assert chosen.count() == feeds["yerevan"].where(F.col("data_date") == F.lit(day)).count()
    first = discover_feed(spark, f"{scratch}/raw", preferred="missing.csv")
    assert "location" in first.columns  # baku_... sorts first within the earliest date
    os.makedirs(f"{scratch}/empty/sub")
    with pytest.raises(FileNotFoundError):
        discover_feed(spark, f"{scratch}/empty")


def test_compaction_in_place_keeps_rows(spark, root, scratch):
    path = f"{scratch}/history"
    load_listings(catalog.history(spark, root), path)
    before = read_listings(spark, path).collect()
    jobs.compact_history(spark, path, path)
    after = read_listings(spark, path).collect()
    assert as_multiset(before) == as_multiset(after)
