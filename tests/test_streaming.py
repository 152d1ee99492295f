"""Streaming loaders: results equal the batch answer, and restarts never double count."""

import glob
import os

import pytest
from pyspark.sql import functions as F

from flatlens.operators.cleaning import clean_all
from flatlens.operators.reports import city_stats
from flatlens.plans import catalog, jobs
from flatlens.schema import LISTING_COLUMNS
from flatlens.sources.feeds import LANDING_COLUMNS, land_raw, landed_feed_stream
from flatlens.sources.tables import read_listings
from flatlens.streaming import feeds as streams
from tests.conftest import as_multiset, data_dir

ID = LISTING_COLUMNS.index("id")


@pytest.fixture(scope="module")
def root():
    return data_dir("sf0.001")


def land_in_two_waves(spark, root, folder):
    """Split each feed by landing time into two files under its own landing folder."""
    tables = catalog.feed_tables(spark, root)
    cut = tables["tbilisi"].agg(F.percentile_approx("landed_at", 0.5)).first()[0]
    for name, df in tables.items():
        df.where(F.col("landed_at") <= F.lit(cut)).coalesce(1).write.mode("overwrite").parquet(f"{folder}/{name}/wave1")
    return tables, cut


def second_wave(tables, cut, folder):
    for name, df in tables.items():
        df.where(F.col("landed_at") > F.lit(cut)).coalesce(1).write.mode("overwrite").parquet(f"{folder}/{name}/wave2")


def live_streams(spark, folder):
    return {n: streams.feed_stream(spark, f"{folder}/{n}/*") for n in jobs.CITIES}


def test_city_stats_resume_without_double_counting(spark, root, scratch):
    tables, cut = land_in_two_waves(spark, root, f"{scratch}/landing")
    out, ckpt = f"{scratch}/stats", f"{scratch}/ckpt"
    streams.stream_city_stats(spark, live_streams(spark, f"{scratch}/landing"), out, ckpt)
    second_wave(tables, cut, f"{scratch}/landing")
    streams.stream_city_stats(spark, live_streams(spark, f"{scratch}/landing"), out, ckpt)
    got = streams.stream_city_stats(spark, live_streams(spark, f"{scratch}/landing"), out, ckpt)
    want = city_stats(clean_all(tables))
    assert as_multiset(got.select(*want.columns).collect()) == as_multiset(want.collect())


def test_batch_counts_include_late_rows(spark, root, scratch):
    got = catalog.stream_batch_counts(spark, root)
    tables = catalog.feed_tables(spark, root)
    total = sum(df.count() for df in tables.values())
    assert got.agg(F.sum("listing_count")).first()[0] == total
    late = sum(
        df.where(F.unix_micros("landed_at") - F.unix_date("data_date") * 86_400_000_000 > 86_400_000_000).count()
        for df in tables.values()
    )
    assert late > 0 and got.agg(F.sum("late_count")).first()[0] == late


def test_feed_load_resumes_without_loss_or_duplicates(spark, root, scratch):
    tables, cut = land_in_two_waves(spark, root, f"{scratch}/landing")
    history, ckpt = f"{scratch}/history", f"{scratch}/ckpt"
    jobs.compact_history(spark, catalog.table_path(root, "apartment_prices"), history)
    streams.stream_feed_load(spark, live_streams(spark, f"{scratch}/landing"), history, ckpt)
    second_wave(tables, cut, f"{scratch}/landing")
    streams.stream_feed_load(spark, live_streams(spark, f"{scratch}/landing"), history, ckpt)
    streams.stream_feed_load(spark, live_streams(spark, f"{scratch}/landing"), history, ckpt)
    got = read_listings(spark, history).collect()
    want = catalog.history(spark, root).collect() + clean_all(tables).collect()
    assert as_multiset(got, [ID]) == as_multiset(want, [ID])


def test_a_repeated_batch_adds_only_what_is_missing(spark, root, scratch):
    history, rows = f"{scratch}/history", catalog.history(spark, root)
    append = lambda: streams.append_each_batch(spark, history, f"{scratch}/ckpt")
    append()(rows, 7)
    append()(rows, 7)
    assert as_multiset(read_listings(spark, history).collect()) == as_multiset(rows.collect())
    # As if the append had stopped before it moved its last file into place.
    os.remove(max(glob.glob(f"{history}/date=*/*.parquet")))
    assert read_listings(spark, history).count() < rows.count()
    append()(rows, 7)
    assert as_multiset(read_listings(spark, history).collect()) == as_multiset(rows.collect())


def test_quarantine_is_written_once(spark, root, scratch):
    tables = catalog.feed_tables(spark, root)
    live = {n: streams.feed_stream(spark, catalog.table_path(root, f"{n}_feed")) for n in jobs.CITIES}
    out, ckpt = f"{scratch}/quarantine", f"{scratch}/ckpt"
    first = streams.stream_quarantine_invalid(spark, live, out, ckpt).count()
    second = streams.stream_quarantine_invalid(spark, live, out, ckpt).count()
    cleaned = clean_all(tables)
    invalid = cleaned.where(~F.coalesce((F.col("price") > 0) & (F.col("area") > 0), F.lit(False))).count()
    assert first == second == invalid


def test_history_loads_from_landed_csv_files_as_they_arrive(spark, root, scratch):
    tables = catalog.feed_tables(spark, root)
    dates = sorted(r["data_date"] for r in tables["tbilisi"].select("data_date").distinct().collect())[:3]
    raw, history, ckpt = f"{scratch}/raw", f"{scratch}/history", f"{scratch}/ckpt"

    def land(day):
        for name, df in tables.items():
            land_raw(df.where(F.col("data_date") == F.lit(day)), raw, jobs.FEEDS[name].city, day)

    def live():
        return {
            name: landed_feed_stream(
                spark, raw, jobs.FEEDS[name].city, [c for c in df.columns if c not in LANDING_COLUMNS]
            )
            for name, df in tables.items()
        }

    land(dates[0])
    land(dates[1])
    streams.stream_feed_load(spark, live(), history, ckpt)
    land(dates[2])
    streams.stream_feed_load(spark, live(), history, ckpt)
    streams.stream_feed_load(spark, live(), history, ckpt)
    got = read_listings(spark, history).collect()
    chosen = {n: df.where(F.col("data_date").isin(dates)) for n, df in tables.items()}
    assert as_multiset(got, [ID]) == as_multiset(clean_all(chosen).collect(), [ID])
