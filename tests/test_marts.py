"""Aggregates, windows and rankings on small hand-built listings."""

import datetime as dt

from pyspark.sql import functions as F

from flatlens.operators import insights, marts, reports
from flatlens.operators.staging import invalid_listings, stage_listings
from flatlens.schema import LISTING_SCHEMA


def listings(spark, rows):
    """Rows as dicts of the listing columns that matter; the rest default."""
    base = dict(id="x", original_price=None, original_currency="USD", price=100.0, area=50.0, rooms=2,
                city="Tbilisi", neighborhood="Vake", price_per_sqm=2.0, floor=3,
                building_type="New construction", date=dt.date(2024, 1, 5))
    full = [{**base, **r} for r in rows]
    return spark.createDataFrame([tuple(r[f.name] for f in LISTING_SCHEMA.fields) for r in full], LISTING_SCHEMA)


def test_month_gap_compares_with_last_month_that_has_data(spark):
    df = listings(spark, [
        dict(price=100.0, date=dt.date(2024, 1, 5)),
        dict(price=110.0, date=dt.date(2024, 2, 2)),
        dict(price=99.0, date=dt.date(2024, 4, 5)),
    ])
    out = marts.price_analysis(stage_listings(df)).orderBy("date").collect()
    assert [r.prev_month_avg_price for r in out] == [None, 100.0, 110.0]
    assert [r.price_change_pct for r in out] == [None, (110.0 - 100.0) / 100.0 * 100, (99.0 - 110.0) / 110.0 * 100]
    assert [r.date for r in out] == [dt.date(2024, 1, 1), dt.date(2024, 2, 1), dt.date(2024, 4, 1)]


def test_top_neighborhoods_keeps_ties_at_the_cut(spark):
    rows = []
    means = [900, 800, 700, 600, 550, 500, 450, 400, 350, 300, 300, 200]
    for i, m in enumerate(means):
        rows += [dict(neighborhood=f"N{i}", price_per_sqm=float(m))] * 5
    out = reports.top_neighborhoods(listings(spark, rows)).collect()
    assert len(out) == 11
    assert [r.neighborhood for r in out][:9] == [f"N{i}" for i in range(9)]


def test_threshold_counts_rows_not_priced_rows(spark):
    rows = [dict(neighborhood="Four")] * 4 + [dict(neighborhood="Five", price_per_sqm=None)] * 5
    out = reports.neighborhood_stats(listings(spark, rows)).collect()
    assert [(r.neighborhood, r.avg_price_per_sqm, r.listing_count) for r in out] == [("Five", None, 5)]


def test_premium_is_null_per_building_type_but_not_per_month(spark):
    rows = [
        dict(building_type="New construction", price_per_sqm=1500.0),
        dict(building_type="Old construction", price_per_sqm=1000.0),
    ]
    staged = stage_listings(listings(spark, rows))
    bta = marts.building_type_analysis(staged).collect()
    assert len(bta) == 2 and all(r.new_vs_old_premium is None for r in bta)
    mp = marts.monthly_premium(staged).collect()
    assert [(r.new_avg_price_per_sqm, r.old_avg_price_per_sqm, r.new_vs_old_premium) for r in mp] == [(1500.0, 1000.0, 1.5)]


def test_room_bands(spark):
    rows = [dict(rooms=0, price=10.0), dict(rooms=4, price=20.0), dict(rooms=6, price=40.0)]
    staged = stage_listings(listings(spark, rows))
    ts = marts.time_series(staged).collect()
    assert len(ts) == 1
    r = ts[0]
    assert (r.listing_count, r.avg_price_4plus_rooms) == (3, 30.0)
    assert (r.avg_price_1_room, r.avg_price_2_rooms, r.avg_price_3_rooms) == (None, None, None)
    assert marts.room_price_comparison(staged).count() == 1


def test_staging_labels_and_unknown_city(spark):
    rows = [
        dict(city="Batumi", area=50.0, floor=1),
        dict(area=49.9, floor=0),
        dict(area=100.0, floor=10),
        dict(area=150.0, floor=11),
        dict(area=149.9, floor=None),
        dict(price=0.0), dict(price=None), dict(area=None), dict(area=-1.0),
    ]
    df = listings(spark, rows)
    staged = stage_listings(df).collect()
    assert [(r.country, r.size_category, r.floor_position) for r in staged] == [
        (None, "Medium", "Ground floor"),
        ("Georgia", "Small", "Unknown"),
        ("Georgia", "Large", "Middle floor"),
        ("Georgia", "Very Large", "High floor"),
        ("Georgia", "Large", "Unknown"),
    ]
    reasons = [r.reason for r in invalid_listings(df).collect()]
    assert reasons == ["price_not_positive", "price_missing", "area_missing", "area_not_positive"]


def test_means_do_not_depend_on_partitioning(spark):
    rows = [dict(price=p, neighborhood=f"N{i % 3}") for i, p in enumerate([0.1, 0.2, 0.3, 1e9, 7.7, 3.3] * 50)]
    df = listings(spark, rows)
    a = reports.city_stats(df.repartition(1)).collect()
    b = reports.city_stats(df.repartition(7)).collect()
    c = reports.city_stats(df.orderBy(F.rand(3)).repartition(5)).collect()
    assert a == b == c


def test_affordability_is_one_for_a_city_alone(spark):
    rows = [dict(city="Baku", price=100.0), dict(city="Baku", price=300.0)]
    out = insights.affordability_index(stage_listings(listings(spark, rows))).collect()
    assert [(r.avg_price, r.all_city_avg_price, r.affordability_index) for r in out] == [(200.0, 200.0, 1.0)]
