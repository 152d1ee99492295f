"""Feed cleaning on hand-written rows, with expected values worked out by hand."""

import re

import pytest
from pyspark.sql import Row

from flatlens.operators.quality import feed_parse_failures
from flatlens.operators.cleaning import clean_all, clean_baku, clean_tbilisi, clean_yerevan
from flatlens.schema import LISTING_COLUMNS

TBILISI_ROWS = [
    # price_gel, area, rooms, city_part, floor, status
    ("100000", "50", "2", "Vake", "1", "Newly Constructed"),
    ("200000", "100", "3.0", "Vake", "10", "Old Building"),
    ("300000", "150", "6", None, "11", "Under Construction"),
    ("50000", "49.5", "1", "Gldani", "0", "old building"),
    ("80000", "0", "2", "Gldani", "5/12", "Under Construction, Old"),
    ("1,200", "60", "10+", "Gldani", None, None),
    (" 96200 ", " 46", "studio", "Saburtalo", "N/A", ""),
    ("NaN", "N/A", "N/A", None, "-1", "Newly Constructed (black frame)"),
    ("nan", "", None, None, None, "price on request"),
    ("-5000", "40", "2", "Vake", "3", "Old Building"),
]


def tbilisi_df(spark):
    cols = ["price_gel", "area", "rooms", "city_part", "floor", "status"]
    rows = [Row(**dict(zip(cols, r)), description="x", city="tbilisi", data_date="2026-01-02") for r in TBILISI_ROWS]
    return spark.createDataFrame(rows).selectExpr("*", "CAST(data_date AS DATE) AS d").drop("data_date").withColumnRenamed("d", "data_date")


@pytest.mark.parametrize("ansi", ["true", "false"])
def test_tbilisi(spark, ansi):
    spark.conf.set("spark.sql.ansi.enabled", ansi)
    try:
        out = clean_tbilisi(tbilisi_df(spark)).collect()
    finally:
        spark.conf.unset("spark.sql.ansi.enabled")
    got = [(r.original_price, r.price, r.area, r.rooms, r.floor, r.price_per_sqm, r.building_type) for r in out]
    assert got == [
        (100000.0, 37000.0, 50.0, 2, 1, 740.0, "New construction"),
        (200000.0, 74000.0, 100.0, 3, 10, 740.0, "Old construction"),
        (300000.0, 111000.0, 150.0, 6, 11, 740.0, "Under construction"),
        (50000.0, 18500.0, 49.5, 1, 0, 373.74, "Unknown"),
        (80000.0, 29600.0, 0.0, 2, None, None, "Old construction"),
        (None, None, 60.0, None, None, None, "Unknown"),
        (96200.0, 96200.0 * 0.37, 46.0, None, None, round(96200.0 * 0.37 / 46.0, 2), "Unknown"),
        (None, None, None, None, -1, None, "New construction"),
        (None, None, None, None, None, None, "Unknown"),
        (-5000.0, -1850.0, 40.0, 2, 3, -46.25, "Old construction"),
    ]
    assert {r.city for r in out} == {"Tbilisi"}
    assert {r.original_currency for r in out} == {"GEL"}
    assert [r.neighborhood for r in out] == [r[3] for r in TBILISI_ROWS]
    ids = [r.id for r in out]
    uuid4 = re.compile(r"^[0-9a-f]{8}-[0-9a-f]{4}-4[0-9a-f]{3}-[89ab][0-9a-f]{3}-[0-9a-f]{12}$")
    assert len(set(ids)) == len(ids) and all(uuid4.match(i) for i in ids)
    assert [c for c in clean_tbilisi(tbilisi_df(spark)).columns] == LISTING_COLUMNS


def test_yerevan_keeps_ids_and_labels(spark):
    rows = [
        ("000000104512", "90000", "60", "2", "Kentron", "4", "Stone"),
        ("2", "-400", "40", "1", "Arabkir", "-1", None),
        ("3", "1005", "1000", "5", "Arabkir", "3.0", " Stone"),
        ("3", "150000.0", "80", "10+", None, "0", ""),
    ]
    cols = ["id", "price_usd", "area_sq_m", "rooms", "district", "floor", "building_type"]
    df = spark.createDataFrame(rows, cols).selectExpr("*", "'Yerevan' AS city", "DATE'2026-01-09' AS data_date")
    out = clean_yerevan(df).collect()
    assert [r.id for r in out] == ["000000104512", "2", "3", "3"]
    assert [r.price for r in out] == [90000.0, -400.0, 1005.0, 150000.0]
    assert [r.price_per_sqm for r in out] == [1500.0, -10.0, 1.01, 1875.0]
    assert [r.floor for r in out] == [4, -1, 3, 0]
    assert [r.building_type for r in out] == ["Stone", None, " Stone", ""]
    assert {str(r.date) for r in out} == {"2026-01-09"}


def test_baku_floor_and_flag(spark):
    rows = [
        ("0", "100000", "80", "3", "Yasamal", "5/12", "1"),
        ("1", "200000", "100", "4", "Nizami", "1", "0"),
        ("2", "150000", "75", "0", "Nizami", "/9", None),
        ("3", "150000", "75", "2", "Nizami", "-1/9", "1.0"),
        ("4", "150000", "75", "2", "Nizami", "N/A", "yes"),
        ("5", "150000", "75", "2", "Nizami", None, "0.0"),
    ]
    cols = ["unnamed_0", "price", "square", "rooms", "location", "floor", "new_building"]
    df = spark.createDataFrame(rows, cols).selectExpr("*", "'Baku' AS city", "DATE'2026-01-09' AS data_date")
    out = clean_baku(df).collect()
    assert [r.price for r in out] == [59000.0, 118000.0, 88500.0, 88500.0, 88500.0, 88500.0]
    assert [r.price_per_sqm for r in out[:3]] == [737.5, 1180.0, 1180.0]
    assert [r.floor for r in out] == [5, 1, None, -1, None, None]
    assert [r.building_type for r in out] == [
        "New construction", "Old construction", "Old construction",
        "New construction", "Old construction", "Old construction",
    ]
    assert [r.id for r in out] == ["0", "1", "2", "3", "4", "5"]
    assert {r.original_currency for r in out} == {"AZM"}


def test_union_keeps_every_row(spark):
    t = tbilisi_df(spark)
    assert clean_all({"tbilisi": t}).count() == t.count()
    doubled = clean_all({"tbilisi": t.unionByName(t)})
    assert doubled.count() == 2 * t.count()


def test_parse_failures_judge_a_whole_floor_first(spark):
    floors = ["N/A", " N/A ", "/9", "", None, "5/12", "-1/9", "x/9", "N/A/9", "7"]
    rows = [("1", "1", "1", f) for f in floors]
    baku = spark.createDataFrame(rows, "price string, square string, rooms string, floor string")
    got = feed_parse_failures({"baku": baku}).where("column_name = 'floor'").first()
    assert (got["rows"], got["missing"], got["unreadable"], got["readable"]) == (10, 5, 2, 3)
