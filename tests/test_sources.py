"""Feed files as they arrive: original headers, blank headers, quoting and missing tokens."""

import datetime as dt
import os

from pyspark.sql import functions as F

from flatlens.operators.cleaning import clean_baku, clean_tbilisi, clean_yerevan
from flatlens.sources.feeds import land_raw, normalize_feed, read_batch, read_feed, snake_case

TBILISI_CSV = """PRICE (GEL),Area,Rooms,CityPart,Floor,Status
100000,50,2,Vake,1,Newly Constructed
200000,100,3.0,Vake,10,Old Building
300000,150,6,,11,Under Construction
50000,49.5,1,Gldani,0,old building
80000,0,2,Gldani,5/12,"Under Construction, Old"
"1,200",60,10+,Gldani,,
"""

YEREVAN_CSV = """ID,Price (USD),Area (sq m),Rooms,District,Floor,Building Type
1,90000,60,2,Kentron,4,Stone
2,-400,40,1,Arabkir,-1,
3,1005,1000,5,Arabkir,2,New construction
"""

BAKU_CSV = """,price,square,rooms,location,floor,new_building
0,100000,80,3,Yasamal,5/12,1
1,200000,100,4,Nizami,1,0
2,150000,75,0,Nizami,/9,
"""


def write(folder, name, text):
    os.makedirs(folder, exist_ok=True)
    path = os.path.join(folder, name)
    with open(path, "w") as fh:
        fh.write(text)
    return path


def test_header_names():
    assert [snake_case(n) for n in ["PRICE (GEL)", "CityPart", "Area (sq m)", "Unnamed: 0", "_c0", "Building Type"]] == [
        "price_gel", "city_part", "area_sq_m", "unnamed_0", "unnamed_0", "building_type",
    ]


def test_original_feeds_clean_to_hand_worked_values(spark, scratch):
    day = "2026-01-02"
    t = clean_tbilisi(read_feed(spark, write(scratch, "tbilisi.csv", TBILISI_CSV)), day).collect()
    y = clean_yerevan(read_feed(spark, write(scratch, "yerevan.csv", YEREVAN_CSV)), day).collect()
    b = clean_baku(read_feed(spark, write(scratch, "baku.csv", BAKU_CSV)), day).collect()
    rows = t + y + b
    assert len(rows) == 12
    assert [(r.price, r.price_per_sqm, r.rooms, r.floor, r.building_type) for r in rows] == [
        (37000.0, 740.0, 2, 1, "New construction"),
        (74000.0, 740.0, 3, 10, "Old construction"),
        (111000.0, 740.0, 6, 11, "Under construction"),
        (18500.0, 373.74, 1, 0, "Unknown"),
        (29600.0, None, 2, None, "Old construction"),
        (None, None, None, None, "Unknown"),
        (90000.0, 1500.0, 2, 4, "Stone"),
        (-400.0, -10.0, 1, -1, None),
        (1005.0, 1.01, 5, 2, "New construction"),
        (59000.0, 737.5, 3, 5, "New construction"),
        (118000.0, 1180.0, 4, 1, "Old construction"),
        (88500.0, 1180.0, 0, None, "Old construction"),
    ]
    assert [r.id for r in y + b] == ["1", "2", "3", "0", "1", "2"]
    assert {r.date for r in rows} == {dt.date(2026, 1, 2)}
    assert [r.neighborhood for r in t] == ["Vake", "Vake", None, "Gldani", "Gldani", "Gldani"]


def test_landing_round_trip_keeps_quotes_newlines_and_blanks_tokens(spark, scratch):
    # Made-up feed rows: a quoted description with a comma, a quote and a line break.
    rows = [
        ("150000", "71", "2", " Vake  ", "5", " Old Building", 'big, "sunny"\nflat', "Tbilisi"),
        ("N/A", "NaN", "nan", None, "", " N/A ", "one\r\ntwo\rthree \\", None),
    ]
    cols = ["price_gel", "area", "rooms", "city_part", "floor", "status", "description", "city"]
    df = spark.createDataFrame(rows, cols).withColumn("data_date", F.lit("2026-01-02").cast("date"))
    land_raw(df, scratch, "Tbilisi", "2026-01-02")
    assert os.path.isdir(f"{scratch}/2026-01-02/tbilisi_apartments_2026-01-02.csv")
    back = read_batch(spark, scratch, "Tbilisi", "2026-01-02")
    assert back.columns == cols
    got = back.collect()
    assert got[0].description == 'big, "sunny"\nflat'
    assert (got[0].city_part, got[0].status) == (" Vake  ", " Old Building")
    assert [got[1][c] for c in ["price_gel", "area", "rooms", "city_part", "floor", "city"]] == [None] * 6
    assert (got[1].status, got[1].description) == (" N/A ", "one\r\ntwo\rthree \\")
    assert normalize_feed(df).where(F.col("price_gel").isNull()).count() == 1
