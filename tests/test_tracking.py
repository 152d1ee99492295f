"""Listings followed by their stable id, and price trends, on small tables made up for the tests."""

import math
import random
from datetime import date, datetime, timedelta
from statistics import median

import pytest

from flatlens.operators import price_index, tracking
from flatlens.operators.staging import stage_listings
from flatlens.sources.published import publish, read_published
from flatlens.streaming.feeds import feed_stream
from flatlens.streaming.listings import stream_current_listings
from tests.conftest import as_multiset, assert_same_rows

READING = """listing_id bigint, original_price double, original_currency string, price double, area double, rooms bigint,
    city string, neighborhood string, price_per_sqm double, floor bigint, building_type string, date date, landed_at timestamp"""


def reading(listing, week, price, hours=1, city="Baku", area=50.0):
    day = date(2026, 1, 2) + timedelta(weeks=week)
    landed = datetime.combine(day, datetime.min.time()) + timedelta(hours=hours)
    return (listing, price, "USD", price, area, 2, city, None, price and price / area, 3, None, day, landed)


@pytest.fixture(scope="module")
def rows():
    """Listing 1 misses a week, is corrected in week 2 and has a late row of week 0; 2 moves city; 3 and 4 appear once."""
    made = [
        reading(1, 0, 100.0), reading(1, 2, 999.0), reading(1, 2, 120.0, hours=5), reading(1, 3, None), reading(1, 4, 0.0),
        reading(1, 5, 90.0), reading(1, 0, 110.0, hours=24 * 60),
        reading(2, 1, 70.0), reading(2, 4, 70.0, city="Yerevan"), reading(3, 5, 10.0), reading(4, 2, 10.0),
    ]
    return made + made[:4]


def test_price_history(spark, rows):
    got = tracking.listing_price_history(spark.createDataFrame(rows, READING).repartition(5)).where("listing_id = 1").orderBy("date")
    weeks = [date(2026, 1, 2) + timedelta(weeks=w) for w in (0, 2, 3, 4, 5)]
    assert [tuple(r)[1:] for r in got.collect()] == [
        (weeks[0], 110.0, None, None, None, None),
        (weeks[1], 120.0, weeks[0], 110.0, 10.0, pytest.approx(100 / 11)),
        (weeks[2], None, weeks[1], 120.0, None, None),
        (weeks[3], 0.0, weeks[2], None, None, None),
        (weeks[4], 90.0, weeks[3], 0.0, 90.0, None),
    ]


def test_time_on_market(spark, rows):
    """In Baku 4 ended at once; 1 and 3 are still listed. Yerevan's only listing is."""
    got = tracking.time_on_market(spark.createDataFrame(rows, READING)).collect()
    assert [tuple(r) for r in got] == [("Baku", 0, 3, 1, pytest.approx(2 / 3))]


def test_time_on_market_is_kaplan_meier(spark):
    draw = random.Random(2)
    spans = [(i, *sorted(draw.choices(range(12), k=2))) for i in range(200)]
    made = [reading(i, w, 1.0) for i, *span in spans for w in span]
    got = tracking.time_on_market(spark.createDataFrame(made, READING)).orderBy("days_listed").collect()
    last, share, ended = max(b for *_, b in spans), 1.0, 0
    for row in got:
        at_risk = sum(7 * (b - a) >= row["days_listed"] for _, a, b in spans)
        gone = sum(7 * (b - a) == row["days_listed"] and b < last for _, a, b in spans)
        share, ended = share * (1 - gone / at_risk), ended + gone
        assert tuple(row)[2:] == (at_risk, gone, pytest.approx(share))
    assert ended == sum(b < last for *_, b in spans)


def test_current_listings_in_any_order_and_after_restarts(spark, rows, scratch):
    """Readings arrive in three shuffled waves, the query stopping after each."""
    want = tracking.current_listings(spark.createDataFrame(rows, READING))
    assert {r["listing_id"]: (r["price"], r["city"], r["first_date"], r["batches_seen"]) for r in want.collect()} == {
        1: (90.0, "Baku", date(2026, 1, 2), 5), 2: (70.0, "Yerevan", date(2026, 1, 9), 2),
        3: (10.0, "Baku", date(2026, 2, 6), 1), 4: (10.0, "Baku", date(2026, 1, 16), 1),
    }
    shuffled = random.Random(1).sample(rows, len(rows))
    for wave in range(3):
        spark.createDataFrame(shuffled[wave::3], READING).coalesce(1).write.mode("append").parquet(f"{scratch}/in")
        got = stream_current_listings(spark, feed_stream(spark, f"{scratch}/in"), f"{scratch}/table", f"{scratch}/checkpoint")
    assert as_multiset(got.collect()) == as_multiset(want.collect())
    assert as_multiset(read_published(spark, f"{scratch}/table").collect()) == as_multiset(want.collect())


def test_published_tables_change_as_a_whole(spark, scratch):
    publish(spark.range(3), scratch, 1)
    started = read_published(spark, scratch)
    publish(spark.range(5), scratch, 2)
    publish(spark.range(7), scratch, 1)
    assert started.count() == 3 and read_published(spark, scratch).count() == 5
    publish(spark.range(6), scratch, 2)
    assert read_published(spark, scratch).count() == 6


def test_exact_medians(spark):
    draw = random.Random(8)
    rows = [(draw.choice(["a", "b", None]), draw.choice([1.0, 2.5, 3.0, 8.0, None]) if i % 9 else float(i)) for i in range(400)]
    rows.append(("alone", 4.0))
    got = price_index.exact_medians(spark.createDataFrame(rows, "k string, v double"), ["k"], "v").collect()
    values = {k: [v for g, v in rows if g == k and v is not None] for k, _ in rows}
    assert {r["k"]: (r["n"], r["median"]) for r in got} == {k: (len(v), median(v)) for k, v in values.items()}


def listing(month, neighborhood, price, area=60.0, building="Stone", city="Yerevan"):
    return ("1", price, "USD", price * area, area, 2, city, neighborhood, price, 3, building, date(2026, month, 2))


LISTING = """id string, original_price double, original_currency string, price double, area double, rooms bigint, city string,
    neighborhood string, price_per_sqm double, floor bigint, building_type string, date date"""


def index_of(spark, rows):
    staged = stage_listings(spark.createDataFrame(rows, LISTING))
    return [tuple(r)[1:] for r in price_index.mix_adjusted_price_index(staged).orderBy("date").collect()]


def test_index_ignores_a_changing_mix(spark):
    """Dear flats take over, but no cell's price changes."""
    rows = [listing(m, n, p) for m in (1, 2, 4) for n, p, k in (("Center", 900.0, m), (" center ", 900.0, 1), (None, 300.0, 5 - m)) for _ in range(k)]
    got = index_of(spark, rows)
    assert [r[1:3] for r in got] == [(None, 100.0), (1.0, 100.0), (1.0, 100.0)]


def test_index_by_hand(spark):
    rows = [
        listing(1, "A", 100.0), listing(1, "A", 300.0), listing(1, "B", 50.0),
        listing(2, "a", 220.0), listing(2, "B", 60.0), listing(2, "B", 60.0), listing(2, "C", 1.0),
        listing(5, "D", 7.0), listing(6, "D", 14.0),
    ]
    change = math.exp((3 * math.log(1.1) + 3 * math.log(1.2)) / 6)
    want = [(date(2026, 1, 1), None, 100.0, None), (date(2026, 2, 1), change, 100 * change, 0.75)]
    want += [(date(2026, 5, 1), None, 100 * change, 0.0), (date(2026, 6, 1), 2.0, 200 * change, 1.0)]
    assert_same_rows(index_of(spark, rows), want)


def test_empty_tables(spark):
    none = spark.createDataFrame([], READING)
    for query in (tracking.listing_price_history, tracking.current_listings, tracking.time_on_market):
        assert query(none).count() == 0
    assert index_of(spark, []) == []
