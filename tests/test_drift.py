"""How far batches move from the ones before them, on small tables made up for the tests."""

import random
from bisect import bisect_right
from datetime import date

from pyspark.sql import functions as F

from flatlens.operators.drift import batch_drift, value_part


def test_batch_drift(spark):
    """A file loaded again moves nothing, nor does a batch loaded twice; a garbled one moves everything."""
    days = [date(2026, 1, d) for d in (2, 9, 16, 23, 30)]
    first = [(1.0, 50.0), (2.0, None), (3.0, 70.0), (3.0, 70.0)]
    half = [(1.0, 50.0), (3.0, 70.0), (9.0, 70.0), (9.0, 70.0)]
    garbled = [(None, 7000.0)]
    files = [first, first * 2, half, garbled, half]
    made = [("Baku", day, *row) for day, rows in zip(days, files) for row in rows] + [("Yerevan", days[2], 1.0, 1.0)]
    got = batch_drift(spark.createDataFrame(made, "city string, date date, price_per_sqm double, area double").repartition(3))
    third = abs(1 / 3 - 1 / 4)
    assert [tuple(r) for r in got.orderBy("city", "date").collect()] == [
        ("Baku", days[0], 4, None, None, None, None),
        ("Baku", days[1], 8, days[0], 4, 0.0, 0.0),
        ("Baku", days[2], 4, days[1], 8, 0.5, third),
        ("Baku", days[3], 1, days[2], 4, None, 1.0),
        ("Baku", days[4], 4, days[3], 1, None, 1.0),
        ("Yerevan", days[2], 1, None, None, None, None),
    ]


def test_large_batches_are_ordered_in_parts(spark):
    """Values of one batch lie in many ordered parts, and the shares run on from part to part."""
    draw = random.Random(5)
    batches = [[draw.lognormvariate(7, 0.5) - 200 for _ in range(3000)] + [0.0, -0.0, 1e300, float("inf")] for _ in range(2)]
    made = [("Baku", date(2026, 1, 1 + i), v, 50.0) for i, values in enumerate(batches) for v in values]
    listings = spark.createDataFrame(made, "city string, date date, price_per_sqm double, area double").repartition(3)
    parts = listings.groupBy(value_part(F.col("price_per_sqm")).alias("part")).agg(F.min("price_per_sqm"), F.max("price_per_sqm"), F.count("*"))
    parts = parts.orderBy("part").collect()
    assert max(n for *_, n in parts) < 0.05 * len(made)
    assert all(a[2] < b[1] for a, b in zip(parts, parts[1:]))
    first, second = map(sorted, batches)
    largest = max(abs(bisect_right(second, v) / len(second) - bisect_right(first, v) / len(first)) for v in first + second)
    assert [r["price_shift"] for r in batch_drift(listings).orderBy("date").collect()] == [None, largest]


def test_missing_numbers_come_last(spark):
    """NaN is in a part of its own, above all other values."""
    values = spark.createDataFrame([(float("nan"),), (float("inf"),), (-1.0,)], "value double")
    assert [str(r[0]) for r in values.orderBy(value_part(F.col("value"))).collect()] == ["-1.0", "inf", "nan"]
