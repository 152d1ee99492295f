"""Neighborhood price levels on listings made up for the tests."""

import math
import random
from datetime import date
from itertools import combinations
from statistics import fmean, median

import numpy as np
import pytest

from flatlens.operators import price_levels
from flatlens.operators.staging import stage_listings
from tests.test_tracking import LISTING


def plain_segments(values):
    """Every way to cut the series, tried one by one."""
    steps = [abs(a - b) for a, b in zip(values, values[1:])]
    penalty = 6 * (median(steps) / 0.954) ** 2 * math.log(len(values)) if steps else 0
    found = []
    for count in range(len(values)):
        for cuts in combinations(range(1, len(values)), count):
            parts = [values[a:b] for a, b in zip((0, *cuts), (*cuts, len(values)))]
            found.append((sum((v - fmean(p)) ** 2 for p in parts for v in p) + penalty * len(parts), count, [0, *cuts]))
    least = min(found)[0]
    return min((f for f in found if f[0] <= least + 1e-12), key=lambda f: (f[1], f[0]))[2]


def test_segments_have_the_smallest_total():
    draw = random.Random(6)
    several = 0
    for _ in range(150):
        level, values = 7.0, []
        for _ in range(draw.randint(1, 10)):
            level += draw.choice([0, 0, 0, 0.5, -0.3])
            values.append(level + draw.gauss(0, draw.choice([0, 0.01, 0.1])))
        want = plain_segments(values)
        several += len(want) > 1
        assert price_levels.segments(np.array(values)) == want
    assert several > 20


def listing(year, month, neighborhood, price, city="Baku"):
    return ("1", price, "USD", price * 50, 50.0, 2, city, neighborhood, price, 3, None, date(year, month, 9))


def staged(spark, rows):
    return stage_listings(spark.createDataFrame(rows, LISTING))


def test_breaks_are_found_and_flat_series_stay_whole(spark):
    draw = random.Random(3)
    months = [(2024 + m // 12, m % 12 + 1) for m in range(24) if m != 5]
    noisy = lambda level: level * math.exp(draw.gauss(0, 0.02))
    rows = [listing(*m, "Flat", noisy(900)) for m in months for _ in range(3)]
    rows += [listing(*m, draw.choice(["Jump", " jump "]), noisy(900 if m < (2025, 1) else 1200)) for m in months for _ in range(3)]
    rows += [listing(*m, "Constant", 500.0) for m in months] + [listing(2024, 1, "Once", 7.0), listing(2024, 1, None, 7.0)]
    got = {}
    for r in price_levels.price_breaks(staged(spark, rows)).orderBy("start_date").collect():
        got.setdefault(r["neighborhood"], []).append(tuple(r)[2:])
    first, last = date(2024, 1, 1), date(2025, 12, 1)
    assert got["constant"] == [(first, last, 23, pytest.approx(500), None)] and got["once"] == [(first, first, 1, pytest.approx(7), None)]
    assert [r[:3] for r in got["flat"]] == [(first, last, 23)]
    assert [r[:3] for r in got["jump"]] == [(first, date(2024, 12, 1), 11), (date(2025, 1, 1), last, 12)]
    assert got["jump"][1][4] == pytest.approx(100 / 3, rel=0.1) and len(got) == 4


def test_steady_prices_are_closer_to_the_truth(spark):
    """Neighborhoods with few listings are estimated better than by their own mean, and never leave the range to the city's."""
    draw = random.Random(5)
    truth = {f"n{i}": draw.gauss(7, 0.2) for i in range(60)}
    rows = [listing(2025, 1, n, math.exp(draw.gauss(level, 0.5))) for n, level in truth.items() for _ in range(draw.choice([1, 2, 3, 30]))]
    got = price_levels.steady_neighborhood_prices(staged(spark, rows)).collect()
    error = lambda column: fmean((math.log(r[column]) - truth[r["neighborhood"]]) ** 2 for r in got)
    assert len(got) == 60 and error("steady_price") < 0.6 * error("plain_price")
    for r in got:
        low, high = sorted([r["plain_price"], r["city_price"]])
        assert low * (1 - 1e-12) <= r["steady_price"] <= high * (1 + 1e-12)


def test_steady_prices_without_spread(spark):
    rows = [listing(2025, 1, "A", 5.0), listing(2025, 1, "A", 9.0), listing(2025, 2, "A", 5.0), listing(2025, 2, "B", 7.0)]
    rows += [listing(2025, 3, n, 5.0) for n in "AABB"]
    got = price_levels.steady_neighborhood_prices(staged(spark, rows)).collect()
    assert len(got) == 5 and all(r["steady_price"] == pytest.approx(r["plain_price"]) for r in got)
    assert price_levels.steady_neighborhood_prices(staged(spark, [])).count() == price_levels.price_breaks(staged(spark, [])).count() == 0
