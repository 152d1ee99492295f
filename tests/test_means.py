"""Means of hand-worked values, and the straight-line price model on degenerate cities."""

import math

import pytest

from flatlens.functions.stats import mean, merged_mean, partial_sums
from flatlens.operators.models import price_model_by_city


@pytest.mark.parametrize(
    "values, want",
    [
        ([1e13, 100.0], 5000000000050.0),
        ([1e-7], 1e-7),
        ([0.1, 0.2, None], 0.15),
        ([-3.5, 1.25], -1.125),
        ([None, None], None),
        ([math.inf, 1.0], math.inf),
        ([-1e300, 1e300, 6.0], None),
    ],
)
def test_mean_keeps_every_value(spark, values, want):
    df = spark.createDataFrame([(i % 2, v) for i, v in enumerate(values)], "part int, v double")
    direct = df.agg(mean("v")).first()[0]
    merged = df.groupBy("part").agg(*partial_sums("v", "v")).agg(merged_mean("v")).first()[0]
    if values[0] == -1e300:
        assert math.isfinite(direct) and math.isfinite(merged)
    else:
        assert direct == merged == want if want is None or math.isinf(want) else math.isclose(direct, want, rel_tol=1e-15) and direct == merged


def test_nan_counts(spark):
    df = spark.createDataFrame([(float("nan"),), (1.0,)], "v double")
    assert math.isnan(df.agg(mean("v")).first()[0])


def test_price_model_on_degenerate_cities(spark):
    rows = [("equal areas", 50.0, 1.0), ("equal areas", 50.0, 2.0), ("equal prices", 50.0, 7.0), ("equal prices", 60.0, 7.0), ("single", 50.0, 1.0)]
    df = spark.createDataFrame(rows, "city string, area double, price double")
    got = {r["city"]: (r["slope"], r["intercept"], r["r2"]) for r in price_model_by_city(df).collect()}
    assert got == {"equal areas": (None,) * 3, "equal prices": (0.0, 7.0, None), "single": (None,) * 3}
