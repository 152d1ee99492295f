"""Estimates against exact answers, and models against brute force."""

import numpy as np
import pytest

from flatlens.operators.models import fit_price_per_sqm, predict_prices
from flatlens.plans import catalog
from flatlens.plans.expected import expected_sql
from tests.conftest import data_dir, duck


@pytest.fixture(scope="module")
def root():
    return data_dir("sf0.01")


def exact(root, name):
    res = duck(root).execute(expected_sql(name))
    cols = [d[0] for d in res.description]
    return [dict(zip(cols, r)) for r in res.fetchall()]


def test_median_within_one_percent(spark, root):
    want = {r["city"]: r for r in exact(root, "approx_median_price_by_city")}
    got = catalog.approx_median_price_by_city(spark, root).collect()
    assert len(got) == len(want)
    for r in got:
        w = want[r.city]
        assert r.listing_count == w["listing_count"]
        assert abs(r.median_price - w["median_price"]) <= 0.01 * abs(w["median_price"])


def test_distinct_ids_within_five_percent(spark, root):
    want = {(r["date"], r["city"]): r for r in exact(root, "approx_distinct_ids_by_batch")}
    got = catalog.approx_distinct_ids_by_batch(spark, root).collect()
    assert len(got) == len(want)
    for r in got:
        w = want[(r.date, r.city)]
        assert r.listing_count == w["listing_count"]
        assert abs(r.distinct_ids - w["distinct_ids"]) <= 0.05 * w["distinct_ids"]


def test_price_model_matches_numpy(spark, root):
    staged = catalog.staged(spark, root).select("city", "area", "price").toPandas()
    got = {r.city: r for r in catalog.price_model_by_city(spark, root).collect()}
    for city, g in staged.groupby("city"):
        x, y = g["area"].to_numpy(), g["price"].to_numpy()
        slope, intercept = np.polyfit(x, y, 1)
        r2 = np.corrcoef(x, y)[0, 1] ** 2
        r = got[city]
        assert r.rows == len(g)
        assert r.slope == pytest.approx(slope, rel=1e-6)
        assert r.intercept == pytest.approx(intercept, rel=1e-6, abs=1e-6)
        assert r.r2 == pytest.approx(r2, rel=1e-6)


def test_price_prediction_beats_city_mean(spark, root):
    """Held-out batches: segment medians must beat predicting each city's mean unit price."""
    pred = catalog.price_prediction(spark, root).toPandas()
    assert len(pred) > 0 and pred["predicted_price"].notna().all()
    staged = catalog.staged(spark, root).toPandas()
    cutoff = pred["date"].min()
    train = staged[staged["date"] < cutoff]
    city_ppsqm = train.groupby("city")["price_per_sqm"].mean()
    naive = pred["city"].map(city_ppsqm) * pred["area"]
    model_err = (pred["predicted_price"] - pred["price"]).abs() / pred["price"]
    naive_err = (naive - pred["price"]).abs() / pred["price"]
    assert model_err.median() < naive_err.median()


def test_every_listing_gets_a_price(spark):
    columns = "city string, neighborhood string, size_category string, building_type string, area double, price_per_sqm double"
    train = [("A", "x", "small", None, 1.0, 10.0)] + [("B", None, "small", "new", 1.0, 20.0)] * 5
    asked = [("A", "x", "small", None, 2.0, 0.0), ("B", None, "small", "new", 2.0, 0.0), ("C", "y", "big", "old", 2.0, 0.0)]
    model = fit_price_per_sqm(spark.createDataFrame(train, columns))
    got = predict_prices(model, spark.createDataFrame(asked, columns)).collect()
    assert {r.city: (r.predicted_price, r.predicted_level) for r in got} == {
        "A": (20.0, "city"),
        "B": (40.0, "city+neighborhood+size_category+building_type"),
        "C": (40.0, "all"),
    }


def test_prediction_accuracy_summarises_the_held_out_errors(spark, root):
    pred = catalog.price_prediction(spark, root).toPandas()
    got = {(r.city, r.predicted_level): r for r in catalog.price_prediction_accuracy(spark, root).collect()}
    for (city, level), g in pred.groupby(["city", "predicted_level"]):
        r = got[(city, level)]
        errors = np.sort(g["abs_pct_error"].to_numpy())
        exact_median = errors[max(int(np.ceil(0.5 * len(errors))) - 1, 0)]
        assert r.listings == len(g)
        assert r.mean_abs_pct_error == pytest.approx(errors.mean(), rel=1e-9)
        assert abs(r.median_abs_pct_error - exact_median) <= 0.01 * exact_median
    assert sum(r.listings for r in got.values()) == len(pred)
