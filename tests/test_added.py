"""Queries beyond the pipeline's reports: merged name variants and price outliers."""

import numpy as np

from flatlens.operators.names import canonical_name_text
from flatlens.operators.outliers import neighborhood_quartiles
from flatlens.plans import catalog
from tests.conftest import data_dir


def test_outliers_match_brute_force_fences(spark):
    root = data_dir("sf0.01")
    staged = catalog.staged(spark, root)
    quartiles = {(r.city, r.neighborhood): r for r in neighborhood_quartiles(staged).collect()}
    rows = staged.where("neighborhood IS NOT NULL").select("city", "neighborhood", "price_per_sqm").toPandas()
    expected = 0
    for (city, hood), g in rows.groupby(["city", "neighborhood"]):
        q = quartiles[(city, hood)]
        values = g["price_per_sqm"].dropna().sort_values().to_numpy()
        exact = lambda p: values[max(int(np.ceil(p * len(values))) - 1, 0)]
        assert abs(q.q1_price_per_sqm - exact(0.25)) <= 0.01 * abs(exact(0.25))
        assert abs(q.q3_price_per_sqm - exact(0.75)) <= 0.01 * abs(exact(0.75))
        if len(g) < 8:
            continue
        iqr = q.q3_price_per_sqm - q.q1_price_per_sqm
        low, high = q.q1_price_per_sqm - 3 * iqr, q.q3_price_per_sqm + 3 * iqr
        expected += int(((g["price_per_sqm"] < low) | (g["price_per_sqm"] > high)).sum())
    got = catalog.listing_price_outliers(spark, root)
    assert got.count() == expected > 0
    assert {r.direction for r in got.select("direction").distinct().collect()} <= {"low", "high"}


def test_canonical_names_fold_variants():
    # Made-up spellings of one name: NFD accent, padding, case and doubled inner space.
    variants = ["Lótemi Zara", "Lo\u0301temi Zara", "  LÓTEMI  zara ", "lótemi zara"]
    assert {canonical_name_text(v) for v in variants} == {"lótemi zara"}
