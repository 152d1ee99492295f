"""Marts and reports rolled up from their cubes equal those computed from the rows, exactly."""

import pytest

from flatlens.operators import marts, reports
from flatlens.operators.cube import MARTS_FROM_CUBE, monthly_cube, report_cube
from flatlens.plans import catalog
from flatlens.plans.jobs import build_reports, reports_from_cube
from tests.conftest import as_multiset, data_dir

FROM_ROWS = {
    "price_analysis": marts.price_analysis,
    "time_series": marts.time_series,
    "room_price_comparison": marts.room_price_comparison,
    "building_type_analysis": marts.building_type_analysis,
}


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
@pytest.mark.parametrize("name", sorted(FROM_ROWS))
def test_cube_rollup_is_exact(spark, folder, name):
    staged = catalog.staged(spark, data_dir(folder))
    direct = FROM_ROWS[name](staged)
    rolled = MARTS_FROM_CUBE[name](monthly_cube(staged))
    assert rolled.columns == direct.columns
    assert as_multiset(rolled.collect()) == as_multiset(direct.collect())


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_reports_from_the_report_cube_are_exact(spark, folder):
    history = catalog.history(spark, data_dir(folder))
    direct = build_reports(history)
    rolled = reports_from_cube(report_cube(history))
    for name in direct:
        assert rolled[name].columns == direct[name].columns, name
        assert as_multiset(rolled[name].collect()) == as_multiset(direct[name].collect()), name
    assert [tuple(r) for r in rolled["room_stats"].collect()] == [tuple(r) for r in direct["room_stats"].collect()]
    assert reports.neighborhood_stats(history).count() >= rolled["top_neighborhoods"].count()
