"""Invariants that must hold on any history: count conservation and ANSI independence."""

import pytest
from pyspark.sql import functions as F

from flatlens.operators import marts, reports
from flatlens.plans import catalog
from tests.conftest import as_multiset, data_dir


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_mart_counts_sum_to_the_staged_rows(spark, folder):
    staged = catalog.staged(spark, data_dir(folder))
    n = staged.count()
    for build in (marts.price_analysis, marts.time_series, marts.building_type_analysis, marts.monthly_prices):
        assert build(staged).agg(F.sum("listing_count")).first()[0] == n
    rooms = staged.where(F.col("rooms").between(1, 5)).count()
    assert marts.room_price_comparison(staged).agg(F.sum("listing_count")).first()[0] == rooms


def test_results_do_not_depend_on_ansi_mode(spark):
    root = data_dir("odd")

    def run():
        history = catalog.history(spark, root)
        staged = catalog.staged(spark, root)
        return [
            as_multiset(reports.city_stats(history).collect()),
            as_multiset(reports.top_neighborhoods(history).collect()),
            as_multiset(marts.price_analysis(staged).collect()),
            as_multiset(marts.time_series(staged).collect()),
            as_multiset(catalog.union_feeds(spark, root).drop("id").collect()),
        ]

    spark.conf.set("spark.sql.ansi.enabled", "true")
    on = run()
    spark.conf.set("spark.sql.ansi.enabled", "false")
    try:
        off = run()
    finally:
        spark.conf.unset("spark.sql.ansi.enabled")
    assert on == off
