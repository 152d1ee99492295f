"""Every deterministic named query against its SQL statement, value for value.

The SQL runs in DuckDB over the same Parquet files. Rows are compared as
multisets, doubles to one part in a billion; the Tbilisi feed's random UUID ids are left out
of the comparison where a query carries them.
"""

import pytest

from flatlens.plans import catalog
from flatlens.plans.expected import expected_sql, sql_names
from tests.conftest import assert_same_rows, data_dir, duck

RANDOM_IDS = {"clean_tbilisi", "union_feeds", "stream_feed_load", "stream_quarantine_invalid", "backfill_history"}
NOT_EXACT = {
    "approx_median_price_by_city",
    "approx_price_quartiles_by_neighborhood",
    "approx_distinct_ids_by_batch",
    "price_model_by_city",
    "refresh_marts_for_dates",
}
EXACT = [n for n in sql_names() if n not in NOT_EXACT]


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
@pytest.mark.parametrize("name", EXACT)
def test_query_matches_sql(spark, name, folder):
    root = data_dir(folder)
    df = getattr(catalog, name)(spark, root)
    res = duck(root).execute(expected_sql(name))
    assert df.columns == [d[0] for d in res.description]
    drop = [i for i, c in enumerate(df.columns) if c == "id"] if name in RANDOM_IDS else []
    assert_same_rows(df.collect(), res.fetchall(), drop)
