"""Randomised checks: number parsing against a plain-Python reading, and
partition-independent marts."""

import re

from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from flatlens.functions import is_missing_text, parse_count, parse_number
from flatlens.operators import marts
from flatlens.plans import catalog
from tests.conftest import as_multiset, data_dir

PLAIN = re.compile(r"[+-]?[0-9]+(\.[0-9]+)?")
WS = " \t\n\x0b\f\r"


def python_number(text):
    if text is None:
        return None
    t = text.strip(WS)
    return float(t) if PLAIN.fullmatch(t) else None


def python_count(text):
    n = python_number(text)
    if n is None or not -(2**63) <= n < 2**63:
        return None
    return int(n)


texts = st.one_of(
    st.none(),
    st.text(alphabet="0123456789+-., eE/\tNnaA", max_size=12),
    st.from_regex(r"\A\s?[+-]?[0-9]{1,7}(\.[0-9]{1,4})?\s?\Z"),
    st.sampled_from(["N/A", "NaN", "nan", "", "  ", "10+", "1,200", "5/12", "studio", "1e2", "Infinity", ".5", "5."]),
)


@settings(max_examples=25, deadline=None)
@given(st.lists(texts, min_size=1, max_size=40))
def test_parsing_matches_python(spark, values):
    df = spark.createDataFrame([(v,) for v in values], "t string")
    got = df.select(
        parse_number("t").alias("n"), parse_count("t").alias("c"), is_missing_text("t").alias("m")
    ).collect()
    for v, r in zip(values, got):
        assert r.n == python_number(v), v
        assert r.c == python_count(v), v
        t = None if v is None else v.strip(WS)
        assert r.m == (v is None or t == "" or t in ("N/A", "NaN", "nan")), v


def test_marts_do_not_depend_on_partitioning(spark):
    staged = catalog.staged(spark, data_dir("sf0.001"))
    a = marts.price_analysis(staged.repartition(1)).collect()
    b = marts.price_analysis(staged.repartition(13, F.rand(7))).collect()
    assert as_multiset(a) == as_multiset(b)
    c = marts.time_series(staged.repartition(3)).collect()
    d = marts.time_series(staged.repartition(11, "neighborhood")).collect()
    assert as_multiset(c) == as_multiset(d)
