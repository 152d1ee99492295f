"""Derived listing columns: currency, unit price, labels and month buckets."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from flatlens.functions.parsing import _col, parse_number

# Country of each supported city; any other city has no country (NULL).
CITY_COUNTRIES = {"Tbilisi": "Georgia", "Yerevan": "Armenia", "Baku": "Azerbaijan"}


def to_usd(price: Column | str, rate: float | Column) -> Column:
    """Price in US dollars at a fixed rate, unrounded."""
    r = rate if isinstance(rate, Column) else F.lit(float(rate))
    return _col(price) * r


def price_per_sqm(price: Column | str, area: Column | str) -> Column:
    """USD price over area, rounded half-up to 2 decimals; NULL for a zero or NULL area."""
    return F.round(F.try_divide(_col(price), _col(area)), 2)


def classify_status(status: Column | str) -> Column:
    """Building type from a free-text status, case-sensitive substring, first match wins."""
    s = _col(status)
    return (
        F.when(s.contains("Newly Constructed"), "New construction")
        .when(s.contains("Old"), "Old construction")
        .when(s.contains("Under Construction"), "Under construction")
        .otherwise("Unknown")
    )


def classify_flag(flag: Column | str) -> Column:
    """Building type from a 0/1 new-building flag; anything but the number 1 is old."""
    return F.when(parse_number(flag) == 1, "New construction").otherwise("Old construction")


def country_of(city: Column | str) -> Column:
    """Country of a city, exact case-sensitive match; NULL for unknown cities."""
    c = _col(city)
    expr = None
    for name, country in CITY_COUNTRIES.items():
        expr = F.when(c == name, country) if expr is None else expr.when(c == name, country)
    return expr


def size_category(area: Column | str) -> Column:
    """Small below 50 m2, Medium below 100, Large below 150, else Very Large."""
    a = _col(area)
    return (
        F.when(a < 50, "Small")
        .when(a < 100, "Medium")
        .when(a < 150, "Large")
        .otherwise("Very Large")
    )


def floor_position(floor: Column | str) -> Column:
    """Ground floor for 1, Middle for 2-10, High above 10; 0, negative and NULL are Unknown."""
    f = _col(floor)
    return (
        F.when(f == 1, "Ground floor")
        .when((f >= 2) & (f <= 10), "Middle floor")
        .when(f > 10, "High floor")
        .otherwise("Unknown")
    )


def month_start(date: Column | str) -> Column:
    """First day of the date's month, as a DATE."""
    return F.trunc(_col(date), "month")


def safe_ratio(numerator: Column | str, denominator: Column | str) -> Column:
    """numerator / denominator, NULL when the denominator is NULL or 0."""
    return F.try_divide(_col(numerator), _col(denominator))
