"""Staging: the valid listings every mart reads, and the rows staging drops."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from flatlens.functions import country_of, floor_position, size_category
from flatlens.schema import LISTING_COLUMNS

# Why a history row fails staging, in the order the checks apply.
INVALID_REASONS = ("price_missing", "price_not_positive", "area_missing", "area_not_positive")


def is_valid(price: str = "price", area: str = "area") -> Column:
    """Positive price and positive area; a NULL in either fails."""
    return F.coalesce((F.col(price) > 0) & (F.col(area) > 0), F.lit(False))


def filter_valid(df: DataFrame) -> DataFrame:
    """Keep rows with a positive price and a positive area."""
    return df.where((F.col("price") > 0) & (F.col("area") > 0))


def filter_rooms(df: DataFrame, low: int = 1, high: int = 5) -> DataFrame:
    """Keep rows whose room count lies in [low, high]; NULL rooms are dropped."""
    return df.where(F.col("rooms").between(low, high))


def filter_located(df: DataFrame) -> DataFrame:
    """Drop rows without a neighborhood."""
    return df.where(F.col("neighborhood").isNotNull())


def stage_listings(listings: DataFrame) -> DataFrame:
    """Valid listings with country, size category and floor position added.

    The twelve listing columns pass unchanged. The filter sits directly on
    the scan, so Parquet row groups with no positive price are skipped.
    """
    return filter_valid(listings.select(*LISTING_COLUMNS)).withColumns(
        {
            "country": country_of("city"),
            "size_category": size_category("area"),
            "floor_position": floor_position("floor"),
        }
    )


def invalid_reason() -> Column:
    """The first failed check of a row, or NULL for a valid row."""
    price, area = F.col("price"), F.col("area")
    return (
        F.when(price.isNull(), "price_missing")
        .when(~(price > 0), "price_not_positive")
        .when(area.isNull(), "area_missing")
        .when(~(area > 0), "area_not_positive")
    )


def invalid_listings(listings: DataFrame) -> DataFrame:
    """History rows that staging drops, each with the first reason it fails.

    Together with :func:`stage_listings` it covers the history exactly.
    """
    return listings.select(*LISTING_COLUMNS, invalid_reason().alias("reason")).where(
        F.col("reason").isNotNull()
    )


def slice_listings(
    staged: DataFrame,
    cities: Sequence[str] | None = None,
    floors: Sequence[int] | None = None,
    rooms: Sequence[int] | None = None,
    building_types: Sequence[str] | None = None,
) -> DataFrame:
    """The dashboard's optional filters; a missing list does not filter.

    Matching is exact (case and white space count) and NULL never matches.
    """
    out = staged
    for column, values in (
        ("city", cities),
        ("floor", floors),
        ("rooms", rooms),
        ("building_type", building_types),
    ):
        if values is not None:
            out = out.where(F.col(column).isin(list(values)))
    return out
