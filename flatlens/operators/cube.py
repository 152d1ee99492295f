"""Cubes of exact partial sums that the marts and the reports roll up from.

Building the four marts straight from staged listings scans and shuffles the
whole history four times. Instead, the history is aggregated once to one row
per (city, neighborhood, building type, month, rooms, floor position) --
country follows from city and is added back by the roll-ups -- holding, for
each measure, the three limb sums and the count that
:mod:`flatlens.functions.stats` uses. Limb sums add up exactly, so a mart
rolled up from the cube is identical, bit for bit, to the mart computed from
the rows -- at the cost of one scan and one shuffle of partial aggregates.
The cube is far smaller than the history (months x neighborhoods x labels,
not listings), so the four roll-ups are cheap. The three reports work the
same way from a cube per (city, neighborhood, rooms).
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from flatlens.functions import month_start, safe_ratio
from flatlens.functions.stats import merged_mean, partial_sums
from flatlens.operators.marts import (
    MONTHLY_PRICE_KEYS,
    NEW,
    OLD,
    PRICE_ANALYSIS_COLUMNS,
    TIME_SERIES_KEYS,
    group_by,
    previous_month_price,
)

MEASURES = ("price", "price_per_sqm", "area", "rooms", "floor")
# Country is left out: it is a fixed function of city, added back by the roll-ups.
CUBE_KEYS = ("city", "neighborhood", "building_type", "date", "rooms", "floor_position")


def monthly_cube(staged: DataFrame) -> DataFrame:
    """Staged listings summed per month and every key any mart groups or filters on."""
    aggs = [F.count(F.lit(1)).alias("listing_count")]
    for m in MEASURES:
        aggs += partial_sums(m, m)
    return staged.withColumn("date", month_start("date")).groupBy(*CUBE_KEYS).agg(*aggs)


def cube_mean(measure: str, cond: Column | None = None) -> Column:
    """Aggregate over cube rows: the exact mean of ``measure`` (on rows where ``cond`` holds)."""
    return merged_mean(measure, cond)


def _count() -> Column:
    return F.sum("listing_count").alias("listing_count")


def price_analysis_from_cube(cube: DataFrame) -> DataFrame:
    monthly = group_by(
        cube,
        MONTHLY_PRICE_KEYS,
        _count(),
        cube_mean("price").alias("avg_price"),
        cube_mean("price_per_sqm").alias("avg_price_per_sqm"),
        cube_mean("area").alias("avg_area"),
        cube_mean("rooms").alias("avg_rooms"),
        cube_mean("floor").alias("avg_floor"),
    )
    return previous_month_price(monthly).select(*PRICE_ANALYSIS_COLUMNS)


def time_series_from_cube(cube: DataFrame) -> DataFrame:
    rooms, pos = F.col("rooms"), F.col("floor_position")
    return group_by(
        cube,
        TIME_SERIES_KEYS,
        cube_mean("price").alias("avg_price"),
        cube_mean("price_per_sqm").alias("avg_price_per_sqm"),
        _count(),
        cube_mean("price", rooms == 1).alias("avg_price_1_room"),
        cube_mean("price", rooms == 2).alias("avg_price_2_rooms"),
        cube_mean("price", rooms == 3).alias("avg_price_3_rooms"),
        cube_mean("price", rooms > 3).alias("avg_price_4plus_rooms"),
        cube_mean("price_per_sqm", pos == "Ground floor").alias("avg_price_ground_floor"),
        cube_mean("price_per_sqm", pos == "Middle floor").alias("avg_price_middle_floor"),
        cube_mean("price_per_sqm", pos == "High floor").alias("avg_price_high_floor"),
    )


def room_price_comparison_from_cube(cube: DataFrame, low: int = 1, high: int = 5) -> DataFrame:
    return (
        cube.where(F.col("rooms").between(low, high))
        .groupBy("city", "rooms", "date")
        .agg(
            _count(),
            cube_mean("price").alias("avg_price"),
            cube_mean("price_per_sqm").alias("avg_price_per_sqm"),
            cube_mean("area").alias("avg_area"),
        )
    )


def building_type_analysis_from_cube(cube: DataFrame) -> DataFrame:
    bt = F.col("building_type")
    return (
        group_by(
            cube,
            TIME_SERIES_KEYS,
            _count(),
            cube_mean("price").alias("avg_price"),
            cube_mean("price_per_sqm").alias("avg_price_per_sqm"),
            cube_mean("area").alias("avg_area"),
            cube_mean("rooms").alias("avg_rooms"),
            cube_mean("floor").alias("avg_floor"),
            cube_mean("price_per_sqm", bt == NEW).alias("_new"),
            cube_mean("price_per_sqm", bt == OLD).alias("_old"),
        )
        .withColumn("new_vs_old_premium", safe_ratio("_new", "_old"))
        .drop("_new", "_old")
    )


MARTS_FROM_CUBE = {
    "price_analysis": price_analysis_from_cube,
    "time_series": time_series_from_cube,
    "room_price_comparison": room_price_comparison_from_cube,
    "building_type_analysis": building_type_analysis_from_cube,
}


# --- the three reports ------------------------------------------------------------

REPORT_MEASURES = ("price", "price_per_sqm", "area", "rooms")
REPORT_KEYS = ("city", "neighborhood", "rooms")


def report_cube(listings: DataFrame) -> DataFrame:
    """Unfiltered listings summed per (city, neighborhood, rooms): the grain all
    three reports roll up from, with exact partial sums and price extremes."""
    aggs = [
        F.count(F.lit(1)).alias("listing_count"),
        F.min("price").alias("min_price"),
        F.max("price").alias("max_price"),
    ]
    for m in REPORT_MEASURES:
        aggs += partial_sums(m, m)
    return listings.groupBy(*REPORT_KEYS).agg(*aggs)


def city_stats_from_cube(cube: DataFrame) -> DataFrame:
    return cube.groupBy("city").agg(
        _count(),
        cube_mean("price").alias("avg_price"),
        F.min("min_price").alias("min_price"),
        F.max("max_price").alias("max_price"),
        cube_mean("price_per_sqm").alias("avg_price_per_sqm"),
        cube_mean("area").alias("avg_area"),
        cube_mean("rooms").alias("avg_rooms"),
    )


def room_stats_from_cube(cube: DataFrame, low: int = 1, high: int = 5) -> DataFrame:
    return (
        cube.where(F.col("rooms").between(low, high))
        .groupBy("city", "rooms")
        .agg(
            _count(),
            cube_mean("price").alias("avg_price"),
            cube_mean("price_per_sqm").alias("avg_price_per_sqm"),
            cube_mean("area").alias("avg_area"),
        )
    )


def neighborhood_stats_from_cube(cube: DataFrame, min_listings: int = 5) -> DataFrame:
    return (
        cube.where(F.col("neighborhood").isNotNull())
        .groupBy("city", "neighborhood")
        .agg(cube_mean("price_per_sqm").alias("avg_price_per_sqm"), _count())
        .where(F.col("listing_count") >= min_listings)
    )
