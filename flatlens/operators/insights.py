"""Dashboard analytics over staged listings.

These answer the questions the dashboard asks -- prices by attribute, room
and floor spread, per-room prices, affordability across cities and the
best-value neighborhoods. Formulas are stated in each docstring.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from flatlens.functions import mean, month_start, safe_ratio
from flatlens.functions.stats import merged_mean, partial_sums
from flatlens.operators.marts import group_by
from flatlens.operators.reports import rank_neighborhoods
from flatlens.operators.staging import filter_located, filter_rooms


def _count():
    return F.count(F.lit(1)).alias("listing_count")


def price_by_attribute(staged: DataFrame, attribute: str | None = None) -> DataFrame:
    """Count and mean price and price per m2 per city, optionally split by one attribute."""
    keys = ["city"] if attribute is None else ["city", attribute]
    return staged.groupBy(*keys).agg(
        _count(),
        mean("price").alias("avg_price"),
        mean("price_per_sqm").alias("avg_price_per_sqm"),
    )


def price_by_city(staged: DataFrame) -> DataFrame:
    """Count and mean prices of valid listings per city."""
    return price_by_attribute(staged)


def price_by_size_category(staged: DataFrame) -> DataFrame:
    """Count and mean prices per city and size category."""
    return price_by_attribute(staged, "size_category")


def price_by_building_type(staged: DataFrame) -> DataFrame:
    """Count and mean prices per city and building type, labels as stored."""
    return price_by_attribute(staged, "building_type")


def room_floor_distribution(staged: DataFrame) -> DataFrame:
    """Count and mean area per city, room count and floor; NULLs form their own groups."""
    return staged.groupBy("city", "rooms", "floor").agg(_count(), mean("area").alias("avg_area"))


def room_price_detail(staged: DataFrame, low: int = 1, high: int = 5) -> DataFrame:
    """Monthly room-count prices split by country, building type and original currency."""
    return group_by(
        filter_rooms(staged, low, high).withColumn("date", month_start("date")),
        ("city", "country", "building_type", "original_currency", "rooms", "date"),
        _count(),
        mean("price").alias("avg_price"),
        mean("price_per_sqm").alias("avg_price_per_sqm"),
        mean("area").alias("avg_area"),
        mean("original_price").alias("avg_original_price"),
    )


def price_per_room(staged: DataFrame, low: int = 1, high: int = 5) -> DataFrame:
    """Monthly mean price per room for each city and room count in [low, high].

    Rooms is fixed within a group, so mean price over rooms equals the mean of
    price / rooms.
    """
    return (
        filter_rooms(staged, low, high)
        .withColumn("date", month_start("date"))
        .groupBy("city", "rooms", "date")
        .agg(_count(), mean("price").alias("avg_price"))
        .withColumn("avg_price_per_room", F.col("avg_price") / F.col("rooms"))
    )


def affordability_index(staged: DataFrame, low: int = 1, high: int = 5) -> DataFrame:
    """How affordable each city is for a room count and month, relative to all cities.

    ``all_city_avg_price`` pools every row of the room count and month across
    cities (not a mean of city means); the index is that over the city's own
    mean price, so higher means more affordable and a city alone in its room
    count and month scores exactly 1. The pooled figure is built from each
    city's exact sum and count, summed over a window of one row per
    city -- no second pass over the listings.
    """
    per_city = (
        filter_rooms(staged, low, high)
        .withColumn("date", month_start("date"))
        .groupBy("city", "rooms", "date")
        .agg(*partial_sums("price", "price"))
    )
    pooled = Window.partitionBy("rooms", "date")
    return per_city.select(
        "city",
        "rooms",
        "date",
        merged_mean("price", total=lambda c: c).alias("avg_price"),
        merged_mean("price", total=lambda c: F.sum(c).over(pooled)).alias("all_city_avg_price"),
    ).withColumn("affordability_index", safe_ratio("all_city_avg_price", "avg_price"))


def neighborhood_grid(staged: DataFrame) -> DataFrame:
    """Every located neighborhood with its count, mean prices and price rank in its city."""
    stats = (
        filter_located(staged)
        .groupBy("city", "neighborhood")
        .agg(
            _count(),
            mean("price").alias("avg_price"),
            mean("price_per_sqm").alias("avg_price_per_sqm"),
        )
    )
    return rank_neighborhoods(stats, name="price_rank")


def best_value_neighborhoods(staged: DataFrame, k: int = 10, min_listings: int = 5) -> DataFrame:
    """The k cheapest neighborhoods per city by mean price per m2, with at least
    ``min_listings`` valid listings. Ties at the cut are all kept."""
    stats = (
        filter_located(staged)
        .groupBy("city", "neighborhood")
        .agg(mean("price_per_sqm").alias("avg_price_per_sqm"), _count())
        .where(F.col("listing_count") >= min_listings)
    )
    ranked = rank_neighborhoods(stats, name="value_rank", descending=False)
    return ranked.where(F.col("value_rank") <= k)
