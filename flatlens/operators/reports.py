"""The three market reports over processed listings, unfiltered by price.

Reports read listings as they were loaded: zero, negative and NULL prices
count. Each is one partial-then-final aggregation; ranking happens after
aggregation, on one row per neighborhood.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from flatlens.functions import mean
from flatlens.operators.staging import filter_located, filter_rooms


def city_stats(listings: DataFrame) -> DataFrame:
    """Per city: count; mean, lowest and highest price; mean price per m2, area and rooms."""
    return listings.groupBy("city").agg(
        F.count(F.lit(1)).alias("listing_count"),
        mean("price").alias("avg_price"),
        F.min("price").alias("min_price"),
        F.max("price").alias("max_price"),
        mean("price_per_sqm").alias("avg_price_per_sqm"),
        mean("area").alias("avg_area"),
        mean("rooms").alias("avg_rooms"),
    )


def room_stats(listings: DataFrame, low: int = 1, high: int = 5) -> DataFrame:
    """Per city and room count in [low, high]: count and mean price, price per m2 and area."""
    return (
        filter_rooms(listings, low, high)
        .groupBy("city", "rooms")
        .agg(
            F.count(F.lit(1)).alias("listing_count"),
            mean("price").alias("avg_price"),
            mean("price_per_sqm").alias("avg_price_per_sqm"),
            mean("area").alias("avg_area"),
        )
    )


def neighborhood_stats(listings: DataFrame, min_listings: int = 5) -> DataFrame:
    """Per city and neighborhood with at least ``min_listings`` rows: mean price per m2 and count.

    The threshold counts rows, so a neighborhood whose mean is NULL can stay.
    """
    return (
        filter_located(listings)
        .groupBy("city", "neighborhood")
        .agg(
            mean("price_per_sqm").alias("avg_price_per_sqm"),
            F.count(F.lit(1)).alias("listing_count"),
        )
        .where(F.col("listing_count") >= min_listings)
    )


def rank_neighborhoods(
    stats: DataFrame,
    name: str = "rank",
    by: str = "avg_price_per_sqm",
    descending: bool = True,
) -> DataFrame:
    """Rank rows within their city by ``by``; ties share a rank, NULL ranks last."""
    order = F.col(by).desc_nulls_last() if descending else F.col(by).asc_nulls_last()
    return stats.withColumn(name, F.rank().over(Window.partitionBy("city").orderBy(order)))


def top_neighborhoods(listings: DataFrame, k: int = 10, min_listings: int = 5) -> DataFrame:
    """The k most expensive neighborhoods per city by mean price per m2.

    Ties at the cut are all kept, so a city can return more than k rows. Rows
    come ordered by city, then rank; the rank itself is not output.
    """
    return top_of(neighborhood_stats(listings, min_listings), k)


def top_of(stats: DataFrame, k: int = 10) -> DataFrame:
    """The k highest mean prices per m2 per city from neighborhood statistics, ties kept,
    ordered by city then rank."""
    ranked = rank_neighborhoods(stats)
    return (
        ranked.where(F.col("rank") <= k)
        .orderBy(F.col("city").asc_nulls_first(), "rank")
        .drop("rank")
    )


def order_report(df: DataFrame, *keys: str) -> DataFrame:
    """Ascending global sort with NULLs first."""
    return df.orderBy(*[F.col(k).asc_nulls_first() for k in keys])
