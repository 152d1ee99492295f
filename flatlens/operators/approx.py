"""Approximate statistics that stay mergeable at any scale.

Exact medians and quantiles need every value of a group in one place; these
use Spark's mergeable sketches instead (``percentile_approx``, HyperLogLog++
for distinct counts), which combine map-side, so a city or neighborhood that
holds a third of all rows costs one small sketch per task, not one huge group.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from flatlens.operators.staging import filter_located

# Sketch size for quantiles: rank error about 1 / QUANTILE_ACCURACY of the group.
QUANTILE_ACCURACY = 20000
# Relative standard deviation of the distinct-count sketch.
DISTINCT_RSD = 0.01


def approx_median_price_by_city(staged: DataFrame, accuracy: int = QUANTILE_ACCURACY) -> DataFrame:
    """Per city: exact row count and an estimate of the median price.

    The median is the smallest price with at least half the city's rows at or
    below it; the estimate always lies between the city's lowest and highest price.
    """
    return staged.groupBy("city").agg(
        F.count(F.lit(1)).alias("listing_count"),
        F.percentile_approx("price", 0.5, accuracy).alias("median_price"),
    )


def approx_price_quartiles_by_neighborhood(
    staged: DataFrame, accuracy: int = QUANTILE_ACCURACY
) -> DataFrame:
    """Per city and neighborhood: exact count and estimated quartiles of price per m2.

    One sketch per group answers all three quantiles, so p25 <= p50 <= p75.
    """
    q = F.percentile_approx("price_per_sqm", F.array(F.lit(0.25), F.lit(0.5), F.lit(0.75)), accuracy)
    return (
        filter_located(staged)
        .groupBy("city", "neighborhood")
        .agg(F.count(F.lit(1)).alias("listing_count"), q.alias("_q"))
        .select(
            "city",
            "neighborhood",
            "listing_count",
            F.col("_q")[0].alias("p25"),
            F.col("_q")[1].alias("p50"),
            F.col("_q")[2].alias("p75"),
        )
    )


def approx_distinct_ids_by_batch(listings: DataFrame, rsd: float = DISTINCT_RSD) -> DataFrame:
    """Per batch date and city: exact row count and an estimate of distinct non-NULL ids."""
    return listings.groupBy("date", "city").agg(
        F.count(F.lit(1)).alias("listing_count"),
        F.approx_count_distinct("id", rsd).cast("double").alias("distinct_ids"),
    )
