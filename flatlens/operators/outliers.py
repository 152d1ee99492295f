"""Listings priced far outside their neighborhood's usual range.

Feeds carry absurd prices (typos, prices entered in the wrong unit). A
listing is an outlier when its price per m2 lies more than ``k`` interquartile
ranges below the neighborhood's first quartile or above its third (Tukey's
fences). Quartiles come from mergeable sketches, one small row per
neighborhood, joined back to the listings; Spark broadcasts that side when
its measured size is small and falls back to a sort-merge join (with
skew-join splitting of hot neighborhoods) otherwise.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from flatlens.operators.staging import filter_located

QUARTILE_ACCURACY = 10000


def neighborhood_quartiles(staged: DataFrame, accuracy: int = QUARTILE_ACCURACY) -> DataFrame:
    """Per city and neighborhood: row count and the quartiles of price per m2."""
    q = F.percentile_approx("price_per_sqm", F.array(F.lit(0.25), F.lit(0.75)), accuracy)
    return (
        filter_located(staged)
        .groupBy("city", "neighborhood")
        .agg(F.count(F.lit(1)).alias("neighborhood_rows"), q.alias("_q"))
        .select(
            "city",
            "neighborhood",
            "neighborhood_rows",
            F.col("_q")[0].alias("q1_price_per_sqm"),
            F.col("_q")[1].alias("q3_price_per_sqm"),
        )
    )


def listing_price_outliers(
    staged: DataFrame, k: float = 3.0, min_rows: int = 8, accuracy: int = QUARTILE_ACCURACY
) -> DataFrame:
    """Located listings whose price per m2 falls outside their neighborhood's fences.

    Neighborhoods with fewer than ``min_rows`` valid listings have no stable
    range and are skipped. Adds the quartiles, the fences and ``direction``
    (``low`` or ``high``).
    """
    fences = (
        neighborhood_quartiles(staged, accuracy)
        .where(F.col("neighborhood_rows") >= min_rows)
        .withColumn("_iqr", F.col("q3_price_per_sqm") - F.col("q1_price_per_sqm"))
        .withColumn("lower_fence", F.col("q1_price_per_sqm") - F.lit(k) * F.col("_iqr"))
        .withColumn("upper_fence", F.col("q3_price_per_sqm") + F.lit(k) * F.col("_iqr"))
        .drop("_iqr")
    )
    ppsqm = F.col("price_per_sqm")
    return (
        filter_located(staged)
        .join(fences, ["city", "neighborhood"])
        .withColumn(
            "direction",
            F.when(ppsqm < F.col("lower_fence"), "low").when(ppsqm > F.col("upper_fence"), "high"),
        )
        .where(F.col("direction").isNotNull())
    )
