"""Neighborhood names that are one place written several ways."""

from __future__ import annotations

import sys
import unicodedata

import pandas as pd
from pyspark import cloudpickle
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StringType

from flatlens.functions.stats import merged_mean, partial_sums
from flatlens.operators.staging import filter_located
from flatlens.storage import checkpoint_root

#: Up to so many distinct names are sent to every task; more are joined by a shuffle.
MOST_BROADCAST_NAMES = 100_000


# Ship this module's code with the UDF, so executors need not have flatlens installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])


def canonical_name_text(name: str) -> str:
    """NFC-compose, trim, collapse inner white space to one space, lower-case."""
    return " ".join(unicodedata.normalize("NFC", name).split()).lower()


@F.pandas_udf(StringType())
def canonical_name(names: pd.Series) -> pd.Series:
    """Vectorised :func:`canonical_name_text` (Spark has no Unicode normalisation)."""
    return names.map(lambda n: None if n is None else canonical_name_text(n))


def with_canonical_names(listings: DataFrame) -> DataFrame:
    """Adds ``canonical_name``, equal for all spellings of a neighborhood; NULL without one.

    The distinct names are normalised once each and joined back. Their number is
    counted first, so only a small table of names is ever broadcast.
    """
    checkpoint_root(listings.sparkSession)
    names = listings.select("neighborhood").where("neighborhood IS NOT NULL").distinct()
    names = names.withColumn("canonical_name", canonical_name("neighborhood")).checkpoint()
    if names.count() <= MOST_BROADCAST_NAMES:
        names = F.broadcast(names)
    return listings.join(names, "neighborhood", "left")


def neighborhood_name_variants(listings: DataFrame) -> DataFrame:
    """Stored neighborhood texts of a city that share a canonical form with another text.

    Rows are first reduced to one per (city, stored text) with its count, so
    the Python normalisation runs once per distinct name, never per listing.
    """
    names = (
        listings.where(F.col("neighborhood").isNotNull())
        .groupBy("city", "neighborhood")
        .agg(F.count(F.lit(1)).alias("listing_count"))
        .withColumn("canonical_name", canonical_name("neighborhood"))
    )
    spelled = Window.partitionBy("city", "canonical_name")
    return (
        names.withColumn("_spellings", F.count(F.lit(1)).over(spelled))
        .where(F.col("_spellings") >= 2)
        .select("city", "canonical_name", "neighborhood", "listing_count")
    )


def canonical_neighborhood_prices(staged: DataFrame) -> DataFrame:
    """Valid-listing prices per city and canonical neighborhood name.

    Spelling variants of one neighborhood (case, padding, Unicode form) are
    counted together. Listings are first reduced to exact partial sums per
    (city, stored name), the names are canonicalised once each, and the
    partial sums are merged per canonical name -- no join and no second pass
    over the listings, and the means equal those computed row by row.
    """
    per_name = (
        filter_located(staged)
        .groupBy("city", "neighborhood")
        .agg(
            F.count(F.lit(1)).alias("_rows"),
            *partial_sums("price", "price"),
            *partial_sums("price_per_sqm", "price_per_sqm"),
        )
        .withColumn("canonical_name", canonical_name("neighborhood"))
    )
    return per_name.groupBy("city", "canonical_name").agg(
        F.count(F.lit(1)).alias("spellings"),
        F.sum("_rows").alias("listing_count"),
        merged_mean("price").alias("avg_price"),
        merged_mean("price_per_sqm").alias("avg_price_per_sqm"),
    )
