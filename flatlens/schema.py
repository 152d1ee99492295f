"""The canonical listing: twelve columns in a fixed order, plus staging's three."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import (
    DateType,
    DoubleType,
    LongType,
    StringType,
    StructField,
    StructType,
)

LISTING_SCHEMA = StructType(
    [
        StructField("id", StringType()),
        StructField("original_price", DoubleType()),
        StructField("original_currency", StringType()),
        StructField("price", DoubleType()),
        StructField("area", DoubleType()),
        StructField("rooms", LongType()),
        StructField("city", StringType(), nullable=False),
        StructField("neighborhood", StringType()),
        StructField("price_per_sqm", DoubleType()),
        StructField("floor", LongType()),
        StructField("building_type", StringType()),
        StructField("date", DateType()),
    ]
)

LISTING_COLUMNS = [f.name for f in LISTING_SCHEMA.fields]

STAGED_EXTRA_COLUMNS = ["country", "size_category", "floor_position"]
STAGED_COLUMNS = LISTING_COLUMNS + STAGED_EXTRA_COLUMNS

# The history schema as stored: every column nullable, so a NULL city in a
# damaged file is read (and then rejected by ``conform_listings``) rather
# than silently trusted.
HISTORY_READ_SCHEMA = StructType(
    [StructField(f.name, f.dataType, True) for f in LISTING_SCHEMA.fields]
)


def canonical(df: DataFrame) -> DataFrame:
    """Select the twelve listing columns in canonical order with canonical types."""
    return df.select(
        *[F.col(f.name).cast(f.dataType).alias(f.name) for f in LISTING_SCHEMA.fields]
    )


def conform_listings(df: DataFrame) -> DataFrame:
    """Enforce the listing schema before a load.

    Columns are cast to their declared types and put in canonical order. City
    is required: a row with a NULL city raises an error when the plan runs, so
    a load that contains one fails as a whole and writes nothing.
    """
    checked_city = F.coalesce(
        F.col("city").cast("string"),
        F.raise_error(F.lit("listing load rejected: a row has no city")).cast("string"),
    )
    cols = []
    for f in LISTING_SCHEMA.fields:
        c = checked_city if f.name == "city" else F.col(f.name).cast(f.dataType)
        cols.append(c.alias(f.name))
    return df.select(*cols)
