"""What differs between two states of a monthly mart."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType

#: Means that differ by less than this share are equal.
TOLERANCE = 1e-9
#: Follows from other columns, so it isn't compared.
DERIVED = "price_change_pct"


def month_changes(before: DataFrame, after: DataFrame, keys: tuple[str, ...]) -> DataFrame:
    """One row per month (``date``) of either state with the number of rows added, removed and changed.

    Rows correspond when their ``keys`` and month are equal, NULL to NULL, and have
    changed when another column differs. ``rewritten`` says whether a month differs at all. One
    shuffle brings both states together; there is no join.
    """
    values = [f for f in after.schema if f.name not in (*keys, "date", DERIVED)]
    row = F.struct(*[f.name for f in values])
    sides = [
        df.select(*keys, "date", (row if old else F.lit(None)).alias("before"), (F.lit(None) if old else row).alias("after"))
        for df, old in ((before, True), (after, False))
    ]
    pairs = sides[0].unionByName(sides[1]).groupBy(*keys, "date").agg(F.max("before").alias("before"), F.max("after").alias("after"))

    def same(name: str, double: bool) -> Column:
        a, b = F.col(f"before.{name}"), F.col(f"after.{name}")
        close = F.abs(a - b) <= TOLERANCE * F.greatest(F.abs(a), F.abs(b)) if double else F.lit(False)
        return a.eqNullSafe(b) | F.coalesce(close, F.lit(False))

    equal = reduce(Column.__and__, [same(f.name, isinstance(f.dataType, DoubleType)) for f in values])
    was, there = F.col("before").isNotNull(), F.col("after").isNotNull()
    counts = pairs.groupBy("date").agg(
        F.count("before").alias("rows_before"), F.count("after").alias("rows_after"), F.count_if(~was).alias("added"),
        F.count_if(~there).alias("removed"), F.count_if(was & there & ~equal).alias("changed"),
    )
    return counts.withColumn("rewritten", F.col("added") + F.col("removed") + F.col("changed") > 0)
