"""Price trends that compare like with like."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from flatlens.functions import month_start
from flatlens.operators.names import with_canonical_names


def exact_medians(df: DataFrame, keys: list[str], value: str) -> DataFrame:
    """Per group of ``keys``: ``n``, the number of values, and ``median``, the mean of the middle two for even counts.

    NULL keys form groups of their own; NULL values are left out. Equal values are counted before the
    shuffle, and a running count over the sorted values finds the middle, so a large
    group costs a sort that can spill, never a list in memory.
    """
    counts = df.where(F.col(value).isNotNull()).groupBy(*keys, value).agg(F.count("*").alias("n"))
    group = Window.partitionBy(*keys)
    last = F.sum("n").over(group.orderBy(value).rowsBetween(Window.unboundedPreceding, Window.currentRow))
    ranked = counts.withColumns({"last": last, "total": F.sum("n").over(group)})
    holds = lambda rank: (F.col("last") - F.col("n") < rank) & (rank <= F.col("last"))
    lower, upper = F.expr("(total + 1) div 2"), F.expr("total div 2 + 1")
    medians = ranked.where(holds(lower) | holds(upper)).groupBy(*keys)
    return medians.agg(F.max("total").alias("n"), ((F.min(value) + F.max(value)) / 2).alias("median"))


CELL = ["city", "canonical_name", "size_category", "building_type"]


def mix_adjusted_price_index(staged: DataFrame) -> DataFrame:
    """Monthly price index per city, 100 in its first month, from cells that both months have.

    A cell is a neighborhood (all spellings together), size category and building type.
    ``change`` is the mean change of the cells' median price per square metre since the
    city's previous month, as a geometric mean weighted by the listings of both months;
    cells in only one of the months don't count, so a shift toward dearer neighborhoods
    or smaller flats alone leaves the index as it is. ``matched_share`` is the share of the
    month's listings in matched cells.
    """
    priced = with_canonical_names(staged.where("price_per_sqm > 0")).withColumn("date", month_start("date"))
    cells = exact_medians(priced, [*CELL, "date"], "price_per_sqm")
    series = Window.partitionBy(*CELL).orderBy("date")
    earlier = F.lag(F.struct("date", "median", "n")).over(series)
    months = Window.partitionBy("city").orderBy("date")
    previous = cells.select("city", "date").distinct().withColumn("previous", F.lag("date").over(months))
    cells = cells.withColumn("earlier", earlier).join(previous, ["city", "date"])
    matched = F.col("earlier.date") == F.col("previous")
    weight = F.when(matched, F.col("n") + F.col("earlier.n"))
    change = F.exp(F.sum(weight * F.ln(F.col("median") / F.col("earlier.median"))) / F.sum(weight))
    share = F.coalesce(F.sum(F.when(matched, F.col("n"))), F.lit(0)) / F.sum("n")
    index = cells.groupBy("city", "date", "previous").agg(change.alias("change"), share.alias("matched_share"))
    upto = months.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    return index.select(
        "city", "date", "change", (100 * F.product(F.coalesce("change", F.lit(1.0))).over(upto)).alias("price_index"),
        F.when(F.col("previous").isNotNull(), F.col("matched_share")).alias("matched_share"),
    )
