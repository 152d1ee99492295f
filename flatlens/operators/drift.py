"""How far each batch of listings lies from the batch before it."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, GroupedData, Window
from pyspark.sql import functions as F

from flatlens.functions import safe_ratio

#: Columns that are compared, and what the result calls their shifts.
MEASURES = {"price_per_sqm": "price_shift", "area": "area_shift"}


def value_part(value: Column) -> Column:
    """Numbers stretches of values in ascending order; from 100 on, each is about 1 % wide."""
    return F.rint(F.signum(value) * F.log1p(F.abs(value)) * 100)


def _beside_next(groups: GroupedData, batches: DataFrame) -> DataFrame:
    """Each group's size twice: as ``new`` in its own batch and as ``old`` in the next one of its city."""
    sizes = groups.agg(F.count("*").alias("n")).join(batches.select("city", "date", "next_date"), ["city", "date"])
    size = lambda date, new, old: F.struct(F.col(date).alias("date"), new.alias("new"), old.alias("old"))
    both = F.array(size("date", F.col("n"), F.lit(0)), size("next_date", F.lit(0), F.col("n")))
    return sizes.select(*sizes.drop("date", "next_date", "n").columns, F.inline(both)).where("date IS NOT NULL")


def batch_drift(history: DataFrame) -> DataFrame:
    """One row per city and batch date: its size, the previous batch's, and how far prices and areas moved.

    A shift is the largest difference between the two batches' shares of values up to any
    value (the Kolmogorov-Smirnov distance): 0 for the same file loaded again, 1 where no
    values overlap. A stale file shows as 0, a garbled one as a jump. Missing values are
    left out; without any value on either side the shift is NULL, as for a city's first batch.

    Rows are reduced to counts per value before values are put in order. They are ordered
    within parts of a batch (see :func:`value_part`), so no task has to sort a whole batch.
    """
    batches = history.groupBy("city", "date").agg(F.count("*").alias("listing_count"))
    series = Window.partitionBy("city").orderBy("date")
    batches = batches.withColumns({
        "prev_date": F.lag("date").over(series),
        "prev_listing_count": F.lag("listing_count").over(series),
        "next_date": F.lead("date").over(series),
    })
    measured = [F.struct(F.lit(shift).alias("shift"), F.col(column).alias("value")) for column, shift in MEASURES.items()]
    values = history.select("city", "date", F.inline(F.array(*measured))).where("value IS NOT NULL")
    place = ["city", "date", "shift", "part"]
    parts = _beside_next(values.groupBy("city", "date", "shift", value_part(F.col("value")).alias("part")), batches)
    parts = parts.groupBy(*place).agg(F.sum("new").alias("new"), F.sum("old").alias("old"))
    batch = Window.partitionBy("city", "date", "shift")
    before = batch.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    parts = parts.select(
        *place,
        *[F.coalesce(F.sum(n).over(before), F.lit(0)).alias(f"{n}_before") for n in ("new", "old")],
        *[F.sum(n).over(batch).alias(f"{n}_in_all") for n in ("new", "old")],
    )
    values = _beside_next(values.groupBy("city", "date", "shift", "value"), batches).withColumn("part", value_part(F.col("value")))
    upto = Window.partitionBy(*place).orderBy("value").rangeBetween(Window.unboundedPreceding, Window.currentRow)
    values = values.select(*place, F.sum("new").over(upto).alias("new"), F.sum("old").over(upto).alias("old"))
    share = lambda n: safe_ratio(F.col(f"{n}_before") + F.col(n), F.col(f"{n}_in_all"))
    distance = values.join(parts, place).select("city", "date", "shift", F.abs(share("new") - share("old")).alias("distance"))
    largest = [F.max(F.when(F.col("shift") == s, F.col("distance"))).alias(s) for s in MEASURES.values()]
    shifts = distance.groupBy("city", "date").agg(*largest)
    return batches.drop("next_date").join(shifts, ["city", "date"], "left")
