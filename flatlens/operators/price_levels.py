"""Price levels of neighborhoods over time, steadied against thin months and cut at real shifts."""

from __future__ import annotations

import sys

import numpy as np
import pandas as pd
from pyspark import cloudpickle
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, IntegerType

from flatlens.functions import month_start
from flatlens.operators.names import with_canonical_names
from flatlens.operators.price_index import exact_medians
from flatlens.operators.staging import filter_located

# Ship this module's code with the UDF, so executors need not have flatlens installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

#: What a new segment has to save, in variances of the noise times the log of the series' length.
PENALTY = 6.0
#: Median absolute difference of two independent values from one normal distribution, in standard deviations.
MEDIAN_STEP = 0.954
#: Totals this close are equal; then fewer segments win.
TIE = 1e-12


def _monthly(staged: DataFrame) -> DataFrame:
    located = with_canonical_names(filter_located(staged).where("price_per_sqm > 0"))
    return located.select("city", F.col("canonical_name").alias("neighborhood"), month_start("date").alias("date"), "price_per_sqm")


def steady_neighborhood_prices(staged: DataFrame) -> DataFrame:
    """Monthly price per square metre of each neighborhood, drawn toward its city where few listings cover it.

    Prices are averaged as logarithms. A neighborhood's own mean gets the weight between /
    (between + within / n): how much true levels differ from one another, as against how
    far the mean of n listings strays. Both variances are estimated from the city's
    listings of the month (the method-of-moments estimate of a random-effects model).
    """
    places = _monthly(staged).groupBy("city", "neighborhood", "date").agg(
        F.count("*").alias("n"), F.avg(F.ln("price_per_sqm")).alias("m"), F.var_pop(F.ln("price_per_sqm")).alias("spread")
    )
    city = Window.partitionBy("city", "date")
    total = lambda value: F.sum(value).over(city)
    n, m = F.col("n"), F.col("m")
    places = places.withColumns({"rows": total(n), "places": F.count("*").over(city), "mean": total(n * m) / total(n)})
    places = places.withColumn("within", F.try_divide(total(n * F.col("spread")), F.col("rows") - F.col("places")))
    between = total(n * (m - F.col("mean")) ** 2) - (F.col("places") - 1) * F.col("within")
    between = F.greatest(F.try_divide(between, F.col("rows") - total(n * n) / F.col("rows")), F.lit(0.0))
    places = places.withColumn("between", between)
    weight = F.try_divide("between", F.col("between") + F.col("within") / n)
    known = (F.col("places") > 1) & (F.col("rows") > F.col("places"))
    weight = F.when(known, F.coalesce(weight, F.lit(1.0))).otherwise(1.0)
    return places.select(
        "city", "neighborhood", "date", n.alias("listing_count"), F.exp(m).alias("plain_price"), F.exp("mean").alias("city_price"),
        F.exp(F.col("mean") + weight * (m - F.col("mean"))).alias("steady_price"),
    )


def segments(values: np.ndarray) -> list[int]:
    """Where the segments of a series start: those with the smallest squared distances plus penalty per segment."""
    size = len(values)
    steps = np.abs(np.diff(values))
    noise = (np.median(steps) / MEDIAN_STEP) ** 2 if size > 1 else 0.0
    centered = values - values.mean()
    sums, squares = (np.concatenate([[0.0], np.cumsum(v)]) for v in (centered, centered**2))
    start, end = np.arange(size)[:, None], np.arange(1, size + 1)[None, :]
    length = np.maximum(end - start, 1)
    cost = squares[None, 1:] - squares[:-1, None] - (sums[None, 1:] - sums[:-1, None]) ** 2 / length
    cost = np.where(end > start, np.maximum(cost, 0) + PENALTY * noise * np.log(size), np.inf)
    best, came = [cost[0]], [np.zeros(size, int)]
    while len(best) < size:
        through = np.concatenate([[np.inf], best[-1][:-1]])[:, None] + cost
        came.append(through.argmin(0))
        best.append(through.min(0))
    totals = np.array([b[-1] for b in best])
    count, at, starts = int(np.argmax(totals <= totals.min() + TIE)), size - 1, []
    for k in range(count, -1, -1):
        starts.append(int(came[k][at]))
        at = starts[-1] - 1
    return starts[::-1]


@F.pandas_udf(ArrayType(IntegerType()))
def _segment_starts(series: pd.Series) -> pd.Series:
    return series.map(lambda values: segments(np.asarray(values, float)))


def price_breaks(staged: DataFrame) -> DataFrame:
    """The stretches of months in which a neighborhood's price level stayed the same.

    A series has the logarithm of each month's median price per square metre; months
    without listings are skipped. It is cut where that saves more than the usual noise between
    neighboring months explains. One row per segment with its mean level and
    the change from the one before. Only a series' months, never its listings, come
    together in one place.
    """
    months = exact_medians(_monthly(staged), ["city", "neighborhood", "date"], "price_per_sqm")
    points = F.array_sort(F.collect_list(F.struct("date", F.ln("median").alias("level"))))
    series = months.groupBy("city", "neighborhood").agg(points.alias("points"))
    series = series.withColumn("starts", _segment_starts(F.col("points.level")))
    found = series.select("city", "neighborhood", "points", "starts", F.posexplode("starts").alias("k", "start"))
    end = F.coalesce(F.get("starts", F.col("k") + 1), F.size("points"))
    part = F.slice("points", F.col("start") + 1, end - F.col("start"))
    found = found.select("city", "neighborhood", part.alias("part"))
    mean = F.aggregate(F.col("part.level"), F.lit(0.0), lambda a, b: a + b) / F.size("part")
    found = found.select(
        "city", "neighborhood", F.col("part.date")[0].alias("start_date"), F.element_at("part.date", -1).alias("end_date"),
        F.size("part").cast("bigint").alias("months"), F.exp(mean).alias("price_level"),
    )
    before = F.lag("price_level").over(Window.partitionBy("city", "neighborhood").orderBy("start_date"))
    return found.withColumn("change_pct", (F.col("price_level") / before - 1) * 100)
