"""Price models: a per-city straight line, and a listing price predictor.

Both are fitted with ordinary aggregations, so fitting is one distributed
pass with map-side combining, and prediction is a join against small
per-segment tables.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def price_model_by_city(staged: DataFrame) -> DataFrame:
    """Per city, ordinary least squares of price on area with an intercept.

    slope = cov(area, price) / var(area); intercept = mean(price) - slope x
    mean(area); r2 = cov^2 / (var(area) x var(price)). All three are NULL for a
    city with fewer than two rows or a single distinct area; r2 also when all
    prices are equal.
    """
    fitted = staged.groupBy("city").agg(
        F.count(F.lit(1)).alias("rows"),
        F.covar_pop("area", "price").alias("_cov"),
        F.var_pop("area").alias("_var"),
        F.var_pop("price").alias("_var_price"),
        F.avg("price").alias("_mean_price"),
        F.avg("area").alias("_mean_area"),
    )
    ok = (F.col("rows") >= 2) & (F.col("_var") > 0)
    slope = F.try_divide(F.col("_cov"), F.col("_var"))
    r2 = F.try_divide(F.col("_cov") * F.col("_cov"), F.col("_var") * F.col("_var_price"))
    return fitted.select(
        "city",
        "rows",
        F.when(ok, slope).alias("slope"),
        F.when(ok, F.col("_mean_price") - slope * F.col("_mean_area")).alias("intercept"),
        F.when(ok, r2).alias("r2"),
    )


SEGMENT_KEYS = ("city", "neighborhood", "size_category", "building_type")
# Segments the predictor backs off through, most specific first; the last holds all listings.
PREDICTION_LEVELS = (
    ("city", "neighborhood", "size_category", "building_type"),
    ("city", "neighborhood", "size_category"),
    ("city", "neighborhood"),
    ("city", "size_category"),
    ("city",),
    (),
)


def _level_id(level: tuple[str, ...]) -> int:
    """What ``grouping_id`` gives for a level: one bit for each key it leaves out."""
    return int("".join("01"[k not in level] for k in SEGMENT_KEYS), 2)


def fit_price_per_sqm(train: DataFrame, accuracy: int = 5000, min_rows: int = 5) -> DataFrame:
    """Median price per m2 for every segment of every level in :data:`PREDICTION_LEVELS`.

    Medians shrug off the absurd prices feeds contain. Segments within a city
    with fewer than ``min_rows`` rows are left out, so prediction backs off to a
    broader segment; cities always answer. One row per (level, segment); all
    levels come from one grouping-sets aggregation, a single pass over the
    training rows.
    """
    fitted = train.groupingSets([list(level) for level in PREDICTION_LEVELS], *SEGMENT_KEYS).agg(
        F.grouping_id(*SEGMENT_KEYS).alias("level_id"),
        F.count(F.lit(1)).alias("segment_rows"),
        F.percentile_approx("price_per_sqm", 0.5, accuracy).alias("ref_price_per_sqm"),
    )
    broad = F.col("level_id").isin(_level_id(("city",)), _level_id(()))
    return fitted.where("ref_price_per_sqm IS NOT NULL").where(broad | (F.col("segment_rows") >= min_rows))


def predict_prices(model: DataFrame, listings: DataFrame) -> DataFrame:
    """Predicted USD price = area x the median price per m2 of the most specific segment.

    The level that answers is settled once per distinct segment of the listings,
    in one join with the model; the listings themselves are joined once.
    ``predicted_level`` names the level used, ``all`` for that of all listings.
    """
    level_struct = lambda order, level: F.struct(
        F.lit(order).alias("_order"),
        F.lit(_level_id(level)).alias("_level_id"),
        F.lit("+".join(level) or "all").alias("predicted_level"),
        *[(F.col(f"_{k}") if k in level else F.lit(None).cast("string")).alias(f"_asked_{k}") for k in SEGMENT_KEYS],
    )
    segments = listings.select(*[F.col(k).alias(f"_{k}") for k in SEGMENT_KEYS]).distinct()
    levels = F.array(*[level_struct(n, level) for n, level in enumerate(PREDICTION_LEVELS)])
    asked = segments.select("*", F.inline(levels))
    known = model.select("level_id", "ref_price_per_sqm", *[F.col(k).alias(f"_known_{k}") for k in SEGMENT_KEYS])
    same = [F.col(f"_asked_{k}").eqNullSafe(F.col(f"_known_{k}")) for k in SEGMENT_KEYS]
    answers = asked.join(known, [F.col("_level_id") == F.col("level_id"), *same])
    best = F.min_by(F.struct("ref_price_per_sqm", "predicted_level"), "_order").alias("_best")
    answers = answers.groupBy(*[f"_{k}" for k in SEGMENT_KEYS]).agg(best)
    priced = listings.join(answers, [F.col(k).eqNullSafe(F.col(f"_{k}")) for k in SEGMENT_KEYS], "left")
    return priced.select(
        *listings.columns,
        (F.col("area") * F.col("_best.ref_price_per_sqm")).alias("predicted_price"),
        F.col("_best.predicted_level").alias("predicted_level"),
    )


def prediction_accuracy(predicted: DataFrame, accuracy: int = 10000) -> DataFrame:
    """Per city and segment level: held-out listings, median and mean absolute
    percentage error of :func:`predict_prices` output (``abs_pct_error`` column)."""
    return predicted.groupBy("city", "predicted_level").agg(
        F.count(F.lit(1)).alias("listings"),
        F.percentile_approx("abs_pct_error", 0.5, accuracy).alias("median_abs_pct_error"),
        F.avg("abs_pct_error").alias("mean_abs_pct_error"),
    )
