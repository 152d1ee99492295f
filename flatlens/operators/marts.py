"""Monthly marts over staged listings.

Every mart groups staged rows by month (``date`` becomes the first day of the
month) and other keys in one partial-then-final aggregation; conditional
means (room bands, floor bands, new versus old) are computed in that same
pass rather than by self-joins or pivots. Window steps run after
aggregation, over one row per group and month.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from flatlens.functions import country_of, mean, mean_if, month_start, safe_ratio
from flatlens.operators.staging import filter_rooms

NEW = "New construction"
OLD = "Old construction"


def _monthly(staged: DataFrame) -> DataFrame:
    return staged.withColumn("date", month_start("date"))


def _count() -> Column:
    return F.count(F.lit(1)).alias("listing_count")


def group_by(df: DataFrame, keys: tuple[str, ...] | list[str], *aggs: Column) -> DataFrame:
    """``df.groupBy(*keys).agg(*aggs)``, except that ``country`` -- a fixed function
    of ``city`` -- is derived after aggregating instead of being hashed and
    shuffled as a key. Output columns are the keys in order, then the aggregates.
    """
    if "country" not in keys:
        return df.groupBy(*keys).agg(*aggs)
    inner = [k for k in keys if k != "country"]
    out = df.groupBy(*inner).agg(*aggs).withColumn("country", country_of("city"))
    return out.select(*keys, *[c for c in out.columns if c not in keys])


MONTHLY_PRICE_KEYS = ("city", "neighborhood", "country", "building_type", "date")


def monthly_prices(staged: DataFrame) -> DataFrame:
    """Per city, neighborhood, country, building type and month: count and means.

    NULL keys form their own groups and text keys compare as stored.
    """
    return group_by(
        _monthly(staged),
        MONTHLY_PRICE_KEYS,
        _count(),
        mean("price").alias("avg_price"),
        mean("price_per_sqm").alias("avg_price_per_sqm"),
        mean("area").alias("avg_area"),
        mean("rooms").alias("avg_rooms"),
        mean("floor").alias("avg_floor"),
    )


def previous_month_price(
    monthly: DataFrame,
    series: tuple[str, ...] = ("city", "neighborhood", "building_type"),
    value: str = "avg_price",
) -> DataFrame:
    """Add ``prev_month_avg_price`` and ``price_change_pct`` along each series.

    The previous value is that of the series' latest earlier month with data:
    empty months are skipped, not filled. The lag is computed once, in one
    window over one row per series and month, and reused by the change.
    """
    w = Window.partitionBy(*series).orderBy("date")
    return price_change_pct(monthly.withColumn("prev_month_avg_price", F.lag(value).over(w)), value)


def price_change_pct(monthly: DataFrame, value: str = "avg_price") -> DataFrame:
    """(current - previous) / previous x 100; NULL on a first month or a previous value of 0."""
    prev = F.col("prev_month_avg_price")
    return monthly.withColumn("price_change_pct", safe_ratio(F.col(value) - prev, prev) * 100)


PRICE_ANALYSIS_COLUMNS = [
    "city", "neighborhood", "country", "building_type", "date", "avg_price",
    "avg_price_per_sqm", "listing_count", "avg_area", "avg_rooms", "avg_floor",
    "prev_month_avg_price", "price_change_pct",
]


def price_analysis(staged: DataFrame) -> DataFrame:
    """Monthly neighborhood prices by building type with month-over-month change.

    A series is one city, neighborhood and building type (NULLs form their
    own series). Rows are unordered.
    """
    return previous_month_price(monthly_prices(staged)).select(*PRICE_ANALYSIS_COLUMNS)


def room_price_comparison(staged: DataFrame, low: int = 1, high: int = 5) -> DataFrame:
    """Per city, room count in [low, high] and month: count and mean price, price per m2, area."""
    return (
        _monthly(filter_rooms(staged, low, high))
        .groupBy("city", "rooms", "date")
        .agg(
            _count(),
            mean("price").alias("avg_price"),
            mean("price_per_sqm").alias("avg_price_per_sqm"),
            mean("area").alias("avg_area"),
        )
    )


TIME_SERIES_KEYS = ("city", "country", "building_type", "date")


def room_band_means() -> list[Column]:
    """Aggregates: mean price for 1, 2 and 3 rooms and for more than 3 (no upper bound)."""
    rooms = F.col("rooms")
    return [
        mean_if(rooms == 1, "price").alias("avg_price_1_room"),
        mean_if(rooms == 2, "price").alias("avg_price_2_rooms"),
        mean_if(rooms == 3, "price").alias("avg_price_3_rooms"),
        mean_if(rooms > 3, "price").alias("avg_price_4plus_rooms"),
    ]


def floor_band_means() -> list[Column]:
    """Aggregates: mean price per m2 (not price, despite the names) for ground, middle
    and high floors."""
    pos = F.col("floor_position")
    return [
        mean_if(pos == "Ground floor", "price_per_sqm").alias("avg_price_ground_floor"),
        mean_if(pos == "Middle floor", "price_per_sqm").alias("avg_price_middle_floor"),
        mean_if(pos == "High floor", "price_per_sqm").alias("avg_price_high_floor"),
    ]


def time_series(staged: DataFrame) -> DataFrame:
    """Monthly city series by building type with room-band prices and floor-band unit prices.

    0-room and NULL-room rows count only in the totals; an empty band is NULL.
    """
    return group_by(
        _monthly(staged),
        TIME_SERIES_KEYS,
        mean("price").alias("avg_price"),
        mean("price_per_sqm").alias("avg_price_per_sqm"),
        _count(),
        *room_band_means(),
        *floor_band_means(),
    )


def price_by_room_band(staged: DataFrame) -> DataFrame:
    """Per city, country, building type and month: mean price by room band.

    0-room and NULL-room rows belong to no band; an empty band is NULL.
    """
    return group_by(_monthly(staged), TIME_SERIES_KEYS, *room_band_means())


def price_by_floor_band(staged: DataFrame) -> DataFrame:
    """Per city, country, building type and month: mean price per m2 by floor band."""
    return group_by(_monthly(staged), TIME_SERIES_KEYS, *floor_band_means())


def construction_premium(staged: DataFrame, by: list[str] | tuple[str, ...]) -> DataFrame:
    """Per group, mean price per m2 of new construction, of old, and their ratio.

    Labels match exactly. The ratio is NULL when either side is absent or
    the old mean is 0. Other building types count toward nothing here.
    """
    bt = F.col("building_type")
    return (
        group_by(
            staged,
            list(by),
            mean_if(bt == NEW, "price_per_sqm").alias("new_avg_price_per_sqm"),
            mean_if(bt == OLD, "price_per_sqm").alias("old_avg_price_per_sqm"),
        )
        .withColumn(
            "new_vs_old_premium",
            safe_ratio("new_avg_price_per_sqm", "old_avg_price_per_sqm"),
        )
    )


def building_type_analysis(staged: DataFrame) -> DataFrame:
    """Per city, country, building type and month: count, means and the new/old premium.

    Building type is a group key here, so no group holds both new and old
    rows and ``new_vs_old_premium`` is always NULL; :func:`monthly_premium`
    gives the useful figure.
    """
    bt = F.col("building_type")
    return (
        group_by(
            _monthly(staged),
            TIME_SERIES_KEYS,
            _count(),
            mean("price").alias("avg_price"),
            mean("price_per_sqm").alias("avg_price_per_sqm"),
            mean("area").alias("avg_area"),
            mean("rooms").alias("avg_rooms"),
            mean("floor").alias("avg_floor"),
            mean_if(bt == NEW, "price_per_sqm").alias("_new"),
            mean_if(bt == OLD, "price_per_sqm").alias("_old"),
        )
        .withColumn("new_vs_old_premium", safe_ratio("_new", "_old"))
        .drop("_new", "_old")
    )


def monthly_premium(staged: DataFrame) -> DataFrame:
    """Per city, country and month: how much a new-construction m2 costs over an old one."""
    return construction_premium(_monthly(staged), ["city", "country", "date"])


def construction_premium_by_city(staged: DataFrame) -> DataFrame:
    """Per city over the whole history: new over old mean price per m2."""
    return construction_premium(staged, ["city"])


def city_price_change(staged: DataFrame) -> DataFrame:
    """Monthly mean price per city with the previous month's mean and the change in percent."""
    monthly = (
        _monthly(staged)
        .groupBy("city", "date")
        .agg(
            _count(),
            mean("price").alias("avg_price"),
            mean("price_per_sqm").alias("avg_price_per_sqm"),
        )
    )
    return previous_month_price(monthly, series=("city",))


def floor_position_prices(staged: DataFrame) -> DataFrame:
    """Monthly mean price per m2 and mean price by floor position for each city."""
    return (
        _monthly(staged)
        .groupBy("city", "floor_position", "date")
        .agg(
            _count(),
            mean("price_per_sqm").alias("avg_price_per_sqm"),
            mean("price").alias("avg_price"),
        )
    )


def price_change_extremes(analysis: DataFrame, k: int = 5) -> DataFrame:
    """Per city, the neighborhood months with the largest absolute price change.

    Ranks by |price_change_pct| within the city; ties share a rank and are all
    kept, so a city can return more than k rows. The rank filter lets Spark
    keep only candidate rows per task before the shuffle.
    """
    w = Window.partitionBy("city").orderBy(F.abs("price_change_pct").desc())
    return (
        analysis.where(F.col("price_change_pct").isNotNull())
        .withColumn("swing_rank", F.rank().over(w))
        .where(F.col("swing_rank") <= k)
        .select(
            "city", "neighborhood", "building_type", "date", "listing_count",
            "avg_price", "prev_month_avg_price", "price_change_pct", "swing_rank",
        )
    )
