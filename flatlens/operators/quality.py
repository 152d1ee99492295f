"""Data-quality audits over the listing history and the raw feeds.

Each audit is one aggregation (at most two, when a per-row group has to be
found first); repeated rows collapse in the map-side partial aggregate, so a
hot key or a large group of copies never travels the shuffle row by row.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from flatlens.functions import is_missing_text, parse_number, strip_space
from flatlens.operators.cleaning import FEEDS, FeedSpec
from flatlens.operators.staging import is_valid
from flatlens.schema import LISTING_COLUMNS


def _count_if(cond) -> F.Column:
    return F.count_if(F.coalesce(cond, F.lit(False)))


def batch_row_counts(listings: DataFrame) -> DataFrame:
    """Per batch date and city: rows, rows that pass staging, rows that do not."""
    return (
        listings.groupBy("date", "city")
        .agg(F.count(F.lit(1)).alias("listing_count"), _count_if(is_valid()).alias("valid_count"))
        .withColumn("invalid_count", F.col("listing_count") - F.col("valid_count"))
    )


def duplicate_load_audit(listings: DataFrame) -> DataFrame:
    """Batch dates and cities whose rows repeat, as a double load leaves them.

    Rows repeat when all twelve columns are equal, NULL equal to NULL. A batch
    loaded twice in full has a repeat share of at least one half.
    """
    copies = listings.groupBy(*LISTING_COLUMNS).agg(F.count(F.lit(1)).alias("_copies"))
    return (
        copies.groupBy("date", "city")
        .agg(F.sum("_copies").alias("listing_count"), F.count(F.lit(1)).alias("distinct_rows"))
        .withColumn("repeated_rows", F.col("listing_count") - F.col("distinct_rows"))
        .where(F.col("repeated_rows") > 0)
        .withColumn("repeat_share", F.col("repeated_rows") / F.col("listing_count"))
    )


def _blank(c: str):
    return F.col(c).isNull() | (strip_space(c) == "")


def listing_quality_profile(listings: DataFrame) -> DataFrame:
    """Per city and batch date: counts of missing and invalid values."""
    price, area = F.col("price"), F.col("area")
    return listings.groupBy("city", "date").agg(
        F.count(F.lit(1)).alias("listing_count"),
        _count_if(price.isNull()).alias("null_price"),
        _count_if(price <= 0).alias("non_positive_price"),
        _count_if(area.isNull()).alias("null_area"),
        _count_if(area <= 0).alias("non_positive_area"),
        _count_if(F.col("rooms").isNull()).alias("null_rooms"),
        _count_if(F.col("floor").isNull() | (F.col("floor") < 1)).alias("unknown_floor"),
        _count_if(_blank("neighborhood")).alias("null_neighborhood"),
        _count_if(_blank("building_type")).alias("null_building_type"),
    )


def building_type_vocabulary(listings: DataFrame) -> DataFrame:
    """Every building-type label per city, as stored, with its count and share of the city."""
    counts = listings.groupBy("city", "building_type").agg(
        F.count(F.lit(1)).alias("listing_count")
    )
    return counts.withColumn(
        "share",
        F.col("listing_count") / F.sum("listing_count").over(Window.partitionBy("city")),
    )


def repeated_ids(listings: DataFrame) -> DataFrame:
    """Ids that are not unique: seen in several cities or more than once in a batch."""
    per_batch = (
        listings.where(F.col("id").isNotNull())
        .groupBy("id", "city", "date")
        .agg(F.count(F.lit(1)).alias("_rows"))
    )
    return (
        per_batch.groupBy("id")
        .agg(
            F.count_distinct("city").alias("city_count"),
            F.sum("_rows").alias("row_count"),
            F.max("_rows").alias("max_rows_in_batch"),
        )
        .where((F.col("city_count") > 1) | (F.col("max_rows_in_batch") > 1))
    )


def _source_columns(spec: FeedSpec) -> list[tuple[str, F.Column]]:
    floor = F.col(spec.floor).cast("string")
    if spec.floor_rule == "before_slash":
        floor = F.when(~is_missing_text(floor), F.split_part(floor, F.lit("/"), F.lit(1)))
    return [
        (spec.price, F.col(spec.price).cast("string")),
        (spec.area, F.col(spec.area).cast("string")),
        (spec.rooms, F.col(spec.rooms).cast("string")),
        (spec.floor, floor),
    ]


def feed_parse_failures(feeds: dict[str, DataFrame]) -> DataFrame:
    """Per feed and numeric source column: rows, missing, unreadable and readable values.

    Missing is NULL, empty after trimming, or a missing-value token; unreadable
    is any other text that is not a plain number. Of "floor/height" text that is not missing
    as a whole, as N/A is, only the part before the slash is judged. Each feed is scanned once into a
    single row of conditional counts (a global aggregation: partial counts per
    task, one tiny final merge), which is then unpivoted to one row per column.
    """
    parts = []
    for name, df in feeds.items():
        cols = _source_columns(FEEDS[name])
        # One status per value (0 readable, 1 missing, 2 unreadable), computed
        # once per row before the counts.
        status = df.select(
            *[
                F.when(is_missing_text(value), 1)
                .when(parse_number(value).isNull(), 2)
                .otherwise(0)
                .alias(f"s{i}")
                for i, (_, value) in enumerate(cols)
            ]
        )
        aggs = [F.count(F.lit(1)).alias("rows")]
        for i in range(len(cols)):
            aggs += [
                F.count_if(F.col(f"s{i}") == 1).alias(f"m{i}"),
                F.count_if(F.col(f"s{i}") == 2).alias(f"u{i}"),
            ]
        unpivot = F.explode(
            F.array(
                *[
                    F.struct(
                        F.lit(c).alias("column_name"),
                        F.col(f"m{i}").alias("missing"),
                        F.col(f"u{i}").alias("unreadable"),
                    )
                    for i, (c, _) in enumerate(cols)
                ]
            )
        ).alias("p")
        parts.append(
            status.agg(*aggs).select(F.lit(name).alias("feed"), "rows", unpivot).select(
                "feed", "p.column_name", "rows", "p.missing", "p.unreadable"
            )
        )
    return reduce(DataFrame.unionByName, parts).withColumn(
        "readable", F.col("rows") - F.col("missing") - F.col("unreadable")
    )


def _delay_micros():
    """landed_at minus the start of data_date at 00:00 UTC, in microseconds."""
    return F.unix_micros("landed_at") - F.unix_date("data_date").cast("bigint") * 86_400_000_000


def late_rows_report(feeds: dict[str, DataFrame], late_after_hours: float = 24.0) -> DataFrame:
    """Per feed and batch date: rows, rows that landed late, and the largest delay in hours."""
    limit = int(late_after_hours * 3_600_000_000)
    parts = [
        df.select(F.lit(name).alias("feed"), "data_date", _delay_micros().alias("_delay"))
        for name, df in feeds.items()
    ]
    return (
        reduce(DataFrame.unionByName, parts)
        .groupBy("feed", "data_date")
        .agg(
            F.count(F.lit(1)).alias("rows"),
            _count_if(F.col("_delay") > limit).alias("late_rows"),
            (F.max("_delay") / 3_600_000_000.0).alias("max_delay_hours"),
        )
    )


def feed_batch_coverage(feeds: dict[str, DataFrame]) -> DataFrame:
    """Per batch date: rows from each city feed (0 when absent) and whether all delivered.

    One shuffle: the feeds' dates are unioned and counted per feed in a single
    aggregation, instead of outer-joining three separate counts.
    """
    names = ("tbilisi", "yerevan", "baku")
    parts = [df.select(F.lit(name).alias("feed"), "data_date") for name, df in feeds.items()]
    counted = (
        reduce(DataFrame.unionByName, parts)
        .groupBy("data_date")
        .agg(*[_count_if(F.col("feed") == n).alias(f"{n}_rows") for n in names])
    )
    complete = reduce(lambda a, b: a & b, [F.col(f"{n}_rows") > 0 for n in names])
    return counted.withColumn("complete", complete)
