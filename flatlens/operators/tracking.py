"""Following listings that keep a stable id from batch to batch.

A reading is one row of a listing in one batch. Rows that land late or repeat change
nothing: of several rows of a listing and batch date, the one that landed last counts,
and rows with equal id and landing time are copies.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from flatlens.functions import safe_ratio

#: What a reading says about its listing, in table order.
ATTRIBUTES = [
    "original_price", "original_currency", "price", "area", "rooms",
    "city", "neighborhood", "price_per_sqm", "floor", "building_type",
]
READING_COLUMNS = ["listing_id", *ATTRIBUTES, "date", "landed_at"]


def listing_price_history(snapshots: DataFrame) -> DataFrame:
    """One row per listing and batch date: its price and the change since its previous appearance.

    Batches that miss the listing are skipped, not filled. A previous price of NULL or 0
    gives no percentage. Rows are reduced to one per listing and date before the window,
    so a listing with very many rows costs its dates only.
    """
    readings = snapshots.groupBy("listing_id", "date").agg(F.max_by("price", "landed_at").alias("price"))
    series = Window.partitionBy("listing_id").orderBy("date")
    before = readings.withColumns({"prev_date": F.lag("date").over(series), "prev_price": F.lag("price").over(series)})
    change = F.col("price") - F.col("prev_price")
    return before.withColumns({"price_change": change, "price_change_pct": safe_ratio(change, "prev_price") * 100})


def current_listings(snapshots: DataFrame) -> DataFrame:
    """One row per listing: its latest reading, ``first_date`` and ``batches_seen``.

    The latest reading is that of the latest date and, within it, the one that landed
    last. Works on streams too: the state is one reading and the dates of each listing.
    """
    latest = F.max_by(F.struct(*READING_COLUMNS[1:]), F.struct("date", "landed_at")).alias("latest")
    dates = F.size(F.collect_set("date")).cast("bigint").alias("batches_seen")
    listings = snapshots.groupBy("listing_id").agg(latest, F.min("date").alias("first_date"), dates)
    return listings.select("listing_id", "latest.*", "first_date", "batches_seen")


def time_on_market(snapshots: DataFrame) -> DataFrame:
    """Per city, the share of listings that stay on the market for longer than a number of days.

    A listing's duration runs from its first to its last date. It is still listed if no
    listing of its city was seen later; then its true duration is unknown, but it counts
    among those at risk as long as it was followed (the Kaplan-Meier estimate). One row
    per city and duration at which a listing ended.
    """
    listings = snapshots.groupBy("listing_id").agg(
        F.max_by("city", F.struct("date", "landed_at")).alias("city"), F.min("date").alias("first"), F.max("date").alias("last")
    )
    counts = listings.groupBy("city", F.date_diff("last", "first").alias("days_listed"), "last").agg(F.count("*").alias("n"))
    still_listed = F.col("last") == F.max("last").over(Window.partitionBy("city"))
    durations = counts.withColumn("ended", F.when(still_listed, 0).otherwise(F.col("n")))
    durations = durations.groupBy("city", "days_listed").agg(F.sum("n").alias("n"), F.sum("ended").alias("ended"))
    shorter_first = Window.partitionBy("city").orderBy("days_listed")
    longer = shorter_first.rowsBetween(Window.currentRow, Window.unboundedFollowing)
    durations = durations.where("n > 0").withColumn("at_risk", F.sum("n").over(longer))
    upto = shorter_first.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    remaining = F.product(1 - F.col("ended") / F.col("at_risk")).over(upto)
    durations = durations.withColumn("share_remaining", remaining).where("ended > 0")
    return durations.select("city", "days_listed", "at_risk", "ended", "share_remaining")
