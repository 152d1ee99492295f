"""Cleaning raw city feeds into canonical listings.

Each feed is described by a :class:`FeedSpec` -- its column names, currency,
exchange rate and the rule for its id, floor and building type -- and one
normaliser, :func:`clean_feed`, turns any spec'd feed into the twelve listing
columns in a single ``select``. There is no shuffle: cleaning is a narrow,
whole-stage-compiled projection over the feed's own partitions.
"""

from __future__ import annotations

from collections.abc import Mapping
from dataclasses import dataclass, replace
from datetime import date as Date
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from flatlens.functions import (
    classify_flag,
    classify_status,
    parse_count,
    parse_number,
    price_per_sqm,
    to_usd,
)
from flatlens.schema import LISTING_SCHEMA, canonical


@dataclass(frozen=True)
class FeedSpec:
    """How one city's raw feed maps onto the listing columns.

    ``id_column`` None means the feed has no id and every row gets a fresh
    random UUID. ``floor_rule`` is "plain" (the text is the floor) or
    "before_slash" ("5/12" is floor 5 of 12). ``building_rule`` is "status"
    (free-text status classified by substring), "flag" (1 means new) or
    "label" (the text is kept as it is).
    """

    name: str
    city: str
    currency: str
    rate: float
    price: str
    area: str
    rooms: str
    neighborhood: str
    floor: str
    building: str
    building_rule: str
    floor_rule: str = "plain"
    id_column: str | None = None


# The three feeds: lari priced at 0.37 USD, dollars, and manat at 0.59 USD.
TBILISI = FeedSpec(
    name="tbilisi", city="Tbilisi", currency="GEL", rate=0.37,
    price="price_gel", area="area", rooms="rooms", neighborhood="city_part",
    floor="floor", building="status", building_rule="status",
)
YEREVAN = FeedSpec(
    name="yerevan", city="Yerevan", currency="USD", rate=1.0,
    price="price_usd", area="area_sq_m", rooms="rooms", neighborhood="district",
    floor="floor", building="building_type", building_rule="label", id_column="id",
)
BAKU = FeedSpec(
    name="baku", city="Baku", currency="AZM", rate=0.59,
    price="price", area="square", rooms="rooms", neighborhood="location",
    floor="floor", building="new_building", building_rule="flag",
    floor_rule="before_slash", id_column="unnamed_0",
)

FEEDS = {spec.name: spec for spec in (TBILISI, YEREVAN, BAKU)}


def at_rates(spec: FeedSpec, rates: Mapping[str, float] | None) -> FeedSpec:
    """The feed with its currency's rate from ``rates`` (US dollars per unit), if given there."""
    return replace(spec, rate=(rates or {}).get(spec.currency, spec.rate))


def feed_ids(spec: FeedSpec) -> Column:
    """The listing id: the feed's id column as written, or a random UUID4 per row."""
    if spec.id_column is None:
        return F.expr("uuid()")
    return F.col(spec.id_column).cast("string")


def feed_floor(spec: FeedSpec) -> Column:
    """Floor as a count; for "floor/height" text, the part before the first slash."""
    text = F.col(spec.floor).cast("string")
    if spec.floor_rule == "before_slash":
        text = F.split_part(text, F.lit("/"), F.lit(1))
    return parse_count(text)


def feed_building_type(spec: FeedSpec) -> Column:
    src = F.col(spec.building).cast("string")
    if spec.building_rule == "status":
        return classify_status(src)
    if spec.building_rule == "flag":
        return classify_flag(src)
    return src


def clean_feed(
    df: DataFrame,
    spec: FeedSpec,
    data_date: Date | str | None = None,
    keep: tuple[str, ...] = (),
) -> DataFrame:
    """Map one raw feed onto the twelve listing columns.

    The batch date is the feed's ``data_date`` column, or ``data_date`` when
    given (a landed CSV carries no date column). The feed's own ``city`` value
    is ignored: every row is stamped with the spec's city. Columns named in
    ``keep`` (such as ``landed_at``) are carried through after the twelve.
    """
    original = parse_number(F.col(spec.price).cast("string"))
    price = original if spec.rate == 1.0 else to_usd(original, spec.rate)
    area = parse_number(F.col(spec.area).cast("string"))
    batch_date = F.col("data_date") if data_date is None else F.lit(str(data_date))
    out = df.select(
        feed_ids(spec).alias("id"),
        original.alias("original_price"),
        F.lit(spec.currency).alias("original_currency"),
        price.alias("price"),
        area.alias("area"),
        parse_count(F.col(spec.rooms).cast("string")).alias("rooms"),
        F.lit(spec.city).alias("city"),
        F.col(spec.neighborhood).cast("string").alias("neighborhood"),
        price_per_sqm(price, area).alias("price_per_sqm"),
        feed_floor(spec).alias("floor"),
        feed_building_type(spec).alias("building_type"),
        batch_date.cast("date").alias("date"),
        *[F.col(k) for k in keep],
    )
    if keep:
        return out
    return canonical(out)


def clean_tbilisi(df: DataFrame, data_date: Date | str | None = None) -> DataFrame:
    """Lari feed to listings: random UUID ids, price x 0.37, status classified."""
    return clean_feed(df, TBILISI, data_date)


def clean_yerevan(df: DataFrame, data_date: Date | str | None = None) -> DataFrame:
    """Dollar feed to listings: ids kept as written, building type kept as text."""
    return clean_feed(df, YEREVAN, data_date)


def clean_baku(df: DataFrame, data_date: Date | str | None = None) -> DataFrame:
    """Manat feed to listings: price x 0.59, floor before the slash, 1 means new."""
    return clean_feed(df, BAKU, data_date)


def union_feeds(*frames: DataFrame) -> DataFrame:
    """UNION ALL of cleaned feeds by column name; duplicates are kept."""
    return reduce(DataFrame.unionByName, frames)


def clean_all(feeds: dict[str, DataFrame], data_date: Date | str | None = None) -> DataFrame:
    """Clean every feed in ``feeds`` (keyed by feed name) and union them."""
    return union_feeds(*[clean_feed(df, FEEDS[name], data_date) for name, df in feeds.items()])


def project_batch(df: DataFrame, data_date: Date | str) -> DataFrame:
    """Keep the eleven listing columns in order and stamp ``date`` with the batch date."""
    cols = [f.name for f in LISTING_SCHEMA.fields if f.name != "date"]
    return canonical(df.select(*cols, F.lit(str(data_date)).cast("date").alias("date")))
