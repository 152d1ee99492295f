"""Raw feed files: reading, normalising, discovering and landing them.

Feeds are CSV with a header. They are read as text -- no schema inference,
which would cost an extra pass and would turn an id such as "007" into 7 --
and cast by the cleaning operators. Header names are normalised to lower
case with underscores, so "PRICE (GEL)" and "price_gel" name the same column
and a blank header (Spark's ``_c0``) becomes ``unnamed_0``.
"""

from __future__ import annotations

import re
from datetime import date as Date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField, StructType

from flatlens.functions import MISSING_TOKENS
from flatlens.storage import join_path

_CAMEL = re.compile(r"(?<=[a-z0-9])(?=[A-Z])")
_NON_WORD = re.compile(r"[^0-9a-zA-Z]+")
_BLANK_HEADER = re.compile(r"^_c(\d+)$")

# Columns that describe the landing of a row, not the listing itself.
LANDING_COLUMNS = ("data_date", "landed_at")

# How feeds are written and read: quotes are doubled and spaces around values kept.
_CSV = {"header": True, "escape": '"', "ignoreLeadingWhiteSpace": False, "ignoreTrailingWhiteSpace": False}


def snake_case(name: str) -> str:
    """'PRICE (GEL)' -> 'price_gel', 'CityPart' -> 'city_part', 'Unnamed: 0' -> 'unnamed_0'."""
    blank = _BLANK_HEADER.match(name)
    if blank:
        return f"unnamed_{blank.group(1)}"
    return _NON_WORD.sub("_", _CAMEL.sub("_", name)).strip("_").lower()


def normalize_feed(df: DataFrame) -> DataFrame:
    """Normalise header names and turn missing-value texts into NULL.

    Text that is exactly N/A, NaN, nan or empty becomes NULL; every other value,
    white space included, is left exactly as written.
    """
    cols = []
    for field in df.schema.fields:
        c = F.col(f"`{field.name}`")
        if isinstance(field.dataType, StringType):
            c = F.when(~c.isin("", *MISSING_TOKENS), c)
        cols.append(c.alias(snake_case(field.name)))
    return df.select(*cols)


def landed_columns(spark: SparkSession, raw_root: str, city: str) -> list[str]:
    """The normalised header of a city's landed feed files (read from the header line only)."""
    pattern = join_path(raw_root, "*", f"{city.lower()}_apartments_*.csv")
    header = spark.read.option("header", True).option("escape", '"').csv(pattern).columns
    return [snake_case(c) for c in header]


def landed_feed_stream(spark: SparkSession, raw_root: str, city: str, columns: list[str]) -> DataFrame:
    """Stream one city's landed CSV feed files as they arrive under ``raw_root``/<date>/.

    ``columns`` are the feed's own column names as landed (its header). Every
    file's batch date is taken from its folder name, so a file that lands
    days late still belongs to its batch date. Values are read like
    :func:`read_feed` reads them.
    """
    schema = StructType([StructField(c, StringType()) for c in columns])
    pattern = join_path(raw_root, "*", f"{city.lower()}_apartments_*.csv")
    raw = spark.readStream.schema(schema).options(**_CSV, multiLine=True).csv(pattern)
    batch = F.regexp_extract(F.col("_metadata.file_path"), r"_apartments_(\d{4}-\d{2}-\d{2})\.csv/", 1)
    return normalize_feed(raw).withColumn("data_date", batch.cast("date"))


def read_feed(
    spark: SparkSession,
    path: str,
    infer_schema: bool = False,
    multi_line: bool = False,
) -> DataFrame:
    """Read a headed CSV feed (a file or a folder of parts) as :func:`normalize_feed` leaves it."""
    return normalize_feed(spark.read.options(**_CSV, inferSchema=infer_schema, multiLine=multi_line).csv(path))


def feed_file_name(city: str, data_date: Date | str) -> str:
    """'<city>_apartments_<YYYY-MM-DD>.csv' with the city in lower case."""
    return f"{city.lower()}_apartments_{data_date}.csv"


def batch_path(raw_root: str, city: str, data_date: Date | str) -> str:
    """Where one city's feed for one batch date lands: raw/<date>/<file>."""
    return join_path(raw_root, str(data_date), feed_file_name(city, data_date))


def read_batch(spark: SparkSession, raw_root: str, city: str, data_date: Date | str) -> DataFrame:
    """Read one city's landed feed for one batch date; a missing feed is an error.

    Quoted fields may span lines (free-text descriptions), so the file is read
    in multi-line mode; a landed feed is a folder of parts, so it is still
    read in parallel, one task per part.
    """
    return read_feed(spark, batch_path(raw_root, city, data_date), multi_line=True)


def read_feed_table(spark: SparkSession, path: str) -> DataFrame:
    """Read a feed kept as a Parquet table (all listing columns as text)."""
    return spark.read.parquet(path)


def default_city(df: DataFrame, city: str) -> DataFrame:
    """Add ``city`` with the capitalised name only when the feed has no such column."""
    if "city" in df.columns:
        return df
    return df.withColumn("city", F.lit(city.capitalize()))


def land_raw(df: DataFrame, raw_root: str, city: str, data_date: Date | str) -> str:
    """Land one city's feed rows for one batch date as a headed CSV, replacing any earlier one.

    The landed file is a folder of CSV parts named like the single file a
    downloader would write. Missing values (NULL, empty text and the tokens N/A, NaN,
    nan) are written as empty fields; the landing columns (``data_date``,
    ``landed_at``) are left out. Other text is written exactly, surrounding
    spaces included (Spark's CSV writer would trim them by default). Returns the
    landed path.
    """
    out = normalize_feed(default_city(df, city))
    out = out.select(*[c for c in out.columns if c not in LANDING_COLUMNS])
    path = batch_path(raw_root, city, data_date)
    out.write.mode("overwrite").options(**_CSV).csv(path)
    return path


def discover_feed(spark: SparkSession, root: str, preferred: str | None = None) -> DataFrame:
    """Find CSV files anywhere under ``root`` and read the preferred one, else the first.

    Only file paths are listed (the binary source never reads contents
    here). "First" is the smallest path in sort order, so the choice is
    stable. Landed feeds are folders of parts; a part's folder is the feed.
    No CSV at all is an error.
    """
    files = (
        spark.read.format("binaryFile")
        .option("recursiveFileLookup", True)
        .option("pathGlobFilter", "*.csv")
        .load(root)
        .select("path")
    )
    feed_of = F.when(
        F.regexp_extract("path", r"/([^/]+\.csv)/[^/]+$", 1) != "",
        F.regexp_extract("path", r"^(.*\.csv)/[^/]+$", 1),
    ).otherwise(F.col("path"))
    found = files.select(feed_of.alias("feed")).distinct()
    name = F.regexp_extract("feed", r"([^/]+)$", 1)
    chosen = None
    if preferred is not None:
        hit = found.where(name == preferred).orderBy("feed").first()
        chosen = hit["feed"] if hit else None
    if chosen is None:
        first = found.orderBy("feed").first()
        if first is None:
            raise FileNotFoundError(f"no CSV file under {root}")
        chosen = first["feed"]
    return read_feed(spark, chosen, multi_line=True)
