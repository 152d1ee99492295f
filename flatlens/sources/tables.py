"""Parquet tables: processed batches, the listing history, reports and marts.

The listing history is Parquet partitioned by batch ``date``. Filters on the
bare ``date`` column prune partitions, and rows inside each file are sorted
by city and neighborhood so Parquet min/max statistics skip row groups on
those columns too.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from datetime import date as Date

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField, StructType

from flatlens.schema import HISTORY_READ_SCHEMA, LISTING_COLUMNS, conform_listings
from flatlens.storage import join_path

LOAD_TAG = StructField("load_tag", StringType())


def write_processed(df: DataFrame, path: str) -> None:
    """Write one processed batch, replacing any earlier output at ``path``."""
    df.write.mode("overwrite").parquet(path)


def read_processed(spark: SparkSession, path: str) -> DataFrame:
    """Read processed listings."""
    return spark.read.parquet(path)


def register_views(spark: SparkSession, **tables: DataFrame) -> None:
    """Expose DataFrames to SQL under the given names."""
    for name, df in tables.items():
        df.createOrReplaceTempView(name)


def write_clustered(
    df: DataFrame,
    path: str,
    partition_by: str,
    cluster_by: Sequence[str],
    mode: str = "overwrite",
    dynamic: bool = False,
    global_order: bool = False,
) -> None:
    """Write ``df`` partitioned by one column, rows sorted by ``cluster_by`` in each file.

    By default no shuffle is added: every task sorts its own rows and writes
    one file per partition value it holds. With ``global_order`` the rows are
    first range-partitioned on (partition, cluster keys), so files of one
    partition cover disjoint, ordered key ranges; a seeded random last key
    lets Spark split a hot key (or a large group of identical rows) across
    several tasks instead of sending it all to one. ``dynamic`` replaces only
    the partitions present in ``df``, and only once the whole job commits.
    """
    keys = [partition_by, *cluster_by]
    out = df
    if global_order:
        out = out.repartitionByRange(*[F.col(k).asc_nulls_first() for k in keys], F.rand(17))
    out = out.sortWithinPartitions(*[F.col(k).asc_nulls_first() for k in keys])
    writer = out.write.mode(mode).partitionBy(partition_by)
    if dynamic:
        writer = writer.option("partitionOverwriteMode", "dynamic")
    writer.parquet(path)


def load_listings(df: DataFrame, path: str, mode: str = "append", tag: str | None = None) -> None:
    """Load listings into the date-partitioned history at ``path``.

    ``append`` adds the rows (loading a batch twice doubles it); ``replace``
    swaps out exactly the date partitions present in ``df``, so running it
    twice gives the same history as once. Rows are conformed first: a NULL
    city fails the whole load before anything is committed. ``tag`` names the
    load in the extra column ``load_tag``, by which its rows can be found again.
    """
    if mode not in ("append", "replace"):
        raise ValueError(f"mode must be 'append' or 'replace', not {mode!r}")
    rows = conform_listings(df)
    write_clustered(
        rows if tag is None else rows.withColumn("load_tag", F.lit(tag)),
        path,
        partition_by="date",
        cluster_by=("city", "neighborhood"),
        mode="append" if mode == "append" else "overwrite",
        dynamic=mode == "replace",
    )


def read_listings(
    spark: SparkSession,
    path: str,
    start: Date | str | None = None,
    end: Date | str | None = None,
    tag: str | None = None,
) -> DataFrame:
    """Read the history, optionally only batch dates in [start, end].

    The bounds apply to the partition column, so only matching date folders
    are listed and read. ``tag`` reads only the rows of the load of that name.
    Columns come back in canonical order.
    """
    schema = HISTORY_READ_SCHEMA if tag is None else StructType([*HISTORY_READ_SCHEMA, LOAD_TAG])
    df = spark.read.schema(schema).parquet(path)
    if tag is not None:
        df = df.where(F.col("load_tag") == tag)
    if start is not None:
        df = df.where(F.col("date") >= F.lit(str(start)).cast("date"))
    if end is not None:
        df = df.where(F.col("date") <= F.lit(str(end)).cast("date"))
    return df.select(*LISTING_COLUMNS)


def has_load(spark: SparkSession, path: str, tag: str) -> bool:
    """Whether the history at ``path`` exists and has rows of the load named ``tag``."""
    try:
        return not read_listings(spark, path, tag=tag).isEmpty()
    except AnalysisException:  # nothing was loaded yet: the history does not exist
        return False


def write_reports(reports: Mapping[str, DataFrame], root: str) -> None:
    """Write each report to ``root/<name>``, replacing earlier output."""
    for name, df in reports.items():
        df.write.mode("overwrite").parquet(join_path(root, name))


def write_mart(
    df: DataFrame,
    path: str,
    cluster_by: Sequence[str],
    months: bool = False,
) -> None:
    """Write a mart partitioned by month (its ``date`` column), clustered by ``cluster_by``.

    By default the whole mart is replaced. With ``months`` only the month
    partitions present in ``df`` are replaced and the others are left as they
    are.
    """
    write_clustered(
        df,
        path,
        partition_by="date",
        cluster_by=cluster_by,
        mode="overwrite",
        dynamic=months,
        global_order=True,
    )
