"""Helpers that the corpus operators share."""

from __future__ import annotations

from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from flatlens.storage import work_path

#: The ASCII white space that separates words.
SPACES = "[\\x20\\x09-\\x0D]+"


def saved(df: DataFrame, name: str) -> DataFrame:
    """``df`` written to a new table in the shared work folder and read back.

    This cuts the lineage: what follows reads the table, also after the loss
    of an executor, and a result that is used several times is computed once.
    """
    path = work_path(df.sparkSession, name)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


@contextmanager
def shuffles_removed(spark: SparkSession) -> Iterator[None]:
    """Within it, the shuffle files of a query go when the query ends, not when Spark's driver next collects garbage.

    For steps that write their results as tables: a shuffle is of no use after that.
    """
    setting = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"
    before = spark.conf.get(setting, "false")
    spark.conf.set(setting, "true")
    try:
        yield
    finally:
        spark.conf.set(setting, before)


class Scratch:
    """Tables that one step of a job needs, in a new folder that it removes afterwards."""

    def __init__(self, spark: SparkSession, folder: str | None = None):
        self.spark, self.folder = spark, folder or work_path(spark, "step")

    def part(self, name: str) -> Scratch:
        """A folder in this one that can be removed earlier."""
        return Scratch(self.spark, f"{self.folder}/{name}")

    def saved(self, df: DataFrame, name: str) -> DataFrame:
        """Like :func:`saved`, until :meth:`remove`."""
        path = f"{self.folder}/{name}"
        df.write.parquet(path)
        return self.spark.read.schema(df.schema).parquet(path)

    def remove(self) -> None:
        folder = self.spark._jvm.org.apache.hadoop.fs.Path(self.folder)
        folder.getFileSystem(self.spark._jsc.hadoopConfiguration()).delete(folder, True)


def remainder(id_col: str, parts: int) -> Column:
    """A document's fixed share, 0 to ``parts`` - 1: CRC-32 of its id as text, by remainder.

    A missing id counts as the empty text.
    """
    return F.crc32(F.coalesce(F.col(id_col).cast("string"), F.lit(""))) % parts


def without(docs: DataFrame, dropped: DataFrame, id_col: str) -> DataFrame:
    """The rows of ``docs`` whose id is not in ``dropped``; rows without an id stay."""
    ids = dropped.select(F.col(id_col).alias("_dropped_id"))
    return docs.join(ids, docs[id_col] == ids["_dropped_id"], "left_anti")
