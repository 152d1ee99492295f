"""Tables that are replaced as a whole while others read them.

Every new state goes to a folder of its own; only when it is complete does a row
in a small log name it as the current one. A reader looks up the log, so it always
finds a complete table, and one that started earlier can finish on the state it found.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from flatlens.storage import join_path

_LOG = "version bigint, published_at timestamp, folder string"


def publish(df: DataFrame, path: str, version: int) -> None:
    """Makes ``df`` the current state of the table at ``path``.

    Publishing a version again replaces it; a higher version outranks a lower one, whichever
    was published last. Earlier states stay until an expiry rule removes their folders.
    """
    folder = f"version-{version}-{uuid.uuid4().hex[:12]}"
    df.write.parquet(join_path(path, "versions", folder))
    entry = df.sparkSession.range(1).select(
        F.lit(version).cast("bigint").alias("version"), F.current_timestamp().alias("published_at"), F.lit(folder).alias("folder")
    )
    entry.write.mode("append").parquet(join_path(path, "published"))


def read_published(spark: SparkSession, path: str) -> DataFrame:
    """The current state of the table at ``path``."""
    log = spark.read.schema(_LOG).parquet(join_path(path, "published"))
    latest = log.agg(F.max_by("folder", F.struct("version", "published_at"))).first()[0]
    return spark.read.parquet(join_path(path, "versions", latest))
