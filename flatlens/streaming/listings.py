"""The current state of every listing, kept up to date while readings stream in."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from flatlens.operators.tracking import current_listings
from flatlens.sources.published import publish, read_published
from flatlens.streaming.feeds import _run, _trigger


def stream_current_listings(
    spark: SparkSession, snapshots: DataFrame, table_path: str, checkpoint: str, every: str | None = None
) -> DataFrame:
    """Keeps a table with one row per listing while ``snapshots`` streams in, late readings included.

    The streaming state holds each listing's latest reading and its dates, so neither the
    order of arrival nor repeated rows matter. Every micro-batch publishes the whole table
    as a new version; one that is repeated after a restart publishes the same rows
    again. By default the rows available now are processed; with ``every`` (such as
    "5 minutes") the query keeps running. Returns the table as published last.
    """
    writer = (
        current_listings(snapshots)
        .writeStream.outputMode("complete")
        .option("checkpointLocation", checkpoint)
        .foreachBatch(lambda table, version: publish(table, table_path, version))
    )
    _run(_trigger(writer, every).start())
    return read_published(spark, table_path)
