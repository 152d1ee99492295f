"""Streaming versions of the feed pipeline.

Feed files are read with Spark's file stream source as they land; the
source's offsets and any aggregation state live in the query's checkpoint,
so a stopped query resumes where it stopped. No watermark is set: a row that
lands days after its batch date still counts toward that date. The state
kept is one small aggregate per city (or per city and batch date), which
grows with the number of batch dates, not with rows.

Sinks are chosen so a restart never loses or repeats a row:

* aggregates run in complete mode and each micro-batch overwrites the
  result table, so replaying a batch rewrites the same result;
* the quarantine uses Spark's file sink, whose commit log makes appends
  exactly-once;
* history appends go through ``foreachBatch`` and name their batch in every
  row, so a repeated batch adds only what is missing.
"""

from __future__ import annotations

import os
from collections.abc import Mapping
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from flatlens.operators.cleaning import FEEDS, clean_feed
from flatlens.operators.reports import city_stats
from flatlens.operators.staging import invalid_reason, is_valid
from flatlens.schema import HISTORY_READ_SCHEMA, LISTING_COLUMNS, conform_listings
from flatlens.sources.tables import has_load, load_listings, read_listings
from flatlens.storage import join_path

LATE_AFTER_MICROS = 24 * 3_600_000_000


def feed_stream(
    spark: SparkSession,
    path: str,
    files_per_trigger: int | None = None,
) -> DataFrame:
    """Stream the Parquet files of a feed as they land.

    ``path`` is a folder that receives feed files, or one Parquet file (its
    folder is watched for that name only). The schema is taken from the
    files already there, as file streams need a fixed schema.
    """
    existing = spark.read.parquet(path)
    reader = spark.readStream.schema(existing.schema)
    if files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", files_per_trigger)
    target = path.rstrip("/")
    files = existing.inputFiles()
    if len(files) == 1 and files[0].rstrip("/").endswith(target.split("://")[-1]):
        folder, name = os.path.split(target)
        return reader.option("pathGlobFilter", name).parquet(folder)
    return reader.parquet(path)


def _cleaned(streams: Mapping[str, DataFrame], keep: tuple[str, ...] = ()) -> DataFrame:
    return reduce(
        DataFrame.unionByName,
        [clean_feed(df, FEEDS[name], keep=keep) for name, df in streams.items()],
    )


def _overwrite_each_batch(path: str):
    def write(batch: DataFrame, batch_id: int) -> None:
        batch.write.mode("overwrite").parquet(path)

    return write


def _trigger(writer, every: str | None):
    """Process what is available now and stop, or run every ``every`` (e.g. "5 minutes")."""
    return writer.trigger(availableNow=True) if every is None else writer.trigger(processingTime=every)


def _run(query) -> None:
    query.awaitTermination()
    if query.exception() is not None:
        raise query.exception()


def stream_city_stats(
    spark: SparkSession,
    streams: Mapping[str, DataFrame],
    output_path: str,
    checkpoint: str,
) -> DataFrame:
    """Keep the city report current as feed rows land, every row cleaned on arrival.

    Runs until the rows available now are processed, then returns the report
    as stored. Calling it again with the same checkpoint resumes without
    counting any row twice.
    """
    report = city_stats(_cleaned(streams))
    query = (
        report.writeStream.outputMode("complete")
        .option("checkpointLocation", checkpoint)
        .foreachBatch(_overwrite_each_batch(output_path))
        .trigger(availableNow=True)
        .start()
    )
    _run(query)
    return spark.read.parquet(output_path)


def stream_batch_counts(
    spark: SparkSession,
    streams: Mapping[str, DataFrame],
    output_path: str,
    checkpoint: str,
) -> DataFrame:
    """Per city and batch date: cleaned rows, valid rows and rows that landed late.

    A row is late when it lands more than 24 hours after its batch date began
    (00:00 UTC); late rows still count toward their batch date.
    """
    cleaned = _cleaned(streams, keep=("landed_at",))
    delay = F.unix_micros("landed_at") - F.unix_date("date").cast("bigint") * 86_400_000_000
    counts = cleaned.groupBy("city", F.col("date").alias("data_date")).agg(
        F.count(F.lit(1)).alias("listing_count"),
        F.count_if(is_valid()).alias("valid_count"),
        F.count_if(delay > LATE_AFTER_MICROS).alias("late_count"),
    )
    query = (
        counts.writeStream.outputMode("complete")
        .option("checkpointLocation", checkpoint)
        .foreachBatch(_overwrite_each_batch(output_path))
        .trigger(availableNow=True)
        .start()
    )
    _run(query)
    return spark.read.parquet(output_path)


def stream_quarantine_invalid(
    spark: SparkSession,
    streams: Mapping[str, DataFrame],
    quarantine_path: str,
    checkpoint: str,
) -> DataFrame:
    """Set aside, as their own table, the cleaned rows that staging would drop.

    Each row keeps the twelve listing columns plus the first reason it fails
    (price_missing, price_not_positive, area_missing, area_not_positive).
    """
    rejected = (
        _cleaned(streams)
        .select(*LISTING_COLUMNS, invalid_reason().alias("reason"))
        .where(F.col("reason").isNotNull())
    )
    query = (
        rejected.writeStream.format("parquet")
        .outputMode("append")
        .option("checkpointLocation", checkpoint)
        .partitionBy("date")
        .trigger(availableNow=True)
        .start(quarantine_path)
    )
    _run(query)
    stored = spark.read.schema(rejected.schema).parquet(quarantine_path)
    return stored.select(*LISTING_COLUMNS, "reason")


def append_each_batch(spark: SparkSession, history_path: str, checkpoint: str):
    """A ``foreachBatch`` function that appends every micro-batch to the history exactly once.

    A batch is first written to the folder ``pending`` of the checkpoint, then
    appended with its name in the extra column ``load_tag``. Only the first batch
    of a run can be a repeated one. If the history already has rows of it, the
    append was interrupted, and only those pending rows that are missing follow.
    """
    pending = join_path(checkpoint, "pending")
    started = []

    def write(batch: DataFrame, batch_id: int) -> None:
        tag = f"{checkpoint}#{batch_id}"
        interrupted = not started and has_load(spark, history_path, tag)
        started.append(batch_id)
        if not interrupted:
            conform_listings(batch).write.mode("overwrite").parquet(pending)
        rows = spark.read.schema(HISTORY_READ_SCHEMA).parquet(pending)
        if interrupted:
            rows = rows.exceptAll(read_listings(spark, history_path, tag=tag))
        load_listings(rows, history_path, mode="append", tag=tag)

    return write


def stream_feed_load(
    spark: SparkSession,
    streams: Mapping[str, DataFrame],
    history_path: str,
    checkpoint: str,
    every: str | None = None,
) -> None:
    """Clean feed rows as they land and append them to the date-partitioned history.

    Late rows are appended to their batch date like any other. Progress is
    kept in ``checkpoint``; each micro-batch is appended once even if the
    query stops and restarts mid-batch. By default the rows available now
    are processed and the call returns; with ``every`` (a processing-time
    interval such as "5 minutes") the loader keeps running.
    """
    writer = (
        _cleaned(streams)
        .writeStream.option("checkpointLocation", checkpoint)
        .foreachBatch(append_each_batch(spark, history_path, checkpoint))
    )
    _run(_trigger(writer, every).start())
