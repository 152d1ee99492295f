"""Jobs that read sources, run operators and write tables.

* :func:`run_cleaning` -- three landed CSV feeds of one date to one processed batch.
* :func:`run_reports` -- processed listings to the three market reports.
* :func:`run_load` -- one date's feeds landed, cleaned and loaded into the history.
* :func:`import_files` -- one downloaded CSV per city landed, cleaned and appended to the history.
* :func:`backfill_history` -- every feed date loaded, resumable and idempotent.
* :func:`build_marts` -- staging and the four monthly marts from the whole history.
* :func:`refresh_marts` -- the marts brought up to date for changed batch dates only.
* :func:`compact_history` -- the history rewritten into clustered date partitions.
* :func:`land_raw_feeds` -- every feed date landed as headed CSV under raw/<date>/.
"""

from __future__ import annotations

import argparse
from collections.abc import Iterable, Mapping
from concurrent.futures import ThreadPoolExecutor
from datetime import date as Date
from functools import reduce

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField, StructType

from flatlens.functions import month_start
from flatlens.operators.cleaning import FEEDS, at_rates, clean_all, clean_feed, project_batch
from flatlens.operators.cube import (
    MARTS_FROM_CUBE,
    city_stats_from_cube,
    monthly_cube,
    neighborhood_stats_from_cube,
    report_cube,
    room_stats_from_cube,
)
from flatlens.operators.mart_changes import month_changes
from flatlens.operators.marts import (
    PRICE_ANALYSIS_COLUMNS,
    building_type_analysis,
    previous_month_price,
    price_analysis,
    room_price_comparison,
    time_series,
)
from flatlens.operators.reports import city_stats, order_report, room_stats, top_neighborhoods, top_of
from flatlens.operators.staging import stage_listings
from flatlens.schema import HISTORY_READ_SCHEMA, LISTING_COLUMNS
from flatlens.sources.feeds import land_raw, read_batch, read_feed
from flatlens.sources.tables import (
    LOAD_TAG,
    load_listings,
    read_listings,
    read_processed,
    write_clustered,
    write_mart,
    write_processed,
    write_reports,
)
from flatlens.storage import checkpoint_root, join_path, work_path

CITIES = ("tbilisi", "yerevan", "baku")

# Each mart and the columns its files are clustered by (after the month).
MART_CLUSTER_KEYS = {
    "price_analysis": ("city", "neighborhood"),
    "time_series": ("city",),
    "room_price_comparison": ("city", "rooms"),
    "building_type_analysis": ("city", "building_type"),
}

# The columns that identify a mart's row within its month.
MART_KEYS = {
    "price_analysis": ("city", "neighborhood", "country", "building_type"),
    "time_series": ("city", "country", "building_type"),
    "room_price_comparison": ("city", "rooms"),
    "building_type_analysis": ("city", "country", "building_type"),
}

MART_BUILDERS = {
    "price_analysis": price_analysis,
    "time_series": time_series,
    "room_price_comparison": room_price_comparison,
    "building_type_analysis": building_type_analysis,
}


class MissingFeedError(RuntimeError):
    """A city feed has no rows for the batch date being cleaned."""


def _date(d: Date | str):
    return F.lit(str(d)).cast("date")


def _count_rows(spark: SparkSession, paths: Mapping[str, str], label: str) -> DataFrame:
    """One row per written table: its name and its row count, read back from storage."""
    parts = [
        spark.read.schema("city string").parquet(path).agg(F.count(F.lit(1)).alias("rows")).select(
            F.lit(name).alias(label), "rows"
        )
        for name, path in paths.items()
    ]
    return reduce(DataFrame.unionByName, parts)


# --- cleaning ---------------------------------------------------------------


def feeds_for_date(feeds: Mapping[str, DataFrame], data_date: Date | str) -> dict[str, DataFrame]:
    """Each feed's rows of one batch date; every city must have at least one row."""
    out = {}
    for name in CITIES:
        if name not in feeds:
            raise MissingFeedError(f"no {name} feed given")
        day = feeds[name].where(F.col("data_date") == _date(data_date))
        if not day.limit(1).collect():
            raise MissingFeedError(f"the {name} feed has no rows for {data_date}")
        out[name] = day
    return out


def clean_batch(feeds: Mapping[str, DataFrame], data_date: Date | str) -> DataFrame:
    """The cleaned union of one batch date's three feeds, repeated rows kept.

    Fails before any work if a city delivered nothing for the date.
    """
    return clean_all(feeds_for_date(feeds, data_date))


def run_cleaning(
    spark: SparkSession,
    data_date: Date | str,
    input_path: str,
    output_path: str,
    rates: Mapping[str, float] | None = None,
) -> None:
    """Clean the three landed CSV feeds of one date into one processed Parquet batch.

    ``input_path`` is the landing root holding raw/<date>/ style folders. ``rates``
    gives US dollars per unit of a currency where they differ from the usual ones.
    A missing feed fails the job before anything is written; the output
    replaces earlier output for the batch.
    """
    parts = [
        clean_feed(read_batch(spark, input_path, FEEDS[c].city, data_date), at_rates(FEEDS[c], rates), data_date)
        for c in CITIES
    ]
    write_processed(reduce(DataFrame.unionByName, parts), output_path)


def latest_complete_date(feeds: Mapping[str, DataFrame]):
    """The latest batch date on which all three feeds delivered rows (None if none)."""
    per_feed = [
        feeds[name].select("data_date").distinct().withColumn("_feed", F.lit(name)) for name in CITIES
    ]
    row = (
        reduce(DataFrame.unionByName, per_feed)
        .groupBy("data_date")
        .agg(F.count_distinct("_feed").alias("_n"))
        .where(F.col("_n") == len(CITIES))
        .agg(F.max("data_date").alias("d"))
        .first()
    )
    return row["d"] if row else None


# --- reports ------------------------------------------------------------------


def build_reports(listings: DataFrame) -> dict[str, DataFrame]:
    """The three reports over unfiltered listings, in their output order."""
    return {
        "city_stats": city_stats(listings),
        "room_stats": order_report(room_stats(listings), "city", "rooms"),
        "top_neighborhoods": top_neighborhoods(listings),
    }


def reports_from_cube(cube: DataFrame) -> dict[str, DataFrame]:
    """The three reports rolled up from :func:`report_cube` output, in their output order."""
    return {
        "city_stats": city_stats_from_cube(cube),
        "room_stats": order_report(room_stats_from_cube(cube), "city", "rooms"),
        "top_neighborhoods": top_of(neighborhood_stats_from_cube(cube)),
    }


def run_reports(spark: SparkSession, input_path: str, output_path: str) -> DataFrame:
    """Write city_stats, room_stats and top_neighborhoods from processed listings.

    The listings are scanned once: they are aggregated into the report cube
    (per city, neighborhood and room count, exact partial sums), checkpointed,
    and the three reports roll up from it with the same values as computed
    row by row. Each report replaces its earlier output under
    ``output_path``. Returns one row per report with the number of rows
    written.
    """
    checkpoint_root(spark)
    listings = read_processed(spark, input_path).select(*LISTING_COLUMNS)
    reports = reports_from_cube(report_cube(listings).checkpoint(eager=True))
    write_reports(reports, output_path)
    return _count_rows(spark, {n: join_path(output_path, n) for n in reports}, "report")


# --- loading ----------------------------------------------------------------------


def run_load(
    spark: SparkSession,
    feeds: Mapping[str, DataFrame],
    history_path: str,
    raw_root: str,
    data_date: Date | str,
    mode: str = "append",
) -> None:
    """Land, clean and load one batch date into the listing history.

    Each city's rows of the date are landed as a headed CSV under
    ``raw_root``/<date>/ (missing-value tokens written as empty fields),
    read back, cleaned and conformed, then appended to or swapped into the
    date partition of the history. A row without a city rejects the load and
    leaves the history as it was.
    """
    day = feeds_for_date(feeds, data_date)
    cleaned = []
    for name in CITIES:
        spec = FEEDS[name]
        land_raw(day[name], raw_root, spec.city, data_date)
        cleaned.append(clean_feed(read_batch(spark, raw_root, spec.city, data_date), spec, data_date))
    load_listings(reduce(DataFrame.unionByName, cleaned), history_path, mode)


def load_processed(
    spark: SparkSession, processed_path: str, history_path: str, data_date: Date | str, mode: str = "append"
) -> None:
    """Load a processed batch into the history as it is, under its batch date."""
    load_listings(project_batch(read_processed(spark, processed_path), data_date), history_path, mode)


def import_files(
    spark: SparkSession,
    files: Mapping[str, str],
    data_date: Date | str,
    raw_root: str,
    processed_root: str,
    history_path: str,
    rates: Mapping[str, float] | None = None,
) -> None:
    """Take one downloaded CSV per city, with the headers of its source, into the listing history.

    Each file is landed under ``raw_root``/<date>/ with its city added, the three are
    cleaned at the given ``rates`` into ``processed_root``/<date>/, and that batch is
    appended to the history. A missing file stops the import before anything is written;
    a failure later on leaves the history as it was, since the append comes last.
    """
    found = {}
    for name in CITIES:
        try:
            found[name] = read_feed(spark, files[name], multi_line=True)
        except (KeyError, AnalysisException) as error:
            raise MissingFeedError(f"there is no {name} file to import") from error
    for name, feed in found.items():
        land_raw(feed, raw_root, FEEDS[name].city, data_date)
    processed = join_path(processed_root, str(data_date))
    run_cleaning(spark, data_date, raw_root, processed, rates)
    load_processed(spark, processed, history_path, data_date)


_PROGRESS_SCHEMA = "date date, rows bigint, content decimal(38,0)"


def _contents(df: DataFrame, date_col: str) -> DataFrame:
    """Per date, the number of rows and a checksum of them that ignores their order."""
    values = F.xxhash64(*df.columns, *[F.isnull(c) for c in df.columns])
    return df.groupBy(F.col(date_col).alias("date")).agg(
        F.count(F.lit(1)).alias("rows"), F.sum(values.cast("decimal(38,0)")).cast("decimal(38,0)").alias("content")
    )


def _stage_by_date(df: DataFrame, path: str) -> DataFrame:
    """``df`` rewritten with one folder per batch date, each in few files, and read back."""
    df.repartitionByRange("data_date", F.rand(17)).write.partitionBy("data_date").parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def backfill_history(
    spark: SparkSession,
    feeds: Mapping[str, DataFrame],
    history_path: str,
    progress_path: str,
    dates_per_job: int = 8,
) -> list:
    """Load every batch date found in the feeds into the history, in replace mode.

    The feeds are first restaged once, partitioned by batch date, in the
    shared checkpoint folder, so each group reads only its own dates' rows.
    Dates go in groups of ``dates_per_job``; each group is one job that swaps
    in its date partitions at commit, after which the group's dates are
    appended to the progress table at ``progress_path``, with the number of their
    feed rows and a checksum. A later run skips dates whose feed rows are still
    those last recorded and loads the others again, so rows that land late are
    not lost. Since every load replaces its partitions, rerunning a group that
    was written but not yet recorded changes nothing. Dates on which only some
    cities delivered rows load the rows they have; history dates that no feed
    carries are left untouched. Returns the dates loaded by this run.
    """
    staging = work_path(spark, "backfill")
    staged = {name: _stage_by_date(df, join_path(staging, name)) for name, df in feeds.items()}
    found = reduce(DataFrame.unionByName, [_contents(df, "data_date") for df in staged.values()])
    found = found.groupBy("date").agg(F.sum("rows").alias("rows"), F.sum("content").alias("content"))
    found = {r["date"]: (r["rows"], r["content"]) for r in found.collect()}
    try:
        progress = spark.read.schema(f"{_PROGRESS_SCHEMA}, recorded_at timestamp").parquet(progress_path)
        last = progress.groupBy("date").agg(F.max_by(F.struct("rows", "content"), "recorded_at").alias("last"))
        done = {r["date"]: tuple(r["last"]) for r in last.collect()}
    except AnalysisException:  # no progress recorded yet: the table does not exist
        done = {}
    pending = sorted(d for d, content in found.items() if done.get(d) != content)
    for i in range(0, len(pending), dates_per_job):
        group = pending[i : i + dates_per_job]
        chosen = {
            name: df.where(F.col("data_date").isin([_date(d) for d in group]))
            for name, df in staged.items()
        }
        load_listings(clean_all(chosen), history_path, mode="replace")
        loaded = spark.createDataFrame([(d, *found[d]) for d in group], _PROGRESS_SCHEMA)
        loaded.withColumn("recorded_at", F.current_timestamp()).write.mode("append").parquet(progress_path)
    return pending


# --- marts ------------------------------------------------------------------------


def build_marts(spark: SparkSession, history_path: str, marts_root: str) -> DataFrame:
    """Rebuild staging and the four monthly marts from the whole history.

    The history is scanned and shuffled once: staged rows are aggregated into
    the monthly cube of exact partial sums, checkpointed to the shared
    checkpoint folder, and each mart is rolled up from it. Each mart replaces
    its previous build, partitioned by month and clustered by its keys.
    Returns one row per mart with the number of rows written.
    """
    checkpoint_root(spark)
    staged = stage_listings(read_listings(spark, history_path))
    cube = monthly_cube(staged).checkpoint(eager=True)
    paths = {}
    for name, build in MARTS_FROM_CUBE.items():
        path = join_path(marts_root, name)
        write_mart(build(cube), path, MART_CLUSTER_KEYS[name])
        paths[name] = path
    return _count_rows(spark, paths, "mart")


def _months(dates: Iterable[Date | str]) -> list[str]:
    return sorted({str(d)[:7] + "-01" for d in dates})


def _month_end(month: str) -> Date:
    first = Date.fromisoformat(month)
    following = Date(first.year + first.month // 12, first.month % 12 + 1, 1)
    return Date.fromordinal(following.toordinal() - 1)


_AUDIT_SCHEMA = """date date, rows_before bigint, rows_after bigint, added bigint, removed bigint, changed bigint,
    rewritten boolean"""


def _replace_changed_months(name: str, rows: DataFrame, stored: DataFrame, path: str) -> list:
    """Makes the months of ``stored``, a part of the mart at ``path``, hold exactly ``rows``.

    Months that already do are left untouched. A month without rows any more
    keeps an empty file. Returns how each month changed.
    """
    spark = rows.sparkSession
    changes = month_changes(stored, rows, MART_KEYS[name]).collect()
    changed = [_date(r["date"]) for r in changes if r["rewritten"] and r["rows_after"]]
    if changed:
        write_mart(rows.where(F.col("date").isin(changed)), path, MART_CLUSTER_KEYS[name], months=True)
    for month in (r["date"] for r in changes if not r["rows_after"]):
        none = spark.createDataFrame([], rows.drop("date").schema)
        none.write.mode("overwrite").parquet(join_path(path, f"date={month}"))
    return changes


def refresh_marts(
    spark: SparkSession,
    history_path: str,
    marts_root: str,
    dates: Iterable[Date | str],
    audit_path: str | None = None,
) -> DataFrame:
    """Bring the four marts up to date after some batch dates changed.

    Only the months of ``dates`` are recomputed from the history (partition
    pruning reads just those dates' folders, aggregated once into the
    monthly cube that all four marts roll up from), and only month partitions
    whose rows change are rewritten. For ``price_analysis`` a changed month
    can also change the previous-month figures of a later month: the series
    are re-lagged over the mart's own monthly rows, compared with what is
    stored, and every month with a differing row is rewritten too. Months whose
    rows are all gone are emptied. A rerun with the same dates writes nothing.
    Returns one row per mart with its total row count. With ``audit_path``, a
    table there gets one row per mart and month: the columns of
    :func:`month_changes`, ``mart`` and ``refreshed_at``.
    """
    months = _months(dates)
    paths = {name: join_path(marts_root, name) for name in MART_BUILDERS}
    if not months:
        return _count_rows(spark, paths, "mart")
    month_values = [F.lit(m).cast("date") for m in months]
    history = read_listings(spark, history_path, start=months[0], end=_month_end(months[-1])).where(
        month_start("date").isin(month_values)
    )
    checkpoint_root(spark)
    cube = monthly_cube(stage_listings(history)).checkpoint(eager=True)

    def stored(name: str, rows: DataFrame) -> DataFrame:
        return spark.read.schema(rows.schema).parquet(paths[name]).select(*rows.columns)

    audit = {}
    for name in ("time_series", "room_price_comparison", "building_type_analysis"):
        rows = MARTS_FROM_CUBE[name](cube)
        before = stored(name, rows)
        others = before.where(~F.col("date").isin(month_values)).groupBy("date").count().collect()
        before = before.where(F.col("date").isin(month_values))
        audit[name] = _replace_changed_months(name, rows, before, paths[name])
        audit[name] += [(r["date"], r["count"], r["count"], 0, 0, 0, False) for r in others]

    fresh = MARTS_FROM_CUBE["price_analysis"](cube).select(*PRICE_ANALYSIS_COLUMNS)
    before = stored("price_analysis", fresh)
    lagged = ("prev_month_avg_price", "price_change_pct")
    monthly = before.where(~F.col("date").isin(month_values)).unionByName(fresh).drop(*lagged)
    # The mart is read and replaced: cut the lineage first.
    rows = previous_month_price(monthly).select(*PRICE_ANALYSIS_COLUMNS).checkpoint(eager=True)
    audit["price_analysis"] = _replace_changed_months("price_analysis", rows, before, paths["price_analysis"])
    if audit_path:
        months = [(name, *month) for name, changes in audit.items() for month in changes]
        changes = spark.createDataFrame(months, f"mart string, {_AUDIT_SCHEMA}").coalesce(1)
        changes.withColumn("refreshed_at", F.current_timestamp()).write.mode("append").parquet(audit_path)
    return _count_rows(spark, paths, "mart")


# --- layout -----------------------------------------------------------------------


def compact_history(spark: SparkSession, source_path: str, target_path: str) -> None:
    """Rewrite the history into one folder per date with rows ordered by city, then neighborhood.

    Rows are range-partitioned on (date, city, neighborhood) so each date's
    files hold disjoint, ordered key ranges, then sorted inside each file. Every
    date partition is swapped in only when the whole job commits. Compacting
    in place checkpoints the rows first so the job never reads files it is
    replacing. The rows as a multiset are unchanged; so are the names of their
    loads, by which an interrupted stream finds what it has already appended.
    """
    rows = spark.read.schema(StructType([*HISTORY_READ_SCHEMA, LOAD_TAG])).parquet(source_path)
    if source_path.rstrip("/") == target_path.rstrip("/"):
        checkpoint_root(spark)
        rows = rows.checkpoint(eager=True)
    write_clustered(
        rows,
        target_path,
        partition_by="date",
        cluster_by=("city", "neighborhood"),
        mode="overwrite",
        dynamic=True,
        global_order=True,
    )


def land_raw_feeds(
    spark: SparkSession,
    feeds: Mapping[str, DataFrame],
    raw_root: str,
    parallel_jobs: int = 8,
) -> DataFrame:
    """Land every city's feed for every batch date as raw/<date>/<city>_apartments_<date>.csv.

    Each feed is read once and restaged, partitioned by batch date, in the
    shared checkpoint folder; each landing then reads only its own date's
    partition. Total I/O is two passes over the feeds however many dates
    there are, instead of one pass per date. Landings are submitted
    concurrently; each replaces an earlier landing of the same date. Returns
    one row per city and date with the number of data rows written, counted
    from the landed files.
    """
    staging = work_path(spark, "landing")
    work = []
    for name in CITIES:
        if name not in feeds:
            continue
        staged = _stage_by_date(feeds[name], join_path(staging, name))
        for r in staged.select("data_date").distinct().collect():
            work.append((name, staged, r["data_date"]))

    def land(item):
        name, staged, d = item
        land_raw(staged.where(F.col("data_date") == _date(d)), raw_root, FEEDS[name].city, d)

    with ThreadPoolExecutor(max_workers=parallel_jobs) as pool:
        list(pool.map(land, work))

    landed = (
        spark.read.option("header", True)
        .option("escape", '"')
        .option("multiLine", True)
        .schema(StructType([StructField("_any", StringType())]))
        .csv(join_path(raw_root, "*", "*_apartments_*.csv"))
        .select(F.input_file_name().alias("_file"))
    )
    parsed = F.regexp_extract("_file", r"/([a-z]+)_apartments_(\d{4}-\d{2}-\d{2})\.csv/", 1)
    day = F.regexp_extract("_file", r"/([a-z]+)_apartments_(\d{4}-\d{2}-\d{2})\.csv/", 2)
    return (
        landed.select(F.initcap(parsed).alias("city"), day.cast("date").alias("data_date"))
        .groupBy("city", "data_date")
        .agg(F.count(F.lit(1)).alias("rows"))
    )


def _feed_args(parser: argparse.ArgumentParser) -> None:
    for name in CITIES:
        parser.add_argument(f"--{name}", required=True, help=f"Parquet table of the raw {name} feed")


def _feeds(spark: SparkSession, args) -> dict[str, DataFrame]:
    return {name: spark.read.parquet(getattr(args, name)) for name in CITIES}


def main(argv: list[str] | None = None) -> None:
    """Command line for spark-submit: ``jobs.py <job> --option value ...``."""
    parser = argparse.ArgumentParser(prog="flatlens")
    sub = parser.add_subparsers(dest="job", required=True)
    p = sub.add_parser("land", help="land every feed date as headed CSV under raw/<date>/")
    _feed_args(p)
    p.add_argument("--raw_path", required=True)
    p = sub.add_parser("clean", help="landed CSV feeds of one date -> processed batch")
    p.add_argument("--data_date", required=True)
    p.add_argument("--input_path", required=True)
    p.add_argument("--output_path", required=True)
    p = sub.add_parser("load", help="land, clean and load one date into the history")
    _feed_args(p)
    p.add_argument("--data_date", required=True)
    p.add_argument("--history_path", required=True)
    p.add_argument("--raw_path", required=True)
    p.add_argument("--mode", choices=("append", "replace"), default="append")
    p = sub.add_parser("import", help="one downloaded CSV per city -> landed, cleaned, appended to the history")
    for name in CITIES:
        p.add_argument(f"--{name}", required=True, help=f"CSV file of {name} with the headers of its source")
    p.add_argument("--data_date", required=True)
    p.add_argument("--raw_path", required=True)
    p.add_argument("--processed_path", required=True)
    p.add_argument("--history_path", required=True)
    for name in ("tbilisi", "baku"):
        usual = FEEDS[name]
        p.add_argument(f"--{usual.currency.lower()}_rate", type=float, default=usual.rate, help=f"US dollars per {usual.currency}")
    p = sub.add_parser("load-processed", help="append a processed batch to the history")
    p.add_argument("--data_date", required=True)
    p.add_argument("--input_path", required=True)
    p.add_argument("--history_path", required=True)
    p.add_argument("--mode", choices=("append", "replace"), default="append")
    p = sub.add_parser("backfill", help="load every feed date into the history, resumably")
    _feed_args(p)
    p.add_argument("--history_path", required=True)
    p.add_argument("--progress_path", required=True)
    p.add_argument("--dates_per_job", type=int, default=8)
    p = sub.add_parser("reports", help="processed listings -> three reports")
    p.add_argument("--input_path", required=True)
    p.add_argument("--output_path", required=True)
    p = sub.add_parser("marts", help="listing history -> four monthly marts")
    p.add_argument("--history_path", required=True)
    p.add_argument("--marts_path", required=True)
    p = sub.add_parser("refresh", help="update the marts for changed batch dates")
    p.add_argument("--history_path", required=True)
    p.add_argument("--marts_path", required=True)
    p.add_argument("--dates", required=True, help="comma-separated YYYY-MM-DD batch dates")
    p.add_argument("--audit_path", help="table that gets what changed per mart and month")
    p = sub.add_parser("compact", help="rewrite the history clustered by date, city, neighborhood")
    p.add_argument("--source_path", required=True)
    p.add_argument("--target_path", required=True)
    p = sub.add_parser("stream-load", help="append landed CSV feed rows to the history as they arrive")
    p.add_argument("--raw_path", required=True)
    p.add_argument("--history_path", required=True)
    p.add_argument("--checkpoint_path", required=True)
    p.add_argument("--every", default=None, help='keep running, e.g. "5 minutes"; default: drain and stop')
    p = sub.add_parser("sql", help="run a SQL statement over the tables of a folder and write its result")
    p.add_argument("--statement", required=True, help="reads apartment_prices, staged_listings, ... by name")
    p.add_argument("--tables_path", required=True, help="folder holding <table>.parquet")
    p.add_argument("--output_path", required=True)
    p = sub.add_parser("query", help="run a named query over a tables folder and write its result")
    p.add_argument("--name", required=True, help="a function of flatlens.plans.catalog, e.g. city_stats")
    p.add_argument("--tables_path", required=True, help="folder holding <table>.parquet")
    p.add_argument("--output_path", required=True)
    args = parser.parse_args(argv)

    spark = SparkSession.builder.appName(f"flatlens {args.job}").getOrCreate()
    if args.job == "land":
        land_raw_feeds(spark, _feeds(spark, args), args.raw_path).show()
    elif args.job == "clean":
        run_cleaning(spark, args.data_date, args.input_path, args.output_path)
    elif args.job == "load":
        run_load(spark, _feeds(spark, args), args.history_path, args.raw_path, args.data_date, args.mode)
    elif args.job == "import":
        files = {name: getattr(args, name) for name in CITIES}
        rates = {"GEL": args.gel_rate, "AZM": args.azm_rate}
        import_files(spark, files, args.data_date, args.raw_path, args.processed_path, args.history_path, rates)
    elif args.job == "load-processed":
        load_processed(spark, args.input_path, args.history_path, args.data_date, args.mode)
    elif args.job == "backfill":
        loaded = backfill_history(
            spark, _feeds(spark, args), args.history_path, args.progress_path, args.dates_per_job
        )
        print(f"loaded {len(loaded)} batch dates")
    elif args.job == "reports":
        run_reports(spark, args.input_path, args.output_path).show()
    elif args.job == "marts":
        build_marts(spark, args.history_path, args.marts_path).show()
    elif args.job == "refresh":
        dates = [d.strip() for d in args.dates.split(",") if d.strip()]
        refresh_marts(spark, args.history_path, args.marts_path, dates, args.audit_path).show()
    elif args.job == "stream-load":
        from flatlens.sources.feeds import landed_columns, landed_feed_stream
        from flatlens.streaming.feeds import stream_feed_load

        live = {}
        for name in CITIES:
            city = FEEDS[name].city
            columns = landed_columns(spark, args.raw_path, city)
            live[name] = landed_feed_stream(spark, args.raw_path, city, columns)
        stream_feed_load(spark, live, args.history_path, args.checkpoint_path, args.every)
    elif args.job == "sql":
        from flatlens.plans import catalog

        catalog.sql(spark, args.tables_path, args.statement).write.mode("overwrite").parquet(args.output_path)
    elif args.job == "query":
        from flatlens.plans import catalog

        run_query = getattr(catalog, args.name, None)
        if run_query is None or args.name.startswith("_"):
            raise SystemExit(f"no query named {args.name!r}")
        run_query(spark, args.tables_path).write.mode("overwrite").parquet(args.output_path)
    else:
        compact_history(spark, args.source_path, args.target_path)


if __name__ == "__main__":
    main()
