"""flatlens: apartment-listing analytics on Apache Spark.

Raw city feeds arrive as text in each city's own column names. flatlens cleans
them into one typed listing table priced in US dollars, keeps dated batches as
a date-partitioned Parquet history, and builds market analytics from it:
city and room reports, neighborhood rankings, monthly marts with
month-over-month changes, data-quality audits and streaming loaders.

Every transformation is a plain ``DataFrame -> DataFrame`` function built from
Spark's own column expressions, so Catalyst can prune, push down and
whole-stage-compile the plans. I/O lives in :mod:`flatlens.sources`, jobs that
write tables in :mod:`flatlens.plans`, and streaming loaders in
:mod:`flatlens.streaming`.
"""

__version__ = "0.1.0"
