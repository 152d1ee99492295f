"""Exact deduplication: equal texts found by a 128-bit hash and confirmed byte by byte."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from flatlens.llm.tables import SPACES, saved, without


def normalised(text: Column) -> Column:
    """The text with every run of ASCII white space replaced by one space; NULL is empty."""
    return F.regexp_replace(F.coalesce(text, F.lit("")), SPACES, " ")


def duplicate_groups(
    docs: DataFrame,
    id_col: str = "doc_id",
    text_col: str = "text",
    digest: Callable[[Column], Column] = F.md5,
) -> DataFrame:
    """One row per document: ``keep_id``, ``group_size``, ``kept`` and ``text_sha256``.

    Texts are equal when :func:`normalised` gives the same bytes. The texts are
    grouped by hash and bytes together, so texts whose hashes collide stay
    apart, and copies are counted before the shuffle: a task sends each text
    once, however often it occurs. Documents then find their group by hash and
    SHA-256, without their text.

    The smallest id of a group stays. Rows that repeat that very id are all
    marked as kept; rows without an id are kept only if the whole group has
    none. Other columns of ``docs`` are ignored.
    """
    body = normalised(F.col(text_col))
    texts = docs.select(F.col(id_col).alias("id"), digest(body).alias("hash"), body.alias("body"))
    groups = (
        texts.groupBy("hash", "body")
        .agg(F.min("id").alias("keep_id"), F.count("*").alias("group_size"))
        .select("hash", F.sha2("body", 256).alias("text_sha256"), "keep_id", "group_size")
    )
    members = texts.select("id", "hash", F.sha2("body", 256).alias("text_sha256"))
    return members.join(groups, ["hash", "text_sha256"]).select(
        F.col("id").alias(id_col),
        "keep_id",
        "group_size",
        F.col("id").eqNullSafe(F.col("keep_id")).alias("kept"),
        "text_sha256",
    )


def drop_duplicates(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``docs`` with one document of each group of equal texts, all columns unchanged.

    Rows without an id always stay. Of rows that repeat an id and its text, one stays.
    """
    copies = duplicate_groups(docs, id_col, text_col).where(~F.col("kept"))
    kept = without(docs, saved(copies.select(id_col), "text_copies"), id_col)
    repeated = docs.where(F.col(id_col).isNotNull()).groupBy(id_col).count().where("count > 1")
    repeated = saved(repeated.select(id_col), "repeated_ids")
    if repeated.isEmpty():
        return kept
    again = kept.join(repeated, id_col, "left_semi").select(*docs.columns)
    single = again.groupBy(id_col, normalised(F.col(text_col))).agg(F.min_by(F.struct(*docs.columns), F.xxhash64(*docs.columns)).alias("row"))
    return without(kept, repeated, id_col).unionByName(single.select("row.*"))
