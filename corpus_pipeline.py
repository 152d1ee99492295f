"""From raw documents to packed training sequences, stage by stage.

Each stage takes the documents that the one before it kept and writes what it
keeps, so a failed run can go on from the last finished stage.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from flatlens.llm import decontamination, exact, language, queries, simhash
from flatlens.llm.tables import saved


def known_language(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drops documents without any letter, whose language cannot be told, and fills in ``lang`` where it is missing."""
    # Texts are in one column only, as rows wait in memory for their language.
    others = F.struct(*[c for c in docs.columns if c != "text"])
    found = queries.with_language(docs.select(others.alias("row"), "text"), docs)
    # As the output of a generator, the language is found once for both the filter and the column.
    found = found.select("row", "text", F.inline(F.array("detected"))).where(F.col("lang_pred") != language.UNDETERMINED)
    value = lambda name: F.col("text") if name == "text" else F.col("row").getField(name)
    told = F.coalesce(value("lang"), "lang_pred")
    return found.select(*[(told if name == "lang" else value(name)).alias(name) for name in docs.columns])


def exact_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keeps one document of each group of equal texts."""
    return exact.drop_duplicates(docs)


def near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keeps one document of each group whose SimHash fingerprints are linked."""
    return simhash.drop_near_duplicates(docs, queries.SHINGLE_WORDS, queries.RADIUS)


def benchmark_free(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drops documents that hold a benchmark item."""
    return decontamination.drop_contaminated(docs, queries.table(spark, sf_dir, "benchmark"))


def packed(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Packs what is left into training sequences, one row per piece of a document."""
    return queries.packed(docs)


STAGES = [
    ("language", known_language),
    ("exact duplicates", exact_copies),
    ("near duplicates", near_copies),
    ("benchmark decontamination", benchmark_free),
    ("packing", packed),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All stages in order, each reading the table that the one before it wrote."""
    docs = queries.table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = saved(stage(spark, docs, sf_dir), name.replace(" ", "_"))
    return docs
