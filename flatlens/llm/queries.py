"""The corpus operators applied to a folder of tables, with the settings used in production.

Every function takes a SparkSession and ``root``, a folder with the tables
``documents``, ``pages`` and ``benchmark`` as ``<name>.parquet``. Vocabularies are
read from the folder that the environment variable ``TOKENIZER_DIR`` names.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from flatlens.llm import (
    decontamination, exact, hosts, language, licenses, packing, pii, repeats, runs, simhash, suffix_tree, token_files,
)
from flatlens.llm.tables import remainder
from flatlens.llm.tokens import tokenizer_file
from flatlens.storage import join_path, work_path

TOKENIZER = "word_bpe_49k.json"
PIECES = "piece_bpe_32k.model"
SEQUENCE_TOKENS = 4096
SHINGLE_WORDS, RADIUS = 4, 4
REPEATED_WORDS = 35
RULES = [
    ("com", "/", "allow"),
    ("example.com", "/en/", "block"),
    ("www.example.com", "/en/", "allow"),
    ("net", "/es/", "block"),
    ("net", "/fr/", "block"),
]
#: Wordings of license notices that are counted wherever they stand unchanged.
PLAIN_NOTICES = ["under the mit license", "apache license version 2", "cc by nc"]


def table(spark: SparkSession, root: str, name: str) -> DataFrame:
    return spark.read.parquet(join_path(root, f"{name}.parquet"))


def vocabulary_path(name: str) -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def with_language(docs: DataFrame, labelled: DataFrame) -> DataFrame:
    """``docs`` with the struct ``detected``, learned from the labelled documents."""
    pieces = language.vocabulary(vocabulary_path(PIECES))
    languages, chance = language.fit(labelled, pieces)
    found = language.detect(F.col("text"), languages, pieces, chance, docs.sparkSession)
    return docs.withColumn("detected", found)


def document_languages(spark: SparkSession, root: str) -> DataFrame:
    """The language of every document; a third of them is held out from learning."""
    docs = table(spark, root, "documents")
    held_out = remainder("doc_id", 3) == 1
    found = with_language(docs.select("doc_id", "text"), docs.where(~held_out))
    return found.select("doc_id", held_out.alias("held_out"), "detected.lang_pred", "detected.score")


def packed_documents(spark: SparkSession, root: str) -> DataFrame:
    """Where every document's tokens lie in training sequences of 4096 tokens."""
    return packed(table(spark, root, "documents"))


def packed(docs: DataFrame) -> DataFrame:
    pieces = packing.pack(docs, tokenizer_file(docs.sparkSession, vocabulary_path(TOKENIZER)), SEQUENCE_TOKENS)
    length = (F.octet_length("ids") / 4).cast("bigint")
    return pieces.select(
        "doc_id", "start", length.alias("length"), F.crc32("ids").alias("ids_crc32"), "doc_tokens", "sequence_id", "offset"
    )


def document_scores(spark: SparkSession, root: str) -> DataFrame:
    """Language-model scores of every document; a fifth of them is held out from learning."""
    docs = table(spark, root, "documents")
    held_out = remainder("doc_id", 5) == 1
    scores = suffix_tree.score_texts(docs, ~held_out)
    return scores.select("doc_id", held_out.alias("held_out"), "n_tokens", "n_known", "train_tokens", "base_score", "score", "word_score")


def document_tokens(spark: SparkSession, root: str) -> DataFrame:
    """Every document's tokens written to compressed token files and read back."""
    path = work_path(spark, "token_files")
    tokenizer = tokenizer_file(spark, vocabulary_path(TOKENIZER))
    token_files.write_token_files(table(spark, root, "documents"), path, tokenizer)
    tokens = (F.octet_length("ids") / 4).cast("bigint")
    read = token_files.read_token_files(spark, path)
    return read.select("doc_id", "start", tokens.alias("n_tokens"), F.crc32("ids").alias("ids_crc32"))


def documents_without_repeats(spark: SparkSession, root: str) -> DataFrame:
    """What is left of every document without its passages of 35 and more repeated words."""
    kept = repeats.remove_repeats(table(spark, root, "documents"), REPEATED_WORDS)
    return kept.select("doc_id", "n_words", "n_removed", F.sha2("kept_text", 256).alias("kept_sha256"))


def exact_duplicates(spark: SparkSession, root: str) -> DataFrame:
    """The group of equal texts that every document belongs to, and which of them stays."""
    return exact.duplicate_groups(table(spark, root, "documents"))


def document_personal_data(spark: SparkSession, root: str) -> DataFrame:
    """Spans of personal data in every document, with counts of the common kinds."""
    docs = table(spark, root, "documents").select("doc_id", pii.personal_data(F.col("text")).alias("found"))
    common = list(pii.KINDS[:4])
    count = lambda kind: F.size(F.filter("found", lambda s: s["kind"] == kind)).cast("bigint").alias(f"n_{kind}")
    listed = lambda spans: F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")
    base = F.filter("found", lambda s: s["kind"].isin(common))
    return docs.select("doc_id", *map(count, common), F.sha2(listed(base), 256).alias("base_sha256"), listed(F.col("found")).alias("spans"))


def near_duplicates(spark: SparkSession, root: str) -> DataFrame:
    """Every document's SimHash and the near-duplicate component that it belongs to."""
    return simhash.near_duplicates(table(spark, root, "documents"), SHINGLE_WORDS, RADIUS)


def benchmark_leaks(spark: SparkSession, root: str) -> DataFrame:
    """Documents that hold a benchmark item, with the items."""
    return decontamination.contaminated(table(spark, root, "documents"), table(spark, root, "benchmark"))


def judged_pages(spark: SparkSession, root: str) -> DataFrame:
    """Whether each page's URL is allowed, by rule or by the links of its host."""
    return hosts.judge_urls(table(spark, root, "pages"), RULES)


def summed_up_runs(docs: DataFrame) -> DataFrame:
    """Per document how many runs of repeating words it has, the longest one, and digests of all runs and of the text without them."""
    found = runs.collapse_runs(docs)
    longest = F.array_min(F.transform("runs", lambda r: F.struct(-r["length"], r["start"], r["period"]))).alias("longest")
    lines = F.array_join(F.transform("runs", lambda r: F.concat(F.concat_ws(",", r["start"], r["length"], r["period"]), F.lit("\n"))), "")
    found = found.select("doc_id", F.size("runs").cast("bigint").alias("n_runs"), longest, lines.alias("lines"), "kept_text")
    length, period = -F.col("longest.col1"), F.col("longest.period")
    return found.select(
        "doc_id", "n_runs", "longest.start", length.alias("length"), period.alias("period"),
        F.expr("-longest.col1 * 1000 div longest.period").alias("exponent_milli"),
        F.sha2("lines", 256).alias("runs_sha256"), F.sha2("kept_text", 256).alias("collapsed_sha256"),
    )


def document_licenses(spark: SparkSession, root: str) -> DataFrame:
    """The licenses that every document names; ``score`` is 1 for an unchanged notice and falls with its edits."""
    found = licenses.license_notices(table(spark, root, "documents"))
    plain = F.filter("notices", lambda n: (n["edits"] == 0) & n["notice"].isin(PLAIN_NOTICES))
    labels = lambda notices: F.array_join(F.array_sort(F.array_distinct(F.transform(notices, lambda n: n["label"]))), ",")
    starts = F.transform(plain, lambda n: n["start"])
    fewest = F.array_min(F.transform("notices", lambda n: n["edits"]))
    return found.select(
        "doc_id", "n_words", F.size(plain).cast("bigint").alias("n_base"),
        F.array_min(starts).alias("first_word"), F.array_max(starts).alias("last_word"),
        labels(plain).alias("base_labels"), labels(F.col("notices")).alias("labels"),
        F.coalesce(1 - fewest / (licenses.EDITS + 1), F.lit(0.0)).alias("score"),
    )
