"""Long passages that occur more than once in a corpus, found in a De Bruijn graph of words.

Every run of ``window`` consecutive words is an edge of the graph. Neighbouring
edges share their rarest-looking word k-mer (their minimizer: the one with the
smallest hash), and all edges of a text around one such k-mer form a path that is
stored and compared as a whole, as tools for compacting genome graphs do (BCALM
2, 2016). Equal edges have equal minimizers, so they always meet.

1. Minimizers that occur once cannot be on a repeated edge and are left out.
2. Equal paths are counted: all their edges are repeated.
3. Where paths around a minimizer branch, a join compares their single edges.

The texts' own coordinates then give the repeated spans exactly.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from flatlens.llm.tables import saved

KMER = 8
ODD = 0x9E3779B97F4A7C15
#: Size of the filter of repeated minimizers that every task gets: 32 MB.
FILTER_BITS = 1 << 28


def mixed(h: np.ndarray) -> np.ndarray:
    """Spreads 64-bit values evenly (the finaliser of MurmurHash3)."""
    h = (h ^ (h >> np.uint64(33))) * np.uint64(0xFF51AFD7ED558CCD)
    h = (h ^ (h >> np.uint64(33))) * np.uint64(0xC4CEB9FE1A85EC53)
    return h ^ (h >> np.uint64(33))


class Paths:
    """The paths of one text: ``minimizer``, ``start`` (first edge), ``length`` (edges) and their hashes."""

    def __init__(self, text: str | None, window: int):
        words = (text or "").encode().split()
        edges = max(0, len(words) - window + 1)
        self.minimizer = self.start = self.length = np.zeros(0, np.int64)
        if not edges:
            return
        size = min(KMER, window)
        powers = np.full(len(words) + 1, ODD, np.uint64)
        powers[0] = 1
        powers = np.cumprod(powers, dtype=np.uint64)
        inverse = np.full(len(words) + 1, pow(ODD, -1, 1 << 64), np.uint64)
        inverse[0] = 1
        self.inverse = np.cumprod(inverse, dtype=np.uint64)
        digest = xxhash.xxh3_64_intdigest
        terms = np.array([digest(w) for w in words], np.uint64) * powers[:-1]
        self.sums = np.concatenate([np.zeros(1, np.uint64), np.cumsum(terms, dtype=np.uint64)])
        first = np.arange(len(words) - size + 1)
        kmers = self.hashes(first, first + size)
        lowest = np.lib.stride_tricks.sliding_window_view(kmers, window - size + 1).argmin(1) + first[:edges]
        self.start = np.nonzero(np.diff(lowest, prepend=-1))[0]
        self.length = np.diff(self.start, append=edges)
        self.minimizer = kmers[lowest[self.start]].view(np.int64)
        self.edges = self.hashes(first[:edges], first[:edges] + window).view(np.int64)
        whole = self.hashes(self.start, self.start + self.length - 1 + window)
        self.path = mixed(whole + self.length.astype(np.uint64)).view(np.int64)

    def hashes(self, start: np.ndarray, end: np.ndarray) -> np.ndarray:
        """Hashes of the word runs from ``start`` to ``end``, each in constant time."""
        return mixed((self.sums[end] - self.sums[start]) * self.inverse[start])


def _repeated_minimizers(texts: DataFrame, window: int) -> np.ndarray:
    """A bitmap over minimizer hashes, set for those that occur more than once."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = [Paths(t.as_py(), window).minimizer for t in batch.column(0)]
            values, n = np.unique(np.concatenate([np.zeros(0, np.int64), *found]), return_counts=True)
            yield pa.RecordBatch.from_arrays([pa.array(values), pa.array(n.astype(np.int64))], ["minimizer", "n"])

    found = texts.select("text").mapInArrow(count, "minimizer bigint, n bigint")
    found = found.groupBy("minimizer").agg(F.sum("n").alias("n")).where("n > 1")
    bit = F.col("minimizer").bitwiseAND(F.lit(FILTER_BITS - 1)) + 1
    maps = found.groupBy(F.bitmap_bucket_number(bit).alias("bucket")).agg(F.bitmap_construct_agg(F.bitmap_bit_position(bit)).alias("bits"))
    filled = np.zeros(FILTER_BITS // 8, np.uint8)
    for bucket, bits in maps.toLocalIterator():
        filled[(bucket - 1) * len(bits) : bucket * len(bits)] = np.frombuffer(bits, np.uint8)
    return filled


def repeated_spans(docs: DataFrame, window: int, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Runs of words that are covered by repeated windows.

    One row per ``id`` and ``text_hash`` (XXH64 of the text) with ``spans``, an
    array of ``start`` and ``end`` word numbers, which may overlap. A window is
    repeated if the same words in the same order also start anywhere else, in the
    same text or another. Texts without one have no row. Rows with equal id
    and text share one.
    """
    spark = docs.sparkSession
    texts = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text")).where("text IS NOT NULL")
    repeated = spark.sparkContext.broadcast(_repeated_minimizers(texts, window))

    def emit(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        bits = repeated.value
        for batch in batches:
            owner, rows, edges = [], [[], [], []], []
            for n, text in enumerate(batch.column("text")):
                paths = Paths(text.as_py(), window)
                slot = paths.minimizer & (FILTER_BITS - 1)
                for i in np.nonzero(bits[slot >> 3] >> (slot & 7).astype(np.uint8) & 1)[0].tolist():
                    owner.append(n)
                    rows[0].append(paths.minimizer[i])
                    rows[1].append(paths.path[i])
                    rows[2].append(paths.start[i])
                    edges.append(paths.edges[paths.start[i] : paths.start[i] + paths.length[i]])
            offsets = np.cumsum([0, *map(len, edges)])
            values = pa.array(np.concatenate([np.zeros(0, np.int64), *edges]))
            owner = pa.array(owner, pa.int64())
            columns = [batch.column("id").take(owner), batch.column("text_hash").take(owner), *[pa.array(r, pa.int64()) for r in rows]]
            columns.append(pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), values))
            yield pa.RecordBatch.from_arrays(columns, ["id", "text_hash", "minimizer", "path", "start", "edges"])

    kind = docs.schema[id_col].dataType.simpleString()
    schema = f"id {kind}, text_hash bigint, minimizer bigint, path bigint, start bigint, edges array<bigint>"
    texts = texts.select("id", F.xxhash64("text").alias("text_hash"), "text")
    paths = saved(texts.mapInArrow(emit, schema), "word_paths")

    place = F.xxhash64("id", "text_hash", "start")
    folded = paths.groupBy("minimizer", "path").agg(F.count("*").alias("n"), F.min(place).alias("first"))
    counted = paths.select("*", F.size("edges").alias("length")).join(folded, ["minimizer", "path"])
    counted = counted.withColumn("edges", F.when((F.col("n") == 1) | (F.col("first") == place), F.col("edges")))
    counted = saved(counted.drop("path", "first"), "counted_paths")
    whole = counted.where("n > 1").select("id", "text_hash", "start", "length")
    single = counted.select("id", "text_hash", "minimizer", "n", "start", F.posexplode("edges").alias("i", "edge"))
    shared = single.groupBy("minimizer", "edge").agg(F.count("*").alias("times")).where("times > 1").drop("times")
    branches = single.where("n = 1").join(shared, ["minimizer", "edge"])
    branches = branches.select("id", "text_hash", (F.col("start") + F.col("i")).alias("start"), F.lit(1).alias("length"))
    span = F.struct(F.col("start"), (F.col("start") + F.col("length") + window - 1).alias("end"))
    return whole.union(branches).groupBy("id", "text_hash").agg(F.collect_set(span).alias("spans"))


def remove_repeats(docs: DataFrame, window: int, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """One row per document: ``n_words``, ``n_removed`` and ``kept_text``.

    Every word covered by a repeated window goes, its first occurrence included;
    ``kept_text`` holds the others, joined by one space. Windows are judged on
    the given texts, not on what is left of them. Words are whatever stands
    between ASCII white space, unchanged. NULL has no words; texts shorter than a
    window are kept whole; repeated rows count as copies; other columns are ignored.
    """
    spans = repeated_spans(docs, window, id_col, text_col)
    texts = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"))
    texts = texts.withColumn("text_hash", F.xxhash64("text"))
    same = texts["id"].eqNullSafe(spans["id"]) & (texts["text_hash"] == spans["text_hash"])
    joined = texts.join(spans, same, "left").select(texts["id"], "text", "spans.start", "spans.end")

    def clean(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = []
            for text, start, end in zip(*[batch.column(n) for n in ("text", "start", "end")]):
                words = (text.as_py() or "").encode().split()
                kept = words
                if start.is_valid:
                    change = np.zeros(len(words) + 1, np.int64)
                    np.add.at(change, start.values.to_numpy(), 1)
                    np.add.at(change, end.values.to_numpy(), -1)
                    kept = [words[i] for i in np.nonzero(np.cumsum(change)[:-1] == 0)[0].tolist()]
                rows.append((len(words), len(words) - len(kept), b" ".join(kept).decode()))
            columns = [pa.array(c, t) for c, t in zip(zip(*rows) if rows else [[]] * 3, (pa.int64(), pa.int64(), pa.string()))]
            yield pa.RecordBatch.from_arrays([batch.column("id"), *columns], [id_col, "n_words", "n_removed", "kept_text"])

    kind = docs.schema[id_col].dataType.simpleString()
    return joined.mapInArrow(clean, f"{id_col} {kind}, n_words bigint, n_removed bigint, kept_text string")
