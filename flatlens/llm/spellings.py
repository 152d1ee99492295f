"""Spelling variants in a vocabulary: words one letter apart, grouped under the most frequent spelling.

A word's letters, each numbered among its equals, form a set: one inserted letter
changes one member, a replaced letter two. PartEnum (Arasu, Ganti and Kaushik, 2006)
turns such a bound into keys for an equi-join: deal all possible members into parts,
and in words within the bound all but so many parts are equal; every choice of that
many parts is a key. One changed letter also leaves the first or the second half of a
word as it is, so each key has one of the halves too, which keeps anagrams apart.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator
from itertools import combinations
from zlib import crc32

import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from flatlens.llm.tables import saved

#: Lower-cases A-Z, keeps the other letters of Latin-1 (from U+00C0 on) and turns the rest into spaces.
LETTERS = bytes(ord(chr(b).lower()) if b < 128 and chr(b).isalpha() else b if b >= 0xC0 else 32 for b in range(256))
PARTS = 4
#: Which side of a pair a signature is for: words of equal length, or one letter more or less.
EQUAL, SHORTER, LONGER = 0, 1, 2


def word_counts(docs: DataFrame, text_col: str = "text") -> DataFrame:
    """``word`` and ``n``, how often it occurs, over whole texts. Words are runs of Latin letters, A-Z in lower case."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            seen: Counter = Counter()
            for text in batch.column(0):
                seen.update((text.as_py() or "").encode("latin-1", "replace").translate(LETTERS).split())
            words = pa.array([w.decode("latin-1") for w in seen], pa.string())
            yield pa.RecordBatch.from_arrays([words, pa.array(list(seen.values()), pa.int64())], ["word", "n"])

    return docs.select(text_col).mapInArrow(count, "word string, n bigint").groupBy("word").agg(F.sum("n").alias("n"))


def signatures(word: str) -> Iterator[tuple[int, int]]:
    """``(key, side)`` for a word; words one letter apart share a key on fitting sides."""
    parts, seen = [""] * PARTS, Counter()
    for letter in sorted(word):
        seen[letter] += 1
        parts[crc32(f"{letter}{seen[letter]}".encode()) % PARTS] += letter
    size = len(word)
    shorter, longer = size // 2, (size - 1) // 2
    sides = [
        (EQUAL, size, 2, (word[:shorter], word[shorter:])),
        (SHORTER, size, 1, (word[:shorter], word[shorter:])),
        (LONGER, size - 1, 1, (word[:longer], word[longer + 1 :])),
    ]
    for side, length, changes, halves in sides:
        # Members that may differ lie in as many parts; for one change, two larger parts are enough.
        dealt = parts if changes == 2 else [f"{parts[0]} {parts[1]}", f"{parts[2]} {parts[3]}"]
        for equal in combinations(range(len(dealt)), len(dealt) - changes):
            for half in (0, 1):
                key = (changes, length, half, halves[half], *((k, dealt[k]) for k in equal))
                yield xxhash.xxh3_64_intdigest(repr(key).encode()) - (1 << 63), side


def near_words(words: DataFrame) -> DataFrame:
    """``word``, ``near`` and ``near_n`` for all words of ``words`` (``word``, ``n``) that one edit turns into each other.

    An edit inserts, deletes or replaces one code point. Each pair comes in both directions.
    """

    def sign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in (batch.slice(k, 2000) for k in range(0, batch.num_rows, 2000)):
                found = [(n, *s) for n, word in enumerate(part.column("word").to_pylist()) for s in signatures(word)]
                rows, keys, sides = zip(*found)
                signed = part.take(pa.array(rows))
                columns = [pa.array(keys, pa.int64()), pa.array(sides, pa.int8()), *signed.columns]
                yield pa.RecordBatch.from_arrays(columns, ["key", "side", "word", "n"])

    signed = saved(words.select("word", "n").mapInArrow(sign, "key bigint, side tinyint, word string, n bigint"), "word_signatures")
    a = signed.where(F.col("side") != LONGER).alias("a")
    b = signed.where(F.col("side") != SHORTER).alias("b")
    once = (F.col("a.side") == SHORTER) | (F.col("a.word") < F.col("b.word"))
    one_edit = F.levenshtein("a.word", "b.word", 1) == 1
    pairs = a.join(b, (F.col("a.key") == F.col("b.key")) & once & one_edit)
    ends = F.array(F.struct("a.word", F.col("b.word").alias("near"), F.col("b.n").alias("near_n")), F.struct("b.word", F.col("a.word").alias("near"), F.col("a.n").alias("near_n")))
    return pairs.select(F.inline(ends)).distinct()


def _roots(forms: DataFrame) -> DataFrame:
    """Where following ``form`` from each ``word`` ends. Every round doubles the steps taken."""
    roots = saved(forms.select("word", F.col("form").alias("root")), "spelling_roots")
    while True:
        further = roots.select(F.col("word").alias("root"), F.col("root").alias("further"))
        roots = saved(roots.join(further, "root", "left").select("word", F.coalesce("further", "root").alias("root"), "further"), "spelling_roots")
        if roots.where("further IS NOT NULL").isEmpty():
            return roots.drop("further")
        roots = roots.drop("further")


def spelling_variants(docs: DataFrame, least_length: int = 5, least_count: int = 3, text_col: str = "text") -> DataFrame:
    """One row per word of the corpus with the spelling that it is probably a variant of.

    Words have at least ``least_length`` letters and ``least_count`` occurrences
    (``n``) over all texts. ``n_near`` is the number of such words one edit away.
    ``form`` is the most frequent of these (ties: the first in code point order) and
    ``form_n`` its count, if it is at least twice as frequent as the word, else both
    are NULL. ``root`` follows the forms to the last one, the word itself if it has none.
    NULL and empty texts have no words; repeated rows count as often as they come;
    other columns are ignored.
    """
    words = word_counts(docs, text_col).where((F.length("word") >= least_length) & (F.col("n") >= least_count))
    words = saved(words, "vocabulary")
    best = F.min(F.struct(-F.col("near_n"), "near"))
    near = near_words(words).groupBy("word").agg(F.count("*").alias("n_near"), best.alias("best"))
    known = words.join(near, "word", "left")
    is_form = -F.col("best.col1") >= 2 * F.col("n")
    known = known.select(
        "word", "n", F.coalesce("n_near", F.lit(0)).cast("bigint").alias("n_near"),
        F.when(is_form, F.col("best.near")).alias("form"), F.when(is_form, -F.col("best.col1")).alias("form_n"),
    )
    known = saved(known, "spelling_forms")
    roots = _roots(known.where("form IS NOT NULL"))
    found = known.join(roots, "word", "left")
    return found.select("word", "form", F.coalesce("root", "word").alias("root"), "n", "n_near", "form_n")
