"""Near-duplicate documents by SimHash, with no pair within the radius missed.

A document's 64-bit fingerprint holds, bit by bit, the majority over the
hashes of its word shingles. To find all fingerprints within ``radius``
differing bits, the search uses covering locality-sensitive hashing (Pagh,
2016): each bit position i gets a vector m(i) of radius + 1 bits, and each
non-zero vector v gives a mask of the positions where m(i) and v have an odd
number of common bits. Up to ``radius`` differing positions put up to
``radius`` linear conditions on v, so at least one non-zero v leaves all of them
out of its mask, and the pair agrees under that mask.
"""

from __future__ import annotations

from itertools import combinations

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from flatlens.llm.components import connected_components
from flatlens.llm.tables import saved, without

BITS = 64
SEED = 42


def shingle_fingerprint(text: str | None, shingle_words: int) -> int:
    """The SimHash of one text, as a signed 64-bit integer.

    ASCII capitals are lowered and words split at ASCII white space. A text with
    fewer words than a shingle is one shingle; without any word the result is 0.
    """
    words = (text or "").encode().lower().split()
    if not words:
        return 0
    joined = b" ".join(words)
    ends = np.cumsum([len(w) + 1 for w in words])
    starts = [0, *ends[:-1].tolist()]
    ends = (ends - 1).tolist()[min(shingle_words, len(words)) - 1 :]
    digest = xxhash.xxh64_intdigest
    hashes = np.array([digest(joined[s:e], SEED) for s, e in zip(starts, ends)], "<u8")
    ones = np.zeros(BITS, np.int64)
    for k in range(0, len(hashes), 1 << 16):
        part = hashes[k : k + (1 << 16)].view(np.uint8).reshape(-1, 8)
        ones += np.unpackbits(part, axis=1, bitorder="little").sum(0, dtype=np.int64)
    return int(np.packbits(ones * 2 > len(hashes), bitorder="little").view("<i8")[0])


def fingerprint(text: Column, shingle_words: int) -> Column:
    """Column form of :func:`shingle_fingerprint`."""

    @F.pandas_udf("long")
    def hashed(texts: pd.Series) -> pd.Series:
        return pd.Series([shingle_fingerprint(t, shingle_words) for t in texts], dtype="int64")

    return hashed(text)


def _signed(bits: int) -> int:
    return bits - (1 << BITS) if bits >> (BITS - 1) else bits


def covering_masks(radius: int) -> list[int]:
    """The 2^(radius + 1) - 1 masks, as signed integers."""
    vectors = (1 << (radius + 1)) - 1
    is_odd = lambda i, v: ((1 + i % vectors) & v).bit_count() & 1
    return [_signed(sum(is_odd(i, v) << i for i in range(BITS))) for v in range(1, vectors + 1)]


def near_links(prints: DataFrame, radius: int, bucket_limit: int = 2000) -> DataFrame:
    """Links ``a``, ``b`` that join the distinct fingerprints ``fp`` as all pairs within ``radius`` would.

    Fingerprints that agree under a mask share a bucket. Pairs are compared
    inside buckets of up to ``bucket_limit`` fingerprints. Members of larger
    ones are linked another way that stays in proportion to their number: two
    fingerprints are within the radius exactly when flipping up to half of it
    in each leads to a common value. No value can have more fingerprints than
    there are such flips, so linking neighbours in the order of each value's
    list is complete and has no large group. ``radius`` has to be even.
    """
    if radius % 2:
        raise ValueError("radius has to be even")
    masks = F.posexplode(F.array(*[F.col("fp").bitwiseAND(F.lit(m)) for m in covering_masks(radius)]))
    keys = prints.select("fp", masks.alias("mask", "key"))
    buckets = keys.groupBy("mask", "key").agg(
        F.count("*").alias("n"), F.min("fp").alias("a"), F.max("fp").alias("b")
    )
    buckets = saved(buckets.where("n > 1"), "simhash_buckets")
    near = lambda a, b: F.bit_count(F.col(a).bitwiseXOR(F.col(b))) <= radius
    pairs = buckets.where("n = 2").where(near("a", "b")).select("a", "b")

    members = saved(
        keys.join(buckets.where("n > 2").select("mask", "key", "n"), ["mask", "key"]), "simhash_members"
    )
    few = members.where(F.col("n") <= bucket_limit)
    left = few.select("mask", "key", F.col("fp").alias("a"))
    right = few.select("mask", "key", F.col("fp").alias("b"))
    pairs = pairs.union(
        left.join(right, ["mask", "key"]).where(F.col("a") < F.col("b")).where(near("a", "b")).select("a", "b")
    )
    many = members.where(F.col("n") > bucket_limit).select("fp").distinct()
    if many.isEmpty():
        return pairs.distinct()
    flips = [sum(1 << i for i in c) for k in range(radius // 2 + 1) for c in combinations(range(BITS), k)]
    flipped = F.explode(F.array(*[F.col("fp").bitwiseXOR(F.lit(_signed(x))) for x in flips]))
    order = Window.partitionBy("value").orderBy("fp")
    chains = many.select("fp", flipped.alias("value")).select(F.lag("fp").over(order).alias("a"), F.col("fp").alias("b"))
    return pairs.union(chains.where("a IS NOT NULL")).distinct()


def near_duplicates(
    docs: DataFrame,
    shingle_words: int,
    radius: int,
    id_col: str = "doc_id",
    text_col: str = "text",
    bucket_limit: int = 2000,
) -> DataFrame:
    """One row per document: ``fingerprint`` (16 hex digits) and ``component_id``.

    Documents whose fingerprints differ in at most ``radius`` bits are linked,
    and ``component_id`` is the smallest id reachable over links. Equal
    fingerprints are folded into one before the search, so copies cost nothing
    there. NULL and empty texts have fingerprint 0 and link like any other.
    Rows without an id get the smallest id of their component, NULL if it has none.
    """
    prints = docs.select(F.col(id_col).alias("id"), fingerprint(F.col(text_col), shingle_words).alias("fp"))
    prints = saved(prints, "simhash_prints")
    firsts = prints.groupBy("fp").agg(F.min("id").alias("first_id"))
    roots = connected_components(near_links(firsts.select("fp"), radius, bucket_limit))
    rooted = firsts.join(roots.withColumnRenamed("node", "fp"), "fp", "left").select(
        "fp", "first_id", F.coalesce("root", "fp").alias("root")
    )
    smallest = rooted.groupBy("root").agg(F.min("first_id").alias("component_id"))
    named = saved(rooted.join(smallest, "root").select("fp", "component_id"), "simhash_components")
    return prints.join(named, "fp").select(
        F.col("id").alias(id_col),
        F.lower(F.lpad(F.hex("fp"), BITS // 4, "0")).alias("fingerprint"),
        "component_id",
    )


def drop_near_duplicates(
    docs: DataFrame, shingle_words: int, radius: int, id_col: str = "doc_id", text_col: str = "text"
) -> DataFrame:
    """``docs`` with the smallest id of each component, all columns unchanged; rows without an id stay."""
    found = near_duplicates(docs, shingle_words, radius, id_col, text_col)
    copies = found.where(F.col(id_col) != F.col("component_id"))
    return without(docs, saved(copies.select(id_col), "near_copies"), id_col)
