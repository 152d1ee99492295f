"""Language-model scores of texts from a probabilistic suffix tree over words.

A word is predicted from the longest known suffix of the words before it. The tree
is grown level by level: a context is looked at only if it occurs often enough, and
kept only if what follows it diverges from what follows its own suffix. Contexts
that are not kept, and words not seen after a kept one, fall back to the shorter
suffix and in the end to the words' own counts.

A text's score is a sum over its runs of words: each run has one value, made up of
what it adds as a context and as a context with its next word. So the tree is a
table of runs, joined to the texts' runs, and never has to fit into memory.
Words and runs are told apart by 64-bit hashes.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from flatlens.llm.tables import Scratch, saved, shuffles_removed

#: Words in the longest context.
DEEPEST = 3
ODD = np.uint64(0x9E3779B97F4A7C15)
#: Masks for the first 0 to 8 of eight bytes.
FIRST_BYTES = np.array([(1 << 8 * n) - 1 for n in range(9)], np.uint64)
#: Words of more bytes are hashed one by one.
LONG = 32
#: The token that ends a text, and stands before its first word.
END = np.uint64(xxhash.xxh64_intdigest(b"\n", 42))
#: Size of the largest filter of runs that every task gets: 32 MB.
FILTER_BITS = 1 << 28
#: What is summed up for each text.
SUMS = ["score", "word_score", "base_score", "known"]
#: What is counted for each run of words: hashes of the run, of its words before the last, and of these without the first; 0 for no words.
COUNTS = ["key", "context", "suffix", "n"]
#: Texts handled together.
TOGETHER = 500
#: Different runs that a task holds before it passes their counts on, and the rows it passes on together.
HELD, SENT = 1 << 20, 1 << 17
#: Tokens learned from for each group of runs that is counted at once. A context seen an eighth as often is spread over all groups.
COUNTED = 1 << 21
#: Parts of the rarer runs that are looked up one after another; a power of two.
PARTS = 4
#: Shares of the texts that are scored one after another.
SHARES = 2
#: Tokens learned from for each group of runs in such a part, and the fewest groups. A group is looked up in memory.
GROUPED, FEWEST = 1 << 22, 8


def mixed(keys: np.ndarray) -> np.ndarray:
    """The numbers with their bits mixed; different numbers stay different."""
    keys = (keys ^ keys >> np.uint64(32)) * ODD
    return keys ^ keys >> np.uint64(29)


def word_keys(data: np.ndarray, start: np.ndarray, end: np.ndarray) -> np.ndarray:
    """A hash of each word of ``data``, given where words start and end; ASCII capitals count as lower case.

    All words are hashed at once, eight bytes at a time; seven more bytes have to follow the last word.
    """
    data = data | ((data - np.uint8(ord("A"))) < 26).view(np.uint8) << np.uint8(5)
    eights = np.ndarray(max(len(data) - 7, 0), "<u8", data, strides=(1,))
    length = end - start
    keys = mixed(length.astype(np.uint64) * ODD ^ eights[start] & FIRST_BYTES[np.minimum(length, 8)])
    for done in range(8, LONG, 8):
        at = np.flatnonzero(length > done)
        keys[at] = mixed(keys[at] ^ eights[start[at] + done] & FIRST_BYTES[np.minimum(length[at] - done, 8)])
    for k in np.flatnonzero(length > LONG).tolist():
        keys[k] = xxhash.xxh64_intdigest(data[start[k] : end[k]], 42)
    return keys


def tokens(texts: pa.Array) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """For some texts at a time, the hashes of their words, with ``END`` before and after each text, and each text's number of them."""
    for k in range(0, len(texts), TOGETHER):
        part = [t or b"" for t in texts[k : k + TOGETHER].cast(pa.binary()).to_pylist()]
        data = np.frombuffer(b"\n".join([b"", *part, b"\n" * 7]), np.uint8)
        letter = (data != ord(" ")) & (data - np.uint8(ord("\t")) > 4)
        start, end = np.flatnonzero(letter[1:] > letter[:-1]) + 1, np.flatnonzero(letter[1:] < letter[:-1]) + 1
        text_ends = np.cumsum([len(t) + 1 for t in part])
        words = np.diff(np.searchsorted(start, text_ends), prepend=0)
        found = np.full(len(start) + 2 * len(part), END)
        found[np.arange(len(start)) + 1 + 2 * np.repeat(np.arange(len(part)), words)] = word_keys(data, start, end)
        yield found, words + 2


def runs(word: np.ndarray, lengths: np.ndarray, longest: int) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """For 1 to ``longest`` words: a hash of the run that ends at each token, and whether it is one.

    A run lies in one text and doesn't end before the text's first word. Its hash is that of its
    last word, combined by XOR with that of the run before it, turned by one bit; see :func:`last_word`.
    """
    place = np.arange(len(word)) - np.repeat(np.cumsum(lengths) - lengths, lengths)
    run = word
    for length in range(1, longest + 1):
        yield run, place >= max(length - 1, 1)
        run = np.roll(run, 1)
        run = word ^ (run << np.uint64(1) | run >> np.uint64(63))


def last_word(run: str, context: str) -> Column:
    """The hash of a run's last word, from the hashes of the run and of its words before the last.

    The other way round, it is the hash of the run from those of its last word and of the words before.
    """
    return F.col(run).bitwiseXOR(F.shiftleft(context, 1).bitwiseOR(F.shiftrightunsigned(context, 63)))


def filter_size(number: int) -> int:
    """Bits of a filter for ``number`` runs. It has at most ``FILTER_BITS``; when that fills up, more runs pass it than should."""
    return min(FILTER_BITS, 1 << max(20, (4 * number).bit_length()))


def gathered(batches: Iterator[pa.RecordBatch]) -> Iterator[np.ndarray]:
    """The columns of 64-bit numbers as the rows of an array, for some ``HELD`` numbers of a table at a time."""
    held, number = [], 0
    for batch in batches:
        held.append(np.stack([c.to_numpy().view(np.uint64) for c in batch.columns]))
        number += held[-1].size
        if number >= HELD:
            yield np.concatenate(held, axis=1)
            held, number = [], 0
    if number:
        yield np.concatenate(held, axis=1)


def sent_slots(slot: np.ndarray, size: int) -> pa.RecordBatch:
    """Ascending slots of a filter of ``size`` bits, by bucket of 65,536 slots: two bytes for each."""
    buckets = size >> 16
    ends = np.searchsorted(slot, np.arange(buckets + 1, dtype=np.uint32) << np.uint32(16))
    data = pa.py_buffer((slot & np.uint32(0xFFFF)).astype("<u2"))
    packed = pa.Array.from_buffers(pa.binary(), buckets, [None, pa.py_buffer((2 * ends).astype(np.int32)), data])
    return pa.RecordBatch.from_arrays([pa.array(range(buckets), pa.int32()), packed], ["bucket", "slots"])


def filter_of(sent: DataFrame, size: int, least: int) -> np.ndarray:
    """A filter of the slots that come ``least`` times, once or twice, or more in what :func:`sent_slots` made."""

    def often(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        hits: dict[int, np.ndarray] = {}
        for batch in batches:
            for bucket, slots in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist()):
                count = hits.setdefault(bucket, np.zeros(1 << 16, np.uint8))
                slot, n = np.unique(np.frombuffer(slots, "<u2"), return_counts=True)
                count[slot] = np.minimum(count[slot] + n, 2)
        bits = [np.packbits(count >= least, bitorder="little").tobytes() for count in hits.values()]
        yield pa.RecordBatch.from_arrays([pa.array(hits, pa.int32()), pa.array(bits, pa.binary())], ["bucket", "bits"])

    filled = np.zeros((size >> 16, 1 << 13), np.uint8)
    for bucket, found in sent.repartition(16, "bucket").mapInArrow(often, "bucket int, bits binary").collect():
        filled[bucket] = np.frombuffer(found, np.uint8)
    return filled.reshape(-1)


def listed(keys: DataFrame) -> np.ndarray:
    """A filter for :func:`where_listed` of the hashes in ``key``, each with two slots."""
    size = filter_size(4 * keys.count())

    def slots(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for (key,) in gathered(batches):
            both = np.concatenate([key, key >> np.uint64(32)]) & np.uint64(size - 1)
            yield sent_slots(np.unique(both.astype(np.uint32)), size)

    return filter_of(keys.select("key").mapInArrow(slots, "bucket int, slots binary"), size, 1)


def passes(bits: np.ndarray, run: np.ndarray) -> np.ndarray:
    slot = run & np.uint64(8 * len(bits) - 1)
    return (bits[slot >> np.uint64(3)] >> (slot & np.uint64(7)).astype(np.uint8) & 1).astype(bool)


def where_listed(bits: np.ndarray, run: np.ndarray, inside: np.ndarray) -> np.ndarray:
    """Places in ``run``, among those where ``inside`` holds, of listed hashes and a few others."""
    at = np.flatnonzero(inside & passes(bits, run))
    return at[passes(bits, run[at] >> np.uint64(32))]


def repeated(texts: DataFrame, depth: int, frequent: np.ndarray, size: int) -> np.ndarray:
    """A filter that lets runs of ``depth`` words and the next one pass if they occur twice or more after contexts in ``frequent``.

    Tasks send two bytes for each run, its slot in one of the filter's buckets.
    """
    bits = texts.sparkSession.sparkContext.broadcast(frequent)

    def slots(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = [np.zeros(0, np.uint32)]
            for word, lengths in tokens(batch.column(0)):
                *_, (context, _), (run, inside) = runs(word, lengths, depth + 1)
                slot = run[where_listed(bits.value, np.roll(context, 1), inside)] & np.uint64(size - 1)
                found.append(slot.astype(np.uint32))
            slot = np.sort(np.concatenate(found))
            slot = slot[np.append([True, True], slot[2:] != slot[:-2])[: len(slot)]]
            yield sent_slots(slot, size)

    filled = filter_of(texts.mapInArrow(slots, "bucket int, slots binary"), size, 2)
    bits.destroy()
    return filled


def ascending(key: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The order that sorts ``key``, the different keys, and where each of them starts in that order."""
    order = np.argsort(key)
    key = key[order]
    first = np.flatnonzero(np.append(True, key[1:] != key[:-1])[: len(key)])
    return order, key[first], first


def summed(counts: list[np.ndarray]) -> np.ndarray:
    """Counts of runs put together: ``[key, context, suffix, n]`` with each key once, in ascending order."""
    found = np.concatenate(counts, axis=1)
    order, key, first = ascending(found[0])
    return np.vstack([key, found[1:3, order[first]], np.add.reduceat(found[3, order], first)])


def run_counts(batches: Iterator[pa.RecordBatch], depth: int, wanted: np.ndarray | None) -> Iterator[pa.RecordBatch]:
    """What :func:`count_runs` counts in some texts; a run can come more than once.

    Counts are put together after every few texts, so memory follows the different runs, up to ``HELD``, and not all words.
    """

    def passed_on(held: list[np.ndarray]) -> Iterator[pa.RecordBatch]:
        counts = summed(held).view(np.int64)
        for k in range(0, counts.shape[1], SENT):
            yield pa.RecordBatch.from_arrays([*map(pa.array, counts[:, k : k + SENT])], COUNTS)

    held = [np.zeros((4, 0), np.uint64)]
    for batch in batches:
        for word, lengths in tokens(batch.column(0)):
            none = (np.zeros(len(word), np.uint64), None)
            *_, (suffix, _), (context, _), (run, inside) = [none, none, *runs(word, lengths, depth + 1)]
            at = np.flatnonzero(inside if wanted is None else inside & passes(wanted, run))
            order, key, first = ascending(run[at])
            before = at[order[first]] - 1
            held.append(np.stack([key, context[before], suffix[before], np.diff(first, append=len(at)).astype(np.uint64)]))
            if sum(counts.shape[1] for counts in held) > HELD:
                held = [summed(held)]
                if held[0].shape[1] > HELD // 2:
                    yield from passed_on(held)
                    held = [np.zeros((4, 0), np.uint64)]
    yield from passed_on(held)


def count_words(texts: DataFrame) -> DataFrame:
    """How often each word occurs: ``key`` and ``n``."""
    found = texts.mapInArrow(lambda batches: run_counts(batches, 0, None), ", ".join(f"{c} bigint" for c in COUNTS))
    return found.groupBy("key").agg(F.sum("n").alias("n"))


def count_runs(texts: DataFrame, depth: int, wanted: np.ndarray, often: np.ndarray, groups: int) -> DataFrame:
    """How often runs of ``depth`` words and the next one occur, of those that the filter ``wanted`` lets pass and that occur twice or more.

    ``key`` is the whole run, ``context`` the run without its last word, ``shorter``
    the run without its first.

    Runs are counted in ``groups``, which keep those with the same context together. So what is shuffled
    for a run is little more than its own hash, as the numbers of its context are repeated and compress well.
    Only runs after the contexts in ``often`` are dealt out one by one.
    """
    sent = texts.sparkSession.sparkContext.broadcast((wanted, often))

    def packed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        wanted, often = sent.value
        for found in gathered(run_counts(batches, depth, wanted)):
            found = found[:, np.argsort(found[1])]
            dealt = np.where(np.isin(found[1], often), found[0], found[1])
            yield in_groups(found, (dealt >> np.uint64(32)) % np.uint64(groups), groups)

    def counted(runs: pa.Table) -> pa.Table:
        counts = summed([from_groups(runs["numbers"], len(COUNTS))])
        counts = counts[:, counts[3] > 1]
        return pa.table([*map(pa.array, counts[:, np.argsort(counts[1])].view(np.int64))], COUNTS)

    found = texts.mapInArrow(packed, "group int, numbers binary").groupBy("group")
    found = found.applyInArrow(counted, ", ".join(f"{c} bigint" for c in COUNTS)).withColumn("last", last_word("key", "context"))
    return found.select("key", "context", last_word("last", "suffix").alias("shorter"), "n")


def with_weights(counts: DataFrame, weights: DataFrame, least_count: int) -> DataFrame:
    """``counts`` with the ``weight`` of each ``key`` as a context, 0 if it isn't kept; only those seen ``least_count`` times can be."""
    often = counts.where(F.col("n") >= least_count).join(weights, "key", "left").withColumn("weight", F.coalesce("weight", F.lit(0.0)))
    return often.unionByName(counts.where(F.col("n") < least_count).withColumn("weight", F.lit(0.0)))


def grow(
    texts: DataFrame, words: DataFrame, total: int, scratch: Scratch, least_count: int = 20, least_gain: float = 20.0, depth: int = DEEPEST
) -> tuple[DataFrame, DataFrame]:
    """The tree over ``texts``: ``key``, ``n`` and ``value`` of runs of two and more words, and ``key`` and ``weight`` of contexts of one.

    ``words`` has ``key``, ``n`` and ``chance``, the natural log-probability, of each word;
    ``total`` is the number of tokens. The tree's tables are in ``scratch``.
    A context seen ``least_count`` times is kept if its count times the Kullback-Leibler
    divergence of its next words from what its suffix predicts is at least ``least_gain``.

    After a kept context seen t times, a word seen n > 1 times there has the probability
    (n - 1) / t. What is left, one count for each different word, goes to all other
    words in proportion to the suffix's prediction.
    """
    before, done, tree, of_words = words, None, [], None
    size, groups = filter_size(total), max(FEWEST, total // COUNTED)
    for level in range(1, depth + 1):
        step, own_tables = scratch.part(f"step_{level}"), scratch.part(f"level_{level}")
        frequent = before.where(F.col("n") >= least_count).select("key", "n")
        wanted = repeated(texts, level, listed(frequent), size)
        often = frequent.where(F.col("n") > COUNTED // 8).select("key").toArrow()["key"].to_numpy().view(np.uint64)
        # A table of its own, so that the shuffle files of counting go before the join.
        counted = scratch.part(f"counted_{level}")
        found = counted.saved(count_runs(texts, level, wanted, often, groups), "repeated_runs")
        expected = before.where("n > 1").select(F.col("key").alias("shorter"), F.col("chance").alias("expected"))
        found = step.saved(found.join(expected, "shorter").drop("shorter"), "expected_runs")
        counted.remove()
        seen = F.col("n") - 1
        contexts = found.groupBy("context").agg(
            F.sum(seen).alias("repeats"),
            F.sum(F.exp("expected")).alias("covered"),
            F.sum(seen * (F.log(seen) - F.col("expected"))).alias("gain"),
        )
        contexts = contexts.join(frequent.select(F.col("key").alias("context"), F.col("n").alias("total")), "context")
        left = F.col("total") - F.col("repeats")
        contexts = contexts.withColumn("weight", F.log(left / F.col("total") / F.greatest(1 - F.col("covered"), F.lit(1e-12))))
        gain = F.col("gain") - F.col("repeats") * F.log("total") + left * F.col("weight")
        contexts = scratch.saved(contexts.where(gain >= least_gain).select("context", "total", "weight"), f"kept_contexts_{level}")
        weights = contexts.select(F.col("context").alias("key"), "weight")
        if done:
            both = with_weights(before, weights, least_count).select("key", "n", (F.col("value") + F.col("weight")).alias("value"))
            tree.append(scratch.saved(both.where("value <> 0"), f"suffix_tree_{level}"))
            done.remove()
        else:
            of_words = weights
        own = F.log(seen / F.col("total"))
        before = found.join(contexts, "context", "left").select(
            "key",
            "n",
            F.coalesce(own, "expected").alias("chance"),
            F.coalesce(own - F.col("weight") - F.col("expected"), F.lit(0.0)).alias("value"),
        )
        before, done = own_tables.saved(before, "runs_with_chances"), own_tables
        step.remove()
    tree.append(before.where("value <> 0").select("key", "n", "value"))
    return reduce(DataFrame.union, tree), of_words


def places(keys: np.ndarray, asked: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Where each number of ``asked`` is in ``keys``, and whether it is there.

    Both ascend: a search for numbers in any order takes several times as long, as it reads from all over the memory.
    """
    place = np.searchsorted(keys, asked)
    there = place < len(keys)
    there[there] = keys[place[there]] == asked[there]
    return place, there


def _learned(kind: str, texts: DataFrame, common_share: float, least_count: int) -> tuple[Callable[[DataFrame], DataFrame], DataFrame, int]:
    """Learns from ``texts``. What it returns first scores documents, with ids of the type ``kind``, by all common words and runs.

    Also returns the values of the rarer ones, which are left in ``runs``, and the number of tokens learned from.
    """
    spark = texts.sparkSession
    scratch = Scratch(spark)
    counts = scratch.saved(count_words(texts), "word_counts")
    sizes = counts.agg(F.coalesce(F.sum("n"), F.lit(0)).alias("n"), F.count("*").alias("v"), F.count_if(F.col("n") == 1).alias("once"))
    total, different, once = sizes.first()
    room, once = total + 0.5 * (different + 1), max(once, 1)
    unknown = np.array([math.log10(once / (total + once))] * 2 + [math.log10(0.5 / room)])
    chance = F.log(F.col("n") / (total + once))
    tree, weights = grow(texts, counts.select("key", "n", chance.alias("chance")), total, scratch, least_count)
    # What a known word and a run of words add to the scores of an unknown word.
    alone = chance / math.log(10) - float(unknown[0])
    known = with_weights(counts, weights, least_count).select(
        "key",
        "n",
        (alone + F.col("weight") / math.log(10)).alias("score"),
        alone.alias("word_score"),
        (F.log10((F.col("n") + 0.5) / room) - float(unknown[2])).alias("base_score"),
        F.lit(1.0).alias("known"),
    )
    nothing = [F.lit(0.0).alias(c) for c in SUMS[1:]]
    values = saved(known.union(tree.select("key", "n", (F.col("value") / math.log(10)).alias("score"), *nothing)), "run_values")
    scratch.remove()
    often = F.col("n") > common_share * total
    rest = values.where(~often).drop("n")
    # Only single words add to all sums.
    hot = []
    for is_word, added in ((1, SUMS), (0, SUMS[:1])):
        found = values.where(often & (F.col("known") == is_word)).select("key", *added).toArrow().sort_by("key")
        hot.append((found["key"].to_numpy(), np.stack([found[c].to_numpy() for c in added])))
    sent = spark.sparkContext.broadcast((*hot, listed(values)))

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        hot_words, hot_runs, filled = sent.value
        row = TaskContext.get().partitionId() << 33
        for batch in batches:
            done = 0
            for word, lengths in tokens(batch.column(1)):
                number = len(lengths)
                owner = np.repeat(np.arange(number), lengths)
                sums, asked = np.outer(np.append(unknown, 0), lengths - 1), [np.zeros((2, 0), np.int64)]
                for length, (run, inside) in enumerate(runs(word, lengths, DEEPEST + 1), 1):
                    at = where_listed(filled, run, inside)
                    key = run[at].view(np.int64)
                    order = np.argsort(key)
                    key, of = key[order], owner[at[order]]
                    hot_keys, hot_values = hot_words if length == 1 else hot_runs
                    place, is_hot = places(hot_keys, key)
                    for k, value in enumerate(hot_values):
                        sums[k] += np.bincount(of[is_hot], value[place[is_hot]], number)
                    asked.append(np.stack([of[~is_hot], key[~is_hot]]))
                of, key = np.concatenate(asked, axis=1)
                order = np.argsort(of, kind="stable")
                ends = np.searchsorted(of[order], np.arange(number + 1))
                columns = [
                    pa.array(range(row, row + number), pa.int64()),
                    batch.column(0).slice(done, number),
                    pa.array(lengths - 1, pa.int64()),
                    *map(pa.array, sums),
                    pa.Array.from_buffers(pa.binary(), number, [None, *map(pa.py_buffer, ((8 * ends).astype(np.int32), key[order]))]),
                ]
                row, done = row + number, done + number
                yield pa.RecordBatch.from_arrays(columns, ["row", "id", "n_tokens", *SUMS, "runs"])

    schema = f"row bigint, id {kind}, n_tokens bigint, {', '.join(f'{c} double' for c in SUMS)}, runs binary"
    return lambda docs: docs.mapInArrow(score, schema), rest, total


def in_groups(found: np.ndarray, group: np.ndarray, groups: int) -> pa.RecordBatch:
    """The columns of ``found``, numbers of 64 bits, as one row of bytes for each ``group``."""
    order = np.argsort(group.astype(np.uint32), kind="stable")
    found, ends = found[:, order], np.searchsorted(group[order], np.arange(groups + 1))
    filled = np.flatnonzero(np.diff(ends))
    data = [found[:, ends[g] : ends[g + 1]].tobytes() for g in filled]
    return pa.RecordBatch.from_arrays([pa.array(filled, pa.int32()), pa.array(data, pa.binary())], ["group", "numbers"])


def from_groups(numbers: pa.Array | pa.ChunkedArray, height: int) -> np.ndarray:
    """The ``height`` rows of numbers that :func:`in_groups` turned into bytes."""
    parts = [np.frombuffer(b.as_buffer(), np.uint64).reshape(height, -1) for b in numbers]
    return np.concatenate([np.zeros((height, 0), np.uint64), *parts], axis=1)


def by_hash(found: np.ndarray, part: int, groups: int) -> pa.RecordBatch:
    """Those columns of ``found`` whose first number, the hash of a run, is in ``part``, in groups of hashes."""
    found = found[:, found[0] & np.uint64(PARTS - 1) == part]
    return in_groups(found, found[0] // np.uint64(PARTS) % np.uint64(groups), groups)


def row_sums(row: np.ndarray, values: np.ndarray) -> np.ndarray:
    """Each ``row`` once, and below it the sums of its ``values``."""
    rows, owner = np.unique(row, return_inverse=True)
    sums = [np.bincount(owner, v, len(rows)).astype(float).view(np.uint64) for v in values.view(np.float64)]
    return np.stack([rows, *sums])


def look_up(asked: pa.Table, values: pa.Table, groups: int) -> pa.Table:
    """Sums of the ``values`` of one group's runs for each row that asks for them, in groups of rows."""
    known, (key, row) = from_groups(values["numbers"], 1 + len(SUMS)), from_groups(asked["numbers"], 2)
    known, order = known[:, np.argsort(known[0])], np.argsort(key)
    place, hit = places(known[0], key[order])
    sums = row_sums(row[order[hit]], known[1:, place[hit]])
    return pa.Table.from_batches([in_groups(sums, sums[0] % np.uint64(groups), groups)])


def rare_values(scored: DataFrame, rest: DataFrame, part: int, groups: int) -> DataFrame:
    """For each ``row`` of ``scored``, the sums of the values in ``rest`` of its ``runs`` that are in ``part``.

    A row has runs in many groups of hashes. What they add to it is shuffled in packed groups of rows,
    so the number of shuffled rows follows that of the groups alone.
    """

    def asked(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for row, runs in (b.slice(k, 4 * TOGETHER).columns for b in batches for k in range(0, b.num_rows, 4 * TOGETHER)):
            key = np.frombuffer(b"".join(runs.to_pylist()), np.uint64)
            rows = np.repeat(row.to_numpy(), pc.binary_length(runs).to_numpy() // 8)
            yield by_hash(np.stack([key, rows.view(np.uint64)]), part, groups)

    def given(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for found in gathered(batches):
            yield by_hash(found, part, groups)

    def added(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sums = np.zeros((1 + len(SUMS), 0), np.uint64)
        for batch in batches:
            sums = np.concatenate([sums, from_groups(batch.column(1), len(sums))], axis=1)
            sums = row_sums(sums[0], sums[1:])
        columns = [pa.array(sums[0].view(np.int64)), *map(pa.array, sums[1:].view(np.float64))]
        yield pa.RecordBatch.from_arrays(columns, ["row", *SUMS])

    schema = "group int, numbers binary"
    runs = scored.select("row", "runs").mapInArrow(asked, schema)
    known = rest.where(F.col("key").bitwiseAND(F.lit(PARTS - 1)) == part).select("key", *SUMS)
    values = known.mapInArrow(given, schema)
    found = runs.groupBy("group").cogroup(values.groupBy("group")).applyInArrow(lambda a, v: look_up(a, v, groups), schema)
    return found.repartition(groups, "group").mapInArrow(added, f"row bigint, {', '.join(f'{c} double' for c in SUMS)}")


def with_rare_values(scored: DataFrame, rest: DataFrame, groups: int) -> DataFrame:
    """``scored`` with the sums of the values in ``rest`` of its ``runs``, which are on disk only until they are looked up."""
    scratch = Scratch(scored.sparkSession)
    asked = scratch.saved(scored, "runs_of_texts")
    found = [saved(rare_values(asked, rest, part, groups), f"rare_values_{part}") for part in range(PARTS)]
    scored = saved(asked.drop("runs"), "text_scores")
    scratch.remove()
    rare = reduce(DataFrame.union, found).groupBy("row").agg(*[F.sum(c).alias(f"rare_{c}") for c in SUMS])
    return scored.join(rare, "row", "left")


def score_texts(
    docs: DataFrame,
    training: Column,
    id_col: str = "doc_id",
    text_col: str = "text",
    common_share: float = 2e-7,
    least_count: int = 20,
) -> DataFrame:
    """One row per document with the model's score and that of single words.

    ``score`` is the model's log10-probability of the text: the sum over its tokens,
    each predicted by the tree (see :func:`grow`) from the tokens before it. Without
    a kept context, a token seen c times has the probability c / (N + S), with N
    (``train_tokens``) tokens in the rows where ``training`` holds and S words seen
    once there. All words never seen are one symbol, which has S / (N + S).
    ``word_score`` is the score without any context, so ``score - word_score`` is
    what the tree adds.
    ``base_score`` gives each token (c + 0.5) / (N + 0.5 (V + 1)) instead, over
    the same symbols, with V different tokens.
    ``n_tokens`` and ``n_known`` count the text's tokens, all and those with
    c > 0; the end of a text is a token.

    Words and runs of words with more than ``common_share`` of all tokens are sent
    to every task with their values; rarer ones are looked up in groups of hashes,
    which therefore have no hot key and a size that doesn't grow with the corpus.
    ``PARTS`` parts of the runs are looked up one after another, and the shuffle files
    of each go before the next one, so they never lie on disk all at once. For the same
    reason the texts are scored in ``SHARES`` shares, by a hash of the text. NULL is an
    empty text; repeated rows are scored each on its own; other columns are ignored.
    """
    with shuffles_removed(docs.sparkSession):
        texts, docs = docs.where(training).select(text_col), docs.select(id_col, text_col)
        score, rest, total = _learned(docs.schema[0].dataType.simpleString(), texts, common_share, least_count)
        share = F.pmod(F.xxhash64(text_col), F.lit(SHARES))
        shares = [score(docs.where(share == k)) for k in range(SHARES)]
        scored = [with_rare_values(s, rest, max(FEWEST, total // GROUPED)) for s in shares]
    both = {c: F.col(c) + F.coalesce(f"rare_{c}", F.lit(0.0)) for c in SUMS}
    return reduce(DataFrame.union, scored).select(
        F.col("id").alias(id_col),
        "n_tokens",
        F.round(both["known"]).cast("bigint").alias("n_known"),
        F.lit(total).cast("bigint").alias("train_tokens"),
        *[both[c].alias(c) for c in ("base_score", "word_score", "score")],
    )
