"""Runs of words that repeat with a fixed period, such as a line or menu copied over and over.

Short periods are found by comparing every word with the one a period further on.
Longer ones come from string synchronising sets (Kempa and Kociumaka, 2019): at
each scale, a power of two, hashes select positions that depend only on the words
right behind them, so what repeats has the same positions selected in each copy.
Two neighbouring positions with equal words behind them propose their distance as a
period, and comparing words settles how far it reaches. Stretches of much shorter
periods would select nothing or everything; they are known from smaller scales and
left out.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from flatlens.llm.repeats import ODD, mixed

#: How often a run has to repeat at least. The scales are spaced for four times or more.
TIMES = 4
#: Periods below this are found by comparing all words.
FIRST_SCALE = 8
#: Words searched together, unless a single text has more.
TOGETHER = 200_000
NOWHERE = np.uint64(0xFFFFFFFFFFFFFFFF)


def _equal_stretch(a: np.ndarray, b: np.ndarray) -> int:
    """How many values from the start on are equal in both."""
    size, step, at = min(len(a), len(b)), 64, 0
    while at < size:
        end = min(size, at + step)
        differs = a[at:end] != b[at:end]
        if differs.any():
            return at + int(differs.argmax())
        at, step = at + step, step * 2
    return size


def _short_periods(words: np.ndarray, found: dict) -> None:
    for period in range(1, min(FIRST_SCALE, len(words))):
        other = np.flatnonzero(words[period:] != words[:-period])
        ends = np.concatenate([other, [len(words) - period]])
        starts = np.concatenate([[0], other + 1])
        long = ends - starts + period >= TIMES * period
        for start, end in zip(starts[long].tolist(), ends[long].tolist()):
            found.setdefault((start, end + period - start), period)


def _selected(hashes: np.ndarray, scale: int, found: dict) -> np.ndarray:
    """The synchronising set: positions that hold, or stand ``scale`` before, the smallest hash in between."""
    covered = np.zeros(len(hashes) + 1, np.int64)
    for (start, length), period in found.items():
        if 4 * period <= scale <= length:
            covered[start] += 1
            covered[start + length - scale + 1] -= 1
    hashes = np.where(np.cumsum(covered[:-1]) > 0, NOWHERE, hashes)
    lowest, width = hashes, 1
    while width < scale:
        lowest, width = np.minimum(lowest[:-width], lowest[width:]), 2 * width
    lowest = np.minimum(lowest[:-1], lowest[1:])
    ends = (lowest == hashes[:-scale]) | (lowest == hashes[scale:])
    return np.flatnonzero(ends & (lowest != NOWHERE))


def find_runs(words: np.ndarray, longest_text: int | None = None) -> list[tuple[int, int, int]]:
    """Every ``(start, length, period)`` in a sequence of numbered words, sorted by start, then period.

    A run has its smallest period, repeats at least :data:`TIMES` times and cannot be
    extended on either side. ``longest_text`` bounds the length of a run, if known.
    """
    found: dict = {}
    _short_periods(words, found)
    hashes, width = mixed(words.astype(np.int64).view(np.uint64) * np.uint64(ODD) + np.uint64(1)), 1
    scale = FIRST_SCALE
    while TIMES * scale <= min(len(words), longest_text or len(words)):
        while width < scale:
            hashes, width = mixed(hashes[:-width] * np.uint64(ODD) + hashes[width:]), 2 * width
        places = _selected(hashes, scale, found)
        behind = mixed(hashes[places] * np.uint64(ODD) + hashes[places + scale])
        order = np.argsort(behind, kind="stable")
        places, behind = places[order], behind[order]
        period = np.diff(places)
        near = np.flatnonzero((behind[1:] == behind[:-1]) & (period >= scale) & (period < 2 * scale))
        reached = (0, 0)
        for gap, at in sorted(zip(period[near].tolist(), places[near].tolist())):
            if reached[0] == gap and at < reached[1]:
                continue
            end = at + gap + _equal_stretch(words[at:], words[at + gap :])
            start = at - _equal_stretch(words[:at][::-1], words[: at + gap][::-1])
            reached = (gap, end - gap)
            if end - start >= TIMES * gap:
                found.setdefault((start, end - start), gap)
        scale *= 2
    return sorted((start, length, period) for (start, length), period in found.items())


def _searched(texts: list[list[bytes]]) -> list[list[tuple[int, int, int]]]:
    """The runs of each text. The texts are joined by numbers that occur once, which no run crosses."""
    numbers: dict = {}
    joined, starts = [], []
    for n, text in enumerate(texts):
        starts.append(len(joined))
        joined += [numbers.setdefault(word, len(numbers)) for word in text]
        joined.append(-1 - n)
    runs: list[list] = [[] for _ in texts]
    found = find_runs(np.array(joined, np.int64), max(map(len, texts), default=0))
    owners = np.searchsorted(starts, [start for start, _, _ in found], "right") - 1
    for owner, (start, length, period) in zip(owners.tolist(), found):
        runs[owner].append((start - starts[owner], length, period))
    return runs


def _without_copies(words: list[bytes], runs: list[tuple[int, int, int]]) -> list[bytes]:
    if not runs:
        return words
    change = np.zeros(len(words) + 1, np.int64)
    for start, length, period in runs:
        change[start + period] += 1
        change[start + length] -= 1
    return [words[i] for i in np.flatnonzero(np.cumsum(change[:-1]) == 0).tolist()]


def collapse_runs(docs: DataFrame, least_length: int = 6, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """One row per document: ``runs`` and ``kept_text``, where each run is cut to its first period.

    ``runs`` is an array of structs ``start`` (word number from 0), ``length`` and
    ``period``, sorted by start and period: every stretch of at least
    ``least_length`` words that repeats four times or more and cannot be extended.
    ``kept_text`` has the words that are left, joined by one space; a word goes if
    any run has it after its first period. Words are whatever stands between ASCII
    white space, compared unchanged. NULL and empty texts have no words; repeated
    rows give repeated results; other columns are ignored. Nothing is shuffled, and
    a text of any length is searched whole.
    """
    run = pa.list_(pa.struct([("start", pa.int64()), ("length", pa.int64()), ("period", pa.int64())]))

    def result(ids: pa.Array, texts: list[list[bytes]]) -> pa.RecordBatch:
        runs = [[r for r in found if r[1] >= least_length] for found in _searched(texts)]
        kept = [b" ".join(_without_copies(words, found)).decode() for words, found in zip(texts, runs)]
        listed = pa.array([[dict(zip(("start", "length", "period"), r)) for r in found] for found in runs], run)
        return pa.RecordBatch.from_arrays([ids, listed, pa.array(kept, pa.string())], [id_col, "runs", "kept_text"])

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts, first, size = [], 0, 0
            for n, text in enumerate(batch.column(1)):
                texts.append((text.as_py() or "").encode().split())
                size += len(texts[-1])
                if size >= TOGETHER or n == batch.num_rows - 1:
                    yield result(batch.column(0).slice(first, len(texts)), texts)
                    texts, first, size = [], n + 1, 0

    kind = docs.schema[id_col].dataType.simpleString()
    schema = f"{id_col} {kind}, runs array<struct<start: bigint, length: bigint, period: bigint>>, kept_text string"
    return docs.select(id_col, text_col).mapInArrow(search, schema)
