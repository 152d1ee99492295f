"""Packing documents into training sequences of a fixed number of tokens.

Each task keeps a fixed number of open sequences. A document's tail goes to the
open sequence that it fills best; if it fits none, the fullest is filled up with
its first tokens and closed. What is open at the end of a task is merged with
the rests of neighbouring tasks.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import pandas as pd
import pyarrow as pa
from pyspark import Broadcast, TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from flatlens.llm.tables import saved
from flatlens.llm.tokens import TOGETHER, text_encoder

WIDTH = 4  # bytes of an id
#: doc_id, number of its ids before the piece, the piece's ids, ids of the document
Piece = tuple[object, int, bytes, int]


class OpenSequences:
    """Bounded-space best fit: at most ``limit`` sequences are open at a time."""

    def __init__(self, size: int, limit: int):
        self.size, self.limit = size * WIDTH, limit
        self.open: list[tuple[int, list[Piece]]] = []

    def add(self, doc_id: object, ids: bytes) -> Iterator[list[Piece]]:
        """Places one document; gives the sequences that this fills."""
        tokens, at = len(ids) // WIDTH, 0
        piece = lambda end: (doc_id, at // WIDTH, ids[at:end], tokens)
        while len(ids) - at >= self.size:
            yield [piece(at + self.size)]
            at += self.size
        while at < len(ids):
            rest = len(ids) - at
            fitting = [i for i, (free, _) in enumerate(self.open) if free >= rest]
            if not fitting and len(self.open) < self.limit:
                self.open.append((self.size, []))
                fitting = [len(self.open) - 1]
            best = min(fitting or range(len(self.open)), key=lambda i: self.open[i][0])
            free, pieces = self.open[best]
            end = at + min(free, rest)
            pieces.append(piece(end))
            self.open[best] = (free - (end - at), pieces)
            at = end
            if not self.open[best][0]:
                yield self.open.pop(best)[1]


def cut(pieces: Iterable[Piece], size: int) -> Iterator[list[Piece]]:
    """Lays the pieces end to end and cuts them into full sequences.

    What is left at the end becomes sequences whose sizes are powers of two, so
    none needs padding.
    """
    pieces = list(pieces)
    left = sum(len(ids) for _, _, ids, _ in pieces) // WIDTH
    sequence, free = [], 0
    for doc_id, start, ids, tokens in pieces:
        at = 0
        while at < len(ids):
            if not free:
                room = size if left >= size else 1 << (left.bit_length() - 1)
                left, free = left - room, room * WIDTH
            end = min(len(ids), at + free)
            sequence.append((doc_id, start + at // WIDTH, ids[at:end], tokens))
            free, at = free - (end - at), end
            if not free:
                yield sequence
                sequence = []


def _rows(sequence: list[Piece], sequence_id: int | None) -> Iterator[tuple]:
    offset = 0
    for doc_id, start, ids, tokens in sequence:
        yield doc_id, start, ids, tokens, sequence_id, offset
        offset += len(ids) // WIDTH


def pack(
    docs: DataFrame,
    tokenizer: Broadcast,
    size: int = 4096,
    open_sequences: int = 32,
    merged_tasks: int = 64,
    id_col: str = "doc_id",
    text_col: str = "text",
) -> DataFrame:
    """One row per piece of a document: which ids lie where in which sequence.

    ``start`` counts the document's ids before the piece, ``ids`` holds its ids
    as little-endian unsigned 32-bit integers, ``doc_tokens`` counts all ids of
    the document, ``sequence_id`` and ``offset`` say where the piece lies. Every
    id is in exactly one piece. Sequences have ``size`` ids, but for the last
    few of each group of ``merged_tasks`` tasks, whose sizes are powers of two.

    NULL and empty texts have the end id alone; repeated rows are packed each on
    its own; other columns are ignored. A task holds ``open_sequences`` sequences
    and a merge ``open_sequences * merged_tasks``, however large the table is.
    """
    kind = docs.schema[id_col].dataType.simpleString()
    schema = f"doc_id {kind}, start bigint, ids binary, doc_tokens bigint, sequence_id bigint, offset bigint"

    def place(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder, packer = text_encoder(tokenizer.value), OpenSequences(size, open_sequences)
        task, closed = TaskContext.get().partitionId(), 0
        names = ["doc_id", "start", "ids", "doc_tokens", "sequence_id", "offset", "task"]

        def table(rows: list[tuple], types: pa.DataType) -> pa.RecordBatch:
            columns = list(zip(*rows)) or [[]] * 6
            kinds = [types, pa.int64(), pa.binary(), pa.int64(), pa.int64(), pa.int64()]
            arrays = [pa.array(c, k) for c, k in zip(columns, kinds)]
            return pa.RecordBatch.from_arrays([*arrays, pa.array([task] * len(rows), pa.int64())], names)

        types = pa.int64()
        for batch in batches:
            types = batch.column(0).type
            for k in range(0, batch.num_rows, TOGETHER):
                part, rows = batch.slice(k, TOGETHER), []
                for doc_id, ids in zip(part.column(0).to_pylist(), encoder.encode(part.column(1))):
                    for sequence in packer.add(doc_id, ids):
                        rows += _rows(sequence, (task << 33) + closed)
                        closed += 1
                yield table(rows, types)
        for _, pieces in packer.open:
            yield table(list(_rows(pieces, None)), types)

    def merge(key: tuple, rows: pd.DataFrame) -> pd.DataFrame:
        rows = rows.sort_values(["task", "doc_id", "start"])
        pieces = rows[["doc_id", "start", "ids", "doc_tokens"]].itertuples(index=False, name=None)
        first = (1 << 62) + (key[0] << 33)
        merged = [r for n, sequence in enumerate(cut(pieces, size)) for r in _rows(sequence, first + n)]
        return pd.DataFrame(merged, columns=["doc_id", "start", "ids", "doc_tokens", "sequence_id", "offset"])

    placed = docs.select(id_col, text_col).mapInArrow(place, f"{schema}, task bigint")
    placed = saved(placed, "packed_pieces")
    rests = placed.where("sequence_id IS NULL").withColumn("group", F.floor(F.col("task") / merged_tasks))
    merged = rests.groupBy("group").applyInPandas(merge, schema)
    return placed.where("sequence_id IS NOT NULL").drop("task").union(merged).withColumnRenamed("doc_id", id_col)
