"""Token ids on disk as compressed byte or bit planes, with a chunk index.

A token file is a Parquet table with one row per chunk of whole documents, in
ascending id order. The ids of a chunk are cut into blocks of a fixed size. A
block is transposed -- all lowest bytes (or bits) of its ids first, then all
next ones -- and each such plane is compressed with zstandard: planes of high
bytes are nearly constant and shrink to almost nothing. The other columns are
the chunk index: which documents a chunk holds, how many ids each has, and how
long each plane is. Writing through Spark makes the files appear only when all
tasks have succeeded, on any file system that Spark can write.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import zstandard
from pyspark import Broadcast, TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from flatlens.llm.tokens import TOGETHER, text_encoder

BLOCK = 1 << 16


def to_planes(ids: bytes, bits: bool = False, level: int = 3) -> tuple[bytes, list[int]]:
    """Compressed planes of little-endian 32-bit ids, end to end, and the length of each."""
    compress, planes = zstandard.ZstdCompressor(level=level).compress, []
    for k in range(0, len(ids), 4 * BLOCK):
        block = np.frombuffer(ids[k : k + 4 * BLOCK], np.uint8).reshape(-1, 4)
        if bits:
            block = np.packbits(np.unpackbits(block, axis=1), axis=0)
        planes += [compress(plane.tobytes()) for plane in block.T]
    return b"".join(planes), [len(p) for p in planes]


def from_planes(planes: bytes, sizes: list[int], tokens: int, bits: bool = False) -> bytes:
    """The ids that :func:`to_planes` was given; ``tokens`` is their number."""
    expand, ids, at = zstandard.ZstdDecompressor().decompress, [], 0
    step = 32 if bits else 4
    for k in range(0, len(sizes), step):
        rows = []
        for size in sizes[k : k + step]:
            rows.append(np.frombuffer(expand(planes[at : at + size]), np.uint8))
            at += size
        block = np.stack(rows, axis=1)
        if bits:
            block = np.packbits(np.unpackbits(block, axis=0, count=min(BLOCK, tokens - k // step * BLOCK)), axis=1)
        ids.append(block.tobytes())
    return b"".join(ids)


def write_token_files(
    docs: DataFrame,
    path: str,
    tokenizer: Broadcast,
    bits: bool = False,
    chunk_tokens: int = 1 << 18,
    id_col: str = "doc_id",
    text_col: str = "text",
) -> None:
    """Encodes every whole text and writes the ids to a new folder ``path``.

    Texts are dealt out by ranges of their id, so that each task writes one run
    of documents. NULL and empty texts have the end id alone; rows without an id
    come first; rows with the same id lie side by side; other columns are ignored.
    A chunk is closed once it has ``chunk_tokens`` ids.
    """

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder, part = text_encoder(tokenizer.value), TaskContext.get().partitionId()
        first, held, doc_ids, texts = 0, 0, [], []

        def row(types: pa.DataType) -> pa.RecordBatch:
            planes, sizes = to_planes(b"".join(texts), bits)
            columns = {
                "part": pa.array([part], pa.int32()),
                "first": pa.array([first], pa.int64()),
                "doc_ids": pa.array([doc_ids], pa.list_(types)),
                "doc_tokens": pa.array([[len(t) // 4 for t in texts]], pa.list_(pa.int64())),
                "bit_planes": pa.array([bits]),
                "plane_sizes": pa.array([sizes], pa.list_(pa.int32())),
                "planes": pa.array([planes], pa.binary()),
            }
            return pa.RecordBatch.from_pydict(columns)

        types = pa.int64()
        for batch in batches:
            types = batch.column(0).type
            for k in range(0, batch.num_rows, TOGETHER):
                part_of_batch = batch.slice(k, TOGETHER)
                for doc_id, ids in zip(part_of_batch.column(0).to_pylist(), encoder.encode(part_of_batch.column(1))):
                    doc_ids.append(doc_id)
                    texts.append(ids)
                    held += len(ids) // 4
                    if held >= chunk_tokens:
                        yield row(types)
                        first, held, doc_ids, texts = first + held, 0, [], []
        if texts:
            yield row(types)

    kind = docs.schema[id_col].dataType.simpleString()
    schema = (
        f"part int, first bigint, doc_ids array<{kind}>, doc_tokens array<bigint>,"
        " bit_planes boolean, plane_sizes array<int>, planes binary"
    )
    texts = docs.select(id_col, text_col).repartitionByRange(id_col).sortWithinPartitions(id_col, text_col)
    texts.mapInArrow(write, schema).write.option("compression", "none").parquet(path)


def read_token_files(spark: SparkSession, path: str, id_col: str = "doc_id") -> DataFrame:
    """One row per document: its id, ``start`` (ids of all documents before it) and ``ids``.

    Chunks are read side by side. A chunk's place in the whole is its place in
    its file part plus the lengths of the parts before; that table has one row per
    writing task, so it is sent to every reader.
    """
    chunks = spark.read.parquet(path)
    tokens = F.aggregate("doc_tokens", F.lit(0).cast("bigint"), lambda a, b: a + b)
    parts = chunks.groupBy("part").agg(F.sum(tokens).alias("tokens"))
    before = Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    parts = parts.select("part", F.coalesce(F.sum("tokens").over(before), F.lit(0)).alias("before"))
    chunks = chunks.join(F.broadcast(parts), "part").withColumn("start", F.col("before") + F.col("first"))

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for i in range(batch.num_rows):
                row = {n: batch.column(n)[i].as_py() for n in batch.schema.names if n != "doc_ids"}
                counts = row["doc_tokens"]
                ids = from_planes(row["planes"], row["plane_sizes"], sum(counts), row["bit_planes"])
                ends = np.cumsum(counts).tolist()
                begins = [0, *ends[:-1]]
                columns = [
                    batch.column("doc_ids")[i].values,
                    pa.array([row["start"] + b for b in begins], pa.int64()),
                    pa.array([ids[4 * b : 4 * e] for b, e in zip(begins, ends)], pa.binary()),
                ]
                yield pa.RecordBatch.from_arrays(columns, [id_col, "start", "ids"])

    kind = chunks.schema["doc_ids"].dataType.elementType.simpleString()
    return chunks.mapInArrow(read, f"{id_col} {kind}, start bigint, ids binary")
