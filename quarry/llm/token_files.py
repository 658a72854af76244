"""Token ids of a corpus in compact files: patched frame-of-reference blocks with an index.

Documents are tokenised in ascending order of their ids and written as a Parquet table of segments.
A segment holds whole documents. Its ids, laid end to end, are cut into blocks of 1,024:

    minimum     uint32   subtracted from every id of the block
    width       uint8    bits of a packed number, enough for 90% of them
    exceptions  uint16   how many numbers are wider than that
    packed      the low bits of all numbers, lowest bit first
    places      uint16 for each exception: its place in the block
    values      uint32 for each exception: the whole number

All numbers are little-endian. ``block_starts`` tells where each block begins, so one block can be read
alone; ``doc_tokens`` tells how the segment's ids fall into documents.
"""

from __future__ import annotations

import struct
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from quarry.llm.tokenids import spaced_tokenizer

BLOCK_IDS = 1024
FITTING_SHARE = 0.9
SEGMENT_IDS = 1 << 18
TEXTS_AT_ONCE = 250

_HEAD = struct.Struct("<IBH")


def pack_block(ids: np.ndarray) -> bytes:
    """One block of up to ``BLOCK_IDS`` unsigned 32-bit ids."""
    low = int(ids.min())
    over = (ids - np.uint32(low)).astype("<u4")
    rank = int(np.ceil(len(over) * FITTING_SHARE)) - 1
    width = int(np.partition(over, rank)[rank]).bit_length()
    wide = np.flatnonzero(over >> np.uint32(width)) if width < 32 else np.zeros(0, np.int64)
    bits = np.unpackbits(over.view(np.uint8).reshape(-1, 4), axis=1, count=width, bitorder="little")
    packed = np.packbits(bits, bitorder="little")
    return _HEAD.pack(low, width, len(wide)) + packed.tobytes() + wide.astype("<u2").tobytes() + over[wide].tobytes()


def unpack_block(data: bytes, start: int, count: int) -> np.ndarray:
    """The ``count`` ids of the block that begins at byte ``start``."""
    low, width, exceptions = _HEAD.unpack_from(data, start)
    at = start + _HEAD.size
    size = (count * width + 7) // 8
    numbers = np.zeros((count, 32), np.uint8)
    numbers[:, :width] = np.unpackbits(np.frombuffer(data, np.uint8, size, at), count=count * width, bitorder="little").reshape(count, width)
    over = np.packbits(numbers, axis=1, bitorder="little").view("<u4").ravel()
    places = np.frombuffer(data, "<u2", exceptions, at + size)
    over[places] = np.frombuffer(data, "<u4", exceptions, at + size + 2 * exceptions)
    return over + np.uint32(low)


def pack_ids(ids: np.ndarray) -> tuple[bytes, list[int]]:
    """All blocks of a segment, end to end, and where each begins."""
    blocks, starts, size = [], [], 0
    for at in range(0, len(ids), BLOCK_IDS):
        blocks.append(pack_block(ids[at : at + BLOCK_IDS]))
        starts.append(size)
        size += len(blocks[-1])
    return b"".join(blocks), starts


def unpack_ids(data: bytes, starts: list[int], count: int) -> np.ndarray:
    """All ids of a segment."""
    return np.concatenate([unpack_block(data, start, min(BLOCK_IDS, count - k * BLOCK_IDS)) for k, start in enumerate(starts)])


def _write_task(tokenizer_file: str, end_id: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tokenizer, part = spaced_tokenizer(tokenizer_file), TaskContext.get().partitionId()
        docs, ids, held, before = [], [], 0, 0

        def segment() -> pa.RecordBatch:
            data, starts = pack_ids(np.concatenate(ids))
            names = pa.concat_arrays(docs)
            columns = {
                "part": pa.array([part], pa.int32()),
                "first_id": pa.array([before], pa.int64()),
                "doc_ids": pa.ListArray.from_arrays(pa.array([0, len(names)], pa.int32()), names),
                "doc_tokens": pa.array([[len(x) for x in ids]], pa.list_(pa.int64())),
                "block_starts": pa.array([starts], pa.list_(pa.int64())),
                "blocks": pa.array([data], pa.binary()),
            }
            return pa.RecordBatch.from_pydict(columns)

        for batch in batches:
            for at in range(0, len(batch), TEXTS_AT_ONCE):
                slice_ = batch.slice(at, TEXTS_AT_ONCE)
                encoded = tokenizer.encode(slice_.column(1), end_id)
                docs.append(slice_.column(0))
                ids += encoded
                held += sum(map(len, encoded))
                if held >= SEGMENT_IDS:
                    yield segment()
                    docs, ids, held, before = [], [], 0, before + held
        if ids:
            yield segment()

    return run


def write_token_files(docs: DataFrame, folder: str, tokenizer_file: str, id_col: str = "doc_id", text_col: str = "text", end_id: int = 2) -> None:
    """Write the token ids of all documents to a new folder, in ascending order of the document ids.

    ``end_id`` follows the ids of each text; null text counts as empty. Null document ids come first. Rows
    with equal ids all stay, ordered by a hash of their text. An empty table gives a folder without segments.
    The executors read the tokenizer, which must be a byte-level one, from ``tokenizer_file``.
    """
    rows = docs.select(docs[id_col].alias("id"), docs[text_col].alias("text"))
    order = [F.col("id"), F.xxhash64("text")]
    kind = rows.schema["id"].dataType.simpleString()
    schema = f"part int, first_id bigint, doc_ids array<{kind}>, doc_tokens array<bigint>, block_starts array<bigint>, blocks binary"
    ordered = rows.repartitionByRange(*order).sortWithinPartitions(*order)
    ordered.mapInArrow(_write_task(tokenizer_file, end_id), schema).write.parquet(folder)


def _read_segments(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for row in range(len(batch)):
            start, docs, tokens, starts, data = (batch.column(k)[row] for k in range(5))
            tokens = np.array(tokens.as_py(), np.int64)
            ids = unpack_ids(data.as_py(), starts.as_py(), int(tokens.sum()))
            ends = np.cumsum(tokens)
            raw = pa.py_buffer(ids.astype("<u4").tobytes())
            offsets = pa.py_buffer(np.concatenate(([0], ends * 4)).astype(np.int64).tobytes())
            each = pa.Array.from_buffers(pa.large_binary(), len(tokens), [None, offsets, raw]).cast(pa.binary())
            yield pa.RecordBatch.from_arrays([docs.values, pa.array(start.as_py() + ends - tokens), pa.array(tokens), each], ["id", "start", "n_tokens", "ids"])


def read_token_files(spark: SparkSession, folder: str, id_col: str = "doc_id") -> DataFrame:
    """One row for each document of the files: its ids, how many, and how many of the corpus come before.

    ``ids`` holds little-endian unsigned 32-bit numbers. A part is what one task wrote, so the table that
    numbers the parts has a row for each task.
    """
    segments = spark.read.parquet(folder)
    held = F.aggregate("doc_tokens", F.lit(0).cast("bigint"), lambda total, n: total + n)
    parts = segments.groupBy("part").agg(F.sum(held).alias("held"))
    before = F.sum("held").over(Window.orderBy("part")) - F.col("held")
    placed = segments.join(parts.select("part", before.alias("before")), "part")
    kind = segments.schema["doc_ids"].dataType.elementType.simpleString()
    rows = placed.select(F.col("before") + F.col("first_id"), "doc_ids", "doc_tokens", "block_starts", "blocks")
    return rows.mapInArrow(_read_segments, f"id {kind}, start bigint, n_tokens bigint, ids binary").withColumnRenamed("id", id_col)
