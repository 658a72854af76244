"""Packing tokenised documents into training sequences by minimum bin slack.

Every task packs the documents it reads in pools of bounded size. A document longer than a sequence
first fills whole sequences. Of the remaining lengths the longest opens a sequence, and a bitset of
reachable sums finds the set of other lengths that comes closest to filling it. Where none fills it,
one document is cut to fit. What is left at the end of a pool is cut at powers of two, which are
sequence lengths that need no padding.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Generator, Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame

from quarry.llm.tokenids import word_tokenizer

SEQUENCE_TOKENS = 4096
POOL_TOKENS = 4_000_000
TEXTS_AT_ONCE = 1_000
PIECES_AT_ONCE = 500


def best_fill(counts: dict[int, int], space: int) -> dict[int, int]:
    """How many of each length to take so that their sum comes closest to ``space`` from below.

    Bit s of the sums is set if s can be reached. Lengths go in as bundles of 1, 2, 4, ... pieces. The
    sums before each bundle are kept, to trace back which bundles the best sum consists of.
    """
    sums, inside, steps = 1, (1 << (space + 1)) - 1, []
    for length in range(space, 0, -1):
        left = min(counts.get(length, 0), space // length)
        bundle = 1
        while left > 0 and not sums >> space:
            bundle = min(bundle, left)
            steps.append((length, bundle, sums))
            sums |= (sums << (length * bundle)) & inside
            left -= bundle
            bundle *= 2
        if sums >> space:
            break
    total, taken = sums.bit_length() - 1, defaultdict(int)
    for length, bundle, before in reversed(steps):
        if not before >> total & 1:
            taken[length] += bundle
            total -= length * bundle
    return dict(taken)


def pack(lengths: list[int], room: int = SEQUENCE_TOKENS) -> list[list[tuple[int, int, int]]]:
    """Sequences of pieces (document, start, length) that hold every token of every document once."""
    sequences, open_pieces, counts = [], defaultdict(list), defaultdict(int)

    def put(doc: int, start: int, length: int) -> None:
        open_pieces[length].append((doc, start))
        counts[length] += 1

    for doc, total in enumerate(lengths):
        whole = total - total % room
        sequences += [[(doc, start, room)] for start in range(0, whole, room)]
        if total > whole:
            put(doc, whole, total - whole)

    def take(length: int) -> tuple[int, int, int]:
        doc, start = open_pieces[length].pop()
        counts[length] -= 1
        if not counts[length]:
            del open_pieces[length], counts[length]
        return doc, start, length

    while open_pieces:
        sequence = [take(max(open_pieces))]
        space = room - sequence[0][2]
        for length, count in best_fill(counts, space).items():
            sequence += [take(length) for _ in range(count)]
            space -= length * count
        if space and open_pieces:
            doc, start, length = take(max(open_pieces))
            sequence.append((doc, start, space))
            put(doc, start + space, length - space)
            space = 0
        sequences += [sequence] if not space else _at_powers_of_two(sequence)
    return sequences


def _at_powers_of_two(pieces: list[tuple[int, int, int]]) -> list[list[tuple[int, int, int]]]:
    """Cut a last, partly filled sequence into sequences whose lengths are powers of two."""
    left, sequences = sum(length for _, _, length in pieces), []
    pieces = pieces[::-1]
    while left:
        space = 1 << (left.bit_length() - 1)
        left -= space
        sequences.append([])
        while space:
            doc, start, length = pieces.pop()
            if length > space:
                pieces.append((doc, start + space, length - space))
            sequences[-1].append((doc, start, min(length, space)))
            space -= min(length, space)
    return sequences


def _pack_task(tokenizer_file: str, end_id: int, room: int):
    def packed(docs: list[pa.Array], ids: list[np.ndarray], first: int) -> Generator[pa.RecordBatch, None, int]:
        """The pieces of one pool. Its sequences are numbered from ``first``; returns the next number."""
        names, totals = pa.concat_arrays(docs), np.array([len(x) for x in ids])
        rows = [(*piece, first + k) for k, sequence in enumerate(pack(totals.tolist(), room)) for piece in sequence]
        doc, start, length, number = (np.array(x, np.int64) for x in zip(*rows))
        before = np.cumsum(length) - length
        heads = np.flatnonzero(np.concatenate(([True], number[1:] != number[:-1])))
        offset = before - np.repeat(before[heads], np.diff(np.append(heads, len(number))))
        for at in range(0, len(rows), PIECES_AT_ONCE):
            part = slice(at, at + PIECES_AT_ONCE)
            tokens = [ids[d][s : s + n].astype("<u4").tobytes() for d, s, n, _ in rows[part]]
            columns = [names.take(pa.array(doc[part])), *[pa.array(x[part]) for x in (start, length, totals[doc], number, offset)], pa.array(tokens, pa.binary())]
            yield pa.RecordBatch.from_arrays(columns, ["id", "start", "length", "doc_tokens", "sequence_id", "offset", "ids"])
        return int(number[-1]) + 1

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tokenizer, number = word_tokenizer(tokenizer_file), TaskContext.get().partitionId() << 32
        docs, ids, held = [], [], 0
        for batch in batches:
            for at in range(0, len(batch), TEXTS_AT_ONCE):
                part = batch.slice(at, TEXTS_AT_ONCE)
                encoded = tokenizer.encode(part.column(1), end_id)
                docs.append(part.column(0))
                ids += encoded
                held += sum(map(len, encoded))
                if held > POOL_TOKENS:
                    number = yield from packed(docs, ids, number)
                    docs, ids, held = [], [], 0
        if ids:
            yield from packed(docs, ids, number)

    return run


def pack_documents(docs: DataFrame, tokenizer_file: str, id_col: str = "doc_id", text_col: str = "text", end_id: int = 2, sequence_tokens: int = SEQUENCE_TOKENS) -> DataFrame:
    """Pieces of documents with their place in a sequence, and their token ids.

    A document's tokens are those of its text and ``end_id``; null text counts as empty. Every token is
    in exactly one piece. ``start`` counts the document's tokens before the piece, ``offset`` the
    sequence's. ``ids`` holds little-endian unsigned 32-bit numbers. Rows with equal ids are packed as
    documents of their own. The executors read the tokenizer from ``tokenizer_file``.
    """
    rows = docs.select(docs[id_col].alias("id"), docs[text_col].alias("text"))
    kind = rows.schema["id"].dataType.simpleString()
    schema = f"id {kind}, start bigint, length bigint, doc_tokens bigint, sequence_id bigint, offset bigint, ids binary"
    return rows.mapInArrow(_pack_task(tokenizer_file, end_id, sequence_tokens), schema).withColumnRenamed("id", id_col)
