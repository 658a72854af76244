"""Similarity digests of texts made of their statistically improbable byte windows.

The entropy of every 32-byte window is followed from one window to the next. How rare an entropy is
in the whole corpus ranks the windows. A window is a feature if it is the rarest among its neighbours
often enough. Features go into a chain of Bloom filters, a new one after every 160 features. Two
fingerprints are as alike as their filters overlap beyond chance.
"""

from __future__ import annotations

import base64
from collections.abc import Iterator, Mapping
from hashlib import blake2b

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quarry.llm.wordarrays import TextBlock, mix, text_blocks

WINDOW = 32
NEIGHBOURS = 64
LEAST_WINS = 16
FILTER_BITS = 2048
FILTER_FEATURES = 160
HASHES = 5
LEAST_ENTROPY = 1.0  # bits per byte; windows below it are fillers such as rows of dashes

_SCALE = 1024
_STEP = 8
_TERMS = np.array([0.0 if c < 2 else c * np.log2(c) for c in range(WINDOW + 1)])
_RISE = np.concatenate(([0], np.round(np.diff(_TERMS) * _SCALE))).astype(np.int64)
BINS = int(_RISE.sum() >> _STEP) + 1
_FACTORS = mix(np.arange(1, WINDOW + 1, dtype=np.uint64)) | np.uint64(1)


def entropy_bins(block: TextBlock) -> np.ndarray:
    """For every byte that starts a window within its text, the window's entropy bin; else -1.

    With c_k bytes of value k in a window, sum(c_k log2 c_k) falls with the entropy. Its next value only
    needs the counts of the byte that leaves and the one that enters. Bin 0 is the highest entropy.
    """
    data, size = block.data, len(block.data)
    bins = np.full(size, -1, np.int64)
    if size < WINDOW:
        return bins
    later, earlier = np.zeros(size, np.uint8), np.zeros(size, np.uint8)
    for apart in range(1, WINDOW):
        same = (data[:-apart] == data[apart:]).view(np.uint8)
        later[:-apart] += same
        earlier[apart:] += same
    rise = _RISE[earlier + 1]
    changes = rise[WINDOW:] - _RISE[later[: size - WINDOW] + 1]
    bins[: size - WINDOW + 1] = (np.concatenate(([0], np.cumsum(changes))) + rise[:WINDOW].sum()) >> _STEP
    rows = np.diff(block.offsets)
    ends = np.repeat(block.offsets[1:], rows)
    bins[np.arange(size) + WINDOW > ends] = -1
    return bins


def _features(block: TextBlock, rank: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Row and hash of every feature, in text order. Texts without a window to use have plain features."""
    size, rows = len(block.data), np.repeat(np.arange(len(block)), np.diff(block.offsets))
    bins = entropy_bins(block)
    usable = np.flatnonzero((bins >= 0) & (rank[bins] >= 0))
    # Between texts lies a gap as wide as the neighbourhood, so that no text competes with another.
    spread = usable + rows[usable] * NEIGHBOURS + NEIGHBOURS
    never = np.int64(1) << 62
    keys = np.full(size + (len(block) + 2) * NEIGHBOURS, never)
    keys[spread] = (rank[bins[usable]] << 32) | spread
    reach = 1
    while reach < NEIGHBOURS:
        keys = np.minimum(keys[:-reach], keys[reach:])
        reach *= 2
    wins = np.bincount(keys[keys < never] & 0xFFFFFFFF, minlength=size + (len(block) + 2) * NEIGHBOURS)[spread]
    chosen = usable[wins >= LEAST_WINS]
    hashes = np.zeros(len(chosen), np.uint64)
    for k in range(WINDOW):
        hashes += (block.data[chosen + k].astype(np.uint64) + np.uint64(1)) * _FACTORS[k]
    found = rows[chosen]
    without = np.flatnonzero((np.bincount(found, minlength=len(block)) == 0) & (np.diff(block.offsets) > 0))
    parts = [_plain_features(block.data[block.offsets[r] : block.offsets[r + 1]].tobytes()) for r in without]
    found = np.concatenate((found, np.repeat(without, [len(p) for p in parts])))
    order = np.argsort(found, kind="stable")
    return found[order], mix(np.concatenate([hashes, *parts]))[order]


def _plain_features(text: bytes) -> np.ndarray:
    """Features of a text without a usable window: its four-byte strings if it is short, else the whole."""
    parts = {text[k : k + 4] for k in range(max(1, len(text) - 3))} if len(text) < 2 * WINDOW else {text}
    return np.array([int.from_bytes(blake2b(p, digest_size=8).digest(), "little") for p in sorted(parts)], np.uint64)


def text_filters(texts: pa.Array, rank: np.ndarray) -> list[np.ndarray]:
    """The chain of Bloom filters of each text, as rows of 64-bit words; none for an empty text."""
    chains: list[np.ndarray] = []
    for block in text_blocks(texts):
        rows, hashes = _features(block, rank)
        counts = np.bincount(rows, minlength=len(block))
        place = np.arange(len(rows)) - np.repeat(np.cumsum(counts) - counts, counts)
        needed = -(-counts // FILTER_FEATURES)
        ends = np.cumsum(needed)
        number = (ends - needed)[rows] + place // FILTER_FEATURES
        bits = np.zeros((int(ends[-1]) if len(ends) else 0, FILTER_BITS), bool)
        for k in range(HASHES):
            bits[number, ((hashes >> np.uint64(11 * k)) & np.uint64(FILTER_BITS - 1)).astype(np.int64)] = True
        packed = np.packbits(bits, axis=1).view(np.uint64)
        chains += [packed[end - count : end] for end, count in zip(ends, needed)]
    return chains


def likeness(a: np.ndarray, b: np.ndarray) -> float:
    """How far two chains overlap beyond chance, from 0 to 1.

    Every filter of the shorter chain counts with the best match it has in the other one. Empty
    chains are like each other only.
    """
    if not len(a) or not len(b):
        return float(len(a) == len(b))
    if len(a) > len(b):
        a, b = b, a
    held_a, held_b = np.bitwise_count(a).sum(axis=1, dtype=np.int64), np.bitwise_count(b).sum(axis=1, dtype=np.int64)
    both = np.bitwise_count(a[:, None] & b[None]).sum(axis=2, dtype=np.int64)
    chance = held_a[:, None] * held_b[None] / FILTER_BITS
    most = np.minimum(held_a[:, None], held_b[None])
    scores = np.clip((both - chance) / np.maximum(most - chance, 1e-9), 0, 1)
    return float(scores.max(axis=1).mean())


def rarity_ranks(docs: DataFrame, text_col: str = "text") -> np.ndarray:
    """Rank of every entropy bin by how few windows of all texts have it; -1 for fillers."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        seen = np.zeros(BINS + 1, np.int64)
        for batch in batches:
            for block in text_blocks(batch.column(0)):
                seen += np.bincount(entropy_bins(block) + 1, minlength=BINS + 1)
        yield pa.record_batch([pa.array(np.arange(BINS)), pa.array(seen[1:])], names=["bin", "windows"])

    rows = docs.select(text_col).mapInArrow(count, "bin bigint, windows bigint").groupBy("bin").agg(F.sum("windows").alias("windows")).collect()
    windows = np.zeros(BINS, np.int64)
    for row in rows:
        windows[row.bin] = row.windows
    rank = np.empty(BINS, np.int64)
    rank[np.lexsort((np.arange(BINS), windows))] = np.arange(BINS)
    entropy = np.log2(WINDOW) - (np.arange(BINS) << _STEP) / _SCALE / WINDOW
    rank[entropy < LEAST_ENTROPY] = -1
    return rank


def fingerprint_texts(docs: DataFrame, rank: np.ndarray, texts: Mapping[str, str], likenesses: Mapping[str, tuple[str, str]]) -> DataFrame:
    """Replace text columns of ``docs`` by fingerprints and compare them.

    ``texts`` maps text columns to the names of their fingerprints; an empty name leaves it out.
    ``likenesses`` maps new columns to pairs of text columns. Null counts as empty. An empty text has an empty
    fingerprint, and equal texts have equal ones; each is worked out once per batch.
    """
    kept = [c for c in docs.columns if c not in texts]
    shown = {column: name for column, name in texts.items() if name}

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for whole in batches:
            for at in range(0, len(whole), 1_000):
                batch = whole.slice(at, 1_000)
                columns = [batch.column(batch.schema.get_field_index(c)).fill_null("") for c in texts]
                coded = pc.dictionary_encode(pa.concat_arrays(columns))
                chains = text_filters(coded.dictionary, rank)
                written = pa.array([base64.b64encode(c.tobytes()).decode() for c in chains], pa.string())
                codes = dict(zip(texts, coded.indices.to_numpy().reshape(len(texts), -1)))
                found = [written.take(pa.array(codes[c])) for c in shown]
                found += [pa.array([likeness(chains[x], chains[y]) for x, y in zip(codes[a], codes[b])], pa.float64()) for a, b in likenesses.values()]
                own = [batch.column(batch.schema.get_field_index(c)) for c in kept]
                yield pa.RecordBatch.from_arrays([*own, *found], [*kept, *shown.values(), *likenesses])

    added = [F.lit("").alias(name) for name in shown.values()] + [F.lit(0.0).alias(name) for name in likenesses]
    return docs.mapInArrow(run, docs.select(*kept, *added).schema)
