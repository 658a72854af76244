"""Toxic spans and document scores from a linear-chain conditional random field over words.

Labels say which documents are toxic, not where. Word features that occur almost only in toxic
documents are picked one by one, each the one that explains most documents still unexplained.
Words with a picked feature are the labelled tokens that the field is fitted on. It has two states, weights
for whole words and their beginnings, and weights for moving between states. The marginals of the
forward and backward passes give spans, and the surest word gives the document's score.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quarry.llm.texts import unit_hash
from quarry.llm.wordarrays import TextBlock, Words, mix, text_blocks

# The field is fitted on about this many labelled documents, half of them toxic if there are enough,
# drawn by a hash of their ids.
TRAINING_DOCS = 3_000
PREFIXES = (4, 5, 6)
# Of these documents, this many stretches with a toxic word and twice as many others are the chains.
CHAINS = 3_000
WINDOW = 24
FEATURES_AT_ONCE = 1 << 20
_FILTER_BITS = np.uint64(44)

_MARKS = np.zeros(256, bool)
_MARKS[list(b".,;:!?\"'()[]")] = True
SPANS = "array<struct<start:bigint,end:bigint,score:double>>"
_ARROW_SPANS = pa.list_(pa.struct([("start", pa.int64()), ("end", pa.int64()), ("score", pa.float64())]))


def word_features(block: TextBlock) -> tuple[Words, np.ndarray]:
    """The block's words, without punctuation around them, and one row of feature hashes for each."""
    words = Words(block)
    if len(words):
        for _ in range(3):
            words.end -= _MARKS[block.data[words.end - 1]] & (words.end - words.start > 1)
            words.start += _MARKS[block.data[words.start]] & (words.end - words.start > 1)
    ends = [words.end, *[np.minimum(words.start + k, words.end) for k in PREFIXES]]
    return words, np.stack([mix(words.hashes(words.start, end) + np.uint64(i)) for i, end in enumerate(ends)], axis=1)


def _log_ratio(x: np.ndarray, moves: np.ndarray) -> np.ndarray:
    """Log odds of state 1 after a move from log odds ``x``; ``moves[i, j]`` scores a move from i to j."""
    return np.logaddexp(x + moves[1, 1], moves[0, 1]) - np.logaddexp(x + moves[1, 0], moves[0, 0])


def marginals(scores: np.ndarray, offsets: np.ndarray, moves: np.ndarray) -> np.ndarray:
    """Probability of state 1 at every word; chain i has the scores from ``offsets[i]`` to ``offsets[i + 1]``.

    All chains advance together, the longest first, so that those still running stay in front.
    """
    lengths = np.diff(offsets)
    order = np.argsort(-lengths, kind="stable")
    first, last = offsets[:-1][order], offsets[1:][order] - 1
    running = np.searchsorted(-lengths[order], -np.arange(lengths.max(initial=0)), "left")
    scores = scores.astype(np.float64)
    ahead, behind = scores.copy(), np.zeros_like(scores)
    state = np.zeros(0)
    for t, count in enumerate(running):
        at = first[:count] + t
        state = scores[at] if t == 0 else scores[at] + _log_ratio(state[:count], moves)
        ahead[at] = state
    for t, count in enumerate(running):
        at = last[:count] - t
        state = np.zeros(count) if t == 0 else _log_ratio(state[:count] + scores[at + 1], moves.T)
        behind[at] = state
    return 1 / (1 + np.exp(-np.clip(ahead + behind, -50, 50)))


@dataclass
class ToxicityField:
    """Fitted weights: sorted feature hashes with their scores, a score for every word, and the moves."""

    features: np.ndarray
    weights: np.ndarray
    bias: float
    moves: np.ndarray

    def __post_init__(self):
        self._maybe = np.zeros(1 << 20, bool)
        self._maybe[self.features >> _FILTER_BITS] = True

    def index(self, features: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Where in a flat feature table known features stand, and which ones they are."""
        flat = features.reshape(-1)
        if not len(self.features):
            return np.zeros(0, np.int64), np.zeros(0, np.int64)
        at = np.flatnonzero(self._maybe[flat >> _FILTER_BITS])
        which = np.minimum(np.searchsorted(self.features, flat[at]), len(self.features) - 1)
        known = self.features[which] == flat[at]
        return at[known], which[known]

    def scores(self, features: np.ndarray) -> np.ndarray:
        at, which = self.index(features)
        return self.bias + np.bincount(at // features.shape[1], self.weights[which], minlength=len(features))


def _has_any(features: np.ndarray, known: np.ndarray) -> np.ndarray:
    """Which rows of a feature table hold a feature of the sorted ``known``."""
    has = np.zeros(len(features), bool)
    for at in range(0, len(features) if len(known) else 0, FEATURES_AT_ONCE // 4):
        part = features[at : at + FEATURES_AT_ONCE // 4]
        has[at : at + len(part)] = (known[np.minimum(np.searchsorted(known, part), len(known) - 1)] == part).any(axis=1)
    return has


def _doc_counts(known: np.ndarray, features: np.ndarray, docs: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Distinct pairs of a known feature's index and a document that has it."""
    span, parts = np.int64(docs.max(initial=0) + 1), [np.zeros(0, np.int64)]
    for at in range(0, len(features), FEATURES_AT_ONCE):
        part = features[at : at + FEATURES_AT_ONCE]
        which = np.minimum(np.searchsorted(known, part), len(known) - 1)
        found = known[which] == part
        parts.append(np.unique(which[found] * span + docs[at : at + FEATURES_AT_ONCE][found]))
    pairs = np.unique(np.concatenate(parts))
    return pairs // span, pairs % span


def _key_features(docs: np.ndarray, features: np.ndarray, toxic: np.ndarray) -> np.ndarray:
    """Features that together explain the toxic documents, found greedily.

    A document counts half as much after each feature that explains it. Words that only happen to stand
    in toxic documents thus lose their support, while a second toxic word keeps enough of its own.
    """
    flat, docs = features.reshape(-1), np.repeat(docs.astype(np.int32), features.shape[1])
    bad = toxic[docs]
    known, often = np.unique(flat[bad], return_counts=True)
    known = known[often >= 3]
    if not len(known):
        return known
    which, where = _doc_counts(known, flat[bad], docs[bad])
    clean = np.bincount(_doc_counts(known, flat[~bad], docs[~bad])[0], minlength=len(known))
    held = np.bincount(which, minlength=len(known))
    use = ((held >= 3) & (held >= 0.95 * (held + clean)))[which]
    which, where = which[use], where[use]
    chosen, weight = [], toxic.astype(float)
    least = max(2.5, 0.01 * toxic.sum())
    while len(which):
        gain = np.bincount(which, weight[where], minlength=len(known))
        best = int(gain.argmax())
        if gain[best] < least:
            break
        chosen.append(best)
        weight[where[which == best]] /= 2
    return known[np.unique(chosen).astype(np.int64)]


def fit(texts: pa.Array, toxic: np.ndarray, steps: int = 60) -> ToxicityField:
    """Fit the field on whole labelled texts. Without toxic examples every word scores low."""
    moves = np.zeros((2, 2))
    blank = ToxicityField(np.zeros(0, np.uint64), np.zeros(0), -6.0, moves)
    tables, rows = [], []
    for block in text_blocks(texts):
        words, features = word_features(block)
        tables.append(features)
        rows.append(words.row + block.first_row)
    if not tables:
        return blank
    features, docs = np.concatenate(tables), np.concatenate(rows)
    del tables, rows
    keys = _key_features(docs, features, toxic) if len(docs) else []
    if not len(keys):
        return blank
    labels = _has_any(features, keys)
    rng = np.random.default_rng(1)
    marked = np.flatnonzero(labels)
    marked = rng.choice(marked, min(len(marked), CHAINS), replace=False)
    used, often = np.unique(features[labels], return_counts=True)
    used = used[often >= 2]
    # Words that share a feature with toxic ones but are not labelled so are the hard cases.
    doubtful = np.flatnonzero(~labels & _has_any(features, used))
    if len(doubtful):
        doubtful = rng.choice(doubtful, CHAINS)
    centres = np.concatenate((marked, doubtful, rng.integers(0, len(docs), CHAINS)))
    begins = np.clip(centres - rng.integers(0, WINDOW, len(centres)), 0, max(0, len(docs) - WINDOW))
    at = np.minimum(begins[:, None] + np.arange(min(WINDOW, len(docs))), len(docs) - 1)
    chains, gold = features[at], labels[at].astype(float)
    field = ToxicityField(used, np.zeros(len(used)), -4.0, moves)
    place, which = field.index(chains.reshape(-1, chains.shape[-1]))
    place //= chains.shape[-1]
    offsets = np.arange(len(at) + 1) * at.shape[1]
    pace = np.full(len(field.weights), 1e-8), 1e-8, np.full((2, 2), 1e-8)
    held = np.stack([[((gold[:, :-1] == i) & (gold[:, 1:] == j)).sum() for j in (0, 1)] for i in (0, 1)]).astype(float)
    for _ in range(steps):
        scores = field.bias + np.bincount(place, field.weights[which], minlength=gold.size)
        p = marginals(scores, offsets, field.moves)
        missed = gold.reshape(-1) - p
        p = p.reshape(gold.shape)
        # Neighbouring marginals stand in for the joint ones: the chains are nearly certain at each word.
        joint = np.stack([[((p[:, :-1] if i else 1 - p[:, :-1]) * (p[:, 1:] if j else 1 - p[:, 1:])).sum() for j in (0, 1)] for i in (0, 1)])
        slopes = np.bincount(which, missed[place], minlength=len(field.weights)) - 0.01 * field.weights, missed.sum(), (held - joint) - 0.1 * field.moves
        pace = tuple(a + s**2 for a, s in zip(pace, slopes))
        field.weights = field.weights + 0.7 * slopes[0] / np.sqrt(pace[0])
        field.bias += 0.3 * slopes[1] / np.sqrt(pace[1])
        field.moves = field.moves + 0.1 * slopes[2] / np.sqrt(pace[2])
    return field


def _spans(block: TextBlock, words: Words, chance: np.ndarray) -> list[list[dict]]:
    """Runs of neighbouring toxic words in each text, with offsets in code points."""
    found: list[list[dict]] = [[] for _ in range(len(block))]
    hits = np.flatnonzero(chance >= 0.5)
    if len(hits):
        points = np.concatenate(([0], np.cumsum((block.data & 0xC0) != 0x80)))
        for hit in hits:
            row = int(words.row[hit])
            base = points[block.offsets[row]]
            start, end = int(points[words.start[hit]] - base), int(points[words.end[hit]] - base)
            spans = found[row]
            if spans and hit and words.row[hit - 1] == row and chance[hit - 1] >= 0.5:
                spans[-1] = {"start": spans[-1]["start"], "end": end, "score": max(spans[-1]["score"], float(chance[hit]))}
            else:
                spans.append({"start": start, "end": end, "score": float(chance[hit])})
    return found


def _score(field: ToxicityField, text_at: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for block in text_blocks(batch.column(text_at), 4 << 20):
                scores, parts = [], []
                for part in text_blocks(batch.column(text_at).slice(block.first_row, len(block))):
                    words, features = word_features(part)
                    parts.append((part, words))
                    scores.append(field.scores(features))
                counts = np.concatenate([np.bincount(words.row, minlength=len(part)) for part, words in parts])
                chance = marginals(np.concatenate(scores), np.concatenate(([0], np.cumsum(counts))), field.moves)
                surest, spans, begin = np.zeros(len(block)), [], 0
                for part, words in parts:
                    own = chance[begin : begin + len(words)]
                    np.maximum.at(surest, words.row + part.first_row, own)
                    spans += _spans(part, words, own)
                    begin += len(words)
                rows = batch.slice(block.first_row, len(block))
                columns = [*rows.columns, pa.array(surest), pa.array(spans, _ARROW_SPANS)]
                yield pa.RecordBatch.from_arrays(columns, [*rows.schema.names, "toxicity", "toxic_spans"])

    return run


def fit_on_documents(docs: DataFrame, labels: DataFrame, id_col: str = "doc_id", text_col: str = "text", label_col: str = "toxic", training_docs: int = TRAINING_DOCS) -> ToxicityField:
    """Fit on about ``training_docs`` of the labelled documents. Rows without a label are left out."""
    known = labels.where(F.col(label_col).isNotNull() & F.col(id_col).isNotNull()).groupBy(id_col).agg(F.max(label_col).alias("_toxic"))
    held = {row["_toxic"]: row["count"] for row in known.groupBy("_toxic").count().collect()}
    share = F.lit(0.0)
    for label, count in held.items():
        share = F.when(F.col("_toxic") == label, F.lit(training_docs / len(held) / count)).otherwise(share)
    drawn = known.where(unit_hash(7, F.col(id_col)) < share)
    # The drawn ids are few whatever the size of the tables, so no text is shuffled to meet them.
    few = F.broadcast(drawn.limit(2 * training_docs))
    sample = docs.select(id_col, text_col).join(few, id_col).select(F.col(text_col).alias("text"), "_toxic").toArrow()
    return fit(sample.column("text"), sample.column("_toxic").to_numpy() == 1)


def score_toxicity(docs: DataFrame, field: ToxicityField, text_col: str = "text") -> DataFrame:
    """Every row of ``docs`` with ``toxicity`` from 0 to 1 and ``toxic_spans``.

    Only the text counts. Empty or null text scores 0 and has no spans. Columns of ``docs`` with one
    of the new names are replaced.
    """
    rows = docs.drop("toxicity", "toxic_spans")
    added = F.lit(None).cast("double").alias("toxicity"), F.lit(None).cast(SPANS).alias("toxic_spans")
    return rows.mapInArrow(_score(field, rows.columns.index(text_col)), rows.select("*", *added).schema)
