"""Accept or reject URLs: by rules where one fits, else by a ratio of character language models.

Two Markov models of variable order learn the characters of URLs that the rules accept and reject.
Every order is smoothed with the next lower one, the more so the more different characters followed
its context (Witten-Bell). A URL's score is the mean difference of the two log-likelihoods per
character. The threshold is set on URLs that neither model has learned from.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from quarry.llm.texts import unit_hash
from quarry.llm.wordarrays import text_blocks

ALLOW, BLOCK = "allow", "block"
ORDER = 4  # characters in the longest n-gram, the predicted one included
SYMBOLS = 40  # so there are at most SYMBOLS ** ORDER different n-grams
HELD_OUT = 0.2
BINS = 2_000
SPREAD = 10.0

# Letters, one symbol for all digits, common marks, and one symbol for all other bytes; 0 pads the start.
_SYMBOL = np.full(256, SYMBOLS - 1, np.int64)
_SYMBOL[0x61:0x7B] = _SYMBOL[0x41:0x5B] = np.arange(1, 27)
_SYMBOL[0x30:0x3A] = 27
_SYMBOL[list(b"./-_?=&#%:")] = np.arange(28, 38)


@dataclass(frozen=True)
class UrlRule:
    """Fits a host and its subdomains where the URL's path starts with the rule's."""

    verdict: str
    host: str
    path: str

    @property
    def name(self) -> str:
        return self.host + self.path


def url_host(url: Column) -> Column:
    """The part after the first ``://`` up to ``/``, ``?`` or ``#``, A to Z in lower case."""
    host = F.regexp_extract(F.coalesce(url, F.lit("")), r"(?s)^.*?://([^/?#]*)", 1)
    return F.translate(host, "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")


def url_path(url: Column) -> Column:
    """What follows the host, up to ``?`` or ``#``."""
    return F.regexp_extract(F.coalesce(url, F.lit("")), r"(?s)^.*?://[^/?#]*([^?#]*)", 1)


def longest_rule(host: Column, path: Column, rules: Sequence[UrlRule]) -> Column:
    """The name and verdict of the longest rule that fits, or null."""
    found = F.lit(None).cast("struct<name:string,verdict:string>")
    for rule in sorted(rules, key=lambda r: len(r.name)):
        fits = ((host == rule.host) | host.endswith("." + rule.host)) & path.startswith(rule.path)
        found = F.when(fits, F.struct(F.lit(rule.name).alias("name"), F.lit(rule.verdict).alias("verdict"))).otherwise(found)
    return found


def _ngrams(texts: pa.Array) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """Blocks of URLs: the first row, each character's row, and the code of the n-gram ending there."""
    for block in text_blocks(texts):
        rows = np.repeat(np.arange(len(block)), np.diff(block.offsets))
        place = np.arange(len(rows)) - block.offsets[rows]
        symbols = _SYMBOL[block.data]
        codes = symbols.copy()
        for back in range(1, ORDER):
            before = np.concatenate((np.zeros(min(back, len(symbols)), np.int64), symbols[:-back]))
            codes += np.where(place >= back, before, 0) * SYMBOLS**back
        yield block.first_row, rows, codes


def _count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        blocked = batch.column(1).to_numpy(zero_copy_only=False).astype(np.int64)
        for first, rows, codes in _ngrams(batch.column(0)):
            keys, counts = np.unique(codes * 2 + blocked[first + rows], return_counts=True)
            yield pa.record_batch([pa.array(keys), pa.array(counts)], names=["key", "seen"])


def _log_likelihoods(counts: np.ndarray) -> np.ndarray:
    """Log probability of the last character of every n-gram, given those before it."""
    chance = np.full(SYMBOLS, 1 / SYMBOLS)
    for order in range(1, ORDER + 1):
        seen = counts.reshape(-1, SYMBOLS**order).sum(axis=0).reshape(-1, SYMBOLS)
        kinds = np.maximum((seen > 0).sum(axis=1, keepdims=True), 1)
        lower = np.tile(chance.reshape(-1, SYMBOLS), (len(seen) // (len(chance.reshape(-1, SYMBOLS))), 1))
        chance = (seen + kinds * lower) / (seen.sum(axis=1, keepdims=True) + kinds)
    return np.log(chance).reshape(-1)


def _score(model, passed: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        ratios = model.value
        for batch in batches:
            scores = np.zeros(len(batch))
            for first, rows, codes in _ngrams(batch.column(passed)):
                sums, counts = np.bincount(rows, ratios[codes]), np.bincount(rows)
                scores[first : first + len(sums)] = sums / np.maximum(counts, 1)
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(scores)], [*batch.schema.names, "score"])

    return run


def judge_urls(pages: DataFrame, rules: Sequence[UrlRule], url_col: str = "url") -> DataFrame:
    """Every row of ``pages`` with ``host``, ``path``, ``rule``, ``verdict`` and ``score``.

    ``rule`` names the longest rule that fits, or is null; then the models decide, by whether the
    score reaches their threshold. A null URL or one without ``://`` has an empty host and path. An
    empty URL scores 0. If the rules accept or reject nothing, all scores say little and only
    separate by smoothing. Columns of ``pages`` with one of the new names are replaced.
    """
    spark = pages.sparkSession
    new = ["host", "path", "rule", "verdict", "score"]
    kept = [c for c in pages.columns if c not in new]
    ruled = pages.select(*kept).withColumn("host", url_host(F.col(url_col))).withColumn("path", url_path(F.col(url_col)))
    ruled = ruled.withColumn("_rule", longest_rule(F.col("host"), F.col("path"), rules))

    held = unit_hash(3, F.col(url_col)) < HELD_OUT
    known = ruled.where("_rule is not null").select(F.col(url_col).alias("url"), (F.col("_rule.verdict") == BLOCK).alias("blocked"), held.alias("held"))
    seen = known.where(~F.col("held")).select("url", "blocked").mapInArrow(_count, "key bigint, seen bigint").groupBy("key").agg(F.sum("seen").alias("seen")).toArrow()
    counts = np.zeros(2 * SYMBOLS**ORDER)
    counts[seen.column("key").to_numpy()] = seen.column("seen").to_numpy()
    ratios = (_log_likelihoods(counts[0::2]) - _log_likelihoods(counts[1::2])).astype(np.float32)
    model = spark.sparkContext.broadcast(ratios)

    tried = known.where("held").select("url", "blocked").mapInArrow(_score(model, 0), "url string, blocked boolean, score double")
    binned = F.floor((F.least(F.greatest("score", F.lit(-SPREAD)), F.lit(SPREAD)) + SPREAD) * BINS / (2 * SPREAD))
    shares = tried.groupBy("blocked", binned.alias("bin")).count().collect()
    by_bin = np.zeros((2, BINS + 2))
    for row in shares:
        by_bin[int(row.blocked), row.bin + 1] = row["count"]
    below = by_bin.cumsum(axis=1) / np.maximum(by_bin.sum(axis=1, keepdims=True), 1)
    gain = below[1] - below[0]
    best = np.flatnonzero(gain == gain.max())
    threshold = best[len(best) // 2] * 2 * SPREAD / BINS - SPREAD if len(shares) else 0.0

    types = ruled.withColumn("score", F.lit(0.0)).schema
    scored = ruled.mapInArrow(_score(model, ruled.columns.index(url_col)), types)
    verdict = F.coalesce("_rule.verdict", F.when(F.col("score") >= threshold, ALLOW).otherwise(BLOCK))
    return scored.select(*kept, "host", "path", F.col("_rule.name").alias("rule"), verdict.alias("verdict"), "score")
