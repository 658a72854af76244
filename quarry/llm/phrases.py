"""Phrases whose words stand together more often than chance, counted through prefix-free parsing.

1. Every text is parsed into chunks. A chunk ends where the hash of a window of words is a trigger, and
   the next one begins with that window, so equal passages give equal chunks wherever they stand. The
   distinct chunks, with how often each occurs, form the dictionary.
2. n-grams are counted inside the distinct chunks only, weighted by the chunk's count. Neighbouring chunks
   overlap by one window; an n-gram that begins in the overlap is counted in the later chunk.
3. An n-gram is no more frequent than its rarest word. Words are counted first, in a table of fixed size by their
   hash. A word whose place in it stays below the least count is rare, and no n-gram goes beyond it.
4. Each other word of the dictionary gives one record: the longest n-gram that begins there. In sorted order all
   shorter n-grams are runs of equal beginnings, so their counts are sums over runs.

Words are compared in lower case from A to Z. They don't form phrases across ``. , ; : ! ?`` or line ends.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from quarry.llm.wordarrays import TextBlock, Words, mix, text_blocks
from quarry.session import new_work_dir

MAX_WORDS = 5
# One window in so many is a trigger, which is the mean length of a chunk in words.
TRIGGER_PERIOD = 64
RECORDS_AT_ONCE = 500_000
# Places in the table of word counts. Tasks get one bit for each, 4 MB in all.
PLACES = 1 << 25
BITMAP_BITS = 32_768  # what Spark's bitmap functions hold in one value
NO_LANGUAGE = "und"

_CLEAN = np.arange(256, dtype=np.uint8)
_CLEAN[0x41:0x5B] += 0x20
_CLEAN[0x09] = 0x20
_CLEAN[[*b".,;:!?", *range(0x0A, 0x0E)]] = 0x0A
_BREAK, _SPACE = 0x0A, 0x20


def _slices(data: np.ndarray, start: np.ndarray, end: np.ndarray, tail: int | None = None) -> pa.Array:
    """The bytes from each start to its end, as strings, with the byte ``tail`` behind them if it is given."""
    size = end - start + (tail is not None)
    done = np.cumsum(size)
    at = np.arange(done[-1] if len(done) else 0) + np.repeat(start - done + size, size)
    if tail is None:
        found = data[at]
    else:
        found = data[np.minimum(at, len(data) - 1)]
        found[done - 1] = tail
    offsets = np.concatenate(([0], done)).astype(np.int64)
    return pa.Array.from_buffers(pa.large_string(), len(start), [None, pa.py_buffer(offsets.tobytes()), pa.py_buffer(found.tobytes())])


def _tidy(block: TextBlock) -> tuple[np.ndarray, np.ndarray, np.ndarray, Words]:
    """The block's words with one byte before each: a break where a piece of text begins, else a space.

    Returns these bytes, where each word starts and ends in them, and the words as they stand in the block.
    """
    data = _CLEAN[block.data]
    words = Words(TextBlock(block.first_row, data, block.offsets), fold_case=False)
    length = words.end - words.start
    end = np.cumsum(length + 1)
    start = end - length
    breaks = np.concatenate(([0], np.cumsum(data == _BREAK)))[words.start]
    opens = (np.diff(breaks, prepend=-1) > 0) | (np.diff(words.row, prepend=-1) > 0)
    tidy, is_word = np.zeros(end[-1] if len(end) else 0, np.uint8), np.ones(end[-1] if len(end) else 0, bool)
    is_word[start - 1] = False
    tidy[start - 1] = np.where(opens, _BREAK, _SPACE)
    tidy[is_word] = data[(data != _SPACE) & (data != _BREAK)]
    return tidy, start, end, words


def parse(block: TextBlock, overlap: int, period: int) -> tuple[np.ndarray, pa.Array, np.ndarray]:
    """Chunks of the block's texts: their row, text, and whether they end their document."""
    tidy, start, end, words = _tidy(block)
    count, row = len(words), words.row
    windows, hashes = max(count - overlap + 1, 0), words.all_hashes()
    window = np.zeros(windows, np.uint64)
    for k in range(overlap):
        window = mix(window + hashes[k : k + windows])
    begins = np.diff(row, prepend=-1) > 0
    begins[:windows] |= (row[overlap - 1 :] == row[:windows]) & (window % np.uint64(period) == 0)
    first = np.flatnonzero(begins)
    following = np.append(first[1:], count)
    last = np.append(row[first[1:]], -1) != row[first]
    until = np.where(last, following, following + overlap) - 1
    return row[first], _slices(tidy, start[first], end[until]), last


def _parse_task(overlap: int, period: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for block in text_blocks(batch.column(1)):
                row, chunks, last = parse(block, overlap, period)
                langs = batch.column(0).take(pa.array(row + block.first_row))
                yield pa.RecordBatch.from_arrays([langs, chunks.cast(pa.string()), pa.array(last)], ["lang", "chunk", "last"])

    return run


def _owned(block: TextBlock, words: Words, lasts: np.ndarray, overlap: int) -> np.ndarray:
    """Whether a chunk owns each of its words: all but the overlap with the next chunk."""
    row_end = np.searchsorted(words.row, np.arange(len(block)), "right")
    return np.arange(len(words)) < row_end[words.row] - np.where(lasts[words.row + block.first_row], 0, overlap)


def _places(words: Words) -> np.ndarray:
    return (words.all_hashes() % np.uint64(PLACES)).astype(np.int64)


def _words_task(overlap: int):
    """How often words fall on each place of the table, by language."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            lasts, times, langs = batch.column(2).to_numpy(zero_copy_only=False), batch.column(3).to_numpy(), batch.column(0).dictionary_encode()
            for block in text_blocks(batch.column(1)):
                words = Words(block, fold_case=False)
                owned = _owned(block, words, lasts, overlap)
                source = words.row[owned] + block.first_row
                keys, which = np.unique(langs.indices.to_numpy()[source].astype(np.int64) * PLACES + _places(words)[owned], return_inverse=True)
                counts = np.zeros(len(keys), np.int64)
                np.add.at(counts, which, times[source])
                yield pa.RecordBatch.from_arrays([langs.dictionary.take(pa.array(keys // PLACES)), pa.array(keys % PLACES), pa.array(counts)], ["lang", "place", "times"])

    return run


def _records_task(max_words: int, frequent: np.ndarray):
    """The longest n-gram of frequent words at every such word that a chunk owns, each word followed by a space."""

    def records(batch: pa.RecordBatch) -> Iterator[pa.Table]:
        lasts, times = batch.column(2).to_numpy(zero_copy_only=False), batch.column(3).to_numpy()
        for block in text_blocks(batch.column(1)):
            words = Words(block, fold_case=False)
            count, place = len(words), _places(words)
            rare = (frequent[place >> 3] >> (place & 7).astype(np.uint8)) & 1 == 0
            opens = (block.data[words.start - 1] == _BREAK) | (np.diff(words.row, prepend=-1) > 0) | rare
            opens[1:] |= rare[:-1]
            piece = np.append(np.flatnonzero(opens), count)
            piece_end = np.repeat(piece[1:], np.diff(piece))
            source = words.row + block.first_row
            owned = np.flatnonzero(_owned(block, words, lasts, max_words - 1) & ~rare)
            until = np.minimum(owned + max_words, piece_end[owned]) - 1
            grams = _slices(block.data, words.start[owned], words.end[until], _SPACE)
            columns = [batch.column(0).take(pa.array(source[owned])), grams, pa.array(times[source[owned]])]
            yield pa.Table.from_arrays(columns, ["lang", "gram", "times"])

    def summed(tables: list[pa.Table]) -> list[pa.RecordBatch]:
        found = pa.concat_tables(tables).group_by(["lang", "gram"], use_threads=False).aggregate([("times", "sum")])
        found = found.select(["lang", "gram", "times_sum"]).rename_columns(["lang", "gram", "times"])
        return found.set_column(1, "gram", found.column(1).cast(pa.string())).to_batches(10_000)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held, size = [], 0
        for batch in batches:
            for table in records(batch):
                held.append(table)
                size += len(table)
                if size > RECORDS_AT_ONCE:
                    yield from summed(held)
                    held, size = [], 0
        if held:
            yield from summed(held)

    return run


def _runs_task(max_words: int, least: int):
    """Counts of all n-grams of sorted records, summed over runs of records with an equal beginning.

    Records of all languages are sorted together, as their first bytes alone then settle most comparisons.
    The first and last run of a language in a block may go on in the next one, so their part is always given
    out. Others are complete and leave if they are too rare.
    """

    def runs(block: TextBlock, langs: pa.Array, times: np.ndarray) -> Iterator[pa.RecordBatch]:
        words = Words(block, fold_case=False)
        codes = langs.dictionary_encode().indices.to_numpy()
        by_lang, first = np.argsort(codes, kind="stable"), np.searchsorted(words.row, np.arange(len(block) + 1))
        change = np.flatnonzero(np.diff(codes[by_lang]))
        at_edge = np.zeros(len(block), bool)
        at_edge[by_lang[np.concatenate(([0], change, change + 1, [-1]))]] = True
        held = np.diff(first)[by_lang]
        for n in range(1, max_words + 1):
            rows = by_lang[held >= n]
            if not len(rows):
                break
            start = block.offsets[rows]
            # Records have a space after every word, so a language's records with the same n first words are neighbours.
            end = words.end[first[rows] + n - 1] + 1
            same = (np.diff(codes[rows]) == 0) & (np.diff(words.hashes(start, end)) == 0)
            heads = np.flatnonzero(np.append(True, ~same))
            sums, last = np.add.reduceat(times[rows], heads), rows[np.append(heads[1:], len(rows)) - 1]
            kept = (sums >= least) | at_edge[rows[heads]] | at_edge[last]
            at = heads[kept]
            phrases = _slices(block.data, start[at], end[at] - 1)
            yield pa.RecordBatch.from_arrays(
                [langs.take(pa.array(rows[at])), phrases.cast(pa.string()), pa.array(np.full(len(at), n, np.int32)), pa.array(sums[kept])], ["lang", "phrase", "words", "count"]
            )

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for block in text_blocks(batch.column(1)):
                part = batch.slice(block.first_row, len(block))
                yield from runs(block, part.column(0), part.column(2).to_numpy())

    return run


def count_phrases(docs: DataFrame, least: int = 100, max_words: int = MAX_WORDS, text_col: str = "text", lang_col: str = "lang", period: int = TRIGGER_PERIOD) -> DataFrame:
    """Every n-gram of up to ``max_words`` words that a language has ``least`` times or more.

    Returns lang, phrase (its words joined by spaces), words and count. The row with no words counts all
    words of its language, however few. Null languages count as ``und``, null texts as empty.
    """
    spark, folder = docs.sparkSession, new_work_dir(docs.sparkSession, "phrases")
    rows = docs.select(F.coalesce(docs[lang_col], F.lit(NO_LANGUAGE)).alias("lang"), docs[text_col].alias("text"))
    chunks = rows.mapInArrow(_parse_task(max_words - 1, period), "lang string, chunk string, last boolean")
    chunks.groupBy("lang", "chunk", "last").count().write.parquet(f"{folder}/dictionary")
    dictionary = spark.read.schema("lang string, chunk string, last boolean, count bigint").parquet(f"{folder}/dictionary")
    held = dictionary.mapInArrow(_words_task(max_words - 1), "lang string, place bigint, times bigint")
    held.groupBy("lang", "place").agg(F.sum("times").alias("times")).write.parquet(f"{folder}/words")
    held = spark.read.schema("lang string, place bigint, times bigint").parquet(f"{folder}/words")

    most = held.groupBy("place").agg(F.max("times").alias("times")).where(F.col("times") >= least)
    bits = most.groupBy(F.floor(F.col("place") / BITMAP_BITS).alias("part")).agg(F.bitmap_construct_agg(F.col("place") % BITMAP_BITS).alias("bits"))
    frequent = np.zeros((PLACES // BITMAP_BITS, BITMAP_BITS // 8), np.uint8)
    for row in bits.toLocalIterator():
        frequent[row.part] = np.frombuffer(row.bits, np.uint8)

    records = dictionary.mapInArrow(_records_task(max_words, frequent.ravel()), "lang string, gram string, times bigint")
    ordered = records.repartitionByRange("gram").sortWithinPartitions("gram")
    runs = ordered.mapInArrow(_runs_task(max_words, least), "lang string, phrase string, words int, count bigint")
    counts = runs.groupBy("lang", "phrase", "words").agg(F.sum("count").alias("count")).where(F.col("count") >= least)
    sizes = held.groupBy("lang").agg(F.sum("times").alias("count")).select("lang", F.lit("").alias("phrase"), F.lit(0).alias("words"), "count")
    return counts.unionByName(sizes)


def _parts(phrase: Column, least: int) -> Column:
    """All shorter runs of the phrase's words that have ``least`` words or more."""
    words = F.split(phrase, " ")
    size = F.size(words)
    starts = F.sequence(F.lit(1), size)
    lengths = F.sequence(F.lit(least), F.greatest(size - 1, F.lit(least)))
    pairs = F.flatten(F.transform(starts, lambda s: F.transform(lengths, lambda n: F.struct(s.alias("start"), n.alias("size")))))
    inside = F.filter(pairs, lambda p: (p["size"] < size) & (p["start"] + p["size"] <= size + 1))
    return F.transform(inside, lambda p: F.array_join(F.slice(words, p["start"], p["size"]), " "))


def mine_phrases(docs: DataFrame, least: int = 100, top: int = 2000, covered_percent: int = 100, max_words: int = MAX_WORDS, text_col: str = "text", lang_col: str = "lang", period: int = TRIGGER_PERIOD) -> DataFrame:
    """The ``top`` phrases of each language by how much more often their parts meet than by chance.

    A phrase of two words or more is cut after its first k words. With its count a, the counts l and r of the
    parts and n words in the language, the cut scores floor(1000 * a * n / (l * r)). The lowest cut counts;
    of equal ones the first. A phrase leaves if it is part of a longer one that occurs at least
    ``covered_percent`` percent as often. Ties in score and count go in byte order of the phrase.
    """
    spark, folder = docs.sparkSession, new_work_dir(docs.sparkSession, "phrase-counts")
    count_phrases(docs, least, max_words, text_col, lang_col, period).write.parquet(folder)
    counts = spark.read.parquet(folder)
    sizes = counts.where("words = 0").select("lang", F.col("count").alias("n"))
    parts = counts.where("words > 0").select("lang", "phrase", "count")
    phrases = counts.where("words > 1").select("lang", "phrase", "words", F.col("count").alias("a"))

    inside = phrases.where("words > 2").select("lang", F.explode(_parts(F.col("phrase"), 2)).alias("phrase"), "a")
    longer = inside.groupBy("lang", "phrase").agg(F.max("a").alias("longer"))
    open_ = phrases.join(longer, ["lang", "phrase"], "left").where(f"longer is null or 100 * longer < {covered_percent} * a")

    words = F.split("phrase", " ")
    cuts = open_.select("lang", "phrase", "a", F.explode(F.sequence(F.lit(1), F.col("words") - 1)).alias("k"), "words").select(
        "lang", "phrase", "a", "k", F.array_join(F.slice(words, F.lit(1), F.col("k")), " ").alias("left"), F.array_join(F.slice(words, F.col("k") + 1, F.col("words")), " ").alias("right")
    )
    left = parts.select("lang", F.col("phrase").alias("left"), F.col("count").alias("l"))
    right = parts.select("lang", F.col("phrase").alias("right"), F.col("count").alias("r"))
    exact = {name: F.col(name).cast("decimal(19,0)") for name in ("a", "n", "l", "r")}
    scored = (
        cuts.join(left, ["lang", "left"])
        .join(right, ["lang", "right"])
        .join(sizes, "lang")
        .withColumns({"above": 1000 * exact["a"] * exact["n"], "below": exact["l"] * exact["r"]})
        .withColumn("score", F.expr("above div below"))
    )
    best = scored.groupBy("lang", "phrase", "a", "n").agg(F.min(F.struct("score", "k", "l", "r")).alias("cut"))
    order = [F.desc("score"), F.desc("a"), F.asc("phrase")]
    ranked = best.select("lang", "phrase", "a", "cut.l", "cut.r", "n", "cut.score")
    ranked = ranked.withColumn("rank", F.row_number().over(Window.partitionBy("lang").orderBy(*order))).where(F.col("rank") <= top)
    return ranked.select("lang", F.col("rank").cast("bigint").alias("rank"), "phrase", "a", "l", "r", "n", "score")
