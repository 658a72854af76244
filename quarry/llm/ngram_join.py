"""Similarity self-join of documents on the Jaccard index of their word n-grams.

The join is exact. Documents with equal n-gram sets form one class, and classes are compared:

1. An n-gram that only one class has can't be shared. Owner tasks of hash ranges find the n-grams
   that several classes share, and return them to the classes. A class with too few of them can't
   reach the threshold and leaves.
2. Each remaining class lists its shared n-grams under several global orders, rarest first in the
   leading one. If two classes are similar enough, they have an n-gram in common near the start of
   every order (prefix filter). Candidates meet on the leading order, and those that the other
   orders rule out are dropped before the sets are compared.
3. Every class is first compared with one central class it meets. The components that this gives
   leave only candidates between different components to compare, so a large group of near copies
   costs one comparison for each member and not one for each pair.

N-grams that more than a small share of all documents have skip the owner tasks. Their number is
bounded by the mean set size, so every task can hold the list of them.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from quarry.operators.components import connected_components
from quarry.llm.wordarrays import TextBlock, Words, mix, text_blocks
from quarry.session import new_work_dir

NGRAM = 5
THRESHOLD = (75, 100)
COMMON_SHARE = 0.0025
# N-grams of one owner task, and of one flush of a task that deals them out.
OWNED = 1_000_000
FLUSHED = 1_000_000
# Ids of dealt sets that a task remembers, to deal the n-grams of copies only once.
REMEMBERED = 1 << 20

_FACTORS = mix(np.arange(1, 65, dtype=np.uint64)) | np.uint64(1)
_ROW_SHIFT, _TOKEN_BITS, _RARITY_BITS = np.uint64(48), np.uint64(0xFFFFFFFFFFFF), np.uint64(16)
_COMMON = np.uint64(0xFFFF)
U64, EMPTY = np.uint64, np.zeros(0, np.uint64)


def ngram_sets(block: TextBlock, size: int = NGRAM) -> tuple[np.ndarray, np.ndarray]:
    """Distinct n-grams of a block's texts: their rows in order, and their 48-bit hashes.

    A text with fewer words than ``size`` has its whole word sequence as its only n-gram.
    """
    words = Words(block)
    if not len(words):
        return np.zeros(0, np.int64), EMPTY
    hashes, count = words.all_hashes(), len(words)
    first = np.searchsorted(words.row, np.arange(len(block) + 1))
    left = first[words.row + 1] - np.arange(count)
    begins = np.flatnonzero((left >= size) | (np.arange(count) == first[words.row]))
    grams = np.minimum(left[begins], size).astype(U64)
    for k in range(size):
        at = np.minimum(begins + k, count - 1)
        grams += np.where(left[begins] > k, hashes[at] * _FACTORS[k], U64(0))
    keys = np.sort((words.row[begins].astype(U64) << _ROW_SHIFT) | (mix(grams) & _TOKEN_BITS))
    keys = keys[np.concatenate(([True], keys[1:] != keys[:-1]))]
    return (keys >> _ROW_SHIFT).astype(np.int64), keys & _TOKEN_BITS


def _set_ids(block: TextBlock, rows: np.ndarray, grams: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Size of each text's set and a 64-bit id of it, which is equal for equal sets."""
    sizes = np.bincount(rows, minlength=len(block))
    sums = np.concatenate(([U64(0)], np.cumsum(mix(grams + U64(1)))))
    ends = np.cumsum(sizes)
    return sizes, mix(sums[ends] - sums[ends - sizes] + sizes.astype(U64))


def _runs(sorted_values: np.ndarray) -> np.ndarray:
    """Where runs of equal values begin."""
    return np.flatnonzero(np.concatenate((np.ones(min(1, len(sorted_values)), bool), sorted_values[1:] != sorted_values[:-1])))


def _describe(size: int, common_share: float):
    """Per document its set's size and id; besides, n-grams that are common in a task's part."""

    def common(parts: list[np.ndarray], docs: int) -> pa.RecordBatch:
        grams = np.sort(np.concatenate(parts))
        begins = _runs(grams)
        counts = np.diff(np.append(begins, len(grams)))
        often = counts >= max(3, common_share * docs)
        grams, counts = grams[begins[often]].astype(np.int64), counts[often]
        none = pa.nulls(len(grams), pa.int64())
        return pa.record_batch([none, none, none, pa.array(grams), pa.array(counts)], names=["id", "size", "set_id", "gram", "docs"])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        parts, held, docs = [EMPTY], 0, 0
        for batch in batches:
            for block in text_blocks(batch.column(1)):
                rows, grams = ngram_sets(block, size)
                sizes, ids = _set_ids(block, rows, grams)
                none = pa.nulls(len(block), pa.int64())
                own = batch.column(0).slice(block.first_row, len(block))
                yield pa.record_batch([own, pa.array(sizes), pa.array(ids.view(np.int64)), none, none], names=["id", "size", "set_id", "gram", "docs"])
                parts.append(grams)
                held, docs = held + len(grams), docs + len(block)
                if held > FLUSHED:
                    yield common(parts, docs)
                    parts, held, docs = [EMPTY], 0, 0
        yield common(parts, docs)

    return run


def _packed(owners: np.ndarray, sets: np.ndarray, grams: np.ndarray) -> Iterator[pa.RecordBatch]:
    """Rows for the owners: the sets' ids, how many n-grams each has there, and these n-grams."""
    order = np.lexsort((sets, owners))
    owners, sets, grams = owners[order], sets[order], grams[order]
    begins = _runs(owners)
    for first, last in zip(begins, np.append(begins[1:], len(owners))):
        heads = _runs(sets[first:last])
        counts = np.diff(np.append(heads, last - first)).astype(np.uint32)
        row = [[int(owners[first])], [sets[first:last][heads].tobytes()], [counts.tobytes()], [grams[first:last].tobytes()]]
        yield pa.record_batch([pa.array(row[0], pa.int64()), *[pa.array(x, pa.binary()) for x in row[1:]]], names=["owner", "sets", "counts", "grams"])


def _unpacked(table: pa.Table) -> tuple[np.ndarray, np.ndarray]:
    read = lambda name, kind: np.concatenate([np.frombuffer(x, kind) for x in table.column(name).to_pylist()])
    return np.repeat(read("sets", U64), read("counts", np.uint32)), read("grams", U64)


_PACKED = "owner bigint, sets binary, counts binary, grams binary"


def _deal(size: int, owners: int, common: np.ndarray):
    """Deal every set's n-grams out to the owners of hash ranges.

    The low 16 bits of what is dealt tell how common the n-gram is, if that is known. N-grams known
    to be common need no owner and are spread by set. All copies of a text have one set, which a task
    deals once, so a very large group of copies costs its owners one set for each task. A task may
    forget a set when another takes its slot, and deals it again if it returns; owners drop repeats.
    """

    def flush(sets: list[np.ndarray], grams: list[np.ndarray]) -> Iterator[pa.RecordBatch]:
        ids, tokens = np.concatenate(sets), np.concatenate(grams)
        known = common[np.minimum(np.searchsorted(common, tokens), len(common) - 1)] == tokens if len(common) else np.zeros(len(tokens), bool)
        owner = np.where(known, mix(ids) % U64(owners), tokens % U64(owners))
        yield from _packed(owner.astype(np.int64), ids, (tokens << _RARITY_BITS) | np.where(known, _COMMON, U64(0)))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sets, tokens, held = [EMPTY], [EMPTY], 0
        dealt = np.arange(1, REMEMBERED + 1, dtype=U64)  # no id belongs in the slot that holds it here
        for batch in batches:
            for block in text_blocks(batch.column(0)):
                rows, grams = ngram_sets(block, size)
                ids = _set_ids(block, rows, grams)[1]
                new = np.zeros(len(block), bool)
                new[np.unique(ids, return_index=True)[1]] = True
                new &= dealt[ids % U64(REMEMBERED)] != ids
                dealt[ids[new] % U64(REMEMBERED)] = ids[new]
                rows, grams = rows[new[rows]], grams[new[rows]]
                sets.append(ids[rows])
                tokens.append(grams)
                held += len(grams)
                if held > FLUSHED:
                    yield from flush(sets, tokens)
                    sets, tokens, held = [EMPTY], [EMPTY], 0
        yield from flush(sets, tokens)

    return run


def _find_shared(owners: int):
    """Return the n-grams that several sets have to the owners of these sets, with their rarity."""

    def run(table: pa.Table) -> pa.Table:
        sets, grams = _unpacked(table)
        known = (grams & _COMMON) == _COMMON
        order = np.argsort(grams)
        order = order[~known[order]]
        own_sets, own = sets[order], grams[order]
        begins = _runs(own)
        if len(begins):
            lengths = np.diff(np.append(begins, len(own)))
            several = np.minimum.reduceat(own_sets, begins) != np.maximum.reduceat(own_sets, begins)
            keep = np.repeat(several, lengths)
            own = (own | np.repeat(np.minimum(lengths, 0xFFFE), lengths).astype(U64))[keep]
            own_sets = own_sets[keep]
        sets, grams = np.concatenate((own_sets, sets[known])), np.concatenate((own, grams[known]))
        rows = list(_packed((mix(sets) % U64(owners)).astype(np.int64), sets, grams))
        return pa.Table.from_batches(rows, schema=_ARROW_PACKED)

    return run


_ARROW_PACKED = pa.schema([("owner", pa.int64()), ("sets", pa.binary()), ("counts", pa.binary()), ("grams", pa.binary())])


def _gather(table: pa.Table) -> pa.Table:
    """One row for each set with its shared n-grams, rarest first."""
    sets, grams = _unpacked(table)
    order = np.lexsort((mix(grams >> _RARITY_BITS), grams & _COMMON, sets))
    sets, grams = sets[order], grams[order] >> _RARITY_BITS
    if len(sets):
        new = np.concatenate(([True], (sets[1:] != sets[:-1]) | (grams[1:] != grams[:-1])))
        sets, grams = sets[new], grams[new]
    begins = _runs(sets)
    ends = np.append(begins[1:], len(sets))
    lists = pa.LargeListArray.from_arrays(np.append(begins, len(sets)).astype(np.int64), pa.array(grams.astype(np.int64)))
    return pa.table({"set_id": sets[begins].astype(np.uint64).view(np.int64), "shared": (ends - begins).astype(np.int64), "grams": lists.cast(pa.list_(pa.int64()))})


def _least_overlap(size: Column, threshold: tuple[int, int]) -> Column:
    return F.ceil(size * threshold[0] / threshold[1])


def _verify(threshold: tuple[int, int], orders: int):
    """Of candidate pairs, those that pass the prefix filter of every further order and then the threshold."""
    part, whole = threshold

    def prefix(grams: np.ndarray, size: int, order: int) -> np.ndarray:
        length = len(grams) - -(-size * part // whole) + 1
        ranks = mix(grams + U64(order))
        return np.partition(ranks, length - 1)[:length] if length < len(ranks) else ranks

    def similar(a: np.ndarray, b: np.ndarray, size_a: int, size_b: int) -> bool:
        for order in range(1, orders):
            if not len(np.intersect1d(prefix(a, size_a, order), prefix(b, size_b, order), assume_unique=True)):
                return False
        both = len(np.intersect1d(a, b, assume_unique=True))
        return whole * both >= part * (size_a + size_b - both)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            a, b = batch.column("grams_a"), batch.column("grams_b")
            sizes = zip(batch.column("size_a").to_pylist(), batch.column("size_b").to_pylist())
            found = [similar(np.asarray(x.values).astype(U64), np.asarray(y.values).astype(U64), *s) for x, y, s in zip(a, b, sizes)]
            yield pa.record_batch([batch.column("a"), batch.column("b")], names=["a", "b"]).filter(pa.array(found, pa.bool_()))

    return run


def _compare(pairs: DataFrame, sets: DataFrame, threshold: tuple[int, int], orders: int) -> DataFrame:
    side = lambda name: sets.select(F.col("set_id").alias(name), F.col("size").alias(f"size_{name}"), F.col("grams").alias(f"grams_{name}"))
    return pairs.join(side("a"), "a").join(side("b"), "b").mapInArrow(_verify(threshold, orders), "a bigint, b bigint")


def _possible(threshold: tuple[int, int]) -> Column:
    """Whether two sets that meet on an n-gram could be similar if it is the first they have in common.

    From there on, neither has more n-grams to share than its list still holds.
    """
    part, whole = threshold
    most = F.least(F.col("x.shared") - F.col("x.place"), F.col("y.shared") - F.col("y.place"))
    return most * (part + whole) >= part * (F.col("x.size") + F.col("y.size"))


def _size_band(size: Column) -> Column:
    return F.floor(2 * F.log2(size))


def _open_pairs(lists: DataFrame, threshold: tuple[int, int]) -> DataFrame:
    """Pairs of sets of different components that meet on an n-gram and could be similar.

    The n-grams that the smaller set has left bound the size of a larger partner. If the bound is below
    its own size, it has no such partner, and otherwise it only meets sets in the bands of sizes up to it.
    Pages of one template that share too little to be similar therefore never meet, however many there are.
    """
    part, whole = threshold
    most = F.floor((F.col("shared") - F.col("place")) * (part + whole) / part) - F.col("size")
    smaller = lists.withColumn("most", most).where("most >= size")
    smaller = smaller.withColumn("band", F.explode(F.sequence(_size_band(F.col("size")), _size_band(F.col("most")))))
    x, y = lists.withColumn("band", _size_band(F.col("size"))).alias("x"), smaller.alias("y")
    apart = (F.col("x.component") != F.col("y.component")) & F.col("x.size").between(F.col("y.size"), F.col("y.most"))
    met = x.join(y, (F.col("x.gram") == F.col("y.gram")) & (F.col("x.band") == F.col("y.band")) & apart & _possible(threshold))
    return met.select(F.least("x.set_id", "y.set_id").alias("a"), F.greatest("x.set_id", "y.set_id").alias("b")).distinct()


def similar_documents(
    docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", ngram: int = NGRAM, threshold: tuple[int, int] = THRESHOLD, orders: int = 3
) -> DataFrame:
    """Per row of ``docs``: its id, ``n_shingles`` (set size) and ``component_id``.

    Two documents link if their sets' Jaccard index is at least ``threshold[0] / threshold[1]``. The
    component is the smallest id reachable by links. Words are lower-cased from A to Z only. A text
    without words, or null, has an empty set and links with nothing. Rows with equal texts, also
    repeated rows, are in one component. Ids are integers; a null id with words joins its component.
    """
    spark, folder = docs.sparkSession, new_work_dir(docs.sparkSession, "ngram-join")

    def stored(rows: DataFrame, name: str) -> DataFrame:
        rows.write.parquet(f"{folder}/{name}")
        return spark.read.parquet(f"{folder}/{name}")

    texts = docs.select(F.col(id_col).cast("bigint").alias("id"), F.col(text_col).alias("text"))
    described = stored(texts.mapInArrow(_describe(ngram, COMMON_SHARE), "id bigint, size bigint, set_id bigint, gram bigint, docs bigint"), "described")
    members = described.where("gram is null").select("id", "size", "set_id")
    total = members.agg(F.count("*"), F.coalesce(F.sum("size"), F.lit(0))).first()
    often = described.where("gram is not null").groupBy("gram").agg(F.sum("docs").alias("docs")).where(F.col("docs") >= max(3.0, COMMON_SHARE * total[0]))
    common = np.sort(np.array([row.gram for row in often.select("gram").collect()], dtype=np.uint64))
    owners = 1 + total[1] // OWNED

    dealt = texts.select("text").mapInArrow(_deal(ngram, owners, common), _PACKED)
    returned = dealt.groupBy("owner").applyInArrow(_find_shared(owners), _PACKED)
    gathered = returned.groupBy("owner").applyInArrow(_gather, "set_id bigint, shared bigint, grams array<bigint>")
    sizes = members.where("size > 0").groupBy("set_id").agg(F.first("size").alias("size"))
    least = _least_overlap(F.col("size"), threshold)
    sets = stored(gathered.join(sizes, "set_id").where(F.col("shared") >= least), "sets")

    prefix = F.slice("grams", F.lit(1), (F.col("shared") - least + 1).cast("int"))
    listed = stored(sets.select("set_id", "size", "shared", F.posexplode(prefix).alias("place", "gram")), "listed")
    central = listed.groupBy("gram").agg(F.max(F.struct(F.col("shared") / F.col("size"), "set_id", "size", "shared", "place")).alias("y"))
    met = listed.alias("x").join(central, "gram").where("x.set_id <> y.set_id").where(_possible(threshold))
    meetings = met.groupBy(F.col("x.set_id").alias("a"), F.col("y.set_id").alias("b")).count()
    first_pairs = meetings.groupBy("a").agg(F.max_by("b", F.struct("count", "b")).alias("b"))
    links = stored(_compare(first_pairs, sets, threshold, orders), "first-links")

    known = connected_components(links)
    placed = listed.join(known.withColumnRenamed("node", "set_id"), "set_id", "left").withColumn("component", F.coalesce("component", "set_id"))
    mixed = placed.groupBy("gram").agg(F.min("component").alias("low"), F.max("component").alias("high")).where("low <> high").select("gram")
    open_lists = stored(placed.join(mixed, "gram", "left_semi"), "open")
    pairs = _open_pairs(open_lists, threshold)
    links = links.unionByName(stored(_compare(pairs, sets, threshold, orders), "last-links"))

    groups = connected_components(links)
    placed = members.join(groups.withColumnRenamed("node", "set_id"), "set_id", "left").withColumn("component", F.coalesce("component", "set_id"))
    # Read back from a file, so that Spark can split the members of a very large component over tasks.
    smallest = stored(placed.where("size > 0").groupBy("component").agg(F.min("id").alias("component_id")), "smallest")
    named = placed.join(smallest, "component", "left")
    return named.select(F.col("id").alias(id_col), F.col("size").alias("n_shingles"), F.when(F.col("size") > 0, F.col("component_id")).otherwise(F.col("id")).alias("component_id"))


def drop_similar_documents(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """One row of each component of similar documents, in the columns of ``docs``.

    The row with the smallest id stays; one without an id stays only if its component has no other.
    Ids may be missing or repeated, so rows are told apart by a hash of id and text. Rows that agree
    in both are one document.
    """
    folder = new_work_dir(docs.sparkSession, "similar-rows")
    keyed = docs.withColumn("_row", F.xxhash64(id_col, text_col))
    found = similar_documents(keyed, "_row", text_col).groupBy("_row").agg(F.min("component_id").alias("_component"), F.count("*").alias("rows"))
    ids = keyed.select("_row", F.col(id_col).alias("id")).distinct()
    first = F.min(F.struct(F.col("id").isNull().alias("no_id"), "id", "_row", (F.col("rows") > 1).alias("repeated"))).alias("first")
    found.join(ids, "_row").groupBy("_component").agg(first).select("first._row", "_component", F.col("first.repeated").alias("_repeated")).write.parquet(f"{folder}/kept")
    kept = keyed.join(docs.sparkSession.read.parquet(f"{folder}/kept"), "_row")
    # Only repeated rows are shuffled to leave one of them.
    return kept.where("not _repeated").unionByName(kept.where("_repeated").dropDuplicates(["_component"])).select(*docs.columns)
