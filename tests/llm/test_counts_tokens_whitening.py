"""Phrases, token files and whitening against plain computations on made-up rows."""

from __future__ import annotations

import os
import random
import re
import zlib
from collections import Counter, defaultdict

import numpy as np
import pyarrow as pa
import pytest
from tokenizers import Tokenizer

from quarry.llm import phrases, queries, token_files, whitening
from quarry.llm.tokenids import SpacedTokenizer, WordTokenizer


def tokenizer_file(name: str) -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def phrases_by_hand(rows, least, top):
    counts, sizes = defaultdict(Counter), Counter()
    for lang, text in rows:
        lang = "und" if lang is None else lang
        text = re.sub("[A-Z]", lambda m: m[0].lower(), text or "")
        for piece in re.split("[.,;:!?\n-\r]", text):
            words = re.findall("[^ \t]+", piece)
            sizes[lang] += len(words)
            counts[lang].update(tuple(words[i : i + n]) for i in range(len(words)) for n in range(1, 6) if i + n <= len(words))
    found = []
    for lang, count in counts.items():
        frequent = {p: a for p, a in count.items() if len(p) > 1 and a >= least}
        covered = {p[i:j] for p, a in frequent.items() for i in range(len(p)) for j in range(i + 2, len(p) + 1) if p[i:j] != p and a >= frequent[p[i:j]]}
        scored = []
        for p, a in frequent.items():
            if p not in covered:
                score, k = min((1000 * a * sizes[lang] // (count[p[:k]] * count[p[k:]]), k) for k in range(1, len(p)))
                scored.append((-score, -a, " ".join(p).encode(), count[p[:k]], count[p[k:]]))
        found += [(lang, i + 1, p.decode(), -a, left, right, sizes[lang], -s) for i, (s, a, p, left, right) in enumerate(sorted(scored)[:top])]
    return sorted(found)


@pytest.mark.parametrize("period", [1, 3, 1000])
def test_phrases_equal_a_plain_count(spark, period):
    r = random.Random(period)
    words = ["a", "A", "b", "a\x01", "été", "c", "dd", "x.", "y,z", "\t", "\n", "\x0b", "  ", "e"]
    rows = [(r.choice(["en", "de", None, "und"]), " ".join(r.choices(words, k=r.randint(0, 40)))) for _ in range(150)]
    rows += [("en", None), ("fr", ""), ("fr", " . "), ("fr", "a " * 5000), *[("en", "one two three four five six seven")] * 30]
    docs = spark.createDataFrame([(lang, text, 1) for lang, text in rows], "lang string, text string, count int").repartition(5)
    found = phrases.mine_phrases(docs, least=5, top=60, period=period).collect()
    assert sorted(map(tuple, found)) == phrases_by_hand(rows, 5, 60)


def test_phrases_of_no_documents(spark):
    assert phrases.mine_phrases(spark.createDataFrame([], "lang string, text string")).count() == 0


def test_packed_ids_come_back():
    r = np.random.default_rng(3)
    for count in (1, 2, 1023, 1024, 1025, 5000):
        for most in (1, 2, 50_000, 2**32):
            ids = r.integers(0, most, count).astype(np.uint32)
            ids[::37] = r.integers(0, 2**32, len(ids[::37]))
            data, starts = token_files.pack_ids(ids)
            assert (token_files.unpack_ids(data, starts, count) == ids).all()
            assert (token_files.unpack_block(data, starts[-1], count - 1024 * (len(starts) - 1)) == ids[1024 * (len(starts) - 1) :]).all()


@pytest.mark.parametrize(("kind", "name"), [(SpacedTokenizer, "byte_bpe_50k.json"), (WordTokenizer, "word_bpe_49k.json")])
def test_ids_are_those_of_the_plain_tokenizer(kind, name):
    parts = ["  ", " ", "\n", "\t", " ", " ", "　", "\x85", "​", "\x1c", "a", "B", "é", "é", "日本", ".", ",", "'s", "'S", "12", "-", "İ", "ß", "Σ", "😀"]
    parts += ["<|endoftext|>", "<|ENDOFTEXT|>"]
    r = random.Random(4)
    texts = ["<|endoftext|> <|ENDOFTEXT|>", "<|ENDOFTEXT|> <|endoftext|>", "", *("".join(r.choices(parts, k=r.randint(0, 14))) for _ in range(8000))]
    plain = Tokenizer.from_file(tokenizer_file(name))
    expected = [e.ids + [2] for e in plain.encode_batch(texts, add_special_tokens=False)]
    assert [ids.tolist() for ids in kind(tokenizer_file(name)).encode(pa.array(texts), 2)] == expected


def test_token_files_hold_every_document_in_order(spark, tmp_path):
    r = random.Random(6)
    rows = [(k * 7 % 501, " ".join(r.choices(["tea", "Kaffee", "日本", "x1"], k=k % 90)), "n") for k in range(501)]
    rows += [(900, None, "n"), (901, "", "n"), (902, "long text " * 200_000, "n")]
    spark.createDataFrame(rows, "doc_id bigint, text string, ids string").repartition(7).write.parquet(f"{tmp_path}/documents.parquet")
    plain, start, expected = Tokenizer.from_file(tokenizer_file("byte_bpe_50k.json")), 0, []
    for doc_id, text, _ in sorted(rows, key=lambda row: row[0]):
        ids = np.array([*plain.encode(text or "", add_special_tokens=False).ids, 2], "<u4")
        expected.append((doc_id, start, len(ids), zlib.crc32(ids.tobytes())))
        start += len(ids)
    assert sorted(map(tuple, queries.document_token_files(spark, str(tmp_path)).collect())) == expected


def test_token_files_of_odd_ids_and_no_documents(spark, tmp_path):
    rows = [(None, "a"), (None, "a"), (3, "b c"), (3, "b"), (-1, "d")]
    for name, docs in (("odd", rows), ("none", [])):
        token_files.write_token_files(spark.createDataFrame(docs, "doc_id int, text string"), f"{tmp_path}/{name}", tokenizer_file("byte_bpe_50k.json"))
    found = sorted(token_files.read_token_files(spark, f"{tmp_path}/odd").collect(), key=lambda row: row.start)
    assert [row.doc_id for row in found] == [None, None, -1, 3, 3] and [row.start for row in found] == np.cumsum([0, *(row.n_tokens for row in found[:-1])]).tolist()
    assert token_files.read_token_files(spark, f"{tmp_path}/none").count() == 0


def test_whitening_equals_a_local_one(spark, tmp_path):
    r = np.random.default_rng(8)
    vectors = [v.tolist() for v in (r.normal(size=(300, 6)) @ r.normal(size=(6, 6)) / 4).astype(np.float32)]
    rows = list(enumerate(vectors + [vectors[0]] * 150))
    odd = [(900, None), (901, [None] + vectors[0][1:]), (902, [float("nan")] + vectors[0][1:]), (903, [float("-inf")] * 6), (904, []), (905, [1.0, 2.0])]
    spark.createDataFrame(rows + odd, "vec_id bigint, embedding array<float>").repartition(9).write.parquet(f"{tmp_path}/embeddings.parquet")
    found = queries.embedding_whitening(spark, str(tmp_path)).collect()

    steps = np.floor(np.array([v for _, v in rows], float) * 64).astype(int) + 1_000_000
    distinct = np.unique(steps, axis=0)
    n, sums = len(distinct), distinct.sum(axis=0)
    variances, axes = np.linalg.eigh(np.cov((distinct - sums / n).T, bias=True))
    expected = (steps - sums / n) @ axes[:, ::-1] / np.sqrt(variances[::-1])
    assert len(found) == len(rows) * 6 and {row.n for row in found} == {n}
    whitened = np.zeros_like(expected)
    for row in found:
        whitened[row.vec_id, row.component - 1] = row.whitened
        assert row.deviation == ((n * steps[row.vec_id] - sums) ** 2).sum()
        assert row.explained == pytest.approx(variances[::-1][row.component - 1] / variances.sum())
        assert row.identity_error < 1e-9
    assert np.abs(whitened * np.sign(whitened[1]) - expected * np.sign(expected[1])).max() < 1e-8


def test_whitening_needs_two_distinct_vectors(spark):
    for rows in ([], [(1, None)], [(1, [1.0, 2.0]), (2, [1.0, 2.0])]):
        assert whitening.whiten(spark.createDataFrame(rows, "vec_id int, embedding array<double>")).rows.count() == 0
