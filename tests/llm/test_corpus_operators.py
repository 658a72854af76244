"""The corpus operators against brute force, exact round trips and planted cases.

All texts, credentials, addresses and numbers here are made up for the tests.
"""

from __future__ import annotations

import hashlib
import itertools
import math
import os
import random
import re
import time
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest

import corpus_pipeline
from quarry.llm import exact_dedup, html_text, mixing, ngram_join, packing, personal_data, secret_scan, toxicity, url_filter
from quarry.llm.fingerprints import BINS, entropy_bins, fingerprint_texts, rarity_ranks
from quarry.llm.wordarrays import text_blocks
from quarry.operators.components import connected_components

WORDS = "ash birch cedar elm fir hazel larch maple oak pine rowan spruce willow yew alder beech".split()


def prose(seed: int, count: int) -> str:
    return " ".join(np.random.default_rng(seed).choice(WORDS, count))


@pytest.fixture(scope="module")
def docs(spark):
    """Copies, near copies, blanks, a null, a very long text, and columns named like results."""
    base = prose(1, 120)
    texts = [base, base.replace(" ", "\n\t"), base + " tail", base[:-30], None, "", "  ", "one two", "One TWO", "two one", prose(2, 30_000)]
    rows = [(i + 1, t, f"s{i % 3}" if i else None, 7) for i, t in enumerate(texts)]
    return spark.createDataFrame(rows, "doc_id bigint, text string, source string, size int")


def by_id(df):
    return {row.doc_id: row for row in df.collect()}


def test_exact_duplicates_are_equal_after_spacing(docs):
    found = by_id(exact_dedup.exact_duplicates(docs, bucket_entries=2))
    groups: dict[str, list[int]] = {}
    for row in docs.collect():
        groups.setdefault(re.sub("[\x20\x09-\x0d]+", " ", row.text or ""), []).append(row.doc_id)
    for text, ids in groups.items():
        for i in ids:
            assert (found[i].keep_id, found[i].group_size, found[i].kept) == (min(ids), len(ids), i == min(ids))
            assert found[i].text_sha256 == hashlib.sha256(text.encode()).hexdigest()
    assert sorted(by_id(exact_dedup.drop_exact_duplicates(docs))) == sorted(min(ids) for ids in groups.values())


def test_copies_leave_one_row_whatever_their_ids(spark):
    rows = [(1, "a b"), (1, "a b"), (1, "a  b"), (2, "a b"), (None, "a b"), (1, "c"), (None, "d"), (None, "d"), (None, "e"), (5, "e"), (None, None), (None, "")]
    kept = exact_dedup.drop_exact_duplicates(spark.createDataFrame(rows, "doc_id bigint, text string")).collect()
    found = [(r.doc_id, " ".join((r.text or "").split())) for r in kept]
    assert sorted(found, key=str) == sorted([(1, "a b"), (1, "c"), (None, "d"), (5, "e"), (None, "")], key=str)


def test_mix_meets_limits_and_shares(spark, docs):
    mixed = by_id(mixing.mix_sources(docs))
    for row in docs.collect():
        assert mixed[row.doc_id].size == len((row.text or "").split())
        assert 0 <= mixed[row.doc_id].copies <= 2
    sizes = spark.createDataFrame([("a", 100), ("b", 1000), ("c", 1000), (None, 10)], "source string, source_size bigint")
    targets = {r.source: r.target for r in mixing.source_targets(sizes).collect()}
    assert sum(targets.values()) == pytest.approx(1.5 * 2110)
    assert targets["a"] == 200 and targets[None] == 20 and targets["b"] == pytest.approx(2 * targets["c"])
    assert mixing.repeat_documents(mixing.mix_sources(docs), docs.columns).columns == docs.columns


def test_secret_forms_and_random_strings(spark):
    rows = [(1, 'é token: "abcdefgh12" AKIAABCDEFGHIJKLMN'), (2, "token=short"), (3, "key zQ8vR2pLx0W7nK4tYb9JmD3s"), (4, None), (5, "x " + "0f1e2d3c" * 4), (6, "plainwordsthatarelongbutharmless")]
    found = {r.doc_id: r for r in secret_scan.find_secrets(spark.createDataFrame(rows, "doc_id int, text string")).collect()}
    spans = {i: [(s.kind, s.start, s.end) for s in [*r.form_spans, *r.random_spans]] for i, r in found.items()}
    assert spans == {1: [("assign", 2, 20), ("access", 22, 40)], 2: [], 3: [("random", 4, 28)], 4: [], 5: [("hex", 2, 34)], 6: []}


def test_similar_documents_match_brute_force(spark):
    base = [prose(k, 60).split() for k in range(4)]
    texts = [None, "", "one two", "ONE two", "two one"]
    for k in range(120):
        words = list(base[k % 4])
        for at in np.random.default_rng(k + 50).integers(0, 60, k % 5):
            words[at] = f"w{k}x{at}"
        texts.append(" ".join(words))
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id bigint, text string")

    def grams(text):
        words = (text or "").lower().split()
        return {tuple(words[i : i + 5]) for i in range(max(1, len(words) - 4))} if words else set()

    sets, parent = [grams(t) for t in texts], list(range(len(texts)))
    changed = True
    while changed:
        changed = False
        for a, x in enumerate(sets):
            for b, y in enumerate(sets):
                if x and y and 100 * len(x & y) >= 75 * len(x | y) and parent[a] > parent[b]:
                    parent[a], changed = parent[b], True
    found = by_id(ngram_join.similar_documents(docs))
    assert {i: (r.n_shingles, r.component_id) for i, r in found.items()} == {i: (len(s), parent[i]) for i, s in enumerate(sets)}


def test_pages_of_one_template_match_brute_force(spark):
    rng, texts = random.Random(5), []
    for template in range(3):
        shared = [f"t{template}w{k}" for k in range(90)]
        # From 60 to 95% of a page is its template, so that some pairs of pages are just similar enough and others just not.
        for page in range(40):
            own = [f"p{template}x{page}y{k}" for k in range(rng.randint(5, 60))]
            texts.append(" ".join(shared + own if page % 2 else own + shared))
    sets = [{tuple(w[k : k + 5]) for k in range(len(w) - 4)} for w in map(str.split, texts)]
    parent = list(range(len(texts)))
    for i, j in itertools.combinations(range(len(texts)), 2):
        if 100 * len(sets[i] & sets[j]) >= 75 * len(sets[i] | sets[j]):
            low, high = sorted((parent[i], parent[j]))
            parent = [low if p == high else p for p in parent]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id bigint, text string")
    found = by_id(ngram_join.similar_documents(docs))
    assert 3 < len(set(parent)) < len(texts)
    assert {i: r.component_id for i, r in found.items()} == dict(enumerate(parent))


def test_near_copies_leave_one_row_whatever_their_ids(spark):
    a, b, c, d, e = (prose(k, 60) for k in range(20, 25))
    rows = [(None, a), (None, b), (None, b + " tail"), (None, c), (4, c + " tail"), (3, c), (3, c), (3, d), (9, d), (7, e), (7, e), (None, None), (8, "")]
    kept = corpus_pipeline.drop_near_copies(spark, spark.createDataFrame(rows, "doc_id bigint, text string"), "").collect()
    found = sorted(((r.doc_id, r.text) for r in kept if r.text not in (b, b + " tail")), key=str)
    assert found == sorted([(None, a), (3, c), (3, d), (7, e), (None, None), (8, "")], key=str)
    assert len(kept) == len(found) + 1


def test_copies_deal_their_ngrams_once():
    texts = [prose(k % 2, 60) for k in range(400)]
    batches = [pa.record_batch([pa.array(texts[at : at + 100])], names=["text"]) for at in range(0, 400, 100)]
    for common in (np.zeros(0, np.uint64), np.sort(ngram_join.ngram_sets(next(iter(text_blocks(pa.array(texts[:1])))))[1])):
        dealt = pa.Table.from_batches(ngram_join._deal(5, 3, common)(iter(batches)))
        assert sum(len(grams) // 8 for grams in dealt.column("grams").to_pylist()) == 2 * 56


def test_components_of_a_chain_and_a_star(spark):
    links = [(i, i + 1) for i in range(1, 12)] + [(50, k) for k in range(60, 70)] + [(3, 3)]
    found = {r.node: r.component for r in connected_components(spark.createDataFrame(links, "a bigint, b bigint")).collect()}
    assert found == {**{i: 1 for i in range(1, 13)}, **{k: 50 for k in [50, *range(60, 70)]}}


def test_packing_keeps_every_token_once(spark, docs):
    from tokenizers import Tokenizer

    path = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    pieces = packing.pack_documents(docs, path, sequence_tokens=256).collect()
    tokenizer = Tokenizer.from_file(path)
    for row in docs.collect():
        own = sorted((p for p in pieces if p.doc_id == row.doc_id), key=lambda p: p.start)
        ids = np.concatenate([np.frombuffer(p.ids, "<u4") for p in own]).tolist()
        assert ids == [*tokenizer.encode(row.text or "", add_special_tokens=False).ids, 2]
        assert [p.start for p in own] == list(np.cumsum([0, *[p.length for p in own[:-1]]]))
    sequences: dict[int, list] = {}
    for piece in sorted(pieces, key=lambda p: (p.sequence_id, p.offset)):
        held = sequences.setdefault(piece.sequence_id, [0])
        assert piece.offset == held[0]
        held[0] += piece.length
    assert all(length <= 256 and length & (length - 1) == 0 for (length,) in sequences.values())


def test_best_fill_finds_the_closest_sum():
    rng = np.random.default_rng(3)
    for _ in range(100):
        lengths, space = rng.integers(1, 40, 7).tolist(), int(rng.integers(1, 120))
        counts = {n: lengths.count(n) for n in lengths}
        reachable = {0}
        for n in lengths:
            reachable |= {s + n for s in reachable if s + n <= space}
        taken = packing.best_fill(counts, space)
        assert sum(n * c for n, c in taken.items()) == max(reachable) and all(c <= counts[n] for n, c in taken.items())


def test_toxicity_learns_words_from_document_labels(spark):
    clean = [prose(k, 40) for k in range(300)]
    texts = [t.replace(" ", f" grumbl{'eosa'[k % 4]} ", 1) if k % 3 == 0 else t for k, t in enumerate(clean)]
    toxic = np.arange(300) % 3 == 0
    field = toxicity.fit(pa.array(texts[:200]), toxic[:200])
    rows = [(i, t) for i, t in enumerate(texts)][200:] + [(900, None), (901, ""), (902, prose(9, 20_000))]
    found = by_id(toxicity.score_toxicity(spark.createDataFrame(rows, "doc_id bigint, text string"), field))
    assert all((found[i].toxicity >= 0.5) == toxic[i] for i in range(200, 300))
    assert all(found[i].toxicity < 0.5 for i in (900, 901, 902))
    span = found[201].toxic_spans[0]
    assert texts[201][span.start : span.end].startswith("grumbl")


def test_marginals_match_all_paths():
    scores, moves = np.array([0.3, -1.0, 2.0, 0.5]), np.array([[0.2, -0.4], [0.1, 0.9]])
    total = np.zeros((4, 2))
    for code in range(16):
        states = [code >> k & 1 for k in range(4)]
        weight = np.exp(sum(s * x for s, x in zip(states, scores)) + sum(moves[a, b] for a, b in zip(states, states[1:])))
        for k, state in enumerate(states):
            total[k, state] += weight
    assert toxicity.marginals(scores, np.array([0, 4]), moves) == pytest.approx(total[:, 1] / total.sum(axis=1))


def test_entropy_follows_the_windows():
    text = prose(4, 30) + "-" * 50 + prose(5, 10)
    (block,) = text_blocks(pa.array([text]))
    for at, found in enumerate(entropy_bins(block)):
        window = text[at : at + 32]
        terms = sum(c * np.log2(c) for c in (window.count(x) for x in set(window)))
        assert found == -1 if len(window) < 32 else abs(found - terms * 1024 / 256) <= 1.2 and found < BINS


def test_fingerprints_of_equal_edited_and_other_texts(spark):
    a, b = hashlib.sha256(b"a").hexdigest() * 3 + prose(6, 300), prose(7, 300)
    rows = spark.createDataFrame([(1, a, a, a[:1000] + b[:300], b), (2, None, "", "x", None)], "doc_id int, t string, same string, edited string, other string")
    names = {"t": "t_print", "same": "same_print", "edited": "", "other": ""}
    found = by_id(fingerprint_texts(rows, rarity_ranks(rows, "t"), names, {"same_like": ("t", "same"), "edit_like": ("t", "edited"), "other_like": ("t", "other")}))
    assert found[1].t_print == found[1].same_print and found[1].same_like == 1
    assert found[1].edit_like > found[1].other_like + 0.2
    assert found[2].t_print == "" and found[2].same_like == 1 and found[2].edit_like == 0


def test_url_rules_and_models(spark):
    rules = [url_filter.UrlRule("allow", "org", "/"), url_filter.UrlRule("block", "bad.org", "/x/")]
    urls = ["http://A.Org/p?q", "https://sub.bad.org/x/1", "http://bad.org/y", "no scheme", None, "http://host#f", "http://notorg/", "http://org"]
    found = url_filter.judge_urls(spark.createDataFrame(list(enumerate(urls)), "page_id int, url string"), rules).orderBy("page_id").collect()
    assert [(r.host, r.path, r.rule) for r in found] == [
        ("a.org", "/p", "org/"), ("sub.bad.org", "/x/1", "bad.org/x/"), ("bad.org", "/y", "org/"), ("", "", None), ("", "", None), ("host", "", None), ("notorg", "/", None), ("org", "", None),
    ]
    assert [r.verdict for r in found[:3]] == ["allow", "block", "allow"] and {r.verdict for r in found} <= {"allow", "block"}


def test_personal_data_forms_stay_and_loose_ones_are_added():
    texts = [f"é write to user{k}@mail{k}.example.com or +1 (555) 010-{1000 + k} from 10.0.{k}.7 card 4111 1111 1111 1111 now" for k in range(80)]
    weights = personal_data.fit(texts)
    fixed, added = personal_data.find_in_text(texts[3], weights)
    assert [kind for kind, _, _ in fixed] == ["email", "ip", "card", "phone"] and added == []
    assert texts[3][fixed[0][1] : fixed[0][2]] == "user3@mail3.example.com"
    assert personal_data.find_in_text("10.0.0.256 and version 3.", weights)[0] == []


def test_personal_data_in_loose_forms_is_found():
    # Made-up numbers, only for this test.
    texts = [f"on 2024-03-{10 + k % 20} call +1 (555) 010-{1000 + k} about order {70000000 + k} card 4111 1111 1111 1111 now" for k in range(80)]
    texts += [f"since 12.11.20{10 + k % 10} reach us at 555-013-{2000 + k} for part {k}-{k + 3} of {k * 1000}" for k in range(160)]
    weights = personal_data.fit(texts)
    for number, kind in (("555-010-4321", "phone"), ("555.010.4321", "phone"), ("1 555 010 4321", "phone"), ("4111.1111.1111.1111", "card")):
        text = f"please use {number} today"
        assert personal_data.find_in_text(text, weights) == ([], [(kind, 11, 11 + len(number))])
    for other in ("2024-03-12", "12.11.2019", "70000012", "12-15", "3.11.2"):
        assert personal_data.find_in_text(f"please use {other} today", weights) == ([], [])


def test_html_layout():
    page = "<title>t</title><p>One<p>Two <b>bold</b><br>x<ul><li>a<li>b</ul><table><tr><th>Name<th>Qty<tr><td>Fig<td>12</table><div hidden>no</div><script>'<p>'</script>&amp; end"
    assert html_text.visible_text(page) == "One\n\nTwo bold\nx\n\n- a\n- b\n\nName  Qty\nFig   12\n\n& end"
    assert html_text.visible_text(None) == "" and html_text.visible_text("<div>" * 5000 + "x") == "x"


def test_html_tags_that_pages_leave_out():
    text = html_text.visible_text
    assert text("<table><td>a<td>b</table>") == "a  b"
    assert text("<table><tbody><tr><td>a</tr><td>b<th>c<tr><td>d</table>") == "a\nb  c\nd"
    assert text("<html><head><title>t</title><meta name=x>\n<p>One</p>two") == "One\n\ntwo"
    assert text("<head><style>p {}</style> Just text") == "Just text" and text("<head>x") == "x"


def test_html_stray_quotes():
    text = html_text.visible_text
    assert text("""<p class="x"">Hello</p><p class="y">there</p>""") == "Hello\n\nthere"
    assert text("""<p 'a>It's</p><a title = '>"' href=it's>one</a> <i b= "c>d"e>two</i> <b x=">three""") == "It's\n\none two three"


def test_html_hides_only_what_is_hidden():
    text = html_text.visible_text
    shown = ['title="The hidden cost"', 'class="ml-4 hidden md:flex"', "onclick=\"x.style='display:none'\"", 'data-hidden=1', 'style="display:none; display:block"']
    hidden = ["hidden", 'HIDDEN=""', 'style="color:red; DISPLAY : none !important"', "style=visibility:hidden"]
    assert [text(f"<p {a}>x</p>") for a in shown + hidden] == ["x"] * len(shown) + [""] * len(hidden)
    assert text("So <math><mi>a</mi><mo>=</mo><mn>1</mn><annotation>a=1</annotation></math> holds") == "So a=1 holds"
    assert text("<svg><title>t</title><style/><defs><text>no</text></defs><path d=''/><text>Sales &amp; costs</text></svg> up") == "Sales & costs up"
    assert text("<textarea>one <b>\n  two</textarea>three") == "one <b>\n  two\nthree"


def test_empty_tables(spark):
    none = spark.createDataFrame([], "doc_id bigint, text string, source string")
    weights = personal_data.fit_on_documents(none)
    field = toxicity.fit_on_documents(none, spark.createDataFrame([], "doc_id bigint, toxic int"))
    path = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    results = [
        exact_dedup.exact_duplicates(none), mixing.mix_sources(none), secret_scan.find_secrets(none), ngram_join.similar_documents(none), packing.pack_documents(none, path),
        toxicity.score_toxicity(none, field), personal_data.find_personal_data(none, weights), url_filter.judge_urls(none.withColumnRenamed("text", "url"), []), html_text.extract_text(none, "text"),
    ]
    assert [r.count() for r in results] == [0] * len(results)


def test_pages_may_nest_to_any_depth():
    hidden = "<p>a</p><div hidden>" + "<div>" * 250 + "hidden" + "</div>" * 250 + "</div><p>b"
    assert html_text.visible_text(hidden) == "a\n\nb"
    assert html_text.visible_text("<div>" * 50_000 + "x" + "<i>" * 50_000 + "y") == "xy"


def test_columns_line_up_with_wide_and_spanning_cells():
    wide = "w" * 5000
    page = f"<table><tr><td>a<td>{wide}<td>c<tr><td colspan=2>ab<td>c2<tr><td rowspan='2'>r<td>1<td>2<tr><td>3<td>4<tr><td>5<td colspan=0>6</table>"
    lines = html_text.visible_text(page).split("\n")
    assert lines[0] == f"a  {wide}  c" and [line.split() for line in lines[1:]] == [["ab", "c2"], ["r", "1", "2"], ["3", "4"], ["5", "6"]]
    assert len({lines[k].index(text) for k, text in enumerate(("c", "c2", "2", "4"))}) == 1 and lines[3].index("3") == lines[2].index("1") == 3
    assert html_text.visible_text("<dialog>closed</dialog><dialog open>shown</dialog>") == "shown"


def test_fixed_forms_equal_plain_patterns():
    """Personal data made up from parts, against the patterns as they are stated."""
    plain = {
        "email": r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", "ip": r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
        "card": r"[0-9]([\x20-]?[0-9])+", "phone": r"\+[0-9][\x20().0-9-]+[0-9]",
    }

    def counts(kind, found):
        digits = re.sub("[^0-9]", "", found)
        if kind == "ip":
            return all(int(part) <= 255 for part in found.split("."))
        return kind == "email" or (8 <= len(digits) <= 15 if kind == "phone" else 16 <= len(digits) <= 19 and personal_data.passes_luhn(digits))

    r = random.Random(2)
    for _ in range(20_000):
        text = "".join(r.choices(["a", ".", "@", "1", "25", "0", "-", " ", "+", "é", "4111111111111111", "%"], k=r.randint(0, 16)))
        assert personal_data.fixed_spans(text) == [(kind, m.start(), m.end()) for kind in plain for m in re.finditer(plain[kind], text) if counts(kind, m[0])]
    start = time.perf_counter()
    assert personal_data.fixed_spans("0" * 5000 + ".1.1.1") == [("ip", 0, 5006)]
    assert personal_data.fixed_spans("a" * 1_000_000 + "@" + "b" * 1_000_000) == []
    assert time.perf_counter() - start < 20


def test_window_entropy_equals_direct_counts(spark):
    r = random.Random(3)
    strings = ["".join(r.choices("abcdefghijklmnopqrstuvwxyz0123456789+/"[: r.choice([2, 5, 38])], k=r.randint(20, 60))) for _ in range(200)]

    def entropy(text):
        return max(math.log2(20) - sum(c * math.log2(c) for c in Counter(text[i : i + 20]).values()) / 20 for i in range(len(text) - 19))

    rows = spark.createDataFrame([(s,) for s in strings], "value string")
    for row in rows.select("value", secret_scan.highest_entropy(rows["value"]).alias("bits")).collect():
        assert row.bits == pytest.approx(entropy(row.value))
    long = spark.createDataFrame([(1, "".join(r.choices("abcdefghijklmnopqrstuvwxyzABCDEFXYZ0123456789", k=100_000))), (2, "a-1" * 100_000)], "doc_id int, text string")
    assert [len(row.random_spans) for row in secret_scan.find_secrets(long).orderBy("doc_id").collect()] == [1, 0]
