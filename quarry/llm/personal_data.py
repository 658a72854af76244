"""Personal data in texts: fixed forms, and a semi-Markov conditional random field for looser ones.

Only stretches of words with a digit or an at sign can hold such data. The field cuts each stretch
into segments and names their kinds together: every candidate segment is scored as a whole, by its
digits, separators, check sum and surroundings, and dynamic programming over segments of bounded
length finds the best cut. It learns from the spans that the fixed forms find in a sample of texts, and
from the same spans written more loosely. Numbers that look like such a loose form but have no label
tell nothing, so the field doesn't learn from them.
"""

from __future__ import annotations

import re
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quarry.llm.texts import unit_hash

EMAIL, IP, CARD, PHONE = KINDS = ("email", "ip", "card", "phone")
# The last number of an address takes all digits, so the next address can't begin right behind a digit.
FORMS = {
    IP: re.compile(r"(?<![0-9])[0-9]++\.[0-9]++\.[0-9]++\.[0-9]++"),
    CARD: re.compile(r"[0-9](?:[ -]?[0-9])+"),
    PHONE: re.compile(r"\+[0-9][ ().0-9-]+[0-9]"),
}
_MAILBOX = frozenset("abcdefghijklmnopqrstuvwxyzABCDEFGHIJKLMNOPQRSTUVWXYZ0123456789._%+-")
_HOST = re.compile(r"[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++")
# About this many texts with digits or at signs are learned from.
TRAINING_TEXTS = 1_500
LONGEST = 14  # tokens in a segment
SPAN = "array<struct<kind:string,start:bigint,end:bigint>>"
_ARROW_SPAN = pa.list_(pa.struct([("kind", pa.string()), ("start", pa.int64()), ("end", pa.int64())]))
_STRETCH = re.compile(r"(?<!\S)[^\s0-9@]*+[0-9@]\S*+(?: [^\s0-9@]*+[0-9@]\S*+)*+")
_TOKEN = re.compile(r"[0-9]+|[^\W0-9_]+|.", re.S)
# Numbers in groups, which may be a phone or card number in a loose form unless they are a date.
_GROUPED = re.compile(r"(?<![\w.+-])\(?[0-9]{1,4}\)?(?:[ ./-]{1,2}\(?[0-9]{2,4}\)?){2,5}(?![\w])")
_DATE = re.compile(r"(?:19|20)[0-9]{2}([-/. ])[0-9]{1,2}\1[0-9]{1,2}(?![0-9])|[0-9]{1,2}([-/. ])[0-9]{1,2}\2(?:19|20)[0-9]{2}(?![0-9])")
_SEPARATORS = ("-", ".", " ", "/")

Span = tuple[str, int, int]


def passes_luhn(digits: str) -> bool:
    """Whether the check digit at the end is right."""
    twice = str.maketrans("0123456789", "0246813579")
    return (sum(map(int, digits[-1::-2])) + sum(map(int, digits[-2::-2].translate(twice)))) % 10 == 0


def _emails(text: str) -> Iterator[tuple[int, int]]:
    """Leftmost addresses that don't overlap: found by their at signs, so that long words are read once."""
    end, at = 0, text.find("@")
    while at >= 0:
        start = at
        while start > end and text[start - 1] in _MAILBOX:
            start -= 1
        host = _HOST.match(text, at + 1) if start < at else None
        if host:
            yield start, host.end()
            end = host.end()
        at = text.find("@", max(at + 1, end))


def _holds(kind: str, found: str) -> bool:
    if kind == IP:
        return all(len(number) <= 3 and int(number or 0) <= 255 for number in (part.lstrip("0") for part in found.split(".")))
    digits = re.sub("[^0-9]", "", found)
    return 8 <= len(digits) <= 15 if kind == PHONE else 16 <= len(digits) <= 19 and passes_luhn(digits)


def fixed_spans(text: str) -> list[Span]:
    """Leftmost matches of each form that pass its test, by kind and then by start."""
    needs = {PHONE: "+", IP: "."}
    return [(EMAIL, *span) for span in _emails(text)] + [
        (kind, m.start(), m.end())
        for kind, form in FORMS.items()
        if needs.get(kind, "") in text
        for m in form.finditer(text)
        if _holds(kind, m[0])
    ]


def segment_features(part: str, before: str, after: str, tokens: int) -> list[float]:
    """What a whole candidate segment looks like, with the characters next to it."""
    digits = re.sub("[^0-9]", "", part)
    count, numbers = len(digits), part.split(".")
    name, at, host = part.partition("@")
    quad = len(numbers) == 4 and all(n.isascii() and n.isdigit() and len(n) <= 3 and int(n) <= 255 for n in numbers)
    flags = (
        True, count == 0, 1 <= count < 8, 8 <= count < 11, 11 <= count < 16, 16 <= count < 20, count >= 20,
        quad, 13 <= count < 20 and passes_luhn(digits), bool(at and name and "." in host), bool(at and not name), part[0] == "+",
        any(c.isalpha() for c in part), " " in part, "(" in part, "-" in part, not part[-1].isalnum(),
        before.isalnum() or before in ("+", "@", "%", "_"), after.isalnum() or after == "@", before in (".", "-") or after == "-", tokens > 9,
        bool(_DATE.match(part)), len(re.findall("[0-9]+", part)) >= 3, bool(re.search("[0-9]{5}", part)), ":" in part or "," in part,
    )
    return [float(flag) for flag in flags]


class Stretch:
    """The candidate segments of one stretch: single tokens outside any entity, and longer ones."""

    def __init__(self, text: str, start: int, end: int):
        tokens = [(m.start(), m.end()) for m in _TOKEN.finditer(text, start, end)]
        self.tokens, self.segments, features = tokens, [], []
        for i, (begin, _) in enumerate(tokens):
            if text[begin].isspace() or text[begin] in ".,;:-)":
                continue
            beyond = min(i + LONGEST, len(tokens))
            mail = "@" in text[begin : tokens[beyond - 1][1]]
            for j in range(i, beyond):
                stop = tokens[j][1]
                part = text[begin:stop]
                # Of all kinds only those with an at sign have letters.
                if "@" not in part and any(map(str.isalpha, part)):
                    if mail:
                        continue
                    break
                if text[stop - 1].isalnum() and re.search("[0-9@]", part):
                    self.segments.append((i, j + 1))
                    features.append(segment_features(part, text[begin - 1 : begin], text[stop : stop + 1], j + 1 - i))
        self.features = np.array(features)

    def best(self, weights: np.ndarray) -> list[Span]:
        """The best cut; tokens outside entities score 0."""
        if not self.segments:
            return []
        scores = self.features @ weights
        kinds, scores = scores.argmax(axis=1), scores.max(axis=1)
        by_end: dict[int, list[int]] = {}
        for k, (_, j) in enumerate(self.segments):
            by_end.setdefault(j, []).append(k)
        total, chosen = [0.0], [-1]
        for j in range(1, len(self.tokens) + 1):
            top, which = total[j - 1], -1
            for k in by_end.get(j, ()):
                if total[self.segments[k][0]] + scores[k] > top:
                    top, which = total[self.segments[k][0]] + scores[k], k
            total.append(top)
            chosen.append(which)
        spans, j = [], len(self.tokens)
        while j:
            k = chosen[j]
            if k >= 0:
                i = self.segments[k][0]
                spans.append((KINDS[kinds[k]], self.tokens[i][0], self.tokens[j - 1][1]))
                j = i
            else:
                j -= 1
        return spans[::-1]

    def expected(self, weights: np.ndarray) -> np.ndarray:
        """Probability of every segment and kind over all cuts, by the forward and backward sums."""
        scores, size = self.features @ weights, len(self.tokens)
        whole = np.logaddexp.reduce(scores, axis=1)
        ahead, behind = np.full(size + 1, -np.inf), np.full(size + 1, -np.inf)
        ahead[0] = behind[size] = 0.0
        by_end = sorted(range(len(self.segments)), key=lambda k: self.segments[k][1])
        at = 0
        for j in range(1, size + 1):
            ahead[j] = ahead[j - 1]
            while at < len(by_end) and self.segments[by_end[at]][1] == j:
                ahead[j] = np.logaddexp(ahead[j], ahead[self.segments[by_end[at]][0]] + whole[by_end[at]])
                at += 1
        at = len(self.segments) - 1
        for i in range(size - 1, -1, -1):
            behind[i] = behind[i + 1]
            while at >= 0 and self.segments[at][0] == i:
                behind[i] = np.logaddexp(behind[i], behind[self.segments[at][1]] + whole[at])
                at -= 1
        first, last = np.array(self.segments).T
        return np.exp(scores + (ahead[first] + behind[last] - ahead[size])[:, None])


def loosened(text: str, spans: list[Span], variant: int) -> tuple[str, list[Span]]:
    """A text with its phone and card numbers in a looser form, and where its spans are then.

    Phone numbers lose the plus sign, in every other variant also the country code if it stands apart.
    """
    parts, moved, at, length = [], [], 0, 0
    for kind, start, end in sorted(spans, key=lambda span: span[1]):
        if start < at:
            continue
        part, groups = text[start:end], re.findall("[0-9]+", text[start:end])
        if kind == PHONE and len(groups) > 2:
            if variant % 2 and len("".join(groups[1:])) >= 8:
                groups = groups[1:]
            part = _SEPARATORS[variant // 2 % 4].join(groups)
        elif kind == CARD and len(groups) > 1:
            part = _SEPARATORS[1 + 2 * (variant % 2)].join(groups)
        parts += [text[at:start], part]
        length += start - at
        moved.append((kind, length, length + len(part)))
        length, at = length + len(part), end
    return "".join([*parts, text[at:]]), moved


def _unlabelled(text: str, spans: list[Span], start: int, end: int) -> bool:
    """Whether a stretch holds a number that looks like a loose form and overlaps no span."""
    return any(
        8 <= len(re.sub("[^0-9]", "", m[0])) <= 19 and not _DATE.match(m[0]) and not any(s < m.end() and m.start() < e for _, s, e in spans)
        for m in _GROUPED.finditer(text, start, end)
    )


def fit(texts: list[str], passes: int = 6) -> np.ndarray:
    """Weights per feature and kind, by stochastic gradient steps on the likelihood of the fixed spans and their loose forms."""
    width = len(segment_features("1", "", "", 1))
    weights, pace = np.zeros((width, len(KINDS))), np.full((width, len(KINDS)), 1e-6)
    weights[0] = -2.0
    examples = []
    labelled = [(text, fixed_spans(text)) for text in texts]
    numbers = [(text, spans) for text, spans in labelled if any(kind in (PHONE, CARD) for kind, _, _ in spans)]
    for text, spans in labelled + [loosened(*pair, variant) for variant, pair in enumerate(numbers)]:
        gold = {(start, end): KINDS.index(kind) for kind, start, end in spans}
        for m in _STRETCH.finditer(text):
            stretch = Stretch(text, *m.span())
            if stretch.segments and len(stretch.tokens) < 60 and not _unlabelled(text, spans, *m.span()):
                truth = np.zeros((len(stretch.segments), len(KINDS)))
                for k, (i, j) in enumerate(stretch.segments):
                    kind = gold.get((stretch.tokens[i][0], stretch.tokens[j - 1][1]))
                    if kind is not None:
                        truth[k, kind] = 1.0
                examples.append((stretch, truth))
    for _ in range(passes):
        for stretch, truth in examples:
            slope = stretch.features.T @ (truth - stretch.expected(weights)) - 1e-4 * weights
            pace += slope**2
            weights += 0.5 * slope / np.sqrt(pace)
    return weights


def find_in_text(text: str, weights: np.ndarray) -> tuple[list[Span], list[Span]]:
    """Fixed spans, and what the field adds apart from them."""
    fixed = fixed_spans(text)
    added = [span for m in _STRETCH.finditer(text) for span in Stretch(text, *m.span()).best(weights)]
    return fixed, [s for s in added if not any(s[1] < end and start < s[2] for _, start, end in fixed)]


def fit_on_documents(docs: DataFrame, text_col: str = "text", training_texts: int = TRAINING_TEXTS) -> np.ndarray:
    """Fit on about ``training_texts`` of the texts with a digit or an at sign, drawn by hash."""
    able = docs.select(F.col(text_col).alias("text")).where(F.col("text").rlike("[0-9@]"))
    share = training_texts / max(1, able.count())
    return fit([row.text for row in able.where(unit_hash(5, F.col("text")) < share).limit(2 * training_texts).toLocalIterator()])


def find_personal_data(docs: DataFrame, weights: np.ndarray, text_col: str = "text") -> DataFrame:
    """Every row of ``docs`` with ``fixed_spans`` and ``added_spans``, arrays of (kind, start, end).

    Offsets count code points, ends are exclusive. Null text counts as empty and has no spans. Columns
    of ``docs`` with one of the new names are replaced.
    """
    rows = docs.drop("fixed_spans", "added_spans")
    place = rows.columns.index(text_col)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = batch.column(place).fill_null("")
            found: list[tuple[list, list]] = [([], [])] * len(batch)
            for k in np.flatnonzero(pc.match_substring_regex(texts, "[0-9@]").to_numpy(zero_copy_only=False)):
                found[k] = find_in_text(texts[int(k)].as_py(), weights)
            spans = [pa.array([[dict(zip(("kind", "start", "end"), s)) for s in pair[side]] for pair in found], _ARROW_SPAN) for side in (0, 1)]
            yield pa.RecordBatch.from_arrays([*batch.columns, *spans], [*batch.schema.names, "fixed_spans", "added_spans"])

    empty = F.array().cast(SPAN)
    return rows.mapInArrow(run, rows.select("*", empty.alias("fixed_spans"), empty.alias("added_spans")).schema)
