"""Secrets in texts: known forms by pattern, others by the entropy of sliding windows.

Strings without spaces that are long enough are candidates. A window slides over each one, and its
Shannon entropy follows from the counts of the character that enters and the one that leaves. A
candidate is reported where a window is as mixed as random characters of its class are. An allow
list suppresses harmless forms. All of it is built from column expressions.
"""

from __future__ import annotations

import math
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

SPAN = "struct<kind:string,start:bigint,end:bigint>"


@dataclass(frozen=True)
class SecretForm:
    """A pattern whose matches count if the given group has at least ``least`` characters."""

    kind: str
    pattern: str
    group: int
    least: int


FORMS = (
    SecretForm("assign", r"""(?i)(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", 2, 8),
    SecretForm("access", r"AKIA[A-Z0-9]+", 0, 16),
    SecretForm("hex", r"[0-9a-f]{32,}+", 0, 32),
)


@dataclass(frozen=True)
class CharacterClass:
    """Characters that keys of one kind consist of, with the bits a window of them must reach."""

    pattern: str
    bits: float


WINDOW = 20
CLASSES = (CharacterClass(r"^[0-9A-Fa-f]+$", 3.0), CharacterClass(r"^[A-Z0-9]+$", 3.6), CharacterClass(r".", 3.9))
CANDIDATE = r"(?<![A-Za-z0-9+/_=-])[A-Za-z0-9+/_=-]{20,}+"
# Harmless strings: words and numbers joined by marks, and UUIDs. Possessive repeats never step back, so a long
# string can't exhaust the stack.
ALLOWED = (
    r"^[+/_=-]*+(?:[A-Za-z]++|[0-9]++)(?:[+/_=-]++(?:[A-Za-z]++|[0-9]++))*+[+/_=-]*+$",
    r"^[0-9A-Fa-f]{8}-([0-9A-Fa-f]{4}-){3}[0-9A-Fa-f]{12}$",
)


def _located(text: Column, pattern: str, found: Column, group: Column, least: int, kind: str) -> Column:
    """Spans of the matches ``found`` whose ``group`` has ``least`` characters.

    A match starts where the text between matches and all earlier matches end.
    """
    gaps = F.split(text, pattern, -1)
    steps = F.arrays_zip(found.alias("match"), group.alias("value"), gaps.alias("gap"))
    empty = F.struct(F.lit(0).cast("long").alias("at"), F.array().cast(f"array<{SPAN}>").alias("spans"))

    def step(state: Column, item: Column) -> Column:
        start = state["at"] + F.length(item["gap"])
        end = start + F.coalesce(F.length(item["match"]), F.lit(0))
        span = F.struct(F.lit(kind).alias("kind"), start.alias("start"), end.alias("end"))
        keep = F.coalesce(F.length(item["value"]) >= least, F.lit(False))
        return F.struct(end.alias("at"), F.when(keep, F.array_append(state["spans"], span)).otherwise(state["spans"]).alias("spans"))

    spans = F.aggregate(steps, empty, step, lambda state: state["spans"])
    return F.when(F.size(found) > 0, spans).otherwise(F.array().cast(f"array<{SPAN}>"))


def form_spans(text: Column, form: SecretForm) -> Column:
    """Leftmost matches of one form that do not overlap, as an array of spans in code points."""
    found = F.regexp_extract_all(text, F.lit(form.pattern), F.lit(0))
    group = F.regexp_extract_all(text, F.lit(form.pattern), F.lit(form.group)) if form.group else found
    return _located(text, form.pattern, found, group, form.least, form.kind)


def highest_entropy(value: Column, window: int = WINDOW) -> Column:
    """Most bits per character of any ``window`` characters of an ASCII string at least that long.

    With n characters in a window and c_k of character k, the entropy is log2 n - sum(c_k log2 c_k) / n.
    Only the counts of the entering and the leaving character change from one window to the next. They are
    kept as one string with a place for each character, where ``0`` stands for none, ``1`` for one and so on
    through the ASCII table; a window has at most 79 characters.
    """
    weigh = F.array(*[F.lit(0.0 if c < 2 else c * math.log2(c)) for c in range(window + 2)])

    def slide(state: Column, moved: Column) -> Column:
        def changed(counts: Column, total: Column, char: Column, by: int) -> Column:
            """The state after ``char`` entered (1) or left (-1) the window."""
            place = F.ascii(char) + 1
            held = F.ascii(F.substr(counts, place, F.lit(1))) - ord("0")
            after = F.overlay(counts, F.char(held + by + ord("0")), place, F.lit(1))
            return F.struct(after.alias("counts"), (total + F.element_at(weigh, held + by + 1) - F.element_at(weigh, held + 1)).alias("total"))

        left = F.when(moved["leaving"] == "", state["now"]).otherwise(changed(state["now"]["counts"], state["now"]["total"], moved["leaving"], -1))
        now = F.transform(F.array(left), lambda s: changed(s["counts"], s["total"], moved["entering"], 1))

        def seen(now: Column) -> Column:
            least = F.when(moved["whole"], F.least(state["least"], now["total"])).otherwise(state["least"])
            return F.struct(now.alias("now"), least.alias("least"))

        return F.transform(now, seen)[0]

    def scan(chars: Column) -> Column:
        leaving = F.concat(F.array_repeat(F.lit(""), window), chars)
        moves = F.zip_with(chars, F.slice(leaving, F.lit(1), F.size(chars)), lambda e, gone: F.struct(e.alias("entering"), gone.alias("leaving")))
        steps = F.transform(moves, lambda m, at: F.struct(m["entering"].alias("entering"), m["leaving"].alias("leaving"), (at >= window - 1).alias("whole")))
        start = F.struct(F.struct(F.lit("0" * 128).alias("counts"), F.lit(0.0).alias("total")).alias("now"), F.lit(1e9).alias("least"))
        return F.aggregate(steps, start, slide, lambda state: math.log2(window) - state["least"] / window)

    # The argument of a lambda is worked out once, so the string is split once and not for each character.
    return F.transform(F.array(F.slice(F.split(value, ""), F.lit(1), F.length(value))), scan)[0]


def looks_random(value: Column, allowed: Sequence[str] = ALLOWED, window: int = WINDOW) -> Column:
    """Whether some window is as mixed as its character class demands and no allowed form fits."""
    bits = F.lit(99.0)
    for cls in reversed(CLASSES):
        bits = F.when(value.rlike(cls.pattern), F.lit(cls.bits)).otherwise(bits)
    harmless = F.lit(False)
    for pattern in allowed:
        harmless = harmless | value.rlike(pattern)
    return F.when(harmless, F.lit(False)).otherwise(highest_entropy(value, window) >= bits)


def find_secrets(docs: DataFrame, text_col: str = "text", forms: Sequence[SecretForm] = FORMS, allowed: Sequence[str] = ALLOWED) -> DataFrame:
    """Every row of ``docs`` with ``form_spans`` and ``random_spans``, arrays of (kind, start, end).

    Offsets count code points, ends are exclusive. A random string is reported only where no form
    already matched. Null text counts as empty and has no spans. Spans are in order of start, then of
    the forms. Columns of ``docs`` with one of the new names are replaced.
    """
    text = F.coalesce(F.col(text_col), F.lit(""))
    by_form = F.flatten(F.array(*[form_spans(text, form) for form in forms]))
    order = F.array(*[F.lit(form.kind) for form in forms])

    def rank(span: Column) -> Column:
        return F.struct(span["start"], F.array_position(order, span["kind"]))

    def earlier(a: Column, b: Column) -> Column:
        return F.when(rank(a) < rank(b), -1).when(rank(a) > rank(b), 1).otherwise(0)

    strings = F.regexp_extract_all(text, F.lit(CANDIDATE), F.lit(0))
    judged = F.transform(strings, lambda s: F.when(looks_random(s, allowed), s).otherwise(""))
    rows = docs.drop("form_spans", "random_spans").withColumn("form_spans", F.array_sort(by_form, earlier))
    random = _located(text, CANDIDATE, strings, judged, WINDOW, "random")
    apart = F.filter(random, lambda r: ~F.exists(F.col("form_spans"), lambda f: (f["start"] < r["end"]) & (r["start"] < f["end"])))
    return rows.withColumn("random_spans", apart)
