"""Group titles that name the same company, without rules, labels or a list of companies.

A company's plain name stands alone in some titles and within longer ones in others (``Ship to …``,
``… - Central Office``). So titles that occur inside several others are taken as names, and every title
goes to the longest name it holds. Names are then linked where the titles show that they mean the same:

* a title that holds two names links them if the shorter one mostly meets the longer one
  (``Norvanta Biologics (use NorvantaBio, Inc.)``), which also finds abbreviations;
* a name inside a longer one is linked if nearly all its titles hold the longer one too (a shortened form), or
  if the longer one hardly ever stands alone (a name with an addition).

Comparisons use capital letters and digits only: accents, spaces, marks and legal forms don't count.
"""

from __future__ import annotations

import unicodedata

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from quarry.operators.components import connected_components
from quarry.session import new_work_dir

NAME_WORDS = 6
LEAST_TITLES = 3
MOSTLY = 0.5
SELDOM = 0.1
LEGAL_FORMS = ["AG", "BV", "CO", "CORP", "GMBH", "INC", "KG", "LLC", "LLP", "LTD", "NV", "PLC", "SA", "SARL", "SRL"]

_PLAIN = {chr(c): unicodedata.normalize("NFKD", chr(c))[0] for c in range(0xC0, 0x250)}
_ACCENTED = {c: p for c, p in _PLAIN.items() if c != p and p.isascii() and p.isalpha()}


def title_words(title: Column) -> Column:
    """The words of a title that can name a company; all its words if it has only legal forms."""
    plain = F.translate(F.upper(title), "".join(_ACCENTED), "".join(_ACCENTED.values()))
    words = F.filter(F.split(plain, r"[^\p{L}\p{N}]+"), lambda w: w != "")
    naming = F.filter(words, lambda w: ~w.isin(LEGAL_FORMS))
    return F.when(F.size(naming) > 0, naming).otherwise(words)


def _parts(words: Column) -> Column:
    """All runs of up to ``NAME_WORDS`` words, each run without spaces."""
    lengths = F.sequence(F.lit(1), F.lit(NAME_WORDS))
    starts = F.sequence(F.lit(1), F.size(words))
    runs = F.transform(starts, lambda s: F.transform(lengths, lambda n: F.array_join(F.slice(words, s, n), "")))
    return F.array_distinct(F.flatten(runs))


def group_companies(titles: DataFrame, column: str = "account_title", group: str = "company_group") -> DataFrame:
    """Every row with ``group``, the name that stands for its company; null for a null title.

    Titles that differ only in case, accents, spaces, marks or legal forms always share a group. A title without
    letters or digits is a group of its own.
    """
    spark, folder = titles.sparkSession, new_work_dir(titles.sparkSession, "companies")

    def stored(rows: DataFrame, name: str) -> DataFrame:
        rows.write.parquet(f"{folder}/{name}")
        return spark.read.parquet(f"{folder}/{name}")

    words = title_words(F.col(column))
    key = F.when(F.size(words) > 0, F.array_join(words, "")).otherwise(F.trim(F.upper(F.col(column))))
    spellings = titles.where(F.col(column).isNotNull()).select(key.alias("title"), words.alias("words")).groupBy("title", "words").count()
    spellings = stored(spellings, "spellings")
    alone = spellings.groupBy("title").agg(F.sum("count").alias("alone"))

    # Which titles stand inside which others.
    parts = spellings.where(F.size("words") > 0).select("title", F.explode(_parts(F.col("words"))).alias("name")).where("name <> title").distinct()
    held = stored(parts.join(alone.select(F.col("title").alias("name")), "name", "left_semi"), "held")
    names = held.groupBy("name").agg(F.count("*").alias("titles")).where(F.col("titles") >= LEAST_TITLES)
    names = stored(names.join(alone.withColumnRenamed("title", "name"), "name"), "names")
    held = stored(held.join(names.select("name", "titles"), "name"), "named")

    # A title that is a name itself is the longest name it holds.
    longest = held.groupBy("title").agg(F.max(F.struct(F.length("name").alias("size"), "titles", "name"))["name"].alias("longest"))
    longest = longest.join(names.select(F.col("name").alias("title")), "title", "left_anti")
    longest = stored(longest, "longest")

    within = held.select(F.col("title").alias("longest"), "name")
    apart = held.join(longest, "title").where("name <> longest").join(within, ["longest", "name"], "left_anti")
    meetings = apart.groupBy("name", "longest").agg(F.count("*").alias("both"))
    of_name = meetings.groupBy("name").agg(F.sum("both").alias("all"), F.max_by("longest", "both").alias("longest"), F.max("both").alias("both"))
    same = of_name.where((F.col("both") >= LEAST_TITLES) & (F.col("both") >= MOSTLY * F.col("all"))).select(F.col("name").alias("a"), F.col("longest").alias("b"))

    longer = names.select(F.col("name").alias("title"), F.col("titles").alias("longer_titles"), F.col("alone").alias("longer_alone"))
    nested = held.join(longer, "title").join(names.select("name", "alone"), "name")
    rank = F.row_number().over(Window.partitionBy("name").orderBy(F.desc("longer_titles"), "title"))
    shortened = (rank == 1) & (F.col("longer_titles") >= (1 - SELDOM) * F.col("titles") - 1)
    nested = nested.withColumn("shortened", shortened).where(F.col("shortened") | (F.col("longer_alone") <= SELDOM * F.col("alone")))
    links = stored(same.unionByName(nested.select(F.col("name").alias("a"), F.col("title").alias("b"))), "links")

    component = connected_components(links).select(F.col("node").alias("longest"), "component")
    every = spellings.select("title").distinct().join(longest, "title", "left").withColumn("longest", F.coalesce("longest", "title"))
    groups = every.join(component, "longest", "left").select(F.col("title").alias("_title"), F.coalesce("component", "longest").alias(group))
    return titles.withColumn("_title", key).join(stored(groups, "groups"), "_title", "left").drop("_title")
