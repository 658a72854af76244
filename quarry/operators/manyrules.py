"""Keyword rules by the hundred thousand: each title is only tested against rules that can match it.

A keyword that occurs in a title brings all its runs of three characters along. So every keyword is listed
under the run of its that the fewest titles have, and a title looks up its own runs in that list. What it
finds is then tested in full, and the first rule that matches wins. Use ``quarry.functions.canonical`` for
rule sets that fit into one array.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from quarry.session import new_work_dir

RUN = 3


def _runs(text: Column, size: int) -> Column:
    """The different runs of ``size`` characters of a text that is at least as long."""
    return F.array_distinct(F.transform(F.sequence(F.lit(1), F.length(text) - size + 1), lambda at: F.substr(text, at, F.lit(size))))


def canonicalize_by_many(titles: DataFrame, rules: DataFrame, order: list[str], column: str = "account_title", out: str = "canonical_title") -> DataFrame:
    """Every row with ``out``: the canonical of the first rule whose keyword occurs in ``column``.

    ``rules`` has keyword, canonical and the columns of ``order``, which put the rules in order; ties go to
    the smaller keyword, then canonical. Keywords are looked for after full Unicode upper-casing of both sides,
    as plain text. An empty keyword occurs in every title. Without a match the title stays as it is; null stays null.
    """
    spark, folder = titles.sparkSession, new_work_dir(titles.sparkSession, "many-rules")
    spelled = titles.where(F.col(column).isNotNull()).select(F.upper(column).alias("spelled")).distinct()
    spelled.write.parquet(f"{folder}/titles")
    spelled = spark.read.parquet(f"{folder}/titles")
    ranked = rules.select(F.upper("keyword").alias("word"), F.struct(*order, "keyword", "canonical").alias("rule"))
    ranked = ranked.groupBy("word").agg(F.min("rule").alias("rule"))
    ranked.write.parquet(f"{folder}/rules")
    ranked = spark.read.parquet(f"{folder}/rules")

    tasks = int(spark.conf.get("spark.sql.shuffle.partitions"))
    # Keywords shorter than a run are listed under themselves, which only few rule sets need.
    sizes = [r.size for r in ranked.select(F.least(F.length("word"), F.lit(RUN)).alias("size")).distinct().collect()]
    found = spelled.limit(0).select("spelled", F.lit(None).cast(ranked.schema["rule"].dataType).alias("rule"))
    for size in sizes:
        some = ranked.where(F.length("word") == size if size < RUN else F.length("word") >= size)
        if size == 0:
            found = found.unionByName(spelled.select("spelled", some.agg(F.min("rule")).scalar().alias("rule")))
            continue
        runs = spelled.where(F.length("spelled") >= size).select("spelled", F.explode(_runs(F.col("spelled"), size)).alias("run"))
        held = runs.groupBy("run").agg(F.count("*").alias("titles"))
        # The counts are few and small beside the runs of all keywords, which therefore are dealt over a fixed number of
        # tasks and stay there: the outer join lets Spark copy only the counts to them.
        spread = some.select("word").repartition(tasks, "word")
        rarest = spread.select("word", F.explode(_runs(F.col("word"), size)).alias("run")).join(held, "run", "left")
        # A keyword with a run that no title has can't match, and neither can the rest of its runs.
        rarest = rarest.groupBy("word").agg(F.min_by("run", F.struct("titles", "run")).alias("run"), F.count("titles").alias("known"))
        listed = some.join(rarest, "word").where(F.col("known") == F.size(_runs(F.col("word"), size))).select("run", "word", "rule")
        listed.write.parquet(f"{folder}/listed-{size}")
        listed = spark.read.parquet(f"{folder}/listed-{size}")
        found = found.unionByName(runs.join(listed, "run").where(F.contains("spelled", "word")).select("spelled", "rule"))
    winners = found.groupBy("spelled").agg(F.min("rule")["canonical"].alias("winner"))
    winners.write.parquet(f"{folder}/winners")
    winners = spark.read.parquet(f"{folder}/winners").toDF("_spelled", "_winner")
    matched = titles.withColumn("_spelled", F.upper(column)).join(winners, "_spelled", "left")
    return matched.withColumn(out, F.coalesce("_winner", column)).drop("_spelled", "_winner")


def rules_from_labels(records: DataFrame, id_col: str = "record_id", title_col: str = "account_title", label_col: str = "verified_canonical") -> DataFrame:
    """A rule (keyword, canonical, size) for every different labelled title, upper-cased and without outer spaces.

    The canonical is the label that most records give the title; ties go to the first in binary order. ``size``
    is the negative length of the keyword, so that longer keywords come first.
    """
    keyword = F.trim(F.upper(title_col))
    votes = records.where(F.col(title_col).isNotNull() & F.col(label_col).isNotNull()).select(keyword.alias("keyword"), F.col(label_col).alias("canonical"), id_col).distinct()
    counts = votes.where("keyword <> ''").groupBy("keyword", "canonical").agg(F.count("*").alias("votes"))
    best = F.row_number().over(Window.partitionBy("keyword").orderBy(F.desc("votes"), "canonical"))
    return counts.withColumn("best", best).where("best = 1").select("keyword", "canonical", (-F.length("keyword")).alias("size"))
