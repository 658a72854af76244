"""CSV records that run over several lines, put together by many tasks however large one file is.

A line break belongs to a record if it stands within quotes, which depends on all quotes before it in the
file. Only whether their number is odd matters, and doubled quotes don't change that. So the lines of a
file are cut into blocks, the odd lines of each block are counted, and running totals over the blocks tell
every task how its block begins. Lines within quotes then join the line that opened them. All other lines,
nearly all in most files, are records as they stand.

Lines come as (file_name, arrived_at, line_no, line), as ``quarry.sources.csvfiles`` reads them from files
with a line feed as separator. Line 1 begins the header, whose names are ignored.
"""

from __future__ import annotations

import time
from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from quarry.functions.csvfields import FieldSpec, field_texts, is_bad_text, parse_value
from quarry.operators.joins import filter_join
from quarry.session import new_work_dir
from quarry.sources.sinks import DeclaredTable, WriteReport

DELIVERY = ["file_name", "arrived_at"]
BLOCK_LINES = 100_000


def _is_odd(line: Column) -> Column:
    return (F.length(line) - F.length(F.replace(line, F.lit('"'), F.lit("")))) % 2 == 1


def assemble_records(lines: DataFrame, block_lines: int = BLOCK_LINES) -> tuple[DataFrame, DataFrame]:
    """The records of each delivery, and the deliveries that end within quotes.

    Records are (file_name, arrived_at, line_no, record), with the number of their first line. Those of the
    broken deliveries are left out: an open quote would make one record of all the lines after it.
    """
    spark, folder = lines.sparkSession, new_work_dir(lines.sparkSession, "csv-records")
    block = F.floor((F.col("line_no") - 1) / block_lines)
    marked = lines.select(*DELIVERY, "line_no", "line", _is_odd(F.col("line")).alias("odd"), block.alias("block"))
    counts = marked.groupBy(*DELIVERY, "block").agg(F.count_if("odd").alias("odds"), F.max(F.when(F.col("odd"), F.col("line_no"))).alias("last_odd"))
    earlier = Window.partitionBy(*DELIVERY).orderBy("block").rowsBetween(Window.unboundedPreceding, -1)
    whole = Window.partitionBy(*DELIVERY)
    counts.select(
        *DELIVERY,
        "block",
        F.coalesce(F.sum("odds").over(earlier), F.lit(0)).alias("odds_before"),
        F.max("last_odd").over(earlier).alias("odd_before"),
        (F.sum("odds").over(whole) % 2 == 1).alias("broken"),
    ).write.parquet(folder)
    blocks = spark.read.parquet(folder)

    above = Window.partitionBy(*DELIVERY, "block").orderBy("line_no").rowsBetween(Window.unboundedPreceding, -1)
    odds = F.coalesce(F.count_if("odd").over(above), F.lit(0)) + F.col("odds_before")
    opened = F.coalesce(F.max(F.when(F.col("odd"), F.col("line_no"))).over(above), "odd_before")
    placed = marked.join(blocks.where(~F.col("broken")), [*DELIVERY, "block"]).withColumns({"inside": odds % 2 == 1, "opened": opened})
    alone = ~F.col("inside") & ~F.col("odd")
    single = placed.where(alone).select(*DELIVERY, "line_no", F.col("line").alias("record"))
    parts = F.array_sort(F.collect_list(F.struct("line_no", "line")))
    first = F.when(F.col("inside"), F.col("opened")).otherwise(F.col("line_no"))
    joined = placed.where(~alone).groupBy(*DELIVERY, first.alias("line_no")).agg(F.array_join(F.transform(parts, lambda p: p["line"]), "\n").alias("record"))
    return single.unionByName(joined), blocks.where("broken").select(*DELIVERY).distinct()


def accepted_records(lines: DataFrame, fields: Sequence[FieldSpec]) -> DataFrame:
    """Typed records, with file_name and arrived_at, of every delivery without a bad record.

    A record is bad if it is empty, has another number of fields, a value that doesn't fit its type, or a
    quote that doesn't enclose a whole field. Exact repeats stay.
    """
    spark, folder = lines.sparkSession, new_work_dir(lines.sparkSession, "csv-accepted")
    records, broken = assemble_records(lines)
    texts = records.where("line_no > 1").select(*DELIVERY, "record", field_texts(F.col("record")).alias("texts"))
    wrong = F.exists(F.zip_with("texts", F.array(*(F.lit(f.kind) for f in fields)), is_bad_text), lambda bad: bad)
    bad = (F.col("record") == "") | F.col("texts").isNull() | (F.size("texts") != len(fields)) | wrong
    texts.select(*DELIVERY, "texts", F.coalesce(bad, F.lit(True)).alias("bad")).write.parquet(folder)
    checked = spark.read.parquet(folder)
    refused = checked.where("bad").select(*DELIVERY).unionByName(broken)
    values = [parse_value(F.get("texts", i), f.kind).alias(f.name) for i, f in enumerate(fields)]
    return filter_join(checked, refused, DELIVERY, "left_anti").select(*values, *DELIVERY)


def load_records(lines: DataFrame, fields: Sequence[FieldSpec], target: DeclaredTable, transform: Callable[[DataFrame], DataFrame] | None = None) -> WriteReport:
    """Append the accepted records to ``target``, after ``transform`` if it is given; columns go by name."""
    start = time.perf_counter()
    rows = accepted_records(lines, fields)
    report = target.declare().append(transform(rows) if transform else rows)
    return WriteReport(report.rows, time.perf_counter() - start)
