"""Merging exports that overlap, so that each sale counts once."""

from __future__ import annotations

import math

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cohortlens.operators.lines import SALES_FIELDS

EXPORT = ["source", "upload_id"]

# Alike lines with more than this share of all lines are frequent. There are at most 1 / FREQUENT_SHARE sets of them.
FREQUENT_SHARE = 0.001

# Lines that one task compares, few enough to be sorted in memory.
LINES_PER_TASK = 250_000


def count_sales_once(lines: DataFrame) -> DataFrame:
    """The lines of stacked exports without those that another export holds too, and in how many ``exports`` each is.

    Lines are alike if all their sales fields are equal, nulls included. Alike lines of one export are separate
    sales; in different exports they are the same sales seen again. So of alike lines, those of the export with
    most of them stay: on a tie that of the smallest ``upload_id``, then of a raw file. Loaded lines may come with
    copies of retried rows, which count once.

    Alike lines come to one task, so lines are shuffled once. Those that occur very often, such as blank ones, are
    gathered per export first. Reads ``lines`` four times.
    """
    sale = F.xxhash64(*SALES_FIELDS)
    found = lines.select(sale.alias("sale")).stat.freqItems(["sale"], FREQUENT_SHARE).first()[0] or []
    tasks = max(lines.sparkSession.sparkContext.defaultParallelism, math.ceil(lines.count() / LINES_PER_TASK))
    few = _kept_sales(lines.where(~sale.isin(found)).repartition(tasks, *SALES_FIELDS))
    return few.unionByName(_kept_sales(lines.where(sale.isin(found))))


def _kept_sales(lines: DataFrame) -> DataFrame:
    rows = F.collect_list("row_num")
    held = lines.groupBy(*SALES_FIELDS, *EXPORT).agg(
        F.when(F.col("source") == "lines", F.array_distinct(rows)).otherwise(rows).alias("rows")
    )
    best = F.min(F.struct((-F.size("rows")).alias("rank"), "upload_id", "source", "rows"))
    kept = held.groupBy(*SALES_FIELDS).agg(best.alias("best"), F.count("*").alias("exports"))
    return kept.select(
        "best.source", "best.upload_id", F.explode("best.rows").alias("row_num"), *SALES_FIELDS, "exports"
    )
