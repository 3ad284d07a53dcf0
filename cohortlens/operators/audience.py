"""Counting each customer once: over rolling periods, and between brands.

Both counts are exact, and neither compares or gathers customers: what is shuffled is one row for each customer
and month, or each customer and brand.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

PERIODS = (1, 3, 12)


def month_number(day: Column | str) -> Column:
    """Calendar months since year 0, so that months can be subtracted."""
    return F.year(day) * 12 + F.month(day) - 1


def active_customers(activity: DataFrame, scope: str, customer: str, periods: tuple[int, ...] = PERIODS) -> DataFrame:
    """Distinct customers of each scope in the last months, for every month from its first to its last activity.

    ``activity`` has ``scope``, ``customer`` and a number of ``month`` (:func:`month_number`); rows may repeat.
    Returns ``scope``, ``month`` (its first day) and ``active_<n>`` for each period of ``n`` months.

    A month with purchases makes a customer active until the period has passed, or until the next month with
    purchases takes over. So each customer joins and leaves a count at known months, never twice at a time, and
    running totals of joins and leaves are the counts.
    """
    months = activity.select(scope, customer, "month").distinct()
    following = F.lead("month").over(Window.partitionBy(scope, customer).orderBy("month"))
    names = [f"active_{n}" for n in periods]

    def change(month: Column, by: int, changed: list[str]) -> Column:
        return F.struct(month.alias("month"), *(F.lit(by if name in changed else 0).alias(name) for name in names))

    leaves = [change(F.least(F.col("month") + n, "following"), -1, [name]) for n, name in zip(periods, names)]
    changes = F.explode(F.array(change(F.col("month"), 1, names), *leaves)).alias("change")
    totals = (
        months.withColumn("following", following)
        .select(scope, changes)
        .groupBy(scope, "change.month")
        .agg(*(F.sum(f"change.{name}").alias(name) for name in names))
    )
    span = months.groupBy(scope).agg(F.min("month").alias("first"), F.max("month").alias("last"))
    every = span.select(scope, F.explode(F.sequence("first", "last")).alias("month"))
    so_far = Window.partitionBy(scope).orderBy("month").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    first_day = F.make_date(F.floor(F.col("month") / 12).cast("int"), (F.col("month") % 12 + 1).cast("int"), F.lit(1))
    return every.join(totals, [scope, "month"], "left").select(
        scope, first_day.alias("month"), *(F.coalesce(F.sum(name).over(so_far), F.lit(0)).alias(name) for name in names)
    )


def shared_customers(firsts: DataFrame, brand: str, customer: str) -> DataFrame:
    """For each ordered pair of brands with common customers: how many, and how many bought here first.

    ``firsts`` has one row per ``brand`` and ``customer`` with the time of the ``first`` purchase. Returns
    ``brand``, ``other_<brand>``, ``customers`` (all of ``brand``), ``shared_customers`` and ``came_first``;
    equal times count for neither.

    Customers who came to the same brands in the same order are counted together before brands are paired, so
    pairs are listed once for each such history and not for each customer.
    """
    order = F.dense_rank().over(Window.partitionBy(customer).orderBy("first"))
    visit = F.struct(F.col(brand).alias("brand"), F.col("place"))
    histories = (
        firsts.withColumn("place", order)
        .groupBy(customer)
        .agg(F.array_sort(F.collect_list(visit)).alias("visits"))
        .where(F.size("visits") > 1)
        .groupBy("visits")
        .agg(F.count("*").alias("n"))
    )
    pairs = (
        histories.select("n", "visits", F.explode("visits").alias("one"))
        .select("n", "one", F.explode("visits").alias("other"))
        .where("one.brand <> other.brand")
        .groupBy(F.col("one.brand").alias(brand), F.col("other.brand").alias(f"other_{brand}"))
        .agg(
            F.sum("n").alias("shared_customers"),
            F.sum(F.when(F.col("one.place") < F.col("other.place"), F.col("n")).otherwise(0)).alias("came_first"),
        )
    )
    sizes = firsts.groupBy(brand).agg(F.count("*").alias("customers"))
    return pairs.join(sizes, brand).select(brand, f"other_{brand}", "customers", "shared_customers", "came_first")
