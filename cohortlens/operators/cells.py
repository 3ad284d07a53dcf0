"""Cohort cells: the long table every cohort report is laid out from.

A cell is (cohort_type, cohort, months_since_first_purchase) and exists when some report line
falls in it. Cells are computed from customers with their months: each customer has at most one entry
per month, so even one holding a large share of all lines adds few rows.

A customer is a repeat purchaser in a cell when one of its lines there is not part of its first
order: its order id is missing, or differs from ``first_order_id``. The rollup keeps the
smallest and largest order id per month and the count of lines without one, which decides this
exactly: every order id of the month equals ``first_order_id`` only if both ends do.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from cohortlens.operators.customers import COHORT_TYPES, explode_cohorts, holds_repeat

OFFSET = "months_since_first_purchase"
REVENUE_TYPE = "decimal(38,6)"


def customer_months(labelled: DataFrame, scope=()) -> DataFrame:
    """One row per customer and month with lines: cohort labels, month offset, revenue and repeat flag."""
    return labelled.select(*scope, "customer_email", "month_cohort", "product_cohort", F.inline("months")).withColumnRenamed(
        "offset", OFFSET
    )


def cohort_totals(labelled: DataFrame, cohort_types=COHORT_TYPES, scope=()) -> DataFrame:
    """Cells and sizes of all cohorts in one table, for :func:`cells_of` and :func:`sizes_of`.

    ``labelled`` has customers with their ``months``. Each customer has one cohort per type, and at most one entry
    per month, so counts of entries are exact counts of distinct customers.
    """
    whole = F.struct(
        F.lit(None).cast("int").alias("offset"), F.lit(None).cast(REVENUE_TYPE).alias("revenue"), F.lit(False).alias("has_repeat")
    )
    entries = labelled.select(*scope, "month_cohort", "product_cohort", F.inline(F.concat(F.array(whole), "months")))
    rows = explode_cohorts(entries.withColumnRenamed("offset", OFFSET), cohort_types)
    return rows.groupBy(*scope, "cohort_type", "cohort", OFFSET).agg(
        F.coalesce(F.sum("revenue"), F.lit(0)).cast(REVENUE_TYPE).alias("revenue"),
        F.count_if("has_repeat").alias("repeat_purchasers"),
        F.count("*").alias("customers"),
    )


def cells_of(totals: DataFrame) -> DataFrame:
    """One row per existing cell: exact ``revenue`` (0 when every amount is null) and
    ``repeat_purchasers``, the distinct customers with a repeat line in the cell."""
    return totals.filter(F.col(OFFSET).isNotNull()).drop("customers")


def sizes_of(totals: DataFrame, scope=()) -> DataFrame:
    """Distinct customers per cohort."""
    whole = totals.filter(F.col(OFFSET).isNull())
    return whole.select(*scope, "cohort_type", "cohort", F.col("customers").alias("cohort_size"))


def with_cumulative_revenue(cells: DataFrame, scope=()) -> DataFrame:
    """Add ``cumulative_revenue``: the exact running revenue of the cohort over its existing
    cells up to this offset. A cohort has at most one cell per month of the calendar span, so
    the window partitions are small."""
    running = (
        Window.partitionBy(*scope, "cohort_type", "cohort")
        .orderBy(OFFSET)
        .rowsBetween(Window.unboundedPreceding, Window.currentRow)
    )
    return cells.withColumn("cumulative_revenue", F.sum("revenue").over(running))


def cells_with_sizes(cells: DataFrame, sizes: DataFrame) -> DataFrame:
    """Cells with cumulative revenue, cohort size and lifetime value per customer."""
    return (
        with_cumulative_revenue(cells)
        .join(sizes, ["cohort_type", "cohort"])
        .select(
            "cohort_type",
            "cohort",
            OFFSET,
            F.col("cumulative_revenue").cast("double").alias("cumulative_total_spent"),
            "cohort_size",
            (F.col("cumulative_revenue").cast("double") / F.col("cohort_size")).alias(
                "avg_cumulative_total_spent"
            ),
        )
    )


def days_until_return(report: DataFrame, labelled: DataFrame, cohort: str) -> DataFrame:
    """Per customer the ``cohort``, the date of the ``first`` purchase and the ``days`` until a repeat purchase on a
    later date, null if there is none.

    Lines are first rolled up per customer and date, so a customer with many lines adds few rows to the join.
    """
    dates = report.groupBy("customer_email", F.col("sale_day").cast("date").alias("date")).agg(
        F.min("order_id").alias("min_order_id"),
        F.max("order_id").alias("max_order_id"),
        F.count_if(F.col("order_id").isNull()).alias("lines_without_order"),
    )
    first = F.col("first_purchase_day").cast("date").alias("first")
    facts = labelled.select("customer_email", "first_order_id", first, F.col(cohort).alias("cohort"))
    wait = F.date_diff("date", "first")
    return (
        dates.join(facts, "customer_email")
        .groupBy("customer_email", "cohort", "first")
        .agg(F.min(F.when(holds_repeat() & (wait > 0), wait)).alias("days"))
    )


def returns_by_month_cohort(report: DataFrame, labelled: DataFrame) -> DataFrame:
    """Per first-purchase month: customers, those with a repeat purchase on a later date, and their median wait."""
    return days_until_return(report, labelled, "month_cohort").groupBy("cohort").agg(
        F.count("*").alias("cohort_size"),
        F.count("days").alias("returned_customers"),
        F.median("days").alias("median_days"),
    )


def return_curve(waits: DataFrame, last_day: Column) -> DataFrame:
    """Share of each cohort's customers who are back within so many days, by the product-limit estimate.

    ``waits`` comes from :func:`days_until_return`. Customers who are not back count only for the days until
    ``last_day``, the end of the history, so recent ones are not taken for lost. One row per ``cohort`` and number
    of ``days`` after which someone came back. Customers are counted per day before the days are put in order.
    """
    watched = F.coalesce("days", F.date_diff(last_day, "first"))
    daily = waits.groupBy("cohort", watched.alias("days")).agg(F.count("*").alias("n"), F.count("days").alias("returned"))
    later = Window.partitionBy("cohort").orderBy(F.desc("days"))
    so_far = Window.partitionBy("cohort").orderBy("days")
    away = F.product(1 - F.col("returned") / F.col("at_risk")).over(so_far)
    return (
        daily.withColumn("at_risk", F.sum("n").over(later))
        .where("returned > 0")
        .select("cohort", "days", "at_risk", "returned", (1 - away).alias("share_returned"))
    )
