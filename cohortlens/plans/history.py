"""Jobs over a whole sales history (the ``export_lines`` table of a data folder).

Each function takes a Spark session and the folder holding the tables, and returns a lazy
DataFrame. Per-line outputs attach customer facts with the skew-safe join of
:mod:`cohortlens.operators.skew`; report outputs are built from the (customer, month) rollup and
never join lines at all.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cohortlens.functions import months_since, purchase_month as month_start
from cohortlens.operators import lines as L
from cohortlens.operators.cells import (
    OFFSET,
    cells_with_sizes,
    customer_months,
    days_until_return,
    return_curve,
    returns_by_month_cohort,
    with_cumulative_revenue,
)
from cohortlens.operators.customers import (
    COHORT_TYPES,
    MONTH_COHORT,
    PRODUCT_COHORT,
    customer_first_purchase as first_purchase_of,
    explode_cohorts,
    fill_first_product,
    label_cohorts,
    labelled_customers,
    order_histories,
    per_customer,
    purchase_order,
)
from cohortlens.operators.model import CohortModel
from cohortlens.operators.reports import (
    LTV,
    REPEAT_RATE,
    REVENUE,
    cohort_cells_long as cells_long_of,
    fixed_matrix,
    full_matrix,
    report_long,
)
from cohortlens.operators.skew import attach_per_customer, rank_within_customer
from cohortlens.session import checkpoint_dir
from cohortlens.sources.tables import export_lines


def history_model(spark: SparkSession, root: str, cohort_types=COHORT_TYPES, staged: bool = False) -> CohortModel:
    """The cohort stages over a data folder; ``staged`` writes the shared stages to a fresh
    folder under the checkpoint folder (see :class:`CohortModel`)."""
    stage = f"{checkpoint_dir(spark)}/stages/{uuid.uuid4().hex}" if staged else None
    return CohortModel(export_lines(spark, root), cohort_types, stage_folder=stage)


def line_model(spark: SparkSession, root: str) -> CohortModel:
    """The cohort stages for jobs that return lines: these are cleaned once, into a fresh folder."""
    return CohortModel(
        export_lines(spark, root), stage_lines=f"{checkpoint_dir(spark)}/stages/{uuid.uuid4().hex}/lines"
    )


def _stage(df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` to a fresh folder under the checkpoint folder and read it back.

    Used for per-customer tables that a per-line job reads several times (the join itself and
    the hot-customer split), so they are computed once.
    """
    spark = df.sparkSession
    path = f"{checkpoint_dir(spark)}/stages/{uuid.uuid4().hex}/{name}"
    df.write.mode("overwrite").parquet(path)
    return spark.read.parquet(path)


def _line_customers(model: CohortModel, fill: bool) -> DataFrame:
    """Customers straight from report lines (one aggregation), filled when asked, staged."""
    customers = _stage(first_purchase_of(model.report), "customers")
    return _stage(label_cohorts(fill_first_product(customers)), "filled") if fill else label_cohorts(customers)


# Line cleaning ------------------------------------------------------------------------------


def coerce_sales_amount(spark: SparkSession, root: str) -> DataFrame:
    """Each line's raw amount text and its exact decimal value (null for junk)."""
    return L.coerce_sales_amount(export_lines(spark, root))


def parse_sale_day(spark: SparkSession, root: str) -> DataFrame:
    """Lines whose day parses, with the wall-clock sale time."""
    return L.parse_sale_days(export_lines(spark, root))


def drop_empty_lines(spark: SparkSession, root: str) -> DataFrame:
    """Lines that carry information: not a zero amount with a missing title."""
    return L.drop_empty_lines(export_lines(spark, root))


def drop_guest_lines(spark: SparkSession, root: str) -> DataFrame:
    """Lines with a customer email; guest checkouts are removed."""
    return L.drop_guest_lines(export_lines(spark, root))


def purchase_month(spark: SparkSession, root: str) -> DataFrame:
    """Kept lines with the first day of their sale month."""
    kept = history_model(spark, root).kept
    return kept.select(*L.LINE_KEY, "sale_day", month_start("sale_day").alias("purchase_month"))


def sales_date_range(spark: SparkSession, root: str) -> DataFrame:
    """First and last sale day of the cleaned history, guests included."""
    return L.sales_date_range(history_model(spark, root).kept)


def sales_line_quality_profile(spark: SparkSession, root: str) -> DataFrame:
    """Per upload: rows, retried rows, junk amounts, bad days, empty, kept and guest lines."""
    return L.line_quality_profile(export_lines(spark, root))


# Customers ----------------------------------------------------------------------------------


def customer_first_purchase(spark: SparkSession, root: str) -> DataFrame:
    """One row per customer: first order id, first purchase time and first product."""
    return first_purchase_of(history_model(spark, root).report).select(
        "customer_email", "first_order_id", "first_purchase_day", "first_product"
    )


def fill_first_purchase(spark: SparkSession, root: str) -> DataFrame:
    """Customers' first products after borrowing from the nearest customer in email order."""
    customers = _stage(first_purchase_of(history_model(spark, root).report), "customers")
    return fill_first_product(customers).select("customer_email", "first_product", "borrowed")


def purchase_sequence(spark: SparkSession, root: str) -> DataFrame:
    """Each report line's 1-based position in its customer's purchase order."""
    model = line_model(spark, root)
    customers = _line_customers(model, fill=False)
    lines = model.report.select(*L.LINE_KEY, "customer_email", "sale_day", "product_title")
    ranked = rank_within_customer(lines, purchase_order(), customers)
    return ranked.select(*L.LINE_KEY, "customer_email", "seq")


def customer_first_day(spark: SparkSession, root: str) -> DataFrame:
    """Kept lines with their customer's earliest sale time; null for guests."""
    model = line_model(spark, root)
    customers = _line_customers(model, fill=False).select("customer_email", "first_purchase_day", "lines")
    lines = model.kept.select(*L.LINE_KEY, "customer_email", "sale_day")
    return attach_per_customer(lines, customers).select(
        *L.LINE_KEY, "customer_email", "sale_day", F.col("first_purchase_day").alias("first_day")
    )


def attach_first_purchase(spark: SparkSession, root: str) -> DataFrame:
    """Kept lines with their customer's first order id, day and (filled) product."""
    model = line_model(spark, root)
    customers = _line_customers(model, fill=True).select(
        "customer_email", "first_order_id", "first_purchase_day", "first_product", "lines"
    )
    lines = model.kept.select(*L.LINE_KEY, "customer_email")
    return attach_per_customer(lines, customers).drop("lines")


def _flagged(model: CohortModel, lines: DataFrame, customers: DataFrame) -> DataFrame:
    attached = attach_per_customer(lines, customers)
    first = F.coalesce(F.col("order_id") == F.col("first_order_id"), F.lit(False))
    return attached.withColumn("is_first_purchase", first)


def flag_repeat_purchase(spark: SparkSession, root: str) -> DataFrame:
    """Report lines flagged as part of the customer's first order or as a repeat purchase."""
    model = line_model(spark, root)
    customers = _line_customers(model, fill=False).select("customer_email", "first_order_id", "lines")
    lines = model.report.select(*L.LINE_KEY, "customer_email", "order_id")
    return _flagged(model, lines, customers).select(
        *L.LINE_KEY, "is_first_purchase", (~F.col("is_first_purchase")).alias("is_repeat_purchase")
    )


def enriched_sales_lines(spark: SparkSession, root: str) -> DataFrame:
    """Kept lines, typed, with first-purchase facts, first-order flag and purchase month."""
    model = line_model(spark, root)
    customers = _line_customers(model, fill=True).select(
        "customer_email", "first_order_id", "first_purchase_day", "first_product", "lines"
    )
    lines = model.kept.select(
        *L.LINE_KEY, "order_id", "sale_day", "customer_email", "product_title", "amount"
    )
    return _flagged(model, lines, customers).select(
        *L.LINE_KEY,
        "order_id",
        "sale_day",
        "customer_email",
        "product_title",
        "amount",
        "first_order_id",
        "first_purchase_day",
        "first_product",
        "is_first_purchase",
        month_start("sale_day").alias("purchase_month"),
    )


def _labelled_report_lines(spark: SparkSession, root: str, fill: bool) -> DataFrame:
    model = line_model(spark, root)
    customers = _line_customers(model, fill=fill).select(
        "customer_email", "first_purchase_day", "month_cohort", "product_cohort", "lines"
    )
    lines = model.report.select(*L.LINE_KEY, "customer_email", "sale_day")
    return attach_per_customer(lines, customers).withColumn(
        OFFSET, months_since("sale_day", "first_purchase_day")
    )


def monthly_cohorts(spark: SparkSession, root: str) -> DataFrame:
    """Report lines labelled with the first-purchase month cohort and month offset."""
    return _labelled_report_lines(spark, root, fill=False).select(
        *L.LINE_KEY, "customer_email", F.col("month_cohort").alias("cohort"), OFFSET
    )


def first_product_cohorts(spark: SparkSession, root: str) -> DataFrame:
    """Report lines labelled with the first-product cohort and month offset."""
    return _labelled_report_lines(spark, root, fill=True).select(
        *L.LINE_KEY, "customer_email", F.col("product_cohort").alias("cohort"), OFFSET
    )


def months_since_first_purchase(spark: SparkSession, root: str) -> DataFrame:
    """Report lines with their customer's first purchase time and calendar-month offset."""
    return _labelled_report_lines(spark, root, fill=False).select(
        *L.LINE_KEY, "sale_day", "first_purchase_day", F.col(OFFSET).alias("offset")
    )


def customer_month_activity(spark: SparkSession, root: str) -> DataFrame:
    """One row per customer and calendar month with report lines: revenue, lines, lines without
    an order id, and the first sale time in the month. The (customer, month) rollup every
    cohort report is built from, as a reusable table."""
    rollup = history_model(spark, root).rollup
    return rollup.select(
        "customer_email",
        "month",
        F.coalesce(F.col("revenue"), F.lit(0)).cast("double").alias("revenue"),
        F.col("lines").cast("long").alias("lines"),
        F.col("lines_without_order").cast("long").alias("lines_without_order"),
        F.col("first_day").alias("first_sale_day"),
    )


def customer_cohort_assignment(spark: SparkSession, root: str) -> DataFrame:
    """One row per customer: both cohort labels, first purchase, line and repeat counts, revenue."""
    histories = _stage(per_customer(export_lines(spark, root), lambda lines: order_histories(L.report_lines(lines))), "customers")
    return labelled_customers(histories).select(
        "customer_email",
        "month_cohort",
        "product_cohort",
        "first_purchase_day",
        F.col("lines").cast("long").alias("lines"),
        (F.col("lines") - F.col("first_order_lines")).cast("long").alias("repeat_lines"),
        F.coalesce(F.col("revenue"), F.lit(0)).cast("double").alias("revenue"),
    )


# Cohort cells -------------------------------------------------------------------------------


def cohort_cell_revenue(spark: SparkSession, root: str) -> DataFrame:
    """Revenue per cohort cell, both cohort types."""
    return history_model(spark, root, staged=True).cells.select(
        "cohort_type", "cohort", OFFSET, F.col("revenue").cast("double").alias("total_sales")
    )


def cohort_sizes(spark: SparkSession, root: str) -> DataFrame:
    """Distinct customers per cohort, both cohort types."""
    return history_model(spark, root, staged=True).sizes


def cohort_repeat_purchasers(spark: SparkSession, root: str) -> DataFrame:
    """Distinct customers with a repeat line per cohort cell; cells without any are absent."""
    cells = history_model(spark, root, staged=True).cells
    return cells.filter(F.col("repeat_purchasers") > 0).select(
        "cohort_type", "cohort", OFFSET, F.col("repeat_purchasers").cast("long").alias("repeat_purchasers")
    )


def cohort_cumulative_revenue(spark: SparkSession, root: str) -> DataFrame:
    """Revenue and running revenue per cohort cell, both cohort types."""
    cells = with_cumulative_revenue(history_model(spark, root, staged=True).cells)
    return cells.select(
        "cohort_type",
        "cohort",
        OFFSET,
        F.col("revenue").cast("double").alias("total_sales"),
        F.col("cumulative_revenue").cast("double").alias("cumulative_total_spent"),
    )


def attach_cohort_size(spark: SparkSession, root: str) -> DataFrame:
    """Cells with running revenue, cohort size and lifetime value per customer."""
    model = history_model(spark, root, staged=True)
    return cells_with_sizes(model.cells, model.sizes)


# Reports ------------------------------------------------------------------------------------


def _report(spark: SparkSession, root: str, cohort_type: str, report_type: str) -> DataFrame:
    model = history_model(spark, root, (cohort_type,), staged=True)
    return report_long(model.cells, model.sizes, cohort_type, report_type)


def revenue_report_by_month(spark: SparkSession, root: str) -> DataFrame:
    """Revenue report, cohorts by first-purchase month, in long form."""
    return _report(spark, root, MONTH_COHORT, REVENUE)


def ltv_report_by_month(spark: SparkSession, root: str) -> DataFrame:
    """Lifetime-value report, cohorts by first-purchase month, in long form."""
    return _report(spark, root, MONTH_COHORT, LTV)


def repeat_rate_report_by_month(spark: SparkSession, root: str) -> DataFrame:
    """Repeat-purchase-rate report, cohorts by first-purchase month, in long form."""
    return _report(spark, root, MONTH_COHORT, REPEAT_RATE)


def revenue_report_by_first_product(spark: SparkSession, root: str) -> DataFrame:
    """Revenue report, cohorts by first product, in long form."""
    return _report(spark, root, PRODUCT_COHORT, REVENUE)


def ltv_report_by_first_product(spark: SparkSession, root: str) -> DataFrame:
    """Lifetime-value report, cohorts by first product, in long form."""
    return _report(spark, root, PRODUCT_COHORT, LTV)


def repeat_rate_report_by_first_product(spark: SparkSession, root: str) -> DataFrame:
    """Repeat-purchase-rate report, cohorts by first product, in long form."""
    return _report(spark, root, PRODUCT_COHORT, REPEAT_RATE)


def cohort_cells_long(spark: SparkSession, root: str) -> DataFrame:
    """All six reports in one long table."""
    model = history_model(spark, root, staged=True)
    return cells_long_of(model.cells, model.sizes)


def pivot_cohort_matrix(spark: SparkSession, root: str) -> DataFrame:
    """Lifetime-value matrix by first-purchase month, offsets 0 to 12 as columns."""
    model = history_model(spark, root, (MONTH_COHORT,), staged=True)
    return fixed_matrix(model.cells, model.sizes, MONTH_COHORT, LTV)


def align_report_rows(spark: SparkSession, root: str) -> DataFrame:
    """Repeat-rate matrix by first product, offsets 0 to 12, cohorts without repeats kept."""
    model = history_model(spark, root, (PRODUCT_COHORT,), staged=True)
    return fixed_matrix(model.cells, model.sizes, PRODUCT_COHORT, REPEAT_RATE)


def full_cohort_matrix(
    spark: SparkSession, root: str, cohort_type: str = MONTH_COHORT, report_type: str = LTV
) -> DataFrame:
    """A report as a matrix with one column for every month offset that occurs in it."""
    model = history_model(spark, root, (cohort_type,), staged=True)
    return full_matrix(model.cells, model.sizes, cohort_type, report_type)


def time_to_second_purchase(spark: SparkSession, root: str) -> DataFrame:
    """Per first-purchase month: customers, how many came back on a later day, and their median days until then."""
    model = line_model(spark, root)
    return returns_by_month_cohort(model.report, _line_customers(model, fill=False))


def return_curve_by_first_product(spark: SparkSession, root: str) -> DataFrame:
    """How soon customers of each first product come back, with those who may still do so taken into account."""
    model = line_model(spark, root)
    waits = days_until_return(model.report, _line_customers(model, fill=True), "product_cohort")
    last_day = model.kept.agg(F.max("sale_day").cast("date").alias("day")).first()["day"]
    return return_curve(waits, F.lit(last_day).cast("date"))


# Approximate counts -------------------------------------------------------------------------

# Relative standard deviation of the distinct-count sketches; 5% error is five deviations.
APPROX_RSD = 0.01


def approx_cohort_sizes(spark: SparkSession, root: str) -> DataFrame:
    """Estimated distinct customers per cohort from mergeable sketches over the month rollup."""
    model = history_model(spark, root, staged=True)
    rows = explode_cohorts(customer_months(model.customers))
    return rows.groupBy("cohort_type", "cohort").agg(
        F.approx_count_distinct("customer_email", APPROX_RSD).cast("double").alias("cohort_size_estimate")
    )


def approx_repeat_rate_report_by_month(spark: SparkSession, root: str) -> DataFrame:
    """Repeat-rate report by month with repeat purchasers estimated by sketches.

    Which cells exist, zeros and nulls are decided exactly; only the count of distinct repeat
    purchasers in a cell is an estimate.
    """
    model = history_model(spark, root, (MONTH_COHORT,), staged=True)
    rows = explode_cohorts(customer_months(model.customers), (MONTH_COHORT,))
    repeaters = F.when(F.col("has_repeat"), F.col("customer_email"))
    cells = rows.groupBy("cohort_type", "cohort", OFFSET).agg(
        F.lit(0).cast("decimal(38,6)").alias("revenue"),
        F.when(F.count_if("has_repeat") > 0, F.approx_count_distinct(repeaters, APPROX_RSD))
        .otherwise(F.lit(0))
        .cast("long")
        .alias("repeat_purchasers"),
    )
    return report_long(cells, model.sizes, MONTH_COHORT, REPEAT_RATE)
