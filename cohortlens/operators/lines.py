"""Sales lines: de-duplication, typing and the filters that decide which lines count.

A *line* is one data row of a sales export, identified by ``(upload_id, row_num)``. A loader
retry can store a row twice under the same key; the table guarantees such copies are identical,
so de-duplicating whole rows keeps exactly one per key. That is a hash aggregation with no
per-key buffer, cheaper than picking one row per key, and because every copy is typed and
filtered the same way, lines are typed and filtered before the shuffle, so dropped lines and
raw text never cross the network. Whole exports uploaded twice have different upload ids and
are kept twice on purpose: that is what the shop uploaded, and revenue counts it twice.

Filters, in the order every report applies them:

* *kept* lines: the day parses, and the line is not empty (zero amount and no product title);
* *report* lines: kept lines that have a customer email. Lines without one are guest checkouts.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cohortlens.functions import coerce_amount, is_missing, parse_sale_day, present, purchase_month

LINE_KEY = ["upload_id", "row_num"]
SALES_FIELDS = ["order_id", "day", "customer_email", "product_title", "total_sales"]


def distinct_lines(export_lines: DataFrame, scope=()) -> DataFrame:
    """One row per ``(upload_id, row_num)`` (within each ``scope`` key, when given).

    Rows sharing a line key are identical copies, so this is a whole-row ``distinct``. The
    shuffle is hashed on whole rows, which are near-unique, so it stays balanced however skewed
    customers, uploads or brands are. ``scope`` columns, when given, are part of the row.
    """
    return export_lines.distinct()


def typed_lines(lines: DataFrame) -> DataFrame:
    """Add the typed view of a raw line: text with missing tokens as null, amount and sale day.

    ``day`` and ``total_sales`` keep their raw text; the typed values are ``sale_day`` and
    ``amount``.
    """
    return lines.select(
        *[c for c in lines.columns if c not in ("order_id", "customer_email", "product_title")],
        present("order_id").alias("order_id"),
        present("customer_email").alias("customer_email"),
        present("product_title").alias("product_title"),
        coerce_amount("total_sales").alias("amount"),
        parse_sale_day("day").alias("sale_day"),
    )


def is_empty_line(amount: Column | str = "amount", title: Column | str = "product_title") -> Column:
    """A line with a zero amount and no product title; never null.

    A null amount is not zero, so a line with neither amount nor title is not empty.
    """
    amount = F.col(amount) if isinstance(amount, str) else amount
    title = F.col(title) if isinstance(title, str) else title
    return F.coalesce(amount == 0, F.lit(False)) & title.isNull()


def kept_lines(typed: DataFrame) -> DataFrame:
    """Typed lines whose day parses and that are not empty; guests included."""
    return typed.filter(F.col("sale_day").isNotNull() & ~is_empty_line())


def report_lines(kept: DataFrame) -> DataFrame:
    """Kept lines of known customers: the only lines any cohort report counts."""
    return kept.filter(F.col("customer_email").isNotNull())


KEPT_COLUMNS = ["order_id", "customer_email", "product_title", "amount", "sale_day"]


def clean_history(
    export_lines: DataFrame, scope=(), by_month: bool = False, by_customer: bool = False, tasks: int | None = None
) -> DataFrame:
    """Kept lines of a raw line table: typed, filtered, then de-duplicated.

    Columns: the scope columns, ``upload_id``, ``row_num`` and the typed ``order_id``,
    ``customer_email``, ``product_title``, ``amount`` and ``sale_day``. Where the table has a ``source``,
    it is part of a line's key and stays too: lines of different sources are never copies of each other.

    ``by_month`` is for lines that are summed up per customer and month next. They get their ``month``, and those
    of one customer and month come to one task. Copies of a line do so as well, so one shuffle serves both steps.
    ``by_customer`` brings all lines of a customer to one task, of as many as ``tasks`` says, and is for customers
    with few of them.
    """
    key = [*scope, *(c for c in ["source"] if c in export_lines.columns), *LINE_KEY]
    kept = kept_lines(typed_lines(export_lines.select(*key, *SALES_FIELDS))).select(*key, *KEPT_COLUMNS)
    if by_month:
        kept = kept.withColumn("month", purchase_month("sale_day")).repartition(*scope, "customer_email", "month")
    elif by_customer:
        kept = kept.repartition(*([tasks] if tasks else []), "customer_email")
    return distinct_lines(kept, scope)


def coerce_sales_amount(export_lines: DataFrame) -> DataFrame:
    """Every line with its raw ``total_sales`` and the exact decimal ``amount``."""
    return distinct_lines(export_lines.select(*LINE_KEY, "total_sales")).select(
        *LINE_KEY, "total_sales", coerce_amount("total_sales").alias("amount")
    )


def parse_sale_days(export_lines: DataFrame) -> DataFrame:
    """Lines whose day parses, with the raw ``day`` and the wall-clock ``sale_day``."""
    return (
        distinct_lines(export_lines.select(*LINE_KEY, "day"))
        .select(*LINE_KEY, "day", parse_sale_day("day").alias("sale_day"))
        .filter(F.col("sale_day").isNotNull())
    )


def drop_empty_lines(export_lines: DataFrame) -> DataFrame:
    """Lines that are not empty, with their title (missing as null) and amount."""
    return distinct_lines(
        export_lines.select(
            *LINE_KEY,
            present("product_title").alias("product_title"),
            coerce_amount("total_sales").alias("amount"),
        ).filter(~is_empty_line())
    )


def drop_guest_lines(export_lines: DataFrame) -> DataFrame:
    """Lines with a customer email, written exactly as exported (no trimming or case folding)."""
    return distinct_lines(
        export_lines.filter(~is_missing("customer_email")).select(*LINE_KEY, "customer_email")
    )


def sales_date_range(kept: DataFrame) -> DataFrame:
    """Earliest and latest sale day of kept lines, guests included, as ``yyyy-MM-dd``."""
    return kept.agg(
        F.date_format(F.min("sale_day"), "yyyy-MM-dd").alias("start_date"),
        F.date_format(F.max("sale_day"), "yyyy-MM-dd").alias("end_date"),
    )


def line_quality_profile(export_lines: DataFrame) -> DataFrame:
    """Per upload: rows, retried rows and why lines are dropped or kept.

    One aggregation over the raw rows plus one over the de-duplicated lines, joined on the
    upload id; both shuffles carry partial aggregates only.
    """
    raw = export_lines.groupBy("upload_id").agg(F.count(F.lit(1)).alias("raw_rows"))
    typed = typed_lines(distinct_lines(export_lines))
    bad_day = F.col("sale_day").isNull()
    empty = is_empty_line()
    kept = ~bad_day & ~empty
    per_upload = typed.groupBy("upload_id").agg(
        F.count(F.lit(1)).alias("rows"),
        F.count_if(~is_missing("total_sales") & F.col("amount").isNull()).alias("junk_amounts"),
        F.count_if(bad_day).alias("bad_days"),
        F.count_if(empty).alias("empty_lines"),
        F.count_if(kept).alias("kept_lines"),
        F.count_if(kept & F.col("customer_email").isNull()).alias("guest_lines"),
    )
    return per_upload.join(raw, "upload_id").select(
        "upload_id",
        "rows",
        (F.col("raw_rows") - F.col("rows")).alias("repeated_rows"),
        "junk_amounts",
        "bad_days",
        "empty_lines",
        "kept_lines",
        "guest_lines",
    )
