"""Customers and their first purchase.

A customer is an exact email text. Its lines are ordered by sale day ascending, then product
title descending (code-point order, missing titles last), then upload id and row number
ascending. The first purchase takes, column by column, the first value that is not missing:
``first_order_id`` and ``first_product`` may come from different lines.

Everything here is an aggregation with map-side partial aggregation (``max_by`` over a struct
key), never a window over a customer's lines, so a customer holding a third of all lines costs
no more than any other. Lines are first rolled up per (customer, calendar month): every cohort
report can be computed from that rollup, which is far smaller than the lines.
"""

from __future__ import annotations

import math
from collections.abc import Callable

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from cohortlens.functions import epoch_micros, is_missing, month_label, months_since, purchase_month
from cohortlens.operators.lines import clean_history

MONTH_COHORT = "Month"
PRODUCT_COHORT = "First Product Purchased"
COHORT_TYPES = (MONTH_COHORT, PRODUCT_COHORT)
# Label of the product cohort of customers without any product title.
NO_PRODUCT = "nan"


def purchase_order_key() -> Column:
    """Struct that is larger for lines earlier in purchase order.

    Day, upload id and row number are negated so that ``max`` means earliest; the title is
    compared as is, so ``max`` means greatest title, and a null title sorts lowest.
    """
    return F.struct(
        (-epoch_micros("sale_day")).alias("day"),
        F.col("product_title").alias("title"),
        (-F.col("upload_id")).alias("upload"),
        (-F.col("row_num")).alias("row"),
    )


def purchase_order() -> list[Column]:
    """The same order as sort expressions, for windows and range partitioning."""
    return [
        F.col("sale_day").asc(),
        F.col("product_title").desc_nulls_last(),
        F.col("upload_id").asc(),
        F.col("row_num").asc(),
    ]


def customer_month_rollup(report: DataFrame, scope=()) -> DataFrame:
    """One row per (customer, calendar month) of the given lines.

    Carries what cohort reports and first purchases need: revenue (exact, null when every
    amount is null), line counts, the order-id range, the first and last sale time, and the
    first order id and title of the month with the purchase-order key they were picked by.
    Given kept lines including guests, guests form one row per month with a null email. Lines that
    have their ``month`` already (see :func:`cohortlens.operators.lines.clean_history`) are not shuffled again.
    """
    month = F.col("month") if "month" in report.columns else purchase_month("sale_day").alias("month")
    lines = _with_pick_keys(report, *scope, "customer_email", month, "order_id", "amount", "sale_day")
    return lines.groupBy(*scope, "customer_email", "month").agg(
        F.sum("amount").alias("revenue"),
        F.count(F.lit(1)).alias("lines"),
        F.count_if(F.col("order_id").isNull()).alias("lines_without_order"),
        F.min("order_id").alias("min_order_id"),
        F.max("order_id").alias("max_order_id"),
        F.min("sale_day").alias("first_day"),
        F.max("sale_day").alias("last_day"),
        F.max("order_key").alias("order_key"),
        F.max("title_key").alias("title_key"),
    ).withColumns({"order_pick": F.col("order_key.order"), "title_pick": F.col("title_key.title")})


def _with_pick_keys(lines: DataFrame, *columns) -> DataFrame:
    """``columns`` of lines with the keys whose greatest one per customer holds the first order id and the first title."""
    key = purchase_order_key()
    order_key = F.struct(*(key[c].alias(c) for c in ("day", "title", "upload", "row")), F.col("order_id").alias("order"))
    return lines.select(
        *columns,
        F.when(F.col("order_id").isNotNull(), order_key).alias("order_key"),
        F.when(F.col("product_title").isNotNull(), key).alias("title_key"),
    )


# A customer with more than this share of all lines is frequent. There are at most 1 / FREQUENT_SHARE of them.
FREQUENT_SHARE = 0.001

# Lines that one task sums up by customer. They are sorted there, which takes some 300 bytes of memory a line.
LINES_PER_TASK = 250_000


def per_customer(export_lines: DataFrame, summarize: Callable[[DataFrame], DataFrame], scope=()) -> DataFrame:
    """What ``summarize`` makes of cleaned lines by grouping them by customer, for raw lines; guests are one customer.

    All lines of a customer come to one task in one shuffle, which serves all grouping that ``summarize`` does.
    Frequent customers and guests, whose lines could be too many for a task, are summed up apart from the others
    in several steps. The number of tasks follows that of the lines, so that each can sort its share in memory.
    Reads ``export_lines`` three times, and counts it.
    """
    found = export_lines.stat.freqItems(["customer_email"], FREQUENT_SHARE).first()[0] or []
    frequent = is_missing("customer_email") | F.col("customer_email").isin([e for e in found if e is not None])
    tasks = max(export_lines.sparkSession.sparkContext.defaultParallelism, math.ceil(export_lines.count() / LINES_PER_TASK))
    few = summarize(clean_history(export_lines.where(~frequent), scope, by_customer=True, tasks=tasks))
    return few.unionByName(summarize(clean_history(export_lines.where(frequent), scope)))


def purchase_histories(rollup: DataFrame, scope=()) -> DataFrame:
    """One row per customer of a month rollup: first purchase, last day, line count, revenue and ``months``.

    ``months`` has an entry per calendar month with lines: its offset from the first purchase, its revenue and
    whether it holds a repeat purchase. That is all that cohort reports need.
    """
    months = F.collect_list(F.struct("month", "revenue", "lines_without_order", "min_order_id", "max_order_id"))
    customers = rollup.groupBy(*scope, "customer_email").agg(
        F.max("order_key")["order"].alias("first_order_id"),
        F.min("first_day").alias("first_purchase_day"),
        F.max("last_day").alias("last_day"),
        F.max("title_key")["title"].alias("first_product"),
        F.sum("lines").alias("lines"),
        F.sum("revenue").alias("revenue"),
        months.alias("months"),
    )

    def entry(month: Column) -> Column:
        return F.struct(
            months_since(month["month"], "first_purchase_day").alias("offset"),
            month["revenue"].alias("revenue"),
            holds_repeat(month["lines_without_order"], month["min_order_id"], month["max_order_id"]).alias("has_repeat"),
        )

    return customers.withColumn("months", F.transform("months", entry))


def customer_picks(report: DataFrame, scope=()) -> DataFrame:
    """One row per customer of the given lines: first purchase and line count, with the keys that the first order id
    and product were picked by, so that :func:`merge_customer_picks` can combine rows exactly."""
    lines = _with_pick_keys(report, *scope, "customer_email", F.col("sale_day").alias("first_purchase_day"))
    return _picked(lines.withColumn("lines", F.lit(1).cast("long")), scope)


def merge_customer_picks(stored: DataFrame, batch: DataFrame, part: Column | None = None) -> DataFrame:
    """Merge a batch's customer picks into the stored ones by ``customer_email``: new
    customers are inserted; for known ones each first value is replaced only when the batch
    has an earlier line carrying it. Merging the same batch twice changes nothing but the line
    count, which callers avoid by recording processed uploads. With ``part``, a function of the
    customer's email, rows get a column of that name, and those of one part come to one task in the
    shuffle that merges them, ready to be written by part."""
    both = stored.unionByName(batch)
    return _picked(both) if part is None else _picked(both.withColumn("part", part).repartition("part"), ["part"])


def _picked(rows: DataFrame, scope=()) -> DataFrame:
    picks = rows.groupBy(*scope, "customer_email").agg(
        F.max("order_key").alias("order_key"),
        F.min("first_purchase_day").alias("first_purchase_day"),
        F.max("title_key").alias("title_key"),
        F.sum("lines").alias("lines"),
    )
    return picks.withColumns({"first_order_id": F.col("order_key.order"), "first_product": F.col("title_key.title")})


def holds_repeat(lines_without_order="lines_without_order", min_order_id="min_order_id", max_order_id="max_order_id") -> Column:
    """Whether some line of an aggregate of a customer's lines is not part of the customer's first order."""
    without, *ends = (F.col(c) if isinstance(c, str) else c for c in (lines_without_order, min_order_id, max_order_id))
    first = F.col("first_order_id")
    differs = [F.coalesce(c != first, F.lit(False)) for c in ends]
    return (without > 0) | first.isNull() | differs[0] | differs[1]


def order_histories(lines: DataFrame) -> DataFrame:
    """One row per customer of cleaned lines: first purchase, line count, how many lines the first order has, revenue."""
    keyed = _with_pick_keys(lines, "customer_email", "order_id", "amount", "sale_day")
    orders = keyed.groupBy("customer_email", "order_id").agg(
        F.count(F.lit(1)).alias("lines"),
        F.sum("amount").alias("revenue"),
        F.min("sale_day").alias("first_day"),
        F.max("order_key").alias("order_key"),
        F.max("title_key").alias("title_key"),
    )
    first = F.max(F.when(F.col("order_id").isNotNull(), F.struct("order_key", "lines")))
    return orders.groupBy("customer_email").agg(
        first["order_key"]["order"].alias("first_order_id"),
        F.coalesce(first["lines"], F.lit(0)).alias("first_order_lines"),
        F.min("first_day").alias("first_purchase_day"),
        F.max("title_key")["title"].alias("first_product"),
        F.sum("lines").alias("lines"),
        F.sum("revenue").alias("revenue"),
    )


def customer_first_purchase(report: DataFrame, scope=()) -> DataFrame:
    """One row per customer: first order id, first purchase day, first product, line count."""
    key = purchase_order_key()
    order_id, title = F.col("order_id"), F.col("product_title")
    return report.groupBy(*scope, "customer_email").agg(
        F.max_by(order_id, F.when(order_id.isNotNull(), key)).alias("first_order_id"),
        F.min("sale_day").alias("first_purchase_day"),
        F.max_by(title, F.when(title.isNotNull(), key)).alias("first_product"),
        F.count(F.lit(1)).alias("lines"),
    )


# Sampled emails per fill bucket when choosing bucket bounds; more gives more even buckets.
BOUND_SAMPLES_PER_BUCKET = 20


def email_bucket_bounds(customers: DataFrame, buckets: int, seed: int = 7) -> list[str]:
    """Sorted email bounds that split customers into about ``buckets`` even, ordered buckets.

    Taken from a random sample of at most ``2 * BOUND_SAMPLES_PER_BUCKET * buckets`` emails, so what
    reaches the driver is bounded by the bucket count, not by the data.
    """
    total = customers.count()
    if not total or buckets <= 1:
        return []
    wanted = BOUND_SAMPLES_PER_BUCKET * buckets
    fraction = min(1.0, wanted / total)
    sample = sorted(
        r[0]
        for r in customers.select("customer_email").sample(fraction=fraction, seed=seed).limit(2 * wanted).collect()
    )
    step = max(1, len(sample) // buckets)
    return sorted(set(sample[step::step]))


def _bucket_of(value: Column, bounds: list[str]) -> Column:
    """How many of the sorted ``bounds`` are at most ``value``, found in two steps of a square root each."""
    if not bounds:
        return F.lit(0)
    step = math.isqrt(len(bounds) - 1) + 1
    blocks = [bounds[i : i + step] for i in range(0, len(bounds), step)]
    block = F.size(F.filter(F.lit([b[0] for b in blocks]), lambda x: x <= value))
    inside = F.size(F.filter(F.get(F.array(*(F.lit(b) for b in blocks)), block - 1), lambda x: x <= value))
    return F.when(block == 0, 0).otherwise((block - 1) * step + inside)


def fill_first_product(customers: DataFrame, scope=(), buckets: int | None = None) -> DataFrame:
    """Fill missing first products from neighbouring customers in email order.

    A customer without any product title takes the first product of the nearest earlier
    customer (by email, code-point order) that has one; when no earlier customer has one, the
    nearest later. This mirrors a forward-then-backward fill over the whole customer table;
    it can give a customer another customer's product, and the product reports depend on it.
    With a ``scope`` (such as a brand), each scope is filled on its own.

    Customers are cut into ``buckets`` ordered email ranges whose bounds come from a sample
    (:func:`email_bucket_bounds`), and filled within each bucket. The value carried into a bucket comes from a summary with one row per (scope, bucket), so no task holds more than one bucket
    of customers. The bucket of a customer is a fixed function of its email, so every read of
    the customers agrees on it. Customers with a product of their own only lend it: their other columns are not
    shuffled. Adds ``first_product`` (filled), ``own_first_product`` and ``borrowed``. Reads ``customers``
    several times (count, sample, summary, lenders, borrowers): pass a stored table.
    """
    scope = list(scope)
    spark = customers.sparkSession
    buckets = buckets or int(spark.conf.get("spark.sql.shuffle.partitions"))
    email = F.col("customer_email")
    bucket = _bucket_of(email, email_bucket_bounds(customers, buckets))
    ranged = customers.withColumnRenamed("first_product", "own_first_product").withColumn("_bucket", bucket)
    own = F.col("own_first_product")
    summary = ranged.groupBy(*scope, "_bucket").agg(
        F.max_by(own, F.when(own.isNotNull(), email)).alias("_bucket_last"),
        F.min_by(own, F.when(own.isNotNull(), email)).alias("_bucket_first"),
    )
    # The summary has one row per (scope, bucket): a scope spans at most all buckets.
    by_scope = Window.partitionBy(*scope) if scope else Window.partitionBy()
    earlier = by_scope.orderBy("_bucket").rowsBetween(Window.unboundedPreceding, -1)
    whole = by_scope.orderBy("_bucket").rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    summary = summary.select(
        *scope,
        "_bucket",
        F.last("_bucket_last", ignorenulls=True).over(earlier).alias("_carry_in"),
        F.first("_bucket_first", ignorenulls=True).over(whole).alias("_first_known"),
    )
    within = (
        Window.partitionBy("_bucket", *scope).orderBy(email).rowsBetween(Window.unboundedPreceding, -1)
    )
    keep = [c for c in customers.columns if c != "first_product"]
    others = [c for c in keep if c not in ("customer_email", *scope)]
    # The struct is never null for a borrower, and empty of values for all others.
    row = F.when(own.isNull(), F.struct(F.lit(True).alias("_"), *others)).alias("_row")
    lined_up = ranged.select("_bucket", *scope, "customer_email", "own_first_product", row)
    borrowers = lined_up.withColumn("_prev", F.last(own, ignorenulls=True).over(within)).where(own.isNull())
    filled = borrowers.join(F.broadcast(summary) if not scope else summary, ["_bucket", *scope]).select(
        "*", *(F.col("_row")[c].alias(c) for c in others)
    )
    product = F.coalesce("_prev", "_carry_in", "_first_known")

    def finished(rows: DataFrame, first_product: Column) -> DataFrame:
        borrowed = own.isNull() & first_product.isNotNull()
        return rows.select(*keep, first_product.alias("first_product"), own.alias("own_first_product"), borrowed.alias("borrowed"))

    return finished(ranged.where(own.isNotNull()), own).unionByName(finished(filled, product))


def label_cohorts(customers: DataFrame) -> DataFrame:
    """Add ``month_cohort`` (``yyyy-MM`` of the first purchase) and ``product_cohort``.

    ``product_cohort`` is the (filled) first product as exact text, or ``'nan'`` when even the
    fill found none.
    """
    return customers.withColumn("month_cohort", month_label("first_purchase_day")).withColumn(
        "product_cohort", F.coalesce(F.col("first_product"), F.lit(NO_PRODUCT))
    )


def cohort_of(cohort_type: str) -> Column:
    """The cohort label column of one cohort type on a labelled customer row."""
    if cohort_type == MONTH_COHORT:
        return F.col("month_cohort")
    if cohort_type == PRODUCT_COHORT:
        return F.col("product_cohort")
    raise ValueError(f"Invalid cohort type: {cohort_type!r}")


def labelled_customers(customers: DataFrame, cohort_types=COHORT_TYPES, scope=()) -> DataFrame:
    """Customers with cohort labels; the product fill runs only when product cohorts are asked."""
    for t in cohort_types:
        cohort_of(t)
    if PRODUCT_COHORT in cohort_types:
        customers = fill_first_product(customers, scope)
    return label_cohorts(customers)


def explode_cohorts(df: DataFrame, cohort_types=COHORT_TYPES) -> DataFrame:
    """One row per input row and cohort type, with ``cohort_type`` and ``cohort`` columns."""
    pairs = F.array(*[F.struct(F.lit(t).alias("cohort_type"), cohort_of(t).alias("cohort")) for t in cohort_types])
    return df.withColumn("_cohort", F.explode(pairs)).select(
        "*", F.col("_cohort.cohort_type").alias("cohort_type"), F.col("_cohort.cohort").alias("cohort")
    ).drop("_cohort")
