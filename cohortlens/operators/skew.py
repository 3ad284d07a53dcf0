"""Joins and rankings that stay balanced when one customer holds a large share of all lines.

Marketplace relay addresses can place a tenth or more of all lines under one email, and guest
checkouts all share the null email. A sort-merge join or a window keyed by email would send each
of those groups to a single task. Here:

* *hot* customers are those with more lines than ``max(floor, total / limit)``. There are at
  most ``limit`` of them, whatever the data size, so their facts can be broadcast safely;
* lines of hot customers join their facts through that broadcast, without a shuffle;
* lines of other customers use an ordinary shuffle join, where no key is large;
* guest lines bypass the join altogether.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

# A key is hot when it holds more rows than both of these bounds allow.
HOT_KEY_LIMIT = 10_000  # at most this many hot keys: total / limit rows each at least
HOT_ROW_FLOOR = 10_000  # and never fewer rows than this


def hot_threshold(counts: DataFrame, count_col: str, limit: int, floor: int) -> Column:
    """Row count above which a key is hot, as a scalar subquery over ``counts``."""
    total = counts.agg(F.coalesce(F.sum(count_col), F.lit(0)).alias("total")).scalar()
    return F.greatest(F.lit(floor).cast("double"), total.cast("double") / F.lit(limit))


def split_hot(
    counts: DataFrame,
    count_col: str,
    limit: int = HOT_KEY_LIMIT,
    floor: int = HOT_ROW_FLOOR,
) -> tuple[DataFrame, DataFrame]:
    """Split a per-key table into (hot, cold) by its row counts.

    ``hot`` has at most ``limit`` rows: each holds more than ``total / limit`` of the rows.
    """
    threshold = hot_threshold(counts, count_col, limit, floor)
    hot = counts.filter(F.col(count_col) > threshold)
    cold = counts.filter(F.col(count_col) <= threshold)
    return hot, cold


def attach_per_customer(
    lines: DataFrame,
    customers: DataFrame,
    count_col: str = "lines",
    limit: int = HOT_KEY_LIMIT,
    floor: int = HOT_ROW_FLOOR,
) -> DataFrame:
    """Left-join lines to per-customer facts on ``customer_email``, balanced under skew.

    ``customers`` has one row per email, a ``count_col`` with the customer's line count, and
    must cover every non-null email of ``lines``. Guest lines get nulls for the facts. The
    result has the columns of ``lines`` followed by those of ``customers`` except the email.
    """
    key = "customer_email"
    facts = [c for c in customers.columns if c != key]
    hot, cold = split_hot(customers, count_col, limit, floor)
    known = lines.filter(F.col(key).isNotNull())
    hot_part = known.join(F.broadcast(hot), key, "inner")
    cold_part = known.join(F.broadcast(hot.select(key)), key, "left_anti").join(cold, key, "inner")
    types = dict(customers.dtypes)
    guests = lines.filter(F.col(key).isNull()).select(
        *lines.columns, *[F.lit(None).cast(types[c]).alias(c) for c in facts]
    )
    cols = lines.columns + facts
    return hot_part.select(*cols).unionByName(cold_part.select(*cols)).unionByName(guests)


# Sampled values per bucket when choosing the bucket bounds of hot customers' lines.
BOUND_SAMPLES_PER_BUCKET = 20


def _sampled_bounds(df: DataFrame, col: str, buckets: int, total: int, seed: int = 13) -> list:
    """Sorted distinct bounds of ``col`` cutting ``df`` (``total`` rows) into about ``buckets``
    even ranges, from a sample of at most ``2 * BOUND_SAMPLES_PER_BUCKET * buckets`` values."""
    if total == 0 or buckets <= 1:
        return []
    wanted = BOUND_SAMPLES_PER_BUCKET * buckets
    sample = sorted(
        r[0]
        for r in df.select(col).filter(F.col(col).isNotNull()).sample(fraction=min(1.0, wanted / total), seed=seed)
        .limit(2 * wanted).collect()
    )
    step = max(1, len(sample) // buckets)
    return sorted(set(sample[step::step]))


def rank_within_customer(
    lines: DataFrame,
    order: list[Column],
    customers: DataFrame,
    bucket_by: str = "sale_day",
    count_col: str = "lines",
    limit: int = HOT_KEY_LIMIT,
    floor: int = HOT_ROW_FLOOR,
    buckets: int | None = None,
    name: str = "seq",
) -> DataFrame:
    """1-based position of each line within its customer in ``order`` (a total order whose
    first key is ``bucket_by`` ascending).

    Ordinary customers use a window partitioned by email. Lines of hot customers are cut into
    ``buckets`` ranges of ``bucket_by`` with bounds from a sample, ranked by a window within
    each (customer, range), and offset by the count of the customer's lines in earlier ranges.
    Those counts have at most ``limit`` times the range count rows and are broadcast. Bucket
    bounds are literal values, so every read of the lines agrees on them.
    """
    key = "customer_email"
    spark = lines.sparkSession
    buckets = buckets or int(spark.conf.get("spark.sql.shuffle.partitions"))
    hot, _ = split_hot(customers.select(key, count_col), count_col, limit, floor)
    hot_keys = F.broadcast(hot.select(key))
    known = lines.filter(F.col(key).isNotNull())

    cold_lines = known.join(hot_keys, key, "left_anti")
    cold_ranked = cold_lines.withColumn(
        name, F.row_number().over(Window.partitionBy(key).orderBy(*order)).cast("long")
    )

    hot_lines = known.join(hot_keys, key, "left_semi")
    # One number from the per-customer table: how many lines the hot customers hold.
    hot_total = hot.agg(F.coalesce(F.sum(count_col), F.lit(0))).collect()[0][0]
    bounds = _sampled_bounds(hot_lines, bucket_by, buckets, int(hot_total))
    value = F.col(bucket_by)
    bucket = F.size(F.filter(F.array(*[F.lit(b) for b in bounds]), lambda b: b <= value)) if bounds else F.lit(0)
    hot_lines = hot_lines.withColumn("_range", bucket)
    local = hot_lines.withColumn(
        "_local", F.row_number().over(Window.partitionBy(key, "_range").orderBy(*order)).cast("long")
    )
    runs = hot_lines.groupBy(key, "_range").agg(F.count(F.lit(1)).alias("_run_lines"))
    before = Window.partitionBy(key).orderBy("_range").rowsBetween(Window.unboundedPreceding, -1)
    runs = runs.select(key, "_range", F.coalesce(F.sum("_run_lines").over(before), F.lit(0)).cast("long").alias("_before"))
    hot_ranked = local.join(F.broadcast(runs), [key, "_range"]).withColumn(
        name, (F.col("_before") + F.col("_local")).cast("long")
    )
    cols = lines.columns + [name]
    return cold_ranked.select(*cols).unionByName(hot_ranked.select(*cols))
