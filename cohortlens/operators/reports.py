"""The three cohort reports, in long form and as matrices.

For a cohort type, a report has one row per cohort (every cohort with customers) and one column
per month offset in the report's offset set:

* ``Revenue``: the cell's revenue, 0 where the cell does not exist;
* ``LTV``: running revenue up to the offset divided by cohort size where the cell exists, else
  0. Because the running sum is taken over existing cells and gaps are then filled with 0, a
  month without lines shows 0 rather than the previous value;
* ``Repeat Purchase Rate``: repeat purchasers over cohort size, 0 where a cohort has no repeat
  cell at that offset. A cohort with no repeat cell at all shows null everywhere, and the offset
  set is that of repeat cells only.

The offset set is the sorted list of offsets observed across all cohorts of a cohort type. It is
built inside the query as a grouped aggregate; its length is bounded by the number of months the
history spans.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from cohortlens.operators.cells import OFFSET, with_cumulative_revenue
from cohortlens.operators.customers import COHORT_TYPES, MONTH_COHORT, PRODUCT_COHORT

LTV = "LTV"
REVENUE = "Revenue"
REPEAT_RATE = "Repeat Purchase Rate"
# Reports in the order they are produced for each cohort type.
REPORT_TYPES = (LTV, REVENUE, REPEAT_RATE)
LONG_COLUMNS = ["cohort", "cohort_size", OFFSET, "value"]


def _with_offset_sets(sizes: DataFrame, shown: DataFrame, scope: list[str]) -> DataFrame:
    """Size rows with the sorted offset set of their (scope, cohort type) in ``_offsets``.

    The sets are a grouped aggregate, one row per (scope, cohort type), joined on those keys;
    a set holds at most one entry per month of the history's span.
    """
    unit = [*scope, "cohort_type"]
    offsets = F.sort_array(F.collect_set(OFFSET)).alias("_offsets")
    return sizes.join(shown.groupBy(*unit).agg(offsets), unit, "left")


def report_long(
    cells: DataFrame, sizes: DataFrame, cohort_type: str, report_type: str, scope=()
) -> DataFrame:
    """One report of one cohort type as rows ``(scope..., cohort, cohort_size, offset, value)``.

    ``cells`` and ``sizes`` are those of :mod:`cohortlens.operators.cells`. When the report's
    offset set is empty each cohort gets one row with null offset and value.
    """
    scope = list(scope)
    if cohort_type not in COHORT_TYPES:
        raise ValueError(f"Invalid cohort type: {cohort_type!r}")
    if report_type not in REPORT_TYPES:
        raise ValueError(f"Invalid report type: {report_type!r}")
    mine = cells.filter(F.col("cohort_type") == cohort_type)
    if report_type == LTV:
        mine = with_cumulative_revenue(mine, scope)
    shown = mine.filter(F.col("repeat_purchasers") > 0) if report_type == REPEAT_RATE else mine
    mine_sizes = sizes.filter(F.col("cohort_type") == cohort_type).select(*scope, "cohort_type", "cohort", "cohort_size")
    grid = _with_offset_sets(mine_sizes, shown, scope).select(
        *scope, "cohort", "cohort_size", F.explode_outer("_offsets").alias(OFFSET)
    )
    size = F.col("cohort_size")
    if report_type == REVENUE:
        values = mine.select(*scope, "cohort", OFFSET, F.col("revenue").cast("double").alias("_v"))
        value = F.coalesce(F.col("_v"), F.lit(0.0))
    elif report_type == LTV:
        values = mine.select(*scope, "cohort", OFFSET, F.col("cumulative_revenue").cast("double").alias("_v"))
        value = F.coalesce(F.col("_v") / size, F.lit(0.0))
    else:
        values = shown.select(*scope, "cohort", OFFSET, F.col("repeat_purchasers").cast("double").alias("_v"))
        any_repeat = F.max(F.col("_v").isNotNull()).over(Window.partitionBy(*scope, "cohort"))
        value = F.when(any_repeat, F.coalesce(F.col("_v") / size, F.lit(0.0)))
    return grid.join(values, [*scope, "cohort", OFFSET], "left").select(
        *scope, "cohort", "cohort_size", F.col(OFFSET).cast("int").alias(OFFSET), value.alias("value")
    )


def cohort_cells_long(cells: DataFrame, sizes: DataFrame, cohort_types=COHORT_TYPES, scope=()) -> DataFrame:
    """All three reports of the given cohort types in one long table, in a single pass.

    Per (scope, cohort type) the two offset sets (all cells, repeat cells) are aggregated once;
    each cohort row then expands to its report grid and is joined with its cells once, instead
    of one grid and join per report.
    """
    scope = list(scope)
    unit = [*scope, "cohort_type"]
    cells = with_cumulative_revenue(cells.filter(F.col("cohort_type").isin(*cohort_types)), scope)
    offsets = cells.groupBy(*unit).agg(
        F.sort_array(F.collect_set(OFFSET)).alias("_all"),
        F.sort_array(F.collect_set(F.when(F.col("repeat_purchasers") > 0, F.col(OFFSET)))).alias("_rep"),
    )
    repeaters = cells.groupBy(*unit, "cohort").agg(F.max(F.col("repeat_purchasers") > 0).alias("_any_repeat"))

    def tagged(report_type, arr):
        return F.transform(arr, lambda k: F.struct(F.lit(report_type).alias("report_type"), k.alias(OFFSET)))

    rep_or_none = F.when(F.size("_rep") > 0, F.col("_rep")).otherwise(F.array(F.lit(None).cast("int")))
    grid = (
        sizes.filter(F.col("cohort_type").isin(*cohort_types))
        .join(offsets, unit, "left")
        .join(repeaters, [*unit, "cohort"], "left")
        .select(
            *unit,
            "cohort",
            "cohort_size",
            "_any_repeat",
            F.inline(
                F.concat(
                    tagged(LTV, F.coalesce("_all", F.array().cast("array<int>"))),
                    tagged(REVENUE, F.coalesce("_all", F.array().cast("array<int>"))),
                    tagged(REPEAT_RATE, F.coalesce(rep_or_none, F.array(F.lit(None).cast("int")))),
                )
            ),
        )
    )
    joined = grid.join(cells, [*unit, "cohort", OFFSET], "left")
    size = F.col("cohort_size")
    value = (
        F.when(F.col("report_type") == REVENUE, F.coalesce(F.col("revenue").cast("double"), F.lit(0.0)))
        .when(F.col("report_type") == LTV, F.coalesce(F.col("cumulative_revenue").cast("double") / size, F.lit(0.0)))
        .otherwise(
            F.when(
                F.coalesce(F.col("_any_repeat"), F.lit(False)),
                F.coalesce(
                    F.when(F.col("repeat_purchasers") > 0, F.col("repeat_purchasers").cast("double")) / size,
                    F.lit(0.0),
                ),
            )
        )
    )
    return joined.select(
        *scope,
        "cohort_type",
        "report_type",
        "cohort",
        "cohort_size",
        F.col(OFFSET).cast("int").alias(OFFSET),
        value.alias("value"),
    )


def fixed_matrix(cells: DataFrame, sizes: DataFrame, cohort_type: str, report_type: str, offsets=range(13)) -> DataFrame:
    """A report as a matrix with one ``double`` column per offset in ``offsets``.

    Unlike the long form the columns are fixed, but values follow the same rules: offsets
    outside the list still count in running sums, and a cohort is all null in the repeat report
    only when it has no repeat cell at any offset.
    """
    offsets = list(offsets)
    mine = cells.filter(F.col("cohort_type") == cohort_type)
    mine_sizes = sizes.filter(F.col("cohort_type") == cohort_type).select("cohort", "cohort_size")
    if report_type == LTV:
        mine = with_cumulative_revenue(mine).join(mine_sizes, "cohort")
        value = F.col("cumulative_revenue").cast("double") / F.col("cohort_size")
    elif report_type == REVENUE:
        value = F.col("revenue").cast("double")
    elif report_type == REPEAT_RATE:
        mine = mine.filter(F.col("repeat_purchasers") > 0).join(mine_sizes, "cohort")
        value = F.col("repeat_purchasers").cast("double") / F.col("cohort_size")
    else:
        raise ValueError(f"Invalid report type: {report_type!r}")
    names = [str(k) for k in offsets]
    wide = (
        mine.select("cohort", F.col(OFFSET).cast("int").alias(OFFSET), value.alias("value"))
        .groupBy("cohort")
        .pivot(OFFSET, offsets)
        .agg(F.first("value"))
        .fillna(0.0, subset=names)
    )
    return mine_sizes.join(wide, "cohort", "left").select(
        "cohort", "cohort_size", *[F.col(n).cast("double").alias(n) for n in names]
    )


def full_matrix(cells: DataFrame, sizes: DataFrame, cohort_type: str, report_type: str) -> DataFrame:
    """As :func:`fixed_matrix`, with one column for every offset that occurs in the report.

    The offsets, at most one per month of the history, are read first because they name the columns.
    """
    mine = cells.filter(F.col("cohort_type") == cohort_type)
    if report_type == REPEAT_RATE:
        mine = mine.filter(F.col("repeat_purchasers") > 0)
    offsets = sorted(row[0] for row in mine.select(OFFSET).distinct().collect())
    if not offsets:
        return sizes.filter(F.col("cohort_type") == cohort_type).select("cohort", "cohort_size")
    return fixed_matrix(cells, sizes, cohort_type, report_type, offsets)


__all__ = [
    "LTV",
    "REVENUE",
    "REPEAT_RATE",
    "REPORT_TYPES",
    "MONTH_COHORT",
    "PRODUCT_COHORT",
    "report_long",
    "cohort_cells_long",
    "fixed_matrix",
    "full_matrix",
]
