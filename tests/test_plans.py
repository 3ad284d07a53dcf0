"""Plan checks: the cohort jobs stay in the JVM and never funnel lines through one task."""

import pytest

from cohortlens.plans import history
from tests.support import data_root

JOBS = [
    "cohort_cells_long",
    "ltv_report_by_month",
    "repeat_rate_report_by_first_product",
    "customer_first_purchase",
    "cohort_cell_revenue",
    "monthly_cohorts",
    "enriched_sales_lines",
    "purchase_sequence",
]
PYTHON_NODES = ("BatchEvalPython", "ArrowEvalPython", "MapInPandas", "FlatMapGroupsInPandas", "PythonUDF")


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize("name", JOBS)
def test_no_python_in_the_plan(spark, name):
    plan = _plan(getattr(history, name)(spark, data_root("sf0.001")))
    assert not [n for n in PYTHON_NODES if n in plan]


# Per-line jobs do have one single-partition exchange: the scalar total behind the hot-customer
# threshold, which carries one partial sum per partition, not lines.
@pytest.mark.parametrize("name", ["cohort_cells_long", "customer_first_purchase", "cohort_cell_revenue", "ltv_report_by_month"])
def test_no_single_partition_exchange(spark, name):
    plan = _plan(getattr(history, name)(spark, data_root("sf0.001")))
    assert "SinglePartition" not in plan


def test_scan_reads_only_the_columns_it_needs(spark):
    plan = _plan(history.drop_guest_lines(spark, data_root("sf0.001")))
    scans = [line for line in plan.splitlines() if "FileScan parquet" in line]
    assert scans and all("quantity" not in s and "total_sales" not in s for s in scans)
