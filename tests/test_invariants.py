"""Laws every set of cohort reports obeys, checked on the small tables."""

import pytest
from pyspark.sql import functions as F

from cohortlens.operators.cells import with_cumulative_revenue
from cohortlens.operators.customers import COHORT_TYPES
from cohortlens.plans.history import history_model
from tests.support import data_root


@pytest.fixture(scope="module")
def model(spark):
    return history_model(spark, data_root("sf0.001"), staged=True)


def test_revenue_sums_to_customer_sales_for_each_cohort_type(model):
    total = model.report.agg(F.sum("amount")).collect()[0][0]
    for t in COHORT_TYPES:
        cells = model.cells.filter(F.col("cohort_type") == t).agg(F.sum("revenue")).collect()[0][0]
        assert cells == total


def test_sizes_sum_to_customers(model):
    customers = model.report.select("customer_email").distinct().count()
    for t in COHORT_TYPES:
        assert model.sizes.filter(F.col("cohort_type") == t).agg(F.sum("cohort_size")).collect()[0][0] == customers


def test_repeat_purchasers_never_exceed_cohort_size(model):
    joined = model.cells.join(model.sizes, ["cohort_type", "cohort"])
    assert joined.filter(F.col("repeat_purchasers") > F.col("cohort_size")).count() == 0
    assert joined.filter(F.col("repeat_purchasers") < 0).count() == 0


def test_last_running_revenue_equals_cohort_revenue(model):
    running = with_cumulative_revenue(model.cells)
    last = running.groupBy("cohort_type", "cohort").agg(
        F.max_by("cumulative_revenue", "months_since_first_purchase").alias("last"), F.sum("revenue").alias("total")
    )
    assert last.filter(F.col("last") != F.col("total")).count() == 0
