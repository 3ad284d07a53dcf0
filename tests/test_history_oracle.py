"""Every history job against its reference SQL, on the small tables and the odd ones."""

import pytest

from cohortlens.plans import history, history_sql
from tests.support import assert_same_rows, data_root, duck_views

JOBS = [
    "coerce_sales_amount",
    "parse_sale_day",
    "drop_empty_lines",
    "drop_guest_lines",
    "purchase_month",
    "sales_date_range",
    "customer_first_purchase",
    "fill_first_purchase",
    "purchase_sequence",
    "customer_first_day",
    "attach_first_purchase",
    "flag_repeat_purchase",
    "enriched_sales_lines",
    "monthly_cohorts",
    "first_product_cohorts",
    "months_since_first_purchase",
    "customer_cohort_assignment",
    "customer_month_activity",
    "cohort_cell_revenue",
    "cohort_sizes",
    "cohort_repeat_purchasers",
    "cohort_cumulative_revenue",
    "attach_cohort_size",
    "revenue_report_by_month",
    "ltv_report_by_month",
    "repeat_rate_report_by_month",
    "revenue_report_by_first_product",
    "ltv_report_by_first_product",
    "repeat_rate_report_by_first_product",
    "cohort_cells_long",
    "pivot_cohort_matrix",
    "align_report_rows",
    "sales_line_quality_profile",
    "time_to_second_purchase",
    "return_curve_by_first_product",
]


@pytest.fixture(scope="module", params=["sf0.001", "odd"])
def tables(request):
    root = data_root(request.param)
    return root, duck_views(root)


@pytest.mark.parametrize("name", JOBS)
def test_job_matches_reference_sql(spark, tables, name):
    root, con = tables
    actual = getattr(history, name)(spark, root).toPandas()
    expected = con.execute(getattr(history_sql, name.upper() + "_SQL")).fetchdf()
    assert_same_rows(actual, expected)
