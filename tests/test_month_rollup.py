"""Lines rolled up per customer and month straight from the export lines."""

from cohortlens.operators.customers import customer_month_rollup
from cohortlens.operators.lines import clean_history
from cohortlens.sources import tables
from tests.support import assert_same_rows, data_root


def test_copies_and_months_share_one_shuffle(spark):
    lines = tables.export_lines(spark, data_root("sf0.001"))
    once = customer_month_rollup(clean_history(lines.union(lines), by_month=True))
    plan = once._jdf.queryExecution().executedPlan().toString()
    assert plan.count("Exchange hashpartitioning") == 1
    columns = ["customer_email", "month", "revenue", "lines", "min_order_id", "first_day", "order_pick", "title_pick"]
    want = customer_month_rollup(clean_history(lines)).select(*columns)
    assert_same_rows(once.select(*columns).toPandas(), want.toPandas())
