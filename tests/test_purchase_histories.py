import math
import re

import pytest

from cohortlens.operators import customers
from cohortlens.sources.tables import export_lines
from tests.support import assert_same_rows, data_root


def histories(lines):
    return customers.purchase_histories(customers.customer_month_rollup(lines))


@pytest.mark.parametrize("summarize", [histories, customers.order_histories])
def test_frequent_customers_are_summed_up_like_others(spark, monkeypatch, summarize):
    lines = export_lines(spark, data_root("sf0.001"))
    found = []
    for share in (0.9, 0.02, 0.0001):  # nobody, some and all customers are frequent
        monkeypatch.setattr(customers, "FREQUENT_SHARE", share)
        rows = customers.per_customer(lines, summarize).toPandas()
        if "months" in rows:
            rows["months"] = [str(sorted(m["offset"] for m in months)) for months in rows["months"]]
        found.append(rows)
    assert_same_rows(found[1], found[0])
    assert_same_rows(found[2], found[0])


def test_lines_of_a_customer_are_shuffled_once(spark):
    lines = export_lines(spark, data_root("sf0.001"))
    cleaned = customers.clean_history(lines, by_customer=True)
    plan = histories(cleaned)._jdf.queryExecution().executedPlan().toString()
    assert plan.count("Exchange ") == 1


def test_more_lines_get_more_tasks(spark, monkeypatch):
    lines = export_lines(spark, data_root("sf0.001"))
    monkeypatch.setattr(customers, "LINES_PER_TASK", 100)
    plan = customers.per_customer(lines, histories)._jdf.queryExecution().executedPlan().toString()
    tasks = math.ceil(lines.count() / 100)
    assert re.search(rf"hashpartitioning\(customer_email#\d+, {tasks}\)", plan)
