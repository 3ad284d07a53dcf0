"""A small hand-worked sales history and its six reports.

The 18 lines below are made up for the test. They cover: the greatest title winning a same-day
tie, a next-day order in the next month, a same-day second order, a refund, a missing order id,
a customer without titles borrowing a neighbour's product, a title coming from a later order, a
dropped empty line, a guest, an unparseable day and a year end.
"""

import pytest
from pyspark.sql import functions as F

from cohortlens.operators.customers import MONTH_COHORT, PRODUCT_COHORT
from cohortlens.operators.lines import sales_date_range
from cohortlens.operators.model import CohortModel
from cohortlens.operators.reports import LTV, REPEAT_RATE, REVENUE, cohort_cells_long, fixed_matrix, report_long

ROWS = [
    (1, "101", "2024-01-31", "a@example.com", "Mug", "10.00"),
    (2, "101", "2024-01-31", "a@example.com", "Tea", "20.00"),
    (3, "102", "2024-02-01", "a@example.com", "Mug", "15.00"),
    (4, "103", "2024-04-10", "a@example.com", "Tea", "5.00"),
    (5, "201", "2024-01-05", "b@example.com", "Mug", "40.00"),
    (6, "202", "2024-01-05", "b@example.com", "Pot", "8.00"),
    (7, "202", "2024-02-20", "b@example.com", "Pot", "-8.00"),
    (8, None, "2024-04-20", "b@example.com", "Mug", "4.00"),
    (9, "301", "2024-02-10", "c@example.com", None, "12.00"),
    (10, "302", "2024-03-12", "c@example.com", None, None),
    (11, "401", "2024-02-15", "d@example.com", None, "6.00"),
    (12, "402", "2024-04-01", "d@example.com", "Tea", "30.00"),
    (13, "500", "2023-11-01", "e@example.com", None, "0.00"),
    (14, "501", "2024-03-03", "e@example.com", "Mug", "25.00"),
    (15, "601", "2024-05-09", None, "Tea", "99.00"),
    (16, "701", "not-a-date", "f@example.com", "Mug", "50.00"),
    (17, "801", "2023-12-30", "g@example.com", "Tea", "16.00"),
    (18, "802", "2024-01-02", "g@example.com", "Tea", "4.00"),
]
SCHEMA = "upload_id long, row_num long, order_id string, day string, customer_email string, product_title string, total_sales string"

EXPECTED = {
    (MONTH_COHORT, REVENUE): {
        "2023-12": (1, [16, 4, 0, 0]),
        "2024-01": (2, [78, 7, 0, 9]),
        "2024-02": (2, [18, 0, 30, 0]),
        "2024-03": (1, [25, 0, 0, 0]),
    },
    (MONTH_COHORT, LTV): {
        "2023-12": (1, [16, 20, 0, 0]),
        "2024-01": (2, [39, 42.5, 0, 47]),
        "2024-02": (2, [9, 9, 24, 0]),
        "2024-03": (1, [25, 0, 0, 0]),
    },
    (MONTH_COHORT, REPEAT_RATE): {
        "2023-12": (1, [0, 1, 0, 0]),
        "2024-01": (2, [0.5, 0.5, 0, 1]),
        "2024-02": (2, [0, 0.5, 0.5, 0]),
        "2024-03": (1, [None, None, None, None]),
    },
    (PRODUCT_COHORT, REVENUE): {
        "Mug": (1, [25, 0, 0, 0]),
        "Pot": (2, [60, -8, 0, 4]),
        "Tea": (3, [52, 19, 30, 5]),
    },
    (PRODUCT_COHORT, LTV): {
        "Mug": (1, [25, 0, 0, 0]),
        "Pot": (2, [30, 26, 0, 28]),
        "Tea": (3, [52 / 3, 71 / 3, 101 / 3, 106 / 3]),
    },
    (PRODUCT_COHORT, REPEAT_RATE): {
        "Mug": (1, [None, None, None, None]),
        "Pot": (2, [0.5, 0.5, 0, 0.5]),
        "Tea": (3, [0, 2 / 3, 1 / 3, 1 / 3]),
    },
}


@pytest.fixture(scope="module")
def model(spark):
    lines = spark.createDataFrame([(1, *r) for r in ROWS], SCHEMA)
    return CohortModel(lines)


def _as_matrix(long_rows):
    out = {}
    for r in long_rows:
        size, values = out.setdefault(r["cohort"], (r["cohort_size"], {}))
        values[r["months_since_first_purchase"]] = r["value"]
    return {c: (s, [v[k] for k in sorted(v)]) for c, (s, v) in out.items()}


def _close(a, b):
    if a is None or b is None:
        return a is None and b is None
    return abs(a - b) < 1e-9


@pytest.mark.parametrize("cohort_type,report_type", sorted(EXPECTED))
def test_reports_match_hand_worked_values(model, cohort_type, report_type):
    got = _as_matrix(report_long(model.cells, model.sizes, cohort_type, report_type).collect())
    want = EXPECTED[(cohort_type, report_type)]
    assert set(got) == set(want)
    for cohort, (size, values) in want.items():
        assert got[cohort][0] == size
        assert len(got[cohort][1]) == len(values), (cohort, got[cohort])
        assert all(_close(a, b) for a, b in zip(got[cohort][1], values)), (cohort, got[cohort][1], values)


def test_long_table_holds_the_same_six_reports(model):
    long = cohort_cells_long(model.cells, model.sizes).collect()
    for (cohort_type, report_type), want in EXPECTED.items():
        rows = [r for r in long if r["cohort_type"] == cohort_type and r["report_type"] == report_type]
        got = _as_matrix(rows)
        assert {c: s for c, (s, _) in got.items()} == {c: s for c, (s, _) in want.items()}
        for cohort, (_, values) in want.items():
            assert all(_close(a, b) for a, b in zip(got[cohort][1], values))


def test_customers_and_their_first_purchase(model):
    rows = {r["customer_email"]: r for r in model.customers.collect()}
    assert set(rows) == {"a@example.com", "b@example.com", "c@example.com", "d@example.com", "e@example.com", "g@example.com"}
    assert (rows["a@example.com"]["first_order_id"], rows["a@example.com"]["first_product"]) == ("101", "Tea")
    assert (rows["b@example.com"]["first_order_id"], rows["b@example.com"]["first_product"]) == ("202", "Pot")
    assert (rows["c@example.com"]["first_order_id"], rows["c@example.com"]["first_product"]) == ("301", "Pot")
    assert rows["c@example.com"]["borrowed"] is True
    assert (rows["d@example.com"]["first_order_id"], rows["d@example.com"]["first_product"]) == ("401", "Tea")
    assert (rows["e@example.com"]["first_order_id"], rows["e@example.com"]["first_product"]) == ("501", "Mug")
    assert str(rows["g@example.com"]["first_purchase_day"]) == "2023-12-30 00:00:00"


def test_date_range_counts_guests(model):
    row = sales_date_range(model.kept).collect()[0]
    assert (row["start_date"], row["end_date"]) == ("2023-12-30", "2024-05-09")


def test_repeat_report_offsets_skip_months_without_repeats(spark):
    lines = spark.createDataFrame([(1, *r) for r in ROWS[:4]], SCHEMA)
    m = CohortModel(lines)
    revenue = report_long(m.cells, m.sizes, MONTH_COHORT, REVENUE).collect()
    repeat = report_long(m.cells, m.sizes, MONTH_COHORT, REPEAT_RATE).collect()
    assert sorted(r["months_since_first_purchase"] for r in revenue) == [0, 1, 3]
    assert sorted(r["months_since_first_purchase"] for r in repeat) == [1, 3]


def test_customers_without_titles_form_the_nan_cohort(spark):
    lines = spark.createDataFrame([(1, *r) for r in ROWS[8:10]], SCHEMA)
    m = CohortModel(lines, (PRODUCT_COHORT,))
    assert [r["cohort"] for r in m.sizes.collect()] == ["nan"]


def test_cohort_without_repeats_has_only_null_offset(spark):
    lines = spark.createDataFrame([(1, *ROWS[13])], SCHEMA)
    m = CohortModel(lines, (MONTH_COHORT,))
    rows = report_long(m.cells, m.sizes, MONTH_COHORT, REPEAT_RATE).collect()
    assert [(r["cohort"], r["months_since_first_purchase"], r["value"]) for r in rows] == [("2024-03", None, None)]


def test_retried_rows_count_once_and_reuploads_twice(spark):
    base = [(1, *r) for r in ROWS]
    retried = base + [base[0]]
    reuploaded = base + [(2, *r) for r in ROWS]
    one = CohortModel(spark.createDataFrame(base, SCHEMA))
    again = CohortModel(spark.createDataFrame(retried, SCHEMA))
    twice = CohortModel(spark.createDataFrame(reuploaded, SCHEMA))

    def revenue(m):
        return {(r["cohort"], r["months_since_first_purchase"]): r["value"] for r in report_long(m.cells, m.sizes, MONTH_COHORT, REVENUE).collect()}

    def sizes(m):
        return {r["cohort"]: r["cohort_size"] for r in m.sizes.filter(F.col("cohort_type") == MONTH_COHORT).collect()}

    assert revenue(again) == revenue(one)
    assert {k: 2 * v for k, v in revenue(one).items()} == revenue(twice)
    assert sizes(twice) == sizes(one)


def test_fixed_matrix_keeps_cohorts_without_repeats_as_nulls(model):
    rows = {r["cohort"]: r for r in fixed_matrix(model.cells, model.sizes, PRODUCT_COHORT, REPEAT_RATE).collect()}
    assert rows["Mug"]["0"] is None and rows["Mug"]["12"] is None
    assert rows["Pot"]["0"] == 0.5 and rows["Pot"]["12"] == 0.0


def test_unknown_cohort_type_is_rejected(model):
    with pytest.raises(ValueError):
        report_long(model.cells, model.sizes, "Week", REVENUE)
