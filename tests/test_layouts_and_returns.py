"""Day layouts, full matrices and returning customers on small histories made up for the tests."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from cohortlens.operators.cells import return_curve, returns_by_month_cohort
from cohortlens.operators.customers import MONTH_COHORT
from cohortlens.operators.model import CohortModel
from cohortlens.operators.reports import LTV, REPEAT_RATE, full_matrix
from tests.test_golden import ROWS, SCHEMA


def test_matrix_has_the_offsets_that_occur(spark):
    model = CohortModel(spark.createDataFrame([(1, *r) for r in ROWS], SCHEMA))
    matrix = full_matrix(model.cells, model.sizes, MONTH_COHORT, LTV)
    assert matrix.columns == ["cohort", "cohort_size", "0", "1", "2", "3"]
    assert {r["cohort"]: tuple(r)[1:] for r in matrix.collect()}["2024-01"] == (2, 39.0, 42.5, 0.0, 47.0)
    empty = CohortModel(spark.createDataFrame([], SCHEMA))
    assert full_matrix(empty.cells, empty.sizes, MONTH_COHORT, REPEAT_RATE).columns == ["cohort", "cohort_size"]


def test_returning_customers(spark):
    model = CohortModel(spark.createDataFrame([(1, *r) for r in ROWS], SCHEMA))
    got = {tuple(r) for r in returns_by_month_cohort(model.report, model.customers).collect()}
    # a: 1 day; b: 106 (neither a second order on the first day nor a refund of the first order is a
    # return); c: 31; d: 46; g: 3
    assert got == {("2023-12", 1, 1, 3.0), ("2024-01", 2, 2, 53.5), ("2024-02", 2, 2, 38.5), ("2024-03", 1, 0, None)}


def test_customers_who_may_still_return_are_not_lost(spark):
    # Worked by hand: watched for 10 days at most. After 2 days 1 of 5 is back; after 4 days 2 of the 3 still watched.
    rows = [("Mug", 1, 2), ("Mug", 1, 4), ("Mug", 1, 4), ("Mug", 8, None), ("Mug", 1, None), ("Tea", 1, None)]
    waits = spark.createDataFrame([(c, dt.date(2024, 1, day), n) for c, day, n in rows], "cohort string, first date, days int")
    got = [tuple(r) for r in return_curve(waits, F.lit(dt.date(2024, 1, 11))).orderBy("days").collect()]
    assert [r[:4] for r in got] == [("Mug", 2, 5, 1), ("Mug", 4, 3, 2)]
    assert [r[4] for r in got] == pytest.approx([0.2, 1 - 0.8 / 3])
