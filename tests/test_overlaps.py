"""Overlapping exports against a plain Python merge. All sales are made up."""

import random
from collections import Counter, defaultdict

import pytest

from cohortlens.operators import overlaps
from cohortlens.operators.overlaps import count_sales_once

SCHEMA = (
    "source string, upload_id long, row_num long, order_id string, day string, customer_email string, "
    "product_title string, total_sales string"
)


def _merged(rows):
    alike = defaultdict(list)
    for row in rows:
        alike[row[3:]].append(row)
    want = []
    for same in alike.values():
        held = Counter(row[:2] for row in same)
        source, upload = min(held, key=lambda e: (-held[e], e[1], e[0]))
        want += [(*row, len(held)) for row in same if row[:2] == (source, upload)]
    return sorted(want, key=repr)


def test_each_sale_counts_once(spark):
    chance = random.Random(3)
    rows = [
        (chance.choice(["file", "lines"]), chance.randrange(1, 4), n, chance.choice(["1", "2", None]), None, chance.choice(["a", None]), "Mug", "5")
        for n in range(120)
    ]
    rows += [("lines", 9, 1, "x", None, None, None, None), ("file", 9, 1, "x", None, None, None, None)]
    got = count_sales_once(spark.createDataFrame(rows, SCHEMA)).collect()
    assert sorted(map(tuple, got), key=repr) == _merged(rows)


@pytest.mark.parametrize("share", [0.9, 0.05, 0.0001])  # no, some and all lines are frequent
def test_frequent_lines_are_merged_like_others(spark, monkeypatch, share):
    monkeypatch.setattr(overlaps, "FREQUENT_SHARE", share)
    rows = [("lines", 1 + n % 3, n, None, None, None, None, None) for n in range(40)]
    rows += [(("file", "lines")[n % 2], n % 5, n, str(n % 20), "2024-01-01", "a@example.com", "Mug", "5") for n in range(80)]
    retried = [row for row in rows if row[0] == "lines"]
    got = overlaps.count_sales_once(spark.createDataFrame(rows + retried, SCHEMA)).collect()
    assert sorted(map(tuple, got), key=repr) == _merged(rows)


def test_lines_are_shuffled_once(spark, monkeypatch):
    monkeypatch.setattr(overlaps, "FREQUENT_SHARE", 0.9)
    lines = spark.createDataFrame([("lines", 1, n, str(n), None, None, "Mug", "5") for n in range(9)], SCHEMA)
    plan = overlaps.count_sales_once(lines)._jdf.queryExecution().executedPlan().toString()
    assert plan.count("REPARTITION_BY_NUM") == 1 and plan.count("Exchange ") <= 3  # two are for frequent lines
