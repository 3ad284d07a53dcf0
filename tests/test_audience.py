"""Customer counts against sets in plain Python. Customers and purchases are made up."""

import datetime as dt
import itertools
import random

from cohortlens.operators.audience import PERIODS, active_customers, shared_customers
from cohortlens.operators.lines import report_lines
from cohortlens.plans import customers


def _counts(activity):
    """``activity``: scope, customer, month number."""
    want = {}
    for scope in {a[0] for a in activity}:
        own = [a[1:] for a in activity if a[0] == scope]
        for month in range(min(m for _, m in own), max(m for _, m in own) + 1):
            day = dt.date(month // 12, month % 12 + 1, 1)
            want[scope, day] = tuple(len({c for c, m in own if month - n < m <= month}) for n in PERIODS)
    return want


def test_each_customer_counts_once_in_every_period(spark):
    chance = random.Random(5)
    activity = [(chance.choice("ab"), chance.randrange(12), 24_000 + int(chance.expovariate(0.05))) for _ in range(150)]
    activity += [("one", 1, 24_011), ("one", 1, 24_011), ("gap", 1, 24_000), ("gap", 2, 24_030)]
    got = active_customers(spark.createDataFrame(activity, "scope string, customer int, month int"), "scope", "customer")
    assert {(r[0], r[1]): tuple(r[2:]) for r in got.collect()} == _counts(activity)


def test_shared_customers(spark):
    chance = random.Random(6)
    first = {(b, c): dt.datetime(2024, 1, chance.randrange(1, 6)) for b in range(5) for c in range(40) if chance.random() < 0.4}
    first[9, 999] = dt.datetime(2024, 1, 1)
    rows = [(b, c, day) for (b, c), day in first.items()]
    got = shared_customers(spark.createDataFrame(rows, "brand long, customer long, first timestamp"), "brand", "customer")
    want = set()
    for one in range(10):
        own = {c for b, c in first if b == one}
        for other in set(range(10)) - {one}:
            both = {c for c in own if (other, c) in first}
            if both:
                want.add((one, other, len(own), len(both), sum(first[one, c] < first[other, c] for c in both)))
    assert set(map(tuple, got.collect())) == want
