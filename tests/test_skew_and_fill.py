"""The skew-safe join and ranking, and the bucketed product fill, against brute force."""

import random
import re

from pyspark.sql import functions as F

from cohortlens.operators.customers import fill_first_product
from cohortlens.operators.skew import attach_per_customer, rank_within_customer


def _lines(spark):
    rng = random.Random(3)
    rows = []
    # One made-up relay address holds most lines; a few ordinary customers and some guests.
    for i in range(400):
        email = "relay@example.com" if i % 4 else f"c{i % 7}@example.com"
        if i % 29 == 0:
            email = None
        day = f"2024-0{1 + rng.randrange(9)}-1{rng.randrange(10)} 0{rng.randrange(10)}:00:00"
        title = rng.choice(["Mug", "Tea", None, "Pot"])
        rows.append((1 + i % 3, i, email, day, title))
    return spark.createDataFrame(
        rows, "upload_id long, row_num long, customer_email string, day string, product_title string"
    ).withColumn("sale_day", F.col("day").cast("timestamp_ntz"))


def test_attach_matches_a_plain_join_with_hot_customers(spark):
    lines = _lines(spark)
    customers = lines.filter(F.col("customer_email").isNotNull()).groupBy("customer_email").agg(
        F.count(F.lit(1)).alias("lines"), F.min("sale_day").alias("first_day")
    )
    got = attach_per_customer(lines, customers, floor=10, limit=2)
    want = lines.join(customers, "customer_email", "left").select(*got.columns)
    assert sorted(got.collect()) == sorted(want.collect())
    assert got.count() == lines.count()


def test_rank_matches_a_window_with_hot_customers(spark):
    lines = _lines(spark).filter(F.col("customer_email").isNotNull())
    order = [F.col("sale_day").asc(), F.col("product_title").desc_nulls_last(), F.col("upload_id"), F.col("row_num")]
    customers = lines.groupBy("customer_email").agg(F.count(F.lit(1)).alias("lines"))
    got = rank_within_customer(lines, order, customers, floor=10, limit=2, buckets=5)
    from pyspark.sql import Window

    want = lines.withColumn("seq", F.row_number().over(Window.partitionBy("customer_email").orderBy(*order)).cast("long"))
    key = ["upload_id", "row_num", "seq"]
    assert sorted(got.select(*key).collect()) == sorted(want.select(*key).collect())


def _brute_fill(rows):
    rows = sorted(rows)
    out = {}
    last = None
    for email, product in rows:
        if product is not None:
            last = product
        out[email] = product if product is not None else last
    nxt = None
    for email, product in reversed(rows):
        if product is not None:
            nxt = product
        if out[email] is None:
            out[email] = nxt
    return out


def test_fill_matches_a_global_fill_across_many_buckets(spark):
    rng = random.Random(11)
    # Made-up customers, most without a product, so fills cross bucket bounds.
    rows = [(f"u{rng.randrange(10**6):06d}@x", rng.choice([None, None, None, "A", "B"])) for _ in range(300)]
    rows = list(dict(rows).items())
    rows[0] = ("", None)
    customers = spark.createDataFrame(rows, "customer_email string, first_product string")
    got = {r["customer_email"]: (r["first_product"], r["borrowed"]) for r in fill_first_product(customers, buckets=13).collect()}
    want = _brute_fill(rows)
    own = dict(rows)
    assert {e: p for e, (p, _) in got.items()} == want
    assert all(b == (own[e] is None and want[e] is not None) for e, (_, b) in got.items())


def test_fill_with_leading_gap_takes_the_nearest_later_product(spark):
    rows = [("a", None), ("b", None), ("c", "X"), ("d", None), ("e", "Y")]
    customers = spark.createDataFrame(rows, "customer_email string, first_product string")
    got = {r["customer_email"]: r["first_product"] for r in fill_first_product(customers, buckets=3).collect()}
    assert got == {"a": "X", "b": "X", "c": "X", "d": "X", "e": "Y"}


def test_single_bucket_fill_agrees_with_many_buckets(spark):
    rng = random.Random(5)
    # Made-up customers, most without a product.
    rows = list(dict((f"v{rng.randrange(10**5):05d}", rng.choice([None, None, "A", "B"])) for _ in range(200)).items())
    customers = spark.createDataFrame(rows, "customer_email string, first_product string")
    one = sorted(fill_first_product(customers, buckets=1).collect())
    many = sorted(fill_first_product(customers, buckets=9).collect())
    assert one == many


def test_fill_stays_within_scope(spark):
    rows = [("s1", "a", "X"), ("s1", "b", None), ("s2", "a", None), ("s2", "c", "Z")]
    customers = spark.createDataFrame(rows, "brand string, customer_email string, first_product string")
    got = {(r["brand"], r["customer_email"]): r["first_product"] for r in fill_first_product(customers, ["brand"], buckets=2).collect()}
    assert got == {("s1", "a"): "X", ("s1", "b"): "X", ("s2", "a"): "Z", ("s2", "c"): "Z"}


def test_fill_shuffles_other_columns_of_borrowers_only(spark):
    rows = [("a", None, 1), ("b", "X", None), ("c", None, None), ("d", "Y", 4)]
    customers = spark.createDataFrame(rows, "customer_email string, first_product string, orders int")
    filled = fill_first_product(customers, buckets=2)
    got = {r["customer_email"]: (r["first_product"], r["orders"], r["borrowed"]) for r in filled.collect()}
    assert got == {"a": ("X", 1, True), "b": ("X", None, False), "c": ("X", None, True), "d": ("Y", 4, False)}
    sorted_rows = re.findall(r"Window \[[^\n]*", filled._jdf.queryExecution().optimizedPlan().toString())
    assert sorted_rows
    lined_up = filled._jdf.queryExecution().optimizedPlan().toString().split(sorted_rows[0])[1].splitlines()[1]
    assert "CASE WHEN isnull" in lined_up and "orders#" in lined_up
