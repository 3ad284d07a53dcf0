"""Odd amounts, days, files and session zones, with expected values written by hand."""

import csv
import datetime as dt
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from cohortlens.functions import coerce_amount, epoch_micros, parse_sale_day
from cohortlens.functions.days import wall_clock
from cohortlens.operators.customers import customer_first_purchase
from cohortlens.sources.export_files import check_sales_columns, file_sales_lines, parse_export, parse_export_files, sales_csv_scan

AMOUNTS = {
    "12.5": "12.5", " 7 ": "7", "-3": "-3", ".5": "0.5", "5.": "5", "1e3": "1000", "0": "0",
    "0e50": "0", "-0.0e99999": "0", "1e-2000000000": "0", "1e2000000000": None, "9e0005": "900000",
    "12.5\n": None, "$12.50": None, "1,200.00": None, "-": None, "": None, "NA": None, None: None, "1e40": None,
}

DAYS = {
    "2024-01-01": dt.datetime(2024, 1, 1),
    " 2024-01-01 10:20 ": dt.datetime(2024, 1, 1, 10, 20),
    "2024-03-10T02:30:00-05:00": dt.datetime(2024, 3, 10, 2, 30),
    "2024-01-01T23:59:59.5Z": dt.datetime(2024, 1, 1, 23, 59, 59, 500_000),
    "2024-01-01\n": None, "2023-02-29": None, "01/02/2024": None, "2024-01-01 24:00": None, "TBD": None, None: None,
}


@pytest.fixture(params=["UTC", "America/New_York"])
def zone(spark, request):
    before = spark.conf.get("spark.sql.session.timeZone")
    spark.conf.set("spark.sql.session.timeZone", request.param)
    yield request.param
    spark.conf.set("spark.sql.session.timeZone", before)


def test_amounts(spark):
    rows = spark.createDataFrame([(a,) for a in AMOUNTS], "a string").select("a", coerce_amount("a").alias("v")).collect()
    assert {r["a"]: r["v"] for r in rows} == {a: v and Decimal(v) for a, v in AMOUNTS.items()}


def test_days(spark, zone):
    rows = spark.createDataFrame([(d,) for d in DAYS], "d string").select("d", parse_sale_day("d").alias("v")).collect()
    assert {r["d"]: r["v"] for r in rows} == DAYS


def test_wall_clock_does_not_depend_on_the_zone(spark, zone):
    moment = dt.datetime(2024, 3, 10, 2, 30, 0, 250)
    row = spark.range(1).select(wall_clock(moment).alias("m")).select("m", epoch_micros("m").alias("e")).first()
    assert row["m"] == moment
    assert row["e"] == (moment - dt.datetime(1970, 1, 1)) // dt.timedelta(microseconds=1)


def test_first_order_in_the_hour_that_clocks_skip(spark, zone):
    lines = spark.createDataFrame(
        [("later", "2024-03-10 03:10:00"), ("first", "2024-03-10 02:30:00")], "order_id string, day string"
    ).select(
        "order_id", F.lit("a@b").alias("customer_email"), parse_sale_day("day").alias("sale_day"),
        F.lit("Mug").alias("product_title"), F.lit(1).alias("upload_id"), F.lit(1).alias("row_num"),
    )
    assert customer_first_purchase(lines).first()["first_order_id"] == "first"


def _records(text):
    return [r["fields"] for r in parse_export(1, 1, text.encode()) if r["accepted"]]


def test_long_fields_and_lone_carriage_returns():
    long = "x" * 200_000
    assert _records(f"a,b\r\n{long},1\r\n") == [[long, "1"]]
    assert _records('a,b\r\n1\r2,"3\r4"\n5,"6\r\n7"\n') == [["1\r2", "3\r4"], ["5", "6\r\n7"]]
    assert csv.field_size_limit() > 200_000


def test_repeated_header_names(spark):
    content = b"order_id,order_id,day,order_id.1,customer_email,product_title,total_sales\n1,2,2024-01-01,3,a,b,4\n"
    files = spark.createDataFrame([(1, 1, bytearray(content))], "file_id long, upload_id long, content binary")
    parsed = parse_export_files(files)
    assert [r["field"] for r in sales_csv_scan(parsed).collect()][:2] == ["order_id", "order_id"]
    assert file_sales_lines(parsed).first()["order_id"] == "1"
    check_sales_columns(parsed)
    check_sales_columns(parsed.limit(0))


def test_missing_sales_column_is_named(spark):
    files = spark.createDataFrame([(1, 1, bytearray(b"order_id,day\n1,2\n"))], "file_id long, upload_id long, content binary")
    with pytest.raises(ValueError, match="customer_email, product_title, total_sales"):
        check_sales_columns(parse_export_files(files))
