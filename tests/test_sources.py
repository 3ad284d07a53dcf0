"""Raw export files, the upload catalog and duplicate uploads, on small made-up inputs."""

import pandas as pd
import pytest
from pyspark.sql import functions as F
from cohortlens.sources import export_files as X

FILES_SCHEMA = "file_id long, upload_id long, url string, content binary"
LINES_SCHEMA = (
    "upload_id long, row_num long, order_id string, day string, customer_email string, "
    "product_title string, total_sales string"
)

# All file contents below are made up for the test.
UTF8 = (
    "﻿order_id,day,customer_email,product_title,total_sales,currency\r\n"
    '1,2024-01-05,a@x,"Café, ""large""",10.00,EUR\r\n'
    '2,2024-01-06,b@x,"two\nlines",NA\r\n'
    "\r\n"
    "3,2024-01-07\r\n"
).encode("utf-8")
LATIN1 = "day,total_sales,product_title,order_id,customer_email\n2024-02-01,5,Café,9,c@x\n".encode("iso-8859-1")
BROKEN = "order_id,product_title\n1,Café\n".encode("utf-8") + b"2,\xe9\n"
TOO_LONG = b"order_id,day\n1,2024-01-01\n2,2024-01-02,extra\n"


@pytest.fixture(scope="module")
def files(spark):
    return spark.createDataFrame(
        [(1, 10, "u1", bytearray(UTF8)), (2, 20, "u2", bytearray(LATIN1)), (3, 30, "u3", bytearray(BROKEN)), (4, 40, "u4", bytearray(TOO_LONG))],
        FILES_SCHEMA,
    )


def test_encoding_and_byte_order_mark(files):
    got = {r["file_id"]: (r["encoding"], r["has_bom"]) for r in X.encoding_of(files).collect()}
    assert got == {1: ("UTF-8", True), 2: ("ISO-8859-1", False), 3: ("ISO-8859-1", False), 4: ("UTF-8", False)}


def test_records_are_bound_by_header_name(files):
    lines = {(r["upload_id"], r["row_num"]): r for r in X.file_sales_lines(X.parse_export_files(files)).collect()}
    assert set(lines) == {(10, 1), (10, 2), (10, 3), (20, 1), (30, 1), (30, 2)}
    first = lines[(10, 1)]
    assert (first["order_id"], first["product_title"], first["total_sales"]) == ("1", 'Café, "large"', "10.00")
    assert lines[(10, 2)]["product_title"] == "two\nlines"
    assert lines[(10, 2)]["total_sales"] is None
    assert (lines[(10, 3)]["day"], lines[(10, 3)]["customer_email"]) == ("2024-01-07", None)
    moved = lines[(20, 1)]
    assert (moved["order_id"], moved["day"], moved["product_title"], moved["total_sales"]) == ("9", "2024-02-01", "Café", "5")
    assert lines[(30, 1)]["product_title"] == "CafÃ©"
    assert lines[(30, 1)]["day"] is None


def test_file_with_a_long_record_is_quarantined(files):
    parsed = X.parse_export_files(files)
    bad = X.quarantined_files(parsed).collect()
    assert [(r["file_id"], r["upload_id"]) for r in bad] == [(4, 40)]
    assert "fields" in bad[0]["reason"]


def test_scan_keeps_every_header_field(files):
    rows = X.sales_csv_scan(X.parse_export_files(files)).filter(F.col("file_id") == 1).collect()
    fields = {(r["row_num"], r["field"]): r["value"] for r in rows}
    assert fields[(1, "order_id")] == "1"
    assert fields[(1, "currency")] == "EUR"
    assert fields[(3, "currency")] is None
    assert len(fields) == 3 * 6


def test_missing_sales_column_everywhere_fails(spark):
    only = spark.createDataFrame([(1, 1, "u", bytearray(b"order_id,day\n1,2024-01-01\n"))], FILES_SCHEMA)
    with pytest.raises(ValueError):
        X.check_sales_columns(X.parse_export_files(only))


def _uploads(spark):
    return spark.createDataFrame(
        [
            (1, ["Acme"], [("u1", "f1.csv", 1)]),
            (2, ["Acme Kids"], [("u2", "f2.csv", 1), ("x", "other.csv", 1)]),
            (3, ["acme"], [("u3", "f3.csv", 1)]),
            (4, ["O'Neil", "Acme"], []),
            (5, None, None),
        ],
        "upload_id long, brands array<string>, csv_files array<struct<url:string, filename:string, size:long>>",
    ).withColumn("uploaded_at", F.lit("2024-01-01 00:00:00").cast("timestamp_ntz"))


def test_files_of_a_batch_are_parsed_one_at_a_time():
    batch = pd.DataFrame({"file_id": [1, 2, 3], "upload_id": [1, 2, 3], "content": [b"day\n1\n", b"", b"day\n2\n3\n"]})
    assert [len(records) for records in X._parse_batches(iter([batch]))] == [1, 1, 2]
