"""Sales exports that arrive as raw CSV bytes.

Rules for one file:

* text is UTF-8 when every byte sequence is valid UTF-8, else the *whole* file is ISO-8859-1,
  so one bad byte turns the file's valid multi-byte characters into pairs of Latin-1 letters;
* a leading UTF-8 byte-order mark is removed;
* records end at CRLF or LF outside quotes, blank records are skipped, fields are separated by
  commas, and a quoted field may hold commas, line breaks and ``""`` for one quote;
* the first record is the header; values are not trimmed and missing-value tokens become null;
* a record with fewer fields than the header is padded with nulls, one with more rejects the
  whole file;
* columns are bound by header name, never by position.

The encoding test runs in the JVM. Splitting a file into records needs a quote-aware scan that
Spark's built-in functions cannot express on a binary column, so each file is parsed by a small
Python helper inside ``mapInPandas``: the files are spread over tasks, and each task parses its
own files with the standard ``csv`` module.
"""

from __future__ import annotations

import csv
import io
import re
import sys
from collections.abc import Iterator

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cohortlens.functions import present

UTF8_BOM = b"\xef\xbb\xbf"
SALES_COLUMNS = ["order_id", "day", "customer_email", "product_title", "total_sales"]

PARSED_SCHEMA = (
    "file_id long, upload_id long, accepted boolean, reason string, row_num long, "
    "header array<string>, fields array<string>"
)


def encoding_of(export_files: DataFrame) -> DataFrame:
    """Per file: ``encoding`` ('UTF-8' or 'ISO-8859-1') and ``has_bom``."""
    content = F.col("content")
    valid = F.is_valid_utf8(content.cast("string"))
    return export_files.select(
        "file_id",
        F.when(valid, F.lit("UTF-8")).otherwise(F.lit("ISO-8859-1")).alias("encoding"),
        (F.substring(content, 1, 3) == F.lit(UTF8_BOM)).alias("has_bom"),
    )


def decode_export(content: bytes) -> str:
    """Text of a file: UTF-8 when all of it is valid, else all of it as ISO-8859-1; no BOM."""
    if content.startswith(UTF8_BOM):
        content = content[len(UTF8_BOM):]
    try:
        return content.decode("utf-8")
    except UnicodeDecodeError:
        return content.decode("iso-8859-1")


def csv_records(text: str) -> Iterator[list[str]]:
    """CSV records of ``text``. Only LF and CRLF end a record: a lone CR is part of its field.

    The ``csv`` module ends records at a lone CR, so an unused character stands in for it.
    """
    csv.field_size_limit(sys.maxsize)  # fields of any length
    if not re.search("\r(?!\n)", text):
        yield from csv.reader(io.StringIO(text, newline=""), strict=False)
        return
    stand_in = next(c for c in map(chr, range(0xE000, 0x110000)) if c not in text)
    for record in csv.reader(io.StringIO(re.sub("\r(?!\n)", stand_in, text), newline=""), strict=False):
        yield [field.replace(stand_in, "\r") for field in record]


def parse_export(file_id: int, upload_id: int, content: bytes) -> list[dict]:
    """Records of one file, or a single rejection row with the reason."""

    def rejected(reason: str) -> list[dict]:
        return [dict(file_id=file_id, upload_id=upload_id, accepted=False, reason=reason,
                     row_num=None, header=None, fields=None)]

    try:
        records = [r for r in csv_records(decode_export(content)) if r]
    except csv.Error as e:
        return rejected(f"malformed CSV: {e}")
    if not records:
        return rejected("no header record")
    header = records[0]
    out = []
    for i, rec in enumerate(records[1:], start=1):
        if len(rec) > len(header):
            return rejected(f"record {i} has {len(rec)} fields, header has {len(header)}")
        fields = rec + [None] * (len(header) - len(rec))
        out.append(dict(file_id=file_id, upload_id=upload_id, accepted=True, reason=None,
                        row_num=i, header=header, fields=fields))
    if not out:
        out.append(dict(file_id=file_id, upload_id=upload_id, accepted=True, reason=None,
                        row_num=None, header=header, fields=None))
    return out


def _parse_batches(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """Parsed records file by file: a batch may bring thousands of files, whose records would not fit in memory."""
    columns = ["file_id", "upload_id", "accepted", "reason", "row_num", "header", "fields"]
    for batch in batches:
        for file_id, upload_id, content in zip(batch["file_id"], batch["upload_id"], batch["content"]):
            yield pd.DataFrame(parse_export(int(file_id), int(upload_id), bytes(content)), columns=columns)


def parse_export_files(export_files: DataFrame) -> DataFrame:
    """One row per data record of each accepted file (``header`` and ``fields`` aligned), one
    row with ``accepted`` false and a ``reason`` per rejected file, and one row without a
    record for an accepted file with a header only."""
    files = export_files.select("file_id", "upload_id", "content")
    return files.mapInPandas(_parse_batches, PARSED_SCHEMA)


def sales_csv_scan(parsed: DataFrame) -> DataFrame:
    """Long form of accepted records: one row per (file, record, header field) with its value."""
    records = parsed.filter(F.col("accepted") & F.col("row_num").isNotNull())
    cell = F.explode(F.arrays_zip(F.col("header").alias("field"), F.col("fields").alias("value")))
    return records.select("file_id", "row_num", cell.alias("c")).select(
        "file_id", "row_num", F.col("c.field").alias("field"), present(F.col("c.value")).alias("value")
    )


def quarantined_files(parsed: DataFrame) -> DataFrame:
    """Rejected files with the reason."""
    return parsed.filter(~F.col("accepted")).select("file_id", "upload_id", "reason")


def file_sales_lines(parsed: DataFrame) -> DataFrame:
    """Accepted records as sales lines bound by header name; absent columns are null.

    Where a header repeats a name, its first column counts.
    """
    records = parsed.filter(F.col("accepted") & F.col("row_num").isNotNull())

    def column(name: str):
        return F.get("fields", (F.array_position("header", name) - 1).cast("int"))

    return records.select(
        "upload_id",
        "row_num",
        *[present(column(c)).alias(c) for c in SALES_COLUMNS],
    )


def check_sales_columns(parsed: DataFrame) -> None:
    """Fail when a sales column is absent from the header of every accepted file."""
    held = [F.coalesce(F.bool_or(F.array_contains("header", c)), F.lit(True)).alias(c) for c in SALES_COLUMNS]
    found = parsed.filter("accepted").agg(*held).first()
    missing = [c for c in SALES_COLUMNS if not found[c]]
    if missing:
        raise ValueError(f"sales columns absent from every accepted file: {', '.join(missing)}")
