"""Parquet tables of a data folder.

Each table is one Parquet dataset named ``<name>.parquet`` under a root folder. Jobs read only
the columns they use; Spark prunes the rest at the scan.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

EXPORT_LINE_COLUMNS = [
    "upload_id",
    "row_num",
    "order_id",
    "day",
    "customer_email",
    "product_title",
    "total_sales",
]


def read_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    """The table ``name`` under the folder ``root``."""
    return spark.read.parquet(f"{root.rstrip('/')}/{name}.parquet")


def export_lines(spark: SparkSession, root: str) -> DataFrame:
    """Sales export rows as loaded, with the columns the cohort jobs use."""
    return read_table(spark, root, "export_lines").select(*EXPORT_LINE_COLUMNS)


def uploads(spark: SparkSession, root: str) -> DataFrame:
    """The upload catalog: brands tags, attachments and upload time."""
    return read_table(spark, root, "uploads")


def export_files(spark: SparkSession, root: str) -> DataFrame:
    """Exports that arrived as raw CSV bytes."""
    return read_table(spark, root, "export_files")


def brands(spark: SparkSession, root: str) -> DataFrame:
    """The brand table."""
    return read_table(spark, root, "brands")


def report_requests(spark: SparkSession, root: str) -> DataFrame:
    """Requests for a brand's reports."""
    return read_table(spark, root, "report_requests")
