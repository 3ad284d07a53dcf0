"""Jobs that count the customers of brands, over a data folder.

Lines are reduced to one row per upload, customer and month before brands are attached, so a line is read once
however many brands select its upload. Brands whose exports cannot be loaded are left out and listed in
``failures`` below the job's folder.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cohortlens.operators.audience import active_customers, month_number, shared_customers
from cohortlens.operators.lines import kept_lines, report_lines, typed_lines
from cohortlens.plans.reconciliation import loadable_brands
from cohortlens.plans.service import job_folder
from cohortlens.sources import tables
from cohortlens.sources.exports import union_sales_exports


def _purchases(spark: SparkSession, root: str, job: str) -> tuple[DataFrame, DataFrame]:
    """Uploads of brands that load, and per upload, customer and month the ``first`` sale time."""
    inputs = (read(spark, root) for read in (tables.brands, tables.uploads, tables.export_files))
    folder = job_folder(spark, job, root)
    sound, parsed = loadable_brands(*inputs, folder)
    lines = union_sales_exports(tables.export_lines(spark, root), parsed)
    wanted = report_lines(kept_lines(typed_lines(lines)))
    monthly = wanted.groupBy("upload_id", "customer_email", month_number("sale_day").alias("month"))
    monthly.agg(F.min("sale_day").alias("first")).write.mode("overwrite").parquet(f"{folder}/purchases")
    return sound.select("brand_id", "upload_id"), spark.read.parquet(f"{folder}/purchases")


def active_customers_by_period(spark: SparkSession, root: str) -> DataFrame:
    """Customers of each brand, and of all brands together, in the last 1, 3 and 12 months of every month."""
    sound, purchases = _purchases(spark, root, "active_customers_by_period")
    by_brand = purchases.join(sound, "upload_id").select(F.col("brand_id").cast("string").alias("scope"), "customer_email", "month")
    everyone = purchases.join(sound, "upload_id", "left_semi").select(F.lit("all").alias("scope"), "customer_email", "month")
    return active_customers(by_brand.unionByName(everyone), "scope", "customer_email")


def brand_customer_overlap(spark: SparkSession, root: str) -> DataFrame:
    """Customers that each two brands share, and how many of them bought at the first one earlier."""
    sound, purchases = _purchases(spark, root, "brand_customer_overlap")
    firsts = purchases.join(sound, "upload_id").groupBy("brand_id", "customer_email").agg(F.min("first").alias("first"))
    return shared_customers(firsts, "brand_id", "customer_email")
