"""Loading exports from a folder of CSV files that holds one file for each attachment url.

A file's name is the SHA-256 of its url, so that files of equal names from different places stay apart and
any url can be stored. Whatever downloads the attachments stores them under :func:`stored_name`.
"""

from __future__ import annotations

import hashlib

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cohortlens.sources.catalog import upload_first_attachment
from cohortlens.sources.export_files import file_sales_lines, parse_export_files, quarantined_files


def stored_name(url: str) -> str:
    """Name of the file that holds what ``url`` points to."""
    return hashlib.sha256(url.encode()).hexdigest() + ".csv"


def load_attachments(spark: SparkSession, uploads: DataFrame, folder: str, out_folder: str) -> DataFrame:
    """Sales lines of every upload whose first attachment is in ``folder``, each read once.

    Uploads that share a url get the same lines. Written below ``out_folder``: ``lines``, which are returned;
    ``missing``, uploads with a url whose file is not there; and ``quarantine``, uploads whose file was
    rejected, with the reason. Uploads without an attachment or url are in neither, and files that no upload
    names are not read.
    """
    named = upload_first_attachment(uploads).where("url is not null").select(
        "upload_id", "url", F.concat(F.sha2("url", 256), F.lit(".csv")).alias("name")
    )
    # Files go by the first upload that names them.
    wanted = named.groupBy("name").agg(F.min("upload_id").alias("file_id"))
    files = spark.read.format("binaryFile").option("pathGlobFilter", "*.csv").load(folder)
    stored = files.withColumn("name", F.substring_index("path", "/", -1))
    exports = stored.join(wanted, "name").select("file_id", F.col("file_id").alias("upload_id"), "content")
    parse_export_files(exports).write.mode("overwrite").parquet(f"{out_folder}/parsed")
    parsed = spark.read.parquet(f"{out_folder}/parsed")
    owners = named.join(wanted, "name").select("upload_id", "url", "file_id")

    there = stored.select("name")
    named.join(there, "name", "left_anti").select("upload_id", "url").write.mode("overwrite").parquet(f"{out_folder}/missing")
    rejected = quarantined_files(parsed).select("file_id", "reason")
    owners.join(rejected, "file_id").select("upload_id", "url", "reason").write.mode("overwrite").parquet(f"{out_folder}/quarantine")
    lines = file_sales_lines(parsed).withColumnRenamed("upload_id", "file_id").join(owners.select("upload_id", "file_id"), "file_id")
    columns = ["upload_id", *(c for c in file_sales_lines(parsed).columns if c != "upload_id")]
    lines.select(columns).write.mode("overwrite").parquet(f"{out_folder}/lines")
    return spark.read.parquet(f"{out_folder}/lines")
