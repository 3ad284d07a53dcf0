"""Report bundles: one brand, every brand, and a table of report requests.

A bundle is the six cohort reports of one brand plus a manifest describing them. Output of a
run goes under one folder:

* ``reports/``: the long report rows, written first as a Parquet table; everything else is
  rendered from it, so the cohort computation runs once and survives lost executors;
* ``files/``: each report matrix as one CSV file under its manifest name, header first; with several
  runs, in a folder ``<key>=...`` per run;
* ``manifest/``: six rows per bundle, written after all report files;
* for request serving, ``outcomes/``: one row per served request with the run that served it, appended
  last, which is what a restart reads to skip requests already served.

Every write replaces the partitions it writes, so rerunning a stopped run replaces its partial
output instead of duplicating it.
"""

from __future__ import annotations

import datetime as dt
import hashlib
import re
import uuid

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from cohortlens.functions.days import wall_clock
from cohortlens.operators.model import CohortModel
from cohortlens.operators.reports import REPORT_TYPES, cohort_cells_long
from cohortlens.operators.customers import COHORT_TYPES
from cohortlens.plans.brands import (
    file_name_column,
    render_report_records,
    scope_status,
    scoped_lines,
    scoped_reports,
)
from cohortlens.session import checkpoint_dir, path_exists, publish_files
from cohortlens.sources import tables
from cohortlens.sources.catalog import name_upload_matches
from cohortlens.sources.exports import BrandLoadError

DEFAULT_BRAND_NAME = "Halden & Pike"
DEFAULT_BRAND_ID = "1"
DEFAULT_RUN_TS = dt.datetime(2025, 1, 15, 8, 30, 0)
DEFAULT_STOP = dt.datetime(2025, 2, 15)
REPORT_COLUMNS = ["cohort_type", "report_type", "cohort", "cohort_size", "months_since_first_purchase", "value"]
MANIFEST_COLUMNS = ["report_type", "cohort_type", "start_date", "end_date", "brand_id", "file_name"]


def job_folder(spark: SparkSession, job: str, *parts: str) -> str:
    """A folder for a job's output under the shared checkpoint folder, one per input."""
    tag = hashlib.sha1("\x00".join(parts).encode()).hexdigest()[:16]
    return f"{checkpoint_dir(spark)}/{job}/{tag}"


def _safe(text: str) -> str:
    return re.sub(r"[^A-Za-z0-9_.-]", "_", text)


def _report_pairs():
    """The six (report_type, cohort_type) pairs in delivery order."""
    return F.array(*[
        F.struct(F.lit(r).alias("report_type"), F.lit(t).alias("cohort_type"))
        for t in COHORT_TYPES
        for r in REPORT_TYPES
    ])


def manifest_rows(runs: DataFrame, keys: list[str], brand_text: str = "brand_id") -> DataFrame:
    """Six manifest rows per run in ``runs`` (keys, ``start_date``, ``end_date``, ``run_ts`` and
    the echoed brand id text in ``brand_text``)."""
    return runs.select(
        *keys, "start_date", "end_date", F.col(brand_text).alias("_brand_text"), "run_ts", F.inline(_report_pairs())
    ).select(
        *keys,
        "report_type",
        "cohort_type",
        "start_date",
        "end_date",
        *([] if "brand_id" in keys else [F.col("_brand_text").alias("brand_id")]),
        file_name_column(F.col("report_type"), F.col("cohort_type"), F.col("run_ts")).alias("file_name"),
    )


def write_report_files(reports: DataFrame, runs: DataFrame, keys: list[str], folder: str) -> None:
    """Write each report matrix of each run as one CSV file under ``folder``.

    ``runs`` gives each key its ``run_ts`` (one row per key); without keys it has one row for all reports.
    One task writes one file: the header, then cohorts in order, each record ended by a line feed.
    """
    spark = reports.sparkSession
    records, times = render_report_records(reports, keys), runs.select(*keys, "run_ts")
    timed = records.join(times, keys) if keys else records.withColumn("run_ts", wall_clock(times.first()["run_ts"]))
    named = timed.withColumn(
        "file_name", file_name_column(F.col("report_type"), F.col("cohort_type"), F.col("run_ts"))
    )
    staged = f"{checkpoint_dir(spark)}/stages/{uuid.uuid4().hex}/files"
    (
        named.repartition(*keys, "file_name")
        .sortWithinPartitions(*keys, "file_name", "record_kind", "cohort")
        .select(*keys, "file_name", "record")
        .write.partitionBy(*keys, "file_name")
        .text(staged)
    )
    publish_files(spark, staged, folder)


# Requests whose files one task writes; the text of a report is shuffled once for all of them.
REQUESTS_PER_TASK = 50


def write_requested_files(reports: DataFrame, runs: DataFrame, folder: str) -> None:
    """Write the report files of each request in ``runs`` (request_id, scope, run_ts) under ``folder``.

    Many requests may ask for one brand, so a report is rendered once per ``scope``, as the text of its file.
    """
    spark = reports.sparkSession
    staged = f"{checkpoint_dir(spark)}/stages/{uuid.uuid4().hex}"
    records = F.array_sort(F.collect_list(F.struct("record_kind", "cohort", "record")))
    texts = render_report_records(reports, ["scope"]).groupBy("scope", "report_type", "cohort_type").agg(
        F.array_join(records["record"], "\n").alias("text")
    )
    texts.write.parquet(f"{staged}/texts")
    turn = F.row_number().over(Window.partitionBy("scope").orderBy("request_id"))
    numbered = runs.select("scope", "request_id", "run_ts", F.floor(turn / REQUESTS_PER_TASK).alias("part"))
    parts = numbered.groupBy("scope", "part").agg(F.collect_list(F.struct("request_id", "run_ts")).alias("asked"))
    parts.write.parquet(f"{staged}/parts")
    parts = spark.read.parquet(f"{staged}/parts")
    tasks = max(1, parts.count()) * len(REPORT_TYPES) * len(COHORT_TYPES)
    (
        spark.read.parquet(f"{staged}/texts")
        .join(parts, "scope")
        .repartition(tasks, "scope", "part", "report_type", "cohort_type")
        .select("report_type", "cohort_type", "text", F.inline("asked"))
        .select("request_id", file_name_column(F.col("report_type"), F.col("cohort_type"), F.col("run_ts")).alias("file_name"), "text")
        .write.partitionBy("request_id", "file_name")
        .option("mapreduce.fileoutputcommitter.algorithm.version", "2")  # tasks put files in place, not the driver
        .text(f"{staged}/files")
    )
    publish_files(spark, f"{staged}/files", folder)


# A CSV record: text without line feeds, and quoted fields that may hold them.
RECORD = r'((?:[^"\n]++|"[^"]*+")*+)\n'


def read_report_files(spark: SparkSession, folder: str) -> DataFrame:
    """The records of the report files in ``folder``: ``file_name``, ``record_num`` (0 is the header), ``record``."""
    files = spark.read.format("binaryFile").option("pathGlobFilter", "*.csv").load(folder)
    records = F.regexp_extract_all(F.col("content").cast("string"), F.lit(RECORD), F.lit(1))
    found = files.select(F.substring_index("path", "/", -1).alias("file_name"), F.posexplode(records).alias("record_num", "record"))
    return found.withColumn("record_num", F.col("record_num").cast("long"))


def run_bundles(
    spark: SparkSession,
    names: DataFrame,
    scope: str,
    uploads: DataFrame,
    export_lines: DataFrame,
    export_files: DataFrame,
    stage_folder: str,
) -> tuple[DataFrame, DataFrame]:
    """(status per scope, long reports per successful scope) for a table of (scope, brand_name).

    The status table and the cohort cells are written under ``stage_folder`` as they are
    computed; the returned DataFrames read from there.
    """
    matches = name_upload_matches(names, scope, uploads)
    lines, parsed = scoped_lines(matches, scope, export_lines, export_files, stage_folder)
    model = CohortModel(lines, COHORT_TYPES, (scope,), stage_folder=stage_folder)
    status = scope_status(names, scope, matches, parsed, model)
    status.write.mode("overwrite").parquet(f"{stage_folder}/status")
    status = spark.read.parquet(f"{stage_folder}/status")
    reports = scoped_reports(model, scope, status.filter("ok"))
    return status, reports


# One brand -------------------------------------------------------------------------------


def bundle_folder(out_folder: str, brand_name: str, brand_id: str, run_ts: dt.datetime) -> str:
    """Where a brand's bundle goes: ``<brand_id>_<brand_name>_<run time>`` in ``out_folder``."""
    return f"{out_folder.rstrip('/')}/{_safe(brand_id)}_{_safe(brand_name)}_{run_ts:%Y%m%d_%H%M%S}"


def cohort_report_bundle(
    spark: SparkSession,
    uploads: DataFrame,
    export_lines: DataFrame,
    export_files: DataFrame,
    out_folder: str,
    brand_name: str = DEFAULT_BRAND_NAME,
    brand_id: str = DEFAULT_BRAND_ID,
    run_ts: dt.datetime = DEFAULT_RUN_TS,
) -> DataFrame:
    """Build, write and return one brand's six reports; raise :class:`BrandLoadError` on failure.

    Output goes to :func:`bundle_folder`, which a failed run does not create: intermediate tables stay
    below the checkpoint folder. Returns the long report rows read back from the written table.
    """
    names = spark.createDataFrame([("brand", brand_name)], "scope string, brand_name string")
    run = bundle_folder(out_folder, brand_name, brand_id, run_ts)
    stage = f"{checkpoint_dir(spark)}/stages/{uuid.uuid4().hex}"
    status, reports = run_bundles(spark, names, "scope", uploads, export_lines, export_files, stage)
    row = status.collect()[0]
    if not row["ok"]:
        raise BrandLoadError(row["error"])
    reports.write.mode("overwrite").parquet(f"{run}/reports")
    stored = spark.read.parquet(f"{run}/reports")
    meta = spark.createDataFrame(
        [("brand", row["start_date"], row["end_date"], brand_id, run_ts)],
        "scope string, start_date string, end_date string, brand_id string, run_ts timestamp_ntz",
    )
    write_report_files(stored, meta, [], f"{run}/files")
    manifest_rows(meta, ["scope"]).drop("scope").write.mode("overwrite").parquet(f"{run}/manifest")
    return stored.select(*REPORT_COLUMNS)


def report_manifest(
    spark: SparkSession,
    uploads: DataFrame,
    export_lines: DataFrame,
    export_files: DataFrame,
    brand_name: str = DEFAULT_BRAND_NAME,
    brand_id: str = DEFAULT_BRAND_ID,
    run_ts: dt.datetime = DEFAULT_RUN_TS,
) -> DataFrame:
    """The six manifest rows of a brand's run; raises :class:`BrandLoadError` when it fails."""
    names = spark.createDataFrame([("brand", brand_name)], "scope string, brand_name string")
    matches = name_upload_matches(names, "scope", uploads)
    lines, parsed = scoped_lines(matches, "scope", export_lines, export_files)
    model = CohortModel(lines, COHORT_TYPES, ("scope",))
    status = scope_status(names, "scope", matches, parsed, model)
    row = status.collect()[0]
    if not row["ok"]:
        raise BrandLoadError(row["error"])
    meta = spark.createDataFrame(
        [("brand", row["start_date"], row["end_date"], brand_id, run_ts)],
        "scope string, start_date string, end_date string, brand_id string, run_ts timestamp_ntz",
    )
    return manifest_rows(meta, ["scope"]).select(*MANIFEST_COLUMNS)


# Every brand -----------------------------------------------------------------------------


def all_brands_cohort_reports(
    spark: SparkSession,
    brands: DataFrame,
    uploads: DataFrame,
    export_lines: DataFrame,
    export_files: DataFrame,
    out_folder: str,
    run_ts: dt.datetime = DEFAULT_RUN_TS,
) -> DataFrame:
    """Six reports for every brand of the brand table in one job.

    Writes ``failures/`` (brand_id, brand_name, error), then per successful brand its report
    files and manifest rows (partitioned by ``brand_id``). Returns the long report rows of the
    successful brands, tagged with ``brand_id``.
    """
    out = out_folder.rstrip("/")
    names = brands.select("brand_id", "brand_name")
    status, reports = run_bundles(spark, names, "brand_id", uploads, export_lines, export_files, f"{out}/stage")
    status.filter(~F.col("ok")).join(names, "brand_id").select("brand_id", "brand_name", "error").write.mode(
        "overwrite"
    ).parquet(f"{out}/failures")
    reports.write.mode("overwrite").parquet(f"{out}/reports")
    stored = spark.read.parquet(f"{out}/reports")
    runs = status.filter("ok").select(
        "brand_id",
        "start_date",
        "end_date",
        F.col("brand_id").cast("string").alias("brand_text"),
        wall_clock(run_ts).alias("run_ts"),
    )
    write_report_files(stored, runs, ["brand_id"], f"{out}/files")
    manifest_rows(runs, ["brand_id"], "brand_text").write.mode("overwrite").partitionBy("brand_id").parquet(
        f"{out}/manifest"
    )
    return stored.select("brand_id", *REPORT_COLUMNS)


# Report requests -------------------------------------------------------------------------

NO_BRAND_NAME = "Brand name not specified"
NO_BRAND_ID = "Brand ID not specified"


def validate_report_request(requests: DataFrame) -> DataFrame:
    """Per request: ``valid`` and the error of an invalid one. White space is not stripped."""
    def unset(c):
        return F.col(c).isNull() | (F.col(c) == "")

    error = F.when(unset("brand_name"), F.lit(NO_BRAND_NAME)).when(unset("brand_id"), F.lit(NO_BRAND_ID))
    return requests.select("request_id", error.isNull().alias("valid"), error.alias("error"))


def serve_report_requests(
    spark: SparkSession,
    requests: DataFrame,
    uploads: DataFrame,
    export_lines: DataFrame,
    export_files: DataFrame,
    out_folder: str,
) -> DataFrame:
    """Serve every request without a recorded outcome; return the outcome of every request.

    All pending requests are served in one job: each distinct requested brand name is one scope,
    computed once however many requests ask for it. Each successful request gets its six report
    files and manifest rows under its request id, with its ``requested_at`` as the run time.
    Outcomes (``request_id``, ``status_code``, ``error``, ``run``) are appended last; ``run`` counts the calls
    that recorded any, from 1.
    """
    out = out_folder.rstrip("/")
    outcomes_path = f"{out}/outcomes"
    done = spark.read.parquet(outcomes_path) if path_exists(spark, outcomes_path) else None
    run = 1 if done is None else 1 + done.agg(F.max("run")).first()[0]
    pending = requests if done is None else requests.join(done.select("request_id"), "request_id", "left_anti")
    if pending.isEmpty() and done is not None:
        return done.select("request_id", "status_code", "error")
    checked = pending.join(validate_report_request(pending), "request_id")
    valid = checked.filter("valid").drop("valid", "error")
    names = valid.select(F.col("brand_name").alias("scope"), "brand_name").distinct()
    status, reports = run_bundles(spark, names, "scope", uploads, export_lines, export_files, f"{out}/stage")

    served = valid.join(status, valid.brand_name == status.scope, "left")
    runs = served.filter("ok").select(
        "request_id", "scope", "start_date", "end_date", "brand_id",
        F.col("requested_at").cast("timestamp_ntz").alias("run_ts"),
    )
    write_requested_files(reports, runs, f"{out}/files")
    tasks = 1 + runs.count() // REQUESTS_PER_TASK
    manifest_rows(runs, ["request_id"]).repartition(tasks, "request_id").write.mode("overwrite").option(
        "partitionOverwriteMode", "dynamic"
    ).partitionBy("request_id").parquet(f"{out}/manifest")

    invalid = checked.filter(~F.col("valid")).select(
        "request_id", F.lit(400).alias("status_code"), "error"
    )
    answered = served.select(
        "request_id",
        F.when(F.col("ok"), F.lit(200)).otherwise(F.lit(400)).alias("status_code"),
        F.when(F.col("ok"), F.lit(None).cast("string")).otherwise(F.coalesce(F.col("error"), F.lit("failed"))).alias("error"),
    )
    invalid.unionByName(answered).withColumn("run", F.lit(run)).write.mode("append").parquet(outcomes_path)
    return spark.read.parquet(outcomes_path).select("request_id", "status_code", "error")


def request_outcomes(spark: SparkSession, out_folder: str) -> DataFrame:
    """What is stored for each served request: its status, the run that served it, its outcomes and report files."""
    out = out_folder.rstrip("/")
    outcomes = spark.read.parquet(f"{out}/outcomes").groupBy("request_id").agg(
        F.min("status_code").alias("status_code"), F.min("run").alias("run"), F.count("*").alias("outcomes")
    )
    if not path_exists(spark, f"{out}/files"):
        return outcomes.withColumn("report_files", F.lit(0).cast("long"))
    listed = spark.read.format("binaryFile").option("recursiveFileLookup", "true").load(f"{out}/files").select("path")
    request = F.regexp_extract("path", "/request_id=([0-9-]+)/[^/]+$", 1).cast("long")
    files = listed.groupBy(request.alias("request_id")).agg(F.count("*").alias("report_files"))
    return outcomes.join(files, "request_id", "left").fillna(0, ["report_files"])


# Report files of a whole history ----------------------------------------------------------


def report_csv_sink(spark: SparkSession, root: str, run_ts: dt.datetime = DEFAULT_RUN_TS) -> DataFrame:
    """Write the six reports of a data folder's whole sales history as CSV files, then return their records.

    Files go under the checkpoint folder; each is ``cohort``, ``cohort_size`` and one column per
    offset of that report, cohorts in order. See :func:`read_report_files` for the columns.
    """
    from cohortlens.plans.history import history_model

    out = job_folder(spark, "report_csv_sink", root, run_ts.isoformat())
    model = history_model(spark, root, staged=True)
    runs = spark.createDataFrame([(run_ts,)], "run_ts timestamp_ntz")
    write_report_files(cohort_cells_long(model.cells, model.sizes), runs, [], f"{out}/files")
    return read_report_files(spark, f"{out}/files")


# Jobs over a data folder ------------------------------------------------------------------


def _inputs(spark: SparkSession, root: str):
    return tables.uploads(spark, root), tables.export_lines(spark, root), tables.export_files(spark, root)


def cohort_report_bundle_job(spark: SparkSession, root: str) -> DataFrame:
    """The default brand's bundle over a data folder, written under the checkpoint folder."""
    return cohort_report_bundle(spark, *_inputs(spark, root), job_folder(spark, "cohort_report_bundle", root))


def report_manifest_job(spark: SparkSession, root: str) -> DataFrame:
    """The default brand's manifest over a data folder."""
    return report_manifest(spark, *_inputs(spark, root))


def all_brands_cohort_reports_job(spark: SparkSession, root: str) -> DataFrame:
    """Every brand's bundle over a data folder, written under the checkpoint folder."""
    return all_brands_cohort_reports(
        spark, tables.brands(spark, root), *_inputs(spark, root), job_folder(spark, "all_brands_cohort_reports", root)
    )


def validate_report_request_job(spark: SparkSession, root: str) -> DataFrame:
    """Validation of every request of a data folder."""
    return validate_report_request(tables.report_requests(spark, root))


def serve_report_requests_job(spark: SparkSession, root: str) -> DataFrame:
    """Serve the request table of a data folder, outputs under the checkpoint folder."""
    return serve_report_requests(
        spark, tables.report_requests(spark, root), *_inputs(spark, root), job_folder(spark, "serve_report_requests", root)
    )


def cohort_report_files(
    spark: SparkSession,
    root: str,
    brand_name: str = DEFAULT_BRAND_NAME,
    brand_id: str = DEFAULT_BRAND_ID,
    run_ts: dt.datetime = DEFAULT_RUN_TS,
) -> DataFrame:
    """Write one brand's bundle over a data folder, and return its six report files record by record."""
    out = job_folder(spark, "cohort_report_files", root)
    cohort_report_bundle(spark, *_inputs(spark, root), out, brand_name, brand_id, run_ts)
    return read_report_files(spark, f"{bundle_folder(out, brand_name, brand_id, run_ts)}/files")


def request_outcomes_after_restart(spark: SparkSession, root: str, stop_at: dt.datetime = DEFAULT_STOP) -> DataFrame:
    """Serve the requests of a data folder made before ``stop_at``, then all that are left, and return what is stored."""
    out = job_folder(spark, "request_outcomes_after_restart", root, uuid.uuid4().hex)
    requests = tables.report_requests(spark, root)
    for part in (requests.where(F.col("requested_at").cast("timestamp_ntz") < wall_clock(stop_at)), requests):
        serve_report_requests(spark, part, *_inputs(spark, root), out)
    return request_outcomes(spark, out)
