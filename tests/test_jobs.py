"""Bundles, request serving, incremental refresh, restatement and streaming on the small tables.

Each job is compared with the reference SQL of the history jobs, run by DuckDB over the same
tables (or over a view restricted to the lines the job should see).
"""

import datetime as dt
import glob
import os

import pandas as pd
import pytest
from pyspark.sql import functions as F

from cohortlens.plans import history, service
from cohortlens.sources import tables
from tests.support import assert_same_rows, data_root, duck_views


@pytest.fixture(scope="module")
def root():
    return data_root("sf0.001")


@pytest.fixture(scope="module")
def con(root):
    return duck_views(root)


def _lines_view(lines: pd.DataFrame):
    """A DuckDB connection with ``lines`` as its export_lines view."""
    import duckdb

    sub = duckdb.connect()
    sub.register("_lines", lines)
    sub.execute("CREATE VIEW export_lines AS SELECT * FROM _lines")
    return sub


def _restricted(con, where: str):
    """A DuckDB connection whose export_lines view holds only the lines matching ``where``."""
    return _lines_view(con.execute(f"SELECT * FROM export_lines WHERE {where}").fetchdf())


def test_serving_requests_twice_serves_each_once(spark, root, scratch_dir):
    out = os.path.join(scratch_dir, "serve")
    requests = tables.report_requests(spark, root)
    args = (tables.uploads(spark, root), tables.export_lines(spark, root), tables.export_files(spark, root), out)
    first = {r["request_id"]: (r["status_code"], r["error"]) for r in service.serve_report_requests(spark, requests, *args).collect()}
    second = service.serve_report_requests(spark, requests, *args)
    assert second.count() == requests.count() == len(first)
    checks = {r["request_id"]: r for r in service.validate_report_request(requests).collect()}
    for rid, (code, error) in first.items():
        if not checks[rid]["valid"]:
            assert (code, error) == (400, checks[rid]["error"])
        else:
            assert (code == 200) == (error is None)


def test_approximate_sizes_are_within_five_percent(spark, root):
    exact = {(r["cohort_type"], r["cohort"]): r["cohort_size"] for r in history.cohort_sizes(spark, root).collect()}
    approx = {(r["cohort_type"], r["cohort"]): r["cohort_size_estimate"] for r in history.approx_cohort_sizes(spark, root).collect()}
    assert set(exact) == set(approx)
    assert all(abs(approx[k] - v) <= 0.05 * v for k, v in exact.items())


def test_approximate_repeat_rates_keep_exact_cells(spark, root):
    exact = {(r["cohort"], r["months_since_first_purchase"]): r["value"] for r in history.repeat_rate_report_by_month(spark, root).collect()}
    approx = {(r["cohort"], r["months_since_first_purchase"]): r["value"] for r in history.approx_repeat_rate_report_by_month(spark, root).collect()}
    assert set(exact) == set(approx)
    for k, v in exact.items():
        if v is None or v == 0:
            assert approx[k] == v
        else:
            assert abs(approx[k] - v) <= 0.05 * v


def test_report_files_of_the_whole_history(spark, root):
    from cohortlens.plans import service as svc

    lines = svc.report_csv_sink(spark, root).collect()
    names = {r["file_name"] for r in lines}
    assert names == {f"{r}_{t}_20250115_083000.csv" for r in ("LTV", "Revenue", "Repeat Purchase Rate") for t in ("Month", "First Product Purchased")}
    long = history.cohort_cells_long(spark, root)
    for name in names:
        report_type, cohort_type = name.rsplit("_", 2)[0].split("_", 1)
        rows = [r["record"] for r in lines if r["file_name"] == name]
        headers = [r["record_num"] for r in lines if r["file_name"] == name and r["record"].startswith("cohort,cohort_size")]
        assert headers == [0]
        cohorts = long.filter((F.col("report_type") == report_type) & (F.col("cohort_type") == cohort_type)).select("cohort").distinct().count()
        assert len(rows) == cohorts + 1


def test_all_brands_equals_single_brand_bundles(spark, root, scratch_dir):
    uploads, lines, files = tables.uploads(spark, root), tables.export_lines(spark, root), tables.export_files(spark, root)
    brands = tables.brands(spark, root)
    out = os.path.join(scratch_dir, "all")
    every = service.all_brands_cohort_reports(spark, brands, uploads, lines, files, out)
    reported_ids = sorted(r["brand_id"] for r in every.select("brand_id").distinct().collect())
    assert reported_ids
    target = brands.filter(F.col("brand_id") == reported_ids[-1]).collect()[0]
    mine = every.filter(F.col("brand_id") == target["brand_id"]).drop("brand_id").toPandas()
    alone = service.cohort_report_bundle(
        spark, uploads, lines, files, os.path.join(scratch_dir, "alone"), brand_name=target["brand_name"], brand_id=str(target["brand_id"])
    ).toPandas()
    assert len(alone) > 0
    assert_same_rows(mine, alone)
    failures = {r["brand_name"]: r["error"] for r in spark.read.parquet(os.path.join(out, "failures")).collect()}
    assert "attachment" in failures["Tovmark Outlet"]
    reported = {r["brand_id"] for r in every.select("brand_id").distinct().collect()}
    failed_ids = {r["brand_id"] for r in spark.read.parquet(os.path.join(out, "failures")).collect()}
    assert not reported & failed_ids
    manifest = spark.read.parquet(os.path.join(out, "manifest"))
    assert manifest.groupBy("brand_id").count().filter("count != 6").count() == 0
    assert {r["brand_id"] for r in manifest.select("brand_id").distinct().collect()} == reported


def test_served_requests_get_six_files_and_a_manifest(spark, root, scratch_dir):
    out = os.path.join(scratch_dir, "served")
    requests = tables.report_requests(spark, root)
    outcomes = service.serve_report_requests(
        spark, requests, tables.uploads(spark, root), tables.export_lines(spark, root), tables.export_files(spark, root), out
    ).collect()
    ok = [r["request_id"] for r in outcomes if r["status_code"] == 200]
    assert ok
    manifest = spark.read.parquet(os.path.join(out, "manifest"))
    for rid in ok:
        files = glob.glob(os.path.join(out, "files", f"request_id={rid}", "*.csv"))
        assert len(files) == 6
        assert manifest.filter(F.col("request_id") == rid).count() == 6
