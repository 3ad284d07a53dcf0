"""The text of written report files, and what is stored for requests served in several runs."""

import datetime as dt
import os

from pyspark.sql import functions as F

from cohortlens.operators.lines import clean_history
from cohortlens.plans import service
from cohortlens.sources import tables
from tests.support import data_root

REPORT = "cohort_type string, report_type string, cohort string, cohort_size long, months_since_first_purchase int, value double"


def test_files_hold_exact_records_under_their_names(spark, scratch_dir):
    cells = {
        "Lamp": [16.0, 0.0], "a, b": [10_000_000.0, None], 'say "hi"\nthere ': [1e16, 1.5e-05], " é": [0.1 + 0.2, -1e15], "z\rz": [2.0**-44, 1e23],
    }
    rows = [("Month", "LTV", c, 3, k, v) for c, values in cells.items() for k, v in zip((10, 2), values)]
    rows += [("Month", "Repeat Purchase Rate", c, 3, None, None) for c in ("x", "y")]
    runs = spark.createDataFrame([(dt.datetime(2025, 1, 2, 3, 4, 5),)], "run_ts timestamp_ntz")
    for _ in range(2):  # a second run replaces the files
        service.write_report_files(spark.createDataFrame(rows, REPORT), runs, [], f"{scratch_dir}/files")
    ltv, repeat = "LTV_Month_20250102_030405.csv", "Repeat Purchase Rate_Month_20250102_030405.csv"
    want = {
        ltv: [
            "cohort,cohort_size,2,10", " é,3,-1000000000000000.0,0.30000000000000004", "Lamp,3,0.0,16.0", '"a, b",3,,10000000.0',
            '"say ""hi""\nthere ",3,1.5e-05,1e+16', '"z\rz",3,1e+23,5.684341886080802e-14',
        ],
        repeat: ["cohort,cohort_size", "x,3", "y,3"],
    }
    assert sorted(n for n in os.listdir(f"{scratch_dir}/files") if not n.startswith(".")) == sorted(want)
    for name, records in want.items():
        with open(f"{scratch_dir}/files/{name}", encoding="utf-8", newline="") as file:
            assert file.read() == "".join(r + "\n" for r in records)
    got = service.read_report_files(spark, f"{scratch_dir}/files").collect()
    assert sorted((r["file_name"], r["record_num"], r["record"]) for r in got) == sorted(
        (name, i, record) for name, records in want.items() for i, record in enumerate(records)
    )


def test_reports_are_rendered_once_for_all_requests_of_a_brand(spark, scratch_dir, monkeypatch):
    rendered, render = [], service.render_report_records
    monkeypatch.setattr(service, "render_report_records", lambda reports, keys: rendered.append(reports.count()) or render(reports, keys))
    rows = [(s, "Month", "Revenue", c, 2, k, float(k)) for s in ("Lumo", "Tov") for c in ("2024-02", "2024-01") for k in (10, 2)]
    at = dt.datetime(2025, 1, 2, 3, 4, 5)
    runs = spark.createDataFrame([(i, "Lumo" if i else "Tov", at) for i in range(120)], "request_id long, scope string, run_ts timestamp_ntz")
    for _ in range(2):  # a second run replaces the files
        service.write_requested_files(spark.createDataFrame(rows, f"scope string, {REPORT}"), runs, f"{scratch_dir}/files")
    assert rendered == [len(rows)] * 2
    for i in range(120):
        folder = f"{scratch_dir}/files/request_id={i}"
        assert [n for n in os.listdir(folder) if not n.startswith(".")] == ["Revenue_Month_20250102_030405.csv"]
        with open(f"{folder}/Revenue_Month_20250102_030405.csv", encoding="utf-8") as file:
            assert file.read() == "cohort,cohort_size,2,10\n2024-01,2,2.0,10.0\n2024-02,2,2.0,10.0\n"


def test_requests_served_in_two_runs(spark, scratch_dir):
    root = data_root("sf0.001")
    requests = tables.report_requests(spark, root)
    stop = requests.select(F.expr("percentile_approx(requested_at, 0.5)").cast("timestamp_ntz")).first()[0]
    got = {r["request_id"]: r for r in service.request_outcomes_after_restart(spark, root, stop).collect()}
    asked = {r["request_id"]: r["at"] for r in requests.select("request_id", F.col("requested_at").cast("timestamp_ntz").alias("at")).collect()}
    assert set(got) == set(asked)
    for number, r in got.items():
        assert r["run"] == (1 if asked[number] < stop else 2)
        assert r["outcomes"] == 1
        assert r["report_files"] == (6 if r["status_code"] == 200 else 0)
    assert {r["status_code"] for r in got.values()} == {200, 400}
    assert {r["run"] for r in got.values()} == {1, 2}


def test_a_run_without_requests_left_changes_nothing(spark, scratch_dir):
    root = data_root("sf0.001")
    inputs = tables.uploads(spark, root), tables.export_lines(spark, root), tables.export_files(spark, root)
    requests = tables.report_requests(spark, root).limit(3)
    service.serve_report_requests(spark, requests, *inputs, scratch_dir)

    def files():
        return {(p, n, os.stat(os.path.join(p, n)).st_mtime_ns) for p, _, names in os.walk(scratch_dir) for n in names}

    before = files()
    service.serve_report_requests(spark, requests, *inputs, scratch_dir)
    assert files() == before


def test_lines_of_two_sources_are_no_copies(spark):
    rows = [(s, 1, 1, "o1", "2024-01-01", "a@x.example", "Lamp", "5") for s in ("file", "lines", "lines")]
    schema = "source string, upload_id long, row_num long, order_id string, day string, customer_email string, product_title string, total_sales string"
    assert clean_history(spark.createDataFrame(rows, schema)).count() == 2
