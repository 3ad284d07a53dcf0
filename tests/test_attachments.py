"""Loading exports from files that are found by the url of an upload's attachment. All files are made up."""

import os

from cohortlens.sources.attachments import load_attachments, stored_name

HEADER = "order_id,day,customer_email,product_title,total_sales\n"
FILES = {
    "https://a.example/x/export.csv": HEADER + "1,2024-01-01,a@x.example,Lamp,5\n2,2024-01-02,,Rug,NA\n",
    "https://b.example/x/export.csv": "total_sales,order_id,extra\r\n7,3,x\r\n",
    "https://a.example/x/export.csv?v=2": HEADER + "1,2,3,4,5,6\n",
    "https://a.example/nobody.csv": HEADER + "9,9,9,9,9\n",
    "https://a.example/é ü.csv": HEADER + "4,2024-01-01,é@x.example,Vase,1\n",
}


def test_files_are_found_by_exact_url(spark, scratch_dir):
    os.makedirs(f"{scratch_dir}/files")
    for url, text in FILES.items():
        with open(f"{scratch_dir}/files/{stored_name(url)}", "w", encoding="iso-8859-1", newline="") as file:
            file.write(text)

    def upload(number, *urls):
        return number, None if urls == (0,) else [(url, "export.csv", 1) for url in urls]

    first, other, bad, nobody, accents = FILES
    uploads = spark.createDataFrame(
        [
            upload(1, first), upload(2, other, first), upload(3, first), upload(4, bad), upload(5, accents), upload(6, 0), upload(7),
            upload(8, None), upload(9, first.upper()),
        ],
        "upload_id long, csv_files array<struct<url:string,filename:string,size:long>>",
    )
    got = load_attachments(spark, uploads, f"{scratch_dir}/files", f"{scratch_dir}/out").collect()
    lamp = [(1, "1", "2024-01-01", "a@x.example", "Lamp", "5"), (2, "2", "2024-01-02", None, "Rug", None)]
    assert sorted(map(tuple, got)) == sorted(
        [(n, *line) for n in (1, 3) for line in lamp]
        + [(2, 1, "3", None, None, None, "7"), (5, 1, "4", "2024-01-01", "é@x.example", "Vase", "1")]
    )
    assert [tuple(r) for r in spark.read.parquet(f"{scratch_dir}/out/missing").collect()] == [(9, first.upper())]
    (rejected,) = spark.read.parquet(f"{scratch_dir}/out/quarantine").collect()
    assert rejected["upload_id"] == 4 and "6 fields" in rejected["reason"]
