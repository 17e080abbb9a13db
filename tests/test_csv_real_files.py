"""The CSV upload reader on the uploaded files of the test tables, compared
record for record with Python's csv module."""

import csv
import io
import os

import pyarrow.parquet as pq
import pytest

from landfall.schemas import CSV_COLUMNS
from landfall.sources import csv_uploads as U


@pytest.mark.parametrize("scale", ["sf0.001", "sf0.01"])
def test_scan_matches_csv_module_on_uploads(spark, tables_root, scale):
    path = os.path.join(tables_root, scale, "csv_uploads.parquet")
    uploads = pq.read_table(path, columns=["upload_id", "file_name", "content"]).to_pylist()
    expected, rejected = [], set()
    for u in uploads:
        recs = [r for r in csv.reader(io.StringIO(u["content"].decode("latin-1"), newline="")) if r]
        header, data = recs[0], recs[1:]
        if any(len(r) != len(header) for r in data):
            rejected.add(u["upload_id"])
            continue
        for r in data:
            cells = dict(zip(header, r))
            expected.append((u["upload_id"], *[cells[c] or None for c in CSV_COLUMNS]))
    parsed = U.parse_uploads(spark.read.parquet(path).select("upload_id", "file_name", "content"))
    got = sorted((tuple(r) for r in U.scan_rows(parsed).collect()), key=repr)
    assert got == sorted(expected, key=repr)
    reasons = {r["upload_id"]: r["csv_reason"] for r in parsed.select("upload_id", "csv_reason").collect()}
    assert {k for k, v in reasons.items() if v is not None} == rejected
