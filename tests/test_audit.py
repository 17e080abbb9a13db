"""Landing audits on a small tree built in the test: finished, empty,
zero-byte, unfinished and foreign files, a missing root, an empty root, and a
Spark sink with a file outside its commit log."""

import os

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from landfall import workspace
from landfall.operators import audit
from landfall.schemas import RETAIL_LANDED

SCHEMA = pa.schema([("invoiceNo", pa.string()), ("stockCode", pa.string()), ("description", pa.string()),
                    ("quantity", pa.int32()), ("invoiceDate", pa.int64()), ("unitPrice", pa.float64()),
                    ("customerId", pa.string()), ("country", pa.string())])


def local(path):
    return path[len("file:"):] if path.startswith("file:") else path


def write_rows(path, n):
    os.makedirs(os.path.dirname(path), exist_ok=True)
    cols = {f.name: [None] * n for f in SCHEMA}
    cols["invoiceNo"] = [str(i) for i in range(n)]
    pq.write_table(pa.table(cols, schema=SCHEMA), path)


@pytest.fixture()
def tree(scratch):
    root = local(scratch) + "/root"
    write_rows(f"{root}/2024-01-01--00/part-a-0", 3)
    write_rows(f"{root}/2024-01-01--01/part-a-1", 2)
    write_rows(f"{root}/2024-01-01--01/part-empty", 0)
    open(f"{root}/2024-01-01--01/part-zero", "wb").close()
    write_rows(f"{root}/2024-01-01--01/part-b.inprogress.x", 7)
    write_rows(f"{root}/2024-01-01--01/.part-c.inprogress.y", 7)
    with open(f"{root}/2024-01-01--01/part-d.inprogress.bad", "wb") as f:
        f.write(b"not parquet")  # made-up damaged file
    write_rows(f"{root}/other.parquet", 9)
    return root


def test_rows_per_file_and_total(spark, tree):
    per_file = {r["file_path"]: r["row_count"] for r in audit.rows_per_file(spark, tree).collect()}
    assert per_file == {"2024-01-01--00/part-a-0": 3, "2024-01-01--01/part-a-1": 2,
                        "2024-01-01--01/part-empty": 0}
    assert audit.total_rows(spark, audit.rows_per_file(spark, tree)).first()[0] == 5
    report = {r["file_path"]: r["row_count"] for r in audit.audit_landing(spark, tree).collect()}
    assert report[None] == 5 and len(report) == 4


def test_rows_per_bucket(spark, tree):
    got = {tuple(r) for r in audit.rows_per_bucket(audit.rows_per_file(spark, tree)).collect()}
    assert got == {("2024-01-01--00", 1, 3), ("2024-01-01--01", 2, 2)}


def test_committed_file_scan(spark, tree):
    rows = audit.committed_file_scan(spark, tree, RETAIL_LANDED).collect()
    assert len(rows) == 5 and {r["file_path"] for r in rows} == {"2024-01-01--00/part-a-0", "2024-01-01--01/part-a-1"}


def test_missing_and_empty_roots(spark, scratch):
    missing = local(scratch) + "/nothing"
    assert audit.audit_landing(spark, missing).count() == 0
    assert audit.total_rows(spark, audit.rows_per_file(spark, missing)).first()[0] == 0
    os.makedirs(local(scratch) + "/empty")
    assert audit.audit_landing(spark, local(scratch) + "/empty").count() == 0
    assert audit.committed_file_scan(spark, missing, RETAIL_LANDED).count() == 0


def test_commit_log_audit_and_orphans(spark, scratch):
    out = local(scratch) + "/sink"
    src = spark.createDataFrame([(i,) for i in range(20)], "invoiceNo string")
    src.write.parquet(local(scratch) + "/in")
    stream = spark.readStream.schema("invoiceNo string").parquet(local(scratch) + "/in")
    q = (stream.writeStream.format("parquet").option("checkpointLocation", local(scratch) + "/ck")
         .trigger(availableNow=True).start(out))
    q.awaitTermination()
    write_rows(f"{out}/part-orphan-0", 10)
    logged = audit.logged_files(spark, out)
    assert sum(r["row_count"] for r in audit.committed_rows_per_file(out, logged).collect()) == 20
    by_name = audit.total_rows(spark, audit.rows_per_file(spark, out)).first()[0]
    assert by_name == 30
    orphans = [tuple(r) for r in audit.orphan_files(spark, out, logged).collect()]
    assert orphans == [("part-orphan-0", "parquet", 10)]
    assert workspace.path_exists(spark, out)
    assert spark.read.parquet(out).where(F.col("invoiceNo").isNotNull()).count() == 20


def test_long_landings_are_compared_in_more_tasks(spark, monkeypatch):
    """A task that combines a long split would hold all its records."""
    monkeypatch.setattr(audit, "COMBINED_ROWS", 100)
    landed = spark.range(0, 1000, 1, 1).selectExpr("cast(nullif(id % 500, 7) AS string) AS invoiceNo")
    found = audit.record_differences(landed.where("invoiceNo <> '3'"), landed)
    assert "RoundRobinPartitioning(10)" in found._jdf.queryExecution().executedPlan().toString()
    assert {tuple(r) for r in found.collect()} == {("3", 0, 2), (None, 0, 2)}
