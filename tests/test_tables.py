"""Jobs over the test tables compared with the reference SQL kept beside them."""

import math
import os

import duckdb
import pytest

from landfall.plans import cell_jobs, landing_jobs, topic_jobs

SF = "sf0.001"
TABLES = ["invoice_cells", "topic_messages", "legacy_messages", "savepoints", "landed_rows", "events"]
CASES = [
    (cell_jobs, "require_keys"), (cell_jobs, "null_if_blank"), (cell_jobs, "parse_int"),
    (cell_jobs, "parse_double"), (cell_jobs, "parse_epoch_millis"), (cell_jobs, "parse_rows"),
    (cell_jobs, "message_key"), (cell_jobs, "safe_int"), (cell_jobs, "safe_long"), (cell_jobs, "safe_double"),
    (cell_jobs, "published_count"), (cell_jobs, "roundtrip_messages"), (cell_jobs, "csv_to_landed"),
    (topic_jobs, "message_scan"), (topic_jobs, "payload_length"), (topic_jobs, "message_publish"),
    (topic_jobs, "message_key_skew"), (topic_jobs, "duplicate_resend_report"),
    (topic_jobs, "backlog_since_savepoint"), (landing_jobs, "fixed_bucket_sink"),
    (landing_jobs, "land_events_messages"),
]


def norm(v):
    if isinstance(v, (bytearray, memoryview)):
        return bytes(v)
    if isinstance(v, float):
        return "NaN" if math.isnan(v) else round(v, 9)
    if getattr(v, "tzinfo", None) is not None:
        return v.replace(tzinfo=None)
    return v


@pytest.fixture(scope="module")
def duck(tables_root):
    con = duckdb.connect()
    con.execute("SET TimeZone='UTC'")
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM '{os.path.join(tables_root, SF, t)}.parquet'")
    return con


@pytest.mark.parametrize("module,name", CASES, ids=[c[1] for c in CASES])
def test_job_matches_sql(spark, duck, tables_root, module, name):
    df = getattr(module, name)(spark, os.path.join(tables_root, SF))
    got = sorted((tuple(norm(v) for v in r) for r in df.collect()), key=repr)
    sql = getattr(module, name.upper() + "_SQL")
    expected = sorted((tuple(norm(v) for v in r) for r in duck.execute(sql).fetchall()), key=repr)
    assert got == expected


def test_landing_agrees_with_lenient_decode(spark, tables_root):
    from pyspark.sql import functions as F
    from landfall.functions import cells as C
    sf = os.path.join(tables_root, SF)
    landed = landing_jobs.land_messages(spark, sf)
    decoded = topic_jobs.decode_drop_malformed(spark, sf)
    cleaned = decoded.select(*[C.null_if_blank(c) for c in ["InvoiceNo", "StockCode", "Description"]],
                             "Quantity", "InvoiceDate", C.finite_or_null(F.col("UnitPrice")),
                             C.null_if_blank("CustomerID"), C.null_if_blank("Country"))
    assert landed.exceptAll(cleaned).count() == 0 and cleaned.exceptAll(landed).count() == 0
