"""Shape of the physical plans: the load and the landing are narrow (no
exchange), the only Python step is the Arrow batch decoder, scans read only
the columns they need, and results do not depend on the session zone or on
ANSI mode."""

import pytest
from pyspark.sql import functions as F

from landfall.operators import records as R
from landfall.schemas import CSV_COLUMNS, RETAIL_WIRE_TEXT_DATE
from landfall.sources.messages import MessageTable
from landfall.streaming import landing as L

# Made-up CSV cells for the test, including padding and a blank key.
CELLS = [("1", "A", " pen ", "+6", "12/1/2010 8:26", "2.55", " 7 ", "UK"),
         (" ", "B", "junk", "abc", "soon", "x", None, None),
         ("C2", "B", None, "-1", "2/30/2011 8:00", "NaN", "", "FR")]


def plan(df):
    return df._jdf.queryExecution().executedPlan().toString()


def cells(spark):
    return spark.createDataFrame(CELLS, ", ".join(f"{c} string" for c in CSV_COLUMNS))


def test_load_is_narrow_and_stays_in_the_jvm(spark):
    p = plan(R.publishable_messages(cells(spark)))
    assert "Exchange" not in p
    assert "Python" not in p and "MapInArrow" not in p and "ArrowEval" not in p


def test_archive_and_landing_are_narrow(spark, tables_root):
    topic = MessageTable(f"{tables_root}/sf0.001/legacy_messages.parquet").read(spark)
    for landing in (L.Landing("o", "c", schema=RETAIL_WIRE_TEXT_DATE, clean=False, strict=True, directory="bucket-0"),
                    L.Landing("o", "c")):
        p = plan(L.land_records(topic, landing))
        assert "Exchange" not in p
        assert p.count("MapInArrow") == 1 and "BatchEvalPython" not in p


def test_landing_scan_reads_only_the_payload(spark, tables_root):
    topic = MessageTable(f"{tables_root}/sf0.001/topic_messages.parquet").read(spark)
    p = plan(L.land_records(topic, L.Landing("o", "c")))
    assert "ReadSchema: struct<value:binary>" in p


@pytest.mark.parametrize("zone,ansi", [("America/New_York", "false"), ("Asia/Kolkata", "true")])
def test_load_and_landing_ignore_zone_and_ansi(spark, zone, ansi):
    base = sorted(tuple(r) for r in R.parse_rows(cells(spark)).collect())
    spark.conf.set("spark.sql.session.timeZone", zone)
    spark.conf.set("spark.sql.ansi.enabled", ansi)
    try:
        again = sorted(tuple(r) for r in R.parse_rows(cells(spark)).collect())
        msgs = R.publishable_messages(cells(spark))
        decoded = L.land_records(msgs, L.Landing("o", "c", bucket=F.lit("b"))).drop("bucket").collect()
    finally:
        spark.conf.unset("spark.sql.session.timeZone")
        spark.conf.unset("spark.sql.ansi.enabled")
    assert [tuple(str(v) for v in r) for r in base] == [tuple(str(v) for v in r) for r in again]
    assert base[0][4] == 1291191960000
    assert sorted((r["invoiceNo"], r["quantity"], r["invoiceDate"]) for r in decoded) == \
        [("1", 6, 1291191960000), ("C2", -1, 1298880000000)]


def test_csv_split_runs_once_per_file(spark, tables_root):
    from landfall.sources import csv_uploads as U
    uploads = spark.read.parquet(f"{tables_root}/sf0.001/csv_uploads.parquet")
    parsed = U.parse_uploads(uploads.select("upload_id", "file_name", "content"))
    for df in (U.scan_rows(parsed), U.loadable_cells(parsed)):
        for line in plan(df).split("\n"):
            if "Filter" in line:
                assert "regexp_extract_all" not in line
