"""The CSV upload reader on made-up files: quoting, CRLF, reordered headers,
empty lines, a missing final line break, short and long rows and an
unterminated quote. Python's csv module serves as the brute-force reader."""

import csv
import io

from pyspark.sql import functions as F

from landfall.schemas import CSV_COLUMNS
from landfall.sources import csv_uploads as U

HEADER = ",".join(CSV_COLUMNS)
# Made-up invoice lines for the test.
GOOD = (HEADER + "\n"
        '1,A,"x ""y"", z",6,12/1/2010 8:26,2.55,7,UK\n'
        '\n'
        '2,B,"two\nlines",-1,1/2/2011 8:05,.5,,"United\r\nKingdom"\n'
        '3,C,b\\, 007 ,2/30/2011 8:00,NaN, 8 ,\xa3land\n'
        ' ,D,junk,abc,soon,1e3,,X')
REORDERED = ("Country,CustomerID,UnitPrice,InvoiceDate,Quantity,Description,StockCode,InvoiceNo\r\n"
             "UK,9,1.5d,3/1/2011 24:00,+4,desc,S1,10\r\n"
             "FR,,Infinity,3/1/2011 0:00,2,,S2,11\r\n")
SHORT = HEADER + "\n1,A,pen,6,12/1/2010 8:26,2.55,7\n"
LONG = HEADER + "\n1,A,pen,6,12/1/2010 8:26,2.55,7,UK,extra\n"
UNTERMINATED = HEADER + '\n1,A,"pen,6,12/1/2010 8:26,2.55,7,UK\n'
BAD_CELL = HEADER + "\n1,A,pen,6.0,12/1/2010 8:26,2.55,7,UK\n,B,junk,6.0,x,y,,Z\n"

FILES = {1: GOOD, 2: REORDERED, 3: SHORT, 4: LONG, 5: UNTERMINATED, 6: BAD_CELL}


def uploads(spark):
    rows = [(k, f"uploads/f{k}.csv", v.encode("latin-1")) for k, v in FILES.items()]
    return spark.createDataFrame(rows, "upload_id bigint, file_name string, content binary")


def brute_force(text):
    recs = [r for r in csv.reader(io.StringIO(text, newline="")) if r]
    header, data = recs[0], recs[1:]
    return header, data


def test_scan_matches_csv_module(spark):
    parsed = U.parse_uploads(uploads(spark))
    got = sorted((tuple(r) for r in U.scan_rows(parsed).collect()), key=repr)
    expected = []
    for k in (1, 2, 6):
        header, data = brute_force(FILES[k])
        for rec in data:
            cells = dict(zip(header, rec))
            expected.append((k, *[cells[c] or None for c in CSV_COLUMNS]))
    assert got == sorted(expected, key=repr)


def test_rejections(spark):
    parsed = U.parse_uploads(uploads(spark))
    reasons = {r["upload_id"]: r["csv_reason"] for r in parsed.select("upload_id", "csv_reason").collect()}
    assert reasons[1] is None and reasons[2] is None and reasons[6] is None
    assert "wrong number of cells" in reasons[3]
    assert "wrong number of cells" in reasons[4]
    assert reasons[5] == "unterminated quote"


def test_validate(spark):
    report = {r["upload_id"]: r for r in U.validate(U.parse_uploads(uploads(spark))).collect()}
    assert report[1]["status"] == "loaded" and report[1]["records"] == 4 and report[1]["kept"] == 3
    assert report[2]["status"] == "loaded" and report[2]["kept"] == 2
    assert report[6]["status"] == "rejected" and report[6]["kept"] is None
    assert "record 1" in report[6]["reason"] and "Quantity" in report[6]["reason"]
    assert report[3]["status"] == "rejected" and report[5]["status"] == "rejected"


def test_bad_records_and_good_rows(spark):
    parsed = U.parse_uploads(uploads(spark))
    bad = sorted((r["upload_id"], r["record_no"], tuple(r["bad_columns"])) for r in U.bad_records(parsed).collect())
    assert (3, 1, ("cell_count",)) in bad
    assert (4, 1, ("cell_count",)) in bad
    assert (6, 1, ("Quantity",)) in bad
    assert not any(b[0] == 6 and b[1] == 2 for b in bad)
    good = U.good_kept_cells(parsed)
    assert good.where(F.col("upload_id") == 6).count() == 0
    assert good.where(F.col("upload_id") == 1).count() == 3


def test_loadable_cells_skip_rejected_files(spark):
    parsed = U.parse_uploads(uploads(spark))
    ids = {r[0] for r in U.loadable_cells(parsed).select("upload_id").distinct().collect()}
    assert ids == {1, 2}
