"""The command line: load CSV files, land them, audit the landing."""

import os

from landfall.__main__ import main

HEADER = "InvoiceNo,StockCode,Description,Quantity,InvoiceDate,UnitPrice,CustomerID,Country\n"
# Made-up invoice lines for the test.
FILE = HEADER + '1,A,"pen, blue",6,12/1/2010 8:26,2.55,7,UK\n2,B,mug,1,12/1/2010 8:27,1.5,,FR\n,C,junk,x,y,z,,\n'


def test_load_land_audit(spark, scratch, capsys):
    base = scratch[len("file:"):] if scratch.startswith("file:") else scratch
    os.makedirs(f"{base}/uploads/day1")
    with open(f"{base}/uploads/day1/invoices_1.csv", "w", encoding="latin-1") as f:
        f.write(FILE)
    assert main(["load", f"{base}/uploads", f"{base}/messages"]) == 0
    assert "published 2 messages" in capsys.readouterr().out
    assert main(["land", f"{base}/messages", f"{base}/out", f"{base}/ck"]) == 0
    assert "2 messages, 0 malformed dropped, 2 rows written" in capsys.readouterr().out
    assert main(["audit", f"{base}/out"]) == 0
    out = capsys.readouterr().out
    assert "file_path=None, row_count=2" in out
    assert main(["audit", f"{base}/out", "--orphans"]) == 0
    assert "no finished files" in capsys.readouterr().out
    assert main(["erase", f"{base}/out", "7"]) == 0
    assert "removed_rows=1" in capsys.readouterr().out
    assert main(["compact", f"{base}/out", f"{base}/merged"]) == 0
    assert "rows=1, files_before=1, files_after=1" in capsys.readouterr().out
