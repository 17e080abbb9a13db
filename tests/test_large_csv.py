"""The block-wise CSV reader against Python's csv module. All cells are made up for the test."""

import csv
import io
import random

import pytest

from landfall.sources.large_csv import read_large_csv

COLUMNS = ["b", "a"]


@pytest.fixture()
def small_blocks(spark):
    before = {k: spark.conf.get(k) for k in ("spark.sql.files.maxPartitionBytes", "spark.sql.files.openCostInBytes")}
    spark.conf.set("spark.sql.files.maxPartitionBytes", "100")
    spark.conf.set("spark.sql.files.openCostInBytes", "0")
    yield
    for k, v in before.items():
        spark.conf.set(k, v)


def _expected(data):
    """Rows with the line on which each starts, from the csv module."""
    lines = io.StringIO(data.decode("latin-1"), newline="")
    reader, rows, start = csv.reader(iter(lambda: lines.readline(), "")), [], 1
    for cells in reader:
        rows.append((start, cells))
        start = reader.line_num + 1
    header = rows[0][1]
    return sorted((n, *(r[header.index(c)] or None for c in COLUMNS)) for n, r in rows[1:] if r)


@pytest.mark.parametrize("seed, end", [(1, "\n"), (2, "\r\n"), (3, "\n")])
def test_rows_and_lines_match_the_csv_module(spark, small_blocks, tmp_path, seed, end):
    rng = random.Random(seed)
    out = io.StringIO(newline="")
    writer = csv.writer(out, lineterminator=end)
    writer.writerow(["a", "skipped\nname", "b"])
    for _ in range(400):
        cell = lambda: "".join(rng.choice(['x', 'é', ' ', ',', '"', '\n', '£10', 'word'] if rng.random() < 0.4 else ["plain"]) for _ in range(rng.randrange(9)))
        writer.writerow([cell(), cell(), "z" * rng.randrange(300) + "\n" * rng.randrange(3) if rng.random() < 0.1 else cell()])
        if rng.random() < 0.05:
            out.write(end)
    data = out.getvalue().encode("latin-1")[:None if seed < 3 else -1]
    (tmp_path / "export.csv").write_bytes(data)
    found = read_large_csv(spark, f"{tmp_path}/export.csv", COLUMNS)
    assert sorted(map(tuple, found.collect()), key=lambda r: r[0]) == _expected(data)


@pytest.mark.parametrize("text, line", [('a,b\n1,2\n"x\ny",2\n3\n', 5), ('a,b\n1,2\n1,2,3\n', 3), ('a,b\n' + '1,2\n' * 90 + '"open,2\n' + "1,2\n" * 90, 92)])
def test_bad_records_are_named_by_their_line(spark, small_blocks, tmp_path, text, line):
    (tmp_path / "bad.csv").write_text(text)
    with pytest.raises(Exception, match=f"line {line}: "):
        read_large_csv(spark, f"{tmp_path}/bad.csv", COLUMNS).collect()


def test_a_lone_carriage_return_stays_in_its_cell(spark, tmp_path):
    (tmp_path / "cr.csv").write_bytes(b"a,b\r\n1\r2,3\r\n\r\n4,5")
    assert sorted(map(tuple, read_large_csv(spark, f"{tmp_path}/cr.csv", COLUMNS).collect())) == [(2, "3", "1\r2"), (4, "5", "4")]
