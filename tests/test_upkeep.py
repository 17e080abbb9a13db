"""Rows erased from a landing, and small files merged, against the same on lists. The
files, customers and damaged bytes are made up for the test."""

import collections
import glob
import hashlib
import os

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from landfall.operators import audit, upkeep
from landfall.schemas import RETAIL_LANDED
from landfall.sources import file_tree

SCHEMA = pa.schema([("invoiceNo", pa.string()), ("stockCode", pa.string()), ("description", pa.string()), ("quantity", pa.int32()),
                    ("invoiceDate", pa.int64()), ("unitPrice", pa.float64()), ("customerId", pa.string()), ("country", pa.string())])
FILES = {"h1/part-0": ["a", "b", None, "a"] * 50, "h1/part-1": ["b"] * 7, "h1/.part-2.inprogress.x": ["a", "c"], "h2/part-3": ["a"] * 9, "h2/part-4": [],
         "h2/summary-1.parquet": ["A", None], "top": ["a", "d"]}


def _rows(name, customers):
    return [(f"{name}-{i}", None, "x", i, None, 0.5, c, "UK") for i, c in enumerate(customers)]


@pytest.fixture()
def root(scratch):
    base = scratch.removeprefix("file:") + "/root"
    for name, customers in FILES.items():
        os.makedirs(os.path.dirname(f"{base}/{name}"), exist_ok=True)
        columns = list(zip(*_rows(name, customers))) or [[]] * 8
        pq.write_table(pa.table([pa.array(c, f.type) for c, f in zip(columns, SCHEMA)], schema=SCHEMA), f"{base}/{name}", row_group_size=60)
    for name, data in (("h1/part-5", b""), ("h2/part-6", b"not parquet at all")):
        with open(f"{base}/{name}", "wb") as f:
            f.write(data)
    return base


def _read(spark, root):
    files = file_tree.with_footers(file_tree.list_tree(spark, root), root).where("kind = 'parquet'")
    return collections.Counter(tuple(r) for r in file_tree.read_files(files, root, RETAIL_LANDED).collect())


def _digests(root):
    return {p: hashlib.sha256(open(p, "rb").read()).hexdigest() for p in glob.glob(f"{root}/**", recursive=True, include_hidden=True) if os.path.isfile(p)}


def test_every_file_is_listed_with_its_kind_and_rows(spark, root):
    found = {r.file_path: (r.kind, r.row_count) for r in file_tree.with_footers(file_tree.list_tree(spark, root), root).collect()}
    assert found == {**{n: ("parquet", len(c)) for n, c in FILES.items()}, "h1/part-5": ("zero_bytes", 0), "h2/part-6": ("garbage", 0)}
    assert file_tree.list_tree(spark, f"{root}-missing").count() == 0


def test_erasing_changes_only_files_with_a_given_customer(spark, root):
    before = _digests(root)
    removed = {tuple(r) for r in upkeep.erase_rows(spark, root, "customerId", ["a", "nobody"]).collect()}
    assert removed == {("h1/part-0", 100), ("h1/.part-2.inprogress.x", 1), ("h2/part-3", 9), ("top", 1)}
    expected = collections.Counter((n, *r) for n, c in FILES.items() for r in _rows(n, c) if r[6] != "a")
    assert _read(spark, root) == expected
    after = _digests(root)
    assert {os.path.relpath(p, root) for p in before if before[p] != after[p]} == {n for n, _ in removed} and before.keys() == after.keys()
    assert upkeep.erase_rows(spark, root, "customerId", ["a"]).count() == 0 and _digests(root) == after
    assert glob.glob(f"{root}-*") == []


def test_an_interrupted_run_is_completed_by_the_next(spark, root, monkeypatch):
    with monkeypatch.context() as m:  # the run ends after it has found the files
        m.setattr(file_tree, "spread", lambda rows, *keys, each=1: 1 / 0 if "removed_rows" in rows.columns else rows)
        with pytest.raises(ZeroDivisionError):
            upkeep.erase_rows(spark, root, "customerId", ["a"])
    assert sum(_read(spark, root).values()) == sum(map(len, FILES.values()))
    upkeep.erase_rows(spark, root, "customerId", ["a"])
    assert not any(r[7] == "a" for r in _read(spark, root))


def test_erasing_from_a_stream_output_keeps_it_readable(spark, scratch):
    base = scratch.removeprefix("file:")
    rows = spark.range(20_000).selectExpr("cast(id AS string) AS invoiceNo", "cast(id % 7 AS string) AS customerId")
    rows.repartition(2).write.parquet(f"{base}/in")
    (spark.readStream.schema(rows.schema).parquet(f"{base}/in").writeStream.format("parquet").option("checkpointLocation", f"{base}/ck")
     .trigger(availableNow=True).start(f"{base}/out").awaitTermination())
    upkeep.erase_rows(spark, f"{base}/out", "customerId", ["3"])
    found = spark.read.parquet(f"{base}/out")
    assert found.where("customerId = '3'").count() == 0 and found.count() == sum(i % 7 != 3 for i in range(20_000))


@pytest.mark.parametrize("most", [10, 64, 1_000_000])
def test_merged_files_hold_the_same_rows(spark, root, most):
    recorded = [n for n in FILES if n != "h1/part-1"] + ["h1/part-5"]
    before = _digests(root)
    report = upkeep.compact_landing(spark, root, spark.createDataFrame([(n,) for n in recorded], "file_path string"), f"{root}-new", most).collect()
    expected, sizes = collections.defaultdict(collections.Counter), collections.Counter()
    for name in recorded:
        rows = _rows(name, FILES.get(name, []))
        expected[os.path.dirname(name)].update(rows)
        sizes[os.path.dirname(name)] += len(rows)
    found, files = collections.defaultdict(collections.Counter), collections.defaultdict(collections.Counter)
    for r in audit.committed_file_scan(spark, f"{root}-new", RETAIL_LANDED).collect():
        found[os.path.dirname(r[0])][tuple(r)[1:]] += 1
        files[os.path.dirname(r[0])][r[0]] += 1
    assert found == expected and _digests(root) == before
    for folder, n in sizes.items():
        assert len(files[folder]) <= -(-n // most) and max(files[folder].values()) <= most
    assert {r.bucket: (r.rows, r.files_after) for r in report} == {d: (n, len(files[d])) for d, n in sizes.items()}
    assert sorted(os.path.basename(p) for p in glob.glob(f"{os.path.dirname(root)}/*")) == ["root", "root-new"]


def test_a_recorded_file_that_is_damaged_or_missing_stops_the_merge(spark, root):
    for name in ("h2/part-6", "h2/nothing"):
        with pytest.raises(Exception):
            upkeep.compact_landing(spark, root, spark.createDataFrame([(name,), ("top",)], "file_path string"), f"{root}-new")
        assert not os.path.exists(f"{root}-new")


def test_small_files_share_tasks_and_large_ones_do_not(spark):
    """A task for each of very many small files takes longer than the work on them."""
    def tasks(count, size):
        files = spark.range(count).selectExpr("concat('part-', id) AS file_path", f"{size}L AS size")
        return file_tree.read_files(files, "nowhere", RETAIL_LANDED).rdd.getNumPartitions()
    assert tasks(250, 1000) == 3
    assert tasks(25, 1 << 30) == 25
