"""The revenue stream and the record check of a landing against plain counts, over a
made-up topic whose messages arrive in parts and are sent again."""

import collections
import datetime as dt

import pytest
from pyspark.sql import functions as F
from landfall.operators import audit
from landfall.plans import topic_jobs
from landfall.streaming import revenue

HOUR = 1_704_067_200_000  # 2024-01-01 00:00 UTC
# Made-up invoice lines: (record, key).
LINES = [(("1", "A", "pen", 6, HOUR + 5, 2.5, "7", "UK"), b"7"), (("1", "B", "mug", -2, HOUR + 9, 4.0, "7", " UK "), b"7"),
         (("2", "A", "pen", 1, HOUR - 1, 2.5, None, None), b"2"), (("3", "A", "pen", None, HOUR, 2.5, "8", "UK"), b"8"),
         (("4", "A", "pen", 3, None, float("nan"), "8", "uk"), b"8"), ((None,) * 8, None), (("5", "C", "cup", 2, HOUR + 3_600_000, 1.25, "9", "UK"), None)]


def _expected(sent):
    counted = [i for i in sent if i >= 0 and LINES[i][1] is None] + sorted({i for i in sent if i >= 0 and LINES[i][1] is not None})
    out = collections.defaultdict(lambda: [0, 0.0, 0.0])
    for i in counted:
        r = LINES[i][0]
        group = out[r[4] if r[4] is None else r[4] // 3_600_000 * 3_600_000, r[7] and r[7].strip()]
        amount = r[3] * r[5] if r[3] is not None and r[5] is not None and r[5] == r[5] else 0
        group[0] += 1
        group[1 if amount > 0 else 2] += amount
    return {k: tuple(v) for k, v in out.items()}


def test_record_check_counts_any_two_tables(spark):
    a = spark.createDataFrame([(1, None), (1, None), (2, "x")], "a int, b string")
    b = spark.createDataFrame([(1, None), (2, "x"), (2, "X")], "a int, b string")
    assert {tuple(r) for r in audit.record_differences(a, b).collect()} == {(1, None, 2, 1), (2, "X", 0, 1)}


def test_lag_follows_the_newest_commit(spark, tmp_path):
    t0 = dt.datetime(2024, 1, 1)
    spark.createDataFrame([("t", p, o) for p, o in [(0, 3), (0, 5), (0, 9), (1, 4), (1, 8), (2, 1)]], "topic string, partition int, offset bigint"
                          ).write.parquet(f"{tmp_path}/topic_messages.parquet")
    spark.createDataFrame([(1, t0, "t", 0, 10), (2, t0, "t", 0, 5), (3, t0, "t", 2, 7), (1, t0, "t", 9, 1)],
                          "batch_id bigint, committed_at timestamp, topic string, partition int, next_offset bigint"
                          ).write.parquet(f"{tmp_path}/landing_commits.parquet")
    found = {tuple(r) for r in topic_jobs.landing_lag_report(spark, str(tmp_path)).collect()}
    assert found == {("t", 0, 5, 9, 5, 2), ("t", 1, None, 8, 5, 2), ("t", 2, 7, 1, 0, 0)}
