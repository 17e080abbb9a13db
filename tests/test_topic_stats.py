"""Topic statistics on a made-up topic with a hot key holding a third of the
messages, checked against brute-force Python over the same rows."""

import collections
import datetime as dt
import random

import pytest

from landfall.plans import topic_jobs as TJ


@pytest.fixture(scope="module")
def topic_dir(spark):
    from landfall import workspace
    rnd = random.Random(7)
    base = workspace.fresh_dir(spark, "topic-stats")
    rows = []
    t0 = dt.datetime(2024, 1, 1)
    for p in range(3):
        for off in range(900):
            if off % 3 == 0:
                key = b"870012"
            elif off % 50 == 7:
                key = None
            else:
                key = str(rnd.randint(0, 150)).encode()
            value = None if off % 97 == 5 else bytes(rnd.randint(0, 255) for _ in range(rnd.randint(0, 40)))
            if off % 10 == 9:
                value = b"resent payload"
            rows.append(("t", p, off * 2, key, value, t0 + dt.timedelta(minutes=off)))
    df = spark.createDataFrame(rows, "topic string, partition int, offset bigint, key binary, value binary, ts timestamp")
    df.write.parquet(f"{base}/topic_messages.parquet")
    saves = [(1, t0, "t", 0, 600), (1, t0, "t", 1, 0), (2, t0, "t", 0, 1799), (2, t0, "t", 2, 5000)]
    spark.createDataFrame(saves, "savepoint_id bigint, taken_at timestamp, topic string, partition int, "
                                 "next_offset bigint").write.parquet(f"{base}/savepoints.parquet")
    return base, rows, saves


def test_key_skew_matches_brute_force(spark, topic_dir):
    base, rows, _ = topic_dir
    got = sorted((r["partition"], r["rank"], bytes(r["key"]), r["messages"]) for r in
                 TJ.message_key_skew(spark, base, shards=4).collect())
    expected = []
    for p in range(3):
        here = [r for r in rows if r[1] == p]
        counts = collections.Counter(r[3] for r in here if r[3] is not None)
        ranked = sorted(counts.items(), key=lambda kv: (-kv[1], kv[0]))[:10]
        expected += [(p, i + 1, k, n) for i, (k, n) in enumerate(ranked)]
    assert got == sorted(expected)
    hot = [r for r in TJ.message_key_skew(spark, base).collect() if r["rank"] == 1]
    assert all(abs(r["share"] - 300 / 900) < 1e-9 for r in hot)


def test_duplicates_match_brute_force(spark, topic_dir):
    base, rows, _ = topic_dir
    got = sorted(tuple(bytes(v) if isinstance(v, (bytes, bytearray)) else v for v in r)
                 for r in TJ.duplicate_resend_report(spark, base).collect())
    groups = collections.defaultdict(list)
    for r in rows:
        if r[3] is not None and r[4] is not None:
            groups[(r[1], r[3], r[4])].append(r[2])
    expected = sorted((p, k, len(v), len(o), min(o), max(o)) for (p, k, v), o in groups.items() if len(o) >= 2)
    assert got == expected


def test_backlog_matches_brute_force(spark, topic_dir):
    base, rows, saves = topic_dir
    got = sorted(tuple(r) for r in TJ.backlog_since_savepoint(spark, base).collect())
    expected = []
    for sid, _, topic, p, nxt in saves:
        pend = [r for r in rows if r[0] == topic and r[1] == p and r[2] >= nxt]
        expected.append((sid, p, nxt, len(pend), min((r[5] for r in pend), default=None)))
    assert got == sorted(expected)


def test_backlog_fallback_agrees(spark, topic_dir):
    base, _, _ = topic_dir
    a = sorted(tuple(r) for r in TJ.backlog_since_savepoint(spark, base).collect())
    b = sorted(tuple(r) for r in TJ.backlog_since_savepoint(spark, base, max_positions=0).collect())
    assert a == b


def test_payload_profile_within_bounds(spark, topic_dir):
    base, rows, _ = topic_dir
    for r in TJ.payload_size_profile(spark, base).collect():
        sizes = sorted(len(x[4]) for x in rows if x[1] == r["partition"] and x[4] is not None)
        assert r["messages"] == 900
        assert r["null_values"] == sum(1 for x in rows if x[1] == r["partition"] and x[4] is None)
        assert (r["min_bytes"], r["max_bytes"]) == (sizes[0], sizes[-1])
        for q, col in ((0.5, "p50_bytes"), (0.99, "p99_bytes")):
            target = q * len(sizes)
            ranks = [i + 1 for i, s in enumerate(sizes) if s == r[col]]
            assert any(abs(k - target) <= 0.01 * len(sizes) + 1 for k in ranks)


def test_distinct_keys_within_five_percent(spark, topic_dir):
    base, rows, _ = topic_dir
    for r in TJ.distinct_keys_estimate(spark, base).collect():
        exact = len({x[3] for x in rows if x[1] == r["partition"] and x[3] is not None})
        assert abs(r["distinct_keys"] - exact) <= 0.05 * exact


def test_duplicates_match_a_count_of_all_messages(spark, topic_dir):
    base, _, _ = topic_dir
    groups = {}
    for r in spark.read.parquet(f"{base}/topic_messages.parquet").collect():
        if r["key"] is not None and r["value"] is not None:
            groups.setdefault((r["partition"], bytes(r["key"]), bytes(r["value"])), []).append(r["offset"])
    expected = sorted((p, k, len(v), len(o), min(o), max(o)) for (p, k, v), o in groups.items() if len(o) > 1)
    found = TJ.duplicate_resend_report(spark, base).collect()
    assert sorted((r[0], bytes(r[1]), *r[2:]) for r in found) == expected
