"""The exactly-once landing on small made-up message tables: cleaning,
dropped payloads, restarts, the checkpoint guard, crash recovery, replay
positions, layouts, metrics and the shape of the plan."""

import pytest
from pyspark.sql import functions as F
from landfall.sources.messages import MessageTable
from landfall.streaming import landing as L

# Made-up invoice lines; V4-like padding, NaN and an all-null record included.
RECORDS = [
    ("1", "A", "pen", 6, 1291191960000, 2.55, "7", "UK"),
    ("C2", "B", None, -1, None, None, None, None),
    (None, None, None, None, None, None, None, None),
    ("3", "C", " £ ", 2147483647, -1, float("nan"), " ", None),
    ("4", "D", "\tmug\t", 2, 1, float("inf"), "8", " FR "),
]
EXPECTED = {
    ("1", "A", "pen", 6, 1291191960000, 2.55, "7", "UK"),
    ("C2", "B", None, -1, None, None, None, None),
    (None, None, None, None, None, None, None, None),
    ("3", "C", "£", 2147483647, -1, None, None, None),
    ("4", "D", "mug", 2, 1, None, "8", "FR"),
}


def landed(spark, landing):
    return {tuple(r) for r in L.read_landed(spark, landing).collect()}


def nan_safe(rows):
    return {tuple(None if isinstance(v, float) and v != v else v for v in r) for r in rows}


@pytest.fixture()
def topic(scratch):
    return MessageTable(f"{scratch}/messages")


def new_landing(scratch, **kw):
    return L.Landing(output=f"{scratch}/output", checkpoint=f"{scratch}/checkpoint", **kw)


def test_kafka_starting_offsets(spark):
    positions = spark.createDataFrame([("t", 0, 3), ("t", 1, 7)], "topic string, partition int, next_offset bigint")
    assert L.kafka_starting_offsets(positions) == '{"t": {"0": 3, "1": 7}}'


def test_hour_bucket_is_zone_independent(spark):
    spark.conf.set("spark.sql.session.timeZone", "Asia/Kolkata")
    try:
        # 2024-03-05 07:59:59 UTC
        df = spark.createDataFrame([(1709625599,)], "s bigint").select(F.timestamp_seconds("s").alias("ts"))
        assert df.select(L.hour_bucket(F.col("ts"))).first()[0] == "2024-03-05--07"
    finally:
        spark.conf.unset("spark.sql.session.timeZone")
