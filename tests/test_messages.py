"""Message tables: append-only publishing, reading back byte-identical
messages, single-file tables as streams, and the Kafka transport's wiring."""

import pytest

from landfall.sources.messages import MessageTable, kafka_table, stream_path


def test_publish_appends_and_reads_back(spark, scratch):
    table = MessageTable(f"{scratch}/topic")
    rows = [(b"k1", b"\x00\x01"), (b"k1", b"\x00\x01"), (None, None), (b"k2", b"")]
    table.publish(spark.createDataFrame(rows, "key binary, value binary"))
    table.publish(spark.createDataFrame(rows[:1], "key binary, value binary"))
    got = sorted(((r["key"], r["value"]) for r in table.read(spark).select("key", "value").collect()), key=repr)
    want = sorted(((None if k is None else bytearray(k), None if v is None else bytearray(v))
                   for k, v in rows + rows[:1]), key=repr)
    assert got == want


def test_single_file_table_streams_through_a_glob(spark, tables_root):
    path = f"{tables_root}/sf0.001/topic_messages.parquet"
    assert stream_path(spark, path).endswith("parque[t]")
    assert stream_path(spark, f"{tables_root}/sf0.001") == f"{tables_root}/sf0.001"


def test_kafka_transport_uses_the_kafka_source(spark):
    table = kafka_table("retail-invoice-lines", "broker:9092")
    assert table.kafka_options["kafka.bootstrap.servers"] == "broker:9092"
    with pytest.raises(Exception, match="(?i)kafka"):
        table.read_stream(spark, max_per_trigger=1000)


class _Recorder:
    """Stands in for a DataFrame and its writer, and keeps what it is told."""

    def __init__(self):
        self.calls = []

    def __getattr__(self, name):
        if name == "write":
            return self
        return lambda *args: self.calls.append((name, *args)) or self


def test_publishing_to_a_broker_sends_keys_and_values_safely():
    messages = _Recorder()
    kafka_table("retail", "broker:9092", **{"kafka.security.protocol": "SSL"}).publish(messages)
    assert messages.calls[0] == ("select", "key", "value") and messages.calls[-1] == ("save",)
    assert {c[1:] for c in messages.calls if c[0] == "option"} == {
        ("topic", "retail"), ("kafka.acks", "all"), ("kafka.linger.ms", "50"), ("kafka.bootstrap.servers", "broker:9092"),
        ("kafka.security.protocol", "SSL")}
