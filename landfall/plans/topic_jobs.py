"""Jobs over message topics: scans, decoding views, debug printouts, payload
and key statistics, resend detection, replay backlog and the event encoder.

Statistics are single aggregations with map-side partial aggregation, so a
hot partition or key is combined before the shuffle; approximate statistics
use mergeable sketches (``percentile_approx``, HyperLogLog++).
"""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, Observation, SparkSession, Window, functions as F
from pyspark.sql import types as T

from landfall import workspace
from landfall.functions import cells as C
from landfall.functions.avro_encode import avro_record, with_avro_value
from landfall.operators import avro_decode as D
from landfall.operators import records as R
from landfall.schemas import (EVENT_WIRE, RETAIL_LANDED, RETAIL_WIRE, RETAIL_WIRE_TEXT_DATE,
                              TYPED_ROW_NAMES)
from landfall.sources.messages import MessageTable
from landfall.sources.tables import table, table_path
from landfall.streaming import revenue
from landfall.streaming.drain import drain_to_parquet, print_to_console

log = logging.getLogger(__name__)

TOPIC = "topic_messages"
LEGACY = "legacy_messages"
POSITION = ["partition", "offset"]


def _stream(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    return MessageTable(table_path(tables_dir, name)).read_stream(spark)


def _drain(spark: SparkSession, stream: DataFrame, name: str) -> DataFrame:
    base = workspace.fresh_dir(spark, name)
    return drain_to_parquet(spark, stream, f"{base}/output", f"{base}/checkpoint")


# ------------------------------------------------------------------ scans and sizes

def message_scan(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The whole topic read as a stream from the earliest offsets, keeping each
    message's position and value bytes; nothing is decoded or filtered."""
    return _drain(spark, _stream(spark, tables_dir, TOPIC).select(*POSITION, "value"), "message_scan")


MESSAGE_SCAN_SQL = 'SELECT partition, "offset", value FROM topic_messages'


def payload_length(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each message's payload size in bytes, without decoding."""
    return table(spark, tables_dir, TOPIC).select(
        *POSITION, C.payload_length("value").alias("payload_bytes"))


PAYLOAD_LENGTH_SQL = ('SELECT partition, "offset", CAST(octet_length(value) AS INTEGER) AS payload_bytes '
                      'FROM topic_messages')


def message_publish(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every message's key and value appended to a new message table, read back."""
    target = MessageTable(workspace.fresh_dir(spark, "message_publish"))
    target.publish(table(spark, tables_dir, TOPIC).select("key", "value"))
    return target.read(spark).select("key", "value")


MESSAGE_PUBLISH_SQL = "SELECT key, value FROM topic_messages"


# ------------------------------------------------------------------ decoding views

def decode_strict(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every payload of the text-date topic decoded with its reader schema; the
    first malformed payload fails the job."""
    return D.decode_strict(table(spark, tables_dir, LEGACY), RETAIL_WIRE_TEXT_DATE, keep=POSITION)


def decode_drop_malformed(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Records of the well-formed payloads of the topic, written to a new
    Parquet output and read back; malformed payloads are dropped and counted in
    the same pass (the count is logged)."""
    decoded = D.decode_payloads(table(spark, tables_dir, TOPIC), RETAIL_WIRE, keep=POSITION)
    obs = Observation("dropped")
    counted = decoded.observe(obs, F.count_if(~F.col(D.VALID)).alias("malformed"))
    path = workspace.fresh_dir(spark, "decode_drop_malformed")
    counted.where(F.col(D.VALID)).drop(D.VALID).write.parquet(path)
    log.info("decode_drop_malformed: %d malformed payloads dropped", obs.get["malformed"])
    return spark.read.parquet(path)


def sanitize_rename(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Strictly decoded text-date records, cleaned and renamed to landed names."""
    decoded = D.decode_strict(table(spark, tables_dir, LEGACY), RETAIL_WIRE_TEXT_DATE, keep=POSITION)
    return R.sanitize_rename(decoded, RETAIL_WIRE_TEXT_DATE, target=RETAIL_LANDED, keep=POSITION)


def typed_projection(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Strictly decoded text-date records on the fixed typed row, uncleaned."""
    decoded = D.decode_strict(table(spark, tables_dir, LEGACY), RETAIL_WIRE_TEXT_DATE, keep=POSITION)
    return R.typed_projection(decoded, keep=POSITION)


def record_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One summary line per strictly decoded text-date record."""
    decoded = D.decode_strict(table(spark, tables_dir, LEGACY), RETAIL_WIRE_TEXT_DATE, keep=POSITION)
    return decoded.select(*POSITION, R.summary_line().alias("line"))


def encode_messages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each landed row encoded as a bare Avro payload of its eight fields."""
    rows = table(spark, tables_dir, "landed_rows")
    if D.native_avro_available(spark):
        encoded = rows.select("file_path", avro_record(RETAIL_LANDED, native=True).alias("value"))
    else:
        encoded = with_avro_value(rows, RETAIL_LANDED, keep=["file_path"])
    return encoded.select("file_path", "value", F.octet_length("value").alias("payload_bytes"))


# ------------------------------------------------------------------ debug views

def _with_console(spark: SparkSession, view: DataFrame, name: str) -> DataFrame:
    base = workspace.fresh_dir(spark, name)
    print_to_console(view.select("line"), f"{base}/console-checkpoint")
    return drain_to_parquet(spark, view, f"{base}/output", f"{base}/checkpoint")


def inspect_payload_sizes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Smoke view: 'len=<bytes>' per message, printed untruncated and kept."""
    view = _stream(spark, tables_dir, TOPIC).select(*POSITION, C.payload_length_line("value").alias("line"))
    return _with_console(spark, view, "inspect_payload_sizes")


INSPECT_PAYLOAD_SIZES_SQL = ("SELECT partition, \"offset\", 'len=' || CAST(octet_length(value) AS VARCHAR) AS line "
                             "FROM topic_messages")


def inspect_decoded_records(spark: SparkSession, topic: MessageTable) -> DataFrame:
    """Debug view of a topic: each payload decoded strictly and printed as a summary line.
    The first malformed payload fails the job."""
    decoded = D.decode_strict(topic.read_stream(spark), RETAIL_WIRE, keep=POSITION)
    view = decoded.select(*POSITION, R.summary_line().alias("line"))
    return _with_console(spark, view, "inspect_decoded_records")


def inspect_typed_rows(spark: SparkSession, topic: MessageTable) -> DataFrame:
    """Debug view of a topic through the typed row: strict decode, uncleaned typed
    columns and the summary line."""
    decoded = D.decode_strict(topic.read_stream(spark), RETAIL_WIRE, keep=POSITION)
    typed = R.typed_projection(decoded, keep=POSITION)
    n = TYPED_ROW_NAMES
    view = typed.select("*", C.record_summary(n["InvoiceNo"], n["StockCode"], n["Quantity"],
                                              n["CustomerID"], n["Country"]).alias("line"))
    return _with_console(spark, view, "inspect_typed_rows")


# ------------------------------------------------------------------ statistics

def payload_size_profile(spark: SparkSession, tables_dir: str, accuracy: int = 10_000) -> DataFrame:
    """Per partition: exact message, null, min and max counts and approximate
    median and 99th percentile of payload sizes (relative rank error 1/accuracy)."""
    size = F.octet_length("value")
    q = F.percentile_approx(size, [0.5, 0.99], accuracy)
    return (table(spark, tables_dir, TOPIC).groupBy("partition")
            .agg(F.count(F.lit(1)).alias("messages"), F.count_if(F.col("value").isNull()).alias("null_values"),
                 F.min(size).alias("min_bytes"), F.max(size).alias("max_bytes"), q.alias("q"))
            .select("partition", "messages", "null_values", "min_bytes", "max_bytes",
                    F.col("q")[0].cast("int").alias("p50_bytes"), F.col("q")[1].cast("int").alias("p99_bytes")))


def distinct_keys_estimate(spark: SparkSession, tables_dir: str, rsd: float = 0.01) -> DataFrame:
    """Per partition: exact message count and a HyperLogLog++ estimate of the
    distinct non-null keys (relative standard deviation ``rsd``)."""
    return (table(spark, tables_dir, TOPIC).groupBy("partition")
            .agg(F.count(F.lit(1)).alias("messages"),
                 F.approx_count_distinct("key", rsd).alias("distinct_keys")))


def message_key_skew(spark: SparkSession, tables_dir: str, top: int = 10, shards: int = 64) -> DataFrame:
    """Per partition, the ``top`` keys with most messages and their share.

    Counts per key are combined map-side, so a hot key costs one row per task.
    The top-k runs in two rounds: first within hash shards of the keys (each a
    bounded slice of a partition's keys), then over the at most
    ``top * shards`` survivors per partition; no task ever holds all keys of a
    partition.
    """
    msgs = table(spark, tables_dir, TOPIC).select("partition", "key")
    counts = (msgs.where(F.col("key").isNotNull()).groupBy("partition", "key")
              .agg(F.count(F.lit(1)).alias("messages")))
    order = [F.col("messages").desc(), F.col("key").asc()]
    shard = F.pmod(F.xxhash64("key"), F.lit(shards))
    local = (counts.withColumn("shard", shard)
             .withColumn("r", F.row_number().over(Window.partitionBy("partition", "shard").orderBy(*order)))
             .where(F.col("r") <= top))
    ranked = (local.withColumn("rank", F.row_number().over(Window.partitionBy("partition").orderBy(*order)))
              .where(F.col("rank") <= top))
    totals = msgs.groupBy("partition").agg(F.count(F.lit(1)).alias("total"))
    return (ranked.join(totals, "partition")
            .select("partition", F.col("rank").cast("int").alias("rank"), "key", "messages",
                    (F.col("messages") / F.col("total")).alias("share")))


MESSAGE_KEY_SKEW_SQL = """
WITH c AS (SELECT partition, key, count(*) AS messages FROM topic_messages WHERE key IS NOT NULL GROUP BY 1, 2),
t AS (SELECT partition, count(*) AS total FROM topic_messages GROUP BY 1),
r AS (SELECT c.*, row_number() OVER (PARTITION BY partition ORDER BY messages DESC, key ASC) AS rank FROM c)
SELECT r.partition, CAST(r.rank AS INTEGER) AS rank, r.key, CAST(r.messages AS BIGINT) AS messages,
       r.messages / t.total AS share
FROM r JOIN t USING (partition) WHERE r.rank <= 10
"""


def duplicate_resend_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Groups of identical key and payload within a partition that were sent
    more than once, with their copies and first and last offsets.

    Exact, in two phases so that payload bytes are not shuffled for the many
    messages sent once: (1) count messages per (partition, key, payload hash,
    payload length) - a narrow shuffle - and keep the groups seen at least
    twice; (2) group only the messages of those candidate groups on the exact
    bytes, which also separates any payloads that merely share a hash.
    """
    msgs = (table(spark, tables_dir, TOPIC)
            .where(F.col("key").isNotNull() & F.col("value").isNotNull())
            .select("partition", "key", "value", "offset"))
    sig = ["partition", "key", "__h", "__n"]
    signed = msgs.withColumn("__h", F.xxhash64("value")).withColumn("__n", F.octet_length("value"))
    candidates = (signed.groupBy(*sig).agg(F.count(F.lit(1)).alias("__c"))
                  .where(F.col("__c") >= 2).select(*sig))
    narrowed = signed.join(candidates, sig, "left_semi")
    return (narrowed.groupBy("partition", "key", "value")
            .agg(F.count(F.lit(1)).alias("copies"), F.min("offset").alias("first_offset"),
                 F.max("offset").alias("last_offset"))
            .where(F.col("copies") >= 2)
            .select("partition", "key", F.octet_length("value").alias("payload_bytes"), "copies",
                    "first_offset", "last_offset"))


DUPLICATE_RESEND_REPORT_SQL = """
SELECT partition, key, CAST(octet_length(value) AS INTEGER) AS payload_bytes, CAST(count(*) AS BIGINT) AS copies,
       min("offset") AS first_offset, max("offset") AS last_offset
FROM topic_messages WHERE key IS NOT NULL AND value IS NOT NULL
GROUP BY partition, key, value HAVING count(*) >= 2
"""


def backlog_since_savepoint(spark: SparkSession, tables_dir: str, max_positions: int = 1_000_000) -> DataFrame:
    """For each saved position, how many messages a replay from it would read
    and the oldest pending time.

    The saved offsets cut each topic partition into a few ranges. Each message
    is placed in its range with a small broadcast table of sorted cut points
    (size-checked), messages are counted per range with map-side aggregation,
    and each position sums the ranges at or after its own cut. No message is
    paired with more than one range, whatever the number of positions.
    """
    positions = table(spark, tables_dir, "savepoints")
    msgs = table(spark, tables_dir, TOPIC).select("topic", "partition", "offset", "ts")
    cuts = (positions.groupBy("topic", "partition")
            .agg(F.array_sort(F.collect_set("next_offset")).alias("cuts")))
    n_cuts = positions.select("topic", "partition", "next_offset").distinct().count()
    if n_cuts > max_positions:
        joined = msgs.join(positions, ["topic", "partition"]).where(F.col("offset") >= F.col("next_offset"))
        agg = joined.groupBy("savepoint_id", "partition", "next_offset", "topic").agg(
            F.count(F.lit(1)).alias("pending"), F.min("ts").alias("oldest_pending_ts"))
        return (positions.join(agg, ["savepoint_id", "topic", "partition", "next_offset"], "left")
                .select("savepoint_id", "partition", "next_offset",
                        F.coalesce("pending", F.lit(0)).cast("long").alias("pending"), "oldest_pending_ts"))
    ranged = (msgs.join(F.broadcast(cuts), ["topic", "partition"])
              .select("topic", "partition", "ts",
                      F.size(F.filter("cuts", lambda c: c <= F.col("offset"))).alias("range")))
    per_range = ranged.groupBy("topic", "partition", "range").agg(
        F.count(F.lit(1)).alias("n"), F.min("ts").alias("oldest"))
    placed = positions.join(F.broadcast(cuts), ["topic", "partition"]).select(
        "savepoint_id", "topic", "partition", "next_offset",
        F.size(F.filter("cuts", lambda c: c <= F.col("next_offset"))).alias("own_range"))
    after = F.col("range") >= F.col("own_range")
    summed = (placed.join(per_range, ["topic", "partition"], "left")
              .groupBy("savepoint_id", "topic", "partition", "next_offset")
              .agg(F.coalesce(F.sum(F.when(after, F.col("n"))), F.lit(0)).cast("long").alias("pending"),
                   F.min(F.when(after, F.col("oldest"))).alias("oldest_pending_ts")))
    return summed.select("savepoint_id", "partition", "next_offset", "pending", "oldest_pending_ts")


BACKLOG_SINCE_SAVEPOINT_SQL = """
SELECT s.savepoint_id, s.partition, s.next_offset, CAST(count(m.partition) AS BIGINT) AS pending,
       min(m.ts) AS oldest_pending_ts
FROM savepoints s LEFT JOIN topic_messages m
  ON m.topic = s.topic AND m.partition = s.partition AND m."offset" >= s.next_offset
GROUP BY s.savepoint_id, s.partition, s.next_offset, s.topic, s.taken_at
"""


# ------------------------------------------------------------------ a second schema

def epoch_millis_sql(ts: str, dtype: T.DataType) -> str:
    """SQL text of the epoch milliseconds of a timestamp column, truncated
    toward minus infinity in exact integer arithmetic. A timestamp without zone
    is read as UTC wall time."""
    if isinstance(dtype, T.TimestampNTZType):
        micros = f"timestampdiff(MICROSECOND, TIMESTAMP_NTZ'1970-01-01 00:00:00', `{ts}`)"
    else:
        micros = f"unix_micros(`{ts}`)"
    return f"(({micros} - pmod({micros}, 1000)) div 1000)"


def events_to_messages(spark: SparkSession, tables_dir: str, partitions: int = 4) -> DataFrame:
    """Event rows as keyed Avro messages of the event schema, with partition
    (user id modulo ``partitions``, 0 for no user) and offset (the event id)."""
    events = table(spark, tables_dir, "events")
    ms = epoch_millis_sql("ts", events.schema["ts"].dataType)
    positioned = events.select(
        F.coalesce(F.pmod(F.col("user_id"), F.lit(partitions)), F.lit(0)).cast("int").alias("partition"),
        F.col("event_id").alias("offset"),
        F.encode(F.col("user_id").cast("string"), "UTF-8").alias("key"),
        *events.columns)
    keep = ["partition", "offset", "key"]
    if D.native_avro_available(spark):
        return positioned.select(*keep, avro_record(EVENT_WIRE, {"ts": ms}, native=True).alias("value"))
    return with_avro_value(positioned, EVENT_WIRE, keep=keep, sources={"ts": ms})


def delivery_delay_profile(spark: SparkSession, tables_dir: str, late_after_hours: int = 24,
                           accuracy: int = 10_000) -> DataFrame:
    """Per partition, how long after its invoice date each invoice line reached
    the topic: the figure an event-time consumer needs to choose a watermark.

    Well-formed payloads with an invoice date are decoded; the delay is the
    message time minus the invoice date. Reports the number of dated lines,
    approximate median and 99th-percentile delay and the exact maximum (in
    minutes), and how many lines arrived more than ``late_after_hours`` late.
    One aggregation with map-side partial aggregation and mergeable quantiles.
    """
    decoded = D.decode_lenient(table(spark, tables_dir, TOPIC).select("partition", "ts", "value"),
                               RETAIL_WIRE, keep=["partition", "ts"])
    delay = ((F.unix_millis(F.col("ts")) - F.col("InvoiceDate")) / F.lit(60_000)).alias("delay")
    dated = decoded.where(F.col("InvoiceDate").isNotNull()).select("partition", delay)
    q = F.percentile_approx("delay", [0.5, 0.99], accuracy)
    return (dated.groupBy("partition")
            .agg(F.count(F.lit(1)).alias("dated_lines"), q.alias("q"), F.max("delay").alias("max_delay_minutes"),
                 F.count_if(F.col("delay") > F.lit(late_after_hours * 60)).alias("late_lines"))
            .select("partition", "dated_lines", F.col("q")[0].alias("p50_delay_minutes"),
                    F.col("q")[1].alias("p99_delay_minutes"), "max_delay_minutes", "late_lines",
                    (F.col("late_lines") / F.col("dated_lines")).alias("late_share")))


def hourly_revenue(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Lines, sales and refunds per invoice hour and country, from a stream over the topic
    that counts resent messages once."""
    base = workspace.fresh_dir(spark, "hourly_revenue")
    revenue.update_revenue(spark, _stream(spark, tables_dir, TOPIC), f"{base}/output", f"{base}/checkpoint")
    return revenue.read_revenue(spark, f"{base}/output")


def landing_lag_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per partition of the topic, how far the landing's committed position is behind the
    newest message, in offsets and in messages. The newest commit counts, even if an
    earlier one had reached further, as a restart can set the position back."""
    at = ["topic", "partition"]
    committed = table(spark, tables_dir, "landing_commits").groupBy(*at).agg(F.max_by("next_offset", "batch_id").alias("next_offset"))
    messages = table(spark, tables_dir, TOPIC).select(*at, "offset").join(committed, at, "left")
    open_ = F.col("next_offset").isNull() | (F.col("offset") >= F.col("next_offset"))
    ends = messages.groupBy(*at, "next_offset").agg(
        F.max("offset").alias("newest_offset"), F.min("offset").alias("first"), F.count_if(open_).alias("pending"))
    lag = F.greatest(F.col("newest_offset") + 1 - F.coalesce("next_offset", "first"), F.lit(0))
    return ends.select(*at, "next_offset", "newest_offset", lag.alias("offset_lag"), "pending")


LANDING_LAG_REPORT_SQL = (
    "SELECT m.topic, m.partition, any_value(c.next_offset) AS next_offset, max(m.\"offset\") AS newest_offset, "
    "greatest(max(m.\"offset\") + 1 - coalesce(any_value(c.next_offset), min(m.\"offset\")), 0) AS offset_lag, "
    "CAST(count(*) FILTER (c.next_offset IS NULL OR m.\"offset\" >= c.next_offset) AS BIGINT) AS pending FROM topic_messages m "
    "LEFT JOIN (SELECT topic, partition, arg_max(next_offset, batch_id) AS next_offset FROM landing_commits GROUP BY ALL) c "
    "ON c.topic = m.topic AND c.partition = m.partition GROUP BY m.topic, m.partition")
