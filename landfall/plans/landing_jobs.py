"""Landing jobs: topic -> decode -> clean -> exactly-once Parquet, and their
variants (archive, bucket layouts, periodic commits, restarts, replays,
metrics, reconciliation and quarantine).

Each job is a function of ``(spark, tables_dir)`` that reads the named tables,
runs its streaming query to completion into a fresh folder under the shared
checkpoint directory, and returns the output read back as a batch DataFrame.
"""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, SparkSession, functions as F

from landfall import workspace
from landfall.operators import audit
from landfall.operators.avro_decode import decode_lenient
from landfall.operators.records import sanitize_rename
from landfall.plans import duck
from landfall.schemas import RETAIL_WIRE, RETAIL_WIRE_TEXT_DATE
from landfall.sources.messages import MessageTable
from landfall.sources.tables import table_path
from landfall.streaming import landing as L

log = logging.getLogger(__name__)

TOPIC = "topic_messages"
LEGACY_TOPIC = "legacy_messages"


def new_landing(spark: SparkSession, name: str, **kwargs) -> L.Landing:
    base = workspace.fresh_dir(spark, name)
    return L.Landing(output=f"{base}/output", checkpoint=f"{base}/checkpoint", **kwargs)


def topic_table(tables_dir: str, name: str = TOPIC) -> MessageTable:
    return MessageTable(table_path(tables_dir, name))


def land_messages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The flagship landing: stream the topic from its earliest position, drop
    malformed payloads, clean and rename, and append Parquet files under
    hourly directories of write time, exactly once."""
    landing = new_landing(spark, "land_messages")
    L.run_landing(spark, topic_table(tables_dir).read_stream(spark), landing)
    return L.read_landed(spark, landing)




def archive_messages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Archive the text-date topic unchanged: strict decode with its own schema
    (any malformed payload fails the job before its batch commits) and Parquet
    files in the single directory bucket-0, with wire names and values."""
    landing = new_landing(spark, "archive_messages", schema=RETAIL_WIRE_TEXT_DATE,
                          clean=False, strict=True, directory="bucket-0")
    L.run_landing(spark, topic_table(tables_dir, LEGACY_TOPIC).read_stream(spark), landing)
    return L.read_landed(spark, landing)


def migrate_text_date_topic(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Bring the text-date topic into the landing's current format: dates become epoch
    milliseconds in UTC, and texts that hold no date give null. Malformed payloads are
    dropped; both are counted."""
    landing = new_landing(spark, "migrate_text_date_topic", schema=RETAIL_WIRE_TEXT_DATE, text_date="InvoiceDate")
    run = L.run_landing(spark, topic_table(tables_dir, LEGACY_TOPIC).read_stream(spark), landing)
    log.info("migrated %d messages: %d malformed payloads dropped, %d dates could not be read", run.messages, run.malformed, run.unread_dates)
    return L.read_landed(spark, landing)


def fixed_bucket_sink(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The archive with every file in bucket-0, and the rows that landed there."""
    landing = new_landing(spark, "fixed_bucket_sink", schema=RETAIL_WIRE_TEXT_DATE,
                          clean=False, strict=True, directory="bucket-0")
    L.run_landing(spark, topic_table(tables_dir, LEGACY_TOPIC).read_stream(spark), landing)
    return _rows_per_bucket(L.read_landed_with_bucket(spark, landing))


FIXED_BUCKET_SINK_SQL = "SELECT 'bucket-0' AS bucket, CAST(count(*) AS BIGINT) AS row_count FROM legacy_messages"


def _rows_per_bucket(landed: DataFrame) -> DataFrame:
    return landed.groupBy(L.BUCKET).agg(F.count(F.lit(1)).alias("row_count"))


def hourly_bucket_sink(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The landing with one directory per hour, named yyyy-MM-dd--HH after the
    UTC hour of each message's time (standing in for the wall clock), and the
    rows per directory."""
    landing = new_landing(spark, "hourly_bucket_sink", bucket=L.hour_bucket(F.col("ts")))
    L.run_landing(spark, topic_table(tables_dir).read_stream(spark), landing)
    return _rows_per_bucket(L.read_landed_with_bucket(spark, landing))


def wall_clock_bucket_layout(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The landing's default layout: one directory per wall-clock hour at write
    time. Returns the rows per directory."""
    landing = new_landing(spark, "wall_clock_bucket_layout")
    L.run_landing(spark, topic_table(tables_dir).read_stream(spark), landing)
    return _rows_per_bucket(L.read_landed_with_bucket(spark, landing))


def periodic_commit(spark: SparkSession, tables_dir: str, interval: str = "5 seconds") -> DataFrame:
    """The landing as a continuous stream committing every ``interval``; once
    the available input is processed it is stopped, keeping its checkpoint."""
    landing = new_landing(spark, "periodic_commit")
    L.run_landing(spark, topic_table(tables_dir).read_stream(spark), landing,
                  trigger={"processingTime": interval})
    return L.read_landed(spark, landing)


def checkpoint_reuse_guard(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Land with checkpoint A, then try the same output with a fresh checkpoint
    B: the second start is refused before it writes anything. Returns the
    output, unchanged by the refused start."""
    landing = new_landing(spark, "checkpoint_reuse_guard")
    topic = topic_table(tables_dir)
    L.run_landing(spark, topic.read_stream(spark), landing)
    fresh = L.Landing(output=landing.output, checkpoint=landing.checkpoint + "-fresh")
    try:
        L.run_landing(spark, topic.read_stream(spark), fresh)
    except L.LandingRefused as refused:
        log.info("refused as expected: %s", refused)
    else:
        raise RuntimeError("a fresh checkpoint over a committed output was not refused")
    return L.read_landed(spark, landing)


def replay_from_position(spark: SparkSession, tables_dir: str, savepoint_id: int | None = None) -> DataFrame:
    """Land, into a new output with a new checkpoint, every message at or after
    a saved position (by default the earliest savepoint). Partitions the
    position does not name start at their earliest offset. The end positions
    of the replay are saved beside the output for later replays."""
    from landfall.sources.tables import table
    savepoints = table(spark, tables_dir, "savepoints")
    if savepoint_id is None:
        savepoint_id = savepoints.agg(F.min("savepoint_id")).first()[0]
    positions = savepoints.where(F.col("savepoint_id") == F.lit(savepoint_id))
    landing = new_landing(spark, "replay_from_position")
    topic = topic_table(tables_dir)
    next_id = savepoints.agg(F.max("savepoint_id")).first()[0] + 1
    L.replay(spark, topic, positions, landing, next_id, f"{landing.output}-positions")
    return L.read_landed(spark, landing)


def landing_batch_metrics(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per micro-batch of the landing: messages read, malformed payloads
    dropped and rows written, as counted inside the landing query."""
    landing = new_landing(spark, "landing_batch_metrics")
    run = L.run_landing(spark, topic_table(tables_dir).read_stream(spark), landing)
    rows = [(b["batch_id"], b["messages"], b["malformed"], b["written"], b["duration_ms"]) for b in run.batches]
    return spark.createDataFrame(
        rows, "batch_id bigint, messages bigint, malformed bigint, written bigint, duration_ms bigint")


def reconcile_publish_land(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per topic partition: messages read and malformed payloads dropped, as the landing
    query counted them, and the rows that its output holds. A row lost on the way to the
    output shows as a gap."""
    topic = topic_table(tables_dir)
    partitions = sorted(r[0] for r in topic.read(spark).select("partition").distinct().collect())
    landing = new_landing(spark, "reconcile_publish_land", keep=("partition",))
    run = L.run_landing(spark, topic.read_stream(spark), landing, partitions=partitions)
    return reconciled(spark, landing, run, partitions)


def reconciled(spark: SparkSession, landing: L.Landing, run: L.LandingRun, partitions: list[int]) -> DataFrame:
    """The counts of a run beside the rows of its output, which must hold ``partition``."""
    total = lambda name: sum(b.get(name, 0) for b in run.batches)
    counted = spark.createDataFrame([(p, total(f"messages_{p}"), total(f"malformed_{p}")) for p in partitions],
                                    "partition int, messages bigint, malformed bigint")
    landed = spark.read.parquet(landing.sink_path).groupBy("partition").agg(F.count("*").alias("landed"))
    return counted.join(landed, "partition", "left").select("partition", "messages", "malformed", F.coalesce("landed", F.lit(0)).alias("landed"))


def verify_landing(spark: SparkSession, topic: MessageTable, landing: L.Landing) -> DataFrame:
    """Compare a landing record by record with what its topic should have given: a row for
    each distinct record that landed too often or too rarely, resends included in
    ``expected``. The totals of missing and surplus rows are logged."""
    decoded = decode_lenient(topic.read(spark), landing.schema, keep=[])
    expected = sanitize_rename(decoded, landing.schema, names=landing.names) if landing.clean else decoded
    path = workspace.fresh_dir(spark, "verify_landing")
    audit.record_differences(expected, L.read_landed(spark, landing)).write.parquet(path)
    found = spark.read.parquet(path)
    more = F.col("landed") - F.col("expected")
    missing, surplus = found.agg(F.coalesce(F.sum(F.greatest(-more, F.lit(0))), F.lit(0)),
                                 F.coalesce(F.sum(F.greatest(more, F.lit(0))), F.lit(0))).first()
    log.info("landing %s: %d rows are missing, %d are surplus", landing.output, missing, surplus)
    return found


def quarantine_malformed_messages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Set aside every message whose payload cannot be decoded, with its
    position, key, bytes and size, in a quarantine table, while the landing of
    the well-formed messages goes on. Returns the quarantine table."""
    from landfall.operators.avro_decode import VALID, decode_payloads
    from landfall.streaming.drain import drain_to_parquet
    topic = topic_table(tables_dir)
    base = workspace.fresh_dir(spark, "quarantine_malformed_messages")
    checked = decode_payloads(topic.read_stream(spark), RETAIL_WIRE,
                              keep=["partition", "offset", "key", "value"])
    bad = checked.where(~F.col(VALID)).select(
        "partition", "offset", "key", "value", F.octet_length("value").alias("payload_bytes"))
    quarantine = drain_to_parquet(spark, bad, f"{base}/quarantine", f"{base}/quarantine-checkpoint")
    landing = L.Landing(output=f"{base}/output", checkpoint=f"{base}/checkpoint")
    L.run_landing(spark, topic.read_stream(spark), landing)
    return quarantine


def land_events_messages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Event rows turned into messages of the event schema, published to a
    message table and landed by the same decode-and-clean job, with the
    schema as a parameter."""
    from landfall.plans.topic_jobs import events_to_messages
    from landfall.schemas import EVENT_WIRE
    base = workspace.fresh_dir(spark, "land_events_messages")
    topic = MessageTable(f"{base}/messages")
    topic.publish(events_to_messages(spark, tables_dir))
    landing = L.Landing(output=f"{base}/output", checkpoint=f"{base}/checkpoint", schema=EVENT_WIRE,
                        names={f.name: f.name for f in EVENT_WIRE.fields})
    L.run_landing(spark, topic.read_stream(spark), landing)
    return L.read_landed(spark, landing)


LAND_EVENTS_MESSAGES_SQL = (
    "SELECT event_id, (epoch_us(ts) - ((epoch_us(ts) % 1000) + 1000) % 1000) // 1000 AS ts, user_id, "
    f"{duck.null_if_blank('event_type')} AS event_type, "
    "CASE WHEN isfinite(value) THEN value END AS value, "
    f"{duck.null_if_blank('props')} AS props FROM events")
