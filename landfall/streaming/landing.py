"""The landing: a Structured Streaming job that reads messages from the
earliest position, drops malformed payloads, cleans and renames the records
and appends them to Parquet exactly once.

Exactly-once comes from Spark's file sink: each micro-batch writes its files
and then records them in the output's ``_spark_metadata`` log; readers of the
output root see only logged files, and a restarted query skips batch ids that
are already in the log. This holds only while one checkpoint stays bound to one
output, so ``start_landing`` refuses

* a checkpoint that was used for another output, and
* a fresh checkpoint over an output that already holds committed batches (the
  sink would silently skip the new query's first batches).

Counts of messages read, malformed payloads dropped and rows written are taken
inside the landing query itself with ``DataFrame.observe`` and reported per
micro-batch.
"""

from __future__ import annotations

import json
import logging
import threading
from collections import defaultdict
from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame, SparkSession, functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQueryListener

from landfall import workspace
from landfall.functions.cells import lenient_epoch_millis, null_if_blank
from landfall.operators.avro_decode import VALID, decode_payloads
from landfall.operators.records import sanitize_rename
from landfall.schemas import LANDED_NAMES, RETAIL_WIRE
from landfall.sources.messages import MessageTable

log = logging.getLogger(__name__)

BUCKET = "bucket"
HOUR_FORMAT = "yyyy-MM-dd--HH"
METRICS = "landing"
OUTPUT_MARKER = "landfall-output"


class LandingRefused(RuntimeError):
    """A landing start that would lose or duplicate data."""


def hour_bucket(ts: Column) -> Column:
    """``yyyy-MM-dd--HH`` of the UTC hour of a timestamp, independent of the
    session time zone."""
    secs = F.unix_seconds(ts)
    day = F.floor(secs / F.lit(86400)).cast("int")
    hour = F.pmod(F.floor(secs / F.lit(3600)), F.lit(24)).cast("int")
    return F.concat(F.date_format(F.date_from_unix_date(day), "yyyy-MM-dd"), F.lit("--"),
                    F.lpad(hour.cast("string"), 2, "0"))


def wall_clock_bucket() -> Column:
    """The hour of the wall clock at write time; inside a micro-batch
    ``current_timestamp()`` is the batch's start time."""
    return hour_bucket(F.current_timestamp())


def fixed_bucket(name: str = "bucket-0") -> Column:
    return F.lit(name)


@dataclass
class Landing:
    """Where and how records land.

    ``schema`` is the wire record, ``names`` maps wire names to landed names,
    ``bucket`` chooses each row's directory (default: the wall-clock hour) and
    ``clean`` switches between the cleaning landing and a verbatim archive. The message
    columns in ``keep`` land beside the record, for checks of what was written.
    ``text_date`` names a text field that holds dates: it lands as epoch milliseconds, or
    null where it can't be read, and such texts are counted.
    """

    output: str
    checkpoint: str
    schema: T.StructType = RETAIL_WIRE
    names: dict = field(default_factory=lambda: dict(LANDED_NAMES))
    bucket: Column | None = None
    clean: bool = True
    strict: bool = False
    directory: str | None = None
    keep: tuple[str, ...] = ()
    text_date: str | None = None

    @property
    def sink_path(self) -> str:
        """Where the file sink writes: the output itself (one sub-folder per
        bucket when ``directory`` is None, flat when it is ''), or a single fixed
        folder below it."""
        return f"{self.output}/{self.directory}" if self.directory else self.output

    def landed_schema(self) -> T.StructType:
        if not self.clean:
            return self.schema
        return T.StructType([T.StructField(self.names.get(f.name, f.name), T.LongType() if f.name == self.text_date else f.dataType)
                             for f in self.schema.fields])


def land_records(messages: DataFrame, landing: Landing,
                 partitions: list[int] | None = None) -> DataFrame:
    """The landing transformation on a (streaming or batch) message DataFrame.

    Only ``value`` and the bucket cross into the decoder. With ``partitions``,
    messages, malformed payloads and written rows are also counted per topic
    partition, inside the same query.
    """
    if landing.directory is not None:
        bucket = F.lit(landing.directory)
    else:
        bucket = landing.bucket if landing.bucket is not None else wall_clock_bucket()
    extra = list(dict.fromkeys([*landing.keep, *(["partition"] if partitions else [])]))
    staged = messages.select(F.col("value"), bucket.alias(BUCKET), *extra)
    if landing.directory is None and landing.bucket is not None:
        # Buckets taken from the data: a backfill spans thousands of hours, a
        # live batch a few hot ones. Range-partitioning on (bucket, payload hash)
        # gives each task a contiguous slice, so a batch writes about
        # tasks + buckets files instead of tasks x buckets, and a hot bucket is
        # still split over many tasks by the hash. It comes before the decoder,
        # since sampling the ranges runs everything below it twice.
        staged = staged.repartitionByRange(F.col(BUCKET), F.xxhash64("value"))
    decoded = decode_payloads(staged, landing.schema, keep=[BUCKET] + extra)
    metrics = [
        F.count(F.lit(1)).alias("messages"),
        F.count_if(~F.col(VALID)).alias("malformed"),
        F.count_if(F.col(VALID)).alias("written"),
    ]
    for p in partitions or []:
        here = F.col("partition") == F.lit(p)
        metrics += [F.count_if(here).alias(f"messages_{p}"),
                    F.count_if(here & ~F.col(VALID)).alias(f"malformed_{p}"),
                    F.count_if(here & F.col(VALID)).alias(f"written_{p}")]
    if landing.text_date:
        text = null_if_blank(landing.text_date)
        read = decoded.withColumn("__text", text).withColumn(landing.text_date, lenient_epoch_millis(F.col("__text")))
        metrics.append(F.count_if(F.col("__text").isNotNull() & F.col(landing.text_date).isNull()).alias("unread_dates"))
        decoded = read
    counted = decoded.observe(METRICS, *metrics)
    if landing.strict:
        kept = counted.where(F.when(F.col(VALID), F.lit(True)).otherwise(
            F.raise_error(F.lit("malformed Avro payload"))))
    else:
        kept = counted.where(F.col(VALID))
    if landing.clean:
        out = sanitize_rename(kept, landing.schema, landing.landed_schema(), names=landing.names, keep=[BUCKET, *landing.keep])
    else:
        out = kept.select(*[F.col(f.name) for f in landing.schema.fields], F.col(BUCKET), *landing.keep)
    return out.drop(BUCKET) if landing.directory is not None else out


def _sink_log_batches(spark: SparkSession, output: str) -> list[str]:
    return [n for n in workspace.list_names(spark, f"{output}/_spark_metadata")
            if n.split(".")[0].isdigit()]


def _checkpoint_is_fresh(spark: SparkSession, checkpoint: str) -> bool:
    return not any(n.split(".")[0].isdigit()
                   for n in workspace.list_names(spark, f"{checkpoint}/offsets"))


def check_binding(spark: SparkSession, landing: Landing) -> None:
    """Refuse starts that break exactly-once; bind a new checkpoint to its output."""
    marker = f"{landing.checkpoint}/{OUTPUT_MARKER}"
    bound = workspace.read_text(spark, marker)
    if bound is not None and bound != landing.output:
        raise LandingRefused(
            f"checkpoint {landing.checkpoint} belongs to output {bound}, not {landing.output}")
    if _checkpoint_is_fresh(spark, landing.checkpoint) and _sink_log_batches(spark, landing.sink_path):
        raise LandingRefused(
            f"output {landing.output} already holds committed batches; starting it with the fresh "
            f"checkpoint {landing.checkpoint} would silently skip new batches. Resume with the "
            f"output's own checkpoint, or land into a new output.")
    if bound is None:
        workspace.write_text(spark, marker, landing.output)


@dataclass
class LandingRun:
    """What one run of the landing did, per micro-batch."""

    batches: list[dict]

    @property
    def messages(self) -> int:
        return sum(b["messages"] for b in self.batches)

    @property
    def malformed(self) -> int:
        return sum(b["malformed"] for b in self.batches)

    @property
    def written(self) -> int:
        return sum(b["written"] for b in self.batches)

    @property
    def unread_dates(self) -> int:
        return sum(b.get("unread_dates", 0) for b in self.batches)


class _Progress(StreamingQueryListener):
    """Keeps the progress of every micro-batch, however many there are."""

    def __init__(self):
        self.batches: dict[str, list] = {}
        self.ended: dict[str, threading.Event] = defaultdict(threading.Event)

    def onQueryStarted(self, event):
        pass

    def onQueryProgress(self, event):
        self.batches.setdefault(str(event.progress.runId), []).append(event.progress)

    def onQueryIdle(self, event):
        pass

    def onQueryTerminated(self, event):
        self.ended[str(event.runId)].set()

    def of(self, query) -> list:
        """All batches of a query that has stopped; its events may still be on their way."""
        if not self.ended[str(query.runId)].wait(120):
            raise RuntimeError(f"no end of query {query.runId} was reported; its counts may be incomplete")
        return self.batches.get(str(query.runId), [])


def _batch_metrics(progress: list) -> list[dict]:
    out = []
    for p in progress:
        m = p.observedMetrics.get(METRICS) if p.observedMetrics else None
        if p.numInputRows == 0 and m is None:
            continue
        row = m.asDict() if m is not None else {"messages": 0, "malformed": 0, "written": 0}
        entry = {"batch_id": p.batchId, "input_rows": int(p.numInputRows),
                 "duration_ms": p.batchDuration}
        entry.update({k: int(v or 0) for k, v in row.items()})
        out.append(entry)
    return out


def start_landing(spark: SparkSession, messages: DataFrame, landing: Landing,
                  trigger: dict | None = None, query_name: str | None = None,
                  partitions: list[int] | None = None):
    """Start the landing query on a streaming message DataFrame and return it.

    ``trigger`` is passed to ``DataStreamWriter.trigger``; the default drains
    what is available and stops. Commits happen per micro-batch.
    """
    check_binding(spark, landing)
    records = land_records(messages, landing, partitions)
    writer = (records.writeStream.format("parquet").outputMode("append")
              .option("checkpointLocation", landing.checkpoint))
    if landing.directory is None:
        writer = writer.partitionBy(BUCKET)
    if query_name:
        writer = writer.queryName(query_name)
    writer = writer.trigger(**(trigger or {"availableNow": True}))
    return writer.start(landing.sink_path)


def run_landing(spark: SparkSession, messages: DataFrame, landing: Landing,
                trigger: dict | None = None, drain_and_stop: bool = True,
                partitions: list[int] | None = None) -> LandingRun:
    """Run the landing until the available input is processed, then stop.

    With the default ``availableNow`` trigger the query stops by itself. With a
    processing-time trigger (for example every 5 seconds) the query keeps
    committing on schedule until all available input is processed and is then
    stopped; the checkpoint stays for a later restart.
    """
    progress = _Progress()
    spark.streams.addListener(progress)
    try:
        query = start_landing(spark, messages, landing, trigger, partitions=partitions)
        try:
            if trigger is None or "availableNow" in trigger or "once" in trigger:
                query.awaitTermination()
            elif drain_and_stop:
                query.processAllAvailable()
        finally:
            if query.isActive:
                query.stop()
        batches = progress.of(query)
    finally:
        spark.streams.removeListener(progress)
    err = query.exception()
    if err is not None:
        raise RuntimeError(f"landing failed: {err}")
    run = LandingRun(_batch_metrics(batches))
    log.info("landing %s: %d messages, %d malformed dropped, %d rows written in %d batches",
             landing.output, run.messages, run.malformed, run.written, len(run.batches))
    return run


def read_landed(spark: SparkSession, landing: Landing) -> DataFrame:
    """The landed rows, read through the output's commit log (uncommitted files
    are never seen). An output with no committed files reads as empty."""
    return read_landed_with_bucket(spark, landing).select(*landing.landed_schema().fieldNames())


def read_landed_with_bucket(spark: SparkSession, landing: Landing) -> DataFrame:
    """The landed rows and the directory (bucket) each one landed in."""
    schema = landing.landed_schema()
    with_bucket = T.StructType(schema.fields + [T.StructField(BUCKET, T.StringType())])
    if not _sink_log_batches(spark, landing.sink_path):
        return spark.createDataFrame([], with_bucket)
    if landing.directory is not None:
        return (spark.read.schema(schema).parquet(landing.sink_path)
                .withColumn(BUCKET, F.lit(landing.directory or None).cast("string")))
    return spark.read.schema(with_bucket).parquet(landing.output)


# ------------------------------------------------------------------ positions

def _all(conditions: list[Column], default: bool) -> Column:
    """All conditions, joined as a flat tree, however many there are."""
    while len(conditions) > 1:
        conditions = [a & b for a, b in zip(conditions[::2], conditions[1::2])] + conditions[len(conditions) & ~1:]
    return conditions[0] if conditions else F.lit(default)


def _before(positions: DataFrame) -> list[Column]:
    """For each saved position (one for each partition of a topic), whether a message comes
    before it. Comparisons with constants reach the Parquet scan, which skips row groups."""
    rows = positions.select("topic", "partition", "next_offset").collect()
    return [(F.col("topic") == r[0]) & (F.col("partition") == r[1]) & (F.col("offset") < r[2]) for r in rows]


def from_positions(messages: DataFrame, positions: DataFrame) -> DataFrame:
    """Messages at or after saved per-partition positions (``topic, partition,
    next_offset``); partitions without a position start at their earliest
    offset. Works on streams and on batches."""
    return messages.where(_all([~before for before in _before(positions)], True))


def until_positions(messages: DataFrame, positions: DataFrame) -> DataFrame:
    """Messages before saved positions; partitions without a position have none."""
    return messages.where(~_all([~before for before in _before(positions)], True))


def kafka_starting_offsets(positions: DataFrame) -> str:
    """``startingOffsets`` JSON for Spark's Kafka source from saved positions."""
    spec: dict = {}
    for r in positions.select("topic", "partition", "next_offset").collect():
        spec.setdefault(r["topic"], {})[str(r["partition"])] = int(r["next_offset"])
    return json.dumps(spec)


def end_positions(messages: DataFrame, savepoint_id: int, start: DataFrame | None = None) -> DataFrame:
    """Positions after the given messages: per topic partition, the first offset
    not yet consumed. Saved as a table, they start later replays. A partition without
    newer messages keeps its position from ``start``."""
    at = ["topic", "partition"]
    ends = messages.select(*at, (F.col("offset") + 1).alias("next_offset"))
    if start is not None:
        ends = ends.union(start.select(*at, "next_offset"))
    return (ends.groupBy(*at).agg(F.max("next_offset").alias("next_offset"))
            .select(F.lit(savepoint_id).cast("long").alias("savepoint_id"),
                    F.current_timestamp().alias("taken_at"), *at, "next_offset"))


def replay(spark: SparkSession, topic: MessageTable, positions: DataFrame, landing: Landing, savepoint_id: int,
           end_path: str, trigger: dict | None = None, max_files_per_trigger: int | None = None) -> LandingRun:
    """Land what lies between saved positions and the topic's end, and save that end at
    ``end_path`` for the next replay.

    The end is fixed first, so messages that arrive meanwhile are left to the next replay
    and land once. A replay that is run again keeps the end that it has saved."""
    if not workspace.path_exists(spark, f"{end_path}/_SUCCESS"):
        end_positions(from_positions(topic.read(spark), positions), savepoint_id, positions).write.mode("overwrite").parquet(end_path)
    ends = spark.read.parquet(end_path)
    offsets = None
    if topic.transport == "kafka":
        # The broker wants a position for every partition; earliest is -2.
        known = positions.select("topic", "partition", "next_offset")
        offsets = kafka_starting_offsets(known.union(ends.join(known, ["topic", "partition"], "left_anti").select("topic", "partition", F.lit(-2))))
    stream = topic.read_stream(spark, starting_offsets=offsets, max_files_per_trigger=max_files_per_trigger)
    return run_landing(spark, until_positions(from_positions(stream, positions), ends), landing, trigger)
