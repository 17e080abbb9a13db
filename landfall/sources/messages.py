"""Message tables: where keyed messages are published and read from.

Two transports share one layout - columns ``key binary, value binary`` and,
where known, ``topic``, ``partition``, ``offset`` and ``ts``:

* ``files``: a message table kept as Parquet files in a directory. Publishing
  appends new files (never overwrites); reading as a stream uses Spark's file
  source, which starts from the earliest files and remembers in its checkpoint
  which ones it has consumed.
* ``kafka``: Spark's Kafka connector. Only options are set here; it needs the
  ``spark-sql-kafka`` package on the classpath and a reachable broker.
"""

from __future__ import annotations

from dataclasses import dataclass, field

from pyspark.sql import DataFrame, SparkSession, functions as F

from landfall import workspace
from landfall.schemas import MESSAGES

# Files per micro-batch of a file-table stream unless told otherwise: an
# availableNow drain of a large backlog then commits in bounded batches, so a
# failure repeats at most one batch.
DEFAULT_FILES_PER_TRIGGER = 1000


@dataclass
class MessageTable:
    """A place messages live: a directory of Parquet files or a Kafka topic."""

    location: str
    transport: str = "files"
    topic: str | None = None
    kafka_options: dict = field(default_factory=dict)

    def _kafka(self, reader):
        reader = reader.format("kafka").option("subscribe", self.topic)
        for k, v in self.kafka_options.items():
            reader = reader.option(k, v)
        return reader

    def read(self, spark: SparkSession) -> DataFrame:
        """The whole table as a batch DataFrame."""
        if self.transport == "kafka":
            return (self._kafka(spark.read).option("startingOffsets", "earliest")
                    .option("endingOffsets", "latest").load()
                    .withColumnRenamed("timestamp", "ts"))
        return spark.read.schema(MESSAGES).parquet(self.location)

    def read_stream(self, spark: SparkSession, *, max_per_trigger: int | None = None,
                    max_files_per_trigger: int | None = None,
                    starting_offsets: str | None = None) -> DataFrame:
        """The table as an unbounded stream, starting from the earliest messages.

        Spark's Kafka source starts at the latest offsets unless told
        otherwise, so ``earliest`` is set explicitly. For a file table the
        earliest position is the default. ``max_per_trigger`` bounds the
        messages per micro-batch (``maxOffsetsPerTrigger``); for files the bound
        is by file count, so tables meant for throttled reads are published
        with a bounded number of records per file.
        """
        if self.transport == "kafka":
            reader = self._kafka(spark.readStream).option(
                "startingOffsets", starting_offsets or "earliest")
            if max_per_trigger:
                reader = reader.option("maxOffsetsPerTrigger", str(max_per_trigger))
            return reader.load().withColumnRenamed("timestamp", "ts")
        reader = spark.readStream.schema(MESSAGES).option(
            "maxFilesPerTrigger", str(max_files_per_trigger or DEFAULT_FILES_PER_TRIGGER))
        return reader.parquet(stream_path(spark, self.location))

    def publish(self, messages: DataFrame, *, max_records_per_file: int | None = None,
                extra: list[str] | None = None) -> None:
        """Append messages. Missing message-table columns are filled with nulls and
        ``extra`` columns (such as the upload a message came from) are kept; the
        write is append-only and a failed write fails the job."""
        if self.transport == "kafka":
            writer = messages.select("key", "value").write.format("kafka").option("topic", self.topic)
            opts = {"kafka.acks": "all", "kafka.linger.ms": "50", **self.kafka_options}
            for k, v in opts.items():
                writer = writer.option(k, v)
            writer.save()
            return
        writer = conform(messages, extra).write.mode("append")
        if max_records_per_file:
            writer = writer.option("maxRecordsPerFile", str(max_records_per_file))
        writer.parquet(self.location)


def stream_path(spark: SparkSession, location: str) -> str:
    """The path to hand to the file stream source. It accepts a directory or a
    glob; a table kept as one file is read through a glob matching only it."""
    fs, jpath = workspace.hadoop_fs(spark, location)
    if fs.exists(jpath) and fs.getFileStatus(jpath).isFile():
        head, last = location[:-1], location[-1]
        return f"{head}[{last}]"
    return location


def conform(messages: DataFrame, extra: list[str] | None = None) -> DataFrame:
    """Select the message-table columns, filling absent ones with typed nulls."""
    have = set(messages.columns)
    return messages.select(*[
        (F.col(f.name) if f.name in have else F.lit(None)).cast(f.dataType).alias(f.name)
        for f in MESSAGES.fields
    ], *(extra or []))


def kafka_table(topic: str, bootstrap_servers: str, **options) -> MessageTable:
    """A Kafka topic as a message table."""
    return MessageTable(location=topic, transport="kafka", topic=topic,
                        kafka_options={"kafka.bootstrap.servers": bootstrap_servers, **options})
