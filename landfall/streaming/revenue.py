"""Revenue per invoice hour and country, kept up to date from a message topic.

Producers resend messages, sometimes weeks later, so the stream remembers every keyed
message that it has counted, by a digest of its key and value. This state only grows; it
lives in RocksDB on the executors' disks and in the checkpoint, spread evenly by digest.
A group's totals change with each batch that adds to it, and only changed groups are
written. Readers take each group's newest row, so late lines always count, and a batch that
is repeated after a crash replaces its own rows."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from landfall import workspace
from landfall.operators.avro_decode import decode_lenient
from landfall.operators.records import sanitize_rename
from landfall.schemas import RETAIL_WIRE

HOUR_MS = 3_600_000
_STATE_STORE = "spark.sql.streaming.stateStore.providerClass"
_ROCKSDB = "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
_TOTALS = "lines bigint, sales double, refunds double"
REVENUE = f"hour_start bigint, country string, {_TOTALS}"


def message_identity() -> Column:
    """A digest that is equal for equal keys and values; messages without a key are told
    apart by their offset."""
    size = F.octet_length("key").cast("string").cast("binary")
    sent = F.concat(size, F.lit(b":"), F.col("key"), F.coalesce(F.col("value"), F.lit(b"")))
    return F.unhex(F.sha2(F.coalesce(sent, F.concat(F.lit("-"), F.col("offset").cast("string")).cast("binary")), 256))


def lines_sent_once(messages: DataFrame) -> DataFrame:
    """The cleaned records of well-formed messages; of messages with the same partition, key
    and value only one. Works on streams, where the memory of them has no end."""
    staged = messages.select("partition", "value", message_identity().alias("identity"))
    decoded = decode_lenient(staged, RETAIL_WIRE, keep=["partition", "identity"])
    clean = sanitize_rename(decoded, RETAIL_WIRE, keep=["partition", "identity"])
    return clean.dropDuplicates(["partition", "identity"]).drop("partition", "identity")


def revenue_per_hour(lines: DataFrame) -> DataFrame:
    """Lines, sales and refunds per hour of the invoice date and country; null is a group of
    its own. A line without a quantity or price only counts as a line."""
    amount = F.col("quantity") * F.col("unitPrice")
    start = F.col("invoiceDate") - F.pmod(F.col("invoiceDate"), F.lit(HOUR_MS))
    total = lambda some: F.coalesce(F.sum(F.when(some, amount)), F.lit(0.0))
    return (lines.groupBy(start.alias("hour_start"), "country")
            .agg(F.count(F.lit(1)).alias("lines"), total(amount > 0).alias("sales"), total(amount < 0).alias("refunds")))


def update_revenue(spark: SparkSession, messages: DataFrame, output: str, checkpoint: str) -> None:
    """Count the messages of a stream that the checkpoint has not seen yet, and stop. Each
    checkpoint belongs to one output."""
    def write(changed: DataFrame, batch: int) -> None:
        changed.withColumn("batch", F.lit(batch).cast("long")).write.mode("append").parquet(output)

    before = spark.conf.get(_STATE_STORE, None)
    spark.conf.set(_STATE_STORE, _ROCKSDB)
    try:
        query = (revenue_per_hour(lines_sent_once(messages)).writeStream.outputMode("update").foreachBatch(write)
                 .option("checkpointLocation", checkpoint).trigger(availableNow=True).start())
    finally:
        if before is None:
            spark.conf.unset(_STATE_STORE)
        else:
            spark.conf.set(_STATE_STORE, before)
    query.awaitTermination()


def read_revenue(spark: SparkSession, output: str) -> DataFrame:
    """The newest totals of each hour and country; nothing if no batch has been written."""
    if not workspace.path_exists(spark, output):
        return spark.createDataFrame([], REVENUE)
    totals = F.struct("lines", "sales", "refunds")
    return (spark.read.schema(f"{REVENUE}, batch bigint").parquet(output).groupBy("hour_start", "country")
            .agg(F.max_by(totals, "batch").alias("newest")).select("hour_start", "country", "newest.*"))
