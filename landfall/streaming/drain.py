"""Helpers to run a streaming query to completion.

``drain_to_parquet`` appends a stream to a Parquet output under its own
checkpoint with the ``availableNow`` trigger, so every available message is
processed exactly once and the query stops; the output is then read back
through its commit log. ``print_to_console`` is the debug view.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T


def drain_to_parquet(spark: SparkSession, stream: DataFrame, output: str, checkpoint: str,
                     partition_by: list[str] | None = None) -> DataFrame:
    writer = (stream.writeStream.format("parquet").outputMode("append")
              .option("checkpointLocation", checkpoint).trigger(availableNow=True))
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    query = writer.start(output)
    query.awaitTermination()
    if query.exception() is not None:
        raise RuntimeError(f"stream to {output} failed: {query.exception()}")
    return read_back(spark, output, stream.schema)


def read_back(spark: SparkSession, output: str, schema: T.StructType) -> DataFrame:
    """The committed rows of a file-sink output; empty when nothing was committed."""
    from landfall import workspace
    if not workspace.list_names(spark, f"{output}/_spark_metadata"):
        return spark.createDataFrame([], schema)
    return spark.read.schema(schema).parquet(output).select(*schema.fieldNames())


def print_to_console(lines: DataFrame, checkpoint: str) -> None:
    """Print every value of the one column of ``lines``, whole, and stop when drained.
    Each task prints its own rows, to its executor's log on a cluster."""
    def show(row):
        print(row[0])

    query = (lines.writeStream.foreach(show).option("checkpointLocation", checkpoint)
             .trigger(availableNow=True).start())
    query.awaitTermination()
    if query.exception() is not None:
        raise RuntimeError(f"console view failed: {query.exception()}")
