"""Whole invoices put together from the lines of a message topic."""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, SparkSession, functions as F

from landfall.plans.landing_jobs import new_landing, topic_table
from landfall.sources.messages import MessageTable
from landfall.streaming import landing as L
from landfall.streaming.revenue import message_identity

log = logging.getLogger(__name__)

POSITION = ("partition", "offset")


def land_lines(spark: SparkSession, topic: MessageTable, landing: L.Landing) -> L.LandingRun:
    """Land the topic's new messages once, each with its position and identity. A landing
    that is run again goes on from its checkpoint; it must keep ``partition``, ``offset``
    and ``identity``."""
    return L.run_landing(spark, topic.read_stream(spark).withColumn("identity", message_identity()), landing)


def assemble(lines: DataFrame) -> DataFrame:
    """One row per invoice number with its lines in the order of their positions.

    Messages that were sent again count once, at their smallest offset. Lines without an
    invoice number are left out. As each invoice is one record, its lines must fit in a
    task's memory; everything else is combined before the shuffle."""
    first = lines.groupBy("partition", "identity").agg(F.min_by(F.struct(*lines.columns), "offset").alias("line")).select("line.*")
    at = F.struct(*POSITION)
    amount = F.coalesce(F.col("quantity") * F.col("unitPrice"), F.lit(0.0))
    known = lambda c: F.min_by(c, F.when(F.col(c).isNotNull(), at))
    line = F.struct(*POSITION, F.struct("stockCode", "description", "quantity", "unitPrice").alias("line"))
    return (first.where("invoiceNo IS NOT NULL").groupBy(F.col("invoiceNo").alias("invoice_no"))
            .agg(known("customerId").alias("customer_id"), known("country").alias("country"), F.min("invoiceDate").alias("invoice_date"),
                 F.count("*").alias("line_count"), F.sum(amount).alias("total"), F.array_sort(F.collect_list(line)).alias("placed"))
            .select("invoice_no", "customer_id", "country", "invoice_date", "line_count", "total",
                    F.transform("placed", lambda x: x["line"]).alias("lines")))


def assemble_invoices(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The topic's invoice lines as whole invoices; late lines join theirs."""
    landing = new_landing(spark, "assemble_invoices", keep=(*POSITION, "identity"))
    land_lines(spark, topic_table(tables_dir), landing)
    lines = spark.read.parquet(landing.output).drop(L.BUCKET)
    log.info("%d landed lines have no invoice number", lines.where("invoiceNo IS NULL").count())
    return assemble(lines)
