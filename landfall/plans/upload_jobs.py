"""Jobs over uploaded CSV files: the scan, validation, the lenient load with a
quarantine, and the strict load into a message table."""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, SparkSession, functions as F

from landfall import workspace
from landfall.operators import records as R
from landfall.plans.cell_jobs import PROGRESS_EVERY, publish_with_count
from landfall.sources import csv_uploads as U
from landfall.sources.messages import MessageTable
from landfall.sources.tables import spread, table

log = logging.getLogger(__name__)

UPLOADS = "csv_uploads"


def uploads(spark: SparkSession, tables_dir: str) -> DataFrame:
    return spread(spark, table(spark, tables_dir, UPLOADS).select("upload_id", "file_name", "content"), "upload_id")


def report_rejections(spark: SparkSession, parsed: DataFrame, reason_col: str = "csv_reason") -> str:
    """Write every rejected file with its reason to a report table, log each
    one, and return the table's path. Rows are streamed to the log one
    partition at a time, never gathered on the driver."""
    report = (parsed.where(F.col(reason_col).isNotNull())
              .select("upload_id", "file_name", F.col(reason_col).alias("reason")))
    path = workspace.fresh_dir(spark, "rejected_uploads")
    report.write.parquet(path)
    for r in spark.read.parquet(path).toLocalIterator():
        log.warning("rejected upload %s (%s): %s", r["upload_id"], r["file_name"], r["reason"])
    return path


def csv_scan(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The rows of every uploaded file that is valid CSV, cells picked by
    header name; rejected files are reported with their reason."""
    parsed = U.parse_uploads(uploads(spark, tables_dir)).cache()
    report_rejections(spark, parsed)
    return U.scan_rows(parsed)


def validate_uploads(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per upload: records, whether it loads or is rejected, kept rows and the
    reason; the report is written beside the other outputs."""
    report = U.validate(U.parse_uploads(uploads(spark, tables_dir)))
    path = workspace.fresh_dir(spark, "validate_uploads")
    report.write.parquet(path)
    return spark.read.parquet(path)


def quarantine_bad_cells(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Lenient load: records with a wrong cell count or kept records with
    unparsable cells go to a quarantine table naming what is wrong; the good
    kept rows of every file are published as messages."""
    parsed = U.parse_uploads(uploads(spark, tables_dir)).cache()
    base = workspace.fresh_dir(spark, "quarantine_bad_cells")
    U.bad_records(parsed).write.parquet(f"{base}/quarantine")
    good = U.good_kept_cells(parsed)
    publish_with_count(spark, R.to_messages(R.parse_cells(good, keep=["upload_id"]), extra=["upload_id"]),
                       MessageTable(f"{base}/messages"), extra=["upload_id"])
    return spark.read.parquet(f"{base}/quarantine")


def load_csv_files(spark: SparkSession, uploads_df: DataFrame, target: MessageTable,
                   progress_every: int | None = PROGRESS_EVERY) -> int:
    """The strict load: files that are valid CSV and whose kept rows all parse
    are keyed, encoded and appended to ``target`` with the upload each message
    came from; other files publish nothing and are reported with the reason.
    Progress is logged every ``progress_every`` messages and the count per file
    at the end. Returns the number of messages written."""
    parsed = U.with_load_reason(U.parse_uploads(uploads_df)).cache()
    report_rejections(spark, parsed, "load_reason")
    kept = R.require_keys(U.loadable_cells(parsed))
    messages = R.to_messages(R.parse_cells(kept, keep=["upload_id"]), extra=["upload_id"])
    published = publish_with_count(spark, messages, target, progress_every, extra=["upload_id"])
    if target.transport == "files":
        for r in spark.read.parquet(target.location).groupBy("upload_id").count().toLocalIterator():
            log.info("upload %s: %d messages published", r["upload_id"], r["count"])
    return published


def load_csv_to_messages_at(spark: SparkSession, location: str, destination: str | MessageTable) -> int:
    """Entry point: load the CSV files under ``location`` into a message table or topic,
    appending. A broker's topic gets key and value only."""
    target = destination if isinstance(destination, MessageTable) else MessageTable(destination)
    return load_csv_files(spark, U.read_upload_folder(spark, location), target)


def load_csv_to_messages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each upload loaded strictly into a new message table, which is read back
    with the upload each message came from."""
    target = MessageTable(workspace.fresh_dir(spark, "load_csv_to_messages"))
    load_csv_files(spark, uploads(spark, tables_dir), target)
    return spark.read.parquet(target.location).select("upload_id", "key", "value")
