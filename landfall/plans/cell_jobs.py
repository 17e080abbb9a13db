"""Jobs over CSV cells already split by header name (the ``invoice_cells``
table): the key check, strict parsing, message keys, lenient coercions, the
publishing load, the codec round trip and the CSV-to-landing slice.

All are narrow Spark jobs - scans, ``where`` and ``select`` - with no shuffle;
the only Python step is the Avro decoder of the round trip.
"""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, Observation, SparkSession, functions as F
from pyspark.sql import types as T

from landfall import workspace
from landfall.functions import cells as C
from landfall.operators import records as R
from landfall.operators.avro_decode import decode_strict as decode_strict_payloads
from landfall.plans import duck
from landfall.schemas import CSV_COLUMNS, RETAIL_WIRE
from landfall.sources.messages import MessageTable
from landfall.sources.tables import spread, table, table_path
from landfall.streaming import landing as L

log = logging.getLogger(__name__)

CELLS = "invoice_cells"
PROGRESS_EVERY = 50_000


def cells(spark: SparkSession, tables_dir: str) -> DataFrame:
    return spread(spark, table(spark, tables_dir, CELLS).select(*CSV_COLUMNS))


def require_keys(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rows that carry both an invoice number and a stock code, unchanged."""
    return R.require_keys(cells(spark, tables_dir))


REQUIRE_KEYS_SQL = duck.keyed()


def null_if_blank(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every cell trimmed of edge whitespace, blank cells as null."""
    return cells(spark, tables_dir).select(*[C.null_if_blank(c).alias(c) for c in CSV_COLUMNS])


NULL_IF_BLANK_SQL = "SELECT " + ", ".join(
    f"{duck.null_if_blank(c)} AS {c}" for c in CSV_COLUMNS) + " FROM invoice_cells"


def parse_int(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Quantity of keyed rows as a strict int32."""
    return R.parse_column(R.require_keys(cells(spark, tables_dir)), "Quantity", "int", "quantity_int")


PARSE_INT_SQL = (f"SELECT Quantity, {duck.int_value(duck.null_if_blank('Quantity'))} AS quantity_int "
                 f"FROM ({duck.keyed()})")


def parse_double(spark: SparkSession, tables_dir: str) -> DataFrame:
    """UnitPrice of keyed rows as a strict double (NaN and Infinity pass)."""
    return R.parse_column(R.require_keys(cells(spark, tables_dir)), "UnitPrice", "double", "unit_price")


PARSE_DOUBLE_SQL = (f"SELECT UnitPrice, {duck.double_value(duck.null_if_blank('UnitPrice'))} AS unit_price "
                    f"FROM ({duck.keyed()})")


def parse_epoch_millis(spark: SparkSession, tables_dir: str) -> DataFrame:
    """InvoiceDate of keyed rows as strict UTC epoch milliseconds."""
    return R.parse_column(R.require_keys(cells(spark, tables_dir)), "InvoiceDate", "date", "invoice_date")


PARSE_EPOCH_MILLIS_SQL = (
    f"SELECT InvoiceDate, {duck.epoch_millis(duck.null_if_blank('InvoiceDate'))} AS invoice_date "
    f"FROM ({duck.keyed()})")


def parse_rows(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Keyed rows as typed retail records, strictly."""
    return R.parse_rows(cells(spark, tables_dir))


def _parsed_sql_columns(names: dict[str, str] | None = None) -> str:
    names = names or {c: c for c in CSV_COLUMNS}
    exprs = {
        "InvoiceNo": duck.null_if_blank("InvoiceNo"),
        "StockCode": duck.null_if_blank("StockCode"),
        "Description": duck.null_if_blank("Description"),
        "Quantity": duck.int_value(duck.null_if_blank("Quantity")),
        "InvoiceDate": duck.epoch_millis(duck.null_if_blank("InvoiceDate")),
        "UnitPrice": duck.double_value(duck.null_if_blank("UnitPrice")),
        "CustomerID": duck.null_if_blank("CustomerID"),
        "Country": duck.null_if_blank("Country"),
    }
    return ", ".join(f"{exprs[c]} AS {names[c]}" for c in CSV_COLUMNS)


PARSE_ROWS_SQL = f"SELECT {_parsed_sql_columns()} FROM ({duck.keyed()})"


def message_key(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each kept row's message key: trimmed customer id, else trimmed invoice number."""
    return R.require_keys(cells(spark, tables_dir)).select(
        "InvoiceNo", "CustomerID", R.message_key().alias("message_key"))


MESSAGE_KEY_SQL = (f"SELECT InvoiceNo, CustomerID, coalesce({duck.null_if_blank('CustomerID')}, "
                   f"{duck.null_if_blank('InvoiceNo')}) AS message_key FROM ({duck.keyed()})")


def safe_int(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Lenient int of every Quantity cell: sign and digits within int32, untrimmed."""
    return cells(spark, tables_dir).select("Quantity", C.safe_int("Quantity", T.StringType()).alias("quantity_int"))


SAFE_INT_SQL = f"SELECT Quantity, {duck.int_value('Quantity')} AS quantity_int FROM invoice_cells"


def safe_long(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Lenient long of every InvoiceNo cell: sign and digits within int64, untrimmed."""
    return cells(spark, tables_dir).select(
        "InvoiceNo", C.safe_long("InvoiceNo", T.StringType()).alias("invoice_long"))


SAFE_LONG_SQL = f"SELECT InvoiceNo, {duck.long_value('InvoiceNo')} AS invoice_long FROM invoice_cells"


def safe_double(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Lenient double of every UnitPrice cell: finite numbers only."""
    return cells(spark, tables_dir).select(
        "UnitPrice", C.safe_double("UnitPrice", T.StringType()).alias("unit_price"))


SAFE_DOUBLE_SQL = (
    "SELECT UnitPrice, CASE WHEN isfinite(v) THEN v END AS unit_price FROM ("
    "SELECT UnitPrice, CASE WHEN regexp_full_match(UnitPrice, "
    f"'[\\x00-\\x20]*{duck.DOUBLE_PATTERN}[\\x00-\\x20]*') THEN TRY_CAST(regexp_replace("
    "regexp_replace(UnitPrice, '^[\\x00-\\x20]+|[\\x00-\\x20]+$', '', 'g'), '[dDfF]$', '') AS DOUBLE) END AS v "
    "FROM invoice_cells)")


# ------------------------------------------------------------------ publishing

def publish_with_count(spark: SparkSession, messages: DataFrame, target: MessageTable,
                       progress_every: int | None = None, extra: list[str] | None = None) -> int:
    """Append messages to ``target`` and return how many were written.

    The count is taken on the write itself with ``observe``. With
    ``progress_every``, progress is logged as the write's tasks finish, each
    time the running total passes a multiple of it.
    """
    obs = Observation("published")
    counted = messages.observe(obs, F.count(F.lit(1)).alias("published"))
    finish = None
    if progress_every:
        counted, finish = _with_progress(spark, counted, progress_every)
    try:
        target.publish(counted, extra=extra)
    finally:
        if finish is not None:
            finish()
    published = int(obs.get["published"])
    log.info("published %d messages to %s", published, target.location)
    return published


def _with_progress(spark: SparkSession, df: DataFrame, every: int):
    """Pass rows through unchanged while an accumulator counts them per Arrow
    batch; a driver thread logs each multiple of ``every`` the total passes."""
    import threading

    acc = spark.sparkContext.accumulator(0)

    def count_batches(batches):
        for b in batches:
            acc.add(b.num_rows)
            yield b

    stop = threading.Event()

    def report():
        mark = every
        done = False
        while not done:
            done = stop.wait(0.5)
            while acc.value >= mark:
                log.info("published %d messages so far", mark)
                mark += every

    thread = threading.Thread(target=report, daemon=True)
    thread.start()

    def finish():
        stop.set()
        thread.join()

    return df.mapInArrow(count_batches, df.schema), finish


def publish_invoice_cells(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The load at scale: keyed cells parsed strictly, keyed and encoded, and
    appended to a new message table, which is read back."""
    target = MessageTable(workspace.fresh_dir(spark, "publish_invoice_cells"))
    publish_with_count(spark, R.publishable_messages(cells(spark, tables_dir)), target)
    return target.read(spark).select("key", "value")


def published_count(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How many messages the load of the cells handed to the message table,
    with progress reported every 50,000 rows."""
    target = MessageTable(workspace.fresh_dir(spark, "published_count"))
    n = publish_with_count(spark, R.publishable_messages(cells(spark, tables_dir)), target,
                           progress_every=PROGRESS_EVERY)
    return spark.createDataFrame([(n,)], "published bigint")


PUBLISHED_COUNT_SQL = f"SELECT CAST(count(*) AS BIGINT) AS published FROM ({duck.keyed()})"


def roundtrip_messages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Parsed records encoded as payloads and decoded again with the same schema;
    the result equals the parsed records value for value."""
    messages = R.publishable_messages(cells(spark, tables_dir))
    return decode_strict_payloads(messages.select("value"), RETAIL_WIRE, keep=[])


ROUNDTRIP_MESSAGES_SQL = PARSE_ROWS_SQL


# ------------------------------------------------------------------ straight to the landing

def csv_to_landed(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Minimum slice: keyed cells parsed strictly, cleaned as the landing cleans,
    written to a new Parquet output by a stream that drains and stops, and read
    back. The landed total is logged."""
    base = workspace.fresh_dir(spark, "csv_to_landed")
    output, checkpoint = f"{base}/output", f"{base}/checkpoint"
    from landfall.sources.messages import stream_path
    from landfall.schemas import RETAIL_CELLS, RETAIL_LANDED
    stream = spark.readStream.schema(RETAIL_CELLS).parquet(stream_path(spark, table_path(tables_dir, CELLS)))
    landed = R.sanitize_rename(R.parse_rows(stream))
    query = (landed.writeStream.format("parquet").outputMode("append")
             .option("checkpointLocation", checkpoint).trigger(availableNow=True).start(output))
    query.awaitTermination()
    if query.exception() is not None:
        raise RuntimeError(f"csv_to_landed failed: {query.exception()}")
    out = spark.read.schema(RETAIL_LANDED).parquet(output)
    log.info("csv_to_landed: %d invoice lines landed", out.count())
    return out


CSV_TO_LANDED_SQL = (
    "SELECT InvoiceNo AS invoiceNo, StockCode AS stockCode, Description AS description, "
    "Quantity AS quantity, InvoiceDate AS invoiceDate, "
    "CASE WHEN isfinite(UnitPrice) THEN UnitPrice END AS unitPrice, CustomerID AS customerId, "
    f"Country AS country FROM ({PARSE_ROWS_SQL})")


def end_to_end_ingest(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Publish the cells as messages, land them, audit the landing, and report
    the three counts, which agree when every payload is well-formed."""
    from landfall.operators import audit
    base = workspace.fresh_dir(spark, "end_to_end_ingest")
    topic = MessageTable(f"{base}/messages")
    published = publish_with_count(spark, R.publishable_messages(cells(spark, tables_dir)), topic)
    landing = L.Landing(output=f"{base}/output", checkpoint=f"{base}/checkpoint")
    L.run_landing(spark, topic.read_stream(spark), landing)
    landed = L.read_landed(spark, landing).count()
    audited = audit.total_rows(spark, audit.rows_per_file(spark, landing.output)).first()[0]
    if not (published == landed == audited):
        log.warning("counts disagree: published %d, landed %d, audited %d", published, landed, audited)
    return spark.createDataFrame([(published, landed, int(audited))],
                                 "published bigint, landed bigint, audited bigint")


END_TO_END_INGEST_SQL = (
    "SELECT CAST(count(*) AS BIGINT) AS published, CAST(count(*) AS BIGINT) AS landed, "
    f"CAST(count(*) AS BIGINT) AS audited FROM ({duck.keyed()})")
