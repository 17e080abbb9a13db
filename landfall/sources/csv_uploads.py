"""Reading uploaded CSV files (ISO-8859-1, header line first, standard quoting).

An upload is one row with its bytes (``content``) - the ``csv_uploads`` table,
or ``binaryFile`` rows read from a folder of files. Each file is parsed inside
its own row with built-in expressions, so files are spread over tasks and
nothing is shuffled:

* bytes are decoded as ISO-8859-1;
* records are cut with a quote-aware pattern: a record ends at LF or CRLF
  outside quotes, a quoted cell may hold commas, line breaks and doubled
  quotes, and empty lines are skipped;
* cells are cut at commas outside quotes, unquoted, and an empty cell is null;
* cells are picked by header name, in whatever order the header lists them.

Spark's CSV reader cannot do this for a set of files whose headers differ in
order, and does not number records; both are needed to reject a file for a
short or long record and to name the bad record.

A file is rejected when it has an unterminated quote, lacks one of the named
columns, or has a record with more or fewer cells than the header. For the
load, a kept row (invoice number and stock code not blank) with a cell that
fails the strict parse rejects the file as well.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, functions as F

from landfall.functions import cells as C
from landfall.schemas import CSV_COLUMNS

ENCODING = "ISO-8859-1"
# A record: quoted cells (doubled quotes inside) or runs of anything but quotes and line ends.
# A carriage return ends a record only before a line feed.
RECORD = r'(?:"[^"]*+(?:""[^"]*+)*+"|[^"\r\n]++|\r(?!\n))++'
# A cell after its leading comma: a quoted cell or a run of anything but commas and quotes.
CELL = r',("[^"]*+(?:""[^"]*+)*+"|[^,"]*+)'
STRICT_CELLS = {"Quantity": "int", "InvoiceDate": "date", "UnitPrice": "double"}


def read_upload_folder(spark: SparkSession, location: str) -> DataFrame:
    """Uploads from a folder of CSV files: ``upload_id`` (a stable hash of the
    path), ``file_name`` (the path) and ``content``."""
    files = (spark.read.format("binaryFile").option("recursiveFileLookup", "true")
             .option("pathGlobFilter", "*.csv").load(location))
    return files.select(F.xxhash64("path").alias("upload_id"), F.col("path").alias("file_name"), "content")


def _unquote(cell: Column) -> Column:
    inner = F.regexp_replace(F.substring(cell, 2, 1 << 30), '"\\z', "")
    value = F.when(cell.startswith('"'), F.regexp_replace(inner, '""', '"')).otherwise(cell)
    return F.nullif(value, F.lit(""))


def split_cells(record: Column) -> Column:
    """The unquoted cells of one record; empty ones are null."""
    return F.transform(F.regexp_extract_all(F.concat(F.lit(","), record), F.lit(CELL), 1), _unquote)


def parse_uploads(uploads: DataFrame, columns=CSV_COLUMNS) -> DataFrame:
    """One row per upload with its header, its data records (as arrays of
    cells, in file order) and the reason it is rejected as CSV (null if not).

    Columns: ``upload_id, file_name, header, records, csv_reason`` plus one
    ``__pos_<name>`` column per wanted name (1-based position in the header).
    """
    text = F.decode(F.col("content"), ENCODING)
    all_records = F.regexp_extract_all(text, F.lit(RECORD), 0)
    quotes = F.length(text) - F.length(F.regexp_replace(text, '"', ""))
    parsed = uploads.select(
        "upload_id", "file_name",
        (F.pmod(quotes, F.lit(2)) == 1).alias("__odd_quotes"),
        split_cells(F.try_element_at(all_records, F.lit(1))).alias("header"),
        F.transform(F.slice(all_records, 2, 1 << 30), split_cells).alias("records"),
    )
    positions = [F.array_position(F.col("header"), F.lit(c)).cast("int").alias(f"__pos_{c}") for c in columns]
    parsed = parsed.select("*", *positions)
    missing = F.filter(F.array(*[F.when(F.col(f"__pos_{c}") == 0, F.lit(c)) for c in columns]),
                       lambda x: x.isNotNull())
    width = F.size("header")
    wrong = F.filter(F.transform("records", lambda r, i: F.when(F.size(r) != width, i + 1)),
                     lambda x: x.isNotNull())
    reason = (F.when(F.col("__odd_quotes"), F.lit("unterminated quote"))
              .when(F.col("header").isNull(), F.lit("no header"))
              .when(F.size(missing) > 0, F.concat(F.lit("missing column: "), F.array_join(missing, ", ")))
              .when(F.size(wrong) > 0, F.concat(
                  F.lit("record "), F.try_element_at(wrong, F.lit(1)).cast("string"),
                  F.lit(" has a wrong number of cells ("), F.size(wrong).cast("string"),
                  F.lit(" such records)"))))
    return parsed.select("*", reason.alias("csv_reason")).drop("__odd_quotes")


def cell(record: Column, name: str) -> Column:
    """The cell of ``name`` in a record, by the header position of that name."""
    pos = F.col(f"__pos_{name}")
    return F.when(pos > 0, F.try_element_at(record, pos))


def _kept(record: Column) -> Column:
    return C.null_if_blank(cell(record, "InvoiceNo")).isNotNull() & \
        C.null_if_blank(cell(record, "StockCode")).isNotNull()


def _bad_columns(record: Column) -> Column:
    """Names of the strictly parsed cells of a kept record that fail, in order."""
    checks = [F.when(~C.cell_ok(cell(record, n), kind), F.lit(n)) for n, kind in STRICT_CELLS.items()]
    return F.filter(F.array(*checks), lambda x: x.isNotNull())


def load_reason(parsed: DataFrame) -> Column:
    """Why a file would not load, or null: its CSV problem, else the first kept
    record with a cell that fails the strict parse. Computed within the file's row."""
    bad_cell = F.filter(
        F.transform("records", lambda r, i: F.when(
            (F.size(r) == F.size("header")) & _kept(r) & (F.size(_bad_columns(r)) > 0),
            F.concat(F.lit("record "), (i + 1).cast("string"), F.lit(": bad "),
                     F.array_join(_bad_columns(r), ", ")))),
        lambda x: x.isNotNull())
    return F.coalesce(F.col("csv_reason"), F.try_element_at(bad_cell, F.lit(1)))


def validate(parsed: DataFrame) -> DataFrame:
    """Per upload: number of records, status (``loaded`` or ``rejected``),
    number of kept rows for loaded files and the reason for rejected ones."""
    reason = load_reason(parsed)
    kept = F.size(F.filter("records", _kept))
    return parsed.select(
        "upload_id", "file_name",
        F.when(reason.isNull(), F.lit("loaded")).otherwise(F.lit("rejected")).alias("status"),
        F.size("records").cast("long").alias("records"),
        F.when(reason.isNull(), kept).cast("long").alias("kept"),
        reason.alias("reason"))


def _records_of(parsed: DataFrame, reason: Column, columns=CSV_COLUMNS) -> DataFrame:
    """The records of the files whose ``reason`` is null, exploded.

    The files are chosen inside the generator (the records of a rejected file
    become null, which explodes to nothing) rather than by a filter: a filter
    would be pushed below the projection that splits the file and would inline
    that splitting into every per-record check."""
    return parsed.select("upload_id", *[f"__pos_{c}" for c in columns],
                         F.posexplode(F.when(reason.isNull(), F.col("records"))).alias("record_no", "r"))


def scan_rows(parsed: DataFrame, columns=CSV_COLUMNS) -> DataFrame:
    """One row per data record of every file that is valid CSV, with the
    upload id and the wanted cells by name (spaces kept, empty as null)."""
    rows = _records_of(parsed, F.col("csv_reason"), columns)
    return rows.select("upload_id", *[cell(F.col("r"), c).alias(c) for c in columns])


def numbered_records(parsed: DataFrame) -> DataFrame:
    """Every data record with its number (from 1) and upload id."""
    return parsed.select("upload_id", "header", *[c for c in parsed.columns if c.startswith("__pos_")],
                         F.posexplode("records").alias("i", "r")).withColumn("record_no", F.col("i") + 1)


def bad_records(parsed: DataFrame) -> DataFrame:
    """Records that a lenient load sets aside: a wrong cell count, or a kept
    record with cells that fail the strict parse (named, in order)."""
    recs = numbered_records(parsed)
    bad = (F.when(F.size("r") != F.size("header"), F.array(F.lit("cell_count")))
           .when(_kept(F.col("r")), _bad_columns(F.col("r"))))
    return (recs.select("upload_id", F.col("record_no").cast("long").alias("record_no"), bad.alias("bad_columns"))
            .where(F.size(F.coalesce("bad_columns", F.array())) > 0))


def good_kept_cells(parsed: DataFrame, columns=CSV_COLUMNS) -> DataFrame:
    """Kept records whose cells all parse, from every file (the lenient load)."""
    recs = numbered_records(parsed)
    good = (F.size("r") == F.size("header")) & _kept(F.col("r")) & (F.size(_bad_columns(F.col("r"))) == 0)
    return recs.where(good).select("upload_id", *[cell(F.col("r"), c).alias(c) for c in columns])


def with_load_reason(parsed: DataFrame) -> DataFrame:
    """The parsed uploads with their ``load_reason`` column (null: loads)."""
    return parsed.withColumn("load_reason", load_reason(parsed))


def loadable_cells(parsed: DataFrame, columns=CSV_COLUMNS) -> DataFrame:
    """Cells of every record of the files that load fully (valid CSV and no bad
    kept cell); the key check and strict parse follow in the load. Uses the
    ``load_reason`` column when the caller has computed it already."""
    reason = F.col("load_reason") if "load_reason" in parsed.columns else load_reason(parsed)
    rows = _records_of(parsed, reason, columns)
    return rows.select("upload_id", *[cell(F.col("r"), c).alias(c) for c in columns])
