"""One CSV file of any size, read in blocks by many tasks.

A line break ends a record only outside quotes, and whether a block starts inside quotes
depends on all bytes before it. So a first pass counts the lines and quotes of each block.
Running totals over the blocks tell where each one stands, and each block is then cut into
records on its own. Records that reach over the end of a block are put together from their
parts, of which a block has two at most."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession, Window, functions as F

from landfall.schemas import CSV_COLUMNS
from landfall.sources.csv_uploads import ENCODING, split_cells

#: Lines that the header may have.
HEADER_LINES = 100
_PARTS = "line_no long, record binary, block long, closed boolean"


class _Parts:
    """Records found so far, and the one that is still open."""

    def __init__(self):
        self.rows: list[tuple] = []
        self.open: list | None = None  # line number (none if it began in an earlier block) and lines

    def close(self, block: int | None, closed: bool) -> None:
        if self.open is not None:
            line, lines = self.open
            whole = closed and line is not None
            self.rows.append((line, b"\n".join(lines), None if whole else block, closed))
            self.open = None

    def take(self) -> pa.RecordBatch:
        rows, self.rows = self.rows, []
        kinds = pa.int64(), pa.binary(), pa.int64(), pa.bool_()
        return pa.RecordBatch.from_arrays([pa.array([r[i] for r in rows], k) for i, k in enumerate(kinds)], names=["line_no", "record", "block", "closed"])


def _records(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Cut lines, which come in the order of their block, into records. Parts of records that
    lie in several blocks have the block's place."""
    parts, block, inside, line = _Parts(), None, 0, 0
    for batch in batches:
        blocks = batch.column("block").to_numpy()
        cuts = [0, *(np.flatnonzero(blocks[1:] != blocks[:-1]) + 1).tolist(), len(blocks)]
        for lo, hi in zip(cuts, cuts[1:]):
            if lo == hi:
                continue
            if blocks[lo] != block:
                parts.close(block, False)
                block, inside, line = int(blocks[lo]), batch.column("odd")[lo].as_py(), batch.column("lines_before")[lo].as_py()
                parts.open = [None, []] if inside else None
            value = batch.column("value").slice(lo, hi - lo)
            after = (inside + np.cumsum(pc.count_substring(value, pattern='"').to_numpy(zero_copy_only=False))) & 1
            before = np.append(inside, after[:-1])
            single = (before == 0) & (after == 0)
            yield pa.RecordBatch.from_arrays([pa.array(line + 1 + np.flatnonzero(single)), value.filter(pa.array(single)),
                                              pa.nulls(int(single.sum()), pa.int64()), pa.array(np.ones(single.sum(), bool))],
                                             names=["line_no", "record", "block", "closed"])
            for i in np.flatnonzero(~single).tolist():
                if not before[i]:
                    parts.open = [line + 1 + i, []]
                parts.open[1].append(value[i].as_py())
                if not after[i]:
                    parts.close(block, True)
            inside, line = int(after[-1]), line + hi - lo
        yield parts.take()
    parts.close(block, False)
    yield parts.take()


def _header(lines: DataFrame, encoding: str) -> list[str]:
    """The cells of the first record."""
    text = []
    for row in lines.where("block = 0").select("value").head(HEADER_LINES):
        text.append(bytes(row[0]).decode(encoding))
        if "\n".join(text).count('"') % 2 == 0:
            break
    else:
        raise ValueError(f"no header in the first {HEADER_LINES} lines" if text else "the file is empty")
    found = lines.sparkSession.createDataFrame([("\n".join(text).removesuffix("\r"),)], "record string")
    return found.select(split_cells(F.col("record"))).first()[0]


def read_large_csv(spark: SparkSession, path: str, columns: list[str] = CSV_COLUMNS, encoding: str = ENCODING) -> DataFrame:
    """``line_no``, the line on which each record starts (the header is on line 1), and the
    cells of ``columns``, found by the names in the header.

    Quotes are doubled within quoted cells, records end at LF or CRLF, empty lines are
    skipped, and empty cells are null. A record with too few or too many cells, or a quote
    that never ends, fails the job with its line. The encoding must keep ASCII bytes as they
    are, and the file must not be compressed, or a single task reads it."""
    quotes = F.octet_length("value") - F.octet_length(F.replace("value", F.lit('"'), F.lit("")))
    text = spark.read.option("lineSep", "\n").text(path).select(F.col("_metadata.file_block_start").alias("block"), "value")
    before = Window.orderBy("block").rowsBetween(Window.unboundedPreceding, -1)
    so_far = lambda c: F.coalesce(F.sum(c).over(before), F.lit(0))
    blocks = (text.groupBy("block").agg(F.count("*").alias("lines"), F.sum(quotes).alias("quotes"))
              .select("block", so_far("lines").alias("lines_before"), (so_far("quotes") % 2).cast("int").alias("odd"),
                      ((so_far("quotes") + F.col("quotes")) % 2).cast("int").alias("odd_after")).checkpoint())
    raw = text.withColumn("value", F.col("value").cast("binary"))
    # One row for each block of the file, which is as many as it has splits.
    lines = raw.join(F.broadcast(blocks), "block").select("block", "lines_before", "odd", "odd_after", "value")
    header = _header(raw, encoding)
    missing = [c for c in columns if c not in header]
    if missing:
        raise ValueError(f"missing column: {', '.join(missing)}")

    whole = lines.mapInArrow(_records, _PARTS).where("block IS NULL").select("line_no", F.decode("record", encoding).alias("record"))
    parts = lines.where("odd + odd_after > 0").mapInArrow(_records, _PARTS).where("block IS NOT NULL")
    number = F.count("line_no").over(Window.orderBy("block", F.col("line_no").isNotNull()))
    part = F.struct("block", F.col("line_no").isNotNull().alias("first"), F.decode("record", encoding).alias("record"), "closed")
    joined = (parts.withColumn("number", number).groupBy("number").agg(F.max("line_no").alias("line_no"), F.array_sort(F.collect_list(part)).alias("parts"))
              .select("line_no", F.array_join(F.transform("parts", lambda p: p["record"]), "\n").alias("record"), F.element_at("parts", -1)["closed"].alias("closed"))
              .select("line_no", F.when(F.col("closed"), F.col("record")).otherwise(
                  F.raise_error(F.concat(F.lit("line "), "line_no", F.lit(": unterminated quote")))).alias("record")))
    records = (whole.union(joined).withColumn("record", F.regexp_replace("record", r"\r\z", ""))
               .where("line_no > 1 AND record <> ''").select("line_no", split_cells(F.col("record")).alias("cells")))
    checked = F.when(F.size("cells") == len(header), F.col("cells")).otherwise(F.raise_error(F.concat(
        F.lit("line "), "line_no", F.lit(": "), F.size("cells"), F.lit(f" cells instead of {len(header)}"))))
    return records.select("line_no", checked.alias("cells")).select("line_no", *(F.col("cells")[header.index(c)].alias(c) for c in columns))
