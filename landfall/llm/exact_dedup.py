"""Exact deduplication with counting quotient filters.

The upper bits of a text's 64-bit fingerprint, the quotient, choose a run, and the run
holds the remaining bits in ascending order with a count each. Every task builds such a
filter over its own rows. Runs of one quotient merge by a sorted merge that adds the
counts, so the merged filter equals one built over all rows at once. A fingerprint
counted once belongs to a text without a copy. Only texts whose fingerprint is counted
more often are compared byte by byte."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from landfall.llm.tables import saved

#: Fingerprints that a task gathers before it hands on a filter.
FILTER_ROWS = 1 << 20


def _runs(keys: np.ndarray, counts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Equal keys joined in ascending order, their counts added."""
    order = np.argsort(keys, kind="stable")
    keys, counts = keys[order], counts[order]
    start = np.flatnonzero(np.concatenate(([True], keys[1:] != keys[:-1])))
    return keys[start], np.add.reduceat(counts, start)


def _lists(values: np.ndarray, offset: np.ndarray) -> pa.Array:
    return pa.ListArray.from_arrays(pa.array(offset.astype(np.int32)), pa.array(values.view(np.int64)))


def _build(bits: int):
    def flush(parts: list[np.ndarray]) -> pa.RecordBatch:
        keys = np.concatenate(parts)
        keys, counts = _runs(keys, np.ones(len(keys), np.int64))
        quotient = (keys >> np.uint64(64 - bits)).astype(np.int64)
        remainder = keys & np.uint64((1 << (64 - bits)) - 1)
        start = np.flatnonzero(np.concatenate(([True], quotient[1:] != quotient[:-1])))
        offset = np.append(start, len(keys))
        return pa.RecordBatch.from_arrays(
            [pa.array(quotient[start]), _lists(remainder, offset), _lists(counts, offset)],
            names=["quotient", "remainders", "counts"])

    def build(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        parts, held = [], 0
        for batch in batches:
            parts.append(batch.column(0).to_numpy().view(np.uint64))
            held += batch.num_rows
            if held >= FILTER_ROWS:
                yield flush(parts)
                parts, held = [], 0
        if held:
            yield flush(parts)
    return build


def _merge(bits: int):
    def merge(runs: pa.Table) -> pa.Table:
        values = lambda c: np.concatenate([x.flatten().to_numpy() for x in runs.column(c).chunks])
        remainders, counts = _runs(values("remainders").view(np.uint64), values("counts"))
        several = counts > 1
        quotient = np.uint64(runs.column("quotient")[0].as_py()) << np.uint64(64 - bits)
        return pa.table({"fingerprint": (remainders[several] | quotient).view(np.int64), "seen": counts[several]})
    return merge


def repeated_fingerprints(fingerprints: DataFrame, rows: int) -> DataFrame:
    """``fingerprint``, ``seen`` for each value that the one long column of
    ``fingerprints``, of about ``rows`` rows, holds more than once."""
    bits = max(4, (rows >> 20).bit_length())
    return (fingerprints.mapInArrow(_build(bits), "quotient long, remainders array<long>, counts array<long>")
            .groupBy("quotient").applyInArrow(_merge(bits), "fingerprint long, seen long"))


def exact_copies(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """One row per row of ``docs``: ``doc_id``, ``keep_id`` (the largest id among equal
    texts), ``group_size``, ``kept``, ``text_sha256``.

    Texts are equal if their bytes are; null counts as empty. Rows with a null id are
    counted in their group and kept only if no other row of the group has an id. Of rows
    that repeat an id, all are kept or none. Other columns are not read."""
    rows = (docs.select(F.col(id_col).alias("doc_id"), F.coalesce(F.col(text_col), F.lit("")).alias("text"))
            .withColumn("fingerprint", F.xxhash64("text")))
    marks = saved(rows.select("doc_id", "fingerprint", F.sha2("text", 256).alias("text_sha256")))
    repeated = repeated_fingerprints(marks.select("fingerprint"), marks.count())
    groups = (rows.join(repeated.select("fingerprint"), "fingerprint", "left_semi")
              .groupBy("fingerprint", "text").agg(F.max("doc_id").alias("keep_id"), F.count("*").alias("group_size"))
              .select("fingerprint", F.sha2("text", 256).alias("text_sha256"), "keep_id", "group_size"))
    return (marks.join(groups, ["fingerprint", "text_sha256"], "left")
            .select("doc_id", F.coalesce("keep_id", "doc_id").alias("keep_id"),
                    F.coalesce("group_size", F.lit(1)).cast("long").alias("group_size"),
                    F.col("doc_id").eqNullSafe(F.coalesce("keep_id", "doc_id")).alias("kept"), "text_sha256"))
