"""Bounded samples of labelled documents for fitting small models."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


#: Groups in which the lowest hashes are found first, so that no task ranks all rows of a label.
SHARDS = 64
#: Pieces that stand for a long text.
PIECES = 8


def _excerpt(text: str, most_bytes: int) -> Column:
    """The text, or ``PIECES`` pieces from its start to its end if it has more than ``most_bytes``."""
    chars, size = F.length(text), F.octet_length(text)
    width = F.greatest(F.lit(1), F.floor(chars * (most_bytes / PIECES) / size)).cast("int")
    parts = [F.substring(text, (F.floor((chars - width) * (k / (PIECES - 1))) + 1).cast("int"), width) for k in range(PIECES)]
    return F.when(size <= most_bytes, F.col(text)).otherwise(F.concat_ws("\n", *parts))


def labelled_sample(docs: DataFrame, per_label: int, most_bytes: int, labels: DataFrame | None = None) -> list[tuple[object, str]]:
    """(label, text) of up to ``per_label`` rows of each ``label`` of ``docs(doc_id,
    text, label)``, the ones whose id hashes lowest. With a table ``labels(doc_id, label)``
    the labels come from there. Rows without a label and empty texts are passed over. Of
    texts above ``most_bytes``, pieces of about that size in all are taken, so the sample's
    size is bounded. The rows are chosen by their ids; only the chosen ones' texts are moved."""
    fit = docs.where("doc_id IS NOT NULL").where(F.octet_length("text") > 0)
    known = fit if labels is None else fit.select("doc_id").join(labels, "doc_id")
    chosen = known.where("label IS NOT NULL").select("doc_id", "label", F.xxhash64("doc_id").alias("h"))
    for group in (["label", F.pmod("h", F.lit(SHARDS))], ["label"]):
        first = Window.partitionBy(*group).orderBy("h", "doc_id")
        chosen = chosen.withColumn("n", F.row_number().over(first)).where(F.col("n") <= per_label).drop("n")
    few = F.broadcast(chosen.select("doc_id", "label").distinct())  # at most per_label rows of each label
    rows = fit.join(few, ["doc_id", "label"] if labels is None else "doc_id").select("doc_id", "label", _excerpt("text", most_bytes).alias("text"))
    found = rows.toArrow().to_pylist()
    return [(r["label"], r["text"]) for r in sorted(found, key=lambda r: (r["doc_id"], r["text"]))]
