"""Near-duplicate join: documents whose word shingles overlap by a given Jaccard
similarity, found with a MinHash LSH forest and verified exactly.

A signature holds ``trees`` sequences of minimum hashes. The sequences of one tree,
sorted, form a prefix trie, and documents below the same node share a prefix. Long
prefixes give few false candidates but miss more pairs, so the matched prefix is
shortened, from ``deepest`` on, until a pair at the threshold is found with the wanted
recall. A trie level is a grouping key here: each document is tied to the first
document of its node, never to all others, and the ties' connected components bound
where links can be. Within a component, tasks compare blocks of documents by the exact
shingle sets and return one row per document with its number of links."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from landfall.llm.components import connected_components
from landfall.llm.links import roots
from landfall.llm.tables import saved
from landfall.llm.words import mix, pieces, text_shingles

#: What one block may hold; larger components are split into more blocks.
BLOCK_SHINGLES = 400_000
BLOCK_DOCUMENTS = 512


def prefix_length(threshold: float, trees: int, recall: float, deepest: int = 12) -> int:
    """The longest prefix with which a pair at the threshold shares a trie node in
    some tree with probability ``recall``; 1 if none has."""
    for depth in range(deepest, 1, -1):
        if 1 - (1 - threshold**depth) ** trees >= recall:
            return depth
    return 1


def _signatures(width: int, trees: int, depth: int):
    salt = mix(np.arange(1, 2 * trees * depth + 1, dtype=np.uint64))
    factor = (salt[::2] | np.uint64(1)).astype(np.uint32)
    shift = salt[1::2].astype(np.uint32)

    def sign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for at, texts in pieces(batch.column("text")):
                hashes, offset = text_shingles(texts, width)
                count = np.diff(offset)
                some = np.flatnonzero(count)
                starts = offset[:-1][some]
                sums = np.zeros((2, len(texts)), np.uint64)
                prefix = np.zeros((len(texts), trees), np.uint64)
                if len(some):
                    full = mix(hashes)
                    sums[0, some] = np.add.reduceat(full, starts)
                    sums[1, some] = np.add.reduceat(mix(full + np.uint64(1)), starts)
                    short = full.astype(np.uint32)
                    for k in range(trees * depth):
                        lowest = np.minimum.reduceat((short ^ shift[k]) * factor[k], starts)
                        tree = k // depth
                        prefix[some, tree] = mix(prefix[some, tree] + lowest + np.uint64(tree + 1))
                yield pa.RecordBatch.from_arrays([
                    batch.column("doc_id").slice(at, len(texts)),
                    pa.array(sums[0].view(np.int64), mask=count == 0), pa.array(sums[1].view(np.int64)),
                    pa.array(count.astype(np.int64)),
                    pa.ListArray.from_arrays(np.arange(0, trees * len(texts) + 1, trees, dtype=np.int32),
                                             pa.array(prefix.view(np.int64).ravel()))],
                    names=["doc_id", "set_a", "set_b", "n_shingles", "prefixes"])
    return sign


def _shingle_lists(width: int):
    def lists(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for at, texts in pieces(batch.column("text")):
                hashes, offset = text_shingles(texts, width)
                shingles = pa.ListArray.from_arrays(offset.astype(np.int32), pa.array(hashes.view(np.int64)))
                rest = [batch.column(c).slice(at, len(texts)) for c in batch.schema.names if c != "text"]
                yield pa.RecordBatch.from_arrays(
                    [*rest, shingles], names=[*(c for c in batch.schema.names if c != "text"), "shingles"])
    return lists


def overlaps(hashes: np.ndarray, owner: np.ndarray, n: int) -> np.ndarray:
    """How many hashes each two of ``n`` owners share; no owner has a hash twice."""
    shared = np.zeros((n, n), np.float32)
    order = np.argsort(hashes, kind="stable")
    hashes, owner = hashes[order], owner[order]
    new = np.concatenate(([True], hashes[1:] != hashes[:-1]))
    size = np.diff(np.append(np.flatnonzero(new), len(hashes)))
    several = np.repeat(size > 1, size)
    owner, column = owner[several], (np.cumsum(new) - 1)[several]
    if not len(owner):
        return shared
    column = np.unique(column, return_inverse=True)[1]
    step = max(1, (4 << 20) // n)
    for lo in range(0, int(column[-1]) + 1, step):
        a, b = np.searchsorted(column, (lo, lo + step))
        held = np.zeros((n, min(step, int(column[-1]) + 1 - lo)), np.float32)
        held[owner[a:b], column[a:b] - lo] = 1
        shared += held @ held.T
    return shared


def _verify(threshold: float):
    def verify(block: pa.Table) -> pa.Table:
        ids = block.column("doc_id").to_numpy()
        copies = block.column("copies").to_numpy()
        own = block.column("own").to_numpy()
        first, second = block.column("i")[0].as_py(), block.column("j")[0].as_py()
        lists = block.column("shingles").combine_chunks()
        count = lists.value_lengths().to_numpy(zero_copy_only=False).astype(np.int64)
        shared = overlaps(lists.flatten().to_numpy(), np.repeat(np.arange(len(ids)), count), len(ids)).astype(np.float64)
        linked = shared / np.maximum(count[:, None] + count[None, :] - shared, 1) >= threshold
        np.fill_diagonal(linked, False)
        if first != second:
            linked &= own[:, None] != own[None, :]
        a, b = np.nonzero(linked)
        label = roots(len(ids), a, b)
        some = linked.any(axis=1)
        smallest = np.full(len(ids), np.iinfo(np.int64).max)
        np.minimum.at(smallest, label, ids)
        return pa.table({"doc_id": ids[some], "links": (linked @ copies)[some].astype(np.int64),
                         "hub": smallest[label][some]})
    return verify


def jaccard_links(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", width: int = 5,
                  threshold: float = 0.8, trees: int = 40, recall: float = 0.99999) -> DataFrame:
    """One row per document: ``doc_id``, ``class_id`` (the smallest id that links
    reach), ``n_links`` (other documents at or above the threshold), ``kept``
    (whether it stands for its class).

    Texts with fewer than ``width`` words have one shingle, all their words. Null
    texts and texts without words link with nothing. Rows with a null id are left out,
    and of several rows with one id only the one with the smallest text hash counts. Documents with equal
    shingle sets are compared once. Other columns of ``docs`` are not read."""
    depth = prefix_length(threshold, trees, recall)
    rows = (docs.select(F.col(id_col).cast("long").alias("doc_id"), F.col(text_col).alias("text"))
            .where("doc_id IS NOT NULL"))
    signed = saved(rows.mapInArrow(_signatures(width, trees, depth),
                                   "doc_id long, set_a long, set_b long, n_shingles long, prefixes array<long>"))
    sets = signed.groupBy("doc_id").agg(F.min(F.struct("set_a", "set_b", "n_shingles")).alias("s")).select("doc_id", "s.*")
    groups = saved(sets.where("set_a IS NOT NULL").groupBy("set_a", "set_b", "n_shingles")
                   .agg(F.min("doc_id").alias("first_id"), F.count("*").alias("copies")))

    nodes = (signed.join(groups.select("set_a", "set_b", F.col("first_id").alias("doc_id")), ["doc_id", "set_a", "set_b"], "left_semi")
             .select("doc_id", F.explode("prefixes").alias("node")))
    shared = nodes.groupBy("node").agg(F.min("doc_id").alias("hub"), F.max("doc_id").alias("last")).where("hub < last")
    ties = nodes.join(shared, "node").select(F.col("doc_id").alias("a"), F.col("hub").alias("b"))
    near = connected_components(ties)

    members = near.join(groups.withColumnRenamed("first_id", "node"), "node")
    blocks = (members.groupBy("component")
              .agg(F.greatest(F.ceil(F.sum("n_shingles") / BLOCK_SHINGLES),
                              F.ceil(F.count("*") / BLOCK_DOCUMENTS)).cast("int").alias("blocks")))
    members = saved(members.join(blocks, "component")
                    .select(F.col("node").alias("doc_id"), "component", "copies", "blocks", "set_a", "set_b",
                            F.pmod(F.xxhash64("node"), "blocks").cast("int").alias("own"))
                    .where("component IS NOT NULL"))
    listed = (rows.join(members, "doc_id")
              .mapInArrow(_shingle_lists(width), "doc_id long, component long, copies long, blocks int, set_a long, "
                                                 "set_b long, own int, shingles array<long>")
              .dropDuplicates(["doc_id"]))
    other = F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)).alias("other")
    found = saved(listed.select("*", other)
                  .select("doc_id", "component", "copies", "own", "shingles",
                          F.least("own", "other").alias("i"), F.greatest("own", "other").alias("j"))
                  .groupBy("component", "i", "j")
                  .applyInArrow(_verify(threshold), "doc_id long, links long, hub long"))
    classes = connected_components(found.select(F.col("doc_id").alias("a"), F.col("hub").alias("b")))
    links = found.groupBy(F.col("doc_id").alias("first_id")).agg(F.sum("links").alias("links"))
    linked = classes.select(F.col("node").alias("first_id"), "component").join(links, "first_id")

    known = groups.join(linked, "first_id", "left")
    return (sets.join(known.drop("n_shingles"), ["set_a", "set_b"], "left")
            .select("doc_id", F.coalesce("component", "first_id", "doc_id").alias("class_id"),
                    F.coalesce(F.coalesce("links", F.lit(0)) + F.col("copies") - 1, F.lit(0)).alias("n_links"))
            .withColumn("kept", F.expr("doc_id = class_id")))
