"""Alignment of two tokenizations of the same text.

For each text, two incidence matrices say which bytes each token covers. The product of
one with the other's transpose links the tokens that share bytes. Where tokens of both
sides end at the same byte, the text falls into groups; a second pair of matrices says
which tokens lie in which group, and their product links all tokens of a group. Matrices
are compressed sparse rows, and products go row by row: each entry of a left row gathers
the right row that it names."""

from __future__ import annotations

import hashlib
from collections.abc import Callable, Iterator
from itertools import count
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from landfall.llm.tables import written
from landfall.llm.vocabularies import ByteTokens, PieceTokens, read_bytes
from landfall.llm.words import pieces

#: Entries of a product that are held at a time.
ENTRIES = 1 << 21


class Rows(NamedTuple):
    """A sparse matrix in compressed rows: row i has ``column[start[i]:start[i + 1]]``."""
    start: np.ndarray
    column: np.ndarray
    value: np.ndarray


def runs(lengths: np.ndarray) -> Rows:
    """Row i covers the ``lengths[i]`` columns after those of row i - 1."""
    start = np.concatenate(([0], np.cumsum(lengths)))
    return Rows(start, np.arange(start[-1]), np.ones(start[-1], np.int64))


def transposed(m: Rows, columns: int) -> Rows:
    order = np.argsort(m.column, kind="stable")
    row = np.repeat(np.arange(len(m.start) - 1), np.diff(m.start))
    return Rows(np.concatenate(([0], np.cumsum(np.bincount(m.column, minlength=columns)))), row[order], m.value[order])


def product(a: Rows, b: Rows) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
    """The product's row numbers, column numbers and values, in blocks of whole rows with a
    bounded number of entries before equal places are added up."""
    width = b.start[a.column + 1] - b.start[a.column]
    before = np.concatenate(([0], np.cumsum(width)))
    size = before[a.start]
    lo, last = 0, len(a.start) - 1
    while lo < last:
        hi = max(lo + 1, int(np.searchsorted(size, size[lo] + ENTRIES, "right")) - 1)
        some = slice(a.start[lo], a.start[hi])
        step = width[some]
        place = np.arange(size[hi] - size[lo]) - np.repeat(before[some] - size[lo], step)
        at = np.repeat(b.start[a.column[some]], step) + place
        row = np.repeat(np.arange(lo, hi), np.diff(size[lo:hi + 1]))
        column, value = b.column[at], np.repeat(a.value[some], step) * b.value[at]
        if len(row):
            same = (row[1:] == row[:-1]) & (column[1:] < column[:-1])
            if same.any():
                order = np.lexsort((column, row))
                row, column, value = row[order], column[order], value[order]
            first = np.flatnonzero(np.concatenate(([True], (row[1:] != row[:-1]) | (column[1:] != column[:-1]))))
            yield row[first], column[first], np.add.reduceat(value, first)
        lo = hi


class Aligned(NamedTuple):
    """Tokens of several texts, one text after the other."""
    #: Ids of both tokenizations, and where each text's tokens start, and the end.
    a: np.ndarray
    b: np.ndarray
    a_start: np.ndarray
    b_start: np.ndarray
    #: The group of each token.
    a_group: np.ndarray
    b_group: np.ndarray
    #: The bytes of each token.
    a_size: np.ndarray
    b_size: np.ndarray

    def overlaps(self) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
        """Places in ``a`` and ``b`` of tokens that share bytes, and how many they share."""
        columns = int(self.a_size.sum())
        return product(runs(self.a_size), transposed(runs(self.b_size), columns))

    def grouped(self) -> tuple[Rows, Rows]:
        """Which group each token is in: rows are the tokens of ``a``, and those of ``b``."""
        return tuple(Rows(np.arange(len(g) + 1), g, np.ones(len(g), np.int64)) for g in (self.a_group, self.b_group))

    def shared_groups(self) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
        """Places in ``a`` and ``b`` of tokens in the same group."""
        a, b = self.grouped()
        return product(a, transposed(b, int(self.a_group[-1]) + 1 if len(self.a_group) else 0))

    def shared_group_links(self) -> np.ndarray:
        """For each token of ``a``, how many tokens of ``b`` are in its group: the product
        with a single column of ones in place of the other matrix, as a group may be long."""
        a, b = self.grouped()
        groups = int(self.a_group[-1]) + 1 if len(self.a_group) else 0
        other = transposed(b, groups)
        ones = Rows(np.arange(len(self.b) + 1), np.zeros(len(self.b), np.int64), np.ones(len(self.b), np.int64))
        total, out = np.zeros(groups, np.int64), np.zeros(len(self.a), np.int64)
        for row, _, value in product(other, ones):
            total[row] = value
        for row, _, value in product(a, Rows(np.arange(groups + 1), np.zeros(groups, np.int64), total)):
            out[row] = value
        return out


class _Pair:
    """The two vocabularies."""

    def __init__(self, ranks: bytes, model: bytes):
        self.a, self.b = ByteTokens(ranks), PieceTokens(model)
        self.a_size, self.b_size = (np.array([len(t) for t in v.bytes], np.int64) for v in (self.a, self.b))

    def align(self, texts: list[str | None]) -> Aligned:
        """Texts that a tokenization can't give back have no tokens."""
        none = np.zeros(0, np.int64)
        a, b = [], []
        for text, other in zip(texts, self.b.ids([t or "" for t in texts])):
            whole = b"".join(map(self.b.bytes.__getitem__, other)) == f" {text}".encode() if text else False
            a.append(self.a.ids(f" {text}", special=False).astype(np.int64) if whole else none)
            b.append(np.array(other, np.int64) if whole else none)
        start = [np.concatenate(([0], np.cumsum([len(x) for x in side]))).astype(np.int64) for side in (a, b)]
        ids = [np.concatenate([none, *side]) for side in (a, b)]
        size = self.a_size[ids[0]], self.b_size[ids[1]]
        ends = [np.cumsum(s) for s in size]
        cuts = np.intersect1d(*ends, assume_unique=True)
        return Aligned(*ids, *start, *(np.searchsorted(cuts, e) for e in ends), *size)


def _vocabularies(docs: DataFrame, ranks_path: str, model_path: str) -> Callable[[], _Pair]:
    files = docs.sparkSession.sparkContext.broadcast((read_bytes(ranks_path), read_bytes(model_path)))
    return lambda: _Pair(*files.value)


def _rows(docs: DataFrame, id_col: str, text_col: str) -> DataFrame:
    return docs.select(F.col(id_col).alias("doc_id"), F.col(text_col).cast("string").alias("text"))


def _type(rows: DataFrame) -> str:
    return rows.schema["doc_id"].dataType.simpleString()


def align_tokens(docs: DataFrame, ranks_path: str, model_path: str, by_group: bool = False,
                 id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """One row per linked pair of tokens: ``doc_id``, ``a`` and ``b`` (places in the two
    tokenizations, from 0), ``a_id``, ``b_id`` and ``n_bytes``, the bytes that they share.
    With ``by_group`` all tokens of a group are linked, and ``n_bytes`` is null.

    ``ranks_path`` is the rank file of a byte-level vocabulary, ``model_path`` a SentencePiece
    model. Both read the text with a space before it. Null and empty texts, and those that
    the pieces can't give back, have no links. Rows that repeat an id stay apart only by
    their place in the result; other columns are not read."""
    load = _vocabularies(docs, ranks_path, model_path)

    def link(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        pair = load()
        for batch in batches:
            for at, texts in pieces(batch.column("text")):
                found = pair.align(texts.to_pylist())
                for a, b, size in found.shared_groups() if by_group else found.overlaps():
                    doc = np.searchsorted(found.a_start, a, "right") - 1
                    yield pa.RecordBatch.from_arrays(
                        [batch.column("doc_id").slice(at).take(pa.array(doc)), pa.array(a - found.a_start[doc]), pa.array(b - found.b_start[doc]),
                         pa.array(found.a[a]), pa.array(found.b[b]), pa.nulls(len(a), pa.int64()) if by_group else pa.array(size)],
                        names=["doc_id", "a", "b", "a_id", "b_id", "n_bytes"])

    rows = _rows(docs, id_col, text_col)
    return rows.mapInArrow(link, f"doc_id {_type(rows)}, a long, b long, a_id long, b_id long, n_bytes long")


def _group_texts(found: Aligned, names: list[np.ndarray]) -> Iterator[str]:
    """For each text its groups as ``a1,a2|b1;a3|b2,b3``."""
    last = [np.append(g[1:] != g[:-1], True)[:len(g)] for g in (found.a_group, found.b_group)]
    groups = int(found.a_group[-1]) + 1 if len(found.a_group) else 0
    before = [np.concatenate(([0], np.cumsum(np.bincount(g, minlength=groups)))) for g in (found.a_group, found.b_group)]
    words = np.empty(len(found.a) + len(found.b), object)
    words[np.arange(len(found.a)) + before[1][found.a_group]] = names[0][last[0].astype(int), found.a]
    words[np.arange(len(found.b)) + before[0][found.b_group + 1]] = names[1][last[1].astype(int), found.b]
    start = found.a_start + found.b_start
    for lo, hi in zip(start[:-1], start[1:]):
        yield "".join(words[lo:hi].tolist())[:-1]


def _names(size: int, end: str) -> np.ndarray:
    return np.array([[f"{i}{c}" for i in range(size)] for c in (",", end)], object)


_COUNTS = ("n_a", "n_b", "n_groups", "n_links", "n_shared")
#: Bits for the id of the second tokenization in a pair's number.
_SECOND = 24


def _sums(value: np.ndarray, start: np.ndarray) -> np.ndarray:
    """The sum of ``value`` between neighbouring starts."""
    return np.diff(np.concatenate(([0], np.cumsum(value)))[start])


def _lists(values: np.ndarray, start: np.ndarray) -> pa.Array:
    return pa.ListArray.from_arrays(pa.array(start.astype(np.int32)), pa.array(values))


def link_statistics(docs: DataFrame, ranks_path: str, model_path: str, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """For each document: ``n_a`` and ``n_b`` tokens, ``n_groups``, ``n_links`` between tokens
    that share bytes, ``n_shared`` links within groups, and ``groups_sha256`` of the groups'
    ids, written as ``a1,a2|b1;a3|b2,b3``. ``count_sum`` adds up, over the links, how many
    links of the corpus hold the same two ids. ``n_best`` counts the links whose two ids are
    linked as often as the second one is with any.

    Texts and columns are read as by ``align_tokens``; without tokens the counts are 0 and
    the digest is empty. Rows that repeat an id each have a row.

    Links are counted within a slice of texts first, so that only its distinct pairs of ids
    meet the counts of the corpus; the slice's texts then look theirs up."""
    load = _vocabularies(docs, ranks_path, model_path)
    rows = _rows(docs, id_col, text_col)

    def count_links(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        pair = load()
        names = [_names(len(pair.a.bytes), "|"), _names(len(pair.b.bytes), ";")]
        number = count(TaskContext.get().partitionId() << 36)
        for batch in batches:
            for at, texts in pieces(batch.column("text")):
                found, n = pair.align(texts.to_pylist()), len(texts)
                doc, key = [np.zeros(0, np.int64)], [np.zeros(0, np.int64)]
                for a, b, _ in found.overlaps():
                    doc.append(np.searchsorted(found.a_start, a, "right") - 1)
                    key.append(found.a[a] << _SECOND | found.b[b])
                doc = np.concatenate(doc)
                known, place = np.unique(np.concatenate(key), return_inverse=True)
                own, often = np.unique(doc * max(1, len(known)) + place, return_counts=True)
                own_doc, own_place = np.divmod(own, max(1, len(known)))
                start = np.searchsorted(own_doc, np.arange(n + 1))
                total = np.bincount(place, minlength=len(known))
                first_group = np.append(found.a_group, found.a_group[-1:] + 1)[found.a_start] if len(found.a) else found.a_start
                digest = [hashlib.sha256(t.encode()).hexdigest() if t else "" for t in _group_texts(found, names)]
                in_first = lambda v: _lists(v, np.concatenate(([0], np.full(n, len(v)))))
                yield pa.RecordBatch.from_arrays(
                    [batch.column("doc_id").slice(at, n), pa.array(np.full(n, next(number))),
                     *(pa.array(v.astype(np.int64)) for v in (
                         np.diff(found.a_start), np.diff(found.b_start), np.diff(first_group), np.bincount(doc, minlength=n),
                         _sums(found.shared_group_links(), found.a_start))),
                     pa.array(digest, pa.string()), _lists(own_place.astype(np.int32), start), _lists(often.astype(np.int32), start),
                     in_first(known), in_first(total)],
                    names=["doc_id", "slice", *_COUNTS, "groups_sha256", "places", "times", "known", "total"])

    kept = ", ".join([f"doc_id {_type(rows)}", "slice long", *(f"{c} long" for c in _COUNTS), "groups_sha256 string"])
    counts = f"{kept}, places array<int>, times array<int>, known array<long>, total array<long>"
    counted = written(rows.mapInArrow(count_links, counts), "token-links")

    pairs = (counted.where(F.size("known") > 0)
             .select("slice", F.posexplode(F.arrays_zip("known", "total")).alias("place", "pair"))
             .select("slice", "place", F.col("pair.known").alias("ids"), F.col("pair.total").alias("n")))
    corpus = pairs.groupBy("ids").agg(F.sum("n").alias("n")).withColumn("second", F.col("ids").bitwiseAND(F.lit((1 << _SECOND) - 1)))
    most = corpus.groupBy("second").agg(F.max("n").alias("most"))
    known = corpus.join(most, "second").select("ids", "n", (F.col("n") == F.col("most")).alias("best"))
    looked_up = pairs.select("slice", "place", "ids").join(known, "ids").select(F.col("slice").alias("of_slice"), "place", "n", "best")

    def look_up(texts: pa.Table, pairs: pa.Table) -> pa.Table:
        size = pairs.num_rows
        n, best = np.zeros(size, np.int64), np.zeros(size, np.int64)
        place = pairs["place"].to_numpy()
        n[place], best[place] = pairs["n"].to_numpy(), pairs["best"].to_numpy()
        places, times = (texts[c].combine_chunks() for c in ("places", "times"))
        start = np.concatenate(([0], np.cumsum(places.value_lengths().to_numpy())))
        at, often = places.flatten().to_numpy(), times.flatten().to_numpy().astype(np.int64)
        return (texts.select(["doc_id", "slice", *_COUNTS, "groups_sha256"])
                .append_column("n_best", pa.array(_sums(best[at] * often, start)))
                .append_column("count_sum", pa.array(_sums(n[at] * often, start))))

    return (counted.drop("known", "total").groupBy("slice").cogroup(looked_up.groupBy("of_slice"))
            .applyInArrow(look_up, f"{kept}, n_best long, count_sum long").drop("slice"))
