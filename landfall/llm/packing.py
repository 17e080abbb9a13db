"""Packing of tokenized documents into training sequences of a fixed length.

Each task reads its documents once and keeps a fixed number of open windows. What is left
of a document after its full windows goes where it fits best. If it fits nowhere, the
fullest window takes as much of it as it has room for and is written out. The open windows
at the end of a task are merged into full ones; the last rest of each task is merged with
those of other tasks, and what then remains is cut into sequences whose lengths are powers
of two, which need no padding either."""

from __future__ import annotations

import zlib
from bisect import bisect_left, insort
from collections.abc import Iterator
from itertools import count

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from landfall.llm.tables import written
from landfall.llm.vocabularies import ByteTokens, read_bytes
from landfall.llm.words import pieces

#: Tasks whose last windows are merged with each other.
MERGED = 256
#: Sequences of merged rests have ids from here on.
_REST = 1 << 62
_COLUMNS = ("doc_id", "start", "length", "ids_crc32", "doc_tokens", "sequence_id", "offset", "rest", "ids")


class _Piece:
    """Neighbouring tokens of one document."""

    __slots__ = ("doc", "start", "total", "ids")

    def __init__(self, doc, start: int, total: int, ids: np.ndarray):
        self.doc, self.start, self.total, self.ids = doc, start, total, ids

    def cut(self, at: int) -> tuple[_Piece, _Piece]:
        return _Piece(self.doc, self.start, self.total, self.ids[:at]), _Piece(self.doc, self.start + at, self.total, self.ids[at:])


class _Windows:
    """The open windows of one task and the finished rows."""

    def __init__(self, length: int, most: int, first_id: int, with_ids: bool):
        self.length, self.most, self.with_ids = length, most, with_ids
        self.next_id = count(first_id)
        self.open: list[tuple[int, int, list[_Piece]]] = []  # room, a number that settles ties, pieces
        self.number = count()
        self.rows: list[tuple] = []

    def add(self, piece: _Piece) -> None:
        while len(piece.ids) >= self.length:
            full, piece = piece.cut(self.length)
            self.emit([full])
        while len(piece.ids):
            at = bisect_left(self.open, (len(piece.ids),))
            if at == len(self.open) and len(self.open) >= self.most:
                room, _, held = self.open.pop(0)
                head, piece = piece.cut(room)
                self.emit([*held, head])
                continue
            room, _, held = self.open.pop(at) if at < len(self.open) else (self.length, 0, [])
            held.append(piece)
            if room == len(piece.ids):
                self.emit(held)
            else:
                insort(self.open, (room - len(piece.ids), next(self.number), held))
            return

    def merge(self) -> list[_Piece]:
        """Close all windows: full ones are written, and less than one window is returned."""
        left = [piece for _, _, held in self.open for piece in held]
        self.open, window, room = [], [], self.length
        for piece in left:
            while len(piece.ids) >= room:
                head, piece = piece.cut(room)
                self.emit([*window, head])
                window, room = [], self.length
            if len(piece.ids):
                window.append(piece)
                room -= len(piece.ids)
        return window

    def emit(self, held: list[_Piece], rest: int | None = None) -> None:
        sequence, offset = next(self.next_id), 0
        for p in held:
            self.rows.append((p.doc, p.start, len(p.ids), zlib.crc32(p.ids.astype("<u4").tobytes()), p.total, sequence, offset, rest,
                              p.ids.astype(np.int32) if self.with_ids or rest is not None else None))
            offset += len(p.ids)

    def take(self, schema: pa.Schema) -> pa.RecordBatch:
        rows, self.rows = self.rows, []
        columns = zip(*rows) if rows else [()] * len(schema)
        return pa.RecordBatch.from_arrays([pa.array(c, f.type) for c, f in zip(columns, schema)], schema=schema)


def _powers(window: list[_Piece]) -> Iterator[list[_Piece]]:
    """The pieces of a window as sequences whose lengths are falling powers of two."""
    left = sum(len(p.ids) for p in window)
    held, room = [], 1 << left.bit_length() - 1 if left else 0
    for piece in window:
        while len(piece.ids) >= room > 0:
            head, piece = piece.cut(room)
            yield [*held, head]
            left -= sum(len(p.ids) for p in held) + len(head.ids)
            held, room = [], 1 << left.bit_length() - 1 if left else 0
        if len(piece.ids):
            held.append(piece)
            room -= len(piece.ids)


def pack_documents(docs: DataFrame, ranks_path: str, end_id: int, length: int = 2048, windows: int = 64,
                   id_col: str = "doc_id", text_col: str = "text", with_ids: bool = False) -> DataFrame:
    """One row per piece of a document: ``doc_id``, ``start`` (the document's tokens before
    it), ``length``, ``ids_crc32`` (of the ids as little-endian 32-bit numbers),
    ``doc_tokens``, ``sequence_id`` and ``offset`` in that sequence; with ``with_ids`` also
    ``ids`` (array<int>).

    ``ranks_path`` is the rank file of a byte-level vocabulary, and ``end_id`` ends each
    document. Null and empty texts consist of that id alone. All sequences hold ``length``
    tokens, but for at most one of each smaller power of two in every 256 tasks. Rows that
    repeat an id, or have none, are documents of their own; other columns are not read. A
    task holds ``windows`` open windows and the tokens of one document."""
    if length & (length - 1):
        raise ValueError(f"length must be a power of two, not {length}")
    ranks = docs.sparkSession.sparkContext.broadcast(read_bytes(ranks_path))
    rows = docs.select(F.col(id_col).alias("doc_id"), F.col(text_col).cast("string").alias("text"))
    long = T.LongType()
    schema = T.StructType([rows.schema["doc_id"], *(T.StructField(c, long) for c in _COLUMNS[1:-1]), T.StructField("ids", T.ArrayType(T.IntegerType()))])

    def arrow(doc_id: pa.DataType) -> pa.Schema:
        return pa.schema([("doc_id", doc_id), *((c, pa.int64()) for c in _COLUMNS[1:-1]), ("ids", pa.list_(pa.int32()))])

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tokens = ByteTokens(ranks.value)
        task = TaskContext.get().partitionId()
        packed, shape = _Windows(length, windows, task << 36, with_ids), None
        for batch in batches:
            shape = arrow(batch.schema.field("doc_id").type)
            for at, texts in pieces(batch.column("text")):
                for doc, text in zip(batch.column("doc_id").slice(at, len(texts)).to_pylist(), texts.to_pylist()):
                    ids = np.append(tokens.ids(text or "", special=True), np.uint32(end_id))
                    packed.add(_Piece(doc, 0, len(ids), ids))
                yield packed.take(shape)
        if shape is not None:
            window = packed.merge()
            if window:
                packed.emit(window, rest=task // MERGED)
            yield packed.take(shape)

    def merge(rests: pa.Table) -> pa.Table:
        rests = rests.sort_by([("sequence_id", "ascending"), ("offset", "ascending")])
        shape = arrow(rests.schema.field("doc_id").type)
        packed = _Windows(length, windows, _REST | rests["rest"][0].as_py() << 36, with_ids)
        packed.open = [(0, 0, [_Piece(r["doc_id"], r["start"], r["doc_tokens"], np.array(r["ids"], np.uint32)) for r in rests.to_pylist()])]
        for held in _powers(packed.merge()):
            packed.emit(held)
        return pa.Table.from_batches([packed.take(shape)])

    first = written(rows.mapInArrow(pack, schema), "packed")
    result = first.where("rest IS NULL").union(first.where("rest IS NOT NULL").groupBy("rest").applyInArrow(merge, schema))
    return result.drop("rest") if with_ids else result.drop("rest", "ids")
