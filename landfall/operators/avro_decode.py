"""Decoding of bare Avro binary payloads (no header, no schema id) into
columns, as a Spark ``mapInArrow`` job.

Spark's own ``from_avro`` needs an external module and can't tell a malformed
payload from a record of nulls. Here each Arrow batch is decoded with
NumPy, one field at a time across all rows of the batch: a cursor array holds
every row's position, and each step gathers the next byte(s) of all rows at
once, so there is no per-row Python loop. String bytes are cut out of the batch
buffer with one gather and handed back to Spark as binary, where
``make_valid_utf8`` turns invalid UTF-8 into U+FFFD.

A payload is malformed - and its ``__valid`` flag false - when the binary
decoder would fail on it: a null or empty payload, a union index other than 0
or 1, an int varint longer than 5 bytes or a long longer than 10, a negative
string length, or fewer bytes than the fields need. Trailing bytes are ignored.
A 5-byte int keeps its low 32 bits, as Avro's binary decoder does.
"""

from __future__ import annotations

import sys

import numpy as np
import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import Column, DataFrame, functions as F
from pyspark.sql import types as T


VALID = "__valid"

# Executors may not have this package installed; ship the batch functions by value.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

_KIND = {
    T.StringType: "string",
    T.IntegerType: "int",
    T.LongType: "long",
    T.DoubleType: "double",
    T.FloatType: "float",
    T.BooleanType: "boolean",
}


def _kind(dt: T.DataType) -> str:
    for cls, name in _KIND.items():
        if isinstance(dt, cls):
            return name
    raise TypeError(f"unsupported field type for Avro decoding: {dt.simpleString()}")


def _read_varint(data, pos, end, ok, max_bytes):
    """Read one base-128 varint per row at ``pos``; advance ``pos``; clear
    ``ok`` for rows that run past ``end`` or past ``max_bytes`` bytes."""
    n = pos.shape[0]
    acc = np.zeros(n, dtype=np.uint64)
    active = ok.copy()
    for i in range(max_bytes):
        inside = pos < end
        ok &= ~active | inside
        active &= inside
        b = data[np.where(active, pos, 0)].astype(np.uint64)
        acc |= np.where(active, (b & np.uint64(0x7F)) << np.uint64(7 * i), np.uint64(0))
        pos += active.astype(np.int64)
        active &= (b & np.uint64(0x80)) != 0
    ok &= ~active
    return acc


def _zigzag32(acc):
    u = (acc & np.uint64(0xFFFFFFFF)).astype(np.uint32)
    return ((u >> np.uint32(1)).astype(np.int32) ^ -(u & np.uint32(1)).astype(np.int32)).astype(np.int32)


def _zigzag64(acc):
    return (acc >> np.uint64(1)).astype(np.int64) ^ -(acc & np.uint64(1)).astype(np.int64)


def _gather_bytes(data, start, length):
    """Concatenate ``data[start[i]:start[i]+length[i]]`` for all rows at once."""
    offsets = np.zeros(length.shape[0] + 1, dtype=np.int64)
    np.cumsum(length, out=offsets[1:])
    total = int(offsets[-1])
    if total == 0:
        return offsets, np.zeros(0, dtype=np.uint8)
    idx = np.repeat(start - offsets[:-1], length) + np.arange(total, dtype=np.int64)
    return offsets, data[idx]


def _binary_array(offsets, payload, present):
    n = present.shape[0]
    if offsets[-1] < 2**31 - 1:
        typ, off = pa.binary(), offsets.astype(np.int32)
    else:
        typ, off = pa.large_binary(), offsets
    validity = pa.py_buffer(np.packbits(present, bitorder="little"))
    return pa.Array.from_buffers(typ, n, [validity, pa.py_buffer(off), pa.py_buffer(payload)])


def decode_arrow(values: pa.Array, kinds: list[str]):
    """Decode one Arrow binary array of payloads. Returns (columns, valid)."""
    if isinstance(values, pa.ChunkedArray):
        values = values.combine_chunks()
    n = len(values)
    if pa.types.is_large_binary(values.type):
        off_dtype = np.int64
    else:
        values = values.cast(pa.binary())
        off_dtype = np.int32
    bufs = values.buffers()
    offsets = np.frombuffer(bufs[1], dtype=off_dtype)[values.offset: values.offset + n + 1].astype(np.int64) \
        if bufs[1] is not None else np.zeros(n + 1, dtype=np.int64)
    raw = np.frombuffer(bufs[2], dtype=np.uint8) if (len(bufs) > 2 and bufs[2] is not None) else np.zeros(0, np.uint8)
    data = np.concatenate([raw, np.zeros(16, dtype=np.uint8)])
    pos = offsets[:-1].copy()
    end = offsets[1:].copy()
    not_null = ~np.asarray(values.is_null().to_numpy(zero_copy_only=False), dtype=bool)
    ok = not_null & (end > pos)

    fields = []
    for kind in kinds:
        branch = _zigzag32(_read_varint(data, pos, end, ok, 5))
        ok &= (branch == 0) | (branch == 1)
        present = ok & (branch == 1)
        if kind == "string":
            read_ok = present & ok
            length = _zigzag64(_read_varint(data, pos, end, read_ok, 10))
            ok &= ~present | read_ok
            ok &= ~present | ((length >= 0) & (length <= end - pos))
            present &= ok
            length = np.where(present, length, 0)
            start = pos.copy()
            pos += length
            fields.append(("string", start, length, present))
        elif kind in ("int", "long"):
            read_ok = present & ok
            acc = _read_varint(data, pos, end, read_ok, 5 if kind == "int" else 10)
            ok &= ~present | read_ok
            present &= ok
            fields.append((kind, _zigzag32(acc) if kind == "int" else _zigzag64(acc), present))
        elif kind in ("double", "float"):
            width = 8 if kind == "double" else 4
            ok &= ~present | (pos + width <= end)
            present &= ok
            idx = np.where(present, pos, 0)[:, None] + np.arange(width, dtype=np.int64)[None, :]
            chunk = np.ascontiguousarray(data[idx])
            vals = chunk.view("<f8" if width == 8 else "<f4").reshape(n)
            pos += np.where(present, width, 0)
            fields.append((kind, vals.astype(np.float64 if width == 8 else np.float32), present))
        elif kind == "boolean":
            ok &= ~present | (pos + 1 <= end)
            present &= ok
            vals = data[np.where(present, pos, 0)] != 0
            pos += present.astype(np.int64)
            fields.append(("boolean", vals, present))

    columns = []
    for f in fields:
        if f[0] == "string":
            _, start, length, present = f
            present = present & ok
            length = np.where(present, length, 0)
            offs, payload = _gather_bytes(data, start, length)
            columns.append(_binary_array(offs, payload, present))
        else:
            kind, vals, present = f
            present = present & ok
            columns.append(pa.array(vals, mask=~present))
    return columns, ok


_ARROW = {"string": pa.binary(), "int": pa.int32(), "long": pa.int64(), "double": pa.float64(),
          "float": pa.float32(), "boolean": pa.bool_()}
_SPARK_RAW = {"string": T.BinaryType(), "int": T.IntegerType(), "long": T.LongType(),
              "double": T.DoubleType(), "float": T.FloatType(), "boolean": T.BooleanType()}


def _raw_name(i: int) -> str:
    return f"__f{i}"


def _decoder(value_col: str, keep: list[str], kinds: list[str]):
    def decode_batches(batches):
        for batch in batches:
            cols, ok = decode_arrow(batch.column(value_col), kinds)
            arrays = [batch.column(k) for k in keep] + cols + [pa.array(ok, type=pa.bool_())]
            names = list(keep) + [_raw_name(i) for i in range(len(kinds))] + [VALID]
            yield pa.RecordBatch.from_arrays(arrays, names=names)
    return decode_batches


def decode_payloads(df: DataFrame, schema: T.StructType, value_col: str = "value",
                    keep: list[str] | None = None) -> DataFrame:
    """Decode the payloads in ``value_col`` with the flat record ``schema``.

    Returns the ``keep`` columns (by default every column but the payload),
    one column per schema field and the boolean ``__valid``. Fields of a
    malformed payload are null. Only the needed columns cross into Python.
    """
    if keep is None:
        keep = [c for c in df.columns if c != value_col]
    kinds = [_kind(f.dataType) for f in schema.fields]
    narrowed = df.select(*keep, value_col) if value_col not in keep else df.select(*keep)
    in_fields = {f.name: f for f in narrowed.schema.fields}
    out_schema = T.StructType(
        [in_fields[k] for k in keep]
        + [T.StructField(_raw_name(i), _SPARK_RAW[k]) for i, k in enumerate(kinds)]
        + [T.StructField(VALID, T.BooleanType())]
    )
    raw = narrowed.mapInArrow(_decoder(value_col, keep, kinds), out_schema)
    fields = []
    for i, f in enumerate(schema.fields):
        c = F.col(_raw_name(i))
        if kinds[i] == "string":
            c = F.make_valid_utf8(c.cast(T.StringType()))
        fields.append(c.alias(f.name))
    return raw.select(*[F.col(k) for k in keep], *fields, F.col(VALID))


def decode_lenient(df: DataFrame, schema: T.StructType, value_col: str = "value",
                   keep: list[str] | None = None) -> DataFrame:
    """Records of the well-formed payloads; malformed ones are dropped."""
    return decode_payloads(df, schema, value_col, keep).where(F.col(VALID)).drop(VALID)


def decode_strict(df: DataFrame, schema: T.StructType, value_col: str = "value",
                  keep: list[str] | None = None) -> DataFrame:
    """Records of every payload; the first malformed payload fails the job."""
    decoded = decode_payloads(df, schema, value_col, keep)
    check = F.when(F.col(VALID), F.lit(True)).otherwise(
        F.raise_error(F.lit("malformed Avro payload")))
    return decoded.where(check).drop(VALID)


def is_malformed() -> Column:
    return ~F.col(VALID)


def native_avro_available(spark) -> bool:
    from landfall.functions import native_avro
    return native_avro.available(spark)
