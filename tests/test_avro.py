"""The Avro binary encoder and decoder: golden payloads, damaged payloads,
and property tests against a small per-row reference codec in plain Python."""

import math
import struct

import pytest
from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from landfall.operators.avro_decode import VALID, decode_payloads
from landfall.schemas import RETAIL_WIRE

GOLDEN = [
    (("1", "A", "pen", 6, 1291191960000, 2.55, "7", "UK"),
     "020231020241020670656e020c028087ce90944b0266666666666604400202370204554b"),
    (("C2", "B", None, -1, None, None, None, None), "0204433202024200020100000000"),
    ((None,) * 8, "0000000000000000"),
    (("3", "C", " £ ", 2147483647, -1, float("nan"), " ", None),
     "020233020243020820c2a32002feffffff0f020102000000000000f87f02022000"),
]

# Damaged payloads (made up for the test): hex -> kept by the lenient decoder?
DAMAGED = [
    ("", False), ("02044332020242000201000000", False), ("0400000000000000", False),
    ("020100000000000000", False), ("027e41", False), ("00000002ffffffffff0100000000", False),
    ("0000000000000000ff", True), ("0202ff00000000000000", True), (None, False),
]


# ---- reference codec, one record at a time ----

def ref_varint(n: int) -> bytes:
    out = bytearray()
    while True:
        b = n & 0x7F
        n >>= 7
        if n:
            out.append(b | 0x80)
        else:
            out.append(b)
            return bytes(out)


def ref_encode(rec) -> bytes:
    out = bytearray()
    for f, v in zip(RETAIL_WIRE.fields, rec):
        if v is None:
            out.append(0)
            continue
        out.append(2)
        t = f.dataType.simpleString()
        if t == "string":
            data = v.encode("utf-8")
            out += ref_varint((len(data) << 1) ^ (len(data) >> 63)) + data
        elif t == "int":
            out += ref_varint(((v << 1) ^ (v >> 31)) & 0xFFFFFFFF)
        elif t == "bigint":
            out += ref_varint(((v << 1) ^ (v >> 63)) & 0xFFFFFFFFFFFFFFFF)
        elif t == "double":
            out += struct.pack("<d", v)
    return bytes(out)


def ref_decode(data):
    if data is None:
        return None
    pos = 0

    def varint(limit):
        nonlocal pos
        acc, shift = 0, 0
        for i in range(limit):
            if pos >= len(data):
                raise ValueError("eof")
            b = data[pos]
            pos += 1
            acc |= (b & 0x7F) << shift
            shift += 7
            if not b & 0x80:
                return acc
        raise ValueError("overlong")

    def zz(acc, bits):
        acc &= (1 << bits) - 1
        v = (acc >> 1) ^ -(acc & 1)
        return v

    out = []
    try:
        for f in RETAIL_WIRE.fields:
            idx = zz(varint(5), 32)
            if idx == 0:
                out.append(None)
                continue
            if idx != 1:
                raise ValueError("bad branch")
            t = f.dataType.simpleString()
            if t == "string":
                n = zz(varint(10), 64)
                if n < 0 or pos + n > len(data):
                    raise ValueError("bad length")
                out.append(data[pos:pos + n].decode("utf-8", "replace"))
                pos += n
            elif t == "int":
                out.append(zz(varint(5), 32))
            elif t == "bigint":
                out.append(zz(varint(10), 64))
            elif t == "double":
                if pos + 8 > len(data):
                    raise ValueError("eof")
                out.append(struct.unpack("<d", data[pos:pos + 8])[0])
                pos += 8
    except ValueError:
        return None
    return tuple(out)


def same(a, b):
    if isinstance(a, float) and isinstance(b, float):
        return struct.pack("<d", a) == struct.pack("<d", b) or (math.isnan(a) and math.isnan(b))
    return a == b


def test_golden_decode(spark):
    df = spark.createDataFrame([(i, bytes.fromhex(h)) for i, (_, h) in enumerate(GOLDEN)], "id int, value binary")
    rows = sorted(decode_payloads(df, RETAIL_WIRE).collect())
    for row, (rec, _) in zip(rows, GOLDEN):
        assert row[VALID]
        assert all(same(a, b) for a, b in zip(row[1:9], rec))


def test_damaged_payloads(spark):
    df = spark.createDataFrame([(i, bytes.fromhex(h) if h is not None else None) for i, (h, _) in enumerate(DAMAGED)],
                               "id int, value binary")
    got = {r["id"]: r for r in decode_payloads(df, RETAIL_WIRE).collect()}
    for i, (_, kept) in enumerate(DAMAGED):
        assert got[i][VALID] == kept, DAMAGED[i]
    assert got[6][1] is None
    assert got[7][1] == "�"


text = st.one_of(st.none(), st.text(max_size=30))
record = st.tuples(text, text, text,
                   st.one_of(st.none(), st.integers(-2**31, 2**31 - 1)),
                   st.one_of(st.none(), st.integers(-2**63, 2**63 - 1)),
                   st.one_of(st.none(), st.floats(allow_nan=True, allow_infinity=True)),
                   text, text)


@settings(max_examples=5, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(st.lists(st.one_of(st.none(), st.binary(max_size=40), record.map(ref_encode),
                          record.map(lambda r: ref_encode(r)[:-1])), min_size=1, max_size=60))
def test_decoder_matches_reference(spark, payloads):
    df = spark.createDataFrame(list(enumerate(payloads)), "id int, value binary")
    got = {r["id"]: r for r in decode_payloads(df, RETAIL_WIRE).collect()}
    for i, p in enumerate(payloads):
        want = ref_decode(p)
        row = got[i]
        assert row[VALID] == (want is not None)
        if want is not None:
            assert all(same(a, b) for a, b in zip(row[1:9], want)), (p, row, want)


@pytest.mark.parametrize("hex_payload", [
    "0000000000000002",          # string length cut off
    "0000000200",                # an int present, then too few bytes for the remaining fields
    "00000002ff",                # int varint cut off
    "0000000002ffff",            # long varint cut off
    "00000000000202ff",          # double cut off
])
def test_truncated_values_are_malformed(spark, hex_payload):
    df = spark.createDataFrame([(bytes.fromhex(hex_payload),)], "value binary")
    row = decode_payloads(df, RETAIL_WIRE, keep=[]).first()
    assert row[VALID] is False
    assert ref_decode(bytes.fromhex(hex_payload)) is None


def test_string_lengths_are_longs():
    """A length of 2**32 + 1 is past the end, and one byte's length may be written in six bytes."""
    import pyarrow as pa
    from landfall.operators.avro_decode import decode_arrow
    huge = b"\x02" + b"\x82\x80\x80\x80\x20" + b"a"
    padded = b"\x02" + b"\x82\x80\x80\x80\x80\x00" + b"a"
    columns, valid = decode_arrow(pa.array([huge, padded], pa.binary()), ["string"])
    assert valid.tolist() == [False, True]
    assert columns[0].to_pylist() == [None, b"a"]
