"""Column functions for text cells and decoded fields.

All are built-in Spark expressions (JVM side, inside whole-stage codegen); none
is a Python UDF. Each takes and returns a ``Column``, so it works in a
``select``, in a streaming query and inside higher-order-function lambdas.

Two parsing policies live here and are kept apart:

* strict (``strict_*``): used by the CSV load; a bad cell fails the job through
  ``raise_error`` (or, through the ``*_ok`` predicates, rejects a file);
* lenient (``safe_*``): used by the landing; anything unusable becomes null.
"""

from __future__ import annotations

from pyspark.sql import Column, functions as F
from pyspark.sql import types as T

# Characters trimmed from both ends of a cell: U+0009-U+000D, U+001C-U+0020 and
# the Unicode space separators (category Z: U+00A0, U+1680, U+2000-U+200A,
# U+2028, U+2029, U+202F, U+205F, U+3000). U+0085 is deliberately not included.
EDGE_WHITESPACE = (
    "\t\n\x0b\x0c\r"
    "\x1c\x1d\x1e\x1f\x20"
    "\u00a0\u1680"
    "\u2000\u2001\u2002\u2003\u2004\u2005\u2006\u2007\u2008\u2009\u200a"
    "\u2028\u2029\u202f\u205f\u3000"
)

# Whole-text patterns (Java regex; \A and \z so that a final line break never slips through).
INT_TEXT = r"\A[+-]?[0-9]+\z"
DOUBLE_TEXT = r"\A[+-]?(NaN|Infinity|([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?[dDfF]?)\z"
DATE_TEXT = r"\A([0-9]{1,2})/([0-9]{1,2})/([0-9]{4}) ([0-9]{1,2}):([0-9]{2})\z"
# Java's Double.parseDouble trims U+0000-U+0020 around the number; the lenient
# double coercion allows the same padding.
LENIENT_DOUBLE_TEXT = (
    r"\A[\x00-\x20]*[+-]?(NaN|Infinity|([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?[dDfF]?)[\x00-\x20]*\z"
)
_CONTROL_AND_SPACE = "".join(chr(i) for i in range(0x21))

MILLIS_PER_DAY = 86_400_000


def _c(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def edge_trim(c) -> Column:
    """Remove edge whitespace (see ``EDGE_WHITESPACE``); inner text is unchanged."""
    return F.trim(_c(c), F.lit(EDGE_WHITESPACE))


def null_if_blank(c) -> Column:
    """Trimmed text, or null when the cell is null or blank. Idempotent."""
    return F.nullif(edge_trim(_c(c)), F.lit(""))


def is_blank(c) -> Column:
    return null_if_blank(c).isNull()


# ---------------------------------------------------------------- strict parsing

def int_text_ok(t) -> Column:
    """True when ``t`` (already trimmed, not null) is a signed decimal int32."""
    t = _c(t)
    return t.rlike(INT_TEXT) & t.try_cast(T.IntegerType()).isNotNull()


def double_text_ok(t) -> Column:
    return _c(t).rlike(DOUBLE_TEXT)


def _double_value(t: Column) -> Column:
    # Drop the optional d/f suffix; the number itself is read as a double.
    return F.regexp_replace(t, "[dDfF]\\z", "").try_cast(T.DoubleType())


def _date_parts(t: Column):
    """Month, day, year, hour and minute of a date text (null where absent)."""
    parts = F.split(t, "[/ :]")
    return [F.try_element_at(parts, F.lit(i)).try_cast(T.IntegerType()) for i in range(1, 6)]


def _date_ok(t: Column, month, day, year, hour, minute) -> Column:
    return (
        t.rlike(DATE_TEXT)
        & month.between(1, 12)
        & day.between(1, 31)
        & (year >= 1)
        & minute.between(0, 59)
        & (hour.between(0, 23) | ((hour == 24) & (minute == 0)))
    )


def date_text_ok(t) -> Column:
    """True when ``t`` is M/d/yyyy H:mm with a real month, a day of 1-31, an hour
    of 0-23 (or 24:00) and minutes 0-59."""
    t = _c(t)
    return _date_ok(t, *_date_parts(t))


def _epoch_millis(month, day, year, hour, minute) -> Column:
    """Epoch milliseconds (UTC) from date parts that passed the check. A day past
    the end of the month becomes its last day; 24:00 is the next midnight.
    Computed from calendar arithmetic, so no session zone is involved."""
    first = F.make_date(year, month, F.lit(1))
    day_in_month = F.least(day, F.dayofmonth(F.last_day(first)))
    days = F.unix_date(first) + day_in_month - F.lit(1)
    return (days.cast("long") * F.lit(MILLIS_PER_DAY)
            + hour.cast("long") * F.lit(3_600_000) + minute.cast("long") * F.lit(60_000))


def _fail(name: str, raw: Column) -> Column:
    return F.raise_error(F.concat(F.lit(f"invalid {name} cell: '"), F.coalesce(raw, F.lit("")), F.lit("'")))


def strict_int(c, name: str = "Quantity") -> Column:
    """Trimmed cell as int32; blank gives null; anything else fails the job."""
    t = null_if_blank(c)
    return (F.when(t.isNull(), F.lit(None).cast(T.IntegerType()))
            .when(int_text_ok(t), t.try_cast(T.IntegerType()))
            .otherwise(_fail(name, _c(c))))


def strict_double(c, name: str = "UnitPrice") -> Column:
    """Trimmed cell as double (NaN and Infinity pass); blank gives null; anything
    else fails the job."""
    t = null_if_blank(c)
    return (F.when(t.isNull(), F.lit(None).cast(T.DoubleType()))
            .when(double_text_ok(t), _double_value(t))
            .otherwise(_fail(name, _c(c))))


def strict_epoch_millis(c, name: str = "InvoiceDate") -> Column:
    """Trimmed M/d/yyyy H:mm cell as UTC epoch milliseconds; blank gives null;
    anything else fails the job."""
    t = null_if_blank(c)
    parts = _date_parts(t)
    return (F.when(t.isNull(), F.lit(None).cast(T.LongType()))
            .when(_date_ok(t, *parts), _epoch_millis(*parts))
            .otherwise(_fail(name, _c(c))))


def lenient_epoch_millis(t: Column) -> Column:
    """A trimmed date text as UTC epoch milliseconds by the rules of the strict parse, or
    null where that would fail."""
    parts = _date_parts(t)
    return F.when(_date_ok(t, *parts), _epoch_millis(*parts))


def strict_from_trimmed(t: Column, kind: str, name: str, parts: list[Column] | None = None) -> Column:
    """The strict parse of an already trimmed cell (null when blank). For
    dates, ``parts`` are the precomputed ``_date_parts(t)`` columns; computing
    them in an earlier ``select`` keeps each regular expression and split to one
    evaluation per row."""
    if kind == "int":
        ok, value = int_text_ok(t), t.try_cast(T.IntegerType())
    elif kind == "double":
        ok, value = double_text_ok(t), _double_value(t)
    elif kind == "date":
        parts = parts if parts is not None else _date_parts(t)
        ok, value = _date_ok(t, *parts), _epoch_millis(*parts)
    else:
        raise ValueError(kind)
    return F.when(t.isNull(), F.lit(None)).when(ok, value).otherwise(_fail(name, t))


def cell_ok(c, kind: str) -> Column:
    """True when a cell passes the strict parse of ``kind`` ('int', 'double' or
    'date'); a blank cell passes (it becomes null)."""
    t = null_if_blank(c)
    check = {"int": int_text_ok, "double": double_text_ok, "date": date_text_ok}[kind]
    return t.isNull() | F.coalesce(check(t), F.lit(False))


# ---------------------------------------------------------------- lenient coercion

def safe_int(c, dtype: T.DataType) -> Column:
    """Lenient int: int kept; long wraps to its low 32 bits; text of sign and
    digits within int32 parses (no trimming); anything else, double included,
    gives null. ``dtype`` is the column's type, so dispatch happens once."""
    c = _c(c)
    if isinstance(dtype, (T.IntegerType, T.ShortType, T.ByteType)):
        return c.cast(T.IntegerType())
    if isinstance(dtype, T.LongType):
        return F.shiftright(F.shiftleft(c, 32), 32).cast(T.IntegerType())
    if isinstance(dtype, T.StringType):
        return F.when(c.rlike(INT_TEXT), c.try_cast(T.IntegerType()))
    return F.lit(None).cast(T.IntegerType())


def safe_long(c, dtype: T.DataType) -> Column:
    """Lenient long: long kept; int widened; text of sign and digits within
    int64 parses (no trimming); anything else gives null."""
    c = _c(c)
    if isinstance(dtype, (T.LongType, T.IntegerType, T.ShortType, T.ByteType)):
        return c.cast(T.LongType())
    if isinstance(dtype, T.StringType):
        return F.when(c.rlike(INT_TEXT), c.try_cast(T.LongType()))
    return F.lit(None).cast(T.LongType())


def finite_or_null(d: Column) -> Column:
    return F.when(F.abs(d) < F.lit(float("inf")), d)


def safe_double(c, dtype: T.DataType) -> Column:
    """Lenient double: numbers widen to double, text parses as a decimal number
    (padding of U+0000-U+0020 allowed); NaN, infinities and junk give null."""
    c = _c(c)
    if isinstance(dtype, (T.DoubleType, T.FloatType, T.IntegerType, T.LongType,
                          T.ShortType, T.ByteType)):
        return finite_or_null(c.cast(T.DoubleType()))
    if isinstance(dtype, T.StringType):
        t = F.trim(c, F.lit(_CONTROL_AND_SPACE))
        return finite_or_null(F.when(c.rlike(LENIENT_DOUBLE_TEXT), _double_value(t)))
    return F.lit(None).cast(T.DoubleType())


def safe_string(c, dtype: T.DataType) -> Column:
    """Any value as text, trimmed of edge whitespace, blank as null."""
    return null_if_blank(_c(c).cast(T.StringType()))


# ---------------------------------------------------------------- message views

def payload_length(value) -> Column:
    """Byte length of a payload without decoding it; null for a null payload."""
    return F.octet_length(_c(value))


def payload_length_line(value) -> Column:
    """'len=<bytes>' for a payload; left null for a null payload."""
    return F.concat(F.lit("len="), payload_length(value).cast("string"))


def record_summary(invoice, stock, quantity, customer, country) -> Column:
    """'invoice=..., stock=..., qty=..., customer=..., country=...'; a null
    field prints as the word null without blanking the line."""
    return F.format_string(
        "invoice=%s, stock=%s, qty=%s, customer=%s, country=%s",
        _c(invoice), _c(stock), _c(quantity), _c(customer), _c(country),
    )
