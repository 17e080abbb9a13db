"""Record-level DataFrame operators of the load and the landing.

The load (CSV cells -> typed record -> message) is strict; the landing (decoded
record -> landed record) is lenient. Each operator is a ``DataFrame ->
DataFrame`` function that serves batch and streaming inputs alike; all of them
are single narrow ``select``/``where`` steps with no shuffle.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, functions as F
from pyspark.sql import types as T

from landfall.functions import cells as C
from landfall.functions import native_avro
from landfall.functions.avro_encode import avro_record, with_avro_value
from landfall.schemas import LANDED_NAMES, RETAIL_TYPED_ROW, RETAIL_WIRE, TYPED_ROW_NAMES

KEY_COLUMNS = ("InvoiceNo", "StockCode")


def require_keys(cells: DataFrame, keys=KEY_COLUMNS) -> DataFrame:
    """Keep rows whose key cells are all non-blank; rows are returned unchanged.

    The check looks at the key cells only, and it runs before any parsing, so
    junk in a dropped row never raises.
    """
    cond = None
    for k in keys:
        c = C.null_if_blank(k).isNotNull()
        cond = c if cond is None else cond & c
    return cells.where(cond)


def parse_cells(cells: DataFrame, schema: T.StructType = RETAIL_WIRE,
                date_fields=("InvoiceDate",), keep: list[str] | None = None) -> DataFrame:
    """Typed record from trimmed text cells, strictly: blank cells become null
    and an invalid number or date fails the job. Long fields named in
    ``date_fields`` are parsed as M/d/yyyy H:mm (UTC) to epoch milliseconds.

    The work is staged in three narrow ``select``s - trim each cell once, split
    each date once, then check and convert - so that no regular expression or
    trim runs more than once per cell; all three stay in one codegen stage.
    """
    keep = keep or []
    kinds = {}
    for f in schema.fields:
        dt = f.dataType
        if isinstance(dt, T.StringType):
            kinds[f.name] = "string"
        elif isinstance(dt, T.IntegerType):
            kinds[f.name] = "int"
        elif isinstance(dt, T.DoubleType):
            kinds[f.name] = "double"
        elif isinstance(dt, T.LongType) and f.name in date_fields:
            kinds[f.name] = "date"
        else:
            raise TypeError(f"no strict text parser for {f.name}: {dt.simpleString()}")
    names = list(kinds)
    trimmed = cells.select(*keep, *[C.null_if_blank(n).alias(f"__t{i}") for i, n in enumerate(names)])
    date_cols = []
    for i, n in enumerate(names):
        if kinds[n] == "date":
            date_cols += [p.alias(f"__d{i}_{j}") for j, p in enumerate(C._date_parts(F.col(f"__t{i}")))]
    staged = trimmed.select("*", *date_cols)
    cols = []
    for i, n in enumerate(names):
        t = F.col(f"__t{i}")
        if kinds[n] == "string":
            c = t
        elif kinds[n] == "date":
            c = C.strict_from_trimmed(t, "date", n, [F.col(f"__d{i}_{j}") for j in range(5)])
        else:
            c = C.strict_from_trimmed(t, kinds[n], n)
        cols.append(c.cast(schema[n].dataType).alias(n))
    return staged.select(*keep, *cols)


def parse_column(cells: DataFrame, name: str, kind: str, alias: str) -> DataFrame:
    """The raw cell beside its strict parse, staged like ``parse_cells``."""
    trimmed = cells.select(F.col(name), C.null_if_blank(name).alias("__t"))
    if kind == "date":
        trimmed = trimmed.select("*", *[p.alias(f"__d{j}") for j, p in enumerate(C._date_parts(F.col("__t")))])
        value = C.strict_from_trimmed(F.col("__t"), "date", name, [F.col(f"__d{j}") for j in range(5)])
    else:
        value = C.strict_from_trimmed(F.col("__t"), kind, name)
    dtype = {"int": T.IntegerType(), "double": T.DoubleType(), "date": T.LongType()}[kind]
    return trimmed.select(F.col(name), value.cast(dtype).alias(alias))


def parse_rows(cells: DataFrame) -> DataFrame:
    """Keyed CSV rows as typed retail records (key check first, then the strict parse)."""
    return parse_cells(require_keys(cells))


def message_key(customer="CustomerID", invoice="InvoiceNo"):
    """Trimmed customer id, or the trimmed invoice number when the customer is blank."""
    return F.coalesce(C.null_if_blank(customer), C.null_if_blank(invoice))


def to_messages(records: DataFrame, schema: T.StructType = RETAIL_WIRE,
                key=None, extra: list[str] | None = None) -> DataFrame:
    """Keyed messages ``(key binary, value binary)`` from typed records; the key
    is UTF-8 text, the value the bare Avro datum of ``schema``."""
    key = message_key() if key is None else key
    extra = list(extra or [])
    if native_avro.available(records.sparkSession):
        return records.select(*extra, F.encode(key, "UTF-8").alias("key"),
                              avro_record(schema, native=True).alias("value"))
    keyed = records.select(*extra, F.encode(key, "UTF-8").alias("key"), *schema.fieldNames())
    return with_avro_value(keyed, schema, keep=extra + ["key"])


def publishable_messages(cells: DataFrame) -> DataFrame:
    """The load on split CSV cells: key check, strict parse, key and encode."""
    return to_messages(parse_cells(require_keys(cells)))


def sanitize_rename(records: DataFrame, schema: T.StructType = RETAIL_WIRE,
                    target: T.StructType | None = None, names: dict | None = None,
                    keep: list[str] | None = None) -> DataFrame:
    """Clean decoded records and rename them to landed names in one ``select``.

    Each target field is coerced from its source column by the source's type:
    text is trimmed with blank as null; ints, longs and doubles go through the
    lenient coercions, so unusable values and non-finite doubles become null.
    No row is ever dropped. Renaming happens in the same ``select``, as Spark
    names are case-insensitive and ``InvoiceNo`` beside ``invoiceNo`` would clash.
    """
    names = names or LANDED_NAMES
    src_types = {f.name: f.dataType for f in records.schema.fields}
    if target is None:
        target = T.StructType([T.StructField(names.get(f.name, f.name), f.dataType)
                               for f in schema.fields])
    by_target = {names.get(f.name, f.name): f.name for f in schema.fields}
    cols = [F.col(k) for k in (keep or [])]
    for tf in target.fields:
        src = by_target[tf.name]
        st = src_types[src]
        if isinstance(tf.dataType, T.StringType):
            c = C.safe_string(src, st)
        elif isinstance(tf.dataType, T.IntegerType):
            c = C.safe_int(src, st)
        elif isinstance(tf.dataType, T.LongType):
            c = C.safe_long(src, st)
        elif isinstance(tf.dataType, T.DoubleType):
            c = C.safe_double(src, st)
        else:
            c = F.col(src).cast(tf.dataType)
        cols.append(c.alias(tf.name))
    return records.select(*cols)


def typed_projection(records: DataFrame, names: dict | None = None,
                     target: T.StructType | None = None, keep: list[str] | None = None) -> DataFrame:
    """Project decoded records onto a fixed typed row with no cleaning.

    Strings are taken as they are; a number of the target type is kept, an int
    widens to long and a float to double, and any other type gives null.
    """
    names = names or TYPED_ROW_NAMES
    target = target or RETAIL_TYPED_ROW
    by_target = {v: k for k, v in names.items()}
    src_types = {f.name: f.dataType for f in records.schema.fields}
    widen = {T.LongType: (T.IntegerType,), T.DoubleType: (T.FloatType,)}
    cols = [F.col(k) for k in (keep or [])]
    for tf in target.fields:
        src = by_target[tf.name]
        st = src_types[src]
        same = type(st) is type(tf.dataType)
        widens = any(isinstance(st, w) for w in widen.get(type(tf.dataType), ()))
        if same or widens:
            c = F.col(src).cast(tf.dataType)
        else:
            c = F.lit(None).cast(tf.dataType)
        cols.append(c.alias(tf.name))
    return records.select(*cols)


def summary_line(invoice="InvoiceNo", stock="StockCode", quantity="Quantity",
                 customer="CustomerID", country="Country"):
    """The one-line summary of a decoded record, by wire names."""
    return C.record_summary(invoice, stock, quantity, customer, country)
