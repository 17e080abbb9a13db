"""Record schemas: the retail invoice line in its three shapes, the event
record, the message table, and conversion of a flat Spark schema to the Avro
record schema JSON that describes the same wire format."""

from __future__ import annotations

import json

from pyspark.sql import types as T

# The retail record as it travels in messages, in wire field order.
RETAIL_WIRE = T.StructType([
    T.StructField("InvoiceNo", T.StringType()),
    T.StructField("StockCode", T.StringType()),
    T.StructField("Description", T.StringType()),
    T.StructField("Quantity", T.IntegerType()),
    T.StructField("InvoiceDate", T.LongType()),
    T.StructField("UnitPrice", T.DoubleType()),
    T.StructField("CustomerID", T.StringType()),
    T.StructField("Country", T.StringType()),
])

# The older topic variant whose invoice date travels as text.
RETAIL_WIRE_TEXT_DATE = T.StructType([
    f if f.name != "InvoiceDate" else T.StructField("InvoiceDate", T.StringType())
    for f in RETAIL_WIRE.fields
])

# CSV cells of one invoice line, matched by header name.
CSV_COLUMNS = [f.name for f in RETAIL_WIRE.fields]
RETAIL_CELLS = T.StructType([T.StructField(c, T.StringType()) for c in CSV_COLUMNS])

# Wire name -> landed (camelCase) name.
LANDED_NAMES = {
    "InvoiceNo": "invoiceNo",
    "StockCode": "stockCode",
    "Description": "description",
    "Quantity": "quantity",
    "InvoiceDate": "invoiceDate",
    "UnitPrice": "unitPrice",
    "CustomerID": "customerId",
    "Country": "country",
}

# The landed Parquet record.
RETAIL_LANDED = T.StructType([
    T.StructField("invoiceNo", T.StringType()),
    T.StructField("stockCode", T.StringType()),
    T.StructField("description", T.StringType()),
    T.StructField("quantity", T.IntegerType()),
    T.StructField("invoiceDate", T.LongType()),
    T.StructField("unitPrice", T.DoubleType()),
    T.StructField("customerId", T.StringType()),
    T.StructField("country", T.StringType()),
])

# Wire name -> snake_case name of the typed debug row.
TYPED_ROW_NAMES = {
    "InvoiceNo": "invoice_no",
    "StockCode": "stock_code",
    "Description": "description",
    "Quantity": "quantity",
    "InvoiceDate": "invoice_date",
    "UnitPrice": "unit_price",
    "CustomerID": "customer_id",
    "Country": "country",
}

RETAIL_TYPED_ROW = T.StructType([
    T.StructField("invoice_no", T.StringType()),
    T.StructField("stock_code", T.StringType()),
    T.StructField("description", T.StringType()),
    T.StructField("quantity", T.IntegerType()),
    T.StructField("invoice_date", T.LongType()),
    T.StructField("unit_price", T.DoubleType()),
    T.StructField("customer_id", T.StringType()),
    T.StructField("country", T.StringType()),
])

# The event record used as a second message schema; ts is epoch milliseconds.
EVENT_WIRE = T.StructType([
    T.StructField("event_id", T.LongType()),
    T.StructField("ts", T.LongType()),
    T.StructField("user_id", T.LongType()),
    T.StructField("event_type", T.StringType()),
    T.StructField("value", T.DoubleType()),
    T.StructField("props", T.StringType()),
])

# A message table: one row per message, as a topic holds it.
MESSAGES = T.StructType([
    T.StructField("topic", T.StringType()),
    T.StructField("partition", T.IntegerType()),
    T.StructField("offset", T.LongType()),
    T.StructField("key", T.BinaryType()),
    T.StructField("value", T.BinaryType()),
    T.StructField("ts", T.TimestampType()),
])

_AVRO_TYPES = {
    T.StringType: "string",
    T.IntegerType: "int",
    T.LongType: "long",
    T.DoubleType: "double",
    T.FloatType: "float",
    T.BooleanType: "boolean",
}


def avro_type_name(dt: T.DataType) -> str:
    for cls, name in _AVRO_TYPES.items():
        if isinstance(dt, cls):
            return name
    raise TypeError(f"unsupported field type for a flat Avro record: {dt.simpleString()}")


def to_avro_schema_json(schema: T.StructType, name: str = "Record",
                        namespace: str | None = None) -> str:
    """Avro record schema JSON for a flat Spark schema, each field a union with
    null first and a null default, which is the layout the encoder writes."""
    record = {
        "type": "record",
        "name": name,
        "fields": [
            {"name": f.name, "type": ["null", avro_type_name(f.dataType)], "default": None}
            for f in schema.fields
        ],
    }
    if namespace:
        record["namespace"] = namespace
    return json.dumps(record)


def from_avro_schema_json(text: str) -> T.StructType:
    """Flat Spark schema for an Avro record schema JSON whose fields are
    primitive types or unions of null and one primitive type."""
    names = {v: k for k, v in _AVRO_TYPES.items()}
    record = json.loads(text)
    fields = []
    for f in record["fields"]:
        typ = f["type"]
        if isinstance(typ, list):
            branches = [t for t in typ if t != "null"]
            if len(branches) != 1 or typ[0] != "null":
                raise TypeError(f"field {f['name']}: only ['null', T] unions are supported")
            typ = branches[0]
        fields.append(T.StructField(f["name"], names[typ]()))
    return T.StructType(fields)
