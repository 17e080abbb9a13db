"""Invoices from lines, the migration of text dates, and the projections of decoded records,
over made-up messages."""

import datetime as dt

from pyspark.sql import types as T
from landfall.operators.records import sanitize_rename, typed_projection
from landfall.schemas import RETAIL_WIRE, RETAIL_WIRE_TEXT_DATE


def test_text_dates_survive_cleaning_as_text_or_number(spark):
    df = spark.createDataFrame([("1", "a", None, 1, " 17 ", 1.0, None, None), ("1", "a", None, 1, "17", 1.0, None, None)], RETAIL_WIRE_TEXT_DATE)
    assert [r.invoiceDate for r in sanitize_rename(df, RETAIL_WIRE_TEXT_DATE).collect()] == ["17", "17"]
    wanted = T.StructType([T.StructField("invoiceDate", T.LongType())])
    assert [r.invoiceDate for r in sanitize_rename(df, RETAIL_WIRE, wanted).collect()] == [None, 17]


def test_typed_rows_are_not_cleaned(spark):
    narrow = T.StructType([T.StructField(f.name, {"Quantity": T.IntegerType(), "InvoiceDate": T.IntegerType(), "UnitPrice": T.FloatType()}.get(f.name, f.dataType))
                           for f in RETAIL_WIRE])
    row = typed_projection(spark.createDataFrame([(" ", "a", "", 3, 5, float("inf"), None, "UK")], narrow)).first()
    assert tuple(row) == (" ", "a", "", 3, 5, float("inf"), None, "UK")
    text = typed_projection(spark.createDataFrame([("1", "a", "", 3, "12/1/2023 8:26", 1.0, None, "UK")], RETAIL_WIRE_TEXT_DATE)).first()
    assert text.invoice_date is None and text.quantity == 3
