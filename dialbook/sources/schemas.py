"""Explicit schemas for the company's datasets. Readers never use schema inference."""

from pyspark.sql.types import (
    BooleanType,
    DataType,
    DoubleType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampType,
)

_INTEGER = LongType()
_TEXT = StringType()
_INSTANT = TimestampType()

_CALLS_FIELDS = {
    "id": _INTEGER,
    "area": _TEXT,
    "calls_made": _INTEGER,
    "calls_successful": _INTEGER,
}
_PERSONAL_FIELDS = {
    "id": _INTEGER,
    "name": _TEXT,
    "address": _TEXT,
    "sales_amount": DoubleType(),
}
_SALES_FIELDS = {
    "id": _INTEGER,
    "caller_id": _INTEGER,
    "company": _TEXT,
    "recipient": _TEXT,
    "age": _INTEGER,
    "country": _TEXT,
    "product_sold": _TEXT,
    "quantity": _INTEGER,
}


def _schema(**columns: DataType) -> StructType:
    return StructType(
        [StructField(name, data_type) for name, data_type in columns.items()]
    )


CALLS = _schema(**_CALLS_FIELDS)
PERSONAL = _schema(**_PERSONAL_FIELDS)
SALES = _schema(**_SALES_FIELDS)

# Raw files archived as a table with one row per line.
LINES = _schema(line_id=_INTEGER, file_name=_TEXT, line_no=_INTEGER, line=_TEXT)

# A feed's first column is the message key. Messages may be redelivered as exact duplicates.
CALLS_FEED = _schema(
    report_id=_INTEGER,
    **_CALLS_FIELDS,
    shift_start=_INSTANT,
    shift_end=_INSTANT,
    sent_at=_INSTANT
)
PERSONAL_FEED = _schema(
    change_id=_INTEGER,
    **_PERSONAL_FIELDS,
    has_left=BooleanType(),
    changed_at=_INSTANT,
    sent_at=_INSTANT
)
SALES_FEED = _schema(**_SALES_FIELDS, sold_at=_INSTANT, sent_at=_INSTANT)

TABLES = {
    "employee_calls": CALLS,
    "employee_personal": PERSONAL,
    "employee_sales": SALES,
    "calls_csv": LINES,
    "personal_csv": LINES,
    "sales_csv": LINES,
    "calls_feed": CALLS_FEED,
    "personal_feed": PERSONAL_FEED,
    "sales_feed": SALES_FEED,
}

# The expected schema of the CSV records in each raw table.
RAW_RECORD_SCHEMAS = {"calls_csv": CALLS, "personal_csv": PERSONAL, "sales_csv": SALES}
