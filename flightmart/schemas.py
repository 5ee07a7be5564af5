"""Schemas of the input tables.

Ids and phone numbers are always strings, to preserve leading zeros. ``row_id`` is a row's position in
delivery order: wherever a rule says "first", it means the lowest ``row_id``.
"""

from pyspark.sql import DataFrame
from pyspark.sql.types import (
    BinaryType,
    DataType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
)

ROW_ID = "row_id"
ROUTE = ("source", "destination")

# Metadata columns that record where a row came from.
LINEAGE_COLUMNS = (ROW_ID, "workbook_id", "sheet_row")

# Expected headers for each of the four sheets in an input workbook.
SHEET_COLUMNS = {
    "flights": (
        "flight_id",
        "airline",
        "source",
        "destination",
        "departure_time",
        "arrival_time",
        "duration",
    ),
    "bookings": (
        "booking_id",
        "flight_id",
        "passenger_id",
        "status",
        "passport_number",
        "emergency_contact_name",
        "emergency_contact_phone",
    ),
    "payments": ("payment_id", "booking_id", "amount", "payment_method"),
    "passengers": (
        "passenger_id",
        "first_name",
        "last_name",
        "email",
        "phone",
        "aadhaar_id",
    ),
}
SHEETS = tuple(SHEET_COLUMNS)

# Intended primary key of each sheet. The raw data violates these constraints.
SHEET_KEYS = {
    "flights": "flight_id",
    "bookings": "booking_id",
    "payments": "payment_id",
    "passengers": "passenger_id",
}

# Foreign key relationships as (child, parent) pairs; the child contains the parent's key column.
RELATIONSHIPS = (
    ("bookings", "flights"),
    ("bookings", "passengers"),
    ("payments", "bookings"),
)


def _build_sheet_schema(sheet: str, **type_overrides: DataType) -> StructType:
    fields = [
        StructField(name, type_overrides.get(name, StringType()))
        for name in SHEET_COLUMNS[sheet]
    ]
    return StructType([StructField(ROW_ID, LongType()), *fields])


TABLE_SCHEMAS = {
    "flights": _build_sheet_schema(
        "flights", departure_time=TimestampNTZType(), arrival_time=TimestampNTZType()
    ),
    "flights_clock": _build_sheet_schema("flights"),
    "bookings": _build_sheet_schema("bookings"),
    "payments": _build_sheet_schema("payments"),
    "passengers": _build_sheet_schema("passengers"),
    "workbooks": StructType(
        [
            StructField("workbook_id", LongType()),
            StructField("file_name", StringType()),
            StructField("content", BinaryType()),
        ]
    ),
    "hub_managers": StructType(
        [StructField("manager", StringType()), StructField("hub", StringType())]
    ),
}


def data_columns(df: DataFrame) -> list[str]:
    """Return the column names, excluding lineage columns."""
    return [name for name in df.columns if name not in LINEAGE_COLUMNS]
