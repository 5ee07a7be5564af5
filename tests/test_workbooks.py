"""Test workbook parsing with synthetic files, some of them deliberately corrupted."""

import html
import io
import logging
import os
import random
import re
import zipfile
from datetime import datetime

import pytest

from flightmart.catalog import QUERIES
from flightmart.schemas import SHEET_COLUMNS, SHEETS
from tests.comparison import assert_same_rows, create_duckdb_connection
from tests.odd_data import odd_tables, read_rows, write_tables
from tests.spreadsheets import replace_workbook_part, build_workbook, zip_parts

RICH_TEXT_XML = (
    "<is><r><rPr><b/></rPr><t>ri</t></r><r><t>ch</t></r><rPh><t>hint</t></rPh></is>"
)
HEADER_ONLY_SHEETS = {sheet: [columns] for sheet, columns in SHEET_COLUMNS.items()}


def write_workbooks_table(output_dir, *contents: bytes) -> str:
    return write_tables(
        output_dir,
        {
            "workbooks": [
                (n, f"{n}.xlsx", content) for n, content in enumerate(contents, 1)
            ]
        },
    )


def test_schema_check(spark, tmp_path):
    sheets = {
        "Flights": [["z", *reversed(SHEET_COLUMNS["flights"]), "Z", "z", "NA"]],
        "bookings": [[], ["no header above"]],
        "payments": [["payment_id", "Amount", "booking_id "]],
    }
    valid_workbook = build_workbook(HEADER_ONLY_SHEETS)
    corrupt_workbooks = [
        b"",
        valid_workbook[:-30],
        zip_parts({"readme.txt": "hello"}),
        replace_workbook_part(valid_workbook, "xl/tabs/3.xml", "<worksheet><she"),
    ]
    report_df = QUERIES["workbook_schema_check"](
        spark,
        write_workbooks_table(tmp_path, build_workbook(sheets), *corrupt_workbooks),
    )
    assert_same_rows(
        report_df.drop("file_name"),
        [
            (1, "flights", "ok", "", "NA,Z,z"),
            (
                1,
                "bookings",
                "missing_columns",
                ",".join(sorted(SHEET_COLUMNS["bookings"])),
                "",
            ),
            (
                1,
                "payments",
                "missing_columns",
                "amount,booking_id,payment_method",
                "Amount,booking_id ",
            ),
            (1, "passengers", "missing_sheet", None, None),
            *[
                (n, sheet, "unreadable", None, None)
                for n in range(2, 6)
                for sheet in SHEETS
            ],
        ],
    )


def convert_flight_times(flight: tuple) -> tuple:
    timestamp_pattern = re.compile(r"\d{4}-\d\d-\d\d \d\d:\d\d:\d\d")
    timestamps = [
        (
            datetime.fromisoformat(text)
            if timestamp_pattern.fullmatch(text or "")
            else None
        )
        for text in flight[6:8]
    ]
    return *flight[:6], *timestamps, flight[8]


def create_database_with_tables(output_dir, tables):
    indexed_tables = {
        name: [(row_id, *row[2:]) for row_id, row in enumerate(rows)]
        for name, rows in tables.items()
    }
    return create_duckdb_connection(write_tables(output_dir, indexed_tables))


@pytest.fixture(params=["sample_dir", "odd_dir"])
def data_dir(request):
    return request.getfixturevalue(request.param)
