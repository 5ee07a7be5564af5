"""A small, skewed edge-case dataset in which one hot key of each type accounts for a third of the rows.

All names, numbers and addresses are synthetic, and much of the text is deliberately malformed.
"""

import random
from datetime import datetime, timedelta
from functools import cache
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql.pandas.types import to_arrow_schema

from flightmart.schemas import SHEET_COLUMNS, TABLE_SCHEMAS
from tests.spreadsheets import build_workbook

MISSING_VALUES = [None, None, "", "  ", "\t\xa0", "nan", "NaN", "N/A"]
AIRLINES = [
    "Aero One",
    "aero one\xa0",
    "7q EXPRESS",
    "o'varu wings",
    "éluvi-vayra",
    "𝓀air",
    "ｚｅｄ",
    "UNKNOWN",
    " NAN",
]
AIRPORTS = [
    "AAA",
    "AAA",
    "AAA",
    "BBB",
    "BBB",
    "CCC",
    "aaa",
    "A-B",
    "A",
    "B-A",
    "a.`b",
    "source",
    "",
    None,
]
CLOCK_TIMES = [
    "10:30:00 PM",
    "1:5:9 am",
    "12:00:00 AM",
    "12:00:00 pM",
    "23:59:59",
    "0:0:0",
    "04:00:00",
    "04:07:30",
]
INVALID_CLOCK_TIMES = [
    "10:30",
    "24:00:00",
    "13:00:00 PM",
    "0:10:00 AM",
    "10:60:00",
    " 1:00:00",
    "1:00:00\n",
    "١:٠:٠",
    None,
]
DURATIONS = [
    "02:00:00",
    "02:30:00",
    "81:00:00",
    "2:00:00",
    "2h 15m",
    "02:00:00\n",
    "02:60:00",
    None,
]
MINUTES = [120] * 12 + [
    150,
    150,
    119,
    121,
    0,
    480,
    481,
    540,
    -1,
    7.5,
    120.005,
    -960,
    -1320,
    -2760,
    -4200,
]
STATUSES = (
    ["CONFIRMED"] * 6
    + ["CANCELLED"] * 3
    + [" cancelled ", "PENDING", "INVALID", "invalid", "UNKNOWN"]
)
PASSPORTS = [
    "Z1234567",
    "z1234567",
    " Z1234567",
    "Q7654321",
    "1234",
    "123",
    "𝓀𝓀𝓀𝓀",
    "12\n4",
]
PHONES = [
    "+99-9715022922",
    "+99-9000000001",
    "123456789",
    "12345678",
    "1234",
    "123",
    " 12 ",
    "𝓀1234567𝓀",
]
NAMES = [
    "d'avo-ren",
    " ANNE  MARIE ",
    "élan\xa0",
    "कगटकरी",
    "a𝓀bc",
    'said "hi", \\ and\r\nleft\r',
    "#1",
    "100%s",
]
EMAILS = [
    "jo@x.test",
    "j@x.test",
    "@x.test",
    "a@b@c",
    "plain",
    "joan@",
    " Joan@X.test",
    "joan@x.test",
    "𝓀@x.test",
]
NATIONAL_IDS = [
    "000000000001",
    "00000000001",
    "0000 0000 0001",
    "ABCDEFGHIJKL",
    "𝓀" * 12,
    "٠" * 12,
]
AMOUNTS = ["0", "-5", " 12.5 ", ".5", "5.", "+1e3", "2E-2", "7\n"]
INVALID_AMOUNTS = ["1e999", "12d", "0x1p3", "1,200", "\xa05", "٥", "inf"]
HUB_MANAGERS = [("ann", "AAA")] * 2 + [
    ("ann", "BBB"),
    ("bo", "BBB"),
    ("cy", "CCC "),
    (None, "A"),
    ("di", None),
]
METHODS = ["CARD", "CARD", "UPI", "card", "", None]


@cache
def odd_tables(seed: int = 7) -> dict[str, list[tuple]]:
    """Generate edge-case rows keyed by table name. Row IDs are sparse, shuffled and may be negative."""
    rng = random.Random(seed)
    pick = rng.choice

    def make_key(prefix: str, cardinality: int) -> str | None:
        valid_key = f"{prefix}{rng.randrange(cardinality)}"
        dirty_keys = [
            valid_key.lower(),
            f" {valid_key}\xa0",
            f"{valid_key}#",
            f"{prefix}0-DUP1",
            pick(MISSING_VALUES),
        ]
        return pick([f"{prefix}0"] * 3 + [valid_key] * 5 + [pick(dirty_keys)])

    def make_flight() -> tuple:
        # The first date has a daylight saving time gap in the session time zone.
        day = pick(
            [
                datetime(2025, 3, 9),
                datetime(2025, 1, 31),
                datetime(2024, 12, 31),
                datetime(2025, 11, 2),
            ]
        )
        departure = day + timedelta(minutes=pick([30, 150, 600, 1380, 1439]))
        arrival = departure + timedelta(minutes=pick(MINUTES + [-6000]))
        times = pick([(departure, arrival)] * 20 + [(None, arrival), (departure, None)])
        return (
            make_key("F", 90),
            pick(AIRLINES + MISSING_VALUES),
            pick(AIRPORTS),
            pick(AIRPORTS),
            *times,
            pick(DURATIONS),
        )

    def make_clock_flight() -> tuple:
        times = [pick(CLOCK_TIMES * 4 + INVALID_CLOCK_TIMES) for _ in range(2)]
        return (
            make_key("F", 90),
            pick(AIRLINES + MISSING_VALUES),
            pick(AIRPORTS),
            pick(AIRPORTS),
            *times,
            pick(DURATIONS),
        )

    def make_booking() -> tuple:
        pii_values = [
            pick(values + MISSING_VALUES) for values in (PASSPORTS, NAMES, PHONES)
        ]
        return (
            make_key("B", 400),
            make_key("F", 100),
            make_key("P", 60),
            pick(STATUSES + MISSING_VALUES),
            *pii_values,
        )

    def make_payment() -> tuple:
        amount = pick(
            [
                str(rng.randrange(1, 40_000) / 4),
                pick(AMOUNTS + INVALID_AMOUNTS + MISSING_VALUES + ["INVALID"]),
            ]
        )
        return (
            make_key("Y", 600),
            make_key("B", 420),
            amount,
            "VOUCHER" if amount == "INVALID" else pick(METHODS),
        )

    def make_passenger() -> tuple:
        email = pick(
            [
                "desk@x.test",
                f"user{rng.randrange(150)}@x.test",
                pick(EMAILS + MISSING_VALUES),
            ]
        )
        national_id = pick(
            [f"{rng.randrange(200):012d}", pick(NATIONAL_IDS + MISSING_VALUES)]
        )
        return (
            make_key("P", 120),
            pick(NAMES + MISSING_VALUES),
            pick(NAMES + MISSING_VALUES),
            email,
            pick(PHONES + MISSING_VALUES),
            national_id,
        )

    def make_table(row_factory, count: int) -> list[tuple]:
        rows = [row_factory() for _ in range(count)]
        rows += rng.choices(rows, k=count // 10) + [(None,) * len(rows[0])] * 3
        row_ids = [
            pick([-(2**62), -500, 2**22 - 500, 2**45, 2**62]) + i
            for i in range(len(rows))
        ]
        rng.shuffle(row_ids)
        return [(row_id, *row) for row_id, row in zip(row_ids, rows)]

    tables = {
        "flights": make_table(make_flight, 400),
        "flights_clock": make_table(make_clock_flight, 300),
        "bookings": make_table(make_booking, 600),
        "payments": make_table(make_payment, 600),
        "passengers": make_table(make_passenger, 300),
        "hub_managers": HUB_MANAGERS,
    }
    return tables | {"workbooks": _as_workbooks(tables)}


def _as_workbooks(tables: dict[str, list[tuple]]) -> list[tuple]:
    """Split rows round-robin across five workbooks (the last omits payments); add a truncated file and a duplicate."""
    files = []
    for file_index in range(5):
        sources = {
            sheet: sheet
            for sheet in SHEET_COLUMNS
            if (file_index, sheet) != (4, "payments")
        }
        sources["flights"] = "flights_clock" if file_index % 2 else "flights"
        sheets = {
            sheet.title(): [
                SHEET_COLUMNS[sheet],
                *[row[1:] for row in tables[source][file_index::5]],
            ]
            for sheet, source in sources.items()
        }
        files.append(
            build_workbook(sheets, shared=file_index < 3, from_1904=file_index == 2)
        )
    files += [files[0][:900], files[1]]
    ids = [-3, 0, 5, 2**62, 2**62 + 1, 7, 2**63 - 1]
    return [
        (workbook_id, f"in box/{i % 5}.xlsx", file)
        for i, (workbook_id, file) in enumerate(zip(ids, files))
    ]


def write_rows(path: Path, table: str, rows: list[tuple]) -> None:
    schema = to_arrow_schema(TABLE_SCHEMAS[table])
    path.parent.mkdir(parents=True, exist_ok=True)
    pq.write_table(
        pa.Table.from_pylist([dict(zip(schema.names, row)) for row in rows], schema),
        path,
    )


def write_tables(data_dir: Path, tables: dict[str, list[tuple]]) -> str:
    """Write each source table as a Parquet file and return the directory path."""
    for table, rows in tables.items():
        write_rows(data_dir / f"{table}.parquet", table, rows)
    return str(data_dir)


def read_rows(data_dir: str, table: str) -> list[dict]:
    return pq.read_table(Path(data_dir, f"{table}.parquet")).to_pylist()
