"""Edge case tests for the column functions. All personal data is synthetic."""

import math
import sys
from datetime import datetime
from functools import partial

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from flightmart.errors import ConfigurationError
from flightmart.functions import labels, numbers, privacy, text, times
from flightmart.plans.audited.flights import repair_arrivals

batch_settings = settings(
    max_examples=5, deadline=None, database=None, derandomize=True
)


def apply(spark, function, values, data_type="string"):
    df = spark.createDataFrame([(list(values),)], f"values array<{data_type}>").select(
        F.explode("values")
    )
    return [row[0] for row in df.select(function(F.col("col"))).collect()]


CASES = {
    text.normalize_id: {
        " ai-101\xa0": "AI-101",
        " nan": None,
        "": "",
        "\t": "",
        "straße": "STRASSE",
        None: None,
    },
    text.strip_id_symbols: {
        " ai-1#01 ": "AI101",
        "n.a.n": None,
        "#": None,
        "ß1ı": "1",
        None: None,
    },
    text.tidy_name: {
        "o'brien": "O'Brien",
        " anne-MARIE\t": "Anne-Marie",
        "6e  air": "6E  Air",
        "ÉLAN": "Élan",
        "a𝓀BC": "A𝓀bc",
        " ": "",
        None: None,
    },
    text.null_if_missing_word: {
        "N/A": None,
        "": None,
        "none": "none",
        " nan": " nan",
        "  ": "  ",
        None: None,
    },
    labels.canonical_airline: {
        "AeroJet": "Aerojet",
        "UNKNOWN": "Unknown",
        " nAn": "Unknown",
        "": "Unknown",
        None: "Unknown",
    },
    labels.canonical_status: {
        " invalid": "CANCELLED",
        "pending": "PENDING",
        "nan": "UNKNOWN",
        " ": "UNKNOWN",
        None: "UNKNOWN",
    },
    numbers.parse_amount: {
        " 12.5\t": 12.5,
        "1e3": 1000.0,
        "-5": -5.0,
        "+.5": 0.5,
        "5.": 5.0,
        "0": 0.0,
    }
    | dict.fromkeys(
        [
            "INVALID",
            "",
            ".",
            "1,200",
            "12d",
            "0x1p3",
            "NaN",
            "inf",
            "1e999",
            "\xa05",
            "٥",
            "1e",
            None,
        ]
    ),
    times.clock_seconds: {
        "12:00:00 AM": 0,
        "12:00:01 pm": 43201,
        "9:5:0 Pm": 75900,
        "23:59:59": 86399,
        "0:0:0": 0,
    }
    | dict.fromkeys(
        [
            "10:30",
            "24:00:00",
            "13:00:00 PM",
            "0:00:00 AM",
            "1:00:60",
            " 1:00:00",
            "1:00:00\n",
            None,
        ]
    ),
    times.elapsed_seconds: {
        "02:15:00": 8100,
        "81:00:00": 291600,
        "2:15:00": None,
        "02:60:00": None,
    },
    times.parse_timestamp: {"2025-03-09 02:30:00": datetime(2025, 3, 9, 2, 30)}
    | dict.fromkeys(
        [
            "2025-02-30 00:00:00",
            "2025-01-01",
            "22:30:00",
            "2025-01-01 24:00:00",
            " 2025-01-01 00:00:00",
        ]
    ),
    privacy.mask_email_initial: {
        "john@x.test": "j***@x.test",
        "@x.test": "***@x.test",
        "j@": "j***@",
        "a@b@c": "***",
        "plain": "***",
        "": "",
        None: None,
    },
    privacy.mask_email_ends: {
        "john@x.test": "j**n@x.test",
        "jo@x.test": "j*@x.test",
        "j@x.test": "j*@x.test",
        "@x.test": "***",
        "a@b@c": "***",
        "": "***",
        None: None,
    },
    privacy.mask_phone_fixed: {
        "+99-9876545678": "+99-XXXXX5678",
        "1234": "1234XXXXX1234",
        "123": "XXXXX",
        "  ": "  ",
        None: None,
    },
    privacy.mask_keep_last_four: {
        "123456789": "XXXXX6789",
        "1234": "1234",
        "𝓀𝓀𝓀": "XXXX",
        "\xa0": "\xa0",
        None: None,
    },
    privacy.mask_phone_middle: {
        "+99-9876545678": "+99-98******78",
        "123456789": "123456*89",
        "12345678": "********",
        "  ": "**",
        None: None,
    },
    privacy.hash_plain: {
        "123456789012": "2a33349e7e606a8ad2e30e3c84521f9377450cf09083e162e0a9b1480ce0f972",
        " ": " ",
        None: None,
    },
}


@pytest.mark.parametrize("function", CASES, ids=lambda function: function.__name__)
def test_edge_cases(spark, function):
    cases = CASES[function]
    assert dict(zip(cases, apply(spark, function, cases))) == cases


def test_salted_hash(spark):
    hashed = apply(
        spark,
        partial(privacy.hash_salted, salt="test-salt"),
        ["123456789012", "P1234567", None],
    )
    assert hashed == ["ab49f1d1ba51feed", "3a619746b91f9a55", None]
    with pytest.raises(ConfigurationError):
        privacy.hash_salted(F.lit("P1234567"), "")


def test_clock_seconds_parses_additional_formats(spark):
    parse = partial(times.clock_seconds, other_formats=["H:mm", "yyyy-MM-dd HH:mm:ss"])
    raw_times = [
        "1:00:00",
        "10:30",
        "2025-03-09 02:30:00",
        "1899-12-31 00:00:01",
        "10:3",
        "25:00",
        "noon",
        None,
    ]
    assert apply(spark, parse, raw_times) == [
        3600,
        37800,
        9000,
        1,
        None,
        None,
        None,
        None,
    ]


def test_whitespace_constant_matches_python_isspace():
    assert set(text.WHITESPACE) == {
        c for c in map(chr, range(sys.maxunicode + 1)) if c.isspace()
    }


@batch_settings
@given(st.lists(st.text("abzABZéÉñøßЖж09'-._ \t\xa0 "), min_size=100))
def test_tidy_name_matches_python(spark, names):
    assert apply(spark, text.tidy_name, names) == [
        name.strip().title() for name in names
    ]


@batch_settings
@given(st.lists(st.text("0123456789+-.eE ", max_size=7), min_size=200))
def test_parse_amount_matches_python(spark, raw_amounts):
    def parse_finite_float(amount):
        try:
            return float(amount) if math.isfinite(float(amount)) else None
        except ValueError:
            return None

    assert apply(spark, numbers.parse_amount, raw_amounts) == list(
        map(parse_finite_float, raw_amounts)
    )


def test_every_clock_duration_is_rounded_half_to_even(spark):
    seconds = range(times.SECONDS_PER_DAY)
    arrivals = [f"{(s // 3600 + 22) % 24}:{s // 60 % 60}:{s % 60}" for s in seconds]
    hours = apply(
        spark, partial(times.clock_duration_hours, F.lit("10:00:00 PM")), arrivals
    )
    assert hours == [round(s / 3600 * 100) / 100 for s in seconds]


def test_arrival_repair(spark):
    def jan_datetime(day, hour, minute=0, microsecond=0):
        return datetime(2025, 1, day, hour, minute, 0, microsecond)

    cases = {
        (jan_datetime(1, 10), jan_datetime(1, 10)): (0.0, "ok", False),
        (jan_datetime(1, 10), jan_datetime(1, 18)): (8.0, "ok", False),
        (jan_datetime(1, 10), jan_datetime(1, 18, 0, 1)): (
            pytest.approx(80.0),
            "unresolved",
            True,
        ),
        (jan_datetime(1, 23), jan_datetime(2, 1, 15)): (2.25, "ok", True),
        (jan_datetime(1, 23), jan_datetime(1, 1, 15)): (2.25, "repaired", True),
        (jan_datetime(4, 10), jan_datetime(1, 12)): (2.0, "repaired", False),
        (jan_datetime(1, 10), jan_datetime(1, 19)): (81.0, "unresolved", True),
        (jan_datetime(5, 10), jan_datetime(1, 12)): (-22.0, "unresolved", False),
        (jan_datetime(1, 10), None): (None, "unresolved", False),
        (None, jan_datetime(1, 10)): (None, "unresolved", False),
    }
    flights_df = spark.createDataFrame(
        list(cases), "departure_time timestamp_ntz, arrival_time timestamp_ntz"
    )
    repaired_df = repair_arrivals(flights_df).select(
        "duration_hours", "repair_status", "is_overnight"
    )
    assert list(map(tuple, repaired_df.collect())) == list(cases.values())
