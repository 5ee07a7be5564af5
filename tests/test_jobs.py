"""End-to-end tests of the jobs through the CLI. All personal data is synthetic."""

import csv
import logging
from datetime import datetime
from pathlib import Path

import pyarrow.parquet as pq
import pytest
from pyspark.sql.types import StructType

from flightmart.catalog import QUERIES
from flightmart.cli import main
from flightmart.errors import ConfigurationError
from flightmart.plans.dashboard import routes
from flightmart.plans.quality import profile
from flightmart.reporting import log_report
from flightmart.schemas import SHEET_COLUMNS
from flightmart.settings import (
    REDACTION_SETTING,
    SALT_SETTING,
    SALT_VARIABLE,
    mask_salt,
)
from flightmart.sources.csv_export import read_csv
from flightmart.sources.tables import read_sheets
from flightmart.sql_definitions import load_sql_definition
from tests.comparison import assert_matches_sql, assert_same_rows
from tests.conftest import SALT
from tests.odd_data import write_tables
from tests.spreadsheets import build_workbook

PII_VALUES = (
    "Z1234567",
    "+99-9715022922",
    "joan@x.test",
    "other@x.test",
    "012345678901",
)
SOURCE_ROWS = {
    "flights": [
        (
            "F1",
            "Aero",
            "AAA",
            "BBB",
            datetime(2025, 1, 1, 23),
            datetime(2025, 1, 1, 1),
            "02:00:00",
        )
    ]
    * 2,
    "bookings": [
        ("B1", "F1", "P1", "INVALID", "Z1234567", "Kim Contact", "+99-9715022922")
    ],
    "payments": [("Y1", "B1", "10.5", "CARD"), ("Y2", "B1", "oops", "CARD")],
    "passengers": [
        ("P1", "joan", None, "joan@x.test", "+99-9715022922", "012345678901"),
        ("P1", "Sam", "Else", "other@x.test", None, "1"),
    ],
}


def run(*args) -> int:
    return main([str(arg) for arg in args])


def write_source_tables(directory: Path, **overrides) -> str:
    tables = {
        name: rows
        for name, rows in (SOURCE_ROWS | overrides).items()
        if rows is not None
    }
    return write_tables(
        directory,
        {
            name: [(n, *row) for n, row in enumerate(rows)]
            for name, rows in tables.items()
        },
    )


def read_parquet_tables(directory: Path) -> dict[str, list]:
    return {
        path.stem: sorted(pq.read_table(path).to_pylist(), key=str)
        for path in directory.glob("*.parquet")
    }


def read_exported_rows(directory: Path) -> list[dict]:
    rows = []
    for path in directory.glob("*.csv"):
        with path.open(newline="", encoding="utf-8") as file:
            rows += csv.DictReader(file)
    return rows


@pytest.fixture
def inbox(spark, tmp_path):
    """Write a workbook with an unexpected PII column in every sheet and return its path."""
    sheets = {
        sheet: [
            (*SHEET_COLUMNS[sheet], "Email"),
            *[(*row, "joan@x.test") for row in rows],
        ]
        for sheet, rows in SOURCE_ROWS.items()
    }
    (tmp_path / "delivery.xlsx").write_bytes(build_workbook(sheets))
    return tmp_path / "delivery.xlsx"


def test_layers_support_full_runs_single_layer_runs_and_reruns(inbox, tmp_path):
    output_dir = tmp_path / "out"
    assert run("layers", inbox, output_dir) == 0
    gold = read_parquet_tables(output_dir / "gold")
    assert [
        len(read_parquet_tables(output_dir / layer))
        for layer in ("bronze", "silver", "gold")
    ] == [5, 4, 8]
    assert gold["kpi_cancellation_rate"] == [
        {"airline": "Aero", "cancellation_rate_pct": 100.0}
    ]
    assert not any(pii_value in str(gold) for pii_value in PII_VALUES)

    bronze_files = set((output_dir / "bronze").rglob("*"))
    assert run("layers", inbox, output_dir, "--start-at", "silver") == 0
    assert set((output_dir / "bronze").rglob("*")) == bronze_files
    assert read_parquet_tables(output_dir / "gold") == gold

    assert (
        run(
            "silver",
            output_dir / "bronze",
            output_dir / "silver",
            "--clock-format",
            "yyyy-MM-dd HH:mm:ss",
        )
        == 0
    )
    assert run("gold", output_dir / "silver", output_dir / "gold", "--redact") == 0
    durations = [
        tables["dim_flight"][0]["calculated_duration_hours"]
        for tables in (gold, read_parquet_tables(output_dir / "gold"))
    ]
    assert durations == [None, 2.0]
    assert "Kim Contact" in str(gold) and "Kim Contact" not in str(
        read_parquet_tables(output_dir / "gold")
    )
    assert run("dashboard", output_dir / "gold", output_dir / "dashboard") == 0
    assert read_parquet_tables(output_dir / "dashboard")[
        "route_matrix_total_revenue"
    ] == [{"source": "AAA", "BBB": 10.5}]


def test_missing_table_is_skipped_in_silver_and_fails_gold(spark, tmp_path, caplog):
    bronze_dir = write_source_tables(tmp_path / "bronze", flights=None)
    assert run("silver", tmp_path / "nowhere", tmp_path / "silver") == 1
    assert run("silver", bronze_dir, tmp_path / "silver") == 0
    assert "Table flights is skipped" in caplog.text
    assert read_parquet_tables(tmp_path / "silver").keys() == {
        "bookings",
        "payments",
        "passengers",
    }
    assert run("gold", tmp_path / "silver", tmp_path / "gold") == 1
    assert (
        "Table flights is missing" in caplog.text and not (tmp_path / "gold").exists()
    )


def test_silver_reports_missing_columns_and_preserves_extra_columns(
    spark, tmp_path, caplog
):
    payments_df = spark.read.parquet(
        write_source_tables(tmp_path / "in") + "/payments.parquet"
    ).selectExpr("*", "'eu' AS region")
    payments_df.write.parquet(str(tmp_path / "wide" / "payments.parquet"))
    payments_df.drop("amount").write.parquet(
        str(tmp_path / "narrow" / "payments.parquet")
    )
    assert run("silver", tmp_path / "wide", tmp_path / "silver") == 0
    assert {
        row["region"] for row in read_parquet_tables(tmp_path / "silver")["payments"]
    } == {"eu"}
    assert run("silver", tmp_path / "narrow", tmp_path / "silver") == 1
    assert "lacks the columns amount" in caplog.text


def test_audit_publishes_masked_datasets_and_overwrites_on_rerun(
    inbox, tmp_path, caplog
):
    caplog.set_level(logging.INFO, "flightmart")
    output_dir = tmp_path / "out"
    assert run("audit", write_source_tables(tmp_path / "in"), output_dir) == 0
    cleaned = read_parquet_tables(output_dir / "cleaned_dataset")
    kpis = read_parquet_tables(output_dir / "kpi_summary")
    assert (len(cleaned), len(kpis)) == (4, 7)
    assert not any(
        pii_value in str([cleaned, kpis]) for pii_value in (*PII_VALUES, "Kim Contact")
    )
    assert len(read_exported_rows(output_dir / "anomaly_logs" / "anomaly_log")) == 5
    assert [
        row["email"]
        for row in read_exported_rows(
            output_dir / "anomaly_logs" / "passenger_id_conflicts"
        )
    ] == ["other@x.test"]
    assert all(
        metric in caplog.text
        for metric in ("duplicate_count=1", "null_count=1", "orphan_count=0")
    )

    assert run("audit-workbooks", inbox, output_dir, "--redact") == 0
    anomaly_logs = [
        read_exported_rows(log_dir)
        for log_dir in sorted((output_dir / "anomaly_logs").iterdir())
    ]
    assert list(map(len, anomaly_logs)) == [5, 1]
    assert not any(pii_value in str(anomaly_logs) for pii_value in PII_VALUES)
    assert read_parquet_tables(output_dir / "kpi_summary") == kpis


def test_combined_profile_matches_individual_profiles_and_scans_each_table_once(
    spark, odd_dir, caplog, capsys
):
    caplog.set_level(logging.INFO, "flightmart")
    raw_tables = read_sheets(spark, odd_dir)
    profile.log_profile(raw_tables)
    combined_messages = sorted(caplog.messages)
    caplog.clear()
    log_report("Raw shape and keys", profile.key_profile(raw_tables))
    log_report("Raw nulls", profile.null_profile(raw_tables))
    log_report("Raw orphans", profile.orphan_profile(raw_tables))
    assert combined_messages == sorted(caplog.messages)
    profile.combined_profile(raw_tables).explain()
    plan = capsys.readouterr().out
    assert (plan.count("FileScan"), plan.count("Exchange")) == (4, 2)


@pytest.mark.parametrize(
    ("flights", "check"),
    [
        (
            [(None, airline, *SOURCE_ROWS["flights"][0][2:]) for airline in "AB"],
            "unique_flight_id",
        ),
        (
            [("F1", "A", "X", "Y", datetime(2025, 1, 9), datetime(2025, 1, 1), None)],
            "non_negative_duration",
        ),
    ],
)
def test_audit_publishes_nothing_after_a_failed_check(
    spark, tmp_path, caplog, flights, check
):
    assert (
        run(
            "audit",
            write_source_tables(tmp_path / "in", flights=flights),
            tmp_path / "out",
        )
        == 1
    )
    assert check in caplog.text and not (tmp_path / "out").exists()


def test_audit_requires_all_inputs_and_salt(spark, setting, tmp_path, monkeypatch):
    assert (
        run(
            "audit",
            write_source_tables(tmp_path / "partial", payments=None),
            tmp_path / "out",
        )
        == 1
    )
    setting(SALT_SETTING, "")
    assert run("audit", write_source_tables(tmp_path / "whole"), tmp_path / "out") == 1
    assert not (tmp_path / "out").exists()

    spark.conf.unset(SALT_SETTING)
    monkeypatch.delenv(SALT_VARIABLE, raising=False)
    for query_name in (
        "audited_bookings",
        "audited_passengers",
        "shared_passport_check",
    ):
        with pytest.raises(ConfigurationError):
            QUERIES[query_name](spark, str(tmp_path / "whole"))
    monkeypatch.setenv(SALT_VARIABLE, "made-up")
    assert mask_salt(spark) == "made-up"


@pytest.mark.parametrize("own_secret", [None, "INVALID"])
def test_salt_is_redacted_from_query_plans_in_new_sessions(
    spark, odd_dir, capsys, own_secret
):
    new_session = spark.newSession()
    new_session.conf.unset(REDACTION_SETTING)
    if own_secret:
        new_session.conf.set(REDACTION_SETTING, own_secret)
    QUERIES["audited_bookings"](new_session, odd_dir).explain("formatted")
    plan = capsys.readouterr().out
    assert (
        "sha2" in plan and SALT not in plan and ("INVALID" in plan) == (not own_secret)
    )


@pytest.mark.parametrize(
    ("name", "export"),
    [
        ("anomaly_log", "anomaly_log"),
        ("passenger_conflicts_export", "passenger_id_conflicts"),
    ],
)
def test_csv_exports_round_trip(spark, odd_dir, tmp_path, name, export):
    df = QUERIES[name](spark, odd_dir, str(tmp_path))
    rows = df.collect()
    export_dir = tmp_path / "anomaly_logs" / export
    string_rows = [
        ["" if value is None else str(value) for value in row] for row in rows
    ]
    assert_same_rows(
        [
            [row[column] for column in df.columns]
            for row in read_exported_rows(export_dir)
        ],
        string_rows,
    )
    assert_same_rows(read_csv(spark, str(export_dir), df.schema), rows)


@pytest.mark.parametrize("table", SHEET_COLUMNS)
def test_each_audited_table_writes_its_own_anomaly_log(
    spark, odd_dir, tmp_path, caplog, table
):
    QUERIES[f"audited_{table}"](spark, odd_dir, str(tmp_path))
    log_dir = tmp_path / "anomaly_logs" / f"{table.removesuffix('s')}_anomalies"
    schema = StructType.fromDDL(
        "table_name string, row_id long, record_key string, issue string, detail string"
    )
    expected_sql = (
        f"FROM ({load_sql_definition('anomaly_log')}) WHERE table_name = '{table}'"
    )
    assert_matches_sql(read_csv(spark, str(log_dir), schema), expected_sql, odd_dir)
    assert ("fail unique_flight_id" in caplog.text) == (table == "flights")


def test_pivoted_route_matrices_match_long_format(spark, odd_dir, tmp_path):
    cells = sorted(QUERIES["route_matrix"](spark, odd_dir, str(tmp_path)).collect())
    for measure in ("total_bookings", "total_revenue"):
        pivoted_df = spark.read.parquet(
            str(tmp_path / f"route_matrix_{measure}.parquet")
        )
        assert {"source", "_s_o_u_r_c_e", "AAA", "_a_a_a", "A__2dB", "_"} <= set(
            pivoted_df.columns
        )
        assert list(map(routes.destination_of, pivoted_df.columns[1:])) == sorted(
            {cell.destination for cell in cells}
        )
        assert [value for row in sorted(pivoted_df.collect()) for value in row[1:]] == [
            cell[measure] for cell in cells
        ]


def test_route_matrix_supports_more_destinations_than_pivot_limit(spark, setting):
    setting("spark.sql.pivotMaxValues", "3")
    codes = sorted(["JRO", "JRO ", "JRO_", "jro", "_j", "SOURCE", "é"])
    rows = [(f"S{n % 2}", code, n + 1, 1.0) for n, code in enumerate(codes)]
    totals_df = spark.createDataFrame(rows, ["source", "destination", *routes.MEASURES])
    pages = [
        df
        for name, df in routes.pivot_route_matrices(totals_df, width=3).items()
        if "bookings" in name
    ]
    pivoted_cells = [
        (row.source, routes.destination_of(column.lower()), row[column])
        for page in pages
        for row in page.collect()
        for column in page.columns[1:]
    ]
    assert (len(pages), len(pivoted_cells)) == (3, 2 * len(codes))
    assert_same_rows(
        routes.matrix_cells(totals_df).drop("total_revenue"), pivoted_cells
    )


def test_queries_can_be_listed_and_run(spark, tmp_path, capsys):
    assert run("list") == 0
    assert len(capsys.readouterr().out.splitlines()) == len(QUERIES)
    assert (
        run(
            "query",
            "kpi_booking_status",
            write_source_tables(tmp_path / "in"),
            "--output",
            tmp_path / "kpi.parquet",
        )
        == 0
    )
    assert read_parquet_tables(tmp_path) == {
        "kpi": [{"status": "UNKNOWN", "booking_count": 1}]
    }
