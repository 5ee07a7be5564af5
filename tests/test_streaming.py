"""Test that streaming jobs match batch results across micro-batches, late data, restarts and crashes."""

import os
from pathlib import Path

import pyarrow.parquet as pq
import pytest

from flightmart.catalog import QUERIES
from flightmart.cli import main
from flightmart.plans.layered.gold import build_gold, kpi_overview
from flightmart.sql_definitions import load_sql_definition
from flightmart.streaming.kpis import RevenueByMethod
from tests.comparison import assert_matches_sql, assert_same_rows
from tests.failures import stopped_at_commit
from tests.odd_data import odd_tables, read_rows, write_rows, write_tables


def write_feed_batch(input_dir: Path, batch_index: int) -> None:
    """Write a third of each feed. Later batches have earlier rows and older file modification times."""
    write_rows(
        input_dir / "flights_clock.parquet",
        "flights_clock",
        odd_tables()["flights_clock"],
    )
    for table_name in ("flights", "bookings", "payments", "passengers", "workbooks"):
        rows = sorted(odd_tables()[table_name], reverse=True)
        batch_size = len(rows) // 3 + 1
        path = input_dir / f"{table_name}.parquet" / f"{batch_index}.parquet"
        write_rows(
            path,
            table_name,
            rows[batch_index * batch_size : (batch_index + 1) * batch_size],
        )
        os.utime(path, (10**9 - batch_index * 10**7,) * 2)


def run_with_injected_failures(spark, tmp_path, job_factory, last_table, check_result):
    """Run a job over three input batches, creating a new instance for each run.

    The second batch fails twice: once partway through, then after all tables are written but before Spark commits it.
    """
    input_dir = tmp_path / "inbox"

    def create_job():
        return job_factory(
            spark, str(input_dir), str(tmp_path / "out"), files_per_batch=1
        )

    write_feed_batch(input_dir, 0)
    first_result = create_job().catch_up()
    check_result(first_result, str(input_dir))
    write_feed_batch(input_dir, 1)
    for committed in (False, True):
        with stopped_at_commit(last_table, committed=committed):
            create_job().catch_up()
    write_feed_batch(input_dir, 2)
    final_job = create_job()
    check_result(final_job.catch_up(), str(input_dir))
    return final_job


def test_streamed_workbooks_feed_silver_and_gold(spark, sample_dir, tmp_path):
    input_dir, bronze_dir, silver_dir, gold_dir = (
        str(tmp_path / name) for name in ("inbox", "bronze", "silver", "gold")
    )
    os.mkdir(input_dir)
    workbooks = list(
        enumerate(
            sorted(
                read_rows(sample_dir, "workbooks"),
                key=lambda workbook: workbook["workbook_id"],
            )
        )
    )
    for batch in (workbooks[1::2], workbooks[::2]):
        for i, workbook in batch:
            path = Path(input_dir, f"{i}.xlsx")
            path.write_bytes(workbook["content"])
            os.utime(path, (10**9 + i,) * 2)
        assert main(["stream", "workbook-ingest", input_dir, bronze_dir]) == 0
    assert main(["silver", bronze_dir, silver_dir]) == 0
    assert_same_rows(
        kpi_overview(build_gold(spark, silver_dir, gold_dir)),
        QUERIES["layered_run"](spark, sample_dir),
    )


def test_streams_store_pii_only_for_anomalies_and_redact_on_request(spark, tmp_path):
    # All personal data here is synthetic.
    passengers = [
        (1, "P1", "Blameless", "A", "clean@x.test", None, "0" * 12),
        (2, "P1", "Late", "B", "late@x.test", None, None),
    ]
    bookings = [(1, "B1", "F1", "P1", "PENDING", None, "Kim Contact", None)]
    input_dir = write_tables(
        tmp_path / "in",
        {"passengers": passengers, "bookings": bookings, "payments": []},
    )
    for job_name in ("anomaly-counts", "silver-bookings"):
        assert (
            main(
                [
                    "stream",
                    job_name,
                    input_dir,
                    str(tmp_path / "out" / job_name),
                    "--redact",
                ]
            )
            == 0
        )
    output_text = str(
        [
            pq.read_table(file).to_pylist()
            for file in (tmp_path / "out").rglob("*.parquet")
        ]
    )
    assert "PENDING" in output_text and "name=Late B, email=l**e@x.test" in output_text
    assert not any(
        pii in output_text for pii in ("Blameless", "clean@", "late@", "Kim Contact")
    )


def test_rerun_without_new_files_is_noop(spark, odd_dir, tmp_path):
    for _ in range(2):
        assert main(["stream", "revenue-by-method", odd_dir, str(tmp_path)]) == 0
    job = RevenueByMethod(spark, odd_dir, str(tmp_path))
    assert job.kpi.version() == 0
    assert_matches_sql(
        job.result(), load_sql_definition("kpi_revenue_by_method"), odd_dir
    )
