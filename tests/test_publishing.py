"""Test the output written by the privacy gate and manager views, and reconcile stored results.

All names, numbers and addresses are synthetic test data.
"""

import logging
from collections import Counter
from pathlib import Path

import pyarrow.parquet as pq
import pytest

from flightmart.catalog import QUERIES
from flightmart.cli import main
from flightmart.plans.dashboard.views import (
    manager_folder,
    publish_views,
    views_manifest,
)
from flightmart.plans.layered.gold import EMERGENCY_CONTACT, read_star
from flightmart.sources.tables import read_delivered, read_table, write_table
from flightmart.sql_definitions import load_sql_definition
from tests.comparison import assert_matches_sql, assert_same_rows
from tests.odd_data import write_tables

# The second booking is dropped as a duplicate. Its PII and the passenger's also appear in unmasked columns.
ROWS_WITH_PII = {
    "flights_clock": [
        (1, "F1", "kim contact", "AAA", "1234567", "1:00:00", "3:00:00", None)
    ],
    "bookings": [
        (
            1,
            "B1",
            "F1",
            " z123456789\xa0",
            "CONFIRMED",
            "XXXXXX1028",
            "Lee Relative",
            "+99-9000000001",
        ),
        (2, "B1", "F1", "P1", "PENDING", "Z123456789", "KIM CONTACT", "1234567"),
        (3, "B2", "F1", "P1", "CONFIRMED", "Q765432100", None, None),
    ],
    "payments": [(1, "000000000042", "B1", "10", "CARD")],
    "passengers": [
        (
            1,
            "P1",
            "joan@x.test",
            "Longsurname",
            "Joan@X.test",
            "+99-9715022922",
            "000000000042",
        )
    ],
}
LEAKED_PII_VALUES = {
    "Kim Contact",
    " z123456789\xa0",
    "XXXXXX1028",
    "000000000042",
    "Joan@X.Test",
}


@pytest.mark.parametrize("broadcast_limit", ["10m", "-1"])
def test_privacy_gate_nulls_only_leaked_pii(spark, tmp_path, setting, broadcast_limit):
    setting("spark.sql.autoBroadcastJoinThreshold", broadcast_limit)
    data_dir = write_tables(tmp_path / "in", ROWS_WITH_PII)
    gold_dir = str(tmp_path / "gold")
    QUERIES["gold_build"](spark, data_dir, str(tmp_path))
    original_rows = {
        name: df.drop(*EMERGENCY_CONTACT).collect()
        for name, df in read_star(spark, gold_dir).items()
    }

    report_df = QUERIES["gold_privacy_gate"](spark, data_dir, gold_dir)
    assert_matches_sql(report_df, load_sql_definition("gold_privacy_gate"), data_dir)
    assert sum(row.leaked_count for row in report_df.collect()) == 8
    for name, df in read_star(spark, gold_dir).items():
        assert df.columns == list(original_rows[name][0].asDict())
        assert_same_rows(
            df,
            [
                [None if cell in LEAKED_PII_VALUES else cell for cell in row]
                for row in original_rows[name]
            ],
        )


def test_privacy_gate_logs_counts_without_pii(spark, tmp_path, caplog):
    caplog.set_level(logging.INFO, "flightmart")
    data_dir = write_tables(tmp_path / "in", ROWS_WITH_PII)
    assert (
        main(
            [
                "cleared-gold",
                data_dir,
                str(tmp_path / "gold"),
                "--flights-table",
                "flights_clock",
            ]
        )
        == 0
    )
    stored_rows = [
        pq.read_table(file).to_pylist()
        for file in (tmp_path / "gold").rglob("part-*.parquet")
    ]
    assert caplog.text.count("leaked_count=") == 24
    assert not any(
        pii in f"{stored_rows} {caplog.text}".lower()
        for pii in ("kim c", "lee r", "z12345", "joan@")
    )


def test_published_views_match_sql_definitions(spark, odd_dir, tmp_path):
    write_table(
        QUERIES["gold_fact_bookings"](spark, odd_dir), str(tmp_path), "fact_bookings"
    )
    source_dfs = (
        read_delivered(spark, odd_dir, name) for name in ("flights", "hub_managers")
    )
    views = publish_views(spark, str(tmp_path), *source_dfs, str(tmp_path / "views"))
    for df, sql_name in zip(
        views.values(),
        ("hub_scoped_bookings", "duration_scatter", "airline_monthly_trends"),
    ):
        assert_matches_sql(df, load_sql_definition(sql_name), odd_dir)


def test_writes_partition_per_manager_and_removes_stale_partitions(
    spark, odd_dir, tmp_path, setting
):
    setting("spark.sql.sources.partitionOverwriteMode", "dynamic")
    gold_dir = str(tmp_path / "gold")
    views_dir = str(tmp_path / "views")
    assert main(["views", gold_dir, odd_dir, views_dir]) == 1
    assert not Path(views_dir).exists()
    write_table(
        QUERIES["gold_fact_bookings"](
            spark, write_tables(tmp_path / "in", ROWS_WITH_PII)
        ),
        gold_dir,
        "fact_bookings",
    )

    names = ["ann", "Ann", "", "../é=*", "x" * 400]
    managers_df = spark.createDataFrame(
        [*[(name, "AAA") for name in names * 2], ("idle", "ZZZ")], ["manager", "hub"]
    )
    views = publish_views(
        spark,
        gold_dir,
        read_delivered(spark, odd_dir, "flights"),
        managers_df,
        views_dir,
    )
    counts_df = (
        views_manifest(views, managers_df)
        .filter("table_name = 'hub_bookings'")
        .drop("table_name")
    )
    assert_same_rows(counts_df, [*[(name, 2) for name in names], ("idle", 0)])
    for name in names:
        assert (
            pq.read_table(manager_folder(views_dir, name))["manager"].to_pylist()
            == [name] * 2
        )

    assert main(["views", gold_dir, odd_dir, views_dir]) == 0
    assert [
        name for name in names if Path(manager_folder(views_dir, name)).exists()
    ] == ["ann"]


@pytest.mark.parametrize(("bookings_per_core", "team_size"), [(2000, 1), (250, 16)])
def test_rows_per_write_task_stay_bounded_as_hub_bookings_or_managers_increase(
    spark, empty_dir, tmp_path, monkeypatch, bookings_per_core, team_size
):
    target_rows_per_task = 500
    num_bookings = bookings_per_core * spark.sparkContext.defaultParallelism
    monkeypatch.setattr(
        "flightmart.plans.dashboard.views.WRITTEN_ROWS_PER_TASK", target_rows_per_task
    )
    gold_dir = str(tmp_path / "gold")
    views_dir = str(tmp_path / "views")
    literal_exprs = [
        f"'AAA' AS {name}"
        for name in (
            "booking_id",
            "flight_id",
            "status",
            "airline",
            "source",
            "destination",
        )
    ]
    write_table(
        spark.range(num_bookings, numPartitions=1).selectExpr(
            "id AS row_id", *literal_exprs
        ),
        gold_dir,
        "fact_bookings",
    )
    names = [f"manager {i}" for i in range(team_size)]
    managers_df = spark.createDataFrame(
        [(name, "AAA") for name in names], ["manager", "hub"]
    )
    publish_views(
        spark,
        gold_dir,
        read_delivered(spark, empty_dir, "flights"),
        managers_df,
        views_dir,
    )

    files = [
        file
        for name in names
        for file in Path(manager_folder(views_dir, name)).glob("part-*.parquet")
    ]
    rows_by_task = Counter()
    for file in files:
        rows_by_task[file.name.split("-")[1]] += pq.read_metadata(file).num_rows
    assert max(rows_by_task.values()) <= 1.5 * target_rows_per_task
    assert len(files) < len(rows_by_task) + team_size
    for name in names:
        assert sorted(
            pq.read_table(manager_folder(views_dir, name))["row_id"].to_pylist()
        ) == list(range(num_bookings))
