"""Tests that incrementally loaded tables match a full rebuild, even after failures and replayed batches."""

import pytest

from flightmart.cli import main
from flightmart.plans.incremental.gold import BookingMart
from flightmart.plans.incremental.silver import merge_delivery
from flightmart.sources.versioned import VersionedTable
from flightmart.sql_definitions import load_sql_definition
from tests.comparison import (
    assert_matches_sql,
    assert_same_rows,
    collect_rows,
    shuffled_plans,
)
from tests.failures import stopped_at_commit
from tests.odd_data import odd_tables, write_rows


def build_incremental_batches(spark, output_dir, table_name):
    """Split a table into three batches, with the latest rows first."""
    rows = sorted(odd_tables()[table_name], reverse=True)
    batch_size = len(rows) // 3 + 1
    for index in range(3):
        write_rows(
            output_dir / f"{table_name}-{index}.parquet",
            table_name,
            rows[index * batch_size : (index + 1) * batch_size],
        )
    return [
        spark.read.parquet(str(output_dir / f"{table_name}-{index}.parquet"))
        for index in range(3)
    ]


def test_appends_use_tiered_compaction_and_allow_version_gaps(spark, tmp_path):
    table = VersionedTable(
        spark, str(tmp_path), spark.range(0).schema, identity=(), snapshot_interval=2
    )
    versions = [0, 1, 3, 4, 5, 6]
    for version in versions:
        table.commit(
            spark.range(version, version + 1, numPartitions=1), version=version
        )
        assert table.version() == version
    latest_df = VersionedTable.open(spark, str(tmp_path)).read()
    assert_same_rows(latest_df, [(version,) for version in versions])
    assert len({file.rpartition("/")[0] for file in latest_df.inputFiles()}) == 3
    assert table.read(as_of=4).count() == 4


def test_redacted_fact_table_excludes_emergency_contact_name(spark, odd_dir, tmp_path):
    assert (
        main(
            [
                "upsert",
                "bookings",
                f"{odd_dir}/bookings.parquet",
                str(tmp_path),
                "--redact",
            ]
        )
        == 0
    )
    stored_df = spark.read.option("recursiveFileLookup", True).parquet(
        str(tmp_path / "fact_bookings")
    )
    assert (
        "status" in stored_df.columns
        and "emergency_contact_name" not in stored_df.columns
    )


@pytest.mark.parametrize(
    ("sheet", "source"), [("payments", "payments"), ("flights", "flights_clock")]
)
def test_incremental_silver_merge_matches_full_rebuild(
    spark, odd_dir, tmp_path, as_if_large, sheet, source
):
    first_batch, second_batch, third_batch = build_incremental_batches(
        spark, tmp_path, source
    )
    silver_dir = str(tmp_path / "silver")
    merge_delivery(sheet, first_batch, silver_dir)
    table = merge_delivery(sheet, second_batch, silver_dir)
    committed_rows = collect_rows(table.read())

    assert (
        main(["merge", sheet, str(tmp_path / f"{source}-0.parquet"), silver_dir]) == 0
    )
    with stopped_at_commit("silver"):
        merge_delivery(sheet, third_batch, silver_dir)
    assert table.version() == 1
    assert_same_rows(table.read(), committed_rows)

    merge_delivery(sheet, third_batch, silver_dir)
    assert_matches_sql(table.read(), load_sql_definition(f"silver_{sheet}"), odd_dir)
    assert main(["export", silver_dir, str(tmp_path / "plain")]) == 0
    assert_same_rows(spark.read.parquet(str(tmp_path / "plain")), table.read())


def test_small_merge_into_large_table_writes_only_changes_and_filters_before_shuffle(
    spark, tmp_path, as_if_large, setting
):
    setting("spark.sql.maxMetadataStringLength", "2000")
    history_rows = [
        (10 + n, f"Y{n}" if n else None, None, str(n), None) for n in range(20_000)
    ]
    late_batch = [
        (row_id, key, None, "1", None)
        for row_id, key in {1: "Y7", 2: None, 3: "new", 10**6: "Y8"}.items()
    ]
    for name, rows in {"history": history_rows, "late": late_batch}.items():
        write_rows(tmp_path / f"{name}.parquet", "payments", rows)
        table = merge_delivery(
            "payments",
            spark.read.parquet(str(tmp_path / f"{name}.parquet")),
            str(tmp_path / "out"),
        )
    assert {row.row_id for row in table.added(1).collect()} == {1, 2, 3}
    assert {row.row_id for row in table.removed(1).collect()} == {10, 17}
    assert table.read().count() == 20_001

    late_batch = spark.read.parquet(str(tmp_path / "late.parquet"))
    matched_df = table.matching(late_batch, "payment_id").join(
        late_batch, "payment_id", "left_semi"
    )
    target_shuffles = [
        plan for plan in shuffled_plans(matched_df) if "0000000000/change=added" in plan
    ]
    assert target_shuffles
    assert all(
        "_set_bits" in plan and "LessThanOrEqual(payment_id" in plan
        for plan in target_shuffles
    )
    assert {row.row_id for row in matched_df.collect()} == {1, 3, 18}


def test_merge_joins_batch_once_without_reshuffling(
    spark, tmp_path, as_if_large, monkeypatch
):
    first_batch, second_batch, _ = build_incremental_batches(
        spark, tmp_path, "payments"
    )
    merge_delivery("payments", first_batch, str(tmp_path / "silver"))
    original_write = VersionedTable._write
    write_plans = []

    def spy_write(table, df, *args, **kwargs):
        write_plans.append(
            (df._jdf.queryExecution().executedPlan().toString(), shuffled_plans(df))
        )
        original_write(table, df, *args, **kwargs)

    monkeypatch.setattr(VersionedTable, "_write", spy_write)
    merge_delivery("payments", second_batch, str(tmp_path / "silver"))
    [(plan, shuffles)] = write_plans
    assert plan.count("InMemoryTableScan") == plan.count("Join ") == 1
    assert not any("InMemoryTableScan" in shuffle_plan for shuffle_plan in shuffles)


def test_late_arriving_flights_backfill_bookings(spark, odd_dir, tmp_path, as_if_large):
    flight_batches, booking_batches = (
        build_incremental_batches(spark, tmp_path, table)
        for table in ("flights_clock", "bookings")
    )
    mart = BookingMart(spark, str(tmp_path / "mart"))
    mart.add_bookings(booking_batches[0])
    mart.add_flights(flight_batches[0])
    mart.add_bookings(booking_batches[1].union(booking_batches[2]))
    mart.add_flights(flight_batches[1])
    with stopped_at_commit("fact_bookings"):
        mart.add_flights(flight_batches[2])
    mart.add_flights(flight_batches[2])
    assert_matches_sql(
        mart.fact_bookings.read(), load_sql_definition("gold_fact_bookings"), odd_dir
    )
    assert_matches_sql(
        mart.dim_flight.read().drop("row_id"),
        load_sql_definition("gold_dim_flight"),
        odd_dir,
    )

    versions = mart.dim_flight.version(), mart.fact_bookings.version()
    assert (
        main(
            [
                "upsert",
                "flights",
                str(tmp_path / "flights_clock-0.parquet"),
                str(tmp_path / "mart"),
            ]
        )
        == 0
    )
    assert (mart.dim_flight.version(), mart.fact_bookings.version()) == versions
