"""Test the physical plan properties that scalability depends on."""

import re
from pathlib import Path
from unittest.mock import Mock
from urllib.parse import urlparse

import pytest

from flightmart.catalog import QUERIES
from flightmart.errors import ConfigurationError
from flightmart.operators.sizing import materialize_for_reuse
from flightmart.sources import scratch


@pytest.fixture
def plan_of(spark, sample_dir, capsys):
    def explain(name: str) -> str:
        QUERIES[name](spark, sample_dir).explain()
        return capsys.readouterr().out

    return explain


@pytest.mark.parametrize("table", ["flights", "bookings", "payments", "passengers"])
def test_silver_applies_partial_window_limit_before_single_shuffle(plan_of, table):
    after_shuffle, before_shuffle = plan_of(f"silver_{table}").split("Exchange")
    assert re.search("WindowGroupLimit .* Partial", before_shuffle)
    assert "Python" not in after_shuffle + before_shuffle


@pytest.mark.parametrize(
    "name", ["audited_bookings", "audited_payments", "bronze_missing_values"]
)
def test_row_level_cleaning_avoids_shuffles_and_python_udfs(plan_of, name):
    assert not re.search("Exchange|Python", plan_of(name))


def test_kpis_use_column_pruning_and_predicate_pushdown(plan_of):
    assert re.findall("ReadSchema: struct<(.*)>", plan_of("kpi_cancellation_rate")) == [
        "row_id:bigint,booking_id:string,flight_id:string,status:string",
        "row_id:bigint,flight_id:string,airline:string",
    ]
    assert "PushedFilters: [IsNotNull(payment_method)]" in plan_of(
        "kpi_revenue_by_method"
    )


def test_small_dimension_is_broadcast(plan_of):
    plan = plan_of("gold_fact_bookings")
    assert "BroadcastHashJoin [flight_id" in plan and "_salt" not in plan


def test_large_dimension_uses_salted_join_and_broadcasts_only_bounded_key_list(
    plan_of, as_if_large
):
    plan = plan_of("gold_fact_bookings")
    assert re.search(r"SortMergeJoin \[flight_id#\d+, _salt", plan)
    assert plan.count("BroadcastExchange") == len(
        re.findall(r"BroadcastExchange.*\n.*\n?.*\(limit=10000", plan)
    )


@pytest.mark.parametrize(
    "name",
    ["executive_summary", "kpi_airline_share", "route_matrix", "describe_amounts"],
)
def test_totals_are_added_without_cross_join(plan_of, name):
    assert not re.search(r"CartesianProduct|NestedLoopJoin|percentile\(", plan_of(name))


def test_materialize_writes_to_shared_directory(spark):
    [file] = scratch.materialize(spark.range(1, numPartitions=1)).inputFiles()
    assert Path(file).parents[1].name == Path(scratch.shared_root(spark)).name


def test_release_deletes_only_intermediate_tables(spark, odd_dir):
    dfs = [
        scratch.materialize(spark.range(1)),
        spark.read.parquet(f"{odd_dir}/payments.parquet"),
    ]
    files = [Path(urlparse(df.inputFiles()[0]).path) for df in dfs]
    scratch.release(*dfs, *dfs)
    assert [file.exists() for file in files] == [False, True]


@pytest.mark.parametrize(
    ("name", "most_scans", "most_shuffles"),
    [
        ("kpi_anomalies_summary", 4, 8),
        ("describe_amounts", 2, 4),
        ("preview_clean_flights", 4, 4),
    ],
)
def test_summary_queries_stay_within_scan_and_shuffle_limits(
    plan_of, name, most_scans, most_shuffles
):
    main_plan = re.sub(r"(?m)^([ :]*):  \+- Subquery.*\n(\1: .*\n)*", "", plan_of(name))
    assert (
        main_plan.count("FileScan") <= most_scans
        and main_plan.count("- Exchange") <= most_shuffles
    )


@pytest.mark.parametrize("master", ["yarn", "local-cluster[2,1,1024]"])
def test_cluster_requires_configured_shared_directory(master):
    mock_spark = Mock(
        **{
            "conf.get.return_value": None,
            "sparkContext.getCheckpointDir.return_value": None,
        }
    )
    mock_spark.sparkContext.master = master
    with pytest.raises(ConfigurationError, match=scratch.CHECKPOINT_SETTING):
        scratch.shared_root(mock_spark)


def test_materialize_for_reuse_is_noop_without_shared_directory(
    spark, as_if_large, monkeypatch
):
    df = spark.range(3)
    assert materialize_for_reuse(df).inputFiles()
    monkeypatch.setattr(
        scratch, "CHECKPOINT_SETTING", "spark.a.setting.that.nobody.sets"
    )
    monkeypatch.setattr(spark.sparkContext, "master", "yarn")
    monkeypatch.setattr(spark.sparkContext, "getCheckpointDir", lambda: None)
    assert materialize_for_reuse(df) is df
