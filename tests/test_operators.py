"""Test the DataFrame operators against brute-force reference implementations."""

import random
import re
import statistics
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

from flightmart.operators import (
    cube,
    dedup,
    joins,
    ordering,
    outliers,
    profiling,
    quantiles,
    sketches,
)
from flightmart.plans.audited.queries import route_outliers_clipped
from flightmart.plans.dashboard.run import dashboard_tables
from flightmart.plans.layered.gold import star_schema
from flightmart.plans.layered.silver import CLEANERS
from flightmart.sources.tables import read_layer
from flightmart.sql_definitions import load_sql_definition
from tests.comparison import assert_same_rows, create_duckdb_connection, collect_rows

KEY_VALUE_SCHEMA = "row_id long, key string, value string"


def test_keep_first_and_get_rows_after_first_are_complementary(spark):
    rows = [
        (5, "a", "x"),
        (2, "a", "x"),
        (9, "a", "y"),
        (4, None, "x"),
        (3, None, "y"),
        (7, "b", None),
    ]
    df = spark.createDataFrame(rows, KEY_VALUE_SCHEMA).repartition(3)
    assert_same_rows(dedup.keep_first(df, "key"), [rows[1], rows[4], rows[5]])
    assert_same_rows(dedup.get_rows_after_first(df, "key"), [rows[0], rows[2], rows[3]])


def test_drops_exact_duplicates_and_disambiguates_colliding_keys(spark):
    rows = [
        (1, "A", "x"),
        (2, "A", "x"),
        (3, "A", "y"),
        (4, "B", "z"),
        (5, None, "p"),
        (6, None, "q"),
    ]
    df = spark.createDataFrame(rows, KEY_VALUE_SCHEMA)
    deduplicated_df = dedup.drop_exact_duplicates(df)
    disambiguated_df = dedup.disambiguate_keys(
        deduplicated_df, "key", dedup.find_key_collisions(deduplicated_df, "key"), "old"
    )
    assert_same_rows(dedup.get_dropped_rows(df, deduplicated_df), [rows[1]])
    assert_same_rows(
        disambiguated_df.select("row_id", "key", "old"),
        [
            (1, "A-DUP1", "A"),
            (3, "A-DUP2", "A"),
            (4, "B", "B"),
            (5, None, None),
            (6, None, None),
        ],
    )


def test_collision_numbering_is_consecutive_across_blocks_and_regions(spark):
    rng = random.Random(1)
    row_ids = {
        rng.randrange(-(2**bits), 2**bits)
        for bits in (8, 18, 24, 40, 63)
        for _ in range(200)
    }
    row_ids = sorted(row_ids | {-(2**63), 2**63 - 1})
    df = spark.createDataFrame(
        [(row_id, "hot", None) for row_id in row_ids], KEY_VALUE_SCHEMA
    ).repartition(5)
    expected = [
        (row_id, "hot", f"hot-DUP{n}", len(row_ids))
        for n, row_id in enumerate(row_ids, 1)
    ]
    assert_same_rows(dedup.find_key_collisions(df, "key"), expected)


@pytest.fixture
def skewed(spark):
    """Return a skewed fact table (one third hot key, one third null keys) and its dimension table."""
    key = F.when(F.col("id") % 3 == 0, 1).when(F.col("id") % 3 == 1, F.col("id") % 5000)
    fact_df = spark.range(90_000).select(F.col("id").alias("row_id"), key.alias("key"))
    return fact_df, spark.range(4000).select(
        F.col("id").alias("key"), (F.col("id") * 2).alias("twice")
    )


@pytest.mark.parametrize("how", ["left", "inner", "left_semi", "left_anti"])
def test_salted_join_matches_plain_join(skewed, as_if_large, how):
    fact_df, dim_df = skewed
    salted_df = joins.lookup_join(fact_df, dim_df, "key", how)
    expected_df = fact_df.join(dim_df, "key", how).select(*salted_df.columns)
    assert Counter(collect_rows(salted_df)) == Counter(collect_rows(expected_df))


def test_lookup_join_rejects_mismatched_key_types(skewed):
    fact_df, dim_df = skewed
    with pytest.raises(TypeError, match="bigint with one of type int"):
        joins.lookup_join(
            fact_df, dim_df.withColumn("key", F.col("key").cast("int")), "key"
        )


def test_salted_join_distributes_hot_and_null_keys_across_partitions(
    skewed, as_if_large, setting
):
    setting("spark.sql.adaptive.enabled", "false")
    hot_keys = joins.find_hot_keys(skewed[0], ["key"], min_rows_per_slice=100)
    joined_df = joins.salted_join(*skewed, ["key"], "left", ["row_id"], hot_keys)
    partition_stats = (
        joined_df.groupBy(F.spark_partition_id())
        .agg(F.count("*"), F.max("twice"))
        .collect()
    )
    assert max(row[1] for row in partition_stats) < 90_000 / 5


@pytest.mark.parametrize(
    ("words", "most_strangers"), [(joins.FILTER_WORDS, 0), (400, 1000), (1, 50_000)]
)
def test_bloom_prefilter_has_no_false_negatives_even_when_saturated(
    spark, as_if_large, words, most_strangers
):
    df, keys_df = (
        spark.range(num_rows).selectExpr("id", "nullif(string(id), '0') AS key")
        for num_rows in (50_000, 2000)
    )
    candidate_ids = {
        row.id for row in joins.bloom_prefilter(df, keys_df, "key", words).collect()
    }
    assert set(range(2000)) <= candidate_ids
    assert len(candidate_ids) - 2000 <= most_strangers


@pytest.mark.parametrize("keys", [[], [None], [7], [7, 7, None], [3, 500, 990, None]])
def test_key_range_filter_is_exact_for_few_keys(spark, keys):
    df = spark.range(1000).selectExpr("nullif(id, 0) AS key")
    in_range = joins.in_key_ranges(
        spark.createDataFrame([(key,) for key in keys], "key long"), "key"
    )
    assert {row.key for row in df.filter(in_range).collect()} == set(keys)


def test_key_range_filter_uses_single_range_for_many_keys(spark):
    df = spark.range(20_000).selectExpr("nullif(id, 0) AS key")
    in_range = joins.in_key_ranges(
        df.filter("key IS NULL OR key % 2 = 0 AND key BETWEEN 100 AND 19000"), "key"
    )
    assert {row.key for row in df.filter(in_range).collect()} == {
        None,
        *range(100, 19_001),
    }


def test_exact_quantiles_match_numpy(spark):
    rng = random.Random(2)
    groups = {
        "wide": [rng.choice([-1, 1]) * 10 ** rng.uniform(-320, 300) for _ in range(501)]
        + [0.0, -0.0],
        "close": [1 + rng.randrange(10**7) * 2**-52 for _ in range(400)],
        "tied": [2.5] * 300 + [rng.random() for _ in range(200)],
        "four": [1.0, 2.0, 3.0, 10.0],
        "one": [-7.0],
    }
    rows = [
        (name, value) for name, values in groups.items() for value in [*values, None]
    ]
    probabilities = {"least": 0.0, "p25": 0.25, "p50": 0.5, "p99": 0.99, "most": 1.0}
    df = spark.createDataFrame(rows, "name string, value double")
    actual = {
        name: rest
        for name, *rest in quantiles.exact_quantiles(
            df, ["name"], "value", probabilities
        ).collect()
    }
    for name, values in groups.items():
        assert actual[name] == pytest.approx(
            np.quantile(values, list(probabilities.values())), rel=1e-14, abs=0
        )


def test_ties_share_a_rank(spark):
    scores = [5.0, -1.0, 5.0, 0.0, -0.0, 1e300, 0.25, -1e-300]
    df = spark.createDataFrame(list(enumerate(scores)), "id long, score double")
    ranked_df = ordering.with_ranks(df, ["id"], {"rank": F.col("score")})
    assert_same_rows(
        ranked_df,
        [(i, s, 1 + sum(other > s for other in scores)) for i, s in enumerate(scores)],
    )


def test_flags_only_values_beyond_outlier_threshold(spark):
    groups = {
        "flagged": [1.0] * 5 + [7.0, None],
        "too few": [1.0] * 4 + [7.0],
        "constant": [0.1] * 30,
        "single": [3.0],
        "on the limit": [0.7] * 7 + [0.6, 0.8],
        None: [1.0] * 9 + [99.0],
    }
    rows = [(name, value) for name, values in groups.items() for value in values]
    df = spark.createDataFrame(
        [(i, *row) for i, row in enumerate(rows)],
        "row_id long, key string, value double",
    )
    flagged_df = outliers.with_outlier_flags(df.repartition(7), "key", "value", 2)
    assert collect_rows(flagged_df.filter("is_outlier").select("key", "value")) == [
        ("flagged", 7.0)
    ]
    assert {row.key for row in flagged_df.filter("std = 0").collect()} == {
        "constant",
        "single",
        None,
    }


def sigma_clip(values, max_z_score=3):
    remaining, iterations = list(values), 0
    while True:
        mean, std = statistics.fmean(remaining), (
            statistics.stdev(remaining) if len(remaining) > 1 else 0.0
        )
        inliers = [
            value
            for value in remaining
            if std == 0 or round(abs(value - mean) / std, 11) <= max_z_score
        ]
        if len(inliers) == len(remaining):
            return iterations, len(remaining), len(values) - len(remaining), mean, std
        remaining, iterations = inliers, iterations + 1


def test_sigma_clipping_matches_reference_implementation(spark, as_if_large):
    rng = random.Random(3)
    groups = {
        "layers": [rng.gauss(2, 0.1) for _ in range(200)]
        + [3.0, 9.0, 81.0, -20.0, 7e7],
        "becomes constant": [0.1] * 40 + [81.0],
        "single": [1.5],
    }
    rows = [
        (name, value) for name, values in groups.items() for value in [*values, None]
    ] + [(None, 1.0)]
    df = spark.createDataFrame(rows, "name string, hours double")
    baselines_df = outliers.sigma_clipped_baselines(df, ["name"], "hours", 3)
    assert_same_rows(
        baselines_df, [(name, *sigma_clip(values)) for name, values in groups.items()]
    )


@pytest.mark.parametrize("data", ["sample_dir", "odd_dir"])
def test_clipped_route_baselines(spark, request, data):
    data_dir = request.getfixturevalue(data)
    routes = create_duckdb_connection(data_dir).execute(
        f"""SELECT source, destination, list(duration_hours) FROM ({load_sql_definition("distinct_flights")})
            WHERE route IS NOT NULL AND duration_hours IS NOT NULL GROUP BY ALL"""
    )
    expected = [
        (source, destination, *sigma_clip(hours))
        for source, destination, hours in routes.fetchall()
    ]
    assert_same_rows(route_outliers_clipped(spark, data_dir), expected)


@pytest.mark.parametrize("dimensions", [["a"], ["a", "b", "c"]])
def test_cube_matches_builtin_cube(spark, dimensions):
    df = spark.range(500).selectExpr(
        "id",
        "nullif(id % 3, 0) AS a",
        "id % 2 AS b",
        "nullif(id % 7, 0) AS c",
        "nullif(hash(id) % 40, 0) AS member",
    )
    expected_df = df.cube(*dimensions).agg(
        F.grouping_id(), F.sum("id"), F.count_distinct("member")
    )
    assert_same_rows(
        cube.cube_with_distinct_count(df, dimensions, "member", {"ids": F.col("id")}),
        expected_df,
    )


@pytest.mark.parametrize(
    "rows",
    [
        [],
        [(None, None, None, None)],
        [
            ("x", "y", None, 1.5),
            ("x", "y", "", None),
            ("x", None, "m", None),
            *[("x", "y", "m", -2.0)] * 2,
        ],
    ],
)
def test_cube_handles_null_empty_and_duplicate_values(spark, rows):
    df = spark.createDataFrame(rows, "a string, b string, member string, value double")
    expected_df = df.cube("a", "b").agg(
        F.grouping_id(),
        F.count("*"),
        F.zeroifnull(F.sum("value")),
        F.count_distinct("member"),
    )
    measures = {"rows": F.lit(1), "value": F.col("value")}
    assert_same_rows(
        cube.cube_with_distinct_count(df, ["a", "b"], "member", measures), expected_df
    )


def test_cube_shuffles_once_on_distinct_count_column(spark):
    df = spark.range(500).selectExpr("id", "id % 3 AS a", "id div 5 AS member")
    cube_df = cube.cube_with_distinct_count(df, ["a"], "member", {"ids": F.col("id")})
    assert (
        cube_df._jdf.queryExecution()
        .executedPlan()
        .toString()
        .count("Exchange hashpartitioning(member#")
        == 1
    )


@pytest.mark.parametrize("kind", ["long", "string"])
def test_cube_distinct_count_counts_hot_key_once_and_ignores_nulls(skewed, kind):
    df = skewed[0].selectExpr(
        "row_id",
        "nullif(row_id % 7, 0) AS a",
        "row_id % 2 AS b",
        f"cast(key AS {kind}) key",
    )
    expected_df = df.cube("a", "b").agg(
        F.grouping_id(), F.sum("row_id"), F.count_distinct("key")
    )
    assert_same_rows(
        cube.cube_with_distinct_count(df, ["a", "b"], "key", {"ids": F.col("row_id")}),
        expected_df,
    )


def test_heavy_hitter_sketch_finds_hot_and_null_keys(skewed):
    fact_df = skewed[0]
    heavy_hitters_df = sketches.heavy_hitter_hashes(
        fact_df, "key", most=8, min_rows=1000
    )
    matched_df = fact_df.join(
        heavy_hitters_df, F.xxhash64("key") == F.col("_value_hash"), "left_semi"
    )
    assert_same_rows(matched_df.select("key").distinct(), [(1,), (None,)])


def test_cube_sort_partition_count_scales_with_input_size(spark):
    def get_partition_count(num_rows):
        df = spark.range(num_rows).selectExpr(
            "id", "id % 3 AS a", "id % 2 AS b", "id div 5 AS member"
        )
        cube_df = cube.cube_with_distinct_count(
            df, ["a", "b"], "member", {"ids": F.col("id")}
        )
        plan = cube_df._jdf.queryExecution().executedPlan().toString()
        [num_partitions] = re.findall(
            r"Exchange hashpartitioning\(member#\w+, (\d+)\)", plan
        )
        return int(num_partitions)

    assert get_partition_count(2**33) == 8 * get_partition_count(2**30)


def test_dashboard_cube_sort_partition_count_depends_on_fact_table_size(
    spark, odd_dir, monkeypatch
):
    monkeypatch.setattr(cube, "SORTED_BYTES_PER_TASK", 1)
    raw_tables = read_layer(spark, odd_dir, flights_table="flights_clock")
    star_tables = star_schema(
        {sheet: CLEANERS[sheet](df) for sheet, df in raw_tables.items()}
    )
    plan = (
        dashboard_tables(star_tables)["booking_slicer_cube"]
        ._jdf.queryExecution()
        .executedPlan()
        .toString()
    )
    [num_partitions] = re.findall(
        r"Exchange hashpartitioning\(passenger_id#\w+, (\d+)\)", plan
    )
    assert int(num_partitions) > 1000


def test_null_keys_are_orphans_unless_nulls_match(spark):
    child_df = spark.createDataFrame(
        [("a",), ("a",), ("b",), ("b",), (None,)], "key string"
    )
    parent_df = spark.createDataFrame([("a",), ("a",), (None,)], "key string")
    assert collect_rows(profiling.orphan_count(child_df, parent_df, "key")) == [(3,)]
    assert collect_rows(
        profiling.orphan_count(child_df, parent_df, "key", nulls_match=True)
    ) == [(2,)]


def test_profiles_table_with_only_string_columns(spark):
    df = spark.createDataFrame(
        [(1, "b", None), (2, "a", None), (3, None, None)], KEY_VALUE_SCHEMA
    )
    null_stats = (None,) * len(profiling.NUMERIC_STATISTICS)
    assert_same_rows(
        profiling.describe_table(df),
        [("key", 2, 2, "a", 1, *null_stats), ("value", 0, 0, None, None, *null_stats)],
    )
    assert collect_rows(profiling.table_shapes({"t": df})) == [("t", 3, 2)]
