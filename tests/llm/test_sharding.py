"""Tests that sharding assigns each row exactly once, in key order, with contiguous slots and balanced byte sizes."""

import zlib
from itertools import accumulate, groupby

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from flightmart.llm.queries import shard_manifest
from flightmart.llm.sharding import assign_shards, document_bytes, write_shards
from tests.comparison import assert_same_rows
from tests.llm.corpus import read_rows, write_corpus


def reference_shards(rows):
    sorted_rows = sorted(rows, key=lambda row: (row.shard, row.slot))
    shards = [
        list(shard_rows)
        for _, shard_rows in groupby(sorted_rows, lambda row: row.shard)
    ]
    assert all(
        [row.slot for row in shard] == list(range(len(shard))) for shard in shards
    )
    return shards


@pytest.mark.parametrize("data", ["sample_dir", "odd_corpus"])
def test_manifest_lists_every_document(spark, request, data):
    data_dir = request.getfixturevalue(data)
    manifest = shard_manifest(spark, data_dir).collect()
    texts = [
        (doc_id, (text or "").encode())
        for doc_id, text in read_rows(data_dir, "documents", "doc_id", "text")
    ]
    expected = [
        (doc_id, len(text) + 8, zlib.crc32(text), "bytes") for doc_id, text in texts
    ]
    assert_same_rows([row[:4] for row in manifest], expected)
    sizes = [row.size for row in manifest]
    assert all(
        sum(row.size for row in shard) <= sum(sizes) / 24 + max(sizes)
        for shard in reference_shards(manifest)
    )
    assert {row.shard for row in manifest} <= set(range(24))


def test_balances_clustered_keys_and_skewed_sizes_within_tolerance_in_one_shuffle(
    spark, tmp_path
):
    key_expr = "CASE id % 3 WHEN 0 THEN id WHEN 1 THEN 9223372036854775807 - id ELSE -id * id * id END AS key"
    df = spark.range(40_000).selectExpr(
        key_expr, "IF(id % 3 = 0, 50, 1 + id % 7) AS size", "'mine' AS part"
    )
    sharded = assign_shards(df, 3, F.col("key"), F.col("size"), tolerance=0.001)
    shards = reference_shards(sharded.collect())
    keys = [row.key for shard in shards for row in shard]
    assert keys == sorted(keys) and len(keys) == 40_000 and shards[0][0].part == "mine"
    *boundaries, total = accumulate(sum(row.size for row in shard) for shard in shards)
    assert boundaries == pytest.approx(
        [total / 3, total * 2 / 3], abs=0.001 * total / 3
    )
    assert (
        sharded.select("*")
        ._jdf.queryExecution()
        .executedPlan()
        .toString()
        .count("Exchange")
        == 1
    )

    write_shards(sharded, str(tmp_path / "out"))
    files = sorted((tmp_path / "out").glob("shard=*/*.parquet"))
    assert [
        key for file in files for key in pq.read_table(file)["key"].to_pylist()
    ] == keys


def test_rows_with_same_key_share_a_shard(spark):
    df = spark.range(900).selectExpr(
        "CASE id % 3 WHEN 0 THEN 450 WHEN 1 THEN id END AS k", "nullif(id % 5, 0) AS s"
    )
    shards = reference_shards(assign_shards(df, 10, F.col("k"), F.col("s")).collect())
    assert sum(map(len, shards)) == 900 and shards[0][0].k is None
    assert sum(any(row.k == 450 for row in shard) for shard in shards) == 1


@pytest.mark.parametrize("crowded_ids", [[500], [None], [2**63 - 1], [700, 701]])
def test_split_ties_spreads_hot_keys_across_balanced_shards(table, crowded_ids):
    rows = [(n, "x" * (n % 25)) for n in range(1600)] + [
        (n, "y" * 12) for n in crowded_ids
    ] * 800
    sharded = assign_shards(
        table("documents", rows), 12, F.col("doc_id"), document_bytes(), split_ties=True
    )
    shards = reference_shards(sharded.collect())
    assigned_rows = [row for shard in shards for row in shard]
    assert_same_rows([(row.doc_id, row.text) for row in assigned_rows], rows)
    keys = [-1 if row.doc_id is None else row.doc_id for row in assigned_rows]
    assert keys == sorted(keys)
    sizes = [row.size for row in assigned_rows]
    shard_sizes = [sum(row.size for row in shard) for shard in shards]
    assert shard_sizes == pytest.approx([sum(sizes) / 12] * 12, abs=max(sizes))


def test_manifest_is_balanced_with_heavily_duplicated_row(spark, tmp_path, setting):
    setting("spark.sql.shuffle.partitions", "48")
    rows = [(n, "other") for n in range(960)] + [(None, "again")] * 480
    shards = reference_shards(
        shard_manifest(spark, write_corpus(tmp_path, documents=rows)).collect()
    )
    assert [len(shard) for shard in shards] == [60] * 24
