"""Test cleanup and error propagation for concurrent actions, temporary configs and caches."""

import pytest

from flightmart.concurrency import map_concurrently, run_concurrently
from flightmart.operators.sizing import cached
from flightmart.session import with_defaults


def test_concurrent_actions_preserve_order_and_propagate_errors(spark):
    assert list(map_concurrently(spark, ["bb", "a"], len).items()) == [
        ("bb", 2),
        ("a", 1),
    ]
    with pytest.raises(ZeroDivisionError):
        run_concurrently(spark, spark.range(3).count, lambda: 1 / 0)


def test_defaults_respect_session_config_and_are_unset_on_exit(spark):
    configured_key = "spark.sql.shuffle.partitions"
    unset_key = "spark.sql.pivotMaxValues"
    with with_defaults(spark, {configured_key: "3", unset_key: "3"}):
        assert (spark.conf.get(configured_key), spark.conf.get(unset_key)) == ("8", "3")
    assert spark.conf.get(unset_key, None) is None


def test_cached_dataframe_is_unpersisted_on_error(spark):
    df = spark.range(7)
    with pytest.raises(KeyError), cached(df):
        assert df.storageLevel.useMemory
        raise KeyError
    assert not df.storageLevel.useMemory
