"""Intermediate tables in the cluster's shared checkpoint directory.

Materializing a DataFrame truncates its lineage and lets multiple jobs read it without recomputation. Unlike
cached blocks, the files survive executor loss, and Spark knows their exact size.
"""

import logging
import tempfile
import uuid
from collections.abc import Sequence
from weakref import WeakKeyDictionary

from pyspark.sql import DataFrame, SparkSession

from flightmart.errors import ConfigurationError
from flightmart.sources import storage

CHECKPOINT_SETTING = "spark.checkpoint.dir"

log = logging.getLogger(__name__)

_folders: WeakKeyDictionary[DataFrame, storage.TemporaryFolder] = WeakKeyDictionary()


def _configured_root(spark: SparkSession) -> str | None:
    return (
        spark.conf.get(CHECKPOINT_SETTING, None)
        or spark.sparkContext.getCheckpointDir()
    )


def has_shared_root(spark: SparkSession) -> bool:
    """Return whether scratch storage is available: a checkpoint directory is set, or Spark is in local mode."""
    return (
        bool(_configured_root(spark))
        or spark.sparkContext.master.partition("[")[0] == "local"
    )


def shared_root(spark: SparkSession) -> str:
    """Return the checkpoint directory (``spark.checkpoint.dir``). Only local mode falls back to a temp directory."""
    if not has_shared_root(spark):
        raise ConfigurationError(
            f"Set {CHECKPOINT_SETTING} to a folder that every executor can reach"
        )
    if not _configured_root(spark):
        spark.sparkContext.setCheckpointDir(tempfile.mkdtemp(prefix="flightmart-"))
    return _configured_root(spark)


def output_folder(spark: SparkSession, job: str, requested: str | None = None) -> str:
    """Return the job's output directory: ``requested`` if given, otherwise a unique path on shared storage."""
    folder = requested or storage.join_path(
        shared_root(spark), f"{job}-{uuid.uuid4().hex}"
    )
    log.info("%s writes to %s", job, folder)
    return folder


def materialize(df: DataFrame, partition_by: Sequence[str] = ()) -> DataFrame:
    """Write a DataFrame to Parquet and read it back. The files are deleted on ``release`` or application exit."""
    spark = df.sparkSession
    folder = storage.TemporaryFolder(spark, shared_root(spark))
    df.write.mode("append").partitionBy(*partition_by).parquet(folder.path)
    materialized = spark.read.schema(df.schema).parquet(folder.path)
    _folders[materialized] = folder
    return materialized


def release(*dfs: DataFrame) -> None:
    """Delete the files backing ``materialize`` results, which must not be read again. Other DataFrames are ignored."""
    for df in dfs:
        if df in _folders:
            _folders.pop(df).remove()
