"""File system operations missing from the DataFrame API, for any Hadoop-compatible storage."""

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


def join_path(root: str, *parts: str) -> str:
    """Append parts to a path or URI."""
    return "/".join([str(root).rstrip("/"), *parts])


def _resolve(spark: SparkSession, path: str):
    hadoop_path = spark._jvm.org.apache.hadoop.fs.Path(str(path))
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path


def exists(spark: SparkSession, path: str) -> bool:
    """Return whether a file or directory exists."""
    file_system, hadoop_path = _resolve(spark, path)
    return file_system.exists(hadoop_path)


def qualified(spark: SparkSession, path: str) -> str:
    """Return the fully qualified path (absolute, with a scheme), as reported by Spark's readers."""
    file_system, hadoop_path = _resolve(spark, path)
    return file_system.makeQualified(hadoop_path).toString()


def glob(spark: SparkSession, pattern: str) -> list[str]:
    """Return the sorted paths that match a glob pattern."""
    file_system, hadoop_path = _resolve(spark, pattern)
    return sorted(
        status.getPath().toString()
        for status in file_system.globStatus(hadoop_path) or []
    )


def list_files(df: DataFrame) -> DataFrame:
    """Return the ``path`` of each input file of a DataFrame, including empty files that the scan skips.

    Parallelizes Spark's cached file listing in the JVM, which avoids listing storage again or sending paths to Python.
    """
    spark = df.sparkSession
    input_files = spark._jvm.scala.collection.immutable.ArraySeq.unsafeWrapArray(
        df._jdf.inputFiles()
    )
    encoder = spark._jvm.org.apache.spark.sql.Encoders.STRING()
    files_rdd = spark._jsc.sc().parallelize(
        input_files, spark.sparkContext.defaultParallelism, encoder.clsTag()
    )
    uris = spark._jsparkSession.createDataset(files_rdd, encoder)
    # Convert URIs to paths: drop the empty host and percent-decode. Escape "+" so it is not decoded as a space.
    escaped = F.replace(
        F.regexp_replace("value", r"\A([^/]+:)///", "$1/"), F.lit("+"), F.lit("%2B")
    )
    return DataFrame(uris.toDF(), spark).select(F.url_decode(escaped).alias("path"))


def create_marker(spark: SparkSession, path: str) -> None:
    """Create an empty marker file; fail if it already exists."""
    file_system, hadoop_path = _resolve(spark, path)
    file_system.create(hadoop_path, False).close()


class TemporaryFolder:
    """A uniquely named directory created under ``parent`` and deleted on ``remove`` or application exit."""

    def __init__(self, spark: SparkSession, parent: str):
        self.path = join_path(parent, f"scratch-{uuid.uuid4().hex}")
        self._file_system, self._location = _resolve(spark, self.path)
        self._file_system.mkdirs(self._location)
        self._file_system.deleteOnExit(self._location)

    def remove(self) -> None:
        """Delete the directory immediately."""
        self._file_system.delete(self._location, True)
        self._file_system.cancelDeleteOnExit(self._location)
