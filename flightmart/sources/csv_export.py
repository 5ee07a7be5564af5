"""Lossless, spreadsheet-compatible CSV exports.

Quotes are doubled as in RFC 4180, whitespace is preserved, and null (an empty field) differs from ``""``.
"""

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

CSV_OPTIONS = {
    "header": True,
    "escape": '"',
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
}


def write_csv(df: DataFrame, path: str) -> None:
    """Overwrite the directory at ``path`` with one CSV file per task, each with a header."""
    df.write.mode("overwrite").options(**CSV_OPTIONS).csv(path)


def read_csv(spark: SparkSession, path: str, schema: StructType) -> DataFrame:
    """Read a CSV export, including multiline values."""
    # The default nullValue is the empty string, which would make the reader parse "" as null too.
    null_sentinel = uuid.uuid4().hex
    return (
        spark.read.schema(schema)
        .options(**CSV_OPTIONS, multiLine=True, nullValue=null_sentinel)
        .csv(path)
    )
