"""Read and write Parquet tables: source data, the bronze, silver and gold layers, and export bundles.

Table ``name`` is stored at ``<folder>/<name>.parquet``, as a single file or a directory of files. A layer may instead
hold a versioned table at ``<folder>/<name>``, which a streaming or merge job updates incrementally.
"""

import logging
from collections.abc import Iterable, Mapping, Sequence

from pyspark.sql import DataFrame, SparkSession

from flightmart.concurrency import map_concurrently
from flightmart.errors import MissingInputError
from flightmart.schemas import SHEETS, TABLE_SCHEMAS
from flightmart.sources import storage
from flightmart.sources.versioned import VersionedTable

log = logging.getLogger(__name__)

Tables = dict[str, DataFrame]


def table_path(folder: str, name: str) -> str:
    """Return the Parquet path of table ``name`` in ``folder``."""
    return storage.join_path(folder, f"{name}.parquet")


def read_delivered(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read a source table with its declared schema. No file is opened until an action runs."""
    return spark.read.schema(TABLE_SCHEMAS[name]).parquet(table_path(folder, name))


def read_sheets(
    spark: SparkSession, folder: str, names: Iterable[str] = SHEETS
) -> Tables:
    """Read the named source tables, defaulting to the four extracted sheets."""
    return {name: read_delivered(spark, folder, name) for name in names}


def require_columns(df: DataFrame, name: str, columns: Sequence[str]) -> DataFrame:
    """Return ``df``, or raise an error naming the table if a required column is missing. Extra columns are allowed."""
    missing = [column for column in columns if column not in df.columns]
    if missing:
        raise MissingInputError(f"Table {name} lacks the columns {', '.join(missing)}")
    return df


def find_table(spark: SparkSession, folder: str, name: str) -> DataFrame | None:
    """Read a plain Parquet or versioned table from ``folder``, or return None if neither exists."""
    if storage.exists(spark, table_path(folder, name)):
        return spark.read.parquet(table_path(folder, name))
    versioned_table = VersionedTable.find(spark, storage.join_path(folder, name))
    return versioned_table.read() if versioned_table else None


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Like ``find_table``, but raise ``MissingInputError`` if the table does not exist."""
    df = find_table(spark, folder, name)
    if df is None:
        raise MissingInputError(
            f"Table {name} is missing: no {table_path(folder, name)}"
        )
    return df


def read_layer(
    spark: SparkSession,
    folder: str,
    *,
    require_all: bool = True,
    flights_table: str = "flights",
) -> Tables:
    """Read the four sheet tables from a layer folder, preserving any extra columns.

    A missing table raises an error, or logs a warning if ``require_all`` is False. A missing folder always raises.
    ``flights_table`` selects the flights feed when the folder contains more than one.
    """
    if not storage.exists(spark, folder):
        raise MissingInputError(f"Folder {folder} does not exist")

    def read_sheet(sheet: str) -> DataFrame | None:
        name = flights_table if sheet == "flights" else sheet
        df = (read_table if require_all else find_table)(spark, folder, name)
        if df is None:
            log.warning("Table %s is skipped: no %s", sheet, table_path(folder, name))
        return df

    return {
        sheet: require_columns(df, sheet, TABLE_SCHEMAS[sheet].names)
        for sheet, df in map_concurrently(spark, SHEETS, read_sheet).items()
        if df is not None
    }


def write_table(df: DataFrame, folder: str, name: str) -> DataFrame:
    """Overwrite a table and return a DataFrame backed by the written files."""
    path = table_path(folder, name)
    df.write.mode("overwrite").parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def write_tables(
    spark: SparkSession, tables: Mapping[str, DataFrame], folder: str
) -> Tables:
    """Overwrite several tables concurrently and return DataFrames backed by the written files."""
    return map_concurrently(
        spark, tables, lambda name: write_table(tables[name], folder, name)
    )
