"""Missing value handling for extracted sheets."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from flightmart.functions.text import NULL_TOKENS, null_if_missing_word
from flightmart.schemas import data_columns


def replace_null_tokens(
    df: DataFrame, tokens: Sequence[str] = NULL_TOKENS
) -> DataFrame:
    """Replace values that exactly match one of ``tokens`` with null in every string column."""
    string_cols = [name for name, dtype in df.dtypes if dtype == "string"]
    return df.withColumns(
        {name: null_if_missing_word(F.col(name), tokens) for name in string_cols}
    )


def drop_empty_rows(df: DataFrame) -> DataFrame:
    """Drop rows in which every data column is missing, ignoring lineage columns."""
    return df.dropna("all", subset=data_columns(df))


def drop_null_rows(df: DataFrame, *columns: str) -> DataFrame:
    """Drop rows with a null in any of ``columns``. Unlike ``dropna``, this is pushed down to the Parquet scan."""
    return df.filter(" AND ".join(f"`{name}` IS NOT NULL" for name in columns))
