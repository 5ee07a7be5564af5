"""Data profiling for table shape, nulls, keys and distributions. Each profile pre-aggregates before shuffling."""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import NumericType, TimestampNTZType

from flightmart.functions.numbers import sum_or_zero
from flightmart.functions.times import epoch_seconds
from flightmart.operators.dedup import FIRST_ROW_ID, get_duplicate_key_rows
from flightmart.operators.joins import lookup_join, merge_summaries, union_labelled
from flightmart.operators.missing import drop_null_rows
from flightmart.operators.quantiles import QUARTILES, exact_quantiles
from flightmart.operators.sizing import materialize_for_reuse
from flightmart.schemas import ROW_ID, data_columns

NUMERIC_STATISTICS = ("mean", "std", "min", *QUARTILES, "max")


def aggregate_per_column(
    df: DataFrame, measures: Mapping[str, Mapping[str, Column]]
) -> DataFrame:
    """Evaluate aggregates for multiple columns in one pass and return one row per ``column_name``."""
    structs = [
        F.struct(
            F.lit(column).alias("column_name"),
            *[expr.alias(name) for name, expr in aggs.items()],
        )
        for column, aggs in measures.items()
    ]
    return df.agg(F.array(*structs).alias("rows")).select(F.inline("rows"))


def unpivot_metrics(summary: DataFrame, keys: Sequence[str] = ()) -> DataFrame:
    """Unpivot the numeric columns outside ``keys`` into ``metric`` and ``value`` rows, casting values to double."""
    measures = {
        name: F.col(name).cast("double") for name in summary.columns if name not in keys
    }
    return summary.withColumns(measures).unpivot(
        list(keys), list(measures), "metric", "value"
    )


def row_counts(
    tables: Mapping[str, DataFrame], count_col: str = "row_count"
) -> DataFrame:
    """Count rows per ``table_name``. For stored Parquet tables, this reads only the footers."""
    return union_labelled(
        {name: df.agg(F.count("*").alias(count_col)) for name, df in tables.items()},
        "table_name",
    )


def table_shapes(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Return ``row_count`` and ``column_count`` per ``table_name``, excluding lineage columns."""
    shapes = {
        name: df.agg(
            F.count("*").alias("row_count"),
            F.lit(len(data_columns(df))).alias("column_count"),
        )
        for name, df in tables.items()
    }
    return union_labelled(shapes, "table_name")


def null_counts(df: DataFrame) -> DataFrame:
    """Return ``null_count`` per ``column_name`` for the columns that contain nulls."""
    counts = {
        name: {"null_count": F.count_if(F.isnull(name))} for name in data_columns(df)
    }
    return aggregate_per_column(df, counts).filter(F.col("null_count") > 0)


def count_duplicate_keys(df: DataFrame, key: str, **conditions: Column) -> DataFrame:
    """Return one row with ``row_count`` and ``duplicate_count`` (rows after the first per key, including null).

    Rows matching each of the named ``conditions`` are counted in the same pass.
    """
    condition_counts = [
        F.count_if(condition).alias(name) for name, condition in conditions.items()
    ]
    key_counts = df.groupBy(key).agg(F.count("*").alias("rows"), *condition_counts)
    return key_counts.agg(
        sum_or_zero("rows").alias("row_count"),
        sum_or_zero(F.col("rows") - 1).alias("duplicate_count"),
        *[sum_or_zero(name).alias(name) for name in conditions],
    )


def orphan_count(
    child_df: DataFrame, parent_df: DataFrame, key: str, *, nulls_match: bool = False
) -> DataFrame:
    """Return one row with ``orphan_count``, the number of child rows with no matching parent key.

    A null key is an orphan unless ``nulls_match`` is set and the parent also has one. Aggregating both sides
    together takes a single shuffle, in which a hot key contributes only one row per task.
    """
    child_keys = child_df.select(
        key, F.lit(1).alias("children"), F.lit(False).alias("has_parent")
    )
    is_matchable = F.lit(True) if nulls_match else F.isnotnull(key)
    key_counts = (
        child_keys.unionByName(
            parent_df.select(
                key, F.lit(0).alias("children"), is_matchable.alias("has_parent")
            )
        )
        .groupBy(key)
        .agg(
            F.sum("children").alias("children"), F.max("has_parent").alias("has_parent")
        )
    )
    return key_counts.filter(~F.col("has_parent")).agg(
        sum_or_zero("children").alias("orphan_count")
    )


def dedup_losses(df: DataFrame, key: str) -> DataFrame:
    """Report the data lost by keep-first deduplication for each non-key ``column_name``.

    ``dropped_rows`` counts all dropped rows, and ``differing_rows`` those that differ from the retained value.
    ``affected_ids`` counts keys with a differing row, and ``fillable_ids`` the subset whose retained value is null.
    """
    columns = [name for name in data_columns(df) if name != key]
    duplicates = materialize_for_reuse(get_duplicate_key_rows(df, key))
    is_retained = F.col(ROW_ID) == F.col(FIRST_ROW_ID)
    retained_df = duplicates.filter(is_retained).select(
        FIRST_ROW_ID, F.struct(*columns).alias("kept")
    )
    joined_df = lookup_join(
        duplicates.filter(~is_retained), retained_df, FIRST_ROW_ID, "inner"
    )

    def summarize_differences(name: str) -> Column:
        diff_count = F.count_if(~F.col(name).eqNullSafe(F.col("kept")[name]))
        return F.struct(
            diff_count.alias("rows"),
            F.max(F.isnull(F.col("kept")[name])).alias("kept_null"),
        )

    key_stats = joined_df.groupBy(FIRST_ROW_ID).agg(
        F.count("*").alias("dropped_rows"),
        *[summarize_differences(name).alias(name) for name in columns],
    )
    return aggregate_per_column(
        key_stats,
        {
            name: {
                "dropped_rows": sum_or_zero("dropped_rows"),
                "differing_rows": sum_or_zero(F.col(name)["rows"]),
                "affected_ids": F.count_if(F.col(name)["rows"] > 0),
                "fillable_ids": F.count_if(
                    (F.col(name)["rows"] > 0) & F.col(name)["kept_null"]
                ),
            }
            for name in columns
        },
    )


def describe_numeric(
    df: DataFrame, value_col: str, keys: Sequence[str] = ()
) -> DataFrame:
    """Compute ``value_count``, mean, sample standard deviation, min, max and exact quartiles of non-null values."""
    basic_stats = df.groupBy(*keys).agg(
        F.count(value_col).alias("value_count"),
        F.avg(value_col).alias("mean"),
        F.stddev_samp(value_col).alias("std"),
        F.min(value_col).alias("min"),
        F.max(value_col).alias("max"),
    )
    summary = merge_summaries([basic_stats, exact_quantiles(df, keys, value_col)], keys)
    return summary.select(*keys, "value_count", *NUMERIC_STATISTICS)


def describe_categorical(
    df: DataFrame, value_col: str, keys: Sequence[str] = ()
) -> DataFrame:
    """Compute the distinct count, mode and mode frequency of non-null values. Ties resolve to the lowest value."""
    value_counts = drop_null_rows(df, value_col).groupBy(*keys, value_col).count()
    return value_counts.groupBy(*keys).agg(
        F.count("*").alias("unique_count"),
        F.min_by(value_col, F.struct(-F.col("count"), value_col)).alias("top_value"),
        F.max("count").alias("top_count"),
    )


def describe_table(df: DataFrame) -> DataFrame:
    """Return one row of summary statistics per column. Statistics that do not apply to its type are null.

    Timestamps are profiled as epoch seconds, without a standard deviation. Booleans are profiled as strings.
    """
    dtypes = {name: df.schema[name].dataType for name in data_columns(df)}
    timestamp_cols = {
        name: epoch_seconds(F.col(name))
        for name, t in dtypes.items()
        if isinstance(t, TimestampNTZType)
    }
    numeric_cols = timestamp_cols | {
        n: F.col(n).cast("double")
        for n, t in dtypes.items()
        if isinstance(t, NumericType)
    }
    categorical_cols = {
        name: F.col(name).cast("string") for name in dtypes if name not in numeric_cols
    }

    def unpivot_columns(columns: Mapping[str, Column]) -> DataFrame:
        return df.withColumns(columns).unpivot(
            [], list(columns), "column_name", "value"
        )

    # The base summary has a row for every column, even an all-null one, and defines the output schema.
    base_summary = aggregate_per_column(
        df, {name: {"value_count": F.count(name)} for name in dtypes}
    ).select(
        "*",
        F.when(F.col("column_name").isin(*categorical_cols), 0)
        .cast("long")
        .alias("unique_count"),
        F.lit(None).cast("string").alias("top_value"),
        F.lit(None).cast("long").alias("top_count"),
        *[F.lit(None).cast("double").alias(name) for name in NUMERIC_STATISTICS],
    )
    summaries = [base_summary]
    if categorical_cols:
        summaries.append(
            describe_categorical(
                unpivot_columns(categorical_cols), "value", ["column_name"]
            )
        )
    if numeric_cols:
        summaries.append(
            describe_numeric(unpivot_columns(numeric_cols), "value", ["column_name"])
        )
    summary = merge_summaries(summaries, ["column_name"])
    return summary.withColumn(
        "std", F.when(~F.col("column_name").isin(*timestamp_cols), F.col("std"))
    )
