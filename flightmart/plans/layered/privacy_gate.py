"""Detect and redact raw PII in any column before publishing gold.

Masking covers only the columns expected to hold PII. A passport number entered in a name field, or a value that
masking leaves unchanged, would still be published. Every string in the star schema is therefore checked against
every PII value ever delivered before anything is written.

Both sides are deduplicated first, so even a heavily skewed value is a single row in the comparison.
Only the leaked values, usually few, are joined back, and only to the columns that contain them.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from flightmart.concurrency import map_concurrently
from flightmart.functions.numbers import null_to_false, sum_or_zero
from flightmart.functions.text import strip
from flightmart.operators.joins import lookup_join, union_all, union_labelled
from flightmart.operators.missing import drop_null_rows
from flightmart.operators.profiling import aggregate_per_column
from flightmart.operators.sizing import materialize_for_reuse
from flightmart.plans.layered.gold import EMERGENCY_CONTACT, star_schema
from flightmart.plans.layered.silver import CLEANERS
from flightmart.sources.scratch import materialize, release
from flightmart.sources.tables import Tables, write_tables

PII_COLUMNS = {
    "bookings": ("passport_number", *EMERGENCY_CONTACT),
    "passengers": ("email", "phone", "aadhaar_id"),
}
# Shorter strings are placeholders or partial values, which cause false positives against harmless codes.
MIN_PII_LENGTH = 8

REPORT_KEYS = ("table_name", "column_name")
COUNT_COLUMNS = ("value_count", "leaked_count", "stored_count")


def publish_redacted_gold(raw: Tables, gold_dir: str) -> DataFrame:
    """Overwrite the dimension and fact tables, dropping emergency contacts and nulling out leaked PII.

    A value is a leak if, trimmed and lowercased, it equals a PII value in any raw row, including dropped duplicates.
    Return a PII-free report with the non-null, leaked and stored value counts of each string column.
    """
    spark = raw["bookings"].sparkSession
    silver = map_concurrently(
        spark,
        CLEANERS,
        lambda sheet: materialize_for_reuse(CLEANERS[sheet](raw[sheet])),
    )
    star = star_schema(silver)
    star["fact_bookings"] = materialize_for_reuse(star["fact_bookings"])
    findings = materialize(_scan_for_leaks(star, _distinct_pii_values(raw)))
    leaks = drop_null_rows(findings, "text")
    affected_cols = leaks.select(*REPORT_KEYS).distinct().collect()

    redacted = {name: table.drop(*EMERGENCY_CONTACT) for name, table in star.items()}
    for name, column in affected_cols:
        column_leaks = leaks.filter(
            (F.col("table_name") == name) & (F.col("column_name") == column)
        )
        redacted[name] = _redact_leaks(redacted[name], column, column_leaks)
    stored = write_tables(spark, redacted, gold_dir)
    report = materialize(_build_leak_report(star, stored, findings))
    release(findings, star["fact_bookings"], *silver.values())
    return report


def _normalize_text(column: str) -> Column:
    text = F.lower(strip(F.col(column)))
    return F.when(F.length(text) >= MIN_PII_LENGTH, text)


def _text_columns(table: DataFrame) -> list[str]:
    return [name for name, dtype in table.dtypes if dtype == "string"]


def _unpivot_cells(table: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Unpivot non-null cells into ``column_name`` and normalized ``text``, which is null if the value is too short."""
    cells = drop_null_rows(
        table.unpivot([], list(columns), "column_name", "value"), "value"
    )
    return cells.select("column_name", _normalize_text("value").alias("text"))


def _distinct_pii_values(raw: Tables) -> DataFrame:
    cells = union_all(
        _unpivot_cells(raw[sheet], columns) for sheet, columns in PII_COLUMNS.items()
    )
    return cells.select("text").distinct()


def _scan_for_leaks(star: Tables, pii_values: DataFrame) -> DataFrame:
    """Count ``cells`` by column and leak status. ``text`` is retained only for values that need redacting."""
    cells = union_labelled(
        {
            name: _unpivot_cells(table, _text_columns(table))
            for name, table in star.items()
        },
        "table_name",
    )
    flagged = (
        cells.groupBy(*REPORT_KEYS, "text")
        .count()
        .join(pii_values.withColumn("leaks", F.lit(True)), "text", "left")
    )
    text_to_redact = F.when(
        F.col("leaks") & ~F.col("column_name").isin(*EMERGENCY_CONTACT), F.col("text")
    )
    return flagged.groupBy(*REPORT_KEYS, "leaks", text_to_redact.alias("text")).agg(
        F.sum("count").alias("cells")
    )


def _redact_leaks(table: DataFrame, column: str, leaks: DataFrame) -> DataFrame:
    lookup = leaks.select(F.col("text").alias("_text"), F.col("leaks").alias("_leaks"))
    flagged = lookup_join(
        table.withColumn("_text", _normalize_text(column)),
        lookup,
        "_text",
        spread_by=table.columns[:1],
    )
    return flagged.withColumn(
        column, F.when(~null_to_false(F.col("_leaks")), F.col(column))
    ).select(*table.columns)


def _build_leak_report(star: Tables, stored: Tables, findings: DataFrame) -> DataFrame:
    def count_stored_values(name: str) -> DataFrame:
        stored_cols = stored[name].columns
        counts = {
            column: F.count(column if column in stored_cols else F.lit(None))
            for column in _text_columns(star[name])
        }
        return aggregate_per_column(
            stored[name],
            {column: {"stored_count": count} for column, count in counts.items()},
        )

    leaked_count = F.when(F.col("leaks"), F.col("cells"))
    counts_before = findings.select(
        *REPORT_KEYS,
        F.col("cells").alias("value_count"),
        leaked_count.alias("leaked_count")
    )
    counts_after = union_labelled(
        {name: count_stored_values(name) for name in star}, "table_name"
    )
    return (
        union_all([counts_before, counts_after])
        .groupBy(*REPORT_KEYS)
        .agg(*[sum_or_zero(name).alias(name) for name in COUNT_COLUMNS])
    )
