"""The anomaly log: one entry per cleaning decision, traceable to its source row.

Each entry has ``table_name``, ``row_id``, ``record_key`` (the row's business key), ``issue`` and ``detail``.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from flightmart.functions.numbers import parse_amount, round_half_even, sum_or_zero
from flightmart.operators.dedup import COPIES, get_dropped_duplicates
from flightmart.operators.joins import union_all
from flightmart.plans.audited.flights import INTACT, distinct_flights
from flightmart.plans.audited.records import (
    NATIONAL_ID_LENGTH,
    national_id_length,
    status_is_missing,
)
from flightmart.schemas import ROW_ID, SHEET_KEYS
from flightmart.sources.tables import Tables

# Issue codes used in the anomaly log and its summary KPI.
EXACT_DUPLICATE = "exact_duplicate_row_dropped"
FLIGHT_ID_COLLISION = "flight_id_collision_disambiguated"
MISSING_AIRLINE = "airline_missing_or_unknown"
SHIFTED_ARRIVAL = "corrupted_arrival_date_corrected"
MISSING_STATUS = "status_missing_or_invalid"
INVALID_AMOUNT = "amount_missing_or_invalid"
REUSED_PASSENGER_ID = "passenger_id_reused_conflicting_record"
INVALID_NATIONAL_ID = "aadhaar_id_invalid_length"

# How nulls are rendered in the detail column.
NULL_PLACEHOLDER = "nan"


def _entries(
    df: DataFrame, table_name: str, issue: str, detail: Column | str = ""
) -> DataFrame:
    return df.select(
        F.lit(table_name).alias("table_name"),
        ROW_ID,
        F.col(SHEET_KEYS[table_name]).alias("record_key"),
        F.lit(issue).alias("issue"),
        F.lit(detail).alias("detail"),
    )


def _format_detail(template: str, *values: Column | str) -> Column:
    return F.format_string(
        template, *[F.coalesce(value, F.lit(NULL_PLACEHOLDER)) for value in values]
    )


def duplicate_flight_findings(
    raw_flights: DataFrame, deduped_flights: DataFrame
) -> DataFrame:
    """Return a log entry for each flight row dropped as an exact duplicate."""
    return _entries(
        get_dropped_duplicates(raw_flights, deduped_flights), "flights", EXACT_DUPLICATE
    )


def deduplicated_flight_findings(rekeyed_flights: DataFrame) -> DataFrame:
    """Return a log entry for each reassigned id, missing airline and shifted arrival, in one pass."""

    def build_finding(
        condition: Column, key_column: str, issue: str, detail: Column | str = ""
    ) -> Column:
        fields = [
            F.col(key_column).alias("record_key"),
            F.lit(issue).alias("issue"),
            F.lit(detail).alias("detail"),
        ]
        return F.when(condition, F.struct(*fields))

    formatted_hours = F.when(
        F.isnotnull("duration_hours"),
        F.format_string("%.2f", round_half_even(F.col("duration_hours"))),
    )
    is_rekeyed = F.col("flight_id") != F.col("original_flight_id")
    is_shifted = F.col("repair_status") != INTACT
    findings = F.array(
        build_finding(
            is_rekeyed,
            "original_flight_id",
            FLIGHT_ID_COLLISION,
            _format_detail("reassigned -> %s", "flight_id"),
        ),
        build_finding(F.col("airline_reported_missing"), "flight_id", MISSING_AIRLINE),
        build_finding(
            is_shifted,
            "flight_id",
            SHIFTED_ARRIVAL,
            _format_detail("duration_hours=%s", formatted_hours),
        ),
    )
    entries_df = rekeyed_flights.select(
        F.lit("flights").alias("table_name"), ROW_ID, F.inline(findings)
    )
    return entries_df.filter(F.isnotnull("issue"))


def status_findings(bookings: DataFrame) -> DataFrame:
    """Return a log entry for each raw booking with a missing or invalid status."""
    return _entries(bookings.filter(status_is_missing()), "bookings", MISSING_STATUS)


def amount_findings(payments: DataFrame) -> DataFrame:
    """Return a log entry for each raw payment with a missing or invalid amount, including the raw value."""
    invalid_df = payments.filter(parse_amount(F.col("amount")).isNull())
    quoted_amount = F.concat(F.lit("'"), "amount", F.lit("'"))
    return _entries(
        invalid_df,
        "payments",
        INVALID_AMOUNT,
        _format_detail("raw_value=%s", quoted_amount),
    )


def conflict_findings(conflicts_df: DataFrame) -> DataFrame:
    """Return a log entry for each passenger row that reuses an earlier row's id."""
    detail = _format_detail("name=%s %s, email=%s", "first_name", "last_name", "email")
    return _entries(conflicts_df, "passengers", REUSED_PASSENGER_ID, detail)


def national_id_findings(canonical_df: DataFrame) -> DataFrame:
    """Return a log entry for each canonical passenger whose national id has an invalid length."""
    id_length = national_id_length()
    invalid_df = canonical_df.filter(id_length != NATIONAL_ID_LENGTH)
    return _entries(
        invalid_df,
        "passengers",
        INVALID_NATIONAL_ID,
        _format_detail("len=%s", id_length.cast("string")),
    )


def flight_findings(raw_flights: DataFrame, rekeyed_flights: DataFrame) -> DataFrame:
    """Return all log entries for flights."""
    return duplicate_flight_findings(raw_flights, rekeyed_flights).unionByName(
        deduplicated_flight_findings(rekeyed_flights)
    )


def passenger_findings(canonical_df: DataFrame, conflicts_df: DataFrame) -> DataFrame:
    """Return all log entries for passengers."""
    return national_id_findings(canonical_df).unionByName(
        conflict_findings(conflicts_df)
    )


def anomaly_log(
    raw_tables: Tables,
    rekeyed_flights: DataFrame,
    canonical_df: DataFrame,
    conflicts_df: DataFrame,
) -> DataFrame:
    """Build the full log from the raw tables, re-keyed flights, and canonical and conflicting passengers."""
    return union_all(
        [
            flight_findings(raw_tables["flights"], rekeyed_flights),
            status_findings(raw_tables["bookings"]),
            amount_findings(raw_tables["payments"]),
            passenger_findings(canonical_df, conflicts_df),
        ]
    )


def issue_counts(raw_tables: Tables) -> DataFrame:
    """Return the ``count`` of each ``issue`` that occurs, scanning each table once without building the log."""
    flight_issues_df = (
        distinct_flights(raw_tables["flights"])
        .groupBy("flight_id")
        .agg(
            F.sum(F.col(COPIES)["_rows"] - 1).alias(EXACT_DUPLICATE),
            F.when(F.count("flight_id") > 1, F.count("*")).alias(FLIGHT_ID_COLLISION),
            F.count_if("airline_reported_missing").alias(MISSING_AIRLINE),
            F.count_if(F.col("repair_status") != INTACT).alias(SHIFTED_ARRIVAL),
        )
    )
    first_id_is_invalid = F.min_by(national_id_length(), ROW_ID) != NATIONAL_ID_LENGTH
    passenger_issues_df = (
        raw_tables["passengers"]
        .groupBy("passenger_id")
        .agg(
            (F.count("*") - 1).alias(REUSED_PASSENGER_ID),
            first_id_is_invalid.alias(INVALID_NATIONAL_ID),
        )
    )
    issue_dfs = [
        flight_issues_df.drop("flight_id"),
        passenger_issues_df.drop("passenger_id"),
        raw_tables["bookings"].select(status_is_missing().alias(MISSING_STATUS)),
        raw_tables["payments"].select(
            parse_amount(F.col("amount")).isNull().alias(INVALID_AMOUNT)
        ),
    ]
    total_dfs = [
        df.agg(
            *[
                sum_or_zero(F.col(issue).cast("long")).alias(issue)
                for issue in df.columns
            ]
        )
        for df in issue_dfs
    ]
    return union_all(
        df.unpivot([], df.columns, "issue", "count") for df in total_dfs
    ).filter(F.col("count") > 0)
