"""Input checks for workbook schemas, redelivered files and malformed flight ids."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from flightmart.functions.text import strip_id_symbols
from flightmart.operators.joins import lookup_join
from flightmart.operators.sizing import materialize_for_reuse
from flightmart.schemas import ROW_ID, SHEET_COLUMNS
from flightmart.sources.workbooks import PRESENT, decode, sheet_reports


def check_workbooks(workbooks: DataFrame) -> DataFrame:
    """Report the load status and any missing or extra headers for each workbook and expected sheet."""

    def format_headers(headers: Column) -> Column:
        return F.array_join(F.sort_array(headers), ",")

    map_args = [
        F.lit(item)
        for sheet, columns in SHEET_COLUMNS.items()
        for item in (sheet, list(columns))
    ]
    expected = F.create_map(*map_args)[F.col("sheet")]
    missing = F.array_except(expected, "headers")
    status = (
        F.when(F.col("status") != PRESENT, F.col("status"))
        .when(F.size(missing) > 0, "missing_columns")
        .otherwise("ok")
    )
    return sheet_reports(decode(workbooks, headers_only=True)).select(
        "workbook_id",
        "sheet",
        "file_name",
        status.alias("status"),
        format_headers(missing).alias("missing_columns"),
        format_headers(F.array_except("headers", expected)).alias("extra_columns"),
    )


def find_redelivered_files(workbooks: DataFrame) -> DataFrame:
    """Return file names delivered more than once, with their delivery and distinct version counts.

    Deduplication keeps the first row per id, so corrections in later versions never reach silver. Only content
    hashes are shuffled, not the files themselves.
    """
    return (
        workbooks.groupBy("file_name")
        .agg(
            F.count("*").alias("delivery_count"),
            F.count_distinct(F.sha2("content", 256)).alias("version_count"),
            F.min("workbook_id").alias("first_workbook_id"),
            F.max("workbook_id").alias("last_workbook_id"),
        )
        .filter(F.col("delivery_count") > 1)
    )


def recover_flight_matches(bookings: DataFrame, flights: DataFrame) -> DataFrame:
    """Match each raw booking to the first flight with the same id, ignoring case, padding and symbols.

    ``match_kind`` is ``exact`` if any flight has the same raw id, otherwise ``recovered`` or ``unmatched``.
    Each distinct raw id is resolved once, so the full bookings table is joined only once.
    """
    canonical_id = strip_id_symbols(F.col("flight_id")).alias("canonical_flight_id")
    first_flights = flights.groupBy(canonical_id).agg(
        F.min(ROW_ID).alias("flight_row_id")
    )
    raw_flight_ids = flights.select(
        "flight_id", F.lit(True).alias("spelt_alike")
    ).distinct()
    id_lookup = (
        bookings.select("flight_id")
        .distinct()
        .join(raw_flight_ids, "flight_id", "left")
        .select("*", canonical_id)
        .join(first_flights, "canonical_flight_id", "left")
    )
    kind = (
        F.when(F.isnull("flight_row_id"), "unmatched")
        .when(F.col("spelt_alike"), "exact")
        .otherwise("recovered")
    )
    return lookup_join(bookings, materialize_for_reuse(id_lookup), "flight_id").select(
        ROW_ID,
        "booking_id",
        "canonical_flight_id",
        "flight_row_id",
        kind.alias("match_kind"),
    )
