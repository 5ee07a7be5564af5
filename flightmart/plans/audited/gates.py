"""Data quality checks that block publication: flight ids must be unique and durations non-negative."""

import logging
from collections.abc import Mapping

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from flightmart.errors import QualityGateError
from flightmart.operators.joins import union_labelled
from flightmart.operators.profiling import count_duplicate_keys
from flightmart.plans.audited.flights import assign_unique_flight_ids, reported_hours

log = logging.getLogger(__name__)

UNIQUE_FLIGHT_ID = "unique_flight_id"
NON_NEGATIVE_DURATION = "non_negative_duration"


def flight_checks(flights: DataFrame) -> DataFrame:
    """Return one row per check, computed in one pass. Null ids count as one id, and null durations pass."""
    counts_df = count_duplicate_keys(
        flights, "flight_id", **{NON_NEGATIVE_DURATION: F.col("duration_hours") < 0}
    )
    return (
        counts_df.withColumnsRenamed(
            {"row_count": "rows_checked", "duplicate_count": UNIQUE_FLIGHT_ID}
        )
        .unpivot(
            "rows_checked",
            [UNIQUE_FLIGHT_ID, NON_NEGATIVE_DURATION],
            "check_name",
            "violations",
        )
        .select(
            "check_name",
            "rows_checked",
            "violations",
            (F.col("violations") == 0).alias("passed"),
        )
    )


def checks_before_and_after(raw_flights: DataFrame) -> DataFrame:
    """Run both checks on the raw and cleaned flights, labelled by ``stage``, to show the effect of cleaning."""
    stages = {
        "raw": raw_flights.withColumn("duration_hours", reported_hours()),
        "clean": assign_unique_flight_ids(raw_flights),
    }
    return union_labelled(
        {stage: flight_checks(flights) for stage, flights in stages.items()}, "stage"
    )


def count_violations(clean_flights: DataFrame) -> dict[str, int]:
    """Run both checks and return the violation count for each."""
    return {
        row.check_name: row.violations for row in flight_checks(clean_flights).collect()
    }


def enforce_checks(violations: Mapping[str, int]) -> None:
    """Raise ``QualityGateError`` listing the failed checks if there are any violations."""
    if any(violations.values()):
        raise QualityGateError(_format_failure_message(violations))


def report_checks(violations: Mapping[str, int]) -> bool:
    """Log failed checks without raising, and return whether all checks passed."""
    if has_violations := any(violations.values()):
        log.error("%s", _format_failure_message(violations))
    return not has_violations


def _format_failure_message(violations: Mapping[str, int]) -> str:
    failed_checks = " and ".join(
        f"{check} ({count} violations)" for check, count in violations.items() if count
    )
    return f"The cleaned flights fail {failed_checks} and must not be published"
