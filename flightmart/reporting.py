"""Helpers for writing small reports to the job log."""

import logging
from collections.abc import Mapping

from pyspark.sql import DataFrame

from flightmart.operators.profiling import table_shapes

log = logging.getLogger(__name__)


def log_report(title: str, report: DataFrame) -> None:
    """Collect a report and log each row. Its size must be bounded by the schemas, e.g. one row per table or column."""
    for row in report.collect():
        log.info(
            "%s: %s",
            title,
            ", ".join(f"{name}={value}" for name, value in row.asDict().items()),
        )


def log_shapes(title: str, tables: Mapping[str, DataFrame]) -> None:
    """Log the row and column counts of each table."""
    log_report(title, table_shapes(tables))
