"""Incremental updates to a silver table, one delivery at a time."""

from pyspark.sql import DataFrame

from flightmart.operators.merge import merge_first
from flightmart.plans.layered.silver import CLEANERS
from flightmart.schemas import SHEET_KEYS, TABLE_SCHEMAS
from flightmart.sources.tables import require_columns
from flightmart.sources.versioned import VersionedTable


def merge_delivery(sheet: str, delivery: DataFrame, table_dir: str) -> VersionedTable:
    """Clean a raw delivery of one sheet and merge it into the table at ``table_dir``, creating it if needed.

    Only the sheet's declared columns are kept, so that the table's schema does not depend on any one delivery.
    """
    columns = TABLE_SCHEMAS[sheet].names
    cleaned = CLEANERS[sheet](
        require_columns(delivery, sheet, columns).select(*columns)
    )
    table = VersionedTable(
        delivery.sparkSession, table_dir, cleaned.schema, keys=[SHEET_KEYS[sheet]]
    )
    merge_first(table, cleaned, SHEET_KEYS[sheet])
    return table
