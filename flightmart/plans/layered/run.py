"""Run the bronze, silver and gold stages in order under one output root."""

import logging
from collections.abc import Sequence

from pyspark.sql import DataFrame

from flightmart.plans.layered.bronze import build_bronze
from flightmart.plans.layered.gold import build_gold
from flightmart.plans.layered.silver import build_silver
from flightmart.reporting import log_report
from flightmart.sources.storage import join_path
from flightmart.sources.tables import Tables

log = logging.getLogger(__name__)

STAGES = ("bronze", "silver", "gold")


def run_layers(
    workbooks: DataFrame,
    output_root: str,
    start_at: str = "bronze",
    redact: bool = False,
    clock_formats: Sequence[str] = (),
) -> Tables:
    """Rebuild the layers from ``start_at`` onward and return the gold tables.

    Each stage reads only the previous stage's persisted output, so a failed run can resume at its unfinished stage.
    """
    spark = workbooks.sparkSession
    bronze_dir, silver_dir, gold_dir = (
        join_path(output_root, stage) for stage in STAGES
    )
    pending = STAGES[STAGES.index(start_at) :]
    if "bronze" in pending:
        build_bronze(workbooks, bronze_dir)
        log.info("Bronze is complete")
    if "silver" in pending:
        log_report(
            "Silver",
            build_silver(spark, bronze_dir, silver_dir, clock_formats=clock_formats),
        )
        log.info("Silver is complete")
    gold = build_gold(spark, silver_dir, gold_dir, redact)
    log.info("Gold is complete")
    return gold
