"""Data quality monitors that consume multiple streams."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from flightmart.functions.privacy import mask_email_ends
from flightmart.operators.dedup import get_dropped_rows, keep_first
from flightmart.operators.joins import (
    in_key_ranges,
    bloom_prefilter,
    lookup_join,
    union_all,
    union_labelled,
)
from flightmart.operators.merge import add_to_totals, merge_first
from flightmart.operators.missing import drop_null_rows
from flightmart.operators.sizing import cached
from flightmart.plans.audited import anomalies
from flightmart.plans.layered.silver import parse_payments
from flightmart.schemas import ROW_ID
from flightmart.sources.tables import read_delivered
from flightmart.streaming.job import StreamingJob

# Maps each monitored issue to its source feed.
MONITORED_ISSUES = {
    anomalies.MISSING_STATUS: "bookings",
    anomalies.INVALID_AMOUNT: "payments",
    anomalies.REUSED_PASSENGER_ID: "passengers",
    anomalies.INVALID_NATIONAL_ID: "passengers",
}
MONITORED_COLUMNS = {
    "bookings": ("booking_id", "status"),
    "payments": ("payment_id", "amount"),
    "passengers": ("passenger_id", "first_name", "last_name", "email", "aadhaar_id"),
}
COUNTS_SCHEMA = (
    "issue string, table_name string, rows_seen bigint, finding_count bigint"
)


def _filter_by_feed(batch_df: DataFrame, feed_name: str) -> DataFrame:
    return batch_df.filter(F.col("feed") == feed_name)


class AnomalyCounts(StreamingJob):
    """Maintains an anomaly log and per-issue counts for the booking, payment and passenger feeds.

    A passenger row's finding depends on whether it is the first row for its id, which a later batch can change.
    The job therefore tracks the first row per id, without storing PII. If that row is superseded, its national id
    finding is retracted, and its name and email are looked up in the source feed for its conflict finding.
    """

    def declare(self) -> DataFrame:
        feeds = {
            name: self.feed(name).select(ROW_ID, *columns)
            for name, columns in MONITORED_COLUMNS.items()
        }
        log_schema = anomalies.conflict_findings(feeds["passengers"]).schema
        first_row_schema = feeds["passengers"].select(ROW_ID, "passenger_id").schema
        self.first_passengers = self.table(
            "first_passengers", first_row_schema, keys=["passenger_id"]
        )
        self.log = self.table(
            "anomaly_log", log_schema, identity=[ROW_ID, "issue"], keys=[ROW_ID]
        )
        self.counts = self.table(
            "anomaly_counts",
            StructType.fromDDL(COUNTS_SCHEMA),
            identity=["issue", "table_name"],
        )
        return union_labelled(feeds, "feed")

    def apply(self, batch_df: DataFrame, batch_id: int) -> None:
        with cached(batch_df):
            self._update_log(batch_df, batch_id)
            self._update_counts(batch_df, batch_id)

    def result(self) -> DataFrame:
        return self.counts.read()

    def _update_log(self, batch_df: DataFrame, batch_id: int) -> None:
        passengers = _filter_by_feed(batch_df, "passengers")
        deduplicated_df = keep_first(
            passengers.select(ROW_ID, "passenger_id"), "passenger_id"
        )
        merge_first(self.first_passengers, deduplicated_df, "passenger_id", batch_id)
        inserted = self.first_passengers.added(batch_id)
        superseded = self.first_passengers.removed(batch_id)
        findings = [
            anomalies.status_findings(_filter_by_feed(batch_df, "bookings")),
            anomalies.amount_findings(_filter_by_feed(batch_df, "payments")),
            anomalies.national_id_findings(
                passengers.join(inserted, ROW_ID, "left_semi")
            ),
            self._conflict_findings(get_dropped_rows(passengers, inserted)),
        ]
        retractions = None
        if not superseded.isEmpty():
            findings.append(self._conflict_findings(self._with_details(superseded)))
            logged = self.log.matching(superseded, ROW_ID, as_of=batch_id - 1).join(
                superseded, ROW_ID, "left_semi"
            )
            retractions = logged.filter(F.col("issue") == anomalies.INVALID_NATIONAL_ID)
        self.log.commit(union_all(findings), retractions, batch_id)

    def _with_details(self, superseded: DataFrame) -> DataFrame:
        """Join passenger details from the source feed. Details are null if the source file has since been deleted."""
        source_df = read_delivered(self.spark, self.data_dir, "passengers").filter(
            in_key_ranges(superseded, ROW_ID)
        )
        return superseded.join(
            bloom_prefilter(source_df.drop("passenger_id"), superseded, ROW_ID),
            ROW_ID,
            "left",
        )

    def _conflict_findings(self, conflicts: DataFrame) -> DataFrame:
        email = mask_email_ends(F.col("email")) if self.redact else F.col("email")
        return anomalies.conflict_findings(conflicts.withColumn("email", email))

    def _update_counts(self, batch_df: DataFrame, batch_id: int) -> None:
        def count_feed_rows(issue: str, feed_name: str) -> Column:
            row_count = F.count_if(F.col("feed") == feed_name).alias("rows_seen")
            return F.struct(
                F.lit(issue).alias("issue"),
                F.lit(feed_name).alias("table_name"),
                row_count,
            )

        def to_finding_counts(findings: DataFrame) -> DataFrame:
            return findings.select(
                "issue", "table_name", F.lit(1).alias("finding_count")
            )

        row_counts = batch_df.agg(
            F.array(
                *[count_feed_rows(*item) for item in MONITORED_ISSUES.items()]
            ).alias("seen")
        )
        increments = union_all(
            [
                row_counts.select(F.inline("seen")),
                to_finding_counts(self.log.added(batch_id)),
            ]
        )
        decrements = to_finding_counts(self.log.removed(batch_id))
        counts = add_to_totals(
            self.counts.read(as_of=batch_id - 1),
            self.counts.identity,
            increments,
            decrements,
        )
        self.counts.replace(counts, batch_id)


class OrphanPayments(StreamingJob):
    """Maintains a table of payments with no matching booking, removing each one when its booking arrives.

    A stream-stream outer join would require a watermark, but bookings can arrive arbitrarily late.
    """

    def declare(self) -> DataFrame:
        feeds = {
            "payments": parse_payments(self.feed("payments")),
            "bookings": drop_null_rows(
                self.feed("bookings").select("booking_id"), "booking_id"
            ),
        }
        self.waiting = self.table(
            "waiting_payments", feeds["payments"].schema, keys=["booking_id"]
        )
        self.known = self.table(
            "known_bookings", feeds["bookings"].schema, identity=(), keys=["booking_id"]
        )
        return union_labelled(feeds, "feed")

    def apply(self, batch_df: DataFrame, batch_id: int) -> None:
        with cached(
            batch_df.groupBy("booking_id").agg(
                F.bool_or(F.col("feed") == "bookings").alias("booked")
            )
        ) as ids:
            self.known.commit(ids.filter("booked"), version=batch_id)
            booked_ids = self.known.added(batch_id)
            pending_payments = self.waiting.matching(
                booked_ids, "booking_id", as_of=batch_id - 1
            )
            matched_df = lookup_join(
                pending_payments, booked_ids, "booking_id", "left_semi"
            ).select(ROW_ID, "booking_id")
            with cached(
                self._never_booked(ids.filter("NOT booked"), batch_id)
            ) as missing_ids:
                payments = _filter_by_feed(batch_df, "payments")
                unmatched_df = lookup_join(
                    payments, missing_ids, "booking_id", "left_semi"
                )
                null_key_df = payments.filter(F.isnull("booking_id"))
                self.waiting.commit(
                    unmatched_df.unionByName(null_key_df), matched_df, batch_id
                )

    def result(self) -> DataFrame:
        return self.waiting.read()

    def _never_booked(self, ids: DataFrame, batch_id: int) -> DataFrame:
        """Return the ids with no booking in an earlier batch. Semi-joining first avoids shuffling unmatched ids."""
        candidates = self.known.matching(ids, "booking_id", as_of=batch_id - 1)
        return ids.join(
            candidates.join(ids, "booking_id", "left_semi"), "booking_id", "left_anti"
        )
