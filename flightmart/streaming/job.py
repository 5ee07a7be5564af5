"""Base class for streaming jobs: reads the source feeds, runs the query and locates the output tables."""

from abc import ABC, abstractmethod
from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamReader, StreamingQuery
from pyspark.sql.types import StructType

from flightmart.schemas import TABLE_SCHEMAS
from flightmart.session import with_defaults
from flightmart.sources.storage import join_path
from flightmart.sources.versioned import VersionedTable

FILES_PER_BATCH = 5_000

# By default Spark ignores files more than a week older than the newest one, which could skip files copied in late.
MAX_FILE_AGE = "36500d"

# By default Spark launches one task per file in a batch just to look up its size.
LISTING_PARALLELISM_SETTING = "spark.sql.sources.parallelPartitionDiscovery.parallelism"


class StreamingJob(ABC):
    """Streams the source tables in ``data_dir`` and stores its output tables and checkpoint under ``output_root``.

    If ``redact`` is set, the job drops or masks the same PII as its batch counterpart.
    """

    output_mode = "append"
    default_settings: Mapping[str, str] = {}

    def __init__(
        self,
        spark: SparkSession,
        data_dir: str,
        output_root: str,
        files_per_batch: int = FILES_PER_BATCH,
        redact: bool = False,
    ):
        self.spark = spark
        self.data_dir = data_dir
        self.output_root = output_root
        self.files_per_batch = files_per_batch
        self.redact = redact
        self.stream = self.declare()

    @abstractmethod
    def declare(self) -> DataFrame:
        """Declare the job's output tables and return its streaming DataFrame."""

    @abstractmethod
    def apply(self, batch_df: DataFrame, batch_id: int) -> None:
        """Apply one micro-batch to the output tables. Must be idempotent."""

    @abstractmethod
    def result(self) -> DataFrame:
        """Read the job's latest committed result."""

    def start(self, interval: str | None = None) -> StreamingQuery:
        """Start the query, triggering every ``interval`` (e.g. "5 minutes"). If omitted, stop once caught up."""
        trigger = {"processingTime": interval} if interval else {"availableNow": True}
        writer = (
            self.stream.writeStream.outputMode(self.output_mode)
            .option("checkpointLocation", join_path(self.output_root, "checkpoint"))
            .trigger(**trigger)
            .foreachBatch(self.apply)
        )
        # The query copies the session config when it starts.
        with with_defaults(self.spark, self.default_settings):
            return writer.start()

    def catch_up(self) -> DataFrame:
        """Process every file that has arrived since the last run and return the result."""
        # The file source reads this session's config, not the query's copy, so keep it set until the query ends.
        with with_defaults(
            self.spark,
            {
                LISTING_PARALLELISM_SETTING: str(
                    self.spark.sparkContext.defaultParallelism
                )
            },
        ):
            self.start().awaitTermination()
        return self.result()

    def feed(self, name: str) -> DataFrame:
        """Read a source table as a stream with its declared schema."""
        # The braces turn the path into a glob, which can match either a single file or a directory.
        return (
            self.reader()
            .schema(TABLE_SCHEMAS[name])
            .parquet(join_path(self.data_dir, f"{{{name}.parquet}}"))
        )

    def reader(self) -> DataStreamReader:
        """Return a stream reader that accepts files of any age and limits the number of files per micro-batch."""
        return self.spark.readStream.options(
            maxFilesPerTrigger=self.files_per_batch, maxFileAge=MAX_FILE_AGE
        )

    def table(self, name: str, schema: StructType, **options) -> VersionedTable:
        """Return the named output table. ``options`` are passed to ``VersionedTable``."""
        return VersionedTable(
            self.spark, join_path(self.output_root, name), schema, **options
        )
