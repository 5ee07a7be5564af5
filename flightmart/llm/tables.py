"""DataFrame helpers shared by the corpus operators: materialization, row keys and bounded sampling."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from flightmart.session import with_defaults
from flightmart.sources.scratch import materialize

PAYLOAD = "carried"

# Without this, Spark keeps unused shuffle files until garbage collection triggers their cleanup.
EAGER_SHUFFLE_CLEANUP = {
    "spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true"
}


def store(df: DataFrame) -> DataFrame:
    """Materialize a DataFrame to shared storage so it survives executor loss, and clean up its shuffle files."""
    with with_defaults(df.sparkSession, EAGER_SHUFFLE_CLEANUP):
        return materialize(df)


def materialize_with_row_ids(df: DataFrame) -> DataFrame:
    """Add a ``row`` id that is unique even across duplicate rows, and materialize the result to keep ids stable."""
    return store(df.withColumn("row", F.monotonically_increasing_id()))


def payload_struct(df: DataFrame, *excluded_cols: str) -> Column:
    """Pack all columns except ``excluded_cols`` into a struct to avoid name collisions with intermediate columns."""
    quoted_cols = [
        "`" + name.replace("`", "``") + "`" for name in df.drop(*excluded_cols).columns
    ]
    return F.struct(*quoted_cols).alias(PAYLOAD)


def text_or_empty() -> Column:
    """Return the ``text`` column with nulls replaced by an empty string."""
    return F.coalesce("text", F.lit(""))


def text_digest() -> Column:
    """Return the SHA-256 digest of the text, truncated to 128 bits."""
    return F.unhex(F.substring(F.sha2(text_or_empty(), 256), 1, 32))


def document_key() -> Column:
    """Build a join key from ``doc_id`` and the text digest. Unlike the id alone, it handles duplicate and null ids."""
    return F.struct("doc_id", text_digest().alias("digest")).alias("document")


def bounded_sample(df: DataFrame, max_rows: int, *hash_cols: str) -> DataFrame:
    """Return a deterministic, hash-based sample of at most ``max_rows`` rows.

    Each task filters its rows first, so few reach the global sort and limit.
    """
    bucket = F.pmod(F.xxhash64(*hash_cols), F.lit(max(df.count(), 1)))
    return (
        df.filter(bucket < 2 * max_rows + 20)
        .orderBy(bucket, *hash_cols)
        .limit(max_rows)
    )
