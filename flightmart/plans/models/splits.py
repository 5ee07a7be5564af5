"""Deterministic train/test split."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from flightmart.schemas import ROW_ID

TRAIN = "train"
TEST = "test"
UNLABELED = "unlabeled"
TEST_EVERY = 7


def with_split(df: DataFrame, label_col: str) -> DataFrame:
    """Add a ``split`` column. Labeled rows are split by ``row_id`` alone, so reruns and task retries are consistent."""
    is_test = F.col(ROW_ID) % TEST_EVERY == 0
    return df.withColumn(
        "split",
        F.when(F.isnull(label_col), UNLABELED).when(is_test, TEST).otherwise(TRAIN),
    )


def training_rows(df: DataFrame) -> DataFrame:
    """Return the rows in the training split."""
    return df.filter(F.col("split") == TRAIN)
