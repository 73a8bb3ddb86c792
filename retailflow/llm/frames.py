"""Shared DataFrame helpers for the corpus operators."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from retailflow.functions.columns import ColumnOrName, as_column
from retailflow.session import tune_shuffles

BROADCAST_BYTES = 32 << 20
# Estimated size of a broadcast row holding a digest and a few numeric columns.
DIGEST_ROW_BYTES = 96


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read a Parquet table, such as `documents` or `pages`, from a corpus folder."""
    tune_shuffles(spark)
    return spark.read.parquet(f"{folder}/{name}.parquet")


def text_or_empty(text: ColumnOrName) -> Column:
    """Clean text for all operators: null becomes an empty string, invalid UTF-8 becomes U+FFFD."""
    return F.make_valid_utf8(F.coalesce(as_column(text).cast("string"), F.lit("")))


def text_digest() -> Column:
    """Return the SHA-256 `digest` of the `text` column, for use as a join or grouping key."""
    return F.unhex(F.sha2(text_or_empty("text"), 256)).alias("digest")


def broadcast_if_small(rows: DataFrame, count: int, row_bytes: int) -> DataFrame:
    """Add a broadcast hint if `count` fixed-size rows fit the limit. Otherwise a join shuffles."""
    return F.broadcast(rows) if count * row_bytes <= BROADCAST_BYTES else rows
