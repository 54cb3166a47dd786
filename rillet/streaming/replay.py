"""Ranges of a table's arrival order, to land and stream one after the other.

The borders are approximate quantiles of the leading order column, computed by Spark.  Each
range can be written as any number of files; a stream that runs to its end after every
landed range takes the range as one micro-batch.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T


def range_bounds(df: DataFrame, column: str, parts: int) -> list[int]:
    """``parts - 1`` ascending cut points of ``column`` (as epoch microseconds or numbers)."""
    if parts <= 1:
        return []
    dtype = df.schema[column].dataType
    num = F.unix_micros(column) if isinstance(dtype, T.TimestampType) else F.col(column).cast("double")
    probs = [i / parts for i in range(1, parts)]
    cuts = df.select(num.alias("_k")).stat.approxQuantile("_k", probs, 0.001)
    return sorted({int(c) for c in cuts})


def _key(df: DataFrame, column: str):
    dtype = df.schema[column].dataType
    return F.unix_micros(column) if isinstance(dtype, T.TimestampType) else F.col(column)


def range_of(df: DataFrame, column: str, lo: int | None, hi: int | None):
    """Rows of the range ``[lo, hi)`` of ``column`` (nulls belong to the first range)."""
    key = _key(df, column)
    cond = F.lit(True)
    if lo is not None:
        cond = cond & (key >= F.lit(lo))
    if hi is not None:
        cond = cond & (key < F.lit(hi))
    if lo is None:
        cond = cond | F.col(column).isNull()
    return df.filter(cond)


def range_index(df: DataFrame, column: str, cuts: list[int]):
    """The 0-based range of each row under ``cuts`` (nulls in range 0)."""
    key = _key(df, column)
    idx = F.lit(0)
    for c in cuts:
        idx = idx + F.when(key >= F.lit(c), 1).otherwise(0)
    return F.when(F.col(column).isNull(), F.lit(0)).otherwise(idx)


def read_stream(spark: SparkSession, path: str, schema: T.StructType, files_per_trigger: int | None = None) -> DataFrame:
    """A file stream over ``path`` under a declared schema; a trigger takes all new files.

    ``files_per_trigger`` limits that, oldest files first.  Use it only where files hold
    successive times, or a watermark delay as long as their times overlap.
    """
    reader = spark.readStream.schema(schema)
    if files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", files_per_trigger)
    return reader.parquet(path)
