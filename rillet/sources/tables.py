"""Schemas of the input tables and readers for a folder of Parquet tables.

Schemas are declared, never inferred: a stream needs them up front, and a batch read that
selects the declared columns lets the Parquet scan prune everything else.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

LINES = T.StructType(
    [
        T.StructField("line_id", T.LongType()),
        T.StructField("arrival_ts", T.TimestampType()),
        T.StructField("value", T.StringType()),
    ]
)

PAYMENTS = T.StructType(
    [
        T.StructField("seq", T.LongType()),
        T.StructField("account_id", T.LongType()),
        T.StructField("ts", T.TimestampType()),
        T.StructField("amount", T.DoubleType()),
    ]
)

SPEND_POLLS = T.StructType(
    [
        T.StructField("poll_id", T.LongType()),
        T.StructField("endpoint", T.StringType()),
        T.StructField("fetched_at", T.TimestampType()),
        T.StructField("status", T.IntegerType()),
        T.StructField("body", T.StringType()),
    ]
)

ACCOUNTS = T.StructType(
    [
        T.StructField("account_id", T.LongType()),
        T.StructField("display_name", T.StringType()),
        T.StructField("is_business", T.BooleanType()),
        T.StructField("tier", T.ShortType()),
        T.StructField("opened_on", T.DateType()),
        T.StructField("credit_limit", T.DecimalType(12, 2)),
        T.StructField("region", T.StringType()),
        T.StructField("updated_at", T.TimestampType()),
        T.StructField("tags", T.ArrayType(T.StringType())),
    ]
)

KEYWORD_UPDATES = T.StructType(
    [
        T.StructField("update_id", T.LongType()),
        T.StructField("arrival_ts", T.TimestampType()),
        T.StructField("seq", T.LongType()),
        T.StructField("keyword", T.StringType()),
    ]
)

# A spend transaction as the spend report reads it from a response body.
TRANSACTION = T.StructType(
    [
        T.StructField("account_id", T.LongType()),
        T.StructField("amount", T.LongType()),
        T.StructField("transaction_time", T.TimestampType()),
    ]
)

PAYMENT_ARRIVALS = T.StructType([T.StructField("seq", T.LongType()), T.StructField("arrived_at", T.TimestampType())])

SCHEMAS: dict[str, T.StructType] = {
    "text_lines": LINES,
    "click_lines": LINES,
    "marker_lines": LINES,
    "payments": PAYMENTS,
    "spend_polls": SPEND_POLLS,
    "accounts": ACCOUNTS,
    "keyword_updates": KEYWORD_UPDATES,
    "payment_arrivals": PAYMENT_ARRIVALS,
}


def table_path(tables_dir: str, name: str) -> str:
    return f"{tables_dir.rstrip('/')}/{name}.parquet"


def stream_path(path: str) -> str:
    """A path a file stream source accepts for ``path``.

    The stream source wants a folder or a pattern; a single Parquet file becomes a pattern
    that matches only that file.
    """
    head, _, name = path.rstrip("/").rpartition("/")
    if name.endswith(".parquet") and name and name[0] not in "[*?{":
        return f"{head}/[{name[0]}]{name[1:]}"
    return path


def read_table(spark: SparkSession, path: str, schema: T.StructType, streaming: bool = False,
               max_files_per_trigger: int | None = None) -> DataFrame:
    """Read a Parquet table under a declared schema, as a batch or as a stream.

    As a stream it is a replayable file source: with ``trigger(availableNow=True)`` it
    processes everything present at start and stops, and a checkpoint records which files
    were read, so a restart does not read them again.
    """
    if streaming:
        reader = spark.readStream.schema(schema)
        if max_files_per_trigger:
            reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
        return reader.parquet(stream_path(path))
    return spark.read.schema(schema).parquet(path)


def load(spark: SparkSession, tables_dir: str, name: str, streaming: bool = False) -> DataFrame:
    """One of the known tables from a folder of ``<name>.parquet`` tables."""
    return read_table(spark, table_path(tables_dir, name), SCHEMAS[name], streaming)


def read_lines(spark: SparkSession, path: str, streaming: bool = False, fmt: str = "parquet") -> DataFrame:
    """Raw lines as ``line_id, arrival_ts, value``, from a table or from plain text files.

    ``fmt="parquet"`` reads landed lines under the declared schema.  ``fmt="text"`` reads
    files in which only a newline ends a line; a line's arrival time is its file's modification time, and its
    id is unique (increasing within a file, not across files) in a batch and null in a
    stream, which has no numbers that would survive a restart.  Either way the result
    works as a batch table or, with ``streaming=True``, as a replayable stream.
    """
    if fmt == "parquet":
        return read_table(spark, path, LINES, streaming)
    if fmt != "text":
        raise ValueError("fmt must be 'parquet' or 'text'")
    reader = spark.readStream if streaming else spark.read
    raw = reader.format("text").option("lineSep", "\n").load(path)
    return raw.select(
        (F.lit(None).cast("long") if streaming else F.monotonically_increasing_id()).alias("line_id"),
        F.col("_metadata.file_modification_time").alias("arrival_ts"),
        F.col("value"),
    )
