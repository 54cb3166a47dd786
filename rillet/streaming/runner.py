"""Running streaming queries: checkpointed sinks, bounded runs and end-of-input punctuation.

A bounded replay of a table runs with ``trigger(availableNow=True)``: Spark reads every
file present at start in as many micro-batches as ``maxFilesPerTrigger`` gives, then runs
one more batch without data when the watermark moved, and stops.  Windows and keyed state
close only when the watermark passes them, so a replay ends with a *punctuation* row whose
event time is ``END_OF_INPUT``: it moves the watermark past everything, and every stream
operator here ignores it otherwise (its key and values are null).  This is the batch-end
watermark a bounded source emits.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Callable
from dataclasses import dataclass, replace

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from rillet.session import path_exists

END_OF_INPUT = dt.datetime(2200, 1, 1, tzinfo=dt.timezone.utc)


def end_of_input(time: str = "ts") -> F.Column:
    return F.col(time) >= F.lit(END_OF_INPUT)


def punctuation_row(spark: SparkSession, schema: T.StructType, time_cols: list[str]) -> DataFrame:
    """One row of ``schema`` with ``time_cols`` at ``END_OF_INPUT`` and every other field null."""
    values = tuple(END_OF_INPUT if f.name in time_cols else None for f in schema.fields)
    return spark.createDataFrame([values], schema)


@dataclass(frozen=True)
class Landed:
    """A stream whose micro-batches first go through ``land(batch, batch_id, folder)``.

    ``land`` leaves the rows to emit, of ``schema``, in ``<folder>/<batch_id>/out`` in one step, and
    changes nothing if it runs again after that.  These folders are then read as a stream of their own.
    ``run_to_sink`` and ``run_foreach_batch`` take it like any streaming DataFrame; both queries have
    their checkpoints, and ``land`` its folder, below the given checkpoint.
    """

    source: DataFrame
    land: Callable[[DataFrame, int, str], None]
    schema: T.StructType
    columns: tuple[Column | str, ...] = ("*",)

    def select(self, *columns: Column | str) -> Landed:
        if self.columns != ("*",):
            raise ValueError("the columns are selected already")
        return replace(self, columns=columns)

    def start(self, checkpoint: str, trigger: dict | None) -> DataFrame:
        """Start landing micro-batches (with no ``trigger``, drain and stop); the landed rows as a stream."""
        spark, folder = self.source.sparkSession, f"{checkpoint}/landed"
        if not path_exists(spark, f"{folder}/none/out"):
            spark.createDataFrame([], self.schema).write.parquet(f"{folder}/none/out")
        run_foreach_batch(self.source, lambda batch, i: self.land(batch, i, folder), f"{checkpoint}/landing", trigger=trigger)
        return spark.readStream.schema(self.schema).parquet(f"{folder}/*/out").select(*self.columns)


def run_to_sink(df: DataFrame | Landed, path: str, checkpoint: str, output_mode: str = "append", fmt: str = "parquet",
                trigger: dict | None = None, query_name: str | None = None):
    """Start ``df`` into a file sink with a checkpoint; with no ``trigger``, drain and stop.

    The file sink commits each micro-batch once (its log lives next to the data), so a
    restart on the same checkpoint neither loses nor repeats a batch.
    """
    if isinstance(df, Landed):
        df, checkpoint = df.start(checkpoint, trigger), f"{checkpoint}/emitting"
    w = (df.writeStream.format(fmt).option("path", path).option("checkpointLocation", checkpoint)
         .outputMode(output_mode))
    if query_name:
        w = w.queryName(query_name)
    w = w.trigger(**(trigger or {"availableNow": True}))
    q = w.start()
    if not trigger:
        q.awaitTermination()
        if q.exception() is not None:
            raise q.exception()
    return q


def run_foreach_batch(df: DataFrame | Landed, fn: Callable[[DataFrame, int], None], checkpoint: str,
                      output_mode: str = "append", trigger: dict | None = None, query_name: str | None = None):
    """Run ``fn(batch_df, batch_id)`` per micro-batch; with no ``trigger``, drain and stop.

    ``fn`` must be idempotent per ``batch_id``: after a failure the last batch runs again.
    """
    if isinstance(df, Landed):
        df, checkpoint = df.start(checkpoint, trigger), f"{checkpoint}/emitting"
    w = df.writeStream.foreachBatch(fn).option("checkpointLocation", checkpoint).outputMode(output_mode)
    if query_name:
        w = w.queryName(query_name)
    w = w.trigger(**(trigger or {"availableNow": True}))
    q = w.start()
    if not trigger:
        q.awaitTermination()
        if q.exception() is not None:
            raise q.exception()
    return q


CHECKPOINT_INTERVAL = "10 seconds"


def with_arrival_time(df: DataFrame, column: str = "arrival_ts") -> DataFrame:
    """Stamp each row with the processing time of its micro-batch (one instant per batch).

    Prefer a time stamped at ingest when the source has one: rows of one batch share
    this instant, so a START and an END in one batch would be 0 ms apart.
    """
    return df.withColumn(column, F.current_timestamp())


def with_event_time(df: DataFrame, time: str, delay: str = "5 seconds") -> DataFrame:
    """Make ``time`` an event-time column with a watermark ``delay`` behind the latest time.

    A ``timestamp_ntz`` or string column is read as UTC first; windows whose end the
    watermark has passed are closed, and their late rows dropped.
    """
    t = F.col(time)
    dtype = df.schema[time].dataType
    if isinstance(dtype, T.TimestampNTZType):
        t = F.concat(t.cast("string"), F.lit("Z")).cast("timestamp")
    elif isinstance(dtype, T.StringType):
        t = F.to_timestamp(F.concat(t, F.lit("Z")), "yyyy-MM-dd HH:mm:ss[.SSS]X")
    return df.withColumn(time, t).withWatermark(time, delay)


def start_checkpointed(df: DataFrame, path: str, checkpoint: str, interval: str = CHECKPOINT_INTERVAL,
                       output_mode: str = "append", fmt: str = "parquet"):
    """Start ``df`` into a file sink, one checkpointed micro-batch every ``interval``.

    Each batch commits once to the sink and the checkpoint, so stopping the query (or
    losing it) and starting it again on the same ``checkpoint`` resumes after the last
    committed batch, without losing or repeating output.
    """
    return run_to_sink(df, path, checkpoint, output_mode, fmt, trigger={"processingTime": interval})
