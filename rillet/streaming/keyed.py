"""Keyed stateful stream processing with rows handled in event-time order.

Rows may arrive after later-timed rows of their key.  ``in_order`` therefore keeps them until the
watermark (the latest time seen minus a delay) has passed them; then no earlier row counts any more,
and all rows passed are worked on together, with what was kept of the rows before.  Each micro-batch
leaves its waiting rows and kept state in a folder below the stream's checkpoint, published in one
step with its output, so a restart goes on from there and repeats nothing.

The work is a batch job: Spark sorts and shuffles the rows, and one key's rows need not fit in
memory.  Operators written as window functions also split keys that hold many rows
(``rillet.operators.ordered``); ``process_keyed`` runs any Python step over each key's rows.

The state of all keys is read and written once per micro-batch, so triggers should be far enough
apart for each to bring more than a few rows.
"""

from __future__ import annotations

import itertools
import pickle
from collections.abc import Callable, Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.pandas.types import to_arrow_schema

from rillet.functions.time import duration_micros
from rillet.session import fresh_name, path_exists, publish_dir, remove_dir, ship_package
from rillet.streaming.runner import Landed

TIME_US = "_t_us"
#: True in rows that an earlier micro-batch kept, false in those that are new.
KEPT = "_kept"
STATE = "_state"
LATEST = T.StructType([T.StructField("input", T.IntegerType()), T.StructField("latest", T.LongType())])


def in_order(df: DataFrame, time: str, delay: str, relevant: Column, schema: T.StructType,
             work: Callable[[DataFrame, int, str], tuple[DataFrame, DataFrame]], inputs: dict[int, Column] | None = None,
             due: Column | None = None) -> Landed:
    """Hand the rows of the stream ``df`` to ``work`` once the watermark on ``time`` has passed them.

    ``work(rows, passed, folder) -> (out, kept)`` sees the rows passed by this micro-batch and those it
    kept before, marked in ``KEPT``, and returns the rows to emit, of ``schema``, and the rows to keep, with
    the columns of ``df``.  ``passed`` is the watermark in epoch microseconds; ``folder`` is for its own use.
    ``relevant`` selects the rows that matter; the others only move the watermark, as do null times nothing.
    ``inputs`` tells by number which rows belong to which of several inputs: each then has a watermark of its
    own, and the slowest counts.
    ``due`` is the time that the watermark must pass before a row is handed on, if not the row's own ``time``;
    a row is late only if the watermark had passed that.
    """
    delay_us, columns = duration_micros(delay), df.columns
    due = F.col(time) if due is None else due
    inputs = inputs or {0: F.lit(True)}
    number = F.coalesce(*[F.when(belongs, i) for i, belongs in inputs.items()])
    own: set[str] = set()

    def watermark(latest: dict[int, int]) -> int | None:
        return min(latest.values()) - delay_us if len(latest) == len(inputs) else None

    def land(batch: DataFrame, batch_id: int, folder: str) -> None:
        spark = batch.sparkSession
        published, previous = (f"{folder}/{i:010d}" for i in (batch_id, batch_id - 1))
        if path_exists(spark, published):
            return
        scratch = f"{folder}-unpublished/{fresh_name('batch')}"
        written = f"{scratch}/published"
        # A source may give other rows when read again, so the batch is read once.
        batch.write.parquet(f"{scratch}/arrived")
        arrived = spark.read.schema(df.schema).parquet(f"{scratch}/arrived")
        before = {r.input: r.latest for r in spark.read.schema(LATEST).parquet(f"{previous}/latest").collect()} if batch_id else {}
        seen = arrived.groupBy(number.alias("input")).agg(F.max(F.unix_micros(time)).alias("latest")).filter("latest is not null").collect()
        latest = before | {r.input: max(r.latest, before.get(r.input, r.latest)) for r in seen}
        spark.createDataFrame(list(latest.items()), LATEST).coalesce(1).write.parquet(f"{written}/latest")

        done, passed = watermark(before), watermark(latest)
        rows = arrived.filter(relevant & F.col(time).isNotNull())
        if done is not None:
            rows = rows.filter(due > F.timestamp_micros(F.lit(done)))
        if batch_id:
            rows = rows.unionByName(spark.read.schema(df.schema).parquet(f"{previous}/waiting"))
        ready = F.lit(False) if passed is None else due <= F.timestamp_micros(F.lit(passed))
        rows.filter(~ready).write.parquet(f"{written}/waiting")
        rows = rows.filter(ready).withColumn(KEPT, F.lit(False))
        if batch_id:
            rows = rows.unionByName(spark.read.schema(df.schema).parquet(f"{previous}/kept").withColumn(KEPT, F.lit(True)))
        out, kept = work(rows, passed if passed is not None else -(1 << 62), f"{scratch}/work")
        out.select(*schema.fieldNames()).write.parquet(f"{written}/out")
        kept.select(*columns).write.parquet(f"{written}/kept")
        publish_dir(spark, written, published)
        own.add(published)
        remove_dir(spark, scratch)
        if previous in own:
            for state in ("waiting", "kept"):
                remove_dir(spark, f"{previous}/{state}")

    return Landed(df, land, schema)


def last_rows(rows: DataFrame, key: str, order_by: list[str], columns: list[str]) -> DataFrame:
    """Each key's last row in the order of ``order_by``: ``key``, these and ``columns``."""
    fields = [*order_by, *columns]
    return rows.groupBy(key).agg(F.max(F.struct(*fields)).alias("_last")).select(key, *[F.col("_last")[c].alias(c) for c in fields])


def process_keyed(df: DataFrame, keys: list[str], time: str, order_by: list[str],
                  step: Callable, output_schema: T.StructType, delay: str,
                  expires: Callable | None = None, on_expiry: Callable | None = None,
                  relevant: Column | None = None, inputs: dict[int, Column] | None = None) -> Landed:
    """Apply ``step`` per key over rows in ``order_by`` order (``order_by[0]`` is ``time``).

    ``step(state, rows) -> (state, out)`` sees the next of the key's final rows in order (dicts, times as
    epoch microseconds in ``_t_us``) and returns the new state (any picklable value, or None to forget the
    key) and the output rows as dicts.  A key with many rows gets them in several calls.
    ``expires(state)`` returns the event time (epoch microseconds) after which the state has run out, or
    None; ``on_expiry(state)`` gives the output rows of a state that did.  States run out on event time,
    never on the wall clock, and without another row of the key, so a step can also report what did *not*
    happen.

    ``delay`` is the watermark delay on ``time``: the most a row may trail the latest
    event time seen and still be placed in order.  Rows with a null key or time are
    ignored, as are those that ``relevant`` refuses.  For ``inputs`` see ``in_order``.
    """
    ship_package(df.sparkSession)
    data = df.withColumn(STATE, F.lit(None).cast("binary"))
    for key in keys:
        relevant = F.col(key).isNotNull() if relevant is None else relevant & F.col(key).isNotNull()
    found = T.StructType([T.StructField("out", output_schema), T.StructField("key", T.StructType([df.schema[k] for k in keys])),
                          T.StructField(STATE, T.BinaryType())])
    arrow = to_arrow_schema(found)
    names = output_schema.fieldNames()

    def work(rows: DataFrame, passed: int, folder: str) -> tuple[DataFrame, DataFrame]:
        def finish(key: tuple, user) -> list[dict]:
            until = expires(user) if user is not None and expires is not None else None
            if until is not None and until < passed:
                return [{"out": r} for r in (on_expiry(user) if on_expiry is not None else [])]
            return [{"key": dict(zip(keys, key, strict=True)), STATE: pickle.dumps(user)}] if user is not None else []

        def feed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            current, user = None, None
            for batch in batches:
                out = []
                for key, group in itertools.groupby(batch.to_pylist(), lambda r: tuple(r[k] for k in keys)):
                    if key != current:
                        out += finish(current, user)
                        current, user = key, None
                    new = []
                    for r in group:
                        state = r.pop(STATE)
                        if state is None:
                            new.append(r)
                        else:
                            user = pickle.loads(state)
                    if new:
                        user, some = step(user, new)
                        out += [{"out": {c: r.get(c) for c in names}} for r in some]
                yield pa.RecordBatch.from_pylist(out, arrow)
            yield pa.RecordBatch.from_pylist(finish(current, user), arrow)

        columns = [c for c in df.columns if c != time]
        order = [F.col(KEPT).desc(), *[F.col(c) for c in order_by]]
        sorted_rows = rows.repartition(*keys).sortWithinPartitions(*keys, *order).select(*columns, F.unix_micros(time).alias(TIME_US), STATE)
        # Written once, as both the output and the states come from one pass over the rows.
        sorted_rows.mapInArrow(feed, found).write.parquet(folder)
        results = rows.sparkSession.read.schema(found).parquet(folder)
        states = results.filter(F.col(STATE).isNotNull()).select("key.*", STATE)
        rest = [F.lit(None).cast(f.dataType).alias(f.name) for f in df.schema if f.name not in keys]
        return results.filter("out is not null").select("out.*"), states.select(*keys, *rest, STATE)

    return in_order(data, time, delay, relevant, output_schema, work, inputs)
