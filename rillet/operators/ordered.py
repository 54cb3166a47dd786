"""Skew-safe building blocks for per-key ordered logic: running totals, previous row, sessions.

A window partitioned by key puts all rows of a key into one task, so one account holding a
third of the data would run in a single task.  These helpers split only the *hot* keys
(those holding more than ``rows_per_bucket`` rows) into event-time buckets of about equally
many rows, run the window inside each ``(key, bucket)``, and repair the bucket boundaries from a small per-bucket
summary:

* running totals add the sum of all earlier buckets of the key;
* the previous row of a bucket's first row is the last row of the key's previous bucket;
* sessions that touch a bucket boundary are merged with their neighbours.

The hot-key table holds at most ``max_hot_keys`` rows (a key is hot only when it holds more
than ``total_rows / max_hot_keys`` rows), so it is broadcast with a proven bound.  The
boundary summaries are joined after the window on the window's own partitioning, so only
the small side moves.  Without keys (a global order) the whole input is one key and is
split the same way.
"""

from __future__ import annotations

import math
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from rillet.functions.time import duration_micros

DEFAULT_ROWS_PER_BUCKET = 200_000
DEFAULT_MAX_HOT_KEYS = 100_000

BUCKET = "_bucket"
#: The borders of a row's bucket, as longs: null at a key's ends and for keys that are not split.
LOW, HIGH = "_low", "_high"
#: Most buckets one split makes of one key; a power of two.
MOST_BUCKETS = 1024


@dataclass(frozen=True)
class Bucketed:
    df: DataFrame  # input plus BUCKET, LOW and HIGH
    split: bool  # whether any key was split

    def of_split_keys(self) -> DataFrame:
        return self.df.filter(F.col(LOW).isNotNull() | F.col(HIGH).isNotNull())


def _as_long(df: DataFrame, column: str) -> Column:
    """An order column as a long: epoch microseconds for times, the value for numbers."""
    if isinstance(df.schema[column].dataType, (T.TimestampType, T.TimestampNTZType)):
        return F.unix_micros(F.col(column).cast("timestamp"))
    return F.col(column).cast("long")


def with_buckets(df: DataFrame, keys: list[str], time: str,
                 rows_per_bucket: int = DEFAULT_ROWS_PER_BUCKET,
                 max_hot_keys: int = DEFAULT_MAX_HOT_KEYS) -> Bucketed:
    """Add an event-time bucket that splits each hot key into pieces of about
    ``rows_per_bucket`` rows; keys that are not hot get bucket 0.

    The borders are quantiles of the key's own times, so neither a burst nor a stray date
    fills one bucket; rows of one instant stay together.  Null times count as earliest.
    A key of more than ``MOST_BUCKETS`` pieces is split twice: its buckets are split again.
    Runs one small aggregation job to find the hot keys.
    """
    per_key = df.groupBy(*keys).agg(F.count(F.lit(1)).alias("_n"))
    summary = per_key.agg(F.sum("_n").alias("rows"), F.max("_n").alias("hottest")).first()
    total = int(summary["rows"] or 0)
    threshold = max(int(rows_per_bucket), math.ceil(total / max_hot_keys))
    parts = math.ceil(int(summary["hottest"] or 0) / threshold)
    none = F.lit(None).cast("long")
    whole = df.withColumns({BUCKET: F.lit(0).cast("long"), LOW: none, HIGH: none})
    if parts <= 1:
        return Bucketed(whole, False)
    split = _split(whole, keys, _as_long(df, time), threshold, min(MOST_BUCKETS, parts))
    if parts > MOST_BUCKETS:
        # Twice the pieces needed, as the first borders are approximate and some buckets are larger.
        again = min(MOST_BUCKETS, 2 * math.ceil(parts / MOST_BUCKETS))
        split = _split(split, [*keys, BUCKET], _as_long(df, time), threshold, again)
    return Bucketed(split, True)


def _split(df: DataFrame, groups: list[str], t_us: Column, threshold: int, parts: int) -> DataFrame:
    """Split every group of more than ``threshold`` rows at quantiles of its times into up to ``parts`` buckets.

    The table of borders is broadcast: it has at most one border per ``threshold`` rows of ``df``
    (two in the second split), so at most twice ``max_hot_keys``.
    """
    cuts = "_cuts"
    quantiles = F.percentile_approx(t_us, [i / parts for i in range(1, parts)], 100 * parts)
    if groups:
        hot = F.broadcast(df.groupBy(*groups).agg(F.count(F.lit(1)).alias("_n")).filter(F.col("_n") > threshold))
        # Groups of fewer rows keep every n-th border only.
        every = F.greatest(F.lit(1), F.floor(F.lit(parts) * threshold / F.first("_n")))
        borders = df.join(hot, groups).groupBy(*groups).agg(quantiles.alias("_q"), every.alias("_every")).select(
            *groups, F.array_distinct(F.filter("_q", lambda _, i: (i + 1) % F.col("_every") == 0)).alias(cuts))
        joined = df.join(F.broadcast(borders), groups, "left")
    else:
        found = df.agg(quantiles).first()[0] or []
        joined = df.withColumn(cuts, F.lit(sorted(set(found))).cast("array<bigint>"))
    part = F.coalesce(borders_passed(F.col(cuts), t_us), F.lit(0))
    return joined.withColumn("_part", part.cast("int")).withColumns({
        BUCKET: F.col(BUCKET) * MOST_BUCKETS + F.col("_part"),
        LOW: F.coalesce(F.get(cuts, F.col("_part") - 1), LOW),
        HIGH: F.coalesce(F.get(cuts, "_part"), HIGH)}).drop(cuts, "_part")


def borders_passed(cuts: Column, t_us: Column) -> Column:
    """How many of the ascending ``cuts``, fewer than ``MOST_BUCKETS``, are at or before a time, by binary search."""
    steps = F.lit([MOST_BUCKETS >> i for i in range(1, MOST_BUCKETS.bit_length())])
    further = lambda at, step: F.when(F.get(cuts, at + step - 1) <= t_us, at + step).otherwise(at)
    return F.when(cuts.isNotNull(), F.aggregate(steps, F.lit(0), further))


def _order_cols(order_by: list[str]) -> list[Column]:
    return [F.col(c).asc() for c in order_by]


def _per_key(keys: list[str]):
    return Window.partitionBy(*keys) if keys else Window.partitionBy(F.lit(0))


def running_total(df: DataFrame, keys: list[str], order_by: list[str], value: str,
                  out: str = "running_total", rows_per_bucket: int = DEFAULT_ROWS_PER_BUCKET) -> DataFrame:
    """Add ``out`` = sum of ``value`` over this row and all earlier rows of its key.

    ``order_by[0]`` must be the event time; rows equal in all of ``order_by`` are copies.
    """
    b = with_buckets(df, keys, order_by[0], rows_per_bucket)
    w = (Window.partitionBy(*keys, BUCKET).orderBy(*_order_cols(order_by))
         .rowsBetween(Window.unboundedPreceding, Window.currentRow))
    local = b.df.withColumn("_local", F.sum(value).over(w))
    if not b.split:
        return local.withColumn(out, F.col("_local")).drop("_local", BUCKET, LOW, HIGH)
    totals = b.of_split_keys().groupBy(*keys, BUCKET).agg(F.sum(value).alias("_bt"))
    before = _per_key(keys).orderBy(BUCKET).rowsBetween(Window.unboundedPreceding, -1)
    carry = totals.select(*keys, BUCKET, F.sum("_bt").over(before).alias("_carry"))
    return (
        local.join(carry, [*keys, BUCKET], "left")
        .withColumn(out, F.col("_local") + F.coalesce(F.col("_carry"), F.lit(0)))
        .drop("_local", "_carry", BUCKET, LOW, HIGH)
    )


def running_max_before(df: DataFrame, order_by: list[str], value: str, out: str,
                       rows_per_bucket: int = DEFAULT_ROWS_PER_BUCKET) -> DataFrame:
    """Add ``out`` = max of ``value`` over all rows strictly before this one, in one global
    order (nulls ignored; null when there is none)."""
    b = with_buckets(df, [], order_by[0], rows_per_bucket)
    w = (Window.partitionBy(BUCKET).orderBy(*_order_cols(order_by))
         .rowsBetween(Window.unboundedPreceding, -1))
    local = b.df.withColumn("_local", F.max(value).over(w))
    if not b.split:
        return local.withColumn(out, F.col("_local")).drop("_local", BUCKET, LOW, HIGH)
    tops = b.df.groupBy(BUCKET).agg(F.max(value).alias("_bm"))
    before = _per_key([]).orderBy(BUCKET).rowsBetween(Window.unboundedPreceding, -1)
    carry = tops.select(BUCKET, F.max("_bm").over(before).alias("_carry"))
    return (
        local.join(carry, [BUCKET], "left")
        .withColumn(out, F.greatest(F.col("_local"), F.col("_carry")))
        .drop("_local", "_carry", BUCKET, LOW, HIGH)
    )


def with_previous(df: DataFrame, keys: list[str], order_by: list[str], cols: list[str],
                  prefix: str = "prev_", rows_per_bucket: int = DEFAULT_ROWS_PER_BUCKET) -> DataFrame:
    """Add ``prefix + c`` for each ``c`` in ``cols``: the value in the row directly before
    this one within its key, in ``order_by`` order (null for a key's first row).

    ``order_by`` are column names, ascending, the first being the event time.
    """
    b = with_buckets(df, keys, order_by[0], rows_per_bucket)
    w = Window.partitionBy(*keys, BUCKET).orderBy(*_order_cols(order_by))
    local = b.df.select(
        "*",
        *[F.lag(c).over(w).alias(prefix + c) for c in cols],
        F.lag(F.lit(True)).over(w).isNull().alias("_first"),
    )
    if not b.split:
        return local.drop("_first", BUCKET, LOW, HIGH)
    fields = list(dict.fromkeys([*order_by, *cols]))
    last = (b.of_split_keys().groupBy(*keys, BUCKET)
            .agg(F.max(F.struct(*fields)).alias("_last")))
    carry = last.select(
        *keys, BUCKET, F.lag("_last").over(_per_key(keys).orderBy(BUCKET)).alias("_carry")
    )
    joined = local.join(carry, [*keys, BUCKET], "left")
    return joined.select(
        *[c for c in local.columns if c not in {"_first", BUCKET, LOW, HIGH, *[prefix + x for x in cols]}],
        *[F.when(F.col("_first"), F.col("_carry")[c]).otherwise(F.col(prefix + c)).alias(prefix + c) for c in cols],
    )


def sessions(df: DataFrame, keys: list[str], time: str, gap: str,
             rows_per_bucket: int = DEFAULT_ROWS_PER_BUCKET) -> DataFrame:
    """Event-time sessions per key: ``*keys, session_start, session_end, count``.

    A session is a maximal run of rows each at most ``gap`` after the previous one; it ends
    ``gap`` after its last row.  Hot keys are sessionised per time bucket with Spark's
    ``session_window``; sessions touching a bucket boundary are then merged.
    """
    gap_us = duration_micros(gap)
    b = with_buckets(df, keys, time, rows_per_bucket)
    s = (
        b.df.groupBy(*keys, BUCKET, F.session_window(time, gap).alias("_s"))
        .agg(F.count(F.lit(1)).alias("count"), F.first(LOW).alias(LOW), F.first(HIGH).alias(HIGH))
        .select(*keys, LOW, HIGH, F.col("_s.start").alias("session_start"),
                F.col("_s.end").alias("session_end"), "count")
    )
    out_cols = [*keys, "session_start", "session_end", "count"]
    if not b.split:
        return s.select(*out_cols)
    touches = F.coalesce(F.unix_micros("session_start") < F.col(LOW) + F.lit(gap_us), F.lit(False)) | F.coalesce(
        F.unix_micros("session_end") >= F.col(HIGH), F.lit(False))
    # A filter on the session window alone would be pushed below the session merge, and
    # would then drop single rows before they are merged; tying it to the count keeps it
    # above the aggregate.
    touches = F.when(F.col("count") > 0, touches).otherwise(F.lit(False))
    s = s.withColumn("_touch", touches)
    inner = s.filter(~F.col("_touch")).select(*out_cols)
    edge = s.filter(F.col("_touch"))
    earlier = _per_key(keys).orderBy("session_start").rowsBetween(Window.unboundedPreceding, -1)
    upto = _per_key(keys).orderBy("session_start").rowsBetween(Window.unboundedPreceding, 0)
    edge = edge.withColumn(
        "_new", F.coalesce(F.col("session_start") > F.max("session_end").over(earlier), F.lit(True)).cast("int")
    ).withColumn("_island", F.sum("_new").over(upto))
    merged = edge.groupBy(*keys, "_island").agg(
        F.min("session_start").alias("session_start"),
        F.max("session_end").alias("session_end"),
        F.sum("count").alias("count"),
    ).select(*out_cols)
    return inner.unionByName(merged)
