"""Ordered per-key operators in batch form: running sums, fraud alerts, START/END durations.

Each is written as "the row directly before this one in key order", which Spark computes
with window functions.  The windows go through ``rillet.operators.ordered``, which splits
hot keys by event time so no key runs in one task.  Rows with a null key, time or value
are dropped first.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rillet.functions.time import duration_micros
from rillet.operators import ordered

FRAUD_SMALL = 1.0  # an amount below this is a small payment
FRAUD_LARGE = 500.0  # an amount above this, directly after a small one, alerts
FRAUD_WITHIN = "1 minute"  # time limit of the timed variant
DURATION_TIMEOUT = "4 hours"  # an open START expires after this


def running_sum(df: DataFrame, value: str, order_by: list[str], keys: list[str] = (),
                out: str = "running_total", rows_per_bucket: int = ordered.DEFAULT_ROWS_PER_BUCKET) -> DataFrame:
    """Cumulative sum of ``value`` after every row, per key (none: one global order).

    Rows with a null key, order column or value are dropped.  With no keys the total is a
    two-phase prefix sum over event-time buckets, not a one-task window.
    """
    keys = list(keys)
    kept = df.dropna(subset=[*keys, *order_by, value])
    return ordered.running_total(kept, keys, list(order_by), value, out, rows_per_bucket)


def _alerts(df: DataFrame, key: str, amount: str, time: str, seq: str, small: float, large: float,
            within: str | None, rows_per_bucket: int) -> DataFrame:
    kept = df.dropna(subset=[key, time, amount]).select(key, seq, time, amount)
    prev = ordered.with_previous(kept, [key], [time, seq], [seq, time, amount], "prev_", rows_per_bucket)
    cond = (F.col(amount) > F.lit(large)) & (F.col("prev_" + amount) < F.lit(small))
    if within is not None:
        limit = duration_micros(within)
        cond = cond & (F.unix_micros(time) - F.unix_micros("prev_" + time) <= F.lit(limit))
    return prev.filter(cond).select(key, seq, time, amount, "prev_" + seq, "prev_" + time, "prev_" + amount)


def fraud_alerts(df: DataFrame, key: str = "account_id", amount: str = "amount", time: str = "ts",
                 seq: str = "seq", small: float = FRAUD_SMALL, large: float = FRAUD_LARGE,
                 rows_per_bucket: int = ordered.DEFAULT_ROWS_PER_BUCKET) -> DataFrame:
    """Payments above ``large`` that directly follow one below ``small`` on the same key.

    Both bounds are strict; any row after a small one uses up the flag.  Returns
    ``key, seq, time, amount, prev_seq, prev_<time>, prev_<amount>``.
    """
    return _alerts(df, key, amount, time, seq, small, large, None, rows_per_bucket)


def timed_fraud_alerts(df: DataFrame, key: str = "account_id", amount: str = "amount", time: str = "ts",
                       seq: str = "seq", small: float = FRAUD_SMALL, large: float = FRAUD_LARGE,
                       within: str = FRAUD_WITHIN,
                       rows_per_bucket: int = ordered.DEFAULT_ROWS_PER_BUCKET) -> DataFrame:
    """``fraud_alerts`` where the small payment is at most ``within`` older (inclusive)."""
    return _alerts(df, key, amount, time, seq, small, large, within, rows_per_bucket)


def durations(markers: DataFrame, key: str = "key", marker: str = "marker", time: str = "arrival_ts",
              seq: str = "line_id", start: str = "START", end: str = "END", timeout: str | None = None,
              rows_per_bucket: int = ordered.DEFAULT_ROWS_PER_BUCKET) -> DataFrame:
    """Milliseconds from the latest ``start`` marker to the next ``end`` marker, per key.

    ``start`` sets or overwrites the open start; ``end`` emits and clears it; other
    markers and an ``end`` with no open start do nothing.  Markers compare exactly.  So an
    end emits exactly when the marker directly before it, among the start and end
    markers of its key, is a start.  With ``timeout`` an end emits only when its start is
    at most that old, and the start is used up either way.  Returns
    ``key, start_<seq>, end_<seq>, duration_ms``.
    """
    kept = markers.dropna(subset=[key, time]).filter(F.col(marker).isin(start, end)).select(key, seq, time, marker)
    prev = ordered.with_previous(kept, [key], [time, seq], [seq, time, marker], "prev_", rows_per_bucket)
    elapsed_us = F.unix_micros(time) - F.unix_micros("prev_" + time)
    cond = (F.col(marker) == end) & (F.col("prev_" + marker) == start)
    if timeout is not None:
        cond = cond & (elapsed_us <= F.lit(duration_micros(timeout)))
    return prev.filter(cond).select(
        key,
        F.col("prev_" + seq).alias("start_" + seq),
        F.col(seq).alias("end_" + seq),
        F.floor(elapsed_us / F.lit(1000)).cast("long").alias("duration_ms"),
    )


def followed_too_late(markers: DataFrame, timeout: str = DURATION_TIMEOUT, start: str = "START", end: str = "END",
                      rows_per_bucket: int = ordered.DEFAULT_ROWS_PER_BUCKET) -> DataFrame:
    """Starts whose key's next start or end came more than ``timeout`` later: ``key, start_line_id, started_at``."""
    kept = markers.dropna(subset=["key", "arrival_ts"]).filter(F.col("marker").isin(start, end)).select("key", "line_id", "arrival_ts", "marker")
    prev = ordered.with_previous(kept, ["key"], ["arrival_ts", "line_id"], ["line_id", "arrival_ts", "marker"], "prev_", rows_per_bucket)
    late = F.unix_micros("arrival_ts") - F.unix_micros("prev_arrival_ts") > duration_micros(timeout)
    return prev.filter((F.col("prev_marker") == start) & late).select(
        "key", F.col("prev_line_id").alias("start_line_id"), F.col("prev_arrival_ts").alias("started_at"))


def compare_fraud_limits(payments: DataFrame, small: list[float], large: list[float], within: str = FRAUD_WITHIN) -> DataFrame:
    """How many alerts each pair of limits would give: ``small, large, alerts, accounts, timed_alerts, timed_accounts``.

    A payment above ``large`` directly after one below ``small`` on its account alerts; timed
    alerts are those at most ``within`` after it.  One pass finds the pairs of neighbours that
    the widest limits flag; only these are compared with all limits.
    """
    rows = payments.filter(F.col("account_id").isNotNull() & F.col("ts").isNotNull() & F.col("amount").isNotNull())
    near = ordered.with_previous(rows.select("account_id", "ts", "seq", "amount"), ["account_id"], ["ts", "seq"], ["ts", "amount"]).filter(
        (F.col("amount") > min(large)) & (F.col("prev_amount") < max(small)))
    timed = F.unix_micros("ts") - F.unix_micros("prev_ts") <= duration_micros(within)
    pairs = payments.sparkSession.createDataFrame([(float(a), float(b)) for a in small for b in large], "small double, large double")
    limits = F.array(*[F.struct(F.lit(float(a)).alias("small"), F.lit(float(b)).alias("large")) for a in small for b in large])
    counts = near.select("account_id", timed.alias("timed"), F.inline(F.filter(
        limits, lambda x: (F.col("amount") > x.large) & (F.col("prev_amount") < x.small)))).groupBy("small", "large").agg(
        F.count("*").alias("alerts"), F.countDistinct("account_id").alias("accounts"), F.count_if(F.col("timed")).alias("timed_alerts"),
        F.countDistinct(F.when(F.col("timed"), F.col("account_id"))).alias("timed_accounts"))
    return pairs.join(counts, ["small", "large"], "left").na.fill(0)


def run_times(starts: DataFrame, ended: DataFrame, rows_per_bucket: int = ordered.DEFAULT_ROWS_PER_BUCKET) -> DataFrame:
    """Per key, how many runs ended and how long they took.

    ``starts`` has a row per run with its ``key``, ``ended`` the ``durations`` of those that ended.  Returns
    ``key, ended, unended, median_ms, p95_ms, max_ms``.  The percentiles are exact: runs are counted per
    duration, and the running totals of these counts split keys with many different durations.
    """
    counts = ended.groupBy("key", "duration_ms").agg(F.count("*").alias("runs"))
    reached = ordered.running_total(counts, ["key"], ["duration_ms"], "runs", "reached", rows_per_bucket)
    totals = counts.groupBy("key").agg(F.sum("runs").alias("ended"), F.max("duration_ms").alias("max_ms"))
    least = lambda percent: F.min(F.when(100 * F.col("reached") >= percent * F.col("ended"), F.col("duration_ms")))
    times = reached.join(totals, "key").groupBy("key", "ended", "max_ms").agg(least(50).alias("median_ms"), least(95).alias("p95_ms"))
    n = F.coalesce("ended", F.lit(0))
    return starts.groupBy("key").agg(F.count("*").alias("_runs")).join(times, "key", "left").select(
        "key", n.alias("ended"), (F.col("_runs") - n).alias("unended"), "median_ms", "p95_ms", "max_ms")


def alert_cases(payments: DataFrame, alerts: DataFrame) -> DataFrame:
    """Per account with fraud alerts, their number, times and sum, and what was paid since the first.

    ``account_id, alerts, first_alert_at, last_alert_at, alerted_amount, paid_since``.  Both sums count
    payments equal in ``seq`` once; ``paid_since`` includes the first alerting payment.
    """
    counted = alerts.groupBy("account_id", "seq", "ts", "amount").agg(F.count("*").alias("_n"))
    cases = counted.groupBy("account_id").agg(
        F.sum("_n").alias("alerts"), F.min("ts").alias("first_alert_at"), F.max("ts").alias("last_alert_at"),
        F.sum("amount").alias("alerted_amount"), F.min(F.struct("ts", "seq")).alias("_first"))
    once = payments.dropna(subset=["account_id", "ts", "amount"]).dropDuplicates(["seq"]).select("account_id", "ts", "seq", "amount")
    since = once.join(cases.select("account_id", "_first"), "account_id").filter(F.struct("ts", "seq") >= F.col("_first"))
    return cases.join(since.groupBy("account_id").agg(F.sum("amount").alias("paid_since")), "account_id").drop("_first")
