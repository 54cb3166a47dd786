"""The hourly spend report: decode polled JSON transactions and sum them per account-hour."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rillet.functions import json_codec
from rillet.functions.time import duration_micros, floor_hour, floor_to
from rillet.operators import ordered
from rillet.sources.tables import TRANSACTION

REPORT_WINDOW = "1 hour"
WATERMARK_DELAY = "5 seconds"


def decode_transactions(polls: DataFrame, body: str = "body", keep: tuple[str, ...] = ("poll_id", "fetched_at")) -> DataFrame:
    """One typed transaction per decodable body: ``*keep, account_id, amount, transaction_time``.

    Status is not checked; an undecodable body gives no row; a repeated body gives a
    repeated row.  See ``rillet.functions.json_codec.decode`` for the conversion rules.
    """
    d = json_codec.decode(polls.select(*dict.fromkeys([*keep, body])), body, TRANSACTION)
    return d.select(*keep, json_codec.rows_where(
        F.col(json_codec.OK), *[F.col(f"_field_{f.name}").alias(f.name) for f in TRANSACTION.fields]))


def poll_quarantine(polls: DataFrame, body: str = "body", keep: tuple[str, ...] = ("poll_id", "status")) -> DataFrame:
    """Polls whose body gives no transaction, with a reason: ``*keep, reason``.

    reason is ``no_body`` (null or empty), ``bad_json``, ``not_object`` or ``bad_value``.
    Every poll is either decoded by ``decode_transactions`` or listed here.
    """
    d = json_codec.decode(polls.select(*dict.fromkeys([*keep, body])), body, TRANSACTION)
    return d.select(*keep, json_codec.rows_where(~F.col(json_codec.OK), F.col(json_codec.REASON).alias("reason")))


def reportable(tx: DataFrame) -> DataFrame:
    """Transactions that can be placed in an account-hour: account and time present."""
    return tx.filter(F.col("account_id").isNotNull() & F.col("transaction_time").isNotNull())


def spend_report(tx: DataFrame, account: str = "account_id", amount: str = "amount", time: str = "transaction_time",
                 size: str = REPORT_WINDOW) -> DataFrame:
    """Sum of amounts per account per tumbling event-time window: ``account_id, log_ts, amount``.

    ``log_ts`` is the window start; the amount is null when all amounts are null.  On a
    stream with a watermark on ``time`` this runs in append mode: each window is emitted
    once, when the watermark passes its end.
    """
    return (
        tx.groupBy(F.col(account).alias("account_id"), F.window(time, size).alias("_w"))
        .agg(F.sum(amount).cast("long").alias("amount"))
        .select("account_id", F.col("_w.start").alias("log_ts"), "amount")
    )


def spend_by_hour(tx: DataFrame, account: str = "account_id", amount: str = "amount",
                  time: str = "transaction_time") -> DataFrame:
    """Sum of amounts per account and floored UTC hour, with no window.

    Without a window there is nothing for a watermark to close, so on a stream every late
    row still updates its hour (``update`` output mode).  Returns ``account_id, log_ts, amount``.
    """
    return (
        tx.groupBy(F.col(account).alias("account_id"), floor_hour(time).alias("log_ts"))
        .agg(F.sum(amount).cast("long").alias("amount"))
    )


def with_watermark_before(tx: DataFrame, time: str = "transaction_time", order_by: tuple[str, ...] = ("fetched_at", "poll_id"),
                          delay: str = WATERMARK_DELAY, out: str = "watermark",
                          rows_per_bucket: int = ordered.DEFAULT_ROWS_PER_BUCKET) -> DataFrame:
    """Add ``out`` = (largest ``time`` of all rows that arrived strictly before) − ``delay``.

    Arrival order is ``order_by``; null when no earlier row has a time.  Computed as a
    two-phase prefix maximum over arrival-time buckets.
    """
    wm = ordered.running_max_before(tx, list(order_by), time, "_max_before", rows_per_bucket)
    return wm.withColumn(out, F.timestamp_micros(F.unix_micros("_max_before") - F.lit(duration_micros(delay)))).drop(
        "_max_before"
    )


def late_rows(tx: DataFrame, time: str = "transaction_time", size: str = REPORT_WINDOW,
              delay: str = WATERMARK_DELAY, order_by: tuple[str, ...] = ("fetched_at", "poll_id"),
              rows_per_bucket: int = ordered.DEFAULT_ROWS_PER_BUCKET) -> DataFrame:
    """Reportable rows that a per-row watermark marks late, with that ``watermark``.

    The watermark of a row is the largest ``time`` among all decoded rows that arrived
    before it (null accounts included), minus ``delay``; the row is late when the end of
    its window is at or before the watermark.  ``tx`` holds all decoded rows.
    """
    wm = with_watermark_before(tx, time, order_by, delay, "watermark", rows_per_bucket)
    size_us = duration_micros(size)
    t_us = F.unix_micros(time)
    window_end = t_us - F.pmod(t_us, F.lit(size_us)) + F.lit(size_us)
    return reportable(wm).filter(window_end <= F.unix_micros("watermark"))


def on_time_rows(tx: DataFrame, time: str = "transaction_time", size: str = REPORT_WINDOW,
                 delay: str = WATERMARK_DELAY, order_by: tuple[str, ...] = ("fetched_at", "poll_id"),
                 rows_per_bucket: int = ordered.DEFAULT_ROWS_PER_BUCKET) -> DataFrame:
    """Reportable rows that are not late under the per-row watermark of ``late_rows``."""
    wm = with_watermark_before(tx, time, order_by, delay, "watermark", rows_per_bucket)
    size_us = duration_micros(size)
    t_us = F.unix_micros(time)
    window_end = t_us - F.pmod(t_us, F.lit(size_us)) + F.lit(size_us)
    return reportable(wm).filter(F.col("watermark").isNull() | (window_end > F.unix_micros("watermark"))).drop("watermark")


def spend_corrections(tx: DataFrame, size: str = REPORT_WINDOW, delay: str = WATERMARK_DELAY) -> DataFrame:
    """The windows whose streamed report misses late rows: ``account_id, log_ts, late_rows,
    reported_amount, corrected_amount``.

    Rows are late as in :func:`late_rows`.  The reported amount sums the others, the corrected
    one all rows; null amounts are ignored, and a sum of none is null.
    """
    wm = reportable(with_watermark_before(tx, delay=delay))
    size_us = duration_micros(size)
    hour = floor_to("transaction_time", size_us)
    late = F.coalesce(F.unix_micros(hour) + size_us <= F.unix_micros("watermark"), F.lit(False))
    return (
        wm.select("account_id", "amount", hour.alias("log_ts"), late.alias("late"))
        .groupBy("account_id", "log_ts")
        .agg(F.count_if(F.col("late")).alias("late_rows"), F.sum(F.when(~F.col("late"), F.col("amount"))).alias("reported_amount"),
             F.sum("amount").alias("corrected_amount"))
        .filter("late_rows > 0")
    )


def report_bodies(report: DataFrame) -> DataFrame:
    """The JSON body posted for each report row: ``account_id, log_ts, body``."""
    return report.select("account_id", "log_ts", json_codec.encode(report, ["account_id", "log_ts", "amount"]).alias("body"))


def poll_health(polls: DataFrame, body: str = "body", size: str = REPORT_WINDOW) -> DataFrame:
    """Health of the polled endpoints per endpoint and window of arrival time.

    Returns ``endpoint, window_start, window_end, polls, timeouts`` (no status),
    ``errors`` (status outside 2xx), ``decoded`` and one count per quarantine reason
    (``no_body, bad_json, not_object, bad_value``).  Polls with a null endpoint count
    under a null endpoint.
    """
    d = json_codec.decode(polls.select("endpoint", "fetched_at", "status", body), body, TRANSACTION)
    reason = F.col(json_codec.REASON)

    def count_if(cond):
        return F.sum(F.when(cond, 1).otherwise(0)).cast("long")

    return (
        d.groupBy("endpoint", F.window("fetched_at", size).alias("_w"))
        .agg(
            F.count(F.lit(1)).alias("polls"),
            count_if(F.col("status").isNull()).alias("timeouts"),
            count_if(F.col("status").isNotNull() & ((F.col("status") < 200) | (F.col("status") > 299))).alias("errors"),
            count_if(reason.isNull()).alias("decoded"),
            *[count_if(reason == r).alias(r) for r in ("no_body", "bad_json", "not_object", "bad_value")],
        )
        .select("endpoint", F.col("_w.start").alias("window_start"), F.col("_w.end").alias("window_end"),
                "polls", "timeouts", "errors", "decoded", "no_body", "bad_json", "not_object", "bad_value")
    )


def first_over_limit(transactions: DataFrame, limits: DataFrame,
                     rows_per_bucket: int = ordered.DEFAULT_ROWS_PER_BUCKET) -> DataFrame:
    """When each account's spend of a UTC month first exceeded its ``credit_limit``, if it did.

    ``account_id, month, exceeded_at, spend, credit_limit``.  Transactions equal in account, amount
    and time count once, those of one instant together.  Amounts are added up per instant before
    the running totals, which split an account with more than ``rows_per_bucket`` instants.
    """
    month = F.trunc(F.to_date("transaction_time"), "month").alias("month")
    known = transactions.select("account_id", "amount", "transaction_time").dropna().distinct()
    instants = known.groupBy("account_id", month, "transaction_time").agg(F.sum("amount").alias("amount"))
    totals = ordered.running_total(instants, ["account_id", "month"], ["transaction_time"], "amount", "spend", rows_per_bucket)
    over = totals.join(limits.select("account_id", "credit_limit").filter("credit_limit is not null"), "account_id").filter("spend > credit_limit")
    first = over.groupBy("account_id", "month").agg(F.min(F.struct("transaction_time", "spend", "credit_limit")).alias("first"))
    return first.select("account_id", "month", F.col("first.transaction_time").alias("exceeded_at"), "first.spend", "first.credit_limit")
