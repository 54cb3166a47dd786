"""Continuous jobs: source folder in, checkpointed outputs out, resumable after a stop.

Each function starts (or, with ``continuous=False``, drains and stops) Structured
Streaming queries over a folder of landed input files.  With ``continuous=True`` they
trigger every 10 seconds, and each trigger is one checkpointed, exactly-once micro-batch;
restarting on the same checkpoint folders resumes where the last committed batch ended.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rillet.functions import json_codec
from rillet.operators import keywords, windows
from rillet.plans.connectors import REPORT_SINK
from rillet.session import make_dir
from rillet.sinks.files import append_table
from rillet.sources import http
from rillet.sources.declared import SinkTable, declare_sink
from rillet.sources.tables import KEYWORD_UPDATES, LINES, PAYMENTS, SPEND_POLLS, read_lines
from rillet.streaming import streams
from rillet.streaming.replay import read_stream
from rillet.streaming.runner import run_foreach_batch, run_to_sink

CHECKPOINT_INTERVAL = {"processingTime": "10 seconds"}


def _trigger(continuous: bool):
    return CHECKPOINT_INTERVAL if continuous else None


def fraud_alert_job(spark: SparkSession, source_dir: str, table: str, checkpoint: str, delay: str,
                    within: str | None = None, continuous: bool = False):
    """Fraud alerts from a payment stream appended to the Parquet table ``table``."""
    alerts = streams.fraud_alerts_stream(read_stream(spark, source_dir, PAYMENTS), delay, within=within)
    return run_to_sink(alerts, table, checkpoint, trigger=_trigger(continuous))


def checkpointed_word_count_job(spark: SparkSession, source_dir: str, counts_dir: str, quarantine_dir: str,
                                checkpoint: str, forbidden: str = "gg", continuous: bool = False,
                                delay: str = "0 seconds"):
    """Word counts per 5-second window that skip lines holding the forbidden token.

    Two queries over one source: the quarantined lines (with their line_id) and the
    window counts of all other lines, each with its own checkpoint below ``checkpoint``.
    ``delay`` is how far the times of lines that land together may overlap those before.
    """
    src = read_stream(spark, source_dir, LINES)
    bad = keywords.guard_tokens(src, forbidden=forbidden)
    q1 = run_to_sink(bad, quarantine_dir, f"{checkpoint}/quarantine", trigger=_trigger(continuous))
    good = keywords.without_forbidden(src.withWatermark("arrival_ts", delay), forbidden=forbidden)
    q2 = run_to_sink(windows.word_count(good), counts_dir, f"{checkpoint}/counts", trigger=_trigger(continuous))
    return q1, q2


def spend_report_job(spark: SparkSession, source_dir: str, work_dir: str, receiver: str,
                     transport: str = "http", continuous: bool = False) -> str:
    """The hourly spend report over a poll stream, posted row by row as JSON.

    Stage one drops undecodable bodies and late rows (per-row 5-second watermark, see
    ``streams.spend_late_filter_batch``); stage two sums per account and event-time hour
    under a declared 5-second watermark, appends each closed hour to the sink table
    ``spend_report`` (key ``account_id, log_ts``, not enforced; a repeated batch replaces
    its own rows) and posts it to ``receiver``.  Returns the sink table's name.
    """
    staging, carry = f"{work_dir}/staging", f"{work_dir}/carry"
    report_dir = make_dir(spark, f"{work_dir}/report")
    sink = declare_sink(spark, SinkTable("spend_report", REPORT_SINK, report_dir, ("account_id", "log_ts"), by_batch=True))
    http.register(spark)
    polls = read_stream(spark, source_dir, SPEND_POLLS)
    run_foreach_batch(polls, lambda b, i: streams.spend_late_filter_batch(b, i, staging, carry),
                      f"{work_dir}/ck-decode", trigger=_trigger(continuous))
    report = streams.spend_report_from_staging(streams.read_staged(spark, staging))

    def publish(batch: DataFrame, batch_id: int) -> None:
        # Filtered here, per batch: on the stream the filter would reach below the
        # watermark and drop the end-of-input punctuation.
        batch = batch.filter(F.col("account_id").isNotNull()).persist()
        try:
            append_table(batch.select(*REPORT_SINK.fieldNames()), report_dir, batch_id)
            spark.catalog.refreshTable(sink.name)
            bodies = batch.select(json_codec.encode(batch, ["account_id", "log_ts", "amount"]).alias("body"))
            bodies.write.format("http").mode("append").option("url", receiver).option("transport", transport).save()
        finally:
            batch.unpersist()

    run_foreach_batch(report, publish, f"{work_dir}/ck-report", trigger=_trigger(continuous))
    return sink.name


def overdue_start_job(spark: SparkSession, source_dir: str, table: str, checkpoint: str, delay: str = "1 second",
                      timeout: str = "4 hours", continuous: bool = False):
    """Alerts on starts without an end within ``timeout``, appended to the Parquet table ``table``."""
    alerts = streams.overdue_starts_stream(read_stream(spark, source_dir, LINES), delay, timeout)
    return run_to_sink(alerts, table, checkpoint, trigger=_trigger(continuous))


def trending_article_job(spark: SparkSession, source_dir: str, out_dir: str, checkpoint: str, delay: str = "0 seconds",
                         few: int = 10, continuous: bool = False):
    """The ``few`` most clicked articles of each past hour, every five minutes, one folder per micro-batch.

    Windows are ranked as they close.  Read the result with ``<out_dir>/*``.
    """
    top = streams.sliding_click_counts(read_stream(spark, source_dir, LINES), delay=delay, few=few)
    return run_foreach_batch(top, lambda batch, i: append_table(batch, out_dir, i), checkpoint, trigger=_trigger(continuous))


def text_folder_word_count_job(spark: SparkSession, folder: str, table: str, checkpoint: str, continuous: bool = False) -> streams.UpsertTable:
    """Counts of all words in the text files of ``folder``, those that land later included.

    The counts so far are the rows of the returned table, also between runs.
    """
    counts = streams.UpsertTable(table, ["word"])
    run_foreach_batch(streams.running_word_counts(read_lines(spark, folder, streaming=True, fmt="text")), counts.upsert, checkpoint,
                      output_mode="update", trigger=_trigger(continuous))
    return counts


def late_keyword_update_job(spark: SparkSession, lines_dir: str, updates_dir: str, table: str, checkpoint: str,
                            delay: str = "1 second", continuous: bool = False):
    """Keyword alerts over two input folders, either of which may run behind, appended to the Parquet table ``table``."""
    alerts = streams.aligned_keyword_alerts(read_stream(spark, lines_dir, LINES), read_stream(spark, updates_dir, KEYWORD_UPDATES), delay)
    return run_to_sink(alerts, table, checkpoint, trigger=_trigger(continuous))


def response_log_job(spark: SparkSession, polls: DataFrame, log: str, checkpoint: str, use=None, continuous: bool = False) -> DataFrame:
    """Log every response of the stream ``polls``, then call ``use(rows, batch_id)`` with the logged rows.

    Returns the log so far; see ``streams.log_responses``.
    """

    def land(batch: DataFrame, batch_id: int) -> None:
        rows = streams.log_responses(batch, batch_id, log)
        if use is not None:
            use(rows, batch_id)

    run_foreach_batch(polls, land, checkpoint, trigger=_trigger(continuous))
    return spark.read.parquet(f"{log}/responses/*")


def fraud_alert_posts(alerts: DataFrame) -> DataFrame:
    """``post_key, body`` of each alert: both follow from the alert alone, so a repeated post equals the first."""
    columns = ["account_id", "seq", "ts", "amount"]
    return alerts.select(F.sha2(F.concat_ws(":", F.lit("fraud-alert"), "account_id", "seq"), 256).alias("post_key"),
                         json_codec.encode(alerts, columns).alias("body"))


def fraud_alert_post_job(spark: SparkSession, source_dir: str, receiver: str, checkpoint: str, delay: str,
                         transport: str = "http", continuous: bool = False):
    """Post each fraud alert of a payment stream to ``receiver``, under a key that tells repeated posts."""
    http.register(spark)
    alerts = streams.fraud_alerts_stream(read_stream(spark, source_dir, PAYMENTS), delay)

    def post(batch: DataFrame, batch_id: int) -> None:
        fraud_alert_posts(batch).write.format("http").mode("append").option("url", receiver).option("transport", transport).save()

    return run_foreach_batch(alerts, post, checkpoint, trigger=_trigger(continuous))


__all__ = ["response_log_job", "fraud_alert_posts", "fraud_alert_post_job", "late_keyword_update_job", "overdue_start_job", "trending_article_job", "text_folder_word_count_job", "fraud_alert_job", "checkpointed_word_count_job", "spend_report_job"]
