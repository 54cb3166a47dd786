"""Runnable jobs: each reads its input tables, writes its output and returns the result.

Each job takes ``(spark, tables_dir)`` and optionally an output folder (a fresh folder below
``spark.checkpoint.dir`` when omitted).  Text outputs are plain text files, one line per
result row; alert tables are Parquet tables that are appended to.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from rillet.operators import sequences, windows
from rillet.plans import clicks, markers, payments, text
from rillet.session import fresh_dir, use_utc
from rillet.sinks.files import append_table, write_text
from rillet.sources.tables import LINES, PAYMENTS, load
from rillet.streaming import keyed
from rillet.streaming.runner import Landed, run_foreach_batch, run_to_sink


def _out(spark: SparkSession, out_dir: str | None, name: str) -> str:
    return out_dir or fresh_dir(spark, name)


def _kept(result: DataFrame, name: str) -> DataFrame:
    """``result`` written once and read back, so that its text form and its caller share one run."""
    path = f"{fresh_dir(result.sparkSession, name)}/rows"
    result.write.parquet(path)
    return result.sparkSession.read.parquet(path)


def word_count_job(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Count words per 5-second window and write ``word : count`` lines to ``out_dir``."""
    counts = text.word_count(spark, tables_dir)
    result = counts.withColumn("line", F.concat(F.col("word"), F.lit(" : "), F.col("count").cast("string")))
    result = _kept(result, "word_count_job")
    write_text(result.select("line"), _out(spark, out_dir, "word_count_job"))
    return result


def write_lines(spark: SparkSession, tables_dir: str, out_dir: str | None = None, prefix: str | None = "result") -> DataFrame:
    """Write word counts as ``result> word : count`` text lines; returns the lines read back."""
    path = _out(spark, out_dir, "write_lines")
    write_text(text.word_lines(text.word_count(spark, tables_dir), prefix), path)
    return spark.read.text(path).withColumnRenamed("value", "line")


def click_counts_job(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Parse clicks once, count per user, article (5 s) and in total (10 s), print ``(key,count)``."""
    report = _kept(clicks.report_lines(clicks.click_report(spark, tables_dir)), "click_counts_job")
    write_text(report.select("line"), _out(spark, out_dir, "click_counts_job"))
    return report


def start_end_duration_job(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """START-to-END durations per key, printed as ``(key,duration_ms)`` lines."""
    result = _kept(markers.duration_lines(markers.durations(spark, tables_dir)), "start_end_duration_job")
    write_text(result.select("line"), _out(spark, out_dir, "start_end_duration_job"))
    return result


def _fraud_job(spark: SparkSession, tables_dir: str, out_dir: str | None, within: str | None, name: str) -> DataFrame:
    use_utc(spark)
    p = load(spark, tables_dir, "payments")
    alerts = sequences.timed_fraud_alerts(p, within=within) if within else sequences.fraud_alerts(p)
    table = _out(spark, out_dir, name)
    append_table(alerts, table)
    return spark.read.parquet(table)


def fraud_detection_job(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Alert on a payment above 500 directly after one below 1; append to the alert table."""
    return _fraud_job(spark, tables_dir, out_dir, None, "fraud_detection_job")


def timed_fraud_detection_job(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """As ``fraud_detection_job``, with the small payment at most one minute older."""
    return _fraud_job(spark, tables_dir, out_dir, sequences.FRAUD_WITHIN, "timed_fraud_detection_job")


def keyword_alert_job(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Match lines against the keyword current at their arrival; write the messages as text.

    The updates are read from their durable table, so a rerun uses the same keywords.
    """
    result = _kept(text.dynamic_keyword_filter(spark, tables_dir), "keyword_alert_job")
    write_text(result.select("message"), _out(spark, out_dir, "keyword_alert_job"))
    return result


def running_sum_job(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Read payments as a bounded stream that stops when drained, then double each amount
    and print the global running total in (ts, seq) order.

    The stream lands the rows (one folder per micro-batch); the running total is then a
    two-phase prefix sum over the landed table, which orders rows across batches.
    """
    use_utc(spark)
    landed = fresh_dir(spark, "running_sum_job-landed")

    def land(batch: DataFrame, batch_id: int) -> None:
        batch.write.mode("overwrite").parquet(f"{landed}/{batch_id:010d}")

    src = load(spark, tables_dir, "payments", streaming=True)
    run_foreach_batch(src, land, fresh_dir(spark, "running_sum_job-ck"))
    result = payments.doubled_running_sum(spark.read.schema(PAYMENTS).parquet(f"{landed}/*"))
    write_text(result.select(F.col("running_total").cast("string").alias("line")), _out(spark, out_dir, "running_sum_job"))
    return result


def bounded_stream(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Read payments as a stream that processes what is present and stops, twice on one
    checkpoint: the second run reads nothing again.  Returns every delivered row."""
    use_utc(spark)
    sink, ck = fresh_dir(spark, "bounded_stream-out"), fresh_dir(spark, "bounded_stream-ck")
    for _ in range(2):
        src = load(spark, tables_dir, "payments", streaming=True)
        run_to_sink(src, sink, ck)
    return spark.read.schema(PAYMENTS).parquet(sink)


def read_lines_stream(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Text lines read as a stream under the declared schema and drained to a table."""
    use_utc(spark)
    sink, ck = fresh_dir(spark, "read_lines-out"), fresh_dir(spark, "read_lines-ck")
    run_to_sink(load(spark, tables_dir, "text_lines", streaming=True), sink, ck)
    return spark.read.schema(LINES).parquet(sink)


def processing_time_window(spark: SparkSession, tables_dir: str, size: str = "5 seconds") -> DataFrame:
    """Count words per window of the wall clock at the moment each micro-batch runs.

    Rows get ``current_timestamp()`` as their time, so the result depends on when the job
    runs; the counts of all windows still sum to the number of words.  Update mode, as
    an idle stream would never close a processing-time window; the watermark frees the
    state of past windows.
    """
    use_utc(spark)
    log = fresh_dir(spark, "processing_time_window")
    src = load(spark, tables_dir, "text_lines", streaming=True)
    stamped = src.withColumn("processed_at", F.current_timestamp()).withWatermark("processed_at", "0 seconds")
    counts = windows.word_count(stamped, time="processed_at", size=size)

    def keep(batch: DataFrame, batch_id: int) -> None:
        batch.withColumn("_batch", F.lit(batch_id)).write.mode("overwrite").parquet(f"{log}/{batch_id:010d}")

    run_foreach_batch(counts, keep, fresh_dir(spark, "processing_time_window-ck"), output_mode="update")
    emitted = spark.read.parquet(f"{log}/*")
    latest = emitted.groupBy("window_start", "window_end", "word").agg(F.max_by("count", "_batch").alias("count"))
    return latest


GAP_SCHEMA = T.StructType([
    T.StructField("account_id", T.LongType()), T.StructField("seq", T.LongType()),
    T.StructField("_t_us", T.LongType()), T.StructField("gap_ms", T.LongType()),
])


def payment_gap_step(user, rows):
    """A ``process_keyed`` step: milliseconds since the account's previous payment."""
    out = []
    last = user["t"] if user is not None else None
    for r in rows:
        t = int(r["_t_us"])
        out.append({"account_id": int(r["account_id"]), "seq": None if r["seq"] != r["seq"] else int(r["seq"]),
                    "_t_us": t, "gap_ms": None if last is None else (t - last) // 1000})
        last = t
    return {"t": last}, out


def payment_gaps(payments_stream: DataFrame, delay: str) -> Landed:
    """Generic keyed state over a payment stream: per account, in (ts, seq) order, the gap
    to the previous payment (null for the first), with state per account.  ``delay`` bounds how late a payment may arrive and still take its place."""
    gaps = keyed.process_keyed(payments_stream.select("account_id", "seq", "ts"), ["account_id"], "ts",
                               ["ts", "seq"], payment_gap_step, GAP_SCHEMA, delay)
    return gaps.select("account_id", "seq", F.timestamp_micros("_t_us").alias("ts"), "gap_ms")
