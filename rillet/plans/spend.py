"""Jobs over polled spend responses: decoding, quarantine and the hourly spend report."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rillet.functions import json_codec
from rillet.operators import spend
from rillet.session import fresh_dir, fresh_name, path_exists, use_utc
from rillet.sources.tables import TRANSACTION, load


def decode_json(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each decodable body as a typed transaction."""
    use_utc(spark)
    return spend.decode_transactions(load(spark, tables_dir, "spend_polls"))


def poll_quarantine(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Polls that give no transaction, with the reason."""
    use_utc(spark)
    return spend.poll_quarantine(load(spark, tables_dir, "spend_polls"))


def spend_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Hourly spend per account over all decoded transactions."""
    return spend.spend_report(spend.reportable(decode_json(spark, tables_dir)))


def spend_by_hour(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Hourly spend per account by flooring the transaction time."""
    return spend.spend_by_hour(spend.reportable(decode_json(spark, tables_dir)))


def watermark_late_data(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Decoded transactions a 5-second watermark marks late, with that watermark."""
    late = spend.late_rows(decode_json(spark, tables_dir))
    return late.select("poll_id", "account_id", "amount", "transaction_time", "watermark")


def spend_report_bodies(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The JSON body posted for each hourly spend row."""
    return spend.report_bodies(spend_report(spark, tables_dir))


def poll_health(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per endpoint and hour of arrival: polls, timeouts, errors, decoded and quarantined."""
    use_utc(spark)
    return spend.poll_health(load(spark, tables_dir, "spend_polls"))


def spend_corrections_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The account-hours of the streamed report that miss late transactions, with both amounts.

    Upserting ``corrected_amount`` by account and hour turns the streamed report into the full one.
    """
    return spend.spend_corrections(decode_json(spark, tables_dir))


def take_in_polls(polls: DataFrame, ledger_dir: str) -> DataFrame:
    """Add polls to the ledger in ``ledger_dir`` and return it: each transaction once.

    Polls taken in before are passed over, so runs may repeat or overlap.  The ``polls``
    table there keeps, per poll, its transaction or the ``reason`` it gives none (the
    quarantine); the ``ledger`` rows are ``account_id, transaction_time, amount``, how many
    ``polls`` gave them, and the first of these by arrival.
    """
    spark, taken = polls.sparkSession, f"{ledger_dir}/polls"
    if path_exists(spark, taken):
        polls = polls.join(spark.read.parquet(taken).select("poll_id"), "poll_id", "left_anti")
    names = ["account_id", "transaction_time", "amount"]
    fields = [F.col(f"_field_{name}") for name in names]
    decoded = json_codec.decode(polls.select("poll_id", "fetched_at", "body"), "body", TRANSACTION)
    missing = F.when(fields[0].isNull() | fields[1].isNull() | fields[2].isNull(), F.lit("missing_value"))
    decoded.select("poll_id", "fetched_at", *[c.alias(n) for c, n in zip(fields, names)],
                   F.coalesce(F.col(json_codec.REASON), missing).alias("reason")).write.mode("append").parquet(taken)
    ledger = spark.read.parquet(taken).filter("reason is null").groupBy(*names).agg(
        F.count("*").alias("polls"), F.min(F.struct("fetched_at", "poll_id")).alias("first"))
    path = f"{ledger_dir}/{fresh_name('ledger')}"
    ledger.select(*names, "polls", F.col("first.poll_id").alias("first_poll_id"),
                  F.col("first.fetched_at").alias("first_fetched_at")).write.parquet(path)
    return spark.read.parquet(path)


def spend_ledger_job(spark: SparkSession, tables_dir: str, ledger_dir: str | None = None) -> DataFrame:
    """The ledger of all transactions, each once however often it was polled."""
    use_utc(spark)
    return take_in_polls(load(spark, tables_dir, "spend_polls"), ledger_dir or fresh_dir(spark, "spend-ledger"))


def credit_limit_alerts_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One alert per account and month, at the moment its spend first exceeds its credit limit."""
    use_utc(spark)
    return spend.first_over_limit(decode_json(spark, tables_dir), load(spark, tables_dir, "accounts"))
