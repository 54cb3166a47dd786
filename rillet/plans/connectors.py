"""Jobs that exercise the connectors: declared tables, sink tables, JDBC catalogs and HTTP."""

from __future__ import annotations

import json

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from rillet.functions import json_codec
from rillet.operators import spend as spend_ops
from rillet.plans import spend
from rillet.session import fresh_dir, use_utc
from rillet.sources import http
from rillet.sources.declared import DeclaredTable, SinkTable, declare_sink, declare_table, insert_into as insert
from rillet.sources.jdbc import read_partitioned, register_jdbc_catalog
from rillet.sources.tables import TRANSACTION, load, table_path
from rillet.streaming.runner import run_to_sink

REPORT_SINK = T.StructType([
    T.StructField("account_id", T.LongType()),
    T.StructField("log_ts", T.TimestampType()),
    T.StructField("amount", T.LongType()),
])


def transactions_table(tables_dir: str) -> DeclaredTable:
    """``transactions``: the decoded poll bodies, with a 5-second watermark."""

    def source(spark: SparkSession, streaming: bool) -> DataFrame:
        return spend_ops.decode_transactions(load(spark, tables_dir, "spend_polls", streaming))

    return DeclaredTable("transactions", TRANSACTION, source, ("transaction_time", spend_ops.WATERMARK_DELAY))


def declared_table(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Declare ``transactions`` over the polled bodies and scan it by name."""
    use_utc(spark)
    declare_table(spark, transactions_table(tables_dir))
    return spark.table("transactions")


def insert_into(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Insert the hourly spend report by position into the declared sink ``spend_report``."""
    use_utc(spark)
    sink = declare_sink(spark, SinkTable("spend_report", REPORT_SINK, fresh_dir(spark, "spend_report-sink"),
                                         ("account_id", "log_ts")))
    insert(spend.spend_report(spark, tables_dir), sink)
    return spark.table(sink.name)


def jdbc_catalog_scan(spark: SparkSession, url: str, table: str, user: str, password: str,
                      driver: str | None = None, key: str = "account_id", partitions: int = 8) -> DataFrame:
    """Register the database at ``url`` as catalog ``accounts_db`` with the caller's
    credentials and read ``table`` (``<schema>.<table>``) from it by name, in ``partitions``
    ranges of ``key``.  Raises when the catalog cannot be registered.
    """
    if not register_jdbc_catalog(spark, "accounts_db", url, driver=driver, user=user, password=password):
        raise RuntimeError(f"catalog accounts_db at {url} could not be registered")
    name = f"accounts_db.{table}"
    bounds = spark.table(name).agg(F.min(key), F.max(key)).first()
    if bounds[0] is None:
        return spark.table(name)
    return read_partitioned(spark, name, key, int(bounds[0]), int(bounds[1]), partitions)


def http_source(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Poll every endpoint named in the polls table through the ``http`` source, here
    replaying the recorded responses of ``spend_polls``, and decode each response into a
    typed transaction.  Returns ``endpoint, poll, fetched_at, status, account_id, amount,
    transaction_time``.
    """
    use_utc(spark)
    http.register(spark)
    polls = table_path(tables_dir, "spend_polls")
    endpoints = [r.endpoint for r in load(spark, tables_dir, "spend_polls").select("endpoint").distinct().collect()]
    sink, ck = fresh_dir(spark, "http-source-out"), fresh_dir(spark, "http-source-ck")
    raw = (spark.readStream.format("http").option("urls", json.dumps(sorted(endpoints)))
           .option("transport", f"recorded:{polls}").load())
    decoded = spend_ops.decode_transactions(raw, keep=("endpoint", "poll", "fetched_at", "status"))
    run_to_sink(decoded, sink, ck)
    return spark.read.parquet(sink)


def http_sink(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Post each hourly spend row as JSON through the ``http`` sink, here into a capture
    folder standing in for the receiver; returns the captured ``url, body`` pairs."""
    use_utc(spark)
    http.register(spark)
    report = spend.spend_report(spark, tables_dir)
    bodies = report.select(json_codec.encode(report).alias("body"))
    capture = fresh_dir(spark, "http-sink-capture")
    bodies.write.format("http").mode("append").option("url", "receiver.example.test/report").option(
        "transport", f"capture:{capture}").save()
    return spark.read.schema("url string, body string").json(capture)
