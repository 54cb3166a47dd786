"""Structured Streaming forms of the report, sequence and keyword operators.

Each function takes a streaming DataFrame read under the table's declared schema and
returns a streaming DataFrame (or runs micro-batches into given folders).  Two rules keep
them exact on any split into micro-batches:

* No filter sits between the source and a stateful operator: Spark pushes such filters
  below the watermark, where they would hide rows from it.  Null keys and lines that do
  not parse therefore drop out by ``explode``/``inline`` or inside the keyed state step.
* Ordered per-key logic buffers rows until the watermark passes them
  (``rillet.streaming.keyed``), so a row that arrives after later-timed rows still takes
  its place; ``delay`` bounds how late a row may be.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from rillet.functions.text import split_commas, split_words
from rillet.functions.time import duration_micros, floor_to
from rillet.operators import keywords, ordered, sequences, spend, windows
from rillet.session import folder_names, fresh_name, make_dir, path_exists, publish_dir
from rillet.sources.tables import KEYWORD_UPDATES, LINES
from rillet.streaming import keyed
from rillet.streaming.runner import END_OF_INPUT, Landed

ALERT_SCHEMA = T.StructType([
    T.StructField("account_id", T.LongType()), T.StructField("seq", T.LongType()),
    T.StructField("ts", T.TimestampType()), T.StructField("amount", T.DoubleType()),
    T.StructField("prev_seq", T.LongType()), T.StructField("prev_ts", T.TimestampType()),
    T.StructField("prev_amount", T.DoubleType()),
])

DURATION_SCHEMA = T.StructType([
    T.StructField("key", T.StringType()), T.StructField("start_line_id", T.LongType()),
    T.StructField("end_line_id", T.LongType()), T.StructField("duration_ms", T.LongType()),
])

OVERDUE_SCHEMA = T.StructType([
    T.StructField("key", T.StringType()), T.StructField("start_line_id", T.LongType()), T.StructField("started_at", T.TimestampType()),
])

RUNNING_SCHEMA = T.StructType([
    T.StructField("account_id", T.LongType()), T.StructField("seq", T.LongType()),
    T.StructField("ts", T.TimestampType()), T.StructField("amount", T.DoubleType()),
    T.StructField("running_total", T.DoubleType()),
])

CLICK_COUNTS = T.StructType([
    T.StructField("window_start", T.TimestampType()), T.StructField("window_end", T.TimestampType()),
    T.StructField("article_id", T.StringType()), T.StructField("clicks", T.LongType()),
])

MOST_CLICKED = T.StructType([*CLICK_COUNTS.fields[:2], T.StructField("rank", T.IntegerType()), *CLICK_COUNTS.fields[2:]])


# ----------------------------------------------------------------------- windowed reports

def word_count_stream(lines: DataFrame, size: str = "5 seconds", delay: str = "0 seconds") -> DataFrame:
    """Word counts per arrival-time window; append mode emits each window once, when closed."""
    return windows.word_count(lines.withWatermark("arrival_ts", delay), size=size)


def click_report_stream(lines: DataFrame, delay: str = "0 seconds") -> DataFrame:
    """The click report as one stateful aggregation: one read, one state store, one checkpoint."""
    return windows.click_report(lines.withWatermark("arrival_ts", delay))


def clicks_without_filter(lines: DataFrame, time: str = "arrival_ts") -> DataFrame:
    """``time, user_id, article_id`` of the lines with exactly two comma fields, dropping
    the others by ``inline`` rather than a filter (safe in front of a watermark)."""
    f = split_commas("value")
    click = F.struct(F.get(f, 0).alias("user_id"), F.get(f, 1).alias("article_id"))
    return lines.select(time, F.inline(F.filter(F.array(click), lambda _: F.size(f) == 2)))


def session_counts_stream(lines: DataFrame, key: str = "article_id", gap: str = "10 seconds",
                          delay: str = "0 seconds") -> DataFrame:
    """Clicks per key and event-time session on a click-line stream; append mode emits a
    session once the watermark has passed its end.  ``key, session_start, session_end, count``."""
    clicks = clicks_without_filter(lines.withWatermark("arrival_ts", delay))
    return (
        clicks.groupBy(key, F.session_window("arrival_ts", gap).alias("_s"))
        .agg(F.count(F.lit(1)).alias("count"))
        .select(key, F.col("_s.start").alias("session_start"), F.col("_s.end").alias("session_end"), "count")
    )


# ---------------------------------------------------------------------- ordered per key

PAYMENT_COLUMNS = ["account_id", "seq", "ts", "amount"]
IS_PAYMENT = "account_id is not null and amount is not null and not isnan(amount)"


def fraud_alerts_stream(payments: DataFrame, delay: str, small: float = sequences.FRAUD_SMALL,
                        large: float = sequences.FRAUD_LARGE, within: str | None = None) -> Landed:
    """Small-then-large alerts per account on a payment stream; each alert is emitted once.

    An account's last payment is kept if it was small.  With ``within`` the small payment
    must be at most that much older, and is dropped once it is too old to match.
    """

    def work(rows: DataFrame, passed: int, _: str) -> tuple[DataFrame, DataFrame]:
        found = (sequences.fraud_alerts(rows, small=small, large=large) if within is None else
                 sequences.timed_fraud_alerts(rows, small=small, large=large, within=within))
        last = keyed.last_rows(rows, "account_id", ["ts", "seq"], ["amount"]).filter(F.col("amount") < small)
        if within is not None:
            last = last.filter(F.unix_micros("ts") + duration_micros(within) >= passed)
        return found, last

    return keyed.in_order(payments.select(*PAYMENT_COLUMNS), "ts", delay, F.expr(IS_PAYMENT), ALERT_SCHEMA, work)


def running_sum_stream(payments: DataFrame, delay: str) -> Landed:
    """Running total of amounts per account, carried in state across batches and restarts."""

    def work(rows: DataFrame, passed: int, folder: str) -> tuple[DataFrame, DataFrame]:
        # The kept row of an account has its total so far as the amount, and comes first.
        sequences.running_sum(rows, "amount", ["ts", "seq"], keys=["account_id"]).write.parquet(folder)
        totals = rows.sparkSession.read.parquet(folder)
        # Of copies of one payment the last has the highest total, or the lowest if the amount is negative.
        place = F.when(F.col("amount") < 0, -F.col("running_total")).otherwise(F.col("running_total"))
        latest = totals.groupBy("account_id").agg(F.max(F.struct("ts", "seq", place, F.col("running_total").alias("amount"))).alias("_last"))
        return totals.filter(~F.col(keyed.KEPT)), latest.select("account_id", "_last.ts", "_last.seq", "_last.amount")

    return keyed.in_order(payments.select(*PAYMENT_COLUMNS), "ts", delay, F.expr(IS_PAYMENT), RUNNING_SCHEMA, work)


def _markers_without_filter(lines: DataFrame) -> DataFrame:
    f = split_commas("value")
    key = F.when(F.size(f) == 2, F.get(f, 0)).when(F.size(f) >= 1, F.lit("-1"))
    marker = F.when(F.size(f) == 2, F.get(f, 1)).when(F.size(f) >= 1, F.get(f, 0))
    return lines.select(key.alias("key"), "line_id", "arrival_ts", marker.alias("marker"))


def durations_stream(lines: DataFrame, delay: str = "1 second", timeout: str | None = None,
                     start: str = "START", end: str = "END") -> Landed:
    """START-to-END durations per key on a raw marker-line stream.

    Open starts stay in state across batches; with ``timeout`` a start older than that is
    dropped from state once the watermark passes its expiry.
    """

    def work(rows: DataFrame, passed: int, _: str) -> tuple[DataFrame, DataFrame]:
        open_starts = keyed.last_rows(rows, "key", ["arrival_ts", "line_id"], ["marker"]).filter(F.col("marker") == start)
        if timeout is not None:
            open_starts = open_starts.filter(F.unix_micros("arrival_ts") + duration_micros(timeout) >= passed)
        return sequences.durations(rows, start=start, end=end, timeout=timeout), open_starts

    return keyed.in_order(_markers_without_filter(lines), "arrival_ts", delay, F.col("marker").isin(start, end), DURATION_SCHEMA, work)


def overdue_starts_stream(lines: DataFrame, delay: str = "1 second", timeout: str = sequences.DURATION_TIMEOUT,
                          start: str = "START", end: str = "END") -> Landed:
    """Starts on a raw marker-line stream that no end or new start of their key followed in time.

    ``key, start_line_id, started_at``.  A start is reported as soon as the watermark is more
    than ``timeout`` past it, whether or not its key is ever seen again.
    """

    def work(rows: DataFrame, passed: int, _: str) -> tuple[DataFrame, DataFrame]:
        open_starts = keyed.last_rows(rows, "key", ["arrival_ts", "line_id"], ["marker"]).filter(F.col("marker") == start)
        ran_out = F.unix_micros("arrival_ts") + duration_micros(timeout) < passed
        never_followed = open_starts.filter(ran_out).select("key", F.col("line_id").alias("start_line_id"), F.col("arrival_ts").alias("started_at"))
        return sequences.followed_too_late(rows, timeout, start, end).unionByName(never_followed), open_starts.filter(~ran_out)

    return keyed.in_order(_markers_without_filter(lines), "arrival_ts", delay, F.col("marker").isin(start, end), OVERDUE_SCHEMA, work)


# ------------------------------------------------------------------------ trending articles

#: Each pane gives a row for every window it is in, so tasks that add up windows take few of them.
PANES_PER_PARTITION = 50_000


def sliding_click_counts(lines: DataFrame, size: str = "1 hour", slide: str = "5 minutes", delay: str = "0 seconds",
                         few: int | None = None) -> Landed:
    """Clicks per article in windows of ``size`` that start every ``slide``, each emitted once, when complete.

    ``window_start, window_end, article_id, clicks``.  Clicks are first counted per ``slide``, its pane; a
    window adds up these counts, and panes are kept as long as a window that they belong to is open.
    With ``few`` only the rows that ``most_clicked`` gives are emitted, and no others are written.
    """
    slide_us, size_us = duration_micros(slide), duration_micros(size)
    fields = split_commas("value")
    # ``_reported`` is the watermark up to which a kept pane's windows were emitted.
    clicks = lines.select("arrival_ts", floor_to("arrival_ts", slide_us).alias("_pane"), F.when(F.size(fields) == 2, F.get(fields, 1)).alias("article_id"),
                          F.lit(1).cast("long").alias("clicks"), F.lit(None).cast("long").alias("_reported"))
    pane_us, start_us = F.unix_micros("_pane"), F.col("_start_us")

    def work(rows: DataFrame, passed: int, folder: str) -> tuple[DataFrame, DataFrame]:
        rows.groupBy("_pane", "article_id").agg(F.sum("clicks").alias("clicks"), F.max("_reported").alias("_reported")).write.parquet(folder)
        panes = rows.sparkSession.read.parquet(folder)
        # An article's panes stay together while they are spread over their windows.  ``F.window`` would
        # do the same, but Spark then forgets how the rows are dealt out and shuffles all of them again.
        spread = panes.repartition(1 + panes.count() // PANES_PER_PARTITION, "article_id")
        starts = F.sequence(pane_us - (size_us // slide_us - 1) * slide_us, pane_us, F.lit(slide_us))
        complete = spread.select("article_id", "clicks", "_reported", F.explode(starts).alias("_start_us")).filter(
            (start_us + size_us <= passed) & (F.col("_reported").isNull() | (start_us + size_us > F.col("_reported"))))
        counts = complete.groupBy("_start_us", "article_id").agg(F.sum("clicks").alias("clicks")).select(
            F.timestamp_micros(start_us).alias("window_start"), F.timestamp_micros(start_us + size_us).alias("window_end"), "article_id", "clicks")
        still_open = panes.filter(pane_us + size_us > passed).select(
            F.col("_pane").alias("arrival_ts"), "_pane", "article_id", "clicks", F.lit(passed).alias("_reported"))
        return counts if few is None else most_clicked(counts, few), still_open

    pane_end = F.timestamp_micros(pane_us + slide_us)
    return keyed.in_order(clicks, "arrival_ts", delay, F.col("article_id").isNotNull(), CLICK_COUNTS if few is None else MOST_CLICKED, work, due=pane_end)


def most_clicked(counts: DataFrame, few: int = 10) -> DataFrame:
    """The ``few`` most clicked articles of each window with their rank, ties to the smaller id.

    Spark keeps only the first ``few`` of each window in every task before it compares them.
    """
    order = Window.partitionBy("window_start", "window_end").orderBy(F.col("clicks").desc(), F.col("article_id").asc())
    return counts.withColumn("rank", F.row_number().over(order)).filter(F.col("rank") <= few).select(
        "window_start", "window_end", "rank", "article_id", "clicks")


def running_word_counts(lines: DataFrame, text: str = "value") -> DataFrame:
    """``word, count`` over all lines so far; update mode emits the words whose counts changed."""
    return lines.select(F.explode(split_words(text)).alias("word")).groupBy("word").agg(F.count(F.lit(1)).alias("count"))


# --------------------------------------------------------------------------- spend report

CARRY_SCHEMA = T.StructType([T.StructField("batch_id", T.LongType()), T.StructField("max_us", T.LongType())])


STAGED = T.StructType([
    T.StructField("poll_id", T.LongType()), T.StructField("fetched_at", T.TimestampType()),
    T.StructField("account_id", T.LongType()), T.StructField("amount", T.LongType()),
    T.StructField("transaction_time", T.TimestampType()),
])


def spend_late_filter_batch(batch: DataFrame, batch_id: int, staging: str, carry: str,
                            delay: str = spend.WATERMARK_DELAY, size: str = spend.REPORT_WINDOW) -> None:
    """One micro-batch of the per-row late filter in front of the windowed spend report.

    The watermark of a row is the largest transaction time of everything that arrived
    before it, minus ``delay``: earlier batches contribute the maximum that the previous
    batch left in ``carry``, this batch a prefix maximum in arrival order.  Rows that are
    not late become ``staging/<batch_id>`` in one step.  A batch that runs again after that
    step changes nothing, so the next stage reads each row once.
    """
    spark = batch.sparkSession
    published = f"{staging}/{batch_id:010d}"
    if path_exists(spark, published):
        return
    before_us = None
    if batch_id > 0:
        before_us = spark.read.schema(CARRY_SCHEMA).parquet(f"{carry}/{batch_id - 1:010d}").agg(F.max("max_us")).first()[0]
    batch.persist()
    try:
        tx = spend.decode_transactions(batch)
        delay_us = duration_micros(delay)
        wm = spend.with_watermark_before(tx, delay=delay, out="watermark")
        if before_us is not None:
            floor = F.timestamp_micros(F.lit(int(before_us) - delay_us))
            wm = wm.withColumn("watermark", F.greatest(F.col("watermark"), floor))
        size_us = duration_micros(size)
        t_us = F.unix_micros("transaction_time")
        window_end = t_us - F.pmod(t_us, F.lit(size_us)) + F.lit(size_us)
        kept = wm.filter(F.col("transaction_time").isNotNull()).filter(
            F.col("watermark").isNull() | (window_end > F.unix_micros("watermark"))
        ).drop("watermark")
        latest = F.greatest(F.max(F.unix_micros("transaction_time")), F.lit(before_us).cast("long"))
        tx.agg(latest.alias("max_us")).select(F.lit(batch_id).cast("long").alias("batch_id"), "max_us").write.mode(
            "overwrite").parquet(f"{carry}/{batch_id:010d}")
        written = f"{staging}-unpublished/{fresh_name('batch')}"
        kept.write.parquet(written)
        make_dir(spark, staging)
        publish_dir(spark, written, published)
    finally:
        batch.unpersist()


def read_staged(spark: SparkSession, staging: str) -> DataFrame:
    """The on-time rows as a stream that takes all batches published so far at once.

    A limit on files would split a batch, and the part read first would close windows that
    the rest still belongs to.
    """
    if not path_exists(spark, f"{staging}/empty"):
        spark.createDataFrame([], STAGED).write.parquet(f"{staging}/empty")
    return spark.readStream.schema(STAGED).parquet(f"{staging}/*")


def spend_report_from_staging(staged: DataFrame, delay: str = spend.WATERMARK_DELAY) -> DataFrame:
    """The windowed spend report over the staged on-time rows; append mode.

    Rows without an account are dropped, except the end-of-input punctuation, which only
    moves the watermark (its window never closes, so it is never emitted).
    """
    w = staged.withWatermark("transaction_time", delay)
    reportable = w.filter(F.col("account_id").isNotNull() | (F.col("transaction_time") >= F.lit(END_OF_INPUT)))
    return spend.spend_report(reportable)


def spend_by_hour_stream(polls: DataFrame) -> DataFrame:
    """Hourly totals that every arriving row updates, however late; update output mode."""
    return spend.spend_by_hour(spend.reportable(spend.decode_transactions(polls)))


class UpsertTable:
    """A table keyed by ``keys`` that takes upserts one micro-batch at a time.

    Each batch's rows are written under ``<path>/log/<batch_id>``; a rerun of the batch
    rewrites only its own folder.  Every ``snapshot_every`` batches the latest row per key
    is written under ``<path>/snapshots/<batch_id>`` as well.  Reading takes the newest
    snapshot and the batches since, so it costs the table's size, not its history; and as
    earlier snapshots and batches stay, ``read`` can also give the table as of a batch.
    """

    def __init__(self, path: str, keys: list[str], snapshot_every: int = 20):
        self.path, self.keys, self.snapshot_every = path.rstrip("/"), list(keys), snapshot_every

    def upsert(self, batch: DataFrame, batch_id: int) -> None:
        batch.withColumn("_batch", F.lit(batch_id).cast("long")).write.mode("overwrite").parquet(
            f"{self.path}/log/{batch_id:010d}")
        target = f"{self.path}/snapshots/{batch_id:010d}"
        if (batch_id + 1) % self.snapshot_every == 0 and not path_exists(batch.sparkSession, target):
            written = f"{self.path}/unpublished/{fresh_name('snapshot')}"
            self._latest(batch.sparkSession, batch_id).write.parquet(written)
            make_dir(batch.sparkSession, f"{self.path}/snapshots")
            publish_dir(batch.sparkSession, written, target)

    def folders(self, spark: SparkSession, batch_id: int | None = None) -> list[str]:
        """The snapshot and the later batches that make up the table after ``batch_id`` (default: the last)."""
        snapshots, batches = ([name for name in folder_names(spark, f"{self.path}/{kind}") if batch_id is None or int(name) <= batch_id]
                              for kind in ("snapshots", "log"))
        newest = max(snapshots, default="")
        return [f"{self.path}/snapshots/{newest}"] * bool(newest) + [f"{self.path}/log/{name}" for name in sorted(batches) if name > newest]

    def _latest(self, spark: SparkSession, batch_id: int | None) -> DataFrame:
        log = spark.read.parquet(*self.folders(spark, batch_id))
        values = [c for c in log.columns if c not in self.keys]
        latest = log.groupBy(*self.keys).agg(F.max_by(F.struct(*values), "_batch").alias("_v"))
        return latest.select(*self.keys, *[F.col("_v")[c].alias(c) for c in values])

    def read(self, spark: SparkSession, batch_id: int | None = None) -> DataFrame:
        return self._latest(spark, batch_id).drop("_batch")


# -------------------------------------------------------------------- log of responses

def log_responses(polls: DataFrame, batch_id: int, log: str) -> DataFrame:
    """One micro-batch of polled responses, as it stands in the durable log ``log``.

    ``endpoint, log_offset, poll_id, fetched_at, status, body``.  Responses are numbered per endpoint from
    0 in the order of their arrival; polls without a body got none.  The batch is written before
    anything uses it.  If it runs again, it is read from there: ``polls``, which would ask the
    endpoints anew, is not touched.
    """
    spark, published = polls.sparkSession, f"{log}/responses/{batch_id:010d}"
    if not path_exists(spark, published):
        written = f"{log}/unpublished/{fresh_name('batch')}"
        polls.filter(F.col("body").isNotNull()).select("endpoint", "poll_id", "fetched_at", "status", "body").write.parquet(f"{written}/raw")
        raw = spark.read.parquet(f"{written}/raw").withColumn("_one", F.lit(1).cast("long"))
        numbered = ordered.running_total(raw, ["endpoint"], ["fetched_at", "poll_id"], "_one", "_place")
        counts = raw.groupBy("endpoint").agg(F.sum("_one").alias("next"))
        if batch_id > 0:
            earlier = spark.read.parquet(f"{log}/next/{batch_id - 1:010d}")
            numbered = numbered.join(earlier, "endpoint", "left")
            counts = counts.unionByName(earlier).groupBy("endpoint").agg(F.sum("next").alias("next"))
        else:
            numbered = numbered.withColumn("next", F.lit(0).cast("long"))
        numbered.select("endpoint", (F.coalesce("next", F.lit(0)) + F.col("_place") - 1).alias("log_offset"), "poll_id", "fetched_at",
                        "status", "body").write.parquet(f"{written}/numbered")
        counts.write.mode("overwrite").parquet(f"{log}/next/{batch_id:010d}")
        make_dir(spark, f"{log}/responses")
        publish_dir(spark, f"{written}/numbered", published)
    return spark.read.parquet(published)


# -------------------------------------------------------------------------- keyword alerts

def keyword_stream_input(lines: DataFrame, updates: DataFrame) -> DataFrame:
    """Lines and keyword updates as one stream, so each micro-batch holds both in order."""
    lines_part = lines.select(F.lit("line").alias("kind"), *[F.col(c) for c in LINES.fieldNames()])
    updates_part = updates.select(F.lit("update").alias("kind"),
                                  *[F.col(c) for c in KEYWORD_UPDATES.fieldNames()])
    return lines_part.unionByName(updates_part, allowMissingColumns=True)


MATCH_SCHEMA = T.StructType([
    T.StructField("line_id", T.LongType()), T.StructField("_t_us", T.LongType()),
    T.StructField("value", T.StringType()), T.StructField("keyword", T.StringType()),
])


def _match_in_order(default: str):
    """A ``process_keyed`` step over updates and lines; state is the keyword in force."""

    def step(user, rows):
        keyword, out = user["keyword"] if user is not None else default, []
        for r in rows:
            if not r["is_line"]:
                keyword = r["keyword"]
            elif keyword is not None and keyword in r["value"]:
                out.append({"line_id": r["position"], keyed.TIME_US: r[keyed.TIME_US], "value": r["value"], "keyword": keyword})
        return {"keyword": keyword}, out

    return step


def aligned_keyword_alerts(lines: DataFrame, updates: DataFrame, delay: str = "1 second", default: str = keywords.DEFAULT_KEYWORD,
                           shards: int = 32) -> Landed:
    """Lines that hold the keyword in force when they arrived, whichever of the two streams runs behind.

    ``line_id, arrival_ts, value, keyword, message``.  Each input has its own watermark and the
    slower one counts, so a line waits in state until no update from before it can still come;
    ``delay`` is how far an input may be out of order in itself.  Lines are dealt to ``shards`` keys, and
    every update goes to all of them.  A control stream that is quiet holds all lines back: let it send
    rows without an ``update_id`` now and then, which only move its time.
    """
    columns = ["shard", "arrival_ts", "is_line", "position", "tie", "value", "keyword"]
    nothing = F.lit(None).cast("string")
    waiting = lines.select(
        F.pmod(F.xxhash64("line_id"), F.lit(shards)).cast("int").alias("shard"), "arrival_ts", F.lit(1).alias("is_line"),
        F.col("line_id").alias("position"), F.lit(0).cast("long").alias("tie"), "value", nothing.alias("keyword"))
    control = updates.select(
        F.explode(F.sequence(F.lit(0), F.lit(shards - 1))).alias("shard"), "arrival_ts", F.lit(0).alias("is_line"),
        F.coalesce("seq", F.lit(-1)).alias("position"), F.col("update_id").alias("tie"), nothing.alias("value"), "keyword")
    found = keyed.process_keyed(
        waiting.select(*columns).unionByName(control.select(*columns)), ["shard"], "arrival_ts", ["arrival_ts", "is_line", "position", "tie"],
        _match_in_order(default), MATCH_SCHEMA, delay, relevant=F.when(F.col("is_line") == 1, F.col("value").isNotNull()).otherwise(F.col("tie").isNotNull()),
        inputs={0: F.col("is_line") == 0, 1: F.col("is_line") == 1})
    return found.select("line_id", F.timestamp_micros("_t_us").alias("arrival_ts"), "value", "keyword",
                        keywords.message(F.col("value"), F.col("keyword")).alias("message"))


def keyword_alert_batch(batch: DataFrame, batch_id: int, updates_table: str, out: str,
                        default: str = keywords.DEFAULT_KEYWORD) -> None:
    """One micro-batch of the changing-keyword filter.

    The updates known so far, those of the previous batch and this one's, are first made
    durable under ``updates_table`` (so a restart keeps the current keyword), then the
    batch's lines are matched against them.
    """
    spark = batch.sparkSession
    ups = batch.filter(F.col("kind") == "update").select(*KEYWORD_UPDATES.fieldNames())
    if batch_id > 0:
        earlier = spark.read.schema(KEYWORD_UPDATES).parquet(f"{updates_table}/{batch_id - 1:010d}")
        ups = ups.unionByName(earlier).dropDuplicates(["update_id"])
    ups.write.mode("overwrite").parquet(f"{updates_table}/{batch_id:010d}")
    known = spark.read.schema(KEYWORD_UPDATES).parquet(f"{updates_table}/{batch_id:010d}")
    lines = batch.filter(F.col("kind") == "line").select(*LINES.fieldNames())
    matched = keywords.dynamic_keyword_filter(lines, known, default=default)
    matched.write.mode("overwrite").parquet(f"{out}/{batch_id:010d}")


__all__ = [
    "word_count_stream", "click_report_stream", "clicks_without_filter", "session_counts_stream", "fraud_alerts_stream", "running_sum_stream", "durations_stream",
    "overdue_starts_stream", "sliding_click_counts", "most_clicked", "running_word_counts",
    "read_staged", "spend_late_filter_batch", "spend_report_from_staging", "spend_by_hour_stream",
    "UpsertTable", "log_responses", "aligned_keyword_alerts", "keyword_stream_input", "keyword_alert_batch",
]
