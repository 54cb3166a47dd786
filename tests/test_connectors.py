import datetime as dt
import json
import tempfile
import time

import pytest
from pyspark.sql import functions as F

import brute
from rillet.functions import json_codec
from rillet.plans import connectors, jobs, spend
from rillet.sources import http
from rillet.sources.declared import SinkTable, declare_sink, insert_into
from rillet.sources.jdbc import register_jdbc_catalog


def test_declared_table_scans_decoded_bodies(spark, odd):
    got = connectors.declared_table(spark, odd)
    assert got.columns == ["account_id", "amount", "transaction_time"]
    exp = [r[2:] for r in brute.decoded(brute.rows(odd, "spend_polls"))]
    assert brute.same(brute.collect(got), exp)
    assert brute.same(brute.collect(spark.sql("SELECT * FROM transactions")), exp)


def test_declared_table_stream_form_has_watermark(spark, odd):
    stream = connectors.transactions_table(odd).scan(spark, streaming=True)
    assert stream.isStreaming
    assert "EventTimeWatermark" in stream._jdf.queryExecution().logical().toString()


def test_insert_into_is_positional_and_unenforced(spark, odd):
    got = connectors.insert_into(spark, odd)
    assert brute.same(brute.collect(got), brute.collect(spend.spend_report(spark, odd)))
    sink = SinkTable("twice", connectors.REPORT_SINK, tempfile.mkdtemp(), ("account_id", "log_ts"))
    declare_sink(spark, sink)
    rows = spark.createDataFrame([(1, dt.datetime(2024, 1, 1), 5)], "a int, b timestamp, c int")
    insert_into(rows, sink)
    insert_into(rows, sink)
    assert spark.table("twice").count() == 2
    assert dict(spark.table("twice").dtypes) == {"account_id": "bigint", "log_ts": "timestamp", "amount": "bigint"}


def test_jdbc_catalog_failure_is_reported(spark):
    # A made-up address with no driver behind it: registration fails and is reported.
    assert register_jdbc_catalog(spark, "nowhere", "jdbc:nodriver://db.example.test/x", user="u", password="p") is False


def test_http_source_decodes_recorded_responses(spark, odd):
    got = connectors.http_source(spark, odd)
    answered = [r for r in brute.rows(odd, "spend_polls") if r["status"] is not None and 200 <= r["status"] < 300]
    exp = [r[2:] for r in brute.decoded(answered)]
    assert brute.same(brute.collect(got.select("account_id", "amount", "transaction_time")), exp)


def test_http_source_batch_polls_each_endpoint_once(spark, odd):
    http.register(spark)
    path = f"{odd}/spend_polls.parquet"
    endpoints = sorted({r["endpoint"] for r in brute.rows(odd, "spend_polls")})
    raw = spark.read.format("http").option("urls", ",".join(endpoints)).option("transport", f"recorded:{path}").load()
    assert sorted(r.endpoint for r in raw.collect()) == endpoints


def test_http_options_are_checked(spark):
    with pytest.raises(ValueError, match="url"):
        http.HttpOptions({}, writing=False)
    with pytest.raises(ValueError, match="unknown"):
        http.HttpOptions({"url": "x", "verb": "GET"}, writing=False)
    assert http.HttpOptions({"url": "a.test/x", "type": "post"}, writing=False).method == "POST"
    assert http.normalize_url("a.test:8080/x") == "http://a.test:8080/x"


class Answers:
    """Stands in for an HTTP connection: notes the calls and gives made-up answers in turn."""

    made, calls, answers = [], [], []

    def __init__(self, host, timeout):
        self.made.append(host)

    def request(self, method, path, data, headers):
        self.calls.append((method, path, data))

    def getresponse(self):
        answer = self.answers.pop(0)
        if isinstance(answer, Exception):
            raise answer
        self.status, self.text = answer
        return self

    def read(self):
        return self.text.encode()

    def close(self):
        pass


@pytest.fixture
def answers(monkeypatch):
    monkeypatch.setattr(http, "HTTPConnection", Answers)
    Answers.made, Answers.calls = [], []
    return Answers


def test_live_polls_reuse_a_connection_and_skip_failures(answers):
    answers.answers = [(200, '{"a": 1}'), (503, '{"error": 1}'), TimeoutError(), (200, "{}")]
    reader = http.HttpStreamReader({"url": "x.test/a?ids=1,2", "polls_per_batch": "4", "interval_ms": "1"})
    parts = reader.partitions(reader.initialOffset(), reader.latestOffset())
    rows = [row for part in parts for row in reader.read(part)]
    assert [(r[0], r[3], r[4]) for r in rows] == [("x.test/a?ids=1,2", 200, '{"a": 1}'), ("x.test/a?ids=1,2", 200, "{}")]
    assert {path for _, path, _ in answers.calls} == {"/a?ids=1,2"}
    assert answers.made == ["x.test"] * 2  # the second after the timeout


def test_a_restarted_reader_goes_on_polling(answers):
    options = {"urls": '["a.test/x,y", "b.test"]', "interval_ms": "1"}
    committed = http.HttpStreamReader(options).latestOffset()
    time.sleep(0.01)
    reader = http.HttpStreamReader(options)
    after = reader.latestOffset()
    assert after["next"] > committed["next"]
    assert [(p.endpoint, p.end - p.start) for p in reader.partitions(committed, after)] == [("a.test/x,y", 1), ("b.test", 1)]


def test_a_refused_post_fails_the_task(answers):
    answers.answers = [(200, ""), (500, "")]
    writer = http.HttpWriter({"url": "x.test/in"})
    with pytest.raises(RuntimeError, match="500"):
        writer.write(iter([{"body": '{"n": 1}'}, {"body": '{"n": 2}'}]))
    assert answers.calls == [("POST", "/in", b'{"n": 1}'), ("POST", "/in", b'{"n": 2}')] and answers.made == ["x.test"]


def test_http_sink_posts_one_object_per_row(spark, odd):
    got = connectors.http_sink(spark, odd).collect()
    report = spend.spend_report(spark, odd).collect()
    assert len(got) == len(report)
    assert all(r.url == "http://receiver.example.test/report" for r in got)
    bodies = sorted((json.loads(r.body)["account_id"], json.loads(r.body)["log_ts"]) for r in got)
    assert bodies == sorted((r.account_id, r.log_ts.strftime("%Y-%m-%d %H:%M:%S")) for r in report)


def test_http_sink_needs_a_body_column(spark):
    http.register(spark)
    with pytest.raises(Exception, match="body"):
        spark.range(1).write.format("http").mode("append").option("url", "x.test").save()


def test_word_count_job_writes_lines(spark, odd):
    out = tempfile.mkdtemp() + "/wc"
    result = jobs.word_count_job(spark, odd, out)
    lines = [r.value for r in spark.read.text(out).collect()]
    assert sorted(lines) == sorted(f"{w} : {c}" for w, c in result.select("word", "count").collect())


def test_jobs_match_their_queries(spark, odd):
    pay = brute.rows(odd, "payments")
    assert brute.same(brute.collect(jobs.fraud_detection_job(spark, odd)), brute.fraud(pay))
    assert brute.same(brute.collect(jobs.timed_fraud_detection_job(spark, odd)), brute.fraud(pay, within_us=60_000_000))
    doubled = [(s, t, a, 2 * a, 2 * tot) for s, t, a, tot in brute.running_sum(pay)]
    assert brute.same(brute.collect(jobs.running_sum_job(spark, odd)), doubled)
    lines = jobs.start_end_duration_job(spark, odd).collect()
    assert all(r.line == f"({r.key},{r.duration_ms})" for r in lines)
    assert len(lines) == len(brute.durations(brute.rows(odd, "marker_lines")))
    report = jobs.click_counts_job(spark, odd)
    assert report.filter(F.col("line") != F.concat(F.lit("("), "key", F.lit(","), F.col("count").cast("string"), F.lit(")"))).count() == 0


def test_write_lines_prefix(spark, odd):
    lines = [r.line for r in jobs.write_lines(spark, odd).collect()]
    exp = [f"result> {w} : {n}" for _, _, w, n in brute.word_count(brute.rows(odd, "text_lines"))]
    assert sorted(lines) == sorted(exp)


def test_bounded_stream_delivers_each_row_once(spark, odd):
    got = jobs.bounded_stream(spark, odd)
    assert brute.same(brute.collect(got), [tuple(r.values()) for r in brute.rows(odd, "payments")])


def test_read_lines_stream_keeps_rows(spark, odd):
    got = jobs.read_lines_stream(spark, odd)
    assert brute.same(brute.collect(got), [tuple(r.values()) for r in brute.rows(odd, "text_lines")])


def test_processing_time_counts_sum_to_tokens(spark, odd):
    got = jobs.processing_time_window(spark, odd)
    assert got.agg(F.sum("count")).first()[0] == len(brute.tokenize(brute.rows(odd, "text_lines")))


def test_encode_is_json(spark):
    df = spark.createDataFrame([(1, None)], "a long, b string")
    assert json.loads(df.select(json_codec.encode(df).alias("j")).first().j) == {"a": 1}
