import datetime as dt
import tempfile
import time

import pytest
from pyspark.sql import functions as F

from rillet.functions.time import duration_micros
from rillet.operators import sequences
from rillet.sources.tables import KEYWORD_UPDATES, LINES, PAYMENTS, SPEND_POLLS
from rillet.streaming import streams
from rillet.streaming.replay import read_stream
from rillet.streaming.runner import punctuation_row, run_foreach_batch, run_to_sink, with_event_time

T0 = dt.datetime(2024, 1, 1, tzinfo=dt.timezone.utc)


def at(s):
    return T0 + dt.timedelta(seconds=s)


def land(spark, folder, schema, batches):
    """Write each batch as its own file, oldest first."""
    for rows in batches:
        spark.createDataFrame(rows, schema).coalesce(1).write.mode("append").parquet(folder)
        time.sleep(0.02)


def test_late_payment_takes_its_place_across_batches(spark):
    folder = tempfile.mkdtemp()
    batches = [
        [(1, 7, at(0), 0.5), (2, 8, at(10), 0.5)],
        [(3, 7, at(100), 600.0), (4, 8, at(30), 20.0)],
        # seq 5 arrives after seq 3 but happened before it: 7's small payment is now 5.
        [(5, 7, at(90), 0.2), (6, 8, at(40), 700.0), (7, None, at(41), 900.0)],
    ]
    land(spark, folder, PAYMENTS, batches)
    punctuation_row(spark, PAYMENTS, ["ts"]).write.mode("append").parquet(folder)
    out, ck = tempfile.mkdtemp(), tempfile.mkdtemp()
    run_to_sink(streams.fraud_alerts_stream(read_stream(spark, folder, PAYMENTS, files_per_trigger=1), "2 minutes"), out, ck)
    got = sorted((r.account_id, r.seq, r.prev_seq) for r in spark.read.parquet(out).collect())
    assert got == [(7, 3, 5)]
    batch = sequences.fraud_alerts(spark.createDataFrame([r for b in batches for r in b], PAYMENTS))
    assert sorted((r.account_id, r.seq, r.prev_seq) for r in batch.collect()) == got


def test_durations_stream_pairs_across_batches_and_expires(spark):
    folder = tempfile.mkdtemp()
    batches = [
        [(1, at(0), "a,START"), (2, at(1), "b,START"), (3, at(2), "c,START")],
        [(4, at(5), "a,END"), (5, at(6), "b,PING"), (6, at(7), ",,")],
        [(7, at(8), "b,END"), (8, at(20000), "c,END"), (9, at(20001), None)],
    ]
    land(spark, folder, LINES, batches)
    punctuation_row(spark, LINES, ["arrival_ts"]).write.mode("append").parquet(folder)
    out, ck = tempfile.mkdtemp(), tempfile.mkdtemp()
    run_to_sink(streams.durations_stream(read_stream(spark, folder, LINES, files_per_trigger=1), timeout="4 hours"), out, ck)
    got = sorted(tuple(r) for r in spark.read.parquet(out).select("key", "start_line_id", "end_line_id", "duration_ms").collect())
    assert got == [("a", 1, 4, 5000), ("b", 2, 7, 7000)]


def test_word_count_stream_closes_last_window(spark):
    folder = tempfile.mkdtemp()
    land(spark, folder, LINES, [[(1, at(0), "a b")], [(2, at(4), "a"), (3, at(6), None)], [(4, at(7), "b ")]])
    punctuation_row(spark, LINES, ["arrival_ts"]).write.mode("append").parquet(folder)
    out, ck = tempfile.mkdtemp(), tempfile.mkdtemp()
    run_to_sink(streams.word_count_stream(read_stream(spark, folder, LINES, files_per_trigger=1)), out, ck)
    got = sorted((r.window_start.second, r.word, r["count"]) for r in spark.read.parquet(out).collect())
    assert got == [(0, "a", 2), (0, "b", 1), (5, "b", 1)]


def test_upsert_table_keeps_latest_and_is_idempotent(spark):
    table = streams.UpsertTable(tempfile.mkdtemp(), ["k"])
    first = spark.createDataFrame([(1, 10), (2, 20)], "k long, v long")
    second = spark.createDataFrame([(1, 11)], "k long, v long")
    table.upsert(first, 0)
    table.upsert(second, 1)
    table.upsert(second, 1)
    assert sorted(tuple(r) for r in table.read(spark).collect()) == [(1, 11), (2, 20)]


def test_upsert_table_reads_a_snapshot_and_what_came_after(spark):
    table = streams.UpsertTable(tempfile.mkdtemp(), ["k"], snapshot_every=3)
    for i in range(8):
        batch = spark.createDataFrame([(i % 4, i), (9, i)], "k long, v long")
        for _ in range(1 + i % 2):  # odd batches run twice, as after a failure
            table.upsert(batch, i)
    assert [x.split("/")[-2:] for x in table.folders(spark)] == [["snapshots", "0000000005"], ["log", "0000000006"], ["log", "0000000007"]]
    assert sorted(tuple(r) for r in table.read(spark).collect()) == [(0, 4), (1, 5), (2, 6), (3, 7), (9, 7)]
    assert sorted(tuple(r) for r in table.read(spark, batch_id=3).collect()) == [(0, 0), (1, 1), (2, 2), (3, 3), (9, 3)]


def test_overdue_start_is_reported_without_another_line_of_its_key(spark):
    folder, out, ck = (tempfile.mkdtemp() for _ in range(3))
    hour = 3600
    batches = [
        [(1, at(0), "a,START"), (2, at(1), "b,START"), (3, at(2), "c,START"), (3, at(2), "c,START")],
        [(4, at(4 * hour), "a,END"), (5, at(4 * hour + 2), "b,END"), (6, at(5 * hour), "d,START")],
        [(7, at(9 * hour), "x"), (8, at(20 * hour), None)],
    ]
    seen = []
    for rows in batches:
        land(spark, folder, LINES, [rows])
        run_to_sink(streams.overdue_starts_stream(read_stream(spark, folder, LINES)), out, ck)
        seen.append(sorted(tuple(r)[:2] for r in spark.read.parquet(out).collect()))
    # a's end comes exactly in time, b's too late, c and d have none; -1 is the key of the line "x".
    assert seen == [[], [("b", 2), ("c", 3)], [("b", 2), ("c", 3), ("d", 6)]]


def test_update_that_lands_late_applies_to_earlier_lines(spark):
    lines, updates, out, ck = (tempfile.mkdtemp() for _ in range(4))
    steps = [
        ([(1, at(0), "java x"), (2, at(10), "flink y")], [(1, at(1), 1, "spark")]),
        ([(3, at(20), "java z"), (4, at(30), None)], []),
        # Both came before lines 2 and 3 but are read after them; of two at one time the later seq counts.
        ([(5, at(40), "nothing")], [(2, at(9), 2, "flink"), (3, at(20), 4, "z"), (4, at(20), 3, "q")]),
    ]
    for line_rows, update_rows in steps:
        land(spark, lines, LINES, [line_rows])
        land(spark, updates, KEYWORD_UPDATES, [update_rows] if update_rows else [])
        run_to_sink(streams.aligned_keyword_alerts(read_stream(spark, lines, LINES), read_stream(spark, updates, KEYWORD_UPDATES), shards=3), out, ck)
        assert spark.read.parquet(out).filter("line_id = 2 and keyword != 'flink'").isEmpty()
    punctuation_row(spark, LINES, ["arrival_ts"]).write.mode("append").parquet(lines)
    punctuation_row(spark, KEYWORD_UPDATES, ["arrival_ts"]).write.mode("append").parquet(updates)
    run_to_sink(streams.aligned_keyword_alerts(read_stream(spark, lines, LINES), read_stream(spark, updates, KEYWORD_UPDATES), shards=3), out, ck)
    assert sorted((r.line_id, r.keyword) for r in spark.read.parquet(out).collect()) == [(1, "java"), (2, "flink"), (3, "z")]


def test_repeated_batch_of_responses_is_read_from_the_log(spark):
    log = tempfile.mkdtemp()
    # Responses made up for the test.
    polls = [spark.createDataFrame([(1, "a", at(1), 200, "x"), (2, "a", at(2), 500, ""), (3, "b", at(2), None, None)], SPEND_POLLS),
             spark.createDataFrame([(4, "a", at(3), 200, "x"), (5, "b", at(4), 200, "y")], SPEND_POLLS)]
    first = [sorted(map(tuple, streams.log_responses(batch, i, log).collect())) for i, batch in enumerate(polls)]
    assert [[r[:3] for r in rows] for rows in first] == [[("a", 0, 1), ("a", 1, 2)], [("a", 2, 4), ("b", 0, 5)]]
    # Another poll would give other rows; the repeated batch doesn't look at them.
    assert sorted(map(tuple, streams.log_responses(polls[0], 1, log).collect())) == first[1]


def test_repeated_alert_posts_have_the_same_key(spark):
    from rillet.plans.stream_jobs import fraud_alert_posts
    from rillet.sources import http

    http.register(spark)
    alerts = spark.createDataFrame([(7, 3, at(5), 600.0), (7, 4, at(6), 600.0)], "account_id long, seq long, ts timestamp, amount double")
    posted = tempfile.mkdtemp()
    for _ in range(2):  # as after a failed task
        fraud_alert_posts(alerts).write.format("http").mode("append").option("url", "receiver.example.test").option("transport", f"capture:{posted}").save()
    got = [tuple(r) for r in spark.read.schema("post_key string, body string").json(posted).collect()]
    assert len(got) == 4 and len(set(got)) == len({key for key, _ in got}) == 2


def test_sliding_counts_are_ranked_once_complete(spark):
    folder, out, ck = (tempfile.mkdtemp() for _ in range(3))
    land(spark, folder, LINES, [[(1, at(0), "u,a"), (2, at(310), "u,b"), (3, at(320), "v,b")], [(4, at(700), "v,a"), (5, at(701), "v"), (6, at(702), None)]])
    punctuation_row(spark, LINES, ["arrival_ts"]).write.mode("append").parquet(folder)
    counts = streams.sliding_click_counts(read_stream(spark, folder, LINES, files_per_trigger=1), "10 minutes", "5 minutes")
    run_foreach_batch(counts, lambda batch, i: streams.most_clicked(batch, 1).write.parquet(f"{out}/{i}"), ck)
    got = sorted(((r.window_start.replace(tzinfo=dt.timezone.utc) - T0).total_seconds(), r["rank"], r.article_id, r.clicks)
                 for r in spark.read.parquet(f"{out}/*").collect())
    assert got == [(-300, 1, "a", 1), (0, 1, "b", 2), (300, 1, "b", 2), (600, 1, "a", 1)]
    plan = streams.most_clicked(spark.createDataFrame([], "window_start timestamp, window_end timestamp, article_id string, clicks long"))
    assert str(plan._jdf.queryExecution().executedPlan()).count("WindowGroupLimit") == 2


def test_sliding_counts_keep_open_windows_on_disk(spark, monkeypatch):
    monkeypatch.setattr(streams, "PANES_PER_PARTITION", 2)
    folder, out, ck = (tempfile.mkdtemp() for _ in range(3))
    # The click at second 20 comes after later ones, but the five minutes that it belongs to are not over.
    batches = [[(1, at(0), "u,a"), (2, at(200), "u,b")], [(3, at(20), "v,a"), (4, at(310), "v,b")], [(5, at(650), "v,a"), (6, at(651), "w,c")]]
    for rows in batches + [None]:
        land(spark, folder, LINES, [rows]) if rows else punctuation_row(spark, LINES, ["arrival_ts"]).write.mode("append").parquet(folder)
        counts = streams.sliding_click_counts(read_stream(spark, folder, LINES), "10 minutes", "5 minutes")
        query = run_to_sink(counts, out, ck)
        assert query.recentProgress and not any(progress.stateOperators for progress in query.recentProgress)
    got = sorted(((r.window_start.replace(tzinfo=dt.timezone.utc) - T0).total_seconds(), r.article_id, r.clicks) for r in spark.read.parquet(out).collect())
    assert got == [(-300, "a", 2), (-300, "b", 1), (0, "a", 2), (0, "b", 2), (300, "a", 1), (300, "b", 1), (300, "c", 1), (600, "a", 1), (600, "c", 1)]


def test_read_lines_from_text_files(spark):
    folder = tempfile.mkdtemp()
    with open(f"{folder}/part.txt", "w", encoding="utf-8") as fh:
        fh.write("a b\n\ncafé x\n")
    from rillet.sources.tables import read_lines

    got = read_lines(spark, folder, fmt="text").collect()
    assert [r.value for r in got] == ["a b", "", "café x"]
    assert all(r.arrival_ts is not None for r in got) and len({r.line_id for r in got}) == 3


def test_write_lines_batch_and_stream(spark):
    from rillet.sinks.files import write_lines

    df = spark.createDataFrame([("a", 3)], "word string, count long")
    out = tempfile.mkdtemp() + "/o"
    write_lines(df, F.concat("word", F.lit(" : "), F.col("count").cast("string")), out, prefix="result")
    assert [r.value for r in spark.read.text(out).collect()] == ["result> a : 3"]
    src_dir = tempfile.mkdtemp()
    land(spark, src_dir, LINES, [[(1, at(0), "x")]])
    sink, ck = tempfile.mkdtemp(), tempfile.mkdtemp()
    q = write_lines(read_stream(spark, src_dir, LINES), "value", sink, checkpoint=ck)
    q.processAllAvailable()
    q.stop()
    assert [r.value for r in spark.read.text(sink).collect()] == ["x"]


def test_with_event_time_and_checkpointed_start(spark):
    from rillet.streaming.runner import start_checkpointed, with_event_time

    src_dir = tempfile.mkdtemp()
    land(spark, src_dir, LINES, [[(1, at(0), "x"), (2, at(1), "y")]])
    stream = with_event_time(read_stream(spark, src_dir, LINES), "arrival_ts", "5 seconds")
    assert "EventTimeWatermark" in stream._jdf.queryExecution().logical().toString()
    sink, ck = tempfile.mkdtemp(), tempfile.mkdtemp()
    q = start_checkpointed(stream, sink, ck, interval="1 second")
    q.processAllAvailable()
    q.stop()
    q = start_checkpointed(stream, sink, ck, interval="1 second")
    q.processAllAvailable()
    q.stop()
    assert sorted(r.line_id for r in spark.read.parquet(sink).collect()) == [1, 2]


def test_staged_batch_of_several_files_closes_no_window_early(spark):
    work = tempfile.mkdtemp()
    hour = 3600

    def polls(first, rows):
        return spark.createDataFrame([(first + i, "a", at(first + i), 200, '{"account_id": %d, "amount": 1, "transaction_time": "%s"}' % (
            i % 7, at(t).strftime("%Y-%m-%d %H:%M:%S"))) for i, t in enumerate(rows)], SPEND_POLLS)

    # Times rise through each batch, so the file with the last rows has the latest ones.
    batches = [polls(0, [i * 60 for i in range(300)]), polls(1000, [300 * 60 + i * 60 for i in range(300)])]
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    try:
        for i, batch in enumerate(batches):
            for _ in range(2):  # the second time as after a failure
                streams.spend_late_filter_batch(batch, i, f"{work}/staging", f"{work}/carry")
            name = f"{work}/staging/{i:010d}"
            rows = spark.read.parquet(name).orderBy("poll_id").collect()
            parts = [rows[a:a + 60] for a in range(0, 300, 60)]
            # The same batch as several files, as a larger one would be.
            spark.createDataFrame([r for p in reversed(parts) for r in p], streams.STAGED).repartitionByRange(
                5, "poll_id").write.mode("overwrite").parquet(f"{work}/several/{i:010d}")
            run_to_sink(streams.spend_report_from_staging(streams.read_staged(spark, f"{work}/several")),
                        f"{work}/report", f"{work}/checkpoint")
    finally:
        spark.conf.unset("spark.sql.adaptive.coalescePartitions.enabled")
    got = spark.read.parquet(f"{work}/report").agg(F.sum("amount"), F.max("log_ts")).first()
    # 600 minutes from midnight; the last hour is still open.
    assert got[0] == 540 and got[1] == at(8 * hour).replace(tzinfo=None)


def test_text_files_stream_through_word_count_and_resume(spark):
    from rillet.sources.tables import read_lines

    folder, out, ck = tempfile.mkdtemp(), tempfile.mkdtemp(), tempfile.mkdtemp()
    counts = {}
    for name, text in (("a.txt", "b a\nb\n"), ("c.txt", "a\n\nd")):
        with open(f"{folder}/{name}", "w", encoding="utf-8") as file:
            file.write(text)
        table = streams.UpsertTable(out, ["window_start", "window_end", "word"])
        run_foreach_batch(streams.word_count_stream(read_lines(spark, folder, streaming=True, fmt="text")), table.upsert, ck,
                          output_mode="update")
        counts = {r.word: r.n for r in table.read(spark).groupBy("word").agg(F.sum("count").alias("n")).collect()}
    assert counts == {"a": 2, "b": 2, "d": 1, "": 1}  # an empty line is one empty word


def test_times_without_a_zone_are_utc_in_any_session(spark):
    before = spark.conf.get("spark.sql.session.timeZone")
    spark.conf.set("spark.sql.session.timeZone", "Asia/Seoul")
    try:
        row = spark.sql("select timestamp_ntz'2026-03-02 10:00:00.25' t, '2026-03-02 10:00:00' s")
        got = with_event_time(with_event_time(row, "t"), "s").select(F.unix_millis("t"), F.unix_millis("s")).first()
    finally:
        spark.conf.set("spark.sql.session.timeZone", before)
    assert tuple(got) == (1772445600250, 1772445600000)


@pytest.mark.parametrize("text,micros", [("5 us", 5), ("5 ms", 5_000), ("5 milliseconds", 5_000), ("5 s", 5_000_000),
                                         ("1 second", 1_000_000), ("5 m", 300_000_000), ("2 hours", 7_200_000_000), ("1 day", 86_400_000_000)])
def test_duration_units(text, micros):
    assert duration_micros(text) == micros


def test_unknown_duration_unit():
    with pytest.raises(ValueError, match="unit"):
        duration_micros("5 fortnights")


def test_micro_batch_that_runs_again_changes_nothing_and_old_state_goes(spark):
    from rillet.session import folder_names

    folder = tempfile.mkdtemp() + "/landed"
    batches = [spark.createDataFrame(rows, PAYMENTS) for rows in (
        [(1, 7, at(0), 0.5), (2, 8, at(100), 5.0)], [(3, 7, at(50), 600.0), (4, 8, at(300), 0.1)], [(5, 8, at(301), 900.0), (6, 9, at(900), None)])]
    alerts = streams.fraud_alerts_stream(batches[0], "1 minute")
    for i, batch in enumerate(batches):
        for _ in range(2):  # the second time as after a failure
            alerts.land(batch, i, folder)
    assert [[r.seq for r in spark.read.parquet(f"{folder}/{i:010d}/out").collect()] for i in range(3)] == [[], [3], [5]]
    assert [sorted(folder_names(spark, f"{folder}/{i:010d}")) for i in range(3)] == [["latest", "out"]] * 2 + [["kept", "latest", "out", "waiting"]]


def test_step_gets_a_key_with_many_rows_in_several_calls(spark):
    from pyspark.sql import types as T

    from rillet.streaming import keyed

    def longest_call(state, rows):
        most = max(len(rows), state or 0)
        return most, [{"rows": most}]

    folder = tempfile.mkdtemp() + "/landed"
    payments = spark.range(25_000).selectExpr("id as seq", "7L as account_id", "timestamp_seconds(id) as ts")
    sizes = keyed.process_keyed(payments, ["account_id"], "ts", ["ts", "seq"], longest_call, T.StructType([T.StructField("rows", T.LongType())]), "0 seconds")
    sizes.land(payments, 0, folder)
    assert 0 < spark.read.parquet(f"{folder}/0000000000/out").agg(F.max("rows")).first()[0] <= 10_000
